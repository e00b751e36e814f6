"""Find toxic texts with a character n-gram classifier scaled by naive Bayes log-count ratios.

Features are n-grams of 3 to 6 bytes of the text, A-Z lower-cased; a text has a feature or not.
Spark counts in how many toxic and clean texts each n-gram occurs. The n-grams that part the
classes best are kept, each weighing its naive Bayes log-count ratio, and a logistic regression
on those scaled features gives the score. Every text is scored whole, in one pass.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.tokens import forget_encoders
from dimflow.llm.words import _LOWER, text_slices

ORDERS = (3, 4, 5, 6)
_TABLE_BITS = 20


def _keys(data: np.ndarray, offsets: np.ndarray):
    """For each order: (key, position) of every n-gram that lies in one text."""
    data = _LOWER[data].astype(np.uint64)
    key, n = data, 1
    left = np.repeat(offsets[1:], np.diff(offsets)) - np.arange(len(data))
    for order in range(2, max(ORDERS) + 1):
        if len(data) < order:
            return
        key = key[:-1] | (data[order - 1:] << np.uint64(8 * (order - 1)))
        if order in ORDERS:
            at = np.flatnonzero(left[: len(key)] >= order)
            yield key[at] | np.uint64(order << 56), at


def _slot(keys: np.ndarray) -> np.ndarray:
    return (keys * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - _TABLE_BITS)


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted n-gram keys, the weight of each, and the intercept."""

    keys: np.ndarray
    weights: np.ndarray
    intercept: float

    def features(self, texts: pa.Array):
        """Yield (first row, rows, row, feature) with each pair of text and feature once."""
        forget_encoders()
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        table[_slot(self.keys)] = True
        for first, rows, data, offsets in text_slices(texts):
            found = []
            for keys, at in _keys(data, offsets):
                hit = np.flatnonzero(table[_slot(keys)])
                keys, at = keys[hit], at[hit]
                index = np.minimum(np.searchsorted(self.keys, keys), max(len(self.keys) - 1, 0))
                same = self.keys[index] == keys if len(self.keys) else np.zeros(len(keys), bool)
                row = np.searchsorted(offsets, at[same], "right") - 1
                found.append(row * len(self.keys) + index[same])
            pairs = np.unique(np.concatenate(found)) if found else np.empty(0, np.int64)
            yield first, rows, *np.divmod(pairs, max(len(self.keys), 1))

    def score(self, texts: pa.Array) -> np.ndarray:
        out = np.zeros(len(texts))
        for first, rows, row, feature in self.features(texts):
            out[first: first + rows] = np.bincount(row, self.weights[feature], rows)
        return 1 / (1 + np.exp(-np.clip(out + self.intercept, -500, 500)))


def _ngram_counts(sample: DataFrame) -> DataFrame:
    """In how many toxic and clean texts of (text, toxic) each n-gram occurs."""

    def count(batches):
        forget_encoders()
        for batch in batches:
            toxic = batch.column(1).to_numpy(zero_copy_only=False).astype(bool)
            for first, rows, data, offsets in text_slices(batch.column(0), 1 << 20):
                for keys, at in _keys(data, offsets):
                    row = np.searchsorted(offsets, at, "right") - 1
                    order = np.lexsort((row, keys))
                    keys, row = keys[order], row[order]
                    new = np.append(True, (keys[1:] != keys[:-1]) | (row[1:] != row[:-1]))[: len(keys)]
                    keys, bad = keys[new], toxic[first + row[new]]
                    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))[: len(keys)]
                    if not len(keys):
                        continue
                    n, p = np.diff(np.append(starts, len(keys))), np.add.reduceat(bad.astype(np.int64), starts)
                    yield pa.RecordBatch.from_arrays([pa.array(keys[starts].view(np.int64)), pa.array(p), pa.array(n - p)], names=["key", "toxic", "clean"])

    counts = sample.mapInArrow(count, "key long, toxic long, clean long")
    return counts.groupBy("key").agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean"))


def _fit(rows: list, ratio: np.ndarray, steps: int = 400, penalty: float = 1e-3) -> tuple[np.ndarray, float]:
    """Logistic regression on the log-count ratios of each text's features, by gradient descent.

    ``rows`` is emptied on the way.
    """
    label, m = np.array([r["toxic"] for r in rows], dtype=float), len(ratio)
    # Each step goes through the texts in parts, so that it needs little memory besides the features.
    parts = []
    for first in range(0, len(rows), 500):
        packed = [r["features"] for r in rows[first: first + 500]]
        count = np.array([len(x) // 4 for x in packed])
        parts.append((slice(first, first + len(packed)), count, np.flatnonzero(count), np.frombuffer(b"".join(packed), dtype="<i4")))
        rows[first: first + 500] = [None] * len(packed)
    weight, mean, square, rate = np.zeros(m + 1), np.zeros(m + 1), np.zeros(m + 1), 0.02
    weight[m] = np.log((label.sum() + 1) / (len(label) - label.sum() + 1))
    for step in range(1, steps + 1):
        scaled, slope, missed = weight[:m] * ratio, np.zeros(m), 0.0
        for texts, count, filled, feature in parts:
            margin = np.full(len(count), weight[m])
            if len(filled):
                margin[filled] += np.add.reduceat(scaled[feature], (np.cumsum(count) - count)[filled])
            miss = 1 / (1 + np.exp(-np.clip(margin, -500, 500))) - label[texts]
            slope += np.bincount(feature, np.repeat(miss, count), m)
            missed += miss.sum()
        slope = np.append(slope * ratio / len(label) + penalty * weight[:m], missed / len(label))
        mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
        weight -= rate * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-8)
    return weight[:m] * ratio, float(weight[m])


def train_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic", max_rows: int = 12_000, max_features: int = 20_000) -> ToxicityModel:
    """Fit a model on the labelled rows of ``docs``.

    ``labels`` has the key and a 0/1 column. At most ``max_rows`` labelled keys, chosen by a hash
    of the key, take part, so that the labels can be broadcast and the fit done at once; a key
    labelled both ways is left out. Without rows of both classes the model gives every text the
    share of toxic labels (a half without labels).
    """
    known = labels.where(F.col(toxic).isNotNull() & F.col(key).isNotNull()).groupBy(key).agg(F.min(toxic).alias("toxic"), F.max(toxic).alias("__other"))
    known = known.where("toxic = __other").orderBy(F.xxhash64(key), key).limit(max_rows).select(F.col(key).alias("__key"), F.col("toxic").cast("int").alias("toxic"))
    chosen = docs.select(F.col(key).alias("__key"), F.col(text).cast("string").alias("text"))
    sample = chosen.join(F.broadcast(known), "__key").select("text", "toxic")
    total = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = total.get(1, 0), total.get(0, 0)
    empty = ToxicityModel(np.empty(0, np.uint64), np.empty(0), float(np.log((bad + 0.5) / (good + 0.5))))
    if not bad or not good:
        return empty

    share = bad / (bad + good)
    seen = F.col("toxic") + F.col("clean")
    surprise = F.abs(F.col("toxic") - seen * share) / F.sqrt(seen * share * (1 - share))
    best = _ngram_counts(sample).where(seen >= 3).orderBy(surprise.desc(), "key").limit(max_features).collect()
    if not best:
        return empty
    keys = np.array([r["key"] for r in best], dtype=np.int64).view(np.uint64)
    order = np.argsort(keys)
    p, q = (np.array([r[c] for r in best], dtype=float)[order] for c in ("toxic", "clean"))
    ratio = np.log((p + 1) / (bad + 2)) - np.log((q + 1) / (good + 2))
    model = ToxicityModel(keys[order], ratio, 0.0)

    def present(batches):
        for batch in batches:
            for first, rows, row, feature in model.features(batch.column(0)):
                bounds = np.searchsorted(row, np.arange(rows + 1)).astype(np.int32) * 4
                packed = pa.Array.from_buffers(pa.binary(), rows, [None, pa.py_buffer(bounds), pa.py_buffer(feature.astype("<i4"))])
                yield pa.RecordBatch.from_arrays([batch.column(1).slice(first, rows), packed], names=["toxic", "features"])

    weights, intercept = _fit(sample.mapInArrow(present, "toxic int, features binary").collect(), ratio)
    return ToxicityModel(model.keys, weights, intercept)


def toxicity_score(text: Column, model: ToxicityModel) -> Column:
    """The probability (0 to 1) that a text is toxic; NULL and empty texts get the model's prior."""

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return score(text)
