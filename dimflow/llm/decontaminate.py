"""Find benchmark texts inside training documents with suffix arrays of the training side.

Every batch of documents is a shard: its word suffixes are sorted, and each suffix of each
benchmark item is looked up by binary search, which gives every place where at least ``window``
words of the item occur verbatim. Suffixes that start with no benchmark word pair are left out
of the array, as no lookup can reach them. A document is whole within its shard, so its matches
are complete there and the job needs no shuffle.
"""

from __future__ import annotations

from dataclasses import dataclass
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.words import ALPHANUMERIC, owners, runs, split_words, text_slices

#: Words of benchmark text held at once; more items are matched in further passes.
BLOCK_WORDS = 2_000_000
_TABLE_BITS = 22
_RESULT = "struct<n_words:long,hits:array<int>,items:array<string>,longest:int>"


def _slot(pair: np.ndarray) -> np.ndarray:
    return pair >> np.uint64(64 - _TABLE_BITS)


def _pairs(words: np.ndarray) -> np.ndarray:
    return (words[:-1] * np.uint64(0xD1342543DE82EF95) + words[1:]) * np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class BenchmarkBlock:
    """Distinct lookups of some items: sorted word hashes, and the windows as rows of word numbers."""

    vocabulary: np.ndarray
    lookups: np.ndarray  # (windows, window) big-endian word numbers from 1; 0 fills short items
    lengths: np.ndarray
    items: list[list[str]]  # the items having each window
    window: int

    @classmethod
    def build(cls, ids: list[str], texts: list[str], window: int) -> "BenchmarkBlock":
        words, bounds = [], [0]
        for _, rows, data, offsets in text_slices(pa.array(texts, pa.large_string())):
            _, _, found, ends = split_words(data, offsets, ALPHANUMERIC, lower=True)
            words.append(found)
            bounds.extend((ends[1:] + bounds[-1]).tolist())
        words = np.concatenate(words) if words else np.empty(0, np.uint64)
        vocabulary, numbers = np.unique(words, return_inverse=True)
        having: dict[bytes, set[str]] = {}
        numbers = (numbers + 1).astype(">u4")
        for i, (a, b) in zip(ids, zip(bounds, bounds[1:])):
            for start in range(a, max(b - window + 1, a + (b > a))):
                having.setdefault(numbers[start: min(start + window, b)].tobytes().ljust(4 * window, b"\0"), set()).add(i)
        keys = sorted(having)
        lookups = np.frombuffer(b"".join(keys), dtype=">u4").reshape(-1, window)
        return cls(vocabulary, lookups, (lookups != 0).sum(axis=1), [sorted(having[k]) for k in keys], window)

    def match(self, words: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Every (position in ``words``, lookup) where a lookup occurs within one text."""
        nothing = np.empty(0, np.int64), np.empty(0, np.int64)
        if not len(words) or not len(self.lookups):
            return nothing
        owner = owners(bounds)
        firsts, seconds = self.lookups[:, 0].astype(np.int64) - 1, self.lookups[:, min(1, self.window - 1)].astype(np.int64) - 1
        table = np.zeros(1 << _TABLE_BITS, dtype=bool)
        both = seconds >= 0
        if self.window > 1:
            table[_slot(_pairs(np.stack([self.vocabulary[firsts[both]], self.vocabulary[seconds[both]]]))[0])] = True
        suffixes = np.flatnonzero(table[_slot(_pairs(words))]) if len(words) > 1 else np.empty(0, np.int64)
        if (self.lengths == 1).any():
            alone = self.vocabulary[firsts[self.lengths == 1]]
            suffixes = np.union1d(suffixes, np.flatnonzero(np.isin(words, alone)))
        if not len(suffixes):
            return nothing
        at = suffixes[:, None] + np.arange(self.window)
        inside = at < bounds[owner[suffixes] + 1][:, None]
        at = np.minimum(at, len(words) - 1)
        number = np.searchsorted(self.vocabulary, words[at])
        number = np.minimum(number, len(self.vocabulary) - 1)
        known = inside & (self.vocabulary[number] == words[at])
        # An unknown word or the text's end gets the number 0, which sorts before every word.
        array = np.where(known, number + 1, 0).astype(">u4")
        array = np.ascontiguousarray(array).view(f"V{4 * self.window}").ravel()
        order = np.argsort(array)
        array, suffixes = array[order], suffixes[order]
        high = self.lookups.copy()
        high[high == 0] = 0xFFFFFFFF
        low = np.searchsorted(array, np.ascontiguousarray(self.lookups).view(array.dtype).ravel(), "left")
        top = np.searchsorted(array, np.ascontiguousarray(high).view(array.dtype).ravel(), "right")
        found = np.maximum(top - low, 0)
        return suffixes[np.repeat(low, found) + runs(found)], np.repeat(np.arange(len(found)), found)


def benchmark_blocks(items: DataFrame, key: str, text: str, window: int) -> Iterator[BenchmarkBlock]:
    """The items in blocks of bounded size, read one after another."""
    ids, texts, size = [], [], 0
    for row in items.select(F.col(key).cast("string"), F.coalesce(F.col(text).cast("string"), F.lit(""))).toLocalIterator():
        ids.append(row[0] or "")
        texts.append(row[1])
        size += len(row[1]) // 2 + 1
        if size >= BLOCK_WORDS:
            yield BenchmarkBlock.build(ids, texts, window)
            ids, texts, size = [], [], 0
    if ids:
        yield BenchmarkBlock.build(ids, texts, window)


def _matches(text: Column, shipped) -> Column:
    @F.arrow_udf(_RESULT)
    def match(texts: pa.Array) -> pa.Array:
        block, out = shipped.value, []
        for _, rows, data, offsets in text_slices(texts):
            _, _, words, bounds = split_words(data, offsets, ALPHANUMERIC, lower=True)
            at, lookup = block.match(words, bounds)
            hit = np.zeros(len(words) + 1, dtype=np.int64)
            np.add.at(hit, at, 1)
            np.add.at(hit, at + block.lengths[lookup], -1)
            covered = np.flatnonzero(np.cumsum(hit)[:-1] > 0)
            row = np.searchsorted(bounds, at, "right") - 1
            having: list[set[str]] = [set() for _ in range(rows)]
            for r, k in np.unique(np.stack([row, lookup]), axis=1).T:
                having[r].update(block.items[k])
            # Matches at neighbouring positions continue each other.
            starts = np.unique(at)
            breaks = np.flatnonzero(np.diff(starts) != 1)
            ends = starts[np.append(breaks, len(starts) - 1)] if len(starts) else starts
            begin = starts[np.append(0, breaks + 1)] if len(starts) else starts
            longest = np.zeros(rows, dtype=np.int32)
            reach = np.zeros(len(words) + 1, dtype=np.int64)
            np.maximum.at(reach, at, block.lengths[lookup])
            np.maximum.at(longest, np.searchsorted(bounds, begin, "right") - 1, (ends - begin + reach[ends]).astype(np.int32))
            owner = np.searchsorted(bounds, covered, "right") - 1
            cuts = pa.array(np.searchsorted(owner, np.arange(rows + 1)), pa.int32())
            out.append(pa.StructArray.from_arrays([
                pa.array(np.diff(bounds)), pa.ListArray.from_arrays(cuts, pa.array((covered - bounds[owner]).astype(np.int32))),
                pa.array([sorted(x) for x in having], pa.list_(pa.string())), pa.array(longest),
            ], names=["n_words", "hits", "items", "longest"]))
        return pa.concat_arrays(out)

    return match(text)


def benchmark_matches(docs: DataFrame, items: DataFrame, text: str = "text", item_key: str = "item_id", item_text: str = "text", window: int = 10, name: str = "matches") -> DataFrame:
    """Add what of the benchmark occurs in each document, as a struct column ``name``.

    Its fields: ``n_words``; ``hits``, the numbers (from 0) of the words inside an occurrence;
    ``items``, the ids of the items with an occurrence, as strings; ``longest``, the words of the
    longest run of matches. Words are runs of ASCII letters and digits (A-Z lower-cased) and
    non-ASCII characters. An item of fewer than ``window`` words must occur whole; one without
    words matches nothing, nor does a NULL or empty text. An existing column ``name`` is replaced.
    """
    spark, out, first = docs.sparkSession, docs, True
    for block in benchmark_blocks(items, item_key, item_text, window):
        found = _matches(F.col(text), spark.sparkContext.broadcast(block))
        if first:
            out, first = out.withColumn(name, found), False
            continue
        # More items than one block holds: a pass for each, stored in between.
        old, new = F.col(name), F.col("__more")
        both = F.struct(old["n_words"].alias("n_words"), F.array_union(old["hits"], new["hits"]).alias("hits"), F.array_union(old["items"], new["items"]).alias("items"), F.greatest(old["longest"], new["longest"]).alias("longest"))
        out = out.checkpoint().withColumn("__more", found).withColumn(name, both).drop("__more")
    if first:
        out = out.withColumn(name, _matches(F.col(text), spark.sparkContext.broadcast(BenchmarkBlock.build([], [], window))))
    return out


def remove_contaminated(docs: DataFrame, items: DataFrame, text: str = "text", **options) -> DataFrame:
    """The documents in which no benchmark window occurs, with their columns as they were."""
    found = benchmark_matches(docs, items, text, name="__matches", **options)
    return found.where(F.size("__matches.hits") == 0).drop("__matches")
