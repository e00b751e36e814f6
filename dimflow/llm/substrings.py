"""Remove passages that an earlier document already has.

A passage is repeated if a window of ``length`` consecutive words also starts in a document with
a smaller key. Every window is compared, but not through one row per window: each window belongs
to its smallest ``ANCHOR``-word hash, and neighbouring windows mostly share it. One row per
anchor carries the hashes of its windows. Equal windows have equal anchors, so rows only have to
meet the rows of their anchor, in ascending order of the document key.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.words import NON_SPACE, mix, owners, runs, split_words, text_slices, whole, window_hashes

ANCHOR = 8
#: Bytes kept of a window's hash; together with the anchor's hash, 112 bits decide equality.
_KEPT = 6
_RESULT = "struct<n_words:long,n_removed:long,text:string>"


def leftmost_minima(values: np.ndarray, span: int) -> np.ndarray:
    """For every run of ``span`` neighbouring values, the position of its (first) smallest."""
    best, width = np.arange(len(values)), 1
    while width < span:
        step = min(width, span - width)
        a, b = best[: len(best) - step], best[step:]
        best, width = np.where(values[b] < values[a], b, a), width + step
    return best


def _smallest_per_value(values: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """For each position, the smallest key that has the same value."""
    order = np.argsort(values)
    new = np.append(True, values[order][1:] != values[order][:-1])
    smallest = np.empty(len(keys), keys.dtype)
    smallest[order] = np.minimum.reduceat(keys[order], np.flatnonzero(new))[np.cumsum(new) - 1]
    return smallest


def _anchored_windows(length: int):
    """Rows of windows to compare (``end`` is 0), and word ranges that repeat a text of the same slice.

    A window that a smaller key of the slice has is settled here, so a passage that many documents
    share sends its windows on once a slice.
    """

    def rows(batches):
        for batch in batches:
            keys = batch.column(0).to_numpy()
            for first, n, data, offsets in text_slices(batch.column(2)):
                _, _, words, bounds = split_words(data, offsets, NON_SPACE)
                starts = whole(bounds, length)
                if not len(starts):
                    continue
                grams = window_hashes(words, ANCHOR)
                anchor = leftmost_minima(grams, length - ANCHOR + 1)[starts]
                value = window_hashes(words, length)[starts]
                doc = keys[first: first + n][owners(bounds)[starts]]
                settled = doc > _smallest_per_value(value, doc)
                group = np.where(settled, -1, anchor)
                head = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (np.diff(starts) != 1)))
                done, count = settled[head], np.diff(np.append(head, len(starts)))
                row = np.searchsorted(bounds, starts[head], "right") - 1
                start = starts[head] - bounds[row]
                kept = np.ascontiguousarray(value[~settled].view(np.uint8).reshape(-1, 8)[:, :_KEPT])
                cuts = np.append(0, np.cumsum(np.where(done, 0, count))).astype(np.int32) * _KEPT
                # Settled ranges meet no other rows, so they are spread evenly.
                meeting = np.where(done, mix(doc[head].astype(np.uint64) + mix(start.astype(np.uint64))), grams[anchor[head]])
                yield pa.RecordBatch.from_arrays([
                    pa.array(meeting.view(np.int64)), pa.array(doc[head]), batch.column(1).slice(first, n).take(pa.array(row)),
                    pa.array(start.astype(np.int32)),
                    pa.Array.from_buffers(pa.binary(), len(head), [None, pa.py_buffer(cuts), pa.py_buffer(kept)]),
                    pa.array(np.where(done, start + count + length - 1, 0).astype(np.int32)),
                ], names=["anchor", "key", "hash", "start", "windows", "end"])

    return rows


def _repeated_ranges(length: int):
    """Over rows sorted by anchor and key: the word ranges covered by windows seen with a smaller key."""

    def ranges(batches):
        open_anchor, open_keys, open_docs = None, np.empty(0, np.uint64), np.empty(0, np.int64)
        for batch in batches:
            settled = batch.column(5).to_numpy() > 0
            if settled.any():
                yield batch.filter(pa.array(settled)).select(["key", "hash", "start", "end"])
                batch = batch.filter(pa.array(~settled))
            if not batch.num_rows:
                continue
            anchor, doc, text, start = (batch.column(i).to_numpy(zero_copy_only=False) for i in range(4))
            windows = batch.column(4)
            cuts = np.frombuffer(windows.buffers()[1], np.int32)[windows.offset: windows.offset + len(windows) + 1] // _KEPT
            if open_anchor != anchor[0]:
                open_keys, open_docs = open_keys[:0], open_docs[:0]
            # A row alone with its anchor has no equal; the last anchor may go on in the next batch.
            same = anchor[1:] == anchor[:-1]
            shared = np.append(False, same) | np.append(same, False) | (anchor == anchor[-1])
            if len(open_keys):
                shared |= anchor == anchor[0]
            rows = np.flatnonzero(shared)
            count = np.diff(cuts)[rows]
            row = np.repeat(rows, count)
            at = runs(count)
            kept = np.frombuffer(windows.buffers()[2], np.uint8)[: cuts[-1] * _KEPT].reshape(-1, _KEPT)[cuts[row] + at]
            value = np.zeros((len(row), 8), np.uint8)
            value[:, :_KEPT] = kept
            key = mix(value.view(np.uint64).ravel() ^ mix(anchor[row].view(np.uint64)))
            keys, docs = np.concatenate([open_keys, key]), np.concatenate([open_docs, doc[row]])
            order = np.argsort(keys, kind="stable")
            new = np.append(True, keys[order][1:] != keys[order][:-1])
            firsts = order[new]
            earliest = np.empty(len(keys), np.int64)
            earliest[order] = docs[firsts][np.cumsum(new) - 1]
            again = np.flatnonzero((docs > earliest)[len(open_keys):])
            last = np.append(np.ones(len(open_keys), bool) & (open_anchor == anchor[-1]), anchor[row] == anchor[-1])
            firsts = firsts[last[firsts]]
            open_anchor, open_keys, open_docs = anchor[-1], keys[firsts], docs[firsts]
            if not len(again):
                continue
            joined = (np.diff(again) == 1) & (row[again][1:] == row[again][:-1])
            head, tail = again[np.append(True, ~joined)], again[np.append(~joined, True)]
            yield pa.RecordBatch.from_arrays([
                pa.array(doc[row[head]]), pa.array(text[row[head]]),
                pa.array((start[row[head]] + at[head]).astype(np.int32)), pa.array((start[row[tail]] + at[tail] + length).astype(np.int32)),
            ], names=["key", "hash", "start", "end"])

    return ranges


def _cut(texts: pa.Array, ranges: pa.Array) -> pa.Array:
    """Each text without the given word ranges: word counts, and the kept words joined by one space."""
    out = []
    ranges = ranges.fill_null([])
    for first, rows, data, offsets in text_slices(texts):
        start, end, _, bounds = split_words(data, offsets, NON_SPACE)
        own = ranges.slice(first, rows)
        spans, count = own.flatten(), own.value_lengths().to_numpy(zero_copy_only=False)
        base = np.repeat(bounds[:-1], count)
        change = np.zeros(len(start) + 1, np.int64)
        np.add.at(change, base + spans.field(0).to_numpy(zero_copy_only=False), 1)
        np.add.at(change, base + spans.field(1).to_numpy(zero_copy_only=False), -1)
        keep = np.flatnonzero(np.cumsum(change)[:-1] == 0)
        left = np.searchsorted(keep, bounds)
        # Kept words with the byte after each as its separator; the last one of a text has none.
        size = end[keep] - start[keep] + 1
        final = left[1:][np.diff(left) > 0] - 1
        size[final] -= 1
        total = np.concatenate([[0], np.cumsum(size)])
        result = np.append(data, np.uint8(0x20))[np.repeat(start[keep], size) + runs(size)]
        spaces = np.ones(len(keep), bool)
        spaces[final] = False
        result[total[1:][spaces] - 1] = 0x20
        words = pa.LargeStringArray.from_buffers(rows, pa.py_buffer(total[left]), pa.py_buffer(result)).cast(pa.string())
        n = np.diff(bounds)
        out.append(pa.StructArray.from_arrays([pa.array(n), pa.array(n - np.diff(left)), words], names=["n_words", "n_removed", "text"]))
    return pa.concat_arrays(out)


def cut_repeated_passages(docs: DataFrame, length: int = 50, key: str = "doc_id", text: str = "text", name: str = "cut") -> DataFrame:
    """Add each document's text without repeated passages, as a struct column ``name``.

    Its fields: ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space. Words
    are runs of anything but ASCII white space. All windows are judged on the texts as given, so
    a passage stays in the document with the smallest key (an integer column). Repeats within one
    document, and between rows that share a key, stay. Rows with a NULL key keep all words and
    count for no other row. NULL texts have no words. An existing column ``name`` is replaced.
    """
    if length < ANCHOR:
        raise ValueError(f"length must be at least {ANCHOR} words")
    keys = F.col(key).cast("long")
    rows = docs.where(F.col(key).isNotNull() & F.col(text).isNotNull()).select(keys.alias("key"), F.xxhash64(text).alias("hash"), F.col(text).alias("text"))
    windows = rows.mapInArrow(_anchored_windows(length), "anchor long, key long, hash long, start int, windows binary, end int")
    met = windows.repartition("anchor").sortWithinPartitions("anchor", "key")
    found = met.mapInArrow(_repeated_ranges(length), "key long, hash long, start int, end int")
    ranges = found.groupBy(F.col("key").alias("__key"), F.col("hash").alias("__hash")).agg(F.collect_list(F.struct("start", "end")).alias("__ranges"))

    @F.arrow_udf(_RESULT)
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        return _cut(texts, spans)

    joined = docs.join(ranges, (keys == F.col("__key")) & (F.xxhash64(text) == F.col("__hash")), "left")
    return joined.withColumn(name, cut(F.col(text), F.col("__ranges"))).drop("__key", "__hash", "__ranges")
