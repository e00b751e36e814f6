"""Near-duplicates by SimHash fingerprints, found with tables of distances to reference fingerprints.

The Hamming distance of two fingerprints is at least the difference of their distances to any
third one. Each fingerprint therefore gets a row of distances to ``PIVOTS`` fixed reference
fingerprints; a pair whose rows differ anywhere by more than the threshold is discarded without
being compared, and the survivors are verified.

Such rows alone would still have to meet in all pairs. So fingerprints first meet in *tiles*: 64
bits are cut into blocks, and a pair within the threshold agrees in all but so many blocks.
Copies of a fingerprint are one row. Tiles that come out large are cut again by further blocks,
after which a tile cannot hold more than ``2**16`` fingerprints, however alike the documents are.
A tile gives one link per fingerprint to the group it found, never all pairs.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.llm.scratch import Scratch
from dimflow.llm.words import mix, runs

#: Reference fingerprints.
PIVOTS = 24
#: All pairs of tiles up to this size are judged.
SMALL_TILE = 16
#: Tiles of more fingerprints are cut again.
LARGE_TILE = 4096
#: Pairs judged at once.
HELD_PAIRS = 1 << 20
#: Shingle hashes whose bits are counted at once.
HELD_HASHES = 1 << 15


def fingerprint(text: bytes | None, words_each: int) -> int:
    """The SimHash of a text: each bit is 1 if it is set in over half of the shingles' hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased; repeated shingles all
    count. A text of fewer words has one shingle, its whole sequence; one without words gives 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    shingles = max(len(words) - words_each + 1, 1)
    starts, ends = np.append(0, ends[: shingles - 1] + 1).tolist(), ends[-shingles:].tolist()
    of, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for first in range(0, shingles, HELD_HASHES):
        part = slice(first, first + HELD_HASHES)
        hashes = np.array([of(joined[a:b], 42) for a, b in zip(starts[part], ends[part])], dtype="<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > shingles, bitorder="little").view("<u8")[0])


def simhash(text: Column, words_each: int = 3) -> Column:
    """The fingerprints of a text column as long values (the same 64 bits, signed)."""

    @F.arrow_udf("long")
    def of(texts: pa.Array) -> pa.Array:
        return pa.array(np.array([fingerprint(t.as_py(), words_each) for t in texts.cast(pa.binary())], dtype=np.uint64).view(np.int64))

    return of(text)


def block_masks(free: int, apart: int) -> list[int]:
    """Masks over the bits of ``free``, each leaving out ``apart`` of its ``2 * apart`` blocks.

    Two values that differ in at most ``apart`` of these bits agree under at least one mask.
    """
    places = [i for i in range(64) if free >> i & 1]
    blocks = [sum(1 << i for i in places[n::2 * apart]) for n in range(2 * apart)]
    return [sum(kept) for kept in combinations(blocks, apart)]


class PivotTable:
    """Distances of some fingerprints to the reference fingerprints."""

    #: Fixed pseudo-random references.
    REFERENCES = mix(np.arange(1, PIVOTS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))

    def __init__(self, prints: np.ndarray):
        self.prints = prints
        self.distances = np.bitwise_count(prints[None, :] ^ self.REFERENCES[:, None]).astype(np.int8)

    def close(self, a: np.ndarray, b: np.ndarray, apart: int) -> tuple[np.ndarray, np.ndarray]:
        """The pairs of rows (a, b) at most ``apart`` bits from each other."""
        for row in self.distances:
            kept = np.abs(row[a] - row[b]) <= apart
            a, b = a[kept], b[kept]
        kept = np.bitwise_count(self.prints[a] ^ self.prints[b]) <= apart
        return a[kept], b[kept]


def tile_groups(prints: np.ndarray, apart: int) -> np.ndarray:
    """For each fingerprint of a tile, one row that stands for the group which links of ``apart`` bits give it."""
    order = np.argsort(np.bitwise_count(prints ^ PivotTable.REFERENCES[0]), kind="stable")
    table = PivotTable(prints[order])
    # Rows are in order of their first distance, so a row's partners are the ones right after it.
    after = np.searchsorted(table.distances[0], table.distances[0] + np.int8(apart), "right") - np.arange(len(prints)) - 1
    group, total = np.arange(len(prints)), np.concatenate([[0], np.cumsum(after)])
    first = 0
    while first < len(prints):
        last = max(first + 1, int(np.searchsorted(total, total[first] + HELD_PAIRS, "right")) - 1)
        a = np.repeat(np.arange(first, last), after[first:last])
        b = a + 1 + runs(after[first:last])
        apart_yet = group[a] != group[b]
        a, b = table.close(a[apart_yet], b[apart_yet], apart)
        while len(a):
            low, high = np.minimum(group[a], group[b]), np.maximum(group[a], group[b])
            np.minimum.at(group, high, low)
            while (group[group] != group).any():
                group = group[group]
            open_yet = group[a] != group[b]
            a, b = a[open_yet], b[open_yet]
        first = last
    out = np.empty_like(order)
    out[order] = order[group]
    return out


def _tile_links(apart: int):
    """Over rows (key, print) sorted by key, one key per tile: links (a, b) that connect each tile's groups."""

    def links(batches):
        for keys, prints in _whole_tiles(batches):
            cuts = np.append(np.flatnonzero(np.append(True, keys[1:] != keys[:-1])), len(keys))
            size = np.diff(cuts)
            # Small tiles are judged together, pair by pair.
            after = np.repeat(cuts[1:], size) - np.arange(len(keys)) - 1
            after[np.repeat(size, size) > SMALL_TILE] = 0
            first = np.repeat(np.arange(len(keys)), after)
            left, right = PivotTable(prints).close(first, first + 1 + runs(after), apart)
            left, right = [prints[left]], [prints[right]]
            for a, b in zip(cuts[:-1][size > SMALL_TILE], cuts[1:][size > SMALL_TILE]):
                tile = prints[a:b]
                group = tile_groups(tile, apart)
                linked = np.flatnonzero(group != np.arange(len(tile)))
                left.append(tile[linked])
                right.append(tile[group[linked]])
            a, b = (np.concatenate(x).view(np.int64) for x in (left, right))
            if len(a):
                yield pa.RecordBatch.from_arrays([pa.array(a), pa.array(b)], names=["a", "b"])

    return links


def _whole_tiles(batches):
    """Cut a stream of (key, print) sorted by key into arrays that hold whole tiles."""
    keys, prints = np.empty(0, np.int64), np.empty(0, np.uint64)
    for batch in batches:
        keys = np.append(keys, batch.column(0).to_numpy())
        prints = np.append(prints, batch.column(1).to_numpy().view(np.uint64))
        if cut := int(np.searchsorted(keys, keys[-1])) if len(keys) else 0:
            yield keys[:cut], prints[:cut]
            keys, prints = keys[cut:], prints[cut:]
    if len(keys):
        yield keys, prints


def close_fingerprints(prints: DataFrame, scratch: Scratch, apart: int = 2) -> DataFrame:
    """Links (a, b) that connect the distinct long values ``print`` which lie within ``apart`` bits of each other.

    Not every such pair is a link, but a path of links connects it.
    """
    whole = (1 << 64) - 1
    masks = block_masks(whole, apart)
    finer = [[mask | inner for inner in block_masks(whole & ~mask, apart)] for mask in masks]

    def keyed(rows: DataFrame, kept: Column) -> DataFrame:
        masked = rows.select("print", F.posexplode(kept).alias("place", "mask"))
        return masked.select("place", F.xxhash64("mask", F.col("print").bitwiseAND(F.col("mask"))).alias("key"), "print")

    signed = lambda mask: mask - (1 << 64) if mask >> 63 else mask
    literal = lambda values: F.array(*[F.lit(signed(v)).cast("long") for v in values])
    tiles = keyed(prints, literal(masks))
    large = scratch.store(tiles.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_TILE).select("key"), "large-tiles")
    again = keyed(tiles.join(large, "key", "left_semi"), F.array(*map(literal, finer))[F.col("place")])
    rows = tiles.join(large, "key", "left_anti").union(again).select("key", "print")
    return rows.repartition("key").sortWithinPartitions("key").mapInArrow(_tile_links(apart), "a long, b long")


def simhash_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 3, apart: int = 2) -> DataFrame:
    """The group of every document: its key, ``fingerprint`` (16 hex digits) and ``component_id``.

    Documents link when their fingerprints differ in at most ``apart`` bits (1 or more);
    ``component_id`` is the smallest key reachable by links, itself included. A text without words, or NULL,
    has the fingerprint 0 and links like any other. Rows repeating a key, or having a NULL key, are
    judged one by one; a group of NULL keys only has a NULL ``component_id``. Other columns are not read.
    """
    if apart < 1:
        raise ValueError("apart must be at least 1")
    scratch = Scratch(docs.sparkSession, "simhash")
    signed = scratch.store(docs.select(F.col(key).alias("id"), simhash(F.col(text).cast("string"), words_each).alias("print")), "signed")
    prints = scratch.store(signed.groupBy("print").agg(F.min("id").alias("smallest")), "prints")
    links = scratch.store(close_fingerprints(prints.select("print"), scratch, apart), "links")
    if not links.isEmpty():
        groups = connected_components(links)
        grouped = prints.join(groups, prints["print"] == groups["node"], "left").select("print", "smallest", F.coalesce("component", "print").alias("group"))
        least = grouped.groupBy("group").agg(F.min("smallest").alias("smallest"))
        prints = grouped.drop("smallest").join(least, "group").select("print", "smallest")
    found = signed.join(prints, "print")
    return found.select(F.col("id").alias(key), F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), F.col("smallest").alias("component_id"))
