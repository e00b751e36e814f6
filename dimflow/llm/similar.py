"""Find all documents whose word shingles overlap, and group them.

Two texts link when the Jaccard similarity of their shingle sets reaches a threshold; the groups
are the connected components of these links. No link between different texts is missed:

1. Similar sets share one of their smallest shingle hashes, if enough of them are taken (a third
   of a set or so for a threshold of 0.75). Only those are shuffled, and those found in one set are gone.
2. Documents sharing such a shingle form a tile. Slightly more hashes are taken than needed, which
   allows every document to leave its most common ones: lines that everybody has make no tiles.
3. In a tile, sets are compared by bitmap signatures whose width follows the set's size. Differing
   bits bound the overlap from above, so nearly all dissimilar pairs end here.
4. What is left is compared exactly, as sorted arrays. Large tiles first only link each document
   to a representative, with new ones in each turn. A last pass compares all that is still apart.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.llm.components import connected_components
from dimflow.llm.scratch import Scratch
from dimflow.llm.tokens import forget_encoders
from dimflow.llm.words import NON_SPACE, mix, owners, runs, sequence_hashes, split_words, text_slices, whole, window_hashes
from dimflow.session import new_work_dir

#: Tiles of at most this many documents give all their pairs at once.
SMALL_TILE = 12
#: Turns over the large tiles after the first; the last one compares all that is still apart.
TURNS = 2
#: Bits for each shingle in the signatures of the first turn, which every row of every tile carries: two sets without common
#: shingles still differ in three times as many as similar sets may. Later turns have few rows, but many sets that are nearly similar.
NARROW, WIDE = 1, 4
#: Bytes of signatures that a task compares at once.
COMPARED_BYTES = 1 << 24
#: Sets that a task remembers to have given the hashes of.
GIVEN_SETS = 500_000
#: How many of a set's first tiles the last turn knows, to give a pair in one tile only.
LEADING = 16


def shingle_sets(texts: pa.Array, words_each: int):
    """Yield (first row, rows, hashes, bounds): each text's distinct shingles, as sorted hashes.

    Words are runs of anything but ASCII white space, A-Z lower-cased. A text of fewer words than
    a shingle has one shingle, its whole sequence; one without words has none.
    """
    for first, rows, data, offsets in text_slices(texts):
        _, _, words, bounds = split_words(data, offsets, NON_SPACE, lower=True)
        count, starts = np.diff(bounds), whole(bounds, words_each)
        short = np.flatnonzero((count > 0) & (count < words_each))
        hashes = np.concatenate([window_hashes(words, words_each)[starts], sequence_hashes(words, bounds)[short]])
        owner = np.concatenate([owners(bounds)[starts], short])
        order = np.lexsort((hashes, owner))
        hashes, owner = hashes[order], owner[order]
        new = np.append(True, (hashes[1:] != hashes[:-1]) | (owner[1:] != owner[:-1]))[: len(hashes)]
        hashes, owner = hashes[new], owner[new]
        yield first, rows, hashes, np.searchsorted(owner, np.arange(rows + 1))


def set_keys(hashes: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """One 64-bit key per set, equal for equal sets."""
    total = np.concatenate([[np.uint64(0)], np.cumsum(mix(hashes + np.uint64(1)))])
    return mix(total[bounds[1:]] - total[bounds[:-1]] + np.diff(bounds).astype(np.uint64)).view(np.int64)


def bitmap_width(sizes: np.ndarray, each: int) -> np.ndarray:
    """Bits of a set's signature: a power of two, ``each`` for each shingle or up to twice as many, 64 at least."""
    return np.maximum(64, each << np.ceil(np.log2(np.maximum(sizes, 1))).astype(np.int64))


def bitmaps(hashes: np.ndarray, bounds: np.ndarray, each: int) -> pa.Array:
    sizes = np.diff(bounds)
    width = bitmap_width(sizes, each)
    ends = np.concatenate([[0], np.cumsum(width)])
    bits = np.zeros(ends[-1], dtype=bool)
    row = np.repeat(np.arange(len(sizes)), sizes)
    bits[ends[row] + (hashes & (width[row] - 1).astype(np.uint64)).astype(np.int64)] = True
    return pa.Array.from_buffers(pa.binary(), len(sizes), [None, pa.py_buffer((ends // 8).astype(np.int32)), pa.py_buffer(np.packbits(bits, bitorder="little"))])


def _spare(sizes: np.ndarray) -> np.ndarray:
    """How many of its most common hashes a set may leave."""
    return sizes // 32 + 4


def _signatures(words_each: int):
    @F.arrow_udf("struct<size:int,set:long,narrow:binary,wide:binary>")
    def signature(texts: pa.Array) -> pa.Array:
        forget_encoders()
        out = []
        for _, _, hashes, bounds in shingle_sets(texts, words_each):
            out.append(pa.StructArray.from_arrays([pa.array(np.diff(bounds).astype(np.int32)), pa.array(set_keys(hashes, bounds)), bitmaps(hashes, bounds, NARROW), bitmaps(hashes, bounds, WIDE)], names=["size", "set", "narrow", "wide"]))
        return pa.concat_arrays(out)

    return signature


def _least_hashes(words_each: int, percent: int):
    """The hashes by which sets may meet; of equal sets that a task meets, only the first one gives any."""

    def postings(batches):
        forget_encoders()
        given: set[int] = set()
        for batch in batches:
            for _, rows, hashes, bounds in shingle_sets(batch.column(0), words_each):
                keys = set_keys(hashes, bounds)
                new = np.zeros(rows, bool)
                new[np.unique(keys, return_index=True)[1]] = True
                new &= [key not in given for key in keys.tolist()]
                if len(given) > GIVEN_SETS:
                    given.clear()
                given.update(keys[new].tolist())
                size = np.diff(bounds)
                needed = size - -(-percent * size // 100) + 1
                taken = np.where(new & (size > 0), np.minimum(needed + _spare(size), size), 0)
                row = np.repeat(np.arange(rows), taken)
                yield pa.RecordBatch.from_arrays([
                    pa.array(hashes[bounds[row] + runs(taken)].view(np.int64)), pa.array(keys[row]), pa.array(size[row].astype(np.int32)),
                ], names=["hash", "set", "size"])

    return postings


def _shared(batches):
    """Over rows sorted by hash and set: leave out what only one set has (but for the ends of a batch)."""
    for batch in batches:
        if not batch.num_rows:
            continue
        key, owner = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        new = np.append(True, (key[1:] != key[:-1]) | (owner[1:] != owner[:-1]))
        batch, key = batch.filter(pa.array(new)), key[new]
        same = key[1:] == key[:-1]
        yield batch.filter(pa.array(np.append(False, same) | np.append(same, False) | (key == key[0]) | (key == key[-1])))


def _tiles(batches):
    """Cut a stream sorted by its first column into tables of whole groups."""
    held = []
    for batch in batches:
        if not batch.num_rows:
            continue
        key = batch.column(0).to_numpy()
        cut = int(np.searchsorted(key, key[-1], "left"))
        if held and held[-1].column(0)[-1].as_py() != key[-1] or cut:
            held.append(batch.slice(0, cut))
            yield pa.Table.from_batches(held).combine_chunks()
            held = []
        held.append(batch.slice(cut))
    if held:
        yield pa.Table.from_batches(held).combine_chunks()


class _Signatures:
    """Sizes and bitmaps of the sets in a table, to bound similarities from above."""

    def __init__(self, sizes: np.ndarray, bitmaps: pa.Array, each: int):
        self.sizes = sizes.astype(np.int64)
        self.width = bitmap_width(self.sizes, each)
        cuts = np.frombuffer(bitmaps.buffers()[1], np.int32)[bitmaps.offset: bitmaps.offset + len(bitmaps) + 1]
        data = np.frombuffer(bitmaps.buffers()[2], np.uint8)
        self.place, self.own, self.folded = np.zeros(len(sizes), np.int64), {}, {}
        for width in np.unique(self.width):
            rows = np.flatnonzero(self.width == width)
            self.place[rows] = np.arange(len(rows))
            self.own[width] = data[cuts[rows][:, None] + np.arange(width // 8)].view("<u8")
            if width > 64:
                half = width // 128
                self.folded[width] = self.own[width][:, :half] | self.own[width][:, half:]

    def may_link(self, a: np.ndarray, b: np.ndarray, percent: int) -> np.ndarray:
        """Which pairs of rows (a, b) size and signature allow to be similar."""
        a, b = np.where(self.sizes[a] <= self.sizes[b], a, b), np.where(self.sizes[a] <= self.sizes[b], b, a)
        fits = np.flatnonzero((100 * self.sizes[a] >= percent * self.sizes[b]) & (self.width[b] <= 2 * self.width[a]))
        out = np.zeros(len(a), dtype=bool)
        for width in np.unique(self.width[a[fits]]):
            for wider, bits in ((width, self.own), (2 * width, self.folded)):
                at = fits[(self.width[a[fits]] == width) & (self.width[b[fits]] == wider)]
                if not len(at):
                    continue
                step = max(1, COMPARED_BYTES * 8 // int(width))
                for part in (at[i: i + step] for i in range(0, len(at), step)):
                    x, y = a[part], b[part]
                    differing = np.bitwise_count(self.own[width][self.place[x]] ^ bits[wider][self.place[y]]).sum(axis=1, dtype=np.int64)
                    total = self.sizes[x] + self.sizes[y]
                    # Differing bits come from differing shingles, so at most this many are in both sets.
                    overlap = (total - differing) // 2
                    out[part] = 100 * overlap >= percent * (total - overlap)
        return out


def _met_before(leading: np.ndarray, a: np.ndarray, b: np.ndarray, tile: np.ndarray) -> np.ndarray:
    """Which pairs of rows (a, b) share a tile of smaller hash, as far as their first tiles tell."""
    x, y = leading[a], leading[b]
    return ((x[:, :, None] == y[:, None, :]) & (x < tile[:, None])[:, :, None]).any(axis=(1, 2))


def _candidates(percent: int, turn: int, last: bool):
    """Pairs of sets in each tile (hash, set, size, bits, group) that may be similar.

    Turn 0 has all pairs of the small tiles. In a large tile, every turn takes sets as
    representatives until each other one may be similar to one of them; the last turn instead has
    all pairs. Pairs that are in one group by now are left out. The last turn also leaves a pair
    to the first tile that both sets have among their ``leading`` ones: if that tile is large, the
    pair is given there, and if it is small, turn 0 has judged it.
    """

    def pairs(batches):
        forget_encoders()
        for table in _tiles(batches):
            key, owner, size, group = (table.column(c).to_numpy() for c in (0, 1, 2, 4))
            signs = _Signatures(size, table.column(3).combine_chunks(), WIDE if turn else NARROW)
            if last:
                leading = table.column(5).combine_chunks().flatten().to_numpy().reshape(-1, LEADING)
            cuts = np.append(np.flatnonzero(np.append(True, key[1:] != key[:-1])), len(key))
            tile = np.diff(cuts)
            left, right = [], []

            def compare(a: np.ndarray, b: np.ndarray) -> np.ndarray:
                found = signs.may_link(a, b, percent)
                if last:
                    found[found] = ~_met_before(leading, a[found], b[found], key[a[found]])
                left.append(owner[a[found]])
                right.append(owner[b[found]])
                return found

            if turn == 0:
                after = np.repeat(cuts[1:], tile) - np.arange(len(key)) - 1
                after[np.repeat(tile, tile) > SMALL_TILE] = 0
                first = np.repeat(np.arange(len(key)), after)
                compare(first, first + 1 + runs(after))
            for start, end in zip(cuts[:-1][tile > SMALL_TILE], cuts[1:][tile > SMALL_TILE]):
                rest = np.arange(start, end)
                if not last:
                    rest = rest[np.argsort(mix(owner[rest].view(np.uint64) + np.uint64(turn)))]
                    while len(rest) > 1:
                        head, rest = rest[0], rest[1:]
                        apart = np.flatnonzero(group[rest] != group[head])
                        rest = np.delete(rest, apart[compare(np.full(len(apart), head), rest[apart])])
                    continue
                _, of, count = np.unique(group[rest], return_inverse=True, return_counts=True)
                most = of == count.argmax()
                for i in np.flatnonzero(~most):
                    others = rest[(of != of[i]) & (most | (rest > rest[i]))]
                    compare(np.full(len(others), rest[i]), others)
            x, y = np.concatenate(left or [owner[:0]]), np.concatenate(right or [owner[:0]])
            both = np.unique(np.stack([np.minimum(x, y), np.maximum(x, y)])[:, x != y], axis=1)
            if both.shape[1]:
                yield pa.RecordBatch.from_arrays([pa.array(both[0]), pa.array(both[1])], names=["a", "b"])

    return pairs


def similar_texts(a: Column, b: Column, words_each: int, percent: int) -> Column:
    """Whether the shingle sets of two texts are similar, by their exact intersection."""

    @F.arrow_udf("boolean")
    def similar(left: pa.Array, right: pa.Array) -> pa.Array:
        forget_encoders()
        out = []
        for first in range(0, len(left), 256):
            sets = []
            for texts in (left, right):
                parts = [(h, np.diff(b)) for _, _, h, b in shingle_sets(texts.slice(first, 256), words_each)]
                size = np.concatenate([x[1] for x in parts])
                sets.append((np.concatenate([x[0] for x in parts]), size, np.repeat(np.arange(len(size)), size)))
            hashes, owner = np.concatenate([sets[0][0], sets[1][0]]), np.concatenate([sets[0][2], sets[1][2]])
            order = np.lexsort((hashes, owner))
            hashes, owner = hashes[order], owner[order]
            both = owner[1:][(hashes[1:] == hashes[:-1]) & (owner[1:] == owner[:-1])]
            common = np.bincount(both, minlength=len(sets[0][1]))
            out.append(100 * common >= percent * (sets[0][1] + sets[1][1] - common))
        return pa.array(np.concatenate(out) if out else np.empty(0, bool))

    return similar(a, b)


def similar_groups(docs: DataFrame, key: str = "doc_id", text: str = "text", words_each: int = 5, percent: int = 75) -> DataFrame:
    """The group of every document: its key, ``n_shingles``, ``component_id`` and ``text_hash``.

    Documents link when ``100 * intersection >= percent * union`` of their sets of shingles of
    ``words_each`` words; ``component_id`` is the smallest key reachable by links, itself
    included. Documents without words (or NULL) link with nothing. Rows repeating a key are
    judged one by one. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "similar")
    stored = scratch.store

    source = docs.select(F.col(key).alias("id"), F.col(text).cast("string").alias("text"))
    signed = stored(source.select("id", F.xxhash64("text").alias("text_hash"), _signatures(words_each)(F.col("text")).alias("s")).select("id", "text_hash", "s.*"), "signed")
    # Equal sets are one set from here on, standing for all their documents.
    sets = stored(signed.where("size > 0").groupBy("set").agg(F.min(F.struct("id", "text_hash")).alias("one"), F.first("narrow").alias("narrow"), F.first("wide").alias("wide")).select("set", "one.*", "narrow", "wide"), "sets")

    postings = source.select("text").mapInArrow(_least_hashes(words_each, percent), "hash long, set long, size int")
    shared = stored(postings.repartition("hash").sortWithinPartitions("hash", "set").mapInArrow(_shared, postings.schema), "shared")
    common = shared.groupBy("hash").agg(F.count(F.lit(1)).alias("sets")).where("sets > 1")
    ranked = shared.join(common, "hash").selectExpr("*", "row_number() OVER (PARTITION BY set ORDER BY sets DESC, hash) AS place")
    # A set may leave as many as the smallest set similar to it has taken beyond need: of the
    # hashes that two similar sets share, the rarest then stays in both.
    partner = ranked.withColumn("partner", F.expr(f"ceil(size * {percent} / 100)"))
    tiles = stored(partner.where(f"place > least(partner div 32 + 4, ceil(partner * {percent} / 100) - 1)").select("hash", "set", "size"), "tiles")
    scratch.drop("shared")

    def linked(rows: DataFrame, turn: int, last: bool = False) -> DataFrame:
        name = f"turn-{turn}"
        signs, columns = sets.select("set", F.col("wide" if turn else "narrow").alias("bits")), ["hash", "set", "size", "bits", "group"]
        if last:
            first = f"slice(concat(array_sort(collect_list(hash)), array_repeat({2**63 - 1}L, {LEADING})), 1, {LEADING})"
            signs, columns = signs.join(tiles.groupBy("set").agg(F.expr(first).alias("leading")), "set"), [*columns, "leading"]
        ordered = rows.join(signs, "set").select(columns).repartition("hash").sortWithinPartitions("hash", "size", "set")
        pairs = stored(ordered.mapInArrow(_candidates(percent, turn, last), "a long, b long").distinct(), f"{name}-pairs")
        wanted = pairs.select(F.explode(F.array("a", "b")).alias("set")).distinct().join(sets, "set").select("set", "id", "text_hash")
        hashed = source.select(F.col("id").alias("own"), F.xxhash64("text").alias("own_hash"), "text")
        found = hashed.join(wanted, F.col("own").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("text_hash")))
        texts = stored(found.select("set", "text").dropDuplicates(["set"]), f"{name}-texts")
        sides = pairs.join(texts.toDF("a", "left"), "a").join(texts.toDF("b", "right"), "b")
        links = stored(sides.where(similar_texts(F.col("left"), F.col("right"), words_each, percent)).select("a", "b"), f"{name}-links")
        scratch.drop(f"{name}-pairs", f"{name}-texts")
        return links

    links = linked(tiles.withColumn("group", F.col("set")), 0)
    groups = connected_components(links)
    for turn in range(1, TURNS + 1):
        grouped = tiles.join(groups, tiles["set"] == groups["node"], "left").select("hash", "set", "size", F.coalesce("component", "set").alias("group"))
        apart = grouped.groupBy("hash").agg(F.count(F.lit(1)).alias("n"), F.min("group").alias("low"), F.max("group").alias("high")).where(f"n > {SMALL_TILE} AND low < high").select("hash")
        # Stored first: Spark would drop the repartitioning by hash after a join on it, and may then
        # read that join's shuffle locally, which tears tiles apart.
        rows = stored(grouped.join(apart, "hash", "left_semi"), f"turn-{turn}-rows")
        more = linked(rows, turn, last=turn == TURNS)
        scratch.drop(f"turn-{turn}-rows")
        if not more.isEmpty():
            links = links.union(more)
            groups = connected_components(links)

    grouped = signed.join(groups, signed["set"] == groups["node"], "left")
    members = stored(grouped.select("id", "text_hash", "size", F.coalesce("component", "set").alias("group")), "members")
    scratch.drop_all_but("members")
    smallest = members.where("size > 0").groupBy("group").agg(F.min("id").alias("smallest"))
    found = members.join(smallest, "group", "left")
    own = F.when(F.col("size") > 0, F.col("smallest"))
    return found.select(F.col("id").alias(key), F.col("size").cast("long").alias("n_shingles"), F.coalesce(own, "id").alias("component_id"), "text_hash")


def keep_one_per_group(docs: DataFrame, key: str = "doc_id", text: str = "text", **options) -> DataFrame:
    """The documents without near-duplicates: of each group, the one with the smallest key stays.

    Of rows repeating both key and text, one stays. Rows with a NULL key all stay.
    """
    groups = similar_groups(docs, key, text, **options)
    folder = new_work_dir(docs.sparkSession, "groups")
    groups.select(F.col(key).alias("__key"), F.col("text_hash").alias("__hash"), (F.col("component_id") == F.col(key)).alias("first")).write.parquet(folder)
    groups = docs.sparkSession.read.parquet(folder)
    gone = groups.where("NOT first").select("__key", "__hash")
    kept = docs.join(gone, (docs[key] == gone["__key"]) & (F.xxhash64(docs[text]) == gone["__hash"]), "left_anti")
    repeated = groups.where("first").groupBy("__key", "__hash").count().where("count > 1")
    return kept if repeated.isEmpty() else kept.where(F.col(key).isNotNull()).dropDuplicates([key, text]).unionByName(kept.where(F.col(key).isNull()))
