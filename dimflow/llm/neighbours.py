"""Approximate nearest neighbours with forests of hash-prefix trees.

Each tree gives every vector a long bit string: the sides of random hyperplanes it lies on. A
tree is the sorted array of its strings; a shared prefix means closeness. A query descends to the
place of its own string, where the longest prefix matches are, and ascends from there in all trees
at once: the prefix is shortened until the trees offer enough candidates. Their exact distances
then give the nearest ones.

Every task plants a forest for each run of its vectors and searches it for all queries, which are
broadcast in blocks of bounded size; only the few nearest of each forest are shuffled. Equal
vectors are one entry, so a vector that a third of all rows share costs no more than another.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dimflow.session import new_work_dir

BITS = 62
#: Vectors of one forest, and queries that are broadcast at once.
FOREST_ROWS = 50_000
QUERY_ROWS = 20_000


def usable(vector: Column) -> Column:
    """Whether a vector has components, all finite, and is not zero."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf"))
    return F.coalesce(F.forall(vector, finite) & F.exists(vector, lambda x: x != 0), F.lit(False))


class Forest:
    """Sorted arrays of bit strings over some vectors; each hyperplane has half of them on either side."""

    def __init__(self, vectors: np.ndarray, trees: int, seed: int):
        self.vectors, self.trees = vectors, trees
        self.planes = np.random.default_rng([seed, vectors.shape[1]]).standard_normal((vectors.shape[1], trees * BITS))
        sides = np.empty((trees * BITS, len(vectors)), dtype=bool)
        self.offsets = np.empty(trees * BITS)
        for i in range(0, trees * BITS, BITS):
            along = vectors @ self.planes[:, i: i + BITS]
            self.offsets[i: i + BITS] = np.median(along, axis=0)
            sides[i: i + BITS] = (along > self.offsets[i: i + BITS]).T
        strings = self._strings(sides)
        self.order = np.argsort(strings, axis=1, kind="stable")
        self.strings = np.take_along_axis(strings, self.order, axis=1)

    def _strings(self, sides: np.ndarray) -> np.ndarray:
        out = np.zeros((self.trees, sides.shape[1]), dtype=np.int64)
        for bit in range(BITS):
            out = (out << 1) | sides[bit::BITS]
        return out

    def candidates(self, queries: np.ndarray, wanted: int):
        """For each query, entries whose strings share the longest prefixes with it, ``wanted`` or more
        counted over all trees, or everything."""
        own = self._strings((queries @ self.planes > self.offsets).T)
        low, high = np.zeros((2, self.trees, len(queries)), dtype=np.int64)
        open_ = np.arange(len(queries))
        for free in range(max(0, BITS - 2 * len(self.vectors).bit_length()), BITS + 1):
            first = own[:, open_] >> free << free
            for t in range(self.trees):
                low[t, open_] = np.searchsorted(self.strings[t], first[t], "left")
                high[t, open_] = np.searchsorted(self.strings[t], first[t] + (1 << free) - 1, "right")
            open_ = open_[(high - low)[:, open_].sum(axis=0) < wanted]
            if not len(open_):
                break
        for q in range(len(queries)):
            near = np.zeros(len(self.vectors), dtype=bool)
            for t in range(self.trees):
                near[self.order[t, low[t, q]: high[t, q]]] = True
            yield np.flatnonzero(near)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _by_size(rows: pa.Table, column: str):
    sizes = rows.column(column).combine_chunks().value_lengths().to_numpy()
    for size in np.unique(sizes):
        yield int(size), rows.filter(pa.array(sizes == size)).combine_chunks()


def _search(shipped, k: int, trees: int, share: float, least: int, seed: int):
    """Over entries (entry, v, least): the k nearest entries of each forest for every query."""

    def search(batches):
        held, count = [], 0

        def forest_rows():
            for size, rows in _by_size(pa.Table.from_batches(held), "v"):
                asked, queries = shipped.value.get(size, (None, None))
                if asked is None:
                    continue
                vectors = _matrix(rows.column("v").combine_chunks())
                entry, smallest = rows.column("entry").to_numpy(), rows.column("least").to_numpy()
                forest = Forest(vectors, trees, seed)
                found = []
                for q, near in enumerate(forest.candidates(queries, max(least, int(share * len(vectors))))):
                    near = near[entry[near] != asked[q]]
                    score = np.sqrt(((vectors[near] - queries[q]) ** 2).sum(axis=1))
                    best = np.lexsort((smallest[near], score))[:k] if len(near) <= 4 * k else _smallest(score, smallest[near], k)
                    found.append((np.full(len(best), asked[q]), entry[near[best]], smallest[near[best]], score[best]))
                if found:
                    yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found)], names=["query", "entry", "least", "score"])

        for batch in batches:
            held.append(batch)
            count += batch.num_rows
            if count >= FOREST_ROWS:
                yield from forest_rows()
                held, count = [], 0
        if count:
            yield from forest_rows()

    return search


def _smallest(score: np.ndarray, tie: np.ndarray, k: int) -> np.ndarray:
    """Positions of the k smallest scores in order, ties by ``tie``."""
    within = np.flatnonzero(score <= np.partition(score, k - 1)[k - 1])
    return within[np.lexsort((tie[within], score[within]))[:k]]


def nearest_neighbours(
    vectors: DataFrame, queries: Column, k: int = 10, key: str = "vec_id", vector: str = "embedding",
    trees: int = 48, share: float = 0.5, least: int = 5_000, seed: int = 7,
) -> DataFrame:
    """The ``k`` nearest rows found for every row that fits the condition ``queries``.

    Returns query_id, rank (from 1), the key (an integer column) and ``score``, the Euclidean
    distance in double precision; ties go to the smaller key. A row is never its own neighbour. In
    each forest a query ascends until the trees together offer ``least`` candidates and ``share``
    times the forest's vectors, repeats counted. The defaults are made for vectors without any
    clusters; clustered ones need a smaller share. Vectors that are NULL, empty, zero or hold a
    NULL or non-finite component take no part, vectors of different sizes never meet, and rows
    with a NULL key are left out. If there are fewer than ``k`` candidates, all are returned.
    """
    spark, folder = vectors.sparkSession, new_work_dir(vectors.sparkSession, "neighbours")
    whole = vectors.select(F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"), F.coalesce(queries, F.lit(False)).alias("asked"))
    whole = whole.where(usable(F.col("v")) & F.col("id").isNotNull())
    # Equal vectors share an entry; only the k + 1 smallest keys of an entry can be among the nearest.
    entries = whole.groupBy("v").agg(F.max("asked").alias("query"), F.min("id").cast("long").alias("least"))
    entries.withColumn("entry", F.monotonically_increasing_id()).write.parquet(f"{folder}/entries")
    entries = spark.read.parquet(f"{folder}/entries")
    ranked = whole.selectExpr("id", "v", "row_number() OVER (PARTITION BY v ORDER BY id) AS n").where(F.col("n") <= k + 1)
    members = ranked.join(entries.select("v", "entry"), "v").select("entry", "id")

    searched = False
    for block in _query_blocks(entries):
        found = entries.select("entry", "v", "least").mapInArrow(_search(spark.sparkContext.broadcast(block), k, trees, share, least, seed), "query long, entry long, least long, score double")
        best = found.selectExpr("query", "entry", "score", "row_number() OVER (PARTITION BY query ORDER BY score, least) AS n").where(F.col("n") <= k).drop("n")
        best.write.mode("append").parquet(f"{folder}/found")
        searched = True
    best = spark.read.parquet(f"{folder}/found") if searched else spark.createDataFrame([], "query long, entry long, score double")
    own = entries.where("query").select(F.col("entry").alias("query"), "entry", F.lit(0.0).alias("score"))
    near = best.unionByName(own).join(members, "entry").select("query", "id", "score")
    # One short list per entry answers all its queries; k + 1 rows, as a query leaves itself out.
    lists = near.selectExpr("query", "id", "score", "row_number() OVER (PARTITION BY query ORDER BY score, id) AS n").where(F.col("n") <= k + 1)
    lists = lists.groupBy("query").agg(F.sort_array(F.collect_list(F.struct("score", "id"))).alias("near"))
    questions = whole.where("asked").select("id", "v").join(entries.select("v", F.col("entry").alias("query")), "v").select("id", "query")
    others = F.expr(f"slice(filter(near, (x, i) -> i != coalesce(array_position(transform(near, y -> y.id), id), 0) - 1), 1, {k})")
    answers = questions.join(lists, "query").select(F.col("id").alias("query_id"), F.posexplode(others))
    return answers.select("query_id", (F.col("pos") + 1).cast("int").alias("rank"), F.col("col.id").alias(key), F.col("col.score").alias("score"))


def _query_blocks(entries: DataFrame):
    """Blocks {vector size: (entries, matrix)} of bounded size, read one after another."""
    block: dict[int, list] = {}
    count = 0

    def packed():
        return {size: (np.array([e for e, _ in rows]), np.array([v for _, v in rows], dtype=np.float64)) for size, rows in block.items()}

    for row in entries.where("query").select("entry", "v").toLocalIterator():
        block.setdefault(len(row["v"]), []).append((row["entry"], row["v"]))
        count += 1
        if count == QUERY_ROWS:
            yield packed()
            block, count = {}, 0
    if count:
        yield packed()
