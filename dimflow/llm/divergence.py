"""How the wording of each source differs from the other sources of its language.

1. Every partition folds whole documents into *stripes*: per language and term, the number of
   documents holding it and its occurrences by source. Stripes are spilled to the shuffle when they
   grow beyond a bound, so a task's memory does not depend on its share of the documents.
2. Stripes of one term are merged by key. A very common term has one stripe per spill, not one row
   per document. Terms in too few documents of their language are left out.
3. Each merged stripe directly gives its share of all divergences. Sums over terms are kept in the
   task, for a block of sources at a time; only their totals are shuffled.

All arithmetic is on integers, so results do not depend on how the data is split.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.scratch import Scratch
from dimflow.llm.words import lower_ascii, text_slices, word_edges, word_table

#: ASCII letters and all non-ASCII characters.
LETTERS = word_table([*range(0x00, 0x41), *range(0x5B, 0x61), *range(0x7B, 0x80)])
#: Rows (language, source, term) that a task holds before it spills its stripes.
HELD_ROWS = 500_000
#: Probabilities are whole multiples of one part in this many.
SCALE_DIGITS, STEP = 3, 1000
#: Numbers held at once while summing over pairs of sources.
HELD_SUMS = 1 << 22

_STRIPES = "lang string, term string, docs long, counts array<struct<source:string,n:long>>"


def term_counts(texts: pa.Array, group: np.ndarray):
    """Yield (group, term, documents, occurrences) arrays of runs of texts; a text without terms gives none."""
    for first, rows, data, offsets in text_slices(texts):
        data = lower_ascii(data)
        start, end = word_edges(data, offsets, LETTERS)
        if not len(start):
            continue
        # Words and the gaps between them alternate in one string array over the same bytes.
        cuts = np.append(np.stack([start, end], axis=1).ravel(), len(data)).astype(np.int64)
        parts = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts), pa.py_buffer(data))
        coded = pc.dictionary_encode(parts.take(pa.array(np.arange(0, len(cuts) - 1, 2))))
        code, doc = coded.indices.to_numpy().astype(np.int64), np.searchsorted(offsets, start, "right") - 1
        pairs, n = np.unique(code * rows + doc, return_counts=True)
        code, own = pairs // rows, group[first + pairs % rows]
        order = np.lexsort((own, code))
        code, own, n = code[order], own[order], n[order]
        head = np.flatnonzero(np.append(True, (code[1:] != code[:-1]) | (own[1:] != own[:-1])))
        yield own[head], coded.dictionary.take(pa.array(code[head])), np.diff(np.append(head, len(code))), np.add.reduceat(n, head)


def _stripes(held: pa.Table) -> pa.RecordBatch:
    """One row per language and term from a table with one row per language, source and term."""
    held = held.sort_by([("lang", "ascending"), ("term", "ascending")]).combine_chunks()
    lang, term = held["lang"].combine_chunks(), held["term"].combine_chunks()
    new = np.ones(len(term), dtype=bool)
    if len(term) > 1:
        new[1:] = pc.or_(pc.not_equal(lang[1:], lang[:-1]), pc.not_equal(term[1:], term[:-1])).to_numpy(zero_copy_only=False)
    head = np.flatnonzero(new)
    counts = pa.StructArray.from_arrays([held["source"].combine_chunks(), held["n"].combine_chunks()], names=["source", "n"])
    docs = np.add.reduceat(held["docs"].to_numpy(), head)
    return pa.RecordBatch.from_arrays([
        lang.take(pa.array(head)), term.take(pa.array(head)), pa.array(docs),
        pa.ListArray.from_arrays(pa.array(np.append(head, len(term)), pa.int32()), counts),
    ], names=["lang", "term", "docs", "counts"])


def _fold(held_rows: int):
    """Fold documents (text, lang, source) into stripes; the term '' only names the groups that occur."""

    def fold(batches):
        names = ["lang", "source", "term"]
        held, rows = [], 0

        def merged() -> pa.Table:
            found = pa.concat_tables(held).group_by(names).aggregate([("docs", "sum"), ("n", "sum")])
            return found.select([*names, "docs_sum", "n_sum"]).rename_columns([*names, "docs", "n"])

        for batch in batches:
            if not batch.num_rows:
                continue
            lang, source = (batch.column(i).dictionary_encode() for i in (1, 2))
            of = lang.indices.to_numpy().astype(np.int64) * len(source.dictionary) + source.indices.to_numpy()
            groups, group = np.unique(of, return_inverse=True)
            langs, sources = lang.dictionary.take(pa.array(groups // len(source.dictionary))), source.dictionary.take(pa.array(groups % len(source.dictionary)))
            zero = pa.array(np.zeros(len(groups), np.int64))
            held.append(pa.table([langs, sources, pa.array([""] * len(groups)), zero, zero], names=[*names, "docs", "n"]))
            for own, terms, docs, n in term_counts(batch.column(0), group):
                own = pa.array(own)
                held.append(pa.table([langs.take(own), sources.take(own), terms.cast(pa.string()), pa.array(docs.astype(np.int64)), pa.array(n.astype(np.int64))], names=[*names, "docs", "n"]))
                rows += len(own)
                if rows > held_rows:
                    held = [merged()]
                    rows = held[0].num_rows
                    if rows > held_rows // 2:
                        yield _stripes(held[0])
                        held, rows = [], 0
        if held:
            yield _stripes(merged())

    return fold


def smoothed(count: np.ndarray, total: np.ndarray, terms: int, added: int) -> np.ndarray:
    """1 + floor(10^9 * (count + added) / (total + added * terms)), by long division in steps of 1000.

    No step leaves 64 bits while a source has fewer than 9 * 10^15 occurrences.
    """
    whole = total + added * terms
    rest, out = count + added, np.zeros_like(count)
    for _ in range(SCALE_DIGITS):
        rest = rest * STEP
        out, rest = out * STEP + rest // whole, rest % whole
    return out + 1


def _divergences(added: int, held_sums: int):
    """Stripes (lang, term, counts, first, sources, totals, terms) -> each one's share of the results.

    ``first`` is the first source of the block whose pairs are summed for this row.
    """

    def shares(batches):
        at, sums, names = None, None, None

        def pairs():
            lang, first = at
            for i, row in enumerate(sums):
                other = np.flatnonzero(np.arange(len(names)) != first + i)
                n = len(other)
                yield pa.RecordBatch.from_arrays([
                    pa.array([lang] * n, pa.string()), pa.array([names[first + i].as_py()] * n, pa.string()), pa.array(["pair"] * n),
                    names.take(pa.array(other)), pa.array(row[other]),
                ], names=["lang", "source", "part", "item", "value"])

        for batch in batches:
            lang, first = batch.column(0).to_pylist(), batch.column(3).to_numpy()
            start = 0
            while start < batch.num_rows:
                end = start + 1
                while end < batch.num_rows and lang[end] == lang[start] and first[end] == first[start]:
                    end += 1
                one = batch.slice(start, 1)
                sources, totals, terms = one.column(4).flatten(), one.column(5).flatten().to_numpy(), one.column(6)[0].as_py()
                here = min(len(sources) - int(first[start]), max(1, held_sums // len(sources)))
                if at != (lang[start], int(first[start])):
                    if at is not None:
                        yield from pairs()
                    at, names, sums = (lang[start], int(first[start])), sources, np.zeros((here, len(sources)), np.int64)
                step = max(1, held_sums // len(sources))
                for a in range(start, end, step):
                    part = batch.slice(a, min(step, end - a))
                    counts, row = part.column(2), np.repeat(np.arange(part.num_rows), part.column(2).value_lengths().to_numpy())
                    dense = np.zeros((part.num_rows, len(sources)), np.int64)
                    dense[row, pc.index_in(counts.flatten().field(0), sources).to_numpy()] = counts.flatten().field(1).to_numpy()
                    p = smoothed(dense, totals, terms, added)
                    for i in range(here):
                        sums[i] += np.abs(p - p[:, [at[1] + i]]).sum(axis=0)
                    if at[1]:
                        continue
                    q = smoothed(dense.sum(axis=1), totals.sum(), terms, added)
                    row, column = np.nonzero((dense > 0) & (p > q[:, None]))
                    if len(row):
                        yield pa.RecordBatch.from_arrays([
                            pa.array([lang[start]] * len(row), pa.string()), sources.take(pa.array(column)), pa.array(["term"] * len(row)),
                            part.column(1).take(pa.array(row)), pa.array(p[row, column] - q[row]),
                        ], names=["lang", "source", "part", "item", "value"])
                start = end
        if at is not None:
            yield from pairs()

    return shares


def source_divergence(docs: DataFrame, text: str = "text", lang: str = "lang", source: str = "source", least_docs: int = 30, added: int = 5, top: int = 50) -> DataFrame:
    """Where the sources of each language differ, as ``lang, source, part, item, value, rank``.

    Terms are runs of ASCII letters (A-Z lower-cased) and non-ASCII characters; a language keeps
    those in at least ``least_docs`` of its documents. A kept term has the smoothed probability
    p = 1 + floor(10^9 * (n + added) / (N + added * V)) in a source and in the language, for n
    occurrences, N of all V kept terms. Part ``pair`` has, for every other source of the
    language, the sum of |p - q| over all kept terms. Part ``term`` has the ``top`` kept terms that
    the source uses more than its language, by p - q. Ranks follow the value, then the item.

    NULL texts, languages and sources count as ''. Repeated rows all count. A source without terms is compared like
    any other; without kept terms all its sums are 0. An empty table gives no rows. Other columns are not read.
    """
    scratch = Scratch(docs.sparkSession, "divergence")
    empty = lambda c: F.coalesce(F.col(c).cast("string"), F.lit(""))
    folded = docs.select(empty(text).alias("text"), empty(lang).alias("lang"), empty(source).alias("source")).mapInArrow(_fold(HELD_ROWS), _STRIPES)
    by_source = folded.repartition("lang", "term").selectExpr("lang", "term", "docs", "posexplode(counts) AS (at, c)")
    merged = by_source.groupBy("lang", "term", F.col("c.source").alias("source")).agg(F.sum(F.when(F.col("at") == 0, F.col("docs")).otherwise(0)).alias("docs"), F.sum("c.n").alias("n"))
    stripes = merged.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.collect_list(F.struct("source", "n")).alias("counts"))
    kept = scratch.store(stripes.where((F.col("docs") >= least_docs) | (F.col("term") == "")).select("lang", "term", "counts"), "stripes")

    # One row per language: its sources in order, with their occurrences of kept terms. Stored, so that
    # Spark knows its size and broadcasts it only if it is small.
    totals = kept.selectExpr("lang", "inline(counts)").groupBy("lang", "source").agg(F.sum("n").alias("n"))
    sources = totals.groupBy("lang").agg(F.array_sort(F.collect_list(F.struct("source", "n"))).alias("s"))
    terms = kept.groupBy("lang").agg(F.count_if(F.col("term") != "").alias("terms"))
    langs = scratch.store(sources.join(terms, "lang").selectExpr("lang", "s.source AS sources", "s.n AS totals", "terms"), "langs")
    block = F.greatest(F.lit(1), F.floor(F.lit(HELD_SUMS) / F.size("sources"))).cast("int")
    blocks = kept.where("term <> ''").join(langs, "lang").withColumn("first", F.explode(F.sequence(F.lit(0), F.size("sources") - 1, block)))
    rows = blocks.select("lang", "term", "counts", "first", "sources", "totals", "terms").sortWithinPartitions("lang", "first")
    shares = scratch.store(rows.mapInArrow(_divergences(added, HELD_SUMS), "lang string, source string, part string, item string, value long"), "shares")

    # Sources without any common term, and languages without kept terms, have sums of 0.
    pairs = langs.select("lang", F.explode("sources").alias("source"), "sources").select("lang", "source", F.lit("pair").alias("part"), F.explode("sources").alias("item"), F.lit(0).cast("long").alias("value"))
    summed = shares.where("part = 'pair'").union(pairs.where("source <> item")).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    ranked = "*", "row_number() OVER (PARTITION BY lang, source ORDER BY value DESC, item) AS rank"
    return summed.selectExpr(*ranked).union(shares.where("part = 'term'").selectExpr(*ranked).where(F.col("rank") <= top))
