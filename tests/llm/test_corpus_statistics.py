"""Source wording, SimHash groups and whitening against brute force, on small rows made up for the tests."""

import random
import re
from collections import Counter

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from dimflow.llm import divergence, simhash, whitening

WORDS = ["alpha", "Beta", "naïve", "ÉTÉ", "x1y", "don't", "gamma-ray", "日本", "of", "OF", "the"]


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def worded(spark):
    rng, rows = random.Random(3), []
    for i in range(400):
        lang, source = rng.choice(["en", "de", "", None]), rng.choice(["a", "a", "a", "b", "c", None])
        rows.append((i, " ".join(rng.choices(WORDS, range(1, len(WORDS) + 1), k=rng.choice([0, 3, 40]))), lang, source, "extra"))
    rows += [(1, None, "en", "silent", None), (2, "12 -- 34", "xx", "a", None), (3, "word", "xx", "b", None), (4, "alpha " * 60_000, "de", "b", None)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, value string").repartition(5).checkpoint()


def _wording(docs, least, top):
    """All sources compared term by term, with Python's unbounded integers."""
    held, counts, want = {}, {}, set()
    for r in docs.collect():
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", _lower(r["text"]))
        held.setdefault(r["lang"] or "", Counter()).update(set(terms))
        counts.setdefault((r["lang"] or "", r["source"] or ""), Counter()).update(terms)
    for lang in held:
        kept = [t for t, n in held[lang].items() if n >= least]

        def p(count):
            total = sum(count[t] for t in kept) + 5 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 5) // total for t in kept}

        own = {s: p(c) for (l, s), c in counts.items() if l == lang}
        whole = p(sum((c for (l, _), c in counts.items() if l == lang), Counter()))
        for s, q in own.items():
            pairs = [(-sum(abs(q[t] - other[t]) for t in kept), o.encode()) for o, other in own.items() if o != s]
            terms = [(whole[t] - q[t], t.encode()) for t in kept if counts[lang, s][t] and q[t] > whole[t]]
            for part, rows in (("pair", sorted(pairs)), ("term", sorted(terms)[:top])):
                want |= {(lang, s, part, item.decode(), -value, rank) for rank, (value, item) in enumerate(rows, 1)}
    return want


@pytest.mark.parametrize("least, top, held", [(30, 50, 500_000), (2, 3, 40), (10**6, 5, 500_000)])
def test_source_divergence(worded, monkeypatch, least, top, held):
    monkeypatch.setattr(divergence, "HELD_ROWS", held)
    got = divergence.source_divergence(worded, least_docs=least, top=top)
    assert {tuple(r) for r in got.collect()} == _wording(worded, least, top)


def test_source_divergence_in_blocks_of_sources(worded, monkeypatch):
    monkeypatch.setattr(divergence, "HELD_SUMS", 7)
    assert {tuple(r) for r in divergence.source_divergence(worded).collect()} == _wording(worded, 30, 50)


def test_smoothed_is_exact_for_large_counts():
    count, total = np.array([10**14, 7]), np.array([9 * 10**14, 10**14 + 1])
    want = [1 + 10**9 * (int(c) + 5) // (int(t) + 5 * 10**6) for c, t in zip(count, total)]
    assert divergence.smoothed(count, total, 10**6, 5).tolist() == want


def _fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", _lower(text))
    shingles = [" ".join(words[i: i + 3]) for i in range(max(len(words) - 2, min(len(words), 1)))]
    hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(prints, apart):
    group = list(range(len(prints)))
    for _ in prints:
        for i, a in enumerate(prints):
            for j, b in enumerate(prints):
                if (a ^ b).bit_count() <= apart:
                    group[i] = group[j] = min(group[i], group[j])
    return group


def test_simhash_groups(spark):
    rng, texts = random.Random(4), []
    for i in range(60):
        words = rng.choices(WORDS, k=rng.choice([1, 2, 5, 150]))
        if i % 3 and texts:
            words = rng.choice(texts).split(" ")
            words[rng.randrange(len(words))] = "changed"
        texts.append(" ".join(words))
    texts += [None, "", " \t", texts[5], texts[5].upper(), "a  b\n\nc\x0bd ", "word " * 100_000]
    rows = [(i, t, "kept out") for i, t in enumerate(texts)]
    docs = spark.createDataFrame([*rows, (3, texts[3], ""), (None, texts[3], "")], "doc_id long, text string, fingerprint string").repartition(3)
    prints = [_fingerprint(t) for t in texts]
    want = {(i, f"{prints[i]:016x}", g) for i, g in enumerate(_groups(prints, 2))}
    got = {tuple(r) for r in simhash.simhash_groups(docs).collect()}
    assert {r for r in got if r[0] is not None} == want
    assert [r[2] for r in got if r[0] is None] == [next(g for i, _, g in want if i == 3)]
    assert simhash.simhash_groups(docs.limit(0)).count() == 0


@pytest.mark.parametrize("apart, large", [(1, 4096), (2, 4096), (2, 20), (3, 4096)])
def test_close_fingerprints_lose_no_pair(spark, monkeypatch, apart, large):
    """Clusters of fingerprints that differ in few bits, in tiles of every size."""
    monkeypatch.setattr(simhash, "LARGE_TILE", large)
    rng = random.Random(apart)
    prints = {rng.getrandbits(64) for _ in range(40)} | {0, (1 << 64) - 1}
    for base in list(prints)[:4]:
        prints |= {base ^ sum(1 << b for b in rng.sample(range(64), rng.choice([1, 2, 3, 4, 5]))) for _ in range(60)}
    prints = sorted(prints)
    signed = [p - (1 << 64) if p >> 63 else p for p in prints]
    table = spark.createDataFrame([(p,) for p in signed], "print long")
    links = simhash.close_fingerprints(table, simhash.Scratch(spark, "test"), apart).collect()
    at = {p: i for i, p in enumerate(signed)}
    group = list(range(len(prints)))
    for _ in range(len(prints)):
        before = list(group)
        for r in links:
            group[at[r["a"]]] = group[at[r["b"]]] = min(group[at[r["a"]]], group[at[r["b"]]])
        if before == group:
            break
    values, want = np.array(prints, dtype=np.uint64), np.arange(len(prints))
    while True:
        new = np.array([want[np.bitwise_count(values ^ v) <= apart].min() for v in values])
        if (new == want).all():
            break
        want = new
    assert group == want.tolist()


@pytest.mark.parametrize("scale", [np.ones(12), 10.0 ** -np.arange(12), np.array([1] * 6 + [0] * 6)])
def test_principal_directions(scale):
    matrix = np.linalg.qr(np.random.default_rng(2).standard_normal((50, 12)) * scale, mode="r")
    values, directions = whitening.principal_directions(matrix, 8)
    want = np.linalg.svd(matrix)[1]
    wanted = min(8, int((scale > 0).sum()))
    assert np.allclose(np.sqrt(values), want[:wanted], rtol=1e-7) and len(values) == wanted
    assert np.allclose(directions.T @ directions, np.eye(wanted), atol=1e-9)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12 * want[0] ** 2)


def test_principal_directions_of_equal_values():
    turned = np.linalg.qr(np.random.default_rng(3).standard_normal((9, 9)))[0]
    matrix = np.diag([3.0, 3, 3, 2, 1, 1, 1, 1, 0]) @ turned
    values, directions = whitening.principal_directions(matrix, 7)
    assert np.allclose(values, [9, 9, 9, 4, 1, 1, 1])
    assert np.allclose(directions.T @ directions, np.eye(7), atol=1e-12)
    assert np.allclose(matrix.T @ (matrix @ directions), directions * values, atol=1e-12)


def test_whiten(spark):
    rng = np.random.default_rng(5)
    rows = [(i, v.tolist(), 1) for i, v in enumerate(rng.standard_normal((80, 6)) @ rng.standard_normal((6, 6)))]
    rows += [(100 + i, rows[0][1], 1) for i in range(30)] + [(0, rows[1][1], 2), (None, rows[2][1], 2)]
    left_out = [(200, None, 1), (201, [], 1), (202, [1.0] * 5 + [None], 1), (203, [1.0] * 5 + [float("nan")], 1), (204, [float("inf")] * 6, 1), (205, [1.0, 2.0], 1)]
    table = spark.createDataFrame(rows + left_out, "vec_id long, embedding array<double>, n int").repartition(4)
    got = whitening.whiten(table, components=4).toPandas()
    x = np.floor(np.array([v for _, v, _ in rows]) * 64).astype(np.int64) + 1_000_000
    fit = np.unique(x, axis=0)
    n, total = len(fit), fit.sum(axis=0)
    values, vectors = np.linalg.eigh(np.cov(fit.T, bias=True))
    want = ((x * n - total) / n @ vectors / np.sqrt(values))[:, ::-1][:, :4]
    assert len(got) == 4 * len(rows) and set(got["n"]) == {n} and got["identity_error"].max() < 1e-9
    assert sorted(got["deviation"]) == sorted(np.repeat(np.square(x * n - total).sum(axis=1), 4))
    assert np.allclose(got.groupby("component")["explained"].first(), values[::-1][:4] / values.sum())
    for c in range(4):
        one = got[(got["component"] == c + 1) & got["vec_id"].between(1, 199)].sort_values("vec_id")["whitened"].to_numpy()
        mine = want[1:110, c]
        assert min(np.abs(one - mine).max(), np.abs(one + mine).max()) < 1e-8


def test_whiten_without_variance(spark):
    schema = "vec_id long, embedding array<float>"
    assert whitening.whiten(spark.createDataFrame([], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 2.0])], schema)).count() == 0
    assert whitening.whiten(spark.createDataFrame([(1, [1.0, 2.0]), (2, [1.0, 3.0])], schema)).select(F.abs("whitened")).distinct().count() == 1
