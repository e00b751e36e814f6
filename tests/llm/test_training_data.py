"""The training-data operators against brute force, on small rows made up for the tests."""

import os
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from dimflow.llm import decontaminate, html_text, neighbours, packing, sharding, similar, substrings, token_files, tokens, toxicity, url_filter, words
from dimflow.llm.tokens import tokenizer_text

WORDS = [f"w{i}" for i in range(400)] + ["Été", "naïve", "a.b", "X-1"]
#: Words that tokenizers treat in a way of their own: capitals that become two characters, and names of special tokens.
TRICKY = ["in İstanbul today", "İ, İİ.", "a <|endoftext|> b", "x<|startoftext|>.", "ΣΑΣ, ς", "it's.", "e.g., this.", "end.\n\nNew", "1,000.5, 2."]


def _texts(seed=1, n=60):
    """Random texts with copies, near copies, shared passages, and odd ones."""
    rng = random.Random(seed)
    text = lambda k: " ".join(rng.choices(WORDS, k=k))
    passage, out = text(60), []
    for i in range(n):
        words = text(rng.choice([3, 30, 90, 200])).split(" ")
        if i % 5 == 0 and out:
            words = (rng.choice(out) or "x").split(" ")
            words[rng.randrange(len(words))] = "changed"
        if i % 7 == 0:
            words[len(words) // 2: len(words) // 2] = passage.split(" ")
        out.append(" ".join(words))
    return [*out, out[3], out[3].upper(), None, "", "  ", "one", "a  b\n\nc\t d ", text(9000), *TRICKY]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "mine") for i, t in enumerate(_texts())] + [(3, _texts()[3], "again"), (None, _texts()[4], "no key")]
    return spark.createDataFrame(rows, "doc_id long, text string, length string").repartition(3).checkpoint()


def _lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def _check_groups(docs):
    rows = [(r["doc_id"], re.findall(r"[^\x20\x09-\x0D]+", _lower(r["text"]))) for r in docs.where("doc_id IS NOT NULL").collect()]
    sets = [(i, {tuple(w[k: k + 5]) for k in range(max(len(w) - 4, min(len(w), 1)))}) for i, w in rows]
    links = [(i, j) for i, a in sets for j, b in sets if a and b and 100 * len(a & b) >= 75 * len(a | b)]
    group = {i: i for i, _ in sets}
    for _ in sets:
        for i, j in links:
            group[i] = group[j] = min(group[i], group[j])
    got = similar.similar_groups(docs).where("doc_id IS NOT NULL").collect()
    assert {(r["doc_id"], r["n_shingles"], r["component_id"]) for r in got} == {(i, len(s), group[i]) for i, s in sets}
    return group


def test_similar_groups_of_many_near_copies(spark):
    """More near copies than a small tile holds, many of them just below or above the threshold."""
    rng = random.Random(5)
    base, rows = rng.choices(WORDS, k=120), []
    for i in range(60):
        words = list(base)
        for at in rng.sample(range(120), rng.choice([1, 2, 3, 4])):
            words[at] = f"new{i}-{at}"
        rows.append((i, " ".join(words)))
    group = _check_groups(spark.createDataFrame(rows, "doc_id long, text string"))
    assert 1 < len(set(group.values())) < 60


def test_similar_groups_with_a_copy_without_key(spark):
    text = " ".join(WORDS[:100])
    docs = spark.createDataFrame([(None, text), (1, text), (2, text + " more"), (3, "other")], "doc_id long, text string")
    assert {(r["doc_id"], r["component_id"]) for r in similar.similar_groups(docs).collect()} == {(None, 1), (1, 1), (2, 1), (3, 3)}
    assert sorted(r["doc_id"] or 0 for r in similar.keep_one_per_group(docs).collect()) == [0, 1, 3]


def test_similar_groups(docs):
    group = _check_groups(docs)
    kept = similar.keep_one_per_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.where("doc_id IS NOT NULL").collect()) == sorted({i for i in group if group[i] == i})


def test_a_pair_is_left_to_its_first_shared_tile():
    none = 2**63 - 1
    leading = np.array([[-5, 2, 9, none], [-4, 2, 9, none], [9, none, none, none]])
    a, b = np.array([0, 0, 0, 1]), np.array([1, 1, 2, 2])
    assert similar._met_before(leading, a, b, np.array([2, 9, 9, 9])).tolist() == [False, True, False, False]


def test_repeated_passages(docs):
    rows = [(r["doc_id"], (r["text"] or "").split()) for r in docs.collect()]
    first = {}
    for i, words in sorted((r for r in rows if r[0] is not None), key=lambda r: r[0]):
        for k in range(len(words) - 49):
            first.setdefault(tuple(words[k: k + 50]), i)
    want = set()
    for i, words in rows:
        gone = {k + j for k in range(len(words) - 49) if i is not None and first[tuple(words[k: k + 50])] < i for j in range(50)}
        want.add((i, len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone)))
    got = substrings.cut_repeated_passages(docs).select("doc_id", "cut.*").collect()
    assert {tuple(r) for r in got} == want and len(got) == len(rows)


def test_benchmark_matches(spark, docs, monkeypatch):
    texts = _texts()
    items = [(1, " ".join(texts[10].split()[5:30])), (2, "never seen words " * 9), (3, "one"), (4, None), (5, texts[10])]
    items = spark.createDataFrame(items, "item_id long, text string")
    word = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    windows = {}
    for r in items.collect():
        words = word.findall(_lower(r["text"]))
        for k in range(max(len(words) - 9, min(len(words), 1))):
            windows.setdefault(tuple(words[k: k + 10]), set()).add(str(r["item_id"]))
    want = {}
    for r in docs.collect():
        words, hits, found = word.findall(_lower(r["text"])), set(), set()
        for n in {len(w) for w in windows}:
            for k in range(len(words) - n + 1):
                if tuple(words[k: k + n]) in windows:
                    hits |= set(range(k, k + n))
                    found |= windows[tuple(words[k: k + n])]
        want[r["doc_id"], r["length"]] = (len(words), sorted(hits), sorted(found))
    for block in (10**6, 20):
        monkeypatch.setattr(decontaminate, "BLOCK_WORDS", block)
        got = decontaminate.benchmark_matches(docs, items).collect()
        assert {(r["doc_id"], r["length"]): (r["matches"]["n_words"], sorted(r["matches"]["hits"]), sorted(r["matches"]["items"])) for r in got} == want
    kept = decontaminate.remove_contaminated(docs, items.where("item_id <> 5"))
    assert kept.columns == docs.columns and 0 < kept.count() < docs.count()
    assert decontaminate.remove_contaminated(docs, items.limit(0)).count() == docs.count()


@pytest.fixture(scope="module")
def tokenizers_folder():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return os.environ["TOKENIZER_DIR"]


def _encoded(name, folder, texts, end):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(os.path.join(folder, name))
    return [[*tokenizer.encode(t or "", add_special_tokens=False).ids, end] for t in texts]


def test_packing_round_trip(docs, tokenizers_folder):
    name = "word_bpe_49k.json"
    rows = docs.where("length = 'mine'").orderBy("doc_id").collect()
    want = _encoded(name, tokenizers_folder, [r["text"] for r in rows], 2)
    pieces = packing.pack_documents(docs.where("length = 'mine'"), tokenizer_text(name), longest=256).collect()
    assert all(p["length"] & (p["length"] - 1) == 0 and p["length"] <= 256 for p in pieces)
    assert len({p["sequence_id"] for p in pieces}) == len(pieces)
    for row, ids in zip(rows, want):
        own = sorted((p["start"], p["ids"]) for p in pieces if p["doc_id"] == row["doc_id"])
        assert np.frombuffer(b"".join(x for _, x in own), "<u4").tolist() == ids


def test_token_files_round_trip(spark, docs, tokenizers_folder, scratch):
    name = "byte_bpe_50k.json"
    rows = sorted(docs.collect(), key=lambda r: (r["doc_id"] is not None, r["doc_id"] or 0))
    want = _encoded(name, tokenizers_folder, [r["text"] for r in rows], 0)
    token_files.write_token_files(docs, scratch + "/tokens", tokenizer_text(name), block_tokens=500)
    got = sorted(token_files.read_token_files(spark, scratch + "/tokens").collect(), key=lambda r: r["start"])
    assert [r["doc_id"] for r in got] == [r["doc_id"] for r in rows]
    assert [np.frombuffer(r["ids"], "<u4").tolist() for r in got] == want
    assert [r["start"] for r in got] == np.cumsum([0, *map(len, want)])[:-1].tolist()


def test_find_token_in_stored_files(spark, scratch, tokenizers_folder):
    rows = [(i, t) for i, t in enumerate(_texts(n=20)[:20])]
    token_files.write_token_files(spark.createDataFrame(rows, "doc_id long, text string"), scratch + "/tokens", tokenizer_text("byte_bpe_50k.json"), block_tokens=500)
    ids = {r["doc_id"]: np.frombuffer(r["ids"], "<u4") for r in token_files.read_token_files(spark, scratch + "/tokens").collect()}
    for token in (0, int(ids[1][0]), 65535, 1 << 20):
        want = {i: np.flatnonzero(x == token).tolist() for i, x in ids.items() if token in x}
        got = token_files.find_token(spark, scratch + "/tokens", token).collect()
        assert {r["doc_id"]: r["positions"] for r in got} == want and all(r["n"] == len(r["positions"]) for r in got)


def test_wavelet_matrix_queries():
    ids = np.random.default_rng(0).integers(0, 37, 1000).astype(np.uint32)
    matrix = token_files.WaveletMatrix.build(ids, 6)
    assert (matrix.tokens() == ids).all() and (matrix.access(np.arange(1000)) == ids).all()
    for token in (0, 5, 36, 40, 99):
        assert matrix.count(token, 700) == (ids[:700] == token).sum()
        assert matrix.locate(token).tolist() == np.flatnonzero(ids == token).tolist()


@pytest.mark.parametrize("n", [0, 1, 2, 23, 1000])
def test_shards_are_even_and_gapless(spark, n):
    rows = spark.range(n).select((F.col("id") % 7).alias("k"), "id", F.lit("x").alias("shard"))
    got = sharding.shard_rows(rows, ["k", "id"], 6).collect()
    shards = [sorted(r["slot"] for r in got if r["shard"] == s) for s in range(6)]
    assert all(s == list(range(len(s))) for s in shards) and sum(map(len, shards)) == n
    assert max(map(len, shards)) - min(map(len, shards)) <= 1


def test_neighbours_match_brute_force(spark):
    vectors = np.random.default_rng(3).standard_normal((400, 8)).astype(np.float32).tolist()
    vectors[7] = vectors[8] = vectors[9]
    rows = list(enumerate(vectors)) + [(400, None), (401, [0.0] * 8), (402, [float("nan")] * 8), (403, [1.0, 2.0]), (404, [])]
    got = neighbours.nearest_neighbours(spark.createDataFrame(rows, "vec_id long, embedding array<float>"), F.col("vec_id") % 9 == 0, k=5, share=60.0).collect()
    matrix = np.array(vectors)
    for q in range(0, 400, 9):
        distance = np.sqrt(((matrix - matrix[q]) ** 2).sum(axis=1))
        want = [i for i in np.lexsort((np.arange(400), distance)).tolist() if i != q][:5]
        assert [r["vec_id"] for r in sorted(got, key=lambda r: r["rank"]) if r["query_id"] == q] == want


def test_urls(spark):
    rules = [url_filter.UrlRule("org", "/", True), url_filter.UrlRule("bad.org", "/x", False)]
    urls = [f"https://Site{i}.org/good/page{i}" for i in range(40)] + [f"http://bad.org/x/spam{i}?q" for i in range(40)]
    urls += ["http://new.net/good/page7", "http://new.net/x/spam7#top", None, "no url", "http://sub.bad.org/xy", "http://notbad.org/x"]
    got = {r["url"]: r for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert got["http://sub.bad.org/xy"]["rule"] == "bad.org/x" and got["http://notbad.org/x"]["rule"] == "org/"
    assert (got["https://Site1.org/good/page1"]["host"], got["http://bad.org/x/spam1?q"]["path"]) == ("site1.org", "/x/spam1")
    assert (got[None]["host"], got["no url"]["path"], got[None]["rule"]) == ("", "", None)
    assert got["http://new.net/good/page7"]["verdict"] == "allow" and got["http://new.net/x/spam7#top"]["verdict"] == "block"


def test_url_models_read_the_whole_url(spark):
    rules = [url_filter.UrlRule("good.org", "/", True), url_filter.UrlRule("bad.org", "/", False)]
    urls = [f"http://good.org/p{i}?article=reading{i}" for i in range(40)] + [f"http://bad.org/p{i}?casino=jackpot{i}" for i in range(40)]
    urls += [start + end for start in ("http://new.net/p", "new.net/p") for end in ("?article=reading7", "?casino=jackpot7")]
    got = {r["url"]: r["verdict"] for r in url_filter.judge_urls(spark.createDataFrame([(u,) for u in urls], "url string"), rules).collect()}
    assert [got[u] for u in urls[80:]] == ["allow", "block"] * 2


def test_toxicity_on_held_out_texts(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.choices(WORDS, k=80) + (["blockhead"] if i % 4 == 0 else [])), int(i % 4 == 0)) for i in range(600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.where("doc_id < 400").select("doc_id", "toxic"))
    scored = table.withColumn("score", toxicity.toxicity_score(F.col("text"), model)).where("doc_id >= 400").collect()
    assert sum((r["score"] >= 0.5) == r["toxic"] for r in scored) >= 0.98 * len(scored)
    assert len(set(model.score(pa.array([None, ""])).tolist())) == 1


def test_toxicity_keeps_a_wide_vocabulary(spark):
    """Insults made up for the test, each in few texts, with over 12,000 telling n-grams."""
    rng = random.Random(6)
    insults = ["".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(450)]
    rows = [(i, insults[i % 450] if i < 1800 else "12345", int(i < 1800)) for i in range(3600)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    grams = {x[k: k + n] for x in [*insults, "12345"] for n in toxicity.ORDERS for k in range(len(x) - n + 1)}
    assert len(model.keys) == len(grams) > 12_000
    assert model.score(pa.array(insults)).min() > 0.5 > model.score(pa.array(["12345"]))[0]


def test_main_text():
    page = """<html><head><title>t</title></head><body><nav><a>Home</a></nav><div class="side-bar ads">Buy!</div><article><h1>Head &amp; line</h1>
      <p>First, long   paragraph<br>of text.<p>Second <b>bo</b>ld one.</p><div id="comments"><p>Reader: nice.</p></div></article><footer>(c)</footer></body></html>"""
    assert html_text.main_text(page) == "Head & line\n\nFirst, long paragraph of text.\n\nSecond bold one."
    assert [html_text.main_text(x) for x in ("", "<p>", "<script>x</script>", "plain")] == ["", "", "", "plain"]


def test_main_text_inside_marked_elements():
    """Names that only mention furniture hide no article; comments and adverts longer than it stay out."""
    line = "A sentence, with commas, that goes on for quite a while, as in any article."
    text, menu = f"<p>{line}</p>", "<ul><li>Home</li><li>About</li></ul>"
    widget = '<div class="my-widget"><div class="my-widget-container">{}</div></div>'.format
    pages = [
        f'<div>{menu}</div><div class="content has-sidebar"><article>{text * 3}</article><div class="sidebar">Side</div></div>',
        f'<div>{menu}</div><div class="content has-sidebar">{text * 3}<div class="sidebar">Side</div></div>',
        f'<div><div class="my-widget my-widget-menu">{menu}</div>{widget(text) * 3}</div>',
        f"<form><div>{menu}</div><main>{text * 3}</main></form>",
        f'<main><article>{text * 3}</article><div id="comments">{"<article><p>Reader: " + line * 3 + "</p></article>"}</div></main>',
        f'<div class="ad"><p>{"Buy, buy, buy! " * 90}</p></div><article>{text * 3}</article>',
    ]
    assert [html_text.main_text(page) for page in pages] == ["\n\n".join([line] * 3)] * len(pages)


def test_malformed_markup_gives_a_defined_text():
    line = "This is a sentence, and it goes on. "
    for odd in ("<![foo[x]]>", "<![ x", "<!-- open", "<!-->", "<!x>", "<?php x ?>", "</>", "<!", "<a href='x", "<![CDATA[x]]>"):
        assert html_text.main_text(f"<p>{line}</p>{odd}") == line.strip(), odd
    deep = "<div>" * 100_000 + line
    assert html_text.main_text(deep) == line.strip()
    nested = "<div>" * 300 + "<script>no</script><nav>no</nav>" + line + "</div>" * 300 + f"<p>{line}"
    assert html_text.main_text(nested) == f"{line.strip()}\n\n{line.strip()}"


def test_texts_taken_at_once_fit_a_small_table(monkeypatch):
    monkeypatch.setattr(words, "_BYTE_POWERS", words._Powers(words._BASE))
    for _, _, data, offsets in words.text_slices(pa.array(["some words " * 100] * 5_000)):
        words.split_words(data, offsets, words.NON_SPACE)
    assert len(words._BYTE_POWERS.up) <= 1 << 20


def test_scoring_frees_what_encoding_left_in_a_worker(monkeypatch):
    monkeypatch.setattr(tokens, "_ENCODERS", {1: "an encoder"})
    toxicity.ToxicityModel(np.empty(0, np.uint64), np.empty(0), 0.0).score(pa.array(["text"]))
    assert not tokens._ENCODERS
