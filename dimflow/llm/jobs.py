"""The operators applied to whole tables: one job per function, taking (spark, data_dir).

``data_dir`` holds ``documents``, ``pages``, ``embeddings``, ``labels`` and ``benchmark`` as
``<table>.parquet``. The environment variable TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import decontaminate, divergence, html_text, neighbours, packing, sharding, simhash, similar, substrings, token_files, toxicity, url_filter, whitening
from dimflow.llm.tokens import tokenizer_text
from dimflow.session import load_table, new_work_dir

URL_RULES = [
    url_filter.UrlRule("org", "/", True),
    url_filter.UrlRule("example.org", "/es/", False),
    url_filter.UrlRule("example.org", "/en/1", False),
    url_filter.UrlRule("com", "/fr/", True),
    url_filter.UrlRule("com", "/de/", False),
]
SHARDS = 24


def judged_urls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Host, path, fitting rule and verdict of every page's URL."""
    judged = url_filter.judge_urls(load_table(spark, data_dir, "pages").select("page_id", "url"), URL_RULES)
    return judged.select("page_id", "host", "path", "rule", "verdict", "score")


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Where each piece of each document lies in training sequences of at most 4096 tokens."""
    packed = packing.pack_documents(load_table(spark, data_dir, "documents"), tokenizer_text("word_bpe_49k.json"))
    return packed.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def sharded_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The shard and slot of every document, in shards whose row counts differ by at most one."""
    docs = load_table(spark, data_dir, "documents")
    text = F.coalesce("text", F.lit(""))
    rows = docs.select("doc_id", (F.octet_length(text) + 8).cast("long").alias("size"), F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = sharding.shard_rows(rows, ["doc_id", "text_crc32", "size"], SHARDS)
    return placed.select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))


def token_file_digests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the token files of all documents, read them back, and report what they hold."""
    path = new_work_dir(spark, "token-files")
    token_files.write_token_files(load_table(spark, data_dir, "documents"), path, tokenizer_text("byte_bpe_50k.json"))
    return token_files.read_token_files(spark, path).select("doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))


def toxicity_model(spark: SparkSession, data_dir: str, train_on=None) -> toxicity.ToxicityModel:
    """A model fitted on the labelled documents; ``train_on`` may narrow them by a condition."""
    labels = load_table(spark, data_dir, "labels")
    return toxicity.train_toxicity(load_table(spark, data_dir, "documents"), labels if train_on is None else labels.where(train_on))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity of every document, by a model that never saw the labels of a held-out fifth."""
    held_out = F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(5)) == 0
    model = toxicity_model(spark, data_dir, ~held_out)
    scored = load_table(spark, data_dir, "documents").select("doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), toxicity.toxicity_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def benchmark_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of the benchmark each document repeats word for word."""
    found = decontaminate.benchmark_matches(load_table(spark, data_dir, "documents").select("doc_id", "text"), load_table(spark, data_dir, "benchmark"))
    hits, items = F.size("matches.hits").cast("long"), F.array_sort(F.array_distinct("matches.items"))
    return found.select(
        "doc_id", F.col("matches.n_words").alias("n_words"), hits.alias("n_hit"), F.size(items).cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items).cast("binary"), 256).alias("items_sha256"), (hits > 0).alias("contaminated"), F.col("matches.longest").alias("longest_match"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """What is left of each document without passages of 50 words that an earlier one has."""
    cut = substrings.cut_repeated_passages(load_table(spark, data_dir, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "cut.n_words", "cut.n_removed", F.sha2(F.col("cut.text").cast("binary"), 256).alias("kept_sha256"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    pages = load_table(spark, data_dir, "pages").select("page_id", "url", html_text.extract_text(F.col("html")).alias("text"))
    return pages.withColumn("n_chars", F.length("text").cast("long"))


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten nearest other vectors of every hundredth embedding, searched among all rows."""
    return neighbours.nearest_neighbours(load_table(spark, data_dir, "embeddings"), F.col("vec_id") % 100 == 0)


def similar_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The group of near-duplicates that each document belongs to."""
    return similar.similar_groups(load_table(spark, data_dir, "documents"))


def source_wording(spark: SparkSession, data_dir: str) -> DataFrame:
    """How the wording of each source differs from the other sources of its language, and by which terms."""
    return divergence.source_divergence(load_table(spark, data_dir, "documents"))


def fingerprint_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """The SimHash fingerprint of every document, and the group of near-duplicates it belongs to."""
    return simhash.simhash_groups(load_table(spark, data_dir, "documents"))


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every embedding on the 16 strongest principal directions, scaled to unit variance."""
    return whitening.whiten(load_table(spark, data_dir, "embeddings"))
