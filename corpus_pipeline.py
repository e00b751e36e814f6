"""Turn raw documents into training sequences, stage by stage.

Every stage is a function of (spark, docs, data_dir) on what the stage before it kept, and is
stored as Parquet before the next one reads it. All but the last return the columns of
``documents``. ``data_dir`` also holds ``documents`` and ``labels``, from which the toxicity
model is fitted, and ``benchmark``, whose texts must not be trained on. The environment variable
TOKENIZER_DIR names the folder of tokenizer files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm import decontaminate, jobs, packing, similar, substrings, toxicity
from dimflow.llm.tokens import tokenizer_text
from dimflow.session import load_table, new_work_dir


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that the toxicity model rejects go."""
    model = jobs.toxicity_model(spark, data_dir)
    return docs.where(toxicity.toxicity_score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates stays."""
    return similar.keep_one_per_group(docs)


def cut_repeats(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Passages of 50 words or more stay in one document only; untouched texts keep their layout."""
    cut = substrings.cut_repeated_passages(docs, name="__cut")
    text = F.when(F.col("__cut.n_removed") > 0, F.col("__cut.text")).otherwise(F.col("text"))
    length = F.when(F.col("__cut.n_removed") > 0, F.length("__cut.text").cast("long")).otherwise(F.col("n_chars"))
    return cut.withColumns({"text": text, "n_chars": length}).select(docs.columns)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold benchmark text word for word go."""
    return decontaminate.remove_contaminated(docs, load_table(spark, data_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Training sequences of token ids, each of one document and a power of two long."""
    return packing.pack_documents(docs, tokenizer_text("word_bpe_49k.json"))


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("repeated_passages", cut_repeats),
    ("benchmark_leaks", drop_benchmark_leaks),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` and return the packed sequences."""
    docs, folder = load_table(spark, data_dir, "documents"), new_work_dir(spark, "corpus")
    for name, stage in STAGES:
        stage(spark, docs, data_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
