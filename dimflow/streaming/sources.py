"""Streaming file sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from dimflow.sources.inbound import file_rows

# The file source ignores files older than this relative to the newest one it has seen. Copied
# and archived files may carry any time, so the age is longer than file times reach back.
MAX_FILE_AGE = "36500d"


def inbound_file_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """New files under ``path`` (recursively), one row per file: path, modified_at, content."""
    reader = (
        spark.readStream.format("text")
        .option("wholetext", True)
        .option("recursiveFileLookup", True)
        .option("maxFileAge", MAX_FILE_AGE)
    )
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return file_rows(reader.load(path))


def parquet_stream(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    recursive: bool = False,
) -> DataFrame:
    """New Parquet files under ``path`` read with ``schema``, oldest files first.

    Columns a file lacks are NULL. Partition columns named in the schema are filled from
    ``col=value`` folders; with ``recursive`` every file below ``path`` is read and folder
    names are not interpreted.
    """
    reader = spark.readStream.schema(schema).option("maxFileAge", MAX_FILE_AGE)
    if recursive:
        reader = reader.option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def run_available(writer, checkpoint: str) -> None:
    """Start a stream with ``checkpoint``, process every available input, then stop."""
    query = writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def load_incremental(
    spark: SparkSession,
    path: str,
    schema: T.StructType,
    checkpoint: str,
    load,
    file_format: str = "parquet",
) -> None:
    """Process only the files under ``path`` that no committed run has processed, then stop.

    Each micro-batch of new files is passed to ``load(batch_df, batch_id)``; ``load`` should
    key its writes by ``batch_id`` so that a retried batch is applied once. No per-trigger
    file cap is set, so one run normally forms one batch.
    """
    reader = spark.readStream.format(file_format).schema(schema).option("maxFileAge", MAX_FILE_AGE)
    run_available(reader.load(path).writeStream.foreachBatch(load), checkpoint)
