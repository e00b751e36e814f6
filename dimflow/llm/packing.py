"""Pack documents into training sequences without padding and without mixing documents.

A document's token count is a sum of powers of two. The document is cut into pieces of those
lengths (whole sequences of the maximum length first), and every piece is a sequence of its own.
Sequences of equal length form a bucket, and a training batch takes sequences of one bucket.
So no sequence needs padding, none crosses documents, and no row has to meet another one: the
job is one pass over the documents without a shuffle, whatever their sizes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dimflow.llm.tokens import encoder, id_bytes, ship, with_end
from dimflow.llm.words import runs


def piece_lengths(tokens: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """Power-of-two piece lengths of each document, longest first: (lengths, pieces per document)."""
    bits = 1 << np.arange(longest.bit_length() - 2, -1, -1)
    present = (tokens[:, None] % longest) & bits[None, :] != 0
    full = tokens // longest
    count = full + present.sum(axis=1)
    lengths = np.full(int(count.sum()), longest, dtype=np.int64)
    rows, columns = np.nonzero(present)
    first = np.cumsum(count) - count + full
    lengths[first[rows] + runs(present.sum(axis=1))] = bits[columns]
    return lengths, count


def pack_documents(docs: DataFrame, tokenizer: str, key: str = "doc_id", text: str = "text", longest: int = 4096, end_id: int = 2) -> DataFrame:
    """Sequences of at most ``longest`` token ids, a power of two, one row each.

    ``tokenizer`` is the JSON text of a tokenizer file. Each document's ids end with ``end_id``;
    a NULL or empty text has that id only. Returns the key, ``start`` (ids of the document before
    the piece), ``length`` (its bucket), ``ids`` (little-endian unsigned 32-bit integers),
    ``doc_tokens``, and ``sequence_id`` with ``offset`` 0, as each piece is a whole sequence.
    Rows repeating a key, or having a NULL key, are packed one by one. Other columns are not read.
    """
    if longest < 2 or longest & (longest - 1):
        raise ValueError("longest must be a power of two")
    shipped = ship(docs.sparkSession, tokenizer)

    def pack(batches):
        encode = encoder(shipped.value).encode
        for batch in batches:
            for first, rows, ids, bounds in encode(batch.column(1)):
                ids, bounds = with_end(ids, bounds, end_id)
                tokens = np.diff(bounds)
                lengths, count = piece_lengths(tokens, longest)
                ends = np.concatenate([[0], np.cumsum(lengths)])
                owner = np.repeat(np.arange(rows), count)
                yield pa.RecordBatch.from_arrays([
                    batch.column(0).slice(first, rows).take(pa.array(owner)),
                    pa.array(ends[:-1] - bounds[owner]), pa.array(lengths),
                    id_bytes(ids, ends), pa.array(tokens[owner]),
                ], names=["key", "start", "length", "ids", "doc_tokens"])

    kind = docs.schema[key].dataType.simpleString()
    pieces = docs.select(F.col(key).alias("key"), F.col(text).cast("string")).mapInArrow(pack, f"key {kind}, start long, length long, ids binary, doc_tokens long")
    return pieces.withColumnRenamed("key", key).withColumns({"sequence_id": F.monotonically_increasing_id(), "offset": F.lit(0).cast("long")})


def write_buckets(sequences: DataFrame, path: str) -> None:
    """Store packed sequences as Parquet with one folder per sequence length."""
    sequences.write.partitionBy("length").parquet(path)
