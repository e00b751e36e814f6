"""Token files that answer queries: one wavelet matrix per block of documents.

A wavelet matrix stores the ids of a block as bit planes, highest bit first; before each next
plane the ids are stably parted by the current bit. With a running count of ones per plane, the
file gives any token, the number of times an id occurs before a position, and the position of an
id's n-th occurrence, without being unpacked. The planes take as many bits as the ids need.

Files are Parquet, written and read by Spark, so they live in any store Spark can reach. Each
task writes one file with the documents of one key range in key order, cut into blocks of a
bounded number of ids (a document is never cut).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dimflow.llm.tokens import encoder, id_bytes, ship, with_end

_WORD = 64


def _id_type(bits: int) -> type:
    """The smallest type for ids of so many bits; moving them takes most of a block's time."""
    return np.uint16 if bits <= 16 else np.uint32


class WaveletMatrix:
    """Bit planes of a sequence of ids, with rank and select."""

    def __init__(self, n: int, bits: int, planes: np.ndarray):
        self.n, self.bits, self.planes = n, bits, planes  # planes: (bits, words) of uint64
        ones = np.bitwise_count(planes).astype(np.int64)
        self.before = np.concatenate([np.zeros((bits, 1), np.int64), np.cumsum(ones, axis=1)], axis=1)
        self.zeros = n - self.before[:, -1]

    @classmethod
    def build(cls, ids: np.ndarray, bits: int) -> "WaveletMatrix":
        n, words = len(ids), -(-len(ids) // _WORD)
        planes = np.zeros((bits, words * 8), dtype=np.uint8)
        ids = ids.astype(_id_type(bits))
        for level in range(bits):
            bit = ids & ids.dtype.type(1 << (bits - 1 - level)) != 0
            packed = np.packbits(bit, bitorder="little")
            planes[level, : len(packed)] = packed
            ids = np.concatenate([ids[~bit], ids[bit]])
        return cls(n, bits, planes.view("<u8"))

    def _rank1(self, level: int, at):
        """Ones of a plane before position ``at``."""
        at = np.asarray(at, dtype=np.int64)
        word, rest = at >> 6, (at & 63).astype(np.uint64)
        padded = np.append(self.planes[level], np.uint64(0))
        return self.before[level][word] + np.bitwise_count(padded[word] & ((np.uint64(1) << rest) - np.uint64(1))).astype(np.int64)

    def access(self, at) -> np.ndarray:
        """The ids at the given positions."""
        at = np.asarray(at, dtype=np.int64)
        out = np.zeros(at.shape, dtype=np.uint32)
        for level in range(self.bits):
            bit = (self.planes[level][at >> 6] >> (at & 63).astype(np.uint64)) & np.uint64(1) != 0
            ones = self._rank1(level, at)
            at = np.where(bit, self.zeros[level] + ones, at - ones)
            out = (out << np.uint32(1)) | bit
        return out

    def _range(self, token: int, end: int) -> tuple[int, int]:
        """The part of the last, fully sorted order that holds ``token``'s occurrences before ``end``."""
        low, high = 0, end
        for level in range(self.bits):
            a, b = int(self._rank1(level, low)), int(self._rank1(level, high))
            one = token >> (self.bits - 1 - level) & 1
            low, high = (int(self.zeros[level]) + a, int(self.zeros[level]) + b) if one else (low - a, high - b)
        return low, high

    def count(self, token: int, end: int | None = None) -> int:
        """How often ``token`` occurs before position ``end`` (default: in all)."""
        if token >> self.bits:
            return 0
        low, high = self._range(token, self.n if end is None else end)
        return high - low

    def locate(self, token: int) -> np.ndarray:
        """Every position of ``token``, ascending."""
        if token >> self.bits:
            return np.empty(0, dtype=np.int64)
        at = np.arange(*self._range(token, self.n))
        for level in reversed(range(self.bits)):
            one = bool(token >> (self.bits - 1 - level) & 1)
            at = self._select(level, one, at - self.zeros[level] if one else at)
        return at

    def _select(self, level: int, one: bool, nth: np.ndarray) -> np.ndarray:
        """Positions of a plane's ``nth`` ones or zeros, counted from 0; only their words are looked into."""
        before, planes = self.before[level], self.planes[level]
        if not one:
            before, planes = _WORD * np.arange(len(before)) - before, ~planes
        word = np.searchsorted(before, nth, "right") - 1
        bits = np.unpackbits(planes[word].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        return word * _WORD + (np.cumsum(bits, axis=1, dtype=np.uint8) > (nth - before[word])[:, None]).argmax(axis=1)

    def _bits(self, level: int) -> np.ndarray:
        return np.unpackbits(self.planes[level].view(np.uint8), count=self.n, bitorder="little").view(bool)

    def tokens(self) -> np.ndarray:
        """All ids in order: the partings undone from the last plane up."""
        out = np.zeros(self.n, dtype=_id_type(self.bits))
        for level in reversed(range(self.bits)):
            bit = self._bits(level)
            upper = np.empty_like(out)
            upper[~bit] = out[: self.zeros[level]]
            upper[bit] = out[self.zeros[level]:] | out.dtype.type(1 << (self.bits - 1 - level))
            out = upper
        return out.astype(np.uint32)


_SCHEMA = "part int, before long, n_tokens long, bits int, keys array<{kind}>, lengths array<long>, planes binary"


def write_token_files(docs: DataFrame, path: str, tokenizer: str, key: str = "doc_id", text: str = "text", end_id: int = 0, bits: int = 16, block_tokens: int = 1 << 20) -> None:
    """Encode every text and store the ids under ``path`` in ascending key order.

    ``tokenizer`` is the JSON text of a tokenizer file whose ids need at most ``bits`` bits. Each
    document's ids end with ``end_id``; a NULL or empty text has that id only. NULL keys come
    first, and rows repeating a key are all kept, ordered by text. Other columns are not read.
    """
    shipped = ship(docs.sparkSession, tokenizer)

    def build(batches):
        encode, before, held, size = encoder(shipped.value).encode, 0, [], 0

        def block():
            ids = np.concatenate([x[1] for x in held])
            if len(ids) and int(ids.max()) >> bits:
                raise ValueError(f"an id needs more than {bits} bits")
            lengths = np.concatenate([x[2] for x in held])
            keys = pa.concat_arrays([x[0] for x in held])
            one = lambda x: pa.ListArray.from_arrays(pa.array([0, len(x)], pa.int32()), x)
            return pa.RecordBatch.from_arrays([
                pa.array([TaskContext.get().partitionId()], pa.int32()), pa.array([before]), pa.array([len(ids)]), pa.array([bits], pa.int32()),
                one(keys), one(pa.array(lengths)), pa.array([WaveletMatrix.build(ids, bits).planes.tobytes()], pa.binary()),
            ], names=["part", "before", "n_tokens", "bits", "keys", "lengths", "planes"]), len(ids)

        for batch in batches:
            for first, rows, ids, bounds in encode(batch.column(1)):
                ids, bounds = with_end(ids, bounds, end_id)
                held.append((batch.column(0).slice(first, rows), ids, np.diff(bounds)))
                size += len(ids)
                if size >= block_tokens:
                    out, n = block()
                    before, held, size = before + n, [], 0
                    yield out
        if held:
            yield block()[0]

    kind = docs.schema[key].dataType.simpleString()
    rows = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    ordered = rows.repartitionByRange("key").sortWithinPartitions("key", "text")
    ordered.mapInArrow(build, _SCHEMA.format(kind=kind)).write.option("compression", "zstd").parquet(path)


def read_token_files(spark: SparkSession, path: str, key: str = "doc_id") -> DataFrame:
    """Every stored document: key, ``start`` (ids of all documents before it), ``n_tokens`` and ``ids``.

    ``ids`` holds little-endian unsigned 32-bit integers. Only the token count of each file, one
    row per file, is gathered to find where a file starts.
    """
    files = spark.read.parquet(path)
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def unpack(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                part, before, n, bits, keys, lengths, planes = (batch.column(j)[i] for j in range(7))
                planes = np.frombuffer(planes.as_buffer(), dtype="<u8").reshape(bits.as_py(), -1)
                ids = WaveletMatrix(n.as_py(), bits.as_py(), planes).tokens()
                lengths = lengths.values.to_numpy()
                bounds = np.concatenate([[0], np.cumsum(lengths)])
                for a in range(0, len(lengths), 2000):
                    b = min(a + 2000, len(lengths))
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(b - a, part.as_py(), np.int32)), keys.values.slice(a, b - a),
                        pa.array(before.as_py() + bounds[a:b]), pa.array(lengths[a:b]),
                        id_bytes(ids[bounds[a]: bounds[b]], bounds[a: b + 1] - bounds[a]),
                    ], names=["part", "key", "local", "n_tokens", "ids"])

    totals = files.groupBy("part").agg(F.sum("n_tokens").alias("n"))
    shifts = totals.selectExpr("part", "sum(n) OVER (ORDER BY part) - n AS shift")
    docs = files.mapInArrow(unpack, f"part int, key {kind}, local long, n_tokens long, ids binary")
    return docs.join(F.broadcast(shifts), "part").select(F.col("key").alias(key), (F.col("local") + F.col("shift")).alias("start"), "n_tokens", "ids")


def find_token(spark: SparkSession, path: str, token: int, key: str = "doc_id") -> DataFrame:
    """The stored documents that hold ``token``: key, ``n`` (how often) and ``positions`` (from 0, ascending).

    The blocks are asked as they are stored; no ids are unpacked.
    """
    files = spark.read.parquet(path).select("n_tokens", "bits", "keys", "lengths", "planes")
    kind = files.schema["keys"].dataType.elementType.simpleString()

    def find(batches):
        for batch in batches:
            for i in range(batch.num_rows):
                n, bits, keys, lengths, planes = (batch.column(j)[i] for j in range(5))
                matrix = WaveletMatrix(n.as_py(), bits.as_py(), np.frombuffer(planes.as_buffer(), dtype="<u8").reshape(bits.as_py(), -1))
                if not matrix.count(token):
                    continue
                at, bounds = matrix.locate(token), np.concatenate([[0], np.cumsum(lengths.values.to_numpy())])
                cuts = np.searchsorted(at, bounds)
                held = np.flatnonzero(np.diff(cuts))
                positions = at - np.repeat(bounds[:-1], np.diff(cuts))
                yield pa.RecordBatch.from_arrays([
                    keys.values.take(pa.array(held)), pa.array(np.diff(cuts)[held]),
                    pa.ListArray.from_arrays(pa.array(np.append(cuts[held], len(at)), pa.int32()), pa.array(positions)),
                ], names=["key", "n", "positions"])

    return files.mapInArrow(find, f"key {kind}, n long, positions array<long>").withColumnRenamed("key", key)
