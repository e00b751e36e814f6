"""Token ids of many texts with a public tokenizer file.

Both supported BPE kinds split a text into pieces before merging, and no piece reaches from a
visible character into the white space after it, nor from a letter into a stop or comma. So a text
can be cut before each lone white space, and before a stop or comma that ends a word, each distinct
chunk encoded once by the tokenizers library, and the ids put together again: the ids equal those of
the whole text, at a fraction of the work.
"""

from __future__ import annotations

import os
import unicodedata
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from dimflow.llm.words import NON_SPACE, text_slices

def _byte_marks() -> list[str]:
    """The visible character that byte-level BPE files write for each byte."""
    printable = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    spare = iter(range(0x100, 0x200))
    return [chr(b if b in printable else next(spare)) for b in range(256)]


_BYTE_MARKS = _byte_marks()

_LETTER = np.zeros(256, dtype=bool)
_LETTER[[*range(0x41, 0x5B), *range(0x61, 0x7B)]] = True

#: Bytes of text encoded at once: many words then recur.
ENCODED_BYTES = 6 << 20
#: Distinct chunks kept between batches of one Python worker.
CACHED_CHUNKS = 1_500_000


def tokenizer_text(name: str, folder: str | None = None) -> str:
    """The JSON text of a tokenizer file in ``folder`` (default: the folder TOKENIZER_DIR names).

    The text travels with the job, so executors need no copy of the folder.
    """
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as fh:
        return fh.read()


def ship(spark: SparkSession, text: str):
    """Broadcast a tokenizer's JSON text (a file of one or two MB)."""
    return spark.sparkContext.broadcast(text)


_ENCODERS: dict[int, "Encoder"] = {}


def encoder(text: str) -> "Encoder":
    """The worker's encoder for this tokenizer; it keeps its chunk cache between tasks."""
    key = hash(text)
    if key not in _ENCODERS:
        _ENCODERS.clear()
        _ENCODERS[key] = Encoder(text)
    return _ENCODERS[key]


def forget_encoders() -> None:
    """Free what earlier tasks left in this Python worker, for tasks that need its memory themselves."""
    _ENCODERS.clear()


def chunk_offsets(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Where to cut: at text starts, before lone white space with a visible character on each side, and
    before a stop or comma between an ASCII letter and such a white space.

    Neighbours that may belong to a non-ASCII white-space character are not cut at; that only
    makes a chunk longer.
    """
    if len(data) < 4:
        return np.unique(np.append(offsets, len(data)))
    visible = NON_SPACE[data] & ((data > 0x1F) & (data != 0x7F))
    odd = np.isin(data, (0xC2, 0xE1, 0xE2, 0xE3))
    cut = np.zeros(len(data), dtype=bool)
    cut[1:-1] = ~NON_SPACE[data[1:-1]] & visible[:-2] & visible[2:] & ~odd[2:]
    cut[2:] &= ~(odd[:-2] & (data[1:-1] >= 0x80))
    cut[3:] &= ~(odd[:-3] & (data[1:-2] >= 0x80) & (data[2:-1] >= 0x80))
    stops = np.flatnonzero((data[1:-1] == 0x2C) | (data[1:-1] == 0x2E)) + 1
    cut[stops[_LETTER[data[stops - 1]] & cut[stops + 1]]] = True
    cut[offsets[offsets < len(data)]] = True
    return np.append(np.flatnonzero(cut), len(data))


class Encoder:
    def __init__(self, text: str):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(text)
        self.model = self.tokenizer.model
        # How a chunk's leading space appears in its first piece: as a mark, or not at all.
        self.mark = self.tokenizer.pre_tokenizer.pre_tokenize_str(" a")[0][0][:-1]
        self.folds = self.tokenizer.normalizer is not None
        self._forget()

    def _plain(self, chunk: str) -> list[int] | None:
        """Ids of a chunk that is one space and a word; None for any other chunk.

        It is a single piece, so only the merges are left to do.
        """
        word = chunk[1:]
        if chunk[0] != " " or not word.isalpha():
            return None
        if self.folds:
            if not word.isascii():
                if not unicodedata.is_normalized("NFC", word):
                    return None
                word = "".join(map(str.lower, word))
                if not word.isalpha():  # some capitals become a letter and a mark, which is a piece of its own
                    return None
            else:
                word = word.lower()
        if not word.isascii():
            word = "".join(map(_BYTE_MARKS.__getitem__, word.encode()))
        return [t.id for t in self.model.tokenize(self.mark + word)]

    def _forget(self) -> None:
        self.slots: dict[str, int] = {}
        self.ids = np.empty(1 << 16, dtype=np.uint32)
        self.ends = np.zeros(1 << 16, dtype=np.int64)

    def _learn(self, chunks: list[str]) -> None:
        for first in range(0, len(chunks), 4096):
            part = chunks[first: first + 4096]
            found = [self._plain(c) for c in part]
            rest = [i for i, ids in enumerate(found) if ids is None]
            for i, e in zip(rest, self.tokenizer.encode_batch_fast([part[i] for i in rest], add_special_tokens=False)):
                found[i] = e.ids
            lengths = np.fromiter(map(len, found), dtype=np.int64, count=len(found))
            n, used = len(self.slots), int(self.ends[len(self.slots)])
            need = used + int(lengths.sum())
            while len(self.ids) < need:
                self.ids = np.concatenate([self.ids, np.empty_like(self.ids)])
            while len(self.ends) <= n + len(part):
                self.ends = np.concatenate([self.ends, np.zeros_like(self.ends)])
            self.ids[used:need] = np.fromiter((i for x in found for i in x), dtype=np.uint32, count=need - used)
            self.ends[n + 1: n + 1 + len(part)] = used + np.cumsum(lengths)
            self.slots.update(zip(part, range(n, n + len(part))))

    def encode(self, texts: pa.Array):
        """Yield (first row, rows, ids, bounds) for runs of texts; bounds delimit each text's ids."""
        for first, rows, data, offsets in text_slices(texts, ENCODED_BYTES):
            cuts = chunk_offsets(data, offsets)
            chunks = pa.LargeStringArray.from_buffers(len(cuts) - 1, pa.py_buffer(cuts.astype(np.int64)), pa.py_buffer(data))
            coded = pc.dictionary_encode(chunks)
            distinct = coded.dictionary.to_numpy(zero_copy_only=False).tolist()  # several times faster than to_pylist
            if len(self.slots) > CACHED_CHUNKS:
                self._forget()
            slots = np.fromiter(map(self.slots.get, distinct, repeat(-1)), dtype=np.int64, count=len(distinct))
            if len(fresh := np.flatnonzero(slots < 0)):
                slots[fresh] = np.arange(len(self.slots), len(self.slots) + len(fresh))
                self._learn([distinct[i] for i in fresh])
            slots = slots[coded.indices.to_numpy(zero_copy_only=False)] if len(distinct) else slots
            begins = self.ends[slots]
            lengths = self.ends[slots + 1] - begins
            total = np.concatenate([[0], np.cumsum(lengths)])
            ids = self.ids[np.repeat(begins - total[:-1], lengths) + np.arange(total[-1])]
            yield first, rows, ids, total[np.searchsorted(cuts, offsets)]


def with_end(ids: np.ndarray, bounds: np.ndarray, end_id: int) -> tuple[np.ndarray, np.ndarray]:
    """Append ``end_id`` to every text's ids; returns the new ids and bounds."""
    texts = len(bounds) - 1
    ends = bounds + np.arange(texts + 1)
    out = np.full(len(ids) + texts, end_id, dtype=np.uint32)
    inside = np.ones(len(out), dtype=bool)
    inside[ends[1:] - 1] = False
    out[inside] = ids
    return out, ends


def id_bytes(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """A binary column holding each run of ids as little-endian unsigned 32-bit integers."""
    offsets = (bounds * 4).astype(np.int64)
    return pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(offsets), pa.py_buffer(ids.astype("<u4"))]).cast(pa.binary())
