"""Packing documents into token sequences, neighbours in content side by side.

Each document's hashed byte n-grams are projected to a few numbers, which
place it on a Hilbert curve.  Documents are range-sorted along the curve, and
each task tokenizes its stretch and fills sequences without a gap, cutting
documents where a sequence is full.  What is left at the end of a stretch is
cut into lengths that are powers of two, so nothing is padded.
"""

from __future__ import annotations

import base64
import json
import os
import re
import zlib
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import text_of

SEQUENCE_TOKENS = 2048
END_OF_DOCUMENT = 1
DIMENSIONS = 4
BITS = 12
FEATURES = 1024

# How the vocabulary's texts are split before byte pairs are merged.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s++$|\s+(?!\S)|\s+"""
# White space as that pattern knows it, in runs that are too long for it to look back in.
LONG_SPACE = re.compile(r"[\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]{10000,}")

PIECES = ("doc_id bigint, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, "
          "sequence_id bigint, offset bigint")


@lru_cache(maxsize=1)  # a worker process loads the vocabulary once, not in every task
def byte_bpe(folder: str) -> Callable[[str], np.ndarray]:
    """The encoder of the 50k byte-level vocabulary in ``folder``.

    The vocabulary's added tokens are single ids wherever a text spells them out.
    """
    import tiktoken

    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as vocabulary:
        added = {token["content"]: token["id"] for token in json.load(vocabulary)["added_tokens"]}
    with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    encoding = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens=added)
    names = tuple(added)

    def encode(text: str) -> np.ndarray:
        ids, at = [], 0
        for run in LONG_SPACE.finditer(text):
            # All but its last character is one split; at the end of a text or before an added token, the whole run is.
            if run.end() < len(text) and not text.startswith(names, run.end()):
                for part in (text[at:run.start()], text[run.start():run.end() - 1]):
                    ids += encoding.encode(part, allowed_special="all")
                at = run.end() - 1
        return np.asarray(ids + encoding.encode(text[at:], allowed_special="all"), "<u4")

    return encode


def hilbert_key(points: np.ndarray, bits: int = BITS) -> np.ndarray:
    """Position along the Hilbert curve of each row of unsigned coordinates (Skilling's transform, 2004)."""
    x = points.astype(np.int64).T.copy()
    n = len(x)
    q = 1 << (bits - 1)
    while q > 1:
        p = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & p)
            x[0] ^= np.where(high, p, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    t = np.zeros_like(x[0])
    q = 1 << (bits - 1)
    while q > 1:
        t ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= t
    key = np.zeros_like(t)
    for b in range(bits - 1, -1, -1):
        for i in range(n):
            key = key << 1 | (x[i] >> b & 1)
    return key


def _vector(text: str) -> np.ndarray:
    """Hashed counts of a text's 4-byte strings, square-rooted and of length 1."""
    b = np.frombuffer(text.encode("utf-8", "surrogatepass") + b"   ", np.uint8).astype(np.uint32)
    grams = (b[:-3] | b[1:-2] << 8 | b[2:-1] << 16 | b[3:] << 24) * np.uint32(0x9E3779B1)
    x = np.sqrt(np.bincount(grams >> np.uint32(22), minlength=FEATURES).astype(np.float32))
    return x / max(1e-9, np.linalg.norm(x))


def with_curve_key(docs: DataFrame, text: str = "text") -> DataFrame:
    """Add ``curve``: where a document's content lies on the Hilbert curve."""
    plane = np.random.default_rng(11).normal(size=(FEATURES, DIMENSIONS)).astype(np.float32)

    @F.arrow_udf("bigint")
    def curve(texts: pa.Array) -> pa.Array:
        if not len(texts):
            return pa.array([], pa.int64())
        spots = np.stack([_vector(t) @ plane for t in texts.to_pylist()])
        return pa.array(hilbert_key(np.clip((spots + 4) / 8, 0, 1 - 1e-6) * (1 << BITS)))

    return docs.withColumn("curve", curve(text_of(text)))


class _Packer:
    """Fills one task's sequences; ``pieces`` are the finished rows."""

    def __init__(self, first_sequence: int, limit: int):
        self.sequence, self.limit = first_sequence, limit
        self.open: list[tuple] = []
        self.filled = 0
        self.pieces: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        at = 0
        while at < len(ids):
            part = ids[at:at + self.limit - self.filled]
            self.open.append((doc_id, at, part, len(ids)))
            self.filled += len(part)
            at += len(part)
            if self.filled == self.limit:
                self._close(self.open)
                self.open, self.filled = [], 0

    def _close(self, parts: list[tuple]) -> None:
        offset = 0
        for doc_id, start, ids, total in parts:
            self.pieces.append((doc_id, start, len(ids), zlib.crc32(ids.tobytes()), total, self.sequence, offset))
            offset += len(ids)
        self.sequence += 1

    def finish(self) -> None:
        """Cut what is left into sequences whose lengths are powers of two, longest first."""
        left = self.open
        while self.filled:
            room = 1 << (self.filled.bit_length() - 1)
            self.filled -= room
            now, later = [], []
            for doc_id, start, ids, total in left:
                if room:
                    now.append((doc_id, start, ids[:room], total))
                if len(ids) > room:
                    later.append((doc_id, start + room, ids[room:], total))
                room -= min(room, len(ids))
            self._close(now)
            left = later
        self.open = []


def _pack(batches: Iterator[pa.RecordBatch], folder: str, limit: int) -> Iterator[pa.RecordBatch]:
    encode = byte_bpe(folder)
    names = [c.split()[0] for c in PIECES.split(", ")]
    packer = _Packer(TaskContext.get().partitionId() << 40, limit)

    def rows():
        columns = list(zip(*packer.pieces))
        packer.pieces = []
        return pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    for batch in batches:
        for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            packer.add(doc_id, np.append(encode(text.as_py()), np.uint32(END_OF_DOCUMENT)))
        if packer.pieces:
            yield rows()
    packer.finish()
    if packer.pieces:
        yield rows()


def pack(docs: DataFrame, tokenizer_folder: str, doc_id: str = "doc_id", text: str = "text",
         sequence_tokens: int = SEQUENCE_TOKENS) -> DataFrame:
    """One row per piece of a document in a sequence of at most ``sequence_tokens`` (a power of two).

    A document is its token ids and an end mark; a null text is the mark
    alone.  Repeated rows are packed each on its own, equal texts are spread
    by id, and an empty table gives no pieces.  Other columns are ignored.
    The tokenizer's folder must exist on every executor.

    Columns: ``doc_id, start, length, ids_crc32, doc_tokens, sequence_id, offset``.
    """
    rows = with_curve_key(docs.select(F.col(doc_id).cast("bigint").alias("doc_id"), text_of(text).alias("text")))
    rows = rows.withColumn("tie", F.xxhash64("doc_id"))
    return (rows.repartitionByRange("curve", "tie").sortWithinPartitions("curve", "tie", "text")
            .select("doc_id", "text").mapInArrow(lambda it: _pack(it, tokenizer_folder, sequence_tokens), PIECES))
