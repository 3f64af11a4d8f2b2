"""Near duplicates by SimHash: fingerprints of 64 bits that differ in a few.

Two fingerprints within ``radius`` bits agree fully in at least one choice of
``blocks - radius`` out of ``blocks`` bit blocks, so only those that share such
a choice are compared.  Each task sorts its fingerprints by shared bits and
compares every one with its 1st, 2nd, 3rd ... follower.  The bits are stored
as planes (bit k of 64 neighbouring rows in one word), so one operation
advances 64 distances: differing bits are added up by carry-save counters, and
words whose distances have all passed the radius are left out of the rest.

Many different fingerprints can crowd around one text and share such a choice.
A crowded group is not compared as it is: its fingerprints are cut into more
blocks, of which a pair must share more, until groups are small by design.

Only a spanning forest of the links leaves a task; the components over all
tasks are found by ``components``.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain, combinations, repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import stored, text_of
from quotecast.llm.components import components

SHINGLE_WORDS = 3
RADIUS = 3
SEED = 42
# Fingerprints of one group that are compared with each other; a larger group is split by more of their bits.
GROUP_PRINTS = 1 << 15
# Blocks for the fingerprints of larger groups.  Pairs that share all but ``radius`` of them differ in few places.
FINE_BLOCKS = 12
# Rows that a task compares at a time.
CHUNK_ROWS = 1 << 20


def fingerprint(text: str, words: int = SHINGLE_WORDS) -> int:
    """The SimHash of a text: each bit is the majority over the XXH64 of its word shingles."""
    found = text.encode("utf-8", "surrogatepass").lower().split()  # lower() and split() of bytes know ASCII only
    if not found:
        return 0
    shingles = map(b" ".join, zip(*(found[i:] for i in range(words)))) if len(found) >= words else [b" ".join(found)]
    n = max(1, len(found) - words + 1)
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), np.uint64, n)
    ones = np.zeros(64, np.int64)
    for at in range(0, n, 1 << 16):
        bits = np.unpackbits(hashes[at:at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(ones * 2 > n, bitorder="little").view(np.uint64)[0])


def with_fingerprint(docs: DataFrame, text: str = "text", words: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` (bigint, the 64 bits as a signed number)."""
    @F.arrow_udf("bigint")
    def simhash(texts: pa.Array) -> pa.Array:
        prints = np.fromiter((fingerprint(t, words) for t in texts.to_pylist()), np.uint64, len(texts))
        return pa.array(prints.view(np.int64))

    return docs.withColumn("fingerprint", simhash(text_of(text)))


def block_count(n: int, radius: int = RADIUS) -> int:
    """Blocks to cut fingerprints into, so that few of ``n`` share the bits that are compared first."""
    for blocks in range(radius + 1, 2 * radius + 1):
        if n >> (64 * (blocks - radius) // blocks) <= 256:
            return blocks
    return 2 * radius + 1


def _masks(blocks: int, radius: int) -> list[int]:
    edges = [round(64 * i / blocks) for i in range(blocks + 1)]
    parts = [((1 << (b - a)) - 1) << a for a, b in zip(edges, edges[1:])]
    return [sum(chosen) for chosen in combinations(parts, blocks - radius)]


def _planes(prints: np.ndarray) -> np.ndarray:
    """Bit planes: word w of row k holds bit k of prints 64 w to 64 w + 63; one spare word at the end."""
    out = np.zeros((64, len(prints) // 64 + 2), np.uint64)
    for k in range(64):
        bits = np.packbits(((prints >> np.uint64(k)) & np.uint64(1)).astype(np.uint8), bitorder="little")
        out[k].view(np.uint8)[:len(bits)] = bits
    return out


def _within(planes: np.ndarray, step: int, valid: np.ndarray, radius: int) -> np.ndarray:
    """Rows i, among the packed ``valid`` ones, whose print is within ``radius`` bits of that of row i + step."""
    words = np.flatnonzero(valid)
    over = ~valid[words]
    size = radius.bit_length()
    start = (1 << size) - 1 - radius  # counters overflow just when the distance passes the radius
    count = [np.full(len(words), ~np.uint64(0) if start >> i & 1 else np.uint64(0)) for i in range(size)]
    skip, shift = divmod(step, 64)
    for k in range(64):
        row = planes[k]
        other = row[words + skip] >> np.uint64(shift)
        if shift:
            other |= row[words + skip + 1] << np.uint64(64 - shift)
        carry = row[words] ^ other
        for i in range(size):
            count[i], carry = count[i] ^ carry, count[i] & carry
        over |= carry
        if k % 8 == 7:
            live = over != ~np.uint64(0)
            if not live.any():
                return np.empty(0, np.int64)
            if live.mean() < 0.7:
                words, over, count = words[live], over[live], [c[live] for c in count]
    lane = np.unpackbits((~over).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    word, bit = np.nonzero(lane)
    return words[word] * 64 + bit


def near_forest(group: np.ndarray, prints: np.ndarray, radius: int = RADIUS) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect, within each group, all prints that chains of ``radius`` bits connect.

    ``group`` numbers runs of equal keys in ascending order.  Returns pairs of
    row numbers, fewer than there are rows.
    """
    root = np.arange(len(prints))

    def find(i: int) -> int:
        while root[i] != i:
            root[i] = root[root[i]]
            i = root[i]
        return i

    rows, step, limit = np.arange(len(prints)), 1, 16
    sizes = np.bincount(group)[group] if len(group) else group
    while len(rows := rows[sizes[rows] > step]):  # groups without a follower that far are done
        planes, own = _planes(prints[rows]), group[rows]
        for step in range(step, min(limit, len(rows))):
            same = np.zeros(planes.shape[1] * 8, np.uint8)
            packed = np.packbits(own[:-step] == own[step:], bitorder="little")
            same[:len(packed)] = packed
            at = _within(planes, step, same.view(np.uint64), radius)
            a, b = rows[at], rows[at + step]
            new = root[a] != root[b]
            for i, j in zip(a[new].tolist(), b[new].tolist()):
                i, j = find(i), find(j)
                root[max(i, j)] = min(i, j)
            while new.any() and (root != root[root]).any():
                root = root[root]
        step, limit = limit, 2 * limit
    child = np.flatnonzero(root != np.arange(len(root)))
    return child, root[child]


def _links(batches: Iterator[pa.RecordBatch], radius: int, most: int | None, chunk: int = CHUNK_ROWS) -> Iterator[pa.RecordBatch]:
    """The links of one task's rows ``(part, shared, fingerprint)``, sorted by the first two.

    The fingerprints of groups with more than ``most`` rows come back unlinked, with a null ``b``.
    """
    def batch(a: np.ndarray, b: np.ndarray | None = None) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array(a), pa.nulls(len(a), pa.int64()) if b is None else pa.array(b)], ["a", "b"])

    held, n, crowded = [], 0, None
    for rows in chain(batches, [None]):
        if rows is not None:
            held.append(np.array([c.to_numpy() for c in rows.columns], np.int64))
            n += rows.num_rows
        if not n or rows is not None and n < chunk:
            continue
        keys, prints = np.split(np.hstack(held), [2])
        prints = prints[0]
        first = np.flatnonzero(np.r_[True, (keys[:, 1:] != keys[:, :-1]).any(axis=0)])
        sizes = np.diff(np.r_[first, n])
        large = sizes > (most or n)
        large[0] |= tuple(keys[:, 0]) == crowded  # goes on from the chunk before
        whole = ~large
        whole[-1] &= rows is None  # the last group may go on
        crowded = tuple(keys[:, -1]) if large[-1] else None
        if large.any():
            yield batch(prints[np.repeat(large, sizes)])
        ready = np.repeat(whole, sizes)
        compared = prints[ready]
        a, b = near_forest(np.repeat(np.arange(whole.sum()), sizes[whole]), compared.view(np.uint64), radius)
        yield batch(compared[a], compared[b])
        left = ~(ready | np.repeat(large, sizes))
        held, n = [np.vstack([keys[:, left], prints[left]])], int(left.sum())


def _compared(prints: DataFrame, blocks: int, radius: int, most: int | None) -> DataFrame:
    """Links ``(a, b)`` among fingerprints that share all but ``radius`` of their blocks; see ``_links``."""
    signed = [m - (1 << 64) if m >> 63 else m for m in _masks(blocks, radius)]
    keys = F.array(*[F.struct(F.lit(i).alias("part"), F.col("fingerprint").bitwiseAND(F.lit(m).cast("bigint")).alias("shared"))
                     for i, m in enumerate(signed)])
    spread = prints.select(F.explode(keys).alias("k"), "fingerprint").select("k.part", "k.shared", "fingerprint")
    return (spread.repartition("part", "shared").sortWithinPartitions("part", "shared")
            .mapInArrow(lambda it: _links(it, radius, most), "a bigint, b bigint"))


def near_links(prints: DataFrame, n: int, radius: int = RADIUS, group_prints: int = GROUP_PRINTS) -> DataFrame:
    """Links ``(a, b)`` that connect all of the ``n`` distinct fingerprints within ``radius`` bits."""
    links = stored(_compared(prints, block_count(n, radius), radius, group_prints))
    crowded = links.where("b IS NULL").select(F.col("a").alias("fingerprint")).distinct()
    return links.where("b IS NOT NULL").unionByName(_compared(crowded, max(FINE_BLOCKS, 2 * radius + 2), radius, None))


def near_duplicates(docs: DataFrame, doc_id: str = "doc_id", text: str = "text",
                    words: int = SHINGLE_WORDS, radius: int = RADIUS) -> DataFrame:
    """One row per document: its fingerprint and the smallest id that links of ``radius`` bits lead to.

    Texts without words, null among them, have fingerprint zero and are
    linked like others.  A component's id is null only if all its ids are.
    ``stays`` is true for one document of each component, the one with the
    smallest id; rows repeated with id and text are one document and get
    equal results.  Empty tables give none.

    Columns: ``doc_id, text_hash`` (XXH64), ``fingerprint`` (bigint), ``component_id, stays``.
    """
    texts = docs.select(F.col(doc_id).alias("doc_id"), F.xxhash64(text).alias("text_hash"), F.col(text).alias("text"))
    rows = stored(with_fingerprint(texts, "text", words).select("doc_id", "text_hash", "fingerprint"))
    me = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash")
    prints = stored(rows.groupBy("fingerprint").agg(F.min(me).alias("low")))
    tree = components(near_links(prints.select("fingerprint"), prints.count(), radius))
    placed = prints.join(tree.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "low", F.coalesce("root", "fingerprint").alias("root"))
    lowest = placed.groupBy("root").agg(F.min("low").alias("first"))
    known = placed.join(lowest, "root").select("fingerprint", "first")
    return rows.join(known, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        me.eqNullSafe(F.col("first")).alias("stays"))
