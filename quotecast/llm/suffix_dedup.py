"""Repeated byte strings: every byte that lies in a string of ``length`` bytes found elsewhere too.

Suffix arrays settle which strings repeat, and shards are chosen so that equal
strings always meet in one:

1. Every window of ``length`` bytes has an anchor, the place in it where a
   rolling hash of shorter strings is smallest.  Equal windows have equal
   anchors, so only windows whose anchor string occurs elsewhere can repeat.
2. The windows of one anchor form a context.  A context that occurs twice is
   repeated as a whole; only different contexts of one anchor string are
   compared, one copy of each.
3. Shards hold the contexts of some anchor strings.  Each sorts its suffixes
   by Larsson-Sadakane refinement and takes the common prefixes of neighbours
   by Kasai's rule; windows in a run of long enough prefixes repeat.
4. The contexts of a very common anchor string are dealt to several shards.
   Each of these also lists its distinct windows in order, and the lists are
   merged two by two, looking the windows of one up in the other by binary
   search; what both hold repeats.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quotecast.llm.common import key_table, stored, text_of, whole_row

LENGTH = 400
# Bytes of text that are hashed, and of contexts that are sorted, at a time.
CHUNK_BYTES = 1 << 20
SHARD_BYTES = 1 << 20
# Different contexts of one anchor string that a shard holds about.
SHARD_CONTEXTS = 1024

# Anchor strings (one number each) that are broadcast at most.
BROADCAST_ANCHORS = 2_000_000

_END = 255  # no byte of UTF-8; stands between texts
_BASE = 0x9E3779B97F4A7C15
_BYTES = np.random.default_rng(5).integers(0, 2**63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
_powers = [np.ones(1, np.uint64), np.ones(1, np.uint64)]


class RollingHash:
    """64-bit hashes of all substrings of a byte array, equal for equal strings wherever they are."""

    def __init__(self, data: np.ndarray):
        n = len(data) + 1
        if len(_powers[0]) < n:
            for i, base in enumerate((_BASE, pow(_BASE, -1, 1 << 64))):
                _powers[i] = np.full(n, base, np.uint64)
                _powers[i][0] = 1
                np.multiply.accumulate(_powers[i], out=_powers[i])
        self.sums = np.zeros(n, np.uint64)
        np.cumsum(_BYTES[data] * _powers[0][:n - 1], out=self.sums[1:])

    def __call__(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return (self.sums[end] - self.sums[start]) * _powers[1][start]

    def all(self, length: int) -> np.ndarray:
        return (self.sums[length:] - self.sums[:-length]) * _powers[1][:len(self.sums) - length]


def anchors(texts: list[bytes], length: int) -> tuple[np.ndarray, ...]:
    """The contexts of the texts: text number, first window, number of windows, anchor hash, context hash."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    span = 1 << ((length * 5 // 8).bit_length() - 1)  # anchor strings in a window
    if len(data) <= length:
        return tuple(np.empty(0, np.int64) for _ in range(5))
    rolling = RollingHash(data)
    strings = rolling.all(length - span + 1)
    best = strings >> np.uint64(32) << np.uint64(32) | np.arange(len(strings), dtype=np.uint64)
    width = 1
    while width < span:
        best = np.minimum(best[:-width], best[width:])
        width *= 2
    ends = np.flatnonzero(data == _END)
    of = np.repeat(np.arange(len(texts)), np.diff(np.r_[-1, ends]))[:len(best)]
    inside = np.flatnonzero(np.arange(len(best)) + length <= ends[of])
    if not len(inside):
        return tuple(np.empty(0, np.int64) for _ in range(5))
    anchor = (best[inside] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    first = np.flatnonzero(np.r_[True, (anchor[1:] != anchor[:-1]) | (of[inside][1:] != of[inside][:-1])])
    start, count, anchor = inside[first], np.diff(np.r_[first, len(inside)]), anchor[first]
    text = of[start]
    whole = rolling(start, start + count + length - 1) + (anchor - start).astype(np.uint64) * np.uint64(_BASE)
    return text, start - np.r_[0, ends[:-1] + 1][text], count, strings[anchor].view(np.int64), whole.view(np.int64)


def _contexts(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """The contexts of a task's rows ``(doc_id, text_hash, text)``."""
    def found(ids, hashes, texts):
        text, start, count, anchor, context = anchors(texts, length)
        return pa.RecordBatch.from_arrays(
            [pa.array(ids, pa.int64()).take(pa.array(text)), pa.array(hashes, pa.int64()).take(pa.array(text)),
             *(pa.array(c, pa.int64()) for c in (start, count, anchor, context))],
            ["doc_id", "text_hash", "start", "count", "anchor", "context"])

    for batch in batches:
        ids, hashes, texts, held = [], [], [], 0
        for i, h, t in zip(*(batch.column(c) for c in range(3))):
            data = t.as_py().encode("utf-8", "surrogatepass")
            if len(data) >= length:
                ids.append(i.as_py())
                hashes.append(h.as_py())
                texts.append(data)
                held += len(data)
            if held >= CHUNK_BYTES:
                yield found(ids, hashes, texts)
                ids, hashes, texts, held = [], [], [], 0
        if texts:
            yield found(ids, hashes, texts)


def suffix_array(data: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes of ``data`` ordered by their first ``depth`` bytes at least.

    Suffixes start in groups of equal first bytes.  Each round orders the
    members of every unfinished group by the group of the suffix that lies as
    far behind them as the groups are alike, which doubles that length.
    """
    n = len(data)
    bits = n.bit_length()
    padded = np.r_[data, np.zeros(5, np.uint8)].astype(np.uint64)
    key = sum(padded[i:i + n] << np.uint64(8 * (4 - i)) for i in range(5))
    group = np.zeros(n + 1, np.int64)  # numbered by the place of their last member, from 1; 0 is the end of the data
    order, places, known = np.arange(n), np.arange(n), 0
    while True:
        if known:
            high, low = group[order], group[np.minimum(order + known, n)]
            key = (high.astype(np.uint64) << np.uint64(bits)) | low.astype(np.uint64)
        width = 2 * bits if known else 40
        if width + bits <= 64:  # a plain sort of key and suffix together is several times faster than argsort
            packed = np.sort(key << np.uint64(bits) | order.astype(np.uint64))
            order, key = (packed & np.uint64((1 << bits) - 1)).astype(np.int64), packed >> np.uint64(bits)
        else:
            by = np.argsort(key, kind="stable")
            order, key = order[by], key[by]
        if not known:
            result = order.copy()
        result[places] = order
        last = np.flatnonzero(np.r_[key[1:] != key[:-1], True])
        sizes = np.diff(np.r_[-1, last])
        group[order] = np.repeat(places[last] + 1, sizes)
        known = 2 * known if known else 5
        open_ = np.repeat(sizes > 1, sizes)
        if known >= depth or not open_.any():
            return result
        order, places = order[open_], places[open_]


def common_prefixes(data: np.ndarray, order: np.ndarray) -> np.ndarray:
    """Length of the common prefix of each suffix in ``order`` with the one before it.

    Kasai's rule: when two text neighbours also follow neighbours in the
    order, the second pair has one byte less in common than the first, if that
    had any.  So only pairs that do not continue such a chain are compared,
    eight bytes at a time.
    """
    n = len(data)
    before = np.full(n, n)
    before[order[1:]] = order[:-1]
    alike = data[:-1] == data[np.minimum(before[:-1], n - 1)]
    heads = np.flatnonzero(np.r_[True, (before[1:] != before[:-1] + 1) | ~alike])
    padded = np.r_[data, np.zeros(8, np.uint8)].astype(np.uint64)
    words = np.r_[sum(padded[i:i + n] << np.uint64(8 * i) for i in range(8)), np.uint64(0)]
    length = np.zeros(len(heads), np.int64)
    open_ = np.flatnonzero(before[heads] < n)
    while len(open_):
        a, b = heads[open_] + length[open_], before[heads[open_]] + length[open_]
        differ = words[np.minimum(a, n)] ^ words[np.minimum(b, n)]
        low = differ & (~differ + np.uint64(1))
        same = np.where(differ == 0, 8, np.bitwise_count(low - np.uint64(1)) // 8).astype(np.int64)
        room = n - np.maximum(a, b)
        length[open_] += np.minimum(same, room)
        open_ = open_[(same == 8) & (room > 8)]
    chain = np.diff(np.r_[heads, n])
    return (np.repeat(length + heads, chain) - np.arange(n))[order]


def repeated_windows(texts: list[bytes], counts: np.ndarray, times: np.ndarray, length: int) -> list[np.ndarray]:
    """Per context, which of its first ``counts`` windows occur twice or more when it occurs ``times`` times."""
    data = np.frombuffer(b"\xff".join(texts) + b"\xff", np.uint8)
    start = np.cumsum([0] + [len(t) + 1 for t in texts[:-1]])
    edge = np.zeros(len(data) + 1, np.int64)
    np.add.at(edge, start, times)
    np.add.at(edge, start + counts, -times)
    weight = np.cumsum(edge)[:-1]  # occurrences that a suffix stands for; 0 where no window of a context starts
    order = suffix_array(data, length)
    first = np.flatnonzero(np.r_[True, common_prefixes(data, order)[1:] < length])
    total = np.add.reduceat(weight[order], first)
    repeated = np.zeros(len(data), bool)
    repeated[order] = np.repeat(total > 1, np.diff(np.r_[first, len(order)]))
    return [repeated[s:s + c] for s, c in zip(start.tolist(), counts.tolist())]


def _runs(flags: np.ndarray, length: int) -> list[dict]:
    """Bytes covered by flagged windows, as runs from the first window's start."""
    edges = np.flatnonzero(np.diff(np.r_[False, flags, False].astype(np.int8)))
    return [{"from": int(a), "to": int(b) + length - 1} for a, b in zip(edges[::2], edges[1::2])]


def window_lists(texts: list[bytes], counts: np.ndarray, length: int, parts: int) -> Iterator[tuple[np.ndarray, ...]]:
    """The distinct windows of a shard as (hash, context number, offset), ordered by hash and cut into ``parts`` ranges."""
    rolling = RollingHash(np.frombuffer(b"".join(texts), np.uint8))
    context = np.repeat(np.arange(len(texts)), counts)
    offset = np.arange(len(context)) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.cumsum([0] + [len(t) for t in texts[:-1]])[context] + offset
    hashes, first = np.unique(rolling(at, at + length), return_index=True)
    edges = np.searchsorted(hashes, np.array([(i << 64) // parts for i in range(1, parts)], np.uint64))
    for piece in np.split(np.arange(len(hashes)), edges):
        yield hashes[piece], context[first[piece]], offset[first[piece]]


def in_several(lists: list[np.ndarray]) -> np.ndarray:
    """The values that stand in more than one of some sorted lists of distinct values, in order."""
    shared = [np.empty(0, np.uint64)]
    while len(lists) > 1:
        merged = []
        for a, b in zip(lists[::2], lists[1::2]):
            at = np.searchsorted(a, b)
            same = at < len(a)
            same[same] = a[at[same]] == b[same]
            shared.append(b[same])
            merged.append(np.insert(a, at[~same], b[~same]))
        lists = merged + lists[2 * len(merged):]
    return np.unique(np.concatenate(shared))


RUNS = pa.list_(pa.struct([("from", pa.int64()), ("to", pa.int64())]))
SETTLED = pa.schema([("anchor", pa.int64()), ("context", pa.int64()), ("runs", RUNS)])
# Windows of a split anchor string: numbers as bytes, one entry per window; ``part`` is the range of hashes.
LISTED = pa.schema([("part", pa.int64()), ("hashes", pa.binary()), ("contexts", pa.binary()), ("offsets", pa.binary())])
SHARD_ROWS = pa.schema([*SETTLED, *LISTED])
RUNS_SQL = "anchor bigint, context bigint, runs array<struct<from:bigint,to:bigint>>"
SHARD_SQL = f"{RUNS_SQL}, part bigint, hashes binary, contexts binary, offsets binary"


def _shards(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Settle a task's contexts ``(anchor, shard, parts, context, count, times, text)``, sorted by the first two."""
    rows, held = [], 0

    def settled():
        _, _, _, contexts, count, times, texts = zip(*rows)
        flags = repeated_windows(list(texts), np.array(count), np.array(times), length)
        out = [{"anchor": r[0], "context": c, "runs": _runs(f, length)} for r, c, f in zip(rows, contexts, flags) if f.any()]
        for (anchor, _, parts), some in groupby(rows, itemgetter(0, 1, 2)):
            if parts > 1:
                _, _, _, contexts, count, _, texts = zip(*some)
                names = np.array(contexts, np.int64)
                for part, (hashes, context, offset) in enumerate(window_lists(list(texts), np.array(count), length, parts)):
                    out.append({"anchor": anchor, "part": part, "hashes": hashes.tobytes(),
                                "contexts": names[context].tobytes(), "offsets": offset.astype(np.int32).tobytes()})
        return pa.RecordBatch.from_pylist(out, SHARD_ROWS)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            if held >= SHARD_BYTES and row[:2] != rows[-1][:2]:
                yield settled()
                rows, held = [], 0
            rows.append(row)
            held += len(row[-1])
    if rows:
        yield settled()


def _merged(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Windows that several shards hold, from their lists ``(anchor, part, hashes, contexts, offsets)``, sorted by the first two."""
    rows = (row for batch in batches for row in zip(*(c.to_pylist() for c in batch.columns)))
    for (anchor, _), some in groupby(rows, itemgetter(0, 1)):
        lists = [(np.frombuffer(h, np.uint64), np.frombuffer(c, np.int64), np.frombuffer(o, np.int32)) for _, _, h, c, o in some]
        shared = in_several([hashes for hashes, _, _ in lists])
        for hashes, contexts, offsets in lists:
            found = np.isin(hashes, shared, assume_unique=True)
            at = np.lexsort((offsets[found], contexts[found]))
            windows = zip(contexts[found][at].tolist(), offsets[found][at].tolist())
            out = [{"anchor": anchor, "context": context, "runs": [{"from": o, "to": o + length} for _, o in own]}
                   for context, own in groupby(windows, itemgetter(0))]
            if out:
                yield pa.RecordBatch.from_pylist(out, SETTLED)


def repeated_spans(docs: DataFrame, length: int = LENGTH, shard_contexts: int = SHARD_CONTEXTS) -> DataFrame:
    """Per document ``(doc_id, text_hash, text)`` with repeats: ``spans``, the byte ranges they cover.

    Ranges may overlap.  Rows repeated with id and text are separate occurrences.
    """
    columns = "doc_id bigint, text_hash bigint, start bigint, count bigint, anchor bigint, context bigint"
    found = docs.select("doc_id", "text_hash", "text").mapInArrow(lambda it: _contexts(it, length), columns)
    often = found.groupBy("anchor").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("anchor")
    places = stored(found.join(key_table(often, BROADCAST_ANCHORS), "anchor", "left_semi"))
    contexts = stored(places.groupBy("anchor", "context").agg(
        F.count(F.lit(1)).alias("times"), F.min(F.struct("doc_id", "text_hash", "start", "count")).alias("at")))
    several = contexts.groupBy("anchor").agg(F.count(F.lit(1)).alias("different")).where("different > 1")
    parts = F.ceil(F.col("different") / shard_contexts).alias("parts")
    compared = (contexts.join(key_table(several.select("anchor", parts), BROADCAST_ANCHORS), "anchor")
                .withColumn("shard", F.pmod("context", "parts"))
                .groupBy("at.doc_id", "at.text_hash")
                .agg(F.collect_list(F.struct("anchor", "shard", "parts", "context", "at.start", "at.count", "times")).alias("cuts"))
                .select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "cuts"))

    @F.arrow_udf("array<binary>")
    def cut(texts: pa.Array, cuts: pa.Array) -> pa.Array:
        out = []
        for text, wanted in zip(texts, cuts):
            data = text.as_py().encode("utf-8", "surrogatepass")
            out.append([data[c["start"]:c["start"] + c["count"] + length - 1] for c in wanted.as_py()])
        return pa.array(out, pa.list_(pa.binary()))

    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    texts = (docs.join(compared, same).dropDuplicates(["doc_id", "text_hash"])
             .select("cuts", cut("text", "cuts").alias("texts"))
             .select(F.explode(F.arrays_zip("cuts", "texts")).alias("c"))
             .select(*[f"c.cuts.{c}" for c in ("anchor", "shard", "parts", "context", "count", "times")], F.col("c.texts").alias("text")))
    shards = stored(texts.repartition("anchor", "shard").sortWithinPartitions("anchor", "shard", "context")
                    .mapInArrow(lambda it: _shards(it, length), SHARD_SQL))
    lists = shards.where("part IS NOT NULL").select("anchor", "part", "hashes", "contexts", "offsets")
    across = (lists.repartition("anchor", "part").sortWithinPartitions("anchor", "part")
              .mapInArrow(lambda it: _merged(it, length), RUNS_SQL))
    settled = shards.where("part IS NULL").select("anchor", "context", "runs").unionByName(across)
    whole = contexts.where("times > 1").select("anchor", "context", F.array(F.struct(
        F.lit(0).cast("bigint").alias("from"), (F.col("at.count") + length - 1).alias("to"))).alias("runs"))
    once = contexts.where("times = 1").select("anchor", "context")
    runs = whole.unionByName(settled.join(once, ["anchor", "context"], "left_semi"))
    spans = F.transform("runs", lambda r: F.struct((r["from"] + F.col("start")).alias("from"), (r["to"] + F.col("start")).alias("to")))
    return (places.join(runs, ["anchor", "context"]).select("doc_id", "text_hash", spans.alias("spans"))
            .groupBy("doc_id", "text_hash").agg(F.flatten(F.collect_list("spans")).alias("spans")))


def without_repeats(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", length: int = LENGTH,
                    shard_contexts: int = SHARD_CONTEXTS) -> DataFrame:
    """Documents without the bytes that lie in a string of ``length`` bytes starting anywhere else too.

    Texts are taken as UTF-8, null as empty; strings never cross documents,
    and all copies go.  What is left of a character cut in half stays as
    bytes.  Rows repeated with id and text count as repeats of each other.
    Short texts and empty tables come back unchanged.

    Columns: ``doc`` (the row as it came), ``kept`` (binary), ``n_bytes, n_removed, n_spans``.
    """
    rows = docs.select(whole_row(docs), F.col(doc_id).cast("bigint").alias("doc_id"), F.xxhash64(text_of(text)).alias("text_hash"),
                       text_of(text).alias("text"))
    spans = repeated_spans(rows, length, shard_contexts).select(F.col("doc_id").alias("of_id"), F.col("text_hash").alias("of_hash"), "spans")

    @F.arrow_udf("struct<kept:binary,n_removed:bigint,n_spans:bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kept, removed, runs = [], [], []
        for text, covered in zip(texts, spans):
            data = text.as_py().encode("utf-8", "surrogatepass")
            parts, at, gone, n = [], 0, 0, 0
            end = -1
            for span in sorted((s["from"], s["to"]) for s in covered.as_py() or ()):
                if span[0] > end:
                    n += 1
                    parts.append(data[at:span[0]])
                gone += max(0, span[1] - max(span[0], end))
                at = end = max(end, span[1])
            kept.append(b"".join([*parts, data[at:]]))
            removed.append(gone)
            runs.append(n)
        return pa.StructArray.from_arrays([pa.array(kept, pa.binary()), pa.array(removed, pa.int64()), pa.array(runs, pa.int64())],
                                          ["kept", "n_removed", "n_spans"])

    same = F.col("doc_id").eqNullSafe(F.col("of_id")) & (F.col("text_hash") == F.col("of_hash"))
    whole = text_of(F.col(f"doc.`{text}`"))
    joined = rows.drop("text").join(spans, same, "left").select("doc", F.octet_length(whole).cast("bigint").alias("n_bytes"),
                                                                cut(whole, "spans").alias("c"))
    return joined.select("doc", "c.kept", "n_bytes", "c.n_removed", "c.n_spans")
