"""Repeated byte strings against a dictionary of all windows."""

from __future__ import annotations

import hashlib
from collections import Counter

import numpy as np
import pytest

from quotecast.llm import jobs, suffix_dedup


def expected(texts: list[tuple], length: int) -> Counter:
    seen = Counter(hash(t[i:i + length]) for _, t in texts for i in range(len(t) - length + 1))
    out = Counter()
    for i, t in texts:
        gone = bytearray(len(t))
        end = 0
        for at in range(len(t) - length + 1):
            if seen[hash(t[at:at + length])] > 1:
                gone[max(at, end):at + length] = b"\x01" * (at + length - max(at, end))
                end = at + length
        spans = sum(g and not before for g, before in zip(gone, b"\x00" + gone))
        left = bytes(c for c, g in zip(t, gone) if not g)
        out[i, len(t), sum(gone), spans, hashlib.sha256(left).hexdigest()] += 1
    return out


@pytest.mark.parametrize("data", [b"banana", b"a" * 700, b"abcabcabd" * 90, bytes(np.random.default_rng(1).integers(97, 100, 3000, np.uint8)),
                                  b"acdAbcdB", *(bytes(np.random.default_rng(n).integers(0, 256, 600, np.uint8)) for n in range(5))])
def test_suffix_array_and_common_prefixes(data):
    got = suffix_dedup.suffix_array(np.frombuffer(data, np.uint8), len(data))
    want = sorted(range(len(data)), key=lambda i: data[i:])
    assert got.tolist() == want

    def common(a, b):
        n = 0
        while max(a, b) + n < len(data) and data[a + n] == data[b + n]:
            n += 1
        return n

    prefixes = suffix_dedup.common_prefixes(np.frombuffer(data, np.uint8), got)
    assert prefixes[1:].tolist() == [common(a, b) for a, b in zip(want, want[1:])]


def test_passage_after_different_bytes():
    passage = b"the same passage"
    texts = [b"7" + passage, b"8" + passage]
    flags = suffix_dedup.repeated_windows(texts, np.array([10, 10]), np.array([1, 1]), 8)
    assert [f.tolist() for f in flags] == [[False] + [True] * 9] * 2


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_repeated_strings(spark, which, request):
    folder = request.getfixturevalue(which)
    rows = spark.read.parquet(f"{folder}/documents.parquet").select("doc_id", "text").collect()
    want = expected([(r[0], (r[1] or "").encode()) for r in rows], 400)
    assert sum(n for _, _, n, _, _ in want) > 0
    got = jobs.repeated_strings(spark, folder).collect()
    assert Counter(tuple(r)[:5] for r in got) == want
    whole = [r for r in got if "\ufffd" not in r["text"]]  # no character was cut in half
    assert len(whole) > len(got) / 2
    assert all(hashlib.sha256(r["text"].encode()).hexdigest() == r["kept_sha256"] for r in whole)


def test_lists_are_merged_by_binary_search():
    rng = np.random.default_rng(4)
    lists = [np.unique(rng.integers(0, 300, n).astype(np.uint64)) for n in (0, 40, 90, 1, 60)]
    seen = Counter(v for values in lists for v in values.tolist())
    assert suffix_dedup.in_several(lists).tolist() == sorted(v for v, n in seen.items() if n > 1)
    assert suffix_dedup.in_several(lists[:1]).tolist() == []


@pytest.mark.parametrize("shard_contexts", [1, 3, 1024])
def test_short_strings_in_made_up_texts(spark, shard_contexts):
    rng = np.random.default_rng(2)
    words = ["ab", "ba", "abba", "é", "x", "\n"]
    texts = ["".join(rng.choice(words, n)) for n in rng.integers(0, 60, 60)]
    rows = [(i, t, "clash") for i, t in enumerate(texts)] + [(None, None, None), (3, texts[3], "clash"), (70, "a" * 500, None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    got = suffix_dedup.without_repeats(docs, length=16, shard_contexts=shard_contexts).collect()
    found = Counter((r["doc"]["doc_id"], r["n_bytes"], r["n_removed"], r["n_spans"], hashlib.sha256(r["kept"]).hexdigest()) for r in got)
    assert found == expected([(i, (t or "").encode()) for i, t, _ in rows], 16)
    assert suffix_dedup.without_repeats(docs.limit(0)).count() == 0
