"""The corpus operators against plain-Python statements of what they return."""

from __future__ import annotations

import base64
import hashlib
import re
import zlib
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql import functions as F

from quotecast.llm import (exact_dedup, jobs, language_id, line_dedup, mixing, packing, quality, secret_scan, simhash,
                           warc)
from quotecast.llm.components import components

WORD = re.compile(r"[^\x20\x09-\x0D]+")
SCHEMA = "doc_id bigint, text string, source string, size string, kept string"  # the last two clash with results

# Made up for the tests: nulls, empty and blank texts, ties, a repeated row and a long text.
ODD = [
    (1, "a b c\nd e f\ng h i\nlast", "x", None, "1"), (2, "a b c\nd e f\ng h i\nother", "x", "s", None),
    (3, None, "y", None, None), (4, "", None, None, None), (5, " \n\n \n\n", "y", None, None),
    (6, "é ü\x1cß word", "y", None, None), (7, "same text", "x", None, None), (8, "same text", "x", None, None),
    (8, "same text", "x", None, None), (None, "no id", "z", None, None), (9, "long " * 60_000, "z", None, None),
]


@pytest.fixture(scope="module")
def odd_docs(spark):
    return spark.createDataFrame(ODD, SCHEMA)


@pytest.fixture(scope="module")
def documents(spark, sf001):
    return {r["doc_id"]: r for r in spark.read.parquet(f"{sf001}/documents.parquet").collect()}


def by_id(df):
    return {r["doc_id"]: r for r in df.collect()}


def test_exact_copies(spark, sf001, documents):
    groups = defaultdict(list)
    for i, r in documents.items():
        groups[r["text"] or ""].append(i)
    got = by_id(jobs.exact_copies(spark, sf001))
    assert len(got) == len(documents)
    for text, ids in groups.items():
        digest = hashlib.sha256(text.encode()).hexdigest()
        for i in ids:
            assert tuple(got[i]) == (i, max(ids), len(ids), i == max(ids), digest)


@pytest.mark.parametrize("counters", [2, 1024])
def test_exact_copies_of_odd_rows(odd_docs, counters):
    rows = exact_dedup.exact_duplicates(odd_docs, counters=counters).collect()
    assert len(rows) == len(ODD)
    same = [r for r in rows if r["group_size"] == 3]
    assert len(same) == 3 and sum(r["kept"] for r in same) == 1 and {r["keep_id"] for r in same} == {8}
    assert {r["keep_id"] for r in rows if r["doc_id"] in (3, 4)} == {4}
    assert exact_dedup.exact_duplicates(odd_docs.limit(0)).count() == 0


def expected_targets(sizes: dict, weights=(3, 1, 2), share=1.5, cap=2.0) -> dict:
    names = sorted(sizes, key=lambda s: (s is None, s or ""))
    weight = {s: weights[i % 3] for i, s in enumerate(names)}
    target, open_, left = {}, set(names), share * sum(sizes.values())
    while open_:
        level = left / sum(weight[s] for s in open_)
        full = {s for s in open_ if level * weight[s] > cap * sizes[s]}
        if not full:
            return target | {s: level * weight[s] for s in open_}
        for s in full:
            target[s] = cap * sizes[s]
            left -= target[s]
        open_ -= full
    return target


def test_source_mix(spark, sf001, documents):
    got = by_id(jobs.source_mix(spark, sf001))
    size = {i: len(WORD.findall(r["text"] or "")) for i, r in documents.items()}
    source_size, taken = Counter(), Counter()
    for i, r in documents.items():
        source_size[r["source"]] += size[i]
        taken[r["source"]] += got[i]["taken"]
    targets = expected_targets(source_size)
    for i, r in documents.items():
        assert got[i]["size"] == size[i] and got[i]["source_size"] == source_size[r["source"]]
        assert got[i]["target"] == pytest.approx(targets[r["source"]])
        assert got[i]["taken"] <= 2 * size[i]
    largest = max(size.values())
    assert all(abs(taken[s] - targets[s]) <= largest / 2 for s in targets)
    assert by_id(jobs.source_mix(spark, sf001)) == got


def test_source_mix_of_odd_rows(odd_docs):
    rows = mixing.measured(odd_docs)
    mixed = mixing.mix(rows, mixing.mixing_plan(rows)).collect()
    assert len(mixed) == len(ODD)
    assert {r["source"] for r in mixed} == {"x", "y", "z", None}
    none = mixing.measured(odd_docs.limit(0))
    assert mixing.mix(none, mixing.mixing_plan(none)).count() == 0


def expected_lines(texts: list[tuple]) -> dict:
    first = {}
    for i, text in sorted(texts):
        lines = text.split("\n")
        for at in range(len(lines) - 2):
            first.setdefault("\n".join(lines[at:at + 3]), (i, at))
    out = {}
    for i, text in texts:
        lines = text.split("\n")
        gone = set()
        for at in range(len(lines) - 2):
            window = "\n".join(lines[at:at + 3])
            if WORD.search(window) and first[window] != (i, at):
                gone |= {at, at + 1, at + 2}
        out[i] = (len(lines), len(gone), "\n".join(x for n, x in enumerate(lines) if n not in gone))
    return out


def test_repeated_lines(spark, sf001, documents):
    want = expected_lines([(i, r["text"]) for i, r in documents.items()])
    got = by_id(jobs.repeated_lines(spark, sf001))
    assert sum(n for _, n, _ in want.values()) > 0
    assert {i: tuple(r)[1:] for i, r in got.items()} == want


def test_repeated_lines_of_odd_rows(odd_docs):
    got = line_dedup.without_repeated_lines(odd_docs).select("doc.doc_id", "doc.size", "kept_text", "n_removed").collect()
    assert len(got) == len(ODD)
    texts = {r["doc_id"]: r["kept_text"] for r in got}
    assert texts[1] == ODD[0][1] and texts[2] == "other" and texts[3] is None and texts[5] == ODD[4][1]


def slow_fingerprint(text: str) -> int:
    words = [w for w in WORD.findall(re.sub("[A-Z]+", lambda m: m[0].lower(), text))]
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def expected_components(prints: dict) -> dict:
    ids, fp = np.array(sorted(prints)), np.array([prints[i] for i in sorted(prints)], np.uint64)
    near = np.bitwise_count(fp[:, None] ^ fp[None, :]) <= 3
    label = ids.copy()
    while True:
        new = np.where(near, label[None, :], ids.max()).min(axis=1)
        if (new == label).all():
            return dict(zip(ids.tolist(), label.tolist()))
        label = new


def test_near_copies(spark, sf001, documents):
    got = by_id(jobs.near_copies(spark, sf001))
    prints = {i: int(r["fingerprint"], 16) for i, r in got.items()}
    for i in list(documents)[:150]:
        assert prints[i] == slow_fingerprint(documents[i]["text"])
    assert {i: r["component_id"] for i, r in got.items()} == expected_components(prints)


def test_near_copies_of_odd_rows(odd_docs):
    rows = simhash.near_duplicates(odd_docs).collect()
    assert len(rows) == len(ODD)
    assert {(r["fingerprint"], r["component_id"]) for r in rows if r["doc_id"] in (3, 4, 5)} == {(0, 3)}
    assert simhash.near_duplicates(odd_docs.limit(0)).count() == 0


@pytest.mark.parametrize("radius", [1, 3, 5])
def test_chains_of_close_fingerprints_are_connected(radius):
    rng = np.random.default_rng(radius)
    prints = rng.integers(0, 2**63, 40, np.uint64).repeat(20)
    for _ in range(radius):
        prints ^= np.uint64(1) << rng.integers(0, 64, len(prints), np.uint64)
    group = np.sort(rng.integers(0, 5, len(prints)))
    a, b = simhash.near_forest(group, prints, radius)
    assert len(a) < len(prints)

    def classes(pairs):
        low = list(range(len(prints)))
        for _ in range(len(prints)):
            before = list(low)
            for i, j in pairs:
                low[i] = low[j] = min(low[i], low[j])
            if low == before:
                return low

    near = (np.bitwise_count(prints[:, None] ^ prints[None, :]) <= radius) & (group[:, None] == group[None, :])
    assert classes(list(zip(a, b))) == classes(list(zip(*np.nonzero(np.triu(near, 1)))))


@pytest.mark.parametrize("chunk", [1, 50, 1 << 20])
def test_crowded_groups_are_split_and_lose_no_link(spark, chunk):
    rng = np.random.default_rng(9)
    prints = np.r_[rng.integers(0, 2**63, 300, np.uint64), rng.integers(0, 2**63, 3, np.uint64).repeat(200)]
    for _ in range(5):  # clouds of fingerprints around three centres
        prints[300:] ^= np.uint64(1) << rng.integers(0, 64, 600, np.uint64)
    prints = np.unique(prints)
    table = spark.createDataFrame([(int(p),) for p in prints.view(np.int64)], "fingerprint bigint")
    keyed = np.array([[0] * len(prints), np.sort(rng.integers(0, 4, len(prints))), prints.view(np.int64)])
    batches = [pa.RecordBatch.from_arrays([pa.array(c) for c in keyed[:, i:i + 40]], ["part", "shared", "fingerprint"])
               for i in range(0, len(prints), 40)]
    passed_on = [r["a"] for b in simhash._links(batches, 3, 10, chunk) for r in b.to_pylist() if r["b"] is None]
    # A group that crosses chunks is passed on whole or, when it has ended, compared whole.
    assert sorted(passed_on) == sorted(prints.view(np.int64).tolist())
    want = expected_components(dict(zip(range(len(prints)), prints.tolist())))
    links = simhash.near_links(table, len(prints), group_prints=10)
    assert links.where("b IS NULL").count() == 0
    root = {r["node"]: r["root"] for r in components(links).collect()}
    got = [root.get(p, p) for p in prints.view(np.int64).tolist()]
    assert len(set(got)) == len(set(want.values())) == len(set(zip(got, want.values())))


def test_languages_of_held_out_documents(spark, sf001, documents):
    got = by_id(jobs.document_languages(spark, sf001))
    held = [i for i in documents if zlib.crc32(str(i).encode()) % 4 == 2]
    assert {i for i, r in got.items() if r["held_out"]} == set(held)
    right = sum(got[i]["lang_pred"] == documents[i]["lang"] for i in held)
    assert right >= 0.98 * len(held)
    assert all(0 <= r["score"] <= 1 for r in got.values())


def test_texts_in_two_languages_are_ambiguous(spark, sf001, documents):
    held = [i for i in documents if zlib.crc32(str(i).encode()) % 4 == 2]
    docs = spark.read.parquet(f"{sf001}/documents.parquet")
    model = language_id.fit(docs.where(~F.col("doc_id").isin(held)))
    by_lang = defaultdict(list)
    for i in held:
        if len(documents[i]["text"] or "") >= 200:
            by_lang[documents[i]["lang"]].append(documents[i]["text"])
    clean = [t for texts in by_lang.values() for t in texts]
    # Made up for the test: the starts of two texts in different languages, equally long.
    mixed = [a[:min(len(a), len(b))] + "\n" + b[:min(len(a), len(b))]
             for x, y in combinations(sorted(by_lang), 2) for a, b in zip(by_lang[x], by_lang[y])]
    flagged = [np.mean([model.predict(t)[2] for t in texts]) for texts in (clean, mixed)]
    assert len(mixed) > 50 and flagged[0] <= 0.01 and flagged[1] >= 0.9


def test_language_of_odd_texts(odd_docs):
    model = language_id.fit(odd_docs, lang="source")
    got = by_id(odd_docs.select("doc_id", language_id.identify("text", model).alias("l")).select("doc_id", "l.*"))
    assert {got[i]["lang"] for i in (3, 4, 5)} == {"und"} and got[7]["lang"] == "x"
    assert {model.predict(t)[0] for t in ("½", "10 ²", "①", "_ 7", "")} == {"und"} and model.predict("é")[0] != "und"
    blank = language_id.fit(odd_docs.limit(0), lang="source")
    assert {r[0] for r in odd_docs.select(language_id.identify("text", blank)["lang"]).collect()} == {"und"}


def check_pieces(rows, texts, encode, limit):
    by_doc, by_sequence = defaultdict(list), defaultdict(list)
    for r in rows:
        by_doc[r["doc_id"]].append(r)
        by_sequence[r["sequence_id"]].append(r)
    for i, text in texts.items():
        ids = np.append(encode(text or ""), np.uint32(1)).astype("<u4")
        at = 0
        for r in sorted(by_doc[i], key=lambda r: r["start"]):
            assert r["start"] == at and r["doc_tokens"] == len(ids)
            assert r["ids_crc32"] == zlib.crc32(ids[at:at + r["length"]].tobytes())
            at += r["length"]
        assert at == len(ids)
    for parts in by_sequence.values():
        at = 0
        for r in sorted(parts, key=lambda r: r["offset"]):
            assert r["offset"] == at
            at += r["length"]
        assert at <= limit and at & (at - 1) == 0  # full, or a power of two: nothing is padded


def test_packed_sequences(spark, sf001, documents):
    from os import environ

    from tokenizers import Tokenizer

    published = Tokenizer.from_file(f"{environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    texts = {i: r["text"] for i, r in documents.items()}
    check_pieces(jobs.packed_sequences(spark, sf001).collect(), texts,
                 lambda t: np.array(published.encode(t, add_special_tokens=False).ids, np.uint32), 2048)


def test_packed_odd_rows(odd_docs):
    from os import environ

    folder = environ["TOKENIZER_DIR"]
    texts = {r[0]: r[1] for r in ODD if r[0] != 8}
    rows = packing.pack(odd_docs.where("doc_id IS DISTINCT FROM 8"), folder, sequence_tokens=64).collect()
    check_pieces(rows, texts, packing.byte_bpe(folder), 64)
    assert packing.pack(odd_docs.limit(0), folder).count() == 0


def test_added_tokens_are_single_ids():
    from os import environ

    from tokenizers import Tokenizer

    folder = environ["TOKENIZER_DIR"]
    text = "one  <|endoftext|>  two <|endoftext|><|endoftext|>"
    want = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert packing.byte_bpe(folder)(text).tolist() == want and want.count(max(want)) == 3


@pytest.mark.parametrize("after", ["", "b", "\n.", "<|endoftext|>", "\u3000é", "\x1cq"])
def test_long_white_space_is_tokenized_alike(after):
    from os import environ

    from tokenizers import Tokenizer

    folder = environ["TOKENIZER_DIR"]
    text = "a" + " " * 12_000 + after
    assert packing.byte_bpe(folder)(text).tolist() == Tokenizer.from_file(f"{folder}/byte_bpe_50k.json").encode(text, add_special_tokens=False).ids
    assert len(packing.byte_bpe(folder)(" \n" * 1_000_000 + after)) > 0  # too long for the split pattern to look back in


def test_hilbert_curve_visits_neighbours():
    side = np.arange(8)
    points = np.array([(x, y, z) for x in side for y in side for z in side])
    key = packing.hilbert_key(points, 3)
    assert sorted(key) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(key)], axis=0)).sum(axis=1) == 1).all()


BASE = {
    "assign": re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A),
    "access": re.compile(r"AKIA[A-Z0-9]+"), "hex": re.compile(r"[0-9a-f]+")}
LEAST = {"assign": (2, 6), "access": (0, 20), "hex": (0, 24)}


def expected_secrets(text: str) -> list[tuple]:
    found = [(m.start(), n, kind, m.end()) for n, (kind, p) in enumerate(BASE.items()) for m in p.finditer(text)
             if len(m[LEAST[kind][0]]) >= LEAST[kind][1]]
    return [f"{kind}:{start}:{end}" for start, _, kind, end in sorted(found)]


def test_document_secrets(spark, sf001, documents, tmp_path):
    ledger = f"file://{tmp_path}/ledger"
    first = by_id(jobs.document_secrets(spark, sf001, ledger))
    assert sum(len(expected_secrets(r["text"])) for r in documents.values()) > 0
    for i, r in documents.items():
        want = expected_secrets(r["text"] or "")
        assert first[i]["base_sha256"] == hashlib.sha256(",".join(want).encode()).hexdigest()
        assert set(want) <= set(first[i]["spans"].split(",")) or not want
        assert first[i]["n_hex"] == sum(w.startswith("hex") for w in want)
    scanned = spark.read.parquet(ledger).count()
    assert by_id(jobs.document_secrets(spark, sf001, ledger)) == first == by_id(jobs.document_secrets(spark, sf001))
    assert spark.read.parquet(ledger).count() == scanned


def test_ledger_scans_each_text_once(spark, tmp_path):
    ledger = f"file://{tmp_path}/ledger"
    # Made-up credentials, for the test only.
    old = spark.createDataFrame([(1, "password: token: hunter22"), (2, "toKen=abcdefgh"), (3, None)], "doc_id int, text string")
    new = spark.createDataFrame([(4, "password: token: hunter22"), (5, "AKIA" + "Q" * 16), (None, "")], "doc_id int, text string")
    secret_scan.scan_secrets(old, ledger).collect()
    assert spark.read.parquet(ledger).count() == 3
    got = {r["doc"]["doc_id"]: [(f["kind"], f["start"]) for f in r["findings"]] for r in secret_scan.scan_secrets(new, ledger).collect()}
    assert got == {4: [], 5: [("access", 0)], None: []}
    assert spark.read.parquet(ledger).count() == 4
    secret_scan.scan_secrets(new, ledger, rules=secret_scan.RULES[:1]).collect()
    assert spark.read.parquet(ledger).count() == 7


def test_secrets_of_odd_rows(spark, odd_docs, tmp_path):
    # A made-up credential, held by many rows and at the end of a long text.
    secret = "token=abcdef123"
    copies = spark.range(100, 400).selectExpr("id doc_id", f"'{secret}' text", "'x' source", "'s' size", "'k' kept")
    long = spark.createDataFrame([(500, "word " * 100_000 + secret, None, None, None)], SCHEMA)
    docs = odd_docs.unionByName(copies).unionByName(long)
    got = secret_scan.scan_secrets(docs, f"file://{tmp_path}/ledger").select("doc.*", F.size("findings").alias("n")).collect()
    assert Counter(tuple(r)[:5] for r in got) == Counter(map(tuple, docs.collect()))
    assert {r["doc_id"] for r in got if r["n"]} == {*range(100, 400), 500}
    slim = secret_scan.scan_secrets(docs, f"file://{tmp_path}/ledger", columns=["doc_id", "size"])
    assert slim.select("doc.*").columns == ["doc_id", "size"] and slim.count() == len(got)
    assert secret_scan.scan_secrets(docs.limit(0), f"file://{tmp_path}/none").count() == 0


def test_repeated_lines_of_an_empty_table(odd_docs):
    assert line_dedup.without_repeated_lines(odd_docs.limit(0)).count() == 0


def expected_measures(text: str) -> tuple:
    words = WORD.findall(text)
    windows = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    covered = {j for i in range(len(words) - 7) if windows[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    lines = [x for x in text.split("\n") if WORD.search(x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered),
            len(words) < 20 or 100 * len(covered) > 30 * len(words))


def test_quality_verdicts(spark, sf001, documents):
    got = by_id(jobs.quality_verdicts(spark, sf001))
    for i, r in documents.items():
        assert tuple(got[i])[1:7] == expected_measures(r["text"] or "")
        assert not (got[i]["base_failed"] and got[i]["kept"])
    assert sum(r["kept"] for r in got.values()) > 0.7 * len(got)


def test_quality_of_odd_rows_and_order(odd_docs):
    rows = by_id(odd_docs.select("doc_id", quality.judge("text", quality.RULES).alias("q")).select("doc_id", "q.*"))
    for i, text, *_ in ODD:
        assert tuple(rows[i])[1:7] == expected_measures(text or "")
    texts = ["a | b | c | d"] * 50 + ["plain words only here"] * 50
    assert quality.cascade_order(texts)[0].name in ("many_symbols", "few_letters")
    assert quality.cascade_order([]) == quality.RULES


def test_archived_pages(spark, sf001, odd):
    for folder in (sf001, odd):
        pages = spark.read.parquet(f"{folder}/pages.parquet").collect()
        keep = {}
        for r in pages:
            keep[r["html"] or ""] = max(r["page_id"], keep.get(r["html"] or "", -1))
        want = Counter()
        for r in pages:
            html = r["html"] or ""
            best, data = keep[html], html.encode()
            want[r["page_id"], len(data), base64.b32encode(hashlib.sha1(data).digest()).decode(),
                 "response" if best == r["page_id"] else "revisit", None if best == r["page_id"] else best] += 1
        assert Counter(map(tuple, jobs.archived_pages(spark, folder).collect())) == want


def test_archive_filters_and_columns(spark, tmp_path):
    path = f"file://{tmp_path}/archive"
    # Made-up pages whose payload looks like the start of a record.
    tricky = "x\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\n\r\n"
    pages = spark.createDataFrame([(1, "http://a/\r\nX: y", tricky), (2, None, tricky), (3, "http://b/", None), (None, "http://b/c", "é")],
                                  "page_id int, url string, html string")
    warc.write_archive(pages, path)
    all_rows = warc.read_archive(spark, path)
    assert {r["record_id"]: r["payload"].decode() for r in all_rows.collect()} == {
        "<urn:page:1>": "", "<urn:page:2>": tricky, "<urn:page:3>": "", "<urn:page:>": "é"}
    slim = warc.read_archive(spark, path, "record_type string, target_uri string")
    assert slim.where("record_type = 'revisit'").collect() == [("revisit", "http://a/ X: y")]
    assert slim.where(F.col("target_uri").startswith("http://b/")).count() == 2
    warc.write_archive(pages.limit(0), path + "-empty")
    assert warc.read_archive(spark, path + "-empty").count() == 0
