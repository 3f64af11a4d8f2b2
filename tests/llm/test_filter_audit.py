"""Filter interactions against a document-by-document replay of every order."""

from __future__ import annotations

import re
from collections import Counter
from itertools import permutations

from quotecast.llm.filter_audit import filter_interactions

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def failed_filters(text: str) -> set[str]:
    words = WORD.findall(text)
    fails = {"A": len(words) < 100, "B": 100 * len(set(words)) < 80 * len(words),
             "C": 100 * len(re.findall("[A-Z]", text)) > 10 * len(text), "D": bool(re.search(r"[#$%&*|]", text))}
    return {f for f, failed in fails.items() if failed}


def replayed(docs: list[tuple], labels: list[tuple]) -> dict:
    """``docs`` are (doc_id, text, lang), ``labels`` (doc_id, quality, toxic); ids are not null here."""
    first = {}
    for i, text, _ in docs:
        first[text or ""] = min(i, first.get(text or "", i))
    good, toxic = ({i for i, *marks in labels if marks[at] == 1} for at in (0, 1))
    out, total = {}, Counter()
    for part in {lang or "" for *_, lang in docs}:
        rows = [(i, failed_filters(t or "") | ({"E"} if i > first[t or ""] else set())) for i, t, lang in docs if (lang or "") == part]
        for order in permutations("ABCDE"):
            left = rows
            for step, f in enumerate(order, 1):
                gone = [i for i, fails in left if f in fails]
                failing = sum(f in fails for _, fails in rows)
                left = [(i, fails) for i, fails in left if f not in fails]
                total[part, f] += len(gone)
                out[part, "".join(order), step] = [len(left), len(gone), failing - len(gone), sum(fails == {f} for _, fails in rows),
                                                   sum(i in good for i in gone), sum(i in toxic for i in gone)]
    return {k: (*v, total[k[0], k[1][k[2] - 1]]) for k, v in out.items()}


def result(rows) -> dict:
    got = [tuple(r) for r in rows.collect()]
    assert len({r[:3] for r in got}) == len(got)
    return {r[:3]: r[3:] for r in got}


def test_all_orders_on_documents(spark, sf001):
    docs, labels = (spark.read.parquet(f"{sf001}/{t}.parquet") for t in ("documents", "labels"))
    want = replayed([tuple(r) for r in docs.select("doc_id", "text", "lang").collect()],
                    [tuple(r) for r in labels.select("doc_id", "quality", "toxic").collect()])
    assert result(filter_interactions(docs, labels)) == want


def test_odd_rows(spark):
    varied = " ".join(f"w{i}" for i in range(120))
    docs = [(1, varied, "en", "x"), (2, varied, "fr", "x"), (2, varied, None, "x"), (3, None, None, "x"), (4, "", "", None), (5, "A B #", "en", "x"),
            (5, "A B #", "en", "x"), (6, "same " * 30_000, "en", None), (7, varied, "en", None), (8, " \n", "fr", None)]
    labels = [(1, 1, 0), (2, None, 1), (5, 0, 1), (5, 1, None), (6, 1, 1), (None, 1, 1), (99, 1, 1)]
    rows = spark.createDataFrame(docs, "doc_id bigint, text string, lang string, mask string")
    marks = spark.createDataFrame(labels, "doc_id bigint, quality int, toxic int")
    assert result(filter_interactions(rows, marks)) == replayed([d[:3] for d in docs], labels)
    # A row without an id counts as the first of its text; two of them are no copies of each other.
    unnamed = spark.createDataFrame([(None, varied, "en"), (None, varied, "en"), (1, varied, "en")], "doc_id bigint, text string, lang string")
    got = result(filter_interactions(unnamed, marks.limit(0)))
    assert got["en", "EABCD", 1][:2] == (2, 1)
    assert filter_interactions(rows.limit(0), marks).count() == 0
