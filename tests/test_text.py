"""Archive text decoding, normalising and bytes-literal printing."""

from __future__ import annotations

from pyspark.sql import functions as F

from quotecast.functions.text import (bytes_literal, cashtag_symbols, clean_archive_text,
                                      decode_bytes_literal, has_hashtag, mentions_terms, normalise)
from tests.brute_force import decode_literal
from tests.brute_force import normalise as py_normalise

# Made-up post texts for the test, printed as bytes literals the way the archive stores them.
TEXTS = [
    "#bitcoin is bad @ann https://example.com/x now",
    "GREAT day, up 5% \U0001F680",
    "it's good",
    'say "hi" and it\'s fine',
    "back\\slash and tab\tand\nnewline",
    "café naïve über",
    "plus+percent% 100%",
    "@ab_cd leaves cd",
    "",
]


def test_decode_matches_python(spark):
    lits = [repr(t.encode("utf-8")) for t in TEXTS]
    lits += ["plain text, not a literal", "b'\\xff\\xfe broken utf8'", "b'\\\\x41 is not A'"]
    df = spark.createDataFrame([(s,) for s in lits], "t string")
    got = [r[0] for r in df.select(decode_bytes_literal("t")).collect()]
    assert got == [decode_literal(s) for s in lits]


def test_normalise_matches_python(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(normalise("t")).collect()]
    assert got == [py_normalise(t) for t in TEXTS]


def test_cleaning_modes(spark):
    df = spark.createDataFrame(
        [("b'#bitcoin is bad @ann https://example.com/x now'",),
         ("b'GREAT day, up 5% \\xf0\\x9f\\x9a\\x80'",),
         ('b"it\'s good"',)], "t string")
    decoded = [r[0] for r in df.select(clean_archive_text("t", "decode")).collect()]
    dropped = [r[0] for r in df.select(clean_archive_text("t", "drop_b")).collect()]
    assert decoded == ["bitcoin is bad now", "GREAT day up 5", "it s good"]
    assert dropped == ["itcoin is ad now", "GREAT day up 5 xf0 x9f x9a x80", "it s good"]


def test_bytes_literal_is_python_repr(spark):
    df = spark.createDataFrame([(t,) for t in TEXTS], "t string")
    got = [r[0] for r in df.select(bytes_literal("t")).collect()]
    assert got == [repr(t.encode("utf-8")) for t in TEXTS]


def test_terms_tags_and_cashtags(spark):
    rows = [("#Bitcoin to the moon",), ("$BTC up",), ("BTC!",), ("wbtcx",), ("bitcoins",), ("crypto",),
            ("#bitcoin_cash",), ("buy $asgv and $BPRZ, $asgv",)]
    df = spark.createDataFrame(rows, "t string")
    out = df.select(mentions_terms("t").alias("m"), has_hashtag("t").alias("h"),
                    F.sort_array(cashtag_symbols("t")).alias("c")).collect()
    assert [r.m for r in out] == [True, True, True, False, False, False, True, False]
    assert [r.h for r in out] == [True, False, False, False, False, False, False, False]
    assert out[-1].c == ["ASGVUSD", "BPRZUSD"]
