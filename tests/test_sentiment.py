"""Sentiment scores against a brute-force statement of the rules."""

from __future__ import annotations

import math

import pytest

from quotecast.functions import sentiment
from quotecast.plans import archive, messages
from tests.brute_force import score

# A small word list of our own.
LEXICON = [("good", 2.0), ("great", 3.0), ("gain", 1.5), ("bad", -2.0), ("crash", -3.0), ("fear", -1.5), (":)", 1.3)]
MODIFIERS = [("not", "negator"), ("very", "booster"), ("slightly", "dampener"), ("but", "contrast")]


@pytest.fixture(scope="module")
def maps(spark):
    return sentiment.load_word_maps(spark.createDataFrame(LEXICON, "token string, valence double"),
                                    spark.createDataFrame(MODIFIERS, "word string, kind string"))


def test_worked_examples(spark, maps):
    df = spark.createDataFrame([("btc is good",), ("btc is not good",), ("btc is flat",), ("",)], "text string")
    rows = sentiment.with_scores(df, "text", maps).collect()
    got = [tuple(round(r[c], 4) for c in sentiment.SCORE_COLUMNS) for r in rows]
    assert got == [(0.0, 0.4, 0.6, 0.4588), (0.4526, 0.5474, 0.0, -0.357), (0.0, 1.0, 0.0, 0.0),
                   (0.0, 0.0, 0.0, 0.0)]


def test_modifier_rules(spark, maps):
    texts = ["very good", "slightly good", "GOOD day", "GOOD", "good but bad", "not very good at all",
             "great!!!!!!", ":) !!! ...", "bad... crash, fear!", "it is good, but not great"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    rows = sentiment.with_scores(df, "text", maps).collect()
    for t, r in zip(texts, rows):
        want = score(t, dict(LEXICON), dict(MODIFIERS))
        got = tuple(r[c] for c in sentiment.SCORE_COLUMNS)
        assert all(math.isclose(a, b, abs_tol=1e-12) for a, b in zip(got, want)), (t, got, want)


def _tables(spark, folder):
    lex = {r.token: r.valence for r in spark.read.parquet(f"{folder}/lexicon.parquet").collect()}
    mods = {r.word: r.kind for r in spark.read.parquet(f"{folder}/modifier_words.parquet").collect()}
    return lex, mods


@pytest.mark.parametrize("which", ["sf001", "odd"])
def test_archive_scores_match_brute_force(spark, which, request):
    folder = request.getfixturevalue(which)
    lex, mods = _tables(spark, folder)
    rows = archive.archive_sentiment_scoring(spark, folder).collect()
    assert rows
    for r in rows:
        want = score(r.clean_text, lex, mods)
        got = tuple(r[c] for c in sentiment.SCORE_COLUMNS)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want)), (r.clean_text, got, want)


def test_raw_post_scores_match_brute_force(spark, sf001):
    lex, mods = _tables(spark, sf001)
    rows = messages.scored_posts(spark, sf001).select("text", *sentiment.SCORE_COLUMNS).collect()
    assert rows
    for r in rows:
        want = score(r.text, lex, mods)
        got = tuple(r[c] for c in sentiment.SCORE_COLUMNS)
        assert all(math.isclose(a, b, abs_tol=1e-9) for a, b in zip(got, want)), (r.text, got, want)
