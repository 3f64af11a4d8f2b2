"""Jobs against small inputs worked out by hand or in plain Python."""

from __future__ import annotations

import datetime as dt
import json
import os

import pytest
from pyspark.sql import functions as F

from quotecast.functions.sentiment import SCORE_COLUMNS, load_word_maps
from quotecast.operators import features, messages, posts, profiles
from quotecast.plans import history, models
from quotecast.streaming import posts as live_posts

DAY = dt.datetime(2019, 11, 14)
BARS = "line_no bigint, symbol string, ts timestamp, close double, volume_base double"


def hour(n: float) -> dt.datetime:
    return DAY + dt.timedelta(hours=n)


def test_history_charts(spark):
    rows = [(1, "A", hour(1), 10.0, 1.0), (2, "A", hour(0), None, 3.0), (3, "A", hour(0), 4.0, None),
            (4, "A", hour(24 * 30), 6.0, 5.0), (5, "B", hour(2), None, None), (6, None, hour(0), 1.0, 1.0)]
    got = {(r["symbol"], r["series"]): (r["labels"], r["values"]) for r in
           profiles.chart_series(spark.createDataFrame(rows, BARS)).collect()}
    assert len(got) == 20
    stamps = ["2019-11-14 00:00:00", "2019-11-14 00:00:00", "2019-11-14 01:00:00", "2019-12-14 00:00:00"]
    assert got["A", "close_series"] == (stamps, [None, 4.0, 10.0, 6.0])
    assert got["A", "volume_series"] == (stamps, [3.0, None, 1.0, 5.0])
    assert got["A", "hourly_close"] == (["0", "1"], [5.0, 10.0])
    assert got["A", "daily_volume"] == (["2019-11-14", "2019-12-14"], [2.0, 5.0])
    assert got["A", "monthly_close"] == (["11", "12"], [7.0, 6.0])
    assert got["A", "dayofyear_close"] == (["318", "348"], [7.0, 6.0])
    assert got["B", "hourly_close"] == (["2"], [None])


@pytest.mark.parametrize("name", ["hourly_close", "hourly_volume", "daily_close", "daily_volume", "monthly_close",
                                  "monthly_volume", "dayofyear_close", "dayofyear_volume"])
def test_profiles_are_sorted(spark, odd, name):
    keys = [tuple(r)[:2] for r in getattr(history, f"{name}_profile")(spark, odd).collect()]
    assert keys == sorted(keys) and keys


def quote_body(*bars: dict, **more) -> str:
    return json.dumps({"Response": "Success", "Data": {"TimeFrom": 60, "TimeTo": 120, "Data": list(bars)}} | more)


def test_quote_fields_are_read_one_by_one(spark):
    good = {"time": 60, "high": 4, "low": 1.5, "open": 2, "volumefrom": 10, "volumeto": 20.5, "close": 3}
    rows = [(1, quote_body(good, good | {"time": 120}, good | {"close": "n/a"})), (2, quote_body(good, good | {"open": "n/a"})),
            (3, quote_body(good)), (4, quote_body(good, good, Response="Error")), (5, quote_body(good, good)[:-9]), (6, None)]
    responses = spark.createDataFrame([(i, "QZTA", "USD", DAY, b) for i, b in rows],
                                      "response_id bigint, fsym string, tsym string, fetched_at timestamp, body string")
    flat = {(r["response_id"], r["pos"]): r for r in messages.flatten_quotes(responses).collect()}
    assert sorted(flat) == [(1, 0), (1, 1), (1, 2), (2, 0), (2, 1), (3, 0)]
    assert flat[1, 2]["close"] is None and flat[1, 2]["volume_to"] == 20.5 and flat[2, 1]["open"] is None
    assert flat[1, 1]["ts"] == dt.datetime(1970, 1, 1, 0, 2)
    (sent,) = messages.poller_messages(responses).collect()
    assert (sent["response_id"], sent["symbol"]) == (1, "QZTAUSD")
    tokens = sent["payload"].split(" ")
    assert tokens[0] == "60" and tokens[7] == "120" and [float(t) for t in tokens[1:7]] == [4, 1.5, 2, 10, 20.5, 3]


def test_quote_messages_need_two_whole_bars(spark):
    # Made-up responses, some damaged on purpose.
    good = {"time": 60, "high": 4, "low": 1.5, "open": 2, "volumefrom": 1e-7, "volumeto": "2.50", "close": 3}
    bodies = [quote_body(good, good), quote_body(good, good), quote_body(good, good, None), quote_body(None, good, good),
              quote_body(good, None, good), quote_body(good, {}), quote_body(), quote_body(good, good | {"high": 1e999}),
              quote_body(good, good, Data=None), quote_body(good, good, Data={"Data": None}), "", "null", None]
    rows = [(i, None if i == 1 else "QZTA", "USD", DAY, b) for i, b in enumerate(bodies)]
    responses = spark.createDataFrame(rows + rows[:1], "response_id bigint, fsym string, tsym string, fetched_at timestamp, body string")
    sent = messages.poller_messages(responses)
    bar = "60 4.0 1.5 2.0 1.0E-7 2.5 3.0"
    assert sorted((r["response_id"], r["symbol"] or "", r["payload"]) for r in sent.collect()) == [
        (i, s, f"{bar} {bar}") for i, s in ((0, "QZTAUSD"), (0, "QZTAUSD"), (1, ""), (2, "QZTAUSD"))]


def test_quote_bodies_are_not_parsed_once_per_field(spark, sf001):
    sent = messages.poller_messages(spark.read.parquet(f"{sf001}/quote_responses.parquet"))
    assert sent._jdf.queryExecution().optimizedPlan().toString().count("from_json(") < len(messages.HALF_FIELDS)


def test_post_fields_are_read_one_by_one(spark):
    # Made-up records, some damaged on purpose.
    post = {"id": 5, "text": "hi \U0001f600", "timestamp_ms": "1573690200999", "user": {"id": 7}, "lang": "en"}
    payloads = [post, post | {"id": "x", "retweeted_status": None}, post | {"text": 5}, post | {"timestamp_ms": 1573690200999},
                {"delete": None}, {"limit": {"track": 1}}, {"id": 1}, [post]]
    texts = [json.dumps(p) for p in payloads] + ["", None, json.dumps(post)[:-4]]
    raw = spark.createDataFrame(list(enumerate(texts)), "message_id bigint, payload string")
    got = {r["message_id"]: r for r in posts.decode_post_messages(raw).collect()}
    assert sorted(got) == [0, 1, 3] and got[0]["text"] == "hi \U0001f600" and got[0]["author_id"] == 7
    assert got[1]["post_id"] is None and not got[1]["is_retweet"]
    assert got[3]["ts"] == dt.datetime(2019, 11, 14, 0, 10)
    assert {r["message_id"]: r["reason"] for r in posts.post_rejects(raw).collect()} == {
        2: "missing_field", 4: "notice", 5: "notice", 6: "missing_field", 7: "unparsed", 8: "unparsed", 9: "unparsed", 10: "unparsed"}


def test_post_times_are_whole_numbers(spark):
    # Made-up records with odd times and texts.
    times = ["-1500", "1573690200999", "9223372036854775808", "1.5", "+5", " 5", "5\n", "", None, True, 1e3, 12, {"a": 1}]
    records = [{"text": "", "timestamp_ms": t} for t in times] + [{"text": t, "timestamp_ms": 1} for t in (None, True, ["a"], "null")]
    raw = spark.createDataFrame([(i, json.dumps(r)) for i, r in enumerate(records)] * 2, "message_id bigint, payload string")
    got = sorted((r["message_id"], r["text"], r["timestamp_ms"]) for r in posts.decode_post_messages(raw).collect())
    assert got[::2] == got[1::2] == [(0, "", -1500), (1, "", 1573690200999), (10, "", 1000), (11, "", 12), (16, "null", 1)]
    assert sorted({r["message_id"] for r in posts.post_rejects(raw).collect()}) == [2, 3, 4, 5, 6, 7, 8, 9, 12, 13, 14, 15]


def test_posts_are_parsed_at_most_three_times(spark, sf001):
    rows = posts.decode_post_messages(spark.read.parquet(f"{sf001}/post_messages.parquet"))
    assert rows._jdf.queryExecution().optimizedPlan().toString().count("parseJson(") <= 3


def test_words_keep_letters_of_any_script(spark):
    maps = load_word_maps(spark.createDataFrame([("ok", 1.2)], "token string, valence double"),
                          spark.createDataFrame([], "word string, kind string"))
    assert maps.score("çok") == (0.0, 1.0, 0.0, 0.0)
    assert maps.score("«ok»")[2] == 1.0 and maps.score("...") == maps.score(None) == (0.0, 0.0, 0.0, 0.0)


def scored(spark, rows):
    return spark.createDataFrame([(t, *([s] * 4)) for t, s in rows], "ts timestamp, " + ", ".join(f"{c} double" for c in SCORE_COLUMNS))


def test_direction_rows_lag_within_a_day_or_across(spark):
    sentiment = scored(spark, [(hour(h + 0.5), float(h)) for h in range(-6, 8) if h != 3] + [(hour(0.2), 2.0)])
    bars = spark.createDataFrame([(100 + h, "A", hour(h), h % 2) for h in range(-6, 9)], "line_no bigint, symbol string, ts timestamp, label int")
    within = {r["hour"]: r for r in features.direction_feature_rows(bars, features.hourly_sentiment(sentiment)).collect() if r["day"] == DAY}
    # Bars of hours 1 to 8 meet the posts of the hour before; hour 4 has none, and four lags are needed.
    assert sorted(within) == [6, 7, 8]
    assert [within[6][f"compound_lag_{k}"] for k in range(1, 5)] == [4.0, 2.0, 1.0, 1.0]
    assert within[6]["compound"] == 5.0 and within[7]["label"] == 1
    across = features.direction_feature_rows_cross_midnight(bars, features.hour_end_sentiment(sentiment)).collect()
    assert sorted(r["line_no"] for r in across) == [99, 100, 101, 102, 103, 105, 106, 107, 108]
    midnight = next(r for r in across if r["line_no"] == 100)
    assert [midnight["compound"], midnight["compound_lag_1"], midnight["compound_lag_4"]] == [-1.0, -2.0, -5.0]


def test_posts_by_symbol_and_day(spark):
    rows = [(1, 7, hour(1), False, "$qzta up $QZTA $ABCD", 0.5), (2, 7, hour(1.5), True, "$QZTA", 0.1), (2, 8, hour(30), False, "$QZTA.", 0.3),
            (3, 9, hour(2), False, "no tag", 0.9)]
    p = spark.createDataFrame(rows, "post_id bigint, author_id bigint, ts timestamp, is_retweet boolean, text string, compound double")
    bars = spark.createDataFrame([(1, "QZTAUSD", hour(0), 4.0, 1.0), (2, "QZTAUSD", hour(3), 6.0, 1.0)], BARS)
    daily = {(r["symbol"], r["day"].day): tuple(r)[2:] for r in posts.daily_symbol_sentiment(p, bars).collect()}
    assert daily == {("QZTAUSD", 14): (2, pytest.approx(0.3), 5.0), ("QZTAUSD", 15): (1, 0.3, None), ("ABCDUSD", 14): (1, 0.5, None)}
    hourly = {(r["symbol"], r["hour"]): tuple(r)[2:] for r in posts.hourly_post_activity(p).collect()}
    assert hourly["QZTAUSD", hour(1)] == (2, 2, 1, 1, pytest.approx(0.3)) and len(hourly) == 3


def test_delivery_lag(spark):
    bars = spark.createDataFrame([(hour(0), hour(0) + dt.timedelta(seconds=s)) for s in (61, 200)] + [(None, hour(0))], "ts timestamp, msg_time timestamp")
    p = spark.createDataFrame([(1573689600500, hour(0) + dt.timedelta(seconds=2))], "timestamp_ms bigint, msg_time timestamp")
    got = {r["source"]: tuple(r)[1:] for r in posts.delivery_lag(bars, p).collect()}
    assert got == {"minute_messages": (DAY, 2, 1, 140.0), "post_messages": (DAY, 1, 0, 1.5)}


def test_minutes_of_buckets(spark):
    starts = [DAY + dt.timedelta(seconds=s) for s in (0, 12, 24, 36, 48, 60, 84)]
    buckets = live_posts.merge_buckets(live_posts.partial_buckets(scored(spark, [(t, float(i)) for i, t in enumerate(starts)])))
    got = sorted(tuple(r) for r in live_posts.minute_frames(buckets).collect())
    assert got == [(DAY, 5, True, 5), (DAY + dt.timedelta(minutes=1), 2, False, 2)]
    (row,) = live_posts.bucket_features(buckets).collect()
    assert row["window_end"] == DAY + dt.timedelta(minutes=1) and [row["compound"], row["compound_lag_1"], row["compound_lag_4"]] == [4, 3, 0]
    assert [(r["rank"], r["compound"]) for r in live_posts.first_buckets(buckets).collect()] == [(i + 1, i) for i in range(5)]
    signals = buckets.select("window_end", F.lit("buy").alias("signal"))
    assert [r["window_end"] for r in live_posts.latest_signal(signals).collect()] == [starts[-1] + dt.timedelta(seconds=12)]


def test_one_price_model_per_symbol(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    got = {r["symbol"]: r for r in models.per_symbol_price_models(spark, folder).collect()}
    counts = models.split_price_rows(spark, folder).groupBy("symbol").pivot("split", ["train", "validation"]).count().na.fill(0).collect()
    assert {s: (r["n_train"], r["n_validation"]) for s, r in got.items()} == {r["symbol"]: (r["train"], r["validation"]) for r in counts}
    assert all(r["r2_next_close"] <= 1 for r in got.values() if r["r2_next_close"] is not None)


def test_export_files_with_quotes_and_banners(spark, tmp_path):
    (tmp_path / "a.csv").write_text(
        "https://example.org/exports\nDate,Symbol,Open,High,Low,Close,Volume BTC,Volume USD\n"
        '2019-11-14 01-PM,BTCUSD,1,2.5,0.1,2,3,\n2019-11-14 12-AM," B,""T""\nC ",1,2,3,4,5,6\n2019-11-14 13-PM,BTCUSD,1,2,3,4,5,6\n')
    (tmp_path / "b.csv").write_text("2019-11-14 02-AM,,1,2,3,4,5,1e-3\r\n")
    got = {r["ts"]: tuple(r)[:1] + tuple(r)[2:] for r in history.import_export_files(spark, str(tmp_path)).collect()}
    assert got == {hour(13): ("BTCUSD", 1.0, 2.5, 0.1, 2.0, 3.0, None), hour(0): (' B,"T"\nC ', 1.0, 2.0, 3.0, 4.0, 5.0, 6.0),
                   hour(2): (None, 1.0, 2.0, 3.0, 4.0, 5.0, 0.001)}


def test_bars_without_a_number_are_incomplete(spark):
    measures = ["open", "high", "low", "close", "volume_base", "volume_quote"]
    rows = [("A", hour(i), *[float("nan") if k == i else 2.0 for k in range(6)]) for i in range(7)]
    bars = spark.createDataFrame(rows, "symbol string, ts timestamp, " + ", ".join(f"{m} double" for m in measures))
    assert [r["ts"] for r in features.complete_bars(bars).collect()] == [hour(6)]
    assert [r["ts"] for r in features.direction_bars(bars, None, None).collect()] == [hour(6)]
