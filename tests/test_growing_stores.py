"""Stores that grow with deliveries, and the as-of join, against plain Python."""

from __future__ import annotations

import datetime as dt
import json
import re
from collections import defaultdict
from random import Random

import pytest

from quotecast.operators.asof import with_latest
from quotecast.plans import history, live, messages
from quotecast.sources.quotes import typed_bars
from quotecast.streaming import store
from quotecast.streaming.rollups import CalendarRollups, HashtagIndex, calendar_sums
from tests.compare import assert_same_rows
from tests.test_streaming import _parts


def test_rollups_of_many_deliveries_equal_one(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FAN", 2)
    for n, chosen in enumerate([[3], [0, 1], [1], [2]]):  # one part comes twice
        _parts(spark, sf001, f"{tmp_path}", "hourly_quotes", chosen, 4)
        if n == 2:
            spark.read.parquet(f"{sf001}/hourly_quotes.parquet").limit(500).write.mode("append").parquet(f"{tmp_path}/hourly_quotes.parquet")
        job = CalendarRollups(spark, str(tmp_path))
        job.run()
    want = calendar_sums(history.hourly_bars(spark, sf001)).collect()
    assert_same_rows(job.sums().collect(), want)
    assert_same_rows(live.calendar_rollup_store(spark, sf001).collect(), want)
    means = {(r.symbol, r.bucket): r.sum_close / r.n_close for r in want if r.grain == "hour" and r.n_close}
    profile = {(r.symbol, str(r.hour)): r.avg_close for r in history.hourly_close_profile(spark, sf001).collect() if r.avg_close is not None}
    assert means == pytest.approx(profile)


def test_rollup_buckets(spark):
    lines = [(1, "2019-12-31 11-PM", "A", 1.0, None), (1, "2019-12-31 11-PM", "A", 1.0, None), (2, "2020-12-31 1-AM", "A", None, 5.0),
             (3, "2020-12-31 1-AM", None, 9.0, 9.0), (4, "Date", "A", 1.0, 1.0)]
    raw = spark.createDataFrame([(n, t, s, None, None, None, c, v, None) for n, t, s, c, v in lines],
                                "line_no bigint, date_text string, symbol string, open double, high double, low double, "
                                "close double, volume_base double, volume_quote double")
    got = {tuple(r)[1:] for r in calendar_sums(typed_bars(raw)).collect()}
    assert got == {("hour", "23", 2, 2.0, 0, None), ("hour", "1", 0, None, 1, 5.0), ("date", "2019-12-31", 2, 2.0, 0, None),
                   ("date", "2020-12-31", 0, None, 1, 5.0), ("month", "12", 2, 2.0, 1, 5.0),
                   ("dayofyear", "365", 2, 2.0, 0, None), ("dayofyear", "366", 0, None, 1, 5.0)}


def indexed(posts) -> dict:
    """``posts`` are rows of decoded post records."""
    first, out = {}, defaultdict(set)
    for r in posts:
        if r.post_id is not None and (r.post_id not in first or r.message_id < first[r.post_id].message_id):
            first[r.post_id] = r
    for r in first.values():
        for tag in [] if r.is_retweet else re.findall("#([A-Za-z0-9_]+)", r.text):
            out[tag.lower(), r.ts.replace(second=0, microsecond=0)].add(r.post_id)
    return {k: sorted(v) for k, v in out.items()}


def test_hashtag_index_grows(spark, sf001, tmp_path, monkeypatch):
    monkeypatch.setattr(store, "FAN", 2)
    for chosen in ([2], [0, 3], [1]):
        _parts(spark, sf001, str(tmp_path), "post_messages", chosen, 4)
        job = HashtagIndex(spark, str(tmp_path))
        job.run()
    want = indexed(messages.posts(spark, sf001).collect())
    for index in (job.minutes(), live.hashtag_post_index(spark, sf001)):
        assert {(r.hashtag, r.minute): r.post_ids for r in index.collect()} == want
    tag = max(want, key=lambda k: len(want[k]))[0]
    ids = sorted((i for (t, _), some in want.items() if t == tag for i in some), reverse=True)
    assert [r.post_id for r in job.page(f"#{tag.upper()}", 5).collect()] == ids[:5]
    assert [r.post_id for r in job.page(tag, 3, since_id=ids[9], before_id=ids[2]).collect()] == ids[3:6]


def test_an_earlier_record_replaces_a_posts_hashtags(spark, tmp_path):
    """Made-up records of one post that disagree."""
    def deliver(message_id: int, text: str) -> None:
        payload = json.dumps({"id": 7, "text": text, "timestamp_ms": "1573700000000"})
        rows = spark.createDataFrame([(message_id, 0, None, dt.datetime(2019, 11, 14), payload)],
                                     "message_id bigint, partition_no int, msg_key string, msg_time timestamp, payload string")
        rows.write.mode("append").parquet(f"{tmp_path}/post_messages.parquet")
        job.run()

    job = HashtagIndex(spark, str(tmp_path))
    for message_id, text, tags in ((5, "#a #B #b", {"a", "b"}), (9, "#z", {"a", "b"}), (3, "##b #c_1é", {"b", "c_1"}), (1, "none", set())):
        deliver(message_id, text)
        assert {r.hashtag for r in job.minutes().collect()} == tags


def test_latest_row_before_each(spark):
    pick, start = Random(3), dt.datetime(2019, 11, 1)
    def when():
        return start + dt.timedelta(minutes=pick.randrange(6000))
    left = [(n, pick.choice(["A", "A", "B", None]), when()) for n in range(500)] + [(500, "A", None)]
    right = [(pick.choice(["A", "B", None]), when(), n) for n in range(60)]
    rows = spark.createDataFrame(left, "n int, symbol string, latest_at timestamp")
    known = spark.createDataFrame(right, "symbol string, seen timestamp, v int")
    for within in (3600, 200_000):
        got = {r.n: r.latest and (r.latest.seen, r.latest.v) for r in with_latest(rows, known, ["symbol"], "latest_at", "seen", within).collect()}
        assert got == {n: max(((t, v) for s, t, v in right if at and s == symbol and s and t <= at <= t + dt.timedelta(seconds=within)), default=None)
                       for n, symbol, at in left}
    assert with_latest(rows.limit(0), known, ["symbol"], "latest_at", "seen", 60).count() == 0
