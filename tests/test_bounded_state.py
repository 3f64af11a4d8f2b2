"""Live jobs with bounded state: equal to the unbounded ones within the limit, deaf to records behind it."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotecast.plans import live
from quotecast.streaming import bounded, posts
from tests.test_streaming import _parts

START = dt.datetime(2019, 11, 14)
MESSAGES = "message_id bigint, partition_no int, msg_key string, msg_time timestamp, payload string"


def deliver(spark, folder, name: str, minutes: dict[int, float], first_id: int) -> None:
    """Made-up messages, each for one minute after the start with its closing price."""
    rows = []
    for n, (minute, close) in enumerate(minutes.items()):
        ends = int(START.replace(tzinfo=dt.timezone.utc).timestamp()) + 60 * minute
        bar = f"{close + 1} {close - 1} {close} 2 {2 * close} {close}"
        rows.append((first_id + n, 0, "AUSD", START, f"{ends - 60} {bar} {ends} {bar}"))
    spark.createDataFrame(rows, MESSAGES).coalesce(1).write.mode("append").parquet(f"{folder}/minute_messages.parquet")


def test_keyed_features_equal_the_unbounded_ones(spark, sf001, tmp_path):
    work = str(tmp_path)
    for chosen in ([2, 0], [3], [1]):  # the last to come fills a gap
        _parts(spark, sf001, work, "minute_messages", chosen, 4)
        job = bounded.KeyedFeatures(spark, work, late="10 days")
        job.run()
    job.run()
    want = live.rolling_price_features(spark, sf001)
    assert sorted(job.features().collect()) == sorted(want.collect())
    assert sorted(live.keyed_price_features(spark, sf001).collect()) == sorted(want.collect())


def test_keyed_features_forget_what_is_behind_the_limit(spark, tmp_path):
    job = bounded.KeyedFeatures(spark, str(tmp_path), late="10 minutes")
    deliver(spark, tmp_path, "a", {n: 100.0 + n for n in range(60) if n not in (20, 55)}, 0)
    job.run()
    deliver(spark, tmp_path, "b", {20: 1.0, 55: 2.0, 60: 160.0}, 100)  # one too late, one just late
    job.run()
    rows = {int((r.ts - START).total_seconds()) // 60: r for r in job.features().collect()}
    assert sorted(rows) == [n for n in range(2, 61) if n != 20]
    assert (rows[55].close, rows[56].close_lag_1, rows[57].close_lag_2) == (2.0, 2.0, 2.0)
    assert (rows[21].close_lag_1, rows[21].close_lag_2) == (119.0, 118.0)
    state = spark.read.format("statestore").load(f"{job.root}/checkpoint").select("value.groupState.minutes").collect()
    assert len(state) == 1 and len(state[0][0]) <= 15


def test_buckets_are_published_once_when_closed(spark, tmp_path, monkeypatch):
    """Invented scores; the scoring stream is replaced by files written here."""
    monkeypatch.setattr(posts, "scored_post_stream", lambda *_: None)
    path = posts.scored_table_path(spark, str(tmp_path))
    job = bounded.FinalBuckets(spark, str(tmp_path), late="1 minute")
    seen = []
    # The post of second 55 is late but counts; that of second 3 comes after its window was closed.
    for seconds in ([0, 5, 52, 100], [55, 101, 200], [3, 150, 400], [1000]):
        rows = [(s, START + dt.timedelta(seconds=s), *[float(s)] * 4) for s in seconds]
        spark.createDataFrame(rows, posts.SCORED_SCHEMA).coalesce(1).write.mode("append").parquet(path)
        job.run()
        seen.append({int((r.window_start - START).total_seconds()): (r.n_posts, r.compound) for r in job.buckets().collect()})
        assert job.buckets().count() == len(seen[-1])
    assert seen[-1] == {0: (2, 2.5), 48: (2, 53.5), 96: (2, 100.5), 144: (1, 150.0), 192: (1, 200.0), 396: (1, 400.0)}
    assert seen[0].items() <= seen[1].items() <= seen[2].items() <= seen[3].items()
