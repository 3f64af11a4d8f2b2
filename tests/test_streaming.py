"""Live jobs: exactly once across restarts and equal to the batch answers."""

from __future__ import annotations

import datetime as dt
import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from quotecast.operators.messages import decode_minute_messages
from quotecast.plans import live, messages, models
from quotecast.streaming import posts as live_posts


def _parts(spark, src: str, dest: str, name: str, chosen: list[int], of: int) -> None:
    """Add parts of a message table to the folder ``dest/<name>.parquet``."""
    rows = pq.read_table(f"{src}/{name}.parquet")
    os.makedirs(f"{dest}/{name}.parquet", exist_ok=True)
    for i in chosen:
        lo, hi = rows.num_rows * i // of, rows.num_rows * (i + 1) // of
        pq.write_table(rows.slice(lo, hi - lo), f"{dest}/{name}.parquet/part-{i}.parquet")


def _word_lists(src: str, dest: str) -> None:
    for name in ("lexicon", "modifier_words"):
        shutil.copyfile(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")


def test_signal_stream_equals_batch_buckets(spark, sf001, tmp_path):
    work = str(tmp_path)
    model = models.load_direction_model(spark, sf001)
    _word_lists(sf001, work)
    _parts(spark, sf001, work, "post_messages", [0, 2], 3)
    live_posts.LiveSignal(spark, work, model=model).run()
    _parts(spark, sf001, work, "post_messages", [1], 3)
    job = live_posts.LiveSignal(spark, work, model=model)
    job.run()
    job.run()
    scored = spark.read.parquet(live_posts.scored_table_path(spark, work))
    assert scored.count() == messages.posts(spark, sf001).count()
    want = live_posts.merge_buckets(live_posts.partial_buckets(scored))
    got = job.buckets()
    assert got.count() == want.count() > 0
    alone = live.sentiment_buckets(spark, work)  # needs no model and no other table
    for have in (got, alone):
        diff = have.join(want, ["window_start", "window_end"]).where(
            (F.abs(have["compound"] - want["compound"]) > 1e-9) | (have["n_posts"] != want["n_posts"]))
        assert diff.count() == 0
    signals = job.signals()
    feats = live_posts.bucket_features(want)
    assert signals.count() == feats.count()
    assert signals.select("window_end").distinct().count() == signals.count()


def test_buckets_of_a_day_lie_in_one_file(spark, tmp_path):
    job = live_posts.LiveBuckets(spark, str(tmp_path))
    start = dt.datetime(2019, 11, 1)
    times = [start + dt.timedelta(minutes=90 * i) for i in range(160)]  # ten days

    def batch(times):
        return spark.createDataFrame([(i, t, *([0.5] * 4)) for i, t in enumerate(times)], live_posts.SCORED_SCHEMA)

    job.process(batch([*times, start, None]), 0)
    files = [f for _, _, names in os.walk(job.partials_path) for f in names if f.endswith(".parquet")]
    assert len(files) == 10
    job.process(batch([]), 1)
    job.process(batch([times[1]] * 2), 2)  # late, and delivered twice
    job.process(batch([times[1]] * 2), 2)  # a replay adds nothing
    rows = {r["window_start"]: (r["n_posts"], r["compound"]) for r in job.buckets().collect()}
    assert rows == {t: ({start: 2, times[1]: 3}.get(t, 1), 0.5) for t in times}


def test_published_quotes_feed_the_live_job(spark, sf001, tmp_path):
    topic = f"{tmp_path}/minute_messages.parquet"
    sent = messages.quote_poller_messages(spark, sf001, topic)
    bars = live.minute_bar_stream(spark, str(tmp_path))
    assert bars.where("ts IS NOT NULL AND close IS NOT NULL").count() == sent.count() > 0


def test_literal_signal_uses_five_earliest_buckets(spark, sf001):
    rows = live.microbatch_literal_signal(spark, sf001).collect()
    scored = spark.read.parquet(live_posts.scored_table_path(spark, sf001))
    buckets = live_posts.merge_buckets(live_posts.partial_buckets(scored))
    fifth = buckets.orderBy("window_end").limit(5).agg(F.max("window_end")).first()[0]
    assert len(rows) == 1
    assert rows[0].window_end == fifth
    assert abs(rows[0].p_buy + rows[0].p_sell - 1) < 1e-9
