"""Post jobs checked against exact or brute-force answers."""

from __future__ import annotations

import math
import os
import tempfile

from pyspark.sql import functions as F

from quotecast.plans import history, messages
from quotecast.sources.archive import archive_posts, read_archive_csv, write_archive_csv


def test_approx_authors_within_bounds(spark, sf001):
    approx = {r.hour: r.approx_authors for r in messages.approx_hourly_distinct_authors(spark, sf001).collect()}
    exact = {r.hour: r.n for r in messages.posts(spark, sf001).where(F.col("author_id").isNotNull())
             .groupBy(F.date_trunc("hour", "ts").alias("hour")).agg(F.count_distinct("author_id").alias("n")).collect()}
    assert approx.keys() == exact.keys()
    for h, n in exact.items():
        if n < 100:
            assert approx[h] == n
        else:
            assert abs(approx[h] - n) <= 0.05 * n


def test_quantiles_within_rank_band(spark, sf001):
    q = history.approx_monthly_close_quantiles(spark, sf001).collect()
    bars = history.ingest_hourly_bars(spark, sf001).where("symbol IS NOT NULL AND close IS NOT NULL")
    groups = {}
    for r in bars.select("symbol", F.date_trunc("month", "ts").alias("m"), "close").collect():
        groups.setdefault((r.symbol, r.m), []).append(r.close)
    assert len(q) == len(groups)
    for r in q:
        vals = sorted(groups[(r.symbol, r.month)])
        n = len(vals)
        assert r.n_closes == n
        for p, v in ((0.25, r.q25), (0.5, r.q50), (0.75, r.q75)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(vals) if x == v]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1


def test_archive_download_round_trip(spark, sf001):
    rows = messages.archive_download_rows(spark, sf001)
    target = os.path.join(tempfile.mkdtemp(prefix="archive-", dir="/tmp"), "archive")
    write_archive_csv(rows, target)
    back = archive_posts(read_archive_csv(spark, target).withColumn("line_no", F.lit(0)))
    want = rows.select(F.to_timestamp("date_text").alias("ts"), "tweet")
    assert sorted(back.select("ts", "tweet").collect()) == sorted(want.collect())
    assert rows.count() > 0


def test_newest_page_and_walk_agree(spark, sf001):
    page = messages.newest_posts_page(spark, sf001).orderBy("rank").collect()
    unique = messages.post_ops.first_record_per_post(messages.posts(spark, sf001))
    walk = messages.post_ops.newest_first(unique, 100).orderBy("rank").collect()
    assert [r.post_id for r in page] == [r.post_id for r in walk]
    assert [r.rank for r in page] == list(range(1, 101))


def test_rejects_and_posts_partition_the_records(spark, sf001):
    posts = messages.decode_post_messages(spark, sf001).select("message_id")
    rejects = messages.post_message_rejects(spark, sf001).select("message_id")
    total = spark.read.parquet(f"{sf001}/post_messages.parquet").count()
    assert posts.count() + rejects.count() == total
    assert posts.join(rejects, "message_id").count() == 0
