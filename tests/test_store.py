"""Result tables of micro-batches: bounded parts, replays and readers during merges."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from quotecast.streaming import store

SCHEMA = "n bigint, at timestamp"


def batch(spark, n: int):
    return spark.createDataFrame([(n, dt.datetime(2019, 11, 1 + n % 3)), (-n, dt.datetime(2019, 11, 1))], SCHEMA).coalesce(1)


@pytest.mark.parametrize("day_of", [None, "at"])
def test_many_batches_leave_few_parts(spark, tmp_path, monkeypatch, day_of):
    monkeypatch.setattr(store, "FAN", 3)
    path, early = f"{tmp_path}/table", None
    for n in range(41):
        store.write_batch(batch(spark, n), path, n, day_of)
        store.write_batch(batch(spark, 999), path, n, day_of)  # a replay adds nothing
        if n == 1:
            early = store.read_batches(spark, path, SCHEMA)
        if n == 3:  # the parts it reads have been merged meanwhile
            assert early.count() == 4
    rows = store.read_batches(spark, path, SCHEMA)
    assert sorted((r.batch_id, r.n) for r in rows.collect()) == sorted((n, s * n) for n in range(41) for s in (1, -1))
    assert len(store.parts(spark, path)) <= 2 * 4
    assert len(os.listdir(path)) <= 2 * 4 + 3 * 3  # and those that readers may still need
    if day_of:
        second = store.read_batches(spark, path, SCHEMA, [dt.date(2019, 11, 2)])
        assert sorted(r.n for r in second.collect()) == list(range(1, 41, 3))


def test_unfinished_parts_do_not_count(spark, tmp_path):
    path = f"{tmp_path}/table"
    assert store.read_batches(spark, path, SCHEMA).count() == 0
    store.write_batch(batch(spark, 1), path, 0)
    batch(spark, 2).write.parquet(f"{path}/batches=0-1-broken")
    os.remove(f"{path}/batches=0-1-broken/_SUCCESS")  # as if the merge had been interrupted
    assert store.read_batches(spark, path, SCHEMA).count() == 2
    store.write_batch(batch(spark, 2).limit(0), path, 1)
    assert store.read_batches(spark, path, SCHEMA).count() == 2


def test_a_stuck_stream_ends_with_an_error(spark, tmp_path):
    rows = spark.readStream.format("rate").load()
    query = rows.writeStream.format("noop").option("checkpointLocation", f"{tmp_path}/state").start()
    with pytest.raises(TimeoutError):
        store.run_available(query, timeout=1)
    assert not query.isActive


def test_messages_published_while_a_stream_runs(spark, tmp_path):
    path = f"{tmp_path}/messages"
    spark.range(5).write.parquet(path)
    stream = spark.readStream.schema("id bigint").parquet(path).writeStream.trigger(processingTime="1 second")
    query = (stream.format("parquet").option("checkpointLocation", f"{tmp_path}/checkpoint").start(f"{tmp_path}/out"))
    spark.range(5, 9).write.mode("append").parquet(path)
    store.catch_up(query)
    assert not query.isActive and spark.read.parquet(f"{tmp_path}/out").count() == 9
