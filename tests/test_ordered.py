"""Chunked numbering and bucketed lags equal the single-window forms."""

from __future__ import annotations

import random

from pyspark.sql import Window
from pyspark.sql import functions as F

from quotecast.operators.ordered import with_row_offsets, with_sequence


def test_sequence_and_offsets_match_plain_windows(spark):
    rnd = random.Random(5)
    rows = []
    for i in range(3000):
        key = "HOT" if rnd.random() < 0.8 else rnd.choice(["A", "B", None])
        rows.append((i, key, rnd.randrange(0, 500), rnd.random()))
    df = spark.createDataFrame(rows, "id bigint, k string, t int, v double")
    seq = with_sequence(df, ["k"], ["t", "id"], F.floor(F.col("t") / 37))
    got = with_row_offsets(seq, ["k"], "seq", ["v"], lags=2, leads=1, lead_columns=["v"], bucket_rows=7)
    w = Window.partitionBy("k").orderBy("t", "id")
    want = df.select("id", F.row_number().over(w).alias("seq"), F.lag("v", 1).over(w).alias("v_lag_1"),
                     F.lag("v", 2).over(w).alias("v_lag_2"), F.lead("v", 1).over(w).alias("v_lead_1"))
    g = sorted(got.select("id", "seq", "v_lag_1", "v_lag_2", "v_lead_1").collect())
    assert g == sorted(want.collect())


def test_lags_and_leads_compute_their_rows_once(spark, capsys):
    numbered = spark.range(1, 100, numPartitions=3).select(F.lit("A").alias("k"), F.col("id").alias("seq"), F.rand(1).alias("v"))
    with_row_offsets(numbered, ["k"], "seq", ["v"], lags=2, leads=1, lead_columns=["v"], bucket_rows=7).explain()
    assert capsys.readouterr().out.count("Range (") == 1
