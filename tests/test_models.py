"""Model jobs: fixed counts, saved models that reload to the same predictions."""

from __future__ import annotations

from collections import defaultdict
from datetime import timedelta

import pytest
from pyspark.ml import PipelineModel
from pyspark.sql import functions as F

from quotecast.operators import features
from quotecast.operators.features import PRICE_INPUTS, SENTIMENT_INPUTS
from quotecast.plans import archive, history, models


def test_price_model_counts_and_reload(spark, sf001):
    summary = models.price_model_training(spark, sf001).first()
    split = history.price_training_split(spark, sf001)
    assert summary.n_train == split.where("split = 'train'").count()
    assert summary.n_validation == split.where("split = 'validation'").count()
    assert summary.r2_next_close > 0.9
    model = PipelineModel.load(models.price_model_path(spark, sf001))
    assert model.stages[0].getInputCols() == PRICE_INPUTS
    rows = history.price_feature_rows(spark, sf001)
    a = model.transform(rows).select("line_no", F.col("prediction").alias("a"))
    b = models.price_model_scores(spark, sf001).select("line_no", F.col("prediction").alias("b"))
    joined = a.join(b, "line_no")
    assert joined.count() == rows.count()
    assert joined.where(F.col("a") != F.col("b")).count() == 0


def test_split_is_independent_of_partitioning(spark, sf001):
    one = history.price_training_split(spark, sf001)
    many = one.repartition(7)
    assert sorted(one.collect()) == sorted(many.collect())


def test_direction_model_and_scores(spark, sf001):
    summary = models.direction_model_training(spark, sf001).first()
    rows = archive.direction_feature_rows(spark, sf001)
    assert summary.n_train + summary.n_validation == rows.count()
    model = PipelineModel.load(models.direction_model_path(spark, sf001))
    assert model.stages[0].getInputCols() == SENTIMENT_INPUTS
    scores = models.direction_model_scores(spark, sf001)
    assert scores.count() == rows.count()
    assert scores.where(F.abs(F.col("p_down") + F.col("p_up") - 1) > 1e-9).count() == 0


def test_one_class_training_still_gives_two_probabilities(spark):
    # Made-up rows with a single label.
    cols = ", ".join(f"{c} double" for c in SENTIMENT_INPUTS)
    rows = [tuple(float(i + j) / 10 for j in range(len(SENTIMENT_INPUTS))) + (0,) for i in range(20)]
    df = spark.createDataFrame(rows, f"{cols}, label int")
    fitted = models.direction_pipeline().fit(models._with_class(df))
    out = models.with_direction_probabilities(fitted.transform(models._with_class(df)))
    r = out.select("p_down", "p_up", "predicted_class").first()
    assert (r.p_down, r.p_up, r.predicted_class) == (1.0, 0.0, 0)


def test_walk_forward_learns_only_from_the_past(spark, odd):
    rows = features.price_feature_rows(history.hourly_bars(spark, odd), next_ts=True).collect()
    first = min(r["ts"] for r in rows)
    span = (max(r["ts"] for r in rows) + timedelta(hours=1) - first) / 5
    want = {}
    for fold in range(1, 5):
        start = first + fold * span
        n_train = sum(r["next_ts"] < start for r in rows)
        errors = defaultdict(list)
        for r in rows:
            if start <= r["ts"] < start + span:
                errors[r["symbol"]].append(abs(r["close"] - r["next_close"]))
        want |= {(fold, s): (start, n_train, len(e), pytest.approx(sum(e) / len(e))) for s, e in errors.items()}
    got = models.price_model_walk_forward(spark, odd).collect()
    assert {(r["fold"], r["symbol"]): (r["train_end"], r["n_train"], r["n_test"], r["naive_mae"]) for r in got} == want
    assert len(got) == len(want) > 0 and all(r["mae"] >= 0 for r in got if r["n_train"])
