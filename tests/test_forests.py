"""Forests of many keys grown together."""

from __future__ import annotations

from collections import defaultdict
from random import Random

from quotecast.operators.forests import ForestSettings, forest_predictions, grow_forests

SMALL = ForestSettings(trees=5, depth=3, bins=16, seed=1)


def steps(spark, keys: int, n: int = 300):
    """Made-up rows: the label steps up with a feature, by another height for each key."""
    pick = Random(2)
    rows = []
    for key in range(keys):
        for i in range(n):
            x = pick.random()
            rows.append((f"key {key}/é", i % 3, i, [x, x * x, 1 - x], float((key + 1) * (x > 0.5))))
    return spark.createDataFrame(rows, "key string, chunk int, row_id bigint, features array<double>, label double")


def jobs_of(spark, name: str, work):
    spark.sparkContext.setJobGroup(name, name)
    try:
        return work(), len(spark.sparkContext.statusTracker().getJobIdsForGroup(name))
    finally:
        spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)


def test_each_key_learns_its_own_steps_in_as_many_jobs(spark):
    few, many = steps(spark, 2), steps(spark, 30)
    alone, jobs = jobs_of(spark, "few keys", lambda: grow_forests(few, SMALL))
    together, more_jobs = jobs_of(spark, "many keys", lambda: grow_forests(many, SMALL))
    assert more_jobs < 1.25 * jobs
    errors = defaultdict(list)
    for r in forest_predictions(many, together, SMALL).collect():
        errors[r.key].append(abs(r.prediction - r.label) / (int(r.key.split()[1].split("/")[0]) + 1))
    assert len(errors) == 30
    for found in errors.values():  # only rows next to the step, within its bin, may be far off
        assert len(found) == 300 and sum(e > 0.25 for e in found) < 30
    want = {r.key: r.nodes for r in together.collect()}
    for r in alone.collect():
        assert sorted(r.nodes) == sorted(want[r.key])


def test_odd_keys(spark):
    schema = "key string, chunk int, row_id bigint, features array<double>, label double"
    one = spark.createDataFrame([("one", 0, 1, [1.0, 2.0], 5.0), ("same", 0, 2, [1.0, 1.0], 3.0), ("same", 1, 2, [1.0, 1.0], 3.0)], schema)
    forests = grow_forests(one, ForestSettings(trees=30, depth=2))
    assert all(n.feature == -1 for r in forests.collect() for n in r.nodes)
    assert grow_forests(one.limit(0), SMALL).count() == 0
