"""As-of join: each row with the latest known row of another table."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Seconds of time per task and key at least.
LEAST_SLOT = 86_400


def with_latest(left: DataFrame, right: DataFrame, keys: Sequence[str], at: str, known_at: str, within: int,
                name: str = "latest") -> DataFrame:
    """Add ``name``: the right row of the same keys with the largest ``known_at`` up to ``at``, or null.

    It may be ``within`` seconds old at most.  Keys match exactly and nulls
    match nothing; of right rows known at the same time, the largest counts.

    Both tables are merged in order of time within slots of each key, so a key
    that holds most rows is spread over many tasks.  Right rows also go to the
    slot after their own, in which they may still be the latest.
    """
    width = max(within, LEAST_SLOT)

    def slot(time: str) -> Column:
        return F.floor(F.unix_seconds(time) / width)

    own, other = F.struct(*left.columns), F.struct(*right.columns)
    rights = right.dropna(subset=[*keys, known_at]).select(
        *keys, F.explode(F.array(slot(known_at), slot(known_at) + 1)).alias("_slot"), F.col(known_at).alias("_time"),
        F.lit(False).alias("_left"), F.lit(None).cast(left.schema).alias("_row"), other.alias(name))
    lefts = left.select(*keys, slot(at).alias("_slot"), F.col(at).alias("_time"), F.lit(True).alias("_left"), own.alias("_row"),
                        F.lit(None).cast(right.schema).alias(name))
    before = Window.partitionBy(*keys, "_slot").orderBy("_time", "_left", name).rowsBetween(Window.unboundedPreceding, 0)
    merged = rights.unionByName(lefts).withColumn(name, F.last(name, ignorenulls=True).over(before)).where("_left")
    fresh = F.unix_micros(f"{name}.{known_at}") + within * 1_000_000 >= F.unix_micros("_time")
    return merged.select("_row.*", F.when(fresh, F.col(name)).alias(name))
