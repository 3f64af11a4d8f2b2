"""Mixing sources to target weights, without sorting the documents.

Every document has a fixed pseudo-random place, its hash.  A source gives the
documents whose place lies below a threshold, so a larger budget only adds
documents to those of a smaller one.  The threshold is found from a histogram
of words by source and leading bits of the hash: the bucket in which the
budget runs out is split by the next bits, and only that one.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from quotecast.llm.common import key_table, whole_row, word_count

WEIGHTS = (3.0, 1.0, 2.0)
SHARE = 1.5
MAX_REPEATS = 2
# Bits of the hash that each histogram looks at, and how often a boundary bucket is split.
BUCKET_BITS = 12
LEVELS = 4


def source_targets(totals: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                   max_repeats: int = MAX_REPEATS) -> DataFrame:
    """Add ``target`` to ``(source, source_size)``: the words the mix should take from each source.

    Sources in code-point order, null last, take the weights in turn and
    divide ``share`` times all words by them.  No target is above
    ``max_repeats`` times its source; what is cut off goes to the others by
    weight.  That is one common level per weight: sources are filled in order
    of room per weight, and the level is what the rest share when the next
    source has room for it.
    """
    in_order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(in_order) - 1) % len(weights)
    room = F.col("source_size") * F.lit(float(max_repeats))
    w = totals.withColumn("weight", F.element_at(F.array(*[F.lit(float(x)) for x in weights]), turn + 1))
    w = w.withColumn("room", room).withColumn("fill", room / F.col("weight"))
    filled = Window.orderBy("fill", F.col("source").asc_nulls_last()).rowsBetween(Window.unboundedPreceding, -1)
    everything = Window.partitionBy()
    left = F.lit(float(share)) * F.sum("source_size").over(everything) - F.coalesce(F.sum("room").over(filled), F.lit(0.0))
    open_weight = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(filled), F.lit(0.0))
    w = w.withColumn("level", left / open_weight)
    level = F.min(F.when(F.col("level") <= F.col("fill"), F.struct("fill", "level"))).over(everything)["level"]
    return w.select("source", "source_size",
                    F.least(F.col("room"), F.coalesce(level * F.col("weight"), F.col("room"))).alias("target"))


def _prefix(level: int) -> Column:
    """The leading bits of the hash that ``level`` histograms have looked at."""
    return F.shiftrightunsigned(F.col("place"), 64 - BUCKET_BITS * level)


def thresholds(rows: DataFrame, budgets: DataFrame) -> DataFrame:
    """Per source, the hash prefix below which its documents hold about ``budget`` words.

    ``rows`` has ``source, place, size``; ``budgets`` has ``source, budget``.
    """
    cut = budgets.select("source", F.lit(0).cast("bigint").alias("bucket"), F.col("budget").alias("left"))
    for level in range(1, LEVELS + 1):
        last = cut.select(F.col("source").alias("of"), F.col("bucket").alias("within"), "left")
        inside = F.col("source").eqNullSafe(F.col("of"))
        if level > 1:
            inside = inside & (_prefix(level - 1) == F.col("within"))
        sums = (rows.join(last, inside)
                .groupBy("source", "left", _prefix(level).alias("bucket")).agg(F.sum("size").alias("words")))
        upto = F.sum("words").over(Window.partitionBy("source").orderBy("bucket"))
        reached = sums.withColumn("upto", upto).where(F.col("upto") >= F.col("left"))
        cut = key_table(reached.groupBy("source").agg(F.min(F.struct("bucket", "upto", "words", "left")).alias("b"))
                        .select("source", "b.bucket", (F.col("b.left") - F.col("b.upto") + F.col("b.words")).alias("left"),
                                F.col("b.words").alias("words")))
    # The last bucket, as a rule one document, is taken when that comes nearer to the budget.
    return cut.select("source", (F.col("bucket") + F.when(F.col("left") * 2 > F.col("words"), 1).otherwise(0))
                      .alias("threshold"))


def measured(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", source: str = "source") -> DataFrame:
    """Documents as ``doc`` (the row as it came), ``source``, ``size`` in words and ``place``."""
    return docs.select(whole_row(docs), F.col(source).cast("string").alias("source"),
                       word_count(text).alias("size"), F.xxhash64(doc_id, text).alias("place"))


def mixing_plan(rows: DataFrame, weights: Sequence[float] = WEIGHTS, share: float = SHARE,
                max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: ``source_size, target``, whole ``repeats`` and the ``threshold`` of the rest.

    ``rows`` has ``source, place, size`` and is read several times, so store it first.
    """
    totals = rows.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = source_targets(totals, weights, share, max_repeats)
    repeats = F.when(F.col("source_size") > 0, F.floor(F.col("target") / F.col("source_size"))).otherwise(0)
    plan = key_table(targets.withColumn("repeats", repeats))
    rest = F.col("target") - F.col("repeats") * F.col("source_size")
    cut = thresholds(rows, plan.select("source", rest.alias("budget")))
    cut = cut.select(F.col("source").alias("of"), "threshold")
    return key_table(plan.join(cut, F.col("source").eqNullSafe(F.col("of")), "left").drop("of"))


def mix(rows: DataFrame, plan: DataFrame) -> DataFrame:
    """Add ``source_size, target, taken`` to ``measured`` rows: the words that the mix takes, repeats counted.

    A target above its source takes the whole source once or more and fills
    up with the documents below the threshold.  Null texts have size 0, null
    sources are one source, repeated rows are taken alike and an empty table
    gives an empty result.  Places depend on id and text only, so reruns agree.
    """
    of = plan.select(F.col("source").alias("of"), "source_size", "target", "repeats", "threshold")
    copies = F.col("repeats") + F.when(_prefix(LEVELS) < F.col("threshold"), 1).otherwise(0)
    return (rows.join(of, F.col("source").eqNullSafe(F.col("of")))
            .withColumn("taken", (F.col("size") * copies).cast("bigint"))
            .withColumn("copies", copies.cast("int"))
            .drop("of", "repeats", "threshold"))
