"""How text filters interact: what each removes, alone and after others, in every order.

Each document is reduced to the set of filters it fails, a mask of one bit per
filter, and documents are counted per mask.  A recursive query then extends
every order of filters by one unused filter per level, carrying the bits of
those applied, and reads that step's figures off the counts.  So the texts are
read once, however many orders there are.
"""

from __future__ import annotations

from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from quotecast.llm.common import stored, text_of

SPACE_REGEX = r"[\x20\x09-\x0D]+"

# The filter that looks at other documents: fails for later copies of a text.
COPY = "E"

# One row per order of filters begun; each level adds one filter to all of them.
STEPS = """
WITH RECURSIVE steps (part, cells, filters, applied_filters, applied, step, filter,
                      kept, removed, redundant, unique_fails, good_lost, toxic_lost) AS (
  SELECT part, cells, filters, '', 0, 0, '', 0L, 0L, 0L, 0L, 0L, 0L FROM {parts}
  UNION ALL
  SELECT s.part, s.cells, s.filters, concat(s.applied_filters, f.filter), s.applied | f.bit, s.step + 1, f.filter,
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask & (s.applied | f.bit) = 0, c.n, 0L)),
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask & f.bit != 0 AND c.mask & s.applied = 0, c.n, 0L)),
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask & f.bit != 0 AND c.mask & s.applied != 0, c.n, 0L)),
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask = f.bit, c.n, 0L)),
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask & f.bit != 0 AND c.mask & s.applied = 0, c.good, 0L)),
    aggregate(s.cells, 0L, (sum, c) -> sum + if(c.mask & f.bit != 0 AND c.mask & s.applied = 0, c.toxic, 0L))
  FROM steps s LATERAL VIEW inline(s.filters) f
  WHERE s.applied & f.bit = 0
)
SELECT * FROM steps WHERE step > 0
"""


def text_filters(text: Column) -> dict[str, Column]:
    """Filters on a text by letter, true where it fails: short, repetitive, shouting, with symbols."""
    words = F.array_remove(F.split(text, SPACE_REGEX), "")
    return {
        "A": F.size(words) < 100,
        "B": 100 * F.size(F.array_distinct(words)) < 80 * F.size(words),
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")) > 10 * F.length(text),
        "D": text.rlike(r"[#$%&*|]"),
    }


def failure_cells(docs: DataFrame, labels: DataFrame) -> tuple[DataFrame, list[str]]:
    """Documents counted by part and mask, and the filters in the order of their bits.

    Columns: ``part, mask, n, good, toxic``.
    """
    text = text_of("text")
    filters = text_filters(text)
    mask = sum((F.when(fails, 1 << bit).otherwise(0) for bit, fails in enumerate(filters.values())), F.lit(0))
    copy = 1 << len(filters)
    marks = labels.groupBy(F.col("doc_id").alias("labelled")).agg(
        F.max((F.col("quality") == 1).cast("bigint")).alias("good"), F.max((F.col("toxic") == 1).cast("bigint")).alias("toxic"))
    rows = docs.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"), mask.alias("mask"),
                       F.unhex(F.sha2(text.cast("binary"), 256)).alias("digest"))
    rows = rows.join(marks, F.col("doc_id") == F.col("labelled"), "left")

    # Per text, part by part: all its documents, and those with the part's smallest id.
    sums = [F.sum(F.coalesce(c, F.lit(0))).alias(c) for c in ("good", "toxic")]
    by_id = rows.groupBy("doc_id", "digest", "part", "mask").agg(F.count(F.lit(1)).alias("n"), *sums)
    per_text = by_id.groupBy("digest", "part", "mask").agg(
        F.struct(F.sum("n").alias("n"), F.sum("good").alias("good"), F.sum("toxic").alias("toxic")).alias("all"),
        F.min(F.struct("doc_id", "n", "good", "toxic")).alias("least"))
    lowest = F.min(F.struct("least.doc_id")).over(Window.partitionBy("digest"))["doc_id"]
    per_text = per_text.withColumn("has_first", F.col("least.doc_id").eqNullSafe(lowest))

    def first(c: str) -> Column:
        return F.when(F.col("has_first"), F.col(f"least.{c}")).otherwise(0)

    counts = ("n", "good", "toxic")
    split = F.array(F.struct("mask", *[first(c).alias(c) for c in counts]),
                    F.struct((F.col("mask") + copy).alias("mask"), *[(F.col(f"all.{c}") - first(c)).alias(c) for c in counts]))
    cells = (per_text.select("part", F.explode(split).alias("c")).select("part", "c.*").where("n > 0")
             .groupBy("part", "mask").agg(*[F.sum(c).alias(c) for c in counts]))
    return cells, [*filters, COPY]


@contextmanager
def _any_number_of_rows(spark: SparkSession):
    """Spark ends recursive queries of over a million rows, which a few thousand parts would reach."""
    name = "spark.sql.cteRecursionRowLimit"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    try:
        yield
    finally:
        spark.conf.set(name, before)


def filter_interactions(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Every order of the filters, step by step, for each language.

    Null texts are empty; documents without a language form the part ``''``.
    A text's copies are all documents with it but those with the smallest id,
    where a missing id counts as the smallest.  A document is good or toxic if
    any of its labels says so.  An empty table gives no rows, and columns
    other than ``doc_id``, ``text`` and ``lang`` are ignored.

    Columns: ``part, filter_order, step``, then documents ``kept`` after the
    step, ``removed`` by it, ``redundant`` (removed earlier, would fail too),
    ``unique_fails`` (fail no other filter), ``good_lost``, ``toxic_lost``, and
    ``shapley``, what the step's filter removes summed over all orders.
    """
    spark = docs.sparkSession
    cells, names = failure_cells(docs, labels)
    # At most one cell per mask, so a part's cells are few.
    parts = stored(cells.groupBy("part").agg(F.collect_list(F.struct("mask", "n", "good", "toxic")).alias("cells")))
    filters = F.array(*[F.struct(F.lit(f).alias("filter"), F.lit(1 << bit).alias("bit")) for bit, f in enumerate(names)])
    with _any_number_of_rows(spark):
        steps = stored(spark.sql(STEPS, parts=parts.withColumn("filters", filters)).drop("cells", "filters", "applied"))
    orders = (steps.where(F.col("step") == len(names))
              .select("part", F.col("applied_filters").alias("filter_order"), F.explode(F.sequence(F.lit(1), "step")).alias("upto"))
              .select("part", "filter_order", F.expr("left(filter_order, upto)").alias("applied_filters")))
    return orders.join(steps, ["part", "applied_filters"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost",
        F.sum("removed").over(Window.partitionBy("part", "filter")).alias("shapley"))
