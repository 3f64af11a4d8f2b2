"""Training, evaluating, saving and applying the two MLlib models.

* The price model is a random forest that predicts the next hourly close from
  the 15 lagged price inputs.
* The direction model is a decision tree that predicts whether the next bar
  closes up from the 20 lagged hourly sentiment inputs.

Rows go to training or validation by a seeded md5 of their line number, so
the split is the same whatever the partitioning.  Models are saved below the
work folder (``spark.checkpoint.dir``), replacing earlier ones.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import DecisionTreeClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import RandomForestRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.operators.bars import hash_split
from quotecast.operators.features import PRICE_INPUTS, SENTIMENT_INPUTS, price_feature_rows
from quotecast.operators.forests import ForestSettings, forest_predictions, grow_forests
from quotecast.plans import archive, history
from quotecast.session import checkpointed, source_tag, work_path

# Forest of the price model.
PRICE_FOREST = dict(numTrees=20, maxDepth=7, maxBins=32, impurity="variance",
                    featureSubsetStrategy="auto", subsamplingRate=1.0,
                    minInstancesPerNode=1, minInfoGain=0.0, seed=13579)
# Tree of the direction model.
DIRECTION_TREE = dict(maxDepth=7, impurity="gini", maxBins=32)

SPLIT_SEED = 7
# Equal spans of time that walk-forward tests cut the bars into.
WALK_FORWARD_SPANS = 5


def price_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=PRICE_INPUTS, outputCol="features", handleInvalid="error")
    forest = RandomForestRegressor(labelCol="next_close", featuresCol="features", **PRICE_FOREST)
    return Pipeline(stages=[assembler, forest])


def direction_pipeline() -> Pipeline:
    assembler = VectorAssembler(inputCols=SENTIMENT_INPUTS, outputCol="features", handleInvalid="error")
    tree = DecisionTreeClassifier(labelCol="label_class", featuresCol="features", **DIRECTION_TREE)
    return Pipeline(stages=[assembler, tree])


def price_model_path(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "models", "price", source_tag(folder))


def direction_model_path(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "models", "direction", source_tag(folder))


def is_saved(spark: SparkSession, path: str) -> bool:
    """Whether a model was saved at ``path``; any trouble but a missing path is raised."""
    try:
        spark.read.text(f"{path}/metadata")
        return True
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return False


def r_squared_columns(label: str, prediction: str = "prediction") -> list:
    """Aggregates giving n, SSE and SST of ``prediction`` against ``label`` in one pass."""
    return [
        F.count(F.col(label)).alias(f"n_{label}"),
        F.sum((F.col(label) - F.col(prediction)) ** 2).alias(f"sse_{label}"),
        (F.var_pop(label) * F.count(F.col(label))).alias(f"sst_{label}"),
    ]


def r_squared(sse: F.Column, sst: F.Column) -> F.Column:
    return F.when(sst > 0, 1 - sse / sst)


# ---------------------------------------------------------------- price model

def split_price_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hash_split(history.price_feature_rows(spark, folder), "line_no", seed=SPLIT_SEED)


def train_price_model(spark: SparkSession, folder: str) -> tuple[PipelineModel | None, DataFrame]:
    """Fit the forest on training rows, score validation rows, save the model."""
    rows = split_price_rows(spark, folder).persist()
    try:
        train = rows.where(F.col("split") == "train")
        validation = rows.where(F.col("split") == "validation")
        n_train, n_val = train.count(), validation.count()
        model = None
        r2_next = r2_close = None
        if n_train:
            model = price_pipeline().fit(train)
            model.write().overwrite().save(price_model_path(spark, folder))
            if n_val:
                m = (model.transform(validation)
                     .agg(*r_squared_columns("next_close"), *r_squared_columns("close"))
                     .select(r_squared(F.col("sse_next_close"), F.col("sst_next_close")).alias("a"),
                             r_squared(F.col("sse_close"), F.col("sst_close")).alias("b"))
                     .first())
                r2_next, r2_close = m["a"], m["b"]
    finally:
        rows.unpersist()
    schema = "n_train bigint, n_validation bigint, r2_next_close double, r2_close double"
    return model, spark.createDataFrame([(n_train, n_val, r2_next, r2_close)], schema)


def price_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the price model; one summary row."""
    return train_price_model(spark, folder)[1]


def load_price_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved price model, trained first when none is saved yet."""
    path = price_model_path(spark, folder)
    if is_saved(spark, path):
        return PipelineModel.load(path)
    model, _ = train_price_model(spark, folder)
    if model is None:
        raise ValueError("there are no training rows, so no price model can be fitted")
    return model


def price_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Actual against predicted next close for every price feature row."""
    model = load_price_model(spark, folder)
    return model.transform(history.price_feature_rows(spark, folder)).select("line_no", "next_close", "prediction")


def price_model_walk_forward(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast errors on later bars than the model learned from, beside those of "the price stays".

    The feature rows' time is cut into equal spans.  Each span but the first is
    forecast by a forest trained on the rows whose next close was known when
    the span began.  One row per (fold, symbol) with bars in the span.
    """
    schema = ("fold int, symbol string, train_end timestamp, n_train bigint, n_test bigint, "
              "mae double, naive_mae double")
    rows = checkpointed(price_feature_rows(history.hourly_bars(spark, folder), next_ts=True))
    first, last = rows.agg(F.unix_micros(F.min("ts")), F.unix_micros(F.max("ts"))).first()
    if first is None:
        return spark.createDataFrame([], schema)
    length = last + 3_600_000_000 - first
    edges = [F.timestamp_micros(F.lit(first + length * i // WALK_FORWARD_SPANS)) for i in range(WALK_FORWARD_SPANS + 1)]
    folds = []
    for fold, (start, end) in enumerate(zip(edges[1:-1], edges[2:]), 1):
        train = rows.where(F.col("next_ts") < start)
        test = rows.where((F.col("ts") >= start) & (F.col("ts") < end))
        n_train = train.count()
        scored = price_pipeline().fit(train).transform(test) if n_train else test.withColumn("prediction", F.lit(None).cast("double"))
        folds.append(scored.groupBy("symbol").agg(
            F.count(F.lit(1)).alias("n_test"),
            F.avg(F.abs(F.col("prediction") - F.col("next_close"))).alias("mae"),
            F.avg(F.abs(F.col("close") - F.col("next_close"))).alias("naive_mae"),
        ).select(F.lit(fold).alias("fold"), "symbol", start.alias("train_end"), F.lit(n_train).cast("bigint").alias("n_train"),
                 "n_test", "mae", "naive_mae"))
    return reduce(DataFrame.unionByName, folds)


def symbol_forests_path(spark: SparkSession, folder: str) -> str:
    return work_path(spark, "models", "price_by_symbol", source_tag(folder))


def per_symbol_price_models(spark: SparkSession, folder: str) -> DataFrame:
    """One forest per symbol, all grown together; hold-out R-squared per symbol.

    The forests are saved in one table with a partition per symbol.
    """
    rows = checkpointed(split_price_rows(spark, folder).select(
        F.col("symbol").alias("key"), F.year("ts").alias("chunk"), F.col("line_no").alias("row_id"),
        F.array(*PRICE_INPUTS).alias("features"), F.col("next_close").alias("label"), "split"))
    settings = ForestSettings(PRICE_FOREST["numTrees"], PRICE_FOREST["maxDepth"], PRICE_FOREST["maxBins"], PRICE_FOREST["seed"])
    forests = grow_forests(rows.where(F.col("split") == "train"), settings)
    forests.withColumnRenamed("key", "symbol").write.mode("overwrite").partitionBy("symbol").parquet(symbol_forests_path(spark, folder))
    scores = forest_predictions(rows.where(F.col("split") == "validation"), forests, settings).groupBy("key").agg(
        F.sum((F.col("label") - F.col("prediction")) ** 2).alias("sse"), (F.var_pop("label") * F.count("label")).alias("sst"))
    counts = rows.groupBy("key").agg(F.count_if(F.col("split") == "train").alias("n_train"),
                                     F.count_if(F.col("split") == "validation").alias("n_validation"))
    return counts.join(scores, "key", "left").select(
        F.col("key").alias("symbol"), "n_train", "n_validation",
        F.when(F.col("n_validation") >= 2, r_squared(F.col("sse"), F.col("sst"))).alias("r2_next_close"))


# ------------------------------------------------------------ direction model

def _with_class(df: DataFrame) -> DataFrame:
    """The label as a two-class nominal column, so a one-class sample still gives two probabilities."""
    meta = {"ml_attr": {"type": "nominal", "num_vals": 2, "name": "label_class"}}
    return df.withColumn("label_class", F.col("label").cast("double").alias("label_class", metadata=meta))


def split_direction_rows(spark: SparkSession, folder: str) -> DataFrame:
    return hash_split(_with_class(archive.direction_feature_rows(spark, folder)), "line_no", seed=SPLIT_SEED)


def train_direction_model(spark: SparkSession, folder: str) -> tuple[PipelineModel | None, DataFrame]:
    """Fit the tree on training rows, evaluate accuracy on validation rows, save the model."""
    rows = split_direction_rows(spark, folder).persist()
    try:
        train = rows.where(F.col("split") == "train")
        validation = rows.where(F.col("split") == "validation")
        n_train, n_val = train.count(), validation.count()
        model = None
        accuracy = None
        if n_train:
            model = direction_pipeline().fit(train)
            model.write().overwrite().save(direction_model_path(spark, folder))
            if n_val:
                accuracy = (with_direction_probabilities(model.transform(validation))
                            .agg(F.avg((F.col("predicted_class") == F.col("label")).cast("double")).alias("a"))
                            .first()["a"])
    finally:
        rows.unpersist()
    schema = "n_train bigint, n_validation bigint, accuracy double, test_error double"
    err = None if accuracy is None else 1.0 - accuracy
    return model, spark.createDataFrame([(n_train, n_val, accuracy, err)], schema)


def direction_model_training(spark: SparkSession, folder: str) -> DataFrame:
    """Train, evaluate and save the direction model; one summary row."""
    return train_direction_model(spark, folder)[1]


def load_direction_model(spark: SparkSession, folder: str) -> PipelineModel:
    """The saved direction model, trained first when none is saved yet."""
    path = direction_model_path(spark, folder)
    if is_saved(spark, path):
        return PipelineModel.load(path)
    model, _ = train_direction_model(spark, folder)
    if model is None:
        raise ValueError("there are no training rows, so no direction model can be fitted")
    return model


def with_direction_probabilities(scored: DataFrame) -> DataFrame:
    """``p_down``/``p_up`` from the probability vector (0 for a class the model never saw)
    and ``predicted_class``: the more probable class, 0 on a tie."""
    probs = vector_to_array("probability")
    p_down = F.coalesce(F.get(probs, 0), F.lit(0.0))
    p_up = F.coalesce(F.get(probs, 1), F.lit(0.0))
    return (scored.withColumn("p_down", p_down).withColumn("p_up", p_up)
            .withColumn("predicted_class", F.when(F.col("p_up") > F.col("p_down"), 1).otherwise(0)))


def direction_model_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted class and class probabilities for every direction feature row."""
    model = load_direction_model(spark, folder)
    scored = with_direction_probabilities(model.transform(_with_class(archive.direction_feature_rows(spark, folder))))
    return scored.select("line_no", "label", F.col("predicted_class").cast("int").alias("prediction"), "p_down", "p_up")


