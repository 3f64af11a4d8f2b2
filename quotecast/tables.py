"""Reading the input tables from a folder of Parquet files.

A table named ``t`` lives at ``<folder>/t.parquet``.  Raw inputs are read as
stored; the typed views are built by the operators.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RAW_TABLES = (
    "hourly_quotes",
    "minute_messages",
    "quote_responses",
    "post_archive",
    "post_messages",
    "lexicon",
    "modifier_words",
)


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(folder, name))
