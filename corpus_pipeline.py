"""From a documents table to packed training sequences.

The stages run one after the other; each works on all that the one before
kept: texts in no known language go, repeated passages are cut, one of each
group of near copies stays, sources are mixed to their weights, and what is
left is packed into token sequences.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm import language_id, line_dedup, mixing, packing, simhash
from quotecast.llm.common import stored, whole_row
from quotecast.session import work_path
from quotecast.tables import read_table


def _with_text(docs: DataFrame, text) -> list:
    """The columns of ``doc`` with another text, and its length where the table states one."""
    changed = {"text": text, "n_chars": F.length(text).cast("bigint")}
    return [changed.get(c, F.col(f"doc.`{c}`")).alias(c) for c in docs.columns]


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without letters and those that fit two languages alike."""
    model = language_id.fit(docs)
    found = docs.select(whole_row(docs), language_id.identify("text", model).alias("found"))
    return found.where((F.col("found.lang") != language_id.UNKNOWN) & ~F.col("found.ambiguous")).select("doc.*")


def without_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cut later copies of line passages; documents of which nothing is left go."""
    cut = line_dedup.without_repeated_lines(docs)
    left = (F.col("n_removed") == 0) | F.col("kept_text").rlike(r"[^\x20\x09-\x0D]")
    return cut.where(left).select(*_with_text(docs, F.col("kept_text")))


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each group of near copies, the one with the smallest id."""
    stays = (simhash.near_duplicates(docs).where("stays")
             .groupBy(F.col("doc_id").alias("id"), F.col("text_hash").alias("hash")).agg(F.count(F.lit(1)).alias("n")))
    rows = docs.select(whole_row(docs), F.col("doc_id").alias("own_id"), F.xxhash64("text").alias("own_hash"))
    same = F.col("own_id").eqNullSafe(F.col("id")) & (F.col("own_hash") == F.col("hash"))
    found = rows.join(stays, same)
    repeated = found.where("n > 1").groupBy("own_id", "own_hash").agg(F.first("doc").alias("doc"))  # one document each
    return found.where("n = 1").select("doc.*").unionByName(repeated.select("doc.*"))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take each document as often as the mix of sources does: not at all, once or repeatedly."""
    rows = mixing.measured(docs)
    plan = mixing.mixing_plan(stored(rows.select("source", "size", "place")))
    taken = mixing.mix(rows, plan).where("copies > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "copies"))).select("doc.*")


def packed(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pieces of token sequences; the vocabulary's folder is named by ``TOKENIZER_DIR``."""
    return packing.pack(docs, os.environ["TOKENIZER_DIR"])


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_repeated_passages),
    ("near-duplicate removal", one_of_each_group),
    ("source mix", mixed_sources),
    ("packing", packed),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder; each result is stored and read by the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    folder = work_path(spark, "corpus", uuid.uuid4().hex)
    for n, (_, stage) in enumerate(STAGES):
        path = f"{folder}/{n}"
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
