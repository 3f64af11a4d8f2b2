"""Secrets in texts, scanned once per content and rule version.

A ledger table remembers, by the SHA-256 of a text (a blob) and the version of
the rules, what was found.  Scanning a table, or every version a document ever
had, looks only at blobs that the ledger lacks for the current rules, adds
them, and joins the findings back to all rows that hold the blob.
"""

from __future__ import annotations

import hashlib
import re

import pyarrow as pa
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.llm.common import text_of, whole_row

# kind, pattern, whether letters match in either case, the group that must be long enough, and its least length.
RULES = (
    ("assign", r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", True, 2, 6),
    ("access", r"AKIA[A-Z0-9]+", False, 0, 20),
    ("hex", r"[0-9a-f]{24,}", False, 0, 24),
    ("pem", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", False, 0, 1),
    ("jwt", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", False, 0, 1),
)
BASE_KINDS = ("assign", "access", "hex")

FINDINGS = "array<struct<kind:string,start:int,end:int>>"
# Copies of one text can be a large part of all rows; their findings are joined in so many parts.
COPY_PARTS = 16
LEDGER = f"blob binary, findings {FINDINGS}, rule_version string"


def rule_version(rules=RULES) -> str:
    """Changes whenever a rule does."""
    return hashlib.sha256(repr(rules).encode()).hexdigest()[:16]


def find_secrets(text: str, compiled) -> list[dict]:
    """Spans of a text (code points, end exclusive) by start, then by the order of the rules."""
    found = []
    for order, (kind, pattern, group, least) in enumerate(compiled):
        found += [(m.start(), order, kind, m.end()) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    return [{"kind": kind, "start": start, "end": end} for start, _, kind, end in sorted(found)]


def _findings(text: Column, rules) -> Column:
    @F.arrow_udf(FINDINGS)
    def scan(texts: pa.Array) -> pa.Array:
        # ASCII rules for letters, so that no other character folds to one.
        compiled = [(kind, re.compile(p, re.ASCII | (re.IGNORECASE if fold else 0)), group, least)
                    for kind, p, fold, group, least in rules]
        kind = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int32()), ("end", pa.int32())]))
        return pa.array([find_secrets(t, compiled) for t in texts.to_pylist()], kind)

    return scan(text)


def _ledger(spark: SparkSession, path: str, version: str) -> DataFrame:
    try:
        return spark.read.schema(LEDGER).parquet(path).where(F.col("rule_version") == version)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], LEDGER)


def scan_secrets(docs: DataFrame, ledger: str, doc_id: str = "doc_id", text: str = "text", rules=RULES,
                 columns: list[str] | None = None) -> DataFrame:
    """Every row with the secrets in its text; texts new to the ledger at ``ledger`` are scanned and added.

    Null and empty texts are one blob without findings.  Equal texts, repeated
    rows and earlier versions with other ids are scanned once.  The ledger is
    only ever appended to; an empty table adds nothing.

    Texts are shuffled once, to pick one of each unseen blob.  The rows are
    shuffled to meet their findings; ``columns`` names those that ``doc`` is
    to hold (by default all), as leaving out the text saves shuffling it again.

    Columns: ``doc`` (the row as it came), ``blob``, ``findings``.
    """
    spark, version = docs.sparkSession, rule_version(rules)
    blob = F.unhex(F.sha2(text_of(text).cast("binary"), 256))
    kept = docs.select(*[F.col(f"`{c}`") for c in columns or docs.columns])
    rows = docs.select(whole_row(kept), F.col(doc_id).alias("id"), blob.alias("blob"))
    known = _ledger(spark, ledger, version).select("blob")
    # One row per unseen blob speaks for all that hold it.
    unseen = (rows.groupBy("blob").agg(F.min("id").alias("speaker"))
              .join(known, "blob", "left_anti").withColumnRenamed("blob", "new"))
    texts = (docs.select(F.col(doc_id).alias("id"), blob.alias("blob"), text_of(text).alias("text"))
             .join(unseen, (F.col("blob") == F.col("new")) & F.col("id").eqNullSafe(F.col("speaker"))))
    scanned = texts.select("blob", _findings(F.col("text"), rules).alias("findings"))
    (scanned.dropDuplicates(["blob"]).withColumn("rule_version", F.lit(version))
     .write.mode("append").partitionBy("rule_version").parquet(ledger))
    found = _ledger(spark, ledger, version).dropDuplicates(["blob"]).where(F.size("findings") > 0)
    hits = found.select(F.col("blob").alias("of"), "findings", F.explode(F.sequence(F.lit(0), F.lit(COPY_PARTS - 1))).alias("of_part"))
    parted = rows.withColumn("part", F.pmod(F.hash("id"), F.lit(COPY_PARTS)))
    return parted.join(hits, (F.col("blob") == F.col("of")) & (F.col("part") == F.col("of_part")), "left").select(
        "doc", "blob", F.coalesce("findings", F.array().cast(FINDINGS)).alias("findings"))
