"""Result tables written from micro-batches, exactly once across restarts.

A table is a folder of parts.  Each part is a Parquet folder named after the
batches it holds, and counts once Spark has marked it as complete.  A batch
adds a part; when the newest ``FAN`` parts hold equally many batches, they are
written again as one, so n batches leave some ``FAN * log(n)`` parts.  Readers
take the parts with the widest ranges, so they see the same rows before,
during and after a merge.

Spark replays a batch with the same id and the same input after a failure;
if a part holds that batch already, nothing is written.  Tables that revise
earlier rows (a late bar changes the lags after it) are read as "newest
version per key".
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Callable, Sequence
from concurrent.futures import ThreadPoolExecutor
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quotecast.session import source_tag, work_path

# Bump when the meaning of stored stream state changes, so old state is not reused.
STATE_VERSION = "v3"

# Parts of one size that are merged into the next larger one.
FAN = 8

# Seconds that a job waits for its stream to catch up.
MAX_WAIT = 6 * 3600.0


class Part(NamedTuple):
    first: int
    last: int
    path: str

    @property
    def level(self) -> int:
        level, batches = 0, self.last - self.first + 1
        while batches >= FAN:
            level, batches = level + 1, batches // FAN
        return level


# Parts that this process wrote, and of these the merged ones with the batch that replaced them.
_written: set[str] = set()
_replaced: dict[str, int] = {}


def stream_root(spark: SparkSession, job: str, folder: str) -> str:
    """Folder of one streaming job's checkpoint and tables for one input folder."""
    return work_path(spark, "streams", STATE_VERSION, job, source_tag(folder))


def _file_system(spark: SparkSession, path: str):
    """The Hadoop file system that holds ``path``, and its class for paths."""
    as_path = spark._jvm.org.apache.hadoop.fs.Path
    return as_path(path).getFileSystem(spark._jsc.hadoopConfiguration()), as_path


def parts(spark: SparkSession, path: str) -> list[Part]:
    """The complete parts of a table in order of their batches, without those that a wider one holds."""
    files, as_path = _file_system(spark, path)
    if not files.exists(as_path(path)):
        return []
    found = []
    for entry in files.listStatus(as_path(path)):
        name = re.fullmatch(r"batches=(\d+)-(\d+)-\w+", entry.getPath().getName())
        if name:
            found.append(Part(int(name[1]), int(name[2]), f"{path}/{name[0]}"))
    chosen, end = [], -1
    for part in sorted(found, key=lambda p: (p.first, -p.last, p.path)):
        if part.last > end and files.exists(as_path(f"{part.path}/_SUCCESS")):
            chosen.append(part)
            end = part.last
    return chosen


def _write_part(df: DataFrame, path: str, first: int, last: int, by_day: bool) -> None:
    target = f"{path}/batches={first}-{last}-{uuid.uuid4().hex}"
    _written.add(target)
    (df.write.partitionBy("day") if by_day else df.drop("day").write).parquet(target)


def write_batch(df: DataFrame, path: str, batch_id: int, day_of: str | None = None,
                combine: Callable[[DataFrame], DataFrame] | None = None) -> None:
    """Add one micro-batch's rows to the table at ``path``, unless it holds that batch.

    With ``day_of``, rows are also partitioned by the day of that column, so
    that later batches can read the days they need and no others.  ``combine``
    is applied to the rows of merged parts, with their ``batch_id``, for
    example to add up partial sums.
    """
    spark, schema = df.sparkSession, ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in df.schema)
    present = parts(spark, path)
    if present and present[-1].last >= batch_id:
        return
    rows = df.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
    _write_part(rows.withColumn("day", F.to_date(day_of)) if day_of else rows, path, batch_id, batch_id, day_of is not None)
    while True:
        newest = parts(spark, path)[-FAN:]
        if len(newest) < FAN or len({p.level for p in newest}) > 1:
            break
        merged = _read(spark, path, newest, schema)
        merged = combine(merged) if combine else merged.hint("rebalance", *["day"] * bool(day_of))
        _write_part(merged, path, newest[0].first, newest[-1].last, day_of is not None)
        _replaced.update({p.path: batch_id for p in newest})
    _remove_replaced(spark, path, batch_id)


def _remove_replaced(spark: SparkSession, path: str, batch_id: int) -> None:
    """Remove merged parts of this process, ``FAN`` batches later so that readers can finish with them."""
    files, as_path = _file_system(spark, path)
    for part, since in list(_replaced.items()):
        if part.startswith(f"{path}/") and since + FAN <= batch_id:
            del _replaced[part]
            if part in _written:
                files.delete(as_path(part), True)


def _read(spark: SparkSession, path: str, some: Sequence[Part], schema: str) -> DataFrame:
    reader = spark.read.schema(f"{schema}, batch_id bigint, day date, batches string").option("basePath", path)
    return reader.parquet(*[p.path for p in some]).drop("batches")


def read_batches(spark: SparkSession, path: str, schema: str, days: Sequence[date] | None = None) -> DataFrame:
    """All rows written so far, or those of some days, with their ``batch_id``; no rows when nothing was written."""
    present = parts(spark, path)
    stored = _read(spark, path, present, schema) if present else spark.createDataFrame([], f"{schema}, batch_id bigint, day date")
    return (stored if days is None else stored.where(F.col("day").isin(list(days)))).drop("day")


def newest_per_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """The row with the largest batch_id per key (an upsert log read back)."""
    cols = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*cols), F.col("batch_id")).alias("_r"))
    return latest.select(*keys, "_r.*")


def run_available(query, timeout: float = MAX_WAIT) -> None:
    """Wait for an ``availableNow`` query and surface its failure; one that takes too long is stopped."""
    if not query.awaitTermination(timeout):
        query.stop()
        raise TimeoutError(f"the stream was still running after {timeout:.0f} s")
    if query.exception() is not None:
        raise query.exception()


def catch_up(query, timeout: float = MAX_WAIT) -> None:
    """Let a running query process all that has been published, then stop it; surface its failure or a wait too long."""
    waiting = ThreadPoolExecutor(1)
    try:
        waiting.submit(query.processAllAvailable).result(timeout)
    except TimeoutError:
        raise TimeoutError(f"the stream had not caught up after {timeout:.0f} s") from None
    finally:
        query.stop()
        waiting.shutdown(wait=False)
