"""Web archives: writing pages as WARC records and reading archives as a table.

``write_archive`` writes each distinct payload once, as a response record, and
points to it from a revisit record for every other page that had it.  Spark's
text writer writes the records, so archives can go wherever Spark can write.

``spark.read.format("warc")`` reads archives back.  Every file is one
partition.  Filters on header columns are tried on the header alone, and the
payload of a record is only read when the record passes and the requested
schema has ``payload`` in it; otherwise the reader moves past it.
"""

from __future__ import annotations

import gzip
import io
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.datasource import DataSource, DataSourceReader, EqualTo, In, InputPartition, StringStartsWith
from pyspark.sql.types import StructType

from quotecast.llm.common import text_of

COLUMNS = ("record_id string, record_type string, target_uri string, date string, refers_to string, "
           "payload_digest string, payload_length bigint, content_length bigint, payload binary")

# Table column -> header field (lower case) that it is read from.
HEADERS = {"record_id": "warc-record-id", "record_type": "warc-type", "target_uri": "warc-target-uri",
           "date": "warc-date", "refers_to": "warc-refers-to", "payload_digest": "warc-payload-digest",
           "payload_length": "x-payload-length", "content_length": "content-length"}
NUMBERS = ("payload_length", "content_length")

HTTP_HEAD = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
ARCHIVE_DATE = "2000-01-01T00:00:00Z"


def sha1_base32(data: Column) -> Column:
    """The SHA-1 of a binary column in upper-case base 32: five hex digits make four of base 32."""
    digits = F.sha1(data)
    parts = [F.lpad(F.conv(F.substring(digits, 5 * i + 1, 5), 16, 32), 4, "0") for i in range(8)]
    return F.translate(F.concat(*parts), "0123456789ABCDEFGHIJKLMNOPQRSTUV", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567")


def _header(name: str, value: Column) -> Column:
    """One header line; line breaks in the value become spaces, and a null value gives no line."""
    return F.coalesce(F.concat(F.lit(f"{name}: "), F.regexp_replace(value.cast("string"), r"[\r\n]+", " "), F.lit("\r\n")), F.lit(""))


def write_archive(pages: DataFrame, path: str, page_id: str = "page_id", url: str = "url", html: str = "html",
                  min_revisit_bytes: int = 0, date: str = ARCHIVE_DATE) -> None:
    """Write one record per page to WARC files below ``path``.

    Of the pages with equal payloads of at least ``min_revisit_bytes``, the one
    with the largest id is the response and the others revisit it.  A null
    html is an empty payload.  Repeated rows with the largest id are all
    responses; pages without an id revisit others but are never revisited,
    unless no page with that payload has an id.  An empty table gives an
    archive without records.  Files are compressed with gzip.
    """
    rows = pages.select(F.col(page_id).alias("id"), F.col(url).alias("url"), text_of(html).alias("html"))
    rows = rows.withColumn("bytes", F.octet_length("html"))
    digests = rows.select("id", "bytes", F.unhex(F.sha1(F.col("html").cast("binary"))).alias("digest"))
    first = (digests.where(F.col("bytes") >= min_revisit_bytes).groupBy("digest")
             .agg(F.max("id").alias("response"), F.count(F.lit(1)).alias("n"))
             .where((F.col("n") > 1) & F.col("response").isNotNull()).select("digest", "response"))
    revisits = (digests.join(first, "digest").where(~F.col("id").eqNullSafe(F.col("response")))
                .select(F.col("id").alias("of"), F.col("digest").alias("of_digest"), "response").distinct())
    mine = F.col("id").eqNullSafe(F.col("of")) & (F.unhex(F.sha1(F.col("html").cast("binary"))) == F.col("of_digest"))
    both = rows.join(revisits, mine, "left")
    revisit = F.col("response").isNotNull()
    body = F.when(revisit, F.lit(HTTP_HEAD)).otherwise(F.concat(F.lit(HTTP_HEAD), "html"))
    record = F.concat(
        F.lit("WARC/1.1\r\n"), _header("WARC-Type", F.when(revisit, "revisit").otherwise("response")),
        _header("WARC-Record-ID", F.format_string("<urn:page:%s>", F.coalesce(F.col("id").cast("string"), F.lit("")))),
        _header("WARC-Date", F.lit(date)), _header("WARC-Target-URI", F.col("url")),
        _header("WARC-Refers-To", F.when(revisit, F.format_string("<urn:page:%s>", F.col("response").cast("string")))),
        _header("WARC-Profile", F.when(revisit, F.lit("http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"))),
        _header("WARC-Payload-Digest", F.concat(F.lit("sha1:"), sha1_base32(F.col("html").cast("binary")))),
        _header("X-Payload-Length", F.col("bytes")), F.lit("Content-Type: application/http; msgtype=response\r\n"),
        _header("Content-Length", F.octet_length(body)), F.lit("\r\n"), body, F.lit("\r\n\r"))
    both.select(record.alias("record")).write.option("lineSep", "\n").option("compression", "gzip").text(path)


@dataclass
class ArchiveFile(InputPartition):
    """One archive file, read by one task."""

    path: str


def _open(path: str):
    """A binary stream of a local path or a URI that pyarrow can open."""
    from pyarrow import fs

    store, name = fs.FileSystem.from_uri(path)
    stream = io.BufferedReader(store.open_input_file(name), 1 << 20)
    return gzip.open(stream) if name.endswith(".gz") else stream


def read_header(stream) -> dict[str, str] | None:
    """The next record's header fields in lower case; None at the end of the archive."""
    line = stream.readline()
    while line in (b"\r\n", b"\n"):
        line = stream.readline()
    if not line:
        return None
    if not line.startswith(b"WARC/"):
        raise ValueError(f"not a WARC record: {line[:40]!r}")
    fields = {}
    while (line := stream.readline()).strip():
        name, _, value = line.decode("utf-8", "replace").partition(":")
        fields[name.strip().lower()] = value.strip()
    return fields


class ArchiveReader(DataSourceReader):
    def __init__(self, schema: StructType, path: str):
        self.columns, self.path, self.tests = schema.names, path, []

    def pushFilters(self, filters: list) -> Iterator:
        """Take equality, membership and prefix tests on text headers; hand back the rest."""
        for f in filters:
            column = f.attribute[0] if hasattr(f, "attribute") and len(f.attribute) == 1 else None
            if column in HEADERS and column not in NUMBERS and isinstance(f, (EqualTo, In, StringStartsWith)):
                self.tests.append((column, type(f).__name__, f.value))
            else:
                yield f

    def partitions(self) -> list[ArchiveFile]:
        from pyarrow import fs

        store, name = fs.FileSystem.from_uri(self.path)
        info = store.get_file_info(name)
        found = store.get_file_info(fs.FileSelector(name, recursive=True)) if info.type == fs.FileType.Directory else [info]
        scheme = self.path[:self.path.index(":") + 1] + "//" if "://" in self.path and store.type_name == "local" else ""
        return [ArchiveFile(scheme + f.path) for f in found  # without Spark's own marks and temporary files
                if f.type == fs.FileType.File and f.size and f.base_name[0] not in "._"]

    def _passes(self, row: dict) -> bool:
        for column, test, value in self.tests:
            have = row[column]
            if have is None or not (have == value if test == "EqualTo" else have in value if test == "In" else have.startswith(value)):
                return False
        return True

    def read(self, partition: ArchiveFile | None) -> Iterator[tuple]:
        if partition is None:  # there are no files
            return
        with _open(partition.path) as stream:
            while (fields := read_header(stream)) is not None:
                row = {c: fields.get(h) for c, h in HEADERS.items()}
                for c in NUMBERS:
                    row[c] = None if row[c] is None else int(row[c])
                length = row["content_length"] or 0
                if not self._passes(row):
                    stream.seek(length, 1)
                    continue
                if "payload" in self.columns:
                    block = stream.read(length)
                    http = fields.get("content-type", "").startswith("application/http")
                    row["payload"] = block.partition(b"\r\n\r\n")[2] if http else block
                else:
                    stream.seek(length, 1)
                yield tuple(row[c] for c in self.columns)


class ArchiveSource(DataSource):
    """``spark.read.format("warc").load(path)``; a schema with fewer columns saves reading payloads."""

    @classmethod
    def name(cls) -> str:
        return "warc"

    def schema(self) -> str:
        return COLUMNS

    def reader(self, schema: StructType) -> ArchiveReader:
        return ArchiveReader(schema, self.options["path"])


def read_archive(spark: SparkSession, path: str, columns: str = COLUMNS) -> DataFrame:
    """The records below ``path`` with the given columns of ``COLUMNS``."""
    spark.conf.set("spark.sql.python.filterPushdown.enabled", "true")
    spark.dataSource.register(ArchiveSource)
    return spark.read.format("warc").schema(columns).load(path)
