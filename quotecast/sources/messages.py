"""Broker messages as batch tables or streams.

Downstream jobs only need the record id, key, broker time and the payload
text, so a folder of message files and a Kafka topic are interchangeable.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("message_id", T.LongType()),
    T.StructField("partition_no", T.IntegerType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("msg_time", T.TimestampType()),
    T.StructField("payload", T.StringType()),
])


def read_message_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the messages of a stored table, one Parquet file or a folder of them.

    Files that are added to the folder later arrive with the next trigger.
    """
    return read_file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)


def read_file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the rows of any stored table in the same way."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # As a glob, a path may be a file; a plain streaming path must be a folder.
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")


def read_kafka_stream(spark: SparkSession, servers: str, topic: str, starting: str = "earliest") -> DataFrame:
    """Subscribe to a Kafka topic and shape records like the stored message tables.

    Needs the Spark Kafka connector on the classpath.  The record id is the
    partition and offset folded into one number.
    """
    raw = (spark.readStream.format("kafka")
           .option("kafka.bootstrap.servers", servers)
           .option("subscribe", topic)
           .option("startingOffsets", starting)
           .load())
    return raw.select(
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("message_id"),
        F.col("partition").alias("partition_no"),
        F.col("key").cast("string").alias("msg_key"),
        F.col("timestamp").alias("msg_time"),
        F.col("value").cast("string").alias("payload"),
    )


def as_messages(rows: DataFrame, message_id: str, key: str | None, msg_time: str, payload: str = "payload") -> DataFrame:
    """Rows as broker records, in the shape that ``read_message_stream`` reads."""
    return rows.select(
        F.col(message_id).cast("bigint").alias("message_id"), F.lit(0).alias("partition_no"),
        (F.col(key) if key else F.lit(None)).cast("string").alias("msg_key"),
        F.col(msg_time).cast("timestamp").alias("msg_time"), F.col(payload).cast("string").alias("payload"))


def publish_messages(messages: DataFrame, path: str) -> None:
    """Append broker records to a message table."""
    messages.write.mode("append").parquet(path)


def publish_to_kafka(messages: DataFrame, servers: str, topic: str) -> None:
    """Send broker records to a Kafka topic (needs the Spark Kafka connector)."""
    (messages.select(F.col("msg_key").alias("key"), F.col("payload").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", servers).option("topic", topic).save())
