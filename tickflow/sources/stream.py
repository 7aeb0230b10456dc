"""Streaming sources of raw trade records.

Both sources give the same columns (msg_partition, msg_offset, msg_ts, msg_key,
value), so the decoder and the streaming jobs do not care where records come
from.

* ``topic_stream``: the live message topic (Kafka), from the earliest or the
  latest offsets.  Offsets are tracked in the query's checkpoint.
* ``replay_stream``: a folder to which files of records are added, read through Spark.

An archive of the topic is replayed in arrival order by ``tickflow.sources.archive``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, IntegerType, LongType, StructField, StructType, TimestampType

RECORD_SCHEMA = StructType(
    [
        StructField("msg_partition", IntegerType()),
        StructField("msg_offset", LongType()),
        StructField("msg_ts", TimestampType()),
        StructField("msg_key", BinaryType()),
        StructField("value", BinaryType()),
    ]
)


def topic_stream(
    spark: SparkSession,
    bootstrap_servers: str,
    topic: str,
    starting: str = "latest",
    group_prefix: str | None = None,
) -> DataFrame:
    """Subscribe to the trade topic.  ``starting`` "earliest" reads from the
    beginning; anything else means latest (only records appended from now on)."""
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", topic)
        .option("startingOffsets", "earliest" if starting == "earliest" else "latest")
        .option("failOnDataLoss", "false")
    )
    if group_prefix:
        reader = reader.option("groupIdPrefix", group_prefix)
    return reader.load().select(
        F.col("partition").alias("msg_partition"),
        F.col("offset").alias("msg_offset"),
        F.col("timestamp").alias("msg_ts"),
        F.col("key").alias("msg_key"),
        "value",
    )


def write_topic(records: DataFrame, options: dict[str, str], connector: str = "kafka") -> None:
    """Send keyed records (key, value) to a topic; ``options`` name the servers and the topic."""
    keyed = records.select(F.col("key").cast("binary").alias("key"), F.col("value").cast("binary").alias("value"))
    keyed.write.format(connector).options(**options).mode("append").save()


def replay_stream(spark: SparkSession, spool_dir: str) -> DataFrame:
    """Stream the records in ``spool_dir``: all that a query has not read yet in one micro-batch."""
    return spark.readStream.schema(RECORD_SCHEMA).parquet(spool_dir)


def skipped(stream: DataFrame) -> DataFrame:
    """``stream`` without its rows.

    To start at the latest record, run a query once on this with a new checkpoint: all
    that the source holds by then counts as read, and the next run gets later records only.
    """
    return stream.where(F.lit(False))
