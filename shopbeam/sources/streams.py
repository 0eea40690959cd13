"""Streaming readers for the action log and the ad-click topic.

In production the click topic is read from Kafka (``kafka_ads_log``); the
message value is the click line, the broker timestamp its arrival time. The
file readers take a folder or a table written as parquet and deliver its
files as micro-batches, oldest first, which is how tests and replays feed
the streaming jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shopbeam.sources.tables import SCHEMAS


def _stream_path(folder: str, name: str | None) -> str:
    folder = folder.rstrip("/")
    if name is None:
        return folder
    # A glob matches the table whether it is stored as one file or a folder of
    # part files; a file source needs a folder or a pattern, not a bare file.
    return f"{folder}/{name}.parquet*"


def read_table_stream(
    spark: SparkSession,
    folder: str,
    name: str,
    table_name: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Stream the parquet files of table ``name`` with its declared schema.

    ``table_name`` picks the file name inside ``folder`` (``<table_name>.parquet``);
    when None, every file under ``folder`` is part of the stream.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(_stream_path(folder, table_name))


def read_ads_log_stream(
    spark: SparkSession, folder: str, table: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """The click topic as a stream of ``record_id, kafka_partition, broker_time, line``."""
    return read_table_stream(
        spark, folder, "ads_log", "ads_log" if table else None, max_files_per_trigger
    )


def read_actions_stream(
    spark: SparkSession, folder: str, table: bool = True, max_files_per_trigger: int | None = None
) -> DataFrame:
    """New page actions as a stream, with the action log's declared schema."""
    return read_table_stream(
        spark, folder, "user_visit_action", "user_visit_action" if table else None,
        max_files_per_trigger,
    )


def read_blacklist_edits_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Bans that operators add by hand, as a stream of ``edit_id, edited_at, user_id``."""
    return read_table_stream(spark, folder, "blacklist_edits", "blacklist_edits")


def kafka_ads_log(spark: SparkSession, servers: str, topic: str = "ads_log",
                  starting_offsets: str = "latest") -> DataFrame:
    """The click topic read from Kafka, shaped like the ``ads_log`` table.

    Needs the Kafka connector on the classpath. Offsets are tracked in the
    query's checkpoint, so a restart resumes where it stopped.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", topic)
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        # Kafka has no record id; partition and offset identify a record.
        (F.col("partition").cast("bigint") * F.lit(1 << 40) + F.col("offset")).alias("record_id"),
        F.col("partition").alias("kafka_partition"),
        F.col("timestamp").alias("broker_time"),
        F.col("value").cast("string").alias("line"),
    )
