"""Continuous landing of broker messages with Structured Streaming.

The stream applies the same stateless rules as batch landing
(:func:`supplyledger.sources.landing.land_messages`) and appends to a
Parquet file sink partitioned by log and ingest date. Progress is stored in
the checkpoint folder, and the file sink commits each micro-batch through its
metadata log, so a query stopped after any batch and restarted from the same
checkpoint lands every message exactly once.

Sources: a Kafka subscription (:func:`kafka_messages`) or, where no broker is
reachable, a folder of message files with the broker's columns
(:func:`message_files`). No watermark or state is needed: landing is a
per-message projection and filter.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from supplyledger.sources.landing import land_messages, with_log_partitions

# Columns of a broker message as stored in message files.
MESSAGE_SCHEMA = (
    "topic string, kafka_partition int, kafka_offset bigint, kafka_timestamp timestamp, key string, value string"
)


def message_files(
    spark: SparkSession,
    folder: str,
    name_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """A stream of messages from the Parquet files of ``folder``, with the declared message schema.

    ``name_glob`` keeps only files whose name matches (for a folder that
    holds other tables too). New files are picked up as they appear.
    """
    reader = spark.readStream.schema(MESSAGE_SCHEMA)
    if name_glob is not None:
        reader = reader.option("pathGlobFilter", name_glob)
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)


def message_table(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """A stream of the messages stored at ``path``, one Parquet file or a folder of them.

    A file stream watches folders, so a single file is read as the only
    match in the folder that holds it.
    """
    jvm_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    files = jvm_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if files.getFileStatus(jvm_path).isDirectory():
        return message_files(spark, path, None, max_files_per_trigger)
    return message_files(spark, jvm_path.getParent().toString(), jvm_path.getName(), max_files_per_trigger)


def kafka_messages(spark: SparkSession, bootstrap_servers: str, topics: Sequence[str],
                   starting_offsets: str = "earliest") -> DataFrame:
    """A stream of messages from a Kafka subscription, in the message-file columns.

    Needs the Kafka connector on the classpath.
    """
    raw = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", bootstrap_servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
        .load()
    )
    return raw.select(
        "topic",
        F.col("partition").alias("kafka_partition"),
        F.col("offset").alias("kafka_offset"),
        F.col("timestamp").alias("kafka_timestamp"),
        F.col("key").cast("string").alias("key"),
        F.col("value").cast("string").alias("value"),
    )


def start_landing(
    messages: DataFrame,
    topics: Sequence[str],
    log_path: str,
    checkpoint_path: str,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start landing a message stream into the change log at ``log_path``.

    ``available_now`` processes everything available and stops (for
    scheduled runs); otherwise the query runs continuously with the given
    ``processing_time`` trigger.
    """
    landed = with_log_partitions(land_messages(messages, topics))
    writer = (
        landed.writeStream.format("parquet")
        .outputMode("append")
        .option("checkpointLocation", checkpoint_path)
        .partitionBy("log", "ingest_date")
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start(log_path)
