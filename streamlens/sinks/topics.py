"""Publish ``key``/``value`` messages to a topic."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery


def _messages(df: DataFrame, topic: str) -> DataFrame:
    return df.select(
        F.col("key").cast("binary").alias("key"),
        F.col("value").cast("binary").alias("value"),
        F.lit(topic).alias("topic"),
    )


def write_topic(
    df: DataFrame,
    topic: str,
    checkpoint: str,
    servers: str | None = None,
    path: str | None = None,
    trigger: dict | None = None,
) -> StreamingQuery:
    """Publish rows with string or binary ``key`` and ``value`` to ``topic``.

    With ``servers`` the messages go to Kafka (at least once; the checkpoint
    records which input was sent). Without, they are appended exactly once to a
    Parquet topic log at ``path`` holding ``key``, ``value`` (bytes) and ``topic``,
    which :func:`read_topic_log` reads back.
    """
    w = _messages(df, topic).writeStream.outputMode("append").option("checkpointLocation", checkpoint)
    if trigger:
        w = w.trigger(**trigger)
    if servers:
        return (
            w.format("kafka")
            .option("kafka.bootstrap.servers", servers)
            .option("topic", topic)
            .start()
        )
    if not path:
        raise ValueError("write_topic needs servers or a path")
    return w.format("parquet").start(path)


def publish(df: DataFrame, topic: str, servers: str | None = None, path: str | None = None) -> None:
    """Send the ``key`` and ``value`` rows of a table to ``topic`` once, to the same targets as :func:`write_topic`."""
    out = _messages(df, topic).write.mode("append")
    if servers:
        out.format("kafka").option("kafka.bootstrap.servers", servers).save()
    elif path:
        out.parquet(path)
    else:
        raise ValueError("publish needs servers or a path")


def read_topic_log(spark: SparkSession, path: str) -> DataFrame:
    """Messages of a Parquet topic log as text ``key`` and ``value``."""
    return spark.read.parquet(path).select(
        F.col("key").cast("string").alias("key"), F.col("value").cast("string").alias("value")
    )
