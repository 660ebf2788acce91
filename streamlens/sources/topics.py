"""Message-broker topics as streams of records (Kafka's record layout)."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_topic(
    spark: SparkSession,
    servers: str,
    topics: Sequence[str],
    starting_offsets: str = "earliest",
    **options: str,
) -> DataFrame:
    """Subscribe to Kafka topics; rows keep all record columns (key, value, topic, ...).

    Offsets are tracked in the checkpoint of the query that consumes the
    stream, so a restart resumes after the last committed offsets.
    """
    reader = (
        spark.readStream.format("kafka")
        .option("kafka.bootstrap.servers", servers)
        .option("subscribe", ",".join(topics))
        .option("startingOffsets", starting_offsets)
    )
    for k, v in options.items():
        reader = reader.option(k, v)
    return reader.load()


def only_topic(records: DataFrame, topic: str) -> DataFrame:
    """The records of one topic."""
    return records.where(F.col("topic") == topic)
