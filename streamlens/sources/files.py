"""File streams: text lines and JSON lines with a declared or inferred schema."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """New text files under ``path`` as a stream of ``value`` lines; each file is read once."""
    return spark.readStream.text(path)


def read_json_stream(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """New JSON-lines files under ``path`` as a stream of records with a declared schema.

    A malformed line gives a row of NULLs; a blank line gives no row.
    """
    return spark.readStream.schema(schema).json(path)


def read_json(spark: SparkSession, path: str) -> DataFrame:
    """A static JSON-lines table with its schema inferred from the data."""
    return spark.read.json(path)


def reusable_schema(df: DataFrame) -> T.StructType:
    """The schema of an inferred JSON table, fit for parsing other JSON with it.

    Drops ``_corrupt_record``, which inference adds when a line is malformed.
    """
    return T.StructType([f for f in df.schema.fields if f.name != "_corrupt_record"])
