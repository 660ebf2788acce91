"""Record shaping: conform to a schema, encode messages, decode topic records."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from streamlens.functions.json import json_record, record_to_json
from streamlens.functions.text import utf8_text


def conform(df: DataFrame, schema: T.StructType, keep: Sequence[str] = ()) -> DataFrame:
    """View rows under ``schema``: its fields in order, each cast to its type.

    Missing fields become NULL columns; ``keep`` columns are carried first.
    """
    present = set(df.columns)
    cols = [F.col(c) for c in keep]
    for f in schema.fields:
        c = F.col(f.name) if f.name in present else F.lit(None)
        cols.append(c.cast(f.dataType).alias(f.name))
    return df.select(*cols)


def parse_json_lines(
    df: DataFrame,
    schema: T.StructType,
    fields: Sequence[str] | None = None,
    col: str = "value",
    keep: Sequence[str] = (),
) -> DataFrame:
    """Parse JSON text lines and flatten all (or the chosen) fields of ``schema``.

    A malformed line gives a row of NULLs; ``keep`` columns are carried first.
    """
    names = list(fields) if fields is not None else [f.name for f in schema.fields]
    parsed = df.select(*keep, json_record(col, schema).alias("_r"))
    return parsed.select(*keep, *[F.col(f"_r.{n}").alias(n) for n in names])


def encode_records(df: DataFrame, key: Column | None, value: Column) -> DataFrame:
    """Messages as string ``key`` and ``value``; a None key gives NULL keys."""
    k = key if key is not None else F.lit(None)
    return df.select(k.cast("string").alias("key"), value.cast("string").alias("value"))


def encode_json_records(df: DataFrame, key: str, fields: Sequence[str]) -> DataFrame:
    """Messages keyed by ``key`` whose value is a compact JSON object of ``fields``."""
    return encode_records(df, F.col(key), record_to_json(fields))


def upper_lines(df: DataFrame, col: str = "value") -> DataFrame:
    """Lines upper-cased by the Unicode default case mapping, as keyless messages."""
    return encode_records(df, None, F.upper(F.col(col)))


def decode_values(records: DataFrame) -> DataFrame:
    """Topic records as ``topic`` and the value read as text, ``newValue``."""
    return records.select("topic", utf8_text("value").alias("newValue"))


def key_value_pairs(records: DataFrame) -> DataFrame:
    """Topic records as text ``key`` and ``value`` pairs."""
    return records.select(utf8_text("key").alias("key"), utf8_text("value").alias("value"))
