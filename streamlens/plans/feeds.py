"""Which fields and types the JSON messages of each feed carry."""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from streamlens.sources.tables import read_table

_HELD = 100_000  # counted fields in memory


class _Members(list):
    """The members of a JSON object as pairs, repeated ones included."""


_TYPES = {
    str: "string", int: "integer", float: "number", bool: "boolean", type(None): "null", _Members: "object",
    list: "array",
}


def _not_json(constant: str) -> None:
    raise ValueError(constant)


# Only the kind of a number matters, so none is too long or too large.
_DECODER = json.JSONDecoder(
    object_pairs_hook=_Members, parse_int=lambda text: 0, parse_float=lambda text: 0.0, parse_constant=_not_json
)


def message_fields(message: bytes | None) -> set[tuple[str, str]] | None:
    """Name and type of each member of a message, None if it isn't UTF-8 text of exactly one JSON object."""
    try:
        found = _DECODER.decode(message.decode("utf-8")) if message else None
    except (ValueError, RecursionError):
        return None
    if not isinstance(found, _Members):
        return None
    # Half of a surrogate pair can be escaped in JSON but not be stored as text.
    return {(name.encode("utf-8", "replace").decode(), _TYPES[type(value)]) for name, value in found}


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Messages per feed, field and type; those without field are all messages that count."""
    counts: Counter = Counter()

    def table() -> pd.DataFrame:
        rows = [(*key, n) for key, n in counts.items()]
        return pd.DataFrame(rows, columns=["feed", "field", "type", "messages"])

    for batch in batches:
        for feed, message in zip(batch["feed"], batch["value"], strict=True):
            fields = message_fields(message)
            if fields is not None:
                counts[feed, None, None] += 1
                counts.update((feed, *field) for field in fields)
        if len(counts) > _HELD:
            yield table()
            counts.clear()
    yield table()


def field_profile(messages: DataFrame) -> DataFrame:
    """How many messages of each ``feed`` hold each field with each type, of ``objects`` messages in all.

    ``value`` is the message as bytes. Those that aren't exactly one JSON object are left out; only
    the object's own members count.
    """
    counts = messages.select("feed", "value").mapInPandas(
        _counted, "feed string, field string, type string, messages bigint"
    )
    totals = counts.groupBy("feed", "field", "type").agg(F.sum("messages").alias("messages"))
    objects = totals.filter("field IS NULL").select(F.col("feed").alias("of"), F.col("messages").alias("objects"))
    fields = totals.filter("field IS NOT NULL")
    return fields.join(objects, F.col("feed").eqNullSafe(F.col("of"))).drop("of")


def feed_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """The fields and types of purchase lines, band lines and every topic."""
    messages = read_table(spark, data_dir, "topic_records").select(F.col("topic").alias("feed"), "value")
    for name in ("purchase_lines", "band_lines"):
        lines = read_table(spark, data_dir, name)
        messages = messages.unionByName(lines.select(F.lit(name).alias("feed"), F.col("value").cast("binary")))
    return field_profile(messages)
