"""Reasons for setting aside input that does not parse."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from streamlens.functions.json import is_json_object
from streamlens.functions.text import utf8_text, valid_utf8


def timed_line_reason(created: Column, color: Column) -> Column:
    """'bad_time' when the time is unreadable, else 'no_label' when the label is missing."""
    return F.when(created.isNull(), F.lit("bad_time")).when(
        color.isNull(), F.lit("no_label")
    )


def json_line_reason(text: Column, record: Column, fields: list[str]) -> Column:
    """'malformed' when the line is not one JSON object, 'incomplete' when a field is NULL."""
    any_null = F.lit(False)
    for f in fields:
        any_null = any_null | record.getField(f).isNull()
    return F.when(~is_json_object(text), F.lit("malformed")).when(
        any_null, F.lit("incomplete")
    )


def message_reason(value: Column, name: Column) -> Column:
    """Why a message does not decode to a named record, or NULL when it does.

    'no_value' for a NULL payload, 'not_text' for invalid UTF-8, 'not_json'
    when it is not one JSON object, 'no_name' without a non-NULL name.
    """
    text = utf8_text(value)
    return (
        F.when(value.isNull(), F.lit("no_value"))
        .when(~valid_utf8(value), F.lit("not_text"))
        .when(~is_json_object(text), F.lit("not_json"))
        .when(name.isNull(), F.lit("no_name"))
    )
