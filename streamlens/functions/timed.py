"""Pieces of 'epochMillis,label' text lines."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql import functions as F


def _col(col: Column | str) -> Column:
    return F.col(col) if isinstance(col, str) else col


def epoch_millis_time(col: Column | str, sep: str = ",") -> Column:
    """The first field of a delimited line as a UTC timestamp of epoch milliseconds.

    The field must be whole ASCII digits with an optional minus sign; anything
    else, or a value outside the timestamp range, is NULL.
    """
    first = F.substring_index(_col(col), sep, 1)
    micros = F.try_multiply(first.try_cast("long"), F.lit(1000))
    return F.when(first.rlike(r"^-?[0-9]+\z"), F.timestamp_micros(micros))


def field_after_first_comma(col: Column | str, sep: str = ",") -> Column:
    """The second field of a delimited line, exactly as written.

    An empty string when the line ends at the separator, NULL when the line has
    no separator; later fields are ignored.
    """
    c = _col(col)
    parts = F.split(c, F.lit(re.escape(sep)), -1)
    return F.when(F.instr(c, sep) > 0, F.get(parts, 1))
