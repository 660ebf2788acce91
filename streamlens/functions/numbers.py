"""Lenient text-to-integer conversion."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Leading or trailing ASCII white space: space, tab, carriage return, line feed.
_EDGE_SPACE = r"^[ \t\r\n]+|[ \t\r\n]+\z"
# Optional sign, then ASCII digits with an optional fraction: 7, +4, -1.9, 5., .5
_DECIMAL_TEXT = r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)\z"


def lenient_int(col: Column | str) -> Column:
    """Read text as a 32-bit integer the way a lenient (non-ANSI) cast does.

    Surrounding ASCII white space is stripped, a fraction is dropped toward
    zero, and anything else (empty text, exponents, hex, a lone sign or point,
    non-ASCII digits, values outside the int range) gives NULL instead of an
    error, so one bad line never fails a running aggregate.
    """
    c = F.col(col) if isinstance(col, str) else col
    text = F.regexp_replace(c, _EDGE_SPACE, "")
    sign = F.regexp_extract(text, r"^([+-]?)", 1)
    whole = F.regexp_extract(text, r"^[+-]?([0-9]*)", 1)
    whole = F.when(whole == "", F.lit("0")).otherwise(whole)
    number = F.concat(sign, whole).try_cast("int")
    return F.when(text.rlike(_DECIMAL_TEXT), number)
