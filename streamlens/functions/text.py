"""Byte payloads read as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utf8_text(col: Column | str) -> Column:
    """Binary payload as a string (UTF-8 decode; NULL stays NULL)."""
    c = F.col(col) if isinstance(col, str) else col
    return c.cast("string")


def valid_utf8(col: Column | str) -> Column:
    """True when a binary payload is well-formed UTF-8, NULL for a NULL payload."""
    return F.is_valid_utf8(utf8_text(col))
