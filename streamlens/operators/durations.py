"""Simple duration strings ('2 seconds', '1 hour', '1 day') as microseconds."""

from __future__ import annotations

import re

_UNIT_MICROS = {
    "microsecond": 1,
    "millisecond": 1_000,
    "second": 1_000_000,
    "minute": 60_000_000,
    "hour": 3_600_000_000,
    "day": 86_400_000_000,
    "week": 7 * 86_400_000_000,
}


def duration_micros(text: str) -> int | None:
    """Microseconds of a fixed-length duration such as '1 day' or '2 seconds'.

    Returns None for anything else (months and years have no fixed length).
    """
    m = re.fullmatch(r"\s*(\d+)\s+([a-z]+?)s?\s*", text.lower())
    if not m or m.group(2) not in _UNIT_MICROS:
        return None
    return int(m.group(1)) * _UNIT_MICROS[m.group(2)]
