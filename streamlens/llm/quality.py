"""Quality rules: how far a text compresses, beside counts of words, symbols and repetition.

Repetitive text compresses too well and random text hardly at all. The ratio of compressed to
original bytes also depends on length, so each band of lengths has limits of its own, for whole
texts and for chunks of fixed size: a chunk finds a repetitive or random stretch that the rest of a
long document hides.
"""

from __future__ import annotations

import re

import numpy as np
import zstandard
from pyspark.sql import DataFrame

from streamlens.llm.text_columns import text_columns

#: Bytes of text from which a band holds, then the least and most compressed bytes per byte. The most lies
#: between ordinary prose and base64, which never goes below 0.75.
BANDS = [
    (200, 0.10, 0.90), (300, 0.10, 0.82), (500, 0.10, 0.76), (1000, 0.08, 0.68), (5000, 0.05, 0.62), (50_000, 0.03, 0.60),
]
CHUNK = 4096
#: The same for chunks, and the share of a text's chunks that may lie outside.
CHUNK_LIMITS, CHUNK_SHARE = (0.06, 0.60), 0.05
WINDOW = 5
_SYMBOLS = re.compile(r"[#*$%&|<>]")
_FACTORS = np.random.default_rng(5).integers(1, 2**63, WINDOW, dtype=np.uint64) | np.uint64(1)


def repeated_words(words: list[bytes]) -> int:
    """How many of the words lie in a window of five words that occurs twice or more."""
    if len(words) <= WINDOW:
        return 0
    seen: dict[bytes, int] = {}
    ids = np.array([seen.setdefault(w, len(seen)) for w in words], dtype=np.uint64)
    n = len(words) - WINDOW + 1
    windows = sum((ids[k : k + n] * _FACTORS[k] for k in range(WINDOW)), np.zeros(n, np.uint64))
    _, which, counts = np.unique(windows, return_inverse=True, return_counts=True)
    edges = np.zeros(len(words) + 1, np.int64)
    again = np.flatnonzero(counts[which] > 1)
    np.add.at(edges, again, 1)
    np.add.at(edges, again + WINDOW, -1)
    return int(np.count_nonzero(np.cumsum(edges[:-1])))


def _measure():
    squeeze = zstandard.ZstdCompressor(level=3, write_content_size=False, write_checksum=False)

    def ratio(data: bytes) -> float:
        return len(squeeze.compress(data)) / len(data)

    def rules(text: str | None) -> tuple:
        text = text or ""
        data = text.encode("utf-8", "replace")
        words = data.split()  # bytes are split at ASCII white space alone
        word_chars = len(text) - sum(map(text.count, " \t\n\v\f\r"))
        lines = [x for x in data.split(b"\n") if x.split(None, 1)]
        repeats = repeated_words(words)
        base_failed = len(words) < 10 or 100 * repeats > 20 * len(words)

        whole = ratio(data) if data else 1.0
        starts = list(range(0, len(data) - CHUNK + 1, CHUNK))
        if starts and len(data) % CHUNK:
            starts.append(len(data) - CHUNK)  # the end, in a chunk of full length
        chunks = [ratio(data[k : k + CHUNK]) for k in starts]
        outside = sum(not CHUNK_LIMITS[0] <= r <= CHUNK_LIMITS[1] for r in chunks)
        verdict = "ok"
        for least_bytes, low, high in BANDS:
            if len(data) >= least_bytes:
                verdict = "repetitive" if whole < low else "incompressible" if whole > high else "ok"
        if verdict == "ok" and outside > CHUNK_SHARE * max(len(chunks), 1):
            verdict = "uneven"
        return (
            len(words), word_chars, len(_SYMBOLS.findall(text)), len(lines) - len(set(lines)), repeats,
            base_failed, not base_failed and verdict == "ok", verdict, whole, outside,
        )

    return rules


def quality_rules(rows: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Counts and the verdict of the compression bands for each text.

    Words are runs of anything but ASCII white space. ``base_failed`` is true for fewer than ten
    words or if over a fifth of them lie in repeated five-word windows; ``kept`` is false then, and
    otherwise says whether ``compression`` is ``ok`` (not ``repetitive``, ``incompressible`` or
    ``uneven``). Texts below 200 bytes are too short for a limit. A missing text counts as empty and
    isn't kept. Each row is judged by itself, so repeated rows get equal results.
    """
    schema = (
        "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
        "base_failed boolean, kept boolean, compression string, ratio double, chunks_outside long"
    )
    return text_columns(rows, id_col, text_col, schema, _measure)
