"""Language identification by prediction by partial matching.

For each language, counts say which byte follows which last three, two, one or no bytes. A byte's
probability comes from the longest context that was followed by it in training; each longer context
that was not costs its escape probability (method C, without exclusions). The counts are frozen, so
the code length of a text is a sum of table values, and the language with the shortest code wins.

Texts are read in lower case, with a space for every ASCII character that isn't a letter.
"""

from __future__ import annotations

import string
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.text_columns import text_columns

UNKNOWN = "und"
_ORDER = 3
_TO_SPACE = bytes(b if b >= 128 or chr(b) in string.ascii_letters else 32 for b in range(256))
_BLOCK = 1 << 20


def _codes(text: str) -> Iterator[np.ndarray]:
    """Every byte of a text with the three before it, as 32-bit numbers, in blocks."""
    data = b" " * _ORDER + text.lower().encode("utf-8", "replace").translate(_TO_SPACE)
    for at in range(_ORDER, len(data), _BLOCK):
        block = np.frombuffer(data, np.uint8)[at - _ORDER : at + _BLOCK].astype(np.uint32)
        yield block[:-3] << 24 | block[1:-2] << 16 | block[2:-1] << 8 | block[3:]


class PartialMatching:
    """Code lengths of texts under frozen counts of several languages."""

    def __init__(self, counts: pd.DataFrame):
        """``counts`` has a row (lang, code, n) for each byte with its context."""
        self.languages = sorted(counts["lang"].unique())
        columns = counts["lang"].map({x: k for k, x in enumerate(self.languages)}).to_numpy()
        codes, n = counts["code"].to_numpy(np.uint32), counts["n"].to_numpy(np.float64)
        # For each length of context: the known codes with their bits, and the contexts with the
        # bits of an escape. A row for what isn't known stands at the end.
        self._levels = []
        shorter = None
        for order in range(_ORDER + 1):
            kept = codes & np.uint32(2 ** (8 * order + 8) - 1)
            known, at = np.unique(kept, return_inverse=True)
            seen = np.zeros((len(known), len(self.languages)))
            np.add.at(seen, (at, columns), n)
            contexts, parent = np.unique(known >> np.uint32(8), return_inverse=True)
            total, kinds = (np.zeros((len(contexts), len(self.languages))) for _ in range(2))
            np.add.at(total, parent, seen)
            np.add.at(kinds, parent, seen > 0)
            escape = np.where(total > 0, -np.log2(np.maximum(kinds, 1) / np.maximum(total + kinds, 1)), 0)
            if shorter is None:
                below = np.full_like(seen, 8.0)  # any byte may follow an escape from no context
            else:
                below = shorter[1][np.searchsorted(shorter[0], known & np.uint32(2 ** (8 * order) - 1))]
            own = -np.log2(np.maximum(seen, 1) / np.maximum((total + kinds)[parent], 1))
            bits = np.where(seen > 0, own, escape[parent] + below)
            shorter = known, bits
            none = np.zeros((1, len(self.languages)))
            self._levels.append(
                (known, bits.astype(np.float32), contexts, np.vstack([escape, none]).astype(np.float32))
            )

    def bits(self, text: str) -> tuple[np.ndarray, int]:
        """The code length of ``text`` in each language, and its bytes."""
        total, size = np.zeros(len(self.languages)), 0
        for codes in _codes(text):
            size += len(codes)
            for order in range(_ORDER, -1, -1):
                known, bits, contexts, escape = self._levels[order]
                codes = codes & np.uint32(2 ** (8 * order + 8) - 1)
                at = np.minimum(np.searchsorted(known, codes), len(known) - 1)
                hit = known[at] == codes
                total += bits[at[hit]].sum(axis=0, dtype=np.float64)
                codes = codes[~hit]
                if not len(codes):
                    break
                above = codes >> np.uint32(8)
                at = np.minimum(np.searchsorted(contexts, above), len(contexts) - 1)
                at[contexts[at] != above] = len(contexts)
                total += escape[at].sum(axis=0, dtype=np.float64)
            total += 8.0 * len(codes)
        return total, size


def fit_languages(
    rows: DataFrame, lang_col: str = "lang", text_col: str = "text", per_language: int = 1000
) -> PartialMatching | None:
    """Learn the counts from up to ``per_language`` different texts of each language.

    The texts are those with the smallest hashes, so runs agree. Rows without a language or text
    don't count. Returns None if there are none. Languages are taken to be few: the counts of all
    fit on the driver.
    """
    labelled = rows.select(
        F.col(lang_col).cast("string").alias("lang"), F.col(text_col).alias("text"), F.xxhash64(text_col).alias("hash")
    ).filter(F.col("lang").isNotNull() & (F.length("text") > 0))
    picked = labelled.select("lang", "hash").distinct()
    for part in (F.pmod("hash", F.lit(64)), F.lit(0)):  # in parts first, as one language may have most rows
        place = F.row_number().over(Window.partitionBy("lang", part).orderBy("hash"))
        picked = picked.withColumn("place", place).filter(F.col("place") <= per_language).drop("place")
    texts = (
        labelled.join(F.broadcast(picked.select("lang", "hash")), ["lang", "hash"])
        .groupBy("lang", "hash")
        .agg(F.min("text").alias("text"))
        .select("lang", "text")
    )

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, own in batch.groupby("lang")["text"]:
                codes, n = np.unique(np.concatenate([c for t in own for c in _codes(t)]), return_counts=True)
                yield pd.DataFrame({"lang": lang, "code": codes.astype(np.int64), "n": n})

    counts = texts.mapInPandas(count, "lang string, code long, n long").groupBy("lang", "code").agg(F.sum("n").alias("n"))
    found = counts.toPandas()
    return PartialMatching(found) if len(found) else None


def predict_languages(
    rows: DataFrame, model: PartialMatching | None, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The most likely language of each whole text, from the text alone.

    Returns the id, ``lang_pred``, ``score`` (the share of that language if all are equally likely
    beforehand, 0 to 1) and ``bits_per_byte`` of its code. A missing text or one without a letter is
    ``und`` with score 0, and so is every text if there is no model. Equal code lengths go to the
    first language in code point order. Repeated rows get equal results.
    """
    sent = rows.sparkSession.sparkContext.broadcast(model)

    def start():
        matching = sent.value

        def predicted(text: str | None) -> tuple:
            if matching is None or not text or not any(map(str.isalpha, text)):
                return UNKNOWN, 0.0, None
            bits, size = matching.bits(text)
            best = int(np.argmin(bits))
            share = 1 / np.exp2(np.maximum(bits[best] - bits, -1000)).sum()
            return matching.languages[best], float(share), float(bits[best] / size)

        return predicted

    return text_columns(rows, id_col, text_col, "lang_pred string, score double, bits_per_byte double", start)


def held_out(row_id: Column) -> Column:
    """True for the quarter of all ids that never takes part in learning."""
    return F.coalesce(F.crc32(row_id.cast("string")) % 4 == 2, F.lit(False))


def identify_languages(
    rows: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text", per_language: int = 1000
) -> DataFrame:
    """Learn from the labelled rows that aren't held out, then predict all rows.

    Adds ``held_out`` to what :func:`predict_languages` returns, so accuracy can be measured there.
    """
    model = fit_languages(rows.filter(~held_out(F.col(id_col))), lang_col, text_col, per_language)
    return predict_languages(rows, model, id_col, text_col).withColumn("held_out", held_out(F.col(id_col)))


def keep_languages(
    rows: DataFrame, id_col: str = "doc_id", lang_col: str = "lang", text_col: str = "text",
    per_language: int = 1000, most_bits: float = 7.0,
) -> DataFrame:
    """The rows whose text is in one of the learned languages, with all their columns.

    Texts without a letter go, and those whose code takes more than ``most_bits`` bits per byte: eight
    are as good as chance. Without any labelled row there is nothing to go by and only the former go.
    """
    model = fit_languages(rows.filter(~held_out(F.col(id_col))), lang_col, text_col, per_language)
    whole = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    found = predict_languages(whole.withColumn("text", F.col("row")[text_col]), model, "row", "text")
    has_letter = F.coalesce(F.col("row")[text_col].rlike(r"\p{L}"), F.lit(False))
    return found.filter(has_letter & (F.coalesce("bits_per_byte", F.lit(0.0)) <= most_bits)).select("row.*")
