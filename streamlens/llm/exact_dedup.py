"""Exact duplicates by sorting texts on their content.

Texts are equal when they agree after all ASCII white space is removed. Rows are range-partitioned
on their content with sampled splitters and sorted, which places equal texts next to each other;
each run of neighbours that are equal in full is one group. The splitters are the first characters
and the digest of a text, so that long texts never travel to the driver.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

_SPACE = r"[\x20\x09-\x0D]+"


def _content(text: Column) -> Column:
    return F.regexp_replace(F.coalesce(text, F.lit("")), _SPACE, "")


def _grouped(rows: DataFrame, id_col: str, text_col: str, piece_rows: int) -> DataFrame:
    """``rows`` (one column, ``row``) with the group of each: keep, copies, kept, digest.

    A text that a large share of all rows repeat is counted before the sort and dealt into
    pieces of about ``piece_rows`` rows, so no task gets all its copies. Only the 10,000 most
    frequent texts need that; any other has less than a ten-thousandth of the rows.
    """
    row_id, text = F.col("row")[id_col], F.col("row")[text_col]
    rows = rows.withColumns(
        {
            "digest": F.sha2(_content(text), 256),
            "start": F.substring(_content(text), 1, 32),
            "rank": F.struct(
                (-F.length(F.coalesce(text, F.lit("")))).alias("shorter"),
                row_id.isNull().alias("no_id"),
                row_id.alias("id"),
            ),
        }
    )
    frequent = (
        rows.groupBy("digest")
        .agg(F.count("*").alias("all_copies"), F.min("rank").alias("all_first"))
        .filter(F.col("all_copies") > piece_rows)
        .orderBy(F.desc("all_copies"), "digest")
        .limit(10_000)
    )
    dealt = rows.join(F.broadcast(frequent), "digest", "left").withColumn(
        "piece",
        F.pmod(F.xxhash64(row_id), F.coalesce(F.ceil(F.col("all_copies") / piece_rows), F.lit(1))),
    )
    equal = Window.partitionBy("start", "digest", "piece", "content").orderBy("rank")
    whole = equal.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    return (
        dealt.repartitionByRange("start", "digest", "piece")
        .withColumn("content", _content(text))
        .withColumns(
            {
                "place": F.row_number().over(equal),
                "first": F.coalesce("all_first", F.first("rank").over(whole)),
                "copies": F.coalesce("all_copies", F.count("*").over(whole)),
            }
        )
        .withColumn("kept", (F.col("place") == 1) & F.col("rank").eqNullSafe(F.col("first")))
    )


def exact_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece_rows: int = 1000
) -> DataFrame:
    """The group of equal texts that each row belongs to.

    Of equal texts the longest original stays (in code points), then the smallest id; rows
    without an id come last, and of rows equal in all this one stays. A missing text counts as
    empty. An empty table gives an empty result.

    Returns one row per input row: the id, ``keep_id`` (id of the row that stays),
    ``group_size``, ``kept`` and ``text_sha256`` (of the text without white space).
    """
    picked = rows.select(F.struct(id_col, text_col).alias("row"))
    return _grouped(picked, id_col, text_col, piece_rows).select(
        F.col("row")[id_col].alias(id_col),
        F.col("first.id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        "kept",
        F.col("digest").alias("text_sha256"),
    )


def drop_exact_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", piece_rows: int = 1000
) -> DataFrame:
    """The rows that :func:`exact_duplicates` keeps, with all their columns."""
    whole = rows.select(F.struct(*(F.col(f"`{c}`") for c in rows.columns)).alias("row"))
    return _grouped(whole, id_col, text_col, piece_rows).filter("kept").select("row.*")
