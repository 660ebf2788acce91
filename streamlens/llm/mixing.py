"""Mixing sources to target weights.

Every document gets a random but repeatable key from its id. Within a source, documents are taken
in the order of their keys until the source's budget of words is spent; a budget above the source's
size starts over from the beginning. The running word count before a document is the sum of all
earlier key ranges plus the running count in its own range, so no source is ordered in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storing import stored

_RANGE_BITS = 10  # each source is cut into 1,024 equal ranges of the key


def _targets(ranges: DataFrame, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """Words to take per source: by weight, none above ``most`` times its size.

    What a full source cannot take goes to the others by weight, so every source below its limit
    gets the same number of words per unit of weight. With sources ordered by the level at which
    they are full, that level is the largest one found by assuming that all earlier ones are full.
    Works on one row per source.
    """
    sources = ranges.groupBy("source").agg(F.sum("words").alias("source_size"))
    by_name = Window.orderBy(F.col("source.name").asc_nulls_last())
    turn = F.pmod(F.row_number().over(by_name) - 1, F.lit(len(weights))) + 1
    everything = Window.partitionBy()
    by_level = Window.orderBy(F.col("limit") / F.col("weight"), F.col("source.name"))
    return (
        sources.withColumn("weight", F.element_at(F.array(*map(F.lit, map(float, weights))), turn))
        .withColumn("limit", most * F.col("source_size"))
        .withColumn("wanted", share * F.sum("source_size").over(everything))
        .withColumn(
            "level",
            (F.col("wanted") - F.sum("limit").over(by_level) + F.col("limit"))
            / F.sum("weight").over(by_level.rowsBetween(Window.currentRow, Window.unboundedFollowing)),
        )
        .withColumn("level", F.max("level").over(everything))
        .select(
            "source", "source_size", F.least("limit", F.col("level") * F.col("weight")).alias("target")
        )
    )


def _sized(rows: DataFrame, kept: list[str], source_col: str, text_col: str) -> DataFrame:
    """The columns ``kept`` as ``row``, beside the source and the number of words."""
    words = F.regexp_count(F.coalesce(F.col(text_col), F.lit("")), F.lit(r"[^\x20\x09-\x0D]+"))
    return rows.select(
        F.struct(*(F.col(f"`{c}`") for c in kept)).alias("row"),
        F.struct(F.col(source_col).alias("name")).alias("source"),  # a missing name is a source too
        words.cast("long").alias("size"),
    )


def _taken(rows: DataFrame, id_col: str, weights: Sequence[float], share: float, most: float) -> DataFrame:
    """The rows of :func:`_sized` with source_size, target, taken and copies."""
    row_id = F.col("row")[id_col]
    rows = rows.withColumn("key", F.shiftrightunsigned(F.xxhash64(row_id, F.lit("mix")), 1))
    rows = rows.withColumn("range", F.shiftright("key", 63 - _RANGE_BITS))
    ranges = stored(rows.groupBy("source", "range").agg(F.sum("size").alias("words")), "mix-ranges")
    earlier = Window.partitionBy("source").orderBy("range")
    plan = ranges.join(_targets(ranges, weights, share, most), "source").select(
        "source", "range", "source_size", "target",
        (F.sum("words").over(earlier) - F.col("words")).alias("words_before"),
    )
    in_range = (
        Window.partitionBy("source", "range").orderBy("key", row_id, "size")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rounds = F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    rest = F.floor(F.col("target") - F.col("rounds") * F.col("source_size"))
    part = F.greatest(F.lit(0), F.least("size", rest - F.col("before")))
    return (
        rows.withColumn("before", F.sum("size").over(in_range) - F.col("size"))
        .join(plan, ["source", "range"])
        .withColumn("before", F.col("before") + F.col("words_before"))
        .withColumn("rounds", rounds)
        .withColumn("part", part)
        .withColumn("taken", F.col("rounds") * F.col("size") + F.col("part"))
        .withColumn("copies", F.col("rounds") + (F.col("part") > 0).cast("int"))
    )


def source_mix(
    rows: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """How many words the mix takes from each document.

    The size of a document is its number of words. Sources in code point order, a missing name
    last, get ``weights`` in turn and share ``share`` times all words; none gives more than
    ``most`` times its size, and the others share the excess. The last document of a source counts
    only with the words that its budget still has. The order depends on ids alone, so runs agree;
    rows that repeat an id stand next to each other. Documents without words give none.

    Returns one row per input row: the id, ``size``, ``source_size``, ``target`` (of the source)
    and ``taken``, repeats counted.
    """
    sized = _sized(rows, [id_col], source_col, text_col)
    return _taken(sized, id_col, weights, share, most).select(
        F.col("row")[id_col].alias(id_col), "size", "source_size", "target", "taken"
    )


def mix_documents(
    rows: DataFrame, id_col: str = "doc_id", source_col: str = "source", text_col: str = "text",
    weights: Sequence[float] = (5, 2, 1), share: float = 1.5, most: float = 2.0,
) -> DataFrame:
    """The documents of :func:`source_mix` with all their columns, once for each time taken.

    The last document of a source, of which the budget pays only a part, comes whole.
    """
    taken = _taken(_sized(rows, rows.columns, source_col, text_col), id_col, weights, share, most)
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")
