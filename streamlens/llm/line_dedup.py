"""Lines that repeat across documents, up to a few typing errors.

If two lines differ by at most E edits and one is cut into E + 1 segments, at least one segment
occurs unchanged in the other, shifted by no more than the edits around it. Every line is indexed by
its segments and their place, together with its length, and looked up by the substrings that could match
a segment of a line up to E characters shorter. Long lines may differ by one edit more, so they have
segments of their own; the shorter line of a pair decides. Lines that meet are compared by edit
distance within a band. Only Spark expressions are used.
"""

from __future__ import annotations

from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.links import candidate_pairs, crowded_buckets, levelled, likely_in, link_groups, text_node
from streamlens.llm.storing import stored


def _keys(line: Column, length: Column, edits: int, long: bool) -> list[tuple[Column, Column]]:
    """Hashes of the segments of a line and of the substrings that can match a shorter line's.

    Each goes with the length of the line whose segments are looked for. Its last bit tells ``long`` lines' keys.
    """
    keys = []
    for shorter in range(edits + 1):
        indexed = length - shorter
        short = F.floor(indexed / (edits + 1)).cast("int")
        longer = F.pmod(indexed, F.lit(edits + 1))  # so many segments at the end have one more
        for k in range(edits + 1):
            size = short + (F.lit(k) > edits - longer).cast("int")
            start = short * k + F.greatest(F.lit(0), longer - (edits + 1 - k)) + 1
            first, last = max(-k, shorter - (edits - k)), min(k, shorter + (edits - k))
            for shift in range(first, last + 1):
                part = F.substring(line, start + shift, size)
                key = F.shiftleft(F.xxhash64(indexed, F.lit(k), part), 1).bitwiseOR(F.lit(int(long)))
                keys.append((indexed, key))
    return keys


def _all_keys(line: Column, length: Column, edits: int, least_chars: int, long_chars: int) -> Column:
    """The keys of a line of any length; those just around ``long_chars`` can match shorter and longer lines."""
    short, long = _keys(line, length, edits, False), _keys(line, length, edits + 1, True)
    both = [F.when(n < long_chars, key) for n, key in short] + [F.when(n >= long_chars, key) for n, key in long]
    return (
        F.when(length < least_chars, F.array().cast("array<long>"))
        .when(length < long_chars, F.array(*(key for _, key in short)))
        .when(length > long_chars + edits, F.array(*(key for _, key in long)))
        .otherwise(F.array_compact(F.array(*both)))
    )


def _plain(line: Column) -> Column:
    """A line in lower case, with single spaces and none around it."""
    # Most lines have single spaces only. To see that takes far less time than the pattern that levels the others.
    uneven = reduce(or_, (F.contains(line, F.lit(space)) for space in ("  ", "\t", "\x0b", "\x0c", "\r")))
    return F.trim(F.when(uneven, levelled(line, r"\x20\x09\x0B-\x0D")).otherwise(F.lower(line)))


def _lines(rows: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """Every line as it stands, with its hash."""
    lines = F.posexplode(F.split(F.col(text_col), "\n")).alias("line_no", "line")
    return rows.select(F.col(id_col).alias("id"), lines).withColumn("written", F.xxhash64("line"))


def _with_plain(lines: DataFrame) -> DataFrame:
    return lines.withColumn("plain", _plain(F.col("line"))).withColumn("node", text_node(F.col("plain")))


def repeated_lines(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", edits: int = 1, least_chars: int = 20,
    long_chars: int = 60,
) -> DataFrame:
    """The group of equal or nearly equal lines that each line belongs to.

    Lines are compared in lower case with single spaces. Those of ``least_chars`` characters or more
    are linked if at most ``edits`` apart, or one more if both have ``long_chars`` or more, and groups join
    all linked lines. Shorter ones are repeats only if equal, blank lines never. A missing text has no
    lines.

    Returns one row per line: the id, ``line_no`` from 0, ``first_id`` and ``first_line`` (where the
    group occurs first, by id and line), ``group_size`` and ``kept``, true there. Lines without an
    id come last; rows equal in id and line number are kept together.
    """
    whole = _lines(rows, id_col, text_col)
    measured = _with_plain(whole).withColumns({"length": F.length("plain"), "bytes": F.col("plain").cast("binary")})
    by_char, by_byte = (
        _all_keys(F.col(x), F.col("length"), edits, least_chars, long_chars) for x in ("plain", "bytes")
    )
    # Both give the same keys if each character is one byte, but bytes are cut without walking through the line.
    keys = F.when(F.octet_length("bytes") == F.col("length"), by_byte).otherwise(by_char)
    blank = (F.col("length") == 0).alias("blank")
    lines = stored(measured.select("id", "line_no", "written", "node", blank, keys.alias("keys")), "lines")
    entries = crowded_buckets(lines.select("node", F.explode("keys").alias("bucket")))
    nodes = stored(entries.select("node").distinct(), "nodes")
    # The candidates are found again by the hash of what is written, so that only they are levelled a second time.
    written = stored(likely_in(lines.select("node", "written"), nodes, "node").select("written").distinct(), "written")
    texts = _with_plain(likely_in(whole.select("line", "written"), written, "written")).join(nodes, "node")
    texts = stored(texts.groupBy("node").agg(F.min("plain").alias("plain")), "candidates")

    scale = max(edits, 1)

    def compare(members: DataFrame, leaders: DataFrame) -> DataFrame:
        # -1 beyond the band; scaled so that the limit is the same number for long lines
        long = F.col("bucket").bitwiseAND(F.lit(1)) == 1
        apart = F.when(long, F.levenshtein("plain", "plain_a", 2 * edits + 2) * scale).otherwise(
            F.levenshtein("plain", "plain_a", 2 * edits) * (edits + 1)
        )
        pairs = candidate_pairs(members, leaders, apart >= 0)
        return pairs.select("bucket", F.col("node_a").alias("a"), F.col("node").alias("b"), apart.alias("distance"))

    groups = link_groups(entries.join(texts, "node"), compare, scale * (edits + 1))
    place = F.struct(F.col("id").isNull().alias("no_id"), "id", "line_no")
    named = (
        lines.select("id", "line_no", "node", "blank")
        .join(groups, "node", "left")
        .withColumn("root", F.when(~F.col("blank"), F.coalesce("root", "node")))
        .withColumn("place", place)
    )
    repeated = (
        named.filter("!blank").groupBy("root").agg(F.min("place").alias("first"), F.count("*").alias("group_size"))
        .filter("group_size > 1")
    )
    first = F.coalesce("first", "place")
    return named.join(repeated, "root", "left").select(
        F.col("id").alias(id_col), "line_no", first["id"].alias("first_id"), first["line_no"].alias("first_line"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"), (F.col("place") == first).alias("kept"),
    )
