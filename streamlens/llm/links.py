"""From buckets of candidates to groups of linked texts, without comparing all pairs.

Similar texts share buckets, but a bucket may hold thousands of them, or texts that only look alike.
Each bucket is worked off in rounds. A few of its members lead and are compared with all that aren't in
their group yet. Members that meet the most others lead first: that is how the original of many altered
copies stands out, to which most of them are linked. Distances obey the triangle inequality: a member near its leader can have no link to
one that is farther from the leader by more than the limit, so it leaves once there is no such
other. A bucket is done when all that remain are in one group; the others go on with more leaders, until
every link that could join two groups has been tested.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storing import stored

_MOST_BITS = 26  # 64 million marks, at most about 70 MB when sent to a task


def levelled(text: Column, space: str = r"\x20\x09-\x0D") -> Column:
    """A text in lower case, with one space for each run of the characters ``space``."""
    # A single space is no match: most are single, and to replace them takes longer than all the rest.
    return F.regexp_replace(F.lower(text), rf"[{space}](?:[{space}]+|(?<!\x20))", " ")


def text_node(text: Column) -> Column:
    """The node of a text that isn't missing: its digest.

    It is declared as never missing. Otherwise a join on it would first look for missing ones, which
    does the work on the text twice.
    """
    return F.coalesce(F.unhex(F.md5(text)), F.lit(b""))


def likely_in(rows: DataFrame, wanted: DataFrame, key: str) -> DataFrame:
    """The rows whose ``key`` is in ``wanted``, and a few others.

    Before a join this spares moving most rows that have no partner. Every task gets a mark for each hash
    of a wanted key; there are 16 or more places for each key, up to a limit, beyond which more
    of the other rows stay.
    """
    places = 1 << min(max((16 * wanted.count()).bit_length(), 6), _MOST_BITS)

    def marked(table: DataFrame) -> DataFrame:
        place = F.xxhash64(key).bitwiseAND(F.lit(places - 1))
        return table.withColumn("place", place).withColumns(
            {"word": F.shiftright("place", 6), "place": F.col("place").bitwiseAND(F.lit(63)).cast("int")}
        )

    mark = F.call_function("shiftleft", F.lit(1).cast("long"), F.col("place"))
    marks = marked(wanted.select(key)).groupBy("word").agg(F.bit_or(mark).alias("marks"))
    return marked(rows).join(F.broadcast(marks), "word").filter(F.getbit("marks", "place") == 1).select(*rows.columns)


def crowded_buckets(entries: DataFrame) -> DataFrame:
    """The (bucket, node) entries whose bucket holds two nodes or more, written to the work folder."""
    short = entries.select("bucket", F.xxhash64("node").alias("node"))
    ends = short.groupBy("bucket").agg(F.min("node").alias("a"), F.max("node").alias("b"))
    crowded = stored(ends.filter("a != b").select("bucket"), "buckets")
    found = likely_in(entries, crowded, "bucket").join(crowded, "bucket")
    return stored(found.select("bucket", "node").distinct(), "crowded")


def candidate_pairs(members: DataFrame, leaders: DataFrame, *also: Column) -> DataFrame:
    """Each leader beside the later members of its bucket that aren't in its group."""
    later = F.col("rank_a") < F.struct("alone", "met", "node")
    where = reduce(and_, also, later & (F.col("root_a") != F.col("root")))
    return members.join(leaders, (F.col("bucket") == F.col("bucket_a")) & where)


def _met(entries: DataFrame) -> DataFrame:
    """``entries`` with ``met``: minus the number of entries in all buckets of the node."""
    sizes = entries.groupBy("bucket").agg(F.count("*").alias("size"))
    met = entries.select("bucket", "node").join(sizes, "bucket").groupBy("node").agg((-F.sum("size")).alias("met"))
    return stored(entries.join(met, "node"), "members")


def link_groups(
    entries: DataFrame, compare: Callable[[DataFrame, DataFrame], DataFrame], near: float,
    finish: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """The group (its smallest node) of each node linked to another: columns node and root.

    Nodes are linked if they share a bucket and lie within ``near``. ``compare`` gets members and
    leaders, pairs them by :func:`candidate_pairs` and returns (bucket, a, b, distance) for all pairs
    up to twice ``near`` apart. Other columns of ``entries`` go along, those of leaders with ``_a``.
    ``finish``, if given, takes what the first round leaves and returns the links (node, root) that
    join its groups, in place of further rounds.
    """
    left = _met(entries).withColumns({"alone": F.lit(True), "root": F.col("node")})
    leaders, groups = 1, entries.select("node", F.col("node").alias("root")).limit(0)
    while True:
        # Members with a group lead: the others then meet a few of them instead of the whole group.
        order = Window.partitionBy("bucket").orderBy("alone", "met", "node")
        first = left.withColumn("place", F.row_number().over(order)).filter(F.col("place") <= leaders)
        first = first.withColumn("rank", F.struct("alone", "met", "node")).drop("place", "alone", "met")
        found = stored(compare(left, first.toDF(*(f"{c}_a" for c in first.columns))), "found")
        found = found.withColumn("near", F.col("distance") <= near)
        new = found.filter("near").select(F.col("b").alias("node"), F.col("a").alias("root"))
        groups = linked_groups(groups.union(new))

        others = found.filter("!near").groupBy("bucket", "a").agg(F.min("distance").alias("other"))
        no_other = F.coalesce(F.col("other") > near + F.col("distance"), F.lit(True))
        seen = (
            found.join(others, ["bucket", "a"], "left")
            .groupBy("bucket", F.col("b").alias("node"))
            .agg(F.max("near").alias("linked"), F.max(F.col("near") & no_other).alias("done"))
        )
        rest = (
            left.drop("root")
            .join(first.select("bucket", "node"), ["bucket", "node"], "left_anti")
            .join(seen, ["bucket", "node"], "left")
            .filter("done IS NOT TRUE")
            .join(groups, "node", "left")
            .withColumn("root", F.coalesce("root", "node"))
            .withColumn("alone", F.col("alone") & ~F.coalesce("linked", F.lit(False)))
            .select(*left.columns)
        )
        ends = rest.groupBy("bucket").agg(F.min("root").alias("low"), F.max("root").alias("high"))
        left = stored(rest.join(ends.filter("low != high").select("bucket"), "bucket").select(*left.columns), "left")
        if left.isEmpty():
            return groups
        if finish:
            return linked_groups(groups.union(finish(left)))
        leaders *= 16


def blocks(members: DataFrame, most: int) -> DataFrame:
    """What is left of each bucket, in blocks that hold every pair of members of different groups.

    Members have a ``size``. A block (bucket, i, j) has up to about ``most`` of it on either side: those
    that ask, which are outside the leading group of the bucket, and those that they are to be
    compared with. The leading group is never compared with itself.
    """
    main = members.groupBy("bucket").agg(F.min_by("root", F.struct("alone", "met", "node")).alias("main"))
    members = members.join(main, "bucket").withColumn("asks", F.col("root") != F.col("main"))

    def parts(size: Column) -> Column:
        return F.greatest(F.ceil(size / most), F.lit(1)).cast("int")

    counts = members.groupBy("bucket").agg(
        parts(F.sum(F.when(F.col("asks"), F.col("size")))).alias("rows"), parts(F.sum("size")).alias("columns")
    )
    members = members.join(counts, "bucket")

    def dealt(own: str, own_parts: str, other: str, other_parts: str) -> dict[str, Column]:
        return {
            own: F.pmod(F.xxhash64("node"), F.col(own_parts)).cast("int"),
            other: F.explode(F.sequence(F.lit(0), F.col(other_parts) - 1)),
        }

    asking = members.filter("asks").withColumns(dealt("i", "rows", "j", "columns"))
    asked = members.withColumn("asks", F.lit(False)).withColumns(dealt("j", "columns", "i", "rows"))
    return asking.unionByName(asked).groupBy("bucket", "i", "j", "node", "root").agg(F.max("asks").alias("asks"))


def linked_groups(links: DataFrame) -> DataFrame:
    """The group (its smallest node) of each node that has a link, given as node and root.

    Every node is tied to the smallest neighbour of its own, then to the smallest of those that it is
    tied to, in turn, until nothing changes; long chains shrink by half or so each time.
    """
    up = links.filter("node != root").select(
        F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root")
    )
    up, before = stored(up.distinct(), "groups"), None
    while True:
        state = up.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first()
        if state == before:
            return up
        before = state
        both = up.union(up.select("root", "node"))
        least = both.groupBy("node").agg(F.min("root").alias("least"))
        larger = both.filter(F.col("root") > F.col("node")).join(least, "node")
        tied = larger.select(F.col("root").alias("node"), F.least("node", "least").alias("root"))
        least = tied.groupBy("node").agg(F.min("root").alias("least"))
        moved = tied.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        moved = moved.filter("node != root").union(least)
        up = stored(moved.distinct(), "groups")
