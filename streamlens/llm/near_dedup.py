"""Near duplicates by order-aware MinHash.

A text is the sequence of its five-word windows, equal ones told apart by a running number. Each of
32 sketches takes the six windows of smallest hash and keeps them in text order, so texts agree
in a sketch if they share these windows in the same order. One changed word alters a large part of a
short text, so texts of up to 60 windows have 20 further sketches of three windows. Texts that agree in
any sketch are candidates; a banded alignment of their window sequences decides.

With c windows aligned of n and m, the similarity is c / (n + m - c): the Jaccard similarity of the
windows, as far as they stand in the same order. Texts at 0.8 miss each other in all sketches at most
about once in 8,000 pairs, closer ones far more rarely.
"""

from __future__ import annotations

from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from streamlens.llm.links import blocks, candidate_pairs, crowded_buckets, levelled, likely_in, link_groups, text_node
from streamlens.llm.storing import stored

WINDOW, SKETCHES, TAKEN = 5, 32, 6
SHORT, SHORT_SKETCHES, SHORT_TAKEN = 60, 20, 3  # for texts of up to SHORT windows
_AT_ONCE = 100_000  # hashes in memory while sketching
_BLOCK = 4_000_000  # characters on either side of a block of comparisons
_ODD = np.random.default_rng(1).integers(1, 2**63, SKETCHES + WINDOW + TAKEN + 2, dtype=np.uint64) | np.uint64(1)
_SKETCH, _WORD, _PLACE = _ODD[:SKETCHES], _ODD[SKETCHES : SKETCHES + WINDOW], _ODD[SKETCHES + WINDOW : -2]
_SHORT_SKETCH = np.random.default_rng(2).integers(1, 2**63, SHORT_SKETCHES, dtype=np.uint64) | np.uint64(1)


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(32)) * _ODD[-1]
    return x ^ x >> np.uint64(29)


def hashed_windows(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the five-word windows of a text, without and with the number of their occurrence."""
    n = max(len(words) - WINDOW + 1, 0)
    ids = np.fromiter((crc32(w.encode("utf-8", "replace")) for w in words), np.uint64, len(words))
    windows = _mixed(sum((ids[k : k + n] * _WORD[k] for k in range(WINDOW)), np.zeros(n, np.uint64)))
    order = np.argsort(windows, kind="stable")
    new = np.r_[True, np.diff(windows[order]) != 0][:n]
    number = np.empty(n, np.uint64)
    number[order] = np.arange(n) - np.maximum.accumulate(np.where(new, np.arange(n), 0))
    return windows, _mixed(windows + number * _ODD[-2])


def sketches(words: list[str]) -> np.ndarray:
    """One number for each sketch of a text; none for texts of too few windows to be near but not equal."""
    windows, labelled = hashed_windows(words)
    n = len(windows)
    found, step = [np.zeros(0, np.uint64)], max(_AT_ONCE // max(n, 1), 1)
    for all_factors, count, most in ((_SKETCH, TAKEN, n), (_SHORT_SKETCH, SHORT_TAKEN, SHORT)):
        if not count <= n <= most:
            continue
        for k in range(0, len(all_factors), step):
            factors = all_factors[k : k + step]
            taken = np.argpartition(labelled * factors[:, None], count - 1)[:, :count]
            taken.sort()
            found.append((windows[taken] * _PLACE[:count]).sum(axis=1) + factors)
    return np.concatenate(found).view(np.int64)


def aligned(a: list, b: list, width: int) -> int:
    """The longest common subsequence of two sequences within ``width`` places of the diagonal.

    The state of a whole row is one integer with a bit for each item of ``a``.
    """
    places: dict = {}
    for k, item in enumerate(a):
        places[item] = places.get(item, 0) | 1 << k
    full, band = (1 << len(a)) - 1, (1 << 2 * width + 1) - 1
    row = full
    for k, item in enumerate(b):
        match = places.get(item)
        if match:
            match &= band << k - width if k >= width else band >> width - k
            both = row & match
            row = (row + both | row - both) & full
    return len(a) - row.bit_count()


def distance(a: list[str], b: list[str], most: float) -> float:
    """One minus the similarity of two texts, exact up to ``most`` and 1 beyond."""
    a, b = (list(zip(*(x[k:] for k in range(WINDOW)), strict=False)) for x in (a, b))
    both = len(a) + len(b)
    width = int(most * both / (2 - most) + 1e-9)  # so many windows may stand alone
    if not both or abs(len(a) - len(b)) > width:
        return 1.0
    if both - 2 * sum(map(set(a).__contains__, b)) > width:
        return 1.0  # too few windows in common, whatever their order
    start = 0
    while start < min(len(a), len(b)) and a[start] == b[start]:
        start += 1
    end = 0
    while end < min(len(a), len(b)) - start and a[-1 - end] == b[-1 - end]:
        end += 1
    common = start + end + aligned(a[start : len(a) - end], b[start : len(b) - end], width)
    return 1 - common / (both - common) if both - 2 * common <= width else 1.0


def block_links(rows: pd.DataFrame, near: float) -> pd.DataFrame:
    """Links (node, root) that join the groups of a block, as few as needed.

    Each row that asks is compared with all of other groups. The windows that two texts have in common,
    in any order, limit their similarity; only texts that may be near are aligned.
    """
    texts, nodes = rows["plain"].tolist(), rows["node"].tolist()
    windows = [hashed_windows(t.split(" "))[1] for t in texts]
    sizes = np.array([len(w) for w in windows])
    starts = np.cumsum(sizes) - sizes
    ids = np.unique(np.concatenate(windows), return_inverse=True)[1]
    group, own = pd.factorize(rows["root"])[0], np.zeros(len(ids), np.int32)
    found = []
    for a in np.flatnonzero(rows["asks"]):
        mine = ids[starts[a] : starts[a] + sizes[a]]
        own[mine] = 1
        common = np.minimum(np.add.reduceat(own[ids], starts), sizes[a])
        own[mine] = 0
        maybe = 1 - common / (sizes[a] + sizes - common) <= near
        for b in np.flatnonzero(maybe & (group != group[a])):
            if group[a] != group[b] and distance(texts[a].split(" "), texts[b].split(" "), near) <= near:
                found.append((nodes[a], nodes[b]))
                group[group == group[b]] = group[a]
    return pd.DataFrame(found, columns=["node", "root"])


def _plain(text: Column) -> Column:
    return F.trim(levelled(F.coalesce(text, F.lit(""))))


def near_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The group of near copies that each row belongs to.

    Texts are compared in lower case, words being what ASCII white space separates. Groups join all
    texts that are linked, directly or through others. Texts of fewer than five words are near copies
    only if equal; a missing text counts as empty. Returns one row per input row: the id,
    ``class_id`` (smallest id of the group), ``class_size`` (rows) and ``kept``, true for the row with
    that id. Rows without an id are always kept, and rows that repeat an id are kept together.
    """
    near = 1 - similarity + 1e-9

    @F.pandas_udf("array<long>")
    def sketch(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: sketches(t.split(" ")))

    plain = rows.select(F.col(id_col).alias("id"), _plain(F.col(text_col)).alias("plain")).withColumn(
        "node", text_node(F.col("plain"))
    )
    signed = stored(plain.select("id", "node", sketch("plain").alias("sketches")), "sketches")
    texts = signed.groupBy("node").agg(F.first("sketches").alias("sketches"))
    entries = crowded_buckets(texts.select("node", F.explode("sketches").alias("bucket")))
    nodes = stored(entries.select("node").distinct(), "nodes")
    needed = likely_in(plain.select("node", "plain"), nodes, "node").join(nodes, "node")
    needed = stored(needed.groupBy("node").agg(F.min("plain").alias("plain")), "candidates")

    @F.pandas_udf("double")
    def apart(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.Series]:
        last, words = None, []
        for leaders, others in batches:
            found = []
            for leader, other in zip(leaders, others, strict=True):
                if leader != last:
                    last, words = leader, leader.split(" ")
                found.append(distance(words, other.split(" "), 2 * near))
            yield pd.Series(found, dtype="float64")

    # Spark would work out a deterministic function once more for the filter on its result.
    apart = apart.asNondeterministic()

    def compare(members: DataFrame, leaders: DataFrame) -> DataFrame:
        pairs = candidate_pairs(members, leaders)
        pairs = stored(pairs.select("bucket", F.col("node_a").alias("a"), F.col("node").alias("b")), "pairs")
        b, a = (needed.select(F.col("node").alias(x), F.col("plain").alias(f"text_{x}")) for x in "ba")
        tested = pairs.select("a", "b").distinct().join(b, "b").join(a, "a")
        tested = tested.select("a", "b", apart("text_a", "text_b").alias("distance"))
        return pairs.join(tested.filter(F.col("distance") <= 2 * near), ["a", "b"])

    def finish(left: DataFrame) -> DataFrame:
        sizes = needed.select("node", F.length("plain").alias("size"))
        dealt = blocks(left.join(sizes, "node"), _BLOCK).join(needed, "node")
        return dealt.groupBy("bucket", "i", "j").applyInPandas(
            lambda rows: block_links(rows, near), "node binary, root binary"
        )

    groups = link_groups(entries, compare, near, finish)
    named = signed.select("id", "node").join(groups, "node", "left").withColumn("root", F.coalesce("root", "node"))
    classes = named.groupBy("root").agg(F.min("id").alias("class_id"), F.count("*").alias("class_size"))
    return named.join(classes, "root").select(
        F.col("id").alias(id_col), "class_id", "class_size",
        (F.col("id").isNull() | (F.col("id") == F.col("class_id"))).alias("kept"),
    )


def drop_near_duplicates(
    rows: DataFrame, id_col: str = "doc_id", text_col: str = "text", similarity: float = 0.8
) -> DataFrame:
    """The rows that :func:`near_duplicates` keeps, with all their columns."""
    found = near_duplicates(rows, id_col, text_col, similarity)
    gone = found.filter("!kept").select(F.col(id_col).alias(f"{id_col} gone")).distinct()
    return rows.join(gone, F.col(id_col) == F.col(f"{id_col} gone"), "left_anti")
