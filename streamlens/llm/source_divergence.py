"""How far the vocabulary of each source lies from that of others of its language.

Every group of texts (a language and a source) gives each term of the language a share. Two groups differ
by the sum of the differences of these shares. Most terms have the same few counts, so the terms are not
compared one by one: a group has a bitmap of terms for each count, including none. For two groups, AND
and a count of the bits tell how many terms have any two counts, and with them how often each difference
of shares occurs.

Terms are dealt into blocks of about 500, groups into parts, so no task has all of a language.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from itertools import combinations, product

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from streamlens.llm.storing import stored

_BITS = 512  # terms of a block, on average
_GROUPS = 64  # groups of a part, on average
_HELD = 700_000  # counted terms in memory
_SLICE = 1 << 20  # bytes of a text that are cut into terms at once

#: Bytes to terms: letters in lower case, other characters beyond ASCII as they are, all else a space.
_TERM_BYTES = bytes(b if b >= 128 or chr(b).isalpha() else 32 for b in range(256)).lower()


def _terms(text: str) -> Iterator[list[bytes]]:
    """The terms of a text, slice by slice."""
    plain, at = text.encode("utf-8", "replace").translate(_TERM_BYTES), 0
    while at < len(plain):
        end = plain.find(b" ", at + _SLICE)
        end = len(plain) if end < 0 else end
        yield plain[at:end].split(b" ")
        at = end


def _counted(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Occurrences of terms and texts that hold them, per group; the empty term stands for the group."""
    uses, texts = defaultdict(Counter), defaultdict(Counter)

    def table() -> Iterator[pd.DataFrame]:
        for (lang, source), own in texts.items():
            terms = [t.decode("utf-8", "replace") for t in own]
            n = [uses[lang, source][t] for t in own]
            yield pd.DataFrame({"lang": lang, "source": source, "term": terms, "n": n, "texts": list(own.values())})
        uses.clear()
        texts.clear()

    for batch in batches:
        for lang, source, text in zip(batch["lang"], batch["source"], batch["text"], strict=True):
            own = {b""}
            for terms in _terms(text):
                uses[lang, source].update(terms)
                own.update(terms)
            texts[lang, source].update(own)
            if len(own) > _HELD or sum(map(len, texts.values())) > _HELD:
                yield from table()
    yield from table()


def _share(n: Column | str, total: str, terms: str) -> Column:
    """The share of a term in billionths, all exact: 1 + 10^9 (n + 5) / (total + 5 terms), cut to a whole."""
    n = F.col(n) if isinstance(n, str) else n
    up = (n + 5).cast("decimal(20,0)") * F.lit(1_000_000_000)
    down = (F.col(total) + F.col(terms) * 5).cast("decimal(20,0)")
    return F.call_function("div", up, down) + 1


def block_differences(rows: pd.DataFrame) -> pd.DataFrame:
    """For each pair of groups, the sum of the differences of their shares over the terms of a block.

    Each row is a word of 64 bits of a bitmap: of the terms that a group uses equally often, with their
    share. Rows marked ``nil`` have all terms of the block and the share of absent ones instead.
    """
    parts: dict[int, list] = {}
    for (part, _), own in rows.groupby(["part", "source"]):
        shares, level = np.unique(own["share"].to_numpy(), return_inverse=True)
        bits, word, nil = own["bits"].to_numpy().view(np.uint64), own["word"].to_numpy(), own["nil"].to_numpy()
        bitmaps = np.zeros((len(shares), rows["word"].max() + 1), np.uint64)
        np.bitwise_or.at(bitmaps, (level[~nil], word[~nil]), bits[~nil])
        used = np.bitwise_or.reduce(bitmaps)
        np.bitwise_or.at(bitmaps, (level[nil], word[nil]), bits[nil] & ~used[word[nil]])
        parts.setdefault(part, []).append((own["source"].iloc[0], shares, bitmaps))
    within = rows["i"].iloc[0] == rows["j"].iloc[0]
    pairs = combinations(*parts.values(), 2) if within else product(*parts.values()) if len(parts) == 2 else ()
    found = []
    for (a, shares_a, bits_a), (b, shares_b, bits_b) in pairs:
        cells = np.bitwise_count(bits_a[:, None] & bits_b).sum(axis=2, dtype=np.int64)
        found.append((a, b, int((cells * np.abs(shares_a[:, None] - shares_b)).sum())))
    return pd.DataFrame(found, columns=["a", "b", "value"]).assign(lang=rows["lang"].iloc[0])


def source_divergence(
    rows: DataFrame, text_col: str = "text", lang_col: str = "lang", source_col: str = "source",
    least_texts: int = 30, most_terms: int = 50,
) -> DataFrame:
    """How each group of texts (language and source) differs from the others and from its language.

    Terms are runs of letters, ASCII ones in lower case, and of characters beyond ASCII. A language keeps
    the terms that at least ``least_texts`` of its texts hold. Missing texts, languages and sources count as
    empty strings, and groups without any term take part like others.

    Returns ``lang``, ``source``, ``part``, ``item``, ``value`` and ``rank``. Part ``pair`` has each other
    source of the language and the difference from it, over all kept terms. Part ``term`` has the
    ``most_terms`` terms that the group uses most beyond their share in the language, and the excess.
    Values are billionths; equal ones are ranked by item.
    """
    picked = {"text": text_col, "lang": lang_col, "source": source_col}
    plain = rows.select(*(F.coalesce(F.col(c).cast("string"), F.lit("")).alias(name) for name, c in picked.items()))
    counted = plain.mapInPandas(_counted, "lang string, source string, term string, n long, texts long")
    of_lang = Window.partitionBy("lang", "term")
    counts = (
        counted.repartition("lang", "term")
        .groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("texts").alias("texts"))
        .withColumns(
            {
                "lang_n": F.sum("n").over(of_lang),
                "lang_texts": F.sum("texts").over(of_lang),
                "first": F.col("source") == F.min("source").over(of_lang),
            }
        )
        .filter((F.col("term") == "") | (F.col("lang_texts") >= least_texts))
    )
    counts = stored(counts.drop("texts", "lang_texts"), "terms")
    real = F.col("term") != ""
    groups = counts.groupBy("lang", "source").agg(
        F.coalesce(F.sum(F.when(real, F.col("n"))), F.lit(0)).alias("total"), F.count_if(real & F.col("first")).alias("new")
    )
    langs = groups.groupBy("lang").agg(
        F.sum("total").alias("lang_total"), F.sum("new").alias("terms"), F.count("*").alias("groups")
    )
    groups = stored(groups.drop("new").join(langs, "lang"), "groups")
    kept = counts.filter(real).join(groups, ["lang", "source"])

    blocks = F.ceil(F.col("terms") / _BITS).cast("int")
    place = Window.partitionBy("lang", "block").orderBy("term")
    placed = (
        kept.withColumn("block", F.pmod(F.xxhash64("term"), blocks).cast("int"))
        .withColumn("place", F.dense_rank().over(place) - 1)
        .withColumns({"word": F.floor(F.col("place") / 64).cast("int"), "bit": F.expr("shiftleft(1L, place % 64)")})
    )
    own = ["lang", "source", "groups", "block"]
    bitmaps = (
        placed.groupBy(*own, "n", "total", "terms", "word").agg(F.bit_or("bit").alias("bits"))
        .select(*own, "word", "bits", _share("n", "total", "terms").alias("share"), F.lit(False).alias("nil"))
    )
    whole = placed.groupBy("lang", "block", "word").agg(F.bit_or("bit").alias("bits"))
    absent = groups.join(whole, "lang").select(
        *own, "word", "bits", _share(F.lit(0), "total", "terms").alias("share"), F.lit(True).alias("nil")
    )
    parts = F.ceil(F.col("groups") / _GROUPS).cast("int")
    dealt = (
        bitmaps.unionByName(absent)
        .withColumn("part", F.pmod(F.xxhash64("source"), parts).cast("int"))
        .withColumn("other", F.explode(F.sequence(F.lit(0), parts - 1)))
        .withColumns({"i": F.least("part", "other"), "j": F.greatest("part", "other")})
        .drop("groups", "other")
    )
    apart = dealt.groupBy("lang", "block", "i", "j").applyInPandas(
        block_differences, "a string, b string, value long, lang string"
    )
    apart = apart.groupBy("lang", "a", "b").agg(F.sum("value").alias("value"))
    apart = apart.select("lang", F.col("a").alias("source"), F.col("b").alias("item"), "value").union(
        apart.select("lang", "b", "a", "value")
    )
    names = groups.select("lang", "source")
    pairs = names.join(names.withColumnRenamed("source", "item"), "lang").filter("source != item")
    pairs = pairs.join(apart, ["lang", "source", "item"], "left").fillna(0, "value")

    share, usual = _share("n", "total", "terms"), _share("lang_n", "lang_total", "terms")
    terms = kept.select("lang", "source", F.col("term").alias("item"), (share - usual).alias("value")).filter("value > 0")
    best = [F.desc("value"), F.asc("item")]
    some = Window.partitionBy("lang", "source", F.pmod(F.xxhash64("item"), F.lit(32))).orderBy(*best)
    terms = terms.withColumn("rank", F.row_number().over(some)).filter(F.col("rank") <= most_terms).drop("rank")

    def ranked(found: DataFrame, part: str) -> DataFrame:
        rank = F.row_number().over(Window.partitionBy("lang", "source").orderBy(*best)).alias("rank")
        return found.select("lang", "source", F.lit(part).alias("part"), "item", "value", rank)

    return ranked(pairs, "pair").union(ranked(terms, "term").filter(F.col("rank") <= most_terms))
