"""Guitars to suggest to players, by what players of the same guitars play."""

from __future__ import annotations

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from streamlens.llm.storing import stored
from streamlens.plans.bands import guitars, players


_SETS, _PAIRS, _SCORES = 20_000, 1_000_000, 2_000_000  # sets and pairs in a group, scores in memory at once


def best_of_block(sets: pd.DataFrame, pairs: pd.DataFrame, most: int) -> pd.DataFrame:
    """The ``most`` best guitars for each set in ``plays``, by (plays_too, guitar, both) of some guitars."""
    members = sets["plays"].explode().astype("int64").rename("plays_too").rename_axis("set").reset_index()
    own = members.rename(columns={"plays_too": "guitar"}).assign(both=-(1 << 60))  # never above 0
    sizes = members["plays_too"].map(pairs["plays_too"].value_counts()).fillna(0) + 1
    part = sizes.cumsum() // _SCORES
    part = part.groupby(members["set"]).transform("first")  # a set stays whole
    found = []
    for _, some in members.groupby(part):
        mine = own.loc[some.index]
        scores = pd.concat([some.merge(pairs, on="plays_too")[["set", "guitar", "both"]], mine])
        scores = scores.groupby(["set", "guitar"], as_index=False)["both"].sum()
        scores = scores[scores["both"] > 0].sort_values(["set", "both", "guitar"], ascending=[True, False, True])
        found.append(scores.groupby("set").head(most))
    best = pd.concat(found)
    return pd.DataFrame({
        "plays": sets["plays"].loc[best["set"]].to_numpy(), "guitar": best["guitar"].to_numpy(),
        "score": best["both"].to_numpy(),
    })


def suggest_guitars(player_rows: DataFrame, catalog: DataFrame, most: int = 3) -> DataFrame:
    """The ``most`` best guitars of the catalog for each player who plays at least one of it.

    A guitar scores, for each guitar that the player has, the number of players with both. Those that
    the player has, or that score 0, are left out; ties go to the smaller id. Players with the same
    guitars get the same suggestions, so these are worked out once per set of guitars. Nearly every guitar
    scores for nearly every set, so scores are summed and ranked where they arise: groups of sets meet
    blocks of guitars, and only the best of each block are moved.
    """
    known = catalog.select(F.col("id").alias("guitar"), "make", "model")
    played = player_rows.select(F.col("id").alias("player_id"), F.explode("guitars").alias("guitar"))
    owned = stored(
        played.join(known, "guitar", "left_semi")
        .groupBy("player_id").agg(F.array_sort(F.collect_set("guitar")).alias("plays")), "guitar-sets",
    )
    sets = owned.groupBy("plays").agg(F.count("*").alias("players"))
    pairs = stored(
        sets.select("players", "plays", F.explode("plays").alias("plays_too"))
        .select("players", "plays_too", F.explode("plays").alias("guitar"))
        .filter("guitar != plays_too").groupBy("plays_too", "guitar").agg(F.sum("players").alias("both")), "guitar-pairs",
    )
    cores = player_rows.sparkSession.sparkContext.defaultParallelism
    groups, blocks = max(owned.count() // _SETS, cores), pairs.count() // _PAIRS + 1

    def dealt(key: str, parts: int) -> Column:
        return F.pmod(F.xxhash64(key), F.lit(parts)).cast("int")

    asking = sets.select("plays", dealt("plays", groups).alias("part"))
    wanted = asking.select(F.col("part").alias("asked_by"), F.explode("plays").alias("plays_too")).distinct()
    offered = pairs.withColumn("block", dealt("guitar", blocks)).join(wanted, "plays_too")
    asking = asking.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).groupBy("part", "block")
    scores = asking.cogroup(offered.groupBy("asked_by", "block")).applyInPandas(
        lambda some, others: best_of_block(some, others, most) if len(some) and len(others) else pd.DataFrame(),
        "plays array<bigint>, guitar bigint, score bigint",
    )
    best = Window.partitionBy("plays").orderBy(F.desc("score"), "guitar")
    ranked = scores.withColumn("guitar_rank", F.row_number().over(best)).filter(F.col("guitar_rank") <= most)
    return owned.join(ranked, "plays").join(known, "guitar").select(
        "player_id", "guitar_rank", "guitar", "make", "model", "score"
    )


def guitar_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three guitars to suggest to each player."""
    return suggest_guitars(players(spark, data_dir), guitars(spark, data_dir))


# ---- SQL of the expected result (DuckDB, tables as views), for checking the results ----

GUITAR_RECOMMENDATIONS_SQL = """
WITH plays AS (
    SELECT DISTINCT p.id AS player, g.id AS guitar
    FROM (SELECT id, unnest(guitars) AS guitar FROM guitar_players) p JOIN guitars g ON g.id = p.guitar),
pairs AS (
    SELECT a.guitar AS has, b.guitar AS other, count(*) AS players
    FROM plays a JOIN plays b ON a.player = b.player AND a.guitar != b.guitar GROUP BY ALL),
scores AS (
    SELECT player, other AS guitar, sum(players)::BIGINT AS score
    FROM plays JOIN pairs ON has = guitar GROUP BY ALL),
ranked AS (
    SELECT *, row_number() OVER (PARTITION BY player ORDER BY score DESC, guitar)::INT AS guitar_rank
    FROM scores ANTI JOIN plays USING (player, guitar))
SELECT player AS player_id, guitar_rank, guitar, make, model, score
FROM ranked JOIN guitars ON guitars.id = guitar WHERE guitar_rank <= 3
"""
