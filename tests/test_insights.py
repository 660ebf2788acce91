"""Suggestions, field profiles, estimates, refreshed tables and changes of totals against plain versions."""

from __future__ import annotations

import json

import pandas as pd
import pytest
from pyspark.sql import functions as F

from streamlens.plans import bands, changes, feeds, guitars, purchases
from streamlens.sources.replay import Replay, run_in_batches
from tests.conftest import assert_same_rows, data_dir, duck, result_table, rows_of, sql_rows


def few_batches(spark, name: str, target: str) -> str:
    """A table of the odd data in four arrival batches, in a folder of its own."""
    table = spark.read.parquet(f"{data_dir('odd')}/{name}.parquet")
    table.withColumn("arrival_batch", F.floor(F.col("arrival_batch") / 30).cast("int")).write.parquet(f"{target}/{name}.parquet")
    return target


# ---- guitars ----


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_suggestions_match_sql(spark, folder):
    d = data_dir(folder)
    assert_same_rows(rows_of(guitars.guitar_recommendations(spark, d)), sql_rows(duck(d), guitars.GUITAR_RECOMMENDATIONS_SQL))


def test_suggestions_leave_out_owned_and_unknown_guitars(spark):
    players = spark.createDataFrame(
        [(1, [1, 2, 2, None, 99]), (2, [2, 1, 3]), (3, [4]), (4, []), (5, None), (6, [99])], "id long, guitars array<long>"
    )
    catalog = spark.createDataFrame([(g, "make", f"model {g}") for g in range(1, 6)], "id long, make string, model string")
    got = guitars.suggest_guitars(players, catalog).select("player_id", "guitar_rank", "guitar", "score")
    assert rows_of(got) == [(1, 1, 3, 2)]


def test_only_the_best_guitars_of_a_set_leave_its_group(monkeypatch):
    monkeypatch.setattr(guitars, "_SCORES", 4)  # so that the sets are worked off in several parts
    sets = pd.DataFrame({"plays": [[1], [1, 2], [9]]})
    pairs = pd.DataFrame(
        [(1, 2, 5), (1, 3, 2), (1, 4, 2), (2, 1, 5), (2, 4, 1), (2, 5, 1)], columns=["plays_too", "guitar", "both"]
    )
    got = guitars.best_of_block(sets, pairs, 2)
    assert [tuple(r) for r in got.itertuples(index=False)] == [([1], 2, 5), ([1], 3, 2), ([1, 2], 4, 3), ([1, 2], 3, 2)]


# ---- fields of feeds ----

#: Made-up messages, some damaged, with the fields and types that count.
MESSAGES = [
    (b' {"a":1,"A":1.0,"b":{"c":1}}\n', {("a", "integer"), ("A", "number"), ("b", "object")}),
    (b'{"a":1e2,"\\u0061":null,"a":[{}]}', {("a", "number"), ("a", "null"), ("a", "array")}),
    (b'{"a":' + b"9" * 5000 + b',"b":true,"":"x"}', {("a", "integer"), ("b", "boolean"), ("", "string")}),
    (b"{}", set()), (b"[]", None), (b"{} {}", None), (b'{"a":NaN}', None), (b"{'a':1}", None), (b'{"a":"\xff"}', None),
    (b"", None), (None, None), (b"7", None), (b'{"a":01}', None), (b'{"\\ud800":1}', {("?", "integer")}),
]


def test_fields_of_messages():
    assert [feeds.message_fields(m) for m, _ in MESSAGES] == [fields for _, fields in MESSAGES]


def test_profile_counts_messages(spark):
    d = data_dir("odd")
    got = feeds.feed_field_profile(spark, d)
    assert got.columns == ["feed", "field", "type", "messages", "objects"]
    rows = {(r.feed, r.field, r.type): (r.messages, r.objects) for r in got.collect()}
    parsed = []
    for (line,) in duck(d).execute("SELECT value FROM band_lines").fetchall():
        try:
            value = json.loads(line)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict):
            parsed.append(value)
    numbers = sum(type(v.get("id")) is int for v in parsed)
    assert rows["band_lines", "id", "integer"] == (numbers, len(parsed))
    assert {feed for feed, _, _ in rows} >= {"purchase_lines", "band_lines", "car-feed", "purchase-feed"}


# ---- mileage ----


# ---- band table ----


def test_refreshed_bands_match_plain_python(spark, tmp_path):
    folder = few_batches(spark, "band_lines", str(tmp_path))
    spark.read.parquet(f"{data_dir('odd')}/bands.parquet").write.parquet(f"{folder}/bands.parquet")
    newest: dict = {}
    for line, _ in duck(data_dir("odd")).execute("SELECT value, seq FROM band_lines ORDER BY seq").fetchall():
        try:
            value = json.loads(line)
        except (TypeError, ValueError):
            continue
        if isinstance(value, dict) and type(value.get("id")) is int:
            given = newest.setdefault(value["id"], {})
            given |= {c: value[c] for c, t in (("name", str), ("hometown", str), ("year", int)) if type(value.get(c)) is t}
    old = [r.asDict() for r in bands.bands(spark, data_dir("odd")).collect()]
    expected = [r | newest.get(r["id"], {}) for r in old]
    empty = {"name": None, "hometown": None, "year": None}
    expected += [{"id": i} | empty | given for i, given in newest.items() if i not in {r["id"] for r in old}]
    got = bands.band_table_refresh(spark, folder)
    assert got.columns == ["id", "name", "hometown", "year"]
    rows = [tuple(r[c] for c in got.columns) for r in expected]
    assert sorted(map(tuple, got.collect()), key=repr) == sorted(rows, key=repr)


# ---- changes of daily totals ----


def test_changes_of_totals_match_sql_after_a_restart(spark, workdir):
    folder = few_batches(spark, "purchases", workdir)
    con = duck(data_dir("odd"))
    con.execute(f"CREATE OR REPLACE VIEW purchases AS SELECT * FROM read_parquet('{folder}/purchases.parquet/*.parquet')")
    replay = Replay(spark, purchases.purchases(spark, folder), "arrival_batch", f"{workdir}/input")
    for batches in (replay.slices[:2], replay.slices[2:]):
        query = changes.start_total_changes(replay.stream(), f"{workdir}/table", f"{workdir}/checkpoint")
        try:
            run_in_batches(query, [replay], values=batches)
            query.processAllAvailable()
        finally:
            query.stop()
    assert_same_rows(rows_of(result_table(spark, f"{workdir}/table")), sql_rows(con, changes.DAILY_TOTAL_CHANGES_SQL))


def test_totals_of_many_items_share_their_state(spark, workdir):
    # Made-up purchases: 5,000 items of one day, of which the second batch changes every other one.
    rows = spark.range(10_000).selectExpr(
        "CAST(id AS string) AS id", "timestamp'2025-03-01 10:00:00' AS time", "concat('item ', id % 5000) AS item",
        "CAST(IF(id >= 5000, id % 2, 3) AS int) AS quantity", "CAST(id >= 5000 AS int) AS arrival_batch",
    )
    replay = Replay(spark, rows, "arrival_batch", f"{workdir}/input")
    query = changes.start_total_changes(replay.stream(), f"{workdir}/table", f"{workdir}/checkpoint")
    try:
        run_in_batches(query, [replay])
        kept = sum(op["numRowsTotal"] for op in query.lastProgress["stateOperators"])
    finally:
        query.stop()
    got = result_table(spark, f"{workdir}/table").groupBy("arrival_batch", "previousQuantity", "totalQuantity").count()
    assert rows_of(got) == [(0, None, 3, 5000), (1, 3, 4, 2500)]
    assert kept <= 32


def test_no_purchases_change_nothing(spark, workdir):
    spark.read.parquet(f"{data_dir('odd')}/purchases.parquet").limit(0).write.parquet(f"{workdir}/purchases.parquet")
    assert changes.daily_total_changes(spark, workdir).collect() == []
