"""Batch results of the jobs against SQL of the expected result run in DuckDB over the same tables."""

from __future__ import annotations

import pytest

from streamlens.plans import bands, purchases
from tests.conftest import assert_same_rows, data_dir, duck, rows_of, sql_rows


# Copies of an id in its earliest batch are identical in sf0.01, so the kept row is unique.
@pytest.mark.parametrize(
    "job,sql",
    [
        (purchases.purchase_id_dedup, purchases.PURCHASE_ID_DEDUP_SQL),
        (purchases.daily_item_leaderboard_deduped, purchases.DAILY_ITEM_LEADERBOARD_DEDUPED_SQL),
    ],
    ids=["purchase_id_dedup", "daily_item_leaderboard_deduped"],
)
def test_dedup_jobs_match_sql(spark, job, sql):
    d = data_dir("sf0.01")
    assert_same_rows(rows_of(job(spark, d)), sql_rows(duck(d), sql))
