"""Inner equi-joins between tables and streams.

NULL keys never match and repeated keys multiply rows, as in SQL. Batch joins
leave the strategy to Catalyst and adaptive execution (a broadcast when the
measured side is small, a sort-merge join with skew splitting otherwise).
Streaming joins get no adaptive execution, so both take an optional ``salt``:
the probe side is spread over ``salt`` sub-keys and the other side is copied
once per sub-key, which splits a hot key across that many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _salted(left: DataFrame, right: DataFrame, salt: int) -> tuple[DataFrame, DataFrame]:
    spread = left.withColumn("_salt", F.floor(F.rand() * salt).cast("int"))
    copies = right.withColumn("_salt", F.explode(F.sequence(F.lit(0), F.lit(salt - 1))))
    return spread, copies


def equi_join(
    left: DataFrame,
    right: DataFrame,
    left_on: str,
    right_on: str,
    salt: int = 1,
) -> DataFrame:
    """Inner join of ``left.left_on = right.right_on``; all columns of both sides.

    Works for table-table, stream-table and stream-stream inputs. A stream-stream
    join keeps both sides' rows in state with no time bound, so every pair is
    emitted exactly once however far apart its rows arrive; that state grows
    with the input. ``salt > 1`` spreads hot keys (the rows of ``right`` are
    copied ``salt`` times, so use it when ``right`` is the smaller side).
    """
    if salt > 1:
        lsalted, rsalted = _salted(left, right, salt)
        cond = (lsalted[left_on] == rsalted[right_on]) & (
            lsalted["_salt"] == rsalted["_salt"]
        )
        return lsalted.join(rsalted, cond, "inner").drop(lsalted["_salt"]).drop(
            rsalted["_salt"]
        )
    return left.join(right, left[left_on] == right[right_on], "inner")
