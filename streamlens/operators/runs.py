"""Runs of neighbouring rows: bursts of activity, versions of a value.

The rows of a key are taken in order, and each either goes on with the run of the row before or starts a
new one. A busy key is cut into stretches of its order, each worked off by itself; only one row per
stretch is then needed to join them up, so no task has to sort all rows of a key.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

Continues = Callable[[Column, Column], Column]


def numbered_runs(df: DataFrame, keys: Sequence[str], order: str, value: str, goes_on: Continues, stretch: Column) -> DataFrame:
    """``df`` with ``run``: the number of the run that each row belongs to, from 1 per key.

    ``goes_on(before, own)`` tells from the ``value`` of two neighbours whether they are of one run; it must
    not be NULL. ``stretch`` has to rise with ``order``. Rows equal in ``order`` need equal values. NULL keys are keys.
    """
    own = Window.partitionBy(*keys, "_stretch").orderBy(order)
    rows = df.withColumn("_stretch", stretch).withColumns(
        {"_first": F.row_number().over(own) == 1, "_starts": F.coalesce(~goes_on(F.lag(value).over(own), F.col(value)), F.lit(True))}
    )
    ends = rows.groupBy(*keys, "_stretch").agg(
        F.min_by(value, order).alias("_low"), F.max_by(value, order).alias("_high"),
        F.count_if(F.col("_starts") & ~F.col("_first")).alias("_inner"),
    )
    by_key = Window.partitionBy(*keys).orderBy("_stretch")
    # The first row of a stretch is compared with the last one of the stretch before.
    leads = F.when(F.row_number().over(by_key) == 1, True).otherwise(~goes_on(F.lag("_high").over(by_key), F.col("_low")))
    ends = ends.withColumn("_leads", leads).withColumn("_runs", F.col("_inner") + F.col("_leads").cast("long"))
    before = F.sum("_runs").over(by_key) - F.col("_inner")
    ends = ends.select(*(F.col(k).alias(f"_{k}") for k in keys), F.col("_stretch").alias("_of"), before.alias("_before"))
    same = reduce(and_, (F.col(k).eqNullSafe(F.col(f"_{k}")) for k in keys), F.col("_stretch") == F.col("_of"))
    inner = F.sum((F.col("_starts") & ~F.col("_first")).cast("long")).over(own.rowsBetween(Window.unboundedPreceding, 0))
    return rows.withColumn("_inner", inner).join(ends, same).select(*df.columns, (F.col("_before") + F.col("_inner")).alias("run"))
