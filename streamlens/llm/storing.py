"""Tables that a job writes for its own later steps."""

from __future__ import annotations

from pyspark.sql import DataFrame

from streamlens.session import new_work_dir


def stored(rows: DataFrame, purpose: str) -> DataFrame:
    """``rows`` written once to the shared work folder and read back.

    Later steps then neither repeat the work before nor depend on the
    executors that did it.
    """
    path = new_work_dir(rows.sparkSession, purpose)
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
