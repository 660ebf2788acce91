"""Applying a function of texts to a table."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

_AT_ONCE = 500  # texts whose results are in memory together; they can be as long as the texts


def text_columns(
    rows: DataFrame, id_col: str, text_col: str, schema: str, start: Callable[[], Callable[[str | None], tuple]]
) -> DataFrame:
    """The id of each row beside what a function makes of its whole text.

    ``start`` is called once per task and returns the function, which gives one value for each
    column of ``schema``. Rows stay where they are: there is no shuffle.
    """
    names = T.StructType.fromDDL(schema).fieldNames()

    @F.pandas_udf(schema)
    def columns(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        made = start()
        for texts in batches:
            for k in range(0, len(texts), _AT_ONCE):
                yield pd.DataFrame.from_records([made(t) for t in texts[k : k + _AT_ONCE]], columns=names)

    return rows.select(F.col(id_col), columns(F.col(text_col)).alias("made")).select(id_col, "made.*")
