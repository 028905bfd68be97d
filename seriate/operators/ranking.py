"""Top-k reports."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import row_number


def rank_top_n(df: DataFrame, order_by: Sequence[Column], limit: int) -> DataFrame:
    """Return the top `limit` rows with a 1-based `place`. Each task emits only its local top rows."""
    top_df = df.orderBy(*order_by).limit(limit)
    return top_df.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )
