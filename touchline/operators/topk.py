"""Ranked top-k lists."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def top_k(df: DataFrame, k: int, order, rank_col: str = "rank") -> DataFrame:
    """The first `k` rows of `df` under `order`, numbered 1..k in `rank_col`.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one
    merge of at most k rows per partition (`TakeOrderedAndProject`), so only
    k rows per partition ever move. The rank is then numbered over those k
    rows alone.
    """
    head = df.orderBy(*order).limit(k)
    return head.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *head.columns)
