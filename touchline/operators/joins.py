"""A full outer join that adaptive execution can broadcast or split."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def full_outer(left: DataFrame, right: DataFrame, left_key: str, right_key: str) -> DataFrame:
    """Full outer equi-join on one key pair, as a left join plus an anti join.

    Spark can neither broadcast a side of a full outer join nor split a
    skewed partition of one; it can do both for these two joins.
    """
    matched = left.join(right, left[left_key] == right[right_key], "left")
    keys = left.select(F.col(left_key).alias("_left_key"))
    alone = right.join(keys, right[right_key] == keys["_left_key"], "left_anti")
    return matched.unionByName(alone, allowMissingColumns=True)
