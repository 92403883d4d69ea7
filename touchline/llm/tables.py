"""Intermediate results on shared storage."""

from __future__ import annotations

from pyspark.sql import DataFrame

from touchline.sources.tables import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """`df` written as a Parquet table in the shared checkpoint folder and read back.

    The rows are computed once, later steps read only the columns they use,
    and a lost executor costs no more than reading its part again.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def shuffled(df: DataFrame) -> DataFrame:
    """`df` for a join that sends both sides' rows to the tasks of their keys.

    For tables that grow with the corpus. Ids and counts take far less room in
    a file than in memory, so by the size of its files such a table can pass
    for one small enough to collect on the driver and broadcast.
    """
    return df.hint("merge")
