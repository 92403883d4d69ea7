"""Ordinal codes for category columns, most frequent value first.

The codes are a small table (feature, value, rows, code), fitted with one
aggregation over all columns at once and applied with joins, so the same
value always gets the same code and a value without a code gets null.
The table is bounded by the number of distinct category values, never by
the number of rows.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from touchline.sources.tables import scratch_path


def category_text(df: DataFrame, col: str) -> Column:
    """A category as text; dates become YYYY-MM-DD."""
    return F.col(f"`{col}`").cast("string")


def fit_codes(df: DataFrame, columns: list[str]) -> DataFrame:
    """Rank each column's non-null values by row count, ties by code point.

    Returns (feature, value, rows, code) with code 0 for the most frequent
    value. Case matters; nulls get no code.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("feature"), category_text(df, c).alias("value")) for c in columns
    ])
    long = df.select(F.explode(pairs).alias("p")).select("p.feature", "p.value").where(F.col("value").isNotNull())
    counted = long.groupBy("feature", "value").agg(F.count(F.lit(1)).alias("rows"))
    rank = Window.partitionBy("feature").orderBy(F.desc("rows"), F.asc("value"))
    return counted.select("feature", "value", "rows", (F.row_number().over(rank) - 1).cast("int").alias("code"))


@dataclass(frozen=True)
class Codes:
    """A fitted code table that is stored, so it is computed once."""

    table: DataFrame


def settle_codes(codes: DataFrame) -> Codes:
    """Write a fitted code table to the shared checkpoint folder for repeated use.

    The size of the stored table is known to Spark, which picks the way to
    join it from that.
    """
    path = scratch_path(codes.sparkSession, "codes")
    codes.write.parquet(path)
    return Codes(codes.sparkSession.read.schema(codes.schema).parquet(path))


def apply_codes(df: DataFrame, codes: Codes, columns: list[str], suffix: str = "_index") -> DataFrame:
    """Add `<column><suffix>` with each column's code; unknown values get null.

    One left join per column against that column's slice of the code table.
    """
    out = df
    for c in columns:
        slice_ = codes.table.where(F.col("feature") == F.lit(c)).select(
            F.col("value").alias(f"_v_{c}"), F.col("code").alias(f"{c}{suffix}")
        )
        out = out.join(slice_, category_text(out, c) == F.col(f"_v_{c}"), "left").drop(f"_v_{c}")
    return out
