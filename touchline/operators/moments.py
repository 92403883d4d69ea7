"""Second moments of 2-D point sets and their confidence ellipses, per group.

All statistics are built-in aggregates, so each group is summarised by a
few numbers that Spark merges map-side; a group of any size never has to
sit in one task's memory.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from touchline.functions.columns import present


def _valid_pair(x: Column, y: Column) -> Column:
    return present(x) & present(y)


def moments(df: DataFrame, keys, x: Column, y: Column) -> DataFrame:
    """Per group: n, means, sample variances and the sample covariance.

    Only rows whose x and y are both non-null and not NaN count; a group
    without any keeps its row with n = 0 and null moments. Variances and
    covariance need n >= 2 (null otherwise).
    """
    ok = _valid_pair(x, y)
    vx, vy = F.when(ok, x), F.when(ok, y)
    return df.groupBy(*keys).agg(
        F.count(vx).alias("n"),
        F.avg(vx).alias("mean_x"),
        F.avg(vy).alias("mean_y"),
        F.var_samp(vx).alias("var_x"),
        F.var_samp(vy).alias("var_y"),
        F.covar_samp(vx, vy).alias("cov_xy"),
    )


def correlation(var_x: Column, var_y: Column, cov_xy: Column) -> Column:
    """Pearson correlation from moments; null when a variance is zero or missing."""
    return F.when((var_x > 0) & (var_y > 0), cov_xy / F.sqrt(var_x * var_y))


def ellipse_columns(n_std: float = 3.0) -> list[Column]:
    """Centre, correlation, radii and scales from the columns of `moments`.

    rho is clamped to [-1, 1] against rounding; the radii sqrt(1 +- rho) are
    those of the unit ellipse before its 45 degree rotation, and the scales
    n_std * sd stretch it onto the data. A single point is its own centre
    and has no ellipse.
    """
    raw = correlation(F.col("var_x"), F.col("var_y"), F.col("cov_xy"))
    rho = F.when(raw.isNotNull(), F.greatest(F.lit(-1.0), F.least(F.lit(1.0), raw)))
    return [
        F.col("n"),
        F.col("mean_x").alias("centre_x"),
        F.col("mean_y").alias("centre_y"),
        rho.alias("rho"),
        F.sqrt(F.lit(1.0) + rho).alias("radius_x"),
        F.sqrt(F.lit(1.0) - rho).alias("radius_y"),
        (F.lit(n_std) * F.sqrt(F.col("var_x"))).alias("scale_x"),
        (F.lit(n_std) * F.sqrt(F.col("var_y"))).alias("scale_y"),
    ]


def confidence_ellipses(df: DataFrame, keys, x: Column, y: Column, n_std: float = 3.0) -> DataFrame:
    """Per group, the n_std-sigma confidence ellipse of the points (x, y).

    Groups with fewer than two points have no ellipse: their rho, radii and
    scales are null. The centre is null only in groups without any point,
    which keep a row.
    """
    keys = list(keys)
    return moments(df, keys, x, y).select(*keys, *ellipse_columns(n_std))


def outline_points(ellipses: DataFrame, keys, k: int = 100) -> DataFrame:
    """k points on each ellipse outline, placed on the pitch.

    t = 2 pi i / k; the unit circle point is scaled by the radii, rotated
    45 degrees, stretched by the scales and moved to the centre. Groups
    without a correlation have no ellipse and give no points.
    """
    keys = list(keys)
    t = F.lit(2.0 * math.pi) * F.col("i") / F.lit(float(k))
    a = F.col("radius_x") * F.cos(t)
    b = F.col("radius_y") * F.sin(t)
    root2 = F.lit(math.sqrt(2.0))
    return (
        ellipses.where(F.col("rho").isNotNull())
        .select(*keys, "centre_x", "centre_y", "radius_x", "radius_y", "scale_x", "scale_y",
                F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("i"))
        .select(
            *keys,
            F.col("i").cast("int").alias("i"),
            (F.col("centre_x") + F.col("scale_x") * (a - b) / root2).alias("x"),
            (F.col("centre_y") + F.col("scale_y") * (a + b) / root2).alias("y"),
        )
    )
