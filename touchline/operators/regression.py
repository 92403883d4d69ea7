"""Linear models with an intercept, and their error statistics.

Least squares is MLlib's `LinearRegression` with the normal-equation solver: one
distributed pass aggregates XᵀX and Xᵀy, and only that small matrix reaches
the driver. Predictions are applied as a plain column expression
(intercept + Σ coefficient × feature), so scoring runs in generated code,
needs no vector column and gives null when any input is null.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from touchline.operators.ordinals import with_ordinal


@dataclass(frozen=True)
class LinearModel:
    """Named coefficients and an intercept."""

    terms: tuple[str, ...]
    coefficients: tuple[float, ...]
    intercept: float

    def prediction(self) -> Column:
        expr = F.lit(self.intercept)
        for term, coef in zip(self.terms, self.coefficients):
            expr = expr + F.lit(coef) * F.col(f"`{term}`").cast("double")
        return expr

    def table(self, spark: SparkSession) -> DataFrame:
        """One row per term, then the intercept."""
        rows = list(zip(self.terms, self.coefficients)) + [("intercept", self.intercept)]
        schema = T.StructType([T.StructField("term", T.StringType()), T.StructField("coefficient", T.DoubleType())])
        return spark.createDataFrame(rows, schema)

    @staticmethod
    def from_table(table: DataFrame) -> LinearModel:
        rows = {r["term"]: r["coefficient"] for r in table.collect()}
        intercept = rows.pop("intercept")
        return LinearModel(tuple(rows), tuple(rows.values()), intercept)


def fit_least_squares(rows: DataFrame, features: list[str], label: str) -> LinearModel:
    """Minimise Σ(label − intercept − coefficients·features)², no penalty."""
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        rows.select(*[F.col(f"`{c}`").cast("double").alias(c) for c in features], F.col(f"`{label}`").cast("double").alias("_label"))
    )
    lr = LinearRegression(
        featuresCol="_features", labelCol="_label", predictionCol="_prediction",
        regParam=0.0, elasticNetParam=0.0, fitIntercept=True, solver="normal",
    )
    fitted = lr.fit(assembled)
    return LinearModel(tuple(features), tuple(float(c) for c in fitted.coefficients), float(fitted.intercept))


def fit_logistic(rows: DataFrame, features: list[str], label: str) -> LinearModel:
    """The log-odds of a true `label` that maximise the likelihood, no penalty.

    `rows` must not be empty. Where no finite maximum exists, the last values
    of a limited search come back, or infinite log-odds for a single outcome.
    """
    assembled = VectorAssembler(inputCols=features, outputCol="_features").transform(
        rows.select(*features, F.col(label).cast("double").alias("_label"))
    )
    lr = LogisticRegression(
        featuresCol="_features", labelCol="_label", regParam=0.0, family="binomial", maxIter=200, tol=1e-10
    )
    fitted = lr.fit(assembled)
    return LinearModel(tuple(features), tuple(float(c) for c in fitted.coefficients), float(fitted.intercept))


def log_loss(chance: Column, happened: Column) -> Column:
    """Mean of −ln of the chance given to what happened; chances of 0 and 1 count as one in 10¹⁵ less sure."""
    sure = F.least(F.greatest(F.when(happened, chance).otherwise(1 - chance), F.lit(1e-15)), F.lit(1.0))
    return F.avg(-F.log(sure))


def fit_metrics(scored: DataFrame, label: str, prediction: str = "prediction") -> DataFrame:
    """rows, rmse = sqrt(SSE / rows) and r2 = 1 − SSE / SST in one pass.

    SST is n times the population variance, which Spark computes with a
    numerically stable update rather than Σy² − nȳ².
    """
    y = F.col(f"`{label}`")
    err = y - F.col(prediction)
    agg = scored.agg(
        F.count(F.lit(1)).alias("rows"),
        F.sum(err * err).alias("_sse"),
        F.var_pop(y).alias("_var"),
    )
    return agg.select(
        "rows",
        F.sqrt(F.try_divide(F.col("_sse"), F.col("rows"))).alias("rmse"),
        (F.lit(1.0) - F.try_divide(F.col("_sse"), F.col("_var") * F.col("rows"))).alias("r2"),
    )


def error_summary(errors: DataFrame, col: str = "difference") -> DataFrame:
    """count, mean, sample standard deviation, min and max, as numbers."""
    c = F.col(col)
    return errors.agg(
        F.count(c).alias("count"), F.avg(c).alias("mean"), F.stddev_samp(c).alias("stddev"),
        F.min(c).alias("min"), F.max(c).alias("max"),
    )


def approx_quantiles(df: DataFrame, col: str, probs: list[float], relative_error: float) -> DataFrame:
    """Quantiles within a rank error of `relative_error` × n, one row.

    A positive error uses Spark's bounded-memory quantile sketch
    (accuracy = 1 / error). Error 0 asks for exact lower quantiles: the
    values are range-sorted across the cluster, numbered, and the rows at
    rank ceil(p·n) picked, so no task ever holds all values.
    """
    names = [f"q{int(round(p * 100))}" for p in probs]
    if relative_error > 0:
        accuracy = max(1, int(round(1.0 / relative_error)))
        q = df.agg(F.percentile_approx(F.col(col), probs, accuracy).alias("_q"))
        return q.select(*[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
    values = df.select(F.col(col).alias("v")).where(F.col("v").isNotNull())
    numbered = with_ordinal(values, "_r", [F.asc("v")])
    n = values.agg(F.count(F.lit(1)).alias("_n"))
    wanted = n.select(
        F.explode(F.array(*[
            F.struct(F.lit(i).alias("_i"), F.greatest(F.lit(1), F.ceil(F.lit(p) * F.col("_n"))).alias("_rank"))
            for i, p in enumerate(probs)
        ])).alias("w")
    ).select("w._i", "w._rank")
    # At most len(probs) wanted ranks: a broadcast bounded by the parameter.
    picked = numbered.join(F.broadcast(wanted), F.col("_r") + 1 == F.col("_rank")).select("_i", "v")
    per = picked.groupBy().agg(*[F.max(F.when(F.col("_i") == i, F.col("v"))).alias(nm) for i, nm in enumerate(names)])
    return per
