"""Market-value model: cleaning, category codes, least squares, scoring.

Input is the player feature table (`features.player_features`). Five
category columns get frequency-ranked codes fitted on all feature rows, so
training and scoring rows share one dictionary. Fourteen features in a
fixed order predict `market_value_in_gbp` by ordinary least squares.

Training rows have no null or NaN in any of the 18 columns; scoring rows
need only the 14 features. The train/test split hashes the player id with a
seed, so it is reproducible and independent of partitioning.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.operators.categories import Codes, apply_codes, fit_codes, settle_codes
from touchline.operators.regression import (
    LinearModel,
    approx_quantiles,
    error_summary,
    fit_least_squares,
    fit_metrics,
)
from touchline.operators.splits import split_label
from touchline.operators.topk import top_k
from touchline.plans.features import FEATURE_COLUMNS, player_features
from touchline.sources.csv_io import write_csv
from touchline.sources.tables import checkpointed, read_tables, scratch_path

CATEGORIES = ["country_of_citizenship", "date_of_birth", "position", "sub_position", "foot"]
NUMERIC = ["height_in_cm", "total_goals", "g/g", "y/g", "r/g", "m/g", "total_assists", "a/g", "g/s"]
FEATURES = CATEGORIES + NUMERIC
MODEL_INPUTS = [f"{c}_index" for c in CATEGORIES] + NUMERIC
LABEL = "market_value_in_gbp"
DOUBLE_COLUMNS = ["market_value_in_gbp", "highest_market_value_in_gbp", "g/g", "y/g", "r/g", "m/g", "a/g", "g/s"]


def _complete(cols) -> Column:
    """No null in any of `cols` and no NaN in the floating-point ones."""
    checks = []
    for c in cols:
        col = F.col(f"`{c}`")
        checks.append(col.isNotNull())
        if c in DOUBLE_COLUMNS:
            checks.append(~F.isnan(col))
    return reduce(lambda a, b: a & b, checks)


def is_training_row() -> Column:
    return _complete(FEATURE_COLUMNS)


def is_scoring_row() -> Column:
    return _complete(FEATURES)


def label_split(features: DataFrame) -> DataFrame:
    return features.select("player_id", F.col(LABEL).isNotNull().alias("labelled"))


def training_rows(features: DataFrame) -> DataFrame:
    return features.where(is_training_row())


def scoring_rows(features: DataFrame) -> DataFrame:
    return features.where(is_scoring_row())


def cleaning_counts(features: DataFrame) -> DataFrame:
    """Rows through the cleaning steps, counted in one pass."""
    return features.agg(
        F.count(F.lit(1)).alias("feature_rows"),
        F.count_if(F.col(LABEL).isNotNull()).alias("labelled_rows"),
        F.count_if(is_training_row()).alias("training_rows"),
        F.count_if(is_scoring_row()).alias("scoring_rows"),
    )


def category_index(features: DataFrame) -> DataFrame:
    """Codes of the five category columns over all feature rows."""
    return fit_codes(features, CATEGORIES)


def encode(rows: DataFrame, codes: Codes | DataFrame) -> DataFrame:
    """Add the five `<column>_index` codes; a value without a code gets null."""
    settled = codes if isinstance(codes, Codes) else settle_codes(codes)
    return apply_codes(rows, settled, CATEGORIES)


@dataclass(frozen=True)
class ValuationModel:
    """The category codes and the linear model over the coded features."""

    codes: Codes
    linear: LinearModel

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows with their codes and a `prediction` (null if a code is missing)."""
        return encode(rows, self.codes).withColumn("prediction", self.linear.prediction())

    def store(self, path: str) -> None:
        """Write codes and coefficients as two tables under `path`."""
        self.codes.table.write.mode("overwrite").parquet(f"{path}/codes")
        self.linear.table(self.codes.table.sparkSession).write.mode("overwrite").parquet(f"{path}/coefficients")

    @staticmethod
    def load(spark: SparkSession, path: str) -> ValuationModel:
        codes = settle_codes(spark.read.parquet(f"{path}/codes"))
        linear = LinearModel.from_table(spark.read.parquet(f"{path}/coefficients"))
        return ValuationModel(codes, linear)


def fit_valuation(features: DataFrame, train: DataFrame | None = None) -> ValuationModel:
    """Fit codes on all feature rows and least squares on `train`.

    `train` defaults to all training rows. The code table is settled once
    (size-checked, then kept local or checkpointed) for the fit and every
    later scoring.
    """
    codes = settle_codes(category_index(features))
    train = training_rows(features) if train is None else train
    encoded = encode(train, codes).select(*MODEL_INPUTS, LABEL)
    linear = fit_least_squares(encoded, MODEL_INPUTS, LABEL)
    return ValuationModel(codes, linear)


def with_split(rows: DataFrame, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    return rows.withColumn("split", split_label(F.col("player_id"), seed, test_share))


def train_test_split(features: DataFrame, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    return with_split(training_rows(features), seed, test_share).select("player_id", "split")


def batch_score(features: DataFrame, model: ValuationModel | None = None) -> DataFrame:
    """Predictions for every scoring row, labelled or not; negatives kept."""
    model = model or fit_valuation(features)
    return model.score(scoring_rows(features)).select("player_id", LABEL, "prediction")


def absolute_error(features: DataFrame, model: ValuationModel | None = None) -> DataFrame:
    """|label − prediction| for every training row, under the all-rows fit."""
    model = model or fit_valuation(features)
    scored = model.score(training_rows(features))
    return scored.select(
        "player_id", LABEL, "prediction", F.abs(F.col(LABEL) - F.col("prediction")).alias("difference")
    )


def linear_fit(features: DataFrame) -> DataFrame:
    """Coefficients of the fit over all training rows, by term."""
    return fit_valuation(features).linear.table(features.sparkSession)


def train_metrics(features: DataFrame) -> DataFrame:
    model = fit_valuation(features)
    return fit_metrics(model.score(training_rows(features)), LABEL)


def test_metrics(features: DataFrame, seed: int = 42, test_share: float = 0.1) -> DataFrame:
    """Fit on the train share, evaluate R² and RMSE on the held-out share."""
    split = checkpointed(with_split(training_rows(features), seed, test_share))
    model = fit_valuation(features, split.where(F.col("split") == "train"))
    test = fit_metrics(model.score(split.where(F.col("split") == "test")), LABEL)
    train_rows = split.agg(F.count_if(F.col("split") == "train").alias("train_rows"))
    return _one_row_join(train_rows, test.select(F.col("rows").alias("test_rows"), "r2", "rmse"))


def _one_row_join(left: DataFrame, right: DataFrame) -> DataFrame:
    """Put two single-row tables side by side (an equi-join on a constant)."""
    a = left.withColumn("_one", F.lit(1))
    b = right.withColumn("_one", F.lit(1))
    return a.join(F.broadcast(b), "_one").drop("_one")


@dataclass(frozen=True)
class ValuationRun:
    """Everything one valuation run reports and stores."""

    scored: DataFrame
    coefficients: DataFrame
    train_metrics: DataFrame
    test_metrics: DataFrame
    test_errors: DataFrame
    error_summary: DataFrame
    error_quantiles: DataFrame
    model: ValuationModel


def player_valuation(features: DataFrame, seed: int = 42, test_share: float = 0.1,
                     quantile_error: float = 0.2) -> ValuationRun:
    """Train on the train share, evaluate on the test share, score everything.

    Every row with complete features is scored; its split is `train`,
    `test`, or `other` when it is no training row (no label or an
    incomplete non-feature column).
    """
    spark = features.sparkSession
    scoring = scoring_rows(features).withColumn("_trainable", is_training_row())
    labelled = scoring.withColumn(
        "split",
        F.when(F.col("_trainable"), split_label(F.col("player_id"), seed, test_share)).otherwise(F.lit("other")),
    )
    labelled = checkpointed(labelled)
    model = fit_valuation(features, labelled.where(F.col("split") == "train"))
    scored = model.score(labelled)
    result = scored.select("player_id", "pretty_name", LABEL, "split", "prediction")
    train = scored.where(F.col("split") == "train")
    test = scored.where(F.col("split") == "test")
    errors = test.select("player_id", "pretty_name", LABEL, "prediction",
                         F.abs(F.col(LABEL) - F.col("prediction")).alias("difference"))
    return ValuationRun(
        scored=result,
        coefficients=model.linear.table(spark),
        train_metrics=fit_metrics(train, LABEL),
        test_metrics=fit_metrics(test, LABEL),
        test_errors=errors,
        error_summary=error_summary(errors),
        error_quantiles=approx_quantiles(errors, "difference", [0.25, 0.5, 0.75], quantile_error),
        model=model,
    )


def scored_export(features: DataFrame, model: ValuationModel) -> DataFrame:
    """Every scoring row with its 18 feature columns, five codes, the model
    inputs as a JSON array of 14 numbers, and the prediction, for text export."""
    scored = model.score(scoring_rows(features))
    inputs = F.array(*[F.col(f"`{c}`").cast("double") for c in MODEL_INPUTS])
    return scored.select(
        *[F.col(f"`{c}`") for c in FEATURE_COLUMNS], *[f"{c}_index" for c in CATEGORIES],
        F.to_json(inputs).alias("features"), "prediction",
    )


def valuation_job(spark: SparkSession, tables_dir: str, out_path: str, seed: int = 42) -> ValuationRun:
    """Run the valuation and store the scored table and every report.

    Besides the Parquet tables, the scored rows are written as text with a
    header (`scored_text`), the feature vector as a JSON array. `players`
    holds them with all their features, for reports that come later.
    """
    features = run_features(spark, tables_dir)
    run = player_valuation(features, seed)
    write_csv(scored_export(features, run.model), f"{out_path}/scored_text")
    players = run.model.score(scoring_rows(features)).select(*[F.col(f"`{c}`") for c in FEATURE_COLUMNS], "prediction")
    players.write.mode("overwrite").parquet(f"{out_path}/players")
    run.scored.write.mode("overwrite").parquet(f"{out_path}/scored")
    run.coefficients.write.mode("overwrite").parquet(f"{out_path}/coefficients")
    run.train_metrics.write.mode("overwrite").parquet(f"{out_path}/train_metrics")
    run.test_metrics.write.mode("overwrite").parquet(f"{out_path}/test_metrics")
    run.error_summary.write.mode("overwrite").parquet(f"{out_path}/error_summary")
    run.error_quantiles.write.mode("overwrite").parquet(f"{out_path}/error_quantiles")
    return run


def valuation_rescore(features: DataFrame, model_path: str) -> DataFrame:
    """Score with a stored model and its stored codes; nothing is refitted."""
    model = ValuationModel.load(features.sparkSession, model_path)
    return model.score(scoring_rows(features)).select("player_id", "prediction")


def valuation_model_job(spark: SparkSession, tables_dir: str, model_path: str) -> ValuationModel:
    """Fit codes and coefficients on the current features and store them."""
    model = fit_valuation(run_features(spark, tables_dir))
    model.store(model_path)
    return model


def valuation_rescore_job(spark: SparkSession, tables_dir: str, model_path: str, out_path: str) -> DataFrame:
    """Score the current features with a stored model and write the scored table."""
    scored = valuation_rescore(run_features(spark, tables_dir), model_path)
    scored.write.mode("overwrite").parquet(out_path)
    return scored


def valuation_error_by_position(features: DataFrame) -> DataFrame:
    """Per playing position: the model's error on the training rows.

    Under the all-rows fit: rows, mean absolute error, root mean squared
    error and bias (mean of prediction minus market value), to show where
    the model is weakest.
    """
    scored = fit_valuation(features).score(training_rows(features))
    err = F.col("prediction") - F.col(LABEL)
    return scored.groupBy("position").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(err)).alias("mae"),
        F.sqrt(F.avg(err * err)).alias("rmse"),
        F.avg(err).alias("bias"),
    )


def value_gaps(features: DataFrame, n: int = 20) -> DataFrame:
    """The labelled players the model values most above their market value."""
    scored = fit_valuation(features).score(training_rows(features))
    gaps = scored.select("player_id", "pretty_name", LABEL, "prediction",
                         (F.col("prediction") - F.col(LABEL)).alias("gap"))
    ranked = top_k(gaps, n, [F.desc("gap"), F.asc("player_id")])
    return ranked.select("rank", "player_id", "pretty_name", LABEL, "prediction", "gap")


# --- jobs over a folder of source tables -------------------------------------------------


def run_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The feature table, computed once and stored in the checkpoint folder.

    The valuation reads the features several times (codes, training rows,
    scoring rows); storing them once means the appearances, the largest
    input, are scanned once per run.
    """
    tables = read_tables(spark, tables_dir, "tm_players", "tm_appearances", "tm_games")
    return checkpointed(player_features(*tables))


def run_label_split(spark: SparkSession, tables_dir: str) -> DataFrame:
    return label_split(run_features(spark, tables_dir))


def run_training_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return training_rows(run_features(spark, tables_dir)).select("player_id", LABEL)


def run_scoring_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return scoring_rows(run_features(spark, tables_dir)).select(
        "player_id", F.col(LABEL).isNotNull().alias("labelled")
    )


def run_cleaning_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return cleaning_counts(run_features(spark, tables_dir))


def run_category_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    return category_index(run_features(spark, tables_dir))


def run_encode_categories(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = run_features(spark, tables_dir)
    coded = encode(scoring_rows(features), category_index(features))
    return coded.select("player_id", *[f"{c}_index" for c in CATEGORIES])


def run_assemble_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    features = run_features(spark, tables_dir)
    coded = encode(scoring_rows(features), category_index(features))
    return coded.select(
        "player_id", F.array(*[F.col(f"`{c}`").cast("double") for c in MODEL_INPUTS]).alias("features")
    )


def run_train_test_split(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return train_test_split(run_features(spark, tables_dir), seed)


def run_linear_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return linear_fit(run_features(spark, tables_dir))


def run_train_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return train_metrics(run_features(spark, tables_dir))


def run_test_metrics(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return test_metrics(run_features(spark, tables_dir), seed)


def run_batch_score(spark: SparkSession, tables_dir: str) -> DataFrame:
    return batch_score(run_features(spark, tables_dir))


def run_absolute_error(spark: SparkSession, tables_dir: str) -> DataFrame:
    return absolute_error(run_features(spark, tables_dir))


def run_error_summary(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return player_valuation(run_features(spark, tables_dir), seed).error_summary


def run_mean_abs_error(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return player_valuation(run_features(spark, tables_dir), seed).test_errors.agg(F.avg("difference").alias("mae"))


def run_error_quantiles(spark: SparkSession, tables_dir: str, relative_error: float = 0.2, seed: int = 42) -> DataFrame:
    return player_valuation(run_features(spark, tables_dir), seed, quantile_error=relative_error).error_quantiles


def run_player_valuation(spark: SparkSession, tables_dir: str, seed: int = 42) -> DataFrame:
    return player_valuation(run_features(spark, tables_dir), seed).scored


def run_valuation_rescore(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Fit and store a model, then score the feature table from the stored copy."""
    features = run_features(spark, tables_dir)
    path = model_path or scratch_path(spark, "valuation-model")
    fit_valuation(features).store(path)
    return valuation_rescore(features, path)


def run_valuation_error_by_position(spark: SparkSession, tables_dir: str) -> DataFrame:
    return valuation_error_by_position(run_features(spark, tables_dir))


def run_value_gaps(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return value_gaps(run_features(spark, tables_dir), n)


# --- the same results stated in SQL over the source tables, used as test oracles ----------

_FEATURES_CTE = "WITH f AS ({features})"

_SCORABLE = """
  country_of_citizenship IS NOT NULL AND date_of_birth IS NOT NULL AND position IS NOT NULL
  AND sub_position IS NOT NULL AND foot IS NOT NULL AND height_in_cm IS NOT NULL AND total_goals IS NOT NULL
  AND "g/g" IS NOT NULL AND NOT isnan("g/g") AND "y/g" IS NOT NULL AND NOT isnan("y/g")
  AND "r/g" IS NOT NULL AND NOT isnan("r/g") AND "m/g" IS NOT NULL AND NOT isnan("m/g")
  AND total_assists IS NOT NULL AND "a/g" IS NOT NULL AND NOT isnan("a/g")
  AND "g/s" IS NOT NULL AND NOT isnan("g/s")
"""

_TRAINABLE = _SCORABLE + """
  AND player_id IS NOT NULL AND pretty_name IS NOT NULL
  AND market_value_in_gbp IS NOT NULL AND NOT isnan(market_value_in_gbp)
  AND highest_market_value_in_gbp IS NOT NULL AND NOT isnan(highest_market_value_in_gbp)
"""


def _with_features(body: str) -> str:
    from touchline.plans.features import PLAYER_FEATURES_SQL

    return _FEATURES_CTE.format(features=PLAYER_FEATURES_SQL) + "\n" + body


LABEL_SPLIT_SQL = _with_features("SELECT player_id, market_value_in_gbp IS NOT NULL AS labelled FROM f")

TRAINING_ROWS_SQL = _with_features(f"SELECT player_id, market_value_in_gbp FROM f WHERE {_TRAINABLE}")

SCORING_ROWS_SQL = _with_features(
    f"SELECT player_id, market_value_in_gbp IS NOT NULL AS labelled FROM f WHERE {_SCORABLE}"
)

CLEANING_COUNTS_SQL = _with_features(f"""
SELECT count(*) AS feature_rows,
       count(*) FILTER (WHERE market_value_in_gbp IS NOT NULL) AS labelled_rows,
       count(*) FILTER (WHERE {_TRAINABLE}) AS training_rows,
       count(*) FILTER (WHERE {_SCORABLE}) AS scoring_rows
FROM f
""")

_CODES = """
, v AS (
  SELECT 'country_of_citizenship' AS feature, country_of_citizenship AS value FROM f
  UNION ALL SELECT 'date_of_birth', strftime(date_of_birth, '%Y-%m-%d') FROM f
  UNION ALL SELECT 'position', position FROM f
  UNION ALL SELECT 'sub_position', sub_position FROM f
  UNION ALL SELECT 'foot', foot FROM f
), c AS (
  SELECT feature, value, count(*) AS rows FROM v WHERE value IS NOT NULL GROUP BY feature, value
), codes AS (
  SELECT feature, value, rows,
         CAST(row_number() OVER (PARTITION BY feature ORDER BY rows DESC, value) - 1 AS INTEGER) AS code
  FROM c
)
"""

CATEGORY_INDEX_SQL = _with_features(_CODES + "SELECT feature, value, rows, code FROM codes")

ENCODE_CATEGORIES_SQL = _with_features(_CODES + f"""
SELECT f.player_id,
       (SELECT code FROM codes WHERE feature = 'country_of_citizenship' AND value = f.country_of_citizenship)
         AS country_of_citizenship_index,
       (SELECT code FROM codes WHERE feature = 'date_of_birth'
          AND value = strftime(f.date_of_birth, '%Y-%m-%d')) AS date_of_birth_index,
       (SELECT code FROM codes WHERE feature = 'position' AND value = f.position) AS position_index,
       (SELECT code FROM codes WHERE feature = 'sub_position' AND value = f.sub_position) AS sub_position_index,
       (SELECT code FROM codes WHERE feature = 'foot' AND value = f.foot) AS foot_index
FROM f WHERE {_SCORABLE}
""")
