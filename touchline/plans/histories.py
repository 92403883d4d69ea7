"""Market values over time: yearly trends, a dated test of the model, and forecasts.

`tm_valuations` holds a player's values by date, with repeats and corrections.
A player's value on a date is the highest one given for it.

What was known of a career on a day comes from running totals: appearances
are summed per player and day first, and one ordered window per player, over
the days of a single career, gives the sums of all earlier days.
"""

from __future__ import annotations

import datetime as dt
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import ratio
from touchline.operators.categories import settle_codes
from touchline.operators.regression import fit_least_squares, fit_metrics
from touchline.plans.features import career_totals, player_features, statistic_columns
from touchline.plans.valuation import CATEGORIES, LABEL, MODEL_INPUTS, category_index, encode
from touchline.sources.tables import checkpointed, read_table, read_tables

#: What is summed over a career.
_SUMS = ["total_goals", "total_assists", "minutes_played", "yellow_cards", "red_cards", "games"]


def dated_values(valuations: DataFrame) -> DataFrame:
    """One value per player and date, the highest; dates with only nulls are left out."""
    values = valuations.where(F.col(LABEL).isNotNull())
    return values.groupBy("player_id", "date").agg(F.max(LABEL).alias(LABEL))


def value_trends(valuations: DataFrame) -> DataFrame:
    """Per player and year: number of valuations, first, last and highest value, and the change of the last.

    The change compares with the player's latest earlier year that has a
    value; it is null without one, or where that value is 0.
    """
    value = F.col(LABEL)
    yearly = dated_values(valuations).groupBy("player_id", F.year("date").alias("year")).agg(
        F.count(F.lit(1)).alias("valuations"),
        F.min_by(value, "date").alias("first_value"),
        F.max_by(value, "date").alias("last_value"),
        F.max(value).alias("highest_value"),
    )
    before = F.lag("last_value").over(Window.partitionBy("player_id").orderBy("year"))
    return yearly.withColumn("change", ratio(F.col("last_value"), before) - 1)


def careers_by_day(days: DataFrame, appearances: DataFrame, games: DataFrame) -> DataFrame:
    """`days` (player_id, date, ...) with career sums, games and distinct seasons of all earlier days.

    The sums are as in `career_totals` and `distinct_seasons`; a player
    without an earlier appearance has nulls. `days` holds a player and date once.
    """
    dated = appearances.where(F.col("date").isNotNull())
    daily = career_totals(dated.withColumn("player_id", F.struct("player_id", "date"))).select("player_id.*", *_SUMS)
    seasons = dated.select("player_id", "game_id", "date").join(games.where(F.col("season").isNotNull()).select("game_id", "season"), "game_id")
    debuts = seasons.groupBy("player_id", "season").agg(F.min("date").alias("date"))
    debuts = debuts.groupBy("player_id", "date").agg(F.count(F.lit(1)).alias("seasons"))
    marked = days.select("player_id", "date", F.struct(*days.columns).alias("_day"))
    events = daily.unionByName(debuts, allowMissingColumns=True).unionByName(marked, allowMissingColumns=True)
    earlier = Window.partitionBy("player_id").orderBy(F.unix_date("date")).rangeBetween(Window.unboundedPreceding, -1)
    sums = events.select("_day", *[F.sum(c).over(earlier).alias(c) for c in [*_SUMS, "seasons"]])
    return sums.where(F.col("_day").isNotNull()).select("_day.*", *_SUMS, "seasons")


class Backtest(NamedTuple):
    """Later valuations with the model's predictions, and R² and RMSE over them."""

    predictions: DataFrame
    metrics: DataFrame


def valuation_backtest(
    valuations: DataFrame, players: DataFrame, appearances: DataFrame, games: DataFrame, cutoff: dt.date | str = "2021-07-01"
) -> Backtest:
    """Fit the market-value model on valuations before `cutoff` and predict those from then on.

    Every valuation is described by what was known on its day. Valuations
    with an incomplete description are left out of both parts. Without
    earlier valuations the predictions are null.
    """
    codes = settle_codes(category_index(player_features(players, appearances, games)))
    known = careers_by_day(dated_values(valuations), appearances, games)
    described = known.join(players.select("player_id", *CATEGORIES, "height_in_cm"), "player_id")
    described = described.select("player_id", "date", LABEL, *CATEGORIES, "height_in_cm", *statistic_columns())
    rows = encode(described, codes).select("player_id", "date", LABEL, *[F.col(f"`{c}`") for c in MODEL_INPUTS])
    rows = checkpointed(rows.dropna())
    is_later = F.col("date") >= F.lit(cutoff).cast("date")
    earlier, later = rows.where(~is_later), rows.where(is_later)
    prediction = F.lit(None).cast("double") if earlier.isEmpty() else fit_least_squares(earlier, MODEL_INPUTS, LABEL).prediction()
    predictions = later.select("player_id", "date", LABEL, prediction.alias("prediction"))
    return Backtest(predictions, fit_metrics(predictions, LABEL))


class Forecast(NamedTuple):
    """Forecasts per player, and how far they and the last known values were off in the year itself."""

    forecasts: DataFrame
    errors: DataFrame


#: What a forecast starts from, besides an intercept.
_SIGNS = ["log_value", "trend", "age", "age_squared", "minutes", "unknown_age"]


def _signs(values: DataFrame, players: DataFrame, appearances: DataFrame, year: int) -> DataFrame:
    """Per player, the last value before `year` − 1 and the signs of its further way that were known then."""
    known_until = F.lit(dt.date(year - 1, 1, 1))
    known = values.where(F.col("date") < known_until)
    year_ago = F.max_by(LABEL, F.when(F.col("date") < F.add_months(known_until, -12), F.col("date")))
    last = known.groupBy("player_id").agg(F.max_by(LABEL, "date").alias("last_value"), year_ago.alias("_before"))
    recent = appearances.where((F.col("date") < known_until) & (F.col("date") >= F.add_months(known_until, -12)))
    played = recent.groupBy("player_id").agg(F.sum("minutes_played").alias("_minutes"))
    age = F.lit(year) - F.year("date_of_birth")
    return players.join(last, "player_id").join(played, "player_id", "left").select(
        "player_id",
        "last_value",
        F.log("last_value").alias("log_value"),
        F.coalesce(F.log(F.col("last_value") / F.col("_before")), F.lit(0.0)).alias("trend"),
        F.coalesce(age, F.lit(0)).cast("double").alias("age"),
        F.coalesce(age * age, F.lit(0)).cast("double").alias("age_squared"),
        (F.coalesce("_minutes", F.lit(0)) / 1000).alias("minutes"),
        age.isNull().cast("double").alias("unknown_age"),
    )


def _first_values(values: DataFrame, year: int) -> DataFrame:
    return values.where(F.year("date") == year).groupBy("player_id").agg(F.min_by(LABEL, "date").alias("first_value"))


def value_forecast(valuations: DataFrame, players: DataFrame, appearances: DataFrame, year: int = 2022, history: int = 4) -> Forecast:
    """The value expected at each player's first valuation in `year`, from what was known a year before it.

    The growth in logarithms is a linear function of a player's value, its
    trend, age and recent minutes, fitted on the same question for the
    `history` latest years whose answers were known by then. Without such
    answers the last value is the forecast. Only finite positive values count.
    """
    value = F.col(LABEL)
    values = checkpointed(dated_values(valuations.where((value > 0) & (value < float("inf")))))
    past = None
    for earlier in range(year - 1 - history, year - 1):
        rows = _signs(values, players, appearances, earlier).join(_first_values(values, earlier), "player_id")
        past = rows if past is None else past.union(rows)
    past = checkpointed(past.withColumn("growth", F.log(F.col("first_value") / F.col("last_value"))))
    growth = F.lit(0.0) if past.isEmpty() else fit_least_squares(past, _SIGNS, "growth").prediction()
    now = _signs(values, players, appearances, year)
    forecasts = now.select("player_id", "last_value", (F.col("last_value") * F.exp(growth)).alias("forecast"))
    off = lambda c: F.avg(F.abs(F.log(F.col(c) / F.col("first_value"))))
    errors = forecasts.join(_first_values(values, year), "player_id").agg(
        F.count(F.lit(1)).alias("players"), off("forecast").alias("forecast_error"), off("last_value").alias("last_value_error")
    )
    return Forecast(forecasts, errors)


# --- jobs over a folder of source tables -------------------------------------------------


def run_value_trends(spark: SparkSession, tables_dir: str) -> DataFrame:
    return value_trends(read_table(spark, tables_dir, "tm_valuations"))


def run_valuation_backtest(spark: SparkSession, tables_dir: str, cutoff: dt.date | str = "2021-07-01") -> DataFrame:
    tables = read_tables(spark, tables_dir, "tm_valuations", "tm_players", "tm_appearances", "tm_games")
    return valuation_backtest(*tables, cutoff).predictions


def run_value_forecast(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    return value_forecast(*read_tables(spark, tables_dir, "tm_valuations", "tm_players", "tm_appearances"), year).forecasts


def store_value_reports(spark: SparkSession, tables_dir: str, out_path: str) -> None:
    """Store the backtest and the forecasts as tables, each beside its measured errors."""
    tables = read_tables(spark, tables_dir, "tm_valuations", "tm_players", "tm_appearances", "tm_games")
    test, forecast = valuation_backtest(*tables), value_forecast(*tables[:3])
    for name, table in {
        "backtest": test.predictions, "backtest_metrics": test.metrics, "forecasts": forecast.forecasts, "forecast_errors": forecast.errors,
    }.items():
        table.write.mode("overwrite").parquet(f"{out_path}/{name}")


# --- the same result stated in SQL over the source tables, used as a test oracle ----------

VALUE_TRENDS_SQL = """
WITH v AS (
  SELECT player_id, date, max(market_value_in_gbp) AS value FROM tm_valuations
  WHERE market_value_in_gbp IS NOT NULL GROUP BY player_id, date
), y AS (
  SELECT player_id, year(date)::INTEGER AS year, count(*) AS valuations, min_by(value, date) AS first_value,
         max_by(value, date) AS last_value, max(value) AS highest_value
  FROM v GROUP BY player_id, year(date)
)
SELECT *, last_value / nullif(lag(last_value) OVER (PARTITION BY player_id ORDER BY year), 0) - 1 AS change FROM y
"""
