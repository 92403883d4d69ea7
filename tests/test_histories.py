"""Values over time against SQL, plain Python over the whole tables, and the laws of a fair test."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sql_rows
from touchline.plans import histories
from touchline.plans.valuation import LABEL
from touchline.sources.tables import read_table, read_tables

#: Every valuation with what was known of the player's career on its day.
KNOWN_SQL = """
WITH v AS (
  SELECT player_id, date, max(market_value_in_gbp) AS value FROM tm_valuations WHERE market_value_in_gbp IS NOT NULL GROUP BY ALL
)
SELECT v.player_id, v.date, v.value, sum(a.goals), sum(a.assists), sum(a.minutes_played), sum(a.yellow_cards), sum(a.red_cards),
       CASE WHEN count(a.player_id) > 0 THEN count(a.game_id) END,
       (SELECT nullif(count(DISTINCT g.season), 0) FROM tm_appearances b JOIN tm_games g ON g.game_id = b.game_id
        WHERE b.player_id = v.player_id AND b.date < v.date)
FROM v LEFT JOIN tm_appearances a ON a.player_id = v.player_id AND a.date < v.date GROUP BY ALL
"""


def test_value_trends(spark, sf, duck, odd, duck_odd):
    assert_same_rows(histories.run_value_trends(spark, sf), sql_rows(duck, histories.VALUE_TRENDS_SQL))
    assert_same_rows(histories.run_value_trends(spark, odd), sql_rows(duck_odd, histories.VALUE_TRENDS_SQL))


def test_careers_as_known_on_the_day(spark, sf, duck):
    valuations, appearances, games = read_tables(spark, sf, "tm_valuations", "tm_appearances", "tm_games")
    known = histories.careers_by_day(histories.dated_values(valuations), appearances, games)
    assert_same_rows(known, sql_rows(duck, KNOWN_SQL))


def test_backtest_knows_nothing_later(spark, sf):
    tables = read_tables(spark, sf, "tm_valuations", "tm_players", "tm_appearances", "tm_games")
    result = histories.valuation_backtest(*tables)
    rows = {(r.player_id, r.date): r for r in result.predictions.collect()}
    assert len(rows) > 100
    # Later values change no prediction.
    changed = tables[0].withColumn(LABEL, F.when(F.col("date") >= "2021-07-01", F.col(LABEL) * 3 + 1).otherwise(F.col(LABEL)))
    again = {(r.player_id, r.date): r.prediction for r in histories.valuation_backtest(changed, *tables[1:]).predictions.collect()}
    assert again.keys() == rows.keys()
    assert all(again[k] == pytest.approx(rows[k].prediction) for k in rows)
    label = np.array([r[LABEL] for r in rows.values()])
    error = label - np.array([r.prediction for r in rows.values()])
    metrics = result.metrics.first()
    assert metrics.rmse == pytest.approx(np.sqrt((error**2).mean()))
    assert metrics.r2 == pytest.approx(1 - (error**2).sum() / ((label - label.mean()) ** 2).sum())
    first = histories.valuation_backtest(*tables, cutoff="2000-01-01").predictions
    assert first.count() > len(rows) and first.where("prediction IS NOT NULL").count() == 0


def test_forecasts_beat_the_last_value(spark, data_root):
    folder = f"{data_root}/sf0.1"
    tables = read_tables(spark, folder, "tm_valuations", "tm_players", "tm_appearances")
    result = histories.value_forecast(*tables)
    errors = result.errors.first()
    assert errors.players > 1000
    assert errors.forecast_error < 0.9 * errors.last_value_error
    forecasts = {r.player_id: r.forecast for r in result.forecasts.collect()}
    assert min(forecasts.values()) > 0
    known = tables[0].where("date < '2021-01-01'"), tables[1], tables[2].where("date < '2021-01-01'")
    again = {r.player_id: r.forecast for r in histories.value_forecast(*known).forecasts.collect()}
    assert again == pytest.approx(forecasts)


def test_forecast_without_history(spark, sf):
    valuations, players, appearances = read_tables(spark, sf, "tm_valuations", "tm_players", "tm_appearances")
    first = histories.value_forecast(valuations, players, appearances, year=2016).forecasts
    assert first.count() > 0
    assert first.where("forecast <> last_value").count() == 0


def test_stored_reports(spark, sf, tmp_path):
    histories.store_value_reports(spark, sf, str(tmp_path))
    assert spark.read.parquet(str(tmp_path / "backtest_metrics")).first().rows == spark.read.parquet(str(tmp_path / "backtest")).count()
    assert read_table(spark, sf, "tm_players").count() >= spark.read.parquet(str(tmp_path / "forecasts")).count() > 0
