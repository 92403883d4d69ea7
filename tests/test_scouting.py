"""Chances, penalties, linked players and SQL by table name, against SQL, plain Python and the laws of the fit."""

from __future__ import annotations

import datetime as dt
import random

import numpy as np
import pytest
from pyspark.errors import AnalysisException
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows, sql_rows
from touchline.functions.names import normalise_name_text
from touchline.plans import finishing, master, named_tables, profiles, valuation
from touchline.sources.schemas import FD_PLAYERS, FD_SHOTS, MV_VALUES, TM_PLAYERS
from touchline.sources.tables import read_table, read_tables


def test_penalty_record(spark, sf, duck, odd, duck_odd):
    assert_same_rows(finishing.run_penalty_record(spark, sf), sql_rows(duck, finishing.PENALTY_RECORD_SQL))
    assert_same_rows(finishing.run_penalty_record(spark, odd), sql_rows(duck_odd, finishing.PENALTY_RECORD_SQL))


def test_goal_chances_are_the_most_likely_ones(spark, sf, duck):
    result = finishing.goal_probability(read_table(spark, sf, "fd_shots"))
    rows = result.shots.toPandas()
    used = sql_rows(duck, """
        SELECT count(*), count(*) FILTER (WHERE shotResult = 'Goal') FROM fd_shots
        WHERE positionX IS NOT NULL AND positionY IS NOT NULL AND NOT isnan(positionX) AND NOT isnan(positionY) AND situation <> 'Penalty'
          AND shotResult IN ('Goal', 'MissedShots', 'BlockedShot', 'SavedShot', 'ShotOnPost')""")[0]
    assert (len(rows), rows["goal"].sum()) == used
    # At the maximum, what the chances leave unexplained is unrelated to every input.
    rest = rows["goal"] - rows["probability"]
    inputs = np.column_stack([np.ones(len(rows)), rows["distance"], rows["offset"], rows["header"]])
    assert np.abs(rest @ inputs).max() < 1e-3 * rows["goal"].sum()
    given = np.where(rows["goal"], rows["probability"], 1 - rows["probability"])
    assert result.losses.first().probability_log_loss == pytest.approx(-np.log(given).mean())


def test_goal_chances_without_a_maximum(spark):
    """Made-up shots of one outcome only, and none at all."""
    row = (1, 1, None, 5, "OpenPlay", "Pass", "Head", "Goal", 0.1, 0.9, 0.5)
    chances = finishing.goal_probability(spark.createDataFrame([row, row], FD_SHOTS)).shots.collect()
    assert [c.header for c in chances] == [1, 1] and all(0 <= c.probability <= 1 for c in chances)
    assert finishing.goal_probability(spark.createDataFrame([], FD_SHOTS)).shots.count() == 0


def brute_master(ours, births, theirs, listed, year):
    """The same links by comparing every two players."""
    names = {k: normalise_name_text(name) for k, name in ours}
    left = {
        k: [p for p, name, born in theirs if names[k] and normalise_name_text(name) == names[k] and (births.get(k) is None or born is None or born == births[k])]
        for k, _ in ours
    }
    out = []
    for k, name in ours:
        found, value = left[k], None
        status = "none" if not found else "linked" if len(found) == 1 and sum(found[0] in other for other in left.values()) == 1 else "ambiguous"
        if status == "linked":
            born = next(born for p, _, born in theirs if p == found[0])
            texts = {v for n, v, age in listed if v is not None and born and normalise_name_text(n) == names[k] and abs(age - (year - born.year)) <= 1}
            value = texts.pop() if len(texts) == 1 else None
        out.append((k, name, status, found[0] if status == "linked" else None, value))
    return out


def test_player_master_equals_all_comparisons(spark, sf):
    ours, theirs, listed, pages = read_tables(spark, sf, "fd_players", "tm_players", "mv_values", "html_pages")
    births = {}
    for r in profiles.player_profiles(ours, pages).collect():
        try:
            births[r.playerID] = dt.datetime.strptime(r.birth_date[:10], "%d/%m/%Y").date()
        except ValueError:
            pass
    rows = [tuple(r) for r in ours.collect()]
    want = brute_master(
        rows, births, [(r.player_id, r.pretty_name, r.date_of_birth) for r in theirs.collect()],
        [(r.player, r.market_value, r.age) for r in listed.collect()], 2022,
    )
    assert len(births) > 50 and sum(r[2] == "linked" for r in want) > 50
    assert_same_rows(master.player_master(ours, theirs, listed, pages), want)


def test_player_master_of_namesakes(spark, sf):
    """Made-up namesakes with and without birth dates, who could be each other."""
    rng = random.Random(2)
    days = [None, dt.date(1990, 1, 1), dt.date(1991, 5, 5)]
    ours = [(k, rng.choice(["Ana Ruiz", "ANA  RUIZ", "Bo", "Cy", "", None])) for k in range(12)]
    theirs = [(100 + k, rng.choice(["Ana Ruíz", "Bo", "Dee", ""]), rng.choice(days)) for k in range(6)]
    theirs.append((200, "cy", None))
    listed = [("ANA RUIZ", "1", 32), ("bo", "5", 31), ("Bo", "5", 32), ("Bo", None, 32), ("Cy", "7", 30)]
    players = [(p, name, None, None, None, born, *[None] * 6) for p, name, born in theirs]
    tables = [
        spark.createDataFrame(ours, FD_PLAYERS), spark.createDataFrame(players, TM_PLAYERS),
        spark.createDataFrame([(n, v, age, "Attack") for n, v, age in listed], MV_VALUES), read_table(spark, sf, "html_pages").limit(0),
    ]
    assert_same_rows(master.player_master(*tables), brute_master(ours, {}, theirs, listed, 2022))


def test_sql_over_named_tables(spark, sf, duck):
    assert_same_rows(named_tables.query_tables(spark, sf), sql_rows(duck, named_tables.GOALS_BY_POSITION_SQL))
    nested = "SELECT count(*) AS n FROM (SELECT player_id FROM distinct_seasons WHERE seasons > 1) JOIN tm_players USING (player_id)"
    assert named_tables.query_tables(spark, sf, nested).first().n > 0
    for wrong in ("SELECT 1 FROM player_featurs", "SELECT no_such_column FROM tm_players"):
        with pytest.raises(AnalysisException):
            named_tables.query_tables(spark, sf, wrong)


def test_error_reports_equal_the_held_out_rows(spark, sf):
    test = valuation.run_player_valuation(spark, sf).where("split = 'test'").toPandas()
    gaps = (test[valuation.LABEL] - test["prediction"]).abs()
    summary = valuation.run_error_summary(spark, sf).first()
    assert tuple(summary) == pytest.approx((len(gaps), gaps.mean(), gaps.std(), gaps.min(), gaps.max()))
    assert valuation.run_mean_abs_error(spark, sf).first().mae == pytest.approx(gaps.mean())
    exact = valuation.run_error_quantiles(spark, sf, relative_error=0.0).first()
    ordered = sorted(gaps)
    assert tuple(exact) == pytest.approx([ordered[int(np.ceil(q * len(ordered))) - 1] for q in (0.25, 0.5, 0.75)])
    assert valuation.run_error_quantiles(spark, sf).where(F.col("q25") <= F.col("q75")).count() == 1
