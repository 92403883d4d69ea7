"""Finishing reports and market-value parsing against their SQL statements."""

import pytest

from tests.conftest import assert_same_rows, sql_rows
from touchline.plans import directory as D
from touchline.plans import features as FT
from touchline.plans import finishing as FN

CASES = [
    (FN.run_situation_conversion, FN.SITUATION_CONVERSION_SQL),
    (FN.run_xg_calibration, FN.XG_CALIBRATION_SQL),
    (FN.run_player_form, FN.PLAYER_FORM_SQL),
    (FN.run_assist_pairs, FN.ASSIST_PAIRS_SQL),
    (D.run_market_value_numbers, D.MARKET_VALUE_NUMBERS_SQL),
    (FN.run_goal_timing, FN.GOAL_TIMING_SQL),
    (FN.run_shot_geometry, FN.SHOT_GEOMETRY_SQL),
    (FT.run_season_form_change, FT.SEASON_FORM_CHANGE_SQL),
    (FN.run_assist_dependence, FN.ASSIST_DEPENDENCE_SQL),
    (FN.run_shooter_consistency, FN.SHOOTER_CONSISTENCY_SQL),
    (FT.run_competition_scoring, FT.COMPETITION_SCORING_SQL),
    (FN.run_season_shot_conversion, FN.SEASON_SHOT_CONVERSION_SQL),
]


def test_valuation_error_by_position_matches_scores(spark, sf):
    import math

    from touchline.plans import valuation as V

    features = V.run_features(spark, sf)
    errors = {}
    positions = {r["player_id"]: r["position"] for r in V.training_rows(features).collect()}
    for r in V.absolute_error(features).collect():
        errors.setdefault(positions[r["player_id"]], []).append(r["prediction"] - r["market_value_in_gbp"])
    got = {r["position"]: r for r in V.valuation_error_by_position(features).collect()}
    assert set(got) == set(errors)
    for pos, errs in errors.items():
        row = got[pos]
        assert row["rows"] == len(errs)
        assert math.isclose(row["mae"], sum(abs(e) for e in errs) / len(errs), rel_tol=1e-9)
        assert math.isclose(row["rmse"], math.sqrt(sum(e * e for e in errs) / len(errs)), rel_tol=1e-9)
        assert math.isclose(row["bias"], sum(errs) / len(errs), rel_tol=1e-6, abs_tol=1e-3)


def test_directory_reconciled_matches_brute_force(spark, sf):
    import datetime as dt

    import pyarrow.parquet as pq

    from touchline.functions.names import normalise_name_text

    fd = pq.read_table(f"{sf}/fd_players.parquet").to_pylist()
    tm = pq.read_table(f"{sf}/tm_players.parquet").to_pylist()
    mv_rows = {tuple(r.values()) for r in pq.read_table(f"{sf}/mv_values.parquet").to_pylist()}
    numbers = {(r["player"], r["market_value"]): (r["value"], r["form"])
               for r in D.run_market_value_numbers(spark, sf).collect()}
    listed = {}
    for player, value, age, position in mv_rows:
        key = normalise_name_text(player) if player is not None else None
        if key:
            listed.setdefault(key, []).append(numbers[(player, value)])
    want = []
    for p in fd:
        kp = normalise_name_text(p["name"]) if p["name"] is not None else None
        for t in tm:
            kt = normalise_name_text(t["pretty_name"]) if t["pretty_name"] is not None else None
            if kp and kp == kt:
                dob = t["date_of_birth"]
                base = (p["playerID"], t["player_id"], kp, dob, None if dob is None else 2022 - dob.year)
                for v in listed.get(kp, [(None, None)]):
                    want.append(base + v)
    got = [(r["playerID"], r["player_id"], r["match_key"], r["date_of_birth"], r["age"], r["listed_value"],
            r["listed_form"]) for r in D.run_directory_reconciled(spark, sf, as_of=dt.date(2022, 6, 1)).collect()]
    assert sorted(got, key=str) == sorted(want, key=str)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), sql_rows(duck, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), sql_rows(duck_odd, sql))


def test_market_value_forms(spark):
    # Made-up values in every form the list uses.
    rows = spark.createDataFrame(
        [("a", "1250000"), ("b", "1,250,000"), ("c", "€1.25m"), ("d", "€800k"), ("e", "1250000.0"),
         ("f", ""), ("g", "-"), ("h", None), ("i", "n/a")],
        "player string, market_value string",
    ).selectExpr("player", "market_value", "1 AS age", "'x' AS position")
    got = {r["player"]: (r["value"], r["form"]) for r in D.market_value_numbers(rows).collect()}
    assert got == {
        "a": (1250000.0, "plain"), "b": (1250000.0, "grouped"), "c": (1250000.0, "millions"),
        "d": (800000.0, "thousands"), "e": (1250000.0, "decimal"), "f": (None, "missing"),
        "g": (None, "missing"), "h": (None, "missing"), "i": (None, "unparsed"),
    }
