"""Small worked examples with hand-computed results, including odd rows.

All players, matches and values below are made up for the tests.
"""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F
from touchline.operators import moments
from touchline.plans import directory as D
from touchline.plans import features as FT
from touchline.plans import finishing
from touchline.plans import spatial as P
from touchline.sources.schemas import FD_GAMES, FD_PLAYERS, FD_SHOTS, MV_VALUES, TM_APPEARANCES, TM_GAMES, TM_PLAYERS


def _ts(s):
    return dt.datetime.fromisoformat(s)


def _shot(game, shooter, result, kind, x, y):
    return (game, shooter, None, 10, "OpenPlay", "Pass", kind, result, 0.1, x, y)


@pytest.fixture(scope="module")
def event_data(spark):
    players = spark.createDataFrame(
        [(1, "Ana Ruiz"), (2, "Bo Lind"), (3, "Cy Diaz"), (4, "José Mora")], FD_PLAYERS
    )
    games = spark.createDataFrame(
        [(10, 1, 2019, _ts("2020-01-05 15:00:00"), 1, 2, 0, 0), (11, 1, 2019, _ts("2020-02-09 18:30:00"), 1, 2, 0, 0)],
        FD_GAMES,
    )
    shots = spark.createDataFrame(
        [
            _shot(10, 1, "Goal", "LeftFoot", 0.9, 0.5),
            _shot(10, 1, "SavedShot", "Head", 0.8, 0.6),
            _shot(11, 1, "Goal", "Head", 0.7, 0.4),
            _shot(99, 1, "Goal", "Head", 0.5, 0.5),
            _shot(10, 2, "MissedShots", "RightFoot", 0.6, 0.3),
            _shot(10, 2, "MissedShots", "RightFoot", 0.6, 0.3),
            _shot(11, 3, None, "LeftFoot", 0.1, 0.5),
            _shot(11, 9, "Goal", "Head", 0.9, 0.5),
            _shot(11, 1, "goal", "Head", 0.7, 0.4),
            _shot(11, 1, "Goal ", "Head", 0.7, 0.4),
        ],
        FD_SHOTS,
    )
    return shots, players, games


def test_ellipse_of_worked_example(spark):
    shots = spark.createDataFrame(
        [_shot(10, 1, "Goal", "LeftFoot", 0.9, 0.5), _shot(10, 1, "SavedShot", "Head", 0.8, 0.6),
         _shot(11, 1, "Goal", "Head", 0.7, 0.4), _shot(10, 2, "MissedShots", "RightFoot", 0.6, 0.3),
         _shot(10, 2, "MissedShots", "RightFoot", 0.6, 0.3), _shot(11, 3, None, "LeftFoot", 0.1, 0.5),
         _shot(11, 4, None, "LeftFoot", None, 0.5)],
        FD_SHOTS,
    )
    rows = {r["shooterID"]: r for r in P.confidence_ellipse(shots).collect()}
    one = rows[1]
    assert one["n"] == 3
    assert one["centre_x"] == pytest.approx(0.84)
    assert one["centre_y"] == pytest.approx(0.34)
    assert one["rho"] == pytest.approx(0.5)
    assert one["radius_x"] == pytest.approx(1.224745, abs=1e-6)
    assert one["radius_y"] == pytest.approx(0.707107, abs=1e-6)
    assert one["scale_x"] == pytest.approx(0.315)
    assert one["scale_y"] == pytest.approx(0.204)
    assert rows[2]["rho"] is None and rows[2]["radius_x"] is None
    assert rows[3]["n"] == 1 and rows[3]["rho"] is None and rows[3]["scale_x"] is None
    assert rows[3]["centre_x"] == pytest.approx(0.105)
    assert rows[4]["n"] == 0 and rows[4]["centre_x"] is None
    outline = {r["i"]: r for r in P.outline_points(P.confidence_ellipse(shots), ["shooterID"], 100).collect()
               if r["shooterID"] == 1}
    assert len(outline) == 100
    assert outline[0]["x"] == pytest.approx(1.112798, abs=1e-6)
    assert outline[0]["y"] == pytest.approx(0.516669, abs=1e-6)


def test_outline_points_lie_at_three_sigma(spark, event_data):
    shots = event_data[0]
    m = {r["shooterID"]: r for r in P.moments(shots, ["shooterID"], P.pitch_x(shots["positionX"]),
                                               P.pitch_y(shots["positionY"])).collect()}
    pts = P.ellipse_outline(shots).collect()
    assert pts
    for p in pts:
        s = m[p["shooterID"]]
        dx, dy = p["x"] - s["mean_x"], p["y"] - s["mean_y"]
        det = s["var_x"] * s["var_y"] - s["cov_xy"] ** 2
        d2 = (s["var_y"] * dx * dx - 2 * s["cov_xy"] * dx * dy + s["var_x"] * dy * dy) / det
        assert math.sqrt(d2) == pytest.approx(3.0, rel=1e-6)


def test_correlation_is_null_where_undefined(spark):
    shots = spark.createDataFrame(
        [_shot(1, 5, "Goal", "Head", 0.5, 0.5), _shot(1, 5, "Goal", "Head", 0.5, 0.7),
         _shot(1, 6, "Goal", "Head", float("nan"), 0.5), _shot(1, 6, "Goal", "Head", None, 0.5),
         _shot(1, 7, "Goal", "Head", 0.1, 0.2), _shot(1, 7, "Goal", "Head", 0.2, 0.4),
         _shot(1, 7, "Goal", "Head", 0.3, 0.6)],
        FD_SHOTS,
    )
    rows = {r["shooterID"]: r for r in P.position_correlation(shots).collect()}
    assert rows[5]["n"] == 2 and rows[5]["rho"] is None
    assert rows[6]["n"] == 0 and rows[6]["rho"] is None
    assert rows[7]["rho"] == pytest.approx(1.0)


def test_shot_map_job_parts(spark, sf):
    import math
    import tempfile

    out = tempfile.mkdtemp(prefix="touchline-map-")
    parts = P.shot_map_job(spark, sf, shooter_id=1, out_path=out)
    points = parts.points.collect()
    outline = parts.outline.orderBy("i").collect()
    assert len(outline) == 100 and [r["i"] for r in outline] == list(range(100))
    assert parts.table.columns == ["name", "date", "shotResult", "shotType"]
    assert parts.table.count() == len(points)
    first = points[0]
    t = 2 * math.pi * 7 / 100
    a, b = first["radius_x"] * math.cos(t), first["radius_y"] * math.sin(t)
    assert outline[7]["x"] == pytest.approx(first["centre_x"] + first["scale_x"] * (a - b) / math.sqrt(2))
    assert spark.read.parquet(f"{out}/outline").count() == 100


def test_shot_map_keeps_points_without_ellipse(event_data):
    rows = P.shot_map(*event_data, shooter_id=3).collect()
    assert len(rows) == 1
    assert rows[0]["n"] == 1 and rows[0]["rho"] is None and rows[0]["x"] == pytest.approx(0.105)


@pytest.fixture(scope="module")
def market_data(spark):
    tm = spark.createDataFrame(
        [
            (101, "Ana Ruiz", None, "Spain", "Spain", dt.date(1990, 12, 31), "Attack", "Centre-Forward", "Left", 170,
             1000000.0, 2000000.0),
            (102, "Bo Lind", None, "Sweden", "Sweden", dt.date(1995, 6, 15), "Defender", "Centre-Back", "Right", 188,
             None, 500000.0),
            (103, "Bo Lind", None, "Norway", "Norway", dt.date(2000, 1, 1), "Midfield", "Central Midfield", "Right",
             180, 300000.0, None),
            (104, "Jose Mora", None, "Spain", "Spain", dt.date(1998, 3, 3), "Attack", "Left Winger", None, 175,
             200000.0, 250000.0),
            (105, "Di Kern", None, "Spain", "Spain", dt.date(1990, 12, 31), "Goalkeeper", None, "Both", 190,
             100000.0, 100000.0),
        ],
        TM_PLAYERS,
    )
    mv = spark.createDataFrame(
        [("Ana Ruiz", "1100000", 31, "Attack"), ("Cy Diaz", "700000", 30, "Attack"), ("Ed Voss", "50000", 20, "Attack")],
        MV_VALUES,
    )
    return tm, mv


def test_player_directory_worked_example(spark, event_data, market_data):
    players = event_data[1]
    tm, mv = market_data
    got = D.player_directory(players, tm, mv, as_of="2022-01-01").collect()
    assert [r["market_value"] for r in got[:2]] in (["700000", "50000"], ["50000", "700000"])
    assert all(r["playerID"] is None and r["name"] is None for r in got[:2])
    rest = sorted((tuple(r) for r in got[2:]), key=str)
    assert rest == sorted([
        (1, "Ana Ruiz", "Spain", dt.date(1990, 12, 31), 32, "Attack", "Left", "1100000"),
        (2, "Bo Lind", "Sweden", dt.date(1995, 6, 15), 27, "Defender", "Right", None),
        (2, "Bo Lind", "Norway", dt.date(2000, 1, 1), 22, "Midfield", "Right", None),
    ], key=str)


def test_top_rows_and_unmatched_values(spark, event_data, market_data):
    players = event_data[1]
    tm, mv = market_data
    top = D.directory_top_rows(D.player_directory(players, tm, mv, as_of="2022-01-01"), 3).collect()
    assert [r["position_in_list"] for r in top] == [1, 2, 3]
    assert [r["market_value"] for r in top[:2]] == ["50000", "700000"]
    nulls = spark.createDataFrame([(None, "5", 1, "x")], MV_VALUES)
    unmatched = D.unmatched_market_values(mv.unionByName(nulls), players).collect()
    assert sorted((r["player"] or "", r["market_value"]) for r in unmatched) == [("", "5"), ("Ed Voss", "50000")]


def test_features_worked_example(spark, market_data):
    tm = market_data[0]
    games = spark.createDataFrame(
        [(1, "PRA", 2019, "1", dt.date(2019, 9, 1), 1, 2, 0, 0), (2, "PRA", 2019, "2", dt.date(2019, 9, 8), 1, 2, 0, 0),
         (3, "PRA", 2020, "1", dt.date(2020, 9, 1), 1, 2, 0, 0)],
        TM_GAMES,
    )

    def app(player, game, goals, assists, minutes, yellow, red):
        return (f"{game}_{player}", game, player, dt.date(2020, 1, 1), "PRA", goals, assists, minutes, yellow, red)

    apps = spark.createDataFrame(
        [app(101, 1, 2, 0, 90, 1, 0), app(101, 2, 0, 1, 60, 0, 0), app(101, 3, 1, 1, 90, 0, 1),
         app(101, 9, 1, 0, 40, 0, 0), app(102, 1, 0, 0, 90, 1, 0), app(102, None, 1, 0, 30, 0, 0),
         app(103, 3, 0, 1, 45, 0, 0), app(104, 3, None, 0, 10, 0, 0), app(105, None, 0, 0, 90, 0, 0)],
        TM_APPEARANCES,
    )
    got = {r["player_id"]: r for r in FT.player_features(tm, apps, games).collect()}
    assert sorted(got) == [101, 102, 103, 104]
    assert [got[101][c] for c in FT.STATISTICS] == [4, 1.0, 0.25, 0.25, 70.0, 2, 0.5, 2.0]
    assert [got[102][c] for c in FT.STATISTICS] == [1, 1.0, 1.0, 0.0, 120.0, 0, 0.0, 1.0]
    assert [got[103][c] for c in FT.STATISTICS] == [0, 0.0, 0.0, 0.0, 45.0, 1, 1.0, 1.0]
    assert [got[104][c] for c in FT.STATISTICS] == [None, None, 0.0, 0.0, 10.0, 0, 0.0, 1.0]


def test_name_dictionary_last_name_wins(spark):
    rows = spark.createDataFrame([(1, "A", 0), (2, "B", 1), (1, "C", 2), (3, None, 3), (3, "D", 4), (4, "E", 5),
                                  (4, None, 6)], "playerID long, name string, file_position long")
    got = {r["playerID"]: (r["name"], r["first_seen"]) for r in D.name_dictionary(rows).collect()}
    assert got == {1: ("C", 0), 2: ("B", 1), 3: ("D", 3), 4: (None, 5)}


def test_outline_of_every_ellipse_on_a_map(spark):
    rows = [(k, k + n / 10, 2.0 * k + n % 2) for k in (1, 2) for n in range(6)]
    points = spark.createDataFrame(rows, "shooterID long, x double, y double")
    ellipses = moments.confidence_ellipses(points, ["shooterID"], F.col("x"), F.col("y"))
    outline = P.shot_map_outline(points.join(ellipses, "shooterID"), 10).collect()
    assert len(outline) == 20 and len({r.ellipse for r in outline}) == 2


def test_shots_beyond_the_goal_line_have_no_negative_angle(spark):
    rows = [(1, 1.02, 0.2, "Goal"), (2, 0.9, 0.5, "SavedShot")]
    shots = spark.createDataFrame(rows, "shooterID long, positionX double, positionY double, shotResult string")
    got = {r.shooterID: r for r in finishing.shot_geometry(shots).collect()}
    assert got[1].mean_angle_deg == 0 and abs(got[1].mean_distance_m - 20.4) < 1e-9
    assert abs(got[2].mean_angle_deg - 2 * math.degrees(math.atan(3.66 / 10.5))) < 1e-9


def test_single_point_is_its_own_centre(spark):
    points = spark.createDataFrame([(1, 2.0, 3.0), (2, None, 3.0)], "k int, x double, y double")
    rows = moments.confidence_ellipses(points, ["k"], F.col("x"), F.col("y")).orderBy("k").collect()
    assert [(r.n, r.centre_x, r.centre_y, r.rho, r.scale_x) for r in rows] == [(1, 2.0, 3.0, None, None), (0, None, None, None, None)]
