"""Streaming jobs over files landed by the tests, with stops and restarts.

All shot and appearance rows below are made up for the tests.
"""

import datetime as dt
import os
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from touchline.sources.schemas import FD_GAMES
from touchline.streaming import jobs

SHOT_TYPE = pa.schema([
    ("gameID", pa.int64()), ("shooterID", pa.int64()), ("assisterID", pa.int64()), ("minute", pa.int32()),
    ("situation", pa.string()), ("lastAction", pa.string()), ("shotType", pa.string()),
    ("shotResult", pa.string()), ("xGoal", pa.float64()), ("positionX", pa.float64()), ("positionY", pa.float64()),
])

APPEARANCE_TYPE = pa.schema([
    ("appearance_id", pa.string()), ("game_id", pa.int64()), ("player_id", pa.int64()), ("date", pa.date32()),
    ("competition_id", pa.string()), ("goals", pa.int32()), ("assists", pa.int32()),
    ("minutes_played", pa.int32()), ("yellow_cards", pa.int32()), ("red_cards", pa.int32()),
])


def shot(game, shooter, result, x=0.5):
    return (game, shooter, None, 10, "OpenPlay", "Pass", "Head", result, 0.2, x, 0.5)


def land(folder, name, rows, schema):
    os.makedirs(folder, exist_ok=True)
    table = pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema)
    pq.write_table(table, os.path.join(folder, name))


@pytest.fixture()
def place():
    root = tempfile.mkdtemp(prefix="touchline-stream-")
    return {k: os.path.join(root, k) for k in ("landing", "table", "checkpoint", "quarantine")}


def test_counts_survive_restarts(spark, place):
    land(place["landing"], "a.parquet", [shot(1, 7, "Goal"), shot(1, 7, "SavedShot"), shot(1, 8, None)], SHOT_TYPE)
    jobs.stream_shot_counts(spark, place["landing"], place["table"], place["checkpoint"])
    land(place["landing"], "b.parquet", [shot(2, 7, "Goal"), shot(2, 7, "Goal")], SHOT_TYPE)
    land(place["landing"], "c.parquet", [shot(3, 9, "goal")], SHOT_TYPE)
    jobs.stream_shot_counts(spark, place["landing"], place["table"], place["checkpoint"], max_files_per_trigger=1)
    jobs.stream_shot_counts(spark, place["landing"], place["table"], place["checkpoint"])
    got = {r["shooterID"]: (r["shots"], r["goals"]) for r in jobs.shot_counts_table(place["table"]).read(spark).collect()}
    assert got == {7: (4, 3), 8: (1, 0), 9: (1, 0)}


def test_ingest_stores_each_row_once(spark, place):
    rows = [shot(1, 7, "Goal"), shot(1, 7, "Goal"), shot(2, 8, "Goal", float("nan"))]
    land(place["landing"], "a.parquet", rows[:2], SHOT_TYPE)
    jobs.ingest_shot_stream(spark, place["landing"], place["table"], place["checkpoint"])
    jobs.ingest_shot_stream(spark, place["landing"], place["table"], place["checkpoint"])
    land(place["landing"], "b.parquet", rows[2:], SHOT_TYPE)
    jobs.ingest_shot_stream(spark, place["landing"], place["table"], place["checkpoint"])
    assert spark.read.parquet(place["table"]).count() == 3


def test_dedup_across_runs(spark, place):
    land(place["landing"], "a.parquet", [shot(1, 7, "Goal", float("nan")), shot(1, 7, "Goal", float("nan"))], SHOT_TYPE)
    jobs.stream_shot_dedup(spark, place["landing"], place["table"], place["checkpoint"])
    land(place["landing"], "b.parquet", [shot(1, 7, "Goal", float("nan")), shot(1, 7, "Goal ", float("nan")),
                                         shot(1, 7, "Goal", -0.0), shot(1, 7, "Goal", 0.0)], SHOT_TYPE)
    jobs.stream_shot_dedup(spark, place["landing"], place["table"], place["checkpoint"])
    assert spark.read.parquet(place["table"]).count() == 3


def test_dedup_state_is_kept_on_disk(spark, place):
    """Seen rows are in RocksDB, not in executor memory; other streams of the session keep their store."""
    land(place["landing"], "a.parquet", [shot(1, 7, "Goal"), shot(1, 7, "Goal")], SHOT_TYPE)
    store = spark.conf.get(jobs.STATE_STORE, None)
    query = jobs.stream_shot_dedup(spark, place["landing"], place["table"], place["checkpoint"])
    assert any(name.startswith("rocksdb") for name in query.lastProgress.stateOperators[0].customMetrics)
    assert spark.conf.get(jobs.STATE_STORE, None) == store


def test_goal_windows_take_late_rows(spark, place):
    games = spark.createDataFrame(
        [(1, 5, 2020, dt.datetime(2020, 1, 5, 15), 1, 2, 0, 0), (2, 5, 2020, dt.datetime(2020, 1, 12, 15), 1, 2, 0, 0),
         (3, 5, 2020, None, 1, 2, 0, 0)],
        FD_GAMES,
    )
    land(place["landing"], "a.parquet", [shot(2, 7, "Goal"), shot(3, 7, "Goal"), shot(4, 7, "Goal")], SHOT_TYPE)
    jobs.stream_goal_windows(spark, place["landing"], games, place["table"], place["checkpoint"])
    land(place["landing"], "b.parquet", [shot(1, 7, "Goal"), shot(2, 8, "Missed")], SHOT_TYPE)
    jobs.stream_goal_windows(spark, place["landing"], games, place["table"], place["checkpoint"])
    got = {(r["leagueID"], r["day"]): (r["shots"], r["goals"])
           for r in jobs.goal_windows_table(place["table"]).read(spark).collect()}
    assert got == {(5, dt.date(2020, 1, 5)): (1, 1), (5, dt.date(2020, 1, 12)): (2, 1)}


def test_goal_windows_go_on_from_the_stored_counts(spark, place):
    """No state store is opened per shuffle partition and batch, and a day's count goes on after a restart."""
    games = spark.createDataFrame([(k, 5, 2020, dt.datetime(2020, 1, 5, 12 + k), 1, 2, 0, 0) for k in (1, 2)], FD_GAMES)
    for name, rows in {"a": [shot(1, 7, "Goal"), shot(2, 7, None)], "b": [shot(1, 7, "Goal")], "c": [shot(2, 8, "goal")]}.items():
        land(place["landing"], f"{name}.parquet", rows, SHOT_TYPE)
        query = jobs.stream_goal_windows(spark, place["landing"], games, place["table"], place["checkpoint"])
        assert len(query.lastProgress.stateOperators) == 0
    got = jobs.goal_windows_table(place["table"]).read(spark).collect()
    assert [tuple(r) for r in got] == [(5, dt.date(2020, 1, 5), 4, 2)]


def test_upsert_latest_delivery_wins(spark, place):
    def app(aid, goals):
        return (aid, 1, 2, dt.date(2020, 1, 1), "PRA", goals, 0, 90, 0, 0)

    land(place["landing"], "0001.parquet", [app("1_2", 1), app("1_3", 0), app("1_2", 2), app(None, 5)],
         APPEARANCE_TYPE)
    land(place["landing"], "0002.parquet", [app("1_3", 4)], APPEARANCE_TYPE)
    jobs.appearance_upsert(spark, place["landing"], place["table"], place["quarantine"], place["checkpoint"])
    land(place["landing"], "0003.parquet", [app("1_2", 7), app("1_2", 7)], APPEARANCE_TYPE)
    jobs.appearance_upsert(spark, place["landing"], place["table"], place["quarantine"], place["checkpoint"],
                           max_files_per_trigger=1)
    got = {r["appearance_id"]: r["goals"] for r in jobs.appearances_table(place["table"]).read(spark).collect()}
    assert got == {"1_2": 7, "1_3": 4}
    assert spark.read.parquet(place["quarantine"]).count() == 1


def test_upsert_does_not_depend_on_batches(spark, place):
    """part-10 arrives after part-9, though its name sorts first."""
    def app(aid, goals):
        return (aid, 1, 2, dt.date(2020, 1, 1), "PRA", goals, 0, 90, 0, 0)

    for folder, names in {"landing": ["part-9", "part-10"], "several": ["arrival-1/part-9", "arrival-1/part-10", "arrival-0/part-11"]}.items():
        landing = f"{place['landing']}-{folder}"
        for k, name in enumerate(names):
            path = os.path.join(landing, name)
            land(os.path.dirname(path), os.path.basename(path), [app("1_2", k)], APPEARANCE_TYPE)
            os.utime(path, (1_600_000_000 + k, 1_600_000_000 + k))
        for files in (None, 1):
            out = [f"{place[k]}-{folder}-{files}" for k in ("table", "quarantine", "checkpoint")]
            jobs.appearance_upsert(spark, landing, *out, max_files_per_trigger=files)
            assert [r["goals"] for r in jobs.appearances_table(out[0]).read(spark).collect()] == [1]
