"""Structured Streaming jobs over arriving files.

Rows arrive as files in a landing folder (Parquet by default, with the
declared schema of their source). Every job keeps its progress and its
state in a checkpoint folder, so it can be stopped anywhere and restarted:
the restart resumes after the last committed batch, and a batch that was
cut off is replayed with the same id and the same input.

* Appends go to Spark's file sink, which commits each batch's files in
  its own log and so stores every row exactly once.
* Running aggregates are streaming aggregations in update mode; each batch
  emits the current values of the keys it changed, stored with
  `KeyedTable` (latest batch wins), so replays rewrite the same rows.
* Match-day windows are counted batch by batch and added up in the stored
  table, which is their state: a replayed batch replaces what it added.
* Deduplication keeps the rows seen so far as streaming state.

Long-lived state grows with the number of keys. Shooters and players are
few. Distinct shot rows are nearly as many as the shots, so deduplication
keeps them in the RocksDB state store, on local disk and in the checkpoint
instead of executor memory, unless the session names another
(`spark.sql.streaming.stateStore.providerClass`).
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from touchline.functions.columns import is_goal
from touchline.plans.features import career_totals
from touchline.sources.schemas import FD_SHOTS, TM_APPEARANCES, TM_PLAYERS
from touchline.streaming.keyed_table import KeyedTable

#: Where a row stands in the sequence of deliveries: arrival, then part, then row.
POSITION = T.StructType([
    T.StructField("_arrival", T.LongType()),
    T.StructField("_part", T.StructType([T.StructField("length", T.IntegerType()), T.StructField("name", T.StringType())])),
    T.StructField("_row", T.LongType()),
])


def file_stream(
    spark: SparkSession,
    landing: str,
    schema: T.StructType,
    max_files_per_trigger: int | None = None,
    with_position: bool = False,
) -> DataFrame:
    """Rows of the Parquet files arriving in `landing`, with the declared schema.

    Files are taken oldest first, from subfolders too. With `with_position`
    every row carries its `POSITION`. A delivery of several files lands in a
    folder `arrival-<n>` and counts as arrival n, its parts in the order of
    their numbers; any other file arrives when it was last written. One
    landing folder takes deliveries of one kind.
    """
    reader = spark.readStream.schema(schema).format("parquet").option("recursiveFileLookup", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    stream = reader.load(landing)
    if with_position:
        path = F.col("_metadata.file_path")
        numbered = F.regexp_extract(path, r"/arrival-([0-9]+)/[^/]*$", 1).try_cast("long")
        written = F.unix_micros(F.col("_metadata.file_modification_time"))
        stream = stream.select(
            *[F.col(f.name) for f in schema.fields],
            F.coalesce(numbered, written).alias("_arrival"),
            # A longer name of the same form has the higher number: part-10 follows part-9.
            F.struct(F.length(path).alias("length"), path.alias("name")).alias("_part"),
            F.col("_metadata.row_index").alias("_row"),
        )
    return stream


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


@contextmanager
def _state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Streams started inside keep their state in RocksDB, if the session names no state store.

    A stream that has a checkpoint goes on with the store it began with.
    """
    if spark.conf.get(STATE_STORE, None):
        yield
        return
    spark.conf.set(STATE_STORE, ROCKSDB)
    try:
        yield
    finally:
        spark.conf.unset(STATE_STORE)


def _finish(writer, checkpoint: str, available_now: bool) -> StreamingQuery:
    writer = writer.option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    query = writer.start()
    if available_now:
        query.awaitTermination()
    return query


def ingest_shot_stream(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Append arriving shot files to a Parquet table, each row exactly once."""
    stream = file_stream(spark, landing, FD_SHOTS, max_files_per_trigger)
    writer = stream.writeStream.format("parquet").option("path", table).outputMode("append")
    return _finish(writer, checkpoint, available_now)


SHOT_COUNTS = T.StructType([
    T.StructField("shooterID", T.LongType()),
    T.StructField("shots", T.LongType()),
    T.StructField("goals", T.LongType()),
])


def shot_counts_table(path: str) -> KeyedTable:
    return KeyedTable(path, ("shooterID",), SHOT_COUNTS)


def stream_shot_counts(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Keep per-shooter shot and goal counts current as shots arrive."""
    stream = file_stream(spark, landing, FD_SHOTS, max_files_per_trigger)
    counts = stream.groupBy("shooterID").agg(
        F.count(F.lit(1)).alias("shots"),
        F.count_if(is_goal()).alias("goals"),
    )
    store = shot_counts_table(table)
    writer = counts.writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: store.write_and_compact(batch, batch_id)
    )
    return _finish(writer, checkpoint, available_now)


GOAL_WINDOWS = T.StructType([
    T.StructField("leagueID", T.IntegerType()),
    T.StructField("day", T.DateType()),
    T.StructField("shots", T.LongType()),
    T.StructField("goals", T.LongType()),
])


def goal_windows_table(path: str) -> KeyedTable:
    return KeyedTable(path, ("leagueID", "day"), GOAL_WINDOWS, totals=True)


def goal_windows(shots: DataFrame, games: DataFrame) -> DataFrame:
    """Shots and goals per league and match day, of the games with a known kick-off.

    Shots are counted per game first, so that the join with the games meets
    one row per game and not every shot.
    """
    per_game = shots.groupBy("gameID").agg(F.count(F.lit(1)).alias("shots"), F.count_if(is_goal()).alias("goals"))
    kickoffs = games.where(F.col("date").isNotNull()).select("gameID", "leagueID", "date")
    windows = kickoffs.join(per_game, "gameID").groupBy(
        "leagueID", F.window("date", "1 day").alias("match_day")
    ).agg(F.sum("shots").alias("shots"), F.sum("goals").alias("goals"))
    return windows.select("leagueID", F.to_date(F.col("match_day.start")).alias("day"), "shots", "goals")


def stream_goal_windows(
    spark: SparkSession, landing: str, games: DataFrame, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Shots and goals per league and match day, late shots included.

    Each shot takes its kick-off from the static games table and is counted
    in the one-day event-time window of that kick-off. A batch stores what it
    adds to its windows, so a shot arriving however late still updates its
    day, and a restart goes on from the stored counts. Start with a new table
    and checkpoint if they come from a version that stored each day's count.
    """
    stream = file_stream(spark, landing, FD_SHOTS, max_files_per_trigger)
    store = goal_windows_table(table)
    writer = stream.select("gameID", "shotResult").writeStream.foreachBatch(
        lambda batch, batch_id: store.write_and_compact(goal_windows(batch, games), batch_id)
    )
    return _finish(writer, checkpoint, available_now)


def stream_shot_dedup(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Store each distinct shot row once, however far apart its copies arrive.

    Rows are equal when all columns are: nulls equal nulls and NaN equals
    NaN (Spark stores one NaN bit pattern); negative zero is folded into
    zero first, as it equals zero.
    """
    stream = file_stream(spark, landing, FD_SHOTS, max_files_per_trigger)
    doubles = {"xGoal", "positionX", "positionY"}
    folded = stream.select(*[
        (F.col(f.name) + F.lit(0.0)).alias(f.name) if f.name in doubles else F.col(f.name)
        for f in FD_SHOTS.fields
    ])
    distinct = folded.dropDuplicates([f.name for f in FD_SHOTS.fields])
    writer = distinct.writeStream.format("parquet").option("path", table).outputMode("append")
    with _state_on_disk(spark):
        return _finish(writer, checkpoint, available_now)


CAREER_TOTALS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("total_goals", T.LongType()),
    T.StructField("total_assists", T.LongType()),
    T.StructField("minutes_played", T.LongType()),
    T.StructField("yellow_cards", T.LongType()),
    T.StructField("red_cards", T.LongType()),
    T.StructField("games", T.LongType()),
])


def career_totals_table(path: str) -> KeyedTable:
    return KeyedTable(path, ("player_id",), CAREER_TOTALS)


def stream_career_totals(
    spark: SparkSession, landing: str, table: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Per-player career totals, updated as appearance rows arrive."""
    stream = file_stream(spark, landing, TM_APPEARANCES, max_files_per_trigger)
    store = career_totals_table(table)
    writer = career_totals(stream).writeStream.outputMode("update").foreachBatch(
        lambda batch, batch_id: store.write_and_compact(batch, batch_id)
    )
    return _finish(writer, checkpoint, available_now)


def _delivered_table(path: str, key: str, schema: T.StructType) -> KeyedTable:
    return KeyedTable(path, (key,), T.StructType(schema.fields + POSITION.fields), tuple(POSITION.fieldNames()))


def appearances_table(path: str) -> KeyedTable:
    return _delivered_table(path, "appearance_id", TM_APPEARANCES)


def players_table(path: str) -> KeyedTable:
    return _delivered_table(path, "player_id", TM_PLAYERS)


def _upsert_batch(store: KeyedTable, quarantine: str, batch: DataFrame, batch_id: int) -> None:
    """Quarantine key-less rows and merge the rest."""
    key = F.col(store.keys[0])
    batch.where(key.isNull()).drop(*store.order).write.mode("overwrite").parquet(f"{quarantine}/batch_id={batch_id}")
    store.write_and_compact(batch.where(key.isNotNull()), batch_id)


def upsert_stream(
    spark: SparkSession, landing: str, store: KeyedTable, quarantine: str, checkpoint: str,
    available_now: bool = True, max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Merge arriving deliveries into `store` by key, later rows replacing earlier.

    The last row in the sequence of deliveries wins, however the files are
    cut into batches. Rows without a key go to the `quarantine` table.
    """
    schema = T.StructType([f for f in store.schema.fields if f.name not in store.order])
    stream = file_stream(spark, landing, schema, max_files_per_trigger, with_position=True)
    writer = stream.writeStream.foreachBatch(
        lambda batch, batch_id: _upsert_batch(store, quarantine, batch, batch_id)
    )
    return _finish(writer, checkpoint, available_now)


def appearance_upsert(spark, landing, table, quarantine, checkpoint, available_now=True, max_files_per_trigger=None):
    """One row per appearance id, latest delivery wins; id-less rows quarantined."""
    return upsert_stream(spark, landing, appearances_table(table), quarantine, checkpoint,
                         available_now, max_files_per_trigger)


def player_snapshot_upsert(spark, landing, table, quarantine, checkpoint, available_now=True,
                           max_files_per_trigger=None):
    """One row per transfer-market player, the latest snapshot's values winning."""
    return upsert_stream(spark, landing, players_table(table), quarantine, checkpoint,
                         available_now, max_files_per_trigger)
