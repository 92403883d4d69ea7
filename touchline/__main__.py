"""Command line for the batch and streaming jobs, for use with spark-submit.

    spark-submit -m touchline shot-search --tables /data/football --out /data/out/shots --shooter 447
    python -m touchline valuation --tables /data/football --out /data/out/valuation

The session comes from the environment (spark-submit or the defaults);
nothing here sets a master.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from touchline.plans import directory, histories, named_tables, profiles, quality, report, shots, spatial, valuation
from touchline.sources.ingest import ingest_sources
from touchline.sources.tables import read_table
from touchline.streaming import jobs


def _shot_search(spark, a):
    shots.shot_search_job(spark, a.tables, a.out, a.shooter, a.result, a.type)


def _shot_map(spark, a):
    spatial.shot_map_job(spark, a.tables, a.shooter, a.result, a.type, a.out)


def _directory(spark, a):
    directory.player_directory_job(spark, a.tables, a.out, a.market_values_text, a.as_of)


def _valuation(spark, a):
    valuation.valuation_job(spark, a.tables, a.out, a.seed)


def _player_cards(spark, a):
    report.store_reports(spark, a.valuation, a.out)


def _fit_model(spark, a):
    valuation.valuation_model_job(spark, a.tables, a.model)


def _rescore(spark, a):
    valuation.valuation_rescore_job(spark, a.tables, a.model, a.out)


def _quality(spark, a):
    found = quality.shot_quality_job(spark, a.tables, f"{a.out}/quarantine")
    found.write.mode("overwrite").parquet(f"{a.out}/report")


def _profiles(spark, a):
    profiles.run_player_profiles(spark, a.tables).write.mode("overwrite").parquet(a.out)


def _value_reports(spark, a):
    histories.store_value_reports(spark, a.tables, a.out)


def _sql(spark, a):
    named_tables.query_tables(spark, a.tables, a.query).write.mode("overwrite").parquet(a.out)


def _ingest(spark, a):
    raw = dict(item.split("=", 1) for item in a.raw)
    ingest_sources(spark, raw, a.out).write.mode("overwrite").parquet(f"{a.out}/_load_report")


STREAMS = {
    "shot-ingest": lambda spark, a: jobs.ingest_shot_stream(spark, a.landing, a.table, a.checkpoint, not a.continuous),
    "shot-counts": lambda spark, a: jobs.stream_shot_counts(spark, a.landing, a.table, a.checkpoint, not a.continuous),
    "shot-dedup": lambda spark, a: jobs.stream_shot_dedup(spark, a.landing, a.table, a.checkpoint, not a.continuous),
    "career-totals": lambda spark, a: jobs.stream_career_totals(
        spark, a.landing, a.table, a.checkpoint, not a.continuous),
    "goal-windows": lambda spark, a: jobs.stream_goal_windows(
        spark, a.landing, read_table(spark, a.tables, "fd_games"), a.table, a.checkpoint, not a.continuous),
    "appearance-upsert": lambda spark, a: jobs.appearance_upsert(
        spark, a.landing, a.table, a.quarantine, a.checkpoint, not a.continuous),
    "player-upsert": lambda spark, a: jobs.player_snapshot_upsert(
        spark, a.landing, a.table, a.quarantine, a.checkpoint, not a.continuous),
}


def main(argv=None) -> None:
    parser = argparse.ArgumentParser(prog="touchline")
    sub = parser.add_subparsers(dest="job", required=True)
    batch = {
        "shot-search": _shot_search, "shot-map": _shot_map, "directory": _directory, "valuation": _valuation,
        "fit-model": _fit_model, "rescore": _rescore, "quality": _quality, "profiles": _profiles,
        "ingest": _ingest, "value-reports": _value_reports, "sql": _sql, "player-cards": _player_cards,
    }
    for name in batch:
        p = sub.add_parser(name)
        p.add_argument("--tables", help="folder with one Parquet table per source")
        p.add_argument("--out", help="output folder")
        p.add_argument("--shooter", default="1")
        p.add_argument("--result", default="Todos")
        p.add_argument("--type", default="Todos")
        p.add_argument("--market-values-text", default=None)
        p.add_argument("--as-of", default=None)
        p.add_argument("--seed", type=int, default=42)
        p.add_argument("--model", default=None)
        p.add_argument("--valuation", default=None, help="folder that the valuation job has written")
        p.add_argument("--query", default=named_tables.GOALS_BY_POSITION, help="SQL over the tables by name")
        p.add_argument("--raw", nargs="*", default=[], help="source=path of raw text files")
    for name in STREAMS:
        p = sub.add_parser(name)
        p.add_argument("--landing", required=True)
        p.add_argument("--table", required=True)
        p.add_argument("--checkpoint", required=True)
        if name.endswith("-upsert"):
            p.add_argument("--quarantine", required=True, help="folder for rows without a key")
        p.add_argument("--tables", default=None)
        p.add_argument("--continuous", action="store_true", help="keep running instead of stopping when caught up")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName(f"touchline-{args.job}").getOrCreate()
    if args.job in batch:
        batch[args.job](spark, args)
    else:
        query = STREAMS[args.job](spark, args)
        if args.continuous:
            query.awaitTermination()


if __name__ == "__main__":
    main()
