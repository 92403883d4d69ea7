"""The command line runs the batch jobs against a tables folder."""

import os
import tempfile

from touchline.__main__ import main


def test_shot_search_and_directory_from_the_command_line(spark, sf):
    out = tempfile.mkdtemp(prefix="touchline-cli-")
    main(["shot-search", "--tables", sf, "--out", f"{out}/shots", "--shooter", "1", "--result", "Goal"])
    main(["directory", "--tables", sf, "--out", f"{out}/directory", "--as-of", "2022-01-01"])
    main(["quality", "--tables", sf, "--out", f"{out}/quality"])
    shots = spark.read.option("header", True).csv(f"{out}/shots")
    assert shots.columns[0] == "_c0" and shots.count() > 0
    assert shots.where("shotResult <> 'Goal'").count() == 0
    assert spark.read.parquet(f"{out}/quality/report").count() == 9
    assert os.path.isdir(f"{out}/directory")


def test_ingest_from_the_command_line(spark):
    # A made-up raw file with one row lacking its id.
    raw = tempfile.mkdtemp(prefix="touchline-cli-raw-")
    with open(os.path.join(raw, "players.csv"), "w", encoding="latin-1") as fh:
        fh.write("playerID,name\n1,José\n,Nobody\n")
    out = tempfile.mkdtemp(prefix="touchline-cli-")
    main(["ingest", "--raw", f"fd_players={raw}", "--out", out])
    report = spark.read.parquet(f"{out}/_load_report").collect()
    assert [tuple(r) for r in report] == [("fd_players", 2, 1, 1)]


def test_valuation_fit_and_rescore_from_the_command_line(spark, sf):
    out = tempfile.mkdtemp(prefix="touchline-cli-")
    main(["valuation", "--tables", sf, "--out", f"{out}/valuation"])
    scored = spark.read.parquet(f"{out}/valuation/scored")
    assert {r["split"] for r in scored.select("split").distinct().collect()} <= {"train", "test", "other"}
    assert spark.read.parquet(f"{out}/valuation/error_summary").count() == 1
    text = spark.read.option("header", True).csv(f"{out}/valuation/scored_text")
    assert text.count() == scored.count() and "features" in text.columns
    main(["player-cards", "--valuation", f"{out}/valuation", "--out", f"{out}/pages"])
    cards = {r.player_id: r for r in spark.read.parquet(f"{out}/pages/cards").collect()}
    predicted = {r.player_id: r.prediction for r in scored.collect()}
    assert cards.keys() == predicted.keys() and len(cards) == scored.count()
    for player, pounds in predicted.items():
        assert cards[player].predicted_text == (None if pounds is None else f"{pounds * 1.19:,.2f} €")
    assert spark.read.parquet(f"{out}/pages/overview").count() == scored.count()
    main(["fit-model", "--tables", sf, "--model", f"{out}/model"])
    main(["rescore", "--tables", sf, "--model", f"{out}/model", "--out", f"{out}/rescored"])
    assert spark.read.parquet(f"{out}/rescored").count() == scored.count()


def test_sql_from_the_command_line(spark, sf):
    out = tempfile.mkdtemp(prefix="touchline-cli-")
    main(["sql", "--tables", sf, "--out", f"{out}/sql", "--query", "SELECT count(*) AS n FROM career_totals JOIN tm_players USING (player_id)"])
    assert spark.read.parquet(f"{out}/sql").first().n > 0
