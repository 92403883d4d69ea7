"""One record per event-data player, linked to other sources only where no doubt is left.

Players are compared by normalised name and, where their profile gives one,
by birth date. A name shared by many players would make that many pairs of
them, so nothing is paired: for every name, and every name with a birth
date, it is counted how many transfer-market players and how many
event-data players there are, and a link needs a count of one on both
sides.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.names import normalised_name
from touchline.plans.profiles import player_profiles
from touchline.sources.tables import checkpointed, read_tables


def _counts(players: DataFrame, key: list[str], name: str) -> DataFrame:
    """How many players share a key, and the one id where only one does."""
    return players.groupBy(*key).agg(F.count(F.lit(1)).alias(f"{name}_n"), F.min("id").alias(f"{name}_id"))


def player_master(fd_players: DataFrame, tm_players: DataFrame, mv_values: DataFrame, pages: DataFrame, year: int = 2022) -> DataFrame:
    """Each event-data player with `status`, and player id and list value where the status is `linked`.

    Candidates are the transfer-market players of the same name. A birth date
    on the profile page rules out those with another one. The status is `none`
    without candidates, `linked` for a single one that no other event-data
    player could be, and `ambiguous` otherwise. The list value is the text
    given for the name at the player's age in `year`, give or take a year; it
    is null where there is none, or more than one.
    """
    profiles = player_profiles(fd_players, pages).select("playerID", F.regexp_extract("birth_date", r"^(\d\d/\d\d/\d{4})", 1).alias("_birth"))
    ours = fd_players.join(profiles, "playerID", "left").select("playerID", "name", normalised_name(F.col("name")).alias("key"), F.try_to_date("_birth", "dd/MM/yyyy").alias("born"))
    theirs = tm_players.select(F.col("player_id").alias("id"), normalised_name(F.col("pretty_name")).alias("key"), F.col("date_of_birth").alias("born"))
    ours, theirs = checkpointed(ours), checkpointed(theirs.where(F.length("key") > 0))
    named = ours.withColumnRenamed("playerID", "id").where(F.length("key") > 0)

    # Candidates of a player with a birth date: those of the same date and those without one. Of others: all of the name.
    found = (
        ours.join(_counts(theirs, ["key"], "all"), "key", "left")
        .join(_counts(theirs.where("born IS NOT NULL"), ["key", "born"], "same"), ["key", "born"], "left")
        .join(_counts(theirs.where("born IS NULL"), ["key"], "open"), "key", "left")
    )
    count = lambda c: F.coalesce(F.col(c), F.lit(0))
    found = found.select(
        "playerID", "name", "key",
        F.when(F.col("born").isNull(), count("all_n")).otherwise(count("same_n") + count("open_n")).alias("candidates"),
        F.when(F.col("born").isNull(), F.col("all_id")).otherwise(F.coalesce("same_id", "open_id")).alias("id"),
    )
    # The same question from the other side.
    claimed = (
        theirs.join(_counts(named, ["key"], "all"), "key", "left")
        .join(_counts(named.where("born IS NOT NULL"), ["key", "born"], "same"), ["key", "born"], "left")
        .join(_counts(named.where("born IS NULL"), ["key"], "open"), "key", "left")
        .select("id", F.year("born").alias("_year"), F.when(F.col("born").isNull(), count("all_n")).otherwise(count("same_n") + count("open_n")).alias("claims"))
    )
    single = found.withColumn("id", F.when(F.col("candidates") == 1, F.col("id"))).join(claimed, "id", "left")
    status = F.when(F.col("candidates") == 0, "none").when((F.col("candidates") == 1) & (F.col("claims") == 1), "linked").otherwise("ambiguous")
    linked = single.withColumn("status", status).withColumn("age", F.when(F.col("status") == "linked", F.lit(year) - F.col("_year")))

    listed = mv_values.where(F.col("market_value").isNotNull()).select(normalised_name(F.col("player")).alias("key"), "age", "market_value")
    near = listed.select("key", F.explode(F.array(*[F.col("age") + k for k in (-1, 0, 1)])).alias("age"), "market_value")
    values = near.groupBy("key", "age").agg(F.min("market_value").alias("_low"), F.max("market_value").alias("_high"))
    return linked.join(values, ["key", "age"], "left").select(
        "playerID", "name", "status", F.when(F.col("status") == "linked", F.col("id")).alias("player_id"),
        F.when(F.col("_low") == F.col("_high"), F.col("_low")).alias("market_value"),
    )


def run_player_master(spark: SparkSession, tables_dir: str, year: int = 2022) -> DataFrame:
    return player_master(*read_tables(spark, tables_dir, "fd_players", "tm_players", "mv_values", "html_pages"), year)
