"""Career statistics from match appearances, and the player feature table.

`tm_appearances` holds one row per player per match (with repeats and
corrected re-deliveries); `tm_games` gives each match its season. Career
totals count every appearance, including those of unknown games, while
seasons come only from appearances whose game is known; the two are
computed separately for that reason and meet only as one row per player.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from touchline.functions.columns import ratio
from touchline.operators.topk import top_k
from touchline.sources.tables import read_table, read_tables

# Player attributes carried into the feature table, in output order.
ATTRIBUTES = [
    "player_id", "pretty_name", "date_of_birth", "country_of_citizenship", "position",
    "sub_position", "foot", "height_in_cm", "market_value_in_gbp", "highest_market_value_in_gbp",
]

# Statistics appended to the attributes, in output order. `g/s` is games
# per season; the other rates are per game.
STATISTICS = ["total_goals", "g/g", "y/g", "r/g", "m/g", "total_assists", "a/g", "g/s"]

FEATURE_COLUMNS = ATTRIBUTES + STATISTICS


def career_totals(appearances: DataFrame) -> DataFrame:
    """Per player: sums of goals, assists, minutes and cards, and games.

    `games` counts rows with a game id, not distinct games, and does not
    check the id against the games table.
    """
    return appearances.groupBy("player_id").agg(
        F.sum("goals").alias("total_goals"),
        F.sum("assists").alias("total_assists"),
        F.sum("minutes_played").alias("minutes_played"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
        F.count("game_id").alias("games"),
    )


def appearance_seasons(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Each appearance of a known game with that game's season."""
    return appearances.select("player_id", "game_id").join(games.select("game_id", "season"), "game_id").select(
        "player_id", "game_id", "season"
    )


def distinct_seasons(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per player with an appearance in a known game: distinct seasons played."""
    return appearance_seasons(appearances, games).groupBy("player_id").agg(
        F.count_distinct("season").alias("seasons")
    )


def players_by_seasons(seasons: DataFrame, n: int = 20) -> DataFrame:
    """The `n` players with the most distinct seasons, ranked from 1."""
    return top_k(seasons, n, [F.desc("seasons"), F.asc("player_id")]).select("rank", "player_id", "seasons")


def player_season_stats(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and season: appearances and sums; a null season is a group."""
    joined = appearances.drop("date", "competition_id").join(games.select("game_id", "season"), "game_id")
    return joined.groupBy("player_id", "season").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("assists").alias("assists"),
        F.sum("minutes_played").alias("minutes_played"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
    )


def season_form_change(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per player and season: goals per game, and the change since the player's previous season.

    The previous season is the player's last earlier season with an
    appearance; appearances of unknown games or seasons are left out. The
    window per player runs over that player's seasons, a handful of rows.
    """
    stats = player_season_stats(appearances, games).where(F.col("season").isNotNull())
    per = stats.select(
        "player_id", "season", "appearances", "goals",
        ratio(F.col("goals"), F.col("appearances")).alias("goals_per_game"),
    )
    before = Window.partitionBy("player_id").orderBy("season")
    return per.select(
        "*",
        F.lag("season").over(before).alias("previous_season"),
        F.lag("goals_per_game").over(before).alias("previous_goals_per_game"),
    ).withColumn("change", F.col("goals_per_game") - F.col("previous_goals_per_game"))


def competition_scoring(appearances: DataFrame, games: DataFrame) -> DataFrame:
    """Per competition and season: appearances, goals and cards per appearance.

    The competition is the appearance's own; the season is its game's, so
    appearances of unknown games are left out and a null season is a group.
    """
    joined = appearances.select("game_id", "competition_id", "goals", "yellow_cards", "red_cards").join(
        games.select("game_id", "season"), "game_id"
    )
    per = joined.groupBy("competition_id", "season").agg(
        F.count(F.lit(1)).alias("appearances"),
        F.sum("goals").alias("goals"),
        F.sum("yellow_cards").alias("yellow_cards"),
        F.sum("red_cards").alias("red_cards"),
    )
    return per.select(
        "competition_id", "season", "appearances", "goals",
        ratio(F.col("goals"), F.col("appearances")).alias("goals_per_appearance"),
        ratio(F.col("yellow_cards"), F.col("appearances")).alias("yellow_per_appearance"),
        ratio(F.col("red_cards"), F.col("appearances")).alias("red_per_appearance"),
    )


def orphan_appearances(appearances: DataFrame, games: DataFrame, players: DataFrame) -> DataFrame:
    """Appearances without a game id, or naming an unknown game or player.

    `reason` is the first problem found, in that order.
    """
    known_games = games.select("game_id", F.lit(True).alias("_g"))
    known_players = players.select("player_id", F.lit(True).alias("_p"))
    rows = appearances.select("appearance_id", "game_id", "player_id", "date")
    flagged = rows.join(known_games, "game_id", "left").join(known_players, "player_id", "left")
    reason = (
        F.when(F.col("game_id").isNull(), F.lit("null_game"))
        .when(F.col("_g").isNull(), F.lit("unknown_game"))
        .when(F.col("_p").isNull(), F.lit("unknown_player"))
    )
    return flagged.select("appearance_id", "game_id", "player_id", "date", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


def statistic_columns() -> list[Column]:
    """The statistics of the feature table, from career totals, games and seasons."""
    per_game = F.col("games")
    return [
        F.col("total_goals"),
        ratio(F.col("total_goals"), per_game).alias("g/g"),
        ratio(F.col("yellow_cards"), per_game).alias("y/g"),
        ratio(F.col("red_cards"), per_game).alias("r/g"),
        ratio(F.col("minutes_played"), per_game).alias("m/g"),
        F.col("total_assists"),
        ratio(F.col("total_assists"), per_game).alias("a/g"),
        ratio(per_game, F.col("seasons")).alias("g/s"),
    ]


def player_features(players: DataFrame, appearances: DataFrame, games: DataFrame) -> DataFrame:
    """The 18-column feature table of the valuation model.

    Player attributes, career totals and per-game rates, and games per
    season. A player needs at least one appearance in a known game. Both
    per-player aggregates are hash-partitioned on `player_id`, so they join
    each other without another shuffle.
    """
    totals = career_totals(appearances)
    seasons = distinct_seasons(appearances, games)
    joined = players.select(*ATTRIBUTES).join(totals, "player_id").join(seasons, "player_id")
    return joined.select(*ATTRIBUTES, *statistic_columns())


# --- jobs over a folder of source tables -------------------------------------------------


def run_player_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_features(*read_tables(spark, tables_dir, "tm_players", "tm_appearances", "tm_games"))


def run_career_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    return career_totals(read_table(spark, tables_dir, "tm_appearances"))


def run_appearance_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return appearance_seasons(*read_tables(spark, tables_dir, "tm_appearances", "tm_games"))


def run_distinct_seasons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return distinct_seasons(*read_tables(spark, tables_dir, "tm_appearances", "tm_games"))


def run_players_by_seasons(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return players_by_seasons(run_distinct_seasons(spark, tables_dir), n)


def run_player_season_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_season_stats(*read_tables(spark, tables_dir, "tm_appearances", "tm_games"))


def run_season_form_change(spark: SparkSession, tables_dir: str) -> DataFrame:
    return season_form_change(*read_tables(spark, tables_dir, "tm_appearances", "tm_games"))


def run_competition_scoring(spark: SparkSession, tables_dir: str) -> DataFrame:
    return competition_scoring(*read_tables(spark, tables_dir, "tm_appearances", "tm_games"))


def run_orphan_appearances(spark: SparkSession, tables_dir: str) -> DataFrame:
    return orphan_appearances(*read_tables(spark, tables_dir, "tm_appearances", "tm_games", "tm_players"))


# --- the same results stated in SQL over the source tables, used as test oracles ----------

CAREER_TOTALS_SQL = """
SELECT player_id, CAST(sum(goals) AS BIGINT) AS total_goals, CAST(sum(assists) AS BIGINT) AS total_assists,
       CAST(sum(minutes_played) AS BIGINT) AS minutes_played, CAST(sum(yellow_cards) AS BIGINT) AS yellow_cards,
       CAST(sum(red_cards) AS BIGINT) AS red_cards, count(game_id) AS games
FROM tm_appearances GROUP BY player_id
"""

APPEARANCE_SEASONS_SQL = """
SELECT a.player_id, a.game_id, g.season FROM tm_appearances a JOIN tm_games g ON g.game_id = a.game_id
"""

DISTINCT_SEASONS_SQL = """
SELECT a.player_id, count(DISTINCT g.season) AS seasons
FROM tm_appearances a JOIN tm_games g ON g.game_id = a.game_id GROUP BY a.player_id
"""

PLAYERS_BY_SEASONS_SQL = """
WITH s AS ({seasons})
SELECT CAST(row_number() OVER (ORDER BY seasons DESC, player_id) AS INTEGER) AS rank, player_id, seasons
FROM s ORDER BY seasons DESC, player_id LIMIT 20
""".format(seasons=DISTINCT_SEASONS_SQL)

PLAYER_SEASON_STATS_SQL = """
SELECT a.player_id, g.season, count(*) AS appearances,
       CAST(sum(a.goals) AS BIGINT) AS goals, CAST(sum(a.assists) AS BIGINT) AS assists,
       CAST(sum(a.minutes_played) AS BIGINT) AS minutes_played,
       CAST(sum(a.yellow_cards) AS BIGINT) AS yellow_cards, CAST(sum(a.red_cards) AS BIGINT) AS red_cards
FROM tm_appearances a JOIN tm_games g ON g.game_id = a.game_id
GROUP BY a.player_id, g.season
"""

ORPHAN_APPEARANCES_SQL = """
SELECT a.appearance_id, a.game_id, a.player_id, a.date,
       CASE WHEN a.game_id IS NULL THEN 'null_game'
            WHEN g.game_id IS NULL THEN 'unknown_game'
            ELSE 'unknown_player' END AS reason
FROM tm_appearances a
LEFT JOIN tm_games g ON g.game_id = a.game_id
LEFT JOIN tm_players p ON p.player_id = a.player_id
WHERE a.game_id IS NULL OR g.game_id IS NULL OR p.player_id IS NULL
"""

PLAYER_FEATURES_SQL = """
WITH t AS ({totals}), s AS ({seasons})
SELECT p.player_id, p.pretty_name, p.date_of_birth, p.country_of_citizenship, p.position, p.sub_position,
       p.foot, p.height_in_cm, p.market_value_in_gbp, p.highest_market_value_in_gbp,
       t.total_goals,
       t.total_goals::DOUBLE / nullif(t.games, 0) AS "g/g",
       t.yellow_cards::DOUBLE / nullif(t.games, 0) AS "y/g",
       t.red_cards::DOUBLE / nullif(t.games, 0) AS "r/g",
       t.minutes_played::DOUBLE / nullif(t.games, 0) AS "m/g",
       t.total_assists,
       t.total_assists::DOUBLE / nullif(t.games, 0) AS "a/g",
       t.games::DOUBLE / nullif(s.seasons, 0) AS "g/s"
FROM tm_players p JOIN t ON t.player_id = p.player_id JOIN s ON s.player_id = p.player_id
""".format(totals=CAREER_TOTALS_SQL, seasons=DISTINCT_SEASONS_SQL)

SEASON_FORM_CHANGE_SQL = """
WITH s AS (
  SELECT a.player_id, g.season, count(*) AS appearances, CAST(sum(a.goals) AS BIGINT) AS goals
  FROM tm_appearances a JOIN tm_games g ON g.game_id = a.game_id
  WHERE g.season IS NOT NULL
  GROUP BY a.player_id, g.season
), r AS (
  SELECT *, goals::DOUBLE / appearances AS goals_per_game FROM s
), l AS (
  SELECT *, lag(season) OVER w AS previous_season, lag(goals_per_game) OVER w AS previous_goals_per_game
  FROM r WINDOW w AS (PARTITION BY player_id ORDER BY season)
)
SELECT *, goals_per_game - previous_goals_per_game AS change FROM l
"""

COMPETITION_SCORING_SQL = """
SELECT a.competition_id, g.season, count(*) AS appearances, CAST(sum(a.goals) AS BIGINT) AS goals,
       sum(a.goals)::DOUBLE / count(*) AS goals_per_appearance,
       sum(a.yellow_cards)::DOUBLE / count(*) AS yellow_per_appearance,
       sum(a.red_cards)::DOUBLE / count(*) AS red_per_appearance
FROM tm_appearances a JOIN tm_games g ON g.game_id = a.game_id
GROUP BY a.competition_id, g.season
"""
