"""Declared schemas of the source tables and of stored results.

Sources are always read with these schemas and bound by column name, never
inferred: inference costs an extra pass over the data and changes with it.
"""

from pyspark.sql import types as T

FD_LEAGUES = T.StructType([
    T.StructField("leagueID", T.IntegerType()),
    T.StructField("name", T.StringType()),
    T.StructField("code", T.StringType()),
])

FD_GAMES = T.StructType([
    T.StructField("gameID", T.LongType()),
    T.StructField("leagueID", T.IntegerType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("homeTeamID", T.LongType()),
    T.StructField("awayTeamID", T.LongType()),
    T.StructField("homeGoals", T.IntegerType()),
    T.StructField("awayGoals", T.IntegerType()),
])

FD_LINEUPS = T.StructType([
    T.StructField("gameID", T.LongType()),
    T.StructField("playerID", T.LongType()),
    T.StructField("teamID", T.LongType()),
])

FD_PLAYERS = T.StructType([
    T.StructField("playerID", T.LongType()),
    T.StructField("name", T.StringType()),
])

FD_SHOTS = T.StructType([
    T.StructField("gameID", T.LongType()),
    T.StructField("shooterID", T.LongType()),
    T.StructField("assisterID", T.LongType()),
    T.StructField("minute", T.IntegerType()),
    T.StructField("situation", T.StringType()),
    T.StructField("lastAction", T.StringType()),
    T.StructField("shotType", T.StringType()),
    T.StructField("shotResult", T.StringType()),
    T.StructField("xGoal", T.DoubleType()),
    T.StructField("positionX", T.DoubleType()),
    T.StructField("positionY", T.DoubleType()),
])

TM_PLAYERS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("pretty_name", T.StringType()),
    T.StructField("club_id", T.LongType()),
    T.StructField("country_of_birth", T.StringType()),
    T.StructField("country_of_citizenship", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("position", T.StringType()),
    T.StructField("sub_position", T.StringType()),
    T.StructField("foot", T.StringType()),
    T.StructField("height_in_cm", T.IntegerType()),
    T.StructField("market_value_in_gbp", T.DoubleType()),
    T.StructField("highest_market_value_in_gbp", T.DoubleType()),
])

TM_GAMES = T.StructType([
    T.StructField("game_id", T.LongType()),
    T.StructField("competition_id", T.StringType()),
    T.StructField("season", T.IntegerType()),
    T.StructField("round", T.StringType()),
    T.StructField("date", T.DateType()),
    T.StructField("home_club_id", T.LongType()),
    T.StructField("away_club_id", T.LongType()),
    T.StructField("home_club_goals", T.IntegerType()),
    T.StructField("away_club_goals", T.IntegerType()),
])

TM_APPEARANCES = T.StructType([
    T.StructField("appearance_id", T.StringType()),
    T.StructField("game_id", T.LongType()),
    T.StructField("player_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("competition_id", T.StringType()),
    T.StructField("goals", T.IntegerType()),
    T.StructField("assists", T.IntegerType()),
    T.StructField("minutes_played", T.IntegerType()),
    T.StructField("yellow_cards", T.IntegerType()),
    T.StructField("red_cards", T.IntegerType()),
])

TM_VALUATIONS = T.StructType([
    T.StructField("player_id", T.LongType()),
    T.StructField("date", T.DateType()),
    T.StructField("market_value_in_gbp", T.DoubleType()),
])

MV_VALUES = T.StructType([
    T.StructField("player", T.StringType()),
    T.StructField("market_value", T.StringType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("position", T.StringType()),
])

HTML_PAGES = T.StructType([
    T.StructField("url", T.StringType()),
    T.StructField("html", T.StringType()),
    T.StructField("status", T.IntegerType()),
    T.StructField("fetched_at", T.TimestampNTZType()),
])

SOURCES = {
    "fd_leagues": FD_LEAGUES,
    "fd_games": FD_GAMES,
    "fd_players": FD_PLAYERS,
    "fd_shots": FD_SHOTS,
    "tm_players": TM_PLAYERS,
    "tm_games": TM_GAMES,
    "tm_appearances": TM_APPEARANCES,
    "mv_values": MV_VALUES,
    "html_pages": HTML_PAGES,
    "fd_lineups": FD_LINEUPS,
    "tm_valuations": TM_VALUATIONS,
}

# Columns that identify a row of each source; a row without them is unusable.
SOURCE_IDS = {
    "fd_leagues": ["leagueID"],
    "fd_games": ["gameID"],
    "fd_players": ["playerID"],
    "fd_shots": ["gameID", "shooterID"],
    "tm_players": ["player_id"],
    "tm_games": ["game_id"],
    "tm_appearances": ["player_id"],
    "mv_values": ["player"],
    "html_pages": ["url"],
    "fd_lineups": ["gameID", "playerID", "teamID"],
    "tm_valuations": ["player_id", "date"],
}

# A stored shot-search result: the 0-based ordinal, then the search columns.
SHOT_RESULT = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("shooterID", T.LongType()),
    T.StructField("date", T.TimestampNTZType()),
    T.StructField("shotResult", T.StringType()),
    T.StructField("shotType", T.StringType()),
    T.StructField("positionX", T.DoubleType()),
    T.StructField("positionY", T.DoubleType()),
])

# A stored player directory: the 0-based ordinal, then the directory columns.
DIRECTORY_RESULT = T.StructType([
    T.StructField("_c0", T.LongType()),
    T.StructField("playerID", T.LongType()),
    T.StructField("name", T.StringType()),
    T.StructField("country_of_birth", T.StringType()),
    T.StructField("date_of_birth", T.DateType()),
    T.StructField("age", T.IntegerType()),
    T.StructField("position", T.StringType()),
    T.StructField("foot", T.StringType()),
    T.StructField("market_value", T.StringType()),
])
