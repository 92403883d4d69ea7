"""Cross-source player directory and name matching.

The three player sources share no ids; they meet only by name. The
directory matches event-data players (`fd_players`) to transfer-market
players (`tm_players`) by exact name, then full-outer matches the market
values (`mv_values`) by name. Exact matching is the directory's definition:
case, accents and spaces matter and namesakes multiply rows. The
normalised matching in `name_reconcile` shows what exact matching misses.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import calendar_age
from touchline.functions.names import normalised_name
from touchline.operators.joins import full_outer
from touchline.operators.topk import top_k
from touchline.sources.csv_io import load_directory, read_market_values_csv, write_indexed_csv
from touchline.sources.schemas import FD_PLAYERS
from touchline.sources.tables import read_in_file_order, read_table, read_tables, scratch_path, table_path

DIRECTORY_COLUMNS = [
    "playerID", "name", "country_of_birth", "date_of_birth", "age", "position", "foot", "market_value",
]



def directory_order() -> list:
    """The directory's stated order: id ascending with nulls first, then every
    other column the same way, so that only rows equal in all columns tie."""
    return [F.asc_nulls_first(c) for c in DIRECTORY_COLUMNS]


def name_matches(fd_players: DataFrame, tm_players: DataFrame) -> DataFrame:
    """Every pair of event-data and transfer-market players with equal names."""
    fd = fd_players.select("playerID", "name")
    tm = tm_players.select("player_id", F.col("pretty_name").alias("name"))
    return fd.join(tm, "name").select("playerID", "player_id", "name")


def player_directory(
    fd_players: DataFrame,
    tm_players: DataFrame,
    mv_values: DataFrame,
    as_of: dt.date | str | None = None,
) -> DataFrame:
    """The directory: exact-name matches, full-outer matched to market values.

    Market-value rows matching no matched name keep a row of their own in
    which only the value is set; they sort first, having no id. The sort
    continues over the other columns, which keeps the stated id order and
    lets the range partitioner split a long run of id-less rows.
    """
    fd = fd_players.select("playerID", "name")
    tm = tm_players.select(
        F.col("pretty_name").alias("_tm_name"),
        "country_of_birth", "date_of_birth", "position", "foot",
    )
    matched = fd.join(tm, fd["name"] == tm["_tm_name"]).drop("_tm_name")
    values = mv_values.select(F.col("player").alias("_mv_name"), "market_value")
    both = full_outer(matched, values, "name", "_mv_name")
    return both.select(
        "playerID", "name", "country_of_birth", "date_of_birth",
        calendar_age(F.col("date_of_birth"), as_of).alias("age"),
        "position", "foot", "market_value",
    ).orderBy(*directory_order())


def directory_top_rows(directory: DataFrame, n: int = 20) -> DataFrame:
    """The first `n` directory rows in its full stated order, numbered from 1."""
    return top_k(directory, n, directory_order(), "position_in_list")


def store_directory(directory: DataFrame, path: str) -> None:
    """Overwrite `path` with the directory as text led by its 0-based ordinal."""
    write_indexed_csv(directory, path, directory_order())


def unmatched_market_values(mv_values: DataFrame, fd_players: DataFrame) -> DataFrame:
    """Market-value rows whose name equals no event-data player's name.

    An anti join keeps rows with a null name, which match nothing.
    """
    names = fd_players.select(F.col("name").alias("_fd_name")).where(F.col("_fd_name").isNotNull())
    return mv_values.join(names, mv_values["player"] == names["_fd_name"], "left_anti").select("player", "market_value")


def namesake_report(fd_players: DataFrame, tm_players: DataFrame) -> DataFrame:
    """Names held by two or more ids of one source, with those ids."""
    fd = fd_players.select(F.lit("fd").alias("source"), "name", F.col("playerID").alias("id"))
    tm = tm_players.select(F.lit("tm").alias("source"), F.col("pretty_name").alias("name"), F.col("player_id").alias("id"))
    ids = fd.unionByName(tm).where(F.col("name").isNotNull() & F.col("id").isNotNull())
    per = ids.groupBy("source", "name").agg(
        F.count_distinct("id").alias("players"), F.sort_array(F.collect_set("id")).alias("ids")
    )
    return per.where(F.col("players") >= 2)


def name_reconcile(fd_players: DataFrame, tm_players: DataFrame) -> DataFrame:
    """Pairs of players whose normalised names are equal and non-empty.

    Each side computes its matching key once per player; the join is then a
    plain equi-join on that key.
    """
    fd = fd_players.select("playerID", F.col("name").alias("fd_name")).withColumn(
        "match_key", normalised_name(F.col("fd_name"))
    )
    tm = tm_players.select("player_id", F.col("pretty_name").alias("tm_name")).withColumn(
        "match_key", normalised_name(F.col("tm_name"))
    )
    fd = fd.where(F.length("match_key") > 0)
    tm = tm.where(F.length("match_key") > 0)
    return fd.join(tm, "match_key").select(
        "playerID", "player_id", "fd_name", "tm_name", "match_key",
        F.coalesce(F.col("fd_name") == F.col("tm_name"), F.lit(False)).alias("exact"),
    )


def name_dictionary(players_in_file_order: DataFrame, position: str = "file_position") -> DataFrame:
    """One name per id: the last row's name wins; ids keep first-seen order.

    Needs the players with their position in the file (`read_in_file_order`).
    """
    return players_in_file_order.groupBy("playerID").agg(
        F.max_by("name", position).alias("name"), F.min(position).alias("first_seen")
    )


def market_value_numbers(mv_values: DataFrame) -> DataFrame:
    """The market-value text as a number, with the form it was written in.

    Forms: `plain` (digits), `grouped` (1,250,000), `decimal` (1250000.0),
    `millions` (€1.25m), `thousands` (€800k), `missing` (null, empty or
    `-`) and `unparsed` for anything else, whose number is null.
    """
    t = F.trim(F.col("market_value"))
    digits = F.regexp_extract(t, r"([0-9][0-9,]*(?:\.[0-9]+)?)", 1)
    number = F.regexp_replace(digits, ",", "").try_cast("double")
    form = (
        F.when(t.isNull() | (t == "") | (t == "-"), F.lit("missing"))
        .when(t.rlike(r"^[0-9]+$"), F.lit("plain"))
        .when(t.rlike(r"^[0-9]{1,3}(,[0-9]{3})+$"), F.lit("grouped"))
        .when(t.rlike(r"^[0-9]+\.[0-9]+$"), F.lit("decimal"))
        .when(t.rlike(r"^€?[0-9]+(\.[0-9]+)?m$"), F.lit("millions"))
        .when(t.rlike(r"^€?[0-9]+(\.[0-9]+)?k$"), F.lit("thousands"))
        .otherwise(F.lit("unparsed"))
    )
    scale = F.when(form == "millions", F.lit(1e6)).when(form == "thousands", F.lit(1e3)).otherwise(F.lit(1.0))
    value = F.when(form.isin("plain", "grouped", "decimal", "millions", "thousands"), number * scale)
    return mv_values.select("player", "market_value", value.alias("value"), form.alias("form"))


RECONCILED_COLUMNS = [
    "playerID", "player_id", "name", "pretty_name", "match_key", "exact_name", "country_of_birth",
    "date_of_birth", "age", "position", "foot", "market_value_in_gbp", "listed_value", "listed_form",
]


def directory_reconciled(
    fd_players: DataFrame, tm_players: DataFrame, mv_values: DataFrame, as_of: dt.date | str | None = None
) -> DataFrame:
    """The directory on normalised names, with market values parsed.

    Players of the two sources pair when their normalised names agree (case,
    accents, spacing and mis-decoded text ignored). Each pair takes the
    market-value rows whose normalised name agrees too, exact repeated rows
    of the list counted once, with the value parsed to a number; a pair
    without a listed value keeps one row with null listing columns.
    """
    pairs = name_reconcile(fd_players, tm_players)
    attrs = tm_players.select(
        "player_id", "country_of_birth", "date_of_birth", "position", "foot", "market_value_in_gbp"
    )
    listed = market_value_numbers(mv_values.dropDuplicates()).select(
        normalised_name(F.col("player")).alias("match_key"),
        F.col("value").alias("listed_value"), F.col("form").alias("listed_form"),
    ).where(F.length("match_key") > 0)
    joined = pairs.join(attrs, "player_id").join(listed, "match_key", "left")
    return joined.select(
        "playerID", "player_id", F.col("fd_name").alias("name"), F.col("tm_name").alias("pretty_name"),
        "match_key", F.col("exact").alias("exact_name"), "country_of_birth", "date_of_birth",
        calendar_age(F.col("date_of_birth"), as_of).alias("age"), "position", "foot", "market_value_in_gbp",
        "listed_value", "listed_form",
    )


def calendar_ages(tm_players: DataFrame, as_of: dt.date | str | None = None) -> DataFrame:
    """Each transfer-market player's calendar-year age at `as_of`."""
    return tm_players.select(
        "player_id", "date_of_birth", calendar_age(F.col("date_of_birth"), as_of).alias("age")
    )


# --- jobs over a folder of source tables -------------------------------------------------


def run_player_directory(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return player_directory(*read_tables(spark, tables_dir, "fd_players", "tm_players", "mv_values"), as_of)


def run_directory_reconciled(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return directory_reconciled(*read_tables(spark, tables_dir, "fd_players", "tm_players", "mv_values"), as_of)


def run_market_value_numbers(spark: SparkSession, tables_dir: str) -> DataFrame:
    return market_value_numbers(read_table(spark, tables_dir, "mv_values"))


def run_name_matches(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_matches(*read_tables(spark, tables_dir, "fd_players", "tm_players"))


def run_calendar_age(spark: SparkSession, tables_dir: str, as_of=None) -> DataFrame:
    return calendar_ages(read_table(spark, tables_dir, "tm_players"), as_of)


def run_directory_top_rows(spark: SparkSession, tables_dir: str, as_of=None, n: int = 20) -> DataFrame:
    return directory_top_rows(run_player_directory(spark, tables_dir, as_of), n)


def run_unmatched_market_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return unmatched_market_values(*read_tables(spark, tables_dir, "mv_values", "fd_players"))


def run_namesake_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    return namesake_report(*read_tables(spark, tables_dir, "fd_players", "tm_players"))


def run_name_reconcile(spark: SparkSession, tables_dir: str) -> DataFrame:
    return name_reconcile(*read_tables(spark, tables_dir, "fd_players", "tm_players"))


def run_name_dictionary(spark: SparkSession, tables_dir: str) -> DataFrame:
    players = read_in_file_order(spark, table_path(tables_dir, "fd_players"), FD_PLAYERS)
    return name_dictionary(players)


def player_directory_job(
    spark: SparkSession, tables_dir: str, out_path: str, market_values_text: str | None = None, as_of=None
) -> DataFrame:
    """Build the directory and store it as text with its 0-based ordinal.

    The market-value list is read from `;`-separated text when
    `market_values_text` names it, else from the tables folder.
    """
    fd_players, tm_players = read_tables(spark, tables_dir, "fd_players", "tm_players")
    values = (read_market_values_csv(spark, market_values_text) if market_values_text
              else read_table(spark, tables_dir, "mv_values"))
    directory = player_directory(fd_players, tm_players, values, as_of)
    store_directory(directory, out_path)
    return directory


def run_csv_sink_indexed(spark: SparkSession, tables_dir: str, out_path: str | None = None, as_of=None):
    """Store the directory with its ordinal, then read the folder back."""
    target = out_path or scratch_path(spark, "player-directory")
    store_directory(run_player_directory(spark, tables_dir, as_of), target)
    return load_directory(spark, target)


# --- the same results stated in SQL over the source tables, used as test oracles ----------

PLAYER_DIRECTORY_SQL = """
WITH m AS (
  SELECT p.playerID, p.name, t.country_of_birth, t.date_of_birth, t.position, t.foot
  FROM fd_players p JOIN tm_players t ON p.name = t.pretty_name
)
SELECT m.playerID, m.name, m.country_of_birth, m.date_of_birth,
       CAST(year(current_date) - year(m.date_of_birth) AS INTEGER) AS age,
       m.position, m.foot, v.market_value
FROM m FULL OUTER JOIN mv_values v ON m.name = v.player
ORDER BY m.playerID ASC NULLS FIRST
"""

NAME_MATCHES_SQL = """
SELECT p.playerID, t.player_id, p.name FROM fd_players p JOIN tm_players t ON p.name = t.pretty_name
"""

CALENDAR_AGE_SQL = """
SELECT player_id, date_of_birth, CAST(year(current_date) - year(date_of_birth) AS INTEGER) AS age
FROM tm_players
"""

DIRECTORY_TOP_ROWS_SQL = """
WITH d AS ({directory})
SELECT CAST(row_number() OVER (ORDER BY playerID ASC NULLS FIRST, name ASC NULLS FIRST,
         country_of_birth ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, age ASC NULLS FIRST,
         position ASC NULLS FIRST, foot ASC NULLS FIRST, market_value ASC NULLS FIRST) AS INTEGER)
         AS position_in_list, *
FROM d
ORDER BY position_in_list
LIMIT 20
""".format(directory=PLAYER_DIRECTORY_SQL)

UNMATCHED_MARKET_VALUES_SQL = """
SELECT v.player, v.market_value FROM mv_values v
WHERE NOT EXISTS (SELECT 1 FROM fd_players p WHERE p.name = v.player)
"""

NAMESAKE_REPORT_SQL = """
WITH ids AS (
  SELECT 'fd' AS source, name, playerID AS id FROM fd_players
  UNION ALL
  SELECT 'tm' AS source, pretty_name AS name, player_id AS id FROM tm_players
)
SELECT source, name, count(DISTINCT id) AS players, list_sort(list(DISTINCT id)) AS ids
FROM ids WHERE name IS NOT NULL AND id IS NOT NULL
GROUP BY source, name HAVING count(DISTINCT id) >= 2
"""

CSV_SINK_INDEXED_SQL = """
WITH d AS ({directory})
SELECT row_number() OVER (ORDER BY playerID ASC NULLS FIRST, name ASC NULLS FIRST,
         country_of_birth ASC NULLS FIRST, date_of_birth ASC NULLS FIRST, age ASC NULLS FIRST,
         position ASC NULLS FIRST, foot ASC NULLS FIRST, market_value ASC NULLS FIRST) - 1 AS _c0, *
FROM d
""".format(directory=PLAYER_DIRECTORY_SQL)

MARKET_VALUE_NUMBERS_SQL = """
WITH t AS (SELECT player, market_value, trim(market_value) AS v FROM mv_values), f AS (
  SELECT *, CASE WHEN v IS NULL OR v = '' OR v = '-' THEN 'missing'
                 WHEN regexp_full_match(v, '[0-9]+') THEN 'plain'
                 WHEN regexp_full_match(v, '[0-9]{1,3}(,[0-9]{3})+') THEN 'grouped'
                 WHEN regexp_full_match(v, '[0-9]+\\.[0-9]+') THEN 'decimal'
                 WHEN regexp_full_match(v, '€?[0-9]+(\\.[0-9]+)?m') THEN 'millions'
                 WHEN regexp_full_match(v, '€?[0-9]+(\\.[0-9]+)?k') THEN 'thousands'
                 ELSE 'unparsed' END AS form
  FROM t
)
SELECT player, market_value,
       CASE WHEN form IN ('plain', 'grouped', 'decimal', 'millions', 'thousands')
            THEN TRY_CAST(replace(regexp_extract(v, '([0-9][0-9,]*(\\.[0-9]+)?)', 1), ',', '') AS DOUBLE)
                 * CASE form WHEN 'millions' THEN 1e6 WHEN 'thousands' THEN 1e3 ELSE 1 END END AS value,
       form
FROM f
"""
