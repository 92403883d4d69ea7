"""Player profiles from stored pages of the player site.

`html_pages` holds every fetch of a page (url, html, status, fetched_at),
including failed and repeated fetches. Search pages list matching players
and link to profile pages; profile pages carry a photo and a details
block. Pages are read as stored, never fetched. Each page is parsed once
(see `functions.html`); everything else here is filters and joins on
urls.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from touchline.functions.columns import LINK_BASE, NO_DATA, PROFILE_PREFIX, SEARCH_PREFIX, search_url
from touchline.functions.html import PROFILE_LABELS, profile, search_first_link
from touchline.sources.tables import checkpointed, read_table, read_tables

PROFILE_FIELDS = ["photo", "full_name", "birth_date", "birthplace", "birth_country", "height", "weight", "position"]
_LABEL_FIELDS = dict(zip(["birth_date", "birthplace", "birth_country", "height", "weight"], PROFILE_LABELS))


def _usable(pages: DataFrame) -> DataFrame:
    return pages.where((F.col("status") == 200) & F.col("html").isNotNull())


def profile_fetches(pages: DataFrame) -> DataFrame:
    """Successful fetches of profile pages, one row per fetch."""
    return _usable(pages).where(F.col("url").startswith(PROFILE_PREFIX))


def search_fetches(pages: DataFrame) -> DataFrame:
    """Successful fetches of search pages, one row per fetch."""
    return _usable(pages).where(F.col("url").startswith(SEARCH_PREFIX))


def latest_fetches(pages: DataFrame) -> DataFrame:
    """Each url's latest successful fetch.

    The latest time per url is found first (a small aggregate of keys), and
    only then joined back to the pages, so page bodies are shuffled once.
    """
    ok = _usable(pages)
    latest = ok.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))
    return ok.join(latest, ["url", "fetched_at"])


def parsed_profiles(pages: DataFrame) -> DataFrame:
    """(url, fetched_at, p) with p the struct of every field of the page."""
    return profile_fetches(pages).select("url", "fetched_at", profile(F.col("html")).alias("p"))


def _label_value(label: str):
    picked = F.filter(F.col("p.labels"), lambda x: x["label"] == F.lit(label))
    return F.coalesce(picked[0]["value"], F.lit(NO_DATA))


def field_columns() -> list:
    """The eight profile fields from a parsed struct `p`, in output order."""
    cols = [F.col("p.photo").alias("photo"), F.col("p.full_name").alias("full_name")]
    cols += [_label_value(label).alias(name) for name, label in _LABEL_FIELDS.items()]
    cols.append(F.col("p.position").alias("position"))
    return cols


def search_urls(players: DataFrame) -> DataFrame:
    """Each named player's search-page URL."""
    return players.where(F.col("name").isNotNull()).select("playerID", search_url(F.col("name")).alias("search_url"))


def first_links(pages: DataFrame) -> DataFrame:
    """Per search fetch, the first result's absolute profile URL, or null."""
    href = search_first_link(F.col("html"))
    return search_fetches(pages).select(
        "url", "fetched_at", F.when(href.isNotNull(), F.concat(F.lit(LINK_BASE), href)).alias("profile_url")
    )


def photo_urls(pages: DataFrame) -> DataFrame:
    return parsed_profiles(pages).select("url", "fetched_at", F.col("p.photo").alias("photo"))


def detail_rows(pages: DataFrame) -> DataFrame:
    return parsed_profiles(pages).select("url", "fetched_at", F.col("p.rows").alias("rows"))


def clean_names(pages: DataFrame) -> DataFrame:
    return parsed_profiles(pages).select("url", "fetched_at", F.col("p.full_name").alias("full_name"))


def labelled_values(pages: DataFrame) -> DataFrame:
    """Per profile fetch and label, the value next to the label, or no data."""
    return parsed_profiles(pages).select("url", "fetched_at", F.explode("p.labels").alias("l")).select(
        "url", "fetched_at", F.col("l.label").alias("label"), F.col("l.value").alias("value")
    )


def playing_positions(pages: DataFrame) -> DataFrame:
    return parsed_profiles(pages).select("url", "fetched_at", F.col("p.position").alias("position"))


def missing_defaults(pages: DataFrame) -> DataFrame:
    """Per profile fetch: how many of the eight fields fell back to no data."""
    fields = parsed_profiles(pages).select("url", "fetched_at", *field_columns())
    names = F.array(*[F.when(F.col(f) == F.lit(NO_DATA), F.lit(f)) for f in PROFILE_FIELDS])
    missing = F.filter(names, lambda x: x.isNotNull())
    return fields.select("url", "fetched_at", F.size(missing).cast("int").alias("missing"), missing.alias("missing_fields"))


def player_profiles(players: DataFrame, pages: DataFrame) -> DataFrame:
    """For each named player: search page, then profile page, then fields.

    Every url resolves to its latest successful fetch. Only pages that some
    player reaches are parsed: the wanted urls are matched against the
    (url, latest fetch time) keys first, and page bodies move only for
    those. Each page is parsed once, whatever number of players (namesakes)
    lead to it, and the small parsed results meet the players by url. A
    missing page gives the no-data default in every field.
    """
    usable = _usable(pages)
    latest = usable.groupBy("url").agg(F.max("fetched_at").alias("fetched_at"))

    def bodies(urls: DataFrame) -> DataFrame:
        keys = latest.join(urls.distinct(), "url", "left_semi")
        return usable.join(keys, ["url", "fetched_at"])

    wanted = search_urls(players)
    href = search_first_link(F.col("html"))
    # One small row per search page; stored once so the pages are parsed once
    # although the links feed both the profile lookup and the final join.
    links = checkpointed(bodies(wanted.select(F.col("search_url").alias("url"))).select(
        F.col("url").alias("search_url"),
        F.when(href.isNotNull(), F.concat(F.lit(LINK_BASE), href)).alias("profile_url"),
    ))
    linked = links.where(F.col("profile_url").startswith(PROFILE_PREFIX)).select(F.col("profile_url").alias("url"))
    profiles = bodies(linked).select(
        F.col("url").alias("profile_url"), profile(F.col("html")).alias("p")
    ).select("profile_url", *field_columns())
    joined = wanted.join(links, "search_url", "left").join(profiles, "profile_url", "left")
    return joined.select(
        "playerID", "search_url", "profile_url",
        *[F.coalesce(F.col(f), F.lit(NO_DATA)).alias(f) for f in PROFILE_FIELDS],
    )


# --- jobs over a folder of source tables -------------------------------------------------


def run_player_profiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return player_profiles(*read_tables(spark, tables_dir, "fd_players", "html_pages"))


def run_search_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return search_urls(read_table(spark, tables_dir, "fd_players"))


def run_first_links(spark: SparkSession, tables_dir: str) -> DataFrame:
    return first_links(read_table(spark, tables_dir, "html_pages"))


def run_photo_urls(spark: SparkSession, tables_dir: str) -> DataFrame:
    return photo_urls(read_table(spark, tables_dir, "html_pages"))


def run_detail_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    return detail_rows(read_table(spark, tables_dir, "html_pages"))


def run_clean_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    return clean_names(read_table(spark, tables_dir, "html_pages"))


def run_labelled_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    return labelled_values(read_table(spark, tables_dir, "html_pages"))


def run_playing_positions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return playing_positions(read_table(spark, tables_dir, "html_pages"))


def run_missing_defaults(spark: SparkSession, tables_dir: str) -> DataFrame:
    return missing_defaults(read_table(spark, tables_dir, "html_pages"))


# --- the same results stated in SQL over the source tables, used as test oracles ----------

SEARCH_URLS_SQL = """
SELECT playerID, 'https://futbol.example.org/es/busqueda?q=' || replace(name, ' ', '+') || '&tipo=j' AS search_url
FROM fd_players WHERE name IS NOT NULL
"""
