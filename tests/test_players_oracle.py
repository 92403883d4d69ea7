"""Directory and career-statistics jobs against their SQL statements."""

import pytest

from tests.conftest import assert_same_rows, sql_rows
from touchline.plans import directory as D
from touchline.plans import features as FT

CASES = [
    (D.run_player_directory, D.PLAYER_DIRECTORY_SQL),
    (D.run_name_matches, D.NAME_MATCHES_SQL),
    (D.run_calendar_age, D.CALENDAR_AGE_SQL),
    (D.run_directory_top_rows, D.DIRECTORY_TOP_ROWS_SQL),
    (D.run_unmatched_market_values, D.UNMATCHED_MARKET_VALUES_SQL),
    (D.run_namesake_report, D.NAMESAKE_REPORT_SQL),
    (D.run_csv_sink_indexed, D.CSV_SINK_INDEXED_SQL),
    (FT.run_career_totals, FT.CAREER_TOTALS_SQL),
    (FT.run_appearance_seasons, FT.APPEARANCE_SEASONS_SQL),
    (FT.run_distinct_seasons, FT.DISTINCT_SEASONS_SQL),
    (FT.run_players_by_seasons, FT.PLAYERS_BY_SEASONS_SQL),
    (FT.run_player_season_stats, FT.PLAYER_SEASON_STATS_SQL),
    (FT.run_orphan_appearances, FT.ORPHAN_APPEARANCES_SQL),
    (FT.run_player_features, FT.PLAYER_FEATURES_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql(spark, sf, duck, job, sql):
    assert_same_rows(job(spark, sf), sql_rows(duck, sql))


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_sql_on_odd_rows(spark, odd, duck_odd, job, sql):
    assert_same_rows(job(spark, odd), sql_rows(duck_odd, sql))
