"""Profile extraction from stored pages, on pages built here.

The pages below are made up for the tests; they follow the layout of the
player site, including its broken variants.
"""

import datetime as dt

import pytest

from touchline.functions.html import first_link, profile_fields
from touchline.plans import profiles as PR
from touchline.sources.schemas import FD_PLAYERS, HTML_PAGES

ROOT = "https://futbol.example.org/"

SEARCH = (
    '<a href="menu.html">Menu</a>\n'
    '<table><tr><td><a href="j/j1.html">Ana Ruiz</a></td><td><a href="j/j2.html">Other</a></td></tr></table>'
)

PROFILE = """<div class="carousel-inner"><div><img src="../../i/j/1.jpg"></div></div>
<div class="col taula-dades pl-0 pr-0 pb-0 pt-0 pt-2 pb-2 d-flex align-items-center">
<div class="row"><div>Nombre completo:</div>
<div class="col-md-9">
    Ana Ruiz Soto
</div>
</div>
<div class="row"><div>Fecha de nacimiento:</div>
<div class="col-md-9">31/12/1990 (31 a&ntilde;os)</div>
</div>
<div class="row"><div>Lugar de nacimiento:</div>
<div class="col-md-9"><a href="l/1.html">Le&oacute;n</a></div>
</div>
<div class="row"><div>Pa&iacute;s de nacimiento:</div>
<div class="col-md-9">España</div>
</div>
<div class="row"><div>Altura:</div>
<div class="col-md-9">170 cm</div>
</div>
<div class="row"><div>Peso:</div>
<div class="col-md-9">62 kg</div>
</div>
<div class="row"><div>Demarcaci&oacute;n:</div>
<div class="float-left">Líbero</div>
</div>
</div>
"""

EXPECTED = {
    "photo": ROOT + "i/j/1.jpg",
    "full_name": "Ana Ruiz Soto",
    "labels": ["31/12/1990 (31 años)", "León", "España", "170 cm", "No hay datos"],
    "position": "Líbero",
}


def _check(fields):
    assert fields["photo"] == EXPECTED["photo"]
    assert fields["full_name"] == EXPECTED["full_name"]
    assert [x["value"] for x in fields["labels"]] == EXPECTED["labels"]
    assert fields["position"] == EXPECTED["position"]


def test_search_page_first_link():
    assert first_link(SEARCH) == "j/j1.html"
    assert first_link("<p>no results</p>") is None
    assert first_link("<table><tr><th><a name='x'>h</a></th></tr></table>") is None
    assert first_link(None) is None


@pytest.mark.parametrize("newline", ["\n", "\r\n"])
def test_profile_fields(newline):
    _check(profile_fields(PROFILE.replace("\n", newline)))


def test_profile_rows_text():
    rows = profile_fields(PROFILE)["rows"]
    assert rows[0] == "Nombre completo: Ana Ruiz Soto"
    assert "Peso: 62 kg" not in rows
    assert rows[-1] == "Demarcación: Líbero"


def test_broken_pages_give_defaults():
    for page in ["", "<html><body>404 Not Found</body></html>", "<div class='row'>", "<<<>>>", None]:
        f = profile_fields(page)
        assert f["photo"] == "No hay datos" and f["full_name"] == "No hay datos" and f["rows"] == []
        assert all(x["value"] == "No hay datos" for x in f["labels"])


def test_position_of_two_words_and_of_long_text():
    page = PROFILE.replace("Líbero", "Media punta")
    assert profile_fields(page)["position"] == "Media punta"
    page = PROFILE.replace("Líbero", "Media punta izquierda")
    assert profile_fields(page)["position"] == "No hay datos"


def test_player_profiles_job(spark):
    when = dt.datetime(2022, 8, 1, 10, 0, 0)
    later = dt.datetime(2022, 9, 1, 10, 0, 0)
    search_url = "https://futbol.example.org/es/busqueda?q=Ana+Ruiz&tipo=j"
    pages = spark.createDataFrame(
        [
            (search_url, SEARCH.replace("j/j1.html", "j/j7.html"), 200, when),
            (search_url, SEARCH, 200, later),
            (search_url, None, 503, dt.datetime(2022, 10, 1)),
            ("https://futbol.example.org/es/j/j1.html", PROFILE, 200, when),
            ("https://futbol.example.org/es/busqueda?q=Bo+Lind&tipo=j", "<p>none</p>", 200, when),
        ],
        HTML_PAGES,
    )
    players = spark.createDataFrame([(1, "Ana Ruiz"), (2, "Bo Lind"), (3, None), (4, "Ana Ruiz")], FD_PLAYERS)
    got = {r["playerID"]: r for r in PR.player_profiles(players, pages).collect()}
    assert sorted(got) == [1, 2, 4]
    one = got[1]
    assert one["profile_url"] == "https://futbol.example.org/es/j/j1.html"
    assert [one[f] for f in PR.PROFILE_FIELDS] == [
        EXPECTED["photo"], EXPECTED["full_name"], *EXPECTED["labels"], EXPECTED["position"]
    ]
    assert got[4]["full_name"] == "Ana Ruiz Soto"
    assert got[2]["profile_url"] is None
    assert all(got[2][f] == "No hay datos" for f in PR.PROFILE_FIELDS)
    missing = {r["url"]: r for r in PR.missing_defaults(pages).collect()}
    assert missing["https://futbol.example.org/es/j/j1.html"]["missing_fields"] == ["weight"]


def test_single_field_tables(spark):
    """Each table of one field holds a row per fetch of its kind of page."""
    when = dt.datetime(2022, 8, 1, 10, 0, 0)
    search = "https://futbol.example.org/es/busqueda?q={}&tipo=j"
    profile = "https://futbol.example.org/es/j/j{}.html"
    pages = spark.createDataFrame(
        [
            (search.format("Ana"), SEARCH, 200, when),
            (search.format("Bo"), "<p>none</p>", 200, when),
            (profile.format(1), PROFILE, 200, when),
            (profile.format(2), "<html></html>", 200, when),
        ],
        HTML_PAGES,
    )
    values = lambda table, column: {r["url"]: r[column] for r in table.collect()}
    assert values(PR.first_links(pages), "profile_url") == {search.format("Ana"): profile.format(1), search.format("Bo"): None}
    for table, column, want in [
        (PR.photo_urls, "photo", EXPECTED["photo"]),
        (PR.clean_names, "full_name", EXPECTED["full_name"]),
        (PR.playing_positions, "position", EXPECTED["position"]),
    ]:
        assert values(table(pages), column) == {profile.format(1): want, profile.format(2): "No hay datos"}
    rows = values(PR.detail_rows(pages), "rows")
    assert rows[profile.format(1)] == profile_fields(PROFILE)["rows"] and rows[profile.format(2)] == []


def test_search_urls_keep_spaces_and_accents(spark):
    players = spark.createDataFrame([(1, " José  O'Neil "), (2, None)], FD_PLAYERS)
    got = PR.search_urls(players).collect()
    assert [tuple(r) for r in got] == [
        (1, "https://futbol.example.org/es/busqueda?q=+José++O'Neil+&tipo=j")
    ]


def test_profile_after_thousands_of_unclosed_tags():
    _check(profile_fields("<p>" * 5000 + PROFILE))
    assert first_link("<p>" * 5000 + SEARCH) == "j/j1.html"
