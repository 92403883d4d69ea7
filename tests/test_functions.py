"""Column helpers and display formatting on rows made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from touchline.functions.columns import calendar_age, money_text, ratio, search_url


def test_ratio_calendar_age_and_urls(spark):
    df = spark.createDataFrame(
        [(4, 0, dt.date(1990, 12, 31), "Ana Ruiz"), (3, 2, None, " O'Neil "), (None, 5, dt.date(2000, 2, 29), None)],
        "a long, b long, born date, name string",
    )
    got = df.select(
        ratio(F.col("a"), F.col("b")).alias("r"),
        calendar_age(F.col("born"), "2022-01-01").alias("age"),
        search_url(F.col("name")).alias("url"),
        money_text(F.col("a").cast("double")).alias("money"),
    ).collect()
    assert [r["r"] for r in got] == [None, 1.5, None]
    assert [r["age"] for r in got] == [32, None, 22]
    assert got[1]["url"] == "https://futbol.example.org/es/busqueda?q=+O'Neil+&tipo=j"
    assert got[2]["url"] is None
    assert [r["money"] for r in got] == ["4.00 €", "3.00 €", None]


@pytest.mark.parametrize("value,text", [
    (1e15, "1000000000000000.0"), (0.1, "0.1"), (123.456, "123.456"), (-2.5, "-2.5"), (float("nan"), "NaN"),
    (1.19e7, "11900000.0"), (1e-5, "0.00001"), (-1.2345e-7, "-0.00000012345"), (1.5e22, "15000000000000000000000.0"),
    (0.0, "0.0"), (123456789.125, "123456789.125"), (1.2345678901234567e-4, "0.00012345678901234567"),
])
def test_double_text_shortest_form(spark, value, text):
    from touchline.functions.columns import double_text

    got = spark.createDataFrame([(value,)], "v double").select(double_text(F.col("v"))).collect()[0][0]
    assert got == text
    if value == value:
        assert float(got) == value


def test_double_text_reads_back_for_many_values(spark):
    import random

    from touchline.functions.columns import double_text

    rng = random.Random(7)
    values = [rng.uniform(-1, 1) * 10 ** rng.randint(-12, 20) for _ in range(2000)]
    rows = spark.createDataFrame([(v,) for v in values], "v double").select("v", double_text(F.col("v")).alias("t"))
    for v, t in rows.collect():
        assert "E" not in t and "." in t and float(t) == v
