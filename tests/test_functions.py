from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from barlake.functions.cells import parse_price, parse_time, parse_volume
from barlake.functions.dates import day_text, display_label, time_text
from barlake.functions.symbols import normalise_symbol_text, normalised_symbol, symbol_from_file_name
from landing_fixture import ts

WHITE = ["\t", "\n", "\r", " ", " ", " ", "　", "\x1c", "\x0b"]


@settings(max_examples=20, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(WHITE + list("abcXYZ019 &+-_ß")), max_size=12), min_size=1, max_size=50))
def test_symbol_normalisation_agrees_between_python_and_spark(spark, texts):
    df = spark.createDataFrame([(t,) for t in texts], "s string")
    got = [r.n for r in df.select(normalised_symbol("s").alias("n")).collect()]
    assert got == [normalise_symbol_text(t) for t in texts]


def test_normalisation_examples():
    assert normalise_symbol_text(" \tqlx 100\n") == "QLX 100"
    assert normalise_symbol_text(" alpha ") == "ALPHA"
    assert normalise_symbol_text("straße") == "STRASSE"


def test_symbol_from_file_name(spark):
    names = ["X_minute_Y_minute.csv", "A+B_minute.csv", "ab _minute.csv", "IDX 50_minute.csv", "007_minute.csv"]
    df = spark.createDataFrame([(n,) for n in names], "name string")
    got = [r.s for r in df.select(symbol_from_file_name("name").alias("s")).collect()]
    assert got == ["X_Y", "A+B", "ab ", "IDX 50", "007"]


def test_cell_parsers(spark):
    cells = ["2024-01-02 09:18:00", "2024-01-02T09:18:00", "2024-01-02 09:18:00+05:30", "02/01/2024 09:18",
             "2024-01-02", "x", "", None, "100.0", "10.7", "-10.7", "1e5", "n/a", "21700", ".5"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    rows = df.select(
        parse_time(F.col("c")).alias("t"), parse_price(F.col("c")).alias("p"), parse_volume(F.col("c")).alias("v")
    ).collect()
    times = [r.t for r in rows]
    assert times[:3] == [ts("2024-01-02 09:18:00")] * 3
    assert times[3:] == [None] * 12
    prices = [r.p for r in rows]
    assert prices[8:] == [100.0, 10.7, -10.7, None, None, 21700.0, 0.5]
    vols = [r.v for r in rows]
    assert vols[8:] == [100, 10, -10, None, None, 21700, 0]


def test_time_texts(spark):
    df = spark.createDataFrame([(ts("2024-01-02 09:15:00"),), (None,)], "d timestamp_ntz")
    rows = df.select(time_text("d").alias("t"), day_text("d").alias("day"), display_label("d").alias("l")).collect()
    assert (rows[0].t, rows[0].day, rows[0].l) == ("2024-01-02 09:15:00", "2024-01-02", "2024.01.02 09:15:00")
    assert (rows[1].t, rows[1].day, rows[1].l) == (None, "", "")


@settings(max_examples=15, deadline=None)
@given(st.lists(st.text(alphabet=st.sampled_from(list("0123456789.+-eE :T/xN")), max_size=26), min_size=1, max_size=80))
def test_cheap_cell_checks_equal_the_patterns(spark, texts):
    from barlake.functions.cells import DECIMAL_PATTERN, TIME_PATTERN

    shaped = [t[:4] + "-" + t[4:] for t in texts] + ["2024-01-02 09:18:00", "2024-01-02T09:18:00-05:30"]
    df = spark.createDataFrame([(t,) for t in texts + shaped], "c string")
    c = F.col("c")
    rows = df.select(
        c.rlike(DECIMAL_PATTERN).alias("dec_re"),
        parse_price(c).isNotNull().alias("dec"),
        c.rlike(TIME_PATTERN).alias("time_re"),
        parse_time(c).isNotNull().alias("time"),
        F.try_to_timestamp(F.translate(F.substring(c, 1, 19), "T", " "), F.lit("yyyy-MM-dd HH:mm:ss")).isNotNull().alias("valid_clock"),
    ).collect()
    for r in rows:
        assert r.dec == r.dec_re
        assert r.time == (r.time_re and r.valid_clock)
