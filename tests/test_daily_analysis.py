"""Curated bars, the volatility forecast and correlations in several blocks."""

import datetime as dt
import math

import pytest

from barlake import jobs
from barlake.operators import curation, returns, volatility
from barlake.schema import BAR_SCHEMA
from landing_fixture import ts


def test_faulty_bars_are_set_aside_with_all_their_faults(spark, tmp_path):
    at, nan, inf = ts("2024-01-02 09:15:00"), float("nan"), float("inf")
    rows = [
        (at, 2.0, 3.0, 1.0, 2.5, 7, "A"), (at, 2.5, 2.75, 2.0, 2.25, 9, "A"), (at, 2.0, 3.0, 1.0, 2.5, 7, "A"),
        (at, 1.0, 1.0, 1.0, 1.0, 0, ""), (None, 2.0, 3.0, 1.0, None, 7, "A"), (at, 2.0, inf, 0.0, 2.0, -1, "A"),
        (at, 4.0, 3.0, 3.5, 2.5, 7, "B"), (at, nan, 3.0, 1.0, 2.5, 7, "B"),
    ]
    bars = spark.createDataFrame(rows, BAR_SCHEMA)
    curation.write_curated(bars, str(tmp_path))
    kept = spark.read.parquet(f"{tmp_path}/bars").drop("of_symbol")
    assert sorted(map(tuple, kept.collect())) == [("", at, 1.0, 1.0, 1.0, 1.0, 0, 1), ("A", at, 2.5, 3.0, 1.0, 2.5, 9, 2)]
    faulty = {(r.symbol, r.open): r.faults for r in spark.read.parquet(f"{tmp_path}/quarantine").where("volume != -1").collect()}
    assert faulty["A", 2.0] == ["date is missing", "close is missing"]
    assert faulty["B", 4.0] == ["high is not the highest", "low is not the lowest"]
    assert spark.read.parquet(f"{tmp_path}/quarantine").count() == 4
    again = curation.curated_bars(kept.select(*bars.columns))
    assert sorted(map(tuple, again.collect())) == [("", at, 1.0, 1.0, 1.0, 1.0, 0, 1), ("A", at, 2.5, 3.0, 1.0, 2.5, 9, 1)]


def test_forecasts_beat_the_last_value_and_use_only_earlier_days(spark, data_dir):
    measured = jobs.daily_volatility(spark, f"{data_dir}/sf0.1")
    found = {(r.symbol, r.day): r for r in volatility.volatility_forecast(measured).collect()}
    assert len(found) >= 500
    error = sum(abs(math.log(r.forecast / r.actual)) for r in found.values())
    assert error <= 0.9 * sum(abs(math.log(r.previous / r.actual)) for r in found.values())
    days = sorted({day for _, day in found})
    middle = days[len(days) // 2]
    changed = measured.selectExpr("symbol", "day", f"volatility * IF(day >= DATE '{middle}', 3, 1) AS volatility")
    for r in volatility.volatility_forecast(changed).where(f"day <= DATE '{middle}'").collect():
        assert math.isclose(r.forecast, found[r.symbol, r.day].forecast)


def test_forecasts_need_an_earlier_day(spark):
    schema = "symbol string, day date, volatility double"
    assert volatility.volatility_forecast(spark.createDataFrame([], schema)).count() == 0
    rows = [("A", dt.date(2024, 1, 2), 0.5), ("A", dt.date(2024, 1, 3), 0.25), ("B", dt.date(2024, 1, 3), 0.25), ("A", dt.date(2024, 1, 4), 0.0)]
    (only,) = volatility.volatility_forecast(spark.createDataFrame(rows, schema)).collect()
    assert (only.symbol, only.actual, only.previous) == ("A", 0.25, 0.5) and math.isclose(only.forecast, 0.5)


@pytest.mark.parametrize("size", [3, 7])
def test_correlations_do_not_depend_on_blocks(spark, data_dir, monkeypatch, size):
    daily = jobs.daily_bars(spark, f"{data_dir}/odd")

    def rounded():
        return sorted((r.symbol_a, r.symbol_b, r.shared_days, r.correlation and round(r.correlation, 9)) for r in returns.return_correlations(daily).collect())

    whole = rounded()
    monkeypatch.setattr(returns, "BLOCK_SYMBOLS", size)
    assert whole and rounded() == whole
