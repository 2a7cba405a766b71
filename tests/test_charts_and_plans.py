"""Chart thinning and page plans on generated series of one symbol."""

import pytest
from pyspark.sql import functions as F

from barlake.operators import charts, paging


def series(spark, n, symbol="S"):
    start = F.lit("2024-01-01 00:00:00").cast("timestamp_ntz")
    return spark.range(n).select(
        (start + F.make_interval(mins=F.col("id").cast("int"))).alias("date"),
        F.col("id").cast("double").alias("open"),
        F.col("id").cast("double").alias("high"),
        F.col("id").cast("double").alias("low"),
        F.col("id").cast("double").alias("close"),
        F.col("id").alias("volume"),
        F.lit(symbol).alias("symbol"),
    )


@pytest.mark.parametrize("n,points", [(1, 1), (800, 800), (801, 401), (1600, 800), (1601, 534), (5000, 715)])
def test_thinning_table(spark, n, points):
    out = charts.chart_series(series(spark, n))
    assert out.count() == points
    assert out.where("i = 0").count() == 1


@pytest.mark.parametrize(
    "n,cap,pages",
    [(12001, 2000000, [(1, 5000), (5001, 10000), (10001, 12001)]), (12001, 7000, [(1, 5000), (5001, 7000)]),
     (12001, 500, [(1, 500)]), (5000, 2000000, [(1, 5000)])],
)
def test_page_plan_table(spark, n, cap, pages):
    plan = paging.page_plan(series(spark, n), total_limit=cap).orderBy("page").collect()
    assert [(r.first_row, r.last_row) for r in plan] == pages
    assert {r.total_pages for r in plan} == {len(pages)}


def test_page_walk_concatenates_pages(spark):
    bars = series(spark, 12001)
    walk = paging.page_walk(bars, "s", total_limit=7000)
    assert walk.count() == 7000
    assert [r.page for r in walk.groupBy("page").count().orderBy("page").collect()] == [1, 2]
    p2 = paging.numbered_page(bars, "s", page=2, total_limit=7000)
    assert p2.count() == 2000
    assert paging.numbered_page(bars, "s", page=3, total_limit=7000).count() == 0
    assert paging.page_walk(bars, "s", total_limit=-5).count() == 0


def test_page_chart_of_full_page(spark):
    bars = series(spark, 6000)
    chart = charts.page_chart(bars, "S", page=1, total_limit=2_000_000)
    assert chart.count() == 715
