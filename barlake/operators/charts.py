"""Thinning ordered bars to a bounded number of chart points.

A series of n bars keeps the rows whose 0-based position i satisfies
i % step == 0, with step = ceil(n / max_points) when n > max_points, else 1.
The first row is always kept; at most max_points rows are.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import display_label
from barlake.operators.paging import numbered_page
from barlake.operators.ranking import build_rank_index, per_symbol_pages
from barlake.schema import CHART_POINTS


def thinning_step(n: Column, max_points: int = CHART_POINTS) -> Column:
    """Step between kept positions for a series of n rows."""
    return F.when(n > max_points, F.ceil(n / F.lit(max_points))).otherwise(F.lit(1)).cast("bigint")


def chart_series(bars: DataFrame, max_points: int = CHART_POINTS) -> DataFrame:
    """Every symbol's bars thinned to at most `max_points` points of label and close.

    Uses the rank index, so each distinct bar learns its position and its
    symbol's step from a one-row-per-symbol table and only kept positions are
    produced. Columns: symbol, i, label, close.
    """
    if max_points < 1:
        raise ValueError("max_points must be >= 1")
    index = build_rank_index(bars)
    pages = index.symbols.select(
        "symbol",
        F.lit(1).cast("bigint").alias("page_lo"),
        F.col("total").alias("page_hi"),
        thinning_step(F.col("total"), max_points).alias("step"),
    )
    kept = per_symbol_pages(index, pages)
    return kept.select(
        "symbol",
        (F.col("rank") - 1).alias("i"),
        display_label("date").alias("label"),
        "close",
    )


def thin_page(page_rows: DataFrame, max_points: int = CHART_POINTS) -> DataFrame:
    """Thin an already-fetched page (rows with `rank`, at most one dashboard page) to chart points.

    The page is small by construction, so one window over it is bounded.
    Columns: i, label, close.
    """
    w = Window.orderBy("rank")
    numbered = page_rows.select(
        (F.row_number().over(w) - 1).cast("bigint").alias("i"),
        F.count(F.lit(1)).over(Window.partitionBy()).alias("n"),
        "date",
        "close",
    )
    return numbered.where(F.col("i") % thinning_step(F.col("n"), max_points) == 0).select(
        "i", display_label("date").alias("label"), "close"
    )


def page_chart(
    bars: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    page: int = 1,
    total_limit: int | None = None,
    max_points: int = CHART_POINTS,
) -> DataFrame:
    """The dashboard chart: dashboard page `page` of one symbol, thinned to chart points."""
    rows = numbered_page(bars, symbol, start, end, page, total_limit)
    return thin_page(rows, max_points)


# SQL statement of what `chart_series` returns, over a `minute_bars` view.
CHART_SERIES_SQL = """
SELECT symbol, i, coalesce(strftime(date, '%Y.%m.%d %H:%M:%S'), '') AS label, close FROM (
  SELECT symbol, date, close,
         row_number() OVER (PARTITION BY symbol ORDER BY $order) - 1 AS i,
         count(*) OVER (PARTITION BY symbol) AS n
  FROM minute_bars)
WHERE i % (CASE WHEN n > 800 THEN CAST(ceil(n / 800) AS BIGINT) ELSE 1 END) = 0
"""
