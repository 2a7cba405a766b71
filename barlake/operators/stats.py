"""Summaries of the bar store: statistics, symbol lists, date ranges and profiles.

All of these are single-pass aggregates. Partial aggregation runs before the
shuffle, so even a symbol holding a large share of the rows sends one partial
row per task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import filter_bounds
from barlake.functions.ordering import bar_order
from barlake.functions.symbols import normalise_symbol_text
from barlake.schema import BAR_COLUMNS
from barlake.sources.store import symbol_rows

def stat_columns() -> list:
    """first and last non-null time, row count, lowest low and highest high."""
    return [
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.count(F.lit(1)).alias("row_count"),
        F.min("low").alias("min_price"),
        F.max("high").alias("max_price"),
    ]


def symbol_stats(
    bars: DataFrame, symbol: str, start: dt.date | None = None, end: dt.date | None = None
) -> DataFrame:
    """Statistics of one symbol within the bounds; no row when nothing matches.

    min_date and max_date span the non-null times, row_count counts every
    match (repeats and nulls included), min_price is the lowest low and
    max_price the highest high.
    """
    rows = filter_bounds(symbol_rows(bars, symbol), start, end)
    agg = rows.agg(*stat_columns())
    return agg.where(F.col("row_count") > 0).select(
        F.lit(normalise_symbol_text(symbol)).alias("symbol"), "*"
    )


def all_symbol_stats(bars: DataFrame, start=None, end=None) -> DataFrame:
    """`symbol_stats` of every stored symbol with at least one match, in one job."""
    return filter_bounds(bars, start, end).groupBy("symbol").agg(*stat_columns())


def symbol_catalog(bars: DataFrame) -> DataFrame:
    """Date range, row count and price range of every stored symbol (no bounds)."""
    return bars.groupBy("symbol").agg(*stat_columns())


#: What a day catalog also keeps of the bars that start at 00:00: an end bound takes in these and no others of its day.
MIDNIGHT_COLUMNS = ("midnight_rows", "midnight_min_price", "midnight_max_price")


def day_catalog(bars: DataFrame) -> DataFrame:
    """The same for every stored symbol and calendar day, with the number of the symbol's rows on earlier days.

    Rows without a time form a day of their own, null, after all others.
    """
    return day_summaries(bars).drop(*MIDNIGHT_COLUMNS)


def day_summaries(bars: DataFrame) -> DataFrame:
    """`day_catalog` with `MIDNIGHT_COLUMNS`: all that lookups with date bounds need to be counted and summarised."""
    midnight = F.col("date") == F.col("date").cast("date").cast("timestamp_ntz")
    days = bars.groupBy("symbol", F.col("date").cast("date").alias("day")).agg(
        *stat_columns(),
        F.count_if(midnight).alias("midnight_rows"),
        F.min(F.when(midnight, F.col("low"))).alias("midnight_min_price"),
        F.max(F.when(midnight, F.col("high"))).alias("midnight_max_price"),
    )
    earlier = Window.partitionBy("symbol").orderBy(F.asc_nulls_last("day")).rowsBetween(Window.unboundedPreceding, -1)
    return days.withColumn("rows_before", F.coalesce(F.sum("row_count").over(earlier), F.lit(0)))


def catalog_of_days(days: DataFrame) -> DataFrame:
    """`symbol_catalog` from the rows of a `day_catalog`."""
    return days.groupBy("symbol").agg(
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.sum("row_count").alias("row_count"),
        F.min("min_price").alias("min_price"),
        F.max("max_price").alias("max_price"),
    )


def list_symbols(bars: DataFrame) -> DataFrame:
    """Distinct stored symbols in code-point order with their position and count.

    Columns: pos, symbol, count. One aggregate collects the distinct symbols
    (each task sends only the symbols it saw) and the sorted list is exploded
    with positions, so no window gathers rows in one partition.
    """
    listing = symbol_list_document(bars)
    return listing.select(F.posexplode("symbols").alias("pos", "symbol"), "count").select(
        (F.col("pos") + 1).cast("bigint").alias("pos"), "symbol", "count"
    )


def symbol_list_document(bars: DataFrame) -> DataFrame:
    """One row: symbols (sorted array of distinct stored symbols) and count.

    One aggregate: each task keeps only the distinct symbols it saw, so the
    final merge handles a set of symbols, never rows of bars.
    """
    return bars.agg(F.sort_array(F.collect_set("symbol")).alias("symbols")).select(
        "symbols", F.size("symbols").cast("bigint").alias("count")
    )


def global_date_range(bars: DataFrame) -> DataFrame:
    """Earliest and latest non-null bar time over the whole store."""
    return bars.agg(F.min("date").alias("min_date"), F.max("date").alias("max_date"))


def dataset_profile(bars: DataFrame) -> DataFrame:
    """Total bars and exact number of distinct symbols, in one scan."""
    return bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
    )


def approx_dataset_profile(bars: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Exact bar count and a HyperLogLog++ estimate of distinct symbols.

    The sketch has a fixed size, so no distinct-symbol set is ever built; with
    the default relative standard deviation of 1% the estimate is well within
    5% of the true count.
    """
    return bars.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.approx_count_distinct("symbol", rsd).cast("bigint").alias("symbol_count_approx"),
    )


def preview(bars: DataFrame, n: int = 5) -> DataFrame:
    """The first `n` bars by symbol, then bar order: a fixed, checkable preview."""
    return bars.select(*BAR_COLUMNS).orderBy(F.col("symbol").asc_nulls_last(), *bar_order()).limit(n)


# SQL statements of what the summaries return, over a `minute_bars` view.
SYMBOL_STATS_SQL = """
SELECT $symbol AS symbol, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count,
       min(low) AS min_price, max(high) AS max_price
FROM minute_bars
WHERE symbol = $symbol AND $bounds
HAVING count(*) > 0
"""

ALL_SYMBOL_STATS_SQL = """
SELECT symbol, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count,
       min(low) AS min_price, max(high) AS max_price
FROM minute_bars
WHERE $bounds
GROUP BY symbol
"""

SYMBOL_CATALOG_SQL = """
SELECT symbol, min(date) AS min_date, max(date) AS max_date, count(*) AS row_count,
       min(low) AS min_price, max(high) AS max_price
FROM minute_bars GROUP BY symbol
"""

DAY_CATALOG_SQL = """
SELECT symbol, CAST(date AS DATE) AS day, count(*) AS row_count,
       CAST(coalesce(sum(count(*)) OVER (PARTITION BY symbol ORDER BY CAST(date AS DATE) NULLS LAST
                                         ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS BIGINT) AS rows_before,
       min(date) AS min_date, max(date) AS max_date, min(low) AS min_price, max(high) AS max_price
FROM minute_bars GROUP BY symbol, CAST(date AS DATE)
"""

LIST_SYMBOLS_SQL = """
SELECT row_number() OVER (ORDER BY symbol) AS pos, symbol, count(*) OVER () AS count
FROM (SELECT DISTINCT symbol FROM minute_bars)
"""

GLOBAL_DATE_RANGE_SQL = "SELECT min(date) AS min_date, max(date) AS max_date FROM minute_bars"

DATASET_PROFILE_SQL = (
    "SELECT count(*) AS row_count, count(DISTINCT symbol) AS symbol_count FROM minute_bars"
)

PREVIEW_SQL = """
SELECT date, open, high, low, close, volume, symbol FROM minute_bars
ORDER BY symbol ASC NULLS LAST, $order LIMIT 5
"""
