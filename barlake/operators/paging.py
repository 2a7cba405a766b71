"""Ordered pages of bars: the flagship lookup and its per-symbol and dashboard forms.

A page is the run of matching bars numbered `offset + 1 .. offset + limit` in
the bar order (time, then open, high, low, close, volume; nulls last).

Small pages of one symbol are a top-k: every task keeps only its best
`offset + limit` rows and one final merge picks the page, so the symbol's rows
are never shuffled. Deep pages, and pages for every symbol at once, use the
rank index, which numbers rows without gathering a symbol in one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.dates import filter_bounds
from barlake.functions.ordering import bar_order
from barlake.operators.ranking import build_rank_index, per_symbol_pages
from barlake.schema import (
    DAY,
    BAR_VALUES,
    DEFAULT_TOTAL_LIMIT,
    MAX_LIMIT,
    PAGE_SIZE,
    dashboard_page,
    page_args,
)
from barlake.sources.store import symbol_rows

# Largest offset + limit answered as a top-k; deeper pages use the rank index.
TOP_K_ROWS = 100_000
# Spark's setting for the most rows of a per-group limit that it applies before a shuffle.
GROUP_LIMIT_SETTING = "spark.sql.optimizer.windowGroupLimitThreshold"


def _ranked_page(rows: DataFrame, offset: int, limit: int) -> DataFrame:
    """Rows numbered offset+1..offset+limit of one symbol's `rows`, with `rank`."""
    if limit <= 0:
        return rows.select(F.lit(0).cast("bigint").alias("rank"), *BAR_VALUES).limit(0)
    if offset + limit <= TOP_K_ROWS:
        top = rows.select(*BAR_VALUES).orderBy(*bar_order()).offset(offset).limit(limit)
        # At most TOP_K_ROWS rows remain, so numbering them in one window is bounded.
        number = F.row_number().over(Window.orderBy(*bar_order())) + F.lit(offset)
        return top.select(number.cast("bigint").alias("rank"), *BAR_VALUES)
    index = build_rank_index(rows)
    pages = index.symbols.select(
        "symbol",
        F.lit(offset + 1).cast("bigint").alias("page_lo"),
        F.lit(offset + limit).cast("bigint").alias("page_hi"),
        F.lit(1).cast("bigint").alias("step"),
    )
    return per_symbol_pages(index, pages).select("rank", *BAR_VALUES).orderBy("rank")


def stock_page(
    bars: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int | None = None,
    offset: int | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """One symbol's bars within the bounds, in bar order, rows offset+1..offset+limit.

    The symbol argument is normalised (outer white space removed, upper-cased)
    and matched exactly. Raises ValueError for a limit outside 1..2,000,000 or a
    negative offset. Columns: rank, date, open, high, low, close, volume.
    """
    limit, offset = page_args(limit, offset)
    rows = filter_bounds(symbol_rows(bars, symbol), start, end, whole_end_day)
    return _ranked_page(rows, offset, limit)


def page_by_days(bars: DataFrame, days: DataFrame, symbol: str, limit: int | None = None, offset: int | None = None) -> DataFrame:
    """`stock_page` without date bounds, for deep offsets: reads only the days that hold the page.

    `days` is the store's day catalog, whose counts say on which days the rows
    offset+1..offset+limit lie.
    """
    limit, offset = page_args(limit, offset)
    rows = symbol_rows(bars, symbol)
    held = symbol_rows(days, symbol).where((F.col("rows_before") < offset + limit) & (F.col("rows_before") + F.col("row_count") > offset))
    first, low, high, timeless = held.agg(F.min("rows_before"), F.min("day"), F.max("day"), F.bool_or(F.col("day").isNull())).first()
    if first is None:
        return _ranked_page(rows, 0, 0)
    inside = F.lit(False) if low is None else F.col("date").cast("date").between(low, high)
    if low is not None and DAY in bars.columns:
        inside = F.col(DAY).between(low, high)
    page = _ranked_page(rows.where(inside | F.col("date").isNull() if timeless else inside), offset - first, limit)
    return page.withColumn("rank", F.col("rank") + first)


def whole_day_page(bars, symbol, start=None, end=None, limit=None, offset=None) -> DataFrame:
    """`stock_page` with every bar of the end day included."""
    return stock_page(bars, symbol, start, end, limit, offset, whole_end_day=True)


def page_all_symbols(
    bars: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    limit: int | None = None,
    offset: int | None = None,
    whole_end_day: bool = False,
) -> DataFrame:
    """The `stock_page` page of every stored symbol in one job.

    Columns: symbol, rank, and the six bar values.
    """
    limit, offset = page_args(limit, offset)
    rows = filter_bounds(bars, start, end, whole_end_day)
    if offset + limit <= int(bars.sparkSession.conf.get(GROUP_LIMIT_SETTING, "1000")):
        # A row-number filter this small becomes a partial per-group limit before
        # the shuffle, so every task sends at most offset + limit rows per symbol.
        number = F.row_number().over(Window.partitionBy("symbol").orderBy(*bar_order()))
        ranked = rows.select("symbol", *BAR_VALUES, number.cast("bigint").alias("rank"))
        page = ranked.where((F.col("rank") > offset) & (F.col("rank") <= offset + limit))
        return page.select("symbol", "rank", *BAR_VALUES)
    index = build_rank_index(rows)
    pages = index.symbols.select(
        "symbol",
        F.lit(offset + 1).cast("bigint").alias("page_lo"),
        F.lit(offset + limit).cast("bigint").alias("page_hi"),
        F.lit(1).cast("bigint").alias("step"),
    )
    return per_symbol_pages(index, pages).select("symbol", "rank", *BAR_VALUES)


def numbered_page(
    bars: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    page: int = 1,
    total_limit: int | None = None,
) -> DataFrame:
    """Dashboard page `page` of one symbol: 5000 rows a page under an overall row cap.

    Nothing is fetched for a page past the cap. Columns: rank (overall row
    number), page, and the six bar values.
    """
    offset, limit = dashboard_page(page, total_limit)
    rows = filter_bounds(symbol_rows(bars, symbol), start, end)
    out = _ranked_page(rows, offset, min(limit, MAX_LIMIT))
    return out.select("rank", F.lit(int(page)).alias("page"), *BAR_VALUES)


def page_walk(
    bars: DataFrame,
    symbol: str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    total_limit: int | None = None,
) -> DataFrame:
    """Every row the pager's next button fetches, page after page, for one symbol.

    Pages of 5000 are fetched until one comes back empty or short, or the cap
    is reached; together they are the first min(cap, matches) rows. The walk
    is computed as that one ranked run, not page by page. Columns: rank, page,
    and the six bar values.
    """
    cap = DEFAULT_TOTAL_LIMIT if not total_limit else int(total_limit)
    rows = filter_bounds(symbol_rows(bars, symbol), start, end)
    out = _ranked_page(rows, 0, max(cap, 0))
    page_no = (F.floor((F.col("rank") - 1) / PAGE_SIZE) + 1).cast("int")
    return out.select("rank", page_no.alias("page"), *BAR_VALUES)


def _matching_counts(bars, start, end) -> DataFrame:
    return filter_bounds(bars, start, end).groupBy("symbol").agg(F.count(F.lit(1)).alias("n"))


def page_plan(
    bars: DataFrame,
    start: dt.date | None = None,
    end: dt.date | None = None,
    total_limit: int | None = None,
) -> DataFrame:
    """Pagination plan of every symbol with matches: one row per page with its row range.

    total_limit defaults to 500 and must be in 1..2,000,000. Columns: symbol,
    page, total_rows, total_pages, first_row, last_row.
    """
    cap = DEFAULT_TOTAL_LIMIT if total_limit is None else int(total_limit)
    if not 1 <= cap <= MAX_LIMIT:
        raise ValueError(f"total_limit must be in 1..{MAX_LIMIT}, got {cap}")
    counts = _matching_counts(bars, start, end)
    total_rows = F.least(F.lit(cap).cast("bigint"), F.col("n"))
    plan = counts.select(
        "symbol",
        total_rows.alias("total_rows"),
        F.greatest(F.lit(1), F.ceil(total_rows / PAGE_SIZE)).cast("int").alias("total_pages"),
    ).withColumn("page", F.explode(F.sequence(F.lit(1), F.col("total_pages"))))
    return plan.select(
        "symbol",
        "page",
        "total_rows",
        "total_pages",
        ((F.col("page") - 1).cast("bigint") * PAGE_SIZE + 1).alias("first_row"),
        F.least(F.col("page").cast("bigint") * PAGE_SIZE, F.col("total_rows")).alias("last_row"),
    )


def queryable_rows(bars: DataFrame, start=None, end=None) -> DataFrame:
    """Largest useful page length per symbol with matches: its match count clamped to 1..2,000,000."""
    counts = _matching_counts(bars, start, end)
    return counts.select(
        "symbol",
        F.col("n").alias("row_count"),
        F.least(F.lit(MAX_LIMIT).cast("bigint"), F.greatest(F.lit(1).cast("bigint"), F.col("n"))).alias(
            "max_limit"
        ),
    )


# SQL statements of what the page queries return, over a `minute_bars` view.
# Placeholders: $order (bar order), $symbol (normalised, quoted), $bounds (of the
# date), $start, $end (DATE literals), $offset, $limit, $total_limit, $cap.
STOCK_PAGE_SQL = """
SELECT rank, date, open, high, low, close, volume FROM (
  SELECT row_number() OVER (ORDER BY $order) AS rank, *
  FROM minute_bars
  WHERE symbol = $symbol AND $bounds)
WHERE rank > $offset AND rank <= $offset + $limit
"""

WHOLE_DAY_PAGE_SQL = """
SELECT rank, date, open, high, low, close, volume FROM (
  SELECT row_number() OVER (ORDER BY $order) AS rank, *
  FROM minute_bars
  WHERE symbol = $symbol AND date >= CAST($start AS TIMESTAMP)
    AND date < CAST($end AS TIMESTAMP) + INTERVAL 1 DAY)
WHERE rank > $offset AND rank <= $offset + $limit
"""

PAGES_OF_ALL_SYMBOLS_SQL = """
SELECT symbol, rank, date, open, high, low, close, volume FROM (
  SELECT row_number() OVER (PARTITION BY symbol ORDER BY $order) AS rank, *
  FROM minute_bars
  WHERE $bounds)
WHERE rank > $offset AND rank <= $offset + $limit
"""

NUMBERED_PAGE_SQL = """
SELECT rank, CAST($page AS INTEGER) AS page, date, open, high, low, close, volume FROM (
  SELECT row_number() OVER (ORDER BY $order) AS rank, *
  FROM minute_bars
  WHERE symbol = $symbol AND $bounds)
WHERE rank > ($page - 1) * 5000 AND rank <= ($page - 1) * 5000 + least(5000, $cap - ($page - 1) * 5000)
"""

PAGE_WALK_SQL = """
SELECT rank, CAST((rank - 1) // 5000 + 1 AS INTEGER) AS page, date, open, high, low, close, volume FROM (
  SELECT row_number() OVER (ORDER BY $order) AS rank, *
  FROM minute_bars
  WHERE symbol = $symbol AND $bounds)
WHERE rank <= $cap
"""

PAGE_PLAN_SQL = """
WITH n AS (
  SELECT symbol, least($total_limit, count(*)) AS total_rows
  FROM minute_bars
  WHERE $bounds
  GROUP BY symbol),
p AS (SELECT symbol, total_rows, CAST(greatest(1, ceil(total_rows / 5000)) AS INTEGER) AS total_pages FROM n)
SELECT symbol, CAST(page AS INTEGER) AS page, CAST(total_rows AS BIGINT) AS total_rows, total_pages,
       CAST((page - 1) * 5000 + 1 AS BIGINT) AS first_row,
       CAST(least(page * 5000, total_rows) AS BIGINT) AS last_row
FROM p, range(1, total_pages + 1) AS r(page)
"""

QUERYABLE_ROWS_SQL = """
SELECT symbol, count(*) AS row_count, CAST(least(2000000, greatest(1, count(*))) AS BIGINT) AS max_limit
FROM minute_bars
WHERE $bounds
GROUP BY symbol
"""
