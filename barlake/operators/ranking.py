"""Row numbers of bars in the bar order, per symbol, without a per-symbol task.

Pages, charts and page plans all need "row k of symbol s in the bar order".
A window partitioned by symbol would put a whole symbol into one task, and one
symbol (an index) can hold a large share of all rows. The rank index instead
works in three bounded steps:

1. Exact copies collapse into one distinct row with a `copies` count. The
   aggregation combines map-side, so repeated bars never cross the shuffle
   one by one.
2. Distinct rows are numbered inside (symbol, day). A trading day holds a few
   hundred minutes, so these windows stay small however large a symbol grows.
   Rows with a null time sort last; they are numbered through a range-
   partitioned sort with per-partition prefix sums, so even many of them
   never sit in one task.
3. Per-day totals (one row per symbol and day) get a running sum per symbol,
   which is the number of rows on earlier days. That table grows with the
   calendar span, not with the number of rows.

A distinct row then covers the ranks `rank_lo..rank_hi` (its copies). Callers
pick ranks by range and expand only the ranks they need.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from barlake.functions.ordering import bar_order
from barlake.schema import BAR_VALUES

# Day bucket of bars with a null time; sorts after every real day.
NULL_DAY = dt.date(9999, 12, 31)


@dataclass
class DayIndex:
    """Summaries of the bars, from which every lookup's ranks and statistics follow without the bars.

    days:    symbol, day_key, n, n_midnight, day_before, min_date, max_date,
             min_low, max_high, mid_min_low, mid_max_high
    symbols: symbol, total, dated, min_date, max_date, min_low, max_high
    """

    days: DataFrame
    symbols: DataFrame


@dataclass
class RankIndex(DayIndex):
    """The summaries and the ranked distinct bars: symbol, day_key, the six bar values, copies, rank_lo, rank_hi."""

    rows: DataFrame


def _is_midnight(date_col: Column) -> Column:
    return date_col == date_col.cast("date").cast("timestamp_ntz")


def _number_undated(undated: DataFrame) -> DataFrame:
    """Running copy counts of distinct null-time rows per symbol, split across many tasks.

    Distinct rows are unique in (symbol, values), so a range partitioning on
    that key spreads even one symbol's null-time rows evenly. Each row gets
    its running count within its range partition; the per-partition totals
    (one row per partition and symbol) give the counts of earlier partitions.
    """
    order = [F.col("symbol").asc_nulls_last()] + [F.col(c).asc_nulls_last() for c in BAR_VALUES[1:]]
    placed = (
        undated.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumn("_part", F.spark_partition_id())
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    in_part = Window.partitionBy("_part", "symbol").orderBy("_pos").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    placed = placed.withColumn("_through_part", F.sum("copies").over(in_part))
    parts = placed.groupBy("_part", "symbol").agg(F.sum("copies").alias("_n"))
    earlier_parts = Window.partitionBy("symbol").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    parts = parts.withColumn("_before_part", F.coalesce(F.sum("_n").over(earlier_parts), F.lit(0)))
    numbered = placed.join(parts.select("_part", "symbol", "_before_part"), ["_part", "symbol"])
    return numbered.select(
        "symbol",
        F.lit(NULL_DAY).alias("day_key"),
        *BAR_VALUES,
        "copies",
        (F.col("_before_part") + F.col("_through_part")).alias("through"),
    )


def day_index(summaries: DataFrame) -> DayIndex:
    """The day index held in the day summaries of a store (`stats.day_summaries`)."""
    days = summaries.select(
        "symbol",
        F.coalesce(F.col("day"), F.lit(NULL_DAY)).alias("day_key"),
        F.col("row_count").alias("n"),
        F.col("midnight_rows").alias("n_midnight"),
        F.col("rows_before").alias("day_before"),
        "min_date",
        "max_date",
        F.col("min_price").alias("min_low"),
        F.col("max_price").alias("max_high"),
        F.col("midnight_min_price").alias("mid_min_low"),
        F.col("midnight_max_price").alias("mid_max_high"),
    )
    return DayIndex(days=days, symbols=_symbol_totals(days))


def _symbol_totals(days: DataFrame) -> DataFrame:
    return days.groupBy("symbol").agg(
        F.sum("n").alias("total"),
        F.coalesce(F.sum(F.when(F.col("day_key") != F.lit(NULL_DAY), F.col("n"))), F.lit(0)).alias(
            "dated"
        ),
        F.min("min_date").alias("min_date"),
        F.max("max_date").alias("max_date"),
        F.min("min_low").alias("min_low"),
        F.max("max_high").alias("max_high"),
    )


def build_rank_index(bars: DataFrame, summaries: DataFrame | None = None) -> RankIndex:
    """Rank index of `bars` (columns symbol plus the six bar values); with their stored day summaries, days aren't counted again."""
    distinct = bars.groupBy("symbol", *BAR_VALUES).agg(F.count(F.lit(1)).alias("copies"))
    dated = distinct.where(F.col("date").isNotNull()).withColumn("day_key", F.col("date").cast("date"))
    in_day = Window.partitionBy("symbol", "day_key").orderBy(*bar_order()).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    numbered = dated.withColumn("through", F.sum("copies").over(in_day))

    undated = distinct.where(F.col("date").isNull())
    known = _count_days(numbered, undated) if summaries is None else day_index(summaries)
    counted = numbered.select("symbol", "day_key", *BAR_VALUES, "copies", "through").unionByName(
        _number_undated(undated)
    )
    rows = counted.join(known.days.select("symbol", "day_key", "day_before"), ["symbol", "day_key"])
    rows = rows.select(
        "symbol",
        "day_key",
        *BAR_VALUES,
        "copies",
        (F.col("day_before") + F.col("through") - F.col("copies") + 1).alias("rank_lo"),
        (F.col("day_before") + F.col("through")).alias("rank_hi"),
    )
    return RankIndex(rows=rows, days=known.days, symbols=known.symbols)


def _count_days(numbered: DataFrame, undated: DataFrame) -> DayIndex:
    """The day index of distinct rows with and without a time."""
    midnight = _is_midnight(F.col("date"))
    day_stats = numbered.groupBy("symbol", "day_key").agg(
        F.sum("copies").alias("n"),
        F.coalesce(F.sum(F.when(midnight, F.col("copies"))), F.lit(0)).alias("n_midnight"),
        F.min("date").alias("min_date"),
        F.max("date").alias("max_date"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.min(F.when(midnight, F.col("low"))).alias("mid_min_low"),
        F.max(F.when(midnight, F.col("high"))).alias("mid_max_high"),
    )
    undated_stats = undated.groupBy("symbol").agg(
        F.lit(NULL_DAY).alias("day_key"),
        F.sum("copies").alias("n"),
        F.lit(0).cast("bigint").alias("n_midnight"),
        F.lit(None).cast("timestamp_ntz").alias("min_date"),
        F.lit(None).cast("timestamp_ntz").alias("max_date"),
        F.min("low").alias("min_low"),
        F.max("high").alias("max_high"),
        F.lit(None).cast("double").alias("mid_min_low"),
        F.lit(None).cast("double").alias("mid_max_high"),
    )
    days = day_stats.unionByName(undated_stats)
    earlier = Window.partitionBy("symbol").orderBy("day_key").rowsBetween(
        Window.unboundedPreceding, -1
    )
    days = days.withColumn("day_before", F.coalesce(F.sum("n").over(earlier), F.lit(0)))
    return DayIndex(days=days, symbols=_symbol_totals(days))


def expand_ranks(
    joined: DataFrame,
    page_lo: Column,
    page_hi: Column,
    step: Column | None = None,
    extra_lo: Column | None = None,
    extra_hi: Column | None = None,
) -> DataFrame:
    """One output row per wanted rank of each joined (distinct row, page) pair.

    A rank r is wanted when it lies in the row's `rank_lo..rank_hi`, in the
    page's `page_lo..page_hi`, in the optional `extra_lo..extra_hi` (a block),
    and when `(r - page_lo) % step == 0`. The wanted ranks come out as column
    `rank`; only those are materialised, never all copies of a row.
    """
    step = F.lit(1).cast("bigint") if step is None else step.cast("bigint")
    lo = F.greatest(F.col("rank_lo"), page_lo)
    hi = F.least(F.col("rank_hi"), page_hi)
    if extra_lo is not None:
        lo = F.greatest(lo, extra_lo)
        hi = F.least(hi, extra_hi)
    first = page_lo + F.ceil((lo - page_lo) / step).cast("bigint") * step
    return (
        joined.withColumn("_first", first)
        .withColumn("_last", hi)
        .where(F.col("_first") <= F.col("_last"))
        .withColumn("rank", F.explode(F.sequence("_first", "_last", step)))
        .drop("_first", "_last")
    )


def per_symbol_pages(index: RankIndex, pages: DataFrame) -> DataFrame:
    """Bars of one page per symbol.

    `pages` has one row per symbol with columns symbol, page_lo, page_hi and
    step (ranks in the symbol's order). Each distinct row looks up its
    symbol's page, a join against a table with one row per symbol, so no
    symbol's rows are gathered in one place.
    """
    joined = index.rows.join(pages, "symbol").where(
        (F.col("rank_hi") >= F.col("page_lo")) & (F.col("rank_lo") <= F.col("page_hi"))
    )
    return expand_ranks(joined, F.col("page_lo"), F.col("page_hi"), F.col("step"))


# Ranks per block when many pages of one symbol are answered together.
BLOCK = 4096
# Pages that one copy of a block serves; a copy crosses the shuffle, the rows of its pages don't.
BLOCK_PAGES = 1024
# Rows of pages that one copy of a window of blocks serves.
WINDOW_ROWS = 1 << 25


def block_copies(wanted: DataFrame) -> DataFrame:
    """How many copies (`shares`) of each block its pages take, given one row for each page and block."""
    return wanted.groupBy("symbol", "block").agg(F.ceil(F.count(F.lit(1)) / BLOCK_PAGES).alias("shares"))


def blocked_pages(index: RankIndex, pages: DataFrame, key: str) -> DataFrame:
    """Bars of many pages at once, several pages per symbol allowed.

    `pages` has columns `key`, symbol, page_lo, page_hi and step. Both sides
    are cut into blocks of BLOCK ranks and joined on (symbol, block), so the
    work per page is bounded by its length plus two blocks, never by the
    symbol's size. A block that many pages ask for is copied once for every
    BLOCK_PAGES of them, and each copy serves its share in a task of its own.
    """
    b = F.lit(BLOCK).cast("bigint")
    rows = index.rows.withColumn(
        "block",
        F.explode(F.sequence(F.floor((F.col("rank_lo") - 1) / b), F.floor((F.col("rank_hi") - 1) / b))),
    )
    wanted = pages.where(F.col("page_lo") <= F.col("page_hi")).withColumn(
        "block",
        F.explode(F.sequence(F.floor((F.col("page_lo") - 1) / b), F.floor((F.col("page_hi") - 1) / b))),
    )
    shares = block_copies(wanted)
    rows = rows.join(shares, ["symbol", "block"]).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    wanted = wanted.join(shares, ["symbol", "block"]).withColumn("share", F.pmod(F.xxhash64(key), F.col("shares")))
    joined = rows.drop("shares").join(wanted.drop("shares"), ["symbol", "block", "share"]).drop("share")
    block_lo = F.col("block") * b + 1
    block_hi = (F.col("block") + 1) * b
    return expand_ranks(
        joined, F.col("page_lo"), F.col("page_hi"), F.col("step"), block_lo, block_hi
    ).drop("block")


def nested_pages(index: RankIndex, pages: DataFrame, key: str) -> DataFrame:
    """Each page's bars as one array `data` of structs in rank order: `key`, symbol and data.

    `pages` has columns `key`, symbol, page_lo and page_hi; empty pages give no row. Pages are
    cut whole out of windows, runs of blocks that begin at multiples of a power of two and are
    twice as long, so that every page lies in one that is at most four times as long or two
    blocks. Windows cross the shuffle, once for each length in use and WINDOW_ROWS rows asked
    for, but the pages cut out of them do not, however much they overlap.
    """
    b = F.lit(BLOCK).cast("bigint")
    ranked = index.rows.withColumn("rank", F.explode(F.sequence("rank_lo", "rank_hi")))
    bars = F.transform(F.sort_array(F.collect_list(F.struct("rank", *BAR_VALUES))), lambda r: F.struct(*[r[c].alias(c) for c in BAR_VALUES]))
    blocks = ranked.groupBy("symbol", F.floor((F.col("rank") - 1) / b).alias("block")).agg(bars.alias("bars"))

    wanted = pages.where("page_lo <= page_hi").select(
        key,
        "symbol",
        "page_lo",
        (F.col("page_hi") - F.col("page_lo") + 1).alias("length"),
        F.floor((F.col("page_lo") - 1) / b).alias("first"),
        F.floor((F.col("page_hi") - 1) / b).alias("last"),
    )
    # The least power of two blocks that are as long as the page: one, or as many as the digits of length - 1 say.
    digits = F.length(F.bin(F.floor((F.col("length") - 1) / b)))
    span = F.when(F.col("length") <= b, F.lit(1)).otherwise(F.pow(F.lit(2), digits)).cast("bigint")
    wanted = wanted.withColumn("span", span).withColumn("window", F.floor(F.col("first") / F.col("span")))
    place = ["symbol", "span", "window"]
    windows = wanted.groupBy(*place).agg(
        F.min("first").alias("low"), F.max("last").alias("high"), F.ceil(F.sum("length") / WINDOW_ROWS).alias("shares")
    )
    wanted = wanted.join(windows.select(*place, "low", "shares"), place).withColumn("share", F.pmod(F.xxhash64(key), F.col("shares")))
    copies = windows.withColumn("block", F.explode(F.sequence("low", "high"))).withColumn("share", F.explode(F.sequence(F.lit(0), F.col("shares") - 1)))
    parts = F.sort_array(F.collect_list(F.struct("block", "bars")))
    filled = copies.select(*place, "share", "block").join(blocks, ["symbol", "block"]).groupBy(*place, "share").agg(F.flatten(parts["bars"]).alias("bars"))
    begin = (F.col("page_lo") - F.col("low") * b).cast("int")
    # Each page meets one window; the other way round, all pages of a window would be held in memory together.
    return wanted.join(filled.hint("merge"), [*place, "share"]).select(key, "symbol", F.slice("bars", begin, F.col("length").cast("int")).alias("data"))
