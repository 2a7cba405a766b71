"""Days made of minute bars: daily bars, how complete they are, and returns against the index.

Restated and repeated minutes are merged first, with a partial aggregation before
the shuffle. Everything after that grows with symbols times days. Windows hold one
day's minutes or one symbol's days, never a symbol's bars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INDEX_SYMBOL = "QLX 100"


def daily_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and day; bars of the same minute count as one.

    Such bars give the greatest open, high, close and volume and the lowest low
    among them. A day opens with its first open that is not null and closes with
    its last close that is not null. Bars without a time are left out.
    """
    greatest = [F.max(c).alias(c) for c in ("open", "high", "close", "volume")]
    minutes = bars.where("date IS NOT NULL").groupBy("symbol", "date").agg(*greatest, F.min("low").alias("low"))
    return minutes.groupBy("symbol", F.col("date").cast("date").alias("day")).agg(
        F.min_by("open", F.when(F.col("open").isNotNull(), F.col("date"))).alias("open"),
        F.max("high").alias("high"),
        F.min("low").alias("low"),
        F.max_by("close", F.when(F.col("close").isNotNull(), F.col("date"))).alias("close"),
        F.sum("volume").alias("volume"),
        F.count(F.lit(1)).alias("bar_count"),
    )


def session_coverage(bars: DataFrame) -> DataFrame:
    """Per symbol and trading day: minutes expected and present, and the longest run of missing ones.

    A day's expected minutes are those at which any symbol has a bar. Each symbol
    has a row for every trading day from its first bar to its last.
    """
    present = bars.where("date IS NOT NULL").select("symbol", "date").distinct()
    in_day = Window.partitionBy("day").orderBy("date")
    minutes = present.select("date", F.col("date").cast("date").alias("day")).distinct()
    minutes = minutes.withColumn("place", F.row_number().over(in_day).cast("bigint"))
    days = minutes.groupBy("day").agg(F.count(F.lit(1)).alias("expected_minutes"))

    of_symbol = Window.partitionBy("symbol", "day").orderBy("place")
    placed = present.join(minutes, "date")
    gaps = placed.withColumn("gap", F.col("place") - F.coalesce(F.lag("place").over(of_symbol), F.lit(0)) - 1)
    found = gaps.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("present_minutes"), F.max("gap").alias("gap"), F.max("place").alias("last")
    )
    spans = found.groupBy("symbol").agg(F.min("day").alias("first_day"), F.max("day").alias("last_day"))
    span_days = spans.select("symbol", F.explode(F.sequence("first_day", "last_day")).alias("day")).join(days, "day")
    found = found.withColumnsRenamed({"symbol": "of", "day": "on"})
    covered = span_days.join(found, F.col("symbol").eqNullSafe(F.col("of")) & (F.col("day") == F.col("on")), "left")
    at_end = F.col("expected_minutes") - F.coalesce("last", F.lit(0))
    return covered.select(
        "symbol",
        "day",
        "expected_minutes",
        F.coalesce("present_minutes", F.lit(0)).alias("present_minutes"),
        F.greatest("gap", at_end).alias("longest_gap"),
    )


def index_beta(bars: DataFrame, index_symbol: str = INDEX_SYMBOL) -> DataFrame:
    """How each symbol's daily returns follow the index: number of returns, beta and correlation.

    Returns are taken between successive days on which both have a close above 0.
    Beta is null for fewer than two returns or if the index's are all equal, and
    so is the correlation, also if the symbol's are all equal.
    """
    closes = daily_bars(bars).where("close > 0").select("symbol", "day", "close")
    index = closes.where(F.col("symbol") == index_symbol).select("day", F.col("close").alias("index_close"))
    by_day = Window.partitionBy("symbol").orderBy("day")
    moves = closes.join(index, "day").select(
        F.col("symbol").alias("of"),
        (F.col("close") / F.lag("close").over(by_day) - 1).alias("own"),
        (F.col("index_close") / F.lag("index_close").over(by_day) - 1).alias("market"),
    )
    varied = F.min("market") < F.max("market")
    measured = moves.where("own IS NOT NULL").groupBy("of").agg(
        F.count(F.lit(1)).alias("return_days"),
        F.when(varied, F.covar_pop("own", "market") / F.var_pop("market")).alias("beta"),
        F.when(varied & (F.min("own") < F.max("own")), F.corr("own", "market")).alias("correlation"),
    )
    symbols = bars.select("symbol").distinct()
    return symbols.join(measured, F.col("symbol").eqNullSafe(F.col("of")), "left").select(
        "symbol", F.coalesce("return_days", F.lit(0)).alias("return_days"), "beta", "correlation"
    )


# SQL statements of the same results, over a `minute_bars` view.
DAILY_BARS_SQL = """
WITH m AS (SELECT symbol, date, max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close,
                  max(volume) AS volume
           FROM minute_bars WHERE date IS NOT NULL GROUP BY symbol, date)
SELECT symbol, CAST(date AS DATE) AS day, arg_min(open, date) FILTER (open IS NOT NULL) AS open, max(high) AS high,
       min(low) AS low, arg_max(close, date) FILTER (close IS NOT NULL) AS close,
       CAST(sum(volume) AS BIGINT) AS volume, count(*) AS bar_count
FROM m GROUP BY symbol, CAST(date AS DATE)
"""

SESSION_COVERAGE_SQL = """
WITH e AS (SELECT DISTINCT date, CAST(date AS DATE) AS day FROM minute_bars WHERE date IS NOT NULL),
s AS (SELECT symbol, CAST(min(date) AS DATE) AS a, CAST(max(date) AS DATE) AS z
      FROM minute_bars WHERE date IS NOT NULL GROUP BY symbol),
b AS (SELECT DISTINCT symbol, date FROM minute_bars),
g AS (SELECT s.symbol, e.day, e.date, b.date IS NOT NULL AS here
      FROM s JOIN e ON e.day BETWEEN s.a AND s.z
      LEFT JOIN b ON b.symbol IS NOT DISTINCT FROM s.symbol AND b.date = e.date),
r AS (SELECT *, sum(CAST(here AS INT)) OVER (PARTITION BY symbol, day ORDER BY date) AS run FROM g),
n AS (SELECT symbol, day, run, count(*) AS expected, count_if(here) AS present FROM r GROUP BY symbol, day, run)
SELECT symbol, day, CAST(sum(expected) AS BIGINT) AS expected_minutes, CAST(sum(present) AS BIGINT) AS present_minutes,
       CAST(max(expected - present) AS BIGINT) AS longest_gap
FROM n GROUP BY symbol, day
"""

INDEX_BETA_SQL = (
    "WITH d AS (" + DAILY_BARS_SQL + """),
c AS (SELECT symbol, day, close FROM d WHERE close > 0),
p AS (SELECT c.symbol, c.close / lag(c.close) OVER w - 1 AS own, i.close / lag(i.close) OVER w - 1 AS market
      FROM c JOIN c i ON i.day = c.day AND i.symbol = 'QLX 100' WINDOW w AS (PARTITION BY c.symbol ORDER BY c.day)),
m AS (SELECT symbol, count(*) AS n, covar_pop(own, market) AS cov, var_pop(market) AS market,
             corr(own, market) AS correlation, min(market) < max(market) AS varied, min(own) < max(own) AS moved
      FROM p WHERE own IS NOT NULL GROUP BY symbol)
SELECT s.symbol, coalesce(m.n, 0) AS return_days, CASE WHEN varied THEN cov / m.market END AS beta,
       CASE WHEN varied AND moved THEN correlation END AS correlation
FROM (SELECT DISTINCT symbol FROM minute_bars) s LEFT JOIN m ON m.symbol IS NOT DISTINCT FROM s.symbol
"""
)
