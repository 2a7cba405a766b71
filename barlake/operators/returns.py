"""What daily returns tell: which symbols move together, and whether a trading rule pays.

Both take the daily bars of `daily.daily_bars`, which grow with symbols times days.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.daily import DAILY_BARS_SQL

#: Most symbols of a block, on average; two blocks are compared in one task.
BLOCK_SYMBOLS = 512
#: Moving averages in days, and the share by which the fast one must exceed the slow one.
FAST, SLOW, MARGIN = 5, 20, 1e-9


def daily_returns(daily: DataFrame) -> DataFrame:
    """symbol, the number of the trading day, and the return from the trading day just before.

    A day on which any symbol has a bar is a trading day. Days without a usable close on both have no return.
    """
    days = daily.select("day").distinct().withColumn("place", F.row_number().over(Window.orderBy("day")))
    closes = daily.where("close > 0 AND close < double('inf')").join(days, "day")
    before = Window.partitionBy("symbol").orderBy("place").rangeBetween(-1, -1)
    moves = closes.withColumn("move", F.col("close") / F.max("close").over(before) - 1)
    return moves.where("move IS NOT NULL").select("symbol", "place", "move")


def pair_correlations(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Shared days and Pearson's coefficient of every row of `left` with every row of `right`; missing returns are NaN."""
    here, there = ~np.isnan(left), ~np.isnan(right)
    # Taking off each row's mean changes no coefficient and keeps the sums small.
    x = np.where(here, left - np.nanmean(left, axis=1, keepdims=True), 0)
    y = np.where(there, right - np.nanmean(right, axis=1, keepdims=True), 0)
    here, there = here.astype(float), there.astype(float)
    n = here @ there.T
    days = np.maximum(n, 1)
    sum_x, sum_y = x @ there.T, here @ y.T
    square_x, square_y = (x * x) @ there.T, here @ (y * y).T
    spread_x, spread_y = square_x - sum_x**2 / days, square_y - sum_y**2 / days
    with np.errstate(all="ignore"):
        found = (x @ y.T - sum_x * sum_y / days) / np.sqrt(spread_x * spread_y)
    # Where little of a spread is left, rounding matters: compute these pairs by themselves.
    unsure = (n >= 2) & ~((spread_x > 1e-6 * square_x) & (spread_y > 1e-6 * square_y))
    for i, j in np.argwhere(unsure):
        shared = ~np.isnan(left[i]) & ~np.isnan(right[j])
        a, b = left[i, shared], right[j, shared]
        varied = a.min() < a.max() and b.min() < b.max()
        found[i, j] = np.corrcoef(a, b)[0, 1] if varied else np.nan
    return n.astype(np.int64), np.clip(found, -1, 1)


def return_correlations(daily: DataFrame) -> DataFrame:
    """Shared days and correlation of the daily returns of every two symbols with at least two such days.

    Each symbol's returns are packed into one row. The symbols are dealt into blocks, and
    each two blocks are compared by matrix products in one task, so no row is made per pair and day.
    """
    packed = daily_returns(daily).groupBy("symbol").agg(F.collect_list("place").alias("places"), F.collect_list("move").alias("moves"))
    blocks = max(1, -(-daily.select("symbol").distinct().count() // BLOCK_SYMBOLS))
    block, other = F.pmod(F.xxhash64("symbol"), F.lit(blocks)), F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))
    spread = packed.withColumn("block", block.cast("int")).withColumn("other", other)
    spread = spread.withColumn("low", F.least("block", "other")).withColumn("high", F.greatest("block", "other"))

    def compare(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by("symbol").to_pydict()
        moves = np.full((len(rows["symbol"]), max(map(max, rows["places"]))), np.nan)
        for i, (places, own) in enumerate(zip(rows["places"], rows["moves"], strict=True)):
            moves[i, np.array(places) - 1] = own
        blocks = np.array(rows["block"])
        first, second = (np.flatnonzero(blocks == rows[side][0]) for side in ("low", "high"))
        days, found = pair_correlations(moves[first], moves[second])
        a, b = np.meshgrid(first, second, indexing="ij")
        # Within one block each pair is met twice, and every symbol meets itself.
        kept = (days >= 2) & ((a < b) | (rows["low"][0] != rows["high"][0]))
        names, a, b = pa.array(rows["symbol"], pa.string()), a[kept], b[kept]
        columns = [names.take(pa.array(side)) for side in (np.minimum(a, b), np.maximum(a, b))]
        columns += [pa.array(days[kept]), pa.array(found[kept], from_pandas=True)]
        return pa.table(columns, names=["symbol_a", "symbol_b", "shared_days", "correlation"])

    return spread.groupBy("low", "high").applyInArrow(
        compare, "symbol_a string, symbol_b string, shared_days long, correlation double"
    )


def crossover_backtest(daily: DataFrame, fast: int = FAST, slow: int = SLOW) -> DataFrame:
    """Hold a symbol while the mean of its last `fast` closes exceeds that of its last `slow`, against always holding it.

    A signal takes effect from the close after it. Closes that are missing, not finite or not above 0 are left out.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    so_far = by_day.rowsBetween(Window.unboundedPreceding, 0)
    quick, calm = (F.avg("close").over(by_day.rowsBetween(1 - days, 0)) for days in (fast, slow))
    closes = daily.where("close > 0 AND close < double('inf')").select("symbol", "day", "close", F.row_number().over(by_day).alias("place"), quick.alias("quick"), calm.alias("calm"))
    signal = (F.col("place") >= slow) & (F.col("quick") - F.col("calm") > MARGIN * F.col("calm"))
    held = closes.withColumn("signal", signal).withColumn("held", F.lag("signal", 1, False).over(by_day))
    growth = F.when(F.col("held"), F.col("close") / F.lag("close").over(by_day)).otherwise(1.0)
    grown = held.withColumn("growth", growth).withColumn("bought", F.col("held") & ~F.lag("held", 1, False).over(by_day))
    capital = grown.withColumn("capital", F.product("growth").over(so_far))
    fallen = capital.withColumn("fall", 1 - F.col("capital") / F.max("capital").over(so_far))
    return fallen.groupBy("symbol").agg(
        F.count(F.lit(1)).alias("close_days"),
        F.count_if("bought").alias("trades"),
        (F.max_by("capital", "day") - 1).alias("strategy_return"),
        (F.max_by("close", "day") / F.min_by("close", "day") - 1).alias("hold_return"),
        F.max("fall").alias("max_drawdown"),
    )


# SQL statements of the same results, over a `minute_bars` view.
_CLOSES_CTE = "WITH d AS (" + DAILY_BARS_SQL + "),\nc AS (SELECT symbol, day, close FROM d WHERE close > 0 AND isfinite(close)),"

RETURN_CORRELATIONS_SQL = (
    _CLOSES_CTE + """
t AS (SELECT day, row_number() OVER (ORDER BY day) AS place FROM (SELECT DISTINCT day FROM d)),
p AS (SELECT symbol, place, close FROM c JOIN t USING (day)),
r AS (SELECT p.symbol, p.place, p.close / q.close - 1 AS move FROM p JOIN p q ON q.symbol = p.symbol AND q.place = p.place - 1)
SELECT a.symbol AS symbol_a, b.symbol AS symbol_b, count(*) AS shared_days,
       CASE WHEN min(a.move) < max(a.move) AND min(b.move) < max(b.move) THEN corr(a.move, b.move) END AS correlation
FROM r a JOIN r b ON a.place = b.place AND a.symbol < b.symbol GROUP BY a.symbol, b.symbol HAVING count(*) >= 2
"""
)

CROSSOVER_BACKTEST_SQL = (
    _CLOSES_CTE + """
m AS (SELECT *, row_number() OVER w AS place, lag(close) OVER w AS before,
             avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS 4 PRECEDING) AS quick,
             avg(close) OVER (PARTITION BY symbol ORDER BY day ROWS 19 PRECEDING) AS calm
      FROM c WINDOW w AS (PARTITION BY symbol ORDER BY day)),
h AS (SELECT *, coalesce(lag(place >= 20 AND quick - calm > 1e-9 * calm) OVER (PARTITION BY symbol ORDER BY day), false) AS held FROM m),
g AS (SELECT *, exp(sum(CASE WHEN held THEN ln(close / before) ELSE 0 END) OVER w) AS capital,
             held AND NOT coalesce(lag(held) OVER w, false) AS bought
      FROM h WINDOW w AS (PARTITION BY symbol ORDER BY day)),
f AS (SELECT *, 1 - capital / max(capital) OVER (PARTITION BY symbol ORDER BY day) AS fall FROM g)
SELECT symbol, count(*) AS close_days, count_if(bought) AS trades, arg_max(capital, day) - 1 AS strategy_return,
       arg_max(close, day) / arg_min(close, day) - 1 AS hold_return, max(fall) AS max_drawdown
FROM f GROUP BY symbol
"""
)
