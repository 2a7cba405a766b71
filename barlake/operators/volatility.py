"""How much prices move within a day, and a forecast of it.

Windows hold one day's minutes or one symbol's days. The forecast's model is a linear
one over few inputs: its sums are aggregated by Spark, and only they reach the driver.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from barlake.operators.curation import CURATED_BARS_SQL, curated_bars

#: Past days that are averaged and compared with all past ones: the last one, a week, a month.
SPANS = (1, 5, 22)
INPUTS = ["one", *(f"past_{span}" for span in SPANS), "market"]
#: How firmly the model holds on to the mean of all past days before it has seen much.
PRIOR = 1.0


def daily_volatility(bars: DataFrame) -> DataFrame:
    """Bars and volatility of every symbol and day: the root of the sum of squared log returns between its bars."""
    minutes = curated_bars(bars).select("symbol", F.col("date").cast("date").alias("day"), "date", "close")
    in_day = Window.partitionBy("symbol", "day").orderBy("date")
    moves = minutes.withColumn("move", F.ln(F.col("close") / F.lag("close").over(in_day)))
    return moves.groupBy("symbol", "day").agg(
        F.count(F.lit(1)).alias("bar_count"), F.sqrt(F.sum(F.col("move") * F.col("move"))).alias("volatility")
    )


def _with_past(targets: DataFrame) -> DataFrame:
    """`targets` with `previous`, the model's inputs from earlier days, and `excess`, what it shall foretell.

    Inputs and `excess` are logarithms less `usual`, the mean logarithm of the symbol's earlier days.
    """
    by_day = Window.partitionBy("symbol").orderBy("day")
    logs = targets.withColumn("log", F.ln("volatility"))
    usual = F.avg("log").over(by_day.rowsBetween(Window.unboundedPreceding, -1)).alias("usual")
    past = [F.avg("log").over(by_day.rowsBetween(-span, -1)).alias(f"past_{span}") for span in SPANS]
    own = logs.select("symbol", "day", "volatility", "log", F.lag("volatility").over(by_day).alias("previous"), usual, *past)
    own = own.where("previous IS NOT NULL").withColumn("excess", F.col("log") - F.col("usual"))
    # How much more than usual all symbols moved on the trading day before.
    shifts = own.groupBy(F.col("day").alias("on")).agg(F.avg("excess").alias("shift"))
    shifts = shifts.select("on", F.coalesce(F.lag("shift").over(Window.orderBy("on")), F.lit(0.0)).alias("market"))
    found = own.join(shifts, F.col("day") == F.col("on")).drop("on").withColumn("one", F.lit(1.0))
    return found.withColumns({f"past_{span}": F.col(f"past_{span}") - F.col("usual") for span in SPANS})


def volatility_forecast(volatility: DataFrame) -> DataFrame:
    """Forecast, actual and previous volatility of each symbol on the latest fifth of all days.

    `volatility` is `daily_volatility`, best read from a written table, as it is used
    repeatedly. Days without movement are left out. The model is fitted on the days
    before the latest fifth, and a forecast's inputs come from days before its own.
    """
    targets = volatility.where("volatility > 0").select("symbol", "day", "volatility")
    days = targets.select("day").distinct()
    first_test = F.lit(days.orderBy(F.desc("day")).limit(-(-days.count() // 5)).agg(F.min("day")).first()[0])
    known = _with_past(targets)
    pairs = [(a, b) for a in INPUTS for b in [*INPUTS, "excess"]]
    totals = [F.coalesce(F.sum(F.col(a) * F.col(b)), F.lit(0.0)) for a, b in pairs]
    sums = np.array(known.where(F.col("day") < first_test).agg(*totals).first()).reshape(len(INPUTS), -1)
    weights = np.linalg.solve(sums[:, :-1] + PRIOR * np.eye(len(INPUTS)), sums[:, -1])
    log = sum((F.col(name) * float(weight) for name, weight in zip(INPUTS, weights, strict=True)), F.col("usual"))
    forecast = F.exp(F.greatest(F.lit(-700.0), F.least(F.lit(700.0), log)))
    return known.where(F.col("day") >= first_test).select(
        "symbol", "day", forecast.alias("forecast"), F.col("volatility").alias("actual"), "previous"
    )


# SQL statement of the same result, over a `minute_bars` view.
DAILY_VOLATILITY_SQL = (
    "WITH c AS (" + CURATED_BARS_SQL + """),
r AS (SELECT symbol, CAST(date AS DATE) AS day,
             ln(close / lag(close) OVER (PARTITION BY symbol, CAST(date AS DATE) ORDER BY date)) AS move FROM c)
SELECT symbol, day, count(*) AS bar_count, sqrt(sum(move * move)) AS volatility FROM r GROUP BY symbol, day
"""
)
