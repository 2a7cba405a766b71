"""Bars fit for analysis: faulty ones set aside, and every minute once per symbol.

Faults are conditions that are never null for a bar without missing values, so the same
list names a bar's faults and, negated, becomes a filter that reaches the Parquet scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.schema import BAR_VALUES

PRICES = ["open", "high", "low", "close"]


def faults() -> dict[str, Column]:
    """Everything that makes a bar faulty, by name."""
    missing = {f"{c} is missing": F.col(c).isNull() for c in BAR_VALUES}
    unpriced = {f"{c} is no price": ~((F.col(c) > 0) & (F.col(c) < float("inf"))) for c in PRICES}
    return missing | unpriced | {
        "volume is negative": F.col("volume") < 0,
        "high is not the highest": (F.col("high") < F.col("open")) | (F.col("high") < F.col("low")) | (F.col("high") < F.col("close")),
        "low is not the lowest": (F.col("low") > F.col("open")) | (F.col("low") > F.col("close")),
    }


def sound_bars(bars: DataFrame) -> DataFrame:
    """The bars without a fault."""
    return bars.where(reduce(Column.__and__, [~fault for fault in faults().values()]))


def faulty_bars(bars: DataFrame) -> DataFrame:
    """The bars with a fault, as stored, and `faults`, the names of all their faults."""
    named = F.array_compact(F.array(*[F.when(fault, F.lit(name)) for name, fault in faults().items()]))
    return bars.withColumn("faults", named).where(F.size("faults") > 0)


def curated_bars(bars: DataFrame) -> DataFrame:
    """One bar per symbol and minute from all sound ones, and `versions`, how many different ones there were.

    It takes the greatest open, high, close and volume and the lowest low among them.
    """
    greatest = [F.max(c).alias(c) for c in ("open", "high")]
    return sound_bars(bars).groupBy("symbol", "date").agg(
        *greatest,
        F.min("low").alias("low"),
        F.max("close").alias("close"),
        F.max("volume").alias("volume"),
        F.count_distinct(*PRICES, "volume").alias("versions"),
    )


def write_curated(bars: DataFrame, path: str) -> None:
    """Write the curated bars to `path`/bars, by symbol and in time order, and the faulty ones to `path`/quarantine.

    The folders are named by a copy of the symbol. The files keep the symbol itself, as an
    empty one has no folder name of its own.
    """
    ordered = curated_bars(bars).repartitionByRange("symbol", "date").withColumn("of_symbol", F.col("symbol"))
    ordered.sortWithinPartitions("of_symbol", "date").write.partitionBy("of_symbol").parquet(f"{path}/bars")
    faulty_bars(bars).write.parquet(f"{path}/quarantine")


# SQL statement of the same result, over a `minute_bars` view.
CURATED_BARS_SQL = """
SELECT symbol, date, max(open) AS open, max(high) AS high, min(low) AS low, max(close) AS close, max(volume) AS volume,
       count(DISTINCT (open, high, low, close, volume)) AS versions
FROM minute_bars
WHERE date IS NOT NULL AND volume >= 0 AND isfinite(open) AND isfinite(high) AND isfinite(low) AND isfinite(close)
  AND least(open, high, low, close) > 0 AND high >= greatest(open, low, close) AND low <= least(open, close)
GROUP BY symbol, date
"""
