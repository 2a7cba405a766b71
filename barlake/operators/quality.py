"""Row-level views and data-quality reports over stored bars."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.dates import day_text, display_label
from barlake.functions.symbols import normalised_symbol
from barlake.schema import BAR_COLUMNS, BAR_VALUES


def ohlcv_projection(bars: DataFrame) -> DataFrame:
    """Bars as date, open, high, low, close, volume, in that order."""
    return bars.select(*BAR_VALUES)


def labelled_bars(bars: DataFrame) -> DataFrame:
    """Every bar plus its 'YYYY-MM-DD' day and 'YYYY.MM.DD HH:MM:SS' label ('' for a null time)."""
    return bars.select(*BAR_COLUMNS, day_text("date").alias("day"), display_label("date").alias("label"))


def row_contract(bars: DataFrame) -> DataFrame:
    """Bars with a null among the six result fields, with `violations` naming them in field order.

    The plain null test goes down to Parquet, which skips row groups without nulls.
    """
    bars = bars.where(" OR ".join(f"{c} IS NULL" for c in BAR_VALUES))
    flags = F.array_compact(F.array(*[F.when(F.col(c).isNull(), F.lit(c)) for c in BAR_VALUES]))
    return bars.select(*BAR_COLUMNS, flags.alias("violations"))


def duplicate_bars(bars: DataFrame) -> DataFrame:
    """Minutes stored more than once for a symbol, with copies and distinct value versions.

    versions = 1 means exact repeats; more means restated values. Null values
    compare equal when counting versions. Rows with a null time are left out.
    """
    values = F.struct("open", "high", "low", "close", "volume")
    return (
        bars.where(F.col("date").isNotNull())
        .groupBy("symbol", "date")
        .agg(F.count(F.lit(1)).alias("copies"), F.count_distinct(values).alias("versions"))
        .where(F.col("copies") >= 2)
    )


def unreachable_symbols(bars: DataFrame) -> DataFrame:
    """Stored symbols that lookups can never reach, because lookups trim and upper-case.

    Columns: symbol, reachable_as (the form a lookup would match), rows, and
    shadowed (true when that form is itself a stored symbol, whose bars a
    lookup returns instead).
    """
    counts = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows"))
    odd = counts.select("symbol", normalised_symbol("symbol").alias("reachable_as"), "rows").where(
        F.col("reachable_as") != F.col("symbol")
    )
    stored = counts.select(F.col("symbol").alias("reachable_as"), F.lit(True).alias("shadowed"))
    return odd.join(stored, "reachable_as", "left").select(
        "symbol", "reachable_as", "rows", F.coalesce(F.col("shadowed"), F.lit(False)).alias("shadowed")
    )


# SQL statements of what the row views and reports return, over a `minute_bars` view.
OHLCV_PROJECTION_SQL = "SELECT date, open, high, low, close, volume FROM minute_bars"

SYMBOL_FILTER_SQL = "SELECT * FROM minute_bars WHERE symbol = $symbol"

DATE_FILTER_SQL = """
SELECT * FROM minute_bars
WHERE date >= CAST($start AS TIMESTAMP) AND date <= CAST($end AS TIMESTAMP)
"""

LABELLED_BARS_SQL = """
SELECT *, coalesce(strftime(date, '%Y-%m-%d'), '') AS day,
       coalesce(strftime(date, '%Y.%m.%d %H:%M:%S'), '') AS label
FROM minute_bars
"""

ROW_CONTRACT_SQL = """
SELECT * FROM (
  SELECT *, list_filter([
    CASE WHEN date IS NULL THEN 'date' END, CASE WHEN open IS NULL THEN 'open' END,
    CASE WHEN high IS NULL THEN 'high' END, CASE WHEN low IS NULL THEN 'low' END,
    CASE WHEN close IS NULL THEN 'close' END, CASE WHEN volume IS NULL THEN 'volume' END],
    lambda x: x IS NOT NULL) AS violations
  FROM minute_bars)
WHERE len(violations) > 0
"""

DUPLICATE_BARS_SQL = """
SELECT symbol, date, count(*) AS copies,
       count(DISTINCT struct_pack(o := open, h := high, l := low, c := close, v := volume)) AS versions
FROM minute_bars WHERE date IS NOT NULL
GROUP BY symbol, date HAVING count(*) >= 2
"""

UNREACHABLE_SYMBOLS_SQL = """
WITH s AS (SELECT symbol, count(*) AS rows FROM minute_bars GROUP BY symbol),
n AS (SELECT symbol, upper(regexp_replace(symbol, '$ws_re', '', 'g')) AS reachable_as, rows FROM s)
SELECT n.symbol, n.reachable_as, n.rows, (s.symbol IS NOT NULL) AS shadowed
FROM n LEFT JOIN s ON s.symbol = n.reachable_as
WHERE n.reachable_as <> n.symbol
"""
