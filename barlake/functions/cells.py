"""Parsing the text cells of bar CSV files into typed values.

Every parser returns null for text it does not accept; `cell_failed` tells
whether a non-empty cell did not parse, which is what marks a row as bad.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A bar time: date and time with ' ' or 'T' between, optionally a UTC offset.
TIME_PATTERN = r"^\d{4}-\d{2}-\d{2}[ T]\d{2}:\d{2}:\d{2}([+-]\d{2}:\d{2})?$"
# Plain decimal text: optional sign, digits with an optional fraction.
DECIMAL_PATTERN = r"^[+-]?(\d+(\.\d*)?|\.\d+)$"


def strip_quotes(col: Column) -> Column:
    """Remove one pair of surrounding double quotes from a cell."""
    return F.regexp_replace(col, r'^"(.*)"$', "$1")


def parse_time(cell: Column) -> Column:
    """Wall-clock TIMESTAMP_NTZ of a time cell; a UTC offset is dropped, keeping the clock time."""
    clock = F.translate(F.substring(cell, 1, 19), "T", " ")
    return F.when(cell.rlike(TIME_PATTERN), clock.try_cast("timestamp_ntz"))


def parse_price(cell: Column) -> Column:
    """DOUBLE of a decimal price cell."""
    return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double"))


def parse_volume(cell: Column) -> Column:
    """BIGINT of a decimal volume cell, truncated toward zero ('10.7' gives 10)."""
    return F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("decimal(38,10)").try_cast("bigint"))


PARSERS = {
    "date": parse_time,
    "open": parse_price,
    "high": parse_price,
    "low": parse_price,
    "close": parse_price,
    "volume": parse_volume,
}


def cell_failed(cell: Column, parsed: Column) -> Column:
    """True when a non-empty cell did not parse; null when the cell is missing."""
    return (cell != "") & parsed.isNull()
