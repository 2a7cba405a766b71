"""Symbol text rules: how lookups normalise a typed symbol and how files name one."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Unicode white space, plus the four separator controls U+001C..U+001F, which
# Python's str.strip also removes. Java regex syntax.
_WS = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]"
_OUTER_WS = rf"^{_WS}+|{_WS}+$"


def normalise_symbol_text(symbol: str) -> str:
    """Lookup form of a typed symbol: outer Unicode white space removed, then upper-cased."""
    return symbol.strip().upper()


def normalised_symbol(col: Column | str) -> Column:
    """Column form of `normalise_symbol_text`, evaluated on the executors."""
    c = F.col(col) if isinstance(col, str) else col
    return F.upper(F.regexp_replace(c, _OUTER_WS, ""))


def symbol_from_file_name(name: Column | str) -> Column:
    """Symbol of a bar file: the name without its final '.csv' and with every '_minute' removed."""
    c = F.col(name) if isinstance(name, str) else name
    stem = F.regexp_replace(c, r"\.csv$", "")
    return F.replace(stem, F.lit("_minute"), F.lit(""))

# Outer Unicode white space as an RE2 pattern, for the SQL statements of lookups.
OUTER_WS_SQL_PATTERN = (
    r"^[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+"
    r"|[\t\n\x0B\f\r \x1C-\x1F\x{85}\x{A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}\x{202F}\x{205F}\x{3000}]+$"
)
