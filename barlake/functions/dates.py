"""Date bounds and the text forms of bar times.

Bar times are wall-clock TIMESTAMP_NTZ values. Text is taken from the value's
string cast, so no session time zone ever applies.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def midnight(day: dt.date | Column) -> Column:
    """00:00:00 of a calendar day as TIMESTAMP_NTZ."""
    c = day if isinstance(day, Column) else F.lit(day)
    return c.cast("date").cast("timestamp_ntz")


def bounds_predicate(
    date_col: Column | str,
    start: dt.date | None = None,
    end: dt.date | None = None,
    whole_end_day: bool = False,
) -> Column | None:
    """Predicate of the optional inclusive date bounds, or None when neither is given.

    `start` keeps bars at or after its midnight. `end` keeps bars at or before
    its midnight, so later bars of the end day drop out; `whole_end_day=True`
    keeps every bar before the next day's midnight instead. A null time fails
    any bound.
    """
    d = F.col(date_col) if isinstance(date_col, str) else date_col
    pred = None
    if start is not None:
        pred = d >= midnight(start)
    if end is not None:
        if whole_end_day:
            upper = d < midnight(end + dt.timedelta(days=1))
        else:
            upper = d <= midnight(end)
        pred = upper if pred is None else pred & upper
    return pred


def day_bounds_predicate(start: dt.date | None = None, end: dt.date | None = None) -> Column | None:
    """Bounds on the `day` column implied by the date bounds (with or without the whole end day).

    They only ever drop rows that the date bounds drop too.
    """
    pred = None
    if start is not None:
        pred = F.col("day") >= F.lit(start)
    if end is not None:
        upper = F.col("day") <= F.lit(end)
        pred = upper if pred is None else pred & upper
    return pred


def filter_bounds(df, start=None, end=None, whole_end_day=False, date_col="date"):
    """Keep the rows of `df` within the date bounds (see `bounds_predicate`).

    When `df` has a `day` column (stores written by this library), the implied
    day bounds are added as well, so the Parquet scan skips row groups.
    """
    pred = bounds_predicate(date_col, start, end, whole_end_day)
    if pred is None:
        return df
    if "day" in df.columns:
        pred = pred & day_bounds_predicate(start, end)
    return df.where(pred)


def time_text(col: Column | str) -> Column:
    """'YYYY-MM-DD HH:MM:SS' text of a time, or null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.substring(c.cast("string"), 1, 19)


def day_text(col: Column | str) -> Column:
    """'YYYY-MM-DD' day of a time, or '' when the time is null."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(F.substring(c.cast("string"), 1, 10), F.lit(""))


def display_label(col: Column | str) -> Column:
    """'YYYY.MM.DD HH:MM:SS' display form of a time, or '' when it is null."""
    return F.coalesce(F.translate(time_text(col), "-", "."), F.lit(""))
