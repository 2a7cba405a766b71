"""Bar table schema, API limits and the errors the jobs raise."""

from __future__ import annotations

from pyspark.sql import types as T

# The six value columns of a bar, in result order.
BAR_VALUES = ["date", "open", "high", "low", "close", "volume"]
# Stored bar columns: the values plus the symbol the bar belongs to.
BAR_COLUMNS = BAR_VALUES + ["symbol"]

BAR_SCHEMA = T.StructType(
    [
        T.StructField("date", T.TimestampNTZType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("symbol", T.StringType()),
    ]
)

# Stores written by this library also keep `day`, the calendar day of `date`.
# Parquet skips row groups on DATE bounds but not on TIMESTAMP_NTZ bounds, so
# date filters add the implied `day` bounds; results never include `day`.
DAY = "day"
STORE_SCHEMA = T.StructType(BAR_SCHEMA.fields + [T.StructField(DAY, T.DateType())])

# Lookup arguments: limit is 1..MAX_LIMIT and defaults to DEFAULT_LIMIT; offset defaults to 0.
MAX_LIMIT = 2_000_000
DEFAULT_LIMIT = 1000
DEFAULT_OFFSET = 0

# Dashboard paging: fixed page length and the default overall row cap.
PAGE_SIZE = 5000
DEFAULT_TOTAL_LIMIT = 500

# Dashboard chart: most points drawn for one series.
CHART_POINTS = 800


class StoreUnavailable(RuntimeError):
    """The bar store is missing or holds no data file."""


class IncompleteDelivery(Exception):
    """A delivered file's text has not arrived; `delivery` is the first delivery by name that has such a file."""

    def __init__(self, message: str, delivery: str):
        super().__init__(message)
        self.delivery = delivery


class NoUsableFiles(RuntimeError):
    """An ingest found no bar file it could load, so it refuses to write."""


class HeaderMismatch(ValueError):
    """Bar files of one delivery disagree on their header column sets."""


def page_args(limit: int | None, offset: int | None) -> tuple[int, int]:
    """Apply the lookup defaults and reject out-of-range page arguments."""
    limit = DEFAULT_LIMIT if limit is None else int(limit)
    offset = DEFAULT_OFFSET if offset is None else int(offset)
    if not 1 <= limit <= MAX_LIMIT:
        raise ValueError(f"limit must be in 1..{MAX_LIMIT}, got {limit}")
    if offset < 0:
        raise ValueError(f"offset must be >= 0, got {offset}")
    return limit, offset


def dashboard_page(page: int, total_limit: int | None) -> tuple[int, int]:
    """Offset and limit of dashboard page `page` (from 1) under an overall row cap.

    A null or zero cap means the default. The limit is zero or negative when the
    page lies past the cap, in which case nothing is fetched.
    """
    if page is None or int(page) < 1:
        raise ValueError(f"page must be >= 1, got {page}")
    total = DEFAULT_TOTAL_LIMIT if not total_limit else int(total_limit)
    offset = (int(page) - 1) * PAGE_SIZE
    return offset, min(PAGE_SIZE, total - offset)
