"""The landing area: delivered files and their lines, read as bar CSV rows.

A delivery is a folder `YYYYMMDD-<hex>` of files. Its bar files are the files
directly in the folder named `<SYMBOL>_minute.csv` whose name does not start
with '_' or '.'. The landing area is given as two tables:

- files: file_id, delivery, path, name, size_bytes, modified_at
- lines: file_id, line_no (from 1), text (without the line feed)

Line 1 of a bar file is its header. Cells are bound to the six bar columns by
header name, case-insensitively, so files with reordered or extra columns read
correctly.

The file table has one row per file and stays small next to the lines, so it
is broadcast to the line scan when its row count is under a checked bound;
beyond that the join falls back to a shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from barlake.functions.cells import PARSERS, cell_failed, strip_quotes
from barlake.functions.symbols import symbol_from_file_name
from barlake.schema import BAR_VALUES

# Most files whose metadata is broadcast to the line scan.
BROADCAST_FILES = 200_000


def _direct() -> Column:
    return F.col("path") == F.concat(F.col("delivery"), F.lit("/"), F.col("name"))


def _hidden() -> Column:
    return F.col("name").startswith("_") | F.col("name").startswith(".")


def _minute_csv() -> Column:
    return F.col("name").endswith("_minute.csv")


def selection_reason() -> Column:
    """Why ingest does or does not pick up a landing file; the first matching reason wins."""
    return (
        F.when(~_direct(), F.lit("nested"))
        .when(_hidden(), F.lit("hidden"))
        .when(~_minute_csv(), F.lit("not_minute_csv"))
        .when(F.col("size_bytes") == 0, F.lit("empty"))
        .otherwise(F.lit("selected"))
    )


def landing_selection(files: DataFrame, delivery: str) -> DataFrame:
    """Every landing file of a delivery with the reason ingest picks it up or skips it."""
    in_delivery = files.where(F.col("path").startswith(delivery + "/"))
    return in_delivery.select("path", "name", "size_bytes", selection_reason().alias("reason"))


def bar_files(files: DataFrame, delivery: str | None = None) -> DataFrame:
    """Bar files (including empty ones) of one delivery, or of every delivery when None.

    Columns: file_id, delivery, path, name, size_bytes, symbol.
    """
    if delivery is not None:
        files = files.where(F.col("delivery") == delivery)
    chosen = files.where(_direct() & ~_hidden() & _minute_csv())
    return chosen.select(
        "file_id", "delivery", "path", "name", "size_bytes", symbol_from_file_name("name").alias("symbol")
    )


def _small(df: DataFrame, rows: int | None = None, bound_rows: int = BROADCAST_FILES) -> DataFrame:
    """`df` marked for broadcast when its row count (`rows`, or counted) is within `bound_rows`."""
    rows = df.count() if rows is None else rows
    return F.broadcast(df) if rows <= bound_rows else df


def _drop_cr(text: Column) -> Column:
    """The line without a final carriage return."""
    return F.when(text.endswith("\r"), text.substr(F.lit(1), F.length(text) - 1)).otherwise(text)


def lines_of(lines: DataFrame, files: DataFrame) -> tuple[DataFrame, int]:
    """Landing lines between the lowest and highest id of `files`, and the number of files.

    The bounds are literals, so the Parquet scan skips row groups of other deliveries.
    """
    ids = files.agg(F.min("file_id"), F.max("file_id"), F.count(F.lit(1))).first()
    return (lines.where(F.col("file_id").between(ids[0], ids[1])) if ids[2] else lines.limit(0)), ids[2]


def file_headers(files: DataFrame, lines: DataFrame, delivery: str | None = None) -> tuple[DataFrame, int]:
    """Bar files with their header (lower-cased names, field count, six column positions), and the file count.

    A zero-byte file has no header: null names, field count 0 and all six
    positions 0. Columns: the bar-file columns plus header, n_fields, pos_<c>
    for each bar column, and missing_columns.
    """
    chosen = bar_files(files, delivery)
    lines, n_files = lines_of(lines, chosen)
    first = lines.where(F.col("line_no") == 1).select("file_id", _drop_cr(F.col("text")).alias("_h"))
    names = F.transform(F.split(F.col("_h"), ",", -1), lambda c: F.lower(strip_quotes(c)))
    firsts = first.join(_small(chosen.select("file_id"), n_files), "file_id", "left_semi")
    with_header = chosen.join(firsts, "file_id", "left")
    with_header = with_header.withColumn("header", F.when(F.col("_h").isNotNull(), names)).drop("_h")
    out = with_header.withColumn(
        "n_fields", F.coalesce(F.size("header"), F.lit(0)).cast("int")
    )
    for c in BAR_VALUES:
        out = out.withColumn(f"pos_{c}", F.coalesce(F.array_position("header", F.lit(c)), F.lit(0)).cast("int"))
    missing = sum((F.col(f"pos_{c}") == 0).cast("int") for c in BAR_VALUES)
    return out.withColumn("missing_columns", missing.cast("int")), n_files


def bar_cells(files: DataFrame, lines: DataFrame, delivery: str | None = None) -> DataFrame:
    """One row per data line (line_no >= 2) of every bar file, with the six cells as text.

    A cell is the text under that header name with surrounding quotes
    removed, or null when the header lacks the column or the row is too short.
    Columns: file_id, delivery, path, symbol, line_no, n_fields (header),
    row_fields, missing_columns, and date, open, high, low, close, volume.
    """
    headers, _ = file_headers(files, lines, delivery)
    meta = headers.select(
        "file_id", "delivery", "path", "symbol", "n_fields", "missing_columns", *[f"pos_{c}" for c in BAR_VALUES]
    )
    lines, n_files = lines_of(lines, bar_files(files, delivery))
    data = lines.where(F.col("line_no") >= 2).join(_small(meta, n_files), "file_id")
    cells = F.split(_drop_cr(F.col("text")), ",", -1)
    data = data.withColumn("_cells", cells).withColumn("row_fields", F.size("_cells").cast("int"))
    data = data.select(
        "*",
        F.col("text").contains('"').alias("_quoted"),
        *[
            F.when(
                (F.col(f"pos_{c}") > 0) & (F.col(f"pos_{c}") <= F.col("row_fields")),
                F.element_at("_cells", F.col(f"pos_{c}")),
            ).alias(f"_raw_{c}")
            for c in BAR_VALUES
        ],
    )
    # Quote stripping only runs on lines that hold a quote at all.
    picked = [
        F.when(F.col("_quoted"), strip_quotes(F.col(f"_raw_{c}"))).otherwise(F.col(f"_raw_{c}")).alias(c)
        for c in BAR_VALUES
    ]
    return data.select(
        "file_id", "delivery", "path", "symbol", "line_no", "n_fields", "row_fields", "missing_columns", *picked
    )


def typed_cells(cells: DataFrame) -> DataFrame:
    """Typed bar values of `bar_cells` rows plus `bad`.

    bad is true when a non-empty cell of the six columns does not parse, or
    when the row's field count differs from its header's. Empty cells are null
    and not bad. Values are parsed in one projection and `bad` is derived from
    the parsed columns in the next, so each cell is parsed once.
    """
    keep = [c for c in cells.columns if c not in BAR_VALUES]
    parsed = cells.select(
        *keep, *[F.col(c).alias(f"_text_{c}") for c in BAR_VALUES], *[PARSERS[c](F.col(c)).alias(c) for c in BAR_VALUES]
    )
    bad = F.col("row_fields") != F.col("n_fields")
    for c in BAR_VALUES:
        bad = bad | F.coalesce(cell_failed(F.col(f"_text_{c}"), F.col(c)), F.lit(False))
    return parsed.select(*keep, *BAR_VALUES, bad.alias("bad"))


def typed_bars(files: DataFrame, lines: DataFrame, delivery: str | None = None) -> DataFrame:
    """Typed bar rows of every data line of the bar files, with symbol and the `bad` flag."""
    return typed_cells(bar_cells(files, lines, delivery))


def text_cells(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """Text cells of every data line of a delivery's bar files: path, line_no and six cells."""
    return bar_cells(files, lines, delivery).select("path", "line_no", *BAR_VALUES)


# SQL statement of the typed data lines of bar files, over `landing_files` and
# `landing_lines` views. It defines the CTEs bf (bar files), hm (headers and
# column positions), tc (text cells) and ty (typed cells with `bad`).
# $delivery_filter restricts the deliveries, e.g. TRUE for all of them.
_CELL = "CASE WHEN p_{c} > 0 AND p_{c} <= len(cells) THEN regexp_replace(cells[p_{c}], '^\"(.*)\"$$', '\\1') END AS c_{c}"
_DECIMAL = "regexp_full_match(c_{c}, '[+-]?(\\d+(\\.\\d*)?|\\.\\d+)')"
_TIME = "regexp_full_match(c_date, '\\d{4}-\\d{2}-\\d{2}[ T]\\d{2}:\\d{2}:\\d{2}([+-]\\d{2}:\\d{2})?')"

TYPED_LINES_SQL_CTE = (
    """
bf AS (
  SELECT file_id, delivery, path, name, size_bytes,
         replace(regexp_replace(name, '\\.csv$$', ''), '_minute', '') AS symbol
  FROM landing_files
  WHERE path = delivery || '/' || name AND ends_with(name, '_minute.csv')
    AND NOT starts_with(name, '_') AND NOT starts_with(name, '.') AND ($delivery_filter)),
hd AS (
  SELECT bf.*, h.hdr FROM bf LEFT JOIN (
    SELECT file_id, list_transform(string_split(regexp_replace(text, '\\r$$', ''), ','),
                                   lambda c: lower(regexp_replace(c, '^"(.*)"$$', '\\1'))) AS hdr
    FROM landing_lines WHERE line_no = 1) h USING (file_id)),
hp AS (
  SELECT *, coalesce(len(hdr), 0) AS n_fields, """
    + ", ".join(f"coalesce(list_position(hdr, '{c}'), 0) AS p_{c}" for c in BAR_VALUES)
    + """ FROM hd),
hm AS (SELECT *, """
    + " + ".join(f"CAST(p_{c} = 0 AS INTEGER)" for c in BAR_VALUES)
    + """ AS missing_columns FROM hp),
cl AS (
  SELECT hm.*, l.line_no, string_split(regexp_replace(l.text, '\\r$$', ''), ',') AS cells
  FROM hm JOIN landing_lines l ON l.file_id = hm.file_id AND l.line_no >= 2),
tc AS (
  SELECT file_id, delivery, path, symbol, line_no, n_fields, len(cells) AS row_fields, missing_columns, """
    + ", ".join(_CELL.format(c=c) for c in BAR_VALUES)
    + """ FROM cl),
ty AS (
  SELECT file_id, delivery, path, symbol, line_no, n_fields, row_fields, missing_columns,
         CASE WHEN """
    + _TIME
    + """ THEN TRY_CAST(replace(substr(c_date, 1, 19), 'T', ' ') AS TIMESTAMP) END AS date, """
    + ", ".join(
        f"CASE WHEN {_DECIMAL.format(c=c)} THEN TRY_CAST(c_{c} AS DOUBLE) END AS {c}"
        for c in ["open", "high", "low", "close"]
    )
    + ", CASE WHEN "
    + _DECIMAL.format(c="volume")
    + """ THEN TRY_CAST(trunc(TRY_CAST(c_volume AS DECIMAL(38, 10))) AS BIGINT) END AS volume,
         c_date, c_open, c_high, c_low, c_close, c_volume
  FROM tc),
tb AS (
  SELECT *, row_fields <> n_fields """
    + "".join(f" OR (c_{c} <> '' AND {c} IS NULL)" for c in BAR_VALUES)
    + """ AS bad FROM ty)
"""
)

LANDING_SELECTION_SQL = """
SELECT path, name, size_bytes,
       CASE WHEN path <> delivery || '/' || name THEN 'nested'
            WHEN starts_with(name, '_') OR starts_with(name, '.') THEN 'hidden'
            WHEN NOT ends_with(name, '_minute.csv') THEN 'not_minute_csv'
            WHEN size_bytes = 0 THEN 'empty' ELSE 'selected' END AS reason
FROM landing_files WHERE starts_with(path, $delivery || '/')
"""

CSV_SCAN_SQL = (
    "WITH "
    + TYPED_LINES_SQL_CTE
    + """
SELECT path, line_no, c_date AS date, c_open AS open, c_high AS high, c_low AS low,
       c_close AS close, c_volume AS volume FROM tb
"""
)

TYPED_BARS_SQL = (
    "WITH "
    + TYPED_LINES_SQL_CTE
    + "SELECT path, line_no, date, open, high, low, close, volume, symbol, bad FROM tb"
)

SYMBOL_FROM_FILENAME_SQL = "WITH " + TYPED_LINES_SQL_CTE + "SELECT path, name, symbol FROM bf"
