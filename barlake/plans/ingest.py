"""Loading deliveries of bar files: outcomes per file, usable rows and reports.

A bar file fails whole when its header lacks one of the six bar columns or
any of its rows is bad (a non-empty cell that does not parse, or a field
count different from the header's). A file without data lines is empty.
Only the rows of the remaining files are ingested, so one broken file cannot
spoil a delivery.

Outcomes are one small aggregate per file (partial aggregation runs before the
shuffle, so a large file sends one row per task). The rows of usable files are
then selected by joining the line scan with that small table, a second pass
over the lines instead of a window that would gather a whole file in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from barlake.functions.cells import DECIMAL_PATTERN, PARSERS, parse_time, strip_quotes
from barlake.schema import BAR_COLUMNS, BAR_VALUES, HeaderMismatch
from barlake.sources.landing import (
    TYPED_LINES_SQL_CTE,
    _small,
    bar_cells,
    bar_files,
    file_headers,
    lines_of,
    typed_cells,
)

OUTCOME_COLUMNS = ["delivery", "path", "symbol", "row_count", "bad_rows", "missing_columns", "status", "success"]


def file_outcomes(
    files: DataFrame, lines: DataFrame, delivery: str | None = None, typed: DataFrame | None = None
) -> DataFrame:
    """One outcome per bar file of a delivery (or of all deliveries when None).

    `typed` may pass already typed rows (for example a staged copy) instead of
    parsing the lines again. Columns as in `outcomes_of`.
    """
    headers, _ = file_headers(files, lines, delivery)
    return outcomes_of(headers, typed_cells(bar_cells(files, lines, delivery)) if typed is None else typed)


def outcomes_of(headers: DataFrame, typed: DataFrame) -> DataFrame:
    """One outcome for each file of `headers`, from its typed rows (file_id, bad).

    Columns: file_id, delivery, path, symbol, row_count, bad_rows,
    missing_columns, status ('ok', 'failed', 'empty'), success.
    """
    per_file = typed.groupBy("file_id").agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_if(F.col("bad")).alias("bad_rows"),
    )
    out = headers.select("file_id", "delivery", "path", "symbol", "missing_columns").join(
        per_file, "file_id", "left"
    )
    row_count = F.coalesce(F.col("row_count"), F.lit(0)).cast("bigint")
    bad_rows = F.coalesce(F.col("bad_rows"), F.lit(0)).cast("bigint")
    status = (
        F.when(row_count == 0, F.lit("empty"))
        .when((F.col("missing_columns") > 0) | (bad_rows > 0), F.lit("failed"))
        .otherwise(F.lit("ok"))
    )
    return out.select(
        "file_id",
        "delivery",
        "path",
        "symbol",
        row_count.alias("row_count"),
        bad_rows.alias("bad_rows"),
        "missing_columns",
        status.alias("status"),
        (status == "ok").alias("success"),
    )


def usable_rows(
    files: DataFrame,
    lines: DataFrame,
    outcomes: DataFrame,
    delivery: str | None = None,
    typed: DataFrame | None = None,
) -> DataFrame:
    """Typed rows of the files whose outcome is 'ok', with file_id and delivery kept."""
    good = outcomes.where(F.col("status") == "ok").select("file_id")
    if typed is None:
        typed = typed_cells(bar_cells(files, lines, delivery))
    n_good = bar_files(files, delivery).count()
    return typed.join(_small(good, n_good), "file_id", "left_semi")


def isolated_ingest(files: DataFrame, lines: DataFrame, delivery: str, path: str | None = None) -> DataFrame:
    """Rows of every usable bar file of a delivery; failed files contribute nothing.

    With `path` each line is parsed once: the typed rows are written there, one folder
    for each file, and only the folders of usable files are read. Without it the lines
    are parsed twice and nothing is written.
    """
    typed = None
    if path is not None:
        rows = typed_cells(bar_cells(files, lines, delivery)).select("file_id", "symbol", *BAR_VALUES, "bad")
        rows.write.partitionBy("file_id").parquet(path)
        typed = rows.sparkSession.read.schema(rows.schema).parquet(path)
    outcomes = file_outcomes(files, lines, delivery, typed)
    return usable_rows(files, lines, outcomes, delivery, typed).select(*BAR_COLUMNS)


def ingest_report(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """One outcome row per bar file of a delivery, then a totals row.

    The totals row has null path, symbol, missing_columns and status, summed
    row_count and bad_rows, and success true only if no file failed.
    """
    outcomes = file_outcomes(files, lines, delivery)
    per_file = outcomes.select(
        "path", "symbol", "row_count", "bad_rows", "missing_columns", "status", "success"
    )
    totals = outcomes.agg(
        F.lit(None).cast("string").alias("path"),
        F.lit(None).cast("string").alias("symbol"),
        F.coalesce(F.sum("row_count"), F.lit(0)).cast("bigint").alias("row_count"),
        F.coalesce(F.sum("bad_rows"), F.lit(0)).cast("bigint").alias("bad_rows"),
        F.lit(None).cast("int").alias("missing_columns"),
        F.lit(None).cast("string").alias("status"),
        (F.count_if(F.col("status") == "failed") == 0).alias("success"),
    )
    return per_file.unionByName(totals)


def all_deliveries_report(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Outcome of every bar file in every delivery, in one job (no totals rows)."""
    return file_outcomes(files, lines, None).select(*OUTCOME_COLUMNS)


def load_profile(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """Row count and distinct symbols of a delivery loaded as one typed table.

    Every data line counts, whether or not its values parse. Symbols count only
    for files with at least one data line.
    """
    cells = bar_cells(files, lines, delivery)
    return cells.agg(
        F.count(F.lit(1)).alias("row_count"),
        F.count_distinct("symbol").alias("symbol_count"),
    )


def header_sets(files: DataFrame, lines: DataFrame, delivery: str) -> list[list[str]]:
    """Distinct header column sets (sorted lower-case names) of a delivery's bar files with a header."""
    headers, _ = file_headers(files, lines, delivery)
    sets = headers.where(F.col("header").isNotNull()).select(
        F.array_sort(F.array_distinct("header")).alias("cols")
    ).distinct()
    return [list(r.cols) for r in sets.collect()]


def union_by_name(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """All bar files of a delivery as one typed table, columns matched by name.

    Raises HeaderMismatch when the files' header column sets differ. Repeated
    lines are kept and no order is imposed.
    """
    sets = header_sets(files, lines, delivery)
    if len(sets) > 1:
        raise HeaderMismatch(f"bar files of {delivery} have different header column sets: {sets}")
    return typed_cells(bar_cells(files, lines, delivery)).select(*BAR_COLUMNS)


def symbol_collisions(files: DataFrame) -> DataFrame:
    """Symbols that two or more bar files of the same delivery map to, with their paths."""
    chosen = bar_files(files)
    return (
        chosen.groupBy("delivery", "symbol")
        .agg(F.count(F.lit(1)).alias("file_count"), F.sort_array(F.collect_list("path")).alias("paths"))
        .where(F.col("file_count") >= 2)
    )


def delivery_plan(bars: DataFrame, files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """Per symbol, whether ingesting a delivery would replace or keep its rows, with counts.

    Symbols are those stored and those named by the delivery's bar files.
    Columns: symbol, action, rows_before, rows_after.
    """
    outcomes = file_outcomes(files, lines, delivery)
    before = bars.groupBy("symbol").agg(F.count(F.lit(1)).alias("rows_before"))
    delivered = outcomes.groupBy("symbol").agg(
        F.sum(F.when(F.col("status") == "ok", F.col("row_count"))).alias("new_rows"),
    )
    plan = before.join(delivered, "symbol", "full")
    replace = F.col("new_rows").isNotNull()
    rows_before = F.coalesce(F.col("rows_before"), F.lit(0)).cast("bigint")
    return plan.select(
        "symbol",
        F.when(replace, F.lit("replace")).otherwise(F.lit("keep")).alias("action"),
        rows_before.alias("rows_before"),
        F.when(replace, F.col("new_rows")).otherwise(rows_before).cast("bigint").alias("rows_after"),
    )


def delivery_table(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """All data lines of a delivery's bar files as one table with every column that any of them has.

    Columns are matched by name, whatever their case and order; a file without
    one gives null. The bar columns are typed, further ones (such as `oi`)
    stay text and follow in order of name. Only the distinct headers, which
    are few, are collected.
    """
    found = {name for names in header_sets(files, lines, delivery) for name in names}
    further = sorted(found - set(BAR_COLUMNS) - {""})
    headers, n_files = file_headers(files, lines, delivery)
    lines, _ = lines_of(lines, bar_files(files, delivery))
    rows = lines.where("line_no >= 2").join(_small(headers.select("file_id", "symbol", "header"), n_files), "file_id")
    cells = F.split(F.regexp_replace("text", "\r$", ""), ",", -1)

    def cell(name: str):
        return strip_quotes(F.get("cells", F.array_position("header", F.lit(name)).cast("int") - 1))

    bars = [PARSERS[name](cell(name)).alias(name) for name in BAR_VALUES]
    return rows.withColumn("cells", cells).select(*bars, "symbol", *[cell(name).alias(name) for name in further])


def wide_delivery_table(files: DataFrame, lines: DataFrame, delivery: str, path: str) -> DataFrame:
    """Write `delivery_table` to `path`, one folder per symbol, and read it back.

    Open interest (`oi`) is typed like the volume and is there even if no file has
    it. Empty cells of further columns are null.
    """
    table = delivery_table(files, lines, delivery)

    def column(name: str):
        return F.col("`" + name.replace("`", "``") + "`")

    oi = PARSERS["volume"](F.col("oi")) if "oi" in table.columns else F.lit(None).cast("bigint")
    further = [F.nullif(column(c), F.lit("")).alias(c) for c in table.columns if c not in (*BAR_COLUMNS, "oi")]
    wide = table.select(*BAR_VALUES, oi.alias("oi"), "symbol", *further)
    wide.repartitionByRange("symbol", "date").write.partitionBy("symbol").parquet(path)
    return wide.sparkSession.read.schema(wide.schema).parquet(path).select(*map(column, wide.columns))


def delivery_changes(bars: DataFrame, files: DataFrame, lines: DataFrame, typed: DataFrame | None = None) -> DataFrame:
    """Every minute that a delivery would add to the stored bars, remove from them or restate.

    Only symbols with a usable file in the delivery take part, as only theirs are
    replaced. A version is a distinct set of values at one minute; repeated rows
    and rows without a time do not count. `typed` is as in `file_outcomes`.

    The symbols replaced, at most one for each file, go to the stored bars, so that
    these are never gathered by symbol.
    """
    outcomes = file_outcomes(files, lines, None, typed)
    sides = [F.lit(side).cast("bigint") for side in (0, 1)]
    delivered = usable_rows(files, lines, outcomes, None, typed).select(
        "delivery", "symbol", *BAR_VALUES, sides[0].alias("stored"), sides[1].alias("delivered")
    )
    replaced = outcomes.where(F.col("status") == "ok").select("delivery", "symbol").distinct()
    stored = bars.join(_small(replaced), "symbol").select(
        "delivery", "symbol", *BAR_VALUES, sides[1].alias("stored"), sides[0].alias("delivered")
    )
    versions = delivered.union(stored).where(F.col("date").isNotNull()).groupBy("delivery", "symbol", *BAR_VALUES).agg(
        F.max("stored").alias("stored"), F.max("delivered").alias("delivered")
    )
    minutes = versions.groupBy("delivery", "symbol", "date").agg(
        F.sum("stored").alias("stored_versions"),
        F.sum("delivered").alias("delivered_versions"),
        F.bool_or(F.col("stored") != F.col("delivered")).alias("differs"),
    )
    change = F.when(F.col("stored_versions") == 0, "added").when(F.col("delivered_versions") == 0, "removed").otherwise("changed")
    return minutes.where("differs").select(
        "delivery", "symbol", "date", change.alias("change"), "stored_versions", "delivered_versions"
    )


#: How a cell of each inferred type is read; the first type that all cells of a column in a file have is its type.
INFERRED = {
    "bigint": lambda cell: F.when(cell.rlike(r"^[+-]?\d+$"), cell.try_cast("bigint")),
    "double": lambda cell: F.when(cell.rlike(DECIMAL_PATTERN), cell.try_cast("double")),
    "timestamp_ntz": parse_time,
    "string": lambda cell: cell,
}


def inferred_types(files: DataFrame, lines: DataFrame, delivery: str) -> DataFrame:
    """Per bar file with a header: file_id, path, names of its columns, and `types`, the type of each that has a value.

    Names are lower-cased; a column without one is called `_c` and its number, from 0.
    """
    headers, n_files = file_headers(files, lines, delivery)
    names = F.transform("header", lambda name, place: F.when(name == "", F.concat(F.lit("_c"), place)).otherwise(name))
    headers = headers.where("header IS NOT NULL").select("file_id", "path", names.alias("names"))
    lines, _ = lines_of(lines, bar_files(files, delivery))
    rows = lines.where("line_no >= 2").join(_small(headers.select("file_id", "names"), n_files), "file_id")
    split = F.split(F.regexp_replace("text", "\r$", ""), ",", -1)
    cells = rows.select("file_id", "names", F.posexplode(split).alias("place", "cell"))
    cells = cells.select("file_id", F.get("names", "place").alias("name"), F.nullif(strip_quotes("cell"), F.lit("")).alias("cell"))
    fits = [F.bool_and(read(F.col("cell")).isNotNull()).alias(kind) for kind, read in INFERRED.items()]
    columns = cells.where("name IS NOT NULL AND cell IS NOT NULL").groupBy("file_id", "name").agg(*fits)
    kind = F.coalesce(*[F.when(F.col(kind), F.lit(kind)) for kind in INFERRED])
    types = columns.groupBy("file_id").agg(F.map_from_entries(F.collect_list(F.struct("name", kind))).alias("types"))
    return headers.join(types, "file_id", "left")


def csv_infer_scan(files: DataFrame, lines: DataFrame, delivery: str, path: str) -> DataFrame:
    """All data lines of a delivery's bar files with every source column, typed by each file's own content.

    A column has the type that its files agree on. It is a double where some files hold
    only whole numbers and others decimals, and a VARIANT with each file's own type where
    they differ more. Empty cells are null, and a column without any value is a string.
    Where a file repeats a name, the first column of that name counts.

    Columns: file_path, line_no, types (of the file's columns), then the source columns by name.
    A source column with the name of one of these three follows as `source_` and its name.
    The types found are written to `path`, so that the lines are parsed once for them and once for the values.
    """
    inferred_types(files, lines, delivery).write.parquet(path)
    found = lines.sparkSession.read.parquet(path)
    each = found.select("types", F.explode("names").alias("name"))
    kinds: dict[str, set[str]] = {}
    for r in each.select("name", F.element_at("types", F.col("name")).alias("kind")).distinct().collect():
        kinds.setdefault(r.name, set()).update({r.kind} - {None})
    cells = F.transform(F.split(F.regexp_replace("text", "\r$", ""), ",", -1), lambda cell: F.nullif(strip_quotes(cell), F.lit("")))
    lines, n_files = lines_of(lines, bar_files(files, delivery))
    rows = lines.where("line_no >= 2").join(_small(found, n_files), "file_id")
    rows = rows.select(F.col("path").alias("file_path"), "line_no", "types", "names", cells.alias("cells"))

    def value(name: str):
        cell = F.get("cells", F.array_position("names", F.lit(name)).cast("int") - 1)
        if len(kinds[name]) < 2:
            return INFERRED[min(kinds[name], default="string")](cell)
        if kinds[name] == {"bigint", "double"}:
            return INFERRED["double"](cell)
        own = F.element_at("types", F.lit(name))
        return F.coalesce(*[F.when(own == kind, INFERRED[kind](cell).cast("variant")) for kind in sorted(kinds[name])])

    known = ("file_path", "line_no", "types")
    return rows.select(*known, *[value(name).alias(f"source_{name}" if name in known else name) for name in sorted(kinds)])


# SQL statements of what the ingest jobs return, over `minute_bars`,
# `landing_files` and `landing_lines` views, built on the typed-lines CTEs.

_OUTCOMES_CTE = """,
pf AS (SELECT file_id, count(*) AS rc, count_if(bad) AS br FROM tb GROUP BY file_id),
oc AS (
  SELECT hm.file_id, hm.delivery, hm.path, hm.symbol, CAST(coalesce(pf.rc, 0) AS BIGINT) AS row_count,
         CAST(coalesce(pf.br, 0) AS BIGINT) AS bad_rows, CAST(hm.missing_columns AS INTEGER) AS missing_columns,
         CASE WHEN coalesce(pf.rc, 0) = 0 THEN 'empty'
              WHEN hm.missing_columns > 0 OR coalesce(pf.br, 0) > 0 THEN 'failed' ELSE 'ok' END AS status
  FROM hm LEFT JOIN pf USING (file_id)),
ok_rows AS (SELECT tb.* FROM tb JOIN oc USING (file_id) WHERE oc.status = 'ok')
"""

OUTCOMES_SQL_CTE = TYPED_LINES_SQL_CTE + _OUTCOMES_CTE

ISOLATED_INGEST_SQL = (
    "WITH " + OUTCOMES_SQL_CTE + "SELECT date, open, high, low, close, volume, symbol FROM ok_rows"
)

INGEST_REPORT_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """
SELECT path, symbol, row_count, bad_rows, missing_columns, status, status = 'ok' AS success FROM oc
UNION ALL
SELECT NULL, NULL, CAST(coalesce(sum(row_count), 0) AS BIGINT), CAST(coalesce(sum(bad_rows), 0) AS BIGINT),
       NULL, NULL, count_if(status = 'failed') = 0 FROM oc
"""
)

ALL_DELIVERIES_REPORT_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """
SELECT delivery, path, symbol, row_count, bad_rows, missing_columns, status, status = 'ok' AS success FROM oc
"""
)

LOAD_PROFILE_SQL = (
    "WITH " + OUTCOMES_SQL_CTE + "SELECT count(*) AS row_count, count(DISTINCT symbol) AS symbol_count FROM tb"
)

SYMBOL_COLLISIONS_SQL = (
    "WITH "
    + TYPED_LINES_SQL_CTE
    + """
SELECT delivery, symbol, count(*) AS file_count, list_sort(list(path)) AS paths
FROM bf GROUP BY delivery, symbol HAVING count(*) >= 2
"""
)

DELIVERY_PLAN_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """,
b AS (SELECT symbol, count(*) AS rows_before FROM minute_bars GROUP BY symbol),
d AS (SELECT symbol, sum(CASE WHEN status = 'ok' THEN row_count END) AS new_rows FROM oc GROUP BY symbol)
SELECT coalesce(b.symbol, d.symbol) AS symbol,
       CASE WHEN d.new_rows IS NOT NULL THEN 'replace' ELSE 'keep' END AS action,
       CAST(coalesce(b.rows_before, 0) AS BIGINT) AS rows_before,
       CAST(CASE WHEN d.new_rows IS NOT NULL THEN d.new_rows ELSE coalesce(b.rows_before, 0) END AS BIGINT) AS rows_after
FROM b FULL JOIN d ON b.symbol = d.symbol
"""
)

DELIVERY_CHANGES_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """,
p AS (SELECT DISTINCT delivery, symbol FROM ok_rows),
n AS (SELECT DISTINCT delivery, symbol, date, open, high, low, close, volume FROM ok_rows WHERE date IS NOT NULL),
s AS (SELECT DISTINCT p.delivery, b.symbol, date, open, high, low, close, volume
      FROM minute_bars b JOIN p ON p.symbol = b.symbol WHERE date IS NOT NULL),
x AS ((SELECT * FROM n EXCEPT SELECT * FROM s) UNION ALL (SELECT * FROM s EXCEPT SELECT * FROM n)),
k AS (SELECT DISTINCT delivery, symbol, date FROM x),
sn AS (SELECT delivery, symbol, date, count(*) AS c FROM s GROUP BY ALL),
nn AS (SELECT delivery, symbol, date, count(*) AS c FROM n GROUP BY ALL)
SELECT delivery, symbol, date,
       CASE WHEN sn.c IS NULL THEN 'added' WHEN nn.c IS NULL THEN 'removed' ELSE 'changed' END AS change,
       coalesce(sn.c, 0) AS stored_versions, coalesce(nn.c, 0) AS delivered_versions
FROM k LEFT JOIN sn USING (delivery, symbol, date) LEFT JOIN nn USING (delivery, symbol, date)
"""
)

# The store after applying one delivery: delivered symbols take their usable rows.
STORE_AFTER_DELIVERY_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """
SELECT date, open, high, low, close, volume, symbol FROM ok_rows
UNION ALL
SELECT date, open, high, low, close, volume, symbol FROM minute_bars
WHERE symbol NOT IN (SELECT symbol FROM ok_rows)
"""
)

# The store after applying every delivery in name order.
STORE_AFTER_ALL_DELIVERIES_SQL = (
    "WITH "
    + OUTCOMES_SQL_CTE
    + """,
win AS (SELECT symbol, max(delivery) AS delivery FROM oc WHERE status = 'ok' GROUP BY symbol)
SELECT date, open, high, low, close, volume, symbol FROM ok_rows JOIN win USING (symbol, delivery)
UNION ALL
SELECT date, open, high, low, close, volume, symbol FROM minute_bars
WHERE symbol NOT IN (SELECT symbol FROM win)
"""
)
