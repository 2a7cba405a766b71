"""Ready-to-run jobs over a folder of tables.

Each function takes a SparkSession and a folder holding the tables
`minute_bars`, `landing_files`, `landing_lines`, `bar_requests` and
`dashboard_fetches` (one Parquet file or folder each) and returns the job's
DataFrame. Lookups of one symbol use one example request: the index as a
caller typed it (" qlx 100 "), the first weeks of 2021 and a page of 1000
rows after the first 100. The dashboard's pages and all jobs over every symbol have
no date bounds, so they cover the whole table. Delivery jobs use the first
delivery by name.

Jobs that write a store take a fresh folder under the cluster's shared
checkpoint folder (see `barlake.workspace`).
"""

from __future__ import annotations

import datetime as dt
from string import Template

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.ordering import BAR_ORDER_SQL
from barlake.functions.symbols import OUTER_WS_SQL_PATTERN, normalise_symbol_text
from barlake.operators import charts, curation, daily, documents, paging, quality, requests, returns, stats, volatility
from barlake.plans import ingest, store_jobs
from barlake.schema import BAR_VALUES
from barlake.sources import landing
from barlake.sources.store import bar_rows, partition_scan, read_store, symbol_rows
from barlake.functions.dates import filter_bounds
from barlake.workspace import run_folder

# The example lookup: the index symbol as typed by a caller, two weeks, one page.
SYMBOL = " qlx 100 "
START = dt.date(2021, 1, 4)
END = dt.date(2021, 1, 12)
LIMIT = 1000
OFFSET = 100
# Dashboard examples: the first page, under a cap of several pages.
PAGE = 1
TOTAL_LIMIT = 12_000


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def bars_path(folder: str) -> str:
    return f"{folder}/minute_bars.parquet"


def bars(spark: SparkSession, folder: str) -> DataFrame:
    """The stored bar table, read as the store (checked, fixed schema)."""
    return read_store(spark, bars_path(folder))


def _landing(spark, folder):
    return table(spark, folder, "landing_files"), table(spark, folder, "landing_lines")


def _written(result: DataFrame, name: str) -> DataFrame:
    path = run_folder(result.sparkSession, name)
    result.write.parquet(path)
    return result.sparkSession.read.parquet(path)


def first_delivery(files: DataFrame) -> str:
    """Name of the first delivery, by name (a one-row aggregate over the file listing)."""
    return files.agg(F.min("delivery")).first()[0]


# Lookups on the store


def stock_page(spark, folder):
    return paging.stock_page(bars(spark, folder), SYMBOL, START, END, LIMIT, OFFSET)


def whole_day_page(spark, folder):
    return paging.whole_day_page(bars(spark, folder), SYMBOL, START, END, LIMIT, OFFSET)


def stock_page_all_symbols(spark, folder):
    return paging.page_all_symbols(bars(spark, folder))


def numbered_page(spark, folder):
    return paging.numbered_page(bars(spark, folder), SYMBOL, page=PAGE, total_limit=TOTAL_LIMIT)


def page_walk(spark, folder):
    return paging.page_walk(bars(spark, folder), SYMBOL, total_limit=TOTAL_LIMIT)


def page_plan(spark, folder):
    return paging.page_plan(bars(spark, folder), total_limit=TOTAL_LIMIT)


def queryable_rows(spark, folder):
    return paging.queryable_rows(bars(spark, folder))


def symbol_stats(spark, folder):
    return stats.symbol_stats(bars(spark, folder), SYMBOL, START, END)


def all_symbol_stats(spark, folder):
    return stats.all_symbol_stats(bars(spark, folder))


def symbol_catalog(spark, folder):
    """Write the catalog of the bar table beside it and read it back."""
    layout = store_jobs.StoreLayout(run_folder(spark, "symbol-catalog"))
    store_jobs.write_catalog(stats.symbol_catalog(bars(spark, folder)), layout)
    return store_jobs.read_catalog(spark, layout)


def list_symbols(spark, folder):
    return stats.list_symbols(bars(spark, folder))


def global_date_range(spark, folder):
    return stats.global_date_range(bars(spark, folder))


def dataset_profile(spark, folder):
    return stats.dataset_profile(bars(spark, folder))


def approx_dataset_profile(spark, folder):
    return stats.approx_dataset_profile(bars(spark, folder))


def preview(spark, folder):
    b = bars(spark, folder)
    b.printSchema()
    return stats.preview(b)


def ohlcv_projection(spark, folder):
    return quality.ohlcv_projection(bars(spark, folder))


def symbol_filter(spark, folder):
    return bar_rows(symbol_rows(bars(spark, folder), SYMBOL))


def date_filter(spark, folder):
    return bar_rows(filter_bounds(bars(spark, folder), START, END))


def row_contract(spark, folder):
    return quality.row_contract(bars(spark, folder))


def labelled_bars(spark, folder):
    return quality.labelled_bars(bars(spark, folder))


def duplicate_bars(spark, folder):
    return quality.duplicate_bars(bars(spark, folder))


def unreachable_symbols(spark, folder):
    return quality.unreachable_symbols(bars(spark, folder))


def daily_bars(spark, folder):
    return daily.daily_bars(bars(spark, folder))


def session_coverage(spark, folder):
    return daily.session_coverage(bars(spark, folder))


def index_beta(spark, folder):
    return daily.index_beta(bars(spark, folder))


def curated_bars(spark, folder):
    """Write the bars fit for analysis and the faulty ones as two tables, then read the first."""
    path = run_folder(spark, "curated-bars")
    curation.write_curated(bar_rows(bars(spark, folder)), path)
    return spark.read.parquet(f"{path}/bars").drop("of_symbol").select("symbol", *BAR_VALUES, "versions")


def daily_volatility(spark, folder):
    return volatility.daily_volatility(bars(spark, folder))


def volatility_forecast(spark, folder):
    return volatility.volatility_forecast(_written(daily_volatility(spark, folder), "daily-volatility"))


def return_correlations(spark, folder):
    return returns.return_correlations(_written(daily_bars(spark, folder), "daily-bars"))


def crossover_backtest(spark, folder):
    return returns.crossover_backtest(daily_bars(spark, folder))


def chart_series(spark, folder):
    return charts.chart_series(bars(spark, folder))


def page_chart(spark, folder):
    return charts.page_chart(bars(spark, folder), SYMBOL, page=PAGE, total_limit=TOTAL_LIMIT)


def store_scan(spark, folder):
    return bar_rows(bars(spark, folder))


def partition_scan_job(spark, folder):
    return partition_scan(spark, bars_path(folder), SYMBOL)


# Result documents


def page_document(spark, folder):
    return documents.page_document(bars(spark, folder))


def page_json(spark, folder):
    return documents.page_json(bars(spark, folder))


def summary_documents(spark, folder):
    return documents.summary_documents(bars(spark, folder))


def bars_endpoint(spark, folder):
    return documents.bars_endpoint(spark, bars_path(folder), SYMBOL, START, END, LIMIT, OFFSET)


def stats_endpoint(spark, folder):
    return documents.stats_endpoint(spark, bars_path(folder), SYMBOL, START, END)


def symbols_endpoint(spark, folder):
    return documents.symbols_endpoint(spark, bars_path(folder))


def date_range_endpoint(spark, folder):
    return documents.date_range_endpoint(spark, bars_path(folder))


def dashboard_open(spark, folder):
    return documents.dashboard_open(bars(spark, folder))


# Logged requests and dashboard fetches


def _requests(spark, folder):
    return table(spark, folder, "bar_requests")


def _days(spark, folder):
    """The day summaries of the bar table, written once and read by every step that counts or summarises."""
    return _written(stats.day_summaries(bars(spark, folder)), "day-summaries")


def _fetches(spark, folder):
    return table(spark, folder, "dashboard_fetches")


def request_status(spark, folder):
    return requests.request_status(_days(spark, folder), _requests(spark, folder))


def request_pages(spark, folder):
    return requests.request_pages(bars(spark, folder), _days(spark, folder), _requests(spark, folder))


def request_page_documents(spark, folder):
    return requests.request_page_documents(bars(spark, folder), _days(spark, folder), _requests(spark, folder))


def request_stats(spark, folder):
    return requests.request_stats(_days(spark, folder), _requests(spark, folder))


def request_validation(spark, folder):
    """Write the rejected requests to a table of their own and read it back."""
    return _written(requests.request_validation(_requests(spark, folder)), "rejected-requests")


def request_symbol_resolution(spark, folder):
    return requests.request_symbol_resolution(bars(spark, folder), _requests(spark, folder))


def fetch_pages(spark, folder):
    return requests.fetch_pages(bars(spark, folder), _days(spark, folder), _fetches(spark, folder))


def fetch_views(spark, folder):
    return requests.fetch_views(_days(spark, folder), _fetches(spark, folder))


def fetch_charts(spark, folder):
    return requests.fetch_charts(bars(spark, folder), _days(spark, folder), _fetches(spark, folder))


def session_symbol_defaults(spark, folder):
    return requests.session_symbol_defaults(bars(spark, folder), _fetches(spark, folder))


# Landing area and ingest


def csv_scan(spark, folder):
    files, lines = _landing(spark, folder)
    return landing.text_cells(files, lines, first_delivery(files))


def csv_infer_scan(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.csv_infer_scan(files, lines, first_delivery(files), run_folder(spark, "inferred-types"))


def symbol_from_filename(spark, folder):
    files, _ = _landing(spark, folder)
    return landing.bar_files(files, first_delivery(files)).select("path", "name", "symbol")


def typed_bars(spark, folder):
    files, lines = _landing(spark, folder)
    typed = landing.typed_bars(files, lines, first_delivery(files))
    return typed.select("path", "line_no", *BAR_VALUES, "symbol", "bad")


def union_by_name(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.union_by_name(files, lines, first_delivery(files))


def delivery_table(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.delivery_table(files, lines, first_delivery(files))


def wide_delivery_table(spark, folder):
    """Store the first delivery as one table with every source column, then read it back."""
    files, lines = _landing(spark, folder)
    return ingest.wide_delivery_table(files, lines, first_delivery(files), run_folder(spark, "wide-delivery"))


def delivery_changes(spark, folder):
    """What each delivery would change; its lines are parsed once, into a table of their own."""
    files, lines = _landing(spark, folder)
    typed = landing.typed_bars(files, lines).select("file_id", "delivery", "symbol", *BAR_VALUES, "bad")
    return ingest.delivery_changes(bars(spark, folder), files, lines, _written(typed, "typed-rows"))


def isolated_ingest(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.isolated_ingest(files, lines, first_delivery(files), run_folder(spark, "typed-files"))


def ingest_report(spark, folder):
    files, lines = _landing(spark, folder)
    return _written(ingest.ingest_report(files, lines, first_delivery(files)), "ingest-report")


def all_deliveries_report(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.all_deliveries_report(files, lines)


def landing_selection(spark, folder):
    files, _ = _landing(spark, folder)
    return landing.landing_selection(files, first_delivery(files))


def symbol_collisions(spark, folder):
    files, _ = _landing(spark, folder)
    return ingest.symbol_collisions(files)


def load_profile(spark, folder):
    files, lines = _landing(spark, folder)
    delivery = first_delivery(files)
    typed = landing.typed_bars(files, lines, delivery)
    typed.printSchema()
    typed.show(5, truncate=False)
    return ingest.load_profile(files, lines, delivery)


def delivery_plan(spark, folder):
    files, lines = _landing(spark, folder)
    return ingest.delivery_plan(bars(spark, folder), files, lines, first_delivery(files))


def partitioned_write(spark, folder):
    """Write the bar table as a store with one folder per symbol, then read it back."""
    root = run_folder(spark, "partitioned-write")
    store_jobs.partitioned_write(bars(spark, folder), root)
    return bar_rows(read_store(spark, root))


def clean_rebuild(spark, folder):
    """Build a store from nothing but the first delivery's usable files."""
    files, lines = _landing(spark, folder)
    root = run_folder(spark, "clean-rebuild")
    return store_jobs.clean_rebuild(spark, files, lines, first_delivery(files), root)


def full_rebuild(spark, folder):
    """Replace a store with the first delivery's usable rows."""
    root = run_folder(spark, "full-rebuild")
    store_jobs.full_rebuild(isolated_ingest(spark, folder), root)
    return bar_rows(read_store(spark, root))


def normalised_example_symbol() -> str:
    return normalise_symbol_text(SYMBOL)


def statement(sql: str, **overrides) -> str:
    """Fill a SQL statement's placeholders with the parameters these jobs use.

    The statements (constants beside each query's code) state what a job
    returns, for DuckDB or any engine with views named after the tables.
    """
    symbol = normalised_example_symbol().replace("'", "''")
    first = "(SELECT min(delivery) FROM landing_files)"
    params = {
        "order": BAR_ORDER_SQL,
        "ws_re": OUTER_WS_SQL_PATTERN,
        "symbol": f"'{symbol}'",
        "start": f"DATE '{START.isoformat()}'",
        "end": f"DATE '{END.isoformat()}'",
        "bounds": f"date >= TIMESTAMP '{START.isoformat()}' AND date <= TIMESTAMP '{END.isoformat()}'",
        "limit": LIMIT,
        "offset": OFFSET,
        "page": PAGE,
        "cap": TOTAL_LIMIT,
        "total_limit": TOTAL_LIMIT,
        "delivery": first,
        "delivery_filter": f"delivery = {first}",
    }
    params.update(overrides)
    return Template(sql).safe_substitute(params)


def unbounded_statement(sql: str, **overrides) -> str:
    """`statement` for the jobs without date bounds: every row matches, and pages start at the first."""
    return statement(sql, **{"bounds": "TRUE", "offset": 0} | overrides)
