"""Jobs over the bundled tables against SQL statements of what they return, run by DuckDB."""

import datetime as dt
import math
from collections import Counter

import duckdb
import pytest

from barlake import jobs
from barlake.operators import  quality

TABLES = ["minute_bars", "landing_files", "landing_lines", "bar_requests", "dashboard_fetches"]
EVERY = {"delivery_filter": "TRUE"}


def norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9)
    if isinstance(v, dt.datetime):
        return v.isoformat(sep=" ")
    if isinstance(v, dict):
        return tuple((k, norm(x)) for k, x in v.items())
    if hasattr(v, "asDict"):
        return tuple((k, norm(x)) for k, x in v.asDict().items())
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    return v


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def folder_and_db(request, data_dir):
    folder = f"{data_dir}/{request.param}"
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return folder, con


def test_approximate_symbol_count_is_close(spark, data_dir):
    r = jobs.approx_dataset_profile(spark, f"{data_dir}/sf0.01").collect()[0]
    exact = jobs.dataset_profile(spark, f"{data_dir}/sf0.01").collect()[0]
    assert r.row_count == exact.row_count
    assert abs(r.symbol_count_approx - exact.symbol_count) <= 0.05 * exact.symbol_count


def test_page_json_parses_to_the_page_document(spark, data_dir):
    import json

    folder = f"{data_dir}/sf0.01"
    docs = {r.symbol: r for r in jobs.page_document(spark, folder).collect()}
    for r in jobs.page_json(spark, folder).collect():
        parsed = json.loads(r.json)
        assert list(parsed) == ["symbol", "data", "count"]
        doc = docs[r.symbol]
        assert parsed["count"] == doc["count"] == len(parsed["data"])
        for got, want in zip(parsed["data"], doc.data):
            assert list(got) == ["date", "open", "high", "low", "close", "volume"]
            assert got["date"] == (want.date.isoformat() if want.date else None)
            assert (got["open"], got["high"], got["low"], got["close"], got["volume"]) == (
                want.open, want.high, want.low, want.close, want.volume)


def test_flagship_at_smallest_scale(spark, data_dir):
    page = jobs.stock_page(spark, f"{data_dir}/sf0.001")
    ranks = [r.rank for r in page.orderBy("rank").collect()]
    assert ranks and ranks[0] == jobs.OFFSET + 1 and ranks == list(range(ranks[0], ranks[0] + len(ranks)))
