import datetime as dt

import pytest

from barlake.operators import charts, paging, stats
from landing_fixture import ts

D = dt.date


def closes(df):
    return [r.close for r in df.orderBy("rank").collect()]


def test_page_of_symbol_typed_loosely(small_bars):
    page = paging.stock_page(small_bars, " alpha ", limit=2, offset=1)
    assert closes(page) == [99.0, 102.0]
    assert [r.rank for r in page.orderBy("rank").collect()] == [2, 3]


def test_start_bound_keeps_midnight_and_later(small_bars):
    assert closes(paging.stock_page(small_bars, "ALPHA", start=D(2024, 1, 3))) == [103.0, 106.0, 105.0]


def test_end_bound_is_midnight_unless_whole_day(small_bars):
    assert paging.stock_page(small_bars, "ALPHA", D(2024, 1, 2), D(2024, 1, 2)).count() == 0
    assert paging.whole_day_page(small_bars, "ALPHA", D(2024, 1, 2), D(2024, 1, 2)).count() == 3


def test_columns_and_other_symbols(small_bars):
    page = paging.stock_page(small_bars, "a&b")
    assert page.columns == ["rank", "date", "open", "high", "low", "close", "volume"]
    r = page.collect()[0]
    assert (r.open, r.high, r.low, r.close, r.volume) == (50.0, 52.0, 49.0, 51.0, 70)
    assert paging.stock_page(small_bars, "NOPE").count() == 0


@pytest.mark.parametrize("limit,offset", [(0, 0), (2_000_001, 0), (10, -1)])
def test_invalid_page_arguments_raise(small_bars, limit, offset):
    with pytest.raises(ValueError):
        paging.stock_page(small_bars, "ALPHA", limit=limit, offset=offset)


def test_symbol_stats(small_bars):
    r = stats.symbol_stats(small_bars, "ALPHA").collect()[0]
    assert (r.row_count, r.min_price, r.max_price) == (6, 98.25, 107.0)
    r = stats.symbol_stats(small_bars, "ALPHA", D(2024, 1, 2), D(2024, 1, 3)).collect()[0]
    assert (r.row_count, r.max_date, r.min_price, r.max_price) == (4, ts("2024-01-03 00:00:00"), 98.25, 103.0)
    assert stats.symbol_stats(small_bars, "NOPE").count() == 0


def test_profile_and_lists(small_bars):
    r = stats.dataset_profile(small_bars).collect()[0]
    assert (r.row_count, r.symbol_count) == (9, 3)
    assert [r.symbol for r in stats.list_symbols(small_bars).orderBy("pos").collect()] == ["A&B", "ALPHA", "IDX 50"]
    r = stats.global_date_range(small_bars).collect()[0]
    assert (r.min_date, r.max_date) == (ts("2024-01-01 09:15:00"), ts("2024-01-05 15:29:00"))


def test_chart_of_small_series(small_bars):
    one = small_bars.where("symbol = 'ALPHA'")
    pts = charts.chart_series(one, max_points=4).orderBy("i").collect()
    assert [p.close for p in pts] == [101.0, 102.0, 106.0]
    assert pts[0].label == "2024.01.02 09:15:00"


def test_rank_index_path_equals_top_k_path(small_bars, monkeypatch):
    top = [tuple(r) for r in paging.stock_page(small_bars, "alpha", limit=4, offset=1).collect()]
    monkeypatch.setattr(paging, "TOP_K_ROWS", 0)
    ranked = [tuple(r) for r in paging.stock_page(small_bars, "alpha", limit=4, offset=1).collect()]
    assert top == ranked
