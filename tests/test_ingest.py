"""Ingest of a delivery with odd and broken files (all file content made up for the tests)."""

import datetime as dt

import pytest

from barlake.plans import ingest
from barlake.schema import HeaderMismatch
from barlake.sources import landing
from landing_fixture import GOOD, landing_tables, ts

D1 = "20240106-aa"
D2 = "20240107-bb"

FILES = {
    f"{D1}/ALPHA_minute.csv": GOOD,
    f"{D1}/IDX 50_minute.csv": "date,open,high,low,close,volume\r\n2024-01-01 09:15:00,21700,21720,21690,21710,0\r\n",
    f"{D1}/A&B_minute.csv": "Date,Close,Volume,Open,High,Low,oi\n2024-01-05T15:29:00+05:30,51.0,70.0,50.0,52.0,49.0,1\n",
    f"{D1}/BAD_minute.csv": "date,open,high,low,close,volume\n2024-01-02 09:15:00,1,2,0.5,1.5,10\n2024-01-02 09:16:00,x,2,0.5,1.5,10\n",
    f"{D1}/SHORT_minute.csv": "date,open,high,low,close,volume\n2024-01-02 09:15:00,1,2,0.5,1.5\n",
    f"{D1}/DMY_minute.csv": "date,open,high,low,close,volume\n02/01/2024 09:15,1,2,0.5,1.5,10\n",
    f"{D1}/NOCLOSE_minute.csv": "date,open,high,low,volume\n2024-01-02 09:15:00,1,2,0.5,10\n",
    f"{D1}/VOL_minute.csv": "date,open,high,low,close,volume\n2024-01-02 09:15:00,1,2,0.5,,100.0\n2024-01-02 09:15:00,1,2,0.5,1.5,10.7\n",
    f"{D1}/HEAD_minute.csv": "date,open,high,low,close,volume\n",
    f"{D1}/ZERO_minute.csv": "",
    f"{D1}/low_minute.csv": GOOD,
    f"{D1}/X_minute_Y_minute.csv": GOOD,
    f"{D1}/ALPHA_day.csv": GOOD,
    f"{D1}/ALPHA_minute.csv.bak": GOOD,
    f"{D1}/_SUCCESS": "",
    f"{D1}/.manifest": "files\n",
    f"{D1}/sub/NESTED_minute.csv": GOOD,
    f"{D2}/ALPHA_minute.csv": "date,open,high,low,close,volume\n2024-01-09 09:15:00,1,2,0.5,1.5,10\n",
    f"{D2}/BAD_minute.csv": "date,open,high,low,close,volume\n2024-01-09 09:15:00,n/a,2,0.5,1.5,10\n",
}


@pytest.fixture(scope="module")
def land(spark):
    return landing_tables(spark, FILES)


def test_selection_reasons(land):
    files, _ = land
    got = {r.name: r.reason for r in landing.landing_selection(files, D1).collect()}
    assert got["ALPHA_minute.csv"] == "selected"
    assert got["NESTED_minute.csv"] == "nested"
    assert got["_SUCCESS"] == "hidden" and got[".manifest"] == "hidden"
    assert got["ALPHA_day.csv"] == "not_minute_csv" and got["ALPHA_minute.csv.bak"] == "not_minute_csv"
    assert got["ZERO_minute.csv"] == "empty"


def test_outcomes_per_file(land):
    files, lines = land
    out = {r.symbol: r for r in ingest.file_outcomes(files, lines, D1).collect()}
    assert out["ALPHA"].status == "ok" and out["ALPHA"].row_count == 3
    assert out["IDX 50"].status == "ok"
    assert out["A&B"].status == "ok"
    for bad in ["BAD", "SHORT", "DMY"]:
        assert out[bad].status == "failed" and out[bad].bad_rows >= 1, bad
    assert out["NOCLOSE"].status == "failed" and out["NOCLOSE"].missing_columns == 1
    assert out["HEAD"].status == "empty" and out["HEAD"].row_count == 0
    assert out["ZERO"].status == "empty" and out["ZERO"].missing_columns == 6
    assert out["X_Y"].status == "ok" and out["low"].status == "ok"
    assert "NESTED" not in out


def test_isolated_rows_types_and_order_binding(land):
    files, lines = land
    rows = ingest.isolated_ingest(files, lines, D1)
    ab = rows.where("symbol = 'A&B'").collect()[0]
    assert (ab.open, ab.high, ab.low, ab.close, ab.volume) == (50.0, 52.0, 49.0, 51.0, 70)
    assert ab.date == dt.datetime(2024, 1, 5, 15, 29)
    vols = sorted((r.volume, r.close) for r in rows.where("symbol = 'VOL'").collect())
    assert vols[0] == (10, 1.5) and vols[1][0] == 100 and vols[1][1] is None
    assert rows.where("symbol = 'BAD'").count() == 0
    assert rows.where("symbol = 'IDX 50'").collect()[0].open == 21700.0


def test_report_has_totals(land):
    files, lines = land
    rep = ingest.ingest_report(files, lines, D1).collect()
    totals = [r for r in rep if r.path is None]
    assert len(totals) == 1 and totals[0].success is False
    assert totals[0].row_count == sum(r.row_count for r in rep if r.path is not None)


def test_union_by_name_refuses_mixed_headers(land):
    files, lines = land
    with pytest.raises(HeaderMismatch):
        ingest.union_by_name(files, lines, D1)


def test_collisions_and_plan(spark, land):
    files, lines = land
    dup = landing_tables(spark, {f"{D1}/Q_minute.csv": GOOD, f"{D1}/Q_minute_minute.csv": GOOD})[0]
    got = ingest.symbol_collisions(dup).collect()
    assert len(got) == 1 and got[0].file_count == 2 and got[0].symbol == "Q"
    stored = spark.createDataFrame([("ALPHA",), ("ALPHA",), ("OLD",)], "symbol string")
    plan = {r.symbol: r for r in ingest.delivery_plan(stored, files, lines, D1).collect()}
    assert (plan["ALPHA"].action, plan["ALPHA"].rows_before, plan["ALPHA"].rows_after) == ("replace", 2, 3)
    assert (plan["OLD"].action, plan["OLD"].rows_after) == ("keep", 1)
    assert (plan["BAD"].action, plan["BAD"].rows_before, plan["BAD"].rows_after) == ("keep", 0, 0)


def test_inferred_types_per_file_and_column(spark, tmp_path):
    files, lines = landing_tables(spark, {
        f"{D1}/P_minute.csv": "date,open,high,low,close,volume,note,types,\n"
                              "2024-01-02 09:15:00,1,2.5,0.5,1.5,10,a,,7\n"
                              "2024-01-02T09:16:00,2,3,1,2,11,,,,surplus\n",
        f"{D1}/Q_minute.csv": "date,open,high,low,close,Volume,open\n02/01/2024,x,1,1,1,1.5,3\n",
        f"{D1}/R_minute.csv": "date,extra\n",
        f"{D1}/S_minute.csv": "",
    })
    found = ingest.csv_infer_scan(files, lines, D1, f"{tmp_path}/types")
    assert dict(found.dtypes) == {
        "file_path": "string", "line_no": "int", "types": "map<string,string>", "_c8": "bigint", "close": "double", "date": "variant",
        "extra": "string", "high": "double", "low": "double", "note": "string", "open": "variant", "source_types": "string", "volume": "double",
    }
    rows = {(r.file_path.split("/")[-1], r.line_no): r for r in found.collect()}
    assert len(rows) == 3
    p, q = rows["P_minute.csv", 3], rows["Q_minute.csv", 2]
    assert p.types == {"date": "timestamp_ntz", "open": "bigint", "high": "double", "low": "double", "close": "double", "volume": "bigint", "note": "string", "_c8": "bigint"}
    assert q.types == {"date": "string", "open": "string", "high": "bigint", "low": "bigint", "close": "bigint", "volume": "double"}
    assert (p.date.toPython(), p.open.toPython(), p.high, p.volume, p.note, p._c8) == (dt.datetime(2024, 1, 2, 9, 16), 2, 3.0, 11.0, None, None)
    assert (q.date.toPython(), q.open.toPython(), q.volume, q.note) == ("02/01/2024", "x", 1.5, None)


def test_delivery_table_keeps_every_column_and_strict_union_needs_equal_ones(spark):
    plain = "date,open,high,low,close,volume\n2024-01-09 09:15:00,1,2,0.5,1.5,10\n"
    more = 'OI,"Date",open,high,low,close,volume\r\n"7",2024-01-09 09:15:00,"1",2,0.5,1.5,10\r\n'
    files, lines = landing_tables(spark, {f"{D1}/A_minute.csv": plain, f"{D1}/B_minute.csv": more})
    table = ingest.delivery_table(files, lines, D1)
    assert table.columns == ["date", "open", "high", "low", "close", "volume", "symbol", "oi"]
    assert sorted((r.symbol, r.open, r.volume, r.oi) for r in table.collect()) == [("A", 1.0, 10, None), ("B", 1.0, 10, "7")]
    with pytest.raises(HeaderMismatch):
        ingest.union_by_name(files, lines, D1)
    files, lines = landing_tables(spark, {f"{D1}/A_minute.csv": plain, f"{D1}/B_minute.csv": plain})
    assert ingest.union_by_name(files, lines, D1).count() == 2


def test_inferred_types_ignore_quotes(spark, tmp_path):
    text = '"date","open"\n"2024-01-09 09:15:00","1.5"\n'
    files, lines = landing_tables(spark, {f"{D1}/A_minute.csv": text})
    (row,) = ingest.csv_infer_scan(files, lines, D1, f"{tmp_path}/types").collect()
    assert row.types == {"date": "timestamp_ntz", "open": "double"} and row.open == 1.5


def test_delivery_changes_leave_the_stored_bars_where_they_are(spark, small_bars):
    files, lines = landing_tables(spark, {"20240106-aa/ALPHA_minute.csv": GOOD})
    found = ingest.delivery_changes(small_bars, files, lines)
    assert {(r.date, r.change) for r in found.collect()} == {
        (ts("2024-01-03 00:00:00"), "removed"), (ts("2024-01-02 15:29:00"), "removed"), (ts("2024-01-04 09:15:00"), "removed")
    }
    assert "SortMergeJoin [symbol" not in found._jdf.queryExecution().executedPlan().toString()
