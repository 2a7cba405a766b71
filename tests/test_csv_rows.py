"""Rows parsed in columns against the same lines typed cell by cell in Spark (all content made up for the tests)."""

import random

import pytest
from barlake.schema import BAR_VALUES
from barlake.sources import csv_rows, landing
from landing_fixture import GOOD, landing_tables

HEADER = "date,open,high,low,close,volume\n"
TIMES = ["2024-01-02 09:15:00", "2024-01-02T09:16:00", "2024-01-02 09:17:00+05:30", "02/01/2024", "2024-02-30 09:15:00", "2024-01-02 24:00:00", "2024-01-02", ""]
PRICES = ["1.5", "7", ".5", "5.", "+3", "-2.25", "1e5", "NaN", "x", "", " 1", "1d", "1.2.3", '"4.5"', "Infinity", "00012"]
VOLUMES = ["12", "3.0", "3.7", "-3.7", "0.99999999999", "9223372036854775807", "9223372036854775808", "1" * 40, "", "n/a", "1_0"]


def put(root, files):
    for path, text in files.items():
        (root / path).parent.mkdir(parents=True, exist_ok=True)
        (root / path).write_bytes(text.encode())


@pytest.fixture(scope="module")
def files():
    rng = random.Random(6)
    odd = {f"d/S{k}_minute.csv": "".join([HEADER, *(",".join([t, *[rng.choice(PRICES[:3])] * 4, "1"]) + "\n" for t in TIMES[: k + 1])]) for k in range(8)}
    odd["d/MIX_minute.csv"] = HEADER + "".join(
        ",".join([rng.choice(TIMES[:3]), *rng.choices(PRICES, k=4), rng.choice(VOLUMES)][: rng.choice([6, 6, 6, 5])]) + "\n" for _ in range(3000)
    )
    lines = [f"2024-01-0{1 + i // 900} {9 + i // 60 % 6:02}:{i % 60:02}:00,{i}.25,{i}.5,{i},{i}.0,{i * 7}.0\n" for i in range(5000)]
    return odd | {
        "d/PLAIN 100_minute.csv": HEADER + "".join(lines),
        "d/A&B+[1]%20_minute.csv": "Volume,oi,CLOSE,low,high,open,Date\r\n5,1,4,3,2,1,2024-01-02 09:15:00\r\n",
        "d/NO CLOSE_minute.csv": "date,open,high,low,volume\n2024-01-02 09:15:00,1,2,3,4\n",
        "d/TWICE_minute.csv": GOOD + HEADER + "\n" + GOOD.split("\n")[1] + ",9\n",
        "d/HEADER_minute.csv": HEADER,
        "d/ZERO_minute.csv": "",
        "e/ALPHA_minute.csv": GOOD,
    }


def rows(found, by):
    return sorted((tuple(r[c] for c in [by, *BAR_VALUES, "bad"]) for r in found), key=repr)


@pytest.mark.parametrize("split", ["4096", "128m"])
def test_rows_equal_those_typed_cell_by_cell(spark, tmp_path, files, split):
    put(tmp_path, files)
    spark.conf.set("spark.sql.files.maxPartitionBytes", split)
    try:
        headers = csv_rows.delivered_headers(spark, str(tmp_path))
        names = {f["file_id"]: f["path"] for f in headers}
        got = [r.asDict() | {"path": names[r.file_id]} for r in csv_rows.bar_file_rows(spark, headers).collect()]
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    expected = landing.typed_bars(*landing_tables(spark, files)).collect()
    assert rows(got, "path") == rows(expected, "path")
    assert {f["path"] for f in headers} == set(files)
    table = {r.path: r.missing_columns for r in csv_rows.header_table(spark, headers).collect()}
    assert table["d/NO CLOSE_minute.csv"] == 1 and table["d/ZERO_minute.csv"] == 6 and table["d/A&B+[1]%20_minute.csv"] == 0
    assert {f["path"] for f in csv_rows.delivered_headers(spark, str(tmp_path), "e")} == {"e/ALPHA_minute.csv"}
