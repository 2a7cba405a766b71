import datetime as dt
from pathlib import Path

import duckdb
import pytest

from barlake.operators import stats
from barlake.schema import BAR_SCHEMA, StoreUnavailable
from barlake.sources.store import  read_store

SYMBOLS = ["007", "A&B", "A+B", "OVXJYY ", "low", "IDX 50"]


@pytest.fixture
def odd_bars(spark):
    rows = []
    for i, s in enumerate(SYMBOLS):
        rows.append((dt.datetime(2024, 1, 2, 9, 15 + i), 1.0 + i, 2.0, 0.5, None, 2**40, s))
        rows.append((dt.datetime(2024, 1, 2, 9, 15 + i), 1.0 + i, 2.0, 0.5, None, 2**40, s))
        rows.append((None, None, None, None, None, None, s))
    return spark.createDataFrame(rows, BAR_SCHEMA)


def test_missing_or_empty_store_is_unavailable(spark, tmp_path):
    with pytest.raises(StoreUnavailable):
        read_store(spark, str(tmp_path / "nothing"))
    (tmp_path / "empty").mkdir()
    (tmp_path / "empty" / "_SUCCESS").write_text("")
    with pytest.raises(StoreUnavailable):
        read_store(spark, str(tmp_path / "empty"))


def test_day_catalog_equals_its_sql(spark, data_dir):
    path = f"{data_dir}/sf0.01/minute_bars.parquet"
    found = stats.day_catalog(read_store(spark, path))
    expected = duckdb.sql(stats.DAY_CATALOG_SQL.replace("FROM minute_bars", f"FROM '{path}'"))
    assert sorted(map(tuple, found.select(*expected.columns).collect()), key=str) == sorted(expected.fetchall(), key=str)
    assert sorted(stats.catalog_of_days(found).collect()) == sorted(stats.symbol_catalog(read_store(spark, path)).collect())
