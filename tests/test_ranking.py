"""The rank index and the interval machinery against brute force on small random bars."""

import datetime as dt
import random

import pandas as pd
import pytest
from pyspark.sql import functions as F

from barlake.operators import paging, ranking
from barlake.schema import BAR_SCHEMA, BAR_VALUES

ORDER = ["date", "open", "high", "low", "close", "volume"]


def random_bars(seed=7, n=1500):
    """Bars of a hot symbol and a few small ones, with exact copies, restated minutes and nulls."""
    rnd = random.Random(seed)
    base = dt.datetime(2024, 1, 1, 0, 0)
    rows = []
    for i in range(n):
        symbol = "HOT" if rnd.random() < 0.6 else rnd.choice(["a", "B", "C C", "d+e"])
        minute = rnd.choice([0, 1, 2, 555, 1440, 1441, 2880, 4320, 4321, 7200])
        date = None if rnd.random() < 0.03 else base + dt.timedelta(minutes=minute + 1440 * rnd.randint(0, 8))
        price = rnd.choice([1.0, 2.0, 2.5, None])
        row = (date, price, rnd.choice([3.0, 4.0, None]), rnd.choice([0.5, 1.0]), rnd.choice([1.5, None]),
               rnd.choice([10, 20, None]), symbol)
        rows.append(row)
        if rnd.random() < 0.2:
            rows.append(row)  # an exact repeat
    return rows


def brute_ranked(rows):
    df = pd.DataFrame(rows, columns=[f.name for f in BAR_SCHEMA.fields])
    df = df.sort_values(ORDER, na_position="last", kind="mergesort")
    df["rank"] = df.groupby("symbol").cumcount() + 1
    return df


def as_key(values):
    return tuple(None if pd.isna(v) else v for v in values)


@pytest.fixture(autouse=True)
def default_group_limit(spark):
    yield
    spark.conf.unset(paging.GROUP_LIMIT_SETTING)


@pytest.fixture(scope="module")
def bars(spark):
    rows = random_bars()
    return spark.createDataFrame(rows, BAR_SCHEMA), rows


@pytest.mark.parametrize("group_limit", [1000, 0], ids=["group-limit", "rank-index"])
def test_pages_of_all_symbols_match_brute_force(bars, group_limit):
    bars[0].sparkSession.conf.set(paging.GROUP_LIMIT_SETTING, group_limit)
    df, rows = bars
    want = brute_ranked(rows)
    want = want[(want["rank"] > 5) & (want["rank"] <= 5 + 300)]
    got = paging.page_all_symbols(df, limit=300, offset=5).collect()
    assert sorted(as_key([r.symbol, r.rank, *[r[c] for c in BAR_VALUES]]) for r in got) == sorted(
        as_key([s, k, *v]) for s, k, *v in want[["symbol", "rank", *ORDER]].itertuples(index=False)
    )


def test_rank_index_spans_every_copy_once(bars):
    df, rows = bars
    index = ranking.build_rank_index(df)
    got = index.rows.groupBy("symbol").agg(
        F.sum("copies").alias("n"), F.min("rank_lo").alias("lo"), F.max("rank_hi").alias("hi")
    ).collect()
    counts = pd.DataFrame(rows, columns=[f.name for f in BAR_SCHEMA.fields]).groupby("symbol").size()
    for r in got:
        assert (r.n, r.lo, r.hi) == (counts[r.symbol], 1, counts[r.symbol])


def test_many_null_time_rows_are_ranked_across_partitions(spark):
    spark.conf.set(paging.GROUP_LIMIT_SETTING, 0)
    rnd = random.Random(11)
    rows = [(None, float(rnd.randint(0, 300)), rnd.choice([1.0, None]), 0.5, float(i % 7), i % 13, "HOT")
            for i in range(3000)]
    rows += rows[:500]  # exact repeats among the null-time rows
    rows += [(dt.datetime(2024, 1, 2, 9, i % 60), 1.0, 2.0, 0.5, 1.5, i, "HOT") for i in range(200)]
    df = spark.createDataFrame(rows, BAR_SCHEMA)
    want = brute_ranked(rows)
    want = want[(want["rank"] > 150) & (want["rank"] <= 150 + 2000)]
    got = paging.page_all_symbols(df, limit=2000, offset=150).collect()
    assert sorted(as_key([r.symbol, r.rank, *[r[c] for c in BAR_VALUES]]) for r in got) == sorted(
        as_key([s, k, *v]) for s, k, *v in want[["symbol", "rank", *ORDER]].itertuples(index=False)
    )


def test_nested_pages_hold_the_rows_of_blocked_pages(spark, bars, monkeypatch):
    monkeypatch.setattr(ranking, "BLOCK", 4)
    monkeypatch.setattr(ranking, "WINDOW_ROWS", 40)
    index = ranking.build_rank_index(bars[0])
    totals, draw = {r.symbol: r.total for r in index.symbols.collect()}, random.Random(5)
    asked = []
    for key in range(60):
        symbol = draw.choice(sorted(totals))
        low = draw.randint(1, totals[symbol])
        asked.append((key, symbol, low, min(totals[symbol], low + draw.choice([-1, 0, 3, 4, 7, 8, 30, 10**6])), 1))
    pages = spark.createDataFrame(asked, "id long, symbol string, page_lo long, page_hi long, step long")
    expected = {}
    for r in ranking.blocked_pages(index, pages, "id").orderBy("id", "rank").collect():
        expected.setdefault(r["id"], []).append(tuple(r[c] for c in BAR_VALUES))
    found = ranking.nested_pages(index, pages, "id").collect()
    assert len(found) == len(expected)
    assert {r["id"]: [*map(str, map(tuple, r.data))] for r in found} == {k: [*map(str, v)] for k, v in expected.items()}


def test_a_block_is_not_copied_for_every_few_pages(spark):
    wanted = spark.range(500).selectExpr("'A' AS symbol", "0L AS block")
    assert [r.shares for r in ranking.block_copies(wanted).collect()] == [1]
