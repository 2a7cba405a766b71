import os

import pytest
from pyspark.sql import SparkSession

from barlake.schema import BAR_SCHEMA
from landing_fixture import ts


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    checkpoint = tmp_path_factory.mktemp("checkpoint")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.checkpoint.dir", str(checkpoint))
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


# Small bar files with a midnight bar, a volume above 32 bits, whole-number
# prices, zero volume and a symbol with '&' and another with a space.
ALPHA = [
    ("2024-01-03 09:15:00", 103.0, 106.5, 102.5, 106.0, 400),
    ("2024-01-02 09:15:00", 100.0, 101.5, 99.5, 101.0, 100),
    ("2024-01-02 09:16:00", 101.0, 102.0, 98.25, 99.0, 200),
    ("2024-01-03 00:00:00", 102.0, 103.0, 101.5, 103.0, 50),
    ("2024-01-02 15:29:00", 99.0, 102.5, 99.0, 102.0, 300),
    ("2024-01-04 09:15:00", 106.0, 107.0, 104.0, 105.0, 3000000000),
]
IDX = [
    ("2024-01-01 09:15:00", 21700.0, 21720.0, 21690.0, 21710.0, 0),
    ("2024-01-02 09:15:00", 21710.0, 21750.0, 21705.0, 21740.0, 0),
]
AB = [("2024-01-05 15:29:00", 50.0, 52.0, 49.0, 51.0, 70)]


@pytest.fixture(scope="session")
def small_bars(spark):
    rows = []
    for symbol, bars in [("ALPHA", ALPHA), ("IDX 50", IDX), ("A&B", AB)]:
        rows += [(ts(d), o, h, lo, c, v, symbol) for d, o, h, lo, c, v in bars]
    return spark.createDataFrame(rows, BAR_SCHEMA)
