"""Reading the bar store.

The store is a Parquet table of bars, normally written with one folder per
symbol (`symbol=<text>/part-*.parquet`). It is always read with the fixed bar
schema, so partition values such as '007' stay text and files written with
other numeric types are cast on read.

A store that was rebuilt keeps its symbol folders in one of two sub-folders, and the
small file `_current` names the one in use. A rebuild fills the other one and then
replaces that file in one step, so readers see the old store or the new one, never none.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from barlake.functions.symbols import normalise_symbol_text
from barlake.schema import BAR_COLUMNS, BAR_SCHEMA, DAY, STORE_SCHEMA, StoreUnavailable


#: The file that names the folder in use, and the two folders that take turns.
POINTER, FOLDERS = "_current", ("a", "b")


def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of `path` and the path as its own type."""
    jpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return jpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jpath


def current_folder(spark: SparkSession, path: str) -> str:
    """The folder that holds the symbol folders of the store at `path`."""
    fs, pointer = file_system(spark, f"{path}/{POINTER}")
    if not fs.exists(pointer):
        return path
    stream = fs.open(pointer)
    try:
        return f"{path}/{bytes(stream.readAllBytes()).decode().strip()}"
    finally:
        stream.close()


def free_folder(spark: SparkSession, path: str) -> str:
    """The name of the sub-folder of `path` that no reader is directed to."""
    return FOLDERS[current_folder(spark, path).endswith(f"/{FOLDERS[0]}")]


def point_to(spark: SparkSession, path: str, folder: str, run: str) -> None:
    """Direct readers of the store at `path` to its sub-folder `folder`, in one step."""
    jvm = spark.sparkContext._jvm
    fs, written = file_system(spark, f"{path}/{POINTER}-{run}")
    stream = fs.create(written)
    stream.write(bytearray(folder.encode()))
    stream.close()
    options = spark.sparkContext._gateway.new_array(jvm.org.apache.hadoop.fs.Options.Rename, 1)
    options[0] = jvm.org.apache.hadoop.fs.Options.Rename.OVERWRITE
    context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    context.rename(fs.makeQualified(written), fs.makeQualified(jvm.org.apache.hadoop.fs.Path(f"{path}/{POINTER}")), options)


def _first_data_file(spark: SparkSession, path: str) -> str | None:
    """The first data file under `path` (or `path` itself if it is a file), or None."""
    fs, jpath = file_system(spark, path)
    if not fs.exists(jpath):
        return None
    if fs.isFile(jpath):
        return path
    it = fs.listFiles(jpath, True)
    while it.hasNext():
        found = it.next().getPath()
        if not found.getName().startswith(("_", ".")):
            return found.toString()
    return None


def _has_data_file(spark: SparkSession, path: str) -> bool:
    return _first_data_file(spark, path) is not None


def read_store(spark: SparkSession, path: str) -> DataFrame:
    """Every bar of the store at `path`; raises StoreUnavailable when it is missing or empty.

    Only file metadata is listed for the check, and the listing stops at the
    first data file, whose footer tells whether the store keeps `day`. A store
    written by this library also yields its `day`
    column, which date filters use to skip row groups; `bar_rows` drops it.
    """
    path = current_folder(spark, path)
    first = _first_data_file(spark, path)
    if first is None:
        raise StoreUnavailable(f"bar store not available at {path}")
    try:
        has_day = DAY in spark.read.parquet(first).columns
        df = spark.read.schema(STORE_SCHEMA if has_day else BAR_SCHEMA).parquet(path)
    except AnalysisException as exc:
        raise StoreUnavailable(f"bar store not available at {path}") from exc
    return df.select(*BAR_COLUMNS, *([DAY] if has_day else []))


def bar_rows(bars: DataFrame) -> DataFrame:
    """The bar columns only (date, open, high, low, close, volume, symbol)."""
    return bars.select(*BAR_COLUMNS)


def symbol_rows(bars: DataFrame, symbol: str) -> DataFrame:
    """Bars of the symbol a caller typed, matched after normalising the argument.

    The comparison is against a literal, so on a store with one folder per
    symbol Catalyst turns it into a partition filter and only that folder is
    read; on any other layout it is a pushed-down row filter.
    """
    return bars.where(F.col("symbol") == F.lit(normalise_symbol_text(symbol)))


def partition_scan(spark: SparkSession, path: str, symbol: str) -> DataFrame:
    """Read one symbol's bars only, given the symbol as a caller typed it."""
    return bar_rows(symbol_rows(read_store(spark, path), symbol))
