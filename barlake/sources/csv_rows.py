"""Typed bar rows straight from delivered CSV files, at the speed of a columnar CSV reader.

Spark reads the files as lines, splits large ones across tasks and hands the lines over in
Arrow batches. Their bytes are a CSV text again, which Arrow parses column by column.
Its number and time parsers take more forms than a bar file may hold, so a batch is first
checked as a whole: without digits, dots, commas and line ends, plain lines leave exactly two
dashes, a space and two colons each. Lines that do not fit go through `exact_cells`,
which applies the same patterns as `barlake.functions.cells` to every cell.

The files of one header are one Spark read. Only the headers, a line for each file, are
read by the driver, several at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from concurrent.futures import ThreadPoolExecutor
from decimal import ROUND_HALF_UP, Context, Decimal
from urllib.parse import unquote

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyarrow import csv
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.functions.cells import DECIMAL_PATTERN
from barlake.schema import BAR_VALUES
from barlake.sources.csv_files import _fs_and_base, landing_files_from_folder
from barlake.sources.landing import bar_files

ROWS = "file_id bigint, date timestamp_ntz, open double, high double, low double, close double, volume bigint, bad boolean"
HEADERS = "file_id bigint, delivery string, path string, symbol string, missing_columns int"
KINDS = {"date": pa.timestamp("us")} | dict.fromkeys(["open", "high", "low", "close"], pa.float64()) | {"volume": pa.int64()}

CLOCK = "%Y-%m-%d %H:%M:%S"
DAY_AND_TIME = r"\d{4}-\d{2}-\d{2}[ T]([01]\d|2[0-3]):[0-5]\d:[0-5]\d"
PLAIN_LINE = rf"^({DAY_AND_TIME}|[0-9.]*)(,({DAY_AND_TIME}|[0-9.]*))*\n$"
NOT_PLAIN = b"0123456789.,\n"
OTHER = np.array([b not in NOT_PLAIN for b in range(256)], np.uint8)
TENTH_DIGIT, MOST, WIDE = Decimal("1E-10"), Decimal(10) ** 28, Context(prec=50)


def header_names(line: str | None) -> list[str]:
    """Lower-cased column names of a header line."""
    if line is None:
        return []
    cells = line.removesuffix("\r").split(",")
    return [(c[1:-1] if len(c) > 1 and c[0] == c[-1] == '"' else c).lower() for c in cells]


def exact_cells(lines: pa.Array, names: list[str]) -> list[pa.Array]:
    """The six bar values and `bad` of lines in any form, cell by cell."""
    cells = pc.split_pattern(pc.replace_substring_regex(lines, "\r?\n$", ""), ",")
    counts = pc.list_value_length(cells).to_numpy(zero_copy_only=False)
    begins, flat = cells.offsets.to_numpy()[:-1] - cells.offsets[0].as_py(), cells.flatten()
    bad, out = pa.array(counts != len(names)), []
    for name, kind in KINDS.items():
        place = names.index(name) if name in names else len(lines) + len(flat)
        there = counts > place
        cell = flat.take(pa.array(np.where(there, begins + place, 0), mask=~there)) if len(flat) else pa.nulls(len(lines), pa.string())
        cell = pc.replace_substring_regex(cell, '^"(.*)"$', r"\1")
        if name == "date":
            clock = pc.if_else(pc.match_substring_regex(cell, rf"^{DAY_AND_TIME}([+-]\d{{2}}:\d{{2}})?$"), pc.utf8_slice_codeunits(cell, 0, 19), None)
            clock = pc.replace_substring(clock, "T", " ")
            value = pc.strptime(clock, CLOCK, "s", error_is_null=True)
            # A day that a month does not have comes out as one of the next month.
            value = pc.if_else(pc.equal(pc.strftime(value, CLOCK), clock), value, None).cast(kind)
        else:
            number = pc.if_else(pc.match_substring_regex(cell, DECIMAL_PATTERN), cell, None)
            value = number.cast(kind) if name != "volume" else pa.array([_whole(x) for x in number.to_pylist()], kind)
        failed = pc.and_(pc.not_equal(cell, ""), pc.is_null(value))
        bad = pc.or_(bad, pc.fill_null(failed, False))
        out.append(value)
    return [*out, bad]


def _whole(number: str | None) -> int | None:
    """A decimal number truncated to a 64-bit integer, from its first ten decimals; None if it does not fit."""
    if number is None:
        return None
    exact = Decimal(number)
    whole = int(exact.quantize(TENTH_DIGIT, ROUND_HALF_UP, WIDE)) if abs(exact) < MOST else 1 << 63
    return whole if -(1 << 63) <= whole < 1 << 63 else None


def _plain_cells(data: pa.Buffer, n: int, names: list[str], whole: bool) -> list[pa.Array]:
    """The same for lines known to be plain, parsed together; raises ArrowInvalid if any cell is not what its column takes."""
    wanted = {str(names.index(name)): pa.timestamp("s") if name == "date" else kind for name, kind in KINDS.items() if name in names}
    if not whole and "volume" in names:
        wanted[str(names.index("volume"))] = pa.decimal128(38, 10)
    table = csv.read_csv(
        pa.BufferReader(data),
        csv.ReadOptions(column_names=[*map(str, range(len(names)))], use_threads=False, block_size=max(1 << 20, data.size + 1)),
        csv.ParseOptions(quote_char=False, ignore_empty_lines=False),
        csv.ConvertOptions(column_types=wanted, include_columns=[*wanted], null_values=[""]),
    )
    out = []
    for name, kind in KINDS.items():
        column = table[str(names.index(name))].combine_chunks() if name in names else pa.nulls(n, kind)
        out.append(column.cast(kind, safe=not pa.types.is_decimal(column.type)))
    return [*out, pa.array(np.zeros(n, bool))]


def _bytes(lines: pa.Array) -> tuple[pa.Buffer, np.ndarray]:
    """The bytes of all lines, and where each begins and the last ends in the buffer that they are part of."""
    ends = np.frombuffer(lines.buffers()[1], np.int32)[lines.offset : lines.offset + len(lines) + 1]
    return lines.buffers()[2].slice(int(ends[0]), int(ends[-1] - ends[0])), ends


def _plain(lines: pa.Array, names: list[str]) -> list[pa.Array] | None:
    data, _ = _bytes(lines)
    for whole in (True, False):
        try:
            return _plain_cells(data, len(lines), names, whole)
        except pa.ArrowInvalid:
            continue
    return None


def parsed(lines: pa.Array, names: list[str]) -> Iterator[list[pa.Array]]:
    """The bar values and `bad` of lines that each end with a line feed; the order of rows may change."""
    if not len(lines):
        return
    left = bytes(_bytes(lines)[0]).translate(None, NOT_PLAIN)
    if left in (b"-- ::" * len(lines), b"--T::" * len(lines)) and (found := _plain(lines, names)):
        yield found
        return
    if b"\r" in left:
        lines = pc.replace_substring(lines, "\r\n", "\n")
    # Lines with five other characters are probably plain, which is then checked for all of them at once.
    data, ends = _bytes(lines)
    others = np.add.reduceat(OTHER[np.frombuffer(data, np.uint8)], ends[:-1] - ends[0], dtype=np.int32)
    plain = pa.array(others == 5)
    easy, rest = lines.filter(plain), lines.filter(pc.invert(plain))
    if len(easy) and bytes(_bytes(easy)[0]).translate(None, NOT_PLAIN) not in (b"-- ::" * len(easy), b"--T::" * len(easy)):
        plain = pc.match_substring_regex(lines, PLAIN_LINE)
        easy, rest = lines.filter(plain), lines.filter(pc.invert(plain))
    if len(easy):
        yield _plain(easy, names) or exact_cells(easy, names)
    if len(rest):
        yield exact_cells(rest, names)


def delivered_headers(spark: SparkSession, root: str, delivery: str | None = None, threads: int = 16) -> list[dict]:
    """The bar files below `root` with their symbol, address, column names and size."""
    fs, base = _fs_and_base(spark, root)
    jvm = spark.sparkContext._jvm
    files = bar_files(landing_files_from_folder(spark, root), delivery).collect()

    def read(row) -> dict:
        path = jvm.org.apache.hadoop.fs.Path(base, row.path)
        line = None
        if row.size_bytes:
            reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(fs.open(path), "UTF-8"))
            line = reader.readLine()
            reader.close()
        return row.asDict() | {"address": path.toUri().toString(), "names": header_names(line)}

    with ThreadPoolExecutor(threads) as pool:
        return [*pool.map(read, files)]


def header_table(spark: SparkSession, files: list[dict]) -> DataFrame:
    """One row for each file, with the number of bar columns that its header lacks."""
    rows = [(f["file_id"], f["delivery"], f["path"], f["symbol"], len(set(BAR_VALUES) - set(f["names"]))) for f in files]
    return spark.createDataFrame(rows, HEADERS)


def bar_file_rows(spark: SparkSession, files: list[dict]) -> DataFrame:
    """Typed rows of every data line of `files` (from `delivered_headers`): file_id, the bar values and `bad`."""
    found = spark.createDataFrame([], ROWS)
    groups: dict[tuple[str, ...], list[dict]] = {}
    for file in files:
        if file["size_bytes"]:
            groups.setdefault(tuple(file["names"]), []).append(file)
    for names, members in groups.items():
        hashed = spark.createDataFrame([(f["address"], f["file_id"]) for f in members], "address string, file_id bigint")
        ids = {r[0]: r[1] for r in hashed.select(F.xxhash64("address"), "file_id").collect()}
        # Names may hold characters that Spark reads as patterns.
        paths = [_escaped(f["address"]) for f in members]
        lines = spark.read.option("lineSep", "\n").text(paths).select(
            F.concat("value", F.lit("\n")).alias("line"),
            F.xxhash64("_metadata.file_path").alias("file"),
            (F.col("_metadata.file_block_start") == 0).alias("first"),
        )
        found = found.union(lines.mapInArrow(_parser([*names], ids), ROWS))
    return found


def _escaped(address: str) -> str:
    """A file's address as a pattern that matches it alone."""
    plain = unquote(address)
    return "".join("\\" + c if c in "*?[]{}\\" else c for c in plain)


def _parser(names: list[str], ids: dict[int, int]):
    columns = [f.split()[0] for f in ROWS.split(", ")]

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        before = None
        for batch in batches:
            file, first = (batch.column(k).to_numpy(zero_copy_only=False) for k in (1, 2))
            begins = np.flatnonzero(np.append(True, (file[1:] != file[:-1]) | (first[1:] != first[:-1]))[: len(file)])
            for low, high in zip(begins, np.append(begins, len(file))[1:], strict=False):
                here = (int(file[low]), bool(first[low]))
                # The first line of a file is its header; the rest of its first split may come in later batches.
                skip = here[1] and here != before
                before = here
                for found in parsed(batch.column(0).slice(low + skip, high - low - skip), names):
                    yield pa.record_batch([pa.array(np.full(len(found[0]), ids[here[0]])), *found], columns)

    return parse
