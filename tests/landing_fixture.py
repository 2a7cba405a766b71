"""Landing tables built from small in-memory files (all content made up for the tests)."""

import datetime as dt


def ts(text):
    return dt.datetime.fromisoformat(text)


GOOD = """date,open,high,low,close,volume
2024-01-03 09:15:00,103.0,106.5,102.5,106.0,400
2024-01-02 09:15:00,100.0,101.5,99.5,101.0,100
2024-01-02 09:16:00,101.0,102.0,98.25,99.0,200
"""


def landing_tables(spark, files):
    """`files` maps 'delivery/name' (or 'delivery/sub/name') to text, or to '' for a zero-byte file."""
    file_rows, line_rows = [], []
    for i, (path, text) in enumerate(sorted(files.items())):
        delivery = path.split("/")[0]
        name = path.split("/")[-1]
        data = text.encode("utf-8")
        file_rows.append((i + 1, delivery, path, name, len(data), dt.datetime(2024, 1, 6, 8, 0)))
        lines = text.split("\n")
        if lines and lines[-1] == "":
            lines = lines[:-1]
        line_rows += [(i + 1, n + 1, t) for n, t in enumerate(lines)]
    f = spark.createDataFrame(
        file_rows,
        "file_id long, delivery string, path string, name string, size_bytes long, modified_at timestamp_ntz",
    )
    lines_df = spark.createDataFrame(line_rows, "file_id long, line_no int, text string")
    return f, lines_df
