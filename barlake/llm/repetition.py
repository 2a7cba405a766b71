"""Quality rules on repetition: how much of a text lies in repeated word n-grams and lines.

Each task hashes the words of whole texts with numpy and rolls these hashes
into n-grams of 2 to 10 words. An n-gram can only repeat where the n-gram one
word shorter repeats, so each longer length looks only at places that are
left. The measures are shares of the characters in words:

* for 2 to 4 words, the most frequent n-gram that occurs three times or more;
* for 5 to 10 words, everything inside n-grams that occurred earlier in the text;
* lines that equal an earlier line.

Defined results: a null text, an empty one or one of white space only has no
words and fails the base rules. Repeated rows are judged one by one. Columns
other than the id and the text are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.words import byte_kinds, mix, ngram_hashes, slices, words_of

#: Highest share of characters that the most frequent n-gram may hold, by its words.
TOP_LIMITS = {2: 0.20, 3: 0.18, 4: 0.16}
#: Highest share of characters inside n-grams that occurred earlier, by their words.
REPEATED_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Highest share of characters in lines that equal an earlier one.
LINE_LIMIT = 0.20
SYMBOLS = "#*$%&|<>"
WHITE = " \t\n\x0b\x0c\r"

COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words"]
SHARES = [f"top_{n}" for n in TOP_LIMITS] + [f"repeated_{n}" for n in REPEATED_LIMITS]


def _covered(starts: np.ndarray, n: int, size: int) -> np.ndarray:
    """Which words lie in a run of n words that begins at one of `starts`."""
    edges = np.zeros(size + 1, np.int32)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + n, -1)
    return np.cumsum(edges[:-1]) > 0


def _measures(texts: pa.Array) -> dict[str, np.ndarray]:
    words = words_of(texts)
    rows, size = words.rows, len(words.hashes)
    chars = np.concatenate([[0], np.cumsum(words.chars)])
    total = chars[rows[1:]] - chars[rows[:-1]]
    owner = np.repeat(np.arange(len(texts)), np.diff(rows))
    salt = mix(np.arange(len(texts), dtype=np.uint64) + np.uint64(1))[owner]
    out = {"n_words": np.diff(rows), "word_chars": total}

    def per_row(flags: np.ndarray) -> np.ndarray:
        return np.bincount(owner[flags], words.chars[flags], len(texts))

    left = np.arange(size)
    for n in range(2, 11):
        left = left[left + n <= rows[owner[left] + 1]] if size else left
        keys = ngram_hashes(words.hashes, n)[left] ^ salt[left]
        order = np.argsort(keys)
        keys, places = keys[order], left[order]
        groups = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])) if len(keys) else np.zeros(0, int)
        counts = np.diff(np.append(groups, len(keys)))
        again = np.repeat(counts > 1, counts)
        left = np.sort(places[again])
        if n in TOP_LIMITS:
            most = np.zeros(len(texts))
            firsts = places[groups[counts > 2]]
            np.maximum.at(most, owner[firsts], counts[counts > 2] * (chars[firsts + n] - chars[firsts]))
            out[f"top_{n}"] = most
        if n == 3:
            out["n_repeat_words"] = np.bincount(owner[_covered(left, n, size)], minlength=len(texts))
        if n in REPEATED_LIMITS:
            first = np.minimum.reduceat(places, groups) if len(groups) else places
            later = np.setdiff1d(left, first, assume_unique=True)
            out[f"repeated_{n}"] = per_row(_covered(later, n, size))
    for name in SHARES:
        out[name] = np.minimum(1.0, out[name] / np.maximum(total, 1))
    return out


def _lines(text: str) -> tuple[int, int]:
    """Lines with a word that equal an earlier one, and the characters in their words."""
    seen, repeated, chars = set(), 0, 0
    for line in text.split("\n"):
        if line.strip(WHITE):
            if line in seen:
                repeated += 1
                chars += len(line) - sum(map(line.count, WHITE))
            else:
                seen.add(line)
    return repeated, chars


def _measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    is_symbol = np.isin(np.arange(256), [ord(c) for c in SYMBOLS]).astype(int)
    for batch in slices(batches):
        texts = batch.column("text")
        found = _measures(texts)
        found["n_symbols"] = byte_kinds(texts, is_symbol)[:, 1]
        lines = np.array([_lines(t.as_py() or "") for t in texts], np.int64).reshape(-1, 2)
        found["n_dup_lines"], found["dup_line_chars"] = lines.T
        columns = [batch.column("doc_id")]
        columns += [pa.array(found[c].astype(np.int64)) for c in COUNTS]
        columns += [pa.array(found[c].astype(np.float64)) for c in SHARES]
        yield pa.record_batch(columns, ["doc_id", *COUNTS, *SHARES])


def measure_repetition(docs: DataFrame) -> DataFrame:
    """One row per row of `docs` (doc_id, text): counts of words and lines, and shares of repeated characters."""
    schema = "doc_id long, " + ", ".join([f"{c} long" for c in COUNTS] + [f"{c} double" for c in SHARES])
    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(_measure, schema)


def passes_limits() -> Column:
    """Whether the measures of a row stay within every limit of repetition."""
    within = F.col("dup_line_chars") <= LINE_LIMIT * F.col("word_chars")
    for n, limit in TOP_LIMITS.items():
        within &= F.col(f"top_{n}") <= limit
    for n, limit in REPEATED_LIMITS.items():
        within &= F.col(f"repeated_{n}") <= limit
    return within


def repetition_coverage(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Judge every document by length, by repeated three-word windows and by the limits of repetition."""
    found = measure_repetition(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    failed = (F.col("n_words") < 50) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    base = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    return found.select(*base, failed.alias("base_failed"), (~failed & passes_limits()).alias("kept"), *SHARES)
