"""Quality classifier: a generalised additive model with pairwise interactions.

Twenty measures of a text (word lengths, shares of kinds of characters,
repetition, lines) are cut into bins. Boosting goes round the measures and adds
to each one's lookup table, in turn, a shallow tree over its bins; then it does
the same for the pairs of measures that still explain most. A text's score is a
sum of table entries, so every part of it can be read off.

The model is fitted on a bounded sample of labelled documents (`SAMPLE`,
`MAX_CHARS`), of which only the measures leave the tasks; every whole text is
then scored inside Spark tasks.

Defined results: null and empty texts are measured like any other, as texts of
no words. Repeated rows are scored alike. Columns other than the id and the text
are left out, whatever their names. If there is no labelled document, or none of
one class, every text gets the class's share as its score.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import held_out, labelled_sample
from barlake.llm.words import byte_kinds, mix, slices, utf8, words_of

SAMPLE, MAX_CHARS = 20_000, 1_000_000
THRESHOLD = 0.3
BINS, PAIRS = 32, 10
#: Bytes of text measured at once; the numbers for its words take many times that in memory.
SLICE = 1 << 20
ROUNDS, PAIR_ROUNDS, RATE, CALM = 60, 40, 0.15, 5.0

#: Kinds of bytes whose share of a text is measured.
KINDS = {
    "upper": b"ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": b"abcdefghijklmnopqrstuvwxyz",
    "digit": b"0123456789",
    "stop": b".,;:",
    "mark": b"!?",
    "symbol": b"#*$%&<>@^~=+_\\/",
    "bar": b"|",
    "bracket": b"()[]{}\"'`-",
    "line": b"\n",
    "beyond": bytes(range(128, 256)),
}
MEASURES = [
    "words", "word_chars", "long_words", "short_words", "distinct", "same_as_last", "same_as_last_but_one",
    "seen_pairs", "words_a_line", "longest_word", *KINDS,
]


class Additive(NamedTuple):
    edges: np.ndarray  # of the bins, one row for each measure
    tables: np.ndarray  # what a measure adds, by bin
    pairs: list[tuple[int, int]]
    grids: np.ndarray  # what a pair adds, by both bins
    base: float


def measures_of(texts: pa.Array) -> np.ndarray:
    """One row for each text, one column for each of `MEASURES`."""
    words, n = words_of(texts), len(texts)
    rows = np.repeat(np.arange(n), np.diff(words.rows))
    count = np.diff(words.rows)
    each = np.maximum(count, 1)

    def share(flags: np.ndarray) -> np.ndarray:
        return np.bincount(rows[len(rows) - len(flags) :][flags], minlength=n) / each

    def distinct(keys: np.ndarray, owner: np.ndarray) -> np.ndarray:
        keys = np.sort((mix(keys) & np.uint64(2**40 - 1)) | (owner.astype(np.uint64) << np.uint64(40)))
        new = np.append(True, keys[1:] != keys[:-1])[: len(keys)]
        return np.bincount((keys[new] >> np.uint64(40)).astype(int), minlength=n)

    h, inside = words.hashes, rows[1:] == rows[:-1]
    couples = (h[:-1] * np.uint64(3) + h[1:])[inside]
    out = [np.log1p(count), np.bincount(rows, words.chars, n) / each, share(words.chars > 12), share(words.chars < 3)]
    out += [distinct(h, rows) / each, share((h[1:] == h[:-1]) & inside), share((h[2:] == h[:-2]) & (rows[2:] == rows[:-2]))]
    out += [1 - distinct(couples, rows[1:][inside]) / np.maximum(count - 1, 1)]
    kind = np.zeros(256, np.int64)
    for k, members in enumerate(KINDS.values(), 1):
        kind[list(members)] = k
    kinds = byte_kinds(texts, kind)[:, 1:]
    longest = np.zeros(n)
    np.maximum.at(longest, rows, words.chars)
    out += [np.log1p(count / (kinds[:, list(KINDS).index("line")] + 1)), np.log1p(longest)]
    return np.column_stack([*out, kinds / np.maximum(np.diff(utf8(texts)[1]), 1)[:, None]])


def binned(values: np.ndarray, edges: np.ndarray) -> np.ndarray:
    return np.column_stack([np.searchsorted(e, v, "right") for e, v in zip(edges, values.T, strict=True)])


def _tree(slope: np.ndarray, bend: np.ndarray) -> np.ndarray:
    """Steps of a tree with up to four leaves over the bins of one measure, from sums of slopes and bends."""
    cuts = [0, len(slope)]
    for _ in range(2):
        added = []
        for low, high in zip(cuts, cuts[1:], strict=False):
            a, b = np.cumsum(slope[low:high])[:-1], np.cumsum(bend[low:high])[:-1]
            gain = a**2 / (b + CALM) + (slope[low:high].sum() - a) ** 2 / (bend[low:high].sum() - b + CALM)
            if len(gain):
                added.append(low + 1 + int(np.argmax(gain)))
        cuts = sorted({*cuts, *added})
    sizes = np.diff(cuts)
    return np.repeat(-np.add.reduceat(slope, cuts[:-1]) / (np.add.reduceat(bend, cuts[:-1]) + CALM), sizes)


def _corners(grid: np.ndarray) -> np.ndarray:
    """Sums over the four parts of a grid, for every crossing of one cut along each axis."""
    whole = grid.cumsum(0).cumsum(1)
    a = whole[:-1, :-1]
    return np.stack([a, whole[:-1, -1:] - a, whole[-1:, :-1] - a, whole[-1, -1] - whole[:-1, -1:] - whole[-1:, :-1] + a])


def _crossing(slope: np.ndarray, bend: np.ndarray) -> tuple[float, np.ndarray]:
    """The best tree that cuts each of two measures once: its gain and its steps over the grid."""
    a, b = _corners(slope), _corners(bend)
    gain = (a**2 / (b + CALM)).sum(0)
    i, j = np.unravel_index(np.argmax(gain), gain.shape)
    steps = -a[:, i, j] / (b[:, i, j] + CALM)
    out = np.empty_like(slope)
    out[: i + 1, : j + 1], out[: i + 1, j + 1 :], out[i + 1 :, : j + 1], out[i + 1 :, j + 1 :] = steps
    return float(gain[i, j]), out


def boost(values: np.ndarray, label: np.ndarray, weight: np.ndarray) -> Additive:
    """Fit the lookup tables to rows of measures and their labels, 0 or 1."""
    n, m = values.shape if len(values) else (0, len(MEASURES))
    tables, grids = np.zeros((m, BINS)), np.zeros((PAIRS, BINS, BINS))
    share = float(np.average(label, weights=weight)) if n else 0.5
    base = float(np.log(max(share, 1e-6) / max(1 - share, 1e-6)))
    if share in (0.0, 1.0) or not n:
        return Additive(np.zeros((m, BINS - 1)), tables, [], grids[:0], base)
    edges = np.quantile(values, np.linspace(0, 1, BINS + 1)[1:-1], axis=0).T
    bins, weight, sums = binned(values, edges), weight / weight.mean(), np.full(n, base)

    def slopes() -> tuple[np.ndarray, np.ndarray]:
        chance = 1 / (1 + np.exp(-sums))
        return weight * (chance - label), weight * chance * (1 - chance)

    for _ in range(ROUNDS):
        for k in range(m):
            slope, bend = slopes()
            steps = RATE * _tree(np.bincount(bins[:, k], slope, BINS), np.bincount(bins[:, k], bend, BINS))
            tables[k] += steps
            sums += steps[bins[:, k]]

    def crossing(i: int, j: int) -> tuple[float, np.ndarray]:
        cell = bins[:, i] * BINS + bins[:, j]
        return _crossing(*(np.bincount(cell, x, BINS * BINS).reshape(BINS, BINS) for x in (slope, bend)))

    slope, bend = slopes()
    pairs = sorted(combinations(range(m), 2), key=lambda p: -crossing(*p)[0])[:PAIRS]
    for _ in range(PAIR_ROUNDS):
        for k, (i, j) in enumerate(pairs):
            slope, bend = slopes()
            steps = RATE * crossing(i, j)[1]
            grids[k] += steps
            sums += steps[bins[:, i], bins[:, j]]
    return Additive(edges, tables, pairs, grids, base)


def score_measures(model: Additive, values: np.ndarray) -> np.ndarray:
    bins = binned(values, model.edges)
    sums = model.base + model.tables[np.arange(bins.shape[1]), bins].sum(axis=1)
    for (i, j), grid in zip(model.pairs, model.grids, strict=True):
        sums += grid[bins[:, i], bins[:, j]]
    return 1 / (1 + np.exp(-sums))


def fit_quality(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, max_chars: int = MAX_CHARS) -> Additive:
    """Fit the model to labels (doc_id, quality) of documents (doc_id, text)."""

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            values = measures_of(batch.column("text"))
            yield pa.record_batch([pa.array([*values]), batch.column("label"), batch.column("weight")], ["values", "label", "weight"])

    drawn = labelled_sample(docs, labels, "quality", sample, max_chars)
    rows = drawn.mapInArrow(measure, "values array<double>, label int, weight double").toPandas()
    values = np.array([*rows["values"]]).reshape(len(rows), len(MEASURES))
    return boost(values, rows["label"].to_numpy(float), rows["weight"].to_numpy(float))


def score_quality(docs: DataFrame, model: Additive) -> DataFrame:
    """doc_id and the probability that the text is of good quality."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            scores = score_measures(spread.value, measures_of(batch.column("text")))
            yield pa.record_batch([batch.column("doc_id"), pa.array(scores)], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(score, "doc_id long, score double")


def without_poor(docs: DataFrame, model: Additive, threshold: float = THRESHOLD) -> DataFrame:
    """`docs` without texts whose score is below `threshold`."""

    @F.arrow_udf("boolean")
    def good(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.record_batch([column], ["text"])]), size=SLICE)
        return pa.concat_arrays([pa.array(score_measures(model, measures_of(p.column("text"))) >= threshold) for p in parts])

    return docs.where(good("text"))


def document_quality(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fifth of the labels is held out from fitting and can measure the result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id", 5))
    scored = score_quality(docs, fit_quality(docs, labels))
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
