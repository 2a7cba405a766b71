"""Toxicity by multiple-instance learning: documents carry labels, sentences are found.

A document is toxic if any of its sentences is. Each sentence gets a
probability from a linear model over hashed words and beginnings of words, and
noisy-or combines them: the document is clean with the product of the
probabilities that its sentences are. Only labels of documents are learned
from, yet the fitted model says which sentences offend. Words that are not much more
common in toxic documents get no weight, so rare words cannot explain a label.

The model is fitted on a bounded sample of labelled documents (`SAMPLE`,
`MAX_CHARS`) and then scores every whole text inside Spark tasks.

Defined results: a null text or one without letters or digits has no sentence
and gets the score 0. Repeated rows are scored alike. Columns other than the id
and the text are left out, whatever their names. If there is no labelled
document, or none of one class, the score is the class's share for every text.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.labelled import held_out, labelled_sample
from barlake.llm.words import NON_ALNUM, slices, utf8, words_of
from barlake.workspace import run_folder

SAMPLE, MAX_CHARS = 8000, 20_000
BITS = 18
PREFIXES = (3, 4, 5, 6, 8)
#: A feature needs so many toxic documents, and must occur so many times as often in them as in clean ones (with one more).
LEAST, FAVOUR = 3, 3
ROUNDS, RATE, DECAY = 120, 1.0, 1e-5
ENDS = np.isin(np.arange(256), list(b".!?\n"))
SCHEMA = "doc_id long, score double, sentences array<struct<begin: int, end: int, score: double>>"


class Bags(NamedTuple):
    features: np.ndarray  # hashed features, one row for each kind and one column for each word; slot 0 is empty
    sentence: np.ndarray  # the sentence of each word
    row: np.ndarray  # the text of each sentence
    begin: np.ndarray  # the first byte of each sentence's first word
    end: np.ndarray  # the byte after its last word


def sentences_of(texts: pa.Array) -> Bags:
    """Cut lower-cased texts at full stops, marks and line ends, and hash their words."""
    words = words_of(texts, NON_ALNUM, PREFIXES)
    data, offsets = utf8(texts)
    stops = np.concatenate([[0], np.cumsum(ENDS[data[offsets[0] : offsets[-1]]])])[words.begins - offsets[0]]
    rows = np.repeat(np.arange(len(texts)), np.diff(words.rows))
    new = np.append(True, (np.diff(stops) > 0) | (np.diff(rows) > 0))[: len(rows)]
    firsts = np.flatnonzero(new)
    kinds = np.vstack([words.hashes, words.prefixes])
    features = (kinds >> np.uint64(64 - BITS)).astype(np.int32)
    return Bags(features, np.cumsum(new) - 1, rows[firsts], words.begins[firsts], words.ends[np.append(firsts[1:], len(rows))[: len(firsts)] - 1])


def _chances(bags: Bags, weights: np.ndarray, bias: float) -> np.ndarray:
    """Each sentence's probability of being toxic."""
    sums = weights[bags.features[0]]
    for kind in bags.features[1:]:
        sums = sums + weights[kind]
    return 1 / (1 + np.exp(-np.clip(np.bincount(bags.sentence, sums, len(bags.row)) + bias, -30, 30)))


def _noisy_or(bags: Bags, chances: np.ndarray, n: int) -> np.ndarray:
    return 1 - np.exp(np.bincount(bags.row, np.log1p(-np.minimum(chances, 1 - 1e-12)), n))


def telling_features(drawn: DataFrame) -> np.ndarray:
    """Which hashed features toxic documents favour, by counts of labelled documents (text, label)."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bags, label = sentences_of(batch.column("text")), np.asarray(batch.column("label")).astype(bool)
            toxic, clean = np.zeros(1 << BITS, np.int64), np.zeros(1 << BITS, np.int64)
            for kind in bags.features:
                pairs = np.unique(kind.astype(np.int64) * len(label) + bags.row[bags.sentence])
                marked = label[pairs % len(label)]
                toxic += np.bincount(pairs[marked] // len(label), minlength=1 << BITS)
                clean += np.bincount(pairs[~marked] // len(label), minlength=1 << BITS)
            seen = np.flatnonzero(toxic + clean)
            yield pa.record_batch([pa.array(x) for x in (seen, toxic[seen], clean[seen])], ["feature", "toxic", "clean"])

    counts = drawn.mapInArrow(count, "feature long, toxic long, clean long").groupBy("feature")
    sums = counts.agg(F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")).where("feature > 0")
    n_toxic, n_clean = drawn.agg(F.count_if(F.col("label") > 0), F.count_if(F.col("label") <= 0)).first()
    more_often = F.col("toxic") * n_clean > FAVOUR * (F.col("clean") + 1) * n_toxic
    favoured = sums.where((F.col("toxic") >= LEAST) & more_often)
    keep = np.zeros(1 << BITS, bool)
    keep[favoured.select("feature").toPandas()["feature"].to_numpy(int)] = True
    return keep


def telling_bags(drawn: DataFrame, keep: np.ndarray) -> DataFrame:
    """For slices of the labelled documents: labels, weights, each sentence's text, and the kept features with their sentences."""

    def reduce(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            bags = sentences_of(batch.column("text"))
            kind, word = np.nonzero(keep[bags.features])
            columns = [np.asarray(batch.column("label")), np.asarray(batch.column("weight"))]
            columns += [x.astype(np.int32) for x in (bags.row, bags.features[kind, word], bags.sentence[word])]
            yield pa.record_batch([pa.array([x]) for x in columns], ["label", "weight", "row", "feature", "sentence"])

    schema = "label array<int>, weight array<double>, row array<int>, feature array<int>, sentence array<int>"
    return drawn.select("text", "label", "weight").mapInArrow(reduce, schema)


def fit_toxicity(docs: DataFrame, labels: DataFrame, sample: int = SAMPLE, max_chars: int = MAX_CHARS) -> tuple[np.ndarray, float]:
    """Weights of the hashed features and the bias, from labels (doc_id, toxic) of documents (doc_id, text).

    The sample is written to the shared folder and cut into words inside tasks;
    only the features that tell toxic documents reach the driver.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "toxicity-sample")
    labelled_sample(docs.withColumn("text", F.lower("text")), labels, "toxic", sample, max_chars).write.parquet(path)
    drawn = spark.read.parquet(path)
    parts = telling_bags(drawn, telling_features(drawn)).toPandas()
    label, stress = (np.concatenate([*parts[c], np.zeros(0)]) for c in ("label", "weight"))
    weights = np.zeros(1 << BITS, np.float32)
    share = float(np.average(label, weights=stress)) if len(label) else 0.0
    if share in (0.0, 1.0):
        return weights, -30.0 if share == 0 else 30.0

    def numbered(name: str, of: str) -> np.ndarray:
        firsts = np.cumsum([0, *map(len, parts[of])])[:-1]
        return np.concatenate([x + first for x, first in zip(parts[name], firsts, strict=True)])

    row, sentence, feature = numbered("row", "label"), numbered("sentence", "row"), np.concatenate([*parts["feature"]])
    bags, n = Bags(feature[None], sentence, row, row[:0], row[:0]), len(label)
    stress = stress / stress.sum()
    bias, start = -5.0, (5 / n) ** 2
    slope2, bias2 = np.full(len(weights), start), start
    for _ in range(ROUNDS):
        chances = _chances(bags, weights, bias)
        whole = np.clip(_noisy_or(bags, chances, n), 1e-9, 1 - 1e-9)
        slopes = (stress * np.where(label > 0, -(1 - whole) / whole, 1.0))[row] * chances
        slope = np.bincount(feature, slopes[sentence], len(weights)) + DECAY * weights
        slope2 += slope**2
        weights -= (RATE * slope / np.sqrt(slope2)).astype(np.float32)
        bias2 += slopes.sum() ** 2
        bias -= RATE * slopes.sum() / np.sqrt(bias2)
    return weights, float(bias)


def score_toxicity(docs: DataFrame, model: tuple[np.ndarray, float], threshold: float = 0.5) -> DataFrame:
    """doc_id, score and the sentences at or above `threshold`, as character positions in the text."""
    spread = docs.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, bias = spread.value
        for batch in slices(batches):
            texts = batch.column("text")
            bags = sentences_of(texts)
            chances = _chances(bags, weights, bias)
            data, offsets = utf8(texts)
            found: list[list[dict]] = [[] for _ in range(len(batch))]
            for i in np.flatnonzero(chances >= threshold):
                row = bags.row[i]
                begin = int(np.count_nonzero((data[offsets[row] : bags.begin[i]] & 0xC0) != 0x80))
                length = int(np.count_nonzero((data[bags.begin[i] : bags.end[i]] & 0xC0) != 0x80))
                found[row].append({"begin": begin, "end": begin + length, "score": float(chances[i])})
            kind = pa.list_(pa.struct([("begin", pa.int32()), ("end", pa.int32()), ("score", pa.float64())]))
            yield pa.record_batch(
                [batch.column("doc_id"), pa.array(_noisy_or(bags, chances, len(batch))), pa.array(found, kind)],
                ["doc_id", "score", "sentences"],
            )

    return docs.select(F.col("doc_id").cast("long"), F.lower("text").alias("text")).mapInArrow(score, SCHEMA)


def toxic_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score every document; one fifth of the labels is held out from fitting and can measure the result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    labels = spark.read.parquet(f"{sf_dir}/labels.parquet").where(~held_out("doc_id", 5))
    scored = score_toxicity(docs, fit_toxicity(docs, labels))
    predicted = (F.col("score") >= 0.5).cast("int")
    return scored.select("doc_id", held_out("doc_id", 5).alias("held_out"), "score", predicted.alias("predicted"), "sentences")
