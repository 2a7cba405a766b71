"""Ranked lexical search over a length-stratified index.

A document's score for a text is a sum over the text's terms: the term's weight,
which grows with its rarity, times an impact, which grows with its occurrences in the
document and falls with the document's normaliser m, a whole number that stands for
its length. Documents with equal m form a stratum, and within a stratum all documents
in which a term occurs equally often get the same impact from it. The index keeps the
postings in that order: by term, stratum and number of occurrences. So an impact is
computed once for each such run rather than for each document, and the last run of a
stratum gives the most that a term can add there. These bounds order the strata of a
search, which ends when no stratum left can reach the k-th best score. Nothing that
could be among the best is left out: results are exact.

The index is a Parquet table of segments of at most `SEGMENT_BYTES` of text (or one
document). Each is made where its texts are read, so no text is shuffled; a search
reads the segments in as many tasks as there are splits, and only the best of each
task are merged. Terms are known by 64-bit hashes.

Terms are runs of ASCII letters and digits and of all characters beyond ASCII; only A
to Z are lower-cased. All arithmetic but the logarithm of the weights is on whole numbers.

Defined results: a null text, an empty one and one without terms match nothing and count
in no statistic. Documents without an id cannot be named in a result and are left out.
Repeated rows are documents of their own, each with its place in a ranking. Queries
that repeat an id and text count once; an id with several texts is searched for with
the least of them. Equal scores go by ascending id. Other columns are left out, whatever their names.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.pieces import _gather
from barlake.llm.words import NON_ALNUM, slices, words_of
from barlake.workspace import run_folder

SEGMENT_BYTES = 1 << 22
#: Queries that one pass over the index answers; more are answered in several passes.
BLOCK_QUERIES = 4096
#: Strata that a search visits first; each further step takes twice as many.
STEP = 64
SEGMENT = (
    "n_docs long, n_terms long, docs binary, normalisers binary, stratum_ends binary, "
    "terms binary, term_ends binary, postings binary, occurrences binary"
)


class Queries(NamedTuple):
    ids: list[int]
    terms: np.ndarray  # hashes of all their terms, ascending
    wanted: list[tuple[np.ndarray, np.ndarray]]  # for each query, its terms' places in `terms` and how often it has them


class Runs(NamedTuple):
    """What a segment holds for some terms: postings in order of term and stratum, and what they add to scores."""

    term_begins: np.ndarray  # the first block of each term; a block is a term's postings in one stratum
    strata: np.ndarray  # of each block
    bounds: np.ndarray  # the most that a block adds to a document's score
    begins: np.ndarray  # the first posting of each block, with the end of the last
    docs: np.ndarray  # of each posting
    adds: np.ndarray  # what it adds to that document's score


def terms_of(texts: pa.Array):
    return words_of(pc.ascii_lower(texts), NON_ALNUM)


def _sorted_runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of keys begins, in arrays of one length sorted by them."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def corpus_size(docs: DataFrame) -> tuple[int, int]:
    """How many documents have terms, and how many terms they have, repeats included."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        n_docs = n_terms = 0
        for batch in slices(batches):
            lengths = np.diff(terms_of(batch.column("text")).rows)
            n_docs, n_terms = n_docs + int((lengths > 0).sum()), n_terms + int(lengths.sum())
        yield pa.record_batch([pa.array([n_docs]), pa.array([n_terms])], ["n_docs", "n_terms"])

    sums = docs.where("doc_id IS NOT NULL").select("text").mapInArrow(count, "n_docs long, n_terms long").agg(F.sum("n_docs"), F.sum("n_terms")).first()
    return int(sums[0] or 0), int(sums[1] or 0)


def normaliser(lengths: np.ndarray, n_docs: int, n_terms: int) -> np.ndarray:
    return 25 + 75 * lengths * n_docs // max(n_terms, 1)


def index_segment(batch: pa.RecordBatch, n_docs: int, n_terms: int) -> dict:
    """The segment of the documents of `batch`, as arrays in the order that the module's text describes."""
    words = terms_of(batch.column("text"))
    lengths = np.diff(words.rows)
    ids, m = batch.column("doc_id").to_numpy(zero_copy_only=False), normaliser(lengths, n_docs, n_terms)
    order = np.lexsort((ids, m))
    order = order[lengths[order] > 0]
    place = np.empty(len(ids), np.int64)
    place[order] = np.arange(len(order))
    firsts = _sorted_runs(m[order])
    stratum = np.repeat(np.arange(len(firsts)), np.diff(np.append(firsts, len(order))))
    terms, which = np.unique(words.hashes, return_inverse=True)
    cells, occurrences = np.unique(which * max(len(order), 1) + np.repeat(place, lengths), return_counts=True)
    term, doc = np.divmod(cells, max(len(order), 1))
    by = np.lexsort((doc, occurrences, stratum[doc], term))
    return {
        "n_docs": len(order),
        "n_terms": len(words.hashes),
        "docs": ids[order].astype(np.int64).tobytes(),
        "normalisers": m[order][firsts].astype(np.int64).tobytes(),
        "stratum_ends": np.append(firsts, len(order))[1:].astype(np.int32).tobytes(),
        "terms": terms.tobytes(),
        "term_ends": np.cumsum(np.bincount(term, minlength=len(terms))).astype(np.int32).tobytes(),
        "postings": doc[by].astype(np.int32).tobytes(),
        "occurrences": occurrences[by].astype(np.int32).tobytes(),
    }


def write_index(docs: DataFrame, path: str) -> None:
    """Index every whole text of `docs` (doc_id, text) in segments at `path`."""
    n_docs, n_terms = corpus_size(docs)
    kinds = [pa.int64(), pa.int64(), *[pa.binary()] * 7]
    names = [x.split()[0] for x in SEGMENT.split(", ")]
    schema = pa.schema(list(zip(names, kinds, strict=True)))

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SEGMENT_BYTES):
            yield pa.RecordBatch.from_pylist([index_segment(batch, n_docs, n_terms)], schema)

    known = docs.where("doc_id IS NOT NULL").select(F.col("doc_id").cast("long"), "text")
    known.mapInArrow(build, SEGMENT).write.parquet(path)


def _asked(rows: list) -> Queries:
    words = terms_of(pa.array([r["text"] for r in rows], pa.string()))
    terms, which = np.unique(words.hashes, return_inverse=True)
    wanted = [Counter(which[a:b].tolist()) for a, b in zip(words.rows, words.rows[1:], strict=False)]
    return Queries([r["id"] for r in rows], terms, [(np.array([*c], np.int64), np.array([*c.values()], np.int64)) for c in wanted])


def _held(row: dict, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Which of `terms` a segment holds, and where the postings of each begin and end."""
    known, ends = np.frombuffer(row["terms"], np.uint64), np.frombuffer(row["term_ends"], np.int32)
    if not len(known):
        return (np.zeros(0, np.int64),) * 3
    at = np.minimum(np.searchsorted(known, terms), len(known) - 1)
    held = np.flatnonzero(known[at] == terms)
    at = at[held]
    return held, np.where(at > 0, ends[at - 1], 0), ends[at]


def _rows(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(len(batch)):
            yield batch.slice(i, 1).to_pylist()[0]


def document_frequencies(index: DataFrame, terms: np.ndarray) -> np.ndarray:
    """The number of documents that hold each term; only the segments' vocabularies are read."""
    spread = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(spread.value), np.int64)
        for row in _rows(batches):
            held, begins, ends = _held(row, spread.value)
            total[held] += ends - begins
        found = np.flatnonzero(total)
        yield pa.record_batch([pa.array(found, pa.int64()), pa.array(total[found])], ["term", "n"])

    counted = index.select("terms", "term_ends").mapInArrow(count, "term long, n long").groupBy("term").agg(F.sum("n").alias("n"))
    out = np.zeros(len(terms), np.int64)
    for r in counted.collect():
        out[r["term"]] = r["n"]
    return out


def open_runs(row: dict, terms: np.ndarray, weights: np.ndarray) -> Runs:
    """The postings of `terms` in a segment, with what each adds to the score of its document."""
    held, begins, ends = _held(row, terms)
    places = np.concatenate([np.arange(a, b) for a, b in zip(begins, ends, strict=True)]) if len(held) else np.zeros(0, np.int64)
    docs, occurrences = (np.frombuffer(row[k], np.int32)[places].astype(np.int64) for k in ("postings", "occurrences"))
    strata_of_docs = np.searchsorted(np.frombuffer(row["stratum_ends"], np.int32), docs, "right")
    term = np.repeat(held, ends - begins)
    runs = _sorted_runs(term, strata_of_docs, occurrences)
    m, tf = np.frombuffer(row["normalisers"], np.int64)[strata_of_docs[runs]], occurrences[runs]
    adds = weights[term[runs]] * (1_000_000_000 * tf // (1000 * tf + 8 * m))
    blocks = _sorted_runs(term[runs], strata_of_docs[runs])
    lasts = np.append(blocks, len(runs))[1:] - 1
    firsts = runs[blocks]
    return Runs(
        np.searchsorted(term[firsts], np.arange(len(terms) + 1)),
        strata_of_docs[firsts],
        adds[lasts],
        np.append(firsts, len(docs)),
        docs,
        np.repeat(adds, np.diff(np.append(runs, len(docs)))),
    )


def best_documents(runs: Runs, n_docs: int, terms: np.ndarray, times: np.ndarray, k: int, least: int) -> tuple[np.ndarray, np.ndarray]:
    """Places and scores of the documents that may be among the k best, given that `least` is needed, visiting strata by their bounds."""
    counts = runs.term_begins[terms + 1] - runs.term_begins[terms]
    blocks = np.arange(counts.sum()) + np.repeat(runs.term_begins[terms] - np.cumsum(counts) + counts, counts)
    factor, strata = np.repeat(times, counts), runs.strata[blocks]
    # Sums of whole numbers below 2^53 are exact in doubles.
    bound = np.bincount(strata, runs.bounds[blocks] * factor)
    order, at, step = np.argsort(-bound, kind="stable"), 0, STEP
    docs, scores = np.zeros(0, np.int64), np.zeros(0)
    while at < len(order) and bound[order[at]] >= max(least, 1):
        visited = np.zeros(len(bound), bool)
        visited[order[at : at + step]] = True
        chosen = visited[strata]
        places, ends = _gather(np.arange(len(runs.docs)), runs.begins, blocks[chosen])
        adds = runs.adds[places] * np.repeat(factor[chosen], np.diff(ends))
        sums = np.bincount(runs.docs[places], adds, n_docs)
        found = np.flatnonzero(sums >= max(least, 1))
        docs, scores = np.concatenate([docs, found]), np.concatenate([scores, sums[found]])
        if len(scores) >= k:
            least = max(least, int(np.partition(scores, -k)[-k]))
            docs, scores = docs[scores >= least], scores[scores >= least]
        at, step = at + step, step * 2
    return docs, scores.astype(np.int64)


def _ranked(index: DataFrame, asked: Queries, size: tuple[int, int], k: int) -> DataFrame:
    """The k best documents of every task for each query."""
    frequency = document_frequencies(index, asked.terms)
    weights = np.array([math.floor(1000 * math.log((2 * size[0] + 2) / (2 * df + 1))) for df in frequency.tolist()], np.int64)
    spread = index.sparkSession.sparkContext.broadcast((asked, weights))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, weights = spread.value
        none = np.zeros(0, np.int64)
        best = [(none, none)] * len(asked.ids)
        for row in _rows(batches):
            runs, ids = open_runs(row, asked.terms, weights), np.frombuffer(row["docs"], np.int64)
            for i, (terms, times) in enumerate(asked.wanted):
                known, scores = best[i]
                docs, more = best_documents(runs, len(ids), terms, times, k, int(scores[-1]) if len(scores) == k else 1)
                if len(docs):
                    known, scores = np.concatenate([known, ids[docs]]), np.concatenate([scores, more])
                    order = np.lexsort((known, -scores))[:k]
                    best[i] = known[order], scores[order]
        item = np.repeat(np.array(asked.ids, np.int64), [len(docs) for docs, _ in best])
        columns = [item, *(np.concatenate([none, *(found[k] for found in best)]) for k in (0, 1))]
        yield pa.record_batch([pa.array(c) for c in columns], ["query_id", "doc_id", "score"])

    return index.drop("n_docs", "n_terms").mapInArrow(find, "query_id long, doc_id long, score long")


def search(index: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """query_id, rank, doc_id and score of the k best documents for each query (query_id, text), best first.

    `index` is the table that `write_index` made. Queries are taken to the tasks in
    blocks of about `BLOCK_QUERIES`, one pass over the index for each block.
    """
    single = queries.where("query_id IS NOT NULL").groupBy(F.col("query_id").cast("long").alias("id")).agg(F.min("text").alias("text"))
    single = single.where("text IS NOT NULL")
    size = index.agg(F.coalesce(F.sum("n_docs"), F.lit(0)), F.coalesce(F.sum("n_terms"), F.lit(0))).first()
    blocks = max(1, -(-single.count() // BLOCK_QUERIES))
    found = None
    for block in range(blocks):
        asked = _asked(single.where(F.pmod(F.xxhash64("id"), F.lit(blocks)) == block).collect())
        part = _ranked(index, asked, (size[0], size[1]), k)
        found = part if found is None else found.union(part)
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "doc_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "doc_id", "score")


def passage_sources(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The ten documents that each benchmark passage is most likely to be found in."""
    path = run_folder(spark, "lexical-index")
    write_index(spark.read.parquet(f"{sf_dir}/documents.parquet"), path)
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet").withColumnRenamed("item_id", "query_id")
    return search(spark.read.parquet(path), items).withColumnRenamed("query_id", "item_id")
