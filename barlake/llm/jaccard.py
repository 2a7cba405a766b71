"""Join of documents whose sets of five-word shingles have a Jaccard similarity of 0.8 or more.

1. Every whole text gets a MinHash signature. Equal texts are one node from then on.
2. Nodes that agree in a band of their signatures meet in a bucket. There, pairs are
   compared a few MinHash values at a time; a pair is dropped once the probability
   that its similarity reaches the threshold, given the values seen, is below
   `TOLERANCE`. The rest bind their nodes into candidate groups.
3. In each group, all pairs are compared exactly, by their shared shingles.
4. The exact links give every document its number of links and its class.

Large buckets and groups are cut into blocks, and every two blocks meet in a row of
their own, so no task holds a whole group, and pairs are counted where they meet
instead of being written out.

Defined results: words are runs of anything but U+0020 and U+0009 to U+000D; a text
of fewer than five words is one shingle. A null text, or one without words, is alone
in its class. Rows that repeat an id are documents of their own. Rows without an id
are compared, but never name a class that has others. Columns other than the id and
the text are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.components import connected_components
from barlake.llm.words import ngram_hashes, slices, words_of
from barlake.workspace import run_folder

SHINGLE = 5
#: The threshold as a fraction, so that exact comparison stays in whole numbers.
PARTS, WHOLE = 4, 5
BANDS, BAND = 24, 5
STEP, TOLERANCE = 20, 1e-5
BLOCK_NODES, BLOCK_SHINGLES = 512, 200_000

_rng = np.random.default_rng(5)
_TURN = _rng.integers(0, 2**32, BANDS * BAND, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, BANDS * BAND, dtype=np.uint32) * np.uint32(2) + np.uint32(1)


def shingles_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, text by text, and where each text's begin, with the end of the last."""
    words = words_of(texts)
    counts = np.diff(words.rows)
    have = np.where(counts >= SHINGLE, counts - SHINGLE + 1, np.minimum(counts, 1))
    ends = np.concatenate([[0], np.cumsum(have)])
    at = np.arange(ends[-1]) + np.repeat(words.rows[:-1] - ends[:-1], have)
    long = ngram_hashes(np.append(words.hashes, np.zeros(SHINGLE, np.uint64)), SHINGLE)[at]
    for i in np.flatnonzero((counts > 0) & (counts < SHINGLE)):
        long[ends[i]] = ngram_hashes(words.hashes[words.rows[i] : words.rows[i + 1]], int(counts[i]))[0]
    return long, ends


def _sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, size=1 << 20):
        shingles, ends = shingles_of(batch.column("text"))
        full = np.flatnonzero(np.diff(ends))
        short = (shingles >> np.uint64(32)).astype(np.uint32)
        signs = np.zeros((len(batch), BANDS * BAND), np.uint16)
        if len(full):
            for k, (turn, times) in enumerate(zip(_TURN, _TIMES, strict=True)):
                signs[full, k] = np.minimum.reduceat((short ^ turn) * times, ends[full]) >> np.uint32(16)
        empty = np.diff(ends) == 0
        yield pa.record_batch(
            [
                batch.column("doc_id"),
                pa.array(np.asarray(batch.column("node").fill_null(0)), mask=empty),
                pa.array(np.diff(ends)),
                pa.array([s.tobytes() for s in signs], pa.binary()),
            ],
            ["doc_id", "node", "n_shingles", "signature"],
        )


@lru_cache
def least_matches() -> list[int]:
    """For each number of values compared, the fewest matches with which a pair may still reach the threshold.

    With every similarity equally likely beforehand, the chance that it is at
    least t after m matches in n is that of at most m successes in n + 1 trials of
    chance t.
    """
    t, out = PARTS / WHOLE, []
    for n in range(BANDS * BAND + 1):
        chance, m = 0.0, -1
        while chance < TOLERANCE:
            m += 1
            chance += comb(n + 1, m) * t**m * (1 - t) ** (n + 1 - m)
        out.append(m)
    return out


def likely_pairs(signs: np.ndarray, a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The pairs of rows of `signs` that are left when unlikely ones are dropped step by step."""
    matches = np.zeros(len(a), np.int16)
    for low in range(0, signs.shape[1], STEP):
        matches += (signs[a, low : low + STEP] == signs[b, low : low + STEP]).sum(axis=1, dtype=np.int16)
        stay = matches >= least_matches()[min(low + STEP, signs.shape[1])]
        a, b, matches = a[stay], b[stay], matches[stay]
    return a, b


def roots_of(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """The smallest member of each one's component, for few members and any number of pairs."""
    root = np.arange(n)
    while True:
        low = np.minimum(root[a], root[b])
        new = root.copy()
        np.minimum.at(new, a, low)
        np.minimum.at(new, b, low)
        new = new[new]
        if (new == root).all():
            return root
        root = new


def _facing(sides: np.ndarray, own: bool) -> tuple[np.ndarray, np.ndarray]:
    """All pairs of a block with itself, or of one block with another."""
    if own:
        return np.triu_indices(len(sides), 1)
    a, b = np.flatnonzero(sides == sides.min()), np.flatnonzero(sides != sides.min())
    return np.repeat(a, len(b)), np.tile(b, len(a))


def _meetings(members: DataFrame, group: str, blocks: Column, content: list[str]) -> DataFrame:
    """One row for every two blocks of a group, or for a block with itself, with the content of both."""
    dealt = members.withColumn("blocks", blocks).withColumn("side", F.pmod(F.xxhash64("node"), F.col("blocks")).cast("int"))
    met = dealt.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks").cast("int") - 1)))
    pair = [F.least("side", "other").alias("low"), F.greatest("side", "other").alias("high")]
    return met.groupBy(group, *pair).agg(F.collect_list(F.struct("side", "node", *content)).alias("members")).where(F.size("members") > 1)


def _bind(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for i in range(len(batch)):
            members = batch.column("members")[i].values
            nodes, sides = np.array(members.field("node")), np.array(members.field("side"))
            signs = np.frombuffer(b"".join(members.field("signature").to_pylist()), np.uint16).reshape(len(nodes), -1)
            pairs = _facing(sides, batch.column("low")[i] == batch.column("high")[i])
            root = roots_of(len(nodes), *likely_pairs(signs, *pairs))
            bound = np.flatnonzero(root != np.arange(len(nodes)))
            out.append((nodes[bound], nodes[root[bound]]))
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["a", "b"])


def candidate_edges(nodes: DataFrame) -> DataFrame:
    """Edges (a, b) that bind nodes (node, signature) with likely partners; enough to connect them, not all pairs."""
    key = F.xxhash64("band", F.expr(f"substring(signature, band * {2 * BAND} + 1, {2 * BAND})")).alias("key")
    banded = nodes.withColumn("band", F.explode(F.sequence(F.lit(0), F.lit(BANDS - 1)))).select("node", key)
    buckets = banded.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("node")).alias("set")).where("n > 1")
    once = buckets.groupBy("n", "set").agg(F.min("key").alias("key"))  # close copies meet in most bands
    members = banded.join(once, "key").join(nodes.select("node", "signature"), "node")
    return _meetings(members, "key", F.ceil(F.col("n") / BLOCK_NODES), ["signature"]).mapInArrow(_bind, "a long, b long")


def _shingle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches):
        shingles, ends = shingles_of(batch.column("text"))
        sets = [np.unique(shingles[a:b]).tobytes() for a, b in zip(ends, ends[1:], strict=False)]
        yield pa.record_batch([batch.column("node"), pa.array(sets, pa.binary())], ["node", "shingles"])


def shingle_sets(texts: DataFrame, members: DataFrame) -> DataFrame:
    """node and its distinct shingles, once for every node of `members`; texts without a likely partner are left out first."""
    chosen = texts.select("node", "text").join(members.select("node"), "node", "left_semi")
    return chosen.mapInArrow(_shingle, "node long, shingles binary").dropDuplicates(["node"])


def shared_shingles(sets: list[np.ndarray]) -> np.ndarray:
    """How many shingles every two sets share."""
    sizes = np.array([len(s) for s in sets])
    owner = np.repeat(np.arange(len(sets)), sizes)
    _, column, count = np.unique(np.concatenate(sets), return_inverse=True, return_counts=True)
    common = count > 1
    place = np.cumsum(common) - 1
    inside = common[column]
    owner, column = owner[inside], place[column[inside]]
    order = np.argsort(column, kind="stable")
    owner, column = owner[order], column[order]
    out = np.zeros((len(sets), len(sets)), np.float32)
    for low in range(0, int(common.sum()), 4096):
        part = slice(*np.searchsorted(column, [low, low + 4096]))
        has = np.zeros((len(sets), min(4096, int(common.sum()) - low)), np.float32)
        has[owner[part], column[part] - low] = 1
        out += has @ has.T
    out[np.arange(len(sets)), np.arange(len(sets))] = sizes
    return out


def _verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = []
        for i in range(len(batch)):
            members = batch.column("members")[i].values
            nodes, sides, copies = (np.array(members.field(f)) for f in ("node", "side", "copies"))
            sets = [np.frombuffer(s, np.uint64) for s in members.field("shingles").to_pylist()]
            shared = shared_shingles(sets)
            sizes = shared.diagonal()
            linked = WHOLE * shared >= PARTS * (sizes[:, None] + sizes - shared)
            own = batch.column("low")[i] == batch.column("high")[i]
            linked &= ~np.eye(len(nodes), dtype=bool) if own else sides[:, None] != sides
            root = roots_of(len(nodes), *np.nonzero(np.triu(linked)))
            out.append((nodes, linked @ copies, nodes[root]))
        yield pa.record_batch([pa.array(np.concatenate(x)) for x in zip(*out, strict=True)], ["node", "links", "root"])


def linked_texts(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id and node (its text's hash, null without words) of every row; for every node its smallest doc_id, copies, links and class root."""
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "similar-documents")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.xxhash64("text").alias("node"), "text")
    signed = kept(texts.mapInArrow(_sign, "doc_id long, node long, n_shingles long, signature binary"), "signatures")
    first = signed.where("node IS NOT NULL").groupBy("node")
    nodes = kept(first.agg(*[F.min(c).alias(c) for c in ("doc_id", "n_shingles", "signature")], F.count(F.lit(1)).alias("copies")), "nodes")
    bound = connected_components(candidate_edges(nodes), f"{path}/candidates")

    groups = bound.union(bound.select("root", "root").distinct())
    members = groups.join(nodes.select("node", "n_shingles", "copies"), "node")
    sums = members.groupBy("root").agg(F.count(F.lit(1)).alias("n"), F.sum("n_shingles").alias("total"))
    members = kept(members.join(sums, "root").drop("n_shingles"), "members")
    sets = shingle_sets(texts, members).join(members, "node")
    blocks = F.greatest(F.ceil(F.col("n") / BLOCK_NODES), F.ceil(F.col("total") / BLOCK_SHINGLES))
    met = _meetings(sets, "root", blocks, ["copies", "shingles"])
    verified = kept(met.mapInArrow(_verify, "node long, links long, root long"), "verified")

    classes = connected_components(verified.select(F.col("node").alias("a"), F.col("root").alias("b")), f"{path}/classes")
    links = verified.groupBy("node").agg(F.sum("links").alias("links"))
    found = nodes.select("node", "doc_id", "copies").join(classes, "node", "left").join(links, "node", "left")
    return signed.select("doc_id", "node"), kept(found.withColumn("root", F.coalesce("root", "node")), "found")


def similar_documents(docs: DataFrame) -> DataFrame:
    """For every row of `docs` (doc_id, text): doc_id, class_id (the smallest id of its class) and n_links.

    n_links is the number of other documents at or above the threshold, copies
    included. A class holds what links connect.
    """
    rows, found = linked_texts(docs)
    names = found.groupBy("root").agg(F.min("doc_id").alias("class_id"))
    named = found.join(names, "root").select("node", "class_id", (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links"))
    named = named.where("n_links > 0")
    joined = rows.join(named, "node", "left")
    return joined.select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"), F.coalesce("n_links", F.lit(0)).alias("n_links"))


def without_similar(docs: DataFrame) -> DataFrame:
    """`docs` with one row of each class left, that of the smallest id if any has one; rows without words all stay."""
    _, found = linked_texts(docs)
    first = F.min_by("node", F.struct(F.col("doc_id").isNull(), "doc_id", "node"))
    others = found.join(found.groupBy("root").agg(first.alias("first")), "root").where("node != first").select("node")
    worded = F.coalesce(F.col("text").rlike(r"[^\x20\x09-\x0D]"), F.lit(False))
    rows = docs.select(F.struct("*").alias("row"), F.xxhash64("text").alias("node"), F.col("doc_id").cast("long").alias("id"), worded.alias("worded"))
    texts = rows.where("worded").groupBy("node").agg(F.min_by("row", F.struct(F.col("id").isNull(), "id")).alias("row"))
    return texts.join(others, "node", "left_anti").select("row.*").union(rows.where("NOT worded").select("row.*"))


def document_classes(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The class of near-duplicates and the number of links of every document."""
    return similar_documents(spark.read.parquet(f"{sf_dir}/documents.parquet"))
