"""Approximate nearest neighbours by largest inner product: one hierarchical navigable small-world graph per shard.

Vectors are dealt by hash into shards of about `SHARD_ROWS`. A shard's graph has
layers of ever fewer nodes; each node is linked to its nearest neighbours in the
layer and to a few random ones, which keep far groups reachable. Graphs are stored
as flat arrays of neighbours, beside the vectors, in a Parquet table. A search
descends the layers greedily and widens to a beam on the lowest, for a whole block
of queries at once in numpy. The shards' best are scored anew in double precision
and merged.

Equal vectors are one node, which keeps the smallest ids that a result could list.
So a vector that fills a third of the table costs no more than any other, and none
of its ids is missed.

Defined results: vectors that are null, empty, zero or hold a null or non-finite
component take no part; vectors are compared with those of the same length. Rows
that repeat an id and vector count once. Of several vectors with the id of a query,
the smallest is searched for. Other columns are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.workspace import run_folder

SHARD_ROWS, BLOCK_QUERIES = 8192, 4096
LINKS, RANDOM_LINKS, BEAM, STEP = 24, 4, 200, 8
#: One node in so many goes up to the next layer.
THINNING = 16
SHARD = "dim int, shard int, ids array<array<long>>, vectors binary, sizes array<int>, nodes binary, links binary"


def _nearest(points: np.ndarray, k: int) -> np.ndarray:
    """For each point, the k others with the largest inner products, computed in blocks."""
    out = np.empty((len(points), k), np.int32)
    for low in range(0, len(points), 1024):
        near = points[low : low + 1024] @ points.T
        near[np.arange(len(near)), np.arange(low, low + len(near))] = -np.inf
        out[low : low + 1024] = np.argpartition(-near, k - 1, axis=1)[:, :k]
    return out


def build_layers(vectors: np.ndarray, seed: int = 7) -> list[tuple[np.ndarray, np.ndarray]]:
    """Layers from the lowest up: their nodes, and each node's neighbours as numbers of nodes in the shard.

    An extra component gives all vectors the same length, so that the largest
    inner product between two of them means the smallest distance.
    """
    random = np.random.default_rng(seed)
    squares = (vectors**2).sum(axis=1)
    points = np.column_stack([vectors, np.sqrt(np.maximum(squares.max() - squares, 0))]).astype(np.float32)
    nodes, layers = np.arange(len(vectors), dtype=np.int32), []
    while True:
        k = min(LINKS, len(nodes) - 1)
        near = _nearest(points[nodes], k) if k > 0 else np.zeros((len(nodes), 0), np.int32)
        back = np.tile(np.arange(len(nodes), dtype=np.int32)[:, None], (1, LINKS))
        if k > 0:  # links go both ways, as far as there is room
            to, come = near.ravel(), np.repeat(np.arange(len(nodes), dtype=np.int32), k)
            order = np.argsort(to, kind="stable")
            place = np.arange(len(to)) - np.searchsorted(to[order], to[order])
            fits = place < LINKS
            back[to[order][fits], place[fits]] = come[order][fits]
        far = random.integers(0, len(nodes), (len(nodes), RANDOM_LINKS), dtype=np.int32)
        layers.append((nodes, nodes[np.column_stack([near, back, far])]))
        if len(nodes) <= BEAM:
            return layers
        nodes = np.sort(random.choice(nodes, -(-len(nodes) // THINNING), replace=False))


def search(vectors: np.ndarray, layers: list[tuple[np.ndarray, np.ndarray]], queries: np.ndarray, k: int) -> np.ndarray:
    """Numbers of about the k nodes nearest to each query, in no order; -1 where there are fewer."""
    n, beam = len(vectors), max(BEAM, 2 * k)
    every = np.arange(len(queries))[:, None]
    found = np.tile(layers[-1][0], (len(queries), 1))
    score = queries @ vectors[layers[-1][0]].T
    for depth in range(len(layers) - 1, -1, -1):
        nodes, links = layers[depth]
        row = np.full(n + 1, -1)
        row[nodes] = np.arange(len(nodes))
        width = beam if depth == 0 else 8
        seen = np.zeros((len(queries), n + 1), bool)
        seen[every, found] = True
        done = np.zeros(found.shape, bool)
        while True:
            best = np.argsort(-np.where(done, -np.inf, score), axis=1)[:, :STEP]
            if done[every, best].all():
                break
            fresh = ~done[every, best] & (found[every, best] >= 0)
            done[every, best] = True
            reached = np.where(fresh[:, :, None], links[row[found[every, best]]], n).reshape(len(queries), -1)
            reached = np.sort(reached, axis=1)
            reached[:, 1:][reached[:, 1:] == reached[:, :-1]] = n
            reached[seen[every, reached]] = n
            seen[every, reached] = True
            reached = np.sort(reached, axis=1)[:, : max(1, int((reached < n).sum(axis=1).max()))]
            near = np.einsum("qd,qkd->qk", queries, vectors[np.minimum(reached, n - 1)])
            near[reached == n] = -np.inf
            found = np.column_stack([found, np.where(reached == n, -1, reached)])
            score, done = np.column_stack([score, near]), np.column_stack([done, reached == n])
            if found.shape[1] > width:
                keep = np.argpartition(-score, width - 1, axis=1)[:, :width]
                found, score, done = found[every, keep], score[every, keep], done[every, keep]
    keep = np.argsort(-score, axis=1)[:, :k]
    return found[every, keep]


def usable(column: str) -> Column:
    """Whether a vector can be compared: it has components, all finite, and not all zero."""
    finite = F.forall(column, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce((F.size(column) > 0) & finite & F.exists(column, lambda x: x != 0), F.lit(False))


def build_index(vectors: DataFrame, k: int, path: str) -> int:
    """Write the graphs of `vectors` (vec_id, embedding) to `path`, for results of up to k; returns the number of shards."""
    shards = max(1, -(-vectors.count() // SHARD_ROWS))
    order = Window.partitionBy("embedding").orderBy("vec_id")
    first = vectors.withColumn("place", F.dense_rank().over(order)).where(F.col("place") <= k + 1)
    nodes = first.groupBy("embedding").agg(F.array_sort(F.collect_set("vec_id")).alias("ids"))
    dealt = nodes.withColumn("dim", F.size("embedding")).withColumn("shard", F.pmod(F.xxhash64("embedding"), F.lit(shards)).cast("int"))

    def build(table: pa.Table) -> pa.Table:
        matrix = np.array(table["embedding"].combine_chunks().flatten(), np.float64).reshape(table.num_rows, -1)
        layers = build_layers(matrix)
        row = {
            "dim": matrix.shape[1],
            "shard": table["shard"][0].as_py(),
            "ids": table["ids"].to_pylist(),
            "vectors": matrix.tobytes(),
            "sizes": [len(nodes) for nodes, _ in layers],
            "nodes": b"".join(nodes.astype(np.int32).tobytes() for nodes, _ in layers),
            "links": b"".join(links.astype(np.int32).tobytes() for _, links in layers),
        }
        kinds = [pa.int32(), pa.int32(), pa.list_(pa.list_(pa.int64())), pa.binary(), pa.list_(pa.int32()), pa.binary(), pa.binary()]
        return pa.Table.from_pylist([row], pa.schema(list(zip(row, kinds, strict=True))))

    dealt.groupBy("dim", "shard").applyInArrow(build, SHARD).write.parquet(path)
    return shards


def read_layers(row: dict) -> list[tuple[np.ndarray, np.ndarray]]:
    nodes, links = np.frombuffer(row["nodes"], np.int32), np.frombuffer(row["links"], np.int32)
    layers, at, link_at = [], 0, 0
    for size in row["sizes"]:
        width = min(LINKS, size - 1) + LINKS + RANDOM_LINKS
        layers.append((nodes[at : at + size], links[link_at : link_at + size * width].reshape(size, width)))
        at, link_at = at + size, link_at + size * width
    return layers


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 20) -> DataFrame:
    """query_id, rank, vec_id and score of the k nearest vectors found for each query, without those of its own id."""
    spark = vectors.sparkSession
    path = run_folder(spark, "vector-index")
    shards = build_index(vectors.select(F.col("vec_id").cast("long"), "embedding").where(usable("embedding")), k, path)
    asked = queries.where(usable("embedding")).groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(F.min("embedding").alias("embedding"))
    blocks = max(1, -(-queries.count() // BLOCK_QUERIES))
    packed = asked.groupBy(F.size("embedding").alias("dim"), F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block")).agg(
        F.collect_list(F.struct("vec_id", "embedding")).alias("queries")
    )
    spread = packed.withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                row = {name: batch.column(name)[i] for name in batch.schema.names}
                asked = row.pop("queries").values
                row = {name: value.as_py() for name, value in row.items()}
                matrix = np.frombuffer(row["vectors"]).reshape(-1, row["dim"])
                single, layers = matrix.astype(np.float32), read_layers(row)
                ids = np.array(asked.field("vec_id"))
                wanted = np.array(asked.field("embedding").flatten(), np.float64).reshape(len(ids), -1)
                for low in range(0, len(ids), 256):
                    part = wanted[low : low + 256]
                    yield _listed(ids[low : low + 256], part, search(single, layers, part.astype(np.float32), k + 1), matrix, row["ids"], k)

    index = spark.read.parquet(path)
    found = index.join(spread, ["dim", "shard"]).drop("shard").mapInArrow(find, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)
    return ranked.select("query_id", "rank", "vec_id", "score")


def _listed(ids, queries, found, matrix, names, k: int) -> pa.RecordBatch:
    """The k best ids for each query among the nodes found, with exact scores."""
    out: list[tuple[int, int, float]] = []
    for query, vector, nodes in zip(ids.tolist(), queries, found, strict=True):
        nodes = nodes[nodes >= 0]
        scores = (matrix[nodes] * vector).sum(axis=1).tolist()
        best = [(-s, i) for s, node in zip(scores, nodes, strict=True) for i in names[node] if i != query]
        out += [(query, i, -s) for s, i in sorted(best)[:k]]
    columns = zip(*out, strict=True) if out else ((), (), ())
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, (pa.int64(), pa.int64(), pa.float64()), strict=True)], ["query_id", "vec_id", "score"])


def embedding_neighbours(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet").select("vec_id", "embedding")
    return nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"))
