"""Token ids in fixed-width packed files.

Documents are encoded in ascending order of id and written as Parquet files of
blocks. A block holds the ids of some whole documents, each id in as few bits as
the vocabulary needs, and says where each document begins. Id k of a block thus
lies at bit k x width: any run of ids can be unpacked alone, with numpy, and
Parquet's statistics of the first and last document let a reader skip blocks.

Spark commits the files, so lost executors and repeated tasks leave no parts
behind. A block knows how many ids its task wrote before it; the tasks' totals, one
row for each task and so small enough to broadcast, give the place of every
document in the whole stream of ids.

Defined results: a null text is encoded as an empty one, to the end id alone. Rows
without an id come first. Rows that share an id are ordered by text and all
written. Columns other than the id and the text are left out, whatever their names.
"""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from barlake.llm.held import held
from barlake.llm.pieces import PieceTable
from barlake.llm.words import slices
from barlake.workspace import run_folder

BLOCK_BYTES = 1 << 20
BLOCKS = (
    "part int, ids_before long, width int, n_ids long, first_doc long, last_doc long, "
    "doc_ids array<long>, begins array<int>, packed binary"
)


def pack(ids: np.ndarray, width: int) -> bytes:
    """The lowest `width` bits of each id, one after the other."""
    bits = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, count=width, bitorder="little")
    return np.packbits(bits, bitorder="little").tobytes()


def unpack(packed: bytes, width: int, begin: int, end: int) -> np.ndarray:
    """Ids `begin` to `end` of a packed block, without reading the others."""
    first = begin * width // 8
    raw = np.frombuffer(packed, np.uint8, -(-end * width // 8) - first, first)
    skip = begin * width - first * 8
    bits = np.unpackbits(raw, bitorder="little")[skip : skip + (end - begin) * width].reshape(-1, width)
    out = np.zeros((end - begin, 4), np.uint8)
    part = np.packbits(bits, axis=1, bitorder="little")
    out[:, : part.shape[1]] = part
    return out.view("<u4").ravel()


def _table(vocabulary: str) -> tuple[PieceTable, int]:
    """The pieces that a worker process has encoded, which its later tasks use too, and the highest id."""
    tokenizer = Tokenizer.from_str(vocabulary)
    special = [t.content for t in tokenizer.get_added_tokens_decoder().values()]
    table = PieceTable(lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)], special)
    return table, max(tokenizer.get_vocab().values())


def write_packed(docs: DataFrame, vocabulary: str, path: str, end_id: int) -> None:
    """Encode whole texts with the tokenizer file `vocabulary`, add `end_id` to each, and write them to `path`."""
    with open(vocabulary, encoding="utf-8") as file:
        spread = docs.sparkSession.sparkContext.broadcast(file.read())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table, highest = held(_table, spread.value)
        width = max(1, max(highest, end_id).bit_length())
        part = TaskContext.get().partitionId()
        ids_before = 0
        for batch in slices(batches, size=BLOCK_BYTES):
            ids, begins = table.encode_texts(batch.column("text"))
            ids = np.insert(ids, begins[1:], end_id)
            begins = begins + np.arange(len(begins))
            keys = batch.column("doc_id").to_pylist()
            row = [part, ids_before, width, len(ids), keys[0], keys[-1], keys, begins[:-1].tolist(), pack(ids, width)]
            yield pa.RecordBatch.from_pylist([dict(zip(names, row, strict=True))], schema)
            ids_before += len(ids)

    names = [x.split()[0] for x in BLOCKS.split(", ")]
    kinds = [pa.int32(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.list_(pa.int64()), pa.list_(pa.int32()), pa.binary()]
    schema = pa.schema(list(zip(names, kinds, strict=True)))
    ordered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(encode, BLOCKS).write.parquet(path)


def read_packed(spark: SparkSession, path: str, columns: str, use: Callable[[np.ndarray], list]) -> DataFrame:
    """doc_id, start (ids of all documents before it), and what `use` makes of the ids of each document, named by `columns`."""
    blocks = spark.read.parquet(path)
    totals = blocks.groupBy("part").agg(F.sum("n_ids").alias("n"))
    before = totals.select("part", (F.sum("n").over(Window.orderBy("part")) - F.col("n")).alias("before"))
    placed = blocks.join(F.broadcast(before), "part").withColumn("start", F.col("before") + F.col("ids_before"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in (r for i in range(len(batch)) for r in batch.slice(i, 1).to_pylist()):
                begins = [*row["begins"], row["n_ids"]]
                ids = unpack(row["packed"], row["width"], 0, row["n_ids"])
                found = [use(ids[a:b]) for a, b in zip(begins, begins[1:], strict=False)]
                starts = pa.array(np.array(begins[:-1], np.int64) + row["start"])
                made = [pa.array(x, pa.int64()) for x in zip(*found, strict=True)]
                yield pa.record_batch([pa.array(row["doc_ids"], pa.int64()), starts, *made], names)

    names = ["doc_id", "start", *columns.split()]
    wanted = placed.select("start", "width", "n_ids", "doc_ids", "begins", "packed")
    return wanted.mapInArrow(read, ", ".join(f"{n} long" for n in names))


def packed_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Write every document's ids to packed files, read them back and return the place, number and checksum of each document's."""
    path = run_folder(spark, "packed-ids")
    vocabulary = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    write_packed(spark.read.parquet(f"{sf_dir}/documents.parquet"), vocabulary, path, end_id=1)
    return read_packed(spark, path, "n_tokens ids_crc32", lambda ids: [len(ids), zlib.crc32(ids.tobytes())])
