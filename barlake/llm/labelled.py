"""Bounded samples of labelled documents, for fitting classifiers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def held_out(doc_id: str, folds: int, fold: int = 0):
    """Whether a document belongs to the fold kept for measuring: crc32 of its id as text, modulo `folds`."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string")) % folds == fold, F.lit(False))


def labelled_sample(docs: DataFrame, labels: DataFrame, label: str, limit: int, max_chars: int) -> DataFrame:
    """Texts with their label and weight: about limit / 2 documents of each class, or all if there are fewer.

    Documents are drawn by a hash of their id, so reruns agree. A document of a
    class that was thinned stands for several, as its weight says. Texts of more
    than `max_chars` characters and rows without id, text or label take no part;
    a document marked by any of its labels counts as marked. The drawn ids are
    bounded by `limit`, so they can be broadcast and no text is shuffled.
    """
    marks = (
        labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
        .groupBy(F.col("doc_id").cast("long").alias("doc_id"))
        .agg(F.max(F.col(label).cast("int")).alias("label"))
    )
    shares = {r["label"]: min(1.0, limit / 2 / r["count"]) for r in marks.groupBy("label").count().collect()}
    share = F.coalesce(*[F.when(F.col("label") == k, F.lit(v)) for k, v in shares.items()], F.lit(1.0))
    drawn = marks.withColumn("share", share).where(F.pmod(F.xxhash64("doc_id"), F.lit(1 << 30)) < F.col("share") * (1 << 30))
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where(F.length("text") <= max_chars)
    return texts.join(F.broadcast(drawn), "doc_id").select("text", "label", (1 / F.col("share")).alias("weight"))
