"""Mix sources to target shares of words, by Pareto order sampling.

Sources share all words by weight; none may hold more than `CAP` times its own
words, and what exceeds that is shared again among the others. A source's target
over its size is the number of copies that its documents have on average: the whole
part is certain for each, and the rest is filled by one copy more of some of them.

Longer documents are likelier to get that copy, as they teach more context for each
text that is repeated or left out. The probability grows with the length to the power
`LENGTH_POWER`, in steps of doubled length. Where it would pass 1 the copy is certain,
and the others share what is left. Each document draws a random number and is ranked by
its odds over the odds of its probability. The lowest ranks are taken until the source's
missing words are filled, so its total is met to within half a document rather than on
average, and each document is still taken about as often as its probability says.

No task sorts a source: ranks are summed in ranges of about `RANGE` documents, and
only the range in which the target is reached is ordered. Everything is DataFrame
functions.

Random numbers are hashes of id, source and text, so reruns agree and rows that
repeat entirely share a fate. Defined results: a null or empty text has size 0 and
the odds of a text of one word, or no copies where the whole source is empty. Null
is a source of its own, the last. All columns of the documents stay in `mixed`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.workspace import run_folder

WEIGHTS = (5, 2, 1)
CAP = 3
RANGE = 1000
LENGTH_POWER = 0.5
WORD = r"[^\x20\x09-\x0D]+"


def measured(row: str) -> list[Column]:
    """Source, size in words and random number between 0 and 1 of the document in the struct column `row`."""
    draw = F.xxhash64(f"{row}.doc_id", f"{row}.source", f"{row}.text")
    return [
        F.col(f"{row}.source").cast("string").alias("source"),
        F.coalesce(F.regexp_count(f"{row}.text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ((F.pmod(draw, F.lit(1 << 50)) + 0.5) / float(1 << 50)).alias("draw"),
    ]


def source_targets(sizes: DataFrame, weights: tuple[int, ...] = WEIGHTS, cap: int = CAP) -> DataFrame:
    """For each source of `sizes` (source, size): its documents, words, target and copies of each document."""
    sums = sizes.groupBy("source").agg(F.count(F.lit(1)).alias("n_docs"), F.sum("size").alias("source_size"))
    turn = (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % len(weights)
    weighted = sums.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn + 1))
    everything = Window.partitionBy()
    # Sources fill up in order of this ratio. The level at which all words are placed is the highest
    # that is reached when those before are full and the rest share what is left.
    fills = Window.orderBy(cap * F.col("source_size") / F.col("weight"), F.asc_nulls_last("source"))
    full_before = F.sum(cap * F.col("source_size")).over(fills) - cap * F.col("source_size")
    weight_left = F.sum("weight").over(everything) - F.sum("weight").over(fills) + F.col("weight")
    levels = weighted.withColumn("level", (F.sum("source_size").over(everything) - full_before) / weight_left)
    target = F.least(cap * F.col("source_size").cast("double"), F.col("weight") * F.max("level").over(everything))
    rate = F.when(F.col("source_size") > 0, F.least(target / F.col("source_size"), F.lit(float(cap)))).otherwise(0.0)
    return levels.select("source", "n_docs", "source_size", target.alias("target"), rate.alias("rate"))


def _doublings() -> Column:
    """Binary digits of the size: one more for each doubling of the length."""
    return F.length(F.bin("size"))


def copy_chances(sizes: DataFrame, targets: DataFrame, power: float = LENGTH_POWER) -> DataFrame:
    """For each source and length: the source's `targets`, certain copies, missing words and the chance of one copy more.

    The chances of a source times the words that they stand for add up to its missing
    words. A `power` of 0 gives all its documents the same chance.
    """
    lengths = sizes.groupBy(F.col("source").alias("of"), _doublings().alias("doublings")).agg(F.sum("size").alias("words"))
    known = lengths.join(targets, F.col("source").eqNullSafe(F.col("of"))).drop("source")
    known = known.withColumn("missing", (F.col("rate") - F.floor("rate")) * F.col("source_size"))
    liking = F.pow(F.lit(2.0), power * F.col("doublings"))
    longest_first = Window.partitionBy("of").orderBy(F.desc("doublings"))
    certain = F.coalesce(F.sum("words").over(longest_first.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    others = F.sum(F.col("words") * liking).over(longest_first.rowsBetween(0, Window.unboundedFollowing))
    levels = known.withColumn("level", F.try_divide(F.col("missing") - certain, others))
    level = F.coalesce(F.max("level").over(Window.partitionBy("of")), F.lit(0.0))
    chance = F.least(F.lit(1.0), level * liking).alias("chance")
    return levels.select("of", "doublings", "n_docs", "source_size", "target", F.floor("rate").alias("certain"), "missing", chance)


def ranked(sizes: DataFrame, chances: DataFrame) -> DataFrame:
    """`sizes` with their row of `chances` and `place`, the rank between 0 and 1; null where no copy is missing."""
    odds = F.col("draw") / (1 - F.col("draw")) * (1 - F.col("chance")) / F.col("chance")
    found = sizes.join(chances, F.col("source").eqNullSafe(F.col("of")) & (_doublings() == F.col("doublings"))).drop("of")
    return found.withColumn("place", F.when(F.col("chance") > 0, odds / (1 + odds)))


def _range() -> Column:
    return F.floor(F.col("place") * F.ceil(F.col("n_docs") / RANGE))


def sampling_cuts(placed: DataFrame) -> DataFrame:
    """For each source of `placed` with missing words: `cut`, the highest place that gets one copy more."""
    placed = placed.where("missing > 0 AND place IS NOT NULL")
    ranges = placed.groupBy("source", _range().alias("range"), "missing").agg(F.sum("size").alias("words"))
    filled = F.sum("words").over(Window.partitionBy("source").orderBy("range"))
    ranges = ranges.withColumn("before", filled - F.col("words")).where("before < missing AND before + words >= missing")
    last = ranges.select(F.col("source").alias("in_source"), F.col("range").alias("in_range"), "before")
    edge = placed.join(last, F.col("source").eqNullSafe(F.col("in_source")) & (_range() == F.col("in_range")))
    order = Window.partitionBy("source").orderBy("place").rangeBetween(Window.unboundedPreceding, 0)
    taken = edge.withColumn("reached", F.col("before") + F.sum("size").over(order))
    inside = F.when(F.col("reached") - F.col("size") / 2 <= F.col("missing"), F.col("place"))
    # Where not even the edge's first document fits, everything before the edge is taken.
    start = F.min(F.col("in_range") / F.ceil(F.col("n_docs") / RANGE))
    return taken.groupBy(F.col("source").alias("cut_of")).agg(F.coalesce(F.max(inside), start).alias("cut"))


def measured_mix(docs: DataFrame) -> tuple[DataFrame, DataFrame]:
    """doc_id, source, size and draw of all documents, and the chances and cuts that decide about their copies.

    Both are written to the shared folder: several steps read the sizes, and Spark
    knows how small the cuts are before it chooses how to join them.
    """
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "source-mix")
    docs.select(F.struct("doc_id", "source", "text").alias("row")).select("row.doc_id", *measured("row")).write.parquet(f"{path}/sizes")
    sizes = spark.read.parquet(f"{path}/sizes")
    copy_chances(sizes, source_targets(sizes)).write.parquet(f"{path}/chances")
    chances = spark.read.parquet(f"{path}/chances")
    cuts = sampling_cuts(ranked(sizes, chances))
    chances.join(cuts, F.col("of").eqNullSafe(F.col("cut_of")), "left").drop("cut_of").write.parquet(f"{path}/cuts")
    return sizes, spark.read.parquet(f"{path}/cuts")


def copies() -> Column:
    """How many copies the mix takes of a document that `ranked` has placed."""
    return (F.col("certain") + F.coalesce((F.col("place") <= F.col("cut")).cast("long"), F.lit(0))).alias("copies")


def mixed(docs: DataFrame) -> DataFrame:
    """The documents that the mix takes, each as often as it takes them, with their own columns."""
    _, cuts = measured_mix(docs)
    rows = docs.select(F.struct("*").alias("row")).select("row", *measured("row"))
    taken = ranked(rows, cuts).select("row", copies())
    return taken.select("row", F.explode(F.array_repeat(F.lit(0), F.col("copies").cast("int")))).select("row.*")


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """How many words of every document the mix of all sources takes."""
    found = ranked(*measured_mix(spark.read.parquet(f"{sf_dir}/documents.parquet")))
    found = found.select("doc_id", "size", "source_size", "target", "chance", copies())
    return found.withColumn("taken", F.col("size") * F.col("copies"))
