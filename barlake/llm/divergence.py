"""How the sources of a corpus differ in their use of words, language by language.

Each language has a vocabulary of the terms in at least `LEAST_DOCUMENTS` of its
documents. Every source gets a smoothed share for each term, in billionths. The audit
says how far a source's shares are from those of every other source of the language,
and which terms it uses more than the language as a whole.

The vocabulary is numbered in byte order and built into minimal acyclic transducers, one
for each `PART_TERMS` terms. The texts are then streamed through these: a word's path
says whether it is kept and gives its ordinal. So all later counting, joining and
breaking of ties works on whole numbers instead of strings. A pass over the texts takes
`PASS_PARTS` parts to the tasks, which bounds what is broadcast; a larger vocabulary
takes more passes.

Terms are runs of ASCII letters and of all characters beyond ASCII; only A to Z are
lower-cased. All arithmetic is on whole numbers and exact.

Defined results: null texts, languages and sources count as empty ones. A source without
a kept term has the share that smoothing gives to each term, and is compared like any
other. Where a language has no kept term, all its sources differ by 0. Repeated rows are
documents of their own. Other columns are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.transducer import Transducer, build_transducer, follow
from barlake.llm.words import slices, utf8, words_of
from barlake.workspace import run_folder

LEAST_DOCUMENTS, TOP_TERMS = 3, 200
PART_TERMS, PASS_PARTS = 500_000, 16
#: Terms that one task compares at a time, and the most shares that it holds at once.
BLOCK, MOST_SHARES = 8192, 1 << 21
#: Bits for the ordinal in a number that also holds the group.
ORDINAL_BITS = 40
NON_LETTER = np.array([b < 128 and not chr(b).isalpha() for b in range(256)])
MACHINE = "part long, keys binary, targets binary, adds binary, final binary, start int"


def _distinct(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """For each word of `texts` its row and the number of its term, and all different terms."""
    texts = pc.ascii_lower(texts)
    words = words_of(texts, NON_LETTER)
    _, firsts, which = np.unique(words.hashes, return_index=True, return_inverse=True)
    begins, lengths = words.begins[firsts], words.ends[firsts] - words.begins[firsts]
    offsets = np.concatenate([[0], np.cumsum(lengths)])
    data = utf8(texts)[0][np.arange(offsets[-1]) + np.repeat(begins - offsets[:-1], lengths)]
    terms = pa.LargeStringArray.from_buffers(len(firsts), pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)).cast(pa.string())
    return np.repeat(np.arange(len(texts)), np.diff(words.rows)), which, terms


class Tally:
    """Sums by whole-number key, added up whenever `most` rows are waiting."""

    def __init__(self, most: int = 1 << 21):
        self.most, self.rows, self.parts = most, 0, []

    def add(self, keys: np.ndarray, n: np.ndarray) -> None:
        self.parts.append((keys, n))
        self.rows += len(keys)
        if self.rows > self.most:
            keys, n = self._added_up()
            # What is left after adding up may itself be large, so the next limit lies above it.
            self.parts, self.rows, self.most = [(keys, n)], len(keys), max(self.most, 2 * len(keys))

    def _added_up(self) -> tuple[np.ndarray, np.ndarray]:
        keys, n = (np.concatenate([np.zeros(0, np.int64), *(p[k] for p in self.parts)]) for k in (0, 1))
        order = np.argsort(keys, kind="stable")
        keys, n = keys[order], n[order]
        firsts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[: len(keys)])
        return keys[firsts], np.add.reduceat(n, firsts) if len(firsts) else n

    def totals(self, rows: int = 1 << 18) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        keys, n = self._added_up()
        for low in range(0, len(keys), rows):
            yield keys[low : low + rows], n[low : low + rows]


def _coded(column: pa.Array) -> tuple[np.ndarray, pa.Array]:
    coded = column.dictionary_encode()
    return coded.indices.to_numpy(), coded.dictionary


def kept_terms(docs: DataFrame, least: int = LEAST_DOCUMENTS) -> DataFrame:
    """lang and term of every term in at least `least` documents of the language."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, which, terms = _distinct(batch.column("text"))
            lang, langs = _coded(batch.column("lang"))
            term, row = np.divmod(np.unique(which * len(batch) + rows), len(batch))
            cells, n = np.unique(term * len(langs) + lang[row], return_counts=True)
            term, lang = np.divmod(cells, max(len(langs), 1))
            yield pa.record_batch([langs.take(pa.array(lang)), terms.take(pa.array(term)), pa.array(n)], ["lang", "term", "n"])

    found = docs.select("lang", "text").mapInArrow(count, "lang string, term string, n long")
    return found.groupBy("lang", "term").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select("lang", "term")


def numbered(terms: DataFrame, path: str) -> DataFrame:
    """`terms` (lang, term) with their ordinals in byte order of language and term, over all languages."""
    spark = terms.sparkSession
    terms.write.parquet(f"{path}/kept")
    ordered = spark.read.parquet(f"{path}/kept").repartitionByRange("lang", "term").sortWithinPartitions("lang", "term")
    ordered.select("*", F.spark_partition_id().alias("slice"), F.monotonically_increasing_id().alias("place")).write.parquet(f"{path}/ordered")
    placed = spark.read.parquet(f"{path}/ordered")
    starts = placed.groupBy("slice").agg(F.count(F.lit(1)).alias("n"), F.min("place").alias("first"))
    before = F.sum("n").over(Window.orderBy("slice")) - F.col("n")
    moved = starts.select("slice", (before - F.col("first")).alias("moved"))
    return placed.join(F.broadcast(moved), "slice").select("lang", "term", (F.col("place") + F.col("moved")).alias("ordinal"))


def transducers(vocabulary: DataFrame) -> DataFrame:
    """One transducer for each `PART_TERMS` ordinals, over strings of language, a zero byte and term."""

    def build(table: pa.Table) -> pa.Table:
        table = table.sort_by("ordinal").combine_chunks()
        strings = pc.binary_join_element_wise(table["lang"], table["term"], "\0").combine_chunks()
        machine = build_transducer(*utf8(strings))
        row = {"part": table["part"][0].as_py()} | {k: v if k == "start" else v.tobytes() for k, v in machine._asdict().items()}
        return pa.Table.from_pylist([row], pa.schema([("part", pa.int64()), *[(k, pa.binary()) for k in machine._fields[:-1]], ("start", pa.int32())]))

    return vocabulary.withColumn("part", F.expr(f"ordinal div {PART_TERMS}")).groupBy("part").applyInArrow(build, MACHINE)


def _machine(row) -> tuple[int, Transducer]:
    kinds = {"keys": np.int64, "targets": np.int32, "adds": np.int64, "final": bool}
    return row["part"] * PART_TERMS, Transducer(*(np.frombuffer(row[k], kind) for k, kind in kinds.items()), row["start"])


def recounted(docs: DataFrame, machines: DataFrame, path: str) -> DataFrame:
    """lang, source, ordinal and n, the occurrences there of every kept term, from texts streamed through the transducers."""
    spark = docs.sparkSession
    parts = machines.agg(F.coalesce(F.max("part") + 1, F.lit(0))).first()[0]

    def count(held, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers: dict[tuple[str, str], int] = {}
        tally = Tally()
        for batch in slices(batches):
            rows, which, terms = _distinct(batch.column("text"))
            (lang, langs), (source, sources) = _coded(batch.column("lang")), _coded(batch.column("source"))
            cells, n = np.unique((which * len(langs) + lang[rows]) * len(sources) + source[rows], return_counts=True)
            # A term of several sources is looked up once for each language.
            asked, place = np.unique(cells // max(len(sources), 1), return_inverse=True)
            term, of = np.divmod(asked, max(len(langs), 1))
            data, ends = utf8(terms)
            names, borders = utf8(pc.binary_join_element_wise(langs, "", "\0"))
            pairs = [(a, b) for a in langs.to_pylist() for b in sources.to_pylist()]
            group = np.array([numbers.setdefault(p, len(numbers)) for p in pairs], np.int64)[of[place] * len(sources) + cells % max(len(sources), 1)]
            for first, machine in held.value:
                states, before = follow(machine, names, borders[:-1], borders[1:])
                states, ordinals = follow(machine, data, ends[term], ends[term + 1], states[of], before[of])
                kept = (machine.final[states] & (states >= 0))[place]
                tally.add((group[kept] << ORDINAL_BITS) + ordinals[place][kept] + first, n[kept])
        langs, sources = (pa.array([p[k] for p in numbers], pa.string()) for k in (0, 1))
        for keys, n in tally.totals():
            of, ordinal = pa.array(keys >> ORDINAL_BITS), pa.array(keys & ((1 << ORDINAL_BITS) - 1))
            yield pa.record_batch([langs.take(of), sources.take(of), ordinal, pa.array(n)], ["lang", "source", "ordinal", "n"])

    for low in range(0, max(parts, 1), PASS_PARTS):
        held = spark.sparkContext.broadcast([_machine(r) for r in machines.where(F.col("part").between(low, low + PASS_PARTS - 1)).collect()])
        found = docs.select("lang", "source", "text").mapInArrow(lambda x, held=held: count(held, x), "lang string, source string, ordinal long, n long")
        found.groupBy("lang", "source", "ordinal").agg(F.sum("n").alias("n")).write.parquet(f"{path}/pass={low}")
        held.unpersist()
    return spark.read.parquet(path).drop("pass")


def share(n: str, total: str, terms: str) -> Column:
    """The smoothed share in billionths, from decimals of 38 digits."""
    return F.expr(f"1 + (1000000000 * CAST({n} + 1 AS DECIMAL(20, 0))) div CAST({total} + {terms} AS DECIMAL(20, 0))")


def pair_distances(groups: DataFrame, shares: DataFrame) -> DataFrame:
    """lang, source, item (another source of the language) and value, how far the source's shares are from the item's.

    `groups` has lang, source, absent (the share of a term that the source lacks), and
    first and last, the language's ordinals; `shares` has lang, source, ordinal and p.
    """

    def compare(sources: pa.Table, found: pa.Table) -> pa.Table:
        names = sources["source"].combine_chunks()
        ordinals, column = np.unique(found["ordinal"].to_numpy(), return_inverse=True)
        row = pc.index_in(found["source"], names).to_numpy()
        p, absent = found["p"].to_numpy(), sources["absent"].to_numpy()
        sums, wide = np.zeros((len(names), len(names)), np.int64), max(1, MOST_SHARES // len(names))
        for low in range(0, len(ordinals), wide):
            inside = (column >= low) & (column < low + wide)
            table = np.repeat(absent[:, None], min(wide, len(ordinals) - low), axis=1)
            table[row[inside], column[inside] - low] = p[inside]
            for k in range(len(names)):
                sums[k] += ((table[k] - table) ** 2 // table).sum(axis=1)
        one, other = np.nonzero(~np.eye(len(names), dtype=bool))
        lang = pa.repeat(sources["lang"][0], len(one))
        return pa.table([lang, names.take(pa.array(one)), names.take(pa.array(other)), pa.array(sums[one, other])], ["lang", "source", "item", "value"])

    block = F.explode(F.sequence(F.expr(f"first div {BLOCK}"), F.expr(f"last div {BLOCK}"))).alias("block")
    here = groups.select("lang", "source", "absent", block).groupBy("lang", "block")
    there = shares.select("lang", "source", "ordinal", "p", F.expr(f"ordinal div {BLOCK}").alias("block")).groupBy("lang", "block")
    parts = here.cogroup(there).applyInArrow(compare, "lang string, source string, item string, value long")
    return parts.groupBy("lang", "source", "item").agg(F.sum("value").alias("value"))


def divergence_audit(docs: DataFrame, top: int = TOP_TERMS) -> DataFrame:
    """lang, source, part, item, value and rank: distances to all other sources (`pair`) and the `top` overused terms (`term`)."""
    spark, path = docs.sparkSession, run_folder(docs.sparkSession, "source-divergence")
    docs = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    numbered(kept_terms(docs), f"{path}/terms").write.parquet(f"{path}/vocabulary")
    vocabulary = spark.read.parquet(f"{path}/vocabulary")
    transducers(vocabulary).write.parquet(f"{path}/transducers")
    counts = recounted(docs, spark.read.parquet(f"{path}/transducers"), f"{path}/counts")

    sizes = vocabulary.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.min("ordinal").alias("first"), F.max("ordinal").alias("last"))
    totals = counts.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    groups = docs.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms", "first", "last"]).withColumn("lang_total", F.sum("total").over(Window.partitionBy("lang")))
    groups.withColumn("absent", F.when(F.col("terms") > 0, share("0", "total", "terms")).otherwise(1)).write.parquet(f"{path}/groups")
    groups = spark.read.parquet(f"{path}/groups")

    whole = F.sum("n").over(Window.partitionBy("ordinal"))
    known = counts.withColumn("lang_n", whole).join(groups, ["lang", "source"])
    shares = known.select("lang", "source", "ordinal", share("n", "total", "terms").alias("p"), share("lang_n", "lang_total", "terms").alias("q"))
    ahead = shares.where("p > q").select("lang", "source", "ordinal", F.expr("(p - q) * (p - q) div q").alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.desc("value"), "ordinal")
    terms = ahead.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top).join(vocabulary.select("ordinal", "term"), "ordinal")
    pairs = pair_distances(groups, shares)
    ranked = pairs.withColumn("rank", F.row_number().over(Window.partitionBy("lang", "source").orderBy(F.desc("value"), "item")))
    return ranked.select("lang", "source", F.lit("pair").alias("part"), "item", "value", "rank").union(
        terms.select("lang", "source", F.lit("term"), "term", "value", "rank")
    )


def source_divergence(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Audit all documents."""
    return divergence_audit(spark.read.parquet(f"{sf_dir}/documents.parquet"))
