"""URL filter: listed hosts and paths first, then a ratio of character language models.

URLs that a rule allows or blocks train two Markov models of their characters.
Each mixes orders 0 to 5: a longer context counts as far as it was seen and
leaves the rest to the shorter one. A URL without a rule is judged by the
difference of its log-likelihoods per character, against a threshold that
separates ruled URLs best which the models were not trained on.

Counts cover all ruled URLs. They stay in Spark tables keyed by the characters
themselves, so the models grow with the URLs and no two contexts share a count.
URLs are dealt into blocks; each block asks the tables once for every string of
characters that it has, so strings which most URLs share are no burden.

Defined results: a null URL, or one without `://`, has an empty host and path and no
rule. A null or empty URL is allowed; so is every unruled URL where no ruled URL was
allowed or none blocked. Repeated rows are judged alike. Columns other than the
id and the URL are left out, whatever their names.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.words import slices, utf8
from barlake.workspace import run_folder

#: Rules as (host and path, verdict). A host stands for its subdomains too; the longest rule that fits wins.
RULES = [
    ("com/", "allow"),
    ("example.com/en/", "block"),
    ("www.example.com/en/", "allow"),
    ("net/es/", "block"),
    ("net/fr/", "block"),
]
ORDERS, TRUST = 6, 4.0
#: Bits of a character in a string of them: a byte plus 1, or 0 before the URL's begin.
SYMBOL = 9
#: A block has at most 2 to this power URLs.
BLOCK_BITS = 12
#: Width of the steps in which thresholds are tried.
STEP = 0.02


def host_of(url: str) -> Column:
    """What stands between the first `://` and the next `/`, `?` or `#`, with A to Z in lower case."""
    return F.translate(F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def path_of(url: str) -> Column:
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def rule_of(host: str, path: str, rules: list[tuple[str, str]]) -> Column:
    """The longest rule that fits, as a struct of the rule and its verdict; null if none does."""
    fits = F.lit(None).cast("struct<rule: string, verdict: string>")
    for rule, verdict in sorted(rules, key=lambda r: len(r[0])):
        name, _, rest = rule.partition("/")
        fit = ((F.col(host) == name) | F.col(host).endswith("." + name)) & F.col(path).startswith("/" + rest)
        fits = F.when(fit, F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(fits)
    return fits


def _strings(urls: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Every character with those before it, `ORDERS` in all and the character itself in the lowest bits; each one's URL."""
    data, offsets = utf8(urls)
    raw = data[offsets[0] : offsets[-1]].astype(np.int64) + 1
    rows = np.repeat(np.arange(len(urls)), np.diff(offsets))
    place = np.arange(len(raw)) - (offsets[:-1] - offsets[0])[rows]
    strings = raw.copy()
    for k in range(1, ORDERS):
        before = np.zeros_like(raw)
        before[k:] = raw[:-k]
        strings |= np.where(place >= k, before, 0) << (SYMBOL * k)
    return strings, rows


def _count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slices(batches, "url"):
        strings, rows = _strings(batch.column("url"))
        blocks, classes = (np.asarray(batch.column(c))[rows] for c in ("block", "class"))
        for block in np.unique(blocks):
            mine = blocks == block
            found, at = np.unique(strings[mine], return_inverse=True)
            counts = [np.bincount(at[classes[mine] == k], minlength=len(found)) for k in (0, 1)]
            yield pa.record_batch([pa.array(x) for x in (np.full(len(found), block), found, *counts)], ["block", "string", "n0", "n1"])


def string_ratios(strings: DataFrame) -> DataFrame:
    """For every string of `strings` (string, n0, n1): how much likelier its last character is in class 1 than in class 0, in nats.

    Goes from the shortest context to the longest. Strings are distinct at each
    order, so no context and no shorter string has more rows than there are bytes.
    """
    shorter = None
    for k in range(ORDERS):
        string = F.col("string").bitwiseAND(F.lit((1 << SYMBOL * (k + 1)) - 1))
        counts = strings.groupBy(string.alias("string")).agg(F.sum("n0").alias("n0"), F.sum("n1").alias("n1"))
        context = Window.partitionBy(F.shiftright("string", SYMBOL))
        seen = counts.select("string", "n0", "n1", F.sum("n0").over(context).alias("of0"), F.sum("n1").over(context).alias("of1"))
        if shorter is None:
            seen = seen.withColumns({"p0": F.lit(1 / 256), "p1": F.lit(1 / 256)})
        else:
            seen = seen.withColumn("end", F.col("string").bitwiseAND(F.lit((1 << SYMBOL * k) - 1))).join(shorter.withColumnRenamed("string", "end"), "end")
        chances = [((F.col(f"n{c}") + TRUST * F.col(f"p{c}")) / (F.col(f"of{c}") + TRUST)).alias(f"p{c}") for c in (0, 1)]
        shorter = seen.select("string", *chances)
    return shorter.select("string", (F.log("p1") - F.log("p0")).alias("nats"))


def _score(urls: pa.Table, known: pa.Table) -> pa.Table:
    """The rows of a block with their column `ratio` filled: the mean of their characters' ratios."""
    strings, nats = (known.column(c).to_numpy() for c in ("string", "nats"))
    order = np.argsort(strings)
    strings, nats, ratios = strings[order], nats[order], [np.zeros(0)]
    for batch in slices(iter(urls.to_batches()), "url"):
        mine, rows = _strings(batch.column("url"))
        sums = np.bincount(rows, nats[np.searchsorted(strings, mine)], len(batch))
        ratios.append(sums / np.maximum(np.bincount(rows, minlength=len(batch)), 1))
    return urls.set_column(urls.schema.get_field_index("ratio"), "ratio", pa.array(np.concatenate(ratios)))


def best_threshold(scored: DataFrame) -> float:
    """The ratio that separates the classes best, both counting alike."""
    steps = scored.groupBy(F.floor(F.col("ratio") / STEP).alias("step"), "class").count().toPandas()
    table = steps.pivot_table(index="step", columns="class", values="count", fill_value=0).sort_index()
    if len(table.columns) < 2:
        return 0.0
    below = (table / table.sum()).cumsum()
    gain = below[0] - below[1]
    at = gain[gain == gain.max()].index
    return float((at[len(at) // 2] + 1) * STEP)


def filter_urls(pages: DataFrame, rules: list[tuple[str, str]], key: str = "page_id") -> DataFrame:
    """key, host, path, rule, verdict and ratio of every row of `pages` (key, url)."""
    spark, folder = pages.sparkSession, run_folder(pages.sparkSession, "url-filter")

    def kept(table: DataFrame, name: str) -> DataFrame:
        table.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    block = F.shiftright(F.monotonically_increasing_id(), BLOCK_BITS).alias("block")
    parts = pages.select(F.col(key), "url", host_of("url").alias("host"), path_of("url").alias("path"), block)
    ruled = kept(parts.withColumn("ruling", rule_of("host", "path", rules)).withColumn("ratio", F.lit(0.0)), "ruled")
    kind = (F.col("ruling.verdict") == "allow").cast("int")
    apart = F.pmod(F.xxhash64("url"), F.lit(5)) == 0
    learned = ruled.select("block", "url", F.coalesce(F.when(~apart, kind), F.lit(-1)).alias("class"))
    strings = kept(learned.mapInArrow(_count, "block long, string long, n0 long, n1 long"), "strings")
    judged, threshold = ruled, 0.0
    if all(strings.agg(F.sum("n0"), F.sum("n1")).first()):
        known = strings.select("block", "string").join(string_ratios(strings), "string")
        judged = kept(ruled.groupBy("block").cogroup(known.groupBy("block")).applyInArrow(_score, ruled.schema), "judged")
        threshold = best_threshold(judged.where(apart & F.col("ruling").isNotNull()).select("ratio", kind.alias("class")))
    allowed = (F.col("ratio") >= threshold) | (F.coalesce("url", F.lit("")) == "")
    verdict = F.coalesce("ruling.verdict", F.when(allowed, "allow").otherwise("block"))
    return judged.select(key, "host", "path", F.col("ruling.rule").alias("rule"), verdict.alias("verdict"), "ratio")


def page_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Allow or block every crawled page by its URL."""
    return filter_urls(spark.read.parquet(f"{sf_dir}/pages.parquet"), RULES)
