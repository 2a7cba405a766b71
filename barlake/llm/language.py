"""Language identification by cross-parsing entropy.

For each language, labelled text is indexed in a suffix automaton. A text is
then parsed, from left to right, into the longest phrases that occur in that
language's sample; the fewer phrases it takes, the closer the language. Phrase
counts are normalised by the sample's length, which is an estimate of the cross
entropy in bits per byte, and the language with the lowest estimate wins.

The automata work on UTF-8 bytes of lower-cased text, in which everything in
ASCII but letters counts as one separator, so no script needs a table of its
own. They are flat transition tables: all windows of a batch of texts step
through them together in numpy. A phrase that reaches a window's end goes on in the next.

The samples are bounded (`SAMPLE_BYTES` of at most `SAMPLE_TEXTS` texts per
language); every whole text is parsed. A sample takes a piece from a hashed
place of each text drawn, copies once, of a length that gives all of them room.

Defined results: a null text or one without letters is `und` with score 0; so is
every text if there is no labelled one. Equal estimates go to the first language
by name. Repeated rows are judged alike. Columns other than the id and the text
are left out, whatever their names.
"""

from __future__ import annotations

from array import array
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from barlake.llm.held import held
from barlake.llm.labelled import held_out
from barlake.llm.words import slices, utf8

SAMPLE_BYTES, SAMPLE_TEXTS = 40_000, 100
PARTS = 64
UNDETERMINED = "und"
WINDOW = 512
#: Bytes of text parsed at once; the parses take many times that in memory.
SLICE = 1 << 20
#: How fast a language's score falls with bits per byte above the best.
SHARPNESS = 8.0
#: A text is in none of the languages if it takes so many times the bits per byte of nearly all labelled texts.
#: Texts of fewer than `SHORT` bytes say too little to tell.
MARGIN, NEARLY_ALL, SHORT = 1.15, 0.995, 64
END = 1 << 30

#: Classes of bytes: 0 separates words, 1 to 26 are letters, the others are parts of longer characters.
CLASSES = np.zeros(256, np.uint8)
CLASSES[ord("a") : ord("z") + 1] = np.arange(1, 27)
CLASSES[128:] = np.arange(27, 155)


def even_cut(lengths: list[int], size: int) -> int:
    """The greatest length to which longer ones can be cut so that all of them fit into `size`."""
    for k, length in enumerate(sorted(lengths)):
        share = size // (len(lengths) - k)
        if length > share:
            return share
        size -= length
    return max(lengths)


def language_samples(docs: DataFrame, size: int = SAMPLE_BYTES, texts: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """For each value of `lang`, pieces of up to `texts` different labelled texts, drawn by a hash, of `size` bytes in all."""
    labelled = docs.where(F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")).select("lang", F.encode(F.lower("text"), "UTF-8").alias("text"))
    hashed = labelled.withColumn("hash", F.xxhash64("text"))
    order = Window.partitionBy("lang").orderBy("hash")
    single = hashed.groupBy("lang", "hash").agg(F.max(F.octet_length("text")).alias("bytes"))
    # The first of each of many parts of a language, then the first of these, so that no task ranks a whole language.
    in_part = Window.partitionBy("lang", F.pmod("hash", F.lit(PARTS))).orderBy("hash")
    single = single.withColumn("place", F.row_number().over(in_part)).where(F.col("place") <= texts)
    lengths: dict[str, dict[int, int]] = {}
    for r in single.withColumn("place", F.row_number().over(order)).where(F.col("place") <= texts).collect():
        lengths.setdefault(r["lang"], {})[r["hash"]] = r["bytes"] + 1
    drawn = [(lang, text, even_cut([*of.values()], size) - 1) for lang, of in lengths.items() for text in of]
    found = hashed.join(F.broadcast(docs.sparkSession.createDataFrame(drawn, "lang string, hash long, cut int")), ["lang", "hash"])
    begin = F.pmod("hash", F.greatest(F.octet_length("text") - F.col("cut"), F.lit(0)) + 1).cast("int") + 1
    pieces = found.select("lang", "hash", F.substr("text", begin, F.col("cut")).alias("piece")).groupBy("lang", "hash").agg(F.min("piece").alias("piece"))
    joined: dict[str, bytes] = {}
    for r in pieces.orderBy("lang", "hash").collect():
        joined[r["lang"]] = joined.get(r["lang"], b"") + bytes(r["piece"]) + b"\n"
    return joined


def suffix_automaton(symbols: bytes, width: int) -> np.ndarray:
    """Transitions of the automaton that accepts every substring of `symbols`, one row of `width` for each state; -1: none.

    They are entered into one flat array from the start: an object for each state would take many times the memory.
    """
    edges = array("i", [-1]) * (2 * max(len(symbols), 1) * width)
    link, length, last = array("i", [-1]), array("i", [0]), 0
    for c in symbols:
        state = len(link)
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and edges[at * width + c] < 0:
            edges[at * width + c] = state
            at = link[at]
        if at >= 0:
            to = edges[at * width + c]
            if length[to] == length[at] + 1:
                link[state] = to
            else:
                copy = len(link)
                edges[copy * width : (copy + 1) * width] = edges[to * width : (to + 1) * width]
                length.append(length[at] + 1)
                link.append(link[to])
                link[to] = link[state] = copy
                while at >= 0 and edges[at * width + c] == to:
                    edges[at * width + c] = copy
                    at = link[at]
        last = state
    return np.frombuffer(edges, np.int32, len(link) * width).reshape(-1, width)


def parsers(samples: tuple[bytes, ...]) -> tuple[np.ndarray, int, list[tuple[np.ndarray, float]]]:
    """Classes of bytes, their number, and for each sample its parsing table and the bits that a phrase takes.

    An entry of a parsing table is the place of the next state's row, with `END`
    added where the phrase ended before the symbol. The last column, which pads
    short windows, stays in the same state.
    """
    used = np.unique(CLASSES[np.frombuffer(b"".join(samples), np.uint8)])
    classes = np.full(256, len(used), np.int32)  # what no sample has
    for k, c in enumerate(used):
        classes[CLASSES == c] = k
    width, tables = len(used) + 2, []
    for sample in samples:
        states = suffix_automaton(classes[np.frombuffer(sample, np.uint8)].astype(np.uint8).tobytes(), width)
        # A symbol that the sample lacks is a phrase of its own, after which a state without ways on begins the next one.
        lost = len(states)
        fresh = (np.where(states[0] >= 0, states[0], lost) * width).astype(np.int32)
        table = np.empty((lost + 1, width), np.int32)
        np.multiply(states, width, out=table[:-1])
        table[-1] = -1
        np.copyto(table, fresh + END, where=table < 0)
        table[0] = fresh
        table[:, -1] = np.arange(len(table)) * width
        tables.append((table.ravel(), float(np.log2(max(len(sample), 2)))))
    return classes, width, tables


def _follow(table: np.ndarray, symbols: np.ndarray, before: np.ndarray, same: np.ndarray, entry: int) -> tuple[np.ndarray, int]:
    """Phrases that begin in each window, and the state after the last one.

    `symbols` has a column for each window; `before` is the number of the window that comes
    before it in its text, and windows marked in `same` continue the text of the one before.
    All windows are first parsed as if they began a text. Then each is parsed again from the
    state in which the one before ended, until both parses are in the same state, from where
    on they agree. Only if they never are does the next window need another turn.
    """
    steps, n = symbols.shape
    states, counts = np.zeros((steps + 1, n), np.int32), np.zeros((steps + 1, n), np.int32)
    for k, step in enumerate(symbols):
        at = table[states[k] + step]
        counts[k + 1] = counts[k] + (at >> 30)
        states[k + 1] = at & (END - 1)
    phrases, last = counts[-1].copy(), states[-1].copy()
    turn = np.flatnonzero(same)
    while len(turn):
        at = np.where(before[turn] >= 0, last[before[turn]], entry)
        found, alive, again = np.zeros(len(turn), np.int32), np.arange(len(turn)), []
        for k in range(steps + 1):
            met = at[alive] == states[k, turn[alive]]
            done = alive[met]
            phrases[turn[done]] = found[done] + counts[-1, turn[done]] - counts[k, turn[done]]
            # The parse from here on is the first one, so its last state holds again.
            again.append(turn[done][last[turn[done]] != states[-1, turn[done]]])
            last[turn[done]] = states[-1, turn[done]]
            alive = alive[~met]
            if k == steps or not len(alive):
                break
            moved = table[at[alive] + symbols[k, turn[alive]]]
            found[alive] += moved >> 30
            at[alive] = moved & (END - 1)
        phrases[turn[alive]] = found[alive]
        again.append(turn[alive][last[turn[alive]] != at[alive]])
        last[turn[alive]] = at[alive]
        turn = np.concatenate(again) + 1
        turn = turn[turn < n]
        turn = np.unique(turn[same[turn]])
    return phrases, int(last[-1])


def phrase_counts(texts: pa.Array, samples: tuple[bytes, ...]) -> np.ndarray:
    """The fewest phrases from each sample that write each whole text, cut greedily from left to right."""
    classes, width, tables = held(parsers, samples)
    data, offsets = utf8(texts)
    sizes = np.diff(offsets)
    windows = -(-sizes // WINDOW)
    rows = np.repeat(np.arange(len(texts)), windows)
    begins = offsets[rows] + (np.arange(len(rows)) - np.repeat(np.cumsum(windows) - windows, windows)) * WINDOW
    out = np.repeat((sizes > 0)[:, None], len(samples), axis=1).astype(np.int64)
    entries = [0] * len(samples)
    for low in range(0, len(rows), 4096):
        mine, begin = rows[low : low + 4096], begins[low : low + 4096]
        length = np.minimum(offsets[mine + 1] - begin, WINDOW)
        steps = np.arange(length.max())[:, None]
        symbols = classes[data[np.minimum(begin + steps, len(data) - 1)]]
        symbols[steps >= length] = width - 1
        same = begin > offsets[mine]
        for k, (table, _) in enumerate(tables):
            phrases, entries[k] = _follow(table, symbols, np.arange(-1, len(mine) - 1), same, entries[k])
            out[:, k] += np.bincount(mine, phrases, len(texts)).astype(np.int64)
    return out


def bits_per_byte(texts: pa.Array, samples: tuple[bytes, ...]) -> np.ndarray:
    """Estimated cross entropy of every text with every sample."""
    bits = [bits for _, bits in held(parsers, samples)[2]]
    return phrase_counts(texts, samples) * bits / np.maximum(np.diff(utf8(texts)[1]), 1)[:, None]


def identify_language(docs: DataFrame, samples: dict[str, bytes]) -> DataFrame:
    """doc_id, the closest language, a score from 0 to 1 by how clearly it wins, and the estimated bits per byte."""
    names, texts = sorted(samples), tuple(samples[k] for k in sorted(samples))

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, size=SLICE):
            known = np.asarray(batch.column("text").is_valid()) & bool(names)
            bits = bits_per_byte(batch.column("text"), texts) if names else np.zeros((len(batch), 1))
            lowest = bits.min(axis=1)
            score = known / np.exp(-SHARPNESS * (bits - lowest[:, None])).sum(axis=1)
            best = np.where(known, bits.argmin(axis=1), len(names))
            columns = [batch.column("doc_id"), pa.array(np.array([*names, UNDETERMINED])[best]), pa.array(score), pa.array(lowest, mask=~known)]
            yield pa.record_batch(columns, ["doc_id", "lang_pred", "score", "bits"])

    lettered = F.when(F.col("text").rlike(r"\p{L}"), F.lower("text"))
    cut = docs.select(F.col("doc_id").cast("long"), lettered.alias("text"))
    return cut.mapInArrow(identify, "doc_id long, lang_pred string, score double, bits double")


def most_bits(docs: DataFrame, samples: dict[str, bytes]) -> float:
    """The bits per byte above which a text is in none of the languages, from all labelled ones.

    They are counted in steps of a ten-thousandth, so that few values are left of any number of texts.
    """
    labelled = docs.where(F.col("lang").isNotNull() & (F.octet_length("text") >= SHORT))
    steps = identify_language(labelled, samples).groupBy(F.round("bits", 4).alias("bits")).agg(F.count("bits").alias("texts"))
    usual = steps.agg(F.percentile("bits", F.lit(NEARLY_ALL), F.col("texts"))).first()[0]
    return float("inf") if usual is None else MARGIN * usual


def without_unknown(docs: DataFrame, samples: dict[str, bytes], limit: float) -> DataFrame:
    """`docs` without texts that have no letter or take more than `limit` bits per byte in every language sampled."""
    texts = tuple(samples[k] for k in sorted(samples))

    @F.arrow_udf("boolean")
    def known(column: pa.Array) -> pa.Array:
        parts = slices(iter([pa.record_batch([column], ["text"])]), size=SLICE)
        return pa.concat_arrays([pa.array(bits_per_byte(p.column("text"), texts).min(axis=1) <= limit) for p in parts])

    lettered = docs.where(F.col("text").rlike(r"\p{L}"))
    return lettered.where((F.octet_length("text") < SHORT) | known(F.lower("text"))) if texts else docs.where("false")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict every document's language; one quarter of the labels is held out from the samples and can measure the result."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    away = held_out("doc_id", 4, 2)
    found = identify_language(docs, language_samples(docs.where(F.col("doc_id").isNotNull() & ~away)))
    return found.select("doc_id", away.alias("held_out"), "lang_pred", "score", "bits")
