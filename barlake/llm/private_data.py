"""Personal data in texts: e-mail and IP addresses, card and phone numbers.

Plain rules find what is written in the usual form. They miss what runs into its
neighbours, such as a phone number with a card number right after it, and other
ways of writing. So generators with high recall also propose every run of up to
`MOST_GROUPS` neighbouring groups of digits that could be one of these, and every pair
of names around an `@` or a written "at". Such candidates overlap; boosted trees judge
each by its format and by what stands around it, and the best ones above a threshold
that overlap nothing better are added to what the rules found.

No text comes with marked spans, so the trees learn from made-up ones: items of each
kind, and numbers that look alike but are harmless, are put into pieces of a bounded
sample of the texts (`SAMPLE` pieces of `PIECE` characters), alone or side by side. A candidate
is right if it is exactly one of those items. Each kind's threshold is the lowest at
which `PRECISION` of the candidates in pieces held out from fitting are right.

Positions are in code points of the whole text, the end exclusive. Defined results: a null
text or an empty one has no spans. Repeated rows are judged alike. Columns other than the id
and the text are left out, whatever their names. Without any text to learn from, only the rules apply.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from barlake.llm.trees import Trees, boost_trees, chances
from barlake.llm.words import slices

KINDS = ("email", "ip", "card", "phone")
SAMPLE, PIECE, PRECISION = 3000, 400, 0.995
MOST_GROUPS, MOST_DIGITS = 7, 19
SPANS = "array<struct<kind: string, begin: int, end: int, by_rule: boolean>>"

NAME = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
HOST = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

#: Digits with what may stand between the groups of one number.
CHAIN = re.compile(r"[0-9]++(?:[ .()/-]{1,3}[0-9]++)*+")
DIGITS = re.compile(r"[0-9]+")
#: An `@` or a written "at" between two names, the second with a dot.
AT = re.compile(r" ?(?:@|[\[({] ?at ?[\])}]) ?| at (?=[A-Za-z0-9-]{1,64}(?: dot |\.[A-Za-z]))", re.IGNORECASE)
WRITTEN_HOST = re.compile(r"[A-Za-z0-9-]++(?:(?:\.| dot | ?[\[({] ?dot ?[\])}] ?)[A-Za-z0-9-]++)+", re.IGNORECASE)
#: Texts that do not match have no span, by rule or otherwise.
LIKELY = r"(?i)[0-9@]|[\[({] ?at ?[\])}]| at [a-z0-9-]+(?: dot |\.[a-z])"
#: Words that often stand before an item of each kind, or before a harmless number.
CUES = [
    re.compile(p, re.IGNORECASE)
    for p in (r"mail|contact|write", r"\bip\b|host|server|address", r"card|visa|credit|karte|tarjeta|carte", r"tel|phone|call|fax|mobil|fon", r"version|order|no\.|nr|isbn|id\b|#")
]


class Finder(NamedTuple):
    trees: Trees
    thresholds: tuple[float, ...]  # one for each kind


def luhn(digits: str) -> bool:
    """Whether the last digit is the check digit that card numbers carry."""
    doubled = [int(d) * 2 for d in digits[-2::-2]]
    return (sum(d - 9 if d > 9 else d for d in doubled) + sum(map(int, digits[::-2]))) % 10 == 0


def _byte(part: str) -> bool:
    part = part.lstrip("0")
    return len(part) < 3 or (len(part) == 3 and part <= "255")


def _digits(text: str) -> str:
    return "".join(DIGITS.findall(text))


def rule_spans(text: str) -> list[tuple[int, int, int]]:
    """Begin, kind and end of what the rules find; of each kind the leftmost ones that do not overlap."""
    out, free, at = [], 0, text.find("@")
    while at >= 0:
        begin = at
        while begin > free and text[begin - 1] in NAME:
            begin -= 1
        if begin < at and (host := HOST.match(text, at + 1)):
            out.append((begin, 0, free := host.end()))
        at = text.find("@", max(at + 1, free))
    for m in IP.finditer(text):
        if all(map(_byte, m.group().split("."))):
            out.append((m.start(), 1, m.end()))
    for m in CARD.finditer(text):
        if 12 <= m.end() - m.start() <= 40 and 12 <= len(digits := _digits(m.group())) <= 19 and luhn(digits):
            out.append((m.start(), 2, m.end()))
    for m in PHONE.finditer(text):
        if 9 <= sum(len(d) for d in DIGITS.findall(m.group())) <= 15:
            out.append((m.start(), 3, m.end()))
    return sorted(out)


def _around(text: str, begin: int, end: int) -> list[float]:
    before, after = text[max(begin - 1, 0) : begin], text[end : end + 1]
    cue = text[max(begin - 24, 0) : begin]
    return [
        *(float(bool(c.search(cue))) for c in CUES),
        float(before.isalnum() or before in ("_", "=", '"')),
        float(after.isalnum() or after in ("_", "=", '"')),
        float(bool(before) and not before.isalnum() and not before.isspace()),
        float(bool(after) and after in "-/.@:" and text[end + 1 : end + 2].isalnum()),
    ]


def candidates(text: str) -> Iterator[tuple[int, int, int, list[float]]]:
    """Begin, kind, end and measures of every span that could be personal data."""
    for m in AT.finditer(text):
        begin, host = m.start(), WRITTEN_HOST.match(text, m.end())
        while begin > max(m.start() - 64, 0) and text[begin - 1] in NAME:
            begin -= 1
        if host and begin < m.start():
            name, last = text[begin : m.start()], re.split(r"\W+", host.group())[-1]
            format = [len(name), len(host.group()), len(last), last.isalpha(), "@" in m.group(), " " in m.group(), " " in host.group(), len(m.group())]
            yield begin, 0, host.end(), [0.0, *map(float, format), *[0.0] * 14, *_around(text, begin, host.end())]
    for chain in CHAIN.finditer(text):
        groups = [g.span() for g in DIGITS.finditer(text, *chain.span())]
        for i, (low, _) in enumerate(groups):
            begin, digits = low, ""
            while begin > low - 2 and text[begin - 1 : begin] in ("(", "+"):
                begin -= 1
            for j in range(i, min(i + MOST_GROUPS, len(groups))):
                if len(digits) + groups[j][1] - groups[j][0] > MOST_DIGITS:
                    break
                digits, end = digits + text[slice(*groups[j])], groups[j][1]
                if len(digits) >= 4:
                    yield from _numbers(text, groups, i, j, begin, end, digits)


def _numbers(text: str, groups: list[tuple[int, int]], i: int, j: int, begin: int, end: int, digits: str) -> Iterator[tuple[int, int, int, list[float]]]:
    """The groups i to j of a chain as a candidate of each kind that they could be."""
    parts = [b - a for a, b in groups[i : j + 1]]
    between = [text[a:b] for (_, a), (b, _) in zip(groups[i:j], groups[i + 1 : j + 1], strict=True)]
    kinds = []
    if len(parts) == 4 and max(parts) <= 3 and all("." in s for s in between) and all(_byte(text[a:b]) for a, b in groups[i : j + 1]):
        kinds.append(1)
    if 12 <= len(digits) <= 19 and luhn(digits):
        kinds.append(2)
    if 8 <= len(digits) <= 15:
        kinds.append(3)
    if not kinds:
        return
    wide = [text[groups[k][1] : groups[k + 1][0]] if 0 <= k < len(groups) - 1 else "" for k in (i - 1, j)]
    format = [
        len(digits), len(parts), parts[0], parts[1] if len(parts) > 1 else 0, parts[-2] if len(parts) > 1 else 0, parts[-1], max(parts), min(parts),
        "+" in text[begin : groups[i][0]], "(" in text[begin:end] and ")" in text[begin:end], len(set(between)), any("." in s for s in between),
        any("-" in s for s in between), any("/" in s for s in between), any(" " in s for s in between), max(map(len, between), default=0), int(digits[0]),
        groups[i - 1][1] - groups[i - 1][0] if wide[0] else 0, groups[j + 1][1] - groups[j + 1][0] if wide[1] else 0,
        (wide[0] in between) + 2 * (wide[0] == " "), (wide[1] in between) + 2 * (wide[1] == " "), "+" in text[end : end + 3],
    ]
    around = _around(text, begin, end)
    for kind in kinds:
        yield begin, kind, end, [float(kind), *map(float, format), *around]


def _overlap(spans: list[tuple[int, int, int]], begin: int, end: int) -> bool:
    return any(a < end and begin < b for a, _, b in spans)


def added_spans(text: str, found: list[tuple[int, int, int]], finder: Finder, block: int = 20_000) -> list[tuple[int, int, int]]:
    """What the trees add to the spans that the rules found: the likeliest candidates, none of which overlap."""
    good: list[tuple[float, int, int, int]] = []
    waiting: list[tuple[int, int, int, list[float]]] = []

    def judge() -> None:
        if waiting:
            sure = chances(finder.trees, np.array([c[3] for c in waiting]))
            good.extend((-p, b, k, e) for p, (b, k, e, _) in zip(sure.tolist(), waiting, strict=True) if p >= finder.thresholds[k])
            waiting.clear()

    for candidate in candidates(text):
        waiting.append(candidate)
        if len(waiting) >= block:
            judge()
    judge()
    taken = np.zeros(len(text) if good else 0, bool)
    for begin, _, end in found if good else ():
        taken[begin:end] = True
    out = []
    for _, begin, kind, end in sorted(good):
        if not taken[begin:end].any():
            taken[begin:end] = True
            out.append((begin, kind, end))
    return out


def _check_digit(digits: str) -> str:
    return next(digits + str(d) for d in range(10) if luhn(digits + str(d)))


def _cut(digits: str, sizes: list[int], between: str) -> str:
    ends = np.cumsum(sizes).tolist()
    return between.join(digits[a:b] for a, b in zip([0, *ends], ends, strict=False))


def made_up(rng: random.Random) -> tuple[int, str]:
    """An invented item and its kind, or -1 for something harmless that looks alike."""

    def digits(n: int, first: str = "123456789") -> str:
        return rng.choice(first) + "".join(rng.choices("0123456789", k=n - 1))

    def word() -> str:
        return "".join(rng.choices("abcdefghiklmnoprstuvw", k=rng.randint(2, 9)))

    kind = rng.choice([-1, -1, -1, 0, 1, 2, 2, 3, 3])
    if kind == 0:
        at, dot = rng.choice([("@", "."), ("@", "."), (" @ ", "."), ("(at)", "."), (" [at] ", " [dot] "), (" at ", " dot ")])
        return 0, word() + rng.choice(["", "." + word(), digits(2)]) + at + word() + dot + rng.choice(["com", "org", "net", "de", "fr", "es", "co.uk"])
    if kind == 1:
        return 1, ".".join(str(rng.randint(0, 255)) for _ in range(4))
    if kind == 2:
        size = rng.choice([16, 16, 16, 16, 15, 13])
        number = _check_digit(digits(size - 1, "3456"))
        return 2, _cut(number, {16: [4] * 4, 15: [4, 6, 5], 13: [4, 3, 3, 3]}[size], rng.choice([" ", "-", ".", "", "", ""]))
    if kind == 3:
        area, local, far = digits(3), digits(3), digits(4, "0123456789")
        forms = [
            f"+1 ({area}) {local}-{far}", f"+1 {area} {local} {far}", f"({area}) {local}-{far}", f"{area}-{local}-{far}", f"{area}.{local}.{far}",
            f"+{digits(2)} {digits(3)} {digits(rng.randint(6, 8))}", f"+{digits(2)} {digits(1)} " + _cut(digits(8), [2] * 4, " "),
            f"0{digits(rng.randint(2, 3))}/{digits(rng.randint(6, 7))}", f"+{digits(11)}",
        ]
        return 3, rng.choice(forms)
    year, number = rng.randint(1950, 2030), digits(rng.randint(12, 19))
    day = f"{year}-{rng.randint(1, 12):02}-{rng.randint(1, 28):02}"
    harmless = [
        day, f"{day} {rng.randint(0, 23):02}:{rng.randint(0, 59):02}:{rng.randint(0, 59):02}", f"{rng.randint(1, 28)}.{rng.randint(1, 12)}.{year}", f"{year}-{year + 5}",
        number if not luhn(number) else number + "00", f"{digits(3)} {digits(3)} {digits(3)}", f"{digits(2)}.{digits(4)}, {digits(1)}.{digits(4)}", f"#{digits(8)}",
        f"978-{digits(1)}-{digits(2)}-{digits(6)}-{digits(1)}", f"{rng.randint(1, 12)}.{rng.randint(0, 20)}.{rng.randint(0, 20)}", f"{digits(1)}.{digits(3)}.{digits(3)},00",
        "".join(rng.choices("0123456789abcdef", k=rng.choice([20, 32, 40]))), f"{word()} at {word()}.{word().capitalize()}", " ".join(digits(rng.randint(1, 4)) for _ in range(6)),
        digits(rng.randint(8, 11)), f"{word()}={digits(12)}{word()}",
    ]
    return -1, rng.choice(harmless)


def planted(piece: str, seed: int, items: int = 5) -> Iterator[tuple[list[float], int]]:
    """Measures of the candidates on made-up items put into `piece`, and whether each is exactly one of these.

    Candidates elsewhere in the piece are left out, since nobody knows what they are.
    """
    rng, words, text = random.Random(seed), piece.split(" "), ""
    right, zones = set(), []
    places = {rng.randint(0, len(words)) for _ in range(items)}
    for k in range(len(words) + 1):
        begin = len(text)
        while k in places:
            kind, item = made_up(rng)
            right.add((len(text), kind, len(text) + len(item)))
            text += item + rng.choice([" ", " ", " ", ", ", ". "])
            if rng.random() < 0.6:
                break
        if len(text) > begin:
            zones.append((begin, 0, len(text) - 1))
        if k < len(words):
            text += words[k] + " "
    for begin, kind, end, measures in candidates(text):
        if _overlap(zones, begin, end):
            yield measures, int((begin, kind, end) in right)


def fit_finder(docs: DataFrame, sample: int = SAMPLE) -> Finder | None:
    """Fit the trees and thresholds to made-up items in pieces of about `sample` different texts; None if there is no text."""
    share = min(1.0, sample / max(docs.count(), 1))
    hashed = docs.select("text", F.xxhash64("text").alias("hash")).where(F.col("text").isNotNull() & (F.pmod("hash", F.lit(1 << 30)) < share * (1 << 30)))
    begin = (F.pmod(F.shiftright("hash", 30), F.greatest(F.length("text") - PIECE, F.lit(0)) + 1) + 1).cast("int")
    pieces = hashed.select("hash", F.substr("text", begin, F.lit(PIECE)).alias("piece")).groupBy("hash").agg(F.min("piece").alias("piece"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for seed, piece in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                found = [*planted(piece, seed)]
                columns = [[m for m, _ in found], [right for _, right in found], [seed % 4 == 0] * len(found)]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(columns, kinds, strict=True)], ["measures", "label", "away"])

    kinds = [pa.list_(pa.float64()), pa.int32(), pa.bool_()]
    rows = pieces.mapInArrow(measure, "measures array<double>, label int, away boolean").toPandas()
    if not len(rows) or rows["away"].all():
        return None
    values, label, away = np.array([*rows["measures"]]), rows["label"].to_numpy(float), rows["away"].to_numpy()
    trees = boost_trees(values[~away], label[~away])
    sure = chances(trees, values[away]) if away.any() else np.zeros(0)
    thresholds = []
    for kind in range(len(KINDS)):
        mine = values[away][:, 0] == kind
        order = np.argsort(-sure[mine])
        right = np.cumsum(label[away][mine][order]) / np.arange(1, mine.sum() + 1)
        enough = np.flatnonzero(right >= PRECISION)
        thresholds.append(max(0.5, float(sure[mine][order][enough[-1]])) if len(enough) else 1.1)
    return Finder(trees, tuple(thresholds))


def spans_of(text: str, finder: Finder | None) -> list[tuple[int, int, int, bool]]:
    """Begin, kind, end and whether a rule found it, for every span of personal data."""
    found = rule_spans(text)
    return sorted([(*s, True) for s in found] + [(*s, False) for s in (added_spans(text, found, finder) if finder else ())])


def private_spans(docs: DataFrame, finder: Finder | None) -> DataFrame:
    """doc_id and the spans of personal data in every whole text, in order of their begin and kind."""
    spread = docs.sparkSession.sparkContext.broadcast(finder)
    kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int32()), ("end", pa.int32()), ("by_rule", pa.bool_())]))

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts, out = batch.column("text"), [[]] * len(batch)
            # Most texts hold no digit and no address, and need not become Python strings.
            for i in np.flatnonzero(pc.fill_null(pc.match_substring_regex(texts, LIKELY), False).to_numpy(zero_copy_only=False)):
                spans = spans_of(texts[i].as_py(), spread.value)
                out[i] = [{"kind": KINDS[k], "begin": b, "end": e, "by_rule": rule} for b, k, e, rule in spans]
            yield pa.record_batch([batch.column("doc_id"), pa.array(out, kind)], ["doc_id", "spans"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(find, f"doc_id long, spans {SPANS}")


def redacted(docs: DataFrame, finder: Finder | None) -> DataFrame:
    """`docs` with every span of personal data replaced by its kind in brackets; overlapping spans become one, named by the first."""

    @F.arrow_udf("string")
    def redact(column: pa.Array) -> pa.Array:
        out = []
        for text in column.to_pylist():
            parts, at = [], 0
            for begin, kind, end, _ in spans_of(text, finder) if text else ():
                if begin >= at:
                    parts += [text[at:begin], f"[{KINDS[kind]}]"]
                at = max(at, end)
            out.append("".join([*parts, text[at:]]) if parts else text)
        return pa.array(out, pa.string())

    return docs.withColumn("text", redact("text"))


def document_private_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find personal data in all documents: the numbers of spans by the rules with a digest of them, and all spans as text."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    found = private_spans(docs.select("doc_id", "text"), fit_finder(docs))
    by_rule = F.filter("spans", lambda s: s["by_rule"])

    def number(kind):
        return F.size(F.filter(by_rule, lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    def listed(spans):
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))), ",")

    return found.select("doc_id", *map(number, KINDS), F.sha2(listed(by_rule), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
