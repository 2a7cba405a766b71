"""Rules against plain patterns, and learned spans against items put into texts. All personal data here is made up."""

import random
import re

import pytest

from barlake.llm import private_data as private

PLAIN = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def check_sum(digits):
    return sum(sum(divmod(int(d) * (1 + k % 2), 10)) for k, d in enumerate(reversed(digits))) % 10 == 0


def by_plain_patterns(text):
    out = []
    for k, (kind, pattern) in enumerate(PLAIN.items()):
        for m in re.finditer(pattern, text):
            digits = re.sub("[^0-9]", "", m.group())
            good = {
                "email": True,
                "ip": kind == "ip" and all(int(p) <= 255 for p in m.group().split(".")),
                "card": 12 <= len(digits) <= 19 and check_sum(digits),
                "phone": 9 <= len(digits) <= 15,
            }
            if good[kind]:
                out.append((m.start(), k, m.end()))
    return sorted(out)


@pytest.fixture(scope="module")
def prose(spark):
    rng = random.Random(8)
    words = ["".join(rng.choices("aeinorstlu", k=rng.randint(2, 8))) for _ in range(500)]
    texts = [" ".join(rng.choices(words, k=80)) for _ in range(600)]
    return texts, spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")


@pytest.fixture(scope="module")
def finder(prose):
    return private.fit_finder(prose[1])


def test_rules_equal_plain_patterns():
    rng = random.Random(3)
    texts = ["".join(rng.choices("a1b2@@..-_+% ()037", k=rng.randint(1, 60))) for _ in range(20_000)]
    texts += ["a@b.c_x@d.e", "4111 1111 1111 1111", "1.2.3.4.5.6.7.8", "256.1.1.1 0255.1.1.01", "+1 (555) 010-9999 4111111111111111", "é@x.de", "٣.1.1.1.1"]
    texts += [" ".join(private.made_up(rng)[1] for _ in range(4)) for _ in range(3000)]
    for text in texts:
        assert private.rule_spans(text) == by_plain_patterns(text), text


def test_items_side_by_side_are_found(prose, finder):
    rng, found, wanted, extra = random.Random(11), 0, 0, 0
    for text in prose[0][:300]:
        card = private._cut(private._check_digit("4" + "".join(rng.choices("0123456789", k=14))), [16], "")
        phone = f"+1 ({rng.randint(200, 999)}) {rng.randint(200, 999)}-{rng.randint(1000, 9999)}"
        at = text.index(" ", 100) + 1
        spans = {(at, 3, at + len(phone)), (at + len(phone) + 1, 2, at + len(phone) + 17)}
        text = f"{text[:at]}{phone} {card} {text[at:]}"
        assert not private.rule_spans(text)
        got = {s[:3] for s in private.spans_of(text, finder)}
        found, wanted, extra = found + len(got & spans), wanted + 2, extra + len(got - spans)
    assert found > 0.95 * wanted and extra < 0.02 * wanted


def test_harmless_numbers_are_left_alone(prose, finder):
    notes = ["Version 2.0 of 2021-03-04 12:30:11.", "released in 1999-2005, 12 of 300", 'token = "4606f48bfb7c31f9a62d0e03bb2d4df78e51c9a2"', "costs 1.250,00 or 99"]
    for text in prose[0][:50]:
        for note in notes:
            assert private.spans_of(f"{text} {note} {text}", finder) == []


def test_odd_rows_and_redaction(spark, odd_docs, finder):
    rows = private.private_spans(odd_docs, finder).collect()
    assert len(rows) == odd_docs.count() and not any(r.spans for r in rows if r.doc_id in (200, 201, 202))
    docs = spark.createDataFrame([(1, "Ää me@example.org, 10.0.0.1!", 5), (2, None, 6), (3, "", 7)], "doc_id long, text string, spans int")
    for judge in (finder, None):
        assert [tuple(r) for r in private.redacted(docs, judge).orderBy("doc_id").collect()] == [(1, "Ää [email], [ip]!", 5), (2, None, 6), (3, "", 7)]
    assert private.private_spans(docs, None).orderBy("doc_id").first().spans[0].asDict() == {"kind": "email", "begin": 3, "end": 17, "by_rule": True}


def test_nothing_to_learn_from(odd_docs):
    empty = odd_docs.limit(0)
    assert private.fit_finder(empty) is None
    assert private.private_spans(empty, None).collect() == []


def test_long_texts_take_linear_time():
    for text in ("1" * 300_000, "a" * 300_000, "1 " * 100_000, "a." * 100_000 + "@", "+" * 100_000, "1.2.3" * 40_000):
        private.rule_spans(text)
        assert sum(1 for _ in private.candidates(text)) <= len(text) * 3 * private.MOST_GROUPS
