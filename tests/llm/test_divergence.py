"""The audit against exact counts in plain Python, and transducers against sorted lists."""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import divergence
from barlake.llm.transducer import build_transducer, follow
from barlake.llm.words import utf8

TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")


def brute_force(rows):
    docs = [(lang or "", source or "", TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))) for lang, source, text in rows]
    df, groups = defaultdict(Counter), defaultdict(Counter)
    for lang, source, terms in docs:
        df[lang].update(set(terms))
        groups[lang, source].update(terms)
    out = []
    for lang in {x for x, _ in groups}:
        kept = sorted((t for t, n in df[lang].items() if n >= 3), key=str.encode)
        of = {s: c for (x, s), c in groups.items() if x == lang}

        def shares(count):
            total = sum(count[t] for t in kept) + len(kept)
            return {t: 1 + 10**9 * (count[t] + 1) // total for t in kept}

        p, whole = {s: shares(c) for s, c in of.items()}, shares(sum(of.values(), Counter()))
        for s in of:
            pairs = [(-sum((p[s][t] - p[o][t]) ** 2 // p[o][t] for t in kept), o.encode(), o) for o in of if o != s]
            terms = [(-((p[s][t] - q) ** 2 // q), t.encode(), t) for t, q in whole.items() if of[s][t] and p[s][t] > q]
            for part, found in (("pair", sorted(pairs)), ("term", sorted(terms)[:200])):
                out += [(lang, s, part, item, -value, rank) for rank, (value, _, item) in enumerate(found, 1)]
    return sorted(out)


def audited(docs):
    return sorted(map(tuple, divergence.divergence_audit(docs).collect()))


@pytest.mark.parametrize("strings", [[], [""], ["", "a"], ["a", "ab", "abc", "b", "bc", "é", "éa"], ["x" * 3000, "x" * 3000 + "y"]])
def test_transducer_numbers_strings(strings):
    machine = build_transducer(*utf8(pa.array(strings, pa.string())))
    asked = [*strings, "no", "abcd", "xx"]
    data, offsets = utf8(pa.array(asked))
    states, ordinals = follow(machine, data, offsets[:-1], offsets[1:])
    found = [int(o) if s >= 0 and machine.final[s] else None for s, o in zip(states, ordinals, strict=True)]
    assert found == [strings.index(s) if s in strings else None for s in asked]


def test_transducer_is_minimal():
    endings = ["", "s", "ed", "ing"]
    words = sorted(a + b for a in ("walk", "talk", "jump") for b in endings)
    machine = build_transducer(*utf8(pa.array(words)))
    # Start, three ways to the common endings, and those: "", s, e, d, i, n, g.
    follows = {tuple(sorted(w[k:] for w in words if w[:k] == p)) for v in words for k in range(len(v) + 1) for p in [v[:k]]}
    assert len(machine.final) == len(follows)
    rng = random.Random(2)
    many = sorted({"".join(rng.choices("abcé", k=rng.randint(1, 9))) for _ in range(3000)}, key=str.encode)
    data, offsets = utf8(pa.array(many))
    assert (follow(build_transducer(data, offsets), data, offsets[:-1], offsets[1:])[1] == np.arange(len(many))).all()


@pytest.mark.parametrize("part_terms", [7, 500_000])
def test_audit_equals_brute_force(spark, monkeypatch, part_terms):
    monkeypatch.setattr(divergence, "PART_TERMS", part_terms)
    monkeypatch.setattr(divergence, "PASS_PARTS", 9)
    monkeypatch.setattr(divergence, "BLOCK", 16)
    rng = random.Random(4)
    words = ["".join(rng.choices("abceéß", k=rng.randint(1, 4))) for _ in range(120)] + ["Ab1c", "X_y", "ÉTÉ"]
    rows = [(rng.choice(["en", "en", "fr"]), f"s{int(rng.paretovariate(1))}", " ".join(rng.choices(words, k=rng.randint(0, 40)))) for _ in range(150)]
    rows += [("one", "a", "only here"), ("one", "b", None), (None, None, "words words"), (None, "x", "words"), (None, "y", "words")]
    assert audited(spark.createDataFrame(rows, "lang string, source string, text string").repartition(3)) == brute_force(rows)


def test_odd_and_empty_tables(spark, odd_docs):
    rows = [(r.lang, r.source, r.text) for r in odd_docs.collect()]
    assert audited(odd_docs) == brute_force(rows)
    assert audited(odd_docs.limit(0)) == []
