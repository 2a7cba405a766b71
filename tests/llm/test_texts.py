"""Operators on single texts, against plain Python versions of what they count, and held-out rows for what they learn."""

import collections
import random
import re
import tracemalloc

import numpy as np
import pyarrow as pa
import pytest

from barlake.llm import language, quality, repetition, toxicity, words

WORD = r"[^\x20\x09-\x0D]+"


def test_words_keep_their_hash_in_any_block(monkeypatch):
    texts = ["a bb  a\tc", "", None, "é x y", " lead", "trail ", "x" * 10 + " " + "y" * 7, "a"]
    known = {}
    for block in (4, 1 << 18):
        monkeypatch.setattr(words, "BLOCK", block)
        found = words.words_of(pa.array(texts))
        for i, text in enumerate(texts):
            expected = re.findall(WORD, text or "")
            places = range(found.rows[i], found.rows[i + 1])
            assert [len(w) for w in expected] == found.chars[places.start : places.stop].tolist()
            assert all(known.setdefault(w, found.hashes[k]) == found.hashes[k] for w, k in zip(expected, places, strict=True))
    assert len(set(known.values())) == len(known)


def test_repetition_counts_equal_plain_counts(odd_docs):
    found = collections.defaultdict(list)
    for r in repetition.measure_repetition(odd_docs).collect():
        found[r.doc_id].append(r)
    for row in odd_docs.collect():
        text = row.text or ""
        every = re.findall(WORD, text)
        seen = collections.Counter(zip(every, every[1:], every[2:], strict=False))
        covered = {i + k for i in range(len(every) - 2) if seen[tuple(every[i : i + 3])] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(WORD, x)]
        got = found[row.doc_id][0]
        assert (got.n_words, got.word_chars, got.n_repeat_words) == (len(every), sum(map(len, every)), len(covered))
        assert (got.n_dup_lines, got.n_symbols) == (len(lines) - len(set(lines)), len(re.findall(r"[#*$%&|<>]", text)))
    assert found[203][0].repeated_5 > 0.99
    assert max(found[5][0][c] for c in repetition.SHARES) == 0


@pytest.fixture(scope="module")
def judged(spark):
    """Texts made up for the test: toxic ones hold an invented insult, poor ones are in capitals with marks."""
    rng = random.Random(8)
    vocabulary = ["".join(rng.choices("aeioulmnrst", k=rng.randint(2, 8))) for _ in range(300)]
    rows = []
    for i in range(400):
        parts = [" ".join(rng.choices(vocabulary, k=10)) for _ in range(5)]
        toxic, good = int(i % 4 == 0), int(i % 5 > 0)
        if toxic:
            parts[2] += " " + rng.choice(["blorghead", "blorgface", "zrkwit"])
        text = ". ".join(parts) + "."
        rows.append((i, text if good else text.upper().replace(" ", "!! "), toxic, good))
    return spark.createDataFrame(rows, "doc_id long, text string, toxic int, quality int")


def test_toxic_documents_and_sentences_are_found(judged):
    labels = judged.where("doc_id < 300")
    scored = toxicity.score_toxicity(judged, toxicity.fit_toxicity(judged, labels)).collect()
    truth = {r.doc_id: r for r in judged.collect()}
    away = [r for r in scored if r.doc_id >= 300]
    assert sum((r.score >= 0.5) == bool(truth[r.doc_id].toxic) for r in away) >= 0.97 * len(away)
    for r in away:
        for s in r.sentences:
            assert re.search("blorg|zrkwit", truth[r.doc_id].text[s.begin : s.end].lower())


def test_quality_is_learned(judged):
    model = quality.fit_quality(judged, judged.where("doc_id < 300"))
    truth = {r.doc_id: r.quality for r in judged.collect()}
    away = [r for r in quality.score_quality(judged, model).collect() if r.doc_id >= 300]
    assert all((r.score >= 0.3) == bool(truth[r.doc_id]) for r in away)
    assert quality.without_poor(judged, model).count() == sum(truth.values())


def test_language_with_the_fewest_phrases_wins(spark, odd_docs):
    rng = random.Random(4)
    sets = {"aa": ["tion", "the", "ing", "and"], "bb": ["éau", "que", "ère", "les"], "cc": ["мир", "дом", "лес", "ток"]}
    rows = [(i, " ".join("".join(rng.choices(sets[k], k=2)) for _ in range(80)), k) for i, k in enumerate([*sets] * 40)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    samples = language.language_samples(docs.where("doc_id < 60"))
    assert sorted(samples) == sorted(sets)
    assert all(r.lang_pred == rows[r.doc_id][2] for r in language.identify_language(docs, samples).collect())
    odd = {r.doc_id: r for r in language.identify_language(odd_docs, samples).collect()}
    assert {odd[i].lang_pred for i in (200, 201, 202, 206)} == {"und"} and odd[206].score == 0
    assert language.without_unknown(docs, samples, language.most_bits(docs, samples)).count() == len(rows)


def test_language_samples_hold_pieces_of_all_texts_drawn(spark):
    rng = random.Random(9)
    same = "the same long opening " * 100
    rows = [("aa", same + f"q{chr(945 + i % 20)}{chr(945 + i // 20)} " * 3000) for i in range(100)] + [("aa", "copied text " * 300)] * 200
    rows += [("bb", "".join(rng.choices("abcdefgh ", k=5000))) for _ in range(10)] + [("cc", "short")]
    samples = language.language_samples(spark.createDataFrame(rows, "lang string, text string"))
    lines = samples["aa"].splitlines()
    assert len(lines) == 100 and len({*lines}) > 90 and len(samples["aa"]) == 40_000
    assert sum(b"copied" in x for x in lines) <= 1 and sum(b"same" in x for x in lines) < 50
    assert len(samples["bb"].splitlines()) == 10 and len(samples["bb"]) == 40_000 and samples["cc"] == b"short\n"


def test_automaton_accepts_exactly_the_substrings():
    text = bytes([0, 1, 0, 0, 1, 1, 0, 1, 0])
    table = language.suffix_automaton(text, 2)
    parts = {text[a:b] for a in range(len(text)) for b in range(a, len(text) + 1)}
    for n in range(6):
        for bits in range(2**n):
            word, state = bytes((bits >> k) & 1 for k in range(n)), 0
            for c in word:
                state = table[state, c] if state >= 0 else -1
            assert (state >= 0) == (word in parts)


def test_language_tables_take_little_memory_while_they_are_built():
    rng = random.Random(9)
    sample = "".join(rng.choices("abcdefghijklmnopqrstuvwxyz ", k=20_000)).encode()
    tracemalloc.start()
    _, _, [(table, _)] = language.parsers((sample,))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak < 3.5 * table.nbytes


def test_learning_without_rows(spark, odd_docs):
    nothing = spark.createDataFrame([], "doc_id long, toxic int, quality int")
    n = odd_docs.count()
    assert toxicity.score_toxicity(odd_docs, toxicity.fit_toxicity(odd_docs, nothing)).where("score < 0.5").count() == n
    assert quality.score_quality(odd_docs, quality.fit_quality(odd_docs, nothing)).where("score = 0.5").count() == n
    assert language.identify_language(odd_docs, {}).where("lang_pred = 'und'").count() == n


def test_phrases_go_on_across_windows():
    """Counts equal those of a parse in plain Python, also where windows never agree with the text's own phrases."""
    rng = random.Random(9)
    sample = ("".join(rng.choices("abcd ", k=3000)) + "a" * 300 + "xyz" * 40).encode()
    texts = ["", "a", "zz9", "a" * 5000, "xyz" * 1500, "".join(rng.choices("abcd ", k=4000)), sample.decode() * 3, *("".join(rng.choices("abcdxyz q", k=n)) for n in range(500, 530))]

    def phrases(text):
        at = count = 0
        while at < len(text):
            end = at + 1
            while end < len(text) and text[at : end + 1] in sample:
                end += 1
            at, count = end, count + 1
        return count

    expected = [phrases(t.encode()) for t in texts]
    assert language.phrase_counts(pa.array(texts), (sample,))[:, 0].tolist() == expected


def test_texts_in_other_languages_are_dropped(spark):
    rng = random.Random(12)

    def prose(syllables, n):
        return " ".join("".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n))

    known = {"xx": ["the", "an", "ing", "er", "on", "re"], "yy": ["eau", "que", "ment", "ou", "le", "ai"]}
    rows = [(i, prose(known[lang], rng.randint(20, 200)), lang) for i, lang in enumerate(["xx", "yy"] * 100)]
    foreign = [(1000 + i, prose(["kysz", "wjo", "hup", "fvik", "zug"], 60), None) for i in range(20)]
    docs = spark.createDataFrame(rows + foreign, "doc_id long, text string, lang string")
    samples = language.language_samples(docs)
    kept = language.without_unknown(docs, samples, language.most_bits(docs, samples))
    assert {r.doc_id for r in kept.collect()} == {i for i, _, _ in rows}


def test_the_limit_of_languages_comes_from_every_labelled_text(spark):
    draw = random.Random(3)
    texts = ["".join(draw.choices("abcdefgh ", range(1, 10), k=draw.randint(70, 90))) for _ in range(6000)]
    docs = spark.createDataFrame([(k, t, "xx") for k, t in enumerate(texts)], "doc_id long, text string, lang string")
    samples = language.language_samples(docs)
    bits = [r.bits for r in language.identify_language(docs, samples).collect()]
    assert language.most_bits(docs, samples) / language.MARGIN == pytest.approx(np.percentile(bits, 99.5), abs=1e-4)
