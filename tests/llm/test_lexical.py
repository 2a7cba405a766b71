"""Ranked search against scores computed document by document."""

import math
import random
import re
from collections import Counter

import pytest

from barlake.llm import lexical

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")


def terms(text):
    return TERM.findall(re.sub("[A-Z]+", lambda m: m.group().lower(), text or ""))


def brute_force(docs, queries, k):
    docs = [(i, Counter(t)) for i, text in docs if i is not None and (t := terms(text))]
    n, length = len(docs), sum(c.total() for _, c in docs)
    df = Counter(t for _, c in docs for t in c)
    out = []
    for item, text in queries:
        scored = []
        for i, c in docs:
            m = 25 + 75 * c.total() * n // length
            score = sum(
                math.floor(1000 * math.log((2 * n + 2) / (2 * df[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m)) for t in terms(text) if c[t]
            )
            if score > 0:
                scored.append((-score, i))
        out += [(item, rank, i, -s) for rank, (s, i) in enumerate(sorted(scored)[:k], 1)]
    return sorted(out)


def found(spark, path, docs, queries, k=10):
    lexical.write_index(docs, path)
    return sorted(map(tuple, lexical.search(spark.read.parquet(path), queries, k).collect()))


@pytest.mark.parametrize("segment", [2000, 1 << 22])
def test_best_documents_equal_brute_force(spark, tmp_path, monkeypatch, segment):
    monkeypatch.setattr(lexical, "SEGMENT_BYTES", segment)
    monkeypatch.setattr(lexical, "STEP", 2)
    rng = random.Random(5)
    words = [f"w{int(rng.paretovariate(0.7))}" for _ in range(3000)] + ["Été", "ÉTÉ", "a_b", "X1"]
    rows = [(i, " ".join(rng.choices(words, k=rng.choice([0, 1, 5, 30, 30, 200])))) for i in range(400)]
    rows += [(1000 + i, rows[7][1]) for i in range(20)]  # equal scores
    queries = [(i, rng.choice(rows)[1][:200]) for i in range(25)] + [(90, "w1 w1 W1 w2"), (91, "unseen"), (92, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    assert found(spark, f"{tmp_path}/i", docs, spark.createDataFrame(queries, "query_id long, text string")) == brute_force(rows, queries, 10)


def test_odd_documents_and_queries(spark, odd_docs, tmp_path):
    rows = [(r.doc_id, r.text) for r in odd_docs.collect()]
    queries = [(i, rows[i][1]) for i in range(0, 60, 9)] + [(70, "word ONE 12"), (71, None), (None, "word"), (0, rows[0][1])]
    asked = spark.createDataFrame([(*q, 1) for q in queries], "query_id long, text string, score int")
    expected = brute_force(rows, [q for q in queries[:-1] if q[0] is not None], 4)
    assert found(spark, f"{tmp_path}/i", odd_docs, asked, 4) == expected


def test_queries_in_several_blocks(spark, odd_docs, tmp_path, monkeypatch):
    asked = odd_docs.where("doc_id < 30").selectExpr("doc_id AS query_id", "text")
    whole = found(spark, f"{tmp_path}/a", odd_docs, asked)
    monkeypatch.setattr(lexical, "BLOCK_QUERIES", 7)
    assert found(spark, f"{tmp_path}/b", odd_docs, asked) == whole


def test_empty_tables(spark, odd_docs, tmp_path):
    asked = odd_docs.selectExpr("doc_id AS query_id", "text")
    assert found(spark, f"{tmp_path}/a", odd_docs.limit(0), asked) == []
    assert found(spark, f"{tmp_path}/b", odd_docs, asked.limit(0)) == []
