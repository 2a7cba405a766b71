"""Operators on whole tables, against brute force on small rows."""

import collections
import math
import random
import re

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from barlake.llm import jaccard, mixing, neighbours, urls


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def brute_classes(rows):
    sets = [shingles(r.text) for r in rows]
    root, links = list(range(len(rows))), [0] * len(rows)
    for i in range(len(rows)):
        for j in range(i):
            both = len(sets[i] & sets[j])
            if both and 5 * both >= 4 * len(sets[i] | sets[j]):
                links[i] += 1
                links[j] += 1
                a, b = root[i], root[j]
                root = [a if x == b else x for x in root]
    names = collections.defaultdict(list)
    for r, x in zip(rows, root, strict=True):
        names[x].append(r.doc_id)
    least = {x: min((i for i in ids if i is not None), default=None) for x, ids in names.items()}
    return collections.Counter((r.doc_id, least[x], n) for r, x, n in zip(rows, root, links, strict=True))


def test_only_texts_with_likely_partners_are_cut_into_shingles(spark):
    texts = spark.createDataFrame([(n, f"text {n % (1 << 22)}") for n in (5, 5, 5 + (1 << 22), -7, 9)], "node long, text string")
    found = jaccard.shingle_sets(texts, spark.createDataFrame([(5,), (-7,)], "node long"))
    assert sorted(r.node for r in found.collect()) == [-7, 5]


def test_one_row_of_each_class_stays_whatever_its_id(spark):
    one, two, three = (" ".join(f"{c}{i}" for i in range(60)) for c in "xyz")
    rows = [(7, one), (7, two), (7, one), (3, two + " end"), (None, three), (None, three), (None, three + " end"), (None, "alone"), (7, None), (7, None), (8, " "), (None, " ")]
    left = jaccard.without_similar(spark.createDataFrame(rows, "doc_id long, text string").repartition(3)).collect()
    assert len(left) == 8
    assert {(7, one), (3, two + " end"), (None, "alone"), (7, None), (8, " "), (None, " ")} < {*map(tuple, left)}
    assert sum((r.text or "").startswith("z0") for r in left) == 1


@pytest.mark.parametrize("block", [512, 7])
def test_similar_documents_equal_brute_force(spark, odd_docs, monkeypatch, block):
    monkeypatch.setattr(jaccard, "BLOCK_NODES", block)
    rng = random.Random(5)
    base = [f"w{i}" for i in range(90)]
    rows = []
    for i in range(40):  # near copies, some of them beyond the threshold from each other
        words = list(base)
        for k in rng.sample(range(90), i % 4):
            words[k] = f"x{i}"
        rows.append((1000 + i, " ".join(words)))
    docs = odd_docs.select("doc_id", "text").union(spark.createDataFrame(rows, "doc_id long, text string"))
    assert collections.Counter(map(tuple, jaccard.similar_documents(docs).collect())) == brute_classes(docs.collect())


def test_unlikely_pairs_are_dropped_and_likely_ones_kept():
    least = jaccard.least_matches()
    assert least[0] == 0 and least[jaccard.STEP] >= 4 and least[-1] < 0.8 * (len(least) - 1)
    assert all(a <= b for a, b in zip(least, least[1:], strict=False))


def test_mix_meets_its_targets(spark, odd_docs):
    rng = random.Random(2)
    rows = [(i, "w " * rng.randint(1, 40), rng.choice(["a", "b", "b", "b", "c", None])) for i in range(3000)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    sizes = collections.Counter()
    for _, text, source in rows:
        sizes[source] += len(text.split())
    order = [*sorted(k for k in sizes if k is not None), None]
    weight = {s: mixing.WEIGHTS[i % 3] for i, s in enumerate(order)}
    full, total = set(), sum(sizes.values())
    while True:  # share what is left by weight until no source is above its limit
        level = (total - sum(3 * sizes[s] for s in full)) / sum(weight[s] for s in order if s not in full)
        more = {s for s in order if s not in full and weight[s] * level > 3 * sizes[s]}
        if not more:
            break
        full |= more
    taken, targets = collections.Counter(), {}
    for r in mixing.ranked(*mixing.measured_mix(docs)).select(F.col("source").alias("s"), "size", mixing.copies(), "target").collect():
        taken[r.s] += r["size"] * r["copies"]
        targets[r.s] = r["target"]
        assert 0 <= r["copies"] <= 3
    for s in order:
        assert math.isclose(targets[s], 3 * sizes[s] if s in full else weight[s] * level)
        assert abs(taken[s] - targets[s]) <= 40
    first, again = (sorted(map(str, mixing.mixed(odd_docs).collect())) for _ in range(2))
    assert first == again and mixing.mixed(odd_docs).columns == odd_docs.columns


def test_documents_get_one_copy_more_as_often_as_their_chance_says(spark):
    """Documents of equal length differ only in their draws, so their shares are those of one document over many draws."""
    lengths = [1, 6, 25, 100, 700]
    rows = [(i, "w " * lengths[i % 5], "a" if i < 9000 else "b") for i in range(12_000)]
    found = mixing.ranked(*mixing.measured_mix(spark.createDataFrame(rows, "doc_id long, text string, source string")))
    groups = collections.defaultdict(list)
    for r in found.select("source", "size", "missing", "chance", "certain", mixing.copies()).collect():
        groups[r.source, r["size"]].append(r)
    for source in "ab":
        own = {size: group for (s, size), group in groups.items() if s == source}
        chances = [own[size][0].chance for size in lengths]
        words = sum(size * len(group) * group[0].chance for size, group in own.items())
        assert chances == sorted(chances) and chances[0] < chances[-1] and math.isclose(words, own[1][0].missing)
        for size, group in own.items():
            share = sum(r.copies - r.certain for r in group) / len(group)
            assert abs(share - group[0].chance) < 4 * math.sqrt(0.25 / len(group))


def test_neighbours_equal_brute_force(spark):
    rng = np.random.default_rng(3)
    matrix = rng.normal(size=(300, 8)).round(3)
    matrix[40:120] = matrix[40]  # many equal vectors
    rows = [(i, v.tolist(), "x") for i, v in enumerate(matrix)]
    bad = [(900, None, "x"), (920, [], "x"), (940, [0.0] * 8, "x"), (960, [None] + [1.0] * 7, "x"), (980, [float("nan")] * 8, "x")]
    vectors = spark.createDataFrame([*rows, *bad, rows[40]], "vec_id long, embedding array<double>, score string")
    found = collections.defaultdict(list)
    for r in neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 20 = 0"), 20).orderBy("query_id", "rank").collect():
        found[r.query_id].append((r.vec_id, r.score))
    assert sorted(found) == list(range(0, 300, 20))
    hits = 0
    for query, got in found.items():
        scores = (matrix * matrix[query]).sum(axis=1)
        best = sorted((-s, i) for i, s in enumerate(scores) if i != query)[:20]
        hits += len({i for _, i in best} & {i for i, _ in got})
        assert all(math.isclose(s, scores[i]) for i, s in got) and len(got) == 20
    assert hits >= 0.98 * 20 * len(found)


def test_urls_follow_rules_then_models(spark):
    rng = random.Random(6)
    good = [f"https://{rng.choice(['news', 'wiki'])}{i}.com/page/{i}" for i in range(200)]
    bad = [f"http://x.example.com/en/win-casino-{i}" for i in range(200)]
    odd = ["HTTP://WWW.Example.COM/en/a?b#c", "ftp://a.net/es/", "http://b.net", "no scheme", None, "", "x://é.COM/é?q", "http://example.com/en/"]
    new = ["https://wiki9.org/page/7", "http://x.example.org/en/win-casino-7", "x.example.org/en/win-casino-7"]
    pages = spark.createDataFrame(list(enumerate([*odd, *new, *good, *bad])), "page_id long, url string")
    found = {r.page_id: r for r in urls.filter_urls(pages, urls.RULES).collect()}
    assert [(found[i].host, found[i].path, found[i].rule) for i in range(8)] == [
        ("www.example.com", "/en/a", "www.example.com/en/"), ("a.net", "/es/", "net/es/"), ("b.net", "", None), ("", "", None),
        ("", "", None), ("", "", None), ("é.com", "/é", "com/"), ("example.com", "/en/", "example.com/en/"),
    ]
    assert [found[i].verdict for i in (0, 1, 3, 4, 5, 7, 8, 9, 10)] == ["allow", "block", "allow", "allow", "allow", "block", "allow", "block", "block"]


def test_url_ratios_count_every_context_by_itself(spark):
    rng = random.Random(8)
    rows = [(f"x://{'ab'[i % 2]}/{''.join(rng.choices('abcdefghijklmnop' if i % 3 else 'klmnopqrstuvwxyz', k=50))}", i % 2) for i in range(3000)]
    joint, contexts = collections.Counter(), collections.Counter()

    def ends(url):
        padded = "\0" * 5 + url
        return [[padded[i - k : i + 1] for k in range(6)] for i in range(5, len(padded))]

    pages = spark.createDataFrame([(i, u) for i, (u, _) in enumerate(rows)], "page_id long, url string")
    apart = {r.url for r in pages.where("pmod(xxhash64(url), 5) = 0").collect()}
    for url, kind in rows:
        for strings in ends(url) if url not in apart else ():
            joint.update((kind, s) for s in strings)
            contexts.update((kind, len(s), s[:-1]) for s in strings)
    assert len(joint) > 3 * 65_536

    def nats(strings, kind):
        chance = 1 / 256
        for s in strings:
            chance = (joint[kind, s] + 4 * chance) / (contexts[kind, len(s), s[:-1]] + 4)
        return math.log(chance)

    found = urls.filter_urls(pages, [("a/", "block"), ("b/", "allow")]).collect()
    assert len(found) == len(rows)
    for r in found[::10]:
        each = [nats(s, 1) - nats(s, 0) for s in ends(rows[r.page_id][0])]
        assert math.isclose(r.ratio, sum(each) / len(each), abs_tol=1e-9)


def test_stages_keep_columns_and_take_odd_and_empty_tables(spark, odd_docs, tmp_path):
    labels = [(i, int(i % 7 > 0), 0) for i in range(60)]
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    for docs in (odd_docs, odd_docs.limit(0)):
        for name, stage in corpus_pipeline.STAGES:
            found = stage(spark, docs, str(tmp_path))
            if name == "encoding":
                assert found.columns == ["doc_id", "ids"]
            else:
                assert found.columns == docs.columns
            assert found.count() <= 3 * docs.count()


def test_pipeline_hands_texts_to_workers_in_small_batches(spark, tmp_path, monkeypatch):
    spark.range(0, 40, 1, 1).select("id", F.repeat(F.lit("text "), 100_000).alias("text")).write.parquet(f"{tmp_path}/documents.parquet")

    def sizes(batches):
        for batch in batches:
            yield pa.record_batch([pa.array([batch.nbytes])], ["bytes"])

    stage = corpus_pipeline.in_small_batches(lambda spark, docs, sf_dir: docs.mapInArrow(sizes, "bytes long"))
    monkeypatch.setattr(corpus_pipeline, "STAGES", [("sizes", stage)])
    before = spark.conf.get(corpus_pipeline.BATCH_LIMIT)
    found = [r["bytes"] for r in corpus_pipeline.run(spark, str(tmp_path)).collect()]
    assert sum(found) > 20_000_000 and max(found) < 5_000_000
    assert spark.conf.get(corpus_pipeline.BATCH_LIMIT) == before
