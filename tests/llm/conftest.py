import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, Score string, node string"


def sentence(rng, words, n=12):
    return " ".join(rng.choices(words, k=n)).capitalize() + "."


@pytest.fixture(scope="session")
def odd_docs(spark):
    """Documents made up for the tests: nulls everywhere, empty and very long texts, repeated rows, and columns whose names operators use."""
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdefgilmnorstu", k=rng.randint(2, 9))) for _ in range(400)]
    rows = [(i, "\n".join(sentence(rng, words) for _ in range(rng.randint(1, 12))), "xx", f"s{i % 4}") for i in range(60)]
    rows += [(100 + i, rows[0][1], "xx", "s0") for i in range(5)]
    rows += [(rows[1][0], *rows[1][1:]), (200, None, None, None), (201, "", "xx", None), (202, " \t\n\r ", None, "s1"), (None, "No id here", "xx", "s1")]
    rows += [(203, "word " * 60_000, "xx", "s2"), (204, "é" * 300_000, "xx", "s2"), (205, "one", "xx", "s3"), (206, "12 34 !!", None, "s3")]
    return spark.createDataFrame([(*r, "taken", "taken") for r in rows], SCHEMA).repartition(3)
