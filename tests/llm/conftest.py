"""Small documents that the corpus tests share."""

import random

import pytest

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(rng: random.Random, n: int) -> str:
    return " ".join(rng.choice("alpha beta gamma delta rain stone river Light maple North wind é ñandú 42 so, end.".split()) + str(rng.randrange(60)) for _ in range(n))


@pytest.fixture(scope="session")
def rows():
    """Prose, near and exact copies, a shared passage, and null, empty, blank and long texts."""
    rng = random.Random(3)
    texts = [prose(rng, rng.randrange(5, 150)) for _ in range(60)]
    shared = prose(rng, 50)
    texts += [f"{prose(rng, 20)} {shared} {prose(rng, 20)}" for _ in range(6)]
    for i in range(6):
        words = texts[i + 10].split()
        words[len(words) // 2] = "changed"
        texts.append(" ".join(words))
    texts += [texts[0]] * 15 + [None, "", " \n\t ", "one", "one", "two words", "be " * 120, prose(rng, 6000)]
    return [(i * 3, t, "en", None if i % 9 == 0 else f"src{i % 4}", len(t or "")) for i, t in enumerate(texts)]


@pytest.fixture(scope="session")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3).cache()


@pytest.fixture(scope="session")
def none(spark):
    """An empty table of documents."""
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def clashing(docs):
    """The documents with further columns named like the operators' own."""
    from pyspark.sql import functions as F

    names = ["size", "slot", "shard", "row_key", "component", "node", "tokens", "target", "copies", "kept", "start", "next_text", "part", "score", "words"]
    return docs.select("*", *[F.lit("x").alias(n) for n in names])
