"""Small document tables, made up for these tests, with the odd rows that real crawls have."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, component long, text_sha256 string"


def rows(seed: int = 1, n: int = 90) -> list[tuple]:
    """Random texts, copies, edited copies, shared passages, and null, empty, blank, short and very long ones."""
    rng = random.Random(seed)
    vocabulary = ["".join(rng.choices("abcdeéß", k=rng.randint(1, 6))) for _ in range(300)]
    sentence = lambda k: " ".join(rng.choices(vocabulary, k=k))
    passage, texts = sentence(20), [None, "", "  \n\t", "one", "One two", "one  two", "A\u00a0b c", sentence(30_000)]
    while len(texts) < n:
        kind = rng.randrange(6)
        old = rng.choice(texts) or "x"
        if kind == 0:
            texts.append(old.replace(" ", "\n", 3))
        elif kind == 1:
            words = old.split(" ")[:300]
            for _ in range(rng.randint(1, 4)):
                words[rng.randrange(len(words))] = rng.choice(vocabulary)
            texts.append(" ".join(words))
        elif kind == 2:
            texts.append(f"{sentence(9)}  {passage}\t{sentence(5)} ")
        else:
            texts.append(sentence(rng.randint(3, 120)).capitalize())
    ids = rng.sample(range(-5, 10 * n), n)
    return [(i, t, rng.choice(["en", "de", None]), rng.choice(["a", "b", "b", None]), 7, "x") for i, t in zip(ids, texts)]


def table(spark, data: list[tuple]):
    return spark.createDataFrame(data, SCHEMA)
