"""Made-up texts for the tests."""

import random

ENGLISH = "the of and to in that it was for with on as by from this are not have but they".split()
GERMAN = "der die und in den von zu das mit sich des auf für ist im dem nicht ein eine als".split()


def prose(seed: int, n: int, common: list[str] = ENGLISH) -> str:
    """``n`` words: common ones among random ones, in sentences."""
    rng = random.Random(seed)
    words = [rng.choice(common) if rng.random() < 0.5 else "".join(
        rng.choice("abdeghilmnorstu") for _ in range(rng.randint(3, 9))) for _ in range(n)]
    return " ".join(w + "." if i % 11 == 10 else w for i, w in enumerate(words))


def documents(spark, texts, first=0):
    """A table with the ids ``first, first + 1, ...`` and extra columns named like results."""
    rows = [(first + i, t, f"s{i % 2}", "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, kept string, row string").repartition(3)
