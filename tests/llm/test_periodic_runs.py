import random

import pytest

from canvass.llm.periodic_runs import find_periodic_runs, run_digests
from tests.llm.texts import documents, prose


def runs_by_definition(words, min_length, exponent):
    found = []
    for q in range(1, len(words) // exponent + 1):
        same = [a == b for a, b in zip(words, words[q:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if equal:
                continue
            run = words[start:i + q]
            if i > start and len(run) >= max(min_length, exponent * q) and not any(
                    run[p:] == run[:-p] for p in range(1, q)):
                found.append((start, len(run), q))
            start = i + 1
    return sorted(found, key=lambda r: (r[0], r[2]))


def collapse(words, runs):
    dropped = {i for start, length, q in runs for i in range(start + q, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in dropped)


def loops(rng):
    """Words with loops of many periods, in small and large vocabularies."""
    words = []
    for _ in range(rng.randint(0, 6)):
        known = [str(i) for i in range(rng.choice([2, 9, 500]))]
        period = rng.choices(known, k=rng.choice([1, 2, 3, 7, 8, 9, 11, 12, 13, 16, 17, 24, 25, 33]))
        words += [period[i % len(period)] for i in range(rng.randint(0, 5 * len(period) + 10))]
    return words


@pytest.mark.parametrize("min_length, exponent", [(24, 3), (7, 4), (3, 3)])
def test_all_runs_of_the_definition_are_found(spark, min_length, exponent):
    rng = random.Random(min_length)
    texts = [(rng.choice(" \n\t").join(loops(rng)) + rng.choice(["", "  "])) for _ in range(400)]
    texts += [None, "", "  ", "a", "a " * 50_000, "é ü " * 12, prose(1, 5000), *["x y " * 20] * 3]
    found = find_periodic_runs(documents(spark, texts), "text", min_length, exponent, collapsed="kept")
    for row in found.collect():
        words = (texts[row.doc_id] or "").split()
        runs = [tuple(r) for r in row.runs]
        if len(words) < 50_000:
            assert runs == runs_by_definition(words, min_length, exponent)
        else:
            assert runs == [(0, 50_000, 1)]
        assert row.kept == collapse(words, runs)
        assert row.row == "x"


def test_leading_run_is_the_one_with_most_periods(spark):
    texts = ["a b " * 15 + "c d e " * 10, "a b c " * 10 + "x " + "e f g " * 10, "one two three"]
    got = run_digests(find_periodic_runs(documents(spark, texts))).orderBy("doc_id").collect()
    assert [tuple(r)[1:6] for r in got] == [
        (2, 0, 30, 2, 15000), (2, 0, 30, 3, 10000), (0, None, None, None, None)]
    assert find_periodic_runs(documents(spark, texts).limit(0)).count() == 0
    with pytest.raises(ValueError):
        find_periodic_runs(documents(spark, texts), exponent=2)
