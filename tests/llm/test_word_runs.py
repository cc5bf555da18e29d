"""Repeated stretches of words against a search by the definition."""

import random

import numpy as np

from rollstream.llm.word_runs import find_word_runs, word_runs


def plainly(words, least):
    """Every period's longest stretches, without those that a shorter period explains."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        for end in range(period, len(words) + 1):
            if end == len(words) or words[end] != words[end - period]:
                if end - start >= max(least, 2 * period):
                    runs.setdefault((start, end - start), period)
                start = end - period + 1
    return sorted(((s, n, q) for (s, n), q in runs.items()), key=lambda r: (r[0], r[2]))


def test_runs_follow_the_definition():
    rng = random.Random(1)
    for _ in range(1500):
        n, kinds = rng.randint(0, 70), rng.choice([1, 2, 3, 5, 30])
        words = [rng.randrange(kinds) for _ in range(n)]
        if n and rng.random() < 0.6:  # repeat the end
            start = rng.randrange(n)
            period = 1 + (n - start) // rng.randint(3, 10)
            words = [w if i < start else words[start + (i - start) % period] for i, w in enumerate(words)]
        least = rng.choice([2, 5, 12])
        assert word_runs(np.array(words, np.int64), least) == plainly(words, least)


def test_texts(spark):
    loop = "one two three four " * 4
    rows = [
        (1, f" a\tb {loop}\n c"), (2, None), (3, ""), (4, " \n"), (5, "no repeats here"), (None, "x " * 12), (1, f" a\tb {loop}\n c"), (6, "a\xa0a " * 30_000),
    ]
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id int, text string, runs int")
    found = sorted(((r["doc_id"] or 0, r["n_words"], [tuple(x) for x in r["runs"]], r["collapsed"]) for r in find_word_runs(docs).collect()))
    looped = (1, 19, [(2, 16, 4)], "a b one two three four c")
    assert found == [
        (0, 12, [(0, 12, 1)], "x"), looped, looped, (2, 0, [], ""), (3, 0, [], ""), (4, 0, [], ""), (5, 3, [], "no repeats here"), (6, 30_000, [(0, 30_000, 1)], "a\xa0a"),
    ]
    assert find_word_runs(docs.limit(0)).collect() == []
