"""Periodic runs of words against a search of every period."""

import random

import numpy as np
from pyspark.sql import functions as F

from rarerisk.llm.periodic import periodic_runs, runs_of_texts, word_runs
from rarerisk.llm.queries import periodic_words


def every_run(words: list) -> list[tuple[int, int, int]]:
    """(start, length, period) by comparing all words a period apart, for every period."""
    found = []
    for period in range(1, len(words) // 4 + 1):
        equal = [words[i] == words[i - period] for i in range(period, len(words))] + [False]
        first = None
        for i, same in enumerate(equal):
            if same and first is None:
                first = i
            if not same and first is not None:
                start, length, first = first, i - first + period, None
                shorter = any(all(words[k] == words[k - p] for k in range(start + p, start + length)) for p in range(1, period))
                if length >= max(6, 4 * period) and not shorter:
                    found.append((start, length, period))
    return sorted(found, key=lambda run: (run[0], run[2]))


def periodic_text(rng: random.Random) -> list[str]:
    words = []
    letters = rng.choice(["ab", "abc", "abcdefgh"])
    for _ in range(rng.randint(0, 5)):
        unit = rng.choices(letters, k=rng.randint(1, 9))
        words += (unit * 9)[:rng.randint(1, 9 * len(unit))] if rng.random() < 0.6 else unit
    return words


def test_runs_equal_brute_force():
    rng = random.Random(5)
    texts = [periodic_text(rng) for _ in range(4000)]
    for words, (runs, collapsed) in zip(texts, runs_of_texts([" \n".join(w).encode() for w in texts])):
        assert runs == every_run(words)
        dropped = {k for start, length, period in runs for k in range(start + period, start + length)}
        assert collapsed.decode() == " ".join(w for k, w in enumerate(words) if k not in dropped)


def test_very_long_texts_take_time_in_proportion():
    assert periodic_runs(np.zeros(300_000, np.int64)) == [(0, 300_000, 1)]
    assert periodic_runs(np.arange(300_000) % 1000) == [(0, 300_000, 1000)]


def test_odd_texts_and_the_longest_run(spark):
    rows = [(1, None), (2, ""), (3, " \t\n"), (4, "x " * 6), (4, "x " * 6), (5, "a b c"), (None, "b" + " a b" * 4 + " c c c c c c c c"),
            (7, "é é é é é é")]  # words hold everything but ASCII white space
    df = spark.createDataFrame(rows, "doc_id long, text string")
    got = {(r.doc_id, r.n_runs, r.start, r.length, r.period, r.exponent_milli) for r in periodic_words(df).collect()}
    empty = (None, None, None, None)
    assert got == {(1, 0, *empty), (2, 0, *empty), (3, 0, *empty), (4, 1, 0, 6, 1, 6000), (5, 0, *empty), (None, 2, 0, 9, 2, 4500),
                   (7, 1, 0, 6, 1, 6000)}
    assert df.limit(0).select(word_runs(F.col("text"))).count() == 0
