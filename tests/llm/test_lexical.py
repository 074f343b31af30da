"""Ranked search against scoring every document with every query."""

import math
import random
import re

import numpy as np

from rarerisk.llm import lexical
from rarerisk.llm.lexical import best_documents, leaders

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def every_score(documents, queries, most=10):
    texts = [TERM.findall((text or "").translate(LOWER)) for _, text in documents]
    total, length = sum(map(bool, texts)), sum(map(len, texts))
    found = []
    for item, query in queries:
        scores = []
        for (doc_id, _), words in zip(documents, texts):
            score = 0
            for term in TERM.findall((query or "").translate(LOWER)):
                tf, df = words.count(term), sum(term in w for w in texts)
                spread = 100 - 75 + 75 * len(words) * total // length if length else 0
                score += math.floor(1000 * math.log((2 * total + 2) / (2 * df + 1))) * (10**9 * tf // (1000 * tf + 8 * spread)) if tf else 0
            if score:
                scores.append((-score, doc_id))
        found += [(item, rank, doc_id, -score) for rank, (score, doc_id) in enumerate(sorted(scores)[:most], 1)]
    return sorted(found)


def test_equals_scoring_every_document(spark, monkeypatch):
    rng = random.Random(2)
    words = [f"w{i}" for i in range(30)] + ["É", "é", "x-y", "A1", "a1", "中文"]
    texts = [" ".join(rng.choices(words, [1 / (i + 1) for i in range(len(words))], k=rng.choice([1, 5, 40]))) for _ in range(400)]
    documents = list(enumerate([*texts, *texts[:30], None, "", "?!", "w1 " * 5000]))
    queries = [(i, " ".join(rng.choices(words, k=rng.randint(1, 12)))) for i in range(25)] + [(90, None), (91, ""), (92, "unknown")]
    df = spark.createDataFrame(documents, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame([*queries, queries[0]], "item_id long, text string")
    want = every_score(documents, queries)
    assert sorted(map(tuple, best_documents(df, asked).collect())) == want
    monkeypatch.setattr(lexical, "QUERIES_A_PASS", 7)  # several passes give the same answers
    assert sorted(map(tuple, best_documents(df, asked).collect())) == want
    assert best_documents(df.limit(0), asked).count() == best_documents(df, asked.limit(0)).count() == 0


def test_leaders_equal_full_sums_with_ties():
    rng = np.random.default_rng(4)
    for _ in range(300):
        lists = []
        total = np.zeros(2000, np.int64)
        for _ in range(rng.integers(0, 6)):
            documents = np.flatnonzero(rng.random(2000) < rng.random())
            shares = rng.integers(0, rng.choice([3, 1000]), len(documents))
            order = np.lexsort((documents, -shares))
            lists.append((documents[order], shares[order]))
            total[documents] += shares
        want = [(int(d), int(total[d])) for d in np.lexsort((np.arange(2000), -total))[:10] if total[d]]
        assert leaders(lists, 10) == want
