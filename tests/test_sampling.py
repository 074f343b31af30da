"""Splits, SMOTE and the training workflow's training-data counts."""

import numpy as np
import pytest
from pyspark.sql import functions as F


def labelled(spark, n_neg=950, n_pos=50, copies_of_first=1):
    rows = [(i, 0) for i in range(n_neg)] + [(n_neg + i, 1) for i in range(n_pos)]
    rows += [(0, 0)] * (copies_of_first - 1)
    return spark.createDataFrame(rows, "id long, stroke int")


def split_counts(decided):
    out = decided.groupBy("stroke").agg(F.sum("test_copies").alias("t"), F.sum("copies").alias("n")).collect()
    return {r["stroke"]: (r["t"], r["n"] - r["t"]) for r in out}


def points(spark, n, dim=4, seed=0):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, dim))
    return spark.createDataFrame([(i, [float(v) for v in x[i]]) for i in range(n)], "id long, features array<double>"), x


def test_large_copy_counts_expand_in_chunks(spark, monkeypatch):
    from rarerisk.operators import ranking

    monkeypatch.setattr(ranking, "COPY_CHUNK", 7)
    df = spark.createDataFrame([(1, 50), (2, 3), (3, 7), (4, 8)], "id long, n long")
    rows = ranking.expand_copies(df, "n")
    got = {r["id"]: r["count"] for r in rows.groupBy("id").count().collect()}
    assert got == {1: 50, 2: 3, 3: 7, 4: 8}
