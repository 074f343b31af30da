"""The network: forward pass, training and the model bundle."""

import numpy as np
import pytest
from pyspark.sql import functions as F
from rarerisk.functions.network import Layer, forward, network_probability


def small_layers():
    # Weights from an integer formula of their indices.
    w0 = np.array([[((i * 3 + j) % 5 - 2) / 4 for j in range(4)] for i in range(3)])
    w1 = np.array([[((i + 1) % 3 - 1) / 2] for i in range(4)])
    return [Layer(3, 4, "relu", w0, np.array([0.1, 0.0, -0.1, 0.2])), Layer(4, 1, "sigmoid", w1, np.array([0.05]))]


def test_udf_matches_numpy_and_nulls(spark):
    layers = small_layers()
    rows = [([1.0, 2.0, 3.0],), ([0.5, -1.0, 0.0],), ([1.0, None, 3.0],), (None,)]
    df = spark.createDataFrame(rows, "x array<double>")
    got = [r[0] for r in df.select(network_probability(layers, F.col("x"))).collect()]
    want = forward(layers, np.array([[1.0, 2.0, 3.0], [0.5, -1.0, 0.0]]))
    assert got[:2] == pytest.approx(list(want))
    assert got[2] is None and got[3] is None
