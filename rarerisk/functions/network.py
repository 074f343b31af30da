"""Feed-forward network evaluation inside Spark tasks.

The weights travel with the scoring function, which Spark ships as a broadcast
variable once it is larger than a megabyte; each Arrow batch of rows becomes one NumPy matrix product per layer, with no per-row Python.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

ACTIVATIONS = ("relu", "sigmoid")


@dataclass(frozen=True)
class Layer:
    n_in: int
    n_out: int
    activation: str
    weights: np.ndarray  # shape (n_in, n_out), row-major from the layer table
    bias: np.ndarray     # shape (n_out,)


def activate(z: np.ndarray, activation: str) -> np.ndarray:
    if activation == "relu":
        return np.maximum(z, 0.0)
    if activation == "sigmoid":
        return 1.0 / (1.0 + np.exp(-z))
    raise ValueError(f"unknown activation {activation}")


# Rows go through the matrix products in blocks of exactly this many (the last
# padded): BLAS rounding can depend on the matrix shape, and a row's result must
# not depend on how many rows share its batch.
ROW_BLOCK = 256


def forward(layers: list[Layer], x: np.ndarray) -> np.ndarray:
    """Probabilities for the rows of ``x`` (n, n_in); NaN rows stay NaN."""
    n = x.shape[0]
    padded = np.zeros((-(-n // ROW_BLOCK) * ROW_BLOCK, x.shape[1]))
    padded[:n] = x
    out = np.empty(padded.shape[0])
    for start in range(0, padded.shape[0], ROW_BLOCK):
        h = padded[start:start + ROW_BLOCK]
        for layer in layers:
            h = activate(h @ layer.weights + layer.bias, layer.activation)
        out[start:start + ROW_BLOCK] = h[:, 0]
    return out[:n]


def probability_udf(layers: list[Layer]):
    """A vectorised UDF of an array column of input features giving the
    network's probability; a null array or any missing element gives null."""
    frozen = [Layer(l.n_in, l.n_out, l.activation, np.ascontiguousarray(l.weights, dtype=np.float64),
                    np.asarray(l.bias, dtype=np.float64)) for l in layers]
    n_in = frozen[0].n_in
    missing = np.full(n_in, np.nan)

    @F.pandas_udf(T.DoubleType())
    def predict(features: pd.Series) -> pd.Series:
        if len(features) == 0:
            return pd.Series([], dtype="float64")
        rows = [missing if v is None else v for v in features.to_numpy()]
        x = np.asarray(np.stack(rows), dtype=np.float64)
        with np.errstate(over="ignore", invalid="ignore"):
            p = forward(frozen, x)
        out = pd.Series(p)
        return out.where(~np.isnan(p), None)

    return predict


def network_probability(layers: list[Layer], scaled: Column) -> Column:
    """Probability of the network for an array column of scaled features."""
    return probability_udf(layers)(scaled)
