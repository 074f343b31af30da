"""A quality classifier: n-gram indicators scaled by naive Bayes log-count ratios under a linear hinge-loss model."""

from __future__ import annotations

import re
import unicodedata
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLOTS = 1 << 18
GRAM_WORDS = 4
TRAINING_ROWS = 4_000
FOLDS = 5
RUN = re.compile(r"(.)\1+", re.DOTALL)
SHAPE_CHARS = 8
MULTIPLIERS = np.array([0x9E3779B97F4A7C15, 0xC2B2AE3D27D4EB4F, 0x165667B19E3779F9, 0x27D4EB2F165667C5], np.uint64)


class _Classes(dict):
    """For str.translate: letters by case, digits as 0, all else as it is."""

    def __missing__(self, char: int) -> int:
        kind = unicodedata.category(chr(char))
        self[char] = found = ord("A") if kind == "Lu" else ord("a") if kind[0] in "LM" else ord("0") if kind[0] == "N" else char
        return found


class _Shapes(dict):
    """Hash of each word's shape: its character classes with runs cut to one."""

    classes = _Classes()

    def __missing__(self, word: str) -> int:
        self[word] = code = crc32(RUN.sub(r"\1", word.translate(self.classes))[:SHAPE_CHARS].encode("utf-8", "replace"))
        return code


def indicators(text: str | None, shapes: dict[str, int]) -> np.ndarray:
    """Slots of the n-grams of one to four word shapes in ``text``; a word also tells whether it repeats one of the last two."""
    words = (text or "").split()
    if not words:
        return np.zeros(0, np.int64)
    codes = np.fromiter(map(shapes.__getitem__, words), np.uint64, len(words))
    names = np.fromiter(map(hash, words), np.int64, len(words))
    codes[1:] += (names[1:] == names[:-1]).astype(np.uint64) << np.uint64(33)
    codes[2:] += (names[2:] == names[:-2]).astype(np.uint64) << np.uint64(34)
    grams, found = np.zeros(len(codes), np.uint64), []
    for n in range(min(GRAM_WORDS, len(codes))):
        grams = grams[:len(codes) - n] + (codes[n:] + np.uint64(1)) * MULTIPLIERS[n]
        found.append((grams ^ grams >> np.uint64(29)) * MULTIPLIERS[0] >> np.uint64(46))
    return np.unique(np.concatenate(found)).astype(np.int64)


@dataclass
class QualityModel:
    """Weight of each slot, bias, and the slope and offset that turn a margin into a probability."""

    weights: np.ndarray
    bias: float
    slope: float
    offset: float

    def margin(self, slots: np.ndarray) -> float:
        return float(self.weights[slots].sum() / np.sqrt(len(slots) or 1)) + self.bias

    def score(self, slots: np.ndarray) -> float:
        return float(1 / (1 + np.exp(-np.clip(self.slope * self.margin(slots) + self.offset, -30, 30))))


def fit(rows: list[np.ndarray], labels: np.ndarray, cost: float = 1.0, sweeps: int = 30, seed: int = 7) -> QualityModel:
    """Fit on ``rows`` of slots with 0/1 ``labels``.

    The probability scale comes from all rows, each judged by a model that learnt from the other four fifths.
    """
    labels = np.asarray(labels, np.int64)
    if len(set(labels.tolist())) < 2:
        return QualityModel(np.zeros(SLOTS), 0.0, 0.0, 4.0 if labels.sum() else -4.0 if len(labels) else 0.0)
    # Folds hold equal shares of each class, so that few rows of a class are spread over all of them.
    fold = np.empty(len(rows), np.int64)
    order = np.random.default_rng(seed).permutation(len(rows))
    fold[order[np.argsort(labels[order], kind="stable")]] = np.arange(len(rows)) % FOLDS
    margins = np.zeros(len(rows))
    for k in range(FOLDS):
        part = _separate(rows, labels, np.flatnonzero(fold != k), cost, sweeps, seed)
        for i in np.flatnonzero(fold == k):
            margins[i] = part.margin(rows[i])
    model = _separate(rows, labels, np.arange(len(rows)), cost, sweeps, seed)
    model.slope, model.offset = _scale(margins, labels)
    return model


def _separate(rows: list[np.ndarray], labels: np.ndarray, learn: np.ndarray, cost: float, sweeps: int, seed: int) -> QualityModel:
    """Separating weights learnt from the rows ``learn``, without a probability scale.

    Each indicator is scaled by its log-count ratio between the classes and each row by the root of
    its number of indicators. Dual coordinate descent takes rows in random order and solves each
    one's dual variable exactly; rows of the rarer class weigh more.
    """
    random = np.random.default_rng(seed)
    counts = np.ones((2, SLOTS))
    for i in learn:
        counts[labels[i], rows[i]] += 1
    ratio = np.log(counts[1] / counts[1].sum()) - np.log(counts[0] / counts[0].sum())
    values = {i: ratio[rows[i]] / np.sqrt(len(rows[i]) or 1) for i in learn}
    norms = {i: float(v @ v) + 1 for i, v in values.items()}
    share = np.bincount(labels[learn], minlength=2) / len(learn)
    most = cost / (2 * np.maximum(share, 1e-3))
    weights, bias, dual = np.zeros(SLOTS), 0.0, dict.fromkeys(learn, 0.0)
    for _ in range(sweeps):
        for i in random.permutation(learn):
            sign = 2 * labels[i] - 1
            slope = sign * (float(weights[rows[i]] @ values[i]) + bias) - 1
            new = min(max(dual[i] - slope / norms[i], 0.0), most[labels[i]])
            if step := (new - dual[i]) * sign:
                weights[rows[i]] += step * values[i]
                bias += step
                dual[i] = new
    return QualityModel((weights * ratio).astype(np.float32), bias, 1.0, 0.0)


def _scale(margins: np.ndarray, labels: np.ndarray, steps: int = 50) -> tuple[float, float]:
    """Slope and offset of the logistic curve through ``labels``, by damped Newton steps."""
    x = np.stack([margins, np.ones_like(margins)])
    target = np.where(labels == 1, (labels.sum() + 1) / (labels.sum() + 2), 1 / ((1 - labels).sum() + 2))
    found = np.array([1.0, 0.0])
    for _ in range(steps):
        p = 1 / (1 + np.exp(-np.clip(found @ x, -30, 30)))
        change = np.linalg.solve((x * (p * (1 - p) + 1e-6)) @ x.T + 1e-3 * np.eye(2), x @ (target - p))
        found += change / max(1.0, float(np.abs(change).max()))
    return float(max(found[0], 1e-3)), float(found[1])


def slots_of(text: Column) -> Column:
    """Column of the indicator slots of ``text``."""
    @F.arrow_udf("array<int>")
    def of(batch: pa.Array) -> pa.Array:
        shapes = _Shapes()
        return pa.array([indicators(t.as_py(), shapes) for t in batch], pa.list_(pa.int32()))

    return of(text)


def train(documents: DataFrame, labels: DataFrame, max_rows: int = TRAINING_ROWS) -> QualityModel:
    """Fit on documents (``doc_id``, ``text``) that ``labels`` (``doc_id``, ``label`` 0 or 1) names.

    At most ``max_rows`` labelled ids are used, those with the least hash; their texts become slots on
    the executors. Null labels are left out, and of an id's several labels or texts one counts.
    """
    chosen = (labels.where(F.col("label").isin(0, 1) & F.col("doc_id").isNotNull()).groupBy("doc_id").agg(F.min("label").alias("label"))
              .orderBy(F.xxhash64("doc_id"), "doc_id").limit(max_rows))
    texts = documents.join(F.broadcast(chosen), "doc_id").groupBy("doc_id", "label").agg(F.min("text").alias("text"))
    rows = texts.select("label", slots_of(F.col("text")).alias("slots"), "doc_id").orderBy("doc_id").toPandas()
    return fit([np.asarray(s, np.int64) for s in rows["slots"]], rows["label"].to_numpy())


def quality_score(text: Column, model: QualityModel) -> Column:
    """Column with the probability that ``text`` is of good quality; null and empty texts get the model's base score."""
    @F.arrow_udf("double")
    def of(batch: pa.Array) -> pa.Array:
        shapes = _Shapes()
        return pa.array([model.score(indicators(t.as_py(), shapes)) for t in batch], pa.float64())

    return of(text)
