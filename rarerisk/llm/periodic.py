"""Stretches of words that repeat with a fixed period, and texts without the repetitions."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from rarerisk.llm.vocabulary import slices

LEAST_WORDS = 6
LEAST_PERIODS = 4
RUN = "array<struct<start:long,length:long,period:long>>"


def same_pairs(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """One number per distinct pair of numbers."""
    if not len(first):
        return first
    return np.unique(first * (int(second.max()) + 1) + second, return_inverse=True)[1]


def active_lags(words: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Per octave of lags: the words a match must reach back, the places where one is active, and its lag.

    A run of period q repeats q words three more times. Of all earlier occurrences of a word, only the nearest
    one with the same 3 * 2**e words up to it can then continue a run with a period of 2**e up to 2**(e + 1): a
    nearer one would give the run a shorter period. That leaves one lag per word and octave, however
    often a word occurs. Places that no longer match drop out of all higher octaves.
    """
    places = np.arange(2, len(words))
    same = same_pairs(same_pairs(words[:-2], words[1:-1]), words[2:]) if len(places) else places
    reach, least = 3, 1
    while len(places):
        order = np.argsort(same, kind="stable")
        repeated = same[order[1:]] == same[order[:-1]]
        lags = np.zeros(len(places), np.int64)
        lags[order[1:]] = np.where(repeated, places[order[1:]] - places[order[:-1]], 0)
        active = (lags >= least) & (lags < 2 * least)
        yield reach, places[active], lags[active]
        # A longer match needs repeated words here and where its first half ends.
        occurs = np.zeros(len(places), bool)
        occurs[order[1:]] |= repeated
        occurs[order[:-1]] |= repeated
        places, same = places[occurs], same[occurs]
        halves = np.searchsorted(places, places - reach)
        ends = np.flatnonzero((halves < len(places)) & (places[np.minimum(halves, len(places) - 1)] == places - reach)) \
            if len(places) else places
        places, same = places[ends], same_pairs(same[halves[ends]], same[ends])
        reach, least = 2 * reach, 2 * least


def periodic_runs(words: np.ndarray) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch of 6 or more ``words`` that holds its shortest period 4 times.

    Reads the places of each octave in order. An earlier occurrence at the active lag lengthens that lag's
    match; once the match ends, its run is given out if it is long enough.
    """
    runs = []
    for reach, places, lags in active_lags(words):
        last = active = matched = 0
        for place, lag in zip([*places.tolist(), -1], [*lags.tolist(), 0]):
            if lag == active and place == last + 1:
                matched += 1
            else:
                if active and matched + active >= max(LEAST_WORDS, LEAST_PERIODS * active):
                    runs.append((last - matched - active + 1, matched + active, active))
                active, matched = lag, reach
            last = place
    return sorted(runs, key=lambda run: (run[0], run[2]))


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """``words`` without those that a run holds after its first period."""
    change = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        change[start + period] += 1
        change[start + length] -= 1
    kept = np.cumsum(change[:-1]) == 0
    return [w for w, k in zip(words, kept.tolist()) if k]


def runs_of_texts(texts: list[bytes | None]) -> Iterator[tuple[list[tuple[int, int, int]], bytes]]:
    """The runs of each text and the text without repetitions, its words joined by single spaces."""
    for part in slices(texts):
        index: dict[bytes, int] = {}
        split = [(text or b"").split() for text in part]
        numbers = [np.fromiter((index.setdefault(w, len(index)) for w in words), np.int64, len(words)) for words in split]
        # A word of its own after each text keeps matches inside the text.
        flat = np.concatenate([np.append(n, len(index) + i) for i, n in enumerate(numbers)])
        ends = np.cumsum([len(n) + 1 for n in numbers])
        of_text: list[list[tuple[int, int, int]]] = [[] for _ in part]
        for start, length, period in periodic_runs(flat):
            i = int(np.searchsorted(ends, start, "right"))
            of_text[i].append((start - int(ends[i] - len(numbers[i]) - 1), length, period))
        for words, runs in zip(split, of_text):
            yield runs, b" ".join(without_repetitions(words, runs) if runs else words)


def word_runs(text: Column) -> Column:
    """Struct of a text's periodic ``runs``, by start and period, and its ``collapsed`` text.

    Words are what ASCII white space separates. A null or empty text has no runs and an empty collapsed text.
    """
    @F.arrow_udf(f"runs {RUN}, collapsed string")
    def found(batch: pa.Array) -> pa.Array:
        texts = batch.cast(pa.large_binary()).to_pylist()
        runs, collapsed = zip(*runs_of_texts(texts)) if texts else ((), ())
        fields = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])
        rows = [[dict(zip(("start", "length", "period"), run)) for run in found] for found in runs]
        return pa.StructArray.from_arrays([pa.array(rows, pa.list_(fields)), pa.array(collapsed, pa.binary()).cast(pa.string())],
                                          ["runs", "collapsed"])

    return found(text)
