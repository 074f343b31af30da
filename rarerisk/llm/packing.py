"""Packing tokenized documents into as few fixed-length training sequences as possible.

Only the number of pieces of each length matters for how well they pack, so the search runs on a
table of at most ``capacity`` counts, whatever the size of the corpus, and its fillings are repeated
over all pieces of the same lengths. Spark numbers the pieces of each length and looks up each
one's place.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rarerisk.llm.byte_tokens import ByteTokenizer
from rarerisk.session import checkpoint

MOST_STEPS = 300_000
PIECE = "piece int, start long, length long, ids binary"

Filling = tuple[int, ...]


def least_sequences(counts: np.ndarray) -> int:
    """A number of sequences below which no packing of ``counts`` pieces by length can go.

    For each bound k up to half a sequence, pieces longer than half need a sequence each, and those of
    k tokens or more only fit beside pieces that leave k tokens free.
    """
    capacity = len(counts) - 1
    lengths = np.arange(capacity + 1)
    number, tokens = np.cumsum(counts), np.cumsum(counts * lengths)
    k = np.arange(1, capacity // 2 + 1)
    half, beside = capacity // 2, capacity - k
    large = number[-1] - number[half]
    free = (number[beside] - number[half]) * capacity - (tokens[beside] - tokens[half])
    small = tokens[half] - tokens[k - 1]
    over = np.maximum(0, -(-(small - free) // capacity))
    return int(large + (over.max() if len(k) else 0))


def best_fit(counts: np.ndarray) -> list[tuple[Filling, int]]:
    """Fillings and how often each is used: every piece, longest first, goes where it leaves the least room."""
    capacity = len(counts) - 1
    groups: list[list[tuple[Filling, int]]] = [[] for _ in range(capacity + 1)]
    for length in np.flatnonzero(counts)[::-1].tolist():
        left = int(counts[length])
        for room in range(length, capacity + 1):
            while left and (groups[room] or room == capacity):
                filling, copies = groups[room].pop() if groups[room] else ((), left)
                fit = min(room // length, left)
                used = min(copies, left // fit)
                if filling and used < copies:
                    groups[room].append((filling, copies - used))
                groups[room - fit * length].append((filling + (length,) * fit, used))
                left -= fit * used
            if not left:
                break
    return [group for room in groups for group in room]


class BinCompletion:
    """Branch and bound over ways to complete the sequence of the longest piece left.

    Completions come with the least waste first, without those that another one dominates. A branch ends
    once its waste rules out fewer sequences than the best packing so far, which is found by best fit at the
    root and below the first completions. After ``most_steps`` steps the best packing found so far stands; it
    always holds every piece.
    """

    def __init__(self, counts: np.ndarray, most_steps: int = MOST_STEPS):
        self.counts = counts.astype(np.int64)
        self.capacity = len(counts) - 1
        self.steps = most_steps
        self.used = 0
        self.best: list[tuple[Filling, int]] = []
        self.fewest = int(self.counts.sum()) + 1
        self.keep(best_fit(self.counts))

    def sums(self, left: np.ndarray, total: int, longest: int, used: int = 0) -> Iterator[Filling]:
        """Sets of the pieces ``left`` with ``total`` tokens together, the longest piece first.

        None is over ``longest``, a length of which ``used`` pieces are taken already.
        """
        if not total:
            yield ()
            return
        for length in np.flatnonzero(left[:min(total, longest) + 1])[::-1].tolist():
            taken = used if length == longest else 0
            self.steps -= 1
            if self.steps < 0:
                return
            if left[length] > taken:
                for rest in self.sums(left, total - length, length, taken + 1):
                    yield (length, *rest)

    @staticmethod
    def dominated(filling: Filling, left: np.ndarray, room: int) -> bool:
        """Whether one of the pieces ``left`` could join the filling, or take the place of one or two of it."""
        others = left.copy()
        np.subtract.at(others, list(filling), 1)
        lengths, slack = np.flatnonzero(others), room - sum(filling)
        pairs = [a + b for i, a in enumerate(filling[:8]) for b in filling[i + 1:8]]
        swaps = [(1, slack), *((a + 1, a + slack) for a in filling), *((p, p + slack) for p in pairs)]
        return any(np.searchsorted(lengths, a) < np.searchsorted(lengths, b, "right") for a, b in swaps)

    def completions(self) -> Iterator[tuple[Filling, int]]:
        """Fillings around the longest piece left, each with how often to use it: as often as it can be, or once."""
        counts, used = self.counts.copy(), self.used
        longest = int(np.flatnonzero(counts)[-1])
        room, tokens = self.capacity - longest, int(counts @ np.arange(self.capacity + 1))
        left = counts.copy()
        left[longest] -= 1
        for total in range(room, -1, -1):
            if used + -(-(tokens + room - total) // self.capacity) >= self.fewest:
                return
            for filling in self.sums(left, total, total):
                if self.dominated(filling, left, room):
                    continue
                whole = (longest, *filling)
                most = min(int(counts[n]) // k for n, k in Counter(whole).items())
                yield whole, most
                if filling == (room,):  # no other filling is better
                    return
                if most > 1:
                    yield whole, 1

    def change(self, filling: Filling, copies: int) -> None:
        np.subtract.at(self.counts, list(filling), copies)
        self.used += copies

    def keep(self, packing: list[tuple[Filling, int]]) -> None:
        """Make ``packing`` the best one so far if it has fewer sequences."""
        size = sum(copies for _, copies in packing)
        if size < self.fewest:
            self.best, self.fewest = packing, size

    def solve(self) -> list[tuple[Filling, int]]:
        """The packing with the fewest sequences found: fillings and how often each is used."""
        least = least_sequences(self.counts)
        path: list[tuple[Filling, int]] = []
        nodes = [self.completions()] if self.counts.any() else []
        while nodes and self.steps >= 0 and self.fewest > least:
            step = next(nodes[-1], None)
            if step is None:
                nodes.pop()
                if path:
                    filling, copies = path.pop()
                    self.change(filling, -copies)
                continue
            path.append(step)
            self.change(*step)
            left = self.counts.any()
            if not left or len(path).bit_count() == 1:
                self.keep(path + best_fit(self.counts))
            if left and self.used + least_sequences(self.counts) < self.fewest:
                nodes.append(self.completions())
            else:
                path.pop()
                self.change(step[0], -step[1])
        return self.best


def pieces_of(ids: np.ndarray, capacity: int) -> list[dict]:
    """``ids`` as pieces of ``capacity`` tokens, the first of which may be shorter."""
    first = (len(ids) - 1) % capacity + 1 if len(ids) else 0
    starts = [0, *range(first, len(ids), capacity)]
    return [{"piece": i, "start": a, "length": b - a, "ids": ids[a:b].tobytes()}
            for i, (a, b) in enumerate(zip(starts, [*starts[1:], len(ids)]))]


def token_pieces(text: Column, tokenizer: str, capacity: int, end_id: int) -> Column:
    """Array of a text's pieces of at most ``capacity`` tokens; ``end_id`` is the last token of every text.

    ``ids`` holds unsigned little-endian 32-bit numbers. A null or empty text is one piece, its end token.
    """
    held: list[ByteTokenizer] = []

    @F.arrow_udf(f"array<struct<{PIECE.replace(' ', ':').replace(',:', ',')}>>")
    def pieces(batch: pa.Array) -> pa.Array:
        if not held:
            held.append(ByteTokenizer(tokenizer))
        fields = pa.struct([("piece", pa.int32()), ("start", pa.int64()), ("length", pa.int64()), ("ids", pa.binary())])
        return pa.array((pieces_of(np.append(held[0].encode(t.as_py()), end_id).astype("<u4"), capacity) for t in batch),
                        pa.list_(fields))

    return pieces(text)


def places(length: Column, number: Column, packing: list[tuple[Filling, int]]) -> Column:
    """Sequence and offset of the ``number``-th piece (from 0) of a length, as a struct."""
    taken: Counter[int] = Counter()
    slots, first = [], 0
    for filling, copies in packing:
        offset = 0
        for size in filling:
            slots.append((size, taken[size], first, offset))
            taken[size] += copies
            offset += size
        first += copies
    table = np.array(sorted(slots), np.int64).reshape(-1, 4)

    @F.arrow_udf("sequence_id long, offset long")
    def placed(sizes: pa.Array, numbers: pa.Array) -> pa.Array:
        sizes, numbers = sizes.to_numpy(zero_copy_only=False), numbers.to_numpy(zero_copy_only=False)
        found = np.empty(len(sizes), np.int64)
        for size in np.unique(sizes):
            of_size = np.searchsorted(table[:, 0], [size, size + 1])
            rows = sizes == size
            found[rows] = of_size[0] + np.searchsorted(table[slice(*of_size), 1], numbers[rows], "right") - 1
        slot = table[found]
        return pa.StructArray.from_arrays([pa.array(slot[:, 2] + numbers - slot[:, 1]), pa.array(slot[:, 3])],
                                          ["sequence_id", "offset"])

    return placed(length, number)


def pack(pieces: DataFrame, capacity: int, most_steps: int = MOST_STEPS) -> DataFrame:
    """``pieces`` (with a ``length`` of 1 to ``capacity``) with ``sequence_id`` and ``offset``.

    Pieces in one sequence follow each other without gaps from offset 0. Every row is placed, repeated
    ones and those with nulls in other columns too; columns that already have one of the two names are
    replaced. The driver holds one count per length. Pieces are numbered within the partitions
    of a checkpoint, so a length that many pieces share is spread over tasks.
    """
    row = F.struct(*[F.col(f"`{c}`") for c in pieces.columns if c not in ("sequence_id", "offset")])
    held = checkpoint(pieces.select(row.alias("row"), F.col("length").cast("long").alias("length")))
    held = held.withColumn("at", F.monotonically_increasing_id()).withColumn("part", F.shiftright("at", 33))
    by_part = checkpoint(held.groupBy("length", "part").agg(F.count(F.lit(1)).alias("n")))
    counts = np.zeros(capacity + 1, np.int64)
    for length, n in by_part.groupBy("length").agg(F.sum("n")).collect():
        counts[length] = n
    packing = BinCompletion(counts, most_steps).solve()
    earlier = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    before = by_part.select("length", "part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))
    within = F.row_number().over(Window.partitionBy("length", "part").orderBy("at"))
    numbered = held.withColumn("within", within).join(before, ["length", "part"])
    place = places(F.col("length"), F.col("before") + F.col("within") - 1, packing)
    return numbered.select("row", place.alias("place")).select("row.*", "place.*")
