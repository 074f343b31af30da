"""Near-duplicate texts: SimHash fingerprints linked by a self-join over binary tries."""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.components import connected_components
from rarerisk.llm.joins import small_if_counted
from rarerisk.session import checkpoint

BITS = 64
SHINGLE_SEED = 42
GROUP_ROWS = 20_000
TASK_ROWS = 200_000
COMPARED_AT_ONCE = 64
PAIRS_AT_ONCE = 50_000


def simhash(text: str | None, shingle: int) -> int:
    """Fingerprint of ``text``: a bit is 1 if more than half of the shingles' XXH64 hashes have it.

    Words are runs of characters other than ASCII white space, with A-Z lower-cased; a text of
    fewer words than ``shingle`` is one shingle, and one without words has the fingerprint 0.
    """
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    grams = zip(*(words[i:] for i in range(shingle))) if len(words) >= shingle else [words]
    hashes = np.fromiter(map(partial(xxhash.xxh64_intdigest, seed=SHINGLE_SEED), map(b" ".join, grams)), "<u8")
    counts = np.zeros(BITS, np.int64)
    for start in range(0, len(hashes), 1 << 16):
        part = hashes[start:start + (1 << 16)].view(np.uint8).reshape(-1, 8)
        counts += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * counts > len(hashes), bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Column of the SimHash fingerprints of ``text`` as signed 64-bit numbers."""
    @F.arrow_udf("long")
    def of(batch: pa.Array) -> pa.Array:
        return pa.array([simhash(t.as_py(), shingle) for t in batch], pa.int64())

    return of(text)


class TrieJoin:
    """Links numbers that differ in few bits, by walking pairs of nodes of a binary trie.

    A node is a range of the sorted ``values``. Each step goes down one bit in both nodes of a
    pair; a pair is dropped once its prefixes differ in more than ``budget`` bits, or once all
    values below both nodes are already linked together. Small pairs are compared value by value.
    """

    def __init__(self, values: np.ndarray, budget: int):
        self.values, self.budget = values, budget
        self.labels = np.arange(len(values))
        self.changes = np.zeros(len(values), np.int64)

    def run(self, shared_bits: int) -> np.ndarray:
        """For each value the least place of a value linked to it; values meet only below a common prefix."""
        prefix = self.values >> np.uint64(BITS - shared_bits)
        low = np.flatnonzero(np.concatenate([[True], prefix[1:] != prefix[:-1]]))
        high = np.append(low[1:], len(prefix))
        self._relabel()
        todo = [(shared_bits, np.stack([low, high, low, high, np.zeros_like(low)]))]
        while todo:
            depth, pairs = todo.pop()
            if pairs.shape[1] > PAIRS_AT_ONCE:
                todo += [(depth, pairs[:, PAIRS_AT_ONCE:]), (depth, pairs[:, :PAIRS_AT_ONCE])]
                continue
            pairs = pairs[:, ~self._linked(pairs)]
            small = (pairs[1] - pairs[0]) * (pairs[3] - pairs[2]) <= COMPARED_AT_ONCE
            self._compare(pairs[:, small])
            if not small.all():
                todo += [(depth + 1, p) for p in self._below(pairs[:, ~small], depth) if p.shape[1]]
        return self.labels

    def _linked(self, pairs: np.ndarray) -> np.ndarray:
        a, a_end, b, b_end, _ = pairs
        one = (self.changes[a] == self.changes[a_end - 1]) & (self.changes[b] == self.changes[b_end - 1])
        return one & (self.labels[a] == self.labels[b]) & ((a != b) | (a_end - a > 0))

    def _below(self, pairs: np.ndarray, depth: int) -> list[np.ndarray]:
        """Pairs of child nodes, those that add a differing bit first, so that near ones are taken first."""
        a, a_end, b, b_end, differ = pairs
        a_mid, b_mid = self._middle(a, a_end, depth), self._middle(b, b_end, depth)
        other = a != b
        crossed = np.concatenate([np.stack([a, a_mid, b_mid, b_end, differ + 1]),
                                  np.stack([a_mid, a_end, b, b_mid, differ + 1])[:, other]], axis=1)
        same = np.concatenate([np.stack([a, a_mid, b, b_mid, differ]), np.stack([a_mid, a_end, b_mid, b_end, differ])], axis=1)
        return [p[:, (p[0] < p[1]) & (p[2] < p[3]) & (p[4] <= self.budget)] for p in (crossed, same)]

    def _middle(self, low: np.ndarray, high: np.ndarray, depth: int) -> np.ndarray:
        """First place in each node whose next bit is 1."""
        below = np.uint64(BITS - depth)
        start = self.values[low] >> below << below | np.uint64(1) << below - np.uint64(1)
        return np.clip(np.searchsorted(self.values, start), low, high)

    def _compare(self, pairs: np.ndarray) -> None:
        a, a_end, b, b_end, _ = pairs
        width = b_end - b
        sizes = (a_end - a) * width
        if not len(sizes):
            return
        at = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        width = np.repeat(width, sizes)
        i, j = np.repeat(a, sizes) + at // width, np.repeat(b, sizes) + at % width
        near = np.bitwise_count(self.values[i] ^ self.values[j]) <= self.budget
        self._unite(i[near], j[near])

    def _unite(self, i: np.ndarray, j: np.ndarray) -> None:
        united = False
        while (apart := self.labels[i] != self.labels[j]).any():
            united, i, j = True, i[apart], j[apart]
            a, b = self.labels[i], self.labels[j]
            np.minimum.at(self.labels, np.maximum(a, b), np.minimum(a, b))
            while (self.labels != (up := self.labels[self.labels])).any():
                self.labels = up
        if united:
            self._relabel()

    def _relabel(self) -> None:
        self.changes[1:] = np.cumsum(self.labels[1:] != self.labels[:-1])


def _link_groups(batches: Iterator[pa.RecordBatch], budget: int, shared_bits: int) -> Iterator[pa.RecordBatch]:
    """Links within each group of rows (``block``, ``rest``, ``fingerprint``), sorted by the first two."""
    def joined(rows: pa.Table) -> Iterator[pa.RecordBatch]:
        """Blocks are numbered in the ``shared_bits`` upper bits, so at most as many as these can count go in one trie."""
        block, rest, prints = (rows[c].to_numpy() for c in ("block", "rest", "fingerprint"))
        number = np.cumsum(np.diff(block, prepend=block[0]) != 0)
        cuts = np.searchsorted(number, np.arange(0, number[-1] + 1, 1 << shared_bits))
        for low, high in zip(cuts, np.append(cuts[1:], len(number))):
            group = (number[low:high] - number[low]).astype(np.uint64)
            values = group << np.uint64(BITS - shared_bits) | rest[low:high].astype(np.uint64)
            labels = TrieJoin(values, budget).run(shared_bits)
            linked = labels != np.arange(len(labels))
            part = prints[low:high]
            yield pa.RecordBatch.from_arrays([pa.array(part[linked]), pa.array(part[labels[linked]])], ["a", "b"])

    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= TASK_ROWS:
            rows = pa.Table.from_batches(held)
            block = rows["block"].to_numpy()
            last = int(np.searchsorted(block, block[-1]))
            if last:
                yield from joined(rows[:last])
            held = rows[last:].to_batches()
    if sum(map(len, held)):
        yield from joined(pa.Table.from_batches(held))


def near_links(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links ``a``, ``b`` that join all distinct ``fingerprint`` values within ``max_bits`` bits of each other.

    Numbers that differ in at most ``max_bits`` bits agree on one of ``max_bits + 1`` stretches of
    bits. Each value is filed under its stretches, and each file is a trie of its own. A file of more
    than ``GROUP_ROWS`` values is dealt to parts, and every two parts meet in one task. The links
    span the groups of near values; they are not all pairs.
    """
    width = BITS // (max_bits + 1)
    value = F.col("fingerprint")
    turned = [value if not i else F.shiftleft(value, i * width).bitwiseOR(F.shiftrightunsigned(value, BITS - i * width))
              for i in range(max_bits + 1)]
    filed = prints.select(value, F.posexplode(F.array(*turned)).alias("turn", "bits")).select(
        value, "turn", F.shiftrightunsigned("bits", BITS - width).alias("stretch"),
        F.col("bits").bitwiseAND((1 << BITS - width) - 1).alias("rest"))
    large = small_if_counted(filed.groupBy("turn", "stretch").count().where(F.col("count") > GROUP_ROWS)
                             .select("turn", "stretch", F.ceil(F.col("count") / GROUP_ROWS).cast("int").alias("parts")))
    part = F.pmod(F.xxhash64("fingerprint"), F.col("parts"))
    dealt = (filed.join(large, ["turn", "stretch"], "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
             .withColumn("part", part)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
             .select(F.xxhash64("turn", "stretch", F.least("part", "other"), F.greatest("part", "other")).alias("block"),
                     "rest", "fingerprint"))
    return (dealt.repartition("block").sortWithinPartitions("block", "rest")
            .mapInArrow(lambda batches: _link_groups(batches, max_bits, width), "a long, b long"))


def _grouped(documents: DataFrame, shingle: int, max_bits: int) -> tuple[DataFrame, DataFrame]:
    """(``doc_id``, ``text_hash``, ``fingerprint``) of each row, and the ``root`` and least id of each fingerprint."""
    prints = checkpoint(documents.select("doc_id", F.xxhash64("text").alias("text_hash"),
                                         fingerprint(F.col("text"), shingle).alias("fingerprint")))
    distinct = checkpoint(prints.groupBy("fingerprint").agg(F.min("doc_id").alias("least_id")))
    roots = connected_components(near_links(distinct, max_bits)).withColumnRenamed("node", "fingerprint")
    return prints, distinct.join(roots, "fingerprint", "left").withColumn("root", F.coalesce("root", "fingerprint"))


def near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """One row per row of ``documents``: ``doc_id``, ``fingerprint`` (16 hex digits) and ``component_id``.

    Texts are linked if their fingerprints differ in at most ``max_bits`` bits, and
    ``component_id`` is the least id that links lead to (null if all its ids are null). Null and
    blank texts have the fingerprint 0. Columns other than ``doc_id`` and ``text`` are not read.
    """
    prints, grouped = _grouped(documents, shingle, max_bits)
    least = grouped.groupBy("root").agg(F.min("least_id").alias("component_id"))
    component = grouped.join(least, "root").select("fingerprint", "component_id")
    return prints.join(component, "fingerprint").select(
        "doc_id", F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def without_near_duplicates(documents: DataFrame, shingle: int = 3, max_bits: int = 3) -> DataFrame:
    """``documents`` with one row of each group of near duplicates: that with the least id (null ids last).

    Rows that agree in ``doc_id`` and ``text`` count as one; which of them stays is open. All
    columns are kept. Whole texts move only for a join with a very long list of rows to drop.
    """
    prints, grouped = _grouped(documents, shingle, max_bits)
    rows = (prints.groupBy("doc_id", "text_hash", "fingerprint").agg(F.count("*").alias("copies"))
            .join(grouped.select("fingerprint", "root"), "fingerprint")
            .withColumn("rank", F.struct(F.col("doc_id").isNull(), "doc_id", "text_hash")))
    first = rows.groupBy("root").agg(F.min("rank").alias("first"))
    ranked = rows.join(first, "root").select(F.col("doc_id").alias("other_id"), F.col("text_hash").alias("other_hash"),
                                             F.col("rank").eqNullSafe(F.col("first")).alias("stays"), "copies")
    others = small_if_counted(ranked.where(~F.col("stays") | (F.col("copies") > 1)))
    held = documents.select(F.struct("*").alias("row"))
    same = F.xxhash64("row.text").eqNullSafe(F.col("other_hash")) & F.col("row.doc_id").eqNullSafe(F.col("other_id"))
    single = held.join(others, same, "left_anti")
    repeated = held.join(others.where("stays"), same, "left_semi").select("row", "row.doc_id", F.xxhash64("row.text").alias("text_hash"))
    return single.unionByName(repeated.dropDuplicates(["doc_id", "text_hash"]).select("row")).select("row.*")
