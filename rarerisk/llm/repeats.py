"""Passages that occur more than once in a corpus, found by suffix arrays over small blocks.

A text is cut into stretches whose windows of ``length`` bytes share one k-mer, that of the least hash. Equal
windows share it too, so they only have to be sought among the stretches of one hash. Most of these
are settled by counting: a hash that occurs once has no repeats, and equal stretches repeat in
full. Only the others travel as bytes; in each block of them a suffix array with longest-factor
arrays tells which windows occur elsewhere. Where one hash has more stretches than a block holds, as
around a passage quoted in many texts, equal windows are brought together by a shuffle instead.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.session import new_work_path

KMER = 40
BLOCK_BYTES = 2_000_000
BASE = 0x9E3779B97F4A7C15 | 5
TABLE = np.random.default_rng(1).integers(0, 1 << 63, 256, np.uint64) * np.uint64(2) + np.uint64(1)
RUN = "struct<m:long,s:long,width:int,at:array<int>>"
RANGE = "text_hash long, size int, width int, at array<int>"


def _powers(base: int, size: int) -> np.ndarray:
    factors = np.full(size + 1, base, np.uint64)
    factors[0] = 1
    return np.cumprod(factors)


class RollingHash:
    """Hash of any part of a text from running sums; ``up`` and ``down`` hold powers of a base and its inverse."""

    up = _powers(BASE, 1 << 16)
    down = _powers(pow(BASE, -1, 1 << 64), 1 << 16)

    def __init__(self, text: np.ndarray):
        while len(self.up) < len(text) + 1:
            RollingHash.up = _powers(BASE, 2 * len(self.up))
            RollingHash.down = _powers(pow(BASE, -1, 1 << 64), 2 * len(self.down))
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(TABLE[text] * self.up[:len(text)], out=self.sums[1:])

    def parts(self, start: np.ndarray | slice, end: np.ndarray | slice) -> np.ndarray:
        value = (self.sums[end] - self.sums[start]) * self.down[:len(self.sums)][start]
        value ^= value >> np.uint64(32)
        value *= np.uint64(0xD6E8FEB86659FD93)
        return value ^ value >> np.uint64(32)


def stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Stretches of window starts with one least k-mer hash: the hash, that of all their bytes, first start, end of starts."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 4
    hashes = RollingHash(np.frombuffer(text, np.uint8))
    size = len(text)
    each = least = hashes.parts(slice(0, size - KMER + 1), slice(KMER, size + 1))
    width, kmers = 1, length - KMER + 1
    while width < kmers:
        step = min(width, kmers - width)
        least, width = np.minimum(least[:-step], least[step:]), width + step
    # A new stretch also begins where a window leaves one of several equal k-mers behind.
    first = np.flatnonzero(np.concatenate([[True], (least[1:] != least[:-1]) | (each[:len(least) - 1] == least[:-1])]))
    end = np.append(first[1:], len(least))
    return least[first].view(np.int64), hashes.parts(first, end + length - 1).view(np.int64), first, end


def _runs(text: Column, length: int) -> Column:
    """The stretches of each text, equal ones as one row with all their places: periodic texts have very many."""
    @F.arrow_udf(f"array<{RUN}>")
    def of(batch: pa.Array) -> pa.Array:
        found = [stretches((t.as_py() or "").encode(), length) for t in batch]
        owner = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
        least, whole, first, end = (np.concatenate([np.zeros(0, np.int64), *(f[k] for f in found)]) for k in range(4))
        order = np.lexsort((whole, least, owner))
        keys = np.stack([owner, least, whole])[:, order]
        new = np.flatnonzero(np.append(True, (keys[:, 1:] != keys[:, :-1]).any(axis=0))[:len(order)])
        places = pa.ListArray.from_arrays(pa.array(np.append(new, len(order)), pa.int32()), pa.array(first[order], pa.int32()))
        width = pa.array((end - first)[order][new], pa.int32())
        rows = pa.StructArray.from_arrays([pa.array(keys[1, new]), pa.array(keys[2, new]), width, places], ["m", "s", "width", "at"])
        return pa.ListArray.from_arrays(pa.array(np.searchsorted(keys[0, new], np.arange(len(found) + 1)), pa.int32()), rows)

    return of(text)


def _window_hashes(piece: Column, length: int) -> Column:
    @F.arrow_udf("array<long>")
    def of(batch: pa.Array) -> pa.Array:
        found = []
        for raw in batch:
            hashes = RollingHash(np.frombuffer(raw.as_py(), np.uint8))
            found.append(hashes.parts(slice(0, len(hashes.sums) - length), slice(length, None)).view(np.int64))
        return pa.array(found, pa.list_(pa.int64()))

    return of(piece)


class SuffixBlock:
    """Suffix order of a block of symbols, as far as ``length`` of them decide it; equal ones by place."""

    def __init__(self, symbols: np.ndarray, length: int):
        self.size = len(symbols)
        rank, width = symbols + 1, 1
        while width < length:
            bits = int(rank.max() + 1).bit_length()
            value, reach = rank, width
            for _ in range(max(2, 62 // bits) - 1):
                if reach < length:
                    at = max(reach - width, min(reach, length - width))
                    ahead = np.zeros_like(rank)
                    ahead[:max(0, self.size - at)] = rank[at:]
                    value, reach = value << bits | ahead, at + width
            _, rank = np.unique(value, return_inverse=True)
            rank, width = rank + 1, reach
        self.rank = rank
        self.order = np.argsort(rank, kind="stable")

    def has_factor(self, later: bool = False) -> np.ndarray:
        """Whether the longest match that starts earlier (or ``later``) reaches the full length at each place.

        The longest earlier match is next in suffix order among the earlier places, on either
        side: at the previous or the next smaller position.
        """
        place = self.size - 1 - self.order if later else self.order
        found = np.zeros(self.size, bool)
        for turn in (slice(None), slice(None, None, -1)):
            values, order = np.append(place[turn], -1), self.order[turn]
            smaller = np.arange(-1, self.size - 1)
            todo = np.flatnonzero(values[smaller] > values[:-1])
            while len(todo):
                smaller[todo] = smaller[smaller[todo]]
                todo = todo[values[smaller[todo]] > values[todo]]
            found[order] |= (smaller >= 0) & (self.rank[order[smaller]] == self.rank[order])
        return found


def repeated_starts(texts: list[bytes], length: int, keep_first: bool = False) -> list[np.ndarray]:
    """For each text, whether the ``length`` bytes from each place also start elsewhere (``keep_first``: earlier)."""
    sizes = np.array([len(t) + 1 for t in texts])
    symbols = np.frombuffer(b"\0".join([*texts, b""]), np.uint8).astype(np.int64)
    ends = np.cumsum(sizes)
    symbols[ends - 1] = 256 + np.arange(len(texts))
    block = SuffixBlock(symbols, length)
    found = block.has_factor()
    if not keep_first:
        found |= block.has_factor(later=True)
    return [found[end - size:max(end - size, end - length)] for end, size in zip(ends, sizes)]


def _settle(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Ranges of repeated window starts among stretches sorted by their least hash ``m``."""
    def settled(rows: list[dict]) -> pa.RecordBatch:
        out = []
        for row, flags in zip(rows, repeated_starts([r["bytes"] for r in rows], length)):
            edges = np.flatnonzero(np.diff(np.concatenate([[0], flags.astype(np.int8), [0]])))
            out += [dict(text_hash=row["text_hash"], size=row["size"], width=int(b - a), at=[row["a"] + int(a)])
                    for a, b in edges.reshape(-1, 2)] if row["open"] else []
        return pa.RecordBatch.from_pylist(out, pa.schema([("text_hash", pa.int64()), ("size", pa.int32()), ("width", pa.int32()),
                                                          ("at", pa.list_(pa.int32()))]))

    held: list[dict] = []
    size = 0
    for batch in batches:
        for row in batch.to_pylist():
            if size >= BLOCK_BYTES and row["m"] != held[-1]["m"]:
                yield settled(held)
                held, size = [], 0
            held.append(row)
            size += len(row["bytes"])
    if held:
        yield settled(held)


def _stored(df: DataFrame) -> DataFrame:
    """``df`` written to the shared folder and read again; compressed columns take far less room than a checkpoint."""
    path = new_work_path(df.sparkSession, "repeats")
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def repeated_ranges(documents: DataFrame, length: int, text: str = "text", block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """(``text_hash``, ``size``, ``width``, ``at``): the ``width`` windows from each place in ``at`` on occur elsewhere too.

    Rows may repeat. Stretches of one k-mer that exceed ``block_bytes`` are not put into one suffix
    array; their windows are matched by hash across tasks, with the same result.
    """
    held = documents.select(F.xxhash64(text).alias("text_hash"), F.octet_length(text).alias("size"), F.col(text).alias("text"))
    key = ["text_hash", "size"]
    # Read twice below; cutting texts into stretches costs more than storing these few numbers each.
    runs = _stored(held.select(*key, F.inline(_runs(F.col("text"), length))))
    shared = runs.groupBy("m").agg(F.sum(F.size("at")).alias("n")).where("n > 1").select("m")
    # Stored straight after the join, with no grouping by m on top, so that a hot m can be split over tasks.
    hits = _stored(runs.join(shared, "m"))
    alike = _stored(hits.groupBy("m", "s").agg(
        F.sum(F.size("at")).alias("n"), *(F.first(c).alias(c) for c in (*key, "width")), F.first(F.col("at")[0]).alias("a")))
    mixed = (alike.groupBy("m").agg(F.count("*").alias("kinds"), F.sum(F.col("width") + length - 1).alias("bytes"))
             .where("kinds > 1").select("m", (F.col("bytes") > block_bytes).alias("large")))
    sent = (alike.join(mixed, "m").groupBy(*key)
            .agg(F.collect_list(F.struct("m", "s", "a", "width", (F.col("n") == 1).alias("open"), "large")).alias("parts")))
    pieces = _stored(
        held.groupBy(*key).agg(F.first("text").alias("text")).join(sent, key)
        .select(*key, F.encode("text", "utf-8").alias("raw"), F.explode("parts").alias("p"))
        .select(*key, "p.m", "p.a", "p.open", "p.large", F.substring("raw", F.col("p.a") + 1, F.col("p.width") + length - 1).alias("bytes")))
    settled = (pieces.where("not large").drop("large").repartition("m").sortWithinPartitions("m")
               .mapInArrow(lambda batches: _settle(batches, length), RANGE))
    windows = pieces.where("large").select(*key, "m", "a", "open", F.posexplode(_window_hashes(F.col("bytes"), length)).alias("i", "w"))
    twice = windows.groupBy("m", "w").agg(F.count("*").alias("n")).where("n > 1").select("m", "w")
    matched = windows.where("open").join(twice, ["m", "w"]).select(*key, F.lit(1).alias("width"), F.array(F.col("a") + F.col("i")).alias("at"))
    whole = hits.join(alike.where("n > 1").select("m", "s"), ["m", "s"]).select(*key, "width", "at")
    return whole.unionByName(settled).unionByName(matched)


def cut(raw: bytes, ranges: list[dict], length: int) -> tuple[int, int, str]:
    """Bytes and runs that the windows starting in ``ranges`` cover, and the SHA-256 of what is left."""
    removed = spans = done = 0
    left = hashlib.sha256()
    for a, b in sorted((a, a + r["width"] + length - 1) for r in ranges for a in r["at"]):
        if a > done or not spans:
            left.update(raw[done:a])
            spans += 1
            done = a
        removed += max(0, b - done)
        done = max(done, b)
    left.update(raw[done:])
    return removed, spans, left.hexdigest()


def cut_repeats(documents: DataFrame, length: int, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept_sha256`` of each text without its repeated passages.

    Removed is every byte covered by ``length`` bytes that also start anywhere else, be it in the
    same text. Null texts count as empty. Repeated rows repeat each other and are all cut; each keeps
    its row. Columns other than ``doc_id`` and ``text`` are not read.
    """
    texts = documents.select("doc_id", F.coalesce("text", F.lit("")).alias("text"))
    ranges = (repeated_ranges(texts, length, block_bytes=block_bytes).distinct().groupBy("text_hash", "size")
              .agg(F.collect_list(F.struct("width", "at")).alias("ranges")))
    keyed = texts.select("doc_id", "text", F.xxhash64("text").alias("text_hash"), F.octet_length("text").alias("size"))

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept_sha256:string>")
    def left(texts: pa.Array, ranges: pa.Array) -> pa.Array:
        rows = [cut(t.as_py().encode(), r.as_py() or [], length) for t, r in zip(texts, ranges)]
        return pa.array([dict(n_removed=n, n_spans=s, kept_sha256=h) for n, s, h in rows],
                        pa.struct([("n_removed", pa.int64()), ("n_spans", pa.int64()), ("kept_sha256", pa.string())]))

    return (keyed.join(ranges, ["text_hash", "size"], "left")
            .select("doc_id", F.col("size").cast("long").alias("n_bytes"), left("text", "ranges").alias("cut"))
            .select("doc_id", "n_bytes", "cut.*"))
