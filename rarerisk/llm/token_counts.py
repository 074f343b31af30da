"""Token counts by byte-pair merging with a heap over a linked list of symbols."""

from __future__ import annotations

from heapq import heapify, heappop, heappush

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.llm.vocabulary import PieceVocabulary, distinct_units, slices


def count_pieces(unit: str, ranks: dict[str, int]) -> int:
    """Number of pieces that ``unit`` merges into: its initial symbols less the merges.

    The heap holds adjacent pairs by rank and place; an entry is stale once either of its
    symbols has grown. A character that is no piece stands for its UTF-8 bytes.
    """
    symbols: list[str] = list(unit)
    size = len(symbols)
    count = size + sum(len(c.encode()) - 1 for c in symbols if c > "\x7f" and c not in ranks) if not unit.isascii() else size
    heap = [(ranks[pair], i, 2) for i in range(size - 1) if (pair := unit[i:i + 2]) in ranks]
    if not heap:
        return count
    heapify(heap)
    after = list(range(1, size + 1))
    before = list(range(-1, size - 1))
    while heap:
        _, left, length = heappop(heap)
        right = after[left]
        if not symbols[left] or right >= size or len(symbols[left]) + len(symbols[right]) != length:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = ""
        count -= 1
        follows = after[left] = after[right]
        if follows < size:
            before[follows] = left
            pair = merged + symbols[follows]
            if pair in ranks:
                heappush(heap, (ranks[pair], left, len(pair)))
        leads = before[left]
        if leads >= 0:
            pair = symbols[leads] + merged
            if pair in ranks:
                heappush(heap, (ranks[pair], leads, len(pair)))
    return count


def count_texts(texts: list[str | None], vocabulary: PieceVocabulary) -> np.ndarray:
    """Tokens of each text; each distinct unit of a slice of texts is merged once."""
    counts = [np.zeros(0, np.int64)]
    for part in slices(texts):
        units, places, ends = distinct_units([vocabulary.normalize(t) for t in part])
        sizes = np.fromiter((count_pieces(u, vocabulary.ranks) for u in units), np.int64, len(units))
        totals = np.concatenate([[0], np.cumsum(sizes[places])])
        counts.append(totals[ends[1:]] - totals[ends[:-1]])
    return np.concatenate(counts)


def token_count(text: Column, model: bytes) -> Column:
    """Column with the number of tokens of ``text``, without begin or end tokens; 0 for null or empty text."""
    held: list[PieceVocabulary] = []

    @F.arrow_udf("long")
    def tokens(batch: pa.Array) -> pa.Array:
        if not held:
            held.append(PieceVocabulary(model))
        return pa.array(count_texts(batch.to_pylist(), held[0]))

    return tokens(text)


def count_tokens(documents: DataFrame, model: bytes, limit: int, text: str = "text") -> DataFrame:
    """``documents`` with ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Rows are counted one by one, so repeated rows and null ids are kept as they are. Columns
    that already have one of the three names are replaced.
    """
    return (documents.withColumn("n_bytes", F.coalesce(F.octet_length(text), F.lit(0)).cast("long"))
            .withColumn("n_tokens", token_count(F.col(text), model))
            .withColumn("over_limit", F.col("n_tokens") > limit))
