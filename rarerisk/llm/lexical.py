"""The best documents for each of a set of query texts, by weighted term matches.

Documents are dealt over blocks. Each block sorts its occurrences of every query term by their share
of the score and reads these lists from the top, with no access by document, until bounds on every score
settle which documents lead and what their scores are. The blocks' leaders are then ranked together.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.session import new_work_path

QUERIES_A_PASS = 2_000
BLOCK_OCCURRENCES = 4_000_000
FIRST_READ = 64
# Bytes of terms: letters, digits and everything outside ASCII; A-Z in lower case, others as spaces.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if 48 <= b <= 57 or 97 <= b <= 122 or b > 127 else 32 for b in range(256))


def terms(text: bytes | None) -> list[bytes]:
    """The terms of a text in UTF-8, in order and with repeats; none for null."""
    return (text or b"").translate(TERM_BYTES).split()


def term_counts(text: Column, vocabulary: dict[bytes, int]) -> Column:
    """Struct of a text's number of terms, and of the vocabulary's terms in it with how often each occurs."""
    @F.arrow_udf("n long, terms array<int>, counts array<int>")
    def counted(batch: pa.Array) -> pa.Array:
        sizes, found, numbers, ends = [], [], [], [0]
        for text in batch.cast(pa.large_binary()):
            words = terms(text.as_py())
            known = np.fromiter((i for i in map(vocabulary.get, words) if i is not None), np.int32)
            present, number = np.unique(known, return_counts=True)
            sizes.append(len(words))
            found.append(present)
            numbers.append(number)
            ends.append(ends[-1] + len(present))
        flat = [pa.array(np.concatenate([np.zeros(0, np.int32), *part]).astype(np.int32)) for part in (found, numbers)]
        lists = [pa.ListArray.from_arrays(pa.array(ends, pa.int32()), part) for part in flat]
        return pa.StructArray.from_arrays([pa.array(sizes, pa.int64()), *lists], ["n", "terms", "counts"])

    return counted(text)


def leaders(lists: list[tuple[np.ndarray, np.ndarray]], most: int) -> list[tuple[int, int]]:
    """The ``most`` highest positive sums over ``lists`` of (documents, shares), each list highest share first.

    Returns (document, sum), highest sum first, then the lower document. Every round reads twice as far into
    each list. A document's sum lies between the shares read and those plus the last share read of every list
    that it was not met in. Reading ends once no other document can reach the leaders or tie with them, and the
    leaders' own bounds meet.
    """
    depth = 0
    while True:
        depth = depth * 4 or FIRST_READ
        read = [(documents[:depth], shares[:depth]) for documents, shares in lists]
        limits = np.array([shares[depth - 1] if len(shares) > depth else 0 for _, shares in lists], np.int64)
        met = np.concatenate([np.zeros(0, np.int64), *(documents for documents, _ in read)])
        documents, rows = np.unique(met, return_inverse=True)
        least, open_share = np.zeros(len(documents), np.int64), np.full(len(documents), limits.sum())
        np.add.at(least, rows, np.concatenate([np.zeros(0, np.int64), *(shares for _, shares in read)]))
        np.subtract.at(open_share, rows, np.repeat(limits, [len(d) for d, _ in read]))
        order = np.lexsort((documents, -least))
        first = order[:most]
        if not limits.any():
            return [(int(documents[i]), int(least[i])) for i in first if least[i] > 0]
        others = order[most:]
        lowest = least[first[-1]] if len(first) == most else 0
        settled = not open_share[first].any() and limits.sum() < lowest
        if settled and not ((least + open_share)[others] >= np.where(open_share[others] > 0, lowest, lowest + 1)).any():
            return [(int(documents[i]), int(least[i])) for i in first]


class Block:
    """The query terms of some documents, as one list per term with the highest share of the score first."""

    def __init__(self, batch: pa.Table, weights: np.ndarray, documents: int, length: int):
        counted = batch["counted"].combine_chunks()
        n = counted.field("n").to_numpy()
        term_lists = counted.field("terms")
        rows = np.repeat(np.arange(len(n)), np.diff(term_lists.offsets.to_numpy()))
        found, counts = (counted.field(f).flatten().to_numpy().astype(np.int64) for f in ("terms", "counts"))
        # Terms in long documents count for less; all numbers are whole.
        spread = 25 + (75 * n * documents) // length
        shares = weights[found] * ((1_000_000_000 * counts) // (1_000 * counts + 8 * spread[rows]))
        order = np.lexsort((rows, -shares, found))
        self.rows, self.shares = rows[order], shares[order]
        self.starts = np.searchsorted(found[order], np.arange(len(weights) + 1))

    def search(self, query: dict[int, int], most: int) -> list[tuple[int, int]]:
        """The leading rows for a query, given as how often it holds each term."""
        parts = [(slice(self.starts[t], self.starts[t + 1]), k) for t, k in query.items()]
        return leaders([(self.rows[part], self.shares[part] * k) for part, k in parts], most)


def blocks(batches: Iterator[pa.RecordBatch], most: int) -> Iterator[pa.Table]:
    """The batches joined up to about ``most`` occurrences of terms, rows by document id (nulls last)."""
    held, size = [], 0
    for batch in batches:
        held.append(batch)
        size += len(batch["counted"].field("terms").flatten()) if len(batch) else 0
        if size >= most:
            yield pa.Table.from_batches(held).sort_by("doc_id")
            held, size = [], 0
    if held:
        yield pa.Table.from_batches(held).sort_by("doc_id")


def best_documents(documents: DataFrame, queries: DataFrame, most: int = 10) -> DataFrame:
    """For each row of ``queries`` (item_id, text), its ``most`` best ``documents`` (doc_id, text) with score above 0.

    Returns item_id, rank (from 1), doc_id and score; equal scores go by ascending doc_id, null ids last. A
    term's weight falls with the number of documents that hold it. Documents and queries without
    terms, null ones too, match nothing. Repeated documents are ranked each on their own; repeated queries are
    answered once. Other columns are not read. Queries are read in groups of 2,000, each of which passes over
    the documents once.
    """
    spark = documents.sparkSession
    results = None
    wanted = queries.select("item_id", "text").distinct()
    for group in batched(wanted.toLocalIterator(), QUERIES_A_PASS):
        answers = _search(documents, [(terms(q.text.encode()) if q.text else []) for q in group], most)
        names = spark.createDataFrame([(i, q.item_id) for i, q in enumerate(group)],
                                      T.StructType([T.StructField("query", T.IntegerType()), queries.schema["item_id"]]))
        named = answers.join(F.broadcast(names), "query").select("item_id", "rank", "doc_id", "score")
        results = named if results is None else results.unionByName(named)
    if results is None:
        fields = [queries.schema["item_id"], T.StructField("rank", T.IntegerType()), documents.schema["doc_id"],
                  T.StructField("score", T.LongType())]
        return spark.createDataFrame([], T.StructType(fields))
    return results


def _search(documents: DataFrame, queries: list[list[bytes]], most: int) -> DataFrame:
    """(query, rank, doc_id, score) for queries given by their terms and known by their place in the list."""
    spark = documents.sparkSession
    vocabulary: dict[bytes, int] = {}
    asked = [Counter(vocabulary.setdefault(t, len(vocabulary)) for t in query) for query in queries]
    path = new_work_path(spark, "term-counts")
    documents.select("doc_id", term_counts(F.col("text"), vocabulary).alias("counted")).write.parquet(path)
    stored = spark.read.parquet(path)
    total, length = stored.agg(F.count_if(F.col("counted.n") > 0), F.sum("counted.n")).first()
    holders = np.zeros(len(vocabulary), np.int64)
    for term, n in stored.select(F.explode("counted.terms").alias("term")).groupBy("term").count().collect():
        holders[term] = n
    weights = np.array([math.floor(1000 * math.log((2 * total + 2) / (2 * int(n) + 1))) for n in holders], np.int64)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in blocks(batches, BLOCK_OCCURRENCES):
            index = Block(block, weights, total, length or 1)
            found = [(i, row, score) for i, query in enumerate(asked) for row, score in index.search(query, most)]
            numbers, rows, scores = (np.array(part, np.int64) for part in (zip(*found) if found else ((), (), ())))
            ids = block["doc_id"].combine_chunks().take(pa.array(rows))
            yield pa.RecordBatch.from_arrays([pa.array(numbers.astype(np.int32)), ids, pa.array(scores)],
                                             ["query", "doc_id", "score"])

    shape = T.StructType([T.StructField("query", T.IntegerType()), documents.schema["doc_id"], T.StructField("score", T.LongType())])
    best_first = Window.partitionBy("query").orderBy(F.desc("score"), F.asc_nulls_last("doc_id"))
    return (stored.where("size(counted.terms) > 0").mapInArrow(search, shape)
            .withColumn("rank", F.row_number().over(best_first)).where(F.col("rank") <= most))
