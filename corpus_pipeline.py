"""From raw documents to token ids: quality filter, near duplicates, benchmark leaks, secrets, tokenizer.

Each stage takes ``(spark, docs, sf_dir)`` and returns a DataFrame that is stored as Parquet and read
again by the next one. All but the last keep the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.llm import leaks, pieces, quality, queries, secrets, simhash
from rarerisk.llm.vocabulary import read_model
from rarerisk.session import new_work_path, read_table


def keep_good_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality classifier accepts."""
    model = queries.quality_model(spark, sf_dir, docs)
    return docs.where(quality.quality_score(F.col("text"), model) >= queries.MIN_QUALITY)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of SimHash near duplicates."""
    return simhash.without_near_duplicates(docs, shingle=3, max_bits=3)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets masked and ``n_chars`` counted anew."""
    found = docs.select(F.struct("*").alias("row"), secrets.secret_spans(F.col("text"), secrets.train(docs)).alias("spans"))
    masked = found.select("row", secrets.masked(F.col("row.text"), F.col("spans")).alias("masked"))
    new = {"text": F.col("masked"), "n_chars": F.length("masked").cast("long")}
    return masked.select(*(new.get(c, F.col(f"row.`{c}`")).alias(c) for c in docs.columns))


def encode_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document, and whether they decode to the very text."""
    coded = pieces.round_trip(docs, read_model())
    return coded.select("doc_id", "lang", "source", F.size("pieces").cast("long").alias("n_tokens"), "pieces",
                        (F.col("decoded") == F.coalesce("text", F.lit(""))).alias("exact"))


STAGES = [
    ("quality classifier", keep_good_texts),
    ("SimHash near-dedup", keep_one_of_each_group),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("secret scans", mask_secrets),
    ("SentencePiece encoding and decoding", encode_texts),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is stored in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        path = new_work_path(spark, "stage")
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
