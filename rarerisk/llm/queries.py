"""Corpus jobs over whole tables: each a function ``(spark, folder) -> DataFrame``."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.llm import (leaks, lexical, packing, periodic, pieces, quality, repeats, secrets, simhash, text_rules, url_rules,
                          warc)
from rarerisk.llm.byte_tokens import read_tokenizer
from rarerisk.llm.token_counts import count_tokens
from rarerisk.llm.vocabulary import read_model
from rarerisk.session import new_work_path, read_table

CONTEXT_TOKENS = 4096
SEQUENCE_TOKENS = 2048
END_ID = 0
MIN_QUALITY = 0.3
REPEATED_BYTES = 200
URL_RULES = (("org", "/", "allow"), ("example.org", "/es/", "block"), ("example.org", "/en/1", "block"),
             ("com", "/fr/", "allow"), ("com", "/de/", "block"))


def token_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it outgrows a 4,096-token context."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    return count_tokens(documents, read_model(), CONTEXT_TOKENS).select("doc_id", "n_bytes", "n_tokens", "over_limit")


def piece_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Digests of every document's piece ids and of the text that they decode to."""
    coded = pieces.round_trip(read_table(spark, folder, "documents").select("doc_id", "text"), read_model())
    ids = F.array_join(F.col("pieces").cast("array<string>"), ",")
    return coded.select("doc_id", F.size("pieces").cast("long").alias("n_tokens"), F.sha2(ids, 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each crawled page's URL is allowed or blocked, and by which rule."""
    rules = spark.createDataFrame(URL_RULES, url_rules.RULE_COLUMNS)
    return url_rules.judge_urls(read_table(spark, folder, "pages").select("page_id", "url"), rules).select(
        "page_id", "host", "path", "rule", "verdict")


def text_quality_rules(spark: SparkSession, folder: str) -> DataFrame:
    """Counts of each document's words, symbols and repetition, and whether the quality rules keep it."""
    return text_rules.judge_texts(read_table(spark, folder, "documents").select("doc_id", "lang", "text")).select(
        "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept",
        "character_distance", "word_distance")


def simhash_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and the least id among its near duplicates."""
    return simhash.near_duplicates(read_table(spark, folder, "documents"), shingle=3, max_bits=3)


def is_held_out(doc_id: Column) -> Column:
    """Whether a document's label is left out of training: every fifth checksum of the id; never for null ids."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def quality_model(spark: SparkSession, folder: str, documents: DataFrame) -> quality.QualityModel:
    """Classifier fitted on the labelled ``documents`` that are not held out."""
    labels = read_table(spark, folder, "labels").select("doc_id", F.col("quality").alias("label"))
    return quality.train(documents.select("doc_id", "text"), labels.where(~is_held_out(F.col("doc_id"))))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Quality score of every document, by a classifier that never learns from a fifth of the ids."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    model = quality_model(spark, folder, documents)
    scored = documents.select("doc_id", is_held_out(F.col("doc_id")).alias("held_out"),
                              quality.quality_score(F.col("text"), model).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= MIN_QUALITY).cast("int"))


def archive_round_trip(spark: SparkSession, folder: str) -> DataFrame:
    """Write all crawled pages to WARC archives, each payload once, and list the records read back."""
    warc.register(spark)
    path = new_work_path(spark, "archives")
    warc.archive_records(read_table(spark, folder, "pages")).write.format("warc").mode("append").save(path)
    records = spark.read.format("warc").load(path)
    return records.select(warc.page_of(F.col("record_id")).alias("page_id"), "payload_bytes", "payload_digest", "record_type",
                          warc.page_of(F.col("refers_to")).alias("refers_to"))


def secret_scan(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document: counts of the fixed patterns, their digest, and all spans with those the tagger adds."""
    documents = read_table(spark, folder, "documents").select("doc_id", "text")
    found = documents.select("doc_id", secrets.secret_spans(F.col("text"), secrets.train(documents)).alias("found"))

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")

    def counted(kind: str) -> Column:
        return F.size(F.filter("found", lambda s: s.kind == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("found", lambda s: s.kind != "tagged")
    return found.select("doc_id", *map(counted, secrets.KINDS[:3]), F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("found")).alias("spans"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold a benchmark item, as it stands or with other numbers, names and units."""
    return leaks.find_leaks(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark")).drop("text_hash")


def texts_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without passages of 200 bytes that occur elsewhere too."""
    return repeats.cut_repeats(read_table(spark, folder, "documents"), REPEATED_BYTES)


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens go in training sequences of 2,048 tokens, with as few sequences as it can."""
    documents = read_table(spark, folder, "documents")
    pieces_of_text = packing.token_pieces(F.col("text"), read_tokenizer(), SEQUENCE_TOKENS, END_ID)
    pieces_ = documents.select("doc_id", F.inline(pieces_of_text))
    return packing.pack(pieces_.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32")), SEQUENCE_TOKENS)


def periodic_words(documents: DataFrame) -> DataFrame:
    """Per document, how many stretches of words repeat periodically, the longest one, and digests of all of
    them and of the text without the repetitions."""
    found = documents.select("doc_id", periodic.word_runs(F.col("text")).alias("found")).select("doc_id", "found.*")
    # The longest run first, then the earliest, then the shortest period.
    best = F.array_max(F.transform("runs", lambda r: F.struct(r.length, -r.start, -r.period)))
    listed = F.array_join(F.transform("runs", lambda r: F.concat_ws(",", r.start, r.length, r.period)), "\n")
    lines = F.when(F.size("runs") > 0, F.concat(listed, F.lit("\n"))).otherwise("")
    length, start, period = best["length"], -best["col2"], -best["col3"]
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), start.alias("start"), length.alias("length"), period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"), F.sha2(lines, 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"))


def best_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten documents that match each benchmark item's words best."""
    return lexical.best_documents(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"), 10)
