"""Structured Streaming jobs over the request, form and response logs.

Every job reads its log as a file stream in arrival order, keeps its progress
in a checkpoint under the shared folder and writes through ``foreachBatch``
into one sub-folder per micro-batch id and attempt. A batch replayed after a
failure writes a second attempt of identical rows, and readers keep one
committed attempt per batch, so a stop and restart neither loses nor repeats
results and nothing is ever deleted.

Exactly-once deduplication of a key that may repeat at any later point keeps
one state entry per key (``dropDuplicates`` without a watermark); for logs of
that size the RocksDB state store provider is used. Aggregations with an
event-time watermark drop their state once the watermark passes.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators import decisions
from rarerisk.plans.forms_scoring import form_answers
from rarerisk.sources.bundle import Bundle

ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Use the RocksDB state store unless a provider was chosen explicitly."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if current is None or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, ROCKSDB)


def table_stream(spark: SparkSession, folder: str, name: str, files_per_trigger: int = 64) -> DataFrame:
    """Stream table ``name`` in ``folder``, be ``name.parquet`` one file or a folder of
    part files, a bounded number of files per micro-batch."""
    static = spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")
    # Given as a pattern, a stream's path may name a file as well as a folder.
    return (spark.readStream.schema(static.schema)
            .option("maxFilesPerTrigger", files_per_trigger)
            .parquet(f"{folder.rstrip('/')}/{name}[.]parquet"))


def _write_attempt(rows: DataFrame, out: str, batch_id: int) -> None:
    """Write a batch to a new attempt folder, then note the attempt as committed."""
    attempt = f"a{uuid.uuid4().hex}"  # a letter first: readers would take some names of digits for numbers
    rows.write.mode("errorifexists").parquet(f"{out}/batch_id={batch_id}/attempt={attempt}")
    done = rows.sparkSession.range(1).select(F.lit(batch_id).alias("batch_id"), F.lit(attempt).alias("attempt"))
    done.write.mode("append").parquet(f"{out}-committed")


def batch_sink(out: str) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer: batch ``b`` goes to a new attempt folder under
    ``out/batch_id=b``."""
    def write(batch: DataFrame, batch_id: int) -> None:
        _write_attempt(batch, out, batch_id)
    return write


def split_sink(outputs: dict[str, Callable[[DataFrame], DataFrame]]) -> Callable[[DataFrame, int], None]:
    """A foreachBatch writer sending each selection of the batch to its own table."""
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.persist()
        try:
            for path, select in outputs.items():
                _write_attempt(select(batch), path, batch_id)
        finally:
            batch.unpersist()
    return write


def _one_attempt(spark: SparkSession, out: str) -> DataFrame:
    """Rows of one committed attempt of every batch; attempts that broke off are ignored."""
    first = spark.read.parquet(f"{out}-committed").groupBy("batch_id").agg(F.min("attempt").alias("attempt"))
    return spark.read.parquet(out).join(first, ["batch_id", "attempt"]).drop("attempt")


def run_to_end(stream: DataFrame, writer, checkpoint: str, output_mode: str = "append"):
    """Process everything available, then stop (restartable from ``checkpoint``).
    Returns the finished query, whose progress holds the final watermark."""
    query = (stream.writeStream.outputMode(output_mode).foreachBatch(writer)
             .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()
    return query


def final_watermark(query) -> str | None:
    """The event-time watermark reached by a finished query (UTC, ISO text)."""
    for progress in reversed(query.recentProgress or []):
        mark = (progress.get("eventTime") or {}).get("watermark")
        if mark:
            return mark
    return None


def read_appended(spark: SparkSession, out: str, with_batch: bool = False) -> DataFrame:
    """All rows written by a batch sink, ``with_batch`` with the id of the batch that wrote them."""
    rows = _one_attempt(spark, out)
    return rows if with_batch else rows.drop("batch_id")


def read_latest(spark: SparkSession, out: str, keys: list[str]) -> DataFrame:
    """The last written row of every key from an update-mode batch sink."""
    df = _one_attempt(spark, out)
    others = [c for c in df.columns if c not in keys and c != "batch_id"]
    latest = df.groupBy(*keys).agg(F.max_by(F.struct(*others), F.col("batch_id")).alias("_v"))
    return latest.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in others])


# ------------------------------------------------------------------- the jobs

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def event_time(ntz_col: str) -> Column:
    """A wall-clock (time-zone-less) log time as an event-time instant, reading
    the wall clock as UTC so windows and days never shift with the session zone."""
    return F.timestamp_micros(F.timestamp_diff("MICROSECOND", F.expr(_EPOCH_NTZ), F.col(ntz_col)))


def wall_clock(instant: Column) -> Column:
    """Back from an event-time instant to the log's wall-clock time."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(instant), F.expr(_EPOCH_NTZ))


def wall_date(instant: Column) -> Column:
    return F.date_from_unix_date(F.floor(F.unix_micros(instant) / F.lit(86_400_000_000)).cast("int"))


def dedupe_submissions(stream: DataFrame) -> DataFrame:
    """Each submission once, whatever the delay of a repeated delivery."""
    return stream.dropDuplicates(["submission_id"])


def hourly_submission_counts(stream: DataFrame, watermark: str = "2 days") -> DataFrame:
    """Distinct submissions per hour of submission time. Windows close when the
    watermark (latest submitted_at seen minus ``watermark``) passes them; rows
    older than the watermark are dropped."""
    timed = (stream.withColumn("_event", event_time("submitted_at")).withWatermark("_event", watermark)
             .dropDuplicatesWithinWatermark(["submission_id"]))
    counts = timed.groupBy(F.window("_event", "1 hour")).agg(F.count(F.lit(1)).alias("submissions"))
    return counts.select(wall_clock(F.col("window.start")).alias("hour_start"),
                         wall_clock(F.col("window.end")).alias("hour_end"), "submissions")


def daily_band_counts(stream: DataFrame, watermark: str = "1 hour") -> DataFrame:
    """Scored responses per day and risk band, logged copies once, with state
    bounded by the event-time watermark on responded_at."""
    timed = (stream.withColumn("_event", event_time("responded_at")).withWatermark("_event", watermark)
             .dropDuplicatesWithinWatermark(["request_id"]))
    banded = decisions.risk_bands(decisions.normalize_response(timed).where(F.col("expected")))
    counts = banded.groupBy(F.window("_event", "1 day"), "band").agg(F.count(F.lit(1)).alias("responses"))
    return counts.select(wall_date(F.col("window.start")).alias("day"), "band", "responses")


def scored_submissions(stream: DataFrame, bundle: Bundle) -> DataFrame:
    """Each submission once, checked, coerced, encoded and scored, with its band."""
    return form_answers(dedupe_submissions(stream), bundle)


# ------------------------------------------------------- runnable entry points

def run_dedupe_submissions(spark: SparkSession, folder: str, out: str) -> DataFrame:
    use_rocksdb_state(spark)
    run_to_end(dedupe_submissions(table_stream(spark, folder, "form_submissions")),
               batch_sink(f"{out}/rows"), f"{out}/checkpoint")
    return read_appended(spark, f"{out}/rows")


def run_hourly_submission_counts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Hourly counts once the log is drained; ``closed`` tells the hours the
    watermark has passed (final counts) from those still open."""
    query = run_to_end(hourly_submission_counts(table_stream(spark, folder, "form_submissions")),
                       batch_sink(f"{out}/counts"), f"{out}/checkpoint", output_mode="update")
    counts = read_latest(spark, f"{out}/counts", ["hour_start", "hour_end"])
    mark = final_watermark(query)
    if mark is None:
        return counts.withColumn("closed", F.lit(False))
    # The watermark is an instant; event times read wall-clock log times as UTC.
    closed_before = wall_clock(F.to_timestamp(F.lit(mark)))
    return counts.withColumn("closed", F.col("hour_end") <= closed_before)


def run_daily_band_counts(spark: SparkSession, folder: str, out: str) -> DataFrame:
    run_to_end(daily_band_counts(table_stream(spark, folder, "response_log")),
               batch_sink(f"{out}/counts"), f"{out}/checkpoint", output_mode="update")
    return read_latest(spark, f"{out}/counts", ["day", "band"])


def run_score_submissions(spark: SparkSession, folder: str, out: str, bundle: Bundle) -> DataFrame:
    use_rocksdb_state(spark)
    scored = scored_submissions(table_stream(spark, folder, "form_submissions"), bundle)
    writer = split_sink({
        f"{out}/results": lambda b: b.select("submission_id", "valid", "probability", "label", "band", "percent"),
        f"{out}/quarantine": lambda b: b.where(~F.col("valid")).select("submission_id", "broken"),
    })
    run_to_end(scored, writer, f"{out}/checkpoint")
    return read_appended(spark, f"{out}/results")


def request_writer(out: str) -> Callable[[DataFrame, int], None]:
    """Stores the answers of a batch under ``out/responses`` and its rejects, with reasons, under ``out/rejects``."""
    return split_sink({
        f"{out}/responses": lambda b: b.select("request_id", "status", "label", "probability"),
        f"{out}/rejects": lambda b: b.where(F.col("status") != 200).select("request_id", "status", "reason"),
    })


def run_score_requests(spark: SparkSession, folder: str, out: str, bundle: Bundle, files_per_trigger: int = 64,
                       writer: Callable[[DataFrame, int], None] | None = None) -> DataFrame:
    """Answer the requests in ``folder`` that no earlier run with the same ``out`` has answered; returns all answers."""
    from rarerisk.operators import requests as rq
    from rarerisk.sources.payloads import with_records

    use_rocksdb_state(spark)
    stream = table_stream(spark, folder, "predict_requests", files_per_trigger).dropDuplicates(["request_id"])
    answered = rq.first_record_answers(rq.with_status(with_records(stream)), bundle.scaler, bundle.layers,
                                       bundle.threshold)
    run_to_end(answered, writer or request_writer(out), f"{out}/checkpoint")
    return read_appended(spark, f"{out}/responses")
