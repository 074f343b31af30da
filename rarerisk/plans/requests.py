"""Jobs over the scoring-request log: parsing, rejects, answers and monitoring.

Every request row is parsed once into its record array; statuses, per-request
statistics and first-record answers are row-local. Retried deliveries (same
request_id, identical rows) are dropped with a hash ``distinct`` on the small
outputs, so the shuffle that removes them carries answers, not bodies.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarerisk.operators import decisions, forms
from rarerisk.operators import requests as rq
from rarerisk.operators.features import scaler_from_table, split_feature_name
from rarerisk.sources.bundle import BundleError, load_bundle
from rarerisk.sources.payloads import explode_records, with_records
from rarerisk.session import checkpoint, new_work_path, read_table, spread
from rarerisk.schema import RECORD_FIELDS


def parsed_requests(spark: SparkSession, base: str) -> DataFrame:
    """The request log with ``kind``, ``records``, ``status`` and ``reason``."""
    df = spread(read_table(spark, base, "predict_requests"))
    return rq.with_status(with_records(df))


def parse_request_payloads(spark: SparkSession, base: str) -> DataFrame:
    """Records of every distinct request, as text, in body order."""
    return explode_records(parsed_requests(spark, base), ["request_id"]).distinct()


def request_rejects(spark: SparkSession, base: str) -> DataFrame:
    """Status and reason of every distinct request that cannot be answered."""
    df = parsed_requests(spark, base).where(F.col("status") != 200)
    return df.select("request_id", "status", "reason").distinct()


def client_request_outcomes(spark: SparkSession, base: str) -> DataFrame:
    """Distinct requests per client and status, with the client's share.

    The per-client, per-status count is partially aggregated before its shuffle,
    so a client sending a large part of all requests costs one row per task.
    """
    df = parsed_requests(spark, base).select("request_id", "client_id", "status").distinct()
    counts = df.groupBy("client_id", "status").agg(F.count(F.lit(1)).alias("requests"))
    total = F.sum("requests").over(Window.partitionBy("client_id"))
    return counts.select("client_id", "status", "requests", (F.col("requests") / total).alias("share"))


def validate_request_records(spark: SparkSession, base: str) -> DataFrame:
    """The form's input rules applied to every record of every request; invalid
    records also go to a quarantine table with their rules."""
    recs = explode_records(parsed_requests(spark, base), ["request_id"]).distinct()
    fields = {f: F.coalesce(F.col(f), F.lit("")) for f in RECORD_FIELDS}
    checked = checkpoint(recs.withColumn("broken", forms.broken_rules(fields))
                         .withColumn("valid", F.size("broken") == 0))
    checked.where(~F.col("valid")).write.parquet(new_work_path(spark, "request-quarantine"))
    return checked.select("request_id", "row_no", "valid", "broken")


def impute_bmi_per_request(spark: SparkSession, base: str) -> DataFrame:
    scaler = scaler_from_table(read_table(spark, base, "scaler_stats"))
    return rq.impute_bmi_sources(parsed_requests(spark, base), scaler.mean_of("bmi")).distinct()


def one_hot_batch_local(spark: SparkSession, base: str) -> DataFrame:
    scaler = scaler_from_table(read_table(spark, base, "scaler_stats"))
    vocab = [p for p in (split_feature_name(n) for n in scaler.features) if p]
    return rq.batch_local_indicators(parsed_requests(spark, base), vocab).distinct()


def answered_requests(spark: SparkSession, base: str) -> DataFrame:
    """Every request with status, reason, label and probability (first record).

    The bundle is loaded and checked once on the driver; without a usable
    bundle every request is answered 503.
    """
    parsed = parsed_requests(spark, base)
    try:
        bundle = load_bundle(read_table(spark, base, "scaler_stats"), read_table(spark, base, "model_layers"))
    except (BundleError, AnalysisException):
        code, text = rq.NO_MODEL
        return parsed.select("request_id", F.lit(code).alias("status"), F.lit(text).alias("reason"),
                             F.lit(None).cast("int").alias("label"), F.lit(None).cast("double").alias("probability"))
    answered = rq.first_record_answers(parsed, bundle.scaler, bundle.layers, 0.5)
    return answered.select("request_id", "status", "reason", "label", "probability")


def score_requests(spark: SparkSession, base: str) -> DataFrame:
    """One answer per distinct request; responses and rejects are also written."""
    answers = checkpoint(answered_requests(spark, base).dropDuplicates(["request_id"]))
    out = new_work_path(spark, "answers")
    answers.where(F.col("status") == 200).select("request_id", "label", "probability") \
        .write.parquet(f"{out}/responses")
    answers.where(F.col("status") != 200).select("request_id", "status", "reason").write.parquet(f"{out}/rejects")
    return answers.select("request_id", "status", "label", "probability")


def response_body(status: str = "status") -> Column:
    """The JSON body the service returns: label and probability, or the error detail."""
    ok = F.to_json(F.struct(F.col("label").alias("label"), F.col("probability").alias("probability")))
    err = F.to_json(F.struct(F.col("reason").alias("detail")))
    return F.when(F.col(status) == 200, ok).otherwise(err)


def request_response_bodies(spark: SparkSession, base: str) -> DataFrame:
    answers = answered_requests(spark, base).dropDuplicates(["request_id"])
    return answers.select("request_id", "status", response_body().alias("body"))


def score_all_request_records(spark: SparkSession, base: str) -> DataFrame:
    """Every record of every parseable request scored on its own, trained vocabulary."""
    bundle = load_bundle(read_table(spark, base, "scaler_stats"), read_table(spark, base, "model_layers"))
    parsed = parsed_requests(spark, base)
    usable = parsed.where(~F.col("reason").isin("unsupported type", "bad body") | F.col("reason").isNull())
    recs = explode_records(usable, ["request_id"], typed=True)
    scored = rq.score_each_record(recs, bundle.scaler, bundle.layers, 0.5)
    return scored.select("request_id", "row_no", "probability", "label").dropDuplicates(["request_id", "row_no"])


def replay_logged_responses(spark: SparkSession, base: str) -> DataFrame:
    """The logged requests answered again with the saved model, and whose risk band that would change."""
    logged = decisions.normalize_response(read_table(spark, base, "response_log")).drop("body").dropDuplicates(["request_id"])
    expected = F.col("expected")

    def band() -> Column:
        return decisions.band(F.col("probability"), F.col("label"), label_decides=True)

    before = logged.select("request_id", F.col("status").alias("logged_status"),
                           F.when(expected, F.col("probability")).alias("logged_probability"),
                           F.when(expected, band()).alias("logged_band"))
    answers = answered_requests(spark, base).select(
        "request_id", "status", "probability", F.when(F.col("status") == 200, band()).alias("band")).dropDuplicates(["request_id"])
    return before.join(answers, "request_id", "left").withColumn("changed", F.col("logged_band") != F.col("band"))
