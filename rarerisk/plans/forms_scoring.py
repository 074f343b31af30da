"""The web form's path at scale: check, coerce, encode as the service's CSV
body, score as a one-record request, band."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators import decisions, forms
from rarerisk.operators import requests as rq
from rarerisk.schema import RECORD_FIELDS
from rarerisk.sources.bundle import Bundle, load_bundle
from rarerisk.sources.payloads import with_records
from rarerisk.session import checkpoint, new_work_path, read_table

ANSWER_COLUMNS = ["submission_id", "valid", "probability", "label", "band", "percent"]


def form_answers(df: DataFrame, bundle: Bundle, threshold: float = 0.5) -> DataFrame:
    """Per submission: ``valid`` and ``broken``; for valid forms the coerced
    values sent as a two-line CSV body, scored as a one-record request, with
    probability, label, band and percent. Row-local, so it also runs on streams."""
    checked = forms.validate_forms(df)
    coerced = forms.coerce_form_values(checked)
    as_text = coerced.withColumns({c: F.col(c).cast("string") for c in
                                   ("age", "hypertension", "heart_disease", "avg_glucose_level", "bmi")})
    body = forms.encode_form_csv(as_text.select(*RECORD_FIELDS))
    request = as_text.select("submission_id", "valid", "broken", F.lit("text/csv").alias("content_type"),
                             F.when(F.col("valid"), body).alias("body"))
    answered = rq.first_record_answers(rq.with_status(with_records(request)), bundle.scaler, bundle.layers,
                                       threshold)
    ok = F.col("valid") & (F.col("status") == 200)
    p = F.when(ok, F.col("probability"))
    label = F.when(ok, F.col("label"))
    band = F.when(F.col("valid"), decisions.band(p, label, label_decides=True))
    return answered.select(
        "submission_id", "valid", "broken", p.alias("probability"), label.alias("label"), band.alias("band"),
        F.when(F.col("valid"), decisions.percent_text(p)).alias("percent"))


def score_form_submissions(spark: SparkSession, base: str) -> DataFrame:
    """Every distinct submission checked and, when valid, scored and banded;
    invalid forms go to a quarantine table with their broken rules."""
    bundle = load_bundle(read_table(spark, base, "scaler_stats"), read_table(spark, base, "model_layers"))
    subs = read_table(spark, base, "form_submissions").distinct()
    answers = checkpoint(form_answers(subs, bundle))
    answers.where(~F.col("valid")).select("submission_id", "broken") \
        .write.parquet(new_work_path(spark, "form-quarantine"))
    return answers.select(*ANSWER_COLUMNS)
