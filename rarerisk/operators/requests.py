"""Scoring requests: statuses, per-request imputation and encoding, answers.

A request's statistics (bmi median, smallest level per column) depend only on
its own records, which sit in one array on the request row, so they are
higher-order array expressions on that row: no shuffle and no window, and the
result cannot depend on other requests, partitions or micro-batches.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.functions.network import network_probability
from rarerisk.operators.decisions import threshold_label
from rarerisk.operators.features import Scaler, split_feature_name
from rarerisk.schema import NUMERIC_FIELDS, RECORD_FIELDS, REQUIRED_NUMBERS

UNSUPPORTED = (415, "unsupported type")
BAD_BODY = (400, "bad body")
BAD_VALUE = (400, "bad value")
MISSING_VALUE = (400, "missing value")
NO_MODEL = (503, "model not loaded")


def with_status(df: DataFrame) -> DataFrame:
    """Add ``status`` and ``reason`` from the first failing rule, else 200 / null.

    Needs ``kind``, ``records`` and ``body`` (see ``payloads.with_records``).
    """
    recs = F.col("records")
    bad_value = F.exists(recs, lambda r: r["bad"])
    first = F.try_element_at(recs, F.lit(1))
    missing = F.greatest(*[first[f"n_{f}"].isNull() for f in REQUIRED_NUMBERS])
    rules = [
        (F.col("kind").isNull(), UNSUPPORTED),
        (F.col("body").isNull() | (F.col("body") == "") | (F.size(recs) == 0), BAD_BODY),
        (bad_value, BAD_VALUE),
        (missing, MISSING_VALUE),
    ]
    status, reason = F.lit(200), F.lit(None).cast("string")
    for cond, (code, text) in reversed(rules):
        status = F.when(cond, F.lit(code)).otherwise(status)
        reason = F.when(cond, F.lit(text)).otherwise(reason)
    return df.withColumn("status", status).withColumn("reason", reason)


def exact_median_of(values: Column) -> Column:
    """Exact median of a (null-free) numeric array; mean of the middle two for an
    even count; null when empty."""
    s = F.array_sort(values)
    n = F.size(s)
    lo = F.try_element_at(s, ((n + 1) / 2).cast("int"))
    hi = F.try_element_at(s, (n / 2 + 1).cast("int"))
    return F.when(n == 0, F.lit(None).cast("double")).when(n % 2 == 1, lo).otherwise((lo + hi) / 2)


def request_bmi_median(records: Column) -> Column:
    """Median of the request's present bmi values."""
    return exact_median_of(F.filter(F.transform(records, lambda r: r["n_bmi"]), lambda x: x.isNotNull()))


def request_minimum(records: Column, column: str) -> Column:
    """Smallest non-null value of a text field among the request's records."""
    return F.array_min(F.filter(F.transform(records, lambda r: r[column]), lambda x: x.isNotNull()))


NUMBER_COLUMNS = {f: f"_n_{f}" for f in NUMERIC_FIELDS}


def with_numbers(df: DataFrame, record: Column) -> DataFrame:
    """Add one column per numeric field of parsed ``record``."""
    return df.withColumns({c: record[f"n_{f}"] for f, c in NUMBER_COLUMNS.items()})


def feature_array(names: list[str], record: Column, bmi: Column, minimums: dict[str, Column] | None) -> Column:
    """Unscaled features in ``names`` order from the number columns of
    ``with_numbers`` and the text fields of ``record``.

    Indicator c_L is 1 when field c equals L exactly and, if ``minimums`` is
    given, L is not the request's smallest value of c (the service's encoding).
    A feature that requests never hold is 0.
    """
    num = {f: F.col(c) for f, c in NUMBER_COLUMNS.items()}
    num["bmi"] = bmi
    num["age_bmi"] = num["age"] * bmi
    num["age_hypertension"] = num["age"] * num["hypertension"]
    elems = []
    for n in names:
        parts = split_feature_name(n)
        if parts is None:
            elems.append(num.get(n, F.lit(0.0)))
            continue
        c, level = parts
        hit = record[c] == F.lit(level)
        if minimums is not None:
            hit = hit & F.coalesce(minimums[c] != F.lit(level), F.lit(True))
        elems.append(F.coalesce(hit, F.lit(False)).cast("double"))
    return F.array(*elems)


def _probability(df: DataFrame, scaler: Scaler, layers, features: Column) -> DataFrame:
    staged = df.withColumn("_x", features)
    staged = staged.withColumn("_scaled", scaler.scaled(F.col("_x")))
    return staged.withColumn("probability", network_probability(layers, F.col("_scaled"))).drop("_x", "_scaled")


def first_record_answers(df: DataFrame, scaler: Scaler, layers, threshold: float = 0.5) -> DataFrame:
    """``label`` and ``probability`` for row 0 of each 200-status request: its
    records are prepared together (bmi median, dropped smallest levels), then
    only the first record is scaled and scored."""
    names = list(scaler.features)
    recs = F.col("records")
    text_cols = sorted({p[0] for p in (split_feature_name(n) for n in names) if p})
    staged = df.withColumn("_first", F.try_element_at(recs, F.lit(1))).withColumns(
        {"_bmi_median": request_bmi_median(recs), **{f"_min_{c}": request_minimum(recs, c) for c in text_cols}})
    staged = with_numbers(staged, F.col("_first"))
    bmi = F.coalesce(F.col(NUMBER_COLUMNS["bmi"]), F.col("_bmi_median"), F.lit(scaler.mean_of("bmi")).cast("double"))
    minimums = {c: F.col(f"_min_{c}") for c in text_cols}
    feats = F.when(F.col("status") == 200, feature_array(names, F.col("_first"), bmi, minimums))
    scored = _probability(staged, scaler, layers, feats)
    helper = ["_first", "_bmi_median", *[f"_min_{c}" for c in text_cols], *NUMBER_COLUMNS.values()]
    return scored.withColumn("label", threshold_label(F.col("probability"), threshold)).drop(*helper)


def impute_bmi_sources(df: DataFrame, scaler_bmi_mean: float | None) -> DataFrame:
    """Per record: bmi from its own value, the request's median, the scaler's
    training mean or zero, with ``source`` naming which."""
    recs = F.col("records")
    median = request_bmi_median(recs)
    filled = F.transform(recs, lambda r: F.struct(r["n_bmi"].alias("v")))
    out = df.select("request_id", median.alias("_median"), F.posexplode(filled).alias("row_no", "x"))
    v = F.col("x.v")
    mean = F.lit(scaler_bmi_mean).cast("double")
    bmi = F.coalesce(v, F.col("_median"), mean, F.lit(0.0))
    source = (F.when(v.isNotNull(), "value").when(F.col("_median").isNotNull(), "request")
              .when(mean.isNotNull(), "scaler").otherwise("zero"))
    return out.select("request_id", F.col("row_no").cast("int").alias("row_no"), bmi.alias("bmi"),
                      source.alias("source"))


def batch_local_indicators(df: DataFrame, vocab: list[tuple[str, str]]) -> DataFrame:
    """Per record: indicators in ``vocab`` order, dropping each request's smallest
    level of a column (so a one-record request has all zeros)."""
    recs = F.col("records")
    cols = sorted({c for c, _ in vocab})
    mins = {c: request_minimum(recs, c) for c in cols}

    def ind(r: Column) -> Column:
        return F.array(*[F.coalesce((r[c] == F.lit(level)) & (mins[c] != F.lit(level)), F.lit(False))
                         .cast("double") for c, level in vocab])

    out = df.select("request_id", F.posexplode(F.transform(recs, ind)).alias("row_no", "indicators"))
    return out.select("request_id", F.col("row_no").cast("int").alias("row_no"), "indicators")


def score_each_record(records: DataFrame, scaler: Scaler, layers, threshold: float = 0.5) -> DataFrame:
    """Score exploded records independently with the trained vocabulary; missing
    bmi takes the scaler's training mean; unreadable numbers are missing."""
    names = list(scaler.features)
    fields = RECORD_FIELDS + [f"n_{f}" for f in NUMERIC_FIELDS]
    staged = with_numbers(records.withColumn("_r", F.struct(*[F.col(f) for f in fields])), F.col("_r"))
    bmi = F.coalesce(F.col(NUMBER_COLUMNS["bmi"]), F.lit(scaler.mean_of("bmi")).cast("double"))
    scored = _probability(staged, scaler, layers, feature_array(names, F.col("_r"), bmi, None))
    scored = scored.drop("_r", *NUMBER_COLUMNS.values())
    return scored.withColumn("label", threshold_label(F.col("probability"), threshold))
