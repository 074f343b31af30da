"""Feature-preparation jobs over the labelled and unlabelled record tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators import features as feat
from rarerisk.schema import NUMERIC_FEATURES, TEXT_COLUMNS
from rarerisk.session import checkpoint, new_work_path, read_table


def prepared_features(df: DataFrame, median: float | None = None,
                      vocab: list[tuple[str, str]] | None = None) -> tuple[DataFrame, list[str]]:
    """The training workflow's preparation: bmi filled with the table median, the two
    interactions and drop-first indicators of the fitted vocabulary.

    Returns the table with a ``features`` array and the feature names in order.
    """
    if median is None and vocab is None:
        median, vocab = feat.fit_fill_and_vocabulary(df, "bmi", TEXT_COLUMNS)
    if median is None:
        median = feat.exact_median(df, "bmi")
    if vocab is None:
        vocab = feat.fit_vocabulary(df, TEXT_COLUMNS)
    names = NUMERIC_FEATURES + [feat.feature_name(c, l) for c, l in vocab]
    filled = feat.add_interactions(feat.fill_missing(df, "bmi", median))
    return filled.withColumn("features", feat.feature_vector(names)), names


def impute_median_bmi(spark: SparkSession, base: str) -> DataFrame:
    """Missing bmi (null or NaN) filled with the table's exact median."""
    df = read_table(spark, base, "patient_records")
    median = feat.exact_median(df, "bmi")
    return feat.fill_missing(df, "bmi", median, flag="imputed").select("id", "bmi", "imputed")


IMPUTE_MEDIAN_BMI_SQL = """
WITH m AS (SELECT median(bmi) FILTER (WHERE NOT CAST(bmi AS VARCHAR) IN ('nan', '-nan')) AS med FROM patient_records)
SELECT id,
       CASE WHEN bmi IS NULL OR CAST(bmi AS VARCHAR) IN ('nan', '-nan') THEN (SELECT med FROM m) ELSE bmi END AS bmi,
       (bmi IS NULL OR CAST(bmi AS VARCHAR) IN ('nan', '-nan')) AND (SELECT med FROM m) IS NOT NULL AS imputed
FROM patient_records
"""


def approx_median_bmi(spark: SparkSession, base: str) -> DataFrame:
    """One-pass bmi median estimate with the exact count of present values."""
    return feat.approx_median(read_table(spark, base, "patient_records"), "bmi")


def interaction_features(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "patient_records")
    median = feat.exact_median(df, "bmi")
    return feat.add_interactions(feat.fill_missing(df, "bmi", median)).select(
        "id", "age_bmi", "age_hypertension")


INTERACTION_FEATURES_SQL = """
WITH m AS (SELECT median(bmi) FILTER (WHERE NOT CAST(bmi AS VARCHAR) IN ('nan', '-nan')) AS med FROM patient_records)
SELECT id,
       age * (CASE WHEN bmi IS NULL OR CAST(bmi AS VARCHAR) IN ('nan', '-nan') THEN (SELECT med FROM m) ELSE bmi END) AS age_bmi,
       age * CAST(hypertension AS DOUBLE) AS age_hypertension
FROM patient_records
"""


def one_hot_vocabulary(spark: SparkSession, base: str) -> DataFrame:
    return feat.vocabulary_table(read_table(spark, base, "patient_records"), TEXT_COLUMNS)


ONE_HOT_VOCABULARY_SQL = """
WITH pairs AS (
  SELECT 'gender' AS "column", 0 AS o, gender AS level FROM patient_records
  UNION ALL SELECT 'ever_married', 1, ever_married FROM patient_records
  UNION ALL SELECT 'work_type', 2, work_type FROM patient_records
  UNION ALL SELECT 'Residence_type', 3, Residence_type FROM patient_records
  UNION ALL SELECT 'smoking_status', 4, smoking_status FROM patient_records
), lv AS (
  SELECT DISTINCT "column", o, level FROM pairs WHERE level IS NOT NULL
), pos AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY "column" ORDER BY level) - 1 AS INTEGER) AS position
  FROM lv
)
SELECT "column", level, position, position = 0 AS dropped,
       CASE WHEN position > 0 THEN "column" || '_' || level END AS feature,
       CASE WHEN position > 0 THEN CAST(6 + sum(CASE WHEN position > 0 THEN 1 ELSE 0 END)
            OVER (ORDER BY o, position ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS INTEGER) END AS slot
FROM pos
"""


def prepare_training_features(spark: SparkSession, base: str) -> DataFrame:
    df = read_table(spark, base, "patient_records")
    prepared, _ = prepared_features(df)
    return prepared.select("id", "stroke", "features")


def scaler_fit(spark: SparkSession, base: str) -> DataFrame:
    """Mean and population standard deviation of every prepared feature, saved as a bundle's scaler."""
    df = read_table(spark, base, "patient_records")
    prepared, names = prepared_features(df)
    path = f"{new_work_path(spark, 'bundle')}/scaler"
    feat.scaler_table(prepared, names).write.parquet(path)
    return spark.read.parquet(path)


def table_encoding_features(df: DataFrame, names: list[str], median: float | None,
                            minimums: dict[str, str | None] | None) -> DataFrame:
    """Unscaled features in ``names`` order, bmi filled with ``median`` and
    indicators dropping each column's table minimum (batch scoring's alignment),
    or the trained vocabulary when ``minimums`` is None."""
    filled = feat.add_interactions(feat.fill_missing(df, "bmi", median))
    builder = feat.indicator if minimums is None else feat.batch_local_indicator(minimums)
    return filled.withColumn("features", feat.feature_vector(names, builder))


def align_to_features(spark: SparkSession, base: str) -> DataFrame:
    """Unscaled feature vector of each scoring record in the trained order, with
    the table's own median and drop-first levels as batch scoring aligns them."""
    df = read_table(spark, base, "scoring_records")
    names = list(feat.scaler_from_table(read_table(spark, base, "scaler_stats")).features)
    median, minimums = feat.fill_and_minimums(df)
    out = table_encoding_features(df, names, median, minimums)
    return out.select("id", "features")


def one_hot_encode(spark: SparkSession, base: str) -> DataFrame:
    """Trained-vocabulary indicators of each scoring record (row-local)."""
    df = read_table(spark, base, "scoring_records")
    names = list(feat.scaler_from_table(read_table(spark, base, "scaler_stats")).features)
    vocab = [p for p in (feat.split_feature_name(n) for n in names) if p]
    return df.select("id", F.array(*[feat.indicator(c, l) for c, l in vocab]).alias("indicators"))


def sparse_record_features(spark: SparkSession, base: str) -> DataFrame:
    """Unscaled features of each scoring record as the slots and values that are not 0, with the levels of the
    labelled table joined as a table: the form for text columns with too many levels for one feature each."""
    labelled, records = read_table(spark, base, "patient_records"), read_table(spark, base, "scoring_records")
    filled = feat.add_interactions(feat.fill_missing(records, "bmi", feat.exact_median(labelled, "bmi")))
    return feat.sparse_features(filled, checkpoint(feat.vocabulary_table(labelled))).select("id", "slots", "values")


def scaler_transform(spark: SparkSession, base: str) -> DataFrame:
    """Standardised features of each scoring record with the saved scaler; a
    missing value stays missing."""
    df = read_table(spark, base, "scoring_records")
    scaler = feat.scaler_from_table(read_table(spark, base, "scaler_stats"))
    names = list(scaler.features)
    unfilled = feat.add_interactions(df.withColumn("bmi", feat.present(F.col("bmi"))))
    feats = feat.feature_vector(names)
    return unfilled.select("id", scaler.scaled(feats).alias("scaled"))


def fixed_vocab_vector(spark: SparkSession, base: str) -> DataFrame:
    """The service's 19-slot fallback vector for each scoring record."""
    from rarerisk.functions.text import truthy_flag

    df = read_table(spark, base, "scoring_records")
    median = feat.exact_median(df, "bmi")
    bmi = F.coalesce(feat.present(F.col("bmi")), F.lit(median).cast("double"))
    married = truthy_flag(F.col("ever_married"), ["yes", "y", "true", "1"])
    urban = truthy_flag(F.col("Residence_type"), ["urban"])
    return df.select("id", feat.fixed_vocab_vector(married, urban, bmi).alias("vector"))
