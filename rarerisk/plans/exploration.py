"""Exploration of the labelled record table: schema, balance and record checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarerisk.operators import profiling
from rarerisk.session import new_work_path, read_table

CATEGORICAL_COLUMNS = ["gender", "hypertension", "heart_disease", "ever_married", "work_type",
                       "Residence_type", "smoking_status", "stroke"]


def table_profile(spark: SparkSession, base: str) -> DataFrame:
    return profiling.table_profile(read_table(spark, base, "patient_records"))


TABLE_PROFILE_SQL = """
WITH c AS (
  SELECT count(*) AS n, count(id) AS p0, count(gender) AS p1,
         count(*) FILTER (WHERE age IS NOT NULL AND NOT CAST(age AS VARCHAR) IN ('nan', '-nan')) AS p2,
         count(hypertension) AS p3, count(heart_disease) AS p4, count(ever_married) AS p5,
         count(work_type) AS p6, count(Residence_type) AS p7,
         count(*) FILTER (WHERE avg_glucose_level IS NOT NULL AND NOT CAST(avg_glucose_level AS VARCHAR) IN ('nan', '-nan')) AS p8,
         count(*) FILTER (WHERE bmi IS NOT NULL AND NOT CAST(bmi AS VARCHAR) IN ('nan', '-nan')) AS p9,
         count(smoking_status) AS p10, count(stroke) AS p11
  FROM patient_records)
SELECT * FROM (
  SELECT 0 AS position, 'id' AS name, 'bigint' AS type, p0 AS present, n AS rows FROM c
  UNION ALL SELECT 1, 'gender', 'string', p1, n FROM c
  UNION ALL SELECT 2, 'age', 'double', p2, n FROM c
  UNION ALL SELECT 3, 'hypertension', 'int', p3, n FROM c
  UNION ALL SELECT 4, 'heart_disease', 'int', p4, n FROM c
  UNION ALL SELECT 5, 'ever_married', 'string', p5, n FROM c
  UNION ALL SELECT 6, 'work_type', 'string', p6, n FROM c
  UNION ALL SELECT 7, 'Residence_type', 'string', p7, n FROM c
  UNION ALL SELECT 8, 'avg_glucose_level', 'double', p8, n FROM c
  UNION ALL SELECT 9, 'bmi', 'double', p9, n FROM c
  UNION ALL SELECT 10, 'smoking_status', 'string', p10, n FROM c
  UNION ALL SELECT 11, 'stroke', 'int', p11, n FROM c)
"""


def category_value_counts(spark: SparkSession, base: str) -> DataFrame:
    return profiling.value_counts(read_table(spark, base, "patient_records"), CATEGORICAL_COLUMNS)


CATEGORY_VALUE_COUNTS_SQL = """
WITH pairs AS (
  SELECT 'gender' AS "column", gender AS value FROM patient_records
  UNION ALL SELECT 'hypertension', CAST(hypertension AS VARCHAR) FROM patient_records
  UNION ALL SELECT 'heart_disease', CAST(heart_disease AS VARCHAR) FROM patient_records
  UNION ALL SELECT 'ever_married', ever_married FROM patient_records
  UNION ALL SELECT 'work_type', work_type FROM patient_records
  UNION ALL SELECT 'Residence_type', Residence_type FROM patient_records
  UNION ALL SELECT 'smoking_status', smoking_status FROM patient_records
  UNION ALL SELECT 'stroke', CAST(stroke AS VARCHAR) FROM patient_records
), c AS (
  SELECT "column", value, count(*) AS count FROM pairs WHERE value IS NOT NULL GROUP BY 1, 2
)
SELECT "column", value, count,
       CAST(row_number() OVER (PARTITION BY "column" ORDER BY count DESC, value) AS INTEGER) AS rank
FROM c
"""


def positive_rate(spark: SparkSession, base: str) -> DataFrame:
    return profiling.positive_rate(read_table(spark, base, "patient_records"))


POSITIVE_RATE_SQL = """
SELECT count(*) AS rows, count(*) FILTER (WHERE stroke = 1) AS positives,
       CASE WHEN count(*) > 0 THEN round(100.0e0 * count(*) FILTER (WHERE stroke = 1) / count(*), 2) END AS percent
FROM patient_records
"""


def class_distribution(spark: SparkSession, base: str) -> DataFrame:
    return profiling.class_distribution(read_table(spark, base, "patient_records"))


CLASS_DISTRIBUTION_SQL = """
SELECT stroke,
       CASE stroke WHEN 0 THEN 'No Stroke' WHEN 1 THEN 'Stroke' ELSE CAST(stroke AS VARCHAR) END AS name,
       count(*) AS patients
FROM patient_records GROUP BY stroke
"""


def class_weight(spark: SparkSession, base: str) -> DataFrame:
    return profiling.class_weight(read_table(spark, base, "patient_records"))


CLASS_WEIGHT_SQL = """
SELECT count(*) FILTER (WHERE stroke = 0) AS negatives, count(*) FILTER (WHERE stroke = 1) AS positives,
       CASE WHEN count(*) FILTER (WHERE stroke = 1) > 0
            THEN CAST(count(*) FILTER (WHERE stroke = 0) AS DOUBLE) / count(*) FILTER (WHERE stroke = 1) END AS weight
FROM patient_records
"""


def select_features(spark: SparkSession, base: str) -> DataFrame:
    return profiling.select_features(read_table(spark, base, "patient_records"))


SELECT_FEATURES_SQL = """
SELECT id, stroke AS label, gender, age, hypertension, heart_disease, ever_married, work_type,
       Residence_type, avg_glucose_level, bmi, smoking_status
FROM patient_records
"""


def validate_training_records(spark: SparkSession, base: str) -> DataFrame:
    """Rows breaking each record-domain rule (all nine rules always listed);
    the breaking rows are written to a quarantine table with their rules."""
    df = read_table(spark, base, "patient_records")
    _, quarantine = profiling.split_valid_training(df)
    quarantine.write.parquet(new_work_path(spark, "training-quarantine"))
    return profiling.rule_failure_counts(df)


VALIDATE_TRAINING_RECORDS_SQL = """
WITH r AS (
  SELECT
    coalesce(gender NOT IN ('Female', 'Male', 'Other'), true) AS gender_level,
    coalesce(NOT (age BETWEEN 0 AND 130), true) AS age_range,
    coalesce(hypertension NOT IN (0, 1), true) OR coalesce(heart_disease NOT IN (0, 1), true) AS flag_values,
    coalesce(ever_married NOT IN ('No', 'Yes'), true) AS married_level,
    coalesce(work_type NOT IN ('children', 'Govt_job', 'Never_worked', 'Private', 'Self-employed'), true) AS work_level,
    coalesce(Residence_type NOT IN ('Rural', 'Urban'), true) AS residence_level,
    coalesce(smoking_status NOT IN ('formerly smoked', 'never smoked', 'smokes', 'Unknown'), true) AS smoking_level,
    coalesce(avg_glucose_level < 0 OR CAST(avg_glucose_level AS VARCHAR) IN ('nan', '-nan') OR isinf(avg_glucose_level), true) AS glucose_range,
    coalesce(stroke NOT IN (0, 1), true) AS label_values
  FROM patient_records)
SELECT * FROM (
  SELECT 'gender_level' AS rule, count(*) FILTER (WHERE gender_level) AS failed FROM r
  UNION ALL SELECT 'age_range', count(*) FILTER (WHERE age_range) FROM r
  UNION ALL SELECT 'flag_values', count(*) FILTER (WHERE flag_values) FROM r
  UNION ALL SELECT 'married_level', count(*) FILTER (WHERE married_level) FROM r
  UNION ALL SELECT 'work_level', count(*) FILTER (WHERE work_level) FROM r
  UNION ALL SELECT 'residence_level', count(*) FILTER (WHERE residence_level) FROM r
  UNION ALL SELECT 'smoking_level', count(*) FILTER (WHERE smoking_level) FROM r
  UNION ALL SELECT 'glucose_range', count(*) FILTER (WHERE glucose_range) FROM r
  UNION ALL SELECT 'label_values', count(*) FILTER (WHERE label_values) FROM r)
"""
