"""Model monitoring: calibration of logged scores and drift of scored inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators import metrics as m
from rarerisk.operators.features import present
from rarerisk.session import read_table

CALIBRATION_BINS = 10
DRIFT_FEATURES = ["age", "avg_glucose_level", "bmi"]


def calibration_table(spark: SparkSession, base: str, bins: int = CALIBRATION_BINS) -> DataFrame:
    """Per run and probability bin (ten equal widths over [0, 1]): rows, mean
    predicted probability, positives and observed positive rate. A calibrated
    model has mean probability close to the observed rate in every bin."""
    scores = m.clean_scores(read_table(spark, base, "prediction_log"))
    cell = F.least(F.greatest(F.floor(F.col("probability") * bins), F.lit(0)), F.lit(bins - 1)).cast("int")
    return scores.groupBy("run_id", cell.alias("bin")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("probability").alias("mean_probability"),
        F.count_if(F.col("stroke") == 1).alias("positives"),
        F.avg(F.col("stroke").cast("double")).alias("positive_rate"))


CALIBRATION_TABLE_SQL = """
WITH s AS (SELECT DISTINCT run_id, id, probability, stroke FROM prediction_log
           WHERE NOT CAST(probability AS VARCHAR) IN ('nan', '-nan'))
SELECT run_id, CAST(least(greatest(floor(probability * 10), 0), 9) AS INTEGER) AS bin, count(*) AS rows,
       avg(probability) AS mean_probability, count(*) FILTER (WHERE stroke = 1) AS positives,
       avg(CAST(stroke AS DOUBLE)) AS positive_rate
FROM s GROUP BY 1, 2
"""


def _moments(df: DataFrame, prefix: str) -> DataFrame:
    cols = F.array(*[F.struct(F.lit(c).alias("feature"), present(F.col(c).cast("double")).alias("x"))
                     for c in DRIFT_FEATURES])
    return df.select(F.inline(cols)).groupBy("feature").agg(
        F.avg("x").alias(f"{prefix}_mean"), F.stddev_pop("x").alias(f"{prefix}_std"))


def feature_drift(spark: SparkSession, base: str) -> DataFrame:
    """Per numeric input: mean and population deviation in the labelled table
    and in the table being scored, and the shift of the mean in training
    deviations. One partially aggregated pass over each table."""
    train = _moments(read_table(spark, base, "patient_records"), "train")
    score = _moments(read_table(spark, base, "scoring_records"), "score")
    shift = F.try_divide(F.col("score_mean") - F.col("train_mean"), F.col("train_std"))
    return train.join(score, "feature").select("feature", "train_mean", "train_std", "score_mean", "score_std",
                                               shift.alias("mean_shift"))


def _moments_sql(table: str, prefix: str) -> str:
    parts = []
    for c in DRIFT_FEATURES:
        x = f"CASE WHEN CAST({c} AS VARCHAR) IN ('nan', '-nan') THEN NULL ELSE CAST({c} AS DOUBLE) END"
        parts.append(f"SELECT '{c}' AS feature, avg({x}) AS {prefix}_mean, stddev_pop({x}) AS {prefix}_std "
                     f"FROM {table}")
    return " UNION ALL ".join(parts)


FEATURE_DRIFT_SQL = f"""
WITH t AS ({_moments_sql('patient_records', 'train')}), s AS ({_moments_sql('scoring_records', 'score')})
SELECT t.feature, train_mean, train_std, score_mean, score_std,
       CASE WHEN train_std <> 0 THEN (score_mean - train_mean) / train_std END AS mean_shift
FROM t JOIN s ON t.feature = s.feature
"""
