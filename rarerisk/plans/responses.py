"""Jobs over the web form's response log and the training history log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarerisk.operators import decisions
from rarerisk.session import read_table


def normalized_responses(spark: SparkSession, base: str) -> DataFrame:
    """Responses once per request_id, read as the web form reads them."""
    df = read_table(spark, base, "response_log").distinct()
    return decisions.normalize_response(df)


def normalize_response(spark: SparkSession, base: str) -> DataFrame:
    return normalized_responses(spark, base).select("request_id", "status", "label", "probability", "expected")


_NORMALIZED_SQL = """
r AS (SELECT DISTINCT request_id, responded_at, status, body FROM response_log),
v AS (SELECT *, status = 200 AND json_valid(body) AND json_type(body) = 'OBJECT' AS obj FROM r),
k AS (SELECT *,
        TRY_CAST(CASE WHEN obj THEN coalesce(body->>'$.label', body->>'$.prediction', body->>'$.pred') END AS DOUBLE) AS lab,
        TRY_CAST(CASE WHEN obj THEN coalesce(body->>'$.probability', body->>'$.prob') END AS DOUBLE) AS prob
      FROM v),
n AS (SELECT request_id, responded_at, status,
        CASE WHEN status = 200 AND lab IS NOT NULL THEN CAST(trunc(lab) AS INTEGER) END AS label,
        CASE WHEN status = 200 AND lab IS NOT NULL THEN prob END AS probability,
        coalesce(status = 200 AND lab IS NOT NULL, false) AS expected
      FROM k)
"""

NORMALIZE_RESPONSE_SQL = f"""
WITH {_NORMALIZED_SQL}
SELECT request_id, status, label, probability, expected FROM n
"""


def banded_responses(spark: SparkSession, base: str) -> DataFrame:
    return decisions.risk_bands(normalized_responses(spark, base).where(F.col("expected")))


def risk_bands(spark: SparkSession, base: str) -> DataFrame:
    return banded_responses(spark, base).select("request_id", "band", "badge", "percent")


_BANDS_SQL = """
b AS (SELECT *, CASE WHEN probability IS NULL THEN (CASE WHEN label <> 0 THEN 'red' ELSE 'green' END)
                     WHEN probability * 100 < 40 THEN 'green'
                     WHEN probability * 100 < 60 THEN 'orange' ELSE 'red' END AS band
      FROM n WHERE expected)
"""

RISK_BANDS_SQL = f"""
WITH {_NORMALIZED_SQL}, {_BANDS_SQL}
SELECT request_id, band,
       CASE band WHEN 'green' THEN 'No stroke (0)' WHEN 'red' THEN 'Stroke (1)'
                 ELSE (CASE WHEN label <> 0 THEN 'Probably: Stroke (1)' ELSE 'Probably: No stroke (0)' END) END AS badge,
       CASE WHEN probability IS NULL THEN 'N/A'
            ELSE CAST(CAST(floor(probability * 100 + 0.5) AS BIGINT) AS VARCHAR) || '%' END AS percent
FROM b
"""


def daily_band_counts(spark: SparkSession, base: str) -> DataFrame:
    """Scored responses per calendar day of responded_at and risk band."""
    banded = banded_responses(spark, base)
    return banded.groupBy(F.to_date("responded_at").alias("day"), "band").agg(
        F.count(F.lit(1)).alias("responses"))


DAILY_BAND_COUNTS_SQL = f"""
WITH {_NORMALIZED_SQL}, {_BANDS_SQL}
SELECT CAST(responded_at AS DATE) AS day, band, count(*) AS responses FROM b GROUP BY 1, 2
"""


# ------------------------------------------------------------ training history

PATIENCE = 15


def early_stopping(history: DataFrame, patience: int = PATIENCE) -> DataFrame:
    """Where early stopping on val_auc (strictly better improves) would stop each
    run and which epoch it would keep.

    The windows are per run, ordered by epoch; a run has at most as many rows as
    the trainer's epoch limit, so no window task grows with the log.
    """
    h = history.dropDuplicates(["run_id", "epoch"])
    w = Window.partitionBy("run_id").orderBy("epoch")
    before = w.rowsBetween(Window.unboundedPreceding, -1)
    upto = w.rowsBetween(Window.unboundedPreceding, 0)
    v = F.col("val_auc")
    prev_best = F.max(v).over(before)
    improved = v.isNotNull() & (prev_best.isNull() | (v > prev_best))
    marked = h.withColumn("_improved", improved)
    marked = marked.withColumn("_best_epoch", F.max(F.when(F.col("_improved"), F.col("epoch"))).over(upto))
    marked = marked.withColumn("_stops", (F.col("epoch") - F.col("_best_epoch")) >= patience)
    per_run = marked.groupBy("run_id").agg(
        F.min(F.when(F.col("_stops"), F.col("epoch"))).alias("_stop"),
        F.max("epoch").alias("last_epoch"),
        F.collect_list(F.when(F.col("_improved"), F.struct("epoch", "val_auc"))).alias("_improvements"))
    stop = F.coalesce(F.col("_stop"), F.col("last_epoch"))
    kept = F.filter("_improvements", lambda x: x["epoch"] <= stop)
    best = F.try_element_at(F.array_sort(kept), F.lit(-1))
    return per_run.select(
        "run_id", best["epoch"].cast("int").alias("best_epoch"), best["val_auc"].alias("best_val_auc"),
        stop.cast("int").alias("stop_epoch"), F.col("last_epoch").cast("int").alias("last_epoch"))


def early_stopping_summary(spark: SparkSession, base: str) -> DataFrame:
    return early_stopping(read_table(spark, base, "training_history"))


EARLY_STOPPING_SUMMARY_SQL = """
WITH h AS (SELECT DISTINCT run_id, epoch, val_auc FROM training_history),
p AS (SELECT *, max(val_auc) OVER (PARTITION BY run_id ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev FROM h),
i AS (SELECT *, val_auc IS NOT NULL AND (prev IS NULL OR val_auc > prev) AS improved FROM p),
b AS (SELECT *, max(CASE WHEN improved THEN epoch END) OVER (PARTITION BY run_id ORDER BY epoch
                 ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS best_so_far FROM i),
s AS (SELECT run_id, coalesce(min(CASE WHEN epoch - best_so_far >= 15 THEN epoch END), max(epoch)) AS stop_epoch,
             max(epoch) AS last_epoch FROM b GROUP BY run_id)
SELECT s.run_id, CAST(b.best_so_far AS INTEGER) AS best_epoch, h2.val_auc AS best_val_auc,
       CAST(s.stop_epoch AS INTEGER) AS stop_epoch, CAST(s.last_epoch AS INTEGER) AS last_epoch
FROM s JOIN b ON b.run_id = s.run_id AND b.epoch = s.stop_epoch
LEFT JOIN h h2 ON h2.run_id = s.run_id AND h2.epoch = b.best_so_far
"""
