"""Hold-out evaluation of training runs from their logged scores."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rarerisk.operators import metrics as m
from rarerisk.operators.decisions import threshold_label
from rarerisk.session import read_table


def _scores(spark: SparkSession, base: str) -> DataFrame:
    return m.clean_scores(read_table(spark, base, "prediction_log"))


def apply_threshold(spark: SparkSession, base: str, threshold: float = 0.5) -> DataFrame:
    """Hard labels of every logged score at an inclusive threshold."""
    df = read_table(spark, base, "prediction_log")
    return df.select("run_id", "id", "probability", threshold_label(F.col("probability"), threshold).alias("label"))


APPLY_THRESHOLD_SQL = """
SELECT run_id, id, probability,
       CASE WHEN probability IS NULL OR CAST(probability AS VARCHAR) IN ('nan', '-nan') THEN NULL
            WHEN probability >= 0.5e0 THEN 1 ELSE 0 END AS label
FROM prediction_log
"""

# Distinct, numeric scores: the common input of the per-run metrics below.
_CLEAN_SQL = """
s AS (SELECT DISTINCT run_id, id, probability, stroke FROM prediction_log WHERE NOT CAST(probability AS VARCHAR) IN ('nan', '-nan'))
"""


def threshold_sweep(spark: SparkSession, base: str) -> DataFrame:
    return m.threshold_sweep(_scores(spark, base))


_GRID_SQL = """
g AS (SELECT CAST(i AS INTEGER) AS grid_index,
             CASE WHEN i = 80 THEN 0.9e0 ELSE 0.1e0 + i * ((0.9e0 - 0.1e0) / 80) END AS threshold
      FROM range(81) t(i))
"""

THRESHOLD_SWEEP_SQL = f"""
WITH {_CLEAN_SQL}, {_GRID_SQL},
c AS (
  SELECT s.run_id, g.grid_index, g.threshold,
         CAST(count(*) FILTER (WHERE s.stroke = 1 AND s.probability >= g.threshold) AS BIGINT) AS tp,
         CAST(count(*) FILTER (WHERE s.stroke = 0 AND s.probability >= g.threshold) AS BIGINT) AS fp,
         CAST(count(*) FILTER (WHERE s.stroke = 0 AND s.probability < g.threshold) AS BIGINT) AS tn,
         CAST(count(*) FILTER (WHERE s.stroke = 1 AND s.probability < g.threshold) AS BIGINT) AS fn
  FROM s, g GROUP BY 1, 2, 3)
SELECT run_id, grid_index, threshold, tp, fp, tn, fn,
       CASE WHEN tp + fn > 0 AND tn + fp > 0
            THEN (tp * 1.0e0 / (tp + fn) + tn * 1.0e0 / (tn + fp)) / 2 END AS score
FROM c
"""


def best_threshold(spark: SparkSession, base: str) -> DataFrame:
    return m.best_threshold(m.threshold_sweep(_scores(spark, base)))


BEST_THRESHOLD_SQL = f"""
WITH sw AS ({THRESHOLD_SWEEP_SQL}),
k AS (SELECT *, CAST(tp AS HUGEINT) * (tn + fp) + CAST(tn AS HUGEINT) * (tp + fn) AS key FROM sw),
b AS (SELECT run_id, arg_max(grid_index, key * 1000 - grid_index) AS grid_index FROM k WHERE key > 0 GROUP BY run_id)
SELECT r.run_id, b.grid_index, coalesce(k.threshold, 0.5e0) AS threshold, k.score
FROM (SELECT DISTINCT run_id FROM sw) r
LEFT JOIN b ON r.run_id = b.run_id
LEFT JOIN k ON k.run_id = b.run_id AND k.grid_index = b.grid_index
"""


def confusion_matrix(spark: SparkSession, base: str) -> DataFrame:
    return m.confusion_at(_scores(spark, base), 0.5)


CONFUSION_MATRIX_SQL = f"""
WITH {_CLEAN_SQL}
SELECT run_id,
       count(*) FILTER (WHERE stroke = 0 AND probability < 0.5e0) AS tn,
       count(*) FILTER (WHERE stroke = 0 AND probability >= 0.5e0) AS fp,
       count(*) FILTER (WHERE stroke = 1 AND probability < 0.5e0) AS fn,
       count(*) FILTER (WHERE stroke = 1 AND probability >= 0.5e0) AS tp
FROM s GROUP BY run_id
"""


def classification_report(spark: SparkSession, base: str) -> DataFrame:
    return m.classification_report(m.confusion_at(_scores(spark, base), 0.5))


CLASSIFICATION_REPORT_SQL = f"""
WITH cm AS ({CONFUSION_MATRIX_SQL}),
r AS (
  SELECT run_id, tn, fp, fn, tp, tn + fp + fn + tp AS n,
         CASE WHEN tp + fp > 0 THEN tp * 1.0e0 / (tp + fp) ELSE 0 END AS p1,
         CASE WHEN tp + fn > 0 THEN tp * 1.0e0 / (tp + fn) ELSE 0 END AS r1,
         CASE WHEN tn + fn > 0 THEN tn * 1.0e0 / (tn + fn) ELSE 0 END AS p0,
         CASE WHEN tn + fp > 0 THEN tn * 1.0e0 / (tn + fp) ELSE 0 END AS r0
  FROM cm),
f AS (
  SELECT *, CASE WHEN p1 + r1 > 0 THEN 2 * p1 * r1 / (p1 + r1) ELSE 0 END AS f1_1,
            CASE WHEN p0 + r0 > 0 THEN 2 * p0 * r0 / (p0 + r0) ELSE 0 END AS f1_0
  FROM r)
SELECT run_id, '0' AS row, p0 AS precision, r0 AS recall, f1_0 AS f1, tn + fp AS support FROM f
UNION ALL SELECT run_id, '1', p1, r1, f1_1, tp + fn FROM f
UNION ALL SELECT run_id, 'accuracy', NULL, NULL, CASE WHEN n > 0 THEN (tp + tn) * 1.0e0 / n ELSE 0 END, n FROM f
UNION ALL SELECT run_id, 'macro avg', (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, n FROM f
UNION ALL SELECT run_id, 'weighted avg',
       CASE WHEN n > 0 THEN (p0 * (tn + fp) + p1 * (tp + fn)) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (r0 * (tn + fp) + r1 * (tp + fn)) / n ELSE 0 END,
       CASE WHEN n > 0 THEN (f1_0 * (tn + fp) + f1_1 * (tp + fn)) / n ELSE 0 END, n FROM f
"""


def roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return m.roc_auc(_scores(spark, base))


_SCORE_COUNTS_SQL = """
d AS (SELECT run_id, probability, count(*) FILTER (WHERE stroke = 1) AS pos,
             count(*) FILTER (WHERE stroke = 0) AS neg FROM s GROUP BY 1, 2),
c AS (SELECT *, coalesce(sum(neg) OVER (PARTITION BY run_id ORDER BY probability
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS nb,
                coalesce(sum(pos) OVER (PARTITION BY run_id ORDER BY probability
                  ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS pb
      FROM d)
"""

ROC_AUC_SQL = f"""
WITH {_CLEAN_SQL}, {_SCORE_COUNTS_SQL}
SELECT run_id, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0
            THEN sum(pos * (nb + neg / 2.0e0)) / (sum(pos) * 1.0e0 * sum(neg)) END AS roc_auc
FROM c GROUP BY run_id
"""


def average_precision(spark: SparkSession, base: str) -> DataFrame:
    return m.average_precision(_scores(spark, base))


AVERAGE_PRECISION_SQL = f"""
WITH {_CLEAN_SQL}, {_SCORE_COUNTS_SQL},
t AS (SELECT run_id, sum(pos) AS P, sum(neg) AS N FROM d GROUP BY run_id)
SELECT c.run_id,
       CASE WHEN max(t.P) > 0 THEN sum(c.pos * 1.0e0 / t.P * ((t.P - c.pb) * 1.0e0 / ((t.P - c.pb) + (t.N - c.nb)))) END
         AS average_precision
FROM c JOIN t ON c.run_id = t.run_id GROUP BY c.run_id
"""


def binned_auc(spark: SparkSession, base: str) -> DataFrame:
    return m.binned_auc(_scores(spark, base))


BINNED_AUC_SQL = f"""
WITH {_CLEAN_SQL},
g AS (SELECT i, CASE WHEN i = 0 THEN -1e-7 WHEN i = 199 THEN 1.0e0 + 1e-7 ELSE i / 199.0e0 END AS t
      FROM range(200) r(i)),
tot AS (SELECT run_id, count(*) FILTER (WHERE stroke = 1) AS P, count(*) FILTER (WHERE stroke = 0) AS N
        FROM s GROUP BY run_id),
c AS (
  SELECT s.run_id, g.i,
         count(*) FILTER (WHERE s.stroke = 1 AND s.probability > g.t) AS tp,
         count(*) FILTER (WHERE s.stroke = 0 AND s.probability > g.t) AS fp
  FROM s, g GROUP BY 1, 2),
r AS (
  SELECT c.run_id, c.i,
         CASE WHEN tot.P > 0 THEN c.tp * 1.0e0 / tot.P ELSE 0 END AS tpr,
         CASE WHEN tot.N > 0 THEN c.fp * 1.0e0 / tot.N ELSE 0 END AS fpr
  FROM c JOIN tot ON c.run_id = tot.run_id),
p AS (
  SELECT run_id, i, tpr, fpr,
         lead(tpr) OVER (PARTITION BY run_id ORDER BY i) AS tpr2,
         lead(fpr) OVER (PARTITION BY run_id ORDER BY i) AS fpr2
  FROM r)
SELECT run_id, sum((fpr - fpr2) * (tpr + tpr2) / 2) AS binned_auc FROM p WHERE i < 199 GROUP BY run_id
"""


def log_loss(spark: SparkSession, base: str) -> DataFrame:
    return m.log_loss(_scores(spark, base))


LOG_LOSS_SQL = f"""
WITH {_CLEAN_SQL},
q AS (SELECT run_id, stroke, least(greatest(probability, 1e-7), 1 - 1e-7) AS p FROM s)
SELECT run_id, count(*) AS rows, avg(CASE WHEN stroke = 1 THEN -ln(p) ELSE -ln(1 - p) END) AS log_loss
FROM q GROUP BY run_id
"""


def approx_roc_auc(spark: SparkSession, base: str) -> DataFrame:
    return m.approx_roc_auc(_scores(spark, base))


def _tuned(scores: DataFrame) -> tuple[DataFrame, DataFrame]:
    sweep = m.threshold_sweep(scores)
    best = m.best_threshold(sweep)
    return m.tuned_confusion(sweep, best, m.confusion_at(scores, 0.5)), sweep


def tuned_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    tuned, _ = _tuned(_scores(spark, base))
    return m.tuned_holdout_report(tuned)


TUNED_HOLDOUT_REPORT_SQL = f"""
WITH {_CLEAN_SQL}, bt AS ({BEST_THRESHOLD_SQL}),
c AS (
  SELECT bt.run_id, bt.threshold,
         count(*) FILTER (WHERE s.stroke = 0 AND s.probability < bt.threshold) AS tn,
         count(*) FILTER (WHERE s.stroke = 0 AND s.probability >= bt.threshold) AS fp,
         count(*) FILTER (WHERE s.stroke = 1 AND s.probability < bt.threshold) AS fn,
         count(*) FILTER (WHERE s.stroke = 1 AND s.probability >= bt.threshold) AS tp
  FROM bt JOIN s ON s.run_id = bt.run_id GROUP BY 1, 2),
pr AS (
  SELECT *, CASE WHEN tp + fp > 0 THEN tp * 1.0e0 / (tp + fp) ELSE 0 END AS precision,
            CASE WHEN tp + fn > 0 THEN tp * 1.0e0 / (tp + fn) ELSE 0 END AS recall
  FROM c)
SELECT run_id, threshold, tn, fp, fn, tp, precision, recall,
       CASE WHEN precision + recall > 0 THEN 2 * precision * recall / (precision + recall) ELSE 0 END AS f1
FROM pr
"""


def run_evaluation_report(spark: SparkSession, base: str) -> DataFrame:
    """All runs side by side: size, ranking quality, calibration, tuned threshold."""
    scores, unknown = m.counts_by_score(read_table(spark, base, "prediction_log"))
    ordered = m.score_counts(scores)
    tuned, _ = _tuned(scores)
    report = (
        m.roc_auc(ordered).join(m.average_precision(ordered), "run_id", "full")
        .join(m.log_loss(scores), "run_id", "full")
        .join(tuned, "run_id", "full")
        .join(unknown, "run_id", "full")
    )
    rank = F.row_number().over(Window.orderBy(F.desc_nulls_last("roc_auc"), F.asc("run_id")))
    return report.select(
        "run_id",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("rows"),
        F.coalesce(F.col("nan_rows"), F.lit(0)).cast("bigint").alias("nan_rows"),
        F.coalesce(F.col("positives"), F.lit(0)).cast("bigint").alias("positives"),
        "roc_auc", "average_precision", "log_loss", "threshold", "score",
        F.try_divide(F.col("tp").cast("double"), F.col("positives")).alias("recall_at_threshold"),
        rank.cast("int").alias("rank"),
    )


RUN_EVALUATION_REPORT_SQL = f"""
WITH auc AS ({ROC_AUC_SQL}), ap AS ({AVERAGE_PRECISION_SQL}), ll AS ({LOG_LOSS_SQL}),
bt AS ({BEST_THRESHOLD_SQL}), tuned AS ({TUNED_HOLDOUT_REPORT_SQL}),
n AS (SELECT run_id, count(DISTINCT id) FILTER (WHERE CAST(probability AS VARCHAR) IN ('nan', '-nan')) AS nan_rows
      FROM prediction_log GROUP BY run_id)
SELECT n.run_id, coalesce(ll.rows, 0) AS rows, n.nan_rows, coalesce(auc.positives, 0) AS positives, auc.roc_auc,
       ap.average_precision, ll.log_loss, bt.threshold, bt.score,
       CASE WHEN auc.positives > 0 THEN tuned.tp * 1.0e0 / auc.positives END AS recall_at_threshold,
       CAST(row_number() OVER (ORDER BY auc.roc_auc DESC NULLS LAST, n.run_id) AS INTEGER) AS rank
FROM n LEFT JOIN auc USING (run_id) LEFT JOIN ap USING (run_id) LEFT JOIN ll USING (run_id)
LEFT JOIN bt USING (run_id) LEFT JOIN tuned USING (run_id)
"""

GROUPS = ("gender", "hypertension", "heart_disease", "ever_married", "work_type", "Residence_type", "smoking_status")


def group_holdout_report(spark: SparkSession, base: str) -> DataFrame:
    """For which groups of patients each run misses strokes or raises false alarms at its tuned threshold."""
    scores = _scores(spark, base)
    tuned = m.best_threshold(m.threshold_sweep(scores)).select("run_id", "threshold")
    decade = (F.floor(F.col("age") / 10) * 10).cast("string")
    levels = F.array(*[F.struct(F.lit(name).alias("attribute"), level.alias("level"))
                       for name, level in [*((c, F.col(c).cast("string")) for c in GROUPS), ("age_decade", decade)]])
    people = read_table(spark, base, "patient_records").select("id", levels.alias("groups")).dropDuplicates(["id"])
    unknown = F.array(*[F.struct(F.lit(c).alias("attribute"), F.lit(None).cast("string").alias("level"))
                        for c in (*GROUPS, "age_decade")])
    judged = scores.join(tuned, "run_id").join(people, "id", "left").select(
        "run_id", (F.col("stroke") == 1).alias("positive"), (F.col("probability") >= F.col("threshold")).alias("flagged"),
        F.inline(F.coalesce("groups", unknown)))
    counts = judged.groupBy("run_id", "attribute", F.coalesce("level", F.lit("(none)")).alias("level")).agg(
        F.count("*").alias("rows"), F.count_if("positive").alias("positives"),
        F.count_if(F.col("positive") & ~F.col("flagged")).alias("missed"),
        F.count_if(~F.col("positive") & F.col("flagged")).alias("false_alarms"))
    positives, negatives = F.col("positives"), F.col("rows") - F.col("positives")
    return counts.select(
        "*", F.when(positives > 0, (positives - F.col("missed")) / positives).otherwise(0.0).alias("recall"),
        F.when(negatives > 0, F.col("false_alarms") / negatives).otherwise(0.0).alias("false_alarm_rate"))


GROUP_HOLDOUT_REPORT_SQL = f"""
WITH {_CLEAN_SQL}, tuned AS ({BEST_THRESHOLD_SQL}),
p AS (SELECT DISTINCT ON (id) * FROM patient_records),
j AS (SELECT s.run_id, s.stroke, s.probability >= t.threshold AS flagged, p.*
      EXCLUDE (id, stroke) FROM s JOIN tuned t ON s.run_id = t.run_id LEFT JOIN p ON s.id = p.id),
g AS ({" UNION ALL ".join(
    f"SELECT run_id, stroke, flagged, '{name}' AS attribute, coalesce(CAST({level} AS VARCHAR), '(none)') AS level FROM j"
    for name, level in [*((c, c) for c in GROUPS), ("age_decade", "CAST(10 * floor(age / 10) AS BIGINT)")])}),
c AS (SELECT run_id, attribute, level, count(*) AS rows, count(*) FILTER (WHERE stroke = 1) AS positives,
             count(*) FILTER (WHERE stroke = 1 AND NOT flagged) AS missed,
             count(*) FILTER (WHERE stroke = 0 AND flagged) AS false_alarms
      FROM g GROUP BY ALL)
SELECT *, CASE WHEN positives > 0 THEN (positives - missed) / positives ELSE 0 END AS recall,
       CASE WHEN rows > positives THEN false_alarms / (rows - positives) ELSE 0 END AS false_alarm_rate
FROM c
"""
