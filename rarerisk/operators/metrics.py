"""Evaluation of scored hold-out rows, per run.

Every metric starts with one partially aggregated pass that reduces the rows to
counts per (run, score cell) or per (run, distinct score). Curves and sweeps are
then built from those counts: per-run arrays bounded by the grid size, or
bucketed running totals when the number of distinct scores is unbounded. No
step puts a whole run in one task, however skewed the run sizes are.

Where several metrics are wanted, ``score_counts`` can be stored and handed to
each of them in place of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rarerisk.operators.ranking import quantile_buckets, running_totals
from rarerisk.schema import DEFAULT_THRESHOLD
from rarerisk.session import checkpoint

# The training workflow's threshold grid, 81 points from 0.1 to 0.9 as NumPy's linspace
# builds it: lo + i * ((hi - lo) / (n - 1)), with the last point exactly hi.
SWEEP_LO, SWEEP_HI, SWEEP_N = 0.1, 0.9, 81
SWEEP_GRID = [SWEEP_LO + i * ((SWEEP_HI - SWEEP_LO) / (SWEEP_N - 1)) for i in range(SWEEP_N - 1)] + [SWEEP_HI]

# The trainer's AUC metric: 200 thresholds, i / 199 inside, the ends widened by 1e-7.
BINNED_N = 200
BINNED_EPS = 1e-7
BINNED_GRID = [-BINNED_EPS] + [i / (BINNED_N - 1) for i in range(1, BINNED_N - 1)] + [1.0 + BINNED_EPS]

# Probabilities are clipped to [eps, 1 - eps] before the log loss.
LOSS_EPS = 1e-7

# Ranges of equally many scores in the approximate ROC-AUC; its error is below one range's share.
APPROX_RANGES = 256

RUN = "run_id"


def _array_lit(values: list[float]) -> Column:
    return F.array(*[F.lit(float(v)) for v in values])


def clean_scores(df: DataFrame) -> DataFrame:
    """Rows with a numeric probability, repeated (run_id, id) rows once."""
    p = F.col("probability")
    return df.where(p.isNotNull() & ~F.isnan(p)).dropDuplicates([RUN, "id"])


def counts_by_score(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Positives and negatives per run and distinct clean score, and ``nan_rows`` per run, from one pass over the rows."""
    p = F.col("probability")
    rows = df.select(RUN, "id", "stroke", F.when(~F.isnan(p), p).alias("probability"), (p.isNull() | F.isnan(p)).alias("unknown"))
    pos, neg = _classes(rows)
    counts = checkpoint(rows.dropDuplicates([RUN, "id", "unknown"]).groupBy(RUN, "probability").agg(
        F.sum(pos).alias("pos"), F.sum(neg).alias("neg"), F.count(F.lit(1)).alias("nan_rows")))
    return counts.where(p.isNotNull()).drop("nan_rows"), counts.where(p.isNull()).select(RUN, "nan_rows")


def _classes(scores: DataFrame) -> tuple[Column, Column]:
    """Positives and negatives that each row of ``scores`` stands for."""
    if "pos" in scores.columns:
        return F.col("pos"), F.col("neg")
    return tuple(F.when(F.col("stroke") == label, 1).otherwise(0) for label in (1, 0))


def _cell_counts(scores: DataFrame, cell: Column) -> DataFrame:
    """Per run: array of (cell, pos, neg) counts and the class totals P and N."""
    pos, neg = _classes(scores)
    per_cell = scores.groupBy(RUN, cell.alias("cell")).agg(F.sum(pos).alias("pos"), F.sum(neg).alias("neg"))
    return per_cell.groupBy(RUN).agg(
        F.collect_list(F.struct("cell", "pos", "neg")).alias("cells"),
        F.sum("pos").alias("P"), F.sum("neg").alias("N"))


def _count_above(cells: Column, i: Column, field: str) -> Column:
    """Sum of ``field`` over cells with index greater than ``i``."""
    return F.aggregate(F.filter(cells, lambda x: x["cell"] > i), F.lit(0).cast("bigint"),
                       lambda acc, x: acc + x[field])


def threshold_sweep(scores: DataFrame) -> DataFrame:
    """Counts and balanced accuracy at each of the 81 grid thresholds, per run.

    A row is predicted 1 when probability >= threshold. Its cell is the number of
    grid points at or below its probability, so at grid index i the predicted
    positives are the cells above i.
    """
    grid = _array_lit(SWEEP_GRID)
    cell = F.size(F.filter(grid, lambda t: t <= F.col("probability")))
    per_run = _cell_counts(scores, cell)
    idx = F.sequence(F.lit(0), F.lit(SWEEP_N - 1))
    rows = F.transform(idx, lambda i: F.struct(
        i.alias("grid_index"), F.element_at(grid, i + 1).alias("threshold"),
        _count_above(F.col("cells"), i, "pos").alias("tp"),
        _count_above(F.col("cells"), i, "neg").alias("fp")))
    out = per_run.select(RUN, "P", "N", F.inline(rows))
    P, N = F.col("P"), F.col("N")
    score = F.when((P > 0) & (N > 0),
                   (F.col("tp") / P + (N - F.col("fp")) / N) / 2)
    return out.select(
        RUN, F.col("grid_index").cast("int").alias("grid_index"), "threshold",
        "tp", "fp", (N - F.col("fp")).alias("tn"), (P - F.col("tp")).alias("fn"),
        score.alias("score"))


def best_threshold(sweep: DataFrame) -> DataFrame:
    """Per run, the grid point with the highest balanced accuracy.

    Walking upward, a point replaces the best only if tp*N + tn*P is strictly
    greater (exact integer arithmetic), starting from 0 at threshold 0.5, so ties
    keep the lowest threshold and a run with no positive score keeps 0.5.
    """
    P = F.col("tp") + F.col("fn")
    N = F.col("tn") + F.col("fp")
    key = (F.col("tp").cast("decimal(38,0)") * N.cast("decimal(38,0)")
           + F.col("tn").cast("decimal(38,0)") * P.cast("decimal(38,0)"))
    ranked = sweep.withColumn("_key", key)
    best = ranked.where(F.col("_key") > 0).groupBy(RUN).agg(
        F.max_by(F.struct("grid_index", "threshold", "score"),
                 F.struct(F.col("_key"), -F.col("grid_index"))).alias("b"))
    runs = sweep.select(RUN).distinct()
    return runs.join(best, RUN, "left").select(
        RUN, F.col("b.grid_index").alias("grid_index"),
        F.coalesce(F.col("b.threshold"), F.lit(DEFAULT_THRESHOLD)).alias("threshold"),
        F.col("b.score").alias("score"))


def confusion_at(scores: DataFrame, threshold: Column | float = DEFAULT_THRESHOLD) -> DataFrame:
    """tn, fp, fn, tp per run with predicted 1 when probability >= threshold."""
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    pred = F.col("probability") >= t
    pos, neg = _classes(scores)
    return scores.groupBy(RUN).agg(*[F.sum(F.when(side, n).otherwise(0)).alias(name) for name, side, n in (
        ("tn", ~pred, neg), ("fp", pred, neg), ("fn", ~pred, pos), ("tp", pred, pos))])


def _div0(a: Column, b: Column) -> Column:
    """a / b as a double, 0 when b is 0."""
    return F.coalesce(F.try_divide(a.cast("double"), b.cast("double")), F.lit(0.0))


def _f1(p: Column, r: Column) -> Column:
    return _div0(2 * p * r, p + r)


def classification_report(confusion: DataFrame) -> DataFrame:
    """Precision, recall, F1 and support per class, accuracy, macro and weighted
    averages; any division by zero gives 0."""
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    all_rows = tn + fp + fn + tp
    p1, r1 = _div0(tp, tp + fp), _div0(tp, tp + fn)
    p0, r0 = _div0(tn, tn + fn), _div0(tn, tn + fp)
    f1_1, f1_0 = _f1(p1, r1), _f1(p0, r0)
    s1, s0 = tp + fn, tn + fp

    def row(name, precision, recall, f1, support):
        return F.struct(F.lit(name).alias("row"), precision.alias("precision"), recall.alias("recall"),
                        f1.alias("f1"), support.cast("bigint").alias("support"))

    null = F.lit(None).cast("double")
    rows = F.array(
        row("0", p0, r0, f1_0, s0),
        row("1", p1, r1, f1_1, s1),
        row("accuracy", null, null, _div0(tp + tn, all_rows), all_rows),
        row("macro avg", (p0 + p1) / 2, (r0 + r1) / 2, (f1_0 + f1_1) / 2, all_rows),
        row("weighted avg", _div0(p0 * s0 + p1 * s1, all_rows), _div0(r0 * s0 + r1 * s1, all_rows),
            _div0(f1_0 * s0 + f1_1 * s1, all_rows), all_rows),
    )
    return confusion.select(RUN, F.inline(rows))


def score_counts(scores: DataFrame) -> DataFrame:
    """Per run and distinct probability: positives and negatives, plus the counts
    of each class at strictly lower probabilities."""
    if "pos_before" in scores.columns:
        return scores
    pos, neg = _classes(scores)
    distinct = scores.groupBy(RUN, "probability").agg(F.sum(pos).alias("pos"), F.sum(neg).alias("neg"))
    return running_totals(distinct, [RUN], ["probability"], ["pos", "neg"])


def roc_auc(scores: DataFrame) -> DataFrame:
    """Exact ROC-AUC: share of (positive, negative) pairs ranked correctly, ties
    counting one half; null when a class is absent."""
    c = score_counts(scores)
    agg = c.groupBy(RUN).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"))
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(RUN, "positives", "negatives",
                      F.when((P > 0) & (N > 0), F.col("_num") / (P.cast("double") * N)).alias("roc_auc"))


def average_precision(scores: DataFrame) -> DataFrame:
    """Step-wise area under the precision-recall curve over distinct scores,
    highest first; null without positives."""
    c = score_counts(scores)
    totals = c.groupBy(RUN).agg(F.sum("pos").alias("P"), F.sum("neg").alias("N"))
    j = c.join(totals, RUN)
    tp = F.col("P") - F.col("pos_before")
    fp = F.col("N") - F.col("neg_before")
    term = F.col("pos") / F.col("P") * (tp / (tp + fp))
    return j.groupBy(RUN).agg(
        F.when(F.first("P") > 0, F.sum(F.when(F.col("pos") > 0, term).otherwise(0.0)))
        .alias("average_precision"))


def binned_auc(scores: DataFrame) -> DataFrame:
    """The trainer's AUC: trapezoids over 200 fixed thresholds with p > t."""
    grid = _array_lit(BINNED_GRID)
    cell = F.size(F.filter(grid, lambda t: t < F.col("probability")))
    per_run = _cell_counts(scores, cell)
    P, N = F.col("P"), F.col("N")
    idx = F.sequence(F.lit(0), F.lit(BINNED_N - 1))
    tpr = F.transform(idx, lambda j: F.coalesce(F.try_divide(
        _count_above(F.col("cells"), j, "pos").cast("double"), P.cast("double")), F.lit(0.0)))
    fpr = F.transform(idx, lambda j: F.coalesce(F.try_divide(
        _count_above(F.col("cells"), j, "neg").cast("double"), N.cast("double")), F.lit(0.0)))
    curves = per_run.select(RUN, tpr.alias("tpr"), fpr.alias("fpr"))
    area = F.aggregate(
        F.sequence(F.lit(1), F.lit(BINNED_N - 1)), F.lit(0.0),
        lambda acc, i: acc + (F.element_at("fpr", i) - F.element_at("fpr", i + 1))
        * (F.element_at("tpr", i) + F.element_at("tpr", i + 1)) / 2)
    return curves.select(RUN, area.alias("binned_auc"))


def log_loss(scores: DataFrame) -> DataFrame:
    """Mean binary cross-entropy with probabilities clipped to [1e-7, 1 - 1e-7]."""
    p = F.least(F.greatest(F.col("probability"), F.lit(LOSS_EPS)), F.lit(1.0 - LOSS_EPS))
    pos, neg = _classes(scores)
    rows = F.sum(pos + neg)
    return scores.groupBy(RUN).agg(rows.alias("rows"), F.try_divide(F.sum(-pos * F.ln(p) - neg * F.ln(1.0 - p)), rows).alias("log_loss"))


def approx_roc_auc(scores: DataFrame, ranges: int = APPROX_RANGES) -> DataFrame:
    """ROC-AUC from counts in ``ranges`` ranges of equally many scores per run,
    wherever the scores lie; pairs inside one range count one half. The counts
    are at most ``ranges`` rows per run, so the per-run window is bounded."""
    from pyspark.sql import Window

    y = F.col("stroke")
    hist = quantile_buckets(scores, [RUN], "probability", ranges).groupBy(RUN, F.col("_bucket").alias("cell")).agg(
        F.count_if(y == 1).alias("pos"), F.count_if(y == 0).alias("neg"))
    w = Window.partitionBy(RUN).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    with_below = hist.withColumn("neg_before", F.coalesce(F.sum("neg").over(w), F.lit(0)))
    agg = with_below.groupBy(RUN).agg(
        F.sum("pos").alias("positives"), F.sum("neg").alias("negatives"),
        F.sum(F.col("pos") * (F.col("neg_before") + F.col("neg") / 2.0)).alias("_num"))
    P, N = F.col("positives"), F.col("negatives")
    return agg.select(RUN, "positives", "negatives",
                      F.when((P > 0) & (N > 0), F.col("_num") / (P.cast("double") * N)).alias("roc_auc_estimate"))


def tuned_confusion(sweep: DataFrame, best: DataFrame, at_default: DataFrame) -> DataFrame:
    """Confusion counts at each run's tuned threshold: the sweep row of its grid
    point, or the default-threshold counts when no grid point was chosen."""
    s = sweep.select(RUN, "grid_index", "tn", "fp", "fn", "tp")
    d = at_default.select(RUN, *[F.col(c).alias(f"d_{c}") for c in ("tn", "fp", "fn", "tp")])
    j = best.join(s, [RUN, "grid_index"], "left").join(d, RUN, "left")
    return j.select(RUN, "threshold", "grid_index", "score", *[
        F.coalesce(F.col(c), F.col(f"d_{c}"), F.lit(0)).cast("bigint").alias(c) for c in ("tn", "fp", "fn", "tp")])


def tuned_holdout_report(tuned: DataFrame) -> DataFrame:
    tn, fp, fn, tp = (F.col(c) for c in ("tn", "fp", "fn", "tp"))
    p, r = _div0(tp, tp + fp), _div0(tp, tp + fn)
    return tuned.select(RUN, "threshold", "tn", "fp", "fn", "tp",
                        p.alias("precision"), r.alias("recall"), _f1(p, r).alias("f1"))
