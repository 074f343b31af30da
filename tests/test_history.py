"""Early stopping over logged validation AUC."""

from rarerisk.plans.responses import early_stopping


def summary(spark, runs):
    rows = [(run, e + 1, 0.5, 0.5, None, v) for run, vals in runs.items() for e, v in enumerate(vals)]
    df = spark.createDataFrame(rows, "run_id long, epoch int, loss double, auc double, val_loss double, val_auc double")
    return {r["run_id"]: (r["best_epoch"], r["best_val_auc"], r["stop_epoch"], r["last_epoch"])
            for r in early_stopping(df).collect()}


def test_constant_rising_late_and_missing(spark):
    got = summary(spark, {
        1: [0.5] * 40,
        2: [0.1 * i for i in range(1, 31)],
        3: [0.6] + [0.5] * 14 + [0.7] + [0.4] * 30,
        4: [None] * 30,
    })
    assert got[1] == (1, 0.5, 16, 40)
    assert got[2][0] == 30 and got[2][2] == 30
    assert got[3] == (16, 0.7, 31, 46)
    assert got[4] == (None, None, 30, 30)
