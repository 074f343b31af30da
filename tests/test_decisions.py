"""Labels, risk bands and the form's reading of responses."""

import pytest
from pyspark.sql import functions as F

from rarerisk.operators import decisions


@pytest.mark.parametrize("p,label,band,percent", [
    (0.396, 0, "green", "40%"), (0.4, 0, "orange", "40%"), (0.5, 1, "orange", "50%"),
    (0.599, 1, "orange", "60%"), (0.6, 1, "red", "60%"), (None, 1, "red", "N/A"), (None, 0, "green", "N/A"),
])
def test_bands(spark, p, label, band, percent):
    df = spark.createDataFrame([(p, label)], "probability double, label int")
    r = decisions.risk_bands(df).first()
    assert (r["band"], r["percent"]) == (band, percent)


def test_threshold_is_inclusive_and_guards_nan(spark):
    df = spark.createDataFrame([(0.5,), (0.4999,), (float("nan"),), (None,)], "p double")
    got = [r[0] for r in df.select(decisions.threshold_label(F.col("p"), 0.5)).collect()]
    assert got == [1, 0, None, None]


def test_raising_threshold_never_adds_positives(spark):
    df = spark.createDataFrame([(x / 100,) for x in range(101)], "p double")
    lo = df.select(decisions.threshold_label(F.col("p"), 0.3).alias("a"),
                   decisions.threshold_label(F.col("p"), 0.7).alias("b"))
    assert lo.where("b > a").count() == 0


@pytest.mark.parametrize("status,body,label,prob,expected", [
    (200, '{"label": 0, "probability": 0.2}', 0, 0.2, True),
    (200, '{"prediction": 1, "prob": 0.7}', 1, 0.7, True),
    (200, '{"label": null, "pred": 1}', 1, None, True),
    (200, '{"probability": 0.3}', None, None, False),
    (400, '{"detail": "bad body"}', None, None, False),
])
def test_normalize_response(spark, status, body, label, prob, expected):
    df = spark.createDataFrame([(status, body)], "status int, body string")
    r = decisions.normalize_response(df).first()
    assert (r["label"], r["probability"], r["expected"]) == (label, prob, expected)
