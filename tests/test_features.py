"""Imputation, encodings and scaling on the worked cases."""

import statistics

import pytest
from pyspark.sql import functions as F

from rarerisk.operators import features as feat
from rarerisk.operators.features import Scaler
from rarerisk.plans.features import prepared_features
from rarerisk.schema import LABELLED_SCHEMA

# The documented example record, plus enough other rows to hold every level.
TEST1 = (1, "Male", 72.0, 0, 0, "Yes", "Private", "Urban", 85.5, 24.9, "never smoked", 0)
OTHERS = [
    (2, "Female", 50.0, 1, 0, "No", "Govt_job", "Rural", 100.0, 30.0, "Unknown", 1),
    (3, "Other", 30.0, 0, 1, "No", "Never_worked", "Rural", 90.0, None, "formerly smoked", 0),
    (4, "Female", 10.0, 0, 0, "No", "children", "Urban", 80.0, 20.0, "smokes", 0),
    (5, "Male", 40.0, 0, 0, "Yes", "Self-employed", "Rural", 70.0, float("nan"), "never smoked", 0),
]


def test_median_imputation_even_count(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (3.0,), (4.0,), (None,), (float("nan"),)], "bmi double")
    assert feat.exact_median(df, "bmi") == 2.5
    filled = feat.fill_missing(df, "bmi", 2.5, flag="imputed").collect()
    assert [r["bmi"] for r in filled] == [1.0, 2.0, 3.0, 4.0, 2.5, 2.5]
    assert [r["imputed"] for r in filled] == [False] * 4 + [True, True]


def test_scaler_population_deviation_and_constant(spark):
    df = spark.createDataFrame([([1.0, 5.0],), ([2.0, 5.0],), ([3.0, 5.0],), ([4.0, 5.0],)], "features array<double>")
    rows = feat.scaler_table(df, ["a", "b"]).orderBy("position").collect()
    assert rows[0]["mean"] == 2.5 and rows[0]["scale"] == pytest.approx(1.118034, abs=1e-6)
    assert rows[1]["scale"] == 1.0
    scaled = df.select(Scaler(("a", "b"), (2.5, 5.0), (rows[0]["scale"], 1.0)).scaled(F.col("features")).alias("s"))
    assert [r["s"][1] for r in scaled.collect()] == [0.0] * 4


def test_scaling_keeps_missing_missing(spark):
    df = spark.createDataFrame([([1.0, None, float("nan")],)], "features array<double>")
    out = df.select(Scaler(("a", "b", "c"), (0.0, 0.0, 0.0), (1.0, 1.0, 1.0)).scaled(F.col("features"))).first()[0]
    assert out == [1.0, None, None]


def test_fitted_vocabulary_encoding_of_example(spark):
    df = spark.createDataFrame([TEST1] + OTHERS, LABELLED_SCHEMA)
    prepared, names = prepared_features(df)
    assert len(names) == 18
    first = prepared.where("id = 1").first()["features"]
    want = [72, 0, 0, 85.5, 24.9, 72 * 24.9, 0, 1, 0, 1, 0, 1, 0, 0, 1, 0, 1, 0]
    assert first == pytest.approx(want)


def test_batch_local_encoding_of_lone_record(spark):
    df = spark.createDataFrame([TEST1], LABELLED_SCHEMA)
    names = prepared_features(spark.createDataFrame([TEST1] + OTHERS, LABELLED_SCHEMA))[1]
    builder = feat.batch_local_indicator(feat.table_minimum_levels(df))
    row = df.select(feat.feature_vector(names[7:], builder)).first()[0]
    assert row == [0.0] * 11


def test_vocabulary_is_code_point_ordered(spark):
    df = spark.createDataFrame([TEST1] + OTHERS, LABELLED_SCHEMA)
    vocab = {(r["column"], r["level"]): r for r in feat.vocabulary_table(df).collect()}
    assert vocab[("work_type", "Govt_job")]["dropped"]
    assert vocab[("work_type", "children")]["slot"] == 13
    assert vocab[("smoking_status", "Unknown")]["dropped"]
    assert vocab[("smoking_status", "smokes")]["slot"] == 17


def test_fixed_vocab_vector_of_example(spark):
    from rarerisk.functions.text import truthy_flag

    df = spark.createDataFrame([TEST1], LABELLED_SCHEMA)
    married = truthy_flag(F.col("ever_married"), ["yes", "y", "true", "1"])
    urban = truthy_flag(F.col("Residence_type"), ["urban"])
    vec = df.select(feat.fixed_vocab_vector(married, urban, F.col("bmi"))).first()[0]
    assert vec == [0, 1, 0, 72, 0, 0, 1, 0, 0, 0, 1, 0, 1, 85.5, 24.9, 0, 1, 0, 0]


@pytest.mark.parametrize("most", [3, 100_000])
def test_median_of_many_distinct_values(spark, monkeypatch, most):
    """Few and many distinct values are searched in different places, with the same result."""
    monkeypatch.setattr(feat, "MEDIAN_VALUES", most)
    for values in ([7.0], [1.0, 2.0] * 3 + [5.5], [0.1 * i * (-1) ** i for i in range(1, 502)], [3.0] * 900 + [float(i) for i in range(100)]):
        df = spark.createDataFrame([(v,) for v in [*values, None, float("nan")]], "bmi double").repartition(5)
        assert feat.exact_median(df) == statistics.median(values)
    assert feat.exact_median(df.where("bmi IS NULL")) is None


def test_sparse_features_equal_dense_ones(spark):
    labelled = spark.createDataFrame([TEST1, *OTHERS], LABELLED_SCHEMA)
    records = feat.add_interactions(feat.fill_missing(labelled, "bmi", 25.0))
    unknown = records.withColumn("work_type", F.when(F.col("id") > 3, "Astronaut").otherwise(F.col("work_type")))
    unknown = unknown.withColumn("gender", F.when(F.col("id") != 2, F.col("gender")))
    vocabulary = feat.fit_vocabulary(labelled)
    names = feat.NUMERIC_FEATURES + [feat.feature_name(c, level) for c, level in vocabulary]
    rows = feat.sparse_features(unknown.withColumn("dense", feat.feature_vector(names)), feat.vocabulary_table(labelled)).collect()
    assert len(rows) == 5
    for r in rows:
        dense = [0.0] * len(names)
        for slot, value in zip(r["slots"], r["values"]):
            dense[slot] = value
        assert dense == r["dense"] and list(r["slots"]) == sorted(r["slots"]) and 0.0 not in r["values"]


def test_very_many_levels(spark):
    """300,000 levels already exceed what one expression per level could plan."""
    df = spark.range(300_000).select("id", F.concat(F.lit("c"), "id").alias("code"), F.lit(2.0).alias("age"))
    rows = feat.sparse_features(df, feat.vocabulary_table(df, ["code"], first_slot=1), ["code"], ["age"])
    assert rows.select(F.explode("slots").alias("s")).agg(F.count_distinct("s"), F.max("s")).first()[:] == (300_000, 299_999)
