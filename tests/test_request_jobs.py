"""Request-log jobs on the small tables: their stated laws."""

import os

import pytest
from pyspark.sql import functions as F

from rarerisk.operators.decisions import normalize_response
from rarerisk.plans import requests


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_client_shares_sum_to_one(spark, small):
    out = requests.client_request_outcomes(spark, small)
    sums = out.groupBy("client_id").agg(F.sum("share").alias("s")).collect()
    assert all(abs(r["s"] - 1.0) < 1e-9 for r in sums)
    total = out.agg(F.sum("requests")).first()[0]
    distinct = spark.read.parquet(f"{small}/predict_requests.parquet").select("request_id").distinct().count()
    assert total == distinct


def test_bodies_read_back_as_answers(spark, small):
    bodies = requests.request_response_bodies(spark, small)
    back = normalize_response(bodies).select("request_id", F.col("label").alias("l2"),
                                             F.col("probability").alias("p2"))
    answers = requests.score_requests(spark, small)
    joined = answers.join(back, "request_id")
    assert joined.count() == answers.count()
    ok = joined.where("status = 200")
    assert ok.where((F.col("label") != F.col("l2")) | (F.abs(F.col("probability") - F.col("p2")) > 1e-12)).count() == 0
    assert joined.where("status <> 200 AND l2 IS NOT NULL").count() == 0


def test_rejects_are_the_non_200_answers(spark, small):
    rejects = requests.request_rejects(spark, small).select("request_id", "status")
    answers = requests.score_requests(spark, small).where("status <> 200").select("request_id", "status")
    assert rejects.exceptAll(answers).count() == 0 and answers.exceptAll(rejects).count() == 0


def test_replay_bands_logged_responses_as_the_form_does(spark, data_dir):
    from rarerisk.plans import requests, responses

    base = f"{data_dir}/sf0.001"
    replay = requests.replay_logged_responses(spark, base)
    logged = {r["request_id"]: r["logged_band"] for r in replay.collect()}
    bands = {r["request_id"]: r["band"] for r in responses.risk_bands(spark, base).collect()}
    assert bands and {k: v for k, v in logged.items() if v is not None} == bands
