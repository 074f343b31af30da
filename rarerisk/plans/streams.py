"""Streaming jobs run over a table folder until the logs are drained."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rarerisk.sources.bundle import load_bundle
from rarerisk.session import new_work_path, read_table
from rarerisk.streaming import jobs


def dedupe_submissions_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_dedupe_submissions(spark, base, new_work_path(spark, "dedupe-stream"))


def hourly_submission_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_hourly_submission_counts(spark, base, new_work_path(spark, "hourly-stream"))


def daily_band_counts_stream(spark: SparkSession, base: str) -> DataFrame:
    return jobs.run_daily_band_counts(spark, base, new_work_path(spark, "bands-stream"))


def stream_score_submissions(spark: SparkSession, base: str) -> DataFrame:
    bundle = load_bundle(read_table(spark, base, "scaler_stats"), read_table(spark, base, "model_layers"))
    return jobs.run_score_submissions(spark, base, new_work_path(spark, "form-stream"), bundle)


def stream_score_requests(spark: SparkSession, base: str) -> DataFrame:
    bundle = load_bundle(read_table(spark, base, "scaler_stats"), read_table(spark, base, "model_layers"))
    return jobs.run_score_requests(spark, base, new_work_path(spark, "request-stream"), bundle)
