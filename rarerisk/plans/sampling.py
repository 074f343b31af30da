"""Hold-out and validation splits of the labelled records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators import sampling
from rarerisk.schema import SPLIT_SEED, TEST_FRACTION
from rarerisk.session import checkpoint, read_table

VALIDATION_FRACTION = 0.2


def split_patients(df: DataFrame, fraction: float = TEST_FRACTION, seed: int = SPLIT_SEED) -> DataFrame:
    """Collapsed records (all columns, ``copies``) with ``test_copies`` decided by
    the stratified split on stroke, in seeded-hash order of id."""
    return sampling.stratified_split(sampling.collapse_copies(df), "stroke", "id", fraction, seed)


def stratified_split(spark: SparkSession, base: str) -> DataFrame:
    """Each record labelled 'test' or 'train': ceil(20%) test rows with class
    quotas by largest remainder, chosen in a seeded order."""
    df = read_table(spark, base, "patient_records").select("id", "stroke")
    decided = checkpoint(split_patients(df))
    rows = sampling.split_rows(
        decided, {"test": F.col("test_copies"), "train": F.col("copies") - F.col("test_copies")},
        keep=["id", "stroke"])
    return rows.withColumnRenamed("part", "split")


def tail_validation_split(spark: SparkSession, base: str) -> DataFrame:
    """Rows in id order: the first floor(80%) train, the rest validate."""
    collapsed = sampling.collapse_copies(read_table(spark, base, "patient_records").select("id"))
    decided = checkpoint(sampling.tail_split(collapsed, ["id"], VALIDATION_FRACTION))
    return sampling.split_rows(
        decided, {"train": F.col("head_copies"), "validation": F.col("copies") - F.col("head_copies")},
        keep=["id"])


TAIL_VALIDATION_SPLIT_SQL = """
WITH o AS (SELECT id, row_number() OVER (ORDER BY id) AS rn, count(*) OVER () AS n FROM patient_records)
SELECT id, CASE WHEN rn <= floor(0.8e0 * n) THEN 'train' ELSE 'validation' END AS part FROM o
"""
