"""Streaming jobs: restarts lose and repeat nothing; results equal batch."""

import os

import pytest
from pyspark.sql import functions as F
from rarerisk.streaming import jobs


def chunked(spark, src, name, dest, n):
    """Copy table ``name`` into ``dest`` as ``n`` files named for streaming."""
    df = spark.read.parquet(f"{src}/{name}.parquet").withColumn("_chunk", F.monotonically_increasing_id() % n)
    for i in range(n):
        df.where(F.col("_chunk") == i).drop("_chunk").coalesce(1).write.parquet(f"{dest}/part{i}")
    return [f"{dest}/part{i}" for i in range(n)]


def stage(parts, folder, name, upto):
    """Expose the first ``upto`` chunks as ``name.parquet`` files in ``folder``."""
    os.makedirs(folder, exist_ok=True)
    for i, p in enumerate(parts[:upto]):
        f = [x for x in os.listdir(p) if x.endswith(".parquet")][0]
        target = f"{folder}/{i:03d}/{name}.parquet"
        if not os.path.exists(target):
            os.makedirs(os.path.dirname(target), exist_ok=True)
            os.link(f"{p}/{f}", target)


@pytest.fixture
def small(data_dir):
    return os.path.join(data_dir, "sf0.001")


def test_dedupe_survives_restart(spark, small, scratch):
    parts = chunked(spark, small, "form_submissions", f"{scratch}/chunks", 4)
    stream_dir = f"{scratch}/in"
    stage(parts, stream_dir, "form_submissions", 2)
    out = f"{scratch}/out"
    schema = spark.read.parquet(f"{small}/form_submissions.parquet").schema

    def stream():
        return jobs.dedupe_submissions(
            spark.readStream.schema(schema).option("maxFilesPerTrigger", 1)
            .option("pathGlobFilter", "form_submissions.parquet")
            .option("recursiveFileLookup", True).parquet(stream_dir))

    jobs.run_to_end(stream(), jobs.batch_sink(f"{out}/rows"), f"{out}/checkpoint")
    stage(parts, stream_dir, "form_submissions", 4)
    jobs.run_to_end(stream(), jobs.batch_sink(f"{out}/rows"), f"{out}/checkpoint")
    got = jobs.read_appended(spark, f"{out}/rows")
    want = spark.read.parquet(f"{small}/form_submissions.parquet").dropDuplicates(["submission_id"])
    assert got.count() == want.count()
    assert got.exceptAll(want).count() == 0


def test_folder_table_and_broken_attempt(spark, small, scratch):
    """A table of several part files is read whole, and an attempt that broke off is ignored."""
    rows = spark.read.parquet(f"{small}/form_submissions.parquet")
    rows.repartition(5).write.parquet(f"{scratch}/form_submissions.parquet")
    got = jobs.run_dedupe_submissions(spark, scratch, f"{scratch}/out")
    rows.limit(3).write.parquet(f"{scratch}/out/rows/batch_id=0/attempt=0")
    again = jobs.read_appended(spark, f"{scratch}/out/rows")
    want = rows.dropDuplicates(["submission_id"])
    assert got.count() == again.count() == want.count() > 0
    assert want.select("submission_id").subtract(again.select("submission_id")).count() == 0


def test_hourly_counts_never_exceed_batch(spark, small):
    from rarerisk.session import new_work_path

    hourly = jobs.run_hourly_submission_counts(spark, small, new_work_path(spark, "t-hourly"))
    subs = spark.read.parquet(f"{small}/form_submissions.parquet").dropDuplicates(["submission_id"])
    batch = subs.groupBy(F.date_trunc("hour", "submitted_at").alias("hour_start")).agg(F.count("*").alias("n"))
    joined = hourly.join(batch, "hour_start", "left")
    assert joined.where(F.col("n").isNull() | (F.col("submissions") > F.col("n"))).count() == 0
    assert joined.where(F.col("submissions") == F.col("n")).count() >= 0.9 * hourly.count()
