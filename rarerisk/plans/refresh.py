"""Bringing the labelled training table up to date with delivered records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rarerisk.operators.profiling import broken_training_rules
from rarerisk.session import new_work_path, read_table, spread
from rarerisk.sources.record_documents import read_documents


def checked_records(read: DataFrame) -> DataFrame:
    """Each delivered record with its place and ``broken``, the rules that it breaks; none if it is accepted."""
    rows = read.select("document_id", "delivered_at", F.posexplode("records").alias("position", "record"))
    checked = broken_training_rules(rows.select("document_id", "delivered_at", "position", "record.*"))
    return checked.withColumn("broken", F.when(F.col("id").isNull(), F.array_append("broken", "id_missing")).otherwise(F.col("broken")))


def merged_records(table: DataFrame, accepted: DataFrame) -> DataFrame:
    """One row per id with ``origin``: its accepted record delivered last, else the table's row.

    A later document, and in one document a later record, wins among records delivered at the same time. Both sides go
    through one aggregation, so repeated rows shrink before the shuffle.
    """
    columns = [c for c in table.columns if c != "id"]
    bmi = F.when(~F.isnan("bmi"), F.col("bmi"))
    none = F.lit(None)
    ages = accepted.schema
    kept = table.withColumn("bmi", bmi).select(
        "id", F.struct(*columns, F.lit("table").alias("origin")).alias("row"),
        F.struct(F.lit(0).alias("source"), none.cast(ages["delivered_at"].dataType).alias("delivered_at"),
                 none.cast(ages["document_id"].dataType).alias("document_id"), none.cast("int").alias("position")).alias("age"))
    newer = accepted.select("id", F.struct(*columns, F.lit("document").alias("origin")).alias("row"),
                            F.struct(F.lit(1).alias("source"), "delivered_at", "document_id", "position").alias("age"))
    return kept.unionByName(newer).groupBy("id").agg(F.max_by("row", "age").alias("row")).select("id", "row.*")


def refresh_training_records(spark: SparkSession, base: str) -> DataFrame:
    """patient_records with the records of record_documents merged in; stored, along with what was set aside.

    ``documents-without-records`` holds the bodies that are no records, ``refused-records`` the records without an
    id or outside the record domains, with the rules they break. Each is stored once, however often it was delivered.
    """
    out = new_work_path(spark, "refreshed-training")
    # Stored once: four results are read from it, and reading JSON costs more than all of them.
    read_documents(spread(read_table(spark, base, "record_documents"))).write.parquet(f"{out}/documents")
    read = spark.read.parquet(f"{out}/documents")
    (read.where(F.col("records").isNull()).select("document_id", "delivered_at", "body").distinct()
     .write.parquet(f"{out}/documents-without-records"))
    records = checked_records(read)
    records.where(F.size("broken") > 0).distinct().write.parquet(f"{out}/refused-records")
    table = read_table(spark, base, "patient_records")
    merged_records(table, records.where(F.size("broken") == 0)).write.parquet(f"{out}/patient_records.parquet")
    return read_table(spark, out, "patient_records")
