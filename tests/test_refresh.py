"""The training table refreshed from JSON documents. All documents here are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.plans.refresh import checked_records, merged_records, refresh_training_records
from rarerisk.schema import LABELLED_SCHEMA
from rarerisk.session import read_table
from rarerisk.sources.record_documents import document_records, read_documents, typed_value

GOOD = {"id": 7, "gender": "Male", "age": 50, "hypertension": 0, "heart_disease": 1, "ever_married": "Yes", "work_type": "Private",
        "Residence_type": "Urban", "avg_glucose_level": 90.5, "bmi": 30.1, "smoking_status": "smokes", "stroke": 0}


@pytest.mark.parametrize("body, count", [
    (json.dumps(GOOD, indent=2), 1), (json.dumps([GOOD, GOOD]), 2), ('{"bmi": NaN}', 1), ("{}", 1), ("[]", None), ("[1]", None),
    (None, None), ("", None), ("id,age", None), ('{"a": 1} {"a": 2}', None), ('{"a": Infinity}', None), ("null", None), ('{"a": ', None),
    ("[" * 100_000, None)])
def test_what_holds_records(body, count):
    rows = document_records(body)
    assert (rows and len(rows)) == count


@pytest.mark.parametrize("value, kind, want", [
    (1.0, T.IntegerType(), 1), (1.5, T.IntegerType(), None), (" 24 ", T.DoubleType(), 24.0), ("72d", T.DoubleType(), None),
    ("Infinity", T.DoubleType(), None), (True, T.IntegerType(), None), ("", T.DoubleType(), None), ("1e2", T.LongType(), 100),
    (1 << 40, T.IntegerType(), None), (10**400, T.DoubleType(), None), ("1e999", T.DoubleType(), None), (5, T.StringType(), None),
    (" Male ", T.StringType(), " Male "), ([1], T.DoubleType(), None), (9007199254740993, T.LongType(), 9007199254740993)])
def test_values_by_json_type(value, kind, want):
    got = typed_value(value, kind)
    assert got == want and type(got) is type(want)


def test_the_latest_accepted_record_wins(spark):
    day = dt.datetime(2025, 1, 1)
    documents = [(1, day, json.dumps([GOOD | {"age": 1}, GOOD | {"age": 2, "bmi": None}])), (2, day, json.dumps(GOOD | {"age": 3, "id": 8})),
                 (3, day, json.dumps(GOOD | {"age": 4, "id": 8})), (3, day, json.dumps(GOOD | {"age": 4, "id": 8})),
                 (4, day + dt.timedelta(1), json.dumps(GOOD | {"age": 999})), (5, day, json.dumps(GOOD | {"id": "x"})), (6, day, "<html>")]
    table = spark.createDataFrame([tuple((GOOD | {"bmi": float("nan"), "id": i, "age": 60.0}).values()) for i in (7, 9, 9)], LABELLED_SCHEMA)
    read = read_documents(spark.createDataFrame(documents, "document_id long, delivered_at timestamp_ntz, body string"))
    records = checked_records(read)
    refused = {(r.document_id, tuple(r.broken)) for r in records.where(F.size("broken") > 0).collect()}
    assert refused == {(4, ("age_range",)), (5, ("id_missing",))}
    merged = merged_records(table, records.where(F.size("broken") == 0)).collect()
    assert sorted((r.id, r.age, r.bmi, r.origin) for r in merged) == [(7, 2.0, None, "document"), (8, 4.0, 30.1, "document"), (9, 60.0, None, "table")]


def test_whole_table_against_a_plain_loop(spark, data_dir):
    """Every document of a small copy with nulls and repeated rows, merged one after another."""
    base = f"{data_dir}/odd"
    rows = {r.id: r.asDict() | {"origin": "table"} for r in read_table(spark, base, "patient_records").collect()}
    for r in rows.values():
        r["bmi"] = None if r["bmi"] != r["bmi"] else r["bmi"]
    documents = sorted(read_table(spark, base, "record_documents").collect(), key=lambda d: (d.delivered_at, d.document_id))
    levels = {"gender": 3, "ever_married": 2, "work_type": 5, "Residence_type": 2, "smoking_status": 4}
    known = {c: {r[c] for r in rows.values()} for c in levels}
    assert {c: len(v) for c, v in known.items()} == levels
    for d in documents:
        for record in document_records(d.body) or []:
            row = {f.name: typed_value(record.get(f.name), f.dataType) for f in LABELLED_SCHEMA}
            flags = all(row[c] in (0, 1) for c in ("hypertension", "heart_disease", "stroke"))
            numbers = row["age"] is not None and 0 <= row["age"] <= 130 and (row["avg_glucose_level"] or -1) >= 0
            if row["id"] is not None and flags and numbers and all(row[c] in v for c, v in known.items()):
                rows[row["id"]] = row | {"origin": "document"}
    got = {r.id: r.asDict() for r in refresh_training_records(spark, base).collect()}
    assert got == rows
