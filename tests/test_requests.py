"""Request bodies: formats, rejects and per-request preparation."""


from pyspark.sql import functions as F

from rarerisk.schema import RECORD_FIELDS
from rarerisk.sources import payloads
from rarerisk.operators import requests as rq
from rarerisk.sources.payloads import explode_records, parse_body, typed_records, with_records

HEADER = "id,gender,age,hypertension,heart_disease,ever_married,work_type,Residence_type,avg_glucose_level,bmi,smoking_status"
ROW = "7,Male,72,0,0,Yes,Private,Urban,85.5,24.9,never smoked"
OBJ = ('{"id": "7", "gender": "Male", "age": 72, "hypertension": 0, "heart_disease": 0, "ever_married": "Yes", '
       '"work_type": "Private", "Residence_type": "Urban", "avg_glucose_level": 85.5, "bmi": 24.9, '
       '"smoking_status": "never smoked"}')


def statuses(spark, rows):
    df = spark.createDataFrame(rows, "request_id long, content_type string, body string")
    return {r["request_id"]: (r["status"], r["reason"]) for r in rq.with_status(with_records(df)).collect()}


def test_status_rules(spark):
    got = statuses(spark, [
        (1, "application/json", OBJ),
        (2, "Application/JSON; charset=utf-8", f"[{OBJ}, {OBJ}, {OBJ}]"),
        (3, "text/csv", HEADER + "\n"),
        (4, "text/csv", ""),
        (5, "application/json", "{bad"),
        (6, "application/json", "[]"),
        (7, "text/plain", OBJ),
        (8, None, OBJ),
        (9, "text/csv", HEADER + "\n" + ROW.replace(",72,", ",abc,") + "\n"),
        (10, "text/csv", HEADER + "\n" + ROW.replace(",72,", ",,") + "\n"),
        (11, "text/csv", HEADER + "\n" + ROW + ",extra\n"),
    ])
    assert got[1] == (200, None) and got[2] == (200, None)
    assert got[3] == got[4] == got[5] == got[6] == got[11] == (400, "bad body")
    assert got[7] == got[8] == (415, "unsupported type")
    assert got[9] == (400, "bad value")
    assert got[10] == (400, "missing value")


def test_csv_binds_by_name_and_quotes():
    reordered = "bmi,smoking_status,id,gender,age,hypertension,heart_disease,ever_married,work_type,Residence_type,avg_glucose_level"
    body = reordered + '\r\n24.9,never smoked,"a,""b""",Male,72,0,0,Yes,Private,Urban,85.5\r\n'
    rec = parse_body("csv", body)[0]
    assert rec["id"] == 'a,"b"' and rec["bmi"] == "24.9" and rec["n_age"] == 72.0


def test_json_numbers_as_written():
    rec = parse_body("json", '{"age": 1e2, "bmi": " 24 ", "id": null}')[0]
    assert rec["age"] == "1e2" and rec["n_age"] == 100.0 and rec["bmi"] == " 24 " and rec["n_bmi"] == 24.0
    assert rec["id"] is None
    assert parse_body("json", '[{"a": 1}, 3]') == []
    assert parse_body("json", '{"a": 1} trailing') == []


def test_per_request_median_and_sources(spark):
    body = HEADER + "\n" + "\n".join(ROW.replace("24.9", b) for b in ("20", "", "30", "N/A")) + "\n"
    lone = HEADER + "\n" + ROW.replace("24.9", "") + "\n"
    df = spark.createDataFrame([(1, "text/csv", body), (2, "text/csv", lone)], "request_id long, content_type string, body string")
    out = {(r["request_id"], r["row_no"]): (r["bmi"], r["source"])
           for r in rq.impute_bmi_sources(with_records(df), 28.9).collect()}
    assert out[(1, 0)] == (20.0, "value") and out[(1, 1)] == (25.0, "request") and out[(1, 3)] == (25.0, "request")
    assert out[(2, 0)] == (28.9, "scaler")
    assert rq.impute_bmi_sources(with_records(df), None).where("request_id = 2").first()["source"] == "zero"


def test_batch_local_indicators_drop_request_minimum(spark):
    two = HEADER + "\n" + ROW + "\n" + ROW.replace("Male", "Female") + "\n"
    df = spark.createDataFrame([(1, "text/csv", HEADER + "\n" + ROW + "\n"), (2, "text/csv", two)],
                               "request_id long, content_type string, body string")
    vocab = [("gender", "Male"), ("gender", "Other")]
    out = {(r["request_id"], r["row_no"]): r["indicators"]
           for r in rq.batch_local_indicators(with_records(df), vocab).collect()}
    assert out[(1, 0)] == [0.0, 0.0]
    assert out[(2, 0)] == [1.0, 0.0] and out[(2, 1)] == [0.0, 0.0]


def test_exploded_records_keep_order(spark):
    body = HEADER + "\n" + "\n".join(ROW.replace("7,", f"{i},", 1) for i in range(5)) + "\n"
    df = spark.createDataFrame([(1, "text/csv", body)], "request_id long, content_type string, body string")
    recs = explode_records(with_records(df), ["request_id"]).orderBy("row_no").collect()
    assert [r["id"] for r in recs] == [str(i) for i in range(5)]


def test_a_deeply_nested_body_is_a_bad_one(spark):
    got = statuses(spark, [(1, "application/json", "[" * 100_000), (2, "application/json", '{"id": ' * 50_000)])
    assert got[1] == got[2] == (400, "bad body")


def test_unknown_features_are_zero(spark):
    df = spark.createDataFrame([(1, "application/json", OBJ)], "request_id long, content_type string, body string")
    numbered = rq.with_numbers(with_records(df), F.col("records")[0])
    row = numbered.select(rq.feature_array(["age", "height"], F.col("records")[0], F.lit(1.0), None).alias("x")).first()
    assert row.x == [72.0, 0.0]


def test_records_are_built_by_column():
    rows = [["7", "Male", "72", " 1 ", "N/A"] + [None] * 6, ["8"] + [None] * 8 + ["many", None]]
    records = typed_records(rows)
    assert records.field("n_hypertension").to_pylist() == [1.0, None]
    assert records.field("bad").to_pylist() == [False, True]
    assert len(typed_records([])) == 0


def test_csv_layout_is_read_once_for_each_header():
    layouts = {}
    for ends in ("\n", "\r\n"):
        plain = ends.join(["bmi,age,id,age", "24.5,,a,7", "", "30", ""])
        quoted = plain.replace("24.5", '"24.5"')
        assert payloads.parse_csv_records(plain, layouts) == payloads.parse_csv_records(quoted, layouts)
        first, second = payloads.parse_csv_records(plain, layouts)
        assert dict(zip(RECORD_FIELDS, first)) == dict.fromkeys(RECORD_FIELDS) | {"bmi": "24.5", "id": "a"}
        assert dict(zip(RECORD_FIELDS, second)) == dict.fromkeys(RECORD_FIELDS) | {"bmi": "30"}
    assert len(layouts) == 1


def test_a_number_that_comes_many_times_is_read_once(monkeypatch):
    read, original = [], payloads.read_number
    monkeypatch.setattr(payloads, "read_number", lambda text: read.append(text) or original(text))
    rows = [[{"age": "61", "bmi": bmi}.get(f) for f in RECORD_FIELDS] for bmi in ("24", None, "x", "24") * 50]
    records = payloads.typed_records(rows).to_pylist()
    assert sorted(t for t in read if t) == ["24", "61", "x"]
    assert [(r["n_age"], r["n_bmi"], r["bad"]) for r in records[:4]] == [(61.0, 24.0, False), (61.0, None, False), (61.0, None, True), (61.0, 24.0, False)]
