"""Reading numbers and flags out of free text."""

import pytest
from pyspark.sql import functions as F

from rarerisk.functions.text import csv_cell, form_number, parse_bmi_text, request_number, trim_ws, truthy_flag


def one(spark, expr, value):
    return spark.createDataFrame([(value,)], "v string").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,expected", [
    ("24.9", 24.9), ("24.9kg", 24.9), ("  24.9 \t", 24.9), (" 24.9", 24.9), ("24,9", 24.0),
    ("0", 0.0), ("-3", -3.0), (".5", 0.5), ("1e2", 100.0), ("+27", 27.0),
    ("", None), ("N/A", None), ("na", None), ("N/A ", None), ("abc", None), ("Infinity", None),
    ("1e999", None), (None, None),
])
def test_lenient_bmi(spark, text, expected):
    assert one(spark, parse_bmi_text, text) == expected


@pytest.mark.parametrize("text,expected", [("", 0.0), (" 72 ", 72.0), ("72.0", 72.0), ("1e2", 100.0),
                                           ("abc", None), ("24.9kg", None), ("７２", None)])
def test_form_number(spark, text, expected):
    assert one(spark, form_number, text) == expected


@pytest.mark.parametrize("text,value,bad", [
    (" 24 ", 24.0, False), ("N/A", None, False), ("", None, False), (None, None, False),
    ("abc", None, True), ("1e999", None, True), ("NaN", None, False),
])
def test_request_number(spark, text, value, bad):
    row = spark.createDataFrame([(text,)], "v string").select(
        request_number(F.col("v"))[0].alias("x"), request_number(F.col("v"))[1].alias("b")).first()
    assert (row["x"], row["b"]) == (value, bad)


def test_trim_keeps_inner_space(spark):
    assert one(spark, trim_ws, "\t never smoked 　") == "never smoked"


@pytest.mark.parametrize("text,expected", [(" YES ", 1), ("y", 1), ("True", 1), ("1", 1), ("no", 0), (None, 0),
                                           ("yes please", 0)])
def test_married_flag(spark, text, expected):
    assert one(spark, lambda c: truthy_flag(c, ["yes", "y", "true", "1"]), text) == expected


@pytest.mark.parametrize("text,expected", [("a,b", '"a,b"'), ('say "hi"', '"say ""hi"""'), ("x\ny", '"x\ny"'),
                                           (" padded ", " padded "), (None, "")])
def test_csv_cell(spark, text, expected):
    assert one(spark, csv_cell, text) == expected
