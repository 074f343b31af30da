"""Submission files, uneven record sets and layouts with many levels."""

import glob
import os

from pyspark.sql import functions as F

from rarerisk.operators import features as feat
from rarerisk.sources.payloads import parse_csv_records, parse_json_records


def test_any_number_of_levels(spark):
    df = spark.range(1500).select(F.concat(F.lit("level"), "id").alias("gender"), F.lit(20.0).alias("bmi"))
    median, vocab = feat.fit_fill_and_vocabulary(df, "bmi", ["gender"])
    assert median == 20.0 and len(vocab) == 1499


def test_request_bodies_keep_nested_values_and_lone_returns():
    assert parse_json_records('{"id": [1, 2.50, null, {"a": "b"}], "age": 7.0}')[0][:3] == ['[1,2.50,null,{"a":"b"}]', None, "7.0"]
    assert parse_csv_records("id,gender\r\n1,a\rb\r\n2,c\n") == [["1", "a\rb"] + [None] * 9, ["2", "c"] + [None] * 9]
