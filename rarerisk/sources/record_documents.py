"""Labelled records out of whole JSON documents, each value read by its JSON type."""

from __future__ import annotations

import json
import math
import re

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_type

from rarerisk.schema import LABELLED_SCHEMA

JSON_NUMBER = re.compile(r"-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?")
WHOLE_RANGE = {T.IntegerType(): 1 << 31, T.LongType(): 1 << 63}


def _constant(name: str) -> None:
    """A bare NaN is a missing value; JSON has no infinities."""
    if name != "NaN":
        raise ValueError(name)


def document_records(body: str | None) -> list[dict] | None:
    """The objects of a document that is one object or a non-empty list of objects, else None."""
    try:
        read = json.loads(body or "", parse_constant=_constant)
    except (ValueError, RecursionError):
        return None
    rows = read if isinstance(read, list) else [read]
    return rows if rows and all(isinstance(r, dict) for r in rows) else None


def typed_value(value: object, kind: T.DataType) -> object:
    """``value`` as a column of type ``kind`` holds it: strings for text, numbers or strings that are one for numbers.

    Anything else is missing, and so is a fraction or an excessive number in a whole-number column.
    """
    if isinstance(kind, T.StringType):
        return value if isinstance(value, str) else None
    if isinstance(value, str):
        text = value.strip()
        value = json.loads(text) if JSON_NUMBER.fullmatch(text) else None
    if not isinstance(value, (int, float)) or isinstance(value, bool):
        return None
    if isinstance(kind, T.DoubleType):
        try:
            return float(value) if math.isfinite(value) else None
        except OverflowError:
            return None
    whole = int(value) if math.isfinite(value) and value == int(value) else None
    return whole if whole is not None and -WHOLE_RANGE[kind] <= whole < WHOLE_RANGE[kind] else None


def records_in(body: Column, schema: T.StructType = LABELLED_SCHEMA) -> Column:
    """Array of the records in a document, in order; null where it holds none. Keys bind by exact name."""
    kind = T.ArrayType(schema)
    arrow = to_arrow_type(kind)

    @F.arrow_udf(kind)
    def records(batch: pa.Array) -> pa.Array:
        found = [document_records(text.as_py()) for text in batch]
        return pa.array([rows if rows is None else [{f.name: typed_value(row.get(f.name), f.dataType) for f in schema.fields}
                                                    for row in rows] for rows in found], arrow)

    return records(body)


def read_documents(documents: DataFrame, schema: T.StructType = LABELLED_SCHEMA) -> DataFrame:
    """(document_id, delivered_at, body, records), ``body`` only where ``records`` is null."""
    held = documents.select("document_id", "delivered_at", "body", records_in(F.col("body"), schema).alias("records"))
    return held.withColumn("body", F.when(F.col("records").isNull(), F.col("body")))
