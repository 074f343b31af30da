"""Scoring-request bodies to record rows.

A request carries its own format (content type) and, for CSV, its own header, so
Spark's file readers cannot bind it. Each body is parsed by a small helper run
in Arrow batches (vectorised UDF); the records stay attached to their request
row as an array, which keeps per-request statistics local to that row.
"""

from __future__ import annotations

import csv
import io
import json
import math
import re
import sys
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.functions.text import SIGNED_NUMBER
from rarerisk.schema import MISSING_TOKENS, NUMERIC_FIELDS, RECORD_FIELDS

JSON_TYPES = ("application/json",)
CSV_TYPES = ("text/csv", "multipart/form-data", "application/octet-stream")

# Each parsed record: the eleven fields as text, each numeric field read as a
# number (n_<field>, null when missing or unreadable) and whether any numeric
# field held text that is neither missing nor a finite decimal number.
RECORD_STRUCT = T.StructType(
    [T.StructField(f, T.StringType()) for f in RECORD_FIELDS]
    + [T.StructField(f"n_{f}", T.DoubleType()) for f in NUMERIC_FIELDS]
    + [T.StructField("bad", T.BooleanType())])

# The white space trimmed before reading a number (the set of functions.text.trim_ws).
_STRIP = "\t\n\x0b\x0c\r \xa0\u1680" + "".join(chr(c) for c in range(0x2000, 0x200B)) + "\u2028\u2029\u202f\u205f\u3000\ufeff"
_NUMBER = re.compile(SIGNED_NUMBER)
_MISSING = frozenset(MISSING_TOKENS)
LONE_RETURN = re.compile(r"\r(?!\n)")

csv.field_size_limit(sys.maxsize)


def payload_kind(content_type: Column) -> Column:
    """'json', 'csv' or null from the lower-cased content type, JSON first."""
    ct = F.lower(F.coalesce(content_type, F.lit("")))
    return (F.when(ct.contains(JSON_TYPES[0]), "json")
            .when(ct.contains(CSV_TYPES[0]) | ct.contains(CSV_TYPES[1]) | ct.contains(CSV_TYPES[2]), "csv"))


def _reject_constant(name: str):
    raise ValueError(f"non-standard JSON constant {name}")


class _Number(str):
    """A JSON number as it was written."""


def _json_text(v, nested: bool = False):
    """A JSON value as text: numbers as written; at the top, strings unescaped and null as None."""
    if isinstance(v, _Number) or isinstance(v, str) and not nested:
        return str(v)
    if v is None and not nested:
        return None
    if isinstance(v, list):
        return f"[{','.join(_json_text(x, True) for x in v)}]"
    if isinstance(v, dict):
        return f"{{{','.join(json.dumps(k, ensure_ascii=False) + ':' + _json_text(x, True) for k, x in v.items())}}}"
    return json.dumps(v, ensure_ascii=False)


def json_decoder() -> json.JSONDecoder:
    """Reads standard JSON and keeps numbers as they were written."""
    return json.JSONDecoder(parse_float=_Number, parse_int=_Number, parse_constant=_reject_constant)


def parse_json_records(body: str, decoder: json.JSONDecoder | None = None) -> list[list[str | None]]:
    """An object is one record; a list of objects one per element; else none. Many bodies can share a ``decoder``."""
    try:
        value = (decoder or json_decoder()).decode(body)
        objs = value if isinstance(value, list) else [value]
        if not all(isinstance(x, dict) for x in objs):
            return []
        return [[v if type(v := o.get(f)) is str else _json_text(v) for f in RECORD_FIELDS] for o in objs]
    except (ValueError, RecursionError):  # also a body nested too deeply to read
        return []


def _csv_rows(body: str) -> list[list[str]]:
    """The cells of each line; a blank line has none."""
    plain = body.replace("\r\n", "\n")
    if '"' not in plain and "\r" not in plain:
        return [line.split(",") if line else [] for line in plain.split("\n")]
    # The reader would end a line at a lone carriage return, so a spare character stands in for it.
    spare = next(c for c in map(chr, range(0xE000, 0x10FFFF)) if c not in body) if LONE_RETURN.search(body) else ""
    rows = list(csv.reader(io.StringIO(LONE_RETURN.sub(spare, body), newline="")))
    return [[cell.replace(spare, "\r") for cell in row] for row in rows] if spare else rows


def _record_cells(header: tuple[str, ...]) -> itemgetter:
    """Takes the record fields, by their first place in the header, from a line with one empty cell more than that."""
    return itemgetter(*[header.index(f) if f in header else len(header) for f in RECORD_FIELDS])


def parse_csv_records(body: str, layouts: dict[tuple[str, ...], itemgetter] | None = None) -> list[list[str | None]]:
    """First line is the header (names in any order); each later non-blank line is
    a record; a carriage return ends a line only before a line feed; RFC 4180 quoting; empty fields are null; short lines pad with null;
    a line longer than the header voids the whole body. ``layouts`` keeps what is known of headers from one body to the next."""
    try:
        rows = _csv_rows(body)
    except csv.Error:
        return []
    if not rows:
        return []
    layouts, header = {} if layouts is None else layouts, tuple(rows[0])
    if header not in layouts:
        layouts[header] = _record_cells(header)
    width, fields = len(header), layouts[header]
    out = []
    for row in rows[1:]:
        if not row or (len(row) == 1 and row[0].strip() == ""):
            continue
        if len(row) > width:
            return []
        out.append([cell or None for cell in fields(row + [""] * (width + 1 - len(row)))])
    return out


def read_number(text: str | None) -> tuple[float | None, bool]:
    """(value, bad) of a numeric request field: trimmed missing tokens are
    missing and not bad; a finite decimal number is its value; anything else is
    bad and missing."""
    if text is None:
        return None, False
    t = text.strip(_STRIP)
    if t in _MISSING:
        return None, False
    if _NUMBER.fullmatch(t):
        v = float(t)
        if math.isfinite(v):
            return v, False
    return None, True


def body_rows(kind: str | None, body: str | None, decoder: json.JSONDecoder | None = None,
              layouts: dict[tuple[str, ...], itemgetter] | None = None) -> list[list[str | None]]:
    """The text fields of each record of one request body."""
    if body is None or body == "" or kind is None:
        return []
    return parse_json_records(body, decoder) if kind == "json" else parse_csv_records(body, layouts)


def typed_records(rows: list[list[str | None]]) -> pa.StructArray:
    """Records (RECORD_STRUCT) from their text fields, built a column at a time."""
    texts = dict(zip(RECORD_FIELDS, zip(*rows) if rows else [()] * len(RECORD_FIELDS)))
    columns = {f: pa.array(texts[f], pa.string()) for f in RECORD_FIELDS}
    numbers, bad = [], pa.array([False] * len(rows), pa.bool_())
    for f in NUMERIC_FIELDS:
        # Most numbers come many times, so each different text is read once.
        coded = columns[f].dictionary_encode()
        read = [read_number(t) for t in coded.dictionary.to_pylist()]
        numbers.append(pa.array([value for value, _ in read], pa.float64()).take(coded.indices))
        unreadable = pa.array([wrong for _, wrong in read], pa.bool_()).take(coded.indices)
        bad = pc.or_(bad, unreadable.fill_null(False))
    return pa.StructArray.from_arrays([*columns.values(), *numbers, bad], [f.name for f in RECORD_STRUCT.fields])


def parse_body(kind: str | None, body: str | None) -> list[dict]:
    """The records of one request body, empty when none can be read."""
    return typed_records(body_rows(kind, body)).to_pylist()


def _parse_batch(kind: pa.Array, body: pa.Array) -> pa.Array:
    rows, ends = [], [0]
    decoder, layouts = json_decoder(), {}
    for k, b in zip(kind.to_pylist(), body.to_pylist()):
        rows += body_rows(k, b, decoder, layouts)
        ends.append(len(rows))
    return pa.ListArray.from_arrays(pa.array(ends, pa.int32()), typed_records(rows))


# Parsing is deterministic, but it is declared otherwise so that the optimizer
# evaluates it exactly once per row: filters on its output are not pushed below
# it (which would parse every body a second time).
_parse_udf = F.arrow_udf(_parse_batch, T.ArrayType(RECORD_STRUCT)).asNondeterministic()


def with_records(df: DataFrame, content_type: str = "content_type", body: str = "body") -> DataFrame:
    """Add ``kind`` and ``records``: the body's records (RECORD_STRUCT) in body
    order; empty when nothing parses."""
    return (df.withColumn("kind", payload_kind(F.col(content_type)))
            .withColumn("records", _parse_udf(F.col("kind"), F.col(body))))


def explode_records(df: DataFrame, keep: list[str], typed: bool = False) -> DataFrame:
    """One row per record: ``keep`` columns, ``row_no`` from 0 and the text fields
    (plus the numbers and ``bad`` when ``typed``)."""
    names = [f.name for f in RECORD_STRUCT.fields] if typed else RECORD_FIELDS
    return df.select(*keep, F.posexplode("records").alias("row_no", "r")).select(
        *keep, F.col("row_no").cast("int").alias("row_no"), *[F.col("r")[f].alias(f) for f in names])
