"""Record files: CSV bound by header name, and JSON objects, lists or lines.

CSV files are grouped by their header line (read from the first line of each
file only), and each group is read with a string schema in its own column
order, so columns always bind by name. Missing-value tokens become null and
numbers are cast lazily; a malformed number stops the job with the file and
column named, without a separate checking pass.

JSON is read line by line, or a file at a time where documents span lines: an object
or a list of objects gives rows; text that is not JSON, or holds something else than a
number in a numeric field, goes to a quarantine with its file name.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.functions.text import SIGNED_NUMBER, finite, full_number, trim_ws
from rarerisk.schema import LABELLED_SCHEMA, MISSING_TOKENS


# Numbers short enough for any numeric field of their kind.
PLAIN_WHOLE = r"\A-?[0-9]{1,9}\z"
PLAIN_DECIMAL = r"\A-?[0-9]{1,9}([.][0-9]{1,20})?\z"


def _first_line(spark: SparkSession, path: str) -> str:
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    stream = fs.open(hpath)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        line = reader.readLine()
    finally:
        stream.close()
    return (line or "").lstrip("﻿")


def list_files(spark: SparkSession, path: str, suffix: str) -> list[str]:
    """Files under ``path`` (a file or a folder) ending in ``suffix``."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    fs = hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if fs.getFileStatus(hpath).isFile():
        return [path]
    files = []
    it = fs.listFiles(hpath, True)
    while it.hasNext():
        name = it.next().getPath().toString()
        if name.endswith(suffix) and "/_" not in name and "/." not in name:
            files.append(name)
    return sorted(files)


def _header(line: str) -> list[str]:
    import csv
    import io

    return next(csv.reader(io.StringIO(line)), [])


def _typed(text: Column, dtype: T.DataType, column: str, source: Column) -> Column:
    """Cast CSV text to ``dtype``; text that is present but not a number fails the job."""
    if isinstance(dtype, T.StringType):
        return text
    value = F.when(text.rlike(rf"^\s*{SIGNED_NUMBER}\s*\z"), text.try_cast(dtype))
    message = F.concat(F.lit(f"bad number in column {column} of file "), source, F.lit(": "), text)
    return F.when(text.isNotNull() & value.isNull(), F.raise_error(message).cast(dtype)).otherwise(value)


def read_csv_records(spark: SparkSession, path: str, schema: T.StructType = LABELLED_SCHEMA,
                     suffix: str = ".csv") -> DataFrame:
    """Records from CSV files with a header, columns bound by name."""
    files = list_files(spark, path, suffix)
    if not files:
        raise FileNotFoundError(f"no {suffix} files under {path}")
    groups: dict[tuple[str, ...], list[str]] = {}
    for f in files:
        header = tuple(_header(_first_line(spark, f)))
        missing = [c.name for c in schema.fields if c.name not in header]
        if missing:
            raise ValueError(f"file {f} lacks column(s) {', '.join(missing)}")
        groups.setdefault(header, []).append(f)
    parts = []
    for header, paths in groups.items():
        text_schema = T.StructType([T.StructField(c, T.StringType()) for c in header])
        raw = (spark.read.schema(text_schema).option("header", True).option("enforceSchema", True)
               .option("escape", '"').option("multiLine", True).csv(paths))
        source = F.input_file_name()
        cols = []
        for field in schema.fields:
            text = F.col(f"`{field.name}`")
            text = F.when(~text.isin(*MISSING_TOKENS), text)
            cols.append(_typed(text, field.dataType, field.name, source).alias(field.name))
        parts.append(raw.select(*cols))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def read_json_records(spark: SparkSession, path: str, schema: T.StructType = LABELLED_SCHEMA,
                      suffix: str = ".json", multi_line: bool = False) -> tuple[DataFrame, DataFrame]:
    """(records, quarantine) from JSON files: each line an object or a list of
    objects, or with ``multi_line`` each file. Absent keys and JSON null are null; in a numeric field the text
    'N/A' (any case, trimmed) is null; unknown keys are ignored. Lines that do
    not parse, or hold another text in a numeric field, go to the quarantine as (file, line)."""
    files = list_files(spark, path, suffix)
    lines = spark.read.text(files, wholetext=multi_line).select(F.input_file_name().alias("file"), F.col("value").alias("line"))
    as_text = T.ArrayType(T.StructType([T.StructField(f.name, T.StringType()) for f in schema.fields]))
    numeric = [f for f in schema.fields if not isinstance(f.dataType, T.StringType)]

    def plain(row: Column, field: T.StructField) -> Column:
        """Whether the text is a short number as files usually have it, which needs no closer look."""
        return row[field.name].rlike(PLAIN_DECIMAL if isinstance(field.dataType, T.DoubleType) else PLAIN_WHOLE)

    def careful_number(row: Column, field: T.StructField) -> Column:
        text = trim_ws(row[field.name])
        value = finite(full_number(text))
        if isinstance(field.dataType, T.DoubleType):
            return value
        # 1.0 is a whole number too; long digits keep all their places.
        whole = F.when(value == F.floor(value), value.try_cast(field.dataType))
        return F.when(value.isNotNull(), F.coalesce(text.try_cast(field.dataType), whole))

    def number(row: Column, field: T.StructField) -> Column:
        return F.when(plain(row, field), row[field.name].try_cast(field.dataType)).otherwise(careful_number(row, field))

    def is_bad(row: Column) -> Column:
        bad = F.lit(False)
        for field in numeric:
            text = row[field.name]
            unreadable = careful_number(row, field).isNull() & (F.lower(trim_ws(text)) != "n/a")
            bad = bad | F.when(text.isNull() | plain(row, field), F.lit(False)).otherwise(unreadable)
        return F.coalesce(bad, F.lit(False))

    rows = F.from_json("line", as_text)
    blank = trim_ws(F.col("line")) == ""
    quarantine = lines.where(F.coalesce(F.exists(rows, is_bad), F.lit(True)) & ~blank)
    # The list of one list, and the outer explode, have each line parsed once: no condition on the parsed rows repeats it.
    good = F.flatten(F.filter(F.array(rows), lambda parsed: ~F.exists(parsed, is_bad)))
    record = F.col("r")
    return lines.select(F.posexplode_outer(good).alias("at", "r")).where(F.col("at").isNotNull()).select(*[
        (number(record, f) if f in numeric else record[f.name]).alias(f.name) for f in schema.fields]), quarantine
