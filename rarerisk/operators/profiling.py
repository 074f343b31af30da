"""Profiling and class-balance summaries of a record table.

Each is one aggregation with partial (map-side) combine, so only a handful of
rows per task cross the shuffle whatever the table size or key skew.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.schema import CLASS_NAMES, FORM_LEVELS


def _present(field: T.StructField) -> Column:
    c = F.col(f"`{field.name}`")
    if isinstance(field.dataType, (T.DoubleType, T.FloatType)):
        return c.isNotNull() & ~F.isnan(c)
    return c.isNotNull()


def table_profile(df: DataFrame) -> DataFrame:
    """Row count and, per column, position, SQL type name and count of present
    values (neither null nor NaN), one row per column in table order."""
    fields = df.schema.fields
    counts = df.agg(
        F.count(F.lit(1)).alias("rows"),
        *[F.count_if(_present(f)).alias(f"p{i}") for i, f in enumerate(fields)],
    )
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("position"),
            F.lit(f.name).alias("name"),
            F.lit(f.dataType.simpleString()).alias("type"),
            F.col(f"p{i}").alias("present"),
        )
        for i, f in enumerate(fields)
    ])
    return counts.select(F.inline(entries), "rows")


def value_counts(df: DataFrame, columns: list[str]) -> DataFrame:
    """Frequency of every non-null value of each column, as text, largest first.

    ``rank`` orders values inside a column by count descending, then by value in
    code-point order. The ranking window runs over the already aggregated
    (column, value) table, whose size is the number of distinct values.
    """
    pairs = F.array(*[
        F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").cast("string").alias("value"))
        for c in columns
    ])
    counts = (
        df.select(F.inline(pairs))
        .where(F.col("value").isNotNull())
        .groupBy("column", "value")
        .agg(F.count(F.lit(1)).alias("count"))
    )
    w = Window.partitionBy("column").orderBy(F.desc("count"), F.asc("value"))
    return counts.withColumn("rank", F.row_number().over(w))


def positive_rate(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Rows, positives and their percentage rounded half-up to two decimals."""
    return df.agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).select(
        "rows", "positives",
        F.round(F.try_divide(F.col("positives") * F.lit(100.0), F.col("rows")), 2).alias("percent"),
    )


def class_distribution(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Records per label value with a display name chosen by value."""
    name = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in CLASS_NAMES.items() for x in (F.lit(k), F.lit(v))]),
                     F.col(label)),
        F.col(label).cast("string"),
    )
    return (
        df.groupBy(label).agg(F.count(F.lit(1)).alias("patients"))
        .select(F.col(label), name.alias("name"), "patients")
    )


def class_weight(df: DataFrame, label: str = "stroke") -> DataFrame:
    """Negatives, positives and the positive-row weight negatives / positives."""
    return df.agg(
        F.count_if(F.col(label) == 0).alias("negatives"),
        F.count_if(F.col(label) == 1).alias("positives"),
    ).select(
        "negatives", "positives",
        F.try_divide(F.col("negatives").cast("double"), F.col("positives")).alias("weight"),
    )


def select_features(df: DataFrame, id_col: str = "id", label: str = "stroke") -> DataFrame:
    """Keep the id and the label on each row and the ten model inputs after them."""
    inputs = ["gender", "age", "hypertension", "heart_disease", "ever_married", "work_type",
              "Residence_type", "avg_glucose_level", "bmi", "smoking_status"]
    return df.select(F.col(id_col), F.col(label).alias("label"), *[F.col(f"`{c}`") for c in inputs])


def _outside(c: str, levels: list[str]) -> Column:
    return F.coalesce(~F.col(f"`{c}`").isin(*levels), F.lit(True))


def training_rules() -> dict[str, Column]:
    """Domain rules of a labelled record table; each is true when a row breaks it.

    A null breaks the rule on its column. bmi has no rule.
    """
    age, glucose = F.col("age"), F.col("avg_glucose_level")
    return {
        "gender_level": _outside("gender", FORM_LEVELS["gender"]),
        "age_range": F.coalesce(~age.between(0, 130), F.lit(True)),
        "flag_values": F.coalesce(~F.col("hypertension").isin(0, 1), F.lit(True))
        | F.coalesce(~F.col("heart_disease").isin(0, 1), F.lit(True)),
        "married_level": _outside("ever_married", FORM_LEVELS["ever_married"]),
        "work_level": _outside("work_type", FORM_LEVELS["work_type"]),
        "residence_level": _outside("Residence_type", FORM_LEVELS["Residence_type"]),
        "smoking_level": _outside("smoking_status", FORM_LEVELS["smoking_status"]),
        "glucose_range": F.coalesce(
            (glucose < 0) | F.isnan(glucose) | (F.abs(glucose) == F.lit(float("inf"))), F.lit(True)),
        "label_values": F.coalesce(~F.col("stroke").isin(0, 1), F.lit(True)),
    }


def broken_training_rules(df: DataFrame) -> DataFrame:
    """``df`` with ``broken``: the sorted names of the rules each row breaks."""
    rules = training_rules()
    names = F.array_compact(F.array(*[F.when(cond, F.lit(n)) for n, cond in rules.items()]))
    return df.withColumn("broken", F.array_sort(names))


def rule_failure_counts(df: DataFrame) -> DataFrame:
    """One row per rule, always all of them, counting rows that break it."""
    rules = training_rules()
    agg = df.agg(*[F.count_if(cond).alias(n) for n, cond in rules.items()])
    entries = F.array(*[F.struct(F.lit(n).alias("rule"), F.col(n).alias("failed")) for n in rules])
    return agg.select(F.inline(entries))


def split_valid_training(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(rows breaking no rule, quarantine of breaking rows with their rules)."""
    checked = broken_training_rules(df)
    good = checked.where(F.size("broken") == 0).drop("broken")
    bad = checked.where(F.size("broken") > 0)
    return good, bad
