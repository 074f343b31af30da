"""Imputation, interaction features, one-hot encoding and standardisation.

Fitting (median, vocabulary, scaler) is one aggregation whose small result is
brought to the driver as fitted state; applying it is a narrow projection with
the fitted values as literals, so scoring never shuffles.
"""

from __future__ import annotations

from bisect import bisect_right
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.functions.text import finite
from rarerisk.operators.ranking import running_totals
from rarerisk.schema import NUMERIC_FEATURES, RECORD_SCHEMA, TEXT_COLUMNS


def present(c: Column) -> Column:
    """``c`` with NaN turned to null."""
    return F.when(~F.isnan(c), c)


def with_record_columns(df: DataFrame, schema: T.StructType = RECORD_SCHEMA) -> DataFrame:
    """Exactly the columns of ``schema``: absent ones are added as missing, others dropped."""
    return df.select(*[(F.col(f"`{f.name}`") if f.name in df.columns else F.lit(None)).cast(f.dataType).alias(f.name)
                       for f in schema.fields])


# ---------------------------------------------------------------- imputation

MEDIAN_VALUES = 100_000


def exact_median(df: DataFrame, col: str = "bmi") -> float | None:
    """Exact median of the present (non-null, non-NaN) values of ``col``; the mean
    of the two middle values for an even count. None when nothing is present.

    Values are counted first. Up to 100,000 distinct ones are searched on the driver; beyond
    that their positions come from running totals, so memory stays fixed for any column.
    """
    counts = (df.select(present(F.col(col).cast("double")).alias("v")).where("v IS NOT NULL")
              .groupBy("v").agg(F.count(F.lit(1)).alias("n")))
    few = sorted(tuple(r) for r in counts.limit(MEDIAN_VALUES + 1).collect())
    if not few:
        return None
    if len(few) <= MEDIAN_VALUES:
        ends = list(accumulate(n for _, n in few))
        lower, upper = (few[bisect_right(ends, at)][0] for at in ((ends[-1] - 1) // 2, ends[-1] // 2))
        return (lower + upper) / 2
    ranked = running_totals(counts, [], ["v"], ["n"])
    total = ranked.agg(F.sum("n")).first()[0]
    middle = [(F.col("n_before") <= at) & (F.col("n_before") + F.col("n") > at) for at in ((total - 1) // 2, total // 2)]
    lower, upper = ranked.agg(*[F.max(F.when(here, F.col("v"))) for here in middle]).first()
    return (lower + upper) / 2


def approx_median(df: DataFrame, col: str = "bmi", relative_error: float = 0.0005) -> DataFrame:
    """One-pass estimate of the median with its exact count of present values.

    ``percentile_approx`` keeps a bounded Greenwald-Khanna summary per task; with
    accuracy 1 / relative_error the rank error is at most relative_error * present.
    """
    accuracy = int(round(1.0 / relative_error))
    v = present(F.col(col))
    return df.select(v.alias("v")).agg(
        F.count("v").alias("present"),
        F.percentile_approx("v", 0.5, accuracy).alias("median_bmi"),
    )


def fill_missing(df: DataFrame, col: str, value: float | None, flag: str | None = None) -> DataFrame:
    """Replace null or NaN in ``col`` by ``value``; optionally add a boolean ``flag``
    telling which rows were filled."""
    v = present(F.col(col))
    out = df
    if flag:
        out = out.withColumn(flag, v.isNull() & F.lit(value is not None))
    return out.withColumn(col, F.coalesce(v, F.lit(value).cast("double")))


def add_interactions(df: DataFrame) -> DataFrame:
    """Add ``age_bmi`` and ``age_hypertension`` (after bmi has been filled)."""
    age = F.col("age").cast("double")
    return df.withColumns({
        "age_bmi": age * F.col("bmi").cast("double"),
        "age_hypertension": age * F.col("hypertension").cast("double"),
    })


# ------------------------------------------------------------------ vocabulary

def vocabulary_table(df: DataFrame, text_cols: list[str] | None = None,
                     first_slot: int = len(NUMERIC_FEATURES)) -> DataFrame:
    """Sorted levels per text column with the first dropped and a slot per kept level.

    Columns: column, level, position, dropped, feature, slot. The distinct
    (column, level) pairs are found with one partially aggregated pass; the
    ranking windows run over that small table only.
    """
    text_cols = text_cols or TEXT_COLUMNS
    order = {c: i for i, c in enumerate(text_cols)}
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("level")) for c in text_cols])
    levels = (
        df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
        .withColumn("col_order", F.element_at(F.create_map(
            *[x for c, i in order.items() for x in (F.lit(c), F.lit(i))]), F.col("column")))
    )
    position = F.row_number().over(Window.partitionBy("column").orderBy("level")) - 1
    levels = levels.withColumn("position", position.cast("int")).withColumn("dropped", F.col("position") == 0)
    # Slots go on from the kept levels of earlier columns, of which there are one fewer than levels.
    earlier = Window.orderBy("col_order").rowsBetween(Window.unboundedPreceding, -1)
    first = levels.groupBy("column", "col_order").agg(F.count(F.lit(1)).alias("n")).select(
        "column", (first_slot + F.coalesce(F.sum(F.col("n") - 1).over(earlier), F.lit(0))).alias("first"))
    return levels.join(F.broadcast(first), "column").select(
        "column", "level", "position", "dropped",
        F.when(~F.col("dropped"), F.concat_ws("_", "column", "level")).alias("feature"),
        F.when(~F.col("dropped"), (F.col("first") + F.col("position") - 1).cast("int")).alias("slot"),
    )


def sparse_features(df: DataFrame, vocabulary: DataFrame, text_cols: list[str] | None = None,
                    numeric: list[str] | None = None) -> DataFrame:
    """``df`` with ``slots`` and ``values``: the features that are not 0, by ascending slot.

    For columns with very many levels: ``vocabulary`` (see ``vocabulary_table``) stays a table that each text
    column is joined with, and a record holds one entry per column instead of one per level. Null, dropped and
    unknown levels have no entry; a missing number stays null.
    """
    text_cols, numeric = text_cols or TEXT_COLUMNS, numeric or NUMERIC_FEATURES
    coded = df
    for c in text_cols:
        levels = vocabulary.where((F.col("column") == c) & ~F.col("dropped")).select(
            F.col("level").alias(f"_level_{c}"), F.col("slot").alias(f"_slot_{c}"))
        coded = coded.join(levels, F.col(f"`{c}`") == F.col(f"_level_{c}"), "left").drop(f"_level_{c}")
    numbers = [F.struct(F.lit(i).alias("slot"), numeric_feature(n).alias("value")) for i, n in enumerate(numeric)]
    levels = [F.struct(F.col(f"_slot_{c}").alias("slot"), F.lit(1.0).alias("value")) for c in text_cols]
    entries = F.array_sort(F.filter(F.array(*numbers, *levels), lambda e: e.slot.isNotNull() & ~e.value.eqNullSafe(0.0)))
    return coded.withColumn("_entries", entries).select(
        *[F.col(f"`{c}`") for c in df.columns], F.col("_entries.slot").alias("slots"), F.col("_entries.value").alias("values"))


def fit_vocabulary(df: DataFrame, text_cols: list[str] | None = None) -> list[tuple[str, str]]:
    """Kept (column, level) pairs in slot order: levels sorted by code point with
    the first of each column dropped."""
    text_cols = text_cols or TEXT_COLUMNS
    pairs = F.array(*[F.struct(F.lit(c).alias("column"), F.col(f"`{c}`").alias("level")) for c in text_cols])
    levels = df.select(F.inline(pairs)).where(F.col("level").isNotNull()).distinct()
    found: dict[str, list[str]] = {c: [] for c in text_cols}
    for r in levels.toLocalIterator():
        found[r["column"]].append(r["level"])
    vocab = []
    for c in text_cols:
        # Python sorts str by code point, the same order Spark uses.
        for level in sorted(found[c])[1:]:
            vocab.append((c, level))
    return vocab


def feature_name(column: str, level: str) -> str:
    return f"{column}_{level}"


def split_feature_name(name: str, text_cols: list[str] | None = None) -> tuple[str, str] | None:
    """(column, level) of an indicator feature name, or None for a numeric one."""
    for c in sorted(text_cols or TEXT_COLUMNS, key=len, reverse=True):
        if name.startswith(c + "_"):
            return c, name[len(c) + 1:]
    return None


def indicator(column: str, level: str, dropped: Column | None = None) -> Column:
    """1.0 when ``column`` equals ``level`` exactly, else 0.0 (null gives 0.0).

    ``dropped``, when given, is a boolean column that zeroes the indicator (used
    for drop-first encodings whose baseline depends on the batch).
    """
    hit = F.col(f"`{column}`") == F.lit(level)
    if dropped is not None:
        hit = hit & ~dropped
    return F.coalesce(hit, F.lit(False)).cast("double")


def numeric_feature(name: str) -> Column:
    return F.col(f"`{name}`").cast("double")


def feature_vector(names: list[str], indicator_for=None) -> Column:
    """Array of the named features, numeric ones from columns and indicators from
    ``indicator_for(column, level)`` (trained-vocabulary encoding by default). A name
    that is neither is a feature the records never produce: 0.0."""
    indicator_for = indicator_for or indicator
    elems = []
    for n in names:
        parts = split_feature_name(n)
        elems.append(indicator_for(*parts) if parts else numeric_feature(n) if n in NUMERIC_FEATURES else F.lit(0.0))
    return F.array(*elems)


def fit_fill_and_vocabulary(df: DataFrame, col: str = "bmi", text_cols: list[str] | None = None
                            ) -> tuple[float | None, list[tuple[str, str]]]:
    """The exact median of ``col`` and the drop-first vocabulary, for any number of levels."""
    return exact_median(df, col), fit_vocabulary(df, text_cols)


def fill_and_minimums(df: DataFrame, col: str = "bmi", text_cols: list[str] | None = None
                      ) -> tuple[float | None, dict[str, str | None]]:
    """The exact median of ``col`` and each text column's smallest level."""
    return exact_median(df, col), table_minimum_levels(df, text_cols)


def table_minimum_levels(df: DataFrame, text_cols: list[str] | None = None) -> dict[str, str | None]:
    """The smallest non-null value of each text column over the whole table (the
    level a batch-local drop-first encoding drops)."""
    text_cols = text_cols or TEXT_COLUMNS
    row = df.agg(*[F.min(F.col(f"`{c}`")).alias(c) for c in text_cols]).first()
    return {c: row[c] for c in text_cols}


def batch_local_indicator(minimums: dict[str, str | None]):
    """Indicator builder that drops each column's smallest level in the batch."""
    def build(column: str, level: str) -> Column:
        if minimums.get(column) == level:
            return F.lit(0.0)
        return indicator(column, level)
    return build


# --------------------------------------------------------------------- scaler

@dataclass(frozen=True)
class Scaler:
    """Fitted standardisation: feature names in position order, means and scales."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def to_rows(self) -> list[tuple[int, str, float, float]]:
        return [(i, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]

    def mean_of(self, feature: str) -> float | None:
        return self.means[self.features.index(feature)] if feature in self.features else None

    def scaled(self, features: Column) -> Column:
        """Array of (x - mean) / scale per position; a missing x gives null.

        One higher-order function over the array, with the fitted statistics as
        literal arrays, so each element expression is built once.
        """
        means = F.array(*[F.lit(float(m)) for m in self.means])
        scales = F.array(*[F.lit(float(s)) for s in self.scales])
        return F.transform(features, lambda x, i: (finite(x) - F.element_at(means, i + 1))
                           / F.element_at(scales, i + 1))


SCALER_DDL = "position int, feature string, mean double, scale double"


def scaler_table(df: DataFrame, names: list[str], features_col: str = "features") -> DataFrame:
    """Mean and population standard deviation (1.0 when 0) of every slot of the
    ``features`` array, one partially aggregated pass."""
    aggs = []
    for i in range(len(names)):
        x = F.col(features_col)[i]
        aggs += [F.avg(x).alias(f"m{i}"), F.stddev_pop(x).alias(f"s{i}")]
    stats = df.agg(*aggs)
    entries = F.array(*[
        F.struct(
            F.lit(i).alias("position"), F.lit(n).alias("feature"),
            F.col(f"m{i}").alias("mean"),
            F.when(F.col(f"s{i}") == 0, F.lit(1.0)).otherwise(F.col(f"s{i}")).alias("scale"),
        )
        for i, n in enumerate(names)
    ])
    return stats.select(F.inline(entries))


def fit_scaler(df: DataFrame, names: list[str], features_col: str = "features") -> Scaler:
    rows = sorted(scaler_table(df, names, features_col).collect(), key=lambda r: r["position"])
    return Scaler(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows),
                  tuple(r["scale"] for r in rows))


def scaler_from_table(stats: DataFrame) -> Scaler:
    """Read a saved scaler table (position, feature, mean, scale) and check it."""
    rows = sorted(stats.select("position", "feature", "mean", "scale").collect(), key=lambda r: r["position"])
    problems = scaler_problems([(r["position"], r["feature"], r["mean"], r["scale"]) for r in rows])
    if problems:
        raise ValueError("invalid scaler: " + "; ".join(problems))
    return Scaler(tuple(r["feature"] for r in rows), tuple(float(r["mean"]) for r in rows),
                  tuple(float(r["scale"]) for r in rows))


def scaler_problems(rows: list[tuple]) -> list[str]:
    """Reasons a scaler table is unusable: positions must be 0..n-1 once each,
    scales positive and feature names distinct."""
    problems = []
    positions = sorted(r[0] for r in rows)
    if positions != list(range(len(rows))):
        problems.append("positions are not 0..n-1 once each")
    if any(r[3] is None or not (r[3] > 0) for r in rows):
        problems.append("a scale is not positive")
    names = [r[1] for r in rows]
    if len(set(names)) != len(names):
        problems.append("feature names repeat")
    if not rows:
        problems.append("no features")
    return problems


# ------------------------------------------------------- fixed 19-slot vector

def fixed_vocab_vector(married: Column, urban: Column, bmi_filled: Column) -> Column:
    """The service's no-scaler fallback vector: gender (3), age, hypertension,
    heart disease, married, work type (5), urban, glucose, bmi, smoking (4).
    Exact-match level slots with no level dropped; missing numbers are 0."""
    from rarerisk.schema import FIXED_VOCAB_GENDER, FIXED_VOCAB_SMOKING, FIXED_VOCAB_WORK

    def num(c: Column) -> Column:
        return F.coalesce(finite(c.cast("double")), F.lit(0.0))

    return F.array(
        *[indicator("gender", v) for v in FIXED_VOCAB_GENDER],
        num(F.col("age")), num(F.col("hypertension")), num(F.col("heart_disease")),
        married.cast("double"),
        *[indicator("work_type", v) for v in FIXED_VOCAB_WORK],
        urban.cast("double"),
        num(F.col("avg_glucose_level")), num(bmi_filled),
        *[indicator("smoking_status", v) for v in FIXED_VOCAB_SMOKING],
    )
