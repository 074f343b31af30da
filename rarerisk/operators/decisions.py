"""From probabilities to decisions: hard labels, risk bands and response reading."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rarerisk.schema import DEFAULT_THRESHOLD

# Risk band cut points on 100 x probability, unrounded, as the web form uses them.
GREEN_BELOW = 40.0
ORANGE_BELOW = 60.0


def threshold_label(probability: Column, threshold: float | Column = DEFAULT_THRESHOLD) -> Column:
    """1 when probability >= threshold (inclusive), 0 below, null for null or NaN.

    The NaN guard matters: in Spark NaN compares greater than every number.
    """
    t = threshold if isinstance(threshold, Column) else F.lit(float(threshold))
    return F.when(probability.isNotNull() & ~F.isnan(probability), (probability >= t).cast("int"))


def apply_threshold(df: DataFrame, threshold: float = DEFAULT_THRESHOLD,
                    probability: str = "probability", label: str = "label") -> DataFrame:
    return df.withColumn(label, threshold_label(F.col(probability), threshold))


def percent_text(probability: Column) -> Column:
    """floor(100 p + 0.5) followed by '%', or 'N/A' without a probability."""
    x = probability * F.lit(100.0)
    return F.when(probability.isNull(), F.lit("N/A")).otherwise(
        F.concat(F.floor(x + F.lit(0.5)).cast("string"), F.lit("%")))


def band(probability: Column, label: Column, label_decides: bool = True) -> Column:
    """green below 40, orange below 60, else red, on unrounded 100 p.

    Without a probability the label decides (non-zero is red, 0 green) when
    ``label_decides``; otherwise the band is null.
    """
    x = probability * F.lit(100.0)
    by_p = F.when(x < GREEN_BELOW, "green").when(x < ORANGE_BELOW, "orange").otherwise("red")
    if label_decides:
        by_label = F.when(label.isNull(), F.lit(None).cast("string")) \
            .when(label != 0, "red").otherwise("green")
    else:
        by_label = F.lit(None).cast("string")
    return F.when(probability.isNull(), by_label).otherwise(by_p)


def badge(band_col: Column, label: Column) -> Column:
    """The form's message for a band; orange names the label."""
    return (
        F.when(band_col == "green", "No stroke (0)")
        .when(band_col == "red", "Stroke (1)")
        .when(band_col == "orange",
              F.when(F.coalesce(label != 0, F.lit(True)), "Probably: Stroke (1)")
              .otherwise("Probably: No stroke (0)"))
    )


RESPONSE_SCHEMA = T.MapType(T.StringType(), T.StringType())


def normalize_response(df: DataFrame, status: str = "status", body: str = "body") -> DataFrame:
    """Read a scoring response as the web form does.

    For status 200 the body is a JSON object; label is the first present, non-null
    of ``label``, ``prediction``, ``pred`` (0 is kept) and probability likewise of
    ``probability``, ``prob``. ``expected`` is true with status 200 and a label;
    otherwise label and probability are null.
    """
    obj = F.from_json(F.col(body), RESPONSE_SCHEMA)

    def first_number(keys: list[str]) -> Column:
        # The first key present with a non-null value wins, then it is read as a number.
        return F.coalesce(*[F.element_at(obj, F.lit(k)) for k in keys]).try_cast("double")

    ok = F.col(status) == 200
    label_value = first_number(["label", "prediction", "pred"])
    prob_value = first_number(["probability", "prob"])
    expected = ok & label_value.isNotNull()
    return df.withColumns({
        "label": F.when(expected, label_value.cast("int")),
        "probability": F.when(expected, prob_value),
        "expected": F.coalesce(expected, F.lit(False)),
    })


def risk_bands(df: DataFrame, probability: str = "probability", label: str = "label") -> DataFrame:
    """Add band, badge and percent to responses that carry a label."""
    p, lab = F.col(probability), F.col(label)
    b = band(p, lab, label_decides=True)
    return df.withColumns({"band": b}).withColumns({
        "badge": badge(F.col("band"), lab),
        "percent": percent_text(p),
    })
