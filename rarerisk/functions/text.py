"""Column expressions for reading numbers and flags out of free text.

All of these are built-in Spark expressions, so they run inside whole-stage code
generation and work the same on batch and streaming DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rarerisk.schema import MISSING_TOKENS

# White space removed by trimming: ASCII spaces and controls plus the Unicode
# spaces a browser's trim() also removes (non-breaking, figure, ideographic, BOM...).
WHITESPACE = (r"[\x{0009}-\x{000D} \x{00A0}\x{1680}\x{2000}-\x{200A}\x{2028}\x{2029}"
       r"\x{202F}\x{205F}\x{3000}\x{FEFF}]")

# A decimal number: optional sign, digits with optional point and digits, or a
# point and digits, then an optional exponent.
SIGNED_NUMBER = r"[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"
# The web form's number inputs accept a leading minus but no plus.
FORM_NUMBER = r"-?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)?"


def trim_ws(c: Column) -> Column:
    """Trim white space, including tabs, line breaks and non-breaking spaces."""
    return F.regexp_replace(c, f"^{WHITESPACE}+|{WHITESPACE}+$", "")


def finite(x: Column) -> Column:
    """``x`` when it is a finite double, else null (NaN compares above infinity)."""
    return F.when(F.abs(x) < F.lit(float("inf")), x)


def full_number(text: Column, pattern: str = SIGNED_NUMBER) -> Column:
    """The value of ``text`` if all of it matches ``pattern``, else null (may be infinite)."""
    return F.when(text.rlike(f"^{pattern}$"), text.try_cast("double"))


def leading_number(text: Column) -> Column:
    """The value of the longest leading decimal number of ``text``, else null."""
    prefix = F.regexp_extract(text, f"^{SIGNED_NUMBER}", 0)
    return F.when(prefix != "", prefix.try_cast("double"))


def parse_bmi_text(raw: Column) -> Column:
    """Lenient BMI: trimmed; blank, 'na' or 'n/a' in any case is null; else the
    leading number, with non-finite values null ('24.9kg' gives 24.9)."""
    t = trim_ws(raw)
    blank = t.isNull() | (t == "") | F.lower(t).isin("na", "n/a")
    return F.when(~blank, finite(leading_number(t)))


def is_missing_token(trimmed: Column) -> Column:
    """True when the (already trimmed) text is one of the CSV missing-value tokens."""
    return trimmed.isin(*MISSING_TOKENS)


def request_number(raw: Column) -> tuple[Column, Column]:
    """Read a numeric request field: returns ``(value, bad)``.

    Trimmed null or missing tokens give a null value and are not bad. A finite
    decimal number gives its value. Anything else is bad and gives null.
    """
    t = trim_ws(raw)
    missing = t.isNull() | is_missing_token(t)
    value = finite(full_number(t))
    bad = ~missing & value.isNull()
    return F.when(~missing, value), bad


def form_number(raw: Column) -> Column:
    """How the web form reads a number: empty is 0, a full decimal number is its
    value, anything else (including partly numeric text) is null."""
    t = trim_ws(raw)
    return (
        F.when(t == "", F.lit(0.0))
        .when(t.rlike(f"^{SIGNED_NUMBER}$"), t.try_cast("double"))
    )


def truthy_flag(raw: Column, accepted: list[str]) -> Column:
    """1 when the trimmed, lower-cased text is one of ``accepted``, else 0 (null gives 0)."""
    t = F.lower(trim_ws(raw))
    return F.coalesce(t.isin(*accepted), F.lit(False)).cast("int")


def csv_cell(c: Column) -> Column:
    """One CSV cell: null is empty; a cell holding a comma, quote or line feed is
    quoted with inner quotes doubled; any other text is written as is."""
    text = F.coalesce(c, F.lit(""))
    quoted = F.concat(F.lit('"'), F.replace(text, F.lit('"'), F.lit('""')), F.lit('"'))
    return F.when(text.rlike('[,"\n]'), quoted).otherwise(text)
