"""Column expressions: parsing raw day text, outcome labels, activity groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StructField

from earlysignal.config import FAVOURABLE_OUTCOMES, KNOWN_ACTIVITY_TYPES, OTHER_ACTIVITY

# A decimal number with optional sign, surrounded by optional spaces: '19', ' -45.0 ', '.5'.
DECIMAL_TEXT = r"^ *[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+) *$"


def parse_day(col: Column | str, field: StructField | None = None) -> Column:
    """Day offsets exported as text to DOUBLE; '?', empty or other text become NULL.

    A column that is already numeric is only cast.
    """
    c = F.col(col) if isinstance(col, str) else col
    if field is not None and isinstance(field.dataType, NumericType):
        return c.cast("double")
    return F.when(c.rlike(DECIMAL_TEXT), F.trim(c).cast("double"))


def is_unparsable_text(col: Column | str) -> Column:
    """True for text that is neither empty (after trimming spaces) nor a decimal number."""
    c = F.col(col) if isinstance(col, str) else col
    return c.isNotNull() & (F.trim(c) != "") & ~c.rlike(DECIMAL_TEXT)


def outcome_target(col: Column | str, favourable: Sequence[str] = FAVOURABLE_OUTCOMES) -> Column:
    """1 when the outcome is exactly one of ``favourable``; NULL and anything else give 0."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c.isin(*favourable), F.lit(1)).otherwise(F.lit(0)).cast("int")


def outcome_class(target: Column | str) -> Column:
    t = F.col(target) if isinstance(target, str) else target
    return F.when(t == 1, F.lit("Favourable")).otherwise(F.lit("Unfavourable"))


def activity_group(col: Column | str, known: Sequence[str] = KNOWN_ACTIVITY_TYPES) -> Column:
    """Resource type lower-cased and stripped of surrounding white space when known, else 'other_activity'."""
    c = F.col(col) if isinstance(col, str) else col
    norm = F.regexp_replace(F.lower(c), r"(?U)^\s+|\s+$", "")
    return F.when(norm.isin(*known), norm).otherwise(F.lit(OTHER_ACTIVITY))


def non_blank(col: Column | str) -> Column:
    """True when the text holds a non-white-space character; NULL counts as blank."""
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(r"(?U)\S"), F.lit(False))


def ratio_or_zero(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, 0.0 unless the divisor is positive."""
    return F.when(den > 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def divide_or_zero(num: Column, den: Column) -> Column:
    """num / den as DOUBLE, 0.0 when the divisor is 0."""
    return F.when(den != 0, num.cast("double") / den.cast("double")).otherwise(F.lit(0.0))


def round_half_up(col: Column, digits: int) -> Column:
    """Decimal rounding with halves away from zero (Spark's ``round``)."""
    return F.round(col, digits)
