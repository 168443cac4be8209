"""Checks and conversions for values that arrive as text (change-log row images)."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ``$`` would also match before a last line feed; ``\z`` is the end of the text alone.
# Plain decimal: optional minus, digits, optional point with at most two decimals.
PLAIN_DECIMAL = r"\A-?[0-9]+(\.[0-9]{0,2})?\z"
DIGITS = r"\A[0-9]+\z"
# yyyy-MM-dd HH:mm:ss with a space separator and two-digit fields.
DATETIME_TEXT = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"
DATETIME_PATTERN = "yyyy-MM-dd HH:mm:ss"


def is_plain_decimal(s: Column) -> Column:
    """True when the text is a plain decimal that fits DECIMAL(18,2)."""
    return F.coalesce(s.rlike(PLAIN_DECIMAL) & parse_plain_decimal(s).isNotNull(), F.lit(False))


def parse_plain_decimal(s: Column) -> Column:
    """DECIMAL(18,2) of plain decimal text; NULL for anything else."""
    return F.when(s.rlike(PLAIN_DECIMAL), s.try_cast("decimal(18,2)"))


def is_digits(s: Column) -> Column:
    return F.coalesce(s.rlike(DIGITS), F.lit(False))


def is_exact_datetime_text(s: Column) -> Column:
    """True when the text is exactly yyyy-MM-dd HH:mm:ss naming a real calendar time
    (no 30 February, no hour 24).  Checked on the text, so no time zone is involved."""
    real = F.try_to_timestamp(F.concat(s, F.lit("Z")), F.lit(DATETIME_PATTERN + "X"))
    return F.coalesce(s.rlike(DATETIME_TEXT) & real.isNotNull(), F.lit(False))
