"""Whole numbers written as text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# A whole number: optional sign and digits, surrounding spaces ignored.
WHOLE_NUMBER_PATTERN = r"^\s*[+-]?[0-9]+\s*$"
# Digits only: the form export quantities must take.
DIGITS_PATTERN = r"^[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def whole_number_sql(text: str) -> str:
    """SQL for :func:`whole_number` of the SQL expression ``text``."""
    return (f"CASE WHEN {text} RLIKE '^\\\\s*[+-]?[0-9]+\\\\s*$' "
            f"THEN try_cast(trim({text}) AS BIGINT) END")


def whole_number(c: Column | str) -> Column:
    """Text to bigint when it is a whole number, else null (also on overflow)."""
    if isinstance(c, str):
        return F.expr(whole_number_sql(c))
    return F.when(c.rlike(WHOLE_NUMBER_PATTERN), F.trim(c).try_cast("bigint"))


def digits_number(c: Column | str) -> Column:
    """Text of digits only to bigint, else null."""
    c = _col(c)
    return F.when(c.rlike(DIGITS_PATTERN), c.try_cast("bigint"))
