"""Date expressions: the export's text dates, delivery days and run days."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# Exports write days as four digits, '.', two digits, '.', two digits.
EXPORT_DATE_PATTERN = r"^[0-9]{4}\.[0-9]{2}\.[0-9]{2}\z"
EXPORT_DATE_FORMAT = "yyyy.MM.dd"

# Day names Spark's next_day understands, Monday first.
WEEKDAYS = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def parse_export_date_sql(text: str) -> str:
    """SQL for :func:`parse_export_date` of the SQL expression ``text``."""
    # Once the shape is checked, casting 'yyyy-MM-dd' is cheaper than parsing
    # with a pattern and rejects the same impossible days (2023.02.30).
    return (f"CASE WHEN {text} RLIKE '^[0-9]{{4}}[.][0-9]{{2}}[.][0-9]{{2}}\\\\z' "
            f"THEN try_cast(replace({text}, '.', '-') AS DATE) END")


def parse_export_date(c: Column | str) -> Column:
    """Text ``yyyy.MM.dd`` to a date; anything else (``#``, ``dd.MM.yyyy``,
    a leading space, 2023.02.30) gives null. A string is a column name or
    SQL expression."""
    if isinstance(c, str):
        return F.expr(parse_export_date_sql(c))
    return F.when(c.rlike(EXPORT_DATE_PATTERN), F.replace(c, F.lit("."), F.lit("-")).try_cast("date"))


def format_export_date(c: Column | str) -> Column:
    return F.date_format(_col(c), EXPORT_DATE_FORMAT)


def delivery_day_sql(text: str, weekday: str = "Thu") -> str:
    """SQL for :func:`delivery_day` of the SQL expression ``text``."""
    if weekday not in WEEKDAYS:
        raise ValueError(f"weekday must be one of {WEEKDAYS}")
    return f"next_day(date_sub({text}, 1), '{weekday}')"


def delivery_day(c: Column | str, weekday: str = "Thu") -> Column:
    """The first ``weekday`` on or after the date.

    ``next_day`` alone is strictly after, so it starts from the day before.
    """
    if isinstance(c, str):
        return F.expr(delivery_day_sql(c, weekday))
    if weekday not in WEEKDAYS:
        raise ValueError(f"weekday must be one of {WEEKDAYS}")
    return F.next_day(F.date_sub(c, 1), weekday)


def date_literal(day: dt.date) -> str:
    return f"DATE'{day.isoformat()}'"


def run_day(run_id: Column | str = "run_id") -> Column:
    """The export day of a run id (``yyyymmdd * 100 + sequence``)."""
    return F.to_date(F.floor(_col(run_id) / 100).cast("string"), "yyyyMMdd")


def run_day_of(run_id: int) -> dt.date:
    """The export day of one run id, on the driver."""
    day = run_id // 100
    return dt.date(day // 10000, day // 100 % 100, day % 100)


def as_date_column(as_of: dt.date | str | Column | None, run_id: str = "run_id") -> Column:
    """``as_of`` as a column: a fixed day, or each row's run day when None."""
    if as_of is None:
        return run_day(run_id)
    if isinstance(as_of, Column):
        return as_of
    return F.lit(as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of))


def snapshot_label(c: Column | str, prefix: str = "Confirmation_") -> Column:
    """The tracker sheet's column label of a snapshot day."""
    return F.concat(F.lit(prefix), format_export_date(c))


def label_date(c: Column | str, prefix: str = "Confirmation_") -> Column:
    """The day written after the label prefix, or null."""
    c = _col(c)
    return F.when(c.startswith(prefix), parse_export_date(F.substring(c, len(prefix) + 1, 2**31 - 1)))


def file_day(file_name: Column | str) -> Column:
    """The day written ``dd.MM.yyyy`` in a workbook path."""
    text = F.regexp_extract(_col(file_name), r"([0-9]{2}\.[0-9]{2}\.[0-9]{4})", 1)
    return F.when(text != "", F.try_to_date(text, "dd.MM.yyyy"))
