"""Overdue flags and the focus tags of tracked promises.

Goods leave once a week, on the delivery day (Thursday by default). A promise
is *overdue* when it lies after the delivery day of the requested date, and
*on the next delivery* when it falls on the delivery day of ``as_of``.

Tags, in this order, each followed by ``", "``:

* ``<group>_overdue``: a key account's promise is overdue and not on the next delivery;
* ``<group>_changed``: a key account's promise changed, did not improve and is overdue;
* ``overdue+available``: any overdue promise not on the next delivery whose
  material has stock (> 0) and whose requested delivery day has come.

``<group>`` is the key account's group label. Stock is only tested, never
allocated: several lines may count on the same stock.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.dates import date_literal, delivery_day_sql

TAG_SEPARATOR = ", "
OVERDUE_SUFFIX = "_overdue"
CHANGED_SUFFIX = "_changed"
AVAILABLE_TAG = "overdue+available"


def as_of_sql(as_of: dt.date | str | None) -> str:
    """as_of as SQL: a fixed day, or each row's run day when None."""
    if as_of is None:
        return "to_date(CAST(floor(run_id / 100) AS STRING), 'yyyyMMdd')"
    day = as_of if isinstance(as_of, dt.date) else dt.date.fromisoformat(as_of)
    return date_literal(day)


def overdue_flags(tracked: DataFrame, as_of: dt.date | str | None = None,
                  weekday: str = "Thu") -> DataFrame:
    """Adds ``overdue`` and ``next_delivery``; ``as_of`` defaults to the run's day."""
    today = delivery_day_sql(as_of_sql(as_of), weekday)
    return tracked.selectExpr(
        "*", f"confirmed_date > {delivery_day_sql('requested_date', weekday)} AS overdue",
        f"confirmed_date = {today} AS next_delivery")


def active_accounts(accounts: DataFrame) -> DataFrame:
    """Active key accounts as (customer_name, account_group)."""
    return (accounts.filter(F.col("active"))
            .select("customer_name", "account_group").dropDuplicates(["customer_name"]))


def focus_sql(today: str, weekday: str = "Thu", group: str = "_group") -> str:
    """SQL of the focus text from the row's flags and key-account group (null
    when not a key account); ``today`` is the SQL of as_of's delivery day."""
    late = "coalesce(overdue, false)"
    not_next = "NOT coalesce(next_delivery, false)"
    return ("concat_ws('', "
            f"CASE WHEN {group} IS NOT NULL AND {late} AND {not_next} "
            f"THEN concat({group}, '{OVERDUE_SUFFIX}{TAG_SEPARATOR}') END, "
            f"CASE WHEN {group} IS NOT NULL AND changed AND NOT improved AND {late} "
            f"THEN concat({group}, '{CHANGED_SUFFIX}{TAG_SEPARATOR}') END, "
            f"CASE WHEN {late} AND {not_next} AND coalesce(total_stock > 0, false) "
            f"AND {delivery_day_sql('requested_date', weekday)} <= {today} "
            f"THEN '{AVAILABLE_TAG}{TAG_SEPARATOR}' END)")


def with_account_group(rows: DataFrame, accounts: DataFrame) -> DataFrame:
    """Adds ``_group``: the account group of an active key account, matched
    on the exact customer name (``accounts`` is a small lookup)."""
    return rows.join(accounts.selectExpr("customer_name", "account_group AS _group"),
                     "customer_name", "left")


def focus_tags(flagged: DataFrame, accounts: DataFrame, as_of: dt.date | str | None = None,
               weekday: str = "Thu") -> DataFrame:
    """Adds ``focus`` to rows that carry overdue, next_delivery, changed,
    improved and total_stock; ``accounts`` is a small (customer_name,
    account_group) lookup, joined on the exact name."""
    today = delivery_day_sql(as_of_sql(as_of), weekday)
    return (with_account_group(flagged, accounts)
            .selectExpr("*", f"{focus_sql(today, weekday)} AS focus").drop("_group"))


def has_tag(tag: str, focus: Column | str = "focus") -> Column:
    focus = F.col(focus) if isinstance(focus, str) else focus
    return F.coalesce(focus.contains(tag), F.lit(False))
