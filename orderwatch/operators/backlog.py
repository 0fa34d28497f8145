"""The unconfirmed backlog: order items short of confirmation, due soon, old enough.

An item is rolled up from its schedule lines: confirmed quantity is summed
(twins count twice) and every other column takes its maximum on its own, so a
row may mix values of different lines. Deliveries play no part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.dates import as_date_column
from orderwatch.operators.prepare import with_keys
from orderwatch.schema import BACKLOG_COLUMNS

HORIZON_DAYS = 42      # requested within six weeks of the export day
MIN_AGE_DAYS = 14      # created at least two weeks before it

# Columns carried to the backlog report, each as the item's maximum.
_MAX_COLUMNS = [
    "product_line", "customer_id", "customer_name", "sales_document", "customer_ref",
    "item_no", "material", "material_text", "planner", "created_on", "requested_date",
    "confirmed_date", "order_qty",
]


def item_rollup(orders: DataFrame) -> DataFrame:
    """One row per (run_id, item_index): summed confirmation, column-wise maxima.

    ``max`` ignores null dates, so an item's confirmed_date is its latest real
    one and null only when no line is confirmed. Partial aggregation runs
    before the shuffle, so a run or item with many lines costs little.
    """
    keyed = orders if "item_index" in orders.columns else with_keys(orders)
    return keyed.groupBy("run_id", "item_index").agg(
        F.count(F.lit(1)).alias("lines"),
        F.max("order_qty").alias("order_qty"),
        F.sum("confirmed_qty").alias("confirmed_qty"),
        F.max("created_on").alias("created_on"),
        F.max("requested_date").alias("requested_date"),
        F.max("confirmed_date").alias("confirmed_date"),
        F.max("customer_name").alias("customer_name"),
        F.max("material").alias("material"),
    )


def shortfall_items(rollup: DataFrame) -> DataFrame:
    """Items whose summed confirmation falls short of the ordered quantity."""
    return (rollup.withColumn("not_confirmed", F.col("order_qty") - F.col("confirmed_qty"))
            .filter(F.col("not_confirmed") > 0)
            .select("run_id", "item_index", "order_qty", "confirmed_qty", "not_confirmed"))


def horizon(as_of: Column, horizon_days: int = HORIZON_DAYS,
            min_age_days: int = MIN_AGE_DAYS) -> Column:
    """Requested by as_of + horizon and created by as_of - min age, both inclusive.

    The test applies to rolled-up maxima; filtering lines first would change
    the sums.
    """
    return ((F.col("requested_date") <= F.date_add(as_of, horizon_days))
            & (F.col("created_on") <= F.date_sub(as_of, min_age_days)))


def horizon_filter(rollup: DataFrame, as_of: dt.date | str | Column | None = None,
                   horizon_days: int = HORIZON_DAYS, min_age_days: int = MIN_AGE_DAYS) -> DataFrame:
    """Shortfall items inside the horizon; ``as_of`` defaults to each run's day."""
    short = rollup.withColumn("not_confirmed", F.col("order_qty") - F.col("confirmed_qty"))
    return (short.filter((F.col("not_confirmed") > 0)
                         & horizon(as_date_column(as_of), horizon_days, min_age_days))
            .select("run_id", "item_index", "created_on", "requested_date", "not_confirmed"))


def backlog_rows(prepared: DataFrame, as_of: dt.date | str | Column | None = None,
                 horizon_days: int = HORIZON_DAYS, min_age_days: int = MIN_AGE_DAYS) -> DataFrame:
    """The backlog report of every run in ``prepared``, with run_id.

    All lines count, confirmed or not, delivered or not.
    """
    keyed = prepared if "item_index" in prepared.columns else with_keys(prepared)
    aggs = [F.max(c).alias(c) for c in _MAX_COLUMNS] + [F.sum("confirmed_qty").alias("_confirmed")]
    items = (keyed.groupBy("run_id", "item_index").agg(*aggs)
             .withColumn("not_confirmed", F.col("order_qty") - F.col("_confirmed")))
    kept = items.filter((F.col("not_confirmed") > 0)
                        & horizon(as_date_column(as_of), horizon_days, min_age_days))
    return kept.select("run_id", *BACKLOG_COLUMNS)


def unconfirmed_backlog(prepared: DataFrame, as_of: dt.date | str | Column | None = None,
                        horizon_days: int = HORIZON_DAYS,
                        min_age_days: int = MIN_AGE_DAYS) -> DataFrame:
    """The backlog report of one export's prepared lines (report columns only)."""
    return backlog_rows(prepared, as_of, horizon_days, min_age_days).select(*BACKLOG_COLUMNS)


def backlog_trend(runs: DataFrame, rollup: DataFrame, as_of=None) -> DataFrame:
    """Per export: items short of confirmation, items reported, quantity reported."""
    short = shortfall_items(rollup).groupBy("run_id").agg(F.count(F.lit(1)).alias("short_items"))
    reported = (horizon_filter(rollup, as_of).groupBy("run_id")
                .agg(F.count(F.lit(1)).alias("backlog_items"),
                     F.sum("not_confirmed").alias("backlog_qty")))
    return (runs.select("run_id").join(short, "run_id", "left").join(reported, "run_id", "left")
            .select("run_id",
                    F.coalesce("short_items", F.lit(0)).cast("bigint").alias("short_items"),
                    F.coalesce("backlog_items", F.lit(0)).cast("bigint").alias("backlog_items"),
                    F.coalesce("backlog_qty", F.lit(0)).cast("bigint").alias("backlog_qty")))


def backlog_by_product_line(backlog: DataFrame) -> DataFrame:
    """Backlog items, unconfirmed quantity and customers per run and product line."""
    return backlog.groupBy("run_id", "product_line").agg(
        F.count(F.lit(1)).alias("items"),
        F.sum("not_confirmed").alias("not_confirmed"),
        F.countDistinct("customer_id").alias("customers"),
    )


def key_account_backlog(backlog: DataFrame, accounts: DataFrame) -> DataFrame:
    """Backlog rows of active key accounts, matched on the exact customer name."""
    return (backlog.join(accounts, "customer_name", "inner")
            .select("run_id", "account_group", "customer_name", "sales_document", "item_no",
                    "requested_date", "not_confirmed"))


def backlog_turnover(backlog_keys: DataFrame, calendar: DataFrame) -> DataFrame:
    """Items entering, leaving and staying in the backlog between consecutive runs.

    ``backlog_keys`` holds (run_id, item_index); ``calendar`` holds (run_id,
    previous_run_id). The previous run's backlog is relabelled to the run
    after it and the two are compared with one full outer join on the item.
    """
    current = backlog_keys.select("run_id", "item_index", F.lit(True).alias("_now")).distinct()
    nxt = calendar.filter(F.col("previous_run_id").isNotNull()).select(
        F.col("previous_run_id").alias("_from"), F.col("run_id").alias("_to"))
    before = (backlog_keys.select("run_id", "item_index").distinct()
              .join(nxt, F.col("run_id") == F.col("_from"))
              .select(F.col("_to").alias("run_id"), "item_index", F.lit(True).alias("_before")))
    both = current.join(before, ["run_id", "item_index"], "full_outer")
    counts = both.groupBy("run_id").agg(
        F.count_if(F.col("_now") & F.col("_before").isNull()).alias("entered"),
        F.count_if(F.col("_before") & F.col("_now").isNull()).alias("left"),
        F.count_if(F.col("_now") & F.col("_before")).alias("stayed"),
    )
    return (calendar.filter(F.col("previous_run_id").isNotNull())
            .join(counts, "run_id", "left")
            .select("run_id", "previous_run_id",
                    *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c)
                      for c in ("entered", "left", "stayed")]))
