"""How far promised days can be trusted."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import run_day


def promise_accuracy(orders: DataFrame, newest: DataFrame) -> DataFrame:
    """Per number of weeks ahead: promises, and how many were kept, beaten or missed.

    An item's promise in an export is its latest confirmed day there; the last
    one is the outcome that earlier ones are measured by. Items in the newest
    export (``newest``: one row with its ``run_id``) are still open and don't
    count. Lines are reduced to one row per item and export before the window.
    """
    promises = orders.groupBy("item_index", "run_id").agg(F.max("confirmed_date").alias("promise"))
    item = Window.partitionBy("item_index")
    promised_in = F.when(F.col("promise").isNotNull(), F.col("run_id"))
    closed = promises.select(
        "run_id", "promise", F.max("run_id").over(item).alias("last_seen"),
        F.max(promised_in).over(item).alias("last_promised"),
        F.max_by("promise", promised_in).over(item).alias("outcome"),
    ).join(newest.select(F.col("run_id").alias("last_seen")), "last_seen", "left_anti")
    shift = F.datediff("outcome", "promise")
    return (closed.filter("promise IS NOT NULL AND run_id < last_promised")
            .groupBy(F.floor(F.datediff("promise", run_day()) / 7).alias("weeks_ahead"))
            .agg(F.count(F.lit(1)).alias("promises"), F.count_if(shift == 0).alias("kept"),
                 F.count_if(shift < 0).alias("earlier"), F.count_if(shift > 0).alias("later"),
                 F.avg(shift).alias("mean_shift_days")))


def missed_key_account_lines(orders: DataFrame, accounts: DataFrame) -> DataFrame:
    """Spellings of key accounts' names that matching by exact name misses.

    Lines are counted per customer and spelling first, so the joins see one
    row per spelling, however many lines a customer has.
    """
    active = accounts.filter("active")
    spellings = orders.groupBy("customer_id", "customer_name").agg(
        F.count(F.lit(1)).alias("lines"), F.min("run_id").alias("first_run_id"),
        F.max("run_id").alias("last_run_id"))
    return (spellings.join(active.select("customer_id"), "customer_id", "left_semi")
            .join(active.select("customer_name"), "customer_name", "left_anti")
            .select("customer_id", "customer_name", "lines", "first_run_id", "last_run_id"))
