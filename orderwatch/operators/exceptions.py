"""Delivery exceptions and the tracked set.

Two anchor days stand in for an export's day. The first anchor is the latest
creation day among confirmed lines; a confirmed line with deliveries that was
due by then is *part-delivered* and leaves tracking. The second anchor, the
snapshot date, is the latest creation day among the remaining (*tracked*)
lines; a tracked line with nothing delivered that was due before it is
*forgotten* (confirmed but never collected) and stays tracked.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import snapshot_label
from orderwatch.functions.tokens import encode_token, open_quantity
from orderwatch.operators.prepare import with_keys
from orderwatch.schema import TRACKED_COLUMNS

PREVIEW_ROWS = 5


def anchors(orders: DataFrame) -> DataFrame:
    """Per run with lines: ``first_anchor`` and ``snapshot_date``.

    One pass over the lines reduces them to a row per run and creation day,
    which tells whether lines created that day are confirmed and whether any
    of them stays tracked; both anchors are taken from these few rows.
    """
    delivered = F.coalesce(F.col("delivered_qty") > 0, F.lit(False))
    days = orders.groupBy("run_id", "created_on").agg(
        F.max("confirmed_date").isNotNull().alias("confirmed"),
        F.max(F.when(~delivered, F.col("confirmed_date"))).isNotNull().alias("untouched"),
        F.max(F.when(delivered, F.col("confirmed_date"))).alias("delivered_until"))
    first = F.max(F.when(F.col("confirmed"), F.col("created_on"))).over(Window.partitionBy("run_id"))
    tracked = F.col("untouched") | (F.col("delivered_until") > F.col("first_anchor"))
    return (days.withColumn("first_anchor", first).groupBy("run_id")
            .agg(F.max("first_anchor").alias("first_anchor"),
                 F.max(F.when(tracked, F.col("created_on"))).alias("snapshot_date")))


def snapshot_anchors(orders: DataFrame) -> DataFrame:
    """Per run with lines: first anchor, snapshot date and the snapshot's label."""
    return anchors(orders).withColumn("label", snapshot_label("snapshot_date"))


def classify_lines(orders: DataFrame) -> DataFrame:
    """Lines with both anchors and the flags confirmed, part_delivered, tracked, forgotten.

    The anchors are one row per run, so the join never multiplies lines. They are
    sent to every task: brought together by run, a task would hold whole exports.
    """
    confirmed = F.col("confirmed_date").isNotNull()
    delivered = confirmed & (F.col("delivered_qty") > 0) & (F.col("confirmed_date") <= F.col("first_anchor"))
    return (orders.join(F.broadcast(anchors(orders)), "run_id", "left")
            .withColumn("confirmed", confirmed)
            .withColumn("part_delivered", F.coalesce(delivered, F.lit(False)))
            .withColumn("tracked", F.col("confirmed") & ~F.col("part_delivered"))
            .withColumn("forgotten", F.col("tracked") & (F.col("delivered_qty") == 0)
                        & (F.col("confirmed_date") < F.col("snapshot_date"))))


def part_delivered(orders: DataFrame) -> DataFrame:
    """Lines partly delivered by their run's first anchor; twins give two rows."""
    keyed = orders if "item_index" in orders.columns else with_keys(orders)
    return classify_lines(keyed).filter("part_delivered").select(
        "run_id", "item_index", "confirmed_date", "confirmed_qty", "order_qty", "delivered_qty")


def tracked_lines(prepared: DataFrame) -> DataFrame:
    """Confirmed lines that are not part-delivered, with open quantity and token."""
    return (classify_lines(prepared).filter("tracked")
            .withColumn("open_qty", open_quantity())
            .withColumn("token", encode_token())
            .select("run_id", *TRACKED_COLUMNS))


def forgotten_lines(prepared: DataFrame) -> DataFrame:
    """Tracked lines with nothing delivered, due before the snapshot date."""
    return (classify_lines(prepared).filter("forgotten")
            .select("run_id", "item_index", "customer_name", "confirmed_date",
                    "confirmed_qty", "order_qty"))


def forgotten_preview(forgotten: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first forgotten lines of each run by item key (as text), then date.

    A top-k per run: the window is partitioned by run, and Spark keeps only
    the first ``rows`` of each partition while sorting. The lines are dealt out to
    tasks of limited size first, because each sorts all that it has.
    """
    w = Window.partitionBy("run_id").orderBy("item_index", "confirmed_date")
    return (forgotten.select("run_id", "item_index", "confirmed_date", "confirmed_qty").hint("rebalance")
            .withColumn("rank", F.row_number().over(w))
            .filter(F.col("rank") <= rows)
            .select("run_id", "rank", "item_index", "confirmed_date", "confirmed_qty"))


def delivery_exceptions(prepared: DataFrame) -> DataFrame:
    """Per run: both anchors and the counts of confirmed, part-delivered,
    tracked and forgotten lines (twins count twice)."""
    lines = classify_lines(prepared)
    return lines.groupBy("run_id").agg(
        F.max("first_anchor").alias("first_anchor"),
        F.max("snapshot_date").alias("snapshot_date"),
        F.count_if("confirmed").alias("confirmed_lines"),
        F.count_if("part_delivered").alias("part_delivered_lines"),
        F.count_if("tracked").alias("tracked_lines"),
        F.count_if("forgotten").alias("forgotten_lines"),
    )


def exceptions_by_customer(prepared: DataFrame) -> DataFrame:
    """Part-delivered and forgotten lines per run and customer.

    Lines are counted per spelling of the name first: Spark sorts what it takes the
    greatest text of, and so it sorts a few spellings, not the lines.
    """
    lines = classify_lines(prepared).filter(F.col("part_delivered") | F.col("forgotten"))
    spellings = lines.groupBy("run_id", "customer_id", "customer_name").agg(
        F.count_if("part_delivered").alias("part_delivered_lines"), F.count_if("forgotten").alias("forgotten_lines"))
    return spellings.groupBy("run_id", "customer_id").agg(
        F.max("customer_name").alias("customer_name"),
        F.sum("part_delivered_lines").alias("part_delivered_lines"),
        F.sum("forgotten_lines").alias("forgotten_lines"),
    )
