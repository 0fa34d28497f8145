"""Jobs over the order exports: preparation, backlog and exceptions.

Jobs without a ``run_id`` parameter report every export at once, keyed by
run_id; jobs with one report a single export (by default the earliest export
whose stock sheet passes the uniqueness check).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.dates import run_day
from orderwatch.operators import backlog as bl
from orderwatch.operators import exceptions as ex
from orderwatch.operators import prepare as pr
from orderwatch.operators import focus as fo
from orderwatch.operators.lookup import bounded_broadcast
from orderwatch.plans import layers, sql
from orderwatch.plans.storage import job_dir
from orderwatch.sources import tables as tb


# -- shared inputs -----------------------------------------------------------------

def conformed_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Complete, typed lines of all runs and categories (the conformed layer)."""
    return layers.conformed(spark, folder)


def sales_order_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed sales-order lines of all runs, keyed; stock plays no part."""
    return layers.sales_orders(spark, folder)


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Prepared lines of every run whose stock sheet passes the check."""
    return layers.prepared(spark, folder)


def calendar(spark: SparkSession, folder: str) -> DataFrame:
    """(run_id, previous_run_id) of the export calendar, in run order."""
    ids = tb.run_ids(tb.export_runs(spark, folder))
    return spark.createDataFrame(list(zip(ids, [None] + ids[:-1])),
                                 "run_id long, previous_run_id long")


def _run(spark: SparkSession, folder: str, run_id: int | None) -> int:
    return tb.first_run_id(spark, folder) if run_id is None else run_id


# -- preparation ---------------------------------------------------------------------

def complete_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Order lines with a value in every export column, all runs."""
    return pr.complete_rows(tb.order_lines(spark, folder))


COMPLETE_ROWS_SQL = sql.COMPLETE_ROWS


def conform_types(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines with typed dates. Lines with a bad date are written
    aside, with the failing column, when the conformed layer is built
    (``layers.quarantine_table``)."""
    return layers.conformed(spark, folder)


CONFORM_TYPES_SQL = sql.CONFORMED


def order_keys(spark: SparkSession, folder: str) -> DataFrame:
    return pr.order_keys(conformed_lines(spark, folder))


ORDER_KEYS_SQL = f"""
SELECT run_id, sales_document || '_' || item_no AS item_index,
       sales_document || '_' || material AS so_mat_index, count(*) AS lines
FROM ({sql.CONFORMED}) c GROUP BY ALL
"""


def category_filter(spark: SparkSession, folder: str) -> DataFrame:
    return pr.category_filter(conformed_lines(spark, folder))


CATEGORY_FILTER_SQL = f"""
SELECT run_id, doc_category, count(*) AS lines, coalesce(doc_category = 'Order', false) AS kept
FROM ({sql.CONFORMED}) c GROUP BY run_id, doc_category
"""


def stock_projection(spark: SparkSession, folder: str) -> DataFrame:
    return pr.stock_projection(tb.stock_levels(spark, folder))


STOCK_PROJECTION_SQL = sql.STOCK_PROJECTION


def stock_uniqueness_check(spark: SparkSession, folder: str) -> DataFrame:
    return pr.stock_duplicates(pr.stock_projection(tb.stock_levels(spark, folder)))


STOCK_UNIQUENESS_CHECK_SQL = sql.STOCK_DUPLICATES


def orders_with_stock(spark: SparkSession, folder: str) -> DataFrame:
    return pr.orders_with_stock(conformed_lines(spark, folder), tb.stock_levels(spark, folder)).select(
        "run_id", "sales_document", "item_no", "material", "confirmed_date", "confirmed_qty",
        "total_stock")


ORDERS_WITH_STOCK_SQL = f"""
SELECT run_id, sales_document, item_no, material, confirmed_date, confirmed_qty, total_stock
FROM ({sql.PREPARED}) p
"""


def prepare_orders(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One export's prepared lines; fails when its stock lists a material twice."""
    run = _run(spark, folder, run_id)
    return layers.prepared_run(spark, folder, run)


PREPARE_ORDERS_SQL = f"""
SELECT run_id, item_index, so_mat_index, sales_document, item_no, material, material_text,
       customer_id, customer_name, customer_ref, product_line, planner, lead_time, created_on,
       requested_date, confirmed_date, order_qty, confirmed_qty, delivered_qty, total_stock
FROM ({sql.PREPARED}) p WHERE run_id = {sql.FIRST_RUN}
"""


# -- backlog ---------------------------------------------------------------------------

def item_rollup(spark: SparkSession, folder: str) -> DataFrame:
    return bl.item_rollup(sales_order_lines(spark, folder))


ITEM_ROLLUP_SQL = f"""
SELECT run_id, item_index, count(*) AS lines, max(order_qty) AS order_qty,
       CAST(sum(confirmed_qty) AS BIGINT) AS confirmed_qty, max(created_on) AS created_on,
       max(requested_date) AS requested_date, max(confirmed_date) AS confirmed_date,
       max(customer_name) AS customer_name, max(material) AS material
FROM ({sql.ORDERS}) o GROUP BY run_id, item_index
"""


def shortfall_items(spark: SparkSession, folder: str) -> DataFrame:
    return bl.shortfall_items(item_rollup(spark, folder))


SHORTFALL_ITEMS_SQL = f"""
SELECT run_id, item_index, order_qty, confirmed_qty, order_qty - confirmed_qty AS not_confirmed
FROM ({ITEM_ROLLUP_SQL}) r WHERE order_qty - confirmed_qty > 0
"""


def horizon_filter(spark: SparkSession, folder: str) -> DataFrame:
    return bl.horizon_filter(item_rollup(spark, folder))


HORIZON_FILTER_SQL = f"""
SELECT run_id, item_index, created_on, requested_date, order_qty - confirmed_qty AS not_confirmed
FROM ({ITEM_ROLLUP_SQL}) r
WHERE order_qty - confirmed_qty > 0
  AND requested_date <= {sql.run_day()} + INTERVAL 42 DAY
  AND created_on <= {sql.run_day()} - INTERVAL 14 DAY
"""


def backlog_trend(spark: SparkSession, folder: str) -> DataFrame:
    return bl.backlog_trend(tb.export_runs(spark, folder), item_rollup(spark, folder))


BACKLOG_TREND_SQL = f"""
SELECT e.run_id,
       coalesce((SELECT count(*) FROM ({SHORTFALL_ITEMS_SQL}) s WHERE s.run_id = e.run_id), 0) AS short_items,
       coalesce((SELECT count(*) FROM ({HORIZON_FILTER_SQL}) h WHERE h.run_id = e.run_id), 0) AS backlog_items,
       coalesce((SELECT CAST(sum(not_confirmed) AS BIGINT) FROM ({HORIZON_FILTER_SQL}) h
                 WHERE h.run_id = e.run_id), 0) AS backlog_qty
FROM export_runs e
"""


def backlog_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Backlog rows of every run (stock plays no part), with run_id."""
    return bl.backlog_rows(sales_order_lines(spark, folder))


_BACKLOG_ROWS_TEMPLATE = f"""
WITH i AS (
  SELECT run_id, item_index, max(product_line) AS product_line, max(customer_id) AS customer_id,
         max(customer_name) AS customer_name, max(sales_document) AS sales_document,
         max(customer_ref) AS customer_ref, max(item_no) AS item_no, max(material) AS material,
         max(material_text) AS material_text, max(planner) AS planner, max(created_on) AS created_on,
         max(requested_date) AS requested_date, max(confirmed_date) AS confirmed_date,
         max(order_qty) AS order_qty, max(order_qty) - sum(confirmed_qty) AS not_confirmed
  FROM ({{base}}) o GROUP BY run_id, item_index)
SELECT run_id, product_line, customer_id, customer_name, sales_document, customer_ref, item_no,
       material, material_text, planner, created_on, requested_date, confirmed_date, order_qty,
       CAST(not_confirmed AS BIGINT) AS not_confirmed
FROM i WHERE not_confirmed > 0
  AND requested_date <= {sql.run_day()} + INTERVAL 42 DAY
  AND created_on <= {sql.run_day()} - INTERVAL 14 DAY
"""


def backlog_by_product_line(spark: SparkSession, folder: str) -> DataFrame:
    return bl.backlog_by_product_line(backlog_rows(spark, folder))


BACKLOG_BY_PRODUCT_LINE_SQL = f"""
SELECT run_id, product_line, count(*) AS items, CAST(sum(not_confirmed) AS BIGINT) AS not_confirmed,
       count(DISTINCT customer_id) AS customers
FROM ({_BACKLOG_ROWS_TEMPLATE.replace('{base}', sql.ORDERS)}) b GROUP BY run_id, product_line
"""


def key_account_backlog(spark: SparkSession, folder: str) -> DataFrame:
    accounts = bounded_broadcast(fo.active_accounts(tb.key_accounts(spark, folder)))
    return bl.key_account_backlog(backlog_rows(spark, folder), accounts)


KEY_ACCOUNT_BACKLOG_SQL = f"""
SELECT b.run_id, k.account_group, b.customer_name, b.sales_document, b.item_no, b.requested_date,
       b.not_confirmed
FROM ({_BACKLOG_ROWS_TEMPLATE.replace('{base}', sql.ORDERS)}) b
JOIN key_accounts k ON k.customer_name = b.customer_name AND k.active
"""


def backlog_turnover(spark: SparkSession, folder: str) -> DataFrame:
    keys = bl.horizon_filter(item_rollup(spark, folder)).select("run_id", "item_index")
    return bl.backlog_turnover(keys, calendar(spark, folder))


BACKLOG_TURNOVER_SQL = f"""
WITH h AS (SELECT DISTINCT run_id, item_index FROM ({HORIZON_FILTER_SQL}) x),
c AS (SELECT run_id, lag(run_id) OVER (ORDER BY run_id) AS previous_run_id FROM export_runs)
SELECT c.run_id, c.previous_run_id,
  (SELECT count(*) FROM h WHERE h.run_id = c.run_id
     AND item_index NOT IN (SELECT item_index FROM h p WHERE p.run_id = c.previous_run_id)) AS entered,
  (SELECT count(*) FROM h p WHERE p.run_id = c.previous_run_id
     AND item_index NOT IN (SELECT item_index FROM h WHERE h.run_id = c.run_id)) AS "left",
  (SELECT count(*) FROM h WHERE h.run_id = c.run_id
     AND item_index IN (SELECT item_index FROM h p WHERE p.run_id = c.previous_run_id)) AS stayed
FROM c WHERE c.previous_run_id IS NOT NULL
"""


def unconfirmed_backlog(spark: SparkSession, folder: str, run_id: int | None = None,
                        target: str | None = None) -> DataFrame:
    """One export's backlog report, also written (overwritten) to ``target``
    even when no item qualifies."""
    run = _run(spark, folder, run_id)
    lines = layers.prepared_run(spark, folder, run)
    report = bl.unconfirmed_backlog(lines)
    out = target or f"{job_dir(spark, folder)}/backlog"
    report.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out)


UNCONFIRMED_BACKLOG_SQL = f"""
SELECT product_line, customer_id, customer_name, sales_document, customer_ref, item_no, material,
       material_text, planner, created_on, requested_date, confirmed_date, order_qty, not_confirmed
FROM ({_BACKLOG_ROWS_TEMPLATE.replace('{base}', sql.PREPARED)}) b WHERE run_id = {sql.FIRST_RUN}
"""


# -- exceptions ------------------------------------------------------------------------

def snapshot_anchors(spark: SparkSession, folder: str) -> DataFrame:
    return ex.snapshot_anchors(sales_order_lines(spark, folder))


SNAPSHOT_ANCHORS_SQL = f"""
SELECT run_id, max(first_anchor) AS first_anchor, max(snapshot_date) AS snapshot_date,
       'Confirmation_' || strftime(max(snapshot_date), '%Y.%m.%d') AS label
FROM ({sql.CLASSIFIED_ORDERS}) c GROUP BY run_id
"""


def part_delivered(spark: SparkSession, folder: str) -> DataFrame:
    return ex.part_delivered(sales_order_lines(spark, folder))


PART_DELIVERED_SQL = f"""
SELECT run_id, item_index, confirmed_date, confirmed_qty, order_qty, delivered_qty
FROM ({sql.CLASSIFIED_ORDERS}) c WHERE part_delivered
"""


def tracked_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ex.tracked_lines(prepared(spark, folder))


TRACKED_LINES_SQL = sql.TRACKED


def forgotten_lines(spark: SparkSession, folder: str) -> DataFrame:
    return ex.forgotten_lines(prepared(spark, folder))


FORGOTTEN_LINES_SQL = f"""
SELECT run_id, item_index, customer_name, confirmed_date, confirmed_qty, order_qty
FROM ({sql.CLASSIFIED_PREPARED}) c WHERE forgotten
"""


def forgotten_preview(spark: SparkSession, folder: str) -> DataFrame:
    return ex.forgotten_preview(ex.forgotten_lines(prepared(spark, folder)))


# Which of two lines tied on item and date fills a rank is open, so the
# reference leaves confirmed_qty out of the comparison.
FORGOTTEN_PREVIEW_SQL = f"""
SELECT run_id, rank, item_index, confirmed_date FROM (
  SELECT run_id, item_index, confirmed_date,
         CAST(row_number() OVER (PARTITION BY run_id ORDER BY item_index, confirmed_date) AS INTEGER) AS rank
  FROM ({FORGOTTEN_LINES_SQL}) f) r WHERE rank <= 5
"""


def delivery_exceptions(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One export's anchors and exception counts; one row even without lines."""
    run = _run(spark, folder, run_id)
    lines = layers.prepared_run(spark, folder, run)
    counts = ex.delivery_exceptions(lines)
    one = spark.createDataFrame([(run,)], "run_id long")
    return one.join(counts, "run_id", "left").select(
        "run_id", "first_anchor", "snapshot_date",
        *[F.coalesce(c, F.lit(0)).cast("bigint").alias(c) for c in
          ("confirmed_lines", "part_delivered_lines", "tracked_lines", "forgotten_lines")])


DELIVERY_EXCEPTIONS_SQL = f"""
SELECT run_id, max(first_anchor) AS first_anchor, max(snapshot_date) AS snapshot_date,
       count(*) FILTER (WHERE confirmed) AS confirmed_lines,
       count(*) FILTER (WHERE part_delivered) AS part_delivered_lines,
       count(*) FILTER (WHERE tracked) AS tracked_lines,
       count(*) FILTER (WHERE forgotten) AS forgotten_lines
FROM ({sql.CLASSIFIED_PREPARED}) c WHERE run_id = {sql.FIRST_RUN} GROUP BY run_id
"""


def exceptions_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    return ex.exceptions_by_customer(prepared(spark, folder))


EXCEPTIONS_BY_CUSTOMER_SQL = f"""
SELECT run_id, customer_id, max(customer_name) AS customer_name,
       count(*) FILTER (WHERE part_delivered) AS part_delivered_lines,
       count(*) FILTER (WHERE forgotten) AS forgotten_lines
FROM ({sql.CLASSIFIED_PREPARED}) c WHERE part_delivered OR forgotten GROUP BY run_id, customer_id
"""


def overdue_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Tracked lines of all passing runs with overdue/next_delivery flags."""
    return fo.overdue_flags(ex.tracked_lines(prepared(spark, folder)))


def overdue_flags(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_lines(spark, folder).select(
        "run_id", "item_index", "token", "requested_date", "confirmed_date", "overdue",
        "next_delivery")


OVERDUE_FLAGS_SQL = f"""
SELECT run_id, item_index, token, requested_date, confirmed_date,
       confirmed_date > {sql.delivery_day('requested_date')} AS overdue,
       confirmed_date = {sql.delivery_day(sql.run_day())} AS next_delivery
FROM ({sql.TRACKED}) t
"""


def customer_overdue_summary(spark: SparkSession, folder: str) -> DataFrame:
    return overdue_lines(spark, folder).groupBy("run_id", "customer_name").agg(
        F.count(F.lit(1)).alias("tracked_lines"),
        F.count_if("overdue").alias("overdue_lines"),
        F.count_if("next_delivery").alias("next_delivery_lines"))


CUSTOMER_OVERDUE_SUMMARY_SQL = f"""
SELECT run_id, customer_name, count(*) AS tracked_lines,
       count(*) FILTER (WHERE confirmed_date > {sql.delivery_day('requested_date')}) AS overdue_lines,
       count(*) FILTER (WHERE confirmed_date = {sql.delivery_day(sql.run_day())}) AS next_delivery_lines
FROM ({sql.TRACKED}) t GROUP BY run_id, customer_name
"""


def token_encode(spark: SparkSession, folder: str) -> DataFrame:
    return (ex.tracked_lines(prepared(spark, folder))
            .groupBy("run_id", "item_index", "token").agg(F.count(F.lit(1)).alias("lines")))


TOKEN_ENCODE_SQL = f"""
SELECT run_id, item_index, token, count(*) AS lines FROM ({sql.TRACKED}) t GROUP BY ALL
"""


def delivery_day(spark: SparkSession, folder: str) -> DataFrame:
    """Every requested day of the exports and every run day, rolled to Thursday."""
    from orderwatch.functions.dates import delivery_day as roll
    requested = conformed_lines(spark, folder).select(F.col("requested_date").alias("day"))
    days = tb.export_runs(spark, folder).select(run_day().alias("day"))
    return (requested.unionByName(days).filter(F.col("day").isNotNull()).distinct()
            .withColumn("delivery_day", roll("day")))


DELIVERY_DAY_SQL = f"""
SELECT day, {sql.delivery_day('day')} AS delivery_day FROM (
  SELECT requested_date AS day FROM ({sql.CONFORMED}) c
  UNION SELECT {sql.run_day()} AS day FROM export_runs) d
WHERE day IS NOT NULL
"""


# -- planning reports ------------------------------------------------------------------

def stock_cover(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and material: tracked lines, the open quantity of their items,
    the stock on hand and the quantity stock cannot cover. Stock is compared,
    never allocated to lines.

    Every schedule line repeats its item's ordered quantity, so an item counts
    it once, less the deliveries of all its lines.
    """
    items = ex.classify_lines(prepared(spark, folder)).groupBy("run_id", "material", "item_index").agg(
        F.count_if("tracked").alias("tracked_lines"), F.max("total_stock").alias("total_stock"),
        F.greatest(F.max("order_qty") - F.sum("delivered_qty"), F.lit(0)).alias("open_qty"))
    per_material = items.filter("tracked_lines > 0").groupBy("run_id", "material").agg(
        F.sum("tracked_lines").alias("tracked_lines"), F.sum("open_qty").alias("open_qty"),
        F.max("total_stock").alias("total_stock"))
    return per_material.withColumn(
        "uncovered_qty",
        F.greatest(F.col("open_qty") - F.greatest(F.coalesce("total_stock", F.lit(0)), F.lit(0)), F.lit(0))
        .cast("bigint"))


STOCK_COVER_SQL = f"""
WITH i AS (
  SELECT run_id, material, item_index, count(*) FILTER (WHERE tracked) AS lines, max(total_stock) AS stock,
         greatest(max(order_qty) - sum(delivered_qty), 0) AS open_qty
  FROM ({sql.CLASSIFIED_PREPARED}) c GROUP BY ALL)
SELECT run_id, material, CAST(sum(lines) AS BIGINT) AS tracked_lines, CAST(sum(open_qty) AS BIGINT) AS open_qty,
       max(stock) AS total_stock,
       CAST(greatest(sum(open_qty) - greatest(coalesce(max(stock), 0), 0), 0) AS BIGINT) AS uncovered_qty
FROM i WHERE lines > 0 GROUP BY run_id, material
"""

# Age bands of backlog items, in whole weeks between creation and the export day.
AGE_BANDS = [(2, 4, "2-3 weeks"), (4, 8, "4-7 weeks"), (8, 13, "8-12 weeks"), (13, None, "13+ weeks")]


def backlog_aging(spark: SparkSession, folder: str) -> DataFrame:
    """Per export and age band: backlog items and their unconfirmed quantity."""
    weeks = F.floor(F.datediff(run_day(), F.col("created_on")) / 7)
    band = None
    for low, high, name in AGE_BANDS:
        test = weeks >= low if high is None else (weeks >= low) & (weeks < high)
        band = F.when(test, F.lit(name)) if band is None else band.when(test, F.lit(name))
    return (backlog_rows(spark, folder).withColumn("age_band", band)
            .groupBy("run_id", "age_band")
            .agg(F.count(F.lit(1)).alias("items"), F.sum("not_confirmed").alias("not_confirmed")))


BACKLOG_AGING_SQL = f"""
WITH b AS ({_BACKLOG_ROWS_TEMPLATE.replace('{base}', sql.ORDERS)}),
w AS (SELECT *, floor(datediff('day', created_on, {sql.run_day()}) / 7) AS weeks FROM b)
SELECT run_id, CASE WHEN weeks >= 2 AND weeks < 4 THEN '2-3 weeks' WHEN weeks >= 4 AND weeks < 8 THEN '4-7 weeks'
                    WHEN weeks >= 8 AND weeks < 13 THEN '8-12 weeks' WHEN weeks >= 13 THEN '13+ weeks' END AS age_band,
       count(*) AS items, CAST(sum(not_confirmed) AS BIGINT) AS not_confirmed
FROM w GROUP BY ALL
"""
