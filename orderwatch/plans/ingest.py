"""Jobs over raw workbook cells: headers, order and stock ingest, per-workbook backlog."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwatch.functions.dates import file_day, parse_export_date
from orderwatch.functions.numbers import DIGITS_PATTERN, digits_number
from orderwatch.operators import backlog as bl
from orderwatch.operators.prepare import NOT_CONFIRMED, SALES_ORDER, no_nulls, with_keys
from orderwatch.plans import sql
from orderwatch.plans.storage import job_dir, lasting_dir
from orderwatch.schema import BACKLOG_COLUMNS, EXPORT_COLUMNS
from orderwatch.sources import sheets as sh
from orderwatch.sources import tables as tb
from orderwatch.sources.parts import Parts


def header_normalise(spark: SparkSession, folder: str) -> DataFrame:
    return sh.header_cells(tb.sheet_rows(spark, folder))


def header_promotion(spark: SparkSession, folder: str) -> DataFrame:
    return sh.header_promotion(tb.sheet_rows(spark, folder))


def ingest_workbooks(spark: SparkSession, folder: str, target: str, lines: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``lines`` of every workbook's sheets, kept under ``target`` by workbook: only
    new and changed workbooks are read and written."""
    rows = tb.sheet_rows(spark, folder)
    parts = Parts(spark, target, "file_name", T.StringType())

    def build(files: list[str], load: str) -> None:
        new = lines(rows.where(F.col("file_name").isin(files)))
        new.write.mode("overwrite").partitionBy("file_name").parquet(f"{parts.path}/lines/{load}")

    parts.refresh(parts.signatures(tb.table_path(folder, "sheet_rows")), build)
    return parts.read("lines", lines(rows).schema)


def export_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Order-sheet rows of every workbook as one order-line table (text values)."""
    table = ingest_workbooks(spark, folder, target or f"{lasting_dir(spark, folder)}/ingested-orders", sh.order_sheet_lines)
    return table.select("file_name", "row_no", *sh.INGESTED_ORDER_COLUMNS)


def stock_sheet_ingest(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """Stock-sheet rows of every workbook as a typed stock table."""
    table = ingest_workbooks(spark, folder, target or f"{lasting_dir(spark, folder)}/ingested-stock", sh.stock_sheet_lines)
    return table.select("file_name", "row_no", "material", "material_text", "total_stock",
                        "valuation_class")


QUANTITY_COLUMNS = ("order_qty", "confirmed_qty", "delivered_qty")


def typed_orders(ingested: DataFrame, *workbook: str) -> tuple[DataFrame, DataFrame]:
    """(typed sales-order lines, quarantined rows) from ingested order lines.

    Rows with a gap are dropped; rows with an invalid date or a quantity that
    is not digits only are quarantined with the failing column. ``workbook``
    names the columns that tell where a line came from.
    """
    complete = ingested.filter(no_nulls(EXPORT_COLUMNS))
    created, requested = parse_export_date("created_on"), parse_export_date("requested_date")
    confirmed = parse_export_date("confirmed_date")
    reason = (F.when(created.isNull(), F.lit("created_on"))
              .when(requested.isNull(), F.lit("requested_date"))
              .when((F.col("confirmed_date") != NOT_CONFIRMED) & confirmed.isNull(), F.lit("confirmed_date")))
    for q in QUANTITY_COLUMNS:
        reason = reason.when(~F.col(q).rlike(DIGITS_PATTERN), F.lit(q))
    checked = complete.withColumn("quarantine_reason", reason)
    quarantined = checked.filter(F.col("quarantine_reason").isNotNull())
    typed = checked.filter(F.col("quarantine_reason").isNull()).select(
        *workbook, *[c for c in EXPORT_COLUMNS if c not in ("created_on", "requested_date", "confirmed_date")
                       and c not in QUANTITY_COLUMNS],
        created.alias("created_on"), requested.alias("requested_date"), confirmed.alias("confirmed_date"),
        *[digits_number(q).alias(q) for q in QUANTITY_COLUMNS])
    return with_keys(typed.filter(F.col("doc_category") == SALES_ORDER)), quarantined


def workbook_backlog(ingested: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(backlog rows per workbook, quarantined rows) from ingested order lines.
    The backlog test uses the day written in the file name."""
    orders, quarantined = typed_orders(ingested, "file_name")
    # Group per workbook: the file plays the role of the export run.
    rows = bl.backlog_rows(orders.withColumn("run_id", F.col("file_name")),
                           as_of=file_day("run_id"))
    return rows.withColumnRenamed("run_id", "file_name"), quarantined


def sheet_backlog(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The unconfirmed backlog of each workbook, written one partition per file."""
    base = target or f"{job_dir(spark, folder)}/sheet-backlog"
    backlog, quarantined = workbook_backlog(export_ingest(spark, folder))
    quarantined.write.mode("overwrite").partitionBy("file_name").parquet(f"{base}/quarantine")
    backlog.write.mode("overwrite").partitionBy("file_name").parquet(f"{base}/reports")
    return spark.read.schema(backlog.schema).parquet(f"{base}/reports").select("file_name", *BACKLOG_COLUMNS)


def failing_columns(lines: DataFrame, quantities: tuple[str, ...] = ()) -> DataFrame:
    """One row per line and export column that holds it back: file_name, run_id,
    row_no, sales_document, item_no, failing_column and the text found there."""
    def fails(name: str) -> Column:
        value = F.col(name)
        wrong = value.isNull()
        if name in ("created_on", "requested_date"):
            wrong = wrong | parse_export_date(name).isNull()
        elif name == "confirmed_date":
            wrong = wrong | ((value != NOT_CONFIRMED) & parse_export_date(name).isNull())
        elif name in quantities:
            wrong = wrong | ~value.rlike(DIGITS_PATTERN)
        return F.when(wrong, F.struct(F.lit(name).alias("failing_column"), value.cast("string").alias("value")))

    found = F.array_compact(F.array(*[fails(name) for name in EXPORT_COLUMNS]))
    return lines.select("file_name", F.col("run_id").cast("bigint").alias("run_id"),
                        F.col("row_no").cast("bigint").alias("row_no"), "sales_document", "item_no",
                        F.inline(found))


def quarantine_report(spark: SparkSession, folder: str) -> DataFrame:
    """Every order line held back for a gap, a bad date or a bad quantity, from
    the order-line table and from raw workbooks, so planners can fix the export."""
    names = tb.export_runs(spark, folder).select("run_id", "file_name")
    lines = tb.order_lines(spark, folder).join(names, "run_id", "left").withColumn("row_no", F.lit(None))
    sheets = export_ingest(spark, folder).withColumn("run_id", F.lit(None))
    return failing_columns(lines).unionByName(failing_columns(sheets, QUANTITY_COLUMNS))


# -- reference SQL ---------------------------------------------------------------------

_WS = "[\\t\\n\\x0b\\x0c\\r\\x1c-\\x1f \\x85\\xa0\\x{1680}\\x{2000}-\\x{200a}\\x{2028}\\x{2029}\\x{202f}\\x{205f}\\x{3000}]"


def _norm(col: str) -> str:
    return (f"regexp_replace(regexp_replace({col}, '^{_WS}+|{_WS}+$', '', 'g'), "
            f"'{_WS}+', '_', 'g')")


_HEADER_ROW = ("CASE WHEN starts_with(sheet_name, 'orders_') THEN 2 "
               "WHEN starts_with(sheet_name, 'stock_') THEN 1 END")

HEADER_NORMALISE_SQL = f"""
SELECT file_name, sheet_name, CAST(p AS INTEGER) AS position, cells[p] AS raw,
       {_norm('cells[p]')} AS normalised
FROM sheet_rows, range(1, len(cells) + 1) r(p)
WHERE row_no = {_HEADER_ROW}
"""

HEADER_PROMOTION_SQL = f"""
WITH h AS ({HEADER_NORMALISE_SQL})
SELECT d.file_name, d.sheet_name, d.row_no, h.position, h.normalised AS header, d.cells[h.position] AS value
FROM sheet_rows d JOIN h ON d.file_name = h.file_name AND d.sheet_name = h.sheet_name
WHERE d.row_no > {_HEADER_ROW.replace('sheet_name', 'd.sheet_name')}
  AND h.position <= len(d.cells) AND h.normalised IS NOT NULL AND d.cells[h.position] IS NOT NULL
"""

_ORDER_PICKS = ",\n".join(
    f"(SELECT value FROM hp WHERE hp.file_name = d.file_name AND hp.sheet_name = d.sheet_name "
    f"AND hp.row_no = d.row_no AND hp.header = '{name}' ORDER BY position LIMIT 1) AS {col}"
    for name, col in sh.ORDER_HEADERS.items())

EXPORT_INGEST_SQL = f"""
WITH hp AS ({HEADER_PROMOTION_SQL})
SELECT d.file_name, d.row_no, {_ORDER_PICKS}
FROM sheet_rows d
WHERE starts_with(d.sheet_name, 'orders_') AND d.row_no > 2
  AND len(list_filter(d.cells, lambda x: x IS NOT NULL)) > 0
"""
del _ORDER_PICKS


def _stock_pick(name: str) -> str:
    return (f"(SELECT value FROM hp WHERE hp.file_name = d.file_name AND hp.sheet_name = d.sheet_name "
            f"AND hp.row_no = d.row_no AND hp.header = '{name}' ORDER BY position LIMIT 1)")


STOCK_SHEET_INGEST_SQL = f"""
WITH hp AS ({HEADER_PROMOTION_SQL})
SELECT d.file_name, d.row_no, {_stock_pick('Material')} AS material,
       {_stock_pick('Material_Description')} AS material_text,
       CASE WHEN regexp_full_match({_stock_pick('Total_Stock')}, '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim({_stock_pick('Total_Stock')}) AS BIGINT) END AS total_stock,
       {_stock_pick('Valuation_Class')} AS valuation_class
FROM sheet_rows d
WHERE starts_with(d.sheet_name, 'stock_') AND d.row_no > 1
  AND len(list_filter(d.cells, lambda x: x IS NOT NULL)) > 0
"""


_DIGITS = "'[0-9]+'"
_FILE_DAY = ("CAST(try_strptime(regexp_extract(file_name, '([0-9]{2}[.][0-9]{2}[.][0-9]{4})', 1), "
             "'%d.%m.%Y') AS DATE)")

SHEET_BACKLOG_SQL = f"""
WITH e AS ({EXPORT_INGEST_SQL}),
c AS (SELECT * FROM e WHERE {" AND ".join(f"{c} IS NOT NULL" for c in EXPORT_COLUMNS)}),
t AS (SELECT file_name, sales_document, item_no, doc_category, material, material_text, customer_id,
             customer_name, customer_ref, product_line, planner,
             {sql.parsed_date('created_on')} AS created_on,
             {sql.parsed_date('requested_date')} AS requested_date,
             CASE WHEN confirmed_date = '#' THEN NULL ELSE {sql.parsed_date('confirmed_date')} END AS confirmed_date,
             CAST(order_qty AS BIGINT) AS order_qty, CAST(confirmed_qty AS BIGINT) AS confirmed_qty
      FROM c
      WHERE {sql.parsed_date('created_on')} IS NOT NULL AND {sql.parsed_date('requested_date')} IS NOT NULL
        AND (confirmed_date = '#' OR {sql.parsed_date('confirmed_date')} IS NOT NULL)
        AND regexp_full_match(order_qty, {_DIGITS}) AND regexp_full_match(confirmed_qty, {_DIGITS})
        AND regexp_full_match(delivered_qty, {_DIGITS})),
i AS (SELECT file_name, sales_document || '_' || item_no AS item_index,
             max(product_line) AS product_line, max(customer_id) AS customer_id,
             max(customer_name) AS customer_name, max(sales_document) AS sales_document,
             max(customer_ref) AS customer_ref, max(item_no) AS item_no, max(material) AS material,
             max(material_text) AS material_text, max(planner) AS planner, max(created_on) AS created_on,
             max(requested_date) AS requested_date, max(confirmed_date) AS confirmed_date,
             max(order_qty) AS order_qty, CAST(max(order_qty) - sum(confirmed_qty) AS BIGINT) AS not_confirmed
      FROM t WHERE doc_category = 'Order' GROUP BY file_name, sales_document || '_' || item_no)
SELECT file_name, product_line, customer_id, customer_name, sales_document, customer_ref, item_no, material,
       material_text, planner, created_on, requested_date, confirmed_date, order_qty, not_confirmed
FROM i
WHERE not_confirmed > 0 AND requested_date <= {_FILE_DAY} + INTERVAL 42 DAY
  AND created_on <= {_FILE_DAY} - INTERVAL 14 DAY
"""
