"""Workbook cells to tables, on made-up sheets with awkward headers."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwatch.plans import ingest
from orderwatch.schema import EXPORT_COLUMNS
from orderwatch.sources import sheets

ORDER_HEADER = [" Sales  document ", "Sales\tDocument Item", "SD Document Category", "Material",
                "Material text", "Sold-To Party", "Sold-To Party text", "Customer Reference", "PL",
                "MRP Controller", "Created on", "Requested Date", "Confirmed\nDate", "Order Quantity",
                "Confirmed Quantity", "Delivery Quantity", "Standard Lead Time", "Product hierarchy",
                "Product hierarchy text", "Plant", "Order Value", "Comment"]


def order_row(doc, item, created, requested, confirmed, order_qty, confirmed_qty):
    return [doc, item, "Order", "M1", "text", "C1", "Buyer", "ref", "10", "P1", created, requested,
            confirmed, order_qty, confirmed_qty, "0", "14", "H", "HT", "Q1", "1.5", None]


def sheet(file_name, rows, reorder=False):
    header = list(ORDER_HEADER)
    body = [list(r) for r in rows]
    if reorder:
        header = header[::-1]
        body = [r[::-1] for r in body]
    out = [(file_name, "orders_Q1", 0, ["Order book"]), (file_name, "orders_Q1", 1, ["exported"]),
           (file_name, "orders_Q1", 2, header)]
    out += [(file_name, "orders_Q1", 3 + i, r) for i, r in enumerate(body)]
    out += [(file_name, "stock_Q1", 0, ["Stock"]),
            (file_name, "stock_Q1", 1, [" Material ", "Material  Description", "Total Stock", "Valuation Class"]),
            (file_name, "stock_Q1", 2, ["M1", "text", " 12 ", "3100"]),
            (file_name, "stock_Q1", 3, ["M2", "text", "1.5", "3100"]),
            (file_name, "stock_Q1", 4, [None, None, None, None])]
    return out


@pytest.fixture()
def folder(spark, tmp_path):
    # Made-up workbooks: the second has its columns in reverse order, and has
    # a fractional quantity and a date written dd.MM.yyyy.
    rows = (sheet("exports/Q1/book_01.08.2023.xlsx",
                  [order_row("0001", "10", "2023.07.01", "2023.08.20", "#", "10", "0"),
                   order_row("0001", "10", "2023.07.01", "2023.08.20", "2023.08.10", "10", "4")])
            + sheet("exports/Q1/book_02.08.2023.xlsx",
                    [order_row("0002", "10", "2023.07.01", "2023.08.20", "#", "5", "0"),
                     order_row("0003", "10", "2023.07.01", "20.08.2023", "#", "5", "0"),
                     order_row("0004", "10", "2023.07.01", "2023.08.20", "#", "2.5", "0")], reorder=True))
    path = str(tmp_path / "tables")
    spark.createDataFrame(rows, "file_name string, sheet_name string, row_no long, cells array<string>") \
        .write.parquet(f"{path}/sheet_rows.parquet")
    return path


def test_columns_are_found_by_header_whatever_the_order(spark, folder, tmp_path):
    lines = ingest.export_ingest(spark, folder, str(tmp_path / "orders"))
    got = {(r.file_name, r.sales_document, r.requested_date, r.order_qty) for r in lines.collect()}
    assert ("exports/Q1/book_02.08.2023.xlsx", "0003", "20.08.2023", "5") in got
    assert lines.count() == 5


def test_ingest_skips_workbooks_already_ingested(spark, folder, tmp_path):
    target = str(tmp_path / "orders")
    first = ingest.export_ingest(spark, folder, target).count()
    again = ingest.export_ingest(spark, folder, target).count()
    assert first == again == 5


def test_stock_levels_are_whole_numbers(spark, folder, tmp_path):
    stock = ingest.stock_sheet_ingest(spark, folder, str(tmp_path / "stock"))
    got = {(r.file_name[-15:], r.material, r.total_stock) for r in stock.collect()}
    assert ("01.08.2023.xlsx", "M1", 12) in got and ("01.08.2023.xlsx", "M2", None) in got
    assert stock.count() == 4


def test_workbook_backlog_quarantines_bad_rows(spark, folder, tmp_path):
    lines = ingest.export_ingest(spark, folder, str(tmp_path / "orders"))
    backlog, quarantined = ingest.workbook_backlog(lines)
    reasons = {r.sales_document: r.quarantine_reason for r in quarantined.collect()}
    assert reasons == {"0003": "requested_date", "0004": "order_qty"}
    got = {(r.file_name[-15:], r.sales_document, r.not_confirmed, r.confirmed_date) for r in backlog.collect()}
    assert got == {("01.08.2023.xlsx", "0001", 6, dt.date(2023, 8, 10)), ("02.08.2023.xlsx", "0002", 5, None)}


def test_failing_columns_lists_every_fault_of_a_line(spark):
    good = dict.fromkeys(EXPORT_COLUMNS, "1") | {
        "created_on": "2023.07.01", "requested_date": "2023.08.20", "confirmed_date": "#"}
    rows = [good, good | {"created_on": "01.07.2023", "planner": None}, good | {"order_qty": "1.5"},
            good | {"confirmed_date": "2023.02.30"}]
    columns = ["file_name", "run_id", "row_no", *EXPORT_COLUMNS]
    lines = spark.createDataFrame([("book", 1, i, *[r[c] for c in EXPORT_COLUMNS]) for i, r in enumerate(rows)],
                                  ", ".join(f"{c} {'int' if c in ('run_id', 'row_no') else 'string'}" for c in columns))
    got = {(r.row_no, r.failing_column, r.value)
           for r in ingest.failing_columns(lines, ingest.QUANTITY_COLUMNS).collect()}
    assert got == {(1, "created_on", "01.07.2023"), (1, "planner", None), (2, "order_qty", "1.5"),
                   (3, "confirmed_date", "2023.02.30")}


def test_backlog_of_workbooks_without_backlog_rows_is_empty(spark, tmp_path):
    # A made-up workbook whose only line is fully confirmed.
    rows = sheet("exports/Q1/book_01.08.2023.xlsx",
                 [order_row("0001", "10", "2023.07.01", "2023.08.20", "2023.08.20", "10", "10")])
    spark.createDataFrame(rows, "file_name string, sheet_name string, row_no int, cells array<string>").write.parquet(
        str(tmp_path / "sheet_rows.parquet"))
    assert ingest.sheet_backlog(spark, str(tmp_path)).collect() == []
