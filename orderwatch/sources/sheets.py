"""Raw workbook cells to named columns.

``sheet_rows`` holds one row per sheet row: (file_name, sheet_name, row_no,
cells). Order sheets have two title rows and the header on row 2; stock
sheets one title row and the header on row 1. Header text is normalised
(trimmed, white-space runs to '_') and then matched exactly, so the column
order may differ between files.

The header of each sheet becomes one array per (file, sheet) and is joined to
the sheet's data rows; cells are then picked by header position. Rows are
never exploded into cells and regrouped, so ingest costs one pass over the
rows plus a join with one small row per sheet.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.headers import normalise_header
from orderwatch.functions.numbers import whole_number

ORDER_SHEET_PREFIX = "orders_"
STOCK_SHEET_PREFIX = "stock_"
ORDER_HEADER_ROW = 2
STOCK_HEADER_ROW = 1

# Normalised order-sheet headers, in export order, and the column each fills.
ORDER_HEADERS = {
    "Sales_document": "sales_document",
    "Sales_Document_Item": "item_no",
    "SD_Document_Category": "doc_category",
    "Material": "material",
    "Material_text": "material_text",
    "Sold-To_Party": "customer_id",
    "Sold-To_Party_text": "customer_name",
    "Customer_Reference": "customer_ref",
    "PL": "product_line",
    "MRP_Controller": "planner",
    "Created_on": "created_on",
    "Requested_Date": "requested_date",
    "Confirmed_Date": "confirmed_date",
    "Order_Quantity": "order_qty",
    "Confirmed_Quantity": "confirmed_qty",
    "Delivery_Quantity": "delivered_qty",
    "Standard_Lead_Time": "lead_time",
    "Product_hierarchy": "product_hierarchy",
    "Product_hierarchy_text": "product_hierarchy_text",
    "Plant": "plant",
    "Order_Value": "order_value",
}

# Normalised stock-sheet headers and the column each fills.
STOCK_HEADERS = {
    "Material": "material",
    "Material_Description": "material_text",
    "Total_Stock": "total_stock",
    "Valuation_Class": "valuation_class",
}

# Output column order of ingested order lines.
INGESTED_ORDER_COLUMNS = [
    "sales_document", "item_no", "doc_category", "material", "material_text", "customer_id",
    "customer_name", "customer_ref", "product_line", "planner", "created_on", "requested_date",
    "confirmed_date", "order_qty", "confirmed_qty", "delivered_qty", "lead_time",
    "product_hierarchy", "product_hierarchy_text", "plant", "order_value",
]


def header_row_no(sheet_name: Column | str = "sheet_name") -> Column:
    """Header row of a sheet by its name; null for sheets of other kinds."""
    name = F.col(sheet_name) if isinstance(sheet_name, str) else sheet_name
    return (F.when(name.startswith(ORDER_SHEET_PREFIX), F.lit(ORDER_HEADER_ROW))
            .when(name.startswith(STOCK_SHEET_PREFIX), F.lit(STOCK_HEADER_ROW)))


def header_cells(rows: DataFrame) -> DataFrame:
    """Every header cell with its 1-based position, raw and normalised."""
    head = rows.filter(F.col("row_no") == header_row_no())
    return head.select("file_name", "sheet_name", F.posexplode("cells").alias("pos", "raw")).select(
        "file_name", "sheet_name", (F.col("pos") + 1).cast("int").alias("position"), "raw",
        normalise_header("raw").alias("normalised"))


def sheet_headers(rows: DataFrame) -> DataFrame:
    """One row per (file, sheet): the normalised header cells as an array."""
    head = rows.filter(F.col("row_no") == header_row_no())
    return head.select("file_name", "sheet_name",
                       F.transform("cells", normalise_header).alias("header"))


def data_rows(rows: DataFrame) -> DataFrame:
    """Rows after the header, each with its sheet's header array."""
    body = rows.filter(F.col("row_no") > header_row_no())
    return body.join(sheet_headers(rows), ["file_name", "sheet_name"], "inner")


def header_promotion(rows: DataFrame) -> DataFrame:
    """One row per data cell that has a value and a header: (..., header, value)."""
    cells = data_rows(rows).select(
        "file_name", "sheet_name", "row_no",
        F.posexplode(F.arrays_zip(F.col("header").alias("h"), F.col("cells").alias("c"))).alias("pos", "z"))
    return cells.filter(F.col("z.h").isNotNull() & F.col("z.c").isNotNull()).select(
        "file_name", "sheet_name", "row_no", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("z.h").alias("header"), F.col("z.c").alias("value"))


def pick(header: str) -> Column:
    """The cell under the first header equal to ``header``, or null."""
    pos = F.array_position("header", header)
    return F.when(pos > 0, F.try_element_at("cells", pos.cast("int")))


def has_value() -> Column:
    return F.exists("cells", lambda c: c.isNotNull())


def order_sheet_lines(rows: DataFrame) -> DataFrame:
    """Order-sheet data rows as text columns named after their headers."""
    sheets = rows.filter(F.col("sheet_name").startswith(ORDER_SHEET_PREFIX))
    body = data_rows(sheets).filter(has_value())
    by_column = {col: name for name, col in ORDER_HEADERS.items()}
    return body.select("file_name", "sheet_name", "row_no",
                       *[pick(by_column[c]).alias(c) for c in INGESTED_ORDER_COLUMNS])


def stock_sheet_lines(rows: DataFrame) -> DataFrame:
    """Stock-sheet data rows: material, description, stock level, valuation class."""
    sheets = rows.filter(F.col("sheet_name").startswith(STOCK_SHEET_PREFIX))
    body = data_rows(sheets).filter(has_value())
    return body.select(
        "file_name", "sheet_name", "row_no", pick("Material").alias("material"),
        pick("Material_Description").alias("material_text"),
        whole_number(pick("Total_Stock")).alias("total_stock"),
        pick("Valuation_Class").alias("valuation_class"))
