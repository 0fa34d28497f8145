"""Small hand-built inputs for the tests."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

from orderwatch.schema import HISTORY_SCHEMA

D = dt.date

TRACKED_DDL = ("item_index string, so_mat_index string, product_line string, customer_name string, "
               "requested_date date, confirmed_date date, confirmed_qty long, total_stock long, "
               "open_qty long, token string")

PREPARED_DDL = ("run_id long, item_index string, so_mat_index string, sales_document string, "
                "item_no string, material string, material_text string, customer_id string, "
                "customer_name string, customer_ref string, product_line string, planner string, "
                "lead_time string, created_on date, requested_date date, confirmed_date date, "
                "order_qty long, confirmed_qty long, delivered_qty long, total_stock long")

ORDER_LINE_DDL = ("run_id long, sales_document string, item_no string, doc_category string, "
                  "material string, material_text string, customer_id string, customer_name string, "
                  "customer_ref string, product_line string, planner string, product_hierarchy string, "
                  "product_hierarchy_text string, plant string, created_on string, requested_date string, "
                  "confirmed_date string, order_qty long, confirmed_qty long, delivered_qty long, "
                  "order_value double, lead_time string, loaded_at timestamp_ntz")


def token(day: dt.date, qty: int, open_qty: int) -> str:
    return f"{day:%Y.%m.%d}_{qty}/{open_qty}"


def tracked(spark, item: str, lines, customer="ACME", requested=D(2023, 8, 10), stock=5):
    """Tracked lines of one item from (date, qty, open) triples."""
    rows = [(item, item + "_M", "10", customer, requested, d, q, stock, o, token(d, q, o))
            for d, q, o in lines]
    return spark.createDataFrame(rows, TRACKED_DDL)


def previous(spark, item: str, tokens, day=D(2023, 8, 11)):
    """Previous-snapshot rows of one item from token texts."""
    rows = [(item, None, None, None, None, None, None, None, None, t, "", False, True, False, [], day)
            for t in tokens]
    return spark.createDataFrame(rows, HISTORY_SCHEMA)


def empty_history(spark):
    return spark.createDataFrame([], HISTORY_SCHEMA)


def prepared_line(run_id=2023081801, item="0001_10", created=D(2023, 8, 4), requested=D(2023, 9, 29),
                  confirmed=D(2023, 8, 31), order_qty=10, confirmed_qty=4, delivered_qty=0,
                  customer="ACME", stock=5):
    doc, no = item.split("_")
    return (run_id, item, f"{doc}_M1", doc, no, "M1", "text", "C1", customer, "ref", "10", "P1",
            "14", created, requested, confirmed, order_qty, confirmed_qty, delivered_qty, stock)


SCHEMA_TRAIL = T.ArrayType(T.StructType([T.StructField("snapshot_date", T.DateType()),
                                         T.StructField("token", T.StringType())]))
