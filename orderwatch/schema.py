"""Column lists and schemas shared by the jobs."""

from pyspark.sql import types as T

# The 21 columns of an open-order export, as the order_lines table names them.
EXPORT_COLUMNS = [
    "sales_document", "item_no", "doc_category", "material", "material_text",
    "customer_id", "customer_name", "customer_ref", "product_line", "planner",
    "product_hierarchy", "product_hierarchy_text", "plant", "created_on",
    "requested_date", "confirmed_date", "order_qty", "confirmed_qty",
    "delivered_qty", "order_value", "lead_time",
]

# Export columns the monitor never uses after the completeness check.
UNUSED_COLUMNS = ["product_hierarchy", "product_hierarchy_text", "plant", "order_value"]

# Columns of a conformed order line.
CONFORMED_COLUMNS = [
    "run_id", "sales_document", "item_no", "doc_category", "material", "material_text",
    "customer_id", "customer_name", "customer_ref", "product_line", "planner",
    "created_on", "requested_date", "confirmed_date", "order_qty", "confirmed_qty",
    "delivered_qty", "lead_time", "loaded_at",
]

# Columns of a prepared (typed, keyed, stock-joined) sales-order line.
PREPARED_COLUMNS = [
    "run_id", "item_index", "so_mat_index", "sales_document", "item_no", "material",
    "material_text", "customer_id", "customer_name", "customer_ref", "product_line",
    "planner", "lead_time", "created_on", "requested_date", "confirmed_date",
    "order_qty", "confirmed_qty", "delivered_qty", "total_stock",
]

# Columns of a tracked line: what the tracker keeps of a confirmed line.
TRACKED_COLUMNS = [
    "item_index", "so_mat_index", "product_line", "customer_name", "requested_date",
    "confirmed_date", "confirmed_qty", "total_stock", "open_qty", "token",
]

# Columns of the unconfirmed-backlog report.
BACKLOG_COLUMNS = [
    "product_line", "customer_id", "customer_name", "sales_document", "customer_ref",
    "item_no", "material", "material_text", "planner", "created_on", "requested_date",
    "confirmed_date", "order_qty", "not_confirmed",
]

TRAIL_TYPE = T.ArrayType(T.StructType([
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("token", T.StringType()),
]))

# One row of the delivery-tracker history; snapshot_date partitions the store.
HISTORY_SCHEMA = T.StructType([
    T.StructField("item_index", T.StringType()),
    T.StructField("so_mat_index", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("confirmed_date", T.DateType()),
    T.StructField("confirmed_qty", T.LongType()),
    T.StructField("total_stock", T.LongType()),
    T.StructField("open_qty", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("focus", T.StringType()),
    T.StructField("changed", T.BooleanType()),
    T.StructField("improved", T.BooleanType()),
    T.StructField("overdue", T.BooleanType()),
    T.StructField("trail", TRAIL_TYPE),
    T.StructField("snapshot_date", T.DateType()),
])

HISTORY_COLUMNS = [f.name for f in HISTORY_SCHEMA.fields]
