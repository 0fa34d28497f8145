"""The previous tool's last tracker sheet, taken over as the first snapshot.

Each sheet row holds its ``Confirmation_<yyyy.MM.dd>`` cells newest first, as
an array of (column, token) entries.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import label_date, parse_export_date
from orderwatch.functions.tokens import decode_token
from orderwatch.operators.lookup import bounded_broadcast
from orderwatch.schema import HISTORY_COLUMNS


def legacy_history_import(sheet: DataFrame) -> DataFrame:
    """One history row per sheet row, repeated rows kept.

    token is the newest cell (kept as written, even malformed); the trail is
    the older cells with a token, newest first; snapshot_date is the date of
    the newest cell's label.
    """
    entries = F.col("confirmations")
    older = F.filter(F.slice(entries, F.lit(2), F.greatest(F.size(entries), F.lit(0))), lambda e: e["token"].isNotNull())
    trail = F.transform(older, lambda e: F.struct(label_date(e["column"]).alias("snapshot_date"),
                                                  e["token"].alias("token")))
    return sheet.select(
        "item_index", "so_mat_index", "product_line", "customer_name",
        parse_export_date("requested_date").alias("requested_date"),
        parse_export_date("confirmed_date").alias("confirmed_date"),
        "confirmed_qty", "total_stock", "open_qty",
        F.get(entries, F.lit(0))["token"].alias("token"),
        "focus", "changed", "improved", "overdue",
        F.coalesce(trail, F.array().cast("array<struct<snapshot_date:date,token:string>>")).alias("trail"),
        label_date(F.get(entries, F.lit(0))["column"]).alias("snapshot_date"),
    ).select(*HISTORY_COLUMNS)


def legacy_history_trim(sheet: DataFrame, label: str | None = None) -> DataFrame:
    """Item key and token columns of the sheet, without empty or current columns.

    A column is dropped when its token is null in every row or its label is
    ``label``. The kept labels (one per sheet column) are joined to the
    sheet's cells; remaining cells are renumbered per sheet row with a
    window whose size is bounded by the sheet's column count.
    """
    rows = sheet.select("item_index", "confirmations").withColumn("_row", F.monotonically_increasing_id())
    cells = rows.select("_row", "item_index", F.posexplode("confirmations").alias("pos", "e")).select(
        "_row", "item_index", "pos", F.col("e.column").alias("column"), F.col("e.token").alias("token"))
    kept = cells.groupBy("column").agg(F.count("token").alias("n")).filter(F.col("n") > 0)
    if label is not None:
        kept = kept.filter(F.col("column") != label)
    remaining = cells.join(bounded_broadcast(kept.select("column")), "column", "inner")
    order = Window.partitionBy("_row").orderBy("pos")
    return remaining.select("item_index", F.row_number().over(order).cast("int").alias("position"),
                            "column", "token")


def token_decode(sheet: DataFrame) -> DataFrame:
    """Every sheet cell read back into promised day, confirmed and open quantity."""
    cells = sheet.select("item_index", F.posexplode("confirmations").alias("pos", "e"))
    decoded = decode_token("e.token")
    return cells.select(
        "item_index", (F.col("pos") + 1).cast("int").alias("position"),
        F.col("e.column").alias("column"), F.col("e.token").alias("token"),
        decoded["date"].alias("token_date"), decoded["qty"].alias("token_qty"),
        decoded["open"].alias("token_open"))
