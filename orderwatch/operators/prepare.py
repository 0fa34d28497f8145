"""From raw export lines to typed, keyed sales-order lines with their stock.

Every function keeps ``run_id``, so one job prepares any number of exports at
once and later steps group by ``(run_id, ...)``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.dates import parse_export_date
from orderwatch.schema import CONFORMED_COLUMNS, EXPORT_COLUMNS, PREPARED_COLUMNS

# The document category of sales orders; compared exactly.
SALES_ORDER = "Order"
# Raw confirmed_date of a line that has no confirmation yet.
NOT_CONFIRMED = "#"


class DuplicateStockError(ValueError):
    """A material is listed twice in one export's stock sheet."""


def no_nulls(columns: list[str]) -> Column:
    return reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in columns])


def complete_rows(lines: DataFrame) -> DataFrame:
    """Lines with a value in all 21 export columns; any gap drops the line.

    This runs on the raw text, before '#' becomes a null confirmation date.
    """
    return lines.filter(no_nulls(EXPORT_COLUMNS))


def with_date_checks(complete: DataFrame) -> DataFrame:
    """Adds the typed dates and ``quarantine_reason``, the first bad date column."""
    created = parse_export_date("created_on")
    requested = parse_export_date("requested_date")
    confirmed = parse_export_date("confirmed_date")
    reason = (
        F.when(created.isNull(), F.lit("created_on"))
        .when(requested.isNull(), F.lit("requested_date"))
        .when((F.col("confirmed_date") != NOT_CONFIRMED) & confirmed.isNull(),
              F.lit("confirmed_date"))
    )
    return complete.select(
        "*",
        created.alias("_created_on"), requested.alias("_requested_date"),
        confirmed.alias("_confirmed_date"), reason.alias("quarantine_reason"),
    )


def conformed_from_checked(checked: DataFrame) -> DataFrame:
    """The lines of ``with_date_checks`` output that passed, typed."""
    return checked.filter(F.col("quarantine_reason").isNull()).select(*[
        F.col(f"_{c}").alias(c) if c in ("created_on", "requested_date", "confirmed_date") else F.col(c)
        for c in CONFORMED_COLUMNS
    ])


def quarantined_from_checked(checked: DataFrame, columns: list[str]) -> DataFrame:
    """The lines of ``with_date_checks`` output that failed, as they came, with the reason."""
    return checked.filter(F.col("quarantine_reason").isNotNull()).select(*columns, "quarantine_reason")


def conform_types(complete: DataFrame) -> DataFrame:
    """Complete lines with typed dates; '#' becomes a null confirmation date.

    Lines with an invalid date are left out (see ``quarantined_lines``).
    """
    return conformed_from_checked(with_date_checks(complete))


def quarantined_lines(complete: DataFrame) -> DataFrame:
    """Complete lines held back for an invalid date, with the failing column."""
    return quarantined_from_checked(with_date_checks(complete), complete.columns)


def with_keys(lines: DataFrame) -> DataFrame:
    """Adds the item key and the document-material key (plain concatenation)."""
    return lines.withColumns({
        "item_index": F.concat("sales_document", F.lit("_"), "item_no"),
        "so_mat_index": F.concat("sales_document", F.lit("_"), "material"),
    })


def order_keys(conformed: DataFrame) -> DataFrame:
    """Distinct ``(run_id, item_index, so_mat_index)`` with their line counts."""
    return (with_keys(conformed)
            .groupBy("run_id", "item_index", "so_mat_index")
            .agg(F.count(F.lit(1)).alias("lines")))


def sales_orders(conformed: DataFrame) -> DataFrame:
    """Only sales orders: doc_category exactly 'Order'."""
    return conformed.filter(F.col("doc_category") == SALES_ORDER)


def category_filter(conformed: DataFrame) -> DataFrame:
    """What each document category contributes per run, and whether it is kept."""
    return (conformed.groupBy("run_id", "doc_category")
            .agg(F.count(F.lit(1)).alias("lines"))
            .withColumn("kept", F.coalesce(F.col("doc_category") == SALES_ORDER, F.lit(False))))


def stock_projection(stock: DataFrame) -> DataFrame:
    """Complete stock rows reduced to the lookup: run, material, stock level."""
    return stock.filter(no_nulls(stock.columns)).select("run_id", "material", "total_stock")


def stock_duplicates(projection: DataFrame) -> DataFrame:
    """Materials listed more than once in one run's stock sheet."""
    return (projection.groupBy("run_id", "material")
            .agg(F.count(F.lit(1)).alias("rows"), F.min("total_stock").alias("min_stock"),
                 F.max("total_stock").alias("max_stock"))
            .filter(F.col("rows") > 1))


def failing_runs(projection: DataFrame) -> DataFrame:
    """Run ids whose stock sheet fails the uniqueness check."""
    return stock_duplicates(projection).select("run_id").distinct()


def passing(df: DataFrame, projection: DataFrame) -> DataFrame:
    """Rows of runs whose stock sheet lists every material at most once.

    The failing runs, at most one row per export, are sent to every task, so the
    rows stay where they are.
    """
    return df.join(F.broadcast(failing_runs(projection)), "run_id", "left_anti")


def attach_stock(orders: DataFrame, projection: DataFrame) -> DataFrame:
    """Left join of lines to their run's stock level on the exact material text.

    The caller guarantees one stock row per (run, material), so the join never
    multiplies lines. AQE turns it into a broadcast join when the stock side
    is small and splits a skewed material when it is not. Grouping tells Spark that
    the keys are unique: it then leaves the join out where no stock level is used.
    """
    levels = projection.groupBy("run_id", "material").agg(F.max("total_stock").alias("total_stock"))
    return orders.join(levels, ["run_id", "material"], "left")


def orders_with_stock(conformed: DataFrame, stock: DataFrame) -> DataFrame:
    """Sales-order lines of passing runs with their run's stock level."""
    projection = stock_projection(stock)
    orders = passing(sales_orders(conformed), projection)
    return attach_stock(orders, projection)


def prepared_lines(lines: DataFrame, stock: DataFrame) -> DataFrame:
    """Complete, typed, keyed sales-order lines of every passing run, with stock."""
    conformed = conform_types(complete_rows(lines))
    joined = orders_with_stock(conformed, stock)
    return with_keys(joined).select(*PREPARED_COLUMNS)


def require_unique_stock(stock: DataFrame, run_id: int) -> None:
    """Fails the job when the run's stock sheet lists a material twice."""
    dups = stock_duplicates(stock_projection(stock.filter(F.col("run_id") == run_id)))
    bad = dups.limit(5).collect()
    if bad:
        names = ", ".join(r.material for r in bad)
        raise DuplicateStockError(f"run {run_id}: materials listed twice in stock: {names}")


def prepare_orders(lines: DataFrame, stock: DataFrame, run_id: int) -> DataFrame:
    """One export's prepared lines; fails if its stock lists a material twice."""
    require_unique_stock(stock, run_id)
    run = F.col("run_id") == run_id
    return prepared_lines(lines.filter(run), stock.filter(run))
