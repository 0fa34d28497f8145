"""The conformed layer: raw export lines checked and typed once, read by every report.

Completeness needs every export column and typing parses three dates per
line, so doing it inside each report would re-read and re-parse the raw
table for every branch of every plan. Instead the conformed lines (all
document categories, with their item keys) are written once, next to the lines
held back for a bad date, and reports read the compact typed table. A new export
adds files of its own and leaves the others alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators import prepare as pr
from orderwatch.plans.storage import lasting_dir
from orderwatch.schema import CONFORMED_COLUMNS
from orderwatch.sources import tables as tb
from orderwatch.sources.parts import Parts


def of_runs(rows: DataFrame, runs: list[int]) -> DataFrame:
    return rows.where(F.col("run_id").isin(runs))


def spread(rows: DataFrame) -> DataFrame:
    """Rows of a source that few tasks can read, such as a single small file, dealt out
    to all cores; rows of a larger one stay where they are."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    return rows if 2 * rows.rdd.getNumPartitions() > cores else rows.repartition(cores)


def write_conformed(lines: DataFrame, target: str, load: str) -> None:
    """Writes conformed lines (with keys) and quarantined lines as a load of the
    tables under ``target``.

    Lines are written by the tasks that read them, in the order in which they come, so
    nothing is shuffled or sorted however large the exports are; the few quarantined
    lines are found by a second pass over the source.
    """
    complete = pr.complete_rows(spread(lines))
    for table, rows in (("lines", pr.with_keys(pr.conform_types(complete))), ("quarantine", pr.quarantined_lines(complete))):
        rows.write.mode("overwrite").parquet(f"{target}/{table}/{load}")


def conformed_parts(spark: SparkSession, folder: str) -> Parts:
    """The conformed layer, brought up to date with the exports in ``folder``: only
    new and changed exports are read and written."""
    parts = Parts(spark, f"{lasting_dir(spark, folder)}/conformed", "run_id")
    parts.refresh(parts.signatures(tb.table_path(folder, "order_lines")), lambda runs, load: write_conformed(
        of_runs(tb.order_lines(spark, folder), runs), parts.path, load))
    return parts


def conformed_table(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed order lines of every export: CONFORMED_COLUMNS plus item keys."""
    like = pr.with_keys(pr.conform_types(tb.order_lines(spark, folder)))
    return conformed_parts(spark, folder).read("lines", like.schema)


def quarantine_table(spark: SparkSession, folder: str) -> DataFrame:
    """Complete lines held back for a bad date, with the failing column."""
    like = pr.quarantined_lines(tb.order_lines(spark, folder))
    return conformed_parts(spark, folder).read("quarantine", like.schema)


def conformed(spark: SparkSession, folder: str) -> DataFrame:
    return conformed_table(spark, folder).select(*CONFORMED_COLUMNS)


def sales_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Conformed sales-order lines (doc_category exactly 'Order'), keyed."""
    return conformed_table(spark, folder).filter(F.col("doc_category") == pr.SALES_ORDER)


def prepared(spark: SparkSession, folder: str) -> DataFrame:
    """Sales-order lines of every run passing the stock check, with stock."""
    from orderwatch.schema import PREPARED_COLUMNS
    projection = pr.stock_projection(tb.stock_levels(spark, folder))
    orders = pr.passing(sales_orders(spark, folder), projection)
    return pr.attach_stock(orders, projection).select(*PREPARED_COLUMNS)


def prepared_run(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """One export's prepared lines; fails when its stock lists a material twice."""
    pr.require_unique_stock(tb.stock_levels(spark, folder), run_id)
    return prepared(spark, folder).filter(F.col("run_id") == run_id)
