"""Read the monitor's input tables from a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

TABLES = ("export_runs", "order_lines", "stock_levels", "key_accounts",
          "tracker_sheets", "sheet_rows")


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """One input table; Parquet keeps filter pushdown and column pruning."""
    return spark.read.parquet(table_path(folder, name))


def order_lines(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "order_lines")


def stock_levels(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "stock_levels")


def export_runs(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "export_runs")


def key_accounts(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "key_accounts")


def tracker_sheets(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "tracker_sheets")


def sheet_rows(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "sheet_rows")


def run_ids(runs: DataFrame) -> list[int]:
    """The export calendar as a sorted list of run ids.

    Run ids are job metadata (one per export workbook), so they may pass
    through the driver.
    """
    return [r.run_id for r in runs.select("run_id").distinct().orderBy("run_id").collect()]


def first_run_id(spark: SparkSession, folder: str) -> int:
    """The earliest export whose stock sheet lists every material at most once:
    the default run of the single-export jobs (a run failing the check cannot
    be reported)."""
    from orderwatch.operators.prepare import failing_runs, stock_projection
    bad = failing_runs(stock_projection(stock_levels(spark, folder)))
    runs = export_runs(spark, folder).select("run_id").join(bad, "run_id", "left_anti")
    return runs.agg(F.min("run_id")).first()[0]
