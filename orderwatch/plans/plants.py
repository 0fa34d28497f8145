"""Takes further plants into monitoring from their raw workbooks alone."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import file_day
from orderwatch.operators import prepare as pr
from orderwatch.plans.ingest import typed_orders
from orderwatch.plans.storage import job_dir
from orderwatch.plans.tracker import TrackerInputs, backfill
from orderwatch.schema import HISTORY_COLUMNS, PREPARED_COLUMNS
from orderwatch.sources import sheets as sh
from orderwatch.sources import tables as tb
from orderwatch.sources.history_store import HistoryStore

RUNS_A_DAY = 100  # run ids are the day as yyyymmdd times this, plus a number within the day


def sheet_plant() -> Column:
    """The plant in a sheet name such as ``orders_Q1``."""
    return F.regexp_extract("sheet_name", "(?s)^(?:orders|stock)_(.*)$", 1)


def workbook_runs(rows: DataFrame) -> DataFrame:
    """Each plant's workbooks in order: plant_code, file_name, run_id.

    ``run_id`` is null where the file name holds no readable day. There is one
    row per workbook, so numbering them by plant and day stays small.
    """
    books = (rows.filter(F.col("sheet_name").startswith(sh.ORDER_SHEET_PREFIX))
             .select(sheet_plant().alias("plant_code"), "file_name").distinct()
             .withColumn("_day", file_day("file_name")))
    number = F.row_number().over(Window.partitionBy("plant_code", "_day").orderBy("file_name"))
    day = F.date_format("_day", "yyyyMMdd").cast("bigint")
    return books.select("plant_code", "file_name", F.when(
        F.col("_day").isNotNull(), day * RUNS_A_DAY + F.when(number < RUNS_A_DAY, number).otherwise(
            F.raise_error(F.lit("a plant has 100 or more workbooks of one day")).cast("int"))).alias("run_id"))


def onboard(spark: SparkSession, rows: DataFrame, accounts: DataFrame, base: str) -> DataFrame:
    """Builds every plant's delivery tracker under ``base`` and returns all snapshots.

    Lines are typed once for all plants and written by plant, those with a bad
    date or quantity to ``quarantine``. Each plant then has its own history
    store, so no plant can influence another. ``workbooks`` tells what became
    of every workbook: written, without tracked lines, failed the stock check,
    or without a day in its name. ``base`` belongs to one state of ``rows``: a
    build that stopped goes on there, changed workbooks need a new folder.
    """
    keys = ["plant_code", "run_id"]
    runs = workbook_runs(rows)
    runs.write.mode("overwrite").parquet(f"{base}/runs")
    runs = spark.read.schema(runs.schema).parquet(f"{base}/runs")

    def of_runs(lines: DataFrame) -> DataFrame:
        return lines.withColumn("plant_code", sheet_plant()).join(
            runs.filter("run_id IS NOT NULL"), ["plant_code", "file_name"])

    orders, quarantined = typed_orders(sh.order_sheet_lines(rows), "file_name", "sheet_name")
    quarantined.write.mode("overwrite").parquet(f"{base}/quarantine")
    tables = {"orders": of_runs(orders), "stock": of_runs(sh.stock_sheet_lines(rows))}
    for name, table in tables.items():
        table.write.mode("overwrite").partitionBy("plant_code").parquet(f"{base}/{name}")
    read = {name: spark.read.schema(table.schema).parquet(f"{base}/{name}") for name, table in tables.items()}

    stores, outcomes = [], [runs.filter("run_id IS NULL").select(*keys, F.lit("no_day").alias("status"))]
    for plant in sorted(r.plant_code for r in runs.select("plant_code").distinct().collect()):
        own = F.col("plant_code") == plant
        stock = read["stock"].filter(own)
        listed = pr.stock_projection(stock)
        prepared = pr.attach_stock(pr.passing(read["orders"].filter(own), listed), listed).select(*PREPARED_COLUMNS)
        folder = f"{base}/trackers/{plant.encode().hex()}"
        books = tb.run_ids(runs.filter(own & F.col("run_id").isNotNull()))
        inputs = TrackerInputs(spark, f"{folder}/inputs", prepared, stock, accounts, lambda _, books=books: dict.fromkeys(books, ""))
        store = backfill(HistoryStore(spark, f"{folder}/history"), inputs)
        stores.append(store.read().select(F.lit(plant).alias("plant"), *HISTORY_COLUMNS))
        outcomes.append(store.log().select(F.lit(plant).alias("plant_code"), "run_id", "status"))
    reduce(DataFrame.unionByName, outcomes).write.mode("overwrite").parquet(f"{base}/workbooks")
    if not stores:
        return HistoryStore(spark, f"{base}/none").empty().select(F.lit("").alias("plant"), *HISTORY_COLUMNS)
    return reduce(DataFrame.unionByName, stores)


def plant_onboarding(spark: SparkSession, folder: str) -> DataFrame:
    """The tracker history of every plant that sends workbooks."""
    return onboard(spark, tb.sheet_rows(spark, folder), tb.key_accounts(spark, folder),
                   f"{job_dir(spark, folder)}/plants")
