"""The daily job: everything the monitor does for one new export."""

from __future__ import annotations

import datetime as dt

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.functions.dates import run_day_of
from orderwatch.operators import backlog as bl
from orderwatch.operators import exceptions as ex
from orderwatch.operators import prepare as pr
from orderwatch.operators.focus import active_accounts
from orderwatch.plans.storage import lasting_dir
from orderwatch.plans.tracker import advance_rows, seed_legacy, tracked_from_prepared
from orderwatch.sources import legacy as lg
from orderwatch.sources import tables as tb
from orderwatch.sources.history_store import NOTHING, HistoryStore

SUMMARY_SCHEMA = ("run_id long, snapshot_date date, part_delivered_lines long, forgotten_lines long, "
                  "tracked_lines long, short_items long, backlog_items long, history_rows long")


def run_export(spark: SparkSession, lines: DataFrame, stock: DataFrame, accounts: DataFrame,
               run_id: int, store: HistoryStore, backlog_path: str, quarantine_path: str,
               summary_path: str, weekday: str = "Thu", legacy: DataFrame | None = None) -> DataFrame:
    """Prepares one export, counts exceptions, advances the tracker, rewrites
    the backlog and records the run; returns the run's summary row.

    A material listed twice in the run's stock fails the run before anything
    is written. ``legacy`` rows open an empty store. Rerunning the same export against the same store replaces the
    same history partition (the rerun reads the partition before it) and
    rewrites the same backlog, so it gives the same row and tables.
    """
    run = F.col("run_id") == run_id
    lines, stock = lines.filter(run), stock.filter(run)
    pr.require_unique_stock(stock, run_id)
    if legacy is not None:
        seed_legacy(store, legacy)

    complete = pr.complete_rows(lines)
    pr.quarantined_lines(complete).write.mode("overwrite").parquet(f"{quarantine_path}/run_id={run_id}")

    # The export's lines feed the exceptions, the tracker and the backlog:
    # prepare them once for the whole job.
    prepared = pr.prepared_lines(lines, stock).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        counts = ex.delivery_exceptions(prepared).first()
        day = counts.snapshot_date if counts else None
        # First the backlog: if overwriting it fails, the history hasn't moved on.
        bl.unconfirmed_backlog(prepared).write.mode("overwrite").parquet(backlog_path)
        if day is not None:
            tracked = tracked_from_prepared(prepared)
            rows = advance_rows(tracked, store.previous(day), run_day_of(run_id),
                                active_accounts(accounts), day, weekday)
            history_rows = store.write(rows, day, run_id)
        else:
            store.record(run_id, None, None, 0, NOTHING)
            history_rows = 0

        short = bl.shortfall_items(bl.item_rollup(prepared)).count()
    finally:
        prepared.unpersist()
    reported = spark.read.parquet(backlog_path).count()

    summary = (run_id, day,
               counts.part_delivered_lines if counts else 0,
               counts.forgotten_lines if counts else 0,
               counts.tracked_lines if counts else 0,
               short, reported, history_rows)
    row = spark.createDataFrame([summary], SUMMARY_SCHEMA)
    (row.drop("run_id").withColumn("recorded_at", F.lit(dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)))
     .coalesce(1).write.mode("overwrite").parquet(f"{summary_path}/run_id={run_id}"))
    return row


def fulfilment_run(spark: SparkSession, folder: str, run_id: int | None = None,
                   store_path: str | None = None) -> DataFrame:
    """The daily job for one export (default the earliest). Its history store
    starts from the legacy sheet and lasts: each export continues the runs before
    it, also when ``folder`` has gained exports meanwhile."""
    run = tb.first_run_id(spark, folder) if run_id is None else run_id
    store = HistoryStore(spark, store_path or f"{lasting_dir(spark, folder)}/daily/history")
    out = store.path.rsplit("/", 1)[0]
    return run_export(spark, tb.order_lines(spark, folder), tb.stock_levels(spark, folder),
                      tb.key_accounts(spark, folder), run, store,
                      backlog_path=f"{out}/backlog", quarantine_path=f"{out}/quarantine",
                      summary_path=f"{out}/runs", legacy=lg.legacy_history_import(tb.tracker_sheets(spark, folder)))
