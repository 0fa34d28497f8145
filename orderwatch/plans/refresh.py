"""Brings stored order lines and backlogs up to date with lines that arrived late."""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.operators import backlog as bl
from orderwatch.operators import prepare as pr
from orderwatch.plans import sql
from orderwatch.plans.layers import of_runs, write_conformed
from orderwatch.plans.orders import HORIZON_FILTER_SQL
from orderwatch.plans.storage import job_dir
from orderwatch.sources import tables as tb
from orderwatch.sources.parts import Parts, row_sums

SINCE_DAYS = 7  # before the newest export: when the last refresh was, by default
BACKLOG = "run_id long, item_index string, created_on date, requested_date date, not_confirmed long"


def refresh_exports(spark: SparkSession, lines: DataFrame, path: str) -> Parts:
    """The tables ``lines``, ``quarantine`` and ``backlog`` under ``path``, by export,
    as ``lines`` give them. Exports whose rows are what they were are not written
    again; ``built`` names the others."""
    parts = Parts(spark, path, "run_id")

    def build(runs: list[int], load: str) -> None:
        rows = of_runs(lines, runs)
        write_conformed(rows, parts.path, load)
        like = pr.with_keys(pr.conform_types(lines)).schema
        orders = pr.sales_orders(spark.read.schema(like).parquet(f"{parts.path}/lines/{load}"))
        items = bl.horizon_filter(bl.item_rollup(orders)).hint("rebalance", "run_id")
        items.write.mode("overwrite").partitionBy("run_id").parquet(f"{parts.path}/backlog/{load}")

    parts.refresh({r.run_id: f"{r['rows']}:{r.hashes}" for r in row_sums(lines, "run_id").collect()}, build)
    return parts


def backlogs(parts: Parts) -> DataFrame:
    """The unconfirmed quantity in each export's stored backlog."""
    items = parts.read("backlog", parts.spark.createDataFrame([], BACKLOG).schema)
    return items.groupBy("run_id").agg(F.sum("not_confirmed").alias("q"))


def incremental_refresh(spark: SparkSession, folder: str, since: dt.datetime | None = None, path: str | None = None) -> DataFrame:
    """What a refresh changes in a store that was last refreshed at ``since``: new
    rows, and the backlog before and after, of every export.

    The store is first brought to what had arrived by then. Loads are never
    overwritten, so both states can be read afterwards.
    """
    lines = tb.order_lines(spark, folder)
    if since is None:
        since = tb.export_runs(spark, folder).select(F.max("exported_at") - F.expr(f"INTERVAL {SINCE_DAYS} DAYS")).first()[0]
    target = path or f"{job_dir(spark, folder)}/refresh-{uuid.uuid4().hex[:8]}"
    moment = F.lit(since).cast(lines.schema["loaded_at"].dataType)
    before = backlogs(refresh_exports(spark, lines.where(F.col("loaded_at") <= moment), target))
    after = backlogs(refresh_exports(spark, lines, target))
    runs = lines.groupBy("run_id").agg(F.count("*").alias("rows"), F.count_if(F.col("loaded_at") > moment).alias("new_rows"))
    status = F.when(F.col("new_rows") == F.col("rows"), "new").when(F.col("new_rows") > 0, "changed").otherwise("unchanged")
    zero = F.lit(0).cast("bigint")
    return (runs.join(before.withColumnRenamed("q", "before"), "run_id", "left").join(after.withColumnRenamed("q", "after"), "run_id", "left")
            .select("run_id", status.alias("status"), "new_rows", F.coalesce("before", zero).alias("backlog_before"),
                    F.coalesce("after", zero).alias("backlog_after")))


_SINCE = f"(SELECT max(exported_at) - INTERVAL {SINCE_DAYS} DAY FROM export_runs)"
_BACKLOGS = f"SELECT run_id, CAST(sum(not_confirmed) AS BIGINT) AS q FROM ({HORIZON_FILTER_SQL}) h GROUP BY run_id"
INCREMENTAL_REFRESH_SQL = f"""
WITH r AS (SELECT run_id, count(*) AS n, count(*) FILTER (WHERE loaded_at > {_SINCE}) AS new_rows FROM order_lines GROUP BY run_id),
a AS ({_BACKLOGS}),
b AS ({_BACKLOGS.replace(sql.COMPLETE_ROWS, f"{sql.COMPLETE_ROWS} AND loaded_at <= {_SINCE}")})
SELECT run_id, CASE WHEN new_rows = n THEN 'new' WHEN new_rows > 0 THEN 'changed' ELSE 'unchanged' END AS status, new_rows,
       coalesce(b.q, 0) AS backlog_before, coalesce(a.q, 0) AS backlog_after
FROM r LEFT JOIN a USING (run_id) LEFT JOIN b USING (run_id)
"""
