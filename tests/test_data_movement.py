"""Which rows the plans bring together: tables with one row per export go to the
lines, never the lines to them, because an export can be large."""

import datetime as dt
import re
from functools import reduce

import pytest

from orderwatch.operators import exceptions as ex
from orderwatch.operators import movements as mv
from orderwatch.operators.fold import fold_items
from orderwatch.operators.prepare import passing, stock_projection
from orderwatch.operators.slip import examples
from orderwatch.plans import history, layers, tracker
from orderwatch.plans.orders import calendar
from orderwatch.schema import HISTORY_SCHEMA
from orderwatch.sources import tables as tb
from orderwatch.sources.history_store import HistoryStore
from tests import synthetic


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("moved"))
    synthetic.write_folder(spark, path)
    return path


@pytest.fixture
def plan(spark):
    """Physical plans as they are for tables too large to be broadcast unasked."""
    name = "spark.sql.autoBroadcastJoinThreshold"
    before = spark.conf.get(name)
    spark.conf.set(name, "-1")
    yield lambda df: df._jdf.queryExecution().executedPlan().toString()
    spark.conf.set(name, before)


def shuffled_jobs(spark, name, work):
    """How many of the jobs that ``work`` runs read what another stage shuffled."""
    spark.sparkContext.setJobGroup(name, name)
    work()
    tracker = spark.sparkContext.statusTracker()
    return sum(len(tracker.getJobInfo(job).stageIds) > 1 for job in tracker.getJobIdsForGroup(name))


def test_the_fold_joins_only_earlier_rows_by_item(spark, folder, plan):
    steps = spark.createDataFrame([], "run_id long, snapshot_date date, source long, last_use long")
    stored = spark.createDataFrame([], "run_id long, item_index string, snapshot_date date, token string, "
                                       "trail array<struct<snapshot_date:date,token:string>>")
    tracked = spark.createDataFrame([], tracker.TRACKED_SCHEMA)
    assert plan(fold_items(tracked, steps, stored)).count("SortMergeJoin") == 1


def test_the_fold_carries_no_snapshots_from_export_to_export_as_copies(spark, plan):
    steps = spark.createDataFrame([], "run_id long, snapshot_date date, source long")
    stored = spark.createDataFrame([], "run_id long, item_index string, snapshot_date date, token string, "
                                       "trail array<struct<snapshot_date:date,token:string>>")
    folded = plan(fold_items(spark.createDataFrame([], tracker.TRACKED_SCHEMA), steps, stored))
    assert "lambdafunction" not in folded and "MapInArrow" in folded


def test_anchors_and_failing_runs_go_to_the_lines(spark, folder, plan):
    orders = layers.sales_orders(spark, folder)
    assert "SortMergeJoin" not in plan(ex.classify_lines(orders))
    assert "SortMergeJoin" not in plan(passing(orders, stock_projection(tb.stock_levels(spark, folder))))


def test_movements_find_the_previous_export_without_moving_lines(spark, folder, plan):
    tracked = spark.createDataFrame([], tracker.TRACKED_SCHEMA).select("run_id", "item_index", *mv.LINE)
    assert "SortMergeJoin" not in plan(mv.line_movements(tracked, calendar(spark, folder)))


def test_a_wide_snapshot_is_made_row_by_row(spark, folder, plan):
    assert "Exchange" not in plan(history.history_wide(spark, folder))


def test_conformed_lines_are_written_where_they_are_read(spark, folder, tmp_path):
    lines = tb.order_lines(spark, folder)
    several = reduce(type(lines).union, [lines] * spark.sparkContext.defaultParallelism)
    assert shuffled_jobs(spark, "conformed", lambda: layers.write_conformed(several, str(tmp_path), "load=1")) == 0


def test_snapshots_of_many_runs_are_written_where_they_are_made(spark, tmp_path):
    day = dt.date(2023, 8, 11)
    rows = spark.createDataFrame([(run, *[None] * 15, day) for run in (1, 2, 2)], f"run_id long, {HISTORY_SCHEMA.simpleString()[7:-1]}")
    store, written = HistoryStore(spark, str(tmp_path)), {}
    assert shuffled_jobs(spark, "snapshots", lambda: written.update(store.write_runs(rows))) == 1  # the count of rows
    assert {run: n for run, (_, n) in written.items()} == {1: 1, 2: 2}


def test_trails_stay_behind_when_promises_meet_their_successors(spark, plan):
    joined = plan(examples(spark.createDataFrame([], HISTORY_SCHEMA).repartition(2)))
    moved = [joined.splitlines()[i + 1] for i, line in enumerate(joined.splitlines()) if "Exchange hashpartitioning" in line]
    assert any("past_moves" in line for line in moved)
    assert not any(re.search(r"[\[ ]trail#\d+[,\]]", line) for line in moved)


def test_lines_need_no_stock_where_no_report_shows_it(spark, folder, plan):
    assert "SortMergeJoin" not in plan(ex.forgotten_lines(layers.prepared(spark, folder)))


def test_the_preview_sorts_lines_in_tasks_of_limited_size(spark, folder, plan):
    preview = plan(ex.forgotten_preview(ex.forgotten_lines(layers.prepared(spark, folder))))
    assert "WindowGroupLimit" in preview.split("REBALANCE_PARTITIONS")[0] and "REBALANCE_PARTITIONS" in preview


def test_exceptions_are_counted_before_names_are_sorted(spark, folder, plan):
    report = plan(ex.exceptions_by_customer(layers.prepared(spark, folder)))
    lines = report.splitlines()
    assert max(i for i, x in enumerate(lines) if "SortAggregate" in x) < min(i for i, x in enumerate(lines) if "HashAggregate" in x)
