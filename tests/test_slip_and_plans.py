"""Slip-risk labels and scores, and properties of the physical plans."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from orderwatch.operators import slip
from orderwatch.operators.matching import match_lines, pruned_pairs
from orderwatch.plans import history, orders
from tests import synthetic
from tests.builders import D, previous, token


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("slip-exports"))
    synthetic.write_folder(spark, folder)
    return folder


def test_labels_follow_matched_successors(spark, exports):
    rows = history.backfill_store(spark, exports).read()
    got = Counter((r.item_index, r.snapshot_date, r.token, r.slipped)
                  for r in slip.labelled(rows).collect())
    plain = rows.collect()
    want = Counter()
    for r in plain:
        successors = [s for s in plain if s.item_index == r.item_index and s.trail
                      and s.trail[0].snapshot_date == r.snapshot_date and s.trail[0].token == r.token]
        if successors:
            label = float(any(s.changed and not s.improved for s in successors))
            want[(r.item_index, r.snapshot_date, r.token, label)] += 1
    assert got == want


def test_scores_cover_the_newest_snapshot(spark, exports):
    store = history.backfill_store(spark, exports)
    latest = max(store.snapshot_dates())
    scored = history.slip_risk_model(spark, exports).collect()
    assert len(scored) == store.read([latest]).count()
    assert all(0.0 <= r.slip_probability <= 1.0 for r in scored)


def _plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def test_no_python_in_any_job_plan(spark, small):
    for job in (orders.item_rollup, orders.tracked_lines, orders.backlog_trend,
                history.confirmation_changes, history.focus_tags, history.legacy_history_trim):
        text = _plan(job(spark, small))
        assert "Python" not in text and "ArrowEval" not in text, job.__name__


def test_filters_and_columns_reach_the_scan(spark, small):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    df = orders.stock_projection(spark, small).filter(F.col("run_id") == 1)
    text = df._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [" in text and "EqualTo(run_id,1)" in text
    narrow = orders.item_rollup(spark, small)
    scan = [line for line in narrow._jdf.queryExecution().executedPlan().toString().splitlines()
            if "FileScan parquet" in line][0]
    assert "order_value" in scan or "ReadSchema" in scan
    assert "loaded_at" not in scan.split("ReadSchema")[1]


def test_an_item_with_most_lines_is_split_over_tasks(spark):
    """One item holds 20,000 of 20,100 lines; its pairs must not sit in one task."""
    lines = spark.range(20_100).selectExpr(
        "CASE WHEN id < 20000 THEN 'hot' ELSE concat('I', id) END AS item_index", "'M' AS so_mat_index",
        "repeat('x', 50) AS product_line", "concat('C', id) AS customer_name", "DATE'2023-08-10' AS requested_date",
        "DATE'2023-08-31' AS confirmed_date", "id AS confirmed_qty", "5L AS total_stock", "id AS open_qty",
        "concat('2023.08.31_', id, '/', id) AS token")
    prev = previous(spark, "hot", [token(D(2023, 8, 24), 1, 1)])
    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
                "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
                "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {name: spark.conf.get(name, None) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        assert pruned_pairs(lines, prev).count() == 20_100
        kept = match_lines(lines.repartition(8), prev)
        assert [r.confirmed_qty for r in kept.collect() if r.item_index == "hot"] == [1]
        text = _plan(kept)
    finally:
        for name, value in before.items():
            spark.conf.unset(name) if value is None else spark.conf.set(name, value)
    # The pairing and the comparison with the item's figures.
    assert text.split("Initial Plan")[0].count("skew=true") >= 2, text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text


def test_model_beats_a_constant_on_later_snapshots(spark, exports):
    """A constant score has an area under the curve of one half."""
    rows = history.backfill_store(spark, exports).read()
    days = sorted(r[0] for r in rows.select("snapshot_date").distinct().collect())
    assert slip.held_out_auc(rows, days[len(days) * 2 // 3]) > 0.5
