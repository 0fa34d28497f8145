"""The tracker fold: against a brute-force fold, and its store guarantees."""

import datetime as dt
from collections import Counter

import pytest

from orderwatch.plans import history, tracker
from orderwatch.plans.tracker import seed_legacy
from orderwatch.sources.history_store import FAILED, HistoryStore
from tests import synthetic
from tests.helpers import _norm


def rows_of(df):
    cols = ["item_index", "so_mat_index", "product_line", "customer_name", "requested_date",
            "confirmed_date", "confirmed_qty", "total_stock", "open_qty", "token", "focus", "changed",
            "improved", "overdue", "trail", "snapshot_date"]
    return Counter(tuple(_norm(r[c]) for c in cols) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("exports"))
    tables = synthetic.write_folder(spark, folder)
    return folder, tables


def test_backfill_equals_brute_force(spark, exports):
    folder, tables = exports
    got = rows_of(history.history_backfill(spark, folder))
    want = Counter({tuple(_norm(v) for v in k): n for k, n in synthetic.brute_backfill(tables).items()})
    assert got == want


def test_backfill_skips_and_records_failing_run(spark, exports):
    folder, _ = exports
    store = history.backfill_store(spark, folder)
    assert store.state.runs[synthetic.FAILING_RUN] == FAILED
    assert set(store.state.runs) == set(synthetic.RUNS)


@pytest.mark.parametrize("completed", [0, 2, 3, len(synthetic.RUNS)])
def test_resume_reaches_the_same_store(spark, exports, completed):
    folder, _ = exports
    full = rows_of(history.history_backfill(spark, folder))
    assert rows_of(history.history_backfill_resume(spark, folder, completed)) == full


def test_rerun_is_idempotent(spark, exports):
    folder, _ = exports
    run = synthetic.RUNS[1]
    first = rows_of(history.history_advance(spark, folder, run))
    assert rows_of(history.history_rerun(spark, folder, run)) == first


def test_same_day_export_replaces_the_partition(spark, exports):
    folder, _ = exports
    store = history.backfill_store(spark, folder)
    log = {r.run_id: r for r in store.log().collect() if r.run_id is not None}
    a, b = log[2023080201], log[2023080202]
    assert a.snapshot_date == b.snapshot_date
    assert store.state.versions[b.snapshot_date][0] == b.version


def test_latest_history_scan_never_reads_its_own_date(spark, exports):
    folder, _ = exports
    store = history.backfill_store(spark, folder)
    dates = store.snapshot_dates()
    scan = history.latest_history_scan(spark, folder, dates[-1]).collect()
    assert {r.snapshot_date for r in scan} == {dates[-2]}
    assert history.latest_history_scan(spark, folder, dates[0]).count() == 0


def test_unrecorded_writes_are_invisible(spark, exports, tmp_path):
    folder, _ = exports
    store = HistoryStore(spark, str(tmp_path / "store"))
    rows = history.legacy_history_import(spark, folder)
    day = rows.first().snapshot_date
    rows.drop("snapshot_date").write.parquet(f"{store.path}/snapshot_date={day}/version=stopped")
    assert HistoryStore(spark, store.path).read().count() == 0


def test_history_wide_layout(spark, exports):
    folder, _ = exports
    store = history.backfill_store(spark, folder)
    latest = max(store.snapshot_dates())
    rows = store.read([latest])
    wide = history.history_wide(spark, folder)
    labels = [c for c in wide.columns if c.startswith("Confirmation_")]
    assert labels == sorted(labels, reverse=True)
    assert labels[0] == f"Confirmation_{latest:%Y.%m.%d}"
    assert wide.count() == rows.count()
    newest = Counter(r[0] for r in wide.select(f"`{labels[0]}`").collect())
    assert newest == Counter(r.token for r in rows.select("token").collect())


def test_legacy_rows_without_a_date_stay_in_the_store(spark, data_root, tmp_path):
    legacy = history.legacy_history_import(spark, f"{data_root}/odd")
    store = HistoryStore(spark, str(tmp_path / "history"))
    seed_legacy(store, legacy)
    assert legacy.filter("snapshot_date IS NULL").count() > 0
    assert rows_of(HistoryStore(spark, store.path).read()) == rows_of(legacy)


def test_promises_count_trails_only_before_the_oldest_snapshot(spark):
    day = dt.date
    old, first, second = day(2023, 6, 1), day(2023, 7, 1), day(2023, 8, 1)
    rows = spark.createDataFrame(
        [("I1", first, "2023.09.01_4/10", [(old, "2023.08.24_4/10")]),
         ("I1", second, "odd", [(first, "2023.09.01_4/10"), (old, "2023.08.24_4/10")]),
         ("I2", second, None, [])],
        "item_index string, snapshot_date date, token string, trail array<struct<snapshot_date:date,token:string>>")
    got = {tuple(r) for r in history.promises(rows, first).collect()}
    assert got == {("I1", old, "2023.08.24_4/10", day(2023, 8, 24), 4, 10),
                   ("I1", first, "2023.09.01_4/10", day(2023, 9, 1), 4, 10),
                   ("I1", second, "odd", None, 0, None)}


def test_wide_items_matched_run_by_run_give_the_same_store(spark, exports, monkeypatch):
    folder, tables = exports
    monkeypatch.setattr(tracker, "WIDE_ITEM", 1)
    store = tracker.backfill(history._seeded_store(spark, folder, "wide"), history.tracker_inputs(spark, folder))
    want = Counter({tuple(_norm(v) for v in k): n for k, n in synthetic.brute_backfill(tables).items()})
    assert rows_of(store.read()) == want


def test_one_pass_equals_run_by_run_on_odd_tables(spark, odd):
    inputs = history.tracker_inputs(spark, odd)
    once = tracker.backfill(history._seeded_store(spark, odd, "once"), inputs)
    steps = history._seeded_store(spark, odd, "steps")
    for plan in inputs.plans:
        tracker.advance_run(steps, inputs, plan.run_id)
    assert rows_of(once.read()) == rows_of(steps.read())


def test_steps_follow_snapshot_dates_not_run_order():
    day = dt.date
    plans = [tracker.RunPlan(run, day(2023, 8, d), True, 1, 1) for run, d in ((1, 5), (2, 7), (3, 7), (4, 6), (5, 8))]
    steps, used = tracker.fold_steps([day(2023, 8, 1), day(2023, 7, 1)], plans)
    stored = -day(2023, 8, 1).toordinal()
    assert [(s.run_id, s.source, s.last_use) for s in steps] == [(1, stored, 4), (2, 1, None), (3, 1, 5), (4, 1, None), (5, 3, None)]
    assert used == {day(2023, 8, 1): 1}
