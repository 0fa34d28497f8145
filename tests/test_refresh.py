"""Stored tables grow by export: old partitions stay untouched, histories go on."""

import os

import pytest
from pyspark.sql import functions as F

from orderwatch.operators import prepare as pr
from orderwatch.plans import history, ingest, layers, refresh, run, tracker
from orderwatch.plans.storage import lasting_dir
from orderwatch.sources import tables as tb
from orderwatch.sources.history_store import HistoryStore
from orderwatch.sources.legacy import legacy_history_import
from tests import synthetic
from tests.test_history import rows_of

GROWING = ("order_lines", "stock_levels", "export_runs")


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("all-exports"))
    synthetic.write_folder(spark, folder)
    return folder


def add_exports(spark, exports, folder, runs):
    for table in GROWING:
        tb.read_table(spark, exports, table).where(F.col("run_id").isin(runs)).write.mode("append").parquet(f"{folder}/{table}.parquet")


def start(spark, exports, folder, runs):
    for table in ("key_accounts", "tracker_sheets"):
        tb.read_table(spark, exports, table).write.parquet(f"{folder}/{table}.parquet")
    add_exports(spark, exports, folder, runs)


def data_files(path):
    return {os.path.join(base, name): os.stat(os.path.join(base, name)).st_mtime_ns
            for base, _, names in os.walk(path) for name in names if name.endswith(".parquet")}


def runs_in(spark, files):
    return {r.run_id for r in spark.read.parquet(*files).select("run_id").distinct().collect()}


def test_a_new_export_adds_its_partition_and_continues_the_history(spark, exports, tmp_path):
    folder, runs = str(tmp_path), synthetic.RUNS
    start(spark, exports, folder, runs[:-1])
    first = history.backfill_store(spark, folder)
    layer = f"{lasting_dir(spark, folder)}/conformed"
    before, snapshots = data_files(layer), data_files(first.path)
    add_exports(spark, exports, folder, runs[-1:])
    second = history.backfill_store(spark, folder)
    after = data_files(layer)
    assert before.items() <= after.items()
    assert runs_in(spark, after.keys() - before.keys()) == {runs[-1]}
    assert second.path == first.path and snapshots.items() <= data_files(second.path).items()
    assert [r.run_id for r in second.log().where("status != 'legacy'").orderBy("seq").collect()] == runs
    assert rows_of(second.read()) == rows_of(history.history_backfill(spark, exports))
    written = data_files(lasting_dir(spark, folder))
    history.backfill_store(spark, folder)
    assert data_files(lasting_dir(spark, folder)) == written


def test_a_large_export_is_written_by_several_tasks(spark, exports, tmp_path):
    lines = spark.read.parquet(f"{exports}/order_lines.parquet").withColumn("run_id", F.lit(2023060501).cast("long"))
    many = spark.range(0, 60, 1, 6).crossJoin(F.broadcast(lines)).select(*lines.columns)
    size = "spark.sql.adaptive.advisoryPartitionSizeInBytes"
    before = spark.conf.get(size)
    spark.conf.set(size, "64k")
    try:
        layers.write_conformed(many, str(tmp_path), "load=1")
    finally:
        spark.conf.set(size, before)
    assert len(list((tmp_path / "lines").rglob("*.parquet"))) > 1
    written = sum(spark.read.parquet(str(tmp_path / table)).count() for table in ("lines", "quarantine"))
    assert written == pr.complete_rows(many).count()


def test_a_changed_export_replaces_only_its_own(spark, exports, tmp_path):
    folder, runs = str(tmp_path), synthetic.RUNS
    start(spark, exports, folder, runs)
    lines = tb.order_lines(spark, exports)
    history.backfill_store(spark, folder)
    before = data_files(f"{lasting_dir(spark, folder)}/conformed")
    late = lines.where((F.col("run_id") == runs[4 + 1]) & (F.col("item_no") == "10"))
    late.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    store = history.backfill_store(spark, folder)
    new = data_files(f"{lasting_dir(spark, folder)}/conformed").keys() - before.keys()
    assert runs_in(spark, new) == {runs[5]}
    assert layers.conformed(spark, folder).count() == layers.conformed(spark, exports).count() + layers.conformed(spark, exports).join(
        late.select("run_id", "item_no").distinct(), ["run_id", "item_no"], "left_semi").count()
    assert [r.run_id for r in store.log().where("status = 'restate'").collect()] == [runs[5]]
    other = str(tmp_path / "again")
    for table in (*GROWING, "key_accounts", "tracker_sheets"):
        tb.read_table(spark, folder, table).write.parquet(f"{other}/{table}.parquet")
    assert rows_of(store.read()) == rows_of(history.history_backfill(spark, other))


def test_daily_runs_over_a_growing_folder_keep_one_history(spark, exports, tmp_path):
    folder, runs = str(tmp_path), synthetic.RUNS
    start(spark, exports, folder, runs[:1])
    run.fulfilment_run(spark, folder, runs[0])
    add_exports(spark, exports, folder, runs[1:2])
    run.fulfilment_run(spark, folder, runs[1])
    store = HistoryStore(spark, f"{lasting_dir(spark, folder)}/daily/history")
    assert [r.run_id for r in store.log().orderBy("seq").collect()][-2:] == runs[:2]
    assert rows_of(store.read()) == rows_of(history.backfill_store(spark, folder).read())


def test_a_new_workbook_leaves_the_others_alone(spark, small, tmp_path):
    rows = tb.sheet_rows(spark, small)
    names = sorted(r[0] for r in rows.select("file_name").distinct().collect())
    folder, target = str(tmp_path / "in"), str(tmp_path / "out")
    rows.where(F.col("file_name") != names[0]).write.parquet(f"{folder}/sheet_rows.parquet")
    ingest.export_ingest(spark, folder, target)
    before = data_files(target)
    rows.where(F.col("file_name") == names[0]).write.mode("append").parquet(f"{folder}/sheet_rows.parquet")
    found = ingest.export_ingest(spark, folder, target)
    assert before.items() <= data_files(target).items()
    assert found.exceptAll(ingest.export_ingest(spark, small)).count() == 0 and found.count() == ingest.export_ingest(spark, small).count()


@pytest.mark.parametrize("days", [-10_000, 0, 7, 60, 10_000])
def test_refresh_equals_a_new_build(spark, odd, days, tmp_path):
    newest = tb.export_runs(spark, odd).agg(F.max("exported_at")).first()[0]
    moment = newest.replace(year=1990) if days == 10_000 else newest.replace(year=2090) if days < 0 else None
    since = moment or spark.range(1).select(F.lit(newest) - F.expr(f"INTERVAL {days} DAYS")).first()[0]
    found = {r.run_id: r for r in refresh.incremental_refresh(spark, odd, since, str(tmp_path / "store")).collect()}
    lines = tb.order_lines(spark, odd)
    want = {r.run_id: r.q for r in refresh.backlogs(refresh.refresh_exports(spark, lines, str(tmp_path / "new"))).collect()}
    new = {r.run_id: (r.n, r.new) for r in lines.groupBy("run_id").agg(F.count("*").alias("n"), F.count_if(F.col("loaded_at") > since).alias("new")).collect()}
    assert set(found) == set(new)
    for run_id, row in found.items():
        n, added = new[run_id]
        assert (row.new_rows, row.status) == (added, "new" if added == n else "changed" if added else "unchanged")
        assert row.backlog_after == want.get(run_id, 0) and (added or row.backlog_before == row.backlog_after)
    before = data_files(tmp_path / "store")
    assert refresh.refresh_exports(spark, lines, str(tmp_path / "store")).built == []
    assert data_files(tmp_path / "store") == before


def test_legacy_row_without_confirmations(spark, small):
    sheet = tb.tracker_sheets(spark, small).limit(1).withColumn("confirmations", F.expr("slice(confirmations, 1, 0)"))
    row = legacy_history_import(sheet).first()
    assert (row.token, row.trail, row.snapshot_date) == (None, [], None)


def test_late_lines_fold_only_their_items_again(spark, exports, tmp_path, monkeypatch):
    folder, runs = str(tmp_path), synthetic.RUNS
    start(spark, exports, folder, runs)
    lines = tb.order_lines(spark, exports).where(F.col("run_id") == runs[1])
    history.backfill_store(spark, folder)
    row = next(r for r in history.backfill_store(spark, folder).read().collect() if r.snapshot_date and r.item_index and r.so_mat_index)
    document, item = row.item_index.split("_")
    late = lines.where((F.col("sales_document") == document) & (F.col("item_no") == item)).limit(1).withColumn("confirmed_date", F.lit("2023.10.05"))
    assert late.count() == 1
    late.write.mode("append").parquet(f"{folder}/order_lines.parquet")
    folded = []
    fold = tracker.fold_runs
    monkeypatch.setattr(tracker, "fold_runs", lambda store, tracked, *rest: folded.append(
        {r[0] for r in tracked.select("item_index").distinct().collect()}) or fold(store, tracked, *rest))
    store = history.backfill_store(spark, folder)
    other = str(tmp_path / "again")
    for table in (*GROWING, "key_accounts", "tracker_sheets"):
        tb.read_table(spark, folder, table).write.parquet(f"{other}/{table}.parquet")
    assert folded == [{row.item_index}]
    assert rows_of(store.read()) == rows_of(history.history_backfill(spark, other))
