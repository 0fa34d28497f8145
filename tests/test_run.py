"""The daily job on made-up exports."""

import pytest

from orderwatch.operators.prepare import DuplicateStockError
from orderwatch.plans import history, orders, run
from orderwatch.sources.history_store import HistoryStore
from tests import synthetic
from tests.test_history import rows_of


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("daily-exports"))
    synthetic.write_folder(spark, folder)
    return folder


def test_daily_job_matches_the_reports(spark, exports, tmp_path):
    first = synthetic.RUNS[0]
    store_path = str(tmp_path / "history")
    summary = run.fulfilment_run(spark, exports, first, store_path).first()
    want = [r for r in history.run_summary(spark, exports).collect() if r.run_id == first][0]
    assert summary.asDict() == want.asDict()
    backlog = sorted(map(tuple, spark.read.parquet(str(tmp_path / "backlog")).collect()))
    report = sorted(map(tuple, orders.unconfirmed_backlog(spark, exports, first, str(tmp_path / "b")).collect()))
    assert backlog == report


def test_daily_job_rerun_gives_the_same_row_and_tables(spark, exports, tmp_path):
    run_id = synthetic.RUNS[0]
    store_path = str(tmp_path / "history")
    once = run.fulfilment_run(spark, exports, run_id, store_path).first()
    partition = rows_of(HistoryStore(spark, store_path).read())
    twice = run.fulfilment_run(spark, exports, run_id, store_path).first()
    assert once == twice
    assert rows_of(HistoryStore(spark, store_path).read()) == partition


def test_daily_job_fails_on_duplicate_stock_and_writes_nothing(spark, exports, tmp_path):
    store_path = str(tmp_path / "history")
    with pytest.raises(DuplicateStockError):
        run.fulfilment_run(spark, exports, synthetic.FAILING_RUN, store_path)
    store = HistoryStore(spark, store_path)
    assert store.log().count() == 0
    assert not (tmp_path / "backlog").exists()
