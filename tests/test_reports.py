"""Line movements, alerts, the sorted workbook and period counts against plain Python."""

import itertools
import random
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

from orderwatch.functions.dates import snapshot_label
from orderwatch.operators import movements
from orderwatch.plans import history
from orderwatch.sources.legacy import legacy_history_import
from tests import synthetic
from tests.test_history import rows_of


@pytest.fixture(scope="module")
def exports(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("report-exports"))
    synthetic.write_folder(spark, folder)
    return folder


def test_alignment_equals_trying_all():
    chance = random.Random(6)
    for _ in range(300):
        old, new = ([(chance.randrange(5), chance.randrange(4), 9, f"{side}{i}") for i in range(chance.randrange(5))] for side in "on")
        got = list(movements.item_moves(old, new))
        fewer, more = sorted((sorted(old), sorted(new)), key=len) if len(old) != len(new) else (sorted(old), sorted(new))
        cost = lambda places: (sum(abs(a[1] - more[p][1]) for a, p in zip(fewer, places)), sum(abs(a[0] - more[p][0]) for a, p in zip(fewer, places)), places)
        best = min(itertools.combinations(range(len(more)), len(fewer)), key=cost)
        pairs = {frozenset((a[3], more[p][3])) for a, p in zip(fewer, best)}
        assert {frozenset(m[1:3]) for m in got if m[0] == "changed"} == pairs
        assert len(got) == len(more)
    assert movements.aligned(*(np.array([[1, 2**60], [2, 5]]) for _ in range(2))) == [0, 1]


def test_every_tag_lies_in_one_alert(spark, exports):
    rows = [r for r in history.history_backfill(spark, exports).collect() if r.snapshot_date]
    days = sorted({r.snapshot_date for r in rows})
    tags = {(r.item_index, tag, r.snapshot_date) for r in rows for tag in (r.focus or "").split(", ") if tag}
    covered = []
    for a in history.alert_episodes(spark, exports).collect():
        span = [d for d in days if a.first_snapshot <= d <= a.last_snapshot]
        assert a.snapshots == len(span) and a.still_open == (a.last_snapshot == days[-1])
        covered += [(a.item_index, a.tag, d) for d in span]
        for place in (days.index(span[0]) - 1, days.index(span[-1]) + 1):
            assert not 0 <= place < len(days) or (a.item_index, a.tag, days[place]) not in tags
    assert Counter(covered) == Counter(tags)


def test_workbook_is_sorted_and_reads_back(spark, exports, tmp_path):
    sheets = history.tracker_workbook(spark, exports, str(tmp_path))
    found = sheets.collect()
    assert [(r.sheet, r.item_index, r.confirmed_date) for r in found] == sorted((r.sheet, r.item_index, r.confirmed_date) for r in found)
    store = history.backfill_store(spark, exports)
    written = [d for d, (_, _, run) in store.state.versions.items() if run is not None]
    want = store.read(written).withColumn("trail", F.filter("trail", lambda e: e["token"].isNotNull()))
    assert rows_of(legacy_history_import(sheets)) == rows_of(want)
    for folder in sorted((tmp_path / "sheets").glob("sheet=*")):
        parts = [duckdb.sql(f"SELECT item_index, confirmed_date FROM '{file}'").fetchall() for file in sorted(folder.glob("*.parquet"))]
        rows = list(itertools.chain(*parts))
        assert rows == sorted(rows) and rows
    wide = spark.read.parquet(str(tmp_path / "sheets"))
    labels = [c for c in wide.columns if c.startswith("Confirmation_")]
    assert labels == sorted(labels, reverse=True)
    tokens = wide.select(F.explode(F.array(*(F.when(F.col("sheet") == c, F.col(f"`{c}`")) for c in labels)))).where("col IS NOT NULL")
    assert Counter(r[0] for r in tokens.collect()) == Counter(r.token for r in want.collect())
    forgotten = spark.read.parquet(str(tmp_path / "forgotten"))
    assert {r.sheet for r in forgotten.select("sheet").distinct().collect()} <= {r[0] for r in want.select(snapshot_label("snapshot_date")).collect()}
