"""The delivery-tracker history store: one partition per snapshot date.

Layout under the store folder::

    snapshot_date=<day>/version=<run>-<id>/part-*.parquet   one written snapshot
    _folds/<id>/part-*.parquet                              snapshots of many runs
    _runs/*.json                                            the run log

Rows of many runs come item by item. They are stored like that, with their run and
day, because trails make them too large to be brought together by snapshot.

Every write goes to a fresh folder and becomes visible only when
the run log records it. Replacing a snapshot is therefore a new log record,
not a delete: a rerun of the same day is idempotent, a run that stopped half
way leaves files no reader looks at, and an empty snapshot is a record with
zero rows. The log also records runs that failed validation or had nothing to
track, so a backfill can resume after the last recorded run.

Readers list the current versions from the log (snapshot dates are job
metadata and may pass through the driver) and read exactly the folders that
hold them.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from collections import defaultdict
from copy import copy
from dataclasses import dataclass, field, replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwatch.schema import HISTORY_COLUMNS, HISTORY_SCHEMA
from orderwatch.session import exists, write_text

# Stored columns: snapshot_date lives in the folder name.
FILE_SCHEMA = T.StructType([f for f in HISTORY_SCHEMA.fields if f.name != "snapshot_date"])

STORED_SCHEMA = T.StructType([*FILE_SCHEMA.fields, T.StructField("snapshot_date", T.DateType()), T.StructField("version", T.StringType())])

# Rows of many runs, and what their versions are called: <run>-fold<id>.
FOLD_SCHEMA = T.StructType([T.StructField("run_id", T.LongType()), *HISTORY_SCHEMA.fields])
FOLD = "fold"

LOG_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()),
    T.StructField("run_id", T.LongType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("version", T.StringType()),
    T.StructField("rows", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("inputs", T.StringType()),   # signature of the run's lines and stock, if known
    T.StructField("recorded_at", T.TimestampType()),
])

WRITTEN = "written"          # a snapshot partition was written
LEGACY = "legacy"            # the legacy sheet was imported as a snapshot
FAILED = "failed_validation" # the run's stock sheet failed the uniqueness check
NOTHING = "no_tracked_lines" # the run had no tracked line, so no snapshot date
RESTATE = "restate"          # later runs are folded again from this run on


# The folder name Spark gives to rows without a snapshot date.
UNDATED = "__HIVE_DEFAULT_PARTITION__"


@dataclass
class StoreState:
    """The log as the driver sees it: current version of each snapshot date."""
    versions: dict = field(default_factory=dict)     # date -> (version, rows, run_id)
    runs: dict = field(default_factory=dict)         # run_id -> status of its last record
    inputs: dict = field(default_factory=dict)       # run_id -> signature of what it was made from
    seq: int = 0
    active: list = field(default_factory=list)       # records not voided by a restate


def apply(state: StoreState, record) -> StoreState:
    """The state after one log record, given as a row or a tuple in LOG_SCHEMA order."""
    seq, run_id, day, version, rows, status, inputs = tuple(record)[:7]
    state.seq = max(state.seq, seq)
    if status == RESTATE:
        state.active = [r for r in state.active if r[1] is None or r[1] < run_id]
        state.runs, state.inputs = ({r: v for r, v in known.items() if r < run_id} for known in (state.runs, state.inputs))
    else:
        state.active.append((seq, run_id, day, version, rows, status))
        if run_id is not None:
            state.runs[run_id], state.inputs[run_id] = status, inputs or ""
    state.versions = {}
    for _, run, d, v, n, st in state.active:
        if st in (WRITTEN, LEGACY):
            state.versions[d] = (v, n, run)
    return state


def replay(records) -> StoreState:
    state = StoreState()
    for r in records:
        state = apply(state, r)
    return state


class HistoryStore:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.log_path = f"{self.path}/_runs"
        self.state = self._load_state()

    # -- log -------------------------------------------------------------------
    def log(self) -> DataFrame:
        """Every record of the run log."""
        if not exists(self.spark, self.log_path):
            return self.spark.createDataFrame([], LOG_SCHEMA)
        return self.spark.read.schema(LOG_SCHEMA).option("mode", "FAILFAST").json(self.log_path)

    def _load_state(self) -> StoreState:
        return replay(self.log().orderBy("seq").collect())

    def record(self, run_id: int | None, snapshot_date: dt.date | None, version: str | None,
               rows: int, status: str) -> None:
        """Appends one record to the run log (durable once the write returns)."""
        self.record_all([(run_id, snapshot_date, version, rows, status, None)])

    def record_all(self, records: list[tuple]) -> None:
        """Appends records in order, all or none: (run_id, snapshot_date, version, rows,
        status, signature of the inputs)."""
        if not records:
            return
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        rows = [(seq, *record, now) for seq, record in enumerate(records, self.state.seq + 1)]
        lines = [json.dumps({f.name: v.isoformat() if isinstance(v, dt.date) else v
                             for f, v in zip(LOG_SCHEMA.fields, row, strict=True)}) + "\n" for row in rows]
        write_text(self.spark, self.log_path, f"record-{rows[0][0]:09d}-{uuid.uuid4().hex[:8]}.json", "".join(lines))
        for row in rows:
            self.state = apply(self.state, row)

    def before(self, run_id: int) -> HistoryStore:
        """The store as if runs from ``run_id`` on had written nothing; only to be read."""
        earlier = copy(self)
        earlier.state = apply(replace(self.state, versions={}), (self.state.seq, run_id, None, None, 0, RESTATE, None))
        return earlier

    def of_versions(self, versions: list[str]) -> DataFrame:
        """Rows that runs wrote in these versions, current or not, with run_id."""
        found = self._folded(versions)
        alone = [v for v in versions if f"-{FOLD}" not in v]
        if alone:
            stored = self.spark.read.schema(STORED_SCHEMA).parquet(self.path).where(F.col("version").isin(alone))
            found.append(stored.select(F.split_part("version", F.lit("-"), F.lit(1)).cast("bigint").alias("run_id"), *HISTORY_COLUMNS))
        return reduce(DataFrame.unionByName, found)

    def _folded(self, versions: list[str]) -> list[DataFrame]:
        """Rows, with run_id, of those versions that were written together with others."""
        folds = defaultdict(list)
        for run, _, name in (v.partition("-") for v in versions):
            if name.startswith(FOLD):
                folds[name].append(int(run))
        return [self.spark.read.schema(FOLD_SCHEMA).parquet(f"{self.path}/_folds/{name}").where(F.col("run_id").isin(runs))
                for name, runs in folds.items()]

    # -- reads -----------------------------------------------------------------
    def snapshot_dates(self) -> list[dt.date]:
        """The dated snapshots, oldest first."""
        return sorted(d for d in self.state.versions if d is not None)

    def _folder(self, day: dt.date | None, version: str) -> str:
        name = UNDATED if day is None else day.isoformat()
        return f"{self.path}/snapshot_date={name}/version={version}"

    def empty(self) -> DataFrame:
        return self.spark.createDataFrame([], HISTORY_SCHEMA)

    def read(self, dates: list[dt.date] | None = None) -> DataFrame:
        """Rows of the current version of the given snapshot dates (default all,
        with the legacy rows that have no date)."""
        chosen = {d: self.state.versions[d][0] for d in (self.state.versions if dates is None else dates) if d in self.state.versions}
        found = [rows.select(*HISTORY_COLUMNS) for rows in self._folded(list(chosen.values()))]
        folders = [self._folder(d, version) for d, version in chosen.items() if f"-{FOLD}" not in version]
        if folders:
            frame = self.spark.read.schema(FILE_SCHEMA).option("basePath", self.path).parquet(*folders)
            found.append(frame.withColumn("snapshot_date", F.col("snapshot_date").cast("date")).select(*HISTORY_COLUMNS))
        return reduce(DataFrame.unionByName, found) if found else self.empty()

    def previous_date(self, day: dt.date) -> dt.date | None:
        """The greatest snapshot date strictly before ``day``."""
        earlier = [d for d in self.snapshot_dates() if d < day]
        return max(earlier) if earlier else None

    def previous(self, day: dt.date) -> DataFrame:
        """The snapshot that precedes ``day``; never the partition of ``day`` itself."""
        prev = self.previous_date(day)
        return self.empty() if prev is None else self.read([prev])

    # -- writes ----------------------------------------------------------------
    def write(self, rows: DataFrame, day: dt.date, run_id: int | None,
              status: str = WRITTEN) -> int:
        """Writes ``rows`` as the new version of snapshot ``day`` and records it.

        Returns the number of rows written, observed during the write itself.
        """
        version = f"{run_id if run_id is not None else 'legacy'}-{uuid.uuid4().hex[:8]}"
        from pyspark.sql import Observation
        seen = Observation(f"rows_{version.replace('-', '_')}")
        data = rows.select(*[c for c in HISTORY_COLUMNS if c != "snapshot_date"])
        data.observe(seen, F.count(F.lit(1)).alias("n")).write.mode("errorifexists").parquet(
            self._folder(day, version))
        count = seen.get["n"]
        self.record(run_id, day, version, count, status)
        return count

    def write_runs(self, rows: DataFrame) -> dict[int, tuple[str, int]]:
        """Writes rows of several runs (with run_id), one version each, in one job;
        returns each run's version and number of rows, for the caller to record.

        Rows are written by the tasks that make them, neither shuffled nor sorted."""
        name = f"{FOLD}{uuid.uuid4().hex[:8]}"
        target = f"{self.path}/_folds/{name}"
        rows.select(*FOLD_SCHEMA.names).write.parquet(target)
        counts = self.spark.read.schema(FOLD_SCHEMA).parquet(target).groupBy("run_id").count().collect()
        return {r["run_id"]: (f"{r['run_id']}-{name}", r["count"]) for r in counts}

    def write_many(self, rows: DataFrame, run_id: int | None, status: str) -> dict:
        """Writes rows of several snapshot dates (one version each) and records them."""
        version = f"{run_id if run_id is not None else 'legacy'}-{uuid.uuid4().hex[:8]}"
        staged = rows.withColumn("version", F.lit(version))
        (staged.select(*HISTORY_COLUMNS, "version").write.mode("append")
         .partitionBy("snapshot_date", "version").parquet(self.path))
        counts = {r.snapshot_date: r["count"] for r in rows.groupBy("snapshot_date").count().collect()}
        for day in sorted(counts, key=lambda d: d or dt.date.min):
            self.record(run_id, day, version, counts[day], status)
        return counts
