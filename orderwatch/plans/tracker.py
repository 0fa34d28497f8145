"""The delivery tracker as a fold over exports.

Each export's snapshot depends on the snapshot before it, but only item by item.
All exports that the history lacks are therefore folded in one job over the items
(``operators.fold``), whatever their number. One new export for the daily job is
matched with joins (``operators.matching``).

Preparing the inputs (complete rows, types, stock, anchors, tokens) does not
depend on history, so it runs once for all exports in one job and is staged
as a table. Its lines stay in the order in which the exports' are stored.
"""

from __future__ import annotations

import datetime as dt
import uuid
from bisect import bisect_left
from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwatch.functions.dates import run_day_of
from orderwatch.operators.exceptions import classify_lines
from orderwatch.functions.dates import date_literal, delivery_day_sql
from orderwatch.operators.focus import active_accounts, as_of_sql, focus_sql, with_account_group
from orderwatch.operators.fold import fold_items
from orderwatch.operators.matching import CHANGE_FLAGS, match_lines, with_previous_values
from orderwatch.operators.prepare import failing_runs, stock_projection
from orderwatch.functions.tokens import encode_token, open_quantity
from orderwatch.schema import HISTORY_COLUMNS, TRACKED_COLUMNS
from orderwatch.sources.history_store import FAILED, LEGACY, NOTHING, RESTATE, WRITTEN, HistoryStore
from orderwatch.sources.parts import Parts, row_sums

TRACKED_SCHEMA = T.StructType([
    T.StructField("item_index", T.StringType()),
    T.StructField("so_mat_index", T.StringType()),
    T.StructField("product_line", T.StringType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("requested_date", T.DateType()),
    T.StructField("confirmed_date", T.DateType()),
    T.StructField("confirmed_qty", T.LongType()),
    T.StructField("total_stock", T.LongType()),
    T.StructField("open_qty", T.LongType()),
    T.StructField("token", T.StringType()),
    T.StructField("snapshot_date", T.DateType()),
    T.StructField("run_id", T.LongType()),
])

# Lines of one item in one export from which the item is matched by joins, which
# Spark can split, not within one row.
WIDE_ITEM = 1000


@dataclass(frozen=True)
class RunPlan:
    """What staging found out about a run; ``widest_item`` is the largest number
    of tracked lines that an item has in it. ``signature`` starts with its load."""
    run_id: int
    snapshot_date: dt.date | None
    passes: bool
    tracked_lines: int
    widest_item: int
    signature: str = ""

    @property
    def tracks(self) -> bool:
        """Whether the run writes a snapshot."""
        return self.passes and self.snapshot_date is not None and self.tracked_lines > 0


def tagged_rows(kept: DataFrame, accounts: DataFrame, as_of: str, weekday: str = "Thu") -> DataFrame:
    """History rows of matched lines that carry trail and snapshot_date, flagged
    and tagged; ``as_of`` is the SQL of each row's export day.

    Flags and tags are SQL expressions evaluated in two projections, which keeps
    the plan short.
    """
    today = delivery_day_sql(as_of, weekday)
    flagged = with_account_group(kept, accounts).selectExpr(
        "*", *CHANGE_FLAGS,
        f"confirmed_date > {delivery_day_sql('requested_date', weekday)} AS overdue",
        f"confirmed_date = {today} AS next_delivery")
    return flagged.selectExpr("*", f"{focus_sql(today, weekday)} AS focus")


def advance_rows(current: DataFrame, previous: DataFrame, as_of: dt.date,
                 accounts: DataFrame, snapshot_date: dt.date, weekday: str = "Thu",
                 lines_distinct: bool = False) -> DataFrame:
    """The new snapshot's rows: current lines matched to ``previous``, flagged
    and tagged; the trail is the previous row's token followed by its trail."""
    kept = match_lines(current.select(*TRACKED_COLUMNS), previous, lines_distinct)
    trail = ("CASE WHEN prev_snapshot_date IS NULL THEN CAST(array() AS "
             "array<struct<snapshot_date:date,token:string>>) ELSE concat(array(named_struct("
             "'snapshot_date', prev_snapshot_date, 'token', prev_token)), coalesce(prev_trail, "
             "CAST(array() AS array<struct<snapshot_date:date,token:string>>))) END")
    rows = kept.selectExpr("*", f"{trail} AS trail", f"{date_literal(snapshot_date)} AS snapshot_date")
    return tagged_rows(rows, accounts, date_literal(as_of), weekday).select(*HISTORY_COLUMNS)


def tracked_from_prepared(prepared: DataFrame) -> DataFrame:
    """Tracked lines of prepared lines, with run_id and snapshot date."""
    lines_ = classify_lines(prepared).filter("tracked")
    return lines_.withColumn("open_qty", open_quantity()).withColumn("token", encode_token()).select(
        "run_id", *TRACKED_COLUMNS, "snapshot_date")


def run_figures(staged: DataFrame) -> DataFrame:
    """Per run of staged lines: snapshot_date, tracked_lines and widest_item."""
    items = staged.groupBy("run_id", "item_index").agg(
        F.max("snapshot_date").alias("snapshot_date"), F.count("*").alias("lines"))
    return items.groupBy("run_id").agg(F.max("snapshot_date").alias("snapshot_date"), F.sum("lines").alias("tracked_lines"),
                                       F.max("lines").alias("widest_item"))


class TrackerInputs:
    """Tracked lines of all exports, staged once, and each run's plan.

    ``prepared`` holds the prepared lines of every export (see
    ``operators.prepare.prepared_lines``); ``stock`` is only checked for
    duplicated materials, to record which runs fail. ``signatures``, given the
    staged parts, tell for every run what its lines and stock are; only runs with
    a new one are staged.
    """

    def __init__(self, spark: SparkSession, path: str, prepared: DataFrame, stock: DataFrame,
                 accounts: DataFrame, signatures: Callable[[Parts], dict[int, str]]):
        self.parts = Parts(spark, path, "run_id")
        self.accounts = active_accounts(accounts)

        def stage(changed: list[int], load: str) -> dict[int, list]:
            mine = F.col("run_id").isin(changed)
            target = f"{self.parts.path}/tracked/{load}"
            tracked_from_prepared(prepared.where(mine)).write.mode("overwrite").parquet(target)
            written = spark.read.schema(TRACKED_SCHEMA).parquet(target)
            bad = {r.run_id for r in failing_runs(stock_projection(stock.where(mine))).collect()}
            found = {r.run_id: r for r in run_figures(written).collect()}
            return {run: [str(found[run].snapshot_date), run not in bad, found[run].tracked_lines, found[run].widest_item]
                    if run in found else [None, run not in bad, 0, 0] for run in changed}

        self.parts.refresh(signatures(self.parts), stage)
        self.plans = [RunPlan(run, dt.date.fromisoformat(day) if day else None, passes, lines, widest, f"{part.load} {part.signature}")
                      for run, part in sorted(self.parts.parts.items()) for day, passes, lines, widest in [part.notes]]

    def current(self, run_id: int) -> DataFrame:
        """The staged tracked lines of one run, twins merged."""
        return self.all_tracked().where(F.col("run_id") == run_id).drop("run_id").distinct()

    def all_tracked(self) -> DataFrame:
        return self.parts.read("tracked", TRACKED_SCHEMA)

    def changed_items(self, runs: dict[int, str]) -> DataFrame:
        """Items whose tracked lines differ from those that ``runs`` had when their
        plans had these signatures. Loads are kept, so both states can be read."""
        staged = self.parts.spark.read.schema(T.StructType([*TRACKED_SCHEMA.fields, T.StructField("load", T.IntegerType())])).parquet(f"{self.parts.path}/tracked")
        was = reduce(lambda a, b: a | b, ((F.col("run_id") == run) & (F.col("load") == int(signature.split()[0])) for run, signature in runs.items()))
        now = reduce(lambda a, b: a | b, ((F.col("run_id") == run) & (F.col("load") == self.parts.parts[run].load) for run in runs))
        old, new = (row_sums(staged.where(state).drop("load"), "item_index", "run_id") for state in (was, now))
        return old.union(new).groupBy(*old.columns).count().where("count = 1").select("item_index").distinct()

    def plan(self, run_id: int) -> RunPlan:
        for p in self.plans:
            if p.run_id == run_id:
                return p
        raise KeyError(f"unknown run {run_id}")


def seed_legacy(store: HistoryStore, legacy_rows: DataFrame) -> None:
    """Writes the legacy sheet as the store's first partition, once."""
    if not store.state.seq:
        store.write_many(legacy_rows, None, LEGACY)


def advance_run(store: HistoryStore, inputs: TrackerInputs, run_id: int,
                weekday: str = "Thu") -> int:
    """Advances the store by one export and records it; returns rows written.

    Reads only the partition that precedes the run's snapshot date and
    replaces the partition of that date. A run whose stock sheet fails the
    uniqueness check writes nothing; both cases are recorded in the log.
    """
    plan = inputs.plan(run_id)
    if not plan.passes:
        store.record(run_id, None, None, 0, FAILED)
        return 0
    if plan.snapshot_date is None or plan.tracked_lines == 0:
        store.record(run_id, plan.snapshot_date, None, 0, NOTHING)
        return 0
    day = plan.snapshot_date
    rows = advance_rows(inputs.current(run_id), store.previous(day), run_day_of(run_id),
                        inputs.accounts, day, weekday, lines_distinct=True)
    return store.write(rows, day, run_id)


@dataclass(frozen=True)
class Step:
    """One run of a fold: the snapshot it continues (a run, a stored snapshot's
    negative day number, or nothing) and the last run that continues this one."""
    run_id: int
    snapshot_date: dt.date
    source: int | None
    last_use: int | None


def fold_steps(days: list[dt.date], plans: list[RunPlan]) -> tuple[list[Step], dict[dt.date, int]]:
    """The steps of ``plans`` in run order over a store that has snapshots of
    ``days``, and the stored snapshots they continue with the last run that does.

    A run continues the greatest snapshot date before its own, in the version that
    the latest run before it wrote.
    """
    order = sorted(days)
    newest = {day: -day.toordinal() for day in order}
    sources, last_use = {}, {}
    for plan in plans:
        place = bisect_left(order, plan.snapshot_date)
        sources[plan.run_id] = source = newest[order[place - 1]] if place else None
        if source is not None:
            last_use[source] = plan.run_id
        if plan.snapshot_date not in newest:
            order.insert(place, plan.snapshot_date)
        newest[plan.snapshot_date] = plan.run_id
    steps = [Step(p.run_id, p.snapshot_date, sources[p.run_id], last_use.get(p.run_id)) for p in plans]
    return steps, {dt.date.fromordinal(-key): run for key, run in last_use.items() if key < 0}


def _wide_items(tracked: DataFrame, steps: list[Step], stored: DataFrame, accounts: DataFrame, path: str, weekday: str) -> DataFrame:
    """History rows, with run_id, of items with very many lines: one distributed
    job a run, because Spark can split the joins of one run but not an item's fold."""
    spark = tracked.sparkSession
    written = {}
    for step in steps:
        if step.source is None:
            previous = stored.where("false")
        elif step.source < 0:
            previous = stored.where(F.col("run_id") == step.source)
        else:
            previous = written[step.source]
        rows = advance_rows(tracked.where(F.col("run_id") == step.run_id).distinct(), previous.select("item_index", "token", "trail", "snapshot_date"),
                            run_day_of(step.run_id), accounts, step.snapshot_date, weekday, lines_distinct=True)
        target = f"{path}/run_id={step.run_id}"
        rows.write.parquet(target)
        written[step.run_id] = spark.read.schema(rows.schema).parquet(target)
    return reduce(DataFrame.unionByName, (rows.withColumn("run_id", F.lit(run).cast("bigint")) for run, rows in written.items()))


def fold_runs(store: HistoryStore, tracked: DataFrame, plans: list[RunPlan], accounts: DataFrame, scratch: str,
              weekday: str = "Thu") -> DataFrame:
    """History rows, with run_id, of all ``plans`` over what the store holds.

    Items are folded side by side in one job. Those with more than ``WIDE_ITEM``
    lines in an export are matched run by run, and meanwhile kept under ``scratch``.
    """
    spark = store.spark
    steps, used = fold_steps(store.snapshot_dates(), plans)
    table = spark.createDataFrame([(s.run_id, s.snapshot_date, s.source, s.last_use) for s in steps],
                                  "run_id long, snapshot_date date, source long, last_use long")
    uses = spark.createDataFrame([(day, -day.toordinal(), run) for day, run in used.items()], "snapshot_date date, run_id long, last_use long")
    stored = store.read(list(used)).join(uses, "snapshot_date")
    wide = None
    if any(p.widest_item > WIDE_ITEM for p in plans):
        counts = tracked.join(table.select("run_id"), "run_id").groupBy("item_index", "run_id").count()
        counts.where(F.col("count") > WIDE_ITEM).select("item_index").distinct().write.parquet(f"{scratch}/items")
        items = spark.read.schema("item_index string").parquet(f"{scratch}/items")
        wide = _wide_items(tracked.join(items, "item_index", "left_semi"), steps, stored.join(items, "item_index", "left_semi"),
                           accounts, f"{scratch}/rows", weekday)
        tracked, stored = (df.join(items, "item_index", "left_anti") for df in (tracked, stored))
    rows = tagged_rows(with_previous_values(fold_items(tracked, table, stored)), accounts, as_of_sql(None), weekday).select("run_id", *HISTORY_COLUMNS)
    return rows if wide is None else rows.unionByName(wide)


def _restated(store: HistoryStore, inputs: TrackerInputs, plans: list[RunPlan], weekday: str) -> list[tuple] | None:
    """Records that replace those of ``plans`` after some of their lines changed.

    Only items with changed lines are folded again. Other rows of a snapshot are
    taken over, and a snapshot that comes out as it was keeps its version. None if
    that isn't enough, because a run is new, turned valid or invalid, or has another
    snapshot date: then any item may change.
    """
    last = {r[1]: r for r in store.state.active if r[1] is not None}
    same = all(p.run_id in last and last[p.run_id][2] == (p.snapshot_date if p.passes else None)
               and (last[p.run_id][5] == WRITTEN) == p.tracks for p in plans)
    changed = {p.run_id: store.state.inputs.get(p.run_id) for p in plans if store.state.inputs.get(p.run_id) != p.signature}
    if not same or not all(changed.values()):
        return None
    tracking = [p for p in plans if p.tracks]
    items = inputs.changed_items(changed).persist(StorageLevel.MEMORY_AND_DISK)
    tracked = inputs.all_tracked().where(F.col("run_id").isin([p.run_id for p in tracking])).join(items, "item_index", "left_semi")
    folded = fold_runs(store.before(plans[0].run_id), tracked, tracking, inputs.accounts, f"{store.path}/_wide-{uuid.uuid4().hex}",
                       weekday).persist(StorageLevel.MEMORY_AND_DISK)
    stored = store.of_versions([last[p.run_id][3] for p in tracking])
    sums = [{r.run_id: (r["rows"], r.hashes) for r in row_sums(rows, "run_id").collect()}
            for rows in (folded, stored.join(items, "item_index", "left_semi"))]
    moved = [p.run_id for p in tracking if sums[0].get(p.run_id) != sums[1].get(p.run_id)]
    rows = folded.unionByName(stored.join(items, "item_index", "left_anti")).where(F.col("run_id").isin(moved))
    written = store.write_runs(rows) if moved else {}
    for df in (items, folded):
        df.unpersist()
    return [(p.run_id, last[p.run_id][2], *written.get(p.run_id, last[p.run_id][3:5]), last[p.run_id][5], p.signature) for p in plans]


def backfill(store: HistoryStore, inputs: TrackerInputs, until: int | None = None,
             weekday: str = "Thu") -> HistoryStore:
    """Folds every export not yet recorded, in run order, over the store.

    Runs already in the log are skipped, so calling it again after a stop
    resumes after the last recorded run; ``until`` stops after that many runs
    of the calendar have been recorded. If a recorded run's lines or stock have
    changed, or a run turns up before recorded ones, all recorded runs from there
    on are restated.
    """
    plans = sorted(inputs.plans, key=lambda p: p.run_id)[:until]
    done = store.state.runs
    newest = max(done, default=0)
    stale = [p.run_id for p in plans if p.run_id < newest and p.run_id not in done
             or p.run_id in done and store.state.inputs[p.run_id] != p.signature]
    records = []
    if stale:
        records.append((min(stale), None, None, 0, RESTATE, None))
        again = _restated(store, inputs, [p for p in plans if min(stale) <= p.run_id <= newest], weekday)
        if again:
            store.record_all(records + again)
            records = []
    base = store.before(min(stale)) if records else store
    pending = [p for p in plans if p.run_id not in base.state.runs]
    tracking = [p for p in pending if p.tracks]
    written = {}
    if tracking:
        tracked = inputs.all_tracked().where(F.col("run_id").isin([p.run_id for p in tracking]))
        written = store.write_runs(fold_runs(base, tracked, tracking, inputs.accounts, f"{store.path}/_wide-{uuid.uuid4().hex}", weekday))
    store.record_all(records + [
        (p.run_id, p.snapshot_date, *written[p.run_id], WRITTEN, p.signature) if p.run_id in written
        else (p.run_id, p.snapshot_date if p.passes else None, None, 0, NOTHING if p.passes else FAILED, p.signature) for p in pending])
    return store
