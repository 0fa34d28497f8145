"""Jobs of the delivery tracker: matching, tags and the history store.

Single-export jobs match the earliest export (or ``run_id``) against the
legacy sheet, the state the tracker starts from. Store-wide reports read the
backfilled store, which is built once per input folder under the work
folder and resumed if a previous build stopped.
"""

from __future__ import annotations

import datetime as dt
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.functions.dates import format_export_date, run_day_of, snapshot_label
from orderwatch.functions.tokens import decode_token
from orderwatch.operators import exceptions as ex
from orderwatch.operators import focus as fo
from orderwatch.operators import matching as mt
from orderwatch.operators import prepare as pr
from orderwatch.plans import orders as jobs
from orderwatch.plans import layers, sql
from orderwatch.plans.storage import job_dir, lasting_dir
from orderwatch.plans.tracker import (TrackerInputs, advance_rows, advance_run, backfill,
                                      seed_legacy)
from orderwatch.schema import TRACKED_COLUMNS
from orderwatch.sources import legacy as lg
from orderwatch.sources import tables as tb
from orderwatch.session import fingerprint
from orderwatch.sources.history_store import HistoryStore
from orderwatch.sources.parts import Parts

RESUME_POINT = 0.5   # share of runs a stopped backfill completed, by default


# -- legacy sheet ----------------------------------------------------------------------

def legacy_history_import(spark: SparkSession, folder: str) -> DataFrame:
    return lg.legacy_history_import(tb.tracker_sheets(spark, folder))


def legacy_history_trim(spark: SparkSession, folder: str, label: str | None = None) -> DataFrame:
    return lg.legacy_history_trim(tb.tracker_sheets(spark, folder), label)


def token_decode(spark: SparkSession, folder: str) -> DataFrame:
    return lg.token_decode(tb.tracker_sheets(spark, folder))


LEGACY_TOKENS_SQL = f"""
SELECT item_index, CAST(e.pos AS INTEGER) AS position, e.c."column" AS "column", e.c.token AS token
FROM (SELECT item_index, unnest(list_zip(confirmations, range(1, len(confirmations) + 1))) AS z
      FROM tracker_sheets) s, LATERAL (SELECT z[1] AS c, z[2] AS pos) e
"""

def _label_date(col: str) -> str:
    return f"(CASE WHEN starts_with({col}, 'Confirmation_') THEN {sql.parsed_date(f'substr({col}, 14)')} END)"


LEGACY_HISTORY_IMPORT_SQL = f"""
SELECT item_index, so_mat_index, product_line, customer_name,
       {sql.parsed_date('requested_date')} AS requested_date,
       {sql.parsed_date('confirmed_date')} AS confirmed_date,
       confirmed_qty, total_stock, open_qty, confirmations[1].token AS token, focus, changed, improved,
       overdue,
       coalesce([{{'snapshot_date': {_label_date('e."column"')}, 'token': e.token}}
                 FOR e IN confirmations[2:] IF e.token IS NOT NULL],
                CAST([] AS STRUCT(snapshot_date DATE, token VARCHAR)[])) AS trail,
       {_label_date('confirmations[1]."column"')} AS snapshot_date
FROM tracker_sheets
"""

LEGACY_HISTORY_TRIM_SQL = """
WITH s AS (SELECT row_number() OVER () AS rid, item_index, confirmations FROM tracker_sheets),
c AS (SELECT rid, item_index, z[2] AS pos, z[1]."column" AS col, z[1].token AS token
      FROM (SELECT rid, item_index, unnest(list_zip(confirmations, range(1, len(confirmations) + 1))) AS z
            FROM s) u),
k AS (SELECT col FROM c GROUP BY col HAVING count(token) > 0)
SELECT item_index, CAST(row_number() OVER (PARTITION BY rid ORDER BY pos) AS INTEGER) AS position,
       col AS "column", token
FROM c WHERE col IN (SELECT col FROM k)
"""

TOKEN_DECODE_SQL = f"""
WITH t AS ({LEGACY_TOKENS_SQL}),
p AS (SELECT *, CASE WHEN strpos(token, '_') > 0 THEN substr(token, strpos(token, '_') + 1) END AS tail
      FROM t)
SELECT item_index, position, "column", token,
       {sql.parsed_date("split_part(token, '_', 1)")} AS token_date,
       coalesce(CASE WHEN regexp_full_match(split_part(tail, '/', 1), '\\s*[+-]?[0-9]+\\s*')
                     THEN TRY_CAST(trim(split_part(tail, '/', 1)) AS BIGINT) END, 0) AS token_qty,
       CASE WHEN strpos(tail, '/') > 0
             AND regexp_full_match(substr(tail, strpos(tail, '/') + 1), '\\s*[+-]?[0-9]+\\s*')
            THEN TRY_CAST(trim(substr(tail, strpos(tail, '/') + 1)) AS BIGINT) END AS token_open
FROM p
"""


# -- one export against the legacy sheet -----------------------------------------------

def _run(spark: SparkSession, folder: str, run_id: int | None) -> int:
    return tb.first_run_id(spark, folder) if run_id is None else run_id


def run_tracked_lines(spark: SparkSession, folder: str, run_id: int) -> DataFrame:
    """One export's tracked lines (fails when its stock lists a material twice)."""
    lines = layers.prepared_run(spark, folder, run_id)
    return ex.tracked_lines(lines).select(*TRACKED_COLUMNS)


def _pairs(spark, folder, run_id=None):
    run = _run(spark, folder, run_id)
    current = run_tracked_lines(spark, folder, run)
    previous = legacy_history_import(spark, folder)
    return run, current, previous


def candidate_pairs(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    return mt.candidate_pairs(current, previous).select(*mt.PAIR_COLUMNS)


def unchanged_tokens(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    return mt.unchanged_tokens(current, previous)


def pruned_pairs(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    return mt.pruned_pairs(current, previous).select(*mt.PAIR_COLUMNS)


def balance_gap_filter(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    kept = mt.match_lines(current, previous)
    return kept.select(*mt.PAIR_COLUMNS, "gap", "balanced")


CHANGE_COLUMNS = ["item_index", "so_mat_index", "customer_name", "requested_date",
                  "confirmed_date", "confirmed_qty", "open_qty", "total_stock", "token",
                  "prev_token", "changed", "improved"]


def confirmation_changes(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    return mt.confirmation_changes(current, previous).select(*CHANGE_COLUMNS)


def lost_lines(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    _, current, previous = _pairs(spark, folder, run_id)
    return mt.lost_lines(current, mt.confirmation_changes(current, previous))


def tagged_changes(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    run, current, previous = _pairs(spark, folder, run_id)
    as_of = run_day_of(run)
    accounts = fo.active_accounts(tb.key_accounts(spark, folder))
    flagged = fo.overdue_flags(mt.confirmation_changes(current, previous), as_of)
    return fo.focus_tags(flagged, accounts, as_of)


def focus_tags(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    return tagged_changes(spark, folder, run_id).select(
        "item_index", "token", "prev_token", "customer_name", "total_stock", "changed",
        "improved", "overdue", "focus")


def available_overdue(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    return (tagged_changes(spark, folder, run_id).filter(fo.has_tag(fo.AVAILABLE_TAG))
            .select("item_index", "so_mat_index", "requested_date", "confirmed_date", "open_qty",
                    "total_stock"))


# Matching of the earliest export against the legacy sheet, as SQL.
_CURRENT = f"SELECT * EXCLUDE (run_id) FROM ({sql.TRACKED}) t WHERE run_id = {sql.FIRST_RUN}"
_LEGACY = f"""
SELECT item_index, confirmations[1].token AS prev_token,
       [{{'snapshot_date': {sql.parsed_date("substr(e.column, 14)")}, 'token': e.token}}
        FOR e IN confirmations[2:] IF e.token IS NOT NULL] AS prev_trail
FROM tracker_sheets
"""
CANDIDATE_PAIRS_SQL = f"""
WITH c AS (SELECT DISTINCT * FROM ({_CURRENT}) x),
p AS (SELECT DISTINCT * FROM ({_LEGACY}) y),
j AS (SELECT c.*, p.prev_token, p.prev_trail FROM c LEFT JOIN p USING (item_index)),
t AS (SELECT *, CASE WHEN strpos(prev_token, '_') > 0 THEN substr(prev_token, strpos(prev_token, '_') + 1) END AS tail
      FROM j)
SELECT *, {sql.parsed_date("split_part(prev_token, '_', 1)")} AS prev_date,
       coalesce(CASE WHEN regexp_full_match(split_part(tail, '/', 1), '\\s*[+-]?[0-9]+\\s*')
                     THEN TRY_CAST(trim(split_part(tail, '/', 1)) AS BIGINT) END, 0) AS prev_qty,
       prev_token IS NULL OR prev_token <> token AS differs
FROM t
"""
UNCHANGED_TOKENS_SQL = f"""
SELECT DISTINCT item_index, token FROM ({CANDIDATE_PAIRS_SQL}) p WHERE NOT differs
"""
PRUNED_PAIRS_SQL = f"""
WITH p AS ({CANDIDATE_PAIRS_SQL}), u AS ({UNCHANGED_TOKENS_SQL})
SELECT * FROM p
WHERE NOT (differs AND (EXISTS (SELECT 1 FROM u WHERE u.item_index = p.item_index AND u.token = p.token)
                        OR EXISTS (SELECT 1 FROM u WHERE u.item_index = p.item_index AND u.token = p.prev_token)))
"""
BALANCE_GAP_FILTER_SQL = f"""
WITH p AS ({PRUNED_PAIRS_SQL}),
s AS (SELECT *, abs(confirmed_qty - prev_qty) AS gap,
             max(open_qty) OVER (PARTITION BY item_index) = sum(confirmed_qty) OVER (PARTITION BY item_index) AS balanced,
             min(abs(confirmed_qty - prev_qty)) OVER (PARTITION BY item_index) AS min_gap
      FROM p)
SELECT * EXCLUDE (min_gap) FROM s WHERE balanced OR gap = min_gap
"""
CONFIRMATION_CHANGES_SQL = f"""
SELECT *, prev_token IS NOT NULL AND prev_token <> token AS changed,
       coalesce(confirmed_date < prev_date, true) AS improved
FROM ({BALANCE_GAP_FILTER_SQL}) b
"""
LOST_LINES_SQL = f"""
SELECT item_index, token, count(*) AS lines FROM ({_CURRENT}) c
WHERE NOT EXISTS (SELECT 1 FROM ({CONFIRMATION_CHANGES_SQL}) k
                  WHERE k.item_index = c.item_index AND k.token = c.token)
GROUP BY item_index, token
"""
_AS_OF = f"{sql.run_day(sql.FIRST_RUN)}"
FOCUS_TAGS_SQL = f"""
WITH k AS ({CONFIRMATION_CHANGES_SQL}),
f AS (SELECT k.*, a.account_group,
             confirmed_date > {sql.delivery_day('requested_date')} AS overdue,
             confirmed_date = {sql.delivery_day(_AS_OF)} AS next_delivery
      FROM k LEFT JOIN (SELECT * FROM key_accounts WHERE active) a USING (customer_name))
SELECT *, concat_ws('',
    CASE WHEN account_group IS NOT NULL AND overdue AND NOT next_delivery THEN account_group || '_overdue, ' END,
    CASE WHEN account_group IS NOT NULL AND changed AND NOT improved AND overdue THEN account_group || '_changed, ' END,
    CASE WHEN overdue AND NOT next_delivery AND coalesce(total_stock > 0, false)
              AND {sql.delivery_day('requested_date')} <= {sql.delivery_day(_AS_OF)} THEN 'overdue+available, ' END
  ) AS focus
FROM f
"""
AVAILABLE_OVERDUE_SQL = f"SELECT * FROM ({FOCUS_TAGS_SQL}) t WHERE focus LIKE '%overdue+available%'"


# -- the history store ---------------------------------------------------------------

def tracker_inputs(spark: SparkSession, folder: str) -> TrackerInputs:
    """Staged tracked lines, brought up to date with the exports in ``folder``."""
    path = f"{lasting_dir(spark, folder)}/tracker-inputs"
    lines = layers.conformed_parts(spark, folder).parts

    def signatures(staged: Parts) -> dict[int, str]:
        stock = staged.signatures(tb.table_path(folder, "stock_levels"))
        return {run: f"{lines[run].signature if run in lines else ''} {stock.get(run, '')}"
                for run in tb.run_ids(tb.export_runs(spark, folder))}

    return TrackerInputs(spark, path, layers.prepared(spark, folder), tb.stock_levels(spark, folder),
                         tb.key_accounts(spark, folder), signatures)


def fresh_store(spark: SparkSession, folder: str, name: str) -> HistoryStore:
    """A new, empty store folder for one job call."""
    return HistoryStore(spark, f"{job_dir(spark, folder)}/{name}-{uuid.uuid4().hex[:8]}")


def history_bootstrap(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """First tracker run on an empty store: the run's snapshot partition."""
    run = _run(spark, folder, run_id)
    inputs = tracker_inputs(spark, folder)
    store = fresh_store(spark, folder, "bootstrap")
    advance_run(store, inputs, run)
    day = inputs.plan(run).snapshot_date
    return store.read([day]) if day else store.empty()


def _seeded_store(spark, folder, name) -> HistoryStore:
    store = fresh_store(spark, folder, name)
    seed_legacy(store, legacy_history_import(spark, folder))
    return store


def history_advance(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """One export advanced over a store holding the legacy sheet: its new partition."""
    run = _run(spark, folder, run_id)
    inputs = tracker_inputs(spark, folder)
    store = _seeded_store(spark, folder, "advance")
    advance_run(store, inputs, run)
    day = inputs.plan(run).snapshot_date
    return store.read([day]) if day else store.empty()


def history_rerun(spark: SparkSession, folder: str, run_id: int | None = None) -> DataFrame:
    """The run advanced, then run again twice for the same snapshot date.

    Each rerun reads the partition before the snapshot date, never the date
    itself, so the partition it leaves equals the first run's.
    """
    run = _run(spark, folder, run_id)
    inputs = tracker_inputs(spark, folder)
    store = _seeded_store(spark, folder, "rerun")
    for _ in range(3):
        advance_run(store, inputs, run)
    day = inputs.plan(run).snapshot_date
    return store.read([day]) if day else store.empty()


def backfill_store(spark: SparkSession, folder: str) -> HistoryStore:
    """The store after folding every export over the legacy sheet. It lasts: new
    exports continue it. Another legacy sheet or list of key accounts, which shape
    every snapshot, starts another store."""
    inputs = tracker_inputs(spark, folder)
    shaped_by = fingerprint(spark, [tb.table_path(folder, name) for name in ("tracker_sheets", "key_accounts")])
    store = HistoryStore(spark, f"{lasting_dir(spark, folder)}/history-{shaped_by}")
    seed_legacy(store, legacy_history_import(spark, folder))
    return backfill(store, inputs)


def history_backfill(spark: SparkSession, folder: str) -> DataFrame:
    return backfill_store(spark, folder).read()


def history_backfill_resume(spark: SparkSession, folder: str, completed: int | None = None) -> DataFrame:
    """A backfill stopped after ``completed`` runs and inside the next one, resumed.

    The stop leaves an unrecorded, partly written partition behind; the
    resumed fold ignores it, continues with the next run and needs no
    recomputation of the runs already recorded.
    """
    inputs = tracker_inputs(spark, folder)
    total = len(inputs.plans)
    k = int(total * RESUME_POINT) if completed is None else completed
    store = _seeded_store(spark, folder, "resume")
    backfill(store, inputs, until=k)
    ordered = sorted(inputs.plans, key=lambda p: p.run_id)
    if k < total and ordered[k].passes and ordered[k].snapshot_date is not None:
        nxt = ordered[k]
        partial = advance_rows(inputs.current(nxt.run_id), store.previous(nxt.snapshot_date),
                               run_day_of(nxt.run_id), inputs.accounts, nxt.snapshot_date,
                               lines_distinct=True).limit(3)
        (partial.drop("snapshot_date").write.mode("errorifexists")
         .parquet(f"{store.path}/snapshot_date={nxt.snapshot_date.isoformat()}/version=stopped-{nxt.run_id}"))
    resumed = HistoryStore(spark, store.path)
    return backfill(resumed, inputs).read()


def latest_history_scan(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """The snapshot preceding ``day`` (default: the newest snapshot date)."""
    store = backfill_store(spark, folder)
    target = day or max(store.snapshot_dates())
    return store.previous(target).select("item_index", "token", "trail", "focus", "snapshot_date")


def history_trail_limit(spark: SparkSession, folder: str, keep: int = 10) -> DataFrame:
    """Backfilled rows with the trail cut to its ``keep`` newest entries."""
    rows = backfill_store(spark, folder).read()
    return rows.select("item_index", "token", F.slice("trail", 1, keep).alias("trail"), "snapshot_date")


def history_wide(spark: SparkSession, folder: str, day: dt.date | None = None) -> DataFrame:
    """A snapshot in sheet layout: attributes, flags, then one
    ``Confirmation_<date>`` column per snapshot, newest (the current token) first.

    The snapshot dates name the columns, so they are read to the driver (one
    value per partition). Each row's cells come from its own trail, so no row leaves
    its place.
    """
    store = backfill_store(spark, folder)
    target = day or max(store.snapshot_dates())
    rows = store.read([target])
    promised = F.concat(F.array(F.struct("snapshot_date", "token")), "trail")
    days, tokens = F.transform(promised, lambda e: e["snapshot_date"]), F.transform(promised, lambda e: e["token"])
    found = rows.select(F.explode(days).alias("day")).where("day IS NOT NULL").distinct()
    labels = sorted(((r.day, r.label) for r in found.select("day", snapshot_label("day").alias("label")).collect()), reverse=True)
    attrs = ["item_index", "so_mat_index", "product_line", "customer_name", "requested_date", "confirmed_date", "confirmed_qty",
             "total_stock", "focus", "open_qty", "changed", "improved", "overdue"]
    return rows.select(*attrs, days.alias("_days"), tokens.alias("_tokens")).select(*attrs, *(
        F.get("_tokens", F.array_position("_days", F.lit(day)).cast("int") - 1).alias(label) for day, label in labels))


# -- reports over the history store ----------------------------------------------------

def key_account_alerts(spark: SparkSession, folder: str, group: str = "UBC") -> DataFrame:
    rows = backfill_store(spark, folder).read()
    overdue, changed = fo.has_tag(group + fo.OVERDUE_SUFFIX), fo.has_tag(group + fo.CHANGED_SUFFIX)
    return rows.filter(overdue | changed).select(
        "snapshot_date", "item_index", "customer_name", "token", "focus",
        overdue.alias("ubc_overdue"), changed.alias("ubc_changed"))


def focus_trend(spark: SparkSession, folder: str, group: str = "UBC") -> DataFrame:
    rows = backfill_store(spark, folder).read()
    return rows.groupBy("snapshot_date").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("changed").alias("changed_rows"),
        F.count_if("improved").alias("improved_rows"),
        F.count_if("overdue").alias("overdue_rows"),
        F.count_if(fo.has_tag(group + fo.OVERDUE_SUFFIX)).alias("ubc_overdue"),
        F.count_if(fo.has_tag(group + fo.CHANGED_SUFFIX)).alias("ubc_changed"),
        F.count_if(fo.has_tag(fo.AVAILABLE_TAG)).alias("overdue_available"))


def _run_rows(spark, folder) -> DataFrame:
    """Store rows written by export runs (the legacy partition left out)."""
    store = backfill_store(spark, folder)
    days = [d for d, (_, _, run) in store.state.versions.items() if run is not None]
    return store.read(days)


def promise_drift_by_customer(spark: SparkSession, folder: str) -> DataFrame:
    rows = _run_rows(spark, folder)
    return (rows.groupBy("customer_name").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if("changed").alias("changed_rows"),
        F.count_if(F.col("changed") & ~F.col("improved")).alias("slipped_rows"))
        .withColumn("slip_share", F.col("slipped_rows") / F.col("rows")))


def material_overdue_available(spark: SparkSession, folder: str) -> DataFrame:
    rows = backfill_store(spark, folder).read().filter(fo.has_tag(fo.AVAILABLE_TAG))
    material = F.substring(F.col("so_mat_index"), F.instr("so_mat_index", "_") + 1, 2**31 - 1)
    return rows.withColumn("material", material).groupBy("snapshot_date", "material").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("open_qty").alias("open_qty"),
        F.max("total_stock").alias("total_stock"))


def history_row_inflation(spark: SparkSession, folder: str) -> DataFrame:
    """Per snapshot written by a run: rows, items, and items whose stored rows
    outnumber the tracked lines of the run that wrote the partition."""
    inputs = tracker_inputs(spark, folder)
    store = backfill_store(spark, folder)
    writers = [(d, run) for d, (_, _, run) in store.state.versions.items() if run is not None]
    if not writers:
        return spark.createDataFrame([], "snapshot_date date, rows long, items long, "
                                         "inflated_items long, max_rows_per_item long")
    writer = spark.createDataFrame(writers, "snapshot_date date, run_id long")
    per_item = (store.read([d for d, _ in writers]).groupBy("snapshot_date", "item_index")
                .agg(F.count(F.lit(1)).alias("n")))
    lines = (inputs.all_tracked().drop("snapshot_date").join(writer, "run_id")
             .groupBy("snapshot_date", "item_index").agg(F.count("*").alias("tracked")))
    joined = per_item.join(lines, ["snapshot_date", "item_index"], "left")
    return joined.groupBy("snapshot_date").agg(
        F.sum("n").alias("rows"), F.count(F.lit(1)).alias("items"),
        F.count_if(F.col("n") > F.coalesce("tracked", F.lit(0))).alias("inflated_items"),
        F.max("n").alias("max_rows_per_item"))


def run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """One row per export: exception counts, backlog counts, history rows written.

    A run whose stock sheet fails the check has null date and counts.
    """
    store = backfill_store(spark, folder)
    counts = ex.delivery_exceptions(jobs.prepared(spark, folder)).select(
        "run_id", "snapshot_date", "part_delivered_lines", "forgotten_lines", "tracked_lines")
    trend = jobs.backlog_trend(spark, folder).select("run_id", "short_items", "backlog_items")
    log = store.log().filter(F.col("run_id").isNotNull())
    last = Window.partitionBy("run_id").orderBy(F.col("seq").desc())
    written = (log.withColumn("_n", F.row_number().over(last)).filter("_n = 1")
               .select("run_id", F.col("rows").alias("history_rows"), "status"))
    bad = pr.failing_runs(pr.stock_projection(tb.stock_levels(spark, folder))).withColumn("_bad", F.lit(True))
    base = (tb.export_runs(spark, folder).select("run_id")
            .join(counts, "run_id", "left").join(trend, "run_id", "left")
            .join(written, "run_id", "left").join(bad, "run_id", "left"))
    ok = F.col("_bad").isNull()
    zero = F.lit(0).cast("bigint")
    return base.select(
        "run_id", F.when(ok, F.col("snapshot_date")).alias("snapshot_date"),
        *[F.when(ok, F.coalesce(c, zero)).alias(c) for c in
          ("part_delivered_lines", "forgotten_lines", "tracked_lines", "short_items",
           "backlog_items", "history_rows")])


def slip_risk_model(spark: SparkSession, folder: str) -> DataFrame:
    """Scores the newest snapshot's promises by their risk of slipping at the
    next export, with a model learned from all earlier snapshots."""
    from orderwatch.operators.slip import score_latest
    store = backfill_store(spark, folder)
    return score_latest(store.read(), max(store.snapshot_dates()))


def promises(rows: DataFrame, oldest: dt.date | None) -> DataFrame:
    """Distinct promises in history rows: item_index, snapshot_date, token and its parts.

    Trails repeat the tokens of earlier snapshots, so they count only before
    ``oldest``, the first dated snapshot of the store.
    """
    own = rows.select("item_index", "snapshot_date", "token")
    older = (rows.select("item_index", F.inline("trail"))
             .filter(F.col("snapshot_date") < F.lit(oldest).cast("date")))
    decoded = decode_token("token")
    return (own.unionByName(older).filter(F.col("token").isNotNull()).distinct()
            .select("item_index", "snapshot_date", "token", decoded["date"].alias("promised_date"),
                    decoded["qty"].alias("confirmed_qty"), decoded["open"].alias("open_qty")))


def tracker_item_history(spark: SparkSession, folder: str, item_index: str | None = None) -> DataFrame:
    """What was promised for each item (or one) in every snapshot, in date order."""
    store = backfill_store(spark, folder)
    rows = store.read()
    if item_index is not None:
        rows = rows.filter(F.col("item_index") == item_index)
    return promises(rows, min(store.snapshot_dates(), default=None)).orderBy(
        "item_index", "snapshot_date", "promised_date")


def alert_episodes(spark: SparkSession, folder: str) -> DataFrame:
    """Focus tags as alerts with a beginning and an end: the stretches of snapshots
    in which an item keeps a tag."""
    store = backfill_store(spark, folder)
    days = spark.createDataFrame(list(enumerate(store.snapshot_dates())), "place int, snapshot_date date")
    tagged = (store.read(store.snapshot_dates())
              .select("item_index", "snapshot_date", "customer_name", F.explode(F.split("focus", fo.TAG_SEPARATOR)).alias("tag")).where("tag != ''")
              .groupBy("item_index", "tag", "snapshot_date").agg(F.max("customer_name").alias("customer_name")).join(F.broadcast(days), "snapshot_date"))
    stretch = F.col("place") - F.row_number().over(Window.partitionBy("item_index", "tag").orderBy("place"))
    newest = F.lit(max(store.snapshot_dates(), default=None)).cast("date")
    return (tagged.withColumn("stretch", stretch).groupBy("item_index", "tag", "stretch")
            .agg(F.min("snapshot_date").alias("first_snapshot"), F.max("snapshot_date").alias("last_snapshot"),
                 F.count("*").alias("snapshots"), F.max("customer_name").alias("customer_name"))
            .withColumn("still_open", F.col("last_snapshot") == newest).drop("stretch"))


SHEET_ORDER = ["sheet", "item_index", "confirmed_date"]


def tracker_workbook(spark: SparkSession, folder: str, target: str | None = None) -> DataFrame:
    """The tracker as planners know it: one dated sheet for each snapshot that runs
    wrote, sorted by item and promised day, with promises newest first.

    Under ``target``, ``sheets`` holds the rows with one column for each run date,
    and ``forgotten`` the forgotten lines of the run that wrote the sheet. Rows are
    dealt out by ranges of the order, so the files of a sheet, read by name, are
    sorted and no task sorts a whole snapshot.
    """
    store = backfill_store(spark, folder)
    base = target or f"{job_dir(spark, folder)}/workbook-{uuid.uuid4().hex[:8]}"
    writers = {day: run for day, (_, _, run) in store.state.versions.items() if run is not None}
    cells = F.concat(F.array(F.struct(snapshot_label("snapshot_date").alias("column"), "token")), F.transform(
        F.filter("trail", lambda e: e["token"].isNotNull()),
        lambda e: F.struct(snapshot_label(e["snapshot_date"]).alias("column"), e["token"].alias("token"))))
    # The days sort as their texts do. Texts and columns are made only after the rows
    # are dealt out, so finding the ranges reads stored rows alone.
    order = ["snapshot_date", "item_index", "confirmed_date"]
    stored = store.read(list(writers))
    sheet = [snapshot_label("snapshot_date").alias("sheet"), "item_index", "so_mat_index", "product_line", "customer_name",
             format_export_date("requested_date").alias("requested_date"), format_export_date("confirmed_date").alias("confirmed_date"),
             "confirmed_qty", "total_stock", "focus", "open_qty", "changed", "improved", "overdue"]
    promised = F.concat(F.array(F.struct("snapshot_date", "token")), F.filter("trail", lambda e: e["token"].isNotNull()))
    days = F.transform(promised, lambda e: e["snapshot_date"])
    labels = sorted((r.day, r.label) for r in stored.select(F.explode(days).alias("day")).where("day IS NOT NULL").distinct()
                    .select("day", snapshot_label("day").alias("label")).collect())
    dealt = stored.repartitionByRange(*order).select(
        *sheet, days.alias("_days"), F.transform(promised, lambda e: e["token"]).alias("_tokens"),
        F.array_min(days).alias("_oldest"), F.array_max(days).alias("_newest")).sortWithinPartitions(*SHEET_ORDER)
    wide = dealt.select(*dealt.columns[:-4], *(
        F.when(F.lit(day).between(F.col("_oldest"), F.col("_newest")), F.get("_tokens", F.array_position("_days", F.lit(day)).cast("int") - 1))
        .alias(label) for day, label in reversed(labels)))
    wide.write.mode("overwrite").partitionBy("sheet").parquet(f"{base}/sheets")
    sheets = spark.createDataFrame(list(writers.items()), "snapshot_date date, run_id long").select(
        snapshot_label("snapshot_date").alias("sheet"), "run_id")
    (ex.forgotten_lines(layers.prepared(spark, folder)).join(sheets, "run_id")
     .repartitionByRange(*SHEET_ORDER).sortWithinPartitions(*SHEET_ORDER)
     .write.mode("overwrite").partitionBy("sheet").parquet(f"{base}/forgotten"))
    return stored.orderBy(*order).select(*sheet, cells.alias("confirmations"))
