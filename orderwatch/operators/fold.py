"""The delivery tracker of many exports in one pass over the items.

A snapshot depends on the one before it, but an item's rows depend only on rows of
the same item. So the lines of all exports are brought together once, item by
item, and each item is folded over its exports on its own. Which snapshot an
export continues follows from the snapshot dates and is known before.

The rules are those of ``operators.matching``. Lines of an item that share a token
pair alike, so they are one promise with several variants here. An item's lines
stand in one row meanwhile; callers keep items with very many lines out (see
``plans.tracker``).

While an item is folded, lines and trails are only places in Arrow arrays, so earlier
snapshots are not copied for every export that follows.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.tokens import token_qty

LINE = ["token", "confirmed_date", "confirmed_qty", "open_qty", "so_mat_index", "product_line", "customer_name", "requested_date", "total_stock"]
FOLDED = ("item_index string, run_id long, snapshot_date date, token string, confirmed_date date, confirmed_qty long, open_qty long, "
          "so_mat_index string, product_line string, customer_name string, requested_date date, total_stock long, prev_token string, "
          "trail array<struct<snapshot_date:date,token:string>>")

# Trail entries that one batch of folded rows holds, or little more.
BATCH_ENTRIES = 500_000


def continued(promises: list[tuple], before: list[tuple]) -> list[tuple]:
    """The kept pairs of an item's promises with its rows in the snapshot before, and their gaps.

    A promise is (token, confirmed_qty, open_qty, its lines), a row (token,
    confirmed_qty, ...); promises of an item that is new there pair with None.
    """
    if not before:
        pairs = [(promise, None, abs(promise[1])) for promise in promises]
    else:
        settled = {promise[0] for promise in promises} & {row[0] for row in before}
        still_open = [row for row in before if row[0] not in settled]
        pairs = [(promise, row, abs(promise[1] - row[1])) for promise in promises
                 for row in ([r for r in before if r[0] == promise[0]] if promise[0] in settled else still_open)]
    if not pairs or max(p[2] for p, _, _ in pairs) == sum(p[1] * len(p[3]) for p, _, _ in pairs):
        return pairs
    least = min(gap for _, _, gap in pairs)
    return [pair for pair in pairs if pair[2] == least]


def fold_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Folds Arrow batches of items (see ``fold_items``) into rows of ``FOLDED``."""

    def lists(array):
        """How many values each list has, and all values."""
        return pc.fill_null(pc.list_value_length(array), 0).to_pylist(), array.flatten()

    for batch in batches:
        n_lines, lines = lists(batch.column("lines"))
        n_known, known = lists(batch.column("known"))
        n_older, older = lists(known.field("trail"))
        # What trails are made of: lines on their export's day, stored rows, and the trails of these.
        days, tokens = (pa.concat_arrays([part.field(c) for part in (lines, known, older)]) for c in ("snapshot_date", "token"))
        values = list(zip(*(lines.field(c).to_pylist() for c in ("run_id", "source", "token", "confirmed_qty", "open_qty")), strict=True))
        stored = list(zip(*(known.field(c).to_pylist() for c in ("run_id", "token", "confirmed_qty")), n_older, strict=True))

        def folded(rows: list[tuple]) -> pa.RecordBatch:
            item, line = (pa.array(places, pa.int64()) for places in list(zip(*rows, strict=True))[:2])
            ends, entries = [0], []
            for _, _, trail in rows:
                entries += trail
                ends.append(len(entries))
            previous = tokens.take(pa.array([trail[0] if trail else None for _, _, trail in rows], pa.int64()))
            entries = pa.array(entries, pa.int64())
            trails = pa.ListArray.from_arrays(pa.array(ends, pa.int32()), pa.StructArray.from_arrays(
                [days.take(entries), tokens.take(entries)], ["snapshot_date", "token"]))
            own = {c: lines.field(c).take(line) for c in ("run_id", "snapshot_date", *LINE)}
            return pa.RecordBatch.from_pydict({"item_index": batch.column("item_index").take(item), **own, "prev_token": previous, "trail": trails})

        rows, held, line, row, entry = [], 0, 0, 0, len(lines) + len(known)
        for item, (lines_here, known_here) in enumerate(zip(n_lines, n_known, strict=True)):
            snapshots, runs = defaultdict(list), defaultdict(dict)
            for place in range(row, row + known_here):
                snapshot, token, qty, length = stored[place]
                snapshots[snapshot].append((token, qty, [len(lines) + place, *range(entry, entry + length)]))
                entry += length
            for place in range(line, line + lines_here):
                run, source, token, qty, still_open = values[place]
                runs[run, source].setdefault(token, (token, qty, still_open, []))[3].append(place)
            for (run, source), promises in sorted(runs.items(), key=lambda known: known[0][0]):
                now = []
                for (token, qty, _, places), before, _ in continued(list(promises.values()), snapshots.get(source, [])):
                    trail = before[2] if before else []
                    now.append((token, qty, [places[0], *trail]))
                    rows += [(item, place, trail) for place in places]
                    held += len(places) * (len(trail) + 1)
                snapshots[run] = now
            line, row = line + lines_here, row + known_here
            if held > BATCH_ENTRIES:
                yield folded(rows)
                rows, held = [], 0
        if rows:
            yield folded(rows)


def fold_items(tracked: DataFrame, steps: DataFrame, stored: DataFrame) -> DataFrame:
    """The kept pairs of every run: tracked columns, ``prev_token``, ``trail``,
    ``run_id`` and ``snapshot_date``.

    ``tracked`` holds tracked lines with run_id; twins count as one. ``steps`` has one row
    for each run: run_id, snapshot_date and ``source`` (the run whose snapshot it
    continues, null if none). ``stored`` holds rows of earlier snapshots as item_index,
    token, trail, snapshot_date, with the run_id by which steps name the snapshot.
    """
    by_item = (tracked.drop("snapshot_date").join(F.broadcast(steps.select("run_id", "snapshot_date", "source")), "run_id").repartition("item_index")
               .groupBy("item_index").agg(F.collect_set(F.struct("run_id", "snapshot_date", "source", *LINE)).alias("lines")))
    row = F.struct("run_id", "snapshot_date", "token", token_qty("token").alias("confirmed_qty"), "trail")
    before = (stored.select("item_index", "run_id", "snapshot_date", "token", "trail").dropDuplicates()
              .groupBy("item_index").agg(F.collect_list(row).alias("known")))
    return by_item.join(before, "item_index", "left").select("item_index", "lines", "known").mapInArrow(fold_batches, FOLDED)
