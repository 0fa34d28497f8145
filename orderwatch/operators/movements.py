"""Which earlier line each current line of an item comes from.

Lines whose token is unchanged pair with each other. The rest of an item's old and
new lines are aligned in order of promised day: the side with fewer lines pairs
completely, with the least change in quantity, then in days.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

LINE = ["confirmed_date", "confirmed_qty", "open_qty", "token"]
MOVES = ("run_id long, previous_run_id long, item_index string, change string, prev_token string, token string, "
         "days_moved int, qty_moved long")


def aligned(fewer: np.ndarray, more: np.ndarray) -> list[int]:
    """For each row of ``fewer`` (day, quantity) the row of ``more`` it pairs with,
    in order, at the least total difference in quantity, then in days; the earliest
    rows of ``more`` if tied.

    Dynamic programming from the end: one pass over ``more`` for each row of
    ``fewer``, of which one bit a place is kept.
    """
    spans = [int(max(fewer[:, c].max(), more[:, c].max()) - min(fewer[:, c].min(), more[:, c].min())) + 1 for c in (0, 1)]
    weight = len(fewer) * spans[0] + 1  # a unit of quantity outweighs all days
    never = (len(fewer) * spans[1] + 1) * weight
    kind = np.int64 if never < 2**61 else object
    fewer, more = fewer.astype(kind), more.astype(kind)
    best, taken = np.zeros(len(more) + 1, kind), []
    for day, quantity in fewer[::-1]:
        paired = np.abs(more[:, 1] - quantity) * weight + np.abs(more[:, 0] - day) + best[1:]
        best = np.append(np.minimum.accumulate(paired[::-1])[::-1], never).astype(kind)
        best = np.minimum(best, never)
        taken.append(np.packbits((paired == best[:-1]).astype(bool)))
    places, at = [], 0
    for bits in reversed(taken):
        at += int(np.argmax(np.unpackbits(bits, count=len(more))[at:]))
        places.append(at)
        at += 1
    return places


def item_moves(old: list[tuple], new: list[tuple]) -> Iterator[tuple]:
    """(change, prev_token, token, days_moved, qty_moved) for an item's lines whose
    tokens differ, each given as in ``LINE`` with the day as a number."""
    old, new = sorted(old), sorted(new)
    fewer, more = (old, new) if len(old) <= len(new) else (new, old)
    places = aligned(*(np.array([line[:2] for line in side], np.int64) for side in (fewer, more))) if fewer else []
    for line, place in zip(fewer, places, strict=True):
        before, after = (line, more[place]) if fewer is old else (more[place], line)
        yield "changed", before[3], after[3], after[0] - before[0], after[1] - before[1]
    for place in sorted(set(range(len(more))) - set(places)):
        token = more[place][3]
        yield ("added", None, token, None, None) if more is new else ("dropped", token, None, None, None)


def line_movements(tracked: DataFrame, calendar: DataFrame) -> DataFrame:
    """Every line that changed, came or went between consecutive runs.

    ``tracked`` holds lines with run_id, item_index and ``LINE``; ``calendar`` holds
    (run_id, previous_run_id). Repeated lines count one by one. Only lines without
    an equal token on the other side are brought together, by run and item.
    """
    counts = tracked.groupBy("run_id", "item_index", *LINE).agg(F.count("*").alias("n"))
    steps = F.broadcast(calendar.where("previous_run_id IS NOT NULL"))  # one row per export
    new = counts.join(steps, "run_id").withColumnRenamed("n", "new")
    old = (counts.withColumnsRenamed({"run_id": "previous_run_id", "n": "old"}).join(steps, "previous_run_id"))
    keys = ["run_id", "previous_run_id", "item_index", *LINE]
    rest = (new.unionByName(old, allowMissingColumns=True).groupBy(*keys)
            .agg((F.coalesce(F.sum("new"), F.lit(0)) - F.coalesce(F.sum("old"), F.lit(0))).alias("more")).where("more != 0"))
    groups = rest.groupBy(*keys[:3]).agg(F.collect_list(F.struct(
        F.unix_date("confirmed_date").alias("day"), "confirmed_qty", "open_qty", "token", "more")).alias("lines"))

    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for *key, lines in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                sides = [[tuple(line.values())[:4] for line in lines for _ in range(sign * line["more"])] for sign in (-1, 1)]
                found += [(*key, *move) for move in item_moves(*sides)]
            if found:
                types = (pa.int64(), pa.int64(), *[pa.string()] * 4, pa.int32(), pa.int64())
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*found, strict=True), types, strict=True)],
                                                 [field.split()[0] for field in MOVES.split(", ")])

    return groups.mapInArrow(match, MOVES)
