"""Matching one export's tracked lines to the previous tracker snapshot.

For every item (order line key) the current lines are paired with the
previous snapshot's rows of the same item:

1. pair every current line with every previous row, or with nothing;
   identical pairs merge;
2. a pair is *unchanged* when both tokens are equal; the item's unchanged
   tokens are settled promises;
3. every differing pair that reuses a settled token, on either side, is
   dropped;
4. when the remaining pairs do not balance (largest open quantity differs
   from the summed confirmed quantity), only the pairs whose confirmed
   quantity moved least are kept, ties included;
5. each kept pair is flagged ``changed`` and ``improved``.

Steps 1 to 3 are one join that never builds the pairs step 3 would drop:
settled tokens are found first, then a settled line meets only the rows with
its own token, and an open line only open rows. Item figures are partial
aggregates joined back. No step needs a whole item in one task, so adaptive
execution can split an item of any size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.functions.tokens import token_date_sql, token_qty_sql

PAIR_COLUMNS = ["item_index", "confirmed_date", "confirmed_qty", "open_qty", "token",
                "prev_token", "prev_date", "prev_qty"]


def previous_rows(previous: DataFrame) -> DataFrame:
    """The previous snapshot as distinct (item, token, trail, date)."""
    return previous.selectExpr("item_index", "token AS prev_token", "trail AS prev_trail",
                               "snapshot_date AS prev_snapshot_date").dropDuplicates()


def with_previous_values(pairs: DataFrame) -> DataFrame:
    """Adds ``prev_date`` and ``prev_qty``, decoded from the previous token."""
    return pairs.selectExpr("*", f"{token_date_sql('prev_token')} AS prev_date",
                            f"{token_qty_sql('prev_token')} AS prev_qty")


def candidate_pairs(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Every current line with every previous row of its item, or with nothing.

    Twin lines and equal previous rows are merged before the join (map-side,
    so a heavily repeated row costs no shuffle volume); the pair set is then
    already distinct.
    """
    return with_previous_values(
        current.dropDuplicates().join(previous_rows(previous), "item_index", "left"))


def unchanged_tokens(current: DataFrame, previous: DataFrame) -> DataFrame:
    """Distinct (item, token) whose token appears unchanged in the previous snapshot."""
    return (current.select("item_index", "token")
            .join(previous.select("item_index", "token"), ["item_index", "token"], "left_semi").distinct())


def pruned_pairs(current: DataFrame, previous: DataFrame, lines_distinct: bool = False) -> DataFrame:
    """The candidate pairs without the differing ones that reuse a settled token.

    ``_settled`` is a row's token where the other side has it too, else null;
    rows pair when theirs are equal or both null. An open line whose item has
    only settled previous rows is dropped; one whose item is new stays, paired
    with nothing. ``lines_distinct`` says that twin lines are merged already.
    """
    lines = current if lines_distinct else current.dropDuplicates()
    previous = previous_rows(previous)
    before = previous.selectExpr("item_index", "prev_token AS token").distinct().withColumn("_both", F.lit(True))
    now = lines.selectExpr("item_index", "token AS prev_token").distinct().withColumn("_both", F.lit(True))
    new = lines.join(previous.select("item_index"), "item_index", "left_anti")
    lines = (lines.join(before, ["item_index", "token"], "left")
             .selectExpr(*lines.columns, "CASE WHEN _both THEN token END AS _settled"))
    rows = (previous.join(now, ["item_index", "prev_token"], "left")
            .selectExpr("item_index AS _item", "prev_token", "prev_trail", "prev_snapshot_date",
                        "CASE WHEN _both THEN prev_token END AS _prev_settled"))
    meet = (F.col("item_index") == F.col("_item")) & F.col("_settled").eqNullSafe(F.col("_prev_settled"))
    pairs = lines.join(rows, meet).drop("_item", "_settled", "_prev_settled")
    return with_previous_values(pairs.unionByName(new, allowMissingColumns=True))


def balance_gap_filter(pruned: DataFrame) -> DataFrame:
    """Unbalanced items keep only their pairs at the smallest quantity gap.

    Balanced: the item's largest open quantity equals its summed confirmed
    quantity over the remaining pairs. Ties at the smallest gap all stay, so
    two lines can give four rows.
    """
    scored = pruned.selectExpr("*", "abs(confirmed_qty - prev_qty) AS gap")
    figures = scored.groupBy("item_index").agg(
        (F.max("open_qty") == F.sum("confirmed_qty")).alias("balanced"), F.min("gap").alias("_min_gap"))
    # Spark splits a skewed join only where both sides come straight from a
    # shuffle, not from a grouping; the rebalance makes it shuffle the figures.
    figures = figures.hint("rebalance")
    return scored.join(figures, "item_index").filter("balanced OR gap = _min_gap").drop("_min_gap")


# changed: a previous token exists and differs; improved: the promised day
# moved earlier, or there is no previous day.
CHANGE_FLAGS = [
    "prev_token IS NOT NULL AND prev_token <> token AS changed",
    "coalesce(confirmed_date < prev_date, true) AS improved",
]


def match_lines(current: DataFrame, previous: DataFrame, lines_distinct: bool = False) -> DataFrame:
    """The kept pairs of current lines and previous rows."""
    return balance_gap_filter(pruned_pairs(current, previous, lines_distinct))


def confirmation_changes(current: DataFrame, previous: DataFrame) -> DataFrame:
    """The kept pairs of current lines against the previous snapshot, flagged."""
    return match_lines(current, previous).selectExpr("*", *CHANGE_FLAGS)


def lost_lines(current: DataFrame, changes: DataFrame) -> DataFrame:
    """Current (item, token) values that matching dropped, with their line counts."""
    counted = current.groupBy("item_index", "token").agg(F.count(F.lit(1)).alias("lines"))
    kept = changes.select("item_index", "token").distinct()
    return counted.join(kept, ["item_index", "token"], "left_anti")
