"""Hand-derived matching cases: one item each, previous -> current tokens."""

import datetime as dt

import pytest

from orderwatch.operators.matching import confirmation_changes, lost_lines
from tests.builders import D, empty_history, previous, token, tracked

A31, S07, S14, A24 = D(2023, 8, 31), D(2023, 9, 7), D(2023, 9, 14), D(2023, 8, 24)

CASES = {
    # case: (previous tokens, current (date, qty, open) lines, rows, changed rows, improved rows)
    "M1": ([token(A31, 10, 10)], [(A31, 10, 10)], 1, 0, 0),
    "M2": ([token(A31, 10, 10)], [(S07, 10, 10)], 1, 1, 0),
    "M3": ([token(S07, 10, 10)], [(A31, 10, 10)], 1, 1, 1),
    "M4": (None, [(A31, 10, 10)], 1, 0, 1),
    "M5": ([token(A31, 4, 10), token(S07, 6, 10)], [(A31, 4, 10), (S14, 6, 10)], 2, 1, 0),
    "M6": ([token(A24, 4, 10), token(A31, 6, 10)], [(S07, 4, 10), (S14, 6, 10)], 2, 2, 0),
    "M7": ([token(A24, 5, 10), token(A31, 5, 10)], [(S07, 5, 10), (S14, 5, 10)], 4, 4, 0),
    "M8": ([token(A31, 4, 10)], [(A31, 4, 10), (S07, 6, 10)], 1, 0, 0),
    "M9": (None, [(A31, 3, 10), (S07, 5, 10)], 1, 0, 1),
    "M10": ([token(A31, 10, 10)], [(A31, 4, 10), (S07, 6, 10)], 2, 2, 0),
    "M11": ([token(A31, 10, 10)], [(A31, 10, 12)], 1, 1, 0),
}


@pytest.mark.parametrize("case", sorted(CASES))
def test_matching_case(spark, case):
    prev_tokens, lines, rows, changed, improved = CASES[case]
    current = tracked(spark, "I1", lines)
    prev = empty_history(spark) if prev_tokens is None else previous(spark, "I1", prev_tokens)
    out = confirmation_changes(current, prev).collect()
    assert len(out) == rows
    assert sum(r.changed for r in out) == changed
    assert sum(r.improved for r in out) == improved


def test_m9_keeps_the_smaller_line(spark):
    current = tracked(spark, "I1", [(A31, 3, 10), (S07, 5, 10)])
    out = confirmation_changes(current, empty_history(spark)).collect()
    assert [r.confirmed_qty for r in out] == [3]


def test_m8_loses_the_added_line(spark):
    current = tracked(spark, "I1", [(A31, 4, 10), (S07, 6, 10)])
    prev = previous(spark, "I1", [token(A31, 4, 10)])
    lost = lost_lines(current, confirmation_changes(current, prev)).collect()
    assert [(r.token, r.lines) for r in lost] == [("2023.09.07_6/10", 1)]


def test_twin_lines_merge(spark):
    current = tracked(spark, "I1", [(A31, 10, 10), (A31, 10, 10)])
    prev = previous(spark, "I1", [token(A31, 10, 10), token(A31, 10, 10)])
    assert confirmation_changes(current, prev).count() == 1


def test_snapshot_matched_with_itself_has_no_change(spark):
    lines = [(A31, 4, 10), (S07, 6, 10), (S14, 5, 12)]
    current = tracked(spark, "I1", lines)
    prev = previous(spark, "I1", [token(*x) for x in lines])
    out = confirmation_changes(current, prev)
    assert out.filter("changed").count() == 0
    assert lost_lines(current, out).count() == 0


def test_items_only_in_previous_are_not_carried(spark):
    current = tracked(spark, "I1", [(A31, 10, 10)])
    prev = previous(spark, "I2", [token(A31, 10, 10)])
    out = confirmation_changes(current, prev).collect()
    assert [r.item_index for r in out] == ["I1"]
    assert out[0].prev_token is None
