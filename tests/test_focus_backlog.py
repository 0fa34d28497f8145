"""Hand-derived tag, backlog and exception cases; as_of is Friday 2023-08-18."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from orderwatch.operators import backlog as bl
from orderwatch.operators import exceptions as ex
from orderwatch.operators.focus import focus_tags, overdue_flags
from orderwatch.operators.matching import confirmation_changes
from tests.builders import D, PREPARED_DDL, previous, prepared_line, token, tracked

AS_OF = D(2023, 8, 18)
KEY = 'LLC "Watched"'

TAG_CASES = {
    # case: (key account, requested, previous, confirmed, stock, focus)
    "T1": (True, D(2023, 8, 10), D(2023, 8, 31), D(2023, 9, 7), 5,
           "UBC_overdue, UBC_changed, overdue+available, "),
    "T2": (True, D(2023, 8, 10), D(2023, 8, 17), D(2023, 8, 24), 5, "UBC_changed, "),
    "T3": (False, D(2023, 8, 10), D(2023, 9, 7), D(2023, 9, 7), None, ""),
    "T4": (False, D(2023, 8, 25), D(2023, 9, 7), D(2023, 9, 7), 5, ""),
    "T5": (True, D(2023, 8, 28), D(2023, 8, 31), D(2023, 8, 31), 5, ""),
}


@pytest.mark.parametrize("case", sorted(TAG_CASES))
def test_focus_case(spark, case):
    key, requested, prev_day, confirmed, stock, focus = TAG_CASES[case]
    customer = KEY if key else "Other customer"
    current = tracked(spark, "I1", [(confirmed, 10, 10)], customer=customer, requested=requested,
                      stock=stock)
    prev = previous(spark, "I1", [token(prev_day, 10, 10)])
    accounts = spark.createDataFrame([(KEY, "UBC")], "customer_name string, account_group string")
    out = focus_tags(overdue_flags(confirmation_changes(current, prev), AS_OF), accounts, AS_OF).collect()
    assert [r.focus for r in out] == [focus]


def test_key_account_names_match_exactly(spark):
    current = tracked(spark, "I1", [(D(2023, 9, 7), 10, 10)], customer=KEY + " ",
                      requested=D(2023, 8, 10))
    prev = previous(spark, "I1", [token(D(2023, 8, 31), 10, 10)])
    accounts = spark.createDataFrame([(KEY, "UBC")], "customer_name string, account_group string")
    out = focus_tags(overdue_flags(confirmation_changes(current, prev), AS_OF), accounts, AS_OF)
    assert out.first().focus == "overdue+available, "


BACKLOG_CASES = {
    # case: (lines as (confirmed qty, confirmed day or None, delivered), created, requested, expected)
    "B1": ([(4, D(2023, 8, 31), 0), (0, None, 0)], D(2023, 8, 4), D(2023, 9, 29), 6),
    "B2": ([(4, D(2023, 8, 31), 0)], D(2023, 8, 5), D(2023, 9, 29), None),
    "B3": ([(4, D(2023, 8, 31), 0)], D(2023, 8, 4), D(2023, 9, 30), None),
    "B4": ([(4, D(2023, 8, 31), 0), (6, D(2023, 9, 7), 0)], D(2023, 8, 1), D(2023, 9, 1), None),
    "B5": ([(0, None, 0)], D(2023, 8, 1), D(2023, 9, 1), 10),
    "B6": ([(4, D(2023, 8, 31), 4)], D(2023, 8, 1), D(2023, 9, 1), 6),
}


@pytest.mark.parametrize("case", sorted(BACKLOG_CASES))
def test_backlog_case(spark, case):
    lines, created, requested, expected = BACKLOG_CASES[case]
    rows = [prepared_line(created=created, requested=requested, confirmed=d, confirmed_qty=q,
                          delivered_qty=dq) for q, d, dq in lines]
    out = bl.unconfirmed_backlog(spark.createDataFrame(rows, PREPARED_DDL), AS_OF).collect()
    assert [r.not_confirmed for r in out] == ([] if expected is None else [expected])
    if case == "B5":
        assert out[0].confirmed_date is None


def test_backlog_twins_count_twice(spark):
    rows = [prepared_line(confirmed_qty=3), prepared_line(confirmed_qty=3)]
    out = bl.unconfirmed_backlog(spark.createDataFrame(rows, PREPARED_DDL), AS_OF).collect()
    assert [r.not_confirmed for r in out] == [4]


def test_exception_anchors(spark):
    # Both anchors fall on 08.18: the latest creation day among all lines.
    rows = [
        prepared_line(item="1_10", created=AS_OF, confirmed=AS_OF, delivered_qty=2),        # part-delivered
        prepared_line(item="1_20", created=AS_OF, confirmed=D(2023, 8, 24), delivered_qty=2),  # tracked
        prepared_line(item="1_30", created=AS_OF, confirmed=D(2023, 8, 17), delivered_qty=0),  # forgotten
        prepared_line(item="1_40", created=AS_OF, confirmed=AS_OF, delivered_qty=0),        # not forgotten
    ]
    lines = ex.classify_lines(spark.createDataFrame(rows, PREPARED_DDL)).orderBy("item_index").collect()
    assert [r.part_delivered for r in lines] == [True, False, False, False]
    assert [r.tracked for r in lines] == [False, True, True, True]
    assert [r.forgotten for r in lines] == [False, False, True, False]
    assert {r.first_anchor for r in lines} == {AS_OF}
    assert {r.snapshot_date for r in lines} == {AS_OF}


def test_forgotten_preview_sorts_item_keys_as_text(spark):
    rows = [(1, "0020000015_20", D(2023, 8, 1), 1), (1, "0020000015_100", D(2023, 8, 2), 1)]
    df = spark.createDataFrame(rows, "run_id long, item_index string, confirmed_date date, confirmed_qty long")
    out = ex.forgotten_preview(df).orderBy("rank").collect()
    assert [r.item_index for r in out] == ["0020000015_100", "0020000015_20"]
