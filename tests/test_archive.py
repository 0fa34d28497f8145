"""Line versions, promise accuracy, misspelt accounts and new plants, on made-up exports."""

import datetime as dt
from collections import Counter

from orderwatch.operators.promises import missed_key_account_lines, promise_accuracy
from orderwatch.plans.plants import onboard
from tests.builders import PREPARED_DDL, prepared_line
from tests.test_ingest import order_row, sheet

D = dt.date


def test_accuracy_counts_promises_of_closed_items(spark):
    def line(run, item, confirmed):
        return prepared_line(run_id=run, item=item, confirmed=confirmed)
    orders = spark.createDataFrame([
        line(2023080101, "A_1", D(2023, 8, 10)), line(2023080201, "A_1", D(2023, 8, 10)),
        line(2023080301, "A_1", D(2023, 8, 17)), line(2023080301, "A_1", D(2023, 8, 17)),
        line(2023080101, "B_1", D(2023, 7, 31)), line(2023080201, "B_1", D(2023, 7, 31)),
        line(2023080301, "B_1", None),
        line(2023080101, "C_1", D(2023, 8, 10)), line(2023080401, "C_1", D(2023, 8, 31))], PREPARED_DDL)
    newest = spark.createDataFrame([(2023080401,)], "run_id long")
    got = {tuple(r) for r in promise_accuracy(orders, newest).collect()}
    assert got == {(1, 2, 0, 0, 2, 7.0), (-1, 1, 1, 0, 0, 0.0)}


def test_only_other_spellings_of_active_accounts_are_missed(spark):
    orders = spark.createDataFrame([prepared_line(customer=c) for c in ("ACME", "ACME ", "acme", "acme")], PREPARED_DDL)
    accounts = spark.createDataFrame([("ACME", "C1", True), ("acme", "C1", False)],
                                     "customer_name string, customer_id string, active boolean")
    got = {(r.customer_name, r.lines) for r in missed_key_account_lines(orders, accounts).collect()}
    assert got == {("ACME ", 1), ("acme", 2)}


def test_plants_are_tracked_from_their_workbooks(spark, tmp_path):
    def book(day, confirmed, **options):
        return sheet(f"in/book {day}.xlsx", [order_row("1", "10", "2023.08.01", "2023.08.24", confirmed, "5", "5")],
                     **options)

    def moved(rows):
        """The same workbooks as sheets of a second plant."""
        return [(f, s.replace("_Q1", "_Q2"), *rest) for f, s, *rest in rows]

    first = book("18.08.2023", "2023.08.31") + book("no day", "2023.08.31")
    rows = first + moved(book("18.08.2023", "2023.08.31", reorder=True))
    cells = spark.createDataFrame(rows, "file_name string, sheet_name string, row_no long, cells array<string>")
    accounts = spark.createDataFrame([], "customer_name string, account_group string, active boolean")
    got = onboard(spark, cells, accounts, str(tmp_path / "plants")).collect()
    assert {(r.plant, r.item_index, r.token, r.snapshot_date) for r in got} == {
        (plant, "1_10", "2023.08.31_5/5", D(2023, 8, 1)) for plant in ("Q1", "Q2")}
    report = spark.read.parquet(str(tmp_path / "plants/workbooks")).collect()
    assert Counter((r.plant_code, r.status) for r in report) == {
        ("Q1", "written"): 1, ("Q1", "no_day"): 1, ("Q2", "written"): 1}
