import datetime as dt

from pyspark.sql import functions as F

from orderwatch.functions.dates import delivery_day, parse_export_date, run_day
from orderwatch.functions.headers import normalise_header
from orderwatch.functions.tokens import decode_token, encode_token


def test_delivery_day_examples(spark):
    days = [dt.date(2023, 8, 14), dt.date(2023, 8, 17), dt.date(2023, 8, 18), dt.date(2023, 8, 20)]
    df = spark.createDataFrame([(d,) for d in days], "d date")
    got = dict(df.select("d", delivery_day("d").alias("t")).collect())
    assert got == {dt.date(2023, 8, 14): dt.date(2023, 8, 17), dt.date(2023, 8, 17): dt.date(2023, 8, 17),
                   dt.date(2023, 8, 18): dt.date(2023, 8, 24), dt.date(2023, 8, 20): dt.date(2023, 8, 24)}


def test_delivery_day_laws(spark):
    start = dt.date(2020, 1, 1)
    df = spark.range(0, 800).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("d"))
    out = df.select("d", delivery_day("d").alias("t"), delivery_day(delivery_day("d")).alias("tt")).collect()
    for r in out:
        assert r.t.isoweekday() == 4
        assert 0 <= (r.t - r.d).days <= 6
        assert r.tt == r.t


def test_parse_export_date_rejects_other_forms(spark):
    texts = ["2023.08.14", "#", "14.08.2023", " 2023.08.14", "2023.02.30", "2023.8.14", None]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    got = [r.d for r in df.select(parse_export_date("t").alias("d")).collect()]
    assert got == [dt.date(2023, 8, 14), None, None, None, None, None, None]


def test_run_day(spark):
    df = spark.createDataFrame([(2023091402,)], "run_id long")
    assert df.select(run_day().alias("d")).first().d == dt.date(2023, 9, 14)


def test_token_round_trip(spark):
    df = spark.createDataFrame([(dt.date(2023, 8, 31), 4, 10), (dt.date(2023, 1, 2), 0, -3)],
                               "confirmed_date date, confirmed_qty long, open_qty long")
    rows = df.select(encode_token().alias("t")).select("t", decode_token("t").alias("d")).collect()
    assert rows[0].t == "2023.08.31_4/10"
    assert (rows[0].d.date, rows[0].d.qty, rows[0].d.open) == (dt.date(2023, 8, 31), 4, 10)
    assert rows[1].t == "2023.01.02_0/-3"
    assert (rows[1].d.qty, rows[1].d.open) == (0, -3)


def test_token_decode_tolerates_malformed(spark):
    tokens = [None, " 2023.07.27_3/6", "2023.05.25_5", "2023.06.15_x/2", "junk"]
    df = spark.createDataFrame([(t,) for t in tokens], "t string")
    got = [(r.d.date, r.d.qty, r.d.open) for r in df.select(decode_token("t").alias("d")).collect()]
    assert got == [(None, 0, None), (None, 3, 6), (dt.date(2023, 5, 25), 5, None),
                   (dt.date(2023, 6, 15), 0, 2), (None, 0, None)]


def test_normalise_header(spark):
    cells = [" Sales  document ", "Confirmed\nDate", "Sold-To\tParty", " PL ", None, "Comment"]
    df = spark.createDataFrame([(c,) for c in cells], "c string")
    got = [r.n for r in df.select(normalise_header("c").alias("n")).collect()]
    assert got == ["Sales_document", "Confirmed_Date", "Sold-To_Party", "PL", None, "Comment"]
    for c, n in zip(cells, got):
        if c is not None:
            assert n == "_".join(c.split())
