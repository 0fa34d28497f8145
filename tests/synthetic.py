"""A small made-up set of exports with odd rows, and a brute-force tracker.

The exports are invented for the tests. The brute-force tracker folds them
in plain Python, line by line, straight from the rules, so the Spark fold can
be checked against an independent implementation.
"""

from __future__ import annotations

import datetime as dt
import random
from collections import Counter

from tests.builders import ORDER_LINE_DDL

D = dt.date
RUNS = [2023080101, 2023080201, 2023080202, 2023080301, 2023080401, 2023080701, 2023080801]
FAILING_RUN = 2023080301      # its stock sheet lists a material twice
EMPTY_RUN = 2023080401        # no lines at all
KEY = 'LLC "Watched"'
CUSTOMERS = [KEY, KEY + " ", "PJSC Other", "Small Buyer"]
MATERIALS = ["M1", "M2", "M3", "M4"]
LEGACY_DAY = D(2023, 7, 28)


def _fmt(d: dt.date) -> str:
    return f"{d:%Y.%m.%d}"


def build_tables(seed: int = 7):
    rng = random.Random(seed)
    items = [(f"{9000000 + i:010d}", str(10 * (j + 1))) for i in range(6) for j in range(3)]
    promise = {it: [D(2023, 8, 10) + dt.timedelta(days=rng.randrange(0, 28)) for _ in range(3)]
               for it in items}
    lines, stock = [], []
    for run in RUNS:
        day = D(run // 1000000, run // 10000 % 100, run // 100 % 100)
        exported = dt.datetime(day.year, day.month, day.day, 7, 0)
        if run != EMPTY_RUN:
            for n, (doc, no) in enumerate(items):
                if rng.random() < 0.1 and run != RUNS[0]:
                    continue                               # item missing from this export
                customer = CUSTOMERS[n % len(CUSTOMERS)]
                material = MATERIALS[n % len(MATERIALS)]
                created = day - dt.timedelta(days=rng.choice([0, 1, 3, 20]))
                requested = created + dt.timedelta(days=rng.randrange(5, 30))
                order_qty = rng.choice([4, 10, 12])
                n_lines = rng.choice([1, 2, 2, 3])
                for k in range(n_lines):
                    if rng.random() < 0.3:
                        promise[(doc, no)][k] += dt.timedelta(days=rng.choice([-7, 7, 14]))
                    confirmed = _fmt(promise[(doc, no)][k])
                    qty = order_qty // n_lines if k < n_lines - 1 else order_qty - (order_qty // n_lines) * (n_lines - 1)
                    delivered = rng.choice([0, 0, 0, 0, 1])
                    if rng.random() < 0.1:
                        confirmed, qty = "#", 0
                    category = "Order" if n % 7 else "Returns"
                    row = (run, doc, no, category, material, "text", "C" + str(n % 4), customer,
                           "ref", "10", "P1", "H", "HT", "P100", _fmt(created), _fmt(requested),
                           confirmed, order_qty, qty, delivered, 1.0, "14",
                           exported + dt.timedelta(minutes=k))
                    lines.append(row)
                    if rng.random() < 0.05:
                        lines.append(row)                  # twin line
            odd = (run, "0000009999", "10", "Order", "M1", "text", "C9", "Late Payer", None,
                   "10", "P1", "H", "HT", "P100", _fmt(day), _fmt(day), _fmt(day), 5, 5, 0, 1.0,
                   "14", exported)
            lines.append(odd)                              # a gap: dropped as incomplete
            bad = list(odd)
            bad[8], bad[15] = "ref", f"{day:%d.%m.%Y}"
            lines.append(tuple(bad))                       # quarantined: day written dd.MM.yyyy
        for m, material in enumerate(MATERIALS):
            stock.append((run, material, "text", "P100", rng.choice([0, 3, 8, -1]), 1.5, "3100"))
        if run == FAILING_RUN:
            stock.append((run, "M2", "text", "P100", 99, 1.5, "3100"))
    runs = [(r, f"exports/book_{r}.xlsx", "P100", "orders_P100", "stock_P100",
             dt.datetime(r // 1000000, r // 10000 % 100, r // 100 % 100, 7, 0), "scheduler") for r in RUNS]
    accounts = [(KEY, "0000000001", "UBC", True, D(2021, 1, 1)),
                ("PJSC Other", "0000000002", "UBC", False, D(2020, 1, 1))]
    sheet = []
    for n, (doc, no) in enumerate(items[:10]):
        cells = [{"column": f"Confirmation_{_fmt(LEGACY_DAY - dt.timedelta(days=i))}",
                  "token": None if (i == 2 or (n == 3 and i == 0)) else
                  f"{_fmt(promise[(doc, no)][0] - dt.timedelta(days=i))}_{4}/{10}"} for i in range(3)]
        if n == 5:
            cells[1]["token"] = " " + cells[1]["token"]     # a malformed legacy token
        row = (f"{doc}_{no}", f"{doc}_{MATERIALS[n % 4]}", "10", CUSTOMERS[n % 4], _fmt(LEGACY_DAY),
               _fmt(LEGACY_DAY), 4, 5, "", 10, False, True, False, cells)
        sheet.append(row)
        if n == 2:
            sheet.append(row)                              # a repeated legacy row
    return {"lines": lines, "stock": stock, "runs": runs, "accounts": accounts, "sheet": sheet}


def write_folder(spark, folder: str, seed: int = 7) -> dict:
    t = build_tables(seed)
    spark.createDataFrame(t["lines"], ORDER_LINE_DDL).write.parquet(f"{folder}/order_lines.parquet")
    spark.createDataFrame(t["stock"], "run_id long, material string, material_text string, plant string, "
                          "total_stock long, moving_price double, valuation_class string") \
        .write.parquet(f"{folder}/stock_levels.parquet")
    spark.createDataFrame(t["runs"], "run_id long, file_name string, plant string, order_sheet string, "
                          "stock_sheet string, exported_at timestamp_ntz, exported_by string") \
        .write.parquet(f"{folder}/export_runs.parquet")
    spark.createDataFrame(t["accounts"], "customer_name string, customer_id string, account_group string, "
                          "active boolean, since date").write.parquet(f"{folder}/key_accounts.parquet")
    spark.createDataFrame(t["sheet"], "item_index string, so_mat_index string, product_line string, "
                          "customer_name string, requested_date string, confirmed_date string, "
                          "confirmed_qty long, total_stock long, focus string, open_qty long, "
                          "changed boolean, improved boolean, overdue boolean, "
                          "confirmations array<struct<column:string,token:string>>") \
        .write.parquet(f"{folder}/tracker_sheets.parquet")
    return t


# -- the brute-force tracker -------------------------------------------------------------

def _parse(text):
    try:
        if text is None or len(text) != 10 or text[4] != "." or text[7] != ".":
            return None
        if not (text[:4] + text[5:7] + text[8:]).isdigit():
            return None
        return dt.datetime.strptime(text, "%Y.%m.%d").date()
    except ValueError:
        return None


def _qty(tok):
    if tok is None or "_" not in tok:
        return 0
    part = tok.split("_", 1)[1].split("/", 1)[0].strip()
    body = part[1:] if part[:1] in "+-" else part
    return int(part) if body.isdigit() else 0


def _thursday(d):
    return d + dt.timedelta(days=(3 - d.weekday()) % 7)


def brute_backfill(t: dict) -> Counter:
    """Every row of the final store, folded line by line."""
    store = {}
    for r in t["sheet"]:
        cells = r[13]
        day = _parse(cells[0]["column"][len("Confirmation_"):])
        trail = tuple((_parse(c["column"][len("Confirmation_"):]), c["token"]) for c in cells[1:]
                      if c["token"] is not None)
        row = (r[0], r[1], r[2], r[3], _parse(r[4]), _parse(r[5]), r[6], r[7], r[9], cells[0]["token"],
               r[8], r[10], r[11], r[12], trail, day)
        store.setdefault(day, []).append(row)
    keys = {a[0]: a[2] for a in t["accounts"] if a[3]}
    for run in sorted(x[0] for x in t["runs"]):
        stock = [s for s in t["stock"] if s[0] == run and all(v is not None for v in s)]
        mats = Counter(s[1] for s in stock)
        if any(n > 1 for n in mats.values()):
            continue
        level = {s[1]: s[4] for s in stock}
        as_of = D(run // 1000000, run // 10000 % 100, run // 100 % 100)
        orders = []
        for ln in t["lines"]:
            if ln[0] != run or any(v is None for v in ln[1:22]):
                continue
            created, requested = _parse(ln[14]), _parse(ln[15])
            confirmed = None if ln[16] == "#" else _parse(ln[16])
            if created is None or requested is None or (ln[16] != "#" and confirmed is None):
                continue
            if ln[3] != "Order":
                continue
            orders.append(dict(item=ln[1] + "_" + ln[2], so_mat=ln[1] + "_" + ln[4], pl=ln[9],
                               customer=ln[7], created=created, requested=requested, confirmed=confirmed,
                               order=ln[17], qty=ln[18], delivered=ln[19], stock=level.get(ln[4])))
        confirmed = [o for o in orders if o["confirmed"] is not None]
        if not confirmed:
            continue
        first = max(o["created"] for o in confirmed)
        kept = [o for o in confirmed if not (o["delivered"] > 0 and o["confirmed"] <= first)]
        if not kept:
            continue
        day = max(o["created"] for o in kept)
        earlier = [d for d in store if d is not None and d < day]
        prev_rows = store.get(max(earlier), []) if earlier else []
        out = []
        for item in sorted({o["item"] for o in kept}):
            cur = {(o["item"], o["so_mat"], o["pl"], o["customer"], o["requested"], o["confirmed"],
                    o["qty"], o["stock"], o["order"] - o["delivered"],
                    f"{o['confirmed']:%Y.%m.%d}_{o['qty']}/{o['order'] - o['delivered']}")
                   for o in kept if o["item"] == item}
            prev = {(p[9], p[14], p[15]) for p in prev_rows if p[0] == item}
            pairs = [(c, p) for c in cur for p in (prev or [None])]
            differs = lambda c, p: p is None or p[0] is None or p[0] != c[9]
            settled = {c[9] for c, p in pairs if not differs(c, p)}
            pairs = [(c, p) for c, p in pairs
                     if not (differs(c, p) and (c[9] in settled or (p is not None and p[0] in settled)))]
            gap = lambda c, p: abs(c[6] - _qty(p[0] if p else None))
            if max(c[8] for c, _ in pairs) != sum(c[6] for c, _ in pairs):
                least = min(gap(c, p) for c, p in pairs)
                pairs = [(c, p) for c, p in pairs if gap(c, p) == least]
            for c, p in pairs:
                prev_token = p[0] if p else None
                prev_day = _parse(prev_token.split("_")[0]) if prev_token else None
                changed = prev_token is not None and prev_token != c[9]
                improved = True if prev_day is None else c[5] < prev_day
                overdue = c[5] > _thursday(c[4])
                nxt = c[5] == _thursday(as_of)
                group = keys.get(c[3])
                focus = ""
                if group and overdue and not nxt:
                    focus += group + "_overdue, "
                if group and changed and not improved and overdue:
                    focus += group + "_changed, "
                if overdue and not nxt and (c[7] or 0) > 0 and _thursday(c[4]) <= _thursday(as_of):
                    focus += "overdue+available, "
                trail = (((p[2], p[0]),) + tuple(p[1])) if p else ()
                out.append((c[0], c[1], c[2], c[3], c[4], c[5], c[6], c[7], c[8], c[9], focus, changed,
                            improved, overdue, trail, day))
        store[day] = out
    return Counter(row for rows in store.values() for row in rows)
