"""Reference SQL building blocks (DuckDB dialect) for the jobs' tests.

Each job module states its result as one SQL text over the input tables,
registered as views under their table names; these fragments are the shared
steps (complete rows, typed dates, sales orders, stock lookup).
"""

from orderwatch.schema import EXPORT_COLUMNS


def parsed_date(col: str) -> str:
    """A yyyy.MM.dd text as a date, null when invalid."""
    return (f"(CASE WHEN regexp_full_match({col}, '[0-9]{{4}}\\.[0-9]{{2}}\\.[0-9]{{2}}') "
            f"THEN CAST(try_strptime({col}, '%Y.%m.%d') AS DATE) END)")


def delivery_day(col: str) -> str:
    """First Thursday on or after a date (ISO day 4)."""
    return f"(CAST({col} AS DATE) + CAST((4 - isodow({col}) + 7) % 7 AS INTEGER))"


def run_day(col: str = "run_id") -> str:
    return f"CAST(strptime(CAST({col} // 100 AS VARCHAR), '%Y%m%d') AS DATE)"


COMPLETE_ROWS = ("SELECT * FROM order_lines WHERE "
                 + " AND ".join(f"{c} IS NOT NULL" for c in EXPORT_COLUMNS))

CONFORMED = f"""
SELECT run_id, sales_document, item_no, doc_category, material, material_text, customer_id,
       customer_name, customer_ref, product_line, planner,
       {parsed_date('created_on')} AS created_on,
       {parsed_date('requested_date')} AS requested_date,
       CASE WHEN confirmed_date = '#' THEN NULL ELSE {parsed_date('confirmed_date')} END AS confirmed_date,
       order_qty, confirmed_qty, delivered_qty, lead_time, loaded_at
FROM ({COMPLETE_ROWS}) c
WHERE {parsed_date('created_on')} IS NOT NULL AND {parsed_date('requested_date')} IS NOT NULL
  AND (confirmed_date = '#' OR {parsed_date('confirmed_date')} IS NOT NULL)
"""

ORDERS = f"""
SELECT *, sales_document || '_' || item_no AS item_index,
       sales_document || '_' || material AS so_mat_index
FROM ({CONFORMED}) k WHERE doc_category = 'Order'
"""

STOCK_PROJECTION = """
SELECT run_id, material, total_stock FROM stock_levels
WHERE run_id IS NOT NULL AND material IS NOT NULL AND material_text IS NOT NULL AND plant IS NOT NULL
  AND total_stock IS NOT NULL AND moving_price IS NOT NULL AND valuation_class IS NOT NULL
"""

STOCK_DUPLICATES = f"""
SELECT run_id, material, count(*) AS rows, min(total_stock) AS min_stock, max(total_stock) AS max_stock
FROM ({STOCK_PROJECTION}) s GROUP BY run_id, material HAVING count(*) > 1
"""

PREPARED = f"""
SELECT o.*, s.total_stock
FROM ({ORDERS}) o LEFT JOIN ({STOCK_PROJECTION}) s ON o.run_id = s.run_id AND o.material = s.material
WHERE o.run_id NOT IN (SELECT run_id FROM ({STOCK_DUPLICATES}) d)
"""

def classified(base: str) -> str:
    """Lines of ``base`` with both anchors and the exception flags, per run."""
    return f"""
WITH p AS ({base}),
a1 AS (SELECT run_id, max(created_on) AS first_anchor FROM p WHERE confirmed_date IS NOT NULL GROUP BY run_id),
m AS (SELECT p.*, a1.first_anchor,
             coalesce(p.confirmed_date IS NOT NULL AND p.delivered_qty > 0
                      AND p.confirmed_date <= a1.first_anchor, false) AS part_delivered
      FROM p LEFT JOIN a1 USING (run_id)),
a2 AS (SELECT run_id, max(created_on) AS snapshot_date FROM m
       WHERE confirmed_date IS NOT NULL AND NOT part_delivered GROUP BY run_id)
SELECT m.*, a2.snapshot_date,
       confirmed_date IS NOT NULL AS confirmed,
       confirmed_date IS NOT NULL AND NOT part_delivered AS tracked,
       confirmed_date IS NOT NULL AND NOT part_delivered AND delivered_qty = 0
         AND confirmed_date < a2.snapshot_date AS forgotten
FROM m LEFT JOIN a2 USING (run_id)
"""


CLASSIFIED_ORDERS = classified(ORDERS)
CLASSIFIED_PREPARED = classified(PREPARED)

TRACKED = f"""
SELECT run_id, item_index, so_mat_index, product_line, customer_name, requested_date,
       confirmed_date, confirmed_qty, total_stock, order_qty - delivered_qty AS open_qty,
       strftime(confirmed_date, '%Y.%m.%d') || '_' || CAST(confirmed_qty AS VARCHAR) || '/'
         || CAST(order_qty - delivered_qty AS VARCHAR) AS token
FROM ({CLASSIFIED_PREPARED}) c WHERE tracked
"""

# The earliest export whose stock sheet passes the uniqueness check.
FIRST_RUN = f"(SELECT min(run_id) FROM export_runs WHERE run_id NOT IN (SELECT run_id FROM ({STOCK_DUPLICATES}) d))"
