"""Promise tokens: one schedule line written as ``<date>_<confirmed>/<open>``.

The tracker stores each snapshot's promise of a line as one text value, e.g.
``2023.08.31_4/10`` is 4 confirmed for 31 August with 10 still open.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from orderwatch.functions.dates import parse_export_date_sql
from orderwatch.functions.numbers import whole_number_sql


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def open_quantity(order_qty: Column | str = "order_qty",
                  delivered_qty: Column | str = "delivered_qty") -> Column:
    """Quantity still open: ordered minus delivered."""
    return _col(order_qty) - _col(delivered_qty)


def encode_token_sql(date: str = "confirmed_date", qty: str = "confirmed_qty",
                     open_qty: str = "open_qty") -> str:
    return (f"concat(date_format({date}, 'yyyy.MM.dd'), '_', CAST({qty} AS STRING), '/', "
            f"CAST({open_qty} AS STRING))")


def encode_token(confirmed_date: str = "confirmed_date", confirmed_qty: str = "confirmed_qty",
                 open_qty: str = "open_qty") -> Column:
    """``yyyy.MM.dd_<confirmed>/<open>`` with plain decimal integers."""
    return F.expr(encode_token_sql(confirmed_date, confirmed_qty, open_qty))


def token_date_sql(token: str) -> str:
    return parse_export_date_sql(f"split_part({token}, '_', 1)")


def token_qty_sql(token: str) -> str:
    tail = f"substring({token}, instr({token}, '_') + 1)"
    number = whole_number_sql(f"split_part({tail}, '/', 1)")
    return f"coalesce(CASE WHEN instr({token}, '_') > 0 THEN {number} END, 0L)"


def token_open_sql(token: str) -> str:
    tail = f"substring({token}, instr({token}, '_') + 1)"
    number = whole_number_sql(f"substring({tail}, instr({tail}, '/') + 1)")
    return f"CASE WHEN instr({token}, '_') > 0 AND instr({tail}, '/') > 0 THEN {number} END"


def token_date(token: str) -> Column:
    """Promised day: the text before the first '_', null when not a valid day."""
    return F.expr(token_date_sql(token))


def token_qty(token: str) -> Column:
    """Confirmed quantity: after the first '_' up to '/', 0 when missing or not a number."""
    return F.expr(token_qty_sql(token))


def token_open(token: str) -> Column:
    """Open quantity: the whole number after '/', null when missing or invalid."""
    return F.expr(token_open_sql(token))


def decode_token(token: str) -> Column:
    """All three parts as ``struct(date, qty, open)``; ``token`` is a column
    name or SQL expression."""
    return F.expr(f"named_struct('date', {token_date_sql(token)}, 'qty', {token_qty_sql(token)}, "
                  f"'open', {token_open_sql(token)})")
