"""Sheet header cells: trimmed, with each white-space run turned into '_'."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The characters Python's str.split() treats as white space: ASCII controls
# tab to carriage return, the separators 0x1C-0x1F, space, NEL, no-break space
# and the Unicode space separators, line and paragraph separators.
WHITESPACE_CLASS = (
    "[\t\n\x0b\x0c\r\x1c-\x1f \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000]"
)


def normalise_header(c: Column | str) -> Column:
    """``' Sales  document '`` -> ``'Sales_document'``; null stays null."""
    c = F.col(c) if isinstance(c, str) else c
    trimmed = F.regexp_replace(c, f"^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$", "")
    return F.regexp_replace(trimmed, f"{WHITESPACE_CLASS}+", "_")
