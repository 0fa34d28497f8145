"""Gapless row numbers without one task seeing all rows."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

CELLS = 4096


def number_rows(df: DataFrame, order: list[str], name: str, group: str | None = None,
                cells: int = CELLS) -> DataFrame:
    """``df`` with ``name``: 0, 1, 2, ... without gaps, within each ``group`` if given.

    Rows are dealt by a hash of ``order`` to a fixed number of cells, numbered
    inside their cell and shifted by the rows of the cells before. The result
    depends on the rows alone, not on partitions or retries; rows equal in
    ``order`` may swap numbers. ``df`` is read twice, so pass a written table.
    The offsets are ``cells`` rows for each group and are broadcast: a grouping
    column must have a bounded number of values.
    """
    keys = [group] if group else []
    dealt = df.withColumn("_cell", F.pmod(F.xxhash64(*order), F.lit(cells)).cast("int"))
    before = Window.partitionBy(*keys).orderBy("_cell").rowsBetween(Window.unboundedPreceding, -1)
    offsets = (dealt.groupBy(*keys, "_cell").agg(F.count("*").alias("_rows"))
               .select(*keys, "_cell", F.coalesce(F.sum("_rows").over(before), F.lit(0)).alias("_offset")))
    inside = F.row_number().over(Window.partitionBy(*keys, "_cell").orderBy(*order))
    return (dealt.withColumn("_inside", inside).join(F.broadcast(offsets), [*keys, "_cell"])
            .withColumn(name, F.col("_offset") + F.col("_inside") - 1)
            .drop("_cell", "_inside", "_offset"))
