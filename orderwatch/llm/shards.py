"""Reproducible shuffle of a corpus into shards.

A keyed Feistel permutation of the row numbers 0..n-1 gives every row a place
in a shuffled order. Place p lies in shard ``p % shards`` at slot
``p // shards``, so where a row goes, and which row lies at a place, can be
computed without a table.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm.numbering import number_rows
from orderwatch.llm.storage import settled
from orderwatch.llm.wordhash import mix
from orderwatch.sources.tables import read_table

ROUNDS = 6
SHARDS = 16


def permute(numbers, n: int, seed: int = 0, inverse: bool = False) -> np.ndarray:
    """The place of each row number in a shuffle of 0..n-1, or with ``inverse``
    the row number at each place.

    The Feistel network permutes the smallest even-bit range that holds n;
    results beyond n walk on along their cycle until they fall below it.
    """
    half = np.uint64(max(1, (max(n - 1, 1).bit_length() + 1) // 2))
    mask = (np.uint64(1) << half) - np.uint64(1)
    keys = mix(np.arange(1, ROUNDS + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                + np.uint64(seed % 2**64))
    out = np.asarray(numbers, dtype=np.uint64).copy()
    if out.size and int(out.max()) >= n:
        raise ValueError(f"row numbers must be below {n}")
    walking = np.arange(out.size)
    while walking.size:
        left, right = out[walking] >> half, out[walking] & mask
        if inverse:
            for key in keys[::-1]:
                left, right = right ^ (mix(left + key) & mask), left
        else:
            for key in keys:
                left, right = right, left ^ (mix(right + key) & mask)
        out[walking] = (left << half) | right
        walking = walking[out[walking] >= n]
    return out.astype(np.int64)


def shard_rows(rows: DataFrame, order: list[str], shards: int = SHARDS, seed: int = 0) -> DataFrame:
    """``rows`` with ``shard`` and ``slot``.

    Shards differ by one row at most and their slots run from 0 without gaps.
    Equal seeds and rows give equal results whatever the partitioning. Rows
    that repeat each other in ``order`` get places of their own. An empty
    table stays empty. ``rows`` is read several times: pass a written table.
    """
    n = rows.count()

    @F.pandas_udf("long")
    def place(numbers: pd.Series) -> pd.Series:
        return pd.Series(permute(numbers.to_numpy(), n, seed))

    return (number_rows(rows, order, "_number").withColumn("_place", place("_number"))
            .withColumn("shard", (F.col("_place") % shards).cast("int"))
            .withColumn("slot", F.floor(F.col("_place") / shards).cast("long"))
            .drop("_number", "_place"))


def shuffled_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents dealt to 16 shards of equal row counts in a shuffled order,
    with the size and checksum a loader needs to verify them."""
    text = F.encode("text", "UTF-8")
    rows = settled(read_table(spark, folder, "documents").select(
        "doc_id", (F.coalesce(F.octet_length("text"), F.lit(0)) + 1).cast("long").alias("size"),
        F.crc32(F.coalesce(text, F.lit(b""))).alias("text_crc32")))
    return shard_rows(rows, ["doc_id", "size", "text_crc32"]).select(
        "doc_id", "size", "text_crc32", F.lit("rows").alias("law"), "shard", "slot",
        F.lit(None).cast("int").alias("grown_shard"))
