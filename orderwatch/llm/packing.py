"""Batches of similar length that waste little padding.

A histogram of all lengths decides, by dynamic programming, the bucket
boundaries with the least padding. Inside a bucket every row is padded to the
bucket's upper bound, and as many rows as fit the token budget form a batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm.numbering import number_rows
from orderwatch.llm.storage import settled
from orderwatch.sources.tables import read_table

BUCKETS = 16
TOKEN_BUDGET = 65_536
STEPS = 128  # boundaries to choose from per doubling of the length


def rounded_length(length: Column) -> Column:
    """The boundary at or above a length: exact up to 2 * STEPS, then 128 a doubling.

    It keeps the histogram at some thousand rows however long texts get.
    """
    step = F.greatest(F.lit(1.0), F.pow(2.0, F.floor(F.log2(F.greatest(length, F.lit(1))))) / STEPS)
    return (F.ceil(length / step) * step).cast("long")


def best_boundaries(uppers: list[int], rows: list[int], tokens: list[int], buckets: int) -> list[int]:
    """At most ``buckets`` of the ascending ``uppers``, the last included, such
    that padding each row to the next chosen one adds the fewest tokens.

    ``rows`` and ``tokens`` count what lies between one upper and the next.
    """
    if not uppers:
        return []
    up = np.array(uppers, dtype=np.float64)
    counts, sums = (np.concatenate([[0.0], np.cumsum(np.array(x, dtype=np.float64))]) for x in (rows, tokens))
    n = len(uppers)
    best = np.concatenate([[0.0], np.full(n, np.inf)])
    cuts = []
    for _ in range(min(buckets, n)):
        new, cut = best.copy(), np.full(n + 1, -1)
        for j in range(1, n + 1):  # the bucket's last length is uppers[j - 1]
            cost = best[:j] + up[j - 1] * (counts[j] - counts[:j]) - (sums[j] - sums[:j])
            i = int(cost.argmin())
            if cost[i] < new[j]:
                new[j], cut[j] = cost[i], i
        cuts.append(cut)
        best = new
    chosen, j = [], n
    for cut in reversed(cuts):
        if j and cut[j] >= 0:
            chosen.append(uppers[j - 1])
            j = int(cut[j])
    return chosen[::-1]


def pack(rows: DataFrame, order: list[str], length: str, buckets: int = BUCKETS,
         budget: int = TOKEN_BUDGET) -> DataFrame:
    """``rows`` with ``bucket`` (padded length), ``batch`` and ``slot``.

    Batches count from 0 in each bucket. All but the last of a bucket hold
    ``budget // bucket`` rows; a row longer than the budget is a batch of its
    own. Null and negative lengths count as 0. Nothing is cut or dropped, and
    an empty table stays empty. ``rows`` is read several times: pass a written
    table.
    """
    known = F.greatest(F.coalesce(F.col(length), F.lit(0)), F.lit(0))
    histogram = (rows.groupBy(rounded_length(known).alias("upper"))
                 .agg(F.count("*").alias("rows"), F.sum(known).alias("tokens")).orderBy("upper").collect())
    bounds = best_boundaries(*([r[k] for r in histogram] for k in ("upper", "rows", "tokens")), buckets)
    bucket = F.coalesce(*[F.when(known <= b, F.lit(b)) for b in bounds], F.lit(0)).cast("long")
    per_batch = F.greatest(F.lit(1), F.floor(F.lit(budget) / F.greatest(F.col("bucket"), F.lit(1))))
    numbered = number_rows(rows.withColumn("bucket", bucket), order, "_number", group="bucket", cells=1024)
    return (numbered.withColumn("batch", F.floor(F.col("_number") / per_batch).cast("long"))
            .withColumn("slot", (F.col("_number") % per_batch).cast("long")).drop("_number"))


def pack_documents(docs: DataFrame) -> DataFrame:
    """Each document's length in words plus an end mark, bucket, batch and slot."""
    words = F.regexp_count("text", F.lit(r"[^\x20\x09-\x0D]+"))
    rows = settled(docs.select("doc_id", (F.coalesce(words, F.lit(0)) + 1).cast("long").alias("n_tokens")))
    return pack(rows, ["doc_id", "n_tokens"], "n_tokens")


def packed_documents(spark: SparkSession, folder: str) -> DataFrame:
    """All documents in padded batches of at most 65,536 tokens."""
    return pack_documents(read_table(spark, folder, "documents"))
