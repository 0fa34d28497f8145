"""Exact top-k inner-product search by three-phase uniform thresholds.

A score is the sum of partial scores over slices of the dimensions. First,
each block of candidates lists its best partial scores for every query; the
exact totals of those rows give a score that the k-th result is sure to reach.
Second, that cutoff goes to all blocks, and each collects the rows that reach
an equal share of it in some slice: a row below the share everywhere stays
below the cutoff. Third, only the collected rows get exact totals.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.llm.storage import settled
from orderwatch.sources.tables import read_table

BLOCK_ROWS = 4096
QUERY_ROWS = 1024
SLICES = 4
NONE = -2**63  # the cutoff of a query with fewer than k candidates


def _matrix(rows: pa.ListScalar, field: str) -> np.ndarray:
    vectors = rows.values.field(field)
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def _partial_scores(cell: dict) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Ids of queries and candidates, and partial scores [slice, query, candidate].

    Floating-point products of integers are exact below 2**53; beyond it, 64-bit
    integers take over. A query's own row gets no partial score to be found by.
    """
    q, c = _matrix(cell["queries"], "vector"), _matrix(cell["rows"], "vector")
    exact = float(np.abs(q).max(initial=0)) * float(np.abs(c).max(initial=0)) * max(q.shape[1], 1) < 2**53
    kind = np.float64 if exact else np.int64
    parts = np.array_split(np.arange(q.shape[1]), SLICES)
    scores = np.stack([(q[:, p].astype(kind) @ c[:, p].astype(kind).T).astype(np.int64) for p in parts])
    return (cell["queries"].values.field("id").to_numpy(), cell["rows"].values.field("id").to_numpy(), scores)


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
    for batch in batches:
        for i in range(batch.num_rows):
            yield {name: batch.column(name)[i] for name in batch.schema.names}


def exact_top_k(candidates: DataFrame, queries: DataFrame, k: int) -> DataFrame:
    """The ``k`` best ``candidates`` of each query: query_id, rank, id, score.

    Both tables have ``id`` and ``vector`` (array of long). Ties go to the
    smaller id, a query's own id never answers it, and with fewer candidates
    all are returned. Null ids and vectors, and vectors holding nulls, take no
    part; of rows that share an id, the smallest vector does. Shorter vectors
    are padded with zeros. Scores must fit 64 bits.
    """
    def clean(df: DataFrame) -> DataFrame:
        whole = df.where("id is not null and vector is not null and not exists(vector, x -> x is null)")
        return settled(whole.groupBy("id").agg(F.min("vector").alias("vector")))

    candidates, queries = clean(candidates), clean(queries)
    sizes = [df.agg(F.count("*"), F.coalesce(F.max(F.size("vector")), F.lit(0))).first() for df in (candidates, queries)]
    dims = max(1, *(s[1] for s in sizes))
    n_rows, n_queries = -(-sizes[0][0] // BLOCK_ROWS) or 1, -(-sizes[1][0] // QUERY_ROWS) or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector"))).alias("vector")

    def blocks(df: DataFrame, n: int, name: str, other: int, other_name: str, *more: str) -> DataFrame:
        packed = df.groupBy(F.pmod(F.xxhash64("id"), F.lit(n)).alias(name)).agg(
            F.collect_list(F.struct("id", padded, *more)).alias("rows" if name == "r" else "queries"))
        return packed.withColumn(other_name, F.explode(F.sequence(F.lit(0).cast("long"), F.lit(other - 1).cast("long"))))

    def cells(queries: DataFrame, *more: str) -> DataFrame:
        """Each block of queries beside each block of candidates.

        The planner takes the blocks for as small as the table they come from, though
        each is repeated for every block of the other side. The hint keeps it from
        gathering them on the driver to broadcast them.
        """
        return blocks(candidates, n_rows, "r", n_queries, "q").join(
            blocks(queries, n_queries, "q", n_rows, "r", *more).hint("merge"), ["r", "q"]).select("rows", "queries")

    def gather(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            ids, others, scores = _partial_scores(cell)
            lists = []
            for i, own in enumerate(ids):
                free = np.flatnonzero(others != own)
                some = scores[:, i, free]
                top = np.argpartition(-some, k - 1, axis=1)[:, :k] if len(free) > k else np.arange(len(free))
                lists.append(np.sort(some[:, np.unique(top)].sum(axis=0))[::-1][:k])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(lists, pa.list_(pa.int64()))], ["id", "scores"])

    local = cells(queries).mapInArrow(gather, "id long, scores array<long>")
    best = F.sort_array(F.flatten(F.collect_list("scores")), asc=False)
    cutoffs = settled(local.groupBy("id").agg(F.coalesce(F.get(best, F.lit(k - 1)), F.lit(NONE)).alias("cutoff")))

    def resolve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            ids, others, scores = _partial_scores(cell)
            cutoffs = cell["queries"].values.field("cutoff").to_numpy()
            found = []
            for i, own in enumerate(ids):
                reached = (scores[:, i] >= cutoffs[i] / SLICES).any(axis=0) & (others != own)
                rows = np.flatnonzero(reached)
                totals = scores[:, i, rows].sum(axis=0)
                order = np.lexsort((others[rows], -totals))[:k]
                order = order[totals[order] >= cutoffs[i]]
                found.append((np.full(len(order), own), others[rows[order]], totals[order]))
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(x)) for x in zip(*found, strict=True)],
                                             ["query_id", "id", "score"])

    entries = cells(queries.join(cutoffs, "id"), "cutoff").mapInArrow(resolve, "query_id long, id long, score long")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "id"))
    return entries.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best matches of every twentieth embedding among all others, on
    components scaled by 64 and rounded down."""
    rows = read_table(spark, folder, "embeddings").where(
        "embedding is not null and not exists(embedding, x -> x is null or isnan(x) or abs(x) = double('infinity'))")
    whole = rows.select(F.col("vec_id").alias("id"), F.expr("transform(embedding, x -> floor(64 * double(x)))").alias("vector"))
    return exact_top_k(whole, whole.where("id % 20 = 0"), 20).withColumnRenamed("id", "vec_id")
