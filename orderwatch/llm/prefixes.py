"""The trie of conversation beginnings: what a prefix cache saves, and where
conversations part.

Every beginning gets a digest, chained turn by turn. Spark counts the members of
each beginning. Then shards of whole conversations build their part of the trie
as flat arrays: a minimal perfect hash gives each of the shard's digests a slot,
and figures are added to the parent's slot, deepest beginnings first. A beginning
that conversations of several shards share counts only where its smallest member
is, so the sums of all shards are the figures of the whole trie, and a beginning
that many conversations share is one row a shard.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderwatch.llm.storage import settled
from orderwatch.llm.texts import words
from orderwatch.llm.wordhash import mix

ROOT = bytes(16)
SHARD = 1 << 20  # turns from which a shard ends with the conversation
LISTED = 1 << 16  # members of a beginning joined into one row
PATHS = "conv_id long, depth int, node binary, parent binary, words long, ends boolean"


def _paths(turns: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each conversation and beginning, from the empty one on."""
    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, depth, node = None, 0, ROOT
        types = (pa.int64(), pa.int32(), pa.binary(), pa.binary(), pa.int64(), pa.bool_())

        def table(rows: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                              ["conv_id", "depth", "node", "parent", "words", "ends"])

        for batch in filter(len, batches):
            rows = []
            for conv_id, turn, n in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if held:
                    rows.append((*held, turn is None))
                if turn is None:
                    depth, node, parent = 0, ROOT, None
                else:
                    depth, parent = depth + 1, node
                    node = hashlib.blake2b(parent + turn, digest_size=16).digest()
                held = conv_id, depth, node, parent, n
            if rows:
                yield table(rows)
        if held:
            yield table([(*held, True)])

    role, text = (F.coalesce(c, F.lit("")) for c in ("role", "text"))
    digest = F.unhex(F.sha2(F.concat(F.length(role).cast("string"), F.lit(" "), role, text), 256))
    said = turns.select("conv_id", F.lit(1).alias("said"), "turn", digest.alias("digest"), F.size(words(F.col("text"))).cast("long").alias("n"))
    start = conversations.selectExpr("conv_id", "0 AS said", "CAST(NULL AS LONG) AS turn", "CAST(NULL AS BINARY) AS digest", "0L AS n")
    ordered = said.union(start).where("conv_id is not null").repartition("conv_id").sortWithinPartitions(
        "conv_id", "said", F.asc_nulls_first("turn"), "digest")
    return ordered.select("conv_id", "digest", "n").mapInArrow(chain, PATHS)


def slots(digests: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """A slot for every row of ``digests`` (two 64-bit numbers each), from 0 without
    gaps and the same for equal ones, and the first row of each slot.

    Slots are ranks of a 64-bit hash. If different digests share one, the next seed
    is tried."""
    for seed in count(1):
        hashes = mix(digests[:, 0] * np.uint64(2 * seed + 1) + mix(digests[:, 1] + np.uint64(seed)))
        _, first, slot = np.unique(hashes, return_index=True, return_inverse=True)
        if (digests == digests[first][slot]).all():
            return slot, first


def _shard_figures(conv_id: np.ndarray, depth: np.ndarray, node: np.ndarray, counted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Digests and figures (children, leaves, saved) of the beginnings in a shard.

    ``counted`` holds, where the row's conversation is the smallest member of its
    beginning, whether that is so, whether it is a leaf, and the words it saves."""
    slot, first = slots(node)
    at = depth[first]
    parent = slot[np.maximum(first - 1, 0)]  # a row follows that of its parent
    figures = np.zeros((3, len(first)), np.int64)
    for row, values in enumerate(counted):
        np.add.at(figures[row], slot, values)
    children = np.zeros(len(first), np.int64)
    below = np.flatnonzero(at)
    np.add.at(children, parent[below], figures[0][below])
    order = np.argsort(at, kind="stable")
    cuts = np.searchsorted(at[order], np.arange(at.max() + 2))
    for level in range(at.max(), 0, -1):
        here = order[cuts[level]:cuts[level + 1]]
        for totals in figures[1:]:
            np.add.at(totals, parent[here], totals[here])
    return first, np.stack([children, figures[1], figures[2]])


def _figures(paths: DataFrame) -> DataFrame:
    """Sums over shards of ``paths`` with what counts in each row."""
    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size, limit = [], 0, SHARD

        def table(rows: pa.Table) -> pa.RecordBatch:
            node = np.frombuffer(b"".join(rows.column("node").to_pylist()), np.uint64).reshape(-1, 2)
            conv_id, depth, *counted = (rows.column(c).to_numpy() for c in ("conv_id", "depth", "own", "leaf", "saved"))
            first, figures = _shard_figures(conv_id, depth, node, np.stack(counted))
            return pa.RecordBatch.from_arrays([rows.column("node").take(pa.array(first)).combine_chunks(), *map(pa.array, figures)],
                                              ["node", "n_children", "n_leaves", "saved_tokens"])

        for batch in filter(len, batches):
            held.append(batch)
            size += len(batch)
            if size >= limit:
                rows = pa.Table.from_batches(held)
                cut = int(np.flatnonzero(rows.column("depth").to_numpy() == 0)[-1])  # the last conversation may go on
                if cut:
                    yield table(rows.slice(0, cut))
                    held = rows.slice(cut).to_batches()
                size -= cut
                limit = max(SHARD, 2 * size)
        if held:
            yield table(pa.Table.from_batches(held))

    sums = paths.repartition("conv_id").sortWithinPartitions("conv_id", "depth").mapInArrow(
        add_up, "node binary, n_children long, n_leaves long, saved_tokens long")
    return sums.groupBy("node").agg(*(F.sum(c).alias(c) for c in ("n_children", "n_leaves", "saved_tokens")))


def _member_digests(ends: DataFrame) -> DataFrame:
    """Per node, the SHA-256 of its members' ids in ascending order, comma-joined.

    Members are joined in pieces first, so the task that reads a node with many
    of them reads few rows."""
    def join(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            node, ids = batch.column(0).to_pylist(), batch.column(1).to_pylist()
            cuts = [0, *(i for i in range(1, len(node)) if node[i] != node[i - 1] or i % LISTED == 0), len(node)]
            pieces = [(node[a], ids[a], ",".join(map(str, ids[a:b]))) for a, b in zip(cuts, cuts[1:])]
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*pieces, strict=True), (pa.binary(), pa.int64(), pa.string()), strict=True)],
                                             ["node", "first", "ids"])

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []
        for batch in batches:
            for node, ids in zip(batch.column(0).to_pylist(), batch.column(1), strict=True):
                if node == current:
                    state.update(b",")
                else:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = node, hashlib.sha256()
                state.update(ids.as_py().encode())
            if done:
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in zip(*done, strict=True)], ["node", "ends_sha256"])
                done = []
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current]), pa.array([state.hexdigest()])], ["node", "ends_sha256"])

    pieces = ends.repartitionByRange("node", "conv_id").sortWithinPartitions("node", "conv_id").mapInArrow(
        join, "node binary, first long, ids string")
    return pieces.repartition("node").sortWithinPartitions("node", "first").select("node", "ids").mapInArrow(
        digest, "node binary, ends_sha256 string")


def prefix_trie(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """One row for every distinct beginning of conversations in ``turns`` (conv_id
    long, turn, role, text), the empty one included.

    ``conv_id`` is the smallest member (a conversation that begins so), ``depth`` the
    number of turns, ``parent_conv_id`` the smallest member of the beginning one
    turn shorter. ``n_convs`` counts members, ``n_children`` beginnings one turn
    longer, ``n_leaves`` those below and including this one that no conversation
    goes on from. ``saved_tokens`` are the words that a cache of beginnings spares
    here and below. ``ends_sha256`` digests the ids of members that end here.

    Turns follow ``turn``, null first; ties follow a digest of what was said. A null
    role or text is empty. ``conversations`` (conv_id) may name more, which have no
    turns. Rows without a conv_id take no part. No conversations give no rows.
    """
    ids = turns.select("conv_id") if conversations is None else turns.select("conv_id").union(conversations.select("conv_id"))
    paths = settled(_paths(turns, ids.distinct()))
    nodes = settled(paths.groupBy("node").agg(
        F.min("conv_id").alias("conv_id"), F.max("depth").alias("depth"), F.max("parent").alias("parent"), F.max("words").alias("words"),
        F.count("*").alias("n_convs"), F.count_if("ends").alias("n_ends")))
    own = nodes.selectExpr("node", "conv_id", "1L AS own", "CAST(n_ends = n_convs AS LONG) AS leaf", "(n_convs - 1) * words AS saved")
    marked = paths.select("conv_id", "depth", "node").join(own, ["node", "conv_id"], "left").fillna(0, ["own", "leaf", "saved"])
    figures = _figures(marked)
    parents = nodes.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    members = _member_digests(paths.where("ends").select("node", "conv_id"))
    return (nodes.join(parents, "parent", "left").join(figures, "node").join(members, "node", "left")
            .select("conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
                    F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("ends_sha256")))
