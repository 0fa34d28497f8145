"""Passages that an earlier document has already, found and cut out.

Every window of 50 words is a passage, held as a hash. Passages that no other
document can share go first: every passage contains the smallest hash among its
8-word grams, and that gram must occur in two documents. The passages left are
grouped by that gram, or by the whole passage where many share the gram. Of
equal passages in a group, all but those of the smallest document are repeats.
Neighbouring repeats of a document merge into the longest ones.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.llm.storage import numbered, settled, tidy
from orderwatch.llm.wordhash import mix, passage_hashes, word_hashes
from orderwatch.sources.tables import read_table

PASSAGE = 50
GRAM = 8
BUCKET_BYTES = 16 << 20  # of text whose suffixes one task groups
COMMON = 1000  # documents from which a gram's suffixes are dealt by the whole passage
WORD = re.compile(rb"[^\x20\x09-\x0D]+")


def smallest_grams(words: np.ndarray, passage: int = PASSAGE) -> np.ndarray:
    """For every passage of a text, the smallest hash of the grams in it."""
    least = mix(passage_hashes(words, min(GRAM, passage)))
    width = passage - min(GRAM, passage) + 1
    if len(least) < width:
        return least[:0]
    size = 1
    while 2 * size <= width:
        least = np.minimum(least[:-size], least[size:])
        size *= 2
    return least if size == width else np.minimum(least[:size - width], least[width - size:])


def _dealt(bucket: np.ndarray, buckets: int, *columns: np.ndarray) -> Iterator[tuple]:
    """Per bucket: its number and its part of each column, as bytes."""
    order = np.argsort(bucket, kind="stable")
    cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
    for b in np.flatnonzero(np.diff(cuts)):
        part = order[cuts[b]:cuts[b + 1]]
        yield (int(b), *(c[part].tobytes() for c in columns))


def _bucket(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((mix(hashes) >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)


def _packed(rows: list[tuple], columns: int) -> pa.RecordBatch:
    data = list(zip(*rows, strict=True)) or [()] * (columns + 1)
    types = (pa.int32(), *[pa.binary()] * columns)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(data, types, strict=True)],
                                      ["bucket", *(f"c{i}" for i in range(columns))])


def _gathered(batches: Iterable[pa.RecordBatch], columns: int) -> list[np.ndarray]:
    parts = [[np.frombuffer(c.as_buffer(), np.int64) for c in row] for batch in batches
             for row in zip(*(batch.column(i + 1) for i in range(columns)), strict=True)]
    return [np.concatenate(c) for c in zip(*parts, strict=True)] if parts else [np.zeros(0, np.int64)] * columns


def _starts(*columns: np.ndarray) -> np.ndarray:
    """Where a new combination of values begins in sorted columns."""
    new = np.ones(len(columns[0]), bool)
    new[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return np.flatnonzero(new)


def _again(node: np.ndarray, gram: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """Whether each suffix repeats the passage of a smaller document among these."""
    order = np.lexsort((owner, gram, node))
    starts = _starts(node[order], gram[order])
    smallest = np.repeat(owner[order][starts], np.diff(starts, append=len(node)))
    again = np.empty(len(node), bool)
    again[order] = owner[order] != smallest
    return again


def _runs(owner: np.ndarray, first: np.ndarray, passage: int) -> list[np.ndarray]:
    """Owner, first word and end of the passages that begin at ``first``, with
    those that begin word after word merged into one."""
    order = np.lexsort((first, owner))
    owner, first = owner[order], first[order]
    begins = _starts(owner, first - np.arange(len(first)))
    ends = first[np.append(begins[1:], len(first)) - 1] + passage if len(first) else first
    return [owner[begins], first[begins], ends]


def shared_grams(docs: DataFrame, passage: int, buckets: int) -> DataFrame:
    """doc_id, gram, docs: the smallest grams that several documents have."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grams = [np.unique(smallest_grams(word_hashes((t.as_py() or b"").split()), passage)) for t in batch.column(1)]
            owners = np.repeat(batch.column(0).to_numpy(), [len(g) for g in grams])
            grams = np.concatenate([np.zeros(0, np.uint64), *grams])
            yield _packed(list(_dealt(_bucket(grams, buckets), buckets, grams, owners)), 2)

    def group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        grams, owners = _gathered(batches, 2)
        order = np.lexsort((owners, grams))
        grams, owners = grams[order], owners[order]
        starts = _starts(grams)
        counts = np.diff(starts, append=len(grams))
        several = np.repeat(owners[starts + counts - 1] != owners[starts], counts) if len(grams) else slice(0)
        yield pa.RecordBatch.from_arrays(
            [pa.array(c[several]) for c in (owners, grams, np.repeat(counts, counts))], ["doc_id", "gram", "docs"])

    packed = docs.select("doc_id", F.encode("text", "UTF-8")).mapInArrow(pack, "bucket int, grams binary, docs binary")
    return packed.repartition(buckets, "bucket").mapInArrow(group, "doc_id long, gram long, docs long")


@tidy
def repeated_ranges(docs: DataFrame, passage: int = PASSAGE) -> DataFrame:
    """doc_id, first, end: runs of words (from 0, end exclusive) in passages that
    also start in a document with a smaller id. Runs of a document may overlap."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 64 + size // BUCKET_BYTES
    grams = settled(shared_grams(docs, passage, buckets)).groupBy("doc_id").agg(
        F.collect_list("gram").alias("grams"), F.collect_list("docs").alias("docs"))

    def suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            parts = [(np.zeros(0, np.int64),) * 5]
            for doc, text, grams, docs in zip(*batch.columns, strict=True):
                shared, counts = (x.values.to_numpy() for x in (grams, docs))
                order = np.argsort(shared)
                shared, counts = shared[order], counts[order]
                words = word_hashes(text.as_py().split())
                least = smallest_grams(words, passage).view(np.int64)
                at = np.minimum(np.searchsorted(shared, least), len(shared) - 1)
                first = np.flatnonzero(shared[at] == least)
                node = passage_hashes(words, passage)[first].view(np.int64)
                common = counts[at[first]] >= COMMON
                parts.append((least[first], node, np.full(len(first), doc.as_py()), first, np.where(common, node, least[first])))
            gram, node, owner, first, prefix = (np.concatenate(c) for c in zip(*parts, strict=True))
            # Documents at hand settle their repeats among themselves; of those with
            # equal passages only the smallest goes on to meet the rest.
            again = _again(node, gram, owner)
            runs = _runs(owner[again], first[again], passage)
            rows = [(-1 - int(runs[0][0] % buckets), *(r.tobytes() for r in runs), b"")] if len(runs[0]) else []
            gram, node, owner, first, prefix = (c[~again] for c in (gram, node, owner, first, prefix))
            yield _packed([*rows, *_dealt(_bucket(prefix.view(np.uint64), buckets), buckets, gram, node, owner, first)], 4)

    def repeats(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, parts = ["doc_id", "first", "end"], []
        for batch in batches:
            settled_here = pc.less(batch.column(0), 0)
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in _gathered([batch.filter(settled_here)], 3)], names)
            parts.append(batch.filter(pc.invert(settled_here)))
        gram, node, owner, first = _gathered(parts, 4)
        again = _again(node, gram, owner)
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in _runs(owner[again], first[again], passage)], names)

    packed = docs.join(grams, "doc_id").select("doc_id", F.encode("text", "UTF-8"), "grams", "docs").mapInArrow(
        suffixes, "bucket int, grams binary, nodes binary, docs binary, firsts binary")
    return packed.repartition(buckets, "bucket").mapInArrow(repeats, "doc_id long, first long, end long")


def _removed(words: int, ranges: pa.ListScalar) -> np.ndarray:
    """Which of so many words lie in one of the ranges."""
    edges = np.zeros(words + 1, np.int64)
    if ranges.is_valid:
        np.add.at(edges, ranges.values.field("first").to_numpy(), 1)
        np.add.at(edges, ranges.values.field("end").to_numpy(), -1)
    return np.cumsum(edges[:-1]) > 0


def without_words(text: bytes, removed: np.ndarray) -> bytes:
    """A text without the marked words and the white space after each."""
    if not removed.any():
        return text
    starts = [m.start() for m in WORD.finditer(text)] + [len(text)]
    edges = np.flatnonzero(np.diff(np.concatenate([[False], removed, [False]])))
    kept, at = [], 0
    for first, end in edges.reshape(-1, 2):
        kept.append(text[at:starts[first]])
        at = starts[end]
    return b"".join([*kept, text[at:]])


def cut_repeats(docs: DataFrame, finish: Callable[[bytes], str | bytes], result: str, passage: int = PASSAGE) -> DataFrame:
    """Per document of ``docs`` (doc_id long, text): ``n_words``, ``n_removed``
    and ``result``, a string that ``finish`` makes of the text without repeats.

    A word goes if it lies in a passage that also starts in a document with a
    smaller doc_id; passages are those of the input, not of what is left. Null
    and blank texts have no words, texts shorter than a passage stay whole, and
    rows without a doc_id take no part. Rows that share a doc_id never cut each
    other.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    ranges = repeated_ranges(docs, passage).groupBy("doc_id").agg(F.collect_list(F.struct("first", "end")).alias("ranges"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, ranges in zip(batch.column(1), batch.column(2), strict=True):
                text = text.as_py() or b""
                removed = _removed(len(text.split()), ranges)
                rows.append((len(removed), int(removed.sum()), finish(without_words(text, removed))))
            data = list(zip(*rows, strict=True)) or [()] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *(pa.array(c, t) for c, t in zip(data, (pa.int64(), pa.int64(), pa.string()), strict=True))],
                ["doc_id", "n_words", "n_removed", result])

    return docs.join(ranges, "doc_id", "left").select("doc_id", F.encode("text", "UTF-8"), "ranges").mapInArrow(
        cut, f"doc_id long, n_words long, n_removed long, {result} string")


def _digest(text: bytes) -> str:
    return hashlib.sha256(b" ".join(text.split())).hexdigest()


def repeat_report(spark: SparkSession, folder: str) -> DataFrame:
    """Per document: its words, those that earlier documents repeat, and a digest
    of the words that stay."""
    return cut_repeats(read_table(spark, folder, "documents"), _digest, "kept_sha256")


def without_repeats(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut from ``text`` and ``n_chars`` brought
    up to date. Rows count one by one, also those that share a doc_id or have
    none."""
    rows = numbered(docs)
    cut = cut_repeats(rows.select(F.col("_row").alias("doc_id"), "text"), bytes.decode, "_text")
    cut = cut.where("n_removed > 0").select(F.col("doc_id").alias("_row"), "_text")
    text = F.coalesce("_text", "text")
    return rows.join(cut, "_row", "left").withColumn("text", text).withColumn(
        "n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(*docs.columns)
