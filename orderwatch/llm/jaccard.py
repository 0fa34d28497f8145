"""Groups of near-duplicate texts: an exact join on the Jaccard similarity of
word n-gram sets.

Two sets that are similar enough differ in at most H elements, where H follows
from their sizes. Elements are dealt by a hash into more than H segments, so
some segments of the two sets must be equal, and equal segments are found by
grouping. Sizes are cut into bands with a segmentation of their own.

With m segments at least m - H are equal, so a set may skip m - H - 1 of them,
as long as all sets agree which ones go first. Empty and small segments go,
which many sets share by chance, and then those that most documents have, so
that a large family of loosely related texts doesn't meet in them. A set with
more empty segments than it may skip also lists every segment with one element
left out, because then one that differs in a single element must exist.

Of the pairs found this way, those go whose parity sketches (for each of 512
cells, whether it holds an odd number of elements) differ in more cells than
similar sets can differ in elements. The rest are compared exactly.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from orderwatch.llm.components import components
from orderwatch.llm.storage import numbered, settled, tidy
from orderwatch.llm.wordhash import mix, passage_hashes, word_hashes
from orderwatch.sources.tables import read_table

WORDS = 4
PERCENT = 85
GROWTH = 1.6  # of set sizes from one band to the next; above 100 / PERCENT
SLICE_BYTES = 4 << 20  # of text whose segments a task holds at a time
BUCKET_BYTES = 16 << 20  # of text whose segments are grouped by one task
CROWDED = np.uint64(0x5851F42D4C957F2D)  # keeps keys of crowded sets apart from others


def shingles(text: bytes, words: int = WORDS) -> np.ndarray:
    """The sorted hashes of a text's distinct word n-grams in lower-case ASCII;
    of all its words together if it has fewer; empty without words."""
    hashes = word_hashes(text.lower().split())
    if 0 < len(hashes) < words:
        return mix(passage_hashes(hashes, len(hashes)) + np.uint64(len(hashes)))
    return np.unique(passage_hashes(hashes, words))


def similar(a: np.ndarray, b: np.ndarray, percent: int) -> bool:
    """Whether the intersection is at least ``percent`` of the union."""
    low, high = sorted((len(a), len(b)))
    if not low or 100 * low < percent * high:
        return False
    both = len(np.intersect1d(a, b, assume_unique=True))
    return 100 * both >= percent * (len(a) + len(b) - both)


@lru_cache
def bands() -> list[int]:
    """The largest set size of each band."""
    tops = [5]
    while tops[-1] < 1 << 40:
        tops.append(int(tops[-1] * GROWTH))
    return tops


def most_differing(size: int, larger: int, percent: int) -> int:
    """The most elements in which similar sets of these sizes differ."""
    return (100 - percent) * (size + larger) // (100 + percent)


@lru_cache(maxsize=None)
def scheme(band: int, percent: int) -> tuple[int, int]:
    """For pairs whose smaller set lies in ``band``: the number of segments, and
    how many of the smallest ones every set skips.

    The latter is raised until sets with more empty segments, which must list
    every element, are rare. A quarter as many segments as sets may differ in
    are added for skipping the most common ones.
    """
    top, low = bands()[band], bands()[band - 1] + 1 if band else 1
    most = most_differing(top, top * 100 // percent, percent)
    small = 0
    while most:
        segments = most + most // 4 + 1 + small
        empty = segments * math.exp(-low / segments)
        more = 1 - sum(math.exp(i * math.log(empty) - empty - math.lgamma(i + 1)) for i in range(small + 1))
        if more * low < 1 or small > low:
            break
        small += 1
    return most + most // 4 + 1 + small, small


def parity_sketch(elements: np.ndarray) -> np.ndarray:
    """For each of ``CELLS`` cells, one bit: is its number of elements odd?"""
    cells = np.bincount((elements % np.uint64(CELLS)).astype(np.int64), minlength=CELLS)
    return np.packbits((cells & 1).astype(np.uint8)).view(np.int64)


def may_link(percent: int) -> str:
    """SQL condition that similar sets meet: size_a, size_b, sketch_a, sketch_b."""
    differing = " + ".join(f"bit_count(sketch_a[{i}] ^ sketch_b[{i}])" for i in range(CELLS // 64))
    return (f"100 * least(size_a, size_b) >= {percent} * greatest(size_a, size_b) and "
            f"{100 + percent} * ({differing}) <= {100 - percent} * (size_a + size_b)")


def segment_keys(elements: np.ndarray, percent: int = PERCENT) -> tuple[np.ndarray, np.ndarray]:
    """Keys of which any two similar sets have one in common, and for each how
    many of the most common keys of its band the set may still skip. The lowest
    six bits of a key are its band."""
    if not len(elements):
        return elements, elements
    own = bisect_left(bands(), len(elements))
    below = own and -(-percent * len(elements) // 100) <= bands()[own - 1]
    keys, skips = zip(*(_keys_in_band(elements, band, percent) for band in range(own - bool(below), own + 1)), strict=True)
    return np.concatenate(keys), np.repeat(np.array(skips, np.int64), [len(k) for k in keys])


def _keys_in_band(elements: np.ndarray, band: int, percent: int) -> tuple[np.ndarray, int]:
    segments, small = scheme(band, percent)
    most = most_differing(len(elements), min(len(elements), bands()[band]) * 100 // percent, percent)
    dealt = mix(elements + np.uint64(band))
    place = ((dealt >> np.uint64(32)) * np.uint64(segments)) >> np.uint64(32)
    order = np.argsort(place, kind="stable")
    dealt, place = dealt[order], place[order]
    starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
    sizes = np.diff(starts, append=len(place))
    sums = np.add.reduceat(dealt, starts)  # of a segment: wraps around, whatever the order
    salt = mix(place + np.uint64(band << 40))
    keys = mix(sums + salt[starts])
    empty, allowed = segments - len(starts), segments - 1 - most
    if empty <= allowed:
        skipped = max(0, min(small, allowed) - empty)
        keys = keys[np.lexsort((keys, sizes))[skipped:]]
        return _in_band(keys, band), allowed - empty - skipped
    rest = mix((np.repeat(sums, sizes) - dealt + salt)[np.repeat(sizes, sizes) > 1])
    few = np.cumsum(np.sort(sizes)[::-1])[:most // 2]
    crowded = (len(elements) - few <= most - 2 * np.arange(1, len(few) + 1)).any()
    # Nearly all elements in a few segments: such sets, rarer than chance allows
    # for ordinary texts, may differ twice in each of these and meet in one key.
    return _in_band(np.concatenate([keys, rest, np.full(int(crowded), CROWDED)]), band), 0


def _in_band(keys: np.ndarray, band: int) -> np.ndarray:
    return (keys & ~np.uint64(63)) | np.uint64(band)


PACKED = "bucket int, docs binary, keys binary, sizes binary, skips binary"
FOUND = "kind int, doc_id long, key long, hub long, size long, skip long, docs long, sketch array<long>"
CELLS = 512
COPY, SHARED = 0, 1


def slices(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    """``batch`` in pieces of about ``SLICE_BYTES`` of text, so that a task's memory
    follows from that and from the longest text."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy().astype(np.int64)) // SLICE_BYTES
    for start, end in pairwise([0, *(np.flatnonzero(np.diff(ends)) + 1).tolist(), len(batch)]):
        yield batch.slice(start, end - start)


def _segments(docs: DataFrame, words: int, percent: int, buckets: int) -> DataFrame:
    """The keys of all documents, packed by the bucket that groups them. Equal
    sets in a slice are listed once; rows of negative buckets name the first of
    each, and hold the sizes and sketches of all."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in chain.from_iterable(map(slices, filter(len, batches))):
            ids = batch.column(0).to_numpy()
            first: dict[bytes, int] = {}
            firsts, sizes, keys, sketches = ids.copy(), np.zeros(len(ids), np.int64), [], []
            for i, text in enumerate(batch.column(1)):
                elements = shingles(text.as_py() or b"", words)
                sizes[i] = len(elements)
                sketches.append(parity_sketch(elements))
                if len(elements):
                    firsts[i] = first.setdefault(xxhash.xxh3_128_digest(elements.tobytes()), ids[i])
                new = firsts[i] == ids[i]
                keys.append(segment_keys(elements if new else elements[:0], percent))
            keys, skips = zip(*keys, strict=True)
            counts = np.fromiter(map(len, keys), np.int64, len(keys))
            skips = np.concatenate(skips).astype(np.int64)
            keys, owners, of = np.concatenate(keys), np.repeat(ids, counts), np.repeat(sizes, counts)
            bucket = ((keys >> np.uint64(32)) * np.uint64(buckets)) >> np.uint64(32)
            order = np.argsort(bucket, kind="stable")
            cuts = np.searchsorted(bucket[order], np.arange(buckets + 1))
            rows = [(-1 - int(ids[0] % buckets), ids.tobytes(), firsts.tobytes(), sizes.tobytes(), np.concatenate(sketches).tobytes())]
            for b in np.flatnonzero(np.diff(cuts)):
                part = order[cuts[b]:cuts[b + 1]]
                rows.append((b, owners[part].tobytes(), keys[part].tobytes(), of[part].tobytes(), skips[part].tobytes()))
            types = (pa.int32(), *[pa.binary()] * 4)
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows, strict=True), types, strict=True)],
                                             ["bucket", "docs", "keys", "sizes", "skips"])

    return docs.select("doc_id", F.encode("text", "UTF-8")).mapInArrow(pack, PACKED)


def _group(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The members of every key that several documents have, with the smallest
    of them (``hub``) and their number, and the copies as they are."""
    def table(kind: int, sketches: np.ndarray | None, *columns: np.ndarray) -> pa.RecordBatch:
        rows = len(columns[0])
        sketch = pa.nulls(rows, pa.list_(pa.int64())) if sketches is None else pa.ListArray.from_arrays(
            pa.array(np.arange(rows + 1) * (CELLS // 64), pa.int32()), pa.array(sketches))
        return pa.RecordBatch.from_arrays(
            [pa.array(np.full(rows, kind, np.int32)), *(pa.array(c.astype(np.int64)) for c in columns), sketch],
            ["kind", "doc_id", "key", "hub", "size", "skip", "docs", "sketch"])

    parts = []
    for batch in batches:
        for bucket, *columns in zip(*(batch.column(i) for i in range(5)), strict=True):
            docs, keys, sizes, skips = (np.frombuffer(c.as_buffer(), np.int64) for c in columns)
            if bucket.as_py() < 0:
                yield table(COPY, skips, docs, keys, keys, sizes, sizes, sizes)
            else:
                parts.append((docs, keys, sizes, skips))
    if parts:
        docs, keys, sizes, skips = (np.concatenate(c) for c in zip(*parts, strict=True))
        order = np.lexsort((docs, keys))
        docs, keys, sizes, skips = docs[order], keys[order], sizes[order], skips[order]
        starts = np.flatnonzero(np.concatenate([[True], keys[1:] != keys[:-1]]))
        lengths = np.diff(starts, append=len(keys))
        several = np.repeat(docs[starts + lengths - 1] != docs[starts], lengths)
        yield table(SHARED, None, *(c[several] for c in (docs, keys, np.repeat(docs[starts], lengths), sizes, skips, np.repeat(lengths, lengths))))


def _linked(pairs: DataFrame, texts: DataFrame, words: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) whose texts are similar."""
    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        last, left = None, None
        for batch in batches:
            keep = []
            for a, one, two in zip(batch.column(0).to_pylist(), batch.column(2), batch.column(3), strict=True):
                if a != last:
                    last, left = a, shingles(one.as_py(), words)
                keep.append(similar(left, shingles(two.as_py(), words), percent))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    def side(name: str) -> DataFrame:
        return texts.select(F.col("doc_id").alias(name), F.col("text").alias(f"text_{name}"))

    both = pairs.join(side("b"), "b").join(side("a"), "a")
    return both.select("a", "b", F.encode("text_a", "UTF-8"), F.encode("text_b", "UTF-8")).mapInArrow(compare, "a long, b long")


@tidy
def near_duplicates(docs: DataFrame, words: int = WORDS, percent: int = PERCENT) -> DataFrame:
    """Per document of ``docs`` (doc_id long, text): ``n_shingles`` and
    ``component_id``, the smallest doc_id reachable over links.

    Two documents link when their sets of ``words``-word n-grams share at least
    ``percent`` percent of their union. Null, empty and blank texts have no
    n-grams and stay alone. Rows without a doc_id take no part. Every link
    between different sets is found unless it joins what is joined already.
    """
    docs = docs.where("doc_id is not null").select("doc_id", "text")
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = 64 + size // BUCKET_BYTES
    found = settled(_segments(docs, words, percent, buckets).repartition(buckets, "bucket").mapInArrow(_group, FOUND))
    copies, shared = found.where(f"kind = {COPY}"), found.where(f"kind = {SHARED}")
    texts = settled(docs.join(shared.select("doc_id").distinct(), "doc_id"))

    def sketches(side: str) -> DataFrame:
        return copies.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in ("size", "sketch")))

    # First each document is compared with the one it shares most segments with.
    hubs = shared.where("doc_id != hub").groupBy("doc_id", "hub").count()
    best = settled(hubs.groupBy(F.col("doc_id").alias("b")).agg(F.max_by("hub", F.struct("count", -F.col("hub"))).alias("a")))
    likely = best.join(sketches("b"), "b").join(sketches("a"), "a").where(may_link(percent)).select("a", "b")
    links = settled(_linked(likely, texts, words, percent))
    edges = copies.where("doc_id != hub").select(F.col("hub").alias("a"), F.col("doc_id").alias("b")).union(links)
    joined = components(edges)

    # Then only pairs that share a segment but are not joined yet.
    rank = F.row_number().over(Window.partitionBy("doc_id", F.col("key").bitwiseAND(63)).orderBy(F.desc("docs"), "key"))
    rare = shared.withColumn("rank", rank).where("rank > skip").select("doc_id", "key")
    label = F.coalesce("component", "doc_id").alias("label")
    members = settled(rare.join(joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select("key", "doc_id", label))
    mixed = settled(members.groupBy("key").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("key"))
    open_ = settled(members.join(mixed, "key").join(copies.select("doc_id", "size", "sketch"), "doc_id"))
    a, b = (open_.select("key", *(F.col(c).alias(f"{c}_{side}") for c in ("doc_id", "size", "label", "sketch"))) for side in "ab")
    pairs = a.join(b, "key").where(f"label_a < label_b and {may_link(percent)}").select(
        F.least("doc_id_a", "doc_id_b").alias("a"), F.greatest("doc_id_a", "doc_id_b").alias("b")).distinct()
    rest = settled(pairs.join(best, ["a", "b"], "left_anti"))
    more = _linked(rest, texts, words, percent)
    joined = components(edges.union(more))
    return copies.select("doc_id", F.col("size").alias("n_shingles")).join(
        joined.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id"))


def document_groups(spark: SparkSession, folder: str) -> DataFrame:
    """The near-duplicate group of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame, words: int = 5, percent: int = 80) -> DataFrame:
    """The document with the smallest id of each group, with its columns. Rows
    count one by one, also those that share a doc_id or have none."""
    rows = numbered(docs)
    groups = near_duplicates(rows.select(F.col("_row").alias("doc_id"), "text"), words, percent)
    first = groups.where("doc_id = component_id").select(F.col("doc_id").alias("_row"))
    return rows.join(first, "_row", "left_semi").select(*docs.columns)
