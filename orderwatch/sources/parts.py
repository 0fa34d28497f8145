"""Stored tables that follow their source part by part: an export or a workbook.

Each part has a signature. A refresh builds the parts whose signature is new or
different, all in one job, in a ``load`` folder of its own::

    <table>/load=<number>/<key>=<part>/part-*.parquet
    _record/<number>.json     what is known of every part, and the source's files

Readers take every part from the load that the newest record names. So files of
other parts are never touched, and a refresh that stops half way leaves nothing
that readers see.
"""

from __future__ import annotations

import json
import re
from collections import defaultdict
from collections.abc import Callable
from functools import reduce
from typing import NamedTuple
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from orderwatch.session import data_files, newest_text, write_text


def _place(path: str) -> str:
    """A file's path without scheme and host, as listings and scans both give it."""
    return re.sub(r"^[a-z0-9+.-]+:(//[^/]*)?/*", "/", path)


def row_sums(rows: DataFrame, *keys: str) -> DataFrame:
    """Per key, the number of rows and the sum of their hashes, which tell whether
    the rows are the same in any order."""
    columns = [F.col(c) for c in rows.columns if c not in keys]
    digest = F.xxhash64(*columns, F.array(*(c.isNull() for c in columns)))
    return rows.groupBy(*keys).agg(F.count("*").alias("rows"), F.sum(digest.cast("decimal(20,0)")).cast("string").alias("hashes"))


class Part(NamedTuple):
    signature: str
    load: int
    notes: list | None  # what building it found out, as far as JSON can hold it


class Parts:
    """The tables under ``path``, in parts named by the column ``key``."""

    def __init__(self, spark: SparkSession, path: str, key: str, kind: T.DataType = T.LongType()):
        self.spark, self.path, self.key, self.kind = spark, path.rstrip("/"), key, kind
        found = newest_text(spark, f"{self.path}/_record")
        record = json.loads(found) if found else {"number": 0, "parts": [], "files": {}}
        self.number: int = record["number"]
        self.parts: dict = {part: Part(*known) for part, *known in record["parts"]}
        self.files: dict = record["files"]
        self._saved_files = self.files
        self.built: list = []  # by the last refresh

    def signatures(self, source: str) -> dict:
        """The signature of every part that the Parquet table ``source`` holds.

        Sums are remembered for each of its files, so only files that are new or
        changed are read. They are stored by the next ``refresh``.
        """
        files, folder = data_files(self.spark, source)
        files = {_place(name): (name, stamp) for name, stamp in files.items()}
        new = [name for place, (name, stamp) in files.items() if self.files.get(place, [None])[0] != stamp]
        sums = defaultdict(list)
        if new:
            rows = self.spark.read.option("basePath", folder).schema(self.spark.read.parquet(source).schema).parquet(*new)
            for r in row_sums(rows.withColumn("_file", F.col("_metadata.file_path")), "_file", self.key).collect():
                sums[_place(unquote(r["_file"]))].append([r[self.key], r["rows"], r["hashes"]])
        self.files = {place: [stamp, sums[place]] if name in new else self.files[place] for place, (name, stamp) in files.items()}
        totals = defaultdict(lambda: [0, 0])
        for _, found in self.files.values():
            for part, rows, hashes in found:
                totals[part][0] += rows
                totals[part][1] += int(hashes)
        return {part: f"{rows}:{hashes}" for part, (rows, hashes) in totals.items()}

    def refresh(self, signatures: dict, build: Callable[[list, str], dict | None]) -> list:
        """Brings the tables in line with ``signatures`` and returns the parts built.

        ``build`` gets these parts and the name of their load; it writes each table
        to ``<path>/<table>/<load>``, partitioned by key or with the key as a column,
        and may return notes on the parts. Parts without a signature are gone. Nothing is written if
        nothing changed.
        """
        changed = [p for p, signature in signatures.items() if p not in self.parts or self.parts[p].signature != signature]
        parts = {p: known for p, known in self.parts.items() if p in signatures}
        self.built = changed
        if self.number and not changed and parts == self.parts and self.files == self._saved_files:
            return []
        number = self.number + 1
        if changed or number == 1:
            notes = build(changed, f"load={number}") or {}
            parts |= {p: Part(signatures[p], number, notes.get(p)) for p in changed}
        record = {"number": number, "parts": [[p, *known] for p, known in parts.items()], "files": self.files}
        write_text(self.spark, f"{self.path}/_record", f"{number:09d}.json", json.dumps(record))
        self.number, self.parts, self._saved_files = number, parts, self.files
        return changed

    def read(self, table: str, schema: T.StructType) -> DataFrame:
        """The current rows of a table; ``schema`` includes the key."""
        stored = T.StructType([*(f for f in schema.fields if f.name != self.key), T.StructField("load", T.IntegerType()),
                               T.StructField(self.key, self.kind)])
        rows = self.spark.read.schema(stored).parquet(f"{self.path}/{table}")
        loads = defaultdict(list)
        for part, known in self.parts.items():
            loads[known.load].append(part)
        current = [(F.col("load") == load) & F.col(self.key).isin(parts) for load, parts in loads.items()]
        return rows.where(reduce(lambda a, b: a | b, current, F.lit(False))).select(*schema.names)
