"""Licence statements in texts, found by comparing word pairs with templates.

Texts and templates are normalised to lower-case words. Where a text has enough
word pairs of a template close together, every window of a possible size is
compared with it by the Dice coefficient of their sets of pairs. Of windows that
overlap, the one that explains most of the text stays.
"""

from __future__ import annotations

import heapq
import re
from bisect import bisect_left, insort
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.sources.tables import read_table

WORD = re.compile(r"[^\W_]+")
LEAST_SCORE = 0.8


def _creative_commons() -> Iterator[tuple[str, str]]:
    for version, scope in (("4.0", "International"), ("3.0", "Unported"), ("2.5", "Generic"), ("2.0", "Generic"), ("1.0", "Generic")):
        no_changes = "NoDerivatives" if version == "4.0" else "NoDerivs"
        for code, title in (("BY", ""), ("BY-SA", "-ShareAlike"), ("BY-NC", "-NonCommercial"), ("BY-ND", f"-{no_changes}"),
                            ("BY-NC-SA", "-NonCommercial-ShareAlike"), ("BY-NC-ND", f"-NonCommercial-{no_changes}")):
            name = f"CC-{code}-{version}"
            yield name, f"Licensed under CC {code} {version}."
            yield name, f"This work is licensed under a Creative Commons Attribution{title} {version} {scope} License."


def _gnu() -> Iterator[tuple[str, str]]:
    for code, title, thing, versions in (
            ("GPL", "General Public License", "program", ("2", "3")),
            ("LGPL", "Lesser General Public License", "library", ("2.1", "3")),
            ("LGPL", "Library General Public License", "library", ("2",)),
            ("AGPL", "Affero General Public License", "program", ("3",)),
            ("GFDL", "Free Documentation License", "", ("1.1", "1.2", "1.3"))):
        yield code, f"This work is licensed under the GNU {title}."
        for version in versions:
            name = f"{code}-{version}" + ".0" * ("." not in version)
            dotted = name.rpartition("-")[2]
            for number in dict.fromkeys((f"version {version}", f"version {dotted}", f"v{version}", f"v{dotted}")):
                yield name, f"This work is licensed under the GNU {title}, {number}."
                yield f"{name}-or-later", f"This work is licensed under the GNU {title}, {number} or later."
                yield f"{name}-or-later", f"This work is licensed under the GNU {title}, {number} or any later version."
            if thing:
                notice = (f"This {thing} is free software: you can redistribute it and/or modify it under the terms of the GNU "
                          f"{title} as published by the Free Software Foundation, ")
                yield name, f"{notice}version {version} of the License."
                yield f"{name}-or-later", f"{notice}either version {version} of the License, or (at your option) any later version."
            else:
                notice = f"""Permission is granted to copy, distribute and/or modify this document under the terms of the GNU {title},
                    Version {version}"""
                yield name, notice
                yield f"{name}-or-later", f"{notice} or any later version published by the Free Software Foundation"


def _bsd() -> Iterator[tuple[str, str]]:
    start = """Redistribution and use in source and binary forms, with or without modification, are permitted provided that the
        following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this list of
        conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright notice,
        this list of conditions and the following disclaimer in the documentation and/or other materials provided with the
        distribution."""
    credit = """All advertising materials mentioning features or use of this software must display the following
        acknowledgement: This product includes software developed by the organization."""
    names = """Neither the name of the copyright holder nor the names of its contributors may be used to endorse or promote
        products derived from this software without specific prior written permission."""
    yield "BSD", "Licensed under the BSD License."
    for count, text in ((2, start), (3, f"{start} 3. {names}"), (4, f"{start} 3. {credit} 4. {names}")):
        yield f"BSD-{count}-Clause", f"Licensed under the BSD {count}-Clause License."
        yield f"BSD-{count}-Clause", text


def _named() -> Iterator[tuple[str, str]]:
    """Licences that are declared by their title, with and without a version."""
    for code, title, versions in (
            ("Apache", "Apache License", ("2.0", "1.1", "1.0")), ("MPL", "Mozilla Public License", ("2.0", "1.1", "1.0")),
            ("EPL", "Eclipse Public License", ("2.0", "1.0")), ("BSL", "Boost Software License", ("1.0",)),
            ("Artistic", "Artistic License", ("2.0", "1.0")), ("EUPL", "European Union Public Licence", ("1.2", "1.1")),
            ("MIT", "MIT License", ()), ("ISC", "ISC License", ()), ("Zlib", "zlib License", ())):
        yield code, f"{'Released' if code == 'MIT' else 'Licensed'} under the {title}."
        for version in versions:
            for number in (f", Version {version}", f" {version}", f" v{version}"):
                yield f"{code}-{version}", f"Licensed under the {title}{number}."


#: Licence identifiers with the notices and short texts that declare them. An
#: identifier without a version stands for statements that name none.
TEMPLATES: tuple[tuple[str, str], ...] = (
    *_named(), *_creative_commons(), *_gnu(), *_bsd(),
    ("Apache-2.0", """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is distributed
        on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied. See the License for
        the specific language governing permissions and limitations under the License."""),
    ("0BSD", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted."""),
    ("BSL-1.0", """Permission is hereby granted, free of charge, to any person or organization obtaining a copy of the software and
        accompanying documentation covered by this license (the "Software") to use, reproduce, display, distribute, execute,
        and transmit the Software, and to prepare derivative works of the Software, and to permit third-parties to whom the
        Software is furnished to do so, all subject to the following:"""),
    ("CC0-1.0", "Licensed under CC0 1.0 Universal."),
    ("CC0-1.0", """To the extent possible under law, the author has waived all copyright and related or neighboring rights to this
        work."""),
    ("ISC", """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
        granted, provided that the above copyright notice and this permission notice appear in all copies."""),
    ("MIT", """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
        documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
        rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to
        permit persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright
        notice and this permission notice shall be included in all copies or substantial portions of the Software."""),
    ("MPL-2.0", """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was
        not distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/."""),
    ("Unlicense", """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
        publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
        purpose, commercial or non-commercial, and by any means."""),
    ("Zlib", """This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held
        liable for any damages arising from the use of this software. Permission is granted to anyone to use this software for
        any purpose, including commercial applications, and to alter it and redistribute it freely, subject to the following
        restrictions:"""),
)


def pairs(words: list[str]) -> frozenset[tuple[str, str]]:
    return frozenset(zip(words, words[1:], strict=False))


@dataclass(frozen=True)
class Found:
    licence: str
    score: float
    start: int
    end: int


class Scanner:
    """Compares texts with a fixed list of (licence, text) templates."""

    def __init__(self, templates: tuple[tuple[str, str], ...] = TEMPLATES, least: float = LEAST_SCORE):
        self.least = least
        words = [WORD.findall(text.lower()) for _, text in templates]
        self.templates = [(name, pairs(w)) for (name, _), w in zip(templates, words, strict=True)]
        self.longest = [int((len(w) - 1) * (2 - least) / least) for w in words]  # windows, in pairs
        self.users = defaultdict(list)  # the templates that have a pair
        for number, (_, template) in enumerate(self.templates):
            for pair in template:
                self.users[pair].append(number)
        self.markers = sorted(frozenset().union(*(self._markers(p) for _, p in self.templates)))

    def _markers(self, template: frozenset[tuple[str, str]]) -> set[str]:
        """Words of which every passage like the template has at least one.

        A passage that reaches the least score shares at least
        ``least / (2 - least)`` of the template's pairs. Words are taken, long
        and so rare ones first, until the pairs without any of them are fewer.
        """
        taken: set[str] = set()
        for word in sorted({w for p in template for w in p}, key=lambda w: (-len(w), w)):
            if sum(taken.isdisjoint(p) for p in template) < self.least / (2 - self.least) * len(template):
                break
            taken.add(word)
        return taken

    def scan(self, text: str) -> Iterator[Found]:
        """The best windows that don't overlap, in text order; character offsets."""
        lower = text.lower()
        if not any(marker in lower for marker in self.markers):
            return
        places = list(WORD.finditer(text))
        words = [m.group().lower() for m in places]
        own = defaultdict(list)  # where the pairs of each template stand
        for i, pair in enumerate(zip(words, words[1:], strict=False)):
            for number in self.users.get(pair, ()):
                own[number].append(i)
        heap = [window for number, hits in own.items() for first in range(len(hits))
                if (window := self._window(words, number, hits, first, len(words)))]
        heapq.heapify(heap)
        taken: list[tuple[int, int, str, float]] = []
        while heap:
            _, number, start, end, first, score = heapq.heappop(heap)
            after = bisect_left(taken, (start + 1,))
            if after and taken[after - 1][1] >= start:
                continue
            if after < len(taken) and taken[after][0] <= end:  # a shorter window may still fit
                if window := self._window(words, number, own[number], first, taken[after][0]):
                    heapq.heappush(heap, window)
                continue
            insort(taken, (start, end, self.templates[number][0], score))
        for start, end, name, score in taken:
            yield Found(name, score, places[start].start(), places[end].end())

    def _window(self, words: list[str], number: int, hits: list[int], first: int, stop: int) -> tuple | None:
        """The best window of a template from its pair ``hits[first]`` on, with
        its last word before ``stop``. Windows sort by how many pairs they share
        with the template, times their score, the best first."""
        template = self.templates[number][1]
        start, least = hits[first], self.least / (2 - self.least) * len(template)
        limit = min(start + self.longest[number], stop - 1)
        if bisect_left(hits, limit, first) - first < least:
            return None
        best, seen, shared, at = None, set(), 0, start
        for i in range(first, len(hits)):
            if hits[i] >= limit:
                break
            new = {(words[j], words[j + 1]) for j in range(at, hits[i] + 1)} - seen
            at = hits[i] + 1
            seen |= new
            shared += len(new & template)
            score = 2 * shared / (len(seen) + len(template))
            if score >= self.least and (best is None or -shared * score <= best[0]):
                best = (-shared * score, number, start, at, first, score)
        return best


def find_licences(docs: DataFrame, templates: tuple[tuple[str, str], ...] = TEMPLATES,
                  least: float = LEAST_SCORE) -> DataFrame:
    """One row per licence statement in ``docs`` (doc_id, text): licence, score,
    start and end of the passage in characters.

    Texts without a statement, empty and null ones give no row; repeated
    statements give one each. Of equally good templates the first listed wins.
    """
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        scanner = Scanner(templates, least)
        for batch in batches:
            rows = [(doc, f.licence, f.score, f.start, f.end)
                    for doc, text in zip(batch.column(0).to_pylist(), batch.column(1), strict=True)
                    for f in scanner.scan(text.as_py() or "")]
            columns = list(zip(*rows, strict=True)) or [()] * 5
            types = (batch.schema.field(0).type, pa.string(), pa.float64(), pa.int32(), pa.int32())
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types, strict=True)],
                                             ["doc_id", "licence", "score", "start", "end"])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text")).mapInArrow(
        scan, f"doc_id {kind}, licence string, score double, start int, end int")


def licence_statements(spark: SparkSession, folder: str) -> DataFrame:
    """Every licence statement in the documents."""
    return find_licences(read_table(spark, folder, "documents"))
