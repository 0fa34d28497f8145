"""Tokens, licences, web archives, packing and sharding on small made-up rows."""

import gzip
import hashlib
import os
import random
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from orderwatch.llm import bpe, licences, packing, shards, warc

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
ODD_TEXTS = ["", " ", "<|endoftext|>", "a<|endoftext|> b", " \n\n  x  \t y", "\x1c \x85b　 ​", "don't I'LL 's",
             "é" * 3000, "ab" * 20000, " " * 70000 + "x", "数据" * 9000, "१२३ ½²Ⅷ", "\x00�\x01"]


@pytest.fixture(scope="module")
def codec():
    with open(VOCABULARY, encoding="utf-8") as file:
        return bpe.codec(file.read())


def test_tokens_equal_the_tokenizers_library(codec):
    library, chance = Tokenizer.from_file(VOCABULARY), random.Random(3)
    texts = ODD_TEXTS + ["".join(chance.choices("abcdehinorst", k=30000)), "".join(chance.choices("=-_*# .\n", k=30000))]
    for text in texts:
        expected = library.encode(text, add_special_tokens=False).ids
        runs = list(codec.encode(text))
        assert [int(i) for run in runs for i in run.split(",")] == expected
        assert "".join(codec.decode(runs)) == library.decode(expected, skip_special_tokens=False)


def test_streamed_word_does_not_depend_on_its_pieces(codec):
    word = "".join(random.Random(5).choices("thearinos", k=6000)).encode()
    whole = codec.merge(word)
    for step in (1, 97, 5000):
        pieces = (word[i:i + step] for i in range(0, len(word), step))
        assert [t for final in codec.stream(pieces) for t in final] == whole


def test_token_digests_of_null_empty_and_repeated_rows(spark):
    with open(VOCABULARY, encoding="utf-8") as file:
        rows = spark.createDataFrame([(1, None), (2, ""), (3, "the cat"), (3, "the cat"), (None, "x")], "doc_id long, text string")
        found = sorted(map(tuple, bpe.token_digests(rows, file.read()).collect()), key=str)
    nothing = hashlib.sha256(b"").hexdigest()
    assert (1, 0, nothing, nothing) in found and (2, 0, nothing, nothing) in found
    assert found.count((3, 2, hashlib.sha256(b"1169,3797").hexdigest(), hashlib.sha256(b"the cat").hexdigest())) == 2


def test_licence_statements(spark):
    rows = spark.createDataFrame([
        (1, "Intro.\nReleased under the MIT License.\nMore text, see the license for the rest."),
        (2, "this WORK is licensed, under the GNU General Public License - version 3"),
        (3, "The work of the general public."), (4, None), (5, ""),
        (6, dict(licences.TEMPLATES)["MIT"].replace("free of charge", "gratis") + " word" * 1000)], "doc_id int, text string")
    found = {(r.doc_id, r.licence): r for r in licences.find_licences(rows).collect()}
    assert set(found) == {(1, "MIT"), (2, "GPL-3.0"), (6, "MIT")}
    assert (found[1, "MIT"].start, found[1, "MIT"].end, found[1, "MIT"].score) == (7, 37, 1.0)
    assert licences.find_licences(rows.where("false")).count() == 0


def test_markers_never_hide_a_match():
    scanner = licences.Scanner()
    for name, text in licences.TEMPLATES:
        assert name in {f.licence for f in scanner.scan(text)}


def test_derived_records_keep_source_and_digests(spark):
    page = "<html lang='de'><head><title>A &amp; B</title></head><body><script>x<1</script><p>Eins<br>zwei&nbsp;drei</p></body></html>"
    block = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nServer: s\r\n\r\n" + page.encode()
    rows = spark.createDataFrame(
        [("<urn:uuid:1>", "http://a/", "2024-01-01T00:00:00Z", {"WARC-Payload-Digest": "sha1:X"}, block),
         ("<urn:uuid:2>", None, None, None, None), (None, "http://b/", None, None, block)],
        "record_id string, target_uri string, date string, headers map<string,string>, block binary")
    found = {(r.refers_to, r.type): r for r in warc.derived_records(rows).collect()}
    assert len(found) == 4
    text, about = found["<urn:uuid:1>", "conversion"], found["<urn:uuid:1>", "metadata"]
    assert text.block.decode() == "Eins\nzwei drei"
    assert text.headers["WARC-Refers-To"] == "<urn:uuid:1>" and text.headers["WARC-Source-Payload-Digest"] == "sha1:X"
    assert text.headers["WARC-Block-Digest"] == warc.digest(bytes(text.block))
    assert b"title: A & B\r\nlanguage: de\r\n" in bytes(about.block) and b"source-server: s" in bytes(about.block)
    assert warc.record_bytes(text.headers, bytes(text.block)).endswith(b"\r\n\r\nEins\nzwei drei\r\n\r\n")


def test_notices_that_differ_in_version_or_variant():
    scanner = licences.Scanner()
    for name, text in licences.TEMPLATES:
        assert [f.licence for f in scanner.scan(text)] == [name], text
    cc = "This work is licensed under a Creative Commons Attribution"
    gnu = "you can redistribute it and/or modify it under the terms of the GNU"
    later = "as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
    for name, text in (
            ("CC-BY-NC-4.0", f"{cc}-NonCommercial 4.0 International License"), ("CC-BY-SA-3.0", f"{cc}-ShareAlike 3.0 Unported License"),
            ("GPL-2.0-or-later", f"This program is free software; {gnu} General Public License {later.format(2)}"),
            ("LGPL-2.1-or-later", f"This file is free software; {gnu} Lesser General Public License {later.format('2.1')}"),
            ("AGPL-3.0-or-later", f"This program is free software: {gnu} Affero General Public License {later.format(3)}"),
            ("GPL-3.0", "The code is licensed under the GNU General Public License v3.0"), ("Apache-1.1", "Licensed under the Apache License, Version 1.1")):
        assert [f.licence for f in scanner.scan(text)] == [name], text
    for text in ("It is licensed under the terms of the contract.", "This work is licensed under the Harbour Public License, version 3."):
        assert not list(scanner.scan(text))


def test_neighbouring_licence_statements_are_all_found():
    mit, apache = "Released under the MIT License", "Licensed under the Apache License, Version 2.0"
    notice = [text for name, text in licences.TEMPLATES if name == "MIT"][-1]
    for text, expected in ((f"{mit}. {apache}.", [("MIT", mit), ("Apache-2.0", apache)]), (f"{mit}.\n{mit}.", [("MIT", mit)] * 2),
                           (f"{mit} and published under the terms", [("MIT", mit)]),
                           (f"{mit}. {notice} {apache}", [("MIT", mit), ("MIT", notice[:-1]), ("Apache-2.0", apache)])):
        assert [(f.licence, text[f.start:f.end]) for f in licences.Scanner().scan(text)] == expected


def test_text_after_a_head_without_end_tag_is_kept():
    for page in ("<head><title>T</title><meta charset=utf-8><body><p>Text", "<head><title>T</title><p>Text", "<title>T</title>Text",
                 "<html><head><style>p {}</style><title>T</title></head><body>Text</body></html>"):
        assert warc.plain_text(page) == "Text"


def test_all_header_fields_are_kept_and_codings_undone():
    page = "<title>T</title><p>Größe</p>".encode() * 50

    def chunked(body):
        return b"".join(b"%x;a=b\r\n%s\r\n" % (len(p), p) for p in (body[:7], body[7:])) + b"0\r\n\r\n"

    raw = zlib.compressobj(wbits=-15)
    brotli = pa.Codec("brotli").compress(page, asbytes=True)
    bodies = {"gzip": gzip.compress(page[:900]) + gzip.compress(page[900:]), "deflate": raw.compress(page) + raw.flush(),
              "br": brotli, "identity": page}
    for coding, body in bodies.items():
        for transfer, sent in (("chunked", chunked(body)), ("identity", body), ("chunked", body)):
            head = f"HTTP/1.1 200 OK\r\nContent-Encoding: {coding}\r\nTransfer-Encoding: {transfer}\r\nSet-Cookie: a\r\nSet-Cookie: b\r\nX-Long: c\r\n d\r\n\r\n"
            about, text = warc.derive("<urn:uuid:1>", None, None, {"WARC-IP-Address": "192.0.2.1"}, head.encode() + sent)
            assert text[-1].decode() == warc.plain_text(page.decode())
            for line in ("source-set-cookie: a", "source-set-cookie: b", "source-x-long: c d", "record-warc-ip-address: 192.0.2.1"):
                assert f"{line}\r\n".encode() in about[-1]


def test_boundaries_have_the_least_padding():
    def padding(bounds, lengths):
        return sum(min(b for b in bounds if b >= x) - x for x in lengths)

    from itertools import combinations
    lengths = [1, 1, 2, 5, 5, 6, 9, 14, 15, 15, 30]
    uppers = sorted(set(lengths))
    rows = [lengths.count(u) for u in uppers]
    for buckets in (1, 2, 3, 4, 20):
        found = packing.best_boundaries(uppers, rows, [u * n for u, n in zip(uppers, rows, strict=True)], buckets)
        best = min(padding((*c, 30), lengths) for n in range(min(buckets, len(uppers))) for c in combinations(uppers[:-1], n))
        assert padding(found, lengths) == best and len(found) <= buckets


def test_batches_hold_every_row_within_the_budget(spark):
    rows = spark.range(500).select(F.col("id").alias("doc_id"), F.when(F.col("id") % 50 != 0, F.col("id") * 7 % 90).alias("n"))
    packed = packing.pack(rows, ["doc_id"], "n", buckets=4, budget=200).collect()
    assert sorted(r.doc_id for r in packed) == list(range(500))
    assert all((r.n or 0) <= r.bucket for r in packed)
    batches = {}
    for r in packed:
        batches.setdefault((r.bucket, r.batch), []).append(r.slot)
    assert all(sorted(slots) == list(range(len(slots))) and len(slots) * b <= 200 for (b, _), slots in batches.items())
    assert packing.pack(rows.where("false"), ["doc_id"], "n").count() == 0


def test_permutation_is_reversible():
    for n in (1, 2, 3, 100, 4097):
        places = shards.permute(np.arange(n), n, seed=9)
        assert sorted(places) == list(range(n))
        assert (shards.permute(places, n, seed=9, inverse=True) == np.arange(n)).all()


def test_shards_are_even_gapless_and_repeatable(spark):
    rows = spark.createDataFrame([(i // 2,) for i in range(333)] + [(None,)], "id long")
    found = [sorted(map(tuple, shards.shard_rows(rows.repartition(n), ["id"], 16).collect()), key=str) for n in (1, 7)]
    assert found[0] == found[1]
    slots = {}
    for _, shard, slot in found[0]:
        slots.setdefault(shard, []).append(slot)
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())
    assert max(map(len, slots.values())) - min(map(len, slots.values())) <= 1
    assert shards.shard_rows(rows.where("false"), ["id"]).count() == 0
