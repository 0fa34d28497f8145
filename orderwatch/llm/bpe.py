"""Byte-level BPE encoding and decoding in constant memory.

A text is cut into words by the tokenizer's pattern and each word is merged on
its own; what stands between two spaces and was seen before costs one lookup.
A word of any length is read
through a window: from the merge list follows how many bytes beyond a token
can still change it, and tokens further back than that are final and leave the
window. Decoding feeds token bytes to an incremental UTF-8 decoder.
"""

from __future__ import annotations

import codecs
import hashlib
import heapq
import json
import os
import re
from collections.abc import Iterable, Iterator
from itertools import pairwise

import pyarrow as pa
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderwatch.sources.tables import read_table

#: How byte-level tokenizers split a text before merging.
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
SPACE = r"\t-\r \x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"
#: The same cut, but only at white space: every boundary here is one of WORDS.
CHUNKS = re.compile(f" ?[^{SPACE}]+|[{SPACE}]+(?![^{SPACE}])|[{SPACE}]+")
#: A word always ends where white space follows something else.
WORD_END = re.compile(f"(?<=[^{SPACE}])(?=[{SPACE}])")
PIECE = 1 << 16  # characters of a text handled at a time
CACHED_CHUNKS = 1 << 20  # chunks remembered by a process
LONG_CHUNK = 100  # characters from which a chunk isn't remembered
SHORT_WORD = 40  # bytes up to which scanning all pairs beats a heap
UNRANKED = 1 << 60


def byte_letters() -> dict[int, str]:
    """The printable character that stands for each byte in vocabulary files:
    itself if it is printable in Latin-1, else the next one from code point 256."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {b: chr(b) for b in own} | {b: chr(256 + i) for i, b in enumerate(rest)}


def reach_of_merges(merges: list[tuple[bytes, bytes]]) -> int:
    """Bytes after a token that can still change it, for merges by rank.

    What follows a prefix reaches back only through a chain of merges of rising
    rank: each takes the last undisturbed token together with one that starts
    where the disturbed part starts. The longest such chain, in bytes, and one
    token more bound the reach.
    """
    starts: dict[bytes, list[bytes]] = {}  # a token and those it was grown from at its left end
    reach: dict[bytes, int] = {}
    longest = size = 1
    for left, right in merges:
        chain = len(left) + max(reach.get(t, 0) for t in starts.get(right, [right]))
        reach[left] = max(reach.get(left, 0), chain)
        starts.setdefault(left + right, [left + right, *starts.get(left, [left])])
        longest, size = max(longest, chain), max(size, len(left + right))
    return longest + size


class Codec(dict):
    """Encoder and decoder of one vocabulary; as a dict it maps a chunk of text
    to its ids, written as decimal numbers joined by commas."""

    def __init__(self, spec: str):
        super().__init__()
        model = json.loads(spec)
        letters = {c: b for b, c in byte_letters().items()}
        self.special = {t["content"]: str(t["id"]) for t in model["added_tokens"]}
        vocab = {bytes(letters[c] for c in t): i for t, i in model["model"]["vocab"].items() if t not in self.special}
        self.raw = {i: t for t, i in vocab.items()}
        self.bytes_of = {str(i): t for i, t in self.raw.items()} | {i: t.encode() for t, i in self.special.items()}
        self.first = [vocab.get(bytes([b])) for b in range(256)]
        pairs = (m if isinstance(m, list) else m.split(" ") for m in model["model"]["merges"])
        merges = [tuple(bytes(letters[c] for c in t) for t in pair) for pair in pairs]
        self.lookahead = reach_of_merges(merges)
        self.merged = [vocab[a + b] for a, b in merges]
        #: Rank of a merge by its two ids, packed into one number.
        self.ranks = {(vocab[a] << 32) + vocab[b]: rank for rank, (a, b) in enumerate(merges)}
        self.words: dict[str, str] = {}
        self.split = re.compile("(" + "|".join(map(re.escape, self.special)) + ")") if self.special else None

    def merge(self, word: bytes) -> list[int]:
        """The token ids of a word: merges by rank, and by position among equal ranks."""
        rank, merged = self.ranks.get, self.merged
        parts = [self.first[b] for b in word]
        if len(parts) <= SHORT_WORD:
            found = [rank((a << 32) + b, UNRANKED) for a, b in pairwise(parts)]
            while found and (least := min(found)) != UNRANKED:
                i = found.index(least)
                parts[i] = new = merged[least]
                del parts[i + 1], found[i]
                if i:
                    found[i - 1] = rank((parts[i - 1] << 32) + new, UNRANKED)
                if i < len(found):
                    found[i] = rank((new << 32) + parts[i + 1], UNRANKED)
            return parts
        after, before = [*range(1, len(parts)), -1], [*range(-1, len(parts) - 1)]
        heap = [(r, i, a, b) for i, (a, b) in enumerate(pairwise(parts)) if (r := rank((a << 32) + b)) is not None]
        heapq.heapify(heap)
        while heap:
            least, i, a, b = heapq.heappop(heap)
            j = after[i]
            if parts[i] != a or j < 0 or parts[j] != b:
                continue
            parts[i] = new = merged[least]
            parts[j] = -1
            after[i] = k = after[j]
            if k >= 0:
                before[k] = i
                if (r := rank((new << 32) + parts[k])) is not None:
                    heapq.heappush(heap, (r, i, new, parts[k]))
            if (h := before[i]) >= 0 and (r := rank((parts[h] << 32) + new)) is not None:
                heapq.heappush(heap, (r, h, parts[h], new))
        return [p for p in parts if p >= 0]

    def stream(self, pieces: Iterable[bytes]) -> Iterator[list[int]]:
        """The token ids of one word that arrives in pieces, as soon as they are final."""
        window = b""
        for piece in pieces:
            window += piece
            final, size = [], 0
            for token in self.merge(window) if len(window) > self.lookahead else []:
                size += len(self.raw[token])
                if size > len(window) - self.lookahead:
                    size -= len(self.raw[token])
                    break
                final.append(token)
            window = window[size:]
            yield final
        yield self.merge(window)

    def _word(self, word: str) -> str:
        if word in self.words:
            return self.words[word]
        raw, step = word.encode(), 8 * self.lookahead
        pieces = (raw[i:i + step] for i in range(0, len(raw), step))
        ids = ",".join(str(i) for final in ([self.merge(raw)] if len(raw) <= step else self.stream(pieces)) for i in final)
        if len(word) <= LONG_CHUNK:
            if len(self.words) >= CACHED_CHUNKS:
                self.words.clear()
            self.words[word] = ids
        return ids

    def __missing__(self, chunk: str) -> str:
        ids = ",".join(map(self._word, WORDS.findall(chunk)))
        if len(chunk) <= LONG_CHUNK:
            if len(self) >= CACHED_CHUNKS:
                self.clear()
            self[chunk] = ids
        return ids

    def encode(self, text: str) -> Iterator[str]:
        """The ids of a text as comma-joined runs, in order. Special tokens
        written out in the text become their own id."""
        for part in self.split.split(text) if self.split else [text]:
            if part in self.special:
                yield self.special[part]
                continue
            start = 0
            while start < len(part):
                cut = WORD_END.search(part, start + PIECE) if len(part) - start > PIECE else None
                end = cut.start() if cut else len(part)
                yield ",".join(map(self.__getitem__, CHUNKS.findall(part[start:end])))
                start = end

    def decode(self, runs: Iterable[str]) -> Iterator[str]:
        """Text for runs of comma-joined ids; bytes that are no UTF-8 become U+FFFD."""
        state = codecs.getincrementaldecoder("utf-8")("replace")
        for run in runs:
            yield state.decode(b"".join(map(self.bytes_of.__getitem__, run.split(","))))
        yield state.decode(b"", final=True)


_codecs: dict[str, Codec] = {}


def codec(spec: str) -> Codec:
    """The codec of a vocabulary file's text, built once in a process."""
    key = hashlib.sha256(spec.encode()).hexdigest()
    if key not in _codecs:
        _codecs[key] = Codec(spec)
    return _codecs[key]


def token_digests(docs: DataFrame, spec: str, id: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row: ``n_tokens``, the SHA-256 of its ids (decimal, comma-joined) and
    of the text decoded from them.

    ``spec`` is the text of the vocabulary file, a few megabytes, broadcast to
    the executors. A null text counts as empty: no tokens, digests of nothing.
    """
    shared = docs.sparkSession.sparkContext.broadcast(spec)

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        coder = codec(shared.value)
        for batch in batches:
            counts, encoded, decoded = [], [], []
            for value in batch.column(1):
                ids, back, n = hashlib.sha256(), hashlib.sha256(), 0

                def runs(text=value.as_py() or "", ids=ids):
                    for i, run in enumerate(coder.encode(text)):
                        ids.update(("," * bool(i) + run).encode())
                        yield run

                def counted(source):
                    nonlocal n
                    for run in source:
                        n += run.count(",") + 1
                        yield run

                for part in coder.decode(counted(runs())):
                    back.update(part.encode())
                counts.append(n)
                encoded.append(ids.hexdigest())
                decoded.append(back.hexdigest())
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(counts, pa.int64()), pa.array(encoded, pa.string()), pa.array(decoded, pa.string())], [id, "n_tokens", "ids_sha256", "decoded_sha256"])

    kind = docs.schema[id].dataType.simpleString()
    return docs.select(F.col(id), F.col(text)).mapInArrow(
        digests, f"`{id}` {kind}, n_tokens long, ids_sha256 string, decoded_sha256 string")


def encoded_documents(spark: SparkSession, folder: str, vocabulary: str | None = None) -> DataFrame:
    """Every document encoded and decoded again, as counts and digests.

    ``vocabulary`` is a byte-level BPE file in the tokenizers library's format,
    by default the one in the folder that TOKENIZER_DIR names.
    """
    path = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    with open(path, encoding="utf-8") as file:
        return token_digests(read_table(spark, folder, "documents"), file.read())
