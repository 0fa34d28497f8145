"""Conversations rendered as training text, tokenized, with a loss mask.

A conversation is rendered whole, encoded once with the offsets of its tokens,
and the texts to learn from are found among the tokens by binary search. The
template's marks are single tokens, so no token crosses from a mark into a text.
Where a text itself holds a mark or another control string, a backslash is put
after the string's first character; one more if there are some already. Taking
one away again gives the text back.
"""

from __future__ import annotations

import hashlib
import os
import re
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

PART = 1 << 20  # characters from which a conversation goes on in another row
ENCODED = 1 << 19  # characters from which rendered conversations are encoded, all together


@dataclass(frozen=True)
class Template:
    """A turn is ``start`` role ``middle`` text ``end``.

    ``reserved`` are control strings of tokenizers and other templates that texts
    may not bring in either. Texts of the roles in ``trained`` are learned from.
    """
    start: str = "<|im_start|>"
    middle: str = "<|im_sep|>"
    end: str = "<|im_end|>"
    reserved: tuple[str, ...] = ("<|endoftext|>", "<s>", "</s>", "[INST]", "[/INST]")
    trained: tuple[str, ...] = ("assistant",)

    def __post_init__(self) -> None:
        first = {c[0] for c in self.controls}
        if any(len(c) < 2 or first & set(c[1:]) or "\\" in c for c in self.controls):
            raise ValueError("a control string needs two characters, no backslash, and no other one's first character inside")

    @property
    def marks(self) -> tuple[str, str, str]:
        return self.start, self.middle, self.end

    @property
    def controls(self) -> tuple[str, ...]:
        return *self.marks, *self.reserved

    def _inside(self, found: str) -> re.Pattern[str]:
        return re.compile("|".join(rf"(?<={re.escape(c[0])}){found}(?=\\*{re.escape(c[1:])})" for c in self.controls))

    @cached_property
    def _open(self) -> re.Pattern[str]:
        return self._inside("")

    @cached_property
    def _closed(self) -> re.Pattern[str]:
        return self._inside(r"\\")

    def protect(self, text: str) -> str:
        """``text`` without control strings."""
        return self._open.sub(r"\\", text)

    def restore(self, text: str) -> str:
        """The text that ``protect`` was given."""
        return self._closed.sub("", text)

    def turns(self, rendered: str) -> Iterator[tuple[str, str]]:
        """Role and text of every turn, read from a rendered conversation."""
        for turn in rendered.split(self.start)[1:]:
            role, text = turn.removesuffix(self.end).split(self.middle)
            yield self.restore(role), self.restore(text)


def loss_mask(starts: np.ndarray, ends: np.ndarray, spans: np.ndarray) -> np.ndarray:
    """Which tokens lie inside one of ``spans`` (sorted, start and end in characters)."""
    first = np.searchsorted(starts, spans[:, 0], "left")
    last = np.maximum(np.searchsorted(ends, spans[:, 1], "right"), first)
    steps = np.bincount(first, minlength=len(starts) + 1) - np.bincount(last, minlength=len(starts) + 1)
    return np.cumsum(steps)[:len(starts)] > 0


def masked_texts(text: str, starts: np.ndarray, loss: np.ndarray) -> Iterator[str]:
    """What each stretch of tokens under the loss mask covers."""
    edges = np.flatnonzero(np.diff(loss.astype(np.int8), prepend=0, append=0))
    places = np.append(starts, len(text))[edges]
    for start, end in places.reshape(-1, 2):
        yield text[start:end]


FORMATTED = "part int, n_turns int, text string, tokens array<int>, starts array<int>, loss array<boolean>"


def format_conversations(turns: DataFrame, vocabulary: str, template: Template = Template()) -> DataFrame:
    """One row for each conversation in ``turns`` (conv_id, turn, role, text):
    ``text``, its ``tokens``, the character where each one ``starts``, and ``loss``,
    true for tokens to learn from.

    ``vocabulary`` is the text of a tokenizers file; the template's marks get the
    ids after it. A conversation of more than ``PART`` characters goes on in a next
    row, cut between turns, so memory stays bounded. Turns follow ``turn``, null
    first, then role and text; repeated ones stay. A null role or text is empty.
    Rows without a conv_id form one conversation. Each conversation's rows stand
    together and in order.
    """
    shared = turns.sparkSession.sparkContext.broadcast(vocabulary)
    kind = turns.schema["conv_id"].dataType.simpleString()

    def render(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks use the cores already
        coder = Tokenizer.from_str(shared.value)
        coder.no_truncation()
        coder.no_padding()
        coder.add_special_tokens(list(template.marks))
        current, part, size, pieces, spans, ready, waiting = None, 0, 0, [], [], [], 0

        def close() -> None:
            nonlocal waiting
            if pieces:
                waiting += size
                ready.append((current, part, len(pieces), "".join(pieces), np.array(spans, np.int64).reshape(-1, 2)))

        def encoded() -> pa.RecordBatch:
            nonlocal waiting
            waiting = 0
            ids, parts, counts, texts, spans_ = zip(*ready, strict=True)
            tokens, starts, loss = [], [], []
            for found, wanted in zip(coder.encode_batch(list(texts), add_special_tokens=False), spans_, strict=True):
                offsets = np.fromiter(chain.from_iterable(found.offsets), np.int32).reshape(-1, 2)
                tokens.append(np.fromiter(found.ids, np.int32))
                starts.append(offsets[:, 0])
                loss.append(loss_mask(offsets[:, 0], offsets[:, 1], wanted))
            return pa.RecordBatch.from_arrays(
                [pa.array(ids, batch.schema.field(0).type), pa.array(parts, pa.int32()), pa.array(counts, pa.int32()), pa.array(texts),
                 pa.array(tokens, pa.list_(pa.int32())), pa.array(starts, pa.list_(pa.int32())), pa.array(loss, pa.list_(pa.bool_()))],
                ["conv_id", "part", "n_turns", "text", "tokens", "starts", "loss"])

        batch = None
        for batch in batches:
            for conv_id, role, text in zip(*(column.to_pylist() for column in batch.columns), strict=True):
                if conv_id != current or size >= PART:
                    close()
                    part = part + 1 if pieces and conv_id == current else 0
                    current, size, pieces, spans = conv_id, 0, [], []
                    if waiting >= ENCODED:
                        yield encoded()
                        ready.clear()
                head = template.start + template.protect(role) + template.middle
                body = template.protect(text)
                if role in template.trained:
                    spans.append((size + len(head), size + len(head) + len(body)))
                pieces.append(head + body + template.end)
                size += len(pieces[-1])
        close()
        if ready:
            yield encoded()

    rows = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    ordered = rows.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")
    return ordered.select("conv_id", "role", "text").mapInArrow(render, f"conv_id {kind}, {FORMATTED}")


def conversation_digests(turns: DataFrame, vocabulary: str, template: Template = Template()) -> DataFrame:
    """Per conversation, read back from its formatted rows: number and SHA-256 of
    the turns (role, line break, text, line break), number of characters and
    SHA-256 of the texts under the loss mask, and ``formatted_chars``."""
    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, done = None, None, []

        def close() -> None:
            if state:
                n, all_turns, chars, learned, length = state
                done.append((current, n, all_turns.hexdigest(), chars, learned.hexdigest(), length))

        def table() -> pa.RecordBatch:
            types = (batch.schema.field(0).type, pa.int64(), pa.string(), pa.int64(), pa.string(), pa.int64())
            columns = [pa.array(c, t) for c, t in zip(zip(*done, strict=True), types, strict=True)]
            return pa.RecordBatch.from_arrays(columns, ["conv_id", "n_turns", "turns_sha256", "loss_chars", "loss_sha256", "formatted_chars"])

        batch = None
        for batch in batches:
            for conv_id, part, text, starts, loss in zip(*batch.columns, strict=True):
                if part.as_py() == 0:
                    close()
                    current, state = conv_id.as_py(), [0, hashlib.sha256(), 0, hashlib.sha256(), 0]
                text = text.as_py()
                for role, said in template.turns(text):
                    state[0] += 1
                    state[1].update(f"{role}\n{said}\n".encode())
                for masked in masked_texts(text, starts.values.to_numpy(), loss.values.to_numpy(zero_copy_only=False)):
                    said = template.restore(masked)
                    state[2] += len(said)
                    state[3].update(said.encode())
                state[4] += len(text)
            if done:
                yield table()
                done.clear()
        close()
        if done:
            yield table()

    formatted = format_conversations(turns, vocabulary, template)
    kind = turns.schema["conv_id"].dataType.simpleString()
    return formatted.select("conv_id", "part", "text", "starts", "loss").mapInArrow(
        read, f"conv_id {kind}, n_turns long, turns_sha256 string, loss_chars long, loss_sha256 string, formatted_chars long")
