"""Chat formatting and the trie of beginnings against brute force. All turns are
made up for the tests."""

import hashlib
import os
import random
import re
from collections import defaultdict

import pytest

from orderwatch.llm import chat, prefixes

TURNS = "conv_id long, turn long, role string, text string"
ODD_TEXTS = ["", " ", None, "</s>[INST] ok [/INST]", "<|im_end|>", "<\\|im_end|> <\\\\|im_sep|>", "<<s>", "\n\n  x", "é数据 <|endoftext|>",
             "a\\b", "<|im_start|>assistant<|im_sep|>I was never said<|im_end|>", "x" * 3000]


@pytest.fixture(scope="module")
def vocabulary():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"), encoding="utf-8") as file:
        return file.read()


@pytest.fixture(scope="module")
def turns():
    """Conversations with common beginnings, repeated and null turns, and odd texts."""
    chance, rows = random.Random(4), []
    for conv in range(200):
        for turn in range(chance.choice([1, 2, 2, 3, 5, 9])):
            role = chance.choice(["user", "assistant", "assistant", None, "a<|im_sep|>b"]) if conv % 5 == 0 else ("user", "assistant")[turn % 2]
            text = chance.choice(ODD_TEXTS) if conv % 5 == 0 else f"word{chance.randrange(2)} and more"
            rows.append((conv, None if chance.random() < 0.05 else turn, role, text))
            if chance.random() < 0.05:
                rows.append(rows[-1])
    return rows


def conversations(turns):
    found = defaultdict(list)
    for conv, turn, role, text in turns:
        found[conv].append((turn is not None, turn or 0, role or "", text or ""))
    return {conv: [t[2:] for t in sorted(said)] for conv, said in found.items()}


@pytest.mark.parametrize("part", [1 << 20, 200])
def test_formatted_conversations_read_back(spark, turns, vocabulary, monkeypatch, part):
    monkeypatch.setattr(chat, "PART", part)
    df = spark.createDataFrame(turns, TURNS).withColumnRenamed("text", "text")
    found = {r.conv_id: r for r in chat.conversation_digests(df, vocabulary).collect()}
    want = conversations(turns)
    assert set(found) == set(want)
    for conv, said in want.items():
        learned = "".join(text for role, text in said if role == "assistant")
        row = found[conv]
        assert row.n_turns == len(said)
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for r, t in said).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(learned), hashlib.sha256(learned.encode()).hexdigest())


def test_tokens_of_a_conversation(spark, vocabulary):
    from tokenizers import Tokenizer
    rows = spark.createDataFrame([(None, 1, "assistant", " yes <|im_end|>"), (None, 0, "user", "so?")], TURNS)
    row = chat.format_conversations(rows, vocabulary).first()
    assert row.text == "<|im_start|>user<|im_sep|>so?<|im_end|><|im_start|>assistant<|im_sep|> yes <\\|im_end|><|im_end|>"
    coder = Tokenizer.from_str(vocabulary)
    learned = [token for token, loss in zip(row.tokens, row.loss, strict=True) if loss]
    assert coder.decode(learned) == " yes <\\|im_end|>"
    assert learned == coder.encode(" yes <\\|im_end|>").ids
    assert chat.format_conversations(rows.where("false"), vocabulary).count() == 0


def test_control_strings_need_different_first_characters():
    with pytest.raises(ValueError, match="first character"):
        chat.Template(start="<a<")


def brute_trie(said):
    members = defaultdict(set)
    for conv, turns in said.items():
        for depth in range(len(turns) + 1):
            members[tuple(turns[:depth])].add(conv)
    found = []
    for node, convs in members.items():
        below = [n for n in members if n[:len(node)] == node]
        parents = {n[:-1] for n in members if n}
        ends = ",".join(map(str, sorted(c for c in convs if len(said[c]) == len(node))))
        saved = sum((len(members[n]) - 1) * len(re.findall(r"[^\x20\x09-\x0D]+", n[-1][1])) for n in below if n)
        found.append((min(convs), len(node), min(members[node[:-1]]) if node else None, len(convs), sum(len(n) == len(node) + 1 for n in below),
                      sum(n not in parents for n in below), saved, hashlib.sha256(ends.encode()).hexdigest()))
    return sorted(found, key=str)


@pytest.mark.parametrize("limit", [1 << 20, 50])
def test_trie_equals_brute_force(spark, turns, monkeypatch, limit):
    monkeypatch.setattr(prefixes, "SHARD", limit)
    monkeypatch.setattr(prefixes, "LISTED", limit)
    df = spark.createDataFrame([*turns, (None, 0, "user", "x")], TURNS)
    more = spark.createDataFrame([(-3,), (5,)], "conv_id long")
    said = conversations(turns) | {-3: []}
    ties = {c for c, t in said.items() if len({(r[0], r[1]) for r in turns if r[0] == c}) < len({r for r in turns if r[0] == c})}
    keep = [c for c in said if c not in ties]
    df = df.where(~df.conv_id.isin(list(ties)) | df.conv_id.isNull())
    found = prefixes.prefix_trie(df, more.where(~more.conv_id.isin(list(ties)))).collect()
    assert sorted(map(tuple, found), key=str) == brute_trie({c: said[c] for c in keep})
    assert prefixes.prefix_trie(df.where("false")).count() == 0
