"""Conversation repair against a search through all edits; all chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re
from itertools import product

from topupflow.llm import conversation_repair as repair
from topupflow.llm.conversation_repair import Message

SCHEMA = "conv_id long, turn long, role string, text string, Audit string, present int"
TEXTS = ["Fine.", "And then", "", " \t", "Why?", "Yes!"]


def all_repairs(messages, inserts):
    """Every sound result of the edits, as (price, letters, lines)."""
    slots = [[(0, "", [])] + [(5, "I", [f"{r}:"]) for r in ("user", "assistant")]] * inserts
    options = []
    for m in messages:
        extra = 5 if m.fault == "truncated" else 0
        own = [(2, "D", [])]
        if m.fault not in ("blank", "duplicate"):
            own += [(extra, "K", [f"{m.role}:{m.text}"])]
            own += [(1 + extra, "R", [f"{r}:{m.text}"]) for r in ("user", "assistant")]
        options += slots + [own]
    for choice in product(*options, *slots):
        lines = [line for c in choice for line in c[2]]
        if re.fullmatch("(s?(ua)+)?", "".join(line[0] for line in lines)):
            yield sum(c[0] for c in choice), "".join(c[1] for c in choice), lines


def random_chat(rng, size):
    roles = ["user", "assistant", "system", "tool", " "]
    return [Message(k, rng.choice(roles), rng.choice(TEXTS)) for k in range(size)]


def test_cheapest_edits_equal_a_full_search():
    rng = random.Random(1)
    for k in range(400):
        size, inserts = (rng.randrange(7), 0) if k % 4 else (rng.randrange(4), 1)
        chat = list(repair.with_faults(random_chat(rng, size)))
        price, letters, lines = min(all_repairs(chat, inserts))
        found = repair._report(chat)
        assert found[5:] == (price, letters, hashlib.sha256("\n".join(lines).encode()).hexdigest())


def test_inserts_are_weighed_too(monkeypatch):
    monkeypatch.setattr(repair, "INSERT_PRICE", 1)
    monkeypatch.setattr(repair, "DELETE_PRICE", 3)
    repair._edges.cache_clear()
    edits = list(repair.repaired([Message(0, "system", "Be kind."), Message(1, "assistant", "Hello."),
                                  Message(2, "user", "Hi.")]))
    repair._edges.cache_clear()
    assert [e for e, _ in edits] == list("KIKKI")
    assert [m.role for _, m in edits] == ["system", "user", "assistant", "user", "assistant"]


def test_blocks_do_not_change_the_result(monkeypatch):
    rng = random.Random(2)
    chats = [[m._replace(text=f"{k} {m.text}") for k, m in enumerate(random_chat(rng, 90))] for _ in range(30)]
    usual = [repair._report(c) for c in chats]
    for block in (1, 3, 1000):
        monkeypatch.setattr(repair, "BLOCK", block)
        assert [repair._report(c) for c in chats] == usual


def test_report_and_messages_of_a_table(spark):
    rows = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hello."), (1, 1, "user", "Hello."), (1, 4, "user", "Sure."),
            (2, None, None, None), (2, 5, "user", "Never answered."), (None, 1, "user", "a."), (None, 2, "assistant", "b.")]
    table = spark.createDataFrame([(*r, "x", 1) for r in rows], SCHEMA)
    others = spark.createDataFrame([(1,), (1,), (7,), (None,)], "conv_id long")
    found = {r[0]: tuple(r)[1:] for r in repair.repair_report(table, others).collect()}
    digest = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    assert found == {
        1: (2, 0, 1, 0, 2, 3, "KKDR", digest("system:Be kind.", "user:Hello.", "assistant:Sure.")),
        2: (0, 1, 0, 0, 1, 4, "DD", digest()),
        7: (0, 0, 0, 0, 0, 0, "", digest()),
        None: (0, 0, 0, 0, 0, 0, "KK", digest("user:a.", "assistant:b.")),
    }
    left = sorted(tuple(r)[1:] for r in repair.repaired_conversations(table).collect() if r["conv_id"] == 1)
    assert left == [(0, 0, "K", "system", "Be kind."), (1, 1, "K", "user", "Hello."), (2, 4, "R", "assistant", "Sure.")]


def test_empty_tables_and_very_long_texts(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert repair.repair_report(empty).collect() == repair.repaired_conversations(empty).collect() == []
    long = spark.createDataFrame([(1, 0, "user", "word " * 200_000 + ".", "", 0), (1, 1, "assistant", "Ok.", "", 0)], SCHEMA)
    assert [r["audit"] for r in repair.repair_report(long).collect()] == ["KK"]
