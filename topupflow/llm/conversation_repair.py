"""Repairs the turn structure of conversations by the cheapest edits.

A sound conversation is empty, or an optional system message followed by
pairs of user and assistant.  Every message is kept, given another role or
deleted, and empty messages may be inserted.  The cheapest such edits are a
shortest path: one layer of nodes per message, one node per place in the
pattern.

Each edge weighs one integer.  Its high digits are the price, and below them
every message has a field of fixed width for the letters of its edits, padded
with zeros at its end.  The least sum is therefore the cheapest path, and the
first in letter order among equals.

Messages are read in order and leave as soon as all paths agree on them, so a
task holds only the undecided part of a conversation and a digest per message.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, field
from functools import cache
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

REROLE_PRICE, DELETE_PRICE, INSERT_PRICE, TRUNCATED_PRICE = 1, 2, 5, 5
BLANKS = " \t\n\v\f\r"
SENTENCE_ENDS = (".", "!", "?")
SOUND_NEIGHBOURS = {"su", "ua", "au"}

# Places in the pattern, and where the first letter of a role leads from each.
START, SYSTEM, USER, ASSISTANT = range(4)
FOLLOWS = {"s": {START: SYSTEM}, "u": {START: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
# Inserts that complete the pattern at each place.
MISSING = {START: 0, SYSTEM: 2, USER: 1, ASSISTANT: 0}

# Edits in letter order; digit 0 is the padding.
LETTERS = "\0DIKR"
DIGIT_BITS = 3
# Two inserts before a message reach every place; more would only go round.
MOST_INSERTS = 2
FIELD_BITS = DIGIT_BITS * (MOST_INSERTS + 1)
# Messages weighed in one integer.
BLOCK = 32
PLACE_BITS = 2

OUTPUT_CHARS = 1 << 22


class Message(NamedTuple):
    turn: int | None
    role: str
    text: str
    fault: str | None = None


def _missing_role(place: int) -> tuple[str, int]:
    """The role that a new message must have at ``place``, and the place after it."""
    return ("assistant", ASSISTANT) if place == USER else ("user", USER)


@cache
def _edges(initial: str, fault: str | None) -> dict[int, list[tuple[int, int, int]]]:
    """For each place, the places after a message with the price and the letters that lead there."""
    edges = {}
    for start in range(4):
        edges[start], place = [], start
        for inserts in range(MOST_INSERTS + 1):
            options = [("D", DELETE_PRICE, place)]
            if fault not in ("blank", "duplicate"):
                extra = TRUNCATED_PRICE if fault == "truncated" else 0
                options.append(("R", REROLE_PRICE + extra, _missing_role(place)[1]))
                if place in FOLLOWS.get(initial, {}):
                    options.append(("K", extra, FOLLOWS[initial][place]))
            for letter, price, end in options:
                digits = 0
                for c in ("I" * inserts + letter).ljust(MOST_INSERTS + 1, "\0"):
                    digits = digits << DIGIT_BITS | LETTERS.index(c)
                edges[start].append((end, price + inserts * INSERT_PRICE, digits))
            place = _missing_role(place)[1]
    return edges


@dataclass
class Repair:
    """The cheapest edits of one conversation, whose messages are added in order."""

    # Per place: the price so far.  The order is that of the letters so far.
    front: dict[int, int] = field(default_factory=lambda: {START: 0})
    waiting: list[Message] = field(default_factory=list)
    undecided: list[tuple[list[Message], dict[int, tuple[int, int]]]] = field(default_factory=list)

    def add(self, message: Message) -> Iterator[tuple[str, Message | None]]:
        """Take the next message; yields edits that are now certain, as (letter, message left by it)."""
        self.waiting.append(message)
        if len(self.waiting) == BLOCK:
            yield from self._weigh()

    def finish(self) -> Iterator[tuple[str, Message | None]]:
        """Yields the remaining edits; ``price`` holds their total afterwards."""
        yield from self._weigh()
        order = list(self.front)
        self.price, _, end = min((price + MISSING[place] * INSERT_PRICE, order.index(place), place)
                                 for place, price in self.front.items())
        yield from self._decided(end)
        for _ in range(MISSING[end]):
            role, end = _missing_role(end)
            yield "I", Message(None, role, "")

    def _weigh(self) -> Iterator[tuple[str, Message | None]]:
        low = FIELD_BITS * len(self.waiting)
        high = low + PLACE_BITS
        starts = list(self.front)
        least = {place: (self.front[place] << high) + (k << low) for k, place in enumerate(starts)}
        for k, message in enumerate(self.waiting):
            shift = low - FIELD_BITS * (k + 1)
            after: dict[int, int] = {}
            for place, edges in _edges(message.role[:1], message.fault).items():
                if place in least:
                    for end, price, digits in edges:
                        weight = least[place] + (price << high) + (digits << shift)
                        after[end] = min(weight, after.get(end, weight))
            least = after
        letters = (1 << high) - 1
        self.front = {p: least[p] >> high for p in sorted(least, key=lambda p: least[p] & letters)}
        steps = {p: (starts[(w & letters) >> low], w & (1 << low) - 1) for p, w in least.items()}
        before = {start for start, _ in steps.values()}
        if len(before) == 1:
            yield from self._decided(before.pop())
        self.undecided.append((self.waiting, steps))
        self.waiting = []

    def _decided(self, end: int) -> Iterator[tuple[str, Message | None]]:
        """Follow the cheapest path back from ``end`` and yield its edits in order."""
        path = []
        for messages, steps in reversed(self.undecided):
            end, digits = steps[end]
            path.append((messages, end, digits))
        self.undecided = []
        for messages, place, digits in reversed(path):
            for k, message in enumerate(messages):
                own = digits >> FIELD_BITS * (len(messages) - k - 1)
                for d in reversed(range(MOST_INSERTS + 1)):
                    letter = LETTERS[own >> DIGIT_BITS * d & (1 << DIGIT_BITS) - 1]
                    if letter == "D":
                        yield letter, None
                    elif letter == "K":
                        place = FOLLOWS[message.role[0]][place]
                        yield letter, message
                    elif letter in "RI":
                        role, place = _missing_role(place)
                        yield letter, message._replace(role=role) if letter == "R" else Message(None, role, "")


def with_faults(messages: Iterable[Message]) -> Iterator[Message]:
    """Name each message's first fault: blank, a duplicate of an earlier one, or truncated."""
    seen = set()
    for m in messages:
        digest = hashlib.blake2b(f"{len(m.role)}:{m.role}{m.text}".encode(), digest_size=16).digest()
        end = m.text.rstrip(BLANKS)
        if not end:
            yield m._replace(fault="blank")
        elif digest in seen:
            yield m._replace(fault="duplicate")
        else:
            yield m if end.endswith(SENTENCE_ENDS) else m._replace(fault="truncated")
        seen.add(digest)


def repaired(messages: Iterable[Message]) -> Iterator[tuple[str, Message | None]]:
    """The cheapest edits of a whole conversation, as (letter, message left by it)."""
    repair = Repair()
    for m in with_faults(messages):
        yield from repair.add(m)
    yield from repair.finish()


def _report(messages: Iterable[Message]) -> tuple:
    """Counts of faults, the edits and a digest of the repaired text."""
    repair, digest, audit = Repair(), hashlib.sha256(), []
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    first = last = before = None
    turns = illegal = kept = 0

    def take(edits):
        nonlocal kept
        for letter, message in edits:
            audit.append(letter)
            if message is not None:
                digest.update(f"{chr(10) if kept else ''}{message.role}:{message.text}".encode())
                kept += 1

    for m in with_faults(messages):
        if m.fault:
            faults[m.fault] += 1
        if m.turn is not None:
            first = m.turn if first is None else first
            turns += m.turn != last
            last = m.turn
        illegal += before is not None and before + m.role[:1] not in SOUND_NEIGHBOURS
        before = m.role[:1]
        take(repair.add(m))
    take(repair.finish())
    gaps = 0 if first is None else last - first + 1 - turns
    return gaps, *faults.values(), illegal, repair.price, "".join(audit), digest.hexdigest()


def _in_order(messages: DataFrame, conversations: DataFrame | None) -> DataFrame:
    rows = messages.select("conv_id", F.lit(True).alias("present"), F.col("turn").cast("long").alias("turn"),
                           *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")])
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id").distinct().withColumn("present", F.lit(False)),
                                allowMissingColumns=True)
    return rows.repartition("conv_id").sortWithinPartitions(
        "conv_id", "present", F.col("turn").asc_nulls_first(), "role", "text")


def _by_conversation(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Message]]]:
    rows = (row for b in batches for row in zip(*(c.to_pylist() for c in b.columns)))
    for conv_id, own in groupby(rows, key=lambda row: row[0]):
        yield conv_id, (Message(*row[2:]) for row in own if row[1])


def _as_batches(rows: Iterable[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    chunk, chars = [], 0
    for row in rows:
        chunk.append(row)
        chars += 64 + len(row[-1])
        if chars > OUTPUT_CHARS:
            yield _batch(chunk, schema)
            chunk, chars = [], 0
    if chunk:
        yield _batch(chunk, schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), schema.types)], schema=schema)


def _map_conversations(ordered: DataFrame, rows_of: Callable[[Iterator[Message]], Iterable[tuple]],
                       columns: str) -> DataFrame:
    """Rows that ``rows_of`` makes of each conversation, after its conv_id."""
    result = StructType([ordered.schema["conv_id"], *StructType.fromDDL(columns)])
    schema = to_arrow_schema(result)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _as_batches(((conv_id, *row) for conv_id, own in _by_conversation(batches) for row in rows_of(own)),
                           schema)

    return ordered.mapInArrow(run, result)


def repair_report(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation, and the edits that mend it at the least cost.

    ``messages`` has ``conv_id``, ``turn``, ``role`` and ``text``; other
    columns are ignored.  Messages are read by turn, NULL first, and then by
    role and text.  A NULL role or text counts as one space, a NULL conv_id as
    a conversation of its own.  Returns, per conversation:

    * ``gaps``: turns missing between the first and the last;
    * ``blank``, ``duplicate``, ``truncated``: messages by their first fault;
    * ``illegal``: neighbours whose roles may not follow each other;
    * ``cost`` and ``audit``, a letter for each edit (Keep, Rerole, Delete, Insert);
    * ``repaired_sha256``, of the lines ``role:text`` of the repaired conversation.

    Conversations in ``conversations`` that have no message get zeros and an
    empty audit.
    """
    return _map_conversations(
        _in_order(messages, conversations), lambda own: [_report(own)],
        "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, "
        "repaired_sha256 string")


def repaired_conversations(messages: DataFrame) -> DataFrame:
    """The messages that the cheapest edits leave: ``conv_id, position, turn, edit, role, text``.

    Input and order are those of :func:`repair_report`.  ``position`` counts
    from 0; inserted messages have no turn and an empty text.
    """
    def left(own: Iterator[Message]) -> Iterator[tuple]:
        messages = (edit for edit in repaired(own) if edit[1] is not None)
        return ((k, m.turn, letter, m.role, m.text) for k, (letter, m) in enumerate(messages))

    return _map_conversations(_in_order(messages, None), left,
                              "position long, turn long, edit string, role string, text string")
