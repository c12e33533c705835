"""Repairs conversations whose messages are lost, repeated, cut off or given to the wrong speaker.

A sound conversation is an optional system message and then exchanges of a user's
question and an assistant's answer. A generalised LR parser reads the messages and
keeps every way to repair them alive at once: each message may be kept, given another
role or deleted, and empty messages may be inserted, each at a cost. Parses with equal
stack tops have the same future, so only the cheapest of them goes on. A conversation
thus takes time in proportion to its messages, and a few bytes of memory for each.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from emporium.llm.ordering import settled

WHITE_SPACE = " \t\n\x0b\f\r"
#: What each edit costs. A message that breaks off is charged again if it isn't deleted.
KEEP, REROLE, DELETE, INSERT, BROKEN_OFF = 0, 1, 2, 5, 5

# Stack tops of the parser: nothing yet, the system message, a question, whole exchanges.
START, SYSTEM, QUESTION, EXCHANGES = range(4)
#: Top after a message by its role's initial. An answer closes the exchange that its question opened.
READ = {
    START: {"s": SYSTEM, "u": QUESTION},
    SYSTEM: {"u": QUESTION},
    QUESTION: {"a": EXCHANGES},
    EXCHANGES: {"u": QUESTION},
}
COMPLETE = (START, EXCHANGES)
LEGAL_NEIGHBOURS = ("su", "ua", "au")

#: Rows handed to Spark at a time.
ROWS = 10_000
PLAN = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
EDIT = "step long, action string, old_role string, digest binary, role string"


def repair_plans(messages: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text") -> DataFrame:
    """The cheapest repair of every conversation, and the messages it leaves.

    Messages are taken by turn (nulls first; ties by role and text). Null roles and texts
    count as empty. Returns rows of two kinds, told apart by ``step``. Without a step: one row
    per conversation with its missing turns (``gaps``), how many messages are ``blank``,
    ``duplicate`` or else ``truncated``, ``illegal`` neighbours, the ``cost`` and the ``audit``: the
    initials of the edits in order, the alphabetically first of equally cheap ones. With a
    step: one row per remaining or inserted message in order, with its ``role``; ``old_role`` and
    ``digest`` name the message it was. An empty table gives an empty result.
    """
    # The blanks at the end are trimmed in one pass, where a pattern might try each of them.
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    rows = _plain(messages, conversation, turn, role, text).select(
        "conversation",
        "turn",
        "role",
        F.substring("text", 1, 40).alias("start"),
        F.unhex(F.md5("text")).alias("digest"),
        F.when(ending == "", "blank").when(~F.substring(ending, -1, 1).isin(".", "!", "?"), "truncated").alias("fault"),
    )
    earlier = Window.partitionBy("conversation", "role", "digest").orderBy("turn")
    rows = rows.repartition("conversation").withColumn("again", F.row_number().over(earlier) > 1)
    fault = F.when(F.col("fault") == "blank", "blank").when(F.col("again"), "duplicate").otherwise(F.col("fault"))
    rows = rows.select("conversation", "turn", "role", "start", "digest", fault.alias("fault"))
    rows = rows.sortWithinPartitions("conversation", "turn", "role", "start", "digest").drop("start")
    kind = rows.schema["conversation"].dataType.simpleString()
    plans = rows.mapInArrow(_repaired, f"conversation {kind}, {PLAN}, {EDIT}")
    return settled(plans.withColumnRenamed("conversation", conversation))


def repaired_messages(
    messages: DataFrame, plans: DataFrame, conversation: str = "conv_id", turn: str = "turn", role: str = "role", text: str = "text"
) -> DataFrame:
    """The messages that the plans leave: conversation, ``step``, ``role`` and ``text``; inserted ones are empty."""
    # A repeated message stays once at most, so any copy of it will do.
    texts = _plain(messages, conversation, turn, role, text).select(
        F.col("conversation").alias("_conversation"), F.col("role").alias("_role"), F.unhex(F.md5("text")).alias("_digest"), F.col("text").alias("_text")
    )
    texts = texts.dropDuplicates(["_conversation", "_role", "_digest"])
    edits = plans.where("step is not null")
    same = edits[conversation].eqNullSafe(texts["_conversation"]) & (edits["old_role"] == texts["_role"]) & (edits["digest"] == texts["_digest"])
    return edits.join(texts, same, "left").select(edits[conversation], "step", edits["role"], F.coalesce("_text", F.lit("")).alias("text"))


def conversation_digests(messages: DataFrame, conversation: str = "conv_id") -> DataFrame:
    """``sha256`` of each conversation's ``role:text`` lines in order of ``step``, read as a stream."""
    rows = messages.select(F.col(conversation).alias("conversation"), "step", F.concat_ws(":", "role", "text").alias("line"))
    rows = rows.repartition("conversation").sortWithinPartitions("conversation", "step").drop("step")

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names, sums, current = [], [], None
        for batch in batches:
            for name, line in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if current is None or name != names[-1]:
                    if current is not None:
                        sums.append(current.hexdigest())
                    names.append(name)
                    current = hashlib.sha256(line.encode())
                else:
                    current.update(b"\n" + line.encode())
            if len(sums) >= ROWS:
                yield pa.RecordBatch.from_arrays([pa.array(names[:-1], batch.schema.types[0]), pa.array(sums)], ["conversation", "sha256"])
                names, sums = names[-1:], []
        if current is not None:
            sums.append(current.hexdigest())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.types[0]), pa.array(sums)], ["conversation", "sha256"])

    kind = rows.schema["conversation"].dataType.simpleString()
    return rows.mapInArrow(hashed, f"conversation {kind}, sha256 string").withColumnRenamed("conversation", conversation)


def _plain(messages: DataFrame, conversation: str, turn: str, role: str, text: str) -> DataFrame:
    return messages.select(
        F.col(conversation).alias("conversation"),
        F.col(turn).cast("long").alias("turn"),
        F.coalesce(F.col(role), F.lit("")).alias("role"),
        F.coalesce(F.col(text), F.lit("")).alias("text"),
    )


# The parser.


def _moves(initial: str, fault: str | None) -> list[list[tuple[int, str, int]]]:
    """By stack top: (cost, edits, next top) of every way to get past a message."""
    out = []
    for top in range(4):
        found, before = [], top
        for inserted in range(3):
            paid, edits = inserted * INSERT, "I" * inserted
            found.append((paid + DELETE, edits + "D", before))
            if fault not in ("blank", "duplicate"):
                paid += BROKEN_OFF if fault == "truncated" else 0
                if initial in READ[before]:
                    found.append((paid + KEEP, edits + "K", READ[before][initial]))
                found.append((paid + REROLE, edits + "R", READ[before][_missing(before)]))
            before = READ[before][_missing(before)]
        out.append(found)
    return out


def _missing(top: int) -> str:
    """Initial of the user's or assistant's message that can follow."""
    return "a" if top == QUESTION else "u"


SIGNS = [(initial, fault) for initial in ("s", "u", "a", "") for fault in (None, "blank", "duplicate", "truncated")]
MOVES = [_moves(*sign) for sign in SIGNS]
EDITS = ["I" * inserted + letter for inserted in range(3) for letter in "DKR"]


def cheapest_repair(signs: bytes) -> tuple[int, list[str]]:
    """Cost and edits of the cheapest repair; one entry of edits per message, and one for the end.

    ``signs`` holds each message's place in ``SIGNS``. Of all parses with one stack top only that
    with the least (cost, audit) is kept. Audits aren't compared letter by letter: those
    of one step end with a message's own edit, so none begins another, and their order
    follows from the order one step before and the edits added since.
    """
    tops = {START: (0, 0)}
    links = bytearray()
    for sign in signs:
        merged: dict[int, tuple[int, int, str, int]] = {}
        for top, (cost, order) in tops.items():
            for paid, edits, after in MOVES[sign][top]:
                parse = (cost + paid, order, edits, top)
                if after not in merged or parse < merged[after]:
                    merged[after] = parse
        by_audit = sorted((order, edits, after) for after, (_, order, edits, _) in merged.items())
        tops = {after: (merged[after][0], place) for place, (_, _, after) in enumerate(by_audit)}
        step = [0] * 4
        for after, (_, _, edits, top) in merged.items():
            step[after] = EDITS.index(edits) * 4 + top
        links.extend(step)
    ends = []
    for top, (cost, order) in tops.items():
        last, inserted = top, 0
        while last not in COMPLETE:
            last, inserted = READ[last][_missing(last)], inserted + 1
        ends.append((cost + inserted * INSERT, order, "I" * inserted, top))
    cost, _, edits, top = min(ends)
    found = [edits]
    for at in range(len(signs) - 1, -1, -1):
        edit, top = divmod(links[at * 4 + top], 4)
        found.append(EDITS[edit])
    return cost, found[::-1]


_short_repair = lru_cache(maxsize=50_000)(cheapest_repair)


class _Conversation:
    """What is kept of a conversation's messages while they stream past."""

    def __init__(self, name):
        self.name = name
        self.signs, self.digests, self.roles = bytearray(), bytearray(), bytearray()
        self.turns = self.illegal = 0
        self.first = self.last = None
        self.initial = None

    def add(self, turn: int | None, role: str, role_number: int, digest: bytes, fault: str | None) -> None:
        if turn is not None and turn != self.last:
            self.turns += 1
            self.first = turn if self.first is None else self.first
            self.last = turn
        if self.signs and self.initial + role[:1] not in LEGAL_NEIGHBOURS:
            self.illegal += 1
        self.initial = role[:1]
        self.signs.append(SIGNS.index((self.initial if self.initial in ("s", "u", "a") else "", fault)))
        self.digests += digest
        self.roles += role_number.to_bytes(4, "little")

    def rows(self, roles: list[str]) -> Iterator[tuple]:
        """The conversation's own row, then one for each message of the repaired conversation."""
        cost, edits = (_short_repair if len(self.signs) < 50 else cheapest_repair)(bytes(self.signs))
        faults = [SIGNS[sign][1] for sign in range(len(SIGNS))]
        counts = [sum(self.signs.count(s) for s, f in enumerate(faults) if f == fault) for fault in ("blank", "duplicate", "truncated")]
        gaps = 0 if self.first is None else self.last - self.first + 1 - self.turns
        yield (self.name, gaps, *counts, self.illegal, cost, "".join(edits), None, None, None, None, None)
        none, step, top = (None,) * 7, 0, START
        for at, letters in enumerate(edits):
            for letter in letters:
                if letter == "D":
                    continue
                old = digest = None
                initial = _missing(top)
                role = "assistant" if initial == "a" else "user"
                if letter != "I":
                    old = roles[int.from_bytes(self.roles[at * 4 : at * 4 + 4], "little")]
                    digest = bytes(self.digests[at * 16 : at * 16 + 16])
                if letter == "K":
                    initial, role = old[:1], old
                yield (self.name, *none, step, letter, old, digest, role)
                step, top = step + 1, READ[top][initial]


def _repaired(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Plans and remaining messages of conversations that arrive one after the other, in order."""
    numbers: dict[str, int] = {}
    current, kind, out = None, None, []

    def batch_of(rows: list[tuple]) -> pa.RecordBatch:
        long, text = pa.int64(), pa.string()
        kinds = [kind, *[long] * 6, text, long, text, text, pa.binary(), text]
        names = ["conversation", *[c.split()[0] for c in f"{PLAN}, {EDIT}".split(", ")]]
        return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names)

    def finished(conversation: _Conversation) -> Iterator[pa.RecordBatch]:
        for row in conversation.rows(list(numbers)):
            out.append(row)
            if len(out) >= ROWS:
                yield batch_of(out)
                out.clear()

    for batch in batches:
        kind = batch.schema.types[0]
        for name, turn, role, digest, fault in zip(*(c.to_pylist() for c in batch.columns)):
            if current is None or name != current.name:
                if current is not None:
                    yield from finished(current)
                current = _Conversation(name)
            current.add(turn, role, numbers.setdefault(role, len(numbers)), digest, fault)
    if current is not None:
        yield from finished(current)
    if out:
        yield batch_of(out)
