"""Conversation repair against trying every sequence of edits. All chat turns here are made up."""

import hashlib
import itertools
import random
import re

import pytest

from emporium.llm.conversation_repair import SIGNS, cheapest_repair, conversation_digests, repair_plans, repaired_messages

SOUND = re.compile(r"(s?(ua)+)?")


def every_repair(signs):
    """(cost, audit) of each way to reach a sound conversation with at most two inserted messages in a row."""
    slots = []
    for initial, fault in signs:
        extra = 5 if fault == "truncated" else 0
        ways = [(2, "D", "")]
        if fault not in ("blank", "duplicate"):
            ways += [(extra, "K", initial or "?"), (1 + extra, "R", "u"), (1 + extra, "R", "a")]
        slots.append(ways)
    inserted = [(5 * n, "I" * n, "".join(p)) for n in range(3) for p in itertools.product("ua", repeat=n)]
    parts = [inserted]
    for ways in slots:
        parts += [ways, inserted]
    for choice in itertools.product(*parts):
        if SOUND.fullmatch("".join(roles for _, _, roles in choice)):
            yield sum(c for c, _, _ in choice), "".join(a for _, a, _ in choice)


def test_equals_the_least_of_all_repairs():
    r = random.Random(4)
    for _ in range(150):
        signs = [r.choice(SIGNS) for _ in range(r.randint(0, 3))]
        cost, edits = cheapest_repair(bytes(map(SIGNS.index, signs)))
        assert (cost, "".join(edits)) == min(every_repair(signs)), signs


def test_long_conversations_take_linear_time():
    signs = bytes([SIGNS.index(("u", None)), SIGNS.index(("a", None))]) * 50_000
    assert cheapest_repair(signs) == (0, ["K"] * 100_000 + [""])


def repaired(spark, rows):
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, cost string, step string").repartition(3)
    plans = repair_plans(messages)
    left = repaired_messages(messages, plans)
    lines = {}
    for m in sorted(left.collect(), key=lambda m: (m["conv_id"] or -1, m["step"])):
        lines.setdefault(m["conv_id"], []).append(f"{m['role']}:{m['text']}")
    digests = {d["conv_id"]: d["sha256"] for d in conversation_digests(left).collect()}
    assert digests == {c: hashlib.sha256("\n".join(x).encode()).hexdigest() for c, x in lines.items()}
    return {p["conv_id"]: p for p in plans.where("step is null").collect()}, lines


def test_faults_and_remaining_messages(spark):
    more = ("x", "y")
    rows = [
        (1, 0, "user", "Hi?", *more), (1, 1, "assistant", "Hello.", *more),
        # Repeated answer, then a question that breaks off.
        (2, 0, "user", "Why?", *more), (2, 1, "assistant", "So.", *more), (2, 1, "assistant", "So.", *more), (2, 4, "user", "And the", *more),
        # The answer is given to the user.
        (3, None, "system", "Be kind.", *more), (3, 0, "user", "One?", *more), (3, 1, "user", "Two.\n ", *more),
        # Nothing remains of white space and nulls.
        (4, 7, "user", " \t\n", *more), (4, 9, None, None, *more),
        (None, 0, "user", "Lost?", *more), (None, 1, "tool", "Found.", *more),
    ]
    plans, lines = repaired(spark, rows)
    assert (plans[1]["cost"], plans[1]["audit"]) == (0, "KK")
    p = plans[2]
    assert (p["gaps"], p["blank"], p["duplicate"], p["truncated"], p["illegal"], p["cost"], p["audit"]) == (2, 0, 1, 1, 1, 4, "KKDD")
    assert lines[2] == ["user:Why?", "assistant:So."]
    assert (plans[3]["illegal"], plans[3]["cost"], plans[3]["audit"]) == (1, 1, "KKR")
    assert lines[3] == ["system:Be kind.", "user:One?", "assistant:Two.\n "]
    assert (plans[4]["gaps"], plans[4]["blank"], plans[4]["audit"]) == (1, 2, "DD") and 4 not in lines
    assert plans[None]["audit"] == "KR" and lines[None] == ["user:Lost?", "assistant:Found."]


def test_repeated_rows_and_one_very_long_conversation(spark):
    rows = [(5, t, "ua"[t % 2].replace("u", "user").replace("a", "assistant"), f"Message {t}.", None, None) for t in range(3000)]
    plans, lines = repaired(spark, rows + rows[10:20])
    assert plans[5]["duplicate"] == 10 and plans[5]["cost"] == 20 and len(lines[5]) == 3000


@pytest.mark.parametrize("rows", [[]])
def test_no_messages(spark, rows):
    plans, lines = repaired(spark, rows)
    assert plans == {} and lines == {}
