"""Conversation repair against a plain recursion over all edits.  The turns are made up for the test."""

import hashlib
import random
from functools import cache

import pytest

from ledgerloom.llm import conversation_repair as module
from ledgerloom.llm.conversation_repair import repair, repair_report

SCHEMA = "conv_id long, turn long, role string, text string, cost string"
SPACES = " \t\n\x0b\x0c\r"


def _faults(turns):
    found, seen = [], set()
    for turn in turns:
        text = turn[1].strip(SPACES)
        found.append("blank" if not text else "duplicate" if turn in seen else "" if text[-1] in ".!?" else "truncated")
        seen.add(turn)
    return found


def _cheapest(turns):
    """The cheapest repair, ties to the least letters: ``(cost, letters, repaired turns)``."""
    faults = _faults(turns)

    @cache
    def best(place, said, spare):
        """From turn ``place`` on, after speakers ``said``; up to ``spare`` turns may be inserted here."""
        found = [(0, "", ())] if place == len(turns) and said in ("", "a") else []
        due = "a" if said == "u" else "u"
        name = {"u": "user", "a": "assistant"}[due]

        def add(cost, letter, turn, rest):
            if rest:
                found.append((cost + rest[0], letter + rest[1], turn + rest[2]))

        if spare:
            add(2, "I", ((name, ""),), best(place, due, spare - 1))
        if place < len(turns):
            role, text = turns[place]
            add(3, "D", (), best(place + 1, said, 3))
            if faults[place] not in ("blank", "duplicate"):
                more = faults[place] == "truncated"
                add(2 + more, "R", ((name, text),), best(place + 1, due, 3))
                if role[:1] == due or (role[:1] == "s" and said == ""):
                    add(more, "K", ((role, text),), best(place + 1, role[:1], 3))
        return min(found, default=None)

    return best(0, "", 3)


def _expected(conversation, rows):
    rows = sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0, r[1], r[2]))
    turns = [(role, text) for _, role, text in rows]
    numbers = {turn for turn, _, _ in rows if turn is not None}
    cost, audit, repaired = _cheapest(turns)
    faults, initials = _faults(turns), [role[:1] for role, _ in turns]
    return (
        conversation,
        max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0,
        *(faults.count(f) for f in ("blank", "duplicate", "truncated")),
        sum(a + b not in ("su", "ua", "au") for a, b in zip(initials, initials[1:])),
        cost,
        audit,
        hashlib.sha256("\n".join(f"{role}:{text}" for role, text in repaired).encode()).hexdigest(),
    )


@pytest.mark.parametrize("piece_bits", [1, 10])
def test_equal_to_a_plain_recursion(spark, monkeypatch, piece_bits):
    """With pieces of two turns, most conversations span several."""
    monkeypatch.setattr(module, "PIECE_BITS", piece_bits)
    monkeypatch.setattr(module, "ROWS_AT_ONCE", 50)
    chance = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "And then", "", " \t", "Ünïcode.", "Yes. \n"]
    rows = {
        conversation: [
            (chance.choice([None, *range(8)]), chance.choice(["user", "assistant", "system", " "]), chance.choice(texts))
            for _ in range(chance.randint(1, 9))
        ]
        for conversation in range(150)
    }
    rows[150] = [(turn, "user" if turn % 3 else "assistant", f"{turn}.") for turn in range(60)]
    table = spark.createDataFrame([(c, *turn, "x") for c, turns in rows.items() for turn in turns], SCHEMA)
    found = sorted(map(tuple, repair_report(table, table).collect()))
    assert found == [_expected(c, turns) for c, turns in sorted(rows.items())]


def test_nulls_missing_conversations_and_empty_tables(spark):
    table = spark.createDataFrame([(1, 0, None, None, ""), (2, 0, "user", "Hi.", ""), (None, 1, "user", "Hi.", "")], SCHEMA)
    names = spark.createDataFrame([(1,), (2,), (3,), (None,)], "conv_id long")
    empty = hashlib.sha256(b"").hexdigest()
    answered = hashlib.sha256(b"user:Hi.\nassistant:").hexdigest()
    found = {tuple(r) for r in repair_report(table, names).collect()}
    assert found == {
        (1, 0, 1, 0, 0, 0, 3, "D", empty),
        (2, 0, 0, 0, 0, 0, 2, "KI", answered),
        (3, 0, 0, 0, 0, 0, 0, "", empty),
        (None, 0, 0, 0, 0, 0, 2, "KI", answered),
    }
    assert repair_report(table.limit(0), names.limit(0)).count() == 0


def test_repaired_turns_keep_their_texts(spark):
    long = "word " * 200_000 + "end."
    rows = [(1, 0, "user", "Hello.", ""), (1, 1, "user", long, ""), (1, 2, "user", " ", "")]
    turns = repair(spark.createDataFrame(rows, SCHEMA)).turns.orderBy("place", "step").collect()
    assert [(t["turn"], t["edit"], t["role"], t["text"]) for t in turns] == [
        (0, "K", "user", "Hello."),
        (1, "R", "assistant", long),
        (2, "D", None, None),
    ]
