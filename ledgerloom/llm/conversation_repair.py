"""Repairs the order of speakers in conversations at the least cost.

A sound conversation has an optional system turn, then user and assistant in turns, ending with the
assistant.  Blank and repeated turns must go.  Edits are written as letters: D deletes a turn (3), I
inserts an empty user or assistant turn (2), K keeps one (0) and R gives it the other speaker (2); a
turn that breaks off costs 1 more unless it goes.  Of all cheapest repairs, the one whose letters, the
audit, sort first is taken.

A conversation may hold a large part of all turns, so it is cut into pieces.  What it costs to cross a
piece between any two states is one small matrix; the matrices of a conversation, joined from its end,
give the costs that remain after each piece.  With these, every piece knows its optimal edits.  They are
ranked by the audit that follows them, over one letter, then two, four, eight and so on, through pointers
that double in length; the least rank picks the first edit and the pointers give the others.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.session import cut_lineage

PIECE_BITS = 10
ROWS_AT_ONCE = 100_000
WHITE_SPACE = " \t\n\x0b\x0c\r"
ROLES = {"s": "system", "u": "user", "a": "assistant"}
SOUND_PAIRS = ["su", "ua", "au"]
DELETE, INSERT, REROLE, TRUNCATED = 3, 2, 2, 1
LETTERS = np.frombuffer(b"DIKR", dtype=np.uint8)
# States: nothing yet, after system, after user, after assistant.  FOLLOWS is the state after the speaker
# that is due, KEEPS the one after keeping a turn of system, user, assistant or anyone else (4: not allowed).
FOLLOWS = np.array([2, 2, 3, 2])
KEEPS = np.array([[1, 2, 4, 4], [4, 2, 4, 4], [4, 4, 3, 4], [4, 2, 4, 4]])
NEVER = 1 << 29
# What is left to pay after the last turn in each state, and the edits it takes.
END_COSTS = [0, 2 * INSERT, INSERT, 0]
END_EDITS = ["", "II", "I", ""]
FAULTS = ["", "blank", "duplicate", "truncated"]


class Repair(NamedTuple):
    """``rows``: the turns given, in order (``place``), with their ``fault``.  ``audits``: ``conv_id``,
    ``cost``, ``audit`` and ``illegal``, the number of neighbours whose speakers may not follow each
    other.  ``turns``: every edit in order (``place``, ``step``) with its letter ``edit`` and the
    resulting ``role`` and ``text``, null for deleted turns."""

    rows: DataFrame
    audits: DataFrame
    turns: DataFrame


def _options(after: np.ndarray, speaker: np.ndarray, fault: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Cost to the end by deleting, keeping or reroling each turn, per state before it."""
    goes = ((fault == 1) | (fault == 2))[:, None, None] * NEVER
    broken = (fault == 3)[:, None, None] * TRUNCATED
    padded = np.concatenate([after, np.full_like(after[:, :1], NEVER)], axis=1)
    kept = padded[np.arange(len(after))[:, None], KEEPS[:, speaker].T]
    return after + DELETE, kept + broken + goes, after[:, FOLLOWS] + REROLE + broken + goes


def remaining_costs(speaker: np.ndarray, fault: np.ndarray, starts: np.ndarray, ends: np.ndarray, after: np.ndarray) -> np.ndarray:
    """Least cost to the end before every turn and in every state, for several pieces at once.

    ``after`` holds for each piece and state the cost after its last turn, in one or more columns."""
    out = np.empty((len(speaker), *after.shape[1:]), dtype=np.int64)
    rest, order = after.copy(), np.argsort(starts - ends, kind="stable")
    lengths = (ends - starts)[order]
    for step in range(lengths[0] if len(lengths) else 0):
        active = order[: np.searchsorted(-lengths, -step, "left")]
        rows = ends[active] - 1 - step
        best = np.minimum.reduce(_options(rest[active], speaker[rows], fault[rows]))
        once = np.minimum(best, best[:, FOLLOWS] + INSERT)
        rest[active] = out[rows] = np.minimum(once, once[:, FOLLOWS] + INSERT)
    return out


class _Pieces:
    """Turns of several pieces laid end to end."""

    def __init__(self, turns: pd.Series):
        lengths = np.array([len(t) for t in turns], dtype=np.int64)
        self.ends = np.cumsum(lengths)
        self.starts = self.ends - lengths
        codes = np.concatenate([np.asarray(t, dtype=np.int64) for t in turns])
        self.speaker, self.fault = codes >> 2, codes & 3


def _in_portions(turns: pd.Series) -> Iterator[slice]:
    """Slices of the pieces with a bounded number of turns each."""
    portion = np.cumsum([len(t) for t in turns]) // ROWS_AT_ONCE
    cuts = np.flatnonzero(np.diff(portion)) + 1
    for first, last in zip([0, *cuts], [*cuts, len(turns)]):
        yield slice(first, last)


def _crossing(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """Cost of crossing a piece from each state to each state, row by row."""
    for turns in batches:
        found = []
        for part in _in_portions(turns):
            pieces = _Pieces(turns.iloc[part])
            only = np.where(np.eye(4, dtype=bool), 0, NEVER)
            after = np.broadcast_to(only, (len(pieces.starts), 4, 4))
            found += list(remaining_costs(pieces.speaker, pieces.fault, pieces.starts, pieces.ends, after)[pieces.starts].reshape(-1, 16))
        yield pd.Series(found)


def _costs_after(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
    """For the ordered pieces of each conversation, what is left to pay after each."""
    for conversations in batches:
        out = []
        for pieces in conversations:
            after, found = np.array(END_COSTS), []
            for piece in reversed(pieces):
                found.append({"piece": piece["piece"], "after": after})
                after = (np.asarray(piece["crossing"]).reshape(4, 4) + after).min(axis=1)
            out.append(found)
        yield pd.Series(out)


def least_audits(pieces: _Pieces, after: np.ndarray) -> tuple[np.ndarray, list[list[str]], np.ndarray]:
    """For each piece and state before it: the cost to the end, the least audit and the state after it."""
    before = remaining_costs(pieces.speaker, pieces.fault, pieces.starts, pieces.ends, after[:, :, None])[:, :, 0]
    rows = len(before)
    following = np.append(before[1:], before[:1], axis=0)
    following[pieces.ends - 1] = after
    deleted, kept, reroled = (cost[:, :, 0] for cost in _options(following[:, :, None], pieces.speaker, pieces.fault))
    optimal = np.stack([deleted, before[:, FOLLOWS] + INSERT, kept, reroled], axis=2) == before[:, :, None]

    # One node for every optimal edit, and one for each state after a piece.
    at = np.arange(rows)[:, None]
    next_row = np.arange(1, rows + 1)
    next_row[pieces.ends - 1] = rows + np.arange(len(pieces.ends))
    moves = np.stack(
        [
            next_row[:, None] * 4 + np.arange(4),
            at * 4 + FOLLOWS,
            next_row[:, None] * 4 + np.minimum(KEEPS[:, pieces.speaker].T, 3),
            next_row[:, None] * 4 + FOLLOWS,
        ],
        axis=2,
    )
    state, letter = np.nonzero(optimal.reshape(-1, 4))
    last = 4 * len(pieces.ends)
    leads_to = np.append(moves.reshape(-1, 4)[state, letter], rows * 4 + np.arange(last))
    state, rank = np.append(state, rows * 4 + np.arange(last)), np.append(letter + 1, np.zeros(last, dtype=np.int64))
    edits = len(state) - last

    def least_of_state() -> np.ndarray:
        order = np.lexsort((rank, state))
        return order[np.searchsorted(state[order], np.arange((rows + len(pieces.ends)) * 4))]

    pointer = least_of_state()[leads_to]
    length = (np.arange(len(state)) < edits).astype(np.int64)
    pointers = []
    while (pointer < edits).any():
        pointers.append(pointer)
        length = length + length[pointer]
        rank = np.unique(rank * (rank.max() + 1) + rank[pointer], return_inverse=True)[1]
        pointer = pointer[pointer]
    first = least_of_state()[(pieces.starts[:, None] * 4 + np.arange(4)).ravel()]

    steps = length[first]
    offsets = np.cumsum(steps) - steps
    number = np.arange(steps.sum()) - np.repeat(offsets, steps)
    node = np.repeat(first, steps)
    for power, pointer in enumerate(pointers):
        node = np.where(number >> power & 1, pointer[node], node)
    letters = LETTERS[letter[node]].tobytes().decode()
    audits = [letters[begin : begin + count] for begin, count in zip(offsets, steps)]
    ends = leads_to[node[offsets + steps - 1]] % 4
    return before[pieces.starts], [audits[k : k + 4] for k in range(0, len(audits), 4)], ends.reshape(-1, 4)


def _audits(batches: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
    for turns, after in batches:
        found = []
        for part in _in_portions(turns):
            costs, audits, states = least_audits(_Pieces(turns.iloc[part]), np.stack(after.iloc[part].to_list()))
            found.append(pd.DataFrame({"costs": list(costs), "audits": audits, "states": list(states.astype(np.int32))}))
        yield pd.concat(found, ignore_index=True)


def _joined(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
    """Join the pieces of each conversation: each begins in the state that the one before it ends in."""
    for conversations in batches:
        out = []
        for pieces in conversations:
            state, found = 0, []
            for piece in pieces:
                found.append({"piece": piece["piece"], "state": state, "audit": piece["audits"][state]})
                state = int(piece["states"][state])
            found[-1]["audit"] += END_EDITS[state]
            out.append({"cost": pieces[0]["costs"][0], "audit": "".join(p["audit"] for p in found), "pieces": found})
        yield pd.DataFrame(out)


def _edits(audits: pd.Series, states: pd.Series, speakers: pd.Series) -> pd.Series:
    """The edits of a piece one by one: the turn's number in it and the speaker it gets (null: its own)."""
    out = []
    for audit, state, codes in zip(audits, states, speakers):
        turn, found = 0, []
        for step, edit in enumerate(audit):
            role = None
            if edit in "IR":
                state = FOLLOWS[state]
                role = ROLES["ua"[state - 2]]
            elif edit == "K":
                state = KEEPS[state, codes[turn] >> 2]
            found.append({"turn": turn, "step": step, "edit": edit, "role": role})
            turn += edit != "I"
        out.append(found)
    return pd.Series(out)


def _in_order(table: DataFrame) -> DataFrame:
    """Turns with their ``place``, a number that rises through each conversation.  Turns are dealt to tasks
    by ranges, so a long conversation spreads over many."""
    keys = [F.asc_nulls_first("conv_id"), F.asc_nulls_first("turn"), F.asc("role")]
    dealt = table.repartitionByRange(*keys, F.substring("text", 1, 32)).sortWithinPartitions(*keys, "text")
    return cut_lineage(dealt.withColumn("place", F.monotonically_increasing_id()))


def _with_faults(rows: DataFrame) -> DataFrame:
    """The first fault of each turn, without its text: 1 blank, 2 duplicate, 3 truncated, else 0."""
    seen = F.btrim("text", F.lit(WHITE_SPACE))
    broken = ~F.right(seen, F.lit(1)).isin(".", "!", "?")
    plain = rows.select(
        "conv_id", "turn", "place", "role", F.md5("text").alias("digest"), (seen == "").alias("blank"), broken.alias("broken")
    )
    firsts = plain.groupBy("conv_id", "role", "digest").agg(F.min("place").alias("place")).select("place", F.lit(True).alias("is_first"))
    fault = F.when(F.col("blank"), 1).when(F.col("is_first").isNull(), 2).when(F.col("broken"), 3).otherwise(0)
    return cut_lineage(plain.join(firsts, "place", "left").select("conv_id", "turn", "place", "role", fault.alias("fault")))


def repair(table: DataFrame) -> Repair:
    """Repair every conversation of ``table`` (``conv_id``, ``turn``, ``role``, ``text``).

    Turns stand in order of ``turn``, nulls first, then role and text.  A null role or text reads as a
    single space, so its turn has no known speaker or is blank.  Rows without ``conv_id`` are one
    conversation.  A turn is a duplicate if role and text were there before; other columns are ignored.
    """
    crossing, costs_after, audits_of, joined_pieces, edits_of = (
        F.pandas_udf(function, kind)
        for function, kind in (
            (_crossing, "array<long>"),
            (_costs_after, "array<struct<piece:long,after:array<long>>>"),
            (_audits, "struct<costs:array<long>,audits:array<string>,states:array<int>>"),
            (_joined, "struct<cost:long,audit:string,pieces:array<struct<piece:long,state:int,audit:string>>>"),
            (_edits, "array<struct<turn:int,step:int,edit:string,role:string>>"),
        )
    )
    told = table.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
    rows = _in_order(told)
    faults = _with_faults(rows)
    initial = F.substring("role", 1, 1)
    speaker = F.when(initial == "s", 0).when(initial == "u", 1).when(initial == "a", 2).otherwise(3)
    turn = F.struct("place", (speaker * 4 + F.col("fault")).alias("code"), initial.alias("initial"))
    listed = F.array_sort(F.collect_list(turn))
    pieces = faults.groupBy("conv_id", F.shiftright("place", PIECE_BITS).alias("part")).agg(listed.alias("turns"))
    pieces = cut_lineage(
        pieces.select(
            "conv_id",
            F.col("turns")[0]["place"].alias("piece"),
            F.col("turns.place").alias("places"),
            F.col("turns.code").alias("codes"),
            F.col("turns.initial").alias("initials"),
        )
    )

    def by_conversation(parts: DataFrame, *columns: str) -> DataFrame:
        return parts.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("piece", *columns))).alias("pieces"))

    crossed = by_conversation(pieces.select("conv_id", "piece", crossing("codes").alias("crossing")), "crossing")
    after = crossed.select(F.explode(costs_after("pieces")).alias("p")).select("p.piece", "p.after")
    solved = pieces.join(after, "piece").select("conv_id", "piece", audits_of("codes", "after").alias("a")).select("conv_id", "piece", "a.*")
    joined = cut_lineage(by_conversation(solved, "costs", "audits", "states").select("conv_id", joined_pieces("pieces").alias("j")))

    previous = F.concat(F.array(F.lit(None).cast("string")), F.slice("initials", 1, F.greatest(F.size("initials") - 1, F.lit(0))))
    pairs = F.zip_with(previous, "initials", lambda a, b: F.concat(a, b))
    inside = F.size(F.filter(pairs, lambda pair: ~pair.isin(SOUND_PAIRS)))
    edges = pieces.select("conv_id", "piece", inside.alias("inside"), F.col("initials")[0].alias("first"), F.element_at("initials", -1).alias("last"))
    across = F.transform(
        F.sequence(F.lit(1), F.size("pieces")),
        lambda k: F.when(k > 1, F.concat(F.get("pieces", k - 2)["last"], F.get("pieces", k - 1)["first"])),
    )
    illegal = F.aggregate("pieces", F.lit(0).cast("long"), lambda total, p: total + p["inside"]) + F.size(
        F.filter(across, lambda pair: ~pair.isin(SOUND_PAIRS))
    )
    neighbours = by_conversation(edges, "inside", "first", "last").select(F.col("conv_id").alias("other_id"), illegal.alias("illegal"))
    audits = joined.join(neighbours, F.col("conv_id").eqNullSafe(F.col("other_id"))).select("conv_id", "j.cost", "j.audit", "illegal")

    chosen = joined.select(F.explode("j.pieces").alias("p")).select("p.piece", "p.state", "p.audit")
    edits = pieces.join(chosen, "piece").select("conv_id", "places", F.explode(edits_of("audit", "state", "codes")).alias("e"))
    # Turns inserted at a piece's end stand behind its last one.
    place = F.coalesce(F.get("places", F.col("e.turn")), F.element_at("places", -1))
    edits = edits.select("conv_id", place.alias("place"), "e.step", "e.edit", F.col("e.role").alias("given"))
    texts = rows.select("place", "turn", F.col("role").alias("own"), "text")
    stays = F.col("edit") != "D"
    turns = edits.join(texts, "place").select(
        "conv_id",
        "place",
        "step",
        F.when(F.col("edit") != "I", F.col("turn")).alias("turn"),
        "edit",
        F.when(stays, F.coalesce("given", "own")).alias("role"),
        F.when(F.col("edit") == "I", "").when(stays, F.col("text")).alias("text"),
    )
    names = F.array(*map(F.lit, FAULTS))
    return Repair(faults.withColumn("fault", names[F.col("fault")]), audits, turns)


def _key(name: str = "conv_id") -> Column:
    """A conversation's name as text that is never null."""
    return F.coalesce(F.concat(F.lit("="), F.col(name).cast("string")), F.lit("")).alias("key")


def _digests(turns: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's repaired turns, ``role:text`` joined by line feeds.

    A hash has to read a conversation from start to end, so each is streamed through one task, which
    holds no more than a batch of it."""

    def hashed(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        name, digest = None, None
        for batch in batches:
            done = []
            for key, line in zip(batch["key"], batch["line"]):
                if key == name:
                    digest.update(b"\n" + line.encode())
                    continue
                if digest:
                    done.append((name, digest.hexdigest()))
                name, digest = key, hashlib.sha256(line.encode())
            yield pd.DataFrame(done, columns=["key", "repaired_sha256"])
        if digest:
            yield pd.DataFrame([(name, digest.hexdigest())], columns=["key", "repaired_sha256"])

    lines = turns.where("edit <> 'D'").select(_key(), "place", "step", F.concat("role", F.lit(":"), "text").alias("line"))
    ordered = lines.repartition("key").sortWithinPartitions("key", "place", "step")
    return ordered.select("key", "line").mapInPandas(hashed, "key string, repaired_sha256 string")


def repair_report(table: DataFrame, conversations: DataFrame) -> DataFrame:
    """One row for each ``conv_id`` of ``conversations``: what is wrong with its turns in ``table``, the
    cost and audit of its repair and a digest of the repaired turns.

    ``gaps`` counts the turn numbers that are missing between the first and the last.  A conversation
    without turns has zeros, an empty audit and the digest of an empty text."""
    done = repair(table)
    turn = F.col("turn")
    counts = done.rows.groupBy("conv_id").agg(
        (F.max(turn) - F.min(turn) + 1 - F.count_distinct(turn)).alias("gaps"),
        *(F.count_if(F.col("fault") == fault).alias(fault) for fault in FAULTS[1:]),
    )
    report = conversations.select("conv_id").distinct().select("conv_id", _key())
    for part in (counts.select(_key(), "gaps", *FAULTS[1:]), done.audits.select(_key(), "illegal", "cost", "audit"), _digests(done.turns)):
        report = report.join(part, "key", "left")
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *FAULTS[1:], "illegal", "cost")]
    digest = F.coalesce("repaired_sha256", F.sha2(F.lit("").cast("binary"), 256)).alias("repaired_sha256")
    return report.select("conv_id", *numbers, F.coalesce("audit", F.lit("")).alias("audit"), digest)
