"""Chat transcripts as turns: who speaks in each line, and one canonical form.

Transcripts mark speakers in many ways, and not every turn is marked.  A hidden Markov model has two
states per role, for the first line of a turn and for the others.  It sees each line's speaker mark,
length, question mark and whether a blank line comes before.  Its probabilities are counted in turns whose
roles are known.  The likeliest path of states (Viterbi) gives the roles and where turns begin.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.arrays import texts_of

ROLES = ["system", "user", "assistant"]
# Names that speakers go by in transcripts.
SPEAKERS = {
    "system": ["system", "instructions"],
    "user": ["user", "human", "customer", "question", "q"],
    "assistant": ["assistant", "ai", "bot", "model", "answer", "a"],
}
ROLE_OF = {name: role for role, names in SPEAKERS.items() for name in names}
NAME = "|".join(sorted(ROLE_OF, key=len, reverse=True))
MARK = re.compile(rf"\s*(?:#+ *({NAME})\b:?|[\[<]\|?({NAME})\|?[\]>]:?|\**({NAME})\**:) ?", re.IGNORECASE)
TURNS_TYPE = "array<struct<role:string,text:string>>"

# Values that each feature of a line can take: mark, blank line before, question mark, length.
FEATURE_SIZES = [1 + len(ROLES), 2, 2, 5]
N_STATES = 2 * len(ROLES)
SMOOTHING = 0.1
# Part of a feature's values that follows no pattern, so that one odd line doesn't decide a role.
SURPRISE = 0.05


def speaker_mark(line: str) -> tuple[int, int]:
    """The role a line's mark names (0 for none, else its place in ``ROLES`` from 1), and the mark's length."""
    found = MARK.match(line)
    if not found:
        return 0, 0
    return 1 + ROLES.index(ROLE_OF[next(filter(None, found.groups())).lower()]), found.end()


def line_features(text: str) -> tuple[list[str], np.ndarray]:
    """The lines that aren't blank, and their features."""
    lines, features, blank = [], [], True
    for line in text.split("\n"):
        if line.strip():
            length = min(4, len(line).bit_length() // 2)
            features.append((speaker_mark(line)[0], int(blank), int(line.rstrip().endswith("?")), length))
            lines.append(line)
        blank = not line.strip()
    return lines, np.array(features, dtype=np.int64).reshape(-1, len(FEATURE_SIZES))


class RoleModel:
    """Log probabilities of state changes and of features by state."""

    def __init__(self, changes: np.ndarray, features: list[np.ndarray]):
        allowed = np.ones((N_STATES + 1, N_STATES), dtype=bool)
        for state in range(1, N_STATES, 2):  # a turn goes on only within its own role
            allowed[:, state] = False
            allowed[[state - 1, state], state] = True
        with np.errstate(divide="ignore"):
            smoothed = np.where(allowed, changes + SMOOTHING, 0)
            self.changes = np.log(smoothed / smoothed.sum(axis=1, keepdims=True))
        # Before any count, a turn's first line bears its own role's mark and other lines bear none.
        marks = features[0].copy()
        for state in range(N_STATES):
            marks[state, 0 if state % 2 else 1 + state // 2] += 1
        features = [marks, *features[1:]]
        shares = [(n + SMOOTHING) / (n + SMOOTHING).sum(axis=1, keepdims=True) for n in features]
        self.features = [np.log((1 - SURPRISE) * share + SURPRISE / share.shape[1]) for share in shares]

    def states(self, features: np.ndarray) -> np.ndarray:
        """The likeliest state of each line."""
        seen = sum(table[:, features[:, k]].T for k, table in enumerate(self.features))
        score, back = self.changes[N_STATES] + seen[0], np.zeros(seen.shape, dtype=np.int64)
        for place in range(1, len(seen)):
            paths = score[:, None] + self.changes[:N_STATES]
            back[place] = paths.argmax(axis=0)
            score = paths.max(axis=0) + seen[place]
        path = [int(score.argmax())]
        for place in range(len(seen) - 1, 0, -1):
            path.append(int(back[place][path[-1]]))
        return np.array(path[::-1])

    def turns(self, text: str) -> list[dict[str, str]]:
        """The turns of a transcript, their lines as written.

        Only the marks and one blank line between turns are left out; a mark that fills its line takes
        the line break with it."""
        lines, features = line_features(text)
        if not lines:
            return []
        states = iter(self.states(features))
        turns: list[tuple[str, list[str]]] = []
        blank: list[str] = []
        for line in text.split("\n"):
            if not line.strip():
                blank.append(line)
                continue
            state, mark = next(states), 0
            if state % 2 == 0:
                mark = speaker_mark(line)[1]
                if turns:
                    turns[-1][1].extend(blank[:-1])
                turns.append((ROLES[state // 2], []))
                blank = [] if mark or len(turns) > 1 else blank
            turns[-1][1].extend(blank)
            blank = []
            if not mark or line[mark:].rstrip("\r"):
                turns[-1][1].append(line[mark:])
        turns[-1][1].extend(blank)
        return [{"role": role, "text": "\n".join(said)} for role, said in turns]


def _known_states(turns: list[dict]) -> Iterator[tuple[int | None, np.ndarray]]:
    for turn in turns:
        _, features = line_features("\n" + (turn["text"] or ""))
        for place, row in enumerate(features):
            yield (2 * ROLES.index(turn["role"]) + (place > 0) if turn["role"] in ROLES else None), row


def fit(known: DataFrame, turns: str = "turns") -> RoleModel:
    """Count state changes and features in transcripts given as turns (``array<struct<role, text>>``,
    each text as it stands in a transcript, mark included).  Turns of unknown role are passed over.
    The counts are a few hundred numbers, whatever the input's size."""

    def count(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            found: Counter = Counter()
            for row in batch["turns"]:
                states = list(_known_states(row if row is not None else []))
                found.update((-1, a, b) for (a, _), (b, _) in pairwise([(N_STATES, None), *states]) if a is not None and b is not None)
                found.update((k, state, int(v)) for state, values in states if state is not None for k, v in enumerate(values))
            yield pd.DataFrame([(*key, n) for key, n in found.items()], columns=["feature", "state", "value", "n"])

    counted = known.select(F.col(turns).alias("turns")).mapInPandas(count, "feature int, state int, value int, n long")
    changes, features = np.zeros((N_STATES + 1, N_STATES)), [np.zeros((N_STATES, size)) for size in FEATURE_SIZES]
    for feature, state, value, n in counted.groupBy("feature", "state", "value").agg(F.sum("n")).collect():
        (changes if feature < 0 else features[feature])[state, value] = n
    return RoleModel(changes, features)


def parse(text: Column, model: RoleModel) -> Column:
    """The turns of each whole transcript; a null or blank one has none."""

    @F.arrow_udf(TURNS_TYPE)
    def turns(batch: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([model.turns(value) for value in texts_of(batch)], kind)

    return turns(text)


def render(turns: Column) -> Column:
    """Turns in the canonical form: each role in its own marked line, then the text."""
    return F.array_join(F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"])), "\n")
