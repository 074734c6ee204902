"""Turn plain chat transcripts into turns with roles, and render them in one form.

A hidden Markov model reads the lines of a transcript.  Its states are the
first and the following lines of a turn of each role.  What it sees of a line
is a speaker marker, if any, and simple features of the text.  The Viterbi path
names the role of each line, also where markers are missing or wrong.
"""

from __future__ import annotations

import math
import re

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ROLES = ("system", "user", "assistant")
#: Names that transcripts use for each role.
SPEAKERS = {
    "system": "system|instructions?|context",
    "user": "user|human|question|customer|me|q",
    "assistant": "assistant|ai|bot|chatbot|model|answer|agent|a",
}
NAMES = "|".join(f"(?P<{role}>{names})" for role, names in SPEAKERS.items())
#: A speaker's name in brackets of some kind, or followed by a colon.
MARKER = re.compile(
    rf"\s*(?:#+\s*|\*\*)?(?:<\|?|\[)?(?:{NAMES})(?:\|?>|\](?:\s*:)?|\*\*\s*:|\s*:(?:\*\*)?)\s*", re.IGNORECASE
)

# Probabilities.  States are first lines, then following lines, in order of ROLES.
START = np.array([0.15, 0.8, 0.05, 0, 0, 0])
#: From a role's turn to a new turn of each role.
NEXT_ROLE = np.array([[0.02, 0.9, 0.08], [0.01, 0.07, 0.92], [0.01, 0.93, 0.06]])
#: A line is followed by one of the same turn.
STAYS = np.array([0.4, 0.4, 0.7])
#: A first line has its role's marker, another role's, or none.
OWN_MARKER, OTHER_MARKER, NO_MARKER = 0.8, 0.005, 0.19
#: A following line looks like a marked one.
STRAY_MARKER = 0.003
#: Lines that end as a question, and lines over LONG_LINE characters, by role.
QUESTION = np.array([0.02, 0.4, 0.08])
LONG = np.array([0.3, 0.2, 0.5])
LONG_LINE = 200


def transitions() -> np.ndarray:
    """Log probabilities between the six states."""
    table = np.zeros((6, 6))
    for role in range(3):
        for state in (role, role + 3):
            table[state, :3] = (1 - STAYS[role]) * NEXT_ROLE[role]
            table[state, role + 3] = STAYS[role]
    with np.errstate(divide="ignore"):
        return np.log(table)


TRANSITIONS = transitions()


def emissions(line: str, marked: str | None) -> np.ndarray:
    """Log probability of what is seen of a line in each state."""
    features = np.where(line.rstrip().endswith("?"), QUESTION, 1 - QUESTION) * np.where(
        len(line) > LONG_LINE, LONG, 1 - LONG
    )
    if marked is None:
        first, following = np.full(3, NO_MARKER), 1 - STRAY_MARKER
    else:
        first, following = np.where(np.array(ROLES) == marked, OWN_MARKER, OTHER_MARKER), STRAY_MARKER
    return np.log(np.concatenate([first * features, following * features]))


def parse_transcript(transcript: str) -> list[dict[str, str]]:
    """The turns of a transcript, each with ``role`` and ``text``, by the most likely path."""
    lines = transcript.splitlines()
    lines = lines[next((i for i, x in enumerate(lines) if x.strip()), len(lines)) :]
    if not lines:
        return []
    found = [MARKER.match(line) for line in lines]
    came_from = []
    with np.errstate(divide="ignore"):
        score = np.log(START)
    for i, line in enumerate(lines):
        if i:
            steps = score[:, None] + TRANSITIONS
            came_from.append(steps.argmax(axis=0))
            score = steps.max(axis=0)
        score = score + emissions(line, found[i].lastgroup if found[i] else None)
    state = int(score.argmax())
    path = [state]
    for back in reversed(came_from):
        state = int(back[state])
        path.append(state)
    turns: list[tuple[str, list[str]]] = []
    for line, marker, state in zip(lines, found, reversed(path)):
        if state < 3:
            turns.append((ROLES[state], [line[marker.end() :] if marker else line]))
        else:
            turns[-1][1].append(line)
    return [{"role": role, "text": "\n".join(own).strip()} for role, own in turns]


def parse_transcripts(transcript: Column) -> Column:
    """``array<struct<role, text>>``: the turns of each transcript; none for null and blank ones."""

    @F.arrow_udf("array<struct<role: string, text: string>>")
    def turns(texts: pa.Array) -> pa.Array:
        kind = pa.list_(pa.struct([("role", pa.string()), ("text", pa.string())]))
        return pa.array([parse_transcript(t.as_py() or "") for t in texts], kind)

    return turns(transcript)


def render(turns: Column) -> Column:
    """One text of all turns: ``<|role|>``, the text and ``<|end|>``, each on its own line."""
    return F.array_join(
        F.transform(turns, lambda t: F.concat(F.lit("<|"), t["role"], F.lit("|>\n"), t["text"], F.lit("\n<|end|>"))), "\n"
    )


def format_chats(transcripts: DataFrame, text_column: str = "transcript") -> DataFrame:
    """Add ``turns`` and their canonical form ``chat`` to a table of transcripts.

    Input columns of these names are replaced, all others stay.  A null or
    blank transcript has no turns and an empty chat.  Repeated rows are
    formatted alike; an empty table gives an empty result.
    """
    return transcripts.withColumn("turns", parse_transcripts(F.col(text_column))).withColumn("chat", render(F.col("turns")))
