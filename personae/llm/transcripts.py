"""Roles in plain-text transcripts, and their canonical rendering.

A transcript is lines of text in which speakers change, marked or not.  A hidden
Markov model has two states per role, the first line of a turn and a later one; it
sees of each line its speaker marker, length, ending and what came before.  The
most probable path (Viterbi) splits the lines into turns with roles.  The model is
counted from a bounded sample of transcripts whose turns are known.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, functions as F

from personae.llm.text import map_rows

# About so many transcripts with known roles are learned from.
SAMPLE = 2_000
# A label marks speakers if at least this share of a role's turns begins with it, and it hardly stands elsewhere.
SPEAKER_SHARE, FIRST_LINE_SHARE = 0.01, 0.9
# A short label at the start of a line: "User:", "### Assistant:", "[bot]", "Q:", ">>".
MARKER = re.compile(r"\s*(?:[#*\[<|]+\s*)?([A-Za-z]{1,12}(?: \d{1,2})?)\s*(?:[\]>*|]*\s*:|[\]>|]+)[*\]]*\s*|\s*(>{2,})\s*")


def marker_of(line: str) -> tuple[str, int]:
    """The line's speaker label in lower case, and where its text starts; no label is ''."""
    found = MARKER.match(line)
    return ((found[1] or found[2]).lower(), found.end()) if found else ("", 0)


def line_features(lines: list[str]) -> list[tuple[str, ...]]:
    """What the model sees of each line."""
    rows = []
    for i, line in enumerate(lines):
        text = line.strip()
        size = str(min(len(text).bit_length(), 12))
        rows.append((marker_of(line)[0], size, text[-1:] if text[-1:] in ".?!:," else "", "first" if i == 0 else ""))
    return rows


@dataclass
class RoleModel:
    """Log-probabilities of a hidden Markov model whose states are (role, first line or later)."""

    roles: list[str]
    start: np.ndarray
    step: np.ndarray
    seen: list[dict[str, np.ndarray]]
    unseen: list[np.ndarray]
    speakers: set[str]

    def states(self, lines: list[str]) -> list[int]:
        """The most probable state of every line: 2 * role, plus 1 for later lines of a turn."""
        back, best = [], None
        for row in line_features(lines):
            fit = sum(seen.get(value, unseen) for value, seen, unseen in zip(row, self.seen, self.unseen))
            if best is None:
                best = self.start + fit
                continue
            paths = best[:, None] + self.step
            back.append(paths.argmax(axis=0))
            best = paths.max(axis=0) + fit
        path = [int(best.argmax())]
        for came_from in reversed(back):
            path.append(int(came_from[path[-1]]))
        return path[::-1]


def fit_roles(examples: list[list[tuple[str, str]]]) -> RoleModel | None:
    """Count a model from transcripts given as (role, text) turns; None without any."""
    roles = sorted({role for turns in examples for role, _ in turns})
    if not roles:
        return None
    n = 2 * len(roles)
    start, step = np.full(n, 0.1), np.full((n, n), 0.1)
    start[1::2] = 1e-9  # a transcript begins with the first line of a turn
    # Later lines belong to the turn before them.
    for i in range(n):
        for j in range(1, n, 2):
            if i // 2 != j // 2:
                step[i, j] = 1e-9
    seen: list[dict[str, np.ndarray]] = [{} for _ in range(4)]
    for turns in examples:
        lines, path = [], []
        for role, text in turns:
            own = text.split("\n")
            lines += own
            path += [2 * roles.index(role) + (i > 0) for i in range(len(own))]
        if not path:
            continue
        start[path[0]] += 1
        np.add.at(step, (path[:-1], path[1:]), 1)
        for state, row in zip(path, line_features(lines)):
            for counts, value in zip(seen, row):
                counts.setdefault(value, np.full(n, 0.1))[state] += 1
    totals = [sum(counts.values()) + 0.1 for counts in seen]
    first_lines = sum(seen[0].values())[::2]
    speakers = {label for label, counts in seen[0].items() if label and (counts[::2] >= SPEAKER_SHARE * first_lines).any()
                and counts[::2].sum() >= FIRST_LINE_SHARE * counts.sum()}
    return RoleModel(roles, np.log(start / start.sum()), np.log(step / step.sum(axis=1, keepdims=True)),
                     [{v: np.log(c / t) for v, c in counts.items()} for counts, t in zip(seen, totals)],
                     [np.log(0.1 / t) for t in totals], speakers)


def render(turns: list[tuple[str, str]]) -> str:
    """The canonical form of a conversation.

    Turn marks begin with ``<|`` and a letter.  Where a text has ``<|`` itself, the bar is
    doubled, so no text can pass for a mark; replacing ``<||`` by ``<|`` gives it back.
    """
    return "".join(f"<|{role}|>\n{text.replace('<|', '<||')}\n<|end|>\n" for role, text in turns)


def parse(transcript: str, model: RoleModel) -> list[tuple[str, str]]:
    """The turns of a transcript, without the speaker markers on their first lines.

    A label that the model doesn't know as a speaker's is text and stays.
    """
    turns: list[tuple[str, list[str]]] = []
    lines = transcript.split("\n")
    for line, state in zip(lines, model.states(lines)):
        if state % 2 == 0 or not turns:
            label, text_from = marker_of(line)
            turns.append((model.roles[state // 2], [line[text_from:] if label in model.speakers else line]))
        else:
            turns[-1][1].append(line)
    return [(role, "\n".join(own)) for role, own in turns]


def learn_roles(examples: DataFrame, sample: int = SAMPLE) -> RoleModel | None:
    """Fit on about ``sample`` rows of ``examples`` (``conv_id``, ``turns``: array of role and text)."""
    known = examples.where("conv_id is not null and turns is not null").select("conv_id", "turns")
    share = min(1.0, sample / max(known.count(), 1))
    rows = known.where(F.pmod(F.xxhash64("conv_id"), F.lit(1_000_003)) < share * 1_000_003).select("turns").collect()
    return fit_roles([[(t["role"], t["text"]) for t in r["turns"] if t["role"] is not None and t["text"] is not None]
                      for r in rows])


def format_transcripts(transcripts: DataFrame, model: RoleModel | None) -> DataFrame:
    """``conv_id``, ``n_turns``, ``roles`` and the canonical ``chat`` of every transcript row.

    A null or empty transcript has no turns and an empty chat, and so has every one
    without a model.  Repeated rows are each formatted; a null ``conv_id`` stays null.
    """
    def apply(batch: pa.RecordBatch) -> dict:
        parsed = [parse(t, model) if t and model else [] for t in batch.column("transcript").to_pylist()]
        return {"conv_id": batch.column("conv_id"), "n_turns": pa.array([len(p) for p in parsed], pa.int64()),
                "roles": pa.array([[role for role, _ in p] for p in parsed], pa.list_(pa.string())),
                "chat": pa.array([render(p) for p in parsed], pa.string())}
    return map_rows(transcripts.selectExpr("cast(conv_id as long) conv_id", "transcript"), apply,
                    "conv_id long, n_turns long, roles array<string>, chat string")
