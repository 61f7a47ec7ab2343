"""Recovering the roles of raw chat transcripts, then rendering them alike.

A hidden Markov model runs over the lines of a transcript.  Its states are the
roles, each opening a turn or going on with it; what it sees of a line is its
speaker marker (``Human:``, ``**Bot**:`` ...), whether it asks, and its length.
Lines without a marker get their role from the lines around them.

The Viterbi path of a long transcript is found in blocks: each block gives the
best score between any two states at its ends, these few numbers are chained
per transcript, and every block is then decoded between its known end states.
"""

from __future__ import annotations

import re
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from agencyledger.operators.dense_ids import number_rows
from agencyledger.session import ship_package

ROLES = ("system", "user", "assistant")
BLOCK_PARTS = 256
# State 2r opens a turn of role r, 2r + 1 goes on with it; the last is before the first line.
STATES = 2 * len(ROLES) + 1
BEFORE = STATES - 1

SPEAKERS = {"system": "system", "instructions": "system", "context": "system", "user": "user", "human": "user",
            "question": "user", "q": "user", "customer": "user", "assistant": "assistant", "bot": "assistant",
            "ai": "assistant", "answer": "assistant", "a": "assistant", "agent": "assistant"}
_MARKER = re.compile(r"^\s*[>#*\[<|]*\s*([^\W\d_]{1,20})\s*[\]>|*]*\s*:\s*[*]*\s*")


def line_signs(line: str) -> tuple[int, int, int]:
    """Marker (0 none, 1 to 3 a role, 4 another name), asks, and length class of a line."""
    found = _MARKER.match(line)
    role = SPEAKERS.get(found[1].lower()) if found else None
    marker = ROLES.index(role) + 1 if role else 4 if found else 0
    return marker, int(line.rstrip().endswith("?")), min(len(line).bit_length() // 2, 5)


SIGN_SIZES = (5, 2, 6)


def strip_marker(line: str) -> str:
    """The line without the marker of a known speaker."""
    found = _MARKER.match(line)
    return line[found.end():] if found and found[1].lower() in SPEAKERS else line


def _count(batches):
    """State changes and signs of labelled parts, summed per batch."""
    for batch in batches:
        seen: Counter = Counter()
        for text, role, last in zip(*[batch.column(c).to_pylist() for c in ("text", "role", "last_role")]):
            state = 2 * ROLES.index(last) + 1 if last in ROLES else BEFORE
            before = [BEFORE] if state == BEFORE else [state - 1, state]
            for n, line in enumerate((text or "").split("\n")):
                now = 2 * ROLES.index(role) + (n > 0)
                seen.update(("step", b, now) for b in before)
                seen.update((f"sign{k}", now, s) for k, s in enumerate(line_signs(line)))
                before = [now]
        rows = list(seen.items())
        yield pa.RecordBatch.from_arrays([pa.array([r[0][i] for r in rows], t) for i, t in enumerate(
            (pa.string(), pa.int64(), pa.int64()))] + [pa.array([r[1] for r in rows], pa.int64())],
            ["what", "state", "value", "n"])


def fit_chat(labelled: DataFrame) -> list[np.ndarray]:
    """Log probabilities of steps between states and of each sign, from transcripts with known roles.

    ``labelled`` has ``text``, ``role`` and ``last_role`` (of the part before;
    null at the start).  Parts with another role are left out.
    """
    ship_package(labelled.sparkSession)
    counts = labelled.where(F.col("role").isin(*ROLES)).select("text", "role", "last_role") \
        .mapInArrow(_count, "what string, state long, value long, n long") \
        .groupBy("what", "state", "value").agg(F.sum("n").alias("n")).collect()
    tables = {"step": np.full((STATES, STATES), 0.1)} \
        | {f"sign{k}": np.full((STATES, size), 0.1) for k, size in enumerate(SIGN_SIZES)}
    for row in counts:
        tables[row["what"]][row["state"], row["value"]] += row["n"]
    steps = tables["step"]
    steps[:, BEFORE] = 1e-12
    for r in range(len(ROLES)):
        # A turn can only be gone on with from the same role.
        steps[[s for s in range(STATES) if s // 2 != r or s == BEFORE], 2 * r + 1] = 1e-12
    return [np.log(t / t.sum(axis=1, keepdims=True)) for t in tables.values()]


def _fits(lines: list[str], model: list[np.ndarray]) -> np.ndarray:
    """How well each line fits each state."""
    signs = np.array([line_signs(line) for line in lines])
    return sum(table[:, signs[:, k]] for k, table in enumerate(model[1:])).T


def block_scores(fits: np.ndarray, steps: np.ndarray) -> np.ndarray:
    """Best score from each state before a block to each state at its last line."""
    scores = steps + fits[0]
    for fit in fits[1:]:
        scores = (scores[:, :, None] + steps[None]).max(axis=1) + fit
    return scores


def decode(fits: np.ndarray, steps: np.ndarray, entry: int, end: int) -> list[int]:
    """The best states of a block's lines between two known states."""
    score, back = steps[entry] + fits[0], []
    for fit in fits[1:]:
        ways = score[:, None] + steps
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0) + fit
    path = [end]
    for came in reversed(back):
        path.append(int(came[path[-1]]))
    return path[::-1]


def _ends(table: pa.Table) -> pa.Table:
    """Chain a transcript's blocks: the states before and at the end of each."""
    table = table.sort_by("block")
    score = np.full(STATES, -np.inf)
    score[BEFORE] = 0.0
    back = []
    for flat in table.column("scores").to_pylist():
        ways = score[:, None] + np.array(flat).reshape(STATES, STATES)
        back.append(ways.argmax(axis=0))
        score = ways.max(axis=0)
    ends = [int(score.argmax())]
    for came in reversed(back):
        ends.append(int(came[ends[-1]]))
    ends = ends[::-1]
    return table.drop(["scores"]).append_column("entry", pa.array(ends[:-1], pa.int32())) \
        .append_column("end", pa.array(ends[1:], pa.int32()))


def _chain(table: pa.Table) -> pa.Table:
    """The ends of a transcript's blocks, and how many lines of its first part lie before each."""
    table = _ends(table)
    before, last, seen = [], None, 0
    for first, final, lines in zip(*[table.column(c).to_pylist() for c in ("first", "last", "lines")]):
        before.append(seen if first == last else 0)
        seen = lines + (before[-1] if first == final else 0)
        last = final
    return table.drop(["first", "last", "lines"]).append_column("before", pa.array(before, pa.int64()))


def _blocks(rows: DataFrame) -> DataFrame:
    """Add ``block``: consecutive rows of a transcript, at most ``BLOCK_PARTS`` of them.

    Rows are counted from the start of their transcript, so its blocks do not
    depend on the other transcripts, nor on repeated, missing or null parts.
    """
    numbered = number_rows(rows, ["conv_id", "part", "text"], "__no") \
        .withColumn("__chunk", F.floor(F.col("__no") / BLOCK_PARTS))
    # A transcript's first number reaches its rows chunk by chunk, so that a long one is spread over tasks.
    starts = numbered.groupBy("conv_id", "__chunk").agg(F.min("__no").alias("__first")) \
        .select(F.col("conv_id").alias("__conv"), F.col("__chunk").alias("__at"),
                F.min("__first").over(Window.partitionBy("conv_id")).alias("__first"))
    return numbered.join(starts, numbered["conv_id"].eqNullSafe(F.col("__conv")) & (F.col("__chunk") == F.col("__at"))) \
        .withColumn("block", F.floor((F.col("__no") - F.col("__first")) / BLOCK_PARTS)) \
        .select("conv_id", "part", "text", "block")


def _lines(table: pa.Table) -> tuple[list[str], list[int]]:
    """A block's lines in order, and the part each comes from."""
    table = table.sort_by([("part", "ascending"), ("text", "ascending")])
    pairs = [(line, part) for text, part in zip(table.column("text").to_pylist(), table.column("part").to_pylist())
             for line in text.split("\n")]
    return [p[0] for p in pairs], [p[1] for p in pairs]


def recover_turns(transcripts: DataFrame, model: list[np.ndarray]) -> DataFrame:
    """Turns of raw transcripts, with their roles, rendered canonically.

    ``transcripts`` has ``conv_id``, ``part`` (order within a transcript) and
    ``text`` of one or more lines.  Returns one row per turn: ``conv_id``,
    ``part`` and ``line`` where it starts, ``role``, ``continued`` and
    ``rendered``: a role header and the text without speaker markers.  Where a
    turn runs on from one block of ``BLOCK_PARTS`` rows into the next, the
    rest is a row of its own, ``continued`` and without a header.  Null texts
    are empty lines; rows with a null ``conv_id`` form one transcript, and a
    null ``part`` comes first.
    """
    ship_package(transcripts.sparkSession)
    rows = _blocks(transcripts.select("conv_id", F.coalesce("part", F.lit(-1)).cast("long").alias("part"),
                                      F.coalesce("text", F.lit("")).alias("text")))
    kind = rows.schema["conv_id"].dataType.simpleString()
    steps = model[0]

    def score(table: pa.Table) -> pa.Table:
        lines, parts = _lines(table)
        found = {"scores": block_scores(_fits(lines, model), steps).ravel().tolist(), "first": parts[0],
                 "last": parts[-1], "lines": parts.count(parts[-1])}
        table = table.slice(0, 1).select(["conv_id", "block"])
        for name, value in found.items():
            table = table.append_column(name, pa.array([value]))
        return table

    def turns(table: pa.Table) -> pa.Table:
        lines, parts = _lines(table)
        entry, end, before = [table.column(c)[0].as_py() for c in ("entry", "end", "before")]
        path = decode(_fits(lines, model), steps, entry, end)
        starts = [k for k, s in enumerate(path) if k == 0 or s % 2 == 0]
        out = []
        for a, b in zip(starts, [*starts[1:], len(path)]):
            role, continued = ROLES[path[a] // 2], path[a] % 2 == 1
            text = "\n".join([strip_marker(lines[a]), *lines[a + 1:b]])
            line = a - parts.index(parts[a]) + (before if parts[a] == parts[0] else 0)
            out.append((parts[a], line, role, continued,
                        text if continued else f"<|{role}|>\n{text}"))
        columns = [pa.array(c, t) for c, t in zip(zip(*out), (pa.int64(), pa.int64(), pa.string(), pa.bool_(), pa.string()))]
        ids = pa.array([table.column("conv_id")[0].as_py()] * len(out), table.schema.field("conv_id").type)
        return pa.table([ids, *columns], names=["conv_id", "part", "line", "role", "continued", "rendered"])

    scored = rows.groupBy("conv_id", "block").applyInArrow(
        score, f"conv_id {kind}, block long, scores array<double>, first long, last long, lines long")
    ends = scored.groupBy("conv_id").applyInArrow(
        _chain, f"conv_id {kind}, block long, entry int, end int, before long") \
        .select(F.col("conv_id").alias("c"), F.col("block").alias("b"), "entry", "end", "before")
    return rows.join(ends, rows["conv_id"].eqNullSafe(F.col("c")) & (rows["block"] == F.col("b"))).drop("c", "b") \
        .groupBy("conv_id", "block").applyInArrow(
            turns, f"conv_id {kind}, part long, line long, role string, continued boolean, rendered string")
