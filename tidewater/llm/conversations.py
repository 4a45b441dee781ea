"""Repair of damaged conversations: turns that are blank, repeated, cut off or by the wrong speaker.

A repaired conversation may begin with a system turn; then users and assistants
alternate, a user first and an assistant last. The cheapest edits that lead
there are found by dynamic programming over the turns. Conversations can be
longer than memory, so they are streamed: Spark brings the turns of each
together, first short ones without texts from the last to the first, then whole
ones from the first to the last. The first pass carries four costs from turn to
turn, across the batches, and leaves one byte for each turn, on disk once there
are many. The second reads those bytes backwards and applies the edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache
from hashlib import sha256
from io import SEEK_END
from tempfile import SpooledTemporaryFile
from typing import IO

import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidewater.llm.common import limit_batches

WHITE_SPACE = " \t\n\v\f\r"
BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"
# Edits in the order in which they are preferred among equally cheap ones.
EDITS = DELETE, INSERT, KEEP, REROLE = "DIKR"
COSTS = {DELETE: 3, INSERT: 2, KEEP: 0, REROLE: 2}
# An undeleted truncated turn costs this much more.
TRUNCATED_COST = 1
# Where a repaired conversation can stand: at its start, or behind a turn of a speaker.
START, SYSTEM, USER, ASSISTANT = range(4)
# The next turn of a user or an assistant, by where the conversation stands.
NEXT = USER, USER, ASSISTANT, USER
NAMES = {USER: "user", ASSISTANT: "assistant"}
# Cost of ending there: what is missing is inserted.
END_COSTS = 0, 2 * COSTS[INSERT], COSTS[INSERT], 0
# Bytes of the first pass that stay in memory.
HELD_BYTES = 1 << 20


def _kept(state: int, initial: str) -> int | None:
    """Where a turn of a role with this initial leads if it is kept, or None where it can't be."""
    if initial == "s":
        return SYSTEM if state == START else None
    return NEXT[state] if initial == {USER: "u", ASSISTANT: "a"}[NEXT[state]] else None


@cache
def step_back(costs: tuple[int, ...], initial: str, fault: str) -> tuple[tuple[int, ...], int]:
    """Costs from before a turn to the end, given those from behind it, and the best edit for each state.

    The edits take two bits for each state. Costs are relative to the first one.
    """
    extra = TRUNCATED_COST if fault == TRUNCATED else 0
    options: list[dict[str, int]] = []
    for state in range(4):
        found = {DELETE: COSTS[DELETE] + costs[state]}
        if fault not in (BLANK, DUPLICATE):
            kept = _kept(state, initial)
            if kept is not None:
                found[KEEP] = extra + costs[kept]
            found[REROLE] = COSTS[REROLE] + extra + costs[NEXT[state]]
        options.append(found)
    for _ in range(2):  # two inserted turns lead back to where they began
        best = [min(found.values()) for found in options]
        for state in range(4):
            options[state][INSERT] = COSTS[INSERT] + best[NEXT[state]]
    best = [min(found.values()) for found in options]
    edits = sum(next(k for k, edit in enumerate(EDITS) if found.get(edit) == least) << 2 * s for s, (found, least) in enumerate(zip(options, best)))
    return tuple(cost - best[0] for cost in best), edits


def backwards(file: IO[bytes], size: int = 1 << 16) -> Iterator[int]:
    """The bytes of a file from the last to the first."""
    end = file.seek(0, SEEK_END)
    while end:
        start = max(0, end - size)
        file.seek(start)
        yield from reversed(file.read(end - start))
        end = start


def _apply_edits(batches: Iterator[pd.DataFrame], held_bytes: int) -> Iterator[pd.DataFrame]:
    """Read each conversation backwards without texts, then forwards, and return its turns with their edits."""
    columns = ["conv_id", "place", "turn", "fault", "edit", "role", "repaired_role", "text"]
    trail, forward = None, True
    for batch in batches:
        found = []
        for conv_id, whole, left, turn, initial, fault, role, text in batch.itertuples(index=False, name=None):
            if not whole:
                if forward:
                    trail, forward, costs = SpooledTemporaryFile(held_bytes), False, tuple(c - END_COSTS[0] for c in END_COSTS)
                costs, edits = step_back(costs, initial, fault)
                trail.write(bytes([edits]))
                continue
            if not forward:
                forward, trail_back, state, place = True, backwards(trail), START, 0
            edits = next(trail_back)
            edit = INSERT
            while edit == INSERT:
                edit, place = EDITS[edits >> 2 * state & 3], place + 1
                if edit == INSERT:
                    state = NEXT[state]
                    found.append((conv_id, place, None, None, edit, None, NAMES[state], ""))
            repaired = None
            if edit == KEEP:
                state, repaired = _kept(state, initial), role
            elif edit == REROLE:
                state = NEXT[state]
                repaired = NAMES[state]
            found.append((conv_id, place, turn, fault or None, edit, role, repaired, text))
            if not left:
                while state in (SYSTEM, USER):
                    state, place = NEXT[state], place + 1
                    found.append((conv_id, place, None, None, INSERT, None, NAMES[state], ""))
                trail.close()
        yield pd.DataFrame(found, columns=columns)


def faults(turns: DataFrame) -> DataFrame:
    """Append `fault` and `number`, the place of each turn in its conversation.

    The fault is blank, duplicate (an earlier turn has the same role and text),
    truncated (no final . ! or ?) or empty. Turns with equal numbers are ordered
    by role and text.
    """
    ending = F.rtrim(F.col("text"), F.lit(WHITE_SPACE))
    again = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn")) > 1
    cut_off = ~F.substring(ending, -1, 1).isin(".", "!", "?")
    fault = F.when(ending == "", BLANK).when(F.col("again"), DUPLICATE).when(cut_off, TRUNCATED).otherwise("")
    number = F.row_number().over(Window.partitionBy("conv_id").orderBy("turn", "role", "text", "again"))
    return turns.withColumn("again", again).select("*", fault.alias("fault"), number.alias("number")).drop("again")


def repair(turns: DataFrame, held_bytes: int = HELD_BYTES) -> DataFrame:
    """The turns of each conversation with the cheapest edits that put it in order.

    Needs the columns conv_id, turn, role and text; others are ignored. Returns
    conv_id, place, turn, fault, edit (K keep, R rerole, D delete, I insert), role,
    repaired_role and text. A repaired conversation is what has a repaired_role,
    by place. The rows of each conversation come together and in order. Of equally
    cheap repairs the one with the alphabetically least edits is taken.

    Turns are ordered by turn, null first. A null role or text counts as empty.
    Blank and repeated turns are always deleted. Rows without a conv_id are one
    conversation. An empty table gives an empty one.
    """
    limit_batches(turns.sparkSession)
    types = {name: turns.schema[name].dataType for name in ("conv_id", "turn")}
    rows = turns.select("conv_id", "turn", *[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text")])
    rows = faults(rows.repartition("conv_id"))
    last = F.count("*").over(Window.partitionBy("conv_id"))
    rows = rows.withColumn("left", last - F.col("number")).withColumn("whole", F.explode(F.array(F.lit(False), F.lit(True))))
    text = [F.when(F.col("whole"), F.col(c)).alias(c) for c in ("role", "text")]
    order = F.when(F.col("whole"), F.col("number")).otherwise(-F.col("number"))
    # Ids and turn numbers travel as text, as pandas has no integers with nulls.
    streams = rows.sortWithinPartitions("conv_id", "whole", order).select(
        F.col("conv_id").cast("string"), "whole", "left", F.col("turn").cast("string"), F.substring("role", 1, 1).alias("initial"), "fault", *text
    )
    schema = "conv_id string, place long, turn string, fault string, edit string, role string, repaired_role string, text string"
    found = streams.mapInPandas(lambda batches: _apply_edits(batches, held_bytes), schema)
    return found.select(*[F.col(c).cast(types[c]).alias(c) if c in types else F.col(c) for c in found.columns])


class _Summary:
    """What is counted while the turns of one conversation go by."""

    def __init__(self, conv_id: str | None):
        self.conv_id = conv_id
        self.counts = dict.fromkeys((BLANK, DUPLICATE, TRUNCATED), 0)
        self.turns: list[int] = []  # the least, the greatest and how many there are
        self.illegal = self.cost = 0
        self.before: str | None = None
        self.edits: list[str] = []
        self.digest, self.line_end = sha256(), b""

    def add(self, turn: str | None, fault: str | None, edit: str, role: str | None, repaired_role: str | None, text: str) -> None:
        self.edits.append(edit)
        self.cost += COSTS[edit] + (TRUNCATED_COST if fault == TRUNCATED and edit != DELETE else 0)
        if edit != INSERT:
            if fault:
                self.counts[fault] += 1
            if turn is not None:
                least, greatest, number = self.turns or (int(turn), None, 0)
                self.turns = [least, int(turn), number + (int(turn) != greatest)]
            initial = role[:1]
            self.illegal += self.before is not None and self.before + initial not in ("su", "ua", "au")
            self.before = initial
        if repaired_role is not None:
            self.digest.update(self.line_end + f"{repaired_role}:{text}".encode("utf-8", "surrogatepass"))
            self.line_end = b"\n"

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.turns[2] if self.turns else 0
        return self.conv_id, gaps, *self.counts.values(), self.illegal, self.cost, "".join(self.edits), self.digest.hexdigest()


def _summarise(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["conv_id", "gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost", "audit", "repaired_sha256"]
    current: _Summary | None = None
    for batch in batches:
        ended = []
        for conv_id, place, *turn in batch.itertuples(index=False, name=None):
            if place == 1:
                if current:
                    ended.append(current.row())
                current = _Summary(conv_id)
            current.add(*turn)
        yield pd.DataFrame(ended, columns=columns)
    if current:
        yield pd.DataFrame([current.row()], columns=columns)


def summary(repaired: DataFrame) -> DataFrame:
    """One row for each conversation that `repair` returned; takes its result as it is.

    Columns: conv_id, gaps (missing turn numbers), blank, duplicate, truncated and
    illegal (neighbours out of order) as received, cost and audit (the edits), and
    repaired_sha256, the digest of the repaired turns as lines of role:text.
    """
    conv_type = repaired.schema["conv_id"].dataType
    rows = repaired.withColumns({c: F.col(c).cast("string") for c in ("conv_id", "turn")})
    counts = ", ".join(f"{c} long" for c in ("gaps", BLANK, DUPLICATE, TRUNCATED, "illegal", "cost"))
    found = rows.mapInPandas(_summarise, f"conv_id string, {counts}, audit string, repaired_sha256 string")
    return found.withColumn("conv_id", F.col("conv_id").cast(conv_type))
