"""Repairs conversations whose turns are blank, repeated or out of order.

A repaired conversation is empty or has pairs of a user's and an assistant's
turn, with at most one system turn before them. The cheapest edits that lead
there are found by dynamic programming over a conversation's turns, in streams
sorted within each conversation, so that one of any length fits into memory:

1. From the last turn to the first, the best edit is found for each state that
   the turns before may have led to. Only the costs are carried from turn to
   turn; the edits, two bits for each state, are written out in blocks.
2. From the first turn to the last, the edits are read back and applied."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from offerflow.llm.tables import materialize

#: White space, for which a turn of nothing else is blank.
BLANKS = " \t\n\x0b\f\r"
#: Turns whose edits are written out in one row.
BLOCK = 1 << 16
#: What edits cost, and what a truncated turn costs that stays.
DELETE, INSERT, REROLE, TRUNCATED = 2, 5, 1, 5

# The edits in the order in which equally cheap ones are preferred.
EDITS = "DIKR"
# What the turns before may have led to: nothing yet, or a last turn of this role.
START, SYSTEM, USER, ASSISTANT = range(4)
STATES = {"s": SYSTEM, "u": USER, "a": ASSISTANT}
#: The state after a user's or assistant's turn that fits each state.
NEXT = (USER, USER, ASSISTANT, USER)
ROLES = {USER: "user", ASSISTANT: "assistant"}

TURNS = "conv_id long, place long, turn long, role string, text string, fault string, new_turn boolean"
LOG = "conv_id long, step long, edit string, turn long, new_turn boolean, fault string, old_role string, role string, text string"


def numbered_turns(conversations: DataFrame) -> DataFrame:
    """Turns with their place (from 0) in the conversation, their first fault
    (blank, duplicate or truncated, else null) and whether their number is new.
    The order is that of turn, role and text, nulls first."""
    rows = conversations.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    ordered = Window.partitionBy("conv_id").orderBy("turn", "role", "text")
    copies = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    rows = rows.withColumn("copy", F.row_number().over(copies)).withColumn("place", F.row_number().over(ordered).cast("long") - 1)
    rows = rows.withColumn("new_turn", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(F.lag("turn").over(ordered)))
    last = F.right(F.rtrim("text", F.lit(BLANKS)), F.lit(1))
    fault = F.when(last == "", "blank").when(F.col("copy") > 1, "duplicate").when(~last.isin(".", "!", "?"), "truncated")
    return rows.select("conv_id", "place", "turn", "role", "text", fault.alias("fault"), "new_turn")


def best_edits(costs: list[int], initial: str, fault: str | None) -> tuple[list[int], int]:
    """The costs from a turn on, given those after it, for each state; and the
    edits that lead to them, packed into a byte."""
    stays = fault not in ("blank", "duplicate")
    extra = TRUNCATED if fault == "truncated" else 0
    kept = STATES.get(initial)
    best = []
    for state, fitting in enumerate(NEXT):
        options = [(costs[state] + DELETE, 0)]
        if stays:
            if kept == fitting or kept == SYSTEM and state == START:
                options.append((costs[kept] + extra, 2))
            options.append((costs[fitting] + extra + REROLE, 3))
        best.append(min(options))
    best = [min(found, (best[fitting][0] + INSERT, 1)) for found, fitting in zip(best, NEXT, strict=True)]
    return [cost for cost, _ in best], sum(edit << 2 * state for state, (_, edit) in enumerate(best))


def edit_blocks(turns: DataFrame) -> DataFrame:
    """The best edits of all turns by state: conv_id, block and a byte a turn."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, costs, edits = None, [], bytearray()
        for batch in batches:
            rows = []
            for conv, place, initial, fault in zip(*(batch[c].tolist() for c in ("conv_id", "place", "initial", "fault")), strict=True):
                if conv != current:
                    # After the last turn, a pair that has begun is completed.
                    current, costs = conv, [0, 2 * INSERT, INSERT, 0]
                costs, packed = best_edits(costs, initial, fault)
                edits.append(packed)
                if place % BLOCK == 0:
                    rows.append((conv, place // BLOCK, bytes(reversed(edits))))
                    edits.clear()
            yield pd.DataFrame(rows, columns=["conv_id", "block", "edits"])

    narrow = turns.select("conv_id", "place", F.left("role", F.lit(1)).alias("initial"), "fault")
    narrow = narrow.repartition("conv_id").sortWithinPartitions("conv_id", F.desc("place"))
    return narrow.mapInPandas(run, "conv_id long, block long, edits binary")


def repair(conversations: DataFrame) -> DataFrame:
    """The edits of all `conversations` (conv_id, turn, role, text), in order
    within each: conv_id, step (from 0), edit (Keep, Rerole, Delete or Insert, by
    initial), turn, new_turn (false where the turn before has the same number),
    fault, old_role, and role and text after the edit (null if deleted).

    Rows whose edit is not D are the repaired conversations. Of equally cheap
    edits, those whose initials come first in the alphabet are taken. Null roles
    and texts count as empty, roles by their first letter; all rows without a
    conv_id are one conversation. Repeated rows are turns like others."""
    turns = materialize(numbered_turns(conversations))
    rows = turns.select("*", F.floor(F.col("place") / BLOCK).alias("block")).unionByName(edit_blocks(turns), allowMissingColumns=True)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current, state, step, edits = None, START, 0, b""

        def inserted() -> tuple:
            nonlocal state, step
            state, step = NEXT[state], step + 1
            return current, step - 1, "I", None, False, None, None, ROLES[state], ""

        def ended() -> Iterator[tuple]:
            while state in (SYSTEM, USER):
                yield inserted()

        for batch in batches:
            log = []
            for conv, block, place, turn, role, text, fault, new_turn, packed in zip(*(batch[c].tolist() for c in (
                "conv_id", "block", "place", "turn", "role", "text", "fault", "new_turn", "edits")), strict=True):
                if packed is not None:
                    if block == 0:
                        log += ended()
                        current, state, step = conv, START, 0
                    edits = packed
                    continue
                options = edits[int(place) % BLOCK]
                while (edit := EDITS[options >> 2 * state & 3]) == "I":
                    log.append(inserted())
                if edit == "D":
                    log.append((conv, step, edit, turn, new_turn, fault, role, None, None))
                else:
                    state = STATES[role[:1]] if edit == "K" else NEXT[state]
                    log.append((conv, step, edit, turn, new_turn, fault, role, role if edit == "K" else ROLES[state], text))
                step += 1
            yield log_frame(log)
        yield log_frame(list(ended()))

    return rows.repartition("conv_id").sortWithinPartitions("conv_id", "block", F.col("place").asc_nulls_first()).mapInPandas(run, LOG)


def log_frame(rows: list[tuple]) -> pd.DataFrame:
    frame = pd.DataFrame(rows, columns=[field.split()[0] for field in LOG.split(", ")], dtype=object)
    return frame.astype({"step": "int64"})


def repair_reports(log: DataFrame, conversations: DataFrame) -> DataFrame:
    """What was wrong with each of `conversations` (conv_id) and what was done,
    by the `log` of `repair`: missing turn numbers (gaps), turns by first fault,
    neighbours of roles that may not follow each other (illegal), the cost of all
    edits, their initials (audit) and the SHA-256 of the repaired conversation
    as lines of role and text. A conversation without turns has none of these."""
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256"]

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        current: Report | None = None
        for batch in batches:
            done = []
            for row in zip(*(batch[field.split()[0]].tolist() for field in LOG.split(", ")), strict=True):
                if row[1] == 0:
                    if current:
                        done.append(current.row())
                    current = Report(row[0])
                current.add(*row[2:])
            yield pd.DataFrame(done, columns=names)
        if current:
            yield pd.DataFrame([current.row()], columns=names)

    found = log.mapInPandas(run, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string")
    ids = conversations.select(F.col("conv_id").alias("id")).distinct()
    none = {name: "" if name == "audit" else hashlib.sha256().hexdigest() if name == "repaired_sha256" else 0 for name in names[1:]}
    return ids.join(found, F.col("id").eqNullSafe(F.col("conv_id")), "left").select(F.col("id").alias("conv_id"), *[F.coalesce(name, F.lit(value)).alias(name) for name, value in none.items()])


class Report:
    """Sums up one conversation, turn by turn."""

    def __init__(self, conversation: int):
        self.conversation = conversation
        self.turns: list[int] = []
        self.numbers = self.illegal = self.cost = 0
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.role: str | None = None
        self.audit = bytearray()
        self.hash = hashlib.sha256()
        self.separator = ""

    def add(self, edit: str, turn: int | None, new_turn: bool, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit += edit.encode()
        if edit != "I":
            if new_turn:
                self.turns = [min([turn, *self.turns]), max([turn, *self.turns])]
                self.numbers += 1
            if fault:
                self.faults[fault] += 1
            if self.role is not None and self.role[:1] + old_role[:1] not in ("su", "ua", "au"):
                self.illegal += 1
            self.role = old_role
        self.cost += {"D": DELETE, "I": INSERT, "K": 0, "R": REROLE}[edit] + (TRUNCATED if fault == "truncated" and edit != "D" else 0)
        if edit != "D":
            self.hash.update(f"{self.separator}{role}:{text}".encode())
            self.separator = "\n"

    def row(self) -> tuple:
        gaps = self.turns[1] - self.turns[0] + 1 - self.numbers if self.turns else 0
        return self.conversation, gaps, *self.faults.values(), self.illegal, self.cost, self.audit.decode(), self.hash.hexdigest()
