"""Repair of conversations whose turns are lost, repeated, cut or mislabelled.

A well-formed conversation may open with a system turn and then alternates
between user and assistant, who has the last word. The cheapest edits that get
there are found by dynamic programming over a conversation's turns: rows are
dealt by conversation and sorted by turn, and each task streams them in Arrow
batches, with no more of a conversation in memory than the state between two
turns. Spark's sorter holds the rows, and spills them where a conversation is
giant:

1. From the last turn to the first, every row gets the cheapest edit for each
   state the conversation may be in before it, packed into one number.
2. From the first turn to the last, these numbers say which edits to make.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BLANKS = " \t\n\x0b\f\r"
SENTENCE_ENDS = (".", "!", "?")

# What the last turn was. Only START and ASSISTANT may end a conversation.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = (USER, USER, ASSISTANT, USER)  # the turn that may follow each, and be inserted
INITIAL = {USER: "u", ASSISTANT: "a"}
ROLE = {USER: "user", ASSISTANT: "assistant"}
CLOSING = (0, 2, 1, 0)  # insertions that end a conversation

KEEP, REROLE, DELETE, INSERT = 0, 1, 2, 5  # what each edit costs
TRUNCATED = 5  # what a truncated turn costs unless it is deleted
# Choices for one row, in the order of their edits' initials, which settles ties:
# delete it; insert a turn, then keep or relabel it; keep it; relabel it.
CHOICES = ("D", "IK", "IR", "K", "R")
CHOICE_BITS = 3

STEPS = ("conv_id {id}, step long, turn {turn}, role string, text string, edit string, "
         "fault string, old_role string")
AUDIT = ("conv_id {id}, gaps long, blank long, duplicate long, truncated long, illegal long, "
         "cost long, audit string, repaired_sha256 string")


def _after(state: int, initial: str) -> int | None:
    """The state after a kept turn whose role has this initial, if it may follow."""
    if state == START and initial == "s":
        return SYSTEM
    return NEXT[state] if initial == INITIAL[NEXT[state]] else None


def cheapest_choices(initial: str, fault: str | None, ahead: list[int]) -> tuple[int, list[int]]:
    """The best choice for a row in each state, packed, and what the
    conversation costs from there on. ``ahead`` has the costs behind the row."""
    packed, costs = 0, []
    for state in range(4):
        options = [(DELETE + ahead[state], 0)]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED if fault == "truncated" else 0
            for before, insertion, first in ((state, 0, 3), (NEXT[state], INSERT, 1)):
                kept = _after(before, initial)
                if kept is not None:
                    options.append((insertion + KEEP + extra + ahead[kept], first))
                options.append((insertion + REROLE + extra + ahead[NEXT[before]], first + 1))
        cost, choice = min(options)
        costs.append(cost)
        packed |= choice << (CHOICE_BITS * state)
    return packed, costs


def _choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds choices and the number of rows behind each row, for rows from the
    last turn to the first."""
    memo: dict = {}
    conversation = object()
    for batch in batches:
        ids, initials, faults = (batch.column(c).to_pylist() for c in ("conv_id", "initial", "fault"))
        choices, behind = [], []
        for now, initial, fault in zip(ids, initials, faults):
            if now != conversation:
                conversation, rows = now, 0
                ahead = tuple(INSERT * n for n in CLOSING)
            # Costs repeat once their smallest is taken off, so few cases are worked out.
            key = (initial, fault, ahead)
            if key not in memo:
                packed, costs = cheapest_choices(initial, fault, ahead)
                memo[key] = packed, tuple(c - min(costs) for c in costs)
            packed, ahead = memo[key]
            choices.append(packed)
            behind.append(rows)
            rows += 1
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(choices, pa.int32()), pa.array(behind, pa.int64())],
            names=[*batch.schema.names, "choices", "behind"])


def _edit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Makes the chosen edits, for rows from the first turn to the last."""
    conversation = object()
    for batch in batches:
        ids, roles, initials, choices, behind = (
            batch.column(c).to_pylist() for c in ("conv_id", "role", "initial", "choices", "behind"))
        rows, steps, new_roles, edits, owners = [], [], [], [], []

        def add(row: int | None, role: str, edit: str) -> None:
            nonlocal step
            rows.append(row)
            steps.append(step)
            new_roles.append(role)
            edits.append(edit)
            owners.append(conversation)
            step += 1

        for i, now in enumerate(ids):
            if now != conversation:
                conversation, state, step = now, START, 0
            for edit in CHOICES[choices[i] >> (CHOICE_BITS * state) & ((1 << CHOICE_BITS) - 1)]:
                if edit == "D":
                    add(i, roles[i], "delete")
                    continue
                state = _after(state, initials[i]) if edit == "K" else NEXT[state]
                if edit == "I":
                    add(None, ROLE[state], "insert")
                else:
                    add(i, roles[i] if edit == "K" else ROLE[state],
                        "keep" if edit == "K" else "rerole")
            if behind[i] == 0:
                for _ in range(CLOSING[state]):
                    state = NEXT[state]
                    add(None, ROLE[state], "insert")
        taken = pa.array(rows, pa.int64())
        yield pa.RecordBatch.from_arrays(
            [pa.array(owners, batch.column("conv_id").type), pa.array(steps, pa.int64()),
             batch.column("turn").take(taken), pa.array(new_roles, pa.string()),
             batch.column("text").take(taken).fill_null(""), pa.array(edits, pa.string()),
             batch.column("fault").take(taken), batch.column("role").take(taken)],
            names=["conv_id", "step", "turn", "role", "text", "edit", "fault", "old_role"])


class _Summary:
    """What is known of one conversation while its steps pass by."""

    def __init__(self):
        self.counts = dict.fromkeys(("blank", "duplicate", "truncated", "illegal", "cost"), 0)
        self.first = self.last = self.before = None
        self.turns, self.audit, self.digest, self.empty = 0, bytearray(), hashlib.sha256(), True

    def add(self, turn: int | None, role: str, text: str, edit: str, fault: str | None,
            old_role: str | None) -> None:
        counts = self.counts
        counts["cost"] += {"keep": KEEP, "rerole": REROLE, "delete": DELETE, "insert": INSERT}[edit]
        self.audit += edit[0].upper().encode()
        if edit != "delete":
            self.digest.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
            counts["cost"] += TRUNCATED * (fault == "truncated")
        if edit == "insert":
            return
        if fault:
            counts[fault] += 1
        initial = old_role[:1]
        if self.before is not None and self.before + initial not in ("su", "ua", "au"):
            counts["illegal"] += 1
        self.before = initial
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.turns = turn, self.turns + 1

    def row(self) -> tuple:
        c = self.counts
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (gaps, c["blank"], c["duplicate"], c["truncated"], c["illegal"], c["cost"],
                self.audit.decode(), self.digest.hexdigest())


def _summarize(batches: Iterator[pa.RecordBatch], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    """One row per conversation from its steps in order."""
    conversation, summary = None, None
    for batch in batches:
        done = []
        columns = (batch.column(c).to_pylist() for c in
                   ("conv_id", "turn", "role", "text", "edit", "fault", "old_role"))
        for now, *step in zip(*columns):
            if summary is None or now != conversation:
                if summary is not None:
                    done.append((conversation, *summary.row()))
                conversation, summary = now, _Summary()
            summary.add(*step)
        if done:
            yield _batch(done, schema)
    if summary is not None:
        yield _batch([(conversation, *summary.row())], schema)


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), schema)],
                                      schema=schema)


def _with_choices(turns: DataFrame) -> DataFrame:
    """``turns`` with their faults and choices, each task's conversations one
    after the other, from the first turn to the last."""
    rows = turns.select("conv_id", "turn", F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).repartition("conv_id")
    # This groups within what lies in a task already, so no further shuffle is needed.
    same = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    said = F.rtrim("text", F.lit(BLANKS))
    seen = F.row_number().over(same) > 1
    fault = (F.when(said == "", "blank").when(F.col("seen"), "duplicate")
             .when(~F.right(said, F.lit(1)).isin(*SENTENCE_ENDS), "truncated"))
    order = ("turn", "role", "text", "seen")
    faults = (rows.withColumn("seen", seen)
              .withColumns({"fault": fault, "initial": F.left("role", F.lit(1))})
              .sortWithinPartitions("conv_id", *(F.col(c).desc() for c in order)).drop("seen"))
    schema = StructType([*faults.schema, *StructType.fromDDL("choices int, behind long")])
    return (faults.mapInArrow(_choose, schema)
            .sortWithinPartitions("conv_id", F.col("behind").desc()))


def _types(turns: DataFrame) -> dict:
    return {"id": turns.schema["conv_id"].dataType.simpleString(),
            "turn": turns.schema["turn"].dataType.simpleString()}


def repair_conversations(turns: DataFrame) -> DataFrame:
    """The cheapest edits that make every conversation of ``turns`` (conv_id,
    turn, role, text; other columns are ignored) well-formed, one row per edit:
    conv_id, step (from 0), turn, role and text after the edit, edit (keep,
    rerole, delete or insert), fault and old_role. Without the deleted rows
    these are the repaired conversations.

    A row's fault is the first that applies: ``blank``, ``duplicate`` (role and
    text came up earlier) or ``truncated`` (the text does not end a sentence).
    Blank and duplicate rows must go. Of equally cheap ways the one whose
    edits' initials come first in ASCII is taken.

    Rows without a turn stand first, rows of one turn are ordered by role and
    text. A null text is blank, a null or unknown role has to be relabelled. Rows
    with a null conv_id are one conversation. An inserted turn has an empty text
    and neither turn, fault nor old_role."""
    return _with_choices(turns).mapInArrow(_edit, STEPS.format(**_types(turns)))


def audit_conversations(turns: DataFrame) -> DataFrame:
    """What ``repair_conversations`` finds and does, one row per conversation:

    - gaps: missing turn numbers between the first and the last
    - blank, duplicate, truncated: rows with each fault
    - illegal: neighbours whose roles may not follow each other
    - cost, and audit, the initials of all edits in order
    - repaired_sha256 of the repaired ``role:text`` lines

    The digest and the audit run through a whole conversation in order, so one
    task reads it from end to end, however large it is."""
    schema = StructType.fromDDL(AUDIT.format(**_types(turns)))
    arrow = to_arrow_schema(schema)
    return _with_choices(turns).mapInArrow(lambda rows: _summarize(_edit(rows), arrow), schema)
