"""Repair of conversations whose turns are blank, repeated, cut short, missing or given to the wrong speaker."""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

REROLE, DELETE, INSERT = 2, 3, 2  # cost of an edit; a turn cut short costs 1 more if it stays
LEGAL_NEIGHBOURS = ("su", "ua", "au")
ROWS = 5_000  # rows handed on at once
BLANK = "^[ \\t-\\r]*$"
ENDED = "[.!?][ \\t-\\r]*$"


def cheapest_edits(turns: str) -> tuple[int, str, list[str | None]]:
    """Cost, audit and new roles of the cheapest repair to ``(s?(ua)+)?``; ties go to the ASCII-least audit.

    ``turns`` has one letter a turn: its role's initial (``x`` if not s, u or a),
    a capital if the turn is cut short, ``-`` if it must go.  The audit holds the
    edits in order: Keep, Rerole, Delete, Insert.

    This is Wagner-Fischer alignment, filled from the last turn to the first.
    Targets of every length end alike, so one matrix serves them all, its columns
    being the part of the target still to come.  Columns that begin with the same
    role face the same choices.  Of these the band keeps only the cheapest, the
    incumbent, whose audit is also the least: two audits of one column differ in
    their first letter.  So the band is four columns wide at any length.
    """
    n = len(turns)
    at_start, at_user, at_assistant = bytearray(n + 1), bytearray(b"I" * (n + 1)), bytearray(b"I" * (n + 1))
    over = bytearray(b"\1" * (n + 1))  # whether a target that has whole pairs behind it had better end here
    nothing, start, user, assistant = 0, 0, 2 * INSERT, INSERT  # cost of the columns by what comes next
    for i in range(n - 1, -1, -1):
        turn = turns[i]
        role = turn.lower()
        new_start, new_user, new_assistant = (start + DELETE, "D"), (user + DELETE, "D"), (assistant + DELETE, "D")
        if turn != "-":
            short = turn != role
            as_user = (assistant + short, "K") if role == "u" else (assistant + short + REROLE, "R")
            as_assistant = (min(nothing, user) + short, "K") if role == "a" else (min(nothing, user) + short + REROLE, "R")
            new_start, new_user, new_assistant = min(new_start, as_user), min(new_user, as_user), min(new_assistant, as_assistant)
            if role == "s":
                new_start = min(new_start, (user + short, "K"))
        nothing += DELETE
        new_assistant = min(new_assistant, (min(new_user[0], nothing) + INSERT, "I"))
        new_user = min(new_user, (new_assistant[0] + INSERT, "I"))
        new_start = min(new_start, (new_assistant[0] + INSERT, "I"))
        (start, a), (user, b), (assistant, c) = new_start, new_user, new_assistant
        at_start[i], at_user[i], at_assistant[i] = ord(a), ord(b), ord(c)
        over[i] = nothing <= user
    audit, roles, i, column, unpaired = bytearray(), [], 0, at_start, False
    while i < n or column is not at_start:
        if column is at_user and over[i] and not unpaired:
            audit += b"D" * (n - i)
            roles += [None] * (n - i)
            break
        edit, new_role = chr(column[i]), None
        audit.append(column[i])
        if edit != "D":
            unpaired = edit == "K" and turns[i] in "sS"  # a system turn needs a pair behind it
            if edit != "K":
                new_role = "assistant" if column is at_assistant else "user"
            column = at_user if unpaired or column is at_assistant else at_assistant
        roles.append(new_role)
        i += edit != "I"
    return start, audit.decode(), roles


def _fault(nth: Column) -> Column:
    """The first fault that fits a turn; null if none does."""
    return F.when(F.col("text").rlike(BLANK), "blank").when(nth > 1, "duplicate").when(~F.col("text").rlike(ENDED), "truncated")


def _letter(role: str, fault: str | None) -> str:
    if fault in ("blank", "duplicate"):
        return "-"
    initial = role[:1] if role[:1] in ("s", "u", "a") else "x"
    return initial.upper() if fault else initial


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    """Edits for sorted turns; each conversation comes twice, first without its texts."""
    conv, letters, edits, out, schema = None, [], iter(()), [], None
    for batch in batches:
        schema = schema or pa.schema(list(zip(REPAIRED, (batch.schema.field(0).type, *REPAIRED_TYPES), strict=True)))
        for conv_id, second, turn, role, text, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if not second and (edits is not None or conv_id != conv):  # the next conversation begins
                out += [(conv, "I", None, None, None, new_role, "") for _, new_role in edits]
                conv, letters, edits = conv_id, [], None
            if role is None:
                out += [(conv_id, *[None] * 6)] if second and edits is None else []
            elif not second:
                letters.append(_letter(role, fault))
            if not second or role is None:
                continue
            if edits is None:
                _, audit, roles = cheapest_edits("".join(letters))
                edits = iter(zip(audit, roles, strict=True))
            for edit, new_role in edits:
                if edit != "I":
                    break
                out.append((conv_id, "I", None, None, None, new_role, ""))
            kept = (None, None) if edit == "D" else (new_role or role, text)
            out.append((conv_id, edit, fault, turn, role, *kept))
            if len(out) >= ROWS:
                yield _batch(out, schema)
                out = []
    out += [(conv, "I", None, None, None, new_role, "") for _, new_role in edits or ()]
    if out:
        yield _batch(out, schema)


REPAIRED = ("conv_id", "edit", "fault", "turn", "given_role", "role", "text")
REPAIRED_TYPES = (pa.string(), pa.string(), pa.int64(), pa.string(), pa.string(), pa.string())


def _batch(rows: list[tuple], schema: pa.Schema) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(v, f.type) for v, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)


def repair_turns(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """The cheapest edits that make every conversation alternate between user and assistant.

    ``turns`` has conv_id, turn, role and text; other columns are left behind.  A
    null role or text counts as one space, null turns come first, and turns of one
    number are ordered by role and text.  Blank turns and repetitions go; a system
    turn stays only in front.  One row per given or inserted turn, in order within
    its partition: conv_id, edit (K, R, D or I), fault (``blank``, ``duplicate``,
    ``truncated`` or null), turn, given_role, and role and text after the repair,
    both null for a deleted turn.  ``conversations`` names conversations (conv_id)
    that get a row of nulls if they have no turns.

    A conversation of any length streams through its task: its roles and faults,
    one letter a turn, come ahead of its texts, so no text waits in memory.
    """
    key = turns.schema["conv_id"].dataType
    given = turns.select(
        "conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit(" ")).alias("role"), F.coalesce("text", F.lit(" ")).alias("text")
    )
    if conversations is not None:
        named = conversations.select(F.col("conv_id").cast(key)).distinct()
        given = given.unionByName(named, allowMissingColumns=True)
    given = given.repartition("conv_id")
    nth = F.row_number().over(Window.partitionBy("conv_id", "role", "text").orderBy("turn"))
    judged = given.withColumn("nth", nth).withColumn("fault", _fault(F.col("nth"))).withColumn("order", F.xxhash64("text"))
    twice = judged.withColumn("second", F.explode(F.array(F.lit(False), F.lit(True))))
    ordered = twice.sortWithinPartitions("conv_id", "second", F.col("role").isNull(), F.asc_nulls_first("turn"), "role", "order", "nth")
    rows = ordered.select("conv_id", "second", "turn", "role", F.when(F.col("second"), F.col("text")).alias("text"), "fault")
    schema = f"conv_id {key.simpleString()}, edit string, fault string, turn bigint, given_role string, role string, text string"
    return rows.mapInArrow(_repair, schema)


class _Report:
    """Running figures of one conversation."""

    def __init__(self) -> None:
        self.faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
        self.illegal = self.cost = self.numbers = 0
        self.first = self.last = self.role = None
        self.audit: list[str] = []
        self.text, self.empty = hashlib.sha256(), True

    def add(self, edit: str | None, fault: str | None, turn: int | None, given_role: str | None, role: str | None, text: str | None) -> None:
        if edit is None:
            return
        self.audit.append(edit)
        self.cost += {"K": 0, "R": REROLE, "D": DELETE, "I": INSERT}[edit] + (fault == "truncated" and edit != "D")
        if role is not None:
            self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
            self.empty = False
        if edit == "I":
            return
        if fault:
            self.faults[fault] += 1
        if self.role is not None:
            self.illegal += self.role[:1] + given_role[:1] not in LEGAL_NEIGHBOURS
        self.role = given_role
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last, self.numbers = turn, self.numbers + 1

    def row(self) -> tuple:
        gaps = self.last - self.first + 1 - self.numbers if self.numbers else 0
        return gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterable[pa.RecordBatch]:
    names = ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "audit", "repaired_sha256")
    types = (*[pa.int64()] * 6, pa.string(), pa.string())
    conv, report, out, schema = None, None, [], None
    for batch in batches:
        schema = schema or pa.schema(list(zip(names, (batch.schema.field(0).type, *types), strict=True)))
        for conv_id, *turn in zip(*(c.to_pylist() for c in batch.columns), strict=True):
            if report is None or conv_id != conv:
                if report is not None:
                    out.append((conv, *report.row()))
                conv, report = conv_id, _Report()
            report.add(*turn)
        if len(out) >= ROWS:
            yield _batch(out, schema)
            out = []
    if report is not None:
        yield _batch([*out, (conv, *report.row())], schema)


def repair_reports(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What ails each conversation and what its repair costs; parameters as for ``repair_turns``.

    One row per conversation: conv_id; gaps, the turn numbers missing between the
    first and the last; blank, duplicate and truncated turns, each counted by its
    first fault; illegal, neighbours whose roles don't follow each other; cost and
    audit of the cheapest repair; repaired_sha256, the digest of the repaired
    turns as ``role:text`` lines.  A conversation without turns has zeros, an
    empty audit and the digest of the empty text.
    """
    repaired = repair_turns(turns, conversations)
    key = repaired.schema["conv_id"].dataType.simpleString()
    counts = ", ".join(f"{n} bigint" for n in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost"))
    return repaired.mapInArrow(_reports, f"conv_id {key}, {counts}, audit string, repaired_sha256 string")
