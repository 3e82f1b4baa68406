"""Repair of chat conversations: the cheapest edits that make their turns alternate.

A repaired conversation may start with a system turn; then user and assistant turns alternate, and the
assistant has the last word. A search over the last kept role finds the edits (Viterbi): for each role
one survivor, the cheapest way to get there. Survivors branch off a tree of steps whose nodes count what
builds on them. As soon as all survivors share a step it is final, so it is passed on and forgotten. A
task thus holds the undecided steps only, however long a conversation is. Of equally cheap ways the one
whose edits come first in the alphabet is taken; each survivor's rank among the others stands for the
whole of its undecided edits.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from dimkit.llm.frames import column, spread_join
from dimkit.llm.words import slices

SPACES = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT = "KRDI"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1  # of leaving a turn that breaks off

ROLES = {"u": "user", "a": "assistant"}  # roles that an edit can give
AFTER = {"": "su", "s": "u", "u": "a", "a": "u"}  # initials allowed after the last kept one
COMPLETE = ("", "a")

#: What it costs at most to go on from the first role as one could from the second. A survivor that
#: another undercuts by more can't win.
DETOUR = {
    ("", "s"): 0, ("", "u"): 2, ("", "a"): 0, ("s", ""): 4, ("s", "u"): 2, ("s", "a"): 4,
    ("u", ""): 5, ("u", "s"): 2, ("u", "a"): 2, ("a", ""): 3, ("a", "s"): 0, ("a", "u"): 2,
}

EDITS = "turn long, role string, text string, fault string, follows boolean, edit string, repaired_role string, cost long"


class Step:
    """The edits of one turn on one survivor's way. ``built_on`` are the steps that follow it."""

    __slots__ = ("before", "edits", "turn", "built_on", "last")

    def __init__(self, before: Step | None, edits: str, turn: tuple, last: str):
        self.before, self.edits, self.turn, self.last, self.built_on = before, edits, turn, last, []
        if before:
            before.built_on.append(self)


def inserted(last: str) -> Iterator[tuple[str, str]]:
    """Ways to go on with inserted turns only: the edits and the last role after them."""
    edits, seen = "", []
    while last not in seen:
        yield edits, last
        seen.append(last)
        edits, last = edits + INSERT, AFTER[last][-1]


@cache
def ways(last: str, initial: str, fault: str | None) -> list[tuple[int, str, str]]:
    """(cost, edits, last role) for each way to treat a turn after ``last``."""
    out = []
    for edits, before in inserted(last):
        cost = len(edits) * COST[INSERT]
        out.append((cost + COST[DELETE], edits + DELETE, before))
        if fault not in ("blank", "duplicate"):
            cost += TRUNCATED_COST * (fault == "truncated")
            if initial and initial in AFTER[before]:
                out.append((cost + COST[KEEP], edits + KEEP, initial))
            out.append((cost + COST[REROLE], edits + REROLE, AFTER[before][-1]))
    return out


class Repair:
    """The search over one conversation: ``add`` its turns in order, then ``end`` it."""

    def __init__(self) -> None:
        self.root = Step(None, "", (), "")
        self.survivors = [(0, self.root)]  # the edits of each come before those of the next

    def add(self, turn: tuple, initial: str, fault: str | None) -> Iterator[Step]:
        """Take one turn; yield the steps that are final now."""
        best: dict[str, tuple] = {}
        for rank, (cost, step) in enumerate(self.survivors):
            for more, edits, last in ways(step.last, initial, fault):
                way = (cost + more, rank, edits, step)
                if last not in best or way[:3] < best[last][:3]:
                    best[last] = way
        kept = [
            (rank, edits, cost, step, last)
            for last, (cost, rank, edits, step) in best.items()
            if not any(other != last and way[0] + DETOUR[other, last] < cost for other, way in best.items())
        ]
        before = [step for _, step in self.survivors]
        self.survivors = [(cost, Step(step, edits, turn, last)) for _, edits, cost, step, last in sorted(kept, key=lambda k: k[:2])]
        for step in before:
            self._forget(step)
        while len(self.root.built_on) == 1:
            self.root = self.root.built_on[0]
            self.root.before = None
            yield self.root

    def _forget(self, step: Step) -> None:
        """Drop a step that nothing builds on, and those that led to it alone."""
        while not step.built_on and step.before:
            step.before.built_on.remove(step)
            step = step.before

    def end(self) -> Iterator[Step]:
        """Yield the steps still undecided, the turns inserted at the end included."""
        ends = [
            (cost + len(edits) * COST[INSERT], rank, edits, step, last)
            for rank, (cost, step) in enumerate(self.survivors)
            for edits, last in inserted(step.last)
            if last in COMPLETE
        ]
        _, _, edits, step, last = min(ends, key=lambda e: e[:3])
        found = [Step(None, edits, (), last)] if edits else []
        while step is not self.root:
            found.append(step)
            step = step.before
        yield from reversed(found)


def edit_rows(last: str, step: Step) -> Iterator[tuple]:
    """The edits of a step as rows of EDITS, given the last role before it."""
    for edit in step.edits:
        if edit == INSERT:
            last = AFTER[last][-1]
            yield None, None, "", None, None, edit, ROLES[last], COST[edit]
            continue
        turn, role, text, fault, follows = step.turn
        new, cost = None, COST[edit]
        if edit != DELETE:
            last = AFTER[last][-1] if edit == REROLE else role[0]
            new, cost = role if edit == KEEP else ROLES[last], cost + TRUNCATED_COST * (fault == "truncated")
        yield turn, role, text, fault, follows, edit, new, cost


def repair_turns(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Every turn of every conversation with the edit that it needs, and the turns to insert.

    Faults: a turn is 'blank' without a sign other than white space, 'duplicate' if role and text came
    before in the conversation, 'truncated' if it doesn't end in ``.``, ``!`` or ``?``. Blank and
    duplicate turns are deleted; others are kept, given another role or deleted, whatever costs least.
    ``follows`` tells whether the role may follow that of the row before (null for the first).

    Turns are taken by number, nulls first, equal numbers by role and text. Null texts are blank, null
    roles none that can be kept. Rows with a null id form one conversation. The rows of a conversation
    lie in one partition, in order, with nothing between; further columns are left out.
    """
    rows = turns.select(
        column(id_col).alias("id"), column(turn_col).cast("long").alias("turn"), column(role_col).alias("role"), column(text_col).alias("text")
    ).withColumn("said", F.sha2(F.to_json(F.struct("id", "role", "text")), 256))
    place = F.struct(F.col("turn").isNotNull().alias("numbered"), F.col("turn").alias("turn"))
    said = rows.groupBy("said").agg(F.min(place).alias("first"), F.count("*").alias("n")).where("n > 1").drop("n")
    rows = spread_join(rows, said, "said", F.col("turn")).withColumn("seen", F.coalesce(F.col("first") < place, F.lit(False)))
    ordered = rows.select("id", "turn", "role", "text", "seen").repartition("id").sortWithinPartitions("id", "turn", "role", "text")
    schema = T.StructType([T.StructField("id", turns.schema[id_col].dataType), *T.StructType.fromDDL(EDITS)])
    names = schema.fieldNames()

    def repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types, out, size = None, [], 0
        for batch in slices(batches, "text", 4 << 20):
            if types is None:
                types = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string(), pa.bool_(), pa.string(), pa.string(), pa.int64()]
                state = None
            for row in zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "role", "text", "seen"))):
                if state is None or state.id != row[0]:
                    out += state.end() if state else []
                    state = Conversation(row[0])
                out += state.add(*row[1:])
            yield _batch(out, types, names)
            out = []
        if types and state:
            yield _batch(list(state.end()), types, names)

    return ordered.mapInArrow(repair, schema)


class Conversation:
    """Finds the faults of one conversation's turns and turns the repair's steps into rows."""

    def __init__(self, id_: object):
        self.id, self.repair, self.before, self.last = id_, Repair(), None, ""

    def add(self, turn: int | None, role: str | None, text: str | None, seen: bool) -> Iterator[tuple]:
        said = (text or "").strip(SPACES)
        fault = "blank" if not said else "duplicate" if seen or self.before == (turn, role, text) else None if said[-1] in ".!?" else "truncated"
        initial = (role or "")[:1]
        follows = None if self.before is None else bool(initial) and (self.before[1] or "")[:1] + initial in ("su", "ua", "au")
        self.before = (turn, role, text)
        yield from self._rows(self.repair.add((turn, role, text, fault, follows), initial, fault))

    def end(self) -> Iterator[tuple]:
        yield from self._rows(self.repair.end())

    def _rows(self, steps: Iterator[Step]) -> Iterator[tuple]:
        for step in steps:
            for row in edit_rows(self.last, step):
                yield self.id, *row
            self.last = step.last


def _batch(rows: list[tuple], types: list[pa.DataType], names: list[str]) -> pa.RecordBatch:
    columns = zip(*rows) if rows else [[] for _ in types]
    return pa.record_batch([pa.array(c, t) for c, t in zip(columns, types)], names)


AUDIT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


def audit_repairs(edits: DataFrame) -> DataFrame:
    """One row for each conversation of :func:`repair_turns`: missing turn numbers, rows by fault, rows
    whose role can't follow the one before, cost and initials of the edits, and a digest of the repaired
    turns, as ``role:text`` lines. Rows are read as they come, none is held."""
    schema = T.StructType([edits.schema["id"], *T.StructType.fromDDL(AUDIT)])

    def audit(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        types = []

        def rows() -> Iterator[tuple]:
            for batch in slices(batches, "text", 4 << 20):
                types[:] = [batch.schema.field("id").type, *[pa.int64()] * 6, pa.string(), pa.string()]
                yield from zip(*(c.to_pylist() for c in batch.columns))

        done = []
        for id_, own in groupby(rows(), key=lambda row: row[0]):
            done.append((id_, *_audit(own)))
            if len(done) == 10_000:
                yield _batch(done, types, schema.fieldNames())
                done = []
        if done:
            yield _batch(done, types, schema.fieldNames())

    return edits.mapInArrow(audit, schema)


def _audit(rows: Iterator[tuple]) -> tuple:
    faults = dict.fromkeys(("blank", "duplicate", "truncated"), 0)
    edits, digest, illegal, total = bytearray(), hashlib.sha256(), 0, 0
    first = latest = None
    numbers, empty = 0, True
    for _, turn, _, text, fault, follows, edit, role, cost in rows:
        if turn is not None and turn != latest:
            first, latest, numbers = turn if first is None else first, turn, numbers + 1
        if fault:
            faults[fault] += 1
        illegal += follows is False
        total += cost
        edits += edit.encode()
        if role is not None:
            digest.update(f"{'' if empty else chr(10)}{role}:{text}".encode())
            empty = False
    gaps = latest - first + 1 - numbers if numbers else 0
    return gaps, *faults.values(), illegal, total, edits.decode(), digest.hexdigest()


def conversation_audits(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str, conversations: DataFrame | None = None) -> DataFrame:
    """:func:`audit_repairs` of ``turns``. ``conversations`` may hold ids in ``id_col`` to report on even if
    they have no turn: nothing is wrong with those."""
    found = audit_repairs(repair_turns(turns, id_col, turn_col, role_col, text_col))
    if conversations is not None:
        ids = conversations.select(column(id_col).alias("own")).distinct()
        found = ids.join(found, F.col("own").eqNullSafe(F.col("id")), "left").drop("id").withColumnRenamed("own", "id")
        found = found.fillna({**dict.fromkeys(("gaps", "blank", "duplicate", "truncated", "illegal", "cost"), 0), "audit": "", "repaired_sha256": hashlib.sha256().hexdigest()})
    return found.withColumnRenamed("id", id_col)
