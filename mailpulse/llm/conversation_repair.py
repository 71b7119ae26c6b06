"""Cheapest repair of conversations whose turns are blank, repeated, cut off or out of order.

A sound conversation is empty, or an optional system turn followed by pairs
of a user and an assistant turn. Turns may be kept (K, free), given the role
that fits (R, 2) or deleted (D, 3), and empty turns may be inserted (I, 2).
Blank and repeated turns must go; a cut-off turn that stays costs 1 more.

Every turn becomes one character, so a whole conversation is one short text.
A backward pass over it finds the least cost from each place and grammar
state. The edits that keep to the least cost are the arcs of a graph over
these nodes. Its nodes are ranked by their edits' letters, for the first 1,
2, 4, ... letters in turn, together with pointers as many arcs ahead; ranks
choose the least of equally cheap repairs, and the pointers mark its nodes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from mailpulse.llm.frames import kept_copy

SOLID = "[^\\x20\\x09-\\x0D]"
_CUT_OFF = "[^\\x20\\x09-\\x0D.!?][\\x20\\x09-\\x0D]*\\z"

# Letters of the edits in ascending order, and what each costs.
EDITS = "DIKR"
COSTS = {"D": 3, "I": 2, "K": 0, "R": 2}

# Grammar states: nothing yet, after system, after user, after assistant. In each, the role that
# an inserted or changed turn gets leads to the state _NEXT.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_NEXT = [_USER, _USER, _ASSISTANT, _USER]
_FOLLOWS = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_NEVER = 1 << 20
_BLOCK_BITS = 16
_WINDOW = 1 << 16

# A turn's character is its role's initial (o for any other role), in upper case if the turn is cut
# off. Turns that must go have letters of their own.
_MUST_GO = dict(zip("wxyz", "suao", strict=True))
_IN_ORDER = {"su", "ua", "au"}


@lru_cache(maxsize=None)
def _step(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int, np.ndarray]:
    """Least costs of the four states before ``turn``, given those after it, and the arcs that keep to them.

    Costs are relative to the least one, which comes second; so few different
    ones exist, and each step is computed once. An arc table has a row per
    state and a column per edit: the state reached, or -1. An empty ``turn``
    is the end of the conversation, where only insertions are possible.
    """
    reached = np.full((4, len(EDITS)), -1)
    through = np.full((4, len(EDITS)), _NEVER)
    for state in range(4) if turn else ():
        late = int(turn.isupper())
        options = {"D": (state, 0)}
        if turn not in _MUST_GO:
            options["R"] = (_NEXT[state], late)
            if (kept := _FOLLOWS.get(turn.lower(), {}).get(state)) is not None:
                options["K"] = (kept, late)
        for edit, (to, more) in options.items():
            reached[state, EDITS.index(edit)] = to
            through[state, EDITS.index(edit)] = COSTS[edit] + more + after[to]
    cost = through.min(axis=1) if turn else np.array(after)
    for _ in range(3):  # insertions lead from state to state at the same place
        cost = np.minimum(cost, cost[_NEXT] + COSTS["I"])
    reached[:, EDITS.index("I")] = _NEXT
    through[:, EDITS.index("I")] = cost[_NEXT] + COSTS["I"]
    least = int(cost.min())
    return tuple(int(c) - least for c in cost), least, np.where(through == cost[:, None], reached, -1)


_END = (0, _NEVER, _NEVER, 0)


def _least_paths(arcs: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nodes on the least path from each start, in order, and the letter (as a number) of every node's least arc.

    ``arcs`` has a row per node, four nodes to a place, and a column per
    letter, with the node reached or -1. A node without arcs ends a path.
    """
    ends = (arcs < 0).all(axis=1)
    first = (arcs >= 0).argmax(axis=1)
    far = np.where(ends, np.arange(len(arcs)), arcs[np.arange(len(arcs)), first])
    rank, length, pointers = np.where(ends, 0, first + 1), (~ends).astype(np.int64), [far]
    while not ends[far].all():  # ranks by the first 1, 2, 4, ... letters
        rank = np.unique(rank * (rank.max() + 1) + rank[far], return_inverse=True)[1]
        length, far = length + length[far], far[far]
        pointers.append(far)
    # Of the arcs with the least letter, the one to the node of the least rank.
    order = np.where(arcs >= 0, np.arange(arcs.shape[1]) * (rank.max() + 1) + rank[arcs], np.iinfo(np.int64).max)
    on = starts
    for far in pointers:
        on = np.unique(np.concatenate([on, far[on]]))
    on = on[~ends[on]]
    return on[np.lexsort((-length[on], on // 4))], order.argmin(axis=1)


def repair_turns(conversations: list[str]) -> list[list[tuple[int, str, str]]]:
    """Edits of every conversation as (turn's place, letter, initial of the role after it or empty).

    An inserted turn has the place of the turn that it precedes; one at the
    end has the number of turns.
    """
    tables, begins = [], []
    for turns in conversations:
        begins.append(len(tables))
        costs, own = _END, []
        for turn in ("", *reversed(turns)):
            costs, _, table = _step(turn, costs)
            own.append(table)
        tables += reversed(own)
    out: list[list[tuple[int, str, str]]] = [[] for _ in conversations]
    begins_at = np.array([*begins, len(tables)])
    steps, carried = np.array([int(edit != "I") for edit in EDITS]), []
    for begin in range(0, len(tables), _WINDOW):  # memory for one window of the graph at a time
        table = np.stack(tables[begin : begin + _WINDOW])
        place = np.arange(len(table))[:, None, None]
        arcs = np.where(table >= 0, 4 * (place + steps) + table, -1).reshape(-1, len(EDITS))
        arcs = np.concatenate([arcs, np.full((4, len(EDITS)), -1)])
        new = begins_at[(begins_at >= begin) & (begins_at < begin + len(table))] - begin
        path, letter = _least_paths(arcs, np.concatenate([4 * new, carried]).astype(np.int64))
        reached = arcs[path, letter[path]]
        carried = reached[reached >= 4 * len(table)] - 4 * len(table)
        which = np.searchsorted(begins_at, begin + path // 4, side="right") - 1
        for i, node, edit, to in zip(which.tolist(), path.tolist(), letter[path].tolist(), reached.tolist(), strict=True):
            role = "" if EDITS[edit] == "D" else "?sua"[to % 4]
            out[i].append((begin + node // 4 - begins[i], EDITS[edit], role))
    return out


def _edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        pieces = batch.column("pieces").to_pylist()
        turns = ["".join(piece["turns"] for piece in row) for row in pieces]
        places, steps, letters, roles, misplaced = [], [], [], [], []
        for row, codes, edits in zip(pieces, turns, repair_turns(turns), strict=True):
            at = [piece["first"] + i for piece in row for i in range(len(piece["turns"]))]
            was = [_MUST_GO.get(code, code.lower()) for code in codes]
            for step, (turn, edit, role) in enumerate(edits):
                places.append(at[min(turn, len(at) - 1)])
                steps.append(step)
                letters.append(edit)
                roles.append(role)
                misplaced.append(edit != "I" and turn > 0 and was[turn - 1] + was[turn] not in _IN_ORDER)
        columns = [pa.array(places, pa.int64()), pa.array(steps, pa.int64()), pa.array(letters, pa.string()),
                   pa.array(roles, pa.string()), pa.array(misplaced, pa.bool_())]
        yield pa.RecordBatch.from_arrays(columns, names=["place", "step", "edit", "new_role", "misplaced"])


def _fault(first_place: Column) -> Column:
    return (
        F.when(~F.col("text").rlike(SOLID), "blank")
        .when(first_place.isNull(), "duplicate")
        .when(F.col("text").rlike(_CUT_OFF), "truncated")
    )


def repair(turns: DataFrame) -> DataFrame:
    """One row per edit of the cheapest repair of every conversation.

    Reads conv_id, turn, role and text; a null role or text counts as empty,
    a null conv_id is a conversation. Turns are taken in ascending order of
    turn, nulls first, ties by role and text. Of equally cheap repairs, the
    one whose letters come first in the alphabet is made. Columns: conv_id,
    turn, place and step (their order), fault (blank, duplicate, truncated or
    null), misplaced (whether the role may not follow the one before), edit,
    and role and text as repaired. A deleted turn keeps both, an inserted one
    has no fault.

    A conversation travels as one character per turn, first joined in blocks,
    so a task that gets a very long one reads little more than its length.
    """
    filled = turns.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text")))
    # Equal rows are told apart, so that a range of them can be cut as well.
    ranged = filled.withColumn("_row", F.monotonically_increasing_id()).orderBy("conv_id", "turn", "role", "text", "_row")
    rows = kept_copy(ranged.drop("_row").withColumn("place", F.monotonically_increasing_id()), "turns")
    firsts = rows.groupBy("conv_id", "role", F.sha2(F.col("text").cast("binary"), 256)).agg(F.min("place").alias("place"))
    judged = rows.join(firsts.select("place", F.col("place").alias("_first")), "place", "left")
    judged = kept_copy(judged.withColumn("fault", _fault(F.col("_first"))).drop("_first"), "judged-turns")
    initial = F.substring("role", 1, 1)
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), F.translate(initial, "suao", "wxyz"))
    code = code.when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)

    def joined(sorted_rows: Column, field: str) -> Column:
        return F.array_join(F.transform(sorted_rows, lambda row: row[field]), "")

    listed = F.array_sort(F.collect_list(F.struct("place", code.alias("code"))))
    blocks = judged.groupBy("conv_id", F.shiftright("place", _BLOCK_BITS)).agg(
        F.min("place").alias("first"), joined(listed, "code").alias("turns")
    )
    whole = blocks.groupBy("conv_id").agg(F.array_sort(F.collect_list(F.struct("first", "turns"))).alias("pieces"))
    edits = whole.select("pieces").mapInArrow(_edits, "place long, step long, edit string, new_role string, misplaced boolean")
    inserted = F.col("edit") == "I"
    given = F.when(F.col("new_role") == "u", "user").when(F.col("new_role") == "a", "assistant")
    return judged.join(edits, "place").select(
        "conv_id", "turn", "place", "step", F.when(~inserted, F.col("fault")).alias("fault"), "misplaced", "edit",
        F.when(inserted | (F.col("edit") == "R"), given).otherwise(F.col("role")).alias("role"),
        F.when(inserted, "").otherwise(F.col("text")).alias("text"),
    )


REPORT = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string, repaired_sha256 string"


class _Report:
    """Running figures of one conversation, whose edits arrive in order."""

    def __init__(self, conv_id):
        self.conv_id, self.turns, self.least, self.last = conv_id, 0, None, None
        self.faults = dict.fromkeys(["blank", "duplicate", "truncated"], 0)
        self.illegal, self.cost, self.letters, self.hash, self.lines = 0, 0, [], hashlib.sha256(), 0

    def add(self, turn, fault, misplaced, edit, role, text):
        if turn is not None and turn != self.last:
            self.turns, self.last = self.turns + 1, turn
            self.least = turn if self.least is None else self.least
        if fault:
            self.faults[fault] += 1
        self.illegal += misplaced
        self.cost += COSTS[edit] + (fault == "truncated" and edit != "D")
        self.letters.append(edit)
        if edit != "D":
            self.hash.update(f"{chr(10) if self.lines else ''}{role}:{text}".encode())
            self.lines += 1

    def row(self) -> tuple:
        gaps = 0 if self.least is None else self.last - self.least + 1 - self.turns
        return self.conv_id, gaps, *self.faults.values(), self.illegal, self.cost, "".join(self.letters), self.hash.hexdigest()


def _reports(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    current, names, kind = None, [x.split()[0] for x in REPORT.split(", ")], None
    for batch in batches:
        kind, done = batch.schema.field("conv_id").type, []
        for conv_id, *edit in zip(*(column.to_pylist() for column in batch.columns), strict=True):
            if current is None or current.conv_id != conv_id:
                done += [] if current is None else [current.row()]
                current = _Report(conv_id)
            current.add(*edit)
        yield _report_rows(done, kind, names)
    if current is not None:
        yield _report_rows([current.row()], kind, names)


def _report_rows(rows: list[tuple], kind: pa.DataType, names: list[str]) -> pa.RecordBatch:
    kinds = [kind, *[pa.int64()] * 6, pa.string(), pa.string()]
    return pa.RecordBatch.from_arrays(
        [pa.array([row[i] for row in rows], k) for i, k in enumerate(kinds)], names=["conv_id", *names]
    )


def report(edits: DataFrame) -> DataFrame:
    """Per conversation of ``repair``: missing turn numbers, faults, cost, letters of the edits and a digest.

    gaps counts the turn numbers missing between the first and the last.
    illegal counts the roles that may not follow the one before. The digest
    is the SHA-256 of the repaired turns as role:text lines. A digest needs a
    conversation's text in one sequence: its edits stream through one task,
    which holds only their letters.
    """
    kind = edits.schema["conv_id"].dataType.simpleString()
    rows = edits.repartition("conv_id").sortWithinPartitions("conv_id", "place", "step")
    rows = rows.select("conv_id", "turn", "fault", "misplaced", "edit", "role", "text")
    return rows.mapInArrow(_reports, f"conv_id {kind}, {REPORT}")
