"""The cheapest repair of conversations: an optional system message, then user and assistant in turn.

Messages stream by in order.  For each role that the repaired conversation may end with, one
survivor is kept: its cheapest edits so far.  Survivors share most of their past, so they form a
tree of backpointers whose nodes count what refers to them.  As soon as all survivors have a common
ancestor, the edits up to there are final and leave memory, however long the conversation is.

Survivors of equal cost compare by all their edits, in ASCII order.  Edits of different survivors
never begin with one another, as each ends at the same message, so the order of two parents decides
over that of their children, and a rank per survivor stands for everything that is unresolved.
Survivors that can no longer win are dropped, or one that deletes everything would stay for ever.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEEP, REROLE, DELETE, INSERT = "K", "R", "D", "I"
COST = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
#: What an undeleted truncated message adds.
TRUNCATED_COST = 1
SPACE = " \t\n\v\f\r"

# The last role of a repaired conversation; the first value stands for none yet.
NOTHING, SYSTEM, USER, ASSISTANT = "", "s", "u", "a"
ROLES = {USER: "user", ASSISTANT: "assistant"}

#: What it costs at most, after one last role, to follow the edits that are best after another.
#: A survivor that is dearer than that by comparison can no longer win.
DETOUR = {
    NOTHING: {SYSTEM: 4, USER: 5, ASSISTANT: 3},
    SYSTEM: {NOTHING: 0, USER: 2, ASSISTANT: 0},
    USER: {NOTHING: 2, SYSTEM: 2, ASSISTANT: 2},
    ASSISTANT: {NOTHING: 0, SYSTEM: 4, USER: 2},
}


def next_role(last: str) -> str:
    """The only role that an inserted or changed message may have after ``last``."""
    return ASSISTANT if last == USER else USER


@lru_cache(4096)
def _moves(last: str, initial: str, fault: str | None) -> list[tuple[str, int, str]]:
    """``(new last role, cost, edits)``: the best ways past a message, with insertions before it."""
    best: dict[str, tuple[int, str]] = {}
    for inserted in range(3):
        ways = [(last, COST[DELETE], DELETE)]
        if fault not in ("blank", "duplicate"):
            more = TRUNCATED_COST if fault == "truncated" else 0
            ways.append((next_role(last), COST[REROLE] + more, REROLE))
            if initial == next_role(last) or (initial == SYSTEM and last == NOTHING):
                ways.append((initial, more, KEEP))
        for end, cost, edit in ways:
            way = (cost + inserted * COST[INSERT], INSERT * inserted + edit)
            best[end] = min(best.get(end, way), way)
        last = next_role(last)
    return [(end, *way) for end, way in best.items()]


class _Node:
    __slots__ = ("parent", "before", "last", "edits", "references")

    def __init__(self, parent: _Node | None, last: str, edits: str):
        self.parent, self.last, self.edits, self.references = parent, last, edits, 1
        self.before = parent.last if parent else NOTHING
        if parent:
            parent.references += 1

    def release(self) -> None:
        node = self
        while node:
            node.references -= 1
            node = None if node.references else node.parent


class CheapestRepair:
    """Takes the messages of one conversation in order; gives ``(edits, last role before them, message)``."""

    def __init__(self) -> None:
        self.survivors = {NOTHING: (0, 0, _Node(None, NOTHING, ""))}
        self.unresolved: deque[tuple[object, list[_Node]]] = deque()

    def add(self, message: object, role: str, fault: str | None) -> Iterator[tuple[str, str, object]]:
        best: dict[str, tuple] = {}
        for last, (cost, rank, node) in self.survivors.items():
            for end, more, edits in _moves(last, role[:1], fault):
                way = (cost + more, rank, edits)
                if end not in best or way < best[end][0]:
                    best[end] = (way, node)
        hopeless = [end for end, (way, _) in best.items() if any(x in best and way[0] > best[x][0][0] + more for x, more in DETOUR[end].items())]
        for end in hopeless:
            del best[end]
        order = {way[1:]: i for i, way in enumerate(sorted((way for way, _ in best.values()), key=lambda w: w[1:]))}
        old = [node for _, _, node in self.survivors.values()]
        self.survivors = {end: (way[0], order[way[1:]], _Node(node, end, way[2])) for end, (way, node) in best.items()}
        for node in old:
            node.release()
        self.unresolved.append((message, [node for _, _, node in self.survivors.values()]))
        while self.unresolved:
            alive = [node for node in self.unresolved[0][1] if node.references]
            if len(alive) > 1:
                break
            yield self._resolve(alive[0])

    def _resolve(self, node: _Node) -> tuple[str, str, object]:
        node.parent = None
        return node.edits, node.before, self.unresolved.popleft()[0]

    def finish(self) -> Iterator[tuple[str, str, object]]:
        """What was unresolved, and insertions at the end; these come with ``None``."""
        end = {NOTHING: "", ASSISTANT: "", USER: INSERT, SYSTEM: INSERT * 2}
        _, _, edits, node = min(
            ((cost + len(end[last]) * COST[INSERT], rank, end[last], node) for last, (cost, rank, node) in self.survivors.items()), key=lambda x: x[:3]
        )
        path, last = [], node.last
        while len(path) < len(self.unresolved):
            path.append(node)
            node = node.parent
        for node in reversed(path):
            yield self._resolve(node)
        if edits:
            yield edits, last, None


def _fault(text: str, again: bool) -> str | None:
    text = text.rstrip(SPACE)
    return "blank" if not text else "duplicate" if again else None if text[-1] in ".!?" else "truncated"


class _Writer:
    """Gathers rows and gives them as batches of bounded size."""

    def __init__(self, schema: pa.Schema, rows: int = 2000, size: int = 1 << 20):
        self.schema, self.most, self.size = schema, rows, size
        self.rows: list[tuple] = []
        self.held = 0

    def add(self, row: tuple, size: int = 0) -> Iterator[pa.RecordBatch]:
        self.rows.append(row)
        self.held += size
        if len(self.rows) >= self.most or self.held >= self.size:
            yield self.flush()

    def flush(self) -> pa.RecordBatch:
        columns = zip(*self.rows) if self.rows else [()] * len(self.schema)
        batch = pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, self.schema)], schema=self.schema)
        self.rows, self.held = [], 0
        return batch


def repair_conversations(messages: DataFrame) -> DataFrame:
    """The edits that make each conversation of ``messages (conv_id, turn, role, text)`` well-formed.

    A repaired conversation is empty, or has an optional system message and then pairs of user and
    assistant; roles count by their first letter.  Faults are blank texts, duplicates (role and
    text were there before) and truncated texts (no ``.``, ``!`` or ``?`` at the end).  Blank and
    duplicate messages are deleted.  Of the cheapest repairs by ``COST``, the one whose edits come
    first in ASCII order is taken.

    One row per message and insertion: ``conv_id, position, edit, cost, fault, turn, old_role,
    role, text``; an insertion has no turn and no old role.  Messages go by turn, nulls first, then
    by role and text.  Null roles and texts count as empty; repeated rows are duplicates, other
    columns are ignored, and no messages give no rows.  A conversation is read in one task, which
    holds only what is unresolved; its rows come in order, side by side.
    """
    turn = F.asc_nulls_first("turn")
    same = Window.partitionBy("conv_id", "role", "digest").orderBy(turn)
    rows = messages.select("conv_id", "turn", *(F.coalesce(c, F.lit("")).alias(c) for c in ("role", "text"))).repartition("conv_id")
    seen = rows.withColumn("digest", F.md5("text")).withColumn("again", F.row_number().over(same) > 1).drop("digest")
    ordered = seen.sortWithinPartitions("conv_id", turn, "role", "text", "again")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, repair, position, out = None, None, 0, None

        def write(resolved: Iterator[tuple]) -> Iterator[pa.RecordBatch]:
            nonlocal position
            for edits, last, message in resolved:
                for edit in edits:
                    turn, old, text, fault = message if edit != INSERT else (None, None, "", None)
                    role = ROLES[next_role(last)] if edit in (INSERT, REROLE) else old
                    cost = COST[edit] + (TRUNCATED_COST if fault == "truncated" and edit != DELETE else 0)
                    yield from out.add((conversation, position, edit, cost, fault, turn, old, role, text), len(text))
                    position += 1
                    last = last if edit == DELETE else role[:1]

        for batch in batches:
            if out is None:
                ids, turns = batch.schema.field("conv_id").type, batch.schema.field("turn").type
                kinds = [ids, pa.int64(), pa.string(), pa.int32(), pa.string(), turns, pa.string(), pa.string(), pa.string()]
                out = _Writer(pa.schema(list(zip(EDIT_COLUMNS, kinds))))
            for conv_id, turn, role, text, again in zip(*(c.to_pylist() for c in batch.columns)):
                if repair is None or conv_id != conversation:
                    if repair is not None:
                        yield from write(repair.finish())
                    conversation, repair, position = conv_id, CheapestRepair(), 0
                fault = _fault(text, again)
                yield from write(repair.add((turn, role, text, fault), role, fault))
        if repair is not None:
            yield from write(repair.finish())
            yield out.flush()

    ids, turns = (messages.schema[c].dataType.simpleString() for c in ("conv_id", "turn"))
    kinds = [ids, "long", "string", "int", "string", turns, "string", "string", "string"]
    return ordered.mapInArrow(run, ", ".join(map(" ".join, zip(EDIT_COLUMNS, kinds))))


EDIT_COLUMNS = ["conv_id", "position", "edit", "cost", "fault", "turn", "old_role", "role", "text"]


class _Report:
    """Adds up the edits of one conversation."""

    def __init__(self) -> None:
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.first = self.turn = self.role = None
        self.turns = self.illegal = self.cost = self.messages = 0
        self.audit: list[str] = []
        self.digest = hashlib.sha256()

    def add(self, edit: str, cost: int, fault: str | None, turn: int | None, old_role: str | None, role: str, text: str) -> None:
        self.audit.append(edit)
        self.cost += cost
        if fault:
            self.faults[fault] += 1
        if edit != INSERT:
            if turn is not None and turn != self.turn:
                self.first = turn if self.first is None else self.first
                self.turn, self.turns = turn, self.turns + 1
            self.illegal += self.role is not None and self.role + old_role[:1] not in ("su", "ua", "au")
            self.role = old_role[:1]
        if edit != DELETE:
            self.digest.update(f"{chr(10) if self.messages else ''}{role}:{text}".encode())
            self.messages += 1

    def row(self) -> tuple:
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        return (gaps, *self.faults.values(), self.illegal, self.cost, self.messages, "".join(self.audit), self.digest.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation, straight from the rows of :func:`repair_conversations`.

    ``gaps`` counts the turn numbers missing between the first and the last, ``blank``,
    ``duplicate`` and ``truncated`` the messages by their first fault, ``illegal`` the neighbours
    whose roles may not follow each other.  Then come ``cost``, ``messages`` after the repair,
    ``audit`` (the edits in order) and ``repaired_sha256`` of the lines ``role:text``.
    """
    names = ["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost", "messages", "audit", "repaired_sha256"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conversation, report, out = None, None, None
        for batch in batches:
            out = out or _Writer(pa.schema(zip(names, [batch.schema.field("conv_id").type, *[pa.int64()] * 7, pa.string(), pa.string()])))
            for conv_id, _, *edit in zip(*(c.to_pylist() for c in batch.columns)):
                if report is None or conv_id != conversation:
                    if report is not None:
                        yield from out.add((conversation, *report.row()), len(report.audit))
                    conversation, report = conv_id, _Report()
                report.add(*edit)
        if report is not None:
            yield from out.add((conversation, *report.row()))
            yield out.flush()

    kind = edits.schema["conv_id"].dataType.simpleString()
    return edits.mapInArrow(run, f"conv_id {kind}, " + ", ".join(f"{n} long" for n in names[1:8]) + ", audit string, repaired_sha256 string")
