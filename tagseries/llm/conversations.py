"""Repair of conversations whose turns don't alternate.

Turns are kept, given another role or deleted, and empty turns are inserted, at the
least total cost, so that a conversation is nothing or an optional system turn and
then pairs of user and assistant. That is a shortest path through four states,
found by parallel Viterbi decoding. Long conversations are cut into parts that are
decoded apart. Each starts from every vector of later costs that can occur; after
a few turns most of these differ by constants only, and so does what follows from
them. A pass over the parts' ends then gives each part its true vector and state.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tagseries.llm.tables import written

# Costs of edits, by their initials: delete, insert, keep, change the role. A turn
# that breaks off costs more unless it is deleted.
DELETE, INSERT, KEEP, REROLE, BROKEN_OFF = 2, 5, 0, 1, 5
PART = 4096
SPACES = " \t\n\x0b\x0c\r"

# States: nothing yet, after the system, after the user, after the assistant.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
_ROLES = {USER: "user", ASSISTANT: "assistant"}
_NEXT = (USER, USER, ASSISTANT, USER)
_KEPT = {"s": {NOTHING: SYSTEM}, "u": {NOTHING: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}, "o": {}}
_CLOSING = ("", "II", "I", "")

Costs = tuple[int, ...]


def _step(after: Costs, code: str) -> tuple[Costs, tuple[tuple[str, int], ...]]:
    """Costs from each state before a turn on, given those after it, up to a
    constant; and the turn's edits and next state, ties to the least initials.

    ``code`` is the initial of the turn's role (``o``: another), in upper case if
    the turn breaks off, or ``x`` if it must go.
    """
    extra = BROKEN_OFF if code.isupper() else 0
    ways: list[dict[str, tuple[int, int]]] = []
    for state in range(4):
        way = {"D": (DELETE + after[state], state)}
        if code != "x":
            way["R"] = REROLE + extra + after[_NEXT[state]], _NEXT[state]
            kept = _KEPT[code.lower()].get(state)
            if kept is not None:
                way["K"] = KEEP + extra + after[kept], kept
        ways.append(way)
    costs = [min(cost for cost, _ in way.values()) for way in ways]
    for _ in range(3):
        costs = [min(cost, INSERT + costs[_NEXT[state]]) for state, cost in enumerate(costs)]
    steps = []
    for state in range(4):
        edits = ""
        while not edits or edits[-1] == "I":
            best = [letter for letter, (cost, _) in ways[state].items() if cost == costs[state]]
            if INSERT + costs[_NEXT[state]] == costs[state]:
                best.append("I")
            edits += min(best)
            state = _NEXT[state] if edits[-1] == "I" else ways[state][edits[-1]][1]
        steps.append((edits, state))
    return tuple(cost - min(costs) for cost in costs), tuple(steps)


def _tables() -> tuple[dict[str, list[int]], dict[str, list]]:
    """Every vector of costs that can occur is a number, 0 that of the end. Per
    code, the vector before a turn and the edits, by the vector after it."""
    vectors = [tuple(INSERT * len(inserts) for inserts in _CLOSING)]
    before, steps = {code: [] for code in "xsuaoSUAO"}, {code: [] for code in "xsuaoSUAO"}
    for after in vectors:
        for code in before:
            costs, step = _step(after, code)
            if costs not in vectors:
                vectors.append(costs)
            before[code].append(vectors.index(costs))
            steps[code].append(step)
    return before, steps


_BEFORE, _STEPS = _tables()


def _vectors_before(codes: str) -> list[int]:
    """The vector before ``codes``, for each that can follow them. Runs that meet
    are followed once."""
    runs = list(range(len(_BEFORE["x"])))
    run_of = runs
    for code in reversed(codes):
        following = [_BEFORE[code][v] for v in runs]
        if len(set(following)) < len(runs):
            kept = sorted(set(following))
            run_of = [kept.index(following[r]) for r in run_of]
            following = kept
        runs = following
    return [runs[r] for r in run_of]


def _traced(codes: str, after: int, state: int) -> tuple[list[str], int]:
    """The edits of each turn and the last state, by the costs after ``codes``."""
    vectors = []
    for code in reversed(codes):
        vectors.append(after)
        after = _BEFORE[code][after]
    edits = []
    for code, vector in zip(codes, reversed(vectors)):
        edit, state = _STEPS[code][vector][state]
        edits.append(edit)
    return edits, state


def _states_after(codes: str, after: int) -> list[int]:
    return [_traced(codes, after, state)[1] for state in range(4)]


def _edits(codes: str, after: int, state: int, closes: bool) -> list[str]:
    """Each turn's edits; the last one's close the conversation if it ends there."""
    edits, state = _traced(codes, after, state)
    return [*edits[:-1], edits[-1] + (_CLOSING[state] if closes else "")]


def _ordered(turns: DataFrame) -> DataFrame:
    """``turns`` numbered in order (``place``), with their faults. Equal rows are
    told apart by a number, so that any number of them can be spread."""
    stripped = F.rtrim("text", F.lit(SPACES))
    rows = turns.select(
        "conv_id",
        F.coalesce(F.concat(F.lit("="), F.col("conv_id").cast("string")), F.lit("")).alias("conv"),
        F.col("turn").cast("long").alias("turn"),
        *[F.coalesce(F.col(c).cast("string"), F.lit(" ")).alias(c) for c in ("role", "text")],
    ).withColumns({"hash": F.unhex(F.md5("text")), "blank": stripped == "", "broken": ~F.right(stripped, F.lit(1)).isin(".", "!", "?")})
    keys = "conv", F.col("turn").asc_nulls_first(), "role", F.left("text", F.lit(50)), "hash", F.monotonically_increasing_id()
    return written(rows.orderBy(*keys).withColumn("place", F.monotonically_increasing_id()), "ordered-turns")


def _fault(first: Column) -> Column:
    later = F.coalesce(F.col("place") > first, F.lit(False))
    return F.when(F.col("blank"), "blank").when(later, "duplicate").when(F.col("broken"), "truncated")


def _chained(maps: DataFrame, start: int, backwards: bool) -> DataFrame:
    """What each part of a conversation starts from: ``start``, then what the
    part before it (or after it) maps that to. One row per PART turns."""

    def chain(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv = value = None
        for batch in batches:
            starts = []
            for own, to in zip(batch["conv"].to_pylist(), batch["to"].to_pylist()):
                value = value if own == conv else start
                conv = own
                starts.append(value)
                value = to[value]
            yield pa.RecordBatch.from_arrays([batch["conv"], batch["part"], pa.array(starts, pa.int32())], ["conv", "part", "start"])

    order = F.desc("part") if backwards else F.asc("part")
    return maps.repartition("conv").sortWithinPartitions("conv", order).mapInArrow(chain, "conv string, part long, start int")


def _decoded(parts: DataFrame, inputs: Sequence[str], element: str, result: Callable[..., list]) -> DataFrame:
    """``parts`` with the list ``to``, the ``result`` of their columns ``inputs``,
    in place of these."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [result(*row) for row in zip(*[batch[c].to_pylist() for c in inputs])]
            yield pa.RecordBatch.from_arrays([*[batch[c] for c in names], pa.array(found, pa.list_(kind))], [*names, "to"])

    names = [c for c in parts.columns if c not in inputs]
    kind = pa.string() if element == "string" else pa.int32()
    fields = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in parts.schema if f.name in names)
    return parts.mapInArrow(run, f"{fields}, to array<{element}>")


def repair_turns(turns: DataFrame) -> DataFrame:
    """The least costly edits of every turn of ``turns`` (``conv_id``, ``turn``,
    ``role``, ``text``; other columns are left out).

    Returns one row per turn: ``conv_id``, ``place`` (a number that rises in order),
    ``turn``, ``role``, ``text``, ``fault`` (``blank``, ``duplicate`` for a role and
    text seen earlier in the conversation, ``truncated`` for a text that doesn't end
    in ``.``, ``!`` or ``?``, or NULL) and ``edits``, the initials of its edits:
    inserted turns before it, then Keep, Rerole or Delete, then, on the last turn,
    inserts that close the conversation. Of equally cheap repairs, the one whose
    initials come first is taken.

    Turns are ordered by ``turn``, NULL first, ties by role and text. NULL roles and
    texts are one space. Rows without ``conv_id`` are one conversation. An empty
    table gives no rows.
    """
    ordered = _ordered(turns).withColumn("part", F.floor(F.col("place") / PART))
    said = ordered.where(~F.col("blank")).groupBy("conv", "role", "hash")
    said = said.agg(F.min("place").alias("first"), F.count("*").alias("times")).where("times > 1").drop("times")
    lean = ordered.select("conv", "part", "place", "role", "hash", "blank", "broken").join(said, ["conv", "role", "hash"], "left")
    lean = lean.withColumn("fault", _fault(F.col("first")))
    initial = F.left("role", F.lit(1))
    initial = F.when(initial.isin("s", "u", "a"), initial).otherwise("o")
    code = F.when(F.col("fault").isin("blank", "duplicate"), "x").when(F.col("fault") == "truncated", F.upper(initial)).otherwise(initial)
    rows = F.array_sort(F.collect_list(F.struct("place", code.alias("code"), "fault")))
    parts = lean.groupBy("conv", "part").agg(rows.alias("rows")).withColumn("codes", F.array_join("rows.code", ""))
    parts = written(parts.withColumn("rows", F.expr("transform(rows, r -> struct(r.place, r.fault))")), "conversation-parts")

    # Few conversations have more than one part; only these must be joined up.
    ends = ordered.groupBy("conv").agg(F.min("part").alias("first"), F.max("part").alias("last")).where("first < last")
    cut = written(parts.select("conv", "part", "codes").join(ends, "conv"), "cut-conversations")
    maps = _decoded(cut.select("conv", "part", "codes"), ["codes"], "int", _vectors_before)
    cut = cut.join(_chained(maps, 0, True).withColumnRenamed("start", "after"), ["conv", "part"])
    cut = written(cut, "costs-after-parts")
    maps = _decoded(cut.select("conv", "part", "codes", "after"), ["codes", "after"], "int", _states_after)
    cut = cut.join(_chained(maps, NOTHING, False).withColumnRenamed("start", "state"), ["conv", "part"])
    cut = cut.select("conv", "part", "after", "state", (F.col("part") == F.col("last")).alias("closes"))

    known = [F.coalesce(c, F.lit(v)).alias(c) for c, v in (("after", 0), ("state", NOTHING), ("closes", True))]
    parts = parts.join(cut, ["conv", "part"], "left").select("rows", "codes", *known)
    found = _decoded(parts, ["codes", "after", "state", "closes"], "string", _edits).select(F.explode(F.arrays_zip("rows", "to")).alias("r"))
    found = found.select("r.rows.place", "r.rows.fault", F.col("r.to").alias("edits"))
    return ordered.select("conv_id", "place", "turn", "role", "text").join(found, "place")


class _Report:
    """What is known of a conversation after some of its turns."""

    def __init__(self, conv_id):
        self.conv_id, self.edits, self.state, self.hash, self.lines = conv_id, [], NOTHING, sha256(), 0
        self.turns, self.first, self.turn, self.initial, self.illegal = 0, None, None, None, 0
        self.faults = {"blank": 0, "duplicate": 0, "truncated": 0}
        self.broken = 0

    def add(self, turn: int | None, role: str, text: str, fault: str | None, edits: str) -> None:
        if turn is not None and turn != self.turn:
            self.turns, self.turn = self.turns + 1, turn
            self.first = turn if self.first is None else self.first
        if self.initial is not None:
            self.illegal += self.initial + role[:1] not in ("su", "ua", "au")
        self.initial = role[:1]
        if fault:
            self.faults[fault] += 1
            self.broken += fault == "truncated" and "D" not in edits
        self.edits.append(edits)
        for edit in edits:
            if edit == "K":
                self.state = _KEPT[role[0]][self.state]
            elif edit != "D":
                self.state = _NEXT[self.state]
                role = _ROLES[self.state] if edit == "R" else role
            if edit != "D":
                line = f"{_ROLES[self.state]}:" if edit == "I" else f"{role}:{text}"
                self.hash.update((("\n" if self.lines else "") + line).encode())
                self.lines += 1

    def row(self) -> tuple:
        audit = "".join(self.edits)
        gaps = self.turn - self.first + 1 - self.turns if self.turns else 0
        cost = DELETE * audit.count("D") + INSERT * audit.count("I") + REROLE * audit.count("R") + BROKEN_OFF * self.broken
        return self.conv_id, min(gaps, 2**63 - 1), *self.faults.values(), self.illegal, cost, audit, self.hash.hexdigest()


COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")


def conversation_reports(repaired: DataFrame) -> DataFrame:
    """One row per conversation of ``repair_turns``: ``conv_id``, ``gaps`` (turn
    numbers missing between the first and the last), how many turns have each fault,
    ``illegal`` (neighbours whose roles can't follow each other), the repair's
    ``cost``, ``audit`` (the initials of all edits) and ``repaired_sha256`` of the
    repaired ``role:text`` lines.

    A hash needs all of a conversation's text in order, so each is read as a stream
    by one task, which keeps no more of it than the audit.
    """
    id_type = repaired.schema["conv_id"].dataType

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, schema = None, None
        for batch in batches:
            done: list[Sequence] = []
            schema = pa.schema([("conv_id", batch["conv_id"].type), *[(c, pa.int64()) for c in COUNTS], ("audit", pa.string()), ("repaired_sha256", pa.string())])
            for conv_id, *turn in zip(*[batch[c].to_pylist() for c in ("conv_id", "turn", "role", "text", "fault", "edits")]):
                if now is None or now.conv_id != conv_id:
                    done += [now.row()] if now else []
                    now = _Report(conv_id)
                now.add(*turn)
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*done), schema)], schema=schema) if done else pa.RecordBatch.from_pylist([], schema)
        if now:
            yield pa.RecordBatch.from_arrays([pa.array([c], f.type) for c, f in zip(now.row(), schema)], schema=schema)

    out = f"conv_id {id_type.simpleString()}, " + ", ".join(f"{c} long" for c in COUNTS) + ", audit string, repaired_sha256 string"
    return repaired.repartition("conv_id").sortWithinPartitions("conv_id", "place").mapInArrow(report, out)
