"""Repair of conversation structure: turns that alternate, at the least cost of edits.

Roles have to follow a grammar: an optional system turn, then pairs of a user and an assistant turn.
A generalised LR parser reads the turns and, wherever the next one does not fit, follows every edit at
once: deleting it, giving it another role, inserting an empty turn before it. The stacks of all these
parses share their lower parts, and where two have the same top, the one with the lesser
(cost, audit) replaces the other, so a turn costs the same however long the conversation is.

The parser only sees a few bytes of every turn, and texts are rewritten as they stream by in order. So
a conversation may be of any length, and no task ever holds the texts of one.

Turns are taken in the order of ``turn`` (NULL first), equal ones by role and hash of the text. A NULL
role or text counts as one space. Turns that are equal in everything are duplicates of the first.
A turn whose role is empty fits nowhere unchanged. A NULL ``conv_id`` is a conversation of its own, and an
empty table has none. Other columns are not kept.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tessera.llm.arrays import slices
from tessera.sources.workspace import checkpoint_root

#: The parser's states: what it shifts in each. ``T`` stands for the pairs read so far.
SHIFTS = {0: {"s": 1, "u": 2}, 1: {"u": 2}, 2: {"a": 3}, 4: {"u": 5}, 5: {"a": 6}}
#: States that end a pair: how many symbols become one ``T``, which leads to state 4.
REDUCES = {3: 2, 6: 3}
#: States in which a conversation may end.
ACCEPTING = {0, 4}
NAMES = {"u": "user", "a": "assistant"}
FAULTS = ["", "blank", "duplicate", "truncated"]
BLANK = " \t\n\v\f\r"

REPORT = "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string"
TURN = "conv_id long, position long, edit string, role string, text string"


class Costs(NamedTuple):
    rerole: int = 1
    delete: int = 2
    insert: int = 5
    keep_truncated: int = 5


class Stack(NamedTuple):
    state: int
    below: Stack | None


class Parse(NamedTuple):
    """A way to read the turns so far; ``rank`` orders the audits of all ways kept."""

    cost: int
    rank: int
    stack: Stack
    audit: tuple  # linked pieces of the audit string, the last one first


def shift(stack: Stack, symbol: str) -> Stack | None:
    state = SHIFTS.get(stack.state, {}).get(symbol)
    if state is None:
        return None
    stack = Stack(state, stack)
    if state in REDUCES:
        for _ in range(REDUCES[state]):
            stack = stack.below
        stack = Stack(4, stack)
    return stack


def extended(audit: tuple, edits: str) -> tuple:
    below, piece = audit
    return (audit, edits) if len(piece) > 1000 else (below, piece + edits)


def spelled(audit: tuple | None) -> str:
    pieces = []
    while audit:
        audit, piece = audit
        pieces.append(piece)
    return "".join(reversed(pieces))


def with_inserts(parses: Iterable[Parse], costs: Costs) -> Iterator[tuple[int, int, str, Stack, tuple]]:
    """Every parse, also after inserting turns: cost, rank, inserts, stack and audit, the best of each top."""
    best: dict[int, tuple] = {}
    waiting = [(p.cost, p.rank, "", p.stack, p.audit) for p in parses]
    while waiting:
        found = waiting.pop()
        if found[3].state not in best or found[:3] < best[found[3].state][:3]:
            best[found[3].state] = found
            cost, rank, inserts, stack, audit = found
            waiting += [(cost + costs.insert, rank, inserts + "I", after, audit) for role in NAMES if (after := shift(stack, role))]
    yield from best.values()


class Parser:
    """Reads the turns of one conversation and finds its cheapest edits.

    Among edits of equal cost, the audit that is least in ASCII wins: D(elete), I(nsert), K(eep), R(erole).
    """

    def __init__(self, costs: Costs = Costs()):
        self.costs = costs
        self.parses = [Parse(0, 0, Stack(0, None), (None, ""))]

    def read(self, role: str, fault: str) -> None:
        """``role`` is the initial of the turn's role."""
        best: dict[int, tuple] = {}
        for cost, rank, inserts, stack, audit in with_inserts(self.parses, self.costs):
            ways = [(self.costs.delete, "D", stack)]
            if fault not in ("blank", "duplicate"):
                more = self.costs.keep_truncated if fault else 0
                ways.append((more, "K", shift(stack, role)))
                ways += [(more + self.costs.rerole, "R", shift(stack, other)) for other in NAMES if other != role]
            for more, edit, after in ways:
                way = (cost + more, rank, inserts + edit, after, audit)
                if after and (after.state not in best or way[:3] < best[after.state][:3]):
                    best[after.state] = way
        # no audit is the beginning of another one here, so later edits do not change their order
        ordered = sorted(best.values(), key=lambda way: way[1:3])
        self.parses = [Parse(cost, rank, stack, extended(audit, edits)) for rank, (cost, _, edits, stack, audit) in enumerate(ordered)]

    def result(self) -> tuple[int, str]:
        """Cost and audit of the best way that ends well."""
        ends = [x for x in with_inserts(self.parses, self.costs) if x[3].state in ACCEPTING]
        cost, _, inserts, _, audit = min(ends, key=lambda x: x[:3])
        return cost, spelled(audit) + inserts


class Conversation:
    """What is found out about one conversation while its turns go by."""

    def __init__(self, conv_id: int | None, costs: Costs):
        self.conv_id, self.parser = conv_id, Parser(costs)
        self.faults, self.illegal, self.before = [0] * len(FAULTS), 0, None
        self.first, self.last, self.turns = None, None, 0

    def read(self, turn: int | None, role: str, fault: int) -> None:
        if turn is not None and turn != self.last:
            self.first, self.last, self.turns = turn if self.first is None else self.first, turn, self.turns + 1
        self.faults[fault] += 1
        self.illegal += self.before is not None and self.before + role not in ("su", "ua", "au")
        self.before = role
        self.parser.read(role, FAULTS[fault])

    def row(self) -> dict:
        cost, audit = self.parser.result()
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return {"conv_id": self.conv_id, "gaps": gaps, **dict(zip(FAULTS[1:], self.faults[1:], strict=True)),
                "illegal": self.illegal, "cost": cost, "audit": audit}


def _prepared(turns: DataFrame) -> DataFrame:
    role, text = (F.coalesce(c, F.lit(" ")) for c in ("role", "text"))
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        role.alias("role"), text.alias("text"), F.unhex(F.md5(text.cast("binary"))).alias("text_hash"))


def repair_plans(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """For each conversation, missing turn numbers, faults, neighbours not allowed and the cheapest edits.

    ``turns`` has ``conv_id, turn, role, text``. Blank turns and duplicates of an earlier turn have to be
    deleted; turns that end without ``.``, ``!`` or ``?`` cost extra to keep.
    """
    last = F.right(F.rtrim("text", F.lit(BLANK)), F.lit(1))
    small = _prepared(turns).select(
        "conv_id", "turn", "role", "text_hash",
        F.when(last == "", 1).when(last.isin(".", "!", "?"), 0).otherwise(3).alias("fault")).repartition("conv_id")
    same = Window.partitionBy("conv_id", "role", "text_hash").orderBy(F.col("turn"))
    marked = small.withColumn("fault", F.when((F.col("fault") != 1) & (F.row_number().over(same) > 1), 2).otherwise(F.col("fault")))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = None
        for batch in batches:
            done = []
            for conv_id, turn, role, fault in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if found is None or conv_id != found.conv_id:
                    if found:
                        done.append(found.row())
                    found = Conversation(conv_id, costs)
                found.read(turn, role, fault)
            yield pa.RecordBatch.from_pylist(done, schema)
        if found:
            yield pa.RecordBatch.from_pylist([found.row()], schema)

    schema = pa.schema([("conv_id", pa.int64()), *((c, pa.int64()) for c in ("gaps", *FAULTS[1:], "illegal", "cost")), ("audit", pa.string())])
    ordered = marked.sortWithinPartitions("conv_id", "turn", "role", "text_hash")
    return ordered.select("conv_id", "turn", F.substring("role", 1, 1), "fault").mapInArrow(run, REPORT)


def repaired(turns: DataFrame, plans: DataFrame) -> DataFrame:
    """The turns of every conversation after its edits: ``conv_id, position, edit, role, text``.

    ``position`` counts from 1. The turns of a conversation are neighbours and in order.
    """
    audits = plans.select("conv_id", F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"),
                          F.lit(None).cast("string").alias("text"), F.lit(None).cast("binary").alias("text_hash"), F.lit(0).alias("kind"))
    both = _prepared(turns).withColumn("kind", F.lit(1)).unionByName(audits).repartition("conv_id")
    ordered = both.sortWithinPartitions("conv_id", "kind", "turn", "role", "text_hash").select("conv_id", "kind", "role", "text")

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def put(edit: str, role: str, text: str) -> None:
            nonlocal position, before
            position += 1
            if edit != "K":
                role = "assistant" if before.startswith("u") else "user"
            before = role
            out.append((now, position, edit, role, text))

        def inserts() -> None:
            nonlocal at
            while audit[at:at + 1] == "I":
                put("I", "", "")
                at += 1

        now, audit, at, position, before = None, "", 0, 0, ""
        for batch in slices(batches):
            out: list[tuple] = []
            for conv_id, kind, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if kind == 0:
                    now, audit, at, position, before = conv_id, role, 0, 0, ""
                else:
                    if audit[at] != "D":
                        put(audit[at], role, text)
                    at += 1
                inserts()
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*out, strict=True) if out else [[]] * 5, schema.types, strict=True)], schema=schema)

    schema = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()), ("text", pa.string())])
    return ordered.mapInArrow(run, TURN)


def digests(dialogues: DataFrame) -> DataFrame:
    """SHA-256 of the ``role:text`` lines of every conversation, as ``repaired`` returns them."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, digest = None, None
        for batch in slices(batches):
            done = []
            for conv_id, position, role, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if position == 1:
                    if digest:
                        done.append((now, digest.hexdigest()))
                    now, digest = conv_id, hashlib.sha256()
                digest.update(f"{'' if position == 1 else chr(10)}{role}:{text}".encode())
            yield pa.RecordBatch.from_arrays([pa.array([x[0] for x in done], pa.int64()), pa.array([x[1] for x in done], pa.string())], names=["conv_id", "sha256"])
        if digest:
            yield pa.RecordBatch.from_arrays([pa.array([now], pa.int64()), pa.array([digest.hexdigest()])], names=["conv_id", "sha256"])

    return dialogues.select("conv_id", "position", "role", "text").mapInArrow(run, "conv_id long, sha256 string")


def repair_report(turns: DataFrame, costs: Costs = Costs()) -> DataFrame:
    """``repair_plans`` and, as ``repaired_sha256``, the digest of what each conversation becomes."""
    checkpoint_root(turns.sparkSession)
    plans = repair_plans(turns, costs).checkpoint()
    found = digests(repaired(turns, plans)).withColumnRenamed("conv_id", "of")
    sha256 = F.coalesce("sha256", F.sha2(F.lit("").cast("binary"), 256))
    return plans.join(found, F.col("conv_id").eqNullSafe(F.col("of")), "left").select(*plans.columns, sha256.alias("repaired_sha256"))
