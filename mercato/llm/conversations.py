"""Repair of conversations whose turns are missing, repeated, cut short or out of order.

A repaired conversation is empty, or an optional system turn and then user and
assistant turns in alternation. The cheapest edits that get there are found row
by row: for each role that may come next, only the best list of edits is kept.
The lists share their beginnings as linked nodes, so a row adds a few nodes and
copies nothing. Of equally cheap lists the one whose initials come first in ASCII
wins. Nodes know their ancestors 1, 2, 4, ... steps back and a hash of all edits
so far, so the first difference of two long lists is found in a few jumps.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import batched, groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

KEEP, REROLE, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, REROLE: 2, DELETE: 3, INSERT: 2}
TRUNCATED_COST = 1
SPACES = " \t\n\v\f\r"
ROLES = {"u": "user", "a": "assistant"}
#: What may come next: anything at the START, a user after a SYSTEM or an ASSISTANT turn, an assistant after a USER turn.
START, SYSTEM, USER, ASSISTANT = range(4)
NEXT = {START: {"s": SYSTEM, "u": USER}, SYSTEM: {"u": USER}, USER: {"a": ASSISTANT}, ASSISTANT: {"u": USER}}
#: What parts a turn from those before it in the repaired text.
BEGIN = {START: "", SYSTEM: "\n", USER: "\n", ASSISTANT: "\n"}
HASH_PRIME, HASH_BASE = (1 << 61) - 1, 1_000_003
#: Rows that are turned into Python values, and results that are sent on, at a time.
ROWS = 256
AUDITS = pa.schema([(name, pa.int64()) for name in
                    ("conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])
TURNS = pa.schema([("conv_id", pa.int64()), ("position", pa.int64()), ("edit", pa.string()), ("role", pa.string()),
                   ("text", pa.string())])


class Edits:
    """A list of edits, held as its last edit and its ancestors 1, 2, 4, ... edits back."""

    __slots__ = ("edit", "length", "hash", "back")

    def __init__(self, before: Edits | None = None, edit: str = ""):
        self.edit = edit
        self.length = before.length + 1 if before else 0
        self.hash = (before.hash * HASH_BASE + ord(edit)) % HASH_PRIME if before else 0
        back = [before] if before else []
        while back and len(back) <= len(back[-1].back):
            back.append(back[-1].back[len(back) - 1])
        self.back = tuple(back)

    def __str__(self) -> str:
        edits, node = [], self
        while node.back:
            edits.append(node.edit)
            node = node.back[0]
        return "".join(reversed(edits))

    def first(self, length: int) -> Edits:
        """The list of the first ``length`` edits."""
        node = self
        while node.length > length:
            node = node.back[(node.length - length).bit_length() - 1]
        return node

    def __lt__(self, other: Edits) -> bool:
        """Whether the initials come first in ASCII; a beginning comes before the whole."""
        a, b = self.first(other.length), other.first(self.length)
        if a.hash == b.hash:
            if a is not b and str(a) != str(b):  # a collision of hashes
                return str(self) < str(other)
            return self.length < other.length
        for step in reversed(range(len(a.back))):
            if step < len(a.back) and a.back[step].hash != b.back[step].hash:
                a, b = a.back[step], b.back[step]
        before_a, before_b = a.back[0], b.back[0]
        if before_a is not before_b and str(before_a) != str(before_b):
            return str(self) < str(other)
        return a.edit < b.edit


class Repair:
    """The best repair so far for each role that the last turn may have: cost, edits and digest of the turns."""

    def __init__(self):
        self.best = {START: (0, Edits(), hashlib.sha256())}
        self._insert()

    @staticmethod
    def _offer(best: dict, state: int, cost: int, edits: Edits, edit: str, digest, turn: str | None) -> None:
        have = best.get(state)
        if have and have[0] < cost:
            return
        edits = Edits(edits, edit)
        if not have or cost < have[0] or edits < have[1]:
            best[state] = (cost, edits, (digest, turn))

    @staticmethod
    def _digests(best: dict) -> dict:
        """Put digests in place of (earlier digest, added turn)."""
        done = {}
        for state, (cost, edits, digest) in best.items():
            if isinstance(digest, tuple):
                digest, turn = digest
                if turn is not None:
                    digest = digest.copy()
                    digest.update(turn.encode("utf-8", "surrogatepass"))
            done[state] = (cost, edits, digest)
        return done

    def _insert(self) -> None:
        """Offer an empty turn after each state. Two in a row at most can pay: more would lead back."""
        for initial, after in (("u", (START, SYSTEM, ASSISTANT)), ("a", (USER,))):
            best = dict(self.best)
            for state in after:
                if state in self.best:
                    cost, edits, digest = self.best[state]
                    self._offer(best, NEXT[state][initial], cost + COSTS[INSERT], edits, INSERT, digest,
                                f"{BEGIN[state]}{ROLES[initial]}:")
            self.best = self._digests(best)

    def add(self, role: str, text: str, fault: str | None) -> None:
        """Take in the next turn with its fault, if it has one."""
        best: dict = {}
        extra = TRUNCATED_COST if fault == "truncated" else 0
        for state, (cost, edits, digest) in self.best.items():
            self._offer(best, state, cost + COSTS[DELETE], edits, DELETE, digest, None)
            if fault in ("blank", "duplicate"):
                continue
            for initial, after in NEXT[state].items():
                if role[:1] == initial:
                    self._offer(best, after, cost + COSTS[KEEP] + extra, edits, KEEP, digest,
                                f"{BEGIN[state]}{role}:{text}")
                if initial in ROLES:
                    self._offer(best, after, cost + COSTS[REROLE] + extra, edits, REROLE, digest,
                                f"{BEGIN[state]}{ROLES[initial]}:{text}")
        self.best = self._digests(best)
        self._insert()

    def result(self) -> tuple[int, str, str]:
        """Cost, initials of the edits and digest of the cheapest whole repair."""
        cost, edits, digest = min(self.best[s] for s in (START, ASSISTANT) if s in self.best)
        return cost, str(edits), digest.hexdigest()


def audit(turns: Iterator[tuple]) -> tuple:
    """Faults and cheapest repair of one conversation, from its (turn, role, text) in order: AUDITS but conv_id."""
    repair, seen, before = Repair(), set(), None
    counts = {"blank": 0, "duplicate": 0, "truncated": 0, "illegal": 0}
    numbers = low = high = None
    for turn, role, text in turns:
        if turn is not None and turn != high:  # in order, so equal numbers follow each other
            numbers, low, high = (numbers or 0) + 1, turn if low is None else low, turn
        words = text.rstrip(SPACES)
        said = hashlib.sha256(f"{len(role)}:{role}{text}".encode("utf-8", "surrogatepass")).digest()
        fault = ("blank" if not words else "duplicate" if said in seen
                 else "truncated" if words[-1] not in ".!?" else None)
        seen.add(said)
        if fault:
            counts[fault] += 1
        if before is not None and before + role[:1] not in ("su", "ua", "au"):
            counts["illegal"] += 1
        before = role[:1]
        repair.add(role, text, fault)
    gaps = high - low + 1 - numbers if numbers else 0
    return gaps, *counts.values(), *repair.result()


def repaired(edits: str, turns: Iterator[tuple]) -> Iterator[tuple]:
    """Apply a list of edits to the (role, text) of one conversation: edit, role and text of each turn that stays."""
    state = START
    for edit in edits:
        role, text = ("", "") if edit == INSERT else next(turns)
        if edit == DELETE:
            continue
        if edit != KEEP:
            role = ROLES["a" if state == USER else "u"]
        state = NEXT[state][role[:1]]
        yield edit, role, text


def _turns(turns: DataFrame) -> DataFrame:
    """Turns with nulls in role and text read as empty."""
    return turns.select(F.col("conv_id").cast("long").alias("conv_id"), F.col("turn").cast("long").alias("turn"),
                        F.coalesce("role", F.lit("")).alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def _in_order(turns: DataFrame) -> DataFrame:
    """Rows dealt out by conversation, each with its turns in order."""
    return turns.repartition("conv_id").sortWithinPartitions("conv_id", F.asc_nulls_first("turn"), "role", "text")


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """Id and rows of one conversation after the other, a few rows at a time."""
    rows = (row for batch in batches for start in range(0, len(batch), ROWS)
            for row in zip(*(column.to_pylist() for column in batch.slice(start, ROWS).columns)))
    return groupby(rows, key=itemgetter(0))


def _in_batches(rows: Iterator[tuple], schema: pa.Schema) -> Iterator[pa.RecordBatch]:
    for some in batched(rows, ROWS):
        yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*some), schema.types)], schema=schema)


def audit_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of every conversation in ``turns`` (conv_id, turn, role, text).

    One row per conv_id: ``gaps`` counts missing turn numbers; ``blank``,
    ``duplicate`` and ``truncated`` count turns by their first fault; ``illegal``
    counts neighbours whose roles cannot follow each other; ``cost`` and
    ``audit`` are the cost and the initials of the edits (Keep, Rerole, Delete,
    Insert); ``repaired_sha256`` is the digest of the repaired ``role:text``
    lines. Turns without a number come first, equal numbers are ordered by role
    and text; null roles and texts read as empty, and rows without a conv_id form
    one conversation. A conversation streams through one task: its texts are not
    held, only a digest and a few nodes per turn.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _in_batches(((conv_id, *audit(row[1:] for row in rows)) for conv_id, rows in _conversations(batches)),
                           AUDITS)

    return _in_order(_turns(turns)).mapInArrow(run, from_arrow_schema(AUDITS))


def repair_conversations(turns: DataFrame, audits: DataFrame) -> DataFrame:
    """The turns left after the repairs that ``audit_conversations`` found for the same ``turns``.

    One row per turn: conv_id, position (from 0), edit (K, R or I), role and text.
    """

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        def stay() -> Iterator[tuple]:
            for conv_id, rows in _conversations(batches):
                edits = next(rows)[3]
                for position, turn in enumerate(repaired(edits, (row[2:4] for row in rows))):
                    yield conv_id, position, *turn

        return _in_batches(stay(), TURNS)

    lists = audits.select("conv_id", F.lit(None).cast("long").alias("turn"), F.lit("").alias("role"),
                          F.col("audit").alias("text"), F.lit(0).alias("kind"))
    both = lists.union(_turns(turns).withColumn("kind", F.lit(1)))
    return (both.repartition("conv_id")
            .sortWithinPartitions("conv_id", "kind", F.asc_nulls_first("turn"), "role", "text")
            .mapInArrow(run, from_arrow_schema(TURNS)))
