"""Repairs conversations so that user and assistant take turns, with the cheapest list of edits.

A repaired conversation is empty, or an optional system turn followed by user
and assistant turns in pairs. Every turn is kept, given another role or
deleted, and empty turns may be inserted. Dynamic programming over the turns keeps
the best list of edits for each state of the dialogue. These lists share
their beginnings as linked nodes. Of equally cheap ones the alphabetically
least wins: hashes of beginnings find the first edit in which two lists differ.

A conversation passes through one task as a stream. Edits on which all lists
agree are given out at once, so memory holds only what is still open. That is
little where roles change now and then; where one role speaks throughout, two ways to pair
the turns stay open to the end, at about 2 kB a turn.
"""

from __future__ import annotations

import hashlib
from collections import deque
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

KEEP, RENAME, DELETE, INSERT = "KRDI"
COSTS = {KEEP: 0, RENAME: 2, DELETE: 3, INSERT: 2}
# What a truncated turn adds to the cost unless it is deleted.
TRUNCATED_COST = 1
BLANK = " \t\n\v\f\r"

# What came last in the dialogue; it may end where nothing or an assistant did.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
# Open edits after which those that are agreed on are looked for.
OPEN_EDITS = 2_000
ROWS_A_BATCH, BYTES_A_BATCH = 1_000, 1 << 23


class Turn(NamedTuple):
    turn: int | None
    role: str
    text: str
    repeated: bool

    @property
    def fault(self) -> str | None:
        """The first fault that applies: no text, said before, or not ended."""
        said = self.text.rstrip(BLANK)
        if not said:
            return "blank"
        if self.repeated:
            return "duplicate"
        return None if said[-1] in ".!?" else "truncated"


class Edit(NamedTuple):
    """One edit; an inserted turn has no source, a deleted one no role."""

    letter: str
    source: Turn | None
    fault: str | None
    role: str | None


class EditLists:
    """Lists of edits that share their beginnings: each is the node of its last edit, 0 is the empty one."""

    PRIME, BASE = (1 << 61) - 1, 0x5DEECE66D1A2B3C7 % ((1 << 61) - 1)

    def __init__(self) -> None:
        self.letters, self.depths, self.hashes = [""], [0], [0]
        self.ancestors: list[list[int]] = [[]]  # 1, 2, 4, ... edits before

    def __len__(self) -> int:
        return len(self.letters)

    def extended(self, node: int, letter: str) -> int:
        self.letters.append(letter)
        self.depths.append(self.depths[node] + 1)
        self.hashes.append((self.hashes[node] * self.BASE + ord(letter)) % self.PRIME)
        above = [node]
        while len(self.ancestors[above[-1]]) >= len(above):
            above.append(self.ancestors[above[-1]][len(above) - 1])
        self.ancestors.append(above)
        return len(self.letters) - 1

    def cut(self, node: int, depth: int) -> int:
        """The first ``depth`` edits of a list."""
        while (extra := self.depths[node] - depth) > 0:
            node = self.ancestors[node][extra.bit_length() - 1]
        return node

    def comes_first(self, a: int, b: int) -> bool:
        """Whether list ``a`` is alphabetically less than list ``b``."""
        depth = min(self.depths[a], self.depths[b])
        x, y = self.cut(a, depth), self.cut(b, depth)
        if self.hashes[x] != self.hashes[y]:
            for step in reversed(range(depth.bit_length())):
                if step < len(self.ancestors[x]):
                    before = self.ancestors[x][step], self.ancestors[y][step]
                    if self.hashes[before[0]] != self.hashes[before[1]]:
                        x, y = before
            order = self.letters[x] < self.letters[y]
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        else:
            order = self.depths[a] < self.depths[b]
        # Equal hashes are not proof: compare the edits up to where the lists are one.
        while x != y:
            if self.letters[x] != self.letters[y]:
                order = self.letters[x] < self.letters[y]
            x, y = self.ancestors[x][0], self.ancestors[y][0]
        return order

    def shared(self, nodes: Iterable[int]) -> int:
        """The longest beginning that all the lists have in common as one node."""
        first, *others = nodes
        for other in others:
            depth = min(self.depths[first], self.depths[other])
            first, other = self.cut(first, depth), self.cut(other, depth)
            for step in reversed(range(depth.bit_length())):
                if step < len(self.ancestors[first]) and self.ancestors[first][step] != self.ancestors[other][step]:
                    first, other = self.ancestors[first][step], self.ancestors[other][step]
            if first != other:
                first = self.ancestors[first][0]
        return first

    def path(self, node: int, after: int = 0) -> list[int]:
        """The nodes of a list from behind its beginning ``after``, in order."""
        nodes = []
        while node != after:
            nodes.append(node)
            node = self.ancestors[node][0]
        return nodes[::-1]


def next_state(state: int, role: str) -> int | None:
    """The state after a turn of that role, or None where it may not come; only its first letter counts."""
    if role[:1] == "s":
        return SYSTEM if state == NOTHING else None
    if role[:1] == "u":
        return USER if state != USER else None
    return ASSISTANT if role[:1] == "a" and state == USER else None


def missing_role(state: int) -> str:
    return "assistant" if state == USER else "user"


class Repair:
    """The edits of one conversation whose turns arrive one by one."""

    def __init__(self, open_edits: int = OPEN_EDITS) -> None:
        self.lists = EditLists()
        self.best: dict[int, tuple[int, int]] = {NOTHING: (0, 0)}  # state -> cost and list
        self.waiting: deque[tuple[Turn, str | None]] = deque()
        self.state = NOTHING  # after the edits given out
        self.open_edits = self.limit = open_edits

    def add(self, turn: Turn) -> list[Edit]:
        """Take the next turn; returns the edits that no later turn can change."""
        fault = turn.fault
        self.waiting.append((turn, fault))
        before = self._with_inserts()
        offers = [(s, c + COSTS[DELETE], node, DELETE) for s, (c, node) in before.items()]
        if fault not in ("blank", "duplicate"):
            extra = TRUNCATED_COST if fault else 0
            for state, (cost, node) in before.items():
                kept = next_state(state, turn.role)
                if kept is not None:
                    offers.append((kept, cost + extra, node, KEEP))
                renamed = next_state(state, missing_role(state))
                offers.append((renamed, cost + extra + COSTS[RENAME], node, RENAME))
        self.best = self._cheapest(offers)
        self._drop_hopeless()
        if len(self.lists) < self.limit:
            return []
        return self._settle(self.lists.shared(node for _, node in self.best.values()))

    def finish(self) -> tuple[list[Edit], int]:
        """The remaining edits and the cost of all."""
        best = self._with_inserts()
        ends = [best[s] for s in (NOTHING, ASSISTANT) if s in best]
        cost, node = ends[0]
        for other_cost, other in ends[1:]:
            if other_cost < cost or other_cost == cost and self.lists.comes_first(other, node):
                cost, node = other_cost, other
        self.best = {NOTHING: (cost, node)}
        return self._settle(node), cost

    def _drop_hopeless(self) -> None:
        """Give up lists without a pair of turns where one that has pairs stays cheaper whatever follows.

        All that may still come can follow an assistant too, but for a system turn, which can be deleted instead.
        """
        if ASSISTANT in self.best:
            most = self.best[ASSISTANT][0]
            for state, ahead in ((NOTHING, COSTS[DELETE]), (SYSTEM, 0)):
                if state in self.best and self.best[state][0] > most + ahead:
                    del self.best[state]

    def _with_inserts(self) -> dict[int, tuple[int, int]]:
        best = self.best
        for reached in (USER, ASSISTANT):
            offers = [(s, c, node, None) for s, (c, node) in best.items()]
            offers += [
                (reached, c + COSTS[INSERT], node, INSERT)
                for s, (c, node) in best.items()
                if next_state(s, missing_role(s)) == reached
            ]
            best = self._cheapest(offers)
        return best

    def _cheapest(self, offers: list[tuple[int, int, int, str | None]]) -> dict[int, tuple[int, int]]:
        """For each state the cheapest list, of equally cheap ones the alphabetically least."""
        least: dict[int, int] = {}
        for state, cost, _, _ in offers:
            least[state] = min(cost, least.get(state, cost))
        best: dict[int, tuple[int, int]] = {}
        for state, cost, node, letter in offers:
            if cost == least[state]:
                if letter:
                    node = self.lists.extended(node, letter)
                if state not in best or self.lists.comes_first(node, best[state][1]):
                    best[state] = cost, node
        return best

    def _settle(self, agreed: int) -> list[Edit]:
        """Give out the edits up to ``agreed`` and keep only what lies behind it."""
        old, edits = self.lists, []
        for node in old.path(agreed):
            letter = old.letters[node]
            source, fault = (None, None) if letter == INSERT else self.waiting.popleft()
            role = None if letter == DELETE else source.role if letter == KEEP else missing_role(self.state)
            if role is not None:
                self.state = next_state(self.state, role)
            edits.append(Edit(letter, source, fault, role))
        self.lists, moved = EditLists(), {agreed: 0}
        for state, (cost, node) in self.best.items():
            for step in old.path(node, agreed):
                if step not in moved:
                    moved[step] = self.lists.extended(moved[old.ancestors[step][0]], old.letters[step])
            self.best[state] = cost, moved[node]
        self.limit = 2 * len(self.lists) + self.open_edits
        return edits


def _ordered(turns: DataFrame) -> DataFrame:
    """Each conversation's turns together and in order, marked where role and text came before."""
    said = Window.partitionBy("conv_id", "role", "text").orderBy(F.col("turn").asc_nulls_first())
    order = [F.col("conv_id"), F.col("turn").asc_nulls_first(), F.col("role"), F.col("text"), F.col("repeated")]
    return (
        turns.select("conv_id", "turn", *(F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")))
        .repartition("conv_id")
        .withColumn("repeated", F.row_number().over(said) > 1)
        .sortWithinPartitions(*order)
    )


def _conversations(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[object, Iterator[Turn]]]:
    """Each conversation's id with its turns; they must be used up before the next one is asked for."""
    rows = (
        row
        for batch in batches
        for start in range(0, batch.num_rows, 1000)
        for row in zip(*(c.to_pylist() for c in batch.slice(start, 1000).columns), strict=True)
    )
    ahead = next(rows, None)

    def turns(conv_id) -> Iterator[Turn]:
        nonlocal ahead
        while ahead is not None and ahead[0] == conv_id:
            turn = Turn(*ahead[1:])
            ahead = next(rows, None)
            yield turn

    while ahead is not None:
        yield ahead[0], turns(ahead[0])


def _as_batches(rows: Iterable[tuple], fields: T.StructType, text_at: int) -> Iterator[pa.RecordBatch]:
    from pyspark.sql.pandas.types import to_arrow_schema

    schema = to_arrow_schema(fields)

    def batch(part: list[tuple]) -> pa.RecordBatch:
        columns = zip(*part, strict=True)
        return pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    part, held = [], 0
    for row in rows:
        part.append(row)
        held += len(row[text_at] or "")
        if len(part) >= ROWS_A_BATCH or held >= BYTES_A_BATCH:
            yield batch(part)
            part, held = [], 0
    if part:
        yield batch(part)


def _with_id(turns: DataFrame, ddl: str) -> T.StructType:
    return T.StructType([T.StructField("conv_id", turns.schema["conv_id"].dataType), *T.StructType.fromDDL(ddl)])


def repair_conversations(turns: DataFrame) -> DataFrame:
    """One row per edit of each conversation in ``turns`` (conv_id, turn, role, text; others are ignored).

    ``place`` numbers a conversation's edits from 0. ``edit`` is K for a turn that is kept, R for one that gets
    another role, D for a deleted and I for an inserted one. ``fault`` is blank,
    duplicate, truncated or null. ``old_role`` is null for inserted turns, ``role`` for deleted ones.
    Turns are taken by number, nulls first, those of one number by role and text. A null
    role or text counts as one space, so that such a turn is renamed or deleted. Turns without an id form a conversation too.
    """
    fields = _with_id(turns, "place long, edit string, turn long, fault string, old_role string, role string, text string")

    def edits(batches):
        for conv_id, said in _conversations(batches):
            repair, place = Repair(), 0

            def rows(given: list[Edit]):
                nonlocal place
                for letter, source, fault, role in given:
                    source = source or Turn(None, None, "", False)
                    yield conv_id, place, letter, source.turn, fault, source.role, role, source.text
                    place += 1

            for turn in said:
                yield from rows(repair.add(turn))
            yield from rows(repair.finish()[0])

    return _ordered(turns).mapInArrow(lambda batches: _as_batches(edits(batches), fields, 7), fields)


def repair_reports(turns: DataFrame) -> DataFrame:
    """One row per conversation: its faults, and what :func:`repair_conversations` does to it.

    ``gaps`` counts the numbers missing between the least and greatest turn, ``illegal`` the neighbours whose roles
    may not follow each other. ``audit`` strings the edits together, ``cost`` is
    their price and ``repaired_sha256`` the hash of the repaired conversation, a line ``role:text`` for each turn.
    """
    counts = "gaps long, blank long, duplicate long, truncated long, illegal long, cost long"
    fields = _with_id(turns, f"{counts}, audit string, repaired_sha256 string")

    def reports(batches):
        for conv_id, said in _conversations(batches):
            repair, audit, digest, lines = Repair(), [], hashlib.sha256(), 0
            faults = {"blank": 0, "duplicate": 0, "truncated": 0}
            first = last = before = None
            numbers = illegal = 0

            def use(given: list[Edit]) -> None:
                nonlocal lines
                audit.append("".join(edit.letter for edit in given))
                for edit in given:
                    if edit.role is not None:
                        text = edit.source.text if edit.source else ""
                        digest.update(f"{chr(10) if lines else ''}{edit.role}:{text}".encode("utf-8", "surrogatepass"))
                        lines += 1

            for turn in said:
                if turn.turn is not None and turn.turn != last:
                    first, last = turn.turn if first is None else first, turn.turn
                    numbers += 1
                if turn.fault:
                    faults[turn.fault] += 1
                if before is not None and before + turn.role[:1] not in ("su", "ua", "au"):
                    illegal += 1
                before = turn.role[:1]
                use(repair.add(turn))
            edits, cost = repair.finish()
            use(edits)
            gaps = last - first + 1 - numbers if numbers else 0
            yield conv_id, gaps, *faults.values(), illegal, cost, "".join(audit), digest.hexdigest()

    return _ordered(turns).mapInArrow(lambda batches: _as_batches(reports(batches), fields, 7), fields)
