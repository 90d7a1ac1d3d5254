"""Repair of conversations so that their turns alternate, by a shortest path.

A conversation should hold an optional system turn, then pairs of a user's and
an assistant's turn. Editing it is a path through a lattice of nodes ``(rows
read, state)``: an arc keeps, re-labels or deletes the next row or inserts an
empty one, at a whole-number cost.

The path is found by auction. Every node has a price, at first a low one, and a
path grows from the start: it is extended to the neighbour that is cheapest in cost
plus price; where the last node's price is below that sum, the price is raised to
it and the path contracts by that node. When the path reaches the end, the prices
on it are exact. A cheapest path runs over tight arcs only, where the price
equals the cost plus the next price, so following the first tight arc by letter
gives the first of all cheapest edit lists.

Long conversations are solved in stretches of rows, the last first; a stretch
ends in the exact prices of the next one.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window as W

KEEP, RELABEL, DELETE, INSERT = "K", "R", "D", "I"
#: Costs of edits, and of leaving a row that breaks off.
COSTS = {KEEP: 0, RELABEL: 1, DELETE: 2, INSERT: 5}
BROKEN_OFF = 5
#: States: nothing yet, after the system turn, after a user's, after an assistant's. The first and last may end.
NOTHING, SYSTEM, USER, ASSISTANT = range(4)
ENDS = {NOTHING: 0, ASSISTANT: 0}
#: Rows that are solved together.
STRETCH = 16

#: A row in the lattice: the state that its role leads to (or none), and its first fault.
FAULTS = ("", "blank", "duplicate", "truncated")
NO_STATE = 4

RESULT = """conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, audit string,
repaired_sha256 string"""


def _next_turn(state: int) -> int:
    return ASSISTANT if state == USER else USER


def _may_follow(state: int, turn: int) -> bool:
    return turn == _next_turn(state) or turn == SYSTEM and state == NOTHING


class _Auction:
    """Exact prices and tight arcs for one stretch of rows that ends in given costs by state."""

    def __init__(self, rows: bytes, ends: dict[int, int]):
        self.rows, self.ends = rows, ends
        self.last = 4 * len(rows)
        self.goal = self.last + 4
        # No path to the end costs less than the cheapest end, so prices may start there.
        self.price = [min(ends.values())] * self.goal + [0]
        self.exact = [False] * self.goal + [True]
        self.known: dict[int, list[tuple[str, int, int]]] = {}

    def arcs(self, node: int) -> list[tuple[str, int, int]]:
        """``(letter, cost, next node)`` in order of the letters."""
        found = self.known.get(node)
        if found is None:
            read, state = divmod(node, 4)
            turn = _next_turn(state)
            found = [(INSERT, COSTS[INSERT], 4 * read + turn)]
            if node >= self.last:
                if state in self.ends:
                    found.append(("", self.ends[state], self.goal))
            else:
                fault, role = divmod(self.rows[read], 8)
                found.insert(0, (DELETE, COSTS[DELETE], node + 4))
                if FAULTS[fault] not in ("blank", "duplicate"):
                    more = BROKEN_OFF if fault else 0
                    if role < NO_STATE and _may_follow(state, role):
                        found.append((KEEP, COSTS[KEEP] + more, 4 * read + 4 + role))
                    if role != turn:
                        found.append((RELABEL, COSTS[RELABEL] + more, 4 * read + 4 + turn))
            self.known[node] = found
        return found

    def settle(self, start: int) -> int:
        """The exact price of a node: the least cost from there to the end."""
        path = [] if self.exact[start] else [start]
        price = self.price
        while path:
            node = path[-1]
            least, to = min((cost + price[to], to) for _, cost, to in self.arcs(node))
            if price[node] < least:
                price[node] = least
                if len(path) > 1:
                    path.pop()
            elif self.exact[to]:
                for node in path:
                    self.exact[node] = True
                break
            else:
                path.append(to)
        return price[start]

    def edits(self, state: int) -> tuple[str, int]:
        """The first by letters of all cheapest edit lists from a state, and the state at the stretch's end."""
        node, letters = state, []
        self.settle(node)
        while True:
            for letter, cost, to in self.arcs(node):
                # A price may still be too low; the arc is tight only if it stays so once settled.
                if self.price[node] == cost + self.price[to] and self.price[node] == cost + self.settle(to):
                    break
            if to == self.goal:
                return "".join(letters), node % 4
            letters.append(letter)
            node = to


def cheapest_edits(rows: bytes) -> tuple[int, str]:
    """Cost and letters of the cheapest edits of a conversation.

    A row is ``8 * fault + state``, with the place of its fault in ``FAULTS``. Of equally cheap lists the first by letters is given.
    """
    starts = range(0, max(1, len(rows)), STRETCH)
    ends = [ENDS]
    for start in reversed(starts):
        auction = _Auction(rows[start:start + STRETCH], ends[-1])
        ends.append({state: auction.settle(state) for state in range(4)})
    ends.pop()
    state, letters, cost = NOTHING, [], None
    for start in starts:
        auction = _Auction(rows[start:start + STRETCH], ends.pop())
        cost = auction.settle(state) if cost is None else cost
        part, state = auction.edits(state)
        letters.append(part)
    return cost, "".join(letters)


class _Conversation:
    """One conversation read twice in order: first what its rows are like, then their texts."""

    def __init__(self, conv_id: int):
        self.conv_id = conv_id
        self.rows = bytearray()
        self.counts = dict.fromkeys(FAULTS, 0)
        self.illegal = self.turns = 0
        self.before = self.first = self.last = None
        self.plan: Iterator[tuple[str, int]] | None = None
        self.text, self.empty = hashlib.sha256(), True

    def see(self, turn: int | None, role: str, fault: int) -> None:
        state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}.get(role[:1], NO_STATE)
        self.counts[FAULTS[fault]] += 1
        self.illegal += self.before is not None and self.before + role[:1] not in ("su", "ua", "au")
        self.before = role[:1]
        if turn is not None and turn != self.last:
            self.first = turn if self.first is None else self.first
            self.last = turn
            self.turns += 1
        self.rows.append(8 * fault + state)

    def edit(self) -> None:
        self.cost, self.audit = cheapest_edits(bytes(self.rows))
        self.plan, self.state = iter(self.audit), NOTHING

    def _write(self, role: str, text: str) -> None:
        self.text.update(f"{'' if self.empty else chr(10)}{role}:{text}".encode())
        self.empty = False

    def _fresh(self, text: str) -> None:
        self.state = _next_turn(self.state)
        self._write("user" if self.state == USER else "assistant", text)

    def read(self, role: str | None, text: str | None) -> None:
        """Write a row as the edits leave it, after what they insert before it; without a row, the last insertions."""
        for letter in self.plan:
            if letter == INSERT:
                self._fresh("")
                continue
            if letter == RELABEL:
                self._fresh(text)
            elif letter == KEEP:
                self.state = {"s": SYSTEM, "u": USER, "a": ASSISTANT}[role[0]]
                self._write(role, text)
            return

    def result(self) -> tuple:
        self.read(None, None)
        gaps = self.last - self.first + 1 - self.turns if self.turns else 0
        return (self.conv_id, gaps, self.counts["blank"], self.counts["duplicate"], self.counts["truncated"], self.illegal,
                self.cost, self.audit, self.text.hexdigest())


def _repair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    now: _Conversation | None = None
    names = [field.split()[0] for field in RESULT.replace("\n", " ").split(",")]

    def table(done: list[tuple]) -> pa.RecordBatch:
        return pa.RecordBatch.from_pydict({n: list(c) for n, c in zip(names, zip(*done, strict=True), strict=True)})

    done: list[tuple] = []
    for batch in batches:
        for conv_id, texts, turn, role, fault, text in zip(*(batch.column(c).to_pylist() for c in (
                "conv_id", "texts", "turn", "role", "fault", "text")), strict=True):
            if now is None or now.conv_id != conv_id or now.plan and not texts:
                if now:
                    done.append(now.result())
                now = _Conversation(conv_id)
            if not texts:
                now.see(turn, role, fault)
            else:
                if now.plan is None:
                    now.edit()
                now.read(role, text)
        if done:
            yield table(done)
            done = []
    if now:
        yield table([now.result()])


def repaired_conversations(turns: DataFrame) -> DataFrame:
    """Faults and cheapest repair of each conversation in ``turns`` (``conv_id, turn, role, text``).

    Rows are taken by turn, a NULL first, and those of one turn by role and a
    digest of the text. A row's first fault counts: ``blank`` (no character
    besides white space), ``duplicate`` (role and text seen earlier in the
    conversation) or ``truncated`` (does not end in ``.``, ``!`` or ``?``).
    ``gaps`` counts missing turn numbers, ``illegal`` neighbours whose roles
    cannot follow each other. ``audit`` has a letter per edit: keep, re-label,
    delete, insert; ``repaired_sha256`` is of the repaired ``role:text`` lines.
    A NULL role or text is empty; a role that begins with neither s, u nor a is
    never kept. Rows without a ``conv_id`` form one conversation.

    A conversation is read as a stream in one task, since its digest runs over
    all of its text; a task holds one byte for each of its rows.
    """
    space = r"[\\x20\\x09-\\x0D]"
    rows = turns.select("conv_id", F.col("turn").cast("long").alias("turn"), F.coalesce("role", F.lit("")).alias("role"),
                        F.coalesce("text", F.lit("")).alias("text")).withColumn("digest", F.sha2("text", 256))
    earlier = W.partitionBy("conv_id", "role", "digest").orderBy(F.asc_nulls_first("turn"))
    fault = F.expr(f"""CASE WHEN NOT text RLIKE '[^\\\\x20\\\\x09-\\\\x0D]' THEN 1 WHEN copy > 1 THEN 2
        WHEN NOT text RLIKE '[.!?]{space}*\\\\z' THEN 3 ELSE 0 END""")
    rows = rows.repartition("conv_id").withColumn("copy", F.row_number().over(earlier)).withColumn("fault", fault)
    # Each row comes twice, without its text first, so that the edits are known when the texts pass by.
    rows = rows.withColumn("texts", F.explode(F.array(F.lit(False), F.lit(True)))).withColumn(
        "text", F.when(F.col("texts"), F.col("text")))
    rows = rows.sortWithinPartitions("conv_id", "texts", F.asc_nulls_first("turn"), "role", "digest", "copy")
    return rows.select("conv_id", "texts", "turn", "role", "fault", "text").mapInArrow(_repair, RESULT)
