"""Repair of conversations whose turns do not alternate, repeat themselves or break off.

The cheapest edits are found by dynamic programming over four states: what the
repaired conversation ends with so far. Equal consecutive rows form a run, and
a run of any length is crossed in a few steps by the powers of its min-plus
transition, which are kept. Unrolling the choices then names the edit of each row.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from functools import lru_cache

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopledger.llm.common import partitions

KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5
BLANK_CHARS = " \t\n\x0b\f\r"
FAULTS = ("", "blank", "duplicate", "truncated")
#: The last role so far: none, system, user or assistant. A conversation may end at the first and the last.
NONE, SYSTEM, USER, ASSISTANT = range(4)
AFTER = {"s": {NONE: SYSTEM}, "u": {NONE: USER, SYSTEM: USER, ASSISTANT: USER}, "a": {USER: ASSISTANT}}
#: The only role that can be put next, whatever the row says.
FITTING = (USER, USER, ASSISTANT, USER)
#: Cheapest way to end from each state, by inserting what is missing.
ENDING = (0, 2 * INSERT, INSERT, 0)

Costs = tuple[int, int, int, int]
Symbol = tuple[str, str]


def choices(symbol: Symbol, state: int) -> list[tuple[str, int, int]]:
    """What can be done with a row at ``state``: edit, cost and next state, in the order of the edits' letters."""
    role, fault = symbol
    found = [("D", DELETE, state)]
    if fault not in ("blank", "duplicate"):
        more = TRUNCATED if fault == "truncated" else 0
        if state in AFTER.get(role, ()):
            found.append(("K", KEEP + more, AFTER[role][state]))
        found.append(("R", REROLE + more, FITTING[state]))
    return found


@lru_cache(None)
def transition(symbol: Symbol, power: int) -> tuple[Costs, ...]:
    """Least cost from state to state over ``2 ** power`` equal rows, insertions before each row included."""
    if power:
        half = transition(symbol, power - 1)
        return tuple(tuple(min(a + half[m][t] for m, a in enumerate(row)) for t in range(4)) for row in half)
    table = []
    for start in range(4):
        best, state, spent = [float("inf")] * 4, start, 0
        for _ in range(4):
            for _, cost, after in choices(symbol, state):
                best[after] = min(best[after], spent + cost)
            state, spent = FITTING[state], spent + INSERT
        table.append(tuple(best))
    return tuple(table)


def before(table: tuple[Costs, ...], costs: Costs) -> Costs:
    """Least costs to the end from before some rows, given those from after them."""
    return tuple(min(a + b for a, b in zip(row, costs, strict=True)) for row in table)


def level(costs: Costs) -> Costs:
    """The costs without what they share; only few such tuples exist, so work on them can be kept."""
    return tuple(c - min(costs) for c in costs)


@lru_cache(100_000)
def earlier(symbol: Symbol, power: int, costs: Costs) -> Costs:
    """The levelled costs from before ``2 ** power`` equal rows."""
    return level(before(transition(symbol, power), costs))


@lru_cache(10_000)
def unroll(symbol: Symbol, power: int, state: int, costs: Costs) -> tuple[str, int]:
    """Letters of the cheapest edits of ``2 ** power`` equal rows, ties alphabetically least, and the state after them."""
    if power:
        first, middle = unroll(symbol, power - 1, state, earlier(symbol, power - 1, costs))
        second, last = unroll(symbol, power - 1, middle, costs)
        return first + second, last
    least, letters = before(transition(symbol, 0), costs), ""
    while True:
        options = {edit: (cost + costs[after], after) for edit, cost, after in choices(symbol, state)}
        options["I"] = (INSERT + least[FITTING[state]], FITTING[state])
        edit = min(e for e, (cost, _) in options.items() if cost == least[state])
        letters, state = letters + edit, options[edit][1]
        if edit != "I":
            return letters, state


def cheapest_edits(runs: list[tuple[Symbol, int]]) -> str:
    """Letters of the cheapest edits (Delete, Insert, Keep, Rerole) of a conversation given as runs of equal rows."""
    blocks = [(symbol, power) for symbol, n in runs for power in range(n.bit_length()) if n >> power & 1]
    costs, after = ENDING, []
    for symbol, power in reversed(blocks):
        after.append(costs)
        costs = earlier(symbol, power, costs)
    state, letters = NONE, []
    for symbol, power in blocks:
        text, state = unroll(symbol, power, state, after.pop())
        letters.append(text)
    while state not in (NONE, ASSISTANT):
        letters.append("I")
        state = FITTING[state]
    return "".join(letters)


class Conversation:
    """The rows of one conversation: first their symbols, from which the edits follow, then their texts."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.runs, self.seen, self.faults = conv_id, [], set(), bytearray()
        self.edits, self.at, self.row, self.state = None, 0, 0, NONE

    def learn(self, initial: str, fault: str, digest: bytes) -> None:
        if fault != "blank":
            fault = "duplicate" if digest in self.seen else fault
            self.seen.add(digest)
        self.faults.append(FAULTS.index(fault))
        symbol = ("" if fault in ("blank", "duplicate") else initial, fault)
        if self.runs and self.runs[-1][0] == symbol:
            self.runs[-1] = (symbol, self.runs[-1][1] + 1)
        else:
            self.runs.append((symbol, 1))

    def inserted(self) -> Iterator[tuple]:
        while self.edits[self.at:self.at + 1] == "I":
            self.at, self.state = self.at + 1, FITTING[self.state]
            yield self.conv_id, None, "I", INSERT, None, None, self.role(), ""

    def role(self) -> str:
        return "user" if self.state == USER else "assistant"

    def edit(self, turn: int | None, role: str, text: str) -> Iterator[tuple]:
        if self.edits is None:
            self.edits, self.seen = cheapest_edits(self.runs), None
        yield from self.inserted()
        edit, fault = self.edits[self.at], FAULTS[self.faults[self.row]]
        self.at, self.row = self.at + 1, self.row + 1
        more = TRUNCATED if fault == "truncated" else 0
        if edit == "D":
            yield self.conv_id, turn, "D", DELETE, fault, role, None, None
        elif edit == "K":
            self.state = AFTER[role[:1]][self.state]
            yield self.conv_id, turn, "K", KEEP + more, fault, role, role, text
        else:
            self.state = FITTING[self.state]
            yield self.conv_id, turn, "R", REROLE + more, fault, role, self.role(), text
        if self.row == len(self.faults):
            yield from self.inserted()


EDITS = pa.schema([("conv_id", pa.int64()), ("turn", pa.int64()), ("edit", pa.string()), ("cost", pa.int64()),
                   ("fault", pa.string()), ("old_role", pa.string()), ("role", pa.string()), ("text", pa.string())])
REPORT = pa.schema([("conv_id", pa.int64())] + [(k, pa.int64()) for k in ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")]
                   + [("audit", pa.string()), ("repaired_sha256", pa.string())])


def batch(rows: list, schema: pa.Schema) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(schema)
    return pa.RecordBatch.from_arrays([*map(pa.array, columns, schema.types)], schema=schema)


def repair_turns(messages: DataFrame) -> DataFrame:
    """The cheapest edits that make each conversation alternate between user and assistant, after a system turn at most.

    ``messages`` has conv_id, turn, role and text; further columns are left out.
    The result has a row for every edit: ``edit`` is K (keep), R (other role),
    D (delete) or I (insert an empty text), ``fault`` says what is wrong with
    the row, and ``role`` and ``text`` are what remains (null if deleted).
    Blank and repeated turns always go. Rows of a conversation follow one
    another in order within a partition: by turn, null turns first, equal turns
    by role. A null role or text counts as empty, a null conv_id as an id.

    Every row is sorted twice, first without its text. So the edits are known
    when the texts pass. Of the conversation at hand a task keeps a short record
    for each run of equal rows and a digest for each different row, but no texts.
    """
    last = F.right(F.rtrim("text", F.lit(BLANK_CHARS)), F.lit(1))
    fault = F.when(last == "", "blank").when(last.isin(".", "!", "?"), "").otherwise("truncated")
    rows = messages.select(F.col("conv_id").cast("long"), F.col("turn").cast("long"), F.coalesce("role", F.lit("")).alias("role"),
                           F.coalesce("text", F.lit("")).alias("text"))
    rows = rows.select("conv_id", "turn", "role", fault.alias("fault"), F.unhex(F.md5(F.concat(F.length("role"), F.lit(" "), "role", "text"))).alias("digest"),
                       F.explode(F.array(F.lit(None).cast("string"), "text")).alias("text"))

    def edits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for b in batches:
            done = []
            for conv, turn, role, fault, digest, text in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if now is None or now.conv_id != conv:
                    now = Conversation(conv)
                if text is None:
                    now.learn(role[:1], fault, digest)
                else:
                    done += now.edit(turn, role, text)
            yield batch(done, EDITS)

    return rows.repartition(partitions(messages.sparkSession), "conv_id") \
        .sortWithinPartitions("conv_id", F.col("text").isNotNull(), F.col("turn").asc_nulls_first(), "role", "digest") \
        .mapInArrow(edits, "conv_id long, turn long, edit string, cost long, fault string, old_role string, role string, text string")


class Summary:
    """What the edits of one conversation add up to."""

    def __init__(self, conv_id: int | None) -> None:
        self.conv_id, self.count, self.illegal, self.cost = conv_id, dict.fromkeys(FAULTS, 0), 0, 0
        self.first = self.turn = self.initial = None
        self.turns, self.audit, self.text, self.joint = 0, [], hashlib.sha256(), ""

    def add(self, turn: int | None, edit: str, cost: int, fault: str | None, old_role: str | None, role: str | None, text: str | None) -> None:
        self.audit.append(edit)
        self.cost += cost
        if edit != "I":
            self.count[fault] += 1
            self.illegal += self.initial is not None and self.initial + old_role[:1] not in ("su", "ua", "au")
            self.initial = old_role[:1]
        if turn is not None:
            self.first = turn if self.first is None else self.first
            self.turns += turn != self.turn
            self.turn = turn
        if edit != "D":
            self.text.update(f"{self.joint}{role}:{text}".encode())
            self.joint = "\n"

    def row(self) -> tuple:
        gaps = 0 if self.first is None else self.turn - self.first + 1 - self.turns
        return (self.conv_id, gaps, *(self.count[k] for k in FAULTS[1:]), self.illegal, self.cost, "".join(self.audit), self.text.hexdigest())


def repair_report(edits: DataFrame) -> DataFrame:
    """One row per conversation of :func:`repair_turns`, whose rows must come in the order that it gives them.

    ``gaps`` counts missing turn numbers, ``illegal`` neighbours that may not
    follow each other, both before the repair. ``audit`` has the letters of the
    edits, and ``repaired_sha256`` covers the remaining ``role:text`` lines.
    """
    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now = None
        for b in batches:
            done = []
            for conv, *edit in zip(*(c.to_pylist() for c in b.columns), strict=True):
                if now is None or now.conv_id != conv:
                    done += [now.row()] if now else []
                    now = Summary(conv)
                now.add(*edit)
            yield batch(done, REPORT)
        yield batch([now.row()] if now else [], REPORT)

    return edits.mapInArrow(rows, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, cost long, "
                            "audit string, repaired_sha256 string")
