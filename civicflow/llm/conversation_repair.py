"""Cheapest repair of conversations in which messages are missing, doubled, cut off or under a wrong role.

A sound conversation is empty, or one system message at most and then user and
assistant in turns. Messages can be kept, given another role, deleted or
inserted. What the rest of a conversation costs depends on the role expected
next, so it is a vector of four costs; less its minimum, only a few vectors
exist. For each of them and each block of ``BLOCK`` messages a table holds the
vector in front of the block (the method of the four Russians). A conversation
is read from its end, block by block by lookup. Then it is followed from its
start, and each block is expanded backward from the vector behind it, so that
among equally cheap repairs the first in letter order is taken.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import cache, lru_cache
from itertools import chain, groupby, islice
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import written

BLOCK = 4
DELETE, RENAME, INSERT, CUT_OFF = 3, 2, 2, 1
ROLES = "sua"
#: What was read so far: nothing, a system message, one of the user, one of the assistant.
STATES, ENDS = range(4), (0, 3)
#: The state that a kept message leads to, by its role and the state before it.
KEPT = {(0, 0): 1, (1, 0): 2, (1, 1): 2, (1, 3): 2, (2, 2): 3}
#: The state that an inserted or renamed message leads to: the role that is due.
DUE = (2, 2, 3, 2)
#: Symbols: the role (3 for any other), 4 more if the text is cut off, or 8 for a message that must go.
MUST_GO, SYMBOLS = 8, 9

NOT_BLANK = r"[^\x20\x09-\x0D]"


def _options(symbol: int, state: int) -> Iterator[tuple[str, int, int]]:
    """(edit, cost, next state) of what can be done with a message, by letter."""
    yield "D", DELETE, state
    if symbol != MUST_GO:
        late = CUT_OFF * (symbol >= 4)
        if (symbol % 4, state) in KEPT:
            yield "K", late, KEPT[symbol % 4, state]
        yield "R", RENAME + late, DUE[state]


def _with_inserts(costs: list[float]) -> tuple[float, ...]:
    for _ in STATES:
        costs = [min(costs[s], INSERT + costs[DUE[s]]) for s in STATES]
    return tuple(costs)


class BlockTables:
    """All cost vectors, and what one message or one block in front of them makes of each."""

    def __init__(self):
        self.vectors = [_with_inserts([0 if s in ENDS else np.inf for s in STATES])]
        step, added = [], []
        for after in self.vectors:  # grows while it is read
            row = []
            for symbol in range(SYMBOLS):
                raw = _with_inserts([min(c + after[t] for _, c, t in _options(symbol, s)) for s in STATES])
                least = min(raw)
                vector = tuple(c - least for c in raw)
                if vector not in self.vectors:
                    self.vectors.append(vector)
                row.append((self.vectors.index(vector), least))
            step.append([v for v, _ in row])
            added.append([int(c) for _, c in row])
        self.step, self.added = np.array(step), np.array(added)
        self.block, self.block_added = self.step, self.added
        for _ in range(BLOCK - 1):  # one more message in front of the blocks so far
            self.block_added = (self.block_added[:, None, :] + self.added[self.block].transpose(0, 2, 1)).reshape(len(step), -1)
            self.block = self.step[self.block].transpose(0, 2, 1).reshape(len(step), -1)

    def finish(self, state: int) -> str:
        """The messages to insert after the last one."""
        inserts = ""
        while state not in ENDS:
            inserts, state = inserts + "I", DUE[state]
        return inserts

    @lru_cache(1 << 16)
    def expand(self, block: bytes, after: int, state: int) -> tuple[str, int]:
        """(edits, next state) for a block that ``state`` leads to and the vector ``after`` follows."""
        behind = [after]
        for symbol in reversed(block):
            behind.append(int(self.step[behind[-1], symbol]))
        edits = ""
        for symbol, after in zip(block, behind[-2::-1]):
            before, cost = self.vectors[self.step[after, symbol]], self.added[after, symbol]
            while True:
                fitting = [(e, t) for e, c, t in _options(symbol, state) if c + self.vectors[after][t] == before[state] + cost]
                if before[state] == INSERT + before[DUE[state]]:
                    fitting.append(("I", DUE[state]))
                edit, state = min(fitting)
                edits += edit
                if edit != "I":
                    break
        return edits, state

    def repair(self, symbols: bytes) -> tuple[int, str]:
        """(cost, edits): the cheapest way to make a conversation sound, the first in letter order."""
        whole = len(symbols) // BLOCK * BLOCK
        vector, total = 0, 0
        for symbol in reversed(symbols[whole:]):
            total += int(self.added[vector, symbol])
            vector = int(self.step[vector, symbol])
        codes = np.frombuffer(symbols[:whole], np.uint8).reshape(-1, BLOCK) @ (SYMBOLS ** np.arange(BLOCK)[::-1])
        behind = []
        for code in codes[::-1].tolist():
            behind.append(vector)
            total += int(self.block_added[vector, code])
            vector = int(self.block[vector, code])
        total += int(self.vectors[vector][0])
        parts, state = [], 0
        for start, after in zip(range(0, whole, BLOCK), reversed(behind)):
            edits, state = self.expand(symbols[start:start + BLOCK], after, state)
            parts.append(edits)
        edits, state = self.expand(symbols[whole:], 0, state)
        return total, "".join([*parts, edits, self.finish(state)])


@cache
def block_tables() -> BlockTables:
    """The tables, computed once in each worker."""
    return BlockTables()


def replay(edits: str, messages: Iterable[tuple[str, str]]) -> Iterator[tuple[str, str]]:
    """(role, text) of the repaired conversation."""
    state, rest = 0, iter(messages)
    for edit in edits:
        role, text = ("", "") if edit == "I" else next(rest)
        if edit == "D":
            continue
        state = KEPT[ROLES.index(role[0]), state] if edit == "K" else DUE[state]
        yield role if edit == "K" else ("user", "assistant")[state - 2], text


def _groups(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    """(key, rows) for rows that come sorted by their first column; never more than a batch is held."""
    return groupby(chain.from_iterable(zip(*(c.to_pylist() for c in b.columns)) for b in batches), itemgetter(0))


def _in_batches(rows: Iterator[tuple], **columns: pa.DataType) -> Iterator[pa.RecordBatch]:
    while part := list(islice(rows, 1000)):
        yield pa.RecordBatch.from_arrays([pa.array(v, t) for v, t in zip(zip(*part), columns.values())], names=list(columns))


def _judged(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
    for conv, rows in _groups(batches):
        symbols, faults, illegal = bytearray(), [0] * 4, 0
        first = last = before = None
        distinct = 0
        for _, present, turn, role, fault in rows:
            if not present:
                continue
            if turn is not None and turn != last:
                first, last, distinct = turn if first is None else first, turn, distinct + 1
            illegal += before is not None and before + role not in ("su", "ua", "au")
            before = role
            faults[fault] += 1
            symbols.append(MUST_GO if fault in (1, 2) else (ROLES.find(role) if role and role in ROLES else 3) + 4 * (fault == 3))
        cost, audit = block_tables().repair(bytes(symbols))
        gaps = 0 if first is None else last - first + 1 - distinct
        yield conv, gaps, *faults[1:], illegal, cost, audit


def _judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = dict.fromkeys(["conv_id", "gaps", "blank", "duplicate", "truncated", "illegal", "cost"], pa.int64())
    return _in_batches(_judged(batches), **counts, audit=pa.string())


def _filled(messages: DataFrame) -> DataFrame:
    """Messages with nulls as one space."""
    return messages.select("conv_id", "turn", *[F.coalesce(c, F.lit(" ")).alias(c) for c in ("role", "text")])


def repair_plans(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """What is wrong with each conversation and how to mend it at least cost.

    ``messages`` has conv_id, turn (long), role and text; messages of one turn
    go by role and text, those without a turn come first, and a null role or
    text counts as one space. ``conversations`` (conv_id) adds
    those of which no message is left. Returns conv_id, gaps (turns that are
    missing between the first and the last), the number of blank, duplicate and
    truncated messages, illegal (neighbours whose roles can't follow each
    other), cost, and audit: one letter for each edit, in order (Keep, Rename,
    Delete, Insert).

    A message costs one byte in the task that plans its conversation.
    """
    rows = _filled(messages)
    repeats = Window.partitionBy("conv_id", "role", "text").orderBy("turn")
    end = F.right(F.rtrim("text", F.lit(" \t\n\x0b\f\r")), F.lit(1))
    fault = (F.when(~F.col("text").rlike(NOT_BLANK), 1).when(F.row_number().over(repeats) > 1, 2)
             .when(~end.isin(".", "!", "?"), 3).otherwise(0))
    facts = rows.select("conv_id", F.lit(True).alias("present"), "turn", "role", "text", fault.alias("fault"))
    if conversations is not None:
        facts = facts.unionByName(conversations.select("conv_id", F.lit(False).alias("present")).distinct(), allowMissingColumns=True)
    # Of equal messages of a turn, the one that isn't a duplicate comes first.
    placed = (facts.repartition("conv_id").sortWithinPartitions("conv_id", "turn", "role", "text", F.col("fault") == 2)
              .select("conv_id", "present", "turn", F.left("role", F.lit(1)), "fault"))
    return placed.mapInArrow(_judge, "conv_id long, gaps long, blank long, duplicate long, truncated long, illegal long, "
                                     "cost long, audit string")


def _replayed(messages: DataFrame, plans: DataFrame, use: Callable[..., Iterator[tuple]], **columns: pa.DataType) -> DataFrame:
    """The rows that ``use`` makes of (conv_id, repaired messages) for each conversation, whose texts stream past in order."""
    rows = (_filled(messages).unionByName(plans.select("conv_id", "audit"), allowMissingColumns=True)
            .repartition("conv_id").sortWithinPartitions("conv_id", F.col("audit").isNull(), "turn", "role", "text")
            .select("conv_id", "audit", "role", "text"))

    def replayed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        made = (row for conv, each in _groups(batches)
                for row in use(conv, replay(next(each)[1], ((role, text) for _, _, role, text in each))))
        return _in_batches(made, **columns)

    return rows.mapInArrow(replayed, ", ".join(f"{c} {'long' if t == pa.int64() else 'string'}" for c, t in columns.items()))


def repaired_messages(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, place, role, text): the repaired conversations, places counted from 0."""
    def listed(conv, repaired):
        for place, (role, text) in enumerate(repaired):
            yield conv, place, role, text

    return _replayed(messages, plans, listed, conv_id=pa.int64(), place=pa.int64(), role=pa.string(), text=pa.string())


def repaired_digests(messages: DataFrame, plans: DataFrame) -> DataFrame:
    """(conv_id, repaired_sha256) over the ``role:text`` of each repaired conversation, joined by line breaks."""
    def digested(conv, repaired):
        digest, between = hashlib.sha256(), b""
        for role, text in repaired:
            digest.update(between + f"{role}:{text}".encode())
            between = b"\n"
        yield conv, digest.hexdigest()

    return _replayed(messages, plans, digested, conv_id=pa.int64(), repaired_sha256=pa.string())


def repair_summary(messages: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``repair_plans`` with ``repaired_sha256``, a digest of each repaired conversation."""
    plans = written(repair_plans(messages, conversations), "repair_plans")
    digests = repaired_digests(messages, plans).withColumnRenamed("conv_id", "repaired_id")
    return plans.join(digests, F.col("conv_id").eqNullSafe(F.col("repaired_id"))).drop("repaired_id")
