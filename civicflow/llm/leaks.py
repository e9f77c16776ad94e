"""Benchmark items that leaked into documents, found within an edit distance.

An item and a passage are compared by their seeds, three words in a row. An edit
changes three seeds at most, so a passage within the allowed edits keeps a known
number of the item's seeds, and their offsets between the two differ by no more
than the edits. Only places with that many are compared by the exact edit
distance in words, and none is missed, be the item edited or cut off at the
start or end of a document.

Items go to the workers in blocks of bounded size; documents are read once per
block and never shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from copy import copy
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import rolling_hashes, word_hashes, words

SEED_WORDS, MAX_EDIT_SHARE = 3, 0.2
#: Shorter items must occur as they are, since one edit could change all their seeds.
MIN_EDITED_WORDS = 6
ITEMS_PER_BLOCK = 20_000
#: Words of documents that are handled at a time.
CHUNK_WORDS = 400_000
#: Shared seeds that are looked at together; beyond them the items are halved.
MAX_HITS = 4_000_000


def edit_match(item: np.ndarray, text: np.ndarray) -> tuple[int, int]:
    """(edits, end) of the part of ``text`` nearest to ``item`` in inserted, deleted and changed words."""
    row = np.zeros(len(text) + 1, np.int64)
    steps = np.arange(len(text) + 1)
    for i, word in enumerate(item, 1):
        best = np.minimum(row[:-1] + (text != word), row[1:] + 1)
        row = np.minimum.accumulate(np.append(i, best) - steps) + steps
    end = int(row.argmin())
    return int(row[end]), end


class Items:
    """Benchmark items ready to be looked up: their words and three-word seeds."""

    def __init__(self, ids: list, texts: list[str | None]):
        split = [words(t, lower=True) for t in texts]
        kept = [i for i, w in enumerate(split) if len(w) >= SEED_WORDS]
        self.ids, self.words = [ids[i] for i in kept], [word_hashes(split[i], len(split[i])) for i in kept]
        self.lengths = np.array([len(w) for w in self.words], np.int64)
        self.slack = np.where(self.lengths >= MIN_EDITED_WORDS, MAX_EDIT_SHARE * self.lengths, 0).astype(np.int64)
        self.least = np.maximum(1, self.lengths - SEED_WORDS + 1 - SEED_WORDS * self.slack)
        if not kept:
            return
        seeds = [rolling_hashes(w, SEED_WORDS) for w in self.words]
        flat, counts = np.concatenate(seeds), [len(s) for s in seeds]
        order = np.argsort(flat, kind="stable")
        self.seeds = flat[order]
        self.item = np.repeat(np.arange(len(seeds)), counts)[order]
        self.offset = np.concatenate([np.arange(c) for c in counts])[order]
        self.quick = np.zeros(1 << 22, bool)
        self.quick[(flat >> np.uint64(42)).astype(np.int64)] = True

    def part(self, first: int, last: int) -> Items:
        """The items from ``first`` to before ``last``."""
        out = copy(self)
        for name in ("ids", "words", "lengths", "slack", "least"):
            setattr(out, name, getattr(self, name)[first:last])
        held = (self.item >= first) & (self.item < last)
        out.seeds, out.item, out.offset = self.seeds[held], self.item[held] - first, self.offset[held]
        return out

    def find(self, symbols: np.ndarray, bounds: np.ndarray) -> Iterator[tuple[int, int, int, int, int]]:
        """(document, item, first word, end, edits) for documents whose words lie between ``bounds`` in ``symbols``."""
        grams = rolling_hashes(symbols, SEED_WORDS)
        at = np.flatnonzero(self.quick[(grams >> np.uint64(42)).astype(np.int64)])
        first, last = np.searchsorted(self.seeds, grams[at], "left"), np.searchsorted(self.seeds, grams[at], "right")
        counts = last - first
        if counts.sum() > MAX_HITS and len(self.ids) > 1:
            half = len(self.ids) // 2
            yield from self.part(0, half).find(symbols, bounds)
            yield from ((d, half + j, *rest) for d, j, *rest in self.part(half, len(self.ids)).find(symbols, bounds))
            return
        entry = np.repeat(first - np.cumsum(counts) + counts, counts) + np.arange(counts.sum())
        at, item = np.repeat(at, counts), self.item[entry]
        doc = np.searchsorted(bounds, at, "right") - 1
        inside = at + SEED_WORDS <= bounds[doc + 1]
        begin, item, doc = (at - self.offset[entry])[inside], item[inside], doc[inside]
        order = np.lexsort((begin, item, doc))
        begin, item, doc = begin[order], item[order], doc[order]
        places = np.arange(len(begin))
        last = np.minimum(places + self.least[item] - 1, len(begin) - 1)
        near = ((last - places == self.least[item] - 1) & (item[last] == item) & (doc[last] == doc)
                & (begin[last] - begin <= self.slack[item]))
        near[1:] &= ~(near[:-1] & (begin[1:] == begin[:-1]) & (item[1:] == item[:-1]) & (doc[1:] == doc[:-1]))
        done: dict[tuple[int, int], int] = {}
        for i in np.flatnonzero(near):
            d, j, start, size = int(doc[i]), int(item[i]), int(begin[i]), int(self.lengths[item[i]])
            slack, free = int(self.slack[j]), done.get((d, j), int(bounds[d]))
            if start + slack < free:
                continue
            low, high = max(start - slack, free), min(start + size + slack, int(bounds[d + 1]))
            edits, end = edit_match(self.words[j], symbols[low:high])
            if edits <= slack:
                done[d, j] = low + end
                begun = end - edit_match(self.words[j][::-1], symbols[low:low + end][::-1])[1]
                yield d, j, low + begun - int(bounds[d]), low + end - int(bounds[d]), edits


def _search(docs: DataFrame, items: Items, id_type: str, item_type: str) -> DataFrame:
    shared = docs.sparkSession.sparkContext.broadcast(items)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known, ids, parts, total = shared.value, [], [], 0

        def found(kind) -> pa.RecordBatch:
            bounds = np.cumsum([0, *map(len, parts)])
            rows = [(ids[d], known.ids[j], *rest) for d, j, *rest in known.find(np.concatenate(parts), bounds)]
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*rows) if rows else [()] * 5, (kind, None if rows else pa.int64(), *[pa.int64()] * 3))],
                names=["id", "item", "first_word", "end_word", "edits"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                tokens = words(text.as_py(), lower=True)
                if len(tokens) < SEED_WORDS:
                    continue
                ids.append(doc)
                parts.append(word_hashes(tokens, len(tokens)))
                total += len(tokens)
                if total >= CHUNK_WORDS:
                    yield found(kind)
                    ids, parts, total = [], [], 0
        if parts:
            yield found(kind)

    return docs.mapInArrow(matches, f"id {id_type}, item {item_type}, first_word long, end_word long, edits long")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, item_id, first_word, end_word, edits): where a document holds a benchmark item, nearly or exactly.

    Items under six words are found unedited only, and those of one or two words
    not at all, since they occur by chance. Null and empty texts match nothing, and repeated rows match alike.
    """
    items = benchmark.where("text is not null").select("item_id", "text").distinct()
    blocks = max(1, -(-items.count() // ITEMS_PER_BLOCK))
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    types = rows.schema["id"].dataType.simpleString(), items.schema["item_id"].dataType.simpleString()
    found = []
    for block in range(blocks):
        table = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block).toPandas()
        known = Items(table["item_id"].tolist(), table["text"].tolist())
        found.append(_search(rows if known.ids else rows.limit(0), known, *types))
    return reduce(DataFrame.unionByName, found).withColumnsRenamed({"id": id_col, "item": "item_id"})
