"""Stretches of text that repeat the same words over and over.

A run has a smallest period: words that many places apart are equal, and no
neighbouring word carries on with it. The part of a run without its last period
and the part without its first are the same words; the words before the two
differ, and so do those behind. Such a maximal pair meets in the interval of the
suffix order whose common prefix is just as long. So all runs are found by going
through these intervals from the longest prefix up, and pairing their positions
where the word to the left is of another class. Of a run's pair the two positions are
neighbours in their interval, so each position is only compared with the nearest on either
side.

A run of at least ``LEAST_REPEATS`` periods and ``LEAST_WORDS`` words has a pair that
shares ``MIN_SHARED`` words or more, so texts in which no such stretch occurs twice
are skipped.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.common import rolling_hashes, word_hashes, words

LEAST_WORDS, LEAST_REPEATS = 24, 3
#: The least over all periods p of the larger of LEAST_WORDS - p and (LEAST_REPEATS - 1) * p.
MIN_SHARED = min(max(LEAST_WORDS - p, (LEAST_REPEATS - 1) * p) for p in range(1, LEAST_WORDS))
#: Words of documents that are sorted at a time; a longer text is taken whole.
CHUNK_WORDS = 300_000


def suffix_order(symbols: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(order, shared): the start of each suffix in ascending order, and how many symbols it shares with the one before.

    Ranks by the first 1, 2, 4, ... symbols are kept, and put together again for the shared length.
    """
    n, length = len(symbols), 1
    ranks = [np.unique(symbols, return_inverse=True)[1].astype(np.int64)]
    order = np.argsort(ranks[0], kind="stable")
    while n and ranks[-1].max() < n - 1:
        key = ranks[-1] * (n + 1)
        key[:n - length] += ranks[-1][length:] + 1
        order = np.argsort(key, kind="stable")
        rank = np.zeros(n, np.int64)
        rank[order[1:]] = np.cumsum(key[order[1:]] != key[order[:-1]])
        ranks.append(rank)
        length *= 2
    shared = np.zeros(n, np.int64)
    for rank in reversed(ranks):
        i, j = order[:-1] + shared[1:], order[1:] + shared[1:]
        inside = np.maximum(i, j) < n
        same = inside & (rank[np.where(inside, i, 0)] == rank[np.where(inside, j, 0)])
        shared[1:] += same * length
        length //= 2
    return order, shared


def _pair_up(starts: list[int], shared: list[int], left: np.ndarray, runs: dict[tuple[int, int], int]) -> None:
    """Add the runs of one interval and all within it: ``shared[i]`` is the prefix that ``starts[i]`` shares with the next."""
    waiting: list[tuple[int, list[int]]] = []
    for start, length in zip(starts, [*shared, -1]):
        positions = [start]
        while waiting and waiting[-1][0] >= length:
            prefix, others = waiting.pop()
            if len(others) < len(positions):
                others, positions = positions, others
            for x in positions:
                at = bisect_left(others, x)
                for y in others[max(0, at - 1):at + 1]:
                    first, period = min(x, y), abs(x - y)
                    if (prefix >= (LEAST_REPEATS - 1) * period and prefix + period >= LEAST_WORDS
                            and left[first] != left[first + period]):
                        place = first, first + period + prefix
                        runs[place] = min(period, runs.get(place, period))
            for x in positions:
                insort(others, x)
            positions = others
        waiting.append((length, positions))


def find_runs(hashes: np.ndarray, bounds: np.ndarray) -> dict[tuple[int, int], int]:
    """{(start, end): smallest period} of all runs of the texts whose words lie between ``bounds`` in ``hashes``."""
    owner = np.repeat(np.arange(len(bounds) - 1, dtype=np.uint64), np.diff(bounds))
    symbols = (hashes + owner) * np.uint64(0x9E3779B97F4A7C15) ^ owner  # equal within a text only
    grams = rolling_hashes(symbols, MIN_SHARED)
    order = np.argsort(grams, kind="stable")
    twice = np.flatnonzero(grams[order[1:]] == grams[order[:-1]])
    texts = np.zeros(len(bounds) - 1, bool)
    texts[owner[order[twice]].astype(np.int64)] = True
    places = np.flatnonzero(texts[owner.astype(np.int64)])
    if not len(places):
        return {}
    symbols = symbols[places]
    order, shared = suffix_order(symbols)
    left = np.append(np.uint64(0), symbols[:-1])
    left[0] = ~symbols[0]
    deep = np.flatnonzero(np.diff(np.concatenate([[False], shared >= MIN_SHARED, [False]]).astype(np.int8)))
    runs: dict[tuple[int, int], int] = {}
    for first, last in deep.reshape(-1, 2).tolist():
        near = np.diff(np.sort(order[first - 1:last])).min()
        if shared[first:last].max() >= (LEAST_REPEATS - 1) * near:  # else no two are close enough for a run
            _pair_up(order[first - 1:last].tolist(), shared[first:last].tolist(), left, runs)
    return {(int(places[a]), int(places[b - 1]) + 1): period for (a, b), period in runs.items()}


def _summary(tokens: list[bytes], runs: list[tuple[int, int, int]]) -> tuple:
    """(runs, the most repeated one, text without repeats) of a text; runs are (start, length, period) in order."""
    kept = np.ones(len(tokens), bool)
    for start, length, period in runs:
        kept[start + period:start + length] = False
    top = min(runs, key=lambda r: (-Fraction(r[1], r[2]), r[0], r[2])) if runs else (None, None, None)
    left = tokens if not runs else [tokens[i] for i in np.flatnonzero(kept)]
    return runs, *top, b" ".join(left).decode()


def periodic_runs(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each row's id, its runs of repeated words, the most repeated one, and its text without the repeats.

    Columns: id, runs (start, length, period; in words from 0, by start and then period), start,
    length and period of the run with the most periods (null without runs), and ``collapsed``: the words that
    no run holds after its first period, joined by spaces. Null texts have no words.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].alias("text"))
    run = pa.struct([(name, pa.int64()) for name in ("start", "length", "period")])

    def found(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, texts, total, kind = [], [], 0, None

        def chunk() -> Iterator[pa.RecordBatch]:
            bounds = np.cumsum([0, *map(len, texts)])
            each: list[list] = [[] for _ in texts]
            hashes = word_hashes((w for t in texts for w in t), int(bounds[-1]))
            for (start, end), period in find_runs(hashes, bounds).items():
                text = int(np.searchsorted(bounds, start, "right")) - 1
                each[text].append((start - int(bounds[text]), end - start, period))
            made = [_summary(t, sorted(r, key=lambda x: (x[0], x[2]))) for t, r in zip(texts, each)]
            listed = [[dict(zip(("start", "length", "period"), r)) for r in m[0]] for m in made]
            columns = [pa.array(ids, kind), pa.array(listed, pa.list_(run)),
                       *[pa.array([m[i] for m in made], pa.int64()) for i in (1, 2, 3)], pa.array([m[4] for m in made], pa.string())]
            yield pa.RecordBatch.from_arrays(columns, names=["id", "runs", "start", "length", "period", "collapsed"])

        for batch in batches:
            kind = batch.schema.field(0).type
            for key, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids.append(key)
                texts.append(words(text.as_py()))
                total += len(texts[-1])
                if total >= CHUNK_WORDS or len(texts) >= 5000:
                    yield from chunk()
                    ids, texts, total = [], [], 0
        if texts:
            yield from chunk()

    return rows.mapInArrow(found, f"id {rows.schema['id'].dataType.simpleString()}, runs array<struct<start:long,length:long,period:long>>, "
                                  "start long, length long, period long, collapsed string").withColumnRenamed("id", id_col)
