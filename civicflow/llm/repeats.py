"""Removing long byte strings that occur more than once in a corpus.

A window of ``LENGTH`` bytes is repeated if the same bytes start anywhere else.
Every window picks one of the short grams inside it by hash, so equal windows
pick equal grams, and only texts that share a gram need a closer look. There,
up to ``SPAN`` neighbouring windows have a core in common; windows with equal
cores can differ only in the few bytes at the core's sides. Those sides, with
the core as a single symbol, are put into suffix order by
``suffixes.sort_suffixes``, where equal windows stand next to each other.

Cores with very many different sides are counted window by window instead, so
that no task gathers them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import MULTIPLIER, text_key, written
from civicflow.llm.suffixes import common_prefixes, sort_suffixes

LENGTH, GRAM, SPAN = 400, 150, 32
#: Different sides of one core up to which they are sorted together; symbols that are sorted at a time.
MAX_SIDES, SYMBOLS = 2000, 40_000
#: Bytes of a text that are hashed at a time.
PART = 1 << 20

_WINDOW = LENGTH - GRAM + 1
_powers = np.cumprod(np.full(PART + LENGTH, MULTIPLIER, np.uint64))
_inverses = np.cumprod(np.full(PART + LENGTH, pow(int(MULTIPLIER), -1, 1 << 64), np.uint64))


def _chosen(data: np.ndarray) -> np.ndarray:
    """For each window of ``data``, where the gram with the smallest hash begins; the first of equals."""
    sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(data.astype(np.uint64) * _powers[:len(data)])])
    grams = (sums[GRAM:] - sums[:-GRAM]) * _inverses[:len(data) - GRAM + 1]
    grams ^= grams >> np.uint64(32)
    grams *= MULTIPLIER
    keys = (grams & ~np.uint64((1 << 24) - 1)) | np.arange(len(grams), dtype=np.uint64)
    count = len(keys) - _WINDOW + 1
    padded = np.full(-(-len(keys) // _WINDOW) * _WINDOW, ~np.uint64(0))
    padded[:len(keys)] = keys
    rows = padded.reshape(-1, _WINDOW)
    ahead = np.minimum.accumulate(rows, axis=1).ravel()
    behind = np.minimum.accumulate(rows[:, ::-1], axis=1)[:, ::-1].ravel()
    return (np.minimum(behind[:count], ahead[_WINDOW - 1:_WINDOW - 1 + count]) & np.uint64((1 << 24) - 1)).astype(np.int64)


def anchors(data: bytes) -> Iterator[tuple[int, int, int]]:
    """(gram, first window, last window) for each gram that windows of ``data`` pick."""
    for base in range(0, len(data) - LENGTH + 1, PART):
        picked = _chosen(np.frombuffer(data, np.uint8, min(PART + LENGTH - 1, len(data) - base), base))
        edges = np.flatnonzero(np.diff(picked)) + 1
        for first, end in zip([0, *edges.tolist()], [*edges.tolist(), len(picked)]):
            yield base + int(picked[first]), base + first, base + end - 1


def _bytes(text: str) -> bytes:
    return text.encode("utf-8", "surrogatepass")


def _signed(value: int) -> int:
    return value - (1 << 63)


def _anchor_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, at = [], []
        for i, text in enumerate(batch.column(1)):
            data = _bytes(text.as_py())
            found = [(_signed(xxhash.xxh3_64_intdigest(data[p:p + GRAM])), p, a, b) for p, a, b in anchors(data)]
            rows += found
            at += [i] * len(found)
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(at, pa.int64())), *(pa.array(c, pa.int64()) for c in columns)],
                                         names=["key", "gram", "at", "first", "last"])


def _side_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """(key, first, core, left, right) for each run of up to SPAN windows that lie alike around a gram."""
    for batch in batches:
        for key, text, spots in zip(batch.column(0), batch.column(1), batch.column(2).to_pylist()):
            data, rows = _bytes(text.as_py()), []
            for at, first, last in {(s["at"], s["first"], s["last"]) for s in spots}:
                for run in range((at - last) // SPAN, (at - first) // SPAN + 1):
                    high = at - run * SPAN
                    low = high - SPAN + 1
                    begin, end = max(low, first), min(high, last)
                    rows.append((begin, _signed(xxhash.xxh3_64_intdigest(data[high:low + LENGTH])), data[begin:high],
                                 data[low + LENGTH:end + LENGTH]))
            columns = list(zip(*rows)) or [()] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array([key.as_py()] * len(rows), pa.binary()), pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.binary()), pa.array(columns[3], pa.binary())], names=["key", "first", "core", "left", "right"])


def repeated_windows(sides: list[tuple[int, bytes, bytes]]) -> list[int]:
    """For each (core, left, right), a bit for each of its windows that another one equals."""
    symbols, owner, offset, cores = [], [], [], {}
    for i, (core, left, right) in enumerate(sides):
        middle = cores.setdefault(core, len(sides) + 256 + len(cores))
        own = [*(len(sides) + x for x in left), middle, *(len(sides) + x for x in right), i]
        symbols += own
        owner += [i] * len(own)
        offset += range(len(own))
    order, masks = sort_suffixes(symbols), [0] * len(sides)
    shared = [*common_prefixes(symbols, order), 0]
    for at, i in enumerate(order):
        if max(shared[at], shared[at + 1]) >= SPAN:
            masks[owner[i]] |= 1 << offset[i]
    return masks


def _masks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated windows of sides that arrive sorted by core."""
    def rows() -> Iterator[tuple[int, bytes, bytes]]:
        for batch in batches:
            yield from zip(*(c.to_pylist() for c in batch.columns))

    def solved(sides: list) -> pa.RecordBatch:
        columns = list(zip(*sides))
        return pa.RecordBatch.from_arrays([pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.binary()), pa.array(columns[2], pa.binary()),
                                           pa.array(repeated_windows(sides), pa.int64())], names=["core", "left", "right", "mask"])

    waiting, size = [], 0
    for _, group in groupby(rows(), key=lambda r: r[0]):
        for side in group:
            waiting.append(side)
            size += len(side[1]) + len(side[2]) + 2
        if size >= SYMBOLS:
            yield solved(waiting)
            waiting, size = [], 0
    if waiting:
        yield solved(waiting)


def _window_masks(sides: DataFrame) -> DataFrame:
    """The same masks by counting each window on its own, for cores with very many sides."""
    count = F.length("left") + F.length("right") - (SPAN - 1) + 1
    windows = sides.select("core", "left", "right", F.explode(F.sequence(F.lit(0), count - 1)).alias("i")).select(
        "*", F.xxhash64("core", F.length("left") - F.col("i"), F.expr("substring(left, i + 1, length(left))"),
                        F.expr(f"substring(right, 1, {SPAN - 1} - length(left) + i)")).alias("window"))
    often = windows.groupBy("window").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("window")
    return windows.join(often, "window").groupBy("core", "left", "right").agg(F.sum(F.expr("shiftleft(1L, i)")).alias("mask"))


def repeated_places(texts: DataFrame) -> DataFrame:
    """(key, places): runs of windows in each text that occur elsewhere, as their start and a bit for each window."""
    spots = written(texts.mapInArrow(_anchor_rows, "key binary, gram long, at long, first long, last long"), "repeat_anchors")
    shared = written(spots.groupBy("gram").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("gram"), "repeat_grams")
    lists = (spots.join(shared, "gram").groupBy("key", "at", "first", "last").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("key").agg(F.collect_list(F.struct("at", "first", "last")).alias("spots")))
    sides = written(texts.join(written(lists, "repeat_spots"), "key").dropDuplicates(["key"]).select("key", "text", "spots").mapInArrow(
        _side_rows, "key binary, first long, core long, left binary, right binary"), "repeat_sides")

    distinct = sides.groupBy("core", "left", "right").agg(F.count(F.lit(1)).alias("n"))
    cores = written(distinct.groupBy("core").agg(F.count(F.lit(1)).alias("sides"), F.sum("n").alias("n")).where("n > 1")
                    .drop("n"), "repeat_cores")
    several = written(distinct.join(cores, "core"), "repeat_groups")
    all_windows = F.expr(f"shiftleft(1L, length(left) + length(right) - {SPAN - 2}) - 1")
    masks = (several.where("n > 1").select("core", "left", "right", all_windows.alias("mask"))
             .union(several.where(f"sides between 2 and {MAX_SIDES}").select("core", "left", "right")
                    .repartition("core").sortWithinPartitions("core")
                    .mapInArrow(_masks, "core long, left binary, right binary, mask long").where("mask != 0"))
             .union(_window_masks(several.where(f"sides > {MAX_SIDES}").select("core", "left", "right"))))
    masks = masks.groupBy("core", "left", "right").agg(F.bit_or("mask").alias("mask"))
    return (sides.join(written(masks, "repeat_masks"), ["core", "left", "right"]).groupBy("key")
            .agg(F.collect_list(F.struct("first", "mask")).alias("places")))


def removed_spans(length: int, places: list[dict]) -> list[tuple[int, int]]:
    """(start, end) of the bytes that repeated windows cover, in order and without overlap."""
    edges = np.zeros(length + 1, np.int64)
    for place in places:
        starts = [place["first"] + i for i in range(SPAN) if place["mask"] >> i & 1]
        np.add.at(edges, starts, 1)
        np.add.at(edges, [s + LENGTH for s in starts], -1)
    turns = np.flatnonzero(np.diff(np.concatenate([[0], np.cumsum(edges) > 0]).astype(np.int8)))
    return list(zip(turns[::2].tolist(), turns[1::2].tolist()))


def _kept(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = []
        for text, places, copied in zip(*(batch.column(i) for i in (1, 2, 3))):
            data = _bytes(text.as_py() or "")
            spans = ([(0, len(data))] if copied.as_py() and len(data) >= LENGTH
                     else removed_spans(len(data), places.as_py()) if places.is_valid else [])
            bounds = [0, *(x for span in spans for x in span), len(data)]
            rows.append((len(data), sum(b - a for a, b in spans), len(spans),
                         b"".join(data[a:b] for a, b in zip(bounds[::2], bounds[1::2]))))
        columns = list(zip(*rows)) or [()] * 4
        yield pa.RecordBatch.from_arrays([batch.column(0), *(pa.array(c, k) for c, k in zip(columns, [pa.int64()] * 3 + [pa.binary()]))],
                                         names=["id", "n_bytes", "n_removed", "n_spans", "kept"])


def drop_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_bytes, n_removed, n_spans, kept) of every row; ``kept`` holds the UTF-8 bytes that are left.

    Every copy of a repeated string goes, the first one too. Null counts as
    empty. Rows that are repeated are copies of each other.
    """
    rows = docs.select(docs[id_col].alias("id"), text_key(docs[text_col]).alias("key"), docs[text_col].alias("text"))
    places = written(repeated_places(rows.where(F.octet_length("text") >= LENGTH).select("key", "text")), "repeat_places")
    copied = rows.where("key is not null").groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select(
        "key", F.lit(True).alias("copied"))
    known = written(places.join(copied, "key", "full"), "repeat_removals")
    kind = rows.schema["id"].dataType.simpleString()
    return (rows.join(known, "key", "left").select("id", "text", "places", F.coalesce("copied", F.lit(False)).alias("copied"))
            .mapInArrow(_kept, f"id {kind}, n_bytes long, n_removed long, n_spans long, kept binary").withColumnRenamed("id", id_col))
