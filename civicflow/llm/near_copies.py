"""Groups of near copies, from an inverted join over MinHash signatures.

Each text is a set of word shingles with a signature of ``COORDINATES`` minimum
hashes. Texts are posted under their coordinate-value pairs, rarest pair first:
two texts that agree in ``MIN_MATCHES`` coordinates must then share
``MIN_COLLISIONS`` of the first ``POSTED`` pairs, so the frequent pairs are skipped. Candidates with
enough matching coordinates are confirmed on their full sets.

Only the groups are wanted, never all pairs within one. So the first links go
from each text to the best connected text among those it meets, and texts that
are mostly unlike everything else are ruled out by their count of unshared
shingles. After that, groups are compared only if a text of each has the same
rare shingle, which two similar texts must.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.llm.common import rolling_hashes, word_hashes, words, written
from civicflow.operators.duplicates import connected_components

SHINGLE_WORDS, MIN_PERCENT = 5, 75
#: A pair at 75 % agrees in 48 of 64 coordinates on average, and in under 32 once in 200,000 times.
COORDINATES, MIN_MATCHES = 64, 32
MIN_COLLISIONS = 8
POSTED = COORDINATES - MIN_MATCHES + MIN_COLLISIONS
#: About how many sets of one group are compared at a time with as many that could join it.
BLOCK = 500
#: Size of the table that estimates how frequent a coordinate-value pair is. It only orders the pairs.
SKETCH_BITS = 20
SKETCH = 1 << SKETCH_BITS

_random = np.random.default_rng(20240229)
_FACTORS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_OFFSETS = _random.integers(0, 1 << 63, COORDINATES, dtype=np.uint64)


def shingles(text: str | None) -> np.ndarray:
    """Sorted hashes of the text's distinct shingles; a shorter text is one shingle, a blank one has none."""
    tokens = words(text, lower=True)
    if not tokens:
        return np.zeros(0, np.uint64)
    return np.unique(rolling_hashes(word_hashes(tokens, len(tokens)), min(SHINGLE_WORDS, len(tokens))))


def signature(values: np.ndarray) -> np.ndarray:
    """The smallest hash of the set under each coordinate's own hash function."""
    low = np.full(COORDINATES, 0xFFFFFFFF, np.uint32)
    for start in range(0, len(values), 4096):
        part = (values[start:start + 4096, None] * _FACTORS + _OFFSETS) >> np.uint64(32)
        low = np.minimum(low, part.min(axis=0).astype(np.uint32))
    return low


def _pairs(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit number for each coordinate and its value."""
    return (signatures.astype(np.uint64) << np.uint64(6)) | np.arange(COORDINATES, dtype=np.uint64)


def _slots(pairs: np.ndarray) -> np.ndarray:
    return (pairs * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - SKETCH_BITS)


def _signatures(batch: pa.RecordBatch, column: int) -> np.ndarray:
    joined = b"".join(batch.column(column).to_pylist())
    return np.frombuffer(joined, np.uint32).reshape(-1, COORDINATES)


def _prints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, sizes, signs = [], [], []
        for text in batch.column(1):
            found = shingles(text.as_py())
            keys.append(xxhash.xxh3_128_digest(found.tobytes()) if len(found) else None)
            sizes.append(len(found))
            signs.append(signature(found).tobytes() if len(found) else None)
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(keys, pa.binary()), pa.array(sizes, pa.int64()),
                                          pa.array(signs, pa.binary())], names=["row", "set", "size", "signature"])


def slot_counts(table: DataFrame, numbers: Callable[[pa.RecordBatch], np.ndarray]) -> np.ndarray:
    """How many of the ``numbers`` of each batch of ``table`` fall into each slot of the sketch."""
    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(SKETCH, np.int64)
        for batch in batches:
            counts += np.bincount(_slots(numbers(batch)).ravel().astype(np.int64), minlength=SKETCH)
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(slots), pa.array(counts[slots])], names=["slot", "n"])

    found = table.mapInArrow(counted, "slot long, n long").groupBy("slot").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(SKETCH, np.int64)
    totals[found["slot"].to_numpy()] = found["n"].to_numpy()  # SKETCH rows at most
    return totals


def postings(sets: DataFrame) -> DataFrame:
    """(pair, set): each set under its rarest coordinate-value pairs."""
    counts = slot_counts(sets.select("signature"), lambda batch: _pairs(_signatures(batch, 0)))
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def posted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            pairs = _pairs(_signatures(batch, 1))
            order = np.lexsort((pairs, shared.value[_slots(pairs)]), axis=1)[:, :POSTED]
            chosen = np.take_along_axis(pairs, order, axis=1).astype(np.int64)
            yield pa.RecordBatch.from_arrays(
                [pa.array(chosen.ravel()), batch.column(0).take(pa.array(np.repeat(np.arange(len(pairs)), POSTED)))],
                names=["pair", "set"])

    return sets.select("set", "signature").mapInArrow(posted, "pair long, set binary")


def _members(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for text in batch.column(0):
            found = shingles(text.as_py())
            yield pa.RecordBatch.from_arrays(
                [pa.array([xxhash.xxh3_128_digest(found.tobytes())], pa.binary()),
                 pa.array([found.astype(np.int64)], pa.list_(pa.int64())),
                 pa.array([signature(found).astype(np.int64)], pa.list_(pa.int64()))], names=["set", "shingles", "signature"])


def _could_link(a: str, b: str) -> Column:
    """If two sets can reach the similarity, given their sizes and how many of their shingles any other set has."""
    most = F.least(F.col(f"{a}.shared"), F.col(f"{b}.shared"))
    return 100 * most >= MIN_PERCENT * (F.col(f"{a}.size") + F.col(f"{b}.size") - most)


def confirmed(pairs: DataFrame, members: DataFrame) -> DataFrame:
    """The (src, dst) of ``pairs`` that agree in enough coordinates and whose full sets are similar enough."""
    side = lambda x: members.select(F.col("set").alias(x), F.col("shingles").alias(f"{x}_s"), F.col("signature").alias(f"{x}_m"))
    matches = F.size(F.filter(F.zip_with("src_m", "dst_m", lambda x, y: x == y), lambda same: same))
    common = F.size(F.array_intersect("src_s", "dst_s"))
    return (pairs.join(side("src"), "src").join(side("dst"), "dst").where(matches >= MIN_MATCHES)
            .where(100 * common >= MIN_PERCENT * (F.size("src_s") + F.size("dst_s") - common)).select("src", "dst"))


def _labels(links: DataFrame) -> DataFrame:
    nodes = links.select(F.col("src").alias("set")).union(links.select("dst")).distinct()
    return connected_components(nodes.withColumnRenamed("set", "node"), links).withColumnRenamed("node", "set")


def linked_sets(prints: DataFrame, texts: DataFrame) -> DataFrame:
    """(set, label) of the sets that are linked with another; equal labels mean one group."""
    sets = prints.where(F.col("set").isNotNull()).dropDuplicates(["set"])
    posted = written(postings(sets), "near_copy_postings")
    repeated = written(posted.groupBy("pair").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("pair"), "near_copy_pairs")
    hits = written(posted.join(repeated, "pair"), "near_copy_hits")

    reach = written(hits.groupBy("set").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") >= MIN_COLLISIONS).select("set"),
                    "near_copy_suspects")
    rows = prints.join(reach, "set").groupBy("set").agg(F.min("row").alias("row")).select("row").distinct()
    members = written(texts.join(rows, "row").dropDuplicates(["row"]).select("text").mapInArrow(
        _members, "set binary, shingles array<long>, signature array<long>"), "near_copy_sets")
    alone = (members.select("set", F.explode("shingles").alias("x")).groupBy("x")
             .agg(F.count(F.lit(1)).alias("n"), F.min("set").alias("set")).where("n = 1")
             .groupBy("set").agg(F.count(F.lit(1)).alias("alone")))
    known = (members.select("set", F.size("shingles").alias("size")).join(alone, "set", "left")
             .select("set", "size", (F.col("size") - F.coalesce("alone", F.lit(0))).alias("shared")))
    known = known.where(100 * F.col("shared") >= MIN_PERCENT * F.col("size"))  # others can't be similar enough to any set
    hits = written(hits.join(written(known, "near_copy_sizes"), "set"), "near_copy_candidates")

    best = hits.groupBy("pair").agg(F.max(F.struct(
        (F.col("shared") / F.col("size")).alias("share"), "set", "size", "shared")).alias("b"))
    first = (hits.alias("a").join(best, "pair").where((F.col("a.set") != F.col("b.set")) & _could_link("a", "b"))
             .groupBy(F.col("a.set").alias("src"), F.col("b.set").alias("dst")).agg(F.count(F.lit(1)).alias("n"))
             .groupBy("src").agg(F.max(F.struct("n", "dst")).alias("m")).select("src", F.col("m.dst").alias("dst")))
    links = written(confirmed(first, members), "near_copy_first_links")
    labels = _labels(links)

    now = written(hits.join(labels, "set", "left").withColumn("label", F.coalesce("label", "set")), "near_copy_labels")
    mixed = now.groupBy("pair").agg(F.min("label").alias("low"), F.max("label").alias("high")).where("low != high").select("pair")
    rest = now.join(written(mixed, "near_copy_mixed_pairs"), "pair").select("set", "label").distinct()
    rest = written(rest.join(members.select("set", "shingles"), "set"), "near_copy_rest")
    return _labels(links.union(written(across(rest), "near_copy_more_links")))


def rare_shingles(sets: DataFrame) -> DataFrame:
    """(shingle, label, size, indexed): the rarest shingles of each set, as many as two similar sets can't do without.

    Of two similar sets, the larger has their rarest common shingle among these,
    and the smaller has it among the fewer that are ``indexed``.
    """
    counts = slot_counts(sets.select("shingles"), lambda batch: batch.column(0).flatten().to_numpy().view(np.uint64))
    shared = sets.sparkSession.sparkContext.broadcast(counts)

    def chosen(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for label, own in zip(batch.column(0), batch.column(1)):
                own = own.values.to_numpy()
                size = len(own)
                own = own[np.lexsort((own, shared.value[_slots(own.view(np.uint64))]))][:size + 1 - -(-MIN_PERCENT * size // 100)]
                indexed = size + 1 - -(-2 * MIN_PERCENT * size // (100 + MIN_PERCENT))
                yield pa.RecordBatch.from_arrays(
                    [pa.array(own), pa.array([label.as_py()] * len(own), pa.binary()), pa.array(np.full(len(own), size)),
                     pa.array(np.arange(len(own)) < indexed)], names=["shingle", "label", "size", "indexed"])

    return sets.select("label", "shingles").mapInArrow(chosen, "shingle long, label binary, size long, indexed boolean")


def across(sets: DataFrame) -> DataFrame:
    """Links (src, dst) between similar sets of different labels, from (set, label, shingles).

    Labels meet if they share a rare shingle. A passage that fills most of many
    unlike texts isn't rare in any of them, so it brings none together. The sets
    of the smaller label are then compared with those of the larger one, block
    by block on both sides, and only links leave a task.
    """
    indexed = F.when(F.col("indexed"), F.col("size"))
    rare = written(rare_shingles(sets).groupBy("shingle", "label").agg(
        F.min("size").alias("least"), F.max("size").alias("most"), F.min(indexed).alias("least_indexed"),
        F.max(indexed).alias("most_indexed")), "near_copy_rare_shingles")
    sizes = written(sets.groupBy("label").agg(F.count(F.lit(1)).alias("n")), "near_copy_label_sizes")
    a, b = rare.alias("a"), rare.where("least_indexed is not null").alias("b")
    met = a.join(b, (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.label") != F.col("b.label"))
                 & (F.col("b.least_indexed") <= F.col("a.most")) & (MIN_PERCENT * F.col("a.least") <= 100 * F.col("b.most_indexed")))
    met = met.select(F.least("a.label", "b.label").alias("x"), F.greatest("a.label", "b.label").alias("y")).distinct()
    side = lambda x: sizes.select(F.col("label").alias(x), F.struct("n", "label").alias(f"{x}_size"))
    met = met.join(side("x"), "x").join(side("y"), "y")
    home, other = F.greatest("x_size", "y_size"), F.least("x_size", "y_size")
    met = written(met.select(home["label"].alias("home"), home["n"].alias("n"), other["label"].alias("label"), other["n"].alias("others")),
                  "near_copy_met_labels")

    blocks = written(met.groupBy("home").agg(F.ceil(F.first("n") / BLOCK).alias("blocks"), F.ceil(F.sum("others") / BLOCK).alias("chunks")),
                     "near_copy_blocks")
    every = lambda count: F.explode(F.sequence(F.lit(0).cast("long"), F.col(count) - 1))
    own = lambda count: F.pmod(F.xxhash64("set"), F.col(count))
    keys, lists = sets.select("set", "label"), sets.select("set", "shingles")
    inside = keys.join(blocks, F.col("label") == F.col("home")).select("home", own("blocks").alias("block"), every("chunks").alias("chunk"), "set")
    outside = keys.join(met.select("home", "label"), "label").join(blocks, "home").select(
        "home", every("blocks").alias("block"), own("chunks").alias("chunk"), "set")
    place = ["home", "block", "chunk"]
    outside = outside.join(lists, "set").select(*[F.col(c).alias(f"outside_{c}") for c in (*place, "set", "shingles")])
    return (outside.groupBy(*[f"outside_{c}" for c in place]).cogroup(inside.join(lists, "set").groupBy(*place))
            .applyInArrow(_compare, "src binary, dst binary"))


def _compare(outside: pa.Table, inside: pa.Table) -> pa.Table:
    """Every link between a set of ``outside`` and one of ``inside``."""
    shingle_lists = inside["shingles"].combine_chunks()
    values, sizes = shingle_lists.flatten().to_numpy(), shingle_lists.value_lengths().to_numpy()
    order = np.argsort(values, kind="stable")
    values, owners = values[order], np.repeat(np.arange(len(sizes)), sizes)[order]
    keys, links = inside["set"].to_pylist(), []
    for key, own in zip(outside["outside_set"].to_pylist(), outside["outside_shingles"]):
        own = own.values.to_numpy()
        start, end = np.searchsorted(values, own, "left"), np.searchsorted(values, own, "right")
        lengths = end - start
        at = np.repeat(start - np.cumsum(lengths) + lengths, lengths) + np.arange(lengths.sum())
        common = np.bincount(owners[at], minlength=len(sizes))
        links += [(key, keys[i]) for i in np.flatnonzero(100 * common >= MIN_PERCENT * (sizes + len(own) - common))]
    return pa.table({"src": pa.array([a for a, _ in links], pa.binary()), "dst": pa.array([b for _, b in links], pa.binary())})


def _grouped(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, digest, size, label) of every row of ``docs``; rows of one group share a label, blank texts have none."""
    id_type = docs.schema[id_col].dataType.simpleString()
    row = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[id_col], docs[text_col]).alias("digest"))
    texts = docs.select(row.alias("row"), docs[text_col].alias("text"))
    prints = written(texts.mapInArrow(
        _prints, f"row struct<id:{id_type},digest:long>, set binary, size long, signature binary"), "near_copy_prints")
    labels = linked_sets(prints.withColumn("row", F.col("row.digest")), texts.select(F.col("row.digest").alias("row"), "text"))
    return prints.select("row.*", "set", "size").join(written(labels, "near_copy_groups"), "set", "left").select(
        "id", "digest", "size", F.coalesce("label", "set").alias("label"))


def near_copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id, kept) of every row of ``docs``.

    ``component_id`` is the smallest id that near-copy links reach; the row with
    that id is kept. Null or blank texts have no shingles and are groups of
    their own. Rows that repeat an id with the same text get equal results; a
    row without an id isn't kept if its group has a row with one.
    """
    rows = _grouped(docs, id_col, text_col)
    first = written(rows.where("label is not null").groupBy("label").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("n"))
                    .where("n > 1").select("label", "first"), "near_copy_first_ids")
    component = F.coalesce("first", "id")
    return rows.join(first, "label", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, component.isNull()).alias("kept"))


def one_of_each_group(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the row of the smallest id from each group of near copies, and one of rows that are equal.

    Null and blank texts stay. Columns are unchanged.
    """
    rows = written(_grouped(docs, id_col, text_col).select(F.struct("id", "digest").alias("key"), "label"), "near_copy_rows")
    first = (rows.where("label is not null").groupBy("label")
             .agg(F.min(F.struct(F.col("key.id").isNull().alias("unnamed"), "key")).alias("first")).select("first.key"))
    kept = first.union(rows.where("label is null").select("key")).distinct()
    # A digest may stand for two texts by chance, but not for two of one id.
    key = F.struct(docs[id_col].alias("id"), F.xxhash64(docs[id_col], docs[text_col]).alias("digest"))
    return (docs.select(F.struct("*").alias("row"), key.alias("key")).join(written(kept, "near_copy_kept"), "key")
            .dropDuplicates(["key"]).select("row.*"))
