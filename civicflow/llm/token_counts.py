"""Documents and their lengths in flat token files that have no index.

A file holds unsigned little-endian token ids of 16 or 32 bits, one document
after the other, each closed by a separator id. Spark's text reader splits the
files at the separator's bytes, so no task holds a whole file. Those bytes may
also lie across two ids; hence pieces are joined to blocks again, all places
with these bytes are found with one vectorised comparison for each block, and a
prefix scan over the blocks of a file tells which of them are ids, and carries
the begin of a document across the bounds of blocks.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

#: Tokens that are compared at a time, longer documents aside.
BLOCK_TOKENS = 1 << 20
#: Length of the UTF-8 byte-order mark, which the text reader drops at the begin of a file.
ORDER_MARK = 3


def _cut(mark: bytes) -> bytes:
    """Bytes at which files are split: the separator's, or a byte not in them if they can overlap themselves.

    Readers that begin at different places would split a row of overlapping ones differently.
    """
    if any(mark.startswith(mark[i:]) for i in range(1, len(mark))):
        return next(bytes([x]) for x in b"\xef\xbb\xbf\n" if x not in mark)
    return mark


def _ends(mark: bytes, cut: bytes):
    before = mark[1:] if cut == mark else b""  # what a separator can share with the end of the block before

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        part = 0
        for batch in batches:
            sizes = pc.binary_length(batch.column(3)).to_numpy(zero_copy_only=False).astype(np.int64) + len(cut)
            blocks = (np.cumsum(sizes) // (len(mark) * BLOCK_TOKENS)).tolist()
            rows = zip(*(batch.column(i).to_pylist() for i in range(3)), blocks, batch.column(3))
            for (file, size, split, _), pieces in groupby(rows, key=lambda r: r[:4]):
                data = np.frombuffer(before + b"".join(p[4].as_py() + cut for p in pieces), np.uint8)
                places = max(0, len(data) - len(mark) + 1)
                same = np.logical_and.reduce([data[i:i + places] == x for i, x in enumerate(mark)])
                found = np.flatnonzero(same) + len(mark) - len(before)
                part += 1
                yield pa.RecordBatch.from_arrays(
                    [pa.array([file]), *(pa.array([x], pa.int64()) for x in (size, split, part, len(data) - len(before))), pa.array([found], pa.list_(pa.int64()))],
                    names=["file", "size", "split", "part", "bytes", "ends"])
    return scan


def document_lengths(spark: SparkSession, folder: str, separator: int, width: int = 4) -> DataFrame:
    """(file, document, start, n_tokens) of every document in the token files of ``folder``.

    ``width`` is the number of bytes of an id: 2 for vocabularies below 65,536
    entries, else 4. ``n_tokens`` counts the separator. Tokens after a file's last separator are
    an unfinished document and not listed. Files may have any size; a single document must stay below 2 GB.
    """
    mark = separator.to_bytes(width, "little")
    cut = _cut(mark)
    pieces = spark.read.option("lineSep", cut.decode("latin-1")).option("encoding", "ISO-8859-1").text(folder).select(
        F.col("_metadata.file_path").alias("file"), F.col("_metadata.file_size").alias("size"),
        F.col("_metadata.file_block_start").alias("split"), F.col("value").cast("binary").alias("piece"))
    blocks = pieces.mapInArrow(_ends(mark, cut), "file string, size long, split long, part long, bytes long, ends array<long>")
    before = Window.partitionBy("file").orderBy("split", "part").rowsBetween(Window.unboundedPreceding, -1)
    # The reader's pieces add up to the file, or to ``cut`` more if it doesn't end with it.
    missing = F.when(F.sum("bytes").over(Window.partitionBy("file")).isin(F.col("size"), F.col("size") + len(cut)), 0).otherwise(ORDER_MARK)
    placed = blocks.withColumn("first", missing + F.coalesce(F.sum("bytes").over(before), F.lit(0)))
    whole = F.filter(F.transform("ends", lambda end: F.col("first") + end), lambda end: (end % width == 0) & (end <= F.col("size")))
    ends = placed.select("file", "split", "part", F.transform(whole, lambda end: F.floor(end / width)).alias("ends"))
    scanned = ends.select("file", "ends", F.coalesce(F.max(F.array_max("ends")).over(before), F.lit(0)).alias("open"),
                          F.coalesce(F.sum(F.size("ends")).over(before), F.lit(0)).alias("earlier"))
    start = lambda i: F.when(i == 0, F.col("open")).otherwise(F.get("ends", i - 1))
    path = F.url_decode(F.replace("file", F.lit("+"), F.lit("%2B")))  # file metadata name files as URIs
    return scanned.select(path.alias("file"), F.inline(F.transform("ends", lambda end, i: F.struct(
        (F.col("earlier") + i).alias("document"), start(i).alias("start"), (end - start(i)).alias("n_tokens")))))
