"""Small helpers shared by the text operators."""

from __future__ import annotations

from collections.abc import Iterable

import numpy as np
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from civicflow.session import new_run_dir

#: Odd multiplier of the rolling hashes (the golden ratio in 64 bits).
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def text_key(text: str | Column = "text") -> Column:
    """16 bytes that stand for a text, so that equal texts can be treated once; null for null."""
    return F.unhex(F.md5(text))


def written(df: DataFrame, name: str) -> DataFrame:
    """``df`` as a Parquet table in the shared output folder.

    It cuts the lineage, survives lost executors, and tells the planner the
    table's real size, so that joins with a small result need no shuffle.
    """
    path = new_run_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def words(text: str | None, lower: bool = False) -> list[bytes]:
    """Words between ASCII white space, as UTF-8; ``lower`` changes A-Z only."""
    raw = (text or "").encode("utf-8", "surrogatepass")
    return (raw.lower() if lower else raw).split()


def word_hashes(tokens: Iterable[bytes], count: int) -> np.ndarray:
    """A 64-bit hash of each word, the same on every machine."""
    return np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, count)


def rolling_hashes(values: np.ndarray, length: int) -> np.ndarray:
    """A 64-bit hash of each window of ``length`` values; empty if there are fewer values."""
    count = max(0, len(values) - length + 1)
    out = np.zeros(count, np.uint64)
    for i in range(length):
        out *= MULTIPLIER
        out += values[i:i + count]
    out ^= out >> np.uint64(31)
    out *= MULTIPLIER
    return out ^ (out >> np.uint64(29))
