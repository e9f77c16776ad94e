"""Quality rules that measure how much of a text repeats itself.

Rolling hashes of several n-gram lengths mark the words that lie in an n-gram
seen earlier in the same text; the share of characters in those words, and in
lines seen earlier, decides whether the text is kept. Each text is judged
alone, so the job is one pass without a shuffle.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from civicflow.llm.common import rolling_hashes, word_hashes, words

#: Largest share of characters in repeated n-grams, by n-gram length.
NGRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
#: Largest share of lines, and of characters in lines, that repeat an earlier line.
LINE_LIMIT, LINE_CHARS_LIMIT = 0.30, 0.20
MIN_WORDS, WINDOW, MAX_REPEATED_PERCENT = 10, 5, 20

_SPACE = re.compile(r"[ \t-\r]+")
_SYMBOL = re.compile(r"[#*$%&|<>]")

COLUMNS = {
    "n_words": pa.int64(), "word_chars": pa.int64(), "n_symbols": pa.int64(), "n_dup_lines": pa.int64(),
    "n_repeat_words": pa.int64(), "base_failed": pa.bool_(), "kept": pa.bool_(),
    "repeated_char_share": pa.float64(), "dup_line_char_share": pa.float64(),
}


def _covered(repeated: np.ndarray, length: int, count: int) -> np.ndarray:
    """Which of ``count`` words lie in a window that ``repeated`` marks."""
    edges = np.zeros(count + 1, np.int64)
    starts = np.flatnonzero(repeated)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + length, -1)
    return np.cumsum(edges[:-1]) > 0


def measure(text: str | None) -> tuple:
    """The values of ``COLUMNS`` for one text."""
    tokens = words(text)
    text, n = text or "", len(tokens)
    word_chars = len(text) - sum(map(len, _SPACE.findall(text)))
    seen: set[str] = set()
    n_lines = n_dup_lines = dup_line_chars = 0
    for line in text.split("\n"):
        if _SPACE.fullmatch(line) or not line:
            continue
        n_lines += 1
        if line in seen:
            n_dup_lines += 1
            dup_line_chars += len(line)
        seen.add(line)

    hashes, n_repeat_words, worst, share = word_hashes(tokens, n), 0, 0.0, 0.0
    lengths = None
    for size, limit in NGRAM_LIMITS.items():
        grams = rolling_hashes(hashes, size)
        _, first, which, counts = np.unique(grams, return_index=True, return_inverse=True, return_counts=True)
        if len(first) == len(grams):
            break  # without a repeated n-gram there is no longer one either
        if size == WINDOW:
            n_repeat_words = int(_covered(counts[which] > 1, size, n).sum())
        if lengths is None:
            lengths = np.fromiter((len(w.decode("utf-8", "surrogatepass")) for w in tokens), np.int64, n)
        later = np.ones(len(grams), bool)
        later[first] = False
        part = float(lengths[_covered(later, size, n)].sum()) / max(1, word_chars)
        share, worst = max(share, part), max(worst, part / limit)

    base_failed = n < MIN_WORDS or 100 * n_repeat_words > MAX_REPEATED_PERCENT * n
    line_share = dup_line_chars / max(1, len(text))
    kept = not base_failed and worst <= 1 and n_dup_lines <= LINE_LIMIT * n_lines and line_share <= LINE_CHARS_LIMIT
    return n, word_chars, len(_SYMBOL.findall(text)), n_dup_lines, n_repeat_words, base_failed, kept, share, line_share


def _profiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = [measure(t.as_py()) for t in batch.column(1)]
        columns = list(zip(*rows)) or [()] * len(COLUMNS)
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), *(pa.array(v, kind) for v, kind in zip(columns, COLUMNS.values()))],
            names=["id", *COLUMNS])


def repetition_profile(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``id_col`` and the measures and verdict of each text; one row per input row.

    A null or blank text has no words and fails. Null and repeated ids stay as
    they are; other columns of ``docs`` are left out, so none can clash.
    """
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))
    schema = (f"id {rows.schema['id'].dataType.simpleString()}, n_words long, word_chars long, n_symbols long, "
              "n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
              "repeated_char_share double, dup_line_char_share double")
    return rows.mapInArrow(_profiles, schema).withColumnRenamed("id", id_col)
