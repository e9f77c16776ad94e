"""Packing tokenised documents into training sequences without padding.

Full sequences are cut off a document first. What remains falls into a class by
its length: over a half of the capacity, over a third, and so on. A class fills
each of its sequences with the same fixed number of documents, one, two, and so
on, and the next document is cut once to fill the gap behind them. Workers do
this independently for the documents they read, so nothing is shuffled and no
worker holds more than one open sequence per class. What is left at the end of a
partition is joined up, and the last sequence split into lengths that are powers of two.
"""

from __future__ import annotations

import os
from array import array
from collections.abc import Iterator
from functools import lru_cache
from string import punctuation

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame

#: Documents shorter than the capacity by this factor share a class.
SMALLEST_CLASS = 32
SCHEMA = "start long, length long, doc_tokens long, sequence_id long, offset long, ids binary"


class _Unsafe(Exception):
    """The text can't be tokenised word by word."""


def _letters() -> dict[int, str]:
    """The printable letter by which byte-level vocabularies write each byte."""
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    hidden = iter(range(256, 512))
    return {b: chr(b if b in shown else next(hidden)) for b in range(256)}


class WordCache(dict):
    """Token ids, as little-endian 32-bit bytes, of words that follow ``prefix``.

    The tokenizer never joins characters across a single space between two
    others, so a text's ids are those of its words in a row, and a frequent
    word is tokenised once. The same holds for a line break within a word and
    for the punctuation behind letters. A cache that reaches ``limit`` words
    drops those that were not met since it last did. Words joined by a line
    break seldom recur and are not kept.
    """

    LONGEST = 100

    def __init__(self, tokenizer, limit: int, prefix: str = "", first: WordCache | None = None):
        super().__init__()
        self.tokenizer, self.limit, self.prefix, self.first = tokenizer, limit, prefix, first if first is not None else self
        self.older: dict[str, bytes] = {}
        self.letters = _letters()
        self.spelled_prefix = prefix.translate(self.letters)
        self.tokenize = tokenizer.model.tokenize
        self.line_break = self._whole("\n")

    def _whole(self, text: str) -> bytes:
        return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)

    def _spelled(self, letters: str) -> bytes:
        return _bytes([t.id for t in self.tokenize(self.spelled_prefix + letters)])

    def _ids(self, word: str) -> bytes:
        if word.isalpha():
            return self._spelled(word.encode().decode("latin-1").translate(self.letters))
        if not word or word[0].isspace() or word[-1].isspace():
            raise _Unsafe
        head, *lines = word.split("\n")
        if lines and not any(not x or x[0].isspace() or x[-1].isspace() for x in (head, *lines)):
            return self.line_break.join([self[head], *map(self.first.__getitem__, lines)])
        letters = word.rstrip(punctuation)
        if letters != word and letters.isalpha():
            return self[letters] + self.first[word[len(letters):]]
        return self._whole(self.prefix + word)

    def __missing__(self, word: str) -> bytes:
        ids = self.older.get(word)
        if ids is None:
            ids = self._spelled(word) if word.isascii() and word.isalpha() else self._ids(word)
            if len(word) > self.LONGEST or "\n" in word:
                return ids
        if len(self) >= self.limit:
            self.older = dict(self)
            self.clear()
        self[word] = ids
        return ids


def _bytes(ids: list[int]) -> bytes:
    out = array("I", ids)
    if out.itemsize != 4:
        raise RuntimeError("32-bit token ids need a 4-byte unsigned int")
    return out.tobytes()


class Encoder:
    """Texts to token ids with a byte-level BPE file of the ``tokenizers`` library."""

    def __init__(self, path: str):
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(path)
        self.first = WordCache(self.tokenizer, 100_000)
        self.later = WordCache(self.tokenizer, 400_000, " ", self.first)

    def __call__(self, text: str | None) -> bytes:
        if not text:
            return b""
        head, *rest = text.split(" ")
        try:
            return self.first[head] + b"".join(map(self.later.__getitem__, rest))
        except _Unsafe:
            return _bytes(self.tokenizer.encode(text, add_special_tokens=False).ids)


@lru_cache(maxsize=1)
def _encoder(path: str, changed: int) -> Encoder:
    """The encoder of a file as of its last change, kept with its words for the next tasks of this worker."""
    return Encoder(path)


Piece = tuple[object, int, int, int, bytes]  # document, start, length, the document's tokens, ids


def cut(piece: Piece, length: int) -> tuple[Piece, Piece]:
    """The first ``length`` ids of a piece, and the rest."""
    doc, start, size, total, ids = piece
    return (doc, start, length, total, ids[:4 * length]), (doc, start + length, size - length, total, ids[4 * length:])


class Bins:
    """Open sequences of one worker: one for each class, and one whose gap waits for the next document."""

    def __init__(self, capacity: int, first_id: int):
        self.capacity, self.next_id, self.open = capacity, first_id, {}
        self.pieces: list[Piece] = []
        self.gap = 0

    def _close(self, pieces: list[Piece]) -> Iterator[tuple]:
        offset = 0
        for doc, start, length, total, ids in pieces:
            yield doc, start, length, total, self.next_id, offset, ids
            offset += length
        self.next_id += 1

    def _fill(self, piece: Piece) -> Iterator[tuple]:
        """Put the piece, or its beginning, into the gap; returns what is left of it."""
        first, rest = cut(piece, min(self.gap, piece[2]))
        self.pieces.append(first)
        self.gap -= first[2]
        if not self.gap:
            yield from self._close(self.pieces)
        return rest

    def add(self, piece: Piece) -> Iterator[tuple]:
        """Place a document; gives the pieces of all sequences that it fills."""
        if self.gap:
            piece = yield from self._fill(piece)
        while piece[2] >= self.capacity:
            first, piece = cut(piece, self.capacity)
            yield from self._close([first])
        if piece[2]:
            count = min(self.capacity // piece[2], SMALLEST_CLASS)
            waiting = self.open.setdefault(count, [])
            waiting.append(piece)
            if len(waiting) == count:
                self.pieces = self.open.pop(count)
                self.gap = self.capacity - sum(p[2] for p in self.pieces)
                if not self.gap:
                    yield from self._close(self.pieces)

    def rest(self) -> Iterator[tuple]:
        """The pieces still waiting, joined up."""
        left = [p for waiting in self.open.values() for p in waiting]
        left += self.pieces if self.gap else []
        size = sum(p[2] for p in left)
        last = size % self.capacity
        lengths = [self.capacity] * (size // self.capacity) + [1 << b for b in range(last.bit_length() - 1, -1, -1) if last >> b & 1]
        self.open, self.pieces, self.gap = {}, [], 0
        left.reverse()
        for length in lengths:
            self.pieces, self.gap = [], length
            while self.gap:
                piece = yield from self._fill(left.pop())
                if piece[2]:
                    left.append(piece)


def pack(docs: DataFrame, tokenizer_file: str, capacity: int = 1024, separator: int = 0,
         id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The pieces of all documents with their place in a sequence, and their token ids.

    ``start`` counts the document's ids before the piece, ``offset`` the ids
    before it in its sequence, ``doc_tokens`` the ids of the document with its
    final ``separator``. ``ids`` holds unsigned 32-bit little-endian ids. A null
    or empty text is one piece with the separator alone. Rows with a null or
    repeated id are packed as documents of their own.
    """
    if capacity < 1:
        raise ValueError("capacity must be positive")
    rows = docs.select(docs[id_col].alias("id"), docs[text_col].cast("string").alias("text"))

    def packed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode, end = _encoder(tokenizer_file, os.stat(tokenizer_file).st_mtime_ns), _bytes([separator])
        bins = Bins(capacity, TaskContext.get().partitionId() << 36)
        kinds = [None, *[pa.int64()] * 5, pa.binary()]

        def batch_of(found: list[tuple]) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(v, k) for v, k in zip(zip(*found), kinds)],
                names=["id", "start", "length", "doc_tokens", "sequence_id", "offset", "ids"])

        done: list[tuple] = []
        for batch in batches:
            kinds[0] = batch.schema.field(0).type
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(text.as_py()) + end
                done += bins.add((doc, 0, len(ids) // 4, len(ids) // 4, ids))
                if len(done) >= 5000:
                    yield batch_of(done)
                    done = []
        done += bins.rest()
        if done:
            yield batch_of(done)

    return rows.mapInArrow(packed, f"id {rows.schema['id'].dataType.simpleString()}, {SCHEMA}").withColumnRenamed("id", id_col)
