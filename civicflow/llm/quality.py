"""A quality classifier trained by two views that teach each other.

One classifier sees the words and the look of a text, the other what is known
about its page: language, source and length. Both start from a sample of labelled
documents. In each round they judge all documents, and each learns from those
that the other is sure about: Spark counts their features, and the view starts
again from these counts. At the end both are calibrated on labelled documents
that neither was trained on, and their evidence is added to score every document.
"""

from __future__ import annotations

import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, IntegerType

from civicflow.llm.common import written

#: Most labelled documents (on average) that both views start from, at any corpus size.
LABELLED = 12_000
#: A view is sure of a document at these log odds, about 95 to 5.
ROUNDS, SURE = 3, 2.9
#: A feature counts if so many documents have it. Features are hashed into so many slots.
MIN_DOCUMENTS, SLOTS = 3, 1 << 17

_WORD = re.compile(r"[^\W\d_]+")


def _slot(name: str) -> int:
    return zlib.crc32(name.encode("utf-8", "surrogatepass")) % SLOTS


def _tenths(part: int, whole: int) -> int:
    return min(10, 10 * part // max(1, whole))


def content_features(text: str | None) -> list[int]:
    """Slots for the text's distinct words and for shares of capitals, symbols and odd words."""
    text = text or ""
    found = _WORD.findall(text)
    shape = (f"upper {_tenths(sum(map(str.isupper, found)), len(found))}",
             f"symbols {_tenths(sum(map(text.count, '#*$%&|<>!{}[]=_')), len(found))}",
             f"words {len(found).bit_length()}")
    return sorted({_slot(w) for w in set(map(str.lower, found))} | {_slot(f"\0{x}") for x in shape})


def page_features(lang: str | None, source: str | None, n_chars: int | None) -> list[int]:
    """Slots for what is known about a page besides its text."""
    size = "none" if n_chars is None or n_chars != n_chars else int(n_chars).bit_length()
    return sorted({_slot(f"lang {lang}"), _slot(f"source {source}"), _slot(f"size {size}")})


class View:
    """Logistic regression over present features, trained by full-batch Adam on ``rows``.

    ``expected`` holds what other documents say about each feature; training
    starts there, and features that ``rows`` hardly show keep that weight.
    """

    def __init__(self, rows: pa.ListArray):
        sizes = rows.value_lengths().to_numpy()
        self.at, self.owner, self.count = rows.flatten().to_numpy(), np.repeat(np.arange(len(sizes)), sizes), len(sizes)
        self.seen = np.bincount(self.at, minlength=SLOTS) >= MIN_DOCUMENTS
        self.expected, self.weights, self.bias = np.zeros(SLOTS), np.zeros(SLOTS), 0.0

    def margins(self) -> np.ndarray:
        return np.bincount(self.owner, self.weights[self.at], self.count) + self.bias

    def expect(self, documents: np.ndarray, totals: np.ndarray, good: np.ndarray, chosen: np.ndarray) -> None:
        """Start again from ``documents``: how many poor and good ones of the ``totals`` have each feature."""
        odds = np.log((documents[1] + 1) / (totals[1] + 2)) - np.log((documents[0] + 1) / (totals[0] + 2))
        self.weights, self.bias = np.where(documents.sum(axis=0) >= MIN_DOCUMENTS, odds, 0.0), 0.0
        scale, self.bias = calibrate(self.margins()[chosen], good[chosen])
        self.expected = self.weights = scale * self.weights

    def fit(self, target: np.ndarray, chosen: np.ndarray, steps: int = 150, decay: float = 1e-3) -> None:
        """Learn ``target`` on the rows that ``chosen`` marks."""
        used = chosen[self.owner] & self.seen[self.at]
        at, owner, total = self.at[used], self.owner[used], max(1, chosen.sum())
        fixed = np.bincount(self.owner, np.where(self.seen, 0, self.weights)[self.at], self.count)
        weights, bias, mean, square = self.weights.copy(), self.bias, np.zeros(SLOTS + 1), np.zeros(SLOTS + 1)
        for step in range(1, steps + 1):
            z = np.bincount(owner, weights[at], self.count) + fixed + bias
            error = np.where(chosen, _sigmoid(z) - target, 0) / total
            slope = np.append(np.bincount(at, error[owner], SLOTS) + decay * (weights - self.expected), error.sum())
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope**2
            move = 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.99**step)) + 1e-6)
            weights -= move[:-1]
            bias -= move[-1]
        self.weights, self.bias = weights, float(bias)


def _sigmoid(z):
    return 1 / (1 + np.exp(-np.clip(z, -30, 30)))


def calibrate(margins: np.ndarray, target: np.ndarray) -> tuple[float, float]:
    """(a, b) such that sigmoid(a * margin + b) fits the share of good documents; a view that knows nothing gets a near 0."""
    a, b = 0.0, 0.0
    for _ in range(50):
        p = _sigmoid(a * margins + b)
        w, e = p * (1 - p) + 1e-6, p - target
        h = np.array([[(w * margins**2).sum() + 1, (w * margins).sum()], [(w * margins).sum(), w.sum() + 1e-3]])
        da, db = np.linalg.solve(h, [(e * margins).sum() + a, e.sum() + 1e-3 * b])
        a, b = a - da, b - db
    return max(0.0, float(a)), float(b)


@dataclass
class Evidence:
    """One view's calibrated weights; features that no document taught weigh nothing."""

    weights: np.ndarray
    bias: float

    @classmethod
    def of(cls, view: View, good: np.ndarray, held: np.ndarray) -> Evidence:
        """Calibrated on the rows that ``held`` marks."""
        a, b = calibrate(view.margins()[held], good[held])
        return cls(a * view.weights, a * view.bias + b)

    def margin(self, found: list[int]) -> float:
        return float(self.weights[found].sum()) + self.bias

    def margins(self, rows: pa.ListArray) -> np.ndarray:
        sizes = rows.value_lengths().to_numpy()
        return np.bincount(np.repeat(np.arange(len(sizes)), sizes), self.weights[rows.flatten().to_numpy()], len(sizes)) + self.bias


@dataclass
class QualityModel:
    """Both views; ``prior`` is the log odds of a good document, which either has counted."""

    content: Evidence
    page: Evidence
    prior: float

    def score(self, text: Column, lang: Column, source: Column, n_chars: Column) -> Column:
        """The probability that a document is good."""
        model = self

        def scored(texts: pd.Series, langs: pd.Series, sources: pd.Series, sizes: pd.Series) -> pd.Series:
            out = [model.content.margin(content_features(t)) + model.page.margin(page_features(x, s, n)) - model.prior
                   for t, x, s, n in zip(texts, langs, sources, sizes)]
            return pd.Series(_sigmoid(np.array(out, float)))

        return F.pandas_udf(scored, DoubleType())(text, lang, source, n_chars)


def taught(features: DataFrame, judges: list[Evidence]) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each view, what the other one teaches it: (documents with each feature, all documents), poor and good ones apart.

    Every document counts of which the other view is sure. Tasks add up their
    own documents, so only sums over the ``SLOTS`` features leave them.
    """
    shared = features.sparkSession.sparkContext.broadcast(judges)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros((2, 2, SLOTS + 1), np.int64)  # view, label, feature; the last one counts documents
        for batch in batches:
            for view, rows in enumerate(batch.columns):
                margins = shared.value[1 - view].margins(batch.column(1 - view))
                sizes, slots = rows.value_lengths().to_numpy(), rows.flatten().to_numpy()
                for label, sure in enumerate((margins <= -SURE, margins >= SURE)):
                    sums[view, label, :SLOTS] += np.bincount(slots[np.repeat(sure, sizes)], minlength=SLOTS)
                    sums[view, label, SLOTS] += sure.sum()
        places = np.flatnonzero(sums)
        yield pa.RecordBatch.from_arrays([pa.array(places), pa.array(sums.ravel()[places])], names=["place", "n"])

    table = (features.select("content", "page").mapInArrow(counted, "place long, n long").groupBy("place")
             .agg(F.sum("n").alias("n")).toArrow())
    sums = np.zeros(4 * (SLOTS + 1), np.int64)
    sums[table["place"].to_numpy()] = table["n"].to_numpy()
    return [(view[:, :SLOTS], view[:, SLOTS]) for view in sums.reshape(2, 2, -1)]


def co_train(content: pa.ListArray, page: pa.ListArray, good: np.ndarray, features: DataFrame) -> QualityModel:
    """Train both views on labelled rows (``good`` is 1 or 0), and let them teach each other with all of ``features``."""
    held = np.arange(len(good)) % 5 == 0
    views = View(content), View(page)
    for turn in range(ROUNDS):
        for view in views:
            view.fit(good, ~held)
        judges = [Evidence.of(view, good, held) for view in views]
        if turn < ROUNDS - 1:
            for view, (documents, totals) in zip(views, taught(features, judges)):
                if totals.all():  # one kind alone shows no difference
                    view.expect(documents, totals, good, ~held)
    share = np.clip(good[held].mean() if held.any() else 0.5, 0.01, 0.99)
    return QualityModel(*judges, float(np.log(share / (1 - share))))


def train_quality(docs: DataFrame, labels: DataFrame) -> QualityModel:
    """Learn from ``labels`` (doc_id, quality, toxic) what a good document is: of quality and not toxic.

    All documents take part in the lessons between the views. The labelled ones that both start from
    are drawn by a hash of their id. Of conflicting labels the worst counts; labels without a
    document, and null labels, are ignored. Without any label every document scores 0.5.
    """
    worst = (labels.where("doc_id is not null and quality is not null").groupBy("doc_id")
             .agg((F.min(F.when(F.coalesce("toxic", F.lit(0)) > 0, 0).otherwise(F.col("quality"))) > 0).cast("double").alias("good")))
    slots = ArrayType(IntegerType())
    words = F.pandas_udf(lambda t: t.map(content_features), slots)
    facts = F.pandas_udf(lambda x, s, n: pd.Series([page_features(*v) for v in zip(x, s, n)], dtype=object), slots)
    features = written(docs.select("doc_id", words(docs["text"]).alias("content"),
                                   facts(docs["lang"], docs["source"], docs["n_chars"]).alias("page")), "quality_features")
    draw = F.pmod(F.xxhash64("doc_id", F.lit("sample")), F.lit(1 << 30)) / float(1 << 30)
    taken = worst.withColumn("draw", draw).where(F.col("draw") < LABELLED / max(1, worst.count()))
    sample = features.join(taken, "doc_id").select("draw", "good", "content", "page").toArrow().sort_by("draw")
    return co_train(sample["content"].combine_chunks(), sample["page"].combine_chunks(),
                    sample["good"].to_numpy().astype(float), features)


def with_quality(docs: DataFrame, labels: DataFrame, name: str = "quality_score") -> DataFrame:
    """``docs`` with the probability that each document is good; null and empty texts are scored like others.

    An existing column called ``name`` is replaced.
    """
    model = train_quality(docs, labels)
    return docs.withColumn(name, model.score(docs["text"], docs["lang"], docs["source"], docs["n_chars"]))
