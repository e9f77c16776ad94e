"""The co-trained quality classifier on small made-up documents."""

import random

import pytest
from pyspark.sql import functions as F

from civicflow.llm.quality import with_quality

RNG = random.Random(8)
SHARED, GOOD, POOR = ([f"{kind}{''.join(RNG.choices('abcdefgh', k=5))}" for _ in range(n)] for kind, n in (("s", 300), ("g", 300), ("p", 300)))
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, quality_score string"


def document(i: int, good: bool, late: bool) -> tuple:
    """Words of its kind among others; half the words of ``late`` documents are in no labelled one."""
    kind = GOOD if good else POOR
    text = " ".join(RNG.choices(SHARED, k=30) + RNG.choices(kind if late else kind[:150], k=6))
    return i, text, "en", "books" if good != (RNG.random() < 0.01) else "spam", len(text), "old"


@pytest.fixture(scope="module")
def table(spark):
    truth = {i: bool(i % 3) for i in range(2400)}
    rows = [document(i, good, i >= 800) for i, good in truth.items()]
    labels = [(i, int(truth[i] or i % 2), int(not truth[i] and i % 2)) for i in range(400)]  # poor: of no quality, or toxic
    odd = [(None, None, None, None, None, None), (5000, "", "en", "books", 0, "x")]
    return (truth, spark.createDataFrame(rows + odd, SCHEMA).repartition(4),
            spark.createDataFrame([*labels, (None, 1, 0), (1, None, None), (9999, 1, 0)], "doc_id long, quality int, toxic int"))


def test_unlabelled_documents_are_told_apart(table):
    truth, docs, labels = table
    scored = with_quality(docs, labels)
    assert scored.columns == docs.columns
    found = {r["doc_id"]: r["quality_score"] for r in scored.collect()}
    assert len(found) == len(truth) + 2 and all(0 <= p <= 1 for p in found.values())
    right = lambda ids: sum((found[i] >= 0.5) == truth[i] for i in ids) / len(ids)
    assert right(range(400, 800)) >= 0.97 and right(range(800, 2400)) >= 0.97


def test_words_are_learned_from_unlabelled_documents(table):
    truth, docs, labels = table
    blind = docs.withColumn("source", F.when(F.col("doc_id") < 2000, F.col("source")))  # the last ones have their words only
    found = {r["doc_id"]: r["quality_score"] for r in with_quality(blind, labels).where("doc_id between 2000 and 2399").collect()}
    right = sum((p >= 0.5) == truth[i] for i, p in found.items()) / len(found)
    assert right >= 0.97


def test_no_labels_and_no_documents(table):
    _, docs, labels = table
    assert {r["quality_score"] for r in with_quality(docs, labels.limit(0)).collect()} == {0.5}
    assert with_quality(docs.limit(0), labels).count() == 0
