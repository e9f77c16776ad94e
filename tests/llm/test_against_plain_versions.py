"""Text operators against brute force, on empty tables, and chained over the smallest table set."""

import os
import random
import re

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicflow.llm.line_templates import drop_recurring_lines
from civicflow.llm import near_copies
from civicflow.llm.near_copies import near_copy_groups, one_of_each_group
from civicflow.llm.page_text import extract_text
from civicflow.llm.queries import read_table
from civicflow.llm.repeats import drop_repeats
from civicflow.llm.repetition import repetition_profile

RNG = random.Random(17)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(2000)]


def prose(n: int) -> list[str]:
    return RNG.choices(WORDS, k=n)


def shingles(text: str | None) -> set[tuple]:
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_copy_groups_equal_brute_force(spark):
    common, base = prose(160), prose(120)
    texts = [" ".join(prose(20) + common + prose(20)) for _ in range(25)]  # alike in 80 % of each, but not enough for a link
    texts += [" ".join(common + prose(RNG.randint(2, 14))) for _ in range(15)]
    for _ in range(40):
        words = base[:]
        for _ in range(RNG.randint(0, 6)):
            words[RNG.randrange(120)] = "NEW"
        texts.append(" ".join(words))
    texts += ["One two", "one  TWO", "one two three", "", None, "É a", "é a"]
    sets = [shingles(t) for t in texts]
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and 100 * len(a & b) >= 75 * len(a | b) and group[i] != group[j]:
                low, high = sorted((group[i], group[j]))
                group = [low if g == high else g for g in group]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").withColumn("label", F.lit("x"))
    found = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_copy_groups(docs).collect()}
    assert found == {i: (len(s), g, i == g) for i, (s, g) in enumerate(zip(sets, group))}
    assert {r["doc_id"] for r in one_of_each_group(docs).collect()} == {i for i, g in enumerate(group) if i == g}


def test_groups_are_compared_block_by_block_and_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(near_copies, "BLOCK", 3)
    bases = [RNG.sample(range(-10**12, 10**12), RNG.choice([1, 4, 20, 60])) for _ in range(6)]
    sets = [frozenset(RNG.sample(base, max(1, len(base) - RNG.randint(0, 9)))) | set(RNG.sample(range(10**6), RNG.randint(0, 6)))
            for base in bases for _ in range(20)]
    rows = [(bytes([i]), bytes([i % 7 if i % 3 else 0]), sorted(s)) for i, s in enumerate(sets)]
    found = near_copies.across(spark.createDataFrame(rows, "set binary, label binary, shingles array<long>")).collect()
    expected = {(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if rows[i][1] != rows[j][1] and 100 * len(a & b) >= 75 * len(a | b)}
    links = [tuple(sorted((r["src"][0], r["dst"][0]), reverse=True)) for r in found]
    assert len(expected) > 100 and len(links) == len(set(links)) and set(links) == expected


def test_texts_that_only_share_a_long_passage_never_meet(spark):
    passage = RNG.sample(range(10**9, 10**10), 80)
    rows = [(i.to_bytes(2), i.to_bytes(2), sorted(passage + RNG.sample(range(10**9), 20))) for i in range(500)]
    sets = spark.createDataFrame(rows, "set binary, label binary, shingles array<long>")
    assert near_copies.rare_shingles(sets).where("indexed").groupBy("shingle").count().where("count > 9").isEmpty()


def test_repetition_counts_equal_brute_force(spark):
    texts = ["\n".join(" ".join(RNG.choices(["a", "b", "#c", "é", "<d>"], k=RNG.randint(0, 7))) for _ in range(RNG.randint(1, 9))) for _ in range(200)]
    texts += [None, "", "\x0b \t", "x y z"]
    found = {r["doc_id"]: r for r in repetition_profile(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i, text in enumerate(texts):
        words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
        grams = [tuple(words[k:k + 5]) for k in range(len(words) - 4)]
        covered = {k + j for k, g in enumerate(grams) if grams.count(g) > 1 for j in range(5)}
        lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        expected = (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered))
        r = found[i]
        assert (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"]) == expected, text
        assert r["base_failed"] == (len(words) < 10 or 100 * len(covered) > 20 * len(words)) and not (r["kept"] and r["base_failed"])


@pytest.mark.parametrize("operator", [drop_recurring_lines, near_copy_groups, one_of_each_group, drop_repeats])
def test_no_documents(spark, operator):
    assert operator(spark.createDataFrame([], "doc_id long, text string")).isEmpty()


def test_no_pages(spark):
    assert extract_text(spark.createDataFrame([], "page_id long, url string, html string")).isEmpty()


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_the_pipeline_ends_with_packed_documents(spark, folder):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    docs = given = read_table(spark, tables, "documents")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = corpus_pipeline.written(stage(spark, docs, tables), "stage_test")
        assert docs.schema == given.schema
    left = {r[0] for r in docs.select("doc_id").collect()}
    assert 0.3 * given.count() < len(left) < given.count()
    packed = corpus_pipeline.run(spark, tables)
    assert {r[0] for r in packed.select("doc_id").distinct().collect()} == left


def test_leaks_go_by_row_where_ids_repeat_or_are_missing(spark):
    tables = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    item = read_table(spark, tables, "benchmark").first()["text"]
    # Made-up documents: one of each pair holds the item.
    rows = [(None, f"before it {item}"), (None, "plain words"), (1, item), (1, "other words"), (2, None), (2, "")]
    left = corpus_pipeline.drop_leaks(spark, spark.createDataFrame(rows, "doc_id long, text string"), tables)
    assert {tuple(r) for r in left.collect()} == {(None, "plain words"), (1, "other words"), (2, None), (2, "")}
