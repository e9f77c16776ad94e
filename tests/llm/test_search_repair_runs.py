"""Vector search, conversation repair and periodic runs against plain versions, on small made-up rows."""

import random
from functools import cache

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm.conversation_repair import MUST_GO, block_tables, repair_plans, repair_summary, repaired_messages
from civicflow.llm.metric_tree import MetricTree, nearest_by_product, whole_numbers
from civicflow.llm.periodic_runs import find_runs, periodic_runs

RNG = random.Random(11)


def best(ids, vectors, own, query, k):
    return sorted((-int(v @ query), i) for i, v in zip(ids.tolist(), vectors) if i != own)[:k]


@pytest.mark.parametrize("kind", ["spread", "clusters", "ties", "equal", "large"])
def test_tree_search_equals_a_scan(kind):
    random_numbers = np.random.default_rng(5)
    vectors = random_numbers.integers(-90, 90, (6000, 6))
    if kind == "clusters":
        vectors = vectors[random_numbers.integers(0, 9, 6000)] * 5 + random_numbers.integers(-3, 3, (6000, 6))
    elif kind == "ties":
        vectors = vectors // 60
    elif kind == "equal":
        vectors[:5000] = vectors[0]
    elif kind == "large":
        vectors = vectors * (1 << 22)
    ids = random_numbers.permutation(6000)
    tree = MetricTree(ids, vectors)
    for i in range(0, 6000, 150):
        assert tree.search(int(ids[i]), vectors[i], 5) == best(ids, vectors, int(ids[i]), vectors[i], 5)


def test_search_leaves_unusable_vectors_out(spark):
    rows = [(1, [1.0, 0.5]), (2, [1.0, 0.5]), (3, [0.1, -2.0]), (4, None), (5, [1.0, None]), (6, [float("nan"), 1.0]),
            (7, [float("inf"), 1.0]), (8, [3.0]), (None, [1.0, 1.0])]
    table = spark.createDataFrame(rows, "id long, x array<float>").select("id", whole_numbers("x").alias("vector"))
    found = {(r["query_id"], r["rank"]): (r["id"], r["score"]) for r in nearest_by_product(table, table).collect()}
    assert found == {(1, 1): (2, 256**2 + 128**2), (1, 2): (3, 256 * 25 - 128 * 512), (2, 1): (1, 256**2 + 128**2),
                     (2, 2): (3, 256 * 25 - 128 * 512), (3, 1): (1, 256 * 25 - 128 * 512), (3, 2): (2, 256 * 25 - 128 * 512)}
    assert nearest_by_product(table.limit(0), table).count() == nearest_by_product(table, table.limit(0)).count() == 0


def cheapest(symbols):
    """(cost, edits) over all ways to edit, with three inserts in a row at most."""
    keeps = {"": "su", "s": "u", "u": "a", "a": "u"}

    @cache
    def rest(i, last, inserts):
        ways = [(0, "")] if i == len(symbols) and last in ("", "a") else []
        due = "a" if last == "u" else "u"
        if inserts < 3:
            cost, edits = rest(i, due, inserts + 1)
            ways.append((cost + 2, "I" + edits))
        if i < len(symbols):
            symbol, late = symbols[i], int(4 <= symbols[i] < MUST_GO)
            cost, edits = rest(i + 1, last, 0)
            ways.append((cost + 3, "D" + edits))
            if symbol != MUST_GO:
                cost, edits = rest(i + 1, due, 0)
                ways.append((cost + 2 + late, "R" + edits))
                role = "sua?"[symbol % 4]
                if role in keeps[last]:
                    cost, edits = rest(i + 1, role, 0)
                    ways.append((cost + late, "K" + edits))
        return min(ways, default=(10**6, ""))

    return rest(0, "", 0)


def test_repairs_are_the_cheapest():
    for size in [0, 1, 2, 3, 4, 5, 8, 9, 23] * 60:
        symbols = bytes(RNG.choices(range(9), [3, 9, 9, 1, 1, 2, 2, 1, 2], k=size))
        assert block_tables().repair(symbols) == cheapest(symbols)


def test_conversations_are_mended(spark):
    # Made-up chat turns for the test; conversation 3 has lost all of its messages.
    turns = [(1, 0, "system", "Be kind."), (1, 1, "user", "Hi."), (1, 2, "user", "Hi."), (1, 5, "assistant", "Hello"), (1, 5, "assistant", "Hello"),
             (2, None, None, None), (2, 0, "assistant", "So?"), (None, 0, "user", "Why?"), (None, 1, "tool", "42!")]
    messages = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").withColumn("audit", F.lit("x"))
    plans = repair_plans(messages, spark.createDataFrame([(1,), (2,), (3,), (None,), (1,)], "conv_id long")).cache()
    assert {r["conv_id"]: tuple(r)[1:] for r in plans.collect()} == {
        1: (2, 0, 2, 1, 2, 7, "KKDKD"), 2: (0, 1, 0, 0, 1, 5, "DIK"), 3: (0, 0, 0, 0, 0, 0, ""), None: (0, 0, 0, 0, 1, 2, "KR")}
    mended = {(r["conv_id"], r["place"]): (r["role"], r["text"]) for r in repaired_messages(messages, plans).collect()}
    assert mended == {(1, 0): ("system", "Be kind."), (1, 1): ("user", "Hi."), (1, 2): ("assistant", "Hello"), (2, 0): ("user", ""),
                      (2, 1): ("assistant", "So?"), (None, 0): ("user", "Why?"), (None, 1): ("assistant", "42!")}
    digests = {r["conv_id"]: r["repaired_sha256"] for r in repair_summary(messages, plans.select("conv_id")).collect()}
    text = {1: "system:Be kind.\nuser:Hi.\nassistant:Hello", 2: "user:\nassistant:So?", 3: "", None: "user:Why?\nassistant:42!"}
    sha = spark.createDataFrame(list(text.items()), "id long, text string").select("id", F.sha2("text", 256)).collect()
    assert digests == dict(map(tuple, sha))
    assert repair_summary(messages.limit(0)).count() == 0


def plain_runs(tokens):
    """Every run of at least 24 words and 3 periods, by trying all periods."""
    runs = {}
    for p in range(1, len(tokens) // 3 + 1):
        i = 0
        while i + p < len(tokens):
            j = i
            while j + p < len(tokens) and tokens[j] == tokens[j + p]:
                j += 1
            if j + p - i >= max(24, 3 * p):
                runs.setdefault((i, j + p), p)
            i = j + 1
    return runs


def made_text():
    """Words with some stretches that go round in circles, at times one within another."""
    out = []
    for _ in range(RNG.randint(0, 5)):
        circle = RNG.choices("abc" if RNG.random() < 0.5 else [f"w{i}" for i in range(40)], k=RNG.randint(1, 12))
        if RNG.random() < 0.3:
            circle = circle * 9 + ["x"]
        out += circle * RNG.randint(1, 6) + circle[:RNG.randint(0, len(circle))] + RNG.choices("abxyz", k=RNG.randint(0, 6))
    return out


def test_runs_equal_a_plain_search(spark):
    texts = [made_text() for _ in range(400)]
    codes = {w: i for i, w in enumerate(sorted({w for t in texts for w in t}))}
    hashes = np.array([codes[w] * 0x9E3779B97F4A7C15 % 2**64 for t in texts for w in t], np.uint64)
    bounds = np.cumsum([0, *map(len, texts)])
    expected = {(a + int(s), b + int(s)): p for s, t in zip(bounds, texts) for (a, b), p in plain_runs(t).items()}
    assert len(expected) > 200 and find_runs(hashes, bounds) == expected


def test_runs_of_odd_rows(spark):
    docs = spark.createDataFrame([(1, "go  " * 30 + "\nend"), (2, None), (3, " "), (None, "a b"), (None, "a b")], "doc_id long, text string")
    found = sorted(((r["doc_id"], [tuple(x) for x in r["runs"]], r["start"], r["length"], r["period"], r["collapsed"])
                    for r in periodic_runs(docs.withColumn("runs", F.lit(1))).collect()), key=str)
    assert found == [(1, [(0, 30, 1)], 0, 30, 1, "go end"), (2, [], None, None, None, ""), (3, [], None, None, None, ""),
                     *[(None, [], None, None, None, "a b")] * 2]
    assert periodic_runs(docs.limit(0)).count() == 0
