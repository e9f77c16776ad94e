"""Text operators on small made-up rows, odd ones included: null, empty and repeated texts."""

import os
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from civicflow.llm.common import word_hashes
from civicflow.llm.leaks import MAX_EDIT_SHARE, Items, benchmark_leaks, edit_match
from civicflow.llm.line_templates import drop_recurring_lines
from civicflow.llm.near_copies import near_copy_groups, one_of_each_group
from civicflow.llm.packing import Encoder, pack
from civicflow.llm.page_text import extract_text, main_text, parse
from civicflow.llm.quotes import reply_order
from civicflow.llm.repeats import LENGTH, drop_repeats
from civicflow.llm.repetition import measure, repetition_profile
from civicflow.llm.token_counts import BLOCK_TOKENS, document_lengths

RNG = random.Random(3)
WORDS = ["".join(RNG.choices("abcdefghij", k=6)) for _ in range(3000)]


def prose(n: int) -> str:
    return " ".join(RNG.choices(WORDS, k=n))


@pytest.fixture(scope="module")
def docs(spark):
    base, passage = prose(200), prose(80)
    changed = base.replace(base.split()[50], "other", 1)
    texts = [base, base, changed, prose(60) + " " + passage, passage + " " + prose(70), "", None, prose(3), prose(300)]
    rows = [(i, t, f"clash {i}") for i, t in enumerate(texts)]
    return spark.createDataFrame([*rows, rows[0], (None, prose(50), "x")], "doc_id long, text string, digest string")


def test_repetition_counts():
    n, chars, symbols, lines, repeated, failed, kept, *_ = measure("a b c d e f\na b c d e f\n# x")
    assert (n, chars, symbols, lines, repeated, failed, kept) == (14, 14, 1, 1, 12, True, False)


def test_every_row_gets_a_profile(docs):
    assert repetition_profile(docs).count() == docs.count()
    assert repetition_profile(docs.limit(0)).count() == 0


def test_near_copies_share_a_group(docs):
    found = {r["doc_id"]: r["component_id"] for r in near_copy_groups(docs).collect()}
    assert found == {0: 0, 1: 0, 2: 0, 3: 3, 4: 4, 5: 5, 6: 6, 7: 7, 8: 8, None: None}
    kept = one_of_each_group(docs)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect() if r["doc_id"] is not None) == [0, 3, 4, 5, 6, 7, 8]


def test_repeats_equal_a_plain_count(docs):
    texts = [(r["doc_id"], (r["text"] or "").encode()) for r in docs.collect()]
    seen = {}
    for _, t in texts:
        for i in range(len(t) - LENGTH + 1):
            seen[t[i:i + LENGTH]] = seen.get(t[i:i + LENGTH], 0) + 1
    expected = []
    for doc, t in texts:
        gone = {i + k for i in range(len(t) - LENGTH + 1) if seen[t[i:i + LENGTH]] > 1 for k in range(LENGTH)}
        expected.append((doc, bytes(x for i, x in enumerate(t) if i not in gone)))
    found = [(r["doc_id"], bytes(r["kept"])) for r in drop_repeats(docs).collect()]
    assert sorted(found, key=str) == sorted(expected, key=str)


def without_lines(spark, texts):
    docs = spark.createDataFrame([*enumerate(texts), (-1, None), (-2, "")], "doc_id long, text string")
    found = {r["doc_id"]: r["text"] for r in drop_recurring_lines(docs).collect()}
    assert (found.pop(-1), found.pop(-2)) == (None, "")
    return [found[i] for i in range(len(texts))]


def test_recurring_blocks_go_and_copied_texts_stay(spark):
    block, copied = [prose(9) for _ in range(4)], [prose(30) for _ in range(6)]
    own = [prose(20) for _ in range(8)]
    edited = ["\n".join([*copied[:i % 6], copied[i % 6].replace(" ", f" new{i} ", 1), *copied[i % 6 + 1:]]) for i in range(30)]
    assert without_lines(spark, ["\n".join([x, *block]) for x in own] + edited) == own + edited


def test_ordinary_short_lines_stay(spark):
    license_lines = ["Permission to use this file is granted to all", "(see below)", "provided that this notice stays in every copy"]
    code = [f"def {prose(1)}({prose(1)}) {{\n  {prose(4)};\n}}\n" for _ in range(40)]
    said = [f"{prose(12)}\nYes.\n{prose(9)}\nOf.\n{prose(11)}" for _ in range(40)]
    licensed = ["\n".join([*license_lines, x]) for x in code[:20]]
    assert without_lines(spark, licensed + code[20:] + said) == code + said


def test_copies_do_not_outvote_other_texts(spark):
    notice, own = prose(7), [(prose(20), prose(20)) for _ in range(26)]
    own += own[-1:] * 300
    assert without_lines(spark, [f"{a}\n{notice}\n{b}" for a, b in own]) == [f"{a}\n{b}" for a, b in own]


def test_edited_benchmark_items_are_found(spark):
    item = prose(40)
    words = item.split()
    edited = " ".join([*words[:10], "new", *words[10:25], *words[27:]])
    docs = spark.createDataFrame([(1, prose(50) + " " + item), (2, prose(30) + " " + edited + " " + prose(9)), (3, prose(90)), (4, None)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(7, item), (8, None), (9, "too short")], "item_id long, text string")
    found = {r["doc_id"]: r["edits"] for r in benchmark_leaks(docs, items).collect()}
    assert found == {1: 0, 2: 3}


def edited_items(n: int):
    """(item, document) pairs: the item cut off at the document's start or end, or changed in random places."""
    for i in range(n):
        item = prose(RNG.randint(6, 60)).split()
        edits, left = RNG.randint(0, int(MAX_EDIT_SHARE * len(item))), item[:]
        if i % 3 == 0:
            yield item, prose(50).split() + item[:len(item) - edits]
        elif i % 3 == 1:
            yield item, item[edits:] + prose(50).split()
        else:
            for _ in range(edits):
                at = RNG.randrange(len(left))
                left[at:at + RNG.randint(0, 1)] = RNG.choice([[], ["new"]])
            yield item, prose(30).split() + left + prose(30).split()


def test_no_edited_or_cut_item_is_missed():
    pairs = list(edited_items(600))
    known = Items(list(range(len(pairs))), [" ".join(item) for item, _ in pairs])
    hashed = [word_hashes([w.encode() for w in doc], len(doc)) for _, doc in pairs]
    expected = {(i, i): edits for i, doc in enumerate(hashed)
                if (edits := edit_match(known.words[i], doc)[0]) <= int(MAX_EDIT_SHARE * len(known.words[i]))}
    found = {(d, j): edits for d, j, _, _, edits in known.find(np.concatenate(hashed), np.cumsum([0, *map(len, hashed)]))}
    assert len(expected) == len(pairs) and found == expected


def test_short_items_and_many_hits(spark, monkeypatch):
    texts = [(1, "so it is a b c d e"), (2, "a b x d e"), (3, "to be or not " * 40)]
    items = [(1, "a b c d e"), (2, "b c"), *[(i, f"to be or not to be {prose(3)} or not to be") for i in range(3, 9)]]
    docs, table = spark.createDataFrame(texts, "doc_id long, text string"), spark.createDataFrame(items, "item_id long, text string")
    assert [(r["doc_id"], r["item_id"]) for r in benchmark_leaks(docs, table).collect()] == [(1, 1)]
    known = Items([i for i, _ in items], [t for _, t in items])
    hashed = [word_hashes(t.encode().split(), len(t.split())) for _, t in texts + items[2:]]
    places = np.concatenate(hashed), np.cumsum([0, *map(len, hashed)])
    expected = sorted(known.find(*places))
    monkeypatch.setattr("civicflow.llm.leaks.MAX_HITS", 50)
    assert len(expected) >= 7 and sorted(known.find(*places)) == expected
    assert benchmark_leaks(docs.limit(0), table).isEmpty() and benchmark_leaks(docs, table.limit(0)).isEmpty()


def test_packed_pieces_give_all_tokens_back(spark):
    from tokenizers import Tokenizer

    path = f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    texts = [*[prose(RNG.choice([1, 5, 40, 150, 400, 2000])) for _ in range(150)], "", None, "a\n\n b  c.\t", "é" * 900]
    docs = spark.createDataFrame([*enumerate(texts), (None, "x y"), (0, texts[0])], "doc_id long, text string").withColumn("length", F.lit("x"))
    pieces = pack(docs.repartition(3), path).collect()
    sequences = {}
    for p in pieces:
        sequences.setdefault(p["sequence_id"], []).append((p["offset"], p["length"]))
    for found in sequences.values():
        ends = [0, *np.cumsum([length for _, length in sorted(found)])]
        assert [offset for offset, _ in sorted(found)] == ends[:-1] and ends[-1] <= 1024 and ends[-1] & ends[-1] - 1 == 0
    tokenizer = Tokenizer.from_file(path)
    for i, text in enumerate(texts[1:], 1):
        own = sorted((p for p in pieces if p["doc_id"] == i), key=lambda p: p["start"])
        ids = np.frombuffer(b"".join(p["ids"] for p in own), "<u4").tolist()
        assert ids == [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        assert all(p["doc_tokens"] == len(ids) for p in own) and [p["start"] for p in own] == [0, *np.cumsum([p["length"] for p in own])[:-1]]
    full = sum(p["length"] == 1024 for p in pieces)
    assert len(pieces) - full < 2.5 * len(texts)
    assert pack(docs.limit(0), path).isEmpty()


def test_word_by_word_ids_equal_those_of_the_whole_text():
    encode = Encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    parts = ["It", "é", "日本", "'s", "'", ".", ",", "!?", "$", "1", "²", "_", "<|endoftext|>", "\n", "\t", "\u00a0", *"   ab"]
    texts = ["".join(RNG.choices(parts, k=RNG.randint(0, 12))) for _ in range(5000)]
    for text in [*texts, "\n".join(WORDS)]:
        assert np.frombuffer(encode(text), "<u4").tolist() == encode.tokenizer.encode(text, add_special_tokens=False).ids


def test_a_frequent_word_is_tokenised_once_among_very_many_others():
    encode = Encoder(f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json")
    letters = str.maketrans("0123456789", "abcdefghij")
    ids = encode.later["often"]
    for i in range(0, 500_000, 1000):
        encode("x often " + " ".join(map(str, range(i, i + 1000))).translate(letters))
    assert encode.later["often"] is ids


def test_page_text_leaves_site_parts_out():
    html = ("<nav>Menu</nav><article class='post'><h1>A&amp;B</h1><p>One<p>two <b>bold</b></article>"
            "<div class='comments'><p>me too</p></div><footer>c</footer>")
    assert main_text(parse(html)) == "A&B\nOne\ntwo bold"
    assert main_text(parse(None)) == ""


@pytest.mark.parametrize("html, text", [
    ("<form><div>Menu</div><p>One long story.</p></form><form>Find</form>", "Menu\nOne long story."),
    ("<body><form id=aspnet><header>Site</header><h1>Title</h1><p>Text</p><div class='comments'>Me too, and at great length!</div></form>",
     "Title\nText"),
    ("<article><p>A</p><div class='related-work'>B</div><table class='share-prices'><tr><td>C</table>"
     "<div class='share-buttons'>D</div><div class='site-footer'>E</div></article>", "A\nB\nC"),
    ("<main><form><p>One long story.</p></form></main>", "One long story."),
    ("<header><nav>Go</nav><h1>Title</h1></header><p>Text</p><div class='left sidebar'>More</div>", "Title\nText"),
    ("<article><p>A short story.</p><form>Write to us <button>Send</button></form></article><article class=comment><h1>I</h1>agree</article>",
     "A short story.")])
def test_declared_parts_go_and_article_text_stays(html, text):
    assert main_text(parse(html)) == text


def test_articles_on_many_pages_keep_their_body(spark):
    # Made-up pages for the test: one body under 12 titles, in one part or several, and other articles with the same box.
    parts = [prose(40) for _ in range(3)]
    one, several = f"<div><p>{parts[0]}</p></div>", "".join(f"<section><p>{x}</p></section>" for x in parts)
    box, other = "<div><p>Buy now</p></div>", [prose(30) for _ in range(12)]
    made = [(f"<article><h1>One {i}</h1>{one}</article>", f"One {i}\n{parts[0]}") for i in range(12)]
    made += [(f"<div><h1>Many {i}</h1>{several}</div>", "\n".join([f"Many {i}", *parts])) for i in range(12)]
    made += [(f"<article><p>{x}</p>{box}</article>", x) for x in other]
    pages = spark.createDataFrame([(i, "http://site.example/", f"<body>{html}</body>") for i, (html, _) in enumerate(made)],
                                  "page_id long, url string, html string")
    assert {r["page_id"]: r["text"] for r in extract_text(pages).collect()} == {i: text for i, (_, text) in enumerate(made)}


def test_replies_follow_their_quotes(spark):
    # Made-up mail exchange for the test.
    rows = [(1, 0, "a", "hello there"), (1, 1, "b", "> Hello  there\nhi"), (1, 2, "a", "> > hello there\n> hi\nbye"), (1, 3, "b", None)]
    found = {r["turn"]: (r["parent_turn"], r["depth"], r["text"])
             for r in reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()}
    assert found == {0: (None, 0, "hello there"), 1: (0, 1, "hi"), 2: (1, 2, "bye"), 3: (None, 0, None)}


def test_answers_are_followed_through_trimmed_quotes(spark):
    # Made-up mail exchange for the test: turn 3 trims the older quotes, turn 4 all but the older one.
    texts = ["one", "> one\ntwo", "> > one\n> two\nthree", "> three\nfour", "> > three\nfive", "> four\n> > > one\n> > > two\nsix"]
    rows = [(1, i, "a", t) for i, t in enumerate(texts)]
    found = reply_order(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).collect()
    assert {r["turn"]: (r["parent_turn"], r["depth"]) for r in found} == {
        0: (None, 0), 1: (0, 1), 2: (1, 2), 3: (2, 3), 4: (2, 3), 5: (3, 4)}


def test_repeated_answers_link_to_the_latest_writer(spark):
    # Made-up mail exchange for the test: turns 1 and 3 say the same; turn 6 quotes a part, turn 7 all of turn 5.
    texts = ["Is it done?", "Done, thanks", "And the\nother?", "Done, thanks", "> Done, thanks\nGood.", "> > And the\n> Other?\nAnd the\nother? Yes.",
             "> other? yes.\nFine", "> and the\n> other? Yes.\nOk"]
    rows = [(1, i, "a", t) for i, t in enumerate(texts)] + [(None, 0, "a", "> x\ny"), (2, None, "a", None)]
    messages = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string").withColumn("depth", F.lit("x"))
    found = reply_order(messages).collect()
    assert {r["turn"]: r["parent_turn"] for r in found if r["conv_id"] == 1} == {0: None, 1: None, 2: None, 3: None, 4: 3, 5: 2, 6: 5, 7: 5}
    assert len(found) == len(rows) and reply_order(messages.limit(0)).isEmpty()


@pytest.mark.parametrize("width", [2, 4])
def test_token_files_give_their_documents_back(spark, tmp_path, width):
    lengths = {"a": [1, 5, BLOCK_TOKENS - 6, 1, 2 * BLOCK_TOKENS + 3, 9], "b": [4], "unfinished": [3], "empty": []}
    for name, sizes in lengths.items():
        ids = np.full(sum(sizes) + 7 * (name == "unfinished"), 5, f"<u{width}")
        ids[np.cumsum(sizes, dtype=int) - 1] = 50256
        (tmp_path / name).write_bytes(ids.tobytes())
    found = {}
    for r in document_lengths(spark, str(tmp_path), 50256, width).orderBy("file", "document").collect():
        place = found.setdefault(r["file"].rsplit("/", 1)[1], [])
        assert (r["document"], r["start"]) == (len(place), sum(place))
        place.append(r["n_tokens"])
    assert found == {name: sizes for name, sizes in lengths.items() if sizes}


@pytest.mark.parametrize("separator,width", [(50256, 2), (0, 2), (0, 4), (0xBBEF, 2)])
def test_token_files_are_read_in_parts(spark, tmp_path, separator, width):
    # Made-up ids whose bytes often look like a separator across two ids, or like a byte-order mark.
    ids = np.random.default_rng(1).choice([separator, 0x5000, 0x00C4, 0x5001, 0x01C4, 0x0100, 1, 0xBBEF], 30_000).astype(f"<u{width}")
    files = {"a": ids, "b": np.concatenate([np.array([0xBBEF, 0x11BF], ids.dtype), ids]), "c +%41": np.append(ids, separator).astype(ids.dtype)}
    for name, values in files.items():
        (tmp_path / name).write_bytes(values.tobytes())
    old = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "5001")
    try:
        lengths = document_lengths(spark, str(tmp_path), separator, width)
        assert "binaryFile" not in lengths._jdf.queryExecution().toString()  # which holds a whole file in one row
        rows = lengths.collect()
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", old)
    for name, values in files.items():
        ends = np.flatnonzero(values == separator) + 1
        starts = [0, *ends[:-1].tolist()]
        found = sorted((r["document"], r["start"], r["n_tokens"]) for r in rows if r["file"].endswith("/" + name))
        assert found == [(i, a, b - a) for i, (a, b) in enumerate(zip(starts, ends.tolist()))]
