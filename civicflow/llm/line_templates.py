"""Dropping boilerplate lines that recur across documents, variable parts and all.

Lines are parsed by a tree of fixed depth: token count, then the leading tokens
with numbers masked. In the leaves that several texts reach, a token that is rare
at its position counts as a variable field; the rest is the line's template. A
template is boilerplate when several texts hold it that are otherwise unlike.
Short lines recur by chance: the fewer words, the larger the share of all texts
that must hold them, and a line of a word or two never goes by itself. Two neighbouring
lines are judged as one, too, so the short lines of a recurring block go with it.
Lines that recur only because their whole text was copied, with or without
edits, are for near-copy removal to judge, so they stay: equal texts count once,
and near copies of a text share one vote.

Everything runs as DataFrame operations. Counts are summed before each shuffle,
and a frequent line is only ever a counter, never a gathered group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import text_key, written

#: Leading tokens that lead to a leaf.
DEPTH = 3
#: Texts, near copies counted as one, that make a template boilerplate.
MIN_TEXTS = 5
#: Fewest words that are judged, and by how much each word lowers the share of texts that hold the same words by chance.
MIN_WORDS, WORD_CHANCE = 4, 0.25
#: A text has as many near copies as there are texts with its rarest lines; these make up this share of its words.
OWN_SHARE = 0.2
#: Words at either end by which a line is known again after an edit.
END_WORDS = 8
#: A token is constant if it fills its position in this share of a leaf's lines; so much of a template must be constant.
CONSTANT_SHARE, MIN_CONSTANT = 0.02, 0.6


def parsed_lines(texts: DataFrame) -> DataFrame:
    """(key, pos, tokens) of each line that isn't blank; ``texts`` has ``key`` and ``text``."""
    each = texts.where(F.col("text").isNotNull()).select("key", F.posexplode(F.split("text", "\n")).alias("pos", "line"))
    line = F.btrim("line", F.lit(" \t\r\f\v"))
    return each.where(line != "").select("key", "pos", F.split(line, r"[ \t\r\f\x0B]+").alias("tokens"))


def in_leaves(lines: DataFrame) -> DataFrame:
    """``lines`` with ``leaf``, a hash of the token count and the leading tokens."""
    lead = F.transform(F.slice("tokens", 1, DEPTH), lambda t: F.when(t.rlike("[0-9]"), "<*>").otherwise(t))
    return lines.withColumn("leaf", F.xxhash64(F.size("tokens"), lead))


def held_widely(lines: DataFrame, name: str) -> DataFrame:
    """The values of column ``name`` that at least ``MIN_TEXTS`` different texts hold; safe for very frequent values."""
    return (lines.select(name, "key").distinct().groupBy(name).agg(F.count(F.lit(1)).alias("n"))
            .where(F.col("n") >= MIN_TEXTS).select(name))


def votes(lines: DataFrame) -> DataFrame:
    """(key, vote) of each text: one divided by the number of its near copies among the texts of ``lines``."""
    size = F.size("tokens")
    ends = written(lines.select(
        "key", "pos", size.alias("size"), F.xxhash64(F.slice("tokens", 1, END_WORDS)).alias("head"),
        F.xxhash64(F.slice("tokens", F.greatest(size - END_WORDS + 1, F.lit(1)), END_WORDS)).alias("tail")).distinct(), "line_ends")
    shared = written(ends.select("key", F.explode(F.array("head", "tail")).alias("end")).distinct()
                     .groupBy("end").agg(F.count(F.lit(1)).alias("n")).where("n > 1"), "shared_line_ends")
    holders = lambda end: shared.select(F.col("end").alias(end), F.col("n").alias(f"{end}_n"))
    known = ends.join(holders("head"), "head", "left").join(holders("tail"), "tail", "left")
    copies = F.percentile(F.coalesce(F.greatest("head_n", "tail_n"), F.lit(1)), F.lit(OWN_SHARE), F.col("size"))
    return known.groupBy("key").agg((1 / copies).alias("vote"))


def templated(lines: DataFrame) -> DataFrame:
    """``lines`` with ``template``, a hash of the leaf and the constant tokens, ``constant``, their share, and ``words``."""
    placed = lines.withColumn("placed", F.transform("tokens", lambda t, i: F.concat_ws(":", i, t)))
    totals = lines.groupBy("leaf").agg(F.count(F.lit(1)).alias("total"))
    constants = (
        placed.groupBy("leaf", "placed").agg(F.count(F.lit(1)).alias("n"))
        .select("leaf", "n", F.explode("placed").alias("token")).groupBy("leaf", "token").agg(F.sum("n").alias("n"))
        .join(totals, "leaf").where((F.col("n") >= CONSTANT_SHARE * F.col("total")) & (F.col("n") > 1))
        .groupBy("leaf").agg(F.collect_set("token").alias("constants"))  # 1 / CONSTANT_SHARE for each position at most
    )
    found = placed.join(written(constants, "line_constants"), "leaf").withColumn("fixed", F.array_intersect("placed", "constants"))
    return found.select("key", "pos", F.xxhash64("leaf", "fixed").alias("template"),
                        (F.size("fixed") / F.size("tokens")).alias("constant"), F.size("tokens").alias("words"))


def units(lines: DataFrame) -> DataFrame:
    """(key, unit, words, places) of each line and of each two neighbours, a blank line between them or not."""
    following = Window.partitionBy("key").orderBy("pos")
    after = F.lead(F.struct("pos", "template", "words")).over(following)
    both = lines.withColumn("after", after)
    one = F.struct(F.col("template").alias("unit"), "words", F.array("pos").alias("places"))
    two = F.struct(F.xxhash64("template", "after.template").alias("unit"), (F.col("words") + F.col("after.words")).alias("words"),
                   F.array("pos", "after.pos").alias("places"))
    near = F.col("after.pos") - F.col("pos") <= 2
    return (both.select("key", F.explode(F.when(near, F.array(one, two)).otherwise(F.array(one))).alias("u"))
            .select("key", "u.*").where(F.col("words") >= MIN_WORDS))


def recurring_lines(texts: DataFrame) -> DataFrame:
    """(key, dropped): the positions of boilerplate lines in each text that has any."""
    lines = in_leaves(parsed_lines(texts))
    leaves = written(held_widely(lines, "leaf"), "line_leaves")
    once = lines.join(leaves, "leaf").dropDuplicates(["key", "pos"])
    found = written(templated(written(once, "leaf_lines")).where(F.col("constant") >= MIN_CONSTANT), "line_templates")
    judged = written(units(found.join(written(held_widely(found, "template"), "recurring_templates"), "template")), "line_units")
    holders = written(judged.join(written(held_widely(judged, "unit"), "recurring_units"), "unit")
                      .select("unit", "words", "key").distinct(), "unit_holders")
    suspects = written(holders.select("key").distinct(), "texts_with_templates")
    weighed = written(votes(parsed_lines(texts.join(suspects, "key"))), "text_votes")
    n_texts = texts.agg(F.approx_count_distinct("key")).first()[0]
    by_chance = n_texts * F.pow(F.lit(WORD_CHANCE), "words")
    boilerplate = written(holders.join(weighed, "key").groupBy("unit", "words").agg(F.sum("vote").alias("votes"))
                          .where(F.col("votes") > MIN_TEXTS + by_chance - 0.001).select("unit"), "boilerplate_units")
    return (judged.join(boilerplate, "unit").select("key", F.explode("places").alias("pos"))
            .groupBy("key").agg(F.collect_set("pos").alias("dropped")))


def drop_recurring_lines(docs: DataFrame, text_col: str = "text", count_col: str | None = None) -> DataFrame:
    """``docs`` without the boilerplate lines in ``text_col``; rows and other columns stay as they are.

    A text made of boilerplate alone becomes empty; null stays null. Repeated
    rows are treated alike. ``count_col`` names a new column with the number of
    lines dropped.
    """
    text = F.col("row").getField(text_col)
    rows = docs.select(F.struct("*").alias("row"), text_key(docs[text_col]).alias("key"))
    drops = recurring_lines(docs.select(text_key(docs[text_col]).alias("key"), docs[text_col].alias("text")))
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda _, i: ~F.array_contains("dropped", i)), "\n")
    out = rows.join(written(drops, "dropped_lines"), "key", "left").withColumn(
        "row", F.col("row").withField(text_col, F.when(F.col("dropped").isNull(), text).otherwise(kept)))
    counted = [F.coalesce(F.size("dropped"), F.lit(0)).alias(count_col)] if count_col else []
    return out.select("row.*", *counted)
