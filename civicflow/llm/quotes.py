"""Conversations rebuilt from messages that quote each other.

Lines that begin with ``>`` are quoted, one level for each mark. The lines of a
level make a passage. It is looked up by the hash of its normalised text among
the messages before, whole and, as answers often quote a part, line by line. Of several
messages that wrote the same, the latest counts. The message that wrote most of the
least deeply quoted passage is the one answered. Quotes are then dropped, and
the answers are followed back to the first message to put all in reply order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicflow.llm.common import written

_MARKS = r"^(?:[ \t]*>)+[ \t]?"


def _normal(line):
    return F.lower(F.btrim(F.regexp_replace(F.regexp_replace(line, _MARKS, ""), r"\s+", " ")))


def reply_depths(parents: DataFrame) -> DataFrame:
    """``parents`` (conv_id, turn, parent_turn) with ``depth``, the number of answers from the first message to each.

    Every round doubles the distance that is followed, so long exchanges take few rounds.
    """
    steps = written(parents.select("*", F.col("parent_turn").alias("up"), F.lit(1).alias("depth")), "reply_steps")
    while not steps.where("up is not null").isEmpty():
        above = steps.select("conv_id", F.col("turn").alias("up"), F.col("up").alias("next"), F.col("depth").alias("more"))
        steps = written(steps.join(above, ["conv_id", "up"], "left").select(
            "conv_id", "turn", "parent_turn", F.col("next").alias("up"),
            (F.col("depth") + F.coalesce("more", F.lit(0))).alias("depth")), "reply_steps")
    return steps.drop("up")


def reply_order(messages: DataFrame) -> DataFrame:
    """(conv_id, turn, role, parent_turn, depth, n_quoted, text) of every message, quotes removed.

    ``depth`` counts the answers that lead to a message; sort a conversation by
    it and then by turn. ``parent_turn`` is null if nothing is quoted or no earlier message
    wrote it. Null texts stay null; messages that are equal rows stay as they
    are. Messages without a conversation or turn are returned without links, and other columns are dropped.
    """
    level = lambda line: F.length(F.regexp_replace(F.regexp_extract(line, _MARKS, 0), "[^>]", ""))
    lines = F.transform(F.split("text", "\n"), lambda x: F.struct(level(x).alias("level"), x.alias("line"), _normal(x).alias("normal")))
    parsed = messages.select("conv_id", "turn", "role", "text", lines.alias("lines"))
    own = F.array_join(F.transform(F.filter("lines", lambda x: x["level"] == 0), lambda x: x["line"]), "\n")

    said = F.filter("said", lambda x: x["normal"] != "")
    part = lambda level, text, lines: F.struct(level.alias("level"), F.xxhash64(text).alias("hash"), lines.cast("long").alias("lines"))
    whole = lambda n: F.filter("said", lambda x: x["level"] == n)
    passages = F.transform(F.array_distinct("said.level"), lambda n: part(
        n, F.array_join(F.transform(whole(n), lambda x: x["normal"]), " "), F.size(whole(n))))
    parts = (parsed.where("conv_id is not null and turn is not null").select("conv_id", "turn", F.col("lines").alias("said"))
             .withColumn("said", said).select("conv_id", "turn", F.explode(F.concat(
                 F.transform("said", lambda x: part(x["level"], x["normal"], F.lit(1))), passages)).alias("p")).select("conv_id", "turn", "p.*"))
    before = Window.partitionBy("conv_id", "hash").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    quoted = parts.withColumn("origin", F.last(F.when(F.col("level") == 0, F.col("turn")), ignorenulls=True).over(before)).where(
        "level > 0 and origin is not null")
    parents = (quoted.groupBy("conv_id", "turn", "level", "origin").agg(F.sum("lines").alias("n")).groupBy("conv_id", "turn")
               .agg(F.max(F.struct(-F.col("level"), "n", "origin")).alias("best"))
               .select("conv_id", "turn", F.col("best.origin").alias("parent_turn")))
    return parsed.join(reply_depths(parents), ["conv_id", "turn"], "left").select(
        "conv_id", "turn", "role", "parent_turn", F.coalesce("depth", F.lit(0)).alias("depth"),
        F.coalesce(F.size(F.filter("lines", lambda x: x["level"] > 0)), F.lit(0)).alias("n_quoted"),
        F.btrim(own, F.lit("\n")).alias("text"))
