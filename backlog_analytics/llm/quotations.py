"""Rebuild conversations from messages that quote each other, as in mail and forum archives.

Lines that start with ``>`` are quoted, once for each sign. A run of lines of one level is a passage; its text without
signs, case and spacing is hashed. A quoted passage comes from the latest earlier message that wrote it itself. A message
answers the one that most of its quoted text comes from, at the lowest level where any source is known. Following those
links gives each conversation and the place of each message in it.

A passage may be as common as a greeting. So the search for the latest earlier writer runs over stretches of time, and
only the last writer in each stretch is handed on to later ones.

Null and empty texts quote nothing. Rows with equal keys are one message, sent at the earliest of their times. Rows
without a key are conversations of their own. Messages without a time count as sent first.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from backlog_analytics.session import checkpoint_root

_SIGNS = r"^(?:[ \t]*>)+"
#: The line that mail programs put before a quotation.
_ATTRIBUTION = r"^[ \t>]*On .{1,200} wrote:[ \t]*$"


def _once(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed only once."""
    return F.get(F.transform(F.array(value), use), F.lit(0))


def quote_lines(text: Column) -> Column:
    """A text's lines in order as array<struct<level, line>>; level 0 is the writer's own.

    Attributions are left out where the next line that isn't blank is quoted more deeply. Others are plain text.
    """
    every = F.transform(F.split(text, r"\r?\n"), lambda line, i: F.struct(
        F.length(F.regexp_replace(F.regexp_extract(line, _SIGNS, 0), "[^>]", "")).alias("level"),
        F.regexp_replace(line, _SIGNS + " ?", "").alias("line"), line.rlike(_ATTRIBUTION).alias("attribution"), i.alias("at")))

    def without_attributions(lines: Column) -> Column:
        def attributions(written: Column) -> Column:
            return F.filter(written, lambda x, i: x.attribution & (F.get(written, i + 1).level > x.level)).at
        gone = _once(F.filter(lines, lambda x: F.trim(x.line) != ""), attributions)
        return F.transform(F.array_except(lines.at, gone), lambda i: F.get(lines, i))

    return F.transform(_once(every, without_attributions), lambda x: F.struct(x.level.alias("level"), x.line.alias("line")))


def quoted_passages(messages: DataFrame, key: str = "message_id", text: str = "text") -> DataFrame:
    """``key``, level, hash and length of every passage; blank lines and changes of level part them."""
    lines = messages.select(key, quote_lines(F.col(text)).alias("lines"))

    def starts(i: Column) -> Column:
        here, before = F.get("lines", i), F.get("lines", i - 1)
        return (F.trim(here.line) != "") & ((i == 0) | (F.trim(before.line) == "") | (before.level != here.level))

    # A plain explode would filter for texts with passages first, and cut every text again for that.
    found = (lines.withColumn("starts", F.filter(F.sequence(F.lit(0), F.size("lines") - 1), starts))
                  .select(key, "lines", F.posexplode_outer("starts").alias("n", "start"),
                          F.get("starts", F.col("n") + 1).alias("next")).where("start is not null"))
    part = F.slice("lines", F.col("start") + 1, F.coalesce("next", F.size("lines")) - F.col("start"))
    plain = F.trim(F.regexp_replace(F.lower(F.array_join(part.line, " ")), r"\s+", " "))
    return (found.select(key, F.get("lines", F.col("start")).level.alias("level"), plain.alias("plain"))
                 .select(key, "level", F.unhex(F.md5("plain")).alias("hash"), F.length("plain").alias("length")))


def _answered(messages: DataFrame, key: str, sent: str, text: str) -> DataFrame:
    """``id`` and ``up`` (the id it answers, or null) of every message."""
    times = (messages.where(F.col(key).isNotNull()).groupBy(F.col(key).alias("id")).agg(F.min(sent).alias("sent"))
                     .repartitionByRange("sent", "id").withColumn("stretch", F.spark_partition_id()).checkpoint())
    passages = (quoted_passages(messages.where(F.col(key).isNotNull()), key, text).withColumnRenamed(key, "id")
                .join(times, "id").select("hash", "stretch", F.struct("sent", "id").alias("at"), "level", "length").checkpoint())
    own = F.when(F.col("level") == 0, F.col("at"))
    earlier = Window.partitionBy("hash").orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    handed_on = (passages.groupBy("hash", "stretch").agg(F.max(own).alias("last"))  # one row a stretch at most
                         .select("hash", "stretch", F.max("last").over(earlier).alias("source")))
    so_far = Window.partitionBy("hash", "stretch").orderBy("at", F.desc("level"))
    within = F.last(own, ignorenulls=True).over(so_far)
    sources = (passages.withColumn("source", within).where("level > 0")
                       .join(handed_on.withColumnRenamed("source", "before"), ["hash", "stretch"])
                       .select("at", "level", "length", F.coalesce("source", "before").alias("source")).where("source is not null"))
    best = (sources.groupBy("at", "level", "source").agg(F.sum("length").alias("length"))
                   .groupBy("at").agg(F.max(F.struct(-F.col("level"), "length", "source")).alias("best"))
                   .select("at.id", F.col("best.source.id").alias("up")))
    return times.select("id").join(best, "id", "left")


def reply_conversations(messages: DataFrame, key: str = "message_id", sent: str = "sent", text: str = "text") -> DataFrame:
    """The messages without quotations, with ``conversation`` (its first message), ``answers`` (a key) and ``turn``.

    ``turn`` is 0 for a conversation's first message and one more than that of the message it answers for all others,
    so ordering by it puts every message after what it answers. All other columns stay; those of the same names go.
    """
    checkpoint_root(messages.sparkSession)
    state = (_answered(messages, key, sent, text)
             .select("id", "up", F.coalesce("up", "id").alias("root"), F.when(F.col("up").isNull(), 0).otherwise(1).alias("turn"),
                     F.col("up").isNull().alias("done")).checkpoint())
    while not state.where("not done").isEmpty():  # each round doubles the steps taken, so long threads take few
        known = state.select(F.col("id").alias("root"), F.col("root").alias("next"), F.col("turn").alias("more"),
                             F.col("done").alias("ends"))
        moved = state.where("not done").join(known, "root").select(
            "id", "up", F.col("next").alias("root"), (F.col("turn") + F.col("more")).alias("turn"), F.col("ends").alias("done"))
        state = state.where("done").unionByName(moved).checkpoint()

    own = F.filter(quote_lines(F.col(text)), lambda x: x.level == 0)
    plain = F.regexp_replace(F.array_join(F.transform(own, lambda x: x.line), "\n"), r"^\s+|\s+$", "")
    found = state.select(F.col("id").alias("_id"), "root", F.col("up").alias("answers"), "turn")
    kept = [c for c in messages.columns if c not in ("conversation", "answers", "turn")]
    return (messages.select(*kept).withColumn(text, plain).join(found, F.col(key) == F.col("_id"), "left")
            .select(*kept, F.coalesce("root", F.col(key)).alias("conversation"), "answers", F.coalesce("turn", F.lit(0)).alias("turn")))
