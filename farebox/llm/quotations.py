"""Chat messages without their quotes, linked into threads by what they quote.

Lines that start with ``>`` quote earlier messages, one level for each mark.
Every line is hashed without its marks, case and extra space. For each quoted
line one window finds the first and the latest earlier message that wrote it as
its own, however often a conversation repeats it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir

MESSAGE = ["conv_id", "turn"]
MARKS = r"^[> \t]*"


def lines_of(text: str) -> Column:
    """The lines of a text column; null is one empty line."""
    return F.split(F.coalesce(F.col(text), F.lit("")), "\r?\n")


def quote_level(line: Column) -> Column:
    """The number of ``>`` before a line's first other character."""
    return F.regexp_count(F.regexp_extract(line, MARKS, 0), F.lit(">"))


def own_text(text: str) -> Column:
    """A text without quoted lines and without the "... wrote:" lines that introduce them."""
    lines = lines_of(text)
    quoted = lambda line: F.coalesce(quote_level(line) > 0, F.lit(False))
    introduces = lambda line, place: line.rlike(r"(?i)\bwrote:[ \t]*$") & quoted(F.get(lines, place + 1))
    return F.trim(F.array_join(F.filter(lines, lambda line, place: ~quoted(line) & ~introduces(line, place)), "\n"))


def quotation_links(messages: DataFrame) -> DataFrame:
    """One row per message that quotes an earlier one: conv_id, turn, reply_to.

    The least nested lines whose writer is found decide, so a reply to a
    message that is missing is linked to the one which that message answered.
    Of the messages that can have written all lines of that level the latest is
    taken; lines of several messages link to the latest of these.
    """
    lines = messages.select(*MESSAGE, F.explode(lines_of("text")).alias("line")).where(F.col("line").rlike(r"[^>\s]"))
    passage = F.lower(F.trim(F.regexp_replace(F.regexp_replace("line", MARKS, ""), r"\s+", " ")))
    lines = lines.where("conv_id IS NOT NULL AND turn IS NOT NULL").select(
        *MESSAGE, quote_level(F.col("line")).alias("level"), F.xxhash64(passage).alias("passage")
    )
    earlier = Window.partitionBy("conv_id", "passage").orderBy("turn").rangeBetween(Window.unboundedPreceding, -1)
    writer = F.when(F.col("level") == 0, F.col("turn"))
    found = lines.select("*", F.min(writer).over(earlier).alias("first"), F.max(writer).over(earlier).alias("latest"))
    # No message after the earliest "latest" wrote all lines, and none before the last "first".
    first = F.max(F.struct((-F.col("level")).alias("near"), "first"))["first"]
    latest = F.min(F.struct("level", "latest"))["latest"]
    return found.where("level > 0 AND latest IS NOT NULL").groupBy(*MESSAGE).agg(F.greatest(first, latest).alias("reply_to"))


def threads(links: DataFrame) -> DataFrame:
    """``links`` with thread (the turn that each chain of replies starts from) and depth (replies since).

    Every pass doubles the distance that each message has looked back, so a
    chain of n replies takes about log2(n) passes.
    """
    ensure_checkpoint_dir(links.sparkSession)
    known = links.select("*", F.col("reply_to").alias("thread"), F.lit(1).cast("long").alias("depth")).checkpoint()
    while True:
        onward = known.select(
            "conv_id", F.col("turn").alias("thread"), F.col("thread").alias("earlier"), F.col("depth").alias("further")
        )
        known = (
            known.select(*MESSAGE, "reply_to", "thread", "depth")
            .join(onward, ["conv_id", "thread"], "left")
            .select(
                *MESSAGE,
                "reply_to",
                F.coalesce("earlier", "thread").alias("thread"),
                (F.col("depth") + F.coalesce("further", F.lit(0))).alias("depth"),
                F.col("earlier").isNotNull().alias("moved"),
            )
            .checkpoint()
        )
        if known.where("moved").isEmpty():
            return known.drop("moved")


def link_quotations(messages: DataFrame) -> DataFrame:
    """One row per message: conv_id, thread, turn, depth, reply_to, role, text.

    Ordered by conv_id, thread and turn, the rows read as conversations in
    which every reply follows what it answers. ``text`` has no quotes.
    A message that quotes none of its conversation starts a thread: its
    ``reply_to`` is null and its depth 0. Null texts are empty. Rows that share
    conversation and turn are parts of one message and are linked alike;
    without either identifier a row is never linked. Other columns are not read.
    """
    linked = threads(quotation_links(messages))
    own = messages.select(*MESSAGE, "role", own_text("text").alias("text"))
    return own.join(linked, MESSAGE, "left").select(
        "conv_id",
        F.coalesce("thread", "turn").alias("thread"),
        "turn",
        F.coalesce("depth", F.lit(0)).alias("depth"),
        "reply_to",
        "role",
        "text",
    )
