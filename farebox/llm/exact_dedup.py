"""Exact deduplication by sorting the documents' content.

Normalised texts are range-partitioned at splitters that Spark samples from
them, and sorted within each range, so equal texts lie next to each other and
are found by comparing neighbours in full. The sort key also holds one of
``SLICES`` slices of the identifiers: a text that a large share of all
documents repeat is spread over many ranges, and its slices meet again as one
small row each.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SLICES = 1024
#: Splitters hold so many characters of a text; within a range, whole texts are compared.
OPENING = 64


def normalised(text: str | Column) -> Column:
    """The text with each run of spaces, tabs and line breaks as one space; null is empty."""
    text = F.col(text) if isinstance(text, str) else text
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def equal_text_groups(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per distinct normalised text: text_sha256, keep_id, group_size.

    ``keep_id`` is the smallest identifier with that text. Rows without an
    identifier count towards the size and are kept only if no other row of
    the group has one.
    """
    keyed = docs.select(
        normalised(text_column).alias("content"),
        F.pmod(F.xxhash64(id_column), F.lit(SLICES)).alias("slice"),
        F.struct(F.col(id_column).isNull().alias("missing"), F.col(id_column).alias("id")).alias("row"),
    )
    # Minimum of a struct makes Spark aggregate sorted neighbours; the range
    # partitioning already has them together, so no further shuffle follows.
    slices = (
        keyed.withColumn("opening", F.left("content", F.lit(OPENING)))
        .repartitionByRange("opening", "slice")
        .groupBy("opening", "slice", "content")
        .agg(F.min("row").alias("first"), F.count(F.lit(1)).alias("rows"))
        .select(F.sha2("content", 256).alias("text_sha256"), "first", "rows")
    )
    return slices.groupBy("text_sha256").agg(
        F.min("first")["id"].alias("keep_id"), F.sum("rows").alias("group_size")
    )


def find_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: its identifier, keep_id, group_size, kept, text_sha256.

    Of equal texts the row with the smallest identifier is kept. Null and
    empty texts are equal. Rows that repeat the same identifier and text are
    the same document and share one verdict. Columns other than the two named
    ones are not read.
    """
    groups = equal_text_groups(docs, id_column, text_column)
    rows = docs.select(F.col(id_column).alias("doc_id"), F.sha2(normalised(text_column), 256).alias("text_sha256"))
    return rows.join(groups, "text_sha256").select(
        "doc_id", "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_exact_copies(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """``docs`` without all but one row of each group of equal texts.

    The row with the smallest identifier stays. Rows that repeat identifier
    and text are reduced to one of them.
    """
    as_key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    keep = equal_text_groups(docs, id_column, text_column).select(
        as_key("keep_id").alias("key"), F.col("text_sha256").alias("digest")
    )
    # The document stays in one column, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), as_key(id_column).alias("key"), F.sha2(normalised(text_column), 256).alias("digest"))
    # Joining and dropping on the same two columns moves each text once.
    return rows.join(keep, ["key", "digest"], "left_semi").dropDuplicates(["key", "digest"]).select("doc.*")
