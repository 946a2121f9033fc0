"""Quality rules whose cutoffs are proven on labelled documents.

A document's badness is the largest ratio of one of its text measures to that
measure's usual limit; a document is rejected when its badness exceeds its
stratum's cutoff. Cutoffs come from the good documents among the labelled
ones. In each stratum the cutoff moves from lenient to strict, at most down to
the usual limits, and stops at the last step for which an exact binomial test
still shows that at most the allowed share of good documents is rejected.
Moving in a fixed order needs no correction for the number of steps; the
error level is divided by the number of strata. A stratum with too few labels
gets no cutoff and rejects nothing beyond the base rules.
"""

from __future__ import annotations

from math import lgamma, log, log1p

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from farebox.llm.text_arrays import SPACE, SpanHasher, byte_flags, count_in, mix, repeated, runs, slices, text_bytes

SYMBOLS = byte_flags(b"#*$%&|<>")
STATS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50
#: Texts are measured in slices of so many bytes; the arrays of a slice take up to fifty times as much, and workers keep them.
SLICE_BYTES = 1 << 19

#: Each measure (higher is worse) and its usual limit. Strata with other habits get higher cutoffs.
MEASURES = {
    "symbols_per_word": ("n_symbols / n_words", 0.1),
    "duplicate_lines_per_word": ("n_dup_lines / n_words", 0.1),
    "repeated_word_share": ("n_repeat_words / n_words", 0.2),
    "chars_per_word": ("word_chars / n_words", 7.0),
}
#: Badness counts in thousandths of the usual limit; beyond the top value all is alike.
USUAL, TOP = 1_000, 20_000


def text_stats(column: pa.Array, hasher: SpanHasher) -> list[np.ndarray]:
    """The values of ``STATS`` for each text."""
    data, starts, ends = text_bytes(column)
    in_word = ~SPACE[data]
    first, last, row = runs(in_word, starts)
    n_words = np.bincount(row, minlength=len(starts))
    word_chars = count_in(in_word & ((data & 0xC0) != 0x80), starts, ends)
    prefixes = hasher.prefixes(data)

    words = hasher.spans(prefixes, first, last)
    of_text = mix(np.arange(len(starts)) + 1)
    windows = words[:-2] * np.uint64(3) + words[1:-1] * np.uint64(5) + words[2:] * np.uint64(7)
    whole = np.flatnonzero(row[:-2] == row[2:])
    again, _ = repeated(windows[whole] ^ of_text[row[whole]])
    at = whole[again]
    in_repeat = np.zeros(len(words), dtype=bool)
    for step in range(3):
        in_repeat[at + step] = True
    n_repeat = np.bincount(row[in_repeat], minlength=len(starts))

    line_first, line_last, line_row = runs(data != 0x0A, starts)
    lines = np.flatnonzero(count_in(in_word, line_first, line_last))
    keys = hasher.spans(prefixes, line_first[lines], line_last[lines]) ^ of_text[line_row[lines]]
    _, new = repeated(keys)
    n_dup = np.bincount(line_row[lines][~new], minlength=len(starts))
    return [n_words, word_chars, count_in(SYMBOLS[data], starts, ends), n_dup, n_repeat]


def with_text_stats(docs: DataFrame, text_column: str = "text") -> DataFrame:
    """``docs`` with a column for each of ``STATS``; columns of those names are replaced."""
    docs = docs.drop(*STATS)
    schema = StructType(docs.schema.fields + [StructField(name, LongType()) for name in STATS])

    def measure(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, text_column, SLICE_BYTES):
                stats = text_stats(part.column(text_column), hasher)
                columns = part.columns + [pa.array(s.astype(np.int64)) for s in stats]
                yield pa.RecordBatch.from_arrays(columns, part.schema.names + list(STATS))

    return docs.mapInArrow(measure, schema)


def base_failed() -> Column:
    """Too short, or more than half of its words stand in repeated three-word windows."""
    words = F.col("n_words")
    return (words < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * words)


def badness(measure: str) -> Column:
    """A measure in thousandths of its usual limit, up to ``TOP``."""
    rule, limit = MEASURES[measure]
    return F.least(F.floor(F.expr(rule) * (USUAL / limit)), F.lit(TOP)).cast("int")


def false_rejection_proven(rejected: int, total: int, share: float, level: float) -> bool:
    """Exact binomial test: ``rejected`` of ``total`` shows a rate of at most ``share``.

    True when so few or fewer rejections have a probability of at most
    ``level`` if the true rate were ``share``.
    """
    if rejected > share * total:
        return False
    k = np.arange(rejected + 1)
    choose = lgamma(total + 1) - np.array([lgamma(x + 1) + lgamma(total - x + 1) for x in k])
    return float(np.exp(choose + k * log(share) + (total - k) * log1p(-share)).sum()) <= level


def strictest_cutoff(values: np.ndarray, rows: np.ndarray, share: float, level: float, usual: int = USUAL) -> int | None:
    """The smallest cutoff proven before a test fails, going down from the highest value to ``usual``.

    ``rows`` counts the good documents at each distinct value; those above the
    cutoff are rejected. None if not even rejecting none of them is proven.
    """
    total, rejected, cutoff = int(rows.sum()), 0, None
    for value, count in sorted(zip(values.tolist(), rows.tolist()), reverse=True):
        if not false_rejection_proven(rejected, total, share, level):
            return cutoff
        cutoff = max(value, usual)
        if value <= usual:
            return cutoff
        rejected += count
    return cutoff


def calibrated_cutoffs(
    labelled: DataFrame, stratum: str = "lang", max_false_rejection: float = 0.02, error_level: float = 0.05
) -> DataFrame:
    """One row per stratum: stratum, cutoff (null: none proven).

    ``labelled`` holds good documents with ``STATS`` and the stratum column.
    All of them count, through a histogram of their badness.
    """
    worst = F.greatest(*map(badness, MEASURES))
    histogram = (
        labelled.where(~base_failed())
        .groupBy(F.col(stratum).cast("string").alias("stratum"), worst.alias("value"))
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    strata = labelled.select(stratum).distinct().count()

    def choose(group: pd.DataFrame) -> pd.DataFrame:
        cutoff = strictest_cutoff(
            group["value"].to_numpy(), group["rows"].to_numpy(), max_false_rejection, error_level / strata
        )
        return pd.DataFrame({"stratum": group["stratum"][:1], "cutoff": pd.array([cutoff], "Int64")})

    return histogram.groupBy("stratum").applyInPandas(choose, "stratum string, cutoff bigint")


def judge_quality(
    docs: DataFrame, labels: DataFrame, stratum: str = "lang", id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """``docs`` with ``STATS``, ``base_failed``, ``failed_measures`` and ``kept``.

    ``labels`` has doc_id and quality (1: good). A document counts as good if
    all its labels say so. Null and empty texts have no words and fail the
    base rules. Documents whose stratum is null form a stratum. Columns of the
    added names are replaced; repeated rows stay and are judged alike.
    """
    good = labels.groupBy(F.col("doc_id").alias("_id")).agg(F.min("quality").alias("_good")).where("_good = 1")
    # Measuring every text a second time costs less than shuffling the texts to their labels.
    measured = with_text_stats(docs.select(F.col(id_column).alias("_id"), F.col(stratum), F.col(text_column)), text_column)
    cutoffs = calibrated_cutoffs(measured.drop(text_column).join(good, "_id", "left_semi"), stratum)
    # Each cutoff rests on many labelled documents, so there are few. Broadcasting them keeps the texts from being shuffled by stratum.
    cutoffs = cutoffs.where("cutoff IS NOT NULL").select(F.col("stratum").alias("_stratum"), F.col("cutoff").alias("_cutoff"))
    judged = with_text_stats(docs.drop("base_failed", "failed_measures", "kept"), text_column).join(
        F.broadcast(cutoffs), F.col(stratum).cast("string").eqNullSafe(F.col("_stratum")), "left"
    )
    failed = F.array_compact(
        F.array(*(F.when(badness(name) > F.col("_cutoff"), F.lit(name)) for name in MEASURES))
    )
    return (
        judged.withColumn("base_failed", base_failed())
        .withColumn("failed_measures", F.when(F.col("base_failed"), F.array().cast("array<string>")).otherwise(failed))
        .withColumn("kept", ~F.col("base_failed") & (F.size("failed_measures") == 0))
        .drop("_stratum", "_cutoff")
    )
