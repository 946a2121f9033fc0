"""Mixing sources to target weights by balanced sampling.

Each source gets a share of all words. A source whose target exceeds its size
repeats its documents a whole number of times; the remaining fraction is an
inclusion probability, which the cube method turns into yes or no. In its
flight phase three undecided documents at a time move along the direction that
keeps both the number of documents and the number of words, until one of them
is decided. Blocks of documents fly in parallel and leave at most two
undecided each; these meet in fewer and fewer blocks until at most two remain
in a source, which land where the word total is closest.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.sources.scratch import ensure_checkpoint_dir

WEIGHTS = (5, 2, 1)
MAX_REPEATS = 3
BLOCK_ROWS = 2000


def word_count(text: str) -> Column:
    """Words of a text column; null has none."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^\x20\x09-\x0D]++")), F.lit(0)).cast("long")


def source_targets(sized: DataFrame, weights=WEIGHTS, max_repeats: int = MAX_REPEATS) -> DataFrame:
    """One row per source: source, source_size, rows, target (words).

    Sources in code point order, null last, get ``weights`` in turn. A target
    stops at ``max_repeats`` times the source's size and the excess goes to
    the others by weight. All windows run over this one small row per source.
    """
    by_name, by_room, rest = (
        Window.orderBy(F.col("source").asc_nulls_last()),
        Window.orderBy("room", "place"),
        Window.orderBy("room", "place").rowsBetween(0, Window.unboundedFollowing),
    )
    everything = Window.partitionBy()
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("place") % len(weights) + 1).cast("int"))
    shares = (
        sized.groupBy("source")
        .agg(F.sum("size").alias("source_size"), F.count(F.lit(1)).alias("rows"))
        .withColumn("place", F.row_number().over(by_name) - 1)
        .withColumn("weight", turn.cast("double"))
        .withColumn("most", F.col("source_size") * float(max_repeats))
        .withColumn("room", F.col("most") / F.col("weight"))
        .withColumn("total", F.sum("source_size").over(everything))
        .withColumn("capped", F.sum("most").over(by_room.rowsBetween(Window.unboundedPreceding, -1)))
        .withColumn("level", (F.col("total") - F.coalesce("capped", F.lit(0.0))) / F.sum("weight").over(rest))
        # Capping sources with less room than the level raises it for the others; past that it only falls.
        .withColumn("level", F.max("level").over(everything))
    )
    return shares.select("source", "source_size", "rows", F.least("most", F.col("level") * F.col("weight")).alias("target"))


def fly(sizes: np.ndarray, chances: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Move ``chances`` until at most two are strictly between 0 and 1.

    Their sum and their sum weighted by ``sizes`` stay the same.
    """
    result, size = chances.tolist(), sizes.tolist()
    open_units: list[int] = []
    draws = iter(rng.random(len(size) + 1).tolist())
    for unit in range(len(size)):
        if not 0 < result[unit] < 1:
            continue
        open_units.append(unit)
        if len(open_units) < 3:
            continue
        a, b, c = (size[i] for i in open_units)
        move = (c - b, a - c, b - a) if not a == b == c else (1, -1, 0)
        up = min(((1 - result[i]) if m > 0 else -result[i]) / m for i, m in zip(open_units, move) if m)
        down = min((result[i] if m > 0 else result[i] - 1) / m for i, m in zip(open_units, move) if m)
        step = up if next(draws) * (up + down) < down else -down
        for i, m in zip(open_units, move):
            result[i] += step * m
            if result[i] < 1e-9 or result[i] > 1 - 1e-9:
                result[i] = float(round(result[i]))
        open_units = [i for i in open_units if 0 < result[i] < 1]
    return np.array(result)


def land(sizes: np.ndarray, chances: np.ndarray) -> np.ndarray:
    """Decide the last documents so that the chosen words come closest to those expected."""
    left = np.flatnonzero((chances > 0) & (chances < 1))
    wanted = float((sizes[left] * chances[left]).sum())
    choices = [np.array([k >> i & 1 for i in range(len(left))]) for k in range(1 << len(left))]
    result = chances.copy()
    result[left] = min(choices, key=lambda c: abs(float((sizes[left] * c).sum()) - wanted))
    return result


def deciding(seed: int, last: bool):
    """The function that flies one block of rows, and lands it if it is the last of its source."""

    def decide(block: pd.DataFrame) -> pd.DataFrame:
        block = block.sort_values(["order", "doc_id", "size"])
        sizes = block["size"].to_numpy(dtype=float)
        chances = fly(sizes, block["chance"].to_numpy(), np.random.default_rng(seed + len(block)))
        return block.assign(chance=land(sizes, chances) if last else chances).drop(columns="block")

    return decide


def mix_sources(
    docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text", seed: int = 11
) -> DataFrame:
    """One row per input row: doc_id, source, size, source_size, target, copies, taken.

    ``copies`` says how often the mix holds the document and ``taken`` how many
    words that makes. Null and empty texts have size 0. Rows without a source
    form a source. Reruns over the same rows agree; rows that repeat each
    other are drawn independently. Columns other than those named are not read.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    # Sizes are used several times; the checkpoint holds a few numbers per document, no text.
    sized = docs.select(
        F.col(id_column).alias("doc_id"), F.col(source_column).alias("source"), word_count(text_column).alias("size")
    ).checkpoint()
    targets = source_targets(sized).withColumnRenamed("source", "_source").checkpoint()
    ratio = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    units = (
        sized.join(targets, F.col("source").eqNullSafe(F.col("_source")), "left")
        .drop("_source")
        .withColumn("whole", F.floor(ratio))
        .withColumn("chance", ratio - F.col("whole"))
        .withColumn("order", F.xxhash64(F.lit(seed), "doc_id", "size"))
    )
    blocks = int(targets.agg(F.max("rows")).first()[0] or 0) // BLOCK_ROWS + 1
    spread = F.ceil(F.col("rows") / BLOCK_ROWS)
    decided = []
    while True:
        last = blocks == 1

        block = F.lit(0) if last else F.pmod(F.col("order"), spread)
        moved = units.withColumn("block", block).groupBy("source", "block").applyInPandas(deciding(seed, last), units.schema)
        if last:
            decided.append(moved)
            break
        moved = moved.checkpoint()
        decided.append(moved.where("chance IN (0, 1)"))
        units = moved.where("chance NOT IN (0, 1)")
        # At most two of each block's rows are left.
        blocks = 2 * blocks // BLOCK_ROWS + 1
        spread = F.ceil(2 * spread / BLOCK_ROWS)
    result = decided[0]
    for more in decided[1:]:
        result = result.unionByName(more)
    copies = (F.col("whole") + F.col("chance")).cast("long")
    return result.select(
        "doc_id", "source", "size", "source_size", "target", copies.alias("copies"), (copies * F.col("size")).alias("taken")
    )


def mixed_documents(docs: DataFrame, id_column: str = "doc_id", source_column: str = "source", text_column: str = "text") -> DataFrame:
    """The mix itself: each row of ``docs`` as often as ``mix_sources`` takes it."""
    keys = [id_column, source_column, text_column]
    as_key = lambda column: F.coalesce(F.col(column).cast("string"), F.lit(""))
    drawn = (
        mix_sources(docs, *keys)
        .groupBy(as_key("doc_id").alias("id"), "size")
        .agg(F.sum("copies").alias("copies"), F.count(F.lit(1)).alias("rows"))
    )
    # The document stays in one column, so that its columns may have any names.
    rows = docs.select(F.struct("*").alias("doc"), as_key(id_column).alias("id"), word_count(text_column).alias("size")).join(drawn, ["id", "size"])
    place = F.row_number().over(Window.partitionBy("id", "size").orderBy(F.lit(0)))
    times = F.floor((F.col("copies") + F.col("rows") - place) / F.col("rows")).cast("int")
    taken = rows.withColumn("times", times).where("times > 0")
    return taken.select("doc", F.explode(F.sequence(F.lit(1), "times"))).select("doc.*")
