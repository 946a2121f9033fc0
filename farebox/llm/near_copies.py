"""Exact join of near copies: sets of word shingles with a given Jaccard similarity or more.

Sets that similar differ in few shingles. The universe of shingles is cut into
more segments than that, so at least one segment is equal in both sets, and a
hash of each segment serves as join key. How many segments there are depends
on a size band; the larger set of a pair names the band. Small segments would
match by chance; each set leaves out its smallest ones, which extra segments
make up for. The smallest sets differ in one shingle at most: their keys are
the whole set and the set without each one of its shingles.

Where few sets share a key, they are paired. A larger group isn't: each of its
sets is compared with a reference, the shingles that most of the group has.
Of the pairs that don't share a difference from the reference, all similar
ones are similar to the set that fits it best, so links to that set stand for
them. The other pairs are found by a join on these differences.

Each set has a sketch, a few bits that show a least number of shingles in
which two sets differ. It rules out most pairs before full sets are fetched.
Every other pair is compared in full.
"""

from __future__ import annotations

import math
from fractions import Fraction
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from farebox.llm.components import connected_components
from farebox.llm.steps import finished_shuffles_removed
from farebox.llm.text_arrays import SPACE, SpanHasher, mix, runs, slices, text_bytes
from farebox.sources.scratch import ensure_checkpoint_dir

BITS = 52
BROADCAST_IDS = 1_000_000
#: Sets that share a key are paired up to this number.
PAIRED = 8
#: 64-bit words of a sketch, and of the shorter one that a set's differences carry.
SKETCH_WORDS, SHORT_WORDS = 16, 4
#: So many sets of a group make up its reference. It decides how many pairs are compared, not which links are found.
REFERENCE_SETS = 8
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32


class Likeness:
    """Which sets count as similar, and how far such sets can differ.

    ``similarity`` lies between 0.5 and 1, both excluded, and has up to four decimals.
    """

    def __init__(self, shingle_words: int, similarity: float):
        share = Fraction(str(similarity))
        if shingle_words < 1 or not Fraction(1, 2) < share < 1 or share.denominator > 10_000:
            raise ValueError(f"no shingles of {shingle_words} words with a similarity of {similarity}")
        self.shingle_words = shingle_words
        self.part, self.whole = share.numerator, share.denominator
        #: Sets of up to ``short`` shingles differ in one at most, and only if both have ``least`` or more.
        self.short = math.ceil((1 + share) / (1 - share)) - 1
        self.least = math.ceil(share / (1 - share))
        #: First set size of each band; sizes up to ``short`` lie below the first.
        bands = [self.short + 1]
        while bands[-1] < 1 << 40:
            bands.append(bands[-1] * 3 // 2)
        self.bands = np.array(bands, dtype=np.int64)

    def most_differences(self, size: np.ndarray) -> np.ndarray:
        """Shingles in which two similar sets of at most ``size`` can differ."""
        return 2 * size * (self.whole - self.part) // (self.whole + self.part)


def shingle_sets(column: pa.Array, hasher: SpanHasher, length: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct hashes of all texts' shingles of ``length`` words, in order within each text, and where each text's begin and end."""
    data, starts, ends = text_bytes(column)
    first, last, row = runs(~SPACE[data], starts)
    words = hasher.spans(hasher.prefixes(LOWER[data]), first, last)
    n_words = np.bincount(row, minlength=len(starts))
    whole = np.flatnonzero(row[: max(len(row) - length + 1, 0)] == row[length - 1 :])
    codes = np.zeros(len(whole), dtype=np.uint64)
    for k in range(length):
        codes += words[whole + k] * np.uint64(2 * k + 3)
    # A shorter text is one shingle.
    short = np.flatnonzero((n_words > 0) & (n_words < length))
    at = np.searchsorted(row, short)
    alone = n_words[short].astype(np.uint64)
    for k in range(length - 1):
        longer = n_words[short] > k
        alone[longer] += words[at[longer] + k] * np.uint64(2 * (length + k) + 3)
    rows = np.concatenate([row[whole], short]).astype(np.uint64)
    tagged = np.unique((rows << np.uint64(BITS)) | (mix(np.concatenate([codes, alone])) >> np.uint64(64 - BITS)))
    bounds = np.searchsorted(tagged >> np.uint64(BITS), np.arange(len(starts) + 1, dtype=np.uint64))
    return tagged & np.uint64((1 << BITS) - 1), bounds


def running(values: np.ndarray) -> np.ndarray:
    """Sums of the first 0, 1, ... values."""
    sums = np.zeros(len(values) + 1, dtype=np.uint64)
    np.cumsum(values, out=sums[1:])
    return sums


def band_keys(shingles: np.ndarray, bounds: np.ndarray, rows: np.ndarray, bands: np.ndarray, likeness: Likeness):
    """Segment keys of the given texts in the given bands: keys and their texts."""
    differences = likeness.most_differences(likeness.bands[bands + 1] - 1)
    spare = 1 + differences // 3
    segments = differences + 1 + spare
    sizes = bounds[rows + 1] - bounds[rows]
    owner = np.repeat(np.arange(len(rows)), sizes)
    at = np.arange(len(owner)) - np.repeat(np.cumsum(sizes) - sizes, sizes) + np.repeat(bounds[rows], sizes)
    values = shingles[at]
    # Shingles are in order, so each segment is a run of neighbours.
    segment = (values / float(1 << BITS) * segments[owner]).astype(np.int64)
    new = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(segment, prepend=-1))
    end = np.append(new[1:], len(owner))
    sums = running(mix(values))
    content = sums[end] - sums[new]
    of, number = owner[new], segment[new]
    # Similar sets have more than ``spare`` equal segments. Both order these alike, by size and
    # number, so the last of them is never among the first ``spare`` segments that a set leaves out.
    filled = np.bincount(of, minlength=len(rows))
    empty = segments - filled
    order = np.lexsort((number, end - new, of))
    place = np.arange(len(of)) - np.repeat(np.cumsum(filled) - filled, filled) + empty[of]
    emit = order[place >= spare[of]]
    keys, texts, numbers = [content[emit]], [of[emit]], [number[emit]]
    for i in np.flatnonzero(empty > spare):
        none = np.setdiff1d(np.arange(segments[i]), number[of == i])[spare[i] :]
        keys.append(np.zeros(len(none), dtype=np.uint64))
        texts.append(np.full(len(none), i))
        numbers.append(none)
    texts, numbers = np.concatenate(texts), np.concatenate(numbers)
    place = (numbers.astype(np.uint64) << np.uint64(8)) | (bands[texts] + 1).astype(np.uint64)
    return mix(np.concatenate(keys) + mix(place)), rows[texts]


def contents(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """A hash of each text's shingles: the sum of theirs, so leaving one out is a subtraction."""
    sums = running(mix(shingles))
    return sums[bounds[1:]] - sums[bounds[:-1]]


def join_keys(shingles: np.ndarray, bounds: np.ndarray, likeness: Likeness) -> tuple[np.ndarray, np.ndarray]:
    """Keys of all sets with the text of each, ordered by text."""
    sizes = np.diff(bounds)
    content = contents(shingles, bounds)
    found = []
    short = np.flatnonzero((sizes >= likeness.least) & (sizes <= likeness.short))
    if len(short):
        owner = np.repeat(short, sizes[short])
        at = np.concatenate([np.arange(bounds[i], bounds[i + 1]) for i in short])
        found += [(mix(content[short]), short), (mix(content[owner] - mix(shingles[at])), owner)]
    band = np.searchsorted(likeness.bands, sizes, side="right") - 1
    # The larger set of a pair may lie in a later band.
    last = np.searchsorted(likeness.bands, sizes * likeness.whole // likeness.part, side="right") - 1
    for further in range(int((last - band).max(initial=0)) + 1):
        rows = np.flatnonzero((band + further >= 0) & (band + further <= last))
        if len(rows):
            found.append(band_keys(shingles, bounds, rows, band[rows] + further, likeness))
    keys = np.concatenate([k for k, _ in found]) if found else np.zeros(0, dtype=np.uint64)
    texts = np.concatenate([t for _, t in found]) if found else np.zeros(0, dtype=np.int64)
    order = np.argsort(texts, kind="stable")
    return keys[order], texts[order]


def sketches(shingles: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """For each text, whether an odd number of its shingles falls on each bit.

    Every shingle in which two sets differ changes one bit, so they differ in at least as many shingles as bits.
    """
    bits = 64 * SKETCH_WORDS
    owner = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    odd = np.bincount(owner * bits + (shingles % np.uint64(bits)).astype(np.int64), minlength=(len(bounds) - 1) * bits) & 1
    return np.packbits(odd.astype(bool)).view(np.int64)


def changed_bits(one: str, two: str, words: int) -> Column:
    """How many bits of two sketch columns differ."""
    return reduce(add, (F.bit_count(F.get(one, F.lit(i)).bitwiseXOR(F.get(two, F.lit(i)))) for i in range(words)))


def signatures(docs: DataFrame, likeness: Likeness, with_keys: bool = False) -> DataFrame:
    """(id, text) -> id, n_shingles, node (identity of the set; null if empty) and its sketch or, if asked for, its join keys."""

    def sign(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), hasher, likeness.shingle_words)
                sizes = np.diff(bounds)
                node = mix(contents(shingles, bounds) + sizes.astype(np.uint64))
                columns = [
                    part.column("id"),
                    pa.array(sizes.astype(np.int64)),
                    pa.array(node.view(np.int64), mask=sizes == 0),
                ]
                if with_keys:
                    keys, texts = join_keys(shingles, bounds, likeness)
                    offsets = np.searchsorted(texts, np.arange(len(bounds))).astype(np.int32)
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets), pa.array(keys.view(np.int64))))
                else:
                    offsets = np.arange(len(bounds), dtype=np.int32) * SKETCH_WORDS
                    columns.append(pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), pa.array(sketches(shingles, bounds))))
                yield pa.RecordBatch.from_arrays(columns, names)

    id_type = docs.schema["id"].dataType.simpleString()
    names = ["id", "n_shingles", "node", "keys" if with_keys else "sketch"]
    types = [id_type, "bigint", "bigint", "array<bigint>"]
    return docs.mapInArrow(sign, ", ".join(f"{name} {kind}" for name, kind in zip(names, types)))


def full_sets(docs: DataFrame, likeness: Likeness) -> DataFrame:
    """(node, text) -> node and its shingles."""

    def collect(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                shingles, bounds = shingle_sets(part.column("text"), hasher, likeness.shingle_words)
                lists = pa.ListArray.from_arrays(pa.array(bounds.astype(np.int32)), pa.array(shingles.view(np.int64)))
                yield pa.RecordBatch.from_arrays([part.column("node"), lists], ["node", "shingles"])

    return docs.mapInArrow(collect, "node bigint, shingles array<bigint>")


def similar_pairs(pairs: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Those of ``pairs`` (a, b) whose full sets are similar."""
    one = sets.select(F.col("node").alias("a"), F.col("shingles").alias("of_a"))
    two = sets.select(F.col("node").alias("b"), F.col("shingles").alias("of_b"))
    both = pairs.join(one, "a").join(two, "b").withColumn("common", F.size(F.array_intersect("of_a", "of_b")).cast("long"))
    union = F.size("of_a") + F.size("of_b") - F.col("common")
    return both.where(likeness.whole * F.col("common") >= likeness.part * union).select("a", "b")


def pairs_of_small_groups(members: DataFrame, known: DataFrame, likeness: Likeness) -> DataFrame:
    """Pairs (a, b) of sets that share a key with few others, without those that their sketches rule out."""
    after = lambda a, i: F.transform(F.slice("nodes", i + 2, F.size("nodes")), lambda b: F.struct(a.alias("a"), b.alias("b")))
    groups = members.where(F.col("rows") <= PAIRED).groupBy("key").agg(F.sort_array(F.collect_set("node")).alias("nodes"))
    pairs = groups.select(F.explode(F.flatten(F.transform("nodes", after))).alias("pair")).select("pair.*").distinct()
    side = lambda name: known.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    least = changed_bits("sketch_a", "sketch_b", SKETCH_WORDS) * (likeness.whole + likeness.part)
    most = (F.col("size_a") + F.col("size_b")) * (likeness.whole - likeness.part)
    return pairs.join(side("a"), "a").join(side("b"), "b").where(least <= most).select("a", "b")


def links_of_pairs(pairs: DataFrame, sets: DataFrame, likeness: Likeness) -> DataFrame:
    """Links (a, b), a < b, that connect the similar sets among ``pairs``.

    Each set is compared with its smallest partner first. Two sets that are similar to the same one need no comparison.
    """
    first = similar_pairs(pairs.groupBy("b").agg(F.min("a").alias("a")).select("a", "b"), sets, likeness).checkpoint()
    of = lambda name: first.select(F.col("b").alias(name), F.col("a").alias(f"first_{name}"))
    rest = pairs.join(of("a"), "a", "left").join(of("b"), "b", "left")
    rest = rest.where("coalesce(first_a, a) <> coalesce(first_b, b)").select("a", "b")
    return first.union(similar_pairs(rest, sets, likeness))


def large_groups(members: DataFrame, known: DataFrame) -> DataFrame:
    """(a, centre): sets that share a key with many others, in groups named by the set that shares most keys.

    Many keys of one large family lack its most frequent set and have centres of their own. Such a
    group takes the name of a larger one that its centre belongs to, if the two centres look alike.
    Otherwise each set would stand in more groups the more copies it has.
    """
    members = members.where(F.col("rows") > PAIRED)
    weight = members.groupBy("node").agg(F.sum("rows").alias("weight"))
    centres = members.join(weight, "node").groupBy("key").agg(F.max(F.struct("weight", "node")).alias("centre"))
    grouped = members.join(centres, "key").select(F.col("node").alias("a"), "centre").distinct().checkpoint()

    side = lambda name: known.select(F.col("node").alias(name), F.col("n_shingles").alias(f"size_{name}"), F.col("sketch").alias(f"sketch_{name}"))
    own = grouped.select(F.col("centre.node").alias("a")).distinct()
    pairs = grouped.join(own, "a").select("a", "centre", F.col("centre.node").alias("b")).join(side("a"), "a").join(side("b"), "b")
    alike = changed_bits("sketch_a", "sketch_b", SKETCH_WORDS) <= F.least((F.col("size_a") + F.col("size_b")) / 4, F.lit(24 * SKETCH_WORDS))
    names = pairs.where(alike).groupBy(F.col("a").alias("old")).agg(F.max("centre")["node"].alias("centre"))
    return grouped.select("a", F.col("centre.node").alias("old")).join(names, "old").select("a", "centre").distinct()


def links_of_large_groups(grouped: DataFrame, sets: DataFrame, known: DataFrame, likeness: Likeness) -> DataFrame:
    """Links (a, b) that connect the similar sets of each group of ``grouped`` (a, centre)."""
    some = grouped.withColumn("number", F.row_number().over(Window.partitionBy("centre").orderBy("a"))).where(F.col("number") <= REFERENCE_SETS)
    counted = some.join(sets.withColumnRenamed("node", "a"), "a").select("centre", F.explode("shingles").alias("shingle")).groupBy("centre", "shingle").count()
    half = some.groupBy("centre").agg((F.count("a") / 2).alias("half"))
    reference = counted.join(half, "centre").where("count > half").groupBy("centre").agg(F.collect_list("shingle").alias("reference")).checkpoint()

    folded = F.array(*(reduce(Column.bitwiseXOR, (F.get("sketch", F.lit(j)) for j in range(i, SKETCH_WORDS, SHORT_WORDS))) for i in range(SHORT_WORDS)))
    described = sets.join(known.select("node", folded.alias("short")), "node").withColumnRenamed("node", "a")
    compared = grouped.join(described, "a").join(reference, "centre", "left").select(
        "a", "centre", "short",
        F.size("shingles").cast("long").alias("size"),
        F.array_sort(F.array_except("shingles", F.coalesce("reference", F.array().cast("array<bigint>")))).alias("new"),
        F.array_sort(F.coalesce(F.array_except("reference", "shingles"), F.array().cast("array<bigint>"))).alias("lost"),
    )
    # New shingles come before lost ones: few sets share them. Similar sets share one of the first ``most`` + 1 if any.
    marked = lambda side, is_new: F.transform(side, lambda s: F.struct(s.alias("shingle"), F.lit(is_new).alias("is_new")))
    listed = F.concat(marked("new", True), marked("lost", False))
    most = F.floor(F.col("size") * (likeness.whole - likeness.part) / likeness.part).cast("int")
    # Sets that share no difference are similar if their excesses add up to 0 at most.
    excess = (F.size("new") + F.size("lost")) * (likeness.whole + likeness.part) - F.col("size") * (likeness.whole - likeness.part)
    compared = compared.select(
        "a", "centre", "short", "size", excess.alias("excess"), F.size("new").alias("new"), F.size("lost").alias("lost"),
        F.slice(listed, F.lit(1), most + 1).alias("differences"),
    ).checkpoint()
    best = compared.groupBy("centre").agg(F.min(F.struct("excess", "a")).alias("best"), F.max("excess").alias("worst")).checkpoint()
    if best.count() <= BROADCAST_IDS:
        best = F.broadcast(best)
    near = compared.join(best, "centre").where("a <> best.a AND excess + best.excess <= 0").select("a", F.col("best.a").alias("b"))
    # Sets that fit well need no further comparison, unless another of their group fits too badly.
    compared = compared.join(best.where("worst > 0").select("centre", "worst"), "centre").where("excess + worst > 0")

    columns = ("a", "short", "size", "excess", "new", "lost", "place")
    marks = compared.select("centre", *columns[:-1], F.posexplode("differences").alias("place", "at"))
    others = marks.select("centre", "at", *(F.col(c).alias(f"{c}_b") for c in columns))
    # At the first difference that two sets share, all earlier ones of both are theirs alone, and of
    # the later ones at least as many as one has more than the other.
    later = lambda kind: F.abs(F.col(kind) - F.col("place") - F.col(f"{kind}_b") + F.col("place_b"))
    alone = F.col("place") + F.col("place_b") + F.when(
        F.col("at.is_new"), later("new") + F.abs(F.col("lost") - F.col("lost_b"))
    ).otherwise(F.abs(F.col("new") + F.col("lost") - F.col("place") - F.col("new_b") - F.col("lost_b") + F.col("place_b")))
    apart = F.greatest(alone, changed_bits("short", "short_b", SHORT_WORDS)) * (likeness.whole + likeness.part)
    rest = (
        marks.where("excess > 0").join(others, ["centre", "at"])
        .where("a <> a_b AND excess + excess_b > 0 AND (excess_b <= 0 OR a < a_b)")
        .where(apart <= (F.col("size") + F.col("size_b")) * (likeness.whole - likeness.part))
        .select("a", F.col("a_b").alias("b"))
        .distinct()
    )
    return near.union(similar_pairs(rest, sets, likeness))


def similar_links(docs: DataFrame, signed: DataFrame, likeness: Likeness) -> DataFrame:
    """Links (a, b) between distinct sets that connect every group of similar ones."""
    # Equal sets count once, so only different ones meet at a key, and each key moves once.
    # The keys take more room than anything else here, so those of all texts aren't kept.
    once = signatures(docs, likeness, with_keys=True).where("node IS NOT NULL").groupBy("node").agg(F.first("keys").alias("keys"))
    keyed = once.select("node", F.explode("keys").alias("key")).withColumn("rows", F.count("node").over(Window.partitionBy("key")))
    members = keyed.where("rows > 1").distinct().checkpoint()

    known = signed.where("node IS NOT NULL").groupBy("node").agg(
        F.min("id").alias("id"), F.first("n_shingles").alias("n_shingles"), F.first("sketch").alias("sketch")
    )
    known = known.join(members.select("node").distinct(), "node", "left_semi").checkpoint()
    pairs = pairs_of_small_groups(members, known, likeness).checkpoint()
    grouped = large_groups(members, known).checkpoint()

    # One text for each set that is compared in full.
    compared = pairs.select(F.explode(F.array("a", "b")).alias("node")).union(grouped.select("a")).distinct()
    wanted = known.select("node", "id").join(compared, "node", "left_semi").checkpoint()
    if wanted.count() <= BROADCAST_IDS:
        wanted = F.broadcast(wanted)
    sets = full_sets(docs.join(wanted, "id").select("node", "text"), likeness).dropDuplicates(["node"]).checkpoint()
    paired = links_of_pairs(pairs, sets, likeness).checkpoint()
    return paired.union(links_of_large_groups(grouped, sets, known, likeness))


def near_copy_groups(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """One row per input row: doc_id, n_shingles, component_id.

    The component is the smallest identifier that can be reached over links
    between similar texts, whose shingles of ``shingle_words`` words have a
    Jaccard similarity of ``similarity`` or more. Texts without words, null
    ones included, are linked with nothing; texts of fewer words than a
    shingle count as one shingle. Rows without
    an identifier have the component of an equal text, but link no near copies. Sets are told apart
    by 64-bit hashes of their content.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    likeness = Likeness(shingle_words, similarity)
    with finished_shuffles_removed(docs.sparkSession):
        signed = signatures(docs, likeness).checkpoint()
        links = similar_links(docs.where("id IS NOT NULL"), signed.where("id IS NOT NULL"), likeness).checkpoint()
        groups = connected_components(links)
    classes = signed.groupBy("node").agg(F.min("id").alias("smallest")).join(groups, "node", "left")
    classes = classes.withColumn("component", F.coalesce("component", "node"))
    named = classes.groupBy("component").agg(F.min("smallest").alias("component_id"))
    of_node = classes.where("node IS NOT NULL").join(named, "component").select("node", "component_id")
    return signed.join(of_node, "node", "left").select(
        F.col("id").alias("doc_id"), "n_shingles", F.when(F.col("node").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id")
    )


def drop_near_copies(
    docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", shingle_words: int = 3, similarity: float = 0.9
) -> DataFrame:
    """``docs`` without all but the smallest identifier of each group of near copies.

    Rows without an identifier stay.
    """
    groups = near_copy_groups(docs, id_column, text_column, shingle_words, similarity)
    dropped = groups.where("doc_id <> component_id").select(F.col("doc_id").alias("_dropped")).distinct()
    return docs.join(dropped, docs[id_column] == dropped["_dropped"], "left_anti")
