"""Phrases whose words keep company, found by mining a sample first.

Frequent phrases are mined in Toivonen's way. A sample of the documents
proposes frequent words and phrases. One pass over all documents then counts
the proposed phrases and their negative border: phrases that weren't proposed
though all their parts were. Phrases of the border that prove frequent extend
the proposal, and another pass counts what that adds, until a pass adds
nothing. Counts are exact and no frequent phrase is missed, whatever the
sample held; a poor sample only costs passes.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from farebox.llm.steps import small_batches
from farebox.llm.text_arrays import SpanHasher, byte_flags, count_in, mix, runs, slices, text_bytes
from farebox.sources.scratch import scratch_dir

SAMPLE_SHARE = 0.1
SAMPLE_COUNT = 2
# Proposed phrases are looked up in a table of hash bits of this fixed size. Phrases that share a bit with a
# proposed one are counted too, so a crowded table saves less work but changes no result.
TABLE_BITS = 27
SLICE_BYTES = 1 << 20
COUNTS_SCHEMA = "lang string, n_words int, phrase string, n long"

_BREAKS = byte_flags(b".,;:!?\n\x0b\x0c\r")
_GAPS = _BREAKS | byte_flags(b" \t")
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A") : ord("Z") + 1] += 32
_STEP = np.uint64(0x9E3779B97F4A7C15)


def _in_table(table: np.ndarray | None, keys: np.ndarray) -> np.ndarray:
    if table is None:
        return np.zeros(len(keys), dtype=bool)
    at = (keys >> np.uint64(64 - TABLE_BITS)).astype(np.int64)
    return (table[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1


def _strings(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
    """The given spans of a byte buffer as strings."""
    bounds = np.append(np.column_stack([starts, ends]).ravel(), ends[-1:]).astype(np.int64)
    spans = pa.Array.from_buffers(pa.large_string(), 2 * len(starts), [None, pa.py_buffer(bounds), pa.py_buffer(data)])
    return spans.take(pa.array(np.arange(0, 2 * len(starts), 2)))


class _Words:
    """The words of one slice of texts, lower-cased: their places, languages and hashes, and which continue a phrase."""

    def __init__(self, part: pa.RecordBatch, hasher: SpanHasher):
        data, starts, _ = text_bytes(part.column("text"))
        data = _LOWER[data]
        self.first, last, self.rows = runs(~_GAPS[data], starts)
        langs = part.column("lang").dictionary_encode()
        self.langs, self.lang = langs.dictionary, langs.indices.to_numpy()[self.rows]
        seeds = np.array([hash_text(name) for name in self.langs.to_pylist()], dtype=np.uint64)
        self.keys = mix(hasher.spans(hasher.prefixes(data), self.first, last) ^ seeds[self.lang])
        cut = count_in(_BREAKS[data], last[:-1], self.first[1:]) > 0
        self.follows = np.append((self.rows[1:] == self.rows[:-1]) & ~cut, False)
        self.strings = _strings(data, self.first, last) if len(self.first) else pa.array([], pa.large_string())


def _longer(keys: np.ndarray, word_keys: np.ndarray) -> np.ndarray:
    """The keys of phrases with one more word."""
    return mix(keys * _STEP + word_keys)


def _phrase_counts(words: _Words, longest: int, before, now):
    """Counted phrases of one slice of texts, by length, as (lang, length, phrase, count) columns.

    Without ``now`` every phrase counts. Otherwise a phrase of several words
    counts if ``now`` holds both its parts with one word less and ``before``
    doesn't, and words count only on the first pass, without ``before``.
    """
    size = len(words.first)
    if size == 0:
        return
    if before is None:
        present, totals = np.unique(words.lang, return_counts=True)
        yield words.langs.take(pa.array(present)), 0, pa.array([""] * len(present)), totals

    # Exact codes number the phrases of each length: first the words, then pairs of (shorter phrase, next word).
    coded = words.strings.dictionary_encode()
    both = words.lang.astype(np.int64) * len(coded.dictionary) + coded.indices.to_numpy()
    _, index, word_codes, counts = np.unique(both, return_index=True, return_inverse=True, return_counts=True)
    at, codes, keys = np.arange(size), word_codes, words.keys
    for n in range(1, longest + 1):
        if n > 1:
            # The parts of a phrase start at its own first word and at the next one.
            held_now, held_before, all_codes = np.zeros(size, bool), np.zeros(size, bool), np.zeros(size, np.int64)
            held_now[at] = True if now is None else _in_table(now, keys)
            held_before[at] = _in_table(before, keys)
            all_codes[at] = codes
            goes_on = words.follows[at + n - 2]
            at, keys = at[goes_on], keys[goes_on]
            keys = _longer(keys, words.keys[at + n - 1])
            counted = held_now[at] & held_now[at + 1] & ~(held_before[at] & held_before[at + 1])
            codes = all_codes[at] * (int(word_codes.max()) + 1) + word_codes[at + n - 1]
            if n < longest:
                _, codes = np.unique(codes, return_inverse=True)
            _, index, counts = np.unique(codes[counted], return_index=True, return_counts=True)
            index = np.flatnonzero(counted)[index]
        elif before is not None:
            continue
        begin = at[index]
        phrase = words.strings.take(pa.array(begin))
        for k in range(1, n):
            phrase = pc.binary_join_element_wise(phrase, words.strings.take(pa.array(begin + k)), pa.scalar(" ", pa.large_string()))
        yield words.langs.take(pa.array(words.lang[begin])), n, phrase, counts


def hash_text(text: str) -> int:
    """A fixed 64-bit hash of a short string."""
    value = np.array([len(text)], dtype=np.uint64)
    for byte in text.encode():
        value = mix(value * _STEP + np.uint64(byte))
    return int(value[0])


def _count_phrases(docs: DataFrame, longest: int, before=None, now=None) -> DataFrame:
    """Exact counts of the wanted phrases (see ``_phrase_counts``); rows of length 0 count each language's words."""

    def count(batches):
        hasher = SpanHasher()
        tables = [None if t is None else np.frombuffer(t.value, dtype=np.uint8) for t in (before, now)]
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                for lang, n_words, phrase, n in _phrase_counts(_Words(part, hasher), longest, *tables):
                    lengths = pa.array(np.full(len(n), n_words, dtype=np.int32))
                    columns = [lang.cast(pa.string()), lengths, phrase.cast(pa.string()), pa.array(n.astype(np.int64))]
                    yield pa.RecordBatch.from_arrays(columns, ["lang", "n_words", "phrase", "n"])

    return docs.mapInArrow(count, COUNTS_SCHEMA).groupBy("lang", "n_words", "phrase").agg(F.sum("n").alias("n"))


def _keys(phrases: DataFrame) -> DataFrame:
    """The ``key`` of each phrase (lang, phrase) under which it stands in a hash table."""

    def run(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, "text"):
                words = _Words(part, hasher)
                begin = np.flatnonzero(np.diff(words.rows, prepend=-1))
                keys, lengths = words.keys[begin], np.diff(np.append(begin, len(words.rows)))
                for k in range(1, int(lengths.max(initial=1))):
                    more = lengths > k
                    keys[more] = _longer(keys[more], words.keys[begin[more] + k])
                yield pa.RecordBatch.from_arrays([pa.array(keys.view(np.int64))], ["key"])

    return phrases.select("lang", F.col("phrase").alias("text")).mapInArrow(run, "key long")


def _hash_table(phrases: DataFrame) -> np.ndarray:
    """The bits of the phrases' keys in a table of fixed size."""
    position = F.shiftrightunsigned("key", 64 - TABLE_BITS)
    blocks = (
        _keys(phrases).select(F.shiftright(position, 15).alias("block"), position.bitwiseAND(32767).alias("bit"))
        .groupBy("block")
        .agg(F.bitmap_construct_agg("bit").alias("bits"))
    )
    table = np.zeros(1 << (TABLE_BITS - 3), dtype=np.uint8)
    for block, bits in blocks.collect():
        table[block * 4096 : (block + 1) * 4096] = np.frombuffer(bits, dtype=np.uint8)
    return table


def frequent_phrases(docs: DataFrame, min_count: int, longest: int) -> DataFrame:
    """Every phrase of 1 to ``longest`` words with at least ``min_count`` occurrences in its language.

    ``docs`` has the columns ``lang`` and ``text``. Columns: ``lang``,
    ``n_words``, ``phrase`` (words joined by a space) and ``n``; rows with
    ``n_words`` 0 hold a language's number of words.
    """
    spark = docs.sparkSession
    folder = scratch_dir(spark, "phrases")
    with small_batches(spark):
        sample = _count_phrases(docs.sample(SAMPLE_SHARE, seed=1), longest - 1)
        before, now = None, _hash_table(sample.where(f"n_words > 0 AND n >= {SAMPLE_COUNT}"))
        passes = 0
        while True:
            shared = [None if t is None else spark.sparkContext.broadcast(t.tobytes()) for t in (before, now)]
            counts = _count_phrases(docs, longest, *shared).where(f"n >= {min_count} OR n_words = 0")
            counts.write.parquet(f"{folder}/{passes}")
            frequent = spark.read.parquet(f"{folder}/{passes}").where(f"n_words BETWEEN 1 AND {longest - 1}")
            passes += 1
            found = now | _hash_table(frequent)
            if (found == now).all():
                break
            before, now = now, found
    return spark.read.parquet(*(f"{folder}/{k}" for k in range(passes))).select("lang", "n_words", "phrase", "n")


def mine_collocations(
    docs: DataFrame,
    min_count: int = 10,
    longest: int = 3,
    covered_percent: int = 50,
    top: int = 2000,
    lang_column: str = "lang",
    text_column: str = "text",
) -> DataFrame:
    """Each language's phrases of 2 to ``longest`` words that hold together best.

    Texts lose the case of A-Z and are cut at ``.,;:!?`` and line ends;
    phrases don't cross a cut. A phrase with ``a`` occurrences, cut in two
    parts with ``l`` and ``r`` occurrences, scores floor(1000000 a a / (l r));
    its weakest cut counts, the earliest of equals. Left out are phrases that
    a longer frequent phrase covers in ``covered_percent`` of their
    occurrences or more. Columns: lang, rank, phrase, a, l, r, n (the
    language's words) and score, the ``top`` rows of each language by score,
    ``a`` and phrase.

    Null texts are empty, a null language is ``und``, repeated rows count
    each time, other columns are ignored, and an empty table gives no rows.
    """
    named = docs.select(F.coalesce(lang_column, F.lit("und")).alias("lang"), F.col(text_column).alias("text"))
    found = frequent_phrases(named, min_count, longest)
    counts = found.where("n_words > 0")
    words = F.split("phrase", " ", -1)
    phrases = counts.where("n_words > 1").withColumn("words", words)
    part = lambda start, size: F.array_join(F.slice("words", start, size), " ")

    cuts = (
        phrases.withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("n_words") - 1)))
        .select("lang", "phrase", F.col("n").alias("a"), "cut", part(F.lit(1), F.col("cut")).alias("left"),
                part(F.col("cut") + 1, F.col("n_words") - F.col("cut")).alias("right"))
        .join(counts.select("lang", F.col("phrase").alias("left"), F.col("n").alias("l")), ["lang", "left"])
        .join(counts.select("lang", F.col("phrase").alias("right"), F.col("n").alias("r")), ["lang", "right"])
    )
    exact = lambda name: f"CAST({name} AS DECIMAL(15, 0))"
    score = F.expr(f"({exact('a')} * {exact('a')} * 1000000BD) div ({exact('l')} * {exact('r')})")
    weakest = cuts.groupBy("lang", "phrase", "a").agg(F.min(F.struct(score.alias("score"), "cut", "l", "r")).alias("weakest"))

    inner = (
        phrases.where("n_words > 2")
        .withColumn("size", F.explode(F.sequence(F.lit(2), F.col("n_words") - 1)))
        .withColumn("start", F.explode(F.sequence(F.lit(1), F.col("n_words") - F.col("size") + 1)))
        .groupBy("lang", part(F.col("start"), F.col("size")).alias("phrase"))
        .agg(F.max("n").alias("within"))
    )
    kept = (
        weakest.join(inner, ["lang", "phrase"], "left")
        .where(F.coalesce(100 * F.col("within") < covered_percent * F.col("a"), F.lit(True)))
        .select("lang", "phrase", "a", "weakest.l", "weakest.r", "weakest.score")
    )
    # The best of each language are chosen among the best of its parts, so no task ranks a whole language.
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    spread = Window.partitionBy("lang", F.pmod(F.hash("phrase"), F.lit(64))).orderBy(*order)
    best = kept.withColumn("rank", F.row_number().over(spread)).where(F.col("rank") <= top)
    ranked = best.withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order))).where(F.col("rank") <= top)
    totals = found.where("n_words = 0").groupBy("lang").agg(F.sum("n").alias("n"))
    return ranked.join(totals, "lang").select("lang", F.col("rank").cast("long"), "phrase", "a", "l", "r", "n", "score")
