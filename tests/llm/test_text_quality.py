"""Text measures against plain Python, and the guarantee of the cutoffs."""

import re
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from farebox.llm import text_quality as tq


def plain_stats(text):
    text = text or ""
    words = re.findall(r"[^ \t-\r]+", text)
    windows = list(zip(words, words[1:], words[2:]))
    often = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if often[w] > 1 for k in range(3)}
    lines = [x for x in text.split("\n") if re.search(r"[^ \t-\r]", x)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


# Made-up texts: null, empty, blanks, repeats, several scripts, one very long.
TEXTS = [None, "", " \n ", "a b c a b c", "a b c\na b c\n\n a b c", "x\n x\nx", "é#é ü|ü <b>", "日本 語　x", "w " * 60_000, "one two three", "a a a a", "tail\n", None]


def test_stats_match_plain_python(spark):
    docs = spark.createDataFrame([(i, t, 5) for i, t in enumerate(TEXTS)], "doc_id long, text string, n_words int").coalesce(1)
    rows = tq.with_text_stats(docs).select("doc_id", *tq.STATS).collect()
    assert {r[0]: tuple(r)[1:] for r in rows} == {i: plain_stats(t) for i, t in enumerate(TEXTS)}
    assert tq.with_text_stats(docs.limit(0)).count() == 0


def test_binomial_test_is_exact():
    # 0 of n proves a rate of 1% at level 5% from n = 299 on.
    assert not tq.false_rejection_proven(0, 298, 0.01, 0.05)
    assert tq.false_rejection_proven(0, 299, 0.01, 0.05)
    assert not tq.false_rejection_proven(1, 299, 0.01, 0.05)


def test_cutoffs_hold_on_unseen_documents():
    rng = np.random.default_rng(3)
    broken = 0
    for _ in range(200):
        values, rows = np.unique(rng.geometric(0.02, 4000), return_counts=True)
        cutoff = tq.strictest_cutoff(values, rows, 0.01, 0.05, usual=0)
        broken += (1 - 0.02) ** cutoff > 0.01
    assert broken <= 20


def test_bad_documents_go_and_good_ones_stay(spark):
    # Made-up corpus: every eighth document is full of symbols; labels are partly missing.
    docs = spark.range(8000).select(
        F.col("id").alias("doc_id"),
        F.when(F.col("id") % 3 == 0, F.lit("en")).when(F.col("id") % 3 == 1, F.lit("de")).alias("lang"),
        F.array_join(F.transform(F.sequence(F.lit(1), F.lit(60)), lambda i: F.concat(F.lit("w"), F.hash(i, "id"), F.when(F.col("id") % 8 == 0, "###").otherwise(""))), " ").alias("text"),
    )
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 8 == 0, 0).otherwise(1).alias("quality")).where("doc_id % 5 > 0")
    judged = tq.judge_quality(docs, labels).groupBy(F.expr("doc_id % 8 = 0").alias("bad")).agg(F.avg(F.col("kept").cast("int")))
    shares = dict(map(tuple, judged.collect()))
    assert shares[True] == 0 and shares[False] > 0.98
    assert tq.judge_quality(docs.limit(0), labels).count() == 0
    assert tq.judge_quality(docs, labels.limit(0)).where("kept").count() == 8000


def test_measuring_takes_little_memory():
    # Made-up texts of 8 MB in all, as one batch of a Python worker.
    text = " ".join(f"w{i % 700}" for i in range(2000))
    batch = pa.RecordBatch.from_pydict({"text": [text] * (8 * 2**20 // len(text))})

    class Docs:
        schema = StructType([StructField("text", StringType())])

        def drop(self, *names):
            return self

        def mapInArrow(self, measure, schema):
            return measure([batch])

    tracemalloc.start()
    try:
        rows = sum(part.num_rows for part in tq.with_text_stats(Docs()))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert rows == batch.num_rows
    assert peak < 48 * 2**20


def test_texts_stay_in_their_tasks(spark):
    # Made-up documents in two languages; a shuffle by language would leave most of the tasks without rows.
    docs = spark.range(0, 2000, numPartitions=20).selectExpr("id AS doc_id", "if(id % 2 = 0, 'en', 'de') AS lang", "repeat(concat('word', id, ' '), 60) AS text")
    labels = docs.selectExpr("doc_id", "1 AS quality")
    # Spark can't know beforehand that there are few cutoffs, except in tables as small as these.
    settings = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {name: spark.conf.get(name) for name in settings}
    try:
        for name, value in settings.items():
            spark.conf.set(name, value)
        judged = tq.judge_quality(docs, labels)
        rows = judged.groupBy(F.spark_partition_id()).agg(F.count("text").alias("n")).collect()
    finally:
        for name, value in before.items():
            spark.conf.set(name, value)
    assert [r.n for r in rows] == [100] * 20
