"""Operators that return documents leave all their columns as they were."""

from farebox.llm import exact_dedup, mixing, near_copies

WORDS = " ".join(f"word{i}" for i in range(60))
SCHEMA = "doc_id long, source string, text string, _id string, _size string, key string, digest string, doc string, copies int, _dropped string"


def documents(spark, rows):
    return spark.createDataFrame([(*row, "a", "b", "c", "d", "e", 9, "f") for row in rows], SCHEMA)


def test_columns_with_clashing_names_keep_their_values(spark):
    docs = documents(spark, [(1, "s", WORDS), (2, "s", WORDS), (3, None, None), (None, "s", "a few words"), (5, "t", "")])
    before = {tuple(row) for row in docs.collect()}
    for operator, ids in (
        (exact_dedup.drop_exact_copies, {1, 3, None}),
        (near_copies.drop_near_copies, {1, 3, None, 5}),
        (mixing.mixed_documents, None),
    ):
        result = operator(docs)
        rows = result.collect()
        assert result.columns == docs.columns
        assert {tuple(row) for row in rows} <= before
        assert ids is None or {row.doc_id for row in rows} == ids


def test_no_documents(spark):
    docs = documents(spark, [])
    for operator in (exact_dedup.drop_exact_copies, near_copies.drop_near_copies, mixing.mixed_documents):
        result = operator(docs)
        assert result.columns == docs.columns and result.count() == 0
