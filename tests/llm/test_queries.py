"""The queries' counts and digests follow from the operators' real outputs."""

import hashlib
import os

import pytest
import tiktoken

from farebox.llm import byte_bpe, queries
from tests.conftest import data_dir
from tests.llm.test_centroid_clusters import plain_clusters
from tests.llm.test_collocations import plain_collocations

SMALL = data_dir("sf0.001")
ODD = data_dir("odd")
digest = lambda data: hashlib.sha256(data).hexdigest()


def rows_of(spark, folder, table, *columns):
    return [tuple(r) for r in spark.read.parquet(f"{folder}/{table}.parquet").select(*columns).collect()]


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_byte_bpe_round_trip(spark, folder):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_multi_50k.tiktoken")
    library = tiktoken.Encoding(
        "plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={}
    )
    expected = []
    for doc_id, text in rows_of(spark, folder, "documents", "doc_id", "text"):
        ids = library.encode_ordinary(text or "")
        expected.append((doc_id, len(ids), digest(",".join(map(str, ids)).encode()), digest(library.decode_bytes(ids))))
    found = queries.byte_bpe_round_trip(spark, folder).collect()
    assert sorted(map(tuple, found), key=str) == sorted(expected, key=str)


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_phrase_collocations(spark, folder):
    found = queries.phrase_collocations(spark, folder)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows_of(spark, folder, "documents", "lang", "text"))


@pytest.mark.parametrize("folder", [SMALL, ODD])
def test_vector_clusters(spark, folder):
    vectors = rows_of(spark, folder, "embeddings", "vec_id", "embedding")
    expected = [(*r[:5], digest(",".join(map(str, r[5])).encode())) for r in plain_clusters(vectors, 8, 10, 64, 1024, "3")]
    assert sorted(map(tuple, queries.vector_clusters(spark, folder).collect()), key=str) == expected
