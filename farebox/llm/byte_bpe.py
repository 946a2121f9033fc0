"""Byte-level BPE encoding and decoding by recursive SQL in each task.

A text is cut into pieces by a split pattern. The distinct pieces of a task
become rows of an embedded DuckDB table. A recursive query joins neighbouring
tokens with the merge table and contracts each piece's merge of lowest rank,
leftmost first, until no merge is left. Ordered aggregation over the tokens of
each text gives its bytes back.
"""

from __future__ import annotations

import base64

import duckdb
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from farebox.llm.text_arrays import slices

# The split pattern that the published byte-level rank files were made with.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 400_000
LONG_PIECE = 200
SLICE_BYTES = 8 << 20

# One step contracts the leftmost pair of lowest rank of every piece.
CONTRACT = """
WITH RECURSIVE contracted(piece, tokens) USING KEY (piece) AS (
  SELECT piece, tokens FROM new_pieces
  UNION
  (WITH pairs AS (
     SELECT piece, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS first, unnest(tokens[2:]) AS second
     FROM contracted),
   lowest AS (
     SELECT piece, min(m.token::BIGINT << 32 | pos) AS pair FROM pairs JOIN merges m USING (first, second) GROUP BY piece)
   SELECT piece, tokens[:(pair & 4294967295) - 1] || [(pair >> 32)::INTEGER] || tokens[(pair & 4294967295) + 2:]
   FROM contracted JOIN lowest USING (piece)))
SELECT piece, tokens FROM contracted ORDER BY piece
"""

# The same for long pieces, in fewer steps. One step contracts every occurrence of a piece's lowest-ranked pair, as long as no merged token could at once
# take part in an even earlier merge with its neighbours; there it stops, so the order of merges is kept.
# In a run of overlapping pairs (a a a) every other one is contracted, from the left.
CONTRACT_LONG = """
WITH RECURSIVE contracted(piece, tokens) USING KEY (piece) AS (
  SELECT piece, tokens FROM new_pieces
  UNION
  (WITH neighbours AS (
     SELECT piece, generate_subscripts(tokens, 1) AS pos, unnest(tokens) AS token, unnest(tokens[2:]) AS next,
            unnest(tokens[3:]) AS after
     FROM contracted),
   ranked AS (
     SELECT n.*, m.token AS merged, min(m.token) OVER (PARTITION BY piece) AS lowest
     FROM neighbours n LEFT JOIN merges m ON m.first = n.token AND m.second = n.next),
   placed AS (
     SELECT *, coalesce(merged = lowest, false) AS hit, lag(token) OVER in_order AS before,
            pos - coalesce(max(pos) FILTER (merged IS DISTINCT FROM lowest) OVER in_order, 0) AS run
     FROM ranked WHERE lowest IS NOT NULL
     WINDOW in_order AS (PARTITION BY piece ORDER BY pos ROWS UNBOUNDED PRECEDING)),
   created AS (
     SELECT piece, pos, unnest([merged, merged, before]) AS first, unnest([after, merged, merged]) AS second
     FROM placed WHERE hit AND run % 2 = 1),
   stops AS (
     SELECT piece, min(pos) AS pos FROM created JOIN early_merges USING (first, second) GROUP BY piece),
   chosen AS (
     SELECT p.*, p.hit AND p.run % 2 = 1 AND p.pos <= coalesce(s.pos, p.pos) AS joins
     FROM placed p LEFT JOIN stops s ON s.piece = p.piece),
   kept AS (
     SELECT piece, pos, CASE WHEN joins THEN merged ELSE token END AS token,
            coalesce(lag(joins) OVER (PARTITION BY piece ORDER BY pos), false) AS absorbed
     FROM chosen)
   SELECT piece, list(token ORDER BY pos) FROM kept WHERE NOT absorbed GROUP BY piece))
SELECT piece, tokens FROM contracted ORDER BY piece
"""

DECODE = """
SELECT unhex(coalesce(string_agg(v.hex, '' ORDER BY t.pos), '')) AS decoded
FROM texts x LEFT JOIN text_tokens t ON t.text = x.text LEFT JOIN vocabulary v ON v.token = t.token
GROUP BY x.text ORDER BY x.text
"""


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a ``.tiktoken`` rank file."""
    with open(path, "rb") as f:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}


def merge_table(ranks: dict[bytes, int]) -> pa.Table:
    """Every pair of tokens that forms a token: the two ids and the joined token's id, which is its rank."""
    rows = [
        (ranks[token[:cut]], ranks[token[cut:]], rank)
        for token, rank in ranks.items()
        for cut in range(1, len(token))
        if token[:cut] in ranks and token[cut:] in ranks
    ]
    first, second, merged = np.array(rows, dtype=np.int32).reshape(-1, 3).T
    return pa.table({"first": first, "second": second, "token": merged})


class PieceEncoder:
    """An embedded database with one vocabulary, and the ids of the pieces met so far."""

    def __init__(self, ranks: dict[bytes, int], merges: pa.Table):
        self.db = duckdb.connect(config={"threads": 1, "temp_directory": ""})
        self.known: dict[str, np.ndarray] = {}
        self.byte_ids = np.array([ranks.get(bytes([b]), -1) for b in range(256)], dtype=np.int32)
        if (self.byte_ids < 0).any():
            raise ValueError("the rank file lacks single bytes")
        vocabulary = pa.table({"token": pa.array(ranks.values(), pa.int32()), "hex": [t.hex() for t in ranks]})
        for name, table in (("merges", merges), ("vocabulary", vocabulary)):
            self.db.register("given", table)
            self.db.execute(f"CREATE TABLE {name} AS SELECT * FROM given")
            self.db.unregister("given")
        self.db.execute("CREATE TABLE early_merges AS SELECT * FROM merges WHERE token < greatest(first, second)")

    def learn(self, pieces: list[str]) -> None:
        """Encode the pieces that weren't met before."""
        new = [p for p in pieces if p not in self.known]
        self._contract([p for p in new if len(p) <= LONG_PIECE], CONTRACT)
        self._contract([p for p in new if len(p) > LONG_PIECE], CONTRACT_LONG)

    def _contract(self, new: list[str], query: str) -> None:
        if not new:
            return
        tokens = [self.byte_ids[np.frombuffer(p.encode(), dtype=np.uint8)] for p in new]
        offsets = np.cumsum([0, *map(len, tokens)], dtype=np.int32)
        lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(tokens)))
        self.db.register("new_pieces", pa.table({"piece": np.arange(len(new)), "tokens": lists}))
        found = self.db.sql(query).to_arrow_table().column("tokens").combine_chunks()
        self.db.unregister("new_pieces")
        ends, values = found.offsets.to_numpy(), found.values.to_numpy()
        self.known.update((p, values[a:b]) for p, a, b in zip(new, ends, ends[1:]))

    def encode(self, texts: list[list[str]]) -> pa.ListArray:
        """The ids of each text, given as its pieces."""
        pieces = pa.array([p for text in texts for p in text], pa.string()).dictionary_encode()
        distinct = pieces.dictionary.to_pylist()
        if len(self.known) > CACHED_PIECES:
            self.known.clear()
        self.learn(distinct)
        ids = [self.known[p] for p in distinct]
        offsets = np.cumsum([0, *map(len, ids)], dtype=np.int32)
        values = np.concatenate([np.zeros(0, np.int32), *ids])
        encoded = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values)).take(pieces.indices)
        token_ends = np.concatenate([[0], np.cumsum(np.diff(offsets)[pieces.indices.to_numpy()])])
        text_ends = token_ends[np.cumsum([0, *map(len, texts)])]
        return pa.ListArray.from_arrays(pa.array(text_ends, pa.int32()), encoded.flatten())

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """The bytes that each list of ids stands for."""
        counts = np.diff(ids.offsets.to_numpy())
        text = np.repeat(np.arange(len(ids)), counts)
        self.db.register("texts", pa.table({"text": np.arange(len(ids))}))
        self.db.register("text_tokens", pa.table({"text": text, "pos": np.arange(len(text)), "token": ids.flatten()}))
        decoded = self.db.sql(DECODE).to_arrow_table().column("decoded").combine_chunks()
        self.db.unregister("text_tokens")
        self.db.unregister("texts")
        return decoded.cast(pa.binary())


def encode_texts(
    docs: DataFrame, rank_file: str, pattern: str = SPLIT_PATTERN, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each row's identifier, token ids (``ids``) and the bytes they decode to (``decoded``).

    Every match of ``pattern`` is encoded by itself, without special tokens.
    Null and empty texts have no ids and no bytes; repeated rows and rows
    without an identifier stay, and other columns are ignored. A long piece
    takes one step for each different merge in it. The rank file is read once
    here and shipped with the job.
    """
    ranks = read_ranks(rank_file)
    shared = docs.sparkSession.sparkContext.broadcast((ranks, merge_table(ranks)))

    def encode(batches):
        encoder = PieceEncoder(*shared.value)
        split = regex.compile(pattern).findall
        for batch in batches:
            for part in slices(batch, "text", SLICE_BYTES):
                ids = encoder.encode([split(t) if t else [] for t in part.column("text").to_pylist()])
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, encoder.decode(ids)], ["id", "ids", "decoded"])

    named = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    id_type = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded binary").withColumnRenamed("id", "doc_id")
