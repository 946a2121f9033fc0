"""BPE encoding and decoding of whole texts with a public tokenizer file.

White space always ends a token of these tokenizers, so a text's ids are the
ids of its white-space separated pieces in order, and each distinct piece is
encoded once per task. A long piece without white space has no such cut. It is
halved again and again, the parts are encoded together, and parts are joined
in a tree: around each join a growing window is encoded anew until its tokens
agree with both sides.
"""

from __future__ import annotations

import os
import re
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from farebox.llm.text_arrays import slices

LONG_PIECE = 4096
JOIN_WINDOW = 32
AGREED_TOKENS = 4
CACHED_PIECES = 400_000


def whole_tokens(encoding) -> list[tuple[int, int, int]]:
    """An encoding's tokens as (id, start, end) in characters."""
    return [(i, a, b) for i, (a, b) in zip(encoding.ids, encoding.offsets)]


def cut_before(tokens: list, position: int) -> int:
    """Index of the last token at or before ``position`` that starts a character."""
    low, high = 0, len(tokens)
    while low < high:
        middle = (low + high) // 2
        if tokens[middle][1] <= position:
            low = middle + 1
        else:
            high = middle
    index = max(low - 1, 0)
    while index > 0 and tokens[index][1] < tokens[index - 1][2]:
        index -= 1
    return index


def join_sides(encode, text: str, left: list, right: list, window: int = JOIN_WINDOW) -> list:
    """Tokens of ``text`` from those of its two halves.

    Tokens are (id, start, end) with positions in ``text``. The window around
    the join starts and ends where tokens do. It grows until its first tokens
    equal the left side's and its last tokens the right side's, or it has
    reached the text's ends.
    """
    if not left or not right:
        return [(i, a, b) for i, a, b in whole_tokens(encode(text))]
    middle = right[0][1]
    while True:
        first = cut_before(left, middle - window)
        last = min(cut_before(right, middle + window) + 1, len(right))
        while last < len(right) and right[last][1] < right[last - 1][2]:
            last += 1
        at_start, at_end = first == 0, last == len(right)
        start = 0 if at_start else left[first][1]
        end = len(text) if at_end else right[last][1]
        inner = [(i, a + start, b + start) for i, a, b in whole_tokens(encode(text[start:end]))]
        left_agrees = at_start or inner[:AGREED_TOKENS] == left[first : first + AGREED_TOKENS]
        right_agrees = at_end or inner[-AGREED_TOKENS:] == right[last - AGREED_TOKENS : last]
        if left_agrees and right_agrees and (len(inner) >= 2 * AGREED_TOKENS or (at_start and at_end)):
            return left[:first] + inner + right[last:]
        window *= 2


def encode_long(tokenizer, text: str, leaf: int = LONG_PIECE) -> list[int]:
    """The ids of a long text without white space, by tree concatenation."""
    encode = partial(tokenizer.encode, add_special_tokens=False)
    bounds = [0, len(text)]
    while max(b - a for a, b in zip(bounds, bounds[1:])) > leaf:
        bounds = sorted({*bounds, *((a + b) // 2 for a, b in zip(bounds, bounds[1:]))})
    spans = list(zip(bounds, bounds[1:]))
    encoded = tokenizer.encode_batch([text[a:b] for a, b in spans], add_special_tokens=False)
    parts = [(a, b, whole_tokens(e)) for (a, b), e in zip(spans, encoded)]  # positions count from each part's start
    while len(parts) > 1:
        joined = []
        for k in range(0, len(parts) - 1, 2):
            (a, m, left), (_, b, right) = parts[k], parts[k + 1]
            shifted = [(i, s + m - a, e + m - a) for i, s, e in right]
            joined.append((a, b, join_sides(encode, text[a:b], left, shifted)))
        parts = joined + parts[2 * len(joined) :]
    return [i for i, _, _ in parts[0][2]]


def encode_pieces(tokenizer, pieces: list[str], known: dict[str, bytes]) -> None:
    """Add the ids of each new piece to ``known``, as 32-bit integers in bytes."""
    new = list({p for p in pieces if p not in known})
    short = [p for p in new if len(p) <= LONG_PIECE]
    for piece, encoding in zip(short, tokenizer.encode_batch_fast(short, add_special_tokens=False)):
        known[piece] = np.array(encoding.ids, dtype=np.int32).tobytes()
    for piece in new:
        if len(piece) > LONG_PIECE:
            known[piece] = np.array(encode_long(tokenizer, piece), dtype=np.int32).tobytes()


def decoder(tokenizer):
    """A function from an Arrow list of ids to texts, as the tokenizer's own ``decode``.

    Without a decoder step the library joins the tokens by single spaces,
    which Arrow does for a whole batch at once.
    """
    if tokenizer.decoder is not None:
        return lambda ids: pa.array(tokenizer.decode_batch(ids.to_pylist(), skip_special_tokens=False), pa.string())
    size = max(tokenizer.get_vocab(with_added_tokens=True).values()) + 1
    vocabulary = pa.array([tokenizer.id_to_token(i) or "" for i in range(size)], pa.string())
    return lambda ids: pc.binary_join(pa.ListArray.from_arrays(ids.offsets, vocabulary.take(ids.values)), " ")


def encode_texts(docs: DataFrame, tokenizer_file: str, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Each row's identifier, token ids (``ids``) and decoded text (``decoded``).

    Ids equal those of the tokenizers library on the whole text without added
    special tokens, truncation or padding. A tokenizer whose tokens hold white
    space is refused. Null and empty texts have no ids
    and an empty decoded text; repeated rows stay. The tokenizer file is read
    once here and shipped with the job.
    """
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    check = Tokenizer.from_str(definition)
    if check.encode("a b", add_special_tokens=False).ids != [i for c in "ab" for i in check.encode(c, add_special_tokens=False).ids]:
        raise ValueError("this tokenizer keeps white space, so texts can't be encoded piece by piece")
    shared = docs.sparkSession.sparkContext.broadcast(definition)

    def encode(batches):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        tokenizer = Tokenizer.from_str(shared.value)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        decode = decoder(tokenizer)
        split = re.compile(r"[^ \t-\r]+").findall
        known: dict[str, bytes] = {}
        for batch in batches:
            for part in slices(batch, "text"):
                texts = [split(t) if t else [] for t in part.column("text").to_pylist()]
                if len(known) > CACHED_PIECES:
                    known.clear()
                encode_pieces(tokenizer, [p for pieces in texts for p in pieces], known)
                encoded = [b"".join(map(known.__getitem__, pieces)) for pieces in texts]
                offsets = np.zeros(len(texts) + 1, dtype=np.int32)
                np.cumsum([len(e) // 4 for e in encoded], out=offsets[1:])
                ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(encoded), np.int32)))
                yield pa.RecordBatch.from_arrays([part.column("id"), ids, decode(ids)], ["id", "ids", "decoded"])

    named = docs.selectExpr(f"`{id_column}` AS id", f"`{text_column}` AS text")
    id_type = named.schema["id"].dataType.simpleString()
    return named.mapInArrow(encode, f"id {id_type}, ids array<int>, decoded string").withColumnRenamed("id", "doc_id")
