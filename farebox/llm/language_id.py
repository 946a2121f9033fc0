"""Language identification in two steps: the family, then the language in it.

A text's profile is the share of each hashed three-byte sequence in it.
Languages whose mean profiles are most alike form a family. A linear support
vector machine for each family picks the family; within it, one for each pair
of languages votes on the language. Scoring a text sums learned weights over
all of its bytes, so whole texts cost one pass.
"""

from __future__ import annotations

from itertools import combinations
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from farebox.llm.text_arrays import slices, text_bytes

BUCKETS = 4096
SAMPLE_ROWS = 2000
UNKNOWN = "und"

#: Letters count in lower case; digits, punctuation and white space all count as one space.
FOLDED = np.arange(256, dtype=np.uint32)
FOLDED[:128] = [ord(chr(b).lower()) if chr(b).isalpha() else 32 for b in range(128)]


class Model(NamedTuple):
    """Learned weights: one column for each family, then for each pair of languages of a family."""

    families: list[list[str]]
    pairs: list[tuple[str, str]]
    weights: np.ndarray
    offsets: np.ndarray


def sequence_buckets(data: np.ndarray) -> np.ndarray:
    """The hash bucket of the three bytes that start at each position."""
    folded = FOLDED[data]
    codes = (folded[:-2] << np.uint32(16)) | (folded[1:-1] << np.uint32(8)) | folded[2:]
    return (codes * np.uint32(2654435761)) >> np.uint32(32 - BUCKETS.bit_length() + 1)


def profiles(column: pa.Array) -> np.ndarray:
    """One row per text: the share of its sequences in each bucket."""
    data, starts, ends = text_bytes(column)
    out = np.zeros((len(starts), BUCKETS), dtype=np.float32)
    for row, (a, b) in enumerate(zip(starts, ends)):
        if b - a > 2:
            out[row] = np.bincount(sequence_buckets(data[a:b]), minlength=BUCKETS) / (b - a - 2)
    return out


def train_svm(x: np.ndarray, positive: np.ndarray, rounds: int = 400, penalty: float = 1e-4) -> tuple[np.ndarray, float]:
    """Weights and offset of a linear support vector machine; both classes weigh the same."""
    sign = np.where(positive, 1.0, -1.0).astype(np.float32)
    share = np.where(positive, 0.5 / max(positive.sum(), 1), 0.5 / max((~positive).sum(), 1)).astype(np.float32)
    scale = np.float32(1 / max(np.sqrt((x**2).sum(axis=1)).mean(), 1e-6))
    weights, offset = np.zeros(x.shape[1], dtype=np.float32), 0.0
    mean_weights, mean_offset = np.zeros_like(weights), 0.0
    for step in range(1, rounds + 1):
        late = sign * share * (sign * (x @ weights * scale + offset) < 1)
        rate = 10 / np.sqrt(step)
        weights = (1 - rate * penalty) * weights + rate * scale * (late @ x)
        offset += rate * float(late.sum())
        mean_weights += weights / rounds
        mean_offset += offset / rounds
    return mean_weights * scale, mean_offset


def group_families(languages: list[str], means: np.ndarray) -> list[list[str]]:
    """Join the most similar languages until about the square root of their number of families is left."""
    unit = means / np.maximum(np.linalg.norm(means, axis=1, keepdims=True), 1e-9)
    alike = unit @ unit.T
    families = [[i] for i in range(len(languages))]
    while len(families) > max(1, round(len(languages) ** 0.5)):
        a, b = max(combinations(range(len(families)), 2), key=lambda p: alike[np.ix_(families[p[0]], families[p[1]])].mean())
        families[a] += families.pop(b)
    return [sorted(languages[i] for i in family) for family in families]


def train(x: np.ndarray, languages: np.ndarray) -> Model:
    """Fit both steps on profiles and their languages."""
    known = sorted(set(languages))
    families = group_families(known, np.array([x[languages == name].mean(axis=0) for name in known])) if known else []
    fits = [train_svm(x, np.isin(languages, family)) for family in families]
    pairs = [pair for family in families for pair in combinations(family, 2)]
    for a, b in pairs:
        own = np.isin(languages, (a, b))
        fits.append(train_svm(x[own], languages[own] == a))
    weights = np.array([w for w, _ in fits], dtype=np.float32).reshape(len(fits), BUCKETS)
    return Model(families, pairs, weights, np.array([b for _, b in fits]))


def predict(model: Model, column: pa.Array) -> tuple[list[str], np.ndarray]:
    """The most likely language of each text, and a score from 0 to 1."""
    data, starts, ends = text_bytes(column)
    last = np.maximum(ends - 2, starts)
    margins = np.zeros((len(starts), len(model.weights)))
    if len(data) > 2:
        buckets = sequence_buckets(data)
        last = np.minimum(last, len(buckets))
        first = np.minimum(starts, len(buckets))
        for k, weights in enumerate(model.weights):
            sums = np.concatenate([[0.0], np.cumsum(weights[buckets], dtype=np.float64)])
            margins[:, k] = (sums[last] - sums[first]) / np.maximum(last - first, 1)
    margins += model.offsets
    chances = 1 / (1 + np.exp(-2 * np.clip(margins, -30, 30)))
    column_of = {pair: len(model.families) + k for k, pair in enumerate(model.pairs)}
    names, scores = np.empty(len(starts), dtype=object), np.zeros(len(starts))
    family = margins[:, : len(model.families)].argmax(axis=1)
    for f, members in enumerate(model.families):
        rows = np.flatnonzero(family == f)
        votes = np.zeros((len(rows), len(members)))
        for a, b in combinations(range(len(members)), 2):
            chance = chances[rows, column_of[members[a], members[b]]]
            votes[:, a] += chance
            votes[:, b] += 1 - chance
        best = votes.argmax(axis=1)
        names[rows] = np.array(members, dtype=object)[best]
        scores[rows] = chances[rows, f] if len(model.families) > 1 else 1.0
        if len(members) > 1:
            scores[rows] *= votes[np.arange(len(rows)), best] / (len(members) - 1)
    return names.tolist(), scores


def fit(labelled: DataFrame, lang_column: str = "lang", text_column: str = "text", sample_rows: int = SAMPLE_ROWS) -> Model:
    """Train on about ``sample_rows`` rows in all, as many of each language as there are.

    Rows without text or language are left out. The sample is drawn by a hash
    of the text, so it does not change between runs.
    """
    rows = labelled.select(F.col(lang_column).cast("string").alias("lang"), F.col(text_column).alias("text"))
    rows = rows.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {r["lang"]: r["count"] for r in rows.groupBy("lang").count().collect()}
    if not counts:
        return train(np.zeros((0, BUCKETS), dtype=np.float32), np.array([], dtype=object))
    each = max(sample_rows // len(counts), 1)
    share = F.create_map(*(F.lit(v) for name, n in counts.items() for v in (name, min(1.0, each / n))))
    drawn = rows.where(F.pmod(F.xxhash64("text"), F.lit(1 << 30)) < share[F.col("lang")] * (1 << 30))

    def profile(batches):
        for batch in batches:
            for part in slices(batch, "text"):
                yield pa.RecordBatch.from_arrays(
                    [part.column("lang"), pa.array([p.tobytes() for p in profiles(part.column("text"))], pa.binary())],
                    ["lang", "profile"],
                )

    sample = drawn.mapInArrow(profile, "lang string, profile binary").toPandas().sort_values(["lang", "profile"])
    x = np.frombuffer(b"".join(sample["profile"]), dtype=np.float32).reshape(len(sample), BUCKETS)
    return train(x, sample["lang"].to_numpy(dtype=object))


def identify(docs: DataFrame, model: Model, text_column: str = "text") -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` in place of the text; columns of those names are replaced.

    A text without a letter, a null text, and any text if the model knows no
    language, is ``und`` with score 0.
    """
    kept = [c for c in docs.columns if c not in (text_column, "lang_pred", "score")]
    has_letter: Column = F.coalesce(docs[text_column].rlike(r"\p{L}"), F.lit(False))
    rows = docs.select(*kept, F.when(has_letter, docs[text_column]).alias("_text"))
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def label(batches):
        model = shared.value
        for batch in batches:
            for part in slices(batch, "_text"):
                texts = part.column("_text")
                names, scores = [UNKNOWN] * len(texts), np.zeros(len(texts))
                if model.families:
                    names, scores = predict(model, texts)
                    for row in np.flatnonzero(texts.is_null().to_numpy(zero_copy_only=False)):
                        names[row], scores[row] = UNKNOWN, 0.0
                yield pa.RecordBatch.from_arrays(
                    [*part.columns[:-1], pa.array(names, pa.string()), pa.array(scores, pa.float64())], [*kept, "lang_pred", "score"]
                )

    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in rows.schema.fields[:-1])
    return rows.mapInArrow(label, f"{fields}lang_pred string, score double")
