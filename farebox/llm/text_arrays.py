"""Vectorised views of Arrow text columns: bytes, words and span hashes.

Texts are handled as one UTF-8 byte buffer with a start and an end for each
row, so NumPy works on many documents at once without a Python loop over
characters or words. A word is a run of bytes other than space and 0x09-0x0D;
none of those bytes occurs inside a multi-byte character.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa

SLICE_BYTES = 2 << 20
_MULTIPLIER = 0x9E3779B97F4A7C1B
_INVERSE = pow(_MULTIPLIER, -1, 1 << 64)


def byte_flags(chars: bytes) -> np.ndarray:
    """A lookup table that is True for each byte in ``chars``."""
    flags = np.zeros(256, dtype=bool)
    flags[list(chars)] = True
    return flags


def mix(values: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers so that every input bit reaches every output bit."""
    v = values.astype(np.uint64, copy=True)
    v ^= v >> np.uint64(30)
    v *= np.uint64(0xBF58476D1CE4E5B9)
    v ^= v >> np.uint64(27)
    v *= np.uint64(0x94D049BB133111EB)
    v ^= v >> np.uint64(31)
    return v


def slices(batch: pa.RecordBatch, column: str, max_bytes: int = SLICE_BYTES, max_rows: int = 4096):
    """Cut a record batch so that each part holds about ``max_bytes`` of text, and at most ``max_rows`` rows.

    A longer single text forms a part of its own; nothing is left out.
    """
    _, starts, ends = text_bytes(batch.column(column))
    low = 0
    while low < batch.num_rows:
        high = int(np.searchsorted(ends, starts[low] + max_bytes, side="right"))
        high = min(max(high, low + 1), low + max_rows)
        yield batch.slice(low, high - low)
        low = high


def text_bytes(column: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The bytes of all texts, and each text's start and end in them (null: empty)."""
    if column.null_count:
        column = column.fill_null("")
    column = column.cast(pa.large_string())
    offsets = np.frombuffer(column.buffers()[1], dtype=np.int64)[column.offset : column.offset + len(column) + 1]
    if len(offsets) == 0:
        offsets = np.zeros(1, dtype=np.int64)
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, dtype=np.uint8) if buffer is not None else np.zeros(0, dtype=np.uint8)
    data = data[offsets[0] : offsets[-1]]
    offsets = offsets - offsets[0]
    return data, offsets[:-1], offsets[1:]


SPACE = byte_flags(b" \t\n\x0b\x0c\r")


def runs(inside: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Maximal runs of True that do not cross a row: their starts, ends and rows."""
    new_row = np.zeros(len(inside) + 1, dtype=bool)
    new_row[starts] = True
    new_row[-1] = True
    begins = inside.copy()
    begins[1:] &= ~inside[:-1] | new_row[1:-1]
    finishes = inside.copy()
    finishes[:-1] &= ~inside[1:] | new_row[1:-1]
    first = np.flatnonzero(begins)
    return first, np.flatnonzero(finishes) + 1, np.searchsorted(starts, first, side="right") - 1


def count_in(flags: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many True values each span holds."""
    total = np.zeros(len(flags) + 1, dtype=np.int64)
    np.cumsum(flags, out=total[1:])
    return total[ends] - total[starts]


class SpanHasher:
    """64-bit hashes of any byte spans of a buffer, from one pass over the buffer.

    The hash is a polynomial in random byte values, taken from prefix sums, so
    a span costs the same whatever its length and equal spans hash alike
    wherever they stand.
    """

    def __init__(self):
        self.values = np.random.default_rng(20240607).integers(1, 1 << 64, 256, dtype=np.uint64)
        self.powers = self.inverses = np.ones(1, dtype=np.uint64)

    def _grow(self, size: int) -> None:
        if len(self.powers) < size:
            size = max(size, 2 * len(self.powers))
            for name, factor in (("powers", _MULTIPLIER), ("inverses", _INVERSE)):
                steps = np.full(size, factor, dtype=np.uint64)
                steps[0] = 1
                setattr(self, name, np.multiply.accumulate(steps))

    def prefixes(self, data: np.ndarray) -> np.ndarray:
        self._grow(len(data) + 1)
        sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(self.values[data] * self.powers[: len(data)], out=sums[1:])
        return sums

    def rolling(self, prefixes: np.ndarray, size: int) -> np.ndarray:
        """A hash of each span of ``size`` bytes, not scrambled: only its upper bits are random."""
        return (prefixes[size:] - prefixes[:-size]) * self.inverses[: len(prefixes) - size]

    def spans(self, prefixes: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((prefixes[ends] - prefixes[starts]) * self.inverses[starts] + (ends - starts).astype(np.uint64))


def repeated(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each key: does it occur more than once, and is it the first of its equals?"""
    order = np.argsort(keys, kind="stable")
    ordered = keys[order]
    same = np.zeros(len(keys) + 1, dtype=bool)
    same[1:-1] = ordered[1:] == ordered[:-1]
    more, first = np.empty(len(keys), dtype=bool), np.empty(len(keys), dtype=bool)
    more[order] = same[1:] | same[:-1]
    first[order] = ~same[:-1]
    return more, first
