"""Sorted suffixes of string collections, joined by merging their Burrows-Wheeler transforms.

A shard's suffixes are sorted once, on their own. To join two shards, only the
interleave of their sorted suffixes is sought: starting with all of one before
all of the other, each refinement step sorts it by one more character, read
from the transforms. Suffixes that are still together after k steps share
their first k characters, so repeated strings fall out of the same steps.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np


class Shard(NamedTuple):
    """Strings in sorted-suffix form.

    ``suffixes`` are positions in the concatenated strings, each followed by an
    end mark; ``before`` is the character in front of each suffix plus one, and
    0 at a string's start.
    """

    suffixes: np.ndarray
    before: np.ndarray


def sort_suffixes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> Shard:
    """Sort all suffixes of the strings, end marks included, by doubling the compared length."""
    sizes = ends - starts
    first = np.cumsum(sizes + 1) - sizes - 1
    string = np.repeat(np.arange(len(sizes)), sizes + 1)
    place = np.arange(len(string)) - first[string]
    symbols = np.zeros(len(string), dtype=np.uint16)
    inside = place < sizes[string]
    symbols[inside] = data[(starts[string] + place)[inside]].astype(np.uint16) + 1
    rank, left = symbols.astype(np.int64), sizes[string] + 1 - place
    # Seven characters fit one number. No string's end mark is followed by characters of the next one.
    packed = rank.copy()
    for ahead in range(1, 7):
        packed *= 257
        packed[:-ahead] += np.where(left[:-ahead] > ahead, rank[ahead:], 0)
    order = np.argsort(packed)
    rank[order] = np.cumsum(np.diff(packed[order], prepend=packed[order[:1]]) != 0)
    step = 7
    while step <= int(sizes.max(initial=0)):
        later = np.zeros(len(rank), dtype=np.int64)
        later[:-step] = rank[step:]
        later[left <= step] = 0
        keys = rank * (len(rank) + 257) + later
        order = np.argsort(keys)
        rank = np.empty(len(keys), dtype=np.int64)
        rank[order] = np.cumsum(np.diff(keys[order], prepend=keys[order[:1]]) != 0)
        step *= 2
    order = np.argsort(rank, kind="stable")
    before = np.zeros(len(symbols), dtype=np.uint16)
    before[1:] = symbols[:-1]
    return Shard(order, before[order])


def merge_shards(one: Shard, two: Shard, depth: int, complete: bool = True) -> tuple[Shard, np.ndarray]:
    """The shard of both collections, and where suffixes with new first ``depth`` characters begin.

    Positions of the second collection follow those of the first. Unless the
    merge is ``complete``, suffixes are sorted by their first ``depth``
    characters only; such a shard can't be merged again.
    """
    second = np.arange(len(one.suffixes) + len(two.suffixes)) >= len(one.suffixes)
    marks = np.arange((one.before == 0).sum() + (two.before == 0).sum()) >= (one.before == 0).sum()
    group, begins, step = np.zeros(len(second), dtype=np.int32), None, 0
    before = np.empty(len(second), dtype=np.uint16)
    while True:
        before[~second], before[second] = one.before, two.before
        order = np.argsort(before, kind="stable")
        refined, characters, group = second[order], before[order], group[order]
        new = np.ones(len(second), dtype=bool)
        new[1:] = (characters[1:] != characters[:-1]) | (group[1:] != group[:-1])
        refined[: len(marks)], new[1 : len(marks)] = marks, False
        step += 1
        if step == depth:
            begins = new
        same = step >= depth and (refined == second).all()
        second, group = refined, np.cumsum(new, dtype=np.int32)
        if same or (step == depth and not complete):
            break
    suffixes = np.empty(len(second), dtype=np.int64)
    suffixes[~second], suffixes[second] = one.suffixes, two.suffixes + len(one.suffixes)
    before[~second], before[second] = one.before, two.before
    return Shard(suffixes, before), begins


def repeated_windows(
    strings: list[tuple[np.ndarray, np.ndarray, np.ndarray]], depth: int, complete: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Sort shards of strings (data, starts, ends) and merge them pairwise into one.

    Returns the sorted suffixes' positions, and for each the number of its
    group of suffixes that share their first ``depth`` characters. Unless
    ``complete``, they are sorted by these characters only.
    """
    nothing = Shard(np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.uint16))
    shards = [sort_suffixes(*s) for s in strings]
    while len(shards) > 2:
        pairs = list(zip(shards[::2], [*shards[1::2], nothing]))
        shards = [merge_shards(a, b, 1)[0] if len(b.suffixes) else a for a, b in pairs]
    merged, begins = merge_shards(*(shards + [nothing, nothing])[:2], depth, complete)
    return merged.suffixes, np.cumsum(begins) - 1
