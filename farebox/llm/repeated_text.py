"""Removal of passages that an earlier document already has.

Every byte goes that lies in a string of ``WINDOW`` bytes which also starts in
a document with a smaller identifier. Each such string holds an anchor, the
``ANCHOR`` bytes with the least hash in it, so equal strings have equal
anchors and only text around anchors that several documents share has to be
sorted. Neighbouring strings with the same anchor form one stretch of text.
Equal stretches count as one with its smallest identifier. Where an anchor
has several stretches, their texts are compared too: a merge of sorted suffixes
finds the strings they share.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.steps import finished_shuffles_removed
from farebox.llm.suffix_merge import repeated_windows
from farebox.llm.text_arrays import SpanHasher, mix, repeated, slices, text_bytes
from farebox.sources.scratch import ensure_checkpoint_dir

WINDOW = 50
ANCHOR = 24
PLACE_BITS = 36
#: Length of the strings around anchors that are compared before texts are merged.
CORE = 48
#: Texts are hashed in parts of this many bytes, which takes about a hundred times as much memory.
PART_BYTES = 512 << 10
#: Anchors are marked in tables of 2^27 bits for each GB of text, 2^29 at most. A mark set by chance costs work, not correctness.
BLOCK_BITS, BIT_BITS, MOST_BIT_BITS = 12, 15, 17
BROADCAST_SPANS = 1_000_000


def stretches(data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hasher: SpanHasher):
    """Neighbouring windows with one anchor: first byte, end, anchor's place, anchor hash and text of each stretch."""
    if len(data) < WINDOW:
        return (np.zeros(0, dtype=np.int64),) * 3 + (np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64), np.zeros(1, dtype=np.uint64))
    prefixes = hasher.prefixes(data)
    hashes = hasher.rolling(prefixes, ANCHOR)
    at = np.arange(len(hashes))
    least = (hashes >> np.uint64(PLACE_BITS) << np.uint64(PLACE_BITS)) | at.astype(np.uint64)
    width, wanted = 1, WINDOW - ANCHOR + 1
    while 2 * width <= wanted:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    if width < wanted:
        least = np.minimum(least[: width - wanted], least[wanted - width :])
    anchor = (least & np.uint64((1 << PLACE_BITS) - 1)).astype(np.int64)
    change = np.zeros(len(data) + 1, dtype=np.int64)
    long = ends - starts >= WINDOW
    change[starts[long]] += 1
    change[ends[long] - WINDOW + 1] -= 1
    window = np.flatnonzero(np.cumsum(change)[: len(anchor)])
    new = np.flatnonzero((np.diff(window, prepend=-2) != 1) | (np.diff(anchor[window], prepend=-1) != 0))
    first = window[new]
    last = window[np.append(new[1:], len(window)) - 1] if len(new) else first
    # Least hashes crowd at the low end of their range; mixed, they spread over all of it.
    return first, last + WINDOW, anchor[first], mix(hashes[anchor[first]]), np.searchsorted(starts, first, side="right") - 1, prefixes


def bit_bits(text_bytes: int) -> int:
    """Bits (as a power of two) in each block of the tables of marks for this much text."""
    return min(BIT_BITS + (text_bytes >> 30).bit_length(), MOST_BIT_BITS)


def anchor_tables(docs: DataFrame) -> np.ndarray:
    """Two tables of marks for the rows of ``docs`` (id, text): shared anchors, and anchors with several stretches."""
    bits = bit_bits(docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0)

    def anchors(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                first, end, _, found, _, prefixes = stretches(*text_bytes(part.column("text")), hasher)
                stretch = hasher.spans(prefixes, first, end)
                if not len(found):
                    continue
                order = np.argsort(found)
                found, stretch = found[order], stretch[order]
                # An anchor's least and greatest stretch tell whether it is shared and whether it has several.
                new = np.flatnonzero(np.append(True, found[1:] != found[:-1]))
                more = np.diff(np.append(new, len(found))) > 1
                least, greatest = np.minimum.reduceat(stretch, new), np.maximum.reduceat(stretch, new)
                found, stretch = np.append(found[new], found[new[more]]), np.append(least, greatest[more])
                block = (found >> np.uint64(64 - BLOCK_BITS)).astype(np.int32)
                columns = [pa.array(block), pa.array(found.view(np.int64)), pa.array(stretch.view(np.int64))]
                yield pa.RecordBatch.from_arrays(columns, ["block", "anchor", "stretch"])

    def mark(batches):
        rows = [(b.column("anchor").to_numpy().view(np.uint64), b.column("stretch").to_numpy()) for b in batches]
        if not rows:
            return
        found, stretch = (np.concatenate(c) for c in zip(*rows))
        order = np.argsort(found)
        found, stretch = found[order], stretch[order]
        same = found[1:] == found[:-1]
        twice, several = found[1:][same], found[1:][same & (stretch[1:] != stretch[:-1])]
        for block in np.unique(twice >> np.uint64(64 - BLOCK_BITS)):
            tables = []
            for marked in (twice, several):
                flags = np.zeros(1 << bits, dtype=bool)
                own = marked[marked >> np.uint64(64 - BLOCK_BITS) == block] << np.uint64(BLOCK_BITS) >> np.uint64(64 - bits)
                flags[own.astype(np.int64)] = True
                tables.append(pa.array([np.packbits(flags).tobytes()], pa.binary()))
            yield pa.RecordBatch.from_arrays([pa.array([int(block)], pa.int32()), *tables], ["block", "shared", "several"])

    rows = docs.mapInArrow(anchors, "block int, anchor bigint, stretch bigint").repartition("block")
    tables = np.zeros((2, 1 << BLOCK_BITS, 1 << bits >> 3), dtype=np.uint8)
    for row in rows.mapInArrow(mark, "block int, shared binary, several binary").checkpoint().toLocalIterator():
        tables[0, row.block] = np.frombuffer(row.shared, dtype=np.uint8)
        tables[1, row.block] = np.frombuffer(row.several, dtype=np.uint8)
    return tables.reshape(2, -1)


def is_marked(table: np.ndarray, anchors: np.ndarray) -> np.ndarray:
    bit = (anchors >> np.uint64(64 - (8 * len(table)).bit_length() + 1)).astype(np.int64)
    return (table[bit >> 3] >> (7 - (bit & 7)).astype(np.uint8) & 1).astype(bool)


def shared_stretches(docs: DataFrame, tables, distinct: bool) -> DataFrame:
    """Stretches with a shared anchor: each one's place, or each slice's distinct ones.

    Distinct ones come with their text if their anchor has several stretches.
    """

    def find(batches):
        hasher = SpanHasher()
        for batch in batches:
            for part in slices(batch, "text", PART_BYTES):
                data, starts, ends = text_bytes(part.column("text"))
                first, end, at, anchors, text, prefixes = stretches(data, starts, ends, hasher)
                keep = is_marked(tables.value[0], anchors)
                if not keep.any():
                    continue
                first, end, at, anchors, text = first[keep], end[keep], at[keep], anchors[keep], text[keep]
                ids = part.column("id").to_numpy()[text]
                stretch = hasher.spans(prefixes, first, end)
                if not distinct:
                    columns = [stretch.view(np.int64), ids, first - starts[text]]
                    yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["stretch", "id", "place"])
                    continue
                order = np.lexsort((ids, stretch))
                new = np.flatnonzero(np.diff(stretch[order].view(np.int64), prepend=~stretch[order[:1]].view(np.int64)) != 0)
                top = ids[order[np.append(new[1:], len(order)) - 1]]
                order = order[new]
                several = is_marked(tables.value[1], anchors[order])
                content = [data[a:b].tobytes() if s else None for a, b, s in zip(first[order], end[order], several)]
                columns = [anchors[order].view(np.int64), stretch[order].view(np.int64), ids[order], top]
                columns += [(end - first)[order].astype(np.int32), (at - first)[order].astype(np.int32)]
                yield pa.RecordBatch.from_arrays(
                    [*(pa.array(c) for c in columns), pa.array(content, pa.binary())],
                    ["anchor", "stretch", "low", "high", "size", "at", "content"],
                )

    schema = "anchor bigint, stretch bigint, low bigint, high bigint, size int, at int, content binary"
    return docs.mapInArrow(find, schema if distinct else "stretch bigint, id bigint, place bigint")


def may_share(data: np.ndarray, begin: np.ndarray, end: np.ndarray, at: np.ndarray, anchor: np.ndarray) -> np.ndarray:
    """Which distinct stretches have ``CORE`` bytes around their anchor in common with another one.

    The anchor stands at one place in equal windows. Whatever that place is, a
    window holds one of the strings compared here.
    """
    hasher, found = SpanHasher(), np.zeros(len(begin), dtype=bool)
    prefixes = hasher.prefixes(data)
    for before in range(0, CORE - ANCHOR + 1, WINDOW - CORE + 1):
        start = begin + at - before
        whole = np.flatnonzero((start >= begin) & (start + CORE <= end))
        keys = mix(hasher.spans(prefixes, start[whole], start[whole] + CORE) ^ anchor[whole].view(np.uint64))
        found[whole[repeated(keys)[0]]] = True
    return found


def earliest_documents(found: DataFrame) -> DataFrame:
    """For each distinct stretch, the smallest identifier that has each of its windows.

    Rows are stretch, low (identifier), and the windows from ``first`` to
    ``last``; windows that only one document has are left out.
    """

    def solve(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pa.Table.from_batches(batches)
        anchor, stretch, low, high = (rows.column(c).to_numpy() for c in ("anchor", "stretch", "low", "high"))
        order = np.lexsort((stretch, anchor))
        new = np.flatnonzero(np.diff(stretch[order], prepend=~stretch[order[:1]]) != 0)
        low, high = np.minimum.reduceat(low[order], new), np.maximum.reduceat(high[order], new)
        order = order[new]
        anchor, stretch = anchor[order], stretch[order]
        windows = rows.column("size").to_numpy()[order].astype(np.int64) - WINDOW + 1
        changed = np.diff(anchor, prepend=~anchor[:1]) != 0
        apart = changed & np.append(changed[1:], True)
        several = np.flatnonzero(~apart)
        if len(several):
            content = rows.column("content").take(pa.array(order[several])).combine_chunks().cast(pa.large_binary())
            offsets = np.frombuffer(content.buffers()[1], dtype=np.int64)[content.offset : content.offset + len(content) + 1]
            data = np.frombuffer(content.buffers()[2], dtype=np.uint8)
            begin, end = offsets[:-1], offsets[1:]
            near = may_share(data, begin, end, rows.column("at").to_numpy()[order[several]], anchor[several])
            apart[several[~near]] = True
            several, begin, end = several[near], begin[near], end[near]
        whole = np.flatnonzero(apart & (low < high))
        out = [(stretch[whole], low[whole], np.zeros(len(whole), dtype=np.int64), windows[whole] - 1)]

        if len(several):
            half = len(several) // 2
            places, group = repeated_windows([(data, begin[:half], end[:half]), (data, begin[half:], end[half:])], WINDOW, complete=False)
            sizes = end - begin + 1
            heads = np.cumsum(sizes) - sizes
            of = np.searchsorted(heads, places, side="right") - 1
            place = places - heads[of]
            full = place < windows[several[of]]
            of, place, group = of[full], place[full], group[full]
            starts = np.flatnonzero(np.diff(group, prepend=-1))
            counts = np.diff(np.append(starts, len(group)))
            least = np.repeat(np.minimum.reduceat(low[several[of]], starts), counts)
            most = np.repeat(np.maximum.reduceat(high[several[of]], starts), counts)
            shared = np.flatnonzero(least < most)
            shared = shared[np.lexsort((place[shared], of[shared]))]
            of, place, least = of[shared], place[shared], least[shared]
            # Neighbouring windows with the same earliest document become one row.
            new = np.flatnonzero((np.diff(of, prepend=-1) != 0) | (np.diff(place, prepend=-2) != 1) | (np.diff(least, prepend=0) != 0))
            final = np.append(new[1:], len(of)) - 1
            if len(new):
                out.append((stretch[several[of[new]]], least[new], place[new], place[final]))
        columns = [pa.array(np.concatenate(c)) for c in zip(*out)]
        yield pa.RecordBatch.from_arrays(columns, ["stretch", "low", "first", "last"])

    return found.repartition("anchor").mapInArrow(solve, "stretch bigint, low bigint, first bigint, last bigint")


def joined_spans(marks: DataFrame) -> DataFrame:
    """(id, span) -> id and its spans in order, with those that touch or overlap joined."""

    def join(batches):
        for batch in batches:
            spans = batch.column("spans")
            if not len(spans):
                continue
            start, end = (c.to_numpy() for c in spans.flatten().flatten())
            row = np.repeat(np.arange(len(spans)), spans.value_lengths().to_numpy())
            # With each row moved behind the one before, all rows are joined at once.
            shift = row * (end.max() + 1)
            reach = np.maximum.accumulate(end + shift)
            new = np.flatnonzero(np.append(True, (start + shift)[1:] > reach[:-1]))
            final = np.append(new[1:], len(row)) - 1
            joined = pa.StructArray.from_arrays([pa.array(start[new]), pa.array((reach - shift)[final])], ["start", "end"])
            offsets = np.searchsorted(row[new], np.arange(len(spans) + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays([batch.column("id"), pa.ListArray.from_arrays(pa.array(offsets), joined)], ["id", "spans"])

    grouped = marks.groupBy("id").agg(F.array_sort(F.collect_set("span")).alias("spans"))
    return grouped.mapInArrow(join, "id bigint, spans array<struct<start: bigint, end: bigint>>")


def repeated_spans(docs: DataFrame) -> DataFrame:
    """(id, text) -> id and its spans (in bytes) that documents with smaller identifiers have."""
    tables = docs.sparkSession.sparkContext.broadcast(anchor_tables(docs))
    earliest = earliest_documents(shared_stretches(docs, tables, distinct=True))
    marks = shared_stretches(docs, tables, distinct=False).join(earliest, "stretch").where("low < id")
    start = F.col("place") + F.col("first")
    end = F.col("place") + F.col("last") + WINDOW
    return joined_spans(marks.select("id", F.struct(start.alias("start"), end.alias("end")).alias("span")))


def remove_repeated_text(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """One row per input row: doc_id, n_bytes, removed (spans in bytes) and kept (the other bytes).

    Identifiers are whole numbers. Rows without one neither lose text nor make
    others lose it. Rows with the same identifier don't count as earlier than
    each other, and what one loses the other does too. Null texts are empty.
    What is kept may begin or end inside a character, so it stays binary.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    docs = docs.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    with finished_shuffles_removed(docs.sparkSession):
        spans = repeated_spans(docs.where("id IS NOT NULL AND text IS NOT NULL")).checkpoint()
    spans = spans.withColumnRenamed("id", "doc")
    if (spans.agg(F.sum(F.size("spans"))).first()[0] or 0) <= BROADCAST_SPANS:
        spans = F.broadcast(spans)
    data = F.encode(F.coalesce("text", F.lit("")), "UTF-8")
    rows = docs.join(spans, F.col("id") == F.col("doc"), "left").select("id", data.alias("data"), F.coalesce("spans", F.array()).alias("removed"))
    edges = F.concat(F.array(F.lit(0).cast("long")), F.flatten(F.transform("removed", lambda s: F.array(s["start"], s["end"]))))
    gaps = F.transform(
        F.sequence(F.lit(0), F.size("removed")),
        lambda i: F.substring(
            F.col("data"),
            (F.get("edges", 2 * i) + 1).cast("int"),
            (F.coalesce(F.get("edges", 2 * i + 1), F.octet_length("data")) - F.get("edges", 2 * i)).cast("int"),
        ),
    )
    kept = F.aggregate(gaps, F.lit(b""), lambda text, part: F.concat(text, part))
    return rows.withColumn("edges", edges).select(
        F.col("id").alias("doc_id"),
        F.octet_length("data").cast("long").alias("n_bytes"),
        "removed",
        F.when(F.size("removed") == 0, F.col("data")).otherwise(kept).alias("kept"),
    )
