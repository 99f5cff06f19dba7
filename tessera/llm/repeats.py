"""Removal of long byte strings that repeat anywhere in a corpus, with enhanced suffix arrays.

A byte is removed if it lies in a string of ``LENGTH`` bytes that also starts at another place, in
the same document or another. One suffix array over the whole corpus would be dealt out by
prefixes; here it is dealt out by content instead: all starts whose ``LENGTH`` bytes have the same
smallest hash of a short substring belong together. Neighbouring starts mostly do, so a document
becomes a few pieces, equal strings always meet, and only pieces that meet another are looked at.

Equal pieces are counted, not compared: they are repeats as a whole and one of them stands for
all. Different pieces that meet are put into a suffix array with its table of common prefixes. A
stack scan finds the intervals of the common-prefix tree, that is, all groups of places that share
a string, and keeps those whose left neighbours differ: the maximal repeats. The others are parts
of longer ones. Where too many different pieces meet for one task (around a passage that many
documents share), their starts are dealt out again, each by the hash of its ``LENGTH`` bytes, and
counted.

A NULL text is empty. Repeated rows are documents of their own, so they repeat each other.
Documents are known by 64-bit hashes of their id and text while the work lasts.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import SpanHash, slices, text_buffer
from tessera.sources.tables import load_table
from tessera.sources.workspace import checkpoint_root

LENGTH = 200
SEED = 24
#: Starts in a piece at most; longer runs (a text of one letter) are cut.
STARTS = 256
#: Different pieces of one key that are compared in one suffix array at most.
GROUP = 2000
PIECE = "key long, whole long, d long, start int, starts int"


def sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    """The least of every ``width`` neighbouring values."""
    reach = 1
    while 2 * reach <= width:
        values = np.minimum(values[:-reach], values[reach:])
        reach *= 2
    return np.minimum(values[:len(values) - (width - reach)], values[width - reach:])


def pieces(raw: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, ...]:
    """Key, content hash, row, first start and number of starts of every piece of some texts."""
    if len(raw) < LENGTH:
        return (np.zeros(0, np.uint64),) * 2 + (np.zeros(0, np.int64),) * 3
    span = SpanHash(raw)
    at = np.arange(len(raw) - SEED + 1)
    seeds = span(at, at + SEED)
    # the place in the low bits makes the first of equal hashes the least
    bits = np.uint64(max(24, len(raw).bit_length()))
    place = sliding_least(seeds >> bits << bits | at.astype(np.uint64), LENGTH - SEED + 1) & ((np.uint64(1) << bits) - np.uint64(1))
    least = seeds[place]
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))[:len(least)]
    inside = np.arange(len(least)) + LENGTH <= offsets[row + 1]
    changed = (least[1:] != least[:-1]) | (row[1:] != row[:-1])
    new, last = inside.copy(), inside.copy()
    new[1:] &= changed
    last[:-1] &= changed | ~inside[1:]
    # A piece with its least hash at several places may repeat itself. It is cut once, after the
    # starts that share the first place, so that its parts meet.
    first, stop = np.flatnonzero(new), np.flatnonzero(last) + 1
    moved = np.append(np.flatnonzero(place[1:] != place[:-1]) + 1, len(place))
    cut = moved[np.searchsorted(moved, first, "right")]
    cut = cut[cut < stop]
    new[cut], last[cut - 1] = True, True
    first = np.flatnonzero(new)
    count = np.flatnonzero(last) + 1 - first
    cuts = -(-count // STARTS)
    if (cuts > 1).any():
        part = np.arange(cuts.sum()) - np.repeat(np.cumsum(cuts) - cuts, cuts)
        end = np.repeat(first + count, cuts)
        first = np.repeat(first, cuts) + part * STARTS
        count = np.minimum(end - first, STARTS)
    return least[first], span(first, first + count + LENGTH - 1), row[first], first - offsets[row[first]], count


def suffix_array(text: np.ndarray, valid: np.ndarray, rest: np.ndarray, longest: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``valid`` places in the order of what follows them, and common prefixes.

    ``rest`` tells for every place how many bytes are left of its text, ``longest`` at most; what
    comes after them does not count, and a text that ends sorts before one that goes on.

    Ranks by 8 bytes give ranks by 16, and so on; the same ranks then tell how far neighbours in
    the order agree. The second array has the common length of each place and the one before it,
    which may reach beyond the end of a text.
    """
    padded = np.concatenate([text, np.zeros(8, np.uint8)]).astype(np.uint64)
    for width in (1, 2, 4):
        padded = (padded[:-width] << np.uint64(8 * width)) | padded[width:]
    left = np.minimum(rest, 8)
    beyond = (8 * (8 - left)).astype(np.uint64)
    rank = np.unique(padded[:len(text)] >> beyond << beyond, return_inverse=True)[1].astype(np.int64) * 9 + left
    ranks, width = [rank], 8
    while width < longest:
        after = np.zeros_like(rank)
        after[:-width] = np.where(rest[:-width] > width, rank[width:] + 1, 0)
        rank = np.unique(rank * np.int64(9 * len(text) + 10) + after, return_inverse=True)[1].astype(np.int64)
        ranks.append(rank)
        width *= 2
    order = valid[np.argsort(rank[valid], kind="stable")]
    a, b = order[:-1].copy(), order[1:].copy()
    common = np.zeros(len(a), np.int64)
    for k in range(len(ranks) - 1, -1, -1):
        inside = np.maximum(a, b) < len(text)
        same = inside & (ranks[k][np.minimum(a, len(text) - 1)] == ranks[k][np.minimum(b, len(text) - 1)])
        step = same * (8 << k)
        common += step
        a += step
        b += step
    # ranks stop at eight bytes; the rest is compared one by one
    alive = np.ones(len(a), bool)
    for _ in range(7):
        alive &= (np.maximum(a, b) < len(text))
        alive &= text[np.minimum(a, len(text) - 1)] == text[np.minimum(b, len(text) - 1)]
        common += alive
        a += alive
        b += alive
    return order, np.concatenate([[0], common])


def prefix_intervals(common: np.ndarray, least: int) -> list[tuple[int, int, int]]:
    """``(first, last, length)`` of all intervals of the common-prefix tree of ``least`` or more.

    The stack holds the intervals that are still open; a shorter common prefix closes all longer
    ones. Intervals come out with the inner ones first.
    """
    found, stack = [], []
    at = np.flatnonzero(common >= least)
    previous = -2
    for i, length in zip(at.tolist(), common[at].tolist(), strict=True):
        if i != previous + 1:
            while stack:
                open_at, size = stack.pop()
                found.append((open_at, previous, size))
        start = i - 1
        while stack and stack[-1][1] > length:
            start, size = stack.pop()
            found.append((start, i - 1, size))
        if not stack or stack[-1][1] < length:
            stack.append((start, length))
        previous = i
    while stack:
        open_at, size = stack.pop()
        found.append((open_at, previous, size))
    return found


def maximal_repeats(texts: list[bytes], starts: np.ndarray, least: int = LENGTH
                    ) -> tuple[np.ndarray, list[tuple[int, int, int]], np.ndarray]:
    """Maximal repeats of ``least`` bytes or more that begin in the first ``starts`` bytes of texts.

    Returns the places in suffix order (in the joined texts), the groups ``(first, last, length)``
    in that order, and the offset of each text. A group holds all occurrences of its string.
    """
    sizes = np.array([len(x) for x in texts])
    offsets = np.concatenate([[0], np.cumsum(sizes)])
    text = np.frombuffer(b"".join(texts), np.uint8)
    of = np.repeat(np.arange(len(texts)), starts)
    valid = offsets[of] + np.arange(len(of)) - np.repeat(np.cumsum(starts) - starts, starts)
    order, common = suffix_array(text, valid, np.repeat(offsets[1:], sizes) - np.arange(len(text)), int(sizes.max()))
    row = np.searchsorted(offsets, order, "right") - 1
    rest = offsets[row + 1] - order
    common[1:] = np.minimum(common[1:], np.minimum(rest[1:], rest[:-1]))
    # what precedes a text is unknown, so it counts as different from everything
    left = np.where(order == offsets[row], -1 - np.arange(len(order)), text[order - 1].astype(np.int64))
    changes = np.concatenate([[0], np.cumsum(left[1:] != left[:-1])])
    groups = [g for g in prefix_intervals(common, least) if changes[g[1]] > changes[g[0]]]
    return order, groups, offsets


def covered(texts: list[bytes], starts: np.ndarray) -> list[list[tuple[int, int]]]:
    """For each text, the ranges of bytes that lie in a repeat."""
    order, groups, offsets = maximal_repeats(texts, starts)
    reach = np.zeros(len(order), np.int64)
    for first, last, length in reversed(groups):  # inner groups, which are longer, come last
        reach[first:last + 1] = length
    hit = np.flatnonzero(reach)
    place = np.argsort(order[hit])
    begin, end = order[hit][place], (order[hit] + reach[hit])[place]
    found: list[list[tuple[int, int]]] = [[] for _ in texts]
    for row, a, b in zip((np.searchsorted(offsets, begin, "right") - 1).tolist(), begin.tolist(), end.tolist(), strict=True):
        ranges = found[row]
        a, b = a - int(offsets[row]), b - int(offsets[row])
        if ranges and a <= ranges[-1][1]:
            ranges[-1] = (ranges[-1][0], max(ranges[-1][1], b))
        else:
            ranges.append((a, b))
    return found


def shared_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Of rows sorted by their first column, those whose value also occurs in another row."""
    last, sent = None, False
    for batch in batches:
        if not batch.num_rows:
            continue
        table = pa.Table.from_batches([batch] if last is None else [last, batch]).combine_chunks()
        key = table.column(0).to_numpy()
        same = key[1:] == key[:-1]
        keep = np.concatenate([same, [False]]) | np.concatenate([[False], same])
        final = bool(keep[-1])
        if last is not None and sent:
            keep[0] = False
        yield from table.filter(pa.array(keep)).to_batches()
        last, sent = table.slice(len(table) - 1).to_batches()[0], final


def repeated_ranges(docs: DataFrame) -> DataFrame:
    """``d, first, end``: byte ranges of documents (``d, doc_id, text``) that lie in a repeat.

    Texts are needed once more, to compare pieces, and again by the caller. All is left to one plan in which
    every join takes the same columns of the documents, so Spark shuffles their texts only once.
    """
    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            key, whole, row, start, count = pieces(*text_buffer(batch.column(1)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(whole.view(np.int64)), batch.column(0).take(pa.array(row)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["key", "whole", "d", "start", "starts"])

    met = (docs.select("d", "text").mapInArrow(cut, PIECE).repartition("key").sortWithinPartitions("key")
           .mapInArrow(shared_runs, PIECE).checkpoint())
    kinds = met.groupBy("key", "whole").agg(F.count("*").alias("n"), F.min(F.struct("d", "start", "starts")).alias("one"))
    equal = met.join(kinds.where("n > 1").select("key", "whole"), ["key", "whole"], "left_semi").select(
        "d", F.col("start").alias("first"), (F.col("start") + F.col("starts") + LENGTH - 1).alias("end"))

    several = kinds.groupBy("key").count().where("count > 1")

    def with_bytes(keys: DataFrame) -> DataFrame:
        looked_at = kinds.join(keys.select("key"), "key").select("one.d", F.struct("key", "n", "one.start", "one.starts").alias("p"))
        wanted = looked_at.groupBy("d").agg(F.collect_list("p").alias("p"))
        return docs.join(wanted, "d").select("d", "doc_id", F.col("text").cast("binary").alias("text"), F.inline("p")).select(
            "key", "d", "n", "start", "starts", F.substring("text", F.col("start") + 1, F.col("starts") + LENGTH - 1).alias("piece"), "doc_id")

    def compare(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_keys(batches):
            rows = table.to_pydict()
            found = covered(rows["piece"], np.array(rows["starts"]))
            out = [(d, s + a, s + b) for d, n, s, ranges in zip(rows["d"], rows["n"], rows["start"], found, strict=True)
                   if n == 1 for a, b in ranges]
            d, first, end = zip(*out, strict=True) if out else ((), (), ())
            yield pa.RecordBatch.from_arrays([pa.array(d, pa.int64()), pa.array(first, pa.int32()), pa.array(end, pa.int32())],
                                             names=["d", "first", "end"])

    parts = with_bytes(several.where(F.col("count") <= GROUP)).repartition("key").sortWithinPartitions("key")
    found = equal.union(parts.mapInArrow(compare, "d long, first int, end int"))
    return found.union(repeated_starts(with_bytes(several.where(F.col("count") > GROUP))))


def repeated_starts(rows: DataFrame) -> DataFrame:
    """``d, first, end`` of the strings of ``LENGTH`` bytes that start at several places of some pieces."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            d, n, start, starts = (batch.column(i).to_numpy() for i in range(4))
            texts = batch.column(4).to_pylist()
            offsets = np.cumsum([0, *(len(x) for x in texts)])[:-1]
            row = np.repeat(np.arange(len(texts)), starts)
            place = np.arange(len(row)) - np.repeat(np.cumsum(starts) - starts, starts)
            at = offsets[row] + place
            h = SpanHash(np.frombuffer(b"".join(texts), np.uint8))(at, at + LENGTH)
            yield pa.RecordBatch.from_arrays(
                [pa.array(h.view(np.int64)), pa.array(d[row]), pa.array((start[row] + place).astype(np.int32)), pa.array(n[row])],
                names=["h", "d", "first", "n"])

    form = "h long, d long, first int, n long"
    starts = rows.select("d", "n", "start", "starts", "piece", "doc_id").mapInArrow(run, form)
    again = starts.repartition("h").sortWithinPartitions("h").mapInArrow(shared_runs, form)
    return again.where("n = 1").select("d", "first", (F.col("first") + LENGTH).alias("end"))


def whole_keys(batches: Iterable[pa.RecordBatch], limit: int = 1 << 20) -> Iterator[pa.Table]:
    """Regroups rows sorted by ``key`` into tables of about ``limit`` bytes that split no key."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(x.nbytes for x in held) >= limit:
            table = pa.Table.from_batches(held).combine_chunks()
            key = table["key"].to_numpy()
            ends = np.flatnonzero(key[1:] != key[:-1]) + 1
            begin = 0
            step = max(1, int(len(key) * limit / table.nbytes))
            while len(ends) and begin + step < ends[-1]:
                stop = int(ends[np.searchsorted(ends, begin + step)])
                yield table.slice(begin, stop - begin)
                begin = stop
            held = table.slice(begin).combine_chunks().to_batches()
    if held:
        yield pa.Table.from_batches(held)


def without_repeats(docs: DataFrame) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (the remaining bytes) of every document."""
    checkpoint_root(docs.sparkSession)
    texts = docs.select("doc_id", "text", F.xxhash64("doc_id", "text").alias("d"))
    ranges = repeated_ranges(texts).groupBy("d").agg(
        F.sort_array(F.collect_set(F.struct("first", "end"))).alias("r"))

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            raw, offsets = text_buffer(batch.column(1))
            kept, removed, spans = [], [], []
            for row, ranges in enumerate(batch.column(2).to_pylist()):
                text = raw[offsets[row]:offsets[row + 1]].tobytes()
                out, at, n = [], 0, 0
                merged: list[list[int]] = []
                for r in ranges or ():
                    if merged and r["first"] <= merged[-1][1]:
                        merged[-1][1] = max(merged[-1][1], r["end"])
                    else:
                        merged.append([r["first"], r["end"]])
                for first, end in merged:
                    out.append(text[at:first])
                    at = end
                    n += end - first
                kept.append(b"".join([*out, text[at:]]))
                removed.append(n)
                spans.append(len(merged))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(np.diff(offsets)), pa.array(removed, pa.int64()), pa.array(spans, pa.int64()),
                 pa.array(kept, pa.binary())], names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(ranges, "d", "left").select("doc_id", "text", "r").mapInArrow(
        run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")


def unrepeated_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document of ``documents`` without its repeated strings."""
    return without_repeats(load_table(spark, data_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
