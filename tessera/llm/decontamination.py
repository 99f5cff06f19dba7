"""Benchmark decontamination: finds benchmark items inside documents, up to a share of edits.

An item of ``m`` bytes found with at most ``k`` edits shares at least ``m - q + 1 - k * q`` of its
q-grams with the document (the q-gram lemma), all on diagonals that lie within ``k`` of each other.
Shared q-grams are counted in overlapping diagonal bands; only bands that reach the bound are
aligned, within the band, to get the exact number of edits and the place. Nothing within the edit
budget is missed.

Letters A-Z compare without case and every blank equals a space. Items under ``SHORT`` bytes, which with edits
could not be told from ordinary text, count only as whole verbatim copies that begin and end with words;
items under 8 bytes have no q-gram and are not searched. A NULL text contains nothing; each repeated row
gives findings of its own. An empty table has no findings, and only ``doc_id`` and ``text`` are looked at. The index of the benchmark is sent to the tasks in blocks of bounded
size, so a larger benchmark takes more passes, not more memory.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.arrays import BLANK, LOWER, slices, text_buffer
from tessera.sources.tables import load_table

Q = 8
#: Items of fewer bytes have to be found without edits and at word boundaries.
SHORT = 48
#: Bytes of words: letters, digits and all of other scripts.
WORD = np.array([chr(b).isalnum() or b > 127 for b in range(256)])
COMPARED = LOWER.copy()
COMPARED[BLANK] = 0x20
FOUND = "doc_id long, item_id long, start long, end long, edits int"


def grams(text: np.ndarray) -> np.ndarray:
    """All runs of eight bytes, each packed into one number."""
    packed = text.astype(np.uint64)
    for width in (1, 2, 4):
        packed = (packed[:-width] << np.uint64(8 * width)) | packed[width:]
    return packed


class Benchmark:
    """Q-grams of some benchmark items, with the bound and the edit budget of each."""

    def __init__(self, ids: list[int], texts: list[str], max_error: float):
        column = pa.array(texts, pa.string())
        raw, offsets = text_buffer(column)
        self.ids, self.raw, self.offsets = np.array(ids, np.int64), COMPARED[raw], offsets
        self.length = np.diff(offsets)
        # short items get fewer edits, so that the bound stays at one q-gram or more
        self.budget = np.minimum((self.length * max_error).astype(np.int64), (self.length - Q) // Q)
        self.budget[self.length < SHORT] = 0
        self.least = self.length - Q + 1 - self.budget * Q
        self.shift = np.ceil(np.log2(self.budget + 1)).astype(np.int64)
        codes = grams(self.raw)
        item = np.searchsorted(offsets, np.arange(len(codes)), "right") - 1
        whole = np.arange(len(codes)) + Q <= offsets[item + 1]
        codes, item, place = codes[whole], item[whole], (np.arange(len(item)) - offsets[item])[whole]
        order = np.argsort(codes, kind="stable")
        self.item, self.place = item[order], place[order]
        self.codes, self.first, self.count = np.unique(codes[order], return_index=True, return_counts=True)
        self.bits = max(16, math.ceil(math.log2(len(self.codes) + 1)) + 6)
        self.maybe = np.zeros(1 << self.bits, bool)
        self.maybe[self._slot(self.codes)] = True

    def _slot(self, codes: np.ndarray) -> np.ndarray:
        return (codes * np.uint64(0x9E3779B97F4A7C15)) >> np.uint64(64 - self.bits)

    def find(self, column: pa.Array) -> tuple[np.ndarray, ...]:
        """Row, item, first byte, end and edits of every occurrence in the texts of a column."""
        raw, offsets = text_buffer(column)
        nothing = (np.zeros(0, np.int64),) * 5
        if len(raw) < Q or not len(self.codes):
            return nothing
        text = COMPARED[raw]
        codes = grams(text)
        at = np.flatnonzero(self.maybe[self._slot(codes)])
        known = np.minimum(np.searchsorted(self.codes, codes[at]), len(self.codes) - 1)
        exact = self.codes[known] == codes[at]
        at, known = at[exact], known[exact]
        row = np.searchsorted(offsets, at, "right") - 1
        whole = at + Q <= offsets[row + 1]
        at, known, row = at[whole], known[whole], row[whole]
        # one entry for each place of the q-gram in the benchmark
        times = self.count[known]
        entry = np.repeat(self.first[known] - np.cumsum(times) + times, times) + np.arange(times.sum())
        item, row = self.item[entry], np.repeat(row, times)
        longest = int(self.length.max())
        diagonal = np.repeat(at, times) - offsets[row] - self.place[entry] + longest
        pair = row * len(self.ids) + item
        bins = int(len(raw) + 2 * longest + 2)
        band, of, hits = np.unique(pair * bins + (diagonal >> self.shift[item]), return_inverse=True, return_counts=True)
        if not len(band):
            return nothing
        both = hits.copy()
        next_to = band[1:] == band[:-1] + 1
        both[:-1] += np.where(next_to, hits[1:], 0)
        item = band // bins % len(self.ids)
        good = both >= self.least[item]
        # a band whose hits all lie in the one before it adds nothing
        good[1:] &= ~next_to | (both[1:] > hits[1:])
        # text that repeats itself hits the same q-gram of an item again and again; it counts once
        number = np.where(good, np.arange(len(band)), -1)
        before = np.concatenate([[-1], np.where(next_to, number[:-1], -1)])
        near = np.concatenate([number[of], before[of]])
        place = np.tile(self.place[entry], 2)[near >= 0]
        single = np.unique(near[near >= 0] * (longest + 1) + place) // (longest + 1)
        good &= np.bincount(single, minlength=len(band)) >= self.least[item]
        if not good.any():
            return nothing
        item, row = item[good], (band // bins // len(self.ids))[good]
        start = (band[good] % bins << self.shift[item]) - longest - self.budget[item]
        first, end, edits = self._align(text, offsets, row, item, start)
        found = (edits <= self.budget[item]) & ((self.length[item] >= SHORT) | self._bounded(text, offsets, row, first, end))
        rows = np.unique(np.stack([row, item, first, end, edits])[:, found], axis=1)
        return tuple(rows)

    @staticmethod
    def _bounded(text: np.ndarray, offsets: np.ndarray, row: np.ndarray, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        """Whether no word goes on across the first or last byte of the places found."""
        def splits_word(at: np.ndarray) -> np.ndarray:
            inside = (at > offsets[row]) & (at < offsets[row + 1])
            return inside & WORD[text[np.clip(at - 1, 0, len(text) - 1)]] & WORD[text[np.clip(at, 0, len(text) - 1)]]

        return ~splits_word(offsets[row] + first) & ~splits_word(offsets[row] + end)

    def _align(self, text: np.ndarray, offsets: np.ndarray, row: np.ndarray, item: np.ndarray,
               start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Aligns whole items within their bands, all candidates at once, one item byte a step.

        A cell holds ``edits * unit + diagonal of the start``, so the least value is the best
        alignment that starts first.
        """
        width = int((2 * (1 << self.shift[item]) + 2 * self.budget[item]).max()) + 1
        length = self.length[item]
        steps, across = int(length.max()), np.arange(width)
        unit = 1 << width.bit_length()
        kind = np.int32 if 2 * unit * (steps + width) < 1 << 31 else np.int64
        low, high = offsets[row], offsets[row + 1]
        # what lies outside of the document equals no byte of an item
        place = (low + start)[:, None] + np.arange(steps + width)
        region = np.where((place >= low[:, None]) & (place < high[:, None]),
                          text[np.clip(place, 0, len(text) - 1)].astype(np.int16), np.int16(-1))
        items = self.raw[np.minimum(self.offsets[item][:, None] + np.arange(steps), len(self.raw) - 1)].astype(np.int16)
        slope = (across * unit).astype(kind)
        cells = np.tile(across.astype(kind), (len(item), 1))
        best, end = np.zeros(len(item), np.int64), np.zeros(len(item), np.int64)
        for i in range(steps):
            new = cells + (region[:, i:i + width] != items[:, i:i + 1]) * kind(unit)
            np.minimum(new[:, :-1], cells[:, 1:] + kind(unit), out=new[:, :-1])
            new -= slope
            np.minimum.accumulate(new, axis=1, out=cells)
            cells += slope
            for done in np.flatnonzero(length == i + 1):
                last = cells[done].argmin()
                best[done], end[done] = cells[done, last], start[done] + i + 1 + last
        return start + best % unit, end, best // unit


def benchmark_blocks(items: DataFrame, max_error: float = 0.1, block_bytes: int = 16 << 20) -> Iterator[Benchmark]:
    """Indexes of the benchmark, each over about ``block_bytes`` of text.

    ``items`` has ``item_id, text``. Only one block at a time is on the driver.
    """
    items = items.where(F.octet_length("text") >= Q).select("item_id", "text")
    total = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    blocks = math.ceil(total / block_bytes)
    for k in range(blocks):
        rows = items.where(F.pmod(F.xxhash64("text"), F.lit(blocks)) == k).collect()
        if rows:
            ids = [-1 if r["item_id"] is None else r["item_id"] for r in rows]
            yield Benchmark(ids, [r["text"] for r in rows], max_error)


def leaks(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """``doc_id, item_id, start, end, edits`` of every benchmark item found in a document."""
    def search(block: Benchmark) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                row, item, start, end, edits = sent.value.find(batch.column(1))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array(row)), pa.array(sent.value.ids[item]), pa.array(start),
                     pa.array(end), pa.array(edits.astype(np.int32))], names=["doc_id", "item_id", "start", "end", "edits"])
        return run

    texts = docs.select("doc_id", "text")
    found = [texts.mapInArrow(search(b), FOUND) for b in benchmark_blocks(items, **limits)]
    return reduce(DataFrame.union, found) if found else docs.sparkSession.createDataFrame([], FOUND)


def without_leaks(docs: DataFrame, items: DataFrame, **limits: float) -> DataFrame:
    """The documents, all columns, in which no benchmark item is found."""
    for block in benchmark_blocks(items, **limits):
        sent = docs.sparkSession.sparkContext.broadcast(block)

        def run(batches: Iterable[pa.RecordBatch], sent=sent) -> Iterator[pa.RecordBatch]:
            for batch in slices(batches):
                clean = np.ones(batch.num_rows, bool)
                clean[sent.value.find(batch.column(batch.schema.get_field_index("text")))[0]] = False
                yield batch.filter(pa.array(clean))

        docs = docs.mapInArrow(run, docs.schema)
    return docs


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every item of ``benchmark`` found in a document of ``documents``."""
    return leaks(load_table(spark, data_dir, "documents"), load_table(spark, data_dir, "benchmark"))
