"""Language identification by prediction by partial matching over bytes.

Each language has a tree of byte contexts of up to three bytes. A byte is predicted in the
longest context seen in training; a byte never seen there costs an escape and is predicted one
byte shorter, without the bytes already excluded. Statistics are frozen after training, so the
code length of a byte depends on the last four bytes only, and all of them are tabulated once.
The language whose model gives a text the shortest code wins.

The models learn from a bounded random sample (``sample_bytes`` of text for each language, in
expectation, as chunks of distinct texts, and one chunk at least); every text is then scored in full. A NULL text or one without any
letter gets ``und`` and the score 0.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.arrays import slices, text_buffer
from tessera.sources.tables import load_table

ORDER = 3
UNKNOWN = "und"
#: Characters in a chunk of training text.
CHUNK = 4000
#: Bytes whose code lengths are looked up at once: a task needs a few megabytes for them, however long the texts.
BLOCK = 1 << 16


class ContextTrees:
    """Tabulated code lengths of every language; a few megabytes, sent to the tasks."""

    def __init__(self, languages: list[str], texts: dict[str, list[bytes]]):
        self.languages = languages
        if not languages:  # predict() then knows no language
            return
        joined = {k: np.frombuffer(b"\n\n\n" + b"\n\n\n".join(texts[k]), np.uint8) for k in languages}
        seen = np.unique(np.concatenate([*joined.values(), np.array([10], np.uint8)]))
        size = len(seen) + 1  # the last symbol stands for all bytes never seen in training
        self.symbol = np.full(256, size - 1, np.int64)
        self.symbol[seen] = np.arange(size - 1)
        self.size = size
        chance = np.full((1, len(languages), size), 1 / 256, np.float32)
        chance[..., -1] = (257 - size) / 256
        # node[c]: the row of the longest known context that ends in the symbols of c
        node = np.zeros(1, np.int64)
        for order in range(ORDER + 1):
            codes = {k: self._codes(self.symbol[v], order + 1) for k, v in joined.items()}
            contexts = np.unique(np.concatenate([v // size for v in codes.values()]))
            # dropping the oldest symbol of a context gives the one it escapes to
            shorter = node[contexts % max(size ** (order - 1), 1)] if order else np.zeros(len(contexts), np.int64)
            counted = np.zeros((len(contexts), len(languages), size), np.float32)
            for i, v in enumerate(codes.values()):
                code, n = np.unique(v, return_counts=True)
                counted[np.searchsorted(contexts, code // size), i, code % size] = n
            below = chance[shorter]
            known = counted > 0
            total, kinds = counted.sum(-1, keepdims=True), known.sum(-1, keepdims=True, dtype=np.float32)
            left = np.where(known, np.float32(0), below)
            rest = left.sum(-1, keepdims=True)
            escape = np.where(rest > 0, kinds, np.float32(0))
            new = np.where(total > 0, counted / np.maximum(total + escape, 1)
                           + escape / np.maximum(total + escape, 1) * left / np.maximum(rest, np.float32(1e-30)), below)
            if order:
                node = np.tile(node, size)
            node[contexts] = np.arange(len(contexts)) + (len(chance) if order else 0)
            chance = np.concatenate([chance, new]) if order else new
        self.node = node.astype(np.int32)
        self.bits = np.ascontiguousarray(
            -np.log2(np.maximum(chance, 1e-12)).transpose(0, 2, 1).reshape(-1, len(languages)), np.float32)

    def _codes(self, symbols: np.ndarray, width: int) -> np.ndarray:
        code = np.zeros(len(symbols) - width + 1, np.int64)
        for k in range(width):
            code = code * self.size + symbols[k:k + len(code)]
        return code

    def code_lengths(self, column: pa.Array) -> np.ndarray:
        """Bits of every text (rows) under every language (columns)."""
        raw, offsets = text_buffer(column)
        found, start = np.zeros((len(offsets) - 1, len(self.languages))), self.symbol[10]
        for a in range(0, len(raw), BLOCK):
            b, before = min(a + BLOCK, len(raw)), min(a, ORDER)
            symbols = np.concatenate([np.full(ORDER - before, start), self.symbol[raw[a - before:b]]])
            first, last = np.searchsorted(offsets, a, "right") - 1, np.searchsorted(offsets, b)
            rows = offsets[first:last + 1] - a
            context = np.zeros(b - a, np.int64)
            for back in range(ORDER, 0, -1):
                older = symbols[ORDER - back:ORDER - back + b - a].copy()
                for k in range(back):  # a text starts as if after line breaks, not after its neighbour
                    at = rows[:-1] + k
                    older[at[(at >= 0) & (at < np.minimum(rows[1:], b - a))]] = start
                context = context * self.size + older
            sums = np.zeros((b - a + 1, len(self.languages)))
            np.cumsum(self.bits[self.node[context] * np.int64(self.size) + symbols[ORDER:]], axis=0, dtype=np.float64, out=sums[1:])
            cuts = np.clip(rows, 0, b - a)
            found[first:last] += sums[cuts[1:]] - sums[cuts[:-1]]
        return found

    def predict(self, column: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """The language of every text and its probability, all languages being equally likely."""
        lettered = pc.fill_null(pc.match_substring_regex(column, r"\p{L}"), False).to_numpy(zero_copy_only=False)
        if not self.languages:
            return pa.array([UNKNOWN] * len(column), pa.string()), np.zeros(len(column))
        bits = self.code_lengths(column)
        best = bits.argmin(1)
        weight = np.exp2(np.maximum(bits.min(1, keepdims=True) - bits, -1000))
        score = np.where(lettered, 1 / weight.sum(1), 0.0)
        names = np.array([*self.languages, UNKNOWN], object)
        return pa.array(names[np.where(lettered, best, len(self.languages))], pa.string()), score


def train(labelled: DataFrame, sample_bytes: int = 400_000) -> ContextTrees:
    """Trains on ``text, lang`` rows; about ``sample_bytes`` of text for each language at most."""
    rows = labelled.where("text <> '' and lang is not null").select("text", "lang", F.xxhash64("text").alias("h"))
    parts = F.sequence(F.lit(0), F.floor((F.char_length("text") - 1) / CHUNK).cast("int"))
    # a hash of the text, not a random number, so that reruns learn the same and copies count once
    draw = lambda i: F.pmod(F.xxhash64(F.col("h"), i), F.lit(1 << 30))
    distinct = rows.select("lang", "h", F.octet_length("text").alias("n"), F.array_min(F.transform(parts, draw)).alias("least")).distinct()
    sizes = distinct.groupBy("lang").agg(F.sum("n").alias("n"), F.min("least").alias("least")).collect()
    texts: dict[str, list[bytes]] = {k: [] for k in sorted(r["lang"] for r in sizes)}
    if sizes:
        # the chunk with the least draw is always among the chosen ones
        bound = F.create_map(*(F.lit(x) for r in sizes for x in (
            r["lang"], max(int(min(1.0, sample_bytes / r["n"]) * (1 << 30)), r["least"] + 1))))
        chosen = rows.withColumn("bound", bound[F.col("lang")]).select(
            "lang", "h", "text", F.explode(F.filter(parts, lambda i: draw(i) < F.col("bound"))).alias("i"))
        for r in chosen.select("lang", "h", "i", F.substr("text", F.col("i") * CHUNK + 1, F.lit(CHUNK)).alias("text")).distinct().collect():
            texts[r["lang"]].append(r["text"].encode("utf-8", "replace"))
    return ContextTrees(list(texts), texts)


def is_held_out():
    """True for the third of all documents that no model learns from."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False))


def predicted(docs: DataFrame, trees: ContextTrees, names: tuple[str, str] = ("lang_pred", "score")) -> DataFrame:
    """All columns of ``docs`` and two new ones: the predicted language and its score."""
    sent = docs.sparkSession.sparkContext.broadcast(trees)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, limit=1 << 20):
            language, score = sent.value.predict(batch.column(batch.schema.get_field_index("text")))
            yield pa.RecordBatch.from_arrays(
                [*batch.columns, language, pa.array(score)], names=[*batch.schema.names, *names])

    schema = T.StructType([*docs.schema, T.StructField(names[0], T.StringType()), T.StructField(names[1], T.DoubleType())])
    return docs.mapInArrow(run, schema)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The predicted language of every document; a third of them is held out from training."""
    docs = load_table(spark, data_dir, "documents")
    trees = train(docs.where(~is_held_out()))
    return predicted(docs.select("doc_id", is_held_out().alias("held_out"), "text"), trees).drop("text")
