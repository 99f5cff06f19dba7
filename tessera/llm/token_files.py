"""Token ids of documents in binary files, every document compressed by itself.

A folder holds the shards and one zstandard dictionary, trained on the serialized ids of a sample. A
document's frame is short because the dictionary already knows common id sequences, and it can
be read without its neighbours. A shard is

* blocks of frames, each block followed by a line feed,
* the index: for every document its id, whether that is NULL, the place and length of its frame and its
  number of ids,
* a footer: the number of the shard, of its documents and of its ids, the place of the index, the bytes
  of an id and the SHA-256 of the dictionary,

all numbers little-endian. Documents lie in ascending order of their ids within and across shards, rows
with equal ids by their text. NULL texts are empty, and every document gets the end id, so none is
without ids. An empty table gives a folder without shards. Columns besides ``doc_id`` and
``text`` are not stored.
"""

from __future__ import annotations

import functools
import hashlib
import itertools
import json
import os
import string
import struct
import unicodedata
import uuid
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.pre_tokenizers import CharDelimiterSplit

from tessera.llm.arrays import slices
from tessera.sources.tables import load_table
from tessera.sources.workspace import checkpoint_root

FOOTER = "<QQQQB32s"
INDEX = np.dtype([("doc_id", "<i8"), ("is_null", "u1"), ("offset", "<u8"), ("packed", "<u4"), ("n_tokens", "<u8")])
#: A word's ids are kept for its next occurrence; a process keeps at most about three times so many.
KNOWN_WORDS = 200_000
#: Marks after a word are encoded by themselves.
MARKS = string.punctuation
LATIN = "".join(filter(str.isalpha, map(chr, range(256))))
#: New words that are encoded as one text.
JOINED_WORDS = 4096
#: Characters that are encoded at once, or one text: their words and tokens take many times the memory.
PART_CHARS = 1 << 20


def _is_letters(word: str) -> bool:
    """Whether a word has only letters, in its normal form too: some letters fall apart into a letter and an accent."""
    return word.isalpha() and (word.isascii() or unicodedata.normalize("NFC", word.lower()).isalpha())


class Encoder:
    """Serialized ids of texts under a tokenizer given as JSON.

    Tokenizers that drop white space and mark the ends of words give a text the ids of its words in a row.
    For these, each different word is encoded once only, without the marks after it, and many new words in one call.
    """

    def __init__(self, definition: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"  # a task has one core
        self.tokenizer = Tokenizer.from_str(definition)
        self.type = np.dtype("<u2" if self.tokenizer.get_vocab_size() <= 1 << 16 else "<u4")
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}
        suffix = json.loads(definition)["model"].get("end_of_word_suffix")
        a, b, marks, both = self._ids(["a", "é", "'.$$", " a é'.$$\né "])
        self.by_words = bool(suffix) and both == a + b + marks + b
        if self.by_words:
            vocabulary = self.tokenizer.get_vocab()
            self.ends = np.zeros(max(vocabulary.values()) + 1, bool)
            self.ends[[i for token, i in vocabulary.items() if token.endswith(suffix)]] = True
            # The steps before the model change each Latin letter by itself, so words of these go to the model at once.
            self.plain = Tokenizer(self.tokenizer.model)
            self.plain.pre_tokenizer = CharDelimiterSplit(" ")
            self.letters = str.maketrans({letter: self._prepared(letter) for letter in LATIN})
            probe = f"{LATIN} {' '.join(LATIN)} The QUICK brown"
            if self.plain.encode(probe.translate(self.letters), add_special_tokens=False).ids != self.tokenizer.encode(probe, add_special_tokens=False).ids:
                self.plain = None

    def _prepared(self, text: str) -> str:
        """A text as the model gets it."""
        normal = self.tokenizer.normalizer.normalize_str(text) if self.tokenizer.normalizer else text
        return "".join(piece for piece, _ in self.tokenizer.pre_tokenizer.pre_tokenize_str(normal))

    def _ids(self, texts: list[str]) -> list[bytes]:
        found = self.tokenizer.encode_batch_fast(texts, add_special_tokens=False)
        return [np.array(x.ids, self.type).tobytes() for x in found]

    def _learn_joined(self, words: tuple[str, ...], tokenizer: Tokenizer, text: str) -> None:
        """Takes the ids of words from those of a text of them all, unless the text has other ends of words."""
        ids = np.array(tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids, self.type)
        cuts = [0, *((np.flatnonzero(self.ends[ids]) + 1) * self.type.itemsize).tolist()]
        if len(cuts) == len(words) + 1:
            self.known.update(zip(words, map(ids.tobytes().__getitem__, map(slice, cuts, cuts[1:])), strict=True))

    def _new(self, words: Iterable[str]) -> set[str]:
        """Those of the words that are not known from this or the time before."""
        missing = set(words).difference(self.known)
        new = missing.difference(self.older)
        again = missing - new
        self.known.update(zip(again, map(self.older.__getitem__, again), strict=True))
        return new

    def _learn(self, words: list[str]) -> None:
        """Makes all these words known: of the new ones, those of letters only are encoded many in one text."""
        if len(self.known) > KNOWN_WORDS:  # words that do not occur again are forgotten
            self.known, self.older = {}, self.known
        new = self._new(words)
        stems = {word: stem for word in new if word[-1:] in MARKS and _is_letters(stem := word.rstrip(MARKS))}
        whole = self._new({*new.difference(stems), *stems.values(), *(word[len(stem):] for word, stem in stems.items())})
        letters = set(filter(_is_letters, whole))
        latin = {word for word in letters if word.isascii() or max(word) <= LATIN[-1]} if self.plain else set()
        for part in itertools.batched(latin, JOINED_WORDS):
            self._learn_joined(part, self.plain, " ".join(part).translate(self.letters))
        for part in itertools.batched(letters - latin, JOINED_WORDS):
            self._learn_joined(part, self.tokenizer, " ".join(part))
        rest = list(whole.difference(self.known))
        self.known.update(zip(rest, self._ids(rest), strict=True))
        self.known.update((word, self.known[stem] + self.known[word[len(stem):]]) for word, stem in stems.items())

    def __call__(self, texts: list[str]) -> list[bytes]:
        ends = np.cumsum([0, *map(len, texts)]) // PART_CHARS
        cuts = [0, *(np.flatnonzero(np.diff(ends[:-1])) + 1).tolist(), len(texts)]
        return [ids for a, b in itertools.pairwise(cuts) for ids in self._encoded(texts[a:b])]

    def _encoded(self, texts: list[str]) -> list[bytes]:
        if not self.by_words:
            return self._ids(texts)
        split = pc.split_pattern(pc.replace_substring(pa.array(texts, pa.string()), "\n", " "), " ")
        coded = split.values.dictionary_encode()
        words = pc.binary_join(pa.ListArray.from_arrays([0, len(coded.dictionary)], coded.dictionary), " ")[0].as_py().split(" ")
        self._learn(words)
        ids = pa.array(map(self.known.__getitem__, words), pa.large_binary())
        _, ends, data = ids.take(coded.indices).buffers()
        cuts = np.frombuffer(ends, np.int64)[split.offsets.to_numpy()].tolist()
        return [data[a:b].to_pybytes() for a, b in itertools.pairwise(cuts)]


@functools.lru_cache(1)
def encoder(definition: str) -> Encoder:
    """One encoder for all tasks of a Python process, so that words stay known."""
    return Encoder(definition)


class Format(NamedTuple):
    """What the tasks that write a folder share."""

    tokenizer: str
    end_id: int
    dictionary: bytes
    level: int = 3


def _dictionary(content: bytes) -> zstandard.ZstdCompressionDict | None:
    return zstandard.ZstdCompressionDict(content) if content else None


def train_dictionary(docs: DataFrame, tokenizer: str, n_docs: int, samples: int = 2000, sample_chars: int = 4000,
                     size: int = 64 << 10) -> bytes:
    """A dictionary from the ids of about ``samples`` documents, of each its first ``sample_chars``.

    The documents are chosen by a hash. Where there are too few to learn from, their ids are the dictionary.
    """
    chosen = docs.where(F.pmod(F.xxhash64("doc_id"), F.lit(max(n_docs // samples, 1))) == 0)
    texts = chosen.select(F.substring("text", 1, sample_chars)).where("text is not null").limit(2 * samples).collect()
    ids = [x for x in Encoder(tokenizer)([t for t, in texts]) if x]
    try:
        return zstandard.train_dictionary(size, ids).as_bytes()
    except zstandard.ZstdError:
        return b"".join(ids)[:size]


def write_tokens(docs: DataFrame, path: str, tokenizer: str, end_id: int, shard_bytes: int = 24 << 20) -> None:
    """Writes the ids of every text, and ``end_id`` after each, into the new folder ``path``.

    ``docs`` has ``doc_id`` and ``text``; ``tokenizer`` is a tokenizer's definition as JSON. A shard
    takes about ``shard_bytes`` of text, less where that would leave cores idle.
    """
    spark = docs.sparkSession
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    n_docs, n_bytes = docs.agg(F.count("*"), F.sum(F.octet_length("text"))).first()
    form = Format(tokenizer, end_id, train_dictionary(docs, tokenizer, n_docs))
    spark.createDataFrame([(bytearray(form.dictionary),)], "value binary").select(F.col("value").cast("string")).write.text(f"{path}/dictionary")
    shards = max((n_bytes or 0) // shard_bytes + 1, spark.sparkContext.defaultParallelism)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(form.tokenizer)
        end = np.array([form.end_id], encode.type).tobytes()
        pack = zstandard.ZstdCompressor(level=form.level, dict_data=_dictionary(form.dictionary)).compress
        index, at = [], 0
        for batch in slices(batches):
            ids = [x + end for x in encode([t or "" for t in batch.column(1).to_pylist()])]
            frames = [pack(x) for x in ids]
            entries = np.zeros(len(frames), INDEX)
            entries["doc_id"], entries["is_null"] = batch.column(0).fill_null(0), batch.column(0).is_null()
            entries["packed"] = [len(x) for x in frames]
            entries["offset"] = at + np.cumsum(entries["packed"], dtype=np.uint64) - entries["packed"]
            entries["n_tokens"] = [len(x) // encode.type.itemsize for x in ids]
            index.append(entries)
            at += int(entries["packed"].sum()) + 1
            yield pa.RecordBatch.from_arrays([pa.array([b"".join(frames)], pa.binary())], names=["value"])
        if index:
            entries = np.concatenate(index)
            footer = struct.pack(FOOTER, TaskContext.get().partitionId(), len(entries), int(entries["n_tokens"].sum()), at,
                                 encode.type.itemsize, hashlib.sha256(form.dictionary).digest())
            yield pa.RecordBatch.from_arrays([pa.array([entries.tobytes() + footer], pa.binary())], names=["value"])

    ordered = docs.repartitionByRange(shards, F.col("doc_id")).sortWithinPartitions("doc_id", "text")
    ordered.mapInArrow(run, "value binary").select(F.col("value").cast("string")).write.text(f"{path}/shards")


def _shards(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.format("binaryFile").load(f"{path}/shards").where("length > 0").select("content")


def _footer(content: pa.Buffer) -> tuple:
    return struct.unpack(FOOTER, content[len(content) - 1 - struct.calcsize(FOOTER):len(content) - 1])


def read_tokens(spark: SparkSession, path: str, doc_ids: Iterable[int] | None = None) -> DataFrame:
    """``shard, doc_id, start, n_tokens, ids`` of every document, or of those asked for.

    ``start`` counts the ids before the document in its shard; ``ids`` are unsigned 32-bit integers,
    little-endian. Only the frames of documents that are returned are unpacked.
    """
    dictionary = bytes(spark.read.format("binaryFile").load(f"{path}/dictionary").where("length > 0").first()["content"])[:-1]
    wanted = None if doc_ids is None else np.array(sorted(doc_ids), np.int64)
    schema = pa.schema([("shard", pa.int64()), ("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        unpack = zstandard.ZstdDecompressor(dict_data=_dictionary(dictionary)).decompress
        for batch in batches:
            for content in batch.column(0):
                data = content.as_buffer()
                shard, n, _, at, width, known = _footer(data)
                if known != hashlib.sha256(dictionary).digest():
                    raise ValueError(f"shard {shard} was written with another dictionary")
                index = np.frombuffer(data, INDEX, n, at)
                starts = np.cumsum(index["n_tokens"], dtype=np.int64) - index["n_tokens"].astype(np.int64)
                rows = np.arange(n) if wanted is None else np.flatnonzero(np.isin(index["doc_id"], wanted) & (index["is_null"] == 0))
                cuts = np.flatnonzero(np.diff(np.cumsum(index["n_tokens"][rows]) >> np.uint64(20))) + 1
                for part in np.split(rows, cuts):  # about a million ids each
                    entries = index[part]
                    ids = [np.frombuffer(unpack(data[int(e["offset"]):int(e["offset"]) + int(e["packed"])]), f"<u{width}").astype("<u4").tobytes() for e in entries]
                    yield pa.RecordBatch.from_arrays([
                        pa.array(np.full(len(part), shard, np.int64)), pa.array(entries["doc_id"].astype(np.int64), mask=entries["is_null"] == 1),
                        pa.array(starts[part]), pa.array(entries["n_tokens"].astype(np.int64)), pa.array(ids, pa.binary())], schema=schema)

    return _shards(spark, path).mapInArrow(run, "shard long, doc_id long, start long, n_tokens long, ids binary")


def shard_starts(spark: SparkSession, path: str) -> DataFrame:
    """``shard`` and ``before``, the number of ids in all earlier shards, from the footers."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            footers = [_footer(x.as_buffer()) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([f[0] for f in footers], pa.int64()), pa.array([f[2] for f in footers], pa.int64())], names=["shard", "n"])

    earlier = Window.orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)  # one row a file
    totals = _shards(spark, path).mapInArrow(run, "shard long, n long")
    return totals.select("shard", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before"))


def tokenized_documents(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Writes the ids of every text of ``documents`` and reports what the files hold for each."""
    with open(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        definition = file.read()
    path = f"{checkpoint_root(spark)}/tokens-{uuid.uuid4().hex}"
    write_tokens(load_table(spark, data_dir, "documents"), path, definition, end_id=2)
    found = read_tokens(spark, path).select("shard", "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
    return found.join(shard_starts(spark, path), "shard").select("doc_id", (F.col("start") + F.col("before")).alias("start"), "n_tokens", "ids_crc32")
