"""Token files: exact round trips against encoding every text directly.

All texts in here are made up for the tests.
"""

from __future__ import annotations

import os
import random
import tracemalloc

import numpy as np
import pytest
from tokenizers import Tokenizer

from tessera.llm import token_files

TEXTS = [None, "", "   \n ", "Hello, World's end", "tabs\tand spaces\x1cmixed ́accent", "<|endoftext|> inside", "ΑΣ Σ ÀB", "x" * 5000,
         " ".join(random.Random(1).choices("one two Three 44 fünf 六 seven! eight".split(), k=20_000))]


@pytest.fixture(scope="module", params=["word_bpe_49k.json", "byte_bpe_50k.json"])
def definition(request):
    with open(os.path.join(os.environ["TOKENIZER_DIR"], request.param), encoding="utf-8") as file:
        return file.read()


def test_round_trip(spark, definition, scratch):
    rows = [(i, t, {"k": i}) for i, t in enumerate(TEXTS)] + [(3, TEXTS[3], None), (None, "no id", None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, `a.b` map<string,long>").repartition(4)
    path = f"{scratch}/tokens"
    token_files.write_tokens(docs, path, definition, end_id=2, shard_bytes=20_000)
    before = {r["shard"]: r["before"] for r in token_files.shard_starts(spark, path).collect()}
    found = sorted((before[r["shard"]] + r["start"], r["doc_id"], np.frombuffer(r["ids"], "<u4").tolist()) for r in token_files.read_tokens(spark, path).collect())
    direct = Tokenizer.from_str(definition)
    want, start = [], 0
    for doc_id, text, _ in sorted(rows, key=lambda r: (r[0] is not None, r[0] or 0)):
        ids = [*direct.encode(text or "", add_special_tokens=False).ids, 2]
        want.append((start, doc_id, ids))
        start += len(ids)
    assert found == want
    one = token_files.read_tokens(spark, path, [8, 99]).collect()
    assert [(r["doc_id"], r["n_tokens"]) for r in one] == [(8, len(want[-1][2]))]


def test_shared_dictionary_shortens_short_documents(spark, definition):
    rng = random.Random(2)
    words = ["".join(rng.choices("abcdefgh", k=5)) for _ in range(300)]
    texts = [" ".join(rng.choice(words) for _ in range(40)) for _ in range(1500)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    dictionary = token_files.train_dictionary(docs, definition, len(texts))
    ids = token_files.Encoder(definition)(texts[:100])
    pack = token_files.zstandard.ZstdCompressor(dict_data=token_files._dictionary(dictionary)).compress
    plain = token_files.zstandard.ZstdCompressor().compress
    assert sum(len(pack(x)) for x in ids) < 0.9 * sum(len(plain(x)) for x in ids)


def test_empty_table(spark, definition, scratch):
    token_files.write_tokens(spark.createDataFrame([], "doc_id long, text string"), f"{scratch}/none", definition, end_id=2)
    assert token_files.read_tokens(spark, f"{scratch}/none").collect() == []
    assert token_files.shard_starts(spark, f"{scratch}/none").collect() == []


def test_many_texts_take_little_memory(definition):
    text = " ".join(random.Random(3).choices("one two three four five six seven".split(), k=20_000))
    encode = token_files.Encoder(definition)
    want = encode([text])
    tracemalloc.start()
    try:
        found = encode([text] * 50)
        peak = tracemalloc.get_traced_memory()[1] - sum(map(len, found))
    finally:
        tracemalloc.stop()
    assert found == want * 50
    assert peak < 12 << 20


def test_words_before_marks_and_odd_letters(definition):
    """Among them letters that fall apart into a letter and an accent when they are normalized."""
    words = ["THE", "the", "Ångström", "KEDİ", "İstanbul", "क़", "ΑΣ", "don't", "x1", "é", "<|endoftext|>", "K", "ﬁn", "a\tb", "　"]
    texts = [" ".join(word + marks for word in words) for marks in ("", ".", ",", "'", "!?", "###", "|>", "'s", "...\n")]
    direct = Tokenizer.from_str(definition)
    encode = token_files.Encoder(definition)
    for _ in range(2):
        assert [np.frombuffer(x, encode.type).tolist() for x in encode(texts)] == [direct.encode(t, add_special_tokens=False).ids for t in texts]


def test_known_words_are_not_encoded_again_before_other_marks():
    with open(os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), encoding="utf-8") as file:
        encode = token_files.Encoder(file.read())
    encode(["été maïs"])
    sent = []

    class Recorder:
        def encode_batch_fast(self, texts, **options):
            sent.extend(texts)
            return tokenizer.encode_batch_fast(texts, **options)

    tokenizer, encode.tokenizer = encode.tokenizer, Recorder()
    found = encode(["été, maïs."])
    assert not {"été", "maïs"}.intersection(" ".join(sent).split())
    assert np.frombuffer(found[0], encode.type).tolist() == tokenizer.encode("été, maïs.", add_special_tokens=False).ids
