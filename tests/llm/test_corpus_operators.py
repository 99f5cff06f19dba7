"""The corpus operators against brute force, round trips and held-out accuracy.

All texts, numbers, names and credentials in here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import time
import tracemalloc
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (arrays, decontamination, jaccard, language, mixing, outliers, pseudonyms,
                         repeats, reputation, warc)
from tessera.llm.scratch import Scratch

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score double"


def words(rng: random.Random, n: int, letters: str = "abcdefghijklmnop") -> str:
    return " ".join("".join(rng.choices(letters, k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    """Copies, near copies, repeated rows, NULLs, empty and long texts."""
    rng = random.Random(5)
    texts = [words(rng, n) for n in (3, 5, 8, 60, 120, 200, 300, 3000)]
    near = texts[4].split()
    near[50] = "changed"
    passage = words(rng, 60)
    texts += [texts[4], " ".join(near), texts[5][:900] + " tail of its own", None, "", "   \n ", "ab " * 400, "x" * 700,
              words(rng, 30) + " " + passage, passage + " " + words(rng, 40), "Grüße " + passage.upper()]
    found = [(i, t, "en" if i % 2 else None, ["a", "b", None][i % 3], len(t or ""), 0.5) for i, t in enumerate(texts)]
    return found + [found[3], (None, texts[6], None, None, None, None)]


@pytest.fixture(scope="module")
def docs(spark, rows):
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.mark.parametrize("group", [1, 2000])
def test_repeated_strings_match_brute_force(docs, rows, monkeypatch, group):
    monkeypatch.setattr(repeats, "GROUP", group)
    texts = [(i, (t or "").encode()) for i, t, *_ in rows]
    starts = Counter(b[i:i + 200] for _, b in texts for i in range(len(b) - 199))
    want = []
    for doc_id, b in texts:
        gone = np.zeros(len(b) + 2, bool)
        for i in range(len(b) - 199):
            if starts[b[i:i + 200]] > 1:
                gone[i + 1:i + 201] = True
        kept = bytes(x for x, g in zip(b, gone[1:], strict=False) if not g)
        want.append((str(doc_id), len(b), int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), kept))
    got = [(str(r[0]), *r[1:4], bytes(r[4])) for r in repeats.without_repeats(docs).collect()]
    assert sorted(got) == sorted(want)


def test_repeats_at_the_end_of_a_text():
    texts, starts = [b"abcd", b"emnop", b"abcdea", b"abcdeq"], np.array([1, 2, 3, 3])
    order, groups, offsets = repeats.maximal_repeats(texts, starts, least=4)
    found = {(length, tuple(sorted(order[first:last + 1].tolist()))) for first, last, length in groups}
    assert found == {(4, (0, 9, 15)), (5, (9, 15))}


def check_near_duplicates(docs, rows):
    sets = []
    for _, t, *_ in rows:
        w = re.findall(rb"[^\x20\x09-\x0D]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (t or "").encode()))
        sets.append({tuple(w[i:i + 5]) for i in range(max(1, len(w) - 4))} if w else set())
    label = list(range(len(rows)))
    links = [(i, j) for i, a in enumerate(sets) for j, b in enumerate(sets[:i]) if a and 100 * len(a & b) >= 75 * len(a | b)]
    while any(label[i] != label[j] for i, j in links):
        for i, j in links:
            label[i] = label[j] = min(label[i], label[j])
    first = {k: min((r[0] for r, x in zip(rows, label, strict=True) if x == k and r[0] is not None), default=None) for k in label}
    want = Counter((r[0], len(s), first[k]) for r, s, k in zip(rows, sets, label, strict=True))
    assert Counter(tuple(r) for r in jaccard.components(docs).collect()) == want


def test_near_duplicates_match_brute_force(docs, rows):
    check_near_duplicates(docs, rows)


@pytest.mark.parametrize("boundary", [0, 8, 24])
def test_near_duplicates_around_the_threshold(spark, monkeypatch, boundary):
    rng = random.Random(boundary)
    texts = []
    for size in (6, 9, 14, 25, 60, 150):
        passage = words(rng, size)
        for _ in range(30):
            own = words(rng, rng.randint(0, size // 3 + 1))
            texts.append(f"{own} {passage}" if rng.random() < 0.5 else f"{passage} {own}")
    for size in range(1, 12):  # one word more at either end
        passage = words(rng, size)
        texts += [passage, f"{passage} more", f"more {passage}"]
    rows = [(i, t) for i, t in enumerate(texts)]
    monkeypatch.setattr(jaccard, "boundary_size", lambda sizes, shared: boundary)
    check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(3), rows)


@pytest.mark.parametrize("with_original", [True, False])
def test_near_duplicates_in_a_large_group(spark, with_original):
    """Copies of one text with more or fewer changes of their own, and texts that share a passage only."""
    rng = random.Random(7)
    original = words(rng, 120).split()
    texts = [" ".join(original)] * with_original
    for _ in range(250):
        copy = list(original)
        for _ in range(rng.randint(1, 6)):
            copy[rng.randrange(len(copy))] = f"own{rng.randrange(10**6)}"
        texts.append(" ".join(copy))
    texts += [f"{words(rng, 60)} {' '.join(original[:70])}" for _ in range(50)]
    rows = [(i, t) for i, t in enumerate(texts)]
    check_near_duplicates(spark.createDataFrame(rows, "doc_id long, text string").repartition(4), rows)


def test_texts_that_share_a_short_passage_are_settled_by_their_keys(spark):
    rng = random.Random(9)
    passage, copied = words(rng, 25), words(rng, 200)
    texts = [f"{words(rng, 100)} {passage} {words(rng, 100)}" for _ in range(40)] + [copied, f"{copied} more"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    shared = jaccard._shared_keys(docs, 0)
    assert shared.select("s").distinct().count() > 20
    assert jaccard._promising(shared, 0).select("s").distinct().count() == 2


def test_shared_keys_of_small_sets_are_counted_in_all_texts(spark):
    rng = random.Random(4)
    passages = [words(rng, 30) for _ in range(50)]
    texts = [text for p in passages for text in (p, p, f"{p} more")] + [words(rng, 30) for _ in range(70)] + [None, "one", words(rng, 900)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = Counter()
    for shingles in {tuple(x) for x in jaccard.shingle_sets(pa.array(texts)) if 3 <= len(x) <= 128}:
        found.update(shingles[:jaccard.prefix(len(shingles))])
    want = sum(n for n in found.values() if n > 1) / found.total()
    assert 0 < want < 1 and jaccard._shared_part(jaccard._sets(docs)) == pytest.approx(want)


def test_meeting_sets_do_not_depend_on_batches():
    rng = random.Random(1)
    marks = {(k, s): rng.random() < 0.6 for k in range(20) for s in range(5)}
    table = sorted((k, marks[k, s], s) for k, s in ((rng.randint(0, 19), rng.randint(0, 4)) for _ in range(60)))
    want = {(k, s) for k, _, s in table
            if len({b for a, _, b in table if a == k}) > 1 and not all(far for a, far, _ in table if a == k)}
    for size in (1, 2, 7, 60):
        parts = [pa.RecordBatch.from_pylist([{"key": k, "s": s, "n": 7, "r": 6, "far": far} for k, far, s in table[i:i + size]])
                 for i in range(0, 60, size)]
        got = [r for b in jaccard.meeting_sets(parts) for r in b.to_pylist()]
        assert {(r["key"], r["s"]) for r in got} == want


def test_benchmark_leaks_with_edits(spark):
    rng = random.Random(3)
    items = [words(rng, n) for n in (12, 30, 60)]
    edited = items[1][:40] + "#" + items[1][43:90] + "??" + items[1][90:]
    texts = [words(rng, 50) + " " + items[0].upper() + "\n" + words(rng, 9), edited, words(rng, 400), None, "", items[2][:150]]
    found = decontamination.leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"),
                                  spark.createDataFrame([*enumerate(items), (9, None)], "item_id long, text string")).collect()
    assert {(r.doc_id, r.item_id) for r in found} == {(0, 0), (1, 1)}
    assert {r.edits for r in found if r.doc_id == 0} == {0} and all(0 < r.edits <= 5 for r in found if r.doc_id == 1)


def test_pseudonyms_keep_formats_and_links(spark):
    texts = ["card 4111111111111111, 4111 1111 1111 1111, not 4111111111111112", "call +1 (202) 555-0143 or 202-555-0143",
             "on 2024-02-29 and 29/02/2024, never 2023-02-29", "from 10.1.2.3 to 999.1.1.1", "me@mail.example.com", None, ""]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    card, call, day, address, mail, null, empty = (r[0] for r in df.select(pseudonyms.pseudonymised(F.col("text"), "k")).collect())
    a, b, c = re.findall(r"\d[\d ]{14,}\d", card)
    digits = [int(x) for x in a]
    assert a == b.replace(" ", "") != "4111111111111111" and c == "4111111111111112"
    assert sum(d if i % 2 else 2 * d - 9 * (d > 4) for i, d in enumerate(digits)) % 10 == 0
    assert call.startswith("call +1 (") and re.sub(r"\D", "", call.split(" or ")[0])[1:] == re.sub(r"\D", "", call.split(" or ")[1])
    y, m, d = re.search(r"on (\d+)-(\d+)-(\d+)", day).groups()
    assert f"{d}/{m}/{y}" in day and day.endswith("2023-02-29")
    assert "10.1.2.3" not in address and "999.1.1.1" in address and "me@" not in mail
    assert null is None and empty == ""


def test_credentials_in_either_case(spark):
    secret = "9233a8ec01b7d4f59233a8ec01b7d4f5"  # made up for the test
    texts = [f'token = "{secret}"', f'TOKEN = "{secret.upper()}"', f"Password={secret.upper()} x", f"SECRET={secret}"]
    df = spark.createDataFrame([(t,) for t in texts], "text string")
    low, high, name, mixed = (r[0] for r in df.select(pseudonyms.pseudonymised(F.col("text"), "k")).collect())
    new = low[9:-1]
    assert re.fullmatch("[0-9a-f]{32}", new) and new != secret
    assert (high, name, mixed) == (f'TOKEN = "{new.upper()}"', f"Password={new.upper()} x", f"SECRET={new}")


def test_permutation_has_no_collisions(spark):
    pairs = spark.range(600).select(pseudonyms.permuted(F.floor(F.col("id") / 40), F.col("id") % 40, 15, 40, "k", "t").alias("p"))
    assert pairs.distinct().count() == 600 and pairs.where("p.a >= 15 or p.b >= 40").count() == 0


def test_mix_reaches_targets(docs, spark):
    rng = random.Random(2)
    many = spark.createDataFrame([(i, words(rng, rng.randint(5, 60)), rng.choice("abbbbbc")) for i in range(3000)], "doc_id long, text string, source string")
    mix = mixing.mixed(many)
    for r in mix.groupBy("source").agg(F.first("target").alias("t"), F.sum(F.col("copies") * F.col("size")).alias("n"), F.max("copies").alias("m")).collect():
        assert abs(r.n - r.t) <= 60 and r.m <= 3
    assert sorted(mix.collect()) == sorted(mixing.mixed(many).collect())
    assert mixing.mixed(docs).count() == docs.count()


def test_language_models_on_held_out_texts(spark):
    rng = random.Random(4)
    rows = [(i, words(rng, 12, "abcdefgh" if i % 2 else "efghijkl"), "xx" if i % 2 else "yy") for i in range(400)]
    df = spark.createDataFrame([*rows, (400, None, "xx"), (401, "12 34", None)], "doc_id long, text string, lang string")
    told = language.predicted(df, language.train(df.where("doc_id < 200"))).where("doc_id >= 200").collect()
    assert sum(r.lang == r.lang_pred for r in told if r.doc_id < 400) >= 198
    assert all(r.lang_pred == "und" and r.score == 0 for r in told if r.doc_id >= 400)


def test_languages_of_long_or_copied_texts_are_learned(spark):
    rng = random.Random(9)
    long, copied = words(rng, 30_000, "abcdefgh"), words(rng, 300, "efghijkl")
    df = spark.createDataFrame([(long, "xx"), *[(copied, "yy")] * 300], "text string, lang string")
    assert language.train(df, sample_bytes=5000).languages == ["xx", "yy"]


def test_long_texts_take_little_memory(monkeypatch):
    rng = random.Random(6)
    texts = [None, "", *("".join(rng.choices("abcdé \n", k=rng.randint(1, 40))) for _ in range(60)), "no end " * 500_000]
    trees = language.ContextTrees(["xx", "yy"], {"xx": [b"no end of it"], "yy": [b"abcd abc ab a"]})
    tracemalloc.start()
    try:
        bits = trees.code_lengths(pa.array(texts))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert peak < 12 << 20
    monkeypatch.setattr(language, "BLOCK", 7)  # texts begin, end and go on everywhere in a block
    assert trees.code_lengths(pa.array(texts[:-1])) == pytest.approx(bits[:-1])


def test_texts_stay_where_no_language_is_given(spark, docs):
    bare = docs.withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.identify_language(spark, bare, "")
    assert kept.count() == docs.where(F.col("text").rlike("[A-Za-z]")).count() > 0


def test_archives_round_trip(spark, tmp_path):
    page = "<p>é</p>" * 200
    pages = [(1, "http://a.example/x", page), (2, "http://a.example/y", page), (3, None, None), (4, "http://b.example", "s"), (5, "x\r\ny", "s")]
    warc.write_archives(spark.createDataFrame(pages, "page_id long, url string, html string"), f"{tmp_path}/w", pages_per_file=2)
    found = {r.metadata.fields["page-id"]: r for r in warc.captures(warc.read_records(spark, f"{tmp_path}/w")).collect()}
    assert len(found) == 5 and all(r.request for r in found.values())
    assert found["1"].response.record_type == "revisit" and found["2"].response.record_type == "response"
    for i, _, html in pages:
        body = (html or "").encode()
        r = found[str(i)].response
        assert (r.payload_bytes, r.payload_digest) == (len(body), hashlib.sha1(body).hexdigest())
        assert i == 1 or bytes(r.payload) == body


def test_url_rules_and_reputation(spark):
    urls = ["http://example.org/es/1", "https://A.Example.org/en/12?x", "http://x.com/de/1", "http://x.com/en/1", "no url", None, "http://bad.net/en/7"]
    pages = spark.createDataFrame([*enumerate(urls), *((100 + i, f"http://bad.net/en/{i}") for i in range(60))], "page_id long, url string")
    outcomes = spark.range(60).select(F.col("id").alias("outcome_id"), F.lit(1).alias("bad"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in reputation.judged(pages, outcomes).collect()}
    assert got[0] == ("example.org", "/es/1", "example.org/es/", "block") and got[1][:3] == ("a.example.org", "/en/12", "example.org/en/1")
    assert got[2][2:] == ("com/de/", "block") and got[4][:3] == got[5][:3] == ("", "", None) and got[6][3] == "block"


def test_text_statistics():
    text = "a b c\na b c\n\n# x|y é\na b c"
    got = {k: v.tolist() for k, v in outliers.text_statistics(pa.array([text, None, "one", text])).items()}
    assert got == {"n_words": [12, 0, 1, 12], "word_chars": [14, 0, 3, 14], "n_symbols": [2, 0, 0, 2],
                   "n_dup_lines": [2, 0, 0, 2], "n_repeat_words": [9, 0, 0, 9]}


def test_symbols_and_repeated_lines_are_outliers(spark):
    rng = random.Random(6)
    texts = ["\n".join(words(rng, 6) for _ in range(rng.randint(15, 40))) for _ in range(200)]
    symbols = re.sub(r"\w", lambda m: "#" if rng.random() < 0.12 else m[0], texts[0])
    line = words(rng, 4)
    lines = "\n".join([*(words(rng, 6) for _ in range(20)), *[line] * 25])
    one = texts[1].replace(" ", " & ", 1)
    df = spark.createDataFrame([(i, t, "en", "a") for i, t in enumerate([*texts, symbols, lines, one])],
                               "doc_id long, text string, lang string, source string")
    found = {r.doc_id: r for r in outliers.judge(df).collect()}
    assert not any(r.base_failed for r in found.values())
    assert [i for i, r in found.items() if not r.kept] in ([200, 201], [201, 200])


def test_shingles_of_many_texts_take_little_memory(monkeypatch):
    monkeypatch.setattr(arrays, "_powers", {})
    batch = pa.RecordBatch.from_pydict({"text": [words(random.Random(8), 2000)] * 400})
    tracemalloc.start()
    try:
        n = sum(len(x) for part in arrays.slices([batch]) for x in jaccard.shingle_sets(part.column(0)))
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert n == 400 * 1996
    assert peak < 50 << 20


def test_saved_tables_leave_no_shuffle_files(spark):
    def files():
        manager = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager()
        return {b for b in manager.getAllBlocks().mkString("\n").split("\n") if b.startswith("shuffle_")}

    before = files()
    saved = Scratch(spark).save(spark.range(1000).repartition(5, "id"))
    for _ in range(50):  # files are removed in the background
        if not files() - before:
            break
        time.sleep(0.1)
    assert not files() - before
    assert saved.count() == 1000


@pytest.mark.parametrize("empty", [False, True])
def test_pipeline_stages(spark, docs, tmp_path, empty):
    spark.createDataFrame([(1, "an item that no document holds " * 3)], "item_id long, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    now = docs.where("false") if empty else docs
    for name, stage in corpus_pipeline.STAGES:
        stage(spark, now, str(tmp_path)).write.parquet(f"{tmp_path}/{name}")
        now = spark.read.parquet(f"{tmp_path}/{name}")
        assert now.columns[:6] == docs.columns
    assert (now.count() == 0) == empty
