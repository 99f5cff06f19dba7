"""The pipeline's stages with columns that are hard to name, to hash or to tell apart.

The texts are made up for the tests.
"""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, `meta.url` string, `a b` map<string,string>, `TEXT_` array<int>"


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(4)
    texts = [" ".join(rng.choice("the of and to in house water green old river".split()) + str(rng.randint(0, 99)) for _ in range(80)) for _ in range(30)]
    rows = [(i, t, "en", "ab"[i % 2], len(t), f"http://{i}", {"k": None, "j": str(i)}, [None, i]) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def test_every_stage_keeps_odd_columns(spark, docs, small_dir):
    now = docs
    for name, stage in corpus_pipeline.STAGES:
        found = stage(spark, now, small_dir)
        assert found.columns[:len(docs.columns)] == docs.columns, name
        assert found.count() > 0, name
        if name != "source_mix":
            now = spark.createDataFrame(found.collect(), found.schema)
            assert now.count() == 30, name


def test_row_hashes_tell_where_a_null_stands(spark):
    rows = [(None, "x", [None, 1]), ("x", None, [None, 1]), ("x", None, [1, None]), (None, None, None)]
    frame = spark.createDataFrame(rows, "lang string, source string, extra array<int>")
    assert frame.select(corpus_pipeline._row_hash(frame)).distinct().count() == 4
