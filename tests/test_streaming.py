"""Streaming jobs stopped and restarted part-way: the final tables equal the batch results, with
no input lost or applied twice."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tessera.functions.text import city_of
from tessera.plans import cells
from tessera.plans.postings import required_keep
from tessera.sources.tables import load_table
from tessera.streaming.changes import cell_mutations_stream
from tessera.streaming.postings import clean_postings_stream, hourly_counts_stream


@pytest.fixture(params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


def land(df, folder, name):
    """Writes one more file set into a stream's source folder."""
    df.write.mode("overwrite").parquet(os.path.join(folder, name))


def test_clean_postings_stream_restarts_exactly_once(spark, data_dir, scratch):
    posts = load_table(spark, data_dir, "job_posts")
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    land(posts.where("post_id % 3 = 0"), src, "a")
    clean_postings_stream(spark, src + "/*", out, max_files_per_trigger=1)
    land(posts.where("post_id % 3 <> 0"), src, "b")
    got = clean_postings_stream(spark, src + "/*", out, max_files_per_trigger=1)
    assert sorted(rows_of(got), key=str) == sorted(rows_of(posts.where(required_keep())), key=str)


def test_hourly_counts_stream_counts_late_rows(spark, data_dir, scratch):
    posts = load_table(spark, data_dir, "job_posts")
    src, out = f"{scratch}/src", f"{scratch}/out"
    os.makedirs(src)
    # the later crawls arrive first, the earlier ones afterwards: late rows
    cut = posts.approxQuantile("post_id", [0.5], 0.0)[0]
    land(posts.where(F.col("post_id") > cut), f"{src}/x", "a")
    hourly_counts_stream(spark, f"{src}/x/*", out)
    land(posts.where(F.col("post_id") <= cut), f"{src}/x", "b")
    got = hourly_counts_stream(spark, f"{src}/x/*", out)
    want = (posts.select(city_of("location").alias("city"),
                         F.window("crawled_at", "1 hour").alias("w"), "post_id")
            .where("city IS NOT NULL").groupBy("city", "w")
            .agg(F.count("*").alias("postings"), F.count_distinct("post_id").alias("distinct_posts"))
            .select("city", "w.start", "w.end", "postings", "distinct_posts"))
    assert sorted(rows_of(got), key=str) == sorted(rows_of(want), key=str)


def test_cell_mutations_stream_matches_batch(spark, data_dir, scratch):
    muts = load_table(spark, data_dir, "cell_mutations")
    start = load_table(spark, data_dir, "cell_versions")
    src, out = f"{scratch}/src", f"{scratch}/out"
    cut = muts.approxQuantile("mutation_id", [0.5], 0.0)[0]
    land(muts.where(F.col("mutation_id") > cut), src, "a")  # the later half arrives first
    cell_mutations_stream(spark, start, f"{src}/*", out)
    land(muts.where(F.col("mutation_id") <= cut), src, "b")
    got = cell_mutations_stream(spark, start, f"{src}/*", out)
    want = cells.apply_cell_mutations(spark, data_dir, out_dir=f"{scratch}/batch")
    assert sorted(rows_of(got)) == sorted(rows_of(want))
