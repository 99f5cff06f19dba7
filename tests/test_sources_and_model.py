"""Database reads, catalog publishing, file outputs and the salary model's held-out accuracy."""

from __future__ import annotations

import glob
import os
import re

import pytest
from pyspark.sql import functions as F

from compare import rows_of
from tessera.plans import hotels, postings, salary_model
from tessera.sources import read_csv, read_lines
from tessera.sources.tables import JOB_COLUMNS, load_table


def test_salary_by_company_size(spark, scratch):
    rows = [("50人", "10k-20k"), (" 50人 ", "30k"), ("50人", "面议"), ("", "1k"), (None, None)]  # made up
    spark.createDataFrame(
        [(i, size, salary) for i, (size, salary) in enumerate(rows)], "post_id long, company_size string, salary string"
    ).write.parquet(f"{scratch}/job_posts.parquet")
    found = {tuple(r) for r in postings.salary_by_company_size(spark, str(scratch)).collect()}
    assert found == {("50人", 3, 2, 22500.0, 30000.0), (None, 2, 1, 1000.0, 1000.0)}


def test_company_ranking_reads_only_its_columns(spark, small_dir):
    plan = postings.company_salary_ranking(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "crawled_at" in plan and "description" not in plan


def test_publish_clean_hotels_table_is_replaced_not_appended(spark, small_dir, scratch):
    first = hotels.publish_clean_hotels_table(spark, small_dir, namespace="test_reports",
                                              location=f"{scratch}/t")
    n = first.count()
    again = hotels.publish_clean_hotels_table(spark, small_dir, namespace="test_reports",
                                              location=f"{scratch}/t")
    assert again.count() == n
    assert "test_reports" in [d.name for d in spark.catalog.listDatabases()]


def test_clean_job_posts_writes_required_rows(spark, odd_dir, scratch):
    report = {r["rule"]: r for r in postings.clean_job_posts(spark, odd_dir, out_dir=scratch).collect()}
    for r in report.values():
        assert r["rows_out"] + r["removed"] == r["rows_in"]
    schema = ", ".join(f"{c} {t}" for c, t in zip(JOB_COLUMNS, ["bigint"] + ["string"] * 10 + ["timestamp"]))
    written = read_csv(spark, f"{scratch}/required", schema=schema)
    assert written.count() == report["required"]["rows_out"]
    kept = load_table(spark, odd_dir, "job_posts").where(postings.required_keep())
    blank = {c: F.when(F.col(c) != "", F.col(c)) for c in JOB_COLUMNS[1:-1]}
    assert sorted(rows_of(written), key=str) == sorted(rows_of(kept.withColumns(blank)), key=str)
    assert glob.glob(f"{scratch}/required/*.csv")


def test_salary_model_beats_the_mean_on_held_out_postings(spark, small_dir, scratch):
    pred = salary_model.salary_prediction(spark, small_dir, model_dir=f"{scratch}/model")
    latest = salary_model.feature_columns(
        postings.latest_crawl_by_salary(load_table(spark, small_dir, "job_posts")))
    assert pred.count() == latest.count() == latest.select("post_id").distinct().count()
    assert pred.where(F.isnan("predicted_salary") | F.col("predicted_salary").isNull()).count() == 0
    train_mean = latest.where("post_id % 2 = 1 AND label IS NOT NULL").agg(F.avg("label")).first()[0]
    held = latest.where("post_id % 2 = 0 AND label IS NOT NULL").join(pred, "post_id")
    r = held.agg(F.avg(F.abs(F.col("label") - F.col("predicted_salary"))).alias("mae"),
                 F.avg(F.abs(F.col("label") - F.lit(train_mean))).alias("base")).first()
    assert r["mae"] <= 0.8 * r["base"]


def test_snapshot_store_versions_and_markers(spark, scratch):
    from tessera.sources import SnapshotStore

    store = SnapshotStore(spark, f"{scratch}/store")
    assert store.latest() is None
    first = store.commit(spark.range(3), {"last_batch": 1})
    second = store.commit(spark.range(5), {"last_batch": 2})
    assert (first, second) == (0, 1)
    head = store.latest()
    assert head["version"] == 1 and head["last_batch"] == 2
    assert store.read(0).count() == 3 and store.read(head["version"]).count() == 5
    assert store.meta(0)["last_batch"] == 1 and store.meta(7) is None
    # recommitting a version (a replayed step) replaces it instead of adding another
    store.commit(spark.range(4), {"last_batch": 2}, version=1)
    assert store.latest()["version"] == 1 and store.read(1).count() == 4


@pytest.mark.parametrize("piece", ["7", "64", "128m"])
def test_lines_are_numbered_across_pieces_of_a_file(spark, scratch, piece):
    texts = {"a": "one\n\ntwo\r\n\r\nthree\rfour\n\n", "b": "", "c": "x" * 100 + "\ny", "d": "\n".join(map(str, range(200)))}
    os.makedirs(f"{scratch}/in")
    for name, content in texts.items():
        with open(f"{scratch}/in/{name}", "w", newline="") as file:
            file.write(content)
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", piece)
    try:
        found = sorted((r["file_path"][-1], r["line_no"], r["value"]) for r in read_lines(spark, f"{scratch}/in").collect())
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    want = []
    for name, content in texts.items():
        lines = re.split("\r\n|\r|\n", content)
        want += [(name, i + 1, line) for i, line in enumerate(lines[:-1] if not lines[-1] else lines)]
    assert found == sorted(want)
