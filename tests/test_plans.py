"""Plan shape: top-k without a full sort, per-partition group limits, filters and column pruning
at the scan, each line parsed once, and no Python evaluation in the reports."""

from __future__ import annotations

import contextlib
import io

import pytest

from tessera.plans import cells, hotels, postings


def plan_of(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_top_k_is_take_ordered(spark, small_dir):
    for job in (hotels.city_capacity, hotels.province_refusal, postings.top_education):
        assert "TakeOrderedAndProject" in plan_of(job(spark, small_dir))


def test_top_k_per_group_limits_before_the_shuffle(spark, small_dir):
    plan = plan_of(postings.top_companies_per_city(spark, small_dir))
    assert plan.count("WindowGroupLimit") >= 2


def test_range_scan_pushes_the_key_range(spark, small_dir):
    plan = plan_of(cells.scan_cells(spark, small_dir))
    assert "GreaterThanOrEqual(row_key,1000)" in plan and "LessThan(row_key,2500)" in plan


def test_scans_read_only_needed_columns(spark, small_dir):
    plan = plan_of(postings.top_companies_per_city(spark, small_dir))
    assert "ReadSchema: struct<post_id:bigint,company:string,location:string>" in plan
