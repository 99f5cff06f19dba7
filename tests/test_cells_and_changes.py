"""Versioned cells and keyed changes on small hand-made tables."""

from __future__ import annotations

from pyspark.sql import functions as F

from tessera.operators import (
    apply_mutations,
    delete_cells,
    delete_latest_cells,
    delete_rows,
    filter_rows_by_cell,
    get_cells,
    insert_rows,
    latest_cells,
    merge_change_log,
    put_cells,
    scan_cells,
    update_rows,
)

CELL_SCHEMA = "row_key string, family string, qualifier string, version bigint, value string"
MUT_SCHEMA = ("mutation_id bigint, kind string, row_key string, family string, qualifier string, "
              "version bigint, value string")


def cells(spark):
    rows = [("2003", "info", "name", 1, "a"), ("2003", "info", "name", 2, "b"),
            ("2005", "info", "name", 1, "c"), ("2101", "info", "age", 1, "30"),
            ("3001", "info", "name", 1, "d")]
    return spark.createDataFrame(rows, CELL_SCHEMA)


def values(df):
    return sorted(r["value"] for r in df.collect())


def test_reads(spark):
    c = cells(spark)
    lookups = spark.createDataFrame([(1, "2003", "info", "name"), (2, "2003", None, None),
                                     (3, "9999", "info", None)],
                                    "lookup_id bigint, row_key string, family string, qualifier string")
    assert sorted((r["lookup_id"], r["value"]) for r in get_cells(c, lookups).collect()) == [(1, "b"), (2, "b")]
    assert values(scan_cells(c, "2003", "3001")) == ["30", "b", "c"]
    assert {r["row_key"] for r in filter_rows_by_cell(c, "info", "name", "b").collect()} == {"2003", "2101"}
    assert {r["row_key"] for r in filter_rows_by_cell(c, "info", "name", "b", keep_missing=False).collect()} == {"2003"}
    assert scan_cells(c, "100", "2").count() == 0


def test_byte_order_range(spark):
    rows = [(k, "info", "name", 1, k) for k in ["1000", "100002000", "2100", "24999", "2500", "3", "999"]]
    df = spark.createDataFrame(rows, CELL_SCHEMA)
    assert values(scan_cells(df, "1000", "2500")) == ["1000", "100002000", "2100", "24999"]


def test_deletes_and_puts(spark):
    c = cells(spark)
    target = spark.createDataFrame([("2003", "info", "name")], "row_key string, family string, qualifier string")
    latest = latest_cells(delete_latest_cells(c, target))
    assert [r["value"] for r in latest.where("row_key = '2003'").collect()] == ["a"]
    assert delete_cells(c, target).where("row_key = '2003'").count() == 0
    puts = spark.createDataFrame([(1, "2003", "info", "name", 3, "z"), (2, "2003", "info", "name", 1, "y"),
                                  (3, "2003", "info", "name", 1, "x")],
                                 "mutation_id bigint, row_key string, family string, qualifier string, version bigint, value string")
    after = put_cells(c, puts)
    assert [r["value"] for r in latest_cells(after).where("row_key = '2003'").collect()] == ["z"]
    assert [r["value"] for r in after.where("row_key = '2003' AND version = 1").collect()] == ["x"]


def test_mutation_log_interleaving(spark):
    c = cells(spark)
    log = spark.createDataFrame([
        (1, "put", "2003", "info", "name", 5, "p5"),
        (2, "delete_latest", "2003", "info", "name", None, None),   # removes 5
        (3, "put", "2003", "info", "name", 0, "late"),               # late put, stored
        (4, "delete_latest", "2003", "info", "name", None, None),   # removes 2
        (5, "delete_column", "2005", "info", "name", None, None),
        (6, "put", "2005", "info", "name", 7, "again"),               # re-creates the cell
        (7, "delete_latest", "9999", "info", "name", None, None),   # absent cell: nothing
        (8, "put", "3001", "info", "name", None, "ignored"),          # no version: ignored
    ], MUT_SCHEMA)
    out = {(r["row_key"], r["version"]): r["value"] for r in apply_mutations(c, log).collect()}
    assert out == {("2003", 0): "late", ("2003", 1): "a", ("2005", 7): "again",
                   ("2101", 1): "30", ("3001", 1): "d"}


PERSON_SCHEMA = "pid bigint, pname string, sex string, email string, created_at timestamp"
CHANGE_SCHEMA = ("change_id bigint, batch_no int, op string, pid bigint, set_columns array<string>, "
                 "pname string, sex string, email string, changed_at timestamp")


def people(spark):
    # made-up people for the test
    return spark.createDataFrame(
        [(1, "a", "F", "a@x.org", None), (2, "b", "M", "b@x.org", None), (3, "c", "F", None, None)],
        PERSON_SCHEMA)


def test_update_insert_delete(spark):
    p = people(spark)
    upd = spark.createDataFrame([(10, 1, "update", 1, ["email"], "ignored", None, "new@x.org", None),
                                 (11, 2, "update", 1, ["pname", "email"], "A", None, None, None),
                                 (12, 1, "update", 9, ["pname"], "ghost", None, None, None)],
                                CHANGE_SCHEMA)
    out = {r["pid"]: (r["pname"], r["email"]) for r in update_rows(p, upd, "pid", ["pname", "sex", "email"]).collect()}
    assert out == {1: ("A", None), 2: ("b", "b@x.org"), 3: ("c", None)}
    new = spark.createDataFrame([(1, 5, "d", "M", None, None)],
                                "batch_no int, change_id bigint, pname string, sex string, email string, created_at timestamp")
    inserted = insert_rows(p, new, "pid", ["batch_no", "change_id"])
    assert sorted(r["pid"] for r in inserted.collect()) == [1, 2, 3, 4]
    assert sorted(r["pid"] for r in delete_rows(inserted, F.col("pid") > 3).collect()) == [1, 2, 3]


def test_merge_change_log_order(spark):
    p = people(spark)
    log = spark.createDataFrame([
        (1, 1, "update", 5, ["pname"], "too early", None, None, None),   # pid 5 not yet created
        (2, 1, "insert", None, ["pname", "sex", "email"], "e", "F", "e@x.org", None),  # pid 4
        (3, 1, "insert", None, ["pname", "sex", "email"], "f", "M", None, None),       # pid 5
        (4, 2, "update", 5, ["pname"], "F2", None, None, None),
        (5, 2, "delete", 2, [], None, None, None, None),
        (6, 3, "update", 2, ["pname"], "after delete", None, None, None),
        (6, 3, "update", 2, ["pname"], "after delete", None, None, None),  # delivered twice
        (7, 3, "update", 1, ["sex"], None, None, None, None),               # NULL assigned
    ], CHANGE_SCHEMA)
    out = {r["pid"]: (r["pname"], r["sex"]) for r in merge_change_log(
        p, log, "pid", ["pname", "sex", "email"], created_col="created_at").collect()}
    assert out == {1: ("a", None), 3: ("c", "F"), 4: ("e", "F"), 5: ("F2", "M")}
