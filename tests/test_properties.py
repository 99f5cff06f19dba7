"""Properties on generated small tables: kept + removed = input, imputation keeps the mean, a read
after a put returns the put, group totals equal a group-by, and numbering is consecutive."""

from __future__ import annotations

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tessera.functions import range_midpoint
from tessera.operators import (
    get_cells,
    impute_mean,
    number_rows,
    partition_distinct_count,
    put_cells,
    removal_report,
)

SETTINGS = settings(max_examples=12, deadline=None,
                    suppress_health_check=[HealthCheck.function_scoped_fixture])

text = st.one_of(st.none(), st.sampled_from(["", "NULL", " ", "a", "b,c", "23k-89k", "面议", "8k"]))


@SETTINGS
@given(rows=st.lists(st.tuples(text, text, text), min_size=0, max_size=30))
def test_kept_plus_removed_is_input(spark, rows):
    df = spark.createDataFrame(rows, "a string, b string, c string")
    rules = [("a_present", F.col("a").isNotNull()), ("b_not_marker", F.col("b") != "NULL")]
    for chained in (False, True):
        report = removal_report(df, rules, chained=chained).collect()
        for r in report:
            assert r["rows_out"] + r["removed"] == r["rows_in"]
        assert report[0]["rows_in"] == len(rows)


@SETTINGS
@given(salaries=st.lists(text, min_size=1, max_size=30))
def test_imputation_keeps_the_mean(spark, salaries):
    df = spark.createDataFrame([(s,) for s in salaries], "salary string").select(
        range_midpoint("salary").alias("m"))
    before = df.agg(F.avg("m")).first()[0]
    after = impute_mean(df, "m").agg(F.avg("m")).first()[0]
    assert (before is None and after is None) or after == pytest.approx(before)


keys = st.sampled_from(["1000", "2", "100", "21"])
quals = st.sampled_from(["name", "age"])


@SETTINGS
@given(base=st.lists(st.tuples(keys, quals, st.integers(0, 20), st.text(max_size=3)), max_size=20),
       put=st.tuples(keys, quals, st.text(max_size=3)))
def test_get_after_put_returns_the_put(spark, base, put):
    cells = spark.createDataFrame([(k, "info", q, v, val) for k, q, v, val in base],
                                  "row_key string, family string, qualifier string, version bigint, value string")
    version = max([v for _, _, v, _ in base] + [0]) + 1
    puts = spark.createDataFrame([(1, put[0], "info", put[1], version, put[2])],
                                 "mutation_id bigint, row_key string, family string, qualifier string, "
                                 "version bigint, value string")
    lookups = spark.createDataFrame([(1, put[0], "info", put[1])],
                                    "lookup_id bigint, row_key string, family string, qualifier string")
    got = get_cells(put_cells(cells, puts), lookups).collect()
    assert [(r["version"], r["value"]) for r in got] == [(version, put[2])]


@SETTINGS
@given(rows=st.lists(st.tuples(st.sampled_from(["P1", "P2"]), st.sampled_from(["C1", "C2", None]),
                               st.one_of(st.none(), st.sampled_from(["h1", "h2", "h3 "]))),
                     max_size=25))
def test_group_totals_equal_group_by(spark, rows):
    df = spark.createDataFrame(rows, "p string, c string, h string")
    totals = {(r["p"], r["c"]): r["partition_distinct"]
              for r in partition_distinct_count(df, ["p", "c"], "h").collect()}
    grouped = {(r["p"], r["c"]): r["n"]
               for r in df.groupBy("p", "c").agg(F.count_distinct("h").alias("n")).collect()}
    assert totals == grouped


@SETTINGS
@given(values=st.lists(st.integers(-50, 50), unique=True, max_size=40))
def test_numbering_is_consecutive(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "k int")
    got = [(r["k"], r["row_number"]) for r in number_rows(df, ["k"], num_partitions=3).collect()]
    assert sorted(got) == list(zip(sorted(values), range(1, len(values) + 1)))


def replay(versions, log):
    cells = {}
    for k, q, v, val in versions:
        cells.setdefault((k, q), {})[v] = val
    for mid, kind, k, q, v, val in sorted(log):
        key = (k, q)
        if kind == "put" and v is not None:
            cells.setdefault(key, {})[v] = val
        elif kind == "delete_column":
            cells.pop(key, None)
        elif kind == "delete_latest" and cells.get(key):
            del cells[key][max(cells[key])]
    return sorted((k, q, v, val) for (k, q), vs in cells.items() for v, val in vs.items())


versions_st = st.lists(st.tuples(keys, quals, st.integers(0, 8), st.sampled_from(["a", "b", ""])),
                       max_size=25, unique_by=lambda t: t[:3])
log_st = st.lists(st.tuples(st.sampled_from(["put", "put", "delete_latest", "delete_latest",
                                             "delete_column"]),
                            keys, quals, st.one_of(st.none(), st.integers(0, 10)),
                            st.sampled_from(["x", "y", None])), max_size=25)


@SETTINGS
@given(versions=versions_st, log=log_st)
def test_apply_mutations_matches_replay(spark, versions, log):
    from tessera.operators import apply_mutations

    entries = [(i + 1, kind, k, q, v if kind == "put" else None, val if kind == "put" else None)
               for i, (kind, k, q, v, val) in enumerate(log)]
    cells = spark.createDataFrame([(k, "info", q, v, val) for k, q, v, val in versions],
                                  "row_key string, family string, qualifier string, version bigint, value string")
    muts = spark.createDataFrame([(m, kind, k, "info", q, v, val) for m, kind, k, q, v, val in entries],
                                 "mutation_id bigint, kind string, row_key string, family string, "
                                 "qualifier string, version bigint, value string")
    got = sorted((r["row_key"], r["qualifier"], r["version"], r["value"])
                 for r in apply_mutations(cells, muts, salt_buckets=3).collect())
    assert got == replay(versions, entries)


def replay_changes(people, log):
    rows = {pid: dict(pname=n, sex=s, email=None) for pid, n, s in people}
    next_key = max(rows, default=0)
    seen = set()
    for change_id, batch_no, op, pid, cols, name, sex in sorted(log, key=lambda c: (c[1], c[0])):
        if change_id in seen:
            continue
        seen.add(change_id)
        if op == "insert":
            next_key += 1
            rows[next_key] = dict(pname=name, sex=sex, email=None)
        elif op == "update" and pid in rows:
            for c in cols:
                rows[pid][c] = {"pname": name, "sex": sex}[c]
        elif op == "delete":
            rows.pop(pid, None)
    return sorted((pid, r["pname"], r["sex"]) for pid, r in rows.items())


change_st = st.tuples(st.sampled_from(["insert", "update", "update", "delete"]),
                      st.integers(1, 7), st.sampled_from([[], ["pname"], ["sex"], ["pname", "sex"]]),
                      st.sampled_from(["n1", "n2", None]), st.sampled_from(["F", "M", None]),
                      st.integers(1, 4))


@SETTINGS
@given(n_people=st.integers(0, 4), changes=st.lists(change_st, max_size=20),
       repeats=st.lists(st.integers(0, 19), max_size=3))
def test_merge_change_log_matches_replay(spark, n_people, changes, repeats):
    from tessera.operators import merge_change_log

    people = [(i, f"p{i}", "F") for i in range(1, n_people + 1)]
    log = [(i + 1, batch, op, None if op == "insert" else pid, cols, name, sex)
           for i, (op, pid, cols, name, sex, batch) in enumerate(changes)]
    log += [log[r] for r in repeats if r < len(log)]   # deliveries repeated
    table = spark.createDataFrame([(p, n, s, None, None) for p, n, s in people],
                                  "pid bigint, pname string, sex string, email string, created_at timestamp")
    df = spark.createDataFrame(
        [(c, b, op, pid, cols, n, s, None, None) for c, b, op, pid, cols, n, s in log],
        "change_id bigint, batch_no int, op string, pid bigint, set_columns array<string>, "
        "pname string, sex string, email string, changed_at timestamp")
    got = sorted((r["pid"], r["pname"], r["sex"]) for r in merge_change_log(
        table, df, "pid", ["pname", "sex", "email"], created_col="created_at").collect())
    assert got == replay_changes(people, log)
