"""Posting exports, replicated change logs and hobby ranks against plain Python.

The export lines, changes and profiles built in here are made up for the tests.
"""

from __future__ import annotations

import datetime
import itertools
import json
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest

from tessera.operators.changes import change_log_cells
from tessera.operators.records import assemble_records
from tessera.plans import cells, job_exports, postings
from tessera.sources.tables import JOB_COLUMNS, SCHEMAS


def records_of(lines: list[tuple]) -> list[tuple]:
    """Every record as (file, first line, text), reading each file from its beginning."""
    found: list[list] = []
    for file, number, line in sorted(lines):
        if found and found[-1][0] == file and found[-1][2].count('"') % 2:
            found[-1][2] += "\n" + line
        else:
            found.append([file, number, line])
    return sorted(map(tuple, found))


def loaded(lines: list[tuple]) -> list[tuple]:
    def text(field: str) -> str | None:
        return (field[1:-1].replace('""', '"') if field.startswith('"') else field) or None

    files = defaultdict(list)
    for file, number, record in records_of([(f, n, line.removesuffix("\r")) for f, n, line in lines]):
        if record:
            fields, inside = [""], False
            for char in record:
                inside ^= char == '"'
                if char == "," and not inside:
                    fields.append("")
                else:
                    fields[-1] += char
            files[file].append((number, fields))
    rows = []
    for file, ((_, header), *body) in files.items():
        at = {job_exports.HEADERS.get(text(name)): i for i, name in reversed(list(enumerate(header)))}
        for number, fields in body:
            row = {c: text(fields[at[c]]) if c in at and at[c] < len(fields) else None for c in JOB_COLUMNS}
            quoted = all('"' not in f or re.fullmatch(r'"([^"]|"")*"', f) for f in fields)
            if quoted and re.fullmatch("[+-]?[0-9]+", row["post_id"] or ""):
                rows.append((file, number, *(str(row[c]) for c in JOB_COLUMNS)))
    return sorted(rows)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_load_job_exports(spark, which, request, scratch):
    data_dir = request.getfixturevalue(f"{which}_dir")
    found = job_exports.load_job_exports(spark, data_dir, out_dir=scratch)
    lines = [tuple(r) for r in spark.read.parquet(f"{data_dir}/job_lines.parquet").select("file_name", "line_no", "line").collect()]
    want = loaded(lines)
    assert sorted((*r[:2], *map(str, r[2:])) for r in found.collect()) == want and want
    report = spark.read.parquet(f"{scratch}/report").collect()
    aside = spark.read.parquet(f"{scratch}/records").where("outcome = 'quarantine'")
    assert sum(r["loaded"] for r in report) == len(want)
    assert sum(r["malformed"] for r in report) == aside.count() > 0


@pytest.mark.parametrize("block_lines", [1, 3, 1000])
def test_records_cross_blocks(spark, block_lines):
    rng = random.Random(block_lines)
    lines = [(f"f{k % 3}", k // 3 + 1, "".join(rng.choices(['"', ",", "a", "", '""'], k=4))) for k in range(300)]
    frame = spark.createDataFrame(lines, "file_name string, line_no long, line string").repartition(4)
    assert sorted(map(tuple, assemble_records(frame, block_lines).collect())) == records_of(lines)


def test_broken_and_reordered_fields(spark):
    lines = ['抓取时间,职位编号,关键词,职位名称', '2025-03-01 00:00:05,7,x,"a ""b"", c', '', 'd"', ',8,x,""', ',9,x,5" screen', '3,10,,"a"b', ',x,,', ',11', '"']
    frame = spark.createDataFrame([("f", i + 1, line) for i, line in enumerate(lines)], SCHEMAS["job_lines"])
    rows = {r["line_no"]: r for r in job_exports.parse_job_exports(frame, 2).collect()}
    assert (rows[2]["ok"], rows[2]["title"], rows[2]["salary"]) == (True, 'a "b", c\n\nd', None)
    assert rows[2]["crawled_at"] == datetime.datetime(2025, 3, 1, 0, 0, 5)
    assert (rows[5]["ok"], rows[5]["title"]) == (True, None)
    assert rows[6]["record"].startswith(',9,x,5" screen\n3,10') and not rows[6]["ok"]
    assert [n for n, r in rows.items() if r["ok"]] and not rows[max(rows)]["ok"]


def test_job_line_sparse_report(spark, small_dir):
    lines = [r["line"].removesuffix("\r").rstrip(",") for r in spark.read.parquet(f"{small_dir}/job_lines.parquet").collect()]
    kept = sum(line.split(",").count("") <= 3 or not line for line in lines)
    assert [tuple(r) for r in job_exports.job_line_sparse_report(spark, small_dir).collect()] == [("sparse_lines", len(lines), kept, len(lines) - kept)]


def test_posting_report_chain(spark, small_dir, scratch):
    rows = job_exports.posting_report_chain(spark, small_dir, out_dir=scratch).collect()
    assert Counter(r["report"] for r in rows)["top_education"] == 3
    complete = spark.read.option("header", True).option("multiLine", True).option("escape", '"').csv(f"{scratch}/complete")
    education = Counter(r["education"] for r in complete.collect())
    assert {(r["education"], r["postings"]) for r in rows if r["report"] == "top_education"} <= set(education.items())
    assert {r["education"] for r in rows if r["report"] == "salary_by_education"} == set(education)


def replay(persons: list[dict], changes: list[dict]) -> list[tuple]:
    """Applies one change after the other to a dictionary of cells."""
    names = {"pname": "name", "sex": "sex", "email": "email"}

    def millis(t: datetime.datetime) -> int:
        return (t - datetime.datetime(1970, 1, 1)) // datetime.timedelta(milliseconds=1)

    cells: dict[int, dict] = {p["pid"]: {(names[c], millis(p["created_at"])): p[c] for c in names if p[c] is not None} for p in persons}
    last = max(cells, default=0)
    for change in sorted({c["change_id"]: c for c in changes}.values(), key=lambda c: (c["batch_no"], c["change_id"])):
        pid, at = change["pid"], millis(change["changed_at"])
        if change["op"] == "insert":
            last += 1
            cells[last] = {(names[c], at): change[c] for c in names if change[c] is not None}
        elif change["op"] == "delete":
            cells.pop(pid, None)
        elif pid in cells:
            for c in change["set_columns"]:
                if change[c] is None:
                    cells[pid] = {k: v for k, v in cells[pid].items() if k[0] != names[c]}
                else:
                    cells[pid][names[c], at] = change[c]
    return sorted((str(pid), "info", *key, value) for pid, row in cells.items() for key, value in row.items())


@pytest.mark.parametrize("seed", range(4))
def test_replicated_change_log(spark, seed):
    rng = random.Random(seed)
    start = datetime.datetime(2025, 3, 1)
    persons = [{"pid": i, "pname": rng.choice(["", "a", None]), "sex": "F", "email": None, "created_at": start} for i in (1, 2, 5)]
    changes = []
    for k in range(120):
        op = rng.choices(["insert", "update", "delete"], [2, 12, 1])[0]
        changed = {c: rng.choice([None, "", "x", f"v{k}"]) for c in ("pname", "sex", "email")}
        changes.append({"change_id": 1000 - k if k % 9 else k, "batch_no": k // 10, "op": op, "pid": None if op == "insert" else rng.randint(1, 12),
                        "set_columns": rng.sample(["pname", "sex", "email"], rng.randint(1, 3)) if op == "update" else [],
                        **changed, "changed_at": start + datetime.timedelta(microseconds=rng.randint(0, 4000))})
    changes += changes[10:20]
    tables = [spark.createDataFrame([tuple(r[c.split()[0]] for c in SCHEMAS[t].split(", ")) for r in rows], SCHEMAS[t])
              for t, rows in (("persons", persons), ("person_changes", changes))]
    found = change_log_cells(*tables, "pid", {"pname": "name", "sex": "sex", "email": "email"}, created_col="created_at")
    assert sorted(map(tuple, found.collect())) == replay(persons, changes)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_benefit_combinations(spark, which, request):
    data_dir = request.getfixturevalue(f"{which}_dir")
    offers = defaultdict(set)
    for r in spark.read.parquet(f"{data_dir}/job_posts.parquet").select("post_id", "benefits").collect():
        offers[r["post_id"]] |= set(re.split(r"[,，\s]+", r["benefits"] or "")) - {""}
    sets = [frozenset(x) for x in offers.values() if x]
    counted = Counter(frozenset(c) for x in sets for n in range(1, len(x) + 1) for c in itertools.combinations(sorted(x), n))
    want = {",".join(sorted(c)): (len(c), k, k / len(sets), k / len(sets) / math.prod(counted[frozenset([i])] / len(sets) for i in c))
            for c, k in counted.items() if len(c) > 1 and 100 * k >= len(sets)}
    found = {r["benefits"]: tuple(r)[1:] for r in postings.benefit_combinations(spark, data_dir).collect()}
    assert found.keys() == want.keys() and want
    assert all(found[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("which", ["small", "odd"])
def test_salary_drivers(spark, which, request):
    data_dir = request.getfixturevalue(f"{which}_dir")
    rows, mids = [], []
    for r in spark.read.parquet(f"{data_dir}/job_posts.parquet").collect():
        if runs := re.findall("[0-9]+", r["salary"] or ""):
            mids.append(sum(map(int, runs)) / len(runs) * 1000)
            rows.append([("base", ""), *((c, (r[c] or "").strip()) for c in ("education", "experience", "company_size")),
                         ("city", (r["location"] or "").strip().split("-")[0])])
    levels = sorted({x for row in rows for x in row})
    design = np.array([[level in row for level in levels] for row in rows], float)
    penalty = np.diag([float(level[0] != "base") for level in levels])
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ np.array(mids))
    found = {(r["factor"], r["value"]): (r["postings"], r["effect"]) for r in postings.salary_drivers(spark, data_dir).collect()}
    assert found.keys() == set(levels)
    for level, n, effect in zip(levels, design.sum(axis=0), effects, strict=True):
        assert found[level] == (n, pytest.approx(effect, abs=0.01))


@pytest.mark.parametrize("which", ["small", "odd"])
def test_split_cell_regions(spark, which, request, scratch):
    data_dir = request.getfixturevalue(f"{which}_dir")
    versions = Counter(r["row_key"].encode() for r in spark.read.parquet(f"{data_dir}/cell_versions.parquet").select("row_key").collect())
    regions = cells.split_cell_regions(spark, data_dir, scratch).collect()
    assert [r["region"] for r in regions] == list(range(1, len(regions) + 1)) and 1 < len(regions) <= 16
    assert regions[0]["start_key"] is None and regions[-1]["stop_key"] is None
    for r, after in zip(regions, [*regions[1:], None], strict=True):
        assert after is None or r["stop_key"] == after["start_key"]
        inside = [k for k in versions if (r["start_key"] or "").encode() <= k and (r["stop_key"] is None or k < r["stop_key"].encode())]
        assert (r["row_keys"], r["versions"]) == (len(inside), sum(versions[k] for k in inside))
        assert r["versions"] <= 1.2 * versions.total() / 16 + max(versions[k] for k in inside)
        assert spark.read.parquet(f"{scratch}/region={r['region']}").count() == r["versions"]
