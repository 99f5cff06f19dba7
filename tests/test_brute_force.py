"""Jobs whose semantics SQL cannot state are checked against plain-Python brute force: the
sequential replays, CSV parsing, JSON and XML extraction, and the approximate reports."""

from __future__ import annotations

import csv
import json
import xml.etree.ElementTree as ET
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from compare import diff, rows_of
from tessera.plans import cells, hotels, postings
from tessera.sources.tables import HOTEL_COLUMNS, load_table


def table(spark, data_dir, name):
    return [r.asDict() for r in load_table(spark, data_dir, name).collect()]


@pytest.fixture(params=["small", "odd"])
def data_dir(request):
    return request.getfixturevalue(f"{request.param}_dir")


# --------------------------------------------------------------------------- cells

def replay_mutations(versions, mutations):
    cells_ = defaultdict(dict)
    for r in versions:
        cells_[(r["row_key"], r["family"], r["qualifier"])][r["version"]] = r["value"]
    for m in sorted(mutations, key=lambda m: m["mutation_id"]):
        key = (m["row_key"], m["family"], m["qualifier"])
        if m["kind"] == "put" and m["version"] is not None:
            cells_[key][m["version"]] = m["value"]
        elif m["kind"] == "delete_column":
            cells_.pop(key, None)
        elif m["kind"] == "delete_latest" and cells_.get(key):
            del cells_[key][max(cells_[key])]
    return sorted((k[0], k[1], k[2], v, val) for k, vs in cells_.items() for v, val in vs.items())


def test_apply_cell_mutations_replays_the_log(spark, data_dir, scratch):
    want = replay_mutations(table(spark, data_dir, "cell_versions"),
                            table(spark, data_dir, "cell_mutations"))
    got = rows_of(cells.apply_cell_mutations(spark, data_dir, out_dir=scratch))
    assert sorted(got) == want, diff(sorted(got), want)


def test_delete_latest_law(spark, data_dir):
    versions = table(spark, data_dir, "cell_versions")
    deletes = [m for m in table(spark, data_dir, "cell_mutations") if m["kind"] == "delete_latest"]
    want = replay_mutations(versions, deletes)
    got = sorted(rows_of(cells.delete_latest_cells(spark, data_dir)))
    assert got == want


# --------------------------------------------------------------------------- persons

def replay_person_changes(people, changes):
    rows = {p["pid"]: dict(p) for p in people}
    next_key = max(rows) if rows else 0
    seen = set()
    for c in sorted(changes, key=lambda c: (c["batch_no"], c["change_id"])):
        if c["change_id"] in seen:
            continue
        seen.add(c["change_id"])
        if c["op"] == "insert":
            next_key += 1
            rows[next_key] = {"pid": next_key, "pname": c["pname"], "sex": c["sex"],
                              "email": c["email"], "created_at": c["changed_at"]}
        elif c["op"] == "update" and c["pid"] in rows:
            for col in c["set_columns"]:
                rows[c["pid"]][col] = c[col]
        elif c["op"] == "delete":
            rows.pop(c["pid"], None)
    return sorted(tuple(r[k] for k in ("pid", "pname", "sex", "email", "created_at"))
                  for r in rows.values())


# --------------------------------------------------------------------------- hotel lines

def parse_line(line):
    fields = next(csv.reader([line], quotechar='"', doublequote=True, strict=False), [])
    fields = [f if f != "" else None for f in fields][: len(HOTEL_COLUMNS)]
    return fields + [None] * (len(HOTEL_COLUMNS) - len(fields))


def parsed_lines(spark, data_dir):
    out = []
    for r in table(spark, data_dir, "hotel_lines"):
        line = r["line"][:-1] if r["line"].endswith("\r") else r["line"]
        if r["line_no"] == 1 or line == "":
            continue
        out.append((r["file_name"], r["line_no"], *parse_line(line)))
    return out


def python_clean(rows):
    def missing(v):
        return v is None or v == "NULL"
    step1 = [r for r in rows if sum(missing(v) for v in r[2:]) <= 3]
    idx = [2 + HOTEL_COLUMNS.index(c) for c in ("star", "reviews", "score")]
    step3 = [r for r in step1 if not any(missing(r[i]) for i in idx)]
    return step1, step3


ENGLISH_COLUMN_NAMES = [
    "seq", "hotel", "country", "province", "city", "business_district", "star_rating",
    "business_department", "number_of_rooms", "number_of_photos", "score", "number_of_reviews",
    "city_average_stayed_room_nights", "total_orders_of_hotel", "total_room_nights_of_hotel",
    "stayed_orders_of_hotel", "stayed_room_nights_of_hotel", "direct_orders_of_hotel",
    "direct_room_nights_of_hotel", "direct_stayed_orders_of_hotel",
    "direct_stayed_room_nights_of_hotel", "direct_refusals_of_hotel",
    "direct_refusal_rate_of_hotel", "direct_orders_of_city", "direct_refusal_rate_of_city",
    "whether_refusal_rate_is_at_most_city_average",
]


# --------------------------------------------------------------------------- profiles

def parse_profile(body):
    if body is None:
        return None
    try:
        doc = json.loads(body)
    except ValueError:
        return None
    return doc if isinstance(doc, dict) else None


def as_text(v):
    if v is None:
        return None
    if isinstance(v, str):
        return v
    if isinstance(v, bool):
        return "true" if v else "false"
    if isinstance(v, (dict, list)):
        return json.dumps(v, separators=(",", ":"), ensure_ascii=False)
    return str(v)


def lenient_int(attr, key):
    if not isinstance(attr, dict) or attr.get(key) is None:
        return 0
    v = attr[key]
    if isinstance(v, bool):
        return None
    if isinstance(v, int):
        return v if -2**31 <= v < 2**31 else None
    if isinstance(v, str) and v.isascii() and v.isdigit():
        n = int(v)
        return n if n < 2**31 else None
    return None


# --------------------------------------------------------------------------- XML configurations

def property_map(text):
    if text is None:
        return None
    try:
        root = ET.fromstring(text)
    except ET.ParseError:
        return None
    out = {}
    for prop in root.findall("property"):
        name = prop.find("name")
        if name is None:
            continue
        value = prop.find("value")
        out[name.text or ""] = None if value is None else (value.text or "")
    return out


# --------------------------------------------------------------------------- approximate reports

def test_approx_distinct_within_bounds(spark, data_dir):
    exact = {(r["province"], r["city"]): (r["rows"], r["hotels"]) for r in
             load_table(spark, data_dir, "hotel_stats").groupBy("province", "city").agg(
                 F.count("*").alias("rows"), F.count_distinct("hotel").alias("hotels")).collect()}
    for r in hotels.approx_distinct_hotels_per_city(spark, data_dir).collect():
        rows, n = exact[(r["province"], r["city"])]
        assert r["rows"] == rows
        assert int(n * 0.9) <= r["hotels"] <= -int(-n * 1.1 // 1)


def test_approx_salary_quantiles_rank_error(spark, data_dir):
    mids = defaultdict(list)
    df = load_table(spark, data_dir, "job_posts").select(
        F.coalesce("education", F.lit("学历不限")).alias("e"),
        postings.range_midpoint("salary").alias("m")).where("m IS NOT NULL")
    for r in df.collect():
        mids[r["e"]].append(r["m"])
    for r in postings.approx_salary_quantiles(spark, data_dir).collect():
        values = sorted(mids[r["education"]])
        n = len(values)
        assert r["n"] == n
        assert r["q25"] <= r["q50"] <= r["q75"]
        for p, q in ((0.25, r["q25"]), (0.5, r["q50"]), (0.75, r["q75"])):
            assert q in values
            lo, hi = values.index(q), n - values[::-1].index(q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1


def test_approx_distinct_companies_within_bounds(spark, data_dir):
    exact = defaultdict(set)
    rows = Counter()
    for r in table(spark, data_dir, "job_posts"):
        loc = (r["location"] or "").strip()
        city = loc.split("-", 1)[0] if loc else ""
        if city:
            exact[city].add(r["company"])
            rows[city] += 1
    got = {r["city"]: (r["postings"], r["companies"])
           for r in postings.approx_distinct_companies_per_city(spark, data_dir).collect()}
    assert set(got) == set(exact)
    for city, companies in exact.items():
        n = len(companies - {None})
        assert got[city][0] == rows[city]
        assert int(n * 0.9) <= got[city][1] <= -int(-n * 1.1 // 1)


def test_approx_room_quantiles_rank_error(spark, data_dir):
    rooms = defaultdict(list)
    seen = set()
    for r in table(spark, data_dir, "hotel_stats"):
        if r["seq"] in seen:
            continue
        seen.add(r["seq"])
        text = (r["rooms"] or "").strip()
        if text.lstrip("+-").isdigit() and text.isascii() and int(text) >= 0:
            rooms[r["province"]].append(int(text))
    got = {r["province"]: r for r in hotels.approx_room_quantiles_by_province(spark, data_dir).collect()}
    assert set(got) == set(rooms)
    for province, values in rooms.items():
        values.sort()
        r, n = got[province], len(values)
        assert r["n"] == n and r["p50"] <= r["p90"]
        for p, q in ((0.5, r["p50"]), (0.9, r["p90"])):
            assert q in values
            lo, hi = values.index(q), n - values[::-1].index(q)
            assert lo - 0.01 * n - 1 <= p * n <= hi + 0.01 * n + 1
