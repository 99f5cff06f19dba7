"""Column functions and operators on small hand-made rows, including the awkward ones."""

from __future__ import annotations

import pytest
from pyspark.sql import Row
from pyspark.sql import functions as F

from tessera.functions import text
from tessera.functions import (
    csv_field_count,
    digit_runs,
    parse_rate,
    range_midpoint,
    split_fields,
    truncate_decimals,
    whole_number,
)
from tessera.operators import (
    count_rows,
    drop_sparse_rows,
    first_per_group,
    impute_mean,
    nullify_tokens,
    number_rows,
    partition_distinct_count,
    removal_report,
    rename_columns,
    top_k,
)
from tessera.operators.cleaning import missing_count


def one(spark, expr, value, type_="string"):
    return spark.createDataFrame([(value,)], f"v {type_}").select(expr(F.col("v")).alias("r")).first()["r"]


@pytest.mark.parametrize("text,numbers,mid", [
    ("23k-89k", [23, 89], 56000.0),
    ("8k", [8], 8000.0),
    ("1.5万-2万", [1, 5, 2], 8000 / 3),
    ("10k-15k·13薪", [10, 15, 13], 38000 / 3),
    ("面议", [], None),
    (None, None, None),
])
def test_salary_midpoint(spark, text, numbers, mid):
    assert one(spark, digit_runs, text) == numbers
    got = one(spark, range_midpoint, text)
    assert (got is None and mid is None) or got == pytest.approx(mid)


@pytest.mark.parametrize("text,rate", [("7.90%", 7.9), ("0%", None), (".5%", None), ("--", None),
                                       ("7.9 %", 7.9), (None, None)])
def test_parse_rate(spark, text, rate):
    assert one(spark, parse_rate, text) == rate


@pytest.mark.parametrize("text,value", [(" 88", 88), ("约120", None), ("12.0", None), ("1,024", None),
                                        ("-1", -1), ("+7", 7), ("NULL", None), ("", None),
                                        ("99999999999999999999", None)])
def test_whole_number(spark, text, value):
    assert one(spark, whole_number, text) == value


@pytest.mark.parametrize("value,digits,cut", [(0.1 + 0.7, 6, 0.8), (29966.666666666668, 2, 29966.66),
                                              (-3.456, 2, -3.45), (12345678.9, 2, 12345678.9)])
def test_truncate_decimals(spark, value, digits, cut):
    assert one(spark, lambda c: truncate_decimals(c, digits), value, "double") == cut


@pytest.mark.parametrize("line,fields", [
    ("a,b,c,d,e,f", ["a", "b", "c", "d", "e", "f"]),
    ("a,b,,,,", ["a", "b"]),
    (",,,", []),
    ("", []),
])
def test_split_fields_drops_trailing_empties(spark, line, fields):
    assert one(spark, split_fields, line) == fields


def test_csv_field_count_ignores_quoted_commas(spark):
    assert one(spark, csv_field_count, 'a,"x,,,,,y",c') == 3
    assert one(spark, csv_field_count, 'a,"q""uo,te",c') == 3
    assert one(spark, csv_field_count, 'a,"open,b,c') == 2


def test_sparse_lines_and_columns(spark):
    # the six hand-made lines: line-mode counts split fields, column mode counts parsed columns
    lines = ["a,b,c,d,e,f", "a,,,,e,f", "a,,,,,f", "a,NULL,NULL,,NULL,f", "a,b,,,,", 'a,"x,,,,,y",c,d,e,f']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    kept_lines = (df.select("line", split_fields("line").alias("f"))
                  .where(F.size(F.filter("f", lambda x: x.isin("", "NULL"))) <= 3)
                  .select("line").collect())
    assert [r["line"] for r in kept_lines] == ["a,b,c,d,e,f", "a,,,,e,f", "a,b,,,,"]
    parsed = df.select(F.from_csv("line", ", ".join(f"c{i} string" for i in range(6)),
                                  {"escape": '"'}).alias("p")).select("p.*")
    kept = drop_sparse_rows(nullify_tokens(parsed, parsed.columns), 3, tokens=())
    assert kept.count() == 3


def test_rename_columns_fails_on_collision(spark):
    df = spark.createDataFrame([("x", "y")], "a string, b string")
    with pytest.raises(ValueError):
        rename_columns(df, {"a": "Same name", "b": "same Name"})
    assert rename_columns(df, {"a": "The star"}).columns == ["star", "b"]


def test_impute_mean_uses_global_mean(spark):
    rows = [("A", "bachelor", "meals", "23k-89k"), ("A", "bachelor", None, "10k-15k"),
            ("B", "master", "bonus", "20k-30k"), (None, None, "meals", "8k"),
            ("B", "bachelor", "bonus", None), ("B", None, "bonus", "5k-6k")]
    df = spark.createDataFrame(rows, "location string, education string, benefits string, salary string")
    mid = df.select("education", range_midpoint("salary").alias("m"))
    filled = impute_mean(mid, "m")
    assert filled.agg(F.avg("m")).first()[0] == pytest.approx(21400.0)
    by_group = {r["e"]: r["s"] for r in filled.groupBy(F.coalesce("education", F.lit("none")).alias("e"))
                .agg(truncate_decimals(F.avg("m"), 2).alias("s")).collect()}
    assert by_group == {"bachelor": 29966.66, "master": 25000.0, "none": 6750.0}
    assert df.na.drop(subset=["location", "education", "benefits"]).count() == 3


def test_removal_report_counts_in_one_pass(spark):
    df = spark.range(10)
    report = removal_report(df, [("even", F.col("id") % 2 == 0), ("small", F.col("id") < 3)],
                            chained=True).collect()
    assert [tuple(r) for r in report] == [("even", 10, 5, 5), ("small", 5, 2, 3)]


def test_number_rows_is_consecutive_and_ordered(spark):
    df = spark.range(0, 5000, numPartitions=7).select((F.col("id") * 7919 % 5000).alias("k"))
    numbered = number_rows(df, ["k"], num_partitions=5)
    rows = numbered.orderBy("row_number").collect()
    assert [r["row_number"] for r in rows] == list(range(1, 5001))
    assert [r["k"] for r in rows] == sorted(r["k"] for r in rows)


def test_partition_distinct_count_and_first(spark):
    df = spark.createDataFrame([("P", "C", "h1", 1), ("P", "C", "h1", 2), ("P", "C", "h2", 3),
                                ("P", "D", None, 4)], "p string, c string, h string, seq int")
    counts = {(r["c"], r["seq"]): r["partition_distinct"]
              for r in partition_distinct_count(df, ["p", "c"], "h").collect()}
    assert counts == {("C", 1): 2, ("C", 2): 2, ("C", 3): 2, ("D", 4): 0}
    first = {r["c"]: r["h"] for r in first_per_group(df, ["p", "c"], "h", "seq").collect()}
    assert first == {"C": "h1", "D": None}
    assert count_rows(df).first()["count"] == 4
    assert [r["seq"] for r in top_k(df, 2, [F.col("seq").desc()]).collect()] == [4, 3]


def test_missing_count_treats_tokens_exactly(spark):
    df = spark.createDataFrame([Row(a="NULL", b="null", c=None, d="")],
                               "a string, b string, c string, d string")
    assert df.select(missing_count(["a", "b", "c", "d"], ("NULL", "")).alias("n")).first()["n"] == 3


def test_capacity_and_refusal_reports_on_hand_rows(spark):
    from tessera.plans.hotels import capacity_report, refusal_report

    rows = [("1", "H1", "P1", "C1", "100", "7.90%"), ("2", "H1", "P1", "C1", "50", "7.90%"),
            ("3", "H2", "P1", "C1", "NULL", "8.10%"), ("4", "H3", "P1", "C2", "12", "0.10%"),
            ("5", "H4", "P1", "C2", "13", "0.10%"), ("6", "H5", "P2", "C3", "30", "0%"),
            ("7", "H6", "P3", "C4", None, "0.10%"), ("8", "H7", "P3", "C5", "5", "0.70%")]
    df = spark.createDataFrame(rows, "seq string, hotel string, province string, city string, "
                                     "rooms string, city_refusal_rate string")
    assert [tuple(r) for r in capacity_report(df).collect()] == [
        ("P1", "C1", 2, 150), ("P2", "C3", 1, 30), ("P1", "C2", 2, 25), ("P3", "C5", 1, 5)]
    assert [tuple(r) for r in capacity_report(df, distinct_hotels=True).collect()][0] == ("P1", "C1", 1, 150)
    assert [tuple(r) for r in refusal_report(df).collect()] == [("P2", None), ("P3", 0.8), ("P1", 16.1)]
    assert [tuple(r) for r in refusal_report(df, first_rate_only=True).collect()] == [
        ("P2", None), ("P3", 0.8), ("P1", 8.0)]


def test_sparse_line_report_on_hand_lines(spark):
    from tessera.operators import sparse_line_report

    lines = ["a,b,c,d,e,f", "a,,,,e,f", "a,,,,,f", "a,NULL,NULL,,NULL,f", "a,b,,,,", 'a,"x,,,,,y",c,d,e,f']
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    report = sparse_line_report(df, tokens=("", "NULL")).collect()
    assert [tuple(r) for r in report] == [("sparse_lines", 6, 3, 3)]


def test_field_count_of_very_long_quoted_fields(spark):
    lines = ['a,"' + "x," * 500_000 + '",b', 'a,"say ""hi, you""",b', 'a,"open, to the end', "a\r\r"]
    df = spark.createDataFrame([(x,) for x in lines], "line string")
    assert [r[0] for r in df.select(text.csv_field_count("line")).collect()] == [3, 3, 2, 1]
    assert df.select(text.strip_cr("line")).collect()[3][0] == "a\r"
