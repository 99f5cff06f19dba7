"""Hotel export reports: capacity, refusal rates, typing, audits and quality checks.

Input is the hotel export already split into 26 text columns (``hotel_stats``). Missing values
are SQL NULL or the text ``NULL``; numbers are text and sometimes junk; rows repeated exactly
share their ``seq``. Reports on *cleaned* rows first apply the hotel cleaning rule: at most 3 of
the 26 fields missing, and star, reviews and score present.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import (
    decimal_number,
    parse_rate,
    percent_number,
    truncate_decimals,
    whole_number,
)
from tessera.functions.text import trim_ws
from tessera.operators.aggregates import number_rows, with_group_totals
from tessera.operators.cleaning import is_missing, missing_count, missing_profile
from tessera.sources.catalog import save_table
from tessera.sources.files import write_csv
from tessera.sources.sql import run_sql
from tessera.sources.tables import HOTEL_COLUMNS, load_table
from tessera.sources.workspace import job_dir

MISSING = ("NULL",)
REQUIRED = ["star", "reviews", "score"]
FLAG_TRUE, FLAG_FALSE = "是", "否"  # the export's yes / no


def hotel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "hotel_stats")


def cleaning_keep(max_missing: int = 3):
    """The hotel cleaning rule as one predicate: at most ``max_missing`` of the 26 fields NULL or
    'NULL', and star, reviews and score each present."""
    cond = missing_count(HOTEL_COLUMNS, MISSING) <= max_missing
    for c in REQUIRED:
        cond = cond & ~is_missing(c, MISSING)
    return cond


def clean_hotels(df: DataFrame) -> DataFrame:
    return df.where(cleaning_keep())


def one_per_seq(df: DataFrame) -> DataFrame:
    """Collapses repeated export rows (rows sharing ``seq`` are copies) to one each."""
    return df.dropDuplicates(["seq"])


def _capacity(df: DataFrame, distinct_hotels: bool) -> DataFrame:
    rows = df.where(~is_missing("rooms", MISSING))
    hotel_num = F.count_distinct("hotel") if distinct_hotels else F.count(F.lit(1))
    return rows.groupBy("province", "city").agg(
        hotel_num.alias("hotel_num"), F.sum(whole_number("rooms")).alias("room_num"))


def capacity_report(cleaned: DataFrame, k: int = 10, distinct_hotels: bool = False,
                    ascending: bool = False) -> DataFrame:
    """Hotel rows (or distinct names) and rooms per city; the ``k`` cities with the most rooms
    (NULL last), or with ``ascending`` the fewest (NULL first). Ties by province, city."""
    per_city = _capacity(cleaned, distinct_hotels)
    rooms = F.col("room_num").asc_nulls_first() if ascending else F.col("room_num").desc_nulls_last()
    return per_city.orderBy(rooms, F.col("province").asc(), F.col("city").asc()).limit(k)


def refusal_report(cleaned: DataFrame, k: int = 10, first_rate_only: bool = False) -> DataFrame:
    """Per province, the sum of its cities' refusal rates cut to six decimals; the ``k`` lowest
    (NULL first, ties by province).

    By default every distinct rate quoted in a city counts once; with ``first_rate_only`` each
    city contributes the rate of its first row by export number. Rates are summed as exact
    decimals, so the result does not depend on the order of addition.
    """
    if first_rate_only:
        seq_num = whole_number("seq")
        order = F.struct(seq_num.isNull().alias("_n"), seq_num.alias("_v"), F.col("seq").alias("_s"))
        per_city = (cleaned.groupBy("province", "city")
                    .agg(F.min_by("city_refusal_rate", order).alias("_text"))
                    .select("province", parse_rate("_text", as_decimal=True).alias("rate")))
    else:
        per_city = (cleaned.select("province", "city",
                                   parse_rate("city_refusal_rate", as_decimal=True).alias("rate"))
                    .distinct())
    per_province = per_city.groupBy("province").agg(
        truncate_decimals(F.sum("rate"), 6, exact=True).alias("norate"))
    return per_province.orderBy(F.col("norate").asc_nulls_first(), F.col("province").asc()).limit(k)


# ---------------------------------------------------------------------------------------------

def city_capacity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Hotel rows and total rooms per city among cleaned rows with a room count; top 10."""
    return capacity_report(clean_hotels(hotel_stats(spark, data_dir)))


def city_capacity_distinct(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`city_capacity`, counting distinct hotel names while summing rooms over all rows."""
    return capacity_report(clean_hotels(hotel_stats(spark, data_dir)), distinct_hotels=True)


def bottom_cities_by_rooms(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten cleaned cities with the fewest rooms, missing totals first."""
    return capacity_report(clean_hotels(hotel_stats(spark, data_dir)), ascending=True)


def province_refusal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum of the distinct city refusal rates per province; the ten lowest."""
    return refusal_report(clean_hotels(hotel_stats(spark, data_dir)))


def province_refusal_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """As :func:`province_refusal`, one rate per city from its first row by export number."""
    return refusal_report(clean_hotels(hotel_stats(spark, data_dir)), first_rate_only=True)


TEXT_COLUMNS = ["hotel", "country", "province", "city", "business_district", "star", "department"]
INT_COLUMNS = ["rooms", "photos", "reviews"]
COUNT_COLUMNS = [
    "city_avg_stayed_nights", "total_orders", "total_nights", "stayed_orders", "stayed_nights",
    "direct_orders", "direct_nights", "direct_stayed_orders", "direct_stayed_nights",
    "direct_refusals", "city_direct_orders",
]


def typed_hotel_columns():
    """The 26 export columns with types: markers to NULL, counts to integers, score and rates to
    numbers, the yes/no flag to a boolean."""
    typed = {"seq": whole_number("seq", "bigint")}
    for c in TEXT_COLUMNS:
        typed[c] = F.when(~is_missing(c, MISSING), F.col(c))
    for c in INT_COLUMNS:
        typed[c] = whole_number(c, "int")
    for c in COUNT_COLUMNS:
        typed[c] = whole_number(c, "bigint")
    typed["score"] = decimal_number("score")
    typed["direct_refusal_rate"] = parse_rate("direct_refusal_rate")
    typed["city_refusal_rate"] = parse_rate("city_refusal_rate")
    flag = F.col("refusal_at_most_city_avg")
    typed["refusal_at_most_city_avg"] = (F.when(flag == FLAG_TRUE, True)
                                         .when(flag == FLAG_FALSE, False))
    return [typed[c].alias(c) for c in HOTEL_COLUMNS]


def typed_hotel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every export row with typed values, repeats included."""
    return hotel_stats(spark, data_dir).select(*typed_hotel_columns())


def annotate_city_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each row with a room count, annotated with its city's rows, rooms and distinct hotels.

    The city totals are one aggregation joined back to the rows, not a window, so a big city is
    combined partially before the shuffle.
    """
    rows = (hotel_stats(spark, data_dir).where(~is_missing("rooms", MISSING))
            .select("seq", "province", "city", "hotel", "rooms"))
    return with_group_totals(rows, ["province", "city"], {
        "city_rows": F.count("hotel"),
        "city_rooms": F.sum(whole_number("rooms")),
        "city_hotels": F.count_distinct("hotel"),
    })


def hotel_listing_sorted(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """The whole export in one global order (province, city, hotel, rooms; NULL first; then
    numeric seq) with each row's position, written as one ordered set of CSV files.

    Positions are assigned without a single-task sort: the rows are range-partitioned on the full
    order, so the file parts written in partition order hold the global order.
    """
    df = hotel_stats(spark, data_dir).select("seq", "province", "city", "hotel", "rooms")
    seq_num = whole_number("seq")
    order = [F.col(c).asc_nulls_first() for c in ("province", "city", "hotel", "rooms")] + [
        seq_num.asc_nulls_last(), F.col("seq").asc_nulls_first()]
    positioned = number_rows(df, order, name="position").select(
        "position", "seq", "province", "city", "hotel", "rooms")
    out = out_dir or job_dir(spark, "hotel_listing_sorted", data_dir) + "/csv"
    write_csv(positioned.sortWithinPartitions("position"), out)
    return positioned


def refusal_flag_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose yes/no flag "hotel refusal rate at most the city's" is unparsable or
    contradicts the two rates (one row per distinct seq)."""
    df = one_per_seq(hotel_stats(spark, data_dir))
    hotel_rate = percent_number("direct_refusal_rate")
    city_rate = percent_number("city_refusal_rate")
    flag = (F.when(F.col("refusal_at_most_city_avg") == FLAG_TRUE, True)
            .when(F.col("refusal_at_most_city_avg") == FLAG_FALSE, False))
    audited = df.select("seq", hotel_rate.alias("hotel_rate"), city_rate.alias("city_rate"),
                        flag.alias("flag"))
    expected = F.col("hotel_rate") <= F.col("city_rate")
    status = (F.when(F.col("hotel_rate").isNull() | F.col("city_rate").isNull()
                     | F.col("flag").isNull(), "unparsable")
              .when(F.col("flag") != expected, "mismatch"))
    return audited.withColumn("status", status).where(F.col("status").isNotNull())


# Consistency rules between count columns: (name, smaller, larger). A rule with a NULL side holds.
CONSISTENCY_RULES = [
    ("stayed_orders_le_total", "stayed_orders", "total_orders"),
    ("stayed_nights_le_total", "stayed_nights", "total_nights"),
    ("direct_orders_le_total", "direct_orders", "total_orders"),
    ("direct_stayed_le_direct", "direct_stayed_orders", "direct_orders"),
    ("refusals_le_direct", "direct_refusals", "direct_orders"),
]


def broken_rules():
    """Names of the consistency rules a row breaks, in rule order."""
    checks = [F.when(whole_number(small) > whole_number(large), F.lit(name))
              for name, small, large in CONSISTENCY_RULES]
    checks.append(F.when(whole_number("rooms") < 0, F.lit("nonnegative_rooms")))
    return F.filter(F.array(*checks), lambda x: x.isNotNull())


def quarantine_inconsistent_hotels(spark: SparkSession, data_dir: str,
                                   out_dir: str | None = None) -> DataFrame:
    """Rows (one per seq) whose counts contradict each other, with every broken rule named.

    The broken rows, all columns, are written to a quarantine folder.
    """
    df = one_per_seq(hotel_stats(spark, data_dir)).withColumn("broken", broken_rules())
    broken = df.where(F.size("broken") > 0)
    out = out_dir or job_dir(spark, "quarantine_inconsistent_hotels", data_dir) + "/quarantine"
    broken.write.mode("overwrite").parquet(out)
    return spark.read.parquet(out).select("seq", "broken")


def province_room_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each city's share of its province's rooms (one row per seq, rooms a whole number >= 0),
    with the city's rank in its province by rooms."""
    df = one_per_seq(hotel_stats(spark, data_dir)).select(
        "province", "city", whole_number("rooms").alias("rooms")).where(F.col("rooms") >= 0)
    per_city = df.groupBy("province", "city").agg(F.sum("rooms").alias("city_rooms"))
    by_province = Window.partitionBy("province")
    ranked = Window.partitionBy("province").orderBy(F.col("city_rooms").desc(), F.col("city").asc())
    return per_city.select(
        "province", "city", "city_rooms",
        F.sum("city_rooms").over(by_province).alias("province_rooms"),
    ).select(
        "province", "city", "city_rooms", "province_rooms",
        F.when(F.col("province_rooms") != 0, F.col("city_rooms") / F.col("province_rooms"))
        .alias("share"),
        F.row_number().over(ranked).alias("rank_in_province"))


def duplicate_hotel_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export rows occurring more than once (all 26 columns equal, NULL equal to NULL)."""
    groups = hotel_stats(spark, data_dir).groupBy(*HOTEL_COLUMNS).agg(
        F.count(F.lit(1)).alias("copies"))
    return groups.where(F.col("copies") > 1).select("seq", "hotel", "province", "city", "copies")


def approx_distinct_hotels_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate distinct count of hotel names per city (HyperLogLog++, 1% RSD)."""
    return hotel_stats(spark, data_dir).groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("rows"), F.approx_count_distinct("hotel", 0.01).alias("hotels"))


def city_rate_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cities whose rows quote more than one city refusal rate (NULL counting as a value)."""
    df = hotel_stats(spark, data_dir).select(
        "province", "city", parse_rate("city_refusal_rate").alias("rate"))
    per_city = df.groupBy("province", "city").agg(
        F.count(F.lit(1)).alias("rows"),
        (F.count_distinct("rate") + F.max(F.col("rate").isNull()).cast("bigint")).alias("rates"),
        F.min("rate").alias("min_rate"), F.max("rate").alias("max_rate"))
    return per_city.where(F.col("rates") > 1)


def hotel_star_score_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per star level of cleaned rows: rows, mean score and review-weighted mean score."""
    df = clean_hotels(hotel_stats(spark, data_dir)).select(
        "star", decimal_number("score").alias("score"), whole_number("reviews").alias("reviews"))
    both = F.col("score").isNotNull() & F.col("reviews").isNotNull()
    weight_sum = F.sum(F.when(both, F.col("reviews")))
    return df.groupBy("star").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("score").alias("mean_score"),
        F.when(weight_sum != 0,
               F.sum(F.when(both, F.col("score") * F.col("reviews"))) / weight_sum)
        .alias("weighted_score"),
        F.coalesce(weight_sum, F.lit(0)).cast("bigint").alias("reviews_total"))


def publish_clean_hotels_table(spark: SparkSession, data_dir: str, namespace: str = "hotel_reports",
                               name: str = "clean_hotels", location: str | None = None) -> DataFrame:
    """Stores the cleaned export as the catalog table ``namespace.name`` (replacing an earlier
    version) and returns the table as read back from the catalog."""
    cleaned = clean_hotels(hotel_stats(spark, data_dir))
    root = job_dir(spark, "publish_clean_hotels_table", data_dir)
    qualified = save_table(spark, cleaned, namespace, name, location=location or f"{root}/table",
                           namespace_location=f"{root}/{namespace}.db")
    return spark.table(qualified)


def approx_room_quantiles_by_province(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate median and 90th percentile of room counts per province (one row per seq,
    rooms a whole number >= 0); rank error below 1%."""
    df = one_per_seq(hotel_stats(spark, data_dir)).select(
        "province", whole_number("rooms").alias("rooms")).where(F.col("rooms") >= 0)
    q = F.percentile_approx("rooms", [0.5, 0.9], 10000)
    return (df.groupBy("province").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("province", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90")))


def hotel_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 26 export columns: rows with SQL NULL, rows with the text 'NULL', rows
    with blank text, and all rows — the profile behind the sparse-row cleaning rule."""
    return missing_profile(hotel_stats(spark, data_dir), HOTEL_COLUMNS, {
        "nulls": lambda c: c.isNull(),
        "null_markers": lambda c: c == "NULL",
        "blanks": lambda c: F.regexp_replace(c, r"(?U)\s", "") == "",
    })


def hotel_rooms_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned hotel rows with a room count, per business department and star level: rows,
    distinct hotel names and total rooms (whole numbers only; NULL when none)."""
    rows = clean_hotels(hotel_stats(spark, data_dir)).where(~is_missing("rooms", MISSING))
    return rows.groupBy("department", "star").agg(
        F.count(F.lit(1)).alias("hotel_rows"), F.count_distinct("hotel").alias("hotels"),
        F.sum(whole_number("rooms")).alias("rooms"))


FUNNEL_COUNTS = ["total_orders", "stayed_orders", "direct_orders", "direct_refusals"]


def hotel_order_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Orders, stays, direct orders and refusals per city, per province and in all, with their rates.

    Rows count once per export number, and only if all four counts are digits. The three levels come
    from one pass; rates are those of the sums, NULL where the divisor is 0.
    """
    rows = one_per_seq(hotel_stats(spark, data_dir).select("seq", "province", "city", *FUNNEL_COUNTS))
    counts = {c: F.when(trim_ws(c).rlike(r"^[0-9]+\z"), trim_ws(c).try_cast("bigint")) for c in FUNNEL_COUNTS}
    valid = rows.withColumns(counts).na.drop(subset=FUNNEL_COUNTS)
    sums = valid.rollup("province", "city").agg(
        F.grouping_id().alias("id"), F.count(F.lit(1)).alias("hotels"), *(F.sum(c).alias(c) for c in FUNNEL_COUNTS))
    level = F.when(F.col("id") == 0, "city").when(F.col("id") == 1, "province").otherwise("all")
    rates = {"stay_rate": ("stayed_orders", "total_orders"), "direct_share": ("direct_orders", "total_orders"),
             "refusal_rate": ("direct_refusals", "direct_orders")}
    return sums.select(level.alias("level"), "province", "city", "hotels", *FUNNEL_COUNTS,
                       *(F.try_divide(F.col(a).cast("double"), F.col(b)).alias(name) for name, (a, b) in rates.items()))


TOP_REFUSING_HOTELS = """
    WITH counted AS (
        SELECT province, city, hotel, sum(refusals) AS refusals FROM hotel_refusals
        WHERE refusals IS NOT NULL GROUP BY province, city, hotel),
    ranked AS (
        SELECT *, CAST(row_number() OVER by_refusals AS INT) AS rank, sum(refusals) OVER by_refusals AS so_far,
               sum(refusals) OVER (PARTITION BY province, city) AS total
        FROM counted WHERE refusals > 0
        WINDOW by_refusals AS (PARTITION BY province, city ORDER BY refusals DESC, hotel
                               ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW))
    SELECT province, city, rank, hotel, refusals, so_far / total AS running_share
    FROM ranked WHERE 5 * (so_far - refusals) < 4 * total
"""


def top_refusing_hotels(spark: SparkSession, data_dir: str) -> DataFrame:
    """In each city, the fewest hotels that cause at least 80 % of its refused direct orders."""
    rows = one_per_seq(hotel_stats(spark, data_dir).select("seq", "province", "city", "hotel", "direct_refusals"))
    refusals = F.when(trim_ws("direct_refusals").rlike(r"^[0-9]+\z"), trim_ws("direct_refusals").try_cast("bigint"))
    return run_sql(spark, TOP_REFUSING_HOTELS, hotel_refusals=rows.withColumn("refusals", refusals))
