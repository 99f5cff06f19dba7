"""Job-posting jobs: cleaning checks, salary midpoints and reports over scraped postings.

Inputs are raw postings as scraped (``job_posts``): every text column may be NULL, empty or
padded; ``salary`` is free text such as ``24k-39k``, ``1.5万-2万`` or ``面议``; a posting crawled
again repeats its ``post_id``. Every job takes ``(spark, data_dir)`` and returns a DataFrame;
jobs that also write files put them under the session's checkpoint folder.
"""

from __future__ import annotations

import re

import numpy as np
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from tessera.functions.numbers import digit_runs, range_midpoint, truncate_decimals
from tessera.functions.sql import register_sql_functions
from tessera.functions.text import city_of, trim_ws, utc_date
from tessera.operators.cleaning import missing_count, missing_profile
from tessera.sources.files import write_and_reload, write_csv
from tessera.sources.sql import run_sql
from tessera.sources.tables import JOB_COLUMNS, load_table
from tessera.sources.workspace import checkpoint_root, job_dir

NO_REQUIREMENT = "学历不限"  # the education group of postings that state none ("no requirement")
REQUIRED_COLUMNS = ["location", "education", "benefits"]

# Experience levels of the cross table: (text as posted, output column).
EXPERIENCE_LEVELS = [
    ("经验不限", "exp_any"),   # experience not required
    ("无经验", "exp_none"),    # no experience
    ("1年以下", "exp_lt1"),    # under one year
    ("1-3年", "exp_1_3"),
    ("3-5年", "exp_3_5"),
    ("5-10年", "exp_5_10"),
    ("10年以上", "exp_gt10"),  # over ten years
]


def postings(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "job_posts")


def education_group(c="education", trim: bool = False):
    e = trim_ws(c) if trim else F.col(c)
    return F.coalesce(e, F.lit(NO_REQUIREMENT))


def sparse_keep(max_missing: int = 3):
    """Keeps a posting with at most ``max_missing`` of its 12 columns NULL or empty text."""
    return missing_count(JOB_COLUMNS, ("",)) <= max_missing


def required_keep():
    """Keeps a posting whose location, education and benefits are all present (blank counts)."""
    cond = F.lit(True)
    for c in REQUIRED_COLUMNS:
        cond = cond & F.col(c).isNotNull()
    return cond


def latest_crawl_by_salary(df: DataFrame) -> DataFrame:
    """One row per ``post_id``: its latest crawl; among ties the smallest salary text, NULL last.

    Only the columns of ``df`` are read and carried along; further ties go to the smallest row.

    A single ``min`` over a struct whose leading fields encode that order, so the choice is an
    ordinary aggregate with a partial step before the shuffle.
    """
    best = F.min(F.struct(
        (-F.unix_micros("crawled_at")).alias("_t"),
        F.col("salary").isNull().alias("_null_salary"),
        F.col("salary").alias("_salary"),
        F.struct(*df.columns).alias("row")))
    return df.groupBy("post_id").agg(best.alias("_best")).select("_best.row.*")


# ---------------------------------------------------------------------------------------------

REPORT_SCHEMA = "rule STRING, rows_in BIGINT, rows_out BIGINT, removed BIGINT"


def clean_job_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Runs the two independent cleaning checks on the raw postings in one pass.

    Rule ``sparse`` keeps rows with at most 3 of the 12 columns NULL or empty; rule ``required``
    keeps rows with location, education and benefits present. The rows kept by ``required`` are
    written as a header CSV folder under ``required`` (replaced); while they are written, the
    rows each rule keeps are counted, and the removal report is stored under ``report`` and
    returned from there.
    """
    root = out_dir or job_dir(spark, "clean_job_posts", data_dir)
    df = postings(spark, data_dir)
    observation = Observation("job_cleaning")
    observed = df.observe(observation, F.count(F.lit(1)).alias("rows"),
                          F.count_if(sparse_keep()).alias("sparse"),
                          F.count_if(required_keep()).alias("required"))
    write_csv(observed.where(required_keep()), f"{root}/required")
    counts = observation.get
    rows = [(rule, counts["rows"], counts[rule], counts["rows"] - counts[rule])
            for rule in ("sparse", "required")]
    (spark.createDataFrame(rows, REPORT_SCHEMA).coalesce(1)
     .write.mode("overwrite").json(f"{root}/report"))
    return spark.read.schema(REPORT_SCHEMA).json(f"{root}/report")


def top_education(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """The ``k`` most frequent education requirements over all uncleaned postings."""
    return education_ranking(postings(spark, data_dir), k)


def education_ranking(df: DataFrame, k: int = 3) -> DataFrame:
    counts = df.groupBy(education_group().alias("education")).agg(F.count(F.lit(1)).alias("count"))
    return counts.orderBy(F.col("count").desc(), F.col("education").asc()).limit(k)


def salary_by_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean monthly salary midpoint per education, missing ones imputed with the global mean.

    Averages are cut toward zero to two decimals. The global mean is a scalar subquery over the
    same input (its own scan of the salary column), so the plan stays lazy and nothing is
    collected.
    """
    return education_salaries(postings(spark, data_dir))


def education_salaries(posts: DataFrame) -> DataFrame:
    df = posts.select(
        education_group().alias("education"), range_midpoint("salary").alias("mid"))
    mean = df.select(F.avg("mid")).scalar()
    filled = df.withColumn("mid", F.coalesce(F.col("mid"), mean))
    return filled.groupBy("education").agg(truncate_decimals(F.avg("mid"), 2).alias("avg_salary"))


def posting_salary_midpoint(spark: SparkSession, data_dir: str) -> DataFrame:
    """For every posting row: the digit runs in its salary and the midpoint they give."""
    df = postings(spark, data_dir)
    return df.select("post_id", "crawled_at", "salary",
                     digit_runs("salary").alias("numbers"),
                     range_midpoint("salary").alias("midpoint"))


def global_salary_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean midpoint over postings that have one, with counts of rows with and without one."""
    mid = range_midpoint("salary")
    return postings(spark, data_dir).agg(
        F.avg(mid).alias("mean_salary"),
        F.count(mid).alias("with_salary"),
        F.count_if(mid.isNull()).alias("without_salary"))


def dedupe_job_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """One row per posting: its latest crawl, plus ``crawls``, how often it was crawled.

    Ties on the crawl time take the row smallest in column order (NULL first). The result is
    written as a parquet table (replaced) and returned from there.
    """
    df = postings(spark, data_dir)
    order_fields = [(-F.unix_micros("crawled_at")).alias("_t")] + [
        F.col(c) for c in JOB_COLUMNS if c not in ("post_id", "crawled_at")]
    best = F.min(F.struct(*order_fields, F.col("crawled_at").alias("_crawled_at")))
    deduped = df.groupBy("post_id").agg(best.alias("_b"), F.count(F.lit(1)).alias("crawls"))
    result = deduped.select(
        "post_id", *[F.col(f"_b.{c}").alias(c) for c in JOB_COLUMNS if c not in ("post_id", "crawled_at")],
        F.col("_b._crawled_at").alias("crawled_at"), "crawls")
    out = out_dir or job_dir(spark, "dedupe_job_posts", data_dir) + "/table"
    return write_and_reload(spark, result, out)


def salary_by_city_education(spark: SparkSession, data_dir: str) -> DataFrame:
    """Posting counts and mean salary midpoint per city and education (no imputation)."""
    df = postings(spark, data_dir).select(
        city_of("location", keep_empty_city=True).alias("city"),
        education_group(trim=True).alias("education"),
        range_midpoint("salary").alias("mid"))
    return (df.where(F.col("city").isNotNull())
            .groupBy("city", "education")
            .agg(F.count(F.lit(1)).alias("postings"), F.count("mid").alias("with_salary"),
                 F.avg("mid").alias("avg_salary")))


def top_companies_per_city(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """In each city, the ``k`` companies with the most distinct postings.

    The per-city ranking filters ``row_number() <= k``, which Spark turns into a group limit
    applied before the shuffle as well, so no task sees all companies of a big city.
    """
    df = postings(spark, data_dir).select(city_of("location").alias("city"), "company", "post_id")
    counts = (df.where(F.col("city").isNotNull())
              .groupBy("city", "company").agg(F.count_distinct("post_id").alias("postings")))
    w = Window.partitionBy("city").orderBy(F.col("postings").desc(), F.col("company").asc())
    ranked = counts.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)
    return ranked.select("city", "rank", "company", "postings")


def benefit_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many distinct postings and rows offer each benefit item.

    Items are split at ',', '，' and white space; a row listing an item twice counts once.
    """
    df = postings(spark, data_dir).select("post_id", "benefits")
    items = F.array_distinct(F.filter(F.split(F.col("benefits"), r"(?U)[,，\s]+"), lambda x: x != ""))
    exploded = df.select("post_id", F.explode(items).alias("benefit"))
    return exploded.groupBy("benefit").agg(
        F.count_distinct("post_id").alias("postings"), F.count(F.lit(1)).alias("rows"))


def approx_salary_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate quartiles of the salary midpoint per education (rank error below 1%).

    ``percentile_approx`` keeps a fixed-size sketch per group, merged across tasks, and returns
    values that occur in the data.
    """
    df = postings(spark, data_dir).select(
        education_group().alias("education"), range_midpoint("salary").alias("mid"))
    q = F.percentile_approx("mid", [0.25, 0.5, 0.75], 10000)
    return (df.where(F.col("mid").isNotNull()).groupBy("education")
            .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("education", "n", F.col("_q")[0].alias("q25"), F.col("_q")[1].alias("q50"),
                    F.col("_q")[2].alias("q75")))


def approx_distinct_companies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and an approximate distinct count of companies per city (HyperLogLog++, 1% RSD)."""
    df = postings(spark, data_dir).select(city_of("location").alias("city"), "company")
    return (df.where(F.col("city").isNotNull()).groupBy("city")
            .agg(F.count(F.lit(1)).alias("postings"),
                 F.approx_count_distinct("company", 0.01).alias("companies")))


CHECKS = [
    ("sparse", lambda: ~sparse_keep()),
    ("missing_required", lambda: ~required_keep()),
    ("blank_location", lambda: F.col("location").isNotNull() & (trim_ws("location") == "")),
    ("no_salary_number", lambda: F.col("salary").isNull() | ~F.col("salary").rlike("[0-9]")),
]


def failed_checks():
    """Names of the cleaning checks a posting fails, in check order."""
    return F.filter(F.array(*[F.when(cond(), F.lit(name)) for name, cond in CHECKS]),
                    lambda x: x.isNotNull())


def validate_job_posts(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Lists every cleaning check each raw posting row fails.

    One pass writes every row, whole, under ``rows`` split by outcome: failing rows (with the
    names of the checks they fail) into the ``outcome=quarantine`` folder and passing rows into
    the ``outcome=clean`` table. The result has one row per failing input row.
    """
    root = out_dir or job_dir(spark, "validate_job_posts", data_dir)
    checked = postings(spark, data_dir).withColumn("failed", failed_checks())
    outcome = F.when(F.size("failed") > 0, "quarantine").otherwise("clean")
    checked.withColumn("outcome", outcome).write.mode("overwrite").partitionBy("outcome").parquet(
        f"{root}/rows")
    quarantined = spark.read.parquet(f"{root}/rows").where(F.col("outcome") == "quarantine")
    return quarantined.select("post_id", "crawled_at", "failed")


def company_salary_ranking(spark: SparkSession, data_dir: str, k: int = 10,
                           min_postings: int = 20) -> DataFrame:
    """The ``k`` companies with the highest mean salary midpoint among companies with at least
    ``min_postings`` distinct postings stating a salary (latest crawl of each posting)."""
    stated = postings(spark, data_dir).select("post_id", "company", "salary", "crawled_at")
    latest = latest_crawl_by_salary(stated)
    per_company = (latest.select("company", range_midpoint("salary").alias("mid"))
                   .where(F.col("mid").isNotNull())
                   .groupBy("company")
                   .agg(F.count(F.lit(1)).alias("postings"), F.avg("mid").alias("avg_salary"))
                   .where(F.col("postings") >= min_postings))
    top = per_company.orderBy(F.col("avg_salary").desc(), F.col("company").asc()).limit(k)
    w = Window.orderBy(F.col("avg_salary").desc(), F.col("company").asc())
    return top.select(F.row_number().over(w).alias("rank"), "company", "postings", "avg_salary")


def impute_posting_salaries(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Every posting row with a salary value: its midpoint, else the global mean midpoint.

    Written as a parquet table for the salary reports and returned from there.
    """
    df = postings(spark, data_dir).select(
        "post_id", "crawled_at", education_group().alias("education_group"),
        range_midpoint("salary").alias("mid"))
    mean = df.select(F.avg("mid")).scalar()
    result = df.select("post_id", "crawled_at", "education_group",
                       F.coalesce(F.col("mid"), mean).alias("salary_value"),
                       F.col("mid").isNull().alias("imputed"))
    out = out_dir or job_dir(spark, "impute_posting_salaries", data_dir) + "/table"
    return write_and_reload(spark, result, out)


def education_experience_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct postings per education (rows) and experience level (columns), plus a total."""
    exp = trim_ws("experience")
    level = F.lit("exp_other")
    for text, name in reversed(EXPERIENCE_LEVELS):
        level = F.when(exp == text, F.lit(name)).otherwise(level)
    df = postings(spark, data_dir).select(
        education_group(trim=True).alias("education"), level.alias("level"), "post_id")
    per_post = (df.groupBy("education", "post_id")
                .agg(*[F.max(F.col("level") == name).alias(name)
                       for name in [n for _, n in EXPERIENCE_LEVELS] + ["exp_other"]]))
    names = [n for _, n in EXPERIENCE_LEVELS] + ["exp_other"]
    return per_post.groupBy("education").agg(
        *[F.count_if(F.col(n)).alias(n) for n in names], F.count(F.lit(1)).alias("total"))


def posting_missing_by_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each of the 12 posting columns: rows with NULL, rows with empty text, rows with
    white-space-only text, and all rows — what the sparse and required-column checks act on."""
    return missing_profile(postings(spark, data_dir), JOB_COLUMNS, {
        "nulls": lambda c: c.isNull(),
        "empties": lambda c: c == "",
        "blanks": lambda c: (c != "") & (F.regexp_replace(c, r"(?U)\s", "") == ""),
    })


def salary_by_experience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and salary midpoints per required experience level (trimmed; NULL and other
    text grouped as 'exp_other'): rows, rows with a midpoint, mean midpoint, and the mean cut
    toward zero to two decimals, the experience counterpart of the education report."""
    exp = trim_ws("experience")
    level = F.lit("exp_other")
    for text, name in reversed(EXPERIENCE_LEVELS):
        level = F.when(exp == text, F.lit(name)).otherwise(level)
    df = postings(spark, data_dir).select(level.alias("level"), range_midpoint("salary").alias("mid"))
    return df.groupBy("level").agg(
        F.count(F.lit(1)).alias("postings"), F.count("mid").alias("with_salary"),
        truncate_decimals(F.avg("mid"), 2).alias("avg_salary"))


SALARY_BY_COMPANY_SIZE = """
    SELECT company_size, count(*) AS postings, count(mid) AS with_salary,
           avg(mid) AS avg_salary, max(mid) AS top_salary
    FROM (SELECT nullif(trim(company_size), '') AS company_size, sql_range_midpoint(salary) AS mid
          FROM sized_postings)
    GROUP BY company_size
"""


def salary_by_company_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings, postings with a salary midpoint, and the mean and highest midpoint for each
    company size as posted; postings without a size form the NULL group."""
    register_sql_functions(spark)
    return run_sql(spark, SALARY_BY_COMPANY_SIZE, sized_postings=postings(spark, data_dir))


CONTENT_COLUMNS = [c for c in JOB_COLUMNS if c not in ("post_id", "crawled_at")]


def posting_history(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Each posting's history: one row per period in which its crawls show the same content.

    ``changed`` names the columns that differ from the period before. Of rows that contradict each other
    at one crawl time, the smallest content counts. Content that returns after a change is a
    new period. The history is written as a parquet table (replaced) and returned from there.
    """
    content = F.struct(*CONTENT_COLUMNS)
    crawls = postings(spark, data_dir).groupBy("post_id", "crawled_at").agg(F.min(content).alias("now"))
    in_time = Window.partitionBy("post_id").orderBy("crawled_at")
    compared = crawls.withColumn("before", F.lag("now").over(in_time))
    differs = [F.when(~F.col(f"now.{c}").eqNullSafe(F.col(f"before.{c}")), F.lit(c)) for c in CONTENT_COLUMNS]
    first = F.col("before").isNull()
    changed = F.when(first, F.array().cast("array<string>")).otherwise(F.array_compact(F.array(*differs)))
    flagged = compared.select("post_id", "crawled_at", "now", changed.alias("changed"), first.alias("first"))
    version = F.count_if(F.col("first") | (F.size("changed") > 0)).over(in_time).cast("int")
    periods = flagged.withColumn("version", version).groupBy("post_id", "version").agg(
        F.min("crawled_at").alias("valid_from"), F.count(F.lit(1)).alias("crawls"),
        F.min_by("changed", "crawled_at").alias("changed"), F.min_by("now", "crawled_at").alias("now"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("post_id").orderBy("version"))
    history = periods.select("post_id", "version", "valid_from", valid_to.alias("valid_to"), "crawls", "changed", "now.*")
    return write_and_reload(spark, history, out_dir or job_dir(spark, "posting_history", data_dir) + "/history")


def monthly_salary_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Postings and mean salary midpoint per city and UTC month, without gaps.

    ``growth`` compares with the month before, ``avg_3_months`` is the mean over all postings of
    three months. Months without postings appear between a city's first and last month.
    """
    month = F.trunc(utc_date("crawled_at"), "month")
    mids = postings(spark, data_dir).select(city_of("location").alias("city"), month.alias("month"), range_midpoint("salary").alias("mid"))
    sums = mids.where("city is not null and mid is not null").groupBy("city", "month").agg(
        F.count(F.lit(1)).alias("postings"), F.sum("mid").alias("total"))
    span = F.sequence(F.min("month"), F.max("month"), F.expr("interval 1 month"))
    calendar = sums.groupBy("city").agg(span.alias("months")).select("city", F.explode("months").alias("month"))
    filled = calendar.join(sums, ["city", "month"], "left")
    in_time = Window.partitionBy("city").orderBy("month")
    quarter = in_time.rowsBetween(-2, 0)
    average = F.col("total") / F.col("postings")
    return filled.select(
        "city", "month", F.coalesce("postings", F.lit(0)).alias("postings"), average.alias("avg_salary"),
        F.try_divide(average, F.lag(average).over(in_time)).alias("growth"),
        F.try_divide(F.sum("total").over(quarter), F.sum("postings").over(quarter)).alias("avg_3_months"))


SKILLS = ("Java", "Spark", "Hadoop", "MySQL", "SQL", "Spring Boot", "Python")

# One scan: every posting counts for '' (all postings) and for each skill that it asks for. Postings
# that do not ask for a skill are all postings less those that do.
SKILL_SALARIES = """
    WITH asked AS (
        SELECT post_id, sql_range_midpoint(salary) AS mid, explode(array_compact(array('', {asks}))) AS skill
        FROM skill_postings),
    sums AS (
        SELECT skill, count(DISTINCT post_id) AS postings, count(mid) AS with_salary, sum(mid) AS total
        FROM asked GROUP BY skill),
    listed AS (
        SELECT skill, coalesce(postings, 0) AS postings, coalesce(with_salary, 0) AS with_salary, total,
               max(CASE WHEN skill = '' THEN with_salary END) OVER () AS all_with_salary,
               max(CASE WHEN skill = '' THEN total END) OVER () AS all_total
        FROM (SELECT explode(array('', {names})) AS skill) LEFT JOIN sums USING (skill))
    SELECT skill, postings, with_salary, try_divide(total, with_salary) AS avg_salary,
           try_divide(try_divide(total, with_salary),
                      try_divide(all_total - total, all_with_salary - with_salary)) AS ratio
    FROM listed WHERE skill <> ''
"""


def skill_salary_report(spark: SparkSession, data_dir: str, skills: tuple[str, ...] = SKILLS) -> DataFrame:
    """Per skill, the postings asking for it and their mean midpoint, also relative to all others.

    A skill is asked for where title or description have it as a word of its own: no ASCII letter or
    digit next to it, in any case.
    """
    def text(value: str) -> str:
        return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"

    asks = []
    for skill in skills:
        pattern = text(r"(?i)(?<![a-z0-9])" + re.escape(skill) + r"(?![a-z0-9])")
        asks.append(f"CASE WHEN title RLIKE {pattern} OR description RLIKE {pattern} THEN {text(skill)} END")
    register_sql_functions(spark)
    query = SKILL_SALARIES.format(asks=", ".join(asks), names=", ".join(map(text, skills)))
    return run_sql(spark, query, skill_postings=postings(spark, data_dir))


# One amount or two, each with a unit (the first may take the second's), then how often it is paid.
_AMOUNT = r"([0-9]+(?:\.[0-9]+)?)"
PAY = rf"^(?:{_AMOUNT}([kK万])?-)?{_AMOUNT}([kK万])(/年|·([0-9]+)薪)?\z"


def standardize_salaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every posting row with its salary as a yearly range, whatever units the text uses.

    ``k`` is a thousand and ``万`` ten thousand; amounts are monthly, paid 12 times or as often as
    ``·N薪`` says, unless ``/年`` marks yearly pay. Text in any other form has no range.
    """
    text = trim_ws("salary")

    def group(i: int):
        found = F.regexp_extract(text, PAY, i)
        return F.when(found != "", found)

    def yearly(amount, unit):
        factor = F.when(unit == "万", 10_000).otherwise(1000).cast("decimal(6,0)")
        times = F.when(group(5) == "/年", 1).otherwise(F.coalesce(group(6).try_cast("int"), F.lit(12))).cast("decimal(10,0)")
        return (amount.try_cast("decimal(18,6)") * factor * times).cast("double")

    high = yearly(group(3), group(4))
    low = F.coalesce(yearly(group(1), F.coalesce(group(2), group(4))), high)
    return postings(spark, data_dir).select("post_id", "crawled_at", "salary", F.least(low, high).alias("annual_min"), F.greatest(low, high).alias("annual_max"))


def benefit_combinations(spark: SparkSession, data_dir: str, percent: int = 1) -> DataFrame:
    """Sets of benefits that at least ``percent`` of the postings with benefits offer together.

    ``lift`` compares with how often they would meet by chance. The sets are found by Spark's parallel
    FP-growth, which brings only the frequent single items to the driver.
    """
    items = F.explode(F.filter(F.split("benefits", r"(?U)[,，\s]+"), lambda x: x != ""))
    offers = postings(spark, data_dir).select("post_id", items.alias("item")).groupBy("post_id").agg(F.collect_set("item").alias("items"))
    checkpoint_root(spark)
    offers = offers.checkpoint()
    total = offers.count()
    least = -(-total * percent // 100)  # a share would be rounded
    found = FPGrowth(itemsCol="items", minSupport=max(least - 0.5, 0) / max(total, 1)).fit(offers).freqItemsets
    single = found.where("size(items) = 1").select(F.col("items")[0].alias("item"), (F.col("freq") / total).alias("alone"))
    sets = found.where("size(items) > 1").select(F.array_join(F.array_sort("items"), ",").alias("benefits"), F.size("items").alias("items"), "freq", F.explode("items").alias("item"))
    return sets.join(single, "item").groupBy("benefits", "items").agg(
        F.first("freq").alias("postings"), (F.first("freq") / total).alias("share"),
        (F.first("freq") / total / F.product("alone")).alias("lift"))


def salary_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """What each education, experience, company size and city adds to the midpoint, the others equal.

    Least squares with a penalty of one on every squared effect. Spark counts how often two values meet; the
    driver solves for the effects, so its work depends on the number of different values only.
    """
    factors = {"education": trim_ws("education"), "experience": trim_ws("experience"), "company_size": trim_ws("company_size"),
               "city": F.substring_index(trim_ws("location"), "-", 1)}
    values = F.array(*(F.struct(F.lit(f).alias("factor"), F.coalesce(c, F.lit("")).alias("value")) for f, c in factors.items()))
    rows = postings(spark, data_dir).select(values.alias("levels"), range_midpoint("salary").alias("mid")).where("mid is not null")
    alike = rows.groupBy("levels").agg(F.count("*").alias("n"), F.sum("mid").alias("total"))
    checkpoint_root(spark)
    alike = alike.checkpoint()
    sums = alike.select(F.explode("levels").alias("level"), "n", "total").groupBy("level").agg(F.sum("n").alias("n"), F.sum("total").alias("total")).collect()
    pairs = alike.select(F.explode("levels").alias("a"), "levels", "n").select("a", F.explode("levels").alias("b"), "n").groupBy("a", "b").agg(F.sum("n").alias("n")).collect()
    place = {tuple(r["level"]): i + 1 for i, r in enumerate(sums)}
    counts, totals = np.eye(len(sums) + 1), np.zeros(len(sums) + 1)
    for r in pairs:
        counts[place[tuple(r["a"])], place[tuple(r["b"])]] += r["n"]
    for i, r in enumerate(sums):
        counts[0, i + 1] = counts[i + 1, 0] = r["n"]
        totals[i + 1] = r["total"]
    postings_all = sum(r["n"] for r in sums) // len(factors)
    counts[0, 0], totals[0] = postings_all, totals.sum() / len(factors)
    found = [] if not sums else np.linalg.solve(counts, totals).tolist()
    out = [("base", "", postings_all, found[0])] if found else []
    out += [(*r["level"], r["n"], effect) for r, effect in zip(sums, found[1:], strict=True)]
    return spark.createDataFrame(out, "factor string, value string, postings bigint, effect double")
