"""Raw job-posting exports: CSV lines whose records may span lines and whose column order differs.

``job_lines`` holds the lines of many files. Each file has its own header, which says where the columns
are; quoted descriptions may hold line breaks, and some records are broken.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions._col import with_evaluated
from tessera.functions.text import strip_cr
from tessera.operators.cleaning import sparse_line_report
from tessera.operators.records import assemble_records, field_text, record_fields, well_quoted
from tessera.plans.postings import education_ranking, education_salaries, required_keep
from tessera.sources.files import write_csv
from tessera.sources.tables import JOB_COLUMNS, load_table
from tessera.sources.workspace import job_dir

#: Header names of the exports and the columns they fill.
HEADERS = {
    "职位编号": "post_id", "职位名称": "title", "公司名称": "company", "公司地点": "location", "薪资": "salary",
    "学历要求": "education", "工作经验": "experience", "公司福利": "benefits", "公司规模": "company_size",
    "所属行业": "industry", "职位描述": "description", "抓取时间": "crawled_at",
}


def job_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    return load_table(spark, data_dir, "job_lines").withColumn("line", strip_cr("line"))


def job_line_sparse_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many lines of the posting exports, as exported, have more than three empty fields."""
    return sparse_line_report(job_lines(spark, data_dir))


def parse_job_exports(lines: DataFrame, block_lines: int = 4096) -> DataFrame:
    """Every record below the headers: ``file_name, line_no, record``, the posting's columns, ``ok``.

    ``ok`` is false for records with wrong quoting or without a whole-number ``post_id``. Columns that a
    file lacks are NULL.
    """
    records = assemble_records(lines, block_lines).where("record != ''")
    fields = with_evaluated(records, {"fields": record_fields("record")})
    first = fields.groupBy("file_name").agg(F.min_by("fields", "line_no").alias("names"), F.min("line_no").alias("header"))
    names = F.transform("names", field_text)
    places = first.select(F.col("file_name").alias("of"), "header", F.array(*(F.array_position(names, F.lit(h)) for h in HEADERS)).alias("places"))
    body = fields.join(places, F.col("file_name") == F.col("of")).where("line_no > header")
    texts = {c: field_text(F.get("fields", F.get("places", F.lit(i)).cast("int") - 1)) for i, c in enumerate(HEADERS.values())}
    parsed = body.select("file_name", "line_no", "record", F.forall("fields", well_quoted).alias("ok"), *(t.alias(c) for c, t in texts.items()))
    post_id = F.when(F.col("post_id").rlike("^[+-]?[0-9]+$"), F.col("post_id").try_cast("bigint"))
    crawled_at = F.concat("crawled_at", F.lit("Z")).try_cast("timestamp")  # written in UTC
    typed = parsed.withColumns({"post_id": post_id, "crawled_at": crawled_at})
    return typed.withColumn("ok", F.col("ok") & F.col("post_id").isNotNull())


def load_job_exports(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Loads the postings of all export files into one table and sets malformed records aside.

    One write puts every record below ``records``, postings into ``outcome=loaded`` and malformed
    ones, as written, into ``outcome=quarantine``. ``report`` then gets the number of both for each file.
    """
    root = out_dir or job_dir(spark, "load_job_exports", data_dir)
    parsed = parse_job_exports(job_lines(spark, data_dir))
    record = F.when(~F.col("ok"), F.col("record"))
    kept = parsed.select("file_name", "line_no", *JOB_COLUMNS, record.alias("record"), F.when(F.col("ok"), "loaded").otherwise("quarantine").alias("outcome"))
    kept.write.mode("overwrite").partitionBy("outcome").parquet(f"{root}/records")
    records = spark.read.schema(kept.schema).parquet(f"{root}/records")
    report = records.groupBy("file_name").agg(F.count_if(F.col("outcome") == "loaded").alias("loaded"), F.count_if(F.col("outcome") != "loaded").alias("malformed"))
    report.write.mode("overwrite").parquet(f"{root}/report")
    return records.where(F.col("outcome") == "loaded").drop("outcome", "record")


def posting_report_chain(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """From the raw exports to the reports: ``report, education, postings, avg_salary``.

    Counts sparse lines, loads the exports, writes the postings that have location, education and benefits
    as CSV, and stores the education ranking and the salary report of these. The sparse lines are
    returned as the ``postings`` of report ``sparse_lines``.
    """
    root = out_dir or job_dir(spark, "posting_report_chain", data_dir)
    loaded = load_job_exports(spark, data_dir, out_dir=f"{root}/loaded")
    write_csv(loaded.where(required_keep()).select(*JOB_COLUMNS), f"{root}/complete")
    complete = loaded.where(required_keep())
    education, postings, salary = (F.lit(None).cast(t) for t in ("string", "bigint", "double"))
    reports = {
        "sparse_lines": job_line_sparse_report(spark, data_dir).select(education, F.col("removed"), salary),
        "top_education": education_ranking(complete).select("education", "count", salary),
        "salary_by_education": education_salaries(complete).select("education", postings, "avg_salary"),
    }
    for name, report in reports.items():
        report.toDF("education", "postings", "avg_salary").write.mode("overwrite").parquet(f"{root}/reports/report={name}")
    return spark.read.parquet(f"{root}/reports").select("report", "education", "postings", "avg_salary")
