"""Declared schemas of the raw inputs and a loader for a folder of parquet tables.

Each input is read with its declared schema, so a file with a drifted schema fails at the scan
instead of producing silently retyped columns, and Spark never has to infer anything.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

HOTEL_COLUMNS = [
    "seq", "hotel", "country", "province", "city", "business_district", "star", "department",
    "rooms", "photos", "score", "reviews", "city_avg_stayed_nights", "total_orders",
    "total_nights", "stayed_orders", "stayed_nights", "direct_orders", "direct_nights",
    "direct_stayed_orders", "direct_stayed_nights", "direct_refusals", "direct_refusal_rate",
    "city_direct_orders", "city_refusal_rate", "refusal_at_most_city_avg",
]

JOB_COLUMNS = [
    "post_id", "title", "company", "location", "salary", "education", "experience", "benefits",
    "company_size", "industry", "description", "crawled_at",
]

SCHEMAS = {
    "job_posts": (
        "post_id BIGINT, title STRING, company STRING, location STRING, salary STRING, "
        "education STRING, experience STRING, benefits STRING, company_size STRING, "
        "industry STRING, description STRING, crawled_at TIMESTAMP"),
    "hotel_stats": ", ".join(f"{c} STRING" for c in HOTEL_COLUMNS),
    "hotel_lines": "file_name STRING, line_no BIGINT, line STRING",
    "job_lines": "file_name STRING, line_no BIGINT, line STRING",
    "name_glossary": "source_name STRING, english STRING",
    "persons": "pid BIGINT, pname STRING, sex STRING, email STRING, created_at TIMESTAMP",
    "person_changes": (
        "change_id BIGINT, batch_no INT, op STRING, pid BIGINT, set_columns ARRAY<STRING>, "
        "pname STRING, sex STRING, email STRING, changed_at TIMESTAMP"),
    "profiles": "profile_id BIGINT, received_at TIMESTAMP, body STRING",
    "site_configs": "config_id BIGINT, host STRING, collected_at TIMESTAMP, xml STRING",
    "cell_versions": (
        "row_key STRING, family STRING, qualifier STRING, version BIGINT, value STRING"),
    "cell_mutations": (
        "mutation_id BIGINT, arrived_at TIMESTAMP, kind STRING, row_key STRING, family STRING, "
        "qualifier STRING, version BIGINT, value STRING"),
    "cell_lookups": "lookup_id BIGINT, row_key STRING, family STRING, qualifier STRING",
}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Reads ``<data_dir>/<name>.parquet`` with its declared schema."""
    reader = spark.read
    if name in SCHEMAS:
        reader = reader.schema(SCHEMAS[name])
    return reader.parquet(table_path(data_dir, name))


def spread(df: DataFrame) -> DataFrame:
    """Spreads a scan that yields fewer partitions than the cluster has cores (a small table in
    one file) over all cores, for the CPU-heavy parsing that follows. A scan of a large table
    already has more partitions than cores and is returned unchanged, with no shuffle added.
    """
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
