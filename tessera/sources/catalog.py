"""Catalog tables under a namespace."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.functions.names import quote_identifier


def save_table(spark: SparkSession, df: DataFrame, namespace: str, name: str,
               mode: str = "overwrite", location: str | None = None,
               namespace_location: str | None = None) -> str:
    """Stores ``df`` as ``namespace.name``, creating the namespace if needed.

    ``overwrite`` replaces an earlier version, so running twice leaves one copy. With
    ``location`` the table's files live there instead of in the warehouse, and with
    ``namespace_location`` a new namespace is created there. Returns the qualified name after
    checking that the catalog lists the table in the namespace.
    """
    where = f" LOCATION '{namespace_location}'" if namespace_location else ""
    spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {quote_identifier(namespace)}{where}")
    qualified = f"{quote_identifier(namespace)}.{quote_identifier(name)}"
    writer = df.write.mode(mode).format("parquet")
    if location is not None:
        writer = writer.option("path", location)
    writer.saveAsTable(qualified)
    listed = {t.name for t in spark.catalog.listTables(namespace)}
    if name not in listed:
        raise RuntimeError(f"table {name} is not listed in namespace {namespace}")
    return qualified


def table_exists(spark: SparkSession, namespace: str, name: str) -> bool:
    return spark.catalog.tableExists(f"{namespace}.{name}")


def list_namespaces(spark: SparkSession) -> list[str]:
    return [d.name for d in spark.catalog.listDatabases()]
