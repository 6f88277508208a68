"""Tables registered by name at a path of their own.

A table is written once and registered in the session catalog.  Tables that loads
keep changing are stored as versions (see ``versions``); both kinds can be opened
again in a new session from their path alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from nestload.operators import versions


def qualified(namespace: str, name: str) -> str:
    return f"`{namespace}`.`{name}`"


def ensure_namespace(spark: SparkSession, namespace: str, location: str | None = None) -> None:
    """Create the namespace if it is absent; an existing one is left alone."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{namespace}`{where}")


def table_exists(spark: SparkSession, qualified_name: str) -> bool:
    return spark.catalog.tableExists(qualified_name.replace("`", ""))


def create_table(spark: SparkSession, namespace: str, name: str, df: DataFrame, path: str,
                 namespace_location: str | None = None) -> None:
    """Create the namespace if needed, then write ``df`` at ``path`` and register it."""
    ensure_namespace(spark, namespace, namespace_location)
    df.write.format("parquet").mode("errorifexists").option("path", path).saveAsTable(qualified(namespace, name))


def open_table(spark: SparkSession, qualified_name: str) -> DataFrame | None:
    """The table by name, or None when it is not registered (never an error)."""
    if not table_exists(spark, qualified_name):
        return None
    return spark.table(qualified_name)


def reopen_table(spark: SparkSession, namespace: str, name: str, path: str) -> DataFrame | None:
    """Open a table by name, or register what is stored at ``path`` first; None if there is nothing."""
    qualified_name = qualified(namespace, name)
    if table_exists(spark, qualified_name):
        return spark.table(qualified_name)
    version = versions.open_version(spark, path)
    if version is not None:
        ensure_namespace(spark, namespace)
        versions.register_version(spark, namespace, name, version, path)
        return spark.table(qualified_name)
    fs, base = versions.file_system(spark, path)
    if not fs.exists(base.suffix("/_SUCCESS")):
        return None
    ensure_namespace(spark, namespace)
    spark.sql(f"CREATE TABLE {qualified_name} USING parquet LOCATION '{base.toString()}'")
    return spark.table(qualified_name)
