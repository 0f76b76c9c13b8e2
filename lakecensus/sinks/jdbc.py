"""Delivery of the four reports to a relational database.

Executors write each report into a staging table in batches (JDBC
``batchsize``, 50 rows by default); then one set-based ``MERGE`` per report
applies the conflict rules inside the database: a known table keeps its four
attributes and takes the five new numbers, a known group takes all six
numbers, new keys are inserted, and no row is deleted. Delivering the same
rows twice leaves the tables unchanged. The source of the reports and the
target database are separate arguments.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakecensus import schemas

KEYS = {"table": "table_id", "namespace": "namespace", "domain": "domain", "creator": "creator"}


def report_columns(level: str) -> tuple[list[str], list[str]]:
    """(all columns, columns a conflict updates) of one report."""
    if level == "table":
        return schemas.TABLE_REPORT.fieldNames(), list(schemas.TABLE_NUMBERS)
    return [level, *schemas.GROUP_NUMBERS], list(schemas.GROUP_NUMBERS)


def merge_statement(target: str, staging: str, key: str, columns: list[str], updated: list[str]) -> str:
    """One set-based upsert of ``staging`` into ``target`` on ``key``."""
    sets = ", ".join(f"{c} = s.{c}" for c in updated)
    names = ", ".join(columns)
    values = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON t.{key} = s.{key} "
        f"WHEN MATCHED THEN UPDATE SET {sets} "
        f"WHEN NOT MATCHED THEN INSERT ({names}) VALUES ({values})"
    )


def _execute(spark: SparkSession, url: str, properties: dict[str, str], statement: str) -> None:
    """Runs one statement over a JDBC connection opened by the Spark driver's JVM."""
    jvm = spark.sparkContext._jvm
    props = jvm.java.util.Properties()
    for k, v in properties.items():
        props.setProperty(k, v)
    connection = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        connection.createStatement().executeUpdate(statement)
    finally:
        connection.close()


def publish_reports(
    reports: dict[str, DataFrame],
    url: str,
    properties: dict[str, str] | None = None,
    batch_size: int = 50,
    staging_suffix: str = "_staging",
) -> None:
    """Upserts the reports keyed 'table', 'namespace', 'domain', 'creator'."""
    properties = dict(properties or {})
    for level, df in reports.items():
        target = schemas.REPORT_TABLES[level]
        staging = f"{target}{staging_suffix}"
        columns, updated = report_columns(level)
        (
            df.select(*columns)
            .write.mode("overwrite")
            .option("batchsize", str(batch_size))
            .option("truncate", "true")
            .jdbc(url, staging, properties=properties)
        )
        _execute(df.sparkSession, url, properties, merge_statement(target, staging, KEYS[level], columns, updated))
