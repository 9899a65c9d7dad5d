"""Delivery of a keyed table to a relational database over JDBC, merging on the key.

Rows are written in batches to a staging table with Spark's JDBC writer (in
parallel, one connection per task); one ``MERGE`` statement, run by the
database, then updates the counts of keys already present and inserts the new
keys. Nothing is deleted, so repeated deliveries leave one row per key. The
driver only sends SQL statements; no row passes through it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

DEFAULT_BATCH_SIZE = 10_000


def execute(spark: SparkSession, url: str, statements: list[str], properties: dict[str, str] | None = None) -> None:
    """Run SQL statements on the database through a JDBC connection opened by Spark's JVM."""
    jvm = spark._jvm
    props = jvm.java.util.Properties()
    for k, v in (properties or {}).items():
        props.setProperty(k, v)
    conn = jvm.java.sql.DriverManager.getConnection(url, props)
    try:
        stmt = conn.createStatement()
        for s in statements:
            stmt.execute(s)
        stmt.close()
    finally:
        conn.close()


def query(spark: SparkSession, url: str, table: str, properties: dict[str, str] | None = None) -> DataFrame:
    return spark.read.jdbc(url, table, properties=properties or {})


def merge_statement(target: str, staging: str, key: list[str], columns: list[str]) -> str:
    """``MERGE`` of the staging table into the target on ``key``: update present keys, insert new ones."""
    on = " AND ".join(f"t.{k} = s.{k}" for k in key)
    measures = [c for c in columns if c not in key]
    update = ", ".join(f"{c} = s.{c}" for c in measures)
    cols = ", ".join(columns)
    vals = ", ".join(f"s.{c}" for c in columns)
    return (
        f"MERGE INTO {target} t USING {staging} s ON {on} "
        f"WHEN MATCHED THEN UPDATE SET {update} "
        f"WHEN NOT MATCHED THEN INSERT ({cols}) VALUES ({vals})"
    )


def merge_into(
    df: DataFrame,
    url: str,
    target: str,
    key: list[str],
    staging: str,
    column_types: str,
    batch_size: int = DEFAULT_BATCH_SIZE,
    properties: dict[str, str] | None = None,
) -> None:
    """Stage ``df`` in ``staging`` (replaced), then merge it into ``target`` on ``key``.

    ``column_types`` gives the staging table's database column types
    (``createTableColumnTypes``), so text keys get a comparable type.
    """
    spark = df.sparkSession
    props = dict(properties or {})
    (
        df.write.mode("overwrite")
        .option("batchsize", str(batch_size))
        .option("createTableColumnTypes", column_types)
        .jdbc(url, staging, properties=props)
    )
    execute(spark, url, [merge_statement(target, staging, key, df.columns)], props)
