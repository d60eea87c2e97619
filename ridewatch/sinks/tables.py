"""Parquet table writers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.functions.timeutil import utc_date
from ridewatch.operators.alarm import alert_rows


def write_partitioned(df: DataFrame, path: str, partition_col: str, time_col: str, mode: str = "overwrite") -> DataFrame:
    """Write ``df`` as Parquet partitioned by the UTC date of ``time_col`` and read it back.

    A rebalance on the partition column clusters rows by date, so each task
    writes few files, while adaptive execution splits a date that holds a
    large share of the rows over several tasks. The returned frame reads the
    written table without the helper column.
    """
    keyed = df.withColumn(partition_col, utc_date(time_col))
    keyed.hint("rebalance", partition_col).write.mode(mode).partitionBy(partition_col).parquet(path)
    return df.sparkSession.read.schema(keyed.schema).parquet(path).select(*df.columns)


def create_alarm_table(spark: SparkSession, table: str) -> None:
    """Create the alert table ``table`` in the session's catalog when it is absent."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {table} (rideid VARCHAR(255)) USING parquet")


def append_alarms(alerts: DataFrame, table: str, max_files: int = 8) -> None:
    """Append each alert id as decimal text to the catalog table ``table``; stored rows stay.

    The few alert rows of a micro-batch are dealt to ``max_files`` writers, so
    that a long-running job does not leave a small file per partition and batch.
    """
    alert_rows(alerts).repartition(max_files).write.insertInto(table)
