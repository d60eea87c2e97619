"""Batch and streaming readers for tables stored as Parquet under one folder.

A table ``name`` lives at ``<folder>/<name>.parquet``, either one file or a
folder of part files. Batch reads go straight to the Parquet scan so Catalyst
can prune columns and push filters down. A file-stream source must be given a
folder, so a one-file table is streamed from its parent folder with a file
name filter.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ridewatch.session import path_is_dir


def table_path(folder: str, name: str) -> str:
    return f"{folder.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read table ``name`` from ``folder`` as a batch DataFrame."""
    return spark.read.parquet(table_path(folder, name))


def ride_events(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_events")


def ride_fares(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_fares")


def ride_messages(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "ride_messages")


def trips(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "trips")


def taxi_alarm(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "taxi_alarm")


def places(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "places")


def stream_table(spark: SparkSession, folder: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read table ``name`` as a stream of its files, oldest first.

    The schema is taken from the table itself, since file streams do not infer
    one. Each file is read once; new files dropped into the table's folder are
    picked up by later micro-batches.
    """
    path = table_path(folder, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if path_is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(folder)


def stream_folder(spark: SparkSession, path: str, schema, max_files_per_trigger: int | None = None) -> DataFrame:
    """Read every Parquet file put into ``path`` as a stream with a fixed schema."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)
