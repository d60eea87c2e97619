"""Text folder writer."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_lines(lines: DataFrame, path: str, mode: str = "overwrite") -> DataFrame:
    """Write a one-column ``line`` frame as a text folder and read it back as ``line``."""
    lines.select("line").write.mode(mode).text(path)
    return lines.sparkSession.read.text(path).withColumnRenamed("value", "line")
