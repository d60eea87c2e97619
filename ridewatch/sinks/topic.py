"""Publish keyless messages to a topic: Kafka when servers are given, else a Parquet folder
with the same columns, which a file-stream reader can consume."""

from __future__ import annotations

from pyspark.sql import DataFrame


def publish(messages: DataFrame, topic: str, bootstrap_servers: str | None = None, folder: str | None = None,
            extra_options: dict | None = None) -> None:
    """Write ``messages`` (columns msg_key, msg_value) to ``topic``.

    With ``bootstrap_servers`` the rows go to Kafka through Spark's Kafka sink
    (the connector must be on the classpath); otherwise they are appended to
    ``folder`` as Parquet with columns topic, msg_key and msg_value.
    """
    if bootstrap_servers:
        (messages.selectExpr("msg_key AS key", "msg_value AS value")
            .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
            .option("topic", topic).options(**(extra_options or {})).save())
        return
    if folder is None:
        raise ValueError("publish needs bootstrap_servers or folder")
    messages.select("topic", "msg_key", "msg_value").write.mode("append").parquet(folder)
