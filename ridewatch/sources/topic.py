"""Readers for the ride topic: Kafka, or a landed table with Kafka's columns."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ridewatch.schemas import RIDE_TOPIC

DEFAULT_BOOTSTRAP = "localhost:9092"


def starting_offsets_json(topic: str, offsets: dict[int, int], partitions: int) -> str:
    """Kafka start offsets for all partitions; -2 stands for the earliest."""
    return json.dumps({topic: {str(p): int(offsets.get(p, -2)) for p in range(max(partitions, *(p + 1 for p in offsets)))}})


def kafka_ride_topic(spark: SparkSession, bootstrap_servers: str = DEFAULT_BOOTSTRAP, topic: str = RIDE_TOPIC,
                     starting_offsets: dict[int, int] | None = None, partitions: int = 1, stream: bool = True) -> DataFrame:
    """The ride topic read from Kafka, renamed to the landed table's columns.

    Starts at the given offset per partition, or the earliest. Spark wants an
    offset for each partition of the topic, so ``partitions`` tells how many
    there are; those without an offset start at the earliest. A restarted
    stream resumes after the offsets committed in its checkpoint, not here.
    Needs the Spark Kafka connector on the classpath.
    """
    offsets = "earliest"
    if starting_offsets:
        offsets = starting_offsets_json(topic, starting_offsets, partitions)
    reader = spark.readStream if stream else spark.read
    raw = (reader.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
           .option("subscribe", topic).option("startingOffsets", offsets).load())
    return raw.select(F.col("partition").alias("kafka_partition"), F.col("offset").alias("kafka_offset"),
                      F.col("timestamp").alias("append_time"), "topic", F.col("key").alias("msg_key"),
                      F.col("value").alias("msg_value"))
