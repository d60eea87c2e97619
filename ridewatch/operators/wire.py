"""Moving ride events through the ride topic: decode, quarantine, encode,
replay from offsets, and measure lateness and broker delay."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ridewatch.functions import wire
from ridewatch.functions.timeutil import MICROS_PER_HOUR, MICROS_PER_SECOND, floor_to, micros
from ridewatch.operators.fares import trip_events
from ridewatch.schemas import RIDE_EVENT_COLUMNS, RIDE_TOPIC

DECODED_COLUMNS = ["kafka_partition", "kafka_offset"] + RIDE_EVENT_COLUMNS


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a batch scan that has fewer splits than cores, so CPU-bound decoding uses them all.

    A large topic already arrives in many splits and is left alone; streams are left alone too.
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(cores) if df.rdd.getNumPartitions() < cores else df


def classify(messages: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Parse every payload once; add the parsed fields and ``reason`` (null when good)."""
    parsed = wire.parse_fields(spread(messages), value_col)
    return parsed.withColumn("reason", wire.reject_reason(value_col))


def keep_where(df: DataFrame, cond, columns: list) -> DataFrame:
    """Rows of ``df`` where ``cond`` holds, projected to ``columns``.

    Written as an inline of a one-element array instead of a filter: a filter
    on ``reason`` would be pushed below the parsing projections, with the
    whole parse inlined into its condition and evaluated again per check.
    """
    return df.select(F.inline(F.when(cond, F.array(F.struct(*columns)))))


def decode_good(classified: DataFrame, extra: list | None = None) -> DataFrame:
    cols = [F.col("kafka_partition"), F.col("kafka_offset")] + [F.col(c) for c in (extra or [])] + wire.decoded_columns()
    return keep_where(classified, F.col("reason").isNull(), cols)


def ingest_ride_json(messages: DataFrame) -> DataFrame:
    """Typed ride events of every good message, re-sent ones included."""
    return decode_good(classify(messages))


def ingest_rejects(messages: DataFrame) -> DataFrame:
    """Every message that does not decode, with its raw bytes and the reason."""
    c = classify(messages)
    return keep_where(c, F.col("reason").isNotNull(),
                      [F.col("kafka_partition"), F.col("kafka_offset"), F.col("msg_value").alias("raw"), F.col("reason")])


def export_ride_json(events: DataFrame) -> DataFrame:
    """JSON payload of every ride event, in the wire format."""
    return events.select(wire.encode_payload().alias("value"))


def ride_messages(events: DataFrame, key_by_ride: bool = False) -> DataFrame:
    """Topic messages of ride events.

    Messages are keyless by default. ``key_by_ride`` keys them by the ride id
    as text, so a ride's two events land in the same topic partition and a
    lagging partition cannot make its END look late against its START.
    """
    key = F.encode(F.col("ride_id").cast("string"), "UTF-8") if key_by_ride else F.lit(None).cast("binary")
    return events.select(F.lit(RIDE_TOPIC).alias("topic"), key.alias("msg_key"), wire.encode_payload().alias("msg_value"))


def ride_messages_from_trips(trips: DataFrame, key_by_ride: bool = False) -> DataFrame:
    """Topic messages for every trip: a START and, once ended, an END."""
    return ride_messages(trip_events(trips), key_by_ride)


def topic_offset_replay(messages: DataFrame, starting_offsets: dict[int, int] | None = None) -> DataFrame:
    """Messages from a starting offset per partition; unnamed partitions start at their earliest."""
    cond = F.lit(True)
    for part, off in (starting_offsets or {}).items():
        cond = cond & ((F.col("kafka_partition") != F.lit(part)) | (F.col("kafka_offset") >= F.lit(off)))
    return messages.where(cond).select("kafka_partition", "kafka_offset", "append_time", "msg_value")


def message_delay_stats(messages: DataFrame, late_after_s: float = 60.0) -> DataFrame:
    """Per partition and UTC hour of broker append time: decoded messages, delay between event
    time and append time, late messages and rejects; one pass, partial aggregation per hour."""
    c = classify(messages)
    good = F.col("reason").isNull()
    delay = F.when(good, (micros("append_time") - F.col("_wet_us")) / F.lit(float(MICROS_PER_SECOND)))
    keyed = c.select("kafka_partition", floor_to("append_time", MICROS_PER_HOUR).alias("hour"), good.alias("_good"),
                     delay.alias("_delay"))
    return keyed.groupBy("kafka_partition", "hour").agg(
        F.count(F.when(F.col("_good"), 1)).alias("messages"),
        F.max("_delay").alias("max_delay_s"),
        F.avg("_delay").alias("mean_delay_s"),
        F.count(F.when(F.col("_delay") > F.lit(late_after_s), 1)).alias("late_messages"),
        F.count(F.when(~F.col("_good"), 1)).alias("rejects"))


def late_events(messages: DataFrame, delay_s: float = 60.0, num_partitions: int | None = None) -> DataFrame:
    """Decoded messages that arrive more than ``delay_s`` behind the largest event time seen before them.

    Arrival order is (append_time, partition, offset). The running maximum of
    earlier event times is computed without sending the whole topic to one
    task: rows are range partitioned in arrival order, each partition takes a
    local running maximum, and the maximum of all earlier partitions (a small
    table of one row per partition) completes it.
    """
    from ridewatch.operators.ordering import running_max_before
    ev = decode_good(classify(messages), extra=["append_time"])
    order = [F.col("append_time"), F.col("kafka_partition"), F.col("kafka_offset")]
    with_max = running_max_before(ev, order, F.col("event_time"), "max_before", num_partitions)
    lateness = (micros("max_before") - micros("event_time")) / F.lit(float(MICROS_PER_SECOND))
    return (with_max.where(lateness > F.lit(delay_s))
            .select("kafka_partition", "kafka_offset", "ride_id", "is_start", "event_time", "max_before",
                    lateness.alias("lateness_s")))


def partition_watermark_lag(messages: DataFrame) -> DataFrame:
    """How far each topic partition's event time trails the whole topic, minute by minute.

    For every partition and UTC minute of broker append time in which it
    received decoded messages: ``partition_max``, the largest event time the
    partition has delivered up to the end of that minute, ``topic_max``, the
    largest over all partitions up to then, and ``lag_s`` between them. A
    watermark follows the topic maximum, so a partition lagging by more than
    the watermark delay makes its rides' ENDs arrive late and their STARTs
    look overdue.

    Messages are first reduced to one row per (partition, minute); the
    running maxima then run over minutes, one window per partition and one
    over the topic's per-minute maxima, both sized by the time span.
    """
    from pyspark.sql import Window
    from ridewatch.functions.timeutil import MICROS_PER_MINUTE
    ev = decode_good(classify(messages), extra=["append_time"])
    per_minute = ev.groupBy("kafka_partition", floor_to("append_time", MICROS_PER_MINUTE).alias("minute")) \
                   .agg(F.max("event_time").alias("_max"))
    so_far = Window.partitionBy("kafka_partition").orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)
    parts = per_minute.withColumn("partition_max", F.max("_max").over(so_far))
    topic = per_minute.groupBy("minute").agg(F.max("_max").alias("_tmax"))
    topic = topic.withColumn("topic_max", F.max("_tmax").over(
        Window.orderBy("minute").rowsBetween(Window.unboundedPreceding, 0)))
    joined = parts.join(topic.select("minute", "topic_max"), on="minute", how="inner")
    lag = (micros("topic_max") - micros("partition_max")) / F.lit(float(MICROS_PER_SECOND))
    return joined.select("kafka_partition", "minute", "partition_max", "topic_max", lag.alias("lag_s"))
