"""The JSON wire format of ride events.

A payload is one UTF-8 JSON object with the ten camelCase ride fields.
``eventTime`` is epoch seconds with nine decimals (``1709537026.000000000``);
readers also accept integer seconds and ISO-8601 text with a zone.

Decoding parses each payload once into a VARIANT, extracts every known field
once and reads its JSON type, so a wrong type (``"R-123"`` for an id,
``"true"`` for the flag) is caught exactly and numbers keep all their digits.
The steps are separate projections so that each extraction is computed once
per row. All of it runs as JVM expressions; no Python touches the payloads.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ridewatch.schemas import WIRE_FIELDS, WIRE_TO_COLUMN

INTEGER_TYPES = ("TINYINT", "SMALLINT", "INT", "BIGINT")
NUMBER_PREFIXES = ("TINYINT", "SMALLINT", "INT", "BIGINT", "DECIMAL", "DOUBLE", "FLOAT")

PAYLOAD_END = "end of payload"
REQUIRED = ("rideId", "isStart", "eventTime")
COORDINATES = ("startLon", "startLat", "endLon", "endLat")
INTEGERS = ("passengerCnt", "taxiId", "driverId")

# An ISO-8601 instant must carry a zone: Z or a numeric offset.
ISO_WITH_ZONE = r"^\d{4}-\d{2}-\d{2}[T ]\d{2}:\d{2}(:\d{2}(\.\d+)?)?(Z|[+-]\d{2}(:?\d{2})?)$"


def _val(field: str) -> str:
    return f"_wv_{field}"


def _typ(field: str) -> str:
    return f"_wt_{field}"


def _try_get(x: Column, dtype: str, path: str = "$") -> Column:
    return F.call_function("try_variant_get", x, F.lit(path), F.lit(dtype))


def _is_number(t: Column) -> Column:
    cond = F.lit(False)
    for p in NUMBER_PREFIXES:
        cond = cond | t.startswith(p)
    return cond


def _present(field: str) -> Column:
    x = F.col(_val(field))
    return x.isNotNull() & ~F.call_function("is_variant_null", x)


def parse_fields(df: DataFrame, value_col: str = "msg_value") -> DataFrame:
    """Add the parsed payload, each known field as a VARIANT, its JSON type and the event time.

    Columns added: ``_wtext``, ``_wjson`` (null when the payload is empty,
    not UTF-8 or not JSON), ``_wv_<field>``, ``_wt_<field>`` and ``_wet_us``.
    """
    value = F.col(value_col)
    text = value.cast("string")
    step1 = df.withColumn("_wtext", text).withColumn(
        "_wlist", F.when(value.isNotNull() & F.call_function("is_valid_utf8", F.col("_wtext")), F.call_function(
            "try_parse_json", F.concat(F.lit("["), F.col("_wtext"), F.lit(f',"{PAYLOAD_END}"]')))))
    # Wrapped in a list with a closing mark, a payload of one value is told from one with text after it.
    single = (_try_get(F.col("_wlist"), "string", "$[1]") == PAYLOAD_END) & _try_get(F.col("_wlist"), "variant", "$[2]").isNull()
    step1 = step1.withColumn("_wjson", F.when(single, _try_get(F.col("_wlist"), "variant", "$[0]"))).drop("_wlist")
    step2 = step1.select("*", *[F.call_function("variant_get", F.col("_wjson"), F.lit(f"$.{f}"), F.lit("variant"))
                                .alias(_val(f)) for f in WIRE_FIELDS])
    step3 = step2.select("*", *[F.call_function("schema_of_variant", F.col(_val(f))).alias(_typ(f)) for f in WIRE_FIELDS])
    et, et_t = F.col(_val("eventTime")), F.col(_typ("eventTime"))
    scaled = _try_get(et, "decimal(38,18)") * F.lit(1_000_000)
    from_number = F.when(scaled >= 0, F.floor(scaled)).otherwise(F.ceil(scaled)).cast("long")
    et_text = _try_get(et, "string")
    from_text = F.when(et_text.rlike(ISO_WITH_ZONE), F.unix_micros(F.try_to_timestamp(et_text)))
    return step3.withColumn("_wet_us", F.when(_is_number(et_t), from_number).when(et_t == F.lit("STRING"), from_text))


def reject_reason(value_col: str = "msg_value") -> Column:
    """Why a parsed payload does not decode, or null when it is a good ride event.

    Needs the columns of :func:`parse_fields`. Checks run in order and the
    first failure names the reason.
    """
    value = F.col(value_col)
    reason = (F.when(value.isNull(), F.lit("null payload"))
               .when(F.length(value) == 0, F.lit("empty payload"))
               .when(~F.call_function("is_valid_utf8", F.col("_wtext")), F.lit("invalid utf-8"))
               .when(F.col("_wjson").isNull(), F.lit("not json or truncated json"))
               .when(~F.ltrim(F.col("_wtext"), F.lit(" \t\r\n")).startswith("{"), F.lit("not a json object")))
    for f in REQUIRED:
        reason = reason.when(~_present(f), F.lit(f"{f} missing or null"))
    reason = reason.when(~F.col(_typ("rideId")).isin(*INTEGER_TYPES), F.lit("rideId is not an integer"))
    reason = reason.when(F.col(_typ("isStart")) != F.lit("BOOLEAN"), F.lit("isStart is not a boolean"))
    et_t = F.col(_typ("eventTime"))
    reason = reason.when(~(_is_number(et_t) | (et_t == F.lit("STRING"))), F.lit("eventTime has a wrong type"))
    reason = reason.when(F.col("_wet_us").isNull(), F.lit("eventTime unreadable"))
    for f in COORDINATES:
        t = F.col(_typ(f))
        nan_text = (t == F.lit("STRING")) & (_try_get(F.col(_val(f)), "string") == F.lit("NaN"))
        reason = reason.when(_present(f) & ~_is_number(t) & ~nan_text, F.lit(f"{f} has a wrong type"))
    for f in INTEGERS:
        bad = _present(f) & ~F.col(_typ(f)).isin(*INTEGER_TYPES)
        if f == "passengerCnt":
            bad = bad | (_present(f) & _try_get(F.col(_val(f)), "smallint").isNull())
        reason = reason.when(bad, F.lit(f"{f} has a wrong type"))
    return reason


def _float_field(field: str) -> Column:
    x, t = F.col(_val(field)), F.col(_typ(field))
    return (F.when(~_present(field), F.lit(0.0).cast("float"))
             .when(t == F.lit("STRING"), F.lit(float("nan")).cast("float"))
             .otherwise(_try_get(x, "double").cast("float")))


def _int_field(field: str, dtype: str) -> Column:
    return F.coalesce(_try_get(F.col(_val(field)), dtype), F.lit(0).cast(dtype))


def decoded_columns() -> list[Column]:
    """The ten ride columns of a good payload; missing optional fields become 0."""
    return [
        _try_get(F.col(_val("rideId")), "bigint").alias("ride_id"),
        _try_get(F.col(_val("isStart")), "boolean").alias("is_start"),
        F.timestamp_micros(F.col("_wet_us")).alias("event_time"),
        *[_float_field(f).alias(WIRE_TO_COLUMN[f]) for f in COORDINATES],
        _int_field("passengerCnt", "smallint").alias("passenger_cnt"),
        _int_field("taxiId", "bigint").alias("taxi_id"),
        _int_field("driverId", "bigint").alias("driver_id"),
    ]


def helper_columns() -> list[str]:
    return ["_wtext", "_wjson", "_wet_us"] + [_val(f) for f in WIRE_FIELDS] + [_typ(f) for f in WIRE_FIELDS]


def wire_event_time(ts) -> Column:
    """Epoch seconds with exactly nine decimals: microseconds followed by three zeros."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return (F.unix_micros(ts).cast("decimal(38,0)") / F.lit(1_000_000)).cast("decimal(20,9)")


def encode_payload(prefix: str = "") -> Column:
    """UTF-8 JSON payload of a ride event row, nulls written as JSON null."""
    p = prefix
    body = F.struct(
        F.col(f"{p}ride_id").alias("rideId"),
        F.col(f"{p}is_start").alias("isStart"),
        wire_event_time(F.col(f"{p}event_time")).alias("eventTime"),
        F.col(f"{p}start_lon").alias("startLon"),
        F.col(f"{p}start_lat").alias("startLat"),
        F.col(f"{p}end_lon").alias("endLon"),
        F.col(f"{p}end_lat").alias("endLat"),
        F.col(f"{p}passenger_cnt").alias("passengerCnt"),
        F.col(f"{p}taxi_id").alias("taxiId"),
        F.col(f"{p}driver_id").alias("driverId"),
    )
    text = F.to_json(body, {"ignoreNullFields": "false"})
    # The epoch itself is the one time that would print in scientific notation.
    return F.encode(F.replace(text, F.lit('"eventTime":0E-9'), F.lit('"eventTime":0.000000000')), "UTF-8")
