"""Record schemas: ride events, fares, trips, topic messages and results."""

RIDE_EVENT_DDL = ("ride_id BIGINT, is_start BOOLEAN, event_time TIMESTAMP, start_lon FLOAT, start_lat FLOAT, "
                  "end_lon FLOAT, end_lat FLOAT, passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT")

RIDE_EVENT_COLUMNS = ["ride_id", "is_start", "event_time", "start_lon", "start_lat",
                      "end_lon", "end_lat", "passenger_cnt", "taxi_id", "driver_id"]

FARE_DDL = ("ride_id BIGINT, taxi_id BIGINT, driver_id BIGINT, start_time TIMESTAMP, payment_type STRING, "
            "tip FLOAT, tolls FLOAT, total_fare FLOAT")
FARE_COLUMNS = ["ride_id", "taxi_id", "driver_id", "start_time", "payment_type", "tip", "tolls", "total_fare"]

TRIP_DDL = ("ride_id BIGINT, start_time TIMESTAMP, end_time TIMESTAMP, start_lon FLOAT, start_lat FLOAT, "
            "end_lon FLOAT, end_lat FLOAT, passenger_cnt SMALLINT, taxi_id BIGINT, driver_id BIGINT, "
            "payment_type STRING, tip FLOAT, tolls FLOAT")

MESSAGE_DDL = ("kafka_partition INT, kafka_offset BIGINT, append_time TIMESTAMP, topic STRING, "
               "msg_key BINARY, msg_value BINARY")

ALARM_DDL = "rideid STRING"

PLACE_DDL = "place_id BIGINT, name STRING, kind STRING, lon FLOAT, lat FLOAT"

# Wire names of the ten ride fields, in the order the publisher writes them.
WIRE_FIELDS = ["rideId", "isStart", "eventTime", "startLon", "startLat",
               "endLon", "endLat", "passengerCnt", "taxiId", "driverId"]

# Engine column for each wire field.
WIRE_TO_COLUMN = dict(zip(WIRE_FIELDS, RIDE_EVENT_COLUMNS))

RIDE_TOPIC = "taxi-event"

ALARM_TABLE = "taxi_alarm"


# DDL of every table a folder holds, by table name.
TABLE_DDL = {
    "ride_events": RIDE_EVENT_DDL,
    "ride_fares": FARE_DDL,
    "trips": TRIP_DDL,
    "ride_messages": MESSAGE_DDL,
    "taxi_alarm": ALARM_DDL,
    "places": PLACE_DDL,
}
