"""Declared schemas of the twelve raw tables.

Every table is read with its schema; nothing is inferred.  Local wall-clock
times are TIMESTAMP_NTZ, instants are TIMESTAMP (UTC).
"""

from pyspark.sql.types import (
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)


def _schema(*fields):
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS = {
    "tariff": _schema(("tariff_id", IntegerType()), ("name", StringType()), ("price_per_km", DecimalType(8, 2))),
    "discount": _schema(("discount_id", IntegerType()), ("name", StringType()), ("rate", DecimalType(5, 4))),
    "service_type": _schema(
        ("service_type_id", IntegerType()), ("name", StringType()), ("price", DecimalType(8, 2))
    ),
    "vehicle_model": _schema(("model_id", IntegerType()), ("name", StringType()), ("seats", IntegerType())),
    "client": _schema(
        ("client_id", LongType()),
        ("name", StringType()),
        ("password", StringType()),
        ("home_lon", DoubleType()),
        ("home_lat", DoubleType()),
        ("registered_at", TimestampType()),
    ),
    "driver": _schema(
        ("driver_id", LongType()), ("name", StringType()), ("hired_on", DateType()), ("status", StringType())
    ),
    "vehicle": _schema(
        ("transport_id", LongType()),
        ("model_id", IntegerType()),
        ("tariff_id", IntegerType()),
        ("plate", StringType()),
        ("year", IntegerType()),
    ),
    "booking": _schema(
        ("order_id", LongType()),
        ("client_id", LongType()),
        ("ordered_at", TimestampNTZType()),
        ("tariff_id", IntegerType()),
        ("start_lon", DoubleType()),
        ("start_lat", DoubleType()),
        ("end_lon", DoubleType()),
        ("end_lat", DoubleType()),
        ("channel", StringType()),
        ("pickup_note", StringType()),
        ("received_at", TimestampType()),
    ),
    "order_service": _schema(
        ("order_id", LongType()), ("service_type_id", IntegerType()), ("added_at", TimestampNTZType())
    ),
    "ride": _schema(
        ("ride_id", LongType()),
        ("order_id", LongType()),
        ("driver_id", LongType()),
        ("transport_id", LongType()),
        ("started_at", TimestampNTZType()),
        ("finished_at", TimestampNTZType()),
    ),
    "feedback": _schema(
        ("feedback_id", LongType()),
        ("ride_id", LongType()),
        ("score", IntegerType()),
        ("comment", StringType()),
        ("created_at", TimestampType()),
    ),
    "feedback_change": _schema(
        ("change_id", LongType()),
        ("feedback_id", LongType()),
        ("ride_id", LongType()),
        ("score", IntegerType()),
        ("sign", IntegerType()),
        ("changed_at", TimestampType()),
        ("received_at", TimestampType()),
    ),
}

TABLE_NAMES = tuple(SCHEMAS)
