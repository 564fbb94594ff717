"""Small hand-built tables with the declared schemas, for rule-level tests."""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from farebox.sources.schemas import SCHEMAS


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def utc(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text).replace(tzinfo=dt.timezone.utc)


def frame(spark: SparkSession, name: str, rows: list[dict]) -> DataFrame:
    """A DataFrame of table ``name``; missing columns are NULL."""
    schema = SCHEMAS[name]
    data = [tuple(r.get(f.name) for f in schema.fields) for r in rows]
    return spark.createDataFrame(data, schema)


def booking(order_id, client_id, ordered_at, tariff_id=1, start=(30.5, 50.4), end=(30.6, 50.5), channel="app",
            received_at=None):
    return dict(
        order_id=order_id, client_id=client_id, ordered_at=ts(ordered_at) if isinstance(ordered_at, str) else ordered_at,
        tariff_id=tariff_id, start_lon=start[0], start_lat=start[1], end_lon=end[0], end_lat=end[1], channel=channel,
        received_at=received_at or utc("2030-01-01T00:00:00"),
    )


DISCOUNTS = [
    dict(discount_id=1, name="new_year", rate=Decimal("0.2000")),
    dict(discount_id=2, name="regular_client", rate=Decimal("0.1500")),
    dict(discount_id=3, name="tenth_order", rate=Decimal("0.1000")),
]

TARIFFS = [
    dict(tariff_id=1, name="economy", price_per_km=Decimal("8.50")),
    dict(tariff_id=2, name="comfort", price_per_km=Decimal("10.00")),
]
