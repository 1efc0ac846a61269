"""Builders for small test DataFrames. Each test overrides the relevant fields of a default order."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from ordermill.operators.frames import create_dataframe
from ordermill.period import Period
from ordermill.schemas import CLEAN_ORDERS, ORDER_FEED, ORDER_MART, RAW_ORDERS

JANUARY = Period.month_of(date(2023, 1, 1))
FEBRUARY = Period.month_of(date(2023, 2, 1))
MARCH = Period.month_of(date(2023, 3, 1))

_LABELS = {
    "customer_id": "c1",
    "product_category": "Книги",
    "product_name": "атлас",
    "status": "new",
    "region": "Тверь",
}
RAW_ORDER = _LABELS | {
    "received_at": datetime(2023, 1, 15, 12),
    "order_id": "ORD000007",
    "order_date": "2023-01-15",
    "quantity": "3",
    "price": "10.00",
    "total_amount": "999",
}
CLEAN_ORDER = _LABELS | {
    "order_id": 7,
    "order_date": date(2023, 1, 15),
    "quantity": 2,
    "price": Decimal("5.00"),
    "total_amount": Decimal("10.00"),
}


def make_df(spark: SparkSession, rows: list[tuple], schema: str) -> DataFrame:
    return create_dataframe(spark, rows, StructType.fromDDL(schema))


def _make_orders_df(
    spark: SparkSession, schema: StructType, defaults: dict, overrides: tuple[dict, ...]
) -> DataFrame:
    records = [
        {"ingest_seq": ingest_seq} | defaults | override
        for ingest_seq, override in enumerate(overrides, start=1)
    ]
    return create_dataframe(
        spark,
        [[record.get(name) for name in schema.names] for record in records],
        schema,
    )


def raw_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _make_orders_df(spark, RAW_ORDERS, RAW_ORDER, overrides)


def make_feed_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _make_orders_df(
        spark,
        ORDER_FEED,
        RAW_ORDER | {"quantity": 3.0, "price": 10.0, "total_amount": 30.0},
        overrides,
    )


def clean_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _make_orders_df(spark, CLEAN_ORDERS, CLEAN_ORDER, overrides)


def make_mart_orders(spark: SparkSession, *overrides: dict) -> DataFrame:
    return _make_orders_df(spark, ORDER_MART, CLEAN_ORDER, overrides)
