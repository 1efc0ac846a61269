"""Explicit schemas for the warehouse layers. The library never uses schema inference."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
INT = IntegerType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampNTZType()
MONEY = DecimalType(10, 2)
MONEY_SUM = DecimalType(20, 2)


def schema(base: StructType | None = None, /, **columns: DataType) -> StructType:
    """Build a schema of nullable columns from ``base``; ``columns`` overrides types or appends new columns."""
    types = {field.name: field.dataType for field in base or []} | columns
    return StructType(
        [StructField(name, data_type) for name, data_type in types.items()]
    )


CLEAN_ORDERS = schema(
    order_id=LONG,
    customer_id=TEXT,
    order_date=DATE,
    product_category=TEXT,
    product_name=TEXT,
    quantity=INT,
    price=MONEY,
    total_amount=MONEY,
    status=TEXT,
    region=TEXT,
)
ORDER_COLUMNS = tuple(CLEAN_ORDERS.names)

RAW_ORDERS = schema(
    ingest_seq=LONG, received_at=TIMESTAMP, **dict.fromkeys(ORDER_COLUMNS, TEXT)
)
ORDER_FEED = schema(RAW_ORDERS, quantity=DOUBLE, price=DOUBLE, total_amount=DOUBLE)


@dataclass(frozen=True)
class Dimension:
    """A dimension table that maps each value of one order column to a surrogate key."""

    column: str
    member_column: str = "name"

    @property
    def table(self) -> str:
        return f"dim_{self.column}"

    @property
    def id_column(self) -> str:
        """The mart's foreign key column for this dimension."""
        return f"{self.column}_id"

    @property
    def schema(self) -> StructType:
        return schema(
            id=LONG, **{self.member_column: CLEAN_ORDERS[self.column].dataType}
        )


CATEGORY = Dimension("product_category")
PRODUCT = Dimension("product_name")
QUANTITY = Dimension("quantity", member_column="quantity")
REGION = Dimension("region")
STATUS = Dimension("status")
DIMENSIONS = (CATEGORY, PRODUCT, QUANTITY, REGION, STATUS)

ORDER_MART = schema(
    CLEAN_ORDERS, **{dimension.id_column: LONG for dimension in DIMENSIONS}
)
MART_COLUMNS = tuple(ORDER_MART.names)

BRIDGE_KEY = (PRODUCT.id_column, CATEGORY.id_column)
NAME_CATEGORY = schema(id=LONG, **dict.fromkeys(BRIDGE_KEY, LONG))

DQ_LOG = schema(
    check_id=LONG,
    check_type=TEXT,
    table_name=TEXT,
    execution_date=TIMESTAMP,
    status=TEXT,
    error_message=TEXT,
)

WAREHOUSE_TABLES = {
    "raw_orders": RAW_ORDERS,
    "clean_orders": CLEAN_ORDERS,
    **{dimension.table: dimension.schema for dimension in DIMENSIONS},
    "name_category": NAME_CATEGORY,
    "order_mart": ORDER_MART,
    "dq_log": DQ_LOG,
}

# Tables partitioned by month, mapped to the date column that determines the partition.
DATE_COLUMNS = dict.fromkeys(
    ("clean_orders", "order_mart", "mart_replica"), "order_date"
)

# A snapshot also includes the next upstream batch and the downstream mart replica.
SNAPSHOT_TABLES = WAREHOUSE_TABLES | {
    "order_feed": ORDER_FEED,
    "mart_replica": ORDER_MART,
}
