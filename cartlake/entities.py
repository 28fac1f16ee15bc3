"""The six marketplace entities. Each declaration is shared by the CSV file, the topic and the lake table."""

from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

TEXT = StringType()
INTEGER = IntegerType()
DOUBLE = DoubleType()
TIME = TimestampType()

# Labels used in business logic. They are compared exactly, so case and whitespace matter.
CANCELED = "canceled"
DELIVERED = "delivered"
UNSPECIFIED = "unspecified"

# Watermark delay: how far an order's purchase time may lag the latest one before the order is considered late.
WATERMARK_SECONDS = 3600


@dataclass(frozen=True, eq=False)
class Entity:
    """Schema, keys and topic settings of one entity.

    Attributes:
        name: Name of the topic and the lake table, and stem of the CSV file.
        columns: Column names in table order, with their types in the lake.
        required: Columns a record must have to be ingested.
        natural_key: Columns that uniquely identify a row, apart from resent records.
        topic_partitions: Number of partitions of the topic.
        record_key: Column used as the topic's message key, if any.
        event_time: Column used for publish ordering and watermarking, if any.
    """

    name: str
    columns: dict[str, DataType]
    required: tuple[str, ...]
    natural_key: tuple[str, ...]
    topic_partitions: int
    record_key: str | None = None
    event_time: str | None = None

    @property
    def schema(self) -> StructType:
        return StructType(
            [StructField(name, data_type) for name, data_type in self.columns.items()]
        )

    @property
    def id_column(self) -> str:
        return self.natural_key[0]

    @property
    def attributes(self) -> list[str]:
        """All column names except the ID column."""
        return [name for name in self.columns if name != self.id_column]

    @property
    def file_name(self) -> str:
        return f"{self.name}.csv"

    def columns_of(self, *data_types: DataType) -> list[str]:
        return [
            name for name, data_type in self.columns.items() if data_type in data_types
        ]


ORDERS = Entity(
    name="orders",
    columns={
        "order_id": TEXT,
        "customer_id": TEXT,
        "order_status": TEXT,
        "order_purchase_timestamp": TIME,
        "order_approved_at": TIME,
        "order_delivered_carrier_date": TIME,
        "order_delivered_customer_date": TIME,
        "order_estimated_delivery_date": TIME,
    },
    required=("order_id", "customer_id"),
    natural_key=("order_id",),
    topic_partitions=3,
    record_key="order_id",
    event_time="order_purchase_timestamp",
)

ORDER_ITEMS = Entity(
    name="order_items",
    columns={
        "order_id": TEXT,
        "order_item_id": INTEGER,
        "product_id": TEXT,
        "seller_id": TEXT,
        "shipping_limit_date": TIME,
        "price": DOUBLE,
        "freight_value": DOUBLE,
    },
    required=("order_id", "product_id", "seller_id"),
    natural_key=("order_id", "order_item_id"),
    topic_partitions=3,
    record_key="order_id",
)

ORDER_PAYMENTS = Entity(
    name="order_payments",
    columns={
        "order_id": TEXT,
        "payment_sequential": INTEGER,
        "payment_type": TEXT,
        "payment_installments": INTEGER,
        "payment_value": DOUBLE,
    },
    required=("order_id",),
    natural_key=("order_id", "payment_sequential"),
    topic_partitions=3,
    record_key="order_id",
)

CUSTOMERS = Entity(
    name="customers",
    columns={
        "customer_id": TEXT,
        "customer_unique_id": TEXT,
        "customer_zip_code_prefix": TEXT,
        "customer_city": TEXT,
        "customer_state": TEXT,
    },
    required=("customer_id",),
    natural_key=("customer_id",),
    topic_partitions=3,
)

# The upstream producers misspell "lenght", so the schema must match.
PRODUCTS = Entity(
    name="products",
    columns={
        "product_id": TEXT,
        "product_category_name": TEXT,
        "product_name_lenght": DOUBLE,
        "product_description_lenght": DOUBLE,
        "product_photos_qty": DOUBLE,
        "product_weight_g": DOUBLE,
        "product_length_cm": DOUBLE,
        "product_height_cm": DOUBLE,
        "product_width_cm": DOUBLE,
    },
    required=("product_id",),
    natural_key=("product_id",),
    topic_partitions=1,
)

SELLERS = Entity(
    name="sellers",
    columns={
        "seller_id": TEXT,
        "seller_zip_code_prefix": TEXT,
        "seller_city": TEXT,
        "seller_state": TEXT,
    },
    required=("seller_id",),
    natural_key=("seller_id",),
    topic_partitions=1,
)

EVENT_ENTITIES = (ORDERS, ORDER_ITEMS, ORDER_PAYMENTS)
REFERENCE_ENTITIES = (CUSTOMERS, PRODUCTS, SELLERS)
ENTITIES = EVENT_ENTITIES + REFERENCE_ENTITIES
