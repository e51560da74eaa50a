"""Canonical input table schemas. Keys are not enforced on load, so every column is nullable."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

BIGINT = LongType()
BINARY = BinaryType()
BOOLEAN = BooleanType()
DATE = DateType()
DOUBLE = DoubleType()
INT = IntegerType()
STRING = StringType()
TIMESTAMP = TimestampType()


def build_schema(*base_schemas: StructType, **columns: DataType) -> StructType:
    """Build a schema from the fields of ``base_schemas`` followed by the nullable ``columns``."""
    base_fields = [field for schema in base_schemas for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in columns.items()]
    )


CUSTOMERS_SCHEMA = build_schema(
    customerid=BIGINT,
    signup_date=DATE,
    channel=STRING,
    first_subscription_date=DATE,
    cancel_date=DATE,
)
USAGE_SCHEMA = build_schema(
    customerid=BIGINT, action_type_id=BIGINT, total_usage=BIGINT
)
FILE_LINES_SCHEMA = build_schema(file_name=STRING, line_no=BIGINT, line_text=STRING)
EVENTS_SCHEMA = build_schema(
    event_id=BIGINT,
    customerid=BIGINT,
    action_type_id=BIGINT,
    product_id=BIGINT,
    usage_count=BIGINT,
    event_ts=TIMESTAMP,
    received_ts=TIMESTAMP,
)
CUSTOMER_UPDATES_SCHEMA = build_schema(
    build_schema(update_id=BIGINT, updated_ts=TIMESTAMP, is_deleted=BOOLEAN),
    CUSTOMERS_SCHEMA,
)

TABLE_SCHEMAS = {
    "customers_raw": CUSTOMERS_SCHEMA,
    "usage_raw": USAGE_SCHEMA,
    "customer_csv_lines": FILE_LINES_SCHEMA,
    "usage_csv_lines": FILE_LINES_SCHEMA,
    "usage_events": EVENTS_SCHEMA,
    "customer_updates": CUSTOMER_UPDATES_SCHEMA,
    "customer_snapshots": build_schema(build_schema(run_date=DATE), CUSTOMERS_SCHEMA),
    "usage_snapshots": build_schema(build_schema(run_date=DATE), USAGE_SCHEMA),
    "customer_products": build_schema(customerid=BIGINT, product_id=BIGINT),
    "marketing_spend": build_schema(
        spend_id=BIGINT,
        spend_date=DATE,
        channel=STRING,
        campaign=STRING,
        amount_cents=BIGINT,
    ),
    "action_labels": build_schema(action_type_id=BIGINT, action_label=STRING),
    "products": build_schema(
        product_id=BIGINT,
        product_name=STRING,
        product_family=STRING,
        monthly_price_cents=BIGINT,
    ),
}


class MissingColumnError(ValueError):
    """Raised when an input is missing a column from its canonical schema."""


def conform_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Project ``df`` to the column names, order and types of ``schema``.

    Names are matched case-insensitively, and extra columns are dropped. A missing column fails the
    job: filling it with nulls would silently turn a broken export into incorrect metrics.
    """
    if df.schema == schema:
        return df
    source_names = {name.lower(): name for name in df.columns}
    missing = [name for name in schema.names if name.lower() not in source_names]
    if missing:
        raise MissingColumnError(f"Input lacks the column(s) {', '.join(missing)}")
    return df.select(
        *(
            F.col(source_names[f.name.lower()]).cast(f.dataType).alias(f.name)
            for f in schema
        )
    )
