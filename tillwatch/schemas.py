"""Explicit schemas for the inputs and stored tables. Schemas are never inferred from files."""

from pyspark.sql.types import (
    BinaryType,
    DataType,
    DateType,
    DecimalType,
    DoubleType,
    FloatType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

# The only valid status values for a payment attempt.
SUCCESS = "Success"
FAILED = "Failed"

STRING = StringType()
LONG = LongType()
DOUBLE = DoubleType()
DATE = DateType()
TIMESTAMP = TimestampType()
TICKET_DECIMAL = DecimalType(10, 2)
AMOUNT_DECIMAL = DecimalType(18, 2)
TOTAL_DECIMAL = DecimalType(38, 2)


def columns(**column_types: DataType) -> StructType:
    """Build a schema from keyword arguments, in the order given."""
    return StructType(
        [StructField(name, data_type) for name, data_type in column_types.items()]
    )


def extended(schema: StructType, **column_types: DataType) -> StructType:
    """Return a copy of ``schema`` with the given columns appended."""
    return StructType(schema.fields + columns(**column_types).fields)


MERCHANTS = columns(
    merchant_id=STRING,
    industry=STRING,
    signup_date=DATE,
    avg_ticket_size=TICKET_DECIMAL,
    weekly_txn_rate=FloatType(),
    decline_rate=FloatType(),
)

EVENTS = columns(
    transaction_id=STRING,
    merchant_id=STRING,
    event_time=TIMESTAMP,
    amount=AMOUNT_DECIMAL,
    payment_method=STRING,
    status=STRING,
    failure_reason=STRING,
)

MINUTE_STATS = columns(
    minute_start=TIMESTAMP,
    txn_count=LONG,
    failed_count=LONG,
    amount_sum=TOTAL_DECIMAL,
    merchant_sketch=BinaryType(),
)

DAILY_STATS = columns(
    txn_day=DATE,
    merchant_id=STRING,
    txn_count=LONG,
    failed_count=LONG,
    success_amount=TOTAL_DECIMAL,
)

MERCHANT_EXPORT = columns(
    merchant_id=STRING,
    industry=STRING,
    signup_date=STRING,
    avg_ticket_size=DOUBLE,
    weekly_txn_rate=DOUBLE,
    decline_rate=DOUBLE,
    trade_name=STRING,
    remarks=STRING,
)

EVENT_FEED = columns(
    transaction_id=STRING,
    merchant_id=STRING,
    event_time=TIMESTAMP,
    amount=DOUBLE,
    payment_method=STRING,
    status=STRING,
    failure_reason=STRING,
    sender_id=STRING,
    flush_id=LONG,
    received_at=TIMESTAMP,
)

HISTORY = columns(
    transaction_id=STRING,
    merchant_id=STRING,
    transaction_date=STRING,
    amount=DOUBLE,
    payment_method=STRING,
    status=STRING,
    failure_reason=STRING,
)

QUERY_LOG = columns(
    event_time=TIMESTAMP,
    entry_type=STRING,
    query_text=STRING,
    query_duration_ms=LONG,
    read_rows=LONG,
    read_bytes=LONG,
)

INCIDENT_REPORTS = columns(
    incident_id=LONG,
    merchant_id=STRING,
    started_at=TIMESTAMP,
    ended_at=TIMESTAMP,
    remarks=STRING,
)
