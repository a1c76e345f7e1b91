"""Schemas of the stored tables, declared explicitly to avoid schema inference on read."""

from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

INT = IntegerType()
BIGINT = LongType()
DOUBLE = DoubleType()
STRING = StringType()
TIMESTAMP_NTZ = TimestampNTZType()


def columns(*parts: StructType, **field_types: DataType) -> StructType:
    """Build a schema from the fields of ``parts``, followed by one nullable field per keyword."""
    base_fields = [field for schema in parts for field in schema]
    return StructType(
        base_fields + [StructField(name, dtype) for name, dtype in field_types.items()]
    )


# A raw source transaction. The missing "i" in "oldbalanceOrg" is intentional; "step" is in hours.
TRANSACTION_SCHEMA = columns(
    txn_id=BIGINT,
    step=INT,
    type=STRING,
    amount=DOUBLE,
    nameOrig=STRING,
    oldbalanceOrg=DOUBLE,
    newbalanceOrig=DOUBLE,
    nameDest=STRING,
    oldbalanceDest=DOUBLE,
    newbalanceDest=DOUBLE,
    isFraud=INT,
    isFlaggedFraud=INT,
)
BALANCE_COLUMNS = (
    "oldbalanceOrg",
    "newbalanceOrig",
    "oldbalanceDest",
    "newbalanceDest",
)

# A transaction with its load number. The same transaction may be redelivered in later loads.
LOADED_TRANSACTION_SCHEMA = columns(TRANSACTION_SCHEMA, load_no=INT)

# An investigator's verdict on a transaction, with the verdict's load number.
LABEL_REVIEW_SCHEMA = columns(txn_id=BIGINT, load_no=INT, isFraud=INT)

SUMMARY_SCHEMA = columns(
    type=STRING,
    amount_count=BIGINT,
    total_amount=DOUBLE,
    fraud_percentage=DOUBLE,
    fraud_count=BIGINT,
)
SUMMARY_BY_LOAD_SCHEMA = columns(columns(load_no=INT), SUMMARY_SCHEMA)
SUMMARY_BY_DAY_SCHEMA = columns(columns(transaction_day=BIGINT), SUMMARY_SCHEMA)

WATERMARK_COMMIT_SCHEMA = columns(
    name=STRING, batch_id=BIGINT, expression=STRING, value_type=STRING, value=STRING
)

RUN_EVENT_SCHEMA = columns(
    task_id=STRING,
    seq=INT,
    type=STRING,
    status=STRING,
    event_time=TIMESTAMP_NTZ,
    error=STRING,
)
RUN_RECORD_SCHEMA = columns(
    task_id=STRING,
    status=STRING,
    type=STRING,
    execution_time_sec=DOUBLE,
    finished_at=TIMESTAMP_NTZ,
)
RUN_COUNTS_SCHEMA = columns(
    rows_extracted=BIGINT, groups_created=BIGINT, rows_loaded=BIGINT
)

FILE_LINE_SCHEMA = columns(file_name=STRING, line_no=BIGINT, line_text=STRING)
WHOLE_FILE_SCHEMA = columns(file_name=STRING, file_text=STRING)
