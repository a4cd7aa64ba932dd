"""Fixed schemas of the raw layer and of the stored snapshot history.

The first column of each raw table is its primary key.  Every other column is
nullable and no foreign key is enforced, so NULLs and orphan ids are legal.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)


def _schema(*fields: tuple) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


MONEY = DecimalType(10, 2)

RAW_SCHEMAS: dict[str, StructType] = {
    "branches": _schema(
        ("branch_id", LongType()), ("state", StringType()), ("region", StringType())
    ),
    "agents": _schema(
        ("agent_id", LongType()),
        ("branch_id", LongType()),
        ("hire_date", DateType()),
        ("active_flag", BooleanType()),
    ),
    "customers": _schema(
        ("customer_id", LongType()),
        ("gender", StringType()),
        ("age", IntegerType()),
        ("state", StringType()),
        ("branch_id", LongType()),
        ("registration_date", DateType()),
        ("risk_segment", StringType()),
    ),
    "loans": _schema(
        ("loan_id", LongType()),
        ("customer_id", LongType()),
        ("agent_id", LongType()),
        ("branch_id", LongType()),
        ("disbursement_date", DateType()),
        ("loan_amount", MONEY),
        ("term_weeks", IntegerType()),
        ("interest_rate", DecimalType(5, 2)),
        ("expected_total_payment", MONEY),
    ),
    "repayments": _schema(
        ("repayment_id", LongType()),
        ("loan_id", LongType()),
        ("payment_date", DateType()),
        ("amount_paid", MONEY),
        ("days_past_due", IntegerType()),
    ),
}

RAW_TABLES = tuple(RAW_SCHEMAS)

# Primary key of each raw table.
RAW_KEYS = {name: schema.fields[0].name for name, schema in RAW_SCHEMAS.items()}

# Declared character limits of the string columns (VARCHAR / CHAR lengths).
STRING_LIMITS: dict[str, dict[str, int]] = {
    "branches": {"state": 50, "region": 50},
    "agents": {},
    "customers": {"gender": 1, "state": 50, "risk_segment": 20},
    "loans": {},
    "repayments": {},
}

# Decimal columns that must fit their declared precision after rounding.
DECIMAL_COLUMNS: dict[str, dict[str, DecimalType]] = {
    "branches": {},
    "agents": {},
    "customers": {},
    "loans": {
        "loan_amount": MONEY,
        "interest_rate": DecimalType(5, 2),
        "expected_total_payment": MONEY,
    },
    "repayments": {"amount_paid": MONEY},
}

SNAPSHOT_SCHEMA = _schema(
    ("snapshot_date", DateType()),
    ("region", StringType()),
    ("delinquency_bucket", StringType()),
    ("portfolio_amount", DecimalType(20, 2)),
    ("number_of_loans", LongType()),
)

# Incoming feeds, as delivered.
REPAYMENT_BATCH_SCHEMA = _schema(
    ("repayment_id", LongType()),
    ("loan_id", LongType()),
    ("payment_date", DateType()),
    ("amount_paid", DoubleType()),
    ("days_past_due", IntegerType()),
    ("received_at", TimestampType()),
)

CUSTOMER_BATCH_SCHEMA = StructType(
    RAW_SCHEMAS["customers"].fields + [StructField("received_at", TimestampType(), True)]
)

INPUT_SCHEMAS: dict[str, StructType] = {
    **RAW_SCHEMAS,
    "risk_snapshots": SNAPSHOT_SCHEMA,
    "repayment_batch": REPAYMENT_BATCH_SCHEMA,
    "customer_batch": CUSTOMER_BATCH_SCHEMA,
}
