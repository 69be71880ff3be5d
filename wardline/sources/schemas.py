"""Declared schemas of the hospital extract.

Every table is read with an explicit schema so that a drifting file (a column
widened to double, a timestamp written with a zone) fails loudly at the scan
instead of silently changing results downstream.
"""

from __future__ import annotations

from pyspark.sql.types import (
    BooleanType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

MONEY = DecimalType(12, 2)


def _schema(*fields: tuple[str, object]) -> StructType:
    return StructType([StructField(name, dtype, True) for name, dtype in fields])


SCHEMAS: dict[str, StructType] = {
    "lookups": _schema(
        ("lookup_id", LongType()),
        ("group_code", StringType()),
        ("code", LongType()),
        ("title", StringType()),
        ("foreign_title", StringType()),
        ("is_active", BooleanType()),
    ),
    "staff": _schema(
        ("id", LongType()),
        ("full_name", StringType()),
        ("section_id", LongType()),
        ("staff_type", StringType()),
        ("is_resource", BooleanType()),
    ),
    "cashier_funds": _schema(
        ("id", LongType()),
        ("fund_id", LongType()),
        ("staff_id", LongType()),
    ),
    "beds": _schema(
        ("id", LongType()),
        ("code", StringType()),
        ("room_id", LongType()),
        ("room_code", StringType()),
        ("class_id", LongType()),
        ("section_id", LongType()),
        ("status", IntegerType()),
        ("patient_id", LongType()),
        ("admission_id", LongType()),
    ),
    "patients": _schema(
        ("id", LongType()),
        ("full_name", StringType()),
        ("gender_id", IntegerType()),
        ("birth_date", DateType()),
        ("nationality_id", LongType()),
        ("hear_us", LongType()),
        ("created_date", TimestampNTZType()),
    ),
    "visits": _schema(
        ("id", LongType()),
        ("patient_id", LongType()),
        ("section_id", LongType()),
        ("doctor_id", LongType()),
        ("dealing_type", IntegerType()),
        ("status", IntegerType()),
        ("visit_date", TimestampNTZType()),
    ),
    "admissions": _schema(
        ("id", LongType()),
        ("patient_id", LongType()),
        ("section_id", LongType()),
        ("bed_id", LongType()),
        ("admission_doctor", LongType()),
        ("dealing_type", IntegerType()),
        ("status", IntegerType()),
        ("admission_date", TimestampNTZType()),
        ("discharge_date", TimestampNTZType()),
    ),
    "statements": _schema(
        ("id", LongType()),
        ("patient_id", LongType()),
        ("patient_type_id", IntegerType()),
        ("encounter_id", LongType()),
        ("status", IntegerType()),
        ("issue_date", TimestampNTZType()),
        ("discharge_date", TimestampNTZType()),
        ("created_date", TimestampNTZType()),
    ),
    "bill_lines": _schema(
        ("id", LongType()),
        ("statement_id", LongType()),
        ("encounter_id", LongType()),
        ("patient_id", LongType()),
        ("staff_id", LongType()),
        ("section_id", LongType()),
        ("action_id", LongType()),
        ("payer_id", LongType()),
        ("net_amount", MONEY),
        ("discount_amt", MONEY),
        ("status", IntegerType()),
        ("created_date", TimestampNTZType()),
        ("updated_at", TimestampNTZType()),
        ("note", StringType()),
    ),
    "receipts": _schema(
        ("id", LongType()),
        ("statement_id", LongType()),
        ("amount", MONEY),
        ("payment_code", IntegerType()),
        ("payment_type", IntegerType()),
        ("fund_id", LongType()),
        ("cashier_id", LongType()),
        ("status", IntegerType()),
        ("created_date", TimestampNTZType()),
    ),
    "appointments": _schema(
        ("id", LongType()),
        ("patient_id", LongType()),
        ("resource_id", LongType()),
        ("gender_id", IntegerType()),
        ("status", IntegerType()),
        ("date", TimestampNTZType()),
    ),
    "statement_history": _schema(
        ("id", LongType()),
        ("statement_id", LongType()),
        ("status", IntegerType()),
        ("changed_at", TimestampNTZType()),
    ),
    "admission_history": _schema(
        ("id", LongType()),
        ("admission_id", LongType()),
        ("status", IntegerType()),
        ("changed_at", TimestampNTZType()),
    ),
    "receipt_allocations": _schema(
        ("id", LongType()),
        ("receipt_id", LongType()),
        ("bill_line_id", LongType()),
        ("amount", MONEY),
    ),
}

# Load order of the extract: small lookup tables first, then the event tables.
TABLE_NAMES: tuple[str, ...] = (
    "lookups",
    "staff",
    "cashier_funds",
    "beds",
    "patients",
    "visits",
    "admissions",
    "statements",
    "bill_lines",
    "receipts",
    "appointments",
)

# Logs and links that some reports read beside the tables above.
EXTRA_TABLE_NAMES: tuple[str, ...] = ("statement_history", "admission_history", "receipt_allocations")

# Tables carrying a status code, histogrammed after each load.
STATUS_TABLES: tuple[str, ...] = (
    "beds",
    "visits",
    "admissions",
    "statements",
    "bill_lines",
    "receipts",
    "appointments",
)

# Primary key checks and NOT NULL columns that the source system's DDL declares.
REQUIRED_COLUMNS: dict[str, tuple[str, ...]] = {
    "patients": ("created_date",),
    "visits": ("patient_id",),
    "admissions": ("patient_id",),
    "statements": ("patient_id", "patient_type_id", "encounter_id", "status", "created_date"),
    "bill_lines": (
        "statement_id",
        "encounter_id",
        "patient_id",
        "net_amount",
        "discount_amt",
        "status",
        "created_date",
    ),
    "receipts": (
        "statement_id",
        "amount",
        "payment_code",
        "payment_type",
        "fund_id",
        "cashier_id",
        "status",
        "created_date",
    ),
    "appointments": ("patient_id", "resource_id", "status", "date"),
    "beds": ("room_id", "status"),
    "cashier_funds": ("fund_id", "staff_id"),
}
