"""Business rules as native Column expressions.

Each rule returns a ``Column`` so it stays inside whole-stage code generation and
Catalyst can fold, push down and prune around it. No rule needs a Python UDF.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# Reporting date of the extract; every clock-dependent rule takes it explicitly.
DEFAULT_AS_OF = dt.date(2025, 1, 1)

# Code labels of the hospital information system.
GENDER_LABELS = {1: "Male", 2: "Female"}
ADMISSION_STATUS_LABELS = {
    1: "In-Hospital",
    2: "Release Permission",
    3: "Drug Card Closed",
    4: "Finance Settled",
    5: "Final Discharge",
    6: "Canceled",
}
PAYMENT_CODE_LABELS = {1: "Payment", 2: "Refund", 4: "Down Payment"}
PAYMENT_METHOD_LABELS = {1: "Cash", 2: "Cheque", 3: "Credit Card", 4: "Bank Transfer"}
PATIENT_TYPE_LABELS = {1: "IPD", 2: "OPD"}

# Patient types of a polymorphic encounter reference.
INPATIENT = 1
OUTPATIENT = 2

# Receipt payment codes counted as collections, and their signs in net collected.
PAYMENT = 1
REFUND = 2
DOWN_PAYMENT = 4
COLLECTION_CODES = (PAYMENT, REFUND, DOWN_PAYMENT)

# Statement statuses.
STATEMENT_OPEN = 1
STATEMENT_ISSUED = 3
STATEMENT_CANCELED = 4

# Admission status of a canceled stay; statuses 1-4 mean the patient still holds the bed.
ADMISSION_CANCELED = 6
ADMISSION_FINAL_DISCHARGE = 5
ACTIVE_ADMISSION_STATUSES = (1, 2, 3, 4)

NOT_SPECIFIED = "Not Specified"


def as_of_date(as_of: dt.date | str | None) -> Column:
    """The reporting date as a literal, so Catalyst folds every clock expression."""
    if as_of is None:
        return F.current_date()
    if isinstance(as_of, str):
        as_of = dt.date.fromisoformat(as_of)
    return F.lit(as_of)


def decode(code: Column, labels: Mapping[int, str], default: str | None = None) -> Column:
    """Map a code to its label; unknown and NULL codes get ``default``."""
    expr = None
    for key, label in labels.items():
        expr = F.when(code == key, label) if expr is None else expr.when(code == key, label)
    return expr.otherwise(F.lit(default)) if default is not None else expr


def gender_label(gender_id: Column) -> Column:
    return decode(gender_id, GENDER_LABELS, "-")


def month_start(day: Column) -> Column:
    """First day of the month of a date or timestamp, as a date."""
    return F.trunc(day.cast("date"), "month")


def midnights_between(start: Column, end: Column) -> Column:
    """Day boundaries crossed from ``start`` to ``end``: date(end) - date(start)."""
    return F.datediff(end.cast("date"), start.cast("date"))


def is_billable(status: Column, net_amount: Column, action_id: Column) -> Column:
    """An active line with a non-negative net amount and a service code."""
    return (status == 1) & (net_amount >= 0) & action_id.isNotNull()


def revenue_type(payer_id: Column, dealing_type: Column) -> Column:
    """Credit when an insurer pays; else Copayment on an insured encounter; else Cash."""
    return (
        F.when(payer_id > 0, "Credit")
        .when(dealing_type == 1, "Copayment")
        .otherwise("Cash")
    )


def billing_date(issue_date: Column, created_date: Column) -> Column:
    """The statement's issue date, else its creation date, as a date."""
    return F.coalesce(issue_date, created_date).cast("date")


def gross_amount(net_amount: Column, discount_amt: Column) -> Column:
    return net_amount + discount_amt


def length_of_stay(
    status: Column, admitted: Column, discharged: Column, as_of: dt.date | str | None
) -> Column:
    """Days in hospital as of the reporting date.

    Canceled stays count 0. An open stay counts midnights to the reporting date, a
    same-day open stay counting 1 (a stay admitted after the reporting date stays
    negative). A closed stay counts midnights to discharge, at least 1.
    """
    to_now = F.datediff(as_of_date(as_of), admitted.cast("date"))
    to_discharge = midnights_between(admitted, discharged)
    return (
        F.when(status == ADMISSION_CANCELED, F.lit(0))
        .when(discharged.isNull(), F.when(to_now == 0, F.lit(1)).otherwise(to_now))
        .when(to_discharge <= 0, F.lit(1))
        .otherwise(to_discharge)
        .cast("int")
    )


def appointment_status(status: Column, date_key: Column, as_of: dt.date | str | None) -> Column:
    """Effective outcome of a booking; a past booking never attended is a no-show."""
    return (
        F.when(status.isin(1, 2) & (date_key < as_of_date(as_of)), "No Show")
        .when(status.isin(3, 6), "Completed")
        .when(status == 1, "Booked")
        .when(status == 2, "Confirmed")
        .when(status == 4, "Cancelled")
        .when(status == 5, "No Show")
    )


def age_in_years(birth_date: Column, as_of: dt.date | str | None) -> Column:
    """Calendar years between birth and the reporting date (1 Januaries crossed)."""
    return (F.year(as_of_date(as_of)) - F.year(birth_date)).cast("int")


def age_group(age: Column) -> Column:
    """Dashboard age band; an unknown age falls into the oldest band."""
    return (
        F.when(age < 18, "0 - 17")
        .when(age < 35, "18 - 34")
        .when(age < 50, "35 - 49")
        .when(age < 65, "50 - 64")
        .otherwise("65+")
    )


def normalized_group(group_code: Column) -> Column:
    """Lookup group codes compare ignoring case and trailing spaces."""
    return F.upper(F.rtrim(group_code))


def net_collected(payments: Column, down_payments: Column, refunds: Column) -> Column:
    """Refunds are stored as positive amounts, so they are subtracted here."""
    return payments + down_payments - refunds


def balance_flag(balance: Column) -> Column:
    return F.when(balance > 0, "due").when(balance == 0, "settled").when(balance < 0, "overpaid")


def trend(variance: Column) -> Column:
    return F.when(variance > 0, "up").when(variance < 0, "down").when(variance == 0, "flat")


def ratio(numerator: Column, denominator: Column) -> Column:
    """numerator / denominator as a double; NULL on a zero or NULL denominator."""
    den = denominator.cast("double")
    return F.when(den != 0, numerator.cast("double") / den)
