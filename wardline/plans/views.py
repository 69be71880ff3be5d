"""The seven curated reporting views, at single-record grain.

Each view is a lazy DataFrame function: nothing is aggregated, so a dashboard
filter on top of a view folds into the scans below it. Every view keeps the
row count of its driving table except where a rule drops rows on purpose
(non-billable lines, non-collection receipts).

The ``*_SQL`` constants state the same views in plain SQL over the raw tables;
the tests compare each DataFrame with its SQL statement.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines, distinct_by_key
from wardline.operators.joins import attach_encounter, attach_title


def issued_lines(
    bill_lines: DataFrame,
    statements: DataFrame,
    lines_are_current: bool = False,
) -> DataFrame:
    """Revenue lines without the revenue-type classification.

    Same rows as ``revenue_lines``: the encounter lookup that classifies a line
    is a left join that never adds or drops rows, so measures that do not read
    ``revenue_type`` use this and skip a shuffle of the largest table.
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    billable = lines.where(R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id")))
    issued = statements.where(F.col("status") == R.STATEMENT_ISSUED).select(
        F.col("id").alias("st_id"),
        F.col("patient_type_id"),
        R.billing_date(F.col("issue_date"), F.col("created_date")).alias("billing_date"),
    )
    joined = billable.join(issued, F.col("statement_id") == F.col("st_id"), "inner")
    return joined.select(
        "id",
        "statement_id",
        "encounter_id",
        "net_amount",
        "discount_amt",
        R.gross_amount(F.col("net_amount"), F.col("discount_amt")).alias("gross_amount"),
        "payer_id",
        "patient_id",
        "staff_id",
        "section_id",
        "patient_type_id",
        "billing_date",
        R.decode(F.col("patient_type_id"), {R.INPATIENT: "IPD"}, "OPD").alias("patient_type_label"),
    )


def revenue_lines(
    bill_lines: DataFrame,
    statements: DataFrame,
    visits: DataFrame,
    admissions: DataFrame,
    lines_are_current: bool = False,
) -> DataFrame:
    """Billable current lines on issued statements, classified Credit, Copayment or Cash.

    The encounter is found from the line's own ``encounter_id`` and the
    statement's patient type; its dealing type decides Copayment against Cash.
    """
    lines = issued_lines(bill_lines, statements, lines_are_current)
    with_enc = attach_encounter(lines, visits, admissions, "patient_type_id", "encounter_id", ["dealing_type"])
    return with_enc.select(
        "id",
        "statement_id",
        "encounter_id",
        "net_amount",
        "discount_amt",
        "gross_amount",
        "payer_id",
        "patient_id",
        "staff_id",
        "section_id",
        "patient_type_id",
        "billing_date",
        R.revenue_type(F.col("payer_id"), F.col("enc_dealing_type")).alias("revenue_type"),
        "patient_type_label",
    )


def patient_line_amounts(
    bill_lines: DataFrame, statements: DataFrame, lines_are_current: bool = False
) -> DataFrame:
    """Per patient, issued revenue and patient-owed amounts in one pass over the lines.

    ``billed_net`` sums the revenue lines and ``to_collect`` the patient
    receivables of each patient; both come from the billable current lines joined
    once to their statements, instead of two scans and shuffles of the lines.
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    billable = lines.where(R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id")))
    stmts = statements.select(F.col("id").alias("st_id"), F.col("status").alias("st_status"))
    joined = billable.select("statement_id", "patient_id", "payer_id", "net_amount").join(
        stmts, F.col("statement_id") == F.col("st_id"), "inner"
    )
    issued = F.col("st_status") == R.STATEMENT_ISSUED
    owed = F.col("payer_id").isNull() & (F.col("st_status") != R.STATEMENT_CANCELED)
    return joined.where(issued | owed).groupBy("patient_id").agg(
        F.sum(F.when(issued, F.col("net_amount"))).alias("billed_net"),
        F.sum(F.when(owed, F.col("net_amount"))).alias("to_collect"),
    )


def visit_rows(visits: DataFrame) -> DataFrame:
    """Visit facts without the patient lookup, for measures that never read gender."""
    return visits.select(
        "id",
        "patient_id",
        "section_id",
        "doctor_id",
        "dealing_type",
        "status",
        F.col("visit_date").cast("date").alias("date_key"),
    )


def visit_facts(visits: DataFrame, patients: DataFrame) -> DataFrame:
    """Every visit with its date key and the patient's gender label; visits are never dropped."""
    genders = patients.select(F.col("id").alias("p_id"), F.col("gender_id").alias("p_gender_id"))
    joined = visit_rows(visits).join(genders, F.col("patient_id") == F.col("p_id"), "left")
    return joined.select(
        "id",
        "patient_id",
        "section_id",
        "doctor_id",
        "dealing_type",
        "status",
        "date_key",
        R.gender_label(F.col("p_gender_id")).alias("gender"),
    )


def admission_facts(admissions: DataFrame, as_of: dt.date | str | None = R.DEFAULT_AS_OF) -> DataFrame:
    """Every admission with its length of stay as of ``as_of`` and its status label."""
    return admissions.select(
        "id",
        "patient_id",
        "section_id",
        "bed_id",
        "dealing_type",
        "status",
        "admission_date",
        "discharge_date",
        F.col("admission_date").cast("date").alias("date_key"),
        R.length_of_stay(
            F.col("status"), F.col("admission_date"), F.col("discharge_date"), as_of
        ).alias("length_of_stay"),
        R.decode(F.col("status"), R.ADMISSION_STATUS_LABELS, "None").alias("admission_status"),
    )


def appointment_facts(appointments: DataFrame, as_of: dt.date | str | None = R.DEFAULT_AS_OF) -> DataFrame:
    """Every appointment with its effective outcome as of ``as_of``."""
    date_key = F.col("date").cast("date")
    return appointments.select(
        "id",
        F.coalesce(F.col("patient_id"), F.lit(-1).cast("bigint")).alias("patient_id"),
        "resource_id",
        "gender_id",
        "status",
        date_key.alias("date_key"),
        R.appointment_status(F.col("status"), date_key, as_of).alias("appointment_status"),
        R.gender_label(F.col("gender_id")).alias("gender"),
    )


def patient_profiles(
    patients: DataFrame,
    lookups: DataFrame,
    as_of: dt.date | str | None = R.DEFAULT_AS_OF,
) -> DataFrame:
    """Every patient with age band, gender, nationality and acquisition-source labels."""
    age = R.age_in_years(F.col("birth_date"), as_of)
    base = patients.select(
        "id",
        "gender_id",
        "nationality_id",
        "hear_us",
        F.col("created_date").cast("date").alias("date_key"),
        age.alias("age"),
    )
    with_nat = attach_title(base, lookups, "COUNTRY", "nationality_id", "nationality_label", R.NOT_SPECIFIED)
    with_src = attach_title(
        with_nat, lookups, "HEAR_US", "hear_us", "source_label", R.NOT_SPECIFIED, active_only=True
    )
    return with_src.select(
        "id",
        "gender_id",
        "nationality_id",
        "hear_us",
        "date_key",
        "age",
        R.age_group(F.col("age")).alias("age_group"),
        R.gender_label(F.col("gender_id")).alias("gender"),
        "nationality_label",
        "source_label",
    )


def collected_receipts(receipts: DataFrame) -> DataFrame:
    """Distinct active receipts that are payments, refunds or down payments.

    Re-sent copies share an id and are identical, so the filter may run before
    the de-duplication and be pushed into the scan.
    """
    active = receipts.where((F.col("status") == 1) & F.col("payment_code").isin(*R.COLLECTION_CODES))
    return distinct_by_key(active, "id")


def receipt_amounts(receipts: DataFrame, statements: DataFrame | None = None) -> DataFrame:
    """Collected receipts reduced to what balances need: code, amount, date and patient.

    The rows are those of the collections view; the fund and cashier lookups are
    left out, and the statement join (for the patient) only runs when asked for.
    """
    base = collected_receipts(receipts).select(
        "statement_id", "payment_code", "amount", F.col("created_date").cast("date").alias("date_key")
    )
    if statements is None:
        return base
    stmts = statements.select(F.col("id").alias("st_id"), F.col("patient_id"))
    return base.join(stmts, F.col("statement_id") == F.col("st_id"), "left").drop("st_id")


def collection_rows(
    receipts: DataFrame,
    lookups: DataFrame,
    cashier_funds: DataFrame,
    staff: DataFrame,
    statements: DataFrame | None,
) -> DataFrame:
    """Collection lines plus the receipt's ``cashier_id``, for per-cashier measures.

    Measures that never read the patient columns pass ``statements=None`` and
    skip the statement join; the receipt rows are the same either way, since
    statement ids are unique and the join is a left join.
    """
    base = collected_receipts(receipts).select(
        "id",
        "statement_id",
        "amount",
        "payment_code",
        "payment_type",
        "fund_id",
        "cashier_id",
        F.col("created_date").cast("date").alias("date_key"),
    )
    if statements is None:
        with_stmt = base.select(
            "*",
            F.lit(None).cast("bigint").alias("patient_id"),
            F.lit(None).cast("int").alias("patient_type_id"),
        )
    else:
        stmts = statements.select(
            F.col("id").alias("st_id"), F.col("patient_id"), F.col("patient_type_id")
        )
        with_stmt = base.join(stmts, F.col("statement_id") == F.col("st_id"), "left")
    with_fund = attach_title(with_stmt, lookups, "FUND", "fund_id", "fund_name")
    cashiers = cashier_funds.join(
        staff.select(F.col("id").alias("staff_pk"), F.col("full_name").alias("cashier_name")),
        F.col("staff_id") == F.col("staff_pk"),
        "left",
    ).select(F.col("id").alias("cf_id"), "cashier_name")
    with_cashier = with_fund.join(cashiers, F.col("cashier_id") == F.col("cf_id"), "left")
    return with_cashier.select(
        "id",
        "statement_id",
        "amount",
        "payment_code",
        "payment_type",
        "fund_id",
        "date_key",
        "patient_id",
        "patient_type_id",
        "fund_name",
        "cashier_name",
        R.decode(F.col("payment_code"), R.PAYMENT_CODE_LABELS).alias("payment_code_label"),
        R.decode(F.col("payment_type"), R.PAYMENT_METHOD_LABELS).alias("payment_method_label"),
        R.decode(F.col("patient_type_id"), R.PATIENT_TYPE_LABELS, "Other").alias("patient_type_label"),
        "cashier_id",
    )


def collection_lines(
    receipts: DataFrame,
    lookups: DataFrame,
    cashier_funds: DataFrame,
    staff: DataFrame,
    statements: DataFrame,
) -> DataFrame:
    """One row per distinct collected receipt with fund, cashier, patient and labels.

    The cashier is reached through the receipt's assignment id
    (``cashier_id -> cashier_funds.id -> staff.id``), a primary-key join, so no
    receipt is multiplied.
    """
    return collection_rows(receipts, lookups, cashier_funds, staff, statements).drop("cashier_id")


def receivable_lines(bill_lines: DataFrame, statements: DataFrame, lines_are_current: bool = False) -> DataFrame:
    """Billable self-pay lines on statements that are not canceled, with all their columns and ``date_key``."""
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    owed = lines.where(
        R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id")) & F.col("payer_id").isNull()
    )
    live = statements.where(F.col("status") != R.STATEMENT_CANCELED).select(
        F.col("id").alias("st_id"),
        R.billing_date(F.col("issue_date"), F.col("created_date")).alias("date_key"),
    )
    return owed.join(live, F.col("statement_id") == F.col("st_id"), "inner").drop("st_id")


def patient_receivables(
    bill_lines: DataFrame, statements: DataFrame, lines_are_current: bool = False
) -> DataFrame:
    """What patients owe, a row per line of ``receivable_lines``.

    The output has no id; equal rows are distinct lines and are all kept.
    """
    return receivable_lines(bill_lines, statements, lines_are_current).select(
        "patient_id", "date_key", F.col("net_amount").alias("total_to_collect")
    )


# ---------------------------------------------------------------------------
# The same views in SQL over the raw tables.

CURRENT_LINES_SQL = """
SELECT * FROM bill_lines
QUALIFY row_number() OVER (PARTITION BY id ORDER BY updated_at DESC) = 1
"""

REVENUE_LINES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
enc AS (
  SELECT 2 AS ptype, id, dealing_type FROM visits
  UNION ALL
  SELECT 1 AS ptype, id, dealing_type FROM admissions
)
SELECT l.id, l.statement_id, l.encounter_id, l.net_amount, l.discount_amt,
       CAST(l.net_amount + l.discount_amt AS DECIMAL(13,2)) AS gross_amount,
       l.payer_id, l.patient_id, l.staff_id, l.section_id, s.patient_type_id,
       CAST(COALESCE(s.issue_date, s.created_date) AS DATE) AS billing_date,
       CASE WHEN l.payer_id > 0 THEN 'Credit'
            WHEN e.dealing_type = 1 THEN 'Copayment'
            ELSE 'Cash' END AS revenue_type,
       CASE WHEN s.patient_type_id = 1 THEN 'IPD' ELSE 'OPD' END AS patient_type_label
FROM cur l
JOIN statements s ON s.id = l.statement_id AND s.status = 3
LEFT JOIN enc e ON e.ptype = s.patient_type_id AND e.id = l.encounter_id
WHERE l.status = 1 AND l.net_amount >= 0 AND l.action_id IS NOT NULL
"""

VISIT_FACTS_SQL = """
SELECT v.id, v.patient_id, v.section_id, v.doctor_id, v.dealing_type, v.status,
       CAST(v.visit_date AS DATE) AS date_key,
       CASE p.gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE '-' END AS gender
FROM visits v LEFT JOIN patients p ON p.id = v.patient_id
"""

ADMISSION_FACTS_SQL = """
SELECT id, patient_id, section_id, bed_id, dealing_type, status, admission_date, discharge_date,
       CAST(admission_date AS DATE) AS date_key,
       CAST(CASE
         WHEN status = 6 THEN 0
         WHEN discharge_date IS NULL THEN
           CASE WHEN DATE '2025-01-01' - CAST(admission_date AS DATE) = 0 THEN 1
                ELSE DATE '2025-01-01' - CAST(admission_date AS DATE) END
         WHEN CAST(discharge_date AS DATE) - CAST(admission_date AS DATE) <= 0 THEN 1
         ELSE CAST(discharge_date AS DATE) - CAST(admission_date AS DATE)
       END AS INTEGER) AS length_of_stay,
       CASE status WHEN 1 THEN 'In-Hospital' WHEN 2 THEN 'Release Permission'
                   WHEN 3 THEN 'Drug Card Closed' WHEN 4 THEN 'Finance Settled'
                   WHEN 5 THEN 'Final Discharge' WHEN 6 THEN 'Canceled'
                   ELSE 'None' END AS admission_status
FROM admissions
"""

APPOINTMENT_FACTS_SQL = """
SELECT id, COALESCE(patient_id, -1) AS patient_id, resource_id, gender_id, status,
       CAST(date AS DATE) AS date_key,
       CASE WHEN status IN (1, 2) AND CAST(date AS DATE) < DATE '2025-01-01' THEN 'No Show'
            WHEN status IN (3, 6) THEN 'Completed'
            WHEN status = 1 THEN 'Booked'
            WHEN status = 2 THEN 'Confirmed'
            WHEN status = 4 THEN 'Cancelled'
            WHEN status = 5 THEN 'No Show'
       END AS appointment_status,
       CASE gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE '-' END AS gender
FROM appointments
"""

PATIENT_PROFILES_SQL = """
WITH nat AS (
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = 'COUNTRY' GROUP BY code
), src AS (
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = 'HEAR_US' AND is_active GROUP BY code
), base AS (
  SELECT p.*, CAST(year(DATE '2025-01-01') - year(p.birth_date) AS INTEGER) AS age FROM patients p
)
SELECT b.id, b.gender_id, b.nationality_id, b.hear_us, CAST(b.created_date AS DATE) AS date_key,
       b.age,
       CASE WHEN b.age < 18 THEN '0 - 17' WHEN b.age < 35 THEN '18 - 34'
            WHEN b.age < 50 THEN '35 - 49' WHEN b.age < 65 THEN '50 - 64'
            ELSE '65+' END AS age_group,
       CASE b.gender_id WHEN 1 THEN 'Male' WHEN 2 THEN 'Female' ELSE '-' END AS gender,
       COALESCE(nat.title, 'Not Specified') AS nationality_label,
       COALESCE(src.title, 'Not Specified') AS source_label
FROM base b
LEFT JOIN nat ON nat.code = b.nationality_id
LEFT JOIN src ON src.code = b.hear_us
"""

COLLECTION_ROWS_SQL = """
WITH r AS (
  SELECT DISTINCT ON (id) * FROM receipts
  WHERE status = 1 AND payment_code IN (1, 2, 4)
), fund AS (
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = 'FUND' GROUP BY code
)
SELECT r.id, r.statement_id, r.amount, r.payment_code, r.payment_type, r.fund_id,
       CAST(r.created_date AS DATE) AS date_key,
       s.patient_id, s.patient_type_id,
       fund.title AS fund_name,
       st.full_name AS cashier_name,
       CASE r.payment_code WHEN 1 THEN 'Payment' WHEN 2 THEN 'Refund' WHEN 4 THEN 'Down Payment' END
         AS payment_code_label,
       CASE r.payment_type WHEN 1 THEN 'Cash' WHEN 2 THEN 'Cheque' WHEN 3 THEN 'Credit Card'
                           WHEN 4 THEN 'Bank Transfer' END AS payment_method_label,
       CASE s.patient_type_id WHEN 1 THEN 'IPD' WHEN 2 THEN 'OPD' ELSE 'Other' END
         AS patient_type_label,
       r.cashier_id
FROM r
LEFT JOIN statements s ON s.id = r.statement_id
LEFT JOIN fund ON fund.code = r.fund_id
LEFT JOIN cashier_funds cf ON cf.id = r.cashier_id
LEFT JOIN staff st ON st.id = cf.staff_id
"""

COLLECTION_LINES_SQL = f"""
SELECT * EXCLUDE (cashier_id) FROM ({COLLECTION_ROWS_SQL})
"""

PATIENT_RECEIVABLES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL})
SELECT l.patient_id, CAST(COALESCE(s.issue_date, s.created_date) AS DATE) AS date_key,
       l.net_amount AS total_to_collect
FROM cur l JOIN statements s ON s.id = l.statement_id AND s.status <> 4
WHERE l.status = 1 AND l.net_amount >= 0 AND l.action_id IS NOT NULL AND l.payer_id IS NULL
"""
