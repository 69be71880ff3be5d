"""Deterministic table derivations: statements, line attribution and amounts owed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines
from wardline.operators.joins import attach_encounter
from wardline.plans.views import CURRENT_LINES_SQL

# Offset added to admission ids to form inpatient statement ids; large enough
# that it never collides with an outpatient (visit) id.
INPATIENT_STATEMENT_OFFSET = 10**15


def derive_statements(
    visits: DataFrame, admissions: DataFrame, ipd_offset: int = INPATIENT_STATEMENT_OFFSET
) -> DataFrame:
    """One statement per encounter, by the status rules of the billing system.

    A closed visit (status 2) gives an issued statement dated on the visit;
    other visits give an open one. A canceled admission gives a canceled
    statement, a finally discharged one an issued statement dated on discharge,
    any other an open one. NULL statuses take the last branch.
    """
    closed = F.col("status") == 2
    opd = visits.select(
        F.col("id"),
        F.col("patient_id"),
        F.lit(R.OUTPATIENT).alias("patient_type_id"),
        F.col("id").alias("encounter_id"),
        F.when(closed, F.lit(R.STATEMENT_ISSUED)).otherwise(F.lit(R.STATEMENT_OPEN)).alias("status"),
        F.when(closed, F.col("visit_date")).alias("issue_date"),
        F.lit(None).cast("timestamp_ntz").alias("discharge_date"),
        F.col("visit_date").alias("created_date"),
    )
    discharged = F.col("status") == R.ADMISSION_FINAL_DISCHARGE
    ipd = admissions.select(
        (F.col("id") + F.lit(ipd_offset)).alias("id"),
        F.col("patient_id"),
        F.lit(R.INPATIENT).alias("patient_type_id"),
        F.col("id").alias("encounter_id"),
        F.when(F.col("status") == R.ADMISSION_CANCELED, F.lit(R.STATEMENT_CANCELED))
        .when(discharged, F.lit(R.STATEMENT_ISSUED))
        .otherwise(F.lit(R.STATEMENT_OPEN))
        .alias("status"),
        F.when(discharged, F.col("discharge_date")).alias("issue_date"),
        F.col("discharge_date"),
        F.col("admission_date").alias("created_date"),
    )
    return opd.unionByName(ipd)


def attribute_lines(
    bill_lines: DataFrame,
    statements: DataFrame,
    visits: DataFrame,
    admissions: DataFrame,
    lines_are_current: bool = False,
) -> DataFrame:
    """Give each current line its statement's patient, type, encounter and date,
    and that encounter's doctor, section and dealing type.

    Statements are joined to their encounters first (statement grain), so the
    line side meets one pre-joined relation in a single shuffle.
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    stmts = statements.select(
        F.col("id").alias("st_id"),
        F.col("patient_id").alias("st_patient_id"),
        F.col("patient_type_id"),
        F.col("encounter_id").alias("st_encounter_id"),
        F.col("created_date").alias("statement_created"),
    )
    stmt_enc = attach_encounter(
        stmts, visits, admissions, "patient_type_id", "st_encounter_id",
        ["doctor_id", "section_id", "dealing_type"],
    )
    joined = lines.select("id", "statement_id", "net_amount", "payer_id").join(
        stmt_enc, F.col("statement_id") == F.col("st_id"), "inner"
    )
    return joined.select(
        "id",
        "statement_id",
        F.col("st_patient_id").alias("patient_id"),
        "patient_type_id",
        F.col("st_encounter_id").alias("encounter_id"),
        "statement_created",
        F.col("enc_doctor_id").alias("doctor_id"),
        F.col("enc_section_id").alias("section_id"),
        F.col("enc_dealing_type").alias("dealing_type"),
        "net_amount",
        "payer_id",
    )


def patient_owed(statements: DataFrame, bill_lines: DataFrame, lines_are_current: bool = False) -> DataFrame:
    """Per statement, the net amount of its current lines that no payer covers.

    NULL when the statement has no such line. Line status, sign and service code
    are deliberately not checked. The lines are summed per statement before the
    join (a correlated sum written as aggregate-then-join).
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    owed = (
        lines.where(F.col("payer_id").isNull())
        .groupBy(F.col("statement_id").alias("_sid"))
        .agg(F.sum("net_amount").alias("owed"))
    )
    return statements.select(F.col("id").alias("statement_id")).join(
        owed, F.col("statement_id") == F.col("_sid"), "left"
    ).select("statement_id", "owed")


# ---------------------------------------------------------------------------
# SQL statements of the same derivations.

DERIVE_STATEMENTS_SQL = """
SELECT id, patient_id, 2 AS patient_type_id, id AS encounter_id,
       CASE WHEN status = 2 THEN 3 ELSE 1 END AS status,
       CASE WHEN status = 2 THEN visit_date END AS issue_date,
       CAST(NULL AS TIMESTAMP) AS discharge_date, visit_date AS created_date
FROM visits
UNION ALL
SELECT 1000000000000000 + id, patient_id, 1, id,
       CASE WHEN status = 6 THEN 4 WHEN status = 5 THEN 3 ELSE 1 END,
       CASE WHEN status = 5 THEN discharge_date END,
       discharge_date, admission_date
FROM admissions
"""

ATTRIBUTE_LINES_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
enc AS (
  SELECT 2 AS ptype, id, doctor_id, section_id, dealing_type FROM visits
  UNION ALL
  SELECT 1, id, admission_doctor, section_id, dealing_type FROM admissions
)
SELECT l.id, l.statement_id, s.patient_id, s.patient_type_id, s.encounter_id,
       s.created_date AS statement_created, e.doctor_id, e.section_id, e.dealing_type,
       l.net_amount, l.payer_id
FROM cur l JOIN statements s ON s.id = l.statement_id
LEFT JOIN enc e ON e.ptype = s.patient_type_id AND e.id = s.encounter_id
"""

PATIENT_OWED_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
o AS (SELECT statement_id, sum(net_amount) AS owed FROM cur WHERE payer_id IS NULL GROUP BY 1)
SELECT s.id AS statement_id, CAST(o.owed AS DECIMAL(22,2)) AS owed
FROM statements s LEFT JOIN o ON o.statement_id = s.id
"""
