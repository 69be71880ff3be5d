"""Reconciliation and data-quality checks.

Every check returns a DataFrame of findings computed on the cluster; fact rows
never travel to the driver. Checks aggregate per key before they join, so a key
shared by millions of rows (the walk-in patient) costs one row per task.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines
from wardline.operators.joins import encounters
from wardline.plans.views import ADMISSION_FACTS_SQL, COLLECTION_ROWS_SQL, CURRENT_LINES_SQL, REVENUE_LINES_SQL
from wardline.sources.schemas import REQUIRED_COLUMNS, STATUS_TABLES


def load_audit(tables: Mapping[str, DataFrame], status_tables: Sequence[str] = STATUS_TABLES) -> DataFrame:
    """Row count of every table and a status histogram of the status-bearing ones.

    Rows are counted as stored, re-sent copies included.
    """
    parts = []
    for name, df in tables.items():
        label = F.lit(name.lower()).alias("table_name")
        if name in status_tables:
            # one scan per table: the row count is the sum of the status histogram
            histogram = df.groupBy(F.col("status").cast("int").alias("status")).agg(
                F.count(F.lit(1)).alias("row_count")
            )
            parts.append(histogram.select(label, F.lit("status").alias("measure"), "status", "row_count"))
            rows = histogram.agg(F.sum("row_count").cast("bigint").alias("row_count"))
        else:
            rows = df.agg(F.count(F.lit(1)).alias("row_count"))
        parts.append(
            rows.select(
                label,
                F.lit("rows").alias("measure"),
                F.lit(None).cast("int").alias("status"),
                F.coalesce(F.col("row_count"), F.lit(0).cast("bigint")).alias("row_count"),
            )
        )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def constraint_findings(df: DataFrame, table_name: str, key: str, required: Sequence[str]) -> DataFrame:
    """Duplicate primary keys and NULLs in required columns of one table, one row per check.

    All counts come from a single aggregation over the table; zero counts are kept.
    """
    aggs = [
        (F.count(F.lit(1)) - F.count_distinct(F.col(key))).alias("_dup"),
        *[F.count_if(F.col(c).isNull()).alias(f"_null_{c}") for c in required],
    ]
    checks = [
        F.struct(F.lit("duplicate_key").alias("check_name"), F.lit(key).alias("column_name"), F.col("_dup").alias("violations")),
        *[
            F.struct(
                F.lit("null_required").alias("check_name"),
                F.lit(c).alias("column_name"),
                F.col(f"_null_{c}").alias("violations"),
            )
            for c in required
        ],
    ]
    return df.agg(*aggs).select(F.inline(F.array(*checks))).select(
        F.lit(table_name).alias("table_name"), "check_name", "column_name", "violations"
    )


def constraint_check(
    tables: Mapping[str, DataFrame], required: Mapping[str, Sequence[str]] = REQUIRED_COLUMNS
) -> DataFrame:
    """Constraint findings for every table that declares required columns."""
    parts = [constraint_findings(tables[name], name, "id", cols) for name, cols in required.items() if name in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def reconcile_totals(
    source: DataFrame, view: DataFrame, by: Sequence[str | Column], amount: str
) -> DataFrame:
    """Compare row counts and amount totals of a view with its source per group.

    Each side is aggregated to ``by`` on its own; the two group-grain results
    are unioned and grouped once, which is a null-safe full outer comparison
    that keeps groups missing on either side.
    """
    zero = F.lit(0).cast("decimal(22,2)")
    src = source.groupBy(*by).agg(
        F.count(F.lit(1)).alias("source_rows"),
        F.sum(amount).alias("source_amount"),
        F.lit(None).cast("bigint").alias("view_rows"),
        F.lit(None).cast("decimal(22,2)").alias("view_amount"),
    )
    vw = view.groupBy(*by).agg(
        F.lit(None).cast("bigint").alias("source_rows"),
        F.lit(None).cast("decimal(22,2)").alias("source_amount"),
        F.count(F.lit(1)).alias("view_rows"),
        F.sum(amount).alias("view_amount"),
    )
    keys = src.columns[: len(by)]
    both = src.unionByName(vw).groupBy(*keys).agg(
        F.coalesce(F.sum("source_rows"), F.lit(0).cast("bigint")).alias("source_rows"),
        F.coalesce(F.sum("source_amount"), zero).cast("decimal(22,2)").alias("source_amount"),
        F.coalesce(F.sum("view_rows"), F.lit(0).cast("bigint")).alias("view_rows"),
        F.coalesce(F.sum("view_amount"), zero).cast("decimal(22,2)").alias("view_amount"),
    )
    return (
        both.withColumn("row_diff", F.col("source_rows") - F.col("view_rows"))
        .withColumn("amount_diff", F.col("source_amount") - F.col("view_amount"))
        .withColumn("matched", (F.col("row_diff") == 0) & (F.col("amount_diff") == 0))
    )


def reconcile_collections_daily_cashier(receipts: DataFrame, collection_rows: DataFrame) -> DataFrame:
    """Raw receipts (copies counted) against the collections view, per day and cashier assignment."""
    source = receipts.where(
        (F.col("status") == 1) & F.col("payment_code").isin(*R.COLLECTION_CODES)
    ).select(F.col("created_date").cast("date").alias("date_key"), "cashier_id", "amount")
    return reconcile_totals(source, collection_rows, ["date_key", "cashier_id"], "amount").select(
        "date_key",
        "cashier_id",
        "source_rows",
        "source_amount",
        "view_rows",
        "view_amount",
        "row_diff",
        "amount_diff",
        "matched",
    )


def edge_case_audit(admission_facts: DataFrame, revenue_lines: DataFrame) -> DataFrame:
    """How many rows hit each business-rule edge case, by the result each receives."""
    not_canceled = F.col("status").isNull() | (F.col("status") != R.ADMISSION_CANCELED)
    both_dates = F.col("admission_date").isNotNull() & F.col("discharge_date").isNotNull()
    d = F.datediff(F.col("discharge_date").cast("date"), F.col("admission_date").cast("date"))
    los_text = F.col("length_of_stay").cast("string")

    def result(case_name: str, outcome: Column) -> Column:
        return F.struct(F.lit(case_name).alias("c"), outcome.alias("o"))

    case = (
        F.when(F.col("status") == R.ADMISSION_CANCELED, result("canceled_admission", los_text))
        .when(not_canceled & both_dates & (d == 0), result("same_day_discharge", los_text))
        .when(not_canceled & both_dates & (d < 0), result("discharge_before_admission", los_text))
        .when(not_canceled & F.col("discharge_date").isNull(), result("open_admission", F.lit("open")))
    )
    stays = admission_facts.select(case.alias("k")).where(F.col("k").isNotNull()).groupBy(
        F.col("k.c").alias("case_name"), F.col("k.o").alias("outcome")
    ).agg(F.count(F.lit(1)).alias("row_count"))
    line_case = F.when(F.col("payer_id").isNull(), "null_payer_line").when(F.col("payer_id") == 0, "payer_zero_line")
    lines = (
        revenue_lines.select(line_case.alias("case_name"), F.col("revenue_type").alias("outcome"))
        .where(F.col("case_name").isNotNull())
        .groupBy("case_name", "outcome")
        .agg(F.count(F.lit(1)).alias("row_count"))
    )
    return stays.unionByName(lines)


def _orphan_counts(
    name: str, child: DataFrame, child_keys: Sequence[str], parent: DataFrame, parent_keys: Sequence[str]
) -> DataFrame:
    """checked_rows and orphan_rows of one reference, from per-key child counts."""
    present = F.lit(True)
    for k in child_keys:
        present = present & F.col(k).isNotNull()
    per_key = child.where(present).groupBy(*[F.col(k).alias(f"_c{i}") for i, k in enumerate(child_keys)]).agg(
        F.count(F.lit(1)).alias("n")
    )
    parents = parent.select(*[F.col(k).alias(f"_p{i}") for i, k in enumerate(parent_keys)]).distinct().withColumn(
        "_hit", F.lit(True)
    )
    cond = F.lit(True)
    for i in range(len(child_keys)):
        cond = cond & (F.col(f"_c{i}") == F.col(f"_p{i}"))
    joined = per_key.join(parents, cond, "left")
    return joined.agg(
        F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("checked_rows"),
        F.coalesce(F.sum(F.when(F.col("_hit").isNull(), F.col("n"))), F.lit(0)).cast("bigint").alias("orphan_rows"),
    ).select(F.lit(name).alias("reference"), "checked_rows", "orphan_rows")


def orphan_reference_report(t: Mapping[str, DataFrame]) -> DataFrame:
    """Rows whose reference points to no parent row, per reference (zeros included)."""
    enc = encounters(t["visits"], t["admissions"])
    parts = [
        _orphan_counts("bill_lines.statement_id", t["bill_lines"], ["statement_id"], t["statements"], ["id"]),
        _orphan_counts("receipts.statement_id", t["receipts"], ["statement_id"], t["statements"], ["id"]),
        _orphan_counts(
            "statements.encounter_id",
            t["statements"],
            ["patient_type_id", "encounter_id"],
            enc,
            ["enc_patient_type_id", "enc_id"],
        ),
        _orphan_counts("visits.patient_id", t["visits"], ["patient_id"], t["patients"], ["id"]),
        _orphan_counts("admissions.patient_id", t["admissions"], ["patient_id"], t["patients"], ["id"]),
        _orphan_counts("appointments.patient_id", t["appointments"], ["patient_id"], t["patients"], ["id"]),
        _orphan_counts("admissions.bed_id", t["admissions"], ["bed_id"], t["beds"], ["id"]),
        _orphan_counts("visits.doctor_id", t["visits"], ["doctor_id"], t["staff"], ["id"]),
        _orphan_counts("receipts.cashier_id", t["receipts"], ["cashier_id"], t["cashier_funds"], ["id"]),
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def statement_rule_mismatches(statements: DataFrame, visits: DataFrame, admissions: DataFrame) -> DataFrame:
    """Statements whose status disagrees with their encounter's, or whose encounter is missing."""
    enc = encounters(visits, admissions, "status")
    joined = statements.join(
        enc,
        (F.col("patient_type_id") == F.col("enc_patient_type_id")) & (F.col("encounter_id") == F.col("enc_id")),
        "left",
    )
    es = F.col("enc_status")
    expected = (
        F.when(F.col("enc_patient_type_id") == R.OUTPATIENT, F.when(es == 2, F.lit(3)).otherwise(F.lit(1)))
        .when(
            F.col("enc_patient_type_id") == R.INPATIENT,
            F.when(es == R.ADMISSION_CANCELED, F.lit(4)).when(es == R.ADMISSION_FINAL_DISCHARGE, F.lit(3)).otherwise(F.lit(1)),
        )
    )
    missing = F.col("enc_id").isNull()
    reason = F.when(missing, "missing_encounter").when(~F.col("status").eqNullSafe(expected), "status")
    return joined.select(
        "id",
        "patient_type_id",
        "encounter_id",
        "status",
        expected.cast("int").alias("expected_status"),
        reason.alias("reason"),
    ).where(F.col("reason").isNotNull())


def late_bill_lines_report(bill_lines: DataFrame, statements: DataFrame, lines_are_current: bool = False) -> DataFrame:
    """Current lines posted after their statement's issue date, by issue month and lateness band.

    Such lines change months that a month-only refresh believes are closed.
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    issued = statements.where(F.col("issue_date").isNotNull()).select(
        F.col("id").alias("_sid"), F.col("issue_date")
    )
    joined = lines.select("statement_id", "created_date", "net_amount").join(
        issued, F.col("statement_id") == F.col("_sid"), "inner"
    )
    days_late = F.datediff(F.col("created_date").cast("date"), F.col("issue_date").cast("date"))
    band = F.when(days_late <= 7, "1-7").when(days_late <= 30, "8-30").otherwise("31+")
    return (
        joined.where(days_late > 0)
        .groupBy(R.month_start(F.col("issue_date")).alias("issue_month"), band.alias("band"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net"))
    )


# ---------------------------------------------------------------------------
# SQL statements of the same checks.


def _load_audit_sql(tables: Sequence[str], status_tables: Sequence[str]) -> str:
    parts = [f"SELECT '{t}' AS table_name, 'rows' AS measure, CAST(NULL AS INTEGER) AS status, count(*) AS row_count FROM {t}" for t in tables]
    parts += [
        f"SELECT '{t}', 'status', CAST(status AS INTEGER), count(*) FROM {t} GROUP BY status" for t in status_tables
    ]
    return "\nUNION ALL\n".join(parts)


def _constraint_sql(required: Mapping[str, Sequence[str]]) -> str:
    parts = []
    for t, cols in required.items():
        parts.append(
            f"SELECT '{t}' AS table_name, 'duplicate_key' AS check_name, 'id' AS column_name, "
            f"count(*) - count(DISTINCT id) AS violations FROM {t}"
        )
        parts += [f"SELECT '{t}', 'null_required', '{c}', count(*) FILTER (WHERE {c} IS NULL) FROM {t}" for c in cols]
    return "\nUNION ALL\n".join(parts)


LOAD_AUDIT_SQL = _load_audit_sql(
    (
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
    ),
    STATUS_TABLES,
)

CONSTRAINT_CHECK_SQL = _constraint_sql(REQUIRED_COLUMNS)

RECONCILE_COLLECTIONS_DAILY_CASHIER_SQL = f"""
WITH cr AS ({COLLECTION_ROWS_SQL}),
s AS (
  SELECT CAST(created_date AS DATE) AS date_key, cashier_id, count(*) AS n, sum(amount) AS amt
  FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4) GROUP BY 1, 2
), v AS (
  SELECT date_key, cashier_id, count(*) AS n, sum(amount) AS amt FROM cr GROUP BY 1, 2
)
SELECT COALESCE(s.date_key, v.date_key) AS date_key, COALESCE(s.cashier_id, v.cashier_id) AS cashier_id,
       COALESCE(s.n, 0) AS source_rows, CAST(COALESCE(s.amt, 0) AS DECIMAL(22,2)) AS source_amount,
       COALESCE(v.n, 0) AS view_rows, CAST(COALESCE(v.amt, 0) AS DECIMAL(22,2)) AS view_amount,
       COALESCE(s.n, 0) - COALESCE(v.n, 0) AS row_diff,
       CAST(COALESCE(s.amt, 0) - COALESCE(v.amt, 0) AS DECIMAL(23,2)) AS amount_diff,
       (COALESCE(s.n, 0) - COALESCE(v.n, 0) = 0) AND (COALESCE(s.amt, 0) - COALESCE(v.amt, 0) = 0) AS matched
FROM s FULL OUTER JOIN v
  ON s.date_key IS NOT DISTINCT FROM v.date_key AND s.cashier_id IS NOT DISTINCT FROM v.cashier_id
"""

EDGE_CASE_AUDIT_SQL = f"""
WITH af AS ({ADMISSION_FACTS_SQL}), rl AS ({REVENUE_LINES_SQL}),
a AS (
  SELECT CASE
           WHEN status = 6 THEN 'canceled_admission'
           WHEN admission_date IS NOT NULL AND discharge_date IS NOT NULL
                AND CAST(discharge_date AS DATE) - CAST(admission_date AS DATE) = 0 THEN 'same_day_discharge'
           WHEN admission_date IS NOT NULL AND discharge_date IS NOT NULL
                AND CAST(discharge_date AS DATE) - CAST(admission_date AS DATE) < 0 THEN 'discharge_before_admission'
           WHEN discharge_date IS NULL THEN 'open_admission'
         END AS case_name,
         CASE WHEN status IS DISTINCT FROM 6 AND discharge_date IS NULL THEN 'open'
              ELSE CAST(length_of_stay AS VARCHAR) END AS outcome
  FROM af
)
SELECT case_name, outcome, count(*) AS row_count FROM a WHERE case_name IS NOT NULL GROUP BY 1, 2
UNION ALL
SELECT CASE WHEN payer_id IS NULL THEN 'null_payer_line' ELSE 'payer_zero_line' END, revenue_type, count(*)
FROM rl WHERE payer_id IS NULL OR payer_id = 0 GROUP BY 1, 2
"""

ORPHAN_REFERENCE_REPORT_SQL = """
SELECT 'bill_lines.statement_id' AS reference, count(*) AS checked_rows,
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM statements p WHERE p.id = c.statement_id)) AS orphan_rows
FROM bill_lines c WHERE statement_id IS NOT NULL
UNION ALL
SELECT 'receipts.statement_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM statements p WHERE p.id = c.statement_id))
FROM receipts c WHERE statement_id IS NOT NULL
UNION ALL
SELECT 'statements.encounter_id', count(*),
       count(*) FILTER (WHERE NOT (
         (patient_type_id = 2 AND EXISTS (SELECT 1 FROM visits v WHERE v.id = c.encounter_id))
         OR (patient_type_id = 1 AND EXISTS (SELECT 1 FROM admissions a WHERE a.id = c.encounter_id))))
FROM statements c WHERE encounter_id IS NOT NULL AND patient_type_id IS NOT NULL
UNION ALL
SELECT 'visits.patient_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
FROM visits c WHERE patient_id IS NOT NULL
UNION ALL
SELECT 'admissions.patient_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
FROM admissions c WHERE patient_id IS NOT NULL
UNION ALL
SELECT 'appointments.patient_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM patients p WHERE p.id = c.patient_id))
FROM appointments c WHERE patient_id IS NOT NULL
UNION ALL
SELECT 'admissions.bed_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM beds p WHERE p.id = c.bed_id))
FROM admissions c WHERE bed_id IS NOT NULL
UNION ALL
SELECT 'visits.doctor_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM staff p WHERE p.id = c.doctor_id))
FROM visits c WHERE doctor_id IS NOT NULL
UNION ALL
SELECT 'receipts.cashier_id', count(*),
       count(*) FILTER (WHERE NOT EXISTS (SELECT 1 FROM cashier_funds p WHERE p.id = c.cashier_id))
FROM receipts c WHERE cashier_id IS NOT NULL
"""

STATEMENT_RULE_MISMATCHES_SQL = """
WITH x AS (
  SELECT s.id, s.patient_type_id, s.encounter_id, s.status,
         CASE WHEN s.patient_type_id = 2 AND v.id IS NOT NULL THEN CASE WHEN v.status = 2 THEN 3 ELSE 1 END
              WHEN s.patient_type_id = 1 AND a.id IS NOT NULL THEN
                CASE WHEN a.status = 6 THEN 4 WHEN a.status = 5 THEN 3 ELSE 1 END
         END AS expected_status,
         (s.patient_type_id = 2 AND v.id IS NOT NULL) OR (s.patient_type_id = 1 AND a.id IS NOT NULL) AS found
  FROM statements s
  LEFT JOIN visits v ON s.patient_type_id = 2 AND v.id = s.encounter_id
  LEFT JOIN admissions a ON s.patient_type_id = 1 AND a.id = s.encounter_id
)
SELECT id, patient_type_id, encounter_id, status, CAST(expected_status AS INTEGER) AS expected_status,
       CASE WHEN found IS NOT TRUE THEN 'missing_encounter' ELSE 'status' END AS reason
FROM x WHERE found IS NOT TRUE OR status IS DISTINCT FROM expected_status
"""

LATE_BILL_LINES_REPORT_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}),
j AS (
  SELECT s.issue_date, l.net_amount,
         CAST(l.created_date AS DATE) - CAST(s.issue_date AS DATE) AS days_late
  FROM cur l JOIN statements s ON s.id = l.statement_id WHERE s.issue_date IS NOT NULL
)
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month,
       CASE WHEN days_late <= 7 THEN '1-7' WHEN days_late <= 30 THEN '8-30' ELSE '31+' END AS band,
       count(*) AS lines, CAST(sum(net_amount) AS DECIMAL(22,2)) AS net
FROM j WHERE days_late > 0 GROUP BY 1, 2
"""
