"""Cross-page reports that put several facts side by side.

Each source is aggregated to the report grain on its own, the group-grain
results are unioned with the other sources' columns left NULL, and one final
aggregation lines them up. This replaces a chain of full outer joins with a
single shuffle of small rows and keeps NULL keys as groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans.activity import APPOINTMENT_RATES_BY_DOCTOR_SQL
from wardline.plans.collections import COLLECTION_BALANCE_BY_PATIENT_SQL
from wardline.plans.views import ADMISSION_FACTS_SQL, REVENUE_LINES_SQL


def _side_by_side(parts: Sequence[DataFrame], keys: Sequence[str], measures: dict[str, Column]) -> DataFrame:
    """Union per-source aggregates (same keys, disjoint measures) and group them once."""
    cols = list(keys) + list(measures)
    aligned = []
    for p in parts:
        aligned.append(
            p.select(*keys, *[F.col(m) if m in p.columns else F.lit(None).alias(m) for m in measures])
        )
    union = aligned[0]
    for p in aligned[1:]:
        union = union.unionByName(p)
    return union.groupBy(*keys).agg(*[agg.alias(m) for m, agg in measures.items()]).select(*cols)


def doctor_scorecard(
    visit_rows: DataFrame, revenue_lines: DataFrame, appointment_rates: DataFrame, staff: DataFrame
) -> DataFrame:
    """Visit volume, issued net revenue and appointment completion per doctor."""
    visits = visit_rows.where(F.col("doctor_id").isNotNull()).groupBy("doctor_id").agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("distinct_patients")
    )
    revenue = revenue_lines.where(F.col("staff_id").isNotNull()).groupBy(
        F.col("staff_id").alias("doctor_id")
    ).agg(F.sum("net_amount").alias("net_revenue"))
    rates = appointment_rates.where(F.col("resource_id").isNotNull()).select(
        F.col("resource_id").alias("doctor_id"), "completion_rate"
    )
    lined = _side_by_side(
        [visits, revenue, rates],
        ["doctor_id"],
        {
            "visits": F.sum("visits"),
            "distinct_patients": F.sum("distinct_patients"),
            "net_revenue": F.sum("net_revenue"),
            "completion_rate": F.max("completion_rate"),
        },
    )
    names = staff.select(F.col("id").alias("_sid"), F.col("full_name").alias("doctor_name"))
    zero = F.lit(0).cast("bigint")
    return lined.join(names, F.col("doctor_id") == F.col("_sid"), "left").select(
        "doctor_id",
        "doctor_name",
        F.coalesce(F.col("visits").cast("bigint"), zero).alias("visits"),
        F.coalesce(F.col("distinct_patients").cast("bigint"), zero).alias("distinct_patients"),
        F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("net_revenue"),
        F.col("completion_rate").cast("double").alias("completion_rate"),
    )


def department_monthly_kpis(visit_rows: DataFrame, admission_facts: DataFrame, revenue_lines: DataFrame) -> DataFrame:
    """Visits, admissions and issued net revenue per department and month."""
    visits = visit_rows.groupBy("section_id", R.month_start(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    admissions = admission_facts.groupBy("section_id", R.month_start(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("admissions")
    )
    revenue = revenue_lines.groupBy("section_id", R.month_start(F.col("billing_date")).alias("month")).agg(
        F.sum("net_amount").alias("net_revenue")
    )
    lined = _side_by_side(
        [visits, admissions, revenue],
        ["section_id", "month"],
        {"visits": F.sum("visits"), "admissions": F.sum("admissions"), "net_revenue": F.sum("net_revenue")},
    )
    zero = F.lit(0).cast("bigint")
    return lined.select(
        "section_id",
        "month",
        F.coalesce(F.col("visits").cast("bigint"), zero).alias("visits"),
        F.coalesce(F.col("admissions").cast("bigint"), zero).alias("admissions"),
        F.coalesce(F.col("net_revenue"), F.lit(0).cast("decimal(22,2)")).cast("decimal(22,2)").alias("net_revenue"),
    )


def patient_account_summary(
    patients: DataFrame,
    visits: DataFrame,
    admissions: DataFrame,
    line_amounts: DataFrame,
    collections: DataFrame,
) -> DataFrame:
    """Per registered patient: encounters, issued billing, amount owed, collected and balance.

    ``line_amounts`` holds ``billed_net`` and ``to_collect`` per patient (see
    ``views.patient_line_amounts``). Every source is summed per patient first, so the walk-in placeholder's
    many rows are combined on the map side; the final join is patient to
    patient-grain rows on a unique key.
    """
    amount = "decimal(22,2)"
    parts = [
        visits.groupBy("patient_id").agg(F.count(F.lit(1)).alias("visits")),
        admissions.groupBy("patient_id").agg(F.count(F.lit(1)).alias("admissions")),
        line_amounts,
        collections.groupBy("patient_id").agg(
            F.sum(F.when(F.col("payment_code") == R.PAYMENT, F.col("amount"))).alias("payments"),
            F.sum(F.when(F.col("payment_code") == R.DOWN_PAYMENT, F.col("amount"))).alias("down_payments"),
            F.sum(F.when(F.col("payment_code") == R.REFUND, F.col("amount"))).alias("refunds"),
        ),
    ]
    lined = _side_by_side(
        [p.where(F.col("patient_id").isNotNull()) for p in parts],
        ["patient_id"],
        {
            "visits": F.sum("visits"),
            "admissions": F.sum("admissions"),
            "billed_net": F.sum("billed_net"),
            "to_collect": F.sum("to_collect"),
            "payments": F.sum("payments"),
            "down_payments": F.sum("down_payments"),
            "refunds": F.sum("refunds"),
        },
    ).withColumnRenamed("patient_id", "_pid")
    zero_n = F.lit(0).cast("bigint")
    zero_m = F.lit(0).cast(amount)

    def money(c: str) -> Column:
        return F.coalesce(F.col(c).cast(amount), zero_m)

    joined = patients.select(F.col("id").alias("patient_id")).join(lined, F.col("patient_id") == F.col("_pid"), "left")
    collected = R.net_collected(money("payments"), money("down_payments"), money("refunds"))
    return joined.select(
        "patient_id",
        F.coalesce(F.col("visits").cast("bigint"), zero_n).alias("visits"),
        F.coalesce(F.col("admissions").cast("bigint"), zero_n).alias("admissions"),
        money("billed_net").alias("billed_net"),
        money("to_collect").alias("to_collect"),
        collected.alias("collected"),
        (money("to_collect") - collected).alias("balance"),
    )


def revenue_vs_collections_by_month(revenue_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Patient-share revenue against net collected per month.

    Patient-share revenue is issued Cash and Copayment revenue on its billing
    month; net collected is payments plus down payments minus refunds on the
    receipt month. ``gap`` is what the month billed to patients and did not
    collect in the same month; ``collection_rate`` is collected over revenue.
    """
    patient_share = revenue_lines.where(F.col("revenue_type").isin("Cash", "Copayment"))
    revenue_part = patient_share.groupBy(R.month_start(F.col("billing_date")).alias("month")).agg(
        F.sum("net_amount").alias("patient_revenue")
    )
    collected_part = receipts.groupBy(R.month_start(F.col("date_key")).alias("month")).agg(
        F.sum(F.when(F.col("payment_code") == R.PAYMENT, F.col("amount"))).alias("payments"),
        F.sum(F.when(F.col("payment_code") == R.DOWN_PAYMENT, F.col("amount"))).alias("down_payments"),
        F.sum(F.when(F.col("payment_code") == R.REFUND, F.col("amount"))).alias("refunds"),
    )
    lined = _side_by_side(
        [revenue_part, collected_part],
        ["month"],
        {
            "patient_revenue": F.sum("patient_revenue"),
            "payments": F.sum("payments"),
            "down_payments": F.sum("down_payments"),
            "refunds": F.sum("refunds"),
        },
    )
    amount = "decimal(22,2)"
    zero = F.lit(0).cast(amount)

    def money(c: str) -> Column:
        return F.coalesce(F.col(c).cast(amount), zero)

    collected = R.net_collected(money("payments"), money("down_payments"), money("refunds"))
    return lined.select(
        "month",
        money("patient_revenue").alias("patient_revenue"),
        collected.alias("net_collected"),
        (money("patient_revenue") - collected).alias("gap"),
        R.ratio(collected, money("patient_revenue")).alias("collection_rate"),
    )


# ---------------------------------------------------------------------------
# SQL statements of the same reports.

DOCTOR_SCORECARD_SQL = f"""
WITH rl AS ({REVENUE_LINES_SQL}), ar AS ({APPOINTMENT_RATES_BY_DOCTOR_SQL}),
v AS (SELECT doctor_id, count(*) AS visits, count(DISTINCT patient_id) AS dp FROM visits
      WHERE doctor_id IS NOT NULL GROUP BY 1),
r AS (SELECT staff_id AS doctor_id, sum(net_amount) AS net FROM rl WHERE staff_id IS NOT NULL GROUP BY 1),
ids AS (SELECT doctor_id FROM v UNION SELECT doctor_id FROM r
        UNION SELECT resource_id FROM ar WHERE resource_id IS NOT NULL)
SELECT ids.doctor_id, s.full_name AS doctor_name, COALESCE(v.visits, 0) AS visits,
       COALESCE(v.dp, 0) AS distinct_patients, CAST(COALESCE(r.net, 0) AS DECIMAL(22,2)) AS net_revenue,
       ar.completion_rate
FROM ids LEFT JOIN v ON v.doctor_id = ids.doctor_id LEFT JOIN r ON r.doctor_id = ids.doctor_id
LEFT JOIN ar ON ar.resource_id = ids.doctor_id LEFT JOIN staff s ON s.id = ids.doctor_id
"""

DEPARTMENT_MONTHLY_KPIS_SQL = f"""
WITH rl AS ({REVENUE_LINES_SQL}), af AS ({ADMISSION_FACTS_SQL}),
u AS (
  SELECT section_id, CAST(date_trunc('month', CAST(visit_date AS DATE)) AS DATE) AS month,
         1 AS v, 0 AS a, CAST(0 AS DECIMAL(12,2)) AS n FROM visits
  UNION ALL
  SELECT section_id, CAST(date_trunc('month', date_key) AS DATE), 0, 1, 0 FROM af
  UNION ALL
  SELECT section_id, CAST(date_trunc('month', billing_date) AS DATE), 0, 0, net_amount FROM rl
)
SELECT section_id, month, CAST(sum(v) AS BIGINT) AS visits, CAST(sum(a) AS BIGINT) AS admissions,
       CAST(sum(n) AS DECIMAL(22,2)) AS net_revenue
FROM u GROUP BY 1, 2
"""

PATIENT_ACCOUNT_SUMMARY_SQL = f"""
WITH rl AS ({REVENUE_LINES_SQL}), bal AS ({COLLECTION_BALANCE_BY_PATIENT_SQL}),
v AS (SELECT patient_id, count(*) AS n FROM visits GROUP BY 1),
a AS (SELECT patient_id, count(*) AS n FROM admissions GROUP BY 1),
r AS (SELECT patient_id, sum(net_amount) AS net FROM rl GROUP BY 1)
SELECT p.id AS patient_id, COALESCE(v.n, 0) AS visits, COALESCE(a.n, 0) AS admissions,
       CAST(COALESCE(r.net, 0) AS DECIMAL(22,2)) AS billed_net,
       CAST(COALESCE(bal.to_collect, 0) AS DECIMAL(22,2)) AS to_collect,
       CAST(COALESCE(bal.collected, 0) AS DECIMAL(24,2)) AS collected,
       CAST(COALESCE(bal.balance, 0) AS DECIMAL(25,2)) AS balance
FROM patients p LEFT JOIN v ON v.patient_id = p.id LEFT JOIN a ON a.patient_id = p.id
LEFT JOIN r ON r.patient_id = p.id LEFT JOIN bal ON bal.patient_id = p.id
"""

REVENUE_VS_COLLECTIONS_BY_MONTH_SQL = f"""
WITH rl AS ({REVENUE_LINES_SQL}),
r AS (
  SELECT DISTINCT ON (id) * FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4)
),
u AS (
  SELECT CAST(date_trunc('month', billing_date) AS DATE) AS month, net_amount AS rev, CAST(0 AS DECIMAL(12,2)) AS col
  FROM rl WHERE revenue_type IN ('Cash', 'Copayment')
  UNION ALL
  SELECT CAST(date_trunc('month', CAST(created_date AS DATE)) AS DATE), 0,
         CASE WHEN payment_code = 2 THEN -amount ELSE amount END
  FROM r
), g AS (SELECT month, sum(rev) AS rev, sum(col) AS col FROM u GROUP BY 1)
SELECT month, CAST(rev AS DECIMAL(22,2)) AS patient_revenue, CAST(col AS DECIMAL(24,2)) AS net_collected,
       CAST(rev - col AS DECIMAL(25,2)) AS gap,
       CAST(col AS DOUBLE) / NULLIF(CAST(rev AS DOUBLE), 0) AS collection_rate
FROM g
"""
