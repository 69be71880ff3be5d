"""Revenue page measures over the revenue lines view.

Every measure aggregates first (partial aggregation on the map side, then one
shuffle of group-grain rows) and attaches labels after aggregating, so a hot
doctor or department never funnels its lines through one task.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines
from wardline.operators.joins import lookup_titles
from wardline.plans.views import CURRENT_LINES_SQL, REVENUE_LINES_SQL


def revenue_summary(revenue_lines: DataFrame, by: list[str]) -> DataFrame:
    """Line count and gross, net and discount totals per group; NULL keys are groups."""
    return revenue_lines.groupBy(*by).agg(
        F.count(F.lit(1)).alias("lines"),
        F.sum("gross_amount").alias("gross"),
        F.sum("net_amount").alias("net"),
        F.sum("discount_amt").alias("discount"),
    )


def revenue_by_department(revenue_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    sums = revenue_summary(revenue_lines, ["section_id"])
    titles = lookup_titles(lookups, "SECTION").select(
        F.col("code").alias("_code"), F.col("title").alias("section_title")
    )
    return sums.join(titles, F.col("section_id") == F.col("_code"), "left").select(
        "section_id", "section_title", "lines", "gross", "net", "discount"
    )


def revenue_by_doctor(revenue_lines: DataFrame, staff: DataFrame) -> DataFrame:
    sums = revenue_summary(revenue_lines, ["staff_id"])
    names = staff.select(F.col("id").alias("_sid"), F.col("full_name").alias("doctor_name"))
    return sums.join(names, F.col("staff_id") == F.col("_sid"), "left").select(
        "staff_id", "doctor_name", "lines", "gross", "net", "discount"
    )


def revenue_by_payer(revenue_lines: DataFrame, lookups: DataFrame) -> DataFrame:
    """Per payer; patient-paid lines (NULL payer) and placeholder payer 0 are their own groups."""
    sums = revenue_summary(revenue_lines, ["payer_id"])
    titles = lookup_titles(lookups, "PAYER").select(
        F.col("code").alias("_code"), F.col("title").alias("payer_title")
    )
    return sums.join(titles, F.col("payer_id") == F.col("_code"), "left").select(
        "payer_id", "payer_title", "lines", "gross", "net", "discount"
    )


def revenue_by_month(revenue_lines: DataFrame) -> DataFrame:
    monthly = revenue_lines.withColumn("month", R.month_start(F.col("billing_date")))
    return revenue_summary(monthly, ["month", "patient_type_label"]).select(
        "month", "patient_type_label", "lines", "gross", "net", "discount"
    )


def revenue_mix(revenue_lines: DataFrame, by: list[str]) -> DataFrame:
    """Net revenue per revenue type within each ``by`` group, with its share of the group."""
    sums = revenue_lines.groupBy(*by, "revenue_type").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net")
    )
    group_total = F.sum("net").over(Window.partitionBy(*by)) if by else F.sum("net").over(Window.partitionBy())
    return sums.withColumn("share", R.ratio(F.col("net"), group_total))


def revenue_mix_by_patient_type(revenue_lines: DataFrame) -> DataFrame:
    """How issued revenue splits into Cash, Credit and Copayment for IPD and OPD."""
    return revenue_mix(revenue_lines, ["patient_type_label"]).select(
        "patient_type_label", "revenue_type", "lines", "net", "share"
    )


def revenue_mix_by_department(revenue_lines: DataFrame) -> DataFrame:
    return revenue_mix(revenue_lines, ["section_id"]).select(
        "section_id", "revenue_type", "lines", "net", "share"
    )


def revenue_yoy_monthly(revenue_lines: DataFrame) -> DataFrame:
    """Monthly net against the same month a year earlier (a calendar self-join, not ``lag``)."""
    monthly = (
        revenue_lines.groupBy(R.month_start(F.col("billing_date")).alias("month"))
        .agg(F.sum("net_amount").alias("net"))
        .where(F.col("month").isNotNull())
    )
    prior = monthly.select(
        F.add_months(F.col("month"), 12).alias("_next_year_month"), F.col("net").alias("prior_net")
    )
    out = monthly.join(prior, F.col("month") == F.col("_next_year_month"), "left")
    return _with_variance(out).select("month", "net", "prior_net", "variance", "variance_pct", "trend")


def revenue_yoy_yearly(revenue_lines: DataFrame) -> DataFrame:
    """Yearly net per department against the same department's previous year."""
    yearly = (
        revenue_lines.groupBy("section_id", F.year("billing_date").alias("year"))
        .agg(F.sum("net_amount").alias("net"))
        .where(F.col("year").isNotNull())
    )
    prior = yearly.select(
        F.col("section_id").alias("_p_section"),
        (F.col("year") + 1).alias("_p_year"),
        F.col("net").alias("prior_net"),
    )
    cond = F.col("section_id").eqNullSafe(F.col("_p_section")) & (F.col("year") == F.col("_p_year"))
    out = yearly.join(prior, cond, "left")
    return _with_variance(out).select(
        "section_id", "year", "net", "prior_net", "variance", "variance_pct", "trend"
    )


def _with_variance(df: DataFrame) -> DataFrame:
    variance = F.col("net") - F.col("prior_net")
    return (
        df.withColumn("variance", variance)
        .withColumn("variance_pct", R.ratio(F.col("variance"), F.col("prior_net")))
        .withColumn("trend", R.trend(F.col("variance")))
    )


def top_doctors_by_revenue(revenue_lines: DataFrame, staff: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` doctors with the most issued net revenue and their share of all revenue.

    The top-k is a distributed ``TakeOrderedAndProject`` over doctor-grain sums;
    the all-revenue total is a scalar subquery over the same sums, not a join,
    and the aggregation's shuffle is shared by both.
    """
    per_staff = revenue_lines.groupBy("staff_id").agg(F.sum("net_amount").alias("net"))
    # the all-revenue total (NULL staff included) is summed from the same doctor-grain rows
    total = per_staff.agg(F.sum("net")).scalar()
    top = (
        per_staff.where(F.col("staff_id").isNotNull())
        .orderBy(F.col("net").desc(), F.col("staff_id").asc())
        .limit(k)
    )
    order = Window.orderBy(F.col("net").desc(), F.col("staff_id").asc())
    ranked = top.withColumn("rank", F.row_number().over(order).cast("int")).withColumn(
        "cumulative_net", F.sum("net").over(order.rowsBetween(Window.unboundedPreceding, 0))
    )
    names = staff.select(F.col("id").alias("_sid"), F.col("full_name").alias("doctor_name"))
    return ranked.join(names, F.col("staff_id") == F.col("_sid"), "left").select(
        "rank",
        "staff_id",
        "doctor_name",
        "net",
        R.ratio(F.col("net"), total).alias("share"),
        R.ratio(F.col("cumulative_net"), total).alias("cumulative_share"),
    )


def payer_mix_by_month(revenue_lines: DataFrame) -> DataFrame:
    """Monthly split of insured (Credit) revenue among payers."""
    credit = revenue_lines.where(F.col("revenue_type") == "Credit")
    sums = credit.groupBy(R.month_start(F.col("billing_date")).alias("month"), "payer_id").agg(
        F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net")
    )
    month_total = F.sum("net").over(Window.partitionBy("month"))
    return sums.select("month", "payer_id", "lines", "net", R.ratio(F.col("net"), month_total).alias("share"))


# Age bands of insured revenue, by days from the billing date to the reporting date.
CLAIM_AGE_BANDS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))
CLAIM_AGE_OLDEST = "181+"


def payer_claim_aging(
    revenue_lines: DataFrame, lookups: DataFrame, as_of: dt.date | str | None = R.DEFAULT_AS_OF
) -> DataFrame:
    """Insured (Credit) revenue per payer by age since the billing date, for claim follow-up.

    ``days`` counts midnights from the billing date to the reporting date; lines
    billed after the reporting date fall in the youngest band.
    """
    days = F.datediff(R.as_of_date(as_of), F.col("billing_date"))
    band = None
    for label, upper in CLAIM_AGE_BANDS:
        band = F.when(days <= upper, label) if band is None else band.when(days <= upper, label)
    band = band.otherwise(CLAIM_AGE_OLDEST)
    sums = (
        revenue_lines.where(F.col("revenue_type") == "Credit")
        .groupBy("payer_id", band.alias("age_band"))
        .agg(F.count(F.lit(1)).alias("lines"), F.sum("net_amount").alias("net"), F.max(days).alias("oldest_days"))
    )
    titles = lookup_titles(lookups, "PAYER").select(F.col("code").alias("_code"), F.col("title").alias("payer_title"))
    return sums.join(titles, F.col("payer_id") == F.col("_code"), "left").select(
        "payer_id", "payer_title", "age_band", "lines", "net", F.col("oldest_days").cast("int").alias("oldest_days")
    )


def statement_turnaround_by_month(statements: DataFrame) -> DataFrame:
    """How long issued statements stayed open, per issue month and patient type.

    ``days_open`` counts midnights from a statement's creation to its issue, so
    an inpatient bill that opens at admission and is issued at discharge shows
    the billing delay of the stay. Statements issued before their creation
    date are counted apart as a data-quality signal and left out of the bands.
    One grouped pass over the statements, partially aggregated before the
    shuffle; nothing depends on any single patient or encounter.
    """
    issued = statements.where(
        (F.col("status") == R.STATEMENT_ISSUED) & F.col("issue_date").isNotNull() & F.col("created_date").isNotNull()
    )
    days = F.datediff(F.to_date(F.col("issue_date")), F.to_date(F.col("created_date")))
    in_order = F.when(days >= 0, days)
    return (
        issued.groupBy(R.month_start(F.col("issue_date")).alias("issue_month"), "patient_type_id")
        .agg(
            F.count(F.lit(1)).alias("statements"),
            F.avg(in_order).alias("average_days_open"),
            F.max(in_order).alias("max_days_open"),
            F.count_if(days < 0).alias("issued_before_created"),
            F.count_if(days == 0).alias("same_day"),
            F.count_if(days.between(1, 7)).alias("days_1_7"),
            F.count_if(days.between(8, 14)).alias("days_8_14"),
            F.count_if(days >= 15).alias("days_15_plus"),
        )
        .select(
            "issue_month",
            "patient_type_id",
            R.decode(F.col("patient_type_id"), R.PATIENT_TYPE_LABELS).alias("patient_type"),
            "statements",
            "average_days_open",
            "max_days_open",
            "issued_before_created",
            "same_day",
            "days_1_7",
            "days_8_14",
            "days_15_plus",
        )
    )


# Age bands of open statements, by days from creation to the reporting date.
OPEN_STATEMENT_AGE_BANDS = (("0-7", 7), ("8-30", 30), ("31-90", 90))
OPEN_STATEMENT_OLDEST = "91+"


def open_statement_aging(
    bill_lines: DataFrame,
    statements: DataFrame,
    as_of: dt.date | str | None = R.DEFAULT_AS_OF,
    lines_are_current: bool = False,
) -> DataFrame:
    """Statements still open on the reporting date, by patient type and days since creation.

    The billing team's work queue: per band, how many open statements wait, how
    many billable current lines they hold and the net amount not yet issued.
    Statements created after the reporting date fall in the youngest band; open
    statements without a creation date are kept with a NULL band. Lines are
    summed per statement (partially, before the shuffle) and only those sums
    meet the open statements, so a statement with very many lines never moves
    through the join row by row.
    """
    lines = bill_lines if lines_are_current else current_bill_lines(bill_lines)
    per_statement = (
        lines.where(R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id")))
        .groupBy("statement_id")
        .agg(F.count(F.lit(1)).alias("_lines"), F.sum("net_amount").alias("_net"))
    )
    days = F.datediff(R.as_of_date(as_of), F.to_date(F.col("created_date")))
    band = None
    for label, upper in OPEN_STATEMENT_AGE_BANDS:
        band = F.when(days <= upper, label) if band is None else band.when(days <= upper, label)
    band = band.when(days.isNotNull(), OPEN_STATEMENT_OLDEST)
    waiting = statements.where(F.col("status") == R.STATEMENT_OPEN).select(
        F.col("id").alias("_sid"), "patient_type_id", days.alias("_days"), band.alias("age_band")
    )
    joined = waiting.join(per_statement, F.col("_sid") == F.col("statement_id"), "left")
    return joined.groupBy("patient_type_id", "age_band").agg(
        F.count(F.lit(1)).alias("statements"),
        F.coalesce(F.sum("_lines"), F.lit(0)).cast("bigint").alias("lines"),
        F.coalesce(F.sum("_net"), F.lit(0)).cast("decimal(22,2)").alias("net"),
        F.max("_days").alias("oldest_days"),
    ).select(
        "patient_type_id",
        R.decode(F.col("patient_type_id"), R.PATIENT_TYPE_LABELS).alias("patient_type"),
        "age_band",
        "statements",
        "lines",
        "net",
        "oldest_days",
    )


# ---------------------------------------------------------------------------
# SQL statements of the same measures.

_RL = f"WITH revenue_lines AS ({REVENUE_LINES_SQL})"

_SECTION_TITLES = """
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = '{group}' GROUP BY code
"""

REVENUE_BY_DEPARTMENT_SQL = f"""{_RL}, t AS ({_SECTION_TITLES.format(group='SECTION')})
SELECT r.section_id, t.title AS section_title, count(*) AS lines,
       CAST(sum(gross_amount) AS DECIMAL(23,2)) AS gross,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS discount
FROM revenue_lines r LEFT JOIN t ON t.code = r.section_id
GROUP BY r.section_id, t.title
"""

REVENUE_BY_DOCTOR_SQL = f"""{_RL}
SELECT r.staff_id, s.full_name AS doctor_name, count(*) AS lines,
       CAST(sum(gross_amount) AS DECIMAL(23,2)) AS gross,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS discount
FROM revenue_lines r LEFT JOIN staff s ON s.id = r.staff_id
GROUP BY r.staff_id, s.full_name
"""

REVENUE_BY_PAYER_SQL = f"""{_RL}, t AS ({_SECTION_TITLES.format(group='PAYER')})
SELECT r.payer_id, t.title AS payer_title, count(*) AS lines,
       CAST(sum(gross_amount) AS DECIMAL(23,2)) AS gross,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS discount
FROM revenue_lines r LEFT JOIN t ON t.code = r.payer_id
GROUP BY r.payer_id, t.title
"""

REVENUE_BY_MONTH_SQL = f"""{_RL}
SELECT CAST(date_trunc('month', billing_date) AS DATE) AS month, patient_type_label,
       count(*) AS lines,
       CAST(sum(gross_amount) AS DECIMAL(23,2)) AS gross,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS discount
FROM revenue_lines GROUP BY 1, 2
"""

REVENUE_MIX_BY_PATIENT_TYPE_SQL = f"""{_RL}, g AS (
  SELECT patient_type_label, revenue_type, count(*) AS lines, sum(net_amount) AS net
  FROM revenue_lines GROUP BY 1, 2
)
SELECT patient_type_label, revenue_type, lines, CAST(net AS DECIMAL(22,2)) AS net,
       CAST(net AS DOUBLE) / NULLIF(CAST(sum(net) OVER (PARTITION BY patient_type_label) AS DOUBLE), 0)
         AS share
FROM g
"""

REVENUE_MIX_BY_DEPARTMENT_SQL = f"""{_RL}, g AS (
  SELECT section_id, revenue_type, count(*) AS lines, sum(net_amount) AS net
  FROM revenue_lines GROUP BY 1, 2
)
SELECT section_id, revenue_type, lines, CAST(net AS DECIMAL(22,2)) AS net,
       CAST(net AS DOUBLE) / NULLIF(CAST(sum(net) OVER (PARTITION BY section_id) AS DOUBLE), 0) AS share
FROM g
"""

REVENUE_YOY_MONTHLY_SQL = f"""{_RL}, m AS (
  SELECT CAST(date_trunc('month', billing_date) AS DATE) AS month, sum(net_amount) AS net
  FROM revenue_lines WHERE billing_date IS NOT NULL GROUP BY 1
)
SELECT m.month, CAST(m.net AS DECIMAL(22,2)) AS net, CAST(p.net AS DECIMAL(22,2)) AS prior_net,
       CAST(m.net - p.net AS DECIMAL(23,2)) AS variance,
       CAST(m.net - p.net AS DOUBLE) / NULLIF(CAST(p.net AS DOUBLE), 0) AS variance_pct,
       CASE WHEN m.net - p.net > 0 THEN 'up' WHEN m.net - p.net < 0 THEN 'down'
            WHEN m.net - p.net = 0 THEN 'flat' END AS trend
FROM m LEFT JOIN m p ON p.month = CAST(m.month - INTERVAL 12 MONTH AS DATE)
"""

REVENUE_YOY_YEARLY_SQL = f"""{_RL}, y AS (
  SELECT section_id, CAST(year(billing_date) AS INTEGER) AS year, sum(net_amount) AS net
  FROM revenue_lines WHERE billing_date IS NOT NULL GROUP BY 1, 2
)
SELECT y.section_id, y.year, CAST(y.net AS DECIMAL(22,2)) AS net,
       CAST(p.net AS DECIMAL(22,2)) AS prior_net,
       CAST(y.net - p.net AS DECIMAL(23,2)) AS variance,
       CAST(y.net - p.net AS DOUBLE) / NULLIF(CAST(p.net AS DOUBLE), 0) AS variance_pct,
       CASE WHEN y.net - p.net > 0 THEN 'up' WHEN y.net - p.net < 0 THEN 'down'
            WHEN y.net - p.net = 0 THEN 'flat' END AS trend
FROM y LEFT JOIN y p ON p.section_id IS NOT DISTINCT FROM y.section_id AND p.year = y.year - 1
"""

TOP_DOCTORS_BY_REVENUE_SQL = f"""{_RL}, d AS (
  SELECT staff_id, sum(net_amount) AS net FROM revenue_lines
  WHERE staff_id IS NOT NULL GROUP BY 1
), tot AS (SELECT sum(net_amount) AS total FROM revenue_lines),
ranked AS (
  SELECT staff_id, net, row_number() OVER (ORDER BY net DESC, staff_id ASC) AS rank,
         sum(net) OVER (ORDER BY net DESC, staff_id ASC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
           AS cum_net
  FROM d
)
SELECT CAST(r.rank AS INTEGER) AS rank, r.staff_id, s.full_name AS doctor_name,
       CAST(r.net AS DECIMAL(22,2)) AS net,
       CAST(r.net AS DOUBLE) / NULLIF(CAST(tot.total AS DOUBLE), 0) AS share,
       CAST(r.cum_net AS DOUBLE) / NULLIF(CAST(tot.total AS DOUBLE), 0) AS cumulative_share
FROM ranked r CROSS JOIN tot LEFT JOIN staff s ON s.id = r.staff_id
WHERE r.rank <= 10
"""

PAYER_MIX_BY_MONTH_SQL = f"""{_RL}, g AS (
  SELECT CAST(date_trunc('month', billing_date) AS DATE) AS month, payer_id,
         count(*) AS lines, sum(net_amount) AS net
  FROM revenue_lines WHERE revenue_type = 'Credit' GROUP BY 1, 2
)
SELECT month, payer_id, lines, CAST(net AS DECIMAL(22,2)) AS net,
       CAST(net AS DOUBLE) / NULLIF(CAST(sum(net) OVER (PARTITION BY month) AS DOUBLE), 0) AS share
FROM g
"""

PAYER_CLAIM_AGING_SQL = f"""{_RL}, t AS ({_SECTION_TITLES.format(group='PAYER')}),
a AS (
  SELECT payer_id, net_amount, DATE '2025-01-01' - billing_date AS days FROM revenue_lines
  WHERE revenue_type = 'Credit'
), b AS (
  SELECT payer_id, net_amount, days,
         CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
              WHEN days <= 180 THEN '91-180' ELSE '181+' END AS age_band
  FROM a
)
SELECT b.payer_id, t.title AS payer_title, age_band, count(*) AS lines,
       CAST(sum(net_amount) AS DECIMAL(22,2)) AS net, CAST(max(days) AS INTEGER) AS oldest_days
FROM b LEFT JOIN t ON t.code = b.payer_id
GROUP BY b.payer_id, t.title, age_band
"""

STATEMENT_TURNAROUND_BY_MONTH_SQL = """
WITH s AS (
  SELECT issue_date, patient_type_id, CAST(issue_date AS DATE) - CAST(created_date AS DATE) AS days
  FROM statements WHERE status = 3 AND issue_date IS NOT NULL AND created_date IS NOT NULL
)
SELECT CAST(date_trunc('month', issue_date) AS DATE) AS issue_month, patient_type_id,
       CASE patient_type_id WHEN 1 THEN 'IPD' WHEN 2 THEN 'OPD' END AS patient_type,
       count(*) AS statements,
       avg(days) FILTER (WHERE days >= 0) AS average_days_open,
       CAST(max(days) FILTER (WHERE days >= 0) AS INTEGER) AS max_days_open,
       count(*) FILTER (WHERE days < 0) AS issued_before_created,
       count(*) FILTER (WHERE days = 0) AS same_day,
       count(*) FILTER (WHERE days BETWEEN 1 AND 7) AS days_1_7,
       count(*) FILTER (WHERE days BETWEEN 8 AND 14) AS days_8_14,
       count(*) FILTER (WHERE days >= 15) AS days_15_plus
FROM s GROUP BY 1, 2, 3
"""

OPEN_STATEMENT_AGING_SQL = f"""
WITH cur AS ({CURRENT_LINES_SQL}), l AS (
  SELECT statement_id, count(*) AS n, sum(net_amount) AS net FROM cur
  WHERE status = 1 AND net_amount >= 0 AND action_id IS NOT NULL GROUP BY 1
), o AS (
  SELECT id, patient_type_id, DATE '2025-01-01' - CAST(created_date AS DATE) AS days
  FROM statements WHERE status = 1
)
SELECT o.patient_type_id, CASE o.patient_type_id WHEN 1 THEN 'IPD' WHEN 2 THEN 'OPD' END AS patient_type,
       CASE WHEN days IS NULL THEN NULL WHEN days <= 7 THEN '0-7' WHEN days <= 30 THEN '8-30'
            WHEN days <= 90 THEN '31-90' ELSE '91+' END AS age_band,
       count(*) AS statements, CAST(coalesce(sum(l.n), 0) AS BIGINT) AS lines,
       CAST(coalesce(sum(l.net), 0) AS DECIMAL(22,2)) AS net, CAST(max(days) AS INTEGER) AS oldest_days
FROM o LEFT JOIN l ON l.statement_id = o.id GROUP BY 1, 2, 3
"""
