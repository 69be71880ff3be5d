"""The views as they stood on a past date, and how closed months changed since.

Statuses come from the status logs, amounts from the versions of each bill line. Nothing
recorded at or after the moment asked for takes part.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.plans import views as V


def known_before(moment: Column, value: Column) -> Column:
    """A time that was only known once it had passed: null if it lies at or after ``moment``."""
    return F.when(value < moment, value)


def status_before(history: DataFrame, owner: str, moment: Column) -> DataFrame:
    """The status of every ``owner`` just before ``moment``: its latest log entry, ties by the larger id."""
    latest = F.max_by("status", F.struct("changed_at", "id"))
    return history.where(F.col("changed_at") < moment).groupBy(F.col(owner).alias("id")).agg(latest.alias("status"))


def past_views(
    statements: DataFrame,
    statement_history: DataFrame,
    admissions: DataFrame,
    admission_history: DataFrame,
    bill_lines: DataFrame,
    visits: DataFrame,
    as_of: dt.date,
) -> dict[str, DataFrame]:
    """Revenue, receivables and admissions as they would have been reported on ``as_of``.

    Statements and admissions without a log entry before that day didn't exist yet.
    """
    moment = F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz")

    def as_then(rows: DataFrame, history: DataFrame, owner: str) -> DataFrame:
        times = {c: known_before(moment, F.col(c)) for c in ("issue_date", "discharge_date") if c in rows.columns}
        then = rows.drop("status").join(status_before(history, owner, moment), "id").withColumns(times)
        return then.select(*rows.columns)

    past_statements = as_then(statements, statement_history, "statement_id")
    past_admissions = as_then(admissions, admission_history, "admission_id")
    lines = bill_lines.where(F.col("updated_at") < moment)
    return {
        "revenue_lines": V.revenue_lines(lines, past_statements, visits, past_admissions),
        "patient_receivables": V.patient_receivables(lines, past_statements),
        "admission_facts": V.admission_facts(past_admissions, as_of),
    }


VIEW_TOTALS = {
    "revenue_lines": "net_amount",
    "patient_receivables": "total_to_collect",
    "admission_facts": "length_of_stay",
}


def monthly_totals(views: dict[str, DataFrame]) -> DataFrame:
    """Rows and total of each view per ``month``, for views that carry that column."""
    parts = [
        df.groupBy(F.lit(name).alias("view_name"), "month").agg(
            F.count(F.lit(1)).alias("row_count"), F.sum(VIEW_TOTALS[name]).cast("decimal(22,2)").alias("total")
        )
        for name, df in views.items()
    ]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def closing_lines(statements: DataFrame, statement_history: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Every revenue line as reported when its month closed: ``month``, ``id`` and ``net_amount``.

    A statement can only be reported at the close of two months: that of its issue, and that of
    its creation if it was issued later or never. So all months are met in one pass, each by the
    log entries and line versions before its own close.
    """
    created, issued = (F.trunc(F.col(c).cast("date"), "month") for c in ("created_date", "issue_date"))
    months = F.array_compact(F.array(issued, F.when(issued.isNull() | (issued > created), created)))
    reported = (
        statements.select(F.col("id").alias("statement_id"), F.explode(months).alias("month"))
        .withColumn("close", F.add_months("month", 1).cast("timestamp_ntz"))
    )
    entries = statement_history.select("statement_id", "status", "changed_at", F.col("id").alias("entry_id"))
    then_issued = (
        reported.join(entries, "statement_id").where(F.col("changed_at") < F.col("close"))
        .groupBy("statement_id", "month", "close")
        .agg(F.max_by("status", F.struct("changed_at", "entry_id")).alias("status"))
        .where(F.col("status") == R.STATEMENT_ISSUED)
    )
    versions = bill_lines.select(
        "id", "statement_id", "net_amount", "status", "action_id", "updated_at"
    ).dropDuplicates(["id", "updated_at"])
    until = F.lead("updated_at").over(Window.partitionBy("id").orderBy("updated_at"))
    billable = versions.withColumn("until", until).where(
        R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id"))
    )
    valid = (F.col("updated_at") < F.col("close")) & (F.col("until").isNull() | (F.col("until") >= F.col("close")))
    return billable.drop("status").join(then_issued, "statement_id").where(valid).select("month", "id", "net_amount")


def revenue_restatement(statements: DataFrame, statement_history: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Issued revenue per month at its close and today, and the lines that make the difference."""
    today = V.issued_lines(bill_lines, statements).select(
        R.month_start(F.col("billing_date")).alias("month"), "id", F.col("net_amount").alias("now")
    )
    then = closing_lines(statements, statement_history, bill_lines).withColumnRenamed("net_amount", "closing")
    lines = then.unionByName(today, allowMissingColumns=True).groupBy("month", "id").agg(
        F.max("closing").alias("closing"), F.max("now").alias("now")
    )

    def total(amount: Column, kind: str = "decimal(22,2)") -> Column:
        return F.coalesce(F.sum(amount), F.lit(0)).cast(kind)

    both = F.col("closing").isNotNull() & F.col("now").isNotNull()
    return lines.groupBy("month").agg(
        total(F.col("closing")).alias("closing_net"),
        total(F.when(F.col("closing").isNull(), F.col("now"))).alias("added_net"),
        total(F.when(F.col("now").isNull(), F.col("closing"))).alias("removed_net"),
        total(F.when(both, F.col("now") - F.col("closing")), "decimal(23,2)").alias("repriced_net"),
        total(F.col("now")).alias("current_net"),
    )


# ---------------------------------------------------------------------------
# The tables as they stood at :moment, under their own names, for a statement over the views.

PAST_TABLES_SQL = """
statements AS (
  SELECT s.* REPLACE (h.status AS status,
                      CASE WHEN issue_date < TIMESTAMP ':moment' THEN issue_date END AS issue_date,
                      CASE WHEN discharge_date < TIMESTAMP ':moment' THEN discharge_date END AS discharge_date)
  FROM statements s JOIN (
    SELECT statement_id, status FROM statement_history WHERE changed_at < TIMESTAMP ':moment'
    QUALIFY row_number() OVER (PARTITION BY statement_id ORDER BY changed_at DESC, id DESC) = 1) h ON h.statement_id = s.id),
admissions AS (
  SELECT a.* REPLACE (h.status AS status,
                      CASE WHEN discharge_date < TIMESTAMP ':moment' THEN discharge_date END AS discharge_date)
  FROM admissions a JOIN (
    SELECT admission_id, status FROM admission_history WHERE changed_at < TIMESTAMP ':moment'
    QUALIFY row_number() OVER (PARTITION BY admission_id ORDER BY changed_at DESC, id DESC) = 1) h ON h.admission_id = a.id),
bill_lines AS (SELECT * FROM bill_lines WHERE updated_at < TIMESTAMP ':moment')
"""

VIEWS_AS_OF_PAST_DATE_SQL = f"WITH {PAST_TABLES_SQL}".replace(":moment", "2024-07-01") + "\nUNION ALL\n".join(
    f"SELECT '{name}' AS view_name, CAST(date_trunc('month', {date}) AS DATE) AS month, count(*) AS row_count, "
    f"CAST(sum({VIEW_TOTALS[name]}) AS DECIMAL(22,2)) AS total FROM ({sql}) GROUP BY 2"
    for name, date, sql in (
        ("revenue_lines", "billing_date", V.REVENUE_LINES_SQL),
        ("patient_receivables", "date_key", V.PATIENT_RECEIVABLES_SQL),
        ("admission_facts", "date_key", V.ADMISSION_FACTS_SQL.replace("2025-01-01", "2024-07-01")),
    )
)
