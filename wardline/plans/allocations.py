"""Collected money per bill line, and the reports that read collections beside revenue.

A receipt pays several lines and a line is paid by several receipts. Every receipt is split
over its lines, and a balancing row without a line takes what the allocations leave over or
hold too much, so that no report loses or repeats money.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines, distinct_by_key
from wardline.operators.joins import lookup_titles
from wardline.plans import views as V

OPEN_AGE_BANDS = (("0-30", 30), ("31-60", 60), ("61-90", 90), ("91-180", 180))
OPEN_AGE_OLDEST = "181+"


def allocation_balances(receipts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Per collected receipt: date, code, amount, and ``rest``, what its allocations leave over."""
    spent = distinct_by_key(allocations, "id").groupBy("receipt_id").agg(F.sum("amount").alias("spent"))
    collected = V.collected_receipts(receipts).select(
        F.col("id").alias("receipt_id"), F.col("created_date").cast("date").alias("date_key"), "payment_code", "amount"
    )
    return collected.join(spent, "receipt_id", "left").select(
        "receipt_id", "date_key", "payment_code", "amount", (F.col("amount") - F.coalesce("spent", F.lit(0))).alias("rest")
    )


def allocated_collections(receipts: DataFrame, allocations: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Every collected receipt split over the bill lines it pays, with their department and doctor.

    Refunds are negative. The amounts of a receipt add up to its own.
    """
    balances = allocation_balances(receipts, allocations)
    parts = distinct_by_key(allocations, "id").select(F.col("id").alias("allocation_id"), "receipt_id", "bill_line_id", "amount")
    of_lines = balances.select("receipt_id", "date_key", "payment_code").join(parts, "receipt_id")
    balancing = balances.where(F.col("rest") != 0).select("receipt_id", "date_key", "payment_code", F.col("rest").alias("amount"))
    signed = F.when(F.col("payment_code") == R.REFUND, -F.col("amount")).otherwise(F.col("amount"))
    lines = current_bill_lines(bill_lines.select("id", "section_id", "staff_id", "updated_at")).drop("updated_at")
    return (
        of_lines.unionByName(balancing, allowMissingColumns=True)
        .join(lines.withColumnRenamed("id", "bill_line_id"), "bill_line_id", "left")
        .select("receipt_id", "allocation_id", "bill_line_id", "date_key", "payment_code", "section_id", "staff_id",
                signed.cast("decimal(22,2)").alias("amount"))
    )


def overallocated_receipts(receipts: DataFrame, allocations: DataFrame) -> DataFrame:
    """Collected receipts whose allocations exceed their amount, for the cash desk to correct."""
    return allocation_balances(receipts, allocations).where(F.col("rest") < 0).select(
        "receipt_id", "date_key", "amount", (-F.col("rest")).alias("excess")
    )


def allocations_to_unknown_lines(allocations: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Allocations that name a bill line which doesn't exist."""
    named = distinct_by_key(allocations, "id").where(F.col("bill_line_id").isNotNull())
    return named.join(bill_lines.select(F.col("id").alias("bill_line_id")), "bill_line_id", "left_anti")


def collections_by_department_doctor(
    receivables: DataFrame, allocated: DataFrame, lookups: DataFrame, staff: DataFrame
) -> DataFrame:
    """Collected against to-collect per department and doctor; money without a known line has neither.

    ``receivables`` are ``views.receivable_lines``.
    """
    keys = ["section_id", "staff_id"]
    owed = receivables.groupBy(*keys).agg(F.sum("net_amount").alias("to_collect"))
    paid = allocated.groupBy(*keys).agg(F.sum("amount").alias("collected"))
    sides = owed.unionByName(paid, allowMissingColumns=True).groupBy(*keys).agg(
        F.coalesce(F.sum("to_collect"), F.lit(0)).cast("decimal(22,2)").alias("to_collect"),
        F.coalesce(F.sum("collected"), F.lit(0)).cast("decimal(24,2)").alias("collected"),
    )
    balance = F.col("to_collect") - F.col("collected")
    titles = lookup_titles(lookups, "SECTION").select(F.col("code").alias("_code"), F.col("title").alias("section_title"))
    names = staff.select(F.col("id").alias("_sid"), F.col("full_name").alias("doctor_name"))
    return (
        sides.join(titles, F.col("section_id") == F.col("_code"), "left")
        .join(names, F.col("staff_id") == F.col("_sid"), "left")
        .select("section_id", "section_title", "staff_id", "doctor_name", "to_collect", "collected",
                balance.cast("decimal(25,2)").alias("balance"),
                F.when(balance > 0, "due").when(balance == 0, "settled").otherwise("overpaid").alias("flag"))
    )


def open_lines(receivables: DataFrame, allocated: DataFrame) -> DataFrame:
    """The receivable lines that aren't paid in full, with their ``open_amount``.

    An overpaid line doesn't lower what is open on another.
    """
    paid = allocated.where(F.col("bill_line_id").isNotNull()).groupBy(F.col("bill_line_id").alias("id")).agg(
        F.sum("amount").alias("paid")
    )
    return (
        receivables.join(paid, "id", "left")
        .withColumn("open_amount", F.col("net_amount") - F.coalesce("paid", F.lit(0)))
        .where(F.col("open_amount") > 0)
    )


def receivables_aging_by_department(
    receivables: DataFrame, allocated: DataFrame, as_of: dt.date | str | None = R.DEFAULT_AS_OF
) -> DataFrame:
    """What patients still owe per department and age of the bill, after the money tied to each line."""
    days = F.date_diff(R.as_of_date(as_of), F.col("date_key"))
    band = F.lit(OPEN_AGE_OLDEST)
    for label, last in reversed(OPEN_AGE_BANDS):
        band = F.when(days <= last, label).otherwise(band)
    return open_lines(receivables, allocated).groupBy("section_id", band.alias("band")).agg(
        F.count(F.lit(1)).alias("lines"), F.count_distinct("patient_id").alias("patients"),
        F.sum("open_amount").cast("decimal(24,2)").alias("open_amount"),
    )


def free_money(receivables: DataFrame, allocated: DataFrame, receipts: DataFrame) -> DataFrame:
    """Per receipt with money that pays no receivable line: its bill, date and ``free_amount`` above 0.

    Refunds and receipts allocated beyond their amount have less than nothing to give. They use
    up the free money of their bill's other receipts first, that of the latest before the rest.
    """
    unapplied = (
        allocated.join(receivables.select(F.col("id").alias("bill_line_id")), "bill_line_id", "left_anti")
        .groupBy("receipt_id")
        .agg(F.sum("amount").cast("decimal(24,2)").alias("amount"))
    )
    bills = V.collected_receipts(receipts).select(F.col("id").alias("receipt_id"), "statement_id", "created_date")
    bill, nothing = Window.partitionBy("statement_id"), F.lit(0).cast("decimal(24,2)")
    latest_first = bill.orderBy(F.desc("created_date"), F.desc("receipt_id")).rowsBetween(Window.unboundedPreceding, 0)
    return (
        bills.join(unapplied.where("amount != 0"), "receipt_id")
        .withColumn("credit", F.greatest("amount", nothing))
        .withColumn("missing", F.sum(F.greatest(-F.col("amount"), nothing)).over(bill))
        .withColumn("missing", F.col("missing") - F.sum("credit").over(latest_first) + F.col("credit"))
        .withColumn("free_amount", F.col("credit") - F.least("credit", F.greatest("missing", nothing)))
        .where("free_amount > 0")
        .select("receipt_id", "statement_id", "created_date", "free_amount")
    )


def unapplied_cash_matching(receivables: DataFrame, allocated: DataFrame, receipts: DataFrame) -> DataFrame:
    """Pays open lines with the free money of receipts on the same bill, both from the oldest on.

    Lay a bill's free receipts end to end, and its open lines beside them: a receipt pays a line
    where the two overlap. Every overlap begins where a receipt or a line begins, so one sorted
    pass over these beginnings finds all of them, without joining receipts to lines. A bill is
    sorted in one task, which spills if it has to.
    """

    def laid_out(items: DataFrame, key: str, amount: str) -> DataFrame:
        oldest_first = Window.partitionBy("statement_id").orderBy("created_date", key)
        end = F.sum(amount).over(oldest_first.rowsBetween(Window.unboundedPreceding, 0)).cast("decimal(34,2)")
        return items.select("statement_id", key, end.alias(f"{key}_end"), (end - F.col(amount)).alias("begin"))

    lines = open_lines(receivables, allocated).withColumnRenamed("id", "bill_line_id")
    begins = laid_out(free_money(receivables, allocated, receipts), "receipt_id", "free_amount").unionByName(
        laid_out(lines, "bill_line_id", "open_amount"), allowMissingColumns=True
    )
    so_far = Window.partitionBy("statement_id").orderBy("begin").rowsBetween(Window.unboundedPreceding, 0)
    current = {c: F.last(c, ignorenulls=True).over(so_far) for c in begins.columns if c not in ("statement_id", "begin")}
    end = F.least("receipt_id_end", "bill_line_id_end")
    return begins.withColumns(current).where(F.col("receipt_id").isNotNull() & F.col("bill_line_id").isNotNull() & (end > F.col("begin"))).select(
        "receipt_id", "bill_line_id", "statement_id", (end - F.col("begin")).cast("decimal(22,2)").alias("amount"),
        (F.col("bill_line_id_end") - end).cast("decimal(22,2)").alias("open_after"),
    )


# ---------------------------------------------------------------------------
# The same reports in SQL over the raw tables.

_PARTS_SQL = f"""
WITH line AS ({V.CURRENT_LINES_SQL}),
part AS (SELECT DISTINCT * FROM receipt_allocations),
receipt AS (SELECT DISTINCT * FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4)),
split AS (
  SELECT receipt_id, id AS allocation_id, bill_line_id, amount FROM part
  UNION ALL
  SELECT r.id, NULL, NULL, r.amount - coalesce((SELECT sum(amount) FROM part WHERE receipt_id = r.id), 0) FROM receipt r),
allocated AS (
  SELECT receipt_id, allocation_id, bill_line_id, CAST(r.created_date AS DATE) AS date_key, payment_code,
         section_id, staff_id,
         CAST(CASE WHEN payment_code = 2 THEN -s.amount ELSE s.amount END AS DECIMAL(22,2)) AS amount
  FROM split s JOIN receipt r ON r.id = s.receipt_id LEFT JOIN line ON line.id = bill_line_id
  WHERE allocation_id IS NOT NULL OR s.amount <> 0),
owed AS (
  SELECT line.*, CAST(coalesce(issue_date, st.created_date) AS DATE) AS date_key
  FROM line JOIN statements st ON st.id = statement_id
  WHERE st.status <> 4 AND line.status = 1 AND net_amount >= 0 AND action_id IS NOT NULL AND payer_id IS NULL)
"""

ALLOCATED_COLLECTIONS_SQL = f"{_PARTS_SQL} SELECT * FROM allocated"

COLLECTIONS_BY_DEPARTMENT_DOCTOR_SQL = f"""{_PARTS_SQL},
side AS (
  SELECT section_id, staff_id, net_amount AS owed, 0 AS paid FROM owed
  UNION ALL SELECT section_id, staff_id, 0, amount FROM allocated),
total AS (SELECT section_id, staff_id, sum(owed) AS owed, sum(paid) AS paid FROM side GROUP BY ALL)
SELECT section_id,
       (SELECT min(title) FROM lookups WHERE upper(trim(group_code)) = 'SECTION' AND code = section_id) AS section_title,
       staff_id, (SELECT full_name FROM staff WHERE id = staff_id) AS doctor_name,
       CAST(owed AS DECIMAL(22,2)) AS to_collect, CAST(paid AS DECIMAL(24,2)) AS collected,
       CAST(owed - paid AS DECIMAL(25,2)) AS balance,
       CASE WHEN owed > paid THEN 'due' WHEN owed = paid THEN 'settled' ELSE 'overpaid' END AS flag
FROM total
"""

RECEIVABLES_AGING_BY_DEPARTMENT_SQL = f"""{_PARTS_SQL},
due AS (
  SELECT section_id, patient_id, DATE '2025-01-01' - date_key AS days,
         net_amount - coalesce((SELECT sum(amount) FROM allocated WHERE bill_line_id = owed.id), 0) AS amount
  FROM owed)
SELECT section_id,
       CASE WHEN days <= 30 THEN '0-30' WHEN days <= 60 THEN '31-60' WHEN days <= 90 THEN '61-90'
            WHEN days <= 180 THEN '91-180' ELSE '181+' END AS band,
       count(*) AS lines, count(DISTINCT patient_id) AS patients, CAST(sum(amount) AS DECIMAL(24,2)) AS open_amount
FROM due WHERE amount > 0 GROUP BY ALL
"""

UNAPPLIED_CASH_MATCHING_SQL = f"""{_PARTS_SQL},
money AS (
  SELECT r.id, r.statement_id, r.created_date, sum(a.amount) AS amount
  FROM allocated a JOIN receipt r ON r.id = receipt_id
  WHERE NOT EXISTS (SELECT 1 FROM owed WHERE owed.id = bill_line_id) GROUP BY ALL),
later AS (
  SELECT *, coalesce(sum(greatest(amount, 0)) OVER (
              PARTITION BY statement_id ORDER BY created_date DESC, id DESC ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), 0) AS later,
         sum(greatest(-amount, 0)) OVER (PARTITION BY statement_id) AS missing
  FROM money),
free AS (SELECT *, amount - least(amount, greatest(missing - later, 0)) AS free FROM later WHERE amount > 0),
paying AS (SELECT *, sum(free) OVER (PARTITION BY statement_id ORDER BY created_date, id) AS upto FROM free WHERE free > 0),
due AS (
  SELECT id, statement_id, created_date,
         net_amount - coalesce((SELECT sum(amount) FROM allocated WHERE bill_line_id = owed.id), 0) AS due FROM owed),
unpaid AS (SELECT *, sum(due) OVER (PARTITION BY statement_id ORDER BY created_date, id) AS upto FROM due WHERE due > 0)
SELECT p.id AS receipt_id, u.id AS bill_line_id, statement_id,
       CAST(least(p.upto, u.upto) - greatest(p.upto - free, u.upto - due) AS DECIMAL(22,2)) AS amount,
       CAST(u.upto - least(p.upto, u.upto) AS DECIMAL(22,2)) AS open_after
FROM paying p JOIN unpaid u USING (statement_id)
WHERE least(p.upto, u.upto) > greatest(p.upto - free, u.upto - due)
"""
