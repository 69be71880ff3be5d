"""Collections page measures, balances and the cashier fan-out fix.

Refunds are stored as positive amounts; every "net collected" figure is
payments + down payments - refunds. Balances never join the owed and
collected facts row to row: both sides are aggregated to the reporting grain,
unioned as signed amounts and grouped once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.joins import attach_one_match
from wardline.plans.views import COLLECTION_ROWS_SQL, PATIENT_RECEIVABLES_SQL, collected_receipts

def _code_sum(code: int) -> Column:
    zero = F.lit(0).cast("decimal(12,2)")
    return F.coalesce(F.sum(F.when(F.col("payment_code") == code, F.col("amount"))), zero)


def collection_totals(collections: DataFrame, by: list[str], *extra: Column) -> DataFrame:
    """Receipt count, payments, down payments, refunds and net collected per group."""
    sums = collections.groupBy(*by).agg(
        *extra,
        F.count(F.lit(1)).alias("receipts"),
        _code_sum(R.PAYMENT).alias("payments"),
        _code_sum(R.DOWN_PAYMENT).alias("down_payments"),
        _code_sum(R.REFUND).alias("refunds"),
    )
    return sums.withColumn(
        "net_collected", R.net_collected(F.col("payments"), F.col("down_payments"), F.col("refunds"))
    )


def with_cashier_id(collection_lines: DataFrame, receipts: DataFrame) -> DataFrame:
    """Stored collection lines with the cashier assignment of their receipt, found by its id."""
    assigned = collected_receipts(receipts).select(F.col("id").alias("receipt_id"), "cashier_id")
    return collection_lines.join(assigned, F.col("id").eqNullSafe(F.col("receipt_id")), "left").drop("receipt_id")


def collections_by_cashier(collection_rows: DataFrame) -> DataFrame:
    """Per cashier assignment (the receipt's ``cashier_id``), NULL being a group."""
    # cashier_name is a function of cashier_id, so it rides along in the same aggregation.
    totals = collection_totals(collection_rows, ["cashier_id"], F.max("cashier_name").alias("cashier_name"))
    return totals.select(
        "cashier_id",
        "cashier_name",
        "receipts",
        "payments",
        "down_payments",
        "refunds",
        "net_collected",
    )


def collections_by_fund_method(collection_lines: DataFrame) -> DataFrame:
    totals = collection_totals(
        collection_lines, ["fund_id", "fund_name", "payment_type", "payment_method_label"]
    )
    return totals.select(
        "fund_id",
        "fund_name",
        "payment_type",
        "payment_method_label",
        "receipts",
        "payments",
        "down_payments",
        "refunds",
        "net_collected",
    )


def collections_by_patient_type(collection_lines: DataFrame) -> DataFrame:
    return collection_totals(collection_lines, ["patient_type_label"]).select(
        "patient_type_label", "receipts", "payments", "down_payments", "refunds", "net_collected"
    )


def daily_cash_position(collection_lines: DataFrame) -> DataFrame:
    """Daily payments, refunds, down payments and net, with a month-to-date running total.

    The running window is partitioned by month over day-grain rows, so each
    window partition holds at most 31 rows.
    """
    daily = collection_totals(collection_lines.where(F.col("date_key").isNotNull()), ["date_key"])
    mtd = Window.partitionBy(R.month_start(F.col("date_key"))).orderBy("date_key").rowsBetween(
        Window.unboundedPreceding, 0
    )
    return daily.select(
        "date_key",
        "payments",
        "refunds",
        "down_payments",
        "net_collected",
        F.sum("net_collected").over(mtd).alias("month_to_date"),
    )


def collection_balance(receivables: DataFrame, collections: DataFrame, by: list[str]) -> DataFrame:
    """To-collect minus net collected per group, flagged due, settled or overpaid.

    Each side is aggregated to ``by`` first; the two small results are unioned
    and grouped once. A group missing on one side counts 0.00 there.
    """
    owed = receivables.groupBy(*by).agg(
        F.sum("total_to_collect").alias("to_collect"),
        F.lit(None).cast("decimal(22,2)").alias("payments"),
        F.lit(None).cast("decimal(22,2)").alias("down_payments"),
        F.lit(None).cast("decimal(22,2)").alias("refunds"),
    )
    paid = collections.groupBy(*by).agg(
        F.lit(None).cast("decimal(22,2)").alias("to_collect"),
        F.sum(F.when(F.col("payment_code") == R.PAYMENT, F.col("amount"))).alias("payments"),
        F.sum(F.when(F.col("payment_code") == R.DOWN_PAYMENT, F.col("amount"))).alias("down_payments"),
        F.sum(F.when(F.col("payment_code") == R.REFUND, F.col("amount"))).alias("refunds"),
    )
    zero = F.lit(0).cast("decimal(22,2)")
    both = owed.unionByName(paid).groupBy(*by).agg(
        *[
            F.coalesce(F.sum(c), zero).cast("decimal(22,2)").alias(c)
            for c in ("to_collect", "payments", "down_payments", "refunds")
        ]
    )
    collected = R.net_collected(F.col("payments"), F.col("down_payments"), F.col("refunds"))
    return (
        both.withColumn("collected", collected)
        .withColumn("balance", F.col("to_collect") - F.col("collected"))
        .withColumn("flag", R.balance_flag(F.col("balance")))
        .select(*by, "to_collect", "collected", "balance", "flag")
    )


def collection_balance_by_patient(receivables: DataFrame, collections: DataFrame) -> DataFrame:
    return collection_balance(receivables, collections, ["patient_id"])


def collection_balance_by_month(receivables: DataFrame, collections: DataFrame) -> DataFrame:
    owed = receivables.withColumn("month", R.month_start(F.col("date_key")))
    paid = collections.withColumn("month", R.month_start(F.col("date_key")))
    return collection_balance(owed, paid, ["month"])


def collection_lines_top1_cashier(
    receipts: DataFrame, cashier_funds: DataFrame, staff: DataFrame
) -> DataFrame:
    """Receipts joined to cashier assignments by fund, one assignment per receipt.

    A fund can have several assignments, so a plain fund-keyed join multiplies
    receipts. The assignment with the smallest id is picked per fund before the
    join, which keeps the receipt row count and every daily total exact.
    """
    base = collected_receipts(receipts).select(
        "id", "fund_id", "amount", F.col("created_date").cast("date").alias("date_key")
    )
    assignments = cashier_funds.join(
        staff.select(F.col("id").alias("_staff_pk"), F.col("full_name").alias("cashier_name")),
        F.col("staff_id") == F.col("_staff_pk"),
        "left",
    ).select(F.col("fund_id").alias("cf_fund_id"), F.col("id").alias("cashier_fund_id"), "cashier_name")
    out = attach_one_match(
        base,
        assignments,
        "fund_id",
        "cf_fund_id",
        [F.col("cashier_fund_id").asc()],
        ["cashier_fund_id", "cashier_name"],
    )
    return out.select("id", "fund_id", "amount", "date_key", "cashier_fund_id", "cashier_name")


def detect_fanout(
    fact: DataFrame, dim: DataFrame, fact_key: str, dim_key: str, amount: str
) -> DataFrame:
    """Keys matching several ``dim`` rows, and what a join on them would add.

    Both sides are aggregated per key before they meet, so the check costs two
    partial aggregations and a join of key-grain rows.
    """
    matches = dim.groupBy(F.col(dim_key).alias("key")).agg(F.count(F.lit(1)).alias("matches")).where(
        F.col("matches") > 1
    )
    facts = fact.groupBy(F.col(fact_key).alias("_fkey")).agg(
        F.count(F.lit(1)).alias("receipts"), F.sum(amount).alias("amount")
    )
    joined = matches.join(facts, F.col("key") == F.col("_fkey"), "left")
    zero = F.lit(0).cast("decimal(22,2)")
    extra = F.col("matches") - 1
    return joined.select(
        F.col("key"),
        "matches",
        F.coalesce(F.col("receipts"), F.lit(0).cast("bigint")).alias("receipts"),
        F.coalesce(F.col("amount"), zero).alias("amount"),
    ).select(
        "key",
        "matches",
        "receipts",
        "amount",
        (F.col("receipts") * extra).alias("extra_rows"),
        (F.col("amount") * extra).cast("decimal(38,2)").alias("inflated_amount"),
    )


def detect_cashier_fund_fanout(receipts: DataFrame, cashier_funds: DataFrame) -> DataFrame:
    out = detect_fanout(collected_receipts(receipts), cashier_funds, "fund_id", "fund_id", "amount")
    return out.withColumnRenamed("key", "fund_id")


# ---------------------------------------------------------------------------
# SQL statements of the same measures.

_CR = f"WITH cr AS ({COLLECTION_ROWS_SQL})"

_TOTALS = """count(*) AS receipts,
       CAST(COALESCE(sum(CASE WHEN payment_code = 1 THEN amount END), 0) AS DECIMAL(22,2)) AS payments,
       CAST(COALESCE(sum(CASE WHEN payment_code = 4 THEN amount END), 0) AS DECIMAL(22,2)) AS down_payments,
       CAST(COALESCE(sum(CASE WHEN payment_code = 2 THEN amount END), 0) AS DECIMAL(22,2)) AS refunds,
       CAST(COALESCE(sum(CASE WHEN payment_code IN (1, 4) THEN amount END), 0)
            - COALESCE(sum(CASE WHEN payment_code = 2 THEN amount END), 0) AS DECIMAL(24,2)) AS net_collected"""

COLLECTIONS_BY_CASHIER_SQL = f"""{_CR}
SELECT cashier_id, max(cashier_name) AS cashier_name, {_TOTALS}
FROM cr GROUP BY cashier_id
"""

COLLECTIONS_BY_FUND_METHOD_SQL = f"""{_CR}
SELECT fund_id, fund_name, payment_type, payment_method_label, {_TOTALS}
FROM cr GROUP BY 1, 2, 3, 4
"""

COLLECTIONS_BY_PATIENT_TYPE_SQL = f"""{_CR}
SELECT patient_type_label, {_TOTALS}
FROM cr GROUP BY 1
"""

DAILY_CASH_POSITION_SQL = f"""{_CR}, d AS (
  SELECT date_key, {_TOTALS} FROM cr WHERE date_key IS NOT NULL GROUP BY 1
)
SELECT date_key, payments, refunds, down_payments, net_collected,
       CAST(sum(net_collected) OVER (PARTITION BY date_trunc('month', date_key) ORDER BY date_key
            ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS DECIMAL(34,2)) AS month_to_date
FROM d
"""

_BALANCE = """
SELECT {key}, CAST(COALESCE(sum(to_collect), 0) AS DECIMAL(22,2)) AS to_collect,
       CAST(COALESCE(sum(collected), 0) AS DECIMAL(24,2)) AS collected,
       CAST(COALESCE(sum(to_collect), 0) - COALESCE(sum(collected), 0) AS DECIMAL(25,2)) AS balance,
       CASE WHEN COALESCE(sum(to_collect), 0) - COALESCE(sum(collected), 0) > 0 THEN 'due'
            WHEN COALESCE(sum(to_collect), 0) - COALESCE(sum(collected), 0) = 0 THEN 'settled'
            ELSE 'overpaid' END AS flag
FROM (
  SELECT {key_expr} AS {key}, total_to_collect AS to_collect, NULL AS collected FROM pr
  UNION ALL
  SELECT {key_expr} AS {key}, NULL AS to_collect,
         CASE WHEN payment_code = 2 THEN -amount ELSE amount END AS collected FROM cr
) GROUP BY {key}
"""

COLLECTION_BALANCE_BY_PATIENT_SQL = f"""{_CR}, pr AS ({PATIENT_RECEIVABLES_SQL})
{_BALANCE.format(key='patient_id', key_expr='patient_id')}
"""

COLLECTION_BALANCE_BY_MONTH_SQL = f"""{_CR}, pr AS ({PATIENT_RECEIVABLES_SQL})
{_BALANCE.format(key='month', key_expr="CAST(date_trunc('month', date_key) AS DATE)")}
"""

COLLECTION_LINES_TOP1_CASHIER_SQL = """
WITH r AS (
  SELECT DISTINCT ON (id) * FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4)
), first_cf AS (
  SELECT fund_id, min(id) AS cf_id FROM cashier_funds GROUP BY fund_id
)
SELECT r.id, r.fund_id, r.amount, CAST(r.created_date AS DATE) AS date_key,
       f.cf_id AS cashier_fund_id, s.full_name AS cashier_name
FROM r
LEFT JOIN first_cf f ON f.fund_id = r.fund_id
LEFT JOIN cashier_funds cf ON cf.id = f.cf_id
LEFT JOIN staff s ON s.id = cf.staff_id
"""

DETECT_CASHIER_FUND_FANOUT_SQL = """
WITH r AS (
  SELECT DISTINCT ON (id) * FROM receipts WHERE status = 1 AND payment_code IN (1, 2, 4)
), m AS (
  SELECT fund_id, count(*) AS matches FROM cashier_funds GROUP BY fund_id HAVING count(*) > 1
), a AS (
  SELECT fund_id, count(*) AS receipts, sum(amount) AS amount FROM r GROUP BY fund_id
)
SELECT m.fund_id, m.matches, COALESCE(a.receipts, 0) AS receipts,
       CAST(COALESCE(a.amount, 0) AS DECIMAL(22,2)) AS amount,
       COALESCE(a.receipts, 0) * (m.matches - 1) AS extra_rows,
       CAST(COALESCE(a.amount, 0) * (m.matches - 1) AS DECIMAL(38,2)) AS inflated_amount
FROM m LEFT JOIN a ON a.fund_id = m.fund_id
"""
