"""Encounters that were billed wrongly, and beds that were booked for several stays at once."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import current_bill_lines
from wardline.plans import views as V

VISIT_CLOSED = 2


def unbilled_encounters(visits: DataFrame, admissions: DataFrame, statements: DataFrame, bill_lines: DataFrame) -> DataFrame:
    """Finished visits and stays without a bill, without a billed service, or billed twice.

    Canceled statements are no bills. Services are summed per bill before anything is joined, so
    an encounter meets a few rows however many lines it has.
    """
    columns = ["patient_type_id", "encounter_id", "patient_id", "section_id", "encounter_date"]
    finished = visits.where(F.col("status") == VISIT_CLOSED).select(
        F.lit(R.OUTPATIENT).alias("patient_type_id"), F.col("id").alias("encounter_id"), "patient_id", "section_id",
        F.col("visit_date").cast("date").alias("encounter_date"),
    ).unionByName(admissions.where(F.col("status") == R.ADMISSION_FINAL_DISCHARGE).select(
        F.lit(R.INPATIENT).alias("patient_type_id"), F.col("id").alias("encounter_id"), "patient_id", "section_id",
        F.col("discharge_date").cast("date").alias("encounter_date"),
    ))
    services = current_bill_lines(bill_lines).where(
        R.is_billable(F.col("status"), F.col("net_amount"), F.col("action_id"))
    ).groupBy("statement_id").agg(F.sum("net_amount").alias("net"))
    bills = (
        statements.where(F.col("status") != R.STATEMENT_CANCELED)
        .join(services, F.col("id") == F.col("statement_id"), "left")
        .groupBy("patient_type_id", "encounter_id")
        .agg(F.count(F.lit(1)).alias("bills"), F.count("statement_id").alias("with_services"), F.sum("net").alias("net"))
    )
    finding = (
        F.when(F.col("bills").isNull(), "not_billed").when(F.col("with_services") == 0, "no_services")
        .when(F.col("with_services") > 1, "billed_twice")
    )
    found = finished.join(bills, ["patient_type_id", "encounter_id"], "left").withColumn("finding", finding)
    return found.where(F.col("finding").isNotNull()).select(
        *columns[:2], "finding", *columns[2:], F.coalesce("bills", F.lit(0)).alias("bills"),
        F.coalesce("net", F.lit(0)).cast("decimal(22,2)").alias("net_amount"),
    )


def bed_double_bookings(admissions: DataFrame, as_of: dt.date = R.DEFAULT_AS_OF) -> DataFrame:
    """The longest periods in which at least two stays hold one bed, with the number of stays in them.

    Arrivals and departures are counted per bed and instant, and one pass over these counts finds
    all periods: stays are never paired with each other.
    """
    ended = F.coalesce("discharge_date", F.lit(dt.datetime.combine(as_of, dt.time())).cast("timestamp_ntz"))
    stays = admissions.where(
        F.col("bed_id").isNotNull() & F.coalesce(F.col("status") != R.ADMISSION_CANCELED, F.lit(True))
    ).select("bed_id", F.col("admission_date").alias("started"), ended.alias("ended")).where("started < ended")
    changes = stays.select(
        "bed_id", F.inline(F.array(F.struct(F.col("started").alias("at"), F.lit(1).alias("came"), F.lit(0).alias("left")),
                                   F.struct(F.col("ended").alias("at"), F.lit(0).alias("came"), F.lit(1).alias("left"))))
    ).groupBy("bed_id", "at").agg(F.sum("came").alias("came"), F.sum("left").alias("left"))
    order = Window.partitionBy("bed_id").orderBy("at")
    counted = changes.withColumn("held", F.sum(F.col("came") - F.col("left")).over(order)).withColumns({
        "until": F.lead("at").over(order),
        "opens": (F.col("held") > 1) & (F.col("held") - F.col("came") + F.col("left") < 2),
    })
    # the stay that was there before a period opens, unless it leaves at that instant
    present = F.when(F.col("opens"), F.col("held") - F.col("came")).otherwise(0)
    periods = counted.withColumn("period", F.count_if("opens").over(order)).withColumn("present", present).where("held > 1")
    return periods.groupBy("bed_id", "period").agg(
        F.min("at").alias("started"), F.max("until").alias("ended"),
        F.sum(F.col("came") + F.col("present")).alias("stays"), F.max("held").alias("most_at_once"),
    ).drop("period")


# SQL statement of the wrongly billed encounters.
UNBILLED_ENCOUNTERS_SQL = f"""
WITH line AS ({V.CURRENT_LINES_SQL}),
service AS (
  SELECT statement_id, sum(net_amount) AS net FROM line
  WHERE status = 1 AND net_amount >= 0 AND action_id IS NOT NULL GROUP BY 1),
encounter AS (
  SELECT 2 AS ptype, id, patient_id, section_id, CAST(visit_date AS DATE) AS day FROM visits WHERE status = 2
  UNION ALL
  SELECT 1, id, patient_id, section_id, CAST(discharge_date AS DATE) FROM admissions WHERE status = 5),
billed AS (
  SELECT e.*, count(s.id) AS bills, count(net) AS served, sum(net) AS net
  FROM encounter e LEFT JOIN statements s ON s.patient_type_id = ptype AND s.encounter_id = e.id AND s.status <> 4
  LEFT JOIN service ON statement_id = s.id GROUP BY ALL)
SELECT ptype AS patient_type_id, id AS encounter_id,
       CASE WHEN bills = 0 THEN 'not_billed' WHEN served = 0 THEN 'no_services' ELSE 'billed_twice' END AS finding,
       patient_id, section_id, day AS encounter_date, bills, CAST(coalesce(net, 0) AS DECIMAL(22,2)) AS net_amount
FROM billed WHERE served <> 1
"""
