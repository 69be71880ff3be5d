"""How long inpatients wait in each step towards their discharge."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.current import distinct_by_key

MICROSECONDS_PER_HOUR = 3_600_000_000
LATE_PERCENT = 90


def step_waits(admission_history: DataFrame, admissions: DataFrame, beds: DataFrame) -> DataFrame:
    """Every entry of an active status with its ward class and ``wait``, the microseconds to the next entry."""
    order = Window.partitionBy("admission_id").orderBy("changed_at", "id")
    until = F.lead("changed_at").over(order)
    entries = distinct_by_key(admission_history, "id").withColumn(
        "wait", F.timestamp_diff("MICROSECOND", F.col("changed_at"), until)
    ).where(F.col("status").isin(*R.ACTIVE_ADMISSION_STATUSES))
    placed = admissions.select(F.col("id").alias("admission_id"), "bed_id")
    classes = beds.select(F.col("id").alias("bed_id"), "class_id")
    return entries.join(placed, "admission_id", "left").join(classes, "bed_id", "left").select("class_id", "status", "wait")


def late_waits(waits: DataFrame, percent: int = LATE_PERCENT) -> DataFrame:
    """The smallest wait per group that at least ``percent`` percent of its waits don't exceed.

    A group may hold most rows, so none is ever sorted whole: counts per hour, bounded by the
    calendar, tell in which hour the wait lies, and only the waits of that hour are ranked.
    """
    group = ["class_id", "status"]
    timed = waits.where(F.col("wait").isNotNull()).groupBy(*group, "wait").count()
    hour = F.floor(F.col("wait") / MICROSECONDS_PER_HOUR).alias("hour")
    upto = Window.partitionBy(*group).orderBy("hour").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    hours = timed.groupBy(*group, hour).agg(F.sum("count").alias("n")).withColumn("upto", F.sum("n").over(upto))
    rank = F.ceil(F.sum("n").over(Window.partitionBy(*group)) * percent / 100)
    sought = hours.withColumn("rank", rank).where((F.col("upto") >= F.col("rank")) & (F.col("upto") - F.col("n") < F.col("rank")))
    sought = sought.select(*[F.col(c).alias(f"_{c}") for c in group], F.col("hour").alias("_hour"),
                           (F.col("rank") - F.col("upto") + F.col("n")).alias("rank"))
    same = F.col("class_id").eqNullSafe(F.col("_class_id")) & (F.col("status") == F.col("_status")) & (F.col("hour") == F.col("_hour"))
    within = Window.partitionBy(*group).orderBy("wait").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    near = timed.withColumn("hour", hour).join(sought, same).withColumn("upto", F.sum("count").over(within))
    return near.where(F.col("upto") >= F.col("rank")).groupBy(*group).agg(F.min("wait").alias("late"))


def discharge_step_times(admission_history: DataFrame, admissions: DataFrame, beds: DataFrame) -> DataFrame:
    """Entries, open waits, and the mean and 90 percent wait in hours, per ward class and status."""
    waits = step_waits(admission_history, admissions, beds)
    sums = waits.groupBy("class_id", "status").agg(
        F.count(F.lit(1)).alias("entries"), F.count_if(F.col("wait").isNull()).alias("waiting"),
        (F.avg("wait") / MICROSECONDS_PER_HOUR).alias("average_hours"),
    )
    late = late_waits(waits).select(F.col("class_id").alias("_class_id"), F.col("status").alias("_status"), "late")
    same = F.col("class_id").eqNullSafe(F.col("_class_id")) & (F.col("status") == F.col("_status"))
    return sums.join(late, same, "left").select(
        "class_id", "status", R.decode(F.col("status"), R.ADMISSION_STATUS_LABELS, "None").alias("status_label"),
        "entries", "waiting", "average_hours", (F.col("late") / MICROSECONDS_PER_HOUR).alias("p90_hours"),
    )


# SQL statement of the same report.
DISCHARGE_STEP_TIMES_SQL = """
WITH step AS (
  SELECT admission_id, status,
         epoch_us(lead(changed_at) OVER (PARTITION BY admission_id ORDER BY changed_at, id)) - epoch_us(changed_at) AS wait
  FROM (SELECT DISTINCT * FROM admission_history)),
placed AS (
  SELECT class_id, s.status, wait FROM step s LEFT JOIN admissions a ON a.id = admission_id LEFT JOIN beds b ON b.id = a.bed_id
  WHERE s.status BETWEEN 1 AND 4)
SELECT class_id, status,
       CASE status WHEN 1 THEN 'In-Hospital' WHEN 2 THEN 'Release Permission'
                   WHEN 3 THEN 'Drug Card Closed' ELSE 'Finance Settled' END AS status_label,
       count(*) AS entries, count(*) - count(wait) AS waiting, avg(wait) / 3600000000 AS average_hours,
       quantile_disc(wait, 0.9) / 3600000000 AS p90_hours
FROM placed GROUP BY ALL
"""
