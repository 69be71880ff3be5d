"""Visits, admissions, beds, appointments and patients pages.

Hot keys (the walk-in placeholder patient, the busiest doctor) are never used
to partition row-level work: distinct counts are two-level aggregations with
map-side partial aggregation, and the first-visit rule is a per-patient
``min`` rather than a window over each patient's visits.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from wardline.functions import rules as R
from wardline.operators.asof import first_after
from wardline.operators.joins import lookup_titles, overwrite_matched
from wardline.plans.views import ADMISSION_FACTS_SQL, APPOINTMENT_FACTS_SQL, PATIENT_PROFILES_SQL

# ---------------------------------------------------------------------------
# Visits


def visit_volume(visit_rows: DataFrame, by: list[Column | str]) -> DataFrame:
    """Visits and distinct patients per group; NULL keys are groups."""
    return visit_rows.groupBy(*by).agg(
        F.count(F.lit(1)).alias("visits"), F.count_distinct("patient_id").alias("distinct_patients")
    )


def visit_volume_by_department(visit_rows: DataFrame) -> DataFrame:
    return visit_volume(visit_rows, ["section_id"]).select("section_id", "visits", "distinct_patients")


def visit_volume_by_doctor_month(visit_rows: DataFrame) -> DataFrame:
    return visit_volume(visit_rows, ["doctor_id", R.month_start(F.col("date_key")).alias("month")]).select(
        "doctor_id", "month", "visits", "distinct_patients"
    )


def new_vs_returning_by_month(visit_rows: DataFrame) -> DataFrame:
    """New (the patient's first visit ever) and returning visits per month.

    Only the month of each patient's first visit matters, so the first visit is
    found by a per-patient ``min`` of a sortable day number (NULL dates last):
    a hash aggregation whose partial step collapses even the walk-in patient's
    visits on the map side. New visits per month are then counted from those
    minima and returning visits are the rest of the month's visits.
    """
    null_last_day = F.coalesce(F.unix_date(F.col("date_key")).cast("bigint"), F.lit(2**62))
    firsts = visit_rows.groupBy("patient_id").agg(F.min(null_last_day).alias("first_day"))
    first_month = F.when(
        F.col("first_day") < 2**62, R.month_start(F.date_from_unix_date(F.col("first_day").cast("int")))
    )
    new = firsts.groupBy(first_month.alias("month")).agg(F.count(F.lit(1)).alias("new_visits"))
    total = visit_rows.groupBy(R.month_start(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits")
    )
    joined = total.join(new, total["month"].eqNullSafe(new["month"]), "left")
    new_visits = F.coalesce(F.col("new_visits"), F.lit(0).cast("bigint"))
    return joined.select(
        total["month"], new_visits.alias("new_visits"), (F.col("visits") - new_visits).alias("returning_visits")
    )


def approx_distinct_patients_by_month(visit_rows: DataFrame, lg_nominal_entries: int = 14) -> DataFrame:
    """Visits and an approximate distinct-patient count per month.

    Theta sketches merge across partitions, so the estimate is one partial
    aggregation per task. The sketch is exact while a month holds fewer than
    ``2**lg_nominal_entries`` distinct patients and has a relative standard
    error near ``2**(-lg_nominal_entries / 2)`` beyond that.
    """
    dated = visit_rows.where(F.col("date_key").isNotNull())
    return dated.groupBy(R.month_start(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.theta_sketch_estimate(F.theta_sketch_agg("patient_id", lg_nominal_entries)).alias("approx_patients"),
    )


# ---------------------------------------------------------------------------
# Admissions and beds


def with_bed_class(admission_facts: DataFrame, beds: DataFrame) -> DataFrame:
    """Attach each admission's ward class from its bed (NULL if no bed or no class)."""
    bed_class = beds.select(F.col("id").alias("_bed_pk"), F.col("class_id"))
    return admission_facts.join(bed_class, F.col("bed_id") == F.col("_bed_pk"), "left").drop("_bed_pk")


def _not_canceled() -> Column:
    return F.col("status").isNull() | (F.col("status") != R.ADMISSION_CANCELED)


def admission_volume_by_class(admission_facts: DataFrame, beds: DataFrame, lookups: DataFrame) -> DataFrame:
    counts = with_bed_class(admission_facts, beds).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("status") == R.ADMISSION_CANCELED).alias("canceled"),
    )
    titles = lookup_titles(lookups, "CLASS").select(F.col("code").alias("_code"), F.col("title").alias("class_title"))
    return counts.join(titles, F.col("class_id") == F.col("_code"), "left").select(
        "class_id",
        "class_title",
        "admissions",
        "canceled",
        (F.col("admissions") - F.col("canceled")).alias("not_canceled"),
    )


def admission_volume_by_month(admission_facts: DataFrame) -> DataFrame:
    stay = F.when(_not_canceled(), F.col("length_of_stay"))
    return admission_facts.groupBy("section_id", R.month_start(F.col("date_key")).alias("month")).agg(
        F.count(F.lit(1)).alias("admissions"),
        F.count_if(F.col("status") == R.ADMISSION_CANCELED).alias("canceled"),
        R.ratio(F.sum(stay), F.count(stay)).alias("average_los"),
    )


def los_stays(admission_facts: DataFrame, beds: DataFrame) -> DataFrame:
    """Non-canceled stays with a known length of stay, with their ward class."""
    stays = admission_facts.where(_not_canceled() & F.col("length_of_stay").isNotNull())
    return with_bed_class(stays, beds)


def average_los_by_class(admission_facts: DataFrame, beds: DataFrame) -> DataFrame:
    return los_stays(admission_facts, beds).groupBy("class_id").agg(
        F.count(F.lit(1)).alias("stays"),
        F.sum("length_of_stay").cast("bigint").alias("total_days"),
        R.ratio(F.sum("length_of_stay"), F.count(F.lit(1))).alias("average_los"),
    )


def los_percentiles_by_class(admission_facts: DataFrame, beds: DataFrame) -> DataFrame:
    """Exact nearest-rank median and 90th percentile per class.

    Stays are first counted per (class, length of stay) with partial
    aggregation; the cumulative window then runs over distinct values only,
    whose number does not grow with the data.
    """
    counts = los_stays(admission_facts, beds).groupBy("class_id", "length_of_stay").agg(
        F.count(F.lit(1)).alias("n")
    )
    w = Window.partitionBy("class_id")
    running = counts.withColumn(
        "cum", F.sum("n").over(w.orderBy("length_of_stay").rowsBetween(Window.unboundedPreceding, 0))
    ).withColumn("stays", F.sum("n").over(w))
    # smallest v with cum(v) >= p * stays, in exact integer arithmetic
    p50 = F.min(F.when(F.col("cum") * 2 >= F.col("stays"), F.col("length_of_stay")))
    p90 = F.min(F.when(F.col("cum") * 10 >= F.col("stays") * 9, F.col("length_of_stay")))
    return running.groupBy("class_id").agg(
        F.max("stays").alias("stays"),
        p50.alias("p50"),
        p90.alias("p90"),
        F.max("length_of_stay").alias("max_los"),
    )


def approx_los_percentiles_by_class(
    admission_facts: DataFrame, beds: DataFrame, accuracy: int = 10000
) -> DataFrame:
    """Approximate median and 90th percentile per class from mergeable quantile summaries.

    The rank error is at most ``stays / accuracy``; the percentiles are values
    present in the group.
    """
    q = F.percentile_approx("length_of_stay", [0.5, 0.9], accuracy)
    return (
        los_stays(admission_facts, beds)
        .groupBy("class_id")
        .agg(F.count(F.lit(1)).alias("stays"), q.alias("_q"))
        .select("class_id", "stays", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"))
    )


def readmissions_by_month(
    admission_facts: DataFrame, within_days: int = 30, as_of: dt.date | str | None = R.DEFAULT_AS_OF
) -> DataFrame:
    """Discharges per month and how many were followed by a readmission within ``within_days``.

    An index stay is a non-canceled admission of a known patient that was
    discharged on or after it began. Its readmission is the patient's first
    non-canceled admission that starts strictly after the discharge time; it
    counts when it starts at most ``within_days`` calendar days after the
    discharge day. The next admission is found by an as-of lookup, never by
    pairing each stay with all of the patient's other stays.
    ``follow_up_complete`` says whether every discharge of the month had its
    whole follow-up window before the reporting date ``as_of``.
    """
    stays = admission_facts.where(_not_canceled() & F.col("patient_id").isNotNull())
    index = stays.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).select("patient_id", "discharge_date")
    starts = stays.where(F.col("admission_date").isNotNull()).select("patient_id", "admission_date")
    followed = first_after(index, starts, "patient_id", "discharge_date", "admission_date", "next_admission")
    gap = F.datediff(F.to_date(F.col("next_admission")), F.to_date(F.col("discharge_date")))
    readmitted_gap = F.when(gap <= within_days, gap)
    counts = followed.groupBy(R.month_start(F.col("discharge_date")).alias("month")).agg(
        F.count(F.lit(1)).alias("index_stays"),
        F.count(readmitted_gap).alias("readmissions"),
        F.avg(readmitted_gap).alias("average_days_to_readmission"),
    )
    window_end = F.date_add(F.last_day(F.col("month")), within_days)
    return counts.select(
        "month",
        "index_stays",
        "readmissions",
        R.ratio(F.col("readmissions"), F.col("index_stays")).alias("readmission_rate"),
        "average_days_to_readmission",
        (window_end < R.as_of_date(as_of)).alias("follow_up_complete"),
    )


def bed_turnover_by_class(admission_facts: DataFrame, beds: DataFrame, lookups: DataFrame) -> DataFrame:
    """How soon a bed is taken again after a discharge, per ward class and discharge month.

    For every non-canceled stay with a bed that was discharged on or after it
    began, the bed's next non-canceled admission strictly after the discharge
    time is found by the as-of lookup keyed by bed, so a bed shared by very
    many stays never lands whole in one task. Idle days count midnights from
    the discharge to that admission, and ``average_idle_days`` averages them
    over the beds taken again; beds not taken again by the end of the data
    count in ``discharges`` only.
    """
    stays = admission_facts.where(_not_canceled() & F.col("bed_id").isNotNull())
    released = stays.where(
        F.col("admission_date").isNotNull()
        & F.col("discharge_date").isNotNull()
        & (F.col("discharge_date") >= F.col("admission_date"))
    ).select("bed_id", "discharge_date")
    starts = stays.where(F.col("admission_date").isNotNull()).select("bed_id", "admission_date")
    taken = first_after(released, starts, "bed_id", "discharge_date", "admission_date", "next_admission")
    idle = F.datediff(F.to_date(F.col("next_admission")), F.to_date(F.col("discharge_date")))
    counts = (
        with_bed_class(taken, beds)
        .groupBy("class_id", R.month_start(F.col("discharge_date")).alias("month"))
        .agg(
            F.count(F.lit(1)).alias("discharges"),
            F.count("next_admission").alias("reoccupied"),
            F.count_if(idle == 0).alias("same_day"),
            F.avg(idle).alias("average_idle_days"),
        )
    )
    titles = lookup_titles(lookups, "CLASS").select(F.col("code").alias("_code"), F.col("title").alias("class_title"))
    return counts.join(titles, F.col("class_id") == F.col("_code"), "left").select(
        "class_id", "class_title", "month", "discharges", "reoccupied", "same_day", "average_idle_days"
    )


def bed_state(beds: DataFrame, admissions: DataFrame, consistent: bool = False) -> DataFrame:
    """Current bed snapshot from the stored beds and the active admissions.

    A bed with at least one active admission (status 1-4) becomes occupied and
    takes the largest active admission id on it. By default it also takes the
    largest patient id among those admissions, which may belong to another
    admission; ``consistent=True`` takes the patient of the admission with the
    largest id instead. Other beds keep their stored state.
    """
    active = admissions.where(
        F.col("status").isin(*R.ACTIVE_ADMISSION_STATUSES) & F.col("bed_id").isNotNull()
    )
    patient = F.max_by("patient_id", "id") if consistent else F.max("patient_id")
    occupants = active.groupBy("bed_id").agg(
        F.lit(2).alias("status"), patient.alias("patient_id"), F.max("id").alias("admission_id")
    )
    stored = beds.select("id", "code", "room_id", "class_id", "section_id", "status", "patient_id", "admission_id")
    return overwrite_matched(stored, occupants, "id", "bed_id", ["status", "patient_id", "admission_id"])


def bed_occupancy_by_class(bed_state_rows: DataFrame) -> DataFrame:
    """Occupied beds over all beds per class; beds are counted, not admissions."""
    return bed_state_rows.groupBy("class_id").agg(
        F.count(F.lit(1)).alias("beds"),
        F.count_if(F.col("status") == 2).alias("occupied"),
    ).withColumn("occupancy", R.ratio(F.col("occupied"), F.col("beds")))


def daily_inpatient_census(
    admissions: DataFrame,
    beds: DataFrame,
    start: dt.date = dt.date(2022, 1, 1),
    end: dt.date = dt.date(2024, 12, 31),
) -> DataFrame:
    """Midnight census per day and ward class from admission intervals.

    A stay is present on day D when it is not canceled, admitted on or before D
    and not discharged by D. Instead of expanding every stay into its days, each
    stay contributes +1 on its first counted day and -1 on its discharge day;
    the deltas are summed per (class, day) and per (bed, day), running totals
    give the count on every change day, and only the resulting segments are
    expanded into days. The expanded rows are bounded by classes x days and
    beds x days, however many admissions there are.
    """
    lo, hi = F.lit(start), F.lit(end)
    after_end = F.date_add(hi, 1)
    stays = admissions.where(
        (F.col("status").isNull() | (F.col("status") != R.ADMISSION_CANCELED))
        & F.col("admission_date").isNotNull()
    ).select(
        "bed_id",
        F.greatest(F.col("admission_date").cast("date"), lo).alias("first_day"),
        F.least(F.coalesce(F.col("discharge_date").cast("date"), after_end), after_end).alias("stop_day"),
    ).where(F.col("first_day") < F.col("stop_day"))
    bed_class = beds.select(F.col("id").alias("_bed_pk"), "class_id")
    stays = stays.join(bed_class, F.col("bed_id") == F.col("_bed_pk"), "left").drop("_bed_pk")

    def deltas(keys: list[str]) -> DataFrame:
        ups = stays.select(*keys, F.col("first_day").alias("day"), F.lit(1).alias("delta"))
        downs = stays.where(F.col("stop_day") <= hi).select(
            *keys, F.col("stop_day").alias("day"), F.lit(-1).alias("delta")
        )
        return ups.unionByName(downs).groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))

    def segments(keys: list[str]) -> DataFrame:
        w = Window.partitionBy(*[F.col(k) for k in keys]).orderBy("day")
        running = deltas(keys).select(
            *keys,
            "day",
            F.sum("delta").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("present"),
            F.coalesce(F.lead("day").over(w), after_end).alias("next_day"),
        )
        return running.where(F.col("present") > 0).select(
            *keys,
            "present",
            F.explode(F.sequence(F.col("day"), F.date_sub(F.col("next_day"), 1))).alias("census_day"),
        )

    inpatients = segments(["class_id"]).select(
        F.col("census_day").alias("day"), "class_id", F.col("present").alias("inpatients")
    )
    occupied = (
        segments(["bed_id", "class_id"])
        .where(F.col("bed_id").isNotNull())
        .groupBy(F.col("census_day").alias("day"), "class_id")
        .agg(F.count(F.lit(1)).alias("occupied_beds"))
    )
    cond = (inpatients["day"] == occupied["day"]) & inpatients["class_id"].eqNullSafe(occupied["class_id"])
    return inpatients.join(occupied, cond, "left").select(
        inpatients["day"],
        inpatients["class_id"],
        F.col("inpatients").cast("bigint").alias("inpatients"),
        F.coalesce(F.col("occupied_beds"), F.lit(0).cast("bigint")).alias("occupied_beds"),
    )


# ---------------------------------------------------------------------------
# Appointments


def appointment_rates_by_doctor(appointment_facts: DataFrame, staff: DataFrame) -> DataFrame:
    """Completion, cancellation and no-show rates per bookable doctor.

    The denominator is the three final outcomes; pending and unknown bookings
    are counted separately.
    """
    s = F.col("appointment_status")
    counts = appointment_facts.groupBy("resource_id").agg(
        F.count_if(s == "Completed").alias("completed"),
        F.count_if(s == "Cancelled").alias("cancelled"),
        F.count_if(s == "No Show").alias("no_show"),
        F.count_if(s.isin("Booked", "Confirmed")).alias("pending"),
        F.count_if(s.isNull()).alias("unknown"),
    )
    outcomes = F.col("completed") + F.col("cancelled") + F.col("no_show")
    names = staff.select(F.col("id").alias("_sid"), F.col("full_name").alias("doctor_name"))
    return counts.join(names, F.col("resource_id") == F.col("_sid"), "left").select(
        "resource_id",
        "doctor_name",
        "completed",
        "cancelled",
        "no_show",
        "pending",
        "unknown",
        R.ratio(F.col("completed"), outcomes).alias("completion_rate"),
        R.ratio(F.col("cancelled"), outcomes).alias("cancellation_rate"),
        R.ratio(F.col("no_show"), outcomes).alias("no_show_rate"),
    )


def appointment_outcomes_by_month(appointment_facts: DataFrame) -> DataFrame:
    return appointment_facts.groupBy(
        R.month_start(F.col("date_key")).alias("month"), "appointment_status"
    ).agg(F.count(F.lit(1)).alias("appointments"))


def appointment_gender_mismatches(appointments: DataFrame, patients: DataFrame) -> DataFrame:
    """Appointments whose copied gender differs from the patient's registered gender."""
    pats = patients.select(F.col("id").alias("_pid"), F.col("gender_id").alias("patient_gender_id"))
    joined = appointments.where(F.col("patient_id").isNotNull()).join(
        pats, F.col("patient_id") == F.col("_pid"), "inner"
    )
    return joined.where(~F.col("gender_id").eqNullSafe(F.col("patient_gender_id"))).select(
        "id", "patient_id", F.col("gender_id").alias("appointment_gender_id"), "patient_gender_id"
    )


# ---------------------------------------------------------------------------
# Patients


def patient_demographics(patient_profiles: DataFrame) -> DataFrame:
    """Patient counts and shares by age group, gender, nationality and source, in one pass.

    The four dimensions are unpivoted in one scan and grouped once; shares use
    each dimension's own total.
    """
    long = patient_profiles.select(
        F.inline(
            F.array(
                F.struct(F.lit("age_group").alias("dimension"), F.col("age_group").alias("value")),
                F.struct(F.lit("gender").alias("dimension"), F.col("gender").alias("value")),
                F.struct(F.lit("nationality").alias("dimension"), F.col("nationality_label").alias("value")),
                F.struct(F.lit("source").alias("dimension"), F.col("source_label").alias("value")),
            )
        )
    )
    counts = long.groupBy("dimension", "value").agg(F.count(F.lit(1)).alias("patients"))
    total = F.sum("patients").over(Window.partitionBy("dimension"))
    return counts.select("dimension", "value", "patients", R.ratio(F.col("patients"), total).alias("share"))


# ---------------------------------------------------------------------------
# SQL statements of the same measures.

_VF = """WITH vf AS (SELECT id, patient_id, section_id, doctor_id, CAST(visit_date AS DATE) AS date_key FROM visits)"""
_AF = f"WITH af AS ({ADMISSION_FACTS_SQL})"
_APF = f"WITH apf AS ({APPOINTMENT_FACTS_SQL})"

VISIT_VOLUME_BY_DEPARTMENT_SQL = f"""{_VF}
SELECT section_id, count(*) AS visits, count(DISTINCT patient_id) AS distinct_patients
FROM vf GROUP BY 1
"""

VISIT_VOLUME_BY_DOCTOR_MONTH_SQL = f"""{_VF}
SELECT doctor_id, CAST(date_trunc('month', date_key) AS DATE) AS month, count(*) AS visits,
       count(DISTINCT patient_id) AS distinct_patients
FROM vf GROUP BY 1, 2
"""

NEW_VS_RETURNING_BY_MONTH_SQL = f"""{_VF}, ranked AS (
  SELECT *, row_number() OVER (PARTITION BY patient_id ORDER BY date_key ASC NULLS LAST, id) AS rn FROM vf
)
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month,
       count(*) FILTER (WHERE rn = 1) AS new_visits,
       count(*) FILTER (WHERE rn > 1) AS returning_visits
FROM ranked GROUP BY 1
"""

ADMISSION_VOLUME_BY_CLASS_SQL = f"""{_AF}, t AS (
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = 'CLASS' GROUP BY code
), x AS (
  SELECT b.class_id, af.status FROM af LEFT JOIN beds b ON b.id = af.bed_id
)
SELECT x.class_id, t.title AS class_title, count(*) AS admissions,
       count(*) FILTER (WHERE status = 6) AS canceled,
       count(*) - count(*) FILTER (WHERE status = 6) AS not_canceled
FROM x LEFT JOIN t ON t.code = x.class_id GROUP BY x.class_id, t.title
"""

ADMISSION_VOLUME_BY_MONTH_SQL = f"""{_AF}
SELECT section_id, CAST(date_trunc('month', date_key) AS DATE) AS month, count(*) AS admissions,
       count(*) FILTER (WHERE status = 6) AS canceled,
       CAST(sum(length_of_stay) FILTER (WHERE status IS NULL OR status <> 6) AS DOUBLE)
         / NULLIF(CAST(count(length_of_stay) FILTER (WHERE status IS NULL OR status <> 6) AS DOUBLE), 0)
         AS average_los
FROM af GROUP BY 1, 2
"""

_STAYS = f"""{_AF}, stays AS (
  SELECT b.class_id, af.length_of_stay FROM af LEFT JOIN beds b ON b.id = af.bed_id
  WHERE (af.status IS NULL OR af.status <> 6) AND af.length_of_stay IS NOT NULL
)"""

AVERAGE_LOS_BY_CLASS_SQL = f"""{_STAYS}
SELECT class_id, count(*) AS stays, CAST(sum(length_of_stay) AS BIGINT) AS total_days,
       CAST(sum(length_of_stay) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS average_los
FROM stays GROUP BY 1
"""

LOS_PERCENTILES_BY_CLASS_SQL = f"""{_STAYS}, r AS (
  SELECT class_id, length_of_stay,
         row_number() OVER (PARTITION BY class_id ORDER BY length_of_stay) AS rn,
         count(*) OVER (PARTITION BY class_id) AS n
  FROM stays
)
SELECT class_id, max(n) AS stays,
       CAST(min(length_of_stay) FILTER (WHERE rn >= ceil(0.5 * n)) AS INTEGER) AS p50,
       CAST(min(length_of_stay) FILTER (WHERE rn >= ceil(0.9 * n)) AS INTEGER) AS p90,
       CAST(max(length_of_stay) AS INTEGER) AS max_los
FROM r GROUP BY 1
"""

READMISSIONS_BY_MONTH_SQL = """
WITH s AS (
  SELECT id, patient_id, admission_date, discharge_date FROM admissions
  WHERE (status IS NULL OR status <> 6) AND patient_id IS NOT NULL
), idx AS (
  SELECT * FROM s
  WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date
), nx AS (
  SELECT i.discharge_date,
         CAST((SELECT min(c.admission_date) FROM s c
               WHERE c.patient_id = i.patient_id AND c.admission_date > i.discharge_date) AS DATE)
           - CAST(i.discharge_date AS DATE) AS gap
  FROM idx i
)
SELECT CAST(date_trunc('month', discharge_date) AS DATE) AS month, count(*) AS index_stays,
       count(*) FILTER (WHERE gap <= 30) AS readmissions,
       CAST(count(*) FILTER (WHERE gap <= 30) AS DOUBLE) / count(*) AS readmission_rate,
       avg(gap) FILTER (WHERE gap <= 30) AS average_days_to_readmission,
       last_day(CAST(date_trunc('month', discharge_date) AS DATE)) + 30 < DATE '2025-01-01' AS follow_up_complete
FROM nx GROUP BY 1
"""

BED_TURNOVER_BY_CLASS_SQL = """
WITH s AS (
  SELECT bed_id, admission_date, discharge_date FROM admissions
  WHERE (status IS NULL OR status <> 6) AND bed_id IS NOT NULL
), rel AS (
  SELECT * FROM s
  WHERE admission_date IS NOT NULL AND discharge_date IS NOT NULL AND discharge_date >= admission_date
), nx AS (
  SELECT r.bed_id, r.discharge_date,
         CAST((SELECT min(c.admission_date) FROM s c
               WHERE c.bed_id = r.bed_id AND c.admission_date > r.discharge_date) AS DATE)
           - CAST(r.discharge_date AS DATE) AS idle
  FROM rel r
), t AS (
  SELECT code, arg_min(title, lookup_id) AS title FROM lookups
  WHERE upper(rtrim(group_code)) = 'CLASS' GROUP BY code
)
SELECT b.class_id, t.title AS class_title, CAST(date_trunc('month', nx.discharge_date) AS DATE) AS month,
       count(*) AS discharges, count(idle) AS reoccupied, count(*) FILTER (WHERE idle = 0) AS same_day,
       avg(idle) AS average_idle_days
FROM nx LEFT JOIN beds b ON b.id = nx.bed_id LEFT JOIN t ON t.code = b.class_id
GROUP BY b.class_id, t.title, 3
"""

BED_STATE_SQL = """
WITH act AS (
  SELECT bed_id, max(id) AS adm, max(patient_id) AS pat FROM admissions
  WHERE status IN (1, 2, 3, 4) AND bed_id IS NOT NULL GROUP BY bed_id
)
SELECT b.id, b.code, b.room_id, b.class_id, b.section_id,
       CASE WHEN a.bed_id IS NOT NULL THEN 2 ELSE b.status END AS status,
       CASE WHEN a.bed_id IS NOT NULL THEN a.pat ELSE b.patient_id END AS patient_id,
       CASE WHEN a.bed_id IS NOT NULL THEN a.adm ELSE b.admission_id END AS admission_id
FROM beds b LEFT JOIN act a ON a.bed_id = b.id
"""

BED_STATE_CONSISTENT_SQL = BED_STATE_SQL.replace("max(patient_id) AS pat", "arg_max(patient_id, id) AS pat")

BED_OCCUPANCY_BY_CLASS_SQL = f"""WITH bs AS ({BED_STATE_SQL})
SELECT class_id, count(*) AS beds, count(*) FILTER (WHERE status = 2) AS occupied,
       CAST(count(*) FILTER (WHERE status = 2) AS DOUBLE) / CAST(count(*) AS DOUBLE) AS occupancy
FROM bs GROUP BY 1
"""

DAILY_INPATIENT_CENSUS_SQL = """
WITH days AS (
  SELECT CAST(d AS DATE) AS day FROM generate_series(DATE '2022-01-01', DATE '2024-12-31', INTERVAL 1 DAY) g(d)
), a AS (
  SELECT a.bed_id, b.class_id, CAST(a.admission_date AS DATE) AS ad, CAST(a.discharge_date AS DATE) AS dd
  FROM admissions a LEFT JOIN beds b ON b.id = a.bed_id
  WHERE (a.status IS NULL OR a.status <> 6) AND a.admission_date IS NOT NULL
)
SELECT days.day, a.class_id, count(*) AS inpatients, count(DISTINCT a.bed_id) AS occupied_beds
FROM days JOIN a ON a.ad <= days.day AND (a.dd IS NULL OR a.dd > days.day)
GROUP BY 1, 2
"""

APPOINTMENT_RATES_BY_DOCTOR_SQL = f"""{_APF}, c AS (
  SELECT resource_id,
         count(*) FILTER (WHERE appointment_status = 'Completed') AS completed,
         count(*) FILTER (WHERE appointment_status = 'Cancelled') AS cancelled,
         count(*) FILTER (WHERE appointment_status = 'No Show') AS no_show,
         count(*) FILTER (WHERE appointment_status IN ('Booked', 'Confirmed')) AS pending,
         count(*) FILTER (WHERE appointment_status IS NULL) AS unknown
  FROM apf GROUP BY 1
)
SELECT c.resource_id, s.full_name AS doctor_name, completed, cancelled, no_show, pending, unknown,
       CAST(completed AS DOUBLE) / NULLIF(CAST(completed + cancelled + no_show AS DOUBLE), 0) AS completion_rate,
       CAST(cancelled AS DOUBLE) / NULLIF(CAST(completed + cancelled + no_show AS DOUBLE), 0) AS cancellation_rate,
       CAST(no_show AS DOUBLE) / NULLIF(CAST(completed + cancelled + no_show AS DOUBLE), 0) AS no_show_rate
FROM c LEFT JOIN staff s ON s.id = c.resource_id
"""

APPOINTMENT_OUTCOMES_BY_MONTH_SQL = f"""{_APF}
SELECT CAST(date_trunc('month', date_key) AS DATE) AS month, appointment_status, count(*) AS appointments
FROM apf GROUP BY 1, 2
"""

APPOINTMENT_GENDER_MISMATCHES_SQL = """
SELECT a.id, a.patient_id, a.gender_id AS appointment_gender_id, p.gender_id AS patient_gender_id
FROM appointments a JOIN patients p ON p.id = a.patient_id
WHERE a.gender_id IS DISTINCT FROM p.gender_id
"""

PATIENT_DEMOGRAPHICS_SQL = f"""WITH pp AS ({PATIENT_PROFILES_SQL}), long AS (
  SELECT 'age_group' AS dimension, age_group AS value FROM pp
  UNION ALL SELECT 'gender', gender FROM pp
  UNION ALL SELECT 'nationality', nationality_label FROM pp
  UNION ALL SELECT 'source', source_label FROM pp
), c AS (SELECT dimension, value, count(*) AS patients FROM long GROUP BY 1, 2)
SELECT dimension, value, patients,
       CAST(patients AS DOUBLE) / CAST(sum(patients) OVER (PARTITION BY dimension) AS DOUBLE) AS share
FROM c
"""
