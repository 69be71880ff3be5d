"""Stand-in event tables for tests, demos and load trials, built on existing tables.

Every generated value is a hash of the seed, a label and the row's id, so a table
comes out the same on any cluster and after any retry. Sizes and shares are
arguments; doctors, beds and funds are rows of the given tables, so all references
resolve.
"""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.functions.draws import keyed_fraction
from wardline.functions.rules import DEFAULT_AS_OF


@dataclass(frozen=True)
class SynthConfig:
    """What all generators share: the seed, the reporting date and how far back events reach."""

    seed: int = 7
    as_of: dt.date = DEFAULT_AS_OF
    history_days: int = 730
    insured_share: float = 0.5


def _pick(pool: DataFrame, position: Column) -> Column:
    """The row of a small table at a relative position in [0, 1), in id order.

    The pool is a hospital's staff, beds or funds and travels as one array value.
    """
    rows = pool.agg(F.sort_array(F.collect_list(F.struct("id", *[c for c in pool.columns if c != "id"])))).scalar()
    return F.get(rows, F.floor(position * F.size(rows)).cast("int"))


def _repeated(owners: DataFrame, mean: float, label: str, cfg: SynthConfig) -> DataFrame:
    """About ``mean`` rows per distinct owner id, each with an ``id`` of its own."""
    most = int(mean) + 1
    return (
        owners.filter("id is not null")
        .dropDuplicates(["id"])
        .withColumnRenamed("id", "owner_id")
        .withColumn("nth", F.explode(F.sequence(F.lit(1), F.lit(most))))
        .filter(F.col("nth") <= F.floor(mean + keyed_fraction(F.col("owner_id"), f"{label} count", cfg.seed)))
        .withColumn("id", F.col("owner_id") * most + F.col("nth"))
    )


def _moment(day: Column, draw: Column) -> Column:
    """A time of day between 8:00 and 18:00."""
    minutes = (480 + draw * 600).cast("int")
    return day.cast("timestamp_ntz") + F.make_dt_interval(mins=minutes)


def _doctors(staff: DataFrame) -> DataFrame:
    return staff.filter(F.lower(F.trim("staff_type")) == "doctor").select("id", "section_id", "is_resource")


def synth_visits(
    patients: DataFrame, staff: DataFrame, visits_per_patient: float = 2.0, doctor_skew: float = 6.0,
    cfg: SynthConfig = SynthConfig(),
) -> DataFrame:
    """Outpatient visits in the section of their doctor.

    ``visits_per_patient`` sets the size. With ``doctor_skew`` s the first fraction f of doctors
    takes the share f**(1/s) of all visits; 1 spreads them evenly.
    """

    def draw(label: str) -> Column:
        return keyed_fraction(F.col("id"), f"visit {label}", cfg.seed)

    rows = _repeated(patients.select("id"), visits_per_patient, "visit", cfg)
    age = (draw("day") * cfg.history_days).cast("int")
    return rows.withColumn("doctor", _pick(_doctors(staff), F.pow(draw("doctor"), F.lit(doctor_skew)))).select(
        "id",
        F.col("owner_id").alias("patient_id"),
        F.col("doctor.section_id").alias("section_id"),
        F.col("doctor.id").alias("doctor_id"),
        F.when(draw("payer") < cfg.insured_share, 1).otherwise(2).alias("dealing_type"),
        F.when(age == 0, 1).otherwise(2).alias("status"),
        _moment(F.date_sub(F.lit(cfg.as_of), age + 1), draw("time")).alias("visit_date"),
    )


def synth_admissions(
    patients: DataFrame, beds: DataFrame, staff: DataFrame, admissions_per_patient: float = 0.3,
    longest_stay_days: int = 21, canceled_share: float = 0.05, cfg: SynthConfig = SynthConfig(),
) -> DataFrame:
    """Inpatient stays on the given beds, in the bed's section.

    A stay whose end lies past the reporting date is still open and has no discharge; a
    canceled one ends when it begins; all others are finally discharged.
    """

    def draw(label: str) -> Column:
        return keyed_fraction(F.col("id"), f"admission {label}", cfg.seed)

    rows = _repeated(patients.select("id"), admissions_per_patient, "admission", cfg).withColumns(
        {
            "bed": _pick(beds.select("id", "section_id"), draw("bed")),
            "doctor": _pick(_doctors(staff), draw("doctor")),
            "start": _moment(F.date_sub(F.lit(cfg.as_of), 1 + (draw("day") * cfg.history_days).cast("int")), draw("time")),
        }
    )
    # squaring makes short stays the most common
    days = 1 + (F.pow(draw("stay"), F.lit(2)) * longest_stay_days).cast("int")
    end = F.col("start") + F.make_dt_interval(days=days)
    canceled = draw("canceled") < canceled_share
    still_in = end >= F.lit(cfg.as_of).cast("timestamp_ntz")
    return rows.select(
        "id",
        F.col("owner_id").alias("patient_id"),
        F.col("bed.section_id").alias("section_id"),
        F.col("bed.id").alias("bed_id"),
        F.col("doctor.id").alias("admission_doctor"),
        F.when(draw("payer") < cfg.insured_share, 1).otherwise(2).alias("dealing_type"),
        F.when(canceled, 6).when(still_in, 1 + (draw("step") * 4).cast("int")).otherwise(5).alias("status"),
        F.col("start").alias("admission_date"),
        F.when(canceled, F.col("start")).when(~still_in, end).alias("discharge_date"),
    )


def synth_bill_lines(
    statements: DataFrame, visits: DataFrame, admissions: DataFrame, lines_per_statement: float = 4.0,
    price_range: tuple[int, int] = (20, 900), discounted_share: float = 0.2, n_services: int = 200, n_payers: int = 8,
    cfg: SynthConfig = SynthConfig(),
) -> DataFrame:
    """Service lines on the given statements, by the doctor and section of their encounter.

    On insured encounters the insurer pays most lines and the patient the rest.
    """

    def draw(label: str) -> Column:
        return keyed_fraction(F.col("id"), f"line {label}", cfg.seed)

    encounters = visits.select(
        F.lit(2).alias("patient_type_id"), F.col("id").alias("encounter_id"), F.col("doctor_id").alias("staff_id"),
        "section_id", "dealing_type",
    ).unionByName(
        admissions.select(
            F.lit(1).alias("patient_type_id"), F.col("id").alias("encounter_id"),
            F.col("admission_doctor").alias("staff_id"), "section_id", "dealing_type",
        )
    )
    bills = statements.select("id", "patient_type_id", "encounter_id", "patient_id", "created_date")
    rows = _repeated(bills, lines_per_statement, "line", cfg).join(
        encounters.dropDuplicates(["patient_type_id", "encounter_id"]), ["patient_type_id", "encounter_id"], "left"
    )
    low, high = price_range
    price = F.round(low + draw("price") * (high - low), 2)
    by_insurer = (F.col("dealing_type") == 1) & (draw("who pays") < 0.8)
    return rows.select(
        "id",
        F.col("owner_id").alias("statement_id"),
        "encounter_id", "patient_id", "staff_id", "section_id",
        (1 + F.pow(draw("service"), F.lit(2)) * n_services).cast("bigint").alias("action_id"),
        F.when(by_insurer, 1 + (draw("insurer") * n_payers).cast("bigint")).alias("payer_id"),
        price.alias("net_amount"),
        F.when(draw("discounted") < discounted_share, F.round(price * draw("discount") / 4, 2)).otherwise(0).alias(
            "discount_amt"
        ),
        F.when(draw("void") < 0.02, 2).otherwise(1).alias("status"),
        "created_date",
        F.col("created_date").alias("updated_at"),
        F.lit(None).cast("string").alias("note"),
    )


def synth_receipts(
    statements: DataFrame, bill_lines: DataFrame, cashier_funds: DataFrame, unpaid_share: float = 0.15,
    refunded_share: float = 0.03, cfg: SynthConfig = SynthConfig(),
) -> DataFrame:
    """Receipts over what each statement's patient owes: the active lines that no insurer pays.

    Most statements are paid in full, ``unpaid_share`` of them not at all, and
    ``refunded_share`` of the payments are followed by a refund of the same amount.
    """

    def draw(label: str) -> Column:
        return keyed_fraction(F.col("statement_id"), f"receipt {label}", cfg.seed)

    owed = (
        bill_lines.filter((F.col("status") == 1) & (F.coalesce("payer_id", F.lit(0)) == 0))
        .groupBy("statement_id")
        .agg(F.sum(F.col("net_amount") - F.coalesce("discount_amt", F.lit(0))).alias("amount"))
        .filter("amount > 0")
    )
    bills = statements.select(F.col("id").alias("statement_id"), "created_date").dropDuplicates(["statement_id"])
    codes = F.when(draw("refund") < refunded_share, F.array(F.lit(1), F.lit(2))).otherwise(F.array(F.lit(1)))
    return (
        bills.join(owed, "statement_id")
        .filter(draw("unpaid") >= unpaid_share)
        .withColumn("cashier", _pick(cashier_funds.select("id", "fund_id"), draw("cashier")))
        .withColumn("payment_code", F.explode(codes))
        .select(
            (2 * F.col("statement_id") + F.col("payment_code")).alias("id"),
            "statement_id", "amount", "payment_code",
            (1 + F.pow(draw("method"), F.lit(2)) * 4).cast("int").alias("payment_type"),
            F.col("cashier.fund_id").alias("fund_id"),
            F.col("cashier.id").alias("cashier_id"),
            F.lit(1).alias("status"),
            (F.col("created_date") + F.make_dt_interval(days=F.col("payment_code") - 1, mins=F.lit(30))).alias("created_date"),
        )
    )


def synth_appointments(
    patients: DataFrame, staff: DataFrame, appointments_per_patient: float = 1.0, days_ahead: int = 30,
    missed_share: float = 0.2, cfg: SynthConfig = SynthConfig(),
) -> DataFrame:
    """Bookings with bookable doctors on both sides of the reporting date.

    Future ones are booked or confirmed; past ones were completed or seen, or missed
    (cancelled or no-show) by ``missed_share``. The gender is the patient's.
    """

    def draw(label: str) -> Column:
        return keyed_fraction(F.col("id"), f"appointment {label}", cfg.seed)

    resources = _doctors(staff).filter("is_resource")
    ahead = (draw("day") * 7 * days_ahead).cast("int") - 6 * days_ahead
    past = F.when(draw("missed") < missed_share, F.when(draw("how") < 0.5, 4).otherwise(5)).otherwise(
        F.when(draw("how") < 0.5, 3).otherwise(6)
    )
    return _repeated(patients.select("id", "gender_id"), appointments_per_patient, "appointment", cfg).select(
        "id",
        F.col("owner_id").alias("patient_id"),
        _pick(resources, draw("doctor"))["id"].alias("resource_id"),
        "gender_id",
        F.when(ahead >= 0, F.when(draw("how") < 0.5, 1).otherwise(2)).otherwise(past).alias("status"),
        _moment(F.date_add(F.lit(cfg.as_of), ahead), draw("time")).alias("date"),
    )
