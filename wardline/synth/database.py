"""A complete, linked hospital database made up in the likeness of a given extract.

Every value of a made row is a function of the seed and the row's id. A bill line therefore works
out its statement, encounter, doctor and patient by itself: tables of any size are written without
joining them to each other. From the given tables come only their sizes and the shares of their
status codes; staff, beds, funds and lookups are used as they are.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.functions.draws import keyed_draw, keyed_fraction, weighted_choice
from wardline.functions.rules import ACTIVE_ADMISSION_STATUSES, ADMISSION_CANCELED, DOWN_PAYMENT, PAYMENT, REFUND, STATEMENT_ISSUED
from wardline.operators.joins import lookup_titles
from wardline.plans.activity import bed_state
from wardline.plans.checks import orphan_reference_report
from wardline.sources.concurrency import run_all
from wardline.sources.tables import conform, load_tables, write_table
from wardline.synth.generators import SynthConfig, _doctors, _moment, _pick

# The column whose shares a made table takes from the given one.
SHARED_CODES = {
    "patients": "gender_id", "visits": "status", "admissions": "status", "statements": "status", "bill_lines": "status",
    "receipts": "status", "appointments": "status",
}
# A task makes its rows in well under a minute, so that no core idles long while the last tasks end.
ROWS_PER_TASK = 500_000

# Made-up names.
GIVEN_NAMES = ("Amal", "Bruno", "Clara", "Dalia", "Emil", "Farah", "Goran", "Hana", "Ivo", "Jana", "Karim", "Lena", "Maya", "Nadim", "Olga", "Petra")
FAMILY_NAMES = ("Arden", "Belmont", "Castell", "Darwish", "Elmar", "Fontane", "Grovik", "Halabi", "Iversen", "Jansky", "Kestrel", "Lorimer", "Marchetti")


@dataclass(frozen=True)
class Profile:
    """Size of a table and the rows per code of its shared column."""

    ids: int
    rows: int
    codes: tuple[tuple[int | None, int], ...]

    @classmethod
    def of(cls, table: DataFrame, column: str) -> Profile:
        codes = [tuple(row) for row in table.groupBy(column).count().collect()]
        codes.sort(key=lambda code: (code[0] is None, code[0]))
        return cls(table.agg(F.count_distinct("id")).first()[0], sum(n for _, n in codes), tuple(codes))

    def gap(self, other: Profile) -> float:
        """The largest difference between a code's shares of the two tables."""
        mine, theirs = dict(self.codes), dict(other.codes)
        return max((abs(mine.get(c, 0) / max(self.rows, 1) - theirs.get(c, 0) / max(other.rows, 1)) for c in {*mine, *theirs}), default=0.0)


def profiles(tables: Mapping[str, DataFrame]) -> dict[str, Profile]:
    return run_all({name: (lambda n=name, c=column: Profile.of(tables[n], c)) for name, column in SHARED_CODES.items()})


class HospitalMaker:
    """Makes each table as a DataFrame; ``sizes`` are the rows per made table."""

    def __init__(self, spark: SparkSession, given: Mapping[str, DataFrame], like: Mapping[str, Profile], factor: float,
                 cfg: SynthConfig = SynthConfig(), doctor_skew: float = 6.0, insurer_share: float = 0.8):
        self.spark, self.given, self.like, self.cfg = spark, given, like, cfg
        self.doctor_skew, self.insurer_share = doctor_skew, insurer_share
        self.sizes = {name: round(factor * profile.ids) for name, profile in like.items()}

    # -- values as functions of an id ---------------------------------------------------

    def _draw(self, key: str, label: str) -> Column:
        return keyed_fraction(F.col(key), label, self.cfg.seed)

    def _code(self, table: str, draw: Column) -> Column:
        profile = self.like[table]
        choice = weighted_choice(draw * profile.rows, profile.codes) if profile.codes else F.lit(None)
        return choice.cast("int")

    def _row_of(self, table: str, key: str, label: str) -> Column:
        """The id of a made row of ``table``; null if it has none."""
        size = self.sizes[table]
        return (1 + keyed_draw(F.col(key), label, size, self.cfg.seed) if size else F.lit(None)).cast("bigint")

    def _title_code(self, group: str, position: Column) -> Column:
        return _pick(lookup_titles(self.given["lookups"], group).select(F.col("code").alias("id")), position)["id"]

    def _days_ago(self, days: Column) -> Column:
        return F.date_sub(F.lit(self.cfg.as_of), days.cast("int"))

    def _gender(self, patient: str) -> Column:
        return self._code("patients", self._draw(patient, "gender"))

    def _ids(self, table: str, name: str = "id") -> DataFrame:
        size = self.sizes[table]
        return self.spark.range(1, size + 1, 1, size // ROWS_PER_TASK + self.spark.sparkContext.defaultParallelism).withColumnRenamed("id", name)

    def _with_visit(self, rows: DataFrame, key: str) -> DataFrame:
        """Adds the values of the visit that ``key`` names. Unfinished visits are of the last day."""
        status = self._code("visits", self._draw(key, "visit status"))
        days = F.when(status == 1, 1).otherwise(2 + self._draw(key, "visit day") * self.cfg.history_days)
        doctor = _pick(_doctors(self.given["staff"]), F.pow(self._draw(key, "visit doctor"), F.lit(self.doctor_skew)))
        begin = _moment(self._days_ago(days), self._draw(key, "visit time"))
        return rows.withColumn("doctor", doctor).select(
            *rows.columns, self._row_of("patients", key, "visit patient").alias("patient_id"),
            F.col("doctor.section_id").alias("section_id"), F.col("doctor.id").alias("doctor_id"),
            F.when(self._draw(key, "visit payer") < self.cfg.insured_share, 1).otherwise(2).alias("dealing_type"),
            status.alias("status"), begin.alias("begin"), F.lit(None).cast("timestamp_ntz").alias("end"),
        )

    def _with_admission(self, rows: DataFrame, key: str, longest_stay: int = 21) -> DataFrame:
        """Adds the values of the admission that ``key`` names.

        Patients still in hospital came within the longest stay and have no discharge, canceled
        stays end as they begin, and all others ended before the reporting date.
        """
        status = self._code("admissions", self._draw(key, "admission status"))
        stay = (1 + F.pow(self._draw(key, "stay"), F.lit(2)) * (longest_stay - 1)).cast("int")
        inside = F.coalesce(status.isin(*ACTIVE_ADMISSION_STATUSES), F.lit(False))
        days = stay + F.when(inside, 0).otherwise(1 + self._draw(key, "admission day") * self.cfg.history_days)
        begin = _moment(self._days_ago(days), self._draw(key, "admission time"))
        doctor = _pick(_doctors(self.given["staff"]), F.pow(self._draw(key, "admission doctor"), F.lit(self.doctor_skew)))
        return rows.withColumns({
            "bed": _pick(self.given["beds"].select("id", "section_id"), self._draw(key, "bed")), "doctor": doctor,
            "begin": begin, "status": status,
        }).select(
            *rows.columns, self._row_of("patients", key, "admission patient").alias("patient_id"),
            F.col("bed.section_id").alias("section_id"), F.col("doctor.id").alias("doctor_id"),
            F.when(self._draw(key, "admission payer") < self.cfg.insured_share, 1).otherwise(2).alias("dealing_type"),
            "status", "begin",
            F.when(F.col("status") == ADMISSION_CANCELED, F.col("begin")).when(~inside, F.col("begin") + F.make_dt_interval(days=stay)).alias("end"),
            F.col("bed.id").alias("bed_id"),
        )

    def _with_statement(self, rows: DataFrame) -> DataFrame:
        """Adds the statement that ``statement_id`` names, with its encounter.

        Statements are dealt evenly over visits and admissions. One draw decides the codes of an
        encounter and its statement, so that open bills mostly belong to unfinished encounters.
        """
        visits, total = self.sizes["visits"], self.sizes["visits"] + self.sizes["admissions"]
        place = F.call_function("div", (F.col("statement_id") - 1) * total, F.lit(max(self.sizes["statements"], 1)))
        placed = rows.withColumn("place", place)
        of_visit = placed.where(F.col("place") < visits).select(
            *rows.columns, F.lit(2).alias("patient_type_id"), (F.col("place") + 1).alias("encounter_id"))
        of_stay = placed.where(F.col("place") >= visits).select(
            *rows.columns, F.lit(1).alias("patient_type_id"), (F.col("place") - visits + 1).alias("encounter_id"))
        both = (
            self._with_visit(of_visit, "encounter_id").withColumn("code_draw", self._draw("encounter_id", "visit status"))
            .unionByName(
                self._with_admission(of_stay, "encounter_id").drop("bed_id")
                .withColumn("code_draw", self._draw("encounter_id", "admission status"))
            )
        )
        created = F.col("begin") + F.make_dt_interval(mins=F.lit(15))
        return both.withColumn("status", self._code("statements", F.col("code_draw"))).withColumn("created_date", created).drop("code_draw")

    # -- tables -------------------------------------------------------------------------

    def patients(self) -> DataFrame:
        """Patients of whom none has both the name and the birth date of a given one."""
        born = self._days_ago(365 * 95 * F.pow(self._draw("id", "age"), F.lit(1.3)))
        name = [F.get(F.array(*map(F.lit, names)), keyed_draw(F.col("id"), label, len(names), self.cfg.seed).cast("int"))
                for label, names in (("given name", GIVEN_NAMES), ("family name", FAMILY_NAMES))]
        known = self.given["patients"].select("full_name", "birth_date").dropna().distinct().withColumn("known", F.lit(True))
        made = self._ids("patients").select(
            "id", F.concat_ws(" ", *name).alias("full_name"), self._gender("id").alias("gender_id"), born.alias("birth_date"),
            self._title_code("COUNTRY", F.pow(self._draw("id", "country"), F.lit(4))).alias("nationality_id"),
            self._title_code("HEAR_US", self._draw("id", "hear us")).alias("hear_us"),
            _moment(self._days_ago(1 + self.cfg.history_days * (1 + self._draw("id", "registered"))), self._draw("id", "time")).alias("created_date"),
        )
        return made.join(known, ["full_name", "birth_date"], "left").withColumn("birth_date", F.when(F.col("known").isNull(), F.col("birth_date")))

    def visits(self) -> DataFrame:
        return self._with_visit(self._ids("visits"), "id").withColumnRenamed("begin", "visit_date")

    def admissions(self) -> DataFrame:
        names = {"doctor_id": "admission_doctor", "begin": "admission_date", "end": "discharge_date"}
        return self._with_admission(self._ids("admissions"), "id").withColumnsRenamed(names)

    def statements(self) -> DataFrame:
        issued = F.coalesce("end", F.col("created_date")) + F.make_dt_interval(mins=F.lit(20))
        return self._with_statement(self._ids("statements", "statement_id")).select(
            F.col("statement_id").alias("id"), "patient_id", "patient_type_id", "encounter_id", "status",
            F.when(F.col("status") == STATEMENT_ISSUED, issued).alias("issue_date"), F.col("end").alias("discharge_date"), "created_date",
        )

    def bill_lines(self, price_range: tuple[int, int] = (20, 900), n_services: int = 200, discounted_share: float = 0.2) -> DataFrame:
        """Service lines by the encounter's doctor; on insured encounters the insurer pays most of them."""
        rows = self._with_statement(self._ids("bill_lines").withColumn("statement_id", self._row_of("statements", "id", "line bill")))
        price = F.round(price_range[0] + self._draw("id", "price") * (price_range[1] - price_range[0]), 2)
        insured = (F.col("dealing_type") == 1) & (self._draw("id", "who pays") < self.insurer_share)
        discount = F.when(self._draw("id", "discounted") < discounted_share, F.round(price * self._draw("id", "discount") / 4, 2))
        return rows.select(
            "id", "statement_id", "encounter_id", "patient_id", F.col("doctor_id").alias("staff_id"), "section_id",
            (1 + F.pow(self._draw("id", "service"), F.lit(2)) * n_services).cast("bigint").alias("action_id"),
            F.when(insured, self._title_code("PAYER", self._draw("id", "insurer"))).alias("payer_id"),
            price.alias("net_amount"), F.coalesce(discount, F.lit(0)).alias("discount_amt"),
            self._code("bill_lines", self._draw("id", "line status")).alias("status"),
            "created_date", F.col("created_date").alias("updated_at"), F.lit(None).cast("string").alias("note"),
        )

    def receipts(self, bill_lines: DataFrame, refunded_share: float = 0.04, deposit: int = 50) -> DataFrame:
        """Receipts that share what their statement's patient owes; where nothing is owed, a deposit."""
        owed = bill_lines.where("status = 1 and payer_id is null").groupBy("statement_id").agg(F.sum("net_amount").alias("owed"))
        rows = self._with_statement(self._ids("receipts").withColumn("statement_id", self._row_of("statements", "id", "receipt bill")))
        shares = rows.groupBy("statement_id").agg(F.count(F.lit(1)).alias("shares")).join(owed, "statement_id", "left")
        code = F.when(F.col("owed").isNull(), DOWN_PAYMENT).when(self._draw("id", "refund") < refunded_share, REFUND).otherwise(PAYMENT)
        return rows.drop("status").join(shares, "statement_id", "left").withColumn(
            "cashier", _pick(self.given["cashier_funds"].select("id", "fund_id"), self._draw("id", "cashier"))
        ).select(
            "id", "statement_id", F.coalesce(F.round(F.col("owed") / F.col("shares"), 2), F.lit(deposit)).alias("amount"),
            code.alias("payment_code"), (1 + F.pow(self._draw("id", "method"), F.lit(2)) * 4).cast("int").alias("payment_type"),
            F.col("cashier.fund_id").alias("fund_id"), F.col("cashier.id").alias("cashier_id"),
            self._code("receipts", self._draw("id", "receipt status")).alias("status"),
            (F.col("created_date") + F.make_dt_interval(mins=F.lit(30))).alias("created_date"),
        )

    def appointments(self, days_ahead: int = 30) -> DataFrame:
        """Bookings: those booked or confirmed lie ahead of the reporting date, all others before it."""
        rows = self._ids("appointments").withColumns({
            "patient_id": self._row_of("patients", "id", "appointment patient"),
            "status": self._code("appointments", self._draw("id", "appointment status")),
        })
        ago = F.when(F.col("status").isin(1, 2), -self._draw("id", "day") * days_ahead).otherwise(1 + self._draw("id", "day") * self.cfg.history_days)
        bookable = _doctors(self.given["staff"]).where("is_resource")
        return rows.select(
            "id", "patient_id", _pick(bookable, self._draw("id", "doctor"))["id"].alias("resource_id"),
            self._gender("patient_id").alias("gender_id"), "status", _moment(self._days_ago(ago), self._draw("id", "time")).alias("date"),
        )


def build_database(
    spark: SparkSession, given: Mapping[str, DataFrame], root: str, factor: float = 3, cfg: SynthConfig = SynthConfig()
) -> DataFrame:
    """Write a made-up extract of ``factor`` times the given size to ``root``; returns a check of each made table.

    The folder holds every table of an extract, so all views and reports run on it. Beds are
    occupied by the made admissions.
    """
    like = profiles(given)
    maker = HospitalMaker(spark, given, like, factor, cfg)
    independent = {name: getattr(maker, name) for name in SHARED_CODES if name != "receipts"}
    kept = {name: (lambda n=name: given[n]) for name in ("lookups", "staff", "cashier_funds")}
    run_all({name: (lambda n=name, make=make: write_table(make(), root, n)) for name, make in (independent | kept).items()})
    made = load_tables(spark, root)
    write_table(maker.receipts(made.bill_lines), root, "receipts")
    beds = given["beds"].withColumns({"status": F.lit(1), "patient_id": F.lit(None), "admission_id": F.lit(None)})
    occupied = bed_state(conform(beds, "beds"), made.admissions, consistent=True)
    write_table(occupied.join(beds.select("id", "room_code"), "id"), root, "beds")
    orphans: dict[str, int] = {}
    for reference, _, n in orphan_reference_report(made.all()).collect():
        orphans[reference.split(".")[0]] = orphans.get(reference.split(".")[0], 0) + n
    checks = [
        (name, p.rows, p.rows - p.ids, orphans.get(name, 0), p.gap(like[name])) for name, p in profiles(made.all()).items()
    ]
    return spark.createDataFrame(checks, "table_name string, row_count bigint, repeated_ids bigint, orphans bigint, share_gap double")
