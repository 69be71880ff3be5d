"""A copy of the hospital extract in which no person can be recognised.

Patient ids go through a keyed one-to-one scramble, so links between tables hold, two patients
never share a new id, and no table of old and new ids exists anywhere.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.concurrency import run_all
from wardline.sources.tables import conform, read_table, write_table

ROUNDS = 6
LOW_HALF = 2**32 - 1

# columns that name a patient, and columns that may name or describe a person in words
PATIENT_COLUMNS = {"patients": "id"} | dict.fromkeys(
    ("visits", "admissions", "statements", "bill_lines", "appointments", "beds"), "patient_id"
)
PERSONAL_TEXT = {"patients": "full_name", "staff": "full_name", "bill_lines": "note"}


def scrambled(number: Column, secret: str) -> Column:
    """A whole number under a keyed permutation of all 64-bit numbers; null stays null.

    This is a Feistel network: each round adds a keyed digest of one half to the other, which can
    be undone with the secret alone, so different numbers always stay different.
    """
    high, low = F.shiftrightunsigned(number, 32), number.bitwiseAND(F.lit(LOW_HALF))
    for turn in range(ROUNDS):
        digest = F.sha2(F.concat_ws("|", F.lit(secret), F.lit(turn), low, F.lit(secret)).cast("binary"), 256)
        mixed = high.bitwiseXOR(F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint"))
        high, low = low, mixed
    return F.shiftleft(high, 32).bitwiseOR(low)


def pseudonymised(table: DataFrame, name: str, secret: str) -> DataFrame:
    """All rows of one table with new patient ids, without names and notes, and with birth years only."""
    if name in PATIENT_COLUMNS:
        column = PATIENT_COLUMNS[name]
        table = table.withColumn(column, scrambled(F.col(column), secret))
    if name in PERSONAL_TEXT:
        table = table.withColumn(PERSONAL_TEXT[name], F.lit(None).cast("string"))
    if name == "patients":
        table = table.withColumn("birth_date", F.trunc("birth_date", "year"))
    return conform(table, name)


def write_pseudonymised(spark: SparkSession, tables: Mapping[str, DataFrame], target_dir: str, secret: str) -> DataFrame:
    """Write the copy of every table as an extract folder; returns a row per patient of the copy.

    The rows hold what may be shown of a patient and how many rows of the other tables link to them.
    The copy can be read like the extract itself, and every report gives the same figures on it.
    """
    run_all({n: (lambda n=n, df=df: write_table(pseudonymised(df, n, secret), target_dir, n)) for n, df in tables.items()})
    patients = read_table(spark, target_dir, "patients")
    links = {"visits": "visits", "admissions": "admissions", "appointments": "appointments", "bill_rows": "bill_lines"}
    linked = None
    for label, name in links.items():
        rows = read_table(spark, target_dir, name).groupBy("patient_id").agg(F.count(F.lit(1)).alias(label))
        linked = rows if linked is None else linked.unionByName(rows, allowMissingColumns=True)
    counts = linked.groupBy("patient_id").agg(*[F.sum(label).alias(label) for label in links])
    return patients.join(counts, patients["id"] == counts["patient_id"], "left").select(
        F.col("id").alias("patient_key"), "gender_id", "nationality_id", "hear_us", F.year("birth_date").alias("birth_year"),
        *[F.coalesce(label, F.lit(0)).alias(label) for label in links],
    )
