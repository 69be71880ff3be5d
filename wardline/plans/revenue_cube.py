"""Issued revenue for every combination of the revenue page's filters, as one stored table."""

from __future__ import annotations

from collections.abc import Collection, Mapping
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from wardline.plans import views as V

FILTERS = ("year", "section_id", "staff_id", "payer_id", "revenue_type")


TOTALS = ("gross", "net", "discount", "lines")


def revenue_cube(revenue_lines: DataFrame) -> DataFrame:
    """Totals per combination of values, for each of the 32 subsets of ``FILTERS``.

    ``filters`` names the subset, so that 'all payers' and 'no payer' stay apart. Lines are first
    summed per patient and combination. The rows of one patient then pass through the subsets
    together: sorted, they show where a combination begins, which is where the patient counts.
    So tasks hold and exchange totals per combination, not 32 times the patients of each.
    """
    per_patient = (
        revenue_lines.withColumn("year", F.year("billing_date"))
        .groupBy(*FILTERS, "patient_id")
        .agg(
            F.sum("gross_amount").alias("gross"), F.sum("net_amount").alias("net"),
            F.sum("discount_amt").alias("discount"), F.count(F.lit(1)).alias("lines"),
        )
    )
    subsets = F.array(*[
        F.struct(F.lit(",".join(chosen)).alias("filters"), *[F.lit(name in chosen).alias(name) for name in FILTERS])
        for size in range(len(FILTERS) + 1) for chosen in combinations(FILTERS, size)
    ])

    def within_subset(row: Column) -> Column:
        values = F.struct(*[F.when(F.col("subset")[name], row[name]).alias(name) for name in FILTERS])
        return F.struct(values.alias("values"), *[row[name].alias(name) for name in TOTALS])

    def with_patient(row: Column, place: Column) -> Column:
        before = F.get(F.col("rows"), place - 1)["values"]
        counts = F.col("patient_id").isNotNull() & ~row["values"].eqNullSafe(before)
        return F.struct(row["values"].alias("values"), *[row[name].alias(name) for name in TOTALS], counts.alias("counts"))

    sliced = (
        per_patient.groupBy("patient_id").agg(F.collect_list(F.struct(*FILTERS, *TOTALS)).alias("rows"))
        .select("patient_id", "rows", F.explode(subsets).alias("subset"))
        .select("patient_id", "subset.filters", F.sort_array(F.transform("rows", within_subset)).alias("rows"))
        .select("filters", F.inline(F.transform("rows", with_patient)))
    )
    return sliced.select("filters", "values.*", *TOTALS, "counts").groupBy("filters", *FILTERS).agg(
        F.sum("gross").cast("decimal(23,2)").alias("gross"), F.sum("net").cast("decimal(22,2)").alias("net"),
        F.sum("discount").cast("decimal(22,2)").alias("discount"), F.sum("lines").alias("lines"),
        F.count_if("counts").alias("patients"),
    )


def store_cube(cube: DataFrame, path: str) -> DataFrame:
    """Write the cube with the rows of a subset side by side, so that a reader of one skips the others."""
    cube.repartitionByRange("filters").sortWithinPartitions("filters", *FILTERS).write.parquet(path)
    return cube.sparkSession.read.schema(cube.schema).parquet(path)


def slice_cube(cube: DataFrame, chosen: Mapping[str, object], by: Collection[str] = ()) -> DataFrame:
    """The rows for the ``chosen`` filter values (None means 'has none'), broken down ``by`` other filters."""
    if unknown := {*chosen, *by} - {*FILTERS}:
        raise ValueError(f"not filters of the cube: {sorted(unknown)}")
    rows = cube.where(F.col("filters") == ",".join(name for name in FILTERS if name in chosen or name in by))
    for name, value in chosen.items():
        rows = rows.where(F.col(name).eqNullSafe(F.lit(value)))
    return rows


REVENUE_SLICER_CUBE_SQL = f"""
WITH line AS (SELECT CAST(year(billing_date) AS INTEGER) AS year, * FROM ({V.REVENUE_LINES_SQL}))
SELECT concat_ws(',', {", ".join(f"CASE WHEN grouping({name}) = 0 THEN '{name}' END" for name in FILTERS)}) AS filters,
       {", ".join(FILTERS)}, CAST(sum(gross_amount) AS DECIMAL(23,2)) AS gross, CAST(sum(net_amount) AS DECIMAL(22,2)) AS net,
       CAST(sum(discount_amt) AS DECIMAL(22,2)) AS discount, count(*) AS lines, count(DISTINCT patient_id) AS patients
FROM line GROUP BY CUBE ({", ".join(FILTERS)})
"""
