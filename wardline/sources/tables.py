"""Reading the hospital extract as typed DataFrames."""

from __future__ import annotations

import os
from dataclasses import dataclass, field
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from wardline.sources.schemas import SCHEMAS, TABLE_NAMES

# Column defaults of the source system: used when a writer omits the column
# (an explicit NULL stays NULL).
COLUMN_DEFAULTS: dict[tuple[str, str], object] = {
    ("lookups", "is_active"): True,
    ("beds", "status"): 1,
    ("bill_lines", "discount_amt"): Decimal("0.00"),
    ("bill_lines", "status"): 1,
    ("receipts", "status"): 1,
}


def table_path(data_dir: str, name: str) -> str:
    """Location of one table of an extract folder (one Parquet file or folder per table)."""
    return os.path.join(data_dir, f"{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read one table with its declared schema; the scan prunes columns and pushes filters."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(data_dir, name))


def conform(df: DataFrame, name: str) -> DataFrame:
    """Shape ``df`` as table ``name``: declared column order and types.

    Columns the writer omitted take the table's default, or NULL when there is
    none; columns not in the table are dropped.
    """
    cols = []
    for f in SCHEMAS[name].fields:
        if f.name in df.columns:
            cols.append(F.col(f.name).cast(f.dataType).alias(f.name))
        else:
            default = COLUMN_DEFAULTS.get((name, f.name))
            cols.append(F.lit(default).cast(f.dataType).alias(f.name))
    return df.select(*cols)


def write_table(df: DataFrame, data_dir: str, name: str) -> None:
    """Write ``df`` as table ``name`` of an extract folder; an existing table is never replaced."""
    conform(df, name).write.mode("errorifexists").parquet(table_path(data_dir, name))


@dataclass
class HospitalTables:
    """Lazy, typed handles on every table of one extract folder.

    Attribute access reads the table on first use, so a job only scans what it touches.
    """

    spark: SparkSession
    data_dir: str
    _cache: dict[str, DataFrame] = field(default_factory=dict, repr=False)

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_") or name not in SCHEMAS:
            raise AttributeError(name)
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.data_dir, name)
        return self._cache[name]

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def all(self) -> dict[str, DataFrame]:
        return {name: self.table(name) for name in TABLE_NAMES}


def load_tables(spark: SparkSession, data_dir: str) -> HospitalTables:
    """Handles on the extract in ``data_dir``."""
    return HospitalTables(spark, data_dir)
