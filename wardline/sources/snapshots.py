"""Partitioned Parquet tables with a pointer to the folders that are current.

    <root>/data/run=<run id>/<partition column>=<value>/part-*.parquet   what one refresh wrote
    <root>/_current/<n>.json                                            version n: a folder per partition

A refresh writes new folders with Spark and then moves a small pointer file into place under
the next number. The move fails if that number is taken, so two writers can't publish the same
version: the later one looks again, goes on if nobody touched its partitions, and otherwise
gets a ``ConcurrentRefresh``. Readers follow the highest number and see a whole version.

Folders that no pointer names any more stay until an operator removes them.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType


RUNS_REMEMBERED = 1000


class ConcurrentRefresh(RuntimeError):
    """Another writer replaced the same partitions since this one read the table."""


def work_root(spark: SparkSession, purpose: str) -> str:
    """A fresh folder for ``purpose`` under the session's shared checkpoint folder.

    ``spark.checkpoint.dir`` must name storage every executor can reach.
    """
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir must name a shared folder for job outputs")
    return f"{base.rstrip('/')}/wardline/{purpose}-{uuid.uuid4().hex[:12]}"


@dataclass(frozen=True)
class Version:
    """What a pointer says: the folder of every partition, the table's schema, and the latest runs."""

    number: int = -1
    folders: dict[str | None, str] = field(default_factory=dict)
    schema: StructType | None = None
    runs: tuple[str, ...] = ()


class SnapshotTable:
    """One table partitioned by ``partition_column``, seen as of the version it first read or last wrote."""

    def __init__(self, spark: SparkSession, root: str, partition_column: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.partition_column = partition_column
        self._version: Version | None = None

    # -- the pointer ---------------------------------------------------------------

    def _path(self, name: str):
        return self.spark._jvm.org.apache.hadoop.fs.Path(f"{self.root}/_current/{name}")

    def _newest(self) -> Version:
        folder = self._path(".").getParent()
        files = folder.getFileSystem(self.spark._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return Version()
        names = [status.getPath().getName() for status in files.listStatus(folder)]
        numbers = [int(name.removesuffix(".json")) for name in names if name.removesuffix(".json").isdigit()]
        return self._stored(max(numbers, default=-1))

    def _stored(self, number: int) -> Version:
        if number < 0:
            return Version()
        path = self._path(f"{number}.json")
        stream = path.getFileSystem(self.spark._jsc.hadoopConfiguration()).open(path)
        try:
            stored = json.loads(self.spark._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8"))
        finally:
            stream.close()
        schema = StructType.fromJson(stored["schema"])
        return Version(number, dict(stored["folders"]), schema, tuple(stored["runs"]))

    def _claim(self, version: Version) -> bool:
        """Move the pointer to ``version`` into place; False if its number is taken."""
        jvm, conf = self.spark._jvm, self.spark._jsc.hadoopConfiguration()
        target, draft = self._path(f"{version.number}.json"), self._path(f"draft-{uuid.uuid4().hex}")
        stored = {"folders": list(version.folders.items()), "schema": version.schema.jsonValue(), "runs": version.runs}
        stream = target.getFileSystem(conf).create(draft, False)
        stream.write(json.dumps(stored).encode())
        stream.close()
        options = self.spark.sparkContext._gateway.new_array(getattr(jvm.org.apache.hadoop.fs, "Options$Rename"), 0)
        context = jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.getFileSystem(conf).getUri(), conf)
        try:
            context.rename(draft, target, options)
        except Exception as refused:
            if "FileAlreadyExistsException" not in str(refused):
                raise
            context.delete(draft, False)
            return False
        return True

    # -- reading -----------------------------------------------------------------

    def before(self, run: str) -> SnapshotTable:
        """The table as it was before ``run`` published it, or as it is if the run hasn't."""
        runs = self.version.runs
        past = SnapshotTable(self.spark, self.root, self.partition_column)
        past._version = self._stored(self.version.number - len(runs) + runs.index(run)) if run in runs else self.version
        return past

    @property
    def version(self) -> Version:
        if self._version is None:
            self._version = self._newest()
        return self._version

    def exists(self) -> bool:
        return bool(self.version.folders)

    def runs(self) -> set[str]:
        """The latest runs that have published a version of this table."""
        return set(self.version.runs)

    def read(self, parts: set[str | None] | None = None) -> DataFrame:
        """The table with its partition column restored; ``parts`` limits it to those partitions' folders."""
        schema, folders = self.version.schema, self.version.folders
        if schema is None:
            raise FileNotFoundError(f"no published snapshot under {self.root}")
        paths = [path for part, path in folders.items() if parts is None or part in parts]
        if not paths:
            return self.spark.createDataFrame([], schema)
        with_run = StructType([*schema.fields, StructField("run", StringType())])
        df = self.spark.read.schema(with_run).option("basePath", f"{self.root}/data").parquet(*paths)
        return df.select(*[f.name for f in schema.fields])

    # -- writing -----------------------------------------------------------------

    def write_partitions(
        self, df: DataFrame, run: str, single: bool = False, arranged: bool = False
    ) -> dict[str | None, tuple[str, int]]:
        """Write ``df`` into new folders; returns folder and row count of each partition. Publishes nothing.

        ``single`` says that all rows share one partition value, which then can't spread them over tasks.
        ``arranged`` says that an exchange just before has put each partition's rows into few tasks, so
        that they are written as they lie instead of being exchanged again.
        """
        target = f"{self.root}/data/run={run}-{uuid.uuid4().hex[:8]}"
        ordered = df.select(*[c for c in df.columns if c != self.partition_column], self.partition_column)
        # Rebalance by the partition column: adaptive execution groups each partition's
        # rows into few tasks and splits large ones at the advisory size, so a month
        # becomes a handful of right-sized files instead of one small file per task.
        balanced = ordered if arranged else ordered.hint("rebalance", *[] if single else [self.partition_column])
        balanced.write.mode("errorifexists").partitionBy(self.partition_column).parquet(target, compression="zstd")
        written = self.spark.read.schema(ordered.schema).parquet(target).select(
            F.col(self.partition_column).cast("string").alias("part"), F.col("_metadata.file_path").alias("file")
        )
        counts = written.groupBy("part").agg(F.count(F.lit(1)).alias("n"), F.min("file").alias("file")).collect()
        return {row.part: (row.file.rsplit("/", 1)[0], row.n) for row in counts}

    def unpublished(self, written: dict[str | None, tuple[str, int]], schema: StructType) -> DataFrame:
        """The rows of folders that were written but not published yet."""
        draft = SnapshotTable(self.spark, self.root, self.partition_column)
        draft._version = Version(0, {part: path for part, (path, _) in written.items()}, schema)
        return draft.read()

    def publish(self, written: dict[str | None, tuple[str, int]], run: str, schema: StructType, replaced: set | None = None) -> None:
        """Make the written folders current, in place of the partitions in ``replaced`` or of all."""
        seen, new = self.version, {part: path for part, (path, _) in written.items()}
        while True:
            newest = self._newest()
            touched = {*seen.folders, *newest.folders} if replaced is None else replaced
            if any(seen.folders.get(part) != newest.folders.get(part) for part in touched):
                raise ConcurrentRefresh(f"{self.root} was refreshed by {newest.runs[-1]} in the meantime")
            kept = {part: path for part, path in newest.folders.items() if part not in touched}
            version = Version(newest.number + 1, kept | new, schema, (*newest.runs, run)[-RUNS_REMEMBERED:])
            if self._claim(version):
                self._version = version
                return

    def replace(self, df: DataFrame, run: str) -> dict[str | None, int]:
        """Write ``df`` as the complete new version of the table; returns its rows per partition."""
        written = self.write_partitions(df, run)
        self.publish(written, run, df.schema)
        return {part: n for part, (_, n) in written.items()}

    def replace_partitions(
        self, df: DataFrame, parts: set[str | None], run: str, arranged: bool = False
    ) -> dict[str | None, int]:
        """Rewrite exactly the partitions in ``parts`` from ``df``, which holds rows of no others.

        A partition for which ``df`` has no rows is dropped from the table. ``arranged`` is that of
        ``write_partitions``. Returns the new rows per partition.
        """
        written = self.write_partitions(df, run, single=len(parts) == 1, arranged=arranged)
        self.publish(written, run, df.schema, parts)
        return {part: n for part, (_, n) in written.items()}
