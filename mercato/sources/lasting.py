"""Tables that outlive a run: each run adds or replaces its own part and reads what earlier runs left.

A run writes its parts into a fresh folder and is noted in the list of runs
once all of them are complete. Readers follow that list. A run that failed
halfway therefore leaves nothing that counts, and one that is repeated takes the
place of its earlier attempt, without any file being changed or removed.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from mercato.session import new_run_dir, shared_root
from mercato.sources.tables import Marketplace

RUNS = "run string, attempt string, number bigint"


def read_if_present(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table at `path`, or an empty one if nothing was written there yet. Any other failure to read is an error."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def lasting_root(spark: SparkSession, source, job: str, output: str | None = None) -> str:
    """Where a job keeps its lasting tables: `output`, or a shared folder that belongs to the job and the folder of its source tables."""
    path = Marketplace.of(spark, source).path
    if output:
        return output.rstrip("/")
    if path is None:  # tables without a folder have no lasting identity
        return new_run_dir(spark, job)
    return f"{shared_root(spark)}/mercato/lasting/{job}-{hashlib.md5(path.encode()).hexdigest()[:12]}"


class LastingTables:
    """The parts of all finished runs below one folder. Runs are named so that their names sort in time order."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root

    def finished(self, before: str | None = None) -> dict[str, str]:
        """The folder of each finished run, oldest first; only runs `before` a name if given."""
        runs = read_if_present(self.spark, f"{self.root}/runs", RUNS)
        runs = runs.groupBy("run").agg(F.max_by("attempt", "number").alias("attempt")).orderBy("run")
        return {r.run: f"{self.root}/parts/{r.attempt}" for r in runs.collect() if before is None or r.run < before}

    def read(self, table: str, schema: str, before: str | None = None) -> DataFrame:
        """The table as all finished runs left it."""
        folders = list(self.finished(before).values())
        return self.spark.read.schema(schema).parquet(*(f"{f}/{table}" for f in folders)) if folders else self.spark.createDataFrame([], schema)

    def begin(self, run: str) -> "Run":
        return Run(self, run)


class Run:
    """One run's parts, and what earlier runs left."""

    def __init__(self, tables: LastingTables, name: str):
        self.tables, self.spark, self.name = tables, tables.spark, name
        self.attempt = f"{name}-{uuid.uuid4().hex[:12]}"
        self.earlier = list(tables.finished(before=name).values())

    def last(self, table: str, schema: str) -> DataFrame | None:
        """The part that the latest earlier run wrote; None in the first run."""
        return self.spark.read.schema(schema).parquet(f"{self.earlier[-1]}/{table}") if self.earlier else None

    def all_earlier(self, table: str, schema: str) -> DataFrame:
        """The parts of all earlier runs."""
        return self.spark.read.schema(schema).parquet(*(f"{f}/{table}" for f in self.earlier)) if self.earlier else self.spark.createDataFrame([], schema)

    def write(self, table: str, part: DataFrame) -> DataFrame:
        """Store this run's part of a table; returns it as read back."""
        path = f"{self.tables.root}/parts/{self.attempt}/{table}"
        part.write.parquet(path)
        return self.spark.read.schema(part.schema).parquet(path)

    def finish(self) -> None:
        """From now on this run's parts count, in place of those of an earlier attempt."""
        number = read_if_present(self.spark, f"{self.tables.root}/runs", RUNS).count()
        self.spark.createDataFrame([(self.name, self.attempt, number)], RUNS).write.mode("append").parquet(f"{self.tables.root}/runs")


def store_part(spark: SparkSession, source, table: str, run: str, rows: DataFrame, output: str | None = None) -> DataFrame:
    """Make `rows` the part that the run `run` has in a lasting table; returns them as read back."""
    own = LastingTables(spark, lasting_root(spark, source, table, output)).begin(run)
    stored = own.write(table, rows)
    own.finish()
    return stored
