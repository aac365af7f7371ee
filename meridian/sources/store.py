"""Warehouse storage: run folders, published catalog names and the load audit.

Every run writes its tables to a folder of its own
(``{root}/runs/{run_id}/{layer}/{table}``) and never touches an earlier run's
files. Readers use catalog names (``bronze.crm_cust_info``, ``gold.fact_sales``),
which are external Parquet tables; publishing a run repoints each name at
that run's folder, only after all of the run's writes have succeeded. A failed
or interrupted run therefore leaves every name on the last good run.

The audit is an append-only Parquet table with one row per table write,
stored as one small folder per record so concurrent writers never collide.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import UTC, datetime

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from meridian.sources.schemas import ddl

LAYERS = ("bronze", "silver", "gold")

AUDIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("status", T.StringType()),
    T.StructField("rows_written", T.LongType()),
    T.StructField("started_at", T.TimestampNTZType()),
    T.StructField("ended_at", T.TimestampNTZType()),
    T.StructField("duration_ms", T.LongType()),
    T.StructField("error_message", T.StringType()),
])


def utc_now() -> datetime:
    """The time in UTC, which no change to summer time sets back."""
    return datetime.now(UTC).replace(tzinfo=None)


def read_records(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """A table kept as one small folder per record; empty while nothing is recorded."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    if not folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).option("recursiveFileLookup", True).parquet(path)


def next_number(recorded: DataFrame, id_col: str) -> str:
    """The id after all recorded ones. Ids are numbered rather than timed, so that
    the later of two compares greater whatever the clocks of their machines say."""
    last = recorded.select(F.max(F.regexp_extract(id_col, "^n([0-9]+)-", 1).cast("long"))).first()[0]
    return f"n{(last or 0) + 1:012d}-{uuid.uuid4().hex[:8]}"


@contextmanager
def unsorted_folders(spark: SparkSession, folders: int) -> Iterator[None]:
    """Partitioned writes within keep a file open for each of up to ``folders``
    folders per task, instead of sorting all rows by folder first."""
    name = "spark.sql.maxConcurrentOutputFileWriters"
    before = spark.conf.get(name, None)
    spark.conf.set(name, str(folders))
    try:
        yield
    finally:
        spark.conf.unset(name) if before is None else spark.conf.set(name, before)


@dataclass
class Written:
    """A table written by a run: where it lives and how many rows it holds."""

    layer: str
    table: str
    path: str
    schema: T.StructType
    rows: int
    metrics: dict = field(default_factory=dict)


class TableStore:
    """Run folders, catalog names and the audit of one warehouse root."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # paths
    def run_path(self, run_id: str) -> str:
        return f"{self.root}/runs/{run_id}"

    def table_path(self, run_id: str, layer: str, table: str) -> str:
        return f"{self.run_path(run_id)}/{layer}/{table}"

    @property
    def audit_path(self) -> str:
        return f"{self.root}/audit"

    # catalog
    def ensure_layers(self) -> None:
        for layer in LAYERS:
            self.spark.sql(f"CREATE NAMESPACE IF NOT EXISTS {layer} "
                           f"LOCATION '{self.root}/catalog/{layer}'")

    def define_table(self, layer: str, table: str, schema: T.StructType, path: str) -> None:
        """(Re)create ``layer.table`` as an external Parquet table at ``path``.

        Dropping an external table leaves its files alone."""
        self.spark.sql(f"DROP TABLE IF EXISTS {layer}.{table}")
        self.spark.sql(f"CREATE TABLE {layer}.{table} ({ddl(schema)}) USING parquet "
                       f"LOCATION '{path}'")

    def location(self, layer: str, table: str) -> str | None:
        """The folder behind a published name; None if there is no such name."""
        if not self.spark.catalog.tableExists(f"{layer}.{table}"):
            return None
        described = self.spark.sql(f"DESCRIBE TABLE EXTENDED {layer}.{table}")
        return described.where("col_name = 'Location'").first()["data_type"]

    def move_table(self, w: Written, path: str) -> None:
        """Point an existing name at another folder, in one catalog change."""
        self.spark.sql(f"ALTER TABLE {w.layer}.{w.table} SET LOCATION '{path}'")

    def publish(self, written: list[Written]) -> None:
        """Point every name at its newly written folder. If one fails, the names
        already moved go back to where they were and new ones are dropped."""
        self.ensure_layers()
        moved: list[tuple[Written, str | None]] = []
        try:
            for w in written:
                before = self.location(w.layer, w.table)
                moved.append((w, before))
                if before is None:
                    self.define_table(w.layer, w.table, w.schema, w.path)
                else:
                    self.move_table(w, w.path)
        except Exception:
            for w, before in reversed(moved):
                if before is None:
                    self.spark.sql(f"DROP TABLE IF EXISTS {w.layer}.{w.table}")
                elif self.location(w.layer, w.table) != before:
                    self.move_table(w, before)
            raise

    @contextmanager
    def recorded_failure(self, run_id: str, layer: str, table: str) -> Iterator[None]:
        """Append a failed row to the audit when the step inside raises."""
        started = utc_now()
        try:
            yield
        except Exception as exc:
            self.record(run_id, layer, table, "failed", None, started, utc_now(),
                        f"{type(exc).__name__}: {exc}")
            raise

    # writes
    def write(self, df: DataFrame, run_id: str, layer: str, table: str,
              partition_by: tuple[str, ...] = (), metrics: dict | None = None,
              location_suffix: str | None = None) -> Written:
        """Write ``df`` to the run's folder and append the outcome to the audit.

        ``metrics`` (name -> aggregate Column; ``rows`` is the audited count,
        all rows by default) are computed during the write, not in a second
        pass. ``location_suffix`` names the sub-folder that holds the table's
        rows when the write is partitioned.
        """
        path = self.table_path(run_id, layer, table)
        measures = metrics or {"rows": F.count(F.lit(1))}
        observation = Observation(f"{layer}.{table}.{uuid.uuid4().hex[:6]}")
        started = utc_now()
        with self.recorded_failure(run_id, layer, table):
            observed = df.observe(observation, *[c.alias(k) for k, c in measures.items()])
            writer = observed.write.mode("error").option("compression", "zstd")
            if partition_by:
                writer = writer.partitionBy(*partition_by)
            writer.parquet(path)
            values = {k: int(v) for k, v in observation.get.items()}
        self.record(run_id, layer, table, "succeeded", values["rows"], started, utc_now(),
                    None)
        location = f"{path}/{location_suffix}" if location_suffix else path
        return Written(layer, table, location, df.schema, values["rows"], values)

    def record(self, run_id: str, layer: str, table: str, status: str, rows: int | None,
               started: datetime, ended: datetime, error: str | None) -> None:
        duration = int((ended - started).total_seconds() * 1000)
        values = (run_id, layer, table, status, rows, started, ended, duration, error)
        # Built from literals on the JVM side: no Python worker for one row.
        row = self.spark.range(1).select(*[
            F.lit(v).cast(f.dataType).alias(f.name) for v, f in zip(values, AUDIT_SCHEMA.fields)])
        # One folder per record: concurrent writers (threads of one run, or
        # two runs) never share a commit directory.
        row.coalesce(1).write.mode("error").parquet(
            f"{self.audit_path}/{run_id}-{layer}-{table}-{status}-{uuid.uuid4().hex[:8]}")

    def audit(self) -> DataFrame:
        return read_records(self.spark, self.audit_path, AUDIT_SCHEMA)

    def new_run_id(self) -> str:
        """An id that sorts after those of all runs in the audit."""
        return next_number(self.audit(), "run_id")


def publish_view(spark: SparkSession, name: str, query: DataFrame | str) -> None:
    """Expose a result to SQL users of this session by name; a view may read
    other views. ``query`` is a DataFrame or a SQL SELECT."""
    df = spark.sql(query) if isinstance(query, str) else query
    df.createOrReplaceTempView(name)
