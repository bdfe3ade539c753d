"""Reading inputs and storing result tables as Parquet directories.

A stored table is a Parquet directory, optionally partitioned. Writes go to the
shared folder the cluster names in ``spark.checkpoint.dir`` (never a machine-local
temporary folder), so every executor sees them and a lost executor's work can be
recomputed. Partitioned tables are replaced partition by partition with dynamic
overwrite, so partitions a write does not touch keep their rows.
"""

from __future__ import annotations

import uuid
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType


def input_path(tables_dir: str, name: str) -> str:
    """Location of a named input table inside a folder of Parquet tables."""
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_input(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Scan a named Parquet table of an input folder."""
    return spark.read.parquet(input_path(tables_dir, name))


LISTING_TASKS = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


@contextmanager
def few_listing_tasks(spark: SparkSession):
    """Let every core list many partition folders in one task, instead of one task for each folder."""
    before = spark.conf.get(LISTING_TASKS)
    spark.conf.set(LISTING_TASKS, spark.sparkContext.defaultParallelism)
    try:
        yield
    finally:
        spark.conf.set(LISTING_TASKS, before)


# Rows that a task sorts at once in memory of a few hundred megabytes.
ROWS_PER_TASK = 1_000_000


def spread_by(rows: DataFrame, columns: list[str]) -> DataFrame:
    """``rows`` with those equal in ``columns`` brought together, in more tasks the more rows there are.

    Adaptive execution may merge the tasks of small inputs. With more rows than one for each
    core can sort, the number is fixed, since it would merge narrow rows into tasks several times
    as large. The rows are counted first, so ``rows`` should be a scan or close to one.
    """
    tasks = rows.count() // ROWS_PER_TASK
    if tasks <= rows.sparkSession.sparkContext.defaultParallelism:
        return rows.repartition(*columns)
    return rows.repartition(tasks, *columns)


def read_table(spark: SparkSession, name_or_path: str, schema: StructType | None = None) -> DataFrame:
    """A catalog table by name, or a Parquet directory by path (with a schema if given)."""
    if "/" not in name_or_path:
        return spark.table(name_or_path)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    with few_listing_tasks(spark):
        df = reader.parquet(name_or_path)
    return df.select(*schema.fieldNames()) if schema is not None else df


def read_stored(spark: SparkSession, path: str, schema: StructType) -> DataFrame | None:
    """The stored table at ``path`` in ``schema``'s column order, or None when absent.

    Only a missing path means absent; any other error while probing propagates,
    so a transient failure can never be mistaken for an empty target. The schema
    keeps partition values as declared (text such as '007' stays text).
    """
    try:
        return read_table(spark, path, schema)
    except AnalysisException as err:
        if getattr(err, "getCondition", lambda: None)() == "PATH_NOT_FOUND" or "PATH_NOT_FOUND" in str(err):
            return None
        raise


def workspace(spark: SparkSession) -> str:
    """The shared folder for staged and stored tables, from ``spark.checkpoint.dir``."""
    base = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not base:
        raise RuntimeError("spark.checkpoint.dir is not set: name a shared folder for staged tables")
    return base.rstrip("/")


def new_run_dir(spark: SparkSession, label: str) -> str:
    """A fresh folder for one run's tables under the shared workspace."""
    return f"{workspace(spark)}/keelson/{label}-{uuid.uuid4().hex}"


# What a partition folder is called when its value is NULL; empty text would get it too.
NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


def as_partition_text(value: Column) -> Column:
    """Text as it can name a partition folder: a % stands before what would not come back unchanged."""
    return F.when(value.isin("", NULL_PARTITION) | value.startswith("%"), F.concat(F.lit("%"), value)).otherwise(value)


def from_partition_text(value: Column) -> Column:
    """The text that ``as_partition_text`` was given."""
    return F.when(value.startswith("%"), F.substr(value, F.lit(2))).otherwise(value)


def map_partition_text(df: DataFrame, partition_by: list[str] | None, change) -> DataFrame:
    """``df`` with ``change`` applied to its partition columns of type string."""
    texts = [f.name for f in df.schema.fields if f.name in (partition_by or []) and isinstance(f.dataType, StringType)]
    return df.withColumns({name: change(F.col(name)) for name in texts}) if texts else df


def write_table(
    df: DataFrame,
    path: str,
    partition_by: list[str] | None = None,
    replace: str = "all",
    balance: str = "hash",
) -> None:
    """Write ``df`` as Parquet at ``path``.

    ``replace='all'`` overwrites the whole table; ``'partitions'`` overwrites only
    the partitions present in ``df`` (dynamic partition overwrite, set on the
    writer so no other write in the session is affected). Rows are hashed by the
    partition columns first, so each output partition is written by one task as
    one file and the tasks write in parallel. Text that names partitions is stored by
    ``as_partition_text``.
    """
    df = map_partition_text(df, partition_by, as_partition_text)
    writer_df = df
    if partition_by and balance == "rebalance":
        # Large partitions: adaptive execution splits a partition that holds a
        # large share of the rows over several tasks (several files) and merges
        # small ones, so no single task writes a hot partition alone.
        writer_df = df.hint("rebalance", *partition_by)
    elif partition_by:
        # Many tiny partitions: an explicit count keeps adaptive execution from
        # coalescing them into one task that would write every partition serially.
        tasks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
        writer_df = df.repartition(tasks, *partition_by)
    writer = writer_df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
        if replace == "partitions":
            writer = writer.option("partitionOverwriteMode", "dynamic")
    elif replace != "all":
        raise ValueError("only partitioned tables can replace single partitions")
    writer.parquet(path)


def stage(df: DataFrame, path: str) -> DataFrame:
    """Materialize ``df`` at ``path`` and return a scan of it, cutting the lineage.

    A re-run or a lost executor then starts from the staged files instead of
    recomputing the whole upstream plan.
    """
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def quoted(text: str) -> str:
    """``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def ensure_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    comment: str = "",
    partition_by: list[str] | None = None,
    descriptions: dict[str, str] | None = None,
) -> None:
    """Create a catalog table if absent: typed Parquet columns, required ones declared NOT NULL.

    ``descriptions`` become the columns' comments. The schema of a qualified name is
    created if absent too.
    """
    if "." in name:
        spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name.rsplit('.', 1)[0]}")

    columns = []
    for field in schema.fields:
        required = "" if field.nullable else " NOT NULL"
        described = f" COMMENT {quoted(descriptions[field.name])}" if descriptions else ""
        columns.append(f"`{field.name}` {field.dataType.simpleString()}{required}{described}")
    parts = f" PARTITIONED BY ({', '.join(partition_by)})" if partition_by else ""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(columns)}) USING parquet{parts} COMMENT {quoted(comment)}")


def register_view(df: DataFrame, name: str) -> DataFrame:
    """Expose a result to SQL under ``name``."""
    df.createOrReplaceTempView(name)
    return df


class PublishLog:
    """An append-only log of staged and published table versions under a state folder.

    Publishing a new table version is: stage it completely, log ``staged``,
    overwrite the live table from the staged copy, log ``published``. A run that
    stops between the two log entries leaves a staged version that the next run
    publishes again before doing anything else, so a reader never builds on a
    half-written table and no step needs deleting earlier files. The log holds
    one small row per event; reading it collects at most a few rows per run.
    """

    SCHEMA = "run_id string, event string, staged_path string"

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.path = f"{folder.rstrip('/')}/_publish_log"

    def _events(self) -> DataFrame | None:
        return read_stored(self.spark, self.path, StructType.fromDDL(self.SCHEMA))

    def record(self, run_id: str, event: str, staged_path: str) -> None:
        row = self.spark.createDataFrame([(run_id, event, staged_path)], self.SCHEMA)
        row.coalesce(1).write.mode("append").parquet(self.path)

    def unfinished(self) -> list[tuple[str, str]]:
        """(run_id, staged_path) of versions staged but not yet published."""
        events = self._events()
        if events is None:
            return []
        done = events.where(F.col("event") == "published").select("run_id")
        pending = events.where(F.col("event") == "staged").join(done, "run_id", "left_anti")
        return [(r["run_id"], r["staged_path"]) for r in pending.collect()]

    def is_published(self, run_id: str) -> bool:
        """Whether the publish of ``run_id`` completed (a filtered count, nothing collected)."""
        events = self._events()
        if events is None:
            return False
        done = events.where((F.col("event") == "published") & (F.col("run_id") == run_id))
        return done.limit(1).count() > 0
