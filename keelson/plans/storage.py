"""Publishing whole table versions to a stored Parquet table.

Parquet has no transactional MERGE, so an upsert is computed as a DataFrame,
staged completely in the shared workspace, checked, and only then copied over the
live table. A ``PublishLog`` records each staged version before the copy and
again after it; a run that finds a version staged but never published finishes
that copy first. The publish step is single-writer: two jobs must not publish
to the same table at once.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from keelson.sources.tables import PublishLog, from_partition_text, map_partition_text, read_stored, stage, write_table


class NullColumnError(ValueError):
    """Raised when rows bound for a table hold NULL in a non-nullable column."""


def refuse_nulls(df: DataFrame, cols) -> None:
    """Raise before writing when any listed column holds a NULL (one aggregation).

    Apply it to the rows a load writes; rows a load leaves untouched are the
    gate's business, which reports them instead of refusing the load.
    """
    counts = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols]).first()
    bad = {c: counts[c] for c in cols if counts[c]}
    if bad:
        raise NullColumnError(f"NULLs in non-nullable columns: {bad}")


# The partition column of tables whose rows are filed in a fixed number of groups.
GROUP = "row_group"


def of_partitions(table: DataFrame, source: DataFrame, columns: list[str], inside: bool = True) -> DataFrame:
    """Rows of ``table`` in the partitions that ``source`` writes, or all others.

    Partition values are compared with NULL equal to NULL, as partitions are stored.
    """
    touched = source.select(*[F.col(c).alias(f"_{c}") for c in columns]).distinct()
    if columns == [GROUP]:  # there are few groups, so the table need not move to meet them
        touched = F.broadcast(touched)
    same = F.lit(True)
    for c in columns:
        same = same & F.col(c).eqNullSafe(F.col(f"_{c}"))
    return table.join(touched, same, "left_semi" if inside else "left_anti")


def different_rows(one: DataFrame, two: DataFrame) -> DataFrame:
    """Rows that the two tables do not hold equally often, each once; NULL equals NULL."""
    both = one.select("*", F.lit(1).alias("_n")).unionByName(two.select("*", F.lit(-1).alias("_n")))
    return both.groupBy(*one.columns).agg(F.sum("_n").alias("_n")).where(F.col("_n") != 0).drop("_n")

# How the names of versions begin that replace the whole table.
WHOLE = "whole-"


class TableStore:
    """A stored table plus the state folder that makes its publishes restartable.

    With ``groups`` the table has that many partitions at most, whatever number of values
    ``partition_by`` has: each holds the rows of all values that a hash assigns to it.
    """

    def __init__(
        self,
        spark: SparkSession,
        table_path: str,
        state_dir: str,
        schema: StructType,
        partition_by: list[str] | None = None,
        balance: str = "hash",
        groups: int | None = None,
    ):
        self.spark = spark
        self.groups = groups
        self.balance = balance
        self.table_path = table_path
        self.state_dir = state_dir.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by
        self.log = PublishLog(spark, self.state_dir)

    def grouped(self, rows: DataFrame) -> DataFrame:
        """``rows`` with the group that each is filed in, where the table has groups."""
        if not self.groups:
            return rows
        return rows.withColumn(GROUP, F.pmod(F.xxhash64(*self.partition_by), F.lit(self.groups)).cast("int"))

    def touched(self, current: DataFrame, source: DataFrame, inside: bool = True) -> DataFrame:
        """Rows of ``current`` in the partitions ``source`` writes, or all others.

        An unpartitioned table is one partition, which every source writes.
        """
        if not self.partition_by:
            return current if inside else current.limit(0)
        columns = [GROUP] if self.groups else self.partition_by
        return of_partitions(self.grouped(current), self.grouped(source), columns, inside).select(*current.columns)

    def read(self) -> DataFrame | None:
        """The live table, or None when it does not exist yet."""
        table = read_stored(self.spark, self.table_path, self.schema)
        return table if table is None or self.groups else map_partition_text(table, self.partition_by, from_partition_text)

    def recover(self) -> None:
        """Finish publishing any version a stopped run staged but did not publish."""
        for run_id, staged_path in self.log.unfinished():
            staged = read_stored(self.spark, staged_path, self.schema)
            self._copy(staged, run_id.startswith(WHOLE))
            self.log.record(run_id, "published", staged_path)

    def stage(self, df: DataFrame, run_id: str | None = None, whole: bool = False) -> tuple[str, DataFrame]:
        """Write a complete new version (or set of partitions) to the workspace.

        A ``whole`` version replaces all partitions of the table, also those it has no rows for.
        """
        run_id = (WHOLE if whole else "") + (run_id or uuid.uuid4().hex)
        path = f"{self.state_dir}/staged/{run_id}"
        return run_id, stage(df.select(*self.schema.fieldNames()), path)

    def publish(self, run_id: str, staged: DataFrame, current: DataFrame | None = None) -> DataFrame:
        """Copy a staged version over the live table and log it; return the live table.

        With ``current``, the live table's rows, partitions that already hold exactly the
        staged rows are not written again.
        """
        path = f"{self.state_dir}/staged/{run_id}"
        self.log.record(run_id, "staged", path)
        if current is not None and self.partition_by:
            staged = self.touched(staged, different_rows(current, staged))
        self._copy(staged, run_id.startswith(WHOLE))
        self.log.record(run_id, "published", path)
        return self.read()

    def _copy(self, staged: DataFrame, whole: bool = False) -> None:
        replace = "partitions" if self.partition_by and not whole else "all"
        columns = [GROUP] if self.groups else self.partition_by
        write_table(self.grouped(staged), self.table_path, columns, replace=replace, balance=self.balance)


def load_table(store: TableStore, source: DataFrame, keys: list[str], initial: DataFrame | None = None) -> DataFrame:
    """Create the stored table from ``source`` when absent, else upsert ``source`` into it.

    ``initial`` is the table's state when it does not exist yet (for example a
    table kept elsewhere until now); the table is then created from it and ``source``
    in one write. For partitioned tables only the partitions the source touches are rewritten, which is
    correct because partition columns are functions of the key. An error while
    probing the table propagates; an existing table is never dropped.
    """
    from keelson.operators.upsert import upsert

    current = store.read()
    if current is None:
        return store.publish(*store.stage(source if initial is None else upsert(initial, source, keys)))
    return store.publish(*store.stage(upsert(store.touched(current, source), source, keys)))
