"""Python work inside Spark tasks: columns as plain lists, so null integers stay exact."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def map_columns(df: DataFrame, work: Callable[[Iterator[list]], Iterator[list]], schema: str, rows: int = 512) -> DataFrame:
    """Apply ``work`` in every task of ``df``.

    ``work`` gets an iterator of batches of at most ``rows`` rows, each a list of columns
    in the order of ``df``, and yields lists of columns in the order of ``schema``. A
    column is a list or a numpy array.
    """
    arrow = to_arrow_schema(StructType.fromDDL(schema))

    def columns(batches):
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                yield [column.to_pylist() for column in batch.slice(start, rows).columns]

    def run(batches):
        for out in work(columns(batches)):
            if len(out[0]):
                arrays = [pa.array(column, field.type) for column, field in zip(out, arrow)]
                yield pa.RecordBatch.from_arrays(arrays, schema=arrow)

    return df.mapInArrow(run, schema)


def add_columns(
    df: DataFrame, inputs: list[str], make: Callable[[], Callable], schema: str, keep: list[str] | None = None, rows: int = 512
) -> DataFrame:
    """The columns ``keep`` of ``df`` (all by default) and new ones computed in Python.

    ``make()`` runs once per task and returns a function from the ``inputs`` columns, as
    lists, to a list of new columns. Kept columns pass through as they are; one that has
    the name of a new column gives way to it.
    """
    new = StructType.fromDDL(schema)
    taken = {name.lower() for name in new.fieldNames()}
    kept = [name for name in (df.columns if keep is None else keep) if name.lower() not in taken]
    # Columns have plain names on the way, as theirs may hold dots.
    own = [f"_kept{i}" for i in range(len(kept))]
    passed = df.select(
        *[F.col(f"`{name}`").alias(short) for name, short in zip(kept, own)],
        *[F.col(f"`{name}`").alias(f"_in{i}") for i, name in enumerate(inputs)],
    )
    declared = StructType(passed.schema.fields[: len(kept)] + new.fields)
    new_types = to_arrow_schema(new)

    def run(batches):
        compute = make()
        for batch in batches:
            for start in range(0, batch.num_rows, rows):
                part = batch.slice(start, rows)
                out = compute(*[column.to_pylist() for column in part.columns[len(kept) :]])
                arrays = [pa.array(column, field.type) for column, field in zip(out, new_types)]
                yield pa.RecordBatch.from_arrays([*part.columns[: len(kept)], *arrays], names=[*own, *new_types.names])

    made = passed.mapInArrow(run, declared)
    return made.select(*[F.col(short).alias(name) for name, short in zip(kept, own)], *new.fieldNames())
