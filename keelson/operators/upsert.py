"""Keyed upserts and the key checks that make them safe.

``upsert`` has MERGE semantics without needing a transactional table format: a
matched key takes every source column (NULLs included), a new key is inserted and
target-only rows stay. It plans as one anti join plus a union, so Spark shuffles
both sides on the key once (or broadcasts the source when adaptive execution
measures it small) and never collects keys to the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def upsert(target: DataFrame, source: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Target rows whose key the source lacks, plus every source row.

    Keys compare with ``=``, so a NULL key never matches: such source rows are
    inserted and such target rows stay, as in SQL MERGE. Reject NULL and repeated
    source keys first (``key_status``) when the result must stay keyed.
    """
    keys = list(keys)
    kept = target.join(source.select(*keys), on=keys, how="left_anti")
    return source.unionByName(kept.select(*source.columns))


def keep_rows(df: DataFrame, predicate) -> DataFrame:
    """Rows of ``df`` for which ``predicate(row)`` holds, evaluated where it stands.

    ``predicate`` receives the row as a struct column. A plain ``where`` on
    computed columns is pushed down by substituting their definitions, which
    re-evaluates expensive parsing expressions once per reference and can move
    the work below a repartition. Filtering a one-element array inside a
    generator keeps the predicate above the columns it reads.
    """
    row = F.struct(*[F.col(c) for c in df.columns])
    return df.select(F.inline(F.filter(F.array(row), predicate)))


def null_key(keys: Sequence[str]) -> Column:
    """True when any key column is NULL."""
    cond = F.lit(False)
    for k in keys:
        cond = cond | F.col(k).isNull()
    return cond


def key_status(df: DataFrame, keys: Sequence[str], status: str = "status") -> DataFrame:
    """Distinct rows of ``df`` labelled 'accepted', 'null_key' or 'repeated_key'.

    Identical rows count once. A key still held by more than one distinct row is
    repeated: none of its versions can be trusted over the others, so all are
    rejected. Versions per key come from a grouped count, which aggregates
    partially in every task, and are joined back by key; a key with very many
    versions is then a skewed join partition that adaptive execution splits,
    never a single group held by one task. Rows with a NULL key are rejected
    without counting.
    """
    keys = list(keys)
    rows = df.distinct()
    complete = ~null_key(keys)
    versions = rows.where(complete).groupBy(*keys).agg(F.count(F.lit(1)).alias("_versions"))
    labelled = rows.join(versions, on=keys, how="left")
    return labelled.select(
        *[F.col(c) for c in df.columns],
        F.when(null_key(keys), F.lit("null_key"))
        .when(F.col("_versions") > 1, F.lit("repeated_key"))
        .otherwise(F.lit("accepted"))
        .alias(status),
    )


def accepted_rows(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Distinct rows with a complete key held by no other row.

    A key has one distinct row exactly when its smallest row equals its largest, so one
    aggregation by key, with partial results in every task, finds them all.
    """
    row = F.struct(*df.columns)
    ends = df.where(~null_key(keys)).groupBy(*keys).agg(F.min(row).alias("_least"), F.max(row).alias("_greatest"))
    return ends.where(F.col("_least") == F.col("_greatest")).select("_least.*")


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    values: Sequence[str],
) -> DataFrame:
    """For each key, the ``values`` of the row greatest in ``order`` (last write wins).

    A grouped ``max`` of one struct that begins with the ordering columns: Spark
    computes a partial result in every map task before the shuffle, so a key that
    holds a large share of the rows still moves only one row per task. Of rows equal
    in ``order`` the one with the greatest values wins.
    """
    row = F.struct(*order, *[c for c in values if c not in order])
    latest = df.groupBy(*keys).agg(F.max(row).alias("_latest"))
    return latest.select(*keys, *[F.col("_latest")[c].alias(c) for c in values])
