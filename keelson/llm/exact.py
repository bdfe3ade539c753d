"""Exact duplicates: texts that are equal apart from the kind and amount of white space.

The digests of all texts stored so far form a history. It lies in buckets, each with a
minimal perfect hash function: a chain of bit tables gives every digest of the bucket a
slot of its own, and the slot holds the whole digest, where the text's first row is and
how many rows have it. A digest of a new load is hashed to its only possible slot and
compared there byte by byte. What the history lacks makes groups of its own and joins
the history of the next load.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from keelson.sources.tables import new_run_dir, stage

# Digests in a bucket of the history, on average.
BUCKET = 1 << 15

FIRST = "struct<no_id: boolean, doc_id: bigint, row: bigint>"
GROUPS = f"digest binary, first {FIRST}, copies bigint"
INDEX = f"bucket bigint, buckets bigint, levels array<bigint>, bits binary, slots array<struct<digest: binary, first: {FIRST}, copies: bigint>>"
MATCHES = f"{GROUPS}, new_first {FIRST}, new_copies bigint"


def _halves(digests: pa.ChunkedArray) -> np.ndarray:
    """SHA-256 digests as rows of four unsigned integers."""
    return np.frombuffer(b"".join(digests.to_pylist()), "<u8").reshape(-1, 4)


def _position(digests: np.ndarray, level: int, size: int) -> np.ndarray:
    """Positions in a table, drawn anew for each level from all bits of two parts of the digest."""
    mixed = (digests[:, 0] + np.uint64(level) * digests[:, 1]) * np.uint64(0x9E3779B97F4A7C15)
    return ((mixed ^ mixed >> np.uint64(32)) % np.uint64(size)).astype(np.int64)


def perfect_hash(digests: np.ndarray) -> tuple[list[int], np.ndarray, np.ndarray]:
    """A minimal perfect hash function of distinct digests, and the slot of each.

    Each level is a bit table of twice the digests that are left. A digest alone at its
    position sets the bit, the others go on to the next level. A slot is the number of
    bits set before the digest's own.
    """
    levels, tables, at = [], [np.zeros(0, bool)], np.empty(len(digests), np.int64)
    left, before = np.arange(len(digests)), 0
    while len(left):
        size = 2 * len(left)
        position = _position(digests[left], len(levels), size)
        alone = np.bincount(position, minlength=size) == 1
        settled = alone[position]
        at[left[settled]] = before + position[settled]
        levels.append(size)
        tables.append(alone)
        left, before = left[~settled], before + size
    bits = np.concatenate(tables)
    return levels, bits, (np.cumsum(bits) - 1)[at] if len(at) else at


def slots_of(digests: np.ndarray, levels: list[int], bits: np.ndarray) -> np.ndarray:
    """The only slot where each digest can be; -1 if there is none."""
    slots, rank = np.full(len(digests), -1), np.cumsum(bits) - 1
    left, before = np.arange(len(digests)), 0
    for level, size in enumerate(levels):
        position = before + _position(digests[left], level, size)
        found = bits[position]
        slots[left[found]] = rank[position[found]]
        left, before = left[~found], before + size
    return slots


def write_history(groups: DataFrame, path: str, next_load: int = 0) -> None:
    """Store groups (GROUPS, one row per distinct digest) as a history.

    ``next_load`` is how many distinct digests the largest load compared with it may
    have; buckets are made small enough for both.
    """
    buckets = -(-max(groups.count(), next_load, 1) // BUCKET)
    arrow = to_arrow_schema(StructType.fromDDL(INDEX))

    def build(key, table):
        levels, bits, slots = perfect_hash(_halves(table.column("digest")))
        rows = table.select(["digest", "first", "copies"]).take(np.argsort(slots)).combine_chunks().to_batches()[0].to_struct_array()
        own = [[key[0].as_py()], [buckets], [levels], [np.packbits(bits).tobytes()]]
        arrays = [pa.array(value, field.type) for value, field in zip(own, arrow)]
        return pa.Table.from_arrays([*arrays, pa.ListArray.from_arrays([0, len(rows)], rows).cast(arrow.field("slots").type)], schema=arrow)

    bucketed = groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(buckets)))
    bucketed.groupBy("bucket").applyInArrow(build, INDEX).write.parquet(path)


def add_to_history(groups: DataFrame, path: str) -> DataFrame:
    """All groups (GROUPS) of the history at ``path`` and of a new load's ``groups`` together."""
    history = groups.sparkSession.read.schema(INDEX).parquet(path)
    size = history.agg(F.coalesce(F.max("buckets"), F.lit(1))).first()[0]
    arrow = to_arrow_schema(StructType.fromDDL(MATCHES))

    def match(new, stored):
        new = new.select(["digest", "first", "copies"]).combine_chunks()
        unknown, out = np.ones(len(new), bool), []
        if len(stored):
            row = stored.slice(0, 1)
            levels = row.column("levels")[0].as_py()
            bits = np.unpackbits(np.frombuffer(row.column("bits")[0].as_py(), np.uint8), count=sum(levels)).astype(bool)
            slots = pa.Table.from_struct_array(row.column("slots").combine_chunks().flatten())
            matched = np.full(len(slots), -1)
            if len(new):
                own, held = _halves(new.column("digest")), _halves(slots.column("digest"))
                slot = slots_of(own, levels, bits)
                unknown = (slot < 0) | (held[slot] != own).any(axis=1)
                matched[slot[~unknown]] = np.flatnonzero(~unknown)
            found = new.take(pa.array(matched, mask=matched < 0))
            out.append([*slots.columns, found.column("first"), found.column("copies")])
        rest = new.filter(pa.array(unknown))
        out.append([*rest.columns, *[pa.nulls(len(rest), field.type) for field in list(arrow)[3:]]])
        return pa.concat_tables(
            [pa.Table.from_arrays([column.cast(field.type) for column, field in zip(columns, arrow)], schema=arrow) for columns in out]
        )

    new = groups.withColumn("bucket", F.pmod(F.xxhash64("digest"), F.lit(size)))
    matches = new.groupBy("bucket").cogroup(history.groupBy("bucket")).applyInArrow(match, MATCHES)
    copies = F.col("copies") + F.coalesce("new_copies", F.lit(0))
    return matches.select("digest", F.least("first", "new_first").alias("first"), copies.alias("copies"))


def exact_duplicates(docs: DataFrame, keep: list[str] | None = None) -> DataFrame:
    """Group documents (doc_id, text) of equal text; the row with the smallest doc_id stays.

    Adds keep_id (the doc_id of the row that stays), group_size, kept and text_sha256, the
    digest of the text with each stretch of ASCII white space as one blank. The older half
    of the documents, by doc_id, is the history that the newer half is compared with.

    A null text counts as empty. Of repeated rows one stays. A null doc_id stays only in a
    group that has no other, with a null keep_id. An empty table stays empty. Columns of
    the new names in ``docs`` give way.
    """
    run = new_run_dir(docs.sparkSession, "exact")
    added = ("keep_id", "group_size", "kept", "text_sha256")
    names = [name for name in (docs.columns if keep is None else keep) if name.lower() not in added]
    # White space other than a single blank, which is right already.
    plain = F.regexp_replace(F.coalesce(F.col("text").cast("string"), F.lit("")), "[\t-\r][ \t-\r]*| [ \t-\r]+", " ")
    kept_columns = [F.col(f"`{name}`").alias(f"k{at}") for at, name in enumerate(names)]
    own = [F.unhex(F.sha2(plain, 256)).alias("digest"), F.col("doc_id").cast("bigint").alias("doc_id")]
    rows = stage(docs.select(*kept_columns, *own, F.monotonically_increasing_id().alias("row")), f"{run}/digests")

    middle = rows.agg(F.percentile_approx("doc_id", 0.5)).first()[0]
    older = F.coalesce(F.col("doc_id") <= F.lit(middle), F.lit(False)).alias("older")
    first = F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "row")
    groups = rows.groupBy("digest", older).agg(F.min(first).alias("first"), F.count("*").alias("copies"))
    groups = stage(groups, f"{run}/groups")
    newer = groups.where("not older").drop("older")
    write_history(groups.where("older").drop("older"), f"{run}/history", next_load=newer.count())
    groups = stage(add_to_history(newer, f"{run}/history"), f"{run}/all-groups")

    # Texts with over a thousandth of all rows are fewer than a thousand: they go to every
    # task, so that no task gets all rows of one of them.
    many = F.col("copies") > rows.count() / 1000
    common = F.broadcast(groups.where(many))
    rest = rows.join(common.select("digest"), "digest", "left_anti").join(groups.where(~many), "digest")
    joined = rows.join(common, "digest").unionByName(rest)
    return joined.select(
        *[F.col(f"k{at}").alias(name) for at, name in enumerate(names)],
        F.col("first.doc_id").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("first.row")).alias("kept"),
        F.lower(F.hex("digest")).alias("text_sha256"),
    )
