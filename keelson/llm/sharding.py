"""Sharding: place rows on shards through a permutation-filled lookup table.

Every shard has its own order of preference over the slots of a prime-sized table. The
shards take turns, each claiming the first slot of its order that is still free, until
the table is full; so they get equally many slots, give or take one, and when a shard
comes or goes few slots change hands. A row's key hashes to a slot: placement is one
lookup in a table whose size is a parameter and never depends on the data.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

TABLE_SIZE = 65_537


def lookup_table(shards: list[str], size: int = TABLE_SIZE) -> list[int]:
    """The shard, as a position in ``shards``, that owns each of ``size`` (a prime) slots."""
    if not 0 < len(set(shards)) == len(shards) <= size:
        raise ValueError("shard names must be distinct, at least one and no more than slots")
    if size < 2 or any(size % k == 0 for k in range(2, int(size**0.5) + 1)):
        raise ValueError("the table size must be a prime, so that every step visits all slots")
    orders = []
    for name in shards:
        digest = hashlib.sha256(name.encode()).digest()
        orders.append([int.from_bytes(digest[:8]) % size, int.from_bytes(digest[8:16]) % (size - 1) + 1])
    owner, free = [-1] * size, size
    while free:
        for shard, order in enumerate(orders[:free]):
            while owner[order[0]] >= 0:
                order[0] = (order[0] + order[1]) % size
            owner[order[0]] = shard
            free -= 1
    return owner


def slot_of(df: DataFrame, keys: list[str], size: int = TABLE_SIZE) -> Column:
    """The slot of a row: its keys hashed, or all its columns when every key is null."""
    own = F.xxhash64(*[F.col(f"`{key}`") for key in keys])
    whole = F.xxhash64(*[F.col(f"`{name}`") for name in df.columns])
    known = F.coalesce(*[F.when(F.col(f"`{key}`").isNotNull(), True) for key in keys], F.lit(False))
    return F.pmod(F.when(known, own).otherwise(whole), F.lit(size)).cast("int")


def assign_shards(df: DataFrame, keys: list[str], shards: list[str], size: int = TABLE_SIZE) -> DataFrame:
    """Add ``slot`` and ``shard`` to every row; columns of these names are replaced.

    Rows with equal keys share a shard, so choose keys that spread the rows. Rows whose
    keys are all null are spread by their other columns instead of meeting in one shard.
    """
    owners = list(enumerate(shards[k] for k in lookup_table(shards, size)))
    table = df.sparkSession.createDataFrame(owners, "slot int, shard string")
    placed = df.withColumn("slot", slot_of(df, keys, size)).drop("shard")
    return placed.join(F.broadcast(table), "slot").select(*[F.col(f"`{x}`") for x in placed.drop("slot").columns], "slot", "shard")
