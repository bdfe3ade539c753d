"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in a few bits.

Distinct fingerprints are the leaves of a binary trie that is joined with itself: pairs
of nodes are walked together from the top, each step adds the bits in which they differ,
and a pair is dropped once it exceeds the allowed distance. The top levels are walked by
sending each fingerprint to every pair of subtrees near enough to its own; a task walks
the rest of one pair. It returns links that connect what is linked, not every pair.
"""

from __future__ import annotations

from itertools import combinations, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.llm.batches import add_columns
from keelson.llm.components import connected_components
from keelson.sources.tables import new_run_dir, stage

SEED = 42
BITS = 64

# Node pairs walked at once, and the pairs of leaves below which they are compared directly.
FRONT, LEAVES = 1 << 18, 8


def fingerprint(text: str | None, shingle: int) -> int:
    """Signed 64-bit SimHash: a bit is set if it is in over half of the shingles' hashes.

    Words are runs of non-white-space in ASCII lower case; a text of fewer words than a
    shingle is one shingle, and one without words has fingerprint 0.
    """
    import xxhash

    own = text.encode().lower().split() if text else []
    if not own:
        return 0
    shingles = map(b" ".join, zip(*[own[k:] for k in range(shingle)])) if len(own) > shingle else [b" ".join(own)]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, shingles, repeat(SEED)), dtype="<u8")
    ones = np.zeros(BITS, dtype=np.int64)
    for start in range(0, len(hashes), 4096):
        part = hashes[start : start + 4096].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<i8")[0])


def merge(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Give linked positions one label, the smallest; ``labels`` point at roots before and after."""
    while len(a):
        a, b = labels[a], labels[b]
        apart = a != b
        a, b = a[apart], b[apart]
        np.minimum.at(labels, np.maximum(a, b), np.minimum(a, b))
        while (labels[labels] != labels).any():
            labels[:] = labels[labels]


def near_leaves(leaves: np.ndarray, split: int, depth: int, distance: int) -> np.ndarray:
    """Labels that connect sorted, distinct fingerprints at most ``distance`` bits apart.

    They lie in one subtree (``split`` 0) or in two, the second from position ``split``;
    ``depth`` bits of a subtree's fingerprints are equal.
    """
    labels = np.arange(len(leaves))
    ones: dict[int, np.ndarray] = {}

    def set_before(level: int) -> np.ndarray:
        if level not in ones:
            bit = (leaves >> np.uint64(BITS - 1 - level)) & np.uint64(1)
            ones[level] = np.concatenate([[0], np.cumsum(bit, dtype=np.int64)])
        return ones[level]

    top = leaves >> np.uint64(BITS - depth)
    differing = int(np.bitwise_count(top[0] ^ top[split]))
    n = len(leaves)
    first = (0, n, 0, n) if split == 0 else (0, split, split, n)
    fronts = [(depth, np.array([[*first, differing]], dtype=np.int64))]
    while fronts:
        level, front = fronts.pop()
        a0, a1, b0, b1, bits = front.T
        few = (a1 - a0) * (b1 - b0) <= LEAVES
        if level == BITS:
            few[:] = True
        if few.any():
            x0, x1, y0, y1, _ = front[few].T
            wide = y1 - y0
            many = (x1 - x0) * wide
            row = np.repeat(np.arange(len(many)), many)
            at = np.arange(many.sum()) - np.repeat(np.cumsum(many) - many, many)
            a, b = x0[row] + at // wide[row], y0[row] + at % wide[row]
            near = (a < b) & (np.bitwise_count(leaves[a] ^ leaves[b]) <= distance)
            merge(labels, a[near], b[near])
            front = front[~few]
            a0, a1, b0, b1, bits = front.T
        if not len(front):
            continue
        count = set_before(level)
        a, b = a1 - (count[a1] - count[a0]), b1 - (count[b1] - count[b0])  # where the set bits begin
        same = a0 == b0
        children = [(a0, a, b0, b, bits), (a, a1, b, b1, bits), (a0, a, b, b1, bits + 1), (a, a1, b0, b, bits + 1 + BITS * same)]
        front = np.concatenate([np.stack(x, axis=1) for x in children])
        front = front[(front[:, 0] < front[:, 1]) & (front[:, 2] < front[:, 3]) & (front[:, 4] <= distance)]
        fronts += [(level + 1, front[k : k + FRONT]) for k in range(0, len(front), FRONT)]
    return labels


def near_links(fingerprints: DataFrame, distance: int) -> DataFrame:
    """Links (a, b) that connect all of the distinct ``fingerprint`` values within ``distance`` bits."""
    tasks = int(fingerprints.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    depth = max(1, (tasks - 1).bit_length())
    flips = [sum(1 << bit for bit in some) for n in range(min(distance, depth) + 1) for some in combinations(range(depth), n)]
    top = F.shiftrightunsigned("fingerprint", BITS - depth)
    sent = fingerprints.select("fingerprint", top.alias("top"), F.explode(F.array(*[F.lit(x).cast("bigint") for x in flips])).alias("flip"))
    other = F.col("top").bitwiseXOR(F.col("flip"))
    sent = sent.select("fingerprint", F.least("top", other).alias("one"), F.greatest("top", other).alias("two"))

    def walk(key, table):
        leaves = np.sort(table.column("fingerprint").to_numpy().view(np.uint64))
        one, two = (x.as_py() for x in key)
        split = 0 if one == two else int(np.searchsorted(leaves, np.uint64(two << (BITS - depth))))
        if one != two and split in (0, len(leaves)):
            labels = np.arange(len(leaves))
        else:
            labels = near_leaves(leaves, split, depth, distance)
        linked = labels != np.arange(len(leaves))
        ends = leaves.view(np.int64)
        return pa.table({"a": ends[linked], "b": ends[labels[linked]]})

    return sent.groupBy("one", "two").applyInArrow(walk, "a bigint, b bigint")


def with_group(rows: DataFrame, group: DataFrame) -> DataFrame:
    """Add each fingerprint's ``_group`` to its rows, of which ``group`` knows the number, n_rows.

    Fingerprints with more than a task's share of all rows are fewer than there are tasks.
    They are sent to the rows, which stay where they are; only other rows are shuffled.
    """
    tasks = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    share = (group.agg(F.sum("n_rows")).first()[0] or 0) / tasks
    frequent = F.broadcast(group.where(F.col("n_rows") > share).drop("n_rows"))
    others = rows.join(frequent, "fingerprint", "left_anti").join(group.where(F.col("n_rows") <= share).drop("n_rows"), "fingerprint")
    return rows.join(frequent, "fingerprint").unionByName(others)


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 2, keep: list[str] | None = None) -> DataFrame:
    """Group documents (doc_id, text) whose fingerprints are linked, directly or by others.

    Adds fingerprint (16 hex digits), component_id, the smallest doc_id of the group, and
    is_first, true for one row of each group: that doc_id's. Texts without words share
    fingerprint 0 and are linked like any other. A null doc_id is never the smallest;
    a group that has no other gets a null component_id. Repeated rows are rows of one group.
    """
    run = new_run_dir(docs.sparkSession, "simhash")

    def make():
        return lambda texts: [[fingerprint(text, shingle) for text in texts]]

    rows = docs.withColumn("_row", F.monotonically_increasing_id()).withColumn("_doc", F.col("doc_id"))
    names = [*(docs.columns if keep is None else keep), "_row", "_doc"]
    rows = stage(add_columns(rows, ["text"], make, "fingerprint bigint", names), f"{run}/fingerprints")
    order = F.struct(F.col("_doc").isNull(), "_doc", "_row")
    distinct = rows.groupBy("fingerprint").agg(F.min(order).alias("first"), F.count("*").alias("n_rows"))
    distinct = stage(distinct, f"{run}/distinct")
    groups = connected_components(near_links(distinct, distance))
    linked = distinct.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint")
    firsts = linked.groupBy("component").agg(F.min("first").alias("of_group"))
    linked = linked.join(firsts, "component").select("fingerprint", "of_group")
    group = distinct.join(linked, "fingerprint", "left")
    group = stage(group.select("fingerprint", F.coalesce("of_group", "first").alias("_group"), "n_rows"), f"{run}/groups")
    out = with_group(rows, group).withColumns(
        {
            "fingerprint": F.lower(F.lpad(F.hex("fingerprint"), 16, "0")),
            "component_id": F.col("_group._doc"),
            "is_first": F.col("_row") == F.col("_group._row"),
        }
    )
    return out.drop("_row", "_doc", "_group")
