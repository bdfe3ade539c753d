"""Connected components of a large graph, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from keelson.sources.tables import new_run_dir, stage


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links (a bigint, b bigint); component is its smallest node.

    Each round links every node's larger neighbours, then its smaller ones, to the
    smallest node near it, until only stars are left: a logarithmic number of rounds in
    practice, each a few aggregations and joins over the links. Rounds are written to the
    shared folder, so a lost executor never repeats earlier ones. Null ends are ignored.
    """
    run = new_run_dir(links.sparkSession, "components")
    links = links.dropna().where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stage(links.distinct(), f"{run}/links")
    state = None
    for k in range(1000):
        both = links.union(links.select("b", "a"))
        near = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        large = both.where("b > a").join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.where("a != b").distinct()
        near = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(near, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).where("a != b")
        small = small.union(near.select("a", "least")).distinct()
        links = stage(small, f"{run}/round-{k}")
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct()
    )
