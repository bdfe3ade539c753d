"""The production panel as a stream: keep the clean table current as rows land.

Changes and gap fills depend on a producer's whole history, and a late repeat
can reject a key accepted earlier, so each micro-batch recomputes only the
producers it touches: all landed rows of those producers (kept in an
accumulated raw table) go through the batch cleaning again and replace those
producers' rows of the clean table, starting from their rows of the prior
table. Other producers' rows are not recomputed.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from keelson.operators.upsert import upsert
from keelson.plans import panel as P
from keelson.plans.storage import TableStore
from keelson.sources.tables import read_stored

RAW_SCHEMA = StructType([StructField(c, StringType(), True) for c in P.RAW_COLUMNS])


def _producers_of(df: DataFrame, producers: DataFrame) -> DataFrame:
    """Rows of ``df`` whose country_id is among ``producers`` (NULL matching NULL)."""
    p = producers.select(F.col("country_id").alias("_cid"))
    return df.join(p, df["country_id"].eqNullSafe(p["_cid"]), "left_semi")


def _other_producers(df: DataFrame, producers: DataFrame) -> DataFrame:
    p = producers.select(F.col("country_id").alias("_cid"))
    return df.join(p, df["country_id"].eqNullSafe(p["_cid"]), "left_anti")


def apply_panel_batch(
    batch: DataFrame,
    epoch_id: int,
    prior: DataFrame,
    store: TableStore,
    run_ts: datetime,
    cfg: P.PanelConfig = P.PanelConfig(),
) -> None:
    """Recompute the producers one micro-batch touches and publish the table.

    The batch's rows are first added to the accumulated raw table under their
    epoch (a replay overwrites the same epoch, never doubling rows).
    """
    spark = batch.sparkSession
    run_id = f"epoch-{epoch_id:012d}"
    store.recover()
    if store.log.is_published(run_id):
        return
    seen_path = f"{store.state_dir}/raw_seen"
    (
        batch.select(*P.RAW_COLUMNS, F.lit(epoch_id).alias("epoch"))
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("epoch")
        .parquet(seen_path)
    )
    seen = read_stored(spark, seen_path, RAW_SCHEMA)
    touched = batch.select("country_id").distinct()
    rows = _producers_of(seen, touched)
    source = P.transform(P.accepted(P.split_keys(rows)), run_ts, cfg)
    base = _producers_of(prior.select(*P.PANEL_COLUMNS), touched)
    fresh = upsert(base, source, P.PANEL_KEYS)
    current = store.read()
    kept = None if current is None else _other_producers(current, touched)
    if current is None:
        kept = _other_producers(prior.select(*P.PANEL_COLUMNS), touched)
    run_id, staged = store.stage(fresh.unionByName(kept), run_id)
    store.publish(run_id, staged)


def stream_panel(
    spark: SparkSession,
    landing: str,
    prior: DataFrame,
    store: TableStore,
    checkpoint: str,
    run_ts: datetime,
    files_per_trigger: int = 1,
) -> DataFrame:
    """Run the panel stream over every landed file; return the stored table."""
    stream = spark.readStream.schema(RAW_SCHEMA).option("maxFilesPerTrigger", files_per_trigger).parquet(landing)
    query = (
        stream.writeStream.foreachBatch(lambda df, epoch: apply_panel_batch(df, epoch, prior, store, run_ts))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    out = store.read()
    return out if out is not None else prior.select(*P.PANEL_COLUMNS)
