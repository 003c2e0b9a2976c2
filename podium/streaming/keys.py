"""Applying key-change requests to the stored tables as they arrive on a stream."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.model import KEY_ACTIONS_SCHEMA, PUBLISHED_TABLES
from podium.plans import keyapply as KA
from podium.plans.tables import TableSet
from podium.sources import store
from podium.streaming.jobs import _run


def key_action_stream(spark: SparkSession, folder: str, files_per_batch: int = 1) -> DataFrame:
    return (spark.readStream.schema(KEY_ACTIONS_SCHEMA)
            .option("maxFilesPerTrigger", files_per_batch).parquet(folder))


def _snapshot_name(batch_id: int) -> str:
    return f"batch-{batch_id:09d}"


def apply_batch(batch: DataFrame, batch_id: int, base: TableSet, root: str) -> None:
    """Replay one micro-batch of requests on the tables left by the previous batch.

    Requests of a batch run in (requested_at, action_id) order; batches run
    in arrival order. The result is published as the snapshot of this batch
    id, with the statuses; a batch whose snapshot is already committed (a
    replay after a failure) is skipped, so no request applies twice.
    """
    spark = batch.sparkSession
    root = root.rstrip("/")
    mine = f"{root}/snapshot-{_snapshot_name(batch_id)}"
    if store.exists(spark, f"{mine}/{store.MARKER}"):
        return
    tables = base
    if batch_id > 0:
        prev = store.read_snapshot(spark, f"{root}/snapshot-{_snapshot_name(batch_id - 1)}")
        tables = TableSet({n: prev[n] for n in PUBLISHED_TABLES})
    outcome = KA.replay(batch, tables).checkpoint(eager=True)
    changed = KA.apply_key_mapping(tables, outcome)
    statuses = outcome.where(F.col("row_type") == "action").select(
        "action_id", "status", F.lit(batch_id).cast("long").alias("batch_id"))
    store.publish(spark, {**changed, "statuses": statuses}, root, name=_snapshot_name(batch_id))


def stream_key_actions(actions: DataFrame, base: TableSet, root: str, checkpoint: str) -> DataFrame:
    """Run the stream to the end of its input; every request's status and its batch."""
    _run(actions.writeStream.foreachBatch(lambda df, i: apply_batch(df, i, base, root)), checkpoint)
    spark = actions.sparkSession
    snaps = store.committed_snapshots(spark, root)
    parts = [store.read_snapshot(spark, s)["statuses"] for s in snaps]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
