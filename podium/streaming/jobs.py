"""Structured Streaming jobs over arriving sheet rows.

Sources are folders of Parquet files with the raw all-string sheet schema.
Every job keeps its state in one of two restart-safe forms:

* Spark's state store (streaming aggregations), under the query's
  checkpoint location;
* a table keyed by micro-batch id (``.../batch_id=N``), written by
  ``foreachBatch``. A batch replayed after a failure overwrites its own
  folder, and readers only take batch ids the query has committed, so
  every batch counts exactly once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from podium.functions.cells import participant_kind, utc_date
from podium.model import sheet_schema
from podium.operators.ordering import dense_number, first_per_key, row_bucket
from podium.plans.analytics import medal_counts_agg, medal_order
from podium.plans.tables import entry_rows, medal_cells
from podium.sources import store


def sheet_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int = 1) -> DataFrame:
    """A streaming DataFrame of one sheet's rows as files land in ``folder``."""
    return (spark.readStream.schema(sheet_schema(table))
            .option("maxFilesPerTrigger", files_per_batch)
            .parquet(folder))


def _run(query_writer, checkpoint: str):
    """Start a stream with an available-now trigger and wait until all input is processed."""
    q = query_writer.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q


def _batches(spark: SparkSession, path: str) -> DataFrame | None:
    if not store.exists(spark, path):
        return None
    return spark.read.parquet(path)


# ---------------------------------------------------------------- registrations


def assign_registration_ids(batch: DataFrame, batch_id: int, state: str) -> None:
    """Give each (participant, event) pair first seen in this batch the next ids.

    Pairs already assigned in earlier batches keep their id; new pairs are
    numbered after the current maximum in (source_file, row_no) order.
    """
    spark = batch.sparkSession
    rows = entry_rows(batch)
    pairs = first_per_key(rows, ["participant_id", "event_id"], keep=[])
    seen = _batches(spark, state)
    if seen is not None:
        seen = seen.where(F.col("batch_id") < batch_id)
        pairs = pairs.join(seen.select("participant_id", "event_id"), ["participant_id", "event_id"], "left_anti")
        top = seen.agg(F.max("registration_id")).first()[0] or 0
    else:
        top = 0
    new = dense_number(pairs, order=["source_file", "row_no"], buckets=["source_file", row_bucket()],
                       out="registration_id", start=top + 1).select("participant_id", "event_id", "registration_id")
    new.write.mode("overwrite").parquet(f"{state}/batch_id={batch_id}")


def stream_registrations(entries: DataFrame, state: str, checkpoint: str) -> DataFrame:
    """Run the id-assigning stream to the end of its input; the assigned registrations."""
    _run(entries.writeStream.foreachBatch(lambda df, i: assign_registration_ids(df, i, state)), checkpoint)
    spark = entries.sparkSession
    out = _batches(spark, state)
    return out.select("registration_id", "event_id", "participant_id",
                      participant_kind("participant_id").alias("kind"))


# ---------------------------------------------------------------- running counts


def _append_updates(batch: DataFrame, batch_id: int, path: str) -> None:
    batch.write.mode("overwrite").parquet(f"{path}/batch_id={batch_id}")


def _latest(updates: DataFrame, keys) -> DataFrame:
    """The newest value of each key across the update log."""
    cols = [c for c in updates.columns if c not in keys and c != "batch_id"]
    agg = updates.groupBy(*keys).agg(F.max_by(F.struct(*cols), "batch_id").alias("_v"))
    return agg.select(*keys, *[F.col(f"_v.{c}").alias(c) for c in cols])


def stream_entry_counts(entries: DataFrame, updates: str, checkpoint: str) -> DataFrame:
    """Running entry rows and distinct participants per event.

    The state is a table of the entry rows that each batch adds per (event,
    participant) pair. A batch costs only its own rows, however many pairs
    came before, and the mass event is spread over many keys.
    """
    pair = ["event_id", "participant_id"]

    def on_batch(df: DataFrame, batch_id: int) -> None:
        _append_updates(entry_rows(df).groupBy(*pair).agg(F.count(F.lit(1)).alias("n")), batch_id, updates)

    _run(entries.writeStream.foreachBatch(on_batch), checkpoint)
    current = entries.sparkSession.read.parquet(updates).groupBy(*pair).agg(F.sum("n").alias("n"))
    return current.groupBy("event_id").agg(F.sum("n").cast("long").alias("n_entry_rows"),
                                           F.count(F.lit(1)).alias("n_participants"))


def stream_daily_registrations(entries: DataFrame, workbooks: DataFrame, updates: str,
                               checkpoint: str) -> DataFrame:
    """Valid entry rows per UTC delivery day; late deliveries update old days.

    No watermark: a late workbook still adds to its day, and the state holds
    one row per day of the games.
    """
    timed = entry_rows(entries).join(workbooks.select("source_file", "received_at"), "source_file")
    per_day = timed.groupBy(F.window("received_at", "1 day").alias("w")).agg(
        F.count(F.lit(1)).alias("n_entry_rows"))
    out = per_day.select(utc_date("w.start").alias("day"), "n_entry_rows")
    _run(out.writeStream.outputMode("update").foreachBatch(
        lambda df, i: _append_updates(df, i, updates)), checkpoint)
    spark = entries.sparkSession
    return _latest(spark.read.parquet(updates), ["day"])


# ---------------------------------------------------------------- medal table


def medal_table_from_winners(winners: DataFrame, participant_countries: DataFrame) -> DataFrame:
    """Country medal table from the winning cell of each (event, colour)."""
    kind = participant_kind("participant_id")
    m = winners.join(participant_countries, "participant_id", "left").select(
        "medal", F.when(kind.isin("team", "athlete"), F.col("country")).alias("country"))
    counts = m.groupBy("country").agg(*medal_counts_agg())
    # One row per country group.
    return counts.withColumn("rank", F.rank().over(Window.orderBy(*medal_order())).cast("long"))


def stream_medal_table(results: DataFrame, participant_countries: DataFrame, updates: str,
                       checkpoint: str, tables_out: str) -> DataFrame:
    """Keep the country medal table current as result rows arrive.

    The winner of each (event, colour) is the cell of the lowest
    (source_file, row_no), whatever the arrival order: a streaming min per
    key. A medal's country depends only on its participant's id (team or
    athlete, by id range) and the loaded teams and athletes, so entry rows
    arriving on their own stream do not change the table. After every batch
    the current table is written under ``tables_out/batch_id=N``.
    """
    cells = medal_cells(results)
    winners = cells.groupBy("event_id", "medal").agg(
        F.min(F.struct("source_file", "row_no", "participant_id")).alias("_w"))
    flat = winners.select("event_id", "medal", F.col("_w.source_file").alias("source_file"),
                          F.col("_w.row_no").alias("row_no"), F.col("_w.participant_id").alias("participant_id"))

    def on_batch(df: DataFrame, batch_id: int) -> None:
        _append_updates(df, batch_id, updates)
        spark = df.sparkSession
        log = spark.read.parquet(updates).where(F.col("batch_id") <= batch_id)
        current = _latest(log, ["event_id", "medal"])
        table = medal_table_from_winners(current, participant_countries)
        table.write.mode("overwrite").parquet(f"{tables_out}/batch_id={batch_id}")

    _run(flat.writeStream.outputMode("update").foreachBatch(on_batch), checkpoint)
    spark = results.sparkSession
    last = spark.read.parquet(tables_out).agg(F.max("batch_id")).first()[0]
    return spark.read.parquet(tables_out).where(F.col("batch_id") == last).select(
        "country", "gold", "silver", "bronze", "total", "rank")
