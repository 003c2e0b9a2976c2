"""Incremental loading: append workbooks in delivery order to stored tables.

Each workbook is appended with insert-or-ignore, exactly as if built alone
by a full load: a row whose key is already stored is dropped, stored rows
win, and a replay changes nothing. New (participant, event) pairs are
numbered from the stored maximum, entry rows first, then medallists in
result order; stored pairs keep their id.

Pending workbooks are appended in one pass (or in batches): appending them
one at a time keeps, for every key, the earliest workbook that has the key
and that workbook's own choice of row, so ordering by (delivery rank, row)
gives the same rows without one Spark job set per workbook. Only teams need
two steps, because a team's first row is chosen before it is checked.

Durability: a pass writes every table under ``tables/<name>/attempt=<t>``
with each row's workbook number ``wb_seq``; then the commit markers
``commits/<k>`` are written in order, each naming its workbook and attempt.
Readers keep only rows whose (attempt, wb_seq) is committed, so an
unfinished pass is invisible and a restart writes a new attempt; no
committed workbook is loaded twice and nothing needs deleting.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.functions.cells import participant_kind
from podium.model import DEFAULT_BOUNDS, PUBLISHED_TABLES, Bounds
from podium.operators.ordering import dense_number, first_per_key, row_bucket
from podium.plans.tables import (
    EVENT_COLUMNS,
    TableSet,
    entry_rows,
    medal_cells,
    parsed_athlete_rows,
    parsed_event_rows,
    subtype_of,
    valid_athlete_row,
    valid_event_row,
)
from podium.sources import store
from podium.sources.sheets import Sheets

# Key of each stored table, used by insert-or-ignore.
TABLE_KEYS = {
    "disciplines": ["discipline"],
    "teams": ["team_id"],
    "athletes": ["athlete_id"],
    "memberships": ["athlete_id", "team_id"],
    "sport_events": ["event_id"],
    "registrations": ["participant_id", "event_id"],
    "medals": ["event_id", "medal"],
}


def insert_or_ignore(existing: DataFrame, batch: DataFrame, keys, checks: dict | None = None,
                     order=("source_file", "row_no")) -> tuple[DataFrame, DataFrame]:
    """Append ``batch`` to ``existing``; return (accepted new rows, skipped rows with ``broken``).

    A batch row is skipped when it breaks one of the named ``checks`` (the first
    one is reported), when its key is already stored (``key_stored``), or when
    an earlier valid batch row has the same key (``key_in_batch``). Stored rows
    are never changed, so inserting the same batch twice adds nothing.
    """
    keys, order, columns = list(keys), list(order), batch.columns
    failed = F.coalesce(*[F.when(~F.coalesce(condition, F.lit(False)), F.lit(name)) for name, condition in (checks or {}).items()],
                        F.lit(None).cast("string"))
    marked = batch.withColumn("broken", failed)
    stored_keys = existing.select(*keys).distinct().withColumn("_stored", F.lit(True))
    valid = marked.where(F.col("broken").isNull()).drop("broken").join(stored_keys, keys, "left")
    fresh = valid.where(F.col("_stored").isNull())
    accepted = first_per_key(fresh.select(*columns), keys, order=order).select(*columns)
    skipped = (marked.where(F.col("broken").isNotNull()).select(*columns, "broken")
               .unionByName(valid.where("_stored").select(*columns, F.lit("key_stored").alias("broken")))
               .unionByName(fresh.join(accepted.select(*keys, *order), [*keys, *order], "left_anti")
                            .select(*columns, F.lit("key_in_batch").alias("broken"))))
    return accepted, skipped


class IncrementalStore:
    """Stored tables under ``root``, appended workbook by workbook in delivery order."""

    def __init__(self, spark: SparkSession, root: str, bounds: Bounds = DEFAULT_BOUNDS):
        self.spark = spark
        self.root = root.rstrip("/")
        self.bounds = bounds

    # -- commit log

    def _commit_path(self, seq: int) -> str:
        return f"{self.root}/commits/{seq:09d}"

    def _commits(self) -> list[tuple[str, str]]:
        """(workbook, attempt) of every committed sequence number, in load order."""
        out = []
        seq = 0
        while store.exists(self.spark, self._commit_path(seq)):
            source_file, attempt = store.read_marker(self.spark, self._commit_path(seq)).split("\n")[:2]
            out.append((source_file, attempt))
            seq += 1
        return out

    def committed(self) -> list[str]:
        """Committed workbooks in load order."""
        return [source_file for source_file, _ in self._commits()]

    # -- stored tables

    def table(self, name: str, n_committed: int | None = None, commits=None) -> DataFrame | None:
        """Rows of ``name`` from the first ``n_committed`` committed workbooks.

        ``commits`` is the commit log if already read (see ``_commits``).
        """
        commits = self._commits() if commits is None else commits
        n = len(commits) if n_committed is None else n_committed
        path = f"{self.root}/tables/{name}"
        if n == 0 or not store.exists(self.spark, path):
            return None
        # One row per committed workbook: rows of unfinished attempts never pass.
        visible = self.spark.createDataFrame(
            [(attempt, seq) for seq, (_, attempt) in enumerate(commits[:n])], "attempt string, wb_seq int")
        df = self.spark.read.parquet(path)
        return df.join(visible, ["attempt", "wb_seq"], "left_semi").drop("attempt", "wb_seq")

    def tables(self) -> TableSet:
        commits = self._commits()
        return TableSet({name: self.table(name, len(commits), commits) for name in PUBLISHED_TABLES})

    def _stored_or_empty(self, name: str, like: DataFrame, seq: int, commits) -> DataFrame:
        df = self.table(name, seq, commits)
        return df if df is not None else like.limit(0)

    # -- appending workbooks

    def stage(self, files: list[str], sheets: Sheets, first_seq: int, only=None) -> str:
        """Write the new rows of workbooks ``files`` (sequence numbers
        ``first_seq``, ``first_seq + 1``, ...) without committing them.

        Returns the attempt token to commit. All workbooks of the call are
        computed in one pass with the result of appending them one at a time:
        insert-or-ignore in delivery order keeps, for every key, the earliest
        workbook that has it and that workbook's own choice of row.
        """
        attempt = "t" + uuid.uuid4().hex
        ranks = self.spark.createDataFrame(
            [(f, first_seq + i) for i, f in enumerate(files)], "source_file string, wb_seq int")
        new = self._new_rows(sheets, ranks, first_seq, self._commits())
        for name in PUBLISHED_TABLES:
            if only is not None and name not in only:
                continue
            new[name].write.parquet(f"{self.root}/tables/{name}/attempt={attempt}")
        return attempt

    def commit(self, files: list[str], first_seq: int, attempt: str) -> None:
        """Make the staged workbooks visible, one commit marker each, in order."""
        for i, source_file in enumerate(files):
            store.write_marker(self.spark, self._commit_path(first_seq + i), f"{source_file}\n{attempt}")

    def _new_rows(self, sheets: Sheets, ranks: DataFrame, seq: int, commits) -> dict:
        """New rows of every table for the workbooks in ``ranks``, each with its ``wb_seq``.

        Stored rows are those of the first ``seq`` entries of the commit log ``commits``.
        """
        order = ["wb_seq", "row_no"]
        athlete = parsed_athlete_rows(sheets.athlete).join(ranks, "source_file")
        event = parsed_event_rows(sheets.event).join(ranks, "source_file")

        def fresh(name, built):
            stored = self._stored_or_empty(name, built.drop("wb_seq"), seq, commits)
            return built.join(stored.select(*TABLE_KEYS[name]), TABLE_KEYS[name], "left_anti")

        new = {}
        new["disciplines"] = fresh("disciplines", event.where(F.col("discipline").isNotNull())
                                   .groupBy("discipline").agg(F.min("wb_seq").alias("wb_seq")))
        # A team takes the country of its first row in a workbook, checked after that
        # choice; a workbook whose choice fails the check does not store the team.
        per_workbook = first_per_key(athlete.where(F.col("team_id").isNotNull()), ["wb_seq", "team_id"],
                                     order=["row_no"], keep=["country"])
        kept_teams = per_workbook.where(
            F.col("country").isNotNull() & F.col("team_id").between(self.bounds.team_lo, self.bounds.team_hi))
        new["teams"] = fresh("teams", first_per_key(kept_teams, ["team_id"], order=["wb_seq"], keep=["country"])
                             .select("team_id", "country", "wb_seq"))
        athlete_cols = ["last_name", "first_name", "country", "category", "birth_date"]
        new["athletes"] = fresh("athletes", first_per_key(
            athlete.where(valid_athlete_row(self.bounds)), ["athlete_id"], order=order, keep=athlete_cols,
        ).select("athlete_id", *athlete_cols, "wb_seq"))
        new["memberships"] = fresh("memberships", athlete.where(
            F.col("athlete_id").isNotNull() & F.col("team_id").isNotNull()
        ).groupBy("athlete_id", "team_id").agg(F.min("wb_seq").alias("wb_seq")))
        new["sport_events"] = fresh("sport_events", first_per_key(
            event.where(valid_event_row()), ["event_id"], order=order, keep=EVENT_COLUMNS,
        ).select("event_id", *EVENT_COLUMNS, "wb_seq"))

        # Registrations: a workbook's own order is its entry rows, then its medallists;
        # new pairs are numbered on from the stored maximum, workbook after workbook.
        reg_order = ["wb_seq", "phase", "row_no", "medal_ord"]
        entries = entry_rows(sheets.entry).join(ranks, "source_file").select(
            "participant_id", "event_id", "wb_seq", F.lit(0).alias("phase"), "row_no", F.lit(0).alias("medal_ord"))
        cells = medal_cells(sheets.result).join(ranks, "source_file")
        medallists = cells.select("participant_id", "event_id", "wb_seq", F.lit(1).alias("phase"), "row_no",
                                  "medal_ord")
        like_regs = self.spark.createDataFrame(
            [], "registration_id long, event_id long, participant_id long, kind string")
        stored_regs = self._stored_or_empty("registrations", like_regs, seq, commits)
        start = stored_regs.agg(F.coalesce(F.max("registration_id"), F.lit(0))).first()[0] + 1
        pairs = first_per_key(entries.unionByName(medallists), ["participant_id", "event_id"], order=reg_order)
        pairs = pairs.join(stored_regs.select("participant_id", "event_id"), ["participant_id", "event_id"],
                           "left_anti")
        numbered = dense_number(pairs, order=reg_order, buckets=["wb_seq", "phase", row_bucket()],
                                out="registration_id", start=start)
        new_regs = numbered.select(
            "registration_id", "event_id", "participant_id",
            participant_kind("participant_id", self.bounds).alias("kind"), "wb_seq",
        ).checkpoint(eager=True)
        new["registrations"] = new_regs
        new["individual_registrations"] = new_regs.where(F.col("kind") == "athlete").select(
            "registration_id", "event_id", F.col("participant_id").alias("athlete_id"), "wb_seq")
        new["team_registrations"] = new_regs.where(F.col("kind") == "team").select(
            "registration_id", "event_id", F.col("participant_id").alias("team_id"), "wb_seq")

        # Medals: the first usable cell per (event, colour) of the earliest workbook
        # that has one wins, and refers to the final id of its pair, stored or new.
        winners = first_per_key(cells, ["event_id", "medal"], order=order, keep=["participant_id"])
        all_pairs = stored_regs.select("registration_id", "participant_id", "event_id").unionByName(
            new_regs.select("registration_id", "participant_id", "event_id"))
        resolved = winners.join(all_pairs, ["participant_id", "event_id"]).select(
            "event_id", "medal", "registration_id", "wb_seq")
        new["medals"] = fresh("medals", resolved)
        return new

    # -- driving the load

    def run(self, workbooks: DataFrame, sheets: Sheets, batch: int | None = None) -> TableSet:
        """Load every workbook not yet committed, in (received_at, source_file) order.

        Pending workbooks are appended ``batch`` at a time (all at once by
        default); the result is the same as appending them one by one. The
        ordered file list is one row per delivered workbook.
        """
        order = [r.source_file for r in
                 workbooks.select("source_file", "received_at").orderBy("received_at", "source_file").collect()]
        done = self.committed()
        if done != order[:len(done)]:
            raise RuntimeError("committed workbooks do not follow the delivery order")
        step = batch or max(len(order) - len(done), 1)
        for first in range(len(done), len(order), step):
            files = order[first:first + step]
            self.commit(files, first, self.stage(files, sheets, first))
        return self.tables()


def registrations_with_kind(tables: TableSet) -> DataFrame:
    return tables.registrations.select("registration_id", "event_id", "participant_id", "kind")


__all__ = ["IncrementalStore", "insert_or_ignore", "registrations_with_kind", "subtype_of"]
