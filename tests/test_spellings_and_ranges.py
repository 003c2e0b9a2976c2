"""Preferred spellings, and participants of any range of delivery days."""

import os
import unicodedata
from collections import defaultdict

from pyspark.sql import functions as F

from podium import jobs
from podium.plans.deliveries import participants_between
from podium.plans.tables import entry_rows
from podium.sources.sheets import Sheets, read_workbooks


def test_participants_of_every_range(spark, data_root, tmp_path):
    folder = os.path.join(data_root, "sf0.01")
    got = {(r.first_day, r.last_day): r.n_participants_est for r in jobs.participants_between(spark, folder, str(tmp_path / "days")).collect()}
    days = defaultdict(set)
    received = read_workbooks(spark, folder).select("source_file", F.to_date("received_at").alias("day"))
    for r in entry_rows(Sheets.read(spark, folder).entry).join(received, "source_file").select("day", "participant_id").distinct().collect():
        days[r.day].add(r.participant_id)
    want = {(a, b): len(set().union(*(days[d] for d in days if a <= d <= b))) for a in days for b in days if a <= b}
    assert set(got) == set(want) and all(abs(got[k] - n) <= 0.05 * n for k, n in want.items())


def test_many_days(spark):
    rows = spark.range(1, 12).select(F.expr("date_add(date'2026-01-01', int(id * 2))").alias("day"), F.explode(F.sequence("id", F.col("id") + 2)).alias("p"))
    got = participants_between(rows.groupBy("day").agg(F.hll_sketch_agg("p", F.lit(14)).alias("participants"))).collect()
    assert len(got) == 66 and all(round(r.n_participants_est) == (r.last_day - r.first_day).days // 2 + 3 for r in got)
    assert participants_between(rows.where("false").groupBy("day").agg(F.hll_sketch_agg("p", F.lit(14)).alias("participants"))).count() == 0
