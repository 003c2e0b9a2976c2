"""Hand-made edge cases, with the small id bounds of the original application.

All names, countries and ids below are made up for the test.
"""

import datetime as dt

import pytest

from podium.model import Bounds, sheet_schema
from podium.plans import analytics as A
from podium.plans import quality as Q
from podium.plans import rules as R
from podium.plans.deliveries import late_workbooks
from podium.plans.tables import Load
from podium.sources.sheets import Sheets

SMALL = Bounds(team_lo=1, team_hi=100, athlete_lo=1000, athlete_hi=1500,
               team_below=1000, route_athlete_lo=1000, route_athlete_hi=2000)
AS_OF = dt.date(2026, 1, 1)
WB = "wb.xlsx"

ATHLETES = [
    ("1001", "Aube", "Lia", "France", "feminin", "2000-01-01 00:00:00", "1"),
    ("1002", "Brun", "Noa", "France", "masculin", "2000-01-01", "1"),
    ("1003", "D'Arc", "Eva", "Italie", "feminin", "1990-07-01", "1"),
    ("1003", "D'Arc", "Eva", "Italie", "feminin", "1990-07-01", "02"),
    ("1004", "Elm;Jr", "Tom", "Italie", "masculin", "2001-01-01", " 2 "),
    ("1005", "", "Ana", "Suisse", "feminin", "1995-05-05", None),
    ("1005", "Faure", "Ana", "Suisse", "feminin", "1995-05-05", "Null"),
    ("1600", "Gal", "Max", "Suisse", "masculin", "1998-03-03", "3"),
]
EVENTS = [
    ("1", "Slalom", "individuelle", "Ski alpin", "feminin", None, "2026-02-10 00:00:00"),
    ("2", "Slalom", "individuelle", "Ski alpin", "masculin", None, None),
    ("3", "Relais", "par equipe", "Biathlon", "mixte", "3", "2026-02-11"),
    ("4", "Danse", "par couple", "Patinage", "mixte", "2", "2026-02-12"),
    ("5", "Duo", "par couple", "Patinage", "mixte", None, None),
    ("6", "Saut", "par equipe", "Tremplin", "mixte", "0", None),
]
ENTRIES = [("1001", "1"), ("1003", "1"), ("1001", "1"), ("1002", "2"), ("1", "3"), ("2", "4"),
           (None, "4"), ("5000", "2")]
RESULTS = [("1", "1001", "1003", "1005"), ("2", "1002", "5000", None), ("3", "1", None, None),
           ("4", "2", None, None), ("1", "1003", None, None)]


def sheets(spark, entries=ENTRIES):
    def frame(table, rows):
        return spark.createDataFrame([(WB, i + 1, *r) for i, r in enumerate(rows)], sheet_schema(table))
    return Sheets(frame("athlete_sheet", ATHLETES), frame("event_sheet", EVENTS),
                  frame("entry_sheet", entries), frame("result_sheet", RESULTS))


@pytest.fixture(scope="module")
def load(spark):
    return Load(sheets(spark), SMALL)


def test_row_counts(load):
    counts = {k: v.count() for k, v in load.tables().items()}
    assert counts == {"disciplines": 4, "teams": 3, "athletes": 5, "memberships": 6, "sport_events": 5,
                      "registrations": 7, "individual_registrations": 4, "team_registrations": 2, "medals": 7}


def test_teams_take_first_row_country(load):
    assert sorted(tuple(r) for r in load.teams.collect()) == [(1, "France"), (2, "Italie"), (3, "Suisse")]


def test_first_valid_athlete_row_wins(load):
    row = load.athletes.where("athlete_id = 1005").first()
    assert row.last_name == "Faure"


def test_registration_numbering_and_backfill(load):
    got = sorted((r.registration_id, r.participant_id, r.event_id, r.kind, r.backfilled)
                 for r in load.all_registrations.collect())
    assert got == [
        (1, 1001, 1, "athlete", False), (2, 1003, 1, "athlete", False), (3, 1002, 2, "athlete", False),
        (4, 1, 3, "team", False), (5, 2, 4, "team", False), (6, 5000, 2, "unknown", False),
        (7, 1005, 1, "athlete", True),
    ]


def test_ages_are_elapsed_days_over_365_25(load):
    got = {r.athlete_id: r.age for r in A.athlete_ages(load.athletes, AS_OF).collect()}
    assert got == {1001: 26, 1002: 26, 1003: 35, 1004: 24, 1005: 30}


def test_team_sizes(load):
    got = {r.team_id: r.n_members for r in A.team_sizes(load.teams, load.memberships).collect()}
    assert got == {1: 3, 2: 2, 3: 1}


def test_gold_team_average_counts_equal_ages_once(load):
    got = {r.team_id: r.avg_age for r in A.gold_team_avg_age(load, AS_OF).collect()}
    assert got == {1: 30.75, 2: 30.25}


def test_medal_table(load):
    got = [tuple(r) for r in A.medal_table(A.medal_counts(A.medal_countries(load))).orderBy("rank").collect()]
    assert got == [("France", 3, 0, 0, 3, 1), ("Italie", 1, 1, 0, 2, 2), (None, 0, 1, 0, 1, 3),
                   ("Suisse", 0, 0, 1, 1, 4)]


def test_events_by_discipline(load):
    assert [tuple(r) for r in A.events_by_discipline(load.sport_events, "Ski alpin").collect()] == [
        ("Slalom", "individuelle")]


def test_reconcile_counts(load):
    got = {r.entity: (r.expected, r.actual, r.ok)
           for r in Q.reconcile_counts(load.sheets, load.sport_events, load.athletes).collect()}
    assert got["events"] == (6, 5, False)


def test_no_violations(load):
    assert R.registration_gate(R.rule_flags(load)).count() == 0


@pytest.mark.parametrize("probe,rule", [
    (("1001", "3"), "individual_form"), (("1002", "1"), "category"), (("1", "1"), "team_form"),
    (("1", "4"), "pair_size"), (("2", "3"), "team_size"), (("99", "4"), "pair_size"),
    (("1400", "1"), None), (("1001", "99"), None),
])
def test_rule_probes(spark, probe, rule):
    load = Load(sheets(spark, ENTRIES + [probe]), SMALL)
    gate = R.registration_gate(R.rule_flags(load)).collect()
    assert [r.rule for r in gate] == ([rule] if rule else [])


def test_quarantine_keeps_ids(spark):
    load = Load(sheets(spark, ENTRIES + [("1002", "1")]), SMALL)
    gate = R.registration_gate(R.rule_flags(load))
    tables = R.apply_policy(load, gate, "quarantine")
    ids = sorted(r.registration_id for r in tables["registrations"].collect())
    assert ids == [1, 2, 3, 4, 5, 6, 8]


def test_abort_policy_raises(spark):
    load = Load(sheets(spark, ENTRIES + [("1002", "1")]), SMALL)
    gate = R.registration_gate(R.rule_flags(load))
    with pytest.raises(R.GateAborted):
        R.apply_policy(load, gate, "abort")


def test_late_workbooks_are_ranked_in_ranges(spark):
    times = [dt.datetime(2026, 1, 1 + i * 37 % 11, i % 3) for i in range(200)]
    log = [(f"wb{i:04}.xlsx", t) for i, t in enumerate(times)] + [("wb9999.xlsx", None)]
    late = late_workbooks(spark.createDataFrame(log, "source_file string, received_at timestamp"))
    want = {f"wb{i:04}.xlsx": sum(u < t for u in times[i + 1:]) for i, t in enumerate(times)}
    assert {r.source_file: r.overtaken_by for r in late.collect()} == {f: n for f, n in want.items() if n}
    plan = late._jdf.queryExecution().toString()
    assert "windowspecdefinition(source_file" not in plan and "windowspecdefinition(received_at" not in plan
