"""Merged athlete ids against a plain version in Python."""

import datetime as dt
import os
from collections import defaultdict

import pytest
from podium.model import DEFAULT_BOUNDS
from podium.plans.merging import apply_merge, merged_ids
from podium.plans.tables import TableSet


def plain_merge(athletes, pairs, reviewed):
    """Old id to kept id, by following links one after another."""
    is_athlete = {k for k in {i for p in pairs for i in p} | {i for a, b, _ in reviewed for i in (a, b)} if kind(k) == "athlete"}
    links = defaultdict(set)
    for a, b in list(pairs) + [(a, b) for a, b, label in reviewed if label == "same"]:
        if a in is_athlete and b in is_athlete:
            links[a].add(b), links[b].add(a)
    ids, seen = {}, set()
    for start in sorted(links):
        if start in seen:
            continue
        group, todo = set(), [start]
        while todo:
            node = todo.pop()
            if node not in group:
                group.add(node)
                todo.extend(links[node])
        seen |= group
        if not any(label != "same" and a in group and b in group for a, b, label in reviewed):
            kept = min(group & athletes or group)
            ids |= {i: kept for i in group if i != kept}
    return ids


def kind(participant):
    return "athlete" if DEFAULT_BOUNDS.route_athlete_lo <= participant <= DEFAULT_BOUNDS.route_athlete_hi else "other"


def test_disputed_and_unloaded_groups(spark):
    """Made-up athletes: 1 and 2 look alike; 3, 4 and 5 are linked but 3 and 5 were found different; 8 and 9 aren't loaded."""
    lo = DEFAULT_BOUNDS.athlete_lo
    born = dt.date(2000, 1, 1)
    athletes = spark.createDataFrame(
        [(lo + 1, "Ek", "Ann", born), (lo + 2, "EK", " ann", born), (lo + 3, "Bo", "Li", born), (lo + 4, "bo", "li", born), (lo + 6, "Ek", "Ann", dt.date(2001, 1, 1))],
        "athlete_id long, last_name string, first_name string, birth_date date")
    reviewed = spark.createDataFrame(
        [(lo + 4, lo + 5, "same"), (lo + 3, lo + 5, "different"), (lo + 8, lo + 9, "same"), (lo + 2, lo + 7, "same"), (1, lo + 6, "same")],
        "athlete_id_a long, athlete_id_b long, label string")
    ids = merged_ids(athletes, reviewed)
    assert {(r.old_id - lo, r.athlete_id - lo) for r in ids.collect()} == {(2, 1), (7, 1), (9, 8)}

    tables = {
        "athletes": athletes, "teams": athletes.limit(0), "disciplines": athletes.limit(0), "sport_events": athletes.limit(0),
        "memberships": spark.createDataFrame([(lo + 1, 5), (lo + 7, 5), (lo + 7, 6)], "athlete_id long, team_id long"),
        "registrations": spark.createDataFrame([(1, 10, lo + 7, "athlete"), (2, 10, lo + 1, "athlete"), (3, 10, lo + 6, "athlete"), (4, 11, lo + 2, "athlete")],
                                               "registration_id long, event_id long, participant_id long, kind string"),
        "medals": spark.createDataFrame([(10, "gold", 2), (10, "silver", 3), (11, "gold", 4)], "event_id long, medal string, registration_id long"),
    }
    new = apply_merge(TableSet(tables), ids)
    assert {(a - lo, t) for a, t in new["memberships"].collect()} == {(1, 5), (1, 6)} and new["memberships"].count() == 2
    assert {(r.registration_id, r.event_id, r.participant_id - lo) for r in new["registrations"].collect()} == {(1, 10, 1), (3, 10, 6), (4, 11, 1)}
    assert {tuple(r) for r in new["medals"].collect()} == {(10, "gold", 1), (10, "silver", 3), (11, "gold", 4)}
