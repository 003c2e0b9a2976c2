"""The key-change log: component-wise replay against one sequential replay of the whole log."""

import datetime as dt
import os
import re

import pytest

from podium import jobs
from podium.plans.tables import TableSet
from podium.sources.sheets import read_key_actions


def _canon(target, key):
    if key is None:
        return None
    if target == "discipline":
        return key
    t = key.strip(" ")
    return str(int(t)) if re.fullmatch(r"-?[0-9]+", t) and -2**63 <= int(t) < 2**63 else None


def sequential_replay(actions, tables):
    """The whole log in one loop, references recomputed from scratch each time."""
    keys = {
        "athlete": {str(r.athlete_id): None for r in tables.athletes.collect()},
        "team": {str(r.team_id): None for r in tables.teams.collect()},
        "event": {str(r.event_id): r.discipline for r in tables.sport_events.collect()},
        "discipline": {r.discipline: None for r in tables.disciplines.collect()},
    }
    refs = {  # keys that registrations name now, whether or not there is such a row
        "athlete": {str(r[0]) for r in tables.individual_registrations.select("athlete_id").distinct().collect()},
        "team": {str(r[0]) for r in tables.team_registrations.select("team_id").distinct().collect()},
        "event": {str(r[0]) for r in tables.registrations.select("event_id").distinct().collect()},
    }
    out = {}
    for a in sorted(actions, key=lambda a: (a.requested_at, a.action_id)):
        table = keys[a.target]
        old = _canon(a.target, a.old_key)
        if old is None or old not in table:
            out[a.action_id] = "missing"
        elif a.action == "delete":
            if a.target == "discipline":
                blocked = old in keys["event"].values()
            else:
                blocked = old in refs[a.target]
            if blocked:
                out[a.action_id] = "blocked"
            else:
                del table[old]
                out[a.action_id] = "applied"
        else:
            new = _canon(a.target, a.new_key)
            if new is None or new in table:
                out[a.action_id] = "blocked"
            else:
                table[new] = table.pop(old)
                if a.target == "discipline":
                    keys["event"] = {k: new if d == old else d for k, d in keys["event"].items()}
                elif old in refs[a.target]:
                    refs[a.target] = refs[a.target] - {old} | {new}
                out[a.action_id] = "applied"
    return out


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01"])
def test_replay_matches_sequential(spark, data_root, scale):
    data_dir = os.path.join(data_root, scale)
    got = {r.action_id: r.status for r in jobs.apply_key_actions(spark, data_dir).collect()}
    tables = jobs._load(spark, data_dir)
    want = sequential_replay(read_key_actions(spark, data_dir).collect(), tables)
    assert got == want
    assert set(got.values()) >= {"applied", "missing"}
