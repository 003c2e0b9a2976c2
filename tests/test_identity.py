"""Learned identity matching: key building, the linear linking against a
brute-force pairwise decision, made-up re-listings and held-out recall."""

import itertools
import os

import pytest
from pyspark.sql import functions as F

from podium import jobs
from podium.model import sheet_schema
from podium.plans import identity as ID
from podium.sources.sheets import Sheets


def test_folded_key():
    assert ID.folded_py("Dorøvi-Lèa") == "dorovilea"
    assert ID.folded_py("  VAN Årårßma ") == "vanararssma"
    assert ID.folded_py("Élodie") == ID.folded_py("Élodie") == "elodie"
    assert ID.folded_py(";;") is None
    assert ID.folded_py(None) is None


def test_identity_rows_keys(spark):
    # Made-up sheet rows: one person written four ways, one row without names.
    rows = [
        ("wb.xlsx", 1, "1000000001", "Lèa", "Noor", "Osavia", "feminin", "1990-03-04 00:00:00", "7"),
        ("wb.xlsx", 2, " 1000000002", "LÈA ", "noor", "osavia", "feminin", "04/03/1990", None),
        ("wb.xlsx", 3, "1000000003", "Lea", "Noor", "Osavia", "feminin", "1990-04-03", None),
        ("wb.xlsx", 4, "1000000004", "Lèa", "Noor", "NA", "feminin", "1990", None),
        ("wb.xlsx", 5, "1000000005", None, "", "Osavia", "feminin", "#N/A", None),
        ("wb.xlsx", 6, "42", "Lèa", "Noor", "Osavia", "feminin", "1990-03-04", None),
    ]
    sheet = spark.createDataFrame(rows, sheet_schema("athlete_sheet"))
    got = {r["athlete_id"]: r for r in ID.identity_rows(sheet).collect()}
    assert set(got) == {1000000001, 1000000002, 1000000003, 1000000004, 1000000005}
    a, b, c, d, e = (got[1000000000 + i] for i in range(1, 6))
    assert a["last_3"] == b["last_3"] == "lèa" and c["last_3"] == "lea"
    assert a["last_2"] == c["last_2"] == "lea" and a["last_1"] == c["last_1"]
    assert a["birth_3"] == b["birth_3"] != c["birth_3"]
    assert a["birth_2"] == c["birth_2"] and d["birth_2"] is None and d["birth_1"] == "1990"
    assert d["country_1"] is None
    assert e["last_1"] is None and e["first_1"] is None and e["birth_1"] is None


def _state(a, b, field, top):
    if a[f"{field}_1"] is None or b[f"{field}_1"] is None:
        return ID.MISSING
    best = 0
    for lvl in range(1, top + 1):
        if a[f"{field}_{lvl}"] is not None and a[f"{field}_{lvl}"] == b[f"{field}_{lvl}"]:
            best = lvl
    return best


def _brute_force_persons(rows, model):
    """Every pair of rows that can score above the cut, decided one by one.

    Only pairs that agree at level 1 on some field can pass (all other states
    weigh at most 0 and the cut is positive), so candidate pairs are all pairs
    sharing any level-1 key: exhaustive for accepted pairs.
    """
    assert model.threshold > 0
    by_key = {}
    for i, r in enumerate(rows):
        for f, _ in ID.FIELDS:
            if r[f"{f}_1"] is not None:
                by_key.setdefault((f, r[f"{f}_1"]), []).append(i)
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent.setdefault(parent[x], parent[x])
            x = parent[x]
        return x

    seen = set()
    for members in by_key.values():
        for i, j in itertools.combinations(members, 2):
            a, b = rows[i], rows[j]
            if a["athlete_id"] == b["athlete_id"] or (i, j) in seen:
                continue
            seen.add((i, j))
            pattern = tuple(_state(a, b, f, top) for f, top in ID.FIELDS)
            if model.accepts(pattern):
                ra, rb = find(a["athlete_id"]), find(b["athlete_id"])
                if ra != rb:
                    parent[max(ra, rb)] = min(ra, rb)
    groups = {}
    for node in list(parent):
        groups.setdefault(find(node), set()).add(node)
    return {frozenset(g) for g in groups.values() if len(g) > 1}


@pytest.mark.parametrize("name", ["sf0.001", "odd"])
def test_link_equals_pairwise_decision(spark, data_root, name):
    rows = ID.identity_rows(Sheets.read(spark, os.path.join(data_root, name)).athlete).checkpoint(eager=True)
    model = ID.learn(rows)
    linked = ID.link(rows, model).collect()
    got = {}
    for r in linked:
        got.setdefault(r["person_id"], set()).add(r["athlete_id"])
    for person, ids in got.items():
        assert person == min(ids)
        assert all(r["person_ids"] == len(got[r["person_id"]]) for r in linked if r["person_id"] == person)
    variants = [r.asDict() for r in rows.select("athlete_id", *ID.key_columns()).distinct().collect()]
    assert {frozenset(g) for g in got.values()} == _brute_force_persons(variants, model)


def test_exact_duplicates_are_linked(spark, data_root):
    folder = os.path.join(data_root, "sf0.01")
    persons = {r["athlete_id"]: r["person_id"] for r in jobs.athlete_identity_match(spark, folder).collect()}
    pairs = jobs.duplicate_person_candidates(spark, folder).collect()
    assert pairs
    for p in pairs:
        assert persons.get(p["athlete_id_a"]) is not None
        assert persons[p["athlete_id_a"]] == persons.get(p["athlete_id_b"])


def test_made_up_relistings_are_found(spark, data_root):
    """Add made-up persons to real rows: re-listings must link, a namesake
    with nothing else in common and a stranger with the same birth date must not."""
    sheet = Sheets.read(spark, os.path.join(data_root, "sf0.01")).athlete
    extra = spark.createDataFrame([
        ("made-up.xlsx", 1, "1490000001", "Zarqevitch", "Ottoline", "Valmoria", "feminin", "1961-02-17 00:00:00", "77"),
        ("made-up.xlsx", 2, "1490000002", " ZARQEVITCH", "Ottoline ", "Valmoria", "feminin", "17/02/1961", None),
        ("made-up.xlsx", 3, "1490000003", "Zarqévitch", "Ottoline", "valmoria", "Feminin", "1961-02-17", None),
        ("made-up.xlsx", 4, "1490000004", "Zarqevitch", "Ottoline", "NA", "feminin", "1961-17-02", None),
        ("made-up.xlsx", 5, "1490000005", "Quillabrot", "Ysmene", "Valmoria", "feminin", "1961-02-17", None),
        ("made-up.xlsx", 6, "1490000006", "Brandowicz", "Hektor", "Tirmenia", "masculin", "1944-08-30", None),
    ], sheet_schema("athlete_sheet"))
    rows = ID.identity_rows(sheet.unionByName(extra)).checkpoint(eager=True)
    persons = {r["athlete_id"]: r["person_id"] for r in ID.link(rows, ID.learn(rows)).collect()}
    for i in (2, 3, 4):
        assert persons.get(1490000000 + i) == 1490000001
    assert 1490000005 not in persons
    assert 1490000006 not in persons


def test_held_out_recall(spark, data_root):
    rows = ID.identity_rows(Sheets.read(spark, os.path.join(data_root, "sf0.01")).athlete).checkpoint(eager=True)
    model, recall, n = ID.held_out_recall(rows)
    assert n > 0
    assert recall >= 0.9
    assert model.weights["last"][3] > 0 > model.weights["last"][0]
    table = {(r["field"], r["level"]): r["weight"] for r in model.table(spark).collect()}
    assert table[("birth", 3)] >= table[("birth", 2)] >= table[("birth", 1)] >= 0


def test_identity_match_columns(spark, data_root):
    df = jobs.athlete_identity_match(spark, os.path.join(data_root, "sf0.001"))
    assert [f.name for f in df.schema.fields] == ["athlete_id", "person_id", "person_ids"]
    assert df.where(F.col("person_ids") < 2).count() == 0


def test_identity_weights(spark, data_root):
    df = jobs.athlete_identity_weights(spark, os.path.join(data_root, "sf0.01"))
    got = {(r["field"], r["level"]): r for r in df.collect()}
    assert set(got) == {(f, lvl) for f, top in ID.FIELDS for lvl in range(top + 1)}
    for f, top in ID.FIELDS:
        assert abs(sum(got[(f, lvl)]["m"] for lvl in range(top + 1)) - 1) < 1e-9
        assert abs(sum(got[(f, lvl)]["u"] for lvl in range(top + 1)) - 1) < 1e-6
        weights = [got[(f, lvl)]["weight"] for lvl in range(top + 1)]
        assert weights[0] <= 0 <= weights[1] and weights == sorted(weights)
    assert len({r["threshold"] for r in got.values()}) == 1 and got[("last", 0)]["threshold"] > 0
