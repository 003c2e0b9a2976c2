"""Learned identity matching: link athlete ids that belong to the same person.

A person can be listed under several athlete ids, with names in another case,
spacing, Unicode form or spelling, and birth dates in another format or with
day and month swapped. This job learns how much each kind of agreement is
worth and groups ids into persons.

Model (Fellegi-Sunter). Every field is compared at nested levels, each a key
that implies the keys of the levels below it:

* last and first name: 3 = equal name key (NFC, case-folded, spaces
  normalised); 2 = equal folded key (accents removed, letters only);
  1 = equal Soundex of the folded key; 0 = none of these.
* birth date: 3 = same day, month and year; 2 = same year with day and month
  possibly swapped; 1 = same year; 0 = none.
* country: 1 = equal name key; 0 = otherwise.

A pair of ids gets, per field, the highest level at which they agree, and the
weight ``log2(m / u)`` of that level, where ``m`` is the level's frequency
among true matches and ``u`` among random pairs of different ids, both among
pairs where the field is present on both sides. A field missing on either
side is a state of its own with weight 0: a missing cell is no evidence.

* ``m`` comes from the data itself: sheet rows that carry the same athlete id
  are the same person, so every distinct row of an id is compared with the
  first row of that id (one comparison per row, linear).
* ``u`` is exact over all pairs of ids without forming any pair: the number
  of id pairs that agree on a key is the sum of ``n * (n - 1) / 2`` over the
  key's groups.
* The prior share of matches among all pairs is the number of pairs that
  agree on everything, scaled by how often true matches agree on everything.

A pair is a match when its summed weight exceeds ``log2((1 - prior) /
prior)`` (posterior above one half). Weights are made monotone (disagreeing
<= 0 <= agreeing at level 1 <= level 2 ...), so the accepted patterns are
closed under "covers more pairs" and are the union of their minimal
elements. A minimal pattern is a composite key over its agreeing fields plus
a set S of fields that must be missing on one side. Within one key group,
rows are split by which fields of S they lack (a bit mask); two rows match
when their masks together cover S. Each row is linked to the smallest id of
every mask class it can match, and persons are the connected components of
those links: exactly the transitive closure of the pairwise decision, with
no pairs listed however large a key group is.
"""

from __future__ import annotations

import itertools
import math
import re
import unicodedata
from dataclasses import dataclass

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from ..functions.cells import clean, parse_int
from ..functions.names import name_key
from ..model import DEFAULT_BOUNDS, Bounds
from ..operators.graph import connected_components
from ..operators.ordering import first_per_key

# Compared fields and their number of agreement levels above 0.
FIELDS = (("last", 3), ("first", 3), ("birth", 3), ("country", 1))

# Comparison state of a field missing on either side.
MISSING = -1

# Letters that Unicode does not decompose into a base letter plus marks.
_UNDECOMPOSED = {"ø": "o", "ł": "l", "đ": "d", "ð": "d", "þ": "th", "æ": "ae", "œ": "oe", "ß": "ss", "ı": "i"}
_NON_LETTERS = re.compile("[^a-z]+")
_SEP = "\u0001"


def folded_py(s):
    """Accent- and case-insensitive letters of a name: 'Dorøvi-Lèa' -> 'dorovilea'."""
    if s is None:
        return None
    s = unicodedata.normalize("NFKD", s.casefold())
    s = "".join(_UNDECOMPOSED.get(ch, ch) for ch in s if not unicodedata.combining(ch))
    s = _NON_LETTERS.sub("", s)
    return s or None


@F.pandas_udf(StringType())
def folded(s: pd.Series) -> pd.Series:
    return s.map(folded_py, na_action="ignore")


def _birth_parts(text: Column):
    """(year, month, day) of a birth-date cell, leniently: ISO with or without
    time, DD/MM/YYYY, or a bare year (month and day then NULL)."""
    iso = r"^ *([0-9]{4})-([0-9]{1,2})-([0-9]{1,2})"
    dmy = r"^ *([0-9]{1,2})/([0-9]{1,2})/([0-9]{4}) *$"
    year_only = r"^ *([0-9]{4}) *$"

    def part(pattern, idx):
        return F.when(text.rlike(pattern), F.regexp_extract(text, pattern, idx).cast("int"))

    year = F.coalesce(part(iso, 1), part(dmy, 3), part(year_only, 1))
    month = F.coalesce(part(iso, 2), part(dmy, 2))
    day = F.coalesce(part(iso, 3), part(dmy, 1))
    return year, month, day


def identity_rows(athlete_sheet: DataFrame, bounds: Bounds = DEFAULT_BOUNDS) -> DataFrame:
    """One row per athlete-sheet row with an athlete id, with every level key.

    Key columns are ``<field>_<level>``. Keys nest: equal keys at a level mean
    equal keys at every lower level (a name without letters falls back to its
    name key). A field is missing when its level-1 key is NULL.
    """
    base = athlete_sheet.select(
        "source_file", "row_no",
        parse_int("numSp").alias("athlete_id"),
        clean("nomSp").alias("last_name"),
        clean("prenomSp").alias("first_name"),
        clean("pays").alias("country"),
        clean("dateNaisSp").alias("birth_text"),
    ).where(F.col("athlete_id").between(bounds.athlete_lo, bounds.athlete_hi))
    year, month, day = _birth_parts(F.col("birth_text"))
    keyed = base.select(
        "source_file", "row_no", "athlete_id",
        name_key("last_name").alias("last_3"),
        folded("last_name").alias("_last_f"),
        name_key("first_name").alias("first_3"),
        folded("first_name").alias("_first_f"),
        year.alias("_y"), month.alias("_m"), day.alias("_d"),
        name_key("country").alias("country_1"),
    )
    complete = F.col("_y").isNotNull() & F.col("_m").isNotNull() & F.col("_d").isNotNull()

    def name_levels(field):
        exact, fold = F.col(f"{field}_3"), F.col(f"_{field}_f")
        lvl2 = F.coalesce(fold, F.concat(F.lit("="), exact))
        return [exact.alias(f"{field}_3"), lvl2.alias(f"{field}_2"),
                F.coalesce(F.soundex(fold), lvl2).alias(f"{field}_1")]

    return keyed.select(
        "source_file", "row_no", "athlete_id",
        *name_levels("last"), *name_levels("first"),
        F.when(complete, F.concat_ws("-", "_y", "_m", "_d")).alias("birth_3"),
        F.when(complete, F.concat_ws("-", "_y", F.least("_m", "_d"), F.greatest("_m", "_d"))).alias("birth_2"),
        F.col("_y").cast("string").alias("birth_1"),
        "country_1",
    )


def key_columns() -> list[str]:
    return [f"{f}_{lvl}" for f, top in FIELDS for lvl in range(top, 0, -1)]


def agreement_level(field: str, top: int, a: str = "a", b: str = "b") -> Column:
    """Comparison state of rows ``a`` and ``b`` on ``field``: MISSING, 0 or the
    highest level at which they agree."""
    expr = F.lit(0)
    for lvl in range(1, top + 1):
        ka, kb = F.col(f"{a}.{field}_{lvl}"), F.col(f"{b}.{field}_{lvl}")
        expr = F.when(ka == kb, F.lit(lvl)).otherwise(expr)
    missing = F.col(f"{a}.{field}_1").isNull() | F.col(f"{b}.{field}_1").isNull()
    return F.when(missing, F.lit(MISSING)).otherwise(expr)


def _pairs(n: Column) -> Column:
    return n * (n - 1) / 2


def _covers(q: int, p: int) -> bool:
    """State ``q`` accepts every pair that state ``p`` accepts, on one field."""
    return q == 0 or q == p or (q > 0 and p > q)


@dataclass(frozen=True)
class IdentityModel:
    """Per field and level: m, u and the weight log2(m / u) (0 when missing); the cut."""

    m: dict
    u: dict
    weights: dict
    threshold: float
    n_ids: int
    expected_matches: float

    def score(self, pattern) -> float:
        return sum(self.weights[f][lvl] for (f, _), lvl in zip(FIELDS, pattern))

    def accepts(self, pattern) -> bool:
        return self.score(pattern) > self.threshold

    def minimal_patterns(self) -> list[tuple]:
        """Accepted patterns not covered by another accepted pattern.

        A pattern gives every field a state: 0 (anything), MISSING (missing on
        one side) or a level (agreeing at least that well).
        """
        grid = itertools.product(*[[0, MISSING, *range(1, top + 1)] for _, top in FIELDS])
        accepted = [p for p in grid if self.accepts(p)]
        return [p for p in accepted
                if not any(q != p and all(_covers(a, b) for a, b in zip(q, p)) for q in accepted)]

    def table(self, spark) -> DataFrame:
        """The learned model as a small table, one row per field and level.

        Columns: field, level, m, u, weight, and the match cut (``threshold``)
        and estimated number of matching id pairs (``expected_matches``),
        equal on every row. A missing field always weighs 0 and has no row.
        """
        rows = [(f, lvl, float(self.m[f][lvl]), float(self.u[f][lvl]), float(self.weights[f][lvl]),
                 float(self.threshold), float(self.expected_matches))
                for f, top in FIELDS for lvl in range(top + 1)]
        return spark.createDataFrame(rows, "field string, level int, m double, u double, weight double, "
                                           "threshold double, expected_matches double")


def _variant_levels(rows: DataFrame, first: DataFrame | None = None) -> DataFrame:
    """Each distinct row of an id compared with the id's first row: state per field."""
    keys = key_columns()
    first = first_per_key(rows, "athlete_id", keep=keys) if first is None else first
    variants = rows.select("athlete_id", *keys).distinct()
    cmp = variants.alias("b").join(first.alias("a"), "athlete_id")
    same = F.lit(True)
    for k in keys:
        same = same & F.col(f"a.{k}").eqNullSafe(F.col(f"b.{k}"))
    cmp = cmp.where(~same)
    return cmp.select("athlete_id", *[agreement_level(f, top).alias(f) for f, top in FIELDS])


def learn(rows: DataFrame, train_ids: DataFrame | None = None) -> IdentityModel:
    """Estimate the model from identity rows (see :func:`identity_rows`).

    ``train_ids`` (athlete_id) restricts the ids whose rows teach ``m``, to
    hold other ids out for evaluation; ``u`` and the prior always use every id.
    Each Spark job returns a handful of rows (one per key column at most);
    only those numbers reach the driver.
    """
    keys = key_columns()
    # Both counts below need the first rows; they are found once.
    first = first_per_key(rows, "athlete_id", keep=keys).persist()
    levels = _variant_levels(rows, first)
    if train_ids is not None:
        levels = levels.join(train_ids.select("athlete_id"), "athlete_id", "left_semi")
    m_row = levels.agg(
        *[F.sum(F.when(F.col(f) >= 0, 1).otherwise(0)).alias(f"{f}_n") for f, _ in FIELDS],
        *[F.sum(F.when(F.col(f) == lvl, 1).otherwise(0)).alias(f"{f}_{lvl}")
          for f, top in FIELDS for lvl in range(top + 1)],
    ).first()

    tops = [F.col(f"{f}_{top}") for f, top in FIELDS]
    all_top = F.concat_ws(_SEP, *tops)
    for c in tops:
        all_top = F.when(c.isNotNull(), all_top)
    stacked = first.select(F.explode(F.array(
        *[F.struct(F.lit(k).alias("key_name"), F.col(k).alias("value")) for k in keys],
        F.struct(F.lit("all").alias("key_name"), all_top.alias("value")),
    )).alias("kv")).select("kv.*").where(F.col("value").isNotNull())
    per_key = stacked.groupBy("key_name", "value").count().groupBy("key_name").agg(
        F.sum(_pairs(F.col("count"))).alias("pairs"), F.sum("count").alias("present"))
    stats = {r["key_name"]: (float(r["pairs"] or 0), int(r["present"] or 0)) for r in per_key.collect()}
    first.unpersist()
    return fit(m_row.asDict(), stats)


def fit(m_counts: dict, stats: dict) -> IdentityModel:
    """Turn level counts into the model: smoothed m and u, monotone weights, cut.

    ``m_counts`` has ``<field>_n`` (variant pairs with the field present on
    both sides) and ``<field>_<level>``; ``stats`` maps each key column (and
    ``all``) to (agreeing id pairs, ids with the key present).
    """
    n_ids = max([present for _, present in stats.values()] + [0])
    total_pairs = max(n_ids * (n_ids - 1) / 2, 1.0)
    m, u, weights = {}, {}, {}
    for f, top in FIELDS:
        n_f = float(m_counts.get(f"{f}_n") or 0)
        m[f] = {lvl: (float(m_counts.get(f"{f}_{lvl}") or 0) + 0.5) / (n_f + 0.5 * (top + 1))
                for lvl in range(top + 1)}
        present = stats.get(f"{f}_1", (0.0, 0))[1]
        base = max(present * (present - 1) / 2, 1.0)
        at_least = [base] + [stats.get(f"{f}_{lvl}", (0.0, 0))[0] for lvl in range(1, top + 1)] + [0.0]
        exact = [max(at_least[lvl] - at_least[lvl + 1], 0.0) for lvl in range(top + 1)]
        u[f] = {lvl: (exact[lvl] + 0.5) / (base + 0.5 * (top + 1)) for lvl in range(top + 1)}
        w = {MISSING: 0.0, 0: min(math.log2(m[f][0] / u[f][0]), 0.0)}
        best = 0.0
        for lvl in range(1, top + 1):
            best = max(best, math.log2(m[f][lvl] / u[f][lvl]))
            w[lvl] = best
        weights[f] = w
    m_all_top = math.prod(m[f][top] for f, top in FIELDS)
    expected = max(stats.get("all", (0.0, 0))[0] / m_all_top, 1.0)
    prior = min(expected / total_pairs, 0.5)
    return IdentityModel(m, u, weights, math.log2((1 - prior) / prior), n_ids, expected)


def _pattern_key(i: int, pattern) -> tuple[Column, Column, int]:
    """(match key, class mask, full mask) of a row for minimal pattern ``i``."""
    parts = [F.col(f"{f}_{lvl}") for (f, _), lvl in zip(FIELDS, pattern) if lvl > 0]
    key = F.concat(F.lit(f"{i}{_SEP}"), F.concat_ws(_SEP, *parts))
    for c in parts:
        key = F.when(c.isNotNull(), key)
    must_miss = [f for (f, _), lvl in zip(FIELDS, pattern) if lvl == MISSING]
    mask = F.lit(0)
    for bit, f in enumerate(must_miss):
        mask = mask + F.when(F.col(f"{f}_1").isNull(), F.lit(1 << bit)).otherwise(F.lit(0))
    return key, mask, (1 << len(must_miss)) - 1


def link(rows: DataFrame, model: IdentityModel) -> DataFrame:
    """Persons: (athlete_id, person_id, person_ids) for ids linked to another id.

    ``person_id`` is the smallest athlete id of the person, ``person_ids`` the
    number of ids the person is listed under.
    """
    patterns = model.minimal_patterns()
    if not patterns:
        return rows.sparkSession.createDataFrame([], "athlete_id bigint, person_id bigint, person_ids bigint")
    entries = []
    for i, p in enumerate(patterns):
        key, mask, full = _pattern_key(i, p)
        # The keys are long texts; 16 bytes stand for each while they move.
        entries.append(F.struct(F.unhex(F.md5(key)).alias("match_key"), mask.alias("mask"), F.lit(full).alias("full")))
    keyed = rows.select("athlete_id", F.explode(F.array(*entries)).alias("e")).select(
        "athlete_id", "e.*").where(F.col("match_key").isNotNull())
    class_min = keyed.groupBy("match_key", "mask").agg(F.min("athlete_id").alias("dst"))
    k, c = keyed.alias("k"), class_min.alias("c")
    edges = k.join(c, F.col("k.match_key") == F.col("c.match_key")).where(
        (F.col("k.mask").bitwiseOR(F.col("c.mask")) == F.col("k.full"))
        & (F.col("k.athlete_id") != F.col("c.dst"))
    ).select(F.col("k.athlete_id").alias("src"), F.col("c.dst").alias("dst")).distinct()
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("person_ids"))
    return labels.join(sizes, "label").select(
        F.col("node").alias("athlete_id"), F.col("label").alias("person_id"), "person_ids")


def held_out_recall(rows: DataFrame, test_share: int = 5) -> tuple[IdentityModel, float, int]:
    """Learn ``m`` on most ids and measure recall on the rest.

    Ids are split by a hash of the id: one in ``test_share`` is held out. The
    held-out positives are the rows of held-out ids that differ from their
    id's first row; recall is the share of them the model accepts as the
    same person. Returns (model, recall, number of held-out pairs).
    """
    bucket = F.pmod(F.xxhash64("athlete_id"), F.lit(test_share))
    ids = rows.select("athlete_id").distinct()
    model = learn(rows, train_ids=ids.where(bucket != 0))
    held = _variant_levels(rows).where(bucket == 0)
    fields = [f for f, _ in FIELDS]
    counts = held.groupBy(*fields).count().collect()
    total = sum(r["count"] for r in counts)
    accepted = sum(r["count"] for r in counts if model.accepts(tuple(r[f] for f in fields)))
    return model, (accepted / total if total else 1.0), total


def link_quality(persons: DataFrame, labels: DataFrame, athletes: DataFrame) -> DataFrame:
    """Precision and recall of linked ids (``persons``) on reviewed pairs (``labels``) of loaded athletes, in one row."""
    pairs = labels.where(F.col("label").isin("same", "different"))
    for side in ("a", "b"):
        known = athletes.select(F.col("athlete_id").alias(f"athlete_id_{side}"))
        person = persons.select(F.col("athlete_id").alias(f"athlete_id_{side}"), F.col("person_id").alias(f"person_{side}"))
        pairs = pairs.join(known, f"athlete_id_{side}", "left_semi").join(person, f"athlete_id_{side}", "left")
    same, linked = F.col("label") == "same", F.coalesce(F.col("person_a") == F.col("person_b"), F.lit(False))
    counts = pairs.agg(F.count_if(same).alias("n_same"), F.count_if(~same).alias("n_different"),
                       F.count_if(same & linked).alias("n_same_linked"), F.count_if(~same & linked).alias("n_different_linked"))
    return counts.select("*", F.try_divide("n_same_linked", F.col("n_same_linked") + F.col("n_different_linked")).alias("precision"),
                         F.try_divide("n_same_linked", "n_same").alias("recall"))
