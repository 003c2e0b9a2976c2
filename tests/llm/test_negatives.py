"""Hard negatives against scoring all pairs."""

import math

import numpy as np
from pyspark.sql import functions as F

from podium.llm import negatives
from podium.llm.negatives import best_cells, mine_negatives, scores

ROWS = "vec_id long, label int, embedding array<float>, rank int, score string"


def brute_negatives(rows, is_anchor, low=80, high=100):
    usable = {i: (label, [math.floor(256 * float(v)) for v in x]) for i, label, x in rows
              if label is not None and x is not None and all(v is not None and math.isfinite(v) for v in x)}
    found = []
    for i in filter(is_anchor, usable):
        label, x = usable[i]
        best = sorted((-sum(a * b for a, b in zip(x, y)), j, other == label) for j, (other, y) in usable.items() if j != i)
        for p, j, _ in [b for b in best if b[2]][:5]:
            fitting = [b for b in best if not b[2] and low * -p <= 100 * -b[0] <= high * -p]
            found += [(i, j, k + 1, n, -p, -s) for k, (s, n, _) in enumerate(fitting[:5])]
    return sorted(found)


def test_same_as_scoring_all_pairs(spark, monkeypatch):
    rng = np.random.default_rng(5)
    centres = rng.normal(size=(6, 12)) / 5
    rows = [(i, int(rng.integers(4)), (centres[rng.integers(6)] + rng.normal(size=12) / 15).astype(np.float32).tolist()) for i in range(1500)]
    # Made-up odd rows: copies, missing and infinite values, an empty, a short and a huge vector.
    rows += [(i, i % 3, rows[3][2]) for i in range(2000, 2400)]
    rows += [(2500, None, rows[1][2]), (2510, 1, None), (2520, 1, [None] * 12), (2530, 1, [math.inf] * 12), (2540, 1, [math.nan] * 12), (2550, 2, []),
             (2560, 3, [0.5]), (2570, 3, [30_000.0] * 12)]
    data = spark.createDataFrame([(*r, 1, "x") for r in rows] + [(*rows[0], 1, "x")] * 3, ROWS).repartition(5)
    want = brute_negatives(rows, lambda i: i % 10 == 0)
    assert len(want) > 1000
    assert sorted(map(tuple, mine_negatives(data, F.col("vec_id") % 10 == 0).collect())) == want
    # Many small cells, the largest cut into several blocks.
    monkeypatch.setattr(negatives, "CELL", 20)
    monkeypatch.setattr(negatives, "BLOCK", 100)
    assert sorted(map(tuple, mine_negatives(data, F.col("vec_id") % 10 == 0).collect())) == want


def test_few_rows(spark):
    few = [(1, 1, [1.0, 0.0]), (2, 1, [1.0, 0.1]), (3, 2, [0.9, 0.0])]
    data = spark.createDataFrame([(*r, 1, "x") for r in few], ROWS)
    assert sorted(map(tuple, mine_negatives(data, F.lit(True)).collect())) == brute_negatives(few, lambda i: True)
    assert mine_negatives(data.where("vec_id > 3"), F.lit(True)).count() == 0


def test_cells_come_by_falling_bound():
    rng = np.random.default_rng(6)
    a, b = rng.integers(0, 9, 7).astype(float), rng.normal(size=5)
    cells = list(best_cells(a, b))
    assert sorted((i, j) for _, i, j in cells) == [(i, j) for i in range(7) for j in range(5)]
    assert [c[0] for c in cells] == sorted((x + y for x in a for y in b), reverse=True)


def test_large_components_stay_exact():
    a = np.full((1, 8), negatives.LARGEST, np.float32)
    b = a.copy()
    b[0, 0] -= 1
    assert scores(a, b)[0, 0] == negatives.LARGEST * (8 * negatives.LARGEST - 1)
