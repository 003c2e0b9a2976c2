"""Near-duplicates and repeated passages against brute force over small made-up texts."""

import numpy as np
import pytest
from podium.llm.components import components
from podium.llm.near_duplicates import near_duplicates


def shingles(text):
    w = (text or "").split()
    return {tuple(w)} - {()} if len(w) < 5 else {tuple(w[i:i + 5]) for i in range(len(w) - 4)}


def made_up_texts(seed=3):
    rng = np.random.default_rng(seed)
    texts = []
    for _ in range(25):
        base = [f"w{x}" for x in rng.integers(0, 4000, rng.integers(3, 120))]
        for _ in range(rng.integers(1, 8)):
            copy = list(base)
            for _ in range(rng.integers(0, 4)):
                copy[rng.integers(len(copy))] = f"e{rng.integers(10**6)}"
            texts.append(" ".join(copy))
    return [texts[i] for i in rng.permutation(len(texts))]


def test_groups_match_brute_force(spark):
    texts = made_up_texts()
    sets, root = [shingles(t) for t in texts], list(range(len(texts)))
    changed = True
    while changed:
        changed = False
        for i in range(len(texts)):
            for j in range(i):
                if 100 * len(sets[i] & sets[j]) >= 75 * len(sets[i] | sets[j]) and root[i] != root[j]:
                    root[i] = root[j] = min(root[i], root[j])
                    changed = True
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r.doc_id: r for r in near_duplicates(docs).collect()}
    assert {i: r.component_id for i, r in got.items()} == dict(enumerate(root))
    assert all(r.n_shingles == len(sets[i]) and r.kept == (i == root[i]) for i, r in got.items())


def test_one_text_with_thousands_of_variants(spark):
    """Every variant is linked with the text, but not with the other variants; a second group has lost its text and has few links."""
    rng = np.random.default_rng(9)
    texts = []
    for prefix, edits in (("a", 2), ("b", 3)):
        base = [f"{prefix}{i}" for i in range(104)]
        group = [] if prefix == "b" else [base]
        for _ in range(2000 if prefix == "a" else 300):
            copy = list(base)
            for at in rng.choice(np.arange(2, 20), edits, replace=False) * 5:
                copy[at] = f"e{rng.integers(10**9)}"
            group.append(copy)
        texts += group
    order = rng.permutation(len(texts))
    docs = spark.createDataFrame([(int(i), " ".join(texts[k])) for i, k in enumerate(order)], "doc_id long, text string").repartition(6)
    got = {int(order[r.doc_id]): r.component_id for r in near_duplicates(docs).collect()}
    assert {got[k] for k in range(2001)} == {min(i for i, k in enumerate(order) if k <= 2000)}
    lost = {k: shingles(" ".join(texts[k])) for k in range(2001, len(texts))}
    root = {k: k for k in lost}

    def find(k):
        while root[k] != k:
            k = root[k]
        return k

    for k, x in lost.items():
        for m, y in lost.items():
            if m < k and 100 * len(x & y) >= 75 * len(x | y):
                root[find(k)] = find(m)
    groups = {}
    for k in lost:
        groups.setdefault(find(k), []).append(k)
    assert len(groups) > 1
    place = {int(k): i for i, k in enumerate(order)}
    assert all({got[k] for k in group} == {min(place[k] for k in group)} for group in groups.values())


def test_odd_rows_stay_whole(odd_docs, no_docs):
    got = sorted((str(r.doc_id), r.n_shingles, r.component_id, r.kept) for r in near_duplicates(odd_docs).collect())
    assert len(got) == 10
    assert ("1", 0, 1, True) in got and ("5", 1, 4, False) in got and got.count(("4", 1, 4, True)) == 2
    assert near_duplicates(no_docs).count() == 0


@pytest.mark.parametrize("task_links", [0, 10**6])
def test_components_of_chains_and_stars(spark, task_links):
    chain = [(i, i + 1) for i in range(300)]
    star = [(1000, 1000 + i) for i in range(1, 300)]
    found = components(spark.createDataFrame(chain + star + [(5, 5)], "u long, v long").repartition(7), task_links)
    assert {r.node: r.root for r in found.collect()} == {i: 0 for i in range(1, 301)} | {1000 + i: 1000 for i in range(1, 300)}
