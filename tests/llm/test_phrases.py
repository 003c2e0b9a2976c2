"""Phrase mining against counting every phrase."""

import re
from collections import Counter, defaultdict

import numpy as np

from podium.llm import phrases
from podium.llm.phrases import mine_phrases


def brute_phrases(docs, min_count, longest=5, top=2000):
    found, words = defaultdict(Counter), Counter()
    for lang, text in docs:
        lower = re.sub("[A-Z]+", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            w = tuple(re.findall(r"[^\x20\x09]+", piece))
            words[lang or "und"] += len(w)
            for k in range(1, longest + 1):
                found[lang or "und"].update(w[i:i + k] for i in range(len(w) - k + 1))
    rows = []
    for lang, f in found.items():
        often, n, best = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}, words[lang], []
        covered = {p[i:j] for p, a in often.items() for i in range(len(p)) for j in range(i + 1, len(p) + 1) if j - i < len(p) and a >= f[p[i:j]]}
        for p, a in often.items():
            if p not in covered:
                score, _, l, r = min((1000 * a * n // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
                best.append((-score, -a, " ".join(p).encode(), l, r))
        rows += [(lang, i + 1, p.decode(), -a, l, r, n, -score) for i, (score, a, p, l, r) in enumerate(sorted(best)[:top])]
    return sorted(rows)


def made_up_texts(n, seed):
    """Invented texts over few words, with set phrases, repeated words and marks."""
    rng = np.random.default_rng(seed)
    vocabulary = ["der", "Haus", "la", "la", "été", "x", "New", "York", "1.5", "a\tb", "c\x00d", "e-f", "xx", "yy"]
    for i in range(n):
        words = [str(rng.choice(["new york times", "la la la la", "ab cd ef gh ij kl", *vocabulary])) for _ in range(rng.integers(0, 60))]
        yield ("xx", "yy", None)[rng.integers(3)], "".join(w + str(rng.choice([" ", " ", " ", "  ", ", ", "\n", "!", "\x0b"])) for w in words)


def test_same_as_counting_every_phrase(spark):
    docs = [*made_up_texts(300, 1), ("xx", None), ("xx", ""), ("zz", "only once"), ("yy", "la " * 3000)]
    rows = spark.createDataFrame(docs, "lang string, text string").repartition(7)
    want = brute_phrases(docs, 12)
    assert len(want) > 60 and any(len(r[2].split()) == 5 for r in want)
    assert sorted(map(tuple, mine_phrases(rows, 12).collect())) == want
    # So few places that phrases share them, other numbers of shards, and fewer phrases than there are.
    assert sorted(map(tuple, mine_phrases(rows, 12, shards=3, places=64).collect())) == want
    assert sorted(map(tuple, mine_phrases(rows, 12, top=5, shards=1).collect())) == brute_phrases(docs, 12, top=5)


def test_odd_documents(odd_docs, no_docs):
    assert {r.lang for r in mine_phrases(odd_docs, 1).collect()} == {"und"}
    assert mine_phrases(odd_docs).count() == 0
    assert mine_phrases(no_docs).count() == 0


def test_phrases_are_described_by_few_batches(spark):
    rows = spark.createDataFrame([("xx", "new york times la la")] * 400, "lang string, text string").repartition(100)
    texts = rows.mapInArrow(lambda parts: phrases._encode(parts, 4), phrases._ENCODED).checkpoint()
    levels = [r.level for r in texts.select("level").collect()]
    assert max(levels) > 0 and levels.count(max(levels)) < len(levels) / 5
    frequent = phrases.frequent_phrases(texts, 100, 5, 4, 1 << 12).checkpoint()
    found = phrases._described(frequent, texts, max(levels), 1 << 12, 5).collect()
    assert {r.word for r in found if r.size == 1} == {"new", "york", "times", "la"}
    assert len(found) == frequent.count() == 4 + 4 + 3 + 2 + 1
    # Once the highest level has described all of them, the other batches aren't asked.
    only = texts.where(texts.level == max(levels))
    assert sorted(found) == sorted(phrases._described(frequent, only, max(levels), 1 << 12, 5).collect())
