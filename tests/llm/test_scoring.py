"""Language identification, quality rules and language models on small made-up corpora."""

import math
import re
from collections import Counter

import numpy as np
import pytest

from podium.llm import language_model
from podium.llm.boosting import fit
from podium.llm.language import identify_language, train_language_model
from podium.llm.language_model import CorpusModel, score_documents
from podium.llm.prediction import ByteModel, HashIndex
from podium.llm.quality import keep_good_documents, quality_rules, statistics, train_quality_model

PARTS = {"aa": ["ka", "lo", "mi", "tak"], "bb": ["schr", "ung", "eit", "ver"]}


def made_up_docs(n=120, seed=1):
    rng = np.random.default_rng(seed)
    rows = []
    for i in range(n):
        lang = ("aa", "bb")[i % 2]
        text = " ".join("".join(rng.choice(PARTS[lang], 3)) for _ in range(rng.integers(30, 80)))
        if i % 5 == 0:
            text = text.replace(" ", "$$ ")
        rows.append((i, text, lang))
    return rows


@pytest.fixture(scope="module")
def docs(spark):
    return spark.createDataFrame(made_up_docs(), "doc_id long, text string, lang string").cache()


def test_held_out_languages(spark, docs, odd_docs, no_docs):
    model = train_language_model(docs.where("doc_id < 80"))
    got = identify_language(docs, model).join(docs.where("doc_id >= 80"), "doc_id").collect()
    assert len(got) == 40 and all(r.lang == r.lang_pred and 0 <= r.score <= 1 for r in got)
    odd = identify_language(odd_docs, model).collect()
    assert len(odd) == 10 and all(r.lang_pred == "und" and r.score == 0 for r in odd if r.doc_id in (1, 2, 3))
    assert identify_language(no_docs, model).count() == 0
    assert {r.lang_pred for r in identify_language(docs, train_language_model(no_docs)).collect()} == {"und"}


def brute_statistics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    seen, repeated = set(), 0
    for line in (text or "").split("\n"):
        if re.search(r"[^\x20\x09-\x0D]", line):
            repeated += line in seen
            seen.add(line)
    runs = Counter(tuple(words[i:i + 8]) for i in range(len(words) - 7))
    inside = {j for i in range(len(words) - 7) if runs[tuple(words[i:i + 8])] > 1 for j in range(i, i + 8)}
    return [len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), repeated, len(inside)]


def test_batches_of_few_words():
    for n in range(10):
        for text in ("ab " * n, " ".join(map(str, range(n)))):
            s = statistics([text])
            assert [int(s[k][0]) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")] == brute_statistics(text)


def test_statistics_match_brute_force():
    texts = [None, "", "a b\na b\n \n \na b ", "x y z " * 9, "é ü #|\x0b<a>\n\n", "one two three four five six seven eight nine " * 2 + "end"]
    got = statistics(texts)
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    assert [[int(got[c][i]) for c in names] for i in range(len(texts))] == [brute_statistics(t) for t in texts]


def test_quality_verdicts(spark, docs, odd_docs, no_docs):
    labels = docs.selectExpr("doc_id", "int(doc_id % 5 <> 0) as quality", "0 as toxic")
    model = train_quality_model(docs, labels)
    assert all(r.kept == (r.doc_id % 5 != 0) for r in quality_rules(docs, model).collect())
    assert keep_good_documents(docs, model).count() == 96
    odd = quality_rules(odd_docs, model).collect()
    assert len(odd) == 10 and all(r.base_failed and not r.kept for r in odd if r.n_words < 20)
    assert quality_rules(no_docs, train_quality_model(no_docs, labels)).count() == 0


def test_trees_keep_to_their_constraints():
    rng = np.random.default_rng(2)
    x = rng.random((800, 2))
    y = ((x[:, 0] + 0.5 * np.sin(9 * x[:, 0]) + x[:, 1]) > 1).astype(float)
    trees = fit(x, y, (1, 0))
    grid = np.linspace(0, 1, 50)
    for other in (0.1, 0.5, 0.9):
        p = trees.probability(np.stack([grid, np.full(50, other)], axis=1))
        assert (np.diff(p) >= -1e-12).all()
    rising = (x.sum(axis=1) > 1).astype(float)
    assert ((fit(x, rising, (1, 0)).probability(x) > 0.5) == rising).mean() > 0.95


def matching_prediction(text, counts, order):
    """Escape and exclusion spelled out byte by byte."""
    data, total = b"\n" * order + text, 0.0
    for i in range(order, len(data)):
        ruled_out = set()
        for k in range(order, -1, -1):
            seen = {g[-1]: n for g, n in counts[k].items() if g[:-1] == data[i - k:i] and g[-1] not in ruled_out}
            if not seen:
                continue
            size = sum(seen.values())
            if data[i] in seen:
                total += math.log10((seen[data[i]] - 0.5) / size)
                break
            total += math.log10(len(seen) / 2 / size)
            ruled_out |= set(seen)
        else:
            total -= math.log10(256 - len(ruled_out))
    return total


def test_byte_model_matches_definition():
    order = 3
    counts = [Counter() for _ in range(order + 1)]
    for text in (b"abracadabra abra\n", b"the cat sat on the mat\n", b"abba cab\n"):
        data = b"\n" * order + text
        for i in range(order, len(data)):
            for k in range(order + 1):
                counts[k][data[i - k:i + 1]] += 1
    model = ByteModel(lambda k: (np.array([int.from_bytes(g, "big") for g in counts[k]], np.uint64),
                                 np.array(list(counts[k].values()))), order)
    texts = [b"abra\n", b"the mat zat\n", b"\n", b"xyz\xff cab\n"]
    data = np.frombuffer(b"".join(b"\n" * order + t for t in texts), np.uint8)
    offsets = np.cumsum([0] + [len(t) + order for t in texts])
    assert model.score(data, offsets) == pytest.approx([matching_prediction(t, counts, order) for t in texts])


def test_hash_index():
    keys = np.unique(np.random.default_rng(1).integers(0, 1 << 60, 5000, dtype=np.uint64))
    index = HashIndex(keys[::2])
    assert (index.find(keys)[::2] == np.arange(len(keys[::2]))).all() and (index.find(keys)[1::2] == -1).all()


def test_document_scores(spark, docs, odd_docs, no_docs):
    train = docs.where("doc_id < 80")
    model = CorpusModel(train)
    counts = Counter(w for r in train.collect() for w in [*r.text.split(), None])
    size, kinds = sum(counts.values()), len(counts)
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in score_documents(docs, model).collect():
        c = [counts[w] for w in [*texts[r.doc_id].split(), None]]
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(c), sum(x > 0 for x in c), size)
        assert r.base_score == pytest.approx(sum(math.log10((x + 0.1) / (size + 0.1 * (kinds + 1))) for x in c))
        assert r.score < 0
    odd = score_documents(odd_docs, model).collect()
    assert len(odd) == 10 and all(r.n_tokens == 1 for r in odd if r.doc_id in (1, 2, 3))
    assert score_documents(no_docs, model).count() == 0
    assert score_documents(docs, CorpusModel(no_docs)).count() == 120


@pytest.mark.parametrize("share", [1, 300, 1 << 21])
def test_rare_contexts_count(spark, docs, monkeypatch, share):
    monkeypatch.setattr(language_model, "TRIE_SHARE", share)
    train = docs.where("doc_id < 12")
    counts = [Counter() for _ in range(6)]
    for r in train.collect():
        data = b"\n" * 5 + r.text.encode() + b"\n"
        for i in range(5, len(data)):
            for k in range(6):
                counts[k][data[i - k:i + 1]] += 1
    some = docs.where("doc_id in (3, 90, 91)").union(spark.createDataFrame([(200, "zat kalo é", "aa")], docs.schema))
    texts = {r.doc_id: r.text for r in some.collect()}
    got = {r.doc_id: r.score for r in score_documents(some, CorpusModel(train)).collect()}
    assert got == pytest.approx({i: matching_prediction(t.encode() + b"\n", counts, 5) for i, t in texts.items()})
