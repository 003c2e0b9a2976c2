"""Quality rules: fixed limits on document statistics, then boosted trees trained on labelled documents."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.boosting import Trees, fit
from podium.llm.words import LETTERS, batches, hash_spans, mix, split_words, windows

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
LABELLED = 20_000
LEXICON = 1_000

_SYMBOL = np.zeros(256, bool)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = True
_UPPER = np.zeros(256, bool)
_UPPER[ord("A"):ord("Z") + 1] = True
_DIGIT = np.zeros(256, bool)
_DIGIT[ord("0"):ord("9") + 1] = True
_MARK = np.zeros(256, bool)
_MARK[33:48] = _MARK[58:65] = _MARK[91:97] = _MARK[123:127] = True
_FIRST_BYTE = np.ones(256, bool)
_FIRST_BYTE[0x80:0xC0] = False

#: The features of the trees, and which of them may only make a rejection more likely.
FEATURES = {
    "words": 0, "chars_per_word": 0, "words_per_line": 0, "distinct_words": 0, "symbols": 1, "capitals": 0, "digits": 0,
    "marks": 0, "repeated_lines": 1, "repeated_words": 1, "flagged_words": 1, "flagged_share": 1,
}


@dataclass(frozen=True)
class QualityModel:
    """Boosted trees over the features, and the hashes of words that mark rejected documents, sorted."""

    trees: Trees
    flagged: np.ndarray


def _per_text(flags: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(flags, dtype=np.int64)))
    return np.diff(total[offsets])


def statistics(texts: list[str | None]) -> dict[str, np.ndarray]:
    """Counts for each text, whole texts always; a missing text counts as empty."""
    w = split_words(texts, lower=False)
    count, owner = np.diff(w.bounds), np.repeat(np.arange(len(texts)), np.diff(w.bounds))
    salt = mix(np.arange(1, len(texts) + 1, dtype=np.uint64))
    first = _FIRST_BYTE[w.data]
    space = np.isin(w.data, np.frombuffer(b" \t\n\v\f\r", np.uint8))
    out = {
        "n_words": count,
        "word_chars": _per_text(first & ~space, w.offsets),
        "n_symbols": _per_text(_SYMBOL[w.data], w.offsets),
        "capitals": _per_text(_UPPER[w.data], w.offsets),
        "digits": _per_text(_DIGIT[w.data], w.offsets),
        "marks": _per_text(_MARK[w.data], w.offsets),
        "distinct_words": np.bincount(owner[np.unique(w.hashes + salt[owner], return_index=True)[1]], minlength=len(texts)),
    }
    ends = np.flatnonzero(w.data == 10)
    starts = np.concatenate(([0], ends[:-1] + 1))
    filled = np.searchsorted(w.start, ends) > np.searchsorted(w.start, starts)
    starts, ends = starts[filled], ends[filled]
    line_owner = np.searchsorted(w.offsets, starts, side="right") - 1
    unique = np.unique(hash_spans(w.data, starts, ends) + salt[line_owner], return_index=True)[1]
    out["n_lines"] = np.bincount(line_owner, minlength=len(texts))
    out["n_dup_lines"] = out["n_lines"] - np.bincount(line_owner[unique], minlength=len(texts))
    out["n_repeat_words"] = _repeated_words(w.hashes, owner, salt, len(texts))
    return out


def _repeated_words(hashes: np.ndarray, owner: np.ndarray, salt: np.ndarray, n: int) -> np.ndarray:
    """Words inside any run of REPEAT_WINDOW words that its text holds at least twice."""
    at = np.flatnonzero(owner[REPEAT_WINDOW - 1:] == owner[:max(0, len(owner) - REPEAT_WINDOW + 1)])
    key = windows(hashes, REPEAT_WINDOW)[at] + salt[owner[at]]
    _, index, times = np.unique(key, return_inverse=True, return_counts=True)
    twice = at[times[index] > 1]
    cover = np.zeros(len(owner) + 1, np.int64)
    np.add.at(cover, twice, 1)
    np.add.at(cover, twice + REPEAT_WINDOW, -1)
    return np.bincount(owner[np.cumsum(cover)[:-1] > 0], minlength=n)


def _flagged(texts: list[str | None], flagged: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    w = split_words(texts, inside=LETTERS)
    total = np.diff(w.bounds)
    if not len(flagged):
        return np.zeros(len(texts)), total
    at = np.minimum(np.searchsorted(flagged, w.hashes), len(flagged) - 1)
    hit = np.concatenate(([0], np.cumsum(flagged[at] == w.hashes)))
    return np.diff(hit[w.bounds]), total


def features(texts: list[str | None], s: dict[str, np.ndarray], flagged: np.ndarray) -> np.ndarray:
    """The columns of FEATURES for each text."""
    words, chars = np.maximum(s["n_words"], 1), np.maximum(s["word_chars"], 1)
    bad, letters = _flagged(texts, flagged)
    return np.stack([
        s["n_words"], s["word_chars"] / words, s["n_words"] / np.maximum(s["n_lines"], 1), s["distinct_words"] / words,
        s["n_symbols"] / words, s["capitals"] / chars, s["digits"] / chars, s["marks"] / words,
        s["n_dup_lines"] / np.maximum(s["n_lines"], 1), s["n_repeat_words"] / words, bad, bad / np.maximum(letters, 1),
    ], axis=1).astype(float)


def _word_labels(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        w = split_words(part.column("text").to_pylist(), inside=LETTERS)
        bad = part.column("bad").to_numpy(zero_copy_only=False)
        each = [np.unique(w.hashes[a:b]) for a, b in zip(w.bounds[:-1], w.bounds[1:])]
        yield pa.RecordBatch.from_arrays([
            pa.array(np.concatenate(each).view(np.int64)), pa.array(np.repeat(bad, [len(x) for x in each]), pa.int32())],
            names=["word", "bad"])


def _training_rows(parts: Iterator[pa.RecordBatch], flagged: np.ndarray) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        texts = part.column("text").to_pylist()
        x = features(texts, statistics(texts), flagged)
        yield pa.RecordBatch.from_arrays([pa.array(x.tolist(), pa.list_(pa.float64())), part.column("bad")], names=["x", "bad"])


def train_quality_model(docs: DataFrame, labels: DataFrame, sample: int = LABELLED, rounds: int = 60) -> QualityModel:
    """Learn which documents to reject from labels (doc_id, quality, toxic): quality 0 or toxic 1.

    At most ``sample`` labelled documents are used, those whose ids hash lowest.
    One half of them gives the words that stand almost only in rejected
    documents, the other half trains the trees, so that the trees see how well
    those words do on documents they were not taken from. Of the words, the LEXICON
    most frequent ones are kept. Without labels of both kinds the model keeps everything.
    """
    marked = (labels.where("doc_id is not null and (quality is not null or toxic is not null)")
              .select("doc_id", F.expr("int(coalesce(quality = 0, false) or coalesce(toxic = 1, false))").alias("bad"),
                      F.xxhash64("doc_id").alias("place")))
    chosen = marked.groupBy("doc_id", "place").agg(F.max("bad").alias("bad")).orderBy("place", "doc_id").limit(sample)
    rows = (docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
            .select("text", "bad", F.expr("pmod(place, 2)").alias("half")).checkpoint())
    n_bad = rows.where("half = 0 and bad = 1").count()
    least = max(5, n_bad // 100)
    words = (rows.where("half = 0").mapInArrow(_word_labels, "word long, bad int").groupBy("word")
             .agg(F.count("*").alias("n"), F.sum("bad").alias("n_bad")).where(f"n_bad >= {least} and n_bad >= 0.9 * n")
             .orderBy(F.desc("n_bad"), "word").limit(LEXICON).select("word").toPandas())
    flagged = np.sort(words["word"].to_numpy(np.int64).view(np.uint64))
    found = rows.where("half = 1").mapInArrow(partial(_training_rows, flagged=flagged), "x array<double>, bad int").toPandas()
    if found["bad"].nunique() < 2:
        return QualityModel(Trees(np.zeros((0, 0), int), np.zeros((0, 0)), np.zeros((0, 1)), -20.0), flagged)
    x = np.array(found["x"].tolist())
    return QualityModel(fit(x, found["bad"].to_numpy(float), tuple(FEATURES.values()), rounds), flagged)


_RESULT = ("doc_id long, n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
           "base_failed boolean, kept boolean, reject_probability double")


def _judge(parts: Iterator[pa.RecordBatch], model: QualityModel, cut: float) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        texts = part.column("text").to_pylist()
        s = statistics(texts)
        failed = (s["n_words"] < MIN_WORDS) | (100 * s["n_repeat_words"] > MAX_REPEAT_PERCENT * s["n_words"])
        p = model.trees.probability(features(texts, s, model.flagged))
        counts = [pa.array(s[k], pa.int64()) for k in ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), *counts, pa.array(failed), pa.array(~failed & (p < cut)), pa.array(p)],
            names=[c.split()[0] for c in _RESULT.split(", ")])


def quality_rules(docs: DataFrame, model: QualityModel, cut: float = 0.5) -> DataFrame:
    """Statistics and verdict for every row of ``docs`` (doc_id, text; other columns are not read).

    ``base_failed`` is true below MIN_WORDS words or if more than
    MAX_REPEAT_PERCENT percent of the words lie in runs of eight words that the
    text repeats. ``kept`` is false for those, and where the trees give a
    rejection a probability of at least ``cut``. A null or empty text has no
    words and fails; repeated rows each get the same verdict.
    """
    return docs.select("doc_id", "text").mapInArrow(partial(_judge, model=model, cut=cut), _RESULT)


def _keep(parts: Iterator[pa.RecordBatch], model: QualityModel, cut: float) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        verdicts = next(_judge(iter([part.select(["doc_id", "text"])]), model, cut))
        yield part.filter(verdicts.column("kept"))


def keep_good_documents(docs: DataFrame, model: QualityModel, cut: float = 0.5) -> DataFrame:
    """The rows of ``docs`` that quality_rules keeps, with all their columns."""
    return docs.mapInArrow(partial(_keep, model=model, cut=cut), docs.schema)
