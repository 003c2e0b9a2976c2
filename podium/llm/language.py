"""Language identification by the nearest of several centroids per language.

A text becomes a vector of hashed byte n-grams, weighted by TF-IDF and scaled to
length one. Training splits the vectors of every language into a few clusters
(spherical k-means), since one language holds several kinds of text; a text gets
the language of the centroid with the highest cosine.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from podium.llm.words import LETTERS, batches

BINS = 4096
SAMPLE_PER_LANGUAGE = 1_000
CENTROIDS = 4
MIN_COSINE = 0.1
UNKNOWN = "und"

_TO_SPACE = np.where(LETTERS, np.arange(256), 32).astype(np.uint8).tobytes()


@dataclass(frozen=True)
class LanguageModel:
    """Centroids of unit length, one per row, with their languages, and the weight of each n-gram bin."""

    languages: np.ndarray
    centroids: np.ndarray
    weights: np.ndarray


def ngram_counts(texts: list[str | None]) -> np.ndarray:
    """Two- and three-byte sequences of each lower-cased text, counted in BINS hash bins.

    Everything but letters counts as a space, and sequences that hold two
    successive spaces don't count.
    """
    out = np.zeros((len(texts), BINS), np.float32)
    for i, text in enumerate(texts):
        data = np.frombuffer(f" {(text or '').lower()} ".encode("utf-8", "surrogatepass").translate(_TO_SPACE), np.uint8)
        for k in range(0, len(data), 1 << 20):
            b = data[k:k + (1 << 20) + 2].astype(np.uint32)
            two = b[:-1] * np.uint32(257) + b[1:]
            ok = two != 32 * 257 + 32
            three = (two[:-1] * np.uint32(263) + b[2:])[ok[:-1] & ok[1:]]
            for code in (two[ok], three * np.uint32(7) + np.uint32(3)):
                out[i] += np.bincount((code * np.uint32(2654435761)) >> np.uint32(20), minlength=BINS)
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-9)


def _vectors(counts: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return _unit(np.log1p(counts) * weights)


def _training_rows(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        counts = ngram_counts(part.column("text").to_pylist())
        yield pa.RecordBatch.from_arrays(
            [part.column("lang"), pa.array([np.log1p(c).astype(np.float16).tobytes() for c in counts], pa.binary())],
            names=["lang", "counts"])


def _clusters(x: np.ndarray, k: int, rounds: int = 12) -> np.ndarray:
    """Centroids of spherical k-means; each start is the vector farthest from the earlier ones.

    Clusters with under 3 percent of the vectors hold odd texts and are left out.
    """
    chosen = [_unit(x.mean(axis=0, keepdims=True))[0]]
    nearest = x @ chosen[0]
    for _ in range(min(k, len(x)) - 1):
        chosen.append(x[int(nearest.argmin())])
        nearest = np.maximum(nearest, x @ chosen[-1])
    centroids = np.array(chosen)
    for _ in range(rounds):
        own = (x @ centroids.T).argmax(axis=1)
        centroids = _unit(np.array([x[own == j].mean(axis=0) if (own == j).any() else c for j, c in enumerate(centroids)]))
    sizes = np.bincount(own, minlength=len(centroids))
    return centroids[sizes >= min(0.03 * len(x), sizes.max())]


def train_language_model(docs: DataFrame, sample: int = SAMPLE_PER_LANGUAGE, centroids: int = CENTROIDS) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without language or text are left out.

    About ``sample`` documents of each language are used, picked by a hash of
    their ids; n-gram weights come from the same sample.
    """
    rows = docs.where("lang is not null and text is not null").select("doc_id", "text", "lang")
    sizes = rows.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000))
    chosen = rows.join(sizes, "lang").where(place * F.col("n") < F.lit(sample * 1_000_000))
    found = chosen.select("lang", "text").mapInArrow(_training_rows, "lang string, counts binary").toPandas()
    if found.empty:
        return LanguageModel(np.array([], object), np.zeros((0, BINS), np.float32), np.ones(BINS, np.float32))
    x = np.stack([np.frombuffer(c, np.float16) for c in found.pop("counts")]).astype(np.float32)
    weights = np.log((1 + len(x)) / (1 + (x > 0).sum(axis=0))).astype(np.float32) + np.float32(0.1)
    x = _unit(x * weights)
    groups = {lang: _clusters(x[index], centroids) for lang, index in sorted(found.groupby("lang").indices.items())}
    return LanguageModel(np.repeat(list(groups), [len(c) for c in groups.values()]),
                         np.concatenate(list(groups.values())).astype(np.float32), weights)


def _has_letter(text: str | None) -> bool:
    return text is not None and any(map(str.isalpha, text))


def _identify(parts: Iterator[pa.RecordBatch], model: LanguageModel, min_cosine: float) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        texts = part.column("text").to_pylist()
        languages, scores = np.full(len(texts), UNKNOWN, object), np.zeros(len(texts))
        known = np.array([_has_letter(t) for t in texts], bool) & (len(model.languages) > 0)
        if known.any():
            cosine = _vectors(ngram_counts(texts), model.weights) @ model.centroids.T
            languages[known] = model.languages[cosine.argmax(axis=1)][known]
            scores[known] = np.clip(cosine.max(axis=1), 0, 1)[known]
        yield pa.RecordBatch.from_arrays(
            [part.column("doc_id").cast(pa.int64()), pa.array(languages, pa.string()), pa.array(scores),
             pa.array(scores < min_cosine)], names=["doc_id", "lang_pred", "score", "rejected"])


def identify_language(docs: DataFrame, model: LanguageModel, min_cosine: float = MIN_COSINE) -> DataFrame:
    """The language of every whole text of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, lang_pred, score (cosine with the nearest centroid, 0 to 1)
    and rejected, true where even the nearest centroid is farther than
    ``min_cosine`` allows, so that the language is probably none of those
    learned. A text that is null or has no letter gets ``und``, score 0.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_identify, model=model, min_cosine=min_cosine),
        "doc_id long, lang_pred string, score double, rejected boolean")
