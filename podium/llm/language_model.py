"""Scoring documents with language models learned from the corpus itself.

Two scores for each text: a smoothed word-frequency score as the plain base, and
prediction by partial matching over the bytes of the same words. Both use every
count of the corpus: tasks hold the common ones, and what is rarer goes to where
its counts are.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from podium.llm.prediction import ORDER, PAD, ByteModel, HashIndex, context_codes, low_bytes
from podium.llm.words import Words, batches, split_words
from podium.session import ensure_checkpoint_dir, scratch_path

#: A context and its next byte are sent to every task if they make up at least one in so many of all bytes read.
TRIE_SHARE = 1 << 21
#: Words that make up at least one in so many of all words are sent to every task; there can't be more of them than that.
COMMON_SHARE = 1 << 18
#: Parts of the byte counts, dealt by the last two bytes of the context.
BUCKETS = 251

_BYTE, _WORD = 0, 1


def _stream(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each text's words with one space between them and a newline at the end, after ORDER newlines as padding."""
    count = len(w.bounds) - 1
    sizes = w.end - w.start + 1
    owner = np.repeat(np.arange(count), np.diff(w.bounds))
    length = np.bincount(owner, sizes, count).astype(np.int64) + (np.diff(w.bounds) == 0) + ORDER
    offsets = np.concatenate(([0], np.cumsum(length)))
    out = np.full(offsets[-1], PAD, np.uint8)
    if len(sizes):
        before = np.cumsum(sizes) - sizes
        to = offsets[owner] + ORDER + before - before[w.bounds[owner]]
        shift = np.repeat(to - w.start, sizes - 1)
        from_ = np.arange(sizes.sum() - len(sizes)) + np.repeat(w.start - (before - np.arange(len(sizes))), sizes - 1)
        out[from_ + shift] = w.data[from_]
        inner = np.ones(len(sizes), bool)
        inner[w.bounds[1:][np.diff(w.bounds) > 0] - 1] = False
        out[(to + sizes - 1)[inner]] = 32
    return out, offsets


def _codes(w: Words) -> tuple[np.ndarray, np.ndarray]:
    """Each byte with the ORDER bytes before it, as one integer, and the text it belongs to."""
    data, offsets = _stream(w)
    owner = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
    real = np.arange(len(data)) - offsets[owner] >= ORDER
    return context_codes(data)[real[ORDER:]], owner[real]


def _bucket(context):
    """Bucket of a context, for arrays and columns; all contexts that end in the same two bytes share one."""
    return context % (1 << 16) % BUCKETS


def _count(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Counts of words, and of bytes with the ORDER bytes before them."""
    for part in batches(parts, 1024):
        w = split_words(part.column("text").to_pylist())
        for kind, values in ((_BYTE, _codes(w)[0]), (_WORD, w.hashes)):
            keys, n = np.unique(values, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.full(len(keys), kind, np.int32)), pa.array(keys.view(np.int64)), pa.array(n.astype(np.int64))],
                names=["kind", "key", "n"])


class CorpusModel:
    """What the training texts say about words and bytes; ``words`` is a table of (word, c)."""

    def __init__(self, docs: DataFrame):
        ensure_checkpoint_dir(docs.sparkSession)
        counts = (docs.select("text").mapInArrow(_count, "kind int, key long, n long").groupBy("kind", "key")
                  .agg(F.sum("n").alias("n")).checkpoint())
        self.words = counts.where(F.col("kind") == _WORD).select(F.col("key").alias("word"), F.col("n").alias("c"))
        found = self.words.agg(F.count("*"), F.coalesce(F.sum("c"), F.lit(0))).first()
        self.texts = docs.count()
        self.tokens = found[1] + self.texts
        self.kinds = found[0] + (self.texts > 0)
        self.common = self.words.where(F.col("c") * COMMON_SHARE >= self.tokens).toPandas()
        self.bytes = counts.where(F.col("kind") == _BYTE).select("key", "n", F.shiftright("key", 8).alias("context"))
        total = self.bytes.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
        seen = self.bytes.groupBy("context").agg(F.sum("n").alias("seen")).where(F.col("seen") * TRIE_SHARE >= total)
        self.common_bytes = (self.bytes.where(F.col("n") * TRIE_SHARE >= total).join(seen, "context")
                             .select("key", (F.log10(F.col("n") - 0.5) - F.log10("seen")).alias("value")).toPandas())
        pairs = self.bytes.groupBy((F.col("key") % (1 << 16)).alias("code")).agg(F.sum("n").alias("n")).toPandas()
        self.byte_pairs = pairs["code"].to_numpy(np.int64).astype(np.uint64), pairs["n"].to_numpy(np.int64)


def log10_share(c: Column, model: CorpusModel) -> Column:
    """Smoothed log10 probability of a word seen ``c`` times in training."""
    return F.log10((c + 0.1) / F.lit(model.tokens + 0.1 * (model.kinds + 1)))


_ROWS = "doc_id long, row long, word long, n int, n_words long, common_score double, common_words long, score double, bucket int, codes binary"


def _score(parts: Iterator[pa.RecordBatch], shared: Broadcast, base: float) -> Iterator[pa.RecordBatch]:
    """One row for each text, one for each of its rarer words, with how often it occurs, and one for each bucket of rarer bytes.

    The last hold the bytes of many texts: each with its context in the low 48
    bits, and above them how far its text is from ``row``.
    """
    words, c, known, values = shared.value
    for part in batches(parts):
        w = split_words(part.column("text").to_pylist())
        n, rows = part.num_rows, part.column("row").to_numpy()
        owner = np.repeat(np.arange(n), np.diff(w.bounds))
        at = words.find(w.hashes)
        common = at >= 0
        value = np.log10((c[at[common]] + 0.1) / base)
        each = np.rec.fromarrays([owner[~common], w.hashes[~common]])
        rare, times = np.unique(each, return_counts=True)
        codes, text = _codes(w)
        at = known.find(codes)
        common_bytes = np.bincount(text[at >= 0], values[at[at >= 0]], n).astype(float)
        codes, text = codes[at < 0], text[at < 0]
        bucket = _bucket(codes >> np.uint64(8)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        buckets, first = np.unique(bucket[order], return_index=True)
        packed = (codes | (rows[text] - rows[0]).astype(np.uint64) << np.uint64(48))[order]
        m, b = len(rare), len(buckets)
        yield pa.RecordBatch.from_arrays([
            pa.concat_arrays([part.column("doc_id").cast(pa.int64()), pa.nulls(m + b, pa.int64())]),
            pa.array(np.concatenate((rows, rows[rare.f0], np.full(b, rows[0])))),
            pa.array(np.concatenate((rows, rare.f1.view(np.int64), np.zeros(b, np.int64)))),
            pa.array(np.concatenate((np.zeros(n, np.int32), times.astype(np.int32), np.zeros(b, np.int32)))),
            pa.concat_arrays([pa.array(np.diff(w.bounds)), pa.nulls(m + b, pa.int64())]),
            pa.concat_arrays([pa.array(np.bincount(owner[common], value, n).astype(float)), pa.nulls(m + b, pa.float64())]),
            pa.concat_arrays([pa.array(np.bincount(owner[common], minlength=n)), pa.nulls(m + b, pa.int64())]),
            pa.concat_arrays([pa.array(common_bytes), pa.nulls(m + b, pa.float64())]),
            pa.concat_arrays([pa.nulls(n + m, pa.int32()), pa.array(buckets)]),
            pa.concat_arrays([pa.nulls(n + m, pa.binary()),
                              pa.array([packed[i:j].tobytes() for i, j in pairwise([*first, len(packed)])], pa.binary())]),
        ], names=[x.split()[0] for x in _ROWS.split(", ")])


def _bucket_model(known: list[tuple[np.ndarray, np.ndarray]], pairs: tuple[np.ndarray, np.ndarray]) -> ByteModel:
    """The model of one bucket: contexts of two and more bytes from its own counts, shorter ones from ``pairs`` of bytes."""
    own = tuple(np.concatenate(x) for x in zip(*known)) if known else (np.zeros(0, np.uint64), np.zeros(0, np.int64))

    def counts(k: int) -> tuple[np.ndarray, np.ndarray]:
        codes, n = own if k > 1 else pairs
        codes, place = np.unique(low_bytes(codes, k + 1), return_inverse=True)
        return codes, np.bincount(place, n, len(codes))

    return ByteModel(counts)


def _score_rare_bytes(parts: Iterator[pa.RecordBatch], shared: Broadcast) -> Iterator[pa.RecordBatch]:
    """Log10 probability of the rarer bytes, summed by text; rows come by bucket, its counts before the bytes to score."""
    bucket, known, model = None, [], None
    for part in parts:
        if not part.num_rows:
            continue
        buckets = part.column("bucket").to_numpy()
        asked = part.column("row").is_valid().to_numpy(zero_copy_only=False)
        for i, j in pairwise([0, *(np.flatnonzero(np.diff(2 * buckets + asked)) + 1), part.num_rows]):
            if buckets[i] != bucket:
                bucket, known, model = buckets[i], [], None
            rows = part.slice(i, j - i)
            if not asked[i]:
                known.append((rows.column("key").to_numpy().astype(np.uint64), rows.column("n").to_numpy()))
                continue
            model = model or _bucket_model(known, shared.value)
            for some in batches(iter([rows]), 1024):
                packed = some.column("codes").to_pylist()
                codes = np.frombuffer(b"".join(packed), np.uint64)
                row = np.repeat(some.column("row").to_numpy(), [len(x) // 8 for x in packed]) + (codes >> np.uint64(48)).astype(np.int64)
                texts, place = np.unique(row, return_inverse=True)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(texts), pa.array(np.bincount(place, model.log10(low_bytes(codes, ORDER + 1))))], names=["row", "rare_bytes"])


def score_documents(docs: DataFrame, model: CorpusModel) -> DataFrame:
    """Score every row of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, n_tokens (words and one end), n_known (tokens seen in
    training), train_tokens, base_score (sum of the smoothed log10 word shares)
    and score (log10 probability of the text's bytes: A-Z lower-cased, words
    separated by one space, with an end). A null text counts as empty: it has its
    end only. Repeated rows are scored one by one.

    Common words and bytes are looked up in the task that reads the text; only
    rarer ones are shuffled to meet their counts, so no word can gather many rows
    in one task. What counts as common doesn't change a score.
    """
    spark = docs.sparkSession
    shared = spark.sparkContext.broadcast((
        HashIndex(model.common["word"].to_numpy(np.int64).view(np.uint64)), model.common["c"].to_numpy(np.int64),
        HashIndex(model.common_bytes["key"].to_numpy(np.int64).view(np.uint64)), model.common_bytes["value"].to_numpy(float)))
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))
    base = model.tokens + 0.1 * (model.kinds + 1)
    folder = scratch_path(spark, "text-scores")
    numbered.mapInArrow(partial(_score, shared=shared, base=base), _ROWS).write.parquet(folder)
    found = spark.read.schema(_ROWS).parquet(folder)
    rows = found.where("bucket is null").drop("bucket", "codes")
    counts = model.bytes.select(_bucket(F.col("context")).cast("int").alias("bucket"), F.lit(None).cast("long").alias("row"),
                                "key", "n", F.lit(None).cast("binary").alias("codes"))
    asked = found.where("bucket is not null").select("bucket", "row", F.lit(None).cast("long").alias("key"),
                                                     F.lit(None).cast("long").alias("n"), "codes")
    rare_bytes = (counts.union(asked).repartition("bucket").sortWithinPartitions("bucket", "row")
                  .mapInArrow(partial(_score_rare_bytes, shared=spark.sparkContext.broadcast(model.byte_pairs)), "row long, rare_bytes double")
                  .groupBy("row").agg(F.sum("rare_bytes").alias("rare_bytes")))
    c = F.coalesce("c", F.lit(0))
    end_known = int(model.texts > 0)
    return (rows.join(model.words, "word", "left").groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        (F.max("n_words") + 1).alias("n_tokens"),
        (F.max("common_words") + F.sum(F.when(c > 0, F.col("n")).otherwise(0)) + end_known).alias("n_known"),
        (F.max("common_score") + F.sum(F.col("n") * log10_share(c, model)) + log10_share(F.lit(model.texts), model))
        .alias("base_score"),
        F.max("score").alias("common_bytes")).join(rare_bytes, "row", "left")
        .select("doc_id", "n_tokens", "n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "base_score",
                (F.col("common_bytes") + F.coalesce("rare_bytes", F.lit(0.0))).alias("score")))
