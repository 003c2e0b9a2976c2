"""Phrases whose words stand together far more often than by chance, by dynamic itemset counting.

The corpus is cut into shards that are scanned in turn, again and again. Words
are counted from the first shard on. A longer phrase is counted as soon as both
phrases it consists of, without its last and without its first word, have reached
the threshold, even if their own count isn't finished, so several lengths are
counted in one scan. Every phrase is counted for one full cycle, after which its
count is exact.

Which phrases have reached the threshold, and at which step, is kept in a table of
fixed size that every task holds. Two phrases may share its places. Some phrases are
then counted without need, but each for a full cycle too, so no count is wrong.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, StorageLevel, TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from podium.llm.words import LOWER, hash_spans, mix, split_words, windows
from podium.session import ensure_checkpoint_dir, scratch_path

MIN_COUNT = 100
LONGEST = 5
TOP = 2000
SHARDS = 4
#: Most places of the table of phrases that reached the threshold, one byte each; a power of two.
PLACES = 1 << 25
_NEVER = 255
_BATCH_BYTES = 4 << 20
#: Most counts that a task gathers before it hands them on.
_GATHERED = 1 << 21
#: The step from which counts are few and each step ends with a checkpoint. Until then plans grow with every step.
_FEW = 6

#: The bytes that end a phrase, and those that only end a word.
_BREAKS = np.zeros(256, bool)
_BREAKS[list(b".,;:!?\n\v\f\r")] = True
_WORD = ~_BREAKS
_WORD[list(b" \t")] = False


def _encode(parts: Iterator[pa.RecordBatch], shards: int) -> Iterator[pa.RecordBatch]:
    """Texts as numbers: per batch and language its distinct words, their hashes, and the text as places in that list, -1 where a phrase ends.

    A quarter of the batches have a level above 0, a quarter of these one above 1, and so on.
    """
    turn = TaskContext.get().partitionId()
    draw = np.random.default_rng(turn)
    held, size = [], 0

    def rows() -> pa.RecordBatch:
        nonlocal turn
        turn += 1
        level = min(int(draw.geometric(0.75)) - 1, 9)
        out = []
        for lang in dict.fromkeys(lang for lang, _ in held):
            w = split_words([text for other, text in held if other == lang], inside=_WORD)
            breaks = np.concatenate(([0], np.cumsum(_BREAKS[w.data])))[w.start]
            hashes, first, codes = np.unique(w.hashes, return_index=True, return_inverse=True)
            codes = np.insert(codes.astype(np.int32), np.flatnonzero(np.diff(breaks)) + 1, -1)
            words = [w.data[a:b].tobytes().decode("utf-8", "surrogatepass") for a, b in zip(w.start[first], w.end[first])]
            out.append({"lang": lang, "words": words, "hashes": hashes.tobytes(), "codes": codes.tobytes(),
                        "n_words": len(w.hashes), "shard": turn % shards, "level": level})
        held.clear()
        return pa.RecordBatch.from_pylist(out, pa.schema([("lang", pa.string()), ("words", pa.list_(pa.string())), ("hashes", pa.binary()),
                                                          ("codes", pa.binary()), ("n_words", pa.int64()), ("shard", pa.int32()),
                                                          ("level", pa.int32())]))

    for part in parts:
        for lang, text in zip(part.column("lang").to_pylist(), part.column("text").to_pylist()):
            held.append((lang, text))
            size += len(text)
            if size >= _BATCH_BYTES:
                yield rows()
                size = 0
    if held:
        yield rows()


_ENCODED = "lang string, words array<string>, hashes binary, codes binary, n_words long, shard int, level int"


def _levels(row: dict, reached: np.ndarray, longest: int) -> Iterator[tuple[int, np.ndarray, np.ndarray, np.ndarray]]:
    """For each length the key of the phrase at every word, whether there is one, and the step from which it is counted."""
    name = np.frombuffer(row["lang"].encode(), np.uint8)
    salt = mix(hash_spans(name, np.zeros(1, int), np.full(1, len(name))) + np.uint64(1))
    codes = np.frombuffer(row["codes"], np.int32)
    words = np.append(mix(np.frombuffer(row["hashes"], np.uint64) ^ salt), np.uint64(0))[codes]
    keys, there, start = words, codes >= 0, np.ones(len(codes), np.uint8)
    for size in range(1, longest + 1):
        if size > 1:
            since = _step(reached, keys)
            there, start = there[:-1] & there[1:], np.maximum(since[:-1], since[1:])
            keys = windows(words, size)
        if not len(keys):
            return
        yield size, keys, there, start


def _step(table: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """What the table says about each key: the later value of its two places."""
    last = np.uint64(len(table) - 1)
    return np.maximum(table[keys & last], table[(keys >> np.uint64(32)) & last])


def _count(parts: Iterator[pa.RecordBatch], reached: Broadcast, step: int, shards: int, longest: int) -> Iterator[pa.RecordBatch]:
    """Occurrences, in one shard, of the phrases that are in their cycle."""
    held, gathered = defaultdict(list), 0

    def sums() -> Iterator[pa.RecordBatch]:
        for (size, first), counts in held.items():
            keys, times = (np.concatenate(c) for c in zip(*counts))
            if len(counts) > 1:
                order = np.argsort(keys, kind="stable")
                keys = keys[order]
                starts = np.flatnonzero(np.concatenate(([True], keys[1:] != keys[:-1])))
                keys, times = keys[starts], np.add.reduceat(times[order], starts)
            yield pa.RecordBatch.from_arrays([
                pa.array(keys.view(np.int64)), pa.array(np.full(len(keys), size, np.int32)),
                pa.array(np.full(len(keys), first, np.int32)), pa.array(times)], names=["key", "size", "start", "n"])
        held.clear()

    for part in parts:
        for row in part.to_pylist():
            for size, keys, there, start in _levels(row, reached.value, longest):
                for first in range(max(1, step - shards + 1), step + 1):
                    found, times = np.unique(keys[there & (start == first)], return_counts=True)
                    if len(found):
                        held[size, first].append((found, times))
                        gathered += len(found)
            if gathered >= _GATHERED:
                yield from sums()
                gathered = 0
    yield from sums()


def _describe(parts: Iterator[pa.RecordBatch], frequent: Broadcast, longest: int) -> Iterator[pa.RecordBatch]:
    """Language and parts of the phrases in the table ``frequent``: the word itself, or the phrases without the last and the first word."""
    for part in parts:
        for row in part.to_pylist():
            codes, shorter = np.frombuffer(row["codes"], np.int32), None
            for size, keys, there, _ in _levels(row, frequent.value, longest):
                listed = np.flatnonzero(there & (_step(frequent.value, keys) < _NEVER))
                found, at = np.unique(keys[listed], return_index=True)
                at, none = listed[at], pa.nulls(len(at), pa.int64())
                word = [row["words"][c] for c in codes[at]] if size == 1 else [None] * len(at)
                left, right = (none, none) if size == 1 else (pa.array(shorter[at + k].view(np.int64)) for k in (0, 1))
                shorter = keys
                yield pa.RecordBatch.from_arrays([pa.array(found.view(np.int64)), pa.array([row["lang"]] * len(at), pa.string()), left, right,
                                                  pa.array(word, pa.string())], names=["key", "lang", "left", "right", "word"])


def _mark(table: np.ndarray, keys: DataFrame, value: int) -> bool:
    """Write ``value`` at the free places of ``keys``; whether there were any.

    The places come as bitmaps, so the driver gets at most one bit for each place of the table.
    """
    last = len(table) - 1
    places = keys.select(F.explode(F.array(F.col("key").bitwiseAND(last), F.shiftrightunsigned("key", 32).bitwiseAND(last))).alias("p"))
    number = F.col("p") + 1
    maps = places.groupBy(F.bitmap_bucket_number(number).alias("b")).agg(F.bitmap_construct_agg(F.bitmap_bit_position(number)).alias("bits"))
    new = False
    for b, bits in maps.collect():
        at = (b - 1) * 8 * len(bits) + np.flatnonzero(np.unpackbits(np.frombuffer(bits, np.uint8), bitorder="little"))
        free = at[table[at] == _NEVER]
        table[free] = value
        new |= len(free) > 0
    return new


def frequent_phrases(texts: DataFrame, min_count: int, longest: int, shards: int, places: int = PLACES) -> DataFrame:
    """Phrases of the encoded ``texts`` with at least ``min_count`` occurrences: key, size, n.

    In the first steps, which count most phrases, counts stay in the partition of their key and aren't shuffled again.
    """
    spark = texts.sparkSession
    n_parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    reached, latest, step = np.full(places, _NEVER, np.uint8), 1, 0
    counts, kept, tables, done = None, None, [], []
    while step < latest + shards - 1:
        step += 1
        shared = spark.sparkContext.broadcast(reached)
        tables.append(shared)
        new = texts.where(F.col("shard") == step % shards).select("lang", "hashes", "codes").mapInArrow(
            lambda parts, shared=shared, step=step: _count(parts, shared, step, shards, longest), "key long, size int, start int, n long")
        if step <= _FEW:
            new = new.repartition(n_parts, "key")
        before, kept = kept, (new if counts is None else counts.union(new)).groupBy("key", "size", "start").agg(F.sum("n").alias("n"))
        kept = kept.persist(StorageLevel.DISK_ONLY) if step < _FEW else kept.checkpoint()
        often = F.col("n") >= min_count
        if _mark(reached, kept.where(often & (F.col("size") < longest)), step + 1):
            latest = step + 1
        complete = F.col("start") == step - shards + 1
        if step >= shards:
            ended = kept.where(complete & often).select("key", "size", "n")
            done.append(ended.checkpoint() if step < _FEW else ended)
        counts = kept.where(~complete)
        if before:
            before.unpersist()
        while step >= _FEW and tables:
            tables.pop().destroy()
    kept.unpersist()
    for shared in tables:
        shared.destroy()
    return reduce(DataFrame.union, done).coalesce(n_parts)


def _described(frequent: DataFrame, texts: DataFrame, highest: int, places: int, longest: int) -> DataFrame:
    """``frequent`` with the language and parts of every phrase.

    A few batches of the texts describe the most common phrases, and each further level, with about four
    times as many batches, only those not seen before. So a phrase isn't described by every batch that holds it.
    """
    found, rest = [], frequent
    for level in range(highest, -1, -1):
        table = np.full(places, _NEVER, np.uint8)
        if not _mark(table, rest, 1):
            break
        shared = texts.sparkSession.sparkContext.broadcast(table)
        parts = texts.where(F.col("level") == level).select("lang", "words", "hashes", "codes").mapInArrow(
            lambda batch, shared=shared: _describe(batch, shared, longest), "key long, lang string, left long, right long, word string").distinct()
        seen = rest.join(parts, "key", "left").checkpoint()
        found.append(seen.where("lang is not null"))
        rest = seen.where("lang is null").select("key", "size", "n")
        shared.destroy()
    return reduce(DataFrame.union, found) if found else frequent.join(
        texts.sparkSession.createDataFrame([], "key long, lang string, left long, right long, word string"), "key")


def _spelled_out(phrases: DataFrame, longest: int) -> DataFrame:
    """``phrases`` with their text and the counts of all their beginnings and ends, from one word on: key, lang, n, text, firsts, lasts.

    A phrase takes them from the two phrases that lack its last and its first word.
    """
    none = F.array().cast("array<long>")
    shorter = phrases.where("size = 1").select("key", "lang", "n", F.col("word").alias("text"), F.col("word").alias("last"),
                                               none.alias("firsts"), none.alias("lasts"))
    found = []
    for size in range(2, longest + 1):
        a, b = (shorter.select(*[F.col(c).alias(f"{c}_{side}") for c in shorter.columns]) for side in ("a", "b"))
        shorter = (phrases.where(F.col("size") == size).join(a, F.col("left") == F.col("key_a")).join(b, F.col("right") == F.col("key_b"))
                   .select("key", "lang", "n", F.concat_ws(" ", "text_a", "last_b").alias("text"), F.col("last_b").alias("last"),
                           F.concat("firsts_a", F.array("n_a")).alias("firsts"), F.concat("lasts_b", F.array("n_b")).alias("lasts"))
                   .checkpoint())
        found.append(shorter.drop("last"))
    return reduce(DataFrame.union, found)


#: The worst cut of a phrase, in exact arithmetic: products have up to 38 digits. Of equal scores the first cut is taken.
_CUT = """array_min(transform(firsts, (l, i) -> struct(
    cast(1000 * n as decimal(18, 0)) * cast(total as decimal(19, 0))
        div (cast(l as decimal(18, 0)) * cast(lasts[size(lasts) - 1 - i] as decimal(19, 0))) as score,
    i as i, l as l, lasts[size(lasts) - 1 - i] as r)))"""


def mine_phrases(docs: DataFrame, min_count: int = MIN_COUNT, longest: int = LONGEST, top: int = TOP, cover: int = 100,
                 shards: int = SHARDS, places: int = PLACES) -> DataFrame:
    """The ``top`` phrases of two to ``longest`` words of each language, by how much more often they occur than their parts would by chance.

    ``docs`` has text and lang; other columns are not read. A-Z count as a-z; the
    marks ``.,;:!?`` and line ends end a phrase. Returns lang, rank (from 1),
    phrase, a (its occurrences, at least ``min_count``), l and r (those of its two
    parts at the cut with the lowest score), n (all words of the language) and
    score (1000 * a * n / (l * r), rounded down). A phrase is left out if a longer
    one that contains it occurs at least ``cover`` percent as often. Ties go to the
    more frequent phrase, then to the smaller text.

    A null language is ``und``; null and empty texts have no words; repeated rows
    count each time. Without frequent phrases the result is empty.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    folder = scratch_path(spark, "phrase-texts")
    rows = docs.where("text is not null").select(F.coalesce("lang", F.lit("und")).alias("lang"), "text")
    rows.mapInArrow(lambda parts: _encode(parts, shards), _ENCODED).write.partitionBy("shard", "level").parquet(folder)
    texts = spark.read.schema(_ENCODED).parquet(folder)
    # No more than n / min_count phrases of any length can be frequent; a smaller table than that counts some in vain.
    n_words, highest = (v or 0 for v in texts.agg(F.sum("n_words"), F.max("level")).first())
    places = min(places, 1 << max(6, (8 * n_words // min_count).bit_length()))
    frequent = frequent_phrases(texts, min_count, longest, shards, places).checkpoint()
    phrases = _described(frequent, texts, highest, places, longest)
    covered = phrases.select(F.explode(F.array("left", "right")).alias("key"), "n").groupBy("key").agg(F.max("n").alias("longer"))
    totals = texts.groupBy("lang").agg(F.sum("n_words").alias("total"))
    scored = (_spelled_out(phrases, longest).join(covered, "key", "left").where(F.expr(f"not coalesce(100 * longer >= {cover} * n, false)"))
              .join(totals, "lang").withColumn("cut", F.expr(_CUT)))
    best = [F.desc("cut.score"), F.desc("n"), "text"]
    # Languages may differ much in size: each is first ranked in 64 parts.
    for group in (["lang", F.pmod("key", F.lit(64))], ["lang"]):
        scored = scored.withColumn("rank", F.row_number().over(Window.partitionBy(*group).orderBy(*best))).where(F.col("rank") <= top)
    return scored.select("lang", F.col("rank").cast("long").alias("rank"), F.col("text").alias("phrase"), F.col("n").alias("a"),
                         "cut.l", "cut.r", F.col("total").alias("n"), "cut.score")
