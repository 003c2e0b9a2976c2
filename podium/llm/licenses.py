"""License and copyright notices in documents, also those with typing errors.

Texts are compared as lower-cased words with single spaces between them. An
altered notice with at most k edits still holds one of any k + 1 parts of the
notice unaltered, so one pass for all parts finds every place worth a closer
look; there a bounded-error match gives the exact span and number of edits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import ahocorasick
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from podium.llm.words import LOWER, batches

#: Exact phrases and their labels.
PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Short notices, as lower-case words, and their labels.
NOTICES = {
    "licensed under the apache license": "apache",
    "released under the mit license": "mit",
    "permission is hereby granted free of charge to any person obtaining a copy": "mit",
    "redistribution and use in source and binary forms": "bsd",
    "gnu general public license": "gpl",
    "gnu lesser general public license": "lgpl",
    "gnu affero general public license": "agpl",
    "mozilla public license": "mpl",
    "eclipse public license": "epl",
    "licensed under cc by nc": "cc-by-nc",
    "licensed under cc by sa": "cc-by-sa",
    "licensed under cc by nd": "cc-by-nd",
    "creative commons attribution": "cc",
    "released into the public domain": "public-domain",
    "dedicated to the public domain": "public-domain",
    "all rights reserved": "reserved",
    "without the prior written permission of the copyright holder": "reserved",
}
CHARS_PER_EDIT = 12

_KEEP = bytes(b if 0x30 <= b <= 0x39 or 0x61 <= b <= 0x7A or b >= 0x80 else 0x20 for b in range(256))


def plain_words(text: str | None) -> str:
    """The text's words: A-Z lower-cased, every ASCII character but letters and digits a separator."""
    return b" ".join((text or "").encode("utf-8", "surrogatepass").translate(LOWER).translate(_KEEP).split()).decode(
        "utf-8", "surrogatepass")


class NoticeSearch:
    """Finds exact phrases, and notices with up to one edit for every ``chars_per_edit`` characters."""

    def __init__(self, phrases: dict[str, str], notices: dict[str, str], chars_per_edit: int):
        self.patterns = {}
        seeds: dict[str, list[tuple]] = {}
        for phrase, label in phrases.items():
            seeds.setdefault(f" {phrase} ", []).append((None, label, 0))
        for notice, label in notices.items():
            edits = len(notice) // chars_per_edit
            self.patterns[notice] = (label, edits, regex.compile(f"(?be)\\b(?:{regex.escape(notice)}){{e<={edits}}}\\b"))
            cuts = [len(notice) * i // (edits + 1) for i in range(edits + 2)]
            for a, b in zip(cuts, cuts[1:]):
                seeds.setdefault(notice[a:b], []).append((notice, label, a))
        self.seeds = ahocorasick.Automaton()
        for seed, uses in seeds.items():
            self.seeds.add_word(seed, (len(seed), uses))
        self.seeds.make_automaton()

    def find(self, words: str) -> tuple[list[tuple[int, str]], list[tuple[int, int, str, int, float]]]:
        """Places of phrases (first word, label) and of notices (first word, last word, label, edits, similarity).

        Where notices overlap, only those with the fewest edits count.
        """
        text, exact, near = f" {words} ", [], {notice: [] for notice in self.patterns}
        for end, (size, uses) in self.seeds.iter(text):
            for notice, label, offset in uses:
                start = end + 1 - size - offset
                if notice is None:
                    exact.append((start + 1, label))
                else:
                    edits = self.patterns[notice][1]
                    low, high = max(0, start - edits - 1), start + len(notice) + edits + 1
                    if near[notice] and low <= near[notice][-1][1]:
                        near[notice][-1][1] = max(high, near[notice][-1][1])
                    else:
                        near[notice].append([low, high])
        spans = [(m.start(), m.end(), label, sum(m.fuzzy_counts), 1 - sum(m.fuzzy_counts) / len(notice))
                 for notice, (label, _, pattern) in self.patterns.items() for low, high in near[notice]
                 for m in pattern.finditer(text, low, high)]
        word = _word_numbers(text, [p for p, _ in exact] + [p for s in spans for p in (s[0], s[1] - 1)])
        spans = sorted((word[a], word[b - 1], *rest) for a, b, *rest in spans)
        fewest: dict[int, int] = {}
        for first, last, _, edits, _ in spans:
            for w in range(first, last + 1):
                fewest[w] = min(edits, fewest.get(w, edits))
        return ([(word[p], label) for p, label in exact],
                [s for s in spans if all(fewest[w] == s[3] for w in range(s[0], s[1] + 1))])


def _word_numbers(text: str, places: list[int]) -> dict[int, int]:
    """Number of the word at each place, counted from 0 in one pass; the text starts with a space."""
    numbers, before, seen = {}, 0, -1
    for place in sorted(set(places)):
        seen += text.count(" ", before, place + 1)
        numbers[place], before = max(seen, 0), place + 1
    return numbers


_RESULT = pa.schema([
    ("doc_id", pa.int64()), ("n_words", pa.int64()), ("n_base", pa.int64()), ("first_word", pa.int64()),
    ("last_word", pa.int64()), ("base_labels", pa.string()), ("labels", pa.string()), ("score", pa.float64()),
    ("spans", pa.list_(pa.struct([("first", pa.int64()), ("last", pa.int64()), ("label", pa.string()), ("edits", pa.int64())])))])


def _scan(parts: Iterator[pa.RecordBatch], phrases: dict, notices: dict, chars_per_edit: int) -> Iterator[pa.RecordBatch]:
    search = NoticeSearch(phrases, notices, chars_per_edit)
    for part in batches(parts):
        rows = []
        for doc_id, text in zip(part.column("doc_id").to_pylist(), part.column("text").to_pylist()):
            words = plain_words(text)
            exact, near = search.find(words)
            places, labels = [p for p, _ in exact], {label for _, label in exact}
            score = 1.0 if exact else max((s[4] for s in near), default=0.0)
            rows.append((doc_id, words.count(" ") + 1 if words else 0, len(exact), min(places, default=None),
                         max(places, default=None), ",".join(sorted(labels)), ",".join(sorted(labels | {s[2] for s in near})),
                         score, [dict(zip(("first", "last", "label", "edits"), s)) for s in near]))
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows), _RESULT)], schema=_RESULT)


def scan_licenses(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES,
                  chars_per_edit: int = CHARS_PER_EDIT) -> DataFrame:
    """Search every whole text of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, n_words, n_base (places of exact phrases), first_word and
    last_word (the first and last such place, words from 0, else null),
    base_labels and labels (of phrases, and of phrases and notices: distinct,
    sorted, comma-joined), score (1 for an exact phrase, else the similarity of
    the best notice, 0 without any) and spans (first and last word, label and
    edits of each notice found). A null or empty text has no words and no labels.
    """
    return docs.select("doc_id", "text").mapInArrow(
        partial(_scan, phrases=phrases, notices=notices, chars_per_edit=chars_per_edit),
        "doc_id long, n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, "
        "score double, spans array<struct<first:long,last:long,label:string,edits:long>>")
