"""Byte-pair encoding of texts with the file of a public tokenizer, and decoding.

A text is split into pieces (words, numbers, runs of marks or spaces) and every
piece into tokens. Merging pairs one by one would take a pass for each merge.
Here an Aho-Corasick automaton finds the longest token at every place of a piece,
and the encoder takes tokens from left to right. Two neighbours are compatible if
merging would never join the end of the first with the start of the second. A
sequence whose neighbours are all compatible is exactly what merging gives, and a
piece has only one. If a token doesn't fit, the encoder tries its longest prefix
that is a token, then goes back by one; a place that it left is never tried again,
so the time is linear in the length of the piece.
"""

from __future__ import annotations

import json
from array import array
from collections.abc import Callable, Iterator
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers.pre_tokenizers import ByteLevel

from podium.llm.words import batches

PIECE = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: Characters outside blocks that have been fully assigned for long. Newer versions of Unicode class some of them
#: differently, so texts with such characters are split by the tokenizer library, which takes about four times as long.
RECENT = regex.compile(r"[^\u0000-ԯ‐-⁤　-〿一-龥가-힣]")
CACHED_PIECES = 1 << 19
CACHED_LENGTH = 32
CACHED_PAIRS = 1 << 20
_NEVER = 1 << 40


def byte_alphabet() -> dict[str, int]:
    """The characters that stand for the 256 bytes in tokenizer files: printable ones for themselves, the others from 256 on."""
    printable = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in printable]
    return {chr(b): b for b in printable} | {chr(256 + i): b for i, b in enumerate(others)}


class BytePairTokenizer:
    """A byte-level tokenizer: the bytes of every token, how it is merged, and special tokens found in texts."""

    def __init__(self, tokens: list[bytes], merges: list[tuple[int, int, int]], special: dict[str, int]):
        self.tokens, self.merges, self.special = tokens, merges, special

    @classmethod
    def load(cls, path: str) -> BytePairTokenizer:
        """Read a ``tokenizers`` JSON file. Only byte-level BPE files without normalisation or dropout are accepted."""
        with open(path, encoding="utf-8") as f:
            spec = json.load(f)
        model, split, added = spec["model"], spec.get("pre_tokenizer") or {}, spec.get("added_tokens") or []
        unusual = [k for k in ("dropout", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges") if model.get(k)]
        if (model.get("type") != "BPE" or split.get("type") != "ByteLevel" or split.get("add_prefix_space") or not split.get("use_regex", True)
                or spec.get("normalizer") or unusual or any(t[k] for t in added for k in ("single_word", "lstrip", "rstrip"))):
            raise ValueError(f"{path} is no plain byte-level BPE tokenizer")
        vocab, alphabet = model["vocab"], byte_alphabet()
        special = {t["content"]: t["id"] for t in added}
        tokens = [b""] * (max([*vocab.values(), *special.values()]) + 1)
        for text, i in vocab.items():
            tokens[i] = bytes(alphabet[c] for c in text)
        for text, i in special.items():
            tokens[i] = text.encode()
        pairs = [m.split(" ") if isinstance(m, str) else m for m in model["merges"]]
        return cls(tokens, [(vocab[a], vocab[b], vocab[a + b]) for a, b in pairs], special)

    def __getstate__(self) -> tuple:
        return self.tokens, self.merges, self.special

    def __setstate__(self, state: tuple) -> None:
        self.__init__(*state)

    @cached_property
    def _pairs(self) -> dict[tuple[int, int], int]:
        return {(a, b): whole for a, b, whole in self.merges}

    @cached_property
    def _parts(self) -> dict[int, tuple[int, int]]:
        return {whole: (a, b) for a, b, whole in self.merges}

    @cached_property
    def _rank(self) -> list[int]:
        """When each token is merged; -1 for single bytes."""
        rank = [-1] * len(self.tokens)
        for i, (_, _, whole) in enumerate(self.merges):
            rank[whole] = i
        return rank

    def _joined(self, a: int, b: int, until: int = _NEVER) -> bool:
        """Whether merging joins the end of token ``a`` with the start of ``b`` before rank ``until``.

        Merges are undone from the last one on. At each moment the pieces that touch
        are known, with the ranks at which their own tokens take them in; if the two
        would have been merged earlier, they were.
        """
        rank, end_a, end_b = self._rank, until, until
        while True:
            both = self._pairs.get((a, b))
            # Of equal merges the one further left comes first.
            if both is not None and rank[both] < end_a and rank[both] < end_b + (end_b < until):
                return True
            if rank[a] > rank[b]:
                end_a, a = rank[a], self._parts[a][1]
            elif rank[b] >= 0:
                end_b, b = rank[b], self._parts[b][0]
            else:
                return False

    @cached_property
    def _whole(self) -> dict[str, int]:
        """Tokens that merging can reach, by their bytes as Latin-1 text."""
        reached = {i for i, t in enumerate(self.tokens) if len(t) == 1 and i not in self.special.values()}
        for a, b, whole in self.merges:
            if a in reached and b in reached and not self._joined(a, b, self._rank[whole]):
                reached.add(whole)
        return {self.tokens[i].decode("latin-1"): i for i in reached}

    @cached_property
    def _automaton(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for text, i in self._whole.items():
            found.add_word(text, i)
        found.make_automaton()
        return found

    @cached_property
    def _shorter(self) -> dict[int, int | None]:
        """The longest token that each token starts with, other than itself."""
        return {i: next((self._whole[text[:k]] for k in range(len(text) - 1, 0, -1) if text[:k] in self._whole), None)
                for text, i in self._whole.items()}

    @cached_property
    def _sizes(self) -> list[int]:
        return [len(t) for t in self.tokens]

    @cached_property
    def _compatible(self) -> _Memo:
        return _Memo(lambda pair: not self._joined(*pair), CACHED_PAIRS)

    def encode_piece(self, piece: str) -> list[int]:
        """The tokens of one piece."""
        text = piece.encode("utf-8").decode("latin-1")
        if (whole := self._whole.get(text)) is not None:
            return [whole]
        shorter, sizes, compatible = self._shorter, self._sizes, self._compatible
        longest: list[int | None] = [None] * (len(text) + 1)
        for end, token in self._automaton.iter(text):
            longest[end + 1 - sizes[token]] = token
        found: list[int] = []
        at, left = 0, set()
        token = longest[0]
        while at < len(text):
            while token is not None and (at + sizes[token] in left or found and not compatible[found[-1], token]):
                token = shorter[token]
            if token is None:
                left.add(at)
                token = found.pop()
                at -= sizes[token]
                token = shorter[token]
            else:
                found.append(token)
                at += sizes[token]
                token = longest[at]
        return found

    @cached_property
    def _cache(self) -> _Memo:
        return _Memo(lambda piece: array("I", self.encode_piece(piece)).tobytes(), CACHED_PIECES, CACHED_LENGTH)

    @cached_property
    def _special_split(self) -> regex.Pattern | None:
        names = sorted(self.special, key=len, reverse=True)
        return regex.compile("(" + "|".join(map(regex.escape, names)) + ")") if names else None

    def encode(self, text: str) -> bytes:
        """Token ids as little-endian unsigned 32-bit integers. Special tokens written out in the text count as such."""
        ids = []
        for i, part in enumerate(self._special_split.split(text) if self._special_split else [text]):
            if i % 2:
                ids.append(array("I", [self.special[part]]).tobytes())
            elif RECENT.search(part):
                spans = ByteLevel(add_prefix_space=False).pre_tokenize_str(part)
                ids += [self._cache[part[a:b]] for _, (a, b) in spans]
            else:
                ids += map(self._cache.__getitem__, PIECE.findall(part))
        return b"".join(ids)

    @cached_property
    def _offsets(self) -> tuple[np.ndarray, np.ndarray]:
        """The bytes of all tokens in a row, and where each starts."""
        return np.frombuffer(b"".join(self.tokens), np.uint8), np.concatenate(([0], np.cumsum([len(t) for t in self.tokens])))

    def decode(self, ids: bytes, step: int = 1 << 20) -> str:
        """The text of packed token ids; bytes that form no character become U+FFFD."""
        data, offsets = self._offsets
        tokens, parts = np.frombuffer(ids, "<u4"), []
        for k in range(0, len(tokens), step):
            start = offsets[tokens[k:k + step]]
            size = offsets[tokens[k:k + step] + 1] - start
            before = np.cumsum(size) - size
            parts.append(data[np.repeat(start - before, size) + np.arange(size.sum())].tobytes())
        return b"".join(parts).decode("utf-8", "replace")


class _Memo(dict):
    """Results of ``make`` for keys up to ``length`` long; emptied when it holds ``most``."""

    def __init__(self, make: Callable, most: int, length: int = 2):
        super().__init__()
        self.make, self.most, self.length = make, most, length

    def __missing__(self, key):
        value = self.make(key)
        if len(key) <= self.length:
            if len(self) >= self.most:
                self.clear()
            self[key] = value
        return value


def _encode(parts: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        ids = [tokenizer.value.encode(t or "") for t in part.column("text").to_pylist()]
        yield pa.RecordBatch.from_arrays([part.column("doc_id").cast(pa.int64()), pa.array(ids, pa.binary())], names=["doc_id", "token_ids"])


def encode_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """The tokens of every row of ``docs`` (doc_id, text; other columns are not read).

    Returns doc_id, token_ids (little-endian unsigned 32-bit integers, as training
    files hold them) and n_tokens. A null or empty text has none; repeated rows are
    encoded each.
    """
    shared = docs.sparkSession.sparkContext.broadcast(tokenizer)
    found = docs.select("doc_id", "text").mapInArrow(lambda parts: _encode(parts, shared), "doc_id long, token_ids binary")
    return found.withColumn("n_tokens", (F.length("token_ids") / 4).cast("long"))


def _decode(parts: Iterator[pa.RecordBatch], tokenizer: Broadcast) -> Iterator[pa.RecordBatch]:
    for part in batches(parts):
        texts = [tokenizer.value.decode(ids or b"") for ids in part.column("token_ids").to_pylist()]
        yield pa.RecordBatch.from_arrays([*part.select(part.schema.names).columns, pa.array(texts, pa.string())], names=[*part.schema.names, "text"])


def decode_documents(encoded: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """The rows of ``encode_documents`` with the text of their token_ids as a further column."""
    shared = encoded.sparkSession.sparkContext.broadcast(tokenizer)
    columns = encoded.select("doc_id", "token_ids", "n_tokens")
    return columns.mapInArrow(lambda parts: _decode(parts, shared), "doc_id long, token_ids binary, n_tokens long, text string")
