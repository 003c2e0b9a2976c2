"""Byte-pair encoding against the tokenizer library, and the way back."""

import os
import random

import numpy as np
import pytest
from tokenizers import Tokenizer

from podium.llm.tokens import BytePairTokenizer, decode_documents, encode_documents


@pytest.fixture(scope="module")
def path():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return os.path.join(folder, "byte_bpe_50k.json")


@pytest.fixture(scope="module")
def tokenizer(path):
    return BytePairTokenizer.load(path)


def ids_of(packed):
    return np.frombuffer(packed, "<u4").tolist()


def test_same_tokens_as_merging(path, tokenizer):
    library, rng = Tokenizer.from_file(path), random.Random(3)
    # Made-up texts of short parts, so that many merges compete; the last ones are of recent Unicode versions.
    parts = ["a", "b", "in", "ing", "th", "e", " ", "  ", "\n", "é", "😀", "'s", "1", "=", "-", "<|endoftext|>", "字", " ", "Ა", "꟎"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 30))) for _ in range(4000)]
    texts += ["".join(rng.choices("aeinorst", k=rng.randint(1, 40))) for _ in range(4000)]
    texts += ["a" * 20_001, " " * 5_000, "=-" * 9_000 + "x", "word " * 3_000]
    for text in texts:
        packed = tokenizer.encode(text)
        assert ids_of(packed) == library.encode(text, add_special_tokens=False).ids, text[:80]
        assert tokenizer.decode(packed) == text


def test_decoding_broken_characters(path, tokenizer):
    library, rng = Tokenizer.from_file(path), random.Random(4)
    for _ in range(500):
        ids = [rng.randrange(50_257) for _ in range(6)]
        assert tokenizer.decode(np.array(ids, "<u4").tobytes()) == library.decode(ids, skip_special_tokens=False)


def test_odd_documents(odd_docs, no_docs, tokenizer):
    encoded = encode_documents(odd_docs, tokenizer)
    got = decode_documents(encoded, tokenizer).collect()
    want = odd_docs.collect()
    assert sorted((r.doc_id or 0, r.text) for r in got) == sorted((r.doc_id or 0, r.text or "") for r in want)
    assert all(r.n_tokens == len(ids_of(r.token_ids)) for r in got)
    assert decode_documents(encode_documents(no_docs, tokenizer), tokenizer).count() == 0


def test_other_kinds_of_files_are_refused(path):
    with pytest.raises(ValueError):
        BytePairTokenizer.load(os.path.join(os.path.dirname(path), "word_bpe_49k.json"))
