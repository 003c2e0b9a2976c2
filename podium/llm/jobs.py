"""The jobs over a folder of Parquet tables, each ``(spark, data_dir) -> DataFrame``.

Tables: documents (doc_id, text, lang, source), labels (doc_id, quality, toxic),
pages (page_id, url, html), benchmark (item_id, text) and conversations
(conv_id, turn, role, text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.chat import format_chats
from podium.llm.contamination import find_contamination
from podium.llm.language import identify_language, train_language_model
from podium.llm.language_model import CorpusModel, score_documents
from podium.llm.licenses import scan_licenses
from podium.llm.mixing import mix_sources
from podium.llm.near_duplicates import near_duplicates
from podium.llm.pages import extract_text
from podium.llm.passages import repeated_passages
from podium.llm.phrases import mine_phrases
from podium.llm.quality import quality_rules, train_quality_model
from podium.llm.tokens import BytePairTokenizer, decode_documents, encode_documents

#: Weights among siblings in the tree of domains, languages and sources; all others weigh 1.
MIX_WEIGHTS = {
    ("prose",): 0.9, ("table",): 0.1,
    ("prose", "en"): 0.55, ("prose", "de"): 0.15, ("prose", "fr"): 0.15, ("prose", "es"): 0.15,
}


def _table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def _fold(n: int):
    """Remainder that splits documents into training and held-out ones."""
    return F.pmod(F.crc32(F.col("doc_id").cast("string").cast("binary")), F.lit(n))


def document_domain():
    """``table`` for texts with cells between bars, else ``prose``."""
    return F.when(F.contains("text", F.lit(" | ")), "table").otherwise("prose")


def languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from two thirds of them; the rest is held out."""
    docs = _table(spark, data_dir, "documents")
    model = train_language_model(docs.where(_fold(3) != 1))
    return identify_language(docs, model).select(
        "doc_id", F.coalesce(_fold(3) == 1, F.lit(False)).alias("held_out"), "lang_pred", "score", "rejected")


def passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passages of documents that an earlier document holds too."""
    return repeated_passages(_table(spark, data_dir, "documents"))


def quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Statistics and verdict of the quality rules for every document."""
    docs = _table(spark, data_dir, "documents")
    return quality_rules(docs, train_quality_model(docs, _table(spark, data_dir, "labels")))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """The main text of every web page."""
    return extract_text(_table(spark, data_dir, "pages"))


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of near-duplicate documents, and which document of each stays."""
    return near_duplicates(_table(spark, data_dir, "documents"))


def contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Benchmark items found in documents."""
    return find_contamination(_table(spark, data_dir, "documents"), _table(spark, data_dir, "benchmark"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Language-model scores of every document, learned from nine tenths of them; the rest is held out."""
    docs = _table(spark, data_dir, "documents")
    scores = score_documents(docs, CorpusModel(docs.where(F.coalesce(_fold(10), F.lit(1)) != 0)))
    return scores.select("doc_id", F.coalesce(_fold(10) == 0, F.lit(False)).alias("held_out"),
                         *[c for c in scores.columns if c != "doc_id"])


def chats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Conversations rendered for training, without snapshots of longer ones."""
    return format_chats(_table(spark, data_dir, "conversations"))


def mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each document is used for a training mix as large as the corpus."""
    return mix_sources(_table(spark, data_dir, "documents"), document_domain(), MIX_WEIGHTS)


def licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """License and copyright notices in every document."""
    return scan_licenses(_table(spark, data_dir, "documents"))


def tokens(spark: SparkSession, data_dir: str, tokenizer: str | None = None) -> DataFrame:
    """Digests of every document's tokens and of the text that they decode to.

    ``tokenizer`` is the file of a byte-level BPE tokenizer, by default
    byte_bpe_50k.json in the folder that TOKENIZER_DIR names.
    """
    path = tokenizer or os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    model = BytePairTokenizer.load(path)
    decoded = decode_documents(encode_documents(_table(spark, data_dir, "documents"), model), model)
    return decoded.select("doc_id", "n_tokens", F.sha2("token_ids", 256).alias("ids_sha256"),
                          F.sha2(F.encode("text", "UTF-8"), 256).alias("decoded_sha256"))


def phrases(spark: SparkSession, data_dir: str) -> DataFrame:
    """The phrases of every language whose words stand together far more often than by chance."""
    return mine_phrases(_table(spark, data_dir, "documents"))
