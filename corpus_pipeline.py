"""From raw documents to a training mix: every stage works on what the one before it kept.

Each stage takes ``(spark, docs, data_dir)`` and returns a DataFrame; ``run``
writes it as Parquet in the shared scratch folder and hands the reread table to
the next stage. All but the last return the columns of ``documents``, further ones
included. Documents without text fail the quality rules; rows that repeat a doc_id
are judged alike, and one without doc_id is never a copy of another.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from podium.llm.contamination import find_contamination
from podium.llm.jobs import MIX_WEIGHTS, document_domain
from podium.llm.mixing import mix_sources
from podium.llm.near_duplicates import near_duplicates
from podium.llm.passages import remove_passages, repeated_passages
from podium.llm.quality import keep_good_documents, train_quality_model
from podium.session import scratch_path


def _without(docs: DataFrame, found: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose doc_id isn't in ``found``; rows without doc_id stay."""
    ids = found.select(F.col("doc_id").alias("found_id")).distinct()
    return docs.join(ids, docs["doc_id"] == ids["found_id"], "left_anti")


def keep_good_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that pass the quality rules; the trees are trained on the labels of ``data_dir``."""
    model = train_quality_model(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return keep_good_documents(docs, model)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return _without(docs, near_duplicates(docs).where("not kept"))


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents without the passages that an earlier document holds; those left without text go."""
    return remove_passages(docs, repeated_passages(docs))


def drop_contaminated(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Documents that hold no item of the benchmark in ``data_dir``."""
    return _without(docs, find_contamination(docs, spark.read.parquet(f"{data_dir}/benchmark.parquet")))


def mix(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents chosen for the training mix, with domain and copies in place of any columns of these names."""
    chosen = mix_sources(docs, document_domain(), MIX_WEIGHTS).select(F.col("doc_id").alias("chosen_id"), "domain", "copies")
    kept = [docs[c] for c in docs.columns if c.lower() not in ("domain", "copies")]
    return docs.join(chosen, docs["doc_id"] == chosen["chosen_id"]).select(*kept, chosen["domain"], chosen["copies"])


STAGES = [
    ("quality rules", keep_good_quality),
    ("near-duplicate removal", keep_one_of_each_group),
    ("repeated passages", cut_repeated_passages),
    ("benchmark decontamination", drop_contaminated),
    ("mixing to target weights", mix),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``data_dir``."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet")
    for name, stage in STAGES:
        folder = scratch_path(spark, name.replace(" ", "-"))
        stage(spark, docs, data_dir).write.parquet(folder)
        docs = spark.read.parquet(folder)
    return docs
