"""Turns raw documents into packed training sequences, stage by stage.

Each stage takes (spark, docs, sf_dir) and works on all documents that the one
before it kept.  ``run`` writes every stage's result and reads it again, so a
stage is never repeated for a later one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import packing, phrase_index, secret_ledger, simhash, toxicity
from seamline.llm.queries import TOXIC
from seamline.llm.storage import shared_path, stored
from seamline.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that a classifier trained on the folder's labels takes for toxic."""
    model = toxicity.fit(docs, read_table(spark, sf_dir, "labels"))
    return toxicity.score(docs, model, score_col="__score").where(F.col("__score") < TOXIC).drop("__score")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keeps the document with the smallest id of each near-duplicate group."""
    return simhash.first_of_each_group(docs, shingle=4, max_distance=4)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drops documents that hold ten consecutive words of a benchmark item."""
    found = phrase_index.find_passages(docs, read_table(spark, sf_dir, "benchmark"))
    held = found.where("n_hit > 0").select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(docs.columns)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replaces secrets in texts by a mark and corrects ``n_chars``; keeps every document."""
    ledger = shared_path(spark, "secret-ledger")
    secret_ledger.scan(docs, ledger)
    found = secret_ledger.findings(docs, ledger)
    clean = found.withColumn("text", secret_ledger.redacted(F.col("text"), F.col("secret_spans")))
    changed = F.size("secret_spans") > 0
    return clean.withColumn("n_chars", F.when(changed, F.length("text").cast("long")).otherwise(F.col("n_chars"))) \
        .select(docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of all documents, placed in training sequences of 2048 tokens."""
    return packing.pack_documents(docs, packing.tokenizer_text())


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_passages),
    ("secret scans", redact_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the folder's documents; returns the packed pieces."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
