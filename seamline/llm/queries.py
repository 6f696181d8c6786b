"""The corpus operators applied to a folder of tables, one function each.

Every function takes the session and the folder and returns one row per input
row or piece, with digests by which results can be compared.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seamline.llm import multi_index, packing, phrase_index, repeats, secret_ledger, simhash, topk, toxicity, warc
from seamline.llm.storage import shared_path
from seamline.sources.tables import read_table

#: Scores from here on count as toxic.
TOXIC = 0.7


def benchmark_contamination(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Which documents hold ten consecutive words of a benchmark item, and how much of them."""
    found = phrase_index.find_passages(read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "benchmark"),
                                       reach=12)
    items = F.array_sort(F.transform("items", lambda x: x.cast("string")))
    return found.select(
        "doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.concat_ws(",", items), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near").cast("long").alias("n_near_items"))


def secrets(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets in every document, by kind and position."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    ledger = shared_path(spark, "secret-ledger")
    secret_ledger.scan(documents, ledger)
    spans = F.col("secret_spans")
    text = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    count = lambda kind: F.size(F.filter(spans, lambda s: s["kind"] == kind)).cast("long")
    basic = F.filter(spans, lambda s: s["kind"].isin("assign", "access", "hex"))
    return secret_ledger.findings(documents, ledger).select(
        "doc_id", count("assign").alias("n_assign"), count("access").alias("n_access"), count("hex").alias("n_hex"),
        F.sha2(F.concat_ws(",", F.transform(basic, text)), 256).alias("base_sha256"),
        F.concat_ws(",", F.transform(spans, text)).alias("spans"))


def _held_out(id_col: str = "doc_id") -> Column:
    return F.coalesce(F.crc32(F.col(id_col).cast("string")) % 3 == 1, F.lit(False))


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """A toxicity score for every document, from a model that never sees the held-out third of the labels."""
    documents = read_table(spark, sf_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, sf_dir, "labels").where(~_held_out())
    scored = toxicity.score(documents, toxicity.fit(documents, labels))
    return scored.select("doc_id", _held_out().alias("held_out"), "score",
                         (F.col("score") >= TOXIC).cast("int").alias("predicted"))


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The near-duplicate group of every document: fingerprints of four-word shingles at most four bits apart."""
    found = simhash.near_duplicates(read_table(spark, sf_dir, "documents"), shingle=4, max_distance=4)
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What remains of every document without passages of 400 bytes or more that occur elsewhere too."""
    found = repeats.remove_repeats(read_table(spark, sf_dir, "documents"), length=400)
    removed = F.aggregate("spans", F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])
    return found.select("doc_id", "n_bytes", removed.alias("n_removed"), F.size("spans").cast("long").alias("n_spans"),
                        F.sha2("kept", 256).alias("kept_sha256"))


def nearest_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    return topk.top_k(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def near_vectors(spark: SparkSession, sf_dir: str) -> DataFrame:
    """About 95% of the 20 vectors with the largest inner product for every twentieth vector, found by an index."""
    return multi_index.nearest_neighbours(read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every page as read back from web archives that were written from all pages."""
    path = shared_path(spark, "archives")
    warc.write_archives(read_table(spark, sf_dir, "pages"), path)
    return warc.read_archives(spark, path).select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to", "error")


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The place of every piece of every document in training sequences of 2048 tokens."""
    return packing.pack_documents(read_table(spark, sf_dir, "documents"), packing.tokenizer_text()).drop("ids")
