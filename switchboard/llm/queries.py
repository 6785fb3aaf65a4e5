"""Ready-to-run corpus jobs over the ``documents``, ``embeddings`` and ``labels`` tables of a folder.

Each takes (spark, folder) and returns one row per document, or per query and
rank for the search, with digests derived from what the operators return.
"""

from __future__ import annotations

import os
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.clusters import cluster_vectors
from switchboard.llm.fingerprints import edited_neighbours
from switchboard.llm.jaccard import near_duplicates
from switchboard.llm.language import identify_language, train_models
from switchboard.llm.mixing import mix_sources
from switchboard.llm.phrases import remove_repeats
from switchboard.llm.pieces import encode_pieces
from switchboard.llm.privacy import KINDS as PERSONAL, scan_personal_data
from switchboard.llm.ranking import rank_documents
from switchboard.llm.sampling import held_out
from switchboard.llm.search import top_products
from switchboard.llm.secrets import BASE, scan_secrets, written
from switchboard.llm.store import stored
from switchboard.llm.suffixes import repeated_stretches
from switchboard.llm.toxicity import score_toxicity, train_toxicity


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def piece_digests(spark: SparkSession, folder: str) -> DataFrame:
    """Token count and digests of the ids and of the decoded text of every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    coded = encode_pieces(_table(spark, folder, "documents"), model)
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(F.encode("decoded", "UTF-8"), 256).alias("decoded_sha256"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Words that a mix by source weights takes of every document and where they go, with its source's size and target."""
    return mix_sources(_table(spark, folder, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "rounds", "part", "shards", "place")


def language_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Predicted language of every document by models learned from the labelled documents not held out."""
    docs = _table(spark, folder, "documents")
    return identify_language(docs.select("doc_id", "text"), train_models(docs)).select(
        "doc_id", held_out("doc_id").alias("held_out"), "lang_pred", "score", "entropy", "rejected")


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity score of every document by a classifier learned from the labels not held out."""
    docs = _table(spark, folder, "documents")
    scored = score_toxicity(docs, train_toxicity(docs, _table(spark, folder, "labels")))
    return scored.select("doc_id", held_out("doc_id").alias("held_out"), "score", "predicted")


def top_inner_products(spark: SparkSession, folder: str) -> DataFrame:
    """For every twentieth embedding, the 20 others of the largest inner product, components in whole 64ths.

    Embeddings with null or non-finite components take no part.
    """
    # rounding down gives whole numbers, which would make NaN and infinity look like any other component
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 64).cast("double"))).alias("v"))
    return top_products(vectors, F.col("vec_id") % 20 == 0, 20, "vec_id", "v").select(
        "query_id", "rank", "vec_id", F.col("score").cast("long"))


def secret_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Credentials in every document: counts per kind, a digest of the plain finds, and all spans."""
    found = scan_secrets(_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in BASE]
    return found.select(
        "doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
        written(F.array_sort(F.concat("base_spans", "added_spans"))).alias("spans"),
        F.size("live_spans").cast("long").alias("n_live"))


def spot_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint of every document and of an edit of it, and how alike they and the next document's are."""
    return edited_neighbours(_table(spark, folder, "documents"))


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Group of near copies that every document belongs to, by shared runs of five words."""
    return near_duplicates(_table(spark, folder, "documents"))


def repeated_phrase_removal(spark: SparkSession, folder: str) -> DataFrame:
    """Words of every document, how many stand in passages repeated elsewhere, and a digest of the others."""
    return remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2(F.encode("kept", "UTF-8"), 256).alias("kept_sha256"))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Passages of 50 words or more that a document shares with another, or has twice."""
    return repeated_stretches(_table(spark, folder, "documents"))


def personal_data(spark: SparkSession, folder: str) -> DataFrame:
    """Personal data in every document: counts per kind, a digest of it, and all spans, revealing terms included."""
    found = scan_personal_data(_table(spark, folder, "documents"), keep=["doc_id"])
    counts = [F.expr(f"cast(size(filter(base_spans, s -> s.kind = '{k}')) as long)").alias(f"n_{k}") for k in PERSONAL[:4]]
    return found.select("doc_id", *counts, F.sha2(written(F.col("base_spans")), 256).alias("base_sha256"),
                        written(F.concat("base_spans", "added_spans")).alias("spans"))


def embedding_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Embeddings of 64 components in 16 clusters, in whole 64ths, with each cluster's sum of squared distances.

    Embeddings with null or non-finite components, or another number of them, take no part.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    vectors = _table(spark, folder, "embeddings").select("vec_id", F.when(finite, F.transform(
        "embedding", lambda x: F.floor(x.cast("double") * 64))).alias("v"))
    found = cluster_vectors(vectors, vector_col="v")
    rows = stored(found.rows, "clusters")
    digests = [(c, sha256(",".join(map(str, row)).encode()).hexdigest()) for c, row in enumerate(found.centroids.tolist())]
    inertia = rows.groupBy("cluster").agg(F.sum("distance").alias("cluster_inertia")).join(
        spark.createDataFrame(digests, "cluster int, centroid_sha256 string"), "cluster")
    total = rows.agg(F.sum("distance")).first()[0]
    # one row per cluster
    return rows.join(F.broadcast(inertia), "cluster").select(
        "vec_id", "cluster", "distance", "cluster_inertia", F.lit(total).cast("long").alias("inertia"), "centroid_sha256")


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The 20 best documents for every benchmark item, by shared terms."""
    return rank_documents(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))
