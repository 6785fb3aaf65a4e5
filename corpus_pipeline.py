"""Prepare documents for training: known languages, one of each group of copies, no live secrets, mixed, in pieces."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard.llm.jaccard import near_duplicates
from switchboard.llm.language import identify_language, train_models
from switchboard.llm.mixing import mix_sources
from switchboard.llm.pieces import encode_pieces
from switchboard.llm.secrets import masked, scan_secrets
from switchboard.llm.store import stored

COLUMNS = ["doc_id", "text", "lang", "source", "n_chars"]
SHARD_CHARS = 100_000_000  # mean text of a shard, in a mix of more than LEAST_SHARDS such shards
LEAST_SHARDS = 16


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in a language that the labelled ones teach; texts without letters and gibberish go."""
    return identify_language(docs.select(COLUMNS), train_models(docs)).where("not rejected").select(COLUMNS)


def one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Of every group of near copies the document of the smallest id, and of rows that repeat an id one."""
    groups = near_duplicates(docs)
    gone = groups.where("doc_id <> component_id").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").dropDuplicates(["doc_id"]).select(COLUMNS)


def without_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with a mark in place of every credential that looks live."""
    clean = scan_secrets(docs.select(COLUMNS)).withColumn("text", masked(F.col("text"), F.col("live_spans")))
    return clean.withColumn("n_chars", F.char_length("text").cast("long")).select(COLUMNS)


def in_shards(rows: DataFrame, shards: int) -> DataFrame:
    """One partition, and so one written file, for each ``shard``, its rows in the order of ``place``."""
    return rows.repartitionById(shards, F.col("shard")).sortWithinPartitions("place", "doc_id")


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the mix of sources takes them, each copy whole, shuffled.

    Every copy goes to the shard that the mix deals it to, so each shard holds its share of each source.
    """
    chars = docs.agg(F.sum("n_chars")).first()[0] or 0
    shards = max(LEAST_SHARDS, -(-chars // SHARD_CHARS))
    taken = mix_sources(docs, shards=shards, whole=True).where("taken > 0").select("doc_id", "shards", "place")
    copies = docs.select(COLUMNS).join(taken, "doc_id").select(
        *COLUMNS, "place", F.posexplode("shards").alias("copy", "shard"))
    return in_shards(copies.select(*COLUMNS, "shard", F.xxhash64("place", "copy").alias("place")), shards)


def in_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The token ids of every document and where each piece ends in its text, in the shards and order of the mix."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    shards = 1 + (docs.agg(F.max("shard")).first()[0] or 0)
    coded = encode_pieces(docs.select(F.struct("doc_id", "shard", "place").alias("row"), "text"), model, "row")
    return in_shards(coded.select(
        "row.doc_id", (F.octet_length("ids") / 4).cast("long").alias("n_tokens"), "ids", "piece_ends",
        "row.shard", "row.place"), shards)


STAGES = [
    ("language identification", known_language),
    ("n-gram Jaccard join", one_of_each_group),
    ("secret scan", without_secrets),
    ("source mix", mixed_sources),
    ("SentencePiece encoding", in_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the table ``documents``, each written before the next one reads it."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for _, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), "stage")
    return docs
