"""Streaming jobs over a folder of raw tables: run to completion, return the result.

The raw table file is read as a file stream.  All files that have arrived are
taken together, up to ``BATCH_BYTES`` in one micro-batch, because each
micro-batch looks through the stored state once.  Progress and state live under the
session's shared work folder, so a stopped job restarted on the same
folders resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from switchboard import rules
from switchboard.plans.cleaning import clean_interactions
from switchboard.schemas import RAW_INTERACTION, RAW_SURVEY
from switchboard.session import work_path
from switchboard.sources import read_raw
from switchboard.sources.io import conform
from switchboard.streaming import cleaning as sc


BATCH_BYTES = 8 << 30  # of raw files in one micro-batch; a stopped run repeats at most so much


def raw_stream(spark: SparkSession, folder: str, table: str, files_per_batch: int | None = 1) -> DataFrame:
    """A file stream of one raw table: the file, or all part files of the folder, ``<table>*.parquet`` in ``folder``.

    A micro-batch takes ``files_per_batch`` files or, with None, files of ``BATCH_BYTES`` together.
    """
    schema = {"interaction": RAW_INTERACTION, "survey_report": RAW_SURVEY}[table]
    limit = ("maxFilesPerTrigger", files_per_batch) if files_per_batch else ("maxBytesPerTrigger", BATCH_BYTES)
    return conform(spark.readStream.schema(schema).option(*limit).parquet(f"{folder}/{table}*.parquet"), schema)


def stream_clean_interactions(spark: SparkSession, base: str, seed: int = rules.DEFAULT_SEED,
                              state: str | None = None) -> DataFrame:
    """Clean raw interactions as a stream; return the final clean table."""
    root = state or work_path(spark, "stream_interactions")
    sc.run_interaction_stream(raw_stream(spark, base, "interaction", None), f"{root}/state", f"{root}/checkpoint", seed)
    return sc.latest_interactions(spark, f"{root}/state")


def stream_monthly_interactions(spark: SparkSession, base: str, seed: int = rules.DEFAULT_SEED,
                                state: str | None = None) -> DataFrame:
    """Monthly interaction KPIs maintained from a raw interaction stream."""
    root = state or work_path(spark, "stream_monthly")
    sc.run_interaction_stream(raw_stream(spark, base, "interaction", None), f"{root}/state", f"{root}/checkpoint", seed)
    return sc.monthly_from_state(spark, f"{root}/state")


def stream_clean_surveys(spark: SparkSession, base: str, seed: int = rules.DEFAULT_SEED,
                         state: str | None = None) -> DataFrame:
    """Clean raw surveys as a stream, one row per survey id; return the final table."""
    root = state or work_path(spark, "stream_surveys")
    # written once, so that no micro-batch cleans the interactions again
    clean_interactions(read_raw(spark, base, "interaction"), seed).write.mode("overwrite").parquet(f"{root}/contacts")
    ci = spark.read.parquet(f"{root}/contacts")
    sc.run_survey_stream(raw_stream(spark, base, "survey_report", None), ci, f"{root}/out", f"{root}/checkpoint", seed)
    return sc.read_survey_output(spark, f"{root}/out")
