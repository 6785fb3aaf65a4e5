"""Interaction cleaning in committed batches that a stopped run can resume.

The copies of every id are ranked once, over all kept rows.  The ranked rows are
staged, partitioned by a batch number taken from a hash of id and rank, so an id
with more copies than a batch holds spreads over several.  As many batches as the
cluster can work on go side by side: they read only their own staged partitions,
are cleaned, written each to its own partition of the typed table (overwriting,
so a batch re-run after a crash never doubles rows), and recorded in a commit
log.  A restart skips committed batches.  Missing dates are filled once every
batch is in.
"""

from __future__ import annotations

import json
import math

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.operators.dedup import suffix_rank, suffixed
from switchboard.operators.impute import impute_date
from switchboard.plans.cleaning import interaction_columns, required_interactions
from switchboard.schemas import CLEAN_INTERACTION


class Stopped(RuntimeError):
    """Raised when a run is told to stop after a number of batches."""


BATCHES_PER_CORE = 4  # written by one job; a stopped run repeats at most these
PLAN, COMMIT = "batches int, batch_rows int", "batch int, rows long"


def _read_json(spark, path: str, schema: str) -> list:
    """Rows of a small JSON table; none if it does not exist yet. Any other fault is raised."""
    try:
        return spark.read.schema(schema).json(path).collect()
    except AnalysisException as e:
        if e.getCondition() != "PATH_NOT_FOUND":
            raise
        return []


def _batch(batches: int):
    return F.pmod(F.xxhash64("interaction_id", "__rank"), F.lit(batches)).cast("int")


def plan_batches(ranked: DataFrame, batch_rows: int) -> int:
    """Smallest number of hash batches whose largest batch holds <= ``batch_rows`` rows."""
    n = ranked.count()
    nb = max(1, math.ceil(n / max(1, int(batch_rows * 0.8))))
    while True:
        biggest = (ranked.groupBy(_batch(nb).alias("b"))
                       .count().agg(F.max("count")).first()[0]) or 0
        if biggest <= batch_rows:
            return nb
        nb = math.ceil(nb * 1.25) + 1


def committed(spark, base: str) -> dict[int, int]:
    """Committed batch -> rows written, from the commit log."""
    return {r["batch"]: r["rows"] for r in _read_json(spark, f"{base}/commits", COMMIT)}


def clean_interactions_in_batches(raw: DataFrame, base: str, batch_rows: int = 200_000,
                                  seed: int = rules.DEFAULT_SEED,
                                  mgr_default: str = rules.MANAGER_DEFAULT,
                                  stop_after: int | None = None) -> DataFrame:
    """Clean all raw interactions in batches under ``base``; return the final table.

    ``stop_after`` stops the run (raising :class:`Stopped`) after that many
    newly committed batches, which is how a crash is simulated.
    """
    spark = raw.sparkSession
    plan = _read_json(spark, f"{base}/plan", PLAN)
    if plan:
        nb = int(plan[0]["batches"])
    else:
        ranked = suffixed(suffix_rank(required_interactions(raw), "interaction_id", "handle_time_seconds"), "interaction_id")
        ranked.write.mode("overwrite").parquet(f"{base}/ranked")
        ranked = spark.read.parquet(f"{base}/ranked")
        nb = plan_batches(ranked, batch_rows)
        staged = ranked.withColumn("batch", _batch(nb)).drop("__rank")
        staged.repartition("batch").write.mode("overwrite").partitionBy("batch").parquet(f"{base}/staged")
        spark.createDataFrame([(nb, batch_rows)], PLAN) \
             .coalesce(1).write.mode("overwrite").json(f"{base}/plan")
    done = committed(spark, base)
    left = [b for b in range(nb) if b not in done]
    now = left if stop_after is None else left[:stop_after]
    staged = spark.read.parquet(f"{base}/staged")
    together = BATCHES_PER_CORE * spark.sparkContext.defaultParallelism
    for i in range(0, len(now), together):
        group = now[i:i + together]
        part = staged.where(F.col("batch").isin(group))
        interaction_columns(part, seed, mgr_default, fill_dates=False, carry=["batch"]).write.mode("overwrite").option(
            "partitionOverwriteMode", "dynamic").partitionBy("batch").parquet(f"{base}/table")
        rows = dict(spark.read.parquet(f"{base}/table").where(F.col("batch").isin(group)).groupBy("batch").count().collect())
        spark.createDataFrame([(b, rows.get(b, 0)) for b in group], COMMIT).coalesce(1) \
             .write.mode("append").json(f"{base}/commits")
    if len(now) < len(left):
        raise Stopped(f"stopped after {len(now)} batches")
    table = spark.read.parquet(f"{base}/table")
    filled = table.withColumn("interaction_date", impute_date(
        F.col("interaction_date"), rules.FILL_START, rules.INTERACTION_FILL_DAYS, seed, "interaction_date",
        [F.col("interaction_id")]))
    final = f"{base}/final"
    filled.select(*CLEAN_INTERACTION.fieldNames()).write.mode("overwrite").parquet(final)
    return spark.read.parquet(final)


def commit_log_matches(spark, base: str) -> bool:
    """Whether the commit log's row counts equal the rows stored per batch."""
    log = committed(spark, base)
    stored = {int(r["batch"]): int(r["count"]) for r in
              spark.read.parquet(f"{base}/table").groupBy("batch").count().collect()}
    return {b: n for b, n in log.items() if n} == stored


def describe_plan(spark, base: str) -> str:
    """The stored batch plan as JSON text."""
    rows = _read_json(spark, f"{base}/plan", PLAN)
    return json.dumps(rows[0].asDict()) if rows else "{}"
