"""Streaming cleaners whose final state equals the batch cleaners' output.

Progress is kept by Structured Streaming checkpoints; every micro-batch
writes only folders named after its batch id, overwriting them, so a batch
replayed after a restart replaces its own output instead of adding to it.

Interactions need every copy of an id to rank it, so the stream keeps a log
of kept raw rows and, per micro-batch, re-cleans only the ids that batch
touched, storing a new version of their rows.  The table is the latest
version of each id.  The monthly KPIs are maintained from the same change:
the old version's rows leave their months and the new version's rows enter.

Surveys keep the first copy of each survey id with ``dropDuplicates`` on the
stream, whose seen-id state lives in the checkpointed state store.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.operators.dedup import dedup_suffix
from switchboard.operators.kpi import mom_growth
from switchboard.plans.cleaning import (
    SURVEY_DONOR, agent_donor_lookup, interaction_columns, required_interactions,
    required_surveys, survey_columns,
)
from switchboard.operators.lookup import lookup_fill
from switchboard.schemas import CLEAN_INTERACTION, CLEAN_SURVEY, RAW_INTERACTION
from switchboard.sources.io import conform


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    return fs.exists(p)


def _versions(spark: SparkSession, state: str) -> DataFrame | None:
    path = f"{state}/versions"
    return spark.read.parquet(path) if _exists(spark, path) else None


def latest_interactions(spark: SparkSession, state: str) -> DataFrame:
    """The current clean interaction table: the newest version of every id."""
    v = _versions(spark, state)
    if v is None:
        return spark.createDataFrame([], CLEAN_INTERACTION)
    # ids of a single version, nearly all as a rule, need no lookup
    newest = v.groupBy("__base").agg(F.max("__epoch").alias("__newest"), F.min("__epoch").alias("__oldest")) \
              .where("__oldest < __newest").drop("__oldest")
    return v.join(newest, "__base", "left").where(F.coalesce("__newest", "__epoch") == F.col("__epoch")) \
            .select(*CLEAN_INTERACTION.fieldNames())


def _monthly_delta(rows: DataFrame, sign: int) -> DataFrame:
    s = F.lit(sign)

    def part(c):
        v = F.col(c).cast("decimal(28,2)")
        return [F.sum(F.when(v.isNotNull(), s * v)).alias(f"sum_{c}"),
                F.sum(F.when(v.isNotNull(), s)).alias(f"n_{c}")]
    return rows.groupBy(F.date_format("interaction_date", "yyyy-MM").alias("month")).agg(
        F.sum(s).alias("rows"), *part("handle_time_seconds"), *part("hold_time_seconds"),
        *part("wrap_time_seconds"))


def process_interaction_batch(batch: DataFrame, epoch: int, state: str,
                              seed: int = rules.DEFAULT_SEED,
                              mgr_default: str = rules.MANAGER_DEFAULT) -> None:
    """Fold one micro-batch of raw interactions into the stored state."""
    spark = batch.sparkSession
    kept = required_interactions(conform(batch, RAW_INTERACTION))
    kept.write.mode("overwrite").parquet(f"{state}/log/__epoch={epoch}")
    added = spark.read.schema(RAW_INTERACTION).parquet(f"{state}/log/__epoch={epoch}")
    touched = added.select("interaction_id").distinct()
    # only earlier rows must be searched for the ids of this batch
    before = spark.read.parquet(f"{state}/log").where(F.col("__epoch") < epoch).drop("__epoch")
    rows = added.unionByName(before.join(touched, "interaction_id", "left_semi")) if epoch else added
    ranked = dedup_suffix(rows.withColumn("__base", F.col("interaction_id")), "interaction_id", "handle_time_seconds")
    clean = interaction_columns(ranked, seed, mgr_default, carry=["__base"])
    old = _versions(spark, state)
    clean.withColumn("__epoch", F.lit(epoch)).write.mode("overwrite").parquet(
        f"{state}/versions/__epoch={epoch}")
    new_rows = spark.read.parquet(f"{state}/versions/__epoch={epoch}")
    delta = _monthly_delta(new_rows, 1)
    if old is not None:
        old = old.where(F.col("__epoch") < epoch)
        newest = old.join(touched.withColumnRenamed("interaction_id", "__base"), "__base", "left_semi") \
                    .groupBy("__base").agg(F.max("__epoch").alias("__epoch"))
        prev = old.join(newest, ["__base", "__epoch"])
        delta = delta.unionByName(_monthly_delta(prev, -1))
    delta.withColumn("__epoch", F.lit(epoch)).write.mode("overwrite").parquet(
        f"{state}/monthly/__epoch={epoch}")


def monthly_from_state(spark: SparkSession, state: str) -> DataFrame:
    """Monthly interaction KPIs from the stored per-batch deltas."""
    path = f"{state}/monthly"
    if not _exists(spark, path):
        return spark.createDataFrame([], "month string, total_interactions bigint, avg_aht double, "
                                         "avg_hold double, avg_wrap double, mom_growth double")
    d = spark.read.parquet(path)
    cols = ["handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"]
    g = d.groupBy("month").agg(F.sum("rows").alias("total_interactions"),
                               *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in cols],
                               *[F.sum(f"n_{c}").alias(f"n_{c}") for c in cols])
    g = g.where(F.col("total_interactions") > 0)
    means = {f"avg_{n}": F.try_divide(F.col(f"sum_{c}").cast("double"), F.col(f"n_{c}"))
             for n, c in zip(("aht", "hold", "wrap"), cols)}
    g = g.select("month", F.col("total_interactions").cast("bigint").alias("total_interactions"),
                 *[v.alias(k) for k, v in means.items()])
    return mom_growth(g, "total_interactions").orderBy("month")


def run_interaction_stream(source: DataFrame, state: str, checkpoint: str,
                           seed: int = rules.DEFAULT_SEED) -> None:
    """Process every available raw row of ``source`` (a streaming DataFrame), then stop."""
    q = (source.writeStream.foreachBatch(lambda df, e: process_interaction_batch(df, e, state, seed))
         .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    q.awaitTermination()


def run_survey_stream(source: DataFrame, interactions_clean: DataFrame, out: str, checkpoint: str,
                      seed: int = rules.DEFAULT_SEED, mgr_default: str = rules.SURVEY_MANAGER_DEFAULT) -> None:
    """Clean a raw survey stream into a Parquet folder, one row per survey id."""
    kept = required_surveys(source).dropDuplicates(["survey_id"])
    donors = agent_donor_lookup(interactions_clean)
    j = lookup_fill(kept, donors, F.trim(F.col("agent_id")), "agent_id", SURVEY_DONOR)
    clean = survey_columns(j, seed, mgr_default)
    q = (clean.writeStream.format("parquet").option("path", out)
         .option("checkpointLocation", checkpoint).outputMode("append")
         .trigger(availableNow=True).start())
    q.awaitTermination()


def read_survey_output(spark: SparkSession, out: str) -> DataFrame:
    """The streamed clean survey table."""
    if not _exists(spark, out):
        return spark.createDataFrame([], CLEAN_SURVEY)
    return spark.read.schema(CLEAN_SURVEY).parquet(out)
