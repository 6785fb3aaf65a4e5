"""Dashboard report tables built from the clean tables and the KPIs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from switchboard import rules
from switchboard.functions import exact_mean, rate_pct, round_half_up, title_case
from switchboard.operators import kpi


def category_share(ci: DataFrame, cols=("channel", "call_disposition", "shift")) -> DataFrame:
    """Count and share of all rows per (column, label)."""
    long = ci.select(*cols).unpivot([], list(cols), "column_name", "value")
    g = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("rows"))
    total = F.sum("rows").over(Window.partitionBy("column_name"))
    return g.withColumn("share_pct", round_half_up(rate_pct(F.col("rows"), total), 2))


def interaction_breakdown(ci: DataFrame, by) -> DataFrame:
    """Contacts, mean handle time (seconds and minutes) and callback rate per value of ``by``.

    ``by`` is a column name or Column; one partial aggregate serves every
    figure, and a caller selecting fewer figures lets Catalyst drop the rest.
    """
    n = F.count(F.lit(1))
    cb = F.count_if(F.col("callback_flag") == "Yes")
    g = ci.groupBy(by).agg(n.alias("interactions"), exact_mean("handle_time_seconds").alias("avg_aht"),
                           cb.alias("callbacks"), round_half_up(rate_pct(cb, n), 2).alias("callback_rate"))
    return g.withColumn("avg_aht_min", round_half_up(F.col("avg_aht") / 60, 1))


def aht_by_team(ci: DataFrame) -> DataFrame:
    """Mean handle time and contacts per team, after title-casing team names."""
    return interaction_breakdown(ci, title_case("team_name").alias("team_name")).select(
        "team_name", "interactions", "avg_aht", "avg_aht_min")


def callback_by_channel(ci: DataFrame) -> DataFrame:
    """Callback rate per channel."""
    return interaction_breakdown(ci, "channel").select("channel", "interactions", "callbacks", "callback_rate")


def dsat_breakdown(cs: DataFrame, dims=("country", "channel")) -> DataFrame:
    """CSAT and DSAT per value of each dimension."""
    long = cs.select("csat_score", "dsat_flag", *dims).unpivot(
        ["csat_score", "dsat_flag"], list(dims), "dimension", "value")
    return long.groupBy("dimension", "value").agg(*kpi.dsat_aggs())


def quality_trend(cp: DataFrame) -> DataFrame:
    """Monthly knowledge-check and NICE means."""
    return (cp.groupBy("month")
              .agg(round_half_up(exact_mean("kc_quiz_score"), 2).alias("avg_kc"),
                   round_half_up(exact_mean("nice_evaluation_score"), 2).alias("avg_nice"),
                   F.count(F.lit(1)).alias("rows"))
              .orderBy("month"))


def staffing_summary(cw: DataFrame) -> DataFrame:
    """Agents scheduled, present and the gap per team."""
    return (cw.groupBy("team_name")
              .agg(F.sum("agents_scheduled").alias("scheduled"),
                   F.sum("agents_present").alias("present"),
                   F.count(F.lit(1)).alias("days"))
              .withColumn("gap", F.col("scheduled") - F.col("present"))
              .select("team_name", "scheduled", "present", "gap", "days"))


def survey_rate(cs: DataFrame, ci: DataFrame) -> DataFrame:
    """Surveys per hundred interactions, a plain ratio of two counts."""
    interactions = ci.agg(F.count(F.lit(1))).scalar()
    s = cs.agg(F.count(F.lit(1)).alias("surveys")).select("surveys", interactions.alias("interactions"))
    return s.withColumn(
        "survey_rate_pct", round_half_up(rate_pct(F.col("surveys"), F.col("interactions")), 2))


TARGET_SCHEMA = T.StructType([T.StructField("kpi", T.StringType()),
                              T.StructField("target_low", T.DoubleType()),
                              T.StructField("target_high", T.DoubleType())])


def targets_frame(spark: SparkSession, targets=rules.TARGETS) -> DataFrame:
    """The target table as a small DataFrame."""
    rows = [(k, None if lo is None else float(lo), None if hi is None else float(hi))
            for k, (lo, hi) in targets.items()]
    return spark.createDataFrame(rows, TARGET_SCHEMA)


def headline_values(ci, cs, cp, cw) -> DataFrame:
    """One row holding every KPI the scorecard compares with a target."""
    i = kpi.interaction_headline(ci).select(
        "resolution_rate", "callback_rate", "abandonment_rate",
        (F.col("avg_aht") / 60).alias("aht_min"))
    s = kpi.survey_headline(cs).select(
        (F.col("avg_csat_raw") / 6 * 100).alias("csat_of_max"), "dsat_rate")
    p = kpi.performance_kpis(cp).select(F.col("avg_adherence").alias("perf_adherence"),
                                        F.col("avg_kc").alias("kc"))
    w = kpi.schedule_kpis(cw).select(F.col("avg_adherence").alias("schedule_adherence"),
                                     F.col("avg_shrinkage").alias("shrinkage"),
                                     F.col("avg_absenteeism").alias("absenteeism"))
    return i.select("*", *[t.select(c).scalar().alias(c) for t in (s, p, w) for c in t.columns])


def benchmark_scorecard(ci, cs, cp, cw, targets=rules.TARGETS) -> DataFrame:
    """Each headline KPI beside its target range, labelled below, within or above."""
    vals = headline_values(ci, cs, cp, cw)
    names = list(targets)
    long = vals.select(*[F.col(n).cast("double").alias(n) for n in names]).unpivot(
        [], names, "kpi", "value")
    t = F.broadcast(targets_frame(ci.sparkSession, targets))
    j = long.join(t, "kpi", "left")
    status = (F.when(F.col("target_low").isNotNull() & (F.col("value") < F.col("target_low")), "below")
              .when(F.col("target_high").isNotNull() & (F.col("value") > F.col("target_high")), "above")
              .otherwise("within"))
    return j.select("kpi", "value", "target_low", "target_high", status.alias("status"))


def monthly_trend_board(ci, cs, cp, cw) -> DataFrame:
    """One row per month joining the four monthly trend tables (each a few dozen rows)."""
    mi = kpi.monthly_interactions(ci).select("month", "total_interactions", "avg_aht", "mom_growth")
    mc = kpi.monthly_csat(cs).select("month", "avg_csat", "dsat_rate")
    mp = kpi.monthly_performance(cp).select("month", F.col("avg_adherence").alias("perf_adherence"))
    ms = kpi.monthly_schedule(cw).select("month", F.col("avg_adherence").alias("schedule_adherence"),
                                         "avg_absenteeism")
    out = mi.join(mc, "month", "full").join(mp, "month", "full").join(ms, "month", "full")
    return out.select("month", "total_interactions", "avg_aht", "mom_growth", "avg_csat", "dsat_rate",
                      "perf_adherence", "schedule_adherence", "avg_absenteeism").orderBy("month")


def agent_scorecard(ci, cs, cp) -> DataFrame:
    """Per agent: contacts and mean handle time, surveys and mean CSAT, performance rows
    and mean adherence.

    Each side is aggregated to one row per agent before the joins, so the
    busiest agent is combined map-side and the joins see small inputs.
    """
    i = ci.groupBy("agent_id").agg(F.count(F.lit(1)).alias("interactions"),
                                   exact_mean("handle_time_seconds").alias("avg_aht"))
    s = cs.groupBy("agent_id").agg(F.count(F.lit(1)).alias("surveys"),
                                   exact_mean("csat_score").alias("avg_csat"))
    p = cp.groupBy(F.col("employee_id").alias("agent_id")).agg(
        F.count(F.lit(1)).alias("perf_rows"), exact_mean("schedule_adherence_pct").alias("avg_adherence"))
    out = i.join(s, "agent_id", "full").join(p, "agent_id", "full")
    return out.select("agent_id",
                      F.coalesce("interactions", F.lit(0)).alias("interactions"), "avg_aht",
                      F.coalesce("surveys", F.lit(0)).alias("surveys"), "avg_csat",
                      F.coalesce("perf_rows", F.lit(0)).alias("perf_rows"), "avg_adherence")
