"""Preparing the clean tables for exploration, and the measure lists explored."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import normalize_time, title_case
from switchboard.operators.columns import melt_measures, replace_values
from switchboard.operators.impute import impute_constant, impute_median

DURATIONS = ["handle_time_seconds", "hold_time_seconds", "wrap_time_seconds"]
PERFORMANCE_MEASURES = ["schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                        "nice_evaluation_score", "kc_quiz_score", "aht_seconds", "total_callbacks",
                        "callback_rate_pct", "average_hold_time_seconds"]
SCHEDULE_MEASURES = ["scheduled_hours", "actual_hours", "adherence_pct", "shrinkage_pct",
                     "agents_scheduled", "agents_present"]


def prepare_eda_interactions(ci: DataFrame) -> DataFrame:
    """Clean time text, drop rows without a time, fill location and domain, then
    median-fill the durations (the drop comes first, so medians see the kept rows)."""
    df = ci.withColumn("interaction_time", normalize_time("interaction_time")) \
           .where(F.col("interaction_time").isNotNull())
    df = impute_constant(df, {"agent_location": "Other", "domain": "Unknown"})
    return impute_median(df, DURATIONS)


def prepare_eda_surveys(cs: DataFrame) -> DataFrame:
    """Relabel the country ``'United States'`` as ``'U.S.'``; everything else unchanged."""
    return replace_values(cs, "country", {"United States": "U.S."})


def prepare_eda_performance(cp: DataFrame) -> DataFrame:
    """Median-fill the measures and title-case team and manager names."""
    df = impute_median(cp, PERFORMANCE_MEASURES)
    return df.withColumn("team_name", title_case("team_name")) \
             .withColumn("manager_name", title_case("manager_name"))


def prepare_eda_schedule(cw: DataFrame) -> DataFrame:
    """Drop undated rows, median-fill the measures, title-case names."""
    df = impute_median(cw.where(F.col("date").isNotNull()), SCHEDULE_MEASURES)
    return df.withColumn("team_name", title_case("team_name")) \
             .withColumn("manager_name", title_case("manager_name"))


def prepare_eda(tables: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """All four clean tables (keyed by raw table name) prepared for exploration."""
    steps = {"interaction": prepare_eda_interactions, "survey_report": prepare_eda_surveys,
             "performance": prepare_eda_performance, "schedule_adherence": prepare_eda_schedule}
    return {name: steps[name](df) for name, df in tables.items()}


# Measures summarised by describe_numeric, per prepared table.
DESCRIBED = {
    "interaction": ["handle_time_seconds"],
    "survey_report": ["csat_score"],
    "performance": ["schedule_adherence_pct", "resource_utilization_pct", "comms_audit_score",
                    "nice_evaluation_score", "kc_quiz_score", "aht_seconds", "callback_rate_pct"],
    "schedule_adherence": SCHEDULE_MEASURES,
}

# Histogram bin counts per (table, measure).
HISTOGRAM_BINS = {
    ("interaction", "handle_time_seconds"): 50,
    **{("performance", c): 20 for c in ["schedule_adherence_pct", "resource_utilization_pct",
                                        "comms_audit_score", "nice_evaluation_score",
                                        "kc_quiz_score", "callback_rate_pct"]},
    ("schedule_adherence", "adherence_pct"): 20,
    ("schedule_adherence", "shrinkage_pct"): 20,
}

# Categorical columns counted by value_counts, per prepared table.
COUNTED = {
    "interaction": ["channel", "country", "shift", "call_disposition", "callback_flag"],
    "survey_report": ["country", "channel", "dsat_flag"],
    "performance": ["team_name", "manager_name"],
    "schedule_adherence": ["team_name", "manager_name"],
}

# Box-plot series: (table, measure, group column or None for overall).
BOX_SERIES = [
    ("interaction", "handle_time_seconds", None),
    ("survey_report", "csat_score", "country"),
    ("performance", "aht_seconds", "team_name"),
    ("performance", "nice_evaluation_score", "team_name"),
    ("schedule_adherence", "adherence_pct", "team_name"),
    ("schedule_adherence", "shrinkage_pct", "manager_name"),
]


def box_long(prepared: dict[str, DataFrame], series=BOX_SERIES) -> DataFrame:
    """(measure, group, value) rows for the box-plot series."""
    frames = []
    for table, measure, group in series:
        g = F.lit("all") if group is None else F.col(group)
        frames.append(prepared[table].select(F.lit(measure).alias("measure"), g.alias("group"),
                                             F.col(measure).cast("double").alias("value"))
                      .where(F.col("value").isNotNull()))
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def compare_long(ps: DataFrame) -> DataFrame:
    """Hours and agent pairs, complete rows only, reshaped to (pair, type, value)."""
    tagged = ps.withColumn("pair", F.lit("hours"))
    hours = melt_measures(tagged, ["scheduled_hours", "actual_hours"], ["pair"])
    agents = melt_measures(tagged.withColumn("pair", F.lit("agents")), ["agents_scheduled", "agents_present"], ["pair"])
    return hours.unionByName(agents)
