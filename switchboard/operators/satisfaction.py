"""What goes along with satisfied and dissatisfied customers: words of their comments, measures of their agents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import exact_mean, rate_pct

#: Performance measures, each with its highest valid value and a value that stands for a missing one.
MEASURES = {
    "schedule_adherence_pct": (100, None), "resource_utilization_pct": (100, None), "comms_audit_score": (100, None),
    "nice_evaluation_score": (100, None), "kc_quiz_score": (100, None), "aht_seconds": (None, 9999),
    "total_callbacks": (None, None), "callback_rate_pct": (None, None), "average_hold_time_seconds": (None, None),
}


def comment_terms(surveys: DataFrame) -> DataFrame:
    """Per word of the comments of clean surveys: surveys that use it, their mean score and their share of dissatisfied.

    A word is a longest run of letters in lower case and counts once a survey.
    ``lift`` compares the share with that of all surveys with a comment.
    """
    said = surveys.where(F.col("verbatim_comment").isNotNull())
    words = F.array_distinct(F.transform(F.regexp_extract_all("verbatim_comment", F.lit(r"\p{L}+"), F.lit(0)), F.lower))
    unhappy = rate_pct(F.count_if(F.col("dsat_flag") == "Yes"), F.count("*"))
    usual = said.agg(unhappy.alias("rate")).select("rate").scalar()
    return said.select(F.explode(words).alias("word"), "csat_score", "dsat_flag").groupBy("word").agg(
        F.count("*").alias("surveys"), exact_mean("csat_score").alias("avg_csat"), unhappy.alias("dsat_rate")).withColumn(
        "lift", F.try_divide("dsat_rate", usual))


def csat_drivers(surveys: DataFrame, performance: DataFrame) -> DataFrame:
    """Per performance measure, how its mean per agent correlates with the agent's mean satisfaction score.

    ``surveys`` are clean, ``performance`` raw, since its gaps are filled
    without regard to the agent; values that cannot be are left out. Every
    agent weighs the same. NULL with fewer than two agents, or where all agree.
    """
    def valid(c: str):
        highest, stand_in = MEASURES[c]
        good = F.col(c) >= 0
        if highest is not None:
            good = good & (F.col(c) <= highest)
        return F.when(good & (F.col(c) != stand_in) if stand_in is not None else good, F.col(c))

    scores = surveys.groupBy("agent_id").agg(exact_mean("csat_score").alias("csat")).where("csat is not null")
    agents = performance.groupBy(F.trim("employee_id").alias("agent_id")).agg(*[F.avg(valid(c)).alias(c) for c in MEASURES])
    both = scores.join(agents.where("agent_id <> ''"), "agent_id")
    rows = []
    for c in MEASURES:
        csat = F.when(F.col(c).isNotNull(), F.col("csat"))
        varied = (F.min(c) < F.max(c)) & (F.min(csat) < F.max(csat))
        rows.append(F.struct(F.lit(c).alias("measure"), F.count(c).alias("agents"), F.when(
            varied, F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.corr(c, "csat")))).alias("correlation")))
    return both.agg(F.array(*rows).alias("rows")).select(F.explode("rows").alias("r")).select("r.*")
