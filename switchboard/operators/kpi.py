"""Service KPIs of the clean tables.

Every KPI is a hash aggregate (partial on the map side, final after the
shuffle), so the busiest agent or team never lands in one task.  Means are
taken from exact decimal sums; rates divide by all rows and are x100; results
are rounded half up where the KPI is reported rounded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.functions import exact_mean, rate_pct, round_half_up, title_case

DISPOSITION_RATES = {
    "abandonment_rate": "Abandoned",
    "escalation_rate": "Escalated",
    "resolution_rate": "Resolved",
    "transfer_rate": "Transferred",
}


def _month(c) -> Column:
    return F.date_format(F.col(c), "yyyy-MM")


def interaction_headline(ci: DataFrame) -> DataFrame:
    """One row with every interaction headline figure, in a single scan."""
    n = F.count(F.lit(1))
    aggs = [n.alias("total_interactions"),
            exact_mean("handle_time_seconds").alias("avg_aht"),
            exact_mean("hold_time_seconds").alias("avg_hold"),
            exact_mean("wrap_time_seconds").alias("avg_wrap")]
    aggs += [round_half_up(rate_pct(F.count_if(F.col("call_disposition") == lab), n), 2).alias(name)
             for name, lab in DISPOSITION_RATES.items()]
    aggs.append(round_half_up(rate_pct(F.count_if(F.col("callback_flag") == "Yes"), n), 2)
                .alias("callback_rate"))
    return ci.agg(*aggs)


def interaction_kpis(ci: DataFrame) -> DataFrame:
    """Total contacts; mean handle, hold and wrap seconds, and minutes to 1 place."""
    h = interaction_headline(ci)
    return h.select("total_interactions", "avg_aht", "avg_hold", "avg_wrap",
                    *[round_half_up(F.col(c) / 60, 1).alias(f"{c}_min")
                      for c in ("avg_aht", "avg_hold", "avg_wrap")])


def disposition_rates(ci: DataFrame) -> DataFrame:
    """Abandonment, escalation, resolution and transfer rates over all rows."""
    return interaction_headline(ci).select(*DISPOSITION_RATES)


def callback_rate(ci: DataFrame) -> DataFrame:
    """Share of rows flagged ``'Yes'`` for a callback."""
    return interaction_headline(ci).select("callback_rate")


def channel_split(ci: DataFrame) -> DataFrame:
    """Contacts per channel with their share, largest first."""
    g = ci.groupBy("channel").agg(F.count(F.lit(1)).alias("interactions"))
    total = F.sum("interactions").over(Window.partitionBy())
    return (g.withColumn("share_pct", round_half_up(rate_pct(F.col("interactions"), total), 2))
             .orderBy(F.desc("interactions"), "channel"))


def monthly_interactions(ci: DataFrame) -> DataFrame:
    """Per month: contacts, mean times, and volume growth on the previous month present."""
    g = ci.groupBy(_month("interaction_date").alias("month")).agg(
        F.count(F.lit(1)).alias("total_interactions"),
        exact_mean("handle_time_seconds").alias("avg_aht"),
        exact_mean("hold_time_seconds").alias("avg_hold"),
        exact_mean("wrap_time_seconds").alias("avg_wrap"))
    return mom_growth(g, "total_interactions").orderBy("month")


def mom_growth(monthly: DataFrame, col: str, out: str = "mom_growth") -> DataFrame:
    """Percentage change from the previous month present; NULL for the first.

    Runs on the monthly aggregate (one row per month), so the unpartitioned
    window orders a few dozen rows, not the fact table.
    """
    prev = F.lag(col).over(Window.orderBy("month"))
    return monthly.withColumn(out, round_half_up((F.try_divide(F.col(col).cast("double"), prev) - 1) * 100, 2))


def survey_headline(cs: DataFrame) -> DataFrame:
    """Survey count, mean CSAT (out of 6), CSAT share (score >= 4) and DSAT rate."""
    n = F.count(F.lit(1))
    return cs.agg(n.alias("total_surveys"),
                  round_half_up(exact_mean("csat_score"), 2).alias("avg_csat"),
                  round_half_up(rate_pct(F.count_if(F.col("csat_score") >= 4), n), 2).alias("csat_pct"),
                  round_half_up(rate_pct(F.count_if(F.col("dsat_flag") == "Yes"), n), 2).alias("dsat_rate"),
                  exact_mean("csat_score").alias("avg_csat_raw"))


def survey_kpis(cs: DataFrame) -> DataFrame:
    """Headline survey figures."""
    return survey_headline(cs).drop("avg_csat_raw")


def csat_by(cs: DataFrame, by: str) -> DataFrame:
    """Mean CSAT (2 places) and number of scores per value of ``by``."""
    return cs.groupBy(by).agg(round_half_up(exact_mean("csat_score"), 2).alias("avg_csat"),
                              F.count("csat_score").alias("total_surveys"))


def csat_by_channel(cs: DataFrame) -> DataFrame:
    return csat_by(cs, "channel")


def csat_by_country(cs: DataFrame) -> DataFrame:
    return csat_by(cs, "country")


def dsat_aggs() -> list[Column]:
    n = F.count(F.lit(1))
    d = F.count_if(F.col("dsat_flag") == "Yes")
    return [round_half_up(exact_mean("csat_score"), 2).alias("avg_csat"), n.alias("total_surveys"),
            d.alias("dsat_count"), round_half_up(rate_pct(d, n), 2).alias("dsat_rate_pct")]


def csat_by_manager(cs: DataFrame) -> DataFrame:
    """Per manager, case ignored: mean CSAT, surveys, DSAT count and rate; best first."""
    g = cs.groupBy(F.lower("manager_name").alias("__k")).agg(
        F.min("manager_name").alias("manager_name"), *dsat_aggs())
    return g.drop("__k").orderBy(F.desc("avg_csat"), "manager_name")


def monthly_csat(cs: DataFrame) -> DataFrame:
    """Per month: mean CSAT (unrounded), surveys, DSAT count and rate."""
    n = F.count(F.lit(1))
    d = F.count_if(F.col("dsat_flag") == "Yes")
    return (cs.groupBy(_month("survey_date").alias("month"))
              .agg(exact_mean("csat_score").alias("avg_csat"), n.alias("total_surveys"),
                   d.alias("dsat_count"), round_half_up(rate_pct(d, n), 2).alias("dsat_rate"))
              .orderBy("month"))


PERF_MEASURES = {
    "avg_adherence": "schedule_adherence_pct",
    "avg_util": "resource_utilization_pct",
    "avg_nice": "nice_evaluation_score",
    "avg_kc": "kc_quiz_score",
    "avg_comms": "comms_audit_score",
    "avg_aht": "aht_seconds",
    "avg_callback": "callback_rate_pct",
}


def _perf_means(names) -> list[Column]:
    return [round_half_up(exact_mean(PERF_MEASURES[n]), 2).alias(n) for n in names]


def performance_kpis(cp: DataFrame) -> DataFrame:
    """Means of the seven performance measures, and AHT in minutes."""
    return cp.agg(*_perf_means(PERF_MEASURES),
                  round_half_up(exact_mean("aht_seconds") / 60, 1).alias("avg_aht_min"))


def with_title_team(df: DataFrame) -> DataFrame:
    return df.withColumn("team_name", title_case("team_name"))


def agent_performance(cp: DataFrame) -> DataFrame:
    """Per (id, name, team, manager): the seven means and summed callbacks."""
    keys = ["employee_id", "agent_name", "team_name", "manager_name"]
    return (with_title_team(cp).groupBy(*keys)
            .agg(*_perf_means(PERF_MEASURES),
                 F.coalesce(F.sum("total_callbacks"), F.lit(0)).cast("bigint").alias("total_callbacks")))


TEAM_MEASURES = ["avg_adherence", "avg_util", "avg_nice", "avg_kc", "avg_comms", "avg_aht"]


def team_performance(cp: DataFrame) -> DataFrame:
    """Per team (title-cased): six means, best adherence first."""
    return (with_title_team(cp).groupBy("team_name").agg(*_perf_means(TEAM_MEASURES))
            .orderBy(F.desc("avg_adherence"), "team_name"))


def monthly_performance(cp: DataFrame) -> DataFrame:
    """Per month: mean adherence, utilisation, NICE score and handle time."""
    return (cp.groupBy("month").agg(*_perf_means(["avg_adherence", "avg_util", "avg_nice", "avg_aht"]))
              .orderBy("month"))


def workforce_ratios(cs: DataFrame) -> DataFrame:
    """Per row: absenteeism and utilisation percentages (NULL for a zero divisor)."""
    sched = F.col("agents_scheduled").cast("double")
    absent = F.try_divide(sched - F.col("agents_present").cast("double"), sched) * 100
    util = F.try_divide(F.col("actual_hours").cast("double"), F.col("scheduled_hours").cast("double")) * 100
    return cs.withColumn("absenteeism_rate", absent).withColumn("utilization_pct", util)


def _sched_means(with_util: bool = True) -> list[Column]:
    out = [round_half_up(exact_mean("adherence_pct"), 2).alias("avg_adherence"),
           round_half_up(exact_mean("shrinkage_pct"), 2).alias("avg_shrinkage"),
           round_half_up(F.avg("absenteeism_rate"), 2).alias("avg_absenteeism")]
    if with_util:
        out.append(round_half_up(F.avg("utilization_pct"), 2).alias("avg_utilization"))
    return out


def schedule_kpis(cs: DataFrame) -> DataFrame:
    """Mean adherence, shrinkage, and the means of the per-row ratios."""
    return workforce_ratios(cs).agg(*_sched_means())


def team_schedule(cs: DataFrame) -> DataFrame:
    """The four schedule means per team (exact cleaned text)."""
    return workforce_ratios(cs).groupBy("team_name").agg(*_sched_means())


def team_schedule_check(cs: DataFrame) -> DataFrame:
    """Per team, case ignored: means and record counts, best adherence first."""
    g = cs.groupBy(F.lower("team_name").alias("__k")).agg(
        F.min("team_name").alias("team_name"),
        round_half_up(exact_mean("adherence_pct"), 2).alias("avg_adherence"),
        round_half_up(exact_mean("shrinkage_pct"), 2).alias("avg_shrinkage"),
        round_half_up(exact_mean("actual_hours"), 2).alias("avg_actual_hrs"),
        round_half_up(exact_mean("agents_present", 0), 2).alias("avg_agents_present"),
        F.count(F.lit(1)).alias("total_records"))
    return g.drop("__k").orderBy(F.desc("avg_adherence"), "team_name")


def monthly_schedule(cs: DataFrame) -> DataFrame:
    """Per month: mean adherence, shrinkage and absenteeism."""
    return (workforce_ratios(cs).groupBy(_month("date").alias("month"))
            .agg(*_sched_means(with_util=False)).orderBy("month"))


def _long(df: DataFrame, section: str) -> DataFrame:
    cols = df.columns
    return df.select(*[F.col(c).cast("double").alias(c) for c in cols]).unpivot(
        [], cols, "kpi", "value").select(F.lit(section).alias("section"), "kpi", "value")


def kpi_summary(ci: DataFrame, cs: DataFrame, cp: DataFrame, cw: DataFrame) -> DataFrame:
    """Every headline KPI as (section, kpi, value): four one-row aggregates, unpivoted."""
    i = interaction_headline(ci).select("total_interactions", "avg_aht", "avg_hold", "avg_wrap",
                                        *DISPOSITION_RATES, "callback_rate")
    s = survey_kpis(cs)
    p = performance_kpis(cp).drop("avg_aht_min")
    w = schedule_kpis(cw)
    return (_long(i, "interaction").unionByName(_long(s, "survey"))
            .unionByName(_long(p, "performance")).unionByName(_long(w, "schedule")))


def team_ranking(team_perf: DataFrame, exclude=("Team Eta",)) -> DataFrame:
    """Rank teams by adherence (ties share a rank), leaving out ``exclude``.

    The input has one row per team, so the global ordering runs over a small
    aggregate.
    """
    kept = team_perf.where(~F.col("team_name").isin(*exclude)) if exclude else team_perf
    w = Window.orderBy(F.desc("avg_adherence"))
    return kept.select("team_name", "avg_adherence", F.rank().over(w).cast("int").alias("rank"))


def hourly_contact_volume(ci: DataFrame) -> DataFrame:
    """Per hour of day (0-23) and channel: contacts, mean handle time and abandonment.

    The hour is read from the time text after dropping any day-count prefix;
    time text without a readable hour gives a NULL hour, kept as its own row
    so every contact is counted.  Staffing plans use this arrival profile, and
    the abandonment rate shows the hours where callers give up waiting.
    """
    n = F.count(F.lit(1))
    ab = F.count_if(F.col("call_disposition") == "Abandoned")
    t = F.trim(F.substring_index(F.trim(F.col("interaction_time")), "days ", -1))
    hour = F.regexp_extract(t, r"^(\d{1,2}):", 1)
    hour = F.when(hour != "", hour.cast("int"))
    hour = F.when((hour >= 0) & (hour <= 23), hour)
    return (ci.groupBy(hour.alias("hour"), F.col("channel"))
              .agg(n.alias("contacts"),
                   exact_mean("handle_time_seconds").alias("avg_aht"),
                   ab.alias("abandoned"),
                   round_half_up(rate_pct(ab, n), 2).alias("abandonment_rate"))
              .orderBy(F.col("hour").asc_nulls_last(), "channel"))


def repeat_contacts(ci: DataFrame, days: int = 7) -> DataFrame:
    """Per month: contacts, repeat contacts and the repeat-contact rate.

    A contact is a repeat contact when the same customer (``person_id``)
    contacts again within ``days`` days after it; of several contacts on one
    day, all but the last are followed on that day.  A high rate means issues
    are not solved on first contact.

    Contacts are first counted per customer and day (a partial aggregate),
    so even a customer holding a third of all contacts reaches the window
    as at most one row per day; the window then looks one day ahead.
    """
    per_day = ci.groupBy("person_id", "interaction_date").agg(F.count(F.lit(1)).alias("__n"))
    nxt = F.lead("interaction_date").over(Window.partitionBy("person_id").orderBy("interaction_date"))
    follow = F.coalesce(F.datediff(nxt, F.col("interaction_date")) <= days, F.lit(False))
    rep = per_day.select(_month("interaction_date").alias("month"), "__n",
                         (F.col("__n") - 1 + follow.cast("int")).alias("__r"))
    g = rep.groupBy("month").agg(F.sum("__n").alias("contacts"), F.sum("__r").alias("repeat_contacts"))
    return g.select("month", "contacts", "repeat_contacts",
                    round_half_up(rate_pct(F.col("repeat_contacts"), F.col("contacts")), 2)
                    .alias("repeat_rate_pct")).orderBy("month")


def csat_by_handle_band(cs: DataFrame, ci: DataFrame, bands=None) -> DataFrame:
    """CSAT and DSAT of surveys grouped by the handle-time band of the surveyed contact.

    Surveys join clean interactions on ``interaction_id`` (an id names its
    first copy); surveys whose contact is missing or has no handle time fall
    in the ``'unknown'`` band, so every survey is counted once.  Both sides
    are shuffled on the id, and adaptive execution splits the partition of a
    very busy id.
    """
    bands = bands or rules.HANDLE_BANDS
    mins = F.col("__h") / 60
    label = None
    for lo, name in reversed(bands):
        cond = mins >= lo
        label = F.when(cond, F.lit(name)) if label is None else label.when(cond, F.lit(name))
    label = label.otherwise(F.lit("unknown"))
    order = F.coalesce(*[F.when(F.col("band") == name, F.lit(i)) for i, (_, name) in enumerate(bands)],
                       F.lit(len(bands)))
    h = ci.select("interaction_id", F.col("handle_time_seconds").alias("__h"))
    j = cs.select("interaction_id", "csat_score", "dsat_flag").join(h, "interaction_id", "left")
    g = j.groupBy(label.alias("band")).agg(*dsat_aggs())
    return g.orderBy(order).select("band", "total_surveys", "avg_csat", "dsat_count", "dsat_rate_pct")
