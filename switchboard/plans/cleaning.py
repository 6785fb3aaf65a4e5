"""The four cleaning jobs: raw contact-centre tables to typed clean tables.

Each job is one lazy plan.  Interactions shuffle once, on ``interaction_id``,
for the copy ranking.  Performance and surveys add one left join against the
per-agent donor table, an aggregate with one row per agent; adaptive
execution broadcasts it when small and splits the busiest agent's partition
when it is not.  The schedule shuffles once, on its team-day key.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard import rules
from switchboard.functions import (
    blank_to_null, cap_values, default_blank, map_category, merge_name, null_invalid,
    parse_dates, parse_months, sentence_case, to_decimal,
)
from switchboard.operators.columns import exclude_values, require_columns
from switchboard.operators.dedup import dedup_composite, dedup_keep_first, dedup_suffix
from switchboard.operators.impute import (
    band_index, impute_band, impute_date, impute_discrete, impute_group_band,
)
from switchboard.operators.lookup import donor_rows, lookup_fill, scalar_donor, scalar_fill
from switchboard.schemas import (
    CLEAN_INTERACTION, CLEAN_PERFORMANCE, CLEAN_SCHEDULE, CLEAN_SURVEY,
)


def _whole(c):
    """Double to a whole number (bigint), rounding half up; misfits give NULL."""
    return F.round(c).try_cast("bigint")


def _typed(df: DataFrame, schema, carry=()) -> DataFrame:
    return df.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields], *carry)


def interaction_columns(df: DataFrame, seed: int = rules.DEFAULT_SEED,
                        mgr_default: str = rules.MANAGER_DEFAULT,
                        fill_dates: bool = True, carry=()) -> DataFrame:
    """Standardise every column of (already filtered and ranked) raw interactions.

    ``carry`` names extra input columns passed through unchanged.
    """
    iid = F.col("interaction_id")
    parsed = parse_dates("interaction_date")
    date = impute_date(parsed, rules.FILL_START, rules.INTERACTION_FILL_DAYS, seed,
                       "interaction_date", [iid]) if fill_dates else parsed
    out = df.select(
        iid.alias("interaction_id"),
        F.trim("agent_id").alias("agent_id"),
        merge_name("agent_first_name", "agent_last_name", rules.AGENT_NAME_FALLBACK).alias("agent_name"),
        F.trim("agent_location").alias("agent_location"),
        _whole(F.col("person_id")).alias("person_id"),
        merge_name("employee_first_name", "employee_last_name",
                   rules.CUSTOMER_NAME_FALLBACK).alias("employee_name"),
        map_category("country", rules.INTERACTION_COUNTRY, rules.COUNTRY_OTHER).alias("country"),
        map_category("channel", rules.CHANNEL, rules.CHANNEL_OTHER).alias("channel"),
        date.alias("interaction_date"),
        F.trim("interaction_time").alias("interaction_time"),
        *[to_decimal(null_invalid(c)).alias(c)
          for c in ("handle_time_seconds", "hold_time_seconds", "wrap_time_seconds")],
        map_category("call_disposition", rules.DISPOSITION, rules.DISPOSITION_OTHER).alias("call_disposition"),
        map_category("callback_flag", rules.CALLBACK_FLAG, rules.CALLBACK_OTHER).alias("callback_flag"),
        default_blank("manager_name", mgr_default).alias("manager_name"),
        default_blank("team_name", rules.TEAM_DEFAULT).alias("team_name"),
        map_category("shift", rules.SHIFT, rules.SHIFT_OTHER).alias("shift"),
        default_blank("domain", rules.DOMAIN_DEFAULT, lower=True).alias("domain"),
        *carry,
    )
    return _typed(out, CLEAN_INTERACTION, carry)


def required_interactions(raw: DataFrame) -> DataFrame:
    """Raw interactions with agent, customer and date present (blank counts as present)."""
    return require_columns(raw, ["agent_id", "person_id", "interaction_date"])


def clean_interactions(raw: DataFrame, seed: int = rules.DEFAULT_SEED,
                       mgr_default: str = rules.MANAGER_DEFAULT,
                       keep: str = "suffix", fill_dates: bool = True) -> DataFrame:
    """Filter, rank copies, standardise: the clean interaction table.

    ``keep='suffix'`` keeps every row and renames the n-th copy of an id (by
    handle time, highest first, NULLs last) to ``'<id>_<n>'``;
    ``keep='first'`` keeps only the top copy.  The filter runs before the
    ranking, which changes which rows count as copies.
    """
    kept = required_interactions(raw)
    if keep == "suffix":
        ranked = dedup_suffix(kept, "interaction_id", "handle_time_seconds")
    elif keep == "first":
        ranked = dedup_keep_first(kept, ["interaction_id"], [F.col("handle_time_seconds").desc_nulls_last()])
    else:
        raise ValueError("keep must be 'suffix' or 'first'")
    return interaction_columns(ranked, seed, mgr_default, fill_dates)


DONOR_COLUMNS = ["agent_name", "manager_name", "team_name"]


def agent_donor_lookup(clean_interactions_df: DataFrame) -> DataFrame:
    """Per agent, the clean interaction with the lowest id and its name, manager, team."""
    return donor_rows(clean_interactions_df, "agent_id", "interaction_id", DONOR_COLUMNS)


def clean_performance(raw: DataFrame, clean_interactions_df: DataFrame,
                      seed: int = rules.DEFAULT_SEED,
                      mgr_default: str = rules.MANAGER_DEFAULT) -> DataFrame:
    """Required fields, donor lookup, month parsing, banded fills and caps.

    Copies are kept.  The fill band follows the raw team name, so a team
    found only through the donor still draws from the catch-all band.
    """
    kept = (require_columns(raw, ["employee_id", "agent_name"])
               .withColumn("__month", parse_months("month"))
               .where(F.col("__month").isNotNull()))
    donors = agent_donor_lookup(clean_interactions_df)
    j = lookup_fill(kept, donors, F.trim(F.col("employee_id")), "agent_id",
                    {c: c for c in DONOR_COLUMNS})
    keys = [F.col("employee_id"), F.col("month")]
    j = j.withColumn("__band", band_index(F.col("team_name")))
    team = F.col("__band")

    def score(c):
        bad = F.col(c).isNull() | (F.col(c) < 0)
        valid = to_decimal(cap_values(F.col(c), 100))
        return impute_group_band(valid, bad, team, rules.PERFORMANCE_BANDS[c], seed, c, keys).alias(c)

    aht_bad = (F.col("aht_seconds").isNull() | (F.col("aht_seconds") < 0)
               | (F.col("aht_seconds") == rules.AHT_SENTINEL))
    aht = impute_group_band(to_decimal("aht_seconds"), aht_bad, team,
                            rules.PERFORMANCE_BANDS["aht_seconds"], seed, "aht_seconds", keys)

    def banded(c, band):
        bad = F.col(c).isNull() | (F.col(c) < 0)
        return impute_band(to_decimal(c), bad, band[0], band[1], seed, c, keys).alias(c)

    out = j.select(
        F.trim("employee_id").alias("employee_id"),
        F.coalesce(blank_to_null("agent_name"), F.col("donor_agent_name"),
                   F.lit(rules.AGENT_FULL_NAME_DEFAULT)).alias("agent_name"),
        F.coalesce(sentence_case("manager_name"), F.col("donor_manager_name"),
                   F.lit(mgr_default)).alias("manager_name"),
        F.coalesce(sentence_case("team_name"), F.col("donor_team_name"),
                   F.lit(rules.TEAM_DEFAULT)).alias("team_name"),
        F.col("__month").alias("month"),
        *[score(c) for c in rules.PERFORMANCE_SCORES],
        aht.alias("aht_seconds"),
        _whole(F.col("total_callbacks")).alias("total_callbacks"),
        banded("callback_rate_pct", rules.CALLBACK_RATE_BAND),
        banded("average_hold_time_seconds", rules.HOLD_TIME_BAND),
    )
    return _typed(out, CLEAN_PERFORMANCE)


def required_surveys(raw: DataFrame) -> DataFrame:
    """Surveys with customer, agent and a score other than 0, their ids without padding."""
    kept = exclude_values(require_columns(raw, ["employee_id", "agent_id"]), "csat_score", [0])
    return kept.withColumn("survey_id", F.trim("survey_id"))


def survey_columns(df: DataFrame, seed: int = rules.DEFAULT_SEED,
                   mgr_default: str = rules.SURVEY_MANAGER_DEFAULT,
                   fill_dates: bool = True) -> DataFrame:
    """Standardise deduplicated surveys that carry ``donor_agent_name`` and ``donor_manager_name``."""
    sid = F.trim(F.col("survey_id"))
    parsed = parse_dates("survey_date")
    date = impute_date(parsed, rules.FILL_START, rules.OTHER_FILL_DAYS, seed, "survey_date",
                       [sid]) if fill_dates else parsed
    out = df.select(
        sid.alias("survey_id"),
        F.trim("interaction_id").alias("interaction_id"),
        _whole(F.col("employee_id")).alias("employee_id"),
        sentence_case("employee_name", rules.CUSTOMER_FULL_NAME_DEFAULT).alias("employee_name"),
        F.trim("agent_id").alias("agent_id"),
        F.coalesce(sentence_case("agent_name"), F.col("donor_agent_name"),
                   F.lit(rules.AGENT_FULL_NAME_DEFAULT)).alias("agent_name"),
        map_category("channel", rules.CHANNEL, rules.CHANNEL_OTHER).alias("channel"),
        date.alias("survey_date"),
        to_decimal("csat_score", 5, 2).alias("csat_score"),
        map_category("dsat_flag", rules.DSAT_FLAG, rules.DSAT_OTHER).alias("dsat_flag"),
        F.trim("verbatim_comment").alias("verbatim_comment"),
        map_category("country", rules.SURVEY_COUNTRY, rules.COUNTRY_OTHER).alias("country"),
        F.coalesce(sentence_case("manager_name"), F.col("donor_manager_name"),
                   F.lit(mgr_default)).alias("manager_name"),
    )
    return _typed(out, CLEAN_SURVEY)


SURVEY_DONOR = {"agent_name": "agent_name", "manager_name": "manager_name"}


def clean_surveys(raw: DataFrame, clean_interactions_df: DataFrame,
                  seed: int = rules.DEFAULT_SEED,
                  mgr_default: str = rules.SURVEY_MANAGER_DEFAULT,
                  donor: str = "agent") -> DataFrame:
    """Filter, one row per survey id, donor fill and standardise.

    ``donor='agent'`` fills a missing agent or manager name from that agent's
    donor interaction; ``donor='scalar'`` fills every gap from one single
    interaction row (the lowest id), regardless of agent.
    """
    kept = dedup_keep_first(required_surveys(raw), ["survey_id"])
    if donor == "agent":
        donors = agent_donor_lookup(clean_interactions_df)
        j = lookup_fill(kept, donors, F.trim(F.col("agent_id")), "agent_id", SURVEY_DONOR)
    elif donor == "scalar":
        row = scalar_donor(clean_interactions_df, "interaction_id", ["agent_name", "manager_name"])
        j = scalar_fill(kept, row, SURVEY_DONOR)
    else:
        raise ValueError("donor must be 'agent' or 'scalar'")
    return survey_columns(j, seed, mgr_default)


def clean_schedule(raw: DataFrame, seed: int = rules.DEFAULT_SEED,
                   mgr_default: str = rules.SURVEY_MANAGER_DEFAULT) -> DataFrame:
    """One row per raw team-day key, parsed dates, names, banded fills."""
    kept = dedup_composite(raw, ["date", "team_name"], fold_case=["team_name"])
    kept = kept.withColumn("__band", band_index(F.col("team_name")))
    keys = [F.col("date"), F.lower(F.col("team_name"))]
    team = F.col("__band")

    def bad(c):
        return F.col(c).isNull() | (F.col(c) < 0)

    b = rules.SCHEDULE_BANDS
    out = kept.select(
        impute_date(parse_dates("date"), rules.FILL_START, rules.OTHER_FILL_DAYS, seed, "date",
                    keys).alias("date"),
        sentence_case("team_name", rules.TEAM_DEFAULT).alias("team_name"),
        sentence_case("manager_name", mgr_default).alias("manager_name"),
        impute_discrete(to_decimal("scheduled_hours"), bad("scheduled_hours"),
                        rules.SCHEDULED_HOURS_GRID, seed, "scheduled_hours", keys).alias("scheduled_hours"),
        impute_group_band(to_decimal("actual_hours"), bad("actual_hours"), team, b["actual_hours"],
                          seed, "actual_hours", keys).alias("actual_hours"),
        impute_group_band(to_decimal(cap_values(F.col("adherence_pct"), 100), 5, 2),
                          bad("adherence_pct"), team, b["adherence_pct"], seed, "adherence_pct",
                          keys).alias("adherence_pct"),
        impute_group_band(to_decimal("shrinkage_pct", 5, 2), bad("shrinkage_pct"), team,
                          b["shrinkage_pct"], seed, "shrinkage_pct", keys).alias("shrinkage_pct"),
        impute_discrete(_whole(F.col("agents_scheduled")), bad("agents_scheduled"),
                        rules.AGENTS_SCHEDULED_GRID, seed, "agents_scheduled", keys).alias("agents_scheduled"),
        impute_discrete(_whole(F.col("agents_present")), bad("agents_present"),
                        rules.AGENTS_PRESENT_GRIDS, seed, "agents_present", keys,
                        band=team).alias("agents_present"),
    )
    return _typed(out, CLEAN_SCHEDULE)
