"""Staffing figures: how busy agents were while scheduled, and the contacts to expect."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions import parse_dates, title_case
from switchboard.operators.directory import agreed_values

FIRST_MONTH, HELD_BACK, LAST_MONTH, AHEAD = "2024-01", "2026-02", "2026-04", 12


def agent_occupancy(contacts: DataFrame, schedule: DataFrame) -> DataFrame:
    """Per agent and month, hours spent on contacts as a share of the hours scheduled for the agent's team.

    ``contacts`` are dated clean interactions with the team as it was written
    in ``written_team``; ``schedule`` is the raw table. Only contacts on days
    for which the team has scheduled hours count as handled. Contacts are
    summed per agent and day before they meet the schedule.
    """
    def named(c: str) -> Column:
        return F.nullif(title_case(c), F.lit(""))

    seconds = F.coalesce("handle_time_seconds", F.lit(0)) + F.coalesce("wrap_time_seconds", F.lit(0))
    rows = contacts.select("agent_id", F.col("interaction_date").alias("day"), named("written_team").alias("team_name"),
                           seconds.alias("seconds"), F.struct("agent_id", F.date_format("interaction_date", "yyyy-MM").alias("month")).alias("who"))
    teams = agreed_values(rows, "who", ["team_name"]).select("who", "team_name")
    daily = rows.groupBy("who", "day").agg(F.count("*").alias("n"), F.sum("seconds").alias("seconds"))
    days = schedule.select(parse_dates("date").alias("day"), named("team_name").alias("team"), "scheduled_hours").where(
        "day is not null and team is not null and scheduled_hours >= 0").groupBy("team", "day").agg(
        F.max("scheduled_hours").alias("hours"))
    months = days.groupBy(F.col("team").alias("month_team"), F.date_format("day", "yyyy-MM").alias("month")).agg(
        F.sum("hours").alias("scheduled_hours"))
    handled = daily.join(teams, "who").join(
        days.select(F.col("team").alias("team_name"), "day", F.lit(True).alias("scheduled")), ["team_name", "day"], "left").groupBy(
        "who", "team_name").agg(F.sum("n").alias("contacts"), F.sum(F.when(F.col("scheduled"), F.col("seconds"))).alias("seconds"))
    hours = F.when(F.col("scheduled_hours").isNotNull(), F.coalesce("seconds", F.lit(0)).cast("double") / 3600)
    return handled.join(months, (F.col("who.month") == F.col("month")) & (F.col("team_name") == F.col("month_team")), "left").select(
        "who.agent_id", "who.month", "team_name", "contacts", hours.alias("handled_hours"), "scheduled_hours",
        (F.try_divide(hours, "scheduled_hours") * 100).alias("occupancy_pct"))


def _month(text: str) -> int:
    return int(text[:4]) * 12 + int(text[5:]) - 1


def contact_forecast(contacts: DataFrame, first: str = FIRST_MONTH, held_back: str = HELD_BACK, last: str = LAST_MONTH,
                     ahead: int = AHEAD) -> DataFrame:
    """Contacts to expect per domain and month: ``ahead`` months after ``last``, and the months from ``held_back`` as a test.

    A forecast is the mean of the same month one and two years before, each
    carried forward by the domain's yearly growth: the latest twelve known
    months over the twelve before them. A domain without contacts in the
    earlier twelve is expected to repeat last year. Test forecasts know no
    month from ``held_back`` on. A domain is one row of at most as many months
    as there are between ``first`` and ``last``.
    """
    no = F.year("interaction_date") * 12 + F.month("interaction_date") - 1
    monthly = contacts.where(no.between(_month(first), _month(last))).groupBy("domain", no.alias("no")).agg(
        F.count("*").alias("n"))
    domains = monthly.groupBy("domain").agg(F.map_from_entries(F.collect_list(F.struct("no", "n"))).alias("volumes"))
    start, end = _month(held_back), _month(last)
    rows = domains.withColumn("no", F.explode(F.sequence(F.lit(start), F.lit(end + ahead))))

    def volume(at: Column) -> Column:
        return F.coalesce(F.try_element_at("volumes", at), F.lit(0))

    def year_up_to(at: Column) -> Column:
        return F.aggregate(F.sequence(at - 11, at), F.lit(0).cast("long"), lambda total, i: total + volume(i))

    test = F.col("no") <= end
    known = F.when(test, start - 1).otherwise(end)
    latest, before = year_up_to(known), year_up_to(known - 12)
    growth = latest / before
    last_year = volume(F.col("no") - 12)
    forecast = F.when(before == 0, last_year.cast("double")).otherwise(
        (last_year * growth + volume(F.col("no") - 24) * growth * growth) / 2)
    return rows.select(
        "domain", F.format_string("%04d-%02d", F.floor(F.col("no") / 12), F.col("no") % 12 + 1).alias("month"),
        F.when(test, "test").otherwise("future").alias("stage"), F.when(test, volume(F.col("no"))).alias("actual"),
        last_year.alias("last_year"), forecast.alias("forecast"))
