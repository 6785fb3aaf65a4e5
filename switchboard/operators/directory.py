"""One agreed record per key from conflicting sources, and links that lead nowhere."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions import blank_to_null, title_case


def agreed_values(rows: DataFrame, key: str, columns: list[str]) -> DataFrame:
    """Per key the most frequent value of each column, ties to the smallest text; NULL has no vote.

    Adds ``source_rows`` and, for each column, ``<column>_values``, the number
    of different values. Votes are counted per value before any value is
    chosen, so a key with very many rows shuffles only its different values.
    """
    votes = F.array(*[F.struct(F.lit(c).alias("name"), F.col(c).cast("string").alias("value")) for c in columns],
                    F.struct(F.lit(None).cast("string").alias("name"), F.lit(None).cast("string").alias("value")))
    counted = rows.select(key, F.explode(votes).alias("v")).where("v.name is null or v.value is not null").groupBy(
        key, "v.name", "v.value").agg(F.count("*").alias("n"))

    def chosen(column: str) -> list[Column]:
        own = F.col("name") == column
        return [F.min(F.when(own, F.struct(-F.col("n"), "value")))["value"].alias(column),
                F.count_if(own).alias(f"{column}_values")]

    return counted.groupBy(key).agg(F.sum(F.when(F.col("name").isNull(), F.col("n"))).alias("source_rows"),
                                    *[c for name in columns for c in chosen(name)])


def agent_directory(interactions: DataFrame, surveys: DataFrame, performance: DataFrame) -> DataFrame:
    """One record per agent id found in the raw tables, by majority over all rows that carry the id.

    Names are compared in title case without padding. An interaction votes for
    a name only if both parts are filled; surveys name no team, and only
    interactions name a site.
    """
    none = F.lit(None).cast("string")
    first, last = blank_to_null("agent_first_name"), blank_to_null("agent_last_name")

    def rows(df: DataFrame, agent: str, name: Column, team: Column, site: Column) -> DataFrame:
        named = {"agent_name": name, "team_name": team, "manager_name": F.col("manager_name"), "agent_location": site}
        return df.select(blank_to_null(agent).alias("agent_id"), *[
            F.nullif(title_case(c), F.lit("")).alias(n) for n, c in named.items()]).where("agent_id is not null")

    every = (rows(interactions, "agent_id", F.concat(first, F.lit(" "), last),
                  F.col("team_name"), F.col("agent_location"))
             .unionByName(rows(surveys, "agent_id", F.col("agent_name"), none, none))
             .unionByName(rows(performance, "employee_id", F.col("agent_name"), F.col("team_name"), none)))
    return agreed_values(every, "agent_id", ["agent_name", "team_name", "manager_name", "agent_location"]).select(
        "agent_id", "agent_name", "team_name", "manager_name", "agent_location",
        F.col("agent_name_values").alias("name_spellings"), "source_rows")


#: Link name: table and column that point, table and column pointed at, and how values compare.
LINKS = {
    "survey_contact": ("survey_report", "interaction_id", "interaction", "interaction_id", "text"),
    "survey_agent": ("survey_report", "agent_id", "interaction", "agent_id", "text"),
    "survey_customer": ("survey_report", "employee_id", "interaction", "person_id", "number"),
    "performance_agent": ("performance", "employee_id", "interaction", "agent_id", "text"),
    "contact_agent": ("interaction", "agent_id", "performance", "employee_id", "text"),
    "contact_team": ("interaction", "team_name", "schedule_adherence", "team_name", "any case"),
}


def broken_links(raws: dict[str, DataFrame], links: dict[str, tuple] = LINKS) -> DataFrame:
    """Per link how many rows point somewhere, and how many of them at a value that exists nowhere.

    Each table is read once for all its links. Both sides are reduced to their
    different values before they meet, so repeats on either side cost nothing.
    """
    def value(column: str, kind: str) -> Column:
        if kind == "number":
            return (F.col(column) + 0.0).cast("string")  # -0.0 becomes 0.0
        return F.lower(blank_to_null(column)) if kind == "any case" else blank_to_null(column)

    def ends(side: int) -> DataFrame:
        by_table: dict[str, list[Column]] = {}
        for name, link in links.items():
            by_table.setdefault(link[side], []).append(
                F.struct(F.lit(name).alias("link"), value(link[side + 1], link[4]).alias("value")))
        every = [raws[t].select(F.explode(F.array(*found)).alias("e")).select("e.*") for t, found in by_table.items()]
        return reduce(DataFrame.unionByName, every).where("value is not null").groupBy("link", "value").agg(
            F.count("*").alias("n"))

    there = ends(2).select("link", "value", F.lit(True).alias("there"))
    names = raws["interaction"].sparkSession.createDataFrame([(n,) for n in links], "link string")
    found = ends(0).join(there, ["link", "value"], "left").groupBy("link").agg(
        F.sum("n").alias("checked"), F.coalesce(F.sum(F.when(F.col("there").isNull(), F.col("n"))), F.lit(0)).alias("broken"),
        F.count_if(F.col("there").isNull()).alias("broken_keys"))
    checked, broken = (F.coalesce(c, F.lit(0)).alias(c) for c in ("checked", "broken"))
    return names.join(found, "link", "left").select("link", checked, broken, F.coalesce("broken_keys", F.lit(0)).alias("broken_keys")).withColumn(
        # hundredths of a percent in whole numbers, so that ties round up exactly
        "broken_pct", F.expr("if(checked > 0, (20000 * broken + checked) div (2 * checked) / 100, null)").cast("double"))
