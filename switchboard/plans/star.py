"""The dashboard model: clean tables as facts, linked to agents, customers, teams and dates."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from switchboard.functions import title_case
from switchboard.operators.directory import agreed_values
from switchboard.plans.publish import CheckFailed, replace_table

FIRST_DAY, LAST_DAY = "2024-01-01", "2026-04-30"  # the date dimension has every day in between

#: Fact table: its key columns, and the dimension and column that each names.
KEYS = {
    "fact_interaction": {"agent_id": ("dim_agent", "agent_id"), "person_id": ("dim_customer", "person_id"),
                         "team_name": ("dim_team", "team_name"), "interaction_date": ("dim_date", "date")},
    "fact_survey": {"agent_id": ("dim_agent", "agent_id"), "employee_id": ("dim_customer", "person_id"),
                    "survey_date": ("dim_date", "date")},
    "fact_performance": {"employee_id": ("dim_agent", "agent_id"), "team_name": ("dim_team", "team_name"),
                         "month_date": ("dim_date", "date")},
    "fact_schedule": {"team_name": ("dim_team", "team_name"), "date": ("dim_date", "date")},
}


def fact_tables(ci: DataFrame, cs: DataFrame, cp: DataFrame, cw: DataFrame) -> dict[str, DataFrame]:
    """All clean rows, with team names in title case and the first day of a performance month as ``month_date``."""
    team = title_case("team_name")
    return {
        "fact_interaction": ci.withColumn("team_name", team),
        "fact_survey": cs,
        "fact_performance": cp.withColumn("team_name", team).withColumn("month_date", F.to_date("month", "yyyy-MM")),
        "fact_schedule": cw.withColumn("team_name", team),
    }


def _named(facts: dict[str, DataFrame], dimension: str, **attributes: str) -> DataFrame:
    """Every key that facts name in ``dimension``, with the facts' columns behind ``attributes`` (NULL where missing)."""
    rows = []
    for table, keys in KEYS.items():
        for column, (target, key) in keys.items():
            if target == dimension:
                have = facts[table].columns
                rows.append(facts[table].select(F.col(column).alias(key), *[
                    (F.col(c) if c in have else F.lit(None).cast("string")).alias(n) for n, c in attributes.items()]))
    return reduce(DataFrame.unionByName, rows)


def dimension_tables(facts: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """One row per key that any fact names; names and managers are those that most facts give.

    The date dimension also has all days of the reporting span.
    """
    agents = _named(facts, "dim_agent", agent_name="agent_name", manager_name="manager_name")
    customers = _named(facts, "dim_customer", customer_name="employee_name")
    spark = agents.sparkSession
    span = spark.range(1).select(F.explode(F.sequence(F.lit(FIRST_DAY).cast("date"), F.lit(LAST_DAY).cast("date"))).alias("date"))
    days = _named(facts, "dim_date").distinct().unionByName(span).distinct()
    return {
        "dim_agent": agreed_values(agents, "agent_id", ["agent_name", "manager_name"]).select(
            "agent_id", "agent_name", "manager_name"),
        "dim_customer": agreed_values(customers, "person_id", ["customer_name"]).select("person_id", "customer_name"),
        "dim_team": _named(facts, "dim_team").distinct(),
        "dim_date": days.select("date", F.year("date").alias("year"), F.quarter("date").alias("quarter"),
                                F.date_format("date", "yyyy-MM").alias("month"), F.date_format("date", "EEEE").alias("weekday")),
    }


def check_links(tables: dict[str, DataFrame]) -> None:
    """Raise :class:`CheckFailed` if a dimension repeats a key or a fact names a key that its dimension lacks."""
    targets = {target for keys in KEYS.values() for target in keys.values()}
    for dimension, key in sorted(targets):
        if tables[dimension].groupBy(key).count().where("count > 1").limit(1).count():
            raise CheckFailed(f"{dimension}: {key} is not unique")
    for table, keys in KEYS.items():
        for column, (dimension, key) in keys.items():
            known = tables[dimension].select(F.col(key).alias("known"))
            named = tables[table].select(F.col(column).alias("named")).distinct()
            if named.join(known, F.col("named").eqNullSafe(F.col("known")), "left_anti").limit(1).count():
                raise CheckFailed(f"{table}: {column} without its row in {dimension}")


def publish_star_schema(ci: DataFrame, cs: DataFrame, cp: DataFrame, cw: DataFrame, root: str) -> DataFrame:
    """Write four fact and four dimension tables under ``root``, replacing earlier ones; return the rows of each."""
    tables = {name: replace_table(df, f"{root}/{name}") for name, df in fact_tables(ci, cs, cp, cw).items()}
    tables |= {name: replace_table(df, f"{root}/{name}") for name, df in dimension_tables(tables).items()}
    check_links(tables)
    return reduce(DataFrame.unionByName, [
        df.agg(F.count("*").alias("rows")).select(F.lit(name).alias("table_name"), "rows") for name, df in tables.items()])
