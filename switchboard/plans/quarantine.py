"""Setting rejected rows aside: every raw row that cleaning drops, with the first reason that applies."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from switchboard.functions import parse_months
from switchboard.plans.publish import CheckFailed, replace_table
from switchboard.session import work_path


def reasons() -> dict[str, tuple[dict[str, Column], str | None, dict[str, Column]]]:
    """Per raw table: reasons found in the row itself, in order; the reason for a repeat of a kept row; and its key."""
    def missing(column: str) -> Column:
        return F.col(column).isNull()

    return {
        "interaction": ({"no_agent": missing("agent_id"), "no_customer": missing("person_id"),
                         "no_date": missing("interaction_date")}, None, {}),
        "survey_report": ({"no_customer": missing("employee_id"), "no_agent": missing("agent_id"),
                           "no_score": missing("csat_score"), "zero_score": F.col("csat_score") == 0},
                          "repeated_id", {"survey_id": F.trim("survey_id")}),
        "performance": ({"no_agent": missing("employee_id"), "no_name": missing("agent_name"),
                         "bad_month": parse_months("month").isNull()}, None, {}),
        "schedule_adherence": ({}, "repeated_key", {"day": F.col("date"), "team": F.lower("team_name")}),
    }


def with_reasons(raw: DataFrame, own: dict[str, Column], repeated: str | None = None,
                 key: dict[str, Column] | None = None) -> DataFrame:
    """Add ``reason``: why cleaning drops the row, NULL if it is kept.

    Of the rows of a key that nothing else speaks against, the first by all
    other columns is kept, as the cleaners do. It is found by an aggregate and
    told to the others through its row number, so no task holds a key's rows.
    """
    reason = reduce(lambda found, r: F.when(r[1], r[0]).otherwise(found), reversed([(F.lit(n), c) for n, c in own.items()]),
                    F.lit(None).cast("string"))
    if repeated is None:
        return raw.withColumn("reason", reason)
    path = work_path(raw.sparkSession, "numbered")
    raw.withColumn("reason", reason).withColumn("_row", F.monotonically_increasing_id()).write.parquet(path)
    rows = raw.sparkSession.read.parquet(path)
    order = [c for name in raw.columns if name not in key for c in (F.col(name).isNull(), F.col(name))]
    kept = rows.where("reason is null").groupBy(*key.values()).agg(
        F.min(F.struct(*[c.alias(f"c{i}") for i, c in enumerate(order)], "_row"))["_row"].alias("_row"))
    return rows.join(kept.select("_row", F.lit(True).alias("_first")), "_row", "left").withColumn(
        "reason", F.when(F.col("reason").isNotNull() | F.col("_first"), F.col("reason")).otherwise(repeated)).drop(
        "_row", "_first")


def quarantine_rejects(raws: dict[str, DataFrame], cleans: dict[str, DataFrame], root: str) -> DataFrame:
    """Write the rejected rows of every raw table to ``root/<table>``, unchanged but for their reason, and count them.

    Fails if rejected and clean rows do not add up to the raw ones. Returns one
    row per table and reason, also for reasons that no row has.
    """
    found = []
    for table, (own, repeated, key) in reasons().items():
        names = [*own, *([repeated] if repeated else [])]
        aside = replace_table(with_reasons(raws[table], own, repeated, key).where("reason is not null"), f"{root}/{table}")
        dropped, clean, raw = aside.count(), cleans[table].count(), raws[table].count()
        if dropped + clean != raw:
            raise CheckFailed(f"{table}: {dropped} rejected and {clean} clean rows are not the {raw} raw ones")
        counts = aside.agg(*[F.count_if(F.col("reason") == n).alias(n) for n in names])
        found.append(counts.unpivot([], names, "reason", "rows").select(F.lit(table).alias("table_name"), "reason", "rows"))
    return reduce(DataFrame.unionByName, found)
