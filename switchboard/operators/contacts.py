"""How contacts follow and overlap each other: cases of a customer and contacts in progress at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from switchboard.functions import normalize_time, rate_pct, round_half_up, title_case

DAY = 86400 * 100  # hundredths of a second, the finest step of a handle time


def dated_contacts(contacts: DataFrame) -> DataFrame:
    """Contacts whose date was readable (clean interactions made without filled dates)."""
    return contacts.where(F.col("interaction_date").isNotNull())


def contact_cases(contacts: DataFrame, gap_days: int = 7) -> DataFrame:
    """A customer's successive contacts joined into cases: one row per customer and first date of a case.

    A contact continues the running case if it comes at most ``gap_days`` days
    after the customer's previous contact date. Gaps are looked for among a
    customer's distinct dates, so a customer with millions of contacts is a
    short list of days; the contacts are then counted per case.
    """
    dated = dated_contacts(contacts)
    days = dated.select("person_id", "interaction_date").distinct()
    order = Window.partitionBy("person_id").orderBy("interaction_date")
    gap = F.datediff("interaction_date", F.lag("interaction_date").over(order))
    opened = F.when(gap.isNull() | (gap > gap_days), F.col("interaction_date"))
    first = days.withColumn("opened", opened).select(
        F.col("person_id").alias("who"), F.col("interaction_date").alias("day"),
        F.last("opened", ignorenulls=True).over(order).alias("first_date"))
    resolved = F.coalesce(F.col("call_disposition") == "Resolved", F.lit(False))
    return (dated.join(first, F.col("person_id").eqNullSafe(F.col("who")) & (F.col("interaction_date") == F.col("day")))
            .groupBy("person_id", "first_date").agg(
                F.max("interaction_date").alias("last_date"),
                F.count("*").alias("contacts"),
                F.count_distinct("agent_id").alias("agents"),
                F.count_distinct("channel").alias("channels"),
                F.count_if(F.col("call_disposition") == "Escalated").alias("escalations"),
                F.coalesce(F.sum("handle_time_seconds"), F.lit(0)).cast("decimal(20,2)").alias("handle_seconds"),
                F.max(F.struct("interaction_date", resolved.alias("resolved")))["resolved"].alias("resolved")))


def peak_load(contacts: DataFrame) -> DataFrame:
    """Per day the most contacts in progress at one instant, when that was first so, and how many contacts began.

    A contact runs from its start until just before start plus handle time,
    past midnight too. Starts count up and ends count down; they are summed per
    instant before a day is swept, so a day never holds more than its 8.64
    million hundredths of a second. Contacts without a readable date, a time of
    day or a handle time above 0 are left out.
    """
    time = normalize_time("interaction_time")
    clock = F.when(time.rlike(r"^([01]\d|2[0-3]):[0-5]\d:[0-5]\d$"), time)
    start = (F.substring(clock, 1, 2).cast("long") * 3600 + F.substring(clock, 4, 2).cast("long") * 60
             + F.substring(clock, 7, 2).cast("long")) * 100
    running = dated_contacts(contacts).select(
        F.col("interaction_date").alias("day"), start.alias("start"),
        (start + (F.col("handle_time_seconds") * 100).cast("long")).alias("end")).where("end > start")
    # one piece for each day that the contact touches
    pieces = running.withColumn("later", F.explode(F.sequence(F.lit(0), F.floor((F.col("end") - 1) / DAY).cast("int")))).select(
        F.date_add("day", F.col("later")).alias("date"), (F.col("later") == 0).cast("long").alias("began"),
        F.greatest(F.lit(0), F.col("start") - F.col("later") * DAY).alias("from"),
        F.least(F.lit(DAY), F.col("end") - F.col("later") * DAY).alias("until"))
    steps = pieces.select("date", F.explode(F.array(
        F.struct(F.col("from").cast("long").alias("at"), F.lit(1).alias("step"), F.col("began").alias("began")),
        F.struct(F.col("until").cast("long").alias("at"), F.lit(-1).alias("step"), F.lit(0).cast("long").alias("began")))).alias("s"))
    instants = steps.groupBy("date", F.col("s.at").alias("at")).agg(
        F.sum("s.step").alias("step"), F.sum("s.began").alias("began"))
    load = F.sum("step").over(Window.partitionBy("date").orderBy("at"))
    highest = F.min(F.struct((-F.col("load")).alias("less"), "at"))
    second = (F.col("highest.at") / 100).cast("long")
    return instants.withColumn("load", load).groupBy("date").agg(
        F.sum("began").alias("started"), highest.alias("highest")).select(
        "date", "started", (-F.col("highest.less")).alias("peak"),
        F.format_string("%02d:%02d:%02d", F.floor(second / 3600), F.floor(second / 60) % 60, second % 60).alias("peak_time"))


def escalation_by_domain(contacts: DataFrame) -> DataFrame:
    """Per service domain and team, how many clean contacts were escalated or transferred, and their shares in percent."""
    def ended(how: str):
        return F.count_if(F.col("call_disposition") == how)

    counted = contacts.groupBy("domain", title_case("team_name").alias("team_name")).agg(
        F.count("*").alias("interactions"), ended("Escalated").alias("escalated"), ended("Transferred").alias("transferred"))
    rates = {"escalation_rate": "escalated", "transfer_rate": "transferred"}
    return counted.select("*", *[round_half_up(rate_pct(F.col(c), F.col("interactions"))).alias(n) for n, c in rates.items()])
