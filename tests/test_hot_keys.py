"""Copies of an id are ranked as one window over the id would rank them, without one task holding all of them."""

from decimal import Decimal

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from switchboard.operators.dedup import dedup_suffix, suffix_rank
from switchboard.plans import cleaning
from switchboard.sources import read_raw
from tests.compare import diff

ID, TIME = "interaction_id", "handle_time_seconds"
SCHEMA = f"{ID} string, agent_id string, {TIME} decimal(10,2)"


def by_window(df):
    """The plain statement of the ranks: a window that needs all rows of an id in one task."""
    ties = [F.col(c).asc_nulls_last() for c in df.columns if c not in (ID, TIME)]
    return df.withColumn("__rank", F.row_number().over(
        Window.partitionBy(ID).orderBy(F.col(TIME).desc_nulls_last(), *ties)))


def rows_of(df):
    return [tuple(r) for r in df.collect()]


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01", "odd"])
def test_ranks_equal_a_window_on_tables(spark, root, folder):
    raw = cleaning.required_interactions(read_raw(spark, f"{root}/{folder}", "interaction"))
    assert diff(rows_of(suffix_rank(raw, ID, TIME)), rows_of(by_window(raw))) is None


def test_one_id_holding_most_rows(spark):
    rows = []
    for i in range(3000):
        h = None if i % 7 == 0 else Decimal(i % 50)          # many equal and NULL handle times
        rows.append(("HOT", f"agent{i % 3}" if i % 11 else None, h))
        if i % 5 == 0:
            rows.append(("HOT", f"agent{i % 3}", h))         # exact copies
    rows += [(f"ID{i}", "agent0", Decimal(1)) for i in range(500)]
    rows += [("PAIR", "agent1", Decimal(2)), ("PAIR", "agent2", Decimal(2))]
    rows += [(None, "agent1", Decimal(2)), (None, "agent2", None), ("", None, None)]
    df = spark.createDataFrame(rows, SCHEMA)
    assert diff(rows_of(suffix_rank(df, ID, TIME)), rows_of(by_window(df))) is None
    ids = [r[ID] for r in dedup_suffix(df, ID, TIME).collect() if r[ID] is not None]
    assert len(ids) == len(set(ids)) == len(rows) - 2


def test_empty_table(spark):
    assert dedup_suffix(spark.createDataFrame([], SCHEMA), ID, TIME).collect() == []


def test_hot_id_spreads_over_partitions(spark):
    rows = [("HOT", f"a{i}", Decimal(i % 97)) for i in range(5000)] + [("HOT", f"a{i}", None) for i in range(2000)]
    df = spark.createDataFrame(rows, SCHEMA)
    before = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        ranked = suffix_rank(df, ID, TIME).select("__rank", F.spark_partition_id().alias("p"))
        sizes = [r["count"] for r in ranked.groupBy("p").count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", before)
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    # one id, half of it with equal handle times, yet no partition holds much more than its share
    assert len(sizes) == 8 and max(sizes) < 2 * len(rows) / 8


def test_planning_runs_nothing_and_unread_ids_cost_nothing(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction")
    spark.sparkContext.setJobGroup("planning", "build the clean table's plan")
    clean = cleaning.clean_interactions(raw)
    channels = clean.groupBy("channel").count()
    plan = channels._jdf.queryExecution().optimizedPlan().toString()
    jobs = list(spark.sparkContext.statusTracker().getJobIdsForGroup("planning"))
    spark.sparkContext.setLocalProperty("spark.jobGroup.id", None)
    assert jobs == []
    assert "Window" not in plan and "Join" not in plan
