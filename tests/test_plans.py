"""Plan shape: no Python in the hot path, pushed-down scans, whole interactions shuffled once."""

import re

import pytest

from switchboard import jobs
from switchboard.plans import cleaning
from switchboard.sources import read_raw


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("name", ["monthly_interactions", "kpi_summary", "clean_validation", "describe_numeric",
                                  "histogram", "box_stats", "agent_scorecard", "csat_by_manager",
                                  "benchmark_scorecard", "distinct_values", "fault_roundtrip"])
def test_no_python_udf(spark, root, name):
    text = plan_text(getattr(jobs, name)(spark, f"{root}/sf0.001"))
    for node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF"):
        assert node not in text


def test_interactions_shuffle_once_and_prune(spark, root):
    ci = cleaning.clean_interactions(read_raw(spark, f"{root}/sf0.001", "interaction"))
    text = plan_text(ci)
    # whole rows are read once and shuffled once; what counts the copies of ids reads and shuffles few columns
    read = re.findall(r"FileScan parquet \[([^\]]*)\]", text)
    wide = [c for c in read if c.count(",") >= 5]
    assert len(wide) == 1 and len(read) == 3
    line = text.splitlines()
    at = next(i for i, row in enumerate(line) if wide[0] in row)
    above, depth = 0, line[at].index("FileScan")
    for row in reversed(line[:at]):
        start = len(row) - len(row.lstrip(" :+-"))
        if start < depth:
            above, depth = above + ("Exchange hashpartitioning" in row), start
    assert above == 1
    assert text.count("PushedFilters: [IsNotNull(agent_id), IsNotNull(interaction_date)]") == 3


def test_kpi_reads_only_needed_columns(spark, root):
    df = read_raw(spark, f"{root}/sf0.001", "survey_report").select("survey_id", "csat_score")
    text = plan_text(df)
    assert "ReadSchema: struct<survey_id:string,csat_score:double>" in text


def test_top_one_per_survey_thins_before_shuffle(spark, root):
    ci = cleaning.clean_interactions(read_raw(spark, f"{root}/sf0.001", "interaction"))
    cs = cleaning.clean_surveys(read_raw(spark, f"{root}/sf0.001", "survey_report"), ci)
    assert "WindowGroupLimit" in plan_text(cs)


def test_same_result_under_any_partitioning(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction")
    a = cleaning.clean_interactions(raw.repartition(1)).collect()
    b = cleaning.clean_interactions(raw.repartition(7)).collect()
    assert sorted(a) == sorted(b)
    w = read_raw(spark, f"{root}/sf0.001", "schedule_adherence")
    assert sorted(cleaning.clean_schedule(w.repartition(1)).collect()) == \
        sorted(cleaning.clean_schedule(w.repartition(5)).collect())
