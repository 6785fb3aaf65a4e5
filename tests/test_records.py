"""Set-aside rows, lasting tables, CSV headers, the dashboard model and the flow of contacts, on rows made up for the test."""

import datetime as dt
import os
from decimal import Decimal

import pytest

from switchboard import jobs
from switchboard.operators import contacts, directory
from switchboard.plans import quarantine
from switchboard.schemas import RAW_PERFORMANCE, RAW_SURVEY
from switchboard.session import table_path
from switchboard.sources import io

D = dt.date


def _contacts(spark, rows):
    return spark.createDataFrame(
        [(p, d, t, None if h is None else Decimal(h), *rest) for p, d, t, h, *rest in rows],
        "person_id long, interaction_date date, interaction_time string, handle_time_seconds decimal(10,2), "
        "agent_id string, channel string, call_disposition string")


def test_peak_load_at_edges(spark):
    tail = ("a", "Call", "Resolved")
    rows = [(1, D(2024, 5, 1), "10:00:00", 60, *tail), (1, D(2024, 5, 1), "10:01:00", 60, *tail),      # do not overlap
            (1, D(2024, 5, 2), "1 days 23:59:00", 120, *tail), (1, D(2024, 5, 3), "00:00:30", 10, *tail),  # past midnight
            (1, D(2024, 5, 4), "23:59:00", 60, *tail),                                                # ends at midnight
            (1, D(2024, 5, 6), "12:00:00", 86400 * 2, *tail),                                          # a day without a start
            (1, D(2024, 5, 9), "24:00:00", 60, *tail), (1, D(2024, 5, 9), "9:00:00", 60, *tail),
            (1, D(2024, 5, 9), "09:00:00", 0, *tail), (1, D(2024, 5, 9), None, 60, *tail), (1, None, "09:00:00", 60, *tail)]
    got = {r["date"].day: (r["started"], r["peak"], r["peak_time"]) for r in contacts.peak_load(_contacts(spark, rows)).collect()}
    assert got == {1: (2, 1, "10:00:00"), 2: (1, 1, "23:59:00"), 3: (1, 2, "00:00:30"), 4: (1, 1, "23:59:00"),
                   6: (1, 1, "12:00:00"), 7: (0, 1, "00:00:00"), 8: (0, 1, "00:00:00")}


def test_cases_split_at_gaps_and_may_last_any_length(spark):
    rows = [(1, D(2024, 5, 1), "", 10, "a", "Call", "Escalated"), (1, D(2024, 5, 8), "", None, "b", "Call", "Resolved"),
            (1, D(2024, 5, 8), "", 5, "b", "Chat", "Abandoned"), (1, D(2024, 5, 16), "", 5, "a", "Call", "Abandoned"),
            (1, None, "", 5, "a", "Call", "Resolved")]
    rows += [(2, D(2024, 1, 1) + dt.timedelta(days=7 * i), "", 1, "a", "Call", None) for i in range(60)]
    got = sorted(tuple(r) for r in contacts.contact_cases(_contacts(spark, rows)).collect())
    assert got == [(1, D(2024, 5, 1), D(2024, 5, 8), 3, 2, 2, 1, Decimal(15), True),
                   (1, D(2024, 5, 16), D(2024, 5, 16), 1, 1, 1, 0, Decimal(5), False),
                   (2, D(2024, 1, 1), D(2025, 2, 17), 60, 1, 1, 0, Decimal(60), False)]


def test_agreed_values_settle_ties_by_text(spark):
    rows = spark.createDataFrame([("k", "b"), ("k", "a"), ("k", "c"), ("k", "c"), ("k", "a"), ("k", None), ("n", None)],
                                 "key string, v string")
    got = {r["key"]: (r["v"], r["v_values"], r["source_rows"]) for r in directory.agreed_values(rows, "key", ["v"]).collect()}
    assert got == {"k": ("a", 3, 6), "n": (None, 0, 1)}


def test_repeats_of_the_kept_row_are_set_aside(spark):
    def survey(survey_id, score, comment=None):
        row = dict.fromkeys(RAW_SURVEY.fieldNames()) | {
            "survey_id": survey_id, "interaction_id": "i", "employee_id": 1.0, "agent_id": "a", "csat_score": score,
            "verbatim_comment": comment}
        return tuple(row.values())

    raw = spark.createDataFrame([survey("x", 0.0), survey("x", 5.0, "b"), survey("x", 5.0, "a"), survey("x", 5.0, "a"),
                                 survey("y", None), survey("z", 3.0)] + [survey("hot", 1.0)] * 500, RAW_SURVEY)
    own, repeated, key = quarantine.reasons()["survey_report"]
    rows = quarantine.with_reasons(raw, own, repeated, key)
    assert rows.columns == [*raw.columns, "reason"]
    got = sorted(((r["survey_id"], r["csat_score"] or -1, r["verbatim_comment"] or "", r["reason"] or "")
                  for r in rows.where("survey_id <> 'hot'").collect()))
    assert got == [("x", -1, "", "zero_score"), ("x", 5.0, "a", ""), ("x", 5.0, "a", "repeated_id"),
                   ("x", 5.0, "b", "repeated_id"), ("y", -1, "", "no_score"), ("z", 3.0, "", "")]
    assert rows.where("survey_id = 'hot' and reason is null").count() == 1


def test_second_run_replaces_the_table(spark, root, tmp_path):
    base = str(tmp_path)
    for folder in ("sf0.01", "sf0.001"):
        for name in os.listdir(f"{root}/{folder}"):
            if name.split(".")[0] in ("interaction", "performance"):
                link = tmp_path / name
                link.unlink(missing_ok=True)
                link.symlink_to(f"{root}/{folder}/{name}")
        rows = jobs.clean_performance(spark, base).count()
        assert spark.read.parquet(table_path(spark, base, "performance_clean")).count() == rows
    assert rows == jobs.Tables(spark, f"{root}/sf0.001").cp.count()


def test_csv_columns_follow_their_header(spark, tmp_path):
    names = RAW_PERFORMANCE.fieldNames()
    row = {n: "7.5" for n in names} | {"employee_id": " AGT1", "agent_name": '"Lee, Ana\nMaria"', "month": "2024-03"}
    for i, order in enumerate((names, names[::-1])):
        header = [f" {n.replace('_pct', '_%').replace('_', ' ').upper()}" if i else n for n in order]
        (tmp_path / f"{i}.csv").write_text(",".join([*header, "more"]) + "\n" + ",".join([*(row[n] for n in order), "x"]) + "\n")
    got = io.csv_scan(spark, str(tmp_path), RAW_PERFORMANCE).collect()
    assert len(got) == 2 and got[0] == got[1]
    assert got[0]["agent_name"] == "Lee, Ana\nMaria" and got[0]["employee_id"] == " AGT1" and got[0]["kc_quiz_score"] == 7.5
    (tmp_path / "2.csv").write_text(",".join(names[1:]) + "\n")
    with pytest.raises(ValueError, match="employee_id"):
        io.csv_scan(spark, str(tmp_path), RAW_PERFORMANCE)
