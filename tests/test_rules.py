"""Edge rows for each cleaning rule, on small made-up rows built in the test."""

import datetime as dt

from pyspark.sql import functions as F

from switchboard.functions import (
    map_category, merge_name, normalize_time, parse_dates, parse_months, sentence_case, title_case,
)
from switchboard import rules
from switchboard.operators import kpi, stats
from switchboard.plans import cleaning
from switchboard.schemas import RAW_INTERACTION, RAW_PERFORMANCE, RAW_SCHEDULE, RAW_SURVEY


def one_col(spark, values, name="s"):
    return spark.createDataFrame([(v,) for v in values], f"{name} string")


def test_date_forms(spark):
    df = one_col(spark, ["2024-03-05", "05-03-2024", "5-03-2024", "03/05/2024", "Mar 05 2024", "MAR 05 2024",
                         "2024/03/05", "3/5/2024", " 2024-03-05", "2024-02-30", None])
    got = [r[0] for r in df.select(parse_dates("s")).collect()]
    want = [dt.date(2024, 3, 5)] * 6 + [None] * 5
    assert got == want


def test_month_forms(spark):
    df = one_col(spark, ["03-2024", "2024-03", "Mar 2024", "March 2024", "13-2024", " 2024-03"])
    assert [r[0] for r in df.select(parse_months("s")).collect()] == ["2024-03"] * 3 + [None] * 3


def test_names(spark):
    df = spark.createDataFrame([(" ana ", "LEE"), (None, "lee"), ("ana", ""), (None, None), ("o'dr", "x")],
                               "f string, l string")
    got = [r[0] for r in df.select(merge_name("f", "l", rules.AGENT_NAME_FALLBACK)).collect()]
    assert got == ["Ana Lee", "Alex Lee", "Ana Smith", "James Carter", "O'dr X"]


def test_sentence_and_title_case(spark):
    df = one_col(spark, [" TEAM ALPHA ", None, "team delta 12", "o'dr-hale", "TEAM  gamma 7", "  "])
    sc = [r[0] for r in df.select(sentence_case("s", "Team Eta")).collect()]
    assert sc == ["Team alpha", "Team Eta", "Team delta 12", "O'dr-hale", "Team  gamma 7", "Team Eta"]
    tc = [r[0] for r in df.select(title_case("s")).collect()]
    assert tc == ["Team Alpha", None, "Team Delta 12", "O'Dr-Hale", "Team  Gamma 7", ""]


def test_category_maps(spark):
    df = one_col(spark, ["U.S.A", "CA", " us ", None])
    ixn = [r[0] for r in df.select(map_category("s", rules.INTERACTION_COUNTRY, "Other")).collect()]
    svy = [r[0] for r in df.select(map_category("s", rules.SURVEY_COUNTRY, "Other")).collect()]
    assert ixn == ["Other", "Other", "U.S.", "Other"]
    assert svy == ["United States", "Canada", "United States", "Other"]
    d = one_col(spark, ["FOLLOW-UP REQUIRED", "voice mail", None, "Follow up"])
    assert [r[0] for r in d.select(map_category("s", rules.DISPOSITION, "Follow-Up")).collect()] == \
        ["Appreciation", "Voicemail", "Follow-Up", "Follow-Up"]
    f = one_col(spark, [None, "maybe", "y"])
    assert [r[0] for r in f.select(map_category("s", rules.CALLBACK_FLAG, "Yes")).collect()] == ["Yes"] * 3
    assert [r[0] for r in f.select(map_category("s", rules.DSAT_FLAG, "No")).collect()] == ["No"] * 3


def test_time_text(spark):
    df = one_col(spark, ["0 days 14:03:22", " 08:00:00", None])
    assert [r[0] for r in df.select(normalize_time("s")).collect()] == ["14:03:22", "08:00:00", None]


def _raw_interactions(spark, rows):
    names = RAW_INTERACTION.fieldNames()
    full = [dict(zip(names, [None] * len(names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], RAW_INTERACTION)


def test_suffix_dedup_keeps_every_row(spark):
    base = {"interaction_id": "X", "agent_id": "A1", "person_id": 1.0, "interaction_date": "2024-03-05"}
    raw = _raw_interactions(spark, [dict(base, handle_time_seconds=300.0),
                                    dict(base, handle_time_seconds=-300.0),
                                    dict(base, handle_time_seconds=None),
                                    dict(base, interaction_id="Y", agent_id=None)])
    out = {r["interaction_id"]: r["handle_time_seconds"] for r in cleaning.clean_interactions(raw).collect()}
    assert set(out) == {"X", "X_2", "X_3"}
    assert float(out["X"]) == 300.0 and out["X_2"] is None and out["X_3"] is None
    first = cleaning.clean_interactions(raw, keep="first").collect()
    assert [(r["interaction_id"], float(r["handle_time_seconds"])) for r in first] == [("X", 300.0)]


def test_unparsed_interaction_date_is_filled_in_span(spark):
    raw = _raw_interactions(spark, [{"interaction_id": f"I{i}", "agent_id": "A", "person_id": 1.0,
                                     "interaction_date": "2024/03/05"} for i in range(50)])
    dates = [r[0] for r in cleaning.clean_interactions(raw).select("interaction_date").collect()]
    assert all(dt.date(2024, 1, 1) <= d <= dt.date(2026, 3, 30) for d in dates)
    assert len(set(dates)) > 10


def _perf(spark, rows):
    names = RAW_PERFORMANCE.fieldNames()
    full = [dict(zip(names, [None] * len(names)), **r) for r in rows]
    return spark.createDataFrame([tuple(r[n] for n in names) for r in full], RAW_PERFORMANCE)


def test_performance_fills_and_caps(spark):
    donor_raw = _raw_interactions(spark, [{"interaction_id": "I1", "agent_id": "A7", "person_id": 1.0,
                                           "interaction_date": "2024-01-01", "agent_first_name": "ana",
                                           "agent_last_name": "lee", "team_name": "Team Alpha",
                                           "manager_name": "Mo Ray"}])
    ci = cleaning.clean_interactions(donor_raw)
    base = {"employee_id": " A7 ", "agent_name": "Ana Lee", "team_name": "team gamma", "month": "2024-03"}
    raw = _perf(spark, [dict(base, comms_audit_score=105.0, aht_seconds=9999.0),
                        dict(base, comms_audit_score=-5.0, aht_seconds=0.0, month="03-2024"),
                        dict(base, comms_audit_score=None, month="Mar 2024"),
                        dict(base, team_name=None, agent_name="  ", month="2024-04"),
                        dict(base, month="March 2024"),
                        dict(base, agent_name=None)])
    rows = cleaning.clean_performance(raw, ci).orderBy("month").collect()
    assert len(rows) == 4
    comms = [float(r["comms_audit_score"]) for r in rows[:3]]
    assert 100.0 in comms
    assert all(55 <= v <= 75 for v in comms if v != 100.0)
    ahts = sorted(float(r["aht_seconds"]) for r in rows[:3])
    assert 0.0 in ahts and all(v == 0.0 or 800 <= v <= 1800 for v in ahts)
    looked_up = rows[3]
    assert looked_up["team_name"] == "Team Alpha" and looked_up["agent_name"] == "Ana Lee"
    # the band follows the raw (missing) team: the catch-all AHT band
    assert 500 <= float(looked_up["aht_seconds"]) <= 1100


def test_survey_score_filter(spark):
    names = RAW_SURVEY.fieldNames()
    rows = []
    for sid, score in [("S1", 0.0), ("S2", None), ("S3", 7.0), ("S3", 7.0)]:
        r = dict(zip(names, [None] * len(names)), survey_id=sid, interaction_id="I", employee_id=5.0,
                 agent_id="A", csat_score=score)
        rows.append(tuple(r[n] for n in names))
    raw = spark.createDataFrame(rows, RAW_SURVEY)
    ci = cleaning.clean_interactions(_raw_interactions(spark, [{"interaction_id": "I", "agent_id": "A",
                                                                "person_id": 1.0, "interaction_date": "2024-01-01"}]))
    out = cleaning.clean_surveys(raw, ci).collect()
    assert [(r["survey_id"], float(r["csat_score"])) for r in out] == [("S3", 7.0)]
    assert out[0]["manager_name"] == rules.MANAGER_DEFAULT  # donor's placeholder manager


def test_schedule_key_folds_case_not_padding(spark):
    names = RAW_SCHEDULE.fieldNames()
    rows = []
    for team in ["Team Beta", "TEAM BETA", " Team Beta "]:
        r = dict(zip(names, [None] * len(names)), date="2024-01-02", team_name=team, adherence_pct=-80.0)
        rows.append(tuple(r[n] for n in names))
    out = cleaning.clean_schedule(spark.createDataFrame(rows, RAW_SCHEDULE)).collect()
    assert len(out) == 2
    for r in out:
        assert 78 <= float(r["adherence_pct"]) <= 92 and 12 <= float(r["shrinkage_pct"]) <= 20
        assert 4 <= r["agents_present"] <= 8 and 6 <= r["agents_scheduled"] <= 10
        assert float(r["scheduled_hours"]) in (8.0, 8.5, 9.0)


def test_absenteeism_is_mean_of_ratios(spark):
    df = spark.createDataFrame([(10, 9, 8.0, 8.0, 90.0, 10.0), (6, 3, 8.0, 8.0, 90.0, 10.0)],
                               "agents_scheduled long, agents_present long, actual_hours double, "
                               "scheduled_hours double, adherence_pct double, shrinkage_pct double")
    assert kpi.schedule_kpis(df).first()["avg_absenteeism"] == 30.0


def test_growth_skips_missing_month(spark):
    df = spark.createDataFrame([("2024-01", 100), ("2024-03", 150)], "month string, total_interactions long")
    got = [r["mom_growth"] for r in kpi.mom_growth(df, "total_interactions").orderBy("month").collect()]
    assert got == [None, 50.0]


def test_quartiles_and_fences(spark):
    df = spark.createDataFrame([(1.0,), (2.0,), (4.0,), (10.0,)], "h double")
    r = stats.iqr_outlier_summary(df, "h").first()
    assert (r["q1"], r["q3"], r["lower_fence"], r["upper_fence"], r["outliers"]) == (1.75, 5.5, -3.875, 11.125, 0)


def test_histogram_puts_max_in_last_bin_and_lists_empty_bins(spark):
    long = spark.createDataFrame([("t", "c", v) for v in [0.0, 1.0, 1.0, 10.0]],
                                 "table_name string, column_name string, value double")
    rows = stats.histogram(long, {("t", "c"): 5}).orderBy("bin").collect()
    assert [r["rows"] for r in rows] == [3, 0, 0, 0, 1]
    const = spark.createDataFrame([("t", "k", 3.0)] * 3, "table_name string, column_name string, value double")
    one = stats.histogram(const, {("t", "k"): 20}).collect()
    assert len(one) == 1 and one[0]["rows"] == 3


def test_box_whiskers(spark):
    long = spark.createDataFrame([("m", "g", float(v)) for v in [1, 2, 3, 4, 100]],
                                 "measure string, group string, value double")
    r = stats.box_stats(long, ["measure", "group"]).first()
    assert (r["q1"], r["median"], r["q3"], r["whisker_low"], r["whisker_high"], r["outliers"], r["n"]) == \
        (2.0, 3.0, 4.0, 1.0, 4.0, 1, 5)
