"""Expected contacts per domain, on months made up for the test; and ids that differ only in padding."""

import datetime as dt

from pyspark.sql import functions as F

from switchboard.operators.staffing import contact_forecast
from switchboard.plans import cleaning
from switchboard.schemas import RAW_SURVEY


def _months(spark, volumes):
    """Contacts from (domain, year, month, count)."""
    df = spark.createDataFrame([(d, dt.date(y, m, 15), n) for d, y, m, n in volumes], "domain string, interaction_date date, n int")
    return df.select("domain", "interaction_date", F.explode(F.array_repeat(F.lit(1), F.col("n"))))


def _span(volume):
    return [(y, m, volume(y, m)) for y in (2024, 2025, 2026) for m in range(1, 13) if (y, m) <= (2026, 4)]


def _forecast(spark, volumes):
    return {(r["domain"], r["month"]): r for r in contact_forecast(_months(spark, volumes)).collect()}


def test_repeating_years_are_forecast_as_they_were(spark):
    got = _forecast(spark, [("steady", y, m, 10 + 7 * m) for y, m, _ in _span(lambda y, m: 0)])
    assert len(got) == 15 and {r["stage"] for r in got.values()} == {"test", "future"}
    assert all(abs(r["forecast"] - r["last_year"]) <= 0.5 for r in got.values())
    assert got["steady", "2026-03"]["actual"] == 31 and got["steady", "2027-04"]["actual"] is None


def test_growth_is_carried_on_and_test_months_stay_unseen(spark):
    rows = [("growing", y, m, n) for y, m, n in _span(lambda y, m: 40 * 2 ** (y - 2024))] + [("new", 2026, 3, 9)]
    got = _forecast(spark, rows)
    assert got["growing", "2026-06"]["forecast"] > 110 and got["new", "2026-03"]["forecast"] == 0
    assert got["new", "2027-03"]["forecast"] == 9
    changed = _forecast(spark, [(d, y, m, n * 3 if (y, m) >= (2026, 2) else n) for d, y, m, n in rows])
    for key, r in got.items():
        if r["stage"] == "test":
            assert changed[key]["forecast"] == r["forecast"]


def test_padded_ids_stay_unique(spark):
    row = dict.fromkeys(RAW_SURVEY.fieldNames()) | {"employee_id": 1.0, "agent_id": "a", "csat_score": 5.0}
    raw = spark.createDataFrame([tuple((row | {"survey_id": i}).values()) for i in ("s", " s", "t ")], RAW_SURVEY)
    kept = cleaning.dedup_keep_first(cleaning.required_surveys(raw), ["survey_id"])
    assert sorted(r["survey_id"] for r in kept.collect()) == ["s", "t"]
