"""Repeat contacts and hourly volume on small hand-built rows, checked against brute force."""

import datetime as dt
from decimal import Decimal

from switchboard.operators import kpi


def _rows(spark, rows):
    rows = [(*r[:5], None if r[5] is None else Decimal(r[5]), r[6] if len(r) > 6 else "Resolved") for r in rows]
    return spark.createDataFrame(
        rows, "interaction_id string, person_id bigint, interaction_date date, interaction_time string, "
              "channel string, handle_time_seconds decimal(10,2), call_disposition string")


def brute_repeats(rows, days=7):
    out = {}
    for i, (iid, p, d, *_rest) in enumerate(rows):
        later = any(q == p and (e > d and (e - d).days <= days) for _, q, e, *_ in rows)
        same_day_after = any(q == p and e == d and j > i for j, (_, q, e, *_) in enumerate(rows))
        m = d.strftime("%Y-%m")
        n, r = out.get(m, (0, 0))
        out[m] = (n + 1, r + int(later or same_day_after))
    return out


def test_repeat_contacts_match_brute_force(spark):
    d = dt.date
    rows = [
        ("a1", 1, d(2024, 1, 1), "09:00:00", "Call", 10),
        ("a2", 1, d(2024, 1, 1), "10:00:00", "Call", 10),    # same day: first of the two repeats
        ("a3", 1, d(2024, 1, 8), "10:00:00", "Chat", 10),    # exactly 7 days after a2
        ("a4", 1, d(2024, 1, 16), "10:00:00", "Chat", 10),   # 8 days later: a3 is not a repeat
        ("b1", 2, d(2024, 1, 30), "23:59:59", "Call", 10),
        ("b2", 2, d(2024, 2, 2), "00:00:01", "Call", 10),    # crosses the month
        ("c1", 3, d(2024, 2, 10), "0 days 07:00:00", "Portal", None),
    ]
    got = {r["month"]: (r["contacts"], r["repeat_contacts"]) for r in kpi.repeat_contacts(_rows(spark, rows)).collect()}
    assert got == brute_repeats(rows)
    assert got["2024-01"] == (5, 3)


def test_repeat_contacts_with_one_hot_customer(spark):
    base = dt.date(2024, 3, 1)
    rows = [(f"h{i}", 7, base + dt.timedelta(days=i % 20), "08:00:00", "Call", 1) for i in range(400)]
    rows += [(f"o{i}", 100 + i, base, "08:00:00", "Call", 1) for i in range(50)]
    got = {r["month"]: (r["contacts"], r["repeat_contacts"]) for r in kpi.repeat_contacts(_rows(spark, rows)).collect()}
    assert got == brute_repeats(rows)


def test_hourly_volume_counts_every_contact(spark):
    d = dt.date(2024, 1, 1)
    rows = [("x1", 1, d, "09:15:00", "Call", 100, "Abandoned"), ("x2", 1, d, "9:59:59", "Call", 200, None),
            ("x3", 1, d, "1 days 23:00:00", "Chat", 50), ("x4", 1, d, None, "Chat", 10),
            ("x5", 1, d, "27:00:00", "Chat", 10), ("x6", 1, d, "noon", "Chat", None)]
    out = kpi.hourly_contact_volume(_rows(spark, rows)).collect()
    by = {(r["hour"], r["channel"]): (r["contacts"], r["avg_aht"]) for r in out}
    assert by[(9, "Call")] == (2, 150.0)
    nine = [r for r in out if r["hour"] == 9][0]
    assert (nine["abandoned"], nine["abandonment_rate"]) == (1, 50.0)
    assert by[(23, "Chat")] == (1, 50.0)
    assert by[(None, "Chat")][0] == 3
    assert sum(r["contacts"] for r in out) == len(rows)
    assert [r["hour"] for r in out] == sorted([r["hour"] for r in out], key=lambda h: (h is None, h))


def test_csat_by_handle_band_edges(spark):
    ci = spark.createDataFrame(
        [("i1", Decimal(0)), ("i2", Decimal(299.99)), ("i3", Decimal(300)), ("i4", Decimal(1800)), ("i5", None)],
        "interaction_id string, handle_time_seconds decimal(10,2)")
    cs = spark.createDataFrame(
        [("i1", Decimal(6), "No"), ("i2", Decimal(2), "Yes"), ("i3", Decimal(4), "No"), ("i4", Decimal(1), "Yes"),
         ("i5", Decimal(5), "No"), ("missing", Decimal(3), "No")],
        "interaction_id string, csat_score decimal(5,2), dsat_flag string")
    out = kpi.csat_by_handle_band(cs, ci).collect()
    got = {r["band"]: (r["total_surveys"], r["avg_csat"], r["dsat_count"]) for r in out}
    assert got == {"0-5 min": (2, 4.0, 1), "5-10 min": (1, 4.0, 0), "30+ min": (1, 1.0, 1), "unknown": (2, 4.0, 0)}
    assert [r["band"] for r in out] == ["0-5 min", "5-10 min", "30+ min", "unknown"]
