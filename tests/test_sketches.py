"""Approximate quantiles and distinct counts stay within their stated error of the exact answer."""

import bisect

from pyspark.sql import functions as F

from switchboard import jobs
from switchboard.plans import cleaning
from switchboard.sources import read_raw


def test_quantiles_within_rank_error(spark, root):
    base = f"{root}/sf0.01"
    out = jobs.approx_handle_quantiles(spark, base).collect()
    ci = cleaning.clean_interactions(read_raw(spark, base, "interaction"))
    values = sorted(float(r[0]) for r in ci.select("handle_time_seconds").where("handle_time_seconds IS NOT NULL").collect())
    n = len(values)
    assert all(r["n"] == n for r in out)
    for r in out:
        # rank of the returned value must be within n / accuracy (1000) of the asked rank
        lo, hi = bisect.bisect_left(values, r["value"]), bisect.bisect_right(values, r["value"])
        want = r["p"] * n
        err = 0 if lo <= want <= hi else min(abs(want - lo), abs(want - hi))
        assert err <= n / 1000 + 1, (r["p"], r["value"], lo, hi, want)


def test_distinct_customers_within_error(spark, root):
    base = f"{root}/sf0.01"
    got = {r["month"]: (r["interactions"], r["customers"]) for r in jobs.approx_distinct_customers(spark, base).collect()}
    ci = cleaning.clean_interactions(read_raw(spark, base, "interaction"))
    exact = {r["month"]: (r["n"], r["d"]) for r in ci.groupBy(F.date_format("interaction_date", "yyyy-MM").alias("month"))
             .agg(F.count(F.lit(1)).alias("n"), F.countDistinct("person_id").alias("d")).collect()}
    assert set(got) == set(exact)
    for m, (n, d) in exact.items():
        assert got[m][0] == n
        assert abs(got[m][1] - d) <= 0.04 * d + 1, (m, got[m], d)   # rsd 1%, four deviations
