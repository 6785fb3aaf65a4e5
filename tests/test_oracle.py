"""Every job that has DuckDB SQL agrees with it on the small tables and the odd ones."""

import pytest

from switchboard import jobs
from switchboard.jobs_sql import ORACLE_SQL
from switchboard.streaming import jobs as stream_jobs
from tests.compare import diff, duck

RENAMED = {"parse_dates": jobs.parse_dates_job, "parse_months": jobs.parse_months_job}
STREAMING = {"stream_clean_interactions", "stream_clean_surveys", "stream_monthly_interactions"}


def job(name):
    if name in RENAMED:
        return RENAMED[name]
    if name in STREAMING:
        return getattr(stream_jobs, name)
    return getattr(jobs, name)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(ORACLE_SQL))
def test_matches_sql(spark, root, folder, name):
    base = f"{root}/{folder}"
    df = job(name)(spark, base)
    got = [tuple(r) for r in df.collect()]
    sql = ORACLE_SQL[name]
    rel = duck(base).sql(sql)
    want = rel.fetchall()
    assert [c.lower() for c in df.columns] == [c.lower() for c in rel.columns]
    problem = diff(got, want)
    assert problem is None, problem
