"""Row filters and column conversions on small hand-built rows, including odd ones."""

import datetime as dt

from pyspark.sql import types as T

from switchboard.functions import normalize_flag
from switchboard.operators import columns as C
from switchboard.operators.sort import append_rows


def test_require_and_exclude(spark):
    df = spark.createDataFrame([("a", 1.0), (None, 2.0), ("", 0.0), ("b", None), ("c", 3.0)], "k string, s double")
    assert [r.k for r in C.require_columns(df, ["k"]).collect()] == ["a", "", "b", "c"]
    # NULL scores go with the excluded code
    assert [r.k for r in C.exclude_values(df, "s", [0]).collect()] == ["a", None, "c"]


def test_trim_and_replace(spark):
    df = spark.createDataFrame([("  x ", "United States"), (None, "Canada"), (" ", None)], "t string, c string")
    out = C.replace_values(C.trim_columns(df, ["t"]), "c", {"United States": "U.S."}).collect()
    assert [(r.t, r.c) for r in out] == [("x", "U.S."), (None, "Canada"), ("", None)]


def test_cast_measures_rounds_and_nulls_misfits(spark):
    df = spark.createDataFrame([(2.5, 1.234), (1e30, 12345678901.0), (None, -0.005)], "n double, d double")
    out = C.cast_measures(df, {"n": T.LongType(), "d": T.DecimalType(10, 2)}).collect()
    assert out[0].n == 3 and str(out[0].d) == "1.23"
    assert out[1].n is None and out[1].d is None
    assert out[2].n is None and str(out[2].d) == "-0.01"


def test_coerce_types_is_lenient(spark):
    df = spark.createDataFrame([("2024-02-29", "12.5"), ("2023-02-29", "abc"), ("03/01/2024", None)],
                               "d string, x string")
    out = C.coerce_types(df, {"d": T.DateType(), "x": T.DoubleType()}).collect()
    assert [r.d for r in out] == [dt.date(2024, 2, 29), None, None]
    assert [r.x for r in out] == [12.5, None, None]


def test_melt_drops_incomplete_rows(spark):
    df = spark.createDataFrame([(1, 8.0, 7.5), (2, None, 7.0), (3, 9.0, 8.0)], "id int, a double, b double")
    out = sorted(tuple(r) for r in C.melt_measures(df, ["a", "b"], ["id"]).collect())
    assert out == [(1, "a", 8.0), (1, "b", 7.5), (3, "a", 9.0), (3, "b", 8.0)]


def test_flags_and_appended_rows(spark):
    df = spark.createDataFrame([(" YES ",), ("1",), ("off",), (None,)], "flag string")
    assert [r[0] for r in df.select(normalize_flag("flag", ["yes", "1"])).collect()] == ["Yes", "Yes", "No", "No"]
    assert df.select(normalize_flag("flag", ["yes"], ["off"], "Unknown").alias("f")).where("f = 'Unknown'").count() == 2
    a = spark.createDataFrame([(1, "x")], "n int, t string")
    both = append_rows(a, spark.createDataFrame([("y", 2), ("x", 1)], "t string, n int"))
    assert sorted(map(tuple, both.collect())) == [(1, "x"), (1, "x"), (2, "y")]
