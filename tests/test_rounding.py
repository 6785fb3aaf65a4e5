"""Rounding, histogram edges and streamed folders, with results worked out by hand."""

import pytest
from pyspark.sql import functions as F

from switchboard.functions import exact_mean, rate_pct, round_half_up
from switchboard.operators.stats import histogram
from switchboard.streaming.jobs import raw_stream


def test_ties_go_up(spark):
    values = [(75.445, 75.45), (3.625, 3.63), (1.005, 1.01), (-0.125, -0.12), (2.674, 2.67), (1e25, 1e25), (None, None)]
    rows = spark.createDataFrame(values, "x double, want double").withColumn("got", round_half_up("x"))
    assert [r["got"] for r in rows.collect()] == [w for _, w in values]


def test_means_and_rates_on_ties(spark):
    row = spark.range(800).agg(
        round_half_up(rate_pct(F.count_if(F.col("id") < 29), F.count("*"))).alias("rate"),
        round_half_up(exact_mean(F.when(F.col("id") < 2, F.lit(75.44) + F.col("id") * 0.01))).alias("mean")).first()
    assert (row["rate"], row["mean"]) == (3.63, 75.45)


def test_values_on_bin_edges_join_the_reported_bin(spark):
    values = [round(i * 0.1, 1) for i in range(31)]
    long = spark.createDataFrame([("t", "c", v) for v in values], "table_name string, column_name string, value double")
    bins = histogram(long, {("t", "c"): 30}).orderBy("bin").collect()
    for r in bins:
        last = r["bin"] == 30
        assert r["rows"] == sum(r["bin_low"] <= v and (v < r["bin_high"] or last) for v in values)


@pytest.mark.parametrize("parts", [1, 3])
def test_stream_reads_every_part_file(spark, root, tmp_path, parts):
    raw = spark.read.parquet(f"{root}/sf0.001/survey_report.parquet")
    raw.repartition(parts).write.parquet(str(tmp_path / "survey_report.parquet"))
    query = raw_stream(spark, str(tmp_path), "survey_report").writeStream.format("memory").queryName(
        f"parts_{parts}").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table(f"parts_{parts}").count() == raw.count()


def test_values_just_below_a_tie_stay_down(spark):
    rows = spark.createDataFrame([(75, 1_500_001, 0.0), (75, 1_500_000, 0.01), (5, 100_000_001, 0.0)], "a long, b long, want double")
    got = rows.select(round_half_up(rate_pct(F.col("a"), F.col("b"))).alias("got"), "want").collect()
    assert [r["got"] for r in got] == [r["want"] for r in got]
