"""Streaming and batch-resumable cleaners end where the batch cleaners end."""

import os
import tempfile

from pyspark.sql import functions as F

from switchboard.plans import cleaning, resumable
from switchboard.schemas import RAW_INTERACTION, RAW_SURVEY
from switchboard.sources import read_raw
from switchboard.streaming import cleaning as sc
from switchboard.streaming import jobs
from switchboard.streaming.jobs import raw_stream
from switchboard.operators import kpi
from tests.compare import diff


def split_files(spark, df, folder, table, parts):
    """Write ``df`` as ``parts`` parquet files in ``folder`` (row hash decides the file)."""
    tagged = df.withColumn("__p", F.pmod(F.xxhash64(*df.columns), F.lit(parts)))
    paths = []
    for p in range(parts):
        tmp = f"{folder}/_parts/{p}"
        tagged.where(F.col("__p") == p).drop("__p").coalesce(1).write.parquet(tmp)
        part = [f for f in os.listdir(tmp) if f.endswith(".parquet")][0]
        paths.append((f"{tmp}/{part}", f"{folder}/{table}-{p}.parquet"))
    return paths


def test_interaction_stream_with_restart(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction")
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    inbox = f"{work}/in"
    os.makedirs(inbox)
    moves = split_files(spark, raw, work, "interaction", 4)
    for src, dst in moves[:2]:
        os.link(src, f"{inbox}/{os.path.basename(dst)}")
    sc.run_interaction_stream(raw_stream(spark, inbox, "interaction"), f"{work}/state", f"{work}/ckpt")
    for src, dst in moves[2:]:
        os.link(src, f"{inbox}/{os.path.basename(dst)}")
    sc.run_interaction_stream(raw_stream(spark, inbox, "interaction"), f"{work}/state", f"{work}/ckpt")
    got = sc.latest_interactions(spark, f"{work}/state")
    want = cleaning.clean_interactions(raw)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    monthly = sc.monthly_from_state(spark, f"{work}/state")
    assert diff([tuple(r) for r in monthly.collect()],
                [tuple(r) for r in kpi.monthly_interactions(want).collect()]) is None


def test_survey_stream_drops_late_copies(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "survey_report")
    ci = cleaning.clean_interactions(read_raw(spark, f"{root}/sf0.001", "interaction"))
    work = tempfile.mkdtemp(prefix="stream-", dir=spark.conf.get("spark.checkpoint.dir"))
    inbox = f"{work}/in"
    os.makedirs(inbox)
    moves = split_files(spark, raw, work, "survey_report", 3)
    os.link(moves[0][0], f"{inbox}/{os.path.basename(moves[0][1])}")
    sc.run_survey_stream(raw_stream(spark, inbox, "survey_report"), ci, f"{work}/out", f"{work}/ckpt")
    for src, dst in moves[1:]:
        os.link(src, f"{inbox}/{os.path.basename(dst)}")
    sc.run_survey_stream(raw_stream(spark, inbox, "survey_report"), ci, f"{work}/out", f"{work}/ckpt")
    got = sc.read_survey_output(spark, f"{work}/out")
    want = cleaning.clean_surveys(raw, ci)
    assert got.groupBy("survey_id").count().where("count > 1").count() == 0
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_resumable_batches_survive_a_stop(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction")
    work = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))
    try:
        resumable.clean_interactions_in_batches(raw, work, batch_rows=400, stop_after=2)
        raise AssertionError("expected a stop")
    except resumable.Stopped:
        pass
    assert len(resumable.committed(spark, work)) == 2
    got = resumable.clean_interactions_in_batches(raw, work, batch_rows=400)
    want = cleaning.clean_interactions(raw)
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None
    assert resumable.commit_log_matches(spark, work)
    sizes = spark.read.parquet(f"{work}/table").groupBy("batch").count().agg(F.max("count")).first()[0]
    assert sizes <= 400


def test_an_id_with_more_copies_than_a_batch_holds(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction").limit(40).withColumn("interaction_id", F.lit("SAME"))
    work = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))
    got = resumable.clean_interactions_in_batches(raw, work, batch_rows=10)
    kept = cleaning.required_interactions(raw).count()
    assert got.count() == got.select("interaction_id").distinct().count() == kept > 10
    assert len(resumable.committed(spark, work)) > 1


def test_stream_resumes_from_its_state_folder(spark, root):
    """Part files that arrive between two calls are added; those already read are not read again."""
    base = tempfile.mkdtemp(prefix="arriving-", dir=spark.conf.get("spark.checkpoint.dir"))
    state = tempfile.mkdtemp(prefix="state-", dir=spark.conf.get("spark.checkpoint.dir"))
    parts = spark.read.parquet(f"{root}/sf0.001/interaction.parquet").randomSplit([0.5, 0.5], seed=3)
    for part in parts:
        part.coalesce(1).write.mode("append").parquet(f"{base}/interaction.parquet")
        got = jobs.stream_clean_interactions(spark, base, state=state)
    want = cleaning.clean_interactions(read_raw(spark, base, "interaction"))
    assert diff([tuple(r) for r in got.collect()], [tuple(r) for r in want.collect()]) is None


def test_files_that_have_arrived_are_taken_together(spark, root):
    base = tempfile.mkdtemp(prefix="arrived-", dir=spark.conf.get("spark.checkpoint.dir"))
    for table in ("interaction", "survey_report"):
        spark.read.parquet(f"{root}/sf0.001/{table}.parquet").repartition(5).write.parquet(f"{base}/{table}.parquet")
    for job in (jobs.stream_clean_interactions, jobs.stream_monthly_interactions, jobs.stream_clean_surveys):
        state = tempfile.mkdtemp(prefix="state-", dir=spark.conf.get("spark.checkpoint.dir"))
        assert job(spark, base, state=state).count() > 0
        assert [f for f in os.listdir(f"{state}/checkpoint/offsets") if not f.startswith(".")] == ["0"]


def test_batches_are_committed_side_by_side(spark, root):
    raw = read_raw(spark, f"{root}/sf0.001", "interaction")
    work = tempfile.mkdtemp(prefix="batches-", dir=spark.conf.get("spark.checkpoint.dir"))
    resumable.clean_interactions_in_batches(raw, work, batch_rows=200)
    assert len(resumable.committed(spark, work)) > 4
    assert len([f for f in os.listdir(f"{work}/commits") if f.startswith("part-")]) == 1
    assert resumable.commit_log_matches(spark, work)
