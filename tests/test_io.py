"""Sources and sinks: CSV headers, quoted export round trips, catalog tables."""

import os
import tempfile

from pyspark.sql import functions as F

from switchboard import jobs
from switchboard.plans import cleaning
from switchboard.schemas import CLEAN_INTERACTION, RAW_PERFORMANCE
from switchboard.session import work_path
from switchboard.sources import io, read_raw
from tests.compare import diff


def test_headers_are_normalised(spark):
    df = spark.createDataFrame([(1.0,)], ["Schedule Adherence_%"])
    assert io.normalize_headers(df).columns == ["schedule_adherence_pct"]


def test_csv_scan_keeps_padding_and_blank_is_null(spark):
    d = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    path = os.path.join(d, "p.csv")
    header = ",".join(f.name.replace("_pct", "_%") for f in RAW_PERFORMANCE.fields)
    with open(path, "w") as fh:
        # made-up rows for the test
        fh.write(header + "\n")
        fh.write('" AGT1 ",Ana Lee,,Team Alpha,2024-03,90.5,,,,,,,,\n')
    df = io.csv_scan(spark, path, RAW_PERFORMANCE)
    r = df.first()
    assert r["employee_id"] == " AGT1 " and r["manager_name"] is None and r["schedule_adherence_pct"] == 90.5


def test_quoted_export_round_trip(spark, root):
    ci = cleaning.clean_interactions(read_raw(spark, f"{root}/sf0.001", "interaction"))
    ci = ci.union(ci.limit(1).withColumn("interaction_id", F.lit("EMPTY")).withColumn("agent_location", F.lit("")))
    d = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    io.export_quoted_csv(ci, f"{d}/out")
    text = open([os.path.join(f"{d}/out", f) for f in os.listdir(f"{d}/out") if f.endswith(".csv")][0]).read()
    first = text.split("\n")[0]
    assert first.startswith('"') and "\r" not in text
    back = io.read_quoted_csv(spark, f"{d}/out", CLEAN_INTERACTION)
    assert diff([tuple(r) for r in back.collect()], [tuple(r) for r in ci.collect()]) is None


def test_load_tables_replaces(spark, root):
    d = tempfile.mkdtemp(dir=spark.conf.get("spark.checkpoint.dir"))
    src = read_raw(spark, f"{root}/sf0.001", "performance")
    path = f"{d}/performance.csv"
    src.write.option("header", True).csv(path)
    for _ in range(2):
        out = io.load_tables(spark, {"performance": path}, "raw_test")
    assert out["performance"].count() == src.count()
    assert out["performance"].columns == RAW_PERFORMANCE.fieldNames()


def test_tables_are_stored_scanned_and_extended(spark):
    path = work_path(spark, "levels")
    rows = spark.createDataFrame([("a", 1), ("b", 2)], "name string, level int")
    assert io.materialize(rows, "levels_test").count() == 2 and io.table_scan(spark, "levels_test").count() == 2
    assert io.materialize(rows, "levels", path, ["name"]).count() == 2
    more = spark.createDataFrame([("b", "3"), ("c", "many")], "name string, level string")
    io.typed_append(more, path, rows.schema, ["name"])
    got = sorted(((r["name"], r["level"]) for r in spark.read.parquet(path).collect()), key=str)
    assert got == [("a", 1), ("b", 2), ("b", 3), ("c", None)]


def test_table_scan_of_a_database_in_parts(spark):
    url = "jdbc:derby:memory:scan_test;create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    io.jdbc_write(spark.range(100).withColumnRenamed("id", "no"), url, "numbers", props)
    back = io.table_scan(spark, "numbers", url, props, "no", (0, 100), 4)
    assert back.count() == 100 and back.rdd.getNumPartitions() == 4


def test_final_tables_are_made_from_stored_clean_tables(spark, root, monkeypatch):
    made = {}

    def publish_only(tables, base):
        made.update(tables)
        return tables["interaction_final"]

    monkeypatch.setattr(jobs.publish, "publish_final_tables", publish_only)
    jobs.publish_final_tables(spark, f"{root}/sf0.001")
    assert len(made) == 4 and not any("sf0.001" in f for df in made.values() for f in df.inputFiles())
