"""Long texts reach Python in batches that stay small."""

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from switchboard.llm.jaccard import near_duplicates
from switchboard.session import BATCH_LIMIT


def largest_batch(docs) -> int:
    """Bytes of the largest batch in which the rows of ``docs`` reach Python."""
    def measure(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], ["size"])

    return docs.mapInArrow(measure, "size long").agg(F.max("size")).first()[0]


@pytest.fixture
def unset(spark):
    spark.conf.unset(BATCH_LIMIT)
    yield
    spark.conf.unset(BATCH_LIMIT)


def test_long_texts_travel_in_small_batches(spark, unset):
    docs = spark.range(0, 400, 1, 1).select(F.col("id").alias("doc_id"), F.repeat(F.concat("id", F.lit(" word ")), 5000).alias("text"))
    near_duplicates(docs.limit(3))
    assert largest_batch(docs) < 5 << 20


def test_a_limit_of_the_session_stays(spark, unset):
    spark.conf.set(BATCH_LIMIT, "1m")
    near_duplicates(spark.createDataFrame([(1, "a b")], "doc_id long, text string"))
    assert spark.conf.get(BATCH_LIMIT) == "1m"
