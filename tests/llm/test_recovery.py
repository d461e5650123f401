"""Test that results are unchanged when shuffle output is lost, as happens on executor failure."""

import pytest
from pyspark.sql import functions as F

from facetwise.llm.batches import to_valid_utf8
from facetwise.llm.partenum import find_candidate_buckets
from facetwise.operators.joins import salted_join
from facetwise.session import configured
from tests.comparing import sort_values
from tests.conftest import FORCE_SKEW_HANDLING_CONF
from tests.llm.test_jaccard_join import make_adversarial_corpus

MULTI_TASK_CONF = {
    "spark.sql.shuffle.partitions": "4",
    "spark.sql.adaptive.enabled": "false",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "50",
}


def drop_shuffle_output(sc):
    spark_env = sc._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())


def signature_buckets(docs):
    buckets = find_candidate_buckets(
        docs.select("doc_id", to_valid_utf8("text").alias("text")), 5, 75
    )
    return buckets.withColumn("buckets", F.array_join("buckets", ","))


def lookup_of_a_hot_key(docs):
    skewed_df = docs.select(
        "doc_id",
        F.when(F.col("doc_id") % 2 == 0, 0).otherwise(F.col("doc_id")).alias("key"),
    )
    return salted_join(
        skewed_df,
        docs.sparkSession.range(10_000).selectExpr("id AS key", "-id AS value"),
        ["key"],
    )


@pytest.mark.parametrize("step", [signature_buckets, lookup_of_a_hot_key])
def test_partition_dependent_steps_recover_from_shuffle_loss_after_every_task(
    spark, documents, step
):
    sc = spark.sparkContext
    records = make_adversarial_corpus()
    rows_read = sc.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    with configured(spark, MULTI_TASK_CONF | FORCE_SKEW_HANDLING_CONF):
        docs = documents(records).select("doc_id", "text")
        result_rdd = step(docs.mapInArrow(count_rows, docs.schema)).rdd.map(tuple)
        expected, recovered = result_rdd.collect(), []
        rows_read_before = rows_read.value
        for partition in range(result_rdd.getNumPartitions()):
            drop_shuffle_output(sc)
            recovered += sc.runJob(result_rdd, list, [partition])

    assert rows_read.value - rows_read_before >= 4 * len(records)
    assert len(recovered) == len(records) and sort_values(recovered) == sort_values(
        expected
    )
