"""Tests that samples and broadcasts respect their size limits despite key skew or wide rows."""

import pytest
from pyspark.sql import functions as F

from growth_metrics.llm import frames, toxicity


@pytest.mark.parametrize("hot_id", [None, 7])
def test_skewed_id_is_sampled_proportionally(spark, monkeypatch, hot_id):
    monkeypatch.setattr(toxicity, "EXAMPLES_PER_TASK", 500)
    doc_id = F.when(F.col("id") % 3 == 0, F.lit(hot_id)).otherwise(F.col("id"))
    docs = spark.range(90_000).select(doc_id.alias("doc_id"), F.col("id").alias("row"))
    sample = toxicity.training_sample(docs, size=3_000, total=90_000)

    is_hot = F.col("doc_id").eqNullSafe(hot_id)
    partition_counts = sample.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.count_if(is_hot)
    )
    _, partition_sizes, hot_id_counts = zip(*partition_counts.collect(), strict=True)
    assert partition_sizes == pytest.approx([500] * 6, rel=0.2)
    assert sum(hot_id_counts) == pytest.approx(1_000, rel=0.15)


@pytest.mark.parametrize("row_bytes, is_broadcast", [(64, True), (10**7, False)])
def test_lookup_is_broadcast_only_within_size_limit(
    spark, with_settings, row_bytes, is_broadcast
):
    lookup = spark.range(100).withColumn("twice", 2 * F.col("id"))
    with with_settings({"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        joined = frames.join_lookup(spark.range(150), lookup, "id", "left", row_bytes)
        assert dict(joined.collect()) == {
            n: 2 * n if n < 100 else None for n in range(150)
        }
        plan = joined._jdf.queryExecution().executedPlan().toString()
    assert ("BroadcastHashJoin" in plan) == is_broadcast
