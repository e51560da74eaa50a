"""Analyses for selecting the core actions, using the dashboard's cleaned subscribers and usage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from growth_metrics.operators.cleaning import subscriber_rows
from growth_metrics.operators.lift import (
    CHURN_CLASSES,
    adopter_count_aggs,
    adoption_shares,
    count_by_churn_class,
    class_size_aggs,
    with_lift,
)
from growth_metrics.operators.ranking import running_totals
from growth_metrics.operators.reshaping import union_by_name
from growth_metrics.schemas import BIGINT, DOUBLE, INT, build_schema
from growth_metrics.sources.scratch import materialize
from growth_metrics.sources.tables import local_table

SELECTION_SCHEMA = build_schema(
    round_no=INT, action_type_id=BIGINT, adopters=BIGINT, lift=DOUBLE
)


def count_by_adoption_set(
    customers: DataFrame, usage: DataFrame, *by: str
) -> DataFrame:
    """Count churned and non-churned subscriber rows per sorted set of ``adopted`` actions.

    Set size is bounded by the number of action types, and there are few distinct sets. Queries on
    action combinations run against this materialized summary, so their cost doesn't grow with the
    number of subscribers.
    """
    adoption_sets = (
        usage.filter("total_usage > 0")
        .groupBy("customerid")
        .agg(F.sort_array(F.collect_set("action_type_id")).alias("adopted"))
    )
    set_counts = (
        count_by_churn_class(subscriber_rows(customers), by)
        .join(adoption_sets, "customerid", "left")
        .groupBy(*by, "adopted")
        .agg(*class_size_aggs())
    )
    return materialize(set_counts, "adoption-sets")


def core_action_pairs(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute the North Star metric and retention lift for each candidate pair of core actions."""
    set_counts = count_by_adoption_set(customers, usage)
    subsequent_actions = F.slice("adopted", F.col("place") + 2, F.array_size("adopted"))
    pair_counts = (
        set_counts.select("*", F.posexplode("adopted").alias("place", "action_a"))
        .repartition("adopted", "place")
        .withColumn("action_b", F.explode(subsequent_actions))
        .groupBy("action_a", "action_b")
        .agg(*adopter_count_aggs())
    )
    both_adopters = F.col("adopters_churned") + F.col("adopters_not_churned")
    return with_lift(pair_counts, set_counts).select(
        "action_a",
        "action_b",
        both_adopters.alias("both_adopters"),
        F.try_divide(both_adopters, F.col("churned") + F.col("not_churned")).alias(
            "north_star"
        ),
        "lift",
    )


def adoption_lift_by_channel(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Compute each adopted action's lift within every channel, to control for channel mix."""
    set_counts = count_by_adoption_set(customers, usage, "channel")
    adoptions = set_counts.withColumn("action_type_id", F.explode("adopted"))
    join_key = ["channel", "action_type_id"]
    return (
        set_counts.groupBy("channel")
        .agg(*class_size_aggs())
        .withColumn("actions", adoptions.agg(F.collect_set("action_type_id")).scalar())
        .select("channel", F.explode("actions").alias("action_type_id"), *CHURN_CLASSES)
        .join(adoptions.groupBy(*join_key).agg(*adopter_count_aggs()), join_key, "left")
        .fillna(0)
        .withColumn("lift", adoption_shares()["lift"])
    )


def core_action_selection(customers: DataFrame, usage: DataFrame) -> DataFrame:
    """Run greedy forward selection, each round adding the action that maximises the set's lift.

    Ties go to the lowest id. Every adopted action gets a row, even after lift starts to decrease,
    so that the optimal set size can be identified. Returns no rows if either class is empty.
    """
    spark = customers.sparkSession
    set_counts = count_by_adoption_set(customers, usage)
    total_churned, total_retained = set_counts.agg(*class_size_aggs()).first()
    if not (total_churned and total_retained):
        return local_table(spark, [], SELECTION_SCHEMA)
    action = F.col("action_type_id")
    exploded_action = F.explode("adopted").alias("action_type_id")
    candidates = materialize(
        set_counts.select(exploded_action).distinct(), "candidate-actions"
    )
    # Lift multiplied by both class sizes is an integer, so ties compare exactly.
    scaled_lift = F.expr(
        f"not_churned * {total_churned}BD - churned * {total_retained}BD"
    )

    selected = []
    num_adopters = total_churned + total_retained
    is_unselected = F.lit(True)
    while num_adopters:
        candidate_counts = union_by_name(
            [candidates, set_counts.select(exploded_action, *CHURN_CLASSES)]
        ).filter(is_unselected)
        best = (
            candidate_counts.groupBy(action)
            .agg(*class_size_aggs())
            .sort(scaled_lift.desc(), action)
            .first()
        )
        if best is None:
            return local_table(spark, selected, SELECTION_SCHEMA)
        num_adopters = best.churned + best.not_churned
        lift = best.not_churned / total_retained - best.churned / total_churned
        selected.append((len(selected) + 1, best.action_type_id, num_adopters, lift))
        set_counts = set_counts.filter(F.array_contains("adopted", best.action_type_id))
        is_unselected &= action != best.action_type_id

    # No subscriber adopted the whole set, so the remaining actions tie and are appended in id order.
    remaining = running_totals(
        candidates.filter(is_unselected), [action], {"place": F.lit(1)}
    )
    round_no = (F.col("place") + len(selected)).cast("int")
    remaining = remaining.select(round_no, action, F.lit(0), F.lit(0.0))
    return (
        local_table(spark, selected, SELECTION_SCHEMA)
        .union(remaining)
        .orderBy("round_no")
    )
