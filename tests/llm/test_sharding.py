"""Test the balance and stability of the shard lookup table, and shard write/read round trips."""

from collections import Counter

import pytest
from pyspark.sql import functions as F

from growth_metrics.llm import queries
from growth_metrics.llm.sharding import (
    ShardTable,
    assign_shards,
    plan_moves,
    write_shards,
)
from tests.llm.corpus import EDGE_CASE_ROWS, with_conflicting_columns
from tests.support import assert_rows, get_final_plan, sample_data_dir, read_table_rows


def test_slots_are_assigned_round_robin_in_preference_order():
    table = ShardTable(["c", "a", "b"], slots=101)
    preferences = {name: table._preference(name) for name in "abc"}
    owners = {}
    for i in range(101):
        offset, stride = preferences[name := "abc"[i % 3]]
        permutation = [(offset + step * stride) % 101 for step in range(101)]
        assert sorted(permutation) == list(range(101))
        owners[next(slot for slot in permutation if slot not in owners)] = name
    assert table.owners == [owners[slot] for slot in range(101)]


def test_shards_are_balanced_and_adding_one_reassigns_few_slots():
    before = ShardTable.numbered(100).owners
    after = ShardTable.numbered(101).owners
    assert set(Counter(before).values()) == {655, 656}
    moved_fraction = sum(
        old != new for old, new in zip(before, after, strict=True)
    ) / len(before)
    assert 1 / 102 < moved_fraction < 2 / 101


@pytest.mark.parametrize(
    ("count", "slots"), [(0, 7), (8, 7), (3, 100), (1, 1), (3, 2**31 - 1)]
)
def test_rejects_invalid_shard_or_slot_counts(count, slots):
    with pytest.raises(ValueError, match="slots"):
        ShardTable.numbered(count, slots)


def test_shard_assignment_uses_lookup_without_shuffle(spark):
    table = ShardTable.numbered(5, slots=503)
    assigned_df = assign_shards(spark.range(5000), table, "id")
    rows = assigned_df.collect()
    assert all(row.shard == table.owners[row.slot] for row in rows)
    assert all(
        900 < size < 1100 for size in Counter(row.shard for row in rows).values()
    )
    assert "hashpartitioning" not in get_final_plan(assigned_df)
    int_keys_df = spark.range(5000).select(F.col("id").cast("int"))
    assert_rows(assign_shards(int_keys_df, table, "id"), rows)

    expanded_table = ShardTable.numbered(6, slots=503)
    moves = [(*row, expanded_table.owners[row.slot]) for row in rows]
    expected = [move for move in moves if move[-2] != move[-1]]
    assert_rows(plan_moves(spark.range(5000), table, expanded_table, "id"), expected)


@pytest.mark.parametrize("rows", [EDGE_CASE_ROWS, []], ids=["odd", "empty"])
def test_write_shards_round_trips_all_rows(documents, tmp_path, rows):
    docs = with_conflicting_columns(documents(rows), "Shard slot")
    sharded_df = write_shards(
        docs, ShardTable.numbered(3, slots=7), str(tmp_path / "shards")
    )
    assert sharded_df.columns == ["doc_id", "text", "a.`b c", "slot", "shard"]
    assert_rows(sharded_df.select("doc_id", "text"), rows)
    assert sharded_df.select("doc_id", "shard").distinct().count() == len(dict(rows))


def test_sharded_documents_query_returns_all_documents(spark):
    sharded_df = queries.sharded_documents(spark, sample_data_dir("sf0.001"))
    assert_rows(
        sharded_df.drop("slot", "shard"),
        read_table_rows(sample_data_dir("sf0.001"), "documents"),
    )
