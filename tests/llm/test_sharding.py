import zlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tests.llm.support import documents, preserves_conflicting_columns, read_sample_rows
from tests.support import collect_sorted_rows
from tiffin.llm import queries
from tiffin.llm.sharding import (
    assign_shards,
    equal_weights,
    rendezvous_shard,
    write_shards,
)


def assert_contiguous_slots(assignments: list[tuple]) -> None:
    shard_sizes = Counter(shard for shard, _ in assignments)
    assert sorted(assignments) == [
        (shard, slot)
        for shard in sorted(shard_sizes)
        for slot in range(shard_sizes[shard])
    ]


def test_assigns_all_sample_rows_and_rebalances_only_to_new_shard(spark, sample_dir):
    sharded_rows = queries.rendezvous_shards(spark, sample_dir).collect()
    source_rows = read_sample_rows(sample_dir, "documents", "doc_id", "text")
    expected = [
        (doc_id, len(text.encode()) + 16, zlib.crc32(text.encode()), "key")
        for doc_id, text in source_rows
    ]
    assert sorted(row[:4] for row in sharded_rows) == sorted(expected)
    assert {row.shard for row in sharded_rows} == set(range(40))
    assert {
        row.grown_shard for row in sharded_rows if row.grown_shard != row.shard
    } == {40}
    assert_contiguous_slots([(row.shard, row.slot) for row in sharded_rows])


def test_distribution_matches_weights_and_removing_shard_moves_only_its_rows(spark):
    weights = {3: 1, 7: 2, 8: 5}
    remaining_weights = {3: 1, 8: 5}
    shard_args = (
        (F.col("id"), weights),
        (F.col("id"), remaining_weights),
        (F.col("id").cast("int"), weights),
    )
    rows = (
        spark.range(20_000)
        .select(*(rendezvous_shard(*args) for args in shard_args))
        .collect()
    )
    fractions = {
        shard: count / len(rows)
        for shard, count in Counter(row[0] for row in rows).items()
    }
    assert fractions == pytest.approx({3: 1 / 8, 7: 2 / 8, 8: 5 / 8}, abs=0.015)
    assert all(
        old_shard == int_key_shard and old_shard in (7, new_shard)
        for old_shard, new_shard, int_key_shard in rows
    )


def test_null_and_duplicate_keys_get_same_shard_and_distinct_slots(
    cramped_spark, tmp_path
):
    rows = (
        [(None, None), (None, ""), (5, "x" * 500_000)]
        + [(1, "copy")] * 60
        + [(n, "text") for n in range(10, 90)]
    )
    input_df = documents(cramped_spark, rows).withColumn("slot", F.lit("stale"))
    sharded_df = assign_shards(input_df, "doc_id", equal_weights(4))
    assert_contiguous_slots(collect_sorted_rows(sharded_df, "shard", "slot"))
    assert len(set(collect_sorted_rows(sharded_df, "doc_id", "shard"))) == len(
        {doc_id for doc_id, _ in rows}
    )
    assert preserves_conflicting_columns(sharded_df)
    write_shards(sharded_df, str(tmp_path / "shards"))
    assert Counter(
        collect_sorted_rows(
            cramped_spark.read.parquet(str(tmp_path / "shards")), "doc_id", "text"
        )
    ) == Counter(rows)


@pytest.mark.parametrize("weights", [{}, {0: 0}, {0: 1, 1: float("nan")}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError):
        rendezvous_shard(F.lit(1), weights)
