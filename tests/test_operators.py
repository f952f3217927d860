"""Test the generic operators against brute-force results on skewed data, where a third of the rows share one key."""

from bisect import bisect_right
from decimal import Decimal
from itertools import accumulate, groupby
from random import Random

import pytest
from pyspark.sql import functions as F

from tests.support import create_df, collect_sorted_rows
from tiffin.operators import batches
from tiffin.operators.batches import assign_batches, next_batch
from tiffin.operators.dedup import keep_first, keep_last
from tiffin.operators.numbering import number_rows, get_page, paginate
from tiffin.operators.prefilter import prefilter
from tiffin.operators.timeline import SkewAwareWindow, as_of_join
from tiffin.reports.bonuses import with_rank

SCHEMA = "key string, at bigint, value bigint"


def generate_skewed_rows(count: int = 300) -> list[tuple]:
    rng = Random(3)
    keys = ("hot" if at % 3 == 0 else f"k{rng.randrange(120)}" for at in range(count))
    rows = [
        (key, at, rng.choice([None, rng.randrange(-5, 50)]))
        for at, key in enumerate(keys)
    ]
    return rng.sample(rows, count)


def group_rows_by_key(rows: list[tuple]) -> list[list[tuple]]:
    return [list(group) for _, group in groupby(sorted(rows), key=lambda row: row[0])]


def test_deduplication_keeps_one_complete_row_per_key(spark):
    df = create_df(spark, generate_skewed_rows(), SCHEMA).repartition(5)
    groups = group_rows_by_key(generate_skewed_rows())
    assert collect_sorted_rows(keep_first(df, ["key"], ["at"])) == [
        group[0] for group in groups
    ]
    assert collect_sorted_rows(keep_last(df, ["key"], ["at"])) == [
        group[-1] for group in groups
    ]
    counted_df = keep_last(df, ["key"], ["at"], copies=F.count("*"))
    assert collect_sorted_rows(counted_df) == [
        (*group[-1], len(group)) for group in groups
    ]


def test_row_numbers_are_contiguous_across_range_partitions(crowded_spark):
    numbered_df = number_rows(
        create_df(crowded_spark, generate_skewed_rows(), SCHEMA),
        ["key", "at"],
        "number",
        start=7,
    )
    assert collect_sorted_rows(numbered_df) == [
        (*row, number) for number, row in enumerate(sorted(generate_skewed_rows()), 7)
    ]


def test_pages_are_contiguous_and_do_not_overlap(crowded_spark):
    df = create_df(crowded_spark, generate_skewed_rows(), SCHEMA)
    expected = [
        at
        for _, at, _ in sorted(
            sorted(generate_skewed_rows()), key=lambda row: row[0], reverse=True
        )
    ]
    pages_df = paginate(df, "at", "key", "desc", limit=70, offset=10)
    assert collect_sorted_rows(pages_df, "page_offset", "page_position", "at") == [
        (10 + index // 70 * 70, index % 70 + 1, at)
        for index, at in enumerate(expected[10:])
    ]
    assert [
        row.at
        for row in get_page(df, "at", "key", "desc", limit=70, offset=220).collect()
    ] == expected[220:290]


def test_get_page_supports_large_offsets(spark):
    page_df = get_page(spark.range(30_000), "id", "id", "desc", limit=3, offset=20_000)
    assert [row.id for row in page_df.collect()] == [9_999, 9_998, 9_997]


@pytest.mark.parametrize("arguments", [("up", 5), ("asc", 0)])
def test_paginate_rejects_invalid_arguments(spark, arguments):
    with pytest.raises(ValueError):
        paginate(spark.range(3), "id", "id", *arguments)


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_skew_aware_window_matches_brute_force(request, session):
    value_col = F.col("value")
    window = SkewAwareWindow.of(
        create_df(request.getfixturevalue(session), generate_skewed_rows(), SCHEMA),
        ["key"],
        ["at"],
    )
    assert (window.sliced is not None) == (session == "crowded_spark")
    window = (
        window.previous("before", value_col)
        .following("after", value_col)
        .earlier_max("record", value_col)
    )

    expected = []
    for group in group_rows_by_key(generate_skewed_rows()):
        values = [row[2] for row in group]
        for index, total in enumerate(accumulate(value or 0 for value in values)):
            preceding = [value for value in values[:index] if value is not None]
            following = [value for value in values[index + 1 :] if value is not None]
            neighbours = next(reversed(preceding), None), next(iter(following), None)
            expected.append(
                (*group[index], *neighbours, max(preceding, default=None), total)
            )
    assert (
        collect_sorted_rows(window.running_total("total", F.zeroifnull(value_col)).rows)
        == expected
    )


@pytest.mark.parametrize("session", ["spark", "crowded_spark"])
def test_as_of_join_returns_effective_version(request, session):
    spark = request.getfixturevalue(session)
    versions = [row for row in generate_skewed_rows() if row[1] % 2]
    probes = [(key, at // 5 * 5) for key, at, _ in generate_skewed_rows()] + [
        ("unheard of", 5)
    ]
    joined_df = as_of_join(
        create_df(spark, probes, "key string, moment bigint"),
        create_df(spark, versions, SCHEMA),
        ["key"],
        "moment",
        "at",
    )

    def get_effective_version(key: str, as_of: int) -> tuple:
        return max(
            (row[1:] for row in versions if row[0] == key and row[1] <= as_of),
            default=(None, None),
        )

    assert collect_sorted_rows(joined_df) == [
        (*probe, *get_effective_version(*probe)) for probe in sorted(probes)
    ]


def test_next_batch_includes_ties_at_upper_bound(spark):
    df = create_df(spark, [(at,) for at in (3, 2, None, 2, 1, 2)], "at int")
    assert collect_sorted_rows(next_batch(df, "at", limit=2)) == [
        (1,),
        (2,),
        (2,),
        (2,),
    ]


@pytest.mark.parametrize("limit", [1, 150, 301, 500])
def test_count_based_batch_matches_sort_based_batch(spark, monkeypatch, limit):
    monkeypatch.setattr(batches, "_MAX_SORTED_VALUES", 2)
    values = sorted(
        [-(2**63), 2**63 - 2, 2**63 - 1, *(at if at % 3 else 200 for at in range(299))]
    )
    batch_df = next_batch(
        create_df(spark, [(at,) for at in values], "at bigint"), "at", limit
    )
    assert collect_sorted_rows(batch_df) == [
        (at,) for at in values if at <= values[:limit][-1]
    ]


@pytest.mark.parametrize("limit", [1, 4, 5_000])
def test_assign_batches_matches_iterative_batching(spark, limit):
    rng = Random(limit)
    rows = [
        (rng.choice("aab"), 200 if index % 3 == 0 else rng.randrange(500))
        for index in range(1_200)
    ]
    expected = []
    for group in group_rows_by_key(rows):
        pending, batch_no = [at for _, at in group], 0
        while pending:
            size, batch_no = bisect_right(pending, pending[:limit][-1]), batch_no + 1
            batch, pending = pending[:size], pending[size:]
            expected += [
                (group[0][0], at, batch.count(at), batch_no)
                for at in sorted(set(batch))
            ]
    assigned_df = assign_batches(
        create_df(spark, [*rows, ("a", None)], "key string, at int"),
        ["key"],
        "at",
        limit,
    )
    assert collect_sorted_rows(assigned_df) == expected


@pytest.mark.parametrize(
    ("chosen", "broadcast_bytes", "most_strangers"),
    [
        ("hash(key) % 50 = 0", 1 << 20, 0),
        ("hash(key) % 50 = 0", 0, 50_000),
        ("key IN ('k10000', 'k49999')", 0, 0),
    ],
    ids=["broadcast", "one range", "two clusters"],
)
def test_prefilter_never_drops_matching_rows(
    spark, chosen, broadcast_bytes, most_strangers
):
    df = spark.range(50_000).selectExpr("concat('k', id) AS key", "id % 7 AS part")
    keys_df = df.where(chosen)
    filtered_df = prefilter(keys_df, broadcast_bytes)(df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() - keys_df.count() <= most_strangers


def test_prefilter_with_empty_keys_returns_no_rows(spark):
    assert prefilter(spark.range(0))(spark.range(10)).isEmpty()


@pytest.mark.parametrize("steps", [0, 6, 150])
def test_with_rank_matches_brute_force_for_any_tier_count(spark, steps):
    ranks = [(rank_id, Decimal(10 + rank_id // 2 * 10)) for rank_id in range(steps)]
    paid_sums = [Decimal(paid) for paid in ("-1", "9.99999", "10", "25", "30", "5000")]
    ranked_df = with_rank(
        create_df(spark, [(paid,) for paid in paid_sums], "paid_sum decimal(19,5)"),
        create_df(spark, ranks, "id bigint, min_payment_threshold decimal(19,5)"),
    )

    def get_expected_rank(paid: Decimal) -> int | None:
        return max(
            (rank for rank in ranks if rank[1] <= paid),
            key=lambda rank: rank[1],
            default=[None],
        )[0]

    assert collect_sorted_rows(ranked_df, "paid_sum", "id") == [
        (paid, get_expected_rank(paid)) for paid in paid_sums
    ]
