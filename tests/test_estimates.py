"""Tests that compare approximate queries with exact results."""

from datetime import timedelta
from math import ceil, floor
from random import Random

import pytest

from tests.support import NOON, delivery, order, run_sql, write_sources
from tiffin.plans.analytics import queries

DATASETS = ["busy_dir", "tangled_dir", "sample_dir", "empty_dir"]


@pytest.fixture(scope="module")
def busy_dir(spark, tmp_path_factory):
    """Write sources for one restaurant and one courier with more values than a sketch can represent exactly."""
    rng = Random(5)
    orders = [
        order(
            seq,
            f"o{seq}",
            user=f"u{rng.randrange(15_000)}",
            order_date=NOON + timedelta(days=seq % 40),
        )
        for seq in range(30_000)
    ]
    deliveries = [
        delivery(
            seq,
            f"d{seq}",
            delivery_ts=NOON + timedelta(minutes=rng.lognormvariate(3, 1) - 2),
        )
        for seq in range(12_000)
    ]
    return write_sources(
        tmp_path_factory.mktemp("busy"), order_docs=orders, delivery_feed=deliveries
    )


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_customer_counts_are_close_to_exact_distinct_counts(
    spark, request, dataset
):
    source_dir = request.getfixturevalue(dataset)
    exact = run_sql(
        source_dir,
        """SELECT restaurant_key, period, count(*) AS orders_count, count(DISTINCT user_key) AS customers
           FROM (SELECT *, unnest([strftime(order_date, '%Y-%m'), 'all']) AS period FROM sound_orders)
           WHERE order_status = 'CLOSED' GROUP BY ALL ORDER BY ALL""",
    )
    estimates = sorted(queries.approx_restaurant_customers(spark, source_dir).collect())
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert estimate[:3] == tuple(expected.values())[:3]
        assert estimate.approx_customers == pytest.approx(
            expected["customers"], rel=0.05
        )


@pytest.mark.parametrize("dataset", DATASETS)
def test_approx_percentiles_are_within_rank_error_tolerance(spark, request, dataset):
    source_dir = request.getfixturevalue(dataset)
    exact = run_sql(
        source_dir,
        """SELECT courier_key, date_trunc('month', order_ts)::DATE AS month_start, count(*) AS deliveries,
                  list_sort(list((epoch_us(delivery_ts) - epoch_us(order_ts)) / 6e7)) AS minutes
           FROM sound_deliveries WHERE delivery_ts >= order_ts GROUP BY 1, 2 ORDER BY 1, 2""",
    )
    estimates = sorted(
        queries.approx_delivery_time_percentiles(spark, source_dir).collect()
    )
    for estimate, expected in zip(estimates, exact.to_pylist(), strict=True):
        assert estimate[:3] == tuple(expected.values())[:3]
        assert list(estimate[3:]) == sorted(estimate[3:])
        count = expected["deliveries"]
        minutes = expected["minutes"]
        for quantile, value in zip((0.5, 0.9, 0.99), estimate[3:]):
            min_rank = max(floor((quantile - 0.002) * count), 1)
            max_rank = min(ceil((quantile + 0.002) * count), count)
            assert minutes[min_rank - 1] - 1e-9 <= value <= minutes[max_rank - 1] + 1e-9
