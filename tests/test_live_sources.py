"""Tests for the requests that pull jobs send to live sources. No real system is contacted; URLs and keys are fake."""

import json
from datetime import datetime, timedelta
from io import BytesIO

import pytest
from pyspark.errors import PythonException

from tests.support import NOON, delivery, create_df, collect_sorted_rows
from tiffin.entities.documents import USERS
from tiffin.entities.feeds import DELIVERIES
from tiffin.jobs import pulls, staging
from tiffin.sources import live
from tiffin.sources.live import Connector, PagedService, http_transport, jdbc
from tiffin.warehouse import catalog


def make_fake_transport(entries: list[str]) -> live.Transport:
    return (
        lambda _, params: "[ "
        + " ,\n".join(entries[params["offset"] :][: params["limit"]])
        + " ]"
    )


@pytest.mark.parametrize("count", [0, 6, 29])
def test_paginated_read_returns_all_entries_verbatim(spark, count):
    entries = [
        f'{{"n":  {number}, "sum": 0.10000000000000000001, "note": "],\\u00e9"}}'
        for number in range(count)
    ]
    entries_df = PagedService(
        make_fake_transport(entries), page_size=3, connections=2
    ).read(spark, "deliveries")
    assert collect_sorted_rows(entries_df) == list(enumerate(entries))


@pytest.mark.parametrize("served", [1, 30, 50, 170])
def test_paginated_read_is_complete_when_server_overrides_page_size(spark, served):
    entries = [str(number) for number in range(1000)]
    transport = make_fake_transport(entries)
    service = PagedService(
        lambda endpoint, params: transport(endpoint, params | {"limit": served}),
        100,
        connections=6,
    )
    assert collect_sorted_rows(service.read(spark, "deliveries")) == list(
        enumerate(entries)
    )


def test_paginated_read_raises_on_non_array_response(spark):
    with pytest.raises(PythonException, match="did not answer with a JSON array"):
        PagedService(lambda *_: '{"error": "busy"}', connections=1).read(
            spark, "couriers"
        )


def test_pull_feed_forwards_filters_and_overwrites_staged_record(
    warehouse, make_sources
):
    def echo_request(endpoint: str, params: dict) -> str:
        return json.dumps(
            [] if params["offset"] else [{"delivery_id": endpoint, **params}],
            default=str,
        )

    service = PagedService(echo_request, page_size=5, connections=1)
    landed_df = make_sources(delivery_feed=[delivery(500, "deliveries")]).table(
        "delivery_feed"
    )
    warehouse.transact(staging.ingest_feed, DELIVERIES, landed_df)
    warehouse.transact(pulls.pull_feed, service, DELIVERIES, NOON)
    warehouse.transact(
        pulls.pull_feed,
        service,
        DELIVERIES,
        NOON,
        restaurant_id="r1",
        from_date=NOON,
        to_date=None,
    )
    [(staged_json,)] = collect_sorted_rows(
        warehouse.read(catalog.STG_DELIVERIES), "object_value"
    )
    assert json.loads(staged_json) == {
        "delivery_id": "deliveries",
        "sort_field": "_id",
        "sort_direction": "asc",
        "restaurant_id": "r1",
        "from_date": "2024-02-10 12:00:00",
        "limit": 5,
        "offset": 0,
    }


def test_http_transport_sends_query_params_and_headers(monkeypatch):
    def fake_urlopen(request, timeout):
        return BytesIO(f"{request.full_url} {request.headers} {timeout}".encode())

    monkeypatch.setattr(live, "urlopen", fake_urlopen)
    transport = http_transport(
        "https://couriers.invalid/v1/", {"Key": "made-up"}, timeout=5
    )
    assert transport("deliveries", {"from_date": datetime(2024, 5, 1)}) == (
        "https://couriers.invalid/v1/deliveries?from_date=2024-05-01+00%3A00%3A00 {'Key': 'made-up'} 5"
    )


def test_jdbc_read_is_partitioned_by_id_range_after_cursor(spark, monkeypatch):
    captured_options = []

    def fake_read(connector, spark, name, **options):
        captured_options.append(options)
        return spark.sql(
            f"WITH outbox AS (SELECT id FROM range(100)) SELECT * FROM {name}"
        )

    monkeypatch.setattr(Connector, "read", fake_read)
    database = jdbc("jdbc:none")
    assert database.read_after(spark, "outbox", 59, connections=4).count() == 40
    assert captured_options[-1] == {
        "partitionColumn": "id",
        "lowerBound": 60,
        "upperBound": 100,
        "numPartitions": 4,
    }
    assert database.read_after(spark, "outbox", 99).isEmpty()


def test_pull_documents_resumes_from_cursor_and_keeps_source_field_names(
    spark, warehouse, tmp_path
):
    def run_pull(name: str, *documents: tuple) -> int:
        schema = (
            "_id string, login string, name string, update_ts timestamp_ntz, unused int"
        )
        create_df(spark, list(documents), schema).write.parquet(str(tmp_path / name))
        connector = Connector("parquet", "path", names={"users": str(tmp_path / name)})
        return warehouse.transact(pulls.pull_documents, connector, USERS, NOON)

    unchanged_doc = ("u2", "lee", "Lee", NOON, 0)
    assert run_pull("before", ("u1", "kim", "Kim", NOON, 0), unchanged_doc) == 2
    assert (
        run_pull(
            "after", ("u1", "kim", None, NOON + timedelta(seconds=1), 0), unchanged_doc
        )
        == 1
    )
    assert collect_sorted_rows(
        warehouse.read(catalog.STG_USERS), "arrival", "seq", "object_value"
    ) == [
        (
            0,
            2,
            '{"_id":"u1","login":"kim","name":null,"update_ts":"2024-02-10 12:00:01"}',
        ),
        (
            1,
            1,
            '{"_id":"u2","login":"lee","name":"Lee","update_ts":"2024-02-10 12:00:00"}',
        ),
    ]
