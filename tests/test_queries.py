"""Test that each query with a reference SQL statement returns exactly the same rows and types as that statement."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import to_multiset, run_sql
from tiffin.plans import all_queries, statements

QUERIES = {
    name: query
    for name, query in all_queries().items()
    if statements.has_statement(query)
}
DATASETS = {"sample_dir": "spark", "tangled_dir": "crowded_spark", "empty_dir": "spark"}


@pytest.fixture(scope="module")
def outcomes(request):
    """Run the selected test cases concurrently, since a query on small tables leaves most cores idle."""

    def run_case(query, spark, source_dir):
        return query(spark, source_dir).toArrow(), run_sql(
            source_dir, statements.body(query)
        )

    selected_cases = (
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    )
    with ThreadPoolExecutor(6) as pool:
        yield {
            (case["name"], case["dataset"]): pool.submit(
                run_case,
                QUERIES[case["name"]],
                *map(
                    request.getfixturevalue,
                    (DATASETS[case["dataset"]], case["dataset"]),
                )
            )
            for case in selected_cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("dataset", DATASETS)
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(outcomes, name, dataset):
    actual, expected = outcomes[name, dataset].result()
    if not statements.has_all_columns(QUERIES[name]):
        check_surrogate_ids(name, actual.to_pylist())
        actual = actual.drop_columns("id")
    assert (actual.schema.names, actual.schema.types) == (
        expected.schema.names,
        expected.schema.types,
    )
    assert (
        to_multiset(actual) - to_multiset(expected)
        == to_multiset(expected) - to_multiset(actual)
        == {}
    )


def check_surrogate_ids(query_name: str, rows: list[dict]) -> None:
    ids = {
        (row.get("collection") or row.get("feed"), row["id"])
        for row in rows
        if row["id"] is not None
    }
    assert len(ids) == len(rows)
    sort_columns = (
        ["restaurant_key"]
        if query_name == "reload_dim_restaurants"
        else ["load_run", "first_run"]
    )
    sort_keys = [
        [row.get(column, 0) for column in sort_columns]
        for row in sorted(rows, key=lambda row: row["id"])
    ]
    assert sort_keys == sorted(sort_keys)
