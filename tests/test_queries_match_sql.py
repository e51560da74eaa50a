"""Compare queries with their reference SQL on sample, edge-case and empty datasets."""

import re
from functools import partial

import pytest

from growth_metrics.queries import all_queries
from tests.support import (
    assert_rows,
    get_final_plan,
    run_concurrently,
    run_sql,
    sample_data_dir,
    get_reference_sql,
)

QUERIES = {
    name: query for name, query in all_queries().items() if get_reference_sql(query)
}
SORTED_RESULTS = {
    "adoption_lift",
    "channel_options",
    "north_star_by_channel",
    "north_star_selected_channels",
    "subscriber_preview",
    "subscriber_volume_by_channel",
}
UNSCALABLE_OPERATOR_PATTERN = re.compile(
    r"CartesianProduct|NestedLoopJoin|EvalPython|windowspecdefinition\((specified|\S+ (ASC|DESC))"
)


@pytest.fixture(scope="module")
def folders(odd_dir, empty_dir):
    return {"sample": sample_data_dir("sf0.01"), "odd": odd_dir, "empty": empty_dir}


@pytest.fixture(scope="module")
def results(request, spark, folders):
    """Run the selected cases concurrently, capturing their rows, query plans and column types."""
    cases = [
        item.callspec.params
        for item in request.session.items
        if item.path == request.path
    ]

    def run_query(tables, name):
        df = all_queries()[name](spark, folders[tables])
        return df.toArrow(), get_final_plan(df), df.dtypes

    return run_concurrently(
        {(case["tables"], case["name"]): partial(run_query, **case) for case in cases}
    )


@pytest.mark.parametrize("tables", ["sample", "odd", "empty"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_reference_sql(results, folders, name, tables):
    actual, plan, _ = results[tables, name].result()
    expected = run_sql(get_reference_sql(QUERIES[name]), folders[tables])
    assert actual.column_names == expected.column_names
    assert actual.num_rows > 0 or tables == "empty"
    assert_rows(actual, expected, ordered=name in SORTED_RESULTS)
    assert not UNSCALABLE_OPERATOR_PATTERN.search(plan)
