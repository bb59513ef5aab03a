"""Compare each query's output with its reference SQL, where available."""

from importlib import import_module
from importlib.util import find_spec

import pytest

from helpside.plans import catalog, steps
from tests.building import write_input_tables
from tests.comparing import assert_matches_sql

QUERIES = catalog.discover_queries(*catalog.MODULES)


def get_reference_sql(name: str) -> str | None:
    sql_module = f"{QUERIES[name].__module__}_sql"
    return (
        getattr(import_module(sql_module), name.upper(), None)
        if find_spec(sql_module)
        else None
    )


QUERIES_WITH_SQL = [name for name in QUERIES if get_reference_sql(name)]


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_matches_sql_on_sample_tables(spark, data_dir, name):
    assert_matches_sql(
        QUERIES[name](spark, data_dir), get_reference_sql(name), data_dir
    )


@pytest.mark.parametrize(
    "name",
    [name for name in QUERIES_WITH_SQL if name not in catalog.discover_queries(steps)],
)
def test_matches_sql_on_edge_case_tables_without_broadcasts(
    spark, odd_dir, no_broadcasts, name
):
    assert_matches_sql(QUERIES[name](spark, odd_dir), get_reference_sql(name), odd_dir)


@pytest.mark.parametrize(
    "name",
    [
        "aggregate_season_folders",
        "export_season_csv",
        "pages_to_defender_stats",
        "stream_defender_stats",
        "similar_defenders",
        "comparison_pools",
        "opponent_adjusted_ratings",
        "rank_bootstrap_intervals",
    ],
)
def test_empty_input_returns_no_rows(spark, tmp_path, name):
    assert QUERIES[name](spark, write_input_tables(tmp_path)).isEmpty()
