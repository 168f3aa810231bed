"""Tests that every query with a DuckDB reference SQL file returns the same rows as that SQL."""

import inspect
import pkgutil
from importlib import import_module

import pytest

from modelyard import plans
from modelyard.runtime import map_concurrently
from tests.comparison import assert_same_rows, run_sql, get_sql_path

MODULES = [
    import_module(module.name)
    for module in pkgutil.walk_packages(plans.__path__, f"{plans.__name__}.")
    if module.name.endswith(".queries")
]
QUERIES = [
    function
    for module in MODULES
    for _, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and get_sql_path(function).exists()
]


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(spark, data_root, query):
    sql = get_sql_path(query).read_text(encoding="utf-8")
    data_dirs = [data_root / "sf0.01", *data_root.glob("odd")]
    map_concurrently(
        spark,
        lambda data_dir: assert_same_rows(
            query(spark, data_dir), run_sql(sql, data_dir)
        ),
        map(str, data_dirs),
    )
