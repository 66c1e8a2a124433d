"""Test that every query with a reference SQL statement matches it, including on edge-case rows."""

import importlib
import pkgutil

import pytest

from neuraltable import plans
from tests.comparing import assert_same_rows, run_sql


def discover_sql_query_cases(tables_fixture: str):
    module_names = {module.name for module in pkgutil.iter_modules(plans.__path__)}
    for module_name in sorted(
        name for name in module_names if f"{name}_sql" in module_names
    ):
        query_module = importlib.import_module(f"{plans.__name__}.{module_name}")
        sql_module = importlib.import_module(f"{plans.__name__}.{module_name}_sql")
        for name, query in vars(query_module).items():
            defined_in_module = (
                getattr(query, "__module__", None) == query_module.__name__
            )
            if (
                defined_in_module
                and not name.startswith("_")
                and hasattr(sql_module, name.upper())
            ):
                mark = pytest.mark.query(run=query, tables=tables_fixture)
                yield pytest.param(
                    getattr(sql_module, name.upper()), id=name, marks=mark
                )


@pytest.mark.parametrize("statement", list(discover_sql_query_cases("odd_tables")))
def test_query_matches_reference_sql(result, odd_tables, statement):
    expected = run_sql(odd_tables, statement)
    assert expected.num_rows > 0
    assert_same_rows(result, expected)


@pytest.mark.parametrize("statement", list(discover_sql_query_cases("empty_tables")))
def test_query_matches_reference_sql_on_empty_tables(result, empty_tables, statement):
    assert_same_rows(result, run_sql(empty_tables, statement))
