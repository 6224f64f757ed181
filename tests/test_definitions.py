"""Tests that every exact (non-approximate) query matches its reference SQL."""

import pytest

from tests.support import assert_matches_reference_sql
from tickloom.plans.catalog import discover_queries
from tickloom.plans.definitions import list_sql_queries


@pytest.mark.parametrize("name", list_sql_queries())
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_reference_sql(
        discover_queries()[name](spark, data_dir), name, data_dir
    )
