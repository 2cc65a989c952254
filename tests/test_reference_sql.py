"""Every query with reference SQL returns the rows DuckDB computes from the same tables."""

import pytest

from tests.conftest import data_dir
from tests.compare import assert_same_rows
from tripyard import jobs
from tripyard.operators.sql import reference_queries

QUERIES = reference_queries()
ORDERED = {"demand_heatmap"}


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(QUERIES))
def test_query_matches_reference_sql(spark, name, scale):
    folder = data_dir(scale)
    result = getattr(jobs, name)(spark, folder)
    assert_same_rows(result, folder, QUERIES[name], ordered=name in ORDERED)
