"""Tests for analyses whose execution strategy depends on the data distribution."""

import pytest

from starmart.plans.insights.leaders import top_people
from starmart.plans.insights.sql import TOP_PEOPLE_PER_COUNTRY
from starmart.sources.tables import read_mart
from tests.compare import assert_matches_sql


@pytest.mark.parametrize("wide_above", [0, 2, 5])
def test_top_people_is_independent_of_fanout_threshold(spark, awkward_dir, wide_above):
    result_df = top_people(read_mart(spark, awkward_dir), wide_above=wide_above)
    assert_matches_sql(result_df, TOP_PEOPLE_PER_COUNTRY, awkward_dir)
