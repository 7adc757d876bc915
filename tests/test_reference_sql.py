"""Every query that has reference SQL must agree with it on real and odd tables."""

import pytest

from cartwheel import jobs
from cartwheel.oracles import reference_sql
from tests.compare import assert_same, duck

ORDERED = {"event_type_distribution", "status_distribution", "product_preview"}
SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf001", "odd_dir"])
def test_query_matches_reference_sql(spark, request, folder, name):
    tables = request.getfixturevalue(folder)
    df = getattr(jobs, name)(spark, tables)
    assert_same(df, duck(tables), SQL[name], ordered=name in ORDERED)
