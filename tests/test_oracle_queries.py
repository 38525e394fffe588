"""Each query with library SQL agrees row for row with DuckDB over the same tables."""

import pytest

from hourtally.plans import catalog
from tests.conftest import LIBRARY, assert_same, duck, library_sql

NAMES = sorted(p.stem for p in LIBRARY.rglob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
@pytest.mark.parametrize("sf", ["sf_small", "sf_mid", "odd_dir"])
def test_query_matches_sql(spark, request, name, sf):
    data_dir = request.getfixturevalue(sf)
    df = getattr(catalog, name)(spark, data_dir)
    assert_same(df, duck(data_dir), library_sql(name))
