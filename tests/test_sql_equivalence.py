"""Each catalogue query equals its reference SQL run by DuckDB."""

import pytest

from cohortscope.plans import catalog, catalog_sql
from tests.compare import diff, duck, rows_of_duck, rows_of_spark


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", sorted(catalog_sql.ORACLES))
def test_query_matches_sql(spark, data_dir, folder, name):
    root = data_dir / folder
    df = getattr(catalog, name)(spark, str(root))
    got = rows_of_spark(df)
    want = rows_of_duck(duck(root), catalog_sql.ORACLES[name], df.columns)
    only_spark, only_sql = diff(got, want)
    assert not only_spark and not only_sql, (sum(got.values()), sum(want.values()), only_spark, only_sql)
