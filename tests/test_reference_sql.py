"""Every query with reference SQL gives the same rows as DuckDB over the same tables."""

import pytest

from chatlens.plans import queries as named
from chatlens.plans.reference_sql import REFERENCE_SQL
from compare import diff, duck_rows, duckdb_over, spark_rows


def _function(name):
    return getattr(named, "load_stopwords_query" if name == "load_stopwords" else name)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, request, folder, name):
    base = request.getfixturevalue(folder)
    df = _function(name)(spark, base)
    got = spark_rows(df)
    want = duck_rows(duckdb_over(base), REFERENCE_SQL[name], df.columns)
    assert got == want, diff(got, want)
