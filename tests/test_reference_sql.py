"""Every query that has reference SQL returns the same rows as DuckDB running it.

Runs over the smallest landed folder; the comparison ignores row order and
compares doubles with a relative tolerance of 1e-6.
"""
import pytest

from riskloom import queries as q
from riskloom.reference_sql import REFERENCE_SQL
from riskloom.testing import compare_frames, duckdb_rows


def _query(name):
    return getattr(q, f"{name}_query", None) or getattr(q, name)


@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_query_matches_reference_sql(spark, data_dir, name):
    folder = f"{data_dir}/sf0.001"
    got = _query(name)(spark, folder).toPandas()
    expected = duckdb_rows(folder, REFERENCE_SQL[name])
    problems = compare_frames(got, expected)
    assert not problems, problems[:5]
