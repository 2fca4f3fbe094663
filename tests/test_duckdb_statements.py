"""Each plan with a DuckDB statement beside it gives the same rows as that statement."""

from __future__ import annotations

import pytest

from barsignals import jobs
from barsignals.plans import duckdb_statements
from tests.compare import diff, duckdb_rows, spark_rows

STATEMENTS = duckdb_statements()


@pytest.mark.parametrize("dataset", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_matches_duckdb_statement(spark, data_root, dataset, name):
    data_dir = f"{data_root}/{dataset}"
    job = getattr(jobs, f"{name}_job")
    problem = diff(spark_rows(job(spark, data_dir)), duckdb_rows(data_dir, STATEMENTS[name]))
    assert problem == "", problem
