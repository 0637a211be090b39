"""Every query with a reference definition matches it on whole tables.

The reference is written in DuckDB SQL over the raw text tables and runs
the whole chain (load, clean, enrich, answer) independently of Spark.
"""

from __future__ import annotations

import pytest

from jobmart import jobs
from jobmart.plans.reference_sql import reference_names, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import data_dir, duckdb_over

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def connections():
    return {f: duckdb_over(data_dir(f)) for f in FOLDERS}


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", reference_names())
def test_query_matches_reference(spark, connections, name, folder):
    df = getattr(jobs, name)(spark, data_dir(folder))
    expected_rel = connections[folder].sql(reference_sql(name))
    assert df.columns == list(expected_rel.columns), (df.columns, expected_rel.columns)
    assert_same_rows([tuple(r) for r in df.collect()], expected_rel.fetchall(), name)
