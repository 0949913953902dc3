"""Each job with a DuckDB statement returns exactly the statement's rows.

The statements restate the reconciliation rules independently, row by row, so
agreement on the dirty tables (nulls, repeated ids, odd formats) checks the
Spark plans end to end.
"""

import os

import pytest

from feedmatch import jobs
from feedmatch.plans import oracle
from tests.frames import diff_sample, duckdb_rows, rows_of_spark, same_multiset

STATEMENTS = oracle.statements()
FOLDERS = ("sf0.001", "odd", "sf0.01")


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(STATEMENTS))
def test_job_matches_statement(spark, data_root, folder, name):
    path = os.path.join(data_root, folder)
    if not os.path.isdir(path):
        pytest.skip(f"{path} is absent")
    df = getattr(jobs, name)(spark, path)
    got = rows_of_spark(df)
    cols, want = duckdb_rows(path, STATEMENTS[name])
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert same_multiset(got, want), diff_sample(got, want)
