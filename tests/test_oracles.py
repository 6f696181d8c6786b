"""Every job that has DuckDB SQL beside its code must return the same rows."""

import os
from pathlib import Path

import pytest

import seamline
from seamline import jobs
from tests.compare import assert_same_rows, duck, rows_of_duck, rows_of_spark

PACKAGE = Path(seamline.__file__).parent
ORACLES = sorted(p for p in PACKAGE.rglob("*.sql") if hasattr(jobs, p.stem))


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
@pytest.mark.parametrize("sql_file", ORACLES, ids=lambda p: p.stem)
def test_job_matches_sql(spark, data_root, sql_file, scale):
    data_dir = os.path.join(data_root, scale)
    con = duck(data_dir)
    cols, expected = rows_of_duck(con, sql_file.read_text())
    df = getattr(jobs, sql_file.stem)(spark, data_dir)
    assert [c.lower() for c in df.columns] == [c.lower() for c in cols]
    assert_same_rows(rows_of_spark(df), expected)
