"""Each job against its independently written DuckDB query, at sf0.01."""

from __future__ import annotations

from pathlib import Path

import pytest

from compare import compare, duckdb_frame
from jobs_index import job

SQL_DIR = Path(__file__).resolve().parents[1] / "shortsight" / "plans"
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("name", NAMES)
def test_job_matches_reference_sql(spark, sf001, name):
    expected = duckdb_frame((SQL_DIR / f"{name}.sql").read_text(), sf001)
    problems = compare(job(name)(spark, sf001), expected)
    assert not problems, "\n".join(problems)
