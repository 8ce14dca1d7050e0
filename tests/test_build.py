"""The hourly build reports the same failures as the stand-alone checks, run after run."""

from __future__ import annotations

from jobs_index import job
from shortsight.plans import build, checks


def test_hourly_build_matches_checks_and_restarts(spark, sf001, tmp_path):
    state = str(tmp_path / "state")
    first = {r["check_name"]: (r["failing_rows"], r["passed"])
             for r in build.hourly_build(spark, sf001, state).collect()}
    assert set(first) == set(checks.CHECKS)
    for name in checks.CHECKS:
        assert first[name][0] == job(name)(spark, sf001).count(), name
        assert first[name][1] == (first[name][0] == 0)
    again = {r["check_name"]: (r["failing_rows"], r["passed"])
             for r in build.hourly_build(spark, sf001, state).collect()}
    assert again == first
