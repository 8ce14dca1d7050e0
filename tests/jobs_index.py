"""Finds the job function ``run_<name>`` for a table or report name."""

from __future__ import annotations

from shortsight.plans import (
    brand_report,
    build,
    changes,
    channels,
    checks,
    clip_age,
    comments,
    gains,
    metrics,
    timeline,
    videos,
    youtube,
)
from shortsight.streaming import jobs as streaming_jobs

MODULES = (videos, metrics, gains, clip_age, youtube, channels, comments, checks, build, changes, brand_report,
           timeline, streaming_jobs)


def job(name: str):
    for m in MODULES:
        fn = getattr(m, f"run_{name}", None)
        if fn is not None:
            return fn
    raise KeyError(name)


def all_job_names() -> list[str]:
    return sorted({n[4:] for m in MODULES for n in dir(m) if n.startswith("run_")})
