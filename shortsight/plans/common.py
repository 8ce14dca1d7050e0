"""Helpers shared by the jobs: typed source scans and written outputs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shortsight.session import new_run_folder
from shortsight.sources import publish, read_source


def load(spark: SparkSession, source_dir: str, *names: str, validate: bool = False):
    """Typed scans of the named raw tables, in the order given."""
    frames = [read_source(spark, n, source_dir, validate) for n in names]
    return frames[0] if len(frames) == 1 else frames


def write_table(df: DataFrame, job: str, target: str | None = None,
                partition_by: list[str] | None = None) -> DataFrame:
    """Replaces the job's table in full and returns a scan of it.

    Without ``target`` the table goes to a fresh folder below the storage root.
    """
    path = target or new_run_folder(df.sparkSession, job)
    return publish(df, path, "table", partition_by)
