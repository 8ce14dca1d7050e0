"""Reading tables and cutting lineage for the corpus operators."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from shortsight.session import new_run_folder


def read_table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """Table ``name`` below ``source_dir``, which may be in any store that Spark reads."""
    return spark.read.parquet(f"{source_dir.rstrip('/')}/{name}.parquet")


#: Lets Spark delete the shuffle files of a query as soon as the query has ended.
CLEAN_UP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


@contextmanager
def shuffles_deleted(spark: SparkSession) -> Iterator[None]:
    """Within it, each query's shuffle files are deleted when the query has ended."""
    before = spark.conf.get(CLEAN_UP)
    spark.conf.set(CLEAN_UP, "true")
    try:
        yield
    finally:
        spark.conf.set(CLEAN_UP, before)


def store(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` to a fresh folder on shared storage and return a scan of it.

    Later steps then read files instead of recomputing, also after executors are lost, and
    the shuffles behind the table are deleted.
    """
    folder = new_run_folder(df.sparkSession, job)
    with shuffles_deleted(df.sparkSession):
        df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
