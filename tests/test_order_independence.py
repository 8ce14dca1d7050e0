"""Results do not depend on how the input rows are ordered or split into files."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import functions as F

from jobs_index import job
from shortsight.sources import TABLES, read_source


@pytest.fixture(scope="module")
def shuffled(spark, sf001):
    folder = tempfile.mkdtemp(prefix="shuffled-")
    for t in TABLES:
        (read_source(spark, t, sf001).withColumn("_r", F.rand(11)).orderBy("_r").drop("_r")
         .repartition(7).write.parquet(f"{folder}/{t}.parquet"))
    return folder


@pytest.mark.parametrize("name", ["short_daily_gains", "video_dimension", "social_comment_feed",
                                  "video_daily_deltas", "channel_daily_growth", "video_performance_summary",
                                  "brand_content_type_daily", "video_history"])
def test_same_result_for_shuffled_input(spark, sf001, shuffled, name):
    a = job(name)(spark, sf001)
    b = job(name)(spark, shuffled)
    assert a.count() == b.count()
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0
