"""Column helpers: dates, text timestamps, keys, exact rounding and labels."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from shortsight.functions import (
    add_clip_duration,
    add_reporting_date,
    add_surrogate_key,
    discovery_label,
    normalize_timestamps,
    retention_tier,
    round_half_away_tenths,
    tenths_label_value,
)


def test_reporting_date_with_fallback(spark):
    df = spark.createDataFrame([("2024-01-03 07:00:00", "2024-01-09"), (None, "2024-01-09")], "t string, d string")
    df = df.select(F.col("t").cast("timestamp_ntz").alias("t"), F.to_date("d").alias("d"))
    got = [str(r["m"]) for r in add_reporting_date(df, "t", "m", fallback="d").collect()]
    assert got == ["2024-01-02", "2024-01-09"]


def test_text_timestamps_null_or_raise(spark):
    # Made-up timestamp texts, some deliberately unreadable.
    df = spark.createDataFrame([("2024-01-05T10:00:00+05:30",), ("2024-02-30 10:00:00",), (None,)], "p string")
    got = [r["p"] for r in normalize_timestamps(df, ["p"]).collect()]
    assert str(got[0]) == "2024-01-05 10:00:00" and got[1] is None and got[2] is None
    with pytest.raises(Exception):
        normalize_timestamps(df, ["p"], on_error="raise").collect()


def test_surrogate_key_and_duration(spark):
    df = spark.createDataFrame([("youtube", None, '{"start": 1.25, "end": "3"}'), (None, "c", "{")],
                               "a string, b string, j string")
    out = add_clip_duration(add_surrogate_key(df, ["a", "b"], "sk"), "j", "len").collect()
    import hashlib
    assert out[0]["sk"] == hashlib.md5(b"youtube|").hexdigest()
    assert out[1]["sk"] == hashlib.md5(b"|c").hexdigest()
    assert out[0]["len"] == 1.8 and out[1]["len"] is None


def test_exact_rounding_and_labels(spark):
    rows = [(1, 8, 4), (3, 8, 4), (-1, 8, 4), (7, 10, 4), (1, 0, 4)]
    df = spark.createDataFrame(rows, "n long, d long, x long")
    out = df.select(round_half_away_tenths(F.col("n"), F.col("d")).alias("r"),
                    tenths_label_value(F.col("n") * 100, F.col("d")).alias("t")).collect()
    assert [r["r"] for r in out] == [0.1, 0.4, -0.1, 0.7, None]
    assert [r["t"] for r in out] == [125, 375, -125, 700, None]
    tiers = spark.createDataFrame([(751,), (750,), (501,), (500,), (None,)], "t long").select(
        retention_tier(F.col("t")).alias("x")).collect()
    assert [r["x"] for r in tiers] == ["high", "mid", "mid", "low", None]
    labels = spark.createDataFrame([(71, 0, 0, 100), (70, 20, 10, 100), (60, 20, 11, 100), (0, 0, 0, 0)],
                                   "a long, s long, e long, t long").select(
        discovery_label(F.col("a"), F.col("s"), F.col("e"), F.col("t")).alias("x")).collect()
    assert [r["x"] for r in labels] == ["algorithm_driven", "mixed", "demand_driven", "mixed"]
