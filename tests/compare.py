"""Multiset comparison of a Spark result with a DuckDB result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb
import pandas as pd

TABLES = ("generated_videos", "video_snapshots", "yt_traffic_sources", "yt_video_retention",
          "channel_subscribers", "yt_content_types", "instagram_queue", "social_comments")


def duckdb_frame(sql: str, data_dir: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{Path(data_dir) / (t + '.parquet')}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if v is pd.NaT:
        return None
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime()
    if isinstance(v, dt.datetime) and v.tzinfo is not None:
        return v.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(v, dt.date) and not isinstance(v, dt.datetime):
        return dt.datetime(v.year, v.month, v.day)
    if isinstance(v, decimal.Decimal):
        return float(v)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _missing(v) -> bool:
    if v is None:
        return True
    try:
        r = pd.isna(v)
    except (TypeError, ValueError):
        return False
    return bool(r) if isinstance(r, (bool,)) or type(r).__name__ == "bool_" else False


def _rows(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    return [tuple(None if _missing(v) else _norm(v) for v in rec)
            for rec in df[columns].itertuples(index=False, name=None)]


def _close(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return bool(a) == bool(b)
    if isinstance(a, (int, float)) and isinstance(b, (int, float)):
        return math.isclose(float(a), float(b), rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(a, dt.date) and isinstance(b, dt.date):
        return a == b
    return a == b


def spark_frame(df) -> pd.DataFrame:
    return df.toPandas()


def compare(spark_df, expected: pd.DataFrame, limit: int = 5) -> list[str]:
    """Differences between the two results as multisets of rows (empty = equal)."""
    actual = spark_frame(spark_df)
    problems = []
    if list(actual.columns) != list(expected.columns):
        return [f"columns differ: {list(actual.columns)} vs {list(expected.columns)}"]
    cols = list(actual.columns)
    a = _rows(actual, cols)
    b = _rows(expected, cols)
    if len(a) != len(b):
        problems.append(f"row counts differ: spark {len(a)} vs duckdb {len(b)}")
    unmatched = _multiset_diff(a, b)
    if unmatched:
        sa, sb = unmatched
        problems += [f"only in spark: {r}" for r in sa[:limit]]
        problems += [f"only in duckdb: {r}" for r in sb[:limit]]
    return problems


def _multiset_diff(a: list[tuple], b: list[tuple]):
    remaining = list(b)
    index: dict = {}
    for i, r in enumerate(remaining):
        index.setdefault(_coarse(r), []).append(i)
    used = set()
    only_a = []
    for r in a:
        hit = None
        for i in index.get(_coarse(r), []):
            if i not in used and all(_close(x, y) for x, y in zip(r, remaining[i])):
                hit = i
                break
        if hit is None:
            only_a.append(r)
        else:
            used.add(hit)
    only_b = [r for i, r in enumerate(remaining) if i not in used]
    return (only_a, only_b) if (only_a or only_b) else None


def _coarse(row: tuple):
    return tuple(None if (isinstance(v, (int, float)) and not isinstance(v, bool)) or v is None
                 else str(v) for v in row)
