"""Small hand-built source tables for tests, written as Parquet with the declared schemas."""

from __future__ import annotations

import datetime as dt
import tempfile
from decimal import Decimal

from shortsight.sources.schemas import TABLES, schema_of


def ts(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def day(text: str) -> dt.date:
    return dt.date.fromisoformat(text)


def dec(x) -> Decimal:
    return Decimal(str(x)).quantize(Decimal("0.000001"))


def frame(spark, table: str, rows: list[dict]):
    """A DataFrame of ``table`` with its declared schema; absent columns are NULL."""
    schema = schema_of(table)
    return spark.createDataFrame([tuple(r.get(f.name) for f in schema.fields) for r in rows], schema)


def write_sources(spark, tables: dict[str, list[dict]], folder: str | None = None) -> str:
    """Writes every raw table (missing ones empty) to a fresh folder and returns it."""
    folder = folder or tempfile.mkdtemp(prefix="shortsight-src-")
    for t in TABLES:
        frame(spark, t, tables.get(t, [])).coalesce(1).write.mode("overwrite").parquet(f"{folder}/{t}.parquet")
    return folder


def video(id_: int, **kw) -> dict:
    """A clip row with sensible defaults for the columns a test does not care about."""
    row = {"id": id_, "brand_id": "b1", "publish_status": "published",
           "created_at": ts("2024-01-01 00:00:00"), "updated_at": ts("2024-01-01 00:00:00")}
    row.update(kw)
    return row


def snapshot(video_id: str, effective_at: str, views, likes=0, comments=0, **kw) -> dict:
    eff = ts(effective_at)
    row = {"snapshot_date": eff.date(), "effective_at": eff, "channel_type": "youtube",
           "video_id": video_id, "views": views, "likes": likes, "comments": comments,
           "brand_id": "b1", "stats_source": "api"}
    row.update(kw)
    return row


def rows_of(df, order: list[str] | None = None) -> list[dict]:
    if order:
        df = df.orderBy(*order)
    return [r.asDict() for r in df.collect()]
