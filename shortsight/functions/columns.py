"""Column expressions shared by the jobs.

All are built-in Spark expressions, so they stay inside whole-stage codegen.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PACIFIC_ZONE = "America/Los_Angeles"

# Accepted text form of a comment timestamp: ISO date, 'T' or space, time with
# seconds, optional fraction, optional 'Z' or numeric offset.
ISO_TIMESTAMP_PATTERN = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[T ][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?"
    r"(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"
)
_WALL_CLOCK_PART = r"^([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]+)?)"


def col_of(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def first_non_null(candidates: Sequence[str | Column], only_when: Column | None = None) -> Column:
    """First non-NULL of ranked candidates; with ``only_when``, the fallback applies
    only to rows meeting the condition and other rows keep the first candidate."""
    cols = [col_of(c) for c in candidates]
    resolved = F.coalesce(*cols)
    if only_when is None:
        return resolved
    return F.when(only_when, resolved).otherwise(cols[0])


def resolve_metric(df: DataFrame, out: str, candidates: Sequence[str | Column],
                   only_when: Column | None = None) -> DataFrame:
    """Adds ``out`` as the first non-NULL of ``candidates`` (see ``first_non_null``)."""
    return df.withColumn(out, first_non_null(candidates, only_when))


def instagram_views(views: str = "views", impressions: str = "impressions",
                    platform: str = "channel_type") -> Column:
    """Views, falling back to impressions on Instagram rows only (never to reach)."""
    return first_non_null([views, impressions], F.col(platform) == F.lit("instagram"))


def safe_ratio(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator as a double; NULL when either is NULL or the denominator is 0."""
    num, den = col_of(numerator), col_of(denominator)
    return F.when(den != 0, num.cast("double") / den.cast("double"))


def add_engagement(df: DataFrame, exposure: str = "primary_exposure",
                   parts: Sequence[str] = ("likes", "comments", "shares", "saved")) -> DataFrame:
    """Engagement count (NULL if any part is NULL) and rate over the exposure."""
    total = None
    for p in parts:
        total = F.col(p) if total is None else total + F.col(p)
    return (df.withColumn("engagement_count", total)
              .withColumn("engagement_rate", safe_ratio("engagement_count", exposure)))


def pacific_date(ts: str | Column, fallback: str | Column | None = None,
                 zone: str = PACIFIC_ZONE) -> Column:
    """Calendar date in ``zone`` of a UTC wall-clock timestamp, else the fallback date.

    ``convert_timezone`` applies the zone's rules at that instant, so days stay right
    across daylight-saving changes.
    """
    local = F.to_date(F.convert_timezone(F.lit("UTC"), F.lit(zone), col_of(ts)))
    return local if fallback is None else F.coalesce(local, col_of(fallback))


def add_reporting_date(df: DataFrame, ts: str, out: str = "metric_date", zone: str = PACIFIC_ZONE,
                       fallback: str | None = None) -> DataFrame:
    """Adds the calendar date in ``zone`` of UTC timestamp ``ts`` (else ``fallback``)."""
    return df.withColumn(out, pacific_date(ts, fallback, zone))


def parse_iso_timestamp(text: str | Column) -> Column:
    """Zone-less timestamp from ISO text; an offset is dropped without shifting.

    Text outside the accepted form (``ISO_TIMESTAMP_PATTERN``) or naming an
    impossible date becomes NULL.
    """
    s = col_of(text)
    wall = F.concat_ws(" ", F.regexp_extract(s, _WALL_CLOCK_PART, 1),
                       F.regexp_extract(s, _WALL_CLOCK_PART, 2))
    return F.when(s.rlike(ISO_TIMESTAMP_PATTERN), wall.try_cast("timestamp_ntz"))


def normalize_timestamps(df: DataFrame, cols: Sequence[str], on_error: str = "null") -> DataFrame:
    """Converts text or typed time columns to zone-less timestamps.

    ``on_error="null"`` turns unreadable text into NULL; ``"raise"`` fails the job.
    """
    out = df
    for c in cols:
        dtype = df.schema[c].dataType.simpleString()
        if dtype == "string":
            parsed = parse_iso_timestamp(c)
            if on_error == "raise":
                parsed = F.when(F.col(c).isNull() | parsed.isNotNull(), parsed).otherwise(
                    F.raise_error(F.concat(F.lit(f"unreadable timestamp in {c}: "), F.col(c))))
            out = out.withColumn(c, parsed)
        elif dtype != "timestamp_ntz":
            out = out.withColumn(c, F.col(c).cast("timestamp_ntz"))
    return out


def surrogate_key(cols: Sequence[str | Column], sep: str = "|") -> Column:
    """MD5 hex of the pipe-joined text of the columns, NULL taken as empty."""
    parts = [F.coalesce(col_of(c).cast("string"), F.lit("")) for c in cols]
    return F.md5(F.concat_ws(sep, *parts))


def add_surrogate_key(df: DataFrame, cols: Sequence[str], out: str) -> DataFrame:
    """Adds ``out`` as the MD5 hex of the pipe-joined columns (NULL as empty)."""
    return df.withColumn(out, surrogate_key(cols))


def round_half_away_tenths(numerator: str | Column, denominator: str | Column) -> Column:
    """numerator / denominator rounded half away from zero to 0.1, as a double.

    Exact integer arithmetic on decimals: tenths = (20|n| + |d|) div (2|d|), signed.
    NULL when the denominator is 0 or either side is NULL.
    """
    n = col_of(numerator).cast("decimal(38,6)")
    d = col_of(denominator).cast("decimal(38,6)")
    magnitude = F.call_function("div", F.abs(n) * 20 + F.abs(d), F.abs(d) * 2)
    tenths = magnitude * F.signum(n).cast("long") * F.signum(d).cast("long")
    return F.when(d != 0, tenths.cast("double") / F.lit(10.0))


def tenths_label_value(numerator: str | Column, denominator: str | Column) -> Column:
    """The rounded tenths of numerator / denominator as an exact long (see above)."""
    n = col_of(numerator).cast("decimal(38,6)")
    d = col_of(denominator).cast("decimal(38,6)")
    magnitude = F.call_function("div", F.abs(n) * 20 + F.abs(d), F.abs(d) * 2)
    return F.when(d != 0, magnitude * F.signum(n).cast("long") * F.signum(d).cast("long"))


def week_start(d: str | Column) -> Column:
    """The Monday on or before date ``d``."""
    c = col_of(d)
    return F.date_sub(c, (F.dayofweek(c) + 5) % 7)


def json_number(json_col: str | Column, field: str) -> Column:
    """A JSON field that holds a number or numeric text, as an exact decimal."""
    return F.get_json_object(col_of(json_col), f"$.{field}").try_cast("decimal(30,9)")


def json_span(json_col: str | Column, start: str = "start", end: str = "end") -> Column:
    """``end`` minus ``start`` of a JSON object, rounded half away from zero to 0.1,
    as a double; NULL when the text is unreadable or either field is missing or
    not numeric."""
    return F.round(json_number(json_col, end) - json_number(json_col, start), 1).cast("double")


def add_clip_duration(df: DataFrame, json_col: str = "raw_plan_entry_json",
                      out: str = "video_duration_sec") -> DataFrame:
    """Adds the clip length in seconds from the plan entry's start and end."""
    return df.withColumn(out, json_span(json_col))
