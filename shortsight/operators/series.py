"""Operators over ordered series (one partition per series, ordered by day).

Every window is partitioned by a series key (a platform video, a channel), never
by brand alone; after the per-day reduction a series holds at most one row per
calendar day, so a window partition is bounded by the length of the calendar.
Operators over raw rows, where exact copies may pile up and one series may hold
a large share of all rows, first collapse copies into counted rows (combined
map-side), then window per series and span of days, bridging spans with the last
row of each, and finally expand the copies again.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import col_of
from shortsight.operators.dedup import flag_repeats


def _window(keys: Sequence[str | Column], order: Sequence[Column]):
    return Window.partitionBy(*[col_of(k) for k in keys]).orderBy(*order)


COPIES = "_copies"
COPY_INDEX = "_copy"
# Largest array a single row expands through; bigger groups expand in chunks.
EXPAND_CHUNK = 100_000
# Days of a series that one window holds.
DAYS_TOGETHER = 16


def collapse_copies(df: DataFrame) -> DataFrame:
    """One row per distinct whole row with its multiplicity in ``_copies``.

    Rows without a copy stay where they are. The aggregate of the others combines
    map-side, so a group of copies, however large, ships one partial row per map task.
    """
    rows = flag_repeats(df, df.columns)
    single = rows.where(~F.col("_repeats")).select(*df.columns, F.lit(1).cast("long").alias(COPIES))
    return single.unionByName(rows.where("_repeats").groupBy(*df.columns).agg(F.count(F.lit(1)).alias(COPIES)))


def expand_copies(df: DataFrame, chunk: int = EXPAND_CHUNK) -> DataFrame:
    """Back to one row per copy, numbering copies 1..k in ``_copy``.

    Copies are generated in chunks of at most ``chunk``, so no single array grows
    with the size of a group; rows stream out of the generator.
    """
    k = F.col(COPIES)
    chunks = df.withColumn("_chunk", F.explode(F.sequence(F.lit(0).cast("long"),
                                                           F.floor((k - 1) / F.lit(chunk)).cast("long"))))
    size = F.least(F.lit(chunk).cast("long"), k - F.col("_chunk") * chunk)
    expanded = chunks.withColumn("_i", F.explode(F.sequence(F.lit(1).cast("long"), size)))
    return (expanded.withColumn(COPY_INDEX, F.col("_chunk") * chunk + F.col("_i"))
                    .drop("_chunk", "_i", COPIES))


def last_rows(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str]) -> DataFrame:
    """The last row of each series in each span of ``DAYS_TOGETHER`` days, found by an order-preserving
    ``max`` that combines map-side: the keys, ``_span`` and struct ``_last`` of ``cols``."""
    # Ascending with NULLs last: an is-NULL flag before each value makes NULL the greatest.
    ordered = F.struct(*[F.struct(F.col(c).isNull().alias("n"), F.col(c).alias("v")).alias(f"o{i}")
                         for i, c in enumerate(order)])
    last = F.max(F.struct(ordered.alias("_o"), *[F.col(c) for c in cols])).alias("_last")
    return df.groupBy(*keys, _span(order[0]).alias("_span")).agg(last).select(
        *keys, "_span", F.struct(*[F.col(f"_last.{c}").alias(c) for c in cols]).alias("_last"))


def _span(day: str) -> Column:
    return F.floor(F.unix_date(day) / DAYS_TOGETHER)


def previous_row(df: DataFrame, keys: Sequence[str], order: Sequence[str], cols: Sequence[str],
                 prefix: str = "_prev_", collapse: bool = True) -> DataFrame:
    """Adds ``<prefix><c>`` for every ``c`` in ``cols``: its value on the previous row
    of the series ``keys`` in the order ``order`` (column names, each ascending with
    NULLs last; the first is a day), and ``_has_prev``. With ``collapse`` exact copies
    become one row that counts them in ``_copies``.

    Windows run per series *and span of days*, so a series holding a large share of all
    rows spreads over many tasks. The last row of each span bridges to the next one
    through a window over the spans of a series, which the calendar bounds. Only those
    few rows move again. Series and span travel as one struct key, so NULL keys match
    and the bridge join reuses the window's partitioning.
    """
    src = collapse_copies(df) if collapse else df
    others = [c for c in src.columns if c not in keys]
    rows = src.select(F.struct(*keys, _span(order[0]).alias("_span")).alias("_part"), *others)
    w = Window.partitionBy("_part").orderBy(*[F.col(c).asc_nulls_last() for c in order])
    rows = rows.select("*", F.lag(F.lit(1)).over(w).isNull().alias("_first"),
                       *[F.lag(c).over(w).alias(f"_in_{c}") for c in cols])
    w_spans = Window.partitionBy(*keys).orderBy(F.col("_span").asc_nulls_last())
    bridge = last_rows(df, keys, order, cols).select(
        F.struct(*keys, "_span").alias("_part"), F.lag("_last").over(w_spans).alias("_pl"))
    joined = rows.join(bridge, "_part", "left")
    first = F.col("_first")
    return joined.select(
        *[F.col(f"_part.{c}").alias(c) if c in keys else F.col(c) for c in src.columns],
        (~first | F.col("_pl").isNotNull()).alias("_has_prev"),
        *[F.when(first, F.col(f"_pl.{c}")).otherwise(F.col(f"_in_{c}")).alias(f"{prefix}{c}") for c in cols])


def counter_deltas(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                   metrics: Sequence[str], collapse: bool = True) -> DataFrame:
    """Signed change against the previous *row*: the first row keeps its value,
    a NULL on either side gives NULL, date gaps are ignored. ``order`` names the
    ordering columns (ascending, NULLs last), the first being the day.

    With ``collapse`` exact copies are counted first: the first copy differs from
    the previous distinct row, the others from an equal value.
    """
    cols = df.columns
    prev = previous_row(df, keys, order, metrics, collapse=collapse)
    has_prev = F.col("_has_prev")
    out = prev.select(*[F.when(has_prev, F.col(c) - F.col(f"_prev_{c}")).otherwise(F.col(c)).alias(c)
                        if c in metrics else F.col(c) for c in (*cols, *([COPIES] if collapse else []))],
                      *[F.col(m).alias(f"_v_{m}") for m in metrics])
    if not collapse:
        return out.select(*cols)
    out = expand_copies(out)
    later = F.col(COPY_INDEX) > 1
    return out.select(*[F.when(later, F.col(f"_v_{c}") - F.col(f"_v_{c}")).otherwise(F.col(c)).alias(c)
                        if c in metrics else F.col(c) for c in cols])


def reported_or_derived_delta(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                              level: str, reported: str, prev_out: str, delta_out: str,
                              collapse: bool = True) -> DataFrame:
    """Previous level, and the reported change if present, else level minus previous
    level. ``order`` names the ordering columns (ascending, NULLs last), day first.

    With ``collapse`` exact copies are counted first; a later copy's previous row
    is an equal copy, so its previous level is its own level.
    """
    cols = df.columns
    out = previous_row(df, keys, order, [level], collapse=collapse).withColumnRenamed(f"_prev_{level}", prev_out)
    if collapse:
        out = expand_copies(out)
        out = out.withColumn(prev_out, F.when(F.col(COPY_INDEX) > 1, F.col(level)).otherwise(F.col(prev_out)))
    out = out.withColumn(delta_out, F.coalesce(F.col(reported), F.col(level) - F.col(prev_out)))
    return out.select(*cols, prev_out, delta_out)


def forward_fill(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                 metrics: dict[str, str]) -> DataFrame:
    """Carries the last non-NULL value forward, per metric (``{source: output}``)."""
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return df.select("*", *[F.last(F.col(src), ignorenulls=True).over(w).alias(dst)
                            for src, dst in metrics.items()])


def previous_observation(df: DataFrame, keys: Sequence[str], order: Sequence[Column],
                         date_col: str, metrics: Sequence[str],
                         value_suffix: str = "_prev", date_suffix: str = "_prev_date") -> DataFrame:
    """Value and date of each metric's last non-NULL observation strictly before the row.

    Rows are ordered by ``date_col`` ascending, so the latest earlier date with a
    value is the maximum of those dates. All metrics share one sort and one window.
    """
    w = _window(keys, order).rowsBetween(Window.unboundedPreceding, -1)
    added = []
    for m in metrics:
        added += [F.last(F.col(m), ignorenulls=True).over(w).alias(f"{m}{value_suffix}"),
                  F.max(F.when(F.col(m).isNotNull(), F.col(date_col))).over(w).alias(f"{m}{date_suffix}")]
    return df.select("*", *added)


def counter_gain(value: str | Column, previous: str | Column) -> Column:
    """Value minus the previous observation (0 if none), floored at 0; NULL with the value."""
    v, p = col_of(value), col_of(previous)
    return F.when(v.isNotNull(), F.greatest(v - F.coalesce(p, F.lit(0)), F.lit(0)))


def counter_gains(df: DataFrame, metrics: dict[str, str], value_suffix: str = "_prev") -> DataFrame:
    """Adds non-negative gains ``{metric: output}`` from previous observations."""
    out = df
    for m, dst in metrics.items():
        out = out.withColumn(dst, counter_gain(m, f"{m}{value_suffix}"))
    return out


def date_spine(entities: DataFrame, start: str, end: str, out: str) -> DataFrame:
    """One row per entity and day from ``start`` to ``end``, both included; none if
    start > end or either is NULL. The guard comes first because ``sequence``
    counts down when start > end."""
    return (entities.where(F.col(start).isNotNull() & F.col(end).isNotNull()
                           & (F.col(start) <= F.col(end)))
                    .withColumn(out, F.explode(F.sequence(F.col(start), F.col(end)))))
