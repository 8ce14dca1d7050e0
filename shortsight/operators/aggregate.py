"""Aggregations: column-wise collapse, conditional pivots and weighted means."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shortsight.functions.columns import col_of, round_half_away_tenths, tenths_label_value


def collapse_max(df: DataFrame, keys: Sequence[str], cols: Sequence[str] | None = None) -> DataFrame:
    """One row per key by column-wise ``max``; values may come from different rows."""
    cols = [c for c in (cols or df.columns) if c not in keys]
    return df.groupBy(*keys).agg(*[F.max(c).alias(c) for c in cols])


def sum_when(cond: Column, value: str | Column, default: Column | None = None) -> Column:
    """Sum of ``value`` over rows meeting ``cond``; NULL (or ``default``) when none does."""
    s = F.sum(F.when(cond, col_of(value)))
    return s if default is None else F.coalesce(s, default)


def pivot_sums(df: DataFrame, keys: Sequence[str], label: str | Column, value: str,
               buckets: Mapping[str, str], rest: str | None = None,
               default: Column | None = None, extra: Sequence[Column] = ()) -> DataFrame:
    """Per key, one summed column per named label and optionally one for any other
    non-NULL label. Conditional sums in a single hash aggregate (map-side combine)."""
    lab = col_of(label)
    aggs = [sum_when(lab == F.lit(v), value, default).alias(out) for out, v in buckets.items()]
    if rest:
        aggs.append(sum_when(lab.isNotNull() & ~lab.isin(list(buckets.values())),
                             value, default).alias(rest))
    return df.groupBy(*keys).agg(*aggs, *extra)


def weighted_sums(value: str, weight: str, min_weight: int = 5) -> tuple[Column, Column]:
    """Numerator and denominator of a weight-weighted mean over rows with weight
    above ``min_weight`` and a non-NULL value (each value drops its own NULLs)."""
    keep = (F.col(weight) > F.lit(min_weight)) & F.col(value).isNotNull()
    num = F.sum(F.when(keep, F.col(value).cast("decimal(38,6)") * F.col(weight).cast("decimal(20,0)")))
    den = F.sum(F.when(keep, F.col(weight).cast("long")))
    return num, den


def weighted_mean(df: DataFrame, keys: Sequence[str], values: Mapping[str, str], weight: str,
                  min_weight: int = 5) -> DataFrame:
    """Per key, weighted means ``{value: output}`` rounded half away from zero to 0.1,
    exact before rounding; also ``{output}_tenths`` as an exact integer."""
    aggs = []
    for v, out in values.items():
        num, den = weighted_sums(v, weight, min_weight)
        aggs += [num.alias(f"_{out}_n"), den.alias(f"_{out}_d")]
    agg = df.groupBy(*keys).agg(*aggs)
    for _, out in values.items():
        n, d = F.col(f"_{out}_n"), F.col(f"_{out}_d")
        agg = (agg.withColumn(out, round_half_away_tenths(n, d))
                  .withColumn(f"{out}_tenths", tenths_label_value(n, d))
                  .drop(f"_{out}_n", f"_{out}_d"))
    return agg
