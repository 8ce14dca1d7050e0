"""Unpivots as one generator over a single scan (no union of repeated scans)."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def stack_variants(df: DataFrame, keep: Sequence[str], variants: Mapping[str, Mapping[str, Column]],
                   label: str, where: Column | None = None) -> DataFrame:
    """One output row per input row and variant: ``label`` holds the variant name
    and each variant maps the same output columns to its own expressions.

    ``inline(array(struct, ...))`` reads the input once; ``where`` filters the
    generated rows (it may refer to the generated columns).
    """
    names = list(next(iter(variants.values())).keys())
    structs = [F.struct(F.lit(v).alias(label), *[exprs[n].alias(n) for n in names])
               for v, exprs in variants.items()]
    out = df.select(*keep, F.inline(F.array(*structs)))
    return out if where is None else out.where(where)


def unpivot_platforms(catalog: DataFrame, keep: Sequence[str],
                      platforms: Mapping[str, tuple[str, str]]) -> DataFrame:
    """One row per clip and platform that has both an id and a publish time.

    ``platforms`` maps a platform name to its (id column, publish-time column).
    """
    variants = {p: {"platform_video_id": F.col(i), "platform_published_at": F.col(t)}
                for p, (i, t) in platforms.items()}
    return stack_variants(catalog, keep, variants, "platform",
                          F.col("platform_video_id").isNotNull()
                          & F.col("platform_published_at").isNotNull())


def unpivot_metrics(df: DataFrame, keep: Sequence[str], metrics: Mapping[str, tuple[str, str]],
                    label: str = "metric", value: str = "lifetime_value",
                    gain: str = "gain") -> DataFrame:
    """Stacks (value, gain) column pairs under a metric label, dropping NULL values."""
    variants = {m: {value: F.col(v), gain: F.col(g)} for m, (v, g) in metrics.items()}
    return stack_variants(df, keep, variants, label, F.col(value).isNotNull())
