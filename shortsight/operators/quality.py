"""Data-quality operators: each returns the offending rows; empty means pass."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def check_not_null(df: DataFrame, cols: Sequence[str], mart: str) -> DataFrame:
    """(mart_name, column_name, null_rows) for required columns holding NULLs.

    All columns are counted in one aggregate (one pass, map-side combine).
    """
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    stacked = counts.select(F.inline(F.array(*[
        F.struct(F.lit(c).alias("column_name"), F.col(c).cast("long").alias("null_rows"))
        for c in cols])))
    return (stacked.where(F.col("null_rows") > 0)
                   .select(F.lit(mart).alias("mart_name"), "column_name", "null_rows"))


def check_unique(df: DataFrame, keys: Sequence[str], skip_null: bool = False,
                 count_col: str = "row_count") -> DataFrame:
    """Keys held by more than one row. ``skip_null`` ignores rows with a NULL key
    (column tests); otherwise NULLs group together (composite tests)."""
    src = df
    if skip_null:
        for k in keys:
            src = src.where(F.col(k).isNotNull())
    return (src.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_col))
               .where(F.col(count_col) > 1))


def check_accepted_values(df: DataFrame, col: str, values: Sequence[str], mart: str) -> DataFrame:
    """(mart_name, column_name, value, row_count) for values outside the list; NULL passes."""
    return (df.where(F.col(col).isNotNull() & ~F.col(col).isin(list(values)))
              .groupBy(F.col(col).cast("string").alias("value"))
              .agg(F.count(F.lit(1)).alias("row_count"))
              .select(F.lit(mart).alias("mart_name"), F.lit(col).alias("column_name"),
                      "value", "row_count"))


def check_non_negative(df: DataFrame, cols: Sequence[str]) -> DataFrame:
    """Rows where any of the columns is below 0; NULL does not fail."""
    cond = None
    for c in cols:
        term = F.coalesce(F.col(c) < 0, F.lit(False))
        cond = term if cond is None else cond | term
    return df.where(cond)


def check_range(df: DataFrame, col: str, lo: float, hi: float) -> DataFrame:
    """Rows whose value lies outside [lo, hi]; NULL passes."""
    c = F.col(col)
    return df.where(c.isNotNull() & ((c < lo) | (c > hi)))


def check_parts_sum(df: DataFrame, parts: Sequence[str], total: str, out: str = "bucket_sum") -> DataFrame:
    """Rows with a non-NULL total that differs from the sum of the parts (NULL as 0)."""
    s: Column | None = None
    for p in parts:
        term = F.coalesce(F.col(p), F.lit(0))
        s = term if s is None else s + term
    return (df.where(F.col(total).isNotNull()).withColumn(out, s.cast("long"))
              .where(F.col(out) != F.col(total)))


def failing_row_count(check: DataFrame) -> int:
    """Number of rows a check returns (one aggregate action)."""
    return check.count()
