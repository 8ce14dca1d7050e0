"""Top-1 per key, and the rows that may repeat one.

``row_number() == 1`` lets Catalyst insert a partial ``WindowGroupLimit`` before
the shuffle, so a key repeated on many map partitions ships one row from each
instead of all of its copies.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shortsight.functions.columns import col_of

# Places of the set that tells which hashes repeat: 8 MB, however many there are.
REPEAT_PLACES = 1 << 26


def tiebreak_order(df: DataFrame, exclude: Sequence[str] = (), descending: bool = False) -> list[Column]:
    """Order over the remaining orderable columns, so ties resolve the same way on
    every run and every engine. NULLs always sort last."""
    out = []
    for f in df.schema.fields:
        if f.name in exclude:
            continue
        if f.dataType.typeName() in ("map", "array", "struct", "binary", "variant"):
            continue
        c = F.col(f.name)
        out.append(c.desc_nulls_last() if descending else c.asc_nulls_last())
    return out


def latest_per_key(df: DataFrame, keys: Sequence[str | Column], order: Sequence[Column],
                   tiebreak: bool = True, rank_col: str = "_rank") -> DataFrame:
    """Keeps the first row per key under ``order`` (NULL keys form one group).

    With ``tiebreak`` the remaining columns break ties, ascending with NULLs last.
    """
    key_cols = [col_of(k) for k in keys]
    full_order = list(order)
    if tiebreak:
        full_order += tiebreak_order(df)
    w = Window.partitionBy(*key_cols).orderBy(*full_order)
    return (df.withColumn(rank_col, F.row_number().over(w))
              .where(F.col(rank_col) == 1)
              .drop(rank_col))


def latest_with_count(df: DataFrame, keys: Sequence[str], order_by: str, value: str,
                      tiebreak: Sequence[str] = (), value_out: str | None = None,
                      count_out: str = "row_count") -> DataFrame:
    """Per key: ``value`` on the row with the greatest ``order_by`` (NULL counts as the
    latest), even if that value is NULL, and the number of rows.

    A single aggregation with map-side combine; a hot key costs one partial row
    per map task.
    """
    ordering = F.struct(F.col(order_by).isNull(), F.col(order_by), *[F.col(c) for c in tiebreak])
    picked = F.max(F.struct(ordering.alias("o"), F.col(value).alias("v")))
    return (df.groupBy(*keys)
              .agg(picked.alias("_latest"), F.count(F.lit(1)).alias(count_out))
              .select(*keys, F.col("_latest.v").alias(value_out or value), count_out))


def flag_repeats(df: DataFrame, keys: Sequence[str], out: str = "_repeats") -> DataFrame:
    """Adds whether other rows may have the same ``keys``: true for all rows that repeat one (NULL being
    a value) and for few others.

    Only hashes are shuffled. Those that repeat are marked in a set of fixed size, which is broadcast,
    so steps on repeated rows need not move the others.
    """
    def part(place: Column) -> Column:
        return F.bitmap_bucket_number(place)

    place = F.pmod(F.col("_hash"), F.lit(REPEAT_PLACES)) + 1
    hashes = df.select(F.xxhash64(*keys).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_n"))
    marks = hashes.where(F.col("_n") > 1).select(place.alias("_at")).groupBy(part(F.col("_at")).alias("_part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("_at")).alias("_marks"))
    bit = F.bitmap_bit_position(F.col("_at"))
    byte = F.conv(F.hex(F.substr("_marks", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    marked = byte.bitwiseAND(F.element_at(F.array(*[F.lit(1 << k) for k in range(8)]), (bit % 8 + 1).cast("int"))) != 0
    rows = df.withColumn("_hash", F.xxhash64(*keys)).withColumn("_at", place).withColumn("_row_part", part(F.col("_at")))
    return rows.join(F.broadcast(marks), F.col("_row_part") == F.col("_part"), "left").select(
        *df.columns, F.coalesce(marked, F.lit(False)).alias(out))
