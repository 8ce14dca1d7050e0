"""Shards of bounded size by extendible hashing.

The bits of a hash of the key lead through a directory to a shard. A shard that is over its
byte limit is split on the next bit, all others stay as they are, so shards have prefixes of
different length. The sizes below every prefix come from one aggregate, not from moving rows.
"""

from __future__ import annotations

import math
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from shortsight.llm.common import read_table, store
from shortsight.session import new_run_folder

SHARD_BYTES = 64 << 20
#: Prefix bits looked at beyond those that equal shards would need, and bits added each time
#: that some prefix is still over the limit.
SPARE_BITS = 4
HASH_BITS = 128


def _bits(key: list[str], columns: list[str]) -> Column:
    """64 bits from the key, then 64 from the whole row for keys that repeat."""
    return F.concat(*[F.lpad(F.bin(F.xxhash64(*map(F.col, c))), 64, "0") for c in (key, columns)])


def build_directory(sizes: DataFrame, limit: int) -> tuple[DataFrame, list[int]]:
    """The shards for rows (bits, bytes) as slots of a directory, and the slots' lengths.

    Each slot, a prefix of the bits of some rows, has its ``shard``, a prefix of the slot, and
    ``shard_bytes``. Every row has exactly one slot. Only a single row, or rows that are equal
    throughout, can be over the limit.
    """
    total = sizes.agg(F.sum("bytes")).first()[0] or 0
    width = min(HASH_BITS, max(0, math.ceil(math.log2(max(1, total / limit)))) + SPARE_BITS)
    widths, done, rest, step = [], [], sizes, SPARE_BITS
    while True:
        found = store(rest.groupBy(F.substring("bits", 1, width).alias("slot")).agg(
            F.sum("bytes").alias("bytes"), (F.min("bits") != F.max("bits")).alias("splits")),
            "shards")
        widths.append(width)
        split = found.where((F.col("bytes") > limit) & F.col("splits")).select("slot")
        if split.isEmpty():
            done.append(found)
            break
        # Only what is still over the limit is looked at again, by more of its bits.
        done.append(found.join(split, "slot", "left_anti"))
        rest = rest.withColumn("slot", F.substring("bits", 1, width)).join(split, "slot", "left_semi")
        width, step = min(HASH_BITS, width + step), step * 2
    slots = reduce(DataFrame.unionByName, done)
    prefixes = slots.select("slot", "bytes", F.explode(F.sequence(F.lit(0), F.length("slot"))).alias(
        "depth")).withColumn("prefix", F.expr("substring(slot, 1, depth)"))
    held = prefixes.groupBy("prefix").agg(F.sum("bytes").alias("shard_bytes"))
    fits = prefixes.join(held, "prefix").where(
        (F.col("shard_bytes") <= limit) | (F.col("depth") == F.length("slot")))
    return fits.groupBy("slot").agg(F.min(F.struct("depth", "prefix", "shard_bytes")).alias("s")
                                    ).select("slot", F.col("s.prefix").alias("shard"),
                                             "s.shard_bytes"), widths


def assign_shards(df: DataFrame, key: list[str], size: Column, limit: int = SHARD_BYTES) -> DataFrame:
    """``df`` with the columns shard and shard_bytes (replaced if present).

    ``size`` gives a row's bytes; NULL counts as 0. Rows with equal keys, NULL included, share
    a shard while it fits and are told apart by their other columns beyond that. A row larger
    than the limit has a shard of its own; so do rows equal in all columns that together are
    larger, which are then dealt to numbered pages of at most half the limit on average. An
    empty table stays empty; a table within the limit is one shard, named by an empty prefix.
    """
    own = df.drop("shard", "shard_bytes")
    marked = own.withColumns({"_bits": _bits(key, own.columns), "_size": F.coalesce(size, F.lit(0))})
    directory, widths = build_directory(
        store(marked.select(F.col("_bits").alias("bits"), F.col("_size").alias("bytes")), "shards"),
        limit)
    # Stored, so that its true size decides whether the rows of df have to be shuffled for it.
    directory = store(directory, "shards")
    prefixes = F.array(*[F.substring("_bits", 1, width) for width in widths])
    placed = marked.withColumn("_slot", F.explode(prefixes)).join(
        directory.withColumnRenamed("slot", "_slot"), "_slot")
    pages = F.ceil(F.col("shard_bytes") * 2 / limit)
    page = F.pmod(F.xxhash64(F.monotonically_increasing_id()), pages)
    split = (F.col("shard_bytes") > limit) & (F.col("shard_bytes") > F.col("_size"))
    return placed.withColumn("shard", F.when(split, F.concat_ws("-", "shard", page)).otherwise(
        F.col("shard"))).select(*own.columns, "shard", "shard_bytes")


def write_shards(df: DataFrame, key: list[str], size: Column, folder: str,
                 limit: int = SHARD_BYTES) -> None:
    """Write ``df`` to ``folder`` with one subfolder per shard.

    Rows are brought together by shard, but large shards are written by several tasks.
    """
    placed = assign_shards(df, key, size, limit).drop("shard_bytes")
    placed.hint("rebalance", F.col("shard")).write.partitionBy("shard").parquet(folder)


def read_shards(spark: SparkSession, folder: str, schema: StructType) -> DataFrame:
    """The rows of all shards in ``folder``, written from a table of ``schema``, with their shard."""
    own = StructType([f for f in schema if f.name not in ("shard", "shard_bytes")])
    # As a string, or prefixes such as 01 and 1 would be the same number.
    stored = spark.read.schema(own.add("shard", "string")).parquet(folder)
    return stored.withColumn("shard", F.coalesce("shard", F.lit("")))


def run_shards(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write all documents to shards and list them as read back: doc_id, n_bytes, shard,
    shard_bytes."""
    documents = read_table(spark, source_dir, "documents")
    folder = new_run_folder(spark, "shard-files")
    write_shards(documents, ["doc_id"], F.octet_length("text"), folder)
    stored = read_shards(spark, folder, documents.schema).select(
        "doc_id", F.coalesce(F.octet_length("text"), F.lit(0)).cast("long").alias("n_bytes"), "shard")
    # One row per shard of many megabytes: small enough to broadcast at any corpus size.
    sizes = F.broadcast(stored.groupBy("shard").agg(F.sum("n_bytes").alias("shard_bytes")))
    return stored.join(sizes, "shard").select("doc_id", "n_bytes", "shard", "shard_bytes")
