"""Near-duplicate documents by SimHash fingerprints that differ in at most two bits.

A fingerprint is cut into segments of two bits and mapped to the number of set bits in each.
The Manhattan distance of two such count vectors never exceeds the number of differing bits,
so fingerprints that link lie within two steps of each other on the grid of count vectors.
Every fingerprint is placed on its own cell and on the cells one step away: two fingerprints
in range then meet on a cell halfway. Those that meet another are checked exactly, in the same
way on the bits themselves. Nothing lists the pairs of a group, so groups of any size will do.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.components import components
from shortsight.llm.text_arrays import LOWER, byte_set, flat_bytes, slices, word_mask

SHINGLE_WORDS = 3
SEED = 42
SEGMENT_BITS = 2

#: Distinct fingerprints whose cells are listed in one task, about.
TASK_FINGERPRINTS = 20_000

_WORD_BYTES = ~byte_set((9, 13), (32, 32))


def _fingerprints(texts: pa.Array, shingle_words: int) -> np.ndarray:
    from xxhash import xxh64_intdigest

    data, where = flat_bytes(texts)
    kept, starts = word_mask(data, where, _WORD_BYTES)
    rows = np.searchsorted(starts, where)
    own = LOWER[data[kept]]
    before = np.cumsum(kept, dtype=np.int64)
    begins = before[starts] - 1
    line = np.insert(own, begins, 32).tobytes()  # one space before each word
    begins = begins + np.arange(1, len(begins) + 1)
    ends = np.append(begins[1:] - 1, len(line))

    n_words = np.diff(rows)
    count = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    after = np.cumsum(count)
    first = np.arange(after[-1] if len(after) else 0) + np.repeat(rows[:-1] - after + count, count)
    last = np.minimum(first + shingle_words, np.repeat(rows[1:], count)) - 1
    hashes = np.fromiter((xxh64_intdigest(line[a:b], SEED) for a, b in
                          zip(begins[first].tolist(), ends[last].tolist(), strict=True)),
                         np.uint64, len(first))
    bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    out = np.zeros(len(texts), np.int64)
    some = np.flatnonzero(count)
    if len(some):
        ones = np.add.reduceat(bits, (after - count)[some], axis=0, dtype=np.int32)
        high = np.packbits(ones * 2 > count[some, None], axis=1, bitorder="little")
        out[some] = high.view(np.int64)[:, 0]
    return out


def fingerprint(text: Column, shingle_words: int = SHINGLE_WORDS) -> Column:
    """The 64-bit SimHash of a text column as bigint; 0 for texts without words and NULL."""
    @F.arrow_udf("bigint")
    def of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [_fingerprints(part, shingle_words) for part in slices(texts, 2 << 20)]
            yield pa.array(np.concatenate(parts) if parts else [], pa.int64())

    return of(text)


def _cells(bits: Column) -> Column:
    """The cell of a fingerprint and the cells one step away.

    A cell is written like a fingerprint, with each segment's count (00, 01 or 10) in its place.
    """
    last = F.lit(0x5555555555555555)  # the last bit of every segment
    high = F.shiftrightunsigned(bits, 1)
    two = F.shiftleft(bits.bitwiseAND(high).bitwiseAND(last), 1)
    cell, near = two.bitwiseOR(bits.bitwiseXOR(high).bitwiseAND(last)), []
    for shift in range(0, 64, SEGMENT_BITS):
        count = F.shiftrightunsigned(cell, shift).bitwiseAND(F.lit(3))
        near += [F.when(count < 2, cell.bitwiseXOR(F.shiftleft(F.lit(1).cast("bigint"), shift))),  # 0 and 1
                 F.when(count > 0, cell.bitwiseXOR(F.shiftleft(F.lit(3).cast("bigint"), shift)))]  # 1 and 2
    return F.array_compact(F.array(cell, *near))


def links(fingerprints: DataFrame, job: str = "simhash") -> DataFrame:
    """Links (a, b) that join all distinct values of ``bits`` within two bits of each other.

    Each returned link is such a pair itself. Pairs that other links connect are left out.
    """
    # Each value grows to dozens of rows, so a task starts with few of them.
    spread = fingerprints.select("bits").repartition(fingerprints.count() // TASK_FINGERPRINTS + 1, "bits")
    placed = spread.select("bits", F.explode(_cells(F.col("bits"))).alias("cell"))
    on_cell = Window.partitionBy("cell")
    met = store(placed.withColumn("low", F.min("bits").over(on_cell))
                .withColumn("high", F.max("bits").over(on_cell))
                .where("low <> high").select("bits").distinct(), job)
    one_off = [F.col("bits").bitwiseXOR(F.lit((1 << k) - (1 << 64 if k == 63 else 0)))
               for k in range(64)]
    # Two values that share a value one bit away, or are one, differ in at most two bits.
    halfway = met.select("bits", F.explode(F.array("bits", *one_off)).alias("middle"))
    return halfway.withColumn("low", F.min("bits").over(Window.partitionBy("middle"))).where(
        "low <> bits").select(F.col("bits").alias("a"), F.col("low").alias("b")).distinct()


def near_duplicates(documents: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Per row of ``documents``: doc_id, bits (its fingerprint), component_id.

    ``component_id`` is the smallest doc_id that links lead to, the row's own included. Texts
    without words, empty or NULL, share fingerprint 0 and link like any other. A NULL doc_id
    is never the smallest unless all of its group are NULL.
    """
    marked = store(documents.select(
        "doc_id", fingerprint(F.col("text"), shingle_words).alias("bits")), "simhash")
    distinct = store(marked.groupBy("bits").agg(F.min("doc_id").alias("first")), "simhash")
    groups = components(links(distinct), "simhash").withColumnRenamed("node", "bits")
    rooted = distinct.join(groups, "bits", "left").withColumn(
        "component", F.coalesce("component", "bits"))
    first = rooted.groupBy("component").agg(F.min("first").alias("component_id"))
    return marked.join(rooted.join(first, "component").select("bits", "component_id"), "bits"
                       ).select("doc_id", "bits", "component_id")


def run_simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: doc_id, fingerprint, component_id."""
    found = near_duplicates(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
                        "component_id")


def drop_duplicates(documents: DataFrame) -> DataFrame:
    """One row of ``documents`` for each group of near-duplicates: the one that gives the group its
    component_id. Rows without a doc_id can't be told apart by it and all stay."""
    named = F.col("doc_id").isNotNull()
    first = near_duplicates(documents).where("doc_id = component_id").select("doc_id")
    kept = documents.where(named).join(first, "doc_id", "left_semi").dropDuplicates(["doc_id"])
    return kept.unionByName(documents.where(~named))
