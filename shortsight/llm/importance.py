"""Quality selection by importance resampling.

Two generative models over hashed n-grams are counted: one on all documents, one on documents
labelled as good. The log ratio of the two, averaged over a document's n-grams, says how much
more likely the text is as a good document. The sample is drawn without replacement by the
Gumbel top-k rule: noise is added to the log weights and the k largest are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.text_arrays import byte_set, flat_bytes, slices, window_hashes, words

NGRAM_BYTES = 3
BUCKET_BITS = 16
BUCKETS = (1 << BUCKET_BITS) + 2  # the last two: a word that differs from, or repeats, the one before
#: Labelled documents used at most; half of them make the target model, half set the cutoff.
LABELLED_DOCUMENTS = 20_000
#: Text whose n-grams are held at a time; their arrays take about 40 times as much memory.
NGRAM_SLICE_BYTES = 1 << 20
#: Counts per bucket with which the target model starts, dealt like the raw ones.
PRIOR = 10.0
#: N-grams of neutral weight added to each text, so that short ones need stronger evidence.
NEUTRAL_NGRAMS = 300
#: Weights are divided by this before the noise is added; it is small beside the gap between
#: good and bad documents, so that noise decides only between those on the edge.
TEMPERATURE = 0.003

_DIGITS_ALIKE = np.arange(256, dtype=np.uint8)
_DIGITS_ALIKE[48:58] = 48
_VISIBLE = ~byte_set((9, 13), (32, 32))


def _ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The buckets of all n-grams of ``texts`` and the text that each comes from."""
    data, where = flat_bytes(texts)
    hashed = window_hashes(_DIGITS_ALIKE[data], NGRAM_BYTES) >> np.uint64(64 - BUCKET_BITS)
    hashed = hashed.astype(np.int32)
    owner = np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(where))
    inside = owner[:len(hashed)] == owner[NGRAM_BYTES - 1:]
    owner = owner[:len(hashed)]
    found = words(texts, _VISIBLE)
    repeats = np.zeros(len(found.codes), np.int32)
    repeats[1:] = found.codes[1:] == found.codes[:-1]
    repeats[found.rows[:-1][found.rows[:-1] < len(repeats)]] = 0
    return (np.concatenate([hashed[inside], (1 << BUCKET_BITS) + repeats]),
            np.concatenate([owner[inside], np.repeat(np.arange(len(texts), dtype=np.int32), np.diff(found.rows))]))


def log_ratios(documents: DataFrame) -> np.ndarray:
    """Per bucket the log ratio of target and raw model, from ``text, is_target`` rows."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            target = batch.column("is_target").to_numpy(zero_copy_only=False)
            first = 0
            for part in slices(batch.column("text"), NGRAM_SLICE_BYTES):
                buckets, owner = _ngrams(part)
                held[0] += np.bincount(buckets, minlength=BUCKETS)
                held[1] += np.bincount(buckets[target[first + owner]], minlength=BUCKETS)
                first += len(part)
        some = np.flatnonzero(held[0])
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (some, *held[:, some])],
                                         ["bucket", "raw", "target"])

    totals = documents.select("text", "is_target").mapInArrow(
        count, "bucket bigint, raw bigint, target bigint").groupBy("bucket").agg(
        F.sum("raw").alias("raw"), F.sum("target").alias("target"))
    raw, target = np.full(BUCKETS, 0.5), np.zeros(BUCKETS)
    for row in totals.toLocalIterator():  # one row per bucket
        raw[row.bucket] += row.raw
        target[row.bucket] = row.target
    raw /= raw.sum()
    target += PRIOR * BUCKETS * raw
    return np.log(target / target.sum()) - np.log(raw)


def log_weight(text: Column, ratios: np.ndarray) -> Column:
    """The mean log ratio of a text's n-grams; 0 for a NULL or empty text."""
    @F.arrow_udf("double")
    def weigh(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            out = [np.zeros(0)]
            for part in slices(texts, NGRAM_SLICE_BYTES):
                buckets, owner = _ngrams(part)
                total = np.bincount(owner, ratios[buckets], minlength=len(part))
                out.append(total / (np.bincount(owner, minlength=len(part)) + NEUTRAL_NGRAMS))
            yield pa.array(np.concatenate(out))

    return weigh(text)


def best_cutoff(scored: list[tuple[float, int]]) -> float:
    """The weight that separates labels 1 from labels 0 with the fewest errors; minus infinity
    if either label is missing."""
    if len({label for _, label in scored}) < 2:
        return float("-inf")
    weights, labels = np.array(sorted(scored)).T
    # Errors when all from place i on are kept: good ones before it, bad ones from it on.
    errors = np.append(0, np.cumsum(labels)) + np.append(np.cumsum(1 - labels[::-1])[::-1], 0)
    best = np.flatnonzero(errors == errors.min())
    edges = np.concatenate([[weights[0]], weights, [weights[-1]]])
    return float((edges[best[0]] + edges[best[-1] + 1]) / 2)


def kth_largest(keys: DataFrame, k: int) -> float:
    """The k-th largest value of ``key``, by counts in ever narrower ranges."""
    low, high = keys.agg(F.min("key"), F.max("key")).first()
    while low < high:
        step = (high - low) / 1024
        if low + step == low:
            break
        place = F.least(F.floor((F.col("key") - low) / step), F.lit(1023)).alias("place")
        inside = keys.where(F.col("key").between(low, high)).groupBy(place).agg(
            F.count("*").alias("n"), F.min("key").alias("low"), F.max("key").alias("high"))
        for row in sorted(inside.collect(), reverse=True):  # at most 1,024 ranges
            if k <= row.n:
                low, high = row.low, row.high
                break
            k -= row.n
    return low


def weigh_documents(documents: DataFrame, labels: DataFrame) -> tuple[DataFrame, float]:
    """``documents`` with ``log_weight``, and the weight from which on they count as good.

    ``labels`` has doc_id and quality (1 good, 0 bad; NULL is ignored). Columns of the same name are
    replaced.
    """
    # Bounded by LABELLED_DOCUMENTS rows of a few bytes, so it can be sent to every task.
    known = F.broadcast(store(labels.where("doc_id is not null and quality in (0, 1)").select(
        F.col("doc_id").alias("_doc"), F.col("quality").alias("_quality"),
        (F.pmod(F.xxhash64("doc_id"), F.lit(2)) == 0).alias("_trains")).dropDuplicates(["_doc"]).orderBy(
        F.xxhash64("_doc"), "_doc").limit(LABELLED_DOCUMENTS), "importance"))
    labelled = documents.join(known, documents.doc_id == F.col("_doc"), "left")
    ratios = log_ratios(labelled.select("text", F.coalesce(
        F.col("_trains") & (F.col("_quality") == 1), F.lit(False)).alias("is_target")))
    held_out = documents.join(known.where("not _trains"), documents.doc_id == F.col("_doc")).select(
        log_weight(F.col("text"), ratios), "_quality")
    cutoff = best_cutoff([tuple(row) for row in held_out.collect()])
    return documents.withColumn("log_weight", log_weight(F.col("text"), ratios)), cutoff


def resample(documents: DataFrame, labels: DataFrame, k: int | None = None) -> DataFrame:
    """``documents`` with ``log_weight`` and ``selected`` (replaced if present).

    ``k`` documents are drawn; by default as many as have the weight of a good one. Without
    labels of both kinds all are. Copies have the same weight, but noise of their own unless
    they repeat the doc_id; rows that tie with the last one drawn are drawn too. A NULL or
    empty text has weight 0.
    """
    weighed, cutoff = weigh_documents(documents, labels)
    uniform = (F.pmod(F.xxhash64("doc_id", F.lit("gumbel")), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    key = F.col("log_weight") / TEMPERATURE - F.log(-F.log(uniform))
    keys = store(weighed.select("log_weight", key.alias("key")), "importance")
    count = keys.where(F.col("log_weight") >= cutoff).count() if k is None else min(k, keys.count())
    least = kth_largest(keys, count) if count else float("inf")
    return weighed.withColumn("selected", key >= least)


def run_importance(spark: SparkSession, source_dir: str) -> DataFrame:
    """The selection among all documents: doc_id, log_weight, selected."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return resample(documents, read_table(spark, source_dir, "labels")).drop("text")


def select_good(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """The selected rows of ``documents``, with their own columns."""
    aside = {name: f"_own_{name}" for name in ("log_weight", "selected") if name in documents.columns}
    drawn = resample(documents.withColumnsRenamed(aside), labels).where("selected")
    return drawn.drop("log_weight", "selected").withColumnsRenamed(
        {own: name for name, own in aside.items()}).select(*documents.columns)
