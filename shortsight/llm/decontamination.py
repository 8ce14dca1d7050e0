"""Benchmark passages in training documents, found with suffix arrays of the documents.

Each task turns a few megabytes of its documents into one word sequence and sorts the suffixes
of it. Every suffix of every test item is then looked up by binary search, one word deeper at
a time, which gives all places that hold its first ``window_words`` words. Places that follow
one another in document and item belong to one longer match, reported at its full length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from shortsight.llm.common import read_table
from shortsight.llm.text_arrays import byte_set, gather, slices, words

WINDOW_WORDS = 13
#: A document is contaminated when one in so many of its words, or more, lies in a match.
HIT_SHARE = 20
#: Test text that is sent to the executors at a time; larger sets take several passes.
TEST_BLOCK_BYTES = 32 << 20

WORD_BYTES = byte_set((48, 57), (65, 90), (97, 122), (128, 255))

MATCHES = "array<struct<item_id: bigint, item_word: int, doc_word: int, n_words: int>>"
_MATCH = pa.struct([("item_id", pa.int64()), ("item_word", pa.int32()), ("doc_word", pa.int32()),
                    ("n_words", pa.int32())])
_FOUND = pa.struct([("n_words", pa.int64()), ("matches", pa.list_(_MATCH))])


def suffix_array(sequence: np.ndarray, depth: int) -> np.ndarray:
    """Starts of all suffixes of ``sequence``, in the order of their first ``depth`` numbers.

    Suffixes are sorted by a few leading numbers packed into one key. Ties are resolved by
    the places that the suffixes further on have already got, doubling the depth each time.
    """
    n = len(sequence)
    bits = max(1, int(sequence.max(initial=0)).bit_length())
    packed = min(depth, 62 // bits)
    ahead = np.append(sequence.astype(np.int64), np.zeros(packed, np.int64))
    key = np.zeros(n, np.int64)
    for k in range(packed):
        key = key << bits | ahead[k:k + n]
    order = np.argsort(key)
    done = packed
    fresh = np.append(True, np.diff(key[order]) != 0)[:n]
    while done < depth and not fresh.all():
        head = np.maximum.accumulate(np.where(fresh, np.arange(n), 0))
        rank = np.full(n + done, -1, np.int64)
        rank[order] = head
        last = np.append(fresh[1:], True)
        tied = np.flatnonzero(~(fresh & last))
        key = head[tied] * (n + 1) + rank[order[tied] + done] + 1
        by_key = np.argsort(key)
        order[tied] = order[tied[by_key]]
        fresh[tied] = np.append(True, np.diff(key[by_key]) != 0)
        done *= 2
    return order


def _bound(sequence: np.ndarray, order: np.ndarray, low: np.ndarray, high: np.ndarray,
           depth: int, wanted: np.ndarray) -> np.ndarray:
    """Per query the first place in ``order[low:high]`` whose suffix has at least the wanted
    number at ``depth``."""
    low, high = low.copy(), high.copy()
    while (open_ := low < high).any():
        middle = (low + high) >> 1
        less = sequence[order[np.minimum(middle, len(order) - 1)] + depth] < wanted
        low = np.where(open_ & less, middle + 1, low)
        high = np.where(open_ & ~less, middle, high)
    return low


class TestSet:
    """The words of a block of test items and the window that starts at each of them."""

    __test__ = False

    def __init__(self, items: list[tuple[int | None, str | None]], window_words: int):
        own = words(pa.array([text for _, text in items], pa.string()), WORD_BYTES, lower=True)
        self.distinct, self.codes = own.distinct, own.codes
        length = np.diff(own.rows)
        item = np.repeat(np.arange(len(items)), length)
        place = np.arange(len(own.codes)) - own.rows[item]
        window = np.minimum(length, window_words)[item]
        whole = place + window <= length[item]
        self.start = np.flatnonzero(whole)
        self.item, self.place, self.window = item[whole], place[whole], window[whole]
        self.ids = pa.array([i for i, _ in items], pa.int64())

    def occurrences(self, sequence: np.ndarray, distinct: pa.Array, depth: int):
        """Pairs (window, place in ``sequence``) of all occurrences."""
        code = pc.fill_null(pc.index_in(self.distinct, distinct), -2).to_numpy(
            zero_copy_only=False).astype(np.int64) + 1
        wanted = code[self.codes]
        known = np.minimum.reduceat(np.append(wanted, 0), np.ravel(np.column_stack(
            [self.start, self.start + self.window])))[::2] if len(self.start) else wanted[:0]
        own = np.flatnonzero(known > 0)  # windows with a word that no document has can't occur
        order = suffix_array(sequence, depth)
        padded = np.append(sequence, np.zeros(depth, sequence.dtype))
        low, high = np.zeros(len(own), np.int64), np.full(len(own), len(order))
        for k in range(depth):
            more = np.flatnonzero((self.window[own] > k) & (low < high))
            if not len(more):
                break
            word = wanted[self.start[own[more]] + k]
            first = _bound(padded, order, low[more], high[more], k, word)
            high[more] = _bound(padded, order, first, high[more], k, word + 1)
            low[more] = first
        count = high - low
        return np.repeat(own, count), gather(order, low, count)


def _search(texts: pa.Array, tests: TestSet) -> pa.Array:
    own = words(texts, WORD_BYTES, lower=True)
    n_words = np.diff(own.rows)
    # 0 ends each text, so no match runs on into the next one.
    sequence = np.insert(own.codes.astype(np.int64) + 1, own.rows[1:], 0)
    begins = own.rows[:-1] + np.arange(len(texts))
    window, at = tests.occurrences(sequence, own.distinct, int(tests.window.max(initial=1)))
    doc = np.searchsorted(begins, at, side="right") - 1
    word, item, place = at - begins[doc], tests.item[window], tests.place[window]
    # Occurrences on one diagonal of document and item, one word apart, form one match.
    by = np.lexsort((word, word - place, item, doc))
    doc, word, item, place, size = (x[by] for x in (doc, word, item, place, tests.window[window]))
    apart = np.ones(len(doc), bool)
    apart[1:] = ((np.diff(doc) != 0) | (np.diff(item) != 0) | (np.diff(word) != 1)
                 | (np.diff(place) != 1))
    first = np.flatnonzero(apart)
    length = np.diff(np.append(first, len(doc))) - 1 + size[first]
    matches = pa.StructArray.from_arrays(
        [tests.ids.take(pa.array(item[first])), pa.array(place[first].astype(np.int32)),
         pa.array(word[first].astype(np.int32)), pa.array(length.astype(np.int32))],
        fields=list(_MATCH))
    rows = np.searchsorted(doc[first], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.StructArray.from_arrays(
        [pa.array(n_words), pa.ListArray.from_arrays(pa.array(rows), matches)],
        fields=list(_FOUND))


def _find(text: Column, tests: Broadcast) -> Column:
    @F.arrow_udf(f"struct<n_words: bigint, matches: {MATCHES}>")
    def found(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.concat_arrays([_search(part, tests.value) for part in slices(texts)]
                                   or [pa.array([], _FOUND)])

    return found(text)


@F.arrow_udf(LongType())
def _covered(matches: pa.Array) -> pa.Array:
    """Words that lie in at least one match."""
    out = []
    for row in matches:
        end = total = 0
        for first, last in sorted((m["doc_word"], m["doc_word"] + m["n_words"])
                                  for m in row.as_py() or []):
            total += max(0, last - max(first, end))
            end = max(end, last)
        out.append(total)
    return pa.array(out, pa.int64())


def _test_blocks(tests: DataFrame, window_words: int) -> Iterator[Broadcast]:
    context, block, size = tests.sparkSession.sparkContext, [], 0
    for row in tests.select("item_id", "text").toLocalIterator():
        block.append((row.item_id, row.text))
        size += len(row.text or "")
        if size >= TEST_BLOCK_BYTES:
            yield context.broadcast(TestSet(block, window_words))
            block, size = [], 0
    yield context.broadcast(TestSet(block, window_words))


def find_matches(documents: DataFrame, tests: DataFrame,
                 window_words: int = WINDOW_WORDS) -> DataFrame:
    """``documents`` with n_words, n_hit, matches and contaminated (replaced if present).

    Words are runs of ASCII letters, lower-cased, digits and non-ASCII characters. A match is
    the longest common run of an item and a document that holds ``window_words`` words, or a
    whole item that is shorter; ``n_hit`` counts the document's words inside matches. A NULL
    or empty text has no words and is clean, and a NULL item text matches nothing. Items that
    repeat an id are all searched. Documents are never shuffled.
    """
    found, blocks = documents, []
    for k, tests_block in enumerate(_test_blocks(tests, window_words)):
        blocks.append(f"_found_{k}")
        found = found.withColumn(blocks[-1], _find(F.col("text"), tests_block))
    found = (found.withColumn("n_words", F.col(f"{blocks[0]}.n_words"))
             .withColumn("matches", F.concat(*[F.col(f"{b}.matches") for b in blocks]))
             .drop(*blocks).withColumn("n_hit", _covered("matches")))
    return found.withColumn("contaminated", F.expr(
        f"n_hit > 0 and {HIT_SHARE} * n_hit >= n_words"))


def decontaminate(documents: DataFrame, tests: DataFrame) -> DataFrame:
    """The rows of ``documents`` that are not contaminated, with their own columns."""
    marked = documents.withColumn("_keep_columns", F.struct(*documents.columns))
    return find_matches(marked, tests).where(~F.col("contaminated")).select("_keep_columns.*")


def run_decontamination(spark: SparkSession, source_dir: str) -> DataFrame:
    """Benchmark matches of all documents: doc_id, n_words, n_hit, n_items, items_sha256,
    contaminated."""
    found = find_matches(read_table(spark, source_dir, "documents").select("doc_id", "text"),
                         read_table(spark, source_dir, "benchmark"))
    items = F.array_sort(F.array_compact(F.array_distinct(
        F.col("matches.item_id"))).cast("array<string>"))
    return found.select("doc_id", "n_words", "n_hit", F.size(items).cast("long").alias("n_items"),
                        F.sha2(F.array_join(items, ","), 256).alias("items_sha256"), "contaminated")
