"""Ranked word search over a corpus, on an index that keeps documents of equal length norm together.

A document's term scores depend on the term's count in it (tf) and on its norm m, which grows
with its length. In every index segment, a few megabytes of documents, those with equal m form
a stratum, and a term's postings are grouped by stratum and tf. So the impact of a term is
worked out once for each tf of a stratum, not once for each document, and the highest tf gives a
bound on what the stratum can reach. A query visits strata from the highest bound down and
stops at the first that can't beat its results so far.

    m      = 100 - 90 + 90 * length / mean length          (rounded down)
    impact = weight * (10^9 * tf / (1000 * tf + 8 * m))    (rounded down inside the brackets)
    weight = 1000 * ln((2 N + 2) / (2 df + 1))             (rounded down)
"""

from __future__ import annotations

import math
import string
from collections.abc import Iterator
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.text_arrays import byte_set, flat_bytes, gather, slices, word_mask, words
from shortsight.session import new_run_folder

RESULTS = 10
#: Text that one segment of the index covers.
SEGMENT_BYTES = 2 << 20
#: Segments in one file. Spark unpacks the rows of a file together, so this bounds what a reader holds.
FILE_SEGMENTS = 8
#: Different terms of the queries that are searched in one pass; more take several passes.
PASS_TERMS = 500_000
#: Strata that a query looks into before it knows what its results so far are worth.
FIRST_STRATA = 16

TERM_BYTES = byte_set((48, 57), (65, 90), (97, 122), (128, 255))
_TERM = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"

_COLUMNS = {
    "doc_ids": pa.list_(pa.int64()),  # in order of m
    "norms": pa.list_(pa.int64()),  # m of each stratum
    "terms": pa.list_(pa.binary()),
    "term_docs": pa.list_(pa.int32()),
    "term_groups": pa.list_(pa.int32()),  # groups of each term: one for each stratum and tf, tf falling
    "group_stratum": pa.list_(pa.int32()),
    "group_tf": pa.list_(pa.int32()),
    "group_docs": pa.list_(pa.int32()),
    "docs": pa.list_(pa.int32()),  # places in doc_ids, group after group
}
INDEX_SCHEMA = ("doc_ids array<bigint>, norms array<bigint>, terms array<binary>, term_docs array<int>, "
                "term_groups array<int>, group_stratum array<int>, group_tf array<int>, "
                "group_docs array<int>, docs array<int>")


def _runs(*keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the (sorted) keys starts."""
    new = np.ones(len(keys[0]), bool)
    if len(new):
        new[1:] = np.logical_or.reduce([key[1:] != key[:-1] for key in keys])
    return np.flatnonzero(new)


def build_segment(doc_ids: np.ndarray, texts: pa.Array, n_docs: int, n_terms: int) -> list | None:
    """One row of the index, its cells in the order of the columns; None without any term."""
    found = words(texts, TERM_BYTES, lower=True)
    length = np.diff(found.rows)
    if not len(found.codes):
        return None
    sizes, which = np.unique(length, return_inverse=True)
    norm = np.array([10 + 90 * int(n) * n_docs // n_terms for n in sizes])[which]
    by_norm = np.argsort(norm, kind="stable")
    by_norm = by_norm[length[by_norm] > 0]
    place = np.zeros(len(length), np.int64)
    place[by_norm] = np.arange(len(by_norm))
    strata = _runs(norm[by_norm])
    stratum_of = np.repeat(np.arange(len(strata)), np.diff(np.append(strata, len(by_norm))))

    pairs, tf = np.unique(found.codes.astype(np.int64) * len(by_norm) + np.repeat(place, length),
                          return_counts=True)
    term, doc = np.divmod(pairs, len(by_norm))
    by_tf = np.lexsort((-tf, stratum_of[doc], term))
    term, doc, tf = term[by_tf], doc[by_tf], tf[by_tf]
    groups = _runs(term, stratum_of[doc], tf)
    n_distinct = len(found.distinct)
    return [doc_ids[by_norm], norm[by_norm][strata], found.distinct.cast(pa.binary()),
            np.bincount(term, minlength=n_distinct), np.bincount(term[groups], minlength=n_distinct),
            stratum_of[doc[groups]], tf[groups], np.diff(np.append(groups, len(doc))), doc]


def build_index(documents: DataFrame, folder: str, segment_bytes: int = SEGMENT_BYTES) -> None:
    """Write the index of ``doc_id, text`` rows to ``folder``.

    Terms are runs of ASCII letters, lower-cased, digits and characters beyond ASCII. NULL, empty
    and wordless texts hold none and are never found. Rows without a doc_id are left out; rows that
    repeat one are documents of their own.
    """
    documents = documents.where("doc_id is not null").select("doc_id", "text")

    @F.arrow_udf("bigint")
    def length(texts: pa.Array) -> pa.Array:
        out = []
        for part in slices(texts):
            data, where = flat_bytes(part)
            out.append(np.diff(np.searchsorted(word_mask(data, where, TERM_BYTES)[1], where)))
        return pa.array(np.concatenate(out) if out else np.zeros(0, np.int64), pa.int64())

    totals = documents.select(length("text").alias("n")).agg(
        F.count(F.when(F.col("n") > 0, 1)), F.sum("n")).first()
    n_docs, n_terms = totals[0], totals[1] or 1

    def segments(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            first = 0
            for texts in slices(batch.column("text"), segment_bytes):
                ids = batch.column("doc_id").slice(first, len(texts)).to_numpy()
                first += len(texts)
                row = build_segment(ids, texts, n_docs, n_terms)
                if row:
                    yield pa.RecordBatch.from_arrays(
                        [_one_list(cell, kind) for cell, kind in zip(row, _COLUMNS.values(), strict=True)],
                        list(_COLUMNS))

    documents.mapInArrow(segments, INDEX_SCHEMA).write.option(
        "maxRecordsPerFile", FILE_SEGMENTS).parquet(folder)


def _one_list(values: np.ndarray | pa.Array, kind: pa.ListType) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array([0, len(values)], pa.int32()), pa.array(values, kind.value_type))


@dataclass
class Queries:
    """Queries that are searched together: query i has the terms ``term_of[begin[i]:begin[i + 1]]``."""

    ids: list
    terms: pa.Array
    term_of: np.ndarray
    begin: np.ndarray
    weight: np.ndarray = field(default_factory=lambda: np.zeros(0, np.int64))


def query_terms(queries: DataFrame) -> DataFrame:
    """item_id and its different terms; rows that repeat an item_id are one query."""
    lower = F.translate("text", string.ascii_uppercase, string.ascii_lowercase)
    each = queries.select("item_id", F.explode(F.regexp_extract_all(lower, F.lit(_TERM), F.lit(0))).alias("term"))
    return each.groupBy("item_id").agg(F.collect_set("term").alias("terms"))


def _passes(queries: DataFrame, most: int) -> Iterator[Queries]:
    """The queries in groups with about ``most`` terms, which bounds what is held and broadcast."""
    ids, terms = [], []

    def group() -> Queries:
        flat = pa.array([t for own in terms for t in own], pa.string()).cast(pa.binary()).dictionary_encode()
        return Queries(ids, flat.dictionary, flat.indices.to_numpy(), np.cumsum([0, *map(len, terms)]))

    held = 0
    for row in query_terms(queries).toLocalIterator():
        ids.append(row.item_id)
        terms.append(row.terms)
        held += len(row.terms)
        if held >= most:
            yield group()
            ids, terms, held = [], [], 0
    if ids:
        yield group()


def document_frequencies(index: DataFrame, terms: pa.Array) -> np.ndarray:
    """In how many documents each of ``terms`` occurs."""
    wanted = index.sparkSession.sparkContext.broadcast(terms)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(wanted.value), np.int64)
        for batch in batches:
            for k in range(batch.num_rows):
                own, docs = (batch.column(c)[k].values for c in ("terms", "term_docs"))
                at = pc.index_in(own, wanted.value)
                known = at.is_valid()
                total[at.filter(known).to_numpy()] += docs.filter(known).to_numpy()
        some = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(some), pa.array(total[some])], ["term", "docs"])

    out = np.zeros(len(terms), np.int64)
    for row in index.select("terms", "term_docs").mapInArrow(count, "term bigint, docs bigint").groupBy(
            "term").agg(F.sum("docs").alias("docs")).toLocalIterator():  # one row per term of this pass
        out[row.term] = row.docs
    wanted.unpersist()
    return out


class Best:
    """The ``k`` best documents of one query so far: highest score, then lowest doc_id."""

    def __init__(self, k: int):
        self.k, self.scores, self.docs = k, np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The score below which a document is no longer of interest."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, scores: np.ndarray, docs: np.ndarray) -> None:
        good = scores >= self.least
        scores = np.concatenate([self.scores, scores[good]])
        docs = np.concatenate([self.docs, docs[good]])
        first = np.lexsort((docs, -scores))[:self.k]
        self.scores, self.docs = scores[first], docs[first]


def search_segment(row: dict[str, np.ndarray | pa.Array], queries: Queries, best: list[Best]) -> None:
    """Add the documents of one segment to the results of all queries."""
    at = pc.index_in(queries.terms, row["terms"])
    found = at.is_valid().to_numpy(zero_copy_only=False)
    local = at.fill_null(0).to_numpy()
    ends = np.cumsum(row["term_groups"])
    first_doc = np.cumsum(row["group_docs"]) - row["group_docs"]
    norms, n_strata = row["norms"], len(row["norms"])
    n_groups = np.where(found, row["term_groups"][local], 0)
    begin = ends[local] - row["term_groups"][local]

    # The groups of all terms asked for, once each, with their impact.
    groups = gather(np.arange(len(row["group_tf"])), begin, n_groups)
    tf, stratum = row["group_tf"][groups].astype(np.int64), row["group_stratum"][groups]
    impact = np.repeat(queries.weight, n_groups) * (10**9 * tf // (1000 * tf + 8 * norms[stratum]))
    highest = np.ones(len(groups), bool)  # tf falls within a term's stratum, so its first group bounds it
    highest[1:] = stratum[1:] != stratum[:-1]
    own_begin = np.cumsum(n_groups) - n_groups
    highest[own_begin[n_groups > 0]] = True

    score = np.zeros(len(row["doc_ids"]), np.int64)
    for k, results in enumerate(best):
        own = queries.term_of[queries.begin[k]:queries.begin[k + 1]]
        mine = gather(np.arange(len(groups)), own_begin[own], n_groups[own])
        if not len(mine):
            continue
        top = mine[highest[mine]]
        # Sums of doubles may round, so the bound is raised by more than they can lose.
        bound = np.bincount(stratum[top], impact[top], n_strata) * (1 + 1e-9) + 1
        order = np.argsort(-bound)
        for part in (order[:FIRST_STRATA], order[FIRST_STRATA:]):
            visit = np.zeros(n_strata, bool)
            visit[part[bound[part] >= max(results.least, 2)]] = True
            here = mine[visit[stratum[mine]]]
            if not len(here):
                break
            size = row["group_docs"][groups[here]]
            docs = gather(row["docs"], first_doc[groups[here]], size)
            np.add.at(score, docs, np.repeat(impact[here], size))
            hit = np.flatnonzero(score)
            results.add(score[hit], row["doc_ids"][hit])
            score[hit] = 0


def search(spark: SparkSession, folder: str, queries: DataFrame, k: int = RESULTS) -> DataFrame:
    """The ``k`` best documents of each query (``item_id, text``) in the index at ``folder``:
    item_id, rank (from 1), doc_id, score.

    Equal scores rank by ascending doc_id; documents without a term of the query are no results. A
    NULL, empty or wordless query has none. Every task keeps only the best of its segments, so
    at most ``k`` rows per query and task are shuffled.
    """
    index = spark.read.schema(INDEX_SCHEMA).parquet(folder)
    n_docs = index.agg(F.sum(F.size("doc_ids"))).first()[0] or 0
    item_type = queries.schema["item_id"].dataType
    found = None
    for part in _passes(queries, PASS_TERMS):
        part.weight = np.array([int(1000 * math.log((2 * n_docs + 2) / (2 * int(df) + 1)))
                                for df in document_frequencies(index, part.terms)], np.int64)
        shared = spark.sparkContext.broadcast(part)

        def best_of(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            asked = shared.value
            best = [Best(k) for _ in asked.ids]
            for batch in batches:
                for n in range(batch.num_rows):
                    cells = {c: batch.column(c)[n].values for c in _COLUMNS}
                    search_segment({c: v if c == "terms" else v.to_numpy() for c, v in cells.items()}, asked, best)
            sizes = [len(b.docs) for b in best]
            yield pa.RecordBatch.from_arrays(
                [pa.array(np.repeat(np.arange(len(best)), sizes)),
                 pa.array(np.concatenate([b.docs for b in best])),
                 pa.array(np.concatenate([b.scores for b in best]))], ["query", "doc_id", "score"])

        ranked = index.mapInArrow(best_of, "query bigint, doc_id bigint, score bigint").withColumn(
            "rank", F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "doc_id"))).where(
            F.col("rank") <= k)
        names = spark.createDataFrame(list(enumerate(part.ids)), f"query bigint, item_id {item_type.simpleString()}")
        # Stored before the next pass, so that only one group of queries is held at a time.
        done = store(ranked.join(names, "query").select("item_id", "rank", "doc_id", "score"), "search")
        shared.unpersist()
        found = done if found is None else found.unionByName(done)
    if found is None:
        return spark.createDataFrame([], f"item_id {item_type.simpleString()}, rank int, doc_id bigint, score bigint")
    return found


def run_lexical_search(spark: SparkSession, source_dir: str) -> DataFrame:
    """The ten best documents for each benchmark item: item_id, rank, doc_id, score."""
    folder = new_run_folder(spark, "lexical-index")
    build_index(read_table(spark, source_dir, "documents"), folder)
    return search(spark, folder, read_table(spark, source_dir, "benchmark"))
