"""Ranked search against its reference SQL, on given tables and on small odd ones."""

import random

import pytest
from compare import compare
from reference import reference

from shortsight.llm import lexical_search

WORDS = "river mill stone Field GREEN sheep été 12 grass summer".split()


def test_job_matches_reference_sql(spark, sf001):
    assert not compare(lexical_search.run_lexical_search(spark, sf001),
                       reference("lexical_search", sf001, "documents", "benchmark"))


@pytest.fixture
def small(spark, tmp_path):
    """Random short texts, with ties, copies, NULLs and texts without words."""
    own = random.Random(5)
    texts = [" ".join(own.choices(WORDS, k=own.choice([1, 2, 3, 40]))) for _ in range(300)]
    texts += [None, "", " .,! ", texts[0], texts[0], "river " * 5000]
    items = ["River, mill", "GREEN green", None, "", "unknown", "été 12 sheep-stone", "river"]
    spark.createDataFrame(list(enumerate(texts, -20)), "doc_id bigint, text string").selectExpr(
        "*", "1 as score", "'x' as rank").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(list(enumerate(items)), "item_id bigint, text string").write.parquet(
        f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_many_segments_and_passes_change_nothing(spark, small, monkeypatch):
    monkeypatch.setattr(lexical_search, "PASS_TERMS", 2)
    monkeypatch.setattr(lexical_search, "FIRST_STRATA", 1)
    documents, items = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    lexical_search.build_index(documents, f"{small}/index", segment_bytes=500)
    assert not compare(lexical_search.search(spark, f"{small}/index", items),
                       reference("lexical_search", small, "documents", "benchmark"))


def test_empty_tables_and_missing_ids(spark, small):
    documents, items = (spark.read.parquet(f"{small}/{t}.parquet") for t in ("documents", "benchmark"))
    lexical_search.build_index(documents.limit(0), f"{small}/empty")
    assert lexical_search.search(spark, f"{small}/empty", items).count() == 0
    unnamed = documents.selectExpr("cast(null as bigint) as doc_id", "text")
    lexical_search.build_index(unnamed.unionByName(documents.select("doc_id", "text")), f"{small}/index")
    assert lexical_search.search(spark, f"{small}/index", items.limit(0)).count() == 0
    # A repeated item is one query.
    found = lexical_search.search(spark, f"{small}/index", items.union(items), k=3).collect()
    assert len({(r.item_id, r.rank) for r in found}) == len(found) == 12
    assert all(r.doc_id is not None for r in found)
