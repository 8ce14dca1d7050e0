"""Archives of web pages: read back in full, and merged into one index."""

import gzip
import random

import pytest
from compare import compare
from reference import reference

from shortsight.llm import web_archive


def test_job_matches_reference_sql(spark, sf001):
    assert not compare(web_archive.run_web_archive(spark, sf001), reference("web_archive", sf001, "pages"))


@pytest.mark.parametrize("runs", [0, 1, 2, 3, 7, 16])
def test_loser_tree_merges_sorted_runs(runs):
    own = random.Random(runs)
    lists = [sorted(own.choices(range(40), k=own.randint(0, 25))) for _ in range(runs)]
    order = web_archive.merge_order(lists)
    assert [lists[run][place] for run, place in order] == sorted(x for run in lists for x in run)
    assert len(set(order)) == len(order)


def test_copies_are_written_once_and_odd_pages_survive(spark, tmp_path):
    long, breaks = "<p>ä</p>" * 200, "<p>\r\n\r\nWARC/1.1\r\n\r\n</p>" * 60
    rows = [(1, "http://www.b.example/x", long), (2, "http://a.example:8080/y?z=1", long), (3, None, long),
            (4, "no url\r\nWARC-Type: x", breaks), (5, "http://b.example/x", "short"), (6, "http://b.example/x", "short"),
            (7, "http://[broken", None), (8, "", ""), (None, "http://b.example/x", breaks)]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string").selectExpr("*", "'own' as digest")
    pages.where("page_id is not null").write.parquet(f"{tmp_path}/pages.parquet")
    assert not compare(web_archive.run_web_archive(spark, str(tmp_path)), reference("web_archive", str(tmp_path), "pages"))

    folder = f"{tmp_path}/archive"
    web_archive.write_archives(pages, folder, archive_bytes=2000)
    index = web_archive.capture_index(spark, folder, range_captures=2).orderBy("key_range", "place").collect()
    keys = [(r.url_key, r.captured_at, r.page_id or -1) for r in index]
    assert len(keys) == len(rows) and keys == sorted(keys) and index[-1].key_range > 0
    assert all(r.intact for r in index)
    by_id = {r.page_id: r for r in index}
    assert [by_id[k].refers_to for k in (1, 2, 3, 5, None)] == [3, 3, None, None, 4]
    # The index says where each record lies.
    for r in index:
        content = gzip.open(f"{folder}/{r.archive}").read()[r.record_start:][:r.record_bytes]
        assert content.startswith(b"WARC/1.1\r\n") and f"{web_archive._PAGE}{r.page_id or ''}>".encode() in content
        if r.record_type == "response":
            assert content.endswith((dict((a, c) for a, _, c in rows)[r.page_id] or "").encode())


def test_empty_table(spark, tmp_path):
    pages = spark.createDataFrame([], "page_id bigint, url string, html string")
    web_archive.write_archives(pages, f"{tmp_path}/archive")
    assert web_archive.capture_index(spark, f"{tmp_path}/archive").count() == 0
