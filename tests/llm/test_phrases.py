"""Collocations against their reference SQL, and small texts against plain counting."""

import random
import re
from collections import Counter

from compare import compare
from reference import reference

from shortsight.llm import phrases


def test_job_matches_reference_sql(spark, sf001):
    assert not compare(phrases.run_collocations(spark, sf001), reference("phrases", sf001, "documents"))


def plain_counts(rows, least, longest):
    counts, totals = Counter(), Counter()
    for _, text, lang in rows:
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", "".join(c.lower() if c.isascii() else c for c in text or "")):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang or "und"] += len(words)
            for k in range(1, longest + 1):
                counts.update((lang or "und", " ".join(words[i:i + k])) for i in range(len(words) - k + 1))
    return {key: n for key, n in counts.items() if n >= least} | {(lang, None): n for lang, n in totals.items() if n}


def test_counts_are_exact_in_many_small_tries(spark, monkeypatch):
    monkeypatch.setattr(phrases, "TRIE_PHRASES", 7)
    monkeypatch.setattr(phrases, "TEXT_BYTES", 300)
    monkeypatch.setattr(phrases, "HELD_HASHES", 100)
    monkeypatch.setattr(phrases, "HELD_PHRASES", 5)
    own = random.Random(3)
    words = "en es de Éa b\x01 MILL mill stone, stone. x\ty end\n - 'a'".split(" ")
    rows = [(i, " ".join(own.choices(words, k=own.randint(0, 60))), own.choice(["en", "es", None])) for i in range(200)]
    rows += [(900, None, "en"), (901, "", None), (902, " ..\n\t ", "de"), (903, "en en en en en en " * 500, "es")]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(3)
    found = phrases.phrase_counts(documents, least=20, longest=4).collect()
    assert {(r.lang, r.phrase): r.n for r in found} == plain_counts(rows, 20, 4)
    assert len(found) == len(plain_counts(rows, 20, 4))
    assert phrases.collocations(documents.limit(0)).count() == 0


def test_rows_put_out_grow_with_the_phrases_and_not_with_the_partitions(spark):
    cores = spark.sparkContext.defaultParallelism
    rows = [(i, f"the old mill stood by the river {i}", "en") for i in range(40 * cores)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").repartition(8 * cores)
    known = spark.sparkContext.broadcast(phrases.frequent_hashes(documents, 40, 5))
    listed = phrases.listings(documents, known, 5)
    distinct = listed.distinct()
    assert distinct.count() == len(plain_counts(rows, 40, 5)) - 1
    assert listed.count() <= cores * distinct.count()
    trie = spark.sparkContext.broadcast(phrases.Trie(distinct.toArrow()))
    assert phrases.task_counts(documents, trie, 5, totals=False).count() <= cores * distinct.count()


def test_phrases_inside_longer_ones_are_dropped(spark):
    rows = [(i, "new york city is big, new york is old. see york", "en") for i in range(10)]
    documents = spark.createDataFrame(rows, "doc_id bigint, text string, lang string").selectExpr("*", "1 as score")
    found = {r.phrase: r for r in phrases.collocations(documents, least=10, longest=3).collect()}
    assert set(found) == {"new york", "new york city", "york city is", "city is big", "new york is", "york is old",
                          "see york"}
    best = found["new york"]  # 20 times, its parts 20 and 30 times among 110 words
    assert (best.a, best.l, best.r, best.n, best.score) == (20, 20, 30, 110, 1000 * 20 * 110 // (20 * 30))
