"""Near-duplicates, repeated passages and benchmark matches against brute force."""

import random
import re

import numpy as np
import pytest

from shortsight.llm import decontamination, embedding_dedup, simhash, substring_dedup
from shortsight.llm.components import components

WORDS = "ant bee cat dog elk fox gnu hen ibex jay kite lynx mole newt owl pig".split()


def _texts(seed, n=60):
    """Random texts, some of them copies with a word changed, and odd ones."""
    own = random.Random(seed)
    texts = [" ".join(own.choices(WORDS, k=own.randint(1, 120))) for _ in range(n)]
    for _ in range(n):
        words = own.choice(texts[:n]).split()
        words[own.randrange(len(words))] = own.choice(WORDS)
        texts.append(" ".join(words))
    return [*texts, None, "", " \n ", "Öl und Brot", "x" * 9000, texts[0], texts[0]]


def _components(n, linked):
    root = list(range(n))
    while True:
        new = [min([root[i], *(root[j] for j in linked[i])]) for i in range(n)]
        if new == root:
            return root
        root = new


def test_components_of_chains_and_stars(spark):
    chain = [(i, i + 1) for i in range(0, 40)]
    star = [(100, i) for i in range(101, 150)]
    links = spark.createDataFrame([*chain, *star, (7, 7), (5, 4)], "a bigint, b bigint")
    got = {r.node: r.component for r in components(links, "test").collect()}
    assert got == {**dict.fromkeys(range(41), 0), **dict.fromkeys(range(100, 150), 100)}
    assert components(links.limit(0), "test").count() == 0


def test_simhash_groups_match_all_pairs(spark):
    import xxhash

    texts = _texts(1)
    rows = [(i, t, 1) for i, t in enumerate(texts)]
    found = simhash.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string, bits int"))
    got = {r.doc_id: (r.bits % 2**64, r.component_id) for r in found.collect()}
    marks = []
    for text in texts:
        words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
        hashes = [xxhash.xxh64_intdigest(" ".join(words[k:k + 3]), 42)
                  for k in range(max(1, len(words) - 2))] if words else []
        marks.append(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))
    near = [[j for j, m in enumerate(marks) if (m ^ own).bit_count() <= 2] for own in marks]
    assert got == {i: (m, c) for i, (m, c) in enumerate(zip(marks, _components(len(marks), near), strict=True))}
    kept = simhash.drop_duplicates(spark.createDataFrame([*rows, rows[3], (None, "x", 1)],
                                                         "doc_id bigint, text string, bits int"))
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(
        {c for _, c in got.values()})


def test_vectors_match_all_pairs(spark):
    own = np.random.default_rng(3)
    centres = own.normal(size=(12, 8))
    vectors = [(centres[k % 12] + own.normal(size=8) * 0.12).tolist() for k in range(150)]
    rows = [(i, v, i % 2) for i, v in enumerate(vectors)] + [(150 + k, vectors[0], 0) for k in range(5)]
    odd = [(200, None, 0), (201, [0.0] * 8, 0), (202, [1.0, None] * 4, 0), (203, [float("nan")] * 8, 0),
           (204, vectors[0], None), (205, [], 0), (206, [float("inf")] * 8, 0), (207, [3.0], 0)]
    table = spark.createDataFrame(rows + odd, "vec_id bigint, embedding array<double>, label int")
    got = {r.vec_id: (r.n_links, r.component_id, r.kept) for r in embedding_dedup.near_duplicates(table).collect()}
    unit = np.array([v for _, v, _ in rows])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    label = np.array([x for *_, x in rows])
    near = (unit @ unit.T >= 0.98) & (label[:, None] == label)
    np.fill_diagonal(near, False)
    root = _components(len(rows), [np.flatnonzero(r).tolist() for r in near])
    assert near.any()
    for i, (r, c) in enumerate(zip(near, root, strict=True)):
        assert got[i] == (r.sum(), c, i == c)
    assert all(got[i] == (0, i, True) for i, *_ in odd)


@pytest.mark.parametrize("empty", [False, True])
def test_repeated_passages_match_brute_force(spark, empty):
    texts = [] if empty else _texts(4)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string").repartition(5)
    got = {r.doc_id: r for r in substring_dedup.find_repeats(table).collect()}
    seen = {}
    for i, text in enumerate(texts):
        data = (text or "").encode()
        gone = set()
        for p in range(len(data) - 49):
            if seen.setdefault(data[p:p + 50], i) < i:
                gone |= set(range(p, p + 50))
        assert bytes(got[i].kept) == bytes(b for p, b in enumerate(data) if p not in gone), i
        starts = sorted(p for p in gone if p - 1 not in gone)
        assert [s.start for s in got[i].spans] == starts
    assert len(got) == len(texts)


def test_passages_stay_where_the_signed_id_is_smallest(spark):
    passage = "".join(chr(97 + k * k % 23) for k in range(80))
    table = spark.createDataFrame([(k, passage) for k in (3, -7, 0, -2, None)], "doc_id bigint, text string").repartition(5)
    found = {r.doc_id: len(r.kept) for r in substring_dedup.find_repeats(table).collect()}
    assert found == {-7: 80, -2: 0, 0: 0, 3: 0, None: 0}


def test_cover_has_every_distance():
    cover = substring_dedup.COVER
    assert {(a - b) % substring_dedup.PERIOD for a in cover for b in cover} == set(range(substring_dedup.PERIOD))


def test_benchmark_matches_equal_window_search(spark):
    own = random.Random(9)
    tests = [" ".join(own.choices(WORDS, k=k)) for k in (40, 13, 5, 90)] + [None, "", "zebra"]
    texts = _texts(5) + [f"Intro. {tests[0].upper()} end", f"{tests[3]} {tests[1]}", tests[2] + "!", "a Zebra, a zebra"]
    texts.append(" ".join(own.choices(WORDS, k=3000)) + " " + " ".join(tests[0].split()[:14]))
    documents = spark.createDataFrame([(i, t, 0) for i, t in enumerate(texts)], "doc_id int, text string, n_hit int")
    table = spark.createDataFrame(list(enumerate(tests)), "item_id bigint, text string")
    got = {r.doc_id: r for r in decontamination.find_matches(documents, table).collect()}
    pattern = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    for i, text in enumerate(texts):
        words, hit, items = pattern.findall((text or "").lower()), set(), set()
        for k, test in enumerate(tests):
            item = pattern.findall((test or "").lower())
            size = min(13, len(item))
            windows = {tuple(item[p:p + size]) for p in range(len(item) - size + 1)} if size else set()
            places = [p for p in range(len(words) - size + 1) if tuple(words[p:p + size]) in windows] if size else []
            hit |= {q for p in places for q in range(p, p + size)}
            items |= {k} if places else set()
        assert (got[i].n_words, got[i].n_hit) == (len(words), len(hit)), i
        assert {m.item_id for m in got[i].matches} == items
        assert got[i].contaminated == (bool(hit) and 20 * len(hit) >= len(words))
    clean = decontamination.decontaminate(documents, table)
    assert clean.columns == documents.columns
    assert clean.count() == sum(not r.contaminated for r in got.values())
