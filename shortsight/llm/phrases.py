"""Phrases whose words occur together far more often than by chance, per language.

Five passes over the texts find all phrases of up to ``LONGEST`` words that are frequent enough:

1. words and word pairs are counted by hash;
2. so are phrases of three words, where both their pairs were frequent;
3. and longer ones, where all their runs of three words were;
4. phrases whose hash, and that of all their parts, was frequent are listed: the candidates. Equal
   hashes can only add to a count, so no frequent phrase is missed;
5. candidates are counted exactly. They are broadcast as double-array tries of bounded size. NumPy
   moves the states of all text positions down the trie at once, one word per level, and counts
   the states they reach; the counts of all tasks are summed.

The last two passes put out every frequent phrase once a task. They run in one task per core, so that
their rows grow with the phrases alone and not also with the number of files.

The rest is plain DataFrame work on the frequent phrases alone.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.text_arrays import LOWER, byte_set, flat_bytes, number, slices, word_mask

LEAST = 100  # occurrences
LONGEST = 5  # words
TOP = 2000
#: Phrases in one trie; more candidates take several passes.
TRIE_PHRASES = 1_000_000
DIGIT_BITS = 9  # of a word's number, in the lower of its two symbols
#: Bits of the filter that holds frequent hashes, of fixed size however many there are.
FILTER_BITS = 28
TEXT_BYTES = 2 << 20
#: Hashes that a task holds before it sums equal ones.
HELD_HASHES = 3 << 20
#: Phrases that a task remembers, so as not to list them again.
HELD_PHRASES = 1_000_000

_BREAKS = byte_set((10, 13), (33, 33), (44, 44), (46, 46), (58, 59), (63, 63))
_WORD = ~(_BREAKS | byte_set((9, 9), (32, 32)))
_STEP = np.uint64(0x9E3779B97F4A7C15)
_KEY, _OTHER_KEY = "0123456789123456", "6543219876543210"  # of two unrelated hashes
_COUNTS = "key bigint, n bigint"


@dataclass
class Line:
    """All words of some texts in a row."""

    codes: np.ndarray  # place in ``distinct``
    distinct: pa.Array
    lang: np.ndarray  # of each word, place in ``langs``
    langs: pa.Array
    joined: np.ndarray  # whether the next word follows in the same piece of text

    def starts(self, length: int) -> np.ndarray:
        """Whether ``length`` words in a row stand in one piece, by the first of them."""
        ok = np.ones(max(0, len(self.codes) - length + 1), bool)
        for k in range(length - 1):
            ok &= self.joined[k:k + len(ok)]
        return ok

    def hashes(self, longest: int, hash_key: str = _KEY) -> Iterator[np.ndarray]:
        """Of all runs of 1, 2, ... words (and their language), whether in one piece or not."""
        import pandas as pd

        def own(values: pa.Array) -> np.ndarray:
            return pd.util.hash_array(values.to_numpy(zero_copy_only=False), hash_key=hash_key, categorize=False)

        word = own(self.distinct)[self.codes]
        run = (own(self.langs) * _STEP)[self.lang]
        for k in range(min(longest, len(word))):
            run = (run[:len(word) - k] ^ word[k:]) * _STEP
            run ^= run >> np.uint64(29)
            yield run


def read_line(texts: pa.Array, langs: pa.Array) -> Line:
    data, where = flat_bytes(texts)
    kept, starts = word_mask(data, where, _WORD)
    found = number(LOWER[data[kept]], np.cumsum(kept, dtype=np.int64)[starts] - 1, np.searchsorted(starts, where))
    coded = langs.fill_null("und").dictionary_encode()
    text = np.repeat(np.arange(len(texts)), np.diff(found.rows))
    piece = np.cumsum(_BREAKS[data], dtype=np.int64)[starts]
    return Line(found.codes, found.distinct, coded.indices.to_numpy()[text], coded.dictionary,
                (piece[1:] == piece[:-1]) & (text[1:] == text[:-1]))


def _lines(batches: Iterator[pa.RecordBatch]) -> Iterator[Line]:
    for batch in batches:
        first = 0
        for texts in slices(batch.column("text"), TEXT_BYTES):
            line = read_line(texts, batch.column("lang").slice(first, len(texts)))
            first += len(texts)
            if len(line.codes):
                yield line


class HashFilter:
    """A set of hashes in a fixed number of bits; it may hold more than was put in, never less."""

    def __init__(self, counts: DataFrame, least: int):
        mask = (1 << FILTER_BITS) - 1
        places = F.explode(F.array(*[F.shiftrightunsigned("key", s).bitwiseAND(F.lit(mask)) + 1 for s in _SHIFTS]))
        frequent = counts.groupBy("key").agg(F.sum("n").alias("n")).where(F.col("n") >= least).select(
            places.alias("at"))
        parts = frequent.groupBy(F.bitmap_bucket_number("at").alias("part")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("at")).alias("bits"))
        self.bits = np.zeros(1 << FILTER_BITS - 3, np.uint8)
        for row in parts.toLocalIterator():  # at most 8,192 rows of 4 KB
            own = np.frombuffer(row.bits, np.uint8)
            self.bits[(row.part - 1) * len(own):][:len(own)] = own

    def has(self, hashes: np.ndarray) -> np.ndarray:
        found = np.ones(len(hashes), bool)
        for shift in _SHIFTS:
            at = (hashes >> np.uint64(shift)).astype(np.int64) & (1 << FILTER_BITS) - 1
            found &= (self.bits[at >> 3] >> (at & 7).astype(np.uint8) & 1).astype(bool)
        return found

    def among(self, hashes: np.ndarray, ok: np.ndarray) -> np.ndarray:
        """Which of the ``hashes`` that are ``ok`` are in the set."""
        found, at = np.zeros(len(ok), bool), np.flatnonzero(ok)
        found[at] = self.has(hashes[at])
        return found


_SHIFTS = (0, 18, 36)


def _sums(hashes: Iterator[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """(key, n) for equal hashes, summed over a few million at a time."""
    held, size = [], 0

    def summed() -> pa.RecordBatch:
        keys = np.concatenate([*held, np.zeros(0, np.uint64)])
        held.clear()
        keys.sort()
        first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
        n = np.diff(first, append=len(keys))
        return pa.RecordBatch.from_arrays([pa.array(keys[first].view(np.int64)), pa.array(n)], ["key", "n"])

    for part in hashes:
        held.append(part)
        size += len(part)
        if size >= HELD_HASHES:
            yield summed()
            size = 0
    yield summed()


def _joined_text(line: Line, at: np.ndarray, length: int) -> pa.Array:
    parts = [line.distinct.take(pa.array(line.codes[at + k])) for k in range(length)]
    return pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary())).cast(pa.string())


def _one_task_per_core(documents: DataFrame) -> DataFrame:
    return documents.coalesce(documents.sparkSession.sparkContext.defaultParallelism)


def frequent_hashes(documents: DataFrame, least: int, longest: int) -> HashFilter:
    """The hashes of all phrases that occur ``least`` times, and few others."""
    known = None
    for shortest, most in ((1, 2), (3, 3), (4, longest)):
        if shortest > longest:
            break
        shorter = documents.sparkSession.sparkContext.broadcast(known)

        def counted(batches: Iterator[pa.RecordBatch], shortest=shortest, most=min(most, longest),
                    shorter=shorter) -> Iterator[pa.RecordBatch]:
            def runs() -> Iterator[np.ndarray]:
                for line in _lines(batches):
                    ok = np.ones(len(line.codes) + 1, bool)
                    for k, run in enumerate(line.hashes(most), 1):
                        ok = ok[:-1] & ok[1:] & line.starts(k)
                        if k == shortest - 1:
                            ok = shorter.value.among(run, ok)
                        elif k >= shortest:
                            yield run[ok]
            yield from _sums(runs())

        found = HashFilter(documents.mapInArrow(counted, _COUNTS), least)
        if known is not None:
            found.bits |= known.bits
        known = found
        shorter.unpersist()
    return known


def listings(documents: DataFrame, known: Broadcast[HashFilter], longest: int) -> DataFrame:
    """(lang, phrase) of all phrases whose hash, and that of all their parts, is known. Each task lists
    a phrase once, or again if it met too many others in between."""
    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Two hashes, 128 bits, tell phrases apart. They are sorted by the first; the last column is an end mark.
        seen = np.full((2, 1), ~np.uint64(0))
        for line in _lines(batches):
            ok = np.ones(len(line.codes) + 1, bool)
            both = zip(line.hashes(longest), line.hashes(longest, _OTHER_KEY), strict=True)
            for k, (run, other) in enumerate(both, 1):
                ok = known.value.among(run, ok[:-1] & ok[1:] & line.starts(k))
                at = np.flatnonzero(ok)
                place = np.searchsorted(seen[0], run[at])
                new = (seen[0][place] != run[at]) | (seen[1][place] != other[at])
                at, place = at[new], place[new]
                names, first = np.unique(np.stack([run[at], other[at]], axis=1), axis=0, return_index=True)
                at = at[first]
                seen = np.insert(seen, place[first], names.T, axis=1)
                # Listing a phrase again does no harm, so what was seen may be forgotten.
                if seen.shape[1] > HELD_PHRASES:
                    seen = seen[:, -1:].copy()
                if len(at):
                    yield pa.RecordBatch.from_arrays(
                        [line.langs.take(pa.array(line.lang[at])), _joined_text(line, at, k)], ["lang", "phrase"])

    return _one_task_per_core(documents).mapInArrow(listed, "lang string, phrase string")


def candidates(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """(lang, phrase) of all phrases that may occur ``least`` times: all that do, and few others."""
    known = documents.sparkSession.sparkContext.broadcast(frequent_hashes(documents, least, longest))
    found = store(listings(documents, known, longest).distinct(), "phrase-candidates")
    known.unpersist()
    return found


def _symbols(words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The high and low digits of word numbers."""
    return words >> DIGIT_BITS, words & (1 << DIGIT_BITS) - 1


class Trie:
    """A double-array trie over the words of ``phrases`` (lang, phrase). The child of state s by symbol
    c is state ``base[s] + c``, if ``check`` of that state is s. Each language has a root of its own. A
    word is two symbols, the high and the low digits of its number, so that the children of a
    state lie close together and the array stays dense."""

    def __init__(self, phrases: pa.Table):
        self.langs, self.phrases = (pa.concat_arrays([*phrases[c].chunks, pa.array([], pa.string())])
                                    for c in ("lang", "phrase"))
        split = pc.split_pattern(self.phrases, " ")
        first, length = split.offsets.to_numpy(), pc.list_value_length(split).to_numpy()
        words, roots = split.flatten().dictionary_encode(), self.langs.dictionary_encode()
        self.words, word = words.dictionary.cast(pa.large_binary()), words.indices.to_numpy()

        # Nodes level by level: a phrase's node is told by that of its first words and the next word.
        n_roots, n_symbols = len(roots.dictionary), max(len(self.words) >> DIGIT_BITS, (1 << DIGIT_BITS) - 1) + 1
        node = roots.indices.to_numpy().astype(np.int64)
        parent, symbol, n = [np.full(n_roots, -1)], [np.zeros(n_roots, np.int64)], n_roots
        for k in range(length.max(initial=0)):
            more = np.flatnonzero(length > k)
            for digits in _symbols(word[first[more] + k]):
                keys, same = np.unique(node[more] * n_symbols + digits, return_inverse=True)
                parent.append(keys // n_symbols)
                symbol.append(keys % n_symbols)
                node[more] = n + same
                n += len(keys)
        state = self._place(np.concatenate(parent), np.concatenate(symbol))
        self.roots = dict(zip(roots.dictionary.to_pylist(), state[:n_roots].tolist(), strict=True))
        self.phrase_at = np.full(len(self.base), -1)
        self.phrase_at[state[node]] = np.arange(len(node))

    def _place(self, parent: np.ndarray, symbol: np.ndarray) -> np.ndarray:
        """Give each node a base at which the places of all its children are free; return its state."""
        n, n_roots = len(parent), int((parent < 0).sum())
        base, state = np.zeros(n, np.int64), np.zeros(n, np.int64)
        order = np.lexsort((symbol, parent))[n_roots:]  # children side by side, lowest word first
        families = np.flatnonzero(np.append(True, np.diff(parent[order]) != 0)[:len(order)])
        size = np.diff(np.append(families, len(order)))
        used = np.zeros(2 * n + int(symbol.max(initial=0)) + 2, bool)
        used[0] = True  # reached by no symbol
        end, own_random = 1, np.random.default_rng(0)
        large = np.flatnonzero(size > 1)
        for family in large[np.argsort(-size[large], kind="stable")].tolist():
            children = order[families[family]:families[family] + size[family]]
            own = symbol[children] - symbol[children[0]]
            # The array grows only where it is too full for some random places to do.
            tries = own_random.integers(1, end + 1, 64)
            tries = tries[tries + own[-1] < end]
            fits = tries[~used[tries[:, None] + own].any(axis=1)]
            places = (fits[0] if len(fits) else end) + own
            if places[-1] >= len(used):
                used = np.append(used, np.zeros(len(used) + own[-1], bool))
            used[places] = True
            end = max(end, int(places[-1]) + 1)
            state[children] = places
            base[parent[children[0]]] = places[0] - symbol[children[0]]
        # A node with one child, and a root, can take any free place.
        single = order[families[size == 1]]
        free = np.flatnonzero(~np.append(used, np.zeros(n, bool)))[:len(single) + n_roots]
        state[single] = free[:len(single)]
        base[parent[single]] = free[:len(single)] - symbol[single]
        state[:n_roots] = free[len(single):]
        self.base = np.zeros(int(state.max(initial=0)) + 2, np.int64)
        self.check = np.full(len(self.base), -1)
        self.base[state] = base
        self.check[state[order]] = state[parent[order]]
        return state

    def count(self, line: Line, longest: int, counts: np.ndarray) -> None:
        """Add to ``counts`` how often each state is reached from any position of ``line``."""
        word = pc.index_in(line.distinct, self.words).fill_null(-1).to_numpy()[line.codes].astype(np.int64)
        roots = np.array([self.roots.get(lang, 0) for lang in line.langs.to_pylist()])
        state, at = roots[line.lang], np.arange(len(word))
        for k in range(longest):
            known = word[at + k] >= 0
            state, at = state[known], at[known]
            for part in (0, 1):
                there = np.clip(self.base[state] + _symbols(word[at + k])[part], 0, len(self.base) - 1)
                on = self.check[there] == state
                state, at = there[on], at[on]
            counts += np.bincount(state, minlength=len(counts))
            more = at + k < len(word) - 1
            more[more] = line.joined[at[more] + k]
            state, at = state[more], at[more]


def task_counts(documents: DataFrame, trie: Broadcast[Trie], longest: int, totals: bool) -> DataFrame:
    """lang, phrase and n: how often each task meets the phrases of ``trie`` and, on request, any word."""
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        own = trie.value
        counts, words = np.zeros(len(own.base), np.int64), {}
        for line in _lines(batches):
            own.count(line, longest, counts)
            for at, n in zip(*np.unique(line.lang, return_counts=True), strict=True):
                lang = line.langs[at].as_py()
                words[lang] = words.get(lang, 0) + int(n)
        some = np.flatnonzero((counts > 0) & (own.phrase_at >= 0))
        which = pa.array(own.phrase_at[some])
        names = ["lang", "phrase", "n"]
        yield pa.RecordBatch.from_arrays([own.langs.take(which), own.phrases.take(which), pa.array(counts[some])], names)
        if totals:
            yield pa.RecordBatch.from_arrays(
                [pa.array(list(words), pa.string()), pa.nulls(len(words), pa.string()),
                 pa.array(list(words.values()), pa.int64())], names)

    return _one_task_per_core(documents).mapInArrow(count, "lang string, phrase string, n bigint")


def phrase_counts(documents: DataFrame, least: int = LEAST, longest: int = LONGEST) -> DataFrame:
    """lang, phrase and n of all phrases with ``least`` occurrences or more, counted exactly. A row
    without a phrase has the number of all words of the language."""
    spark = documents.sparkSession
    listed = candidates(documents, least, longest)
    passes, found = listed.count() // TRIE_PHRASES + 1, None
    for k in range(passes):
        trie = Trie(listed.where(F.pmod(F.xxhash64("lang", "phrase"), F.lit(passes)) == k).toArrow())
        shared = spark.sparkContext.broadcast(trie)
        sums = task_counts(documents, shared, longest, totals=k == 0).groupBy("lang", "phrase").agg(
            F.sum("n").alias("n")).where((F.col("n") >= least) | F.col("phrase").isNull())
        done = store(sums, "phrase-counts")
        shared.unpersist()
        found = done if found is None else found.unionByName(done)
    return found


def collocations(documents: DataFrame, least: int = LEAST, longest: int = LONGEST, top: int = TOP) -> DataFrame:
    """The ``top`` phrases of each language: lang, rank, phrase, a, l, r, n, score.

    Texts (``text, lang``) are lower-cased in A-Z and cut at punctuation and line breaks; words are
    what blanks and tabs separate. NULL texts have none, a NULL language is ``und``. A phrase that
    occurs ``a`` times scores 1000 a n / (l r), rounded down, where n is the number of all words and l
    and r are the counts of its parts at the cut that scores lowest. A phrase that always occurs
    within a longer one is left out. Ties rank by a, then by the phrase itself.
    """
    counts = phrase_counts(documents.select("text", "lang"), least, longest)
    words = F.split("phrase", " ", -1)
    total = counts.where("phrase is null").select("lang", F.col("n").alias("all_words"))
    parts = counts.where("phrase is not null")
    phrases = parts.select("lang", "phrase", F.col("n").alias("a"), words.alias("w")).where(F.size("w") > 1)

    def joined(first, length) -> F.Column:
        return F.array_join(F.slice("w", first, length), " ")

    cut = phrases.select("lang", "phrase", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w") - 1)).alias("k"))
    cut = cut.select("lang", "phrase", "a", "k", joined(F.lit(1), F.col("k")).alias("left"),
                     joined(F.col("k") + 1, F.size("w") - F.col("k")).alias("right"))
    for side, name in (("left", "l"), ("right", "r")):
        cut = cut.join(parts.select("lang", F.col("phrase").alias(side), F.col("n").alias(name)), ["lang", side])
    # Products of two counts may pass 64 bits, so they are decimals.
    a, n, left, right = (F.col(c).cast("decimal(17,0)") for c in ("a", "all_words", "l", "r"))
    cut = cut.join(F.broadcast(total), "lang").withColumn("over", a * n * F.lit(1000)).withColumn("under", left * right)
    cut = cut.withColumn("score", F.expr("over div under"))
    scored = cut.groupBy("lang", "phrase", "a", F.col("all_words").alias("n")).agg(
        F.min(F.struct("score", "k", "l", "r")).alias("cut"))

    inner = phrases.select("lang", "a", "w", F.explode(F.sequence(F.lit(1), F.size("w"))).alias("first"))
    inner = inner.select("lang", "a", "w", "first", F.explode(
        F.sequence(F.lit(1), F.size("w") - F.col("first") + 1)).alias("length")).where("length between 2 and size(w) - 1")
    inner = inner.groupBy("lang", joined(F.col("first"), F.col("length")).alias("phrase")).agg(F.max("a").alias("longer"))
    own = scored.join(inner, ["lang", "phrase"], "left").where("longer is null or longer < a").select(
        "lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    by_score = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return own.withColumn("rank", F.row_number().over(by_score).cast("long")).where(F.col("rank") <= top).select(
        "lang", "rank", "phrase", "a", "l", "r", "n", "score")


def run_collocations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The 2,000 strongest phrases of each language: lang, rank, phrase, a, l, r, n, score."""
    return collocations(read_table(spark, source_dir, "documents"))
