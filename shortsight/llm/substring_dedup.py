"""Removal of long passages that a document with a smaller id holds too.

Every 50-byte string of the corpus is a suffix cut to its first 50 bytes. Suffixes are sorted
into buckets, and all suffixes of one bucket are looked at together, a range of buckets at a time,
so memory and storage stay bounded. Most suffixes never get there: positions in a difference
cover modulo 21 are ranked first by the 30 bytes that follow. Whatever distance two equal
50-byte strings lie apart, some position inside both is in the cover at the same place, so a
suffix without a shared cover position in reach has no twin. Strings are compared by 64-bit
hashes, which order them within a bucket.

Texts travel in chunks of a few megabytes, each one compressed row; per chunk and bucket the
sorted hashes are one row too, and the answer is one bit per hash.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table, store
from shortsight.llm.text_arrays import flat_bytes, slices, window_hashes

LENGTH = 50
#: Every distance modulo PERIOD is a difference of two members of COVER.
PERIOD, COVER = 21, (0, 1, 4, 14, 16)
COVER_LENGTH = LENGTH - PERIOD + 1
CHUNK_BYTES = 4 << 20
#: Text whose hashes share one bucket, about.
BUCKET_BYTES = 8 << 20
#: Ranges of buckets that are sorted one after the other.
PASSES = 3

_CHUNK = "chunk bigint, doc_ids array<bigint>, sizes array<bigint>, text binary"
_KEYS = "bucket int, chunk bigint, hashes binary, docs binary"
_MARKS = "chunk bigint, bucket int, marks binary"
_LAST = np.iinfo(np.int64).max  # stands for a NULL doc_id


def _squeeze(values: np.ndarray) -> bytes:
    """Whole numbers as compressed byte planes."""
    import zstandard

    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    return zstandard.ZstdCompressor(level=1).compress(planes[planes.any(axis=1)[::-1].cumsum()[::-1] > 0
                                                             ].tobytes()) if len(values) else b""


def _expand(packed: bytes, n: int) -> np.ndarray:
    import zstandard

    out = np.zeros((n, 8), np.uint8)
    if n and packed:
        planes = np.frombuffer(zstandard.ZstdDecompressor().decompress(packed), np.uint8).reshape(-1, n)
        out[:, :len(planes)] = planes.T
    return out.reshape(-1).view("<u8")


def _table(schema_of: list[tuple[str, pa.DataType]], columns: list[list]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(c, t) for c, (_, t) in zip(columns, schema_of, strict=True)], [n for n, _ in schema_of])


def _pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Documents as chunks, within each in doc_id order."""
    import zstandard

    nth = TaskContext.get().partitionId() << 32
    for batch in batches:
        first = 0
        for part in slices(batch.column("text"), CHUNK_BYTES):
            ids = batch.column("doc_id").slice(first, len(part)).fill_null(_LAST).to_numpy()
            first += len(part)
            order = np.argsort(ids, kind="stable")
            data, where = flat_bytes(part.take(pa.array(order)))
            yield _table([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                          ("sizes", pa.list_(pa.int64())), ("text", pa.binary())],
                         [[nth], [ids[order]], [np.diff(where)],
                          [zstandard.ZstdCompressor(level=3).compress(data.tobytes())]])
            nth += 1


class Chunk:
    """An unpacked chunk: its bytes, and per byte the place of its document in the chunk."""

    def __init__(self, row: dict):
        import zstandard

        self.key = row["chunk"]
        self.ids = np.array(row["doc_ids"], np.int64)
        self.sizes = np.array(row["sizes"], np.int64)
        self.data = np.frombuffer(zstandard.ZstdDecompressor().decompress(row["text"]), np.uint8)
        self.ends = np.cumsum(self.sizes)
        self.left = np.repeat(self.ends, self.sizes) - np.arange(len(self.data))
        self.doc = np.repeat(np.arange(len(self.ids), dtype=np.int32), self.sizes)

    def strings(self, places: np.ndarray, length: int, chosen: range | None = None, shift: int = 0):
        """The distinct strings at ``places``: sorted hashes, the first document of each, and
        which one each place has. With ``chosen``, only those in these buckets."""
        hashes = window_hashes(self.data, length)[places]
        if chosen is not None:
            bucket = hashes >> np.uint64(shift)
            own = (bucket >= chosen.start) & (bucket < chosen.stop)
            hashes, places = hashes[own], places[own]
        order = np.argsort(hashes)
        ranked = hashes[order]
        fresh = np.append(True, ranked[1:] != ranked[:-1])[:len(ranked)]
        which = np.empty(len(order), np.int64)
        which[order] = np.cumsum(fresh) - 1
        docs = self.doc[places[order]]
        first = np.minimum.reduceat(docs, np.flatnonzero(fresh)) if len(docs) else docs
        return ranked[fresh], first, which

    def cover(self) -> np.ndarray:
        chosen = np.zeros(PERIOD, bool)
        chosen[list(COVER)] = True
        inside = np.resize(chosen, len(self.data)) & (self.left >= COVER_LENGTH)
        return np.flatnonzero(inside)

    def suspects(self, marks: dict[int, bytes], shift: int) -> np.ndarray:
        """Where 50-byte strings start that reach over a shared cover position, as a mask."""
        places = self.cover()
        hashes, first, which = self.strings(places, COVER_LENGTH)
        shared = _read_marks(hashes, marks, shift)
        shared[which[self.doc[places] != first[which]]] = True  # in two documents of this chunk
        near = np.zeros(len(self.data) + PERIOD + 1, np.int32)
        near[places[shared[which]] + 1] = 1
        near = np.cumsum(near)
        return (near[PERIOD:-1] > near[:-PERIOD - 1]) & (self.left >= LENGTH)


def _buckets(hashes: np.ndarray, shift: int) -> Iterator[tuple[int, slice]]:
    """Each bucket, by the leading bits of the hashes, with its part of the sorted hashes."""
    bucket = (hashes >> np.uint64(shift)).astype(np.int64)
    edges = np.flatnonzero(np.diff(bucket)) + 1
    for a, b in zip([0, *edges], [*edges, len(bucket)], strict=True):
        if b > a:
            yield int(bucket[a]), slice(a, b)


def _read_marks(hashes: np.ndarray, marks: dict[int, bytes], shift: int) -> np.ndarray:
    out = np.zeros(len(hashes), bool)
    for bucket, part in _buckets(hashes, shift):
        if bucket in marks:
            out[part] = np.unpackbits(np.frombuffer(marks[bucket], np.uint8), count=part.stop - part.start)
    return out


def _rank(group: pa.Table) -> pa.Table:
    """One bucket of strings from all chunks: per chunk, which of its strings are in another chunk
    (no documents given), or in a document before the chunk's first one."""
    rows = group.to_pylist()
    counts = [int.from_bytes(r["hashes"][:8], "little") for r in rows]
    keys = np.concatenate([np.cumsum(_expand(r["hashes"][8:], n), dtype=np.uint64)
                           for r, n in zip(rows, counts, strict=True)])
    ends = np.cumsum(counts)
    if rows[0]["docs"] is None:
        order = np.argsort(keys)
        same = np.append(False, keys[order[1:]] == keys[order[:-1]])
        found = same | np.append(same[1:], False)
    else:
        docs = np.concatenate([_expand(r["docs"], n) for r, n in zip(rows, counts, strict=True)]).view(np.int64)
        order = np.argsort(keys)
        fresh = np.append(True, np.diff(keys[order]) != 0)
        least = np.minimum.reduceat(docs[order], np.flatnonzero(fresh))[np.cumsum(fresh) - 1]
        found = docs[order] > least
    marks = np.zeros(len(keys), bool)
    marks[order] = found
    some = [k for k, n in enumerate(counts) if marks[ends[k] - n:ends[k]].any()]
    return pa.table({
        "chunk": pa.array([rows[k]["chunk"] for k in some], pa.int64()),
        "bucket": pa.array([rows[k]["bucket"] for k in some], pa.int32()),
        "marks": pa.array([np.packbits(marks[ends[k] - counts[k]:ends[k]]).tobytes() for k in some],
                          pa.binary())})


def _each(chunks: DataFrame, schema: str, work: Callable[[Chunk, dict], Iterator[pa.RecordBatch]]):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(len(batch)):
                row = batch.slice(at, 1).to_pylist()[0]
                yield from work(Chunk(row), row)

    return chunks.mapInArrow(run, schema)


def _marks(row: dict, column: str) -> dict[int, bytes]:
    return {m["bucket"]: m["marks"] for m in row[column] or []}


def _key_rows(chunk: Chunk, hashes: np.ndarray, docs: np.ndarray | None,
              shift: int) -> Iterator[pa.RecordBatch]:
    for bucket, part in _buckets(hashes, shift):
        own = hashes[part]
        steps = np.append(own[:1], np.diff(own))
        yield _table([("bucket", pa.int32()), ("chunk", pa.int64()), ("hashes", pa.binary()),
                      ("docs", pa.binary())],
                     [[bucket], [chunk.key], [len(own).to_bytes(8, "little") + _squeeze(steps)],
                      [None if docs is None else _squeeze(docs[part])]])


def _suspect_places(chunk: Chunk, row: dict) -> np.ndarray:
    import zstandard

    mask = zstandard.ZstdDecompressor().decompress(row["suspects"])
    return np.flatnonzero(np.unpackbits(np.frombuffer(mask, np.uint8), count=len(chunk.data)))


def _with_marks(chunks: DataFrame, marks: DataFrame, column: str) -> DataFrame:
    own = marks.groupBy("chunk").agg(F.collect_list(F.struct("bucket", "marks")).alias(column))
    return chunks.join(own, "chunk", "left")


def find_repeats(documents: DataFrame) -> DataFrame:
    """Per row of ``documents`` (doc_id, text): doc_id, n_bytes, spans (start, length) and kept.

    ``spans`` are the longest runs of bytes that lie in a 50-byte string which also starts in a
    document with a smaller doc_id, and ``kept`` are the other bytes. Strings are judged on the
    texts as given. A NULL text is empty. A NULL doc_id counts as larger than any other, and rows
    that repeat a doc_id don't take from one another.
    """
    size = documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    bits = max(2, (size // BUCKET_BYTES).bit_length())
    shift = 64 - bits
    chunks = store(documents.select("doc_id", "text").mapInArrow(_pack, _CHUNK), "repeats")

    def cover_keys(chunk: Chunk, _: dict) -> Iterator[pa.RecordBatch]:
        # Fewer bits will do here: a chance match costs a look at the 50 bytes, nothing more.
        yield from _key_rows(chunk, chunk.strings(chunk.cover(), COVER_LENGTH)[0], None, shift)

    shared = store(_each(chunks, _KEYS, cover_keys).groupBy("bucket").applyInArrow(_rank, _MARKS), "repeats")

    def mark(chunk: Chunk, row: dict) -> Iterator[pa.RecordBatch]:
        import zstandard

        mask = np.packbits(chunk.suspects(_marks(row, "shared"), shift)).tobytes()
        yield _table([("chunk", pa.int64()), ("doc_ids", pa.list_(pa.int64())),
                      ("sizes", pa.list_(pa.int64())), ("text", pa.binary()), ("suspects", pa.binary())],
                     [[row["chunk"]], [row["doc_ids"]], [row["sizes"]], [row["text"]],
                      [zstandard.ZstdCompressor(level=1).compress(mask)]])

    chunks = store(_each(_with_marks(chunks, shared, "shared"), f"{_CHUNK}, suspects binary", mark), "repeats")
    earlier = None
    for k in range(PASSES):
        chosen = range((k << bits) // PASSES, ((k + 1) << bits) // PASSES)

        def keys(chunk: Chunk, row: dict, chosen: range = chosen) -> Iterator[pa.RecordBatch]:
            hashes, first, _ = chunk.strings(_suspect_places(chunk, row), LENGTH, chosen, shift)
            yield from _key_rows(chunk, hashes, chunk.ids[first], shift)

        found = store(_each(chunks, _KEYS, keys).groupBy("bucket").applyInArrow(_rank, _MARKS), "repeats")
        earlier = found if earlier is None else earlier.unionByName(found)

    def cut(chunk: Chunk, row: dict) -> Iterator[pa.RecordBatch]:
        places = _suspect_places(chunk, row)
        hashes, first, which = chunk.strings(places, LENGTH)
        before = _read_marks(hashes, _marks(row, "earlier"), shift)[which]
        before |= chunk.ids[chunk.doc[places]] > chunk.ids[first[which]]
        edge = np.zeros(len(chunk.data) + 1, np.int64)
        edge[places[before]] += 1  # places are distinct
        edge[places[before] + LENGTH] -= 1
        gone = np.cumsum(edge)[:-1] > 0
        starts = gone.copy()
        starts[1:] &= ~gone[:-1] | (np.diff(chunk.doc) != 0)
        starts = np.flatnonzero(starts)
        stops = gone.copy()
        stops[:-1] &= ~gone[1:] | (np.diff(chunk.doc) != 0)
        lengths = np.flatnonzero(stops) - starts + 1
        begins = chunk.ends - chunk.sizes
        rows = np.searchsorted(starts, np.append(begins, len(gone)))
        spans = pa.StructArray.from_arrays(
            [pa.array(starts - begins[chunk.doc[starts]]), pa.array(lengths)], ["start", "length"])
        kept = np.append(0, np.cumsum(~gone))[np.append(begins, len(gone))]
        yield pa.RecordBatch.from_arrays(
            [pa.array([None if i == _LAST else i for i in chunk.ids.tolist()], pa.int64()),
             pa.array(chunk.sizes), pa.ListArray.from_arrays(pa.array(rows.astype(np.int32)), spans),
             pa.Array.from_buffers(pa.large_binary(), len(chunk.ids), [
                 None, pa.py_buffer(kept.astype(np.int64)), pa.py_buffer(chunk.data[~gone])]
                 ).cast(pa.binary())], ["doc_id", "n_bytes", "spans", "kept"])

    return _each(_with_marks(chunks, earlier, "earlier"), "doc_id bigint, n_bytes bigint, "
                 "spans array<struct<start: bigint, length: bigint>>, kept binary", cut)


def run_substring_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What all documents repeat of earlier ones: doc_id, n_bytes, n_removed, n_spans, kept_sha256."""
    found = find_repeats(read_table(spark, source_dir, "documents"))
    return found.select("doc_id", "n_bytes", (F.col("n_bytes") - F.octet_length("kept")).alias("n_removed"),
                        F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
