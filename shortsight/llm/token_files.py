"""Token-id files in bit planes: a corpus as one id sequence, stored in fixed-size blocks.

Documents are laid out in ascending doc_id order, each followed by an end id. A file holds
the blocks of one contiguous range of documents. In a block of ``BLOCK_IDS`` ids, bit k of
all ids forms plane k; planes that are all zero are left out and the others are compressed
with zstandard. Beside its planes a block lists the documents it holds ids of, with their
place in the file: the index by which a reader finds a document without unpacking others.

Spark writes the files (Parquet rows hold the compressed planes), so a task that is run again
replaces its own output, and any store that Spark reaches will do.
"""

from __future__ import annotations

import os
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from shortsight.llm.common import read_table
from shortsight.llm.text_arrays import (
    LOWER,
    TokenCache,
    Words,
    byte_set,
    flat_bytes,
    marks_after_letters,
    number,
    slices,
    word_mask,
)
from shortsight.session import new_run_folder

BLOCK_IDS = 1 << 16
END_ID = 2
TOKENIZER_FILE = "word_bpe_49k.json"
FILE_TEXT_BYTES = 64 << 20
ENCODED_BYTES = 2 << 20  # text that is cut into pieces at a time

_BLANKS = byte_set((9, 10), (13, 13), (32, 32))
_MARK = "\x02"  # stands between pieces that are encoded together
_TOGETHER = 256

BLOCK_SCHEMA = """file int, block_start bigint, n_ids int, planes array<binary>,
    doc_ids array<bigint>, doc_starts array<bigint>, doc_lengths array<bigint>"""


def pieces(texts: pa.Array) -> Words:
    """Texts cut at blanks and before punctuation that follows a letter, A-Z lower-cased.

    A capital right before a character beyond ASCII stays: the tokenizer composes letters with
    their marks before it lower-cases, and some pairs exist as one character only in lower case.
    """
    data, where = flat_bytes(texts)
    kept, starts = word_mask(data, where, ~_BLANKS)
    first = np.zeros(len(data), bool)
    first[starts] = True
    first[1:] |= marks_after_letters(data)
    starts = np.flatnonzero(first)
    before = np.cumsum(kept, dtype=np.int64)
    own = np.where(np.append(data[1:] > 127, False)[:len(data)], data, LOWER[data])
    return number(own[kept], before[starts] - 1, np.searchsorted(starts, where))


@lru_cache(maxsize=2)
def word_tokens(path: str) -> TokenCache:
    """Ids by piece. The tokenizer lower-cases texts, drops white space and never joins text
    across it or letters with punctuation behind them, so pieces can be encoded apart."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True

    def own(texts: list[str]) -> list[np.ndarray]:
        return [np.array(e.ids, "<i4") for e in model.encode_batch(texts, add_special_tokens=False)]

    (mark,) = own([_MARK])

    def encode(pieces: list[bytes]) -> list[bytes]:
        texts = [p.decode() for p in pieces]
        out: list[bytes] = []
        for i in range(0, len(texts), _TOGETHER):
            part = texts[i:i + _TOGETHER]
            (ids,) = own([f" {_MARK} ".join(part)])
            cuts = np.flatnonzero(ids == mark[0])
            if len(mark) == 1 and len(cuts) == len(part) - 1:
                first = np.append(0, cuts + 1)
                last = np.append(cuts, len(ids))
                out += [ids[a:b].tobytes() for a, b in zip(first, last, strict=True)]
            else:  # a piece holds the mark itself
                out += [x.tobytes() for x in own(part)]
        return out

    return TokenCache(encode)


def pack_block(ids: np.ndarray) -> list[bytes]:
    """The bit planes of a block, lowest bit first, up to the highest that is used."""
    import zstandard

    pack = zstandard.ZstdCompressor(level=3).compress
    used = int(ids.max()).bit_length() if len(ids) else 0
    values = ids.astype("<u4")
    return [pack(np.packbits((values >> k & 1).astype(np.uint8)).tobytes()) for k in range(used)]


def unpack_block(planes: list[bytes], n_ids: int) -> np.ndarray:
    import zstandard

    unpack = zstandard.ZstdDecompressor().decompress
    ids = np.zeros(n_ids, "<u4")
    for k, plane in enumerate(planes):
        ids |= np.unpackbits(np.frombuffer(unpack(plane), np.uint8), count=n_ids).astype("<u4") << k
    return ids


def write_token_files(documents: DataFrame, folder: str, tokenizer: str, end_id: int = END_ID,
                      block_ids: int = BLOCK_IDS, file_bytes: int = FILE_TEXT_BYTES) -> None:
    """Encode ``doc_id, text`` rows and write them to ``folder`` in ascending doc_id order.

    A NULL or empty text is stored as its end id alone. Rows with a NULL doc_id come first;
    rows that repeat a doc_id are stored one after another. ``file_bytes`` is the text that
    goes into one file, about.
    """
    files = (documents.agg(F.sum(F.octet_length("text"))).first()[0] or 0) // file_bytes + 1

    def blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cache, file = word_tokens(tokenizer), TaskContext.get().partitionId()
        ids = np.zeros(0, "<u4")
        block, at, index = 0, 0, []  # at: ids of all documents so far

        def row(part: np.ndarray) -> pa.RecordBatch:
            nonlocal index
            end = block * block_ids + len(part)
            here = [x for x in index if x[1] < end]
            index = [x for x in here if x[1] + x[2] > end] + index[len(here):]
            cells = [file, block * block_ids, len(part), pack_block(part), *map(list, zip(*here, strict=True))]
            cells += [[]] * (7 - len(cells))
            return pa.RecordBatch.from_arrays(
                [pa.array([c], t) for c, t in zip(cells, _BLOCK_TYPES, strict=True)], _BLOCK_NAMES)

        for batch in batches:
            for first, texts in _numbered(slices(batch.column("text"), ENCODED_BYTES)):
                own, starts = cache.ids(pieces(texts))
                # Every document gets its end id behind its own ids.
                own = np.insert(own.astype("<u4"), starts[1:], end_id)
                starts = starts + np.arange(len(starts))
                keys = batch.column("doc_id").slice(first, len(texts)).to_pylist()
                index += zip(keys, (at + starts[:-1]).tolist(), np.diff(starts).tolist(),
                             strict=True)
                at += len(own)
                ids = np.concatenate([ids, own])
                whole = len(ids) // block_ids * block_ids
                for part in ids[:whole].reshape(-1, block_ids):
                    yield row(part)
                    block += 1
                ids = ids[whole:]
        if len(ids):
            yield row(ids)

    (documents.select("doc_id", "text").repartitionByRange(files, "doc_id")
     .sortWithinPartitions("doc_id").mapInArrow(blocks, BLOCK_SCHEMA)
     .write.option("compression", "none").parquet(folder))


_BLOCK_NAMES = ["file", "block_start", "n_ids", "planes", "doc_ids", "doc_starts", "doc_lengths"]
_BLOCK_TYPES = [pa.int32(), pa.int64(), pa.int32(), pa.list_(pa.binary()),
                *[pa.list_(pa.int64())] * 3]


def _numbered(parts: Iterator[pa.Array]) -> Iterator[tuple[int, pa.Array]]:
    """Each part with the number of rows before it."""
    first = 0
    for part in parts:
        yield first, part
        first += len(part)


def _documents_in(blocks: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The part of each document that each block holds."""
    for batch in blocks:
        for row in batch.to_pylist():
            ids = unpack_block(row["planes"], row["n_ids"])
            first = row["block_start"]
            begin, length = (np.array(row[c], np.int64) for c in ("doc_starts", "doc_lengths"))
            low = np.maximum(begin, first) - first
            high = np.minimum(begin + length, first + len(ids)) - first
            held = [ids[a:b].tobytes() for a, b in zip(low, high, strict=True)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(
                    (row["doc_ids"], [row["file"]] * len(held), begin, length, low + first, held),
                    _PART_TYPES, strict=True)], _PART_NAMES)


PART_SCHEMA = "doc_id bigint, file int, doc_start bigint, n_ids bigint, part_start bigint, ids binary"
_PART_NAMES = ["doc_id", "file", "doc_start", "n_ids", "part_start", "ids"]
_PART_TYPES = [pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """The documents stored in ``folder``: doc_id, start (ids of all documents before it),
    n_tokens and ids, little-endian unsigned 32-bit numbers that end with the end id.

    Only documents that reach over several blocks are shuffled to put them together.
    """
    stored = spark.read.schema(BLOCK_SCHEMA).parquet(folder)
    sizes = stored.groupBy("file").agg(F.sum("n_ids").alias("size"))
    # One row of two numbers per file of many megabytes: small enough to sum in one task and
    # to broadcast at any corpus size.
    before = F.broadcast(sizes.select("file", (
        F.sum("size").over(Window.orderBy("file")) - F.col("size")).alias("before")))
    parts = stored.mapInArrow(_documents_in, PART_SCHEMA)
    is_whole = F.octet_length("ids") == F.col("n_ids") * 4
    ordered = F.array_sort(F.collect_list(F.struct("part_start", "ids")))
    joined = parts.where(~is_whole).groupBy("doc_id", "file", "doc_start", "n_ids").agg(
        F.unhex(F.array_join(F.transform(ordered, lambda x: F.hex(x["ids"])), "")).alias("ids"))
    documents = parts.where(is_whole).drop("part_start").unionByName(joined)
    return documents.join(before, "file").select(
        "doc_id", (F.col("before") + F.col("doc_start")).alias("start"),
        F.col("n_ids").alias("n_tokens"), "ids")


def run_token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write every document's ids to token files and check them in as read back: doc_id,
    start, n_tokens, ids_crc32."""
    documents = read_table(spark, source_dir, "documents")
    folder = new_run_folder(spark, "token-files")
    write_token_files(documents, folder, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE))
    return read_token_files(spark, folder).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32"))
