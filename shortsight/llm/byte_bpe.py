"""Byte-level BPE: token ids of whole texts and back, on a sentencepiece model built here.

A rank file lists every token's bytes with its merge rank. Each byte is mapped to one
character, so that a token becomes a sentencepiece piece; its score is the negative rank,
which makes sentencepiece merge the lowest rank first. Texts are cut by the vocabulary's
split pattern and every cut is encoded by itself. Decoding maps ids back to their bytes.
"""

from __future__ import annotations

import base64
import os
import struct
from array import array
from collections.abc import Iterator
from functools import lru_cache
from itertools import chain, islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shortsight.llm.common import read_table
from shortsight.llm.text_arrays import (
    TokenCache,
    Words,
    byte_set,
    flat_bytes,
    gather,
    int_lists,
    marks_after_letters,
    number,
    slices,
)

#: Split pattern that belongs to the byte-level rank files.
SPLIT_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+"
                 r"|\s+(?!\S)|\s+")
RANK_FILE = "byte_bpe_50k.tiktoken"
ENCODED_AT_ONCE = 10_000

_VISIBLE_ASCII = byte_set((33, 126))

# Byte b is written as the b-th character of the braille block, which has exactly 256.
_BYTE_TO_CHAR = {b: chr(0x2800 + b) for b in range(256)}


def read_ranks(path: str) -> list[bytes]:
    """The tokens of a rank file, ordered by rank; ranks must run from 0 without gaps."""
    pairs = [line.split() for line in Path(path).read_bytes().splitlines() if line.strip()]
    tokens = {int(rank): base64.b64decode(token) for token, rank in pairs}
    if sorted(tokens) != list(range(len(tokens))):
        raise ValueError(f"{path}: ranks have gaps")
    return [tokens[i] for i in range(len(tokens))]


def serialise_model(tokens: list[bytes]) -> bytes:
    """A sentencepiece BPE model (protocol buffer) whose piece i is ``tokens[i]``."""
    def varint(n: int) -> bytes:
        out = bytearray()
        while n > 127:
            out.append(n & 127 | 128)
            n >>= 7
        return bytes(out) + bytes([n])

    def number(field: int, value: int) -> bytes:
        return varint(field << 3) + varint(value)

    def block(field: int, body: bytes) -> bytes:
        return varint(field << 3 | 2) + varint(len(body)) + body

    def piece(text: str, score: float, kind: int) -> bytes:
        return block(1, block(1, text.encode()) + varint(2 << 3 | 5) + struct.pack("<f", score)
                     + number(3, kind))

    normal, unknown, bpe = 1, 2, 2
    pieces = [piece("".join(map(_BYTE_TO_CHAR.get, token)), -rank, normal)
              for rank, token in enumerate(tokens)]
    pieces.append(piece("<unk>", 0.0, unknown))
    none = (1 << 64) - 1  # minus one
    trainer = (number(3, bpe) + number(4, len(pieces)) + number(40, len(tokens))
               + number(41, none) + number(42, none) + number(43, none))
    # Identity: no character map, no added or removed white space.
    normalizer = block(1, b"identity") + number(3, 0) + number(4, 0) + number(5, 0)
    return b"".join(pieces) + block(2, trainer) + block(3, normalizer)


def _little_endian(ids: list[int]) -> bytes:
    return array("i", ids).tobytes()


class Codec:
    """Encodes and decodes texts with one rank file."""

    def __init__(self, path: str, pattern: str = SPLIT_PATTERN):
        import regex
        import sentencepiece

        self.tokens = read_ranks(path)
        self.model = sentencepiece.SentencePieceProcessor(
            model_proto=serialise_model(self.tokens))
        self.cut = regex.compile(pattern).findall
        self.cache = TokenCache(self.encode_pieces)
        self.pool = np.frombuffer(b"".join(self.tokens), np.uint8)
        self.sizes = np.array([len(t) for t in self.tokens])
        self.begins = np.cumsum(self.sizes) - self.sizes

    def encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        """Ids of each piece, whose matches of the split pattern are encoded one by one."""
        cuts, counts = [], []
        for piece in pieces:
            own = self.cut(piece.decode())
            cuts += own
            counts.append(len(own))
        mapped = [c.encode().decode("latin-1").translate(_BYTE_TO_CHAR) for c in cuts]
        ids = chain.from_iterable(
            map(_little_endian, self.model.encode(mapped[i:i + ENCODED_AT_ONCE], num_threads=1))
            for i in range(0, len(mapped), ENCODED_AT_ONCE))
        return [next(ids) if n == 1 else b"".join(islice(ids, n)) for n in counts]

    def encode(self, texts: pa.Array) -> pa.Array:
        return int_lists([self.cache.ids(pieces_before_spaces(part)) for part in slices(texts)])

    def decode(self, rows: pa.Array) -> pa.Array:
        """The bytes of each row of ids."""
        ids = rows.flatten().to_numpy()
        size = self.sizes[ids]
        ends = np.append(0, np.cumsum(size))
        counts = pa.compute.fill_null(pa.compute.list_value_length(rows), 0).to_numpy(
            zero_copy_only=False)
        offsets = ends[np.append(0, np.cumsum(counts))]
        data = gather(self.pool, self.begins[ids], size)
        return pa.Array.from_buffers(pa.large_binary(), len(rows),
                                     [None, pa.py_buffer(offsets), pa.py_buffer(data)])


def pieces_before_spaces(texts: pa.Array) -> Words:
    """Texts cut before each space that follows an ASCII character other than white space,
    and before each punctuation mark that follows an ASCII letter.

    No match of the split pattern reaches across such a place, so the pieces can be
    encoded apart, and most of them recur.
    """
    data, where = flat_bytes(texts)
    start = np.zeros(len(data) + 1, dtype=bool)
    start[1:-1] = (data[1:] == 32) & _VISIBLE_ASCII[data[:-1]] | marks_after_letters(data)
    start[where] = True
    starts = np.flatnonzero(start[:-1])
    return number(data, starts, np.searchsorted(starts, where))


@lru_cache(maxsize=2)
def codec(path: str, pattern: str) -> Codec:
    """One codec per worker process and vocabulary."""
    return Codec(path, pattern)


def encode(text: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Token ids of a text column as array<int>; a NULL text has no ids."""
    @F.arrow_udf("array<int>")
    def ids_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own = codec(path, pattern)
        try:
            for texts in batches:
                yield own.encode(texts)
        finally:
            own.cache.clear()

    return ids_of(text)


def decode(ids: Column, path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """The bytes that an array<int> of token ids stands for; NULL ids give no bytes."""
    @F.arrow_udf("binary")
    def bytes_of(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for rows in batches:
            yield codec(path, pattern).decode(rows).cast(pa.binary())

    return bytes_of(ids)


def round_trip(documents: DataFrame, path: str) -> DataFrame:
    """``documents`` with ``token_ids`` and ``decoded``, the bytes those ids stand for.

    Columns of these names are replaced. A NULL or empty text has no ids and no bytes;
    repeated rows each get their own result.
    """
    @F.arrow_udf("struct<token_ids: array<int>, decoded: binary>")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        own, names = codec(path, SPLIT_PATTERN), ["token_ids", "decoded"]
        try:
            for texts in batches:
                for part in slices(texts, 4 << 20):
                    ids = own.encode(part)
                    yield pa.StructArray.from_arrays([ids, own.decode(ids).cast(pa.binary())], names)
        finally:
            own.cache.clear()

    return documents.withColumn("_both", both("text")).withColumns({
        "token_ids": F.col("_both.token_ids"), "decoded": F.col("_both.decoded")}).drop("_both")


def vocabulary_path(folder: str | None = None, name: str = RANK_FILE) -> str:
    """A vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def token_digests(encoded: DataFrame) -> DataFrame:
    """Per document the number of ids and digests of the ids and of the decoded bytes."""
    return encoded.select(
        "doc_id", F.size("token_ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"))


def run_byte_bpe(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded and decoded: doc_id, n_tokens, ids_sha256, decoded_sha256."""
    documents = read_table(spark, source_dir, "documents").select("doc_id", "text")
    return token_digests(round_trip(documents, vocabulary_path()))
