"""Token ids against the tokenizer libraries, on odd texts and exact round trips."""

import os

import numpy as np

from shortsight.llm import byte_bpe, token_files

TEXTS = ["", None, " ", "\n\n  two  lines \r\n", "don't, 'sll I'M, x's. (a)b", "naïve Straße, 日本語 текст",
         "  wide　 blanks  .", "a\x02b \x02 c", "<|endoftext|> 12,345", "é ́x 😀😀 ,😀",
         "H\u0331 J\u030c T\u0308 W\u030a Y\u030a", "h\u0331 j\u030c t\u0308 w\u030a y\u030a", "ABH\u0301\u0331X",
         "word " * 3000, "a" * 4000, "Same text", "Same text"]


def _documents(spark):
    rows = [(i, t, "clash") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id bigint, text string, decoded string")


def test_byte_bpe_matches_tiktoken_and_decodes(spark):
    import tiktoken

    path = byte_bpe.vocabulary_path()
    own = tiktoken.Encoding("own", pat_str=byte_bpe.SPLIT_PATTERN, special_tokens={}, mergeable_ranks={
        token: rank for rank, token in enumerate(byte_bpe.read_ranks(path))})
    for row in byte_bpe.round_trip(_documents(spark), path).collect():
        text = row.text or ""
        assert row.token_ids == own.encode_ordinary(text), text[:40]
        assert bytes(row.decoded) == text.encode()
    assert byte_bpe.round_trip(_documents(spark).limit(0), path).count() == 0


def test_token_files_give_back_every_id_in_order(spark, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], token_files.TOKENIZER_FILE)
    model = Tokenizer.from_file(path)
    model.encode_special_tokens = True
    folder = str(tmp_path / "ids")
    # Small blocks and files, so that documents reach over several blocks.
    token_files.write_token_files(_documents(spark), folder, path, block_ids=64, file_bytes=5000)
    before = 0
    for row in sorted(token_files.read_token_files(spark, folder).collect()):
        ids = model.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids + [token_files.END_ID]
        assert np.frombuffer(row.ids, "<u4").tolist() == ids
        assert (row.start, row.n_tokens) == (before, len(ids))
        before += len(ids)


def test_planes_hold_any_id():
    ids = np.array([0, 1, 2**31, 2**32 - 1, 7], "<u4")
    assert (token_files.unpack_block(token_files.pack_block(ids), 5) == ids).all()


def test_forgotten_pieces_are_encoded_again():
    import pyarrow as pa

    from shortsight.llm.text_arrays import TokenCache, byte_set, words

    cache = TokenCache(lambda pieces: [np.frombuffer(p, np.uint8).astype("<i4").tobytes() for p in pieces], most=4)
    for text in ("a bc a d", "e f g h i j a", "a bc d e f", ""):
        ids, rows = cache.ids(words(pa.array([text, None]), ~byte_set((32, 32))))
        assert bytes(ids.tolist()).decode() == text.replace(" ", "") and rows.tolist()[-1] == len(ids)
        assert len(cache.known) + len(cache.older) <= 4
