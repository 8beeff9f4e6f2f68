"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips."""

import hashlib
import os
import random
import struct
import sys
import tracemalloc
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from questmill.llm import bpe, queries
from questmill.llm.batches import flatten_bytes
from questmill.llm.pretokenize import PreTokenizer
from tests.llm.support import DOCS_SCHEMA, EDGE_CASE_TEXTS, create_df, generate_text
from tests.support import assert_rows_equal, read_rows

PRE_TOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
PRE_TOKENIZER = PreTokenizer()


@pytest.fixture(scope="module")
def ranks() -> dict[bytes, int]:
    return bpe.read_ranks(Path(os.environ["TOKENIZER_DIR"]) / queries.RANKS_FILE)


@pytest.fixture(scope="module")
def library(ranks) -> tiktoken.Encoding:
    return tiktoken.Encoding(
        "test", pat_str=PRE_TOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(max_examples=400, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from([*"'' \n\xa0stdSé1½!😀", "re", "ve", "ll", "l", "m"]))
    )
)
def test_pre_tokenizer_matches_regex(fragment_lists):
    texts = ["".join(fragments) for fragments in fragment_lists]
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    spans = pairwise(PRE_TOKENIZER.piece_offsets(data, offsets))
    pieces = [data[start:end].tobytes().decode() for start, end in spans]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRE_TOKENIZER_PATTERN, text)
    ]


def test_token_ids_and_offsets_match_tiktoken_and_round_trip(spark, ranks, library):
    rng = random.Random(1)
    printable_chars = (
        chr(code) for code in range(0, sys.maxunicode, 7) if chr(code).isprintable()
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "<|endoftext|> it's  they'll\n\n'Re",
        " " * 999,
        "a" * 20_001,
        "ab" * 999,
    ]
    texts += [
        "".join(rng.choices("etaoin", k=30_000)),
        generate_text(rng, 250_000),
        "'s".join(printable_chars),
    ]
    rows = [(n, text, "old") for n, text in enumerate(texts)] + [
        (None, "twice", None)
    ] * 2
    encoded_df = bpe.encode(
        create_df(spark, rows, f"{DOCS_SCHEMA}, token_ids string"), ranks
    )
    expected = []
    for doc_id, text, _ in rows:
        token_ids = library.encode_ordinary(text or "")
        end_offsets = list(accumulate(map(len, library.decode_tokens_bytes(token_ids))))
        expected.append(
            (
                doc_id,
                text,
                len(token_ids),
                token_ids,
                end_offsets,
                (text or "").encode(),
            )
        )
    assert_rows_equal(bpe.decode(encoded_df, ranks), expected)


@pytest.mark.parametrize("window_bytes", [1, 5, 64])
def test_window_boundaries_do_not_change_tokens(
    ranks, library, window_bytes, monkeypatch
):
    rng = random.Random(window_bytes)
    monkeypatch.setattr(bpe, "_WINDOW_BYTES", window_bytes)
    for alphabet in (
        ["a"],
        ["=", "=", "-"],
        [" "],
        ["0", "1"],
        ["the", "re", "in", "é"],
        "etaoin",
    ):
        piece = "".join(rng.choices(alphabet, k=1500))
        assert list(
            bpe._merge_long_piece(piece.encode(), ranks)
        ) == library.encode_ordinary(piece)

    # Synthetic merge ranks where every token in a piece depends on its last byte.
    chained_ranks = {bytes([byte]): byte for byte in range(256)}
    chained_ranks |= {bytes([byte, byte + 1]): 1000 - byte for byte in range(100)}
    assert list(bpe._merge_long_piece(bytes(range(101)), chained_ranks)) == [
        0,
        *range(999, 900, -2),
    ]


def test_merge_long_piece_has_low_peak_memory(ranks):
    tracemalloc.start()
    try:
        token_ids = bpe._merge_long_piece(piece := b"ab" * 200_000, ranks)
        _, peak_bytes = tracemalloc.get_traced_memory()
    finally:
        tracemalloc.stop()
    id_to_token = {rank: token for token, rank in ranks.items()}
    assert b"".join(map(id_to_token.get, token_ids)) == piece and peak_bytes < 10 * len(
        piece
    )


def test_invalid_token_ids_and_invalid_utf8_become_replacement_character(spark, ranks):
    token_ids_df = create_df(
        spark, [([ranks[b"a"], None, -1, 10**6],), (None,)], "token_ids array<int>"
    )
    assert_rows_equal(
        bpe.decode(token_ids_df, ranks).select("decoded"),
        [(b"a" + b"\xef\xbf\xbd" * 3,), (b"",)],
    )
    # Synthetic input that is deliberately invalid UTF-8.
    invalid_utf8_df = spark.range(1).select(
        F.lit(b"a\xff").cast("string").alias("text")
    )
    decoded_df = bpe.encode(invalid_utf8_df, ranks, round_trip=True).select("decoded")
    assert_rows_equal(decoded_df, [(b"a\xef\xbf\xbd",)])
    with pytest.raises(ValueError, match="every single byte"):
        bpe.encode(invalid_utf8_df, {b"a": 0})


def test_token_round_trip_digests_match_tiktoken(spark, small_dir, library):
    expected = []
    for doc in read_rows(small_dir, "documents"):
        token_ids, text = (
            library.encode_ordinary(doc["text"] or ""),
            (doc["text"] or "").encode(),
        )
        digests = (
            hashlib.sha256(data)
            for data in (struct.pack(f"<{len(token_ids)}I", *token_ids), text)
        )
        expected.append(
            (doc["doc_id"], len(token_ids), *(digest.hexdigest() for digest in digests))
        )
    assert_rows_equal(queries.token_round_trips(spark, small_dir), expected)
