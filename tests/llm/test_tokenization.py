import hashlib
import os
import struct
import unicodedata

import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from scoutline.llm.tokenization import (
    RANKS_FILE,
    SPLIT_PATTERN,
    Vocabulary,
    decode_tokens,
    encode_pieces,
    encode_texts,
    merge_pairs,
    read_ranks,
    token_digests,
    tokenize_documents,
)
from tests.llm.corpora import EDGE_CASE_ROWS, make_documents, make_edge_case_documents
from tests.support import collect_by_key


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANKS_FILE))


@pytest.fixture(scope="module")
def library(ranks):
    return tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@settings(deadline=None)
@given(
    st.text("ab", min_size=1, max_size=80),
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True),
)
def test_bpe_merges_match_linear_scan_for_leftmost_lowest_rank_pair(
    piece, merged_tokens
):
    tokens = [bytes([byte]) for byte in range(256)] + [
        token.encode() for token in merged_tokens
    ]
    ranks = {token: rank for rank, token in enumerate(tokens)}
    parts = (
        [piece.encode()]
        if piece.encode() in ranks
        else [letter.encode() for letter in piece]
    )
    while pairs := [
        (ranks[a + b], index)
        for index, (a, b) in enumerate(zip(parts, parts[1:]))
        if a + b in ranks
    ]:
        index = min(pairs)[1]
        parts[index : index + 2] = [parts[index] + parts[index + 1]]
    assert merge_pairs(piece.encode(), ranks) == [ranks[part] for part in parts]

    pieces = [piece.encode()[start:] for start in range(len(piece))] * 2
    batch_token_ids = encode_pieces(pa.array(pieces), Vocabulary(ranks))
    assert batch_token_ids.to_pylist() == [
        merge_pairs(piece, ranks) for piece in pieces
    ]


def test_sample_corpus_digests_match_tiktoken(spark, sample_dir, library):
    digests = collect_by_key(token_digests(spark, sample_dir), "doc_id")
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        ids = library.encode_ordinary(row.text)
        assert digests[row.doc_id] == {
            "doc_id": row.doc_id,
            "n_tokens": len(ids),
            "ids_sha256": hashlib.sha256(
                struct.pack(f"<{len(ids)}I", *ids)
            ).hexdigest(),
            "decoded_sha256": hashlib.sha256(row.text.encode()).hexdigest(),
        }


def test_encoding_matches_tiktoken_for_assigned_unicode_characters(
    spark, ranks, library
):
    characters = [
        c
        for c in map(chr, range(0x33500))
        if unicodedata.category(c) not in ("Cn", "Cs")
    ]
    texts = [
        "".join(f"{c}'s  {c}" for c in characters[start::300]) for start in range(300)
    ]
    texts += ["<|endoftext|>", "I'LL  we'll \r\n\n x  ", "12345678901234567890"]
    rows = encode_texts(make_documents(spark, enumerate(texts)), ranks).collect()
    assert [
        row.doc_id for row in rows if row.token_ids != library.encode_ordinary(row.text)
    ] == []


def test_edge_case_rows_round_trip(spark, ranks, library):
    documents = make_edge_case_documents(spark).withColumns(
        {"token_ids": lit("old"), "decoded": lit(1)}
    )
    rows = decode_tokens(encode_texts(documents, ranks), ranks).collect()
    assert [row.token_ids for row in rows] == [
        library.encode_ordinary(text or "") for _, text in EDGE_CASE_ROWS
    ]
    assert [row.decoded.decode() for row in rows] == [
        text or "" for _, text in EDGE_CASE_ROWS
    ]
    assert tokenize_documents(documents.limit(0)).count() == 0


def test_invalid_token_ids_decode_to_null(spark, ranks):
    rows = [
        ([ranks[b"a"], ranks[b"\xc3"]],),
        (None,),
        ([1, None],),
        ([-1],),
        ([10**6],),
        ([],),
    ]
    decoded_df = decode_tokens(
        spark.createDataFrame(rows, "token_ids array<int>").coalesce(1), ranks
    )
    assert [row.decoded for row in decoded_df.collect()] == [
        b"a\xc3",
        None,
        None,
        None,
        None,
        b"",
    ]


def test_encodes_texts_once_without_shuffle(spark, sample_dir, capsys):
    token_digests(spark, sample_dir).explain()
    plan = capsys.readouterr().out
    assert plan.count("encode(") == 1 and "Exchange" not in plan
