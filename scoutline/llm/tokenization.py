"""Encode texts with a byte-level BPE vocabulary and decode token ids back to bytes.

A regex pre-tokenizes each text into pieces. Within a piece, the adjacent token pair with the lowest rank is merged
(leftmost on a tie) until no pair is in the vocabulary. A segment tree finds that pair, so a piece of n bytes takes
O(n log n) steps and a very long word can't stall a task. Nearly all pieces are short, and are merged thousands at
a time with vectorized NumPy operations. Texts are encoded independently, so no shuffle is needed.
"""

import base64
import hashlib
import os
from collections.abc import Iterator
from itertools import pairwise

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, sha2

from scoutline.llm.common import limit_arrow_batch_bytes

RANKS_FILE = "byte_bpe_50k.tiktoken"
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The vocabulary is broadcast, so reject files far larger than any realistic vocabulary.
MAX_RANKS_FILE_BYTES = 64 * 2**20
# Pieces shorter than these widths use the vectorized merge, in batches that fit in the CPU cache.
TREE_WIDTHS = (8, 16, 32, 64)
TREE_BATCH_SIZE = 8_192
# Sentinel rank for a pair that isn't in the vocabulary.
NO_RANK = 2**24
NO_TOKEN = -1
ID_LIST = pa.list_(pa.int32())


def read_ranks(path: str) -> dict[bytes, int]:
    """Read a vocabulary file where each line holds a base64-encoded token and its rank, which is also its id."""
    if os.path.getsize(path) > MAX_RANKS_FILE_BYTES:
        raise ValueError(f"{path} is too large for a vocabulary")
    with open(path, "rb") as lines:
        ranks = {
            base64.b64decode(token): int(rank)
            for token, rank in filter(None, map(bytes.split, lines))
        }
    if (
        any(bytes([byte]) not in ranks for byte in range(256))
        or max(ranks.values()) >= NO_RANK
    ):
        raise ValueError(
            f"{path} must have a token for every byte, and ranks below {NO_RANK}"
        )
    return ranks


def set_leaf(tree: list[int], node: int, key: int) -> None:
    """Update a leaf of a min segment tree and propagate upward until an ancestor is unchanged."""
    while node and tree[node] != key:
        tree[node] = key
        if (sibling := tree[node ^ 1]) < key:
            key = sibling
        node >>= 1


def merge_pairs(piece: bytes, ranks: dict[bytes, int]) -> list[int]:
    """Apply BPE merges to one piece and return its token ids.

    The segment tree has one leaf per byte position. The leaf at a token's start holds ``rank * size + position`` for
    the pair of that token and the next, so the minimum at the root is the leftmost pair with the lowest rank.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    no_pair_key = NO_RANK * size
    next_pos = list(range(1, size + 1))
    prev_pos = list(range(-1, size))

    leaves = [
        get_rank(piece[start : start + 2], NO_RANK) * size + start
        for start in range(size - 1)
    ]
    tree = [no_pair_key] * size + leaves + [no_pair_key]
    for node in range(size - 1, 0, -1):
        left, right = tree[2 * node], tree[2 * node + 1]
        tree[node] = left if left < right else right

    while tree[1] < no_pair_key:
        start = tree[1] % size
        prev_start = prev_pos[start]
        right_start = next_pos[start]
        end = next_pos[right_start]
        next_pos[start], prev_pos[end] = end, start

        set_leaf(tree, size + right_start, no_pair_key)
        if prev_start >= 0:
            set_leaf(
                tree,
                size + prev_start,
                get_rank(piece[prev_start:end], NO_RANK) * size + prev_start,
            )
        next_rank = (
            get_rank(piece[start : next_pos[end]], NO_RANK) if end < size else NO_RANK
        )
        set_leaf(tree, size + start, next_rank * size + start)

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : next_pos[start]]])
        start = next_pos[start]
    return ids


class Vocabulary:
    """Array-backed BPE ranks for vectorized lookups of tokens and token pairs."""

    def __init__(self, ranks: dict[bytes, int]):
        self.ranks = ranks
        self.tokens = pa.array(list(ranks))
        self.ids = np.array([*ranks.values(), NO_TOKEN])
        self.byte_ids = np.array([ranks[bytes([byte])] for byte in range(256)])
        merges = {
            ranks[token[:split]] << 32 | ranks[token[split:]]: rank
            for token, rank in ranks.items()
            for split in range(1, len(token))
            if token[:split] in ranks and token[split:] in ranks
        }
        self.pairs = pd.Index(list(merges))
        self.pair_ranks = np.array([*merges.values(), NO_RANK], np.int32)

    def rank_of_pairs(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self.pair_ranks[
            self.pairs.get_indexer(left.astype(np.int64) << 32 | right)
        ]


def merge_pairs_vectorized(
    pieces: pa.Array, width: int, vocabulary: Vocabulary
) -> pa.Array:
    """Vectorized ``merge_pairs``: build one segment tree per piece and apply one merge per tree in each iteration.

    ``width`` must be a power of two greater than the longest piece. Each piece is stored as a row of that width,
    padded with ``NO_TOKEN``.
    """
    is_byte = np.arange(width) < pc.binary_length(pieces).to_numpy()[:, None]
    positions = np.flatnonzero(is_byte)
    tokens = np.full(is_byte.size, NO_TOKEN, np.int32)
    tokens[positions] = vocabulary.byte_ids[
        np.frombuffer(b"".join(pieces.to_numpy(zero_copy_only=False)), np.uint8)
    ]
    next_pos = np.arange(1, len(tokens) + 1)
    prev_pos = np.arange(-1, len(tokens) - 1)

    trees = np.full((len(pieces), 2 * width), NO_RANK * width, np.int32)
    initial_ranks = vocabulary.rank_of_pairs(tokens[positions], tokens[positions + 1])
    trees[:, width:][is_byte] = initial_ranks * width + positions % width
    for node in range(width - 1, 0, -1):
        trees[:, node] = np.minimum(trees[:, 2 * node], trees[:, 2 * node + 1])

    def set_leaves(
        row_starts: np.ndarray, positions: np.ndarray, ranks: np.ndarray | int
    ) -> None:
        flat_trees = trees.ravel()
        tree_starts = 2 * row_starts
        nodes = width + positions - row_starts
        keys = (ranks * width + positions - row_starts).astype(np.int32)
        for _ in range(width.bit_length()):
            indices = tree_starts + nodes
            flat_trees[indices] = keys
            nodes = nodes >> 1
            keys = np.minimum(keys, flat_trees[indices ^ 1])

    while len(active_rows := np.flatnonzero(trees[:, 1] < NO_RANK * width)):
        row_starts, (merged_ids, offsets) = active_rows * width, np.divmod(
            trees[active_rows, 1], width
        )
        start = row_starts + offsets
        # The first token in a row has no predecessor, so clamp to its own position.
        prev_start = np.maximum(prev_pos[start], row_starts)
        right_start = next_pos[start]
        end = next_pos[right_start]
        tokens[start], tokens[right_start], next_pos[start], prev_pos[end] = (
            merged_ids,
            NO_TOKEN,
            end,
            start,
        )

        set_leaves(row_starts, right_start, NO_RANK)
        set_leaves(
            row_starts,
            prev_start,
            vocabulary.rank_of_pairs(tokens[prev_start], merged_ids),
        )
        set_leaves(row_starts, start, vocabulary.rank_of_pairs(merged_ids, tokens[end]))

    is_token = tokens != NO_TOKEN
    return pa.ListArray.from_arrays(
        np.append(0, is_token.cumsum()[width - 1 :: width]), tokens[is_token]
    )


def encode_pieces(pieces: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    """Return the token ids of each piece. Duplicates are encoded once, and short pieces are batched by length."""
    dict_encoded = pieces.dictionary_encode()
    distinct = dict_encoded.dictionary
    lengths = pc.binary_length(dict_encoded.dictionary).to_numpy()
    piece_ids = vocabulary.ids[
        pc.index_in(distinct, vocabulary.tokens).fill_null(-1)
    ].astype(np.int32)

    in_vocab_idx = np.flatnonzero(piece_ids != NO_TOKEN)
    long_idx = np.flatnonzero((piece_ids == NO_TOKEN) & (lengths >= TREE_WIDTHS[-1]))
    index_batches = [in_vocab_idx, long_idx]
    encoded = [
        pa.ListArray.from_arrays(
            np.arange(len(in_vocab_idx) + 1), piece_ids[in_vocab_idx]
        ),
        pa.array(
            [
                merge_pairs(piece, vocabulary.ranks)
                for piece in distinct.take(long_idx).to_pylist()
            ],
            ID_LIST,
        ),
    ]
    for min_length, width in pairwise([0, *TREE_WIDTHS]):
        bucket_idx = np.flatnonzero(
            (piece_ids == NO_TOKEN) & (lengths >= min_length) & (lengths < width)
        )
        for start in range(0, len(bucket_idx), TREE_BATCH_SIZE):
            index_batches.append(bucket_idx[start : start + TREE_BATCH_SIZE])
            encoded.append(
                merge_pairs_vectorized(
                    distinct.take(index_batches[-1]), width, vocabulary
                )
            )
    return pa.concat_arrays(encoded).take(
        np.concatenate(index_batches).argsort()[dict_encoded.indices]
    )


def encode_batch(texts: pa.Array, vocabulary: Vocabulary, pattern: str) -> pa.Array:
    pieces = [
        pa.array(regex.findall(pattern, text.as_py() or ""), pa.binary())
        for text in texts
    ]
    ids = encode_pieces(pa.concat_arrays(pieces), vocabulary)
    return pa.ListArray.from_arrays(
        ids.offsets.take(np.cumsum([0, *map(len, pieces)])), ids.values
    )


def decode_batch(id_arrays: pa.Array, vocabulary: Vocabulary) -> pa.Array:
    token_bytes = vocabulary.tokens.take(
        pc.index_in(id_arrays.values, pa.array(vocabulary.ids[:-1], pa.int32()))
    )
    return pc.binary_join(
        pa.ListArray.from_arrays(
            id_arrays.offsets, token_bytes, mask=id_arrays.is_null()
        ),
        b"",
    )


def encode_texts(
    documents: DataFrame, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation. Special tokens are treated as plain text.

    Also adds two digests. ``ids_sha256`` hashes the ids as little-endian 32-bit integers, as stored in a token file.
    ``decoded_sha256`` hashes the decoded bytes, and matches the text's digest if the round trip is lossless.

    Null or empty text yields no ids. Duplicate rows are kept, and existing columns with these names are replaced.
    Letters are classified by the ``regex`` package, which may support a newer Unicode version than other tokenizers.
    """
    limit_arrow_batch_bytes(documents.sparkSession)
    broadcast_ranks = documents.sparkSession.sparkContext.broadcast(ranks)

    # Encode and decode in one UDF, because Spark would run a second UDF in a separate Python worker.
    @arrow_udf("token_ids array<int>, ids_sha256 string, decoded binary")
    def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(broadcast_ranks.value)
        for texts in batches:
            ids = encode_batch(texts, vocabulary, pattern)
            digests = [
                hashlib.sha256(row.astype("<u4")).hexdigest()
                for row in ids.to_numpy(zero_copy_only=False)
            ]
            fields = {
                "token_ids": ids,
                "ids_sha256": digests,
                "decoded": decode_batch(ids, vocabulary),
            }
            yield pa.record_batch(fields).to_struct_array()

    # Mark the UDF nondeterministic so the optimizer doesn't re-evaluate it for a filter on its result.
    encoded = documents.withColumn("token_ids", encode.asNondeterministic()("text"))
    result = col("token_ids")
    return encoded.withColumns(
        {
            "ids_sha256": result.ids_sha256,
            "decoded_sha256": sha2(result.decoded, 256),
            "token_ids": result.token_ids,
        }
    )


def decode_tokens(encoded: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a binary ``decoded`` column. A partial id sequence can end mid-character.

    The result is null if the array is null or contains a null or unknown id. An existing ``decoded`` is replaced.
    """
    limit_arrow_batch_bytes(encoded.sparkSession)
    broadcast_ranks = encoded.sparkSession.sparkContext.broadcast(ranks)

    @arrow_udf("binary")
    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        vocabulary = Vocabulary(broadcast_ranks.value)
        for id_arrays in batches:
            yield decode_batch(id_arrays, vocabulary)

    return encoded.withColumn("decoded", decode("token_ids"))


def tokenize_documents(
    documents: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return one row per input row with ``doc_id``, ``n_tokens`` and the columns added by ``encode_texts``.

    ``tokenizer_dir`` holds the vocabulary and defaults to the ``TOKENIZER_DIR`` environment variable.
    """
    ranks = read_ranks(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANKS_FILE)
    )
    return encode_texts(documents, ranks).select(
        "doc_id",
        F.size("token_ids").cast("long").alias("n_tokens"),
        "ids_sha256",
        "decoded_sha256",
        "token_ids",
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document's token count and the SHA-256 digests of its token ids and decoded bytes."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return tokenize_documents(documents, tokenizer_dir).drop("token_ids")
