"""Group rare spelling variants under their canonical form, using Gram matrices of letter counts.

Words at edit distance 1 have letter-count vectors within a squared distance of 2. A single matrix multiplication
computes these distances for a block of words, and the few candidate pairs within that threshold are then verified
character by character. Each block contains words of a given length and words one letter longer.

Blocking on length alone would be quadratic in vocabulary size, so oversized blocks are split by bisecting the span
of possible edit positions. Two words with an edit in one half must match in the other, so the letters outside each
half serve as its blocking key. Splitting repeats until every block is small, with no loss of recall. A pair is
emitted only by the block whose span contains its first mismatch, so it is found exactly once.
"""

import math
from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    inline,
    lit,
    lower,
    octet_length,
    pmod,
    regexp_extract_all,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from scoutline.functions.large_groups import join_skewed_keys
from scoutline.llm.common import ScratchStorage, lower_ascii

LATIN_LETTERS = r"A-Za-zÀ-ÿ"
MIN_LETTERS = 7
MIN_OCCURRENCES = 2
MIN_RATIO = 10

# Blocks above BLOCK_WORDS are split. Small blocks are batched into tiles of about TILE_WORDS per matrix product.
BLOCK_WORDS = 2_048
TILE_WORDS = 256
LETTERS_PER_GROUP = 500_000
# Batch size for candidate verification, in letters.
LETTERS_AT_ONCE = 4_000_000

# Within a block, ``length`` is the shorter word length and edits are limited to the range [``start``, ``end``).
SPAN = ["length", "start", "end"]
TALLY = "word string, n_near long, best string, best_n long"


# Per-tile processing


def to_code_point_matrix(words: list[str], length: int) -> np.ndarray:
    """Encode each word as a row of code points, right-padding words of only ``length`` letters with -1."""
    code_points = np.full((len(words), length + 1), -1, np.int32)
    is_letter = np.arange(length + 1) < np.array(list(map(len, words)))[:, None]
    code_points[is_letter] = np.frombuffer("".join(words).encode("utf-32-le"), np.int32)
    return code_points


def find_pairs_by_letter_counts(
    code_points: np.ndarray, blocks: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Pair each shorter word with others in its block whose letter counts are within a squared distance of 2."""
    rows, positions = np.nonzero(code_points >= 0)
    alphabet, columns = np.unique(code_points[rows, positions], return_inverse=True)
    counts = np.bincount(
        rows * len(alphabet) + columns, minlength=len(code_points) * len(alphabet)
    )
    counts = counts.reshape(len(code_points), -1).astype(np.float64)

    is_longer = code_points[:, -1] >= 0
    shorter_idx = np.flatnonzero(~is_longer)
    squared_norms = (counts * counts).sum(axis=1)
    distances = counts[shorter_idx] @ (-2 * counts.T)
    distances += squared_norms
    left, right = np.nonzero(distances <= 2 - squared_norms[shorter_idx, None])
    left = shorter_idx[left]
    is_candidate = (blocks[left] == blocks[right]) & (is_longer[right] | (left < right))
    return left[is_candidate], right[is_candidate]


def is_one_edit(
    left: np.ndarray, right: np.ndarray, start: int, end: int
) -> np.ndarray:
    """Check row-wise whether one substitution or insertion within the span transforms ``left`` into ``right``."""
    length = left.shape[1] - 1
    mismatches = left != right
    edit_position = mismatches.argmax(axis=1)
    is_shifted = (left[:, :-1] == right[:, 1:]) | (
        np.arange(length) < edit_position[:, None]
    )
    is_edit = np.where(
        right[:, -1] >= 0, is_shifted.all(axis=1), mismatches.sum(axis=1) == 1
    )
    # Treat an appended letter as an edit at the last position.
    edit_position = np.minimum(edit_position, length - 1)
    return is_edit & (start <= edit_position) & (edit_position < end)


def split_into_tiles(spans: np.ndarray, blocks: np.ndarray) -> Iterator[slice]:
    """Yield slices of complete blocks that share a span. Input must be sorted by span and block."""
    is_new_span = np.any(spans[1:] != spans[:-1], axis=1)
    tile_start = 0
    for boundary in (
        np.flatnonzero(is_new_span | (blocks[1:] != blocks[:-1])) + 1
    ).tolist():
        if boundary - tile_start >= TILE_WORDS or is_new_span[boundary - 1]:
            yield slice(tile_start, boundary)
            tile_start = boundary
    yield slice(tile_start, len(blocks))


def tally_near_words(group: pa.Table) -> pa.Table:
    """Count each word's neighbors at edit distance 1 within a group of blocks and select the most frequent.

    Ties are broken by sort order. Words without neighbors are omitted.
    """
    group = group.sort_by([(name, "ascending") for name in (*SPAN, "block", "word")])
    words = group["word"].to_pylist()
    counts = group["n"].to_numpy()
    blocks = group["block"].to_numpy()
    spans = np.stack([group[name].to_numpy() for name in SPAN], axis=1)

    pairs = [np.empty((2, 0), np.int64)]
    for tile in split_into_tiles(spans, blocks):
        length, start, end = spans[tile.start].tolist()
        code_points = to_code_point_matrix(words[tile], length)
        batch_size = LETTERS_AT_ONCE // (length + 1) + 1
        candidates = np.stack(find_pairs_by_letter_counts(code_points, blocks[tile]))
        for offset in range(0, candidates.shape[1], batch_size):
            batch = candidates[:, offset : offset + batch_size]
            pairs.append(
                tile.start
                + batch[
                    :,
                    is_one_edit(
                        code_points[batch[0]], code_points[batch[1]], start, end
                    ),
                ]
            )

    pairs = np.concatenate(pairs, axis=1)
    word_idx, neighbor_idx = np.concatenate([pairs, pairs[::-1]], axis=1)
    order = np.lexsort((neighbor_idx, -counts[neighbor_idx], word_idx))
    word_idx, first_idx, neighbor_counts = np.unique(
        word_idx[order], return_index=True, return_counts=True
    )
    best_idx = neighbor_idx[order][first_idx]
    columns = [
        group["word"].take(word_idx),
        neighbor_counts,
        group["word"].take(best_idx),
        counts[best_idx],
    ]
    return pa.table(columns, ["word", "n_near", "best", "best_n"])


# Pipeline steps


def word_occurrences(
    documents: DataFrame, min_letters: int = MIN_LETTERS, alphabet: str = LATIN_LETTERS
) -> DataFrame:
    """Tokenize each full ``text`` into ``doc_id``, ``word`` rows, one per maximal run of ``min_letters``+ letters.

    ``alphabet`` is the body of a regex character class. Only A-Z are lowercased. Null and empty texts yield no words,
    rows are not deduplicated, and null ids are preserved. All words of a text are held in memory at once, taking
    roughly the size of the text.
    """
    tokens = regexp_extract_all(
        "text", lit(f"[{alphabet}]{{{max(min_letters, 1)},}}+"), 0
    )
    token = col("run")
    # Most words are already lowercase, and the built-in lower() is much faster for ASCII words.
    word = when(octet_length(token) == F.length(token), lower(token)).when(
        token.rlike("[A-Z]"), lower_ascii(token)
    )
    tokens_df = documents.select("doc_id", explode(tokens).alias("run"))
    return tokens_df.select("doc_id", word.otherwise(token).alias("word"))


def build_candidate_blocks(vocabulary: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Return one row per word and block that could contain a neighbor, with the ``block`` hash and span.

    Single-letter spans are not split further. Their blocks contain at most one word per letter and per letter pair.
    """
    word, length, start, end = (col(name) for name in ("word", *SPAN))
    prefix_and_suffix = [F.left(word, start), F.right(word, length - end)]
    midpoint = ((start + end) / 2).cast("int")
    subspans = array(
        struct(start, midpoint.alias("end")), struct(midpoint.alias("start"), end)
    )

    df = vocabulary.withColumn(
        "length", explode(array(F.length(word), F.length(word) - 1))
    ).filter(length > 0)
    df = df.withColumns({"start": lit(0), "end": length})
    completed_dfs = []
    while True:
        df = df.withColumn("block", xxhash64(*SPAN, *prefix_and_suffix))
        block_sizes = df.filter(end - start > 1).groupBy("block").count()
        oversized_blocks = scratch.store(
            block_sizes.filter(col("count") > BLOCK_WORDS).select("block")
        )
        if oversized_blocks.isEmpty():
            return reduce(DataFrame.unionByName, completed_dfs, df)
        completed_dfs.append(
            join_skewed_keys(df, oversized_blocks, "left_anti", key="block")
        )
        rows_to_split = join_skewed_keys(df, oversized_blocks, "left_semi", key="block")
        df = scratch.store(
            rows_to_split.select("word", "n", "length", inline(subspans))
        )


def aggregate_similar_words(
    vocabulary: DataFrame, scratch: ScratchStorage
) -> DataFrame:
    """Return each word's neighbor count ``n_near``, most frequent neighbor ``best`` and its frequency ``best_n``.

    Words without neighbors are omitted.
    """
    blocks = build_candidate_blocks(vocabulary, scratch)
    num_groups = max(
        math.ceil(
            blocks.agg(zeroifnull(F.sum("length"))).first()[0] / LETTERS_PER_GROUP
        ),
        1,
    )
    grouped_blocks = blocks.withColumn("group", pmod("block", lit(num_groups))).groupBy(
        "group"
    )
    partial_aggregates = grouped_blocks.applyInArrow(tally_near_words, TALLY)
    best_neighbor = F.min(struct((-col("best_n")).alias("rarity"), "best", "best_n"))
    return (
        partial_aggregates.groupBy("word")
        .agg(F.sum("n_near").alias("n_near"), best_neighbor.alias("best"))
        .select("word", "n_near", "best.best", "best.best_n")
    )


def resolve_root_forms(edges: DataFrame, scratch: ScratchStorage) -> DataFrame:
    """Resolve the ``root`` of each ``word`` with a parent ``form`` by breadth-first traversal from the roots.

    Frequency grows by at least the minimum ratio from child to parent, so few iterations are needed. A word can be
    the parent only of its own neighbors, so the join keys are not skewed even when many words share a root.
    """
    non_roots = edges.select(col("word").alias("form"))
    frontier = edges.join(non_roots, "form", "left_anti").select(
        "word", col("form").alias("root")
    )
    levels = []
    while not levels or not levels[-1].isEmpty():
        levels.append(scratch.store(frontier))
        frontier = edges.join(
            levels[-1].withColumnRenamed("word", "form"), "form"
        ).select("word", "root")
    return reduce(DataFrame.unionByName, levels)


def group_spelling_variants(
    occurrences: DataFrame,
    min_letters: int = MIN_LETTERS,
    min_occurrences: int = MIN_OCCURRENCES,
    min_ratio: float = MIN_RATIO,
    count_column: str | None = None,
) -> DataFrame:
    """Map each distinct ``word`` in ``occurrences`` to its more frequent spelling, if any.

    Words with fewer than ``min_letters`` code points or ``min_occurrences`` occurrences are excluded. Two words are
    neighbors if they differ by one code point insertion, deletion or substitution. A word's ``form`` is its most
    frequent neighbor (ties broken by code-point order), provided it is at least ``min_ratio`` times as frequent.
    ``root`` is the last word in the chain of forms. Also returns the word frequency ``n``, the neighbor count
    ``n_near``, and the form's frequency ``form_n``.

    If ``count_column`` is set, it gives the number of occurrences per row, with null contributing none. This allows
    precomputed word counts from several corpora to be combined without rescanning their texts.

    Null and empty words are ignored, duplicate rows add to the counts, and other columns are not read. Empty input
    returns an empty DataFrame. Each task holds blocks of at most 2,048 words, using about 30 bytes per letter.
    """
    if min_ratio <= 1:
        raise ValueError(
            "A form must be more frequent than its variants, or following the forms might never end"
        )
    scratch = ScratchStorage(occurrences.sparkSession, "spellings")
    frequency = F.sum(count_column).cast("long") if count_column else count("*")
    counts = (
        occurrences.filter(F.length("word") >= max(min_letters, 1))
        .groupBy("word")
        .agg(frequency.alias("n"))
    )
    vocabulary = scratch.store(counts.filter(col("n") >= min_occurrences))

    has_form = col("best_n") >= min_ratio * col("n")
    word_forms = vocabulary.join(
        aggregate_similar_words(vocabulary, scratch), "word", "left"
    ).select(
        "word",
        when(has_form, col("best")).alias("form"),
        "n",
        zeroifnull("n_near").alias("n_near"),
        when(has_form, col("best_n")).alias("form_n"),
    )
    word_forms = scratch.store(word_forms)
    scratch.discard_all_but(word_forms)

    roots = resolve_root_forms(word_forms.select("word", "form").dropna(), scratch)
    root = coalesce("root", "word").alias("root")
    return word_forms.join(roots, "word", "left").select(
        "word", "form", root, "n", "n_near", "form_n"
    )


def spelling_variant_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the words of the documents in ``data_dir`` to their canonical forms. See ``group_spelling_variants``."""
    return group_spelling_variants(
        word_occurrences(spark.read.parquet(f"{data_dir}/documents.parquet"))
    )
