"""Fingerprint documents by winnowing, using only built-in Spark functions.

Implements Schleimer, Wilkerson and Aiken, "Winnowing: Local Algorithms for Document Fingerprinting" (2003), at
the word level. Every n-gram of ``gram_words`` words is hashed, and the minimum of each sliding window of ``window``
hashes is kept with its position. Two texts that share ``gram_words + window - 1`` consecutive words are guaranteed
to share a fingerprint, and the positions locate the match.

Each row is processed independently, in time linear in the text's length and without a shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_min,
    array_position,
    array_union,
    coalesce,
    get,
    greatest,
    inline,
    lit,
    lower,
    regexp_extract_all,
    shiftleft,
    size,
    struct,
    transform,
    try_divide,
    xxhash64,
)

GRAM_WORDS = 5
WINDOW = 4

# A word is a run of letters and digits, or a single Thai, kana or Han character, as those scripts don't use spaces.
UNSPACED_LETTERS = r"\u0e00-\u0e7f\u3040-\u30ff\u3400-\u9fff"
WORD = rf"[\p{{L}}\p{{N}}\p{{M}}&&[^{UNSPACED_LETTERS}]]+|[{UNSPACED_LETTERS}]"


def gram_hashes(word_hashes: Column, gram_words: int) -> Column:
    """Return the rolling hash of every n-gram of ``gram_words`` words. A shorter text is treated as one n-gram.

    The hash is a polynomial over bits: shift left, then XOR with the next word's hash. A rolling update would
    remove the oldest word's hash at its accumulated shift. Spark's array functions carry no state between
    elements, so the polynomial is evaluated directly at each position, which gives the same values.
    """

    def hash_ngram(first_hash: Column, position: Column) -> Column:
        ngram_hash = first_hash
        for offset in range(1, gram_words):
            ngram_hash = shiftleft(ngram_hash, 1).bitwiseXOR(
                coalesce(get(word_hashes, position + offset), lit(0))
            )
        return ngram_hash

    gram_count = greatest(size(word_hashes) - gram_words + 1, lit(1))
    return transform(F.slice(word_hashes, 1, gram_count), hash_ngram)


def window_minima(hashes: Column, window: int) -> Column:
    """Return the minimum hash of each sliding window (rightmost on a tie), deduplicated by position.

    An array shorter than ``window`` is treated as one window.
    """

    def find_min_position(_: Column, start: Column) -> Column:
        # Out-of-bounds positions in a short text are null, which array_min ignores.
        reversed_window = array(
            *(get(hashes, start + offset) for offset in reversed(range(window)))
        )
        return (
            start
            + window
            - array_position(reversed_window, array_min(reversed_window)).cast("int")
        )

    window_count = greatest(size(hashes) - window + 1, lit(1))
    positions = array_distinct(
        transform(F.slice(hashes, 1, window_count), find_min_position)
    )
    return transform(
        positions,
        lambda pos: struct(pos.alias("position"), get(hashes, pos).alias("hash")),
    )


def add_fingerprints(
    documents: DataFrame,
    text_column: str = "text",
    output_column: str = "fingerprints",
    gram_words: int = GRAM_WORDS,
    window: int = WINDOW,
) -> DataFrame:
    """Add the full text's fingerprints as an array of ``position`` (0-based word index) and ``hash``, in text order.

    Case, punctuation and whitespace are ignored. Text that is null or has no words yields no fingerprints; any other
    text yields at least one. Duplicate rows are kept, and an existing ``output_column`` is replaced.
    """
    if gram_words < 1 or window < 1:
        raise ValueError("gram_words and window must be positive")
    words = regexp_extract_all(lower(coalesce(text_column, lit(""))), lit(WORD), 0)
    # Transforming a single-element array binds each intermediate result to a lambda variable, which is evaluated
    # once per row. As a column, the optimizer could inline it and recompute it for every word.
    wrapped = array(transform(words, lambda word: xxhash64(word)))
    wrapped = transform(
        wrapped, lambda word_hashes: gram_hashes(word_hashes, gram_words)
    )
    wrapped = transform(wrapped, lambda hashes: window_minima(hashes, window))
    return documents.withColumn(output_column, wrapped[0])


def jaccard_similarity(fingerprints: Column, other_fingerprints: Column) -> Column:
    """Return the Jaccard similarity (0 to 1) of two texts' distinct fingerprint hashes, or 1 if both are empty."""
    hashes = fingerprints["hash"]
    other_hashes = other_fingerprints["hash"]
    intersection = array_intersect(hashes, other_hashes)
    union = array_union(hashes, other_hashes)
    return coalesce(try_divide(size(intersection), size(union)), lit(1.0))


def fingerprint_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an inverted index for passage lookup, with one (``hash``, ``doc_id``, ``position``) row per fingerprint."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return (
        add_fingerprints(documents)
        .select("doc_id", inline("fingerprints"))
        .select("hash", "doc_id", "position")
    )
