"""Detect documents that contain benchmark items, to keep evaluation data out of the training corpus.

1. For each distinct item length, compute a 64-bit SimHash of every sliding window of that many words in a document.
2. Index the item fingerprints by four 16-bit blocks. Two fingerprints within the Hamming radius differ by at most
   a quarter of it in at least one block, so enumerating each block's neighbours finds all such pairs (Norouzi,
   Punjani and Fleet, "Fast Search in Hamming Space with Multi-Index Hashing", 2012).
3. Verify each window within the radius: it matches if the exact weighted Jaccard similarity between its shingles and
   the item's meets the threshold. Shingles shared by many items, such as a common instruction, are down-weighted.

The index is the only source of candidates. It finds every verbatim copy, and the radius is tuned for over 99% recall
on edited copies that would pass verification. A text shorter than an item is treated as a single window, and its
fingerprint is looked up among the longer items.

The benchmark is broadcast in size-limited blocks, and the corpus is scanned once per block. With a single block, no
text is shuffled. With several, only each block's hits are kept, and they are joined to the documents once at the end.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property, reduce

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_max,
    ceil,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    lit,
    log,
    map_from_entries,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
    zeroifnull,
)

from scoutline.llm.common import (
    limit_arrow_batch_bytes,
    salted_lookup,
    spaced_words,
    split_words,
)
from scoutline.storage import checkpointed, ensure_checkpoint_dir

SHINGLE_WORDS = 5
MIN_SIMILARITY = 0.8
MAX_DISTANCE = 11
# Tolerance added to similarity bounds, so floating-point error never prunes a true match.
ROUNDING_SLACK = 1e-9

MATCHES_TYPE = "array<struct<item_id: long, similarity: double>>"

BLOCK_WORDS = 500_000
# Texts are concatenated and fingerprinted in chunks, so the cost per word is independent of text length. A chunk's
# prefix sums take 64 bytes per position. With smaller chunks, call overhead outweighs the gain in cache locality.
TEXTS_AT_ONCE = 256
POSITIONS_AT_ONCE = 65_536
# An index key is the block number followed by the block's 16 bits.
BLOCK_OFFSETS = np.arange(4) << 16


@dataclass(frozen=True)
class HammingIndex:
    """A multi-index hash table over the benchmark items with the same span (effective window length).

    ``lengths`` and ``totals`` hold each item's word count and total shingle weight. Each entry maps a key to an item
    index in ``owners``. Entries are sorted by key, and ``has_next`` flags those followed by an entry with the same key.
    Bit b of ``marks[value]`` is set if block b has a key with that value, which cheaply filters out most windows.
    """

    items: Sequence[Row]
    lengths: np.ndarray
    totals: np.ndarray
    max_distance: int
    marks: np.ndarray
    keys: np.ndarray
    owners: np.ndarray
    fingerprints: np.ndarray
    has_next: np.ndarray

    @cached_property
    def first_entries(self) -> np.ndarray:
        """Offset of each key's first entry. Built lazily, since with few items it is far larger than the entries."""
        return self.keys.searchsorted(np.arange(4 << 16)).astype(
            np.min_scalar_type(len(self.keys))
        )


def shingles_of(words: Sequence[str]) -> Counter[str]:
    """Count the occurrences of each shingle. Input shorter than ``SHINGLE_WORDS`` forms a single shingle."""
    width = min(SHINGLE_WORDS, len(words))
    return Counter(map(" ".join, zip(*(words[offset:] for offset in range(width)))))


def effective_window_length(length: int) -> int:
    """Return the number of leading words that determine the SimHash of a window of this length.

    In an even-length window, tied bits are resolved by ignoring the last word. That word can't flip any
    other bit, so the window has the same fingerprint as its odd-length prefix, which halves the work.
    """
    return length - 1 + length % 2


def hash_words(words: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each word, hashing each distinct word only once."""
    encoded = words.dictionary_encode()
    hashes = pd.util.hash_array(
        encoded.dictionary.cast(pa.binary()).to_numpy(zero_copy_only=False),
        categorize=False,
    )
    return hashes[encoded.indices.to_numpy()]


def window_fingerprints(
    hashes: np.ndarray, spans: Sequence[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each span that fits the input with the SimHashes of its sliding windows, using per-bit prefix sums."""
    bits = np.unpackbits(hashes.view(np.uint8), bitorder="little").reshape(-1, 64)
    counts = np.zeros((len(hashes) + 1, 64), np.min_scalar_type(max(spans)))
    counts[1:] = bits
    # Several counters are packed and summed as one 64-bit integer. They overflow into each other, but this cancels
    # out when two prefix sums are subtracted, because a single window's counts fit in the counters.
    prefix_sums = counts.view(np.uint64).cumsum(axis=0)
    for span in spans:
        if span <= len(hashes):
            # Reuse ``counts`` and ``bits`` as output buffers; allocation would cost more than the arithmetic.
            np.subtract(
                prefix_sums[span:],
                prefix_sums[:-span],
                out=counts[span:].view(np.uint64),
            )
            majority_bits = np.greater(
                counts[span:], span // 2, out=bits[span - 1 :].view(bool)
            )
            yield span, np.packbits(majority_bits, bitorder="little").view(np.uint64)


def simhash_from_hashes(hashes: np.ndarray) -> np.uint64:
    """Compute the SimHash of an entire sequence of word hashes."""
    return next(window_fingerprints(hashes, [effective_window_length(len(hashes))]))[1][
        0
    ]


def total_weight(item: Row) -> float:
    return math.fsum(
        count * item.weights[shingle]
        for shingle, count in shingles_of(item.words).items()
    )


def build_index(
    items: Sequence[Row], fingerprints: np.ndarray, max_distance: int
) -> HammingIndex:
    values = np.arange(2**16)
    flip_masks = values[np.bitwise_count(values) <= max_distance // 4]
    entries = (fingerprints.view(np.uint16).reshape(-1, 4) + BLOCK_OFFSETS)[
        :, :, None
    ] ^ flip_masks
    order = np.argsort(entries, axis=None)
    keys = entries.ravel()[order].astype(np.int32)
    item_idxs = (order // entries[0].size).astype(np.int32)
    bitmap = np.zeros(2**16, np.uint8)
    np.bitwise_or.at(bitmap, keys & 0xFFFF, (1 << (keys >> 16)).astype(np.uint8))
    lengths = np.array([len(item.words) for item in items])
    totals = np.array(list(map(total_weight, items)))
    has_next = np.append(keys[1:] == keys[:-1], False)
    return HammingIndex(
        items,
        lengths,
        totals,
        max_distance,
        bitmap,
        keys,
        item_idxs,
        fingerprints[item_idxs],
        has_next,
    )


def search_index(
    index: HammingIndex, fingerprints: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the fingerprint and item indices of all pairs within the Hamming radius, possibly with duplicates."""
    blocks = fingerprints.view(np.uint16)
    # Arrow gathers by 16-bit indices without upcasting them. A fingerprint's four bitmap bytes are then read as one
    # integer, and the mask selects bit b of byte b.
    flags = (
        pc.take(pa.array(index.marks), pa.array(blocks), boundscheck=False)
        .to_numpy()
        .view("<u4")
        & 0x08040201
    )
    hits = (flags.view(np.uint8) != 0).nonzero()[0]
    entries = index.first_entries.take((hits & 3) << 16 | blocks.take(hits)).astype(
        np.intp
    )
    query_idxs = hits >> 2

    # Most keys have one entry, so check every key's first entry in one vectorized pass, then the second, and so on.
    matched_queries = [query_idxs[:0]]
    matched_entries = [entries[:0]]
    while len(query_idxs):
        distances = np.bitwise_count(
            fingerprints.take(query_idxs) ^ index.fingerprints.take(entries)
        )
        in_radius = (distances <= index.max_distance).nonzero()[0]
        remaining = index.has_next.take(entries).nonzero()[0]
        matched_queries.append(query_idxs[in_radius])
        matched_entries.append(entries[in_radius])
        query_idxs = query_idxs[remaining]
        entries = entries[remaining] + 1
    return (
        np.concatenate(matched_queries),
        index.owners[np.concatenate(matched_entries)],
    )


def weighted_similarity(window: Sequence[str], item: Row) -> float:
    """Compute the weighted Jaccard similarity of the shingle multisets. Shingles not in the item have weight 1."""
    window_counts = shingles_of(window)
    item_counts = shingles_of(item.words)
    weights = item.weights
    overlap = math.fsum(
        count * weights[shingle]
        for shingle, count in (window_counts & item_counts).items()
    )
    return overlap / math.fsum(
        count * weights.get(shingle, 1)
        for shingle, count in (window_counts | item_counts).items()
    )


def hash_shingles(hashes: np.ndarray) -> np.ndarray:
    """Combine word hashes into a 64-bit hash for each full-length shingle."""
    shingle_hashes = np.zeros(max(len(hashes) - SHINGLE_WORDS + 1, 0), np.uint64)
    for offset in range(SHINGLE_WORDS):
        shingle_hashes = (
            shingle_hashes * np.uint64(0x9E3779B97F4A7C15)
            + hashes[offset : offset + len(shingle_hashes)]
        )
    return shingle_hashes


def candidate_windows(
    hashes: np.ndarray, text_offsets: np.ndarray, indexes: dict[int, HammingIndex]
) -> Iterator[tuple[HammingIndex, np.ndarray, np.ndarray, np.ndarray]]:
    """Yield (index, window starts, window ends, item indices) for windows within the Hamming radius of an item.

    ``hashes`` holds the concatenated word hashes of several texts, delimited by ``text_offsets``.
    """
    for start in range(0, len(hashes), POSITIONS_AT_ONCE):
        chunk = hashes[start : start + POSITIONS_AT_ONCE + max(indexes) - 1]
        for span, fingerprints in window_fingerprints(chunk, list(indexes)):
            offsets, item_idxs = search_index(indexes[span], fingerprints)
            yield indexes[span], start + offsets, start + offsets + indexes[
                span
            ].lengths[item_idxs], item_idxs

    lengths = np.diff(text_offsets)
    short_idxs = np.flatnonzero((lengths >= SHINGLE_WORDS) & (lengths <= max(indexes)))
    if len(short_idxs):
        simhashes = np.array(
            [
                simhash_from_hashes(hashes[text_offsets[i] : text_offsets[i + 1]])
                for i in short_idxs.tolist()
            ]
        )
        for index in indexes.values():
            query_idxs, item_idxs = search_index(index, simhashes)
            is_shorter = lengths[short_idxs[query_idxs]] < index.lengths[item_idxs]
            text_idxs = short_idxs[query_idxs[is_shorter]]
            yield index, text_offsets[text_idxs], text_offsets[
                text_idxs + 1
            ], item_idxs[is_shorter]


def match_texts(
    texts: Sequence[str | None],
    indexes: dict[int, HammingIndex],
    known_shingles: pd.Index,
    min_similarity: float,
) -> dict[tuple[int, int], float]:
    """Return the highest similarity for each matching (text index, item id) pair."""
    word_lists = pc.ascii_split_whitespace(
        pa.array(map(spaced_words, texts), pa.large_string())
    )
    words = word_lists.flatten()
    text_offsets = word_lists.offsets.to_numpy()
    hashes = hash_words(words)
    is_unknown = known_shingles.get_indexer(hash_shingles(hashes)) < 0
    unknown_prefix_sums = np.concatenate(
        ([0], is_unknown.cumsum(), np.full(SHINGLE_WORDS, is_unknown.sum()))
    )

    matches = {}
    for index, starts, ends, item_idxs in candidate_windows(
        hashes, text_offsets, indexes
    ):
        # Common words cause many false positives, so first prune with a cheap, vectorized upper bound on similarity:
        # each shingle that appears in no item adds 1 to the union and nothing to the intersection.
        shingle_ends = np.maximum(ends - SHINGLE_WORDS + 1, starts)
        unknown_counts = (
            unknown_prefix_sums.take(shingle_ends, mode="clip")
            - unknown_prefix_sums[starts]
        )
        total_weights = index.totals[item_idxs]
        candidates = np.flatnonzero(
            total_weights / (total_weights + unknown_counts) + ROUNDING_SLACK
            >= min_similarity
        )
        for start, end, item_idx in set(
            zip(*(column[candidates].tolist() for column in (starts, ends, item_idxs)))
        ):
            text_idx = int(text_offsets.searchsorted(start, "right")) - 1
            item = index.items[item_idx]
            if (
                end <= text_offsets[text_idx + 1]
                and matches.get((text_idx, item.item_id)) != 1
            ):
                similarity = weighted_similarity(words[start:end].to_pylist(), item)
                if similarity >= matches.get((text_idx, item.item_id), min_similarity):
                    matches[text_idx, item.item_id] = similarity
    return matches


def compute_shingle_weights(benchmark: DataFrame) -> DataFrame:
    """Return each distinct item's ``words`` and shingle ``weights``: 1 / (1 + ln(number of items with the shingle))."""

    @pandas_udf("words array<string>, shingles array<string>")
    def parse_texts(texts: pd.Series) -> pd.DataFrame:
        words = texts.map(split_words)
        return pd.DataFrame(
            {"words": words, "shingles": words.map(shingles_of).map(list)}
        )

    items = (
        benchmark.select(col("item_id").cast("long"), "text")
        .distinct()
        .select(
            monotonically_increasing_id().alias("item_no"),
            "item_id",
            parse_texts("text").alias("parsed"),
        )
        .select("item_no", "item_id", "parsed.*")
        .transform(checkpointed)
    )
    shingles = items.select("item_no", explode("shingles").alias("shingle"))
    weights = shingles.groupBy("shingle").agg(
        (1 / (1 + log(F.count("*")))).alias("weight")
    )
    return (
        salted_lookup(shingles, weights, "shingle", spread_by="item_no")
        .groupBy("item_no")
        .agg(
            map_from_entries(collect_list(struct("shingle", "weight"))).alias("weights")
        )
        .join(items, "item_no")
        .select("item_no", "item_id", "words", "weights")
    )


def match_benchmark_items(
    spark: SparkSession,
    text: Column,
    items: Sequence[Row],
    max_distance: int,
    min_similarity: float,
) -> Column:
    """Return an array column with the ``item_id`` and highest ``similarity`` of each of ``items`` found in ``text``."""
    items_by_span = defaultdict(list)
    for item in items:
        items_by_span[effective_window_length(len(item.words))].append(
            (item, hash_words(pa.array(item.words)))
        )
    index_fields, shingles = {}, []
    for span, group in items_by_span.items():
        fingerprints = np.array([simhash_from_hashes(hashes) for _, hashes in group])
        index_fields[span] = vars(
            build_index([item for item, _ in group], fingerprints, max_distance)
        )
        shingles += [hash_shingles(hashes) for _, hashes in group]
    index_broadcast = spark.sparkContext.broadcast(
        (index_fields, np.unique(np.concatenate(shingles)))
    )

    @pandas_udf(MATCHES_TYPE)
    def match_batches(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        fields_by_span, shingle_hashes = index_broadcast.value
        indexes = {
            span: HammingIndex(**fields) for span, fields in fields_by_span.items()
        }
        known_shingles = pd.Index(shingle_hashes)
        for texts in batches:
            matches = [[] for _ in texts]
            for start in range(0, len(texts), TEXTS_AT_ONCE):
                chunk = texts.iloc[start : start + TEXTS_AT_ONCE]
                for (idx, item_id), similarity in match_texts(
                    chunk, indexes, known_shingles, min_similarity
                ).items():
                    matches[start + idx].append(
                        {"item_id": item_id, "similarity": similarity}
                    )
            yield pd.Series(matches)

    return match_batches(text)


def find_benchmark_items(
    documents: DataFrame,
    benchmark: DataFrame,
    max_distance: int = MAX_DISTANCE,
    min_similarity: float = MIN_SIMILARITY,
    block_words: int = BLOCK_WORDS,
) -> DataFrame:
    """Add a ``matches`` column with the ``item_id`` and highest ``similarity`` of each item found anywhere in ``text``.

    Matching ignores case, punctuation and whitespace. Null and empty texts never match, and items without words are
    skipped. Tied items are all listed in id order, and null ids are reported as is. Duplicate documents are kept,
    duplicate items count once, and an existing ``matches`` column is overwritten. Empty input produces empty output,
    and an empty benchmark produces no matches.

    Each broadcast contains about ``block_words`` benchmark words. A task holds one batch of texts in memory at about
    50 bytes per word, regardless of the length of any single text.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    limit_arrow_batch_bytes(spark)
    items = checkpointed(compute_shingle_weights(benchmark))
    block_count = items.agg(
        ceil(zeroifnull(F.sum(size("words"))) / block_words)
    ).first()[0]
    text = col("text")
    no_matches = array().cast(MATCHES_TYPE)

    def match_block(block: int) -> Column:
        block_items = items.where(
            pmod(xxhash64("item_no"), lit(block_count)) == block
        ).collect()
        return (
            match_benchmark_items(
                spark, text, block_items, max_distance, min_similarity
            )
            if block_items
            else no_matches
        )

    if block_count <= 1:
        return documents.withColumn(
            "matches", sort_array(match_block(0)) if block_count else no_matches
        )

    # Checkpoint each block's scan before starting the next, so a task never holds all the indexes in memory.
    text_key = sha2(coalesce(text, lit("")), 256).alias("text_key")
    scans = (
        documents.select(text_key, explode(match_block(block)))
        for block in range(block_count)
    )
    hits = [checkpointed(scan) for scan in scans]
    matches_df = (
        reduce(DataFrame.union, hits)
        .groupBy("text_key")
        .agg(sort_array(collect_set("col")).alias("matches"))
    )
    keyed_df = documents.select(text_key, struct("*").alias("row"))
    joined_df = salted_lookup(keyed_df, matches_df, "text_key", spread_by="row")
    columns = {name: col("row")[name] for name in documents.columns} | {
        "matches": coalesce("matches", no_matches)
    }
    return joined_df.select(*(column.alias(name) for name, column in columns.items()))


def drop_contaminated(documents: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Drop rows whose text contains a benchmark item, preserving all input columns regardless of their names.

    Null and empty texts are kept, and duplicate rows are all kept or all dropped. Empty input produces empty output.
    """
    annotated_df = find_benchmark_items(
        documents.select("text", struct("*").alias("row")), benchmark
    )
    return annotated_df.where(size("matches") == 0).select("row.*")


def contamination_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's ``contaminated`` flag, highest ``similarity`` (0 if clean) and matching ``item_ids``."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    benchmark = spark.read.parquet(f"{data_dir}/benchmark.parquet")
    return find_benchmark_items(documents, benchmark).select(
        "doc_id",
        (size("matches") > 0).alias("contaminated"),
        coalesce(array_max("matches.similarity"), lit(0.0)).alias("similarity"),
        array_distinct("matches.item_id").alias("item_ids"),
    )
