"""Exact substring deduplication: remove long repeated passages from a corpus using sharded suffix automata.

The corpus is matched against itself. It is partitioned into bounded shards, a suffix automaton is built for the
repeats in each shard, and the documents are streamed through the automata. The matching statistics give the maximal
repeated spans, which are removed (Lee et al., "Deduplicating Training Data Makes Language Models Better", 2022).

Matching every document against every shard would be quadratic in corpus size. Instead, all occurrences of a window
of ``min_words`` words are co-located in one shard, and the window is matched only against that shard:

1. A window's *anchor* is its minimizer, the word n-gram with the smallest hash (Roberts et al., 2004). Identical
   windows have identical anchors, so a window whose anchor occurs only once can be skipped.
2. An anchor's partition key (``home``) identifies the first text block containing it, and each shard covers a set of
   keys. The windows of a repeated passage mostly share a key, so they are shuffled together as one passage.
3. A hot anchor (``is_crowded``), such as one in boilerplate, would skew its partition. Its windows are repartitioned
   using the entire window as the anchor. Windows that then share a key all occur in the same block.

Hashes are used only for partitioning. The automata compare the actual words to decide what is removed.
The automata are broadcast if they fit in ``MAX_BROADCAST_BYTES``. Otherwise each is shuffled only to the tasks that
process its shard, so the data passing through the driver does not grow with the corpus.
"""

import math
import zlib
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    collect_list,
    collect_set,
    first,
    floor,
    length,
    lit,
    pmod,
    regexp_replace,
    row_number,
    sha2,
    shiftleft,
    sort_array,
    struct,
    substring,
    trim,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.pandas.types import to_arrow_type

from scoutline.functions.large_groups import SALTS, broadcast_if_small, join_skewed_keys
from scoutline.llm.common import ScratchStorage, limit_arrow_batch_bytes, salted_lookup
from scoutline.llm.suffix_automaton import RepeatAutomaton, serialize_repeat_automaton
from scoutline.storage import checkpointed

MIN_WORDS = 35
ANCHOR_WORDS = 8
# Windows per text block, and the number of occurrences above which an anchor is considered hot.
HOME_WINDOWS = 256
CROWDED_PLACES = 256
# Building an automaton takes about 500 bytes per word. A task matches about STREAMED_WORDS words per automaton.
SHARD_WORDS = 100_000
STREAMED_WORDS = 1_000_000
MAX_BROADCAST_BYTES = 64 << 20

# Schema of a text fragment that starts at word index ``offset`` and represents ``copies`` documents.
STRETCH = "text_key binary, offset int, text binary, copies long"
PIECE = "text_key binary, offset int, copies long, anchor long, first int, end int"
PASSAGE = f"{STRETCH}, words int, home long, is_crowded boolean"
SPAN = "text_key binary, start int, end int"
SPANS = "array<struct<start: int, end: int>>"

# Matches any whitespace between words other than a single space.
UNTIDY_SPACE = r"[\x20\x09-\x0D]{2,}|[\x09-\x0D]"

MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)
LOW_BITS = np.uint64(2**32 - 1)


# Single-text helpers


def split_by_anchor(
    words: Sequence[bytes], window: int, anchor_words: int
) -> tuple[np.ndarray, ...]:
    """Group consecutive windows by anchor and return each segment's anchor hash and start and end window indices."""
    hashes = np.fromiter(map(zlib.crc32, words), np.uint64, len(words))
    n_ngrams = len(words) - anchor_words + 1
    ngrams = np.zeros(n_ngrams, np.uint64)
    for offset in range(anchor_words):
        ngrams += hashes[offset : offset + n_ngrams]
        ngrams *= MULTIPLIER

    # Pack the position into the low bits so the minimum hash carries its index and ties resolve to the leftmost.
    minima = ngrams & ~LOW_BITS | np.arange(n_ngrams, dtype=np.uint64)
    covered = 1
    width = window - anchor_words + 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    boundaries = np.concatenate(
        ([0], np.flatnonzero(minima[1:] != minima[:-1]) + 1, [len(minima)])
    )
    return (
        ngrams[minima[boundaries[:-1]] & LOW_BITS].view(np.int64),
        boundaries[:-1],
        boundaries[1:],
    )


def merge_ranges(ranges: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    merged = []
    for start, end in ranges:
        if merged and start <= merged[-1][1]:
            start = merged[-1][0]
            end = max(merged.pop()[1], end)
        merged.append((start, end))
    return merged


def remove_spans(text: bytes, spans: Sequence[tuple[int, int]]) -> bytes:
    """Remove the given word spans and their trailing whitespace, preserving all other bytes."""
    codes = np.frombuffer(b" " + text, np.uint8)
    is_space = (codes == 0x20) | ((codes >= 0x09) & (codes <= 0x0D))
    word_starts = np.append(np.flatnonzero(is_space[:-1] & ~is_space[1:]), len(text))
    boundaries = [0, *word_starts[np.ravel(spans)].tolist(), len(text)]
    return b"".join(
        text[start:end] for start, end in zip(boundaries[::2], boundaries[1::2])
    )


# Arrow batch helpers


def _extract_anchor_segments(
    batches: Iterator[pa.RecordBatch], window: int, anchor_words: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows, segments = [], []
        for row, text in enumerate(batch["text"].to_pylist()):
            if len(words := text.split()) >= window:
                rows.append(row)
                segments.append(split_by_anchor(words, window, anchor_words))
        if segments:
            anchors, starts, ends = map(np.concatenate, zip(*segments))
            parent_rows = batch.drop_columns("text").take(
                np.repeat(rows, [len(arrays[0]) for arrays in segments])
            )
            columns = {
                "anchor": anchors,
                "first": starts.astype(np.int32),
                "end": ends.astype(np.int32),
            }
            yield pa.record_batch(
                dict(zip(parent_rows.column_names, parent_rows.columns)) | columns
            )


def _merge_segments_into_passages(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Merge each fragment's adjacent segments that share a partition key, and extract their text as passages."""
    for batch in batches:
        rows, segments = (
            batch["pieces"].value_parent_indices().to_numpy(),
            batch["pieces"].flatten(),
        )
        starts, ends, partition_keys, is_hot = (
            column.to_numpy(zero_copy_only=False) for column in segments.flatten()
        )
        continues_run = starts[1:] == ends[:-1]
        for column in (rows, partition_keys, is_hot):
            continues_run &= column[1:] == column[:-1]
        boundaries = np.flatnonzero(np.append(True, ~continues_run))
        runs = zip(
            boundaries.tolist(),
            starts[boundaries].tolist(),
            ends[np.append(boundaries[1:], len(ends)) - 1].tolist(),
        )

        segment_indices = []
        passage_starts = []
        passage_words = []
        for row, row_runs in groupby(runs, lambda run: rows[run[0]]):
            words = batch["text"][row].as_py().split()
            for segment_index, run_start, run_end in row_runs:
                # Cap each passage at HOME_WINDOWS windows, even for highly repetitive text.
                for start in range(run_start, run_end, HOME_WINDOWS):
                    segment_indices.append(segment_index)
                    passage_starts.append(start)
                    passage_words.append(
                        words[start : min(start + HOME_WINDOWS, run_end) + window - 1]
                    )
        parent_rows = batch.select(["text_key", "offset", "copies"]).take(
            rows[segment_indices]
        )
        passages = {
            "text_key": parent_rows["text_key"],
            "offset": parent_rows["offset"].to_numpy()
            + np.array(passage_starts, np.int32),
            "text": pa.array(map(b" ".join, passage_words), pa.binary()),
            "copies": parent_rows["copies"],
            "words": pa.array(map(len, passage_words), pa.int32()),
            "home": partition_keys[segment_indices],
            "is_crowded": is_hot[segment_indices],
        }
        yield pa.record_batch(passages)


def _match_repeated_spans(
    passages: pa.Table | pa.RecordBatch, automaton: RepeatAutomaton, window: int
) -> pa.RecordBatch:
    keys, starts, ends = [], [], []
    for key, offset, text in zip(
        *(passages[name].to_pylist() for name in ("text_key", "offset", "text"))
    ):
        for start, end in automaton.repeated_spans(text.split(), window):
            keys.append(key)
            starts.append(offset + start)
            ends.append(offset + end)
    columns = [
        pa.array(keys, pa.binary()),
        pa.array(starts, pa.int32()),
        pa.array(ends, pa.int32()),
    ]
    return pa.record_batch(columns, ["text_key", "start", "end"])


# Pipeline stages


def partition_passages_by_anchor(
    fragments: DataFrame, window: int, anchor_words: int, scratch: ScratchStorage
) -> DataFrame:
    """Return passages whose anchors repeat, with their partition key (``home``) and skew flag (``is_crowded``)."""
    segments = scratch.store(
        fragments.mapInArrow(
            partial(_extract_anchor_segments, window=window, anchor_words=anchor_words),
            PIECE,
        )
    )

    # Put the text hash in the high bits, above the block index, so all anchors of a passage select the same text.
    block = floor((col("offset") + col("first")) / HOME_WINDOWS) % 2**20
    block_key = shiftleft(xxhash64("text_key"), 20) + block
    rank_window = Window.partitionBy("anchor").orderBy(block_key)
    anchor_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # A literal rank limit lets each task keep only enough segments per anchor to detect skew and find the
    # partition key. All segments of hot anchors are then joined to their keys in the tasks that read them.
    rank, is_hot = col("rank"), col("is_crowded")
    anchor_stats = {
        "occurrences": F.sum("copies").over(anchor_window),
        "home": F.min(block_key).over(anchor_window),
        "is_crowded": F.max(rank).over(anchor_window) > CROWDED_PLACES,
    }
    candidates = scratch.store(
        segments.withColumn("rank", row_number().over(rank_window))
        .where(rank <= CROWDED_PLACES + 1)
        .withColumns(anchor_stats)
        .where((col("occurrences") > 1) & (~is_hot | (rank == 1)))
        .drop("copies", "rank", "occurrences")
    )
    hot_segments = join_skewed_keys(
        segments,
        candidates.where(is_hot).select("anchor", "home", is_hot),
        key="anchor",
    )
    assignments = scratch.store(
        candidates.where(~is_hot)
        .unionByName(hot_segments.drop("copies"))
        .groupBy("text_key", "offset")
        .agg(
            sort_array(collect_set(struct("first", "end", "home", is_hot))).alias(
                "pieces"
            )
        )
    )
    scratch.discard(segments, candidates)

    dedup_aggs = [first("text").alias("text"), F.sum("copies").alias("copies")]
    assigned = (
        fragments.groupBy("text_key", "offset")
        .agg(*dedup_aggs)
        .join(assignments, ["text_key", "offset"])
    )
    return scratch.store(
        assigned.mapInArrow(
            partial(_merge_segments_into_passages, window=window), PASSAGE
        )
    )


def build_automata(passages: DataFrame) -> DataFrame:
    """Build one serialized ``automaton`` of repeats per ``shard``, deduplicating identical passages first."""

    def build_shard_automaton(key: tuple, group: pa.Table) -> pa.Table:
        automaton = serialize_repeat_automaton(
            zip(group["text"].to_pylist(), group["copies"].to_pylist())
        )
        return pa.table({"shard": [key[0].as_py()], "automaton": [automaton]})

    distinct = passages.groupBy("shard", "text").agg(F.sum("copies").alias("copies"))
    return distinct.groupBy("shard").applyInArrow(
        build_shard_automaton, "shard long, automaton binary"
    )


def match_passages(passages: DataFrame, automata: DataFrame, window: int) -> DataFrame:
    """Match passages against their shard's automaton and return repeated spans as word offsets in the full text."""
    passages = passages.select("shard", "text_key", "offset", "text", "words")
    if (
        automata.agg(zeroifnull(F.sum(length("automaton")))).first()[0]
        <= MAX_BROADCAST_BYTES
    ):
        serialized = {
            row.shard: bytes(row.automaton) for row in automata.toLocalIterator()
        }
        broadcast_automata = passages.sparkSession.sparkContext.broadcast(serialized)

        def match_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            loaded_shard = automaton = None
            for batch in batches:
                shards, starts, counts = np.unique(
                    batch["shard"], return_index=True, return_counts=True
                )
                for shard, start, count in zip(shards.tolist(), starts, counts):
                    if shard != loaded_shard:
                        loaded_shard = shard
                        automaton = RepeatAutomaton(broadcast_automata.value[shard])
                    yield _match_repeated_spans(
                        batch.slice(start, count), automaton, window
                    )

        # Sort by shard so a task deserializes each automaton once and holds only one at a time.
        return passages.sortWithinPartitions("shard").mapInArrow(match_partition, SPAN)

    def match_group(group: pa.Table, replica: pa.Table) -> pa.Table:
        automaton = RepeatAutomaton(replica["automaton"][0].as_py())
        return pa.Table.from_batches([_match_repeated_spans(group, automaton, window)])

    # A passage shared by many documents can skew its shard, so salt each shard and bucket the salts by word count.
    salted = passages.withColumn(
        "salt", pmod(xxhash64("text_key", "offset"), lit(SALTS))
    )
    bucket = floor(
        F.sum("words").over(Window.partitionBy("shard").orderBy("salt"))
        / STREAMED_WORDS
    )
    word_counts = salted.groupBy("shard", "salt").agg(F.sum("words").alias("words"))
    buckets = checkpointed(word_counts.select("shard", "salt", bucket.alias("part")))
    groups = salted.join(broadcast_if_small(buckets), ["shard", "salt"]).groupBy(
        "shard", "part"
    )
    replica_keys = buckets.select("shard", col("part").alias("replica")).distinct()
    replicas = automata.join(broadcast_if_small(replica_keys), "shard")
    return groups.cogroup(replicas.groupBy("shard", "replica")).applyInArrow(
        match_group, SPAN
    )


def _text_key(text: Column) -> Column:
    """Return the first 128 bits of the text's SHA-256, used to deduplicate identical texts."""
    return unhex(substring(sha2(text, 256), 1, 32))


def find_repeated_spans(texts: DataFrame, min_words: int) -> DataFrame:
    """Return the sorted, possibly overlapping repeated word ``spans`` per ``text_key``. ``text`` must be binary."""
    scratch = ScratchStorage(texts.sparkSession, "passages")
    full_texts = texts.select(
        _text_key(col("text")).alias("text_key"), lit(0).alias("offset"), "text"
    )
    full_texts = full_texts.withColumn("copies", lit(1).cast("long"))
    anchored = partition_passages_by_anchor(
        full_texts, min_words, min(ANCHOR_WORDS, min_words), scratch
    )
    hot_passages = anchored.where(col("is_crowded")).select(
        "text_key", "offset", "text", "copies"
    )
    repartitioned = partition_passages_by_anchor(
        hot_passages, min_words, min_words, scratch
    )

    passages = anchored.where(~col("is_crowded")).unionByName(repartitioned)
    n_shards = max(
        math.ceil(passages.agg(zeroifnull(F.sum("words"))).first()[0] / SHARD_WORDS), 1
    )
    passages = passages.withColumn("shard", pmod(xxhash64("home"), lit(n_shards)))
    automata = scratch.store(build_automata(passages))

    spans = match_passages(passages, automata, min_words).groupBy("text_key")
    spans = scratch.store(
        spans.agg(sort_array(collect_list(struct("start", "end"))).alias("spans"))
    )
    scratch.discard_all_but(spans)
    return spans


def remove_repeated_passages(
    documents: DataFrame, min_words: int = MIN_WORDS, earlier: DataFrame | None = None
) -> DataFrame:
    """Remove from ``text`` every sequence of at least ``min_words`` words that occurs more than once in the corpus.

    Words are split on ASCII whitespace and compared exactly. All occurrences are removed, including the first and
    repeats within one text. Repeats are detected on the input only, so removal does not trigger further matches.
    Adds or overwrites ``n_words`` (before removal), ``n_removed`` and ``removed_spans`` (maximal spans, as word
    offsets), and updates ``n_chars`` if present. The remaining text is unchanged, including line breaks.

    If an ``earlier`` corpus is given, it is added to the reference shards, so passages that also appear in it are
    removed from the documents. It is neither modified nor returned, and only its ``text`` column is read.

    Null texts stay null and have zero words. Duplicate rows count as repeats, so their texts are emptied if long
    enough. ``doc_id`` is used only for salting and may be null or non-unique. Empty input returns an empty DataFrame.
    Each task holds one text at a time as a list of words, which takes about 15 times the text's size in memory.
    """
    if min_words < 1:
        raise ValueError("A repeated passage has at least one word")
    limit_arrow_batch_bytes(documents.sparkSession)
    text = col("text").cast("binary")
    texts = (
        documents.select(text)
        if earlier is None
        else documents.select(text).union(earlier.select(text))
    )
    spans = find_repeated_spans(texts.toDF("text").dropna(), min_words)

    @arrow_udf(
        f"struct<text: binary, n_words: long, n_removed: long, removed_spans: {SPANS}>"
    )
    def remove_repeats(texts: pa.Array, span_lists: pa.Array) -> pa.Array:
        results = []
        for original, text_spans in zip(texts.to_pylist(), span_lists.to_pylist()):
            merged = merge_ranges(
                (span["start"], span["end"]) for span in text_spans or ()
            )
            cleaned = remove_spans(original, merged) if merged else original
            n_removed = sum(end - start for start, end in merged)
            results.append((cleaned, len((original or b"").split()), n_removed, merged))
        return pa.array(results, result_type)

    result_type = to_arrow_type(remove_repeats.returnType)
    text_key = _text_key(coalesce(text, lit(b"")))
    keyed = documents.select(
        struct("*").alias("row"), "doc_id", text_key.alias("text_key")
    )
    results = salted_lookup(keyed, spans, "text_key", spread_by="doc_id").select(
        "row", remove_repeats(col("row.text").cast("binary"), "spans").alias("cut")
    )
    updates = {"text": col("cut.text").cast("string")}
    if "n_chars" in documents.columns:
        has_removals = col("cut.n_removed") > 0
        updates["n_chars"] = when(has_removals, length(updates["text"])).otherwise(
            col("row.n_chars")
        )
    updates |= {
        name: col("cut")[name] for name in ("n_words", "n_removed", "removed_spans")
    }
    columns = {name: col("row")[name] for name in documents.columns} | updates
    return results.select(*(column.alias(name) for name, column in columns.items()))


def repeated_passage_report(
    spark: SparkSession, data_dir: str, min_words: int = MIN_WORDS
) -> DataFrame:
    """Return each document's total and removed word counts, and the SHA-256 of its space-joined remaining words."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet").select(
        "doc_id", "text"
    )
    normalized_text = trim(regexp_replace(coalesce("text", lit("")), UNTIDY_SPACE, " "))
    return remove_repeated_passages(documents, min_words).select(
        "doc_id",
        "n_words",
        "n_removed",
        sha2(normalized_text, 256).alias("kept_sha256"),
    )
