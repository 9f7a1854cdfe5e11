"""Group near-duplicate documents using an exact, tiled comparison of their 64-bit SimHash fingerprints.

1. Fingerprint each text and deduplicate the fingerprints, so exact duplicates add no comparisons.
2. Pack fingerprints with the same profile (the popcounts of their parts) into tiles. Flipping a bit changes one
   popcount by one, so tile pairs whose counts differ by more than the maximum Hamming distance can be pruned.
3. Group adjacent profiles into regions, and replicate each tile once to every region with candidate matches.
   Compare the tile pairs in each region using NumPy's XOR and popcount. Each task emits only a spanning forest
   of the matches it finds.
4. Compute the connected components of the resulting graph on the cluster.

The comparison is exact and therefore quadratic. With four parts it checks about 4% of all pairs of distinct
fingerprints; with eight, about 0.1%, which pays off from roughly a hundred million fingerprints.
"""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_count,
    bool_or,
    broadcast,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    format_string,
    lit,
    monotonically_increasing_id,
    pandas_udf,
    pmod,
    sequence,
    shiftleft,
    shiftrightunsigned,
    size,
    struct,
    transform,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from scoutline.functions.large_groups import BROADCAST_ROWS
from scoutline.llm.common import limit_arrow_batch_bytes, salted_lookup
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    materialize_as_parquet,
)

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
HASH_SEED = 42

# A profile is encoded as an integer in this base, with one digit for each part's popcount.
PROFILE_BASE = 128
# Per-task memory limits: shingle hashes per batch, distance matrix cells per batch, and full tiles per side.
SHINGLES_AT_ONCE = 65_536
CELLS_AT_ONCE = 131_072
TILES_PER_BLOCK = 16


def simhash(text: bytes | None, shingle_words: int = SHINGLE_WORDS) -> int:
    """Return a text's SimHash as a signed integer. A bit is set if it is set in over half of the shingle hashes.

    Text is split on ASCII whitespace, and only A to Z are lowercased. A text shorter than ``shingle_words`` is
    treated as one shingle, and a text without words has fingerprint 0.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    width = min(shingle_words, len(words))
    shingle_count = len(words) - width + 1
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, shingle_count, SHINGLES_AT_ONCE):
        columns = (
            words[start + offset : start + offset + SHINGLES_AT_ONCE]
            for offset in range(width)
        )
        hashes = np.array(
            [
                xxh64_intdigest(b" ".join(shingle), HASH_SEED)
                for shingle in zip(*columns)
            ],
            np.uint64,
        )
        bit_counts += (
            np.unpackbits(hashes.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
    return int(np.packbits(2 * bit_counts > shingle_count).view(np.int64)[0])


def enumerate_profile_offsets(parts: int, max_distance: int) -> list[int]:
    """Return all offsets between two profiles whose popcounts differ by at most ``max_distance`` in total."""
    if parts == 0:
        return [0]
    return [
        prefix * PROFILE_BASE + delta
        for delta in range(-max_distance, max_distance + 1)
        for prefix in enumerate_profile_offsets(parts - 1, max_distance - abs(delta))
    ]


def tile_pairs(
    block_pair: pa.Table, offsets: Sequence[int]
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each local tile's fingerprints with those of the replicas whose profile is lower by one of ``offsets``."""
    profiles, tile_ids, is_replica, members = (
        block_pair[name].to_numpy()
        for name in ("profile", "tile", "is_visitor", "members")
    )
    for index in np.flatnonzero(~is_replica):
        deltas = profiles[index] - profiles
        is_candidate = (
            is_replica
            & np.isin(deltas, offsets)
            & ((deltas > 0) | (tile_ids <= tile_ids[index]))
        )
        if is_candidate.any():
            yield members[index], np.concatenate(members[is_candidate])


def compare_tiles(
    pairs: Iterable[tuple[np.ndarray, np.ndarray]], max_distance: int
) -> pa.Table:
    """Compare tile pairs, using union-find to link each matched fingerprint to the lowest in its local component."""
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while node in parents:
            parents[node] = parents.get(parents[node], parents[node])
            node = parents[node]
        return node

    for tile, candidates in pairs:
        batch_size = max(1, CELLS_AT_ONCE // len(candidates))
        for start in range(0, len(tile), batch_size):
            batch = tile[start : start + batch_size]
            distances = np.bitwise_count((batch[:, None] ^ candidates).view(np.uint64))
            if distances.min() > max_distance:
                continue
            rows, columns = np.divmod(
                np.flatnonzero(distances <= max_distance), len(candidates)
            )
            for pair in zip(batch[rows].tolist(), candidates[columns].tolist()):
                low, high = sorted(map(find_root, pair))
                if low != high:
                    parents[high] = low
    edges = {"high": list(parents), "low": [find_root(node) for node in parents]}
    return pa.table(
        {name: pa.array(values, pa.int64()) for name, values in edges.items()}
    )


def pack_tiles(fingerprints: DataFrame, parts: int, tile_rows: int) -> DataFrame:
    """Hash-partition each ``profile`` into tiles of about ``tile_rows`` fingerprints, collected as ``members``."""
    width = 64 // parts
    segments = [
        shiftrightunsigned(shiftleft("fingerprint", index * width), 64 - width)
        for index in range(parts)
    ]
    profile = sum(
        bit_count(segment).cast("long") * PROFILE_BASE**index
        for index, segment in enumerate(segments)
    )
    profiled = fingerprints.select("fingerprint", profile.alias("profile"))
    tile_counts = profiled.groupBy("profile").agg(
        ceil(count("*") / tile_rows).alias("tile_count")
    )
    return checkpointed(
        salted_lookup(profiled, tile_counts, "profile", spread_by="fingerprint")
        .groupBy(
            "profile", pmod(F.hash("fingerprint"), col("tile_count")).alias("tile")
        )
        .agg(collect_list("fingerprint").alias("members"))
    )


def replicate_tiles_to_regions(
    tiles: DataFrame, offsets: Sequence[int], parts: int, block_rows: int
) -> DataFrame:
    """Emit each tile once per block pair it belongs to, as a local tile of the ``region`` or as a replica.

    A region groups profiles that differ only in the lowest bit of each popcount. Replicas (``is_visitor``) go to the
    regions reachable through ``offsets``. Local tiles and replicas are both split into blocks of about ``block_rows``
    fingerprints. A block pair is one ``resident_block`` (local) and one ``visitor_block`` (replicas), so its size is
    bounded even in a skewed region.
    """
    region_mask = ~sum(PROFILE_BASE**index for index in range(parts))
    targets = transform(
        lit(offsets), lambda offset: (col("profile") + offset).bitwiseAND(region_mask)
    )
    local_tiles = tiles.withColumns(
        {"region": col("profile").bitwiseAND(region_mask), "is_visitor": lit(False)}
    )
    replicas = tiles.withColumn("region", explode(array_distinct(targets))).withColumn(
        "is_visitor", lit(True)
    )
    region_tiles = local_tiles.unionByName(replicas)
    is_replica = col("is_visitor")

    # Small enough to broadcast: at most 5 ** 8 non-empty regions with eight parts, and fewer with fewer parts.
    block_counts = region_tiles.groupBy("region").agg(
        ceil(F.sum(when(~is_replica, size("members"))) / block_rows).alias(
            "resident_blocks"
        ),
        ceil(F.sum(when(is_replica, size("members"))) / block_rows).alias(
            "visitor_blocks"
        ),
    )
    block_pairs = region_tiles.join(broadcast(block_counts.dropna()), "region")
    # Assign a profile's tiles round-robin to blocks on their own side, and pair them with every block on the other.
    for side, is_own_side in {"resident": ~is_replica, "visitor": is_replica}.items():
        num_blocks = col(f"{side}_blocks")
        own_block = array(pmod(F.hash("profile") + col("tile"), num_blocks))
        block_ids = when(is_own_side, own_block).otherwise(
            sequence(lit(0), num_blocks - 1)
        )
        block_pairs = block_pairs.withColumn(f"{side}_block", explode(block_ids)).drop(
            f"{side}_blocks"
        )
    return block_pairs


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    parts: int = 4,
    tile_rows: int = 16_384,
) -> DataFrame:
    """Return edges (``high``, ``low``) connecting exactly those fingerprints that match directly or transitively.

    Two fingerprints match if their Hamming distance is at most ``max_distance``. ``fingerprints`` must have one row
    per distinct ``fingerprint``. ``parts`` and ``tile_rows`` only affect performance.
    """
    if parts not in (1, 2, 4, 8) or not 0 <= max_distance < 64:
        raise ValueError("parts must be 1, 2, 4 or 8, and max_distance from 0 to 63")
    forward_offsets = [
        offset
        for offset in enumerate_profile_offsets(parts, max_distance)
        if offset >= 0
    ]

    def compare(block_pair: pa.Table) -> pa.Table:
        return compare_tiles(tile_pairs(block_pair, forward_offsets), max_distance)

    tiles = pack_tiles(fingerprints, parts, tile_rows)
    block_pairs = replicate_tiles_to_regions(
        tiles, forward_offsets, parts, TILES_PER_BLOCK * tile_rows
    )
    return block_pairs.groupBy(
        "region", "resident_block", "visitor_block"
    ).applyInArrow(compare, "high long, low long")


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Rewrite edges until every node points directly to the lowest node in its connected component.

    This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce
    and Beyond" (2014), so even a long chain converges in a few iterations.
    """
    while True:
        # Unlike a checkpoint, writing to Parquet resets Spark's size estimate. Self-joins raise that estimate to a
        # power in every iteration, until the arithmetic alone would stall query planning.
        edges = materialize_as_parquet(edges, "components")
        endpoints = edges.unpivot([], ["high", "low"], "end", "node")
        unconverged = (
            endpoints.groupBy("node")
            .agg(
                count("*").alias("links"),
                bool_or(col("end") == "high").alias("points_down"),
            )
            .where(col("points_down") & (col("links") > 1))
        )
        if unconverged.isEmpty():
            return edges

        # Large-star: connect each node's higher neighbours to its lowest neighbour.
        min_neighbours = edges.groupBy("high").agg(F.min("low")).toDF("low", "lowest")
        edges = (
            salted_lookup(edges, min_neighbours, "low", spread_by="high")
            .select("high", coalesce("lowest", "low").alias("low"))
            .transform(checkpointed)
        )
        # Small-star: connect each node's lower neighbours to the lowest of them, and keep only its edge to that one.
        min_neighbours = edges.groupBy("high").agg(F.min("low").alias("lowest"))
        source_node = when(col("low") == col("lowest"), col("high")).otherwise(
            col("low")
        )
        edges = (
            salted_lookup(edges, min_neighbours, "high", spread_by="low")
            .select(source_node.alias("high"), col("lowest").alias("low"))
            .distinct()
        )


def group_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    parts: int = 4,
) -> DataFrame:
    """Assign each input row to a near-duplicate group, a connected component of matching fingerprints.

    Returns ``doc_id``, ``text_hash``, ``fingerprint``, ``component`` (the group's lowest fingerprint) and
    ``component_id`` (its smallest ``doc_id``). Null and empty texts have fingerprint 0 and are matched like any
    other. Rows with a null or duplicate id are grouped by their own text, and ``component_id`` is null only if
    every id in the group is null. Other columns are ignored.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    limit_arrow_batch_bytes(documents.sparkSession)

    @pandas_udf("long")
    def simhash_udf(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [simhash(text, shingle_words) for text in texts], dtype="int64"
        )

    hashed_docs = documents.select(
        "doc_id",
        xxhash64("text").alias("text_hash"),
        simhash_udf(col("text").cast("binary")).alias("fingerprint"),
        monotonically_increasing_id().alias("row_id"),
    ).transform(checkpointed)
    fingerprints = hashed_docs.groupBy("fingerprint").agg(
        F.min("doc_id").alias("first_id")
    )

    roots = find_connected_components(
        link_fingerprints(fingerprints, max_distance, parts)
    ).toDF("fingerprint", "root")
    members = (
        fingerprints.join(roots, "fingerprint", "left")
        .select(
            "fingerprint",
            "first_id",
            coalesce("root", "fingerprint").alias("component"),
        )
        .transform(checkpointed)
    )
    component_ids = members.groupBy("component").agg(
        F.min("first_id").alias("component_id")
    )
    assignments = salted_lookup(
        members, component_ids, "component", spread_by="fingerprint"
    )
    return salted_lookup(
        hashed_docs, assignments, "fingerprint", spread_by="row_id"
    ).select("doc_id", "text_hash", "fingerprint", "component", "component_id")


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    parts: int = 4,
) -> DataFrame:
    """Keep exactly one row per near-duplicate group, the one with the smallest id, with all its columns.

    Null ids sort last, and ties are broken by text hash. Identical rows are deduplicated. All null and empty texts
    fall into one group. Empty input returns an empty DataFrame. Each task holds one text's shingles at a time.

    Rows are selected using only ids and hashes. If few rows are dropped or duplicated, their keys are broadcast and
    the text of the other rows is never shuffled.
    """
    id_nulls_last = coalesce(col("doc_id").cast("long"), lit(2**63 - 1)).alias("id")
    key_cols = ["id", "text_hash"]
    is_kept = col("is_kept")
    key_counts = (
        group_near_duplicates(documents, shingle_words, max_distance, parts)
        .groupBy("component", id_nulls_last, "text_hash")
        .agg(count("*").alias("rows"))
        .transform(checkpointed)
    )
    canonical_keys = (
        key_counts.groupBy("component")
        .agg(F.min(struct(*key_cols)).alias("keeper"))
        .select("keeper.*")
    )
    # Keys to drop or deduplicate. All other rows pass through unchanged.
    duplicate_keys = (
        key_counts.join(
            canonical_keys.withColumn("is_kept", lit(True)), key_cols, "left"
        )
        .where(is_kept.isNull() | (col("rows") > 1))
        .select(*key_cols, is_kept)
        .transform(checkpointed)
    )
    keyed_docs = documents.select(
        id_nulls_last, xxhash64("text").alias("text_hash"), struct("*").alias("row")
    )
    # Spark also applies the one-row-per-key limit before the shuffle, so heavily duplicated rows don't cause skew.
    row_number = F.row_number().over(
        Window.partitionBy(key_cols).orderBy(xxhash64(col("row").cast("string")))
    )
    if duplicate_keys.count() > BROADCAST_ROWS:
        deduplicated = keyed_docs.withColumn("copy", row_number).where(col("copy") == 1)
        return deduplicated.join(
            duplicate_keys.where(is_kept.isNull()), key_cols, "left_anti"
        ).select("row.*")

    result = keyed_docs.join(broadcast(duplicate_keys), key_cols, "left_anti")
    if not duplicate_keys.where(is_kept).isEmpty():
        duplicates = keyed_docs.join(
            broadcast(duplicate_keys.where(is_kept)), key_cols, "left_semi"
        )
        result = result.unionByName(
            duplicates.withColumn("copy", row_number)
            .where(col("copy") == 1)
            .drop("copy")
        )
    return result.select("row.*")


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash fingerprint in hexadecimal and the smallest id in its near-duplicate group."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    return group_near_duplicates(documents).select(
        "doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        "component_id",
    )
