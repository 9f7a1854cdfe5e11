import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import pyarrow as pa
import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from scoutline.llm import near_duplicates
from scoutline.llm.near_duplicates import (
    find_connected_components,
    drop_near_duplicates,
    group_near_duplicates,
    link_fingerprints,
    near_duplicate_groups,
    pack_tiles,
    replicate_tiles_to_regions,
    enumerate_profile_offsets,
    simhash,
    tile_pairs,
)
from scoutline.storage import ensure_checkpoint_dir
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key


def reference_simhash(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0d]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [
        f"{xxhash.xxh64(shingle.encode(), seed=42).intdigest():064b}"
        for shingle in shingles
    ]
    return int(
        "".join("01"[2 * bits.count("1") > len(hashes)] for bits in zip(*hashes))
        or "0",
        2,
    )


def reference_components(fingerprints: dict[int, int], radius: int) -> dict[int, int]:
    groups = {key: {key} for key in fingerprints}
    for left, right in combinations(fingerprints, 2):
        if (
            (fingerprints[left] ^ fingerprints[right]) % 2**64
        ).bit_count() <= radius and right not in groups[left]:
            groups |= dict.fromkeys(merged := groups[left] | groups[right], merged)
    return {key: min(group) for key, group in groups.items()}


@given(st.text("abAÄä \t\n\x0b\x1c\xa0大", max_size=40))
def test_simhash_matches_reference(text):
    assert simhash(text.encode()) % 2**64 == reference_simhash(text)


def test_simhash_matches_reference_across_shingle_batches(monkeypatch):
    monkeypatch.setattr(near_duplicates, "SHINGLES_AT_ONCE", 7)
    assert all(
        simhash(generate_text(n, n).encode()) % 2**64
        == reference_simhash(generate_text(n, n))
        for n in range(40)
    )


def test_sample_corpus_groups_match_brute_force(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet")
    fingerprints = {
        row.doc_id: reference_simhash(row.text) for row in documents.collect()
    }
    components = reference_components(fingerprints, 3)
    expected = {
        (doc_id, f"{value:016x}", components[doc_id])
        for doc_id, value in fingerprints.items()
    }
    assert sorted(
        map(tuple, near_duplicate_groups(spark, sample_dir).collect())
    ) == sorted(expected)


@pytest.mark.parametrize(
    "radius, parts, tile_rows", [(3, 4, 3), (2, 8, 1000), (5, 1, 20)]
)
def test_components_match_brute_force_for_chains_and_dense_clusters(
    spark, radius, parts, tile_rows
):
    rng, values = random.Random(radius), {0, 1, 2**64 - 1, 2**63, 2**63 - 1}
    for _ in range(6):
        centre = value = rng.getrandbits(64)
        for _ in range(60):
            value ^= sum(
                1 << bit
                for bit in rng.sample(
                    range(64), rng.choice([radius] * 20 + [radius + 1])
                )
            )
            values |= {value, centre ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64)}
    signed = {(value + 2**63) % 2**64 - 2**63: value for value in values}

    ensure_checkpoint_dir(spark)
    fingerprints = spark.createDataFrame(
        [(value,) for value in signed], "fingerprint long"
    )
    roots = find_connected_components(
        link_fingerprints(fingerprints, radius, parts, tile_rows)
    ).collect()
    expected = [
        (node, root)
        for node, root in reference_components(signed, radius).items()
        if node != root
    ]
    assert sorted(map(tuple, roots)) == sorted(expected)


def test_compares_pairs_once_and_only_within_popcount_radius(spark):
    rng = random.Random(1)
    # Skew the data: a third of the fingerprints share a popcount profile, with one bit set in each part.
    values = {rng.getrandbits(63) for _ in range(400)}
    values |= {
        sum(1 << 16 * part + rng.randrange(15) for part in range(4)) for _ in range(200)
    }
    offsets = [offset for offset in enumerate_profile_offsets(4, 3) if offset >= 0]
    tiles = pack_tiles(
        spark.createDataFrame([(value,) for value in values], "fingerprint long"),
        4,
        tile_rows=5,
    )
    tile_groups = defaultdict(list)
    pair_counts = Counter()
    for row in replicate_tiles_to_regions(tiles, offsets, 4, block_rows=20).collect():
        tile_groups[row.region, row.resident_block, row.visitor_block].append(
            row.asDict()
        )
    for group in tile_groups.values():
        for tile, candidates in tile_pairs(pa.Table.from_pylist(group), offsets):
            pair_counts.update(
                (left, right)
                for left in tile.tolist()
                for right in candidates.tolist()
                if left != right
            )

    popcounts = {
        value: [(value >> 16 * part & 0xFFFF).bit_count() for part in range(4)]
        for value in values
    }
    within_radius = {
        frozenset(pair)
        for pair in combinations(values, 2)
        if sum(abs(left - right) for left, right in zip(*map(popcounts.get, pair))) <= 3
    }
    assert set(map(frozenset, pair_counts)) == within_radius and set(
        pair_counts.values()
    ) == {1}
    assert (
        max(
            sum(len(tile["members"]) for tile in group)
            for group in tile_groups.values()
        )
        <= 80
    )


def test_tile_replication_factor_is_well_below_offset_count(spark):
    offsets = [offset for offset in enumerate_profile_offsets(4, 3) if offset >= 0]
    tiles = pack_tiles(
        spark.range(50_000).selectExpr("xxhash64(id) AS fingerprint"),
        4,
        tile_rows=1_000,
    )
    replica_count = (
        replicate_tiles_to_regions(tiles, offsets, 4, block_rows=16_000)
        .selectExpr("sum(size(members))")
        .first()[0]
    )
    assert replica_count / 50_000 < len(offsets) / 3


def test_long_path_forms_single_component(spark):
    ensure_checkpoint_dir(spark)
    edges = spark.createDataFrame(
        [(node + 1, node) for node in range(1_000)], "high long, low long"
    )
    assert sorted(find_connected_components(edges).collect()) == [
        (node + 1, 0) for node in range(1_000)
    ]


def test_keeps_one_document_per_duplicate_group(spark):
    original = generate_text(1, 3000)
    rows = [
        (7, original),
        (3, original.upper()),
        (9, f"{original} more"),
        (4, generate_text(2)),
        *[(5, generate_text(3))] * 50,
    ]
    assert sorted(
        row.doc_id
        for row in drop_near_duplicates(make_documents(spark, rows)).collect()
    ) == [3, 4, 5]


@pytest.mark.parametrize(
    "broadcast_rows",
    [0, near_duplicates.BROADCAST_ROWS],
    ids=["many losers", "few losers"],
)
def test_handles_edge_case_rows(spark, monkeypatch, broadcast_rows):
    monkeypatch.setattr(near_duplicates, "BROADCAST_ROWS", broadcast_rows)
    groups = group_near_duplicates(make_edge_case_documents(spark)).collect()
    assert sorted(row.fingerprint % 2**64 for row in groups) == sorted(
        reference_simhash(text) for _, text in EDGE_CASE_ROWS
    )
    assert {row.component_id for row in groups if row.fingerprint == 0} == {1}
    assert [
        row.component_id for row in groups if row.doc_id is None and row.fingerprint
    ] == [None]

    deduped_df = drop_near_duplicates(make_edge_case_documents(spark))
    assert deduped_df.columns == make_edge_case_documents(spark).columns
    assert set(collect_by_key(deduped_df, "doc_id", "text")) == {(1, None)} | {
        row for row in EDGE_CASE_ROWS if (row[1] or "").strip()
    }


def test_dropping_few_duplicates_does_not_shuffle_text(spark, capsys):
    drop_near_duplicates(
        make_documents(
            spark, [(1, generate_text(1)), (2, generate_text(1)), (3, generate_text(3))]
        )
    ).explain()
    assert "Exchange hashpartitioning" not in capsys.readouterr().out


def test_handles_empty_input(spark):
    assert drop_near_duplicates(make_documents(spark, [])).count() == 0
