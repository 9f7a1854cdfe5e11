import random

import pytest
import regex
import xxhash
from pyspark.sql.functions import col, lit

from scoutline.llm.winnowing import (
    GRAM_WORDS,
    WINDOW,
    add_fingerprints,
    fingerprint_index,
    jaccard_similarity,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    make_documents,
    make_edge_case_documents,
    generate_text,
)


def reference_winnowing(
    text: str | None, gram_words: int = GRAM_WORDS, window: int = WINDOW
) -> list[tuple[int, int]]:
    """Return (position, hash) fingerprints using the standard winnowing algorithm with a rolling hash."""
    tokens = regex.findall(r"\p{Han}|[^\W_\p{Han}]+", (text or "").lower())
    token_hashes = [xxhash.xxh64_intdigest(token, 42) for token in tokens]
    if not token_hashes:
        return []
    token_hashes += [0] * (gram_words - len(token_hashes))
    hashes, rolling_hash = [], 0
    for position, token_hash in enumerate(token_hashes):
        outgoing_hash = (
            token_hashes[position - gram_words] if position >= gram_words else 0
        )
        rolling_hash = (
            (rolling_hash ^ outgoing_hash << gram_words - 1) << 1 ^ token_hash
        ) % 2**64
        hashes.append((rolling_hash + 2**63) % 2**64 - 2**63)
    hashes = hashes[gram_words - 1 :]
    windows = (
        range(start, min(start + window, len(hashes)))
        for start in range(max(len(hashes) - window + 1, 1))
    )
    selected_positions = {
        min(reversed(positions), key=hashes.__getitem__) for positions in windows
    }
    return [(position, hashes[position]) for position in sorted(selected_positions)]


def make_fingerprinted_pairs(spark, pairs):
    pairs_df = spark.createDataFrame(pairs, ["one", "other"])
    return add_fingerprints(add_fingerprints(pairs_df, "one", "one"), "other", "other")


@pytest.mark.parametrize("gram_words, window", [(5, 4), (1, 1), (2, 7)])
def test_fingerprints_match_reference(spark, gram_words, window):
    texts = [generate_text(n, n) for n in range(30)] + [
        " ".join(random.Random(n).choices("aaab", k=n)) for n in range(60)
    ]
    rows = add_fingerprints(
        make_documents(spark, enumerate(texts)), gram_words=gram_words, window=window
    ).collect()
    assert [row.fingerprints for row in rows] == [
        reference_winnowing(text, gram_words, window) for text in texts
    ]


def test_ties_resolve_to_rightmost_position(spark):
    row = add_fingerprints(make_documents(spark, [(1, "same " * 10)])).first()
    assert [fingerprint.position for fingerprint in row.fingerprints] == [3, 4, 5]


def test_shared_passage_at_guarantee_threshold_matches_at_expected_offset(spark):
    passages = [generate_text(seed, GRAM_WORDS + WINDOW - 1) for seed in range(200)]
    pairs = [
        (
            f"{generate_text(1000 + n, 11)} {passage} {generate_text(2000 + n)}",
            f"{generate_text(3000 + n, 30)}, {passage.upper()}!",
        )
        for n, passage in enumerate(passages)
    ]
    pairs_df = make_fingerprinted_pairs(spark, pairs)
    for row in pairs_df.collect():
        assert {(position + 19, hash_value) for position, hash_value in row.one} & set(
            map(tuple, row.other)
        )


def test_jaccard_similarity(spark):
    half_overlap_text = f"{generate_text(1, 200)} {generate_text(2, 200)}"
    pairs = [
        (generate_text(1), generate_text(1)),
        (None, ""),
        (generate_text(1), generate_text(2)),
        (generate_text(1), ""),
        (generate_text(1, 400), half_overlap_text),
    ]
    pairs_df = make_fingerprinted_pairs(spark, pairs)
    similarities = [
        row[0]
        for row in pairs_df.select(
            jaccard_similarity(col("one"), col("other"))
        ).collect()
    ]
    assert similarities == [1, 1, 0, 0, pytest.approx(1 / 3, abs=0.05)]


def test_edge_case_rows_and_empty_table(spark):
    documents = make_edge_case_documents(spark).withColumn(
        "fingerprints", lit("replaced")
    )
    rows = add_fingerprints(documents).collect()
    assert [list(map(tuple, row.fingerprints)) for row in rows] == [
        reference_winnowing(text) for _, text in EDGE_CASE_ROWS
    ]
    assert add_fingerprints(documents.limit(0)).count() == 0


def test_index_uses_no_python_udfs_and_covers_all_documents(spark, sample_dir, capsys):
    index = fingerprint_index(spark, sample_dir)
    assert_no_python_udfs(index, capsys)
    assert (
        index.select("doc_id").distinct().count()
        == spark.read.parquet(f"{sample_dir}/documents.parquet").count()
    )
