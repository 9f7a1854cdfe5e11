import random
from collections import Counter

import numpy as np
import pytest

from scoutline.llm import spelling_variants
from scoutline.llm.spelling_variants import (
    find_pairs_by_letter_counts,
    group_spelling_variants,
    to_code_point_matrix,
    word_occurrences,
)
from tests.llm.corpora import make_documents, make_edge_case_documents


def is_within_one_edit(word: str, other: str) -> bool:
    shorter, longer = sorted((word, other), key=len)
    if len(shorter) == len(longer):
        return sum(map(str.__ne__, word, other)) == 1
    return any(
        longer[:index] + longer[index + 1 :] == shorter for index in range(len(longer))
    )


def brute_force_variants(counts: dict[str, int]) -> list[tuple]:
    neighbours = {
        word: [other for other in counts if is_within_one_edit(word, other)]
        for word in counts
    }
    candidates = {
        word: min(others, key=lambda other: (-counts[other], other), default=None)
        for word, others in neighbours.items()
    }
    corrections = {
        word: other
        for word, other in candidates.items()
        if other and counts[other] >= 10 * counts[word]
    }

    def find_root(word: str) -> str:
        return find_root(corrections[word]) if word in corrections else word

    rows = [
        (word, corrections.get(word), find_root(word), n, len(neighbours[word]))
        for word, n in counts.items()
    ]
    return sorted((*row, counts.get(row[1])) for row in rows)


def collect_variants(spark, counts: dict[str | None, int], **options) -> list[tuple]:
    counts_df = spark.createDataFrame(list(counts.items()), "word string, n int")
    occurrences = counts_df.selectExpr("word", "n", "explode(sequence(1, n)) AS length")
    return sorted(map(tuple, group_spelling_variants(occurrences, **options).collect()))


def test_gram_matrix_filter_returns_exactly_pairs_with_close_letter_counts():
    rng = random.Random(0)
    words = sorted(
        {"".join(rng.choices("abcé", k=rng.choice([4, 5]))) for _ in range(150)}
    )

    def squared_distance(word: str, other: str) -> int:
        return sum((word.count(letter) - other.count(letter)) ** 2 for letter in "abcé")

    index_pairs = zip(
        *find_pairs_by_letter_counts(
            to_code_point_matrix(words, 4), np.zeros(len(words))
        )
    )
    pairs = [
        (word, other)
        for word in words
        for other in words
        if len(word) == 4 and (4, word) < (len(other), other)
    ]
    expected = [pair for pair in pairs if squared_distance(*pair) <= 2]
    assert (
        sorted((words[left], words[right]) for left, right in index_pairs)
        == expected
        != pairs
    )


@pytest.mark.parametrize(
    "block_words",
    [6, spelling_variants.BLOCK_WORDS],
    ids=["halved blocks", "whole lengths"],
)
def test_dense_vocabulary_variants_match_brute_force(spark, monkeypatch, block_words):
    for name, value in {
        "BLOCK_WORDS": block_words,
        "TILE_WORDS": 20,
        "LETTERS_PER_GROUP": 3_000,
    }.items():
        monkeypatch.setattr(spelling_variants, name, value)
    rng = random.Random(block_words)
    words = ["".join(rng.choices("aabé😀", k=rng.randrange(1, 8))) for _ in range(900)]
    counts = {word: rng.choice([1, 1, 1, 10, 10, 99, 100, 1_000]) for word in words}

    variants = collect_variants(spark, counts, min_letters=1, min_occurrences=1)

    assert variants == brute_force_variants(counts)
    assert any(
        correction and root != correction for _, correction, root, *_ in variants
    )


def test_handles_thresholds_ties_and_correction_chains(spark):
    counts = {
        "spelling": 2_000,
        "speling": 200,
        "spelinq": 20,
        "spélinq": 2,
        "spelin": 500,
        "spellint": 1,
        None: 9,
    }
    counts |= {
        "variant": 2,
        "varianta": 20,
        "Variant": 20,
        "vairant": 900,
        "x" * 50_000: 2,
        "x" * 50_001: 19,
    }
    assert [row[:3] + row[4:5] for row in collect_variants(spark, counts)] == [
        ("Variant", None, "Variant", 1),
        ("speling", "spelling", "spelling", 2),
        ("spelinq", "speling", "spelling", 2),
        ("spelling", None, "spelling", 1),
        ("spélinq", "spelinq", "spelling", 1),
        ("vairant", None, "vairant", 0),
        ("variant", "Variant", "Variant", 2),
        ("varianta", None, "varianta", 1),
        ("x" * 50_000, None, "x" * 50_000, 1),
        ("x" * 50_001, None, "x" * 50_001, 1),
    ]


def test_extracts_maximal_letter_runs_and_lowercases_only_ascii(spark):
    documents = make_documents(
        spark,
        [(1, "ÉCLAIRS, Straßen-Bahnen short Winter2Summers naïveté×two ΩMEGAWATT")],
    )
    words = [row.word for row in word_occurrences(documents).collect()]
    assert words == ["Éclairs", "straßen", "summers", "naïveté×two", "megawatt"]


def test_sums_counts_across_corpora_before_applying_thresholds(spark):
    # The misspellings are synthetic test data.
    first_counts = [
        ("separate", 12),
        ("seperate", 1),
        ("separete", 1),
        ("uncounted", None),
    ]
    second_counts = [("separate", 8), ("seperate", 1), ("separate", None), (None, 5)]
    counts_df = spark.createDataFrame(
        first_counts + second_counts, "word string, n int"
    )
    assert sorted(group_spelling_variants(counts_df, count_column="n").collect()) == [
        ("separate", None, "separate", 20, 1, None),
        ("seperate", "separate", "separate", 2, 1, 20),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = make_edge_case_documents(spark).filter("doc_id IS DISTINCT FROM 8")
    variants_df = group_spelling_variants(
        word_occurrences(documents, min_letters=6), min_letters=6
    )
    counts = Counter(
        word
        for row in documents.collect()
        for word in (row.text or "").split()
        if word.isascii()
    )
    expected = brute_force_variants(
        {word: n for word, n in counts.items() if len(word) >= 6 and n > 1}
    )
    assert sorted(map(tuple, variants_df.collect())) == expected != []
    assert collect_variants(spark, {}) == []
