import math
import random
from collections import Counter
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql import Row

from scoutline.llm import decontamination
from scoutline.llm.common import spaced_words, split_words
from scoutline.llm.decontamination import (
    build_index,
    contamination_report,
    effective_window_length,
    drop_contaminated,
    find_benchmark_items,
    hash_words,
    search_index,
    window_fingerprints,
)
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import collect_by_key

BENCHMARK_SCHEMA = "item_id long, text string"


def collect_matches(spark, texts, items, **options) -> list[dict]:
    benchmark = spark.createDataFrame(list(enumerate(items)), BENCHMARK_SCHEMA)
    result = find_benchmark_items(
        make_documents(spark, enumerate(texts)).coalesce(1), benchmark, **options
    )
    return [dict(row.matches) for row in result.orderBy("doc_id").collect()]


def hash_bits(words: list[str]) -> np.ndarray:
    hashes = pd.util.hash_array(np.array(words, object)).tolist()
    return np.array([[value >> bit & 1 for bit in range(64)] for value in hashes])


def brute_force_matches(texts: list[str], items: list[str]) -> list[dict]:
    def count_shingles(words: list[str]) -> Counter:
        return Counter(
            tuple(words[start : start + 5]) for start in range(len(words) - 4)
        )

    def sum_weights(counts: Counter) -> float:
        return math.fsum(
            count / (1 + math.log(item_frequencies.get(shingle, 1)))
            for shingle, count in counts.items()
        )

    item_frequencies = Counter(
        shingle for item in items for shingle in count_shingles(item.split())
    )
    matches = [{} for _ in texts]
    for (doc_id, text), (item_id, item) in product(enumerate(texts), enumerate(items)):
        words, length, item_shingles = (
            text.split(),
            len(item.split()),
            count_shingles(item.split()),
        )
        windows = [
            count_shingles(words[start : start + length])
            for start in range(max(len(words) - length, 0) + 1)
        ]
        score = max(
            sum_weights(window & item_shingles) / sum_weights(window | item_shingles)
            for window in windows
        )
        if score >= 0.8:
            matches[doc_id][item_id] = pytest.approx(score)
    return matches


def test_split_words_ignores_case_and_punctuation_in_any_script():
    assert split_words("Straße, “naïve” ЖУК—大小 x_1") == [
        "strasse",
        "naïve",
        "жук",
        "大",
        "小",
        "x",
        "1",
    ]


@given(st.text() | st.text("aÄ大 \t\n\x1c\x85\xa0\u2028\u3000"))
def test_spaced_words_uses_only_ascii_spaces_as_separators(text):
    assert [
        word.decode() for word in spaced_words(text).split(b" ") if word
    ] == split_words(text)


@pytest.mark.parametrize("lengths", [[1, 2, 30, 255], [7, 256, 599, 601]])
def test_window_fingerprints_match_naive_simhash(lengths):
    words = generate_text(1, 300).split() + ["same"] * 300
    bits = hash_bits(words)
    actual = dict(window_fingerprints(hash_words(pa.array(words)), lengths))
    assert list(actual) == [length for length in lengths if length <= len(words)]
    for length, fingerprints in actual.items():
        majorities = [
            2 * bits[start : start + length].sum(axis=0) > length
            for start in range(len(words) - length + 1)
        ]
        assert fingerprints.tolist() == [
            sum(1 << int(bit) for bit in np.flatnonzero(mask)) for mask in majorities
        ]


@pytest.mark.parametrize("length", [1, 2, 14, 15, 40])
def test_effective_window_matches_full_window_majority_except_for_ties(length):
    words = generate_text(length, length).split()
    fingerprint = int(
        next(
            window_fingerprints(
                hash_words(pa.array(words)), [effective_window_length(length)]
            )
        )[1][0]
    )
    for bit, ones_count in enumerate(hash_bits(words).sum(axis=0)):
        assert 2 * ones_count == length or fingerprint >> bit & 1 == (
            2 * ones_count > length
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 9, 11])
def test_index_finds_exactly_the_fingerprints_within_hamming_radius(radius):
    rng = random.Random(radius)
    items = [rng.getrandbits(64) for _ in range(40)] * 2
    flip_masks = [
        sum(1 << bit for bit in rng.sample(range(64), rng.randrange(12)))
        for _ in range(3000)
    ]
    probes = [rng.choice(items) ^ mask for mask in flip_masks]
    index = build_index(
        [Row(words=["a"], weights={"a": 1.0})] * len(items),
        np.array(items, np.uint64),
        radius,
    )
    pairs = product(range(len(probes)), range(len(items)))
    expected = {
        (probe, item)
        for probe, item in pairs
        if (probes[probe] ^ items[item]).bit_count() <= radius
    }
    assert set(zip(*search_index(index, np.array(probes, np.uint64)))) == expected


def test_sample_corpus_report_matches_exact_phrase_search(spark, sample_dir):
    benchmark = spark.read.parquet(f"{sample_dir}/benchmark.parquet")
    items = {
        row.item_id: " ".join(split_words(row.text)) for row in benchmark.collect()
    }
    report = collect_by_key(contamination_report(spark, sample_dir), "doc_id")
    for row in spark.read.parquet(f"{sample_dir}/documents.parquet").collect():
        text = f" {' '.join(split_words(row.text))} "
        expected = sorted(
            item_id for item_id, words in items.items() if f" {words} " in text
        )
        assert (report[row.doc_id]["item_ids"], report[row.doc_id]["contaminated"]) == (
            expected,
            bool(expected),
        )
    assert any(row["contaminated"] for row in report.values())


def test_matches_near_duplicates_but_not_reordered_text(spark):
    words = generate_text(1, 100).split()
    texts = [
        f"{generate_text(2)} {', '.join(words).upper()}. {generate_text(3)}",
        " ".join([generate_text(4), *words[:50], "changed", *words[51:]]),
        " ".join(sorted(words)),
        " ".join([generate_text(5), *words[:50]]),
        " ".join([*words[50:], generate_text(6)]),
    ]
    assert collect_matches(spark, texts, [" ".join(words)]) == [
        {0: 1},
        {0: pytest.approx(91 / 101)},
        {},
        {},
        {},
    ]


def test_index_recall_against_brute_force_search(spark):
    items = [generate_text(length, length) for length in range(15, 60, 4)]
    items += [
        f"{generate_text(1, 25)} {generate_text(100 + n, 20)}" for n in range(4)
    ] + [" ".join([generate_text(2, 6)] * 6)]
    rng, texts = random.Random(0), []
    for item, trim_count in product(items, range(1, 7)):
        words = item.split()
        position = rng.randrange(len(words))
        for variant in (
            words[trim_count:],
            words[:-trim_count],
            [*words[:position], "changed", *words[position + 1 :]],
        ):
            texts.append(
                " ".join(
                    [
                        generate_text(1000 + len(texts), 6),
                        *variant,
                        generate_text(2000 + len(texts), 6),
                    ]
                )
            )
    expected = brute_force_matches(texts, items)
    assert 100 < sum(map(bool, expected)) < len(texts)
    expected_pairs = {
        (doc_id, item_id)
        for doc_id, matches in enumerate(expected)
        for item_id in matches
    }

    def compute_recall(**options) -> float:
        actual = collect_matches(spark, texts, items, **options)
        actual_pairs = {
            (doc_id, item_id)
            for doc_id, matches in enumerate(actual)
            for item_id in matches
        }
        assert actual_pairs <= expected_pairs
        assert all(
            0.8 <= actual[doc][item] <= expected[doc][item].expected + 1e-9
            for doc, item in actual_pairs
        )
        return len(actual_pairs) / len(expected_pairs)

    assert compute_recall() >= 0.99 and compute_recall(max_distance=0) < 0.5
    assert collect_matches(spark, texts, items, max_distance=24) == expected


def test_text_shorter_than_item_is_treated_as_single_window(spark):
    words = generate_text(1, 40).split()
    texts = [
        " ".join(part)
        for part in (
            words[1:],
            words[:-1],
            words[:33],
            words[:32],
            words[32:],
            words[:3],
            [],
        )
    ]
    expected = [{0: pytest.approx(overlap / 36)} for overlap in (35, 35, 29)] + [{}] * 4
    assert collect_matches(spark, texts, [" ".join(words)]) == expected
    assert collect_matches(spark, texts[:1], [" ".join(words)]) == expected[:1]


def test_shared_instruction_is_downweighted(spark):
    instruction = generate_text(1, 60)
    items = [f"{instruction} question {number} follows" for number in range(30)]
    weight = 1 / (1 + math.log(30))
    matches = collect_matches(
        spark, [items[7]], items, min_similarity=0.1, max_distance=11
    )[0]
    assert matches.pop(7) == 1
    assert matches and all(
        score == pytest.approx(57 * weight / (57 * weight + 4))
        for score in matches.values()
    )


def test_chunking_texts_and_benchmark_preserves_all_matches(spark, monkeypatch):
    monkeypatch.setattr(decontamination, "POSITIONS_AT_ONCE", 50)
    monkeypatch.setattr(decontamination, "TEXTS_AT_ONCE", 7)
    items = [generate_text(number, 3 + 4 * number) for number in range(20)]
    texts = [
        f"{generate_text(100 + n, n)} {items[n % 20]} {generate_text(300 + n, n % 3)}"
        for n in range(100)
    ]
    assert collect_matches(spark, texts, items, block_words=300) == [
        {n % 20: 1} for n in range(100)
    ]


def test_edge_case_rows_and_benchmark_items(spark):
    suffix = " ".join(generate_text(8, 80_000).split()[-20:])
    items = [
        (1, suffix),
        (1, suffix),
        (2, suffix),
        (None, generate_text(7)),
        (4, None),
        (5, ""),
        (6, "?!"),
    ]
    benchmark = spark.createDataFrame(items, BENCHMARK_SCHEMA)
    documents = make_edge_case_documents(spark)
    actual = [
        (row.doc_id, row.matches)
        for row in find_benchmark_items(documents, benchmark).collect()
        if row.matches
    ]
    assert actual == [(None, [(None, 1)]), (8, [(1, 1), (2, 1)])]
    clean = [
        row
        for row in documents.collect()
        if row.doc_id != 8 and row.text != generate_text(7)
    ]
    assert drop_contaminated(documents, benchmark).collect() == clean


def test_empty_tables(spark):
    assert collect_matches(spark, ["some text"], []) == [{}]
    assert collect_matches(spark, [], ["an item"]) == []
