import hashlib
import random
import re
from collections import Counter

import pytest
from hypothesis import given
from hypothesis import strategies as st

from scoutline.llm import repeated_passages
from scoutline.llm.repeated_passages import (
    split_by_anchor,
    remove_repeated_passages,
    repeated_passage_report,
)
from scoutline.llm.suffix_automaton import RepeatAutomaton, serialize_repeat_automaton
from scoutline.storage import removing_intermediates
from tests.llm.corpora import make_documents, make_edge_case_documents, generate_text
from tests.support import collect_by_key

WORD_LISTS = st.lists(st.sampled_from([b"a", b"b", b"c"]), max_size=25)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_force_uncovered_words(
    texts: list[str | None], window: int
) -> list[list[str]]:
    """Return the words of each text that are not part of any repeated n-gram of `window` words."""
    texts = list(map(words_of, texts))
    doc_ngrams = [
        [
            tuple(words[start : start + window])
            for start in range(len(words) - window + 1)
        ]
        for words in texts
    ]
    counts = Counter(ngram for ngrams in doc_ngrams for ngram in ngrams)
    uncovered_words = []
    for words, ngrams in zip(texts, doc_ngrams):
        covered = {
            start + offset
            for start, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for offset in range(window)
        }
        uncovered_words.append(
            [word for index, word in enumerate(words) if index not in covered]
        )
    return uncovered_words


@given(st.lists(st.tuples(WORD_LISTS, st.integers(1, 2)), max_size=4), WORD_LISTS)
def test_matching_statistics_match_brute_force(passages, query):
    counts = Counter()
    for words, copies in passages:
        for end in range(len(words) + 1):
            counts.update([tuple(words[start:end]) for start in range(end)] * copies)
    automaton = RepeatAutomaton(
        serialize_repeat_automaton(
            (b" ".join(words), copies) for words, copies in passages
        )
    )

    def get_max_repeat_length(end: int) -> int:
        return max(
            (
                end - start
                for start in range(end)
                if counts[tuple(query[start:end])] > 1
            ),
            default=0,
        )

    assert automaton.matching_statistics(query) == [
        get_max_repeat_length(end) for end in range(1, len(query) + 1)
    ]


@given(WORD_LISTS.filter(lambda words: len(words) >= 6), st.integers(1, 6))
def test_identical_windows_share_anchor_in_separate_segments(words, anchor_words):
    anchors, segment_starts, segment_ends = split_by_anchor(words, 6, anchor_words)
    assert [*segment_starts, len(words) - 5] == [0, *segment_ends]
    seen = {}
    for segment, (anchor, segment_start, segment_end) in enumerate(
        zip(anchors, segment_starts, segment_ends)
    ):
        for start in range(segment_start, segment_end):
            first_anchor, first_location = seen.setdefault(
                tuple(words[start : start + 6]), (anchor, (segment, start))
            )
            assert first_anchor == anchor and (
                first_location[0] != segment or first_location[1] == start
            )


@pytest.mark.parametrize(
    "broadcast_bytes",
    [0, repeated_passages.MAX_BROADCAST_BYTES],
    ids=["shipped", "broadcast"],
)
def test_removal_matches_brute_force_with_skewed_anchors_and_many_shards(
    spark, monkeypatch, broadcast_bytes
):
    limits = {
        "CROWDED_PLACES": 3,
        "HOME_WINDOWS": 16,
        "SHARD_WORDS": 500,
        "STREAMED_WORDS": 300,
    }
    for name, value in (limits | {"MAX_BROADCAST_BYTES": broadcast_bytes}).items():
        monkeypatch.setattr(repeated_passages, name, value)
    rng = random.Random(1)
    base_words = generate_text(0, 150).split()
    passages = [
        generate_text(seed, length)
        for seed, length in enumerate([9, 11, 12, 13, 30, 70], 1)
    ]
    texts = [
        " ".join(
            rng.choice([generate_text(rng.randrange(10**6), 7), *passages])
            for _ in range(4)
        )
        for _ in range(80)
    ]
    texts += [
        " ".join(
            word if rng.random() < 0.93 else str(rng.random()) for word in base_words
        )
        for _ in range(20)
    ]
    texts += [
        "again " * 12,
        "more " * 13,
        "tick tock " * 90,
        *[generate_text(9, 40)] * 5,
        *[generate_text(10, 11)] * 2,
    ]

    rows = (
        remove_repeated_passages(make_documents(spark, enumerate(texts)), min_words=12)
        .orderBy("doc_id")
        .collect()
    )

    assert [words_of(row.text) for row in rows] == brute_force_uncovered_words(
        texts, 12
    )
    for row, text in zip(rows, texts):
        removed = {
            index for start, end in row.removed_spans for index in range(start, end)
        }
        assert [
            word for index, word in enumerate(words_of(text)) if index not in removed
        ] == words_of(row.text)
        assert (row.n_words, row.n_removed, row.n_chars) == (
            len(words_of(text)),
            len(removed),
            len(row.text),
        )
        assert all(
            span.end < next_span.start
            for span, next_span in zip(row.removed_spans, row.removed_spans[1:])
        )


def test_sample_corpus_report_matches_brute_force(spark, sample_dir):
    documents = spark.read.parquet(f"{sample_dir}/documents.parquet").collect()
    report = collect_by_key(repeated_passage_report(spark, sample_dir), "doc_id")
    for row, uncovered_words in zip(
        documents, brute_force_uncovered_words([row.text for row in documents], 35)
    ):
        word_count = len(words_of(row.text))
        digest = hashlib.sha256(" ".join(uncovered_words).encode()).hexdigest()
        assert tuple(report[row.doc_id].values()) == (
            row.doc_id,
            word_count,
            word_count - len(uncovered_words),
            digest,
        )
    assert 0 < sum(row["n_removed"] > 0 for row in report.values()) < len(report)


def test_preserves_remaining_text_and_ignores_repeats_created_by_removal(spark):
    texts = [
        " Für\tone\ntwo  three\r\nend.\xa0x ",
        "p one two three q r",
        "p q r",
        "One two three",
    ]
    deduped_df = remove_repeated_passages(
        make_documents(spark, enumerate(texts)), min_words=3
    ).orderBy("doc_id")
    assert [row.text for row in deduped_df.collect()] == [
        " Für\tend.\xa0x ",
        "p q r",
        "p q r",
        "One two three",
    ]


def test_deduplicates_only_new_documents_against_existing_corpus(spark, leftovers):
    existing_texts = [
        generate_text(1, 80),
        generate_text(2, 80),
        generate_text(2, 80),
        None,
        "",
    ]
    quoted = words_of(existing_texts[0])
    texts = [
        " ".join(["before", *quoted[5:45], "after"]),
        " ".join(quoted[46:]),
        existing_texts[1],
        generate_text(3, 80),
    ]

    with removing_intermediates(spark):
        existing_df = make_documents(spark, enumerate(existing_texts)).select("text")
        rows = (
            remove_repeated_passages(
                make_documents(spark, enumerate(texts)), earlier=existing_df
            )
            .orderBy("doc_id")
            .collect()
        )

    assert [words_of(row.text) for row in rows] == brute_force_uncovered_words(
        texts + existing_texts, 35
    )[: len(texts)]
    assert (
        rows[0].text == "before after" and rows[2].text == "" and rows[3].n_removed == 0
    )
    assert not leftovers()


def test_handles_edge_case_rows_and_empty_input(spark):
    documents = make_edge_case_documents(spark)
    rows = documents.collect()
    deduped_df = remove_repeated_passages(documents)

    assert deduped_df.columns == [
        *documents.columns,
        "n_words",
        "n_removed",
        "removed_spans",
    ]
    expected = [
        (
            (5, "", row.lang, row.source, 0, *row[5:])
            if row.text == generate_text(5)
            else tuple(row)
        )
        for row in rows
    ]
    assert Counter(
        tuple(row[: len(rows[0])]) for row in deduped_df.collect()
    ) == Counter(expected)
    assert remove_repeated_passages(documents.limit(0)).collect() == []
