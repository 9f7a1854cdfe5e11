import math
import random
import re
from itertools import product
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from scoutline.llm import toxicity
from scoutline.llm.toxicity import (
    PATTERNS,
    LabelModel,
    ToxicityModel,
    drop_toxic,
    fit_label_model,
    fit_toxicity_model,
    mine_lexicons,
    find_toxic_terms,
    find_terms,
    predict_toxicity,
    toxicity_scores,
    apply_labelling_functions,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key

# The toxic texts are synthetic. The slang terms do not appear in any predefined lexicon.
INSULTS = ["idiot", "stupid", "moron", "pathetic"]
SLANG = ["zorx", "quazzle", "wumpy", "yarx"]
LABELS_SCHEMA = "doc_id long, label int"


def generate_toxic_text(seed: int, words: list[str], count: int = 2) -> str:
    return f"{generate_text(seed, 30)} {', '.join(random.Random(seed).sample(words, count))}. {generate_text(-seed - 10**6, 30)}"


def test_label_model_recovers_accuracies_and_downweights_correlated_labelling_function():
    rng = np.random.default_rng(0)
    is_toxic = rng.random(200_000) < 0.3
    accuracies = np.array([0.9, 0.85, 0.8, 0.75, 0.8, 0.65])
    votes = is_toxic[:, None] == (rng.random((len(is_toxic), 6)) < accuracies)
    votes = np.column_stack(
        [votes, votes[:, 5] ^ (rng.random(len(is_toxic)) < 0.02)]
    ).astype(int)
    combinations, counts = np.unique(votes, axis=0, return_counts=True)

    model = fit_label_model(
        combinations,
        counts,
        np.zeros((2, len(counts))),
        (combinations.mean(axis=1) > 0.5) * 1.0,
    )
    assert model.accuracies[:6] == pytest.approx(accuracies, abs=0.03)
    assert model.toxic_share == pytest.approx(0.3, abs=0.03)
    assert model.parents[6] == 5 or model.parents[5] == 6
    assert (
        np.mean((model.posterior(votes) > 0.5) == is_toxic)
        > np.mean((votes.mean(axis=1) > 0.5) == is_toxic) + 0.02
    )


def test_posteriors_match_bayes_rule():
    parents = [-1, 0, 0, 4, 2]
    fire_rates = np.random.default_rng(1).uniform(0.05, 0.95, (2, 2, 5))

    def likelihood(votes: tuple, label: int) -> float:
        rates = [
            fire_rates[label, votes[parent] if parent >= 0 else 0, i]
            for i, parent in enumerate(parents)
        ]
        return math.prod(rate if vote else 1 - rate for vote, rate in zip(votes, rates))

    combinations = list(product([0, 1], repeat=5))
    expected = [
        1 / (1 + 0.8 * likelihood(votes, 0) / (0.2 * likelihood(votes, 1)))
        for votes in combinations
    ]
    model = LabelModel(0.2, np.array(parents), fire_rates, np.ones(5))
    assert model.posterior(np.array(combinations)) == pytest.approx(expected)


def reference_terms(text: str | None) -> set[str]:
    words = re.findall("[a-z0-9]+", (text or "").lower())
    terms = [f" {word} " for word in words] + [
        f" {word[:n]}" for word in words for n in range(4, 8) if len(word) >= n
    ]
    return {*terms, *(f"{term}+" for term in terms if terms.count(term) > 1)}


def test_toxic_terms_and_scores_match_reference(spark):
    examples = [
        (
            (generate_toxic_text(n, SLANG * 2, 3), 1.0)
            if n % 4 == 0
            else (generate_text(n, 60), 0.0)
        )
        for n in range(120)
    ]
    labels_by_term = {}
    for text, label in examples:
        for term in reference_terms(text):
            labels_by_term.setdefault(term, []).append(label)
    toxic_counts = {
        term: sum(labels)
        for term, labels in labels_by_term.items()
        if sum(labels) >= 3 and np.mean(labels) >= 0.7
    }

    weighted_df = spark.createDataFrame(
        examples, "text string, label double"
    ).withColumn("weight", lit(1.0))
    assert find_toxic_terms(weighted_df) == sorted(
        toxic_counts, key=lambda term: (-toxic_counts[term], term)
    )

    weights = {term: random.Random(term).uniform(-1, 1) for term in toxic_counts}
    texts = [text for text, _ in examples] + ["", None]
    logits = [
        sum(weights.get(term, 0) for term in reference_terms(text)) - 2
        for text in texts
    ]
    scores = make_documents(spark, enumerate(texts)).select(
        predict_toxicity(col("text"), ToxicityModel(-2.0, weights))
    )
    assert [row[0] for row in scores.collect()] == pytest.approx(
        [1 / (1 + math.exp(-logit)) for logit in logits]
    )
    assert " zorx +" in weights


def test_score_at_threshold_is_toxic(spark, monkeypatch):
    monkeypatch.setattr(
        toxicity, "fit_toxicity_model", lambda *_: ToxicityModel(-1.0, {" zorx ": 1.0})
    )
    filtered_df = drop_toxic(
        make_documents(spark, [(1, "zorx"), (2, "fine")]),
        spark.createDataFrame([], LABELS_SCHEMA),
    )
    assert [row.doc_id for row in filtered_df.collect()] == [2]


@pytest.mark.parametrize("bound", ["MAX_VOCABULARY_BYTES", "MAX_OCCURRENCE_BYTES"])
def test_terms_over_size_limit_raise_instead_of_truncating(spark, monkeypatch, bound):
    monkeypatch.setattr(toxicity, bound, 4)
    examples = spark.createDataFrame(
        [(f"x{n} yax", 1.0) for n in range(3)], "text string, label double"
    )
    with pytest.raises(ValueError, match="take 5 bytes"):
        mine_lexicons(examples)


def test_pattern_labelling_functions(spark):
    texts = [
        "You are such a pain",
        "what the f*ck",
        "STOP!",
        "really!!",
        "2*3 is fine! Thank you",
        None,
    ]
    votes = (
        make_documents(spark, enumerate(texts))
        .select(apply_labelling_functions(col("text"), [[" pain "], [" real"]]))
        .collect()
    )
    assert [row[0][2:] for row in votes] == np.eye(
        len(texts), len(PATTERNS), dtype=int
    ).tolist()
    assert [row[0][:2] for row in votes] == [
        [1, 0],
        [0, 0],
        [0, 0],
        [0, 1],
        [0, 0],
        [0, 0],
    ]


def test_repeated_term_requires_two_occurrences(spark):
    texts = ["Zorx", "zorx, zorx!", "zorxle and zorxish", "bazorx bazorx", None]
    matches_df = make_documents(spark, enumerate(texts)).select(
        find_terms(col("text"), [" zorx ", " zorx +", " zorx+"])
    )
    assert [row[0] for row in matches_df.collect()] == [
        [" zorx "],
        [" zorx ", " zorx +", " zorx+"],
        [" zorx+"],
        [],
        [],
    ]


def test_learns_stem_that_is_toxic_only_when_repeated(spark):
    def generate_text_with_stem(seed: int, count: int) -> str:
        return " ".join(
            [generate_text(seed, 40), *(f"quazzle{seed}x{i}" for i in range(count))]
        )

    labels_by_id = {doc_id: int(doc_id % 6 == 0) for doc_id in range(300)}
    documents = make_documents(
        spark,
        [
            (n, generate_text_with_stem(n, 3 if labels_by_id[n] else n % 2))
            for n in labels_by_id
        ],
    )
    model = fit_toxicity_model(
        documents, spark.createDataFrame(list(labels_by_id.items()), LABELS_SCHEMA)
    )
    test_df = make_documents(
        spark,
        [(count, generate_text_with_stem(1000 + count, count)) for count in range(4)],
    )
    assert [
        row[0] > 0.5
        for row in test_df.select(predict_toxicity(col("text"), model)).collect()
    ] == [0, 0, 1, 1]


def test_held_out_documents_are_classified_correctly_despite_flipped_labels(
    spark, tmp_path
):
    true_labels = {doc_id: int(doc_id % 6 == 0) for doc_id in range(900)}
    texts = [
        (
            n,
            (
                generate_toxic_text(n, SLANG if n % 12 else INSULTS)
                if true_labels[n]
                else generate_text(n, 60)
            ),
        )
        for n in true_labels
    ]
    held_out = {doc_id: crc32(str(doc_id).encode()) % 5 == 0 for doc_id in true_labels}
    corrupted_labels = [
        (doc_id, label ^ held_out[doc_id])
        for doc_id, label in true_labels.items()
        if doc_id < 500
    ]
    spark.createDataFrame(corrupted_labels, "doc_id long, toxic int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents(spark, texts).write.parquet(f"{tmp_path}/documents.parquet")

    scores = collect_by_key(toxicity_scores(spark, str(tmp_path)), "doc_id")
    assert {doc_id: row["held_out"] for doc_id, row in scores.items()} == held_out
    assert {doc_id: row["predicted"] for doc_id, row in scores.items()} == true_labels


def test_classifier_generalizes_beyond_labelling_functions_without_labels(spark):
    texts = [
        (
            f"{generate_toxic_text(n, INSULTS, 1)} zorx"
            if n % 5 == 0
            else generate_text(n, 60)
        )
        for n in range(600)
    ]
    texts[::10] = [
        f"{generate_toxic_text(n, INSULTS, 3)} zorx" for n in range(0, 600, 10)
    ]
    model = fit_toxicity_model(
        make_documents(spark, enumerate(texts)),
        spark.createDataFrame([], LABELS_SCHEMA),
    )
    test_df = make_documents(
        spark,
        enumerate([f"{generate_text(1001, 20_000)} Zorx!", generate_text(1002), None]),
    )
    slang_score, clean_score, null_score = (
        row[0] for row in test_df.select(predict_toxicity(col("text"), model)).collect()
    )
    assert max(model.weights, key=model.weights.get).strip() == "zorx"
    assert slang_score > 20 * max(clean_score, null_score)


def test_large_vocabulary_retains_all_toxic_terms(spark):
    slurs = [f"x{i}" for i in range(3000)]
    texts = [" ".join(random.Random(n).sample(slurs, len(slurs))) for n in range(8)]
    texts += [generate_toxic_text(n, ["zorx"], 1) for n in range(8, 13)] + [
        generate_text(n, 60) for n in range(13, 200)
    ]
    labels = spark.createDataFrame(
        [(n, int(n < 13)) for n in range(200)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    assert {f" {word} " for word in [*slurs, "zorx"]} <= set(model.weights)
    test_df = make_documents(
        spark,
        enumerate([generate_toxic_text(1000, ["zorx"], 1), generate_text(1001, 60)]),
    )
    assert [
        row[0] > 0.5
        for row in test_df.select(predict_toxicity(col("text"), model)).collect()
    ] == [1, 0]


def test_near_duplicates_of_long_toxic_text_count_once(spark):
    benign_words = [f"h{i}" for i in range(2500)]
    texts = [
        generate_toxic_text(n, SLANG) if n % 6 == 0 else generate_text(n, 60)
        for n in range(300)
    ]
    texts += [
        " ".join([*benign_words[: 8 * n], "edited", *benign_words[8 * n + 1 :], "zorx"])
        for n in range(300)
    ]
    labels = spark.createDataFrame(
        [(n, int(n % 6 == 0 or n >= 300)) for n in range(600)], LABELS_SCHEMA
    )
    model = fit_toxicity_model(make_documents(spark, enumerate(texts)), labels)
    test_df = make_documents(
        spark,
        enumerate(
            [generate_toxic_text(1000, SLANG[1:]), texts[-1], " ".join(benign_words)]
        ),
    )
    assert [
        row[0] > 0.5
        for row in test_df.select(predict_toxicity(col("text"), model)).collect()
    ] == [1, 1, 0]
    assert not {f" {word} " for word in benign_words} & set(model.weights)


def test_toxic_document_is_not_outweighed_by_clean_near_duplicates(spark):
    clean_rows = [
        (f"{generate_text(n, 200)} {i}", 0.0) for n in range(3) for i in range(20)
    ]
    toxic_rows = [(f"{generate_text(n, 200)} yax", 1.0) for n in range(3)]
    assert mine_lexicons(
        spark.createDataFrame(clean_rows + toxic_rows, "text string, label double")
    ) == [[" yax "]]


def test_edge_case_rows_and_labels(spark, leftovers):
    labels = spark.createDataFrame(
        [(1, 0), (5, 0), (5, 0), (8, 1), (8, 0), (9, None), (None, 1)], LABELS_SCHEMA
    )
    filtered_df = drop_toxic(make_edge_case_documents(spark), labels)
    assert filtered_df.collect() == make_edge_case_documents(
        spark
    ).collect() and filtered_df.count() == len(EDGE_CASE_ROWS)
    assert not leftovers()


def test_empty_table(spark):
    assert (
        drop_toxic(
            make_documents(spark, []), spark.createDataFrame([(1, 1)], LABELS_SCHEMA)
        ).count()
        == 0
    )


def test_documents_without_ids(spark):
    documents = make_documents(spark, [(None, generate_text(n)) for n in range(3)])
    assert drop_toxic(documents, spark.createDataFrame([], LABELS_SCHEMA)).count() == 3
