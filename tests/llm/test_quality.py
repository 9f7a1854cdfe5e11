import random
from zlib import crc32

import numpy as np
import pytest
from pyspark.sql.functions import lit

from scoutline.llm.quality import (
    fit_quality_model,
    quality_scores,
    score_quality,
    term_bag,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    make_documents,
    make_edge_case_documents,
    generate_text,
)
from tests.support import collect_by_key

# Synthetic corruptions used to generate low-quality test documents.
CORRUPTIONS = [
    lambda words: " | ".join(words),
    lambda words: " ".join(f"{word.upper()}!!" for word in words),
    lambda words: " ".join(word for word in words[:10] for _ in range(12)),
    lambda words: "\n".join([" ".join(words[:9])] * 14),
]
QUALITY_LABELS = {doc_id: int(doc_id % 3 > 0) for doc_id in range(400)}
TEXTS = {
    doc_id: (
        generate_text(doc_id)
        if is_clean
        else random.Random(doc_id).choice(CORRUPTIONS)(generate_text(doc_id).split())
    )
    for doc_id, is_clean in QUALITY_LABELS.items()
}


@pytest.fixture(scope="module")
def labels(spark):
    return spark.createDataFrame(list(QUALITY_LABELS.items()), "doc_id long, label int")


@pytest.fixture(scope="module")
def model(spark, labels):
    return fit_quality_model(
        make_documents(spark, TEXTS.items()), labels, max_examples=150
    )


def test_classifies_held_out_documents_correctly_despite_flipped_labels(
    spark, tmp_path
):
    held_out = {doc_id: crc32(str(doc_id).encode()) % 5 == 0 for doc_id in TEXTS}
    noisy_labels = [
        (doc_id, is_clean ^ held_out[doc_id])
        for doc_id, is_clean in QUALITY_LABELS.items()
    ]
    spark.createDataFrame(noisy_labels, "doc_id long, quality int").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    make_documents(spark, TEXTS.items()).write.parquet(f"{tmp_path}/documents.parquet")

    scores = collect_by_key(quality_scores(spark, str(tmp_path)), "doc_id")
    assert {doc_id: row["held_out"] for doc_id, row in scores.items()} == held_out
    assert (
        np.mean(
            [
                row["predicted"] == QUALITY_LABELS[doc_id]
                for doc_id, row in scores.items()
                if row["held_out"]
            ]
        )
        > 0.95
    )


def test_scores_match_brute_force_knn(spark, model):
    assert len(model.labels) == 150
    mixed_rows = [
        (
            n,
            f"{generate_text(1000 + n, 60)} {' | '.join(generate_text(n, n // 4).split())}",
        )
        for n in range(300)
    ]
    scored_rows = score_quality(
        make_documents(spark, mixed_rows).coalesce(1), model, neighbours=30
    ).collect()
    for row in scored_rows:
        vector = term_bag(row.text.encode()) @ model.projection
        cosines = [
            vector @ example / np.linalg.norm(vector) for example in model.vectors
        ]
        nearest = sorted(zip(cosines, model.labels))[-30:]
        expected = sum(cosine * label for cosine, label in nearest) / sum(
            cosine for cosine, _ in nearest
        )
        assert row.score == pytest.approx(expected, abs=1e-8)
    assert any(0.1 < row.score < 0.9 for row in scored_rows)


def test_score_includes_all_tied_neighbours(spark):
    documents = make_documents(
        spark, [(1, "red green"), (2, "green red"), (3, "OTHER WORDS!")]
    )
    labels = spark.createDataFrame([(1, 1), (2, 0), (3, 0)], "doc_id long, label int")
    scores = collect_by_key(
        score_quality(documents, fit_quality_model(documents, labels), neighbours=1),
        "doc_id",
    )
    assert [scores[doc_id]["score"] for doc_id in (1, 2, 3)] == [0.5, 0.5, 0]


def test_handles_edge_case_rows_and_labels(spark):
    label_rows = [(1, 0), (5, 1), (5, 1), (8, 1), (8, 0), (9, None), (None, 1)]
    labels = spark.createDataFrame(label_rows, "doc_id long, label int")
    model = fit_quality_model(make_edge_case_documents(spark), labels)
    assert sorted(model.labels) == [0, 0.5, 1]
    rows = score_quality(make_edge_case_documents(spark), model).collect()
    assert len(rows) == len(EDGE_CASE_ROWS)
    assert all(0 <= row.score <= 1 and row.label == "extra" for row in rows)
    assert {row.score for row in rows if not (row.text or "").strip()} == {0}


def test_handles_empty_documents_and_labels(spark, labels, model):
    documents = make_documents(spark, [(1, "some text"), (2, None)])
    assert score_quality(documents.limit(0), model).count() == 0
    untrained_model = fit_quality_model(documents, labels.filter(lit(False)))
    assert [
        row.score for row in score_quality(documents, untrained_model).collect()
    ] == [0.5, 0.5]
