"""Score text quality with k-nearest neighbours (k-NN) in a latent semantic analysis (LSA) space.

Each text is represented as a bag of hashed terms: words, word shapes, and features for repeated words and lines.
The latent space is a truncated SVD of the TF-IDF vectors of a bounded labelled sample. The sample's vectors are
broadcast and every document is compared with all of them, so scoring needs neither a shuffle nor an approximate
nearest-neighbour index.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from zlib import crc32

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pandas_udf, xxhash64

from scoutline.llm.common import limit_arrow_batch_bytes, sample_labelled_documents

QUALITY_THRESHOLD = 0.3

WORD_TERMS = 510
SHAPE_TERMS = 512
REPETITION_TERMS = 2
TERMS = WORD_TERMS + SHAPE_TERMS + REPETITION_TERMS
# Maps words to shapes, e.g. "Hello," to "Aaaaa,". Non-ASCII bytes are treated as lowercase letters.
BYTE_SHAPE_TABLE = bytes.maketrans(
    b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789"
    + bytes(range(128, 256)),
    b"A" * 26 + b"a" * 26 + b"9" * 10 + b"a" * 128,
)
# Documents per matrix multiplication. Limits how many rows of the similarity matrix a task holds in memory.
BLOCK_ROWS = 128


@dataclass(frozen=True)
class QualityModel:
    """The projection from term vectors to the latent space, with the training sample's unit vectors and labels."""

    projection: np.ndarray
    vectors: np.ndarray
    labels: np.ndarray


def term_bag(text: bytes | None) -> np.ndarray:
    """Return the full text's hashed term counts, square-root scaled so that frequent words do not dominate."""
    text = text or b""
    word_hashes = np.fromiter(map(crc32, text.lower().split()), np.int64)
    shape_hashes = np.fromiter(
        map(crc32, text.translate(BYTE_SHAPE_TABLE).split()), np.int64
    )
    duplicate_line_ratio = 1 - len(b"\n".join(set(text.split(b"\n")))) / max(
        len(text), 1
    )
    counts = [
        np.bincount(word_hashes % WORD_TERMS, minlength=WORD_TERMS),
        np.bincount(shape_hashes % SHAPE_TERMS, minlength=SHAPE_TERMS),
        [
            np.count_nonzero(word_hashes[1:] == word_hashes[:-1]),
            len(word_hashes) * duplicate_line_ratio,
        ],
    ]
    return np.sqrt(np.concatenate(counts)).astype(np.float32)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1e-12)


def fit_quality_model(
    documents: DataFrame,
    labels: DataFrame,
    max_examples: int = 8_000,
    n_components: int = 48,
) -> QualityModel:
    """Fit the model on ``labels`` (``doc_id``, ``label``), where 1 indicates high quality.

    At most ``max_examples`` labelled documents are sampled by hash. This bounds both driver memory
    (4 kB per example) and the broadcast size (8 bytes per example per component).
    """
    limit_arrow_batch_bytes(documents.sparkSession)

    @pandas_udf("array<float>")
    def vectorize_texts(texts: pd.Series) -> pd.Series:
        return texts.map(term_bag)

    sample = (
        sample_labelled_documents(documents, labels, max_examples)
        .select(
            xxhash64("text").alias("order"),
            "label",
            vectorize_texts(col("text").cast("binary")).alias("bag"),
        )
        .toArrow()
        .sort_by("order")
    )
    term_freqs = sample["bag"].combine_chunks().flatten().to_numpy().reshape(-1, TERMS)

    idf = 1 + np.log((1 + len(term_freqs)) / (1 + np.count_nonzero(term_freqs, axis=0)))
    tfidf = normalize_rows(term_freqs * idf)
    # The eigenvectors of the term-by-term matrix are the right singular vectors, in ascending order.
    _, eigenvectors = np.linalg.eigh(tfidf.T @ tfidf)
    projection = idf[:, None] * eigenvectors[:, -n_components:]
    return QualityModel(
        projection, normalize_rows(term_freqs @ projection), sample["label"].to_numpy()
    )


def predict_knn_scores(
    texts: Sequence[bytes | None], model: QualityModel, neighbours: int
) -> np.ndarray:
    """Return the mean label of each text's nearest neighbours, weighted by cosine similarity."""
    vectors = normalize_rows(
        np.stack([term_bag(text) for text in texts]) @ model.projection
    )
    similarities = vectors @ model.vectors.T
    kth_index = -min(neighbours, len(model.labels))
    kth_similarity = np.partition(similarities, kth_index, axis=1)[:, [kth_index]]
    # The tolerance includes examples tied with the k-th neighbour regardless of floating-point error.
    rows, neighbour_indices = np.nonzero(
        similarities > np.maximum(kth_similarity - 1e-9, 1e-9)
    )
    weights = similarities[rows, neighbour_indices]
    positive_weights = np.bincount(
        rows, weights * model.labels[neighbour_indices], len(texts)
    )
    return np.round(
        positive_weights / np.maximum(np.bincount(rows, weights, len(texts)), 1e-12), 9
    )


def score_quality(
    documents: DataFrame, model: QualityModel, neighbours: int = 15
) -> DataFrame:
    """Add a quality ``score`` between 0 and 1 to every row, based only on its full ``text``.

    All examples tied with the k-th neighbour (k = ``neighbours``) are included. A text with no similar example,
    such as a null or empty text, scores 0. A model with no examples scores every text 0.5. Duplicate rows are
    preserved, and an existing ``score`` column is overwritten.
    """
    if not len(model.labels):
        return documents.withColumn("score", lit(0.5))
    limit_arrow_batch_bytes(documents.sparkSession)
    broadcast_model = documents.sparkSession.sparkContext.broadcast(vars(model))

    @pandas_udf("double")
    def score_texts(texts: pd.Series) -> pd.Series:
        local_model = QualityModel(**broadcast_model.value)
        blocks = (
            texts.iloc[start : start + BLOCK_ROWS]
            for start in range(0, len(texts), BLOCK_ROWS)
        )
        return pd.Series(
            np.concatenate(
                [predict_knn_scores(block, local_model, neighbours) for block in blocks]
            )
        )

    return documents.withColumn("score", score_texts(col("text").cast("binary")))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's quality, holding out 20% of the labels for evaluation.

    Returns ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 if the score meets ``QUALITY_THRESHOLD``.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (F.crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

    model = fit_quality_model(
        documents,
        labels.where(~held_out).select("doc_id", col("quality").alias("label")),
    )
    return score_quality(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "score",
        (col("score") >= QUALITY_THRESHOLD).cast("int").alias("predicted"),
    )
