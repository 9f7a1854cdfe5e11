"""Corpus preprocessing pipeline: toxicity filtering, near-deduplication, decontamination, PII masking, tokenization.

Each stage writes Parquet that the next stage reads, so losing an executor only requires rerunning its own tasks.
All stages but the last preserve the input columns, including extra ones, and empty input produces empty output.
Secrets such as access tokens are not PII and are not masked; use ``scoutline.llm.secret_scanning`` to detect them.
"""

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32

from scoutline.llm.common import BATCH_BYTES, BATCH_BYTES_SETTING
from scoutline.llm.decontamination import drop_contaminated
from scoutline.llm.near_duplicates import drop_near_duplicates
from scoutline.llm.pii import KEY_SETTING, replace_personal_data
from scoutline.llm.tokenization import tokenize_documents
from scoutline.llm.toxicity import drop_toxic
from scoutline.storage import (
    default_settings,
    exists,
    new_folder_path,
    get_progress_marker_name,
    removing_intermediates,
    write_file,
)


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic. Labels for 20% of the documents are held out for evaluation.

    Null or empty texts, null ids and duplicate rows are classified by their text like any other row.
    """
    train_labels = (
        spark.read.parquet(f"{sf_dir}/labels.parquet")
        .filter(crc32(col("doc_id").cast("string")) % 5 != 0)
        .select("doc_id", col("toxic").alias("label"))
    )
    return drop_toxic(docs, train_labels)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each cluster of near-duplicates.

    Identical rows are deduplicated, and null and empty texts form a single cluster.
    """
    return drop_near_duplicates(docs, shingle_words=3, max_distance=3)


def remove_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop every row whose text contains a benchmark item, including duplicates. Null and empty texts never match."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mask_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII in ``text`` with surrogates and update ``n_chars``, keeping all rows.

    Null and empty texts are unchanged, and duplicate rows are masked identically.
    """
    return replace_personal_data(docs)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return the token ids for each row, with digests of the ids and of the decoded text.

    Duplicate rows are preserved. A null text has no tokens.
    """
    return tokenize_documents(docs)


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", remove_benchmark_leaks),
    ("personal_data", mask_personal_data),
    ("tokenization", tokenize),
]


def run(spark: SparkSession, sf_dir: str, work_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final stage's output.

    Each stage writes to a subdirectory of ``work_dir`` named after it. A rerun with the same input tables and
    surrogate key resumes after the last completed stage. Passing ``work_dir`` implies that the output will be kept,
    so it requires your own key. Omitting it starts a trial run in a new directory on shared storage.

    A stage's intermediate results, including any raw PII it detected, are deleted as soon as it ends, and the
    session config is restored. See each stage for how it handles nulls and duplicate rows.
    """
    surrogate_key = spark.conf.get(KEY_SETTING, None)
    if work_dir and not surrogate_key:
        raise ValueError(
            f"Set {KEY_SETTING}: surrogates from the public trial key can be traced back"
        )
    work_dir = work_dir or new_folder_path(spark, "corpus")
    input_paths = [
        f"{sf_dir}/{table}.parquet" for table in ("documents", "labels", "benchmark")
    ]
    # The marker name is public, so it only includes a deliberately slow hash of the key.
    marker = get_progress_marker_name(
        spark,
        input_paths,
        hashlib.pbkdf2_hmac(
            "sha256", (surrogate_key or "").encode(), b"marker", 200_000
        ),
    )

    docs = spark.read.parquet(input_paths[0])
    is_resuming = True
    for name, stage in STAGES:
        is_resuming = is_resuming and exists(spark, f"{work_dir}/{name}/{marker}")
        if not is_resuming:
            with removing_intermediates(spark), default_settings(
                spark, {BATCH_BYTES_SETTING: BATCH_BYTES}
            ):
                stage(spark, docs, sf_dir).write.mode("overwrite").parquet(
                    f"{work_dir}/{name}"
                )
            write_file(spark, f"{work_dir}/{name}/{marker}")
        docs = spark.read.parquet(f"{work_dir}/{name}")
    return docs
