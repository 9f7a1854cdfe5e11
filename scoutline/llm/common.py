"""Shared utilities for corpus jobs: word splitting, batch size limits, training data sampling and salted lookups."""

import string
import unicodedata

import regex
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    coalesce,
    col,
    lit,
    pmod,
    translate,
    xxhash64,
)

from scoutline.functions.large_groups import SALTS
from scoutline.storage import default_settings, intermediate_folder, remove_folder

BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = "2m"

ASCII_SEPARATORS_TO_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)
OTHER_SEPARATORS = regex.compile(r"[^\x00-\x7f\w]+")
UNSPACED_LETTER = regex.compile(r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}]")
NON_LATIN_CHAR = regex.compile(r"[^\x00-\x7f\xc0-\u024f]")


class ScratchStorage:
    """Materializes a job's intermediate results on shared storage, where they survive executor loss.

    A step's shuffle files are cleaned up as soon as its table is written, so peak disk usage is that of the largest
    step rather than the sum of all steps. Only directories created by this instance are ever deleted.
    """

    def __init__(self, spark: SparkSession, purpose: str):
        self.spark = spark
        self.purpose = purpose
        self.tables = []

    def store(self, df: DataFrame) -> DataFrame:
        path = intermediate_folder(self.spark, self.purpose)
        with default_settings(
            self.spark,
            {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
        ):
            df.write.parquet(path, compression="zstd")
        self.tables.append((self.spark.read.schema(df.schema).parquet(path), path))
        return self.tables[-1][0]

    def discard(self, *dfs: DataFrame) -> None:
        """Delete stored tables that are no longer needed."""
        for table, path in self.tables:
            if any(table is df for df in dfs):
                remove_folder(self.spark, path)

    def discard_all_but(self, retained_df: DataFrame) -> None:
        self.discard(*(table for table, _ in self.tables if table is not retained_df))


def limit_arrow_batch_bytes(spark: SparkSession) -> None:
    """Limit the session's Arrow batch size in bytes, unless a limit is already configured.

    Spark's default allows tens of megabytes of text per batch, and a Python worker needs many times that
    for words and results, outside the executor heap.
    """
    if spark.conf.get(BATCH_BYTES_SETTING, None) is None:
        spark.conf.set(BATCH_BYTES_SETTING, BATCH_BYTES)


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def spaced_words(text: str | None) -> bytes:
    """Normalize text to trimmed, case-folded UTF-8 with no punctuation and one or more spaces between words."""
    text = unicodedata.normalize("NFKC", text or "").casefold()
    if not text.isascii() and NON_LATIN_CHAR.search(text):
        text = UNSPACED_LETTER.sub(r" \g<0> ", OTHER_SEPARATORS.sub(" ", text))
    return text.encode().translate(ASCII_SEPARATORS_TO_SPACE).strip()


def split_words(text: str | None) -> list[str]:
    """Split text into case-folded words, dropping punctuation. In scripts without spaces, each character is a word."""
    return spaced_words(text).decode().split()


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return a deterministic sample of at most ``max_examples`` (``text``, ``label``) rows, one per distinct text.

    ``labels`` has ``doc_id`` and ``label`` columns. Rows with a null in either are ignored, and conflicting labels
    are averaged. If an id has multiple texts, the first in sort order is used. Null text is treated as empty.
    """
    sampled_labels = (
        labels.filter(col("label").isNotNull())
        .groupBy("doc_id")
        .agg(avg(col("label").cast("double")).alias("label"))
        .join(documents.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(xxhash64("doc_id"), "doc_id")
        .limit(max_examples)
    )
    return (
        documents.select("doc_id", coalesce("text", lit("")).alias("text"))
        .join(broadcast(sampled_labels), "doc_id")
        .groupBy("doc_id", "label")
        .agg(F.min("text").alias("text"))
        .groupBy("text")
        .agg(avg("label").alias("label"))
    )


def salted_lookup(
    df: DataFrame, lookup_df: DataFrame, join_key: str, spread_by: str
) -> DataFrame:
    """Left join a skewed ``df`` to ``lookup_df``, which has one row per key, by salting the join key.

    The salt is a hash of ``spread_by``, and each lookup row is replicated only for the salts that occur
    with its key. Unmatched rows get nulls.
    """
    salted_df = df.withColumn("salt", pmod(xxhash64(spread_by), lit(SALTS)))
    salted_lookup_df = (
        salted_df.select(join_key, "salt").distinct().join(lookup_df, join_key)
    )
    return salted_df.join(salted_lookup_df, [join_key, "salt"], "left").drop("salt")
