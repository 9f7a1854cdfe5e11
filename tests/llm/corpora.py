"""Small test corpora. All texts are synthetic."""

import random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, when

DOCUMENTS_SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"
SYLLABLES = "ba de fi go hu ka le mi no pu ra se ti vo".split()
# Column names that the jobs use internally.
CONFLICTING_COLUMN_NAMES = """row row_id id salt label score terms votes text_hash fingerprint component component_id copy
    matches document_key redraws new entity draw size part start position path candidate features key_0""".split()


def generate_text(seed: int, word_count: int = 120) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 3))) for _ in range(word_count)
    )


def make_documents(spark: SparkSession, rows) -> DataFrame:
    """Create a documents DataFrame from ``(doc_id, text)`` pairs."""
    return spark.createDataFrame(
        [(doc_id, text, "en", "web", len(text or "")) for doc_id, text in rows],
        DOCUMENTS_SCHEMA,
    )


EDGE_CASE_ROWS = [
    (1, None),
    (2, ""),
    (3, " \n\t "),
    (4, "one"),
    (5, generate_text(5)),
    (5, generate_text(5)),
    (5, generate_text(6)),
    (None, generate_text(7)),
    (None, None),
    (8, generate_text(8, 80_000)),
    (9, "x" * 100_000),
    (10, "Größe 大小 размер 😀 \x00 naïve café"),
]


def make_edge_case_documents(spark: SparkSession) -> DataFrame:
    """Create documents with nulls, empty and very long texts, duplicate IDs and rows, and conflicting extra columns."""
    documents = make_documents(spark, EDGE_CASE_ROWS)
    nulls = {
        name: when(col("doc_id") > 4, col(name))
        for name in ("lang", "source", "n_chars")
    }
    return documents.withColumns(
        nulls | {name: lit("extra") for name in [*CONFLICTING_COLUMN_NAMES, "with.dot"]}
    )


def assert_no_python_udfs(df: DataFrame, capsys) -> None:
    df.explain()
    plan = capsys.readouterr().out
    assert not any(operator in plan for operator in ("Python", "Pandas", "Arrow"))
