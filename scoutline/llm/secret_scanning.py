"""Detect credentials in text and filter false positives with a random forest. No Python runs on the executors.

High-recall regexes extract candidates, most of which are false positives: checksums, identifiers and placeholders.
A random forest trained on labeled findings classifies each candidate by its length, character transitions,
dictionary coverage, document path and surrounding keywords. Coverage is measured against both a short list of
programming terms and a corpus-derived dictionary, which is saved with the model.
"""

from collections.abc import Collection
from itertools import groupby

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    arrays_zip,
    coalesce,
    col,
    concat,
    concat_ws,
    desc,
    explode,
    greatest,
    lead,
    least,
    left,
    lit,
    lower,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    right,
    split,
    substr,
    substring_index,
    xxhash64,
)

from scoutline.storage import checkpointed, ensure_checkpoint_dir

SECRET_THRESHOLD = 0.5
# Number of context characters captured on each side of a candidate.
CONTEXT_CHARS = 40
DICTIONARY_WORDS = 10_000
# Require at least four letters, since shorter words would also match random strings.
PLAIN_WORD = r"(?<![\p{L}\w])[a-z]{4,19}+(?![\p{L}\w])"

CREDENTIAL_WORD = (
    r"(?i:password|passwd|pwd|passphrase|secret|token|key|credentials?|auth)"
)
CANDIDATE_PATTERN = "|".join(
    [
        r"-----BEGIN [A-Z ]*PRIVATE KEY-----[\w\s+/=]++-----END [A-Z ]*PRIVATE KEY-----",
        # The password in a URL.
        r"://[^\s:/@]++:[^\s/@]++(?=@)",
        # A credential assignment. Matching the operator first, with a lookbehind for the name, is fast on prose.
        rf"""[:=](?<={CREDENTIAL_WORD}["']?[ \t]{{0,3}}[:=])[ \t]*+["']?+[^\s"',;]{{6,}}+""",
        # A long token with a digit or an uppercase letter after its first character.
        r"(?<![\w+/-])(?=[\w+/-]{20})[\w+/-][a-z_+/-]*+[A-Z0-9][\w+/-]*+(?:\.[\w-]{10,}+){0,2}={0,2}",
    ]
)
# Prefix to strip from a match to get the value: a URL's username, or an assignment operator and opening quote.
CANDIDATE_PREFIX_PATTERN = r"""\A(?:://[^\s:/@]++:(?=.)|[:=][ \t]*+["']?)"""

# Common words in identifiers and placeholders.
DICTIONARY = """abstract access account admin api application auth base build cache change client code config
    connection context controller create data database default demo dummy enter env error example factory fake file
    get handler here host index insert instance interface item key list load local login manager message model name
    none null object pass password path placeholder private provider public read redacted replace request response
    sample secret server service session set settings string system test the this todo token type undefined update
    user util value view with word write your""".split()
# Path and context keywords that make a real credential more or less likely.
PATH_WORDS = {
    "path_is_example": "tests?|specs?|fixtures?|mocks?|examples?|samples?|docs?|readme",
    "path_is_config": "conf|config|settings|env|secrets?|credentials|deploy|prod|production",
    "path_is_generated": "lock|sum|min|dist|vendor|build",
}
CONTEXT_WORDS = {
    "credential": "password|passwd|pwd|passphrase|secret|token|key|apikey|credentials?|auth|bearer",
    "checksum": "sha|md|hash|checksum|digest|commit|revision|integrity|etag|uuid|guid|trace|public",
    "example": "example|sample|dummy|fake|placeholder|replace|mock|todo",
}


def find_candidates(documents: DataFrame, path_column: str = "source") -> DataFrame:
    """Extract candidate credentials and their surrounding context from each document's full ``text``.

    Returns ``doc_id``, ``path``, ``start`` (zero-based, in code points), ``candidate``, and the text ``before`` and
    ``after`` it. Null and empty texts yield no candidates, null ids and paths are preserved, rows are deduplicated,
    and other columns are ignored. Empty input returns an empty DataFrame. Each task processes one text at a time,
    using about five times its size in memory.
    """
    # Spark does not return match offsets, so derive them from the lengths of the matches and the gaps between them.
    gaps = split("text", CANDIDATE_PATTERN)
    matches = (
        documents.filter(col("text").rlike(CANDIDATE_PATTERN))
        .select(
            "doc_id",
            col(path_column).alias("path"),
            xxhash64("text").alias("text_hash"),
            posexplode_outer(
                arrays_zip(
                    gaps.alias("gap"),
                    regexp_extract_all("text", lit(CANDIDATE_PATTERN), 0).alias(
                        "match"
                    ),
                )
            ).alias("match_no", "piece"),
        )
        .select(
            "doc_id",
            "path",
            "text_hash",
            "match_no",
            "piece.match",
            F.length("piece.gap").alias("gap_length"),
            left("piece.gap", lit(CONTEXT_CHARS)).alias("gap_head"),
            right("piece.gap", lit(CONTEXT_CHARS)).alias("gap_tail"),
        )
        .distinct()
    )
    match_window = Window.partitionBy("doc_id", "path", "text_hash").orderBy("match_no")
    match_end = F.sum(col("gap_length") + F.length("match")).over(match_window)
    prefix = regexp_extract("match", CANDIDATE_PREFIX_PATTERN, 0)
    candidate = substr("match", F.length(prefix) + 1)
    return matches.select(
        "doc_id",
        "path",
        (match_end - F.length(candidate)).alias("start"),
        candidate.alias("candidate"),
        right(concat("gap_tail", prefix), lit(CONTEXT_CHARS)).alias("before"),
        lead("gap_head").over(match_window).alias("after"),
    ).filter(col("after").isNotNull())


def build_corpus_dictionary(
    documents: DataFrame, max_words: int = DICTIONARY_WORDS
) -> list[str]:
    """Return the top ``max_words`` standalone lowercase words by document frequency, breaking ties alphabetically.

    Every text is scanned in full, including duplicate rows. Words found in only one text are excluded because they
    may be passwords. Null and empty texts contribute no words, and empty input returns an empty list.
    """
    words = explode(
        array_distinct(regexp_extract_all("text", lit(PLAIN_WORD), 0))
    ).alias("word")
    counts = documents.select(words).groupBy("word").count().filter(col("count") > 1)
    return [row.word for row in counts.orderBy(desc("count"), "word").take(max_words)]


def _build_trie_pattern(words: Collection[str]) -> str:
    """Build a longest-match regex for ``words``, structured as a trie so extra words add little matching cost."""
    groups = groupby(sorted(filter(None, words)), lambda word: word[0])
    branches = "|".join(
        letter + _build_trie_pattern([word[1:] for word in group])
        for letter, group in groups
    )
    if "|" not in branches and "" not in words:
        return branches
    return f"(?:{branches}){'?' if '' in words else ''}" if branches else ""


def build_coverage_stage(dictionary: Collection[str]) -> SQLTransformer:
    """Build a stage that adds ``corpus_coverage``, the fraction of ``candidate`` matched by dictionary words.

    Matching is case-insensitive and prefers the longest word. Words containing anything other than ASCII letters
    are ignored. Null and empty candidates have a coverage of 0.
    """
    pattern = _build_trie_pattern(
        {word.lower() for word in dictionary if word.isascii() and word.isalpha()}
    )
    candidate = "lower(coalesce(candidate, ''))"
    matched_length = (
        f"length({candidate}) - length(regexp_replace({candidate}, '{pattern}', ''))"
    )
    coverage = f"({matched_length}) / greatest(length({candidate}), 1)"
    return SQLTransformer(
        statement=f"SELECT *, {coverage} AS corpus_coverage FROM __THIS__"
    )


def candidate_features() -> dict[str, Column]:
    """Build named features from ``candidate``, ``path``, ``before`` and ``after``, treating nulls as empty strings."""
    candidate = coalesce("candidate", lit(""))
    path = lower(coalesce("path", lit("")))
    length = greatest(F.length(candidate), lit(1))
    transition_patterns = {
        "case_changes": r"[a-z](?=[A-Z])|[A-Z](?=[a-z])",
        "letter_digit_changes": r"[A-Za-z](?=[0-9])|[0-9](?=[A-Za-z])",
        "symbol_changes": r"\p{Alnum}(?=\P{Alnum})|\P{Alnum}(?=\p{Alnum})",
        "consonant_pairs": r"(?i)[a-z&&[^aeiouy]](?=[a-z&&[^aeiouy]])",
        "digit_pairs": r"[0-9](?=[0-9])",
        "repeats": r"(.)(?=\1)",
    }
    unmatched = regexp_replace(
        lower(candidate), "|".join(sorted(DICTIONARY, key=len, reverse=True)), ""
    )
    before = lower(concat_ws("", substring_index("before", "\n", -1)))
    context = concat_ws(" ", before, lower(substring_index("after", "\n", 1)))

    features = {
        "length": length,
        "dictionary_coverage": 1 - F.length(unmatched) / length,
    }
    for name, pattern in transition_patterns.items():
        features[name] = regexp_count(candidate, lit(pattern)) / length
    features["is_call"] = candidate.rlike(r"\A[A-Za-z_][\w.]*+[(\[]")
    features["is_in_url_path"] = before.rlike(r"://[^\s:?]*$")
    features["follows_colon"] = before.rlike(r"[a-z]: +$")
    for name, keywords in PATH_WORDS.items():
        features[name] = path.rlike(f"(?<![a-z])(?:{keywords})(?![a-z])")
    for name, keywords in CONTEXT_WORDS.items():
        # Ignore keywords in hostnames such as example.com, which carry no signal about nearby values.
        features[f"near_{name}_word"] = context.rlike(
            rf"(?<![a-z])(?:{keywords})(?!\.?[a-z])"
        )
        features[f"follows_{name}_word"] = before.rlike(
            f"(?<![a-z])(?:{keywords})[^a-z]*$"
        )
    return {name: value.cast("double") for name, value in features.items()}


def train_forest(
    findings: DataFrame,
    max_findings: int = 20_000,
    num_trees: int = 40,
    dictionary: Collection[str] = (),
) -> PipelineModel | None:
    """Train the random forest on ``find_candidates`` output labeled with ``is_secret``.

    Unlabeled findings are dropped. The rest are deduplicated and sampled by hash to at most ``max_findings`` rows.
    Returns None unless both classes are present. ``dictionary``, typically from ``build_corpus_dictionary``, is
    embedded in the model's first stage so that training and inference use the same vocabulary.
    """
    ensure_checkpoint_dir(findings.sparkSession)
    columns = ["candidate", "path", "before", "after", "is_secret"]
    features = candidate_features()
    training_df = (
        findings.filter(col("is_secret").isNotNull())
        .select(*columns)
        .distinct()
        .orderBy(xxhash64(*columns))
        .limit(max_findings)
        .withColumns(features)
        .select(col("is_secret").cast("double").alias("label"), "candidate", *features)
        .transform(checkpointed)
    )
    if training_df.select("label").distinct().count() < 2:
        return None
    assembler = VectorAssembler(
        inputCols=[*features, "corpus_coverage"], outputCol="features"
    )
    classifier = RandomForestClassifier(
        numTrees=num_trees, maxDepth=10, featureSubsetStrategy="0.5", seed=42
    )
    model = Pipeline(
        stages=[build_coverage_stage(dictionary), assembler, classifier]
    ).fit(training_df)
    # Clear the training summary: it references the session, which is not serializable once a job has observed metrics.
    model.stages[-1]._java_obj.setSummary(
        findings.sparkSession._jvm.scala.Option.empty()
    )
    return model


def scan_for_secrets(
    documents: DataFrame, model: PipelineModel | None, path_column: str = "source"
) -> DataFrame:
    """Score and classify candidates, returning one row for each without exposing its full value.

    Returns ``doc_id``, ``path``, ``start``, ``length``, ``hint`` (the first few characters), ``score`` and
    ``is_secret`` (true for scores of at least 0.5). If ``model`` is None, every candidate scores 1. Null, empty
    and duplicate inputs are handled as in ``find_candidates``.
    """
    candidates = find_candidates(documents, path_column)
    if model is None:
        scored_df = candidates.withColumn("score", lit(1.0))
    else:
        predictions = model.transform(candidates.withColumns(candidate_features()))
        scored_df = predictions.withColumn("score", vector_to_array("probability")[1])
    length = F.length("candidate")
    return scored_df.select(
        "doc_id",
        "path",
        "start",
        length.alias("length"),
        left("candidate", least(lit(4), (length / 5).cast("int"))).alias("hint"),
        "score",
        (col("score") >= SECRET_THRESHOLD).alias("is_secret"),
    )


def confirmed_secrets(
    spark: SparkSession, data_dir: str, findings_path: str
) -> DataFrame:
    """Train on the labeled findings at ``findings_path`` and return the secrets detected in all documents."""
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_forest(
        spark.read.parquet(findings_path), dictionary=build_corpus_dictionary(documents)
    )
    return scan_for_secrets(documents, model).filter(col("is_secret")).drop("is_secret")
