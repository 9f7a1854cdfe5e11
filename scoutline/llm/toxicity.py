"""Score toxicity using weak supervision.

1. Labelling functions (LFs) flag texts: fixed lexicons, regex patterns, and lexicons mined from a labelled sample,
   which cover languages and slang missing from the fixed lists.
2. A generative label model estimates LF accuracies and correlations from the votes on all documents, and converts
   each document's votes into a probability of being toxic.
3. A logistic regression over words, stems and their repeats is trained on those probabilities. It selects its own
   vocabulary, so it also learns words that only co-occur with the terms the LFs match.

In mining and training, each cluster of near-duplicates counts as one example, so its benign words don't appear
predictive of toxicity.
"""

import logging
import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import ahocorasick
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_overlap,
    broadcast,
    col,
    concat,
    count_if,
    crc32,
    exp,
    lit,
    octet_length,
    pandas_udf,
    posexplode,
    sha2,
    try_divide,
    xxhash64,
    zeroifnull,
)
from xxhash import xxh64_intdigest

from scoutline.llm.common import (
    ScratchStorage,
    limit_arrow_batch_bytes,
    sample_labelled_documents,
    spaced_words,
    split_words,
)
from scoutline.storage import checkpointed, ensure_checkpoint_dir

logger = logging.getLogger(__name__)

TOXIC_FROM_SCORE = 0.5

# Abusive words and phrases. Each lexicon is one labelling function.
LEXICONS = {
    "insults": "idiot, idiots, moron, morons, imbecile, cretin, loser, losers, scum, scumbag, dumbass, jerk",
    "contempt": "stupid, pathetic, worthless, disgusting, despicable, brainless, subhuman, vermin",
    "profanity": "fuck, fucking, shit, bullshit, asshole, bastard, bitch",
    "threats": "kill you, kill yourself, go die, hope you die, beat you up, watch your back",
    "dismissals": "shut up, get lost, go to hell, screw you, piss off, nobody likes you",
    "foreign_insults": "arschloch, dummkopf, vollidiot, abruti, connard, salaud, gilipollas, idiota, imbécil",
}
# Writing patterns that suggest abuse. Each starts with a literal character, which keeps the regex search fast.
PATTERNS = {
    "name_calling": r"ou(?<=\b[Yy]ou)(?: are|'re) (?:such an?|nothing but|a complete|a total|the worst)\b",
    "masked_swearing": r"\*(?<=\b[A-Za-z]\*)\*{0,3}[A-Za-z]{1,5}\b",
    "shouting": r"!(?<=[A-Z]{4}!)",
    "exclaiming": r"!!",
}
MINED_LEXICONS = 6

# A term is a substring of the normalized text: " word " for a word or phrase, and " stem" for a word prefix.
STEM_LETTERS = (4, 5, 6, 7)
# A term with this suffix matches only if its substring occurs at least twice. Benign words share stems with abusive
# ones, but rarely occur repeatedly.
REPEATED = "+"
# A term must occur in at least this many toxic examples, and at least this fraction of its examples must be toxic.
MIN_TOXIC_EXAMPLES = 3
MIN_PRECISION = 0.7
# Extracted terms are many times larger than their text, so a task emits a batch after this many texts.
TEXTS_AT_ONCE = 32

# The vocabulary is serialized with every task, and mining collects its occurrences in the sample to the driver.
# Fitting raises an error above these limits rather than dropping terms.
MAX_VOCABULARY_BYTES = 8 * 2**20
MAX_OCCURRENCE_BYTES = 128 * 2**20

# Near-duplicates share at least this fraction of their word-trigram MinHashes. LSH banding finds candidate pairs.
NEAR_COPY_SIMILARITY = 0.7
MINHASHES = 64
BANDS = 16


@dataclass(frozen=True)
class LabelModel:
    """Tree-structured label model: each LF's vote depends on the true label and on its most correlated LF's vote.

    ``fire_rates[label, parent_vote, lf]`` is the probability that the LF flags a text. The root of the tree
    has parent -1, whose vote is treated as 0.
    """

    toxic_share: float
    parents: np.ndarray
    fire_rates: np.ndarray
    accuracies: np.ndarray

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """Return the probability of being toxic for each row of 0/1 votes."""
        rates = self.fire_rates[
            :, votes[:, self.parents] * (self.parents >= 0), np.arange(votes.shape[1])
        ]
        clean, toxic = np.where(votes, rates, 1 - rates).prod(axis=2) * [
            [1 - self.toxic_share],
            [self.toxic_share],
        ]
        return toxic / (clean + toxic)


@dataclass(frozen=True)
class ToxicityModel:
    """A linear classifier: the log-odds of a text are the intercept plus the weights of the terms it contains."""

    intercept: float
    weights: dict[str, float]


def terms_from_pieces(pieces: Iterable[str]) -> list[str]:
    """Return one term per distinct substring, plus a ``REPEATED``-suffixed term for each one that repeats."""
    counts = Counter(pieces)
    return [
        *counts,
        *(piece + REPEATED for piece, count in counts.items() if count > 1),
    ]


def find_terms(text: Column, terms: Sequence[str]) -> Column:
    """Return the sorted ``terms`` that occur in a text, matching all of them in a single Aho-Corasick scan."""
    term_set = set(terms)
    automaton = ahocorasick.Automaton()
    for piece in {term.removesuffix(REPEATED) for term in terms}:
        automaton.add_word(piece, piece)
    automaton.make_automaton()

    @pandas_udf("array<string>")
    def match_batch(texts: pd.Series) -> pd.Series:
        def match_terms(text: str | None) -> list[str]:
            matches = automaton.iter(f" {' '.join(split_words(text))} ")
            return sorted(
                term_set.intersection(terms_from_pieces(piece for _, piece in matches))
            )

        return texts.map(match_terms)

    return match_batch(text) if terms else array().cast("array<string>")


def with_example_weights(examples: DataFrame) -> DataFrame:
    """Add a ``weight`` to a sample of distinct texts (``text``, ``label``) so each near-duplicate cluster sums to 1.

    Toxic and clean examples are clustered separately, since the few words that differ between them are the
    discriminative ones. Collects one MinHash signature per example to the driver.
    """
    multipliers = (
        np.random.default_rng(0).integers(
            2**64, size=(BANDS, MINHASHES // BANDS, 1), dtype=np.uint64
        )
        | 1
    )

    @pandas_udf("binary")
    def minhash_batch(texts: pd.Series) -> pd.Series:
        def compute_signature(text: str) -> bytes:
            words = spaced_words(text).split()
            shingles = zip(words, words[1:], words[2:]) if len(words) >= 3 else [words]
            hashes = np.fromiter(
                map(xxh64_intdigest, map(b" ".join, shingles)), np.uint64
            )
            return b"".join(
                (band * hashes).min(axis=1).tobytes() for band in multipliers
            )

        return texts.map(compute_signature)

    hashed = examples.withColumn("text_hash", xxhash64("text"))
    rows = sorted(
        hashed.select(
            "text_hash", col("label") >= TOXIC_FROM_SCORE, minhash_batch("text")
        ).collect()
    )
    signatures = np.array(
        [np.frombuffer(signature, np.uint64) for _, _, signature in rows]
    )

    # Assign each example to the most similar cluster leader (first member) to avoid chaining dissimilar texts.
    cluster_ids = np.arange(len(rows))
    leaders_by_band = defaultdict(list)
    for idx, (_, is_toxic, _) in enumerate(rows):
        bands = [
            xxh64_intdigest(band.tobytes(), int(is_toxic))
            for band in signatures[idx].reshape(BANDS, -1)
        ]
        candidates = sorted(
            {leader for band in bands for leader in leaders_by_band[band]}
        )
        similarities = (signatures[candidates] == signatures[idx]).mean(axis=1)
        if candidates and similarities.max() >= NEAR_COPY_SIMILARITY:
            cluster_ids[idx] = candidates[similarities.argmax()]
        else:
            for band in bands:
                leaders_by_band[band].append(idx)

    text_hashes = pa.array([row.text_hash for row in rows], pa.int64())
    weights = pa.table(
        {"text_hash": text_hashes, "weight": 1 / np.bincount(cluster_ids)[cluster_ids]}
    )
    weights = examples.sparkSession.createDataFrame(
        weights, "text_hash long, weight double"
    )
    return hashed.join(broadcast(weights), "text_hash").drop("text_hash")


def collect_with_byte_limit(
    rows: DataFrame, text: Column, max_bytes: int, description: str
) -> pa.Table:
    """Collect ``rows`` to the driver after checking that the total size of ``text`` is at most ``max_bytes``."""
    scratch = ScratchStorage(rows.sparkSession, "terms")
    materialized = scratch.store(rows)
    try:
        size = materialized.agg(zeroifnull(F.sum(octet_length(text)))).first()[0]
        if size > max_bytes:
            raise ValueError(
                f"The {description} take {size:,} bytes, more than {max_bytes:,}; lower max_examples"
            )
        return materialized.toArrow()
    finally:
        scratch.discard(materialized)


def find_toxic_terms(examples: DataFrame) -> list[str]:
    """Return terms that mostly occur in toxic ``examples`` (``text``, ``label``, ``weight``), by descending support."""

    def extract_terms(text: str) -> list[str]:
        words = split_words(text)
        stems = [
            f" {word[:length]}"
            for length in STEM_LETTERS
            for word in words
            if len(word) >= length
        ]
        return terms_from_pieces([f" {word} " for word in words] + stems)

    def explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), TEXTS_AT_ONCE):
                chunk = batch.slice(start, TEXTS_AT_ONCE)
                terms = pa.array(
                    map(extract_terms, chunk["text"].to_pylist()), pa.list_(pa.string())
                )
                per_term = chunk.select(["label", "weight"]).take(
                    terms.value_parent_indices()
                )
                yield per_term.append_column("term", terms.flatten())

    label, weight = col("label"), col("weight")
    toxic_terms = (
        examples.select("text", "label", "weight")
        .mapInArrow(explode_terms, "label double, weight double, term string")
        .groupBy("term")
        .agg(F.sum(weight * label).alias("toxic"), F.sum(weight).alias("examples"))
        .where(
            (F.round("toxic") >= MIN_TOXIC_EXAMPLES)
            & (try_divide("toxic", "examples") >= MIN_PRECISION)
        )
        .select("term", F.round("toxic", 6).alias("support"))
    )
    terms = collect_with_byte_limit(
        toxic_terms, col("term"), MAX_VOCABULARY_BYTES, "telling terms"
    )
    return terms.sort_by([("support", "descending"), ("term", "ascending")])[
        "term"
    ].to_pylist()


def mine_lexicons(examples: DataFrame) -> list[list[str]]:
    """Mine disjoint lexicons, each covering the toxic examples with few terms, using greedy set cover.

    A term's gain counts only examples that its lexicon doesn't cover yet. This excludes rare benign words from a
    toxic text with many near-duplicates. Later lexicons are built from the remaining terms and are less accurate.
    """
    examples = with_example_weights(examples)
    candidates = find_toxic_terms(examples)
    if not candidates:
        return []
    # A false positive costs twice as much as a true positive gains.
    label, weight = col("label"), col("weight")
    groups = (
        examples.select(
            find_terms(col("text"), candidates).alias("terms"), "label", "weight"
        )
        .groupBy("terms")
        .agg(F.sum(weight * (label - 2 * (1 - label))).alias("value"))
    )
    groups = collect_with_byte_limit(
        groups,
        array_join("terms", ""),
        MAX_OCCURRENCE_BYTES,
        "occurrences of telling terms",
    )
    # Sparse matrix in COO format: group ``rows[n]`` contains candidate ``columns[n]``.
    rows = np.arange(len(groups)).repeat(
        pc.list_value_length(groups["terms"]).to_numpy()
    )
    columns = pc.index_in(
        pc.list_flatten(groups["terms"]), pa.array(candidates)
    ).to_numpy()
    values = groups["value"].to_numpy()

    lexicons = [[] for _ in range(MINED_LEXICONS)]
    selected = np.zeros(len(candidates), bool)
    for lexicon in lexicons:
        active_rows = rows[~selected[columns]]
        active_columns = columns[~selected[columns]]
        gains = np.bincount(active_columns, values[active_rows], len(candidates))
        # Round so that floating-point summation order doesn't affect tie-breaking.
        while gains.round(6).max() >= MIN_TOXIC_EXAMPLES - 1:
            best = gains.round(6).argmax()
            covered = np.isin(active_rows, active_rows[active_columns == best])
            gains -= np.bincount(
                active_columns[covered], values[active_rows[covered]], len(candidates)
            )
            active_rows = active_rows[~covered]
            active_columns = active_columns[~covered]
            selected[best] = True
            lexicon.append(candidates[best])
    return [lexicon for lexicon in lexicons if lexicon]


def apply_labelling_functions(text: Column, lexicons: Sequence[list[str]]) -> Column:
    """Return one vote per lexicon followed by one per pattern: 1 flags the text, and 0 abstains."""
    patterns = [re.compile(pattern) for pattern in PATTERNS.values()]

    @pandas_udf("array<boolean>")
    def match_patterns(texts: pd.Series) -> pd.Series:
        return texts.map(
            lambda text: [bool(pattern.search(text or "")) for pattern in patterns]
        )

    matched_terms = find_terms(text, [term for terms in lexicons for term in terms])
    lexicon_votes = array(
        *(arrays_overlap(matched_terms, lit(terms)) for terms in lexicons)
    )
    return concat(lexicon_votes, match_patterns(text)).cast("array<int>")


def build_dependency_tree(votes: np.ndarray, label_counts: np.ndarray) -> np.ndarray:
    """Return each LF's parent in the Chow-Liu tree, which maximizes mutual information conditioned on the label."""
    outcomes = np.stack([1 - votes, votes], axis=2)
    joint = (
        np.einsum("yp,pia,pjb->yijab", label_counts, outcomes, outcomes, optimize=True)
        + 1e-9
    )
    independent = (
        joint.sum(4, keepdims=True)
        * joint.sum(3, keepdims=True)
        / joint.sum((3, 4), keepdims=True)
    )
    mutual_info = (joint * np.log(joint / independent)).sum((0, 3, 4))

    parents = np.full(votes.shape[1], -1)
    unvisited = np.arange(votes.shape[1]) > 0
    while unvisited.any():
        edge_weights = np.where(~unvisited[:, None] & unvisited, mutual_info, -np.inf)
        parent, child = np.unravel_index(edge_weights.argmax(), edge_weights.shape)
        parents[child], unvisited[child] = parent, False
    return parents


def fit_label_model(
    votes: np.ndarray,
    counts: np.ndarray,
    gold_counts: np.ndarray,
    initial_posterior: np.ndarray,
    rounds: int = 20,
) -> LabelModel:
    """Fit the label model by expectation maximization.

    ``votes`` has one row per distinct combination of votes, and ``counts`` holds the number of documents with each.
    ``gold_counts[label]`` counts those with that ground-truth label, and may be all zeros. ``initial_posterior`` is
    the starting probability that the unlabelled documents are toxic.
    """
    posterior = initial_posterior
    for _ in range(rounds):
        label_counts = gold_counts + np.stack([1 - posterior, posterior]) * np.maximum(
            counts - gold_counts.sum(0), 0
        )
        parents = build_dependency_tree(votes, label_counts)
        parent_votes = votes[:, parents] * (parents >= 0)
        parent_counts = np.einsum(
            "yp,apj->yapj", label_counts, np.stack([1 - parent_votes, parent_votes])
        )
        # Smooth toward the LF's marginal rate for the label, which matters when a parent's vote is rarely observed.
        marginal_rates = (label_counts @ votes + 0.01) / (
            label_counts.sum(1, keepdims=True) + 0.02
        )
        fire_rates = ((parent_counts * votes).sum(2) + marginal_rates[:, None]) / (
            parent_counts.sum(2) + 1
        )
        agreements = label_counts[1] @ votes + label_counts[0] @ (1 - votes)
        toxic_prior = (label_counts[1].sum() + 0.01) / (counts.sum() + 1)
        model = LabelModel(toxic_prior, parents, fire_rates, agreements / counts.sum())
        posterior = model.posterior(votes)
    return model


def fit_classifier(examples: DataFrame) -> ToxicityModel:
    """Fit a logistic regression on ``text`` and ``label``, which is a probability (soft label)."""
    examples = with_example_weights(examples)
    vocabulary = find_toxic_terms(examples)
    # Each example contributes to both classes, with its weight split according to its soft label.
    label, weight = col("label"), col("weight")
    weighted = (
        examples.select(
            find_terms(col("text"), vocabulary).alias("terms"), "label", "weight"
        )
        .groupBy("terms")
        .agg(array(F.sum(weight * (1 - label)), F.sum(weight * label)).alias("weights"))
        .select("terms", posexplode("weights").alias("label", "weight"))
        .withColumn("weight", F.round("weight", 6))
    )
    if not vocabulary:
        totals = dict(weighted.groupBy("label").agg(F.sum("weight")).collect())
        return ToxicityModel(
            float(np.log((totals.get(1, 0) + 0.5) / (totals.get(0, 0) + 1))), {}
        )

    # The aggregated sample is tiny. A single sorted partition gives one task per iteration and deterministic sums.
    weighted = checkpointed(
        weighted.repartition(1).sortWithinPartitions("terms", "label")
    )
    vectors = CountVectorizerModel.from_vocabulary(
        vocabulary, "terms", "features"
    ).transform(weighted)
    penalty = 0.05 / examples.agg(F.round(F.sum(weight))).first()[0]
    model = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False, maxIter=40
    ).fit(vectors)
    return ToxicityModel(
        model.intercept, dict(zip(vocabulary, model.coefficients.toArray().tolist()))
    )


def fit_toxicity_model(
    documents: DataFrame, labels: DataFrame, max_examples: int = 20_000
) -> ToxicityModel:
    """Fit the model on ``documents`` and ``labels`` (``doc_id``, ``label``), where 1 is toxic.

    ``labels`` may be small or empty. At most ``max_examples`` labelled documents are sampled by hash, and the
    classifier trains on these plus up to ``max_examples`` weakly labelled ones. The label model uses the votes on all
    documents; the driver collects one row per combination of votes, so at most 2**n rows for n labelling functions.
    Raises an error if the sample's toxic terms exceed 8 MB or their occurrences exceed 128 MB. A model fitted on an
    empty table classifies nothing as toxic.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    limit_arrow_batch_bytes(documents.sparkSession)
    scratch = ScratchStorage(documents.sparkSession, "examples")
    labelled = scratch.store(sample_labelled_documents(documents, labels, max_examples))
    lexicons = [
        [f" {entry} " for entry in entries.split(", ")] for entries in LEXICONS.values()
    ]
    lexicons += mine_lexicons(labelled)
    votes = apply_labelling_functions(col("text"), lexicons).alias("votes")

    label = col("label")
    vote_counts = (
        documents.select("text")
        .unionByName(labelled, allowMissingColumns=True)
        .select(votes, "label")
        .groupBy("votes")
        .agg(
            count_if(label.isNull()),
            zeroifnull(F.sum(1 - label)),
            zeroifnull(F.sum(label)),
        )
        .collect()
    )
    if not vote_counts:
        scratch.discard(labelled)
        return ToxicityModel(float("-inf"), {})
    combinations, counts, *gold_counts = map(np.array, zip(*sorted(vote_counts)))
    initial_posterior = 1 - 0.1 ** combinations[:, : len(lexicons)].sum(axis=1)
    label_model = fit_label_model(
        combinations, counts, np.stack(gold_counts), initial_posterior
    )
    logger.info(
        "Voter accuracies: %s; each voter depends on: %s",
        label_model.accuracies,
        label_model.parents,
    )

    posteriors = pa.table(
        {
            "votes": combinations.tolist(),
            "posterior": label_model.posterior(combinations),
        }
    )
    posteriors = documents.sparkSession.createDataFrame(
        posteriors, "votes array<int>, posterior double"
    )
    digest = sha2("text", 256).alias("digest")
    weakly_labelled = scratch.store(
        sample_labelled_documents(
            documents, documents.select("doc_id", lit(0).alias("label")), max_examples
        )
        .select("text", digest)
        .join(broadcast(labelled.select(digest)), "digest", "left_anti")
        .select("text", votes)
        .join(broadcast(posteriors), "votes", "left")
        .select("text", col("posterior").alias("label"))
    )
    model = fit_classifier(labelled.unionByName(weakly_labelled))
    scratch.discard(labelled, weakly_labelled)
    return model


def predict_toxicity(text: Column, model: ToxicityModel) -> Column:
    """Return the probability that the full text is toxic. Null or empty text scores as if no terms matched."""
    weights = model.weights

    # Use a UDF because map column lookups are linear scans, so each would cost O(vocabulary size).
    @pandas_udf("double")
    def sum_weights(matched_terms: pd.Series) -> pd.Series:
        return matched_terms.map(
            lambda terms: math.fsum(weights[term] for term in terms)
        )

    log_odds = model.intercept + sum_weights(find_terms(text, list(weights)))
    return 1 / (1 + exp(-log_odds))


def drop_toxic(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a model on ``documents`` and return the rows classified as clean, with all their columns.

    Rows with null or empty text, null ids or duplicates are scored by their text like any other. A score of exactly
    0.5 counts as toxic, and empty input yields empty output. Each task holds one text's words in memory at a time.
    """
    return documents.where(
        predict_toxicity(col("text"), fit_toxicity_model(documents, labels))
        < TOXIC_FROM_SCORE
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document's toxicity, holding out the labels of 20% of documents for evaluation.

    Returns one row per input row with ``doc_id``, ``held_out``, ``score`` and ``predicted``, which is 1 if the score
    is at least 0.5. Edge cases are handled as in ``drop_toxic``, and rows with a null id are never held out.
    """
    documents = spark.read.parquet(f"{data_dir}/documents.parquet")
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    held_out = (crc32(col("doc_id").cast("string")) % 5).eqNullSafe(0)

    model = fit_toxicity_model(
        documents, labels.where(~held_out).select("doc_id", col("toxic").alias("label"))
    )
    return documents.select(
        "doc_id",
        held_out.alias("held_out"),
        predict_toxicity(col("text"), model).alias("score"),
    ).withColumn("predicted", (col("score") >= TOXIC_FROM_SCORE).cast("int"))
