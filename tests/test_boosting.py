"""Test histogram-based gradient boosting against MLlib trees trained on the same data."""

from dataclasses import replace
from operator import itemgetter

import pytest
from pyspark import RDD
from pyspark.errors import PythonException
from pyspark.sql.functions import (
    array,
    col,
    exp,
    floor,
    greatest,
    lit,
    pmod,
    when,
    xxhash64,
)

from scoutline.operators import boosting, explanation, scoring
from scoutline.plans import training
from scoutline.schemas import FEATURES, MODEL_CODES, NUMERIC_FEATURES, SCORED_CLASSES
from scoutline.storage import checkpointed

SETTINGS = training.BoostingSettings(max_depth=3, max_bins=32)


def make_noisy_examples(spark, num_rows, class_weights):
    """Generate examples with noisy labels and uniform, skewed, signed, low-cardinality, sparse and constant features."""
    transforms = [
        lambda x: x,
        lambda x: exp(9 * x),
        lambda x: x - 0.5,
        lambda x: floor(5 * x).cast("double"),
        lambda x: greatest(x - 0.7, lit(0.0)),
    ]
    varying_indices = range(len(FEATURES) - 2)
    uniform_cols = [
        pmod(xxhash64("id", lit(i)), lit(10**6)) / 10**6
        for i in range(len(varying_indices) + 1)
    ]
    inputs = array(
        *(transforms[i % len(transforms)](uniform_cols[i]) for i in varying_indices),
        lit(0.0),
        lit(7.0),
    )
    score = sum(uniform_cols[:-1]) + 4 * uniform_cols[-1]
    df = spark.range(0, num_rows, 1, 3).select(
        inputs.alias("inputs"),
        when(score < 12, 0).when(score < 13.5, 2).otherwise(1).alias("label"),
    )
    return checkpointed(df.withColumn("weight", lit(class_weights)[col("label")]))


@pytest.mark.parametrize(
    ("name", "count", "weights", "settings"),
    [
        (
            "match",
            30_000,
            [1.0, 1.7, 1.0],
            replace(SETTINGS, max_depth=5, max_bins=150),
        ),
        ("roi", 15_000, [1.0, 1.0, 1.0], SETTINGS),
        (
            "match",
            900,
            [1.0, 0.6, 1.0],
            replace(SETTINGS, max_bins=300, min_rows_per_leaf=150, seed=7),
        ),
        (
            "match",
            900,
            [1.0, 1.0, 1.0],
            replace(SETTINGS, row_share=1.0, feature_share=1.0),
        ),
    ],
    ids=["weighted", "three classes", "large leaves and many bins", "nothing drawn"],
)
def test_trees_match_mllib(
    spark, monkeypatch, leftovers, name, count, weights, settings
):
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 5_000)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 4)
    examples = make_noisy_examples(spark, count, weights)
    rounds = 9
    storage_before = leftovers()

    nodes = boosting.fit_boosted_trees(examples, name, rounds, settings)

    assert leftovers() == storage_before
    ensembles = (
        training.fit_ensemble(examples, name, class_no, rounds, settings)
        for class_no in SCORED_CLASSES[name]
    )
    expected = sorted(
        sum(ensembles, []), key=itemgetter("class_no", "tree_no", "node_no")
    )
    assert nodes == [pytest.approx(node) for node in expected]


def test_classes_share_one_pass_per_tree_level_on_large_catalog(spark):
    examples = make_noisy_examples(spark, 25_000, [1.0] * 3)
    sc = spark.sparkContext
    rounds = 6
    get_job_ids = sc.statusTracker().getJobIdsForGroup
    last_job_id = max(get_job_ids())

    (model,) = training.fit_models([examples], spark.range(0), "roi", rounds, SETTINGS)

    assert [len(model.trees(class_no)) for class_no in SCORED_CLASSES["roi"]] == [
        rounds
    ] * 3
    assert max(get_job_ids()) - last_job_id < 2 * rounds * SETTINGS.max_depth


def test_rejects_nan_features(spark):
    examples = make_noisy_examples(spark, 100, [1.0] * 3).withColumn(
        "inputs", lit([float("nan")] * len(FEATURES))
    )
    with pytest.raises(PythonException, match="NaN or infinite"):
        boosting.fit_boosted_trees(examples, "match", 1, SETTINGS)


def test_reloaded_model_attributions_sum_to_margins(spark, tmp_path):
    examples = make_noisy_examples(spark, 600, [1.0] * 3)
    nodes = boosting.fit_boosted_trees(examples, "roi", 2, SETTINGS)
    codes = spark.createDataFrame([], MODEL_CODES)
    scoring.save_model(spark, scoring.Model("roi", nodes, codes), str(tmp_path))
    (model,) = scoring.load_models(spark, str(tmp_path), ["roi"])

    numeric_cols = [
        col("inputs")[FEATURES.index(name)].alias(name) for name in NUMERIC_FEATURES
    ]
    rows = explanation.with_attributions(
        scoring.with_margins(examples.select(numeric_cols), [model]), model
    ).collect()

    assert len(rows) == 3 * 600
    margins = [row.roi_margins[row.class_no] for row in rows]
    assert [row.base_value + sum(row.attributions) for row in rows] == pytest.approx(
        margins, abs=1e-9
    )


def test_interrupted_fit_cleans_up_checkpoints(spark, monkeypatch, leftovers):
    examples = make_noisy_examples(spark, 600, [1.0] * 3)
    original_grow_trees = boosting._grow_trees
    storage_before = leftovers()

    def grow_and_interrupt(*args):
        original_grow_trees(*args)
        assert leftovers() > storage_before
        raise InterruptedError

    monkeypatch.setattr(boosting, "_grow_trees", grow_and_interrupt)
    with pytest.raises(InterruptedError):
        boosting.fit_boosted_trees(examples, "match", 2, SETTINGS)
    assert leftovers() == storage_before


def test_folds_share_passes_and_match_independent_fits(spark, monkeypatch):
    monkeypatch.setattr(training, "MAX_MLLIB_ROWS", 0)
    monkeypatch.setattr(boosting, "MIN_TASK_ROWS", 5_000)
    monkeypatch.setattr(boosting, "ROUNDS_PER_CHECKPOINT", 2)
    folds = [
        make_noisy_examples(spark, 3_000, [1.0] * 3),
        make_noisy_examples(spark, 5_000, [1.0, 1.7, 0.6]),
    ]
    rounds = 3
    collect_calls = []
    original_collect = RDD.collectAsMap
    monkeypatch.setattr(
        RDD,
        "collectAsMap",
        lambda rdd: collect_calls.append(rdd) or original_collect(rdd),
    )

    models = training.fit_models(folds, spark.range(0), "roi", rounds, SETTINGS)

    assert len(collect_calls) == rounds * SETTINGS.max_depth
    for fold, model in zip(folds, models, strict=True):
        assert model.nodes == [
            pytest.approx(node)
            for node in boosting.fit_boosted_trees(fold, "roi", rounds, SETTINGS)
        ]


def test_builds_histogram_only_for_smaller_child_of_split(spark, monkeypatch):
    examples = make_noisy_examples(spark, 3_000, [1.0] * 3)
    original_histograms = boosting._histograms
    aggregated_row_count = spark.sparkContext.accumulator(0)

    def spy_histograms(*args):
        for key, (index, (histogram, *bounds)) in original_histograms(*args):
            aggregated_row_count.add(
                0 if isinstance(histogram, int) else int(histogram[0, 0].sum())
            )
            yield key, (index, (histogram, *bounds))

    monkeypatch.setattr(boosting, "_histograms", spy_histograms)
    nodes = boosting.fit_boosted_trees(
        examples, "match", 1, replace(SETTINGS, max_depth=2)
    )

    root = nodes[0]
    assert aggregated_row_count.value == root["cover"] + min(
        nodes[root[side]]["cover"] for side in ("left_no", "right_no")
    )


@pytest.mark.parametrize(
    ("counts", "classes", "tasks"),
    [
        ([20_000, 20_000, 40_000], 3, [1, 1, 1]),
        ([200_000, 200_000, 400_000], 3, [2, 2, 4]),
        ([1_200_000, 1_200_000, 2_400_000], 1, [3, 3, 6]),
        ([100_000_000], 1, [50]),
    ],
)
def test_task_allocation_accounts_for_rows_classes_and_cores(counts, classes, tasks):
    assert boosting._allocate_tasks(counts, classes, cores=12) == tasks
