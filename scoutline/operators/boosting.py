"""Train gradient-boosted trees on large datasets, sharing each pass across all classes and folds of a model.

MLlib stores several objects per row and class, and visits each at every level of every tree. This implementation bins
the rows once into blocks of about one byte per feature value. At each level, tasks build histograms for the smaller
child of each split, and a shuffle aggregates them. The larger child's histogram is derived by subtraction from its
parent's, and only the best split per feature is collected to the driver.

The loss, bin thresholds, row sampling and feature sampling match MLlib. The trees therefore match too, except for
floating-point rounding effects: ties between splits may break differently, and MLlib may still consume a feature
sample on a pure node (one whose targets are all equal).
"""

import math
import pickle
import sys
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import tee
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark import RDD, StorageLevel, cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, posexplode, rand

from scoutline.functions.concurrency import run_concurrently
from scoutline.operators.preparation import FOLDS, SEED
from scoutline.schemas import FEATURES, SCORED_CLASSES
from scoutline.storage import ensure_checkpoint_dir, remove_folder

# Serialize this module's functions by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Early stopping triggers after this many consecutive boosting rounds without improving the best loss.
PATIENCE = 50

# Minimum number of rows, counted once per class, that justifies the overhead of an additional task.
MIN_TASK_ROWS = 250_000
# Upper bound on the average number of rows per task.
MAX_TASK_ROWS = 2_000_000
# Target rows per block, sized to stay in the CPU cache during histogram aggregation.
BLOCK_ROWS = 50_000
# Rounds between margin checkpoints. In between, each pass re-evaluates the newer trees, which is cheaper.
ROUNDS_PER_CHECKPOINT = 5


@dataclass(frozen=True)
class BoostingSettings:
    """Hyperparameters for growing trees and tuning the number of rounds. A depth of 5 allows up to 32 leaves.

    Each running fit caches its own copy of the data. When ``concurrent_fits`` is 0, MLlib runs only enough concurrent
    fits to saturate the cluster's cores, while fits on the much smaller binned data all run concurrently.
    """

    folds: int = FOLDS
    round_limit: int = 500
    patience: int = PATIENCE
    learning_rate: float = 0.05
    max_depth: int = 5
    row_share: float = 0.8
    feature_share: float = 0.8
    min_rows_per_leaf: int = 20
    max_bins: int = 255
    seed: int = SEED
    balance_bands: bool = False
    concurrent_fits: int = 0

    def __post_init__(self) -> None:
        if self.folds < 2 or min(self.round_limit, self.patience) < 1:
            raise ValueError(
                "Cross-validation needs at least two folds, one boosting round and a patience of one"
            )


# Binning


def _spark_random(spark: SparkSession, seed: int):
    """Create the JVM-only random number generator used by ``rand`` and MLlib's sampling."""
    return spark._jvm.org.apache.spark.util.random.XORShiftRandom(seed)


def _compute_bin_thresholds(
    sample: pa.Table, expected_weight: float, bins: int
) -> np.ndarray:
    """Return the midpoints that bin a feature's sample most evenly. Missing weight is attributed to zero values."""
    values = sample["value"].to_numpy()
    weights = sample["weight"].to_numpy()
    if (zero_weight := expected_weight - weights.sum()) > 100 * len(values) * np.finfo(
        float
    ).eps:
        values = np.append(values, 0.0)
        weights = np.append(weights, zero_weight)
    values, inverse_indices = np.unique(values, return_inverse=True)
    midpoints = (values[:-1] + values[1:]) / 2
    if len(values) <= bins:
        return midpoints

    cum_weights = np.bincount(inverse_indices, weights).cumsum()
    stride = expected_weight / bins
    steps = np.arange(int(cum_weights[-1] / stride) + 1)
    nearest = np.searchsorted(
        (cum_weights[:-1] + cum_weights[1:]) / 2,
        np.full(len(steps), stride).cumsum(),
        side="right",
    )
    # If one value's weight spans several bins, shift their thresholds to the following values.
    indices = np.maximum.accumulate(nearest - steps) + steps
    return midpoints[indices[indices < len(midpoints)]]


def find_thresholds(
    examples: DataFrame, count: int, weight: float, settings: BoostingSettings
) -> list[np.ndarray]:
    """Compute candidate split thresholds for each feature from a sample of about ``max_bins`` rows per bin."""
    spark = examples.sparkSession
    bins = min(settings.max_bins, count)
    fraction = min(max(bins**2, 10_000) / count, 1.0)
    sample_df = examples.select("inputs", "weight")
    if fraction < 1:
        # Sample the JVM RDD as MLlib does. DataFrame.sample would select different rows.
        sample_rdd = sample_df._jdf.javaRDD().sample(
            False, fraction, _spark_random(spark, settings.seed).nextInt()
        )
        sample_df = DataFrame(
            spark._jsparkSession.createDataFrame(sample_rdd, sample_df._jdf.schema()),
            spark,
        )

    def compute_feature_thresholds(sample: pa.Table) -> pa.Table:
        return pa.table(
            {
                "input": sample["input"][:1],
                "thresholds": [
                    _compute_bin_thresholds(sample, fraction * weight, bins)
                ],
            }
        )

    values_df = sample_df.select(
        "weight", posexplode("inputs").alias("input", "value")
    ).filter(col("value") != 0)
    thresholds = dict(
        values_df.groupBy("input")
        .applyInArrow(compute_feature_thresholds, "input int, thresholds array<double>")
        .collect()
    )
    return [
        np.array(thresholds.get(feature_idx, []))
        for feature_idx in range(len(FEATURES))
    ]


def _bin_batches(
    thresholds: list[np.ndarray], classes: Sequence[int], batches: Iterable
) -> Iterator[pa.RecordBatch]:
    """Bin each batch of examples into a pickled block: a dict of arrays with rows along the last axis."""
    bin_dtype = np.min_scalar_type(max(map(len, thresholds)))
    for batch in filter(len, batches):
        features, sample_masks = (
            batch[name]
            .flatten()
            .to_numpy(zero_copy_only=False)
            .reshape(len(batch), -1)
            .T
            for name in ("inputs", "draws")
        )
        if not np.isfinite(features).all():
            raise ValueError("The inputs of a model must not be NaN or infinite")
        block = {
            "bins": np.array(
                [
                    np.searchsorted(edges, values)
                    for edges, values in zip(thresholds, features)
                ],
                bin_dtype,
            ),
            "signs": np.where(
                np.equal.outer(classes, batch["label"].to_numpy()), 1, -1
            ).astype(np.int8),
            "weights": batch["weight"].to_numpy(),
            "draws": np.ascontiguousarray(
                np.packbits(sample_masks, axis=0, bitorder="little")
            ),
            "margins": np.zeros((len(classes), len(batch))),
        }
        yield pa.record_batch({"block": [pickle.dumps(block)]})


def _coalesce_blocks(pickled: Iterable[bytes]) -> Iterator[dict]:
    """Concatenate small blocks until each has at least ``BLOCK_ROWS`` rows. The last block may be smaller."""

    def concat_blocks(blocks: list[dict]) -> dict:
        return {
            name: np.concatenate([block[name] for block in blocks], axis=-1)
            for name in blocks[0]
        }

    buffer, row_count = [], 0
    for block in map(pickle.loads, pickled):
        buffer.append(block)
        row_count += len(block["weights"])
        if row_count >= BLOCK_ROWS:
            yield concat_blocks(buffer)
            buffer, row_count = [], 0
    if buffer:
        yield concat_blocks(buffer)


def _build_binned_blocks(
    examples: DataFrame,
    thresholds: list[np.ndarray],
    classes: Sequence[int],
    rounds: int,
    num_partitions: int,
    settings: BoostingSettings,
) -> RDD:
    """Bin the examples into blocks across ``num_partitions`` partitions, with one sampling bit per row and round."""
    sample_mask = array(
        *(
            rand(settings.seed + tree_no) < settings.row_share
            for tree_no in range(1, rounds + 1)
        )
    )
    return (
        examples.select("label", "inputs", "weight", sample_mask.alias("draws"))
        .mapInArrow(partial(_bin_batches, thresholds, classes), "block binary")
        .rdd.mapPartitionsWithIndex(
            lambda partition_idx, rows: enumerate(
                (row.block for row in rows), partition_idx
            )
        )
        .partitionBy(num_partitions, int)
        .values()
        .mapPartitions(_coalesce_blocks)
    )


def _allocate_tasks(row_counts: Sequence[int], classes: int, cores: int) -> list[int]:
    """Return the number of tasks for each dataset, allocating cores in proportion to row counts."""
    task_counts = (
        min(count * classes // MIN_TASK_ROWS, round(cores * count / sum(row_counts)))
        for count in row_counts
    )
    return [
        max(num_tasks, math.ceil(count / MAX_TASK_ROWS))
        for num_tasks, count in zip(task_counts, row_counts)
    ]


# Histogram pass. A tree is represented by its root node. Each node has a row count (``rows``) and a leaf ``value``;
# split nodes also have a feature index (``input``), the last ``bin`` that goes left, a ``gain`` and two ``children``.
# Totals hold the row count, weight sum and weighted target sum. The root has ``number`` 1, and node n has children 2n
# and 2n + 1. A round is a list with one tree per dataset and class; a block's ``places`` index its trees in that list.


def _leaves(node: dict) -> list[dict]:
    return (
        [leaf for child in node["children"] for leaf in _leaves(child)]
        if "children" in node
        else [node]
    )


def _get_leaf_field(tree: dict, bins: np.ndarray, field: str) -> np.ndarray:
    """Route each row to a leaf and return that leaf's ``field``."""
    leaf_values = np.array([leaf[field] for leaf in _leaves(tree)])
    leaf_indices = iter(
        np.arange(len(leaf_values), dtype=np.min_scalar_type(-len(leaf_values)))
    )

    def route_rows(node: dict) -> np.ndarray:
        if "children" not in node:
            return next(leaf_indices)
        left, right = map(route_rows, node["children"])
        return right + (bins[node["input"]] <= node["bin"]).view(np.int8) * (
            left - right
        )

    return leaf_values.take(np.broadcast_to(route_rows(tree), bins.shape[1]))


def _update_margins(new_rounds: Sequence[list[dict]], block: dict) -> dict:
    """Return a copy of the block with the predictions from ``new_rounds`` added to each class's margins."""
    margins = block["margins"].copy()
    for trees in new_rounds:
        for class_margins, tree_idx in zip(margins, block["places"]):
            class_margins += _get_leaf_field(trees[tree_idx], block["bins"], "value")
    return block | {"margins": margins}


def _histograms(
    tree_no: int,
    new_rounds: Sequence[list[dict]],
    trees: list[dict],
    width: int,
    blocks: Iterable[dict],
):
    """For each tree and active leaf, yield the sampled rows' totals per feature and bin, and their min and max target.

    A tree's active leaves have a ``slot`` numbered from 1, and totals are computed only for odd slots. Rows in
    finalized leaves and unsampled rows map to slot 0.
    """
    totals, min_targets, max_targets = {}, {}, {}
    byte, bit = divmod(tree_no - 1, 8)
    for block in map(partial(_update_margins, new_rounds), blocks):
        is_sampled = block["draws"][byte] & (1 << bit) != 0
        is_weighted = (block["weights"] != 1).any()
        for tree_idx, signs, margins in zip(
            block["places"], block["signs"], block["margins"]
        ):
            if tree_idx not in totals:
                num_slots = 1 + max(leaf["slot"] for leaf in _leaves(trees[tree_idx]))
                totals[tree_idx] = np.zeros((3, len(FEATURES), num_slots // 2 * width))
                min_targets[tree_idx], max_targets[tree_idx] = np.full(
                    num_slots, np.inf
                ), np.full(num_slots, -np.inf)
            # Tree 1 fits the +/-1 labels. Later trees fit the negative gradient of 2 * log loss w.r.t. margin / 2.
            targets = (
                signs.astype(float)
                if tree_no == 1
                else 4 * signs / (1 + np.exp(signs * margins))
            )
            slot = _get_leaf_field(trees[tree_idx], block["bins"], "slot") * is_sampled
            np.minimum.at(min_targets[tree_idx], slot, targets)
            np.maximum.at(max_targets[tree_idx], slot, targets)

            row_indices = np.flatnonzero(slot & 1 == 1)
            offsets = (slot.take(row_indices) >> 1) * width
            weights = block["weights"].take(row_indices)
            weighted_targets = weights * targets.take(row_indices)
            for bins, row_counts, weight_sums, target_sums in zip(
                block["bins"], *totals[tree_idx]
            ):
                flat_indices = offsets + bins.take(row_indices)
                counts = np.bincount(flat_indices, minlength=len(row_counts))
                row_counts += counts
                weight_sums += (
                    np.bincount(flat_indices, weights, len(row_counts))
                    if is_weighted
                    else counts
                )
                target_sums += np.bincount(
                    flat_indices, weighted_targets, len(row_counts)
                )

    for tree_idx, tree_totals in totals.items():
        totals_by_slot = tree_totals.reshape(3, len(FEATURES), -1, width)
        for leaf in _leaves(trees[tree_idx]):
            if slot := leaf["slot"]:
                histogram = totals_by_slot[:, :, slot // 2].copy() if slot % 2 else 0
                yield tree_idx, (
                    leaf["number"],
                    (
                        histogram,
                        min_targets[tree_idx].item(slot),
                        max_targets[tree_idx].item(slot),
                    ),
                )


def _add_histograms(one: tuple, other: tuple) -> tuple:
    return one[0] + other[0], min(one[1], other[1]), max(one[2], other[2])


def _find_level_splits(depth: int, min_rows: int, histograms: Iterable[tuple]):
    """Yield the best splits for each node at ``depth``, using its tree's histograms from the root down to that level."""
    node_stats = {}
    for tree_idx, (node_id, stats) in histograms:
        node_stats[tree_idx, node_id] = (
            _add_histograms(node_stats[tree_idx, node_id], stats)
            if (tree_idx, node_id) in node_stats
            else stats
        )
    for tree_idx, node_id in sorted(node_stats):
        histogram, *bounds = node_stats[tree_idx, node_id]
        if np.isscalar(histogram):
            difference = (
                node_stats[tree_idx, node_id // 2][0]
                - node_stats[tree_idx, node_id ^ 1][0]
            )
            # Zero out empty bins so that rounding errors from the subtraction don't break ties between splits.
            node_stats[tree_idx, node_id] = difference * (difference[0] > 0), *bounds
        if node_id >> depth:
            yield (tree_idx, node_id), _find_best_splits(
                min_rows, node_stats[tree_idx, node_id]
            )


def _find_best_splits(min_rows: int, node_stats: tuple) -> dict:
    """Return a node's totals and each feature's best split: the last left bin, the left child's totals and the gain."""
    histogram, min_target, max_target = node_stats
    left = histogram.cumsum(axis=2)
    right = left[:, :, -1:] - left
    with np.errstate(divide="ignore", invalid="ignore"):
        gains = (
            left[1]
            * right[1]
            / (left[1] + right[1])
            * (left[2] / left[1] - right[2] / right[1]) ** 2
        )
    gains = np.where(np.minimum(left[0], right[0]) >= min_rows, gains, 0.0)
    feature_indices = np.arange(len(gains))
    best_bins = gains.argmax(axis=1)
    splits = {
        "bins": best_bins,
        "left": left[:, feature_indices, best_bins].T,
        "gains": gains[feature_indices, best_bins],
    }
    return splits | {"totals": left[:, 0, -1], "is_pure": min_target >= max_target}


# Tree construction


def _sample_feature_subsets(
    spark: SparkSession, tree_no: int, settings: BoostingSettings
) -> Iterator[list[int]]:
    """Yield the candidate features for each successive node of a tree, using reservoir sampling."""
    seed_rng = spark._jvm.java.util.Random(settings.seed + tree_no - 1)
    rng = _spark_random(spark, 0)
    subset_size = math.ceil(settings.feature_share * len(FEATURES))
    while True:
        rng.setSeed(seed_rng.nextLong())
        reservoir = list(range(subset_size))
        for candidate in range(subset_size, len(FEATURES)):
            if (reservoir_idx := int(rng.nextDouble() * (candidate + 1))) < subset_size:
                reservoir[reservoir_idx] = candidate
        yield reservoir


def _grow_trees(
    spark: SparkSession,
    blocks: RDD,
    new_rounds: Sequence[list[dict]],
    tree_no: int,
    sets: int,
    classes: int,
    width: int,
    settings: BoostingSettings,
) -> list[dict]:
    """Grow one tree per dataset and class for a boosting round, with one pass over the blocks per level."""
    step_size = 2 * (1.0 if tree_no == 1 else settings.learning_rate)
    num_reducers = min(
        math.ceil(blocks.getNumPartitions() * classes / 8), sets * classes
    )

    def make_leaf(node_id: int, totals: np.ndarray) -> dict:
        count, weight, target_sum = totals.tolist()
        return {
            "number": node_id,
            "rows": int(count),
            "value": step_size * (target_sum / weight) if count else 0.0,
            "slot": 0,
        }

    trees = [{"number": 1, "slot": 1} for _ in range(sets * classes)]
    frontiers, feature_subsets = [[root] for root in trees], tee(
        _sample_feature_subsets(spark, tree_no, settings), len(trees)
    )
    histograms = None
    for depth in range(max(settings.max_depth, 1)):
        active_leaves = [
            (tree_idx, node)
            for tree_idx, frontier in enumerate(frontiers)
            for node in frontier
        ]
        if not active_leaves:
            break
        # All levels share a partitioner, so the union co-locates each tree's histograms without another shuffle.
        level_histograms = blocks.mapPartitions(
            partial(_histograms, tree_no, new_rounds, trees, width)
        )
        level_histograms = level_histograms.partitionBy(num_reducers, int)
        histograms = (
            level_histograms
            if histograms is None
            else histograms.union(level_histograms)
        )
        splits_by_node = histograms.mapPartitions(
            partial(_find_level_splits, depth, settings.min_rows_per_leaf)
        ).collectAsMap()

        frontiers = [[] for _ in trees]
        for tree_idx, node in active_leaves:
            node_id = node["number"]
            splits = splits_by_node[tree_idx, node_id]
            node |= make_leaf(node_id, splits["totals"])
            if splits["is_pure"] or depth == settings.max_depth:
                continue
            best_feature = max(
                next(feature_subsets[tree_idx]), key=splits["gains"].item
            )
            if (gain := splits["gains"].item(best_feature)) > 0:
                left = splits["left"][best_feature]
                children = [
                    make_leaf(2 * node_id, left),
                    make_leaf(2 * node_id + 1, splits["totals"] - left),
                ]
                node |= {
                    "input": best_feature,
                    "bin": splits["bins"].item(best_feature),
                    "gain": gain,
                    "children": children,
                }
                for slot, child in enumerate(
                    sorted(children, key=itemgetter("rows")),
                    len(frontiers[tree_idx]) + 1,
                ):
                    child["slot"] = slot
                # Sample features for the most recently created nodes first (LIFO order).
                frontiers[tree_idx][:0] = reversed(children)
    return trees


def _flatten_tree(
    node: dict, thresholds: list[np.ndarray], node_no: int = 0
) -> list[dict]:
    """Flatten a tree into node table rows in preorder: node, left subtree, right subtree."""
    row = {
        "node_no": node_no,
        "feature": "",
        "threshold": 0.0,
        "left_no": -1,
        "right_no": -1,
    }
    row |= {"leaf_value": 0.0, "gain": 0.0, "cover": node["rows"]}
    if "children" not in node:
        return [row | {"leaf_value": node["value"]}]
    left = _flatten_tree(node["children"][0], thresholds, node_no + 1)
    right = _flatten_tree(node["children"][1], thresholds, node_no + 1 + len(left))
    row |= {
        "feature": FEATURES[node["input"]],
        "threshold": thresholds[node["input"]].item(node["bin"]),
    }
    return [
        row
        | {
            "left_no": left[0]["node_no"],
            "right_no": right[0]["node_no"],
            "gain": node["gain"],
        },
        *left,
        *right,
    ]


def _cache_and_checkpoint(blocks: RDD) -> RDD:
    """Mark the blocks for caching and checkpointing on the next action, so that they survive executor loss."""
    blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER).checkpoint()
    return blocks


def _release_blocks(spark: SparkSession, blocks: RDD) -> None:
    blocks.unpersist()
    if checkpoint_path := blocks.getCheckpointFile():
        remove_folder(spark, checkpoint_path)


def fit_boosted_trees_batch(
    datasets: Sequence[DataFrame],
    model_name: str,
    rounds: int,
    settings: BoostingSettings,
) -> list[list[dict]]:
    """Fit trees as in ``fit_boosted_trees`` for several datasets, such as cross-validation folds, in shared passes."""
    spark = datasets[0].sparkSession
    classes = SCORED_CLASSES[model_name]
    ensure_checkpoint_dir(spark)
    dataset_stats = run_concurrently(
        spark, [df.agg(F.count("*"), F.sum("weight")).first for df in datasets]
    )
    threshold_jobs = [
        partial(find_thresholds, df, *stats, settings)
        for df, stats in zip(datasets, dataset_stats)
    ]
    thresholds = run_concurrently(spark, threshold_jobs)
    width = 1 + max(
        len(edges) for dataset_thresholds in thresholds for edges in dataset_thresholds
    )
    task_counts = _allocate_tasks(
        [count for count, _ in dataset_stats],
        len(classes),
        spark.sparkContext.defaultParallelism,
    )
    tree_indices = [
        range(idx * len(classes), (idx + 1) * len(classes))
        for idx in range(len(datasets))
    ]

    def build_blocks(idx: int) -> RDD:
        metadata = {"places": tree_indices[idx]}
        blocks = _build_binned_blocks(
            datasets[idx], thresholds[idx], classes, rounds, task_counts[idx], settings
        )
        return blocks.map(lambda block: block | metadata)

    fitted_rounds, checkpoint_round = [], 0
    cached_rdds = [
        _cache_and_checkpoint(
            spark.sparkContext.union(
                [build_blocks(idx) for idx in range(len(datasets))]
            )
        )
    ]
    try:
        for tree_no in range(1, rounds + 1):
            if len(fitted_rounds) - checkpoint_round == ROUNDS_PER_CHECKPOINT:
                cached_rdds.append(
                    _cache_and_checkpoint(
                        cached_rdds[-1].map(
                            partial(_update_margins, fitted_rounds[checkpoint_round:])
                        )
                    )
                )
                checkpoint_round = len(fitted_rounds)
            new_rounds = fitted_rounds[checkpoint_round:]
            fitted_rounds.append(
                _grow_trees(
                    spark,
                    cached_rdds[-1],
                    new_rounds,
                    tree_no,
                    len(datasets),
                    len(classes),
                    width,
                    settings,
                )
            )
            if len(cached_rdds) > 1:
                _release_blocks(spark, cached_rdds.pop(0))
    finally:
        for blocks in cached_rdds:
            _release_blocks(spark, blocks)

    return [
        [
            {"model": model_name, "class_no": class_no, "tree_no": tree_no} | row
            for tree_idx, class_no in zip(dataset_tree_indices, classes)
            for tree_no, trees in enumerate(fitted_rounds, 1)
            for row in _flatten_tree(trees[tree_idx], dataset_thresholds)
        ]
        for dataset_tree_indices, dataset_thresholds in zip(tree_indices, thresholds)
    ]


def fit_boosted_trees(
    examples: DataFrame, model_name: str, rounds: int, settings: BoostingSettings
) -> list[dict]:
    """Fit one-vs-rest boosted trees for each scored class of a model, and return them as node table rows.

    ``examples`` must have ``inputs``, ``label`` and ``weight`` columns.
    """
    return fit_boosted_trees_batch([examples], model_name, rounds, settings)[0]
