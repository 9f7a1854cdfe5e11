"""Load, save and apply the two boosted-tree models.

The ``match`` model predicts the probability that a creator is a good partner, and the ``roi`` model predicts
the return-on-investment band. A model consists of a tree node table and a category code table. A data
directory stores both models in ``model_nodes.parquet`` and ``model_codes.parquet``. A bundle, written by
training, has one subdirectory per model containing ``nodes``, ``codes`` and ``manifest.json``. A registry
stores numbered releases, each a bundle, and resolves to the latest complete release.

Scoring requires no shuffle: the trees are serialized with the tasks and evaluated on Arrow batches. Expressing
a few hundred trees as nested ``when`` expressions is many times slower to plan and execute.
"""

import json
from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    arrow_udf,
    broadcast,
    coalesce,
    col,
    exp,
    from_json,
    get,
    inline,
    isnotnull,
    isnull,
    lit,
    struct,
    try_element_at,
    when,
)

from scoutline.functions.concurrency import run_concurrently
from scoutline.functions.large_groups import BROADCAST_ROWS
from scoutline.functions.parsing import parse_number
from scoutline.schemas import (
    BAND_NAMES,
    BAND_PROBABILITIES,
    CREATOR_CATALOG,
    FEATURES,
    MODEL_CODES,
    MODEL_NAMES,
    MODEL_NODES,
    NUMERIC_FEATURES,
    SCORE_LOG,
    SCORED_CLASSES,
    TEXT_FEATURES,
)
from scoutline.sources.csv_tables import read_catalog_export
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    exists,
    list_folder,
    new_results_path,
    read_file,
    write_file,
)

MATCH_THRESHOLD = 0.5
SCORES = [
    "channel_id",
    "match_score",
    f"match_score >= {MATCH_THRESHOLD} AS is_match",
    "match_tier",
    *BAND_PROBABILITIES,
    "predicted_band",
    "roi_name",
]

# Trees are held in memory. At 500 rounds and 32 leaves per tree, the two models total 126,000 nodes.
MAX_NODES = 1_000_000
# Maximum number of category codes to inline in the query plan. Larger code tables are joined instead.
MAX_INLINE_CODES = 1_000


class ModelError(ValueError):
    """Raised when a model is missing, incomplete or too large to use."""


@dataclass(frozen=True)
class Model:
    """A boosted-tree model, defined by its tree nodes, category codes and feature order.

    ``missing_category`` is the category used to impute nulls during training, if any.
    """

    name: str
    nodes: list[dict]
    codes: DataFrame
    features: Sequence[str] = tuple(FEATURES)
    missing_category: str | None = None

    @property
    def rounds(self) -> int:
        return max(node["tree_no"] for node in self.nodes)

    @cached_property
    def margins(self) -> Column:
        """Array column with one margin per scored class, cached so that streams reuse it across micro-batches."""
        return array(
            *(margin(self.trees(class_no)) for class_no in SCORED_CLASSES[self.name])
        )

    def trees(self, class_no: int) -> list[list[dict]]:
        """Return a class's trees in boosting round order, as built-in types that any executor can unpickle.

        Each tree is a list of nodes with the root first. A split node stores the list indices of its children
        in ``left`` and ``right``, and its feature index in ``input``.
        """
        nodes_by_round = defaultdict(list)
        for node in sorted(
            self.nodes, key=lambda node: (node["tree_no"], node["node_no"])
        ):
            if node["class_no"] == class_no:
                nodes_by_round[node["tree_no"]].append(node)
        if not nodes_by_round:
            raise ModelError(f"The {self.name} model has no trees for class {class_no}")

        trees = []
        for nodes in nodes_by_round.values():
            node_indices = {node["node_no"]: index for index, node in enumerate(nodes)}
            tree = [
                {"cover": node["cover"], "value": node["leaf_value"]} for node in nodes
            ]
            for entry, node in zip(tree, nodes):
                if node["left_no"] >= 0:
                    entry["input"], entry["threshold"] = (
                        self.features.index(node["feature"]),
                        node["threshold"],
                    )
                    entry["left"], entry["right"] = (
                        node_indices[node["left_no"]],
                        node_indices[node["right_no"]],
                    )
            trees.append(tree)
        return trees


# Loading and saving


def collect_nodes(nodes: DataFrame) -> list[dict]:
    """Collect tree nodes to the driver, raising ``ModelError`` if there are more than ``MAX_NODES``."""
    arrow_table = nodes.limit(MAX_NODES + 1).toArrow()
    if arrow_table.num_rows > MAX_NODES:
        raise ModelError(
            f"Models with more than {MAX_NODES:,} nodes are too large to send to every task"
        )
    return arrow_table.to_pylist()


def _list_releases(spark: SparkSession, registry_dir: str) -> list[int]:
    """Return a registry's release versions in descending order, including incomplete releases."""
    parts = (name.partition("-") for name in list_folder(spark, registry_dir))
    return sorted(
        (
            int(suffix)
            for prefix, _, suffix in parts
            if prefix == "release" and suffix.isdecimal()
        ),
        reverse=True,
    )


def load_models(
    spark: SparkSession, models_dir: str, names: Sequence[str] = MODEL_NAMES
) -> list[Model]:
    """Load the named models from a registry's latest complete release, a data directory or a bundle."""
    for version in _list_releases(spark, models_dir):
        if exists(spark, f"{models_dir}/release-{version}/_COMPLETE"):
            return load_models(spark, f"{models_dir}/release-{version}", names)
    if exists(spark, f"{models_dir}/model_nodes.parquet"):
        nodes = collect_nodes(
            spark.read.schema(MODEL_NODES).parquet(f"{models_dir}/model_nodes.parquet")
        )
        codes_df = spark.read.schema(MODEL_CODES).parquet(
            f"{models_dir}/model_codes.parquet"
        )
        return [
            Model(name, [node for node in nodes if node["model"] == name], codes_df)
            for name in names
        ]

    models = []
    for name in names:
        model_path = f"{models_dir}/{name}"
        missing = [
            part
            for part in ("manifest.json", "nodes", "codes")
            if not exists(spark, f"{model_path}/{part}")
        ]
        if missing:
            raise ModelError(
                f"The model in {model_path} lacks its {', '.join(missing)}"
            )
        try:
            manifest = json.loads(read_file(spark, f"{model_path}/manifest.json"))
        except json.JSONDecodeError as error:
            raise ModelError(
                f"The model in {model_path} wasn't saved to the end"
            ) from error

        nodes = collect_nodes(
            spark.read.schema(MODEL_NODES).parquet(f"{model_path}/nodes")
        )
        codes_df = spark.read.schema(MODEL_CODES).parquet(f"{model_path}/codes")
        if (len(nodes), codes_df.count()) != (manifest["nodes"], manifest["codes"]):
            raise ModelError(
                f"The model in {model_path} doesn't have the nodes and codes that its manifest lists"
            )
        models.append(
            Model(
                name,
                nodes,
                codes_df,
                tuple(manifest["features"]),
                manifest["missing_category"],
            )
        )
    return models


def save_model(spark: SparkSession, model: Model, models_dir: str) -> None:
    """Save a model to a bundle. The manifest is truncated first and written last, so a partial save never loads."""
    ensure_checkpoint_dir(spark)
    model_path = f"{models_dir}/{model.name}"
    nodes_df = spark.createDataFrame(
        pa.Table.from_pylist(model.nodes).select(MODEL_NODES.names), MODEL_NODES
    )
    # Checkpoint the codes because their lineage may read from the directory about to be overwritten.
    codes_df = checkpointed(model.codes)
    manifest = {
        "features": model.features,
        "missing_category": model.missing_category,
        "nodes": len(model.nodes),
        "codes": codes_df.count(),
    }

    write_file(spark, f"{model_path}/manifest.json", "")
    nodes_df.coalesce(1).write.mode("overwrite").parquet(f"{model_path}/nodes")
    codes_df.write.mode("overwrite").parquet(f"{model_path}/codes")
    write_file(spark, f"{model_path}/manifest.json", json.dumps(manifest, indent=2))


def publish_models(
    spark: SparkSession, models: Sequence[Model], registry_dir: str
) -> str:
    """Publish the models as the registry's next release and return the release directory.

    Publishing is atomic for readers, which ignore a release until its ``_COMPLETE`` marker is written. Earlier
    releases are left unchanged for jobs still reading them and for rollback.
    """
    release_dir = f"{registry_dir}/release-{max(_list_releases(spark, registry_dir), default=0) + 1}"
    run_concurrently(
        spark, [partial(save_model, spark, model, release_dir) for model in models]
    )
    write_file(spark, f"{release_dir}/_COMPLETE")
    return release_dir


# Inference


def read_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Read a data directory's creator catalog for inference, tolerating missing feature columns.

    A missing ``videos_collected`` column falls back to ``video_count``, and other missing columns are null. The
    schema is inferred from the files, because an explicit schema would hide which columns are missing.
    """
    catalog_df = spark.read.parquet(f"{folder}/creator_catalog.parquet")
    dtypes = dict(catalog_df.dtypes)
    columns = {field.name: lit(None).cast(field.dataType) for field in CREATOR_CATALOG}
    for name in columns.keys() & dtypes.keys():
        is_numeric_string = name in NUMERIC_FEATURES and dtypes[name] == "string"
        columns[name] = parse_number(col(name)) if is_numeric_string else col(name)
    if "videos_collected" not in dtypes:
        columns["videos_collected"] = columns["video_count"]
    return catalog_df.withColumns(columns).select(CREATOR_CATALOG.names)


def with_inputs(
    creators: DataFrame,
    codes: DataFrame,
    features: Sequence[str] = FEATURES,
    missing_category: str | None = None,
) -> DataFrame:
    """Add ``inputs``, each creator's feature vector as an array of doubles. Features are resolved by name.

    Categorical features are encoded using ``codes``. Null or unparseable numbers, null or unknown categories and
    missing columns default to 0, except that a missing ``videos_collected`` column falls back to ``video_count``.
    """
    zero, dtypes = lit(0.0), dict(creators.dtypes)
    numeric_cols = [name for name in NUMERIC_FEATURES if name in dtypes]
    feature_exprs = {
        name: parse_number(col(name)) if dtypes[name] == "string" else name
        for name in numeric_cols
    }
    feature_exprs.setdefault("videos_collected", feature_exprs.get("video_count", zero))

    code_rows = codes.take(MAX_INLINE_CODES + 1)
    can_inline = len(code_rows) <= MAX_INLINE_CODES
    if not can_inline and codes.count() <= BROADCAST_ROWS:
        codes = broadcast(codes)

    for name in (name for name in TEXT_FEATURES if name in dtypes):
        category = coalesce(name, lit(missing_category))
        if can_inline:
            # Spark constant-folds the JSON into a map, which is much faster than building one literal per entry.
            codes_json = json.dumps(
                {row.category: row.code for row in code_rows if row.feature == name}
            )
            feature_exprs[name] = try_element_at(
                from_json(lit(codes_json), "map<string, int>"), category
            )
        else:
            lookup_df = (
                codes.filter(col("feature") == name)
                .select("category", "code")
                .toDF("coded", f"{name}_code")
            )
            creators = creators.join(lookup_df, category == col("coded"), "left").drop(
                "coded"
            )
            feature_exprs[name] = f"{name}_code"

    inputs = array(
        *(coalesce(feature_exprs.get(name, zero), zero) for name in features)
    )
    return creators.withColumn("inputs", inputs).drop(
        *(f"{name}_code" for name in TEXT_FEATURES)
    )


def margin(trees: list[list[dict]], by_round: bool = False) -> Column:
    """Sum the leaf values for each row's ``inputs``. With ``by_round``, return an array of cumulative sums per tree."""

    def find_leaf_indices(
        tree: list[dict], node_index: int, inputs: np.ndarray
    ) -> np.ndarray:
        node = tree[node_index]
        if "left" not in node:
            return np.min_scalar_type(-len(tree)).type(node_index)
        left = find_leaf_indices(tree, node["left"], inputs)
        right = find_leaf_indices(tree, node["right"], inputs)
        # Arithmetic on narrow integer types is several times faster than selecting a branch with np.where.
        return right + (inputs[node["input"]] <= node["threshold"]).view(np.int8) * (
            left - right
        )

    @arrow_udf("array<double>" if by_round else "double")
    def sum_leaves(batch: pa.Array) -> pa.Array:
        inputs = batch.flatten().to_numpy().reshape(len(batch), -1).T.copy()
        total, round_totals = np.zeros(len(batch)), []
        for tree in trees:
            total = total + np.array([node["value"] for node in tree]).take(
                find_leaf_indices(tree, 0, inputs)
            )
            if by_round:
                round_totals.append(total)
        if not by_round:
            return pa.array(total)
        return pa.ListArray.from_arrays(
            np.arange(len(batch) + 1) * len(trees),
            np.stack(round_totals, axis=1).ravel(),
        )

    return sum_leaves("inputs")


def with_margins(creators: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add ``<model>_margins``, one margin per scored class. Consecutive models with the same encoding share inputs."""
    encoding = None
    for model in models:
        if encoding != (model.codes, model.features, model.missing_category):
            encoding = (model.codes, model.features, model.missing_category)
            creators = with_inputs(creators, *encoding)
        creators = creators.withColumn(f"{model.name}_margins", model.margins)
    return creators.drop("inputs")


def _margins_to_probabilities(model_name: str) -> list[Column]:
    """Convert a model's margins to probabilities, using sigmoid for one scored class and softmax otherwise."""
    margins = col(f"{model_name}_margins")
    if len(SCORED_CLASSES[model_name]) == 1:
        return [1 / (1 + exp(-margins[0]))]
    exp_margins = [
        exp(margins[index] - array_max(margins))
        for index in range(len(SCORED_CLASSES[model_name]))
    ]
    return [
        exp_margin / sum(exp_margins[1:], exp_margins[0]) for exp_margin in exp_margins
    ]


def with_predictions(creators: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Add prediction columns for each model.

    The match model adds ``match_score`` and ``match_tier``. The ROI model adds the three band
    probabilities, ``predicted_band`` and its ``roi_name``. Ties resolve to the lowest band.
    """
    columns = {}
    for model in models:
        margins = col(f"{model.name}_margins")
        probabilities = _margins_to_probabilities(model.name)
        if model.name == "match":
            score = columns["match_score"] = probabilities[0]
            columns["match_tier"] = (
                when(score >= 0.8, "high").when(score >= 0.5, "medium").otherwise("low")
            )
        else:
            columns |= dict(zip(BAND_PROBABILITIES, probabilities))
            band = columns["predicted_band"] = (
                array_position(margins, array_max(margins)) - 1
            ).cast("int")
            columns["roi_name"] = lit(BAND_NAMES)[band]
    return (
        with_margins(creators, models)
        .withColumns(columns)
        .drop("match_margins", "roi_margins")
    )


def class_probabilities(creators: DataFrame, models: Sequence[Model]) -> DataFrame:
    """Return one row per creator, ``model`` and scored class, with its ``probability`` and raw ``margin``."""
    class_structs = [
        struct(
            lit(model.name).alias("model"),
            lit(SCORED_CLASSES[model.name][index]).alias("class_no"),
            probability.alias("probability"),
            get(f"{model.name}_margins", index).alias("margin"),
        )
        for model in models
        for index, probability in enumerate(_margins_to_probabilities(model.name))
    ]
    return with_margins(creators, models).select(
        "channel_id", inline(array(*class_structs))
    )


# Jobs


def serving_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 24 model input features for each creator, encoded with the stored category codes."""
    catalog_df = read_catalog(spark, data_dir)
    codes_df = spark.read.schema(MODEL_CODES).parquet(f"{data_dir}/model_codes.parquet")
    inputs = col("inputs")
    matrix_df = with_inputs(catalog_df, codes_df).select(
        "channel_id", *(inputs[i] for i in range(len(FEATURES)))
    )
    return matrix_df.toDF("channel_id", *FEATURES)


def score_creators(
    spark: SparkSession, data_dir: str, models_dir: str | None = None
) -> DataFrame:
    """Score the full catalog with both models and label the resulting match tiers and ROI bands."""
    catalog_df = read_catalog(spark, data_dir)
    models = load_models(spark, models_dir or data_dir)
    return with_predictions(catalog_df, models).selectExpr(SCORES)


def score_catalog_export(
    spark: SparkSession, data_dir: str, export_path: str, models_dir: str | None = None
) -> DataFrame:
    """Score an external CSV catalog export with any subset of feature columns, in any order.

    Returns each creator's predictions along with the 24 input features passed to the match model. The data is not
    cleaned: missing, empty or unparseable features default to 0, except that a missing ``videos_collected`` column
    falls back to ``video_count``. Models are loaded from ``models_dir``, which defaults to ``data_dir``.
    """
    match_model, roi_model = load_models(spark, models_dir or data_dir)
    scored_df = with_predictions(
        read_catalog_export(spark, export_path), [match_model, roi_model]
    )
    return with_inputs(
        scored_df, match_model.codes, FEATURES, match_model.missing_category
    ).select(
        "channel_id",
        *(col("inputs")[index].alias(name) for index, name in enumerate(FEATURES)),
        "match_score",
        "match_tier",
        "predicted_band",
        "roi_name",
    )


def model_store_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Save a data directory's models as a bundle, then reload the bundle and compute each creator's margins."""
    output_dir = output_dir or new_results_path(spark, "bundle")
    for model in load_models(spark, data_dir):
        save_model(spark, model, f"{output_dir}/models")

    reloaded_models = load_models(spark, f"{output_dir}/models")
    return class_probabilities(read_catalog(spark, data_dir), reloaded_models).drop(
        "probability"
    )


def attach_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each creator to its latest logged prediction, or to neutral defaults flagged with ``is_fallback``."""
    catalog_df = read_catalog(spark, data_dir)
    score_log_df = spark.read.schema(SCORE_LOG).parquet(f"{data_dir}/score_log.parquet")

    predicted_band = (
        array_position("roi_probabilities", array_max("roi_probabilities")) - 1
    )
    prediction = struct(
        "scored_at",
        "run_name",
        "match_score",
        predicted_band.cast("int").alias("roi_band"),
    )
    latest_predictions_df = (
        score_log_df.filter(isnotnull("match_score") & isnotnull("roi_probabilities"))
        .groupBy("channel_id")
        .agg(F.max(prediction).alias("newest"))
    )
    return (
        catalog_df.join(latest_predictions_df, "channel_id", "left")
        .select(
            "channel_id", "newest.run_name", "newest.match_score", "newest.roi_band"
        )
        .withColumn("is_fallback", isnull("run_name"))
        .fillna({"match_score": 0.5, "roi_band": 1})
    )
