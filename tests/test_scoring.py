"""Tests for model scoring, explanation and persistence, with a pure-Python tree traversal as a reference."""

import itertools
import json
import math
import random
import shutil
from dataclasses import replace

import pytest
from pyspark.sql.functions import col

from scoutline.operators import (
    explanation,
    explanation_sql,
    preparation,
    preparation_sql,
    scoring,
    scoring_sql,
)
from scoutline.plans.serving import (
    campaign_candidates,
    format_compact_number,
    creator_profiles,
)
from scoutline.plans.serving_sql import CLEAN_CATALOG, CREATOR_PROFILES
from scoutline.schemas import FEATURES, NUMERIC_FEATURES
from tests.support import (
    assert_same_rows,
    collect_by_key,
    read_json_lines,
    collect_rows,
    run_sql,
    write_tables,
)


def generate_random_tree(rng, tree_no, num_leaves, split_features):
    """Return the nodes of a random match model tree, keyed by node number."""
    nodes = {}

    def build_subtree(num_leaves):
        node = {
            "model": "match",
            "class_no": 1,
            "tree_no": tree_no,
            "node_no": len(nodes),
        }
        nodes[len(nodes)] = node
        if num_leaves == 1:
            node |= {
                "left_no": -1,
                "right_no": -1,
                "leaf_value": rng.uniform(-1, 1),
                "cover": 10 ** rng.randrange(6),
            }
        else:
            num_left_leaves = rng.choice([1, rng.randrange(1, num_leaves)])
            left = build_subtree(num_left_leaves)
            right = build_subtree(num_leaves - num_left_leaves)
            node |= {
                "feature": rng.choice(split_features),
                "threshold": float(rng.randrange(4)),
                "leaf_value": 0.0,
            }
            node |= {
                "left_no": left["node_no"],
                "right_no": right["node_no"],
                "cover": left["cover"] + right["cover"],
            }
        return node

    build_subtree(num_leaves)
    return nodes


def expected_tree_output(tree, creator, coalition, node_no=0):
    """Return the cover-weighted expected tree output, given the creator's values for the ``coalition`` features."""
    node = tree[node_no]
    if node["left_no"] < 0:
        return node["leaf_value"]
    if node["feature"] in coalition:
        goes_left = (creator[node["feature"]] or 0) <= node["threshold"]
        return expected_tree_output(
            tree, creator, coalition, node["left_no" if goes_left else "right_no"]
        )
    children = (node["left_no"], node["right_no"])
    return (
        sum(
            tree[child]["cover"] * expected_tree_output(tree, creator, coalition, child)
            for child in children
        )
        / node["cover"]
    )


def explain_random_trees(spark, directory, split_features, leaf_counts):
    rng = random.Random(5)
    trees = [
        generate_random_tree(rng, tree_no, num_leaves, split_features)
        for tree_no, num_leaves in enumerate(leaf_counts, 1)
    ]
    creators = [
        {
            "channel_id": str(i),
            **{name: rng.choice([None, 0, 1, 2, 3, 4]) for name in split_features},
        }
        for i in range(12)
    ]
    nodes = [node for tree in trees for node in tree.values()]
    data_dir = write_tables(
        directory, creator_catalog=creators, model_nodes=nodes, model_codes=[]
    )
    return (
        trees,
        creators,
        collect_by_key(
            explanation.explain_match(spark, data_dir), "channel_id", "feature"
        ),
    )


def test_attributions_equal_shapley_values_over_all_coalitions(spark, tmp_path):
    features = NUMERIC_FEATURES[:7]
    trees, creators, attributions = explain_random_trees(
        spark, tmp_path, features, [1, 2, 5, 31, 31, 140]
    )

    coalitions = [
        frozenset(subset)
        for size in range(len(features) + 1)
        for subset in itertools.combinations(features, size)
    ]
    for creator in creators:
        outputs = {
            coalition: sum(
                expected_tree_output(tree, creator, coalition) for tree in trees
            )
            for coalition in coalitions
        }
        for feature in FEATURES:
            expected = sum(
                (outputs[coalition] - outputs[coalition - {feature}])
                / (len(features) * math.comb(len(features) - 1, len(coalition) - 1))
                for coalition in coalitions
                if feature in coalition
            )
            row = attributions[creator["channel_id"], feature]
            assert (row["attribution"], row["base_value"]) == pytest.approx(
                (expected, outputs[frozenset()]), abs=1e-11
            )


def test_deep_tree_attributions_sum_to_margin(spark, tmp_path):
    trees, creators, attributions = explain_random_trees(
        spark, tmp_path, NUMERIC_FEATURES, [31, 64, 65, 400]
    )
    for creator in creators:
        rows = [attributions[creator["channel_id"], feature] for feature in FEATURES]
        margin = sum(expected_tree_output(tree, creator, FEATURES) for tree in trees)
        assert rows[0]["base_value"] + sum(
            row["attribution"] for row in rows
        ) == pytest.approx(margin, abs=1e-11)


def test_explanation_job_writes_insights_and_output_tables(spark, odd_dir, tmp_path):
    insights_df = explanation.explain_models(spark, odd_dir, str(tmp_path))

    top_features = run_sql(
        f"FROM ({explanation_sql.IMPORTANCES}) WHERE rank <= 5", odd_dir
    )
    assert_same_rows(insights_df.drop("theme", "insight"), top_features)
    assert sorted(read_json_lines(tmp_path / "insights"), key=str) == sorted(
        collect_rows(insights_df), key=str
    )
    reference_queries = {
        "attributions": explanation_sql.ATTRIBUTIONS,
        "importance": explanation_sql.IMPORTANCES,
        "waterfall": explanation_sql.ATTRIBUTION_WATERFALL,
        "dependence": explanation_sql.ATTRIBUTION_DEPENDENCE,
    }
    for table, sql in reference_queries.items():
        expected = run_sql(sql, odd_dir)
        assert_same_rows(
            spark.read.parquet(f"{tmp_path}/{table}.parquet").select(
                expected.column_names
            ),
            expected,
        )


def test_explanation_is_unchanged_for_prepartitioned_catalog(
    spark, odd_dir, tmp_path, set_conf
):
    set_conf("spark.sql.files.maxPartitionBytes", "1m")
    catalog_df = spark.read.parquet(f"{odd_dir}/creator_catalog.parquet")
    catalog_df.repartition(2 * spark.sparkContext.defaultParallelism).write.parquet(
        f"{tmp_path}/creator_catalog.parquet"
    )

    insights_df = explanation.explain_models(
        spark, str(tmp_path), f"{tmp_path}/out", models_dir=odd_dir
    )

    top_features = run_sql(
        f"FROM ({explanation_sql.IMPORTANCES}) WHERE rank <= 5", odd_dir
    )
    assert_same_rows(insights_df.drop("theme", "insight"), top_features)


def test_insights_include_each_feature_and_its_theme(spark, sample_dir):
    themes = {
        "match": [
            "engagement",
            "subscriber_view_ratio",
            "posts_per_week",
            "consistency",
        ],
        "roi": [
            "subscriber_view_ratio",
            "engagement",
            "subscriber_count",
            "consistency",
        ],
    }
    insights = collect_rows(explanation.explain_models(spark, sample_dir))
    assert len({row["theme"] for row in insights}) >= 4
    for row in insights:
        assert row["theme"] == next(
            (theme for theme in themes[row["model"]] if theme in row["feature"]),
            "other",
        )
        assert row["feature"] in row["insight"] and "null" not in row["insight"]


# Model inputs


def test_missing_features_default_to_zero_and_videos_collected_to_video_count(
    spark, odd_dir, tmp_path
):
    shutil.copytree(f"{odd_dir}/model_codes.parquet", tmp_path / "model_codes.parquet")
    creator_df = spark.createDataFrame(
        [("x", "mid", 7, "UC1")], ["note", "size_band", "video_count", "channel_id"]
    )
    creator_df.write.parquet(f"{tmp_path}/creator_catalog.parquet")

    (row,) = collect_rows(scoring.serving_matrix(spark, str(tmp_path)))

    non_default_values = {
        "channel_id": "UC1",
        "size_band": 2,
        "video_count": 7,
        "videos_collected": 7,
    }
    assert row == dict.fromkeys(FEATURES, 0) | non_default_values


def test_string_inputs_are_parsed_as_numbers_or_default_to_zero(spark, odd_dir):
    creator_df = spark.createDataFrame(
        [("12.5", "many")], ["subscriber_count", "total_views"]
    )
    codes_df = spark.read.parquet(f"{odd_dir}/model_codes.parquet")
    assert scoring.with_inputs(creator_df, codes_df).first().inputs == [12.5] + [0] * 23


def test_category_encoding_falls_back_to_join_above_inline_limit(
    spark, odd_dir, monkeypatch
):
    monkeypatch.setattr(scoring, "MAX_INLINE_CODES", 3)
    assert_same_rows(
        scoring.score_creators(spark, odd_dir),
        run_sql(scoring_sql.SCORE_CREATORS, odd_dir),
    )
    assert_same_rows(
        preparation.training_matrix(spark, odd_dir),
        run_sql(preparation_sql.TRAINING_MATRIX, odd_dir),
    )


# Model bundles


@pytest.fixture
def bundle(spark, odd_dir, tmp_path):
    (match_model,) = scoring.load_models(spark, odd_dir, ["match"])
    scoring.save_model(
        spark, replace(match_model, features=FEATURES[::-1]), str(tmp_path)
    )
    return tmp_path


def test_bundle_preserves_feature_order_when_overwritten_in_place(
    spark, odd_dir, bundle
):
    scoring.save_model(
        spark, *scoring.load_models(spark, str(bundle), ["match"]), str(bundle)
    )
    (match_model,) = scoring.load_models(spark, str(bundle), ["match"])

    scored_df = scoring.with_predictions(
        spark.read.parquet(f"{odd_dir}/creator_catalog.parquet"), [match_model]
    )

    assert list(match_model.features) == FEATURES[::-1]
    expected = run_sql(scoring_sql.SCORE_CREATORS, odd_dir).select(
        ["channel_id", "match_score"]
    )
    assert_same_rows(scored_df.select(expected.column_names), expected)
    attributions_df = explanation.explain_match(spark, odd_dir, str(bundle))
    assert_same_rows(attributions_df, run_sql(explanation_sql.EXPLAIN_MATCH, odd_dir))


def test_loading_missing_or_incomplete_bundle_raises(
    spark, odd_dir, bundle, stop_at_write
):
    with pytest.raises(
        scoring.ModelError, match="lacks its manifest.json, nodes, codes"
    ):
        scoring.load_models(spark, str(bundle), ["roi"])

    manifest = bundle / "match" / "manifest.json"
    manifest.write_text(json.dumps(json.loads(manifest.read_text()) | {"nodes": 1_000}))
    (bundle / "match" / ".manifest.json.crc").unlink()
    with pytest.raises(scoring.ModelError, match="that its manifest lists"):
        scoring.load_models(spark, str(bundle), ["match"])

    stop_at_write("/codes")
    with pytest.raises(InterruptedError):
        scoring.save_model(
            spark, *scoring.load_models(spark, odd_dir, ["match"]), str(bundle)
        )
    with pytest.raises(scoring.ModelError, match="wasn't saved to the end"):
        scoring.load_models(spark, str(bundle), ["match"])


def test_loading_model_too_large_for_driver_raises(spark, odd_dir, monkeypatch):
    monkeypatch.setattr(scoring, "MAX_NODES", 10)
    with pytest.raises(scoring.ModelError, match="too large"):
        scoring.load_models(spark, odd_dir)


# Serving


def test_compact_numbers_round_like_python(spark):
    expected = {
        None: "0",
        0.0: "0",
        999.9: "999",
        1150.0: "1.1K",
        1250.0: "1.2K",
        999_999.0: "1000.0K",
        1e6: "1.0M",
    }
    expected |= {
        float(number): f"{number / 1e3:.1f}K" for number in range(1_050, 999_999, 700)
    }
    expected[12_345_650_000.0] = f"{12_345.65:.1f}M"
    numbers_df = spark.createDataFrame(
        [(number,) for number in expected], "number double"
    )
    assert (
        dict(
            numbers_df.select("number", format_compact_number(col("number"))).collect()
        )
        == expected
    )


def test_campaign_with_empty_size_bands_matches_all_sizes(spark, odd_dir):
    candidates_df = campaign_candidates(
        spark, odd_dir, "finance", size_bands=[], min_er=0, min_subs=0
    ).select("channel_id")
    assert_same_rows(
        candidates_df,
        run_sql(
            f"SELECT channel_id FROM ({CLEAN_CATALOG}) WHERE niche = 'finance'", odd_dir
        ),
    )


def test_creator_profiles_filters_by_title(spark, odd_dir):
    expected = run_sql(
        f"FROM ({CREATOR_PROFILES}) ORDER BY title DESC LIMIT 1", odd_dir
    )
    assert_same_rows(
        creator_profiles(spark, odd_dir, title=expected["title"][0].as_py()), expected
    )
