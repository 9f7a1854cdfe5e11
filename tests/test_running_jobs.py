"""Tests for the CLI and for the storage and cleanup of intermediate data."""

from concurrent.futures import ThreadPoolExecutor
from types import SimpleNamespace
from unittest.mock import Mock

import pytest

from scoutline import __main__ as command_line
from scoutline.functions.concurrency import run_concurrently
from scoutline.operators.features_sql import ENGAGEMENT_TOTALS
from scoutline.operators.scoring import load_models
from scoutline.plans.serving import campaign_candidates
from scoutline.storage import (
    checkpointed,
    ensure_checkpoint_dir,
    materialize_as_parquet,
    new_folder_path,
    new_results_path,
    removing_intermediates,
)
from scoutline.streaming.feeds import read_current_channel_rows
from tests.support import assert_same_rows, run_sql


@pytest.fixture
def main(set_conf):
    """Return the CLI entry point and restore the session's SQL settings after the test."""
    for key, value in command_line.SESSION_SETTINGS.items():
        if key.startswith("spark.sql."):
            set_conf(key, value)
    return command_line.main


def test_cli_passes_options_to_job(spark, odd_dir, tmp_path, main):
    options = [
        "--niche",
        "finance",
        "--size-bands",
        "mid",
        "mega",
        "--min-er",
        "2.5",
        "--min-subs",
        "1",
    ]
    main(["campaign_candidates", odd_dir, *options, "--save", f"{tmp_path}/found"])

    expected_df = campaign_candidates(
        spark, odd_dir, "finance", ["mid", "mega"], 2.5, 1
    )
    assert not expected_df.isEmpty()
    assert_same_rows(spark.read.parquet(f"{tmp_path}/found"), expected_df)


def test_streaming_job_processes_all_available_input(spark, odd_dir, tmp_path, main):
    paths = [f"{odd_dir}/videos.parquet", f"{tmp_path}/table", f"{tmp_path}/progress"]
    main(["track_engagement", *paths, "--files-per-batch", "1"])
    assert_same_rows(
        read_current_channel_rows(spark, f"{tmp_path}/table"),
        run_sql(ENGAGEMENT_TOTALS, odd_dir),
    )


@pytest.mark.parametrize(
    "job",
    ["collect_creators", "collection_backlog", "roc_curve", "micro_baskets_vs_mega"],
)
def test_cli_saves_result_and_cleans_up_intermediate_data(
    spark, odd_dir, tmp_path, main, set_conf, leftovers, job
):
    set_conf("spark.scoutline.results.dir", f"{tmp_path}/results")
    main([job, odd_dir, "--save", f"{tmp_path}/saved"])
    assert not leftovers()

    # When called directly, the job keeps the intermediate data that its lazy result depends on.
    assert_same_rows(
        spark.read.parquet(f"{tmp_path}/saved"),
        command_line.find_jobs()[job](spark, odd_dir),
    )
    assert leftovers()


def test_trained_model_loads_after_intermediate_data_cleanup(
    spark, odd_dir, tmp_path, main, leftovers
):
    main(
        [
            "train_match_model",
            odd_dir,
            "--output-dir",
            str(tmp_path),
            "--folds",
            "2",
            "--round-limit",
            "2",
        ]
    )
    assert not leftovers()
    (model,) = load_models(spark, f"{tmp_path}/models", ["match"])
    assert model.rounds in (1, 2) and not model.codes.isEmpty()


def test_training_defaults_to_full_search():
    options = command_line.build_parser().parse_args(
        ["train_roi_model", "data", "--balance-bands"]
    )
    assert (options.folds, options.round_limit, options.balance_bands) == (5, 500, True)


def test_every_job_has_help(capsys):
    parser = command_line.build_parser()
    for name in command_line.find_jobs():
        assert name in parser.format_help()
        with pytest.raises(SystemExit, match="0"):
            parser.parse_args([name, "--help"])
        assert capsys.readouterr().out.startswith(f"usage: scoutline {name}")


def test_new_folder_paths_are_unique_and_under_checkpoint_dir(spark):
    paths = {new_folder_path(spark, "trial"), new_folder_path(spark, "trial")}
    assert len(paths) == 2
    assert all(
        path.startswith(spark.conf.get("spark.checkpoint.dir")) for path in paths
    )


def test_cleanup_context_removes_only_its_own_intermediates_on_failure(
    spark, leftovers
):
    df = spark.range(5)
    earlier_df = checkpointed(df)
    with pytest.raises(InterruptedError), removing_intermediates(
        spark
    ), ThreadPoolExecutor() as pool:
        run_concurrently(
            spark,
            [
                lambda: checkpointed(df.limit(0)),
                lambda: materialize_as_parquet(df, "trial"),
            ],
        )
        other_job_df = pool.submit(checkpointed, df).result()
        assert len(leftovers()) == 4
        raise InterruptedError

    assert len(leftovers()) == 2
    assert earlier_df.count() == other_job_df.count() == 5


def test_results_path_uses_configured_results_dir(spark, set_conf):
    set_conf("spark.scoutline.results.dir", "/lasting/")
    assert new_results_path(spark, "training").startswith("/lasting/training-")


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_configured_checkpoint_dir(master):
    context = Mock(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        ensure_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))

    configured_session = SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": "/shared"}
    )
    assert ensure_checkpoint_dir(configured_session) == "/shared"
    context.setCheckpointDir.assert_called_once_with("/shared")
