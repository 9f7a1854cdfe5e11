"""Tests for model evaluation: hand-computed metrics, approximation error bounds and Platt scaling convergence."""

import math
import random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import array

from scoutline.functions.large_groups import (
    exact_quantile,
    assign_range_slices,
    with_running_totals,
)
from scoutline.operators import evaluation, evaluation_sql
from tests.odd_tables import generate_edge_case_tables
from tests.support import (
    timestamp_at,
    collect_by_key,
    read_json_lines,
    collect_rows,
    run_sql,
    write_tables,
)


def make_score_log_rows(run_name, columns, rows):
    return [
        {
            "run_name": run_name,
            "channel_id": str(i),
            "scored_at": timestamp_at(0),
            **dict(zip(columns, row)),
        }
        for i, row in enumerate(rows)
    ]


def make_match_run(run_name, labelled_scores):
    return make_score_log_rows(
        run_name, ["match_quality", "match_score"], labelled_scores
    )


def expand_confusion_matrix(matrix):
    """Expand a confusion matrix into one (actual, predicted) pair per creator."""
    return [cell for cell, count in np.ndenumerate(matrix) for _ in range(count)]


def test_metrics_match_hand_computed_values(spark, tmp_path):
    data_dir = write_tables(
        tmp_path,
        score_log=make_match_run("run", [(0, 0.1), (0, 0.4), (1, 0.35), (1, 0.8)]),
    )

    (report,) = collect_rows(evaluation.match_evaluation_report(spark, data_dir))

    metrics = [report[name] for name in ("roc_auc", "average_precision", "brier")]
    assert metrics == pytest.approx([0.75, 5 / 6, 0.158125])
    assert (report["auc_grade"], report["brier_grade"]) == ("GOOD", "GOOD")
    assert evaluation.best_threshold(spark, data_dir).collect() == [
        ("run", 0.8, 0.5, 0.0, 0.5)
    ]


def test_match_report_is_written_as_nested_json(spark, tmp_path):
    matrix = [[4, 5], [1, 192]]
    run = make_match_run(
        "run",
        [
            (actual, float(predicted))
            for actual, predicted in expand_confusion_matrix(matrix)
        ],
    )

    evaluation.match_evaluation_report(
        spark, write_tables(tmp_path, score_log=run), str(tmp_path)
    )

    (report,) = read_json_lines(tmp_path / "match_reports")
    metrics = [
        report["metrics"][name] for name in ("accuracy", "precision", "recall", "f1")
    ]
    assert metrics == pytest.approx([0.970297, 0.974619, 0.994819, 0.984615], abs=1e-6)
    assert report["confusion_matrix"] == matrix
    assert report["grades"] == {"auc_grade": "FAIR", "brier_grade": "EXCELLENT"}


def test_roi_report_is_written_as_nested_json(spark, tmp_path):
    matrix = [[68, 4, 0], [0, 92, 3], [0, 6, 29]]
    rows = [
        (actual, [float(band == predicted) for band in range(3)])
        for actual, predicted in expand_confusion_matrix(matrix)
    ]
    run = make_score_log_rows("run", ["roi_band", "roi_probabilities"], rows)

    evaluation.roi_evaluation_report(
        spark, write_tables(tmp_path, score_log=run), str(tmp_path)
    )

    (report,) = read_json_lines(tmp_path / "roi_reports")
    metric_names = [
        "accuracy",
        "macro_precision",
        "macro_recall",
        "macro_f1",
        "weighted_f1",
    ]
    metrics = [report["metrics"][name] for name in metric_names]
    assert metrics == pytest.approx(
        [0.935644, 0.936070, 0.913812, 0.923703, 0.935507], abs=1e-6
    )
    assert report["confusion_matrix"] == matrix
    f1_by_band = {band["band_name"]: band["f1"] for band in report["bands"]}
    assert f1_by_band == pytest.approx(
        {"Low": 0.9714, "Medium": 0.9340, "High": 0.8657}, abs=1e-4
    )


@pytest.fixture(scope="module")
def difficult_log():
    """Return the edge-case runs plus runs with clustered, perfectly separable or inverted scores, or few positives."""
    rng = random.Random(6)
    probabilities = [rng.random() for _ in range(3_000)]
    labelled_scores = [(int(rng.random() < prob), prob) for prob in probabilities]
    runs = {
        "calibrated": labelled_scores,
        "reversed": [(label, 1 - prob) for label, prob in labelled_scores],
        "near zero": [(label, prob * 1e-9) for label, prob in labelled_scores],
        "near one": [(label, 1 - (1 - prob) * 1e-5) for label, prob in labelled_scores],
        "near a half": [(label, 0.5 + prob * 1e-4) for label, prob in labelled_scores],
        "separated": [(int(prob > 0.5), prob) for prob in probabilities],
        "rare matches": [
            (int(rng.random() < prob**200), prob) for prob in probabilities
        ],
        "two rows": [(0, 0.0), (1, 1.0)],
    }
    return generate_edge_case_tables()["score_log"] + [
        row for name, rows in runs.items() for row in make_match_run(name, rows)
    ]


def test_approximate_ranking_metrics_are_within_error_bounds(
    spark, tmp_path, difficult_log
):
    data_dir = write_tables(tmp_path, score_log=difficult_log)

    estimates = collect_by_key(
        evaluation.approx_ranking_metrics(spark, data_dir), "run_name"
    )

    exact = run_sql(
        f"FROM ({evaluation_sql.MATCH_EVALUATION_REPORT}) WHERE roc_auc IS NOT NULL",
        data_dir,
    ).to_pylist()
    assert set(estimates) == {run["run_name"] for run in exact}
    for run in exact:
        estimate = estimates[run["run_name"]]
        assert estimate["positives"] + estimate["negatives"] == run["creators"]
        assert estimate["roc_auc"] == pytest.approx(run["roc_auc"], abs=0.005)
        assert estimate["average_precision"] == pytest.approx(
            run["average_precision"], abs=0.005
        )


def test_platt_scaling_minimizes_cross_entropy(spark, tmp_path, difficult_log):
    fits = collect_by_key(
        evaluation.platt_scaling(
            spark, write_tables(tmp_path, score_log=difficult_log)
        ),
        "run_name",
    )

    skipped_runs = {"flat", "only matches", "no matches", "unlabelled", "near zero"}
    assert set(fits) == {row["run_name"] for row in difficult_log} - skipped_runs
    for name, fit in fits.items():
        run = [row for row in difficult_log if row["run_name"] == name]
        rows = {
            row["channel_id"]: (row["match_quality"], row["match_score"]) for row in run
        }
        labels, scores = np.array([row for row in rows.values() if None not in row]).T
        clipped = np.clip(scores, 1e-6, 1 - 1e-6)
        logits = np.log(clipped / (1 - clipped))
        targets = np.where(
            labels == 1,
            (labels.sum() + 1) / (labels.sum() + 2),
            1 / ((1 - labels).sum() + 2),
        )
        calibrated = (1 + np.tanh((fit["slope"] * logits + fit["intercept"]) / 2)) / 2

        # The loss is convex, so a zero gradient implies a global minimum.
        gradient = [
            np.mean(calibrated - targets),
            np.mean((calibrated - targets) * (logits - logits.mean()) / logits.std()),
        ]
        assert gradient == pytest.approx([0, 0], abs=1e-9), name
        assert fit["creators"] == len(labels)
        assert fit["brier_before"] == pytest.approx(np.mean((scores - labels) ** 2))
        assert fit["brier_after"] == pytest.approx(np.mean((calibrated - labels) ** 2))


@settings(max_examples=8, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.lists(st.integers(-5, 5) | st.integers(0, 10**12), min_size=1, max_size=40),
        min_size=1,
        max_size=6,
    )
)
def test_sliced_quantiles_match_numpy(spark, groups):
    probabilities = [0.0, 0.25, 0.5, 0.9, 1.0]
    pairs = [(key, value) for key, values in enumerate(groups) for value in values]
    df = spark.createDataFrame(pairs, "key int, value long")
    sliced_df = assign_range_slices(
        df.groupBy("key", "value").count(), ["key"], ["value"]
    )
    quantiles = array(
        *(exact_quantile("value", "count", prob) for prob in probabilities)
    )

    actual = dict(
        with_running_totals(sliced_df, ["key"], ["value"], ["count"])
        .groupBy("key")
        .agg(quantiles)
        .collect()
    )

    for key, values in enumerate(groups):
        assert all(
            map(
                lambda a, b: math.isclose(a, b, abs_tol=1e-9),
                actual[key],
                np.quantile(values, probabilities),
            )
        )
