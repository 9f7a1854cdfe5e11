"""DuckDB reference queries that the tests use to verify the output of the evaluation jobs."""

CLASS_SCORES = """
WITH logged AS (SELECT DISTINCT * FROM score_log)
SELECT run_name, 'match' AS model, 1 AS class_no, match_score AS probability, match_quality AS actual,
       (match_score >= 0.5)::INTEGER AS predicted
FROM logged WHERE match_quality IS NOT NULL AND match_score IS NOT NULL
UNION ALL
SELECT run_name, 'roi', unnest([0, 1, 2]), unnest(roi_probabilities), roi_band,
       list_position(roi_probabilities, list_max(roi_probabilities)) - 1
FROM logged WHERE roi_band IS NOT NULL AND roi_probabilities IS NOT NULL
"""

# One row per run, model, creator and candidate class.
CANDIDATES = f"""
SELECT run_name, model, actual AS truth, predicted AS choice, unnest(if(model = 'roi', [0, 1, 2], [0, 1])) AS candidate
FROM ({CLASS_SCORES}) WHERE class_no = 1
"""

CONFUSION_MATRICES = f"""
SELECT run_name, model, candidate AS actual, predicted,
       count(*) FILTER (truth = candidate AND choice = predicted) AS creators, 100 * creators / count(*) AS percent
FROM (SELECT *, unnest(if(model = 'roi', [0, 1, 2], [0, 1])) AS predicted FROM ({CANDIDATES}))
GROUP BY run_name, model, candidate, predicted
"""

THRESHOLD_METRICS = f"""
SELECT run_name, model, candidate AS class_no,
       coalesce(avg((truth = candidate)::INTEGER) FILTER (choice = candidate), 0) AS "precision",
       coalesce(avg((choice = candidate)::INTEGER) FILTER (truth = candidate), 0) AS recall,
       if(recall = 0, 0, 2 * "precision" * recall / ("precision" + recall)) AS f1,
       count(*) FILTER (truth = candidate) AS support,
       avg((truth = choice)::INTEGER) AS accuracy
FROM ({CANDIDATES})
GROUP BY run_name, model, candidate
"""

CLASSIFICATION_REPORT = f"""
WITH classes AS ({THRESHOLD_METRICS})
SELECT run_name, model, class_no::VARCHAR AS entry, "precision", recall, f1, support, accuracy FROM classes
UNION ALL
SELECT run_name, model, 'macro', avg("precision"), avg(recall), avg(f1), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name, model
UNION ALL
SELECT run_name, model, 'weighted', weighted_avg("precision", support), weighted_avg(recall, support),
       weighted_avg(f1, support), sum(support)::BIGINT, max(accuracy)
FROM classes GROUP BY run_name, model
"""

THRESHOLDS = f"""
SELECT *, (sum(positives) OVER falling)::BIGINT AS true_positives,
       (sum(negatives) OVER falling)::BIGINT AS false_positives,
       sum(positives) OVER curve AS all_positives, sum(negatives) OVER curve AS all_negatives,
       row_number() OVER falling AS place,
       [positives, negatives] IS DISTINCT FROM lead([positives, negatives]) OVER falling AS turns
FROM (SELECT run_name, model, class_no, probability AS threshold,
             count(*) FILTER (actual = class_no) AS positives, count(*) FILTER (actual <> class_no) AS negatives
      FROM ({CLASS_SCORES}) GROUP BY ALL)
WINDOW curve AS (PARTITION BY run_name, model, class_no),
       falling AS (PARTITION BY run_name, model, class_no ORDER BY threshold DESC)
"""

# ROC AUC is derived from the positives' mean ranks, and average precision from the precision at each positive.
RANKING_METRICS = f"""
SELECT run_name, model, class_no, count(*) AS creators,
       (avg(mean_rank) FILTER (outcome = 1) - (sum(outcome) + 1) / 2) / nullif(sum(1 - outcome), 0) AS auc,
       avg(precision_here) FILTER (outcome = 1) AS average_precision,
       avg((probability - outcome) ^ 2) AS brier
FROM (SELECT *, (actual = class_no)::INTEGER AS outcome, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
             avg(outcome) OVER (PARTITION BY run_name, model, class_no ORDER BY probability DESC) AS precision_here
      FROM ({CLASS_SCORES})
      WINDOW rising AS (PARTITION BY run_name, model, class_no ORDER BY probability))
GROUP BY run_name, model, class_no
"""

ROC_POINTS = f"""
WITH corners AS (FROM ({THRESHOLDS}) WHERE all_positives > 0 AND all_negatives > 0 AND (place = 1 OR turns))
SELECT run_name, model, class_no, row_number() OVER (PARTITION BY run_name, model, class_no ORDER BY place) AS point_no,
       threshold, true_positives, false_positives,
       true_positives / all_positives AS tpr, false_positives / all_negatives AS fpr
FROM corners
UNION ALL SELECT DISTINCT run_name, model, class_no, 0, NULL, 0, 0, 0, 0 FROM corners
"""

ROC_CURVE = (
    f"SELECT * EXCLUDE (model, class_no) FROM ({ROC_POINTS}) WHERE model = 'match'"
)

ROI_ROC_CURVES = f"""
SELECT run_name, class_no AS band, point_no, threshold, tpr, fpr, auc
FROM ({ROC_POINTS}) JOIN ({RANKING_METRICS}) USING (run_name, model, class_no)
WHERE model = 'roi'
"""

PR_CURVE = f"""
WITH points AS (
    SELECT run_name, place AS point_no, threshold, true_positives / (true_positives + false_positives) AS "precision",
           true_positives / all_positives AS recall, all_positives / (all_positives + all_negatives) AS baseline
    FROM ({THRESHOLDS}) WHERE model = 'match' AND all_positives > 0)
FROM points UNION ALL SELECT DISTINCT run_name, 0, NULL, 1, 0, baseline FROM points
"""

BEST_THRESHOLD = f"""
SELECT run_name, if(lead > 0, threshold, NULL) AS threshold, if(lead > 0, true_positives / all_positives, 0) AS tpr,
       if(lead > 0, false_positives / all_negatives, 0) AS fpr, tpr - fpr AS youden_j
FROM (SELECT *, true_positives * all_negatives - false_positives * all_positives AS lead FROM ({THRESHOLDS}))
WHERE model = 'match' AND all_positives > 0 AND all_negatives > 0
QUALIFY row_number() OVER (PARTITION BY run_name ORDER BY lead DESC, place) = 1
"""

CALIBRATION_BINS = f"""
SELECT run_name, model, class_no, len([edge FOR edge IN range(1, bins) IF edge / bins < probability])::INTEGER AS bin,
       count(*) AS creators, avg(probability) AS mean_probability, avg((actual = class_no)::INTEGER) AS observed_rate
FROM (SELECT *, if(model = 'match', 10, 8) AS bins FROM ({CLASS_SCORES}))
GROUP BY ALL
"""

CALIBRATION_ERROR = f"""
SELECT run_name, model, class_no, sum(creators)::BIGINT AS creators,
       weighted_avg(abs(mean_probability - observed_rate), creators) AS ece
FROM ({CALIBRATION_BINS})
GROUP BY run_name, model, class_no
"""

SCORE_HISTOGRAMS = f"""
SELECT run_name, model, class_no, actual, bin::INTEGER AS bin, lo, hi,
       count(*) FILTER (least(floor((probability - lo) / (hi - lo) * bins), bins - 1) = bin) AS creators
FROM (SELECT *, if(model = 'match', 30, 20) AS bins, unnest(range(if(model = 'match', 30, 20))) AS bin,
             low - if(low = high, 0.5, 0) AS lo, high + if(low = high, 0.5, 0) AS hi
      FROM (SELECT *, min(probability) OVER alike AS low, max(probability) OVER alike AS high
            FROM ({CLASS_SCORES})
            WINDOW alike AS (PARTITION BY run_name, model, class_no, actual)))
GROUP BY ALL
"""

CLASS_METRICS = f"FROM ({THRESHOLD_METRICS}) JOIN ({RANKING_METRICS}) USING (run_name, model, class_no)"

AUC_GRADE_TEMPLATE = "['POOR', 'FAIR', 'GOOD', 'EXCELLENT'][1 + ({0} >= 0.65)::INT + ({0} >= 0.75)::INT + ({0} >= 0.85)::INT]"

MATCH_EVALUATION_REPORT = f"""
SELECT run_name, creators, accuracy, "precision", recall, f1, auc AS roc_auc, average_precision, brier,
       {AUC_GRADE_TEMPLATE.format("auc")} AS auc_grade,
       CASE WHEN brier <= 0.1 THEN 'EXCELLENT' WHEN brier <= 0.2 THEN 'GOOD' WHEN brier <= 0.25 THEN 'FAIR'
            ELSE 'POOR' END AS brier_grade
FROM ({CLASS_METRICS})
WHERE model = 'match'
"""

ROI_EVALUATION_REPORT = f"""
SELECT run_name, max(creators) AS creators, max(accuracy) AS accuracy, avg("precision") AS macro_precision,
       avg(recall) AS macro_recall, avg(f1) AS macro_f1, weighted_avg(f1, support) AS weighted_f1,
       if(min(support) > 0, avg(auc), NULL) AS macro_auc, avg(brier) AS mean_brier,
       {AUC_GRADE_TEMPLATE.format("macro_auc")} AS auc_grade,
       CASE WHEN mean_brier <= 0.15 THEN 'EXCELLENT' WHEN mean_brier <= 0.25 THEN 'GOOD' ELSE 'FAIR' END AS brier_grade
FROM ({CLASS_METRICS})
WHERE model = 'roi'
GROUP BY run_name
"""

ROI_CLASS_SCORECARD = f"""
SELECT run_name, ['Low', 'Medium', 'High'][class_no + 1] AS band_name,
       unnest(['precision', 'recall', 'f1', 'auc', 'brier']) AS metric,
       unnest(["precision", recall, f1, auc, brier]) AS value
FROM ({CLASS_METRICS})
WHERE model = 'roi'
"""
