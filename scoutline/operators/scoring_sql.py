"""DuckDB reference queries that the tests use to verify the scoring jobs.

The ``*_TEMPLATE`` queries take their source table through the ``{creators}`` placeholder.
"""

from scoutline.schemas import FEATURES, TEXT_FEATURES

ENCODED_FEATURES = ", ".join(
    (
        f"coalesce((SELECT code FROM model_codes WHERE feature = '{name}' AND category = {name}), 0)::DOUBLE AS {name}"
        if name in TEXT_FEATURES
        else f"coalesce({name}, 0)::DOUBLE AS {name}"
    )
    for name in FEATURES
)

SERVING_MATRIX = f"SELECT channel_id, {ENCODED_FEATURES} FROM creator_catalog"

MODEL_INPUTS = f"""
SELECT channel_id, unnest({FEATURES}) AS feature, unnest([{", ".join(FEATURES)}]) AS feature_value
FROM ({SERVING_MATRIX})
"""

LEAVES_TEMPLATE = f"""
WITH RECURSIVE vectors AS MATERIALIZED (
    SELECT row_number() OVER () AS creator, channel_id, [{", ".join(FEATURES)}] AS inputs
    FROM (SELECT channel_id, {ENCODED_FEATURES} FROM {{creators}})),
nodes AS MATERIALIZED (
    SELECT *, dense_rank() OVER (ORDER BY model, class_no, tree_no) AS tree, list_position({FEATURES}, feature) AS place
    FROM model_nodes),
walk AS (
    SELECT creator, unnest((SELECT list(DISTINCT tree) FROM nodes)) AS tree, 0 AS node_no FROM vectors
    UNION ALL
    SELECT creator, tree, if(inputs[place] <= threshold, left_no, right_no)
    FROM walk JOIN nodes USING (tree, node_no) JOIN vectors USING (creator)
    WHERE left_no >= 0)
SELECT channel_id, model, class_no, tree_no, leaf_value
FROM walk JOIN nodes USING (tree, node_no) JOIN vectors USING (creator)
WHERE left_no < 0
"""

MARGINS_TEMPLATE = f"SELECT channel_id, model, class_no, sum(leaf_value) AS margin FROM ({LEAVES_TEMPLATE}) GROUP BY ALL"

MODEL_MARGINS = MARGINS_TEMPLATE.format(creators="creator_catalog")

SCORES_TEMPLATE = f"""
SELECT channel_id, 1 / (1 + exp(-match_margin)) AS match_score, match_score >= 0.5 AS is_match,
       CASE WHEN match_score >= 0.8 THEN 'high' WHEN match_score >= 0.5 THEN 'medium' ELSE 'low' END AS match_tier,
       exp(bands[1]) / all_odds AS p_low, exp(bands[2]) / all_odds AS p_medium, exp(bands[3]) / all_odds AS p_high,
       list_position(bands, list_max(bands)) - 1 AS predicted_band,
       ['Low', 'Medium', 'High'][predicted_band + 1] AS roi_name
FROM (SELECT channel_id, max(margin) FILTER (model = 'match') AS match_margin,
             list(margin ORDER BY class_no) FILTER (model = 'roi') AS bands,
             sum(exp(margin)) FILTER (model = 'roi') AS all_odds
      FROM ({MARGINS_TEMPLATE})
      GROUP BY channel_id)
"""

SCORE_CREATORS = SCORES_TEMPLATE.format(creators="creator_catalog")

ATTACH_PREDICTIONS = """
SELECT channel_id, run_name, coalesce(match_score, 0.5) AS match_score,
       coalesce(list_position(roi_probabilities, list_max(roi_probabilities)) - 1, 1) AS roi_band,
       run_name IS NULL AS is_fallback
FROM creator_catalog
LEFT JOIN (FROM score_log
           WHERE match_score IS NOT NULL AND roi_probabilities IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY channel_id ORDER BY scored_at DESC, run_name DESC) = 1)
USING (channel_id)
"""
