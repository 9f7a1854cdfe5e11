"""DuckDB SQL reference queries for the training module's stored-model reports. Tests compare the two."""

from scoutline.operators.scoring_sql import LEAVES_TEMPLATE
from scoutline.schemas import FEATURES

GAIN_IMPORTANCE = f"""
SELECT model, name AS feature, count(*) FILTER (model_nodes.feature = name) AS splits,
       sum(if(model_nodes.feature = name, gain, 0)) AS total_gain,
       (row_number() OVER (PARTITION BY model ORDER BY total_gain DESC, name))::INTEGER AS rank
FROM (SELECT *, unnest({FEATURES}) AS name FROM model_nodes) AS model_nodes
GROUP BY model, name
"""

STAGED_LOSS_CURVE = f"""
WITH margins AS (
    SELECT *, sum(leaf_value) OVER (PARTITION BY channel_id, model, class_no ORDER BY tree_no) AS margin
    FROM ({LEAVES_TEMPLATE.format(creators="creator_catalog")})),
chances AS (
    SELECT model, tree_no,
           if(model = 'match',
              max(1 / (1 + exp(if(match_quality = 1, -margin, margin)))),
              max(exp(margin)) FILTER (class_no = roi_band) / sum(exp(margin))) AS chance
    FROM margins JOIN creator_catalog USING (channel_id)
    WHERE if(model = 'match', match_quality, roi_band) IS NOT NULL
    GROUP BY model, tree_no, channel_id),
losses AS (
    SELECT model, tree_no AS round, avg(-ln(chance) ORDER BY chance) AS log_loss FROM chances GROUP BY model, tree_no),
searched AS (
    SELECT *, (min((log_loss, round)) OVER (PARTITION BY model ORDER BY round))[2] AS best_so_far FROM losses),
stopped AS (
    SELECT *,
           round <= coalesce(min(round) FILTER (round - best_so_far = 50) OVER (PARTITION BY model), round) AS reached
    FROM searched)
SELECT model, round, log_loss, reached, round = max(best_so_far) FILTER (reached) OVER (PARTITION BY model) AS is_best
FROM stopped
"""
