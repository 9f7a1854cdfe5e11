"""DuckDB SQL reference queries for the explanation jobs. The tests compare job output against them."""

from scoutline.operators.scoring_sql import MODEL_INPUTS, SCORE_CREATORS

# Apply the classic Shapley formula per leaf. Each feature on a leaf's path is assigned a bit, so both
# the conditions a creator satisfies (met) and the feature coalitions (known) are bitmasks.
ATTRIBUTIONS = f"""
WITH RECURSIVE inputs AS MATERIALIZED ({MODEL_INPUTS}),
leaves AS MATERIALIZED (SELECT *, row_number() OVER () AS leaf FROM model_nodes WHERE left_no < 0),
climb AS (
    SELECT leaf, model, class_no, tree_no, node_no, cover,
           NULL::VARCHAR AS feature, NULL::DOUBLE AS low, NULL::DOUBLE AS high, 1::DOUBLE AS share
    FROM leaves
    UNION ALL
    SELECT leaf, model, class_no, tree_no, parent.node_no, parent.cover, parent.feature,
           if(climb.node_no = right_no, threshold, '-inf'), if(climb.node_no = left_no, threshold, 'inf'),
           climb.cover / parent.cover
    FROM climb JOIN model_nodes AS parent USING (model, class_no, tree_no)
    WHERE climb.node_no IN (left_no, right_no)),
conditions AS MATERIALIZED (
    SELECT leaf, feature, max(low) AS low, min(high) AS high, product(share) AS share,
           1 << (row_number() OVER (PARTITION BY leaf ORDER BY feature) - 1) AS bit,
           (count(*) OVER (PARTITION BY leaf))::INTEGER AS depth
    FROM climb WHERE feature IS NOT NULL GROUP BY leaf, feature),
patterns AS MATERIALIZED (
    SELECT channel_id, leaf, bit_or(if(feature_value > low AND feature_value <= high, bit, 0)) AS met
    FROM inputs JOIN conditions USING (feature) GROUP BY ALL),
worths AS (
    SELECT leaf, met, known, product(if(known & bit > 0, (met & bit > 0)::DOUBLE, share)) AS worth
    FROM (SELECT *, unnest(range(1 << depth)) AS known
          FROM (SELECT DISTINCT leaf, met FROM patterns) JOIN conditions USING (leaf))
    GROUP BY ALL),
credits AS (
    SELECT leaf, met, feature,
           sum(if(known & bit > 0, worth, -worth)
               * factorial(others) * factorial(depth - 1 - others) / factorial(depth)) AS credit
    FROM (SELECT *, bit_count(known & ~bit)::INTEGER AS others FROM worths JOIN conditions USING (leaf))
    GROUP BY ALL),
totals AS (
    SELECT channel_id, model, class_no, credits.feature, sum(leaf_value * credit) AS attribution
    FROM patterns JOIN credits USING (leaf, met) JOIN leaves USING (leaf)
    GROUP BY ALL),
bases AS (
    SELECT model, class_no, sum(node.leaf_value * node.cover / root.cover) AS base_value
    FROM model_nodes AS node JOIN model_nodes AS root USING (model, class_no, tree_no)
    WHERE root.node_no = 0 AND node.left_no < 0 GROUP BY ALL)
SELECT model, channel_id, class_no, feature, feature_value, coalesce(attribution, 0) AS attribution, base_value
FROM (SELECT *, unnest((SELECT list(bases) FROM bases), recursive := true) FROM inputs)
LEFT JOIN totals USING (channel_id, model, class_no, feature)
"""

EXPLAIN_MATCH = (
    f"SELECT * EXCLUDE (model, class_no) FROM ({ATTRIBUTIONS}) WHERE model = 'match'"
)

EXPLAIN_ROI = f"SELECT * EXCLUDE (model) FROM ({ATTRIBUTIONS}) WHERE model = 'roi'"

IMPORTANCES = f"""
SELECT model, (row_number() OVER (PARTITION BY model ORDER BY avg(abs(attribution)) DESC, feature))::INTEGER AS rank,
       feature, avg(abs(attribution)) AS importance
FROM ({ATTRIBUTIONS})
GROUP BY model, feature
"""

ATTRIBUTION_IMPORTANCE = f"SELECT rank, feature, importance FROM ({IMPORTANCES}) WHERE model = 'match' AND rank <= 15"

ATTRIBUTION_CLASS_IMPORTANCE = f"""
SELECT (row_number() OVER (ORDER BY importance DESC, feature))::INTEGER AS rank, *
FROM (SELECT feature,
             avg(abs(attribution)) FILTER (class_no = 0) AS importance_low,
             avg(abs(attribution)) FILTER (class_no = 1) AS importance_medium,
             avg(abs(attribution)) FILTER (class_no = 2) AS importance_high,
             (importance_low + importance_medium + importance_high) / 3 AS importance
      FROM ({EXPLAIN_ROI}) GROUP BY feature)
QUALIFY rank <= 15
"""

IMPORTANCE_COMPARISON = f"""
SELECT (row_number() OVER (ORDER BY mean_importance DESC, feature))::INTEGER AS rank, *
FROM (SELECT feature, max(scaled) FILTER (model = 'match') AS match_importance,
             max(scaled) FILTER (model = 'roi') AS roi_importance, avg(scaled) AS mean_importance
      FROM (SELECT *, coalesce(importance / nullif(max(importance) OVER (PARTITION BY model), 0), 0) AS scaled
            FROM ({IMPORTANCES}))
      GROUP BY feature)
QUALIFY rank <= 12
"""

RANKED_MATCH_POINTS = f"""
SELECT feature, (dense_rank() OVER (ORDER BY importance DESC, feature))::INTEGER AS feature_rank,
       channel_id, feature_value, attribution
FROM (SELECT *, avg(abs(attribution)) OVER (PARTITION BY feature) AS importance FROM ({EXPLAIN_MATCH}))
"""

ATTRIBUTION_SUMMARY_POINTS = f"FROM ({RANKED_MATCH_POINTS}) WHERE feature_rank <= 15"

ATTRIBUTION_WATERFALL = f"""
SELECT *, base_value + sum(attribution) OVER (ORDER BY step) AS running_margin
FROM (SELECT least(place, 12)::INTEGER AS step, channel_id, if(place < 12, feature, 'other') AS feature,
             if(place < 12, feature_value, NULL) AS feature_value, sum(attribution) AS attribution,
             max(base_value) AS base_value
      FROM (SELECT *, row_number() OVER (ORDER BY abs(attribution) DESC, feature) AS place
            FROM ({EXPLAIN_MATCH})
            WHERE channel_id = (SELECT first(channel_id ORDER BY match_score DESC, channel_id) FROM ({SCORE_CREATORS})))
      GROUP BY ALL)
"""

ATTRIBUTION_INTERACTIONS = f"""
WITH points AS MATERIALIZED ({RANKED_MATCH_POINTS}),
runs AS (
    SELECT feature, channel_id, attribution,
           (row_number() OVER (PARTITION BY feature ORDER BY feature_value, channel_id) - 1)
               // greatest(least(count(*) OVER (PARTITION BY feature) // 10, 50), 1) AS run
    FROM points WHERE feature_rank <= 3),
correlations AS (
    SELECT runs.feature, points.feature AS partner,
           if(least(max(feature_value) - min(feature_value), max(runs.attribution) - min(runs.attribution)) < 1e-9,
              0, abs(corr(feature_value, runs.attribution))) AS correlation
    FROM runs JOIN points ON points.channel_id = runs.channel_id AND points.feature <> runs.feature
    GROUP BY runs.feature, points.feature, run)
SELECT feature, partner, sum(correlation) AS strength,
       (row_number() OVER (PARTITION BY feature ORDER BY round(strength, 10) DESC, partner))::INTEGER AS rank
FROM correlations
GROUP BY feature, partner
"""

ATTRIBUTION_DEPENDENCE = f"""
WITH explained AS MATERIALIZED ({EXPLAIN_MATCH})
SELECT own.feature, own.channel_id, own.feature_value, own.attribution, partner, other.feature_value AS partner_value
FROM explained AS own
JOIN ({ATTRIBUTION_INTERACTIONS}) AS strongest ON strongest.feature = own.feature AND strongest.rank = 1
JOIN explained AS other ON other.channel_id = own.channel_id AND other.feature = partner
"""
