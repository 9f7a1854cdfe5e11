"""Reference DuckDB SQL for the serving jobs. Tests compare the job outputs against these queries."""

from scoutline.operators.explanation_sql import EXPLAIN_MATCH
from scoutline.operators.scoring_sql import SCORE_CREATORS

CLEAN_CATALOG = """
SELECT channel_id, title, niche, country, size_band, er_band,
       coalesce(subscriber_count, 0) AS subscriber_count, coalesce(total_views, 0) AS total_views,
       coalesce(video_count, 0) AS video_count, coalesce(avg_views, 0) AS avg_views,
       coalesce(median_views, 0) AS median_views, coalesce(avg_engagement_rate, 0) AS avg_engagement_rate,
       coalesce(median_engagement_rate, 0) AS median_engagement_rate,
       coalesce(subscriber_view_ratio, 0) AS subscriber_view_ratio,
       coalesce(view_consistency, 0) AS view_consistency, coalesce(posts_per_week, 0) AS posts_per_week
FROM creator_catalog
WHERE COLUMNS(['niche', 'country', 'size_band', 'er_band']) NOT IN ('', 'nan', 'NaN', 'None', 'Unknown')
"""

CATALOG_KPIS = f"""
SELECT count(*) AS creators, count(DISTINCT niche) AS niches, count(DISTINCT country) AS countries,
       100 * avg(avg_engagement_rate) AS mean_engagement_pct
FROM ({CLEAN_CATALOG})
"""

CATALOG_FACETS = f"""
SELECT facet, value, count(*) AS creators,
       if(facet = 'title', NULL, row_number() OVER (PARTITION BY facet ORDER BY value))::INTEGER AS position
FROM (SELECT unnest(['niche', 'size_band', 'title']) AS facet, unnest([niche, size_band, title]) AS value
      FROM ({CLEAN_CATALOG}))
WHERE value IS NOT NULL
GROUP BY facet, value
"""

COMPACT_NUMBER_TEMPLATE = """
    CASE WHEN {0} >= 1e6 THEN printf('%.1fM', {0} / 1e6) WHEN {0} >= 1e3 THEN printf('%.1fK', {0} / 1e3)
         ELSE trunc({0})::BIGINT::VARCHAR END
"""

CREATOR_CARDS = f"""
SELECT channel_id, {COMPACT_NUMBER_TEMPLATE.format("subscriber_count")} AS subscribers_text,
       {COMPACT_NUMBER_TEMPLATE.format("total_views")} AS total_views_text,
       {COMPACT_NUMBER_TEMPLATE.format("avg_views")} AS avg_views_text,
       avg_engagement_rate * 100 > 3 AS high_engagement, subscriber_view_ratio > 0.3 AS strong_loyalty,
       posts_per_week >= 2 AS active_posting
FROM ({CLEAN_CATALOG})
"""

CAMPAIGN_CANDIDATES = f"""
SELECT channel_id, title, size_band, subscriber_count, avg_engagement_rate * 100 AS engagement_pct
FROM ({CLEAN_CATALOG})
WHERE niche = 'health' AND size_band IN ('nano', 'micro', 'mid') AND engagement_pct >= 2 AND subscriber_count >= 10000
"""

SCORED_CREATORS = f"""
SELECT *, avg_engagement_rate * 100 AS engagement_pct FROM ({CLEAN_CATALOG}) JOIN ({SCORE_CREATORS}) USING (channel_id)
"""

CAMPAIGN_ELIGIBLE_CREATORS = f"""
FROM campaigns JOIN ({SCORED_CREATORS}) USING (niche)
WHERE (coalesce(len(size_bands), 0) = 0 OR list_contains(size_bands, size_band))
  AND engagement_pct >= coalesce(min_er, 0) AND subscriber_count >= coalesce(min_subs, 0)
"""

RECOMMEND_CREATORS = f"""
SELECT campaign_id,
       (row_number() OVER (PARTITION BY campaign_id ORDER BY match_score DESC, channel_id))::INTEGER AS rank,
       channel_id, title, size_band, match_score, match_tier, roi_name
FROM ({CAMPAIGN_ELIGIBLE_CREATORS})
QUALIFY rank <= coalesce(top_n, 20)
"""

RECOMMENDATION_DETAILS = f"""
SELECT campaign_id, rank, channel_id, listed.title, country, listed.size_band, video_count, subscriber_count,
       subscribers_text, total_views_text, match_score, match_tier, roi_name,
       avg_engagement_rate * 100 AS engagement_pct, subscriber_view_ratio, posts_per_week, view_consistency,
       high_engagement, strong_loyalty, active_posting
FROM ({RECOMMEND_CREATORS}) AS listed
JOIN ({CLEAN_CATALOG}) USING (channel_id) JOIN ({CREATOR_CARDS}) USING (channel_id)
"""

CAMPAIGN_SHORTLISTS = (
    f"SELECT campaign_id, rank, channel_id, match_score FROM ({RECOMMEND_CREATORS})"
)

EXPLAIN_RECOMMENDATIONS = f"""
SELECT campaign_id, rank,
       (row_number() OVER (PARTITION BY campaign_id, rank
                           ORDER BY abs(attribution) DESC, feature))::INTEGER AS reason_no,
       channel_id, feature, feature_value, attribution
FROM ({RECOMMEND_CREATORS}) JOIN ({EXPLAIN_MATCH}) USING (channel_id)
QUALIFY reason_no <= 3
"""

CAMPAIGN_SUMMARY = f"""
SELECT campaign_id, count(channel_id) AS creators, avg(engagement_pct) AS mean_engagement_pct,
       count(*) FILTER (predicted_band = 2) AS high_roi, avg(match_score) AS mean_match_score
FROM campaigns LEFT JOIN ({CAMPAIGN_ELIGIBLE_CREATORS}) USING (campaign_id)
GROUP BY campaign_id
"""

CREATOR_PROFILES = f"""
SELECT title, channel_id, niche, country, size_band, subscriber_count, total_views, video_count, avg_views,
       engagement_pct, posts_per_week, subscriber_view_ratio, view_consistency, match_score, roi_name
FROM ({SCORED_CREATORS})
WHERE title IS NOT NULL
QUALIFY channel_id = min(channel_id) OVER (PARTITION BY title)
"""

COMPARE_CREATORS = f"""
SELECT comparison_id, position, title, channel_id, niche, subscriber_count, engagement_pct,
       100 * match_score AS match_pct, roi_name,
       row_number() OVER (PARTITION BY comparison_id ORDER BY match_score DESC, position) = 1 AS is_best
FROM (SELECT comparison_id, title, min(place)::INTEGER AS position
      FROM (SELECT comparison_id, unnest(titles) AS title, generate_subscripts(titles, 1) AS place FROM comparisons)
      GROUP BY ALL)
JOIN ({CREATOR_PROFILES}) USING (title)
QUALIFY count(*) OVER (PARTITION BY comparison_id) >= 2
"""
