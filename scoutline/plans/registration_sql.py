"""Reference DuckDB SQL for the registration jobs. Tests compare the job outputs against these queries."""

from scoutline.operators.features_sql import (
    CHANNEL_AGE,
    CHANNEL_METRICS_TEMPLATE,
    SIZE_BAND,
)
from scoutline.operators.scoring_sql import SCORES_TEMPLATE
from scoutline.sources.responses_sql import (
    DOCUMENTS,
    FLATTEN_CHANNELS_ONLINE,
    FLATTEN_VIDEOS_ONLINE,
)

RESOLVED_REQUESTS = f"""
SELECT request_id, kind, lookup_key, if(kind = 'id', lookup_key, items[1] ->> '$.snippet.channelId') AS channel_id,
       niche, requested_at
FROM (SELECT DISTINCT *,
             CASE WHEN coalesce(channel_input, '') = '' THEN 'empty' WHEN channel_input LIKE 'UC%' THEN 'id'
                  ELSE 'handle' END AS kind,
             ltrim(nullif(channel_input, ''), '@') AS lookup_key
      FROM registrations)
LEFT JOIN (FROM ({DOCUMENTS})
           WHERE endpoint = 'search' AND items IS NOT NULL
           QUALIFY row_number() OVER (PARTITION BY request_key ORDER BY fetched_at DESC, response_id DESC) = 1)
ON request_key = lookup_key
"""

RESOLVE_CHANNEL_REFS = (
    f"SELECT request_id, kind, lookup_key, channel_id FROM ({RESOLVED_REQUESTS})"
)

REQUESTS_WITH_STATUS = f"""
SELECT *, CASE WHEN title IS NULL THEN 'not_found'
               WHEN channel_id IN (SELECT channel_id FROM channels UNION SELECT channel_id FROM creator_catalog)
                    OR row_number() OVER (PARTITION BY channel_id ORDER BY requested_at, request_id) > 1 THEN 'refused'
               ELSE 'registered' END AS status
FROM ({RESOLVED_REQUESTS}) LEFT JOIN ({FLATTEN_CHANNELS_ONLINE}) USING (channel_id)
"""

APPEND_REGISTERED_CHANNELS = f"""
FROM channels
UNION ALL BY NAME
SELECT channel_id, title, country, created_at, subscriber_count, total_views, video_count, niche
FROM ({REQUESTS_WITH_STATUS}) WHERE status = 'registered'
"""

REQUEST_FEATURES_TEMPLATE = f"""
WITH admitted AS (FROM ({REQUESTS_WITH_STATUS}) WHERE {{condition}}),
measures AS ({CHANNEL_METRICS_TEMPLATE.format(videos=f"({FLATTEN_VIDEOS_ONLINE})")})
SELECT request_id, channel_id, title, subscriber_count, total_views, video_count, country, niche,
       coalesce({CHANNEL_AGE}, 24) AS channel_age_months, avg_views, median_views, std_views, total_video_views,
       avg_likes, total_likes, avg_comments, total_comments, avg_engagement_rate, median_engagement_rate, er_stability,
       videos_collected, view_stability, view_consistency, posts_per_week,
       least(avg_views / (subscriber_count + 1), 10) AS subscriber_view_ratio, {SIZE_BAND} AS size_band, er_band
FROM admitted JOIN measures USING (channel_id)
UNION ALL
SELECT request_id, channel_id, title, subscriber_count, total_views, video_count, country, niche,
       24, 0, 0, 0, 0, 0, 0, 0, 0, 0.01, 0.01, 0.1, NULL, 0.1, 0.5, 0, 0.01, 'nano', 'low'
FROM admitted ANTI JOIN measures USING (channel_id)
"""

ONBOARDING_FEATURES = f"""
SELECT * EXCLUDE (request_id) FROM ({REQUEST_FEATURES_TEMPLATE.format(condition="status = 'registered'")})
"""

PREVIEW_REGISTRATIONS = f"""
WITH analysed AS MATERIALIZED ({REQUEST_FEATURES_TEMPLATE.format(condition="status <> 'not_found'")}),
scored AS MATERIALIZED (
    SELECT * REPLACE (request_id AS channel_id, coalesce(videos_collected, video_count) AS videos_collected)
    FROM analysed)
SELECT request.request_id, request.channel_id, if(title IS NULL, 'not_found', 'found') AS status,
       analysed.* EXCLUDE (request_id, channel_id), match_score, match_tier, roi_name
FROM ({RESOLVED_REQUESTS}) AS request
LEFT JOIN analysed ON analysed.request_id = request.request_id
LEFT JOIN ({SCORES_TEMPLATE.format(creators="scored")}) AS scores ON scores.channel_id = request.request_id
"""

REGISTER_CREATORS = f"""
WITH newcomers AS MATERIALIZED (
    SELECT * REPLACE (coalesce(videos_collected, video_count) AS videos_collected),
           onboarded.videos_collected AS added, 'registered' AS status
    FROM ({ONBOARDING_FEATURES}) AS onboarded)
SELECT request_id, channel_id, status, coalesce(added, 0) AS videos_added, match_score, predicted_band
FROM ({REQUESTS_WITH_STATUS})
LEFT JOIN (FROM newcomers JOIN ({SCORES_TEMPLATE.format(creators="newcomers")}) USING (channel_id)) USING (channel_id, status)
"""
