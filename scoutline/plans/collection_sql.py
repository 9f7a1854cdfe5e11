"""DuckDB reference queries that the tests use to verify the collection jobs."""

from scoutline.operators.features_sql import BUILD_CREATOR_FEATURES
from scoutline.sources.responses_sql import (
    CHANNELS_WITH_PLAYLISTS,
    FLATTEN_CHANNELS,
    FLATTEN_VIDEOS,
    PLAYLIST_CHAINS,
    PLAYLIST_ENTRIES,
    RESOLVE_UPLOADS,
)
from scoutline.sources.rosters_sql import ROSTER_CATALOG

COLLECT_CREATORS = f"""
SELECT listed.channel_id, niche, CASE WHEN found.channel_id IS NULL THEN 'failed' ELSE 'collected' END AS status,
       found.title, found.subscriber_count,
       count(upload.video_id) AS videos_collected, coalesce(sum(upload.view_count), 0)::BIGINT AS total_video_views
FROM ({ROSTER_CATALOG}) AS listed
LEFT JOIN ({FLATTEN_CHANNELS}) AS found ON found.channel_id = listed.channel_id
LEFT JOIN ({RESOLVE_UPLOADS}) AS upload ON upload.channel_id = listed.channel_id
GROUP BY ALL
"""

UPSERT_CHANNEL_STATS = f"""
WITH fresh AS ({FLATTEN_CHANNELS}),
updated AS (
    SELECT fresh.*, niche FROM fresh JOIN channels AS stored ON stored.channel_id = fresh.channel_id
    WHERE stored.collected_at IS NULL OR stored.collected_at < fresh.collected_at)
SELECT *, 'kept' AS action FROM channels ANTI JOIN updated USING (channel_id)
UNION ALL SELECT *, 'updated' FROM updated
UNION ALL SELECT *, NULL, 'inserted' FROM fresh ANTI JOIN channels USING (channel_id)
"""

FEATURES_OF_COLLECTED_CREATORS = f"""
WITH channels AS MATERIALIZED (
    SELECT found.*, niche FROM ({FLATTEN_CHANNELS}) AS found JOIN ({ROSTER_CATALOG}) USING (channel_id)),
videos AS MATERIALIZED (FROM ({FLATTEN_VIDEOS}) SEMI JOIN ({RESOLVE_UPLOADS}) USING (channel_id, video_id))
FROM ({BUILD_CREATOR_FEATURES})
"""

COLLECTION_BACKLOG = f"""
WITH listed AS MATERIALIZED (
    SELECT roster.channel_id, niche, playlist_id, found.channel_id IS NOT NULL AS is_described
    FROM ({ROSTER_CATALOG}) AS roster LEFT JOIN ({CHANNELS_WITH_PLAYLISTS}) AS found USING (channel_id)),
chain_ends AS (
    SELECT playlist_id, sum(len(items)) AS entries, list(visited[-1]) AS tokens,
           arg_max_null(next_token, len(visited)) AS last_token
    FROM ({PLAYLIST_CHAINS}) GROUP BY playlist_id),
missing AS (
    SELECT channel_id, niche, 'channels' AS endpoint, channel_id AS request_key, '' AS page_token, '' AS video_id
    FROM listed WHERE NOT is_described
    UNION ALL
    SELECT channel_id, niche, 'playlist_items', playlist_id, coalesce(last_token, ''), ''
    FROM listed LEFT JOIN chain_ends USING (playlist_id)
    WHERE playlist_id IS NOT NULL AND (entries IS NULL OR entries < 30 AND NOT list_contains(tokens, last_token))
    UNION ALL
    SELECT DISTINCT channel_id, niche, 'videos', channel_id, '', video_id
    FROM listed JOIN ({PLAYLIST_ENTRIES}) USING (playlist_id) ANTI JOIN ({FLATTEN_VIDEOS}) USING (channel_id, video_id)
    WHERE position <= 30 AND video_id IS NOT NULL)
SELECT missing.*, count(DISTINCT response_id) AS attempts
FROM missing LEFT JOIN api_responses USING (endpoint, request_key, page_token)
GROUP BY ALL
"""
