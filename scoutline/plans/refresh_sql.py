"""DuckDB reference queries that the tests use to verify the refresh job.

A CTE shadows the stored table of the same name, so the other jobs' queries can be reused unchanged.
"""

from scoutline.operators.features_sql import BUILD_CREATOR_FEATURES
from scoutline.plans.collection_sql import UPSERT_CHANNEL_STATS
from scoutline.plans.serving_sql import CAMPAIGN_SHORTLISTS
from scoutline.sources.responses_sql import FLATTEN_VIDEOS, RESOLVE_UPLOADS

REFRESHED_VIDEOS = f"""
WITH uploads AS MATERIALIZED (
    FROM ({FLATTEN_VIDEOS})
    SEMI JOIN ({RESOLVE_UPLOADS}) USING (channel_id, video_id)
    SEMI JOIN (FROM ({UPSERT_CHANNEL_STATS}) WHERE action <> 'kept') USING (channel_id))
FROM videos ANTI JOIN uploads USING (channel_id)
UNION ALL BY NAME FROM uploads
"""

LISTS_FROM_STORED_TABLES = f"""
WITH creator_catalog AS MATERIALIZED ({BUILD_CREATOR_FEATURES}) FROM ({CAMPAIGN_SHORTLISTS})
"""

SHORTLIST_CHANGES = f"""
WITH merged_channels AS MATERIALIZED ({UPSERT_CHANNEL_STATS}),
merged_videos AS MATERIALIZED ({REFRESHED_VIDEOS}),
old_lists AS MATERIALIZED ({LISTS_FROM_STORED_TABLES}),
new_lists AS MATERIALIZED (
    WITH channels AS (FROM merged_channels), videos AS (FROM merged_videos) FROM ({LISTS_FROM_STORED_TABLES}))
SELECT campaign_id, channel_id, old_lists.rank AS old_rank, old_lists.match_score AS old_score,
       new_lists.rank AS new_rank, new_lists.match_score AS new_score,
       CASE WHEN old_rank IS NULL THEN 'entered' WHEN new_rank IS NULL THEN 'left'
            WHEN old_rank <> new_rank THEN 'moved' ELSE 'same' END AS change
FROM old_lists FULL JOIN new_lists USING (campaign_id, channel_id)
"""
