"""DuckDB reference queries for the feature jobs. The tests compare job output against them.

The ``..._TEMPLATE`` queries are format strings parameterized by their source table.
"""

VIDEO_ENGAGEMENT = """
SELECT *, (like_count + comment_count) / (view_count + 1) AS engagement_rate
FROM (SELECT video_id, channel_id, coalesce(view_count, 0) AS view_count, coalesce(like_count, 0) AS like_count,
             coalesce(comment_count, 0) AS comment_count
      FROM videos)
"""

RECENT_VIDEOS = """
SELECT channel_id,
       (row_number() OVER (PARTITION BY channel_id ORDER BY published_at DESC NULLS LAST, video_id))::INTEGER AS rank,
       video_id, published_at
FROM (SELECT channel_id, video_id, max(published_at) AS published_at FROM videos GROUP BY ALL)
WHERE channel_id IS NOT NULL AND video_id IS NOT NULL
QUALIFY rank <= 30
"""

CHANNEL_METRICS_TEMPLATE = """
SELECT channel_id, count(*) AS video_rows,
       avg(views) AS avg_views, median(views) AS median_views, stddev_samp(views) AS std_views,
       sum(views)::BIGINT AS total_video_views,
       avg(likes) AS avg_likes, sum(likes)::BIGINT AS total_likes,
       avg(comments) AS avg_comments, sum(comments)::BIGINT AS total_comments,
       avg(rate) AS avg_engagement_rate, median(rate) AS median_engagement_rate, stddev_samp(rate) AS er_stability,
       count(video_id) AS videos_collected,
       std_views / (avg_views + 1) AS view_stability,
       CASE WHEN avg(rate) < 0.02 THEN 'low' WHEN avg(rate) < 0.05 THEN 'medium' ELSE 'high' END AS er_band,
       count(*) FILTER (views >= mean_views / 2) / count(*) AS view_consistency,
       count(published_at) AS dated_videos,
       (epoch_us(max(published_at)) - epoch_us(min(published_at))) // 86400000000 AS span_days,
       CASE WHEN dated_videos < 2 THEN 0 ELSE dated_videos / greatest(span_days / 7, 1) END AS posts_per_week
FROM (SELECT channel_id, video_id, published_at,
             coalesce(view_count, 0) AS views, coalesce(like_count, 0) AS likes, coalesce(comment_count, 0) AS comments,
             (likes + comments) / (views + 1) AS rate, avg(views) OVER (PARTITION BY channel_id) AS mean_views
      FROM {videos}
      WHERE channel_id IS NOT NULL)
GROUP BY channel_id
"""
CHANNEL_METRICS = CHANNEL_METRICS_TEMPLATE.format(videos="videos")

ENGAGEMENT_FEATURES = f"""
SELECT * EXCLUDE (video_rows, view_consistency, dated_videos, span_days, posts_per_week) FROM ({CHANNEL_METRICS})
"""

ENGAGEMENT_TOTALS = f"""
SELECT channel_id, video_rows, total_video_views, total_likes, total_comments, avg_engagement_rate, er_stability,
       posts_per_week
FROM ({CHANNEL_METRICS})
"""

VIEW_CONSISTENCY = (
    f"SELECT channel_id, video_rows, view_consistency FROM ({CHANNEL_METRICS})"
)

POSTING_FREQUENCY = f"SELECT channel_id, dated_videos, span_days, posts_per_week FROM ({CHANNEL_METRICS})"

LOYALTY_RATIO = f"""
SELECT channel_id, avg_views, least(avg_views / (coalesce(subscriber_count, 1) + 1), 10) AS subscriber_view_ratio
FROM ({CHANNEL_METRICS}) LEFT JOIN channels USING (channel_id)
"""

CHANNEL_AGE = "floor((epoch_us(TIMESTAMP '2026-01-01') - epoch_us(created_at)) / 86400000000) / 30"
SIZE_BAND = """
    CASE WHEN subscriber_count >= 1000000 THEN 'mega' WHEN subscriber_count >= 100000 THEN 'mid'
         WHEN subscriber_count >= 10000 THEN 'micro' ELSE 'nano' END
"""

CHANNEL_BASE_FEATURES = f"""
SELECT channel_id, coalesce(title, '0') AS title, coalesce(subscriber_count, 0) AS subscriber_count,
       coalesce(total_views, 0) AS total_views, coalesce(video_count, 0) AS video_count,
       coalesce(country, '0') AS country, coalesce(niche, '0') AS niche,
       coalesce({CHANNEL_AGE}, 0) AS channel_age_months, {SIZE_BAND} AS size_band
FROM channels
"""

LABELS_TEMPLATE = """
WITH filled AS (
    SELECT channel_id, size_band,
           coalesce(avg_engagement_rate, 0) AS rate, coalesce(subscriber_view_ratio, 0) AS loyalty,
           coalesce(er_stability, 0) AS spread, coalesce(view_consistency, 0) AS consistency,
           coalesce(posts_per_week, 0) AS posts
    FROM {creators}),
judged AS (
    SELECT channel_id, rate,
           CASE WHEN rate > 0.04 THEN 1 WHEN rate < 0.01 THEN 0 END AS vote_engagement,
           CASE WHEN loyalty > 0.3 THEN 1 WHEN loyalty < 0.05 THEN 0 END AS vote_loyalty,
           CASE WHEN spread < 0.02 AND consistency > 0.6 THEN 1 WHEN spread > 0.05 THEN 0 END AS vote_consistency,
           CASE WHEN posts >= 1 THEN 1 WHEN posts < 0.25 THEN 0 END AS vote_activity,
           CASE WHEN size_band = 'micro' AND rate > 0.05 THEN 1 END AS vote_micro,
           list_avg([vote_engagement, vote_loyalty, vote_consistency, vote_activity, vote_micro]) AS mean_vote,
           (rate > 0.05)::INTEGER + (rate > 0.025)::INTEGER + (loyalty > 0.4)::INTEGER + (loyalty > 0.15)::INTEGER
               + (consistency > 0.7)::INTEGER
               + CASE size_band WHEN 'micro' THEN 1 WHEN 'mega' THEN -1 ELSE 0 END AS roi_points
    FROM filled)
SELECT * EXCLUDE (rate, mean_vote),
       coalesce(mean_vote >= 0.5, rate > 0.02)::INTEGER AS match_quality,
       (roi_points >= 4)::INTEGER + (roi_points >= 2)::INTEGER AS roi_band
FROM judged
"""
CATALOG_LABELS = LABELS_TEMPLATE.format(creators="creator_catalog")

MATCH_LABELS = f"SELECT * EXCLUDE (roi_points, roi_band) FROM ({CATALOG_LABELS})"

ROI_LABELS = f"SELECT channel_id, roi_points, roi_band FROM ({CATALOG_LABELS})"

BUILD_CREATOR_FEATURES = f"""
WITH measures AS (
    SELECT * EXCLUDE (video_rows, dated_videos, span_days)
    FROM ({CHANNEL_METRICS}) JOIN (SELECT * EXCLUDE (avg_views) FROM ({LOYALTY_RATIO})) USING (channel_id)),
creators AS (
    SELECT base.* EXCLUDE (size_band), coalesce(COLUMNS(measures.* EXCLUDE (channel_id, er_band)), 0),
           size_band, coalesce(er_band, '0') AS er_band
    FROM ({CHANNEL_BASE_FEATURES}) AS base LEFT JOIN measures ON measures.channel_id = base.channel_id)
SELECT creators.*, match_quality, roi_band
FROM creators JOIN ({LABELS_TEMPLATE.format(creators="creators")}) USING (channel_id)
"""

REFRESH_CHANGED_FEATURES = f"""
SELECT *, EXISTS (FROM videos WHERE videos.channel_id = built.channel_id
                                AND epoch_us(collected_at) >= epoch_us(TIMESTAMP '2025-12-01')) AS refreshed
FROM ({BUILD_CREATOR_FEATURES}) AS built
"""

LABEL_RULE_AUDIT = f"""
WITH ballots AS (
    SELECT [vote_engagement, vote_loyalty, vote_consistency, vote_activity, vote_micro] AS votes,
           labels.match_quality, coalesce(avg_engagement_rate, 0) > 0.02 AS is_engaged
    FROM ({CATALOG_LABELS}) AS labels JOIN creator_catalog USING (channel_id)),
rules AS (
    SELECT unnest(['engagement', 'loyalty', 'consistency', 'activity', 'micro']) AS rule_name,
           unnest([1, 2, 3, 4, 5]) AS place)
SELECT rule_name, count(match_quality) AS creators,
       count(*) FILTER (vote = 1) AS votes_for, count(*) FILTER (vote = 0) AS votes_against,
       count(vote) / nullif(count(match_quality), 0) AS coverage,
       count(vote) FILTER (list_count(others) > 0) AS overlapping,
       count(vote) FILTER (list_contains(others, 1 - vote)) AS conflicting,
       count(vote) FILTER (vote <> match_quality) AS outvoted,
       count(vote) FILTER (coalesce(list_avg(others) >= 0.5, is_engaged)::INTEGER <> match_quality) AS decisive
FROM (SELECT *, votes[place] AS vote, votes[1:place - 1] || votes[place + 1:5] AS others
      FROM rules LEFT JOIN ballots ON true)
GROUP BY rule_name
"""
